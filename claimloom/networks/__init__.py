"""Graph analysis jobs over the links between patients, accounts, cards and doctors."""
