"""Claims reconciliation, abuse screening and reporting for a tele-health service, on Spark."""

__version__ = "0.1.0"
