"""Exact arithmetic on fees. Monetary amounts stay decimal from the sources to the reports."""


def sum_fees(*fees: str) -> str:
    """Sum the fees within a row, treating nulls as zero."""
    return "(" + " + ".join(f"coalesce({fee}, 0)" for fee in fees) + ")"


def cast_money(amount: str) -> str:
    """Cast an amount to the decimal type used for all reported totals."""
    return f"CAST({amount} AS DECIMAL(38, 2))"


def sum_amount(amount: str, condition: str | None = None) -> str:
    """Sum ``amount`` over a group's rows that match ``condition``; zero if there are none."""
    filtered_amount = (
        amount if condition is None else f"CASE WHEN {condition} THEN {amount} END"
    )
    return cast_money(f"coalesce(sum({filtered_amount}), 0)")
