"""Spending per insurance card, for benefit statements and limit checks."""

from pyspark.sql import DataFrame, SparkSession

from claimloom.functions.money import cast_money
from claimloom.operators.running import with_running_totals
from claimloom.plans.feeds import IS_SUCCESSFUL
from claimloom.plans.warehouse import CLAIMS_TABLE, Warehouse
from claimloom.scratch import eager_checkpoint


def member_running_spend(
    spark: SparkSession, source_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return each successful claim with its sequence number and the card's year-to-date spend."""
    claims = (
        Warehouse.open(spark, source_dir, store_dir)
        .table(CLAIMS_TABLE)
        .filter(IS_SUCCESSFUL)
        .selectExpr(
            "consultation_id",
            "member_code",
            "year(invoice_date) AS benefit_year",
            "invoice_date",
            "claim_amount_new",
        )
    )
    running_totals = with_running_totals(
        eager_checkpoint(claims).filter("member_code <> ''"),
        keys=["member_code", "benefit_year"],
        order=["invoice_date", "consultation_id"],
        totals={"claim_no": "1", "spent": "claim_amount_new"},
    )
    return running_totals.selectExpr(
        "* EXCEPT (claim_amount_new, spent)",
        "claim_amount_new",
        f"{cast_money('spent')} AS year_to_date",
    )
