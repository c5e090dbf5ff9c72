"""Build the two wide tables: consultations joined with claims, and the dashboard master table."""

from pyspark.sql import DataFrame

from claimloom.plans.claims import with_latest_claim, with_valuation
from claimloom.plans.consultations import FUNNEL_COLUMNS, HISTORY_COLUMNS
from claimloom.plans.flags import FLAG_COLUMNS, with_flags
from claimloom.plans.insurers import with_insurer

CONSULTATION_CLAIM_COLUMNS = (
    "consultation_id",
    "created_at",
    "updated_at",
    "doctor_id",
    "old_consult_id",
    "order_id",
    "profile_id",
    "user_id",
    "total",
    "patient_name",
    "doctor_dpt_name",
    "consultation_status",
    "order_status",
    "order_type",
    "member_code",
    "consultation_type",
    *HISTORY_COLUMNS,
    *FUNNEL_COLUMNS,
    "payor_name_plan",
    "corporate_name_plan",
    "rx_total_ops",
    "rx_approved_price",
    "consult_total_ops",
    "consult_approved_price",
    "coshare",
    "status_discharge",
    "consultation_date",
    "corporate_name",
    "payor_name",
    "invoice_claim_id",
    "invoice_order_id",
    "invoice_order_id2",
    "invoice_consult_fee",
    "invoice_rx_fee",
    "invoice_id",
    "final_status",
    "invoice_corporate",
    "payor_code",
    "insurance_name",
    "created_at_jkt",
    "updated_at_jkt",
    "is_b2b_trx_new",
    "claim_amount_new",
    "invoice_date",
    "icdx",
    "insurer",
)
_STATUS_COLUMNS = ("consultation_status", "order_status")
MASTER_COLUMNS = (
    *(name for name in CONSULTATION_CLAIM_COLUMNS if name not in _STATUS_COLUMNS),
    "order_status",
    *FLAG_COLUMNS,
)

# The dashboards expect the master table's ``insurer`` column under this name.
INSURER_HEADER = "Insurance Name"


def attach_claims(
    overview_df: DataFrame, reconciled_df: DataFrame, insurer_alias_df: DataFrame
) -> DataFrame:
    """Join each consultation with its latest claim, the claim's valuation and its insurer.

    ``payor_code`` and ``insurance_name`` hold the lowercased lookup keys. Claims without a
    matching consultation are dropped.
    """
    joined_df = with_insurer(
        with_valuation(with_latest_claim(overview_df, reconciled_df)), insurer_alias_df
    )
    overrides = {"payor_code": "lower(payor_code)", "insurance_name": "claim_payer"}
    select_exprs = (
        f"{overrides.get(name, name)} AS {name}" for name in CONSULTATION_CLAIM_COLUMNS
    )
    return joined_df.selectExpr(*select_exprs)


def with_consultation_status_as_order_status(claims_df: DataFrame) -> DataFrame:
    """Replace the medicine order status in ``order_status`` with the consultation status.

    The dashboards treat a consultation as another order type.
    """
    return claims_df.drop("order_status").withColumnRenamed(
        "consultation_status", "order_status"
    )


def build_master_table(claims_df: DataFrame, flags_df: DataFrame) -> DataFrame:
    """Return each consultation with its claim and fraud flags."""
    return with_flags(
        with_consultation_status_as_order_status(claims_df), flags_df
    ).selectExpr(*MASTER_COLUMNS)
