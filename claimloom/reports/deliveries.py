"""Export each insurer's consultations to its own folder, so access can be granted per insurer."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from claimloom.files import Folder
from claimloom.functions.money import sum_amount
from claimloom.functions.sql import exprs, literal
from claimloom.plans.publication import RETIRED_FOLDER, get_publish_target
from claimloom.plans.warehouse import CLAIMS_TABLE, Warehouse
from claimloom.sources.store import Store

PORTAL_FOLDER = "insurer_deliveries"
MANIFEST_TABLE = "insurer_delivery_manifest"

# Names can have any characters and length. The hash suffix keeps sanitised folder names unique.
_RECIPIENT_PARTITION_EXPR = (
    "left(regexp_replace(recipient, '[^A-Za-z0-9]+', '_'), 60) "
    "|| '-' || left(sha2(recipient, 256), 16) AS to"
)


def insurer_portal_export(
    spark: SparkSession,
    source_dir: str,
    store_dir: str | None = None,
    recipient: str | None = None,
) -> DataFrame:
    """Export consultations for every insurer, or one ``recipient``, and return control totals."""
    warehouse = Warehouse.open(spark, source_dir, store_dir)
    recipients = None if recipient is None else [recipient]
    return deliver_claims(
        warehouse.whole_table(CLAIMS_TABLE), warehouse.store, recipients
    ).drop("folder")


def deliver_claims(
    claims: DataFrame, store: Store, recipients: Sequence[str] | None = None
) -> DataFrame:
    """Overwrite the partitions of the given ``recipients`` (default: all) and return the manifest.

    A recipient's partition is ``insurer_deliveries/to=<name>``. It contains only the current
    insured consultations, and is emptied if there are none. The manifest is written last and lists
    each ``folder`` with control totals computed from its files.
    """
    spark = store.spark
    root = Folder(store.spark, store.path)
    portal = root / PORTAL_FOLDER
    export_df = claims.filter("is_b2b_trx_new = 1").selectExpr(
        "*",
        "IF(insurer <> '', insurer, 'UNKNOWN') AS recipient",
        _RECIPIENT_PARTITION_EXPR,
    )
    partitions_to_replace = {name for name in portal.names() if name.startswith("to=")}
    if recipients is not None:
        export_df = export_df.filter(export_df["recipient"].isin(list(recipients)))
        recipients_df = spark.createDataFrame(list(zip(recipients)), "recipient string")
        partitions_to_replace &= {
            f"to={value}"
            for (value,) in recipients_df.selectExpr(
                _RECIPIENT_PARTITION_EXPR
            ).collect()
        }

    with (root / RETIRED_FOLDER / PORTAL_FOLDER / "drafts").brief_folder(
        "draft"
    ) as staging:
        # Rebalancing coalesces a small insurer into one file and splits a large one across tasks.
        export_df.hint("rebalance", "to").write.parquet(
            staging.path, partitionBy="to", compression="zstd"
        )
        for name in partitions_to_replace.union(
            name for name in staging.names() if name.startswith("to=")
        ):
            target = get_publish_target(store, PORTAL_FOLDER, name)
            target.take(staging / name)
            target.free()

    reader = spark.read.schema(export_df.schema).option(
        "pathGlobFilter", "part-*.parquet"
    )
    delivered_df = (
        reader.parquet(portal.path) if portal.exists() else export_df.limit(0)
    )
    return store.publish(MANIFEST_TABLE, _control_totals(delivered_df, portal.path))


def list_delivered_recipients(store: Store) -> list[str] | None:
    """Return the recipients with non-empty folders, or None if no delivery has completed."""
    manifest = store[MANIFEST_TABLE]
    return (
        [row.recipient for row in manifest.read().collect()]
        if manifest.exists()
        else None
    )


def _control_totals(delivered_df: DataFrame, portal_path: str) -> DataFrame:
    folder_expr = f"{literal(portal_path)} || '/to=' || to AS folder"
    return delivered_df.groupBy("recipient", *exprs(folder_expr)).agg(
        *exprs(
            "count(*) AS row_count",
            f"{sum_amount('claim_amount_new')} AS claim_amount",
            "min(invoice_date) AS first_date",
            "max(invoice_date) AS last_date",
        )
    )
