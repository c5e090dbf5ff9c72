"""Claims that match no consultation and are therefore missing from the master table."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from claimloom.billing.feeds import (
    get_consultation_ids,
    read_billing_feeds,
    read_invoice_lines,
    parse_order_id,
)
from claimloom.functions.dates import month_start
from claimloom.functions.money import sum_amount
from claimloom.functions.sql import exprs
from claimloom.operators.joins import semi_join, anti_join, lookup_join, skew_join
from claimloom.plans.feeds import LEGACY_CUTOFF
from claimloom.plans.warehouse import Warehouse
from claimloom.scratch import eager_checkpoint
from claimloom.sources.catalog import SourceFolder, Tables

_ORDER_ID_COLUMNS = ["first_order", "second_order"]


def orphan_claims(
    spark: SparkSession, source_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return the count and total amount of unmatched feed rows per feed, reason and month.

    The unmatched rows are also published as ``orphan_claim_rows`` for review.
    """
    warehouse = Warehouse.open(spark, source_dir, store_dir)
    orphans = find_orphan_rows(warehouse.sources, warehouse.legacy_cutoff)
    published = warehouse.store.publish("orphan_claim_rows", orphans)
    month_expr = month_start("coalesce(consultation_date, invoice_date)")
    return published.groupBy(
        "feed", "reason", *exprs(f"{month_expr} AS claim_month")
    ).agg(*exprs("count(*) AS orphans", f"{sum_amount('amount')} AS amount"))


def find_orphan_rows(sources: Tables, legacy_cutoff: date) -> DataFrame:
    """Return the unmatched rows of both feeds, with ``feed`` and ``reason`` columns."""
    feed_rows = read_billing_feeds(sources, legacy_cutoff).drop("is_copy")
    orphans = anti_join(feed_rows, get_consultation_ids(sources), ["consultation_id"])
    legacy_ids = sources["consultation"].selectExpr(
        "old_consult_id AS legacy_id", "true AS was_loaded"
    )
    reason_expr = """CASE WHEN was_loaded THEN 'late_legacy_id'
                     WHEN legacy_id IS NOT NULL THEN 'unknown_legacy_id'
                     WHEN own_id IS NOT NULL THEN 'unknown_id'
                     ELSE 'no_id' END"""
    return lookup_join(orphans, legacy_ids.distinct(), ["legacy_id"]).selectExpr(
        f"{reason_expr} AS reason", "* EXCEPT (consultation_id, was_loaded)"
    )


def orphan_invoice_recovery(
    spark: SparkSession, source_dir: str, legacy_cutoff: date = LEGACY_CUTOFF
) -> DataFrame:
    """Recover the consultation of each unmatched invoice line from its medicine order ids.

    ``consultation_id`` is null unless ``candidates`` is exactly 1.
    """
    sources = SourceFolder(spark, source_dir)
    known_ids = get_consultation_ids(sources)
    output_cols = ("claim_id", "invoice", "invoice_date", "order_id", "order_id_2")
    lines = read_invoice_lines(sources, legacy_cutoff)
    orphans = anti_join(lines, known_ids, ["consultation_id"]).selectExpr(
        *output_cols,
        f"{parse_order_id('order_id')} AS first_order",
        f"{parse_order_id('order_id_2')} AS second_order",
    )
    links = (
        sources["consult_order_map"].selectExpr("order_id", "consultation_id").dropna()
    )
    links = eager_checkpoint(
        semi_join(links, known_ids, ["consultation_id"]).distinct()
    )
    order_stats = links.groupBy("order_id").agg(
        *exprs("count(*) AS n", "min(consultation_id) AS id")
    )
    for prefix in ("first", "second"):
        columns = (
            f"order_id AS {prefix}_order",
            f"n AS {prefix}_links",
            f"id AS {prefix}_candidate",
        )
        orphans = lookup_join(
            orphans, order_stats.selectExpr(*columns), [f"{prefix}_order"]
        )
    orphans = eager_checkpoint(orphans)

    candidate_count = "coalesce(first_links, 0) + coalesce(second_links, 0) - coalesce(common_links, 0)"
    candidate_id = "coalesce(first_candidate, second_candidate)"
    return lookup_join(
        orphans, _count_shared_consultations(orphans, links), _ORDER_ID_COLUMNS
    ).selectExpr(
        *output_cols,
        f"{candidate_count} AS candidates",
        f"IF({candidate_count} = 1, {candidate_id}, NULL) AS consultation_id",
    )


def _count_shared_consultations(orphans: DataFrame, links: DataFrame) -> DataFrame:
    """Count the consultations shared by each pair of orders referenced in ``orphans``.

    Only the order with fewer links is expanded. This avoids join fan-out on a placeholder order
    that is linked to many consultations, however many lines reference it.
    """
    order_pairs = orphans.filter("first_links > 0 AND second_links > 0").selectExpr(
        *_ORDER_ID_COLUMNS,
        "IF(first_links <= second_links, first_order, second_order) AS order_id",
        "IF(first_links <= second_links, second_order, first_order) AS busier_order",
    )
    expanded = skew_join(order_pairs.distinct(), links, ["order_id"]).selectExpr(
        *_ORDER_ID_COLUMNS, "busier_order AS order_id", "consultation_id"
    )
    shared_links = skew_join(expanded, links, ["order_id", "consultation_id"], "semi")
    return shared_links.groupBy(*_ORDER_ID_COLUMNS).agg(
        *exprs("count(*) AS common_links")
    )
