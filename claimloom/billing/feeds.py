"""Readers for the discharge and invoice line feeds, as used by the billing jobs.

Exact duplicate rows come from repeated loads, not separate claims, so they are dropped. Unlike in
the reconciled table, the feeds are not joined, so multiple rows in one feed never fan out the
other's amounts.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from claimloom.functions.sql import exprs
from claimloom.functions.text import trim_whitespace
from claimloom.operators.joins import lookup_join
from claimloom.operators.reconcile import remap_legacy_ids
from claimloom.plans.feeds import (
    APPROVED_AMOUNT,
    BILLED_AMOUNT,
    legacy_id_map,
    stack_feeds,
)
from claimloom.sources.catalog import Tables

_AMOUNT_BY_FEED = {"discharge": APPROVED_AMOUNT, "invoice_line": BILLED_AMOUNT}


def read_billing_feeds(
    sources: Tables, legacy_cutoff: date, feeds: Sequence[str] = tuple(_AMOUNT_BY_FEED)
) -> DataFrame:
    """Return deduplicated feed rows with legacy ids remapped and the approved or billed ``amount``.

    A row whose legacy id maps to several consultations is emitted once for each. ``is_copy`` is
    true for all but the lowest consultation id.
    """
    deduped_feeds = {
        name: sources[name]
        .distinct()
        .selectExpr("*", f"{_AMOUNT_BY_FEED[name]} AS amount")
        for name in feeds
    }
    id_map = legacy_id_map(sources["consultation"], legacy_cutoff)
    first_ids = id_map.groupBy("legacy_id").agg(*exprs("min(current_id) AS first_id"))
    id_map = lookup_join(id_map, first_ids, ["legacy_id"])
    return remap_legacy_ids(
        stack_feeds(deduped_feeds, feeds), id_map, "consultation_id"
    ).selectExpr(
        "* EXCEPT (first_id)", "coalesce(consultation_id > first_id, false) AS is_copy"
    )


def read_invoice_lines(sources: Tables, legacy_cutoff: date) -> DataFrame:
    """Read only the invoice line feed; see ``read_billing_feeds``."""
    return read_billing_feeds(sources, legacy_cutoff, ["invoice_line"])


def get_consultation_ids(sources: Tables) -> DataFrame:
    """Return the ``consultation_id`` of every loaded consultation version."""
    return sources["consultation"].selectExpr("id AS consultation_id")


def parse_order_id(text: str) -> str:
    """Build an expression that parses '123', '#123' or '123.0' as an order id; null if invalid."""
    digits = (
        rf"regexp_extract({trim_whitespace(text)}, r'^#?([0-9]{{1,18}})(?:\.0)?\z')"
    )
    return f"bigint(nullif({digits}, ''))"
