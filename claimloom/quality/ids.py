"""Referential integrity checks for the source tables."""

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from claimloom.functions.sql import exprs, literal
from claimloom.operators.joins import anti_join, lookup_join
from claimloom.plans.feeds import LEGACY_CUTOFF
from claimloom.sources.catalog import SourceFolder, Tables
from claimloom.sources.store import Store

# Each table's foreign key columns, mapped to the ``table.column`` they reference.
FOREIGN_KEYS = {
    "consultation": {
        "department_id": "org_unit.id",
        "patient_profile_id": "patient_profile.id",
    },
    "discharge": {
        "consultation_id": "consultation.id",
        "old_consultation_id": "consultation.old_consult_id",
    },
    "invoice_line": {
        "consult_id": "consultation.id",
        "old_consult_id": "consultation.old_consult_id",
    },
    "consult_order_map": {
        "consultation_id": "consultation.id",
        "order_id": "medicine_order.id",
    },
    "prescription": {"consult_id": "consultation.id"},
    "insured_member": {"assigned_plan_id": "assigned_plan.id"},
    "assigned_plan": {"payor_id": "org_unit.id", "corporate_id": "org_unit.id"},
}
_REFERENCED_COLUMNS = sorted(
    {
        target
        for foreign_keys in FOREIGN_KEYS.values()
        for target in foreign_keys.values()
    }
)
_FOREIGN_KEY_FIELDS = ["source_table", "source_column"]


def source_validation(
    spark: SparkSession, source_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Count duplicate, null and orphaned rows for every foreign key in the source tables.

    Raises ``SourceError`` if a table or column is missing or has the wrong type. The report is
    stored as ``source_validation`` and the orphaned ids as ``dangling_ids``.
    """
    sources = SourceFolder(spark, source_dir)
    store = Store(spark, store_dir)
    sources.check(
        sorted(
            {*FOREIGN_KEYS, *(target.split(".")[0] for target in _REFERENCED_COLUMNS)}
        )
    )
    orphaned_df = store.publish("dangling_ids", dangling_ids(sources))
    counts_df = reduce(
        DataFrame.union, (_row_counts(name, sources[name]) for name in FOREIGN_KEYS)
    )
    orphan_counts_df = orphaned_df.groupBy(*_FOREIGN_KEY_FIELDS).agg(
        *exprs("sum(row_count) AS dangling_rows")
    )
    return store.publish(
        "source_validation",
        counts_df.join(orphan_counts_df, _FOREIGN_KEY_FIELDS, "left").fillna(0),
    )


def dangling_ids(sources: Tables) -> DataFrame:
    """Return each orphaned ``id`` with its foreign key and ``row_count``, using one anti join."""
    references_df = reduce(
        DataFrame.union,
        (_unpivot_foreign_keys(name, sources[name]) for name in FOREIGN_KEYS),
    )
    parent_key_dfs = []
    for target in _REFERENCED_COLUMNS:
        table, column = target.split(".")
        parent_key_dfs.append(
            sources[table].selectExpr(f"'{target}' AS target", f"{column} AS id")
        )
    counts_df = (
        references_df.dropna()
        .groupBy(*_FOREIGN_KEY_FIELDS, "target", "id")
        .agg(*exprs("count(*) AS row_count"))
    )
    orphaned_df = anti_join(
        counts_df, reduce(DataFrame.union, parent_key_dfs), ["target", "id"]
    )
    return orphaned_df.selectExpr(*_FOREIGN_KEY_FIELDS, "target", "id", "row_count")


def legacy_id_audit(
    spark: SparkSession, source_dir: str, legacy_cutoff: date = LEGACY_CUTOFF
) -> DataFrame:
    """Report whether each legacy id mapping predates the cutoff and how many feed rows use it.

    If ``usable_targets`` is greater than 1, the legacy id's claims are duplicated downstream.
    """
    sources = SourceFolder(spark, source_dir)
    id_mappings_df = (
        sources["consultation"]
        .filter("old_consult_id IS NOT NULL")
        .groupBy("old_consult_id", *exprs("id AS consultation_id"))
        .agg(*exprs("min(ingest_date) AS first_ingest_date"))
        .selectExpr("*", f"first_ingest_date < {literal(legacy_cutoff)} AS usable")
    )
    references = {
        "usable_targets": id_mappings_df.filter("usable").selectExpr("old_consult_id"),
        "discharge_rows": sources["discharge"].selectExpr(
            "old_consultation_id AS old_consult_id"
        ),
        "invoice_rows": sources["invoice_line"].selectExpr("old_consult_id"),
    }
    tagged_dfs = (
        df.selectExpr("*", f"'{kind}' AS kind") for kind, df in references.items()
    )
    counts_df = (
        reduce(DataFrame.union, tagged_dfs)
        .groupBy("old_consult_id")
        .agg(*exprs(*(f"count_if(kind = '{kind}') AS {kind}" for kind in references)))
    )
    return lookup_join(id_mappings_df, counts_df, ["old_consult_id"]).fillna(
        0, list(references)
    )


def _unpivot_foreign_keys(name: str, df: DataFrame) -> DataFrame:
    foreign_keys = FOREIGN_KEYS[name]
    stack_args = ", ".join(
        f"'{column}', '{target}', {column}" for column, target in foreign_keys.items()
    )
    stack_expr = (
        f"stack({len(foreign_keys)}, {stack_args}) AS (source_column, target, id)"
    )
    return df.selectExpr(f"'{name}' AS source_table", stack_expr)


def _row_counts(name: str, df: DataFrame) -> DataFrame:
    key_columns = list(FOREIGN_KEYS[name])
    null_count_exprs = (
        f"coalesce(sum(IF({column} IS NULL, count, 0)), 0) AS {column}"
        for column in key_columns
    )
    totals_df = (
        df.groupBy(*df.columns)
        .count()
        .selectExpr(
            "coalesce(sum(count), 0) AS row_count",
            "count(*) AS distinct_rows",
            *null_count_exprs,
        )
    )
    return totals_df.unpivot(
        ["row_count", "distinct_rows"], key_columns, "source_column", "null_rows"
    ).selectExpr(
        f"'{name}' AS source_table",
        "source_column",
        "row_count",
        "row_count - distinct_rows AS repeated_rows",
        "null_rows",
    )
