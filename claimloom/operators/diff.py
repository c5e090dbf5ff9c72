"""Change detection between two versions of a table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from claimloom.functions.sql import column_list, exprs, literal, quoted
from claimloom.operators.joins import bucket_join


def find_changed_rows(old: DataFrame, new: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of ``new`` that were added or changed since ``old``.

    ``keys`` must be unique in both. Adds ``change_type`` ('added' or 'changed'), the sorted,
    comma-separated ``changed_columns`` and an ``old`` struct of previous values. The last two are
    null for added rows.
    """
    value_cols = sorted(set(new.columns) - set(keys))
    previous = old.selectExpr(
        *map(quoted, keys), f"struct({column_list(value_cols)}) AS old"
    )
    changed_col_exprs = ", ".join(
        f"IF({quoted(name)} <=> old.{quoted(name)}, NULL, {literal(name)})"
        for name in value_cols
    )
    value_struct = f"struct({column_list(value_cols)})"
    return (
        new.join(previous, list(keys), "left")
        .filter(f"NOT old <=> {value_struct}")
        .selectExpr(
            "*",
            "IF(old IS NULL, 'added', 'changed') AS change_type",
            f"IF(old IS NULL, NULL, concat_ws(',', {changed_col_exprs})) AS changed_columns",
        )
    )


def build_upsert_rows(
    target: DataFrame, rebuilt: DataFrame, updates: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the row to upsert for each key in ``updates``, skipping those current in ``target``.

    A key's ``rebuilt`` row takes precedence. Otherwise the subset of columns in ``updates`` is
    applied to its ``target`` row, if it has one. ``keys`` must be unique in all three inputs.
    ``target`` is scanned once, and is not shuffled if it is bucketed by ``keys``.
    """
    value_cols = [name for name in target.columns if name not in keys]
    update_cols = [name for name in updates.columns if name not in keys]
    value_struct, update_struct = (
        f"struct({column_list(cols)})" for cols in (value_cols, update_cols)
    )

    def build_merge_expr(name: str) -> str:
        fallback = f"_figures.{quoted(name)}" if name in update_cols else quoted(name)
        return f"IF(_rebuilt IS NULL, {fallback}, _rebuilt.{quoted(name)}) AS {quoted(name)}"

    joined = updates.selectExpr(*map(quoted, keys), f"{update_struct} AS _figures")
    for right in (
        target.selectExpr("*", "true AS _stored"),
        rebuilt.selectExpr(*map(quoted, keys), f"{value_struct} AS _rebuilt"),
    ):
        joined = bucket_join(joined, right, keys, "left")
    is_unchanged = (
        f"IF(_rebuilt IS NULL, _stored IS NULL OR _figures <=> {update_struct}, "
        f"_stored IS NOT NULL AND _rebuilt <=> {value_struct})"
    )
    columns = (
        quoted(name) if name in keys else build_merge_expr(name)
        for name in target.columns
    )
    return joined.filter(f"NOT {is_unchanged}").selectExpr(*columns)


def find_changed_keys(old: DataFrame, new: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the distinct ``keys`` whose rows differ between the tables, counting duplicates."""
    signed = old.selectExpr("*", "-1 AS _sign").unionByName(
        new.selectExpr("*", "1 AS _sign")
    )
    net_counts = signed.groupBy(*map(quoted, old.columns)).agg(
        *exprs("sum(_sign) AS _balance")
    )
    return net_counts.filter("_balance <> 0").select(*keys).distinct()
