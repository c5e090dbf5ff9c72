"""As-of join for point-in-time lookups."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from claimloom.functions.sql import column_list
from claimloom.operators.joins import lookup_join


def asof_join(
    df: DataFrame, states: DataFrame, keys: Sequence[str], date_col: str
) -> DataFrame:
    """Add the columns of the key's latest state on or before each row's ``date_col``, or nulls.

    ``states`` must have at most one row per key and date. The distinct lookup dates are unioned
    with the states and forward-filled, which avoids joining each row to every state of its key and
    limits a window partition to two rows per calendar day.
    """
    join_keys = [*keys, date_col]
    value_cols = [name for name in states.columns if name not in join_keys]
    state_structs = states.selectExpr(
        *join_keys, f"struct({column_list(value_cols)}) AS _state"
    )
    lookup_keys = df.selectExpr(*join_keys).distinct()
    window = f"PARTITION BY {column_list(keys)} ORDER BY {date_col}"
    asof_states = (
        state_structs.unionByName(lookup_keys, allowMissingColumns=True)
        .dropna(subset=join_keys)
        .selectExpr("*", f"last_value(_state) IGNORE NULLS OVER ({window}) AS _held")
        .filter("_state IS NULL")
        .selectExpr(*join_keys, "_held.*")
    )
    return lookup_join(df, asof_states, join_keys)
