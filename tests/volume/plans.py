"""Query plan helpers for checking what a job would shuffle on large tables."""

import io
import re
from contextlib import contextmanager, redirect_stdout

import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from claimloom.session import applied
from claimloom.sources.catalog import SourceFolder

# Shuffle columns of the partial aggregation that collects strings per consultation.
COLLECTED_STRING_COLUMNS = ("consultation_id", "buf")

_SMALL_LOOKUP_TABLES = ("assigned_plan", "org_unit", "insurer_alias", "code_repair")


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan, including the details of each operator."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def count_shuffled_rows(df: DataFrame) -> float:
    """Execute ``df`` and return the total number of shuffled rows, to three significant digits."""
    df.collect()
    return sum(
        map(
            float,
            re.findall(
                r"ShuffleQueryStage.*rowCount=([\d.E+]+)", get_physical_plan(df)
            ),
        )
    )


def count_shuffles_with_columns(shuffles: list[set[str]], *columns: str) -> int:
    """Count the shuffles whose input includes all the given columns."""
    return sum(shuffle_columns.issuperset(columns) for shuffle_columns in shuffles)


@contextmanager
def recorded_shuffles(spark: SparkSession):
    """Record the input columns of each shuffle planned for a write, broadcasting only the lookup tables."""
    shuffles = []
    original_read = SourceFolder.__getitem__

    def read_with_broadcast_hint(sources, name):
        df = original_read(sources, name)
        return df.hint("broadcast") if name in _SMALL_LOOKUP_TABLES else df

    def wrap_write(original_write):
        def record_and_write(target, *args, **kwargs):
            df = target if isinstance(target, DataFrame) else target._df
            for inputs in re.findall(
                r"\) Exchange\nInput (.*)", get_physical_plan(df.select("*"))
            ):
                shuffles.append(set(re.findall(r"(\w+)#", inputs)))
            return original_write(target, *args, **kwargs)

        return record_and_write

    write_methods = {"parquet": DataFrameWriter, "saveAsTable": DataFrameWriter}
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    with pytest.MonkeyPatch.context() as patcher, applied(spark, settings):
        patcher.setattr(SourceFolder, "__getitem__", read_with_broadcast_hint)
        for method_name, cls in (
            write_methods | {"checkpoint": type(spark.range(0))}
        ).items():
            patcher.setattr(cls, method_name, wrap_write(getattr(cls, method_name)))
        yield shuffles
