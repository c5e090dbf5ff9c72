"""Access to the source tables stored in a folder."""

from collections.abc import Iterable, Iterator, Mapping
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from claimloom.functions.sql import literal
from claimloom.sources.schemas import SCHEMAS

Tables = Mapping[str, DataFrame]


class SourceError(ValueError):
    """Raised when the input does not have the expected tables, columns or types."""


class SourceFolder(Tables):
    """A mapping of source tables by name, each loaded lazily from ``<folder>/<name>.parquet``.

    Transformations accept any mapping from table names to DataFrames, so tables stored in a catalog
    or elsewhere can be passed as a plain ``dict``.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._folder = str(folder).rstrip("/")
        self._opened: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._opened:
            self._opened[name] = self._spark.read.schema(SCHEMAS[name]).parquet(
                self._path(name)
            )
        return self._opened[name]

    def __iter__(self) -> Iterator[str]:
        return iter(SCHEMAS)

    def __len__(self) -> int:
        return len(SCHEMAS)

    def check(self, names: Iterable[str] = SCHEMAS) -> None:
        """Raise a ``SourceError`` listing every missing table, missing column and type mismatch.

        Reading with a declared schema would silently turn a missing column into nulls.
        """
        errors = [error for name in names for error in self._problems(name)]
        if errors:
            raise SourceError("; ".join(errors))

    def _problems(self, name: str) -> Iterator[str]:
        try:
            actual_types = dict(self._spark.read.parquet(self._path(name)).dtypes)
        except AnalysisException as error:
            yield f"table {name} cannot be read from {self._path(name)} ({error.getCondition()})"
            return
        for field in SCHEMAS[name]:
            expected_type = field.dataType.simpleString()
            if field.name not in actual_types:
                yield f"column {name}.{field.name} is missing"
            elif actual_types[field.name] != expected_type:
                yield f"column {name}.{field.name} is {actual_types[field.name]}, not {expected_type}"

    def _path(self, name: str) -> str:
        return f"{self._folder}/{name}.parquet"


def row_counts(tables: Tables) -> dict[str, int]:
    """Return each table's row count. For unfiltered Parquet tables, only the footers are read."""
    return _aggregate_per_table(tables, "count(*)")


def content_digests(tables: Tables) -> dict[str, str]:
    """Return a checksum of each table that depends on every value but not on row order."""
    # Hashing the columns directly would skip nulls and miss a value moving to an adjacent column.
    row_hash = "CAST(xxhash64(to_json(struct(*))) AS decimal(20, 0))"
    return _aggregate_per_table(tables, f"string(coalesce(sum({row_hash}), 0))")


def _aggregate_per_table(tables: Tables, agg_expr: str) -> dict:
    agg_dfs = [df.selectExpr(literal(name), agg_expr) for name, df in tables.items()]
    return dict(reduce(DataFrame.union, agg_dfs).collect()) if agg_dfs else {}
