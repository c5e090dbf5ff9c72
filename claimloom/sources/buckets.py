"""Read and write bucketed Parquet folders, so that joins on the bucket key avoid a shuffle.

Spark only gets bucketing metadata from the catalog, so each read or write registers a temporary
table. The table is external, so dropping it leaves the data files intact.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from claimloom.functions.sql import column_list, literal


def default_bucket_count(spark: SparkSession) -> int:
    """Return the number of shuffle partitions, capped at Spark's maximum bucket count."""
    conf_keys = (
        "spark.sql.shuffle.partitions",
        "spark.sql.sources.bucketing.maxBuckets",
    )
    return min(int(spark.conf.get(conf_key)) for conf_key in conf_keys)


def write_bucketed(
    df: DataFrame, path: str, keys: Sequence[str], num_buckets: int
) -> None:
    """Write one file per bucket, sorted by ``keys``."""
    write_bucketed_without_shuffle(
        df.repartition(num_buckets, *keys), path, keys, num_buckets
    )


def write_bucketed_without_shuffle(
    df: DataFrame, path: str, keys: Sequence[str], num_buckets: int
) -> None:
    """Write sorted buckets without a shuffle. Each task writes a file per bucket in its data."""
    writer = df.write.bucketBy(num_buckets, *keys).sortBy(*keys)
    with _temporary_table(df.sparkSession) as table_name:
        writer.saveAsTable(table_name, "parquet", path=path, compression="zstd")


def read_bucketed(
    spark: SparkSession,
    path: str,
    schema: StructType,
    keys: Sequence[str],
    num_buckets: int,
) -> DataFrame:
    """Read the output of ``write_bucketed``, exposing its bucketing to the planner."""
    with _temporary_table(spark) as table_name:
        spark.sql(
            f"CREATE TABLE {table_name} ({schema.toNullable().toDDL()}) USING parquet "
            f"CLUSTERED BY ({column_list(keys)}) SORTED BY ({column_list(keys)}) "
            f"INTO {num_buckets} BUCKETS LOCATION {literal(path)}"
        )
        # A union preserves bucketing only if the columns are not qualified by the table name.
        return spark.table(table_name).toDF(*schema.names)


@contextmanager
def _temporary_table(spark: SparkSession) -> Iterator[str]:
    table_name = f"spark_catalog.default.claimloom_{uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
