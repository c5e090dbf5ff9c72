"""Materialise intermediate results so that they survive executor loss.

Results are written to the shared folder configured in ``spark.checkpoint.dir``. Only a local
session may leave that unset, in which case it gets its own temporary folder.
"""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from pathlib import Path
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession

from claimloom.files import Folder
from claimloom.session import use_query_settings, use_write_settings
from claimloom.sources.buckets import (
    read_bucketed,
    default_bucket_count,
    write_bucketed,
)

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# Scratch folders created so far by the currently running step.
_STEP_FOLDERS: ContextVar[list[str]] = ContextVar("step_folders")


def eager_checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` eagerly to truncate lineage and avoid recomputation on reuse."""
    _checkpoint_folder(rows.sparkSession)
    with use_query_settings(rows.sparkSession):
        return rows.checkpoint()


def checkpoint_and_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Return the checkpointed DataFrame and its row count."""
    checkpointed_df = eager_checkpoint(rows)
    return checkpointed_df, checkpointed_df.count()


def spill_to_parquet(rows: DataFrame, *partition_cols: str) -> DataFrame:
    """Like ``eager_checkpoint``, but via Parquet, so the planner gets accurate size statistics.

    Iterative self-joins need this: a checkpoint inherits its plan's size estimate, and those
    estimates multiply with each iteration. The output is partitioned by ``partition_cols``, so
    filters on those columns benefit from partition pruning.
    """
    spark = rows.sparkSession
    return _write_and_read_parquet(
        rows, create_scratch_folder(spark, "rows"), spark, *partition_cols
    )


def spill_bucketed(rows: DataFrame, *keys: str) -> DataFrame:
    """Like ``spill_to_parquet``, but bucketed so that joins on ``keys`` do not shuffle the result.

    The keys must not be heavily skewed.
    """
    spark = rows.sparkSession
    path = (Folder(spark, create_scratch_folder(spark, "rows")) / "data").full_path()
    num_buckets = default_bucket_count(spark)
    with use_write_settings(spark):
        write_bucketed(rows, path, keys, num_buckets)
    return read_bucketed(spark, path, rows.schema, keys, num_buckets)


def run_step_and_spill(step: Callable[..., DataFrame], *args: object) -> DataFrame:
    """Run ``step``, spill its result to Parquet and delete its intermediate scratch tables."""
    folders: list[str] = []
    token = _STEP_FOLDERS.set(folders)
    try:
        rows = step(*args)
    finally:
        _STEP_FOLDERS.reset(token)
    spilled_df = spill_to_parquet(rows)
    for folder in folders:
        Folder(rows.sparkSession, folder).remove_if_own()
    return spilled_df


@contextmanager
def briefly_spilled(
    rows: DataFrame, reader: SparkSession | None = None
) -> Iterator[DataFrame]:
    """Like ``spill_to_parquet``, but delete the table on exit. Intended for long-running jobs.

    The table is read back by the ``reader`` session, which defaults to the session of ``rows``.
    """
    spark = reader or rows.sparkSession
    with Folder(spark, _checkpoint_folder(spark)).brief_folder("rows") as folder:
        yield _write_and_read_parquet(rows, folder.path, spark)


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create a folder that all executors can access and that lasts as long as the application."""
    folder = Folder(spark, _checkpoint_folder(spark)).new_temporary_folder(purpose)
    _STEP_FOLDERS.get([]).append(folder)
    return folder


def _write_and_read_parquet(
    rows: DataFrame, folder: str, reader: SparkSession, *partition_cols: str
) -> DataFrame:
    with use_write_settings(rows.sparkSession):
        rows.write.parquet(f"{folder}/data", partitionBy=list(partition_cols) or None)
    return reader.read.schema(rows.schema).parquet(f"{folder}/data")


def _checkpoint_folder(spark: SparkSession) -> str:
    """Return this application's subfolder of the shared checkpoint folder, setting it if needed."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    current_dir = sc.getCheckpointDir()
    if current_dir and (
        not configured_dir or urlparse(configured_dir).path in current_dir
    ):
        return current_dir
    base_dir = configured_dir or _create_local_temp_folder(spark)
    sc.setCheckpointDir(base_dir)
    return sc.getCheckpointDir()


def _create_local_temp_folder(spark: SparkSession) -> str:
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
        )
    return Folder(spark, Path(tempfile.gettempdir()).as_uri()).new_temporary_folder(
        "claimloom"
    )
