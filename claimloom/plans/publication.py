"""Publish the derived tables to fixed paths for dashboards and other plain Parquet readers."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from claimloom.files import Folder
from claimloom.functions.sql import literal
from claimloom.plans.warehouse import TABLE_DEPENDENCIES, Warehouse, to_storage_columns
from claimloom.sources.outlets import PublishTarget
from claimloom.sources.store import Store

PUBLISHED_FOLDER = "published"
RETIRED_FOLDER = "_retired"


def publish_dashboards(
    spark: SparkSession, source_dir: str, store_dir: str
) -> DataFrame:
    """Copy each table to ``published/<name>`` in the store, then vacuum superseded data.

    Returns each table's row count as seen by an external reader and the number of superseded data
    files remaining. Those files belong to earlier runs; ``superseded_folders`` lists their folders.
    """
    warehouse = Warehouse.open(spark, source_dir, store_dir)
    tables = {
        name: to_storage_columns(name, warehouse.table(name))
        for name in TABLE_DEPENDENCIES
    }
    for name, df in tables.items():
        get_publish_target(warehouse.store, PUBLISHED_FOLDER, name).publish(df)
    counts_df = reduce(
        DataFrame.union, (_vacuum_and_count(warehouse.store, name) for name in tables)
    )
    # Materialize the six summary rows now, because the next publish replaces the underlying files.
    return spark.createDataFrame(counts_df.toArrow())


def superseded_folders(spark: SparkSession, store_dir: str) -> DataFrame:
    """Vacuum this run's superseded data and list folders from earlier runs that can be deleted."""
    folders = [(folder.path,) for folder in vacuum_store(Store(spark, store_dir))]
    return spark.createDataFrame(folders, "folder string")


def get_publish_target(store: Store, area: str, name: str) -> PublishTarget:
    """Return the publish target for the fixed path ``<area>/<name>`` in the store."""
    root = Folder(store.spark, store.path)
    return PublishTarget(root / area / name, root / RETIRED_FOLDER / area / name)


def vacuum_store(store: Store) -> list[Folder]:
    """Delete superseded data written by this run and return superseded folders of earlier runs."""
    root = Folder(store.spark, store.path)
    remaining_folders = [
        folder for table in store.tables() for folder in table.expire()
    ]
    for area in (root / RETIRED_FOLDER).names():
        for name in (root / RETIRED_FOLDER / area).names():
            remaining_folders += get_publish_target(store, area, name).free()
    return remaining_folders


def _vacuum_and_count(store: Store, name: str) -> DataFrame:
    target = get_publish_target(store, PUBLISHED_FOLDER, name)
    remaining_folders = target.free() + (
        store[name].expire() if store[name].exists() else []
    )
    file_count = sum(
        file.endswith(".parquet")
        for folder in remaining_folders
        for file in folder.names()
    )
    return store.spark.read.parquet(target.folder.path).selectExpr(
        f"{literal(name)} AS table_name",
        "count(*) AS row_count",
        "count(DISTINCT consultation_id) AS consultations",
        f"{file_count}L AS superseded_files",
    )
