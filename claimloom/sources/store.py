"""Versioned Parquet tables with atomic commits.

Spark's overwrite mode empties a table before it writes, and plain Parquet has no upsert. Here every
write goes to a new subfolder (a part), and a numbered manifest, written last, lists the parts that
make up the table. An interrupted write is never visible, and earlier versions remain readable until
``expire`` is called.

A table supports one writer at a time. A write can carry a label, such as a run or batch id, that
acts as an idempotency key: retrying the latest write with the same label is a no-op, which makes
restarts safe.
"""

import json
from bisect import bisect_left
from collections.abc import Sequence
from functools import cached_property, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit
from pyspark.sql.types import BooleanType, StructType

from claimloom.files import Folder
from claimloom.operators.joins import bucket_join, semi_join, anti_join, lookup_join
from claimloom.operators.skipping import id_range_predicate, bloom_prefilter
from claimloom.scratch import create_scratch_folder
from claimloom.session import use_write_settings
from claimloom.sources.buckets import (
    read_bucketed,
    default_bucket_count,
    write_bucketed,
    write_bucketed_without_shuffle,
)

# This many parts of similar size are compacted into one, which keeps the number of subfolders low.
COMPACTION_THRESHOLD = 8
# Deltas above this on-disk size can hold too many keys to broadcast, whatever Spark estimates.
_SMALL_KEY_SET_BYTES = 1 << 20
# Data above this on-disk size is Bloom-filtered before a join, so most rows avoid the shuffle.
_PREFILTER_THRESHOLD_BYTES = 4 << 20


class _Part(NamedTuple):
    folder: str
    size: int
    buckets: int = 0


class _Manifest(NamedTuple):
    schema: dict
    keys: list[str]
    parts: list[_Part]
    label: str | None
    note: dict | None = None
    grouping: tuple[list[str], int] | None = None


class Table:
    """A versioned Parquet table."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._folder = Folder(spark, path)

    def version(self) -> int:
        """Return the number of committed writes, or 0 if the table does not exist yet."""

        def is_missing(version: int) -> bool:
            return not self._folder.has(_manifest_name(version))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return bisect_left(
            range(1, upper_bound), True, lo=upper_bound // 2, key=is_missing
        )

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return self._folder.has(_manifest_name(1))

    def written_by(self, label: str | None) -> bool:
        """Return whether the latest write was committed with ``label``."""
        return label is not None and self.exists() and self._manifest().label == label

    def note(self) -> dict | None:
        """Return the metadata recorded by the latest write, such as the lineage of its rows."""
        return self._manifest().note

    def folders(self) -> list[str]:
        """Return the current version's Parquet folders. After ``replace`` there is only one."""
        return [f"{self._folder.path}/{part.folder}" for part in self._manifest().parts]

    def read(
        self, version: int | None = None, *, matching: DataFrame | None = None
    ) -> DataFrame:
        """Read the table at its current version, or at an earlier ``version``.

        ``matching`` holds key values; only rows with those keys are merged and returned. If its
        first column is an id, data skipping avoids reading file sections that hold only other ids.
        """
        manifest = self._manifest(version)
        rows = self._newest_rows(manifest, manifest.parts, matching)
        return (
            rows.filter("_removed IS NULL").drop("_removed") if manifest.keys else rows
        )

    def replace(
        self,
        rows: DataFrame,
        label: str | None = None,
        *,
        key: str = "",
        grouped_by: str = "",
        note: dict | None = None,
    ) -> None:
        """Overwrite the table with ``rows``.

        Pass a ``key`` for later upserts if it is never null and has few rows per value. The table
        is then bucketed by it, so reads never shuffle it, however many rows have changed.

        Otherwise, if most rows are already partitioned by a column, pass it as ``grouped_by``. The
        files preserve that layout for ``read_grouped`` without a shuffle, so the column may be
        skewed or contain nulls.
        """
        if not self.written_by(label):
            version = self.version()
            keys = [key] if key else []
            num_buckets = default_bucket_count(self._spark)
            schema = rows.schema.jsonValue()
            grouping = ([grouped_by], num_buckets) if grouped_by and not key else None
            parts = [self._write(rows, keys, num_buckets if key else 0, grouping)]
            self._commit(version, _Manifest(schema, keys, parts, label, note, grouping))

    def read_grouped(self) -> DataFrame | None:
        """Read the table as a bucketed scan, or return None if the latest write was not grouped."""
        manifest = self._manifest()
        if not manifest.grouping:
            return None
        path = (self._folder / manifest.parts[0].folder).full_path()
        schema = StructType.fromJson(manifest.schema)
        return read_bucketed(self._spark, path, schema, *manifest.grouping)

    def append(self, rows: DataFrame, label: str | None = None) -> None:
        """Append ``rows`` to the table."""
        self._add(rows, _Manifest(rows.schema.jsonValue(), [], [], label))

    def upsert(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        label: str | None = None,
        *,
        clear: DataFrame | None = None,
        note: dict | None = None,
    ) -> None:
        """Replace all stored rows for each key in ``rows``, without rewriting the others.

        ``keys`` are columns or expressions. A key may have several rows, and key matching is
        null-safe. ``clear`` holds the key columns of additional rows to delete.
        """
        manifest = _Manifest(rows.schema.jsonValue(), list(keys), [], label, note)
        if clear is not None:
            tombstones = clear.selectExpr("*", "true AS _removed")
            rows = rows.select("*").unionByName(tombstones, allowMissingColumns=True)
        self._add(rows, manifest)

    def expire(self) -> list[Folder]:
        """Delete the superseded folders written by this run, and return those from earlier runs."""
        unreferenced = set(self._folder.names()) - {
            part.folder for part in self._manifest().parts
        }
        folders = (
            self._folder / name
            for name in sorted(unreferenced)
            if name.startswith("data-")
        )
        return [folder for folder in folders if not folder.remove_if_own()]

    def _add(self, rows: DataFrame, manifest: _Manifest) -> None:
        if self.written_by(manifest.label):
            return
        version = self.version()
        previous = self._manifest(version) if version else manifest
        if (
            len(previous.parts) > 1 or previous.keys
        ) and previous.keys != manifest.keys:
            raise ValueError(
                f"{self._folder.path} has the keys {previous.keys}, not {manifest.keys}"
            )
        if _column_types(previous) != _column_types(manifest):
            raise ValueError(
                f"{self._folder.path} has the columns {_column_types(previous)}"
            )

        manifest = manifest._replace(schema=previous.schema)
        num_buckets = previous.parts[0].buckets if previous.parts else 0
        parts = [*previous.parts, self._write(rows, manifest.keys, num_buckets)]
        # Compact a part only once later parts add up to its size, so small writes stay cheap.
        for start, oldest_part in enumerate(parts[: 1 - COMPACTION_THRESHOLD]):
            if oldest_part.size <= sum(part.size for part in parts[start + 1 :]):
                compacted = self._newest_rows(manifest, parts[start:])
                parts[start:] = [
                    self._write(compacted, manifest.keys, oldest_part.buckets)
                ]
                break
        self._commit(version, manifest._replace(parts=parts))

    def _newest_rows(
        self, manifest: _Manifest, parts: list[_Part], matching: DataFrame | None = None
    ) -> DataFrame:
        """Merge ``parts``, dropping rows superseded by a later part and keeping tombstones."""
        is_bucketed = parts[0].buckets > 0
        range_predicate = id_range_predicate(matching)

        def filter_matching(rows: DataFrame) -> DataFrame:
            if matching is None:
                return rows
            if is_bucketed:
                return bucket_join(
                    rows.filter(range_predicate), matching, manifest.keys, "semi"
                )
            rows = rows.filter(range_predicate)
            if parts[0].size > _PREFILTER_THRESHOLD_BYTES and set(
                matching.dtypes
            ) <= set(rows.dtypes):
                rows = bloom_prefilter(rows, matching, matching.columns)
            return semi_join(rows, matching, matching.columns, nulls_match=True)

        base, *deltas = (self._scan(manifest, part) for part in parts)
        if not (deltas and manifest.keys):
            return filter_matching(reduce(DataFrame.union, deltas, base))
        if is_bucketed:
            retained = [filter_matching(base)]
            for delta in deltas:
                retained = [
                    bucket_join(rows, delta, manifest.keys, "anti") for rows in retained
                ]
                retained.append(filter_matching(delta))
            return reduce(
                DataFrame.union, (rows.select(base.columns) for rows in retained)
            )

        delta_bytes = sum(part.size for part in parts[1:])

        def with_join_hint(keys: DataFrame) -> DataFrame:
            return keys if delta_bytes <= _SMALL_KEY_SET_BYTES else keys.hint("merge")

        key = expr(f"struct({', '.join(manifest.keys)})")
        indexed_deltas = (
            scan.withColumn("_part", lit(i)) for i, scan in enumerate(deltas)
        )
        delta_rows = filter_matching(
            reduce(DataFrame.union, indexed_deltas)
        ).withColumn("_key", key)
        base_rows = filter_matching(base).withColumn("_key", key)
        if matching is None and parts[0].size > max(
            _PREFILTER_THRESHOLD_BYTES, 2 * delta_bytes
        ):
            retained = anti_join(
                bloom_prefilter(base_rows, delta_rows, ["_key"]),
                with_join_hint(delta_rows),
                ["_key"],
            )
            retained = retained.union(
                bloom_prefilter(base_rows, delta_rows, ["_key"], "anti")
            )
        else:
            retained = anti_join(base_rows, with_join_hint(delta_rows), ["_key"])
        if len(deltas) > 1:
            latest_parts = delta_rows.groupBy("_key").agg(expr("max(_part) AS _newest"))
            delta_rows = lookup_join(
                delta_rows, with_join_hint(latest_parts), ["_key"]
            ).filter("_part = _newest")
        return retained.select(base.columns).union(delta_rows.select(base.columns))

    def _scan(self, manifest: _Manifest, part: _Part) -> DataFrame:
        schema = StructType.fromJson(manifest.schema)
        path = (self._folder / part.folder).full_path()
        if manifest.keys:
            schema.add("_removed", BooleanType())
        if part.buckets:
            return read_bucketed(self._spark, path, schema, manifest.keys, part.buckets)
        return self._spark.read.schema(schema).parquet(path)

    def _write(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        num_buckets: int = 0,
        grouping: tuple | None = None,
    ) -> _Part:
        folder = self._folder.new_folder("data")
        with use_write_settings(rows.sparkSession):
            if num_buckets:
                write_bucketed(rows, folder.full_path(), keys, num_buckets)
            elif grouping:
                write_bucketed_without_shuffle(rows, folder.full_path(), *grouping)
            else:
                # Sorting lets selective key lookups skip most Parquet pages.
                sorted_rows = rows.sortWithinPartitions(expr(keys[0])) if keys else rows
                sorted_rows.write.parquet(folder.path, compression="zstd")
        return _Part(folder.name, folder.size(), num_buckets)

    def _commit(self, previous_version: int, manifest: _Manifest) -> None:
        name = _manifest_name(previous_version + 1)
        self._folder.publish_text(name, json.dumps(manifest._asdict()))

    def _manifest(self, version: int | None = None) -> _Manifest:
        name = _manifest_name(self.version() if version is None else version)
        if not self._folder.has(name):
            raise FileNotFoundError(
                f"no such table or version: {self._folder.path}/{name}"
            )
        manifest = _Manifest(**json.loads(self._folder.read_text(name)))
        return manifest._replace(parts=[_Part(*part) for part in manifest.parts])


class Store:
    """A folder of tables. Without a path, uses a scratch folder deleted on application exit."""

    def __init__(self, spark: SparkSession, path: str | None = None) -> None:
        self.spark = spark
        self.is_scratch = path is None
        self._given_path = str(path).rstrip("/")

    @cached_property
    def path(self) -> str:
        """The root path of the tables."""
        return (
            create_scratch_folder(self.spark, "store")
            if self.is_scratch
            else self._given_path
        )

    def __getitem__(self, name: str) -> Table:
        return Table(self.spark, f"{self.path}/{name}")

    def tables(self) -> list[Table]:
        """Return all existing tables."""
        return [
            self[name]
            for name in Folder(self.spark, self.path).names()
            if self[name].exists()
        ]

    def publish(self, name: str, rows: DataFrame) -> DataFrame:
        """Overwrite a table with ``rows`` and read it back."""
        table = self[name]
        table.replace(rows)
        return table.read()


def _manifest_name(version: int) -> str:
    return f"_version-{version:08d}.json"


def _column_types(manifest: _Manifest) -> dict[str, str]:
    return {
        field.name: field.dataType.simpleString()
        for field in StructType.fromJson(manifest.schema)
    }
