"""Shared infrastructure for the streaming jobs: file sources, table sinks and batch commits.

A job's checkpoint is stored alongside its tables, and each table write is labelled with its batch
id. When Spark replays a batch after a restart, writes that were already committed are skipped, so
rows are neither lost nor duplicated.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.streaming import DataStreamReader

from claimloom.plans.feeds import LEGACY_CUTOFF
from claimloom.scratch import briefly_spilled
from claimloom.session import STATE_STORE_SETTINGS, applied, get_unset_settings
from claimloom.sources.catalog import Tables
from claimloom.sources.schemas import SCHEMAS
from claimloom.sources.store import Store, Table

BatchHandler = Callable[[DataFrame, str], None]


@dataclass(frozen=True)
class Streams:
    """Configures and runs streaming jobs.

    Files for a table land in ``<landing_dir>/<table>``; lookup tables come from ``static``. A job
    stops once it has processed all available files, unless it is given a trigger ``interval`` (such
    as '1 minute') at which to poll for more. ``files_per_batch`` limits the batch size, and with it
    the load that one hot key can put on a task.

    Spark fixes the number of state partitions when a job first starts. Choose ``state_partitions``
    for the eventual state size; the default is the session's shuffle partitions.
    """

    landing_dir: str
    static: Tables
    store: Store
    files_per_batch: int = 500
    interval: str | None = None
    state_partitions: int | None = None
    legacy_cutoff: date = LEGACY_CUTOFF

    def reader(self) -> DataStreamReader:
        """Return a reader that takes up to ``files_per_batch`` files per trigger, of any age."""
        reader = self.store.spark.readStream
        return reader.options(
            maxFilesPerTrigger=self.files_per_batch, maxFileAge="36500d"
        )

    def arriving(self, table_name: str) -> DataFrame:
        """Read a source table's Parquet files as a stream."""
        return (
            self.reader()
            .schema(SCHEMAS[table_name])
            .parquet(f"{self.landing_dir}/{table_name}")
        )

    def keep_current(
        self, name: str, agg_df: DataFrame, keys: Sequence[str]
    ) -> DataFrame:
        """Upsert each batch of streaming aggregate updates into a table, and return its rows."""
        table = self.store[name]

        def upsert_batch(updates: DataFrame, label: str) -> None:
            if table.written_by(label):
                # The aggregation state advances only if the batch is consumed.
                updates.count()
            else:
                table.upsert(updates, keys, label)

        self._run(name, agg_df, "update", upsert_batch)
        return table.read()

    def process(
        self,
        name: str,
        stream_df: DataFrame,
        handler: BatchHandler,
        prepare: Callable[[DataFrame], DataFrame] = lambda batch: batch,
    ) -> None:
        """Call ``handler`` with each prepared batch of ``stream_df`` and the label for its writes.

        Each batch is materialized so that Spark knows its size. A small batch is therefore
        broadcast when joined with stored history, and the history is not shuffled. Lookups belong
        in ``prepare``, which can first filter a static table to the batch's keys; a stream-static
        join would shuffle the whole table for every batch.
        """

        def materialize_and_handle(batch: DataFrame, label: str) -> None:
            with briefly_spilled(prepare(batch), self.store.spark) as materialized:
                handler(materialized, label)

        self._run(name, stream_df, "append", materialize_and_handle)

    def _run(
        self, name: str, stream_df: DataFrame, output_mode: str, handler: BatchHandler
    ) -> None:
        def handle_batch(batch: DataFrame, batch_id: int) -> None:
            # Readers have had one trigger interval to finish with data the last batch superseded.
            for table in self.store.tables():
                if table.written_by(f"batch-{batch_id - 1}"):
                    table.expire()
            handler(batch, f"batch-{batch_id}")

        writer = (
            stream_df.writeStream.outputMode(output_mode)
            .option("checkpointLocation", f"{self.store.path}/_progress/{name}")
            .foreachBatch(handle_batch)
        )
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        settings = get_unset_settings(self.store.spark, STATE_STORE_SETTINGS)
        if self.state_partitions:
            settings["spark.sql.shuffle.partitions"] = str(self.state_partitions)
        with applied(self.store.spark, settings):
            query = writer.trigger(**trigger).start()
        try:
            query.awaitTermination()
        finally:
            query.stop()
        if not self.store[name].exists():
            handler(
                self.store.spark.createDataFrame([], stream_df.schema), "no-files-yet"
            )


def increment_counts(
    table: Table, df: DataFrame, count_column: str, label: str
) -> None:
    """Add the row counts of ``df``, grouped by all its columns, to the stored ``count_column``."""
    keys = df.columns
    counts = df.selectExpr(*keys, f"1L AS {count_column}")
    if table.exists():
        counts = counts.unionByName(table.read(matching=df))
    table.upsert(
        counts.groupBy(*keys).agg(expr(f"sum({count_column}) AS {count_column}")),
        keys,
        label,
    )


def deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Drop duplicate rows across the entire stream, without a watermark.

    The state store keeps only a SHA-256 of each row, which is also added as ``row_digest``.
    """
    hashed_df = stream_df.selectExpr(
        "*", "unhex(sha2(to_json(struct(*)), 256)) AS row_digest"
    )
    return hashed_df.dropDuplicates(["row_digest"])
