"""Access to the six derived tables, read from the store if materialized and computed otherwise."""

from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from claimloom.plans.claims import latest_claims
from claimloom.plans.consultations import consultation_overview, whole_overview
from claimloom.plans.diagnoses import clean_codes, distinct_diagnoses
from claimloom.plans.feeds import (
    IS_SUCCESSFUL,
    LEGACY_CUTOFF,
    spill_partitioned_by_feed,
    join_feeds,
    rebase_feeds,
)
from claimloom.plans.flags import (
    FLAG_COLUMNS,
    FLAG_INPUT_COLUMNS,
    flag_claims,
    format_flag_report,
    screening_events,
    with_flags,
)
from claimloom.plans.master import INSURER_HEADER, attach_claims, build_master_table
from claimloom.scratch import eager_checkpoint, spill_to_parquet
from claimloom.sources.catalog import SourceFolder, Tables, content_digests, row_counts
from claimloom.sources.store import Store

RECONCILED_TABLE = "discharge_and_invoice"
OVERVIEW_TABLE = "consult_and_order"
CLAIMS_TABLE = "consultation_claims"
FLAGS_TABLE = "fraud_flagging"
MASTER_TABLE = "master_table"
CODES_TABLE = "clean_diagnosis_codes"

# Derived tables in topological order, each mapped to the derived tables it reads.
TABLE_DEPENDENCIES = {
    RECONCILED_TABLE: (),
    OVERVIEW_TABLE: (RECONCILED_TABLE,),
    CLAIMS_TABLE: (OVERVIEW_TABLE, RECONCILED_TABLE),
    FLAGS_TABLE: (CLAIMS_TABLE,),
    MASTER_TABLE: (CLAIMS_TABLE, FLAGS_TABLE),
    CODES_TABLE: (RECONCILED_TABLE,),
}

# These tables have one or two rows per consultation and no null ids, so they can be bucketed by id.
_BUCKETED_TABLES = (OVERVIEW_TABLE, CLAIMS_TABLE, FLAGS_TABLE, MASTER_TABLE)

# Skew threshold: the most reconciled rows per consultation to reduce to a latest claim in one task.
_ROWS_IN_ONE_TASK = 10_000

# Small, manually maintained lookup tables that are edited in place.
_SHEET_TABLES = ("assigned_plan", "org_unit", "insurer_alias", "code_repair")


class StaleTableError(RuntimeError):
    """Raised when a stored table's source state differs from that of the tables built before it."""


class Warehouse:
    """Provides access to the source tables and a store of derived tables.

    Reports read their inputs through the warehouse. After a refresh they get the stored tables.
    Otherwise they get a lazy plan over the sources, from which Spark prunes unused lookups. The
    rebased feeds are materialized first only for reports that need reconciled claims.

    If ``legacy_cutoff`` is omitted, the cutoff recorded with the stored tables is used.
    """

    def __init__(
        self, sources: Tables, store: Store, legacy_cutoff: date | None = None
    ) -> None:
        self.sources = sources
        self.store = store
        self._given_cutoff = legacy_cutoff
        self._derived: dict[str, DataFrame] = {}
        self._written_feeds: DataFrame | None = None

    @classmethod
    def open(
        cls,
        spark: SparkSession,
        source_dir: str,
        store_dir: str | None = None,
        legacy_cutoff: date | None = None,
    ) -> "Warehouse":
        """Open a warehouse over a source folder and, optionally, an earlier refresh's store."""
        return cls(
            SourceFolder(spark, source_dir), Store(spark, store_dir), legacy_cutoff
        )

    @cached_property
    def legacy_cutoff(self) -> date:
        """The date before which legacy ids must have been ingested."""
        stored_cutoffs = (
            date.fromisoformat(state["legacy_cutoff"])
            for state in self.stored_states().values()
        )
        return self._given_cutoff or next(stored_cutoffs, LEGACY_CUTOFF)

    @cached_property
    def source_state(self) -> dict:
        """The metadata recorded with each stored table: the cutoff and a source fingerprint.

        Loads are append-only, so row counts detect changes to large tables without a full scan.
        Lookup tables are also edited in place, so they are compared by content hash.
        """
        sources = {} if self.store.is_scratch else self.sources
        lookup_tables = {
            name: sources[name] for name in _SHEET_TABLES if name in sources
        }
        return {
            "legacy_cutoff": self.legacy_cutoff.isoformat(),
            "rows": row_counts(sources),
            "sheets": content_digests(lookup_tables),
        }

    def stored_states(self) -> dict[str, dict]:
        """Return the recorded source state of each stored table, in build order."""
        default_state = {"legacy_cutoff": LEGACY_CUTOFF.isoformat(), "rows": {}}
        tables = {name: self.store[name] for name in TABLE_DEPENDENCIES}
        return {
            name: table.note() or default_state
            for name, table in tables.items()
            if table.exists()
        }

    def table(self, name: str) -> DataFrame:
        """Read a derived table from the store, or compute it from its inputs if it is not stored.

        Raises ``StaleTableError`` if an incomplete refresh or merge left the table out of date.
        """
        stored_table = self.store[name]
        if stored_table.exists():
            states = self.stored_states()
            first_name = next(iter(states))
            if states[name] != states[first_name]:
                raise StaleTableError(
                    f"{name} is behind {first_name}; finish the refresh or merge"
                )
            df = stored_table.read()
            return (
                df.withColumnRenamed(INSURER_HEADER, "insurer")
                if name == MASTER_TABLE
                else df
            )
        if name not in self._derived:
            self._derived[name] = self._derive(name)
        return self._derived[name]

    def whole_table(self, name: str) -> DataFrame:
        """Like ``table``, but use the plan that is cheapest when all columns are needed."""
        return (
            self.table(name)
            if self.store[name].exists()
            else self._derive(name, whole=True)
        )

    def rebuild(self, name: str, run_id: str | None = None) -> None:
        """Overwrite a stored table, first rebuilding any missing or stale dependencies.

        This is a no-op if ``run_id`` has already built the table from the same source state.
        """
        states = self.stored_states()
        for upstream in _get_upstream_tables(name):
            is_used = upstream in states or upstream in TABLE_DEPENDENCIES[name]
            if is_used and states.get(upstream) != self.source_state:
                self._replace(upstream, run_id)
        if not (
            self.store[name].written_by(run_id) and states[name] == self.source_state
        ):
            self._replace(name, run_id)

    def compact(self, name: str) -> None:
        """Rewrite a stored table so its files no longer contain rows superseded by a merge."""
        table = self.store[name]
        table.replace(table.read(), key=_bucket_key(name), note=table.note())

    def latest_claims(self) -> DataFrame:
        """Return the latest reconciled row for each consultation id in the feeds."""
        return latest_claims(self.table(RECONCILED_TABLE))

    def diagnoses(self) -> DataFrame:
        """Return the distinct cleaned diagnosis codes of each consultation."""
        return distinct_diagnoses(self.table(CODES_TABLE))

    def diagnosis_sets(self) -> DataFrame:
        """Return a sorted ``codes`` array for each consultation with at least one diagnosis."""
        by_consultation = self.diagnoses().groupBy("consultation_id")
        return by_consultation.agg(expr("sort_array(collect_list(icdx)) AS codes"))

    def screening_events(self) -> DataFrame:
        """Materialize the fraud rules' shared input, so the wide claims table is scanned once."""
        return spill_to_parquet(screening_events(self.table(CLAIMS_TABLE)))

    def screened_consultations(self, *columns: str) -> DataFrame:
        """Return the id, the given master columns and the three flags for every consultation."""
        return self._with_flags(columns, "true")

    def screened_claims(self, *columns: str) -> DataFrame:
        """Like ``screened_consultations``, but only successful claims; others are never flagged."""
        return self._with_flags(columns, IS_SUCCESSFUL)

    def _with_flags(self, columns: tuple[str, ...], predicate: str) -> DataFrame:
        output_columns = ("consultation_id", *columns, *FLAG_COLUMNS)
        if self.store[MASTER_TABLE].exists():
            return (
                self.table(MASTER_TABLE).filter(predicate).selectExpr(*output_columns)
            )
        input_columns = dict.fromkeys((*FLAG_INPUT_COLUMNS, *columns))
        claims_df = eager_checkpoint(
            self.table(CLAIMS_TABLE).filter(predicate).selectExpr(*input_columns)
        )
        return with_flags(
            claims_df, flag_claims(screening_events(claims_df))
        ).selectExpr(*output_columns)

    def _replace(self, name: str, run_id: str | None) -> None:
        table = self.store[name]
        df = to_storage_columns(name, self._derive(name, whole=True))
        run_label = None if table.written_by(run_id) else run_id
        grouping_key = "consultation_id" if name == RECONCILED_TABLE else ""
        table.replace(
            df,
            run_label,
            key=_bucket_key(name),
            grouped_by=grouping_key,
            note=self.source_state,
        )

    def _reconciled_by_consultation(self) -> DataFrame:
        """Read the reconciled rows so that grouping by id avoids a shuffle, where possible.

        Falls back to a regular read if an id is skewed, so that its rows can be partially
        aggregated across many tasks first.
        """
        reconciled_df = self.table(RECONCILED_TABLE)
        stored_table = self.store[RECONCILED_TABLE]
        grouped_df = stored_table.read_grouped() if stored_table.exists() else None
        if grouped_df is None:
            return reconciled_df
        counts_df = (
            grouped_df.filter("consultation_id IS NOT NULL")
            .groupBy("consultation_id")
            .count()
        )
        return (
            grouped_df
            if counts_df.filter(f"count > {_ROWS_IN_ONE_TASK}").isEmpty()
            else reconciled_df
        )

    def _rebased_feeds(self, written: bool = False) -> DataFrame:
        """Return the feed rows with current ids. ``written`` materializes them for later calls."""
        if self._written_feeds is None:
            rebased_df = rebase_feeds(self.sources, self.legacy_cutoff)
            if not written:
                return rebased_df
            self._written_feeds = spill_partitioned_by_feed(rebased_df)
        return self._written_feeds

    def _derive(self, name: str, whole: bool = False) -> DataFrame:
        build_overview = whole_overview if whole else consultation_overview
        if name == RECONCILED_TABLE:
            return join_feeds(self._rebased_feeds(written=True))
        if name == OVERVIEW_TABLE and self.store[RECONCILED_TABLE].exists():
            return build_overview(self.sources, self.table(RECONCILED_TABLE))
        if name == OVERVIEW_TABLE:
            return build_overview(self.sources, self._rebased_feeds())
        if name == CLAIMS_TABLE:
            # Reconcile first so that the overview reuses the materialized rebased feeds.
            reconciled_df = self._reconciled_by_consultation()
            overview_df = (
                self.whole_table(OVERVIEW_TABLE)
                if whole
                else self.table(OVERVIEW_TABLE)
            )
            return attach_claims(
                overview_df, reconciled_df, self.sources["insurer_alias"]
            )
        if name == FLAGS_TABLE:
            return format_flag_report(flag_claims(self.screening_events()))
        if name == MASTER_TABLE:
            return build_master_table(self.table(CLAIMS_TABLE), self.table(FLAGS_TABLE))
        if name == CODES_TABLE:
            code_lists_df = self.table(RECONCILED_TABLE).selectExpr(
                "consultation_id", "icdx"
            )
            return clean_codes(code_lists_df, self.sources["code_repair"])
        raise KeyError(f"{name} is not a derived table")


def to_storage_columns(name: str, rows: DataFrame) -> DataFrame:
    """Rename a derived table's columns to match its on-disk schema."""
    return (
        rows.withColumnRenamed("insurer", INSURER_HEADER)
        if name == MASTER_TABLE
        else rows
    )


def _bucket_key(name: str) -> str:
    return "consultation_id" if name in _BUCKETED_TABLES else ""


def _get_upstream_tables(name: str) -> list[str]:
    """Return the direct and transitive dependencies of ``name``, in build order."""
    upstream = {
        table
        for parent in TABLE_DEPENDENCIES[name]
        for table in (parent, *_get_upstream_tables(parent))
    }
    return [table for table in TABLE_DEPENDENCIES if table in upstream]
