"""Streaming jobs that combine both claim feeds.

A row's match in the other feed can arrive arbitrarily late, and its arrival retracts results that
were already stored. Spark's stream-stream joins support neither. These jobs instead append the feed
rows to a log table and recompute only the consultations affected by each batch.
"""

from pyspark.sql import DataFrame

from claimloom.functions.dates import local_day
from claimloom.functions.sql import column_list
from claimloom.operators.diff import find_changed_keys
from claimloom.operators.joins import semi_join, anti_join, skew_join
from claimloom.operators.reconcile import remap_legacy_ids
from claimloom.operators.skipping import id_range_predicate
from claimloom.plans.claims import with_latest_claim, with_valuation
from claimloom.plans.consultations import (
    get_current_versions,
    with_insurance_payload,
    with_profile_id,
)
from claimloom.plans.feeds import (
    FEED_ID_COLUMNS,
    RECONCILED_COLUMNS,
    legacy_id_map,
    join_feeds,
    stack_feeds,
)
from claimloom.plans.flags import (
    burst_days,
    flag_claims,
    screening_events,
    series_counts,
)
from claimloom.scratch import briefly_spilled, eager_checkpoint, spill_to_parquet
from claimloom.sources.store import Table
from claimloom.streaming.runner import BatchHandler, Streams

# The flag job's tables use numeric keys so that reads can skip data by key range.
_DAY_KEYS = ["day_no", "patient_no"]
_CLAIM_KEYS = [*_DAY_KEYS, "consultation_id"]
_PATIENT_DAY_KEYS = ["patient_no", "day_no"]


def reconcile_claims(streams: Streams) -> DataFrame:
    """Maintain ``reconciled_claims``. A row is stored unmatched until its match arrives."""
    name = "reconciled_claims"
    log_table = streams.store[f"{name}_log"]
    reconciled_table = streams.store[name]
    # Rows without an id can never match, so each is keyed by its own values and never updated.
    fallback_key = (
        f"IF(consultation_id IS NULL, struct({column_list(RECONCILED_COLUMNS)}), NULL)"
    )

    def reconcile_batch(batch: DataFrame, label: str) -> None:
        feed_rows = _log_batch_and_read_history(log_table, batch, label).unionByName(
            batch.filter("consultation_id IS NULL")
        )
        reconciled_table.upsert(
            join_feeds(feed_rows), ["consultation_id", fallback_key], label
        )

    _process_both_feeds(streams, name, reconcile_batch)
    return reconciled_table.read()


def keep_flags_current(streams: Streams) -> DataFrame:
    """Maintain ``current_flags``: one row per consultation flagged by an abuse rule.

    A new feed row can move a claim to another day or change its codes, which can set or retract
    flags on any claim of that patient. The burst rules need only the patient's stored counts per
    series and day. A batch therefore reads claims only for the days that it affects or whose burst
    status changes, and writes only the flags that change.
    """
    name = "current_flags"
    flags_table = streams.store[name]
    log_table, events_table, counts_table, bursts_table = (
        streams.store[f"{name}_{suffix}"]
        for suffix in ("log", "events", "counts", "bursts")
    )
    current_versions = with_insurance_payload(
        get_current_versions(streams.static["consultation"])
    )
    consultations = spill_to_parquet(
        with_profile_id(current_versions, streams.static)
        .selectExpr(
            "consultation_id", "profile_id", "created_at", "updated_at", "member_code"
        )
        .filter("profile_id IS NOT NULL")
        .sortWithinPartitions("consultation_id")
    )

    def update_flags(batch: DataFrame, label: str) -> None:
        ids = batch.select("consultation_id")
        affected = eager_checkpoint(
            semi_join(consultations.filter(id_range_predicate(ids)), ids, ids.columns)
        )
        history = _log_batch_and_read_history(log_table, batch, label)
        claims = with_valuation(with_latest_claim(affected, join_feeds(history)))
        with briefly_spilled(
            _candidate_claim_dates(affected, history)
        ) as candidate_keys:
            events_table.upsert(
                _with_numeric_keys(screening_events(claims)),
                _CLAIM_KEYS,
                label,
                clear=candidate_keys,
            )
            days = candidate_keys.select(_DAY_KEYS).distinct()
            patients = candidate_keys.select("patient_no")
            updated_counts = _with_numeric_keys(
                series_counts(events_table.read(matching=days))
            )
            counts_table.upsert(updated_counts, _PATIENT_DAY_KEYS, label, clear=days)

            bursts = eager_checkpoint(
                _with_numeric_keys(burst_days(counts_table.read(matching=patients)))
            )
            changed_days = _find_changed_keys(bursts_table, patients, bursts, _DAY_KEYS)
            with briefly_spilled(days.union(changed_days)) as days_to_refresh:
                flagged = flag_claims(
                    eager_checkpoint(events_table.read(matching=days_to_refresh)),
                    bursts,
                )
                flagged = eager_checkpoint(_with_numeric_keys(flagged, "date"))
                changed_keys = _find_changed_keys(
                    flags_table, days_to_refresh, flagged, _CLAIM_KEYS
                )
            retracted_keys = anti_join(changed_keys, flagged, _CLAIM_KEYS)
            # Write flags first, so a batch replayed between the two writes finds the same days.
            flags_table.upsert(
                semi_join(flagged, changed_keys, _CLAIM_KEYS),
                _CLAIM_KEYS,
                label,
                clear=retracted_keys,
            )
            bursts_table.upsert(
                semi_join(bursts, changed_days, _DAY_KEYS),
                _PATIENT_DAY_KEYS,
                label,
                clear=changed_days,
            )

    _process_both_feeds(streams, name, update_flags)
    return flags_table.read().drop(*_DAY_KEYS)


def _with_numeric_keys(df: DataFrame, date_column: str = "dt") -> DataFrame:
    key_exprs = (
        f"bigint(unix_date({date_column})) AS day_no",
        "bigint(profile_id) AS patient_no",
    )
    return df.selectExpr("*", *key_exprs)


def _candidate_claim_dates(consultations: DataFrame, feed_rows: DataFrame) -> DataFrame:
    """Return claim keys for every date that each consultation's claim has or could have had."""
    dates_expr = f"explode(array(coalesce(invoice_date, consultation_date), {local_day('created_at')}))"
    joined = skew_join(feed_rows, consultations, ["consultation_id"])
    return (
        _with_numeric_keys(joined.selectExpr("*", f"{dates_expr} AS dt"))
        .select(_CLAIM_KEYS)
        .dropna()
        .distinct()
    )


def _find_changed_keys(
    table: Table, scope: DataFrame, df: DataFrame, keys: list[str]
) -> DataFrame:
    """Return the keys whose rows in ``df`` differ from the stored rows matching ``scope``."""
    stored = table.read(matching=scope) if table.exists() else df.limit(0)
    return eager_checkpoint(find_changed_keys(stored, df, keys))


def _process_both_feeds(streams: Streams, name: str, handler: BatchHandler) -> None:
    id_map = spill_to_parquet(
        legacy_id_map(streams.static["consultation"], streams.legacy_cutoff)
    )

    def remap_ids(batch: DataFrame) -> DataFrame:
        return remap_legacy_ids(
            batch, semi_join(id_map, batch, ["legacy_id"]), "consultation_id"
        )

    feed_stream = stack_feeds(
        {feed: streams.arriving(feed) for feed in FEED_ID_COLUMNS}
    )
    streams.process(name, feed_stream, handler, prepare=remap_ids)


def _log_batch_and_read_history(
    log_table: Table, batch: DataFrame, label: str
) -> DataFrame:
    """Append the batch to the log and return all logged rows for its consultations."""
    rows_with_id = batch.filter("consultation_id IS NOT NULL")
    log_table.append(rows_with_id.sortWithinPartitions("consultation_id"), label)
    return eager_checkpoint(
        log_table.read(matching=rows_with_id.selectExpr("consultation_id"))
    )
