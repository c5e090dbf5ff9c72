"""Streaming jobs that process ingested consultation versions."""

from pyspark.sql import DataFrame

from claimloom.functions.dates import local_day
from claimloom.functions.sql import exprs
from claimloom.operators.joins import semi_join, anti_join, lookup_join
from claimloom.operators.rolling import rolling_distinct_count
from claimloom.plans.consultations import (
    COMPLETED,
    get_current_versions,
    flatten_members,
    with_member_code,
)
from claimloom.plans.flags import BURST_WINDOW_DAYS, MAX_CLAIMS_PER_DAY
from claimloom.scratch import eager_checkpoint, spill_to_parquet
from claimloom.streaming.runner import Streams, increment_counts

_LOCAL_DAY = f"{local_day('created_at')} AS local_day"


def keep_current_consultations(streams: Streams) -> DataFrame:
    """Maintain ``current_consultations``. A late older version never overwrites a newer one."""
    name = "current_consultations"
    table = streams.store[name]

    def upsert_batch(versions: DataFrame, label: str) -> None:
        if table.exists():
            stored = table.read(matching=versions.selectExpr("id AS consultation_id"))
            versions = versions.unionByName(
                stored.withColumnRenamed("consultation_id", "id")
            )
        table.upsert(get_current_versions(versions), ["consultation_id"], label)

    streams.process(name, streams.arriving("consultation"), upsert_batch)
    return table.read()


def count_payer_volume(streams: Streams) -> DataFrame:
    """Maintain ``payer_volume``: counts of consultations with a member code by local day and payer.

    A code with several payers counts for each, and one without a known payer counts under null.
    """
    name = "payer_volume"
    volume_table = streams.store[name]
    counted_table = streams.store[f"{name}_counted"]
    members = flatten_members(streams.static).selectExpr("member_code", "payor_name")
    payers = spill_to_parquet(members.dropna().distinct())

    def with_payer(versions: DataFrame) -> DataFrame:
        insured = with_member_code(versions).filter("member_code IS NOT NULL")
        member_visits = eager_checkpoint(
            insured.selectExpr("id", _LOCAL_DAY, "member_code")
        )
        batch_payers = semi_join(payers, member_visits, ["member_code"])
        return (
            lookup_join(member_visits, batch_payers, ["member_code"])
            .drop("member_code")
            .distinct()
        )

    def update_counts(batch: DataFrame, label: str) -> None:
        if counted_table.exists():
            already_counted = counted_table.read(matching=batch.selectExpr("id"))
            batch = eager_checkpoint(
                anti_join(batch, already_counted, batch.columns, nulls_match=True)
            )
        # Write counts first, so a batch replayed between the two writes finds the same new rows.
        increment_counts(volume_table, batch.drop("id"), "consultations", label)
        counted_table.append(batch.sortWithinPartitions("id"), label)

    streams.process(
        name, streams.arriving("consultation"), update_counts, prepare=with_payer
    )
    return volume_table.read()


def alert_on_same_day(streams: Streams) -> DataFrame:
    """Maintain ``same_day_alerts``: patients who complete more than two consultations in a day."""
    keys = ["patient_profile_id", "local_day"]
    versions = _completed_versions(streams)
    # Each consultation counts once, but all its versions contribute to first_at and last_at.
    distinct_ids = versions.selectExpr(*keys, "id").dropDuplicates()
    timestamps = versions.selectExpr(*keys, "created_at")
    agg_exprs = (
        "count(id) AS consultations",
        "min(created_at) AS first_at",
        "max(created_at) AS last_at",
    )
    daily_stats = (
        distinct_ids.unionByName(timestamps, allowMissingColumns=True)
        .groupBy(*keys)
        .agg(*exprs(*agg_exprs))
    )
    alerts = daily_stats.filter(f"consultations > {MAX_CLAIMS_PER_DAY}")
    return streams.keep_current("same_day_alerts", alerts, keys)


def alert_on_bursts(streams: Streams, min_consultations: int = 3) -> DataFrame:
    """Maintain ``burst_alerts``: days on which a patient's visits to a department form a burst.

    A burst is at least ``min_consultations`` visits on that day and the seven days before it.

    Visits are logged by week. A new visit can only change counts in its own week and the next, and
    those counts look back no further than the previous week, so a batch recomputes only those weeks.
    """
    name = "burst_alerts"
    log_table = streams.store[f"{name}_log"]
    alerts_table = streams.store[name]
    group_keys = ["patient_profile_id", "department_id"]
    week_expr = f"floor(unix_date(local_day) / {BURST_WINDOW_DAYS}) AS week"
    window_days = BURST_WINDOW_DAYS + 1

    def update_alerts(batch: DataFrame, label: str) -> None:
        def explode_weeks(start_offset: int) -> DataFrame:
            weeks_expr = f"explode(sequence(week + {start_offset}, week + 1)) AS week"
            return batch.selectExpr(weeks_expr, *group_keys)

        log_table.append(batch.sortWithinPartitions("week"), label)
        visits = log_table.read(matching=explode_weeks(-1))
        counts = rolling_distinct_count(
            visits, group_keys, "id", "local_day", window_days, "consultations"
        )
        bursts = counts.filter(f"consultations >= {min_consultations}").selectExpr(
            "*", week_expr
        )
        affected_bursts = semi_join(bursts, explode_weeks(0), ["week", *group_keys])
        alerts_table.upsert(
            affected_bursts.drop("week"), [*group_keys, "local_day"], label
        )

    versions = _completed_versions(streams).filter("department_id IS NOT NULL")
    streams.process(
        name,
        versions.selectExpr(week_expr, *group_keys, "local_day", "id"),
        update_alerts,
    )
    return alerts_table.read()


def _completed_versions(streams: Streams) -> DataFrame:
    versions = streams.arriving("consultation")
    completed = versions.filter(f"patient_profile_id IS NOT NULL AND {COMPLETED}")
    return completed.selectExpr("*", _LOCAL_DAY)
