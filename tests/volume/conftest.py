"""Shared fixtures that run one refresh and one merge and record their shuffles."""

from types import SimpleNamespace

import pytest

from claimloom.plans.incremental import merge_since
from claimloom.plans.refresh import refresh
from claimloom.sources.store import Store
from tests.builders import day, make_df, success, visit, write_sources
from tests.volume.plans import recorded_shuffles


@pytest.fixture(scope="session")
def loads(tmp_path_factory):
    """Write two source snapshots. The second adds a fourth visit for patient 1 and re-dates one of their three claims."""
    visits = [*map(visit, (1, 2, 3)), visit(9, patient=9)]
    discharges = [*map(success, (1, 2, 3, 9))]

    def write_snapshot(**tables):
        source_dir = tmp_path_factory.mktemp("sources")
        return write_sources(source_dir, patient_profile=[{"id": 1}], **tables)

    return SimpleNamespace(
        before=write_snapshot(consultation=visits, discharge=discharges),
        after=write_snapshot(
            consultation=[*visits, visit(4, on=20)],
            discharge=[*discharges, success(3, on=20)],
        ),
    )


@pytest.fixture(scope="session")
def merged(spark, loads, tmp_path_factory):
    store_dir = tmp_path_factory.mktemp("store")
    with recorded_shuffles(spark) as refresh_shuffles:
        refresh(spark, loads.before, store_dir)
    with recorded_shuffles(spark) as merge_shuffles:
        master_df = merge_since(spark, loads.after, store_dir, day(20))
    return SimpleNamespace(
        store_dir=store_dir,
        master=master_df,
        by_refresh=refresh_shuffles,
        by_merge=merge_shuffles,
    )


@pytest.fixture(scope="session")
def slightly_changed(spark, tmp_path_factory):
    """Return a large unbucketed table with the null id and id 7 upserted and id 8 deleted."""
    table = Store(spark, tmp_path_factory.mktemp("store"))["things"]
    padding_expr = (
        "array_join(transform(sequence(1, 5), n -> sha2(concat(id, '/', n), 512)), '')"
    )
    table.replace(
        spark.range(20_000).selectExpr(
            "nullif(id, 0) AS id", f"{padding_expr} AS value"
        )
    )
    updates_df = make_df(
        spark, "id bigint, value string", [(None, "new"), (7, "new"), (7, "new")]
    )
    table.upsert(updates_df, ["id"], clear=spark.range(8, 9))
    return table
