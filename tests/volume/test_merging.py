from claimloom.plans.incremental import merge_since
from claimloom.plans.refresh import refresh
from claimloom.plans.warehouse import TABLE_DEPENDENCIES, Warehouse
from claimloom.sources.store import Table
from claimloom.specification import load_specification
from tests.builders import (
    day,
    make_df,
    make_invoice_line,
    collect_sorted,
    success,
    visit,
    write_sources,
)
from tests.comparison import assert_matches_sql
from tests.volume.plans import (
    count_shuffles_with_columns,
    get_physical_plan,
    count_shuffled_rows,
)


def test_merge_updates_master_rows_without_shuffling_them(loads, merged):
    assert_matches_sql(merged.master, load_specification("master_table"), loads.after)
    assert (
        count_shuffles_with_columns(merged.by_merge, "doctor_id", "claim_amount_new")
        == 0
    )


def test_sparse_id_lookup_does_not_shuffle_full_table(
    spark, slightly_changed, as_on_a_cluster
):
    ids = [(None,), *zip(range(100, 20_000, 100))]
    matched_df = slightly_changed.read(
        matching=make_df(spark, "id bigint", ids)
    ).select("id")
    assert 0 < count_shuffled_rows(matched_df) < 2_000
    assert collect_sorted(matched_df) == ids


def test_merge_of_null_id_claims_scans_full_master_rows_once(
    spark, tmp_path, monkeypatch
):
    # Legacy id 901 resolves to consultation 1 regardless of the row's own id; 999 has no match.
    id_pairs = [
        (own_id, legacy_id)
        for own_id in (None, 1, 2, 3)
        for legacy_id in (None, 901, 999)
    ]
    initial_tables = {
        "consultation": [visit(1, old_consult_id=901), visit(2), visit(3)],
        "discharge": [
            success(own_id, old_consultation_id=legacy_id, icdx=f"Q1{n}")
            for n, (own_id, legacy_id) in enumerate(id_pairs)
        ],
    }
    late_lines = [make_invoice_line(None, on=20), make_invoice_line(2, on=20)]
    after_dir = write_sources(
        tmp_path / "after", invoice_line=late_lines, **initial_tables
    )
    store_dir = tmp_path / "store"
    original_upsert = Table.upsert
    plan_lines = []
    refresh(spark, write_sources(tmp_path / "before", **initial_tables), store_dir)

    def record_and_upsert(table, df, *args, **kwargs):
        plan_lines.extend(get_physical_plan(df).splitlines())
        original_upsert(table, df, *args, **kwargs)

    monkeypatch.setattr(Table, "upsert", record_and_upsert)
    merge_since(spark, after_dir, store_dir, day(20))
    assert (
        sum("ReadSchema" in line and "Insurance Name" in line for line in plan_lines)
        == 1
    )
    warehouse = Warehouse.open(spark, after_dir, store_dir)
    for name in TABLE_DEPENDENCIES:
        assert_matches_sql(warehouse.table(name), load_specification(name), after_dir)
