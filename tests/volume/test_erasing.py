from claimloom.plans.warehouse import TABLE_DEPENDENCIES, Warehouse
from claimloom.privacy.erasure import deleted_patient_erasure
from claimloom.specification import load_specification
from tests.builders import success, visit, write_sources
from tests.comparison import assert_matches_sql
from tests.test_publication import read_all_cells
from tests.volume.plans import count_shuffles_with_columns, recorded_shuffles


def test_initial_erasure_builds_tables_once(spark, tmp_path):
    # Patient 9 has no profile, and their data is tagged with the sentinel 'Gone'. Their legacy id
    # was loaded too late to remap any row, but erasing it removes a claim, and so the flags, from patient 1.
    retained_rows = {
        "patient_profile": [{"id": 1}],
        "consultation": [*map(visit, (1, 2, 3))],
        "discharge": [success(1), success(2), success(None)],
    }
    erased_rows = {
        "consultation": [visit(9, on=60, patient=9, card="Gone", old_consult_id=909)],
        "discharge": [
            success(n, old_consultation_id=909, payor_name="Gone") for n in (3, 9, None)
        ],
        "consult_order_map": [
            {"consultation_id": 2, "old_consult_id": 909, "order_id": 5}
        ],
    }
    all_rows = {
        name: retained_rows.get(name, []) + erased_rows.get(name, [])
        for name in retained_rows | erased_rows
    }
    store_dir = tmp_path / "store"
    retained_dir = write_sources(tmp_path / "remaining", **retained_rows)
    with recorded_shuffles(spark) as shuffles:
        deleted_patient_erasure(
            spark, write_sources(tmp_path / "sources", **all_rows), store_dir
        )

    assert shuffles.count({"consultation_id", "member_code"}) == 1
    assert count_shuffles_with_columns(
        shuffles, "insurance_data"
    ) > 0 and "Gone" not in read_all_cells(store_dir)
    warehouse = Warehouse.open(spark, retained_dir, store_dir)
    for name in TABLE_DEPENDENCIES:
        assert_matches_sql(
            warehouse.table(name), load_specification(name), retained_dir
        )
