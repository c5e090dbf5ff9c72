"""Compare every job that has an exact result with its SQL specification."""

import inspect

import pytest

from claimloom.jobs import BATCH_JOBS
from claimloom.plans.warehouse import TABLE_DEPENDENCIES, Warehouse
from claimloom.privacy.erasure import deleted_patient_erasure
from claimloom.reports.insurers import claims_rollup
from claimloom.screening.flagged import flag_rates_by_insurer
from claimloom.screening.patterns import sliding_week_bursts
from claimloom.specification import load_specification, list_specification_names
from tests.comparison import assert_matches_sql, assert_same_table, run_sql

# These jobs modify the derived tables, which are shared with the other tests.
WRITER_JOB_NAMES = {*TABLE_DEPENDENCIES, deleted_patient_erasure.__name__}
REPORT_JOBS = [
    job
    for job in BATCH_JOBS
    if job.__name__ in list_specification_names() - WRITER_JOB_NAMES
]


@pytest.mark.parametrize("name", TABLE_DEPENDENCIES)
def test_refreshed_table_matches_sql(spark, rough_dir, rough_store, name):
    stored_df = Warehouse.open(spark, rough_dir, rough_store).table(name)
    assert_matches_sql(stored_df, load_specification(name), rough_dir)


@pytest.mark.parametrize("job", REPORT_JOBS)
def test_job_matches_sql_after_refresh(spark, rough_dir, rough_store, job):
    reads_store = "store_dir" in inspect.signature(job).parameters
    result_df = (
        job(spark, rough_dir, rough_store) if reads_store else job(spark, rough_dir)
    )
    expected = run_sql(load_specification(job.__name__), rough_dir)
    assert expected.num_rows > 0
    assert_same_table(result_df.toArrow(), expected)


@pytest.mark.parametrize(
    "job",
    [
        claims_rollup,
        flag_rates_by_insurer,
        sliding_week_bursts,
        deleted_patient_erasure,
    ],
)
def test_job_matches_sql_without_prior_refresh(spark, tiny_dir, as_on_a_cluster, job):
    assert_matches_sql(job(spark, tiny_dir), load_specification(job.__name__), tiny_dir)
