import pyarrow.parquet as pq

from claimloom.plans import refresh
from claimloom.plans.feeds import spill_partitioned_by_feed, rebase_feeds
from claimloom.sources.catalog import SourceFolder
from claimloom.sources.store import Store
from tests.volume.plans import count_shuffles_with_columns, recorded_shuffles


def test_standalone_master_table_shuffles_full_consultation_rows_once(spark, loads):
    with recorded_shuffles(spark) as shuffles:
        assert refresh.master_table(spark, loads.before).count() == 4
    assert count_shuffles_with_columns(shuffles, "doctor_id") == 1


def test_standalone_claims_table_shuffles_full_consultation_rows_once(spark, loads):
    with recorded_shuffles(spark) as shuffles:
        assert refresh.consultation_claims(spark, loads.before).count() == 4
    assert count_shuffles_with_columns(shuffles, "doctor_id") == 1


def test_standalone_master_table_rebases_feeds_once(spark, loads):
    with recorded_shuffles(spark) as shuffles:
        assert (
            refresh.master_table(spark, loads.before).filter("success_flag = 1").count()
            == 4
        )
    assert count_shuffles_with_columns(shuffles, "legacy_id", "status_discharge") == 1


def test_rebased_feeds_and_stored_tables_use_zstd_compression(spark, loads, tmp_path):
    feeds_df = spill_partitioned_by_feed(
        rebase_feeds(SourceFolder(spark, loads.before))
    )
    for df in (feeds_df, Store(spark, tmp_path).publish("feeds", feeds_df)):
        footers = [
            pq.read_metadata(path.removeprefix("file://")) for path in df.inputFiles()
        ]
        assert sum(footer.num_rows for footer in footers) == 4
        codecs = {
            footer.row_group(0).column(0).compression
            for footer in footers
            if footer.num_rows
        }
        assert codecs == {"ZSTD"}
