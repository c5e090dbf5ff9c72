"""Streaming jobs that process a single claim feed."""

from pyspark.sql import DataFrame

from claimloom.functions.money import sum_amount
from claimloom.functions.sql import exprs
from claimloom.plans.diagnoses import clean_codes
from claimloom.plans.feeds import BILLED_AMOUNT, IS_REJECTED
from claimloom.scratch import eager_checkpoint
from claimloom.sources.schemas import SCHEMAS
from claimloom.sources.sheets import build_raw_schema, csv_options, cast_cells
from claimloom.streaming.runner import Streams, increment_counts, deduplicate_stream

LOADED_LINES_TABLE = "loaded_invoice_lines"
QUARANTINED_LINES_TABLE = "quarantined_invoice_lines"


def load_invoice_sheets(streams: Streams) -> DataFrame:
    """Load the CSV exports that land in ``invoice_sheet`` into ``loaded_invoice_lines``.

    Rows that fail type validation go to ``quarantined_invoice_lines`` with their raw values, source
    file and failure reason. Each file is loaded once. A file with a mismatched header fails the job
    before any of its batch is written; fix or remove the file and rerun the job.
    """
    schema = SCHEMAS["invoice_line"]
    reader = streams.reader().schema(build_raw_schema(schema)).options(**csv_options())
    raw_df = reader.csv(f"{streams.landing_dir}/invoice_sheet")
    loaded_table = streams.store[LOADED_LINES_TABLE]
    quarantine_table = streams.store[QUARANTINED_LINES_TABLE]

    def route_rows(batch: DataFrame, label: str) -> None:
        quarantine_table.append(batch.filter("reason IS NOT NULL"), label)
        loaded_table.append(
            batch.filter("reason IS NULL").selectExpr(*schema.names), label
        )

    raw_with_path = raw_df.selectExpr("*", "_metadata.file_path AS sheet")
    streams.process(LOADED_LINES_TABLE, cast_cells(raw_with_path, schema), route_rows)
    return loaded_table.read()


def total_invoices(streams: Streams) -> DataFrame:
    """Maintain ``invoice_totals``: line count and amounts per invoice, after deduplication."""
    lines = deduplicate_stream(streams.arriving("invoice_line"))
    totals = lines.groupBy("invoice").agg(
        *exprs(
            "count(*) AS invoice_lines",
            f"{sum_amount('approve_konsul')} AS consult_amount",
            f"{sum_amount('approve_obat')} AS medicine_amount",
            f"{sum_amount(BILLED_AMOUNT, IS_REJECTED)} AS rejected_amount",
            "max(invoice_date) AS last_date",
        )
    )
    return streams.keep_current("invoice_totals", totals, ["invoice"])


def count_cleaned_codes(streams: Streams) -> DataFrame:
    """Maintain ``daily_code_counts``: distinct discharges per consultation date and cleaned code.

    Each discharge's codes are appended to ``discharge_codes``. A discharge that yields no code is
    counted under the null code and appended to ``uncoded_discharges``.
    """
    name = "daily_code_counts"
    keys = ["consultation_date", "icdx"]
    store = streams.store
    counts_table = store[name]

    def clean_and_count(discharges: DataFrame, label: str) -> None:
        code_lists = discharges.selectExpr("row_digest", "icdx")
        codes = (
            clean_codes(code_lists, streams.static["code_repair"]).dropna().distinct()
        )
        raw_discharges = discharges.withColumnRenamed("icdx", "typed_icdx")
        joined = eager_checkpoint(raw_discharges.join(codes, "row_digest", "left"))
        coded = joined.filter("icdx IS NOT NULL")
        id_columns = ("row_digest", "consultation_id", "old_consultation_id")
        store["discharge_codes"].append(coded.selectExpr(*id_columns, *keys), label)
        store["uncoded_discharges"].append(
            joined.filter("icdx IS NULL").drop("icdx"), label
        )
        increment_counts(counts_table, joined.selectExpr(*keys), "discharges", label)

    streams.process(
        name, deduplicate_stream(streams.arriving("discharge")), clean_and_count
    )
    return counts_table.read()
