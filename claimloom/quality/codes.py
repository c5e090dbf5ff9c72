"""Data quality checks for diagnosis codes that are malformed or differ between the feeds."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from claimloom.functions.sql import exprs
from claimloom.functions.text import sorted_string_agg
from claimloom.plans.diagnoses import clean_codes, split_tokens
from claimloom.plans.feeds import IS_INVOICE_LINE, LEGACY_CUTOFF, rebase_feeds
from claimloom.sources.catalog import SourceFolder

# A well-formed diagnosis code, such as Q11 or Q11.2.
_CODE_PATTERN = r"[A-Z][0-9]{2}(?:\.[0-9]{1,2})?"
_CONCATENATED_CODES_PATTERN = rf"^{_CODE_PATTERN}(?:[./;-]?{_CODE_PATTERN})+\z"


def diagnosis_feed_mismatch(
    spark: SparkSession, source_dir: str, legacy_cutoff: date = LEGACY_CUTOFF
) -> DataFrame:
    """Return consultations whose diagnosis codes differ between the discharge and invoice feeds."""
    sources = SourceFolder(spark, source_dir)
    code_lists_df = rebase_feeds(sources, legacy_cutoff).selectExpr(
        "consultation_id", "icdx", f"{IS_INVOICE_LINE} AS billed"
    )
    codes_df = (
        clean_codes(code_lists_df, sources["code_repair"])
        .filter("consultation_id IS NOT NULL AND icdx IS NOT NULL")
        .groupBy("consultation_id", "icdx")
        .agg(*exprs("bool_or(NOT billed) AS told", "bool_or(billed) AS billed"))
    )
    comparison_df = codes_df.groupBy("consultation_id").agg(
        *exprs(
            f"{sorted_string_agg('IF(billed, NULL, icdx)')} AS only_discharge",
            f"{sorted_string_agg('IF(told, NULL, icdx)')} AS only_invoice",
            "int(count_if(told AND billed)) AS shared_codes",
            "bool_or(told) AND bool_or(billed) AND bool_or(told <> billed) AS differ",
        )
    )
    return comparison_df.filter("differ").drop("differ")


def code_repair_candidates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return concatenated codes missing from the repair table, with a proposed fix and a count."""
    sources = SourceFolder(spark, source_dir)
    code_lists_df = (
        sources["discharge"]
        .select("icdx")
        .union(sources["invoice_line"].select("icdx"))
    )
    # Most code lists occur many times, so aggregate first and tokenize each distinct list once.
    tokens_df = split_tokens(
        code_lists_df.groupBy("icdx").agg(*exprs("count(*) AS copies"))
    )
    repair_expr = f"array_join(regexp_extract_all(raw_token, r'{_CODE_PATTERN}', 0), ',') AS proposed"
    return (
        tokens_df.filter(f"raw_token RLIKE r'{_CONCATENATED_CODES_PATTERN}'")
        .groupBy("raw_token")
        .agg(*exprs(repair_expr, "sum(copies) AS occurrences"))
        .join(sources["code_repair"], "raw_token", "anti")
    )
