"""Parse manually entered diagnosis lists into normalized codes.

All steps are narrow transformations except the join to the repair table. As long as that table is
small enough for Spark to broadcast, cleaning needs no shuffle.
"""

from pyspark.sql import DataFrame

from claimloom.functions.text import trim_whitespace
from claimloom.operators.joins import lookup_join

# Longer tokens are free text, not mistyped codes.
MAX_TOKEN_LENGTH = 10
# Length bounds of a valid code after its dot is removed.
SHORTEST_CODE, LONGEST_CODE = 3, 6


def split_tokens(df: DataFrame, codes_column: str = "icdx") -> DataFrame:
    """Explode the delimited ``codes_column`` into one row per uppercase ``raw_token``.

    Lists are split on commas, ampersands and spaces. Quotes, the 'nan' from empty spreadsheet cells
    and a trailing dot are removed. Text that cannot be a code becomes an empty token; a null list
    produces no rows.
    """
    unquoted_expr = """replace(translate(_piece, '"\\'', ''), 'nan', '')"""
    normalized_expr = (
        rf"upper(regexp_replace({trim_whitespace(unquoted_expr)}, r'\.\z', ''))"
    )
    token_expr = (
        f"IF(length(_word) > {MAX_TOKEN_LENGTH}, '', {trim_whitespace('_word')})"
    )
    passthrough_columns = [name for name in df.columns if name != codes_column]
    return (
        df.selectExpr(
            *passthrough_columns, f"explode(split({codes_column}, ',')) AS _piece"
        )
        .selectExpr(*passthrough_columns, f"{normalized_expr} AS _piece")
        .selectExpr(
            *passthrough_columns,
            f"{_has_letter_and_digit('_piece')} AS _plausible",
            "explode(split(_piece, '&')) AS _part",
        )
        .selectExpr(
            *passthrough_columns,
            "explode(split(IF(_plausible, _part, ''), ' ')) AS _word",
        )
        .selectExpr(*passthrough_columns, f"{token_expr} AS raw_token")
    )


def clean_codes(
    df: DataFrame, code_repair: DataFrame, codes_column: str = "icdx"
) -> DataFrame:
    """Explode the delimited ``codes_column`` into one repaired code per row, with dots removed.

    Invalid tokens are kept as rows with a null code and duplicates are preserved, so the result
    also shows how much of the input was unusable.
    """
    repairs = code_repair.selectExpr("raw_token", "repaired AS _repaired")
    tokens = lookup_join(
        split_tokens(df, codes_column), repairs, ["raw_token"]
    ).selectExpr(
        "* EXCEPT (raw_token, _repaired)", "coalesce(_repaired, raw_token) AS _token"
    )
    candidates = tokens.selectExpr(
        "* EXCEPT (_token)",
        f"{_has_letter_and_digit('_token')} AS _plausible",
        r"explode(split(translate(_token, r'.[]\/', ''), ',')) AS _code",
    )
    is_valid_code = (
        f"_plausible AND length(_code) BETWEEN {SHORTEST_CODE} AND {LONGEST_CODE}"
    )
    code_expr = f"IF({is_valid_code}, _code, NULL) AS {codes_column}"
    return candidates.selectExpr("* EXCEPT (_plausible, _code)", code_expr)


def distinct_diagnoses(cleaned: DataFrame) -> DataFrame:
    """Return the distinct non-null pairs of ``consultation_id`` and ``icdx`` in the cleaned rows."""
    valid = cleaned.filter("consultation_id IS NOT NULL AND icdx IS NOT NULL")
    return valid.selectExpr("consultation_id", "icdx").distinct()


def _has_letter_and_digit(text_expr: str) -> str:
    return f"({text_expr} RLIKE '[A-Za-z]' AND {text_expr} RLIKE '[0-9]')"
