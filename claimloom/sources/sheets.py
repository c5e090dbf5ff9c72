"""Lossless parsing of spreadsheet exports (CSV) into typed columns."""

from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql.types import StructField, StructType

from claimloom.functions.sql import column_list, literal, quoted
from claimloom.sources.schemas import DATE_TYPE, FEE_TYPE, ID_TYPE, TEXT_TYPE

_CORRUPT_RECORD_COLUMN = "unsplit_line"

# The spreadsheet format of each type; the capture group is the part to cast. Spark's casts alone
# would also accept a bare year as a date, and a fee with three decimals.
_TYPE_PATTERNS = {
    ID_TYPE: r"(-?[0-9]+)(?:\.0)?",
    FEE_TYPE: r"(-?[0-9]+(?:\.[0-9]{1,2}0*)?)",
    DATE_TYPE: r"([0-9]{4}-[0-9]{2}-[0-9]{2})",
}


def build_raw_schema(schema: StructType) -> StructType:
    """Return an all-string read schema with a corrupt record column for malformed lines."""
    return StructType(
        [
            StructField(name, TEXT_TYPE)
            for name in (*schema.names, _CORRUPT_RECORD_COLUMN)
        ]
    )


def csv_options() -> dict[str, str]:
    """Return reader options that preserve text verbatim and reject a mismatched header."""
    return {
        "header": "true",
        "enforceSchema": "false",
        "multiLine": "true",
        "escape": '"',
        "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
        # With a sentinel that matches no cell, only unquoted empty cells are null; "" stays empty.
        "nullValue": uuid4().hex,
    }


def cast_cells(raw_df: DataFrame, schema: StructType) -> DataFrame:
    """Cast string cells to ``schema``, adding the ``raw`` values and a ``reason`` for invalid rows.

    Invalid cells become null. Empty cells, and 'nan' for a fee, also become null but are valid.
    """
    value_exprs = []
    error_exprs = [
        f"IF({_CORRUPT_RECORD_COLUMN} IS NULL, NULL, 'wrong number of cells')"
    ]
    for field in schema:
        column = quoted(field.name)
        type_name = field.dataType.simpleString()
        if field.dataType == TEXT_TYPE:
            value_exprs.append(column)
            continue
        cast_expr = rf"try_cast(regexp_extract({column}, r'^{_TYPE_PATTERNS[field.dataType]}\z') AS {type_name})"
        null_tokens = "'', 'nan'" if field.dataType == FEE_TYPE else "''"
        message = literal(f"{field.name} is not a {type_name}")
        value_exprs.append(f"{cast_expr} AS {column}")
        error_exprs.append(
            f"IF({column} NOT IN ({null_tokens}) AND {cast_expr} IS NULL, {message}, NULL)"
        )
    raw_columns = build_raw_schema(schema).names
    return raw_df.selectExpr(
        *value_exprs,
        f"nullif(concat_ws('; ', {', '.join(error_exprs)}), '') AS reason",
        f"struct({column_list(raw_columns)}) AS raw",
        *(name for name in raw_df.columns if name not in raw_columns),
    )
