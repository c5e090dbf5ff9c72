"""Test data builders. All people, insurers, cards and codes are synthetic."""

import json
import random
from datetime import UTC, date, datetime, time, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from claimloom.sources.schemas import FEE_TYPE, SCHEMAS

_NON_NULLABLE_COLUMNS = {
    "id",
    "created_at",
    "updated_at",
    "ingest_date",
    "kind",
    "sheet",
}
_TABLES_WITHOUT_KEY = (
    "consultation",
    "discharge",
    "invoice_line",
    "consult_order_map",
    "insured_member",
    "insurer_alias",
)


def day(number: int) -> date:
    """Return the date for a day number, where day 1 is 2024-01-01."""
    return date(2023, 12, 31) + timedelta(number)


def utc_timestamp(number: int, hour: int = 3, minute: int = 0) -> datetime:
    """Return a UTC timestamp on the given day number."""
    return datetime.combine(day(number), time(hour, minute), UTC)


def visit(
    number: int,
    on: int = 1,
    patient: int | None = 1,
    card: str | None = None,
    **columns,
):
    """Build a row for a completed consultation, ingested on the day it took place."""
    return {
        "id": number,
        "ingest_date": day(on),
        "created_at": utc_timestamp(on),
        "updated_at": utc_timestamp(on, 4),
        "patient_profile_id": patient,
        "insurance_data": None if card is None else json.dumps({"member_code": card}),
        "consultation_status": "COMPLETED",
        **columns,
    }


def success(number: int | None, on: int = 1, **columns):
    """Build a successful discharge row for a consultation."""
    return {
        "consultation_id": number,
        "consultation_date": day(on),
        "status_discharge": "Success",
        **columns,
    }


def make_invoice_line(number: int | None, on: int = 1, **columns):
    """Build an invoice line row for a consultation."""
    return {"consult_id": number, "invoice_date": day(on), **columns}


def make_df(spark: SparkSession, columns: str, rows) -> DataFrame:
    """Create a DataFrame from tuples and a DDL schema such as ``"id bigint, name string"``."""
    schema = StructType.fromDDL(columns)
    return spark.createDataFrame(
        _to_arrow_table(schema, [dict(zip(schema.names, row)) for row in rows])
    )


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, nulls first."""
    selected_df = df.selectExpr(*columns) if columns else df
    return sort_nulls_first(map(tuple, selected_df.collect()))


def sort_nulls_first(rows) -> list[tuple]:
    """Sort tuples with nulls first."""
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def write_rows(path: Path, table: str, rows) -> None:
    """Write dicts to one Parquet file with a source table's schema; omitted columns are null."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(SCHEMAS[table], rows), path)


def write_sources(output_dir: Path, **tables) -> str:
    """Write all source tables to a directory; tables not provided are written empty."""
    for name in SCHEMAS:
        write_rows(output_dir / f"{name}.parquet", name, tables.pop(name, []))
    assert not tables, f"unknown tables {list(tables)}"
    return str(output_dir)


def read_rows(source_dir: str, table: str) -> list[dict]:
    """Read all rows of a source table as dicts."""
    return pq.read_table(f"{source_dir}/{table}.parquet").to_pylist()


def write_dirty_sources(source_dir: str, output_dir: Path) -> str:
    """Copy a source directory, injecting nulls, duplicate rows and duplicate keys."""
    rng = random.Random(7)
    tables = {name: read_rows(source_dir, name) for name in SCHEMAS}
    for name, rows in tables.items():
        if name in _TABLES_WITHOUT_KEY:
            key = SCHEMAS[name].names[0]
            sample_size = len(rows) // 30
            rows += [
                {**row, key: rng.choice(rows)[key]}
                for row in rng.sample(rows, sample_size)
            ]
            rows += rng.sample(rows, sample_size) + [rows[len(rows) // 2]] * 300
        if name != "code_repair":
            for column in SCHEMAS[name].names:
                for row in (
                    []
                    if column in _NON_NULLABLE_COLUMNS
                    else rng.sample(rows, len(rows) // 50)
                ):
                    row[column] = None
    return write_sources(output_dir, **tables)


def _to_arrow_table(schema: StructType, rows) -> pa.Table:
    rows = [dict(row) for row in rows]
    fee_columns = [field.name for field in schema if field.dataType == FEE_TYPE]
    for row in rows:
        assert set(row) <= set(schema.names), f"unknown columns in {row}"
        row.update(
            {
                name: Decimal(row[name])
                for name in fee_columns
                if row.get(name) is not None
            }
        )
    return pa.Table.from_pylist(rows, to_arrow_schema(schema))
