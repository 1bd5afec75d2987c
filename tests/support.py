"""Helpers for building test DataFrames and comparing results."""

import datetime
from collections import Counter
from pathlib import Path
from urllib.parse import urlparse

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from churnhouse.model import Table
from churnhouse.sources.extracts import SCHEMAS, table_path
from churnhouse.warehouse.store import Warehouse

JAN, FEB, MAR, APR = (
    datetime.date(2024, month + 1, 1) - datetime.timedelta(days=1)
    for month in (1, 2, 3, 4)
)

_DEFAULT_VALUES = {
    "load_date": JAN,
    "received_at": datetime.datetime(2024, 2, 1, 3),
    "monthly_charges": "10",
    "total_charges": "100",
    "tenure_months": "10",
    "churn_label": "No",
}


def extract(spark: SparkSession, source: str, *rows: dict) -> DataFrame:
    """Build a source extract from partial rows, filling in default values and row IDs starting at 1."""
    records = [
        {"row_id": row_id, **_DEFAULT_VALUES, **row}
        for row_id, row in enumerate(rows, start=1)
    ]
    return create_dataframe(spark, records, SCHEMAS[f"{source}_extract"])


def create_dataframe(spark: SparkSession, rows: list, schema: str) -> DataFrame:
    """Build a DataFrame from dicts or tuples via Arrow, so its size is known and no Python workers are needed."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        (
            row
            if isinstance(row, dict)
            else dict(zip(arrow_schema.names, row, strict=True))
        )
        for row in rows
    ]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema), schema)


def values(df: DataFrame, *columns: str) -> list:
    """Collect columns as sorted tuples, or one column as sorted values. Nulls sort first."""
    collected = [tuple(row) for row in df.select(*columns or df.columns).collect()]
    collected.sort(key=lambda row: [(value is not None, value) for value in row])
    return [row[0] for row in collected] if len(columns) == 1 else collected


def list_data_files(warehouse: Warehouse, table: Table) -> set[Path]:
    """List a table's Parquet files, so tests can check that a load did not rewrite them."""
    return set(Path(urlparse(warehouse.location).path, table.folder).rglob("*.parquet"))


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the tables in a data directory."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(table_path(data_dir, name)).create_view(name)
        return pa.table(connection.sql(sql))


def assert_matches_sql(result_df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that rows and types match the reference query. Any extra columns must be surrogate keys."""
    expected, actual = run_sql(data_dir, sql), result_df.toArrow()
    assert expected.num_rows > 0
    assert all(
        name.endswith("_sk")
        for name in set(actual.column_names) - set(expected.column_names)
    )
    actual = actual.select(expected.column_names)
    assert actual.schema.types == expected.schema.types
    assert _to_row_counter(actual) == _to_row_counter(expected)


def _to_row_counter(table: pa.Table) -> Counter:
    def round_if_float(value: object) -> object:
        return float(f"{round(value, 10):.8g}") if isinstance(value, float) else value

    return Counter(
        tuple(map(round_if_float, row.values())) for row in table.to_pylist()
    )
