"""Tabular inputs: a data folder of Parquet tables with known schemas, or single files with unknown headers."""

import datetime
import logging
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, lit, monotonically_increasing_id

from churnhouse.model import (
    CUSTOMER_ATTRIBUTES,
    CITY_METRICS,
    MEASURES,
    GEOGRAPHY_COLUMNS,
    PLAN_COLUMNS,
    SERVICES,
)
from churnhouse.operators.columns import apply_layout
from churnhouse.operators.joins import union_by_name
from churnhouse.sources.layouts import LAYOUTS

log = logging.getLogger(__name__)


def _string_columns_ddl(*names: str) -> str:
    return ", ".join(f"{name} string" for name in names)


_ROW_METADATA_DDL = "row_id bigint, load_date date"
_FILE_METADATA_DDL = "delivery_id bigint, load_date date, source_name string"

# Schemas of the tables in a data folder, each stored as `<name>.parquet`. Raw values are strings until cleaned.
SCHEMAS = {
    "core_extract": (
        f"{_ROW_METADATA_DDL}, received_at timestamp_ntz, {_string_columns_ddl('customer_id', *MEASURES, 'churn_label', *PLAN_COLUMNS, 'notes')}"
    ),
    "fallback_extract": f"{_ROW_METADATA_DDL}, {_string_columns_ddl('id', 'tenure', 'contract', 'monthlycharges', 'totalcharges', 'churn')}",
    "demographics_extract": f"{_ROW_METADATA_DDL}, {_string_columns_ddl('customer_id', *CUSTOMER_ATTRIBUTES)}",
    "location_extract": f"{_ROW_METADATA_DDL}, {_string_columns_ddl('customer_id', *GEOGRAPHY_COLUMNS)}",
    "services_extract": f"{_ROW_METADATA_DDL}, {_string_columns_ddl('customer_id', *SERVICES)}",
    "population_extract": f"row_id bigint, {_string_columns_ddl('city', 'state', *CITY_METRICS)}",
    "workbook_files": f"file_id bigint, {_FILE_METADATA_DDL}, content binary",
    "portal_sheets": f"sheet_id bigint, {_FILE_METADATA_DDL}, headers array<string>, cell_rows array<array<string>>",
    "category_map": _string_columns_ddl("column_name", "variant_text", "standard_text"),
    "stored_customers": (
        "customer_sk bigint, customer_id string, gender string, senior_citizen tinyint, partner string, "
        "dependents string, age_group string, effective_from date, effective_to date, is_current tinyint"
    ),
    "stored_facts": (
        "fact_sk bigint, customer_sk bigint, date_sk bigint, monthly_charges decimal(10,2), "
        "total_charges decimal(12,2), tenure_months int, churn_flag tinyint, churn_label string"
    ),
    "stored_dates": "date_sk bigint, d_date date, year int, quarter int, month int, day int",
}


@dataclass(frozen=True)
class Sources:
    """Raw DataFrames used to build the dimensions, with standard column names. Every source is optional.

    Rows are ordered by `row_id`, or by `sheet_id` and then `row_id` if they come from sheets. Customer ids come from
    `customers`, falling back to `core` and then to the staged rows.
    """

    core: DataFrame | None = None
    demographics: DataFrame | None = None
    location: DataFrame | None = None
    population: DataFrame | None = None
    services: DataFrame | None = None
    customers: DataFrame | None = None


def source_order_columns(df: DataFrame) -> list[str]:
    """Return the columns that sort source rows in delivery order."""
    return ["sheet_id", "row_id"] if "sheet_id" in df.columns else ["row_id"]


def table_path(folder: str, name: str) -> str:
    """Return the path of a table in a data folder."""
    return f"{folder}/{name}.parquet"


def read_table(
    spark: SparkSession, folder: str, name: str, *, missing_ok: bool = False
) -> DataFrame:
    """Read a table from a data folder. With `missing_ok`, warn and return an empty DataFrame if it is missing."""
    try:
        return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))
    except AnalysisException as error:
        if not missing_ok or error.getCondition() != "PATH_NOT_FOUND":
            raise
    log.warning("%s is missing and counts as empty.", table_path(folder, name))
    return spark.createDataFrame([], SCHEMAS[name]).limit(0)


def read_sources(spark: SparkSession, folder: str) -> Sources:
    """Read the five extracts that feed the dimensions, treating missing ones as empty."""
    names = ("core", "demographics", "location", "population", "services")
    return Sources(
        **{
            name: read_table(spark, folder, f"{name}_extract", missing_ok=True)
            for name in names
        }
    )


def read_fallback(spark: SparkSession, folder: str) -> DataFrame:
    """Read the legacy system's extract, which may be missing, and map its columns to the core extract's names."""
    raw_df = read_table(spark, folder, "fallback_extract", missing_ok=True)
    return apply_layout(raw_df, LAYOUTS["fallback"], keep=("row_id", "load_date"))


def as_extract(
    raw_df: DataFrame, source_name: str, load_date: datetime.date
) -> DataFrame:
    """Map file or database rows with any accepted headers to a source's layout, and add `row_id` and `load_date`.

    `row_id` follows the order in which `raw_df` is read, so pass the DataFrame directly from its reader.
    """
    metadata_cols = {
        "row_id": monotonically_increasing_id(),
        "load_date": lit(load_date),
    }
    return apply_layout(raw_df, LAYOUTS[source_name]).withColumns(metadata_cols)


def core_or_fallback(core: DataFrame, fallback: DataFrame) -> DataFrame:
    """Union `core` with the `fallback` rows for load dates missing from `core`, tagging each row with `source_name`.

    Raises:
        ValueError: If both sources are empty.
    """
    if core.isEmpty() and fallback.isEmpty():
        raise ValueError(
            "There is nothing to load: the core and the fallback source are both missing or empty."
        )
    # Safe to broadcast: at most one row per calendar day, regardless of the extract's size.
    core_dates = broadcast(core.select("load_date").distinct())
    sources = {
        "core": core,
        "fallback": fallback.join(core_dates, "load_date", "left_anti"),
    }
    return union_by_name(
        df.withColumn("source_name", lit(name)) for name, df in sources.items()
    )
