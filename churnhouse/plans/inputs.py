"""Input readers and helpers shared by most jobs."""

from pyspark.sql import DataFrame, SparkSession

from churnhouse.model import DIM_CUSTOMER, DIM_TIME, FACT, Table
from churnhouse.sources.extracts import core_or_fallback, read_fallback, read_table
from churnhouse.sources.filesystem import Folder
from churnhouse.sources.workbooks import read_workbook_folder
from churnhouse.warehouse.staging import clean
from churnhouse.warehouse.store import Warehouse

# Maps each warehouse table to the input table holding its state from previous loads.
STORED_TABLES = {
    DIM_CUSTOMER: "stored_customers",
    DIM_TIME: "stored_dates",
    FACT: "stored_facts",
}


def read_core(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the core extract, dropping the large free-text `notes` column."""
    return read_table(spark, data_dir, "core_extract").drop("notes")


def read_core_or_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the core extract, using the fallback extract for missing load dates. Either extract may be absent."""
    core = read_table(spark, data_dir, "core_extract", missing_ok=True).drop("notes")
    return core_or_fallback(core, read_fallback(spark, data_dir))


def read_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the core extract as cleaned facts."""
    return clean(read_core(spark, data_dir))


def read_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the `workbook_files` table if it exists; otherwise read .xlsx files recursively from `data_dir`."""
    if Folder(spark, data_dir).matches("workbook_files.parquet"):
        return read_table(spark, data_dir, "workbook_files")
    return read_workbook_folder(spark, data_dir)


def copy_stored_tables(spark: SparkSession, data_dir: str, *tables: Table) -> Warehouse:
    """Return a new warehouse seeded with writable copies of the given stored tables."""
    return Warehouse.fresh(
        spark,
        {table: read_table(spark, data_dir, STORED_TABLES[table]) for table in tables},
    )


def with_stored_key(customers: DataFrame, data_dir: str) -> DataFrame:
    """Add `stored_sk` to deduplicated customers: the surrogate key before the job ran, or null for new customers."""
    stored_customers = read_table(customers.sparkSession, data_dir, "stored_customers")
    return customers.join(
        stored_customers.selectExpr("customer_id", "customer_sk AS stored_sk"),
        "customer_id",
        "left",
    )
