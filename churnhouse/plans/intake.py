"""Jobs that ingest dealer workbooks and portal sheets. The workbook jobs also accept a directory of .xlsx files."""

from pyspark.sql import DataFrame, SparkSession

from churnhouse.plans.inputs import read_workbooks
from churnhouse.quality.profiles import build_file_report, summarize_header_drift
from churnhouse.scratch import new_scratch_path
from churnhouse.sources import sheets
from churnhouse.sources.extracts import read_table
from churnhouse.sources.layouts import CORE_SOURCES, STAGING_LAYOUT
from churnhouse.sources.workbooks import decode_workbooks, extract_workbooks
from churnhouse.warehouse.deliveries import build_delivery_customers, extract_sources
from churnhouse.warehouse.staging import STAGED_COLUMNS, clean


def scan_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the first sheet of every workbook into text cells, skipping corrupt files with a warning."""
    decoded_sheets = extract_workbooks(read_workbooks(spark, data_dir))
    return sheets.explode_cells(decoded_sheets).withColumnRenamed("sheet_id", "file_id")


def validate_source_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each workbook is readable before loading, and report its row count and headers or its error."""
    return build_file_report(
        decode_workbooks(read_workbooks(spark, data_dir), with_cells=False)
    )


def extract_source_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each delivery's seven sources to raw directories and report which are present or missing."""
    return extract_sources(
        read_workbooks(spark, data_dir), new_scratch_path(spark, "raw")
    )


def resolve_header_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mapping from source headers to warehouse columns for each portal sheet."""
    return sheets.resolve_aliases(_read_portal_sheets(spark, data_dir))


def stage_mixed_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize portal sheets to the staging schema, handling header aliases and reordered or missing columns."""
    raw_rows = sheets.apply_layout(
        sheets.filter_by_source(_read_portal_sheets(spark, data_dir), CORE_SOURCES),
        STAGING_LAYOUT,
    )
    return clean(raw_rows).selectExpr(
        "sheet_id", "int(row_id) AS row_no", *STAGED_COLUMNS
    )


def project_known_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the service, location and population cells of each portal sheet, using canonical column names."""
    return sheets.extract_known_cells(_read_portal_sheets(spark, data_dir))


def customers_from_mixed_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the customer rows for each portal delivery. Any column, including the ID, may be missing or renamed."""
    return build_delivery_customers(_read_portal_sheets(spark, data_dir))


def header_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each source's header variants, when they were first seen and which ones the load ignores."""
    return summarize_header_drift(_read_portal_sheets(spark, data_dir))


def _read_portal_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    return sheets.from_portal(read_table(spark, data_dir, "portal_sheets"))
