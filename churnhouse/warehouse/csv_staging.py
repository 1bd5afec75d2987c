"""Stage the core extract from a folder of CSV files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from churnhouse.functions.headers import SourceLayout
from churnhouse.operators.columns import require_columns
from churnhouse.operators.joins import union_by_name
from churnhouse.sources.csv_folder import group_files_by_headers, read_csv_folder
from churnhouse.sources.extracts import SCHEMAS
from churnhouse.sources.layouts import CORE_ALIASES
from churnhouse.warehouse.staging import RAW_COLUMNS, StagingReport, stage
from churnhouse.warehouse.store import Warehouse

_LAYOUT = SourceLayout(CORE_ALIASES, known=("row_id", "load_date", "notes"))


def stage_csv_folder(warehouse: Warehouse, folder: str) -> StagingReport:
    """Stage CSV files containing the core extract's columns. Column order and header aliases may vary by file.

    `notes` is optional, and unknown columns are ignored. Staging an empty folder is a no-op.

    Raises:
        MissingColumnsError: If any file is missing a required column, in which case nothing is staged.
    """
    extracts = [
        _read_layout(warehouse.spark, *group)
        for group in group_files_by_headers(warehouse.spark, folder)
    ]
    return (
        stage(warehouse, union_by_name(extracts))
        if extracts
        else StagingReport(0, 0, frozenset())
    )


def _read_layout(
    spark: SparkSession, headers: list[str], paths: list[str]
) -> DataFrame:
    """Read files with identical headers, applying the core extract's column names and declared types."""
    names_by_position = {
        position: name for name, position in _LAYOUT.match(headers).items() if position
    }
    require_columns(
        list(names_by_position.values()), ("row_id", *RAW_COLUMNS), paths[0]
    )
    schema = StructType.fromDDL(SCHEMAS["core_extract"])
    fields = [
        (
            schema[names_by_position[pos]]
            if pos in names_by_position
            else StructField(f"ignored_{pos}", StringType())
        )
        for pos in range(1, len(headers) + 1)
    ]
    return read_csv_folder(spark, paths, StructType(fields)).select(
        *names_by_position.values()
    )
