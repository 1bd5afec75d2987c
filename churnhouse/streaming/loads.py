"""Streaming loads into staging and the star schema.

These jobs write to the same tables as the batch loads. They are stateless: each micro-batch inserts only the rows
missing from the target tables. Replaying a completed batch is therefore a no-op, and replaying a partially written
batch completes it.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType, LongType, StringType

from churnhouse.functions.dates import date_key
from churnhouse.model import (
    DIM_CUSTOMER,
    FACT,
    FILE_LEDGER,
    QUARANTINE,
    STAGING,
    WORKBOOK,
    Table,
)
from churnhouse.scratch import materialize, temporary_folder
from churnhouse.session import run_concurrently
from churnhouse.sources.sheets import filter_by_source
from churnhouse.sources.workbooks import extract_workbooks
from churnhouse.streaming.runner import start
from churnhouse.warehouse.deliveries import extract_accepted_facts, validate_sheets
from churnhouse.warehouse.dimensions import load_customers, load_dates
from churnhouse.warehouse.facts import with_dimension_keys
from churnhouse.warehouse.merge import insert_missing
from churnhouse.warehouse.staging import RAW_COLUMNS, clean, route_rows
from churnhouse.warehouse.store import Warehouse

DISTINCT_ROWS = Table(
    "core_distinct",
    {
        **dict.fromkeys(RAW_COLUMNS, StringType()),
        "load_date": DateType(),
        "date_sk": LongType(),
    },
    partition="date_sk",
)


def stage_stream(
    warehouse: Warehouse, core: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Clean incoming core rows and load them into staging, quarantining rejected rows."""
    rows = core.select("row_id", *RAW_COLUMNS)
    return start(
        rows,
        warehouse,
        "staging",
        lambda batch, _: stage_batch(warehouse, batch),
        every,
    )


def stage_batch(warehouse: Warehouse, raw_rows: DataFrame) -> None:
    """Route one micro-batch of raw core rows to staging and quarantine."""
    routed = route_rows(raw_rows)
    run_concurrently(
        warehouse.spark,
        lambda: insert_missing(
            warehouse, STAGING, routed.filter(col("target") == STAGING.name)
        ),
        lambda: insert_missing(
            warehouse, QUARANTINE, routed.filter(col("target") == QUARANTINE.name)
        ),
    )


def promote_stream(
    warehouse: Warehouse,
    core: DataFrame,
    demographics: DataFrame,
    every: str | None = None,
) -> StreamingQuery:
    """Load incoming core rows as facts with surrogate keys, updating the customer and date dimensions first."""
    facts = clean(core.select("row_id", *RAW_COLUMNS))
    return start(
        facts,
        warehouse,
        "promotion",
        lambda batch, _: promote_batch(warehouse, batch, demographics),
        every,
    )


def promote_batch(
    warehouse: Warehouse, facts: DataFrame, demographics: DataFrame
) -> None:
    """Load one micro-batch of cleaned rows into the customer and date dimensions, then into the fact table."""
    spark = warehouse.spark
    with temporary_folder(spark) as scratch:
        # Materialize the batch because the steps below scan it four times, mostly for a single column.
        facts = materialize(facts, scratch)
        run_concurrently(
            spark,
            lambda: load_customers(warehouse, facts, demographics),
            lambda: load_dates(warehouse, facts),
        )
        customer_keys = warehouse.read(DIM_CUSTOMER).select(
            "customer_id", "customer_sk"
        )
        insert_missing(warehouse, FACT, with_dimension_keys(facts, customer_keys))


def ingest_workbooks(
    warehouse: Warehouse, files: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Stage or reject each incoming core workbook as a whole, and record its outcome in the file ledger."""
    core_files = filter_by_source(files, ["core"])
    return start(
        core_files,
        warehouse,
        "workbooks",
        lambda batch, _: ingest_batch(warehouse, batch),
        every,
    )


def ingest_batch(warehouse: Warehouse, files: DataFrame) -> None:
    """Stage one micro-batch of workbook files. The ledger is written last, so any file it lists is fully processed."""
    with temporary_folder(warehouse.spark) as scratch:
        sheets = extract_workbooks(files, scratch)
        outcomes = materialize(validate_sheets(sheets), scratch)
        insert_missing(
            warehouse,
            STAGING,
            extract_accepted_facts(sheets, outcomes),
            ["sheet_id", "row_id", "channel"],
        )
        insert_missing(warehouse, FILE_LEDGER, outcomes, ["sheet_id", "channel"])


def ingested_files(warehouse: Warehouse) -> DataFrame:
    """Return each processed file's outcome with its staged row count, churned row count and total monthly charges."""
    metrics = {
        "staged_rows": count("*"),
        "churned_rows": F.sum("churn_flag"),
        "monthly_sum": F.sum("monthly_charges").cast("decimal(24,2)"),
    }
    grouped_by_file = warehouse.read(STAGING, channel=WORKBOOK).groupBy("sheet_id")
    staged_totals = grouped_by_file.agg(
        *(expr.alias(name) for name, expr in metrics.items())
    )
    files = warehouse.read(FILE_LEDGER, channel=WORKBOOK).join(
        staged_totals, "sheet_id", "left"
    )
    return files.selectExpr(
        "sheet_id AS file_id",
        "outcome",
        *(f"zeroifnull({name}) AS {name}" for name in metrics),
    )


def drop_resent_rows(
    warehouse: Warehouse, core: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Deduplicate raw core rows into `DISTINCT_ROWS`, regardless of how often or how late they are resent.

    `dropDuplicates` would keep a second copy of every row in the state store indefinitely, and would shuffle all
    duplicates of a row to one task. This job deduplicates within each task first, and scans only the partitions for
    the batch's load dates.
    """

    def write_batch(batch: DataFrame, _: int) -> None:
        deduplicated = batch.distinct().withColumn("date_sk", date_key("load_date"))
        insert_missing(warehouse, DISTINCT_ROWS, deduplicated, RAW_COLUMNS)

    return start(
        core.select(*RAW_COLUMNS), warehouse, "distinct_rows", write_batch, every
    )
