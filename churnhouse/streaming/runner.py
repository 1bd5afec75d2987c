"""Read landing folders as streams and run streaming queries that write to a warehouse."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from churnhouse.sources.extracts import SCHEMAS
from churnhouse.sources.workbooks import WORKBOOK_LISTING, parse_file_metadata
from churnhouse.warehouse.store import Warehouse

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


def watch_table(
    spark: SparkSession,
    folder: str,
    table_name: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream Parquet files from a landing folder, using the declared schema of the input table `table_name`."""
    return (
        spark.readStream.schema(SCHEMAS[table_name])
        .options(**_rate_limit_options(files_per_batch))
        .parquet(folder)
    )


def watch_workbooks(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream .xlsx files from a landing folder and its subfolders as workbook files."""
    reader = spark.readStream.format("binaryFile").schema(_BINARY_FILE_SCHEMA)
    return parse_file_metadata(
        reader.options(**WORKBOOK_LISTING, **_rate_limit_options(files_per_batch)).load(
            folder
        )
    )


def start(
    stream: DataFrame,
    warehouse: Warehouse,
    name: str,
    write_batch: Callable[[DataFrame, int], object],
    every: str | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start the streaming query `name`, or resume it from its checkpoint in the warehouse.

    If `every` is a trigger interval such as `5 minutes`, the query runs until stopped. If it is None, the query
    processes all available data and then terminates, which suits scheduled jobs.
    """
    writer = stream.writeStream.outputMode(output_mode).foreachBatch(write_batch)
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return writer.trigger(**trigger).start(
        checkpointLocation=f"{warehouse.location}/_streams/{name}"
    )


@contextmanager
def state_partitions(spark: SparkSession, count: int) -> Iterator[None]:
    """Use `count` state store partitions for queries first started in this context. The count cannot change later.

    Every micro-batch commits every state store, so small state needs far fewer than the session's shuffle partitions.
    """
    config_key = "spark.sql.shuffle.partitions"
    previous_value = spark.conf.get(config_key)
    spark.conf.set(config_key, count)
    try:
        yield
    finally:
        spark.conf.set(config_key, previous_value)


def _rate_limit_options(files_per_batch: int | None) -> dict[str, int]:
    return {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
