"""Decode dealer workbooks, or their CSV equivalents, on the executors.

Each workbook file is a row of `file_id`, `delivery_id`, `load_date`, `source_name` and `content`, read from a table or
a folder. Workbooks are not splittable, so decoding is parallelised across files.
"""

import csv
import datetime
import io
import logging
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    format_string,
    lit,
    lower,
    nullif,
    regexp_extract,
    shiftrightunsigned,
    struct,
    to_date,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from churnhouse.functions.text import map_values
from churnhouse.operators.joins import estimated_bytes
from churnhouse.scratch import materialize
from churnhouse.sources import xlsx
from churnhouse.sources.layouts import SOURCE_NAMES
from churnhouse.sources.sheets import SHEET_SCHEMA

log = logging.getLogger(__name__)

# Serialise the decoder with each task, so this package does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(xlsx)

# Maps the suffix of a lowercased file stem to its source name.
SOURCE_BY_FILE_SUFFIX = {
    **{name: name for name in SOURCE_NAMES},
    "customer_churn": "core",
    "customerchurn": "fallback",
}
WORKBOOK_LISTING = {"recursiveFileLookup": True, "pathGlobFilter": "*.[xX][lL][sS][xX]"}
_CSV_LISTING = {"recursiveFileLookup": True, "pathGlobFilter": "*.{[cC][sS][vV],txt}"}

# Parses a file's bytes into headers and data rows.
SheetReader = Callable[[bytes], tuple[list[str | None], list[list[str | None]]]]

# Parquet readers load 4,096 blocks per batch, so blocks must be small.
_BLOCK_ROWS = 128
_ROWS_PER_BATCH = 8192
_FIRST_DATA_ROW = 2
_SPLIT_BYTES = 128 * 2**20


def read_workbook_folder(
    spark: SparkSession, folder: str, as_of: datetime.date | None = None
) -> DataFrame:
    """Recursively read a folder's .xlsx files as workbook files. See `parse_file_metadata` for the naming rules."""
    binary_files = (
        spark.read.format("binaryFile").options(**WORKBOOK_LISTING).load(folder)
    )
    return parse_file_metadata(binary_files, as_of or datetime.date.today())


def read_csv_deliveries(
    spark: SparkSession, folder: str, as_of: datetime.date | None = None
) -> DataFrame:
    """Recursively read a folder's .csv and .txt files, using the same naming rules as workbooks."""
    binary_files = spark.read.format("binaryFile").options(**_CSV_LISTING).load(folder)
    return parse_file_metadata(binary_files, as_of or datetime.date.today())


def parse_file_metadata(
    binary_files: DataFrame, as_of: datetime.date | None = None
) -> DataFrame:
    """Derive ids, load date and source from the paths in a batch or streaming `binaryFile` DataFrame.

    The load date is the last yyyy-mm-dd folder in the path, falling back to `as_of` and then the file's modification
    date. Files with the same folder and load date form a delivery, so a folder that is reused every month produces a
    new delivery each time. Ids are hashes of `path` and date. The source is looked up by file name suffix in
    `SOURCE_BY_FILE_SUFFIX`.

    Partition folders named `load_date=...`, `delivery_id=...` or `source_name=...` set those values explicitly.
    """
    explicit_id = regexp_extract("path", r"/delivery_id=(-?[0-9]+)/", 1).try_cast(
        "bigint"
    )
    explicit_source = nullif(
        regexp_extract("path", r"/source_name=([^/]+)/", 1), lit("")
    )
    folder_date = regexp_extract(
        "path", r"^.*/(?:load_date=)?([0-9]{4}-[0-9]{2}-[0-9]{2})/", 1
    ).try_cast("date")
    stem = lower(regexp_extract("path", r"([^/]*)\.[^.]*$", 1))
    suffix = regexp_extract(stem, rf"(?<![a-z])({'|'.join(SOURCE_BY_FILE_SUFFIX)})$", 1)
    load_date = coalesce(folder_date, lit(as_of), to_date("modificationTime"))
    # Skip the `~$` lock files that spreadsheet applications create next to open workbooks.
    return binary_files.where(~stem.startswith("~$")).select(
        _hashed_id(col("path"), load_date).alias("file_id"),
        coalesce(
            explicit_id, _hashed_id(regexp_extract("path", r"^(.*)/", 1), load_date)
        ).alias("delivery_id"),
        load_date.alias("load_date"),
        coalesce(
            explicit_source, map_values(suffix, SOURCE_BY_FILE_SUFFIX), stem
        ).alias("source_name"),
        "content",
        "path",
    )


def with_path(files: DataFrame) -> DataFrame:
    """Add an id-based `path` to files read from a table, so that log messages and ledgers can identify any file."""
    if "path" in files.columns:
        return files
    return files.withColumn(
        "path", format_string("delivery %d/file %d", "delivery_id", "file_id")
    )


def decode_workbooks(
    files: DataFrame,
    *,
    with_cells: bool = True,
    missing_texts: frozenset[str] = xlsx.MISSING_TEXTS,
) -> DataFrame:
    """Decode the first tab of each workbook into a sheet (see `sources.sheets`) whose `sheet_id` is the `file_id`.

    An unreadable file produces a sheet with an `error` and no rows instead of failing the job. If `with_cells` is
    False, files are still fully parsed, but only headers and row counts are returned.
    """
    return _decode(
        files, lambda content: xlsx.read_first_sheet(content, missing_texts), with_cells
    )


def decode_csv_files(files: DataFrame) -> DataFrame:
    """Decode UTF-8 CSV files, each with its own header line, into sheets as `decode_workbooks` does.

    Empty fields become null, fields beyond the last header are dropped, and any resulting all-null rows are skipped.
    """

    def parse_csv(content: bytes) -> tuple[list[str | None], list[list[str | None]]]:
        csv.field_size_limit(max(len(content), csv.field_size_limit()))
        records = csv.reader(
            io.StringIO(content.decode("utf-8-sig"), newline=""), strict=True
        )
        headers = [field or None for field in next(records, [])]
        rows = (
            [field or None for field in record[: len(headers)]] for record in records
        )
        return headers, list(filter(any, rows))

    return _decode(files, parse_csv, with_cells=True)


def extract_workbooks(
    files: DataFrame,
    scratch: str | None = None,
    decode: Callable[[DataFrame], DataFrame] = decode_workbooks,
    *,
    by_source: bool = False,
) -> DataFrame:
    """Decode files into materialized sheets, stored in `scratch` if given, and log a warning for unreadable files.

    If `by_source` is True, the output is partitioned by source so downstream steps scan only the sources they need.
    """
    sheets = materialize(decode(files), scratch, "source_name" if by_source else None)
    error_count, example = (
        sheets.where("error IS NOT NULL")
        .agg(count("*"), F.min(struct("path", "error")))
        .first()
    )
    if error_count:
        log.warning(
            "%d workbooks are unreadable and count as empty, such as %s (%s).",
            error_count,
            *example,
        )
    return sheets


def _decode(files: DataFrame, read_sheet: SheetReader, with_cells: bool) -> DataFrame:
    schema = StructType.fromDDL(f"{SHEET_SCHEMA}, path string")
    arrow_schema = to_arrow_schema(schema)

    def iter_blocks(content: bytes) -> Iterator[dict]:
        first_block = {"block_no": 0, "first_row_no": _FIRST_DATA_ROW}
        try:
            headers, rows = read_sheet(content)
        except MemoryError:
            raise
        except Exception as error:
            yield {**first_block, "error": f"{type(error).__name__}: {error}"}
            return
        cells = rows if with_cells else []
        for block_no, start in enumerate(range(0, max(len(cells), 1), _BLOCK_ROWS)):
            meta = {"block_no": block_no, "first_row_no": _FIRST_DATA_ROW + start}
            yield {
                **meta,
                "headers": headers,
                "row_count": len(rows),
                "cell_rows": cells[start : start + _BLOCK_ROWS],
            }

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffered_row_count = [], 0
        for batch in batches:
            for file_meta, content in zip(
                batch.drop_columns("content").to_pylist(), batch["content"], strict=True
            ):
                for block in iter_blocks(content.as_py()):
                    buffer.append(file_meta | block)
                    buffered_row_count += 1 + len(block.get("cell_rows", ()))
                    if buffered_row_count >= _ROWS_PER_BATCH:
                        yield pa.RecordBatch.from_pylist(buffer, arrow_schema)
                        buffer, buffered_row_count = [], 0
        if buffer:
            yield pa.RecordBatch.from_pylist(buffer, arrow_schema)

    metadata_columns = (
        "file_id AS sheet_id",
        "delivery_id",
        "load_date",
        "source_name",
        "path",
    )
    inputs = with_path(files).selectExpr(*metadata_columns, "content")
    return _repartition_for_decoding(inputs).mapInArrow(decode_batches, schema)


def _repartition_for_decoding(files: DataFrame) -> DataFrame:
    """Repartition inputs smaller than one split per core, because decoding is far more expensive than reading."""
    cores = files.sparkSession.sparkContext.defaultParallelism
    return (
        files.repartition(cores, "sheet_id")
        if estimated_bytes(files) < cores * _SPLIT_BYTES
        else files
    )


def _hashed_id(path: Column, load_date: Column) -> Column:
    return shiftrightunsigned(xxhash64(path, load_date), 1)
