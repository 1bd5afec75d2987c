"""Read and write folders of CSV files, round-tripping any string losslessly.

Files are UTF-8, quoted as in RFC 4180. Null is an empty field and an empty string is `""`. Since a quoted field may
contain line breaks, files are not splittable, and reads are only parallel across files.
"""

import csv
import re
import uuid
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    collect_list,
    min_by,
    monotonically_increasing_id,
    sort_array,
)
from pyspark.sql.types import StructType

_DIALECT = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_ROWS_PER_FILE = 1_000_000


def write_csv_folder(df: DataFrame, folder: str) -> None:
    """Write `df` as CSV files with headers. The folder must not already exist."""
    df.write.options(**_DIALECT, lineSep="\n", maxRecordsPerFile=_ROWS_PER_FILE).csv(
        folder
    )


def read_csv_folder(
    spark: SparkSession, paths: str | list[str], schema: StructType
) -> DataFrame:
    """Read a CSV folder or list of files, applying `schema` by position and failing on malformed records."""
    # Spark converts every field equal to `nullValue` to null, even a quoted one. Use a sentinel that appears in no
    # file, so that only unquoted empty fields become null.
    read_options = {"nullValue": uuid.uuid4().hex, "mode": "FAILFAST"}
    return (
        spark.read.schema(schema)
        .options(**_DIALECT, **read_options, multiLine=True)
        .csv(paths)
    )


def group_files_by_headers(
    spark: SparkSession, folder: str
) -> list[tuple[list[str], list[str]]]:
    """Group a folder's files by header line, returning (column names, file paths) for each group."""
    lines = spark.read.text(folder).filter("_metadata.file_block_start = 0")
    numbered = lines.select(
        "_metadata.file_path", "value", monotonically_increasing_id().alias("line_no")
    )
    first_lines = numbered.groupBy("file_path").agg(
        min_by("value", "line_no").alias("header")
    )
    header_groups = (
        first_lines.groupBy("header")
        .agg(sort_array(collect_list("file_path")))
        .collect()
    )
    return [
        (
            next(csv.reader([header.removeprefix("\N{BYTE ORDER MARK}")])),
            list(map(_to_glob_escaped_path, uris)),
        )
        for header, uris in sorted(header_groups)
    ]


def _to_glob_escaped_path(uri: str) -> str:
    """Decode a file URI and escape its glob characters, so that Spark reads it as a literal path."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", unquote(uri))
