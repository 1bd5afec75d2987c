"""Transformations for sheets: grids of string cells whose headers vary from sheet to sheet.

Decoded workbooks and portal uploads share this format. A large sheet is split into blocks of rows, each of which
repeats the sheet's headers and `row_count`. Headers are matched with array expressions, once per block, so any number
of layouts can be processed in a single pass without a shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    expr,
    isnotnull,
    lit,
    map_from_arrays,
    transform,
    try_element_at,
    when,
)

from churnhouse.functions.headers import SourceLayout
from churnhouse.sources.layouts import CORE_SOURCES, LAYOUTS, STAGING_LAYOUT

SHEET_SCHEMA = (
    "sheet_id bigint, delivery_id bigint, load_date date, source_name string, headers array<string>, "
    "row_count bigint, error string, block_no int, first_row_no int, cell_rows array<array<string>>"
)
_SHEET_METADATA_COLUMNS = ("sheet_id", "delivery_id", "load_date", "source_name")


def from_portal(uploads: DataFrame) -> DataFrame:
    """Convert portal uploads, which have `headers` and `cell_rows`, to sheets with rows numbered from 1."""
    return uploads.selectExpr(
        "*",
        "bigint(size(cell_rows)) AS row_count",
        "string(NULL) AS error",
        "0 AS block_no",
        "1 AS first_row_no",
    )


def filter_by_source(df: DataFrame, source_names: Sequence[str]) -> DataFrame:
    """Filter sheets or files to the given sources."""
    return df.filter(col("source_name").isin(*source_names))


def select_sheet_metadata(sheets: DataFrame) -> DataFrame:
    """Return one row per sheet, without its cells."""
    return sheets.filter("block_no = 0").drop("block_no", "first_row_no", "cell_rows")


def explode_rows(sheets: DataFrame) -> DataFrame:
    """Return one row per data row, with its `row_no` and its `cells` as an array."""
    exploded = sheets.selectExpr("*", "posexplode(cell_rows) AS (_offset, cells)")
    numbered = exploded.withColumn("row_no", expr("first_row_no + _offset"))
    return numbered.drop("_offset", "block_no", "first_row_no", "cell_rows")


def apply_layout(sheets: DataFrame, layout: SourceLayout) -> DataFrame:
    """Return the data rows as an extract: the layout's columns as strings, and the row number as `row_id`.

    Short rows are padded with nulls. A sheet that matches none of the columns produces no rows.
    """
    fields = ["bigint(first_row_no + position) AS row_id"]
    for index, name in enumerate(layout.columns):
        value_expr = f"get(cells, _places[{index}] - 1)"
        if name in layout.defaults:
            value_expr = (
                f"IF(_places[{index}] IS NULL, '{layout.defaults[name]}', {value_expr})"
            )
        fields.append(f"{value_expr} AS {name}")
    # Null out the cells instead of filtering, so the optimiser does not match each sheet's headers twice.
    cell_rows = "IF(array_max(_places) IS NULL, NULL, cell_rows)"
    rows_expr = f"inline(transform({cell_rows}, (cells, position) -> struct({', '.join(fields)})))"
    return sheets.withColumn("_places", layout.positions).selectExpr(
        *_SHEET_METADATA_COLUMNS, rows_expr
    )


def explode_cells(sheets: DataFrame) -> DataFrame:
    """Return one row per data cell under a non-empty header: `sheet_id`, `row_no`, `col_no`, `header`, `value`."""
    columns = explode_rows(sheets).selectExpr(
        "sheet_id", "row_no", "cells", "posexplode(headers) AS (_index, header)"
    )
    return columns.filter("header != ''").selectExpr(
        "sheet_id",
        "row_no",
        "_index + 1 AS col_no",
        "header",
        "get(cells, _index) AS value",
    )


def header_matches(layout: SourceLayout) -> Column:
    """Return an array with one struct per layout column: its name as `target` and the matching source `col_no`."""
    return arrays_zip(
        lit(list(layout.columns)).alias("target"), layout.positions.alias("col_no")
    )


def column_mapping(layout: SourceLayout) -> Column:
    """Return a map from each layout column to its matching source header, or to null if unmatched."""
    matched_headers = transform(
        layout.positions, lambda position: try_element_at("headers", position)
    )
    return map_from_arrays(lit(list(layout.columns)), matched_headers)


def with_alias_matches(sheets: DataFrame) -> DataFrame:
    """Return one row per core, fallback or demographics sheet, with its `header_matches` as `matches`."""
    metadata = filter_by_source(
        select_sheet_metadata(sheets), [*CORE_SOURCES, "demographics"]
    )
    matches = when(
        expr("source_name = 'demographics'"), header_matches(LAYOUTS["demographics"])
    )
    return metadata.withColumn(
        "matches", matches.otherwise(header_matches(STAGING_LAYOUT))
    )


def resolve_aliases(sheets: DataFrame) -> DataFrame:
    """Return the source `header` and `col_no` for each sheet and `target` column. Both are null if unmatched."""
    targets = with_alias_matches(sheets).selectExpr(
        "sheet_id", "headers", "inline_outer(matches)"
    )
    return targets.selectExpr(
        "sheet_id", "target", "try_element_at(headers, col_no) AS header", "col_no"
    )


def extract_known_cells(sheets: DataFrame) -> DataFrame:
    """Return the cells of the service, location and population columns, with their canonical `column_name`."""
    sources_by_columns: dict[tuple[str, ...], list[str]] = {}
    for source_name, layout in LAYOUTS.items():
        if layout.known:
            sources_by_columns.setdefault(layout.known, []).append(source_name)
    matches = coalesce(
        *(
            when(
                col("source_name").isin(source_names),
                header_matches(SourceLayout(known=known_columns)),
            )
            for known_columns, source_names in sources_by_columns.items()
        )
    )
    matched = sheets.withColumn(
        "_matches", F.filter(matches, lambda match: isnotnull(match["col_no"]))
    )
    cells = explode_rows(matched).selectExpr(
        "sheet_id", "row_no", "cells", "inline(_matches)"
    )
    return cells.selectExpr(
        "sheet_id", "row_no", "target AS column_name", "get(cells, col_no - 1) AS value"
    )
