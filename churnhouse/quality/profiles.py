"""Data profiling for raw sources, to catch a bad delivery before it is promoted."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    col,
    count_if,
    explode,
    inline,
    isnull,
    length,
    lit,
    struct,
    transform,
    try_element_at,
    when,
    zeroifnull,
)
from pyspark.sql.types import VarcharType

from churnhouse.functions.numbers import is_number, parse_rounded
from churnhouse.functions.text import strip
from churnhouse.model import Table
from churnhouse.sources.sheets import select_sheet_metadata, with_alias_matches
from churnhouse.warehouse.members import value_before_truncation


def profile_text_columns(
    raw_df: DataFrame, group_cols: Sequence[str] = ("load_date",)
) -> DataFrame:
    """Return the null, blank, padded and distinct counts, maximum length and mode of each string column."""
    string_cols = [
        name
        for name, dtype in raw_df.dtypes
        if dtype == "string" and name not in group_cols
    ]
    # Pre-aggregate by value so each distinct value is checked once and frequent values do not cause skew.
    value_counts = (
        raw_df.unpivot(list(group_cols), string_cols, "column_name", "value")
        .groupBy(*group_cols, "column_name", "value")
        .count()
    )
    value = col("value")
    trimmed = strip("value")
    count = col("count")

    def count_rows_where(condition: Column) -> Column:
        return F.sum(when(condition, count).otherwise(0))

    most_frequent = F.min(
        when(value.isNotNull(), struct((-count).alias("rarity"), value))
    )
    return value_counts.groupBy(*group_cols, "column_name").agg(
        F.sum(count).alias("row_count"),
        count_rows_where(value.isNull()).alias("null_values"),
        count_rows_where(trimmed == "").alias("blank_values"),
        count_rows_where((trimmed != "") & (trimmed != value)).alias("padded_values"),
        F.count(value).alias("distinct_values"),
        F.max(length(value)).alias("max_length"),
        most_frequent["value"].alias("top_value"),
        zeroifnull(-most_frequent["rarity"]).alias("top_count"),
    )


def audit_types(raw_df: DataFrame, dimension: Table) -> DataFrame:
    """Count raw values per dimension column that would be truncated, clamped or fail to parse. One pass, no shuffle."""
    column_stats = []
    for name in dimension.required:
        value = value_before_truncation(dimension, name)
        dtype = dimension.columns[name]
        if isinstance(dtype, VarcharType):
            is_oversized = (length(name) > dtype.length) & (
                length(value) > dtype.length
            )
            is_unparsable = lit(False)
        else:
            is_oversized = is_number(value) & isnull(parse_rounded(value, dtype))
            is_unparsable = ~is_number(value)
        column_stats.append(
            struct(
                lit(name),
                F.count(name),
                count_if(is_oversized),
                count_if(is_unparsable),
                F.max(length(name)),
            )
        )
    report = raw_df.agg(array(*column_stats).alias("findings")).select(
        inline("findings")
    )
    return report.toDF(
        "column_name",
        "filled_values",
        "oversized_values",
        "unparsable_values",
        "max_length",
    )


def build_file_report(sheets: DataFrame) -> DataFrame:
    """Report whether each decoded workbook is readable, with either its row count and headers or its error."""
    return select_sheet_metadata(sheets).selectExpr(
        "sheet_id AS file_id",
        "source_name",
        "error IS NULL AS readable",
        "row_count",
        "array_size(array_compact(headers)) AS column_count",
        "array_join(headers, '|') AS headers",
        "error",
    )


def summarize_header_drift(sheets: DataFrame) -> DataFrame:
    """Report, per source and header spelling, how many sheets contain it, how many use it, and when it was seen."""
    trimmed_df = with_alias_matches(sheets).withColumn(
        "headers", transform("headers", lambda header: strip(header))
    )
    matched_headers = transform(
        "matches", lambda match: try_element_at("headers", match["col_no"])
    )
    return (
        trimmed_df.withColumn("winners", matched_headers)
        .withColumn("header", explode(array_distinct(array_compact("headers"))))
        .groupBy("source_name", "header")
        .agg(
            F.count("*").alias("sheet_count"),
            F.sum("row_count").alias("data_rows"),
            count_if(array_contains("winners", col("header"))).alias("used_sheets"),
            F.min("load_date").alias("first_seen"),
            F.max("load_date").alias("last_seen"),
        )
    )
