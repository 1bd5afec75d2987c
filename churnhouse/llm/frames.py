"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Iterable, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    col,
    get,
    lit,
    shiftrightunsigned,
    spark_partition_id,
    split,
    xxhash64,
)

from churnhouse.operators.joins import get_shuffle_partitions
from churnhouse.scratch import materialize


def doc_id() -> Column:
    """Return the `doc_id` column cast to bigint."""
    return col("doc_id").cast("bigint").alias("doc_id")


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return coalesce(col("text").cast("string"), lit("")).alias("text")


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column in `df`."""
    name = f"_{base_name}"
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def long_array_literal(values: Iterable[int]) -> Column:
    """Return a bigint array literal, encoded as one string to keep the query plan small for any number of values."""
    return array_remove(split(lit(",".join(map(str, values))), ","), "").cast(
        "array<bigint>"
    )


def spread(df: DataFrame, *keys: str, at_least: int = 1) -> DataFrame:
    """Repartition by `keys` with an explicit count so that AQE does not coalesce small, compute-heavy partitions."""
    return df.repartition(max(get_shuffle_partitions(df), at_least), *keys)


def sample_by_hash(
    df: DataFrame, key: str, row_count: int, sample_size: int
) -> DataFrame:
    """Sample up to `sample_size` of the `row_count` rows, taking those with the lowest hash of the unique `key`."""
    hash_fraction = shiftrightunsigned(xxhash64(key), 11) / 2**53
    # Filter first, or every task would emit `sample_size` candidate rows.
    return (
        df.filter(hash_fraction * row_count < 2 * sample_size + 64)
        .orderBy(hash_fraction, key)
        .limit(sample_size)
    )


def with_running_total(
    df: DataFrame, order_by: Sequence[Column | str], value_col: str, output_col: str
) -> DataFrame:
    """Add a global running total of `value_col`, including the current row. `order_by` must define a total order.

    Rows are range-partitioned and each partition is summed independently. Only one sum per partition is collected.
    """
    partition_col = unique_column_name(df, "range")
    # Range boundaries are resampled on each evaluation, so materialize the partitioning before aggregating.
    partitioned_df = materialize(
        df.repartitionByRange(*order_by).withColumn(partition_col, spark_partition_id())
    )
    sums = dict(partitioned_df.groupBy(partition_col).agg(F.sum(value_col)).collect())
    offsets = accumulate(
        (sums.get(partition_id, 0) for partition_id in range(max(sums, default=0))),
        initial=0,
    )
    window = (
        Window.partitionBy(partition_col)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return partitioned_df.withColumn(
        output_col,
        get(long_array_literal(offsets), partition_col) + F.sum(value_col).over(window),
    ).drop(partition_col)
