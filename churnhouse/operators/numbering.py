"""Distributed row numbering and running products for data too large for a single window partition."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    get,
    lit,
    monotonically_increasing_id,
    product,
    shiftright,
)

from churnhouse.operators.joins import lookup_join
from churnhouse.scratch import checkpoint

# `monotonically_increasing_id` stores the row position in this many low bits and the partition ID in the upper bits.
_POSITION_BITS = 33
# Splitting a 32-bit int in half caps both the rows per block and the number of blocks at 65,536.
_BLOCK_BITS = 16


def number_rows(
    rows: DataFrame, order_by: Sequence[Column | str], name: str, start: int = 1
) -> tuple[DataFrame, int]:
    """Add consecutive row numbers and return the result with its row count. `order_by` must define a total order.

    Equivalent to `row_number` over an unpartitioned window, but each range partition is numbered in parallel.
    Only the row count of each partition is collected to the driver, to compute the partition offsets.
    """
    partitioned = rows.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    # Range boundaries are resampled on each evaluation, so checkpoint to freeze the partitioning before counting.
    indexed = checkpoint(
        partitioned.withColumn("_place", monotonically_increasing_id())
    )
    partition_id = shiftright("_place", _POSITION_BITS).cast("int")
    row_counts = dict(indexed.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (row_counts.get(index, 0) for index in range(max(row_counts, default=0))),
        initial=start,
    )
    offset = get(
        expr(f"array({', '.join(f'{value}L' for value in offsets)})"), partition_id
    )
    position = col("_place").bitwiseAND(2**_POSITION_BITS - 1)
    return indexed.withColumn(name, offset + position).drop("_place"), sum(
        row_counts.values()
    )


def with_running_product(
    rows: DataFrame, keys: Sequence[str], order_col: str, factor: Column, name: str
) -> DataFrame:
    """Add the inclusive running product of `factor` per key, ordered by `order_col`, an int unique within each key.

    The product is computed within blocks and then across blocks, so window partitions stay bounded as the data grows.
    """
    block_keys = [*keys, "_block"]
    with_blocks = checkpoint(
        rows.withColumns(
            {"_block": shiftright(order_col, _BLOCK_BITS), "_factor": factor}
        )
    )
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prefix_products = (
        with_blocks.groupBy(*block_keys)
        .agg(product("_factor").alias("_factor"))
        .select(
            *block_keys,
            coalesce(product("_factor").over(preceding_window), lit(1.0)).alias(
                "_carried"
            ),
        )
    )
    product_within_block = product("_factor").over(
        Window.partitionBy(*block_keys).orderBy(order_col)
    )
    return (
        lookup_join(
            with_blocks,
            prefix_products,
            block_keys,
            spread_by=[order_col],
            nulls_match=True,
        )
        .withColumn(name, product_within_block * col("_carried"))
        .drop("_block", "_factor", "_carried")
    )
