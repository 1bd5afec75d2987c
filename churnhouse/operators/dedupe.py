"""Deduplication to one complete row per key.

These operators use aggregations rather than windows to benefit from map-side partial aggregation: even a hot key with
a third of all rows shuffles only one row per task.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import max_by, min_by, struct

SortOrder = Sequence[Column | str]


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: SortOrder, /, **aggregates: Column
) -> DataFrame:
    """Keep the row that sorts first for each key, adding the named aggregates over all of the key's rows."""
    return _dedupe_by_key(min_by, rows, keys, order_by, aggregates)


def last_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: SortOrder, /, **aggregates: Column
) -> DataFrame:
    """Keep the row that sorts last for each key, adding the named aggregates over all of the key's rows."""
    return _dedupe_by_key(max_by, rows, keys, order_by, aggregates)


def _dedupe_by_key(
    select_row: Callable[[Column, Column], Column],
    rows: DataFrame,
    keys: Sequence[str],
    order_by: SortOrder,
    aggregates: dict[str, Column],
) -> DataFrame:
    value_columns = [name for name in rows.columns if name not in keys]
    selected_row = select_row(struct(*value_columns), struct(*order_by)).alias(
        "_winner"
    )
    grouped = rows.groupBy(*keys).agg(
        selected_row, *(expr.alias(name) for name, expr in aggregates.items())
    )
    return grouped.select(*keys, "_winner.*", *aggregates)
