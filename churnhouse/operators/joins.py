"""Lookup joins and anti joins that choose a join strategy based on input size."""

import math
from collections.abc import Iterable, Mapping, Sequence
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    desc,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

# A key outside the most frequent 256 holds under 0.4% of the rows, which adaptive query execution can still split.
_MAX_SALTED_KEYS = 256
# Salts hash to arbitrary partitions, so several per partition are needed for an even distribution.
_SALTS_PER_PARTITION = 16
_SKEW_SAMPLE_FRACTION = 0.01
_MAX_PREFILTER_KEYS = 500_000
_MAX_BROADCAST_ROWS = 2_000_000
# A hash table cannot spill. This many narrow rows use about 100 MB per task.
_MAX_HASH_JOIN_ROWS = 1_000_000
# An estimate this small is safe to broadcast unless it is a thousand times too low.
_TRIVIAL_BYTES = 2**20


class SkewDetector:
    """Lazily detects hot join keys in a single scan of only the key columns."""

    def __init__(self, rows: DataFrame, *keys: Column | str) -> None:
        self._rows, self._keys = rows, keys

    @cached_property
    def salts(self) -> dict[int, int]:
        """The number of salts for each hot key's hash, proportional to its estimated row count.

        The estimate only affects partitioning. It never drops a row or changes a result.
        """
        hashes = explode(array(*map(xxhash64, self._keys))).alias("hash")
        counts = (
            self._rows.sample(_SKEW_SAMPLE_FRACTION, seed=0)
            .select(hashes)
            .groupBy("hash")
            .count()
        )
        top_keys = dict(
            counts.orderBy(desc("count"), "hash").take(
                _MAX_SALTED_KEYS * len(self._keys)
            )
        )
        salts = (
            _SALTS_PER_PARTITION * get_shuffle_partitions(self._rows) * len(self._keys)
        )
        total = sum(top_keys.values())
        return {
            key: math.ceil(salts * count / total)
            for key, count in top_keys.items()
            if salts * count > total
        }


def estimated_bytes(rows: DataFrame) -> int:
    """Return Spark's size estimate without evaluating the DataFrame. An unknown size is reported as very large."""
    return rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def is_estimated_small(rows: DataFrame) -> bool:
    """Return whether the size estimate is within the broadcast threshold. Use `fits_broadcast` before broadcasting."""
    return estimated_bytes(rows) <= _get_broadcast_threshold(rows)


def fits_broadcast(rows: DataFrame, max_rows: int = _MAX_BROADCAST_ROWS) -> bool:
    """Tell whether a frame is within the session's `spark.sql.autoBroadcastJoinThreshold` and within `max_rows`.

    Estimates can be far too low for exploded or highly compressed rows, so a promising one is checked by a count.
    """
    estimate = estimated_bytes(rows)
    return estimate <= _get_broadcast_threshold(rows) and (
        estimate <= _TRIVIAL_BYTES or rows.count() <= max_rows
    )


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the number of shuffle partitions configured for the DataFrame's session."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    *,
    spread_by: Sequence[str],
    nulls_match: bool = False,
    condition: Column | None = None,
    probe: DataFrame | SkewDetector | None = None,
    countable: bool = False,
) -> DataFrame:
    """Left-join `lookup` to `rows`, handling skewed join keys.

    A lookup table within the broadcast threshold is broadcast. Otherwise both sides are shuffled: hot keys, including
    null, are salted, and their lookup rows are replicated for each salt value.

    Args:
        rows: The large, left side of the join. Every row is kept.
        lookup: The lookup table that adds columns. It has few rows per key, usually one.
        on: The join key columns, which have the same names on both sides.
        spread_by: Columns of `rows` that vary within a key. They are hashed into a salt that is stable across retries.
            Pass an empty sequence to skip salting when each key is known to have few rows.
        nulls_match: Whether to compare join keys with null-safe equality.
        condition: An additional join condition.
        probe: A DataFrame with the same keys as `rows` that is cheaper to scan for hot keys, or a
            `SkewDetector` shared by several lookups.
        countable: Whether `lookup` is narrow and cheap to count, such as a table of stored keys. If so, and each of
            its partitions fits in memory, a shuffle hash join is used to avoid sorting.

    Raises:
        TypeError: If a join key's type differs between the two sides, which would salt its values inconsistently.
    """
    left_types = dict(rows.dtypes)
    right_types = dict(lookup.dtypes)
    if mismatched := [name for name in on if left_types[name] != right_types[name]]:
        raise TypeError(
            f"Key columns must have the same type on both sides: {', '.join(mismatched)}"
        )

    use_broadcast = fits_broadcast(lookup)
    use_hash = (
        countable
        and not use_broadcast
        and lookup.count() <= _MAX_HASH_JOIN_ROWS * get_shuffle_partitions(lookup)
    )
    if not use_broadcast:
        lookup = prefilter_by_keys(lookup, rows, on)
    if not nulls_match and len(on) > 1:
        lookup = lookup.dropna(subset=list(on))
    # Struct comparison treats nulls as equal.
    key = struct(*on) if nulls_match or len(on) > 1 else col(on[0])
    left = rows.withColumn("_key", key)
    right = lookup.withColumn("_table_key", key).drop(*on)
    join_condition = expr("_key = _table_key")
    if condition is not None:
        join_condition &= condition

    if use_broadcast:
        right = broadcast(right)
    elif use_hash:
        right = right.hint("shuffle_hash")
    elif is_estimated_small(right):
        # Force a sort-merge join: the count showed the estimate is too low, but Spark would still broadcast.
        right = right.hint("merge")
    if spread_by and not use_broadcast:
        salts = (
            probe
            if isinstance(probe, SkewDetector)
            else SkewDetector(rows if probe is None else probe, key)
        ).salts
        left = left.withColumn(
            "_salt", pmod(xxhash64(*spread_by), _salt_count("_key", salts))
        )
        salt_values = sequence(lit(0), _salt_count("_table_key", salts) - 1)
        right = right.withColumn("_table_salt", explode(salt_values))
        join_condition &= expr("_salt = _table_salt")
    return left.join(right, join_condition, "left").drop(
        "_key", "_table_key", "_salt", "_table_salt"
    )


def exclude_existing_keys(
    rows: DataFrame, existing: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Return the `rows` whose key is not in `existing`, using a null-safe anti join. `rows` must be unique by `on`."""
    key = struct(*on).alias("_key")
    existing = existing.select(*on)
    if not fits_broadcast(existing):
        existing = prefilter_by_keys(existing, rows, on)
    return (
        rows.select("*", key)
        .join(existing.select(key), "_key", "left_anti")
        .drop("_key")
    )


def prefilter_by_keys(
    table: DataFrame, rows: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Filter `table` to the join keys in `rows` with a semi join, if those keys are small enough to broadcast.

    This lets a small batch prune a large table before a join instead of shuffling all of it.
    """
    key = struct(*on).alias("_wanted")
    distinct_keys = rows.select(key).distinct()
    if not fits_broadcast(distinct_keys, _MAX_PREFILTER_KEYS):
        return table
    return (
        table.select("*", key)
        .join(broadcast(distinct_keys), "_wanted", "left_semi")
        .drop("_wanted")
    )


def _get_broadcast_threshold(rows: DataFrame) -> int:
    return (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def _salt_count(key_col: str, salts: Mapping[int, int]) -> Column:
    if not salts:
        return lit(1).cast("bigint")
    hashes, counts = (
        ", ".join(f"{value}L" for value in values) for values in (salts, salts.values())
    )
    key_hash = f"xxhash64({key_col})"
    return expr(
        f"IF({key_hash} IN ({hashes}), map_from_arrays(array({hashes}), array({counts}))[{key_hash}], 1)"
    )
