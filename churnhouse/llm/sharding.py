"""Range-partition a corpus into shards of near-equal byte size using sampled split points, without any UDFs."""

import math
from collections import Counter
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    expr,
    get,
    greatest,
    lit,
    monotonically_increasing_id,
    octet_length,
    row_number,
    shiftleft,
    shiftrightunsigned,
    when,
    xxhash64,
)

from churnhouse.llm.frames import (
    doc_id,
    long_array_literal,
    with_running_total,
    unique_column_name,
    text_or_empty,
)
from churnhouse.scratch import materialize, temporary_folder

# A key is a text hash followed by an id hash, so identical texts sort together but a large group can still be split.
_TEXT_BITS = 40
_ID_BITS = 22
_SAMPLES_PER_RANGE = 24
# Maximum number of subranges per range in one pass. This bounds the size of the sample that a task sorts.
_FAN_OUT = 2048


def assign_shards(
    docs: DataFrame,
    num_shards: int,
    *,
    tolerance: float = 0.01,
    max_range_bytes: int = 4 << 30,
) -> DataFrame:
    """Assign each document a shard and a position within that shard.

    Keys are sampled with probability proportional to document size, and the sample quantiles split the key space into
    many small ranges. Exact range sizes are then computed, and oversized ranges are resampled and split again. A shard
    consists of consecutive ranges, so it deviates from the target size by at most one range.

    Identical texts go to the same shard unless their total size exceeds the range limit. Null text is treated as empty
    and a null id as an ordinary id. Duplicate rows each get a slot and are split like other identical texts. Empty
    input produces empty output. A text is never split, so one larger than a shard can leave shards empty. Ties are
    broken by id, so the assignments for a given id and text are independent of input order and partitioning.

    Args:
        docs: DataFrame with `doc_id` and `text`. Other columns are preserved unless they collide with the added ones.
        num_shards: Number of shards.
        tolerance: Maximum range size as a fraction of the shard size. Single-document ranges are exempt.
        max_range_bytes: Absolute limit on range size, needed because a single task numbers all rows in a range.

    Returns:
        `docs` with `size` (UTF-8 byte length plus one for a separator), `shard`, and `slot` (consecutive from 0).
    """
    if num_shards < 1 or tolerance <= 0:
        raise ValueError("The number of shards and the tolerance must be positive.")
    key_col = unique_column_name(docs, "key")
    range_col = unique_column_name(docs, "range")
    keyed_docs = docs.withColumns(
        {
            "size": octet_length(text_or_empty()).cast("bigint") + 1,
            key_col: _key(doc_id()),
        }
    )
    range_stats, hot_keys = _compute_key_ranges(
        keyed_docs.select(key_col, "size"), tolerance / num_shards, max_range_bytes
    )
    if hot_keys:
        keyed_docs = _rekey_hot_keys(keyed_docs, key_col, hot_keys)
        range_stats, _ = _compute_key_ranges(
            keyed_docs.select(key_col, "size"), tolerance / num_shards, max_range_bytes
        )

    shard_ids, first_slots = _assign_ranges_to_shards(range_stats, num_shards)
    docs_with_range = keyed_docs.withColumn(
        range_col,
        _range_index(col(key_col), [stats.least for stats in range_stats[1:]]),
    )
    position_in_range = (
        row_number().over(Window.partitionBy(range_col).orderBy(key_col, "doc_id")) - 1
    )
    new_columns = {
        "shard": get(long_array_literal(shard_ids), range_col).cast("int"),
        "slot": get(long_array_literal(first_slots), range_col) + position_in_range,
    }
    return docs_with_range.withColumns(new_columns).drop(key_col, range_col)


def write_shards(sharded_docs: DataFrame, path: str) -> None:
    """Write the output of `assign_shards` to a new directory as Parquet, partitioned by shard and sorted by slot."""
    sorted_docs = sharded_docs.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_docs.write.partitionBy("shard").parquet(path)


def _hash_bits(value: Column, num_bits: int) -> Column:
    return shiftrightunsigned(xxhash64(value), 64 - num_bits)


def _key(salt: Column) -> Column:
    return shiftleft(_hash_bits(text_or_empty(), _TEXT_BITS), _ID_BITS) + _hash_bits(
        salt, _ID_BITS
    )


def _compute_key_ranges(
    keys: DataFrame, max_fraction: float, max_bytes: int
) -> tuple[list[Row], list[int]]:
    """Split keys into ranges within both size limits. Return range stats and the hot (oversized, multi-row) keys."""
    with temporary_folder(keys.sparkSession) as temp_dir:
        keys = materialize(keys.toDF("key", "size"), temp_dir)
        split_points: list[int] = []
        range_stats = _collect_range_stats(keys, split_points)
        size_limit = max(
            min(max_fraction * sum(stats.size for stats in range_stats), max_bytes), 1
        )
        while oversized := [
            stats
            for stats in range_stats
            if stats.size > size_limit and stats.least < stats.greatest
        ]:
            split_points = sorted(
                {
                    *split_points,
                    *_split_oversized_ranges(keys, split_points, oversized, size_limit),
                }
            )
            range_stats = _collect_range_stats(keys, split_points)
    return range_stats, [
        stats.least
        for stats in range_stats
        if stats.size > size_limit and stats.rows > 1
    ]


def _rekey_hot_keys(
    keyed_docs: DataFrame, key_col: str, hot_keys: list[int]
) -> DataFrame:
    """Salt hot keys with each row's cumulative size instead of its id, so their rows can be split across ranges."""
    row_id_col = unique_column_name(keyed_docs, "row")
    running_total_col = unique_column_name(keyed_docs, "reached")
    is_hot = col(key_col).isin(hot_keys)
    # Row ids depend on the partitioning, but they only break ties, so the running totals do not.
    hot_rows = materialize(
        keyed_docs.filter(is_hot).withColumn(row_id_col, monotonically_increasing_id())
    )
    salted_rows = with_running_total(
        hot_rows, [key_col, "doc_id", row_id_col], "size", running_total_col
    ).withColumn(key_col, _key(col(running_total_col)))
    return keyed_docs.filter(~is_hot).union(
        salted_rows.drop(row_id_col, running_total_col)
    )


def _range_index(key: Column, split_points: Sequence[int]) -> Column:
    """Return the number of sorted split points less than or equal to `key`, using binary search."""
    boundaries = long_array_literal(split_points)
    steps = long_array_literal(
        1 << bit for bit in reversed(range(len(split_points).bit_length()))
    )

    def advance(index: Column, step: Column) -> Column:
        return when(
            get(boundaries, (index + step - 1).cast("int")) <= key, index + step
        ).otherwise(index)

    return aggregate(steps, lit(0).cast("bigint"), advance).cast("int")


def _collect_range_stats(keys: DataFrame, split_points: Sequence[int]) -> list[Row]:
    """Return the exact size, row count and min/max key of each non-empty range, in key order."""
    by_range = keys.groupBy(_range_index(col("key"), split_points).alias("range_no"))
    agg_exprs = (
        "sum(size) AS size",
        "count(*) AS rows",
        "min(key) AS least",
        "max(key) AS greatest",
    )
    return sorted(by_range.agg(*map(expr, agg_exprs)).collect())


def _split_oversized_ranges(
    keys: DataFrame,
    split_points: Sequence[int],
    oversized: Sequence[Row],
    size_limit: float,
) -> set[int]:
    """Return split points that divide each oversized range into two or more subranges of about half the size limit."""
    target_sizes = {
        stats.range_no: math.ceil(max(size_limit / 2, stats.size / _FAN_OUT))
        for stats in oversized
    }
    quantiles = _estimate_quantiles(keys, split_points, target_sizes)
    new_split_points = set()
    for stats in oversized:
        candidates = [*quantiles.get(stats.range_no, ()), stats.greatest]
        min_text_hash = stats.least >> _ID_BITS
        if min_text_hash == stats.greatest >> _ID_BITS:
            new_split_points.update(candidates)
        else:
            new_split_points.update(
                text_hash << _ID_BITS
                for text_hash in (
                    min_text_hash + 1,
                    *(key >> _ID_BITS for key in candidates),
                )
            )
    return new_split_points


def _estimate_quantiles(
    keys: DataFrame, split_points: Sequence[int], target_sizes: dict[int, int]
) -> dict[int, list[int]]:
    """For each range in `target_sizes`, estimate the keys where its cumulative size crosses a multiple of the target."""
    target_size_by_range = long_array_literal(
        target_sizes.get(range_no, 0) for range_no in range(len(split_points) + 1)
    )
    sample_interval = col("part_size") / _SAMPLES_PER_RANGE
    uniform_draw = (
        shiftrightunsigned(xxhash64("key", lit(len(split_points))), 11) / 2**53
    )
    # Rows are sampled with probability size / sample_interval, so each has a weight of max(size, sample_interval) bytes.
    sample = (
        keys.withColumn("range_no", _range_index(col("key"), split_points))
        .withColumn("part_size", get(target_size_by_range, "range_no"))
        .filter((col("part_size") > 0) & (uniform_draw * sample_interval < col("size")))
        .groupBy("range_no", "part_size", "key")
        .agg(F.sum(greatest("size", sample_interval)).alias("weight"))
    )
    return dict(
        sample.withColumn(
            "reached",
            F.sum("weight").over(Window.partitionBy("range_no").orderBy("key")),
        )
        .filter("floor(reached / part_size) > floor((reached - weight) / part_size)")
        .groupBy("range_no")
        .agg(collect_list("key"))
        .collect()
    )


def _assign_ranges_to_shards(
    range_stats: Sequence[Row], num_shards: int
) -> tuple[list[int], list[int]]:
    """Assign each range to the shard containing its byte midpoint. Return the shard id and first slot of each range."""
    total_bytes = sum(stats.size for stats in range_stats)
    byte_offset = 0
    shard_row_counts = Counter()
    shard_ids, first_slots = [], []
    for stats in range_stats:
        shard_id = (2 * byte_offset + stats.size) * num_shards // (2 * total_bytes)
        shard_ids.append(shard_id)
        first_slots.append(shard_row_counts[shard_id])
        shard_row_counts[shard_id] += stats.rows
        byte_offset += stats.size
    return shard_ids, first_slots
