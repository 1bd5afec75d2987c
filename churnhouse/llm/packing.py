"""Sequence packing: minimize the number of training sequences with an island-model genetic algorithm."""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    col,
    collect_list,
    desc,
    explode,
    lit,
    monotonically_increasing_id,
    sequence,
    sort_array,
    struct,
)

from churnhouse.llm.frames import unique_column_name, spread
from churnhouse.llm.genetic import Island
from churnhouse.operators.numbering import number_rows
from churnhouse.scratch import materialize

_ISLAND_SCHEMA = "pool bigint, island int, lengths array<int>, members array<binary>, is_migrant boolean"
_PLACEMENT_SCHEMA = "row_no bigint, sequence_id bigint, offset bigint"


@dataclass(frozen=True)
class SearchConfig:
    """Genetic algorithm settings for sequence packing.

    Attributes:
        pool_size: Maximum number of pieces packed together, which bounds task size. Each pool may leave one sequence
            partially filled.
        islands: Number of populations per pool. Each runs in its own task.
        population: Number of candidate packings per island. Must be at least two.
        epochs: Number of evolution rounds. Between epochs, each island's best packing migrates to the next in a ring.
        generations: Number of offspring per packing in each epoch.
        seed: Random seed, which makes task retries and reruns deterministic.
    """

    pool_size: int = 4096
    islands: int = 3
    population: int = 4
    epochs: int = 3
    generations: int = 12
    seed: int = 0


def pack(
    pieces: DataFrame, capacity: int, config: SearchConfig = SearchConfig()
) -> DataFrame:
    """Assign each piece to a sequence of at most `capacity` tokens, without splitting it.

    Pieces are ranked by length and assigned to pools round-robin, so all pools have the same length distribution. The
    search operates on lengths only. The result for each pool is at least as good as best-fit decreasing.

    Duplicate rows are treated as separate pieces, length ties are broken by id and piece, and null ids are allowed. A
    null length is treated as 0. Empty input produces empty output.

    Args:
        pieces: DataFrame with `doc_id`, `piece` and `length`, as returned by `tokens.tokenize_into_pieces`. Other
            columns are preserved unless their names collide with the added columns.
        capacity: Maximum number of tokens per sequence.
        config: Genetic algorithm settings.

    Returns:
        `pieces` with `sequence_id` and `offset` added. Pieces are contiguous within a sequence, starting at offset 0.

    Raises:
        ValueError: If a piece is longer than `capacity`.
    """
    row_id_col = unique_column_name(pieces, "row")
    placement_col = unique_column_name(pieces, "place")
    # Token ids only compress well with entropy coding, which the default codec lacks.
    materialized = materialize(
        pieces.withColumn(row_id_col, monotonically_increasing_id()), compression="zstd"
    )
    items = materialized.selectExpr(
        f"{row_id_col} AS row_no",
        "int(coalesce(length, 0)) AS length",
        "doc_id",
        "piece",
    )
    if (items.agg(F.max("length")).first()[0] or 0) > capacity:
        raise ValueError(
            f"Some pieces are longer than the capacity of {capacity} tokens."
        )
    ranked, piece_count = number_rows(
        items, [desc("length"), "doc_id", "piece", "row_no"], "rank", start=0
    )
    pool_count = max(math.ceil(piece_count / config.pool_size), 1)
    pooled = ranked.select(
        (col("rank") % pool_count).alias("pool"), "rank", "row_no", "length"
    )

    islands = (
        pooled.groupBy("pool")
        .agg(sort_array(collect_list("length"), asc=False).alias("lengths"))
        .withColumn("island", explode(sequence(lit(0), lit(config.islands - 1))))
        .withColumns(
            {"members": array().cast("array<binary>"), "is_migrant": lit(False)}
        )
    )
    for epoch in range(config.epochs):
        islands = _evolve_islands(islands, epoch, capacity, config)

    elites = islands.filter("is_migrant").select("pool", "members").groupBy("pool")
    pools = pooled.toDF(*pooled.columns).groupBy("pool")
    placements = pools.cogroup(elites).applyInArrow(
        lambda rows, best: _place_pieces(rows, best, capacity, config),
        _PLACEMENT_SCHEMA,
    )
    placements = placements.select(
        col("row_no").alias(row_id_col),
        struct("sequence_id", "offset").alias(placement_col),
    )
    new_columns = {name: col(placement_col)[name] for name in ("sequence_id", "offset")}
    return (
        materialized.join(placements, row_id_col)
        .withColumns(new_columns)
        .drop(row_id_col, placement_col)
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate packed pieces into one row per `sequence_id`, with token `ids` and per-piece `doc_ids` and `offsets`."""
    sorted_pieces = array_sort(collect_list(struct("offset", "doc_id", "ids"))).alias(
        "parts"
    )
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces)
        .selectExpr(
            "sequence_id",
            "aggregate(parts.ids, X'', (so_far, more) -> concat(so_far, more)) AS ids",
            "parts.doc_id AS doc_ids",
            "parts.offset AS offsets",
        )
    )


def _evolve_islands(
    islands: DataFrame, epoch: int, capacity: int, config: SearchConfig
) -> DataFrame:
    """Run one epoch, returning each island's population and its best packing as a migrant to the next island."""

    def evolve_island(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("is_migrant")
        pool_id = rows["pool"][0].as_py()
        island_id = rows["island"][0].as_py()
        lengths = rows["lengths"][0].values.to_numpy()
        island = Island(
            lengths,
            capacity,
            np.random.default_rng([config.seed, pool_id, island_id, epoch]),
        )
        members = _decode_packings(rows) or island.founders(config.population)
        members = [
            member.tobytes()
            for member in island.evolve(members, config.population, config.generations)
        ]
        return pa.table(
            {
                "pool": [pool_id, pool_id],
                "island": pa.array(
                    [island_id, (island_id + 1) % config.islands], pa.int32()
                ),
                "lengths": pa.array([lengths, None]),
                "members": [members, members[:1]],
                "is_migrant": [False, True],
            }
        )

    return (
        spread(islands, "pool", "island")
        .groupBy("pool", "island")
        .applyInArrow(evolve_island, _ISLAND_SCHEMA)
    )


def _decode_packings(rows: pa.Table) -> list[np.ndarray]:
    return [
        np.frombuffer(member, np.int32)
        for members in sorted(rows["members"].to_pylist())
        for member in members
    ]


def _place_pieces(
    rows: pa.Table, elites: pa.Table, capacity: int, config: SearchConfig
) -> pa.Table:
    """Assign a pool's pieces to sequences using the best packing across its islands, longest first in each sequence."""
    rows = rows.sort_by("rank")
    lengths = rows["length"].to_numpy().astype(np.int64)
    bins = min(
        _decode_packings(elites),
        key=Island(lengths, capacity, np.random.default_rng(config.seed)).cost,
    )
    order = np.argsort(bins, kind="stable")
    bins = bins[order].astype(np.int64)
    lengths = lengths[order]
    starts = np.cumsum(lengths) - lengths
    return pa.table(
        {
            "row_no": rows["row_no"].take(order),
            "sequence_id": rows["pool"][0].as_py() * config.pool_size + bins,
            "offset": starts - starts[np.searchsorted(bins, bins)],
        }
    )
