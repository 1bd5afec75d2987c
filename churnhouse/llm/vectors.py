"""Shared vector search helpers: input filtering, matrix conversion, sharded search and top-k ranking."""

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    lit,
    pmod,
    row_number,
    sequence,
    xxhash64,
)

from churnhouse.llm.frames import spread


def filter_finite_vectors(vectors: DataFrame) -> DataFrame:
    """Return `vec_id` and `embedding` (as doubles) for rows with a non-null id and only finite components.

    Rows are deduplicated by id, keeping the maximum embedding.
    """
    typed = vectors.selectExpr(
        "bigint(vec_id) AS vec_id", "CAST(embedding AS array<double>) AS embedding"
    )
    finite = typed.filter(
        "vec_id IS NOT NULL AND forall(embedding, x -> abs(x) < double('inf'))"
    )
    return finite.groupBy("vec_id").agg(F.max("embedding").alias("embedding"))


def to_padded_matrix(
    vectors: pa.Array | pa.ChunkedArray, min_width: int | None = None
) -> np.ndarray:
    """Stack vectors as matrix rows, zero-padded to the longest vector or to `min_width`, whichever is larger."""
    lengths = pc.list_value_length(vectors).to_numpy()
    values = pc.list_flatten(vectors).to_numpy()
    matrix = np.zeros((len(vectors), lengths.max(initial=min_width or 1)), values.dtype)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix


def top_k_indices(
    query_ids: np.ndarray, vec_ids: np.ndarray, scores: np.ndarray, k: int
) -> np.ndarray:
    """Return the indices of each query's top `k` scores, sorted by query, descending score, then vector id."""
    order = np.lexsort((vec_ids, -scores, query_ids))
    query_ids = query_ids[order]
    return order[np.arange(len(order)) - np.searchsorted(query_ids, query_ids) < k]


def hash_partition_id(num_partitions: Column | int) -> Column:
    """Return a partition id in `[0, num_partitions)` from the hash of `vec_id`."""
    return pmod(xxhash64("vec_id"), lit(num_partitions))


def search_shards(
    index: DataFrame,
    probes: DataFrame,
    query_count: int,
    block_size: int,
    search_fn: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Cogroup each index `shard` with each block of the queries that probe it, and apply `search_fn` to every pair.

    Neither side is broadcast or collected. Each call receives up to roughly `block_size` queries, and possibly none.
    """
    num_blocks = max(math.ceil(query_count / block_size), 1)
    index = index.withColumn(
        "block", explode(sequence(lit(0).cast("bigint"), lit(num_blocks - 1)))
    )
    probes = probes.withColumn("block", hash_partition_id(num_blocks))
    shards, queries = (
        spread(df, "shard", "block").groupBy("shard", "block") for df in (index, probes)
    )
    return shards.cogroup(queries).applyInArrow(search_fn, schema)


def merge_top_k(matches: DataFrame, k: int) -> DataFrame:
    """Merge per-shard matches into the top `k` per query: `query_id`, `rank` (one-based), `vec_id` and `score`."""
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    other_columns = [name for name in matches.columns if name != "query_id"]
    return matches.select("query_id", rank.alias("rank"), *other_columns).filter(
        col("rank") <= k
    )
