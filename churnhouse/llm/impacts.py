"""Exact top-k search by inner product over an impact-ordered index, evaluated score-at-a-time (Anh and Moffat, 2006).

Each dimension has a posting list of the vectors that are non-zero in it, split into segments that share a quantised
value (the segment's impact). A query processes segments across all dimensions in descending order of absolute score
contribution, and terminates early once the score bounds leave only a few top-k candidates.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    floor,
    format_string,
    lit,
    raise_error,
    sequence,
    transform,
    when,
)

from churnhouse.llm.arrays import find_run_boundaries
from churnhouse.llm.frames import spread
from churnhouse.llm.vectors import (
    to_padded_matrix,
    filter_finite_vectors,
    hash_partition_id,
    merge_top_k,
    search_shards,
)
from churnhouse.scratch import materialize

_SHARD_SCHEMA = (
    "shard bigint, vec_ids array<bigint>, vectors array<bigint>, postings array<int>, "
    "dimensions array<int>, impacts array<double>, errors array<double>, sizes array<int>"
)
_IMPACT_LEVELS = 24
# Fractions of a query's postings after which to check for early termination.
_EARLY_STOP_CHECKPOINTS = (0.3, 0.55, 0.7, 0.85, 1.0)
# Early termination is worthwhile once at most one in this many vectors is left to rescore.
_RESCORE_DIVISOR = 16


def quantize(vectors: DataFrame, scale: float) -> DataFrame:
    """Return `vec_id` and `embedding` with each component x quantised to the integer floor(scale * x).

    Rows with a null id, a null vector, or a null or non-finite component are dropped. Rows are deduplicated by id, and
    other columns are ignored. If a vector's norm is so large that its scores could overflow 64 bits, the job fails
    rather than produce an incorrect ranking.
    """
    scaled = transform("embedding", lambda x: floor(x * float(scale)))
    fits_int64 = expr(
        "aggregate(embedding, 0D, (total, x) -> total + double(x) * x) < 9e18"
    )
    overflow_error = raise_error(
        format_string(
            "Scores of vector %d may exceed 64 bits; use a smaller scale.", "vec_id"
        )
    )
    quantized = filter_finite_vectors(vectors).withColumn("embedding", scaled)
    return quantized.withColumn(
        "embedding", when(fits_int64, col("embedding")).otherwise(overflow_error)
    )


def build_index(quantized: DataFrame, shard_size: int = 8192) -> DataFrame:
    """Index the result of `quantize`: one row per shard of about `shard_size` vectors, hash-partitioned by id."""
    num_shards = max(math.ceil(quantized.count() / shard_size), 1)
    partitioned = spread(
        quantized.withColumn("shard", hash_partition_id(num_shards)), "shard"
    )
    return materialize(
        partitioned.groupBy("shard").applyInArrow(_build_shard_index, _SHARD_SCHEMA)
    )


def search_top_k(
    index: DataFrame, queries: DataFrame, k: int, *, block_size: int = 512
) -> DataFrame:
    """Return each query's exact top `k` matches by inner product, or all if there are fewer, excluding its own id.

    Zero and empty vectors are included with score 0, and shorter vectors are zero-padded. The result is empty if there
    are no queries or the index is empty.

    Args:
        index: The result of `build_index`.
        queries: A result of `quantize`.
        k: Number of matches per query.
        block_size: Approximate number of queries a task holds in memory at once.

    Returns:
        `query_id`, 1-based `rank`, `vec_id` and `score`. Ties are broken by ascending id.
    """
    queries = materialize(queries)
    last_shard = index.agg(F.max("shard")).first()[0] or 0
    probes = queries.withColumn(
        "shard", explode(sequence(lit(0).cast("bigint"), lit(last_shard)))
    )

    def search_shard(shard_rows: pa.Table, block: pa.Table) -> pa.Table:
        matches = [np.zeros((3, 0), np.int64)]
        if len(shard_rows) and len(block):
            shard = ImpactShard(shard_rows)
            vectors = to_padded_matrix(block["embedding"], shard.width)[
                :, : shard.width
            ]
            matches += [
                shard.best(query_id, query, k)
                for query_id, query in zip(block["vec_id"].to_pylist(), vectors)
            ]
        return pa.table(
            list(np.concatenate(matches, axis=1)), ["query_id", "vec_id", "score"]
        )

    schema = "query_id bigint, vec_id bigint, score bigint"
    return merge_top_k(
        search_shards(index, probes, queries.count(), block_size, search_shard, schema),
        k,
    )


class ImpactShard:
    """A searchable in-memory shard, loaded from one index row."""

    def __init__(self, row: pa.Table) -> None:
        list_fields = (
            field.name for field in row.schema if pa.types.is_list(field.type)
        )
        columns = {name: row[name][0].values.to_numpy() for name in list_fields}
        self._vec_ids = columns["vec_ids"]
        self._vectors = columns["vectors"].reshape(len(columns["vec_ids"]), -1)
        self._dimensions = columns["dimensions"]
        self._impacts = columns["impacts"]
        self._sizes = columns["sizes"]
        self._errors = columns["errors"]
        self._postings = np.split(
            columns["postings"].astype(np.intp), np.cumsum(self._sizes)
        )
        self.width = self._vectors.shape[1]

    def best(self, query_id: int, query: np.ndarray, k: int) -> np.ndarray:
        """Return the query's top `k` matches in this shard as three rows: query id, vector ids and exact scores."""
        candidates = self.possible_members(
            query, np.flatnonzero(self._vec_ids != query_id), k
        )
        scores = self._vectors[candidates] @ query
        top_k = np.lexsort((self._vec_ids[candidates], -scores))[:k]
        return np.stack(
            [
                np.full(len(top_k), query_id),
                self._vec_ids[candidates[top_k]],
                scores[top_k],
            ]
        )

    def possible_members(
        self, query: np.ndarray, candidates: np.ndarray, k: int
    ) -> np.ndarray:
        """Prune candidates that provably fall outside the top `k` and return the rest.

        A vector belongs to at most one segment per dimension. That segment adds at most its quantisation error to the
        accumulator's error once processed, and at most its largest possible contribution before then. Summing the
        per-dimension maxima bounds every accumulator's error; the exact scores of the current top k give a lower bound
        on the k-th best score.
        """
        if len(candidates) <= k:
            return candidates
        weights = query[self._dimensions].astype(np.float64)
        contributions = weights * self._impacts
        errors = np.abs(weights) * self._errors
        order = np.argsort(-np.abs(contributions))[: np.count_nonzero(contributions)]
        postings_read = np.cumsum(self._sizes[order])
        checkpoints = np.searchsorted(
            postings_read,
            np.multiply(_EARLY_STOP_CHECKPOINTS, postings_read.max(initial=0)),
            "right",
        )

        error_bounds = np.abs(contributions) + errors
        rounding_tolerance = error_bounds.sum() * 1e-12
        accumulators = np.zeros(len(self._vec_ids))
        for batch in filter(len, np.split(order, checkpoints)):
            postings = np.concatenate(
                [self._postings[segment] for segment in batch.tolist()]
            )
            accumulators += np.bincount(
                postings,
                np.repeat(contributions[batch], self._sizes[batch]),
                len(accumulators),
            )
            error_bounds[batch] = errors[batch]
            max_errors = np.zeros(self.width)
            np.maximum.at(max_errors, self._dimensions, error_bounds)

            partial_scores = accumulators[candidates]
            threshold = (
                self._vectors[candidates[np.argpartition(partial_scores, -k)[-k:]]]
                @ query
            ).min()
            candidates = candidates[
                partial_scores + max_errors.sum() + rounding_tolerance >= threshold
            ]
            if len(candidates) <= max(len(accumulators) // _RESCORE_DIVISOR, k):
                break
        return candidates


def _build_shard_index(rows: pa.Table) -> pa.Table:
    """Build a shard's segments. A segment's impact is the midpoint of its value range; its error is half the range."""
    vectors = to_padded_matrix(rows["embedding"])
    postings, dimensions = np.nonzero(vectors)
    values = vectors[postings, dimensions]
    step_sizes = -(-np.abs(vectors).max(axis=0) // _IMPACT_LEVELS)[dimensions]
    levels = np.sign(values) * -(-np.abs(values) // step_sizes)
    segment_keys = dimensions * (2 * _IMPACT_LEVELS + 1) - levels
    order = np.argsort(segment_keys, kind="stable")
    boundaries = find_run_boundaries(segment_keys[order])
    min_values, max_values = (
        ufunc.reduceat(values[order], boundaries[:-1])
        for ufunc in (np.minimum, np.maximum)
    )
    columns = {
        "vec_ids": rows["vec_id"].to_numpy(),
        "vectors": vectors.ravel(),
        "postings": postings[order].astype(np.int32),
        "dimensions": dimensions[order[boundaries[:-1]]].astype(np.int32),
        "impacts": (min_values + max_values) / 2,
        "errors": (max_values - min_values) / 2,
        "sizes": np.diff(boundaries).astype(np.int32),
    }
    return pa.table(
        {
            "shard": rows["shard"][:1],
            **{name: [values] for name, values in columns.items()},
        }
    )
