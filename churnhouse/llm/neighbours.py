"""Approximate nearest neighbours by cosine similarity: an inverted file (IVF) index with ADSampling (Gao and Long, 2023).

Vectors are normalized to unit length, so that a smaller distance means a higher similarity, and randomly rotated. The
first d of D dimensions then account for about d / D of any squared distance, so a hypothesis test on the partial
distance can prune a candidate.
"""

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, floor, get, lit, size

from churnhouse.llm.arrays import to_list_array, concat_ranges, find_run_boundaries
from churnhouse.llm.frames import sample_by_hash, long_array_literal, spread
from churnhouse.llm.vectors import (
    to_padded_matrix,
    top_k_indices,
    filter_finite_vectors,
    hash_partition_id,
    merge_top_k,
    search_shards,
)
from churnhouse.scratch import materialize, temporary_folder

log = logging.getLogger(__name__)

_SEGMENT_SCHEMA = "shard bigint, list int, vec_ids array<bigint>, blocks array<binary>, originals binary"
_PROBE_SCHEMA = "shard bigint, vec_id bigint, embedding array<double>, lists array<int>"
_MATCH_SCHEMA = "query_id bigint, vec_id bigint, score double"
_SEGMENT_ROWS = 256
_ROW_BATCH_SIZE = 256
_PAIR_BATCH_SIZE = 4096
_SAMPLES_PER_LIST = 16
_KMEANS_ITERATIONS = 10
# Upper bound on float32 distance error, so that rounding never prunes a candidate tied with the k-th best.
_ROUNDING_TOLERANCE = 1e-4


@dataclass(frozen=True)
class IndexMetadata:
    """Lightweight index metadata that every task needs.

    Attributes:
        centroids: The unit-length centroid of each inverted list.
        rotation: A random orthogonal matrix.
        block_width: Number of rotated dimensions that are stored, read and tested together.
    """

    centroids: np.ndarray
    rotation: np.ndarray
    block_width: int

    def closeness(self, vectors: np.ndarray) -> np.ndarray:
        """Return the cosine similarity of each vector to each centroid."""
        return self._unit(vectors) @ self.centroids.T

    def probe_order(self, embeddings: pa.Array) -> np.ndarray:
        """Return all list ids for each query, nearest centroid first."""
        return (
            -self.closeness(to_padded_matrix(embeddings, len(self.rotation)))
        ).argsort(axis=1, kind="stable")

    def column_blocks(self, vectors: np.ndarray) -> list[np.ndarray]:
        """Return the rotated unit vectors, split into column blocks."""
        rotated = self._unit(vectors) @ self.rotation
        starts = range(0, len(self.rotation), self.block_width)
        return [rotated[:, start : start + self.block_width].copy() for start in starts]

    def _unit(self, vectors: np.ndarray) -> np.ndarray:
        return _unit(vectors[:, : len(self.rotation)]).astype(np.float32)


@dataclass(frozen=True)
class NeighbourIndex:
    """An IVF index whose inverted lists are concatenated and split into shards, so a large list spans several.

    Attributes:
        segments: Up to 256 vectors of one list and shard per row: their ids, column blocks and original values.
        geometry: Index metadata, including the centroids and rotation matrix.
        list_sizes: Number of vectors in each list.
        shard_size: Approximate number of vectors in each shard except the last.
    """

    segments: DataFrame
    geometry: IndexMetadata
    list_sizes: np.ndarray
    shard_size: int


def build_index(
    vectors: DataFrame,
    *,
    sample_size: int = 32_768,
    shard_size: int = 8192,
    block_width: int = 16,
    seed: int = 0,
) -> NeighbourIndex:
    """Build an index over the n valid vectors, with about sqrt(n) inverted lists.

    Rows with a null id are dropped, as are vectors that are null, empty, zero, or have a null or non-finite component.
    Rows are deduplicated by id, shorter vectors are zero-padded, and other columns are ignored.

    Args:
        vectors: `vec_id` and `embedding`.
        sample_size: Maximum number of vectors, sampled by id hash, collected to the driver to fit the centroids.
        shard_size: Approximate number of vectors a task holds in memory at once.
        block_width: Number of dimensions read between pruning tests.
        seed: Random seed for the rotation matrix.
    """
    with temporary_folder(vectors.sparkSession) as temp_dir:
        valid_vectors = materialize(_filter_valid_vectors(vectors), temp_dir)
        num_vectors, width = valid_vectors.agg(
            F.count("*"), coalesce(F.max(size("embedding")), lit(1))
        ).first()
        sample_table = sample_by_hash(
            valid_vectors, "vec_id", num_vectors, sample_size
        ).toArrow()
        sample = _unit(to_padded_matrix(sample_table["embedding"], width)).astype(
            np.float32
        )
        num_lists = max(
            min(math.isqrt(num_vectors), len(sample) // _SAMPLES_PER_LIST), 1
        )
        rotation, _ = np.linalg.qr(
            np.random.default_rng(seed).standard_normal((width, width))
        )
        metadata = IndexMetadata(
            _fit_centroids(sample, num_lists), rotation.astype(np.float32), block_width
        )

        @arrow_udf("int")
        def assign_list(embeddings: pa.Array) -> pa.Array:
            chunks = (
                to_padded_matrix(embeddings[chunk], width)
                for chunk in _chunk_slices(len(embeddings), _ROW_BATCH_SIZE)
            )
            return pa.array(
                np.concatenate(
                    [metadata.closeness(chunk).argmax(axis=1) for chunk in chunks]
                ),
                pa.int32(),
            )

        assigned = materialize(
            valid_vectors.withColumn("list", assign_list("embedding")), temp_dir
        )
        counts = dict(assigned.groupBy("list").count().collect())
        sizes = np.array([counts.get(list_id, 0) for list_id in range(num_lists)])
        position = get(
            long_array_literal(np.cumsum(sizes) - sizes), "list"
        ) + hash_partition_id(get(long_array_literal(sizes), "list"))
        shards = spread(
            assigned.withColumn("shard", floor(position / shard_size)), "shard"
        ).groupBy("shard")
        segments = materialize(
            shards.applyInArrow(
                lambda shard: _build_segments(shard, metadata), _SEGMENT_SCHEMA
            )
        )
    return NeighbourIndex(segments, metadata, sizes, shard_size)


def nearest_neighbours(
    index: NeighbourIndex,
    queries: DataFrame,
    k: int,
    *,
    recall: float = 0.97,
    trial_queries: int = 256,
    epsilon: float = 2.1,
    block_size: int = 1024,
) -> DataFrame:
    """Return each query's `k` approximate nearest neighbours, excluding its own id.

    Each query probes its nearest lists. The number of lists (nprobe) is calibrated by finding the true neighbours of a
    sample of queries by brute force and choosing enough lists to reach the target `recall`. A query always probes
    enough lists to have `k` candidates, so it gets fewer results only if the index has fewer vectors.

    Queries are filtered like the vectors in `build_index`. The result is empty if the queries or the index are empty.

    Args:
        index: The index to search.
        queries: `vec_id` and `embedding`.
        k: Number of neighbours per query.
        recall: Target fraction of true neighbours contained in the probed lists.
        trial_queries: Maximum number of queries, sampled by id hash, collected to the driver to calibrate nprobe.
        epsilon: A candidate is pruned after d dimensions if its estimated distance exceeds that of the current k-th
            neighbour by the factor 1 + epsilon / sqrt(d). The false pruning probability decays as exp(-epsilon^2).
        block_size: Approximate number of queries a task holds in memory at once.

    Returns:
        `query_id`, 1-based `rank`, `vec_id`, and `score`, the cosine similarity of the original vectors in double
        precision. Ties are broken by ascending id.
    """
    queries = materialize(_filter_valid_vectors(queries))
    num_queries = queries.count()
    nprobe = _estimate_nprobe(
        index,
        sample_by_hash(queries, "vec_id", num_queries, trial_queries).toArrow(),
        k,
        recall,
    )
    metadata = index.geometry
    sizes = index.list_sizes
    shard_size = index.shard_size

    def route_queries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in _chunk_slices(len(batch), _ROW_BATCH_SIZE):
                yield _build_probes(
                    batch[chunk], metadata, sizes, shard_size, nprobe, k
                )

    def search_shard(segments: pa.Table, probes: pa.Table) -> pa.Table:
        return _scan_shard(segments, probes, metadata, k, epsilon)

    probes = queries.mapInArrow(route_queries, _PROBE_SCHEMA)
    return merge_top_k(
        search_shards(
            index.segments, probes, num_queries, block_size, search_shard, _MATCH_SCHEMA
        ),
        k,
    )


def prune_candidate_pairs(
    queries: list[np.ndarray],
    candidates: list[np.ndarray],
    squared_radii: np.ndarray,
    epsilon: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the query and candidate indices of pairs that may lie within the query's radius.

    Both inputs are column blocks. A pair that fails a distance test is pruned without reading its remaining blocks.
    """
    dims_read = np.cumsum([block.shape[1] for block in queries])
    ratios = np.minimum(
        dims_read / dims_read[-1] * (1 + epsilon / np.sqrt(dims_read)) ** 2, 1
    )
    thresholds = (ratios[:, None] * squared_radii + _ROUNDING_TOLERANCE).astype(
        np.float32
    )

    distances = (
        _squared_norms(queries[0])[:, None]
        + _squared_norms(candidates[0])
        - 2 * queries[0] @ candidates[0].T
    )
    query_idx, candidate_idx = np.nonzero(distances <= thresholds[0][:, None])
    distances = distances[query_idx, candidate_idx]
    for query_block, candidate_block, threshold in zip(
        queries[1:], candidates[1:], thresholds[1:]
    ):
        distances += _squared_norms(
            query_block.take(query_idx, axis=0)
            - candidate_block.take(candidate_idx, axis=0)
        )
        keep_mask = distances <= threshold[query_idx]
        query_idx = query_idx[keep_mask]
        candidate_idx = candidate_idx[keep_mask]
        distances = distances[keep_mask]
    return query_idx, candidate_idx


class _TopKMatches:
    """The running top-k matches of each query, and the minimum score that a new match must reach."""

    def __init__(self, queries: pa.Table, width: int, k: int) -> None:
        self.vectors = to_padded_matrix(queries["embedding"], width)
        self.floors = np.full(len(queries), -np.inf)
        self._query_ids = queries["vec_id"].to_numpy()
        self._k = k
        self._matches = [
            np.zeros(0, np.int64),
            np.zeros(0, np.int64),
            np.zeros(0),
            np.zeros(0, np.int32),
        ]

    def offer(
        self, segment: "_Segment", query_idx: np.ndarray, candidate_idx: np.ndarray
    ) -> None:
        """Compute exact scores for query-candidate pairs in a segment and merge them into the top k."""
        is_not_self = self._query_ids[query_idx] != segment.vec_ids[candidate_idx]
        query_idx, candidate_idx = query_idx[is_not_self], candidate_idx[is_not_self]
        if not len(query_idx):
            return
        chunks = _chunk_slices(len(query_idx), _PAIR_BATCH_SIZE)
        scores = [
            _cosine_similarities(
                self.vectors[query_idx[chunk]], segment.originals[candidate_idx[chunk]]
            )
            for chunk in chunks
        ]
        new_matches = (
            query_idx,
            segment.vec_ids[candidate_idx],
            np.concatenate(scores),
            np.full(len(query_idx), segment.list_no, np.int32),
        )
        merged = [np.concatenate(pair) for pair in zip(self._matches, new_matches)]
        top_k = top_k_indices(*merged[:3], self._k)
        self._matches = query_idx, _, scores, _ = [column[top_k] for column in merged]
        is_kth = (
            np.arange(len(query_idx)) - np.searchsorted(query_idx, query_idx)
            == self._k - 1
        )
        self.floors[query_idx[is_kth]] = scores[is_kth]

    def table(self) -> pa.Table:
        """Return the matches as an Arrow table, including the inverted list each was found in."""
        query_idx, *other_columns = self._matches
        return pa.table(
            [self._query_ids[query_idx], *other_columns],
            ["query_id", "vec_id", "score", "list"],
        )


class _Segment:
    """One index row, deserialized into NumPy arrays."""

    def __init__(self, segments: pa.Table | pa.RecordBatch, row: int) -> None:
        self.list_no = segments["list"][row].as_py()
        self.vec_ids = segments["vec_ids"][row].values.to_numpy()
        self.blocks = [
            self._matrix(block, np.float32) for block in segments["blocks"][row].values
        ]
        self.originals = self._matrix(segments["originals"][row], np.float64)

    def _matrix(self, blob: pa.BinaryScalar, dtype: type) -> np.ndarray:
        return np.frombuffer(blob.as_py(), dtype).reshape(len(self.vec_ids), -1)


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    return filter_finite_vectors(vectors).filter("exists(embedding, x -> x != 0)")


def _chunk_slices(count: int, chunk_size: int) -> Iterator[slice]:
    return (slice(start, start + chunk_size) for start in range(0, count, chunk_size))


def _squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", vectors, vectors)


def _rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Scale each vector by a power of two, which is exact, to avoid overflow and underflow when squaring."""
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _unit(vectors: np.ndarray) -> np.ndarray:
    vectors = _rescale_vectors(vectors)
    return (
        vectors
        / np.maximum(np.sqrt(_squared_norms(vectors)), np.finfo(np.float32).tiny)[
            :, None
        ]
    )


def _cosine_similarities(queries: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    queries = _rescale_vectors(queries)
    candidates = _rescale_vectors(candidates)
    dot_products = (queries[:, : candidates.shape[1]] * candidates).sum(axis=1)
    return dot_products / (
        np.linalg.norm(queries, axis=1) * np.linalg.norm(candidates, axis=1)
    )


def _fit_centroids(sample: np.ndarray, num_lists: int) -> np.ndarray:
    """Run spherical k-means, initialized with the first vectors of the randomly ordered sample."""
    if not len(sample):
        return np.zeros((num_lists, sample.shape[1]), np.float32)
    centroids = sample[:num_lists]
    for _ in range(_KMEANS_ITERATIONS):
        sums = centroids.copy()
        for chunk in _chunk_slices(len(sample), _PAIR_BATCH_SIZE):
            np.add.at(sums, (sample[chunk] @ centroids.T).argmax(axis=1), sample[chunk])
        centroids = _unit(sums)
    return centroids


def _build_segments(shard: pa.Table, metadata: IndexMetadata) -> pa.Table:
    shard = shard.sort_by([("list", "ascending"), ("vec_id", "ascending")])
    list_ids = shard["list"].to_numpy()
    vectors = to_padded_matrix(shard["embedding"], len(metadata.rotation))
    starts = np.flatnonzero(
        (np.arange(len(list_ids)) - np.searchsorted(list_ids, list_ids)) % _SEGMENT_ROWS
        == 0
    )
    segments = np.split(vectors, starts[1:])
    return pa.table(
        {
            "shard": shard["shard"].take(starts),
            "list": list_ids[starts],
            "vec_ids": to_list_array(
                np.append(starts, len(list_ids)), shard["vec_id"].combine_chunks()
            ),
            "blocks": [
                [block.tobytes() for block in metadata.column_blocks(segment)]
                for segment in segments
            ],
            "originals": [segment.tobytes() for segment in segments],
        }
    )


def _estimate_nprobe(
    index: NeighbourIndex, sample_queries: pa.Table, k: int, recall: float
) -> int:
    """Return the number of nearest lists to probe to reach the target `recall` on the sample queries."""
    metadata = index.geometry
    width = len(index.geometry.rotation)

    def brute_force_search(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        top_k = _TopKMatches(sample_queries, width, k)
        unit_queries = _unit(top_k.vectors)[:, :width]
        for batch in batches:
            for row in range(len(batch)):
                segment = _Segment(batch, row)
                top_k.offer(
                    segment,
                    *np.nonzero(
                        unit_queries @ _unit(segment.originals).T
                        >= top_k.floors[:, None] - _ROUNDING_TOLERANCE
                    ),
                )
        yield from top_k.table().to_batches()

    ground_truth = merge_top_k(
        index.segments.mapInArrow(brute_force_search, f"{_MATCH_SCHEMA}, list int"), k
    ).collect()
    list_ranks = dict(
        zip(
            sample_queries["vec_id"].to_pylist(),
            metadata.probe_order(sample_queries["embedding"]).argsort(axis=1),
        )
    )
    required_probes = np.array(
        [list_ranks[match.query_id][match.list] + 1 for match in ground_truth] or [1]
    )
    nprobe = int(np.quantile(required_probes, recall, method="higher"))
    achieved_recall = np.mean(required_probes <= nprobe)
    log.info(
        "%d of %d lists hold %.3f of the trial queries' true neighbours.",
        nprobe,
        len(index.list_sizes),
        achieved_recall,
    )
    return nprobe


def _build_probes(
    queries: pa.RecordBatch,
    metadata: IndexMetadata,
    sizes: np.ndarray,
    shard_size: int,
    nprobe: int,
    k: int,
) -> pa.RecordBatch:
    """Return one row per query and shard to search, with the ids of the lists to probe in that shard."""
    order = metadata.probe_order(queries["embedding"])
    should_probe = (np.arange(len(sizes)) < nprobe) | (
        np.cumsum(sizes[order], axis=1) - sizes[order] <= k
    )
    query_idx, list_rank = np.nonzero(should_probe & (sizes[order] > 0))
    list_ids = order[query_idx, list_rank]
    ends = np.cumsum(sizes)
    first_shard = (ends - sizes)[list_ids] // shard_size
    shard_counts = (ends[list_ids] - 1) // shard_size - first_shard + 1

    probe_keys = concat_ranges(first_shard, shard_counts) * len(queries) + np.repeat(
        query_idx, shard_counts
    )
    key_order = np.argsort(probe_keys, kind="stable")
    boundaries = find_run_boundaries(probe_keys[key_order])
    shard_ids, query_idx = np.divmod(
        probe_keys[key_order][boundaries[:-1]], len(queries)
    )
    list_ids = to_list_array(
        boundaries, np.repeat(list_ids, shard_counts)[key_order].astype(np.int32)
    )
    return (
        queries.take(query_idx)
        .add_column(0, "shard", pa.array(shard_ids))
        .append_column("lists", list_ids)
    )


def _scan_shard(
    segments: pa.Table,
    probes: pa.Table,
    metadata: IndexMetadata,
    k: int,
    epsilon: float,
) -> pa.Table:
    """Scan each segment for the queries that probe its list. Matches tighten pruning thresholds for later segments."""
    top_k = _TopKMatches(probes, len(metadata.rotation), k)
    blocks = metadata.column_blocks(top_k.vectors)
    list_ids = pc.list_flatten(probes["lists"]).to_numpy()
    probe_rows = np.repeat(
        np.arange(len(probes)), pc.list_value_length(probes["lists"]).to_numpy()
    )
    # Segment order determines the pruning radii, so it must not depend on the shuffle.
    for row in pc.sort_indices(pc.list_element(segments["vec_ids"], 0)).to_pylist():
        active_queries = probe_rows[list_ids == segments["list"][row].as_py()]
        if len(active_queries):
            segment = _Segment(segments, row)
            squared_radii = 2 - 2 * top_k.floors[active_queries]
            query_blocks = [block[active_queries] for block in blocks]
            query_idx, candidate_idx = prune_candidate_pairs(
                query_blocks, segment.blocks, squared_radii, epsilon
            )
            top_k.offer(segment, active_queries[query_idx], candidate_idx)
    return top_k.table().drop_columns("list")
