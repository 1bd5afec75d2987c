"""Near-duplicate detection using SimHash fingerprints and sharded BK-trees."""

import math
from collections.abc import Iterator
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    broadcast,
    coalesce,
    col,
    collect_set,
    explode,
    expr,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    when,
)

from churnhouse.llm.bktree import BKTree, build_tree, search_tree
from churnhouse.llm.frames import (
    doc_id,
    long_array_literal,
    unique_column_name,
    spread,
    text_or_empty,
)
from churnhouse.operators.graphs import connected_components
from churnhouse.operators.joins import fits_broadcast, lookup_join, union_by_name
from churnhouse.scratch import materialize

_FINGERPRINT_BITS = 64
_HASH_SEED = 42
_VOTE_BATCH_SIZE = 65_535
_PROBES_PER_ROW = 512
_TREE_SCHEMA = "shard bigint, fingerprints array<bigint>, edges array<bigint>, doc_ids array<bigint>"


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Return the unsigned SimHash of UTF-8 text: a bitwise majority vote over the XXH64 hashes of its word shingles.

    Text is split on ASCII whitespace, and only A-Z are lowercased. Text with fewer than `shingle_words` words forms a
    single shingle, and text with no words has fingerprint zero.
    """
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(width)))
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(_HASH_SEED)), "<u8"
    )
    votes = np.zeros(_FINGERPRINT_BITS, np.int64)
    for batch_start in range(0, len(hashes), _VOTE_BATCH_SIZE):
        bits = np.unpackbits(
            hashes[batch_start : batch_start + _VOTE_BATCH_SIZE].view(np.uint8)
        )
        votes += bits.reshape(-1, _FINGERPRINT_BITS).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(np.packbits(2 * votes > len(hashes)), "little")


def group_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, radius: int = 2
) -> DataFrame:
    """Group documents into connected components, linking fingerprints within Hamming distance `radius`.

    Fingerprints are deduplicated before linking, so a large group of exact duplicates costs no more than one text.

    All shingles contribute to the fingerprint regardless of text length, and tied bits are set to 0. Null and empty
    texts have fingerprint zero and are linked normally. A row with a null id creates no edges; it takes the component
    of a document with the same fingerprint, or null if there is none. Duplicate rows are all returned, empty input
    produces empty output, and columns other than `doc_id` and `text` are ignored.

    Returns:
        One row per input row, with `doc_id`, `fingerprint` (64 bits stored as a long) and `component_id`, the minimum
        id in its component.
    """
    if shingle_words < 1 or not 0 <= radius < _FINGERPRINT_BITS - 1:
        raise ValueError(
            "A shingle needs at least one word, and the radius must be between 0 and 62 bits."
        )

    def compute_fingerprints(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.fromiter(
                (fingerprint(text.as_py(), shingle_words) for text in batch["text"]),
                np.uint64,
            )
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "fingerprint": values.view(np.int64)}
            )

    texts = docs.select(doc_id(), text_or_empty().cast("binary").alias("text"))
    fingerprints = materialize(
        texts.mapInArrow(compute_fingerprints, "doc_id bigint, fingerprint bigint")
    )
    distinct_fingerprints = materialize(
        fingerprints.dropna().groupBy("fingerprint").agg(F.min("doc_id").alias("node"))
    )
    components = distinct_fingerprints.join(
        connected_components(link_fingerprints(distinct_fingerprints, radius)),
        "node",
        "left",
    )
    components = materialize(
        components.select("fingerprint", coalesce("root", "node").alias("component_id"))
    )
    return lookup_join(fingerprints, components, ["fingerprint"], spread_by=["doc_id"])


def link_fingerprints(
    distinct_fingerprints: DataFrame,
    radius: int,
    *,
    tree_size: int = 256,
    max_bucket: int = 8192,
) -> DataFrame:
    """Return edges (`a`, `b`) that yield the same connected components as all pairs within Hamming distance `radius`.

    The bits are split into `radius` + 2 blocks, so near-duplicate fingerprints must match on at least two. Each pair of
    blocks assigns a fingerprint to one bucket, and buckets are hashed to shards. A BK-tree is built for each shard and
    probed with that shard's fingerprints. The trees are broadcast if their stored size is within the session's
    broadcast threshold; otherwise they are shuffle-joined to their probes by shard.

    Args:
        distinct_fingerprints: One row per `fingerprint`, with its representative `node`. Read multiple times.
        radius: Maximum Hamming distance between matching fingerprints.
        tree_size: Average number of nodes per tree.
        max_bucket: Buckets with more fingerprints than this are split on their remaining bits. No matches are lost.
    """
    return _probe_trees(
        _build_trees(distinct_fingerprints, radius, tree_size, max_bucket), radius
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, radius: int = 2
) -> DataFrame:
    """Keep the document with the minimum id in each `group_near_duplicates` component, preserving all columns.

    If several rows share that id, the first in text order is kept. Null ids cannot represent a group and are dropped.
    """
    canonical_ids = (
        group_near_duplicates(docs, shingle_words, radius)
        .filter("doc_id = component_id")
        .select("doc_id")
    )
    row_number_col = unique_column_name(docs, "place")
    ranked_docs = docs.withColumn(
        row_number_col, row_number().over(Window.partitionBy("doc_id").orderBy("text"))
    )
    unique_docs = ranked_docs.filter(col(row_number_col) == 1).drop(row_number_col)
    return unique_docs.join(
        canonical_ids, unique_docs["doc_id"] == canonical_ids["doc_id"], "left_semi"
    )


def _refine_mask(mask: int, radius: int) -> list[int]:
    """Return extensions of `mask` such that near-duplicates that match under it also match under at least one."""
    free_bits = [bit for bit in range(_FINGERPRINT_BITS) if not mask >> bit & 1]
    blocks = [
        sum(1 << bit for bit in free_bits[start :: radius + 2])
        for start in range(radius + 2)
    ]
    signed_extensions = (
        (left | right)
        - ((left | right) >> (_FINGERPRINT_BITS - 1) << _FINGERPRINT_BITS)
        for left, right in combinations(blocks, 2)
    )
    return sorted({mask | extension for extension in signed_extensions})


def _assign_buckets(
    distinct_fingerprints: DataFrame, radius: int, max_bucket: int
) -> DataFrame:
    """Return one row with `fingerprint` and `node` for each `bucket` that a fingerprint belongs to.

    Oversized buckets are split repeatedly unless too few free bits remain, in which case their size is already bounded.
    """
    pending, masks, assigned = (
        distinct_fingerprints.withColumn("mask", lit(0).cast("bigint")),
        [0],
        [],
    )
    while masks:
        refined_masks = coalesce(
            *(
                when(
                    col("mask") == mask, long_array_literal(_refine_mask(mask, radius))
                )
                for mask in masks
            )
        )
        entries = pending.withColumn("mask", explode(refined_masks))
        entries = entries.withColumn(
            "bucket", expr("xxhash64(mask, fingerprint & mask)")
        )
        should_split = (col("count") > max_bucket) & (
            _FINGERPRINT_BITS - bit_count("mask") >= radius + 2
        )
        oversized = materialize(
            entries.groupBy("mask", "bucket").count().filter(should_split).drop("count")
        )
        masks = [row.mask for row in oversized.select("mask").distinct().collect()]
        if masks:
            entries = lookup_join(
                entries,
                oversized.withColumn("is_full", lit(True)),
                ["mask", "bucket"],
                spread_by=["node"],
            )
            pending = materialize(
                entries.filter("is_full")
                .select("fingerprint", "node", "mask")
                .distinct()
            )
            entries = entries.filter("is_full IS NULL")
        assigned.append(entries.select("bucket", "fingerprint", "node"))
    return union_by_name(assigned)


def _build_trees(
    distinct_fingerprints: DataFrame, radius: int, tree_size: int, max_bucket: int
) -> DataFrame:
    """Return one row per `shard` with its BK-tree and the minimum document id for each node's fingerprint."""

    def build_shard_trees(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            trees = []
            for members in batch["members"]:
                fingerprints, doc_ids = (
                    column.to_numpy() for column in members.values.flatten()
                )
                tree, node_order = build_tree(fingerprints.view(np.uint64))
                trees.append(
                    (fingerprints[node_order], tree.edges, doc_ids[node_order])
                )
            list_columns = (
                pa.array(column, pa.list_(pa.int64())) for column in zip(*trees)
            )
            yield pa.record_batch(
                [batch["shard"], *list_columns],
                ["shard", "fingerprints", "edges", "doc_ids"],
            )

    num_shards = max(
        math.ceil(distinct_fingerprints.count() * math.comb(radius + 2, 2) / tree_size),
        1,
    )
    entries = _assign_buckets(distinct_fingerprints, radius, max_bucket).withColumn(
        "shard", pmod("bucket", lit(num_shards))
    )
    members = sort_array(collect_set(struct("fingerprint", "node"))).alias("members")
    return materialize(
        spread(entries, "shard")
        .groupBy("shard")
        .agg(members)
        .mapInArrow(build_shard_trees, _TREE_SCHEMA)
    )


def _probe_trees(trees: DataFrame, radius: int) -> DataFrame:
    """Probe each tree with its own fingerprints and return spanning edges (`a`, `b`) that connect all matches."""

    def find_matches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            match_edges = []
            for row in zip(*batch.columns):
                probes, probe_ids, fingerprints, tree_edges, doc_ids = (
                    cell.values.to_numpy() for cell in row
                )
                probe_indices, node_indices = search_tree(
                    BKTree(fingerprints.view(np.uint64), tree_edges),
                    probes.view(np.uint64),
                    radius,
                )
                match_edges.append(
                    _build_spanning_edges(
                        np.stack([probe_ids[probe_indices], doc_ids[node_indices]])
                    )
                )
            yield pa.record_batch(
                list(_build_spanning_edges(np.concatenate(match_edges, axis=1))),
                ["a", "b"],
            )

    chunk_starts = explode(sequence(lit(1), size("fingerprints"), lit(_PROBES_PER_ROW)))
    probes = trees.withColumn("first", chunk_starts).select(
        "shard",
        F.slice("fingerprints", "first", _PROBES_PER_ROW).alias("probes"),
        F.slice("doc_ids", "first", _PROBES_PER_ROW).alias("probe_ids"),
    )
    joined = probes.join(
        broadcast(trees) if fits_broadcast(trees) else spread(trees, "shard"), "shard"
    )
    return joined.drop("shard").mapInArrow(find_matches, "a bigint, b bigint")


def _build_spanning_edges(edges: np.ndarray) -> np.ndarray:
    """Reduce a 2 x N edge array to one edge from each non-root id to the minimum id in its connected component."""
    ids, endpoints = np.unique(edges[:, edges[0] != edges[1]], return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    parents = np.arange(len(ids))
    while (parents[endpoints[0]] != parents[endpoints[1]]).any():
        np.minimum.at(
            parents, parents[endpoints].max(axis=0), parents[endpoints].min(axis=0)
        )
        while (parents[parents] != parents).any():
            parents = parents[parents]
    return np.stack([ids, ids[parents]])[:, ids != ids[parents]].copy()
