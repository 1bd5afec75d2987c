"""Tests for vector search against brute-force references."""

import math

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from churnhouse.llm import impacts, jobs, jobs_sql, neighbours
from tests.llm.corpus import write_data_folder, vectors
from tests.support import values

INVALID_VECTORS = [
    (900, None),
    (901, [1.0, None]),
    (902, [math.nan, 1.0]),
    (903, [-math.inf, 1.0]),
    (None, [1.0, 1.0]),
]
DEGENERATE_VECTORS = [(950, [0.0, -0.0]), (951, [])]


def brute_force_search(rows, query_ids, k, score_fn):
    max_dim = max(len(vector) for _, vector in rows)
    padded = {
        vec_id: np.pad(vector, (0, max_dim - len(vector))) for vec_id, vector in rows
    }
    expected = []
    for query_id in sorted(query_ids):
        scored = sorted(
            (-score_fn(padded[query_id], padded[vec_id]), vec_id)
            for vec_id in padded
            if vec_id != query_id
        )
        expected += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(scored[:k], 1)
        ]
    return expected


def cosine(one, other):
    return (one * other).sum() / (np.linalg.norm(one) * np.linalg.norm(other))


def integer_product(one, other):
    return int(np.floor(256 * one) @ np.floor(256 * other))


def random_vectors_with_duplicates(count):
    """Generate random vectors with widely varying norms, a third of which are identical."""
    rng = np.random.default_rng(5)
    matrix = rng.standard_normal((count, 24)) * rng.uniform(0.01, 3, (count, 1))
    matrix[::3] = matrix[0]
    return list(enumerate(matrix.tolist()))


def test_neighbours_meet_recall_target_with_exact_scores(spark, samples):
    table = pq.read_table(samples / "sf0.1" / "embeddings.parquet")
    rows = dict(
        zip(table["vec_id"].to_pylist(), map(np.array, table["embedding"].to_pylist()))
    )
    expected = brute_force_search(
        list(rows.items()), [vec_id for vec_id in rows if vec_id % 50 == 0], 5, cosine
    )
    actual = values(jobs.cosine_neighbours(spark, str(samples / "sf0.1")))
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    assert len(
        {row[:3:2] for row in actual} & {row[:3:2] for row in expected}
    ) >= 0.9 * len(expected)
    assert [row[3] for row in actual] == pytest.approx(
        [cosine(rows[row[0]], rows[row[2]]) for row in actual], abs=1e-12
    )


def test_recall_generalizes_beyond_trial_queries_and_skewed_list_is_sharded(spark):
    rows = random_vectors_with_duplicates(600)
    index = neighbours.build_index(vectors(spark, rows), shard_size=64, block_width=8)
    shard_sizes = (
        index.segments.selectExpr("shard", "size(vec_ids) AS n")
        .groupBy("shard")
        .sum("n")
    )
    assert max(values(shard_sizes, "sum(n)")) < 100
    actual = values(
        neighbours.nearest_neighbours(
            index, vectors(spark, rows[:150]), 5, trial_queries=40, block_size=64
        )
    )
    expected = brute_force_search(rows, range(150), 5, cosine)
    assert len(
        {row[:3:2] for row in actual} & {row[:3:2] for row in expected}
    ) >= 0.9 * len(expected)
    assert [row[2] for row in actual if row[0] == 6] == [0, 3, 9, 12, 15]


def test_distant_candidates_are_pruned_before_later_blocks_are_read():
    query = near = np.eye(16, dtype=np.float32)[0]
    far = -query
    # The second block has no row for the far candidate, so reading it would fail.
    candidates = [np.stack([near, far]), np.zeros((1, 48), np.float32)]
    remaining_pairs = neighbours.prune_candidate_pairs(
        [query[None], np.zeros((1, 48), np.float32)], candidates, np.ones(1), 2.1
    )
    assert [indices.tolist() for indices in remaining_pairs] == [[0], [0]]


def test_neighbour_search_handles_small_input_with_edge_case_vectors(spark, tmp_path):
    rows = [
        (0, [1.0, 0.0]),
        (1, [1e200, 1e200]),
        (2, [-3.0]),
        (2, [-3.0]),
        (3, [1e-200, 0.0]),
        *INVALID_VECTORS,
        *DEGENERATE_VECTORS,
    ]
    actual = jobs.cosine_neighbours(
        spark, write_data_folder(tmp_path, embeddings=vectors(spark, rows))
    )
    assert values(actual) == [
        (0, 1, 3, 1),
        (0, 2, 1, pytest.approx(0.5**0.5)),
        (0, 3, 2, -1),
    ]


def test_top_inner_products_match_reference_sql(spark, samples):
    with duckdb.connect() as connection:
        connection.read_parquet(
            str(samples / "sf0.1" / "embeddings.parquet")
        ).create_view("embeddings")
        expected = sorted(connection.sql(jobs_sql.TOP_INNER_PRODUCTS).fetchall())
    assert values(jobs.top_inner_products(spark, str(samples / "sf0.1"))) == expected


@pytest.mark.parametrize("count", [2, 900])
def test_top_inner_products_are_exact_across_shards_ties_and_edge_cases(spark, count):
    valid_rows = [
        *random_vectors_with_duplicates(count),
        *DEGENERATE_VECTORS,
        (952, [-0.001, 5000.0]),
    ]
    quantized = impacts.quantize(
        vectors(spark, [*valid_rows, valid_rows[0], *INVALID_VECTORS]), 256
    )
    queries = quantized.filter("vec_id % 10 = 0 OR vec_id >= 900")
    actual = impacts.search_top_k(
        impacts.build_index(quantized, shard_size=300), queries, 5, block_size=40
    )
    query_ids = [
        vec_id for vec_id, _ in valid_rows if vec_id % 10 == 0 or vec_id >= 900
    ]
    assert values(actual) == brute_force_search(
        valid_rows, query_ids, 5, integer_product
    )


def test_pruning_leaves_few_candidates_to_rescore(spark):
    matrix = np.random.default_rng(0).standard_normal((2000, 32))
    shard = impacts.ImpactShard(
        impacts.build_index(
            impacts.quantize(vectors(spark, enumerate(matrix)), 64)
        ).toArrow()
    )
    assert (
        5
        <= len(
            shard.possible_members(
                np.floor(64 * matrix[0]).astype(int), np.arange(2000), 5
            )
        )
        <= 125
    )


def test_quantize_fails_if_scores_could_overflow_int64(spark):
    with pytest.raises(PySparkException, match="smaller scale"):
        impacts.quantize(vectors(spark, [(1, [1e9])]), 256).collect()


@pytest.mark.parametrize("job", [jobs.cosine_neighbours, jobs.top_inner_products])
@pytest.mark.parametrize(
    "rows", [[], [(1, [1.0]), (2, [2.0])]], ids=["no vectors", "no queries"]
)
def test_empty_vector_or_query_set_returns_no_rows(spark, tmp_path, job, rows):
    assert (
        values(job(spark, write_data_folder(tmp_path, embeddings=vectors(spark, rows))))
        == []
    )
