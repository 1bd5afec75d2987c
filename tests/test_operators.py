"""Test the generic operators against brute-force references and under key skew."""

import math
import random
from itertools import product

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, explode, sequence, spark_partition_id

from churnhouse.operators.columns import MissingColumnsError, apply_layout
from churnhouse.operators.dedupe import first_per_key, last_per_key
from churnhouse.operators.graphs import connected_components, resolve_chain_roots
from churnhouse.operators.joins import (
    estimated_bytes,
    fits_broadcast,
    lookup_join,
    exclude_existing_keys,
)
from churnhouse.operators.numbering import number_rows, with_running_product
from churnhouse.operators.typos import nearest_within_one_edit, find_one_edit_edges
from churnhouse.sources.layouts import STAGING_LAYOUT
from tests.support import create_dataframe, values


def edit_distance(left, right):
    if not left or not right:
        return len(left + right)
    if left[0] == right[0]:
        return edit_distance(left[1:], right[1:])
    return 1 + min(
        edit_distance(left[1:], right),
        edit_distance(left, right[1:]),
        edit_distance(left[1:], right[1:]),
    )


def reference_component_roots(edges):
    components = {}
    for a, b in edges:
        merged = components.get(a, {a}) | components.get(b, {b})
        components.update(dict.fromkeys(merged, merged))
    return sorted(
        (node, min(component))
        for node, component in components.items()
        if node != min(component)
    )


def test_apply_layout_renames_fills_and_drops_columns(spark):
    raw_df = spark.sql("SELECT 7, 'a', 1, 2.5, 'x'").toDF(
        "row_id", " ID ", "Total Charges", "total charges", "a.b"
    )
    result_df = apply_layout(raw_df, STAGING_LAYOUT, keep=["row_id"])
    assert result_df.columns == ["row_id", *STAGING_LAYOUT.columns]
    assert values(result_df) == [(7, "a", None, "2.5", None, "Unknown")]
    with pytest.raises(MissingColumnsError, match="load_date"):
        apply_layout(raw_df, STAGING_LAYOUT, keep=["load_date"])


def test_deduplication_keeps_one_intact_row_per_key(spark):
    df = create_dataframe(
        spark,
        [("a", 2, "x"), ("a", 1, None), (None, 4, "y"), (None, 3, "z")],
        "key string, n int, v string",
    )
    assert values(first_per_key(df, ["key"], ["n"], rows=F.count("*"))) == [
        (None, 3, "z", 2),
        ("a", 1, None, 2),
    ]
    assert values(last_per_key(df, ["key"], ["n"])) == [(None, 4, "y"), ("a", 2, "x")]


@pytest.mark.parametrize("large", [False, True])
@pytest.mark.parametrize("on", [["a"], ["a", "b"]])
@pytest.mark.parametrize("nulls_match", [False, True])
def test_lookup_join_returns_each_input_row_once(
    spark, request, large, on, nulls_match
):
    if large:
        request.getfixturevalue("no_broadcast")
    df = spark.range(3000).selectExpr("id", "nullif(id % 3, 0) AS a", "'same' AS b")
    lookup_df = create_dataframe(
        spark,
        [(None, "same", "null"), (1, "same", "one")],
        "a bigint, b string, name string",
    )
    joined_df = lookup_join(
        df, lookup_df.select(*on, "name"), on, spread_by=["id"], nulls_match=nulls_match
    )
    expected = [
        (None, "null" if nulls_match else None, 1000),
        (1, "one", 1000),
        (2, None, 1000),
    ]
    assert values(joined_df.groupBy("a", "name").count()) == expected


def test_lookup_join_rejects_mismatched_key_types(spark):
    with pytest.raises(TypeError, match="id"):
        lookup_join(
            spark.range(1),
            spark.range(1).selectExpr("int(id) AS id"),
            ["id"],
            spread_by=["id"],
        )


@pytest.mark.usefixtures("no_broadcast")
def test_lookup_join_avoids_skew_from_hot_and_null_keys(spark):
    df = spark.range(60_000).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END AS key"
    )
    joined_df = lookup_join(
        df,
        spark.range(60_000).selectExpr("id AS key", "1 AS found"),
        ["key"],
        spread_by=["id"],
    )
    counts_df = joined_df.groupBy(spark_partition_id()).agg(
        F.count("*").alias("rows"), F.sum("found").alias("found")
    )
    assert sum(values(counts_df, "found")) == 40_000
    assert max(values(counts_df, "rows")) < 60_000 / 4


@pytest.mark.usefixtures("no_broadcast")
@pytest.mark.parametrize("small_load", [False, True])
def test_anti_join_treats_nulls_as_equal(spark, small_load):
    incoming_df = create_dataframe(
        spark, [(None, 1), (5, None), (5, 1), (-1, 1)], "a bigint, b int"
    )
    existing_df = spark.range(10_000).selectExpr("nullif(id, 0) AS a", "1 AS b")
    if small_load:
        spark.conf.set(
            "spark.sql.autoBroadcastJoinThreshold", 10 * estimated_bytes(incoming_df)
        )
    assert values(exclude_existing_keys(incoming_df, existing_df, ["a", "b"])) == [
        (-1, 1),
        (5, None),
    ]


@pytest.mark.usefixtures("no_broadcast")
@pytest.mark.parametrize(("size", "partitions"), [(0, 1), (3, 2), (500, 1), (500, 16)])
def test_row_numbers_are_consecutive_regardless_of_partitioning(
    spark, size, partitions
):
    numbered_df, count = number_rows(
        spark.range(size, numPartitions=partitions), [desc("id")], "n", start=2**40
    )
    assert count == size
    assert values(numbered_df) == [
        (row_id, 2**40 + size - 1 - row_id) for row_id in range(size)
    ]


def test_running_product_accumulates_across_blocks(spark):
    factor_by_step = {0: 0.5, 3: 0.5, 70_000: 0.25, 70_001: 0.0, 2**31 - 1: 0.5}
    df = create_dataframe(
        spark,
        [(key, *item) for key in (None, "a") for item in factor_by_step.items()],
        "key string, n int, x double",
    )
    result_df = with_running_product(df, ["key"], "n", col("x"), "so_far")
    factors = list(factor_by_step.values())
    assert [row[-1] for row in values(result_df)] == [
        math.prod(factors[: n + 1]) for n in range(5)
    ] * 2


def test_resolves_chain_roots_and_detects_cycles(spark):
    edges = [(n, n + 1) for n in range(40)] + [
        (100, 101),
        (101, 102),
        (102, 101),
        (200, 200),
    ]
    roots_df = resolve_chain_roots(
        create_dataframe(spark, edges, "node int, target int")
    )
    assert values(roots_df) == [(n, 40, 40 - n) for n in range(40)] + [
        (n, None, None) for n in (100, 101, 102, 200)
    ]


def test_connected_components_on_path_and_star_graphs(spark):
    path = random.Random(3).sample(range(60), 60)
    edges = [
        *zip(path, path[1:]),
        *((199, leaf) for leaf in range(100, 130)),
        (7, 7),
        (300, 300),
    ]
    assert values(
        connected_components(create_dataframe(spark, edges, "a int, b int"))
    ) == reference_component_roots(edges)


def test_fuzzy_lookup_matches_brute_force(spark):
    words = [
        "".join(chars)
        for length in range(1, 5)
        for chars in product("ab\N{GRINNING FACE}", repeat=length)
    ]
    words += ["a" * length for length in (63, 64, 65, 66)]
    vocab = [
        (word, entry)
        for entry, word in enumerate(
            random.Random(5).choices(words, k=70) + words[-3:-1]
        )
    ]
    expected = []
    for word in sorted(words):
        matches = sorted(
            (edit_distance(word, term), entry)
            for term, entry in vocab
            if abs(len(word) - len(term)) < 2
        )
        if matches := [match for match in matches if match[0] <= 1]:
            expected.append((word, *matches[0], len(matches)))
    queries_df = create_dataframe(spark, [(word,) for word in words * 2], "text string")
    nearest_df = nearest_within_one_edit(
        queries_df, create_dataframe(spark, vocab, "text string, entry int")
    )
    assert values(nearest_df, "text", "distance", "entry", "candidates") == expected


@pytest.mark.usefixtures("no_broadcast")
def test_fuzzy_lookup_shuffle_grows_at_most_linearly_with_text_length(spark):
    def get_shuffle_write_bytes():
        context = spark.sparkContext._jsc.sc()
        context.listenerBus().waitUntilEmpty()
        return context.statusStore().executorList(True).head().totalShuffleWrite()

    shuffle_bytes = []
    for length in (2000, 4000):
        text = "".join(random.Random(1).choices("abcdefgh", k=length))
        bytes_before = get_shuffle_write_bytes()
        vocab_df = create_dataframe(
            spark, [(text[1:], text[1:])], "text string, entry string"
        )
        assert values(
            nearest_within_one_edit(
                create_dataframe(spark, [(text,)], "text string"), vocab_df
            ),
            "distance",
        ) == [1]
        shuffle_bytes.append(get_shuffle_write_bytes() - bytes_before)
    assert shuffle_bytes[1] <= 2.1 * shuffle_bytes[0]


def test_fits_broadcast_verifies_size_estimate_with_row_count(spark):
    exploded_df = spark.range(200_000).select(explode(sequence("id", col("id") + 10)))
    assert estimated_bytes(exploded_df) < 10 * 2**20
    assert fits_broadcast(spark.range(200_000))
    assert not fits_broadcast(exploded_df)


def test_one_edit_edges_yield_same_components_as_brute_force(spark):
    words = [
        "".join(chars)
        for length in range(1, 5)
        for chars in product("abcd", repeat=length)
    ]
    texts = list(enumerate(random.Random(9).sample(list(product("xy", words)), 90)))
    edges = [
        (a, b)
        for a, (g, left) in texts
        for b, (h, right) in texts
        if g == h and edit_distance(left, right) == 1
    ]
    df = create_dataframe(
        spark,
        [(node, *text) for node, text in texts],
        "node int, part string, text string",
    )
    assert reference_component_roots(
        values(find_one_edit_edges(df, ["part"]))
    ) == reference_component_roots(edges)
