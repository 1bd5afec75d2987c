"""Tests for suffix-array deduplication against a brute-force sliding-window reference."""

import hashlib
import math
import random
import re
from collections import Counter
from itertools import compress

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import spark_partition_id

from churnhouse.llm import jobs
from churnhouse.llm.repeats import remove_repeats
from churnhouse.llm.suffixes import sort_suffixes
from tests.llm.corpus import (
    write_data_folder,
    documents,
    edge_case_texts,
    generate_text,
)
from tests.support import values


def reference_remove_repeats(rows, length):
    texts = [
        (doc_id, math.inf if doc_id is None else doc_id, (text or "").encode())
        for doc_id, text in rows
    ]
    first_seen = {}
    for _, sort_key, data in sorted(texts, key=lambda row: row[1]):
        for start in range(len(data) - length + 1):
            first_seen.setdefault(data[start : start + length], sort_key)
    for doc_id, sort_key, data in texts:
        keep_mask = bytearray([1]) * len(data)
        for start in range(len(data) - length + 1):
            if first_seen[data[start : start + length]] < sort_key:
                keep_mask[start : start + length] = bytes(length)
        yield doc_id, bytes(compress(data, keep_mask)), tuple(
            run.span() for run in re.finditer(b"\0+", keep_mask)
        )


def generate_overlapping_texts():
    rng = random.Random(7)
    passages = [*(generate_text(seed, 40) for seed in range(8)), "a" * 300, "ab" * 100]

    def sample_excerpt():
        passage = rng.choice(passages)
        start = rng.randrange(100)
        return passage[
            start : start + rng.choice([20, 48, 49, 50, 51, 120])
        ] + generate_text(rng.random(), rng.randrange(4))

    ids = rng.sample(range(-100, 500), 120)
    return [
        *((doc_id, "".join(sample_excerpt() for _ in range(3))) for doc_id in ids),
        *((n, passages[0]) for n in ids[:40]),
    ]


@settings(deadline=None, database=None)
@given(
    st.lists(st.sampled_from([b"\0", b"a", b"\xff", b"ab" * 9]), max_size=60),
    st.integers(1, 70),
)
def test_suffixes_are_sorted_to_requested_depth(pieces, depth):
    data = b"".join(pieces)
    suffixes = sort_suffixes(np.frombuffer(data, np.uint8), depth)
    assert sorted(suffixes) == list(range(len(data)))
    prefixes = [data[start : start + depth] for start in suffixes]
    assert [prefix.ljust(depth, b"\0") for prefix in prefixes] == sorted(
        prefix.ljust(depth, b"\0") for prefix in prefixes
    )


def test_repeated_passages_report_matches_brute_force(spark, tmp_path):
    rows = [
        *generate_overlapping_texts(),
        *edge_case_texts(),
        (2000, generate_text("long", 70_000)[1000:200_000]),
        (None, generate_text(1, 40)),
    ]
    actual = jobs.repeated_passages(
        spark, write_data_folder(tmp_path, documents=documents(spark, rows))
    )
    expected = []
    for doc_id, kept, spans in reference_remove_repeats(rows, 50):
        num_removed = sum(end - start for start, end in spans)
        expected.append(
            (
                doc_id,
                len(kept) + num_removed,
                num_removed,
                len(spans),
                hashlib.sha256(kept).hexdigest(),
            )
        )
    assert Counter(values(actual)) == Counter(expected)


@pytest.mark.parametrize(("length", "hot_runs"), [(50, 3), (9, 30), (2, 10**6)])
def test_small_blocks_and_hot_anchors_do_not_affect_results(spark, length, hot_runs):
    rows = generate_overlapping_texts()
    actual = remove_repeats(
        documents(spark, rows), length, block_bytes=2000, hot_runs=hot_runs
    ).collect()
    assert Counter(
        (*row[:2], tuple(map(tuple, row.removed))) for row in actual
    ) == Counter(reference_remove_repeats(rows, length))


def test_heavily_duplicated_row_is_distributed_across_tasks(spark):
    duplicate_row = (None, f"{generate_text(0, 40)} {generate_text('own', 10)}")
    rows = [*generate_overlapping_texts(), *[duplicate_row] * 301, *[(7, None)] * 3]
    result = remove_repeats(documents(spark, rows), block_bytes=8000)
    actual = result.withColumn("task", spark_partition_id()).collect()
    assert result.columns == ["doc_id", "kept", "removed"]
    assert Counter(
        (*row[:2], tuple(map(tuple, row.removed))) for row in actual
    ) == Counter(reference_remove_repeats(rows, 50))
    assert len({row.task for row in actual if row.doc_id is None}) > 2


@pytest.mark.parametrize(
    "rows", [[], [(1, None), (2, "short"), (3, "short")]], ids=["no rows", "no windows"]
)
def test_removes_nothing_from_empty_input_or_short_texts(spark, rows):
    assert values(remove_repeats(documents(spark, rows))) == [
        (n, (text or "").encode(), []) for n, text in rows
    ]
