"""Tests that sharding is balanced and deterministic with contiguous slots, even when duplicates skew the data."""

import zlib
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from churnhouse.llm import jobs, sharding
from tests.llm.corpus import (
    write_data_folder,
    documents,
    edge_case_texts,
    generate_text,
)
from tests.support import values


def assert_contiguous_slots(rows):
    counts = Counter(row.shard for row in rows)
    expected = [
        (shard, slot) for shard in sorted(counts) for slot in range(counts[shard])
    ]
    assert sorted((row.shard, row.slot) for row in rows) == expected


def test_bytes_are_balanced_and_only_large_duplicate_groups_are_split(spark, tmp_path):
    texts = [
        (
            generate_text("copy", 30)
            if n % 3 == 0
            else generate_text(n // 2, 1 + n // 2 % 50)
        )
        for n in range(12_000)
    ]
    sharded = jobs.balanced_shards(
        spark, write_data_folder(tmp_path, documents=documents(spark, enumerate(texts)))
    )
    rows = sorted(sharded.collect())
    assert [row[:4] for row in rows] == [
        (doc_id, len(text.encode()) + 1, zlib.crc32(text.encode()), "bytes")
        for doc_id, text in enumerate(texts)
    ]
    assert_contiguous_slots(rows)

    sizes = Counter()
    shards_by_text = defaultdict(set)
    for row in rows:
        sizes[row.shard] += row.size
        shards_by_text[texts[row.doc_id]].add(row.shard)
    assert [sizes[shard] for shard in range(8)] == pytest.approx(
        [sizes.total() / 8] * 8, rel=0.01
    )
    assert [text for text, shards in shards_by_text.items() if len(shards) > 1] == [
        texts[0]
    ]
    plan = sharded._jdf.queryExecution().executedPlan().toString()
    assert not any(
        operator in plan
        for operator in ("Python", "Arrow", "Pandas", "SinglePartition")
    )


@pytest.mark.parametrize("repeated_id", [7, None])
def test_heavily_duplicated_row_is_distributed_across_shards(spark, repeated_id):
    rows = [
        (
            (repeated_id, generate_text("copy", 30))
            if n % 3 == 0
            else (n, generate_text(n, 30))
        )
        for n in range(6000)
    ]
    assignments = sharding.assign_shards(documents(spark, rows), 8).collect()
    assert Counter(row[:2] for row in assignments) == Counter(rows)
    assert_contiguous_slots(assignments)
    sizes = [
        sum(row.size for row in assignments if row.shard == shard) for shard in range(8)
    ]
    assert sizes == pytest.approx([sum(sizes) / 8] * 8, rel=0.01)


def test_edge_case_rows_are_assigned_independently_of_input_order_and_written_in_slot_order(
    spark, tmp_path
):
    rows = [
        *edge_case_texts(),
        *((doc_id, generate_text(doc_id, 2000)) for doc_id in range(60)),
    ]
    sharded, sharded_reversed = (
        sharding.assign_shards(documents(spark, input_rows), 3, tolerance=0.5)
        for input_rows in (rows, rows[::-1])
    )
    assignments = sharded.select("doc_id", "shard", "slot", "size", "_key").collect()
    assert Counter(map(tuple, assignments)) == Counter(
        values(sharded_reversed, "doc_id", "shard", "slot", "size", "_key")
    )
    assert Counter(row[::3] for row in assignments) == Counter(
        (n, len((text or "").encode()) + 1) for n, text in rows
    )
    assert_contiguous_slots(assignments)

    sharding.write_shards(sharded, str(tmp_path / "shards"))
    for shard, count in Counter(row.shard for row in assignments).items():
        files = sorted((tmp_path / "shards" / f"shard={shard}").glob("*.parquet"))
        assert [
            slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
        ] == list(range(count))


def test_empty_input_returns_no_rows_and_zero_shard_count_is_rejected(spark):
    assert values(sharding.assign_shards(documents(spark, []), 8), "shard") == []
    with pytest.raises(ValueError, match="shards"):
        sharding.assign_shards(documents(spark, []), 0)
