"""Tests that source mixing meets its targets, both overall and in every prefix of the output."""

from collections import Counter

import pytest
from pyspark.sql.functions import spark_partition_id

from churnhouse.llm import jobs, mixing
from tests.llm.corpus import write_data_folder, documents, edge_case_texts
from tests.support import values


def test_targets_are_capped_at_two_epochs_and_excess_is_redistributed(spark, tmp_path):
    # In code point order with nulls last, the source weights are 3, 1, 2, 3 and 1.
    counts = {"Z": 20, "a": 600, "b": 0, "é": 300, None: 380}
    sources = [source for source, count in counts.items() for _ in range(count)]
    rows = [
        (doc_id, "w\xa0w " * (5 + doc_id % 2 * 10), source)
        for doc_id, source in enumerate(sources)
    ]
    rows += [(-1, None, "b"), (-2, " \n", "b")]
    mix = jobs.source_mix(
        spark, write_data_folder(tmp_path, documents=documents(spark, rows))
    ).collect()

    assert len(mix) == len(rows)
    assert {row.source: row.source_size for row in mix} == {
        source: 10 * count for source, count in counts.items()
    }
    targets = {"Z": 400, "a": 6550, "b": 0, "é": 6000, None: 6550}
    assert {row.source: row.target for row in mix} == pytest.approx(targets)
    assert all(row.taken in (0, row.size, 2 * row.size) for row in mix)
    sampled_sizes = {
        source: sum(row.taken for row in mix if row.source == source)
        for source in counts
    }
    assert sampled_sizes == pytest.approx(targets, abs=15)


@pytest.mark.usefixtures("no_broadcast")
def test_every_prefix_matches_weights_and_plan_is_independent_of_partitioning(spark):
    docs = documents(
        spark,
        [
            (doc_id, "w " * (1 + doc_id % 7), "aabc"[doc_id % 4])
            for doc_id in range(800)
        ],
    )
    weight_fn = mixing.named_weights({"a": 1, "b": 3})
    plans = [
        mixing.plan_mix(df, weight_fn, volume=0.5, max_epochs=3)
        for df in (docs, docs.repartition(3))
    ]
    assert values(plans[0]) == values(plans[1])

    word_counts = Counter()
    for offset, source, text, extra in values(
        mixing.apply_mix(docs, plans[0]), "mix_offset", "source", "text", "size"
    ):
        assert (offset, extra) == (word_counts.total(), "extra")
        word_counts[source] += len(text.split())
        assert abs(word_counts["a"] - word_counts["b"] / 3) <= 7
    assert word_counts == pytest.approx({"a": 400, "b": 1200}, abs=14)


@pytest.mark.usefixtures("no_broadcast")
@pytest.mark.parametrize("repeated", [(7, "w w"), (None, None)])
def test_heavily_duplicated_row_is_distributed_across_tasks(spark, repeated):
    rows = [repeated] * 300 + [(doc_id, "w") for doc_id in range(600)]
    docs = documents(spark, rows)
    plan = mixing.plan_mix(
        docs, mixing.named_weights({"web": 1}), volume=2, max_epochs=2
    )

    def get_max_duplicates_per_task(repeats_per_task):
        mixed = mixing.apply_mix(docs, plan, repeats_per_task=repeats_per_task)
        assert mixed.columns == [*docs.columns, "mix_offset"]
        mixed_rows = mixed.select("doc_id", "text", spark_partition_id()).collect()
        assert Counter(row[:2] for row in mixed_rows) == Counter(rows * 2)
        return max(
            Counter(row[2] for row in mixed_rows if row[:2] == repeated).values()
        )

    assert get_max_duplicates_per_task(300) == 600
    assert get_max_duplicates_per_task(10) < 250


def test_budget_above_epoch_cap_includes_every_edge_case_row_in_each_epoch(spark):
    docs = documents(spark, edge_case_texts())
    mixed = mixing.apply_mix(
        docs,
        mixing.plan_mix(docs, mixing.named_weights({"web": 1}), volume=5, max_epochs=2),
    )
    assert Counter(values(mixed, "doc_id", "text")) == Counter(edge_case_texts() * 2)
