"""Tests that each pipeline stage takes effect and preserves clean documents. The insult and token are synthetic."""

from collections import Counter

import corpus_pipeline
from churnhouse.llm import jobs
from churnhouse.scratch import materialize
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    write_data_folder,
    documents,
    edge_case_texts,
    generate_text,
)
from tests.llm.test_packing import reference_pieces, sequence_fills
from tests.llm.test_toxicity import LABEL_SCHEMA
from tests.support import create_dataframe, values


def test_stages_filter_deduplicate_redact_mix_and_pack(spark, tmp_path):
    clean = [
        (doc_id, generate_text(doc_id, 60), ["a", "b", None][doc_id % 3])
        for doc_id in range(150)
    ]
    toxic = [
        (doc_id, f"{generate_text(doc_id, 60)} You grobnik!")
        for doc_id in range(150, 200)
    ]
    injected = [
        (200, clean[0][1].replace("k", "K")),
        (201, 'Use token = "abcdef123456" here.', "a"),
    ]
    injected += [(202, "Grobnik, you.")]
    labels = create_dataframe(
        spark,
        [(doc_id, int(doc_id >= 150)) for doc_id in (*range(200), 1005)],
        LABEL_SCHEMA,
    )
    folder = write_data_folder(
        tmp_path,
        documents=documents(spark, clean + toxic + injected + edge_case_texts()),
        labels=labels,
    )

    results = {"input": (docs := jobs.read_documents(spark, folder))}
    for name, stage in corpus_pipeline.STAGES:
        results[name] = docs = materialize(stage(spark, docs, folder))
    packed = results.pop("packing")
    assert all(df.dtypes == results["input"].dtypes for df in results.values())
    rows = {name: df.collect() for name, df in results.items()}
    assert all(
        row[name] == "extra" for row in rows["mixing"] for name in CONFLICTING_COLUMNS
    )
    id_counts = {
        name: Counter(row.doc_id for row in stage_rows)
        for name, stage_rows in rows.items()
    }

    assert id_counts["input"] - id_counts["toxicity"] == Counter(
        [*range(150, 200), 202]
    )
    assert id_counts["toxicity"] - id_counts["near_duplicates"] == Counter(
        [200, 999, 1001, 1002, None]
    )
    (redacted,) = set(rows["secrets"]) - set(rows["near_duplicates"])
    assert (redacted.text, redacted.n_chars) == ('Use token = "[REDACTED]" here.', 30)
    assert id_counts["secrets"] == id_counts["near_duplicates"]
    assert set(rows["mixing"]) <= set(rows["secrets"])
    assert max(id_counts["mixing"].values()) == 2

    expected = reference_pieces(
        [row[:2] for row in rows["mixing"]], jobs.TOKENIZER_FILE, 2048
    )
    assert Counter(
        values(packed, "doc_id", "piece", "start", "length", "ids")
    ) == Counter(expected)
    assert max(sequence_fills(packed)) <= 2048


def test_pipeline_handles_empty_input(spark, tmp_path):
    folder = write_data_folder(
        tmp_path,
        documents=documents(spark, []),
        labels=create_dataframe(spark, [], LABEL_SCHEMA),
    )
    assert values(corpus_pipeline.run(spark, folder)) == []
