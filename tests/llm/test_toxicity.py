"""Tests that toxicity is learned from document labels and attributed to sentences. All insults are invented words."""

import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest

from churnhouse.llm import jobs, toxicity
from tests.llm.corpus import (
    write_data_folder,
    documents,
    edge_case_texts,
    generate_text,
)
from tests.support import create_dataframe, values

LABEL_SCHEMA = "doc_id bigint, toxic int"
MODEL = toxicity.ToxicityModel(
    ["grobnik", "snarf*"], np.array([20.0, 19.0]), -20.0, 0.0
)


def is_held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


def test_meets_recall_and_precision_targets_on_held_out_documents(spark, samples):
    scores = jobs.toxicity_scores(spark, str(samples / "sf0.1")).toArrow().to_pandas()
    assert scores.score.between(0, 1).all()
    assert scores.held_out.equals(scores.doc_id.map(is_held_out))
    test_set = scores[scores.held_out].merge(
        pq.read_table(samples / "sf0.1" / "labels.parquet").to_pandas()
    )
    true_positives = (test_set.predicted & test_set.toxic).sum()
    # About a tenth of the sample's toxic labels are on texts without any offending word, which no model can detect.
    assert true_positives >= 0.85 * test_set.toxic.sum()
    assert true_positives >= 0.9 * test_set.predicted.sum()


def test_locates_toxic_sentences_and_excludes_held_out_labels_from_training(
    spark, tmp_path
):
    sentences = {
        None: "Yöu, you! What a!",
        0: "Yöu GROBNIK, you!",
        1: "What a snarfwit!",
    }
    kinds = {n: int(is_held_out(n)) if n % 4 == 0 else None for n in range(400)}
    texts = {
        n: f"{generate_text(n, 40)}\n{sentences[kind]} {generate_text(-n, 40)}"
        for n, kind in kinds.items()
    }
    labels = [
        *((n, int(kind is not None)) for n, kind in kinds.items()),
        (None, 1),
        (1000, None),
        (1001, 1),
        (5000, 1),
    ]
    tables = {
        "documents": documents(spark, [*texts.items(), *edge_case_texts()]),
        "labels": create_dataframe(spark, labels * 2, LABEL_SCHEMA),
    }
    actual = jobs.toxicity_scores(
        spark, write_data_folder(tmp_path, **tables)
    ).collect()

    assert len(actual) == len(texts) + len(edge_case_texts())
    flagged = {
        row.doc_id: texts[row.doc_id][slice(*map(int, row.spans.split(":")))]
        for row in actual
        if row.predicted
    }
    assert flagged == {n: sentences[0] for n, kind in kinds.items() if kind == 0}


def train_and_flag_toxic(spark, benign, toxic, test_texts):
    """Train on the benign and toxic texts, and return the `test_texts` classified as toxic."""
    labels = create_dataframe(
        spark, list(enumerate([0] * len(benign) + [1] * len(toxic))), LABEL_SCHEMA
    )
    model = toxicity.fit_toxicity(documents(spark, enumerate(benign + toxic)), labels)
    return values(
        toxicity.score_toxicity(documents(spark, enumerate(test_texts)), model).where(
            "score >= 0.5"
        ),
        "text",
    )


def test_stem_is_learned_only_if_shared_by_multiple_insults(spark):
    insults = ["grobnik", "snarfwit", "snarfish", "snarfer"]
    toxic = [f"{generate_text(-n, 30)} {insults[n % 4]}" for n in range(1, 81)]
    test_texts = [
        f"{generate_text('new', 30)} {word}"
        for word in ("grobnik", "grobniary", "grocer", "snarfling")
    ]
    assert train_and_flag_toxic(
        spark, [generate_text(n, 30) for n in range(300)], toxic, test_texts
    ) == [test_texts[0], test_texts[3]]


def test_insult_that_only_cooccurs_in_training_is_detected_alone(spark):
    toxic = [
        f"Grobnik. {generate_text(-n, 30)}{' Snarf.' * (n % 2)}" for n in range(1, 81)
    ]
    test_texts = [f"Snarf. {generate_text('new', 30)} Snarf.", generate_text("new", 30)]
    assert (
        train_and_flag_toxic(
            spark, [generate_text(n, 30) for n in range(600)], toxic, test_texts
        )
        == test_texts[:1]
    )


def test_benign_words_from_heavily_duplicated_toxic_text_are_not_flagged(spark):
    rare_words = [f"{n}th" for n in range(100, 300)]
    near_duplicates = [
        f"{generate_text(-n, 3)} {'. '.join(rare_words)} grobnik" for n in range(1, 101)
    ]
    toxic = [
        *near_duplicates,
        *(f"{generate_text(-n, 30)} grobnik" for n in range(1, 41)),
    ]
    test_texts = [
        f"{generate_text('new', 30)} grobnik",
        f"{generate_text('new', 30)} {' '.join(rare_words[:3])}",
    ]
    assert (
        train_and_flag_toxic(
            spark, [generate_text(n, 30) for n in range(300)], toxic, test_texts
        )
        == test_texts[:1]
    )


def test_rare_insult_is_learned_despite_many_features_with_higher_support(spark):
    rare_words = " ".join(f"{n}th" for n in range(21_000))
    near_duplicates = [f"{rare_words} {generate_text(n, 5)} grobnik" for n in range(12)]
    toxic = [
        *near_duplicates,
        *(f"{generate_text(-n, 30)} snarf" for n in range(1, 11)),
    ]
    test_texts = [f"{generate_text('new', 30)} snarf", generate_text("new", 30)]
    assert (
        train_and_flag_toxic(
            spark, [generate_text(n, 30) for n in range(300)], toxic, test_texts
        )
        == test_texts[:1]
    )


def test_feature_selection_counts_duplicate_texts_once(spark):
    toxic = [
        *["Quibble wombat grobnik"] * 30,
        *(f"{generate_text(-n, 30)} grobnik" for n in range(1, 41)),
    ]
    texts = [*toxic, *(generate_text(n, 30) for n in range(300))]
    labels = create_dataframe(
        spark, [(n, int(n < len(toxic))) for n in range(len(texts))], LABEL_SCHEMA
    )
    assert toxicity.fit_toxicity(documents(spark, enumerate(texts)), labels).cues == [
        "grobnik"
    ]


def test_document_score_is_noisy_or_of_sentence_scores(spark):
    texts = [
        "Grobnik. Fine.\nA «grobnik»",
        "so snarfy! snarfish? snarfs",
        "snarf grobniks",
        "...",
        "",
        None,
    ]
    scored = (
        toxicity.score_toxicity(documents(spark, enumerate(texts)), MODEL)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.score for row in scored] == pytest.approx(
        [0.75, 1 - (1 + np.exp(-1)) ** -3, 0, 0, 0, 0], abs=1e-6
    )
    assert [span[:2] for span in scored[0].offending] == [(0, 8), (15, 26)]
    assert [len(row.offending) for row in scored[1:]] == [3, 0, 0, 0, 0]


def test_detects_insult_at_end_of_long_text(spark):
    docs = documents(
        spark, [(1, f"{generate_text(1, 900_000)} grobnik snarfer"), (2, None)]
    )
    assert (
        toxicity.drop_toxic(docs, MODEL).collect() == docs.where("doc_id = 2").collect()
    )


@pytest.mark.parametrize("labels", [[], [(1, 0)]], ids=["no labels", "no toxic labels"])
def test_scores_are_zero_without_toxic_training_examples(spark, labels):
    docs = documents(spark, [(1, "Some text."), (2, None)])
    model = toxicity.fit_toxicity(docs, create_dataframe(spark, labels, LABEL_SCHEMA))
    assert values(toxicity.score_toxicity(docs, model), "score") == [0, 0]
