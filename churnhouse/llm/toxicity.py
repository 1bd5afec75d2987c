"""Toxicity classification with multiple-instance learning: a document is toxic if any of its sentences is.

A sentence's score increases with the *cues* (indicative words and stems) it contains. A document's score is the
noisy-or of its sentence scores: one minus the probability that all are non-toxic. Training needs only document labels,
but the fitted model also identifies the offending sentences.
"""

import string
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    count_if,
    log,
    struct,
    try_divide,
    when,
)

from churnhouse.llm.arrays import (
    to_list_array,
    find_run_boundaries,
    flatten_text_bytes,
    slice_texts_by_bytes,
)
from churnhouse.llm.frames import (
    doc_id,
    sample_by_hash,
    unique_column_name,
    text_or_empty,
)
from churnhouse.scratch import materialize, temporary_folder

# A cue is a word, or a prefix of a longer word followed by `*`, which covers inflections not seen in training.
_STEM_LENGTHS = (3, 5, 7)
_SEPARATORS_TO_SPACES = bytes.maketrans(
    f"{string.punctuation}{string.whitespace}".encode(), b" " * 38
)
_QUOTES = "¡¿«»‘’‚“”„…"
_TEXT_BATCH_BYTES = 4 << 20
# Critical value of the G-test (likelihood-ratio test) at p = 0.001.
_MIN_G_STATISTIC = 10.83
# In large samples even common words are significant, if only because toxic texts are slightly longer. They would
# match every sentence, so a cue must also be at least this many times as frequent in toxic examples.
_MIN_LIFT = 3
# Cap the baseline log-odds so that weak cues only matter in combination.
_MAX_BIAS = -5.0
_TRAINING_STEPS = 400
_LEARNING_RATE = 0.15
_L2_PENALTY = 0.01
_PRIOR_STRENGTH = 0.1
# An example gives full support to at most this many cues. With more, as in heavily duplicated text, support is split.
_CUES_PER_EXAMPLE = 8
_BAG_SCHEMA = "toxic boolean, log_length double, sentence array<bigint>, cue array<int>"
_PREDICTION_SCHEMA = (
    "score double, offending array<struct<start bigint, end bigint, score double>>"
)


class ToxicityModel(NamedTuple):
    """The fitted parameters of the noisy-or toxicity model.

    Attributes:
        cues: The words and stems used as features.
        weights: Each cue's contribution to the log-odds of its sentence.
        bias: The baseline log-odds. Only risk above the baseline counts, so a sentence without cues scores 0, and no
            number of such sentences makes a text toxic.
        length_weight: The coefficient of the text's log length in the baseline, between -1 and 0. It is learned from
            the labels and discounts long texts, which are more likely to contain a cue by chance.
        leak: The probability that a text without cues is labelled toxic, which keeps cues from fitting label noise.
    """

    cues: list[str]
    weights: np.ndarray
    bias: float = 0.0
    length_weight: float = 0.0
    leak: float = 0.0


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, *, max_examples: int = 12_000
) -> ToxicityModel:
    """Fit a sentence-level toxicity model from document labels.

    Spark computes each cue's document frequency over distinct toxic and non-toxic texts, selects all cues strongly
    associated with toxicity, and reduces each example to a small bag of cue occurrences used to fit the weights.

    Null labels, null ids and labels without a document are ignored. An id with conflicting labels is toxic, and
    duplicate ids use the maximum text. With no toxic examples, or no examples at all, the model rates nothing as toxic.

    Args:
        docs: A DataFrame with `doc_id` and `text` columns. Other columns are ignored.
        labels: A DataFrame with `doc_id` and `toxic` (0 or 1) columns.
        max_examples: The maximum number of training documents per class. They are sampled by a hash of their ids and
            weighted to preserve the original class proportions.
    """
    doc_labels = labels.select(
        doc_id(), (col("toxic").cast("int") > 0).alias("toxic")
    ).dropna()
    doc_labels = doc_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    with temporary_folder(docs.sparkSession) as folder:
        doc_labels = materialize(
            doc_labels.join(docs.select(doc_id()), "doc_id", "left_semi"), folder
        )
        class_counts = {False: 0, True: 0} | dict(
            doc_labels.groupBy("toxic").count().collect()
        )
        sample_sizes = {
            label: min(total, max_examples) for label, total in class_counts.items()
        }
        harmless_sample, toxic_sample = (
            sample_by_hash(
                doc_labels.filter(col("toxic") == label), "doc_id", total, max_examples
            )
            for label, total in class_counts.items()
        )
        examples = docs.select(doc_id(), text_or_empty()).join(
            broadcast(harmless_sample.union(toxic_sample)), "doc_id"
        )
        examples = materialize(
            examples.groupBy("doc_id", "toxic").agg(F.max("text").alias("text")), folder
        )
        # Deduplicate first, or every rare word in a heavily duplicated text would be selected as a cue.
        lifts = _select_cues(
            materialize(examples.select("toxic", "text").distinct(), folder)
        )
        cues = list(lifts)
        bags = examples.mapInArrow(
            lambda batches: _build_bags(batches, cues), f"doc_id bigint, {_BAG_SCHEMA}"
        ).toArrow()

    bags = bags.sort_by("doc_id")
    class_weights = np.array(
        [class_counts[label] / max(sample_sizes[label], 1) for label in (False, True)]
    )
    return _maximize_likelihood(
        bags, class_weights[bags["toxic"].to_numpy().astype(int)], lifts
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Score each full text and locate the offending sentences in those scoring at least `threshold`.

    Rows are scored independently, without a shuffle, so ids and duplicates do not affect the result. A text without
    cues, including an empty or null one, scores `model.leak`. Empty input gives empty output.

    Returns:
        `docs` with two columns added or replaced: `score`, from 0 to 1, and `offending`, with the `start`, exclusive
        `end` (in code points) and `score` of each sentence that reaches the threshold, or of the highest-scoring
        sentences if none does. `offending` is empty for documents below the threshold.
    """

    @arrow_udf(_PREDICTION_SCHEMA)
    def predict(texts: pa.Array) -> pa.Array:
        slices = slice_texts_by_bytes(texts, _TEXT_BATCH_BYTES)
        return pa.concat_arrays(
            [
                _predict_toxicity(
                    _TokenizedSentences(texts[row_slice]), model, threshold
                )
                for row_slice in slices
            ]
        )

    prediction_col = unique_column_name(docs, "verdict")
    scored = docs.withColumn(prediction_col, predict(text_or_empty()))
    return scored.withColumns(
        {name: col(prediction_col)[name] for name in ("score", "offending")}
    ).drop(prediction_col)


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows that `score_toxicity` scores below `threshold`, with their columns unchanged."""
    wrapped = docs.select("text", struct("*").alias("row"))
    return (
        score_toxicity(wrapped, model, threshold)
        .filter(col("score") < threshold)
        .select("row.*")
    )


class _TokenizedSentences:
    """A batch of texts split into sentences and lowercase words.

    A sentence ends at the end of the text, at a line break, or at `.`, `!` or `?` before whitespace or punctuation.

    Attributes:
        borders: The byte offsets of the sentences in `data`. `offsets` holds the byte offsets of the texts.
        text_of: The text index of each sentence.
        log_lengths: `log(word count / 100)` for each text.
        vocabulary: The distinct words.
        words: The `vocabulary` index of each word occurrence.
        sentence_of: The sentence index of each word occurrence.
    """

    def __init__(self, texts: pa.Array) -> None:
        self.data, self.offsets = data, offsets = flatten_text_bytes(texts)
        space_delimited = data.tobytes().translate(_SEPARATORS_TO_SPACES) + b" "
        terminators = np.flatnonzero(
            (data == ord(".")) | (data == ord("!")) | (data == ord("?"))
        )
        terminators = terminators[
            np.frombuffer(space_delimited, np.uint8)[terminators + 1] == ord(" ")
        ]
        self.borders = np.unique(
            np.concatenate(
                [offsets, terminators + 1, np.flatnonzero(data == ord("\n")) + 1]
            )
        )
        self.text_of = np.searchsorted(offsets, self.borders[:-1], "right") - 1

        buffers = [None, pa.py_buffer(self.borders), pa.py_buffer(space_delimited)]
        tokens = pc.utf8_split_whitespace(
            pa.Array.from_buffers(pa.large_string(), len(self.text_of), buffers)
        )
        dict_encoded = tokens.flatten().dictionary_encode()
        normalized = (
            pc.utf8_trim(pc.utf8_lower(dict_encoded.dictionary), _QUOTES)
            .cast(pa.string())
            .dictionary_encode()
        )
        word_idx = normalized.indices.to_numpy()[dict_encoded.indices.to_numpy()]
        is_word = (pc.binary_length(normalized.dictionary).to_numpy() > 0)[word_idx]
        self.vocabulary = normalized.dictionary
        self.words = word_idx[is_word]
        self.sentence_of = pc.list_parent_indices(tokens).to_numpy()[is_word]
        word_counts = np.bincount(self.text_of[self.sentence_of], minlength=len(texts))
        self.log_lengths = np.log(np.maximum(word_counts, 1) / 100)

    def cue_forms(self) -> Iterator[pa.Array]:
        """Yield the vocabulary, then its stems at each stem length. A stem is null unless the word is longer."""
        yield self.vocabulary
        lengths = pc.utf8_length(self.vocabulary)
        for length in _STEM_LENGTHS:
            stems = pc.binary_join_element_wise(
                pc.utf8_slice_codeunits(self.vocabulary, 0, length), "*", ""
            )
            yield pc.if_else(pc.greater(lengths, length), stems, None)

    def occurrences(self, cues: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct (sentence index, cue index) matches as parallel arrays, sorted by sentence."""
        cue_array, pairs = pa.array(cues, pa.string()), []
        for form in self.cue_forms():
            cue_idx = pc.fill_null(pc.index_in(form, cue_array), -1).to_numpy()[
                self.words
            ]
            pairs.append(self.sentence_of[cue_idx >= 0] << 32 | cue_idx[cue_idx >= 0])
        unique_pairs = np.unique(np.concatenate(pairs))
        return unique_pairs >> 32, unique_pairs.astype(np.int32)


def _tokenize_examples(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, _TokenizedSentences]]:
    for batch in batches:
        for row_slice in slice_texts_by_bytes(batch["text"], _TEXT_BATCH_BYTES):
            yield batch[row_slice], _TokenizedSentences(batch["text"][row_slice])


def _count_cues(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count the toxic and non-toxic examples that contain each candidate cue."""
    for examples, sentences in _tokenize_examples(batches):
        is_toxic = examples["toxic"].to_numpy(zero_copy_only=False)
        word_to_text = sentences.text_of[sentences.sentence_of]
        for form in sentences.cue_forms():
            dict_encoded = form.dictionary_encode()
            word_to_cue = (
                pc.fill_null(dict_encoded.indices, -1)
                .to_numpy()
                .astype(np.int64)[sentences.words]
            )
            pairs = np.sort(
                (word_to_cue * len(examples) + word_to_text)[word_to_cue >= 0]
            )
            cue_idx, text_idx = np.divmod(
                pairs[find_run_boundaries(pairs)[:-1]], len(examples)
            )
            counts = np.bincount(
                2 * cue_idx + is_toxic[text_idx],
                minlength=2 * len(dict_encoded.dictionary),
            )
            yield pa.record_batch(
                {
                    "cue": dict_encoded.dictionary,
                    "toxic": counts[1::2],
                    "harmless": counts[::2],
                }
            )


def _select_cues(examples: DataFrame) -> dict[str, float]:
    """Return the lift of every cue that is much more frequent in toxic examples and passes a G-test.

    A stem must match more toxic examples than any longer cue it covers, or one insult would flag all words that share
    its prefix.
    """
    num_toxic, num_harmless = examples.agg(
        count_if("toxic"), count_if(~col("toxic"))
    ).first()
    if not (num_toxic and num_harmless):
        return {}
    counts = examples.mapInArrow(
        _count_cues, "cue string, toxic bigint, harmless bigint"
    )
    counts = counts.groupBy("cue").agg(
        F.sum("toxic").alias("toxic"), F.sum("harmless").alias("harmless")
    )
    cue_rate = (col("toxic") + col("harmless")) / (num_toxic + num_harmless)
    cells = [
        (col(name), total * cue_rate)
        for name, total in (("toxic", num_toxic), ("harmless", num_harmless))
    ]
    cells += [
        (num_toxic - col("toxic"), num_toxic * (1 - cue_rate)),
        (num_harmless - col("harmless"), num_harmless * (1 - cue_rate)),
    ]
    g_statistic = 2 * sum(
        when(observed > 0, observed * log(try_divide(observed, expected))).otherwise(0)
        for observed, expected in cells
    )
    high_lift_cues = counts.filter(
        col("toxic") * num_harmless >= col("harmless") * num_toxic * _MIN_LIFT
    )
    significant_cues = sorted(
        high_lift_cues.filter(g_statistic >= _MIN_G_STATISTIC).collect()
    )
    redundant_stems = {
        (stem, row.toxic)
        for row in significant_cues
        for stem in _shorter_stems(row.cue)
    }
    selected_cues = (
        row for row in significant_cues if (row.cue, row.toxic) not in redundant_stems
    )
    return {
        row.cue: row.toxic / num_toxic * num_harmless / (row.harmless + 1)
        for row in selected_cues
    }


def _shorter_stems(cue: str) -> list[str]:
    return [
        f"{cue[:length]}*"
        for length in _STEM_LENGTHS
        if length < len(cue.removesuffix("*"))
    ]


def _build_bags(
    batches: Iterator[pa.RecordBatch], cues: list[str]
) -> Iterator[pa.RecordBatch]:
    """Convert each example to a multiple-instance bag holding its log length and cue occurrences."""
    for examples, sentences in _tokenize_examples(batches):
        sentence_idx, cue_idx = sentences.occurrences(cues)
        text_idx = sentences.text_of[sentence_idx]
        offsets = np.searchsorted(text_idx, np.arange(len(examples) + 1))
        yield pa.record_batch(
            {
                "doc_id": examples["doc_id"],
                "toxic": examples["toxic"],
                "log_length": sentences.log_lengths,
                "sentence": to_list_array(
                    offsets, sentence_idx - np.searchsorted(sentences.text_of, text_idx)
                ),
                "cue": to_list_array(offsets, cue_idx),
            }
        )


def _maximize_likelihood(
    bags: pa.Table, sample_weights: np.ndarray, lifts: dict[str, float]
) -> ToxicityModel:
    """Fit the noisy-or model with Adam, keeping cue weights non-negative so that no cue can lower a score.

    One cue is enough to explain a label, so the likelihood barely constrains a cue that always co-occurs with others.
    Each weight is therefore regularised towards the cue's log lift rather than towards zero.
    """
    cues = list(lifts)
    if not cues:
        return ToxicityModel([], np.zeros(0))
    is_toxic = bags["toxic"].to_numpy()
    cue_idx = pc.list_flatten(bags["cue"]).to_numpy()
    occurrence_to_bag = np.repeat(
        np.arange(len(bags)), pc.list_value_length(bags["cue"]).to_numpy()
    )
    sentence_keys, sentence_idx = np.unique(
        occurrence_to_bag << 32 | pc.list_flatten(bags["sentence"]).to_numpy(),
        return_inverse=True,
    )
    bag_idx = sentence_keys >> 32
    sample_weights = sample_weights / sample_weights.mean()
    log_length = bags["log_length"].to_numpy()[bag_idx]

    prior = np.log(list(lifts.values())).clip(0) * _compute_cue_support(
        occurrence_to_bag, cue_idx, is_toxic
    )
    parameters = np.append([_MAX_BIAS, 0.0, -3.0], prior)
    first_moment = np.zeros_like(parameters)
    second_moment = np.zeros_like(parameters)
    for step in range(1, _TRAINING_STEPS + 1):
        (bias, length_weight, leak_logit), weights = parameters[:3], parameters[3:]
        base_logits = bias + length_weight * log_length
        logits = base_logits + np.bincount(sentence_idx, weights[cue_idx])
        total_hazard = np.logaddexp(0, leak_logit) + np.bincount(
            bag_idx, _added_hazard(base_logits, logits), len(bags)
        )
        hazard_grad = sample_weights * (1 + is_toxic / np.expm1(-total_hazard))
        logit_grad = hazard_grad[bag_idx] * _sigmoid(logits)
        base_grad = logit_grad - hazard_grad[bag_idx] * _sigmoid(base_logits)
        shared_grads = [
            base_grad.sum(),
            base_grad @ log_length,
            hazard_grad.sum() * _sigmoid(leak_logit),
        ]
        cue_grads = np.bincount(
            cue_idx, logit_grad[sentence_idx], len(cues)
        ) + _PRIOR_STRENGTH * (weights - prior)
        gradient = np.append(shared_grads, cue_grads) + _L2_PENALTY * parameters
        first_moment = 0.9 * first_moment + 0.1 * gradient
        second_moment = 0.95 * second_moment + 0.05 * gradient**2
        learning_rate = _LEARNING_RATE * min(1, 4 * (1 - step / _TRAINING_STEPS))
        parameters -= (
            learning_rate
            * (first_moment / (1 - 0.9**step))
            / (np.sqrt(second_moment / (1 - 0.95**step)) + 1e-9)
        )
        parameters[:2] = min(parameters[0], _MAX_BIAS), np.clip(parameters[1], -1, 0)
        parameters[3:] = np.maximum(parameters[3:], 0)

    (bias, length_weight, leak_logit), weights = parameters[:3].tolist(), parameters[3:]
    nonzero_idx = np.flatnonzero(weights)
    return ToxicityModel(
        [cues[i] for i in nonzero_idx],
        weights[nonzero_idx],
        bias,
        length_weight,
        _sigmoid(leak_logit),
    )


def _compute_cue_support(
    bag_idx: np.ndarray, cue_idx: np.ndarray, is_toxic: np.ndarray
) -> np.ndarray:
    """Return each cue's mean support (0 to 1) over its toxic examples, given each occurrence's bag and cue index."""
    bag_idx, cue_idx = np.divmod(
        np.unique((bag_idx << 32 | cue_idx)[is_toxic[bag_idx]]), 1 << 32
    )
    return np.bincount(
        cue_idx, np.minimum(_CUES_PER_EXAMPLE / np.bincount(bag_idx)[bag_idx], 1)
    ) / np.bincount(cue_idx)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2


def _added_hazard(base_logits: np.ndarray, logits: np.ndarray) -> np.ndarray:
    """Return the hazard, -log(1 - score), that cues add to each sentence. Hazards are additive under noisy-or."""
    return np.logaddexp(0, logits) - np.logaddexp(0, base_logits)


def _predict_toxicity(
    sentences: _TokenizedSentences, model: ToxicityModel, threshold: float
) -> pa.Array:
    text_idx = sentences.text_of
    num_texts = len(sentences.log_lengths)
    sentence_idx, cue_idx = sentences.occurrences(model.cues)
    base_logits = model.bias + model.length_weight * sentences.log_lengths[text_idx]
    hazard = _added_hazard(
        base_logits,
        base_logits + np.bincount(sentence_idx, model.weights[cue_idx], len(text_idx)),
    )
    sentence_scores = -np.expm1(-hazard)
    doc_scores = 1 - (1 - model.leak) * np.exp(
        -np.bincount(text_idx, hazard, num_texts)
    )

    max_scores = np.zeros(num_texts)
    np.maximum.at(max_scores, text_idx, sentence_scores)
    is_flagged = (doc_scores >= threshold) & (max_scores > 0)
    offending_idx = np.flatnonzero(
        is_flagged[text_idx]
        & (sentence_scores >= np.minimum(max_scores, threshold)[text_idx])
    )
    continuation_offsets = np.flatnonzero(sentences.data >> 6 == 0b10)
    byte_offsets = np.stack(
        [
            sentences.offsets[text_idx[offending_idx]],
            sentences.borders[offending_idx],
            sentences.borders[offending_idx + 1],
        ]
    )
    text_start, start, end = byte_offsets - np.searchsorted(
        continuation_offsets, byte_offsets
    )
    spans = pa.StructArray.from_arrays(
        [start - text_start, end - text_start, sentence_scores[offending_idx]],
        ["start", "end", "score"],
    )
    offending = to_list_array(
        np.searchsorted(text_idx[offending_idx], np.arange(num_texts + 1)), spans
    )
    return pa.StructArray.from_arrays(
        [pa.array(doc_scores, pa.float64()), offending], ["score", "offending"]
    )
