"""Tests that packing preserves all tokens, respects sequence capacity, and improves on best-fit decreasing."""

import os
import random
import zlib
from collections import Counter
from itertools import accumulate, groupby

import numpy as np
import pytest
from tokenizers import Tokenizer

from churnhouse.llm import jobs, packing, tokens
from churnhouse.llm.genetic import Island
from tests.llm.corpus import (
    write_data_folder,
    documents,
    edge_case_texts,
    generate_text,
    with_conflicting_columns,
)
from tests.support import create_dataframe, values

PIECE_SCHEMA = "doc_id bigint, piece int, length bigint"
# Text that per-word tokenization could get wrong.
EDGE_CASE_TEXT = "It's  Á ́x ΟΔΟΣ\xa0İ <|endoftext|>a<|endoftext|> ' s \0 x\0 \x1c 12 Aİ. \u0958! dogs' Ab<|%% ..!\r\n"


def reference_pieces(rows, tokenizer_file, max_length):
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], tokenizer_file)
    )
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        for piece, start in enumerate(range(0, len(ids), max_length)):
            yield doc_id, piece, start, len(ids[start : start + max_length]), ids[
                start : start + max_length
            ].tobytes()


def sequence_fills(packed):
    token_counts = []
    for _, rows in groupby(
        values(packed, "sequence_id", "offset", "length"), key=lambda row: row[0]
    ):
        _, offsets, lengths = zip(*rows)
        *expected_offsets, token_count = accumulate(
            (length or 0 for length in lengths), initial=0
        )
        assert list(offsets) == expected_offsets
        token_counts.append(token_count)
    return token_counts


def generate_triplet_lengths(num_bins):
    """Generate triplets of lengths that exactly fill bins of 1000, an optimum that best-fit decreasing misses."""
    rng = np.random.default_rng(3)
    first = rng.integers(380, 490, num_bins)
    second = rng.integers(250, (1000 - first) // 2)
    return np.sort(np.concatenate([first, second, 1000 - first - second]))[::-1]


def test_every_piece_is_packed_once_into_nearly_full_sequences(spark, tmp_path):
    rows = [
        *((doc_id, generate_text(doc_id, 9 * doc_id)) for doc_id in range(150)),
        (-1, EDGE_CASE_TEXT),
        *edge_case_texts(),
    ]
    packed = jobs.packed_pieces(
        spark, write_data_folder(tmp_path, documents=documents(spark, rows))
    ).cache()
    expected = [
        (*piece, zlib.crc32(ids))
        for *piece, ids in reference_pieces(rows, jobs.TOKENIZER_FILE, 2048)
    ]
    assert Counter(
        values(packed, "doc_id", "piece", "start", "length", "ids_crc32")
    ) == Counter(expected)
    token_counts = sequence_fills(packed)
    assert max(token_counts) <= 2048
    assert len(token_counts) <= 1.02 * sum(token_counts) / 2048 + 1


def test_per_word_tokenization_matches_reference_across_unicode_scripts(spark):
    rng = random.Random(8)
    alphabet = [
        *"aAsté'.!<| \n" * 900,
        *map(chr, range(0x3100)),
        *map(chr, range(0xF900, 0x10000, 7)),
    ]
    rows = [(doc_id, "".join(rng.choices(alphabet, k=400))) for doc_id in range(1000)]
    assert values(jobs.tokenize_standard_pieces(documents(spark, rows))) == list(
        reference_pieces(rows, jobs.TOKENIZER_FILE, 2048)
    )


def test_whitespace_preserving_tokenizer_encodes_whole_texts(spark):
    rows = [(1, EDGE_CASE_TEXT), (2, None), (3, "a b c")]
    pieces = tokens.tokenize_into_pieces(
        documents(spark, rows), "byte_bpe_50k.json", 4, end_id=0
    )
    assert values(pieces) == list(reference_pieces(rows, "byte_bpe_50k.json", 4))


def test_crossover_keeps_packings_valid_and_evolution_reduces_bin_count():
    lengths = generate_triplet_lengths(60)
    island = Island(lengths, 1000, np.random.default_rng(0))
    initial_population = island.founders(4)
    evolved_population = island.evolve(initial_population, 4, 100)
    for bins in (
        *initial_population,
        *evolved_population,
        island.cross(*initial_population[:2]),
    ):
        assert (
            0
            < np.bincount(bins, lengths).min()
            <= np.bincount(bins, lengths).max()
            <= 1000
        )
    assert (
        island.cost(evolved_population[0])[0]
        < min(map(island.cost, initial_population))[0]
    )


def test_island_search_beats_best_fit_decreasing_and_is_deterministic(spark):
    lengths = generate_triplet_lengths(80)
    pieces = create_dataframe(
        spark,
        [(doc_id, 0, int(length)) for doc_id, length in enumerate(lengths)],
        PIECE_SCHEMA,
    )
    config = packing.SearchConfig(pool_size=120, islands=2, epochs=2, generations=30)
    packed = packing.pack(pieces, 1000, config).cache()
    (greedy_bins,) = Island(lengths, 1000, np.random.default_rng(0)).founders(1)
    assert len(sequence_fills(packed)) < len(set(greedy_bins))
    assert values(packing.pack(pieces.repartition(3), 1000, config)) == values(packed)


def test_sequences_concatenate_token_ids_and_packing_preserves_extra_columns(spark):
    rows = [(1, 0, 1, b"aaaa"), (None, 0, 2, b"bbbbcccc"), (3, 0, None, b"")]
    pieces = create_dataframe(
        spark, rows, "doc_id bigint, piece int, tokens bigint, ids binary"
    )
    packed = packing.pack(
        with_conflicting_columns(pieces).withColumn("length", pieces.tokens),
        3,
        packing.SearchConfig(epochs=1),
    ).cache()
    assert values(packed, "_row", "_place") == [("extra", "extra")] * 3
    assert values(packing.assemble_sequences(packed)) == [
        (0, b"bbbbccccaaaa", [None, 1, 3], [0, 2, 3])
    ]


def test_rejects_piece_exceeding_capacity(spark):
    with pytest.raises(ValueError, match="capacity"):
        packing.pack(create_dataframe(spark, [(1, 0, 11)], PIECE_SCHEMA), 10)
