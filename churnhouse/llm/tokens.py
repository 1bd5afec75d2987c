"""Tokenize documents and split the token ids into pieces that fit a training sequence."""

import os
import string
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from churnhouse.llm.arrays import (
    to_list_array,
    to_binary_array,
    concat_ranges,
    flatten_text_bytes,
    slice_texts_by_bytes,
)
from churnhouse.llm.frames import doc_id, text_or_empty

_PIECE_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
_TOKEN_ID_DTYPE = np.dtype("<u4")
_TEXT_BATCH_BYTES = 1 << 20
_MAX_CACHED_PARTS = 1_200_000
_WORDS_PER_TEXT = 64
_WORDS_PER_CALL = 2048


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_file: str,
    max_length: int,
    *,
    end_id: int,
    by_word: bool = False,
    folder: str | None = None,
) -> DataFrame:
    """Tokenize each text without truncation, append `end_id`, and split into pieces of at most `max_length` tokens.

    A null or empty text produces only `end_id`. Every row is treated as a document, including duplicates and rows with
    a null id. Empty input gives empty output, and other columns are ignored.

    Args:
        docs: A DataFrame with `doc_id` and `text` columns.
        tokenizer_file: Path to a `tokenizers` library file. It is read on the driver and broadcast to the executors.
        max_length: The maximum number of tokens per piece.
        end_id: The end-of-document token id.
        by_word: Tokenize each distinct word about once per core, which is several times faster. Requires a tokenizer
            that ignores case and whitespace, encodes each run of letters independently, and marks the end of each run.
        folder: The base directory for a relative `tokenizer_file`. Defaults to `$TOKENIZER_DIR`.

    Returns:
        `doc_id`, `piece` (zero-based), `start` (token offset within the document), `length`, and `ids` packed as
        little-endian unsigned 32-bit integers.
    """
    if max_length < 1:
        raise ValueError("A piece must hold at least one token.")
    tokenizer_json = Path(
        folder or os.environ.get("TOKENIZER_DIR", ""), tokenizer_file
    ).read_text(encoding="utf-8")
    # Workers reuse broadcast values across tasks, so storing the encoder here also preserves its word cache.
    worker_state = docs.sparkSession.sparkContext.broadcast(
        {"definition": tokenizer_json}
    )

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Disable tokenizer threading by default because each task has only one core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        if "encoder" not in worker_state.value:
            worker_state.value["encoder"] = _Encoder(
                Tokenizer.from_str(worker_state.value["definition"])
            )
        encoder = worker_state.value["encoder"]
        for batch in batches:
            slices = slice_texts_by_bytes(batch["text"], _TEXT_BATCH_BYTES)
            text_batches = [batch["text"][row_slice] for row_slice in slices]
            encoded = (
                encoder.by_word(text_batches)
                if by_word
                else (encoder.whole(texts.to_pylist()) for texts in text_batches)
            )
            for row_slice, (ids, counts) in zip(slices, encoded, strict=True):
                yield _build_piece_batch(
                    batch["doc_id"][row_slice],
                    np.insert(ids, np.cumsum(counts), end_id),
                    counts + 1,
                    max_length,
                )

    return docs.select(doc_id(), text_or_empty()).mapInArrow(
        tokenize_batches, _PIECE_SCHEMA
    )


class _Encoder:
    """Encodes texts into a flat array of token ids and a token count per text."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._tokenizer = tokenizer
        self._known_parts = pa.array([], pa.large_string())
        self._known_ids = pa.array([], pa.list_(pa.uint32()))
        self._ends_word = np.zeros(tokenizer.get_vocab_size(), bool)
        if suffix := getattr(tokenizer.model, "end_of_word_suffix", None):
            for token, token_id in tokenizer.get_vocab().items():
                self._ends_word[token_id] = token.endswith(suffix)

    def whole(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Encode full texts in a single batched tokenizer call."""
        ids = [
            np.array(encoding.ids, _TOKEN_ID_DTYPE)
            for encoding in self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]
        return np.concatenate(ids), np.array([len(token_ids) for token_ids in ids])

    def by_word(
        self, text_batches: list[pa.Array]
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Encode each distinct whitespace-delimited word once, then yield the token ids and counts for each batch."""
        words = pc.ascii_split_whitespace(pa.chunked_array(text_batches))
        offsets_by_batch = [chunk.offsets.to_numpy() for chunk in words.chunks]
        words = pc.list_flatten(words).dictionary_encode()
        word_token_ids = self._spelt(words.chunks[-1].dictionary)
        for chunk, text_offsets in zip(words.chunks, offsets_by_batch, strict=True):
            ids = word_token_ids.take(chunk.indices)
            yield ids.flatten().to_numpy(), np.diff(
                ids.offsets.to_numpy()[text_offsets]
            ).astype(np.int64)

    def _spelt(self, words: pa.Array) -> pa.Array:
        """Return each word's token ids, reusing encodings across case and trailing punctuation variants."""
        stems = pc.ascii_rtrim(words, string.punctuation)
        # Some letters beyond Latin-1, such as İ, normalise to end in a combining mark that joins the punctuation.
        is_separable = pc.and_(
            pc.utf8_is_alpha(stems),
            pc.less(pc.utf8_slice_codeunits(stems, -1), "\u0100"),
        )
        stem_sizes = pc.binary_length(pc.if_else(is_separable, stems, words)).to_numpy()
        data, offsets = flatten_text_bytes(words)
        part_offsets = np.insert(
            offsets, np.arange(1, len(offsets)), offsets[:-1] + stem_sizes
        )
        parts = pa.Array.from_buffers(
            pa.large_string(),
            2 * len(words),
            [None, *map(pa.py_buffer, (part_offsets, data))],
        )
        dict_encoded = pc.if_else(
            pc.utf8_is_alpha(parts), pc.ascii_lower(parts), parts
        ).dictionary_encode()
        ids = self._recalled(dict_encoded.dictionary).take(dict_encoded.indices)
        return to_list_array(ids.offsets.to_numpy()[::2], ids.values)

    def _recalled(self, parts: pa.Array) -> pa.Array:
        """Return the token ids of distinct word parts, encoding only cache misses."""
        cache_size = len(self._known_parts)
        encoded = [self._known_ids]
        indices = (
            pc.fill_null(pc.index_in(parts, self._known_parts), -1).to_numpy().copy()
        )
        is_alpha = pc.utf8_is_alpha(parts).to_numpy(zero_copy_only=False)
        alpha_misses, other_misses = (
            np.flatnonzero((indices < 0) & mask) for mask in (is_alpha, ~is_alpha)
        )
        for encode, misses in (
            (self._letter_runs, alpha_misses),
            (self.whole, other_misses),
        ):
            for start in range(0, len(misses), _WORDS_PER_CALL):
                chunk = parts.take(misses[start : start + _WORDS_PER_CALL])
                ids, counts = encode(chunk.to_numpy(zero_copy_only=False).tolist())
                encoded.append(to_list_array(np.append(0, np.cumsum(counts)), ids))

        misses = np.append(alpha_misses, other_misses)
        all_ids = pa.concat_arrays(encoded)
        indices[misses] = cache_size + np.arange(len(misses))
        if cache_size < _MAX_CACHED_PARTS:
            self._known_parts, self._known_ids = (
                pa.concat_arrays([self._known_parts, parts.take(misses)]),
                all_ids,
            )
        return all_ids.take(indices)

    def _letter_runs(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Encode space-joined words and split at end-of-word tokens. Encode per word if the counts do not match."""
        starts = range(0, len(words), _WORDS_PER_TEXT)
        ids, _ = self.whole(
            [" ".join(words[start : start + _WORDS_PER_TEXT]) for start in starts]
        )
        word_ends = np.flatnonzero(self._ends_word[ids])
        return (
            (ids, np.diff(word_ends, prepend=-1))
            if len(word_ends) == len(words)
            else self.whole(words)
        )


def _build_piece_batch(
    doc_ids: pa.Array, token_ids: np.ndarray, token_counts: np.ndarray, max_length: int
) -> pa.RecordBatch:
    piece_counts = -(-token_counts // max_length)
    row_idx = np.repeat(np.arange(len(token_counts)), piece_counts)
    piece_idx = concat_ranges(np.zeros_like(piece_counts), piece_counts)
    starts = piece_idx * max_length
    lengths = np.minimum(token_counts[row_idx] - starts, max_length)
    position_columns = {
        "piece": piece_idx.astype(np.int32),
        "start": starts,
        "length": lengths,
    }
    packed_ids = to_binary_array(
        np.append(0, np.cumsum(lengths)) * _TOKEN_ID_DTYPE.itemsize, token_ids
    )
    return pa.record_batch(
        {"doc_id": doc_ids.take(row_idx), **position_columns, "ids": packed_ids}
    )
