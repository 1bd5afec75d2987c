"""Suffix sorting by bucket-pointer refinement (Schürmann and Stoye, 2007), run in memory within a single task."""

import numpy as np

from churnhouse.llm.arrays import concat_ranges, find_run_boundaries, slice_by_size

_QGRAM_BYTES = 8
_SUFFIX_BATCH_SIZE = 1 << 16


def pack_qgrams(data: np.ndarray, length: int) -> tuple[np.ndarray, list[int]]:
    """Pack up to eight bytes from each position into an order-preserving integer, zero-padding past the end.

    Returns the packed q-grams and the relative offsets of the q-grams needed to cover a substring of `length` bytes.
    """
    qgram_size = min(length, _QGRAM_BYTES)
    padded = np.concatenate([data, np.zeros(_QGRAM_BYTES, np.uint8)])
    qgrams = np.ndarray(len(data), ">u8", padded, strides=(1,)).astype(np.uint64)
    qgrams >>= np.uint64(8 * (_QGRAM_BYTES - qgram_size))
    return qgrams, [*range(0, length - qgram_size, qgram_size), length - qgram_size]


def window_start_mask(offsets: np.ndarray, window_size: int) -> np.ndarray:
    """Return a mask of the byte positions where a full window fits within its text. `offsets` delimits the texts."""
    tail_sizes = np.minimum(np.diff(offsets), window_size - 1)
    is_window_start = np.ones(offsets[-1], bool)
    is_window_start[concat_ranges(offsets[1:] - tail_sizes, tail_sizes)] = False
    return is_window_start


def sort_suffixes(data: np.ndarray, depth: int) -> np.ndarray:
    """Return the start positions of all suffixes of `data`, sorted by at least their first `depth` bytes.

    Suffixes are initially bucketed by their first q-gram, and each holds a pointer to its bucket's first rank. A bucket
    whose suffixes share a prefix of `offset` bytes is sorted by the pointers `offset` bytes ahead. Pointers are updated
    immediately, so later steps always use the most refined buckets. Buckets are refined in batches.
    """
    size = len(data)
    qgrams, _ = pack_qgrams(data, _QGRAM_BYTES)
    suffixes = np.argsort(qgrams)
    # Negative sentinel pointers past the end make a suffix sort before any longer suffix that it is a prefix of.
    pointers = np.concatenate([np.empty(size, np.int64), -1 - np.arange(depth)])

    def split_buckets(ranks: np.ndarray, keys: np.ndarray) -> np.ndarray:
        """Create one bucket per run of equal sorted keys, and return the ranks that are still tied."""
        boundaries = find_run_boundaries(keys)
        sizes = np.diff(boundaries)
        pointers[suffixes[ranks]] = np.repeat(ranks[boundaries[:-1]], sizes)
        return ranks[np.repeat(sizes > 1, sizes)]

    tied_ranks = split_buckets(np.arange(size), qgrams[suffixes])
    bucket_boundaries = find_run_boundaries(pointers[suffixes[tied_ranks]])
    for batch in slice_by_size(np.diff(bucket_boundaries), _SUFFIX_BATCH_SIZE):
        ranks, offset = (
            tied_ranks[bucket_boundaries[batch.start] : bucket_boundaries[batch.stop]],
            _QGRAM_BYTES,
        )
        while len(ranks) and offset < depth:
            tied_suffixes = suffixes[ranks]
            keys = (
                pointers[tied_suffixes] * (size + depth)
                + pointers[tied_suffixes + offset]
            )
            order = np.argsort(keys)
            suffixes[ranks] = tied_suffixes[order]
            ranks, offset = split_buckets(ranks, keys[order]), offset + _QGRAM_BYTES
    return suffixes


def find_repeated_windows(
    data: np.ndarray, offsets: np.ndarray, doc_ids: np.ndarray, window_size: int
) -> np.ndarray:
    """Return the sorted start positions of `window_size`-byte windows that also occur in a document with a smaller id.

    Identical windows are adjacent in the suffix array, so only adjacent entries are compared, byte for byte.
    """
    suffixes = sort_suffixes(data, window_size)
    suffixes = suffixes[window_start_mask(offsets, window_size)[suffixes]]
    qgrams, qgram_offsets = pack_qgrams(data, window_size)
    matching_ranks = np.arange(1, len(suffixes))
    for offset in reversed(qgram_offsets):
        is_equal = (
            qgrams[suffixes[matching_ranks] + offset]
            == qgrams[suffixes[matching_ranks - 1] + offset]
        )
        matching_ranks = matching_ranks[is_equal]

    is_group_start = np.ones(len(suffixes) + 1, bool)
    is_group_start[matching_ranks] = False
    repeated_ranks = np.flatnonzero(~(is_group_start[:-1] & is_group_start[1:]))
    positions = suffixes[repeated_ranks]
    is_group_start = is_group_start[repeated_ranks]
    window_doc_ids = doc_ids[np.searchsorted(offsets, positions, "right") - 1]
    min_doc_ids = np.minimum.reduceat(window_doc_ids, np.flatnonzero(is_group_start))
    return np.sort(
        positions[window_doc_ids > min_doc_ids[np.cumsum(is_group_start) - 1]]
    )
