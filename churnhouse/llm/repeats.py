"""Exact substring deduplication across documents, using a partitioned suffix array.

A *window* is a substring of the minimum repeat length. Its *anchor* (minimizer) is the smallest hash of its q-grams.
Identical windows have the same anchor, so partitioning the suffix array by anchor co-locates all windows that must be
compared. Adjacent windows usually share an anchor and are shuffled together as a single *run* of text.

1. Documents are hash-partitioned into *blocks*. Each block sends its anchor counts to the anchors' *buckets*.
2. Buckets reply with the anchors that occur more than once. Only windows with these anchors can be duplicates.
3. Blocks send the runs for those anchors to the buckets.
4. Buckets sort the suffixes of their runs and reply with the byte spans to remove.
5. Blocks remove those spans.

All data sent between one block and one bucket is batched into a *message* (`parcels` in the code), a single row of
arrays, because one row per anchor would be several times the size of the text.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from churnhouse.llm.arrays import (
    to_list_array,
    to_binary_array,
    concat_ranges,
    find_run_boundaries,
    slice_by_size,
    flatten_text_bytes,
)
from churnhouse.llm.frames import doc_id, spread, text_or_empty
from churnhouse.llm.suffixes import (
    pack_qgrams,
    find_repeated_windows,
    window_start_mask,
)
from churnhouse.scratch import materialize

_ADDRESS_SCHEMA = "receiver int, sender int"
_COUNTS_SCHEMA = f"{_ADDRESS_SCHEMA}, tag array<int>, runs array<int>"
_SHARED_TAGS_SCHEMA = f"{_ADDRESS_SCHEMA}, tag array<int>, is_hot array<boolean>"
_CUTS_SCHEMA = f"{_ADDRESS_SCHEMA}, start array<int>, size array<int>"
_RUNS_SCHEMA = f"{_CUTS_SCHEMA}, tag array<int>, owner array<bigint>, is_copy array<boolean>, text binary"
_RESULT_SCHEMA = "doc_id bigint, kept binary, removed array<struct<start bigint, end bigint>>, copies bigint"

_ROW_BYTES = 64
_HASH_BATCH_SIZE = 1 << 15
_SORT_BATCH_SIZE = 1 << 18
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_HASH_SHIFT = np.uint64(32)


def remove_repeats(
    docs: DataFrame,
    min_length: int = 50,
    *,
    block_bytes: int = 8 << 20,
    hot_runs: int = 20_000,
) -> DataFrame:
    """Remove every byte covered by a substring of `min_length` bytes that also occurs in a document with a smaller id.

    The result is exact: hashes are only used for partitioning. Matches are evaluated against the original input, never
    span documents, and may overlap. A removed span can split a multi-byte character, so the output is binary.

    Null text is treated as empty, and text shorter than `min_length` is unchanged. Null ids sort last. Rows with the
    same id are all returned and are not deduplicated against each other; a heavily duplicated row is processed only
    once. Empty input produces empty output, and other columns are ignored.

    Args:
        docs: DataFrame with `doc_id` and `text`.
        min_length: Minimum length of a duplicate substring to remove, in UTF-8 bytes.
        block_bytes: Approximate amount of text a task holds in memory at once. Does not affect the result.
        hot_runs: Skew threshold. If an anchor has more runs than this, its windows are partitioned individually by
            their own hashes, so that a common phrase cannot overload a bucket. Does not affect the result.

    Returns:
        One row per input row, with `doc_id`, the `kept` bytes, and the maximal `removed` spans, each with a
        `start` and an exclusive `end`.
    """
    if min_length < 2:
        raise ValueError("A repeat must be at least two bytes long.")
    texts = docs.select(doc_id(), text_or_empty().cast("binary").alias("text"))
    total_bytes, max_duplicate_bytes = _compute_size_stats(texts)
    num_partitions = max(
        math.ceil(total_bytes / block_bytes),
        docs.sparkSession.sparkContext.defaultParallelism,
    )
    steps = _Steps(min_length, num_partitions, hot_runs)
    if max_duplicate_bytes <= block_bytes:
        return _run_dedupe_steps(
            texts.withColumn("copies", lit(1).cast("bigint")), steps
        ).drop("copies")
    # Collapse identical rows first, since they hash to the same block and would exceed its size limit.
    distinct_texts = materialize(
        texts.groupBy("doc_id", "text").agg(count("*").alias("copies"))
    )
    return _explode_copies(
        _run_dedupe_steps(distinct_texts, steps), block_bytes, num_partitions
    )


def _compute_size_stats(texts: DataFrame) -> tuple[int, int]:
    """Return the total size in bytes and the maximum number of bytes added by duplicates of any single row."""
    row_size = F.length("text") + _ROW_BYTES
    group_sizes = texts.groupBy(xxhash64("doc_id", "text")).agg(
        F.sum(row_size).alias("total"), F.max(row_size).alias("once")
    )
    return tuple(
        group_sizes.selectExpr(
            "zeroifnull(sum(total))", "zeroifnull(max(total - once))"
        ).first()
    )


def _explode_copies(
    results: DataFrame, block_bytes: int, num_partitions: int
) -> DataFrame:
    """Replicate each result row `copies` times, distributing the work across tasks in block-sized chunks."""
    rows_per_chunk = ceil(block_bytes / (F.length("kept") + _ROW_BYTES))
    chunks = results.withColumn(
        "first", explode(sequence(lit(1).cast("bigint"), "copies", rows_per_chunk))
    )
    copy_numbers = sequence("first", least(col("first") + rows_per_chunk - 1, "copies"))
    repartitioned = spread(chunks, "doc_id", "kept", "first", at_least=num_partitions)
    return repartitioned.withColumn("copy", explode(copy_numbers)).drop(
        "copies", "first", "copy"
    )


def _run_dedupe_steps(texts: DataFrame, steps: "_Steps") -> DataFrame:
    """Run the five deduplication steps on rows of `doc_id`, `text` and `copies`, using as many blocks as buckets."""
    num_partitions = steps.buckets
    block_id = pmod(xxhash64("doc_id", "text"), lit(num_partitions)).cast("int")
    # Shuffle the texts once; steps 1, 3 and 5 all reuse the shuffle output.
    texts = spread(
        texts.withColumn("block", block_id), "block", at_least=num_partitions
    )

    def group_by_block() -> GroupedData:
        return texts.toDF(*texts.columns).groupBy("block")

    def group_by_receiver(parcels: DataFrame) -> GroupedData:
        return spread(parcels, "receiver", at_least=num_partitions).groupBy("receiver")

    counts = group_by_block().applyInArrow(
        lambda rows: steps.count_anchors(rows), _COUNTS_SCHEMA
    )
    shared = group_by_receiver(counts).applyInArrow(
        lambda parcels: steps.find_shared(parcels), _SHARED_TAGS_SCHEMA
    )
    runs = (
        group_by_block()
        .cogroup(group_by_receiver(shared))
        .applyInArrow(
            lambda rows, parcels: steps.send_runs(rows, parcels), _RUNS_SCHEMA
        )
    )
    duplicate_spans = group_by_receiver(runs).applyInArrow(
        lambda parcels: steps.find_cuts(parcels), _CUTS_SCHEMA
    )
    return (
        group_by_block()
        .cogroup(group_by_receiver(duplicate_spans))
        .applyInArrow(_remove_spans, _RESULT_SCHEMA)
    )


class _TextBlock:
    """A block's texts, concatenated in an order that is deterministic across steps and task retries."""

    def __init__(self, rows: pa.Table) -> None:
        rows = rows.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        self.number = rows["block"][0].as_py()
        self.doc_ids = rows["doc_id"]
        self.copies = rows["copies"]
        self.data, self.offsets = flatten_text_bytes(rows["text"])

    def rows_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the row containing each byte position."""
        return np.searchsorted(self.offsets, positions, "right") - 1

    def owners(self, positions: np.ndarray) -> np.ndarray:
        """Return the id of the document containing each byte position."""
        return pc.fill_null(self.doc_ids, np.iinfo(np.int64).max).to_numpy()[
            self.rows_at(positions)
        ]

    def excerpts(self, starts: np.ndarray, sizes: np.ndarray) -> pa.Array:
        """Return the bytes of the given spans."""
        text = self.data.tobytes()
        return pa.array(
            map(
                text.__getitem__, map(slice, starts.tolist(), (starts + sizes).tolist())
            ),
            pa.binary(),
        )


@dataclass(frozen=True)
class _Steps:
    """Per-block and per-bucket steps. A *key* packs a bucket id (high bits) and a bucket-local *tag* (low 32 bits)."""

    length: int
    buckets: int
    hot_runs: int

    def count_anchors(self, rows: pa.Table) -> pa.Table:
        """Step 1: count runs per anchor. Each block emits one count per anchor, however frequent it is."""
        block = _TextBlock(rows)
        keys, run_counts = np.unique(self._runs(block)[2], return_counts=True)
        counts = pa.table(
            {"tag": keys.astype(np.int32), "runs": run_counts.astype(np.int32)}
        )
        return _pack_messages(block.number, keys >> 32, counts)

    def find_shared(self, parcels: pa.Table) -> pa.Table:
        """Step 2: find the anchors that occur in more than one run, and flag the hot ones."""
        counts = _unpack_messages(parcels)
        _, anchor_indices = np.unique(counts["tag"].to_numpy(), return_inverse=True)
        run_counts = np.bincount(anchor_indices, counts["runs"].to_numpy())[
            anchor_indices
        ]
        shared = counts.append_column(
            "is_hot", pa.array(run_counts > self.hot_runs)
        ).filter(run_counts > 1)
        return _build_replies(parcels, shared.drop_columns("runs"))

    def send_runs(self, rows: pa.Table, parcels: pa.Table) -> pa.Table:
        """Step 3: emit runs with shared anchors. Known duplicates of an earlier document in the block omit their text."""
        block = _TextBlock(rows)
        shared = _unpack_messages(parcels)
        shared_keys = shared["sender"].to_numpy().astype(np.int64) << 32 | shared[
            "tag"
        ].to_numpy().view(np.uint32)
        starts, sizes, keys = self._runs(block)
        shared_indices = pc.fill_null(
            pc.index_in(keys, pa.array(shared_keys)), -1
        ).to_numpy()
        starts, sizes, keys, shared_indices = (
            values[shared_indices >= 0]
            for values in (starts, sizes, keys, shared_indices)
        )
        runs = _build_runs_table(block, starts, keys, block.excerpts(starts, sizes))

        is_duplicate = _flag_duplicate_runs(runs)
        is_hot = shared["is_hot"].to_numpy()[shared_indices] & ~is_duplicate
        if is_hot.any():
            window_runs, window_keys = self._single_windows(
                block, concat_ranges(starts[is_hot], sizes[is_hot] - self.length + 1)
            )
            runs, keys = pa.concat_tables(
                [runs.filter(~is_hot), window_runs]
            ), np.append(keys[~is_hot], window_keys)
            is_duplicate = np.append(
                is_duplicate[~is_hot], _flag_duplicate_runs(window_runs)
            )

        payload = runs.drop_columns("text").append_column(
            "text", pc.if_else(is_duplicate, None, runs["text"])
        )
        buckets = np.where(is_duplicate, block.number, keys >> 32)
        return _compress_messages(
            _pack_messages(
                block.number,
                buckets,
                payload.append_column("is_copy", pa.array(is_duplicate)),
            )
        )

    def find_cuts(self, parcels: pa.Table) -> pa.Table:
        """Step 4: find duplicate spans. Identical runs are sorted once, and different tags can be sorted separately."""
        runs = _decompress_runs(parcels)
        is_duplicate = _flag_duplicate_runs(runs) | runs["is_copy"].to_numpy()
        duplicate_spans = [
            runs.select(["sender", "start", "size"]).filter(is_duplicate)
        ]
        runs = runs.filter(~is_duplicate).sort_by("tag")
        boundaries = find_run_boundaries(runs["tag"].to_numpy())
        for tag_batch in slice_by_size(
            np.add.reduceat(runs["size"].to_numpy(), boundaries[:-1]), _SORT_BATCH_SIZE
        ):
            duplicate_spans.append(
                self._repeated_spans(
                    runs[boundaries[tag_batch.start] : boundaries[tag_batch.stop]]
                )
            )
        return _build_replies(parcels, pa.concat_tables(duplicate_spans))

    def _repeated_spans(self, runs: pa.Table) -> pa.Table:
        data, offsets = flatten_text_bytes(runs["text"])
        positions = find_repeated_windows(
            data, offsets, runs["owner"].to_numpy(), self.length
        )
        run_indices, starts, ends = _merge_spans(
            np.searchsorted(offsets, positions, "right") - 1,
            positions,
            positions + self.length,
        )
        starts_in_block = (
            runs["start"].to_numpy()[run_indices] + starts - offsets[run_indices]
        )
        spans = {
            "start": starts_in_block.astype(np.int32),
            "size": (ends - starts).astype(np.int32),
        }
        return pa.table({"sender": runs["sender"].take(run_indices), **spans})

    def _runs(self, block: _TextBlock) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start, size and anchor key of each run. Every window in the block belongs to exactly one run."""
        is_window_start = window_start_mask(block.offsets, self.length)
        run_batches = [np.zeros((3, 0), np.int64)]
        for batch_start in range(
            0, len(block.data) - self.length + 1, _HASH_BATCH_SIZE
        ):
            anchors = _compute_anchors(
                block.data[
                    batch_start : batch_start + _HASH_BATCH_SIZE + self.length - 1
                ],
                self.length,
            )
            anchors *= is_window_start[batch_start : batch_start + len(anchors)]
            boundaries = find_run_boundaries(anchors)
            anchors = anchors[boundaries[:-1]]
            runs = np.stack(
                [
                    batch_start + boundaries[:-1],
                    np.diff(boundaries) + self.length - 1,
                    self._keys(anchors),
                ]
            )
            run_batches.append(runs[:, anchors > 0])
        return tuple(np.concatenate(run_batches, axis=1))

    def _single_windows(
        self, block: _TextBlock, starts: np.ndarray
    ) -> tuple[pa.Table, np.ndarray]:
        """Return one run per window, along with keys hashed from each window's full contents."""
        windows = sliding_window_view(block.data, self.length)[starts]
        hashes = np.zeros(len(starts), np.uint64)
        for column in windows.T:
            _mix_hashes(hashes, column)
        keys = self._keys(hashes)
        texts = to_binary_array(
            np.arange(len(starts) + 1) * self.length, windows.ravel()
        )
        return _build_runs_table(block, starts, keys, texts), keys

    def _keys(self, hashes: np.ndarray) -> np.ndarray:
        buckets = (hashes * _HASH_MULTIPLIER >> _HASH_SHIFT) % np.uint64(self.buckets)
        return (buckets << _HASH_SHIFT | hashes.astype(np.uint32)).view(np.int64)


def _build_runs_table(
    block: _TextBlock, starts: np.ndarray, keys: np.ndarray, texts: pa.Array
) -> pa.Table:
    metadata = {
        "start": starts.astype(np.int32),
        "size": pc.binary_length(texts),
        "tag": keys.astype(np.int32),
    }
    return pa.table({**metadata, "owner": block.owners(starts), "text": texts})


def _remove_spans(rows: pa.Table, parcels: pa.Table) -> pa.Table:
    """Step 5: remove the duplicate spans from a block's texts."""
    block = _TextBlock(rows)
    duplicate_spans = _unpack_messages(parcels).sort_by("start")
    starts = duplicate_spans["start"].to_numpy().astype(np.int64)
    row_indices, starts, ends = _merge_spans(
        block.rows_at(starts), starts, starts + duplicate_spans["size"].to_numpy()
    )
    span_offsets = np.searchsorted(row_indices, np.arange(len(block.offsets)))
    spans = pa.StructArray.from_arrays(
        [starts - block.offsets[row_indices], ends - block.offsets[row_indices]],
        ["start", "end"],
    )

    segment_sizes = np.diff(
        np.column_stack([starts, ends]).ravel(), prepend=0, append=len(block.data)
    )
    retained_bytes = block.data[
        np.repeat(np.arange(len(segment_sizes)) % 2 == 0, segment_sizes)
    ]
    offsets = (
        block.offsets - np.concatenate([[0], np.cumsum(ends - starts)])[span_offsets]
    )
    results = {
        "kept": to_binary_array(offsets, retained_bytes),
        "removed": to_list_array(span_offsets, spans),
    }
    return pa.table({"doc_id": block.doc_ids, **results, "copies": block.copies})


def _compute_anchors(data: np.ndarray, window_size: int) -> np.ndarray:
    """Return the anchor (minimum q-gram hash) of each window. Anchors are never zero."""
    # Shorter q-grams produce longer runs, but also more chance matches.
    qgram_size = max(2 * window_size // 5, 1)
    qgrams, qgram_offsets = pack_qgrams(data, qgram_size)
    min_hashes = np.zeros(len(data) - qgram_size + 1, np.uint64)
    for offset in qgram_offsets:
        _mix_hashes(min_hashes, qgrams[offset : offset + len(min_hashes)])
    covered_bytes = qgram_size
    while covered_bytes < window_size:
        step = min(covered_bytes - qgram_size + 1, window_size - covered_bytes)
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        covered_bytes = covered_bytes + step
    return min_hashes | np.uint64(1)


def _mix_hashes(hashes: np.ndarray, values: np.ndarray) -> None:
    hashes ^= values
    hashes *= _HASH_MULTIPLIER
    hashes ^= hashes >> _HASH_SHIFT


def _flag_duplicate_runs(runs: pa.Table) -> np.ndarray:
    """Return a mask of the runs that are identical to a run in a document with a smaller id."""
    text_codes = (
        runs["text"]
        .combine_chunks()
        .dictionary_encode(null_encoding="encode")
        .indices.to_numpy()
    )
    doc_ids = runs["owner"].to_numpy()
    min_doc_ids = np.full(len(runs), np.iinfo(np.int64).max)
    np.minimum.at(min_doc_ids, text_codes, doc_ids)
    return doc_ids > min_doc_ids[text_codes]


def _merge_spans(
    text_indices: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge adjacent or overlapping spans within the same text. Spans must be sorted by start."""
    max_ends = np.maximum.accumulate(ends)
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = (starts[1:] > max_ends[:-1]) | (
        text_indices[1:] != text_indices[:-1]
    )
    return (
        text_indices[is_boundary[:-1]],
        starts[is_boundary[:-1]],
        max_ends[is_boundary[1:]],
    )


def _pack_messages(sender: int, receivers: np.ndarray, items: pa.Table) -> pa.Table:
    """Batch items into one message (a row of arrays) per receiver."""
    order = np.argsort(receivers, kind="stable")
    receivers, items = receivers[order].astype(np.int32), items.take(order)
    boundaries = find_run_boundaries(receivers)
    list_columns = {
        name: to_list_array(boundaries, items[name].combine_chunks())
        for name in items.column_names
    }
    senders = np.full(len(boundaries) - 1, sender, np.int32)
    return pa.table(
        {"receiver": receivers[boundaries[:-1]], "sender": senders, **list_columns}
    )


def _unpack_messages(parcels: pa.Table) -> pa.Table:
    """Flatten messages into one row per item, each with its `sender`."""
    list_columns = parcels.drop_columns(["receiver", "sender"])
    senders = np.repeat(
        parcels["sender"].to_numpy(), pc.list_value_length(list_columns[0]).to_numpy()
    )
    return pa.table(
        {
            "sender": senders,
            **{
                name: pc.list_flatten(list_columns[name])
                for name in list_columns.column_names
            },
        }
    )


def _compress_messages(parcels: pa.Table) -> pa.Table:
    """Compress each message's texts into one Zstandard frame, half the size that the shuffle codec alone achieves."""
    compressor = zstandard.ZstdCompressor(level=1)
    frames = [
        compressor.compress(flatten_text_bytes(texts.values)[0])
        for texts in parcels["text"]
    ]
    return parcels.drop_columns("text").append_column(
        "text", pa.array(frames, pa.binary())
    )


def _decompress_runs(parcels: pa.Table) -> pa.Table:
    """Unpack the output of `_compress_messages` into runs with their decompressed text."""
    runs = _unpack_messages(parcels.drop_columns("text"))
    decompressor = zstandard.ZstdDecompressor()
    data = b"".join(decompressor.decompress(frame.as_py()) for frame in parcels["text"])
    offsets = np.append(
        0, np.cumsum(runs["size"].to_numpy() * ~runs["is_copy"].to_numpy())
    )
    return runs.append_column("text", to_binary_array(offsets, data))


def _build_replies(parcels: pa.Table, items: pa.Table) -> pa.Table:
    """Pack items into reply messages from the receiver of `parcels` to each item's original sender."""
    return _pack_messages(
        parcels["receiver"][0].as_py(),
        items["sender"].to_numpy(),
        items.drop_columns("sender"),
    )
