"""Mix sources to target weights using weighted fair queueing."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    get,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    regexp_count,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from churnhouse.llm.frames import (
    doc_id,
    with_running_total,
    unique_column_name,
    spread,
    text_or_empty,
)
from churnhouse.operators.joins import lookup_join
from churnhouse.operators.numbering import number_rows
from churnhouse.scratch import materialize

# Adds a `weight` column to a DataFrame with one row per `source` and its `source_size`.
WeightFunction = Callable[[DataFrame], DataFrame]

_WORD = r"[^\x20\x09-\x0D]+"


def named_weights(weights: Mapping[str | None, float]) -> WeightFunction:
    """Return a function that assigns weights by source name. Unlisted sources get weight 0."""

    def add_weights(sources: DataFrame) -> DataFrame:
        cases = (
            when(col("source").eqNullSafe(name), float(weight))
            for name, weight in weights.items()
        )
        return sources.withColumn("weight", coalesce(*cases, lit(0.0)))

    return add_weights


def cyclic_weights(weights: Sequence[float]) -> WeightFunction:
    """Return a function that assigns `weights` round-robin to sources sorted by code point, nulls last."""

    def add_weights(sources: DataFrame) -> DataFrame:
        numbered, _ = number_rows(sources, [asc_nulls_last("source")], "turn", start=0)
        index = (col("turn") % len(weights)).cast("int")
        return numbered.withColumn(
            "weight", get(lit([float(weight) for weight in weights]), index)
        ).drop("turn")

    return add_weights


def plan_mix(
    docs: DataFrame,
    weight_fn: WeightFunction,
    *,
    volume: float = 1.0,
    max_epochs: int = 1,
    seed: int = 0,
) -> DataFrame:
    """Compute how many times, and at which offsets, each document occurs in the mix.

    Each source is a queue of its documents, reshuffled every epoch. An entry's virtual finish time is its queue's
    cumulative word count, including the entry, divided by the source's target. All entries are range-sorted by that
    time and truncated at the budget, so every prefix of the mix also has the target proportions. No step collects a
    whole source into one task.

    A null source is treated as a separate source, a null text has zero words, and a null id is treated like any other
    id. Duplicate rows are separate documents, empty input produces empty output, and other columns are ignored.
    Documents are never split, so a source can miss its target by about one document. Ties in finish time are broken by
    source, so the mix is deterministic for the same rows and seed.

    Args:
        docs: `doc_id`, `source` and `text`.
        weight_fn: Assigns a weight to each source; see `named_weights` and `cyclic_weights`.
        volume: The budget, as a multiple of the total word count of `docs`.
        max_epochs: Maximum occurrences per document. A source's resulting shortfall is redistributed to the others.
        seed: Random seed for the document order.

    Returns:
        One row per row of `docs`: `doc_id`, `source`, `digest` (a hash of the three input columns), `size` in words,
        `source_size`, its source's `target` in words, `offsets` (the word offset of each occurrence in the mix)
        and `taken` (the total words it contributes).
    """
    if volume < 0 or max_epochs < 1:
        raise ValueError(
            "The volume must not be negative, and there must be at least one epoch."
        )
    word_count = regexp_count(text_or_empty(), lit(_WORD)).cast("bigint").alias("size")
    # The row number only distinguishes duplicate rows, which are interchangeable.
    row_no = monotonically_increasing_id().alias("row_no")
    doc_sizes = materialize(
        docs.select(doc_id(), _source_column(), _row_digest(), word_count, row_no)
    )
    sources, budget = _compute_source_targets(doc_sizes, weight_fn, volume, max_epochs)

    entries = doc_sizes.withColumn("epoch", explode(sequence(lit(1), lit(max_epochs))))
    entries = entries.withColumn("lot", xxhash64("digest", "epoch", lit(seed)))
    queue_order = ["source", "epoch", "lot", "doc_id", "row_no"]
    queued = with_running_total(entries, queue_order, "size", "queued")
    queued = lookup_join(
        queued,
        sources,
        ["source"],
        spread_by=["row_no"],
        nulls_match=True,
        probe=doc_sizes,
    )
    with_finish_time = queued.withColumn(
        "finish", expr("try_divide(queued - queue_start, target)")
    )
    scheduled = with_running_total(
        with_finish_time, [asc_nulls_last("finish"), *queue_order], "size", "served"
    )

    # Keep the entry that crosses the budget if at least half of it fits.
    is_selected = (col("target") > 0) & (expr("served - size / 2") <= budget)
    return (
        scheduled.groupBy(
            "row_no", "doc_id", "source", "digest", "size", "source_size", "target"
        )
        .agg(
            sort_array(collect_list(when(is_selected, expr("served - size")))).alias(
                "offsets"
            )
        )
        .withColumn("taken", col("size") * size("offsets"))
        .drop("row_no")
    )


def apply_mix(
    docs: DataFrame, plan: DataFrame, *, repeats_per_task: int = 10_000
) -> DataFrame:
    """Return each document once per occurrence in the `plan_mix` result, with its position as `mix_offset`.

    Rows with the same id, source and text are deduplicated, and the remaining row supplies all their occurrences. Join
    keys with more than `repeats_per_task` duplicates are salted across tasks to limit skew, without changing the result.
    """
    key_col, offsets_col, salt_col = (
        unique_column_name(docs, stem) for stem in ("identity", "offsets", "part")
    )
    occurrences = plan.filter(size("offsets") > 0).select(
        struct("doc_id", "digest").alias(key_col), col("offsets").alias(offsets_col)
    )
    deduplicated = docs.withColumn(
        key_col, struct(doc_id(), _row_digest())
    ).dropDuplicates([key_col])

    salt_counts = occurrences.groupBy(key_col).agg(
        ceil(count("*") / repeats_per_task).alias(salt_col)
    )
    skewed_keys = materialize(salt_counts.filter(col(salt_col) > 1))
    join_keys = [key_col]
    if not skewed_keys.isEmpty():
        num_salts = coalesce(salt_col, lit(1))
        join_keys = [key_col, salt_col]
        numbered = materialize(
            occurrences.withColumn("row_no", monotonically_increasing_id())
        )
        occurrences = lookup_join(
            numbered, skewed_keys, [key_col], spread_by=["row_no"]
        )
        occurrences = occurrences.withColumn(
            salt_col, pmod(xxhash64("row_no"), num_salts)
        ).drop("row_no")
        replicated = deduplicated.join(skewed_keys, key_col, "left").withColumn(
            salt_col, explode(sequence(lit(0), num_salts - 1))
        )
        deduplicated = spread(replicated, *join_keys)
    return (
        deduplicated.join(occurrences, join_keys)
        .withColumn("mix_offset", explode(offsets_col))
        .drop(*join_keys, offsets_col)
    )


def _source_column() -> Column:
    return col("source").cast("string").alias("source")


def _row_digest() -> Column:
    return xxhash64(doc_id(), _source_column(), text_or_empty()).alias("digest")


def _compute_source_targets(
    doc_sizes: DataFrame, weight_fn: WeightFunction, volume: float, max_epochs: int
) -> tuple[DataFrame, float]:
    """Return each source's size, target and queue start offset, along with the total budget, all in words."""
    sources = weight_fn(
        doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    )
    sources = materialize(
        with_running_total(sources, ["source"], "source_size", "reached")
    )
    budget = volume * (sources.agg(F.max("reached")).first()[0] or 0)
    capacity = col("source_size") * max_epochs
    weight = greatest("weight", lit(0.0))

    # Water-filling: raise the level (words per unit of weight) until no additional source hits its capacity.
    level = 0.0
    while True:
        is_capped = capacity < weight * level
        capped_words, uncapped_weight = sources.agg(
            F.sum(when(is_capped, capacity)), F.sum(when(~is_capped, weight))
        ).first()
        next_level = (
            (budget - (capped_words or 0)) / uncapped_weight
            if uncapped_weight
            else level
        )
        if next_level <= level:
            break
        level = next_level

    target = least(capacity.cast("double"), weight * level).alias("target")
    queue_start = (col("reached") * max_epochs - capacity).alias("queue_start")
    return sources.select("source", "source_size", target, queue_start), budget
