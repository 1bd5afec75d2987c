"""Fuzzy string matching within edit distance 1, without pairwise comparison.

A deletion pattern is a string with the character at position `gap` removed. Two strings differ by one substitution
when they share a pattern, and by one insertion when the shorter equals a pattern of the longer. Matching is therefore
an equi-join on patterns, with one side pre-aggregated to a single row per pattern.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    expr,
    length,
    lit,
    sequence,
    sha2,
    struct,
    when,
    xxhash64,
)

from churnhouse.operators.dedupe import first_per_key
from churnhouse.operators.joins import get_shuffle_partitions
from churnhouse.operators.numbering import number_rows

_WHOLE = 0
# Strings and patterns at least this long are hashed, so shuffle volume is linear rather than quadratic in their length.
_DIGEST_LENGTH = 64


def nearest_within_one_edit(queries: DataFrame, reference: DataFrame) -> DataFrame:
    """Find the best reference entry within one character insertion, deletion or substitution of each query.

    Args:
        queries: Rows with a `text` column.
        reference: Rows with a `text`, which may repeat, and an orderable `entry`. The smallest `entry` breaks ties.

    Returns:
        For each query `text` with a match: the closest `entry` (the smallest if tied), its edit `distance`, and the
        total number of matching entries as `candidates`.
    """
    # Each character yields a pattern, so patterns carry the entry's rank or the query's digest instead of the string.
    reference, _ = number_rows(reference, ["entry", "text"], "rank")
    pattern_index = (
        _patterns(reference)
        .groupBy("gap", "rest")
        .agg(
            F.min("rank").alias("rank"),
            count("*").alias("entries"),
            count_if("starts_run").alias("longer"),
        )
    )
    # Each query explodes into dozens of rows, so repartition explicitly to keep small partitions from being coalesced.
    queries = (
        queries.select("text")
        .distinct()
        .repartition(get_shuffle_partitions(queries), xxhash64("text"))
    )
    query_key = struct(
        _hash_if_long(col("text")).alias("short"), length("text").alias("size")
    )
    queries = queries.withColumn("query", query_key)
    patterns = _patterns(queries)
    equal_or_replaced = patterns.selectExpr(
        "query", "gap", "rest", f"IF(gap = {_WHOLE}, 'equal', 'replaced') AS edit"
    )
    deletions = patterns.filter("starts_run").selectExpr(
        "query", f"{_WHOLE} AS gap", "rest", "'shorter' AS edit"
    )
    insert_position = explode(sequence(lit(1), col("query.size") + 1)).alias("gap")
    insertions = queries.select("query", insert_position, "query.short", lit("longer"))
    matches = (
        equal_or_replaced.union(deletions)
        .union(insertions)
        .join(pattern_index, ["gap", "rest"])
    )

    # An exact match also shares each of the query's deletion patterns, but must be counted only once.
    match_count = "CASE edit WHEN 'equal' THEN entries * (1 - query.size) WHEN 'longer' THEN longer ELSE entries END"
    scored = matches.selectExpr(
        "query",
        "rank",
        "IF(edit = 'equal', 0, 1) AS distance",
        f"{match_count} AS matches",
    )
    best_matches = first_per_key(
        scored, ["query"], ["distance", "rank"], candidates=F.sum("matches")
    )
    resolved = best_matches.join(queries, "query").join(
        reference.select("rank", "entry"), "rank"
    )
    return resolved.select("text", "entry", "distance", "candidates")


def find_one_edit_edges(texts: DataFrame, blocking_keys: Sequence[str]) -> DataFrame:
    """Return edges `a`, `b` with the same connected components as the graph of all pairs one edit apart.

    Strings that share a pattern are linked to the one with the smallest `node` rather than pairwise.

    Args:
        texts: One row per `blocking_keys` and `text`, identified by an orderable `node`.
        blocking_keys: Non-null columns that must be equal for two strings to be linked.
    """
    texts, _ = number_rows(texts, ["node"], "rank")
    patterns = _patterns(texts)
    deletion_patterns = patterns.filter(f"gap != {_WHOLE}")
    hubs = deletion_patterns.groupBy(*blocking_keys, "gap", "rest").agg(
        F.min("rank").alias("hub")
    )
    substitution_edges = deletion_patterns.join(
        hubs, [*blocking_keys, "gap", "rest"]
    ).select("rank", "hub")
    deletion_edges = (
        patterns.filter(f"gap = {_WHOLE}")
        .join(hubs, [*blocking_keys, "rest"])
        .select("rank", "hub")
    )
    edges = substitution_edges.union(deletion_edges).filter("rank != hub").distinct()
    edges = edges.join(texts.selectExpr("rank", "node AS a"), "rank")
    return edges.join(texts.selectExpr("rank AS hub", "node AS b"), "hub").select(
        "a", "b"
    )


def _patterns(texts: DataFrame) -> DataFrame:
    """Explode each string into one row for the original and one per single-character deletion.

    Deleting any character of a run such as `ll` produces the same `rest`; `starts_run` flags the first such deletion.
    """
    return texts.withColumn(
        "gap", explode(sequence(lit(_WHOLE), length("text")))
    ).withColumns(
        {
            "rest": _hash_if_long(
                expr("concat(left(text, gap - 1), substr(text, gap + 1))")
            ),
            "starts_run": expr(
                "gap = 1 OR (gap > 1 AND substr(text, gap, 1) != substr(text, gap - 1, 1))"
            ),
        }
    )


def _hash_if_long(text: Column) -> Column:
    return when(length(text) < _DIGEST_LENGTH, text).otherwise(sha2(text, 256))
