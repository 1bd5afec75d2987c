"""Referential integrity checks and deduplication for the fact table."""

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from churnhouse.model import FACT, FOREIGN_KEYS, OBSERVATION_COLUMNS, REMOVED_FACTS
from churnhouse.operators.joins import lookup_join, union_by_name
from churnhouse.scratch import materialize
from churnhouse.sources.extracts import source_order_columns
from churnhouse.warehouse.merge import insert_missing
from churnhouse.warehouse.store import Warehouse

log = logging.getLogger(__name__)

_MAX_ORPHAN_EXAMPLES = 5


class ForeignKeyError(ValueError):
    """Raised when facts reference dimension rows that do not exist."""


def find_orphaned_keys(
    facts: DataFrame, dimensions: Mapping[str, DataFrame]
) -> DataFrame:
    """Return `fact_sk`, `key_column` and `key_value` for each non-null foreign key missing from its dimension."""
    unmatched = (
        lookup_join(
            facts.select("fact_sk", key).dropna(subset=key),
            dimension.selectExpr(key, "true AS known"),
            [key],
            spread_by=["fact_sk"],
        )
        .filter("known IS NULL")
        .selectExpr("fact_sk", f"'{key}' AS key_column", f"{key} AS key_value")
        for key, dimension in dimensions.items()
    )
    return union_by_name(unmatched)


def validate_foreign_keys(warehouse: Warehouse, *dfs: DataFrame) -> None:
    """Raise `ForeignKeyError` if any DataFrame contains a non-null foreign key missing from its dimension."""
    dfs_with_keys = [
        (df, [key for key in FOREIGN_KEYS if key in df.columns]) for df in dfs
    ]
    referenced = (
        union_by_name(_unpivot_keys(df, keys) for df, keys in dfs_with_keys)
        .filter("key_value IS NOT NULL")
        .distinct()
    )
    key_columns = sorted({key for _, keys in dfs_with_keys for key in keys})
    existing = union_by_name(
        _unpivot_keys(warehouse.read(FOREIGN_KEYS[key]), [key]) for key in key_columns
    )
    orphans = referenced.join(existing, referenced.columns, "left_anti").orderBy(
        *referenced.columns
    )
    examples = [f"{key} {value}" for key, value in orphans.take(_MAX_ORPHAN_EXAMPLES)]
    if examples:
        raise ForeignKeyError(
            f"No facts were written, as keys point to no dimension row: {', '.join(examples)}"
        )


def with_dimension_keys(
    staged: DataFrame, keys: DataFrame, *, countable: bool = False
) -> DataFrame:
    """Join dimension keys to staged rows on the exact customer ID. Unmatched rows get null keys.

    If `keys` has validity periods (see `links.resolve_customer_keys`), each row gets the keys valid on its date.
    `countable` is passed to `lookup_join`.
    """
    in_period = expr("(date_sk < valid_from OR date_sk >= valid_to) IS NOT TRUE")
    condition = in_period if "valid_to" in keys.columns else None
    order_columns = source_order_columns(staged)
    joined = lookup_join(
        staged,
        keys,
        ["customer_id"],
        spread_by=order_columns,
        condition=condition,
        countable=countable,
    )
    return joined.drop("valid_from", "valid_to")


def append_facts(warehouse: Warehouse, facts: DataFrame, *, strict: bool = True) -> int:
    """Append facts with resolved dimension keys, assigning new surrogate keys, and return the number inserted.

    Raises:
        ForeignKeyError: If `strict` is set and any row has an orphaned key. No rows are written in that case.
    """
    if strict:
        validate_foreign_keys(warehouse, facts)
    inserted_count = warehouse.append(FACT, facts.drop("fact_sk")).rows
    log.info("Inserted %d facts.", inserted_count)
    return inserted_count


def remove_copies(warehouse: Warehouse) -> DataFrame:
    """Remove duplicate facts created by repeated promotions, rewriting only the affected date partitions.

    Duplicates share a non-null customer key, date, channel and all observed values. The row with the lowest `fact_sk`
    is retained. The others are recorded in `removed_facts` so that later promotions do not reinsert them.

    Returns:
        The `fact_sk` of each retained fact that had duplicates, with the number removed as `removed_copies`.
    """
    dedupe_keys = ["customer_sk", *FACT.layout, *OBSERVATION_COLUMNS]
    duplicates = materialize(
        warehouse.read(FACT)
        .filter("customer_sk IS NOT NULL")
        .groupBy(*dedupe_keys)
        .agg(
            F.min("fact_sk").alias("kept_sk"), (count("*") - 1).alias("removed_copies")
        )
        .filter("removed_copies > 0")
    )
    dates = [row.date_sk for row in duplicates.select("date_sk").distinct().collect()]
    if dates:
        flagged = lookup_join(
            warehouse.read(FACT, dates),
            duplicates,
            dedupe_keys,
            spread_by=["fact_sk"],
            nulls_match=True,
        )
        insert_missing(warehouse, REMOVED_FACTS, flagged.filter("fact_sk != kept_sk"))
        warehouse.replace_partitions(
            FACT, flagged.filter("(fact_sk != kept_sk) IS NOT TRUE")
        )
    return duplicates.selectExpr("kept_sk AS fact_sk", "removed_copies")


def _unpivot_keys(df: DataFrame, keys: list[str]) -> DataFrame:
    stack_args = ", ".join(f"'{key}', bigint({key})" for key in keys)
    return df.selectExpr(f"stack({len(keys)}, {stack_args}) AS (key_column, key_value)")
