"""Data quality checks on the raw customer IDs used as the join key across sources."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit

from churnhouse.functions.text import fold_case
from churnhouse.operators.joins import lookup_join, union_by_name
from churnhouse.operators.typos import nearest_within_one_edit
from churnhouse.scratch import checkpoint


def count_rows_per_id(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Return each non-null `customer_id` with its row count in each source, as `<name>_rows`."""
    tagged_ids = union_by_name(
        _non_null_ids(df).withColumn("source", lit(index))
        for index, df in enumerate(sources.values())
    )
    counts = (
        expr(f"count_if(source = {index}) AS {name}_rows")
        for index, name in enumerate(sources)
    )
    return tagged_ids.groupBy("customer_id").agg(*counts)


def compute_source_coverage(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Count IDs and their `core` rows, grouped by the combination of sources each ID appears in."""
    flags = (expr(f"{name}_rows > 0 AS in_{name}") for name in sources)
    return (
        count_rows_per_id(sources)
        .groupBy(*flags)
        .agg(count("*").alias("ids"), F.sum("core_rows").alias("core_rows"))
    )


def find_heavy_hitters(raw_df: DataFrame, inverse_share: int = 500) -> DataFrame:
    """Return IDs that account for at least 1 / `inverse_share` of rows with an ID, with `id_rows` and `table_rows`.

    The counts are exact. Partial aggregation reduces a hot key to one row per task before the shuffle,
    and the total reuses that same shuffle.
    """
    id_counts = (
        _non_null_ids(raw_df).groupBy("customer_id").agg(count("*").alias("id_rows"))
    )
    with_total = id_counts.withColumn(
        "table_rows", id_counts.agg(F.sum("id_rows")).scalar()
    )
    return with_total.filter(f"id_rows * {inverse_share} >= table_rows")


def suggest_repairs(core_df: DataFrame, trusted_df: DataFrame) -> DataFrame:
    """Suggest a trusted ID for each core ID that is missing from `trusted_df` because of case, padding or one typo.

    Candidates are ranked by lowest edit distance, then highest trusted row count, then code point order.
    """
    ids = count_rows_per_id({"core": core_df, "trusted": trusted_df}).withColumn(
        "text", fold_case("customer_id")
    )
    ids = checkpoint(ids).filter("text != ''")
    unmatched_ids = ids.filter("trusted_rows = 0")
    trusted_ids = ids.filter("trusted_rows > 0").selectExpr(
        "text", "struct(-trusted_rows AS rarity, customer_id) AS entry"
    )
    best_matches = nearest_within_one_edit(unmatched_ids, trusted_ids)
    repairs = lookup_join(
        unmatched_ids, best_matches, ["text"], spread_by=["customer_id"]
    ).filter("entry IS NOT NULL")
    return repairs.selectExpr(
        "customer_id",
        "entry.customer_id AS suggested_id",
        "distance",
        "candidates",
        "core_rows",
    )


def _non_null_ids(raw_df: DataFrame) -> DataFrame:
    return raw_df.select("customer_id").filter("customer_id IS NOT NULL")
