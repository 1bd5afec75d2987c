"""Spelling standardization for category values and city names."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit, lower, nullif

from churnhouse.functions.text import fold_accents, fold_case, strip, map_values
from churnhouse.operators.graphs import connected_components, resolve_chain_roots
from churnhouse.operators.joins import lookup_join
from churnhouse.operators.typos import find_one_edit_edges
from churnhouse.scratch import checkpoint, materialize

_MAX_INLINE_MAPPINGS = 1000


def deduplicate_category_map(category_map: DataFrame) -> DataFrame:
    """Deduplicate a hand-edited map, keeping the minimum `standard_text` per `column_name` and normalized `variant`."""
    grouped = category_map.dropna().groupBy(
        "column_name", fold_case("variant_text").alias("variant")
    )
    return grouped.agg(F.min("standard_text").alias("standard_text"))


def standardize(
    raw_df: DataFrame,
    category_map: DataFrame,
    columns: Sequence[str],
    *,
    keep_unlisted: bool = True
) -> DataFrame:
    """Replace each mapped value with its standard value, ignoring case and surrounding whitespace.

    Unmapped values are trimmed, or set to null if `keep_unlisted` is false. A small map is inlined into the column
    expressions to avoid a join or shuffle. A large map is joined.
    """
    mappings = deduplicate_category_map(category_map)
    trimmed_df = raw_df.withColumns({name: strip(name) for name in columns})
    mapping_rows = mappings.take(_MAX_INLINE_MAPPINGS + 1)
    if len(mapping_rows) > _MAX_INLINE_MAPPINGS:
        return _standardize_with_joins(
            trimmed_df, materialize(mappings), columns, keep_unlisted
        )

    standardized_cols = {}
    for name in columns:
        lookup = {
            row.variant: row.standard_text
            for row in mapping_rows
            if row.column_name == name
        }
        mapped_value = (
            map_values(lower(name), lookup) if lookup else lit(None).cast("string")
        )
        standardized_cols[name] = (
            coalesce(mapped_value, name) if keep_unlisted else mapped_value
        )
    return trimmed_df.withColumns(standardized_cols)


def flatten_category_map(category_map: DataFrame) -> DataFrame:
    """Map every variant and standard value directly to the final value of its mapping chain.

    Variants whose chain contains a cycle cannot be resolved and are dropped.
    """
    values = category_map.dropna().selectExpr(
        "column_name", "explode(array(variant_text, standard_text)) AS value"
    )
    resolved_df = _with_resolved_values(
        values.withColumn("value", strip("value")).distinct(), category_map
    )
    return resolved_df.filter("NOT cyclic").selectExpr(
        "column_name", "value AS variant_text", "final_value AS standard_text"
    )


def find_unrecognized_values(
    raw_df: DataFrame, category_map: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return the trimmed, lowercased values that do not resolve to a standard value, with their row counts."""
    known_values = deduplicate_category_map(
        flatten_category_map(category_map)
    ).withColumnRenamed("variant", "value")
    return _count_values(raw_df, columns, fold_case).join(
        known_values, ["column_name", "value"], "left_anti"
    )


def resolve_chains(
    raw_df: DataFrame, category_map: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Resolve each observed value through the map to its `final_value`, counting `hops`, or flag it as `cyclic`."""
    return _with_resolved_values(_count_values(raw_df, columns, strip), category_map)


def cluster_cities(locations: DataFrame) -> DataFrame:
    """Cluster each state's city names linked by chains of single edits, and suggest each cluster's most frequent name.

    Names are compared and returned in normalized form: lowercased, trimmed and without accents.
    """
    raw_counts = locations.groupBy("state", "city").count()
    normalized_groups = raw_counts.groupBy(
        *(fold_accents(strip(name)).alias(name) for name in ("state", "city"))
    )
    # Nodes sort by descending frequency, so the minimum node of a cluster is its standard spelling.
    node = expr("struct(-row_count AS rarity, city, state)")
    cities = checkpoint(
        normalized_groups.agg(F.sum("count").alias("row_count"))
    ).filter("state != '' AND city != ''")
    cities = cities.withColumn("node", node)

    components = connected_components(
        find_one_edit_edges(
            cities.selectExpr("state", "city AS text", "node"), ["state"]
        )
    )
    clustered_df = cities.join(components, "node", "left").withColumn(
        "root", coalesce("root", "node")
    )
    variant_counts = components.groupBy("root").agg(count("*").alias("variants"))
    return lookup_join(
        clustered_df, variant_counts, ["root"], spread_by=["city"]
    ).selectExpr(
        "state",
        "city",
        "row_count",
        "root.city AS standard_city",
        "1 + zeroifnull(variants) AS group_size",
    )


def _count_values(
    raw_df: DataFrame, columns: Sequence[str], normalize: Callable[[str], Column]
) -> DataFrame:
    raw_counts = (
        raw_df.unpivot([], list(columns), "column_name", "value")
        .dropna()
        .groupBy("column_name", "value")
        .count()
    )
    return raw_counts.groupBy("column_name", normalize("value").alias("value")).agg(
        F.sum("count").alias("row_count")
    )


def _with_resolved_values(observed_df: DataFrame, category_map: DataFrame) -> DataFrame:
    mappings = checkpoint(deduplicate_category_map(category_map))

    def with_next_text(values: DataFrame) -> DataFrame:
        """Add `next_text`: the mapping target of each `value`, or null if it is unmapped or maps to itself."""
        normalized_df = values.withColumn("variant", fold_case("value"))
        joined_df = lookup_join(
            normalized_df, mappings, ["column_name", "variant"], spread_by=["value"]
        )
        return joined_df.withColumn("next_text", nullif("standard_text", "value"))

    # The first hop always yields one of the map's standard values, so only chains between those need resolving.
    standard_values = mappings.selectExpr(
        "column_name", "standard_text AS value"
    ).distinct()
    remapped_df = with_next_text(standard_values).filter("next_text IS NOT NULL")
    edges = remapped_df.selectExpr(
        "struct(column_name, value) AS node",
        "struct(column_name, next_text AS value) AS target",
    )
    roots = resolve_chain_roots(edges).selectExpr(
        "node.column_name",
        "node.value AS next_text",
        "target.value AS last_text",
        "hops",
        "target IS NULL AS cyclic",
    )

    return lookup_join(
        with_next_text(observed_df),
        roots,
        ["column_name", "next_text"],
        spread_by=["value"],
    ).selectExpr(
        *observed_df.columns,
        "IF(cyclic, NULL, coalesce(last_text, next_text, value)) AS final_value",
        "IF(cyclic, NULL, int(nvl2(next_text, 1, 0) + zeroifnull(hops))) AS hops",
        "cyclic IS TRUE AS cyclic",
    )


def _standardize_with_joins(
    trimmed_df: DataFrame,
    mappings: DataFrame,
    columns: Sequence[str],
    keep_unlisted: bool,
) -> DataFrame:
    df = trimmed_df
    for name in columns:
        join_key = {"variant": lower(name)}
        lookup_df = mappings.filter(col("column_name") == name).drop("column_name")
        joined_df = lookup_join(
            df.withColumns(join_key),
            lookup_df,
            list(join_key),
            spread_by=["row_id"],
            probe=trimmed_df.withColumns(join_key),
        )
        standardized_col = (
            coalesce("standard_text", name) if keep_unlisted else col("standard_text")
        )
        df = joined_df.withColumn(name, standardized_col).drop(
            *join_key, "standard_text"
        )
    return df
