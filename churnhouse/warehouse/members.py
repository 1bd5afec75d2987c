"""Transform raw source rows into members of the five dimensions.

Unlike staging, dimensions are lenient: oversized strings are truncated and out-of-range numbers are clamped. Values
are conformed before any keys are compared. If a source contains duplicate keys, the first row is kept.
"""

from collections.abc import Callable, Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, expr, lit, struct, when
from pyspark.sql.types import VarcharType

from churnhouse.functions.dates import extract_date_parts, date_key
from churnhouse.functions.flags import yes_no_code
from churnhouse.functions.numbers import parse_clamped
from churnhouse.functions.text import cut, fold_accents, strip
from churnhouse.model import (
    CUSTOMER_ATTRIBUTES,
    CUSTOMER_ID,
    DIM_CUSTOMER,
    DIM_GEOGRAPHY,
    DIM_SERVICES,
    SERVICES,
    Table,
)
from churnhouse.operators.dedupe import first_per_key
from churnhouse.operators.joins import union_by_name
from churnhouse.sources.extracts import source_order_columns

_YES_NO_ATTRIBUTES = ("senior_citizen", "partner", "dependents")

Fold = Callable[[str], Column]


def value_before_truncation(table: Table, name: str) -> Column:
    """Return the raw value that is checked against the column's limits. Only service values are trimmed first."""
    return strip(name) if table is DIM_SERVICES else col(name)


@cache
def conformed(table: Table, name: str) -> Column:
    """Return an expression that conforms the raw column `name` to its type in dimension `table`."""
    if name == "customer_id":
        table = DIM_CUSTOMER
    raw = value_before_truncation(table, name)
    data_type = table.columns[name]
    if name in _YES_NO_ATTRIBUTES:
        return yes_no_code(raw).cast(table.frame_type(name))
    return (
        cut(raw, data_type.length)
        if isinstance(data_type, VarcharType)
        else parse_clamped(raw, data_type)
    )


def conform(raw: DataFrame, table: Table, columns: Sequence[str]) -> DataFrame:
    """Conform the given raw columns to a dimension's types, leaving other columns unchanged."""
    return raw.withColumns({name: conformed(table, name) for name in columns})


def with_customer_id(raw: DataFrame) -> DataFrame:
    """Drop rows with a null customer ID and truncate IDs to the warehouse column length. Empty strings are valid IDs."""
    return conform(raw.filter("customer_id IS NOT NULL"), DIM_CUSTOMER, ["customer_id"])


def with_folded_id(raw: DataFrame) -> DataFrame:
    """Drop rows with a null customer ID and normalize IDs for case- and accent-insensitive matching."""
    normalized_df = with_customer_id(raw).withColumn(
        "customer_id", fold_accents("customer_id")
    )
    # Normalization can lengthen an ID. Hash oversized IDs, since truncating again would cause collisions.
    bounded_id_sql = f"IF(length(customer_id) > {CUSTOMER_ID.length}, sha2(customer_id, 256), customer_id)"
    return normalized_df.withColumn("customer_id", expr(bounded_id_sql))


def extract_customer_attributes(
    demographics: DataFrame,
    columns: Sequence[str] = tuple(CUSTOMER_ATTRIBUTES),
    within: Sequence[str] = (),
) -> DataFrame:
    """Return each customer's conformed attributes from their first demographics row in each `within` group."""
    return _conform_first_row_per_customer(demographics, DIM_CUSTOMER, columns, within)


def extract_customer_locations(
    location: DataFrame,
    columns: Sequence[str] = DIM_GEOGRAPHY.natural_key,
    within: Sequence[str] = (),
) -> DataFrame:
    """Return each customer's conformed location from their first location row in each `within` group."""
    return _conform_first_row_per_customer(location, DIM_GEOGRAPHY, columns, within)


def extract_customer_services(
    services: DataFrame,
    columns: Sequence[str] = tuple(SERVICES),
    within: Sequence[str] = (),
) -> DataFrame:
    """Return each customer's conformed services from their first services row in each `within` group."""
    return _conform_first_row_per_customer(services, DIM_SERVICES, columns, within)


def extract_customer_ids(raw: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Return the distinct conformed customer IDs in each `within` group."""
    return with_customer_id(raw.select(*within, "customer_id")).distinct()


def with_attributes(
    customer_ids: DataFrame, demographics: DataFrame | None, within: Sequence[str] = ()
) -> DataFrame:
    """Left join `customer_ids` to the customer attributes from `demographics`, if provided."""
    if demographics is None:
        return customer_ids
    return customer_ids.join(
        extract_customer_attributes(demographics, within=within),
        [*within, "customer_id"],
        "left",
    )


def extract_service_members(*sources: DataFrame) -> DataFrame:
    """Return the distinct combinations of the twelve service values across sources, treating missing columns as null."""
    combinations = []
    for source in sources:
        columns = [name for name in SERVICES if name in source.columns]
        # Raw combinations have low cardinality, so deduplicate first to avoid trimming every row.
        combinations.append(
            conform(source.select(*columns).distinct(), DIM_SERVICES, columns)
        )
    unioned_df = union_by_name(combinations)
    missing_columns = {
        name: lit(None).cast("string")
        for name in SERVICES
        if name not in unioned_df.columns
    }
    return unioned_df.withColumns(missing_columns).distinct()


def extract_canonical_service_members(*sources: DataFrame) -> DataFrame:
    """Deduplicate service combinations ignoring case and accents, keeping the first by source and then row order."""
    order_by = ["source_no", "sheet_id", "row_id"]
    combinations = []
    for source_index, source in enumerate(sources):
        columns, source_order = [
            name for name in SERVICES if name in source.columns
        ], source_order_columns(source)
        deduped_df = first_per_key(
            source.select(*columns, *source_order), columns, source_order
        )
        missing_columns = {
            name: lit(None).cast("string") for name in SERVICES if name not in columns
        }
        sort_columns = {
            "source_no": lit(source_index),
            "sheet_id": col("sheet_id") if "sheet_id" in source_order else lit(0),
        }
        combinations.append(
            conform(deduped_df, DIM_SERVICES, columns).withColumns(
                missing_columns | sort_columns
            )
        )
    return first_per_key(
        with_folded_service_identity(union_by_name(combinations)),
        ["identity"],
        order_by,
    ).drop(*order_by)


def with_folded_service_identity(members: DataFrame) -> DataFrame:
    """Add `identity`, a case- and accent-insensitive key for each service combination."""
    return members.withColumn(
        "identity", struct(*(fold_accents(name).alias(name) for name in SERVICES))
    )


def extract_location_members(raw: DataFrame, table: Table) -> DataFrame:
    """Return the members of the geography or population dimension, each with the position of its source row."""
    lineage_columns = {name: f"source_{name}" for name in source_order_columns(raw)}
    conformed_df = conform(
        raw.select(*lineage_columns, *table.required), table, table.required
    ).withColumnsRenamed(lineage_columns)
    return first_per_key(
        with_location_identity(conformed_df, table),
        ["identity"],
        list(lineage_columns.values()),
    ).drop("identity")


def deduplicate_spelling_variants(members: DataFrame, table: Table) -> DataFrame:
    """Deduplicate location members ignoring case and accents. Keep the first row and count key variants in `spellings`."""
    order_by = [
        name for name in ("source_sheet_id", "source_row_id") if name in members.columns
    ]
    keyed_df = with_location_identity(members, table, fold_accents)
    variants_df = first_per_key(keyed_df, ["identity", *table.natural_key], order_by)
    return first_per_key(
        variants_df, ["identity"], order_by, spellings=count("*")
    ).drop("identity")


def with_location_identity(
    members: DataFrame, table: Table, normalize: Fold = col
) -> DataFrame:
    """Add `identity`, the deduplication key for locations, applying `normalize` to its string fields.

    This is the natural key. A key containing a null is ambiguous, so those rows are compared on all required columns.
    """

    def build_comparison_columns(columns: Sequence[str]) -> list[Column]:
        is_text = {
            name: isinstance(table.columns[name], VarcharType) for name in columns
        }
        return [
            (normalize(name) if is_text[name] else col(name)).alias(name)
            for name in columns
        ]

    has_null_key = expr(" OR ".join(f"{name} IS NULL" for name in table.natural_key))
    details = struct(
        *build_comparison_columns(
            [name for name in table.required if name not in table.natural_key]
        )
    )
    identity = struct(
        *build_comparison_columns(table.natural_key),
        when(has_null_key, details).alias("details"),
    )
    return members.withColumn("identity", identity)


def extract_date_members(*sources: DataFrame) -> DataFrame:
    """Return a date dimension row for each distinct `load_date` in the sources."""
    dates_df = (
        union_by_name(source.select("load_date") for source in sources)
        .distinct()
        .toDF("d_date")
    )
    return dates_df.withColumns(
        {"date_sk": date_key("d_date"), **extract_date_parts("d_date")}
    )


def _conform_first_row_per_customer(
    raw: DataFrame, table: Table, columns: Sequence[str], within: Sequence[str] = ()
) -> DataFrame:
    keys = [*within, "customer_id"]
    order_by = source_order_columns(raw)
    deduped_df = first_per_key(
        with_customer_id(raw.select(*keys, *order_by, *columns)), keys, order_by
    )
    return conform(deduped_df.drop(*order_by), table, columns)
