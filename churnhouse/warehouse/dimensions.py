"""Load the dimension tables. Loads only insert members with new natural keys; existing rows and keys never change."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from churnhouse.functions.dates import date_of_key
from churnhouse.functions.text import fold_accents
from churnhouse.model import DIM_CUSTOMER, DIM_SERVICES, DIM_TIME, Table
from churnhouse.operators.dedupe import first_per_key
from churnhouse.operators.joins import prefilter_by_keys, exclude_existing_keys
from churnhouse.operators.numbering import number_rows
from churnhouse.scratch import materialize, temporary_folder
from churnhouse.sources.extracts import source_order_columns
from churnhouse.warehouse import members
from churnhouse.warehouse.merge import append_if_not_empty, insert_missing
from churnhouse.warehouse.store import Warehouse


def load_customers(
    warehouse: Warehouse,
    core: DataFrame,
    demographics: DataFrame | None = None,
    *,
    gapless: bool = False,
) -> int:
    """Insert new customers from `core` and return the number inserted.

    New surrogate keys are unique and greater than all existing ones. With `gapless` they are also consecutive in ID
    order, which makes them deterministic at the cost of a sort.
    """
    customer_ids = members.extract_customer_ids(core)
    if not gapless and not warehouse.has_files(DIM_CUSTOMER):
        return warehouse.append(
            DIM_CUSTOMER, members.with_attributes(customer_ids, demographics)
        ).rows

    existing = warehouse.read(DIM_CUSTOMER)
    new_ids = (
        assign_gapless_keys(customer_ids, existing)
        if gapless
        else exclude_existing_keys(customer_ids, existing, DIM_CUSTOMER.natural_key)
    )
    with temporary_folder(warehouse.spark) as temp_dir:
        new_ids = materialize(new_ids, temp_dir)
        if new_ids.isEmpty():
            return 0
        # Most loads contain few new IDs, so prefilter to shuffle only their demographics.
        if demographics is not None:
            demographics = prefilter_by_keys(
                members.with_customer_id(demographics),
                new_ids,
                DIM_CUSTOMER.natural_key,
            )
        return warehouse.append(
            DIM_CUSTOMER, members.with_attributes(new_ids, demographics)
        ).rows


def assign_gapless_keys(customers: DataFrame, existing: DataFrame) -> DataFrame:
    """Return new customers with consecutive keys following the maximum existing key, in code point order of ID."""
    max_key = existing.agg(F.max("customer_sk")).first()[0] or 0
    new_customers = exclude_existing_keys(customers, existing, DIM_CUSTOMER.natural_key)
    numbered, _ = number_rows(
        new_customers, DIM_CUSTOMER.natural_key, "customer_sk", start=max_key + 1
    )
    return numbered


def load_customers_ignoring_case(warehouse: Warehouse, spellings: DataFrame) -> int:
    """Insert the IDs from `summarize_id_spellings` that match no existing ID, ignoring case and accents."""
    existing = warehouse.read(DIM_CUSTOMER).select(
        fold_accents("customer_id").alias("folded_id")
    )
    return append_if_not_empty(
        warehouse,
        DIM_CUSTOMER,
        exclude_existing_keys(spellings, existing, ["folded_id"]),
    )


def load_customers_with_first_spelling(
    warehouse: Warehouse, core: DataFrame, demographics: DataFrame | None = None
) -> int:
    """Insert new customers as in `load_customers`, ignoring case and accents and keeping each ID's first spelling."""
    order_by = source_order_columns(core)
    distinct_ids = first_per_key(
        members.with_customer_id(core.select("customer_id", *order_by)),
        ["customer_id"],
        order_by,
    )
    folded = members.with_folded_id(
        distinct_ids.selectExpr("*", "customer_id AS spelling")
    )
    first_spellings = first_per_key(folded, ["customer_id"], order_by)
    new_ids = exclude_existing_keys(
        first_spellings,
        members.with_folded_id(warehouse.read(DIM_CUSTOMER)),
        ["customer_id"],
    )
    enriched = members.with_attributes(
        new_ids, None if demographics is None else members.with_folded_id(demographics)
    )
    return append_if_not_empty(
        warehouse, DIM_CUSTOMER, enriched.withColumn("customer_id", col("spelling"))
    )


def summarize_id_spellings(facts: DataFrame) -> DataFrame:
    """Return each `folded_id` with its first spelling as `customer_id` and its `fact_rows` and `spellings` counts."""
    by_spelling = facts.filter("customer_id IS NOT NULL").groupBy("customer_id")
    spelling_counts = by_spelling.agg(
        F.min("row_id").alias("first_row"), count("*").alias("rows")
    )
    folded = spelling_counts.withColumn("folded_id", fold_accents("customer_id"))
    summary = first_per_key(
        folded,
        ["folded_id"],
        ["first_row"],
        fact_rows=F.sum("rows"),
        spellings=count("*"),
    )
    return summary.drop("first_row", "rows")


def load_services(
    warehouse: Warehouse, *sources: DataFrame, ignore_case: bool = False
) -> int:
    """Insert new service combinations from `sources` and return the number inserted."""
    if not ignore_case:
        return insert_missing(
            warehouse, DIM_SERVICES, members.extract_service_members(*sources)
        )
    existing = members.with_folded_service_identity(warehouse.read(DIM_SERVICES))
    new_services = exclude_existing_keys(
        members.extract_canonical_service_members(*sources), existing, ["identity"]
    )
    return append_if_not_empty(warehouse, DIM_SERVICES, new_services)


def load_places(
    warehouse: Warehouse, table: Table, source: DataFrame, *, ignore_case: bool = False
) -> int:
    """Insert new members into the geography or population dimension from its raw source."""
    locations = members.extract_location_members(source, table)
    if ignore_case:
        locations = members.deduplicate_spelling_variants(locations, table)
    return insert_location_members(warehouse, table, locations, ignore_case=ignore_case)


def insert_location_members(
    warehouse: Warehouse,
    table: Table,
    locations: DataFrame,
    *,
    ignore_case: bool = False,
    nulls_distinct: bool = False,
) -> int:
    """Insert new members into the geography or population dimension and return the number inserted.

    Args:
        warehouse: The target warehouse.
        table: The target dimension.
        locations: Output of `extract_location_members`, after `deduplicate_spelling_variants` if ignoring case.
        ignore_case: Whether to ignore case and accents when matching existing members.
        nulls_distinct: Whether keys containing nulls never match existing rows, as in a SQL unique constraint.
            Such members are then reinserted on every load.
    """
    if warehouse.has_files(table):
        existing, normalize = warehouse.read(table), (
            fold_accents if ignore_case else col
        )
        if nulls_distinct:
            existing = existing.dropna(subset=list(table.natural_key))
        locations = exclude_existing_keys(
            *(
                members.with_location_identity(df, table, normalize)
                for df in (locations, existing)
            ),
            ["identity"],
        )
    return append_if_not_empty(warehouse, table, locations)


def load_dates(warehouse: Warehouse, *sources: DataFrame) -> int:
    """Insert new load dates from `sources` and return the number inserted."""
    return insert_missing(warehouse, DIM_TIME, members.extract_date_members(*sources))


def build_dates_from_keys(spark: SparkSession, date_keys: Iterable[int]) -> DataFrame:
    """Return `date_sk` and `load_date` for the given date keys."""
    keys = spark.sql(
        f"SELECT explode(CAST(array({', '.join(map(str, date_keys))}) AS array<bigint>)) AS date_sk"
    )
    return keys.withColumn("load_date", date_of_key("date_sk"))
