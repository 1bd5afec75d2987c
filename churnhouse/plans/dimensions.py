"""Jobs that build and maintain the dimensions and the customer history."""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, isnull, lit

from churnhouse.model import (
    CUSTOMER_ATTRIBUTES,
    CITY_METRICS,
    CUSTOMER_HISTORY,
    DIM_CUSTOMER,
    DIM_GEOGRAPHY,
    DIM_POPULATION,
    DIM_SERVICES,
    DIM_TIME,
    GEOGRAPHY_COLUMNS,
    SERVICES,
    VALIDITY_COLUMNS,
)
from churnhouse.plans.inputs import (
    copy_stored_tables,
    read_core,
    read_facts,
    with_stored_key,
)
from churnhouse.scratch import checkpoint, materialize
from churnhouse.session import run_concurrently
from churnhouse.sources.database import Database
from churnhouse.sources.extracts import read_table
from churnhouse.warehouse import dimensions, history, links, members
from churnhouse.warehouse.staging import filter_by_load_dates
from churnhouse.warehouse.store import Warehouse


def load_dim_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the customer dimension: one row per core customer ID, with attributes from its first demographics row."""
    return _load_customers(Warehouse.fresh(spark), data_dir)


def load_dim_services(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the services dimension from the distinct service combinations in the services and core extracts."""
    return _load_services(spark, data_dir).read(DIM_SERVICES)


def load_dim_geography(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the geography dimension from the first location row for each state, city and zip code."""
    warehouse = Warehouse.fresh(spark)
    dimensions.load_places(
        warehouse, DIM_GEOGRAPHY, read_table(spark, data_dir, "location_extract")
    )
    return warehouse.read(DIM_GEOGRAPHY).drop("source_sheet_id")


def load_dim_geography_folded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the geography dimension with case- and accent-insensitive keys, counting each row's spelling variants."""
    warehouse = Warehouse.fresh(spark)
    locations = members.extract_location_members(
        read_table(spark, data_dir, "location_extract"), DIM_GEOGRAPHY
    )
    deduplicated = checkpoint(
        members.deduplicate_spelling_variants(locations, DIM_GEOGRAPHY)
    )
    dimensions.insert_location_members(
        warehouse, DIM_GEOGRAPHY, deduplicated, ignore_case=True
    )
    with_counts = warehouse.read(DIM_GEOGRAPHY).join(
        deduplicated.select("source_row_id", "spellings"), "source_row_id"
    )
    return with_counts.select(
        "geo_sk", "source_row_id", *GEOGRAPHY_COLUMNS, "spellings"
    )


def load_dim_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the population dimension from the first population row for each state and city."""
    warehouse = Warehouse.fresh(spark)
    dimensions.load_places(
        warehouse, DIM_POPULATION, read_table(spark, data_dir, "population_extract")
    )
    return warehouse.read(DIM_POPULATION).drop("source_sheet_id")


def load_dim_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert missing load dates into the stored date dimension and return it with an `is_new` flag."""
    warehouse = copy_stored_tables(spark, data_dir, DIM_TIME)
    dimensions.load_dates(
        warehouse,
        read_core(spark, data_dir),
        read_table(spark, data_dir, "fallback_extract"),
    )
    stored_dates = read_table(spark, data_dir, "stored_dates").selectExpr(
        "date_sk", "false AS is_new"
    )
    return (
        warehouse.read(DIM_TIME)
        .join(stored_dates, "date_sk", "left")
        .fillna({"is_new": True})
    )


def resolve_service_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the services dimension and look up each customer's `service_sk`."""
    resolved = links.resolve_service_links(
        _load_services(spark, data_dir), read_table(spark, data_dir, "services_extract")
    )
    return resolved.select("customer_id", "service_sk", *SERVICES)


def resolve_place_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the geography and population dimensions and look up each customer's `geo_sk` and `population_sk`."""
    warehouse = Warehouse.fresh(spark)
    location, population = (
        read_table(spark, data_dir, name)
        for name in ("location_extract", "population_extract")
    )
    run_concurrently(
        spark,
        lambda: dimensions.load_places(warehouse, DIM_GEOGRAPHY, location),
        lambda: dimensions.load_places(warehouse, DIM_POPULATION, population),
    )
    resolved = links.resolve_location_links(warehouse, location)
    return resolved.select(
        "customer_id", "geo_sk", *GEOGRAPHY_COLUMNS, "population_sk", *CITY_METRICS
    )


def merge_new_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an insert-only merge into the stored customer dimension and return it with an `is_new` flag."""
    customers = with_stored_key(
        _load_customers(copy_stored_tables(spark, data_dir, DIM_CUSTOMER), data_dir),
        data_dir,
    )
    is_new = isnull("stored_sk").alias("is_new")
    return customers.select(
        "customer_sk",
        "stored_sk",
        "customer_id",
        *CUSTOMER_ATTRIBUTES,
        *VALIDITY_COLUMNS,
        is_new
    )


def assign_surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign gapless, deterministic surrogate keys to new customers in ID order, after the highest stored key."""
    customer_ids = members.extract_customer_ids(read_core(spark, data_dir))
    return dimensions.assign_gapless_keys(
        customer_ids, read_table(spark, data_dir, "stored_customers")
    )


def merge_customers_ignoring_case(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert and look up customers by case- and accent-insensitive ID; return them with fact and spelling counts."""
    warehouse = copy_stored_tables(spark, data_dir, DIM_CUSTOMER)
    spellings = checkpoint(
        dimensions.summarize_id_spellings(read_facts(spark, data_dir))
    )
    dimensions.load_customers_ignoring_case(warehouse, spellings)
    customers = links.deduplicate_by_folded_id(warehouse.read(DIM_CUSTOMER))
    with_counts = with_stored_key(
        customers.join(spellings.drop("customer_id"), "folded_id", "left"), data_dir
    )
    count_columns = ["fact_rows", "spellings"]
    return with_counts.select(
        "customer_id", "customer_sk", "stored_sk", *count_columns
    ).fillna(0, count_columns)


def upsert_customer_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest demographics into the stored dimension (SCD Type 1) and return it with each row's outcome."""
    warehouse = copy_stored_tables(spark, data_dir, DIM_CUSTOMER)
    changes = history.refresh_customers(
        warehouse, read_table(spark, data_dir, "demographics_extract")
    )
    customers = with_stored_key(warehouse.read(DIM_CUSTOMER), data_dir).join(
        changes, "customer_id", "left"
    )
    outcome = coalesce("outcome", lit("unchanged")).alias("outcome")
    return customers.select(
        "customer_sk", "stored_sk", "customer_id", *CUSTOMER_ATTRIBUTES, outcome
    )


def customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 customer history from all demographics, with one version per attribute change."""
    warehouse = Warehouse.fresh(spark)
    warehouse.replace(
        CUSTOMER_HISTORY,
        history.build_attribute_versions(
            read_table(spark, data_dir, "demographics_extract")
        ),
    )
    return warehouse.read(CUSTOMER_HISTORY).drop("customer_sk")


def merge_customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed the history from the stored dimension, merge the demographics in two batches and return the result."""
    warehouse, demographics, load_dates = _init_customer_history(spark, data_dir)
    for batch_dates in (
        load_dates[: len(load_dates) // 2],
        load_dates[len(load_dates) // 2 :],
    ):
        history.merge_history(
            warehouse, filter_by_load_dates(demographics, batch_dates)
        )
    return warehouse.read(CUSTOMER_HISTORY)


def merge_late_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge alternate demographics loads, then merge the rest as late-arriving data and return the history.

    `outcome` records how the late loads affected each version, and `earlier_sk` is its surrogate key before them.
    """
    warehouse, demographics, load_dates = _init_customer_history(spark, data_dir)
    join_key = "struct(customer_id, effective_from) AS start"
    history.merge_history(
        warehouse, filter_by_load_dates(demographics, load_dates[::2])
    )
    baseline = warehouse.read(CUSTOMER_HISTORY).selectExpr(
        join_key, "customer_sk AS earlier_sk", "effective_to AS old_end"
    )
    baseline = materialize(baseline)
    history.merge_history(
        warehouse, filter_by_load_dates(demographics, load_dates[1::2])
    )

    outcome = "IF(earlier_sk IS NULL, 'added', IF(effective_to <=> old_end, 'unchanged', 'end_changed')) AS outcome"
    joined = (
        warehouse.read(CUSTOMER_HISTORY)
        .selectExpr("*", join_key)
        .join(baseline, "start", "left")
    )
    return joined.selectExpr(
        "customer_sk", "earlier_sk", *CUSTOMER_HISTORY.required, outcome
    )


def facts_with_profile_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each fact to the customer attributes in effect on its load date (point-in-time join)."""
    versions = history.build_attribute_versions(
        read_table(spark, data_dir, "demographics_extract")
    )
    facts = history.as_of(
        read_facts(spark, data_dir),
        versions,
        "load_date",
        ["row_id"],
        read_core(spark, data_dir),
    )
    return facts.select(
        "row_id",
        "load_date",
        "customer_id",
        "churn_flag",
        "version_no",
        "effective_from",
        *CUSTOMER_ATTRIBUTES
    )


def database_roundtrip(
    spark: SparkSession, data_dir: str, url: str | None = None
) -> DataFrame:
    """Publish the customer dimension to the JDBC `url` (default: an embedded database) and read it back."""
    database = Database(url) if url else Database.embedded(spark)
    return database.publish(DIM_CUSTOMER, load_dim_customer(spark, data_dir))


def _load_customers(warehouse: Warehouse, data_dir: str) -> DataFrame:
    demographics = read_table(warehouse.spark, data_dir, "demographics_extract")
    dimensions.load_customers(
        warehouse, read_core(warehouse.spark, data_dir), demographics
    )
    return warehouse.read(DIM_CUSTOMER)


def _init_customer_history(
    spark: SparkSession, data_dir: str
) -> tuple[Warehouse, DataFrame, list[datetime.date]]:
    """Seed the history from the stored customers and return the warehouse, demographics and sorted load dates."""
    warehouse = Warehouse.fresh(spark)
    demographics = read_table(spark, data_dir, "demographics_extract")
    history.initialize_history(
        warehouse, read_table(spark, data_dir, "stored_customers")
    )
    return (
        warehouse,
        demographics,
        sorted(row[0] for row in demographics.select("load_date").distinct().collect()),
    )


def _load_services(spark: SparkSession, data_dir: str) -> Warehouse:
    warehouse = Warehouse.fresh(spark)
    dimensions.load_services(
        warehouse,
        read_table(spark, data_dir, "services_extract"),
        read_core(spark, data_dir),
    )
    return warehouse
