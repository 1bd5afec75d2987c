"""Data quality jobs that validate the sources and the warehouse and standardize spellings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from churnhouse.model import (
    DIM_GEOGRAPHY,
    DIM_POPULATION,
    DIM_SERVICES,
    FACT,
    PLAN_COLUMNS,
    SERVICES,
    STAGING,
)
from churnhouse.operators.joins import union_by_name
from churnhouse.plans.inputs import copy_stored_tables, read_core, read_facts
from churnhouse.quality import (
    identifiers,
    plausibility,
    profiles,
    reconciliation,
    spellings,
)
from churnhouse.sources.extracts import read_fallback, read_table
from churnhouse.warehouse.facts import append_facts, find_orphaned_keys
from churnhouse.warehouse.staging import (
    RAW_COLUMNS,
    clean,
    read_quarantine,
    validate_row_counts,
    stage,
)
from churnhouse.warehouse.store import Warehouse

_CUSTOMER_SOURCES = ("core", "demographics", "location", "services")


def foreign_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored facts with orphaned customer or date keys."""
    customers = read_table(spark, data_dir, "stored_customers")
    dates = read_table(spark, data_dir, "stored_dates")
    return find_orphaned_keys(
        read_table(spark, data_dir, "stored_facts"),
        {"customer_sk": customers, "date_sk": dates},
    )


def quarantine_invalid_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage only core rows with an ID and valid measures, and return the quarantined rows with rejection reasons."""
    warehouse = Warehouse.fresh(spark)
    core = read_core(spark, data_dir)
    validate_row_counts(core, stage(warehouse, core, strict=True))
    return read_quarantine(warehouse).select("row_id", *RAW_COLUMNS, "reasons")


def reconcile_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the core extract, append it to the stored facts, and reconcile row counts by date across all stages."""
    warehouse = copy_stored_tables(spark, data_dir, FACT)
    core = read_core(spark, data_dir)
    stage(warehouse, core)
    append_facts(warehouse, warehouse.read(STAGING), strict=False)
    return reconciliation.reconcile(warehouse, core)


def standardize_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace variants and typos in the service columns with canonical values from the category map."""
    services = read_table(spark, data_dir, "services_extract").drop("load_date")
    return spellings.standardize(
        services, read_table(spark, data_dir, "category_map"), list(SERVICES)
    )


def resolve_category_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve transitive category mappings for every observed service value and flag cycles."""
    services = read_table(spark, data_dir, "services_extract")
    return spellings.resolve_chains(
        services, read_table(spark, data_dir, "category_map"), list(SERVICES)
    )


def unrecognized_plans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the core extract's contract, internet service and payment values that the category map cannot resolve."""
    category_map = read_table(spark, data_dir, "category_map")
    return spellings.find_unrecognized_values(
        read_core(spark, data_dir), category_map, PLAN_COLUMNS
    )


def cluster_city_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster similar city names within each state and suggest a canonical spelling for each cluster."""
    return spellings.cluster_cities(read_table(spark, data_dir, "location_extract"))


def conform_types_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the source values per dimension column that type conversion would truncate, clamp or fail to parse."""
    dims_by_source = {
        "location_extract": DIM_GEOGRAPHY,
        "population_extract": DIM_POPULATION,
        "services_extract": DIM_SERVICES,
    }
    return union_by_name(
        profiles.audit_types(read_table(spark, data_dir, name), dimension).select(
            lit(name).alias("table_name"), "*"
        )
        for name, dimension in dims_by_source.items()
    )


def profile_source_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every text column of each core load to detect bad deliveries before promotion."""
    return profiles.profile_text_columns(read_table(spark, data_dir, "core_extract"))


def source_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report ID overlap across the four customer sources and count the core rows with no dimension match."""
    return identifiers.compute_source_coverage(
        {
            name: read_table(spark, data_dir, f"{name}_extract")
            for name in _CUSTOMER_SOURCES
        }
    )


def heavy_customer_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter IDs with at least 0.2% of a source's rows, such as wholesale accounts and placeholders."""
    return union_by_name(
        identifiers.find_heavy_hitters(
            read_table(spark, data_dir, f"{name}_extract")
        ).selectExpr(
            f"'{name}_extract' AS table_name",
            "customer_id",
            "id_rows AS estimated_rows",
            "table_rows",
        )
        for name in _CUSTOMER_SOURCES
    )


def suggest_id_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest corrections for core IDs unmatched in the services extract due to case, padding or a single typo."""
    return identifiers.suggest_repairs(
        read_core(spark, data_dir), read_table(spark, data_dir, "services_extract")
    )


def source_disagreements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count mismatches between the core and fallback extracts on shared dates to assess the fallback's reliability."""
    return reconciliation.count_source_mismatches(
        read_facts(spark, data_dir), clean(read_fallback(spark, data_dir))
    )


def load_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag core loads whose row count, churn rate or invalid row rate deviates sharply from previous loads."""
    return plausibility.detect_load_anomalies(read_core(spark, data_dir))


def snapshot_history_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the monthly snapshots in which a continuing customer's tenure jumps or total charges fall."""
    return plausibility.find_history_inconsistencies(read_facts(spark, data_dir))
