"""Customer analytics jobs built on monthly snapshots."""

from pyspark.sql import DataFrame, SparkSession

from churnhouse.model import CUSTOMER_ATTRIBUTES, PLAN_COLUMNS, SERVICES
from churnhouse.plans.inputs import read_core, read_facts
from churnhouse.quality.spellings import flatten_category_map, standardize
from churnhouse.reports import associations, lifecycle, movements
from churnhouse.reports.snapshots import latest_snapshots, monthly_snapshots
from churnhouse.sources.extracts import Sources, read_table
from churnhouse.warehouse.members import (
    extract_customer_attributes,
    extract_customer_locations,
    extract_customer_services,
)
from churnhouse.warehouse.promotion import promote
from churnhouse.warehouse.snapshot_store import read_snapshots, refresh_snapshots
from churnhouse.warehouse.staging import stage
from churnhouse.warehouse.store import Warehouse


def dedupe_monthly_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate resent, corrected and mid-month rows to one snapshot per customer and month."""
    return monthly_snapshots(read_facts(spark, data_dir))


def replace_customer_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild and return the customer mart, a wide table for dashboards with one row per customer."""
    mart = lifecycle.customer_mart(
        read_facts(spark, data_dir),
        extract_customer_attributes(
            read_table(spark, data_dir, "demographics_extract"), ["gender", "age_group"]
        ),
        extract_customer_locations(
            read_table(spark, data_dir, "location_extract"), ["state", "city"]
        ),
        extract_customer_services(
            read_table(spark, data_dir, "services_extract"),
            ["internet_service", "payment_method"],
        ),
    )
    return Warehouse.fresh(spark).publish("customer_mart", mart)


def retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the share of each month's active customers who are still active in the next loaded month."""
    return movements.retention(read_facts(spark, data_dir))


def incremental_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report retention from incrementally refreshed snapshots. The latest load rebuilds only its own month."""
    warehouse = Warehouse.fresh(spark)
    load_dates = sorted(stage(warehouse, read_core(spark, data_dir)).dates)
    for batch_dates in (load_dates[:-1], load_dates[-1:]):
        promote(warehouse, Sources(), batch_dates)
        refresh_snapshots(warehouse, batch_dates)
    return movements.retention(read_snapshots(warehouse))


def revenue_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each month's change in recurring revenue into new, reactivation, expansion, contraction and churn."""
    return movements.revenue_bridge(read_facts(spark, data_dir))


def snapshot_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive a feed of added, removed and changed customers from successive monthly snapshots."""
    return movements.build_change_feed(read_facts(spark, data_dir))


def churn_after_price_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure churn in the month after a customer's fee decreased, stayed the same or increased."""
    return movements.churn_after_price_change(read_facts(spark, data_dir))


def plan_migrations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report changes of contract, internet service and payment method, with their effect on fee and churn.

    Values are first resolved to their canonical form through the category map, so that an abbreviation in one load is
    not mistaken for a plan change. Unresolved values never count as a migration; `unrecognized_plans` lists them.
    """
    plans = flatten_category_map(read_table(spark, data_dir, "category_map"))
    return movements.plan_migrations(
        standardize(
            read_facts(spark, data_dir), plans, PLAN_COLUMNS, keep_unlisted=False
        )
    )


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report active customers and revenue by month for each monthly cohort."""
    return lifecycle.cohort_retention(read_facts(spark, data_dir))


def subscription_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each customer's history into subscription periods at churn events, to find who was won back and when."""
    return lifecycle.subscription_spells(read_facts(spark, data_dir))


def winback_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the share of each month's churned customers who reactivated within three, six and twelve months."""
    return lifecycle.winback_rates(read_facts(spark, data_dir))


def tenure_survival_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a life table per contract, with the churn hazard and survival probability for each month of tenure."""
    return lifecycle.survival_curve(read_facts(spark, data_dir))


def customer_value_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all customers by lifetime charges and report revenue and churn concentration by decile."""
    return lifecycle.value_deciles(read_facts(spark, data_dir))


def service_bundle_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all service bundles held by at least 5% of customers and report the churn for each."""
    services = extract_customer_services(
        read_table(spark, data_dir, "services_extract")
    )
    customers = latest_snapshots(read_facts(spark, data_dir), ["churn_flag"]).join(
        services, "customer_id"
    )
    return associations.find_frequent_bundles(customers, list(SERVICES))


def churn_driver_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how strongly each customer attribute and service is associated with churn."""
    customers = (
        latest_snapshots(read_facts(spark, data_dir), ["churn_flag"])
        .join(
            extract_customer_attributes(
                read_table(spark, data_dir, "demographics_extract")
            ),
            "customer_id",
            "left",
        )
        .join(
            extract_customer_services(read_table(spark, data_dir, "services_extract")),
            "customer_id",
            "left",
        )
    )
    return associations.compute_association_strength(
        customers, [*CUSTOMER_ATTRIBUTES, *SERVICES]
    )
