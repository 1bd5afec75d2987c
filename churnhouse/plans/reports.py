"""Jobs that build monthly churn reports from fact data."""

from pyspark.sql import DataFrame, SparkSession

from churnhouse.model import DIM_POPULATION, DIM_TIME, FACT
from churnhouse.plans.inputs import STORED_TABLES, read_core, read_facts
from churnhouse.reports import breakdowns, estimates, kpis
from churnhouse.sources.extracts import SCHEMAS, read_table, table_path
from churnhouse.warehouse import members
from churnhouse.warehouse.kpi_view import KPI_VIEW, create_kpi_view
from churnhouse.warehouse.links import deduplicate_by_natural_key
from churnhouse.warehouse.store import Warehouse


def churn_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each month's churned and total customers, churn rate and average charge from the raw core extract."""
    return kpis.monthly_kpis(read_facts(spark, data_dir))


def stored_kpi_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the KPI view over the stored fact and date tables without copying them, and query it by name."""
    warehouse = Warehouse.fresh(spark)
    for table in (FACT, DIM_TIME):
        warehouse.attach(
            table.name,
            table_path(data_dir, STORED_TABLES[table]),
            SCHEMAS[STORED_TABLES[table]],
        )
    create_kpi_view(warehouse)
    return warehouse.read_view(KPI_VIEW)


def churn_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the change in churn rate since the previous loaded month, with a three-period moving average."""
    return kpis.churn_trend(read_facts(spark, data_dir))


def revenue_lost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the monthly and lifetime charges lost to churn in each month, and their share of all charges."""
    return kpis.revenue_lost(read_facts(spark, data_dir))


def late_arrival_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare initially reported monthly churn with the restated figures that include late-arriving rows."""
    return kpis.compute_restatement(read_facts(spark, data_dir))


def tenure_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the monthly KPIs by twelve-month tenure band."""
    return breakdowns.by_tenure(read_facts(spark, data_dir))


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the monthly KPIs by tenure band, charge band and contract."""
    contracts = members.extract_customer_services(
        read_table(spark, data_dir, "services_extract"), ["contract"]
    )
    return breakdowns.by_segment(
        read_facts(spark, data_dir), contracts, probe=read_core(spark, data_dir)
    )


def churn_by_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the monthly KPIs by each of the five customer attributes."""
    attributes = members.extract_customer_attributes(
        read_table(spark, data_dir, "demographics_extract")
    )
    return breakdowns.by_demographics(
        read_facts(spark, data_dir), attributes, probe=read_core(spark, data_dir)
    )


def service_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the monthly KPIs and share of customers by service and value."""
    services = members.extract_customer_services(
        read_table(spark, data_dir, "services_extract")
    )
    return breakdowns.by_service(
        read_facts(spark, data_dir), services, probe=read_core(spark, data_dir)
    )


def churn_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the monthly KPIs by state, city and zip code, with subtotals."""
    locations = members.extract_customer_locations(
        read_table(spark, data_dir, "location_extract")
    )
    return breakdowns.by_location(
        read_facts(spark, data_dir), locations, probe=read_core(spark, data_dir)
    )


def churn_by_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly churn, customers per thousand residents and population statistics for each city."""
    locations = members.extract_customer_locations(
        read_table(spark, data_dir, "location_extract"), DIM_POPULATION.natural_key
    )
    cities = members.extract_location_members(
        read_table(spark, data_dir, "population_extract"), DIM_POPULATION
    )
    cities = deduplicate_by_natural_key(cities, DIM_POPULATION)
    return breakdowns.by_population(
        read_facts(spark, data_dir), locations, cities, probe=read_core(spark, data_dir)
    )


def churn_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the five zip codes with the highest churn rate in each state and year."""
    locations = members.extract_customer_locations(
        read_table(spark, data_dir, "location_extract")
    )
    return breakdowns.find_hotspots(
        read_facts(spark, data_dir), locations, probe=read_core(spark, data_dir)
    )


def churn_dashboard_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return a cube of quarterly KPIs and distinct customers for every dashboard filter combination."""
    return Warehouse.fresh(spark).publish(
        "churn_cube", breakdowns.build_dashboard_cube(read_facts(spark, data_dir))
    )


def approx_distinct_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Persist monthly sketches and use them to estimate distinct customers per month, quarter, year and overall."""
    sketches = estimates.build_monthly_customer_sketches(read_facts(spark, data_dir))
    return estimates.distinct_customers(
        Warehouse.fresh(spark).publish("customer_sketches", sketches)
    )


def approx_charge_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate charge and tenure quantiles for churned and retained customers in each month."""
    return estimates.estimate_quantiles(read_facts(spark, data_dir))
