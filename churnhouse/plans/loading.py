"""Jobs that load the staging and fact tables."""

import datetime
from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    struct,
)

from churnhouse.functions.dates import date_key
from churnhouse.functions.ratios import money_sum
from churnhouse.model import (
    DIM_CUSTOMER,
    DIM_TIME,
    FACT,
    FOREIGN_KEYS,
    OBSERVATION_COLUMNS,
    STAGING,
)
from churnhouse.plans.inputs import (
    copy_stored_tables,
    read_core,
    read_core_or_fallback,
    read_facts,
    read_workbooks,
)
from churnhouse.quality.reconciliation import compute_control_totals
from churnhouse.reports.kpis import MONTH, aggregate_totals, with_rates
from churnhouse.sources.database import Database
from churnhouse.sources.extracts import Sources, read_fallback, read_sources, read_table
from churnhouse.warehouse import deliveries, monthly, publishing
from churnhouse.warehouse.facts import append_facts, remove_copies, with_dimension_keys
from churnhouse.warehouse.kpi_view import query_kpi_view
from churnhouse.warehouse.promotion import (
    backfill_keys,
    promote,
    promote_appending,
    read_star,
)
from churnhouse.warehouse.staging import STAGED_COLUMNS, clean, stage, append_to_staging
from churnhouse.warehouse.store import Warehouse

_YEAR_END_RUNS = (datetime.date(2023, 12, 31), datetime.date(2024, 12, 31))
_FOREIGN_KEYS = ("geo_sk", "population_sk", "service_sk")


def run_etl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage each dealer delivery's core or fallback workbook in a new warehouse and return the staged rows."""
    warehouse = Warehouse.fresh(spark)
    deliveries.stage_workbooks(warehouse, read_workbooks(spark, data_dir))
    return warehouse.read(STAGING).selectExpr(
        "delivery_id", "int(row_id) AS row_no", "source_name", *STAGED_COLUMNS
    )


def stage_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and stage the core extract, quarantine rows that do not fit the schema, and return the staged rows."""
    warehouse = Warehouse.fresh(spark)
    stage(warehouse, read_core(spark, data_dir))
    return warehouse.read(STAGING).select("row_id", *STAGED_COLUMNS)


def source_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cleaned core rows, using the fallback extract for load dates missing from core."""
    return clean(read_core_or_fallback(spark, data_dir)).select(
        "source_name", "row_id", *STAGED_COLUMNS
    )


def promote_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the core extract, promote it to a star schema, and return the facts joined to their dimensions."""
    return _read_facts_with_dimensions(_build_promoted_warehouse(spark, data_dir))


def promote_star_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Promote like `promote_star`, but look up location and services as of each fact's load date."""
    return _read_facts_with_dimensions(
        _build_promoted_warehouse(spark, data_dir, as_of=True), *_FOREIGN_KEYS
    )


def promote_star_ignoring_case(spark: SparkSession, data_dir: str) -> DataFrame:
    """Promote like `promote_star`, but ignore case and accents when matching natural keys."""
    return _read_facts_with_dimensions(
        _build_promoted_warehouse(spark, data_dir, ignore_case=True),
        "customer_sk",
        *_FOREIGN_KEYS
    )


def backfill_fact_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill missing location and service keys in the stored facts and return them with dimension attributes."""
    warehouse = copy_stored_tables(spark, data_dir, DIM_CUSTOMER, FACT)
    backfill_keys(warehouse, read_sources(spark, data_dir))
    dim_columns = (
        "state",
        "city",
        "zip_code",
        "population",
        "internet_service",
        "contract",
    )
    return read_star(warehouse, *dim_columns).select(
        "fact_sk", *FOREIGN_KEYS, *dim_columns, *OBSERVATION_COLUMNS
    )


def load_all_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load portal uploads, workbooks and extracts into one warehouse and return control totals by date and channel.

    Workbooks and extracts are loaded twice to exercise idempotency.
    """
    warehouse = Warehouse.fresh(spark)
    workbooks = read_workbooks(spark, data_dir)
    deliveries.load_star(warehouse, data_dir, deliveries.UPLOADS)
    for _ in range(2):
        deliveries.load_star(warehouse, workbooks)
        monthly.load(warehouse, read_core_or_fallback(spark, data_dir), Sources())
    return compute_control_totals(warehouse.read(FACT), "date_sk", "channel")


def publish_warehouse(
    spark: SparkSession, data_dir: str, url: str | None = None
) -> DataFrame:
    """Publish the star schema to the database at the JDBC `url`, or to an embedded database by default.

    The latest date is published twice to exercise idempotency. Returns the database's KPI view with monthly counts
    of staged rows and distinct dimension keys referenced by the facts.
    """
    database = Database(url) if url else Database.embedded(spark)
    warehouse = _build_promoted_warehouse(spark, data_dir)
    dates = sorted(warehouse.partitions(STAGING))
    for batch_dates in (dates[:-1], dates[-1:], dates[-1:]):
        publishing.publish_star(warehouse, database, batch_dates)

    # The time dimension has one row per load date, so it is small enough to broadcast.
    months = broadcast(database.read(spark, DIM_TIME).select("date_sk", *MONTH))
    staged_by_month, facts_by_month = (
        database.read(spark, table).join(months, "date_sk").groupBy(*MONTH)
        for table in (publishing.PUBLISHED_STAGING, publishing.PUBLISHED_FACT)
    )
    key_counts = facts_by_month.agg(
        *(
            count_distinct(key).alias(key.replace("_sk", "_keys"))
            for key in FOREIGN_KEYS
        )
    )
    counts = staged_by_month.agg(count("*").alias("staged_rows")).join(
        key_counts, list(MONTH)
    )
    return database.read(spark, publishing.PUBLISHED_KPIS).join(counts, list(MONTH))


def workbooks_to_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all dealer workbooks into a star schema and return monthly KPIs by gender, state and contract."""
    warehouse = Warehouse.fresh(spark)
    deliveries.load_star(warehouse, read_workbooks(spark, data_dir))
    group_columns = (*MONTH, "gender", "state", "contract")
    return with_rates(
        aggregate_totals(read_star(warehouse, *group_columns), group_columns)
    )


def incremental_monthly_load(
    spark: SparkSession, data_dir: str, dates: Collection[datetime.date] | None = None
) -> DataFrame:
    """Apply pending loads to the stored warehouse and return its KPI view with new customer counts."""
    warehouse = copy_stored_tables(spark, data_dir, DIM_CUSTOMER, DIM_TIME, FACT)
    is_new = col("customer_sk") > warehouse.highest_key(DIM_CUSTOMER)
    sources = Sources(demographics=read_table(spark, data_dir, "demographics_extract"))
    load_result = monthly.load(
        warehouse, read_core_or_fallback(spark, data_dir), sources, dates
    )

    period = struct(*MONTH).alias("period")
    new_facts = warehouse.read(FACT, load_result.dates).filter(is_new)
    date_counts = (
        new_facts.groupBy("customer_sk")
        .agg(F.min("date_sk").alias("date_sk"))
        .groupBy("date_sk")
        .count()
    )
    counts_with_month = date_counts.join(warehouse.read(DIM_TIME), "date_sk")
    new_customer_counts = counts_with_month.groupBy(period).agg(
        F.sum("count").alias("new_customers")
    )
    report = (
        query_kpi_view(warehouse)
        .select("*", period)
        .join(new_customer_counts, "period", "left")
    )
    return report.drop("period").fillna({"new_customers": 0}).orderBy(*MONTH)


def append_mode_promotion(
    spark: SparkSession,
    data_dir: str,
    run_dates: Sequence[datetime.date] = _YEAR_END_RUNS,
) -> DataFrame:
    """Load in append mode, promoting the entire staging table under each run date, and return the KPI view.

    Each run stages the rows loaded since the previous run. The final run stages all remaining rows.
    """
    warehouse = Warehouse.fresh(spark)
    pending = read_core(spark, data_dir)
    for run_date in run_dates:
        in_batch = (
            lit(True) if run_date == run_dates[-1] else col("load_date") <= run_date
        )
        append_to_staging(warehouse, pending.filter(in_batch))
        promote_appending(warehouse, Sources(), run_date)
        pending = pending.filter(~in_batch)
    return query_kpi_view(warehouse)


def reload_one_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the core extract, reload the latest shared date from the fallback extract, and return totals by date."""
    warehouse = Warehouse.fresh(spark)
    core = read_core(spark, data_dir)
    fallback = read_fallback(spark, data_dir)
    promote(warehouse, Sources(), stage(warehouse, core).dates)
    shared_dates = (
        fallback.select("load_date")
        .distinct()
        .intersect(core.select("load_date").distinct())
    )
    target_date = shared_dates.agg(F.max("load_date")).first()[0]
    if target_date is not None:
        monthly.reload_date(warehouse, target_date, fallback, Sources())
    is_reloaded = col("date_sk").eqNullSafe(date_key(lit(target_date).cast("date")))
    totals = (
        warehouse.read(FACT)
        .groupBy("date_sk")
        .agg(count("*").alias("fact_rows"), *_churn_and_charge_aggs())
    )
    return totals.withColumn("reloaded", is_reloaded)


def resume_interrupted_promotion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Promote half of the staged dates, resume from the persisted state, and return control totals by date."""
    partial_warehouse = copy_stored_tables(spark, data_dir, DIM_CUSTOMER)
    core = read_core(spark, data_dir)
    is_new = col("customer_sk") > partial_warehouse.highest_key(DIM_CUSTOMER)
    sources = Sources(
        customers=core, demographics=read_table(spark, data_dir, "demographics_extract")
    )
    dates = sorted(stage(partial_warehouse, core).dates)
    promote(partial_warehouse, sources, dates[: len(dates) // 2])

    warehouse = Warehouse(spark, partial_warehouse.location)
    promote(warehouse, sources)
    return compute_control_totals(
        warehouse.read(FACT), "date_sk", new_customers=count_if(is_new)
    )


def load_fact_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the core extract to the stored facts using only existing customer keys, and return the new facts."""
    warehouse = copy_stored_tables(spark, data_dir, FACT)
    is_new = col("fact_sk") > warehouse.highest_key(FACT)
    customer_keys = read_table(spark, data_dir, "stored_customers").select(
        "customer_id", "customer_sk"
    )
    append_facts(
        warehouse,
        with_dimension_keys(read_facts(spark, data_dir), customer_keys),
        strict=False,
    )
    return (
        warehouse.read(FACT)
        .filter(is_new)
        .select("row_id", "fact_sk", *FOREIGN_KEYS, *OBSERVATION_COLUMNS)
    )


def remove_duplicate_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the stored facts after a repeated promotion and return them with counts of removed duplicates."""
    warehouse = copy_stored_tables(spark, data_dir, FACT)
    duplicate_counts = remove_copies(warehouse)
    deduplicated = warehouse.read(FACT).select(
        "fact_sk", "customer_sk", "date_sk", *OBSERVATION_COLUMNS
    )
    return deduplicated.join(duplicate_counts, "fact_sk", "left").fillna(
        {"removed_copies": 0}
    )


def _build_promoted_warehouse(
    spark: SparkSession, data_dir: str, **match_options: bool
) -> Warehouse:
    warehouse = Warehouse.fresh(spark)
    sources = read_sources(spark, data_dir)
    stage(warehouse, sources.core.drop("notes"))
    promote(warehouse, sources, **match_options)
    return warehouse


def _read_facts_with_dimensions(warehouse: Warehouse, *keys: str) -> DataFrame:
    location_columns = ("state", "city", "zip_code", "latitude", "population")
    dim_columns = (
        "d_date",
        "customer_id",
        "gender",
        *location_columns,
        "online_security",
        "contract",
    )
    return read_star(warehouse, *dim_columns).select(
        "row_id", "fact_sk", *keys, *dim_columns, *OBSERVATION_COLUMNS
    )


def _churn_and_charge_aggs() -> tuple[Column, Column]:
    return F.sum("churn_flag").alias("churned_rows"), money_sum(
        "monthly_charges"
    ).alias("monthly_sum")
