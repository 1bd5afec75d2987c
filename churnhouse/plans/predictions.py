"""Forecasting and machine learning jobs based on customer history."""

from pyspark.sql import DataFrame, SparkSession

from churnhouse.models import fees, forecast, lifetime, risk, segments
from churnhouse.plans.inputs import read_core, read_facts
from churnhouse.reports.snapshots import latest_snapshots
from churnhouse.scratch import materialize, new_scratch_path
from churnhouse.sources.extracts import read_table


def forecast_subscriber_base(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast active customers by contract for the next twelve months from observed transition and churn rates."""
    return forecast.forecast_customer_base(read_facts(spark, data_dir))


def churn_risk_model(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Train a next-month churn model on earlier months, save it, and backtest it on the last four months."""
    return risk.backtest(
        _materialize_active_snapshots(spark, data_dir),
        model_dir or new_scratch_path(spark, "risk-model"),
    )


def expected_lifetime_value(
    spark: SparkSession, data_dir: str, horizon_months: int = 60
) -> DataFrame:
    """Predict the remaining lifetime and revenue of active customers and rank them for retention offers."""
    snapshots = _materialize_active_snapshots(spark, data_dir)
    return lifetime.expected_lifetime_value(
        snapshots, risk.train(snapshots), horizon_months
    )


def cluster_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into five segments by their latest tenure and charges instead of using fixed bands."""
    return segments.segment_customers(
        latest_snapshots(read_facts(spark, data_dir), segments.SEGMENT_MEASURES)
    )


def impute_monthly_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a fee model on subscribed services to impute monthly charges that cleaning would default to zero."""
    return fees.impute_charges(
        read_core(spark, data_dir), read_table(spark, data_dir, "services_extract")
    )


def _materialize_active_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    demographics, services = (
        read_table(spark, data_dir, f"{name}_extract")
        for name in ("demographics", "services")
    )
    return materialize(
        risk.active_snapshots(read_facts(spark, data_dir), demographics, services)
    )
