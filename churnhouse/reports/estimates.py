"""Approximate reports from mergeable sketches, which shuffle a few kilobytes per task and month, not the facts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    date_format,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    lit,
    percentile_approx,
    when,
    xxhash64,
)

from churnhouse.functions.dates import month_start
from churnhouse.model import MEASURES
from churnhouse.reports.kpis import MONTH, with_month

# 2^14 HyperLogLog registers give a standard error of 0.8%.
_SKETCH_BITS = 14
# A quantile's rank error is at most the group size divided by this value.
_ACCURACY = 1000
_PERCENTILES = (10, 50, 90, 99)


def build_monthly_customer_sketches(facts: DataFrame) -> DataFrame:
    """Return each month's `fact_rows` count and HyperLogLog sketches of all customers and of churned customers."""
    # Hash the ids first, because sketches ignore empty strings and those are valid ids here.
    customer_hash = when(isnotnull("customer_id"), xxhash64("customer_id"))
    return facts.groupBy(month_start("load_date").alias("month_start")).agg(
        count("*").alias("fact_rows"),
        hll_sketch_agg(customer_hash, _SKETCH_BITS).alias("customers"),
        hll_sketch_agg(when(col("churn_flag") == 1, customer_hash), _SKETCH_BITS).alias(
            "churned_customers"
        ),
    )


def distinct_customers(sketches: DataFrame) -> DataFrame:
    """Merge the sketches to estimate distinct total and churned customers per month, quarter, year and overall."""
    periods = [
        date_format("month_start", pattern)
        for pattern in ("yyyy-MM", "yyyy-'Q'Q", "yyyy")
    ]
    sketch_cols = ("customers", "churned_customers")
    estimates = (
        hll_sketch_estimate(hll_union_agg(name)).alias(name) for name in sketch_cols
    )
    return (
        sketches.withColumn("period", explode(array(*periods, lit("all"))))
        .groupBy("period")
        .agg(F.sum("fact_rows").alias("fact_rows"), *estimates)
    )


def estimate_quantiles(facts: DataFrame) -> DataFrame:
    """Estimate p10, p50, p90 and p99 of each measure per month and churn flag. Each estimate is an observed value."""
    probabilities = [percentile / 100 for percentile in _PERCENTILES]
    quantiles = (
        percentile_approx(col(name).cast("double"), probabilities, _ACCURACY).alias(
            name
        )
        for name in MEASURES
    )
    aggregated = (
        with_month(facts)
        .groupBy(*MONTH, "churn_flag")
        .agg(count("*").alias("fact_rows"), *quantiles)
    )
    unpivoted = aggregated.unpivot(
        [*MONTH, "churn_flag", "fact_rows"], list(MEASURES), "measure", "quantiles"
    )
    percentile_exprs = (
        f"CAST(quantiles[{i}] AS decimal(12,2)) AS p{pct}"
        for i, pct in enumerate(_PERCENTILES)
    )
    return unpivoted.selectExpr(
        *MONTH, "churn_flag", "measure", "fact_rows", *percentile_exprs
    )
