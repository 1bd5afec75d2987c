"""Monthly churn KPIs and other reports that depend only on the facts.

Facts are assigned to months by `load_date`. The KPIs count facts, not distinct customers, so duplicate rows and rows
with a null id are included.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, lag, lit, month, when, year

from churnhouse.functions.dates import is_late
from churnhouse.functions.ratios import money_sum, percent, rounded_ratio

MONTH = ("year", "month")
# Additive measures from which the KPIs can be derived at any coarser grain.
TOTALS = ("churned_customers", "total_customers", "charges")


def with_month(facts: DataFrame) -> DataFrame:
    """Add the `year` and `month` of `load_date`."""
    return facts.withColumns({"year": year("load_date"), "month": month("load_date")})


def aggregate_totals(
    facts: DataFrame, keys: Sequence[Column | str], *extra_aggs: Column
) -> DataFrame:
    """Group facts by `keys` and compute `TOTALS` and any extra aggregates."""
    # Summing integer cents is several times faster than summing decimals, and supports totals up to 9e16 per group.
    charges_expr = (
        "CAST(sum(bigint(monthly_charges * 100)) * 0.01 AS decimal(24,2)) AS charges"
    )
    agg_exprs = (
        "sum(churn_flag) AS churned_customers",
        "count(*) AS total_customers",
        charges_expr,
    )
    return facts.groupBy(*keys).agg(*map(expr, agg_exprs), *extra_aggs)


def roll_up_totals(grouped_totals: GroupedData, *extra_aggs: Column) -> DataFrame:
    """Roll up `TOTALS` to a coarser grain."""
    counts = (
        F.sum(name).alias(name) for name in ("churned_customers", "total_customers")
    )
    return grouped_totals.agg(
        *counts, money_sum("charges").alias("charges"), *extra_aggs
    )


def with_rates(group_totals: DataFrame) -> DataFrame:
    """Convert `TOTALS` into the four KPI columns, preserving the order of the other columns."""
    count = col("total_customers")
    rates = [
        percent(col("churned_customers"), count).alias("churn_rate_pct"),
        rounded_ratio(col("charges"), count, digits=10).alias("avg_monthly_charges"),
    ]
    columns = group_totals.columns
    charges_index = columns.index("charges")
    return group_totals.select(
        *columns[:charges_index], *rates, *columns[charges_index + 1 :]
    )


def kpis_by(facts: DataFrame, *keys: Column | str) -> DataFrame:
    """Return churned and total customers, churn rate and average monthly charge per month and `keys`."""
    return with_rates(aggregate_totals(with_month(facts), [*MONTH, *keys]))


def monthly_kpis(facts: DataFrame) -> DataFrame:
    """Return the KPIs of each month that has facts, in ascending order."""
    # There is only one row per month, so sort in a single partition to avoid a second shuffle.
    return kpis_by(facts).coalesce(1).orderBy(*MONTH)


def churn_trend(facts: DataFrame, periods: int = 3) -> DataFrame:
    """Return each loaded month's churn rate, change from the previous one, and moving average over `periods` rows."""
    # The unpartitioned window is safe because it holds only one row per month.
    month_window = Window.orderBy(*MONTH)
    rate = col("churn_rate_pct")
    rolling_window = month_window.rowsBetween(1 - periods, Window.currentRow)
    return kpis_by(facts).select(
        *MONTH,
        rate,
        (rate - lag(rate).over(month_window)).cast("decimal(9,2)").alias("rate_change"),
        rounded_ratio(
            F.sum(rate).over(rolling_window),
            F.count(rate).over(rolling_window),
            digits=9,
        ).alias(f"rate_mean_{periods}"),
    )


def sum_churned_charges(charge_col: str) -> Column:
    """Sum a charge column over the churned facts."""
    return money_sum(when(col("churn_flag") == 1, col(charge_col)))


def revenue_lost(facts: DataFrame) -> DataFrame:
    """Return each month's churned amount, total amount and percentage lost, for both monthly and lifetime charges."""
    agg_exprs = []
    for prefix, charge_col in (
        ("monthly", "monthly_charges"),
        ("lifetime", "total_charges"),
    ):
        lost = sum_churned_charges(charge_col)
        total = money_sum(charge_col)
        metrics = {"lost": lost, "all": total, "lost_pct": percent(lost, total)}
        agg_exprs += [
            metric.alias(f"{prefix}_{name}") for name, metric in metrics.items()
        ]
    return with_month(facts).groupBy(*MONTH).agg(*agg_exprs)


def compute_restatement(facts: DataFrame) -> DataFrame:
    """Compare each month's churn before and after including late-arriving facts."""
    agg_exprs = []
    for prefix, condition in (
        ("first", ~is_late("received_at", "load_date")),
        ("final", lit(True)),
    ):
        total = count_if(condition)
        churned = count_if(condition & (col("churn_flag") == 1))
        metrics = {
            "total": total,
            "churned": churned,
            "rate_pct": percent(churned, total),
        }
        agg_exprs += [
            metric.alias(f"{prefix}_{name}") for name, metric in metrics.items()
        ]
    return (
        with_month(facts)
        .groupBy(*MONTH)
        .agg(*agg_exprs, F.max("received_at").alias("last_received_at"))
    )
