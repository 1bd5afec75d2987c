"""Customer and revenue changes between consecutive loaded months."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    expr,
    inline,
    isnotnull,
    lit,
    struct,
    when,
)

from churnhouse.functions.ratios import money_sum, percent, rounded_ratio
from churnhouse.model import PLAN_COLUMNS
from churnhouse.reports.snapshots import snapshots_with_neighbours

_TRACKED_COLUMNS = ("monthly_charges", "contract", "churn_flag")


def retention(facts: DataFrame) -> DataFrame:
    """Count each month's active customers that are retained, churned or missing in the next loaded month."""
    conditions = {
        "active_customers": "true",
        "retained": "after.churn_flag = 0",
        "churned": "after.churn_flag = 1",
        "vanished": "after IS NULL",
    }
    return (
        snapshots_with_neighbours(facts, ["churn_flag"])
        .filter("next_month IS NOT NULL")
        .groupBy("month_start", "next_month")
        .agg(
            *(
                expr(f"count_if(churn_flag = 0 AND {condition}) AS {name}")
                for name, condition in conditions.items()
            )
        )
        .withColumn("retention_pct", percent(col("retained"), col("active_customers")))
    )


def revenue_bridge(facts: DataFrame) -> DataFrame:
    """Break down the change in active customers' monthly charges since the previous loaded month.

    closing = opening + acquired + returned + expansion - contraction - churned - vanished
    """
    fee = col("monthly_charges")
    fee_change = expr("monthly_charges - before.monthly_charges")
    current_month = col("month_start")
    next_month = col("next_month")
    # Each line item is (reporting month, filter on active snapshots, amount).
    line_items = {
        "opening": (next_month, "true", fee),
        "acquired": (current_month, "NOT seen_before", fee),
        "returned": (
            current_month,
            "seen_before AND before.churn_flag IS DISTINCT FROM 0",
            fee,
        ),
        "expansion": (
            current_month,
            "before.churn_flag = 0 AND monthly_charges > before.monthly_charges",
            fee_change,
        ),
        "contraction": (
            current_month,
            "before.churn_flag = 0 AND monthly_charges < before.monthly_charges",
            -fee_change,
        ),
        "churned": (next_month, "after.churn_flag = 1", fee),
        "vanished": (next_month, "after IS NULL", fee),
        "closing": (current_month, "true", fee),
    }
    monthly_sums = (
        snapshots_with_neighbours(facts, ["monthly_charges", "churn_flag"])
        .groupBy("previous_month", "month_start", "next_month")
        .agg(
            *(
                F.sum(when(expr(f"churn_flag = 0 AND {condition}"), amount)).alias(name)
                for name, (_, condition, amount) in line_items.items()
            )
        )
    )
    exploded_months = expr(
        "explode(array_compact(array(nvl2(previous_month, month_start, NULL), next_month)))"
    )
    report_month = col("report_month")
    totals = (
        money_sum(when(month == report_month, col(name))).alias(name)
        for name, (month, *_) in line_items.items()
    )
    return (
        monthly_sums.withColumn("report_month", exploded_months)
        .groupBy(report_month.alias("month_start"))
        .agg(*totals)
    )


def build_change_feed(facts: DataFrame) -> DataFrame:
    """Return the customers `added`, `removed` or `changed` since the previous loaded month, with old and new values."""
    current = struct(*_TRACKED_COLUMNS)
    previous = when(
        isnotnull("before"), struct(*(f"before.{name}" for name in _TRACKED_COLUMNS))
    )
    # Emit an upsert if a snapshot differs from the previous month, and a delete if the customer is missing in the next.
    upsert_event = when(
        isnotnull("previous_month") & ~previous.eqNullSafe(current),
        struct("month_start", previous.alias("old"), current.alias("new")),
    )
    delete_event = when(
        expr("next_month IS NOT NULL AND after IS NULL"),
        struct(
            col("next_month").alias("month_start"),
            current.alias("old"),
            lit(None).alias("new"),
        ),
    )
    changes = snapshots_with_neighbours(facts, _TRACKED_COLUMNS).select(
        "customer_id", inline(array(upsert_event, delete_event))
    )
    return changes.filter("month_start IS NOT NULL").selectExpr(
        "month_start",
        "customer_id",
        "CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed' ELSE 'changed' END AS change_type",
        *(
            f"{prefix}.{name} AS {prefix}_{name}"
            for name in _TRACKED_COLUMNS
            for prefix in ("old", "new")
        ),
    )


def price_move(
    old_fee: Column, new_fee: Column, max_small_rise_ratio: Decimal = Decimal("1.05")
) -> Column:
    """Classify the change between two fees. Return null if either is 0, which may be a cleaned invalid value."""
    category = (
        when(new_fee < old_fee, "cut")
        .when(new_fee == old_fee, "same")
        .when(new_fee <= old_fee * lit(max_small_rise_ratio), "small_rise")
        .otherwise("large_rise")
    )
    return when((old_fee > 0) & (new_fee > 0), category)


def churn_after_price_change(facts: DataFrame) -> DataFrame:
    """Return churn in the next loaded month, grouped by contract and the `price_move` between two active months."""
    return (
        snapshots_with_neighbours(facts, _TRACKED_COLUMNS)
        .withColumn(
            "price_move",
            price_move(col("before.monthly_charges"), col("monthly_charges")),
        )
        .filter(
            "before.churn_flag = 0 AND churn_flag = 0 AND after IS NOT NULL AND price_move IS NOT NULL"
        )
        .groupBy("contract", "price_move")
        .agg(count("*").alias("cases"), F.sum("after.churn_flag").alias("churned"))
        .withColumn("churn_rate_pct", percent(col("churned"), col("cases")))
    )


def plan_migrations(facts: DataFrame) -> DataFrame:
    """Aggregate active customers' plan changes between consecutive loaded months by column, old value and new value.

    `avg_fee_change` covers migrations where both the old and new fee are positive. `churn_rate_pct` is measured in the
    next loaded month, over the migrations that have a snapshot in that month (counted in `followed`).
    """
    snapshots = snapshots_with_neighbours(
        facts, ["monthly_charges", "churn_flag", *PLAN_COLUMNS]
    )
    stack_args = ", ".join(f"'{name}', before.{name}, {name}" for name in PLAN_COLUMNS)
    transitions = snapshots.filter(
        "before.churn_flag = 0 AND churn_flag = 0"
    ).selectExpr(
        f"stack({len(PLAN_COLUMNS)}, {stack_args}) AS (plan_column, old_value, new_value)",
        "nullifzero(monthly_charges) - nullifzero(before.monthly_charges) AS fee_change",
        "after.churn_flag AS churned_next",
    )
    return (
        transitions.filter("old_value != new_value")
        .groupBy("plan_column", "old_value", "new_value")
        .agg(
            count("*").alias("moves"),
            rounded_ratio(F.sum("fee_change"), count("fee_change"), digits=10).alias(
                "avg_fee_change"
            ),
            count("churned_next").alias("followed"),
            percent(F.sum("churned_next"), count("churned_next")).alias(
                "churn_rate_pct"
            ),
        )
    )
