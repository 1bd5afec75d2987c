"""Customer lifecycle reports: cohorts, subscription spells, survival and lifetime value."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    expr,
    first,
    lag,
    when,
    zeroifnull,
)

from churnhouse.functions.dates import calendar_months_between
from churnhouse.functions.ratios import money_sum, percent
from churnhouse.operators.dedupe import last_per_key
from churnhouse.operators.numbering import number_rows, with_running_product
from churnhouse.reports.snapshots import (
    customer_window,
    latest_snapshots,
    loaded_months,
    monthly_snapshots,
    materialize_snapshots,
)


def cohort_retention(facts: DataFrame) -> DataFrame:
    """Return retention per cohort (month first seen) and loaded month, including months with no active customers."""
    is_active = col("churn_flag") == 0
    cohort_keys = ["cohort_month", "month_start"]
    snapshots = materialize_snapshots(facts, ["monthly_charges", "churn_flag"])
    cohort_totals = (
        snapshots.withColumn(
            "cohort_month", first("month_start").over(customer_window())
        )
        .groupBy(*cohort_keys)
        .agg(
            count("*").alias("seen"),
            count_if(is_active).alias("active"),
            money_sum(when(is_active, col("monthly_charges"))).alias("charges"),
        )
    )
    # The grid pairs each loaded month with itself and every earlier one, so the number of months bounds its size.
    cohort_months = (
        collect_list("month_start").over(Window.orderBy("month_start")).alias("months")
    )
    grid = loaded_months(snapshots).select("month_start", cohort_months)
    joined = grid.select(explode("months").alias("cohort_month"), "month_start").join(
        cohort_totals, cohort_keys, "left"
    )
    cohort_size = first("seen").over(
        Window.partitionBy("cohort_month").orderBy("month_start")
    )
    report = joined.select(
        *cohort_keys,
        calendar_months_between(*cohort_keys).alias("months_since"),
        cohort_size.alias("cohort_size"),
        zeroifnull("active").alias("active_customers"),
        zeroifnull("charges").alias("active_charges"),
    )
    retention_pct = percent(col("active_customers"), col("cohort_size"))
    return report.filter("cohort_size IS NOT NULL").withColumn(
        "retention_pct", retention_pct
    )


def subscription_spells(facts: DataFrame) -> DataFrame:
    """Split each customer's snapshots into spells after every churn, and compute the gap in months between spells."""
    prior_churns = F.sum("churn_flag").over(customer_window()) - col("churn_flag")
    spells = (
        monthly_snapshots(facts, ["monthly_charges", "churn_flag"])
        .withColumn("spell_no", (prior_churns + 1).cast("int"))
        .groupBy("customer_id", "spell_no")
        .agg(
            F.min("month_start").alias("first_month"),
            F.max("month_start").alias("last_month"),
            count("*").alias("snapshots"),
            money_sum("monthly_charges").alias("billed"),
            (F.max("churn_flag") == 1).alias("ended_in_churn"),
        )
    )
    previous_end = lag("last_month").over(
        Window.partitionBy("customer_id").orderBy("spell_no")
    )
    return spells.withColumn(
        "months_away", calendar_months_between(previous_end, "first_month")
    )


def winback_rates(facts: DataFrame, horizons: Sequence[int] = (3, 6, 12)) -> DataFrame:
    """Return each month's churned customer count and the percentage reactivated within each horizon, in months.

    A customer is reactivated at their next active snapshot; another churned snapshot does not count. A rate is null
    until its horizon has elapsed, as it would otherwise be understated for recent months.
    """
    snapshots = materialize_snapshots(facts, ["churn_flag"])
    lookahead_window = Window.partitionBy("customer_id").orderBy(desc("month_start"))
    next_active_month = F.min(when(col("churn_flag") == 0, col("month_start"))).over(
        lookahead_window
    )
    churn_events = snapshots.withColumn(
        "away", calendar_months_between("month_start", next_active_month)
    ).filter("churn_flag = 1")
    latest_month = F.max("month_start").over(Window.partitionBy())
    elapsed = loaded_months(snapshots).select(
        "month_start",
        calendar_months_between("month_start", latest_month).alias("elapsed"),
    )
    churn_count = count("*")
    gap_months = col("away")
    rates = (
        when(
            col("elapsed") >= horizon,
            percent(count_if(gap_months <= horizon), churn_count),
        ).alias(f"within_{horizon}_pct")
        for horizon in horizons
    )
    return (
        churn_events.join(broadcast(elapsed), "month_start")
        .groupBy("month_start", "elapsed")
        .agg(churn_count.alias("churned"), count(gap_months).alias("won_back"), *rates)
        .drop("elapsed")
    )


def survival_curve(facts: DataFrame) -> DataFrame:
    """Return the churn `hazard` at, and probability of `survival` beyond, each month of tenure per contract."""
    life_table = (
        monthly_snapshots(facts, ["contract", "tenure_months", "churn_flag"])
        .groupBy("contract", "tenure_months")
        .agg(count("*").alias("at_risk"), F.sum("churn_flag").alias("churned"))
        .withColumn("hazard", expr("churned / at_risk"))
    )
    return with_running_product(
        life_table, ["contract"], "tenure_months", expr("1 - hazard"), "survival"
    )


def value_deciles(facts: DataFrame) -> DataFrame:
    """Split customers into exact deciles by descending lifetime charges, and return each decile's churn and value."""
    customers = latest_snapshots(facts, ["total_charges", "churn_flag"])
    ranked, customer_count = number_rows(
        customers, [desc("total_charges"), "customer_id"], "ahead", start=0
    )
    deciles = ranked.groupBy(
        expr(f"int(1 + 10 * ahead div {max(customer_count, 1)}) AS decile")
    ).agg(
        count("*").alias("customers"),
        F.sum("churn_flag").alias("churned"),
        F.min("total_charges").alias("min_value"),
        F.max("total_charges").alias("max_value"),
        money_sum("total_charges").alias("value_sum"),
    )
    total_value = F.sum("value_sum").over(Window.partitionBy())
    return deciles.withColumn("value_share_pct", percent(col("value_sum"), total_value))


def customer_mart(facts: DataFrame, *profiles: DataFrame) -> DataFrame:
    """Return one wide row per customer with history aggregates, the latest snapshot and each profile's columns."""
    snapshot_cols = ["monthly_charges", "tenure_months", "churn_flag", "contract"]
    history_aggs = {
        "first_month": F.min("month_start"),
        "last_month": F.max("month_start"),
        "months_seen": count("*"),
        "billed": money_sum("monthly_charges"),
        "times_churned": F.sum("churn_flag"),
    }
    snapshots = monthly_snapshots(facts, snapshot_cols).drop("row_id", "fact_rows")
    latest = last_per_key(snapshots, ["customer_id"], ["month_start"], **history_aggs)
    mart = latest.select("customer_id", *history_aggs, *snapshot_cols)
    for profile in profiles:
        mart = mart.join(profile, "customer_id", "left")
    return mart
