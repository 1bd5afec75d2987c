"""Expected remaining lifetime value of active customers, used to rank retention offers."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    coalesce,
    col,
    desc,
    explode,
    expr,
    lead,
    lit,
    min_by,
    product,
    transform,
    try_divide,
    zeroifnull,
)

from churnhouse.models import risk
from churnhouse.models.categorical import CategoricalModel
from churnhouse.operators.numbering import number_rows


def expected_lifetime_value(
    snapshots: DataFrame,
    model: CategoricalModel,
    horizon_months: int = 60,
    annual_discount_rate: float = 0.1,
) -> DataFrame:
    """Estimate the value over the next `horizon_months` of each customer active in the last loaded month.

    Assumes that customers keep their plan and fee as their tenure grows, and pay for the month in which they churn.
    Churn risk changes only when the effect of a recent price change expires or they enter another tenure band. Each
    customer is therefore scored once per constant-risk period, whose months are summed as a geometric series.

    Args:
        snapshots: The result of `risk.active_snapshots`.
        model: The result of `risk.train`.
        horizon_months: The forecast horizon in months.
        annual_discount_rate: The annual rate used to discount future revenue to present value.

    Returns:
        Per `customer_id`: the `monthly_fee`, the `risk` of churning next month, the `expected_months` still billed,
        their discounted `expected_revenue`, the `revenue_at_risk` that preventing a churn next month would be expected
        to save, and `offer_rank`, which ranks customers by descending `revenue_at_risk`.
    """
    current = snapshots.filter("months_after = 0")
    band_changes = transform(
        lit(list(risk.TENURE_EDGES)), lambda edge: edge - col("tenure_months")
    )
    starts = F.filter(
        array_union(lit([0, 1]), band_changes),
        lambda month: month.between(0, horizon_months - 1),
    )
    projected_features = {
        "tenure_months": expr("bigint(tenure_months) + start"),
        "price_move": expr("IF(start = 0, price_move, 'same')"),
    }
    periods = risk.score(
        current.withColumn("start", explode(starts)).withColumns(projected_features),
        model,
    )

    period_window = Window.partitionBy("customer_id").orderBy("start")
    retention = 1 - col("risk")
    length = col("length")
    periods = periods.withColumn(
        "length", lead("start", 1, horizon_months).over(period_window) - col("start")
    )
    preceding_window = period_window.rowsBetween(Window.unboundedPreceding, -1)
    periods = periods.withColumn(
        "reached", coalesce(product(retention**length).over(preceding_window), lit(1.0))
    )

    discount = lit((1 + annual_discount_rate) ** (-1 / 12))
    discounted = (
        col("reached")
        * discount ** (col("start") + 1)
        * _geometric_sum(retention * discount, length)
    )
    customers = periods.groupBy(
        "customer_id", zeroifnull("fee").cast("decimal(10,2)").alias("monthly_fee")
    ).agg(
        min_by("risk", "start").alias("risk"),
        F.sum(col("reached") * _geometric_sum(retention, length)).alias(
            "expected_months"
        ),
        F.sum(discounted).alias("discounted_months"),
    )
    fee = col("monthly_fee")
    months = col("discounted_months")
    future_revenue_if_retained = zeroifnull(
        try_divide(fee * (months - discount), retention)
    )
    revenue_columns = {
        "expected_revenue": fee * months,
        "revenue_at_risk": col("risk") * future_revenue_if_retained,
    }
    revenue = customers.withColumns(
        {name: amount.cast("decimal(14,2)") for name, amount in revenue_columns.items()}
    )
    ranked, _ = number_rows(
        revenue.drop("discounted_months"),
        [desc("revenue_at_risk"), "customer_id"],
        "offer_rank",
    )
    return ranked


def _geometric_sum(ratio: Column, num_terms: Column) -> Column:
    return coalesce(try_divide(1 - ratio**num_terms, 1 - ratio), num_terms)
