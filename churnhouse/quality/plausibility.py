"""Checks for values that are valid individually but implausible compared with previous loads."""

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    expr,
    greatest,
    least,
    lit,
    nullifzero,
    sort_array,
)

from churnhouse.functions.dates import calendar_months_between
from churnhouse.functions.flags import churn_flag
from churnhouse.functions.ratios import percent
from churnhouse.reports.snapshots import snapshots_with_neighbours
from churnhouse.warehouse.staging import is_invalid


def detect_load_anomalies(
    raw_df: DataFrame, lookback_loads: int = 6, max_ratio: Decimal = Decimal("1.5")
) -> DataFrame:
    """Compare each load's row count, churn rate and invalid row rate with a baseline, so bad loads can be blocked.

    The baseline, `usual`, is the lower median of the previous `lookback_loads` loads, so one outlier does not distort
    later checks. A `value` more than `max_ratio` times higher or lower is flagged as `anomalous`.
    """
    row_count = count("*")
    measures = {
        "row_count": row_count,
        "churn_rate_pct": percent(F.sum(churn_flag(col("churn_label"))), row_count),
        "invalid_pct": percent(count_if(is_invalid()), row_count),
    }
    load_metrics = raw_df.groupBy("load_date").agg(
        *(value.cast("decimal(20,2)").alias(name) for name, value in measures.items())
    )
    lookback_window = (
        Window.partitionBy("measure")
        .orderBy("load_date")
        .rowsBetween(-lookback_loads, -1)
    )
    value, baseline = col("value"), col("usual")
    return (
        load_metrics.unpivot("load_date", list(measures), "measure", "value")
        .withColumn("usual", sort_array(collect_list(value).over(lookback_window)))
        .withColumn("usual", expr("get(usual, int((size(usual) - 1) div 2))"))
        .withColumn(
            "anomalous",
            greatest(value, baseline) > least(value, baseline) * lit(max_ratio),
        )
    )


def find_history_inconsistencies(facts: DataFrame) -> DataFrame:
    """Return snapshots that are inconsistent with the same subscription's snapshot in the previous loaded month.

    Tenure should increase by the elapsed months, and total charges should never decrease. Zeros are skipped because
    they may be invalid values that were replaced during cleaning.
    """
    elapsed_months = calendar_months_between("previous_month", "month_start").cast(
        "bigint"
    )
    expected_tenure = nullifzero("before.tenure_months") + elapsed_months
    comparison_df = (
        snapshots_with_neighbours(
            facts, ["tenure_months", "total_charges", "churn_flag"]
        )
        .filter("before.churn_flag = 0")
        .withColumns(
            {
                "expected_tenure": expected_tenure,
                "previous_total": col("before.total_charges"),
            }
        )
        .select(
            "customer_id",
            "month_start",
            "tenure_months",
            "expected_tenure",
            "total_charges",
            "previous_total",
        )
    )
    return comparison_df.selectExpr(
        "*",
        "(tenure_months > 0 AND tenure_months != expected_tenure) IS TRUE AS tenure_jumps",
        "total_charges > 0 AND total_charges < previous_total AS total_falls",
    ).filter("tenure_jumps OR total_falls")
