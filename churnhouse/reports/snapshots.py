"""Monthly snapshots: one row per customer and calendar month, which the customer-level reports build on.

A snapshot is active if its `churn_flag` is 0. Loaded months are those with at least one snapshot, and the next or
previous loaded month skips calendar months without one. A customer has at most one snapshot per month regardless of
their fact count, so per-customer window partitions are always small.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import broadcast, count, expr, isnotnull, lag, lead, struct

from churnhouse.functions.dates import month_start
from churnhouse.functions.text import fold_case
from churnhouse.model import MEASURES, PLAN_COLUMNS
from churnhouse.operators.dedupe import last_per_key
from churnhouse.scratch import materialize

SNAPSHOT_VALUES = (*MEASURES, "churn_flag", "contract")
_RECENCY_ORDER = ("load_date", "row_id")


def monthly_snapshots(
    facts: DataFrame, value_cols: Sequence[str] = SNAPSHOT_VALUES
) -> DataFrame:
    """Return the latest fact per customer and `month_start`, with `row_id`, `value_cols` and the `fact_rows` count.

    Plan columns in `value_cols` are trimmed and lowercased. Request only the columns you need, as all are shuffled.
    Precomputed warehouse snapshots can be passed as `facts` and are not deduplicated again.
    """
    if _has_snapshot_columns(facts):
        return facts.select(
            "customer_id", "month_start", "row_id", *value_cols, "fact_rows"
        )
    monthly = facts.withColumn("month_start", month_start("load_date"))
    return _get_latest_facts(
        monthly, ["customer_id", "month_start"], value_cols, fact_rows=count("*")
    )


def materialize_snapshots(facts: DataFrame, value_cols: Sequence[str]) -> DataFrame:
    """Materialize the snapshots' `value_cols` so that a report can reuse them while scanning the facts only once."""
    snapshots = monthly_snapshots(facts, value_cols).drop("row_id", "fact_rows")
    return snapshots if _has_snapshot_columns(facts) else materialize(snapshots)


def latest_snapshots(facts: DataFrame, value_cols: Sequence[str]) -> DataFrame:
    """Return the `value_cols` of each customer's latest snapshot."""
    return _get_latest_facts(facts, ["customer_id"], value_cols).drop("row_id")


def loaded_months(snapshots: DataFrame) -> DataFrame:
    """Return each loaded `month_start` with `previous_month`, `next_month` and a count of later ones, `months_after`.

    With one row per month, the result is small enough for an unpartitioned window and a broadcast join.
    """
    month_window = Window.orderBy("month_start")
    window_cols = {
        "previous_month": lag("month_start").over(month_window),
        "next_month": lead("month_start").over(month_window),
        "months_after": count("*").over(
            month_window.rowsBetween(1, Window.unboundedFollowing)
        ),
    }
    return snapshots.select("month_start").distinct().withColumns(window_cols)


def customer_window() -> WindowSpec:
    """Return a window partitioned by customer and ordered by month."""
    return Window.partitionBy("customer_id").orderBy("month_start")


def snapshots_with_neighbours(facts: DataFrame, value_cols: Sequence[str]) -> DataFrame:
    """Return the snapshots with the `loaded_months` columns and the same customer's previous and next snapshots.

    `before` and `after` hold the `value_cols` for the previous and next loaded month, and are null if the customer has
    no snapshot in that month. `seen_before` is true if the customer has any earlier snapshot.
    """
    window = customer_window()
    snapshot = struct("month_start", *value_cols)
    window_cols = {
        "before": lag(snapshot).over(window),
        "after": lead(snapshot).over(window),
    }
    adjacent_cols = {
        "seen_before": isnotnull("before"),
        "before": expr("IF(before.month_start = previous_month, before, NULL)"),
        "after": expr("IF(after.month_start = next_month, after, NULL)"),
    }
    snapshots = materialize_snapshots(facts, value_cols)
    windowed = snapshots.withColumns(window_cols)
    return windowed.join(
        broadcast(loaded_months(snapshots)), "month_start"
    ).withColumns(adjacent_cols)


def _has_snapshot_columns(df: DataFrame) -> bool:
    return {"month_start", "fact_rows"} <= set(df.columns)


def _get_latest_facts(
    facts: DataFrame, keys: list[str], value_cols: Sequence[str], **aggs: Column
) -> DataFrame:
    customer_facts = facts.filter("customer_id IS NOT NULL").select(
        *keys, *_RECENCY_ORDER, *value_cols
    )
    latest = last_per_key(customer_facts, keys, _RECENCY_ORDER, **aggs).drop(
        "load_date"
    )
    return latest.withColumns(
        {name: fold_case(name) for name in value_cols if name in PLAN_COLUMNS}
    )
