"""Reconciliation of source data against the warehouse or another source."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    broadcast,
    col,
    count,
    count_if,
    isnull,
    min_by,
    shiftright,
    struct,
    zeroifnull,
)

from churnhouse.functions.dates import date_key
from churnhouse.functions.ratios import money_sum
from churnhouse.model import DELIVERY_LEDGER, FACT, MEASURES, QUARANTINE, STAGING
from churnhouse.operators.dedupe import last_per_key
from churnhouse.operators.joins import union_by_name
from churnhouse.warehouse.store import Warehouse


def reconcile(warehouse: Warehouse, raw_df: DataFrame) -> DataFrame:
    """Compare row counts per date across the source and the stored quarantine, staging and fact tables.

    A date is `balanced` if every source row was staged or quarantined, and the fact and staging counts match.
    """
    stages = {
        "source_rows": raw_df.select(date_key("load_date").alias("date_sk")),
        "refused_rows": warehouse.read(QUARANTINE),
        "staged_rows": warehouse.read(STAGING),
        "fact_rows": warehouse.read(FACT),
    }
    counts = union_by_name(
        df.groupBy("date_sk").agg(count("*").alias(name)) for name, df in stages.items()
    )
    daily_counts = counts.groupBy("date_sk").agg(
        *(zeroifnull(F.sum(name)).alias(name) for name in stages)
    )
    return daily_counts.selectExpr(
        "*",
        "source_rows = staged_rows + refused_rows AND fact_rows = staged_rows AS balanced",
    )


def compute_control_totals(
    facts: DataFrame, *group_cols: str, **customer_aggs: Column
) -> DataFrame:
    """Return the control totals of stored facts per group: rows, rows without a customer, customers, churn and charges.

    `customer_aggs` are additional aggregations over each group's distinct `customer_sk` values.
    """
    agg_exprs = (
        "count(*) AS rows",
        "sum(churn_flag) AS churned",
        "sum(monthly_charges) AS charges",
    )
    # Pack adjacent keys into one 64-bit bitmap per row to shuffle up to 64 times fewer rows.
    bucket = col("customer_sk") if customer_aggs else shiftright("customer_sk", 6)
    bitmap_expr = "bit_or(shiftleft(1L, int(customer_sk & 63))) AS members"
    bucket_totals = facts.groupBy(*group_cols, bucket.alias("block")).agg(
        *map(F.expr, (*agg_exprs, bitmap_expr))
    )
    grouped = bucket_totals.withColumnRenamed("block", "customer_sk").groupBy(
        *group_cols
    )
    return grouped.agg(
        F.sum("rows").alias("fact_rows"),
        F.expr("sum(IF(customer_sk IS NULL, rows, 0)) AS unkeyed_rows"),
        zeroifnull(F.sum(bit_count("members"))).alias("customers"),
        *(expr.alias(name) for name, expr in customer_aggs.items()),
        F.sum("churned").alias("churned_rows"),
        money_sum("charges").alias("monthly_sum"),
    )


def build_correction_report(warehouse: Warehouse, channel: str) -> DataFrame:
    """Return the correction status and fact control totals for each delivery in a channel.

    The `outcome` is `unchanged` if its files match the first version, `replaced` if the latest correction was staged,
    and `refused` otherwise; the delivery ledger has the reason. `rows_before` is the first version's staged row count.
    """
    ledger = warehouse.read(DELIVERY_LEDGER, channel=channel)
    first_version = min_by(struct("digest", "staged_rows"), "entry_no")
    deliveries = last_per_key(
        ledger, ["delivery_id"], ["entry_no"], first=first_version
    ).selectExpr(
        "delivery_id",
        "IF(digest = first.digest, 'unchanged', IF(outcome = 'staged', 'replaced', 'refused')) AS outcome",
        "first.staged_rows AS rows_before",
    )
    totals = compute_control_totals(
        warehouse.read(FACT, channel=channel), "delivery_id"
    ).drop("unkeyed_rows")
    return deliveries.join(totals, "delivery_id", "left").fillna(0)


def count_source_mismatches(
    core_facts: DataFrame, fallback_facts: DataFrame
) -> DataFrame:
    """Count the fallback customers that are missing from core or differ from it, for each date in both sources.

    Each source is deduplicated to the last row per date and customer.
    """
    join_keys = ["load_date", "customer_id"]
    compare_cols = [*MEASURES, "churn_flag"]

    def get_latest_on_shared_dates(
        facts: DataFrame, other_facts: DataFrame, alias: str
    ) -> DataFrame:
        # Safe to broadcast: at most one row per calendar day.
        other_dates = broadcast(other_facts.select("load_date").distinct())
        overlap_df = facts.filter("customer_id IS NOT NULL").join(
            other_dates, "load_date", "left_semi"
        )
        return last_per_key(
            overlap_df.select(*join_keys, "row_id", struct(*compare_cols).alias(alias)),
            join_keys,
            ["row_id"],
        )

    core_df = get_latest_on_shared_dates(core_facts, fallback_facts, "core")
    fallback_df = get_latest_on_shared_dates(fallback_facts, core_facts, "fallback")
    return (
        fallback_df.join(core_df, join_keys, "left")
        .groupBy("load_date")
        .agg(
            count("*").alias("fallback_customers"),
            count_if(isnull("core")).alias("not_in_core"),
            *(
                F.expr(f"count_if(core.{name} != fallback.{name}) AS other_{name}")
                for name in compare_cols
            ),
        )
    )
