"""Monthly snapshots materialized in the warehouse, so customer reports need not aggregate all facts on every run."""

import logging
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_xor, coalesce, col, expr, floor, when, xxhash64

from churnhouse.functions.dates import date_key
from churnhouse.model import FACT, MEASURES, SNAPSHOTS
from churnhouse.reports.snapshots import monthly_snapshots
from churnhouse.warehouse.promotion import star_facts
from churnhouse.warehouse.store import Warehouse

log = logging.getLogger(__name__)


def refresh_snapshots(
    warehouse: Warehouse, date_keys: Iterable[int] | None = None
) -> set[int]:
    """Rebuild the snapshots of the months whose facts have changed, and return those months as yyyymm.

    Measures are immutable for a given fact key, so a digest of the keys is enough to detect stale months. Only the key
    column is read for up-to-date months, and an interrupted refresh is completed by the next run. Facts without a date
    or a customer have no snapshot, so a month containing only such facts is reprocessed on every refresh.

    Args:
        warehouse: The warehouse, with facts already promoted.
        date_keys: The date keys whose months should be checked. Defaults to all months.
    """
    fact_dates = warehouse.partitions(FACT) - {None}
    months = (
        warehouse.partitions(SNAPSHOTS) | _to_month_keys(fact_dates)
        if date_keys is None
        else _to_month_keys(date_keys)
    )
    by_month = warehouse.read(FACT, _filter_dates_by_month(fact_dates, months)).groupBy(
        expr("date_sk div 100")
    )
    current_digests = dict(by_month.agg(bit_xor(xxhash64("fact_sk"))).collect())
    stored_digests = dict(
        warehouse.read(SNAPSHOTS, months)
        .select("month_sk", "facts_digest")
        .distinct()
        .collect()
    )
    stale_months = {
        month
        for month in months
        if current_digests.get(month) != stored_digests.get(month)
    }
    if stale_months:
        snapshots_df = monthly_snapshots(
            star_facts(
                warehouse, dates=_filter_dates_by_month(fact_dates, stale_months)
            ),
            [*MEASURES, "churn_flag"],
        )
        month_key = floor(date_key("month_start") / 100)
        digest = coalesce(
            *(
                when(month_key == month, current_digests.get(month))
                for month in stale_months
            )
        )
        output_df = snapshots_df.withColumns(
            {"month_sk": month_key, "facts_digest": digest}
        )
        warehouse.replace_partitions(SNAPSHOTS, output_df, also=stale_months)
    log.info(
        "Rebuilt the snapshots of %d of %d months.", len(stale_months), len(months)
    )
    return stale_months


def read_snapshots(warehouse: Warehouse) -> DataFrame:
    """Return the snapshots as of the last refresh. Customer reports that need no plan can use them instead of facts."""
    return (
        warehouse.read(SNAPSHOTS)
        .drop("facts_digest", "month_sk")
        .withColumn("load_date", col("month_start"))
    )


def _to_month_keys(date_keys: Iterable[int]) -> set[int]:
    return {key // 100 for key in date_keys}


def _filter_dates_by_month(date_keys: set[int], months: set[int]) -> set[int]:
    return {key for key in date_keys if key // 100 in months}
