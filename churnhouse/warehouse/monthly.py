"""Incremental loads of the monthly extracts into a persistent warehouse."""

import datetime
from collections.abc import Collection
from dataclasses import replace

from pyspark.sql import DataFrame

from churnhouse.functions.dates import key_of_day
from churnhouse.scratch import checkpoint
from churnhouse.session import run_concurrently
from churnhouse.sources.extracts import Sources
from churnhouse.warehouse.dimensions import load_dates
from churnhouse.warehouse.promotion import promote
from churnhouse.warehouse.staging import StagingReport, filter_by_load_dates, stage
from churnhouse.warehouse.store import Warehouse


def load(
    warehouse: Warehouse,
    raw_df: DataFrame,
    sources: Sources,
    dates: Collection[datetime.date] | None = None,
    **match_options: bool,
) -> StagingReport:
    """Stage and promote raw core rows for the given load dates, or for all dates by default.

    Each date's facts overwrite those previously loaded from extracts, so loads are idempotent and independent of how
    dates are batched. A date with no rows is a no-op, and one with only rejected rows keeps its existing facts.
    `match_options` (`ignore_case` or `as_of`) are passed to `promote`.
    """
    dates_df = checkpoint(
        filter_by_load_dates(raw_df, dates).select("load_date").distinct()
    )
    input_dates = [row.load_date for row in dates_df.collect()]
    report, _ = run_concurrently(
        warehouse.spark,
        lambda: stage(warehouse, raw_df, input_dates),
        lambda: load_dates(warehouse, dates_df),
    )
    if sources.core is not None:
        sources = replace(sources, core=filter_by_load_dates(sources.core, dates))
    promote(warehouse, sources, report.dates, **match_options)
    return report


def reload_date(
    warehouse: Warehouse, day: datetime.date, corrected_df: DataFrame, sources: Sources
) -> StagingReport:
    """Overwrite one date in staging and facts from `corrected_df`. Old rows are deleted even if none replace them."""
    report = stage(warehouse, corrected_df, [day])
    promote(warehouse, sources, [key_of_day(day)])
    return report
