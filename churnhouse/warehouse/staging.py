"""Clean raw core rows and load them into staging.

Cleaning never drops duplicates or rows with a missing ID, and never truncates values. A row that exceeds the staging
schema's limits, because its ID or label is too long or a measure overflows, is quarantined with the reason `misfit`.
The remaining cleaned rows are called facts throughout the library.
"""

import datetime
import logging
import secrets
from collections.abc import Collection
from dataclasses import dataclass
from functools import cache, reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    isnull,
    lit,
    transform,
    when,
    xxhash64,
)

from churnhouse.functions.dates import date_key, key_of_day
from churnhouse.functions.flags import churn_flag
from churnhouse.functions.numbers import (
    is_negative,
    is_non_negative,
    measure_overflows,
    parse_measure,
)
from churnhouse.functions.text import is_blank
from churnhouse.model import (
    CHURN_LABEL,
    CUSTOMER_ID,
    MEASURES,
    OBSERVATION_COLUMNS,
    QUARANTINE,
    STAGING,
)
from churnhouse.operators.columns import require_columns
from churnhouse.operators.joins import is_estimated_small
from churnhouse.warehouse.store import Warehouse

log = logging.getLogger(__name__)

RAW_COLUMNS = ("load_date", "customer_id", *MEASURES, "churn_label")
STAGED_COLUMNS = ("date_sk", "customer_id", *OBSERVATION_COLUMNS)


class RowCountError(RuntimeError):
    """Raised when a load writes a different number of rows than it read."""


@dataclass(frozen=True)
class StagingReport:
    """A load's staged and quarantined row counts, and the date keys that received staged rows."""

    staged_rows: int
    refused_rows: int
    dates: frozenset[int]


@cache
def is_misfit() -> Column:
    """Return whether a raw row exceeds the staging schema's length or numeric limits. Never null."""
    too_long = F.expr(
        f"length(customer_id) > {CUSTOMER_ID.length} OR length(churn_label) > {CHURN_LABEL.length}"
    )
    overflows = (
        measure_overflows(col(name), data_type) for name, data_type in MEASURES.items()
    )
    return reduce(or_, overflows, too_long.eqNullSafe(True))


@cache
def is_invalid() -> Column:
    """Return whether any of the `quarantine_reasons` apply to a raw row, without building the string. Never null."""
    invalid_measures = (
        ~is_non_negative(col(name)).eqNullSafe(True) for name in MEASURES
    )
    return reduce(or_, invalid_measures, _is_missing_id()) | is_misfit()


@cache
def quarantine_reasons() -> Column:
    """Return a raw row's validation errors as a comma-separated string, which is empty for a valid row."""
    measure_errors = (
        when(is_non_negative(col(name)), None)
        .when(is_negative(col(name)), f"negative_{name}")
        .otherwise(f"bad_{name}")
        for name in MEASURES
    )
    return concat_ws(
        ",",
        when(_is_missing_id(), "missing_id"),
        *measure_errors,
        when(is_misfit(), "misfit"),
    )


def filter_by_load_dates(
    raw_df: DataFrame, dates: Collection[datetime.date] | None
) -> DataFrame:
    """Filter to the given load dates, or return all rows if `dates` is None."""
    return (
        raw_df if dates is None else raw_df.filter(col("load_date").isin(list(dates)))
    )


def clean(raw_df: DataFrame, *, strict: bool = False) -> DataFrame:
    """Convert raw core rows to facts: parse measures, add `date_sk` and `churn_flag`, and keep the other columns.

    Only rows matching `is_misfit` are dropped. With `strict`, every row that has a quarantine reason is dropped.
    """
    require_columns(raw_df.columns, RAW_COLUMNS, "The core source")
    return raw_df.filter(~_is_rejected(strict)).withColumns(_cleaned_columns())


def route_rows(raw_df: DataFrame, *, strict: bool = False) -> DataFrame:
    """Tag all raw core rows with a new load ID and their `target` table name, and add that table's columns.

    Rows that `clean` would drop are routed to quarantine with their raw measures and a `reasons` column.
    """
    require_columns(raw_df.columns, RAW_COLUMNS, "The core source")
    routed_df = raw_df.withColumn(
        "target", when(_is_rejected(strict), QUARANTINE.name).otherwise(STAGING.name)
    )
    audit_cols = {
        "reasons": _without_codegen(quarantine_reasons()),
        **{f"raw_{name}": col(name) for name in MEASURES},
    }
    quarantine_cols = {
        name: when(col("target") == QUARANTINE.name, expr)
        for name, expr in audit_cols.items()
    }
    return routed_df.withColumns(quarantine_cols).withColumns(
        {**_cleaned_columns(), "load_id": new_load_id()}
    )


def new_load_id(*group_cols: str) -> Column:
    """Generate a unique load ID for each combination of values in `group_cols`."""
    return xxhash64(lit(secrets.randbits(63)), *group_cols)


def stage(
    warehouse: Warehouse,
    raw_df: DataFrame,
    dates: Collection[datetime.date] | None = None,
    *,
    strict: bool = False,
    rebalance: bool | None = None,
) -> StagingReport:
    """Overwrite the extract channel for the given load dates in staging and quarantine, in one pass over `raw_df`.

    Other dates are unaffected, as are rows that other channels loaded for the same dates.

    Args:
        warehouse: The warehouse to load.
        raw_df: Raw core rows. Lineage columns and `notes` are also staged if present.
        dates: The dates to overwrite, even if they have no rows. Defaults to those in `raw_df`, so empty input is a
            no-op.
        strict: Whether to quarantine rows with a missing ID or invalid measure instead of staging zeros.
        rebalance: Whether to shuffle by date first, which avoids many small files when the input spans many dates.
            By default only small inputs are shuffled, as their few tasks would write each date's files sequentially.
    """
    rebalance = is_estimated_small(raw_df) if rebalance is None else rebalance
    routed_df = route_rows(filter_by_load_dates(raw_df, dates), strict=strict)
    staged, quarantined = warehouse.deal_out(
        [STAGING, QUARANTINE], routed_df, replace=True, rebalance=rebalance
    )
    replaced_partitions = {
        *map(key_of_day, dates or ()),
        *staged.partitions,
        *quarantined.partitions,
    }
    warehouse.clear_partitions(STAGING, replaced_partitions - staged.partitions)
    warehouse.clear_partitions(QUARANTINE, replaced_partitions - quarantined.partitions)
    return _log_report(StagingReport(staged.rows, quarantined.rows, staged.partitions))


def append_to_staging(warehouse: Warehouse, raw_df: DataFrame) -> StagingReport:
    """Append the facts from `raw_df` to staging. Not idempotent: loading the same rows twice creates duplicates."""
    routed_df = route_rows(raw_df)
    staged, quarantined = warehouse.deal_out(
        [STAGING, QUARANTINE],
        routed_df,
        replace=False,
        rebalance=is_estimated_small(raw_df),
    )
    return _log_report(StagingReport(staged.rows, quarantined.rows, staged.partitions))


def read_quarantine(warehouse: Warehouse) -> DataFrame:
    """Return quarantined rows with their raw values and `reasons`, ready to be corrected and restaged."""
    return warehouse.read(QUARANTINE).withColumnsRenamed(
        {f"raw_{name}": name for name in MEASURES}
    )


def validate_row_counts(raw_df: DataFrame, report: StagingReport) -> None:
    """Raise `RowCountError` unless every raw row was either staged or quarantined."""
    expected = raw_df.count()
    if report.staged_rows + report.refused_rows != expected:
        raise RowCountError(
            f"Read {expected} rows, but staged {report.staged_rows} and refused {report.refused_rows}."
        )


def _is_rejected(strict: bool) -> Column:
    return is_invalid() if strict else is_misfit()


def _without_codegen(expr: Column) -> Column:
    """Exclude a large, rarely evaluated expression from Spark code generation by wrapping it in a lambda.

    The JVM optimizes a method poorly as it nears 8,000 bytes, and not at all beyond. A lambda's body does not count.
    """
    return transform(array(lit(0)), lambda _: expr)[0]


def _is_missing_id() -> Column:
    return isnull("customer_id") | is_blank("customer_id")


@cache
def _cleaned_columns() -> dict[str, Column]:
    measures = {
        name: parse_measure(col(name), data_type)
        for name, data_type in MEASURES.items()
    }
    return {
        "date_sk": date_key("load_date"),
        **measures,
        "churn_flag": churn_flag(col("churn_label")),
    }


def _log_report(report: StagingReport) -> StagingReport:
    log.info("Staged %d rows of %d load dates.", report.staged_rows, len(report.dates))
    if report.refused_rows:
        log.warning("Set %d rows aside in %s.", report.refused_rows, QUARANTINE.name)
    return report
