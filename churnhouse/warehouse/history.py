"""Maintain customer attributes by overwriting them (SCD Type 1) or versioning them (SCD Type 2).

Demographics are first deduplicated by customer and load date. Each window partition therefore has at most one row
per date, regardless of how often an ID appears in the source.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    equal_null,
    expr,
    isnull,
    lag,
    lead,
    row_number,
    struct,
    unix_date,
    when,
)

from churnhouse.model import (
    CUSTOMER_ATTRIBUTES,
    CUSTOMER_HISTORY,
    DATED_PROFILES,
    DIM_CUSTOMER,
)
from churnhouse.operators.dedupe import first_per_key
from churnhouse.operators.joins import lookup_join, union_by_name
from churnhouse.scratch import checkpoint
from churnhouse.sources.extracts import source_order_columns
from churnhouse.warehouse.members import (
    conform,
    extract_customer_attributes,
    with_customer_id,
)
from churnhouse.warehouse.merge import insert_missing, upsert
from churnhouse.warehouse.store import Warehouse


def refresh_customers(warehouse: Warehouse, demographics: DataFrame) -> DataFrame:
    """Upsert each customer's latest attributes into the customer dimension (SCD Type 1).

    Returns:
        The `customer_id` of each changed row, with `updated` or `inserted` as its `outcome`.
    """
    order_by = source_order_columns(demographics)
    source = with_customer_id(
        demographics.select("customer_id", "load_date", *order_by, *CUSTOMER_ATTRIBUTES)
    )
    latest = first_per_key(
        source, ["customer_id"], [-unix_date("load_date"), *order_by]
    )
    existing = (
        warehouse.read(DIM_CUSTOMER)
        .withColumn("stored_profile", struct(*CUSTOMER_ATTRIBUTES))
        .drop(*CUSTOMER_ATTRIBUTES)
    )
    is_new = isnull("customer_sk")
    changes = checkpoint(
        conform(latest, DIM_CUSTOMER, CUSTOMER_ATTRIBUTES)
        .join(existing, "customer_id", "left")
        .filter(~equal_null("stored_profile", struct(*CUSTOMER_ATTRIBUTES)))
        .withColumn("is_current", when(is_new, 1).otherwise(col("is_current")))
        .select(
            *DIM_CUSTOMER.columns,
            when(is_new, "inserted").otherwise("updated").alias("outcome"),
        )
    )
    upsert(warehouse, DIM_CUSTOMER, changes)
    return changes.select("customer_id", "outcome")


def build_attribute_versions(demographics: DataFrame) -> DataFrame:
    """Return one version per change in a customer's attributes, valid over [`effective_from`, `effective_to`)."""
    profiles = extract_customer_attributes(demographics, within=["load_date"])
    return _build_versions(profiles.withColumnRenamed("load_date", "effective_from"))


def initialize_history(warehouse: Warehouse, customers: DataFrame) -> None:
    """Seed the history table with an open-ended version per customer dimension row, unless already initialized."""
    if not warehouse.has_files(CUSTOMER_HISTORY):
        scd_defaults = (
            "1 AS version_no",
            "NULL AS effective_from",
            "NULL AS effective_to",
            "1 AS is_current",
        )
        warehouse.replace(
            CUSTOMER_HISTORY,
            customers.selectExpr(
                "customer_sk", "customer_id", *CUSTOMER_ATTRIBUTES, *scd_defaults
            ),
        )


def merge_history(warehouse: Warehouse, demographics: DataFrame) -> None:
    """Merge any number of demographics loads, with any load dates, into the history table (SCD Type 2).

    Every dated profile is stored, even if unchanged, and the versions of the customers in `demographics` are rebuilt
    from all their profiles. A late-arriving load can therefore split a version, move its start date or make it
    redundant, and the resulting versions do not depend on load order. A version keeps its surrogate key as long as its
    start date is unchanged. Other customers are unaffected, and the merge is idempotent.
    """
    order_by = source_order_columns(demographics)
    version_keys = ["customer_id", "effective_from"]
    column_renames = {
        "load_date": "effective_from",
        **{name: f"source_{name}" for name in order_by},
    }
    source = with_customer_id(
        demographics.select("customer_id", "load_date", *order_by, *CUSTOMER_ATTRIBUTES)
    )
    deduplicated = first_per_key(
        source, ["customer_id", "load_date"], order_by
    ).withColumnsRenamed(column_renames)
    incoming = checkpoint(conform(deduplicated, DIM_CUSTOMER, CUSTOMER_ATTRIBUTES))
    insert_missing(warehouse, DATED_PROFILES, incoming)

    existing, profiles = (
        warehouse.read(table).join(incoming, "customer_id", "left_semi")
        for table in (CUSTOMER_HISTORY, DATED_PROFILES)
    )
    # Fall back to the existing version when there is no profile for its date, e.g. for the initial seeded version.
    candidates = union_by_name(
        [profiles, existing.select(*version_keys, *CUSTOMER_ATTRIBUTES)]
    )
    timeline = first_per_key(
        candidates,
        version_keys,
        [isnull("source_row_id"), "source_sheet_id", "source_row_id"],
    )

    join_key = struct(*version_keys).alias("start")
    payload = struct(*CUSTOMER_HISTORY.required)
    old = existing.select(join_key, payload.alias("old"), "customer_sk")
    new = _build_versions(timeline).select(join_key, payload.alias("new"))
    changes = (
        old.join(new, "start", "full")
        .filter("old IS DISTINCT FROM new")
        .select("customer_sk", "new.*")
    )
    upsert(
        warehouse, CUSTOMER_HISTORY, checkpoint(changes), deleted="version_no IS NULL"
    )


def as_of(
    df: DataFrame,
    versions: DataFrame,
    date_column: str,
    spread_by: list[str],
    probe: DataFrame | None = None,
) -> DataFrame:
    """Join each row to the customer version valid as of `date_column`. Unmatched rows get nulls."""
    in_period = expr(
        f"effective_from <= {date_column} AND (effective_to IS NULL OR {date_column} < effective_to)"
    )
    return lookup_join(
        df,
        versions,
        ["customer_id"],
        spread_by=spread_by,
        condition=in_period,
        probe=probe,
    )


def with_validity_periods(snapshots: DataFrame) -> DataFrame:
    """Convert one row per customer and `load_date` into versions for `as_of`, without merging unchanged versions."""
    next_load_date = lead("load_date").over(
        Window.partitionBy("customer_id").orderBy("load_date")
    )
    return snapshots.withColumn("effective_to", next_load_date).withColumnRenamed(
        "load_date", "effective_from"
    )


def _build_versions(timeline: DataFrame) -> DataFrame:
    """Drop consecutive duplicate profiles, then add `version_no`, `effective_to` and `is_current`."""
    window = Window.partitionBy("customer_id").orderBy(
        asc_nulls_first("effective_from")
    )
    profile = struct(*CUSTOMER_ATTRIBUTES)
    next_start = lead("effective_from").over(window)
    changes = timeline.withColumn(
        "repeats", profile.eqNullSafe(lag(profile).over(window))
    ).filter("NOT repeats")
    return changes.drop("repeats").withColumns(
        {
            "version_no": row_number().over(window),
            "effective_to": next_start,
            "is_current": isnull(next_start).cast("tinyint"),
        }
    )
