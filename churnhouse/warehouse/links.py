"""Resolve each customer's dimension rows to populate the fact table's foreign keys."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import last, lead, lit, struct

from churnhouse.functions.dates import date_key
from churnhouse.functions.text import fold_accents
from churnhouse.model import (
    DIM_CUSTOMER,
    DIM_GEOGRAPHY,
    DIM_POPULATION,
    DIM_SERVICES,
    Table,
)
from churnhouse.operators.dedupe import first_per_key
from churnhouse.operators.joins import lookup_join, prefilter_by_keys, union_by_name
from churnhouse.sources.extracts import Sources
from churnhouse.warehouse.members import (
    extract_customer_locations,
    extract_customer_services,
    with_customer_id,
    with_folded_id,
)
from churnhouse.warehouse.store import Warehouse

_MEMBER_ORDER = ("source_sheet_id", "source_row_id")


def deduplicate_by_natural_key(dimension: DataFrame, table: Table) -> DataFrame:
    """Keep the earliest row per natural key. Geography and population keys that contain nulls can be duplicated."""
    order_by = [
        name
        for name in (*_MEMBER_ORDER, table.surrogate_key)
        if name in dimension.columns
    ]
    return first_per_key(dimension, table.natural_key, order_by).drop(*_MEMBER_ORDER)


def resolve_service_links(
    warehouse: Warehouse,
    services: DataFrame,
    within: Sequence[str] = (),
    *,
    ignore_case: bool = False,
) -> DataFrame:
    """Look up the services dimension row for each customer in the raw services source, per `within` group."""
    customer_services = extract_customer_services(services, within=within)
    dimension = warehouse.read(DIM_SERVICES)
    if ignore_case:
        customer_services = _fold_natural_key(customer_services, DIM_SERVICES)
        dimension = deduplicate_by_natural_key(
            _fold_natural_key(dimension, DIM_SERVICES), DIM_SERVICES
        )
    return _lookup_dimension(customer_services, dimension, DIM_SERVICES.natural_key)


def resolve_location_links(
    warehouse: Warehouse,
    location: DataFrame,
    within: Sequence[str] = (),
    *,
    ignore_case: bool = False,
) -> DataFrame:
    """Look up the geography and population rows for each customer in the raw location source, per `within` group."""
    customer_locations = extract_customer_locations(location, within=within)
    customer_locations = links = (
        _fold_natural_key(customer_locations, DIM_GEOGRAPHY)
        if ignore_case
        else customer_locations
    )
    for table in (DIM_GEOGRAPHY, DIM_POPULATION):
        dimension = (
            _fold_natural_key(warehouse.read(table), table)
            if ignore_case
            else warehouse.read(table)
        )
        links = _lookup_dimension(
            links,
            deduplicate_by_natural_key(dimension, table),
            table.natural_key,
            probe=customer_locations,
        )
    return links


def resolve_customer_keys(
    warehouse: Warehouse,
    sources: Sources,
    ids: DataFrame | None = None,
    *,
    ignore_case: bool = False,
    as_of: bool = False,
) -> DataFrame:
    """Return each existing `customer_id` with its surrogate key and the location and service keys from `sources`.

    Args:
        warehouse: The warehouse, with its dimensions already loaded.
        sources: The source data for customer locations and services.
        ids: The distinct customer IDs to look up. Defaults to all existing IDs.
        ignore_case: Whether to ignore case and accents when matching IDs and dimension natural keys.
        as_of: Whether to return one row per validity period [`valid_from`, `valid_to`), with date keys as bounds and
            null for an open end. Otherwise each customer gets one row, with keys from their first source rows.
    """
    keys = warehouse.read(DIM_CUSTOMER).select("customer_id", "customer_sk")
    normalize_id = with_folded_id if ignore_case else with_customer_id
    within = ["load_date"] if as_of else []
    if ignore_case:
        ids = keys if ids is None else ids
        keys = first_per_key(with_folded_id(keys), ["customer_id"], ["customer_sk"])
    if ids is not None:
        ids = normalize_id(ids.selectExpr("customer_id", "customer_id AS spelling"))

    def prefilter_source(source: DataFrame) -> DataFrame:
        return (
            source
            if ids is None
            else prefilter_by_keys(normalize_id(source), ids, ["customer_id"])
        )

    links = []
    if sources.location is not None:
        locations = resolve_location_links(
            warehouse,
            prefilter_source(sources.location),
            within,
            ignore_case=ignore_case,
        )
        links.append(
            locations.select("customer_id", *within, "geo_sk", "population_sk")
        )
    if sources.services is not None:
        services = resolve_service_links(
            warehouse,
            prefilter_source(sources.services),
            within,
            ignore_case=ignore_case,
        )
        links.append(services.select("customer_id", *within, "service_sk"))
    if as_of:
        keys = _build_link_periods(keys, links)
    else:
        keys = reduce(lambda acc, df: acc.join(df, "customer_id", "left"), links, keys)
    if ids is None:
        return keys
    return (
        keys.join(ids, "customer_id")
        .drop("customer_id")
        .withColumnRenamed("spelling", "customer_id")
    )


def deduplicate_by_folded_id(customers: DataFrame) -> DataFrame:
    """Keep the row with the lowest surrogate key per `folded_id`, for case- and accent-insensitive lookups."""
    folded = customers.select(
        "customer_sk", "customer_id", fold_accents("customer_id").alias("folded_id")
    )
    return first_per_key(folded, ["folded_id"], ["customer_sk"])


def _build_link_periods(
    customers: DataFrame, dated_links: Sequence[DataFrame]
) -> DataFrame:
    """Split each customer's timeline at every link's load date and attach the links in effect during each period.

    Each link is forward-filled as a unit, including nulls. Expects at most one row per customer, link and load date.
    """
    initial_rows = customers.withColumn("load_date", lit(None).cast("date"))
    events = {}
    for index, df in enumerate([initial_rows, *dated_links]):
        link_struct = struct(*df.drop("customer_id", "load_date").columns).alias(
            f"link_{index}"
        )
        events[f"link_{index}"] = df.select(
            "customer_id", date_key("load_date").alias("valid_from"), link_struct
        )
    window = Window.partitionBy("customer_id").orderBy("valid_from")
    forward_filled = {
        name: last(name, ignorenulls=True).over(window) for name in events
    }
    periods = union_by_name(events.values()).withColumns(
        forward_filled | {"valid_to": lead("valid_from").over(window)}
    )
    non_empty_periods = periods.filter("(valid_from = valid_to) IS NOT TRUE")
    return non_empty_periods.select(
        "customer_id", "valid_from", "valid_to", *(f"{name}.*" for name in events)
    )


def _fold_natural_key(df: DataFrame, table: Table) -> DataFrame:
    return df.withColumns({name: fold_accents(name) for name in table.natural_key})


def _lookup_dimension(
    customers: DataFrame,
    dimension: DataFrame,
    on: Sequence[str],
    probe: DataFrame | None = None,
) -> DataFrame:
    return lookup_join(
        customers,
        dimension,
        on,
        spread_by=["customer_id"],
        nulls_match=True,
        probe=probe,
    )
