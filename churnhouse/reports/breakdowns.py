"""Churn KPIs broken down by tenure, segment, demographics, service and location.

Facts are joined to a customer-level table once, using a lookup join that salts skewed ids, and are aggregated at the
finest grain a report needs. Rollups and unpivots then run on those aggregates to avoid duplicating fact rows.

A report's `probe` is a DataFrame with roughly the same ids as the facts, such as the raw rows they were cleaned from.
Skewed ids are then detected from that column alone, without running the cleaning step.
"""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_distinct,
    desc,
    expr,
    floor,
    grouping_id,
    lit,
    quarter,
    row_number,
    when,
    year,
)

from churnhouse.functions.ratios import BinEdges, band, percent
from churnhouse.functions.text import fold_case
from churnhouse.model import CUSTOMER_ATTRIBUTES, CITY_METRICS, PLAN_COLUMNS, SERVICES
from churnhouse.operators.joins import lookup_join
from churnhouse.reports.kpis import (
    MONTH,
    TOTALS,
    roll_up_totals,
    kpis_by,
    sum_churned_charges,
    aggregate_totals,
    with_month,
    with_rates,
)
from churnhouse.scratch import checkpoint

_LOCATION_COLUMNS = ("state", "city", "zip_code")


def with_profile(
    facts: DataFrame, profiles: DataFrame, probe: DataFrame | None = None
) -> DataFrame:
    """Left join facts to `profiles`, which has one row per customer. Unmatched facts get null profile columns."""
    profile_cols = [name for name in profiles.columns if name != "customer_id"]
    return lookup_join(
        facts.drop(*profile_cols),
        profiles,
        ["customer_id"],
        spread_by=["row_id"],
        probe=probe,
    )


def by_tenure(facts: DataFrame, band_months: int = 12) -> DataFrame:
    """Return the monthly KPIs per `tenure_band`. Bands are `band_months` wide and numbered from 0."""
    return kpis_by(
        facts,
        floor(col("tenure_months") / band_months).cast("int").alias("tenure_band"),
    )


def by_segment(
    facts: DataFrame,
    contracts: DataFrame,
    tenure_edges: BinEdges = (12, 24, 48),
    charge_edges: BinEdges = (35, 70, 100),
    probe: DataFrame | None = None,
) -> DataFrame:
    """Return the monthly KPIs per tenure band, charge band and contract. Each band includes its lower edge."""
    tenure_band = band("tenure_months", tenure_edges).alias("tenure_band")
    charge_band = band("monthly_charges", charge_edges).alias("charge_band")
    return kpis_by(
        with_profile(facts, contracts, probe), tenure_band, charge_band, "contract"
    )


def by_demographics(
    facts: DataFrame, attributes: DataFrame, probe: DataFrame | None = None
) -> DataFrame:
    """Return the monthly KPIs for each value of each customer attribute. A fact counts once per attribute."""
    return with_rates(
        _totals_by_column_value(
            with_profile(facts, attributes, probe),
            list(CUSTOMER_ATTRIBUTES),
            "attribute",
        )
    )


def by_service(
    facts: DataFrame, services: DataFrame, probe: DataFrame | None = None
) -> DataFrame:
    """Return the monthly KPIs for each value of each service, and its `share_pct` of the month's facts."""
    service_kpis = checkpoint(
        with_rates(
            _totals_by_column_value(
                with_profile(facts, services, probe), list(SERVICES), "service"
            )
        )
    )
    # The totals have only twelve rows per month, so they are safe to broadcast.
    join_keys = [*MONTH, "service_name"]
    monthly_totals = broadcast(
        service_kpis.groupBy(*join_keys).agg(
            F.sum("total_customers").alias("month_size")
        )
    )
    share = percent(col("total_customers"), col("month_size"))
    return (
        service_kpis.join(monthly_totals, join_keys)
        .withColumn("share_pct", share)
        .drop("month_size")
    )


def by_location(
    facts: DataFrame, locations: DataFrame, probe: DataFrame | None = None
) -> DataFrame:
    """Return the monthly KPIs per zip code, city, state and overall. `geo_level` identifies the rollup level."""
    zip_totals = aggregate_totals(
        with_month(with_profile(facts, locations, probe)), [*MONTH, *_LOCATION_COLUMNS]
    )
    grouping_sets = [
        [*MONTH, *_LOCATION_COLUMNS[:depth]]
        for depth in range(len(_LOCATION_COLUMNS) + 1)
    ]
    level = expr(
        "CASE grouping_id() WHEN 0 THEN 'zip' WHEN 1 THEN 'city' WHEN 3 THEN 'state' ELSE 'all' END"
    )
    subtotals = roll_up_totals(
        zip_totals.groupingSets(grouping_sets, *MONTH, *_LOCATION_COLUMNS),
        level.alias("geo_level"),
    )
    return with_rates(
        subtotals.select(*MONTH, "geo_level", *_LOCATION_COLUMNS, *TOTALS)
    )


def by_population(
    facts: DataFrame,
    locations: DataFrame,
    city_stats: DataFrame,
    probe: DataFrame | None = None,
) -> DataFrame:
    """Return the monthly KPIs per city with its statistics, excluding facts whose customer has no location row.

    Args:
        facts: The fact rows to aggregate.
        locations: Each customer's `state` and `city`.
        city_stats: One row of statistics per `state` and `city`.
    """
    city_keys = ["state", "city"]
    matched = with_profile(
        facts, locations.withColumn("located", lit(True)), probe
    ).filter("located")
    report = lookup_join(
        kpis_by(matched, *city_keys),
        city_stats.select(*city_keys, *CITY_METRICS),
        city_keys,
        spread_by=MONTH,
        nulls_match=True,
    )
    return report.selectExpr(
        "*",
        "IF(population > 0, 1000 * total_customers / population, NULL) AS customers_per_1000",
    )


def find_hotspots(
    facts: DataFrame,
    locations: DataFrame,
    top_n: int = 5,
    min_facts: int = 30,
    probe: DataFrame | None = None,
) -> DataFrame:
    """Return the `top_n` zip codes by churn rate per state and year, among those with at least `min_facts` facts."""
    located_facts = with_profile(facts, locations, probe).dropna(
        subset=list(_LOCATION_COLUMNS)
    )
    zip_totals = aggregate_totals(
        with_month(located_facts),
        ["year", *_LOCATION_COLUMNS],
        sum_churned_charges("monthly_charges").alias("monthly_lost"),
    )
    # 25 decimal places are enough to distinguish any two different rates over up to a trillion facts.
    churn_rate = expr(
        "CAST(churned_customers AS decimal(13,0)) / CAST(total_customers AS decimal(24,0))"
    )
    rank_window = Window.partitionBy("year", "state").orderBy(
        churn_rate.desc(), desc("total_customers"), *_LOCATION_COLUMNS[1:]
    )
    ranked = zip_totals.filter(col("total_customers") >= min_facts).select(
        "year",
        "state",
        row_number().over(rank_window).alias("place_rank"),
        *_LOCATION_COLUMNS[1:],
        *TOTALS,
        "monthly_lost",
    )
    return with_rates(ranked.filter(col("place_rank") <= top_n))


def build_dashboard_cube(
    facts: DataFrame, dimensions: Sequence[str] = PLAN_COLUMNS
) -> DataFrame:
    """Return quarterly KPIs and exact `distinct_customers` for every subset of the `dimensions` columns.

    `rolled_up` is a bitmask of the omitted columns, with the first column as the most significant bit.
    """
    period_cols = ["year", "quarter"]
    quarterly = facts.withColumns(
        {"year": year("load_date"), "quarter": quarter("load_date")}
    )
    customer_totals = aggregate_totals(
        quarterly, [*period_cols, "customer_id", *dimensions]
    )
    # A customer with one combination of values in the quarter falls in exactly one group per grouping set, so their
    # count is additive. Only the few others need their id carried through the cube for a distinct count.
    is_unchanged = count("*").over(Window.partitionBy(*period_cols, "customer_id")) == 1
    flagged = customer_totals.withColumn(
        "changer", when(~is_unchanged, col("customer_id"))
    )
    unchanged_count = expr("count(customer_id) - count(changer) AS steady")
    pre_aggregated = roll_up_totals(
        flagged.groupBy(*period_cols, *dimensions, "changer"), unchanged_count
    )

    grouping_sets = [
        [*period_cols, *subset]
        for size in range(len(dimensions) + 1)
        for subset in combinations(dimensions, size)
    ]
    grouped = pre_aggregated.withColumns(
        {name: fold_case(name) for name in dimensions}
    ).groupingSets(grouping_sets, *period_cols, *dimensions)
    distinct_count = (F.sum("steady") + count_distinct("changer")).alias(
        "distinct_customers"
    )
    cube = roll_up_totals(
        grouped, grouping_id().cast("int").alias("rolled_up"), distinct_count
    )
    return with_rates(
        cube.select(
            *period_cols, "rolled_up", *dimensions, *TOTALS, "distinct_customers"
        )
    )


def _totals_by_column_value(
    facts: DataFrame, columns: list[str], prefix: str
) -> DataFrame:
    """Return monthly totals for each value of each column, unpivoted into `<prefix>_name` and `<prefix>_value`."""
    name_col = f"{prefix}_name"
    value_col = f"{prefix}_value"
    totals = aggregate_totals(with_month(facts), [*MONTH, *columns])
    stringified = totals.selectExpr(
        *MONTH, *TOTALS, *(f"string({column}) AS {column}" for column in columns)
    )
    return roll_up_totals(
        stringified.unpivot([*MONTH, *TOTALS], columns, name_col, value_col).groupBy(
            *MONTH, name_col, value_col
        )
    )
