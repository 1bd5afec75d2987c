"""Test report options, edge cases and query plans not covered by the job comparison tests."""

from decimal import Decimal
from fractions import Fraction

import pytest

from churnhouse.plans import (
    customers,
    dimensions,
    dimensions_sql,
    quality,
    quality_sql,
    reports,
    reports_sql,
)
from churnhouse.quality import identifiers, plausibility, reconciliation, spellings
from churnhouse.reports import associations, estimates, lifecycle
from churnhouse.sources.extracts import SCHEMAS, table_path
from churnhouse.warehouse.staging import clean
from tests.support import (
    APR,
    FEB,
    JAN,
    MAR,
    assert_matches_sql,
    extract,
    create_dataframe,
    values,
)


def build_timelines(spark, column, **values_by_customer):
    """Build a core extract with the given monthly values of `column` for each customer, starting in January."""
    rows = (
        {"customer_id": customer_id, "load_date": load_date, column: value}
        for customer_id, timeline in values_by_customer.items()
        for load_date, value in zip((JAN, FEB, MAR, APR), timeline)
    )
    return extract(spark, "core", *rows)


@pytest.mark.usefixtures("no_broadcast")
@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (reports.churn_by_population, reports_sql.CHURN_BY_POPULATION),
        (dimensions.facts_with_profile_as_of, dimensions_sql.FACTS_WITH_PROFILE_AS_OF),
        (quality.foreign_key_check, quality_sql.FOREIGN_KEY_CHECK),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_results_match_sql_with_broadcast_disabled(spark, data_dir, job, sql):
    assert_matches_sql(job(spark, data_dir), data_dir, sql)


def test_kpi_report_reads_six_columns_and_shuffles_once(spark, data_dir, capsys):
    reports.churn_kpis(spark, data_dir).explain("formatted")
    plan_tree, _, plan_details = capsys.readouterr().out.partition("\n\n")
    (read_schema,) = (
        line for line in plan_details.splitlines() if line.startswith("ReadSchema")
    )
    assert read_schema.count(",") == 5
    assert plan_tree.count("Exchange") == 1


def test_hotspots_apply_window_group_limit_before_shuffle(spark, data_dir, capsys):
    reports.churn_hotspots(spark, data_dir).explain()
    assert any(
        "WindowGroupLimit" in line and "Partial" in line
        for line in capsys.readouterr().out.splitlines()
    )


def test_bundles_use_inclusive_min_support_and_handle_delimiters_in_values(spark):
    rows = [("x;b=y", None, 1), ("x", "y", 1), ("x", "y", 0), ("x", "", 0)]
    customers_df = create_dataframe(spark, rows, "a string, b string, churn_flag int")
    bundles_df = associations.find_frequent_bundles(
        customers_df, ["b", "a"], Fraction(1, 2)
    ).drop("churn_rate_pct")
    assert values(bundles_df) == [
        ("a=x", 1, 3, 1),
        ("a=x;b=y", 2, 2, 1),
        ("b=y", 1, 2, 1),
    ]
    assert associations.find_frequent_bundles(
        customers_df.limit(0), ["a", "b"]
    ).isEmpty()


@pytest.mark.parametrize(
    ("flags", "strength"), [((0, 1), 1.0), ((1, 1), 0.0), ((0, 0), 0.0)]
)
def test_cramers_v_is_zero_for_constant_outcome_or_feature(spark, flags, strength):
    customers_df = create_dataframe(
        spark,
        [("x", "x", flags[0]), ("x", None, flags[1])],
        "same string, other string, churn_flag int",
    )
    result_df = associations.compute_association_strength(
        customers_df, ["same", "other"]
    )
    assert values(result_df, "feature", "categories", "cramers_v") == [
        ("other", 2, strength),
        ("same", 1, 0.0),
    ]


def test_sketches_count_empty_strings_but_not_nulls(spark):
    facts_df = clean(
        extract(
            spark,
            "core",
            {"customer_id": ""},
            {"customer_id": ""},
            {"churn_label": "Yes"},
        )
    )
    estimates_df = estimates.distinct_customers(
        estimates.build_monthly_customer_sketches(facts_df)
    )
    assert values(estimates_df) == [
        (period, 3, 1, 0) for period in ("2024", "2024-01", "2024-Q1", "all")
    ]


def test_finds_heavy_hitters_in_high_cardinality_ids(spark):
    expr = "CASE WHEN id % 500 = 0 THEN 'spread' WHEN id BETWEEN 1 AND 199 THEN 'short' ELSE string(id) END"
    result_df = identifiers.find_heavy_hitters(
        spark.range(100_000, numPartitions=7).selectExpr(f"{expr} AS customer_id")
    )
    assert values(result_df) == [("spread", 200, 100_000)]


@pytest.mark.parametrize("entries", [10, 5000])
def test_standardize_is_independent_of_category_map_size(spark, entries):
    exprs = (
        "'contract' AS column_name",
        "concat(' V', id) AS variant_text",
        "concat('v', id + 1) AS standard_text",
    )
    services_df = extract(
        spark,
        "services",
        {"contract": "v7\t", "tech_support": " v7"},
        {"contract": " Other"},
    )
    result_df = spellings.standardize(
        services_df,
        spark.range(entries).selectExpr(*exprs),
        ["contract", "tech_support"],
    )
    assert values(result_df, "contract", "tech_support") == [
        ("Other", None),
        ("v8", "v7"),
    ]


def test_bundles_support_encodings_wider_than_one_long(spark):
    # Encoding 16 services with 8 frequent values each takes 64 bits. Only the first and last services co-occur.
    services = [f"s{i:02d}" for i in range(16)]
    exprs = (
        f"IF(id div 16 = {i % 15}, string(id % 8), NULL) AS {service}"
        for i, service in enumerate(services)
    )
    customers_df = spark.range(240).selectExpr("0 AS churn_flag", *exprs)
    bundles_df = associations.find_frequent_bundles(
        customers_df, services, Fraction(1, 120)
    )
    singletons = [f"{service}={value}" for service in services for value in range(8)]
    assert values(bundles_df, "bundle") == sorted(
        [*singletons, *(f"s00={value};s15={value}" for value in range(8))]
    )


def test_plan_migrations_ignore_spelling_variants(spark, tmp_path):
    chains = {
        "internet_service": ["Fbr", "Fibre", "Fiber optic"],
        "contract": ["M2M", "Monthly", "Month-to-month"],
    }
    mappings = [
        (name, *pair)
        for name, chain in chains.items()
        for pair in zip(chain, chain[1:])
    ]
    mappings += [
        ("internet_service", *pair)
        for pair in (("ADSL", "DSL"), ("Coax", "Wire"), ("Wire", "Coax"))
    ]
    timelines = {
        "short": ["Fbr", " FIBER OPTIC"],
        "typo": ["DSL", "DLS", "DSL"],
        "circle": ["Coax", "Wire"],
    }
    core_df = build_timelines(
        spark, "internet_service", mover=["DSL", "Fiber optic", "Fibre"], **timelines
    )
    tables = {
        "core_extract": core_df.union(
            build_timelines(spark, "contract", steady=["M2M", "Month-to-month"])
        ),
        "category_map": create_dataframe(spark, mappings, SCHEMAS["category_map"]),
    }
    for name, df in tables.items():
        df.write.parquet(table_path(str(tmp_path), name))
    migrations = values(customers.plan_migrations(spark, str(tmp_path)))
    assert migrations == [("internet_service", "dsl", "fiber optic", 1, 0, 1, 0)]
    assert values(quality.unrecognized_plans(spark, str(tmp_path)), "value") == [
        "coax",
        "dls",
        "wire",
    ]


def test_winback_requires_active_month(spark):
    core_df = build_timelines(
        spark, "churn_label", gone=["Yes", "Yes"], back=["Yes", "Yes", "Yes", "No"]
    )
    rates_df = lifecycle.winback_rates(clean(core_df), horizons=[1, 3])
    assert [row[1:] for row in values(rates_df)] == [
        (2, 1, 0, 50),
        (2, 1, 0, None),
        (1, 1, 100, None),
    ]


def test_flags_load_anomalies_and_history_inconsistencies(spark):
    core_df = build_timelines(spark, "tenure_months", a=["1", "2", "9", "10"])
    flagged_df = plausibility.find_history_inconsistencies(clean(core_df))
    assert values(
        flagged_df, "tenure_months", "expected_tenure", "tenure_jumps", "total_falls"
    ) == [(9, 3, True, False)]
    loads_df = plausibility.detect_load_anomalies(
        core_df.union(core_df.filter(core_df.load_date == MAR))
    ).filter("measure = 'row_count'")
    assert values(loads_df.filter("anomalous"), "load_date", "value", "usual") == [
        (MAR, Decimal(2), Decimal(1))
    ]


def test_fallback_reconciliation_compares_only_shared_dates(spark):
    core_df = build_timelines(spark, "monthly_charges", same=["5"], other=["5"])
    fallback_df = build_timelines(
        spark, "monthly_charges", same=["5.0", "7"], other=["6"], extra=["1"]
    )
    assert values(
        reconciliation.count_source_mismatches(clean(core_df), clean(fallback_df))
    ) == [(JAN, 3, 1, 1, 0, 0, 0)]


def test_retention_uses_stored_snapshots_without_rescanning_core(spark, data_dir):
    assert not any(
        "core_extract" in file
        for file in customers.retention(spark, data_dir).inputFiles()
    )
