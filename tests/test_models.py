"""Tests that models and sketches meet accuracy targets on held-out data and handle near-empty inputs."""

import datetime

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, exp, explode, expr, last_day, lit, sequence, when

from churnhouse.models import fees, lifetime, risk, segments
from churnhouse.models.categorical import CategoricalModel
from churnhouse.plans import predictions, reports
from churnhouse.plans.shared_sql import FACTS, SNAPSHOTS, build_query
from churnhouse.warehouse.staging import clean
from tests.support import FEB, JAN, MAR, extract, create_dataframe, run_sql, values

OUTCOMES_SQL = build_query(
    SNAPSHOTS,
    """
    SELECT s.customer_id, s.month_start, coalesce(s.contract, '(none)') AS contract, n.churn_flag AS outcome,
           dense_rank() OVER (ORDER BY s.month_start DESC) <= 4 AS recent
    FROM snapshots s JOIN loaded USING (month_start)
    LEFT JOIN snapshots n ON n.customer_id = s.customer_id AND n.month_start = next_month
    QUALIFY s.churn_flag = 0""",
)
CUSTOMER_SCHEMA = (
    "customer_id string, tenure_months int, monthly_charges int, total_charges int"
)


def area_under_curve(scores, labels):
    positives = (labels == 1).sum()
    negatives = (labels == 0).sum()
    return (scores.rank()[labels == 1].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def test_risk_model_is_calibrated_and_beats_contract_baseline(spark, samples):
    sample_dir = str(samples / "sf0.1")
    ground_truth = run_sql(sample_dir, OUTCOMES_SQL).to_pandas()
    scored = predictions.churn_risk_model(spark, sample_dir).toArrow().to_pandas()
    held_out = ground_truth[ground_truth.recent].merge(
        scored, on=["customer_id", "month_start"], how="outer", validate="1:1"
    )
    assert len(held_out) == len(scored) == ground_truth.recent.sum()
    assert held_out.risk.between(0, 1).all()
    assert held_out.outcome.equals(held_out.churned_next)

    labeled = held_out.dropna(subset="outcome")
    train = ground_truth[~ground_truth.recent]
    baseline = labeled.contract.map(train.groupby("contract").outcome.mean()).fillna(
        train.outcome.mean()
    )
    assert 0.8 < labeled.risk.mean() / labeled.outcome.mean() < 1.25
    assert (
        area_under_curve(labeled.risk, labeled.outcome)
        > area_under_curve(baseline, labeled.outcome) + 0.01
    )


def test_features_do_not_leak_future_data(spark):
    core_df = extract(
        spark,
        "core",
        *({"customer_id": "a", "load_date": day} for day in (JAN, FEB, MAR)),
    )
    feb_row = {
        "customer_id": "a",
        "load_date": FEB,
        "partner": "Y",
        "tech_support": "Yes",
    }
    demographics_df, services_df = (
        extract(spark, name, feb_row) for name in ("demographics", "services")
    )
    snapshots_df = risk.active_snapshots(clean(core_df), demographics_df, services_df)
    features = values(
        snapshots_df, last_day("month_start"), "partner", "tech_support", "churned_next"
    )
    assert features == [
        (JAN, None, None, 0),
        (FEB, "1", "Yes", 0),
        (MAR, "1", "Yes", None),
    ]


def test_models_predict_with_empty_training_set(spark, tmp_path):
    core_df = extract(spark, "core", {"customer_id": "a"}, {"monthly_charges": "?"})
    services_df = extract(spark, "services")
    snapshots_df = risk.active_snapshots(
        clean(core_df), extract(spark, "demographics"), services_df
    )
    assert values(risk.backtest(snapshots_df, str(tmp_path / "model")), "risk") == [0.5]
    assert values(fees.impute_charges(core_df, services_df), "split", "predicted") == [
        ("missing", 0),
        ("test", 0),
    ]


@pytest.mark.parametrize("last_labels", [("No", "No"), ("Yes", "Yes"), ("No", "Yes")])
def test_risk_stays_finite_with_single_class_or_separable_labels(spark, last_labels):
    jan_rows = [{"customer_id": str(n), "contract": "ab"[n % 2]} for n in range(4000)]
    feb_rows = [
        row | {"load_date": FEB, "churn_label": last_labels[n % 2]}
        for n, row in enumerate(jan_rows)
    ]
    facts_df = clean(extract(spark, "core", *jan_rows, *feb_rows))
    snapshots_df = risk.active_snapshots(
        facts_df, extract(spark, "demographics"), extract(spark, "services")
    )
    scored_df = risk.score(snapshots_df, risk.train(snapshots_df)).where(
        "months_after = 1"
    )
    for label, probability in values(scored_df, "churned_next", "risk"):
        assert 0 < abs(label - probability) < 0.1


def test_model_learns_risk_for_rare_category(spark):
    weighted_rows = [("basic", 0.02, 999_000_000), ("rare", 0.2, 1_000_000)]
    train_df = create_dataframe(
        spark, weighted_rows, "plan string, label double, weight bigint"
    )
    log_odds = CategoricalModel.fit("binomial", train_df, ["plan"]).prediction()
    assert values(train_df, 1 / (1 + exp(-log_odds))) == pytest.approx(
        [0.02, 0.2], rel=0.02
    )


def test_charge_imputation_is_robust_to_outliers(spark):
    rows = [
        {"contract": name, "monthly_charges": fee}
        for name, fee in [("a", "10"), ("b", "30")] * 200
    ]
    outlier = {"contract": "a", "monthly_charges": "9999999"}
    missing_charge = {"contract": " A", "monthly_charges": ""}
    core_df = extract(
        spark, "core", *rows, outlier, missing_charge | {"load_date": FEB}
    )
    imputed_df = fees.impute_charges(core_df, extract(spark, "services")).where(
        "split = 'missing'"
    )
    assert values(imputed_df, "predicted") == [pytest.approx(10, abs=0.5)]


def test_imputation_learns_rare_plan_price_despite_noisy_categories(spark):
    contract_sql = "CASE WHEN id % 1000 = 0 THEN 'premium' WHEN id % 40 = 1 THEN concat('typo', id) ELSE 'basic' END"
    columns = {
        "row_id": col("id"),
        "load_date": when(col("id") < 50_000, JAN).otherwise(FEB),
        "contract": expr(contract_sql),
        "monthly_charges": expr("IF(id % 1000 = 0, '400', '20')"),
    }
    core_df = extract(spark, "core", {}).withColumn(
        "id", explode(sequence(lit(0), lit(50_002)))
    )
    imputed_df = fees.impute_charges(
        core_df.withColumns(columns), extract(spark, "services")
    ).where("split = 'test'")
    assert values(imputed_df, "predicted") == pytest.approx([20, 20, 400], rel=0.02)


def test_lifetime_value_ranks_future_revenue_better_than_fee_baseline(
    spark, samples, tmp_path
):
    cutoff_date = datetime.date(2023, 12, 31)
    for name in (
        "core_extract.parquet",
        "demographics_extract.parquet",
        "services_extract.parquet",
    ):
        train_table = pq.read_table(
            samples / "sf0.1" / name, filters=[("load_date", "<=", cutoff_date)]
        )
        pq.write_table(train_table, tmp_path / name)
    months_sql = f"SELECT customer_id, count(*) AS months FROM snapshots WHERE month_start > '{cutoff_date}' GROUP BY 1"
    held_out = run_sql(
        str(samples / "sf0.1"), build_query(SNAPSHOTS, months_sql)
    ).to_pandas()
    ltv = (
        predictions.expected_lifetime_value(spark, str(tmp_path), horizon_months=12)
        .toArrow()
        .to_pandas()
    )
    ltv = (
        ltv.merge(held_out, how="left")
        .drop(columns="customer_id")
        .astype(float)
        .fillna(0)
    )

    # Area under the cumulative gains curve: the top k customers' share of held-out revenue, averaged over all k.
    revenue = ltv.monthly_fee * ltv.months
    gain = ltv.rank(pct=True).mul(revenue, axis=0).sum() / revenue.sum()
    assert gain.expected_revenue > gain.monthly_fee


def test_lifetime_value_matches_monthly_projection(spark):
    customers = {"new": (0, 20), "settled": (23, 50), "ancient": (2**31 - 1, 50)}
    rows = [
        {
            "customer_id": customer_id,
            "tenure_months": str(tenure),
            "monthly_charges": str(fee),
        }
        for customer_id, (tenure, fee) in customers.items()
    ]
    facts_df = clean(
        extract(spark, "core", *rows, {"customer_id": "gone", "churn_label": "Yes"})
    )
    snapshots_df = risk.active_snapshots(
        facts_df, extract(spark, "demographics"), extract(spark, "services")
    )
    model = CategoricalModel(
        -2.0,
        {
            "tenure_band": {str(n): -n / 4 for n in range(10)},
            "price_move": {"same": -0.5},
        },
    )
    ltv = {
        row.customer_id: row
        for row in lifetime.expected_lifetime_value(snapshots_df, model).collect()
    }

    assert ltv.keys() == customers.keys()
    for customer_id, (tenure, fee) in customers.items():
        months_ahead = np.arange(60)
        bands = np.searchsorted(risk.TENURE_EDGES, tenure + months_ahead, side="right")
        hazards = 1 / (1 + np.exp(2 + bands / 4 + 0.5 * (months_ahead > 0)))
        survival = np.cumprod([1, *(1 - hazards[:-1])])
        discounted_revenue = fee * survival * 1.1 ** (-(months_ahead + 1) / 12)
        assert (
            ltv[customer_id].risk,
            ltv[customer_id].expected_months,
        ) == pytest.approx((hazards[0], survival.sum()))
        assert float(ltv[customer_id].expected_revenue) == pytest.approx(
            discounted_revenue.sum(), abs=0.01
        )
        retention_gain = (
            discounted_revenue[1:].sum() / (1 - hazards[0])
            - discounted_revenue[1:].sum()
        )
        assert float(ltv[customer_id].revenue_at_risk) == pytest.approx(
            retention_gain, abs=0.01
        )
    assert [
        row.offer_rank
        for row in sorted(ltv.values(), key=lambda row: -row.revenue_at_risk)
    ] == [1, 2, 3]


def test_charge_imputation_beats_median_baseline(spark, samples):
    sample_dir = str(samples / "sf0.01")
    imputed = (
        predictions.impute_monthly_charges(spark, sample_dir)
        .toArrow()
        .sort_by("row_id")
    )
    splits_sql = """
        SELECT row_id, CASE WHEN coalesce(monthly, -1) < 0 THEN 'missing'
                            WHEN date_sk // 100 = max(date_sk // 100) OVER () THEN 'test' ELSE 'train' END AS split,
               IF(monthly >= 0, monthly_charges, NULL) AS actual
        FROM facts ORDER BY row_id"""
    assert (
        imputed.drop_columns("predicted").to_pylist()
        == run_sql(sample_dir, build_query(FACTS, splits_sql)).to_pylist()
    )

    imputed = imputed.to_pandas().astype({"actual": float})
    held_out = imputed[imputed.split == "test"]
    median = imputed.actual[imputed.split == "train"].median()
    assert imputed.predicted.between(0, 1000).all()
    assert (held_out.actual - held_out.predicted).abs().mean() < 0.6 * (
        held_out.actual - median
    ).abs().mean()


def test_segments_converge_with_lower_inertia_than_quantile_bins(spark, samples):
    clustered = (
        predictions.cluster_customers(spark, str(samples / "sf0.01"))
        .toArrow()
        .to_pandas()
    )
    clustered = clustered.sort_values(["total_charges", "customer_id"])
    points = clustered[list(segments.SEGMENT_MEASURES)].astype(float)
    points = ((points - points.mean()) / points.std(ddof=0)).to_numpy()
    centroids = pd.DataFrame(points).groupby(clustered.segment.to_numpy()).mean()
    assigned_sq_dist = (
        (points - centroids.loc[clustered.segment].to_numpy()) ** 2
    ).sum(axis=1)
    nearest_sq_dist = (
        ((points[:, None] - centroids.to_numpy()) ** 2).sum(axis=2).min(axis=1)
    )
    assert set(clustered.segment) == set(range(5))
    assert (assigned_sq_dist <= nearest_sq_dist).mean() >= 0.99
    assert assigned_sq_dist.sum() < sum(
        ((group - group.mean(axis=0)) ** 2).sum() for group in np.array_split(points, 5)
    )


@pytest.mark.parametrize(
    ("charges", "groups"), [([], 0), ([5, 5, 5], 1), ([5, 5, 5, 5, 5, 9, 9], 2)]
)
def test_customers_with_identical_features_share_a_segment(spark, charges, groups):
    customers_df = create_dataframe(
        spark,
        [(str(n), 1, 1, charge) for n, charge in enumerate(charges)],
        CUSTOMER_SCHEMA,
    )
    assignments = set(
        values(segments.segment_customers(customers_df), "total_charges", "segment")
    )
    assert len(assignments) == len({segment for _, segment in assignments}) == groups


def test_approx_distinct_customer_counts_are_within_tolerance(spark, samples):
    sample_dir = str(samples / "sf0.1")
    exact_sql = """
        SELECT period, count(*), count(DISTINCT customer_id), count(DISTINCT customer_id) FILTER (churn_flag = 1)
        FROM facts, unnest([strftime(load_date, '%Y-%m'), year || '-Q' || quarter(load_date), year::VARCHAR, 'all'])
             AS periods (period)
        GROUP BY period ORDER BY period"""
    expected = [
        tuple(row.values())
        for row in run_sql(sample_dir, build_query(FACTS, exact_sql)).to_pylist()
    ]
    for estimated, exact in zip(
        values(reports.approx_distinct_customers(spark, sample_dir)),
        expected,
        strict=True,
    ):
        assert estimated[:2] == exact[:2]
        assert estimated[2:] == pytest.approx(exact[2:], rel=0.05, abs=2)


def test_approx_quantiles_are_within_rank_error_tolerance(spark, samples):
    sample_dir = str(samples / "sf0.01")
    groups = (
        run_sql(sample_dir, build_query(FACTS, "FROM facts"))
        .to_pandas()
        .groupby(["year", "month", "churn_flag"])
    )
    estimates = reports.approx_charge_quantiles(spark, sample_dir).collect()
    assert len(estimates) == 3 * len(groups)
    for row in estimates:
        group = groups.get_group(row[:3])[row.measure]
        assert row.fact_rows == len(group)
        for quantile, value in zip((0.1, 0.5, 0.9, 0.99), row[5:], strict=True):
            ranks = np.arange((group < value).sum(), (group <= value).sum()) + 1
            assert np.abs(ranks - quantile * len(group)).min() <= 0.005 * len(group) + 1
