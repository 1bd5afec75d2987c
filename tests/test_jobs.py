"""Tests that every deterministic job matches an independent reference SQL query."""

import importlib

import pytest
from pyspark.sql.functions import count_distinct, isnull, struct

from churnhouse.cli import get_jobs
from churnhouse.model import CITY_METRICS, GEOGRAPHY_COLUMNS, SERVICES
from churnhouse.plans import reports
from tests.support import assert_matches_sql, run_sql

JOBS = get_jobs()
STATEMENTS = {
    name: sql
    for name, job in JOBS.items()
    if (
        sql := getattr(
            importlib.import_module(f"{job.__module__}_sql"), name.upper(), None
        )
    )
}
# Surrogate keys that must be unique, each paired with the existing table whose maximum key new keys must exceed.
DISTINCT_KEYS = {
    "promote_star": ("fact_sk", None),
    "promote_star_as_of": ("fact_sk", None),
    "promote_star_ignoring_case": ("fact_sk", None),
    "load_fact_churn": ("fact_sk", "stored_facts"),
    "load_dim_customer": ("customer_sk", None),
    "database_roundtrip": ("customer_sk", None),
    "load_dim_services": ("service_sk", None),
    "load_dim_geography": ("geo_sk", None),
    "load_dim_geography_folded": ("geo_sk", None),
    "load_dim_population": ("population_sk", None),
    "merge_new_customers": ("customer_sk", "stored_customers"),
    "merge_customers_ignoring_case": ("customer_sk", "stored_customers"),
    "upsert_customer_attributes": ("customer_sk", "stored_customers"),
    "merge_customer_history": ("customer_sk", "stored_customers"),
    "merge_late_history": ("customer_sk", "stored_customers"),
}
# Foreign keys that must map one-to-one to the combined values of these columns.
SHARED_KEYS = {
    "resolve_service_key": ("service_sk", SERVICES),
    "resolve_place_keys": ("geo_sk", GEOGRAPHY_COLUMNS | CITY_METRICS),
}


@pytest.mark.parametrize("name", STATEMENTS)
def test_job_matches_reference_sql(spark, data_dir, name):
    result_df = JOBS[name](spark, data_dir)
    assert_matches_sql(result_df, data_dir, STATEMENTS[name])

    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert not any(
        operator in plan
        for operator in (
            "CartesianProduct",
            "BroadcastNestedLoopJoin",
            "BatchEvalPython",
        )
    )
    if name in DISTINCT_KEYS:
        _assert_valid_keys(result_df, data_dir, *DISTINCT_KEYS[name])
    if name in SHARED_KEYS:
        key, columns = SHARED_KEYS[name]
        counts_df = result_df.agg(
            *(
                count_distinct(struct(*names))
                for names in ([key], columns, [key, *columns])
            )
        )
        assert len(set(counts_df.first())) == 1
        assert result_df.filter(isnull(key)).isEmpty()


@pytest.mark.parametrize("job", [reports.churn_kpis, reports.stored_kpi_view])
def test_kpis_are_sorted_chronologically(spark, data_dir, job):
    months = [(row.year or 0, row.month or 0) for row in job(spark, data_dir).collect()]
    assert months == sorted(months)


def _assert_valid_keys(result_df, data_dir, key, stored_table):
    rows = result_df.toArrow().to_pylist()
    stored_keys = (
        set(run_sql(data_dir, f"SELECT {key} FROM {stored_table}")[key].to_pylist())
        if stored_table
        else set()
    )
    result_keys = {row[key] for row in rows}
    assert len(result_keys) == len(rows)
    assert min(result_keys - stored_keys) > max(stored_keys, default=0)
    if "stored_sk" in result_df.columns:
        assert all(
            row["stored_sk"] == (row[key] if row[key] in stored_keys else None)
            for row in rows
        )
