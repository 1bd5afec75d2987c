"""Tests that loads avoid unnecessary per-row work and that optimizations do not change results."""

import re
from decimal import Decimal

import pytest
from pyspark.sql import DataFrameWriter

from churnhouse.model import FACT, PORTAL, STAGING
from churnhouse.operators import joins
from churnhouse.quality.reconciliation import compute_control_totals
from churnhouse.sources.extracts import SCHEMAS, Sources
from churnhouse.sources.sheets import from_portal, filter_by_source
from churnhouse.sources.workbooks import extract_workbooks
from churnhouse.warehouse import monthly
from churnhouse.warehouse.staging import clean, route_rows
from tests.support import FEB, JAN, extract, create_dataframe, values


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.usefixtures("no_broadcast")
def test_incremental_load_scans_ids_once_and_looks_up_keys_without_sorting(
    spark, warehouse, monkeypatch
):
    original_write = DataFrameWriter.parquet
    staging_plans = []

    def record_and_write(writer, *args, **kwargs):
        if f".{STAGING.name}[" in (plan := get_physical_plan(writer._df)):
            staging_plans.append(plan)
        original_write(writer, *args, **kwargs)

    monthly.load(warehouse, extract(spark, "core", {"customer_id": "a"}), Sources())
    monkeypatch.setattr(DataFrameWriter, "parquet", record_and_write)
    incremental_df = extract(
        spark,
        "core",
        *({"customer_id": name, "load_date": FEB} for name in ("a", "b", "b", None)),
    )
    monthly.load(warehouse, incremental_df, Sources())
    assert len(staging_plans) == 2
    assert "ShuffledHashJoin" in staging_plans[1] and "Sort" not in staging_plans[1]
    assert values(
        compute_control_totals(warehouse.read(FACT)),
        "fact_rows",
        "unkeyed_rows",
        "customers",
    ) == [(5, 1, 2)]


@pytest.mark.usefixtures("no_broadcast")
def test_large_lookup_falls_back_to_sort_merge_join(spark):
    row_count = (
        joins._MAX_HASH_JOIN_ROWS * joins.get_shuffle_partitions(spark.range(0)) + 1
    )
    joined_df = joins.lookup_join(
        spark.range(3), spark.range(row_count), ["id"], spread_by=[], countable=True
    )
    assert "SortMergeJoin" in get_physical_plan(joined_df)


def test_rows_without_channel_overwrite_only_the_specified_channel(spark, warehouse):
    cleaned_df = clean(
        extract(
            spark, "core", {"customer_id": "a"}, {"customer_id": "b", "load_date": None}
        )
    )
    warehouse.append(STAGING, cleaned_df)
    for _ in range(2):
        write_result = warehouse.replace_partitions(STAGING, cleaned_df, channel=PORTAL)
    assert write_result.folders == {(20240131, PORTAL), (None, PORTAL)}
    expected = [("extract", "a"), ("extract", "b"), ("portal", "a"), ("portal", "b")]
    assert values(warehouse.read(STAGING), "channel", "customer_id") == expected


def test_cleaning_codegen_stays_under_method_size_limit(spark, tmp_path, capsys):
    extract(spark, "core", {"customer_id": "a"}).write.parquet(str(tmp_path / "core"))
    route_rows(spark.read.parquet(str(tmp_path / "core"))).explain("codegen")
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        < 4000
    )


def test_filter_by_source_uses_partition_pruning(spark):
    source_names = ("core", "location", "services")
    rows = [
        (index, 1, JAN, name, ["id"], [[name]])
        for index, name in enumerate(source_names)
    ]
    uploads_df = create_dataframe(spark, rows, SCHEMAS["portal_sheets"]).selectExpr(
        "*", "'upload' AS path"
    )
    location_df = filter_by_source(
        extract_workbooks(uploads_df, decode=from_portal, by_source=True), ["location"]
    )
    assert re.search(
        r"PartitionFilters: \[[^\]]*source_name", get_physical_plan(location_df)
    )
    assert values(location_df, "source_name", "cell_rows") == [
        ("location", [["location"]])
    ]
    assert filter_by_source(
        extract_workbooks(uploads_df.limit(0), decode=from_portal, by_source=True),
        source_names,
    ).isEmpty()


def test_distinct_customer_count_is_exact_across_key_range(spark):
    keys = [*range(-70, 130), 2**40, 2**63 - 1, -(2**63)]
    rows = [(1, key, 1, Decimal("0.25")) for key in (*keys, *keys, None)] + [
        (2, None, 0, Decimal(3))
    ]
    facts_df = create_dataframe(
        spark,
        rows,
        "date_sk bigint, customer_sk bigint, churn_flag tinyint, monthly_charges decimal(10,2)",
    )
    assert values(compute_control_totals(facts_df, "date_sk")) == [
        (1, 407, 1, 203, 407, Decimal("101.75")),
        (2, 1, 1, 0, 0, 3),
    ]
