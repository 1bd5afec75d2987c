"""Tests for staging and promotion, including reruns, corrections and interrupted loads."""

import shutil

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import expr

from churnhouse.model import (
    DIM_CUSTOMER,
    FACT,
    QUARANTINE,
    STAGING,
)
from churnhouse.operators.columns import MissingColumnsError
from churnhouse.plans import loading, loading_sql
from churnhouse.reports.movements import retention
from churnhouse.sources.extracts import Sources
from churnhouse.warehouse import monthly
from churnhouse.warehouse.facts import ForeignKeyError, append_facts
from churnhouse.warehouse.staging import RowCountError, validate_row_counts, stage
from tests.support import (
    FEB,
    JAN,
    MAR,
    assert_matches_sql,
    extract,
    list_data_files,
    values,
)

OUT_OF_RANGE_ROW = {"monthly_charges": "1e8"}


@pytest.fixture
def core(spark):
    rows = [("a", JAN), ("a", JAN), (None, JAN), ("a", FEB), ("b", FEB), ("c", MAR)]
    return extract(
        spark,
        "core",
        *({"customer_id": customer_id, "load_date": day} for customer_id, day in rows),
    )


def test_restaging_a_date_overwrites_staged_and_quarantined_rows(spark, warehouse):
    report = stage(
        warehouse,
        extract(
            spark, "core", {}, OUT_OF_RANGE_ROW, {"load_date": FEB}, {"load_date": MAR}
        ),
    )
    assert (report.staged_rows, report.refused_rows) == (3, 1)
    stage(
        warehouse,
        extract(
            spark,
            "core",
            {"row_id": 8},
            {"row_id": 9, "load_date": FEB, **OUT_OF_RANGE_ROW},
        ),
    )
    assert values(warehouse.read(STAGING), "row_id") == [4, 8]
    assert values(warehouse.read(QUARANTINE), "row_id", "reasons") == [
        (9, "missing_id,misfit")
    ]

    files_before = list_data_files(warehouse, STAGING)
    assert stage(warehouse, extract(spark, "core")).staged_rows == 0
    assert list_data_files(warehouse, STAGING) == files_before


@pytest.mark.parametrize(("rebalance", "files"), [(None, 3), (False, 6)])
def test_small_extract_is_staged_as_one_file_per_date(
    spark, warehouse, core, tmp_path, rebalance, files
):
    extract_dir = str(tmp_path / "extract")
    for _ in range(2):
        core.coalesce(1).write.mode("append").parquet(extract_dir)
    assert (
        stage(
            warehouse, spark.read.parquet(extract_dir), rebalance=rebalance
        ).staged_rows
        == 12
    )
    assert len(list_data_files(warehouse, STAGING)) == files


def test_staging_validates_required_columns_and_row_counts(warehouse, core):
    with pytest.raises(MissingColumnsError, match="tenure_months"):
        stage(warehouse, core.drop("tenure_months"))
    with pytest.raises(RowCountError):
        validate_row_counts(core, stage(warehouse, core.filter("row_id > 1")))


def test_single_date_load_inserts_only_customers_from_that_date(warehouse, core):
    monthly.load(warehouse, core, Sources(core), [FEB])
    assert values(warehouse.read(DIM_CUSTOMER), "customer_id") == ["a", "b"]


def test_orphaned_foreign_key_aborts_fact_write(warehouse, core):
    monthly.load(warehouse, core, Sources())
    facts_df = warehouse.read(FACT)
    for key in ("customer_sk", "geo_sk", "population_sk", "service_sk", "date_sk"):
        with pytest.raises(ForeignKeyError, match=f"{key} -5"):
            append_facts(
                warehouse, facts_df.withColumn(key, expr(f"IF(row_id = 3, -5, {key})"))
            )
    assert append_facts(warehouse, facts_df) == 6
    assert warehouse.read(FACT).count() == 12


@pytest.mark.usefixtures("no_broadcast")
def test_load_scans_core_twice_and_shuffles_facts_once(spark, data_dir, monkeypatch):
    original_write = DataFrameWriter.parquet
    recorded_writes = []

    def record_and_write(writer, path, *args, **kwargs):
        recorded_writes.append(
            (
                path,
                writer._df._jdf.queryExecution().executedPlan().toString(),
                writer._df.inputFiles(),
            )
        )
        original_write(writer, path, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_and_write)
    assert_matches_sql(
        loading.promote_star(spark, data_dir), data_dir, loading_sql.PROMOTE_STAR
    )
    core_plans = [
        plan
        for _, plan, files in recorded_writes
        if any("core_extract" in file for file in files)
    ]
    assert [plan.count("FileScan") for plan in core_plans] == [1, 1]
    assert "Exchange" not in core_plans[0]
    (fact_write_plan,) = (
        plan for path, plan, _ in recorded_writes if FACT.name in path
    )
    # One shuffle for each side of the key lookup join.
    assert (fact_write_plan.count("FileScan"), fact_write_plan.count("Exchange")) == (
        2,
        2,
    )
