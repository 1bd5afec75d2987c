"""Test that monthly snapshots refresh incrementally and produce the same reports as the fact table."""

import datetime

from churnhouse.cli import main
from churnhouse.model import SNAPSHOTS
from churnhouse.plans.inputs import read_core, read_facts
from churnhouse.reports import lifecycle, movements
from churnhouse.sources.extracts import Sources
from churnhouse.warehouse import monthly
from churnhouse.warehouse.snapshot_store import read_snapshots, refresh_snapshots
from tests.support import FEB, JAN, extract, list_data_files, values

MID_FEB = datetime.date(2024, 2, 15)


def test_only_months_with_changed_facts_are_rebuilt(spark, warehouse):
    def build_core_extract(*rows):
        return extract(
            spark,
            "core",
            *(
                dict(zip(("customer_id", "load_date", "churn_label"), row))
                for row in rows
            )
        )

    def read_february_snapshots():
        return values(
            warehouse.read(SNAPSHOTS, [202402]),
            "customer_id",
            "churn_flag",
            "fact_rows",
        )

    assert refresh_snapshots(warehouse) == set()
    monthly.load(warehouse, build_core_extract(("a", JAN), (None, JAN)), Sources())
    assert refresh_snapshots(warehouse) == {202401}
    january_files = list_data_files(warehouse, SNAPSHOTS)

    monthly.load(
        warehouse,
        build_core_extract(("a", FEB, "Yes"), ("a", MID_FEB), ("b", MID_FEB)),
        Sources(),
    )
    assert refresh_snapshots(warehouse, [20240131]) == set()
    assert refresh_snapshots(warehouse, [20240215]) == {202402}
    assert read_february_snapshots() == [("a", 1, 2), ("b", 0, 1)]

    for load_date, expected in ((FEB, [("a", 0, 1), ("b", 0, 1)]), (MID_FEB, [])):
        monthly.reload_date(warehouse, load_date, build_core_extract(), Sources())
        assert refresh_snapshots(warehouse) == {202402}
        assert read_february_snapshots() == expected
    assert refresh_snapshots(warehouse) == set()
    assert january_files <= list_data_files(warehouse, SNAPSHOTS)


def test_snapshot_reports_match_fact_reports_without_scanning_facts(
    spark, warehouse, data_dir, tmp_path
):
    monthly.load(warehouse, read_core(spark, data_dir), Sources())
    main(
        [
            "report",
            "retention",
            "--warehouse",
            warehouse.location,
            "--output",
            str(tmp_path / "retention"),
        ]
    )
    facts_df = read_facts(spark, data_dir)
    snapshots_df = read_snapshots(warehouse)
    assert values(spark.read.parquet(str(tmp_path / "retention"))) == values(
        movements.retention(facts_df)
    )
    assert all(
        SNAPSHOTS.name in path
        for path in movements.retention(snapshots_df).inputFiles()
    )

    time_series_reports = (
        movements.revenue_bridge,
        lifecycle.cohort_retention,
        lifecycle.winback_rates,
    )
    for report in (
        *time_series_reports,
        lifecycle.subscription_spells,
        lifecycle.value_deciles,
    ):
        assert values(report(snapshots_df)) == values(report(facts_df))
