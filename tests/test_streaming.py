"""Test that streaming results match batch results across restarts, out-of-order rows and replayed batches."""

from dataclasses import replace
from datetime import datetime
from decimal import Decimal
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import lit

from churnhouse.model import QUARANTINE, STAGING
from churnhouse.streaming import loads, monitors
from churnhouse.streaming.runner import state_partitions, watch_table, watch_workbooks
from tests.support import FEB, JAN, MAR, extract, create_dataframe, values
from tests.workbooks import workbook

FIRST_BATCH = [
    {"row_id": 5, "customer_id": "a", "load_date": MAR, "monthly_charges": "30"},
    {"row_id": 2, "customer_id": "b"},
    {"row_id": 3, "customer_id": None},
]
SECOND_BATCH = [
    {
        "row_id": 1,
        "customer_id": "a",
        "churn_label": "Yes",
        "received_at": datetime(2024, 4, 2, 9, 30),
    },
    {"row_id": 4, "customer_id": None},
    {"row_id": 6, "customer_id": "c", "load_date": FEB, "churn_label": "1"},
    {"row_id": 7, "customer_id": "b", "tenure_months": "3e9"},
]


def delete_last_commit(warehouse):
    """Delete the last checkpoint commit to simulate a crash after the write, so the batch is replayed on restart."""
    commits = sorted(
        Path(urlparse(warehouse.location).path).glob("_streams/*/commits/[0-9]")
    )
    for file in commits[-1].parent.glob(f"*{commits[-1].name}*"):
        file.unlink()


@pytest.fixture
def feed(spark, warehouse, tmp_path):
    def run_with_replay(job, *inputs):
        landing_dir = str(tmp_path / "landing")
        for batch in (FIRST_BATCH, SECOND_BATCH, None):
            if batch:
                extract(spark, "core", *batch).coalesce(1).write.parquet(
                    landing_dir, mode="append"
                )
            else:
                delete_last_commit(warehouse)
            query = job(
                warehouse, watch_table(spark, landing_dir, "core_extract"), *inputs
            )
            query.awaitTermination()
        assert [
            progress.batchId
            for progress in query.recentProgress
            if progress.numInputRows
        ] == [1]
        return query

    return run_with_replay


def test_stages_valid_rows_and_quarantines_invalid_rows(warehouse, feed):
    feed(loads.stage_stream)
    assert values(warehouse.read(STAGING), "row_id") == [1, 2, 3, 4, 5, 6]
    assert values(warehouse.read(QUARANTINE), "row_id") == [7]


def test_same_row_id_from_different_sources_is_not_deduplicated(spark, warehouse):
    df = extract(spark, "core", {})
    for source_columns in ({"sheet_id": lit(9)}, {"source_name": lit("fallback")}, {}):
        loads.stage_batch(warehouse, df.withColumns(source_columns))
    assert warehouse.read(STAGING).count() == 3


def test_deduplicates_resent_rows(warehouse, feed):
    feed(loads.drop_resent_rows)
    assert values(warehouse.read(loads.DISTINCT_ROWS), "customer_id") == [
        None,
        "a",
        "a",
        "b",
        "b",
        "c",
    ]


def test_tracks_kpis_per_state(spark, warehouse, feed):
    feed(
        monitors.track_state_kpis,
        extract(
            spark,
            "location",
            *({"customer_id": customer_id, "state": "S"} for customer_id in "ab"),
        ),
    )
    report = values(
        monitors.STATE_KPIS.read(warehouse),
        "month",
        "state",
        "total_customers",
        "churn_rate_pct",
    )
    assert report == [
        (1, None, 2, 0),
        (1, "S", 2, 50),
        (2, None, 1, 100),
        (3, "S", 1, 0),
    ]


def test_tracks_customer_status(spark, warehouse, feed):
    with state_partitions(spark, 3):
        query = feed(monitors.track_customer_status)
    assert query.lastProgress.stateOperators[0].numShufflePartitions == 3
    assert values(monitors.CUSTOMER_STATUS.read(warehouse)) == [
        ("a", "won_back", JAN, MAR, JAN, 30, 2),
        ("b", "active", JAN, JAN, None, 10, 1),
        ("c", "churned", FEB, FEB, FEB, 10, 1),
    ]
    emitted_rows = values(
        warehouse.read(monitors.CUSTOMER_STATUS.log),
        "batch_id",
        "customer_id",
        "status",
    )
    assert emitted_rows == [
        (0, "a", "active"),
        (0, "b", "active"),
        (1, "a", "won_back"),
        (1, "c", "churned"),
    ]


@pytest.mark.parametrize(
    ("report", "column", "expected"),
    [
        (monitors.STATE_KPIS, "total_customers", [6, 9]),
        (monitors.CUSTOMER_STATUS, "fact_rows", [4, 5]),
    ],
    ids=["summed", "latest"],
)
def test_log_compaction_preserves_report_when_batch_is_replayed(
    spark, warehouse, report, column, expected
):
    report = replace(report, max_batches=3)
    report.create(warehouse)
    for batch_id in (0, 1, 2, 3, 4, 4):
        row = {
            "state": "ab"[batch_id % 2],
            "customer_id": "ab"[batch_id % 2],
            column: batch_id + 1,
        }
        report.publish(
            warehouse, create_dataframe(spark, [row], report.schema), batch_id
        )
    assert values(warehouse.read_view(report.name), column) == expected
    assert warehouse.partitions(report.log) == {3, 4}


def test_tracks_hourly_arrivals(spark, warehouse, feed):
    query = feed(monitors.track_arrivals)
    assert query.lastProgress.stateOperators[0].numShufflePartitions == 4
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"
    expected = [
        (datetime(2024, 2, 1, 3), 6, 0, 3, JAN),
        (datetime(2024, 4, 2, 9), 1, 1, 0, JAN),
    ]
    assert values(monitors.HOURLY_ARRIVALS.read(warehouse)) == expected


def test_workbook_ingestion_records_each_file_outcome_once(spark, warehouse, tmp_path):
    valid = workbook(["Monthly Charges", "Churn"], ["1.5", "Yes"], ["2", "No"])
    # The second file is intentionally not a valid workbook.
    contents = [
        valid,
        b"plain text",
        workbook(["Id"]),
        workbook(["Other"], ["x"]),
        workbook(["Id"], ["x" * 65]),
        valid,
    ]
    for delivery, content in enumerate(contents):
        (tmp_path / "landing" / str(delivery)).mkdir(parents=True)
        (tmp_path / "landing" / str(delivery) / "core.xlsx").write_bytes(content)
    (tmp_path / "landing" / "1" / "fallback.xlsx").write_bytes(valid)

    files_df = watch_workbooks(spark, str(tmp_path / "landing"), files_per_batch=4)
    loads.ingest_workbooks(warehouse, files_df).awaitTermination()
    delete_last_commit(warehouse)
    loads.ingest_workbooks(warehouse, files_df).awaitTermination()
    expected_failures = [
        (outcome, 0, 0, 0)
        for outcome in ("empty", "misfit", "no_columns", "unreadable")
    ]
    expected_staged = [("staged", 2, 1, Decimal("3.5"))] * 2
    assert values(loads.ingested_files(warehouse).drop("file_id")) == sorted(
        expected_failures + expected_staged
    )
