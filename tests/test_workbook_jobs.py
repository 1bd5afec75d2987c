"""Test the workbook jobs against a single-process reference implementation using the sample deliveries."""

from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pyarrow.parquet as pq
import pytest

from churnhouse.functions.dates import key_of_day
from churnhouse.plans import intake, intake_sql, loading, loading_sql
from churnhouse.sources.layouts import SOURCE_NAMES
from tests.support import run_sql, values
from tests.workbooks import (
    reference_decode,
    reference_records,
    reference_staging_result,
)


@pytest.fixture(scope="module")
def folder(samples):
    return str(samples / "sf0.01")


@pytest.fixture(scope="module")
def files(folder):
    return (
        pq.read_table(f"{folder}/workbook_files.parquet").sort_by("file_id").to_pylist()
    )


@pytest.fixture(scope="module")
def main_files(files):
    by_delivery = {}
    for source_name in ("fallback", "core"):
        by_delivery |= {
            f["delivery_id"]: f
            for f in files
            if f["source_name"] == source_name and reference_records(f)
        }
    return list(by_delivery.values())


def test_scanned_cells_match_reference(spark, folder, files):
    expected = []
    for file in files:
        headers, rows = reference_decode(file["content"]) or ({}, {})
        for row_no, row in rows.items():
            expected += [
                (file["file_id"], row_no, n, header, row.get(n))
                for n, header in headers.items()
            ]
    assert Counter(values(intake.scan_workbooks(spark, folder))) == Counter(expected)


def test_file_validation_matches_reference(spark, folder, files):
    report = values(intake.validate_source_files(spark, folder))
    assert {row[2] for row in report} == {True, False}
    for file, (*actual, error) in zip(files, report, strict=True):
        sheet = reference_decode(file["content"])
        metadata = (
            (len(sheet[1]), len(sheet[0]), "|".join(sheet[0].values()))
            if sheet
            else (None, None, None)
        )
        assert actual == [file["file_id"], file["source_name"], bool(sheet), *metadata]
        assert bool(error) == (not sheet)


def test_source_sets_match_reference(spark, folder, files, main_files):
    expected = {
        (f["delivery_id"], name): (None, "missing", 0, False)
        for f in files
        for name in SOURCE_NAMES
    }
    for file in files:
        sheet = reference_decode(file["content"])
        row_count = len(sheet[1]) if sheet else 0
        outcome = "loaded" if row_count else "empty" if sheet else "unreadable"
        expected[file["delivery_id"], file["source_name"]] = (
            file["file_id"],
            outcome,
            row_count,
            file in main_files,
        )
    assert values(intake.extract_source_sets(spark, folder)) == [
        (*key, *expected[key]) for key in sorted(expected)
    ]


def test_staging_matches_reference(spark, folder, main_files):
    expected = [
        (
            file["delivery_id"],
            row_no,
            file["source_name"],
            key_of_day(file["load_date"]),
            *staged_values,
        )
        for file in main_files
        for row_no, *staged_values in reference_staging_result(file)[1]
    ]
    assert values(loading.run_etl(spark, folder)) == sorted(expected)


def test_end_to_end_kpis_match_reference(spark, folder, files, main_files):
    def build_customer_lookup(source_name, column, normalize):
        first_values = {}
        for file in files:
            for row in (
                reference_records(file).values()
                if file["source_name"] == source_name
                else ()
            ):
                if row.get("customer_id") is not None:
                    first_values.setdefault(
                        row["customer_id"][:64],
                        row.get(column) and normalize(row[column]),
                    )
        return first_values

    lookups = [
        build_customer_lookup("demographics", "gender", lambda text: text[:16]),
        build_customer_lookup("location", "state", lambda text: text[:64]),
        build_customer_lookup("services", "contract", lambda text: text.strip()[:32]),
    ]
    groups = defaultdict(list)
    for file in main_files:
        for _, customer_id, charge, _, _, flag, _ in reference_staging_result(file)[1]:
            day = file["load_date"]
            groups[
                day.year, day.month, *(lookup.get(customer_id) for lookup in lookups)
            ].append((flag, charge))
    expected = []
    for key, facts in groups.items():
        churn_count, charges = map(sum, zip(*facts))
        totals = (Decimal(100 * churn_count), charges)
        means = (
            (total / len(facts)).quantize(Decimal("0.01"), ROUND_HALF_UP)
            for total in totals
        )
        expected.append((*key, churn_count, len(facts), *means))
    assert Counter(values(loading.workbooks_to_kpis(spark, folder))) == Counter(
        expected
    )


def test_all_channels_load_into_one_warehouse_without_data_loss(
    spark, folder, main_files
):
    main_sheets_sql = """
        SELECT arg_min(sheet_id, source_name) FROM portal_sheets
        WHERE source_name IN ('core', 'fallback') AND len(cell_rows) > 0 GROUP BY delivery_id"""
    portal_sql = (
        f"FROM ({intake_sql.STAGE_MIXED_LAYOUTS}) WHERE sheet_id IN ({main_sheets_sql})"
    )
    groups = defaultdict(list)
    for channel, sql in (
        ("portal", portal_sql),
        ("extract", loading_sql.SOURCE_FALLBACK),
    ):
        for row in run_sql(folder, sql).to_pylist():
            groups[row["date_sk"], channel].append(
                (row["customer_id"], row["churn_flag"], row["monthly_charges"])
            )
    for file in main_files:
        for _, customer_id, charge, _, _, flag, _ in reference_staging_result(file)[1]:
            groups[key_of_day(file["load_date"]), "workbook"].append(
                (customer_id, flag, charge)
            )
    expected = []
    for key, facts in sorted(groups.items()):
        ids, flags, charges = zip(*facts)
        expected.append(
            (
                *key,
                len(ids),
                ids.count(None),
                len(set(ids) - {None}),
                sum(flags),
                sum(charges),
            )
        )
    assert values(loading.load_all_channels(spark, folder)) == expected
