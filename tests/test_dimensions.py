"""Tests for dimension loads and SCD Type 2 customer history across repeated runs."""

from churnhouse.model import CUSTOMER_HISTORY, DIM_CUSTOMER, DIM_GEOGRAPHY
from churnhouse.warehouse import dimensions, history, links, members
from churnhouse.warehouse.staging import clean
from tests.support import APR, FEB, JAN, MAR, extract, list_data_files, values


def build_customer_extract(spark, *ids):
    return extract(
        spark, "core", *({"customer_id": customer_id} for customer_id in ids)
    )


def test_customer_load_preserves_existing_attributes_and_supports_gapless_keys(
    spark, warehouse
):
    initial_df, updated_df = (
        extract(spark, "demographics", {"customer_id": "m", "partner": flag})
        for flag in ("Y", "N")
    )
    dimensions.load_customers(
        warehouse, build_customer_extract(spark, "m"), initial_df, gapless=True
    )
    assert (
        dimensions.load_customers(
            warehouse,
            build_customer_extract(spark, "z", "m", "Z", None, ""),
            updated_df,
            gapless=True,
        )
        == 3
    )
    stored_rows = values(
        warehouse.read(DIM_CUSTOMER),
        "customer_sk",
        "customer_id",
        "partner",
        "is_current",
    )
    assert stored_rows == [
        (1, "m", "1", 1),
        (2, "", None, 1),
        (3, "Z", None, 1),
        (4, "z", None, 1),
    ]


def test_case_insensitive_load_skips_variants_of_existing_ids(spark, warehouse):
    for ids, expected_inserts in ((["Zoë", "ZOE", "zoe "], 2), (["zoe"], 0)):
        spellings_df = dimensions.summarize_id_spellings(
            clean(build_customer_extract(spark, *ids))
        )
        assert (
            dimensions.load_customers_ignoring_case(warehouse, spellings_df)
            == expected_inserts
        )


def test_locations_with_null_keys_are_reinserted_only_with_nulls_distinct(
    spark, warehouse
):
    city = {"state": "S", "city": "Köln"}
    location_df = extract(
        spark,
        "location",
        city | {"zip_code": "1"},
        city | {"latitude": "1"},
        city | {"latitude": "2"},
    )
    members_df = members.extract_location_members(location_df, DIM_GEOGRAPHY)
    variants_df = members_df.replace("Köln", "KOLN")
    assert dimensions.insert_location_members(warehouse, DIM_GEOGRAPHY, members_df) == 3
    assert dimensions.insert_location_members(warehouse, DIM_GEOGRAPHY, members_df) == 0
    assert (
        dimensions.insert_location_members(
            warehouse, DIM_GEOGRAPHY, variants_df, ignore_case=True
        )
        == 0
    )
    assert (
        dimensions.insert_location_members(
            warehouse, DIM_GEOGRAPHY, members_df, nulls_distinct=True
        )
        == 2
    )
    assert (
        dimensions.insert_location_members(warehouse, DIM_GEOGRAPHY, variants_df) == 3
    )


def test_truncated_service_value_resolves_to_its_dimension_row(spark, warehouse):
    services_df = extract(
        spark,
        "services",
        {"customer_id": "a", "online_security": " No internet service"},
    )
    assert [dimensions.load_services(warehouse, services_df) for _ in range(2)] == [
        1,
        0,
    ]
    links_df = links.resolve_service_links(warehouse, services_df)
    assert values(links_df, "service_sk", "online_security") == [
        (1, "No internet serv")
    ]


def test_customer_refresh_is_idempotent(spark, warehouse):
    dimensions.load_customers(warehouse, build_customer_extract(spark, "a", "b"))
    rows = [
        ("a", JAN, "old"),
        ("a", FEB, "new"),
        ("a", FEB, "second"),
        ("b", JAN, None),
        ("c", JAN, None),
    ]
    records = (
        {"customer_id": customer_id, "load_date": day, "gender": gender}
        for customer_id, day, gender in rows
    )
    demographics_df = extract(spark, "demographics", *records)
    assert values(history.refresh_customers(warehouse, demographics_df)) == [
        ("a", "updated"),
        ("c", "inserted"),
    ]
    files_before = list_data_files(warehouse, DIM_CUSTOMER)
    assert history.refresh_customers(warehouse, demographics_df).isEmpty()
    assert list_data_files(warehouse, DIM_CUSTOMER) == files_before
    assert values(warehouse.read(DIM_CUSTOMER), "customer_id", "gender") == [
        ("a", "new"),
        ("b", None),
        ("c", None),
    ]


def test_history_merge_is_idempotent(spark, warehouse):
    dimensions.load_customers(warehouse, build_customer_extract(spark, "a"))
    partner_by_date = {JAN: None, FEB: "Y", MAR: "N", APR: "yes"}
    rows = (
        {"customer_id": "a", "load_date": day, "partner": flag}
        for day, flag in partner_by_date.items()
    )
    demographics_df = extract(spark, "demographics", *rows)
    for batch_filter in ("row_id <= 2", "row_id > 2"):
        history.initialize_history(warehouse, warehouse.read(DIM_CUSTOMER))
        history.merge_history(warehouse, demographics_df.filter(batch_filter))
    files_before = list_data_files(warehouse, CUSTOMER_HISTORY)
    history.merge_history(warehouse, demographics_df.filter("row_id > 2"))
    assert list_data_files(warehouse, CUSTOMER_HISTORY) == files_before
    versions = values(
        warehouse.read(CUSTOMER_HISTORY),
        "version_no",
        "partner",
        "effective_from",
        "effective_to",
    )
    assert versions == [
        (1, None, None, FEB),
        (2, "1", FEB, MAR),
        (3, "0", MAR, APR),
        (4, "1", APR, None),
    ]


def test_late_arriving_loads_split_versions_and_backdate_effective_from(
    spark, warehouse
):
    genders = {
        "split": {JAN: "A", FEB: "B", MAR: "A"},
        "moved": {JAN: "A", FEB: "B", MAR: "B"},
        "absent": {JAN: "A"},
    }
    rows = (
        {"customer_id": key, "load_date": day, "gender": genders[key][day]}
        for key in genders
        for day in genders[key]
    )
    demographics_df = extract(spark, "demographics", *rows)
    history.merge_history(
        warehouse, demographics_df.filter(demographics_df.load_date != FEB)
    )
    keys_before = values(
        warehouse.read(CUSTOMER_HISTORY).filter("version_no = 1"),
        "customer_id",
        "customer_sk",
    )
    history.merge_history(
        warehouse, demographics_df.filter(demographics_df.load_date == FEB)
    )

    merged_df = warehouse.read(CUSTOMER_HISTORY)
    files_before = list_data_files(warehouse, CUSTOMER_HISTORY)
    assert values(
        merged_df,
        "customer_id",
        "version_no",
        "gender",
        "effective_from",
        "effective_to",
    ) == [
        ("absent", 1, "A", JAN, None),
        *[("moved", 1, "A", JAN, FEB), ("moved", 2, "B", FEB, None)],
        *[
            ("split", 1, "A", JAN, FEB),
            ("split", 2, "B", FEB, MAR),
            ("split", 3, "A", MAR, None),
        ],
    ]
    assert (
        values(merged_df.filter("version_no = 1"), "customer_id", "customer_sk")
        == keys_before
    )
    history.merge_history(
        warehouse, demographics_df.filter(demographics_df.load_date != FEB)
    )
    assert list_data_files(warehouse, CUSTOMER_HISTORY) == files_before
