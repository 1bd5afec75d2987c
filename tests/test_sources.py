"""Test the workbook, extract, CSV and database sources."""

import datetime
from itertools import product

import pytest
from pyspark.sql.functions import collect_list, sort_array
from pyspark.sql.types import StructType

from churnhouse.model import STAGING
from churnhouse.operators.columns import MissingColumnsError
from churnhouse.plans.intake import validate_source_files
from churnhouse.plans.loading import source_fallback
from churnhouse.sources.csv_folder import read_csv_folder, write_csv_folder
from churnhouse.sources.extracts import SCHEMAS, as_extract, table_path
from churnhouse.sources.sheets import explode_cells, select_sheet_metadata
from churnhouse.sources.workbooks import (
    decode_workbooks,
    extract_workbooks,
    read_workbook_folder,
)
from churnhouse.warehouse.csv_staging import stage_csv_folder
from churnhouse.warehouse.staging import clean
from tests.support import FEB, JAN, MAR, extract, create_dataframe, values
from tests.workbooks import workbook, workbook_files, build_workbook_from_xml


def test_decodes_all_cell_types(spark):
    shared_strings = "<si><t>NA</t></si><si><r><t>a </t></r><r><t>b_x000D_</t></r><rPh><t>guide</t></rPh></si>"
    cells = [
        't="s"><v>1</v>',
        't="s"><v>0</v>',
        "><v>1.0</v>",
        "><f>1+1</f><v>2.50</v>",
        't="str"><f>A1</f><v>3.0</v>',
        't="b"><v>0</v>',
    ]
    rows = "".join(
        f'<row><c r="AB{n}" {cell}</c></row>' for n, cell in enumerate(cells, start=2)
    )
    trailing_rows = '<row r="9"><c r="AB9" t="e"><v>#REF!</v></c></row><row r="12"><c r="A12"/></row>'
    content = build_workbook_from_xml(
        f'<row><c r="AB1" t="s"><v>0</v></c></row>{rows}{trailing_rows}', shared_strings
    )
    cells_df = explode_cells(
        decode_workbooks(workbook_files(spark, (1, "core", content)))
    )
    expected = ["a b\r", None, "1", "2.50", "3.0", "False", None, None]
    assert values(cells_df) == [
        (1, row_no, 28, "NA", value) for row_no, value in enumerate(expected, start=2)
    ]


def test_large_sheet_is_decoded_in_blocks(spark):
    content = workbook(["n"], *([str(n)] for n in range(2, 10_000)))
    sheets_df = decode_workbooks(workbook_files(spark, (1, "core", content)))
    assert sheets_df.count() > 1
    assert values(select_sheet_metadata(sheets_df), "row_count") == [9998]
    assert values(explode_cells(sheets_df), "row_no", "value") == [
        (n, str(n)) for n in range(2, 10_000)
    ]


def test_corrupt_workbooks_are_skipped_with_warning(spark, caplog):
    valid = workbook(["id"], ["a"])
    # Synthetic test data: each file is corrupted in a different way.
    corrupt = [
        b"",
        b"id;churn",
        valid[:-30],
        valid.replace(b"<t>a</t>", b"<t>b</t>"),
        build_workbook_from_xml("<row><c></row>"),
    ]
    corrupt += [
        build_workbook_from_xml('<row><c t="s"><v>-1</v></c></row>'),
        build_workbook_from_xml('<row r="99999999"><c/></row>'),
    ]
    sheets_df = extract_workbooks(
        workbook_files(spark, *((1, "core", content) for content in [valid, *corrupt]))
    )
    assert values(explode_cells(sheets_df)) == [(1, 2, 1, "id", "a")]
    assert f"{len(corrupt)} workbooks are unreadable" in caplog.text


def test_infers_delivery_load_date_and_source_from_path(spark, tmp_path):
    paths = [
        "2024-01-31/7/core.xlsx",
        "2024-01-31/7/Acme_customer_churn_location.XLSX",
        "2024-01-31/7/~$core.xlsx",
    ]
    for path in [
        *paths,
        "north/CustomerChurn.xlsx",
        "north/Acme_customer_churn.xlsx",
        "north/score.xlsx",
        "notes.txt",
    ]:
        (tmp_path / path).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / path).write_bytes(workbook(["id"]))
    files_df = read_workbook_folder(spark, str(tmp_path), FEB)
    deliveries_df = files_df.groupBy("delivery_id", "load_date").agg(
        sort_array(collect_list("source_name"))
    )
    assert values(deliveries_df.drop("delivery_id")) == [
        (JAN, ["core", "location"]),
        (FEB, ["core", "fallback", "score"]),
    ]
    next_month_df = read_workbook_folder(spark, str(tmp_path), MAR)
    assert set(
        values(next_month_df.join(files_df, "delivery_id", "left_anti"), "load_date")
    ) == {MAR}
    assert values(validate_source_files(spark, str(tmp_path)), "headers") == ["id"] * 5


def test_as_extract_adapts_arbitrary_dataframe_for_cleaning(spark, tmp_path):
    (tmp_path / "export.csv").write_text(
        "Customer ID,Tenure,Colour\na,12.9,red\nb,-1,blue\n"
    )
    facts_df = clean(
        as_extract(spark.read.csv(str(tmp_path), header=True), "core", JAN)
    ).orderBy("row_id")
    rows = facts_df.select(
        "customer_id", "date_sk", "tenure_months", "monthly_charges", "churn_label"
    ).collect()
    assert rows == [("a", 20240131, 12, 0, "Unknown"), ("b", 20240131, 0, 0, "Unknown")]


def test_source_fallback_requires_at_least_one_source(spark, tmp_path):
    with pytest.raises(ValueError, match="both missing or empty"):
        source_fallback(spark, str(tmp_path))
    extract(spark, "fallback", {"id": "a"}).write.parquet(
        table_path(str(tmp_path), "fallback_extract")
    )
    assert values(
        source_fallback(spark, str(tmp_path)), "source_name", "customer_id"
    ) == [("fallback", "a")]


def test_csv_round_trip_is_lossless(spark, tmp_path):
    alphabet = [
        "",
        '"',
        ",",
        "\\",
        "\n",
        "\r",
        " ",
        "\t",
        "#",
        "a",
        "\x00",
        "\N{BYTE ORDER MARK}",
        "\N{GRINNING FACE}",
    ]
    texts = [
        None,
        "null",
        "first",
        *("".join(chars) for chars in product(alphabet, repeat=3)),
    ]
    df = create_dataframe(
        spark,
        [(text, n, text) for n, text in enumerate(texts)],
        "first string, n int, last string",
    )
    write_csv_folder(df.repartition(3), str(tmp_path / "csv"))
    assert values(read_csv_folder(spark, str(tmp_path / "csv"), df.schema)) == values(
        df
    )


def test_reads_spreadsheet_csv_with_bom_and_crlf(spark, tmp_path):
    (tmp_path / "export.csv").write_bytes(
        'id,note\r\n1,"a,b"\r\n2,\r\n'.encode("utf-8-sig")
    )
    schema = StructType.fromDDL("id int, note string")
    assert values(read_csv_folder(spark, str(tmp_path), schema)) == [
        (1, "a,b"),
        (2, None),
    ]


def test_csv_staging_rejects_files_with_missing_columns(spark, warehouse, tmp_path):
    core_df = extract(spark, "core", {"notes": "kept"})
    csv_dir = str(tmp_path / "csv")
    write_csv_folder(core_df, csv_dir)
    assert stage_csv_folder(warehouse, csv_dir).staged_rows == 1
    core_df.drop("total_charges").write.csv(csv_dir, header=True, mode="append")
    with pytest.raises(MissingColumnsError, match="total_charges"):
        stage_csv_folder(warehouse, csv_dir)
    assert values(warehouse.read(STAGING), "notes") == ["kept"]


def test_csv_staging_resolves_header_order_and_aliases_per_file(warehouse, tmp_path):
    (tmp_path / "csv").mkdir()
    common_headers = "load_date,total_charges,Tenure,Monthly Charges\n"
    (tmp_path / "csv" / "one [1] 100%.csv").write_text(
        f"row_id,Id,Churn,notes,{common_headers}1,a,Yes,note,2024-01-31,9,3,1\n"
    )
    (tmp_path / "csv" / "two.csv").write_text(
        f'"x,y",ChurnLabel, Customer ID,Row ID,{common_headers}?,No,b,2,2024-01-31,8,4,2\n'
    )
    stage_csv_folder(warehouse, str(tmp_path / "csv"))
    staged_rows = values(
        warehouse.read(STAGING),
        "row_id",
        "customer_id",
        "churn_flag",
        "tenure_months",
        "notes",
    )
    assert staged_rows == [(1, "a", 1, 3, "note"), (2, "b", 0, 4, None)]


@pytest.fixture
def customers(spark):
    multibyte_id = "\N{GRINNING FACE}" * 64
    rows = [
        {
            "customer_sk": 2**40,
            "customer_id": multibyte_id,
            "gender": "",
            "effective_to": datetime.date(2024, 2, 29),
        }
    ]
    return create_dataframe(
        spark,
        [*rows, {"customer_sk": 1, "customer_id": " a ", "is_current": 1}],
        SCHEMAS["stored_customers"],
    )
