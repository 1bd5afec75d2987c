"""Builders for small test workbooks, and a pure-Python reference implementation of the workbook loads."""

import io
import re
import string
import zipfile
from decimal import ROUND_DOWN, ROUND_HALF_UP, Decimal
from xml.dom import minidom
from xml.parsers.expat import ExpatError
from xml.sax.saxutils import escape

from pandas._libs.parsers import STR_NA_VALUES
from pyspark.sql import DataFrame, SparkSession

from churnhouse.sources.extracts import SCHEMAS
from tests.support import JAN, create_dataframe

_MAIN_NAMESPACE = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_RELATIONSHIPS_NAMESPACE = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)
# Header aliases for each staged column, in priority order, defined independently of the library's own lists.
_STAGED_HEADERS = {
    "customer_id": ["CustomerID", "customer_id", "Id"],
    "monthly_charges": ["MonthlyCharges", "monthly_charges"],
    "total_charges": ["TotalCharges", "total_charges"],
    "tenure_months": ["Tenure", "tenure_months", "TenureMonths"],
    "churn_label": ["ChurnLabel", "Churn", "churn_label"],
}


def build_workbook_from_xml(sheet_data: str, shared_strings: str = "") -> bytes:
    """Build an XLSX workbook from raw XML, with its first worksheet stored in sheet2.xml."""

    def build_relationships_xml(*relationships: tuple[str, str]) -> str:
        template = '<Relationship Id="r{}" Type="{}/{}" Target="{}"/>'
        elements = (
            template.format(index, _RELATIONSHIPS_NAMESPACE, *rel)
            for index, rel in enumerate(relationships)
        )
        return f"<Relationships>{''.join(elements)}</Relationships>"

    sheets = '<sheets><sheet r:id="r1"/><sheet r:id="r0"/></sheets>'
    parts = {
        "_rels/.rels": build_relationships_xml(("officeDocument", "xl/workbook.xml")),
        "xl/_rels/workbook.xml.rels": build_relationships_xml(
            ("worksheet", "sheet1.xml"),
            ("worksheet", "/xl/sheet2.xml"),
            ("sharedStrings", "sharedStrings.xml"),
        ),
        "xl/workbook.xml": f'<workbook xmlns="{_MAIN_NAMESPACE}" xmlns:r="{_RELATIONSHIPS_NAMESPACE}">{sheets}</workbook>',
        "xl/sheet1.xml": "<the second tab is broken",
        "xl/sheet2.xml": f'<worksheet xmlns="{_MAIN_NAMESPACE}"><sheetData>{sheet_data}</sheetData></worksheet>',
        "xl/sharedStrings.xml": f'<sst xmlns="{_MAIN_NAMESPACE}">{shared_strings}</sst>',
    }
    content = io.BytesIO()
    with zipfile.ZipFile(content, "w") as archive:
        for name, text in parts.items():
            archive.writestr(name, text)
    return content.getvalue()


def workbook(*rows: list[str]) -> bytes:
    """Build a workbook of inline string cells, using the first row as the header."""
    cells = (
        "".join(f'<c t="inlineStr"><is><t>{escape(text)}</t></is></c>' for text in row)
        for row in rows
    )
    return build_workbook_from_xml("".join(f"<row>{row}</row>" for row in cells))


def workbook_files(
    spark: SparkSession, *files: tuple[int, str, bytes], first_id: int = 1
) -> DataFrame:
    """Create a workbook_files DataFrame from (delivery, source name, content) tuples."""
    rows = [
        (n, delivery, JAN, source, content)
        for n, (delivery, source, content) in enumerate(files, first_id)
    ]
    return create_dataframe(spark, rows, SCHEMAS["workbook_files"])


def reference_decode(
    content: bytes,
) -> tuple[dict[int, str], dict[int, dict[int, str | None]]] | None:
    """Return a sample workbook's headers by column and cells by row and column, or None if it is unreadable."""

    def get_text(node: minidom.Element, tag: str) -> str:
        return "".join(
            child.data
            for element in node.getElementsByTagName(tag)
            for child in element.childNodes
        )

    def read_elements(member: str, tag: str) -> list[minidom.Element]:
        return minidom.parseString(archive.read(f"xl/{member}")).getElementsByTagName(
            tag
        )

    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
        relationships = read_elements("_rels/workbook.xml.rels", "Relationship")
        targets = {
            rel.getAttribute("Id"): rel.getAttribute("Target") for rel in relationships
        }
        cells = read_elements(
            targets[read_elements("workbook.xml", "sheet")[0].getAttribute("r:id")], "c"
        )
        shared_strings = (
            read_elements("sharedStrings.xml", "si")
            if "sharedStrings.xml" in targets.values()
            else []
        )
    except (zipfile.BadZipFile, KeyError, ExpatError):
        return None

    grid = {}
    for cell in cells:
        cell_type = cell.getAttribute("t")
        raw_value = get_text(cell, "v")
        address = cell.getAttribute("r")
        by_type = {
            "inlineStr": get_text(cell, "t"),
            "b": str(raw_value == "1"),
            "": raw_value.removesuffix(".0"),
        }
        text = (
            get_text(shared_strings[int(raw_value)], "t")
            if cell_type == "s"
            else by_type.get(cell_type, raw_value)
        )
        if text:
            is_null = address[1:] != "1" and (cell_type == "e" or text in STR_NA_VALUES)
            grid.setdefault(int(address[1:]), {})[ord(address[0]) - ord("@")] = (
                None if is_null else text
            )
    return grid.get(1, {}), {
        row_no: grid.get(row_no, {}) for row_no in range(2, max(grid, default=1) + 1)
    }


def reference_records(file: dict) -> dict[int, dict[str, str | None]]:
    """Return a file's records keyed by row number, with recognized headers mapped to canonical column names."""
    headers, rows = reference_decode(file["content"]) or ({}, {})
    indices, normalized_headers = {}, {
        n: text.strip().replace(" ", "").lower() for n, text in headers.items()
    }
    for name, aliases in (_STAGED_HEADERS | {"gender": ["Gender"]}).items():
        for alias in reversed(aliases):
            indices |= {
                name: n
                for n, text in normalized_headers.items()
                if text == alias.lower()
            }
    indices |= {
        text.strip().lower(): n
        for n, text in headers.items()
        if text.strip().lower() in ("state", "contract")
    }
    return {
        n: {name: row.get(index) for name, index in indices.items()}
        for n, row in rows.items()
    }


def reference_staging_result(file: dict) -> tuple[str, list[tuple]]:
    """Return a core file's staging outcome and its staged rows (row number, ID, measures, churn flag, label)."""

    def parse_measure(raw: str | None, unit: str, rounding: str) -> Decimal:
        match = re.fullmatch(
            r"\+?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?",
            (raw or "").strip(string.whitespace),
        )
        return Decimal(match[0] if match else 0).quantize(Decimal(unit), rounding)

    records, staged_rows = reference_records(file), []
    if not records:
        return "empty" if reference_decode(file["content"]) else "unreadable", []
    for row_no, row in records.items():
        if not row.keys() & _STAGED_HEADERS:
            return "no_columns", []
        customer_id = row.get("customer_id")
        label = row.get("churn_label", "Unknown")
        monthly = parse_measure(row.get("monthly_charges"), "0.01", ROUND_HALF_UP)
        total = parse_measure(row.get("total_charges"), "0.01", ROUND_HALF_UP)
        tenure = parse_measure(row.get("tenure_months"), "1", ROUND_DOWN)
        if (
            len(customer_id or "") > 64
            or len(label or "") > 32
            or monthly >= 10**8
            or total >= 10**10
            or tenure >= 2**31
        ):
            return "misfit", []
        churn_flag = int(
            (label or "").strip().lower() in ("yes", "true", "churned", "1")
        )
        staged_rows.append(
            (row_no, customer_id, monthly, total, tenure, churn_flag, label)
        )
    return "staged", staged_rows
