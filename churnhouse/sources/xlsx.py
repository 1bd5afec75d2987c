"""Parse the first sheet of an .xlsx file as strings. Runs inside Spark tasks; see `sources.workbooks`."""

import io
import posixpath
import re
import zipfile
from collections.abc import Iterator
from string import ascii_uppercase, digits
from xml.etree import ElementTree
from xml.etree.ElementTree import Element

# Placeholder strings that spreadsheet exports use for missing values.
MISSING_TEXTS = frozenset(
    ["NA", "N/A", "n/a", "#N/A", "#NA", "#N/A N/A", "<NA>", "NULL", "null", "None"]
    + ["NaN", "-NaN", "nan", "-nan", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN"]
)

# Row and column limits of the .xlsx format.
_MAX_ROWS = 1_048_576
_MAX_COLUMNS = 16_384
_STREAM_BYTES = 2**19
_FIRST_COLUMNS = {letter: number for number, letter in enumerate(ascii_uppercase, 1)}
# OOXML escape sequences for control characters, and for a literal underscore that would otherwise start an escape.
_ESCAPE = re.compile(r"_x(00[01][0-9A-F]|005F)_")

Row = list[str | None]


def read_first_sheet(
    content: bytes, missing_texts: frozenset[str]
) -> tuple[Row, list[Row | None]]:
    """Return the headers from row 1 and the data from row 2 through the last non-empty row.

    Empty headers are None, as are blank rows and values that are empty, errors or in `missing_texts`. If the file is
    corrupt or not a workbook, the underlying ZIP or XML error propagates.
    """
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        sheet_path, strings_path = _locate_parts(archive)
        shared = (
            [
                _join_text_runs(item)
                for item in _iter_elements(archive, strings_path, "si")
            ]
            if strings_path
            else []
        )
        cells_by_row = _read_nonempty_cells(
            _iter_elements(archive, sheet_path, "row"), shared, missing_texts
        )

    headers = cells_by_row.pop(1, {})
    columns = range(1, max(headers, default=0) + 1)
    rows = (
        cells_by_row.pop(row_no, None)
        for row_no in range(2, max(cells_by_row, default=1) + 1)
    )
    return list(map(headers.get, columns)), [
        row and list(map(row.get, columns)) for row in rows
    ]


def _locate_parts(archive: zipfile.ZipFile) -> tuple[str, str | None]:
    """Return the archive paths of the first worksheet in tab order and of the shared string table."""
    workbook_path = dict(_read_relationships(archive, "").values())["officeDocument"]
    relationships = _read_relationships(archive, workbook_path)
    for sheet in _iter_elements(archive, workbook_path, "sheet"):
        (relationship_id,) = (
            value for name, value in sheet.items() if name.endswith("}id")
        )
        part_type, part_path = relationships[relationship_id]
        if part_type == "worksheet":
            return part_path, dict(relationships.values()).get("sharedStrings")
    raise ValueError("The workbook has no worksheet.")


def _read_relationships(
    archive: zipfile.ZipFile, part_path: str
) -> dict[str, tuple[str, str]]:
    """Return the type and path of each part referenced by `part_path`, keyed by relationship id."""
    folder, name = posixpath.split(part_path)
    return {
        relationship.attrib["Id"]: (
            posixpath.basename(relationship.attrib["Type"]),
            posixpath.normpath(
                posixpath.join("/", folder, relationship.attrib["Target"])
            ).lstrip("/"),
        )
        for relationship in ElementTree.fromstring(
            archive.read(posixpath.join(folder, "_rels", f"{name}.rels"))
        )
    }


def _iter_elements(
    archive: zipfile.ZipFile, part_path: str, tag: str
) -> Iterator[Element]:
    """Yield elements matching `tag`. Large parts are streamed, which is slower but frees each element after use."""
    if archive.getinfo(part_path).file_size < _STREAM_BYTES:
        root = ElementTree.fromstring(archive.read(part_path))
        yield from root.iter(root.tag[: root.tag.find("}") + 1] + tag)
        return
    with archive.open(part_path) as stream:
        for _, element in ElementTree.iterparse(stream):
            if element.tag.rpartition("}")[2] == tag:
                yield element
                element.clear()


def _read_nonempty_cells(
    rows: Iterator[Element], shared: list[str], missing_texts: frozenset[str]
) -> dict[int, dict[int, str | None]]:
    """Return non-empty cell values keyed by row and column. A row or cell with no address follows the previous one.

    This loop dominates decoding time, so shared strings and numbers are handled inline to avoid a function call.
    """
    cells_by_row = {}
    row_no = 0
    cell_tag = None
    value_tag = None
    shared_by_index = {str(index): text for index, text in enumerate(shared)}
    for row in rows:
        row_no = int(row.get("r", row_no + 1))
        col_no = 0
        values = {}
        for cell in row:
            address = cell.get("r")
            cell_type = cell.get("t", "n")
            col_no = (
                (_FIRST_COLUMNS.get(address.rstrip(digits)) or _column_number(address))
                if address
                else col_no + 1
            )
            if not (0 < row_no <= _MAX_ROWS and 0 < col_no <= _MAX_COLUMNS):
                raise ValueError(
                    f"Row {row_no}, column {col_no} lies outside any sheet."
                )
            if cell.tag != cell_tag:
                cell_tag = cell.tag
                value_tag = f"{cell.tag.removesuffix('c')}v"
            if cell_type == "n":
                text = cell.findtext(value_tag, "").removesuffix(".0")
            elif (
                cell_type != "s"
                or (text := shared_by_index.get(cell.findtext(value_tag))) is None
            ):
                text = _cell_text(cell, shared)
            if text:
                values[col_no] = (
                    None
                    if (text in missing_texts or cell_type == "e") and row_no > 1
                    else text
                )
        if values:
            cells_by_row.setdefault(row_no, {}).update(values)
    return cells_by_row


def _column_number(address: str) -> int:
    number = 0
    for letter in address.rstrip(digits):
        number = number * 26 + ascii_uppercase.index(letter) + 1
    return number


def _cell_text(cell: Element, shared: list[str]) -> str:
    """Return the unformatted text of a non-numeric cell. For a formula, return its cached result."""
    cell_type = cell.get("t", "n")
    namespace = cell.tag.removesuffix("c")
    if cell_type == "inlineStr":
        return "".join(map(_join_text_runs, cell.findall(f"{namespace}is")))
    raw_value = cell.findtext(f"{namespace}v")
    if not raw_value:
        return ""
    if cell_type == "s":
        if not 0 <= int(raw_value) < len(shared):
            raise ValueError(f"Shared string {raw_value} does not exist.")
        return shared[int(raw_value)]
    if cell_type == "b":
        return str(raw_value in ("1", "true"))
    return _unescape(raw_value)


def _join_text_runs(item: Element) -> str:
    """Concatenate a string item's plain text and rich text runs, excluding phonetic guides."""
    if len(item) == 1 and item[0].tag.endswith("}t"):
        return _unescape(item[0].text or "")
    elements = (
        element
        for child in item
        for element in (child if child.tag.endswith("}r") else [child])
    )
    return _unescape(
        "".join(
            element.text or "" for element in elements if element.tag.endswith("}t")
        )
    )


def _unescape(text: str) -> str:
    return (
        _ESCAPE.sub(lambda match: chr(int(match[1], 16)), text)
        if "_x" in text
        else text
    )
