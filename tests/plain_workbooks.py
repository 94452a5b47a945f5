"""A slow, simple reference XLSX reader that shares no code with the library's reader."""

import io
import math
import zipfile
from datetime import datetime, timedelta
from xml.dom.minidom import Element, parseString

import numpy as np

from tests.exports import HEADER


def reference_workbook_lines(content: bytes) -> list[tuple]:
    """Return each line's row number and eight typed values, or no rows if the file is invalid."""
    try:
        cells = _read_cells(zipfile.ZipFile(io.BytesIO(content)))
    except zipfile.BadZipFile:
        return []
    columns = {value: column for (row, column), value in cells.items() if row == 1}
    if not set(HEADER) <= set(columns):
        return []
    converters = (
        _text,
        _text,
        _text,
        _to_int,
        _to_timestamp_string,
        _to_float,
        _to_float,
        _text,
    )
    lines = [
        (
            row,
            *(
                convert(cells.get((row, columns[name])))
                for name, convert in zip(HEADER, converters)
            ),
        )
        for row in {row for row, _ in cells} - {1}
    ]
    return [line for line in lines if line[1:] != (None,) * len(HEADER)]


def _read_cells(archive: zipfile.ZipFile) -> dict[tuple[int, str], str | float]:
    def find_elements(part: str, tag: str) -> list[Element]:
        exists = part in archive.namelist()
        return (
            parseString(archive.read(part)).getElementsByTagName(tag) if exists else []
        )

    def get_text(element: Element, tag: str) -> str:
        return "".join(
            node.data
            for descendant in element.getElementsByTagName(tag)
            for node in descendant.childNodes
        )

    first_sheet_id = find_elements("xl/workbook.xml", "sheet")[0].getAttribute("r:id")
    relationships = find_elements("xl/_rels/workbook.xml.rels", "Relationship")
    (sheet_path,) = (
        rel.getAttribute("Target")
        for rel in relationships
        if rel.getAttribute("Id") == first_sheet_id
    )
    shared_strings = [
        get_text(item, "t") for item in find_elements("xl/sharedStrings.xml", "si")
    ]
    cells = {}
    for cell in find_elements("xl/" + sheet_path.removeprefix("/xl/"), "c"):
        address = cell.getAttribute("r")
        cell_type = cell.getAttribute("t")
        raw_value = get_text(cell, "v")
        position = int(address[1:]), address[0]
        if cell_type in ("inlineStr", "str"):
            cells[position] = raw_value or get_text(cell, "t")
        elif raw_value and cell_type != "e":
            cells[position] = (
                shared_strings[int(raw_value)] if cell_type == "s" else float(raw_value)
            )
    return cells


def _to_float(value) -> float | None:
    return value if isinstance(value, float) and math.isfinite(value) else None


def _to_int(value) -> int | None:
    return int(value) if _to_float(value) is not None and value.is_integer() else None


def _text(value) -> str | None:
    if not isinstance(value, float):
        return value or None
    return np.format_float_positional(value, trim="-")


def _to_timestamp_string(value) -> str | None:
    if not isinstance(value, float):
        return value or None
    return str(datetime(1899, 12, 30) + timedelta(seconds=round(value * 86_400)))
