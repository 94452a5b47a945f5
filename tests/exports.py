"""Helpers for building XLSX workbooks and CSV delivery files in tests."""

import csv
import io
import re
import zipfile
from collections.abc import Sequence
from xml.sax.saxutils import escape

from tallyhouse.schemas import EXPORT_HEADERS

HEADER = tuple(EXPORT_HEADERS.values())

_SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_DOCUMENT_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)
_PACKAGE_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/package/2006/relationships"
)


class RawCell(str):
    """The XML of a cell from its attributes on, such as ``t="e"><v>#N/A</v>``."""


def make_delivery_csv(rows: Sequence[Sequence], line_terminator: str = "\n") -> str:
    """Serialize rows as CSV text with the export header."""

    def format_row(values: Sequence) -> str:
        buffer = io.StringIO()
        csv.writer(buffer).writerow(values)
        return buffer.getvalue().removesuffix("\r\n") + line_terminator

    return "".join(map(format_row, [HEADER, *rows]))


def make_workbook(
    rows: Sequence[Sequence],
    shared_text: bool = True,
    addresses: bool = True,
    sheet_tail: str = "",
) -> bytes:
    """Build an .xlsx file with the rows in its first sheet, stored after a dummy sheet."""
    shared_strings: dict[str, int] = {}

    def render_cell(value, address: str) -> str:
        if value is None:
            return ""
        if isinstance(value, RawCell):
            return f'<c r="{address}" {value}</c>'
        if not isinstance(value, str):
            return f'<c r="{address}"><v>{value!r}</v></c>'
        text_xml = f'<t xml:space="preserve">{escape(value, {chr(13): "_x000D_"})}</t>'
        if not shared_text:
            return f'<c r="{address}" t="inlineStr"><is>{text_xml}</is></c>'
        index = shared_strings.setdefault(f"<si>{text_xml}</si>", len(shared_strings))
        return f'<c r="{address}" t="s"><v>{index}</v></c>'

    def render_sheet(sheet_rows: Sequence[Sequence], trailing_xml: str = "") -> str:
        row_elements = []
        for row_number, row in enumerate(sheet_rows, start=1):
            cells = (
                render_cell(value, f"{column}{row_number}")
                for column, value in zip("ABCDEFGHIJ", row)
            )
            row_elements.append(
                f'<row r="{row_number}">{"".join(cells)}</row>' if row else ""
            )
        body = "".join(row_elements) + trailing_xml
        if not addresses:
            body = re.sub(r' r="\w+"', "", body)
        return f'<worksheet xmlns="{_SPREADSHEET_NS}"><sheetData>{body}</sheetData></worksheet>'

    def render_relationships(*targets: tuple[str, str]) -> str:
        elements = "".join(
            f'<Relationship Id="link{index}" Type="{_DOCUMENT_RELATIONSHIPS_NS}/{rel_type}" Target="{target}"/>'
            for index, (rel_type, target) in enumerate(targets)
        )
        return f'<Relationships xmlns="{_PACKAGE_RELATIONSHIPS_NS}">{elements}</Relationships>'

    parts = {
        "_rels/.rels": render_relationships(("officeDocument", "xl/workbook.xml")),
        "xl/workbook.xml": (
            f'<workbook xmlns="{_SPREADSHEET_NS}" xmlns:r="{_DOCUMENT_RELATIONSHIPS_NS}"><sheets>'
            '<sheet name="Lines" sheetId="2" r:id="link1"/>'
            '<sheet name="Notes" sheetId="1" r:id="link0"/></sheets></workbook>'
        ),
        "xl/_rels/workbook.xml.rels": render_relationships(
            ("worksheet", "worksheets/sheet1.xml"),
            ("worksheet", "/xl/worksheets/sheet2.xml"),
            ("sharedStrings", "sharedStrings.xml"),
        ),
        "xl/worksheets/sheet1.xml": render_sheet([HEADER, ["decoy"]]),
        "xl/worksheets/sheet2.xml": render_sheet(rows, sheet_tail),
        "xl/sharedStrings.xml": f'<sst xmlns="{_SPREADSHEET_NS}">{"".join(shared_strings)}</sst>',
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, xml in parts.items():
            archive.writestr(name, xml)
    return buffer.getvalue()
