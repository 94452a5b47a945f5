"""Read cell values from an .xlsx file (a zip archive of XML parts). Runs on executors."""

import io
import posixpath
import re
import zipfile
import zlib
from collections.abc import Iterator
from datetime import datetime, timedelta
from typing import IO
from xml.etree.ElementTree import (
    Element,
    ParseError,
    XMLPullParser,
    fromstring,
    iterparse,
)

from tallyhouse.session import register_module_by_value

register_module_by_value(__name__)

Cell = str | float | None

# Exceptions that a corrupt archive, a missing part or malformed XML can raise.
CORRUPT_FILE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    ParseError,
    EOFError,
    LookupError,
    OSError,
    RuntimeError,
    ValueError,
)

_CHUNK_BYTES = 16 * 2**10
_LAST_ROW_END_PATTERN = re.compile(rb".*</(?:\w+:)?row>", re.DOTALL)
_ROW_START_PATTERN = re.compile(rb"<(?:[^\s<>/:]++:)?row[\s/>]")
# After CDATA, a comment, a processing instruction or </sheetData>, "</row>" may not close a row.
_NON_ROW_MARKUP_PATTERN = re.compile(rb"<(?:!|\?(?!xml\s)|/(?:[^\s<>:]++:)?sheetData)")

# Control characters, and underscores that would start an escape sequence, are escaped as _xHHHH_.
_ESCAPED_CHAR_PATTERN = re.compile("_x(00[01][0-9A-Fa-f]|005[Ff])_")


def iter_first_sheet_rows(
    content: bytes, split_index: int = 0, num_splits: int = 1
) -> Iterator[tuple[int, dict[int, Cell]]]:
    """Yield ``(row_number, values_by_column)`` for the first sheet. Rows and columns are 1-based.

    A large sheet can be read in parallel: each reader gets the header row plus its own split.
    """
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        sheet_part, strings_part = _locate_parts(archive)
        shared_strings = (
            _read_shared_strings(archive.open(strings_part)) if strings_part else []
        )
        for row_number, row in _iter_split_rows(
            archive.open(sheet_part), split_index, num_splits
        ):
            cells, column = {}, 0
            for cell in row:
                column = (
                    _column_number(cell.get("r", "").rstrip("0123456789")) or column + 1
                )
                cells[column] = _parse_cell_value(cell, shared_strings)
            yield row_number, cells


def _locate_parts(archive: zipfile.ZipFile) -> tuple[str, str | None]:
    """Return the part names of the first sheet and the shared strings table, if present."""
    workbook_part = _read_relationships(archive, "")["officeDocument"]
    relationships = _read_relationships(archive, workbook_part)
    first_sheet = fromstring(archive.read(workbook_part)).findall("{*}sheets/{*}sheet")[
        0
    ]
    attributes = {_local_name(name): value for name, value in first_sheet.items()}
    return relationships[attributes["id"]], relationships.get("sharedStrings")


def _read_relationships(archive: zipfile.ZipFile, part: str) -> dict[str, str]:
    """Return a part's relationship targets, keyed by both relationship ID and type."""
    folder, name = posixpath.split(part)
    targets = {}
    for rel in fromstring(
        archive.read(posixpath.join(folder, "_rels", f"{name}.rels"))
    ):
        target = posixpath.normpath(
            posixpath.join(folder, rel.attrib["Target"])
        ).lstrip("/")
        targets[rel.attrib["Id"]] = targets[posixpath.basename(rel.attrib["Type"])] = (
            target
        )
    return targets


def _read_shared_strings(stream: IO[bytes]) -> list[str]:
    strings = []
    for _, element in iterparse(stream):
        if _local_name(element.tag) == "si":
            strings.append(_text(element))
            element.clear()
    return strings


def _iter_split_rows(
    stream: IO[bytes], split_index: int, num_splits: int
) -> Iterator[tuple[int, Element]]:
    """Yield the numbered rows of one split without loading the whole sheet into memory.

    XML chunks are assigned to splits round-robin, and a row belongs to the chunk it ends in. As
    long as the sheet contains only plain rows, other splits' chunks are skipped without parsing.
    """
    parser = XMLPullParser()
    row_number = 0
    can_skip = num_splits > 1
    for chunk_index, (xml, is_last) in enumerate(_iter_chunks(stream)):
        is_in_split = chunk_index % num_splits == split_index
        can_skip = can_skip and not is_last and not _NON_ROW_MARKUP_PATTERN.search(xml)
        if can_skip and chunk_index and not is_in_split:
            row_number += len(_ROW_START_PATTERN.findall(xml))
            continue
        parser.feed(xml)
        parser.flush()
        if is_last:
            parser.close()
        for _, element in parser.read_events():
            if element.tag.endswith("}row"):
                row_number = int(element.get("r", row_number + 1))
                if is_in_split or row_number == 1:
                    yield row_number, element
                element.clear()


def _iter_chunks(stream: IO[bytes]) -> Iterator[tuple[bytes, bool]]:
    """Yield ``(chunk, is_last)`` pairs cut at apparent row boundaries, with the remainder last."""
    buffer = b""
    while block := stream.read(max(_CHUNK_BYTES, len(buffer))):
        buffer += block
        if match := _LAST_ROW_END_PATTERN.match(buffer):
            yield match[0], False
            buffer = buffer[match.end() :]
    yield buffer, True


def _parse_cell_value(cell: Element, shared_strings: list[str]) -> Cell:
    """Parse a cell as a string or number. Return None for empty strings and error cells."""
    cell_type, raw_value = cell.get("t", "n"), None
    for child in cell:
        if _local_name(child.tag) == "v":
            raw_value = child.text
        elif _local_name(child.tag) == "is":
            return _text(child) or None
    if not raw_value or cell_type == "e":
        return None
    if cell_type == "n":
        return float(raw_value)
    if cell_type == "s":
        return shared_strings[int(raw_value)] or None
    if cell_type == "b":
        return "TRUE" if raw_value == "1" else "FALSE"
    return _normalize_iso_datetime(raw_value) if cell_type == "d" else raw_value


def _normalize_iso_datetime(raw_value: str) -> str:
    """Round an ISO datetime to seconds and drop its time zone. Return invalid input unchanged."""
    try:
        timestamp = datetime.fromisoformat(raw_value) + timedelta(seconds=0.5)
    except (ValueError, OverflowError):
        return raw_value
    return timestamp.replace(tzinfo=None).isoformat(" ", "seconds")


def _text(item: Element) -> str:
    """Return a string item's text, joining rich text runs and skipping phonetic hints."""
    runs = [item, *(child for child in item if _local_name(child.tag) == "r")]
    text = "".join(
        part.text or "" for run in runs for part in run if _local_name(part.tag) == "t"
    )
    return _ESCAPED_CHAR_PATTERN.sub(lambda match: chr(int(match[1], 16)), text)


def _column_number(letters: str) -> int:
    number = 0
    for letter in letters:
        number = number * 26 + ord(letter) - ord("A") + 1
    return number


def _local_name(name: str) -> str:
    return name.rpartition("}")[2]
