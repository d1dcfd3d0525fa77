"""Parse cell values from one sheet of an XLSX archive. Runs on executors, one file at a time."""

import io
import math
import posixpath
import zipfile
import zlib
from collections.abc import Iterator
from decimal import Decimal
from xml.etree import ElementTree
from xml.etree.ElementTree import Element

# A (text, is_numeric) pair. The text is None for boolean and error cells.
Cell = tuple[str | None, bool]

# Exceptions raised when reading a truncated, encrypted or otherwise corrupt archive.
CORRUPT_FILE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    ElementTree.ParseError,
    EOFError,
    LookupError,
    OSError,
    RuntimeError,
    ValueError,
)


def read_sheet_rows(content: bytes, sheet_name: str) -> list[dict[int, Cell]] | None:
    """Return non-empty rows as cells keyed by column number, or None if the sheet is missing."""
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        workbook_part = _read_relationships(archive, "", by="Type")["officeDocument"]
        matches = [
            sheet
            for sheet in _iter_elements(archive, workbook_part, "sheet")
            if sheet.get("name") == sheet_name
        ]
        if not matches:
            return None
        rel_id = {_strip_namespace(key): value for key, value in matches[0].items()}[
            "id"
        ]
        strings_part = _read_relationships(archive, workbook_part, by="Type").get(
            "sharedStrings"
        )
        shared_strings = (
            [_extract_text(s) for s in _iter_elements(archive, strings_part, "si")]
            if strings_part
            else []
        )
        rows = _iter_elements(
            archive, _read_relationships(archive, workbook_part, by="Id")[rel_id], "row"
        )
        return [
            cells for row in rows if (cells := _consume_row_cells(row, shared_strings))
        ]


def _read_relationships(archive: zipfile.ZipFile, part: str, by: str) -> dict[str, str]:
    """Return the target paths of the relationships of ``part``, keyed by ``Id`` or ``Type``."""
    folder, name = posixpath.split(part)
    relationships = _iter_elements(
        archive, posixpath.join(folder, "_rels", f"{name}.rels"), "Relationship"
    )
    targets = {
        posixpath.basename(rel.attrib[by]): rel.attrib["Target"]
        for rel in relationships
    }
    return {
        key: posixpath.normpath(posixpath.join(folder, target)).lstrip("/")
        for key, target in targets.items()
    }


def _iter_elements(
    archive: zipfile.ZipFile, part: str, local_name: str
) -> Iterator[Element]:
    suffix = "}" + local_name
    with archive.open(part) as stream:
        yield from (
            node
            for _, node in ElementTree.iterparse(stream)
            if node.tag.endswith(suffix)
        )


def _consume_row_cells(row: Element, shared_strings: list[str]) -> dict[int, Cell]:
    """Return the row's non-empty cells and clear the element to limit memory use."""
    namespace = row.tag.removesuffix("row")
    cells, column = {}, 0
    for cell in row.findall(f"{namespace}c"):
        address = cell.get("r")
        cell_type = cell.get("t", "n")
        column = _parse_column_number(address) if address else column + 1
        if (
            cell_type == "inlineStr"
            and (inline := cell.find(f"{namespace}is")) is not None
        ):
            cells[column] = (_extract_text(inline), False)
        elif raw_value := cell.findtext(f"{namespace}v"):
            cells[column] = _parse_cell_value(raw_value, cell_type, shared_strings)
    row.clear()
    return cells


def _parse_cell_value(
    raw_value: str, cell_type: str, shared_strings: list[str]
) -> Cell:
    if cell_type == "n":
        return _normalize_number(raw_value), True
    if cell_type == "s":
        return shared_strings[int(raw_value)], False
    return (raw_value if cell_type == "str" else None), False


def _extract_text(item: Element) -> str:
    """Concatenate a string item's plain text and rich text runs, excluding phonetic hints."""
    namespace = item.tag.removesuffix(_strip_namespace(item.tag))
    elements = [item, *item.findall(f"{namespace}r")]
    return "".join(element.findtext(f"{namespace}t", "") for element in elements)


def _normalize_number(raw_value: str) -> str | None:
    """Format a numeric value as a decimal string with no exponent or trailing ``.0``."""
    if raw_value.isdecimal():
        return raw_value.lstrip("0") or "0"
    try:
        number = float(raw_value)
    except ValueError:
        return None
    return (
        format(Decimal(repr(number)).normalize(), "f")
        if math.isfinite(number)
        else None
    )


def _parse_column_number(address: str) -> int:
    number = 0
    for letter in address.rstrip("0123456789"):
        number = number * 26 + ord(letter) - ord("A") + 1
    return number


def _strip_namespace(name: str) -> str:
    return name.rpartition("}")[2]
