"""Build small synthetic XLSX workbooks for tests."""

import io
import zipfile
from collections.abc import Mapping, Sequence
from xml.sax.saxutils import escape

_SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_PACKAGE_RELS_NS = "http://schemas.openxmlformats.org/package/2006/relationships"
_OFFICE_RELS_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
_ENTITIES = {"\r": "&#13;"}


def row(*values: object) -> str:
    """Build the XML for a row of inline strings and numbers, omitting cells that are None."""
    cells = [
        (
            f'<c r="{letter}1" t="inlineStr"><is><t>{escape(value, _ENTITIES)}</t></is></c>'
            if isinstance(value, str)
            else f'<c r="{letter}1"><v>{value}</v></c>'
        )
        for letter, value in zip("ABCDEFGHIJKLMN", values)
        if value is not None
    ]
    return f"<row>{''.join(cells)}</row>"


def workbook(
    sheets: Mapping[str, Sequence[str]], shared_strings: Sequence[str] = ()
) -> bytes:
    """Build an XLSX archive from row XML keyed by sheet name and optional shared string items."""
    sheets_xml = "".join(
        f'<sheet name="{name}" r:id="r{index}"/>' for index, name in enumerate(sheets)
    )
    sheet_rels = [
        (f"r{index}", "worksheet", f"/xl/tabs/{index}.xml")
        for index in range(len(sheets))
    ]
    shared_strings_xml = "".join(f"<si>{item}</si>" for item in shared_strings)
    parts = {
        "_rels/.rels": _build_relationships_xml(
            [("book", "officeDocument", "xl/workbook.xml")]
        ),
        "xl/_rels/workbook.xml.rels": _build_relationships_xml(
            [*sheet_rels, ("s", "sharedStrings", "strings.xml")]
        ),
        "xl/workbook.xml": _build_element_xml(
            "workbook", f"<sheets>{sheets_xml}</sheets>"
        ),
        "xl/strings.xml": _build_element_xml("sst", shared_strings_xml),
    }
    for index, rows in enumerate(sheets.values()):
        sheet_data = f"<sheetData>{''.join(rows)}</sheetData>"
        parts[f"xl/tabs/{index}.xml"] = _build_element_xml("worksheet", sheet_data)
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, text in parts.items():
            archive.writestr(name, text)
    return buffer.getvalue()


def _build_element_xml(tag: str, content: str) -> str:
    return f'<{tag} xmlns="{_SPREADSHEET_NS}" xmlns:r="{_OFFICE_RELS_NS}">{content}</{tag}>'


def _build_relationships_xml(relationships: Sequence[tuple[str, str, str]]) -> str:
    entries = "".join(
        f'<Relationship Id="{rel_id}" Type="{_OFFICE_RELS_NS}/{rel_type}" Target="{target}"/>'
        for rel_id, rel_type, target in relationships
    )
    return f'<Relationships xmlns="{_PACKAGE_RELS_NS}">{entries}</Relationships>'
