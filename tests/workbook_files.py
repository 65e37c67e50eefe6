"""Helpers that build small ``.xlsx`` files in the format variants spreadsheet programs produce."""

from __future__ import annotations

import io
from collections.abc import Mapping, Sequence
from datetime import date
from string import ascii_uppercase
from xml.sax.saxutils import escape
from zipfile import ZIP_DEFLATED, ZipFile

_MAIN_XMLNS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)
# Style 0 is general, 1 a built-in date, 2 a custom date, and 3 a number followed by "days".
_STYLES_XML = f"""<styleSheet {_MAIN_XMLNS}><numFmts>
<numFmt numFmtId="164" formatCode="dd\\.mm\\.yyyy"/>
<numFmt numFmtId="165" formatCode="[Red]0 &quot;days&quot;"/></numFmts>
<cellXfs><xf numFmtId="0"/><xf numFmtId="14"/><xf numFmtId="164"/><xf numFmtId="165"/></cellXfs>
</styleSheet>"""


def workbook(
    sheets: Mapping[str, Sequence[Sequence] | str],
    text_as: str = "shared",
    settings: str = "",
) -> bytes:
    """Build a workbook from sheets given as lists of rows or raw row XML. ``None`` omits a cell.

    ``text_as`` writes text as 'shared' strings, 'inline' strings, or 'rich' text in two runs.
    """
    shared_strings: list[str] = []

    def cell_xml(address: str, value: object) -> str:
        if isinstance(value, date):
            return (
                f'<c r="{address}" s="1"><v>{(value - date(1899, 12, 30)).days}</v></c>'
            )
        if not isinstance(value, str):
            return f'<c r="{address}"><v>{value}</v></c>'
        if text_as == "inline":
            return f'<c r="{address}" t="inlineStr"><is>{_text_xml(value)}</is></c>'
        rich_runs = f"<r>{_text_xml(value[:2])}</r><r>{_text_xml(value[2:])}</r><rPh>{_text_xml('hint')}</rPh>"
        shared_strings.append(
            f"<si>{rich_runs if text_as == 'rich' else _text_xml(value)}</si>"
        )
        return f'<c r="{address}" t="s"><v>{len(shared_strings) - 1}</v></c>'

    def row_xml(row_number: int, values: Sequence) -> str:
        non_null_cells = [
            pair for pair in zip(ascii_uppercase, values) if pair[1] is not None
        ]
        cells = "".join(
            cell_xml(f"{letter}{row_number}", value) for letter, value in non_null_cells
        )
        return f'<row r="{row_number}">{cells}</row>'

    parts, sheet_elements, relationships = {}, [], []
    for index, (name, rows) in enumerate(sheets.items()):
        target = f"worksheets/sheet{len(sheets) - index}.xml"
        if not isinstance(rows, str):
            rows = "".join(
                row_xml(row_number, values)
                for row_number, values in enumerate(rows, start=1)
            )
        parts[target] = (
            f"<worksheet {_MAIN_XMLNS}><sheetData>{rows}</sheetData></worksheet>"
        )
        sheet_elements.append(
            f'<sheet name="{name}" sheetId="{index + 7}" r:id="link{index}"/>'
        )
        relationships.append(
            _relationship_xml(
                f"link{index}", "worksheet", f"/xl/{target}" if index else target
            )
        )
    relationships += [
        _relationship_xml(rel_type, rel_type, f"{rel_type}.xml")
        for rel_type in ("styles", "sharedStrings")
    ]
    workbook_body = f"{settings}<sheets>{''.join(sheet_elements)}</sheets>"
    parts["workbook.xml"] = (
        f'<workbook {_MAIN_XMLNS} xmlns:r="{_RELATIONSHIPS_NS}">{workbook_body}</workbook>'
    )
    parts["_rels/workbook.xml.rels"] = (
        f"<Relationships>{''.join(relationships)}</Relationships>"
    )
    parts["styles.xml"] = _STYLES_XML
    parts["sharedStrings.xml"] = f"<sst {_MAIN_XMLNS}>{''.join(shared_strings)}</sst>"

    buffer = io.BytesIO()
    with ZipFile(buffer, "w", ZIP_DEFLATED) as archive:
        for name, text in parts.items():
            archive.writestr(f"xl/{name}", text)
    return buffer.getvalue()


def _text_xml(text: str) -> str:
    return f'<t xml:space="preserve">{escape(text)}</t>'


def _relationship_xml(rel_id: str, rel_type: str, target: str) -> str:
    return f'<Relationship Id="{rel_id}" Type="{_RELATIONSHIPS_NS}/{rel_type}" Target="{target}"/>'
