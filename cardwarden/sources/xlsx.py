"""Decode one worksheet of an ``.xlsx`` file into text. This module runs on Spark executors."""

from __future__ import annotations

import io
import posixpath
import re
import zlib
from collections.abc import Collection, Iterator
from datetime import datetime, timedelta
from xml.etree import ElementTree
from zipfile import BadZipFile, ZipFile

import pyarrow as pa

ROW_SCHEMA = pa.schema(
    [
        ("file_path", pa.string()),
        ("file_date", pa.date32()),
        ("defect", pa.string()),
        ("row_no", pa.int64()),
        ("headers", pa.list_(pa.string())),
        ("cells", pa.list_(pa.string())),
    ]
)
_ROWS_PER_BATCH = 10_000
_MILLISECONDS_PER_DAY = 86_400_000

# IDs of Excel's built-in date number formats.
_DATE_FORMAT_IDS = {14, 15, 16, 17, 22, 27, 28, 29, 30, 31, 36, 50, 51, 54, 57, 58}
# Exceptions raised by a corrupt archive or malformed XML inside it.
_DAMAGE = (
    BadZipFile,
    zlib.error,
    ElementTree.ParseError,
    EOFError,
    LookupError,
    NotImplementedError,
    OSError,
    RuntimeError,
    ValueError,
)


class _SheetNotFoundError(Exception):
    pass


def decode_files(
    batches: Iterator[pa.RecordBatch], timed: Collection[int | str] = ()
) -> Iterator[pa.RecordBatch]:
    """Decode batches of ``file_path, file_date, sheet, file_bytes`` into ``ROW_SCHEMA`` batches.

    Date cells keep their time of day in the ``timed`` columns, given by 1-based number or header.
    """
    buffer = []
    for batch in batches:
        for file in batch.to_pylist():
            for row in _parse_sheet_rows(
                file.pop("file_bytes"), file.pop("sheet"), timed
            ):
                buffer.append(file | row)
                if len(buffer) == _ROWS_PER_BATCH:
                    yield pa.RecordBatch.from_pylist(buffer, ROW_SCHEMA)
                    buffer = []
    yield pa.RecordBatch.from_pylist(buffer, ROW_SCHEMA)


def _parse_sheet_rows(
    content: bytes, sheet: str, timed: Collection[int | str]
) -> list[dict]:
    """Return the header row and all non-empty data rows, or a single defect row on failure."""
    try:
        rows = dict(_Workbook(content).rows(sheet, timed))
    except _SheetNotFoundError:
        return [{"defect": "no_sheet", "row_no": 0}]
    except _DAMAGE:
        return [{"defect": "unreadable", "row_no": 0}]
    headers = rows.setdefault(1, [])
    return [
        {"row_no": row_no, "headers": headers, "cells": rows[row_no]} for row_no in rows
    ]


class _Workbook:
    def __init__(self, content: bytes) -> None:
        self._archive = ZipFile(io.BytesIO(content))
        self._book = self._part("workbook.xml")
        self._links = list(self._part("_rels/workbook.xml.rels"))
        self._strings = [
            _text(item) for item in self._linked("sharedStrings").iterfind("{*}si")
        ]
        self._date_styles = _date_styles(self._linked("styles"))
        properties = self._book.find("{*}workbookPr")
        self._from_1904 = properties is not None and properties.get("date1904") in (
            "1",
            "true",
        )

    def rows(
        self, sheet: str, timed: Collection[int | str]
    ) -> Iterator[tuple[int, list[str | None]]]:
        """Yield the number and cells of each non-empty row; missing or empty cells are ``None``."""
        row_no, timed = 0, set(timed)
        for _, row in ElementTree.iterparse(self._open(self._sheet_target(sheet))):
            if row.tag.rpartition("}")[2] != "row":
                continue
            row_no, column_no, cells = int(row.get("r", row_no + 1)), 0, {}
            for cell in row.iterfind("{*}c"):
                column_no = _parse_column_number(cell.get("r", "")) or column_no + 1
                if text := self._cell_text(cell, column_no in timed):
                    cells[column_no] = text
            if row_no == 1:
                timed |= {
                    position for position, header in cells.items() if header in timed
                }
            if cells:
                yield row_no, [cells.get(index + 1) for index in range(max(cells))]
            row.clear()

    def _cell_text(self, cell: ElementTree.Element, with_time: bool) -> str | None:
        cell_type = cell.get("t", "n")
        value = cell.findtext("{*}v")
        if cell_type == "inlineStr":
            return "".join(map(_text, cell.iterfind("{*}is")))
        if value and cell_type == "s":
            return self._strings[int(value)]
        if value and cell_type == "d":
            day, _, time = value.removesuffix("Z").partition("T")
            return f"{day} {time or '00:00:00'}" if with_time else day
        if value and cell_type == "n" and int(cell.get("s", 0)) in self._date_styles:
            return (
                _format_serial_date(float(value), self._from_1904, with_time) or value
            )
        return value

    def _sheet_target(self, name: str) -> str:
        for sheet in self._book.iterfind("{*}sheets/{*}sheet"):
            if sheet.get("name") == name:
                rel_id = {
                    key.rpartition("}")[2]: value for key, value in sheet.items()
                }["id"]
                return {rel.get("Id"): rel.attrib["Target"] for rel in self._links}[
                    rel_id
                ]
        raise _SheetNotFoundError(name)

    def _linked(self, kind: str) -> ElementTree.Element:
        for rel in self._links:
            if rel.get("Type", "").endswith(f"/{kind}"):
                if (
                    _resolve_member_path(rel.attrib["Target"])
                    in self._archive.namelist()
                ):
                    return self._part(rel.attrib["Target"])
        return ElementTree.Element(kind)

    def _part(self, target: str) -> ElementTree.Element:
        return ElementTree.parse(self._open(target)).getroot()

    def _open(self, target: str):
        return self._archive.open(_resolve_member_path(target))


def _resolve_member_path(target: str) -> str:
    return posixpath.normpath(posixpath.join("/xl", target)).lstrip("/")


def _text(item: ElementTree.Element) -> str:
    """Extract plain or rich text, skipping phonetic hints and decoding ``_xHHHH_`` escapes."""
    text_nodes = [*item.iterfind("{*}t"), *item.iterfind("{*}r/{*}t")]
    text = "".join(node.text or "" for node in text_nodes)
    return re.sub(
        "_x(00[0-9A-Fa-f]{2}|FFF[EF])_", lambda match: chr(int(match[1], 16)), text
    )


def _format_serial_date(serial: float, is_1904: bool, with_time: bool) -> str | None:
    """Format an Excel serial date as ISO text, or return ``None`` if it is out of range.

    The 1900 date system incorrectly counts 29 February 1900, so the epoch shifts at serial 60.
    """
    epoch = (
        datetime(1904, 1, 1)
        if is_1904
        else datetime(1899, 12, 30 if serial >= 60 else 31)
    )
    serial_limit = (datetime.max - epoch).days + 1
    if not 0 <= serial < serial_limit:
        return None
    if not with_time:
        return (epoch + timedelta(days=int(serial))).date().isoformat()
    millis = min(
        round(serial * _MILLISECONDS_PER_DAY), serial_limit * _MILLISECONDS_PER_DAY - 1
    )
    return (epoch + timedelta(milliseconds=millis)).isoformat(" ")


def _date_styles(styles: ElementTree.Element) -> set[int]:
    """Return the indexes of the cell styles whose number format includes a day or a year."""
    format_ids = set(_DATE_FORMAT_IDS)
    for custom_format in styles.iterfind("{*}numFmts/{*}numFmt"):
        without_literals = re.sub(
            r'"[^"]*"|\[[^]]*]|[\\_*].', "", custom_format.get("formatCode", "")
        )
        if re.search("[dDyY]", without_literals):
            format_ids.add(int(custom_format.attrib["numFmtId"]))
    cell_styles = enumerate(styles.iterfind("{*}cellXfs/{*}xf"))
    return {
        index
        for index, style in cell_styles
        if int(style.get("numFmtId", 0)) in format_ids
    }


def _parse_column_number(cell_ref: str) -> int:
    """Return the 1-based column number of a cell reference like ``AB7``, or 0 if it has none."""
    number = 0
    for letter in re.match("[A-Z]{0,3}", cell_ref)[0]:
        number = number * 26 + ord(letter) - ord("A") + 1
    return number
