"""Parse delimited text with one header record and optionally quoted fields."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwarden.operators.frames import with_computed_columns
from cardwarden.operators.sizes import estimate_input_bytes, repartition_for_decoding

DATA_LINE = "line_no > 1 AND line_text <> ''"
# Matches the single sentinel row that represents an unreadable file.
UNREADABLE_FILE = "line_no = 0 AND line_text IS NULL"

# Repartition smaller inputs: they are often a single row group, which only one task would parse.
_SPLIT_THRESHOLD_BYTES = 2**25
_QUOTED_CONTENT_PATTERN = '(?:[^"]++|"")*+'


@dataclass(frozen=True)
class Dialect:
    """The field separator and quoting mode of a delimited format.

    If ``quoted`` is set, a field that starts with ``"`` is quoted up to the next unescaped quote.
    Inside quotes, ``""`` is an escaped quote, and separators and line breaks are literal. Text
    after the closing quote is appended to the field. Other quotes and all backslashes are literal.
    """

    separator: str
    quoted: bool = False

    def __post_init__(self) -> None:
        if len(self.separator) != 1 or self.separator in '"\r\n':
            raise ValueError(f"{self.separator!r} can't separate fields")

    def records(self, text: Column) -> Column:
        """Split text into an array of non-empty records; null if a quote is unterminated."""
        record_pattern = f"(?=[^\\r\\n]){self._field}(?:{self._gap}{self._field})*+"
        is_well_formed = text.rlike(rf"\A(?:[\r\n]++|{record_pattern})*+\z")
        return F.when(
            is_well_formed, F.regexp_extract_all(text, F.lit(record_pattern), 0)
        )

    def fields(self, record: Column) -> Column:
        """Split a record into an array of unquoted fields."""
        split_fields = F.split(record, self._gap, -1)
        if not self.quoted:
            return split_fields
        terminated = F.concat(record, F.lit(self.separator))
        raw_fields = F.regexp_extract_all(
            terminated, F.lit(rf"\G({self._field}){self._gap}"), 1
        )
        return F.when(
            record.contains('"'), F.transform(raw_fields, _unquote)
        ).otherwise(split_fields)

    @property
    def _gap(self) -> str:
        return self.separator if self.separator.isalnum() else f"\\{self.separator}"

    @property
    def _field(self) -> str:
        quoted_prefix = f'(?:"{_QUOTED_CONTENT_PATTERN}"|(?!"))' if self.quoted else ""
        return f"{quoted_prefix}[^{self._gap}\\r\\n]*+"


def split_into_records(files: DataFrame, dialect: Dialect) -> DataFrame:
    """Split each file's ``file_bytes`` into records with ``line_no`` (1-based) and ``line_text``.

    Files must be UTF-8 with an optional byte order mark, and records end at LF, CRLF or CR. A file
    with invalid UTF-8, no records or an unterminated quote yields one ``UNREADABLE_FILE`` row.
    """
    if estimate_input_bytes(files) < _SPLIT_THRESHOLD_BYTES:
        files = repartition_for_decoding(files, "file_path")
    decoded = F.try_validate_utf8(F.col("file_bytes").cast("string"))
    texts = with_computed_columns(
        files, {"_text": F.regexp_replace(decoded, r"\A\uFEFF", "")}
    )
    records = F.posexplode_outer(dialect.records(F.col("_text"))).alias(
        "line_no", "line_text"
    )
    lines = texts.select("file_date", "file_path", records)
    return lines.withColumn("line_no", F.expr("nvl(line_no + 1L, 0)"))


def split_lines(
    lines: DataFrame, columns: Sequence[str], dialect: Dialect
) -> DataFrame:
    """Parse data lines and ``UNREADABLE_FILE`` rows into records; see ``parse_fields``."""
    if estimate_input_bytes(lines) < _SPLIT_THRESHOLD_BYTES:
        lines = repartition_for_decoding(lines, "file_path", "line_no")
    records = lines.where(f"{DATA_LINE} OR {UNREADABLE_FILE}").selectExpr(
        "file_date", "file_path", "line_no AS row_no", "line_text AS raw_text"
    )
    return parse_fields(records, dialect.fields(F.col("raw_text")), columns)


def parse_fields(
    records: DataFrame, fields: Column, columns: Sequence[str]
) -> DataFrame:
    """Map the ``fields`` array to string ``columns`` by position.

    Types are not inferred, so IDs keep their leading zeros. Empty fields become null. A record with
    the wrong number of fields gets the ``defect`` 'field_count' and null values; its first field is
    still returned as ``key_value`` to help locate it. A null array gets the defect 'unreadable'.
    """
    is_complete = f"size(_fields) = {len(columns)}"
    defect = (
        f"IF(_fields IS NULL, 'unreadable', IF({is_complete}, NULL, 'field_count'))"
    )
    column_exprs = {"key_value": "nullif(_fields[0], '')", "defect": defect} | {
        name: f"IF({is_complete} AND _fields[{position}] <> '', _fields[{position}], NULL)"
        for position, name in enumerate(columns)
    }
    passthrough = [name for name in records.columns if name not in column_exprs]
    aliased = [f"{expr} AS {name}" for name, expr in column_exprs.items()]
    return with_computed_columns(records, {"_fields": fields}).selectExpr(
        *passthrough, *aliased
    )


def _unquote(field: Column) -> Column:
    """Strip the opening and closing quotes and unescape the doubled quotes between them."""
    pattern = r'(?:\A"|\G(?!\A))([^"]*+)"(?:(")|((?s:.*+)))'
    return F.when(
        field.startswith('"'), F.regexp_replace(field, pattern, "$1$2$3")
    ).otherwise(field)
