"""Strict parsing of raw strings into typed values.

A plain cast is too lenient: it accepts padding and partial dates, and silently rounds
``1.005`` to ``1.01``. Here, a string must fully match its type's format, or the result is null.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

_DATE_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_FORMATS = {
    "date": _DATE_PATTERN,
    "timestamp_ntz": _DATE_PATTERN + " [0-9]{2}:[0-9]{2}:[0-9]{2}(?:[.][0-9]{1,6})?",
}
_DECIMAL_TYPE = re.compile(r"decimal\((\d+), ?(\d+)\)")


def parse_as(text: Column, type_name: str) -> Column:
    """Parse ``text`` as ``type_name``, returning null if it doesn't match that type's format.

    Dates are ``YYYY-MM-DD``. Timestamps add ``HH:MM:SS`` and up to six fractional digits.
    Decimals use a comma or a point as separator, and must fit the type's precision and scale.
    """
    if decimal_match := _DECIMAL_TYPE.fullmatch(type_name):
        precision, scale = map(int, decimal_match.groups())
        fraction_pattern = f"(?:[.,][0-9]{{1,{scale}}})?" if scale else ""
        is_valid = _full_match(
            text, f"-?[0-9]{{1,{precision - scale}}}{fraction_pattern}"
        )
        return F.when(
            is_valid, F.replace(text, F.lit(","), F.lit(".")).try_cast(type_name)
        )
    if type_name in _FORMATS:
        return F.when(_full_match(text, _FORMATS[type_name]), text.try_cast(type_name))
    return text.try_cast(type_name)


def _full_match(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A{pattern}\z")
