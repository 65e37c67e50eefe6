"""Column expressions for names, card numbers and other strings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def full_name() -> Column:
    """Concatenate a client's last name, first name and patronymic with single spaces."""
    return F.expr("concat(last_name, ' ', first_name, ' ', patronymic)")


def card_key(card_number: Column | str) -> Column:
    """Normalize a card number to its warehouse form by trimming the feeds' trailing padding."""
    return F.rtrim(card_number)


def exceeds_length(column: str, limit: int) -> Column:
    """Check whether a string has more than ``limit`` characters, ignoring trailing spaces."""
    return F.expr(
        f"octet_length({column}) > {limit} AND length(rtrim({column})) > {limit}"
    )


def normalize_name(column: str) -> Column:
    """Trim and uppercase a name so that comparisons ignore case and surrounding spaces."""
    return F.upper(F.trim(column))
