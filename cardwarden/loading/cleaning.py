"""Built-in cleaning steps for known data quality issues in the bank's feeds."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwarden.functions.text import normalize_name
from cardwarden.loading.bank_feeds import TRANSACTION_FIELDS, TRANSACTION_DIALECT
from cardwarden.schema import CLIENTS
from cardwarden.sources.delimited import Dialect, parse_fields


def unify_city_spelling(terminals: DataFrame) -> DataFrame:
    """Normalize city names so the fraud rules don't mistake spelling variants for travel."""
    return terminals.withColumn("terminal_city", normalize_name("terminal_city"))


def fit_client_details(clients: DataFrame) -> DataFrame:
    """Fill null patronymics and phones with '', and truncate last names and phones to their limits."""
    max_lengths = {field.name: field.limit for field in CLIENTS.fields}
    truncated_columns = {
        name: F.substring(name, 1, max_lengths[name]) for name in ("last_name", "phone")
    }
    return clients.fillna("", ["patronymic", "phone"]).withColumns(truncated_columns)


def repair_transaction_lines(
    records: DataFrame, dialect: Dialect = TRANSACTION_DIALECT
) -> DataFrame:
    """Fix formatting errors introduced by spreadsheets or manual edits.

    Handles a trailing delimiter, ``DD.MM.YYYY HH:MM`` timestamps, spaces in the amount, card
    numbers without spaces, and lowercase terminal IDs.
    """
    fields = dialect.fields(F.col("raw_text"))
    expected_count = len(TRANSACTION_FIELDS)
    has_trailing_delimiter = (F.size(fields) == expected_count + 1) & (
        F.get(fields, expected_count) == ""
    )
    fields = F.when(
        has_trailing_delimiter, F.slice(fields, 1, expected_count)
    ).otherwise(fields)
    day_first_pattern = r"\A([0-9]{2})\.([0-9]{2})\.([0-9]{4}) ([0-9]{2}:[0-9]{2})\z"
    return parse_fields(records, fields, TRANSACTION_FIELDS).withColumns(
        {
            "trans_date": F.regexp_replace(
                "trans_date", day_first_pattern, "$3-$2-$1 $4:00"
            ),
            "amt": F.translate("amt", " ", ""),
            "card_num": F.regexp_replace(
                "card_num", rf"\A{'([0-9]{4})' * 4}\z", "$1 $2 $3 $4"
            ),
            "terminal": F.translate("terminal", ascii_lowercase, ascii_uppercase),
        }
    )
