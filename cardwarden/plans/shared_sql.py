"""DuckDB table expressions that the ``*_sql`` modules have in common.

The SQL is meant to be obviously right rather than fast. It spells out its own limits and
column lists, and compares pairs of rows where the jobs use aggregates and windows.
"""

from __future__ import annotations

SOURCE_WATERMARK = "TIMESTAMP '2021-03-01 23:00:00'"
FILE_WATERMARK = "DATE '2021-03-01'"
TRANSACTION_COLUMNS = (
    "trans_id, trans_date, card_num, oper_type, amt, oper_result, terminal"
)


def _well_formed_sql(required: str, **limits: int) -> str:
    filled = [f"{name} IS NOT NULL" for name in required.split()]
    fitting = [
        f"length(rtrim({name}, ' ')) <= {limit}" for name, limit in limits.items()
    ]
    return f"coalesce({' AND '.join(filled + fitting)}, false) AS well_formed"


def file_date(feed: str, extension: str) -> str:
    digits = (
        f"regexp_extract(file_path, '(?:^|/){feed}_([0-9]{{8}})[.]{extension}$', 1)"
    )
    return f"CAST(try_strptime({digits}, '%d%m%Y') AS DATE)"


def any_differs_sql(columns: str, one: str, other: str) -> str:
    tests = (
        f"{one}.{name} IS DISTINCT FROM {other}.{name}" for name in columns.split(", ")
    )
    return f"({' OR '.join(tests)})"


def differing_columns_sql(columns: str, one: str, other: str) -> str:
    names = (
        f"if({any_differs_sql(name, one, other)}, '{name}', NULL)"
        for name in columns.split(", ")
    )
    return f"concat_ws(',', {', '.join(names)})"


# Each dimension's key and attributes.
DIMENSIONS = {
    "dim_clients": (
        "client_id",
        "last_name, first_name, patronymic, date_of_birth, passport_num, passport_valid_to, phone",
    ),
    "dim_accounts": ("account_num", "valid_to, client"),
    "dim_cards": ("card_num", "account_num"),
    "dim_terminals": ("terminal_id", "terminal_type, terminal_city, terminal_address"),
}
SOURCE_CTE_BY_TABLE = {
    "dim_clients": "clients",
    "dim_accounts": "accounts",
    "dim_cards": "cards",
}

_WELL_FORMED_CLIENT = _well_formed_sql(
    "date_of_birth create_dt",
    client_id=10,
    last_name=20,
    first_name=20,
    patronymic=20,
    passport_num=15,
    phone=16,
)
SOURCE_CTES = f"""
clients AS MATERIALIZED (
    SELECT * REPLACE (coalesce(update_dt, create_dt) AS update_dt), client_id AS key_value,
           {_WELL_FORMED_CLIENT}
    FROM src_clients
),
accounts AS MATERIALIZED (
    SELECT account AS account_num, valid_to, client, create_dt,
           coalesce(update_dt, create_dt) AS update_dt, account AS key_value,
           {_well_formed_sql("valid_to create_dt", account=20, client=10)}
    FROM src_accounts
),
cards AS MATERIALIZED (
    SELECT rtrim(card_num, ' ') AS card_num, account AS account_num, create_dt,
           coalesce(update_dt, create_dt) AS update_dt, src_cards.card_num AS key_value,
           {_well_formed_sql("create_dt", card_num=20, account=20)}
    FROM src_cards
)"""

_TIMESTAMP_PATTERN = "[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]([.][0-9]{1,6})?"
_AMOUNT_PATTERN = "-?[0-9]{1,16}([.,][0-9]{1,2})?"
_WELL_FORMED_LINE = _well_formed_sql(
    "trans_date amt", trans_id=11, card_num=20, oper_type=10, oper_result=10, terminal=6
)
LINE_CTES = f"""
dated_lines AS MATERIALIZED (
    SELECT *, {file_date("transactions", "txt")} AS file_date
    FROM transaction_lines WHERE file_date IS NOT NULL
),
split_lines AS MATERIALIZED (
    SELECT *, nullif(split_part(line_text, ';', 1), '') AS key_value,
           if(len(string_split(line_text, ';')) = 7, string_split(line_text, ';'), NULL) AS f
    FROM dated_lines WHERE line_no > 1 AND line_text <> ''
),
typed_lines AS (
    SELECT file_path, line_no, file_date, key_value, f,
           nullif(f[1], '') AS trans_id,
           CASE WHEN regexp_full_match(f[2], '{_TIMESTAMP_PATTERN}')
                THEN TRY_CAST(f[2] AS TIMESTAMP) END AS trans_date,
           rtrim(nullif(f[4], ''), ' ') AS card_num,
           nullif(f[5], '') AS oper_type,
           CASE WHEN regexp_full_match(f[3], '{_AMOUNT_PATTERN}')
                THEN TRY_CAST(replace(f[3], ',', '.') AS DECIMAL(18, 2)) END AS amt,
           nullif(f[6], '') AS oper_result,
           nullif(f[7], '') AS terminal
    FROM split_lines
),
lines AS MATERIALIZED (SELECT *, {_WELL_FORMED_LINE} FROM typed_lines),
waiting_lines AS MATERIALIZED (SELECT * FROM lines WHERE file_date > {FILE_WATERMARK}),
first_deliveries AS MATERIALIZED (
    SELECT * FROM waiting_lines ANTI JOIN fact_transactions USING (trans_id)
    WHERE well_formed
    QUALIFY row_number() OVER (PARTITION BY trans_id ORDER BY file_date, file_path, line_no) = 1
)"""

_WELL_FORMED_TERMINAL = _well_formed_sql(
    "", terminal_id=6, terminal_type=3, terminal_city=25, terminal_address=60
)
SHEET_CTES = f"""
snapshots AS MATERIALIZED (
    SELECT terminal_id, terminal_type, terminal_city, terminal_address, file_path, row_no,
           {file_date("terminals", "xlsx")} AS file_date,
           CAST(file_date AS TIMESTAMP) AS create_dt, CAST(file_date AS TIMESTAMP) AS update_dt,
           {_WELL_FORMED_TERMINAL}
    FROM sheet_rows WHERE file_date > {FILE_WATERMARK}
),
used_snapshots AS MATERIALIZED (
    SELECT * FROM snapshots WHERE well_formed
    QUALIFY row_number() OVER (PARTITION BY terminal_id, file_date ORDER BY file_path, row_no) = 1
),
listings AS MATERIALIZED (
    SELECT passport AS passport_num, entry_date AS entry_dt, file_path, row_no,
           {file_date("passport_blacklist", "xlsx")} AS file_date,
           {_well_formed_sql("entry_date", passport=15)}
    FROM sheet_rows WHERE file_date > {FILE_WATERMARK}
)"""


def merge_dimension_sql(table: str, stored: str, batch: str) -> str:
    """A query for a dimension after a batch's inserts and updates."""
    key, attributes = DIMENSIONS[table]
    new = ", ".join(f"b.{name}" for name in attributes.split(", "))
    changed = f"s.{key} = b.{key} AND {any_differs_sql(attributes, 's', 'b')}"
    return f"""
    SELECT * FROM {stored} s WHERE NOT EXISTS (FROM {batch} b WHERE {changed})
    UNION ALL
    SELECT b.{key}, {new}, s.create_dt, b.update_dt FROM {stored} s JOIN {batch} b ON {changed}
    UNION ALL
    SELECT b.{key}, {new}, b.create_dt, b.update_dt FROM {batch} b ANTI JOIN {stored} USING ({key})
    """


def owned(name: str, suffix: str = "", **replaced: str) -> str:
    """The transactions that have an owner, over tables that end in ``suffix`` or are replaced."""

    def table(stored: str) -> str:
        return replaced.get(stored, stored + suffix)

    return f"""
{name} AS MATERIALIZED (
    SELECT t.*, CAST(trans_date AS DATE) AS trans_day, a.account_num, a.valid_to, c.client_id,
           c.last_name || ' ' || c.first_name || ' ' || c.patronymic AS fio,
           c.passport_num, c.passport_valid_to, c.phone, m.terminal_city AS city,
           c.passport_num IN (SELECT passport_num FROM {table("fact_passport_blacklist")}) AS listed
    FROM {table("fact_transactions")} t
    JOIN {table("dim_cards")} k ON k.card_num = t.card_num
    JOIN {table("dim_accounts")} a ON a.account_num = k.account_num
    JOIN {table("dim_clients")} c ON c.client_id = a.client
    LEFT JOIN {table("dim_terminals")} m ON m.terminal_id = t.terminal
)"""


def multi_city_pairs_sql(transactions: str, hours: int = 1) -> str:
    """Every pair ``t``, ``u`` of a client's transactions in different cities within ``hours``."""
    return f"""
    (SELECT *,
            date_trunc('hour', trans_date) + to_hours(unnest(range(-{hours}, {hours} + 1))) AS near
     FROM {transactions}) t
    JOIN {transactions} u
      ON u.client_id = t.client_id AND date_trunc('hour', u.trans_date) = t.near
     AND u.city <> t.city
     AND abs(epoch_us(u.trans_date) - epoch_us(t.trans_date)) <= {hours} * 3600000000"""


def alerts(name: str, transactions: str) -> str:
    """The ``owned`` transactions, once for each rule that they meet."""
    return f"""
{name} AS MATERIALIZED (
    SELECT *, 'passport' AS rule, 'Заблокированный или просроченный паспорт' AS event_type
    FROM {transactions} WHERE coalesce(passport_valid_to, DATE '2100-12-31') < trans_day OR listed
    UNION ALL
    SELECT *, 'account', 'Недействующий договор' FROM {transactions} WHERE valid_to < trans_day
    UNION ALL
    SELECT *, 'multi_city', 'Совершение операций в разных городах за короткое время'
    FROM {transactions} WHERE trans_id IN (
        SELECT t.trans_id FROM {multi_city_pairs_sql(transactions)} WHERE u.trans_day <= t.trans_day
    )
)"""


def total(amount: str, condition: str = "true") -> str:
    return f"CAST(coalesce(sum({amount}) FILTER ({condition}), 0) AS DECIMAL(28, 2))"


ENRICHED_CTES = owned("owned")
LOCATED_CTES = f"{ENRICHED_CTES},\nplaced AS MATERIALIZED (SELECT * FROM owned WHERE city IS NOT NULL)"
ALERT_CTES = f"{ENRICHED_CTES},{alerts('alerts', 'owned')}"
REPORT_COLUMNS = (
    "trans_date AS event_dt, passport_num AS passport, fio, phone, event_type,"
    " trans_day AS report_dt"
)
APPROVED_AMOUNT = total("amt", "oper_result = 'SUCCESS'")
VOLUME_METRICS = (
    "count(*) AS transactions, count(*) FILTER (oper_result = 'REJECT') AS declined,"
    f" {APPROVED_AMOUNT} AS approved_amount"
)
