"""Reference DuckDB SQL for the expected output of the exact jobs in ``feeds``."""

from cardwarden.plans.shared_sql import (
    DIMENSIONS,
    FILE_WATERMARK,
    LINE_CTES,
    SHEET_CTES,
    SOURCE_WATERMARK,
    SOURCE_CTE_BY_TABLE,
    SOURCE_CTES,
    TRANSACTION_COLUMNS,
    any_differs_sql,
    differing_columns_sql,
    file_date,
    total,
)

# Required columns per table, mapped to their maximum length (None if there is no limit).
_NAME_LIMITS = {"last_name": 20, "first_name": 20, "patronymic": 20}
_CLIENT_LIMITS = {
    "client_id": 10,
    **_NAME_LIMITS,
    "date_of_birth": None,
    "passport_num": 15,
    "phone": 16,
}
_TERMINAL_LIMITS = {
    "terminal_id": 6,
    "terminal_type": 3,
    "terminal_city": 25,
    "terminal_address": 60,
}
_LINE_LIMITS = {
    "trans_id": 11,
    "trans_date": None,
    "amt": None,
    "card_num": 20,
    "oper_type": 10,
    "oper_result": 10,
    "terminal": 6,
}
_REQUIRED_COLUMNS = {
    "src_clients": {**_CLIENT_LIMITS, "create_dt": None},
    "src_accounts": {"account": 20, "valid_to": None, "client": 10, "create_dt": None},
    "src_cards": {"card_num": 20, "account": 20, "create_dt": None},
    "dim_clients": {**_CLIENT_LIMITS, "create_dt": None},
    "dim_accounts": {
        "account_num": 20,
        "valid_to": None,
        "client": 10,
        "create_dt": None,
    },
    "dim_cards": {"card_num": 20, "account_num": 20, "create_dt": None},
    "dim_terminals": {**_TERMINAL_LIMITS, "create_dt": None},
    "fact_passport_blacklist": {"passport_num": 15, "entry_dt": None},
    "fact_transactions": _LINE_LIMITS,
}

Check = tuple[str, str, str]


def _build_row_checks(columns: dict[str, int | None]) -> list[Check]:
    null_checks = [("not_null", name, f"{name} IS NULL") for name in columns]
    length_checks = [
        ("max_length", name, f"length(rtrim({name}, ' ')) > {limit}")
        for name, limit in columns.items()
        if limit
    ]
    return null_checks + length_checks


def _union_all_sql(queries) -> str:
    return "\nUNION ALL\n".join(queries)


def _violations_sql(select_list: str, relation: str, checks: list[Check]) -> str:
    return _union_all_sql(
        f"SELECT {select_list}, '{check_name}' AS check_name, '{column}' AS column_name"
        f" FROM {relation} r WHERE {condition}"
        for check_name, column, condition in checks
    )


def _orphan_condition(column: str, parent: str, parent_key: str) -> str:
    return f"r.{column} IS NOT NULL AND NOT EXISTS (FROM {parent} p WHERE p.{parent_key} = r.{column})"


def _repeated(relation: str, *keys: str) -> str:
    key_condition = " AND ".join(f"o.{key} = r.{key}" for key in keys)
    return f"(SELECT count(*) FROM {relation} o WHERE {key_condition}) > 1"


PLAN_FILE_LOADS = f"""
WITH files AS (
    SELECT 'transaction_lines' AS source_table, file_path FROM transaction_lines
    UNION SELECT 'sheet_rows', file_path FROM sheet_rows
    UNION SELECT 'workbook_files', file_path FROM workbook_files
),
dated AS (
    SELECT *, coalesce({file_date("transactions", "txt")}, {file_date("terminals", "xlsx")},
                       {file_date("passport_blacklist", "xlsx")}) AS file_date
    FROM files
)
SELECT source_table, file_path,
       CASE WHEN file_date IS NOT NULL
            THEN regexp_extract(file_path, '([^/]*)_[^/_]*$', 1) END AS feed,
       file_date,
       CASE WHEN file_date IS NULL THEN 'stray'
            WHEN file_date > {FILE_WATERMARK} THEN 'due' ELSE 'skipped' END AS status
FROM dated
"""


def _backlog_sql(
    table: str,
    relation: str,
    watermark: str,
    time_column: str,
    stamped: str | None = None,
) -> str:
    pending_rows = f"FROM {relation} WHERE {time_column} > {watermark}"
    first_bad_day = (
        f"(SELECT CAST(min({time_column}) AS DATE) {pending_rows} AND NOT well_formed)"
    )
    is_loadable = f"{first_bad_day} IS NULL" + (
        f" OR {time_column} < {first_bad_day}" if time_column == "file_date" else ""
    )
    return f"""
SELECT '{table}' AS table_name, CAST({watermark} AS TIMESTAMP) AS mark,
       (SELECT count(*) {pending_rows}) AS waiting_rows,
       (SELECT count(*) {pending_rows} AND NOT well_formed) AS malformed_rows,
       count(DISTINCT CAST({time_column} AS DATE)) AS waiting_days, {first_bad_day} AS first_malformed_day,
       CAST(coalesce(max({time_column}) FILTER ({is_loadable}), {watermark}) AS TIMESTAMP) AS next_mark
FROM {stamped or relation} WHERE {time_column} > {watermark}"""


FEED_BACKLOG = f"WITH {SOURCE_CTES}, {LINE_CTES}, {SHEET_CTES}" + _union_all_sql(
    [
        *(
            _backlog_sql(table, source, SOURCE_WATERMARK, "update_dt")
            for table, source in SOURCE_CTE_BY_TABLE.items()
        ),
        _backlog_sql("dim_terminals", "snapshots", FILE_WATERMARK, "file_date"),
        _backlog_sql(
            "fact_passport_blacklist", "listings", FILE_WATERMARK, "file_date"
        ),
        _backlog_sql(
            "fact_transactions",
            "lines",
            FILE_WATERMARK,
            "file_date",
            stamped="dated_lines",
        ),
    ]
)

PARSE_TRANSACTION_FILES = f"""
WITH {LINE_CTES} SELECT file_path, line_no, file_date, {TRANSACTION_COLUMNS}, well_formed FROM lines
"""

_LINE_CHECKS = [
    ("field_count", "*", "f IS NULL"),
    *(
        ("not_null", name, f"f[{position}] = ''")
        for position, name in enumerate(_LINE_LIMITS, start=1)
    ),
    *(check for check in _build_row_checks(_LINE_LIMITS) if check[0] == "max_length"),
    ("type", "trans_date", "f[2] <> '' AND trans_date IS NULL"),
    ("type", "amt", "f[3] <> '' AND amt IS NULL"),
    ("unique_key", "trans_id", _repeated("waiting_lines", "file_date", "trans_id")),
    ("foreign_key", "card_num", _orphan_condition("card_num", "cards", "card_num")),
    (
        "foreign_key",
        "terminal",
        _orphan_condition(
            "terminal", "(FROM snapshots WHERE file_date = r.file_date)", "terminal_id"
        ),
    ),
]
VALIDATE_TRANSACTION_FILES = f"""
WITH {SOURCE_CTES}, {LINE_CTES}, {SHEET_CTES}
SELECT file_path, line_no, check_name, column_name, key_value
FROM ({_violations_sql("file_path, line_no, key_value", "waiting_lines", _LINE_CHECKS)})
"""


def _sheet_violations_sql(
    relation: str, key: str, columns: dict[str, int | None]
) -> str:
    checks = [
        *_build_row_checks(columns),
        ("unique_key", key, _repeated(relation, "file_date", key)),
    ]
    return _violations_sql(f"file_path, row_no, {key} AS key_value", relation, checks)


VALIDATE_SHEET_ROWS = f"""
WITH {SHEET_CTES},
entries AS (SELECT *, passport_num AS passport, entry_dt AS entry_date FROM listings)
SELECT file_path, row_no, check_name, column_name, key_value FROM (
    {_sheet_violations_sql("snapshots", "terminal_id", _TERMINAL_LIMITS)}
    UNION ALL
    {_sheet_violations_sql("entries", "passport", {"passport": 15, "entry_date": None})}
)
"""


def _source_violations_sql(table: str, key: str, *extra_checks: Check) -> str:
    select_list = f"'{table}' AS table_name, {key} AS key_value"
    return _violations_sql(
        select_list,
        table,
        [*_build_row_checks(_REQUIRED_COLUMNS[table]), *extra_checks],
    )


_MATCHING_CARDS = (
    "FROM src_cards o WHERE rtrim(o.card_num, ' ') = rtrim(r.card_num, ' ')"
)
VALIDATE_SOURCE_TABLES = _union_all_sql(
    [
        _source_violations_sql("src_clients", "client_id"),
        _source_violations_sql(
            "src_accounts",
            "account",
            (
                "foreign_key",
                "client",
                _orphan_condition("client", "src_clients", "client_id"),
            ),
        ),
        _source_violations_sql(
            "src_cards",
            "card_num",
            (
                "foreign_key",
                "account",
                _orphan_condition("account", "src_accounts", "account"),
            ),
            ("unique_key", "card_num", f"(SELECT count(*) {_MATCHING_CARDS}) > 1"),
        ),
    ]
)


def _audit_sql(table: str, key: str, *orphan_conditions: str) -> str:
    conditions_by_check = {
        "unique_key": [_repeated(table, key)],
        "not_null": [],
        "max_length": [],
    }
    for check_name, _, condition in _build_row_checks(_REQUIRED_COLUMNS[table]):
        conditions_by_check[check_name].append(condition)
    if orphan_conditions:
        conditions_by_check["foreign_key"] = orphan_conditions
    return _union_all_sql(
        f"SELECT '{table}' AS table_name, '{check_name}' AS check_name, count(*) AS checked_rows,"
        f" count(*) FILTER ({' OR '.join(conditions)}) AS failing_rows FROM {table} r"
        for check_name, conditions in conditions_by_check.items()
    )


AUDIT_WAREHOUSE = _union_all_sql(
    [
        _audit_sql("dim_clients", "client_id"),
        _audit_sql(
            "dim_accounts",
            "account_num",
            _orphan_condition("client", "dim_clients", "client_id"),
        ),
        _audit_sql(
            "dim_cards",
            "card_num",
            _orphan_condition("account_num", "dim_accounts", "account_num"),
        ),
        _audit_sql("dim_terminals", "terminal_id"),
        _audit_sql("fact_passport_blacklist", "passport_num"),
        _audit_sql(
            "fact_transactions",
            "trans_id",
            _orphan_condition("card_num", "dim_cards", "card_num"),
            _orphan_condition("terminal", "dim_terminals", "terminal_id"),
        ),
    ]
)

CHECK_BLOCKED_DELETES = f"""
WITH {SHEET_CTES},
usage AS (
    SELECT terminal_id, count(*) AS transactions, max(trans_date) AS last_used
    FROM fact_transactions JOIN dim_terminals ON terminal_id = terminal GROUP BY terminal_id
),
expected AS (
    SELECT unnest((SELECT list(DISTINCT file_date) FROM snapshots)) AS file_date, * FROM usage
)
SELECT * FROM expected ANTI JOIN snapshots USING (file_date, terminal_id)
"""


def _pending_changes_sql(table: str) -> str:
    (key, attributes), source = DIMENSIONS[table], SOURCE_CTE_BY_TABLE[table]
    return f"""
SELECT '{table}' AS table_name, key_value,
       CASE WHEN s.{key} IS NULL THEN 'insert'
            WHEN {any_differs_sql(attributes, "b", "s")} THEN 'update' ELSE 'touch' END AS action,
       CASE WHEN action = 'update' THEN {differing_columns_sql(attributes, "b", "s")} END AS changed_columns
FROM {source} b LEFT JOIN {table} s ON s.{key} = b.{key} WHERE b.update_dt > {SOURCE_WATERMARK}
UNION ALL
SELECT '{table}', {key}, 'delete', NULL FROM {table} ANTI JOIN {source} USING ({key})"""


def _drift_sql(table: str) -> str:
    key, attributes = DIMENSIONS[table]
    source_rows = f"(FROM {SOURCE_CTE_BY_TABLE[table]} WHERE update_dt IS NULL OR update_dt <= {SOURCE_WATERMARK}) b"
    missing_query = f"""
SELECT '{table}' AS table_name, key_value, '*' AS column_name, 'missing' AS problem,
       CAST(NULL AS VARCHAR) AS source_value, CAST(NULL AS VARCHAR) AS stored_value
FROM {source_rows} ANTI JOIN {table} USING ({key})"""
    mismatch_queries = [
        f"""
SELECT '{table}', key_value, '{name}', 'differs',
       CAST(b.{name} AS VARCHAR), CAST(s.{name} AS VARCHAR)
FROM {source_rows} JOIN {table} s USING ({key}) WHERE {any_differs_sql(name, "b", "s")}"""
        for name in attributes.split(", ")
    ]
    return _union_all_sql([missing_query, *mismatch_queries])


SOURCE_CHANGE_FEED = f"WITH {SOURCE_CTES} {_union_all_sql(map(_pending_changes_sql, SOURCE_CTE_BY_TABLE))}"
RECONCILE_DIMENSIONS = (
    f"WITH {SOURCE_CTES} {_union_all_sql(map(_drift_sql, SOURCE_CTE_BY_TABLE))}"
)

RECONCILE_TRANSACTION_FILES = f"""
WITH {LINE_CTES},
accounted AS (
    SELECT d.file_date, d.file_path, l.well_formed, n.amt,
           d.file_date - CAST(n.trans_date AS DATE) AS days_late
    FROM dated_lines d
    LEFT JOIN lines l USING (file_path, line_no)
    LEFT JOIN first_deliveries n USING (file_path, line_no)
    WHERE d.file_date > {FILE_WATERMARK}
)
SELECT file_date, count(DISTINCT file_path) AS files, count(well_formed) AS data_lines,
       count(*) FILTER (NOT well_formed) AS malformed, count(amt) AS new_rows,
       count(*) FILTER (well_formed AND amt IS NULL) AS resent, {total("amt")} AS new_amount,
       count(*) FILTER (days_late > 0) AS late_rows, count(*) FILTER (days_late < 0) AS early_rows,
       CAST(coalesce(max(days_late) FILTER (days_late > 0), 0) AS INT) AS max_days_late
FROM accounted GROUP BY file_date
"""

_VALUE_COLUMNS = TRANSACTION_COLUMNS.removeprefix("trans_id, ")
RESENT_TRANSACTION_CONFLICTS = f"""
WITH {LINE_CTES},
first_versions AS (
    SELECT *, CAST(NULL AS DATE) AS file_date FROM fact_transactions
    UNION ALL
    SELECT {TRANSACTION_COLUMNS}, file_date FROM first_deliveries
)
SELECT file_path, line_no, trans_id, v.file_date AS first_file_date,
       {differing_columns_sql(_VALUE_COLUMNS, "l", "v")} AS changed_columns, v.amt AS first_amt, l.amt AS resent_amt
FROM waiting_lines l JOIN first_versions v USING (trans_id)
WHERE well_formed AND changed_columns <> ''
"""

TERMINAL_HISTORY = f"""
WITH {SHEET_CTES},
days AS (
    SELECT file_date, row_number() OVER in_order AS position,
           lead(file_date) OVER in_order AS next_day
    FROM (SELECT DISTINCT file_date FROM snapshots) WINDOW in_order AS (ORDER BY file_date)
),
islands AS (
    SELECT *, position - row_number() OVER (
        PARTITION BY terminal_id, terminal_type, terminal_city, terminal_address ORDER BY position
    ) AS island
    FROM used_snapshots JOIN days USING (file_date)
)
SELECT terminal_id, terminal_type, terminal_city, terminal_address, min(file_date) AS valid_from,
       last(next_day ORDER BY file_date) AS valid_until
FROM islands GROUP BY terminal_id, terminal_type, terminal_city, terminal_address, island
"""

TERMINAL_CITY_AS_OF = f"""
WITH {LINE_CTES}, {SHEET_CTES}
SELECT trans_id, trans_date, terminal, coalesce(s.terminal_city, d.terminal_city) AS terminal_city,
       s.file_date AS snapshot_date
FROM first_deliveries t
ASOF LEFT JOIN used_snapshots s
  ON s.terminal_id = t.terminal AND s.file_date <= CAST(t.trans_date AS DATE)
LEFT JOIN dim_terminals d ON d.terminal_id = t.terminal
"""
