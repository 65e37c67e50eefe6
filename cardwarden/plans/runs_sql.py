"""DuckDB reference queries for the expected output of the jobs in ``runs``.

A run is a chain of CTEs: ``dim_cards_2`` is that table after the second date,
``mark_dim_cards_2`` is its watermark, and ``refusals_2`` is non-empty if any load up to that
date was rejected.
"""

from cardwarden.plans.shared_sql import (
    DIMENSIONS,
    FILE_WATERMARK,
    LINE_CTES,
    REPORT_COLUMNS,
    SHEET_CTES,
    SOURCE_WATERMARK,
    SOURCE_CTE_BY_TABLE,
    SOURCE_CTES,
    TRANSACTION_COLUMNS,
    alerts,
    any_differs_sql,
    merge_dimension_sql,
    owned,
)

_FACTS = {
    "fact_passport_blacklist": ("passport_num", "passport_num, entry_dt"),
    "fact_transactions": ("trans_id", TRANSACTION_COLUMNS),
}
_KEY_BY_TABLE = {table: key for table, (key, _) in (DIMENSIONS | _FACTS).items()}
_FILE_CTE_BY_TABLE = {
    "dim_terminals": "snapshots",
    "fact_passport_blacklist": "listings",
    "fact_transactions": "waiting_lines",
}
# Each foreign key's child table, column and parent table.
_FOREIGN_KEYS = [
    ("dim_accounts", "client", "dim_clients"),
    ("dim_cards", "account_num", "dim_accounts"),
    ("fact_transactions", "card_num", "dim_cards"),
    ("fact_transactions", "terminal", "dim_terminals"),
]


def _union_all_sql(queries) -> str:
    return "\nUNION ALL\n".join(queries)


def _count_sql(relation: str) -> str:
    return f"(SELECT count(*) FROM {relation})"


def _upsert_sql(table: str, target: str, batch: str) -> str:
    if table in DIMENSIONS:
        return merge_dimension_sql(table, target, batch)
    key, columns = _FACTS[table]
    return f"FROM {target} UNION ALL SELECT {columns} FROM {batch} ANTI JOIN {target} USING ({key})"


def _change_counts_sql(table: str, merged: str) -> str:
    """Build the inserted, updated and deleted counts of ``merged`` relative to the stored table."""
    key = _KEY_BY_TABLE[table]
    is_changed = (
        any_differs_sql(DIMENSIONS[table][1], "a", "s")
        if table in DIMENSIONS
        else "false"
    )
    return f"""
    {_count_sql(f"{merged} ANTI JOIN {table} USING ({key})")} AS inserted,
    {_count_sql(f"{merged} a JOIN {table} s USING ({key}) WHERE {is_changed}")} AS updated,
    {_count_sql(f"{table} ANTI JOIN {merged} USING ({key})")} AS deleted"""


def _build_load_ctes(n: int, day: str, files_due: bool) -> list[str]:
    """Build the ``n``-th date's CTEs: batches, merges, rejections, final tables and watermarks."""
    ctes = []
    rejection_checks = [f"FROM refusals_{n - 1}"]
    result_ctes = []
    is_rejected = f"EXISTS (FROM refusals_{n})"
    for table, key in _KEY_BY_TABLE.items():
        target = f"{table}_{n - 1}"
        batch = f"batch_{table}_{n}"
        watermark = f"(FROM mark_{table}_{n - 1})"
        if table in SOURCE_CTE_BY_TABLE:
            source = SOURCE_CTE_BY_TABLE[table]
            batch_sql = f"FROM {source} WHERE update_dt > {watermark}"
            next_watermark = f"(SELECT max(update_dt) FROM {batch})"
        else:
            file_cte = (
                "dated_lines"
                if table == "fact_transactions"
                else _FILE_CTE_BY_TABLE[table]
            )
            source = files_due and f"(FROM {file_cte} WHERE file_date = DATE '{day}')"
            batch_sql = f"FROM {_FILE_CTE_BY_TABLE[table]} WHERE file_date = DATE '{day}' AND {files_due}"
            next_watermark = f"TIMESTAMP '{day}'"
        merge_sql = f"FROM ({_upsert_sql(table, target, batch)})"
        if source:
            rejection_checks.append(f"SELECT 1 WHERE NOT EXISTS (FROM {source})")
            merge_sql += (
                f" SEMI JOIN {source} live USING ({key})" if table in DIMENSIONS else ""
            )
        rejection_checks.append(
            f"SELECT 1 FROM {batch} GROUP BY {key} HAVING count(*) > 1 OR NOT bool_and(well_formed)"
        )
        ctes.append(f"{batch} AS MATERIALIZED ({batch_sql})")
        ctes.append(f"new_{table}_{n} AS MATERIALIZED ({merge_sql})")
        result_ctes += [
            f"{table}_{n} AS MATERIALIZED (FROM new_{table}_{n} WHERE NOT {is_rejected}"
            f" UNION ALL FROM {target} WHERE {is_rejected})",
            f"mark_{table}_{n} AS MATERIALIZED"
            f" (SELECT if({is_rejected}, {watermark}, greatest({watermark}, {next_watermark})))",
        ]
    rejection_checks += [
        f"SELECT 1 FROM new_{child}_{n} c ANTI JOIN new_{parent}_{n} p"
        f" ON p.{_KEY_BY_TABLE[parent]} = c.{column}"
        for child, column, parent in _FOREIGN_KEYS
    ]
    return [
        *ctes,
        f"refusals_{n} AS MATERIALIZED ({_union_all_sql(rejection_checks)})",
        *result_ctes,
    ]


def _daily_run_sql(*days: str) -> str:
    """Build the WITH clause that loads and reports each of ``days``.

    ``report_2`` is the second date's report, and is empty unless that date loaded.
    """
    ctes = [SOURCE_CTES, LINE_CTES, SHEET_CTES, "refusals_0 AS (SELECT 1 WHERE false)"]
    for table in _KEY_BY_TABLE:
        watermark = (
            SOURCE_WATERMARK
            if table in SOURCE_CTE_BY_TABLE
            else f"CAST({FILE_WATERMARK} AS TIMESTAMP)"
        )
        ctes += [
            f"{table}_0 AS (FROM {table})",
            f"mark_{table}_0 AS (SELECT {watermark})",
        ]
    for n, day in enumerate(days, start=1):
        ctes += _build_load_ctes(
            n, day, files_due=all(prior_day < day for prior_day in days[: n - 1])
        )
        ctes += [
            owned(f"owned_{n}", suffix=f"_{n}"),
            alerts(f"alerts_{n}", f"owned_{n}"),
            f"report_{n} AS (SELECT {REPORT_COLUMNS} FROM alerts_{n}"
            f" WHERE trans_day = DATE '{day}' AND NOT EXISTS (FROM refusals_{n}))",
        ]
    return "WITH " + ",\n".join(ctes)


DAILY_RUN = f"{_daily_run_sql('2021-03-02', '2021-03-03')} FROM report_1 UNION ALL FROM report_2"

REPLAY_DATES_OUT_OF_ORDER = f"{_daily_run_sql('2021-03-03', '2021-03-02', '2021-03-03')} FROM report_2 UNION ALL FROM report_3"

LOAD_WAREHOUSE_DAY = _daily_run_sql("2021-03-02") + _union_all_sql(f"""
SELECT '{table}' AS table_name, if(EXISTS (FROM refusals_1), 'refused', 'loaded') AS status,
       {_change_counts_sql(table, f"{table}_1")}, {_count_sql(f"{table}_1")} AS total_rows,
       (FROM mark_{table}_1) AS mark""" for table in _KEY_BY_TABLE)

RESUME_AFTER_STOP = _daily_run_sql("2021-03-02", "2021-03-03") + _union_all_sql(
    [
        *(
            f" SELECT '{table}' AS table_name, {_count_sql(f'{table}_2')} AS total_rows,"
            f" (FROM mark_{table}_2) AS mark"
            for table in _KEY_BY_TABLE
        ),
        f"SELECT 'rep_fraud', {_count_sql('report_1')} + {_count_sql('report_2')}, NULL",
    ]
)

_BACKFILL_DATES = [f"2021-03-0{day}" for day in range(2, 9)]
BACKFILL_DAYS = _daily_run_sql(*_BACKFILL_DATES) + _union_all_sql(
    f"""
SELECT DATE '{day}' AS run_date,
       CASE WHEN EXISTS (FROM refusals_{n - 1}) THEN 'not_run'
            WHEN EXISTS (FROM refusals_{n}) THEN 'refused' ELSE 'loaded' END AS status,
       {_count_sql(f"fact_transactions_{n}")} AS transactions,
       {_count_sql(f"fact_passport_blacklist_{n}")} AS listed_passports,
       {_count_sql(f"dim_terminals_{n}")} AS terminals, {_count_sql(f"report_{n}")} AS report_rows"""
    for n, day in enumerate(_BACKFILL_DATES, start=1)
)


def _quarantine_load_sql(table: str, batch: str, target: str) -> str:
    """Build CTEs that tag each batch row with its outcome and upsert the valid rows."""
    is_orphan = " OR ".join(
        f"{column} NOT IN (SELECT {_KEY_BY_TABLE[parent]} FROM grown_{parent})"
        for child, column, parent in _FOREIGN_KEYS
        if child == table
    )
    return f"""
sifted_{table} AS MATERIALIZED (
    SELECT *, CASE WHEN NOT well_formed THEN 'malformed'
                   WHEN count(*) OVER (PARTITION BY well_formed, {_KEY_BY_TABLE[table]}) > 1
                   THEN 'repeated'
                   WHEN {is_orphan or "false"} THEN 'orphan' ELSE 'loaded' END AS outcome
    FROM {batch}
),
sound_{table} AS (FROM sifted_{table} WHERE outcome = 'loaded'),
grown_{table} AS MATERIALIZED ({_upsert_sql(table, target, f"sound_{table}")})"""


def _feed_rows_sql(table: str) -> str:
    return (
        SOURCE_CTE_BY_TABLE.get(table)
        or f"(FROM {_FILE_CTE_BY_TABLE[table]} WHERE file_date = DATE '2021-03-06')"
    )


def _apply_deletes_sql(table: str) -> str:
    """Build CTEs that find keys missing from a table's feed and delete the unreferenced ones."""
    key = _KEY_BY_TABLE[table]
    still_referenced = "".join(
        f" OR {key} IN (SELECT {column} FROM final_{child})"
        for child, column, parent in _FOREIGN_KEYS
        if parent == table
    )
    return f"""
gone_{table} AS MATERIALIZED (
    SELECT {key} FROM grown_{table} ANTI JOIN {_feed_rows_sql(table)} live USING ({key})
    WHERE {table in DIMENSIONS} AND EXISTS (FROM {_feed_rows_sql(table)})
),
final_{table} AS MATERIALIZED (FROM grown_{table} WHERE {key} NOT IN (FROM gone_{table}){still_referenced})"""


def _extract_sql(table: str, watermark: str) -> str:
    return _feed_rows_sql(table) + (
        f" WHERE update_dt > {watermark}" if table in SOURCE_CTE_BY_TABLE else ""
    )


_QUARANTINE_STEPS = [
    SOURCE_CTES,
    LINE_CTES,
    SHEET_CTES,
    *(
        _quarantine_load_sql(table, _extract_sql(table, SOURCE_WATERMARK), table)
        for table in _KEY_BY_TABLE
    ),
    *(_apply_deletes_sql(table) for table in reversed(_KEY_BY_TABLE)),
]
LOAD_WAREHOUSE_WITH_QUARANTINE = f"WITH {','.join(_QUARANTINE_STEPS)}" + _union_all_sql(
    f"""
SELECT '{table}' AS table_name, {_count_sql(f"sifted_{table}")} AS extracted,
       {_count_sql(f"sifted_{table}")} - {_count_sql(f"sound_{table}")} AS quarantined,
       {_change_counts_sql(table, f"final_{table}")},
       {_count_sql(f"gone_{table} SEMI JOIN final_{table} USING ({key})")} AS held,
       {_count_sql(f"final_{table}")} AS total_rows"""
    for table, key in _KEY_BY_TABLE.items()
)

_INITIAL_WATERMARK = "TIMESTAMP '1800-01-01'"
_BOOTSTRAP_STEPS = [
    _quarantine_load_sql(
        table, _extract_sql(table, _INITIAL_WATERMARK), f"(FROM {table} WHERE false)"
    )
    for table in SOURCE_CTE_BY_TABLE
]
BOOTSTRAP_DIMENSIONS = f"WITH {','.join([SOURCE_CTES, *_BOOTSTRAP_STEPS])}" + _union_all_sql(
    f"""
SELECT 'src_{source}' AS table_name, key_value, coalesce(outcome, 'not_extracted') AS outcome
FROM {source} LEFT JOIN sifted_{table} USING (key_value)"""
    for table, source in SOURCE_CTE_BY_TABLE.items()
)

_CLEANED_CLIENTS = """
src_clients AS (
    SELECT * REPLACE (left(last_name, 20) AS last_name, coalesce(patronymic, '') AS patronymic,
                      left(coalesce(phone, ''), 16) AS phone),
           coalesce(patronymic IS NULL OR phone IS NULL OR length(last_name) > 20
                    OR length(phone) > 16, false) AS altered
    FROM main.src_clients
)"""
_RELOAD_STEPS = [
    _quarantine_load_sql(table, _extract_sql(table, _INITIAL_WATERMARK), table)
    for table in SOURCE_CTE_BY_TABLE
]
REPAIR_DIMENSION_DRIFT = (
    f"WITH {','.join([_CLEANED_CLIENTS, SOURCE_CTES, *_RELOAD_STEPS])}"
    + _union_all_sql(
        f"""
SELECT '{table}' AS table_name, key_value,
       CASE WHEN b.outcome IS NULL THEN 'not_extracted' WHEN b.outcome <> 'loaded' THEN b.outcome
            WHEN s.{_KEY_BY_TABLE[table]} IS NULL THEN 'inserted'
            WHEN {any_differs_sql(DIMENSIONS[table][1], "b", "s")} THEN 'updated'
            ELSE 'unchanged' END AS outcome,
       {"coalesce(b.altered, false)" if source == "clients" else "false"} AS cleaned
FROM {source} LEFT JOIN sifted_{table} b USING (key_value)
LEFT JOIN {table} s ON s.{_KEY_BY_TABLE[table]} = b.{_KEY_BY_TABLE[table]}"""
        for table, source in SOURCE_CTE_BY_TABLE.items()
    )
)
