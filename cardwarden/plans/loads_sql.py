"""Reference DuckDB SQL for the expected output of the jobs in ``loads``, except the workbook jobs."""

from cardwarden.plans.shared_sql import (
    DIMENSIONS,
    LINE_CTES,
    SHEET_CTES,
    SOURCE_WATERMARK,
    SOURCE_CTE_BY_TABLE,
    SOURCE_CTES,
    TRANSACTION_COLUMNS,
    VOLUME_METRICS,
    any_differs_sql,
    merge_dimension_sql,
)


def _unless_rejected_sql(
    violations: str, merged_query: str, existing_table: str
) -> str:
    return f"""
    FROM ({merged_query}) WHERE NOT EXISTS (FROM {violations})
    UNION ALL
    FROM {existing_table} WHERE EXISTS (FROM {violations})"""


def _source_load_sql(table: str, orphan_condition: str = "false") -> str:
    (key, _), source = DIMENSIONS[table], SOURCE_CTE_BY_TABLE[table]
    merged_query = f"FROM ({merge_dimension_sql(table, table, 'batch')}) SEMI JOIN {source} USING ({key})"
    return f"""
WITH {SOURCE_CTES},
batch AS (FROM {source} WHERE update_dt > {SOURCE_WATERMARK}),
refusals AS (
    FROM batch QUALIFY NOT well_formed OR {orphan_condition} OR count(*) OVER (PARTITION BY {key}) > 1
)
{_unless_rejected_sql("refusals", merged_query, table)}
"""


LOAD_CLIENTS = _source_load_sql("dim_clients")
LOAD_ACCOUNTS = _source_load_sql(
    "dim_accounts", "client NOT IN (SELECT client_id FROM src_clients)"
)
LOAD_CARDS = _source_load_sql(
    "dim_cards", "account_num NOT IN (SELECT account FROM src_accounts)"
)


def _snapshot_loads_sql(snapshots: str, last_day: int) -> str:
    """Build SQL for the terminal dimension after daily loads from 2 March 2021 through ``last_day``."""
    ctes = ["terminals_1 AS (FROM dim_terminals), refusals_1 AS (SELECT 1 WHERE false)"]
    for day in range(2, last_day + 1):
        existing_table = f"terminals_{day - 1}"
        batch = f"batch_{day}"
        merged_query = f"""
            FROM ({merge_dimension_sql("dim_terminals", existing_table, batch)})
            WHERE terminal_id IN (SELECT terminal_id FROM {batch}) OR NOT EXISTS (FROM {batch})"""
        ctes.append(
            f"""
{batch} AS MATERIALIZED (FROM {snapshots} WHERE file_date = make_date(2021, 3, {day})),
refusals_{day} AS MATERIALIZED (
    FROM refusals_{day - 1}
    UNION SELECT 1 FROM {batch} GROUP BY terminal_id
          HAVING count(*) > 1 OR NOT bool_and(well_formed)
    UNION SELECT 1 FROM {existing_table} ANTI JOIN {batch} USING (terminal_id)
          WHERE terminal_id IN (SELECT terminal FROM fact_transactions) AND EXISTS (FROM {batch})
),
terminals_{day} AS MATERIALIZED ({_unless_rejected_sql(f"refusals_{day}", merged_query, existing_table)})"""
        )
    return f"{','.join(ctes)} FROM terminals_{last_day}"


LOAD_TERMINALS = f"WITH {SHEET_CTES}, {_snapshot_loads_sql('snapshots', last_day=8)}"

LOAD_TERMINALS_WITH_CLEANING = f"""
WITH sheet_rows AS (
    SELECT * REPLACE (upper(trim(terminal_city, ' ')) AS terminal_city) FROM main.sheet_rows
), {SHEET_CTES}, {_snapshot_loads_sql("snapshots", last_day=2)}
"""

LOAD_BLACKLIST = f"""
WITH {SHEET_CTES},
refused AS (
    SELECT file_date FROM listings GROUP BY file_date, passport_num
    HAVING count(*) > 1 OR NOT bool_and(well_formed)
)
FROM fact_passport_blacklist
UNION ALL
SELECT passport_num, arg_min(entry_dt, file_date)
FROM listings ANTI JOIN fact_passport_blacklist USING (passport_num)
WHERE file_date < ALL (FROM refused) GROUP BY passport_num
"""

_CHECKED_LINES_CTES = f"""{SOURCE_CTES}, {LINE_CTES}, {SHEET_CTES},
checked AS MATERIALIZED (
    SELECT *, EXISTS (FROM cards k WHERE k.card_num = l.card_num) AS has_card,
           EXISTS (FROM snapshots s
                   WHERE s.terminal_id = l.terminal AND s.file_date = l.file_date) AS has_terminal
    FROM waiting_lines l
),
refused AS (
    SELECT file_date FROM checked GROUP BY file_date, trans_id
    HAVING count(*) > 1 OR NOT bool_and(well_formed AND has_card AND has_terminal)
),
loaded AS (FROM checked WHERE file_date < ALL (FROM refused))"""

LOAD_TRANSACTIONS = f"""
WITH {_CHECKED_LINES_CTES}
SELECT {TRANSACTION_COLUMNS}, file_date FROM loaded ANTI JOIN fact_transactions USING (trans_id)
QUALIFY file_date = min(file_date) OVER (PARTITION BY trans_id)
"""

UPSERT_TRANSACTIONS = f"""
WITH {_CHECKED_LINES_CTES},
latest AS (
    SELECT {TRANSACTION_COLUMNS} FROM loaded
    QUALIFY file_date = max(file_date) OVER (PARTITION BY trans_id)
)
SELECT l.*, CASE WHEN s.trans_id IS NULL THEN 'inserted'
                 WHEN {any_differs_sql(TRANSACTION_COLUMNS, "l", "s")} THEN 'updated'
                 ELSE 'unchanged' END AS action
FROM latest l LEFT JOIN fact_transactions s ON s.trans_id = l.trans_id
"""

LOAD_TRANSACTIONS_WITH_QUARANTINE = f"""
WITH {_CHECKED_LINES_CTES},
judged AS (
    SELECT *, CASE WHEN NOT well_formed THEN 'malformed'
                   WHEN NOT has_card THEN 'unknown_card'
                   WHEN NOT has_terminal THEN 'unknown_terminal'
                   WHEN trans_id IN (SELECT trans_id FROM fact_transactions) THEN 'already_stored'
              END AS obstacle
    FROM checked
)
SELECT file_path, line_no, key_value AS trans_id,
       coalesce(obstacle, if(row_number() OVER in_order = 1, 'inserted', 'repeated')) AS outcome
FROM judged
WINDOW in_order AS (PARTITION BY obstacle, key_value ORDER BY file_date, file_path, line_no)
"""

_REPAIRED_LINES = r"""
SELECT file_path, line_no, if(len(f) = 7 OR len(f) = 8 AND f[8] = '', concat_ws(
    ';', f[1], regexp_replace(f[2], '^(\d\d)\.(\d\d)\.(\d{4}) (\d\d:\d\d)$', '\3-\2-\1 \4:00'),
    replace(f[3], ' ', ''), regexp_replace(f[4], '^(\d{4})(\d{4})(\d{4})(\d{4})$', '\1 \2 \3 \4'),
    f[5], f[6], translate(f[7], 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')
), line_text) AS line_text
FROM (SELECT *, string_split(line_text, ';') AS f FROM main.transaction_lines)
JOIN first_load USING (file_path, line_no)
WHERE outcome IN ('malformed', 'unknown_card', 'unknown_terminal')"""

# Rerun the load on the repaired lines, treating IDs inserted by the first load as already stored.
REPROCESS_QUARANTINE = f"""
WITH first_load AS MATERIALIZED ({LOAD_TRANSACTIONS_WITH_QUARANTINE})
FROM (
    WITH transaction_lines AS MATERIALIZED ({_REPAIRED_LINES}),
    fact_transactions AS (
        SELECT trans_id FROM main.fact_transactions
        UNION ALL SELECT trans_id FROM first_load WHERE outcome = 'inserted'
    )
    SELECT s.*, trans_date, amt, card_num, terminal FROM ({LOAD_TRANSACTIONS_WITH_QUARANTINE}) s
    LEFT JOIN (WITH {LINE_CTES} FROM lines) l
      ON outcome = 'inserted' AND (l.file_path, l.line_no) = (s.file_path, s.line_no)
)
"""

COMPACT_TRANSACTIONS = f"""
SELECT CAST(trans_date AS DATE) AS trans_day, {VOLUME_METRICS} FROM fact_transactions GROUP BY ALL
"""
