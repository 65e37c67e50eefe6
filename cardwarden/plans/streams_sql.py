"""DuckDB reference queries for the expected output of the jobs in ``streams``."""

from cardwarden.plans.shared_sql import (
    ALERT_CTES,
    LINE_CTES,
    SHEET_CTES,
    SOURCE_WATERMARK,
    SOURCE_CTES,
    TRANSACTION_COLUMNS,
    VOLUME_METRICS,
    alerts,
    merge_dimension_sql,
    owned,
)

STREAM_INSERT_TRANSACTIONS = f"""
WITH {LINE_CTES} SELECT {TRANSACTION_COLUMNS}, file_date FROM first_deliveries
"""

STREAM_CLIENT_CHANGES = f"""
WITH {SOURCE_CTES}, changes AS (FROM clients WHERE well_formed AND update_dt > {SOURCE_WATERMARK})
{merge_dimension_sql("dim_clients", "dim_clients", "changes")}
"""

STREAM_TERMINAL_SNAPSHOTS = f"""
WITH {SHEET_CTES}
SELECT terminal_id, terminal_type, terminal_city, terminal_address,
       min(file_date) OVER (PARTITION BY terminal_id) AS first_seen, file_date AS last_seen,
       file_date = max(file_date) OVER () AS live
FROM used_snapshots QUALIFY file_date = max(file_date) OVER (PARTITION BY terminal_id)
"""

STREAM_DOCUMENT_ALERTS = f"""
WITH {LINE_CTES}, {owned("arrived", fact_transactions="first_deliveries")},
{alerts("raised", "arrived")}
SELECT trans_id, rule, trans_date AS event_dt, passport_num AS passport, fio, phone
FROM raised WHERE rule <> 'multi_city'
"""

STREAM_MULTI_CITY_ALERTS = f"""
WITH {ALERT_CTES}
SELECT trans_id, client_id, trans_date AS event_dt, city FROM alerts WHERE rule = 'multi_city'
"""

STREAM_BLACKLIST_HITS = f"""
WITH {SHEET_CTES}
SELECT card_num, account_num, client_id, passport_num, min(file_date) AS first_file_date
FROM listings
ANTI JOIN fact_passport_blacklist USING (passport_num)
JOIN dim_clients USING (passport_num)
JOIN dim_accounts ON client = client_id
JOIN dim_cards USING (account_num)
WHERE well_formed GROUP BY ALL
"""

STREAM_HOURLY_CITY_ACTIVITY = f"""
SELECT terminal_city, date_trunc('hour', trans_date) AS hour_start, {VOLUME_METRICS}
FROM fact_transactions JOIN dim_terminals ON terminal_id = terminal GROUP BY ALL
"""
