"""Reference DuckDB SQL for the expected output of the jobs in ``fraud``."""

from cardwarden.plans.shared_sql import (
    ALERT_CTES,
    APPROVED_AMOUNT,
    LINE_CTES,
    ENRICHED_CTES,
    LOCATED_CTES,
    REPORT_COLUMNS,
    SOURCE_WATERMARK,
    SOURCE_CTES,
    TRANSACTION_COLUMNS,
    alerts,
    merge_dimension_sql,
    owned,
    multi_city_pairs_sql,
    total,
)

FRAUD_REPORT_ALL_DAYS = f"WITH {ALERT_CTES} SELECT {REPORT_COLUMNS} FROM alerts"
FRAUD_REPORT = f"{FRAUD_REPORT_ALL_DAYS} WHERE trans_day = DATE '2021-02-28'"
FRAUD_PASSPORT = f"{FRAUD_REPORT} AND rule = 'passport'"
FRAUD_EXPIRED_ACCOUNT = f"{FRAUD_REPORT} AND rule = 'account'"
FRAUD_MULTI_CITY = f"{FRAUD_REPORT} AND rule = 'multi_city'"

FRAUD_DAILY_SUMMARY = f"""
WITH {ALERT_CTES},
covered AS (
    SELECT trans_id, trans_day, rule, client_id, amt, oper_result FROM alerts
    UNION
    SELECT trans_id, trans_day, 'any', client_id, amt, oper_result FROM alerts
)
SELECT trans_day AS report_dt, rule, count(*) AS transactions, count(DISTINCT client_id) AS clients,
       {APPROVED_AMOUNT} AS approved_amount
FROM covered GROUP BY ALL
"""

FRAUD_CASES = f"""
WITH {ALERT_CTES},
flagged AS (
    SELECT client_id, trans_id, trans_date, amt, list(rule) AS met FROM alerts GROUP BY ALL
),
paused AS (
    SELECT *, trans_date > lag(trans_date) OVER in_time + INTERVAL 24 HOUR AS opens
    FROM flagged WINDOW in_time AS (PARTITION BY client_id ORDER BY trans_date)
),
numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY client_id ORDER BY trans_date) AS episode
    FROM paused
)
SELECT client_id, min(trans_date) AS opened, max(trans_date) AS closed, count(*) AS transactions,
       {total("amt")} AS amount,
       array_to_string(list_sort(list_distinct(flatten(list(met)))), ',') AS rules
FROM numbered GROUP BY client_id, episode
"""

TOP_FRAUD_TERMINALS = f"""
WITH {ALERT_CTES},
counted AS (
    SELECT terminal_city, terminal_id, count(*) AS transactions,
           count(*) FILTER (trans_id IN (SELECT trans_id FROM alerts)) AS flagged
    FROM fact_transactions JOIN dim_terminals ON terminal_id = terminal GROUP BY ALL
)
SELECT terminal_city,
       CAST(row_number() OVER (PARTITION BY terminal_city ORDER BY flagged DESC, terminal_id)
            AS INT) AS place,
       terminal_id, flagged, transactions, flagged / transactions AS flagged_share
FROM counted WHERE flagged > 0 QUALIFY place <= 5
"""

PREMATURE_BLACKLIST_ALERTS = f"""
WITH {ENRICHED_CTES}
SELECT trans_id, client_id, passport_num, trans_date AS event_dt, entry_dt,
       CAST(entry_dt - trans_day AS INT) AS days_early
FROM owned JOIN fact_passport_blacklist USING (passport_num)
WHERE trans_day < entry_dt AND trans_day <= coalesce(passport_valid_to, DATE '2100-12-31')
"""

COMMON_PURCHASE_POINTS = f"""
WITH {ALERT_CTES},
first_alerts AS (
    SELECT card_num, min(trans_day) AS first_alert
    FROM alerts WHERE rule = 'multi_city' GROUP BY ALL
)
SELECT terminal, count(DISTINCT card_num) AS cards,
       count(DISTINCT card_num) FILTER (
           CAST(trans_date AS DATE) BETWEEN first_alert - 7 AND first_alert - 1
       ) AS alerted_cards,
       alerted_cards / cards AS alerted_share
FROM fact_transactions LEFT JOIN first_alerts USING (card_num)
GROUP BY terminal HAVING alerted_cards > 0
"""

FRAUD_AMOUNT_PROBING = """
WITH ordered AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY card_num ORDER BY trans_date, trans_id) AS n
    FROM fact_transactions
)
SELECT d.trans_id, d.card_num, d.trans_date AS event_dt, d.amt,
       a.trans_date AS first_dt, a.amt AS first_amt
FROM ordered d
JOIN ordered c ON c.card_num = d.card_num AND c.n = d.n - 1 AND c.oper_result = 'REJECT'
JOIN ordered b ON b.card_num = d.card_num AND b.n = d.n - 2 AND b.oper_result = 'REJECT'
JOIN ordered a ON a.card_num = d.card_num AND a.n = d.n - 3 AND a.oper_result = 'REJECT'
WHERE d.oper_result = 'SUCCESS' AND a.amt > b.amt AND b.amt > c.amt AND c.amt > d.amt
  AND d.trans_date <= a.trans_date + INTERVAL 20 MINUTE
"""

TRAILING_HOUR_ACTIVITY = f"""
WITH {LOCATED_CTES}
SELECT trans_id, client_id, count(*) OVER past_hour AS transactions,
       (min(struct_pack(trans_date, trans_id)) OVER past_hour).trans_id AS first_trans_id,
       CAST(count(DISTINCT city) OVER past_hour AS INT) AS city_count,
       array_to_string(list_sort(list(DISTINCT city) OVER past_hour), '|') AS cities
FROM placed
WINDOW past_hour AS (
    PARTITION BY client_id ORDER BY trans_date
    RANGE BETWEEN INTERVAL 1 HOUR PRECEDING AND CURRENT ROW
)
"""

MULTI_CITY_EVIDENCE = f"""
WITH {LOCATED_CTES}
SELECT t.trans_id, t.client_id, t.city, u.trans_id AS other_trans_id, u.city AS other_city,
       epoch_us(u.trans_date) - epoch_us(t.trans_date) AS gap_micros,
       bool_or(u.trans_day <= t.trans_day) OVER (PARTITION BY t.trans_id) AS in_daily_report
FROM {multi_city_pairs_sql("placed")}
QUALIFY row_number() OVER (
    PARTITION BY t.trans_id ORDER BY abs(gap_micros), u.trans_date, u.trans_id
) = 1
"""

MULTI_CITY_WINDOW_SWEEP = f"""
WITH {LOCATED_CTES},
nearest AS (
    SELECT t.trans_id, t.client_id, t.amt,
           min(abs(epoch_us(u.trans_date) - epoch_us(t.trans_date))) AS gap
    FROM {multi_city_pairs_sql("placed", hours=4)} WHERE u.trans_day <= t.trans_day GROUP BY ALL
)
SELECT window_minutes, count(trans_id) AS transactions, count(DISTINCT client_id) AS clients,
       {total("amt")} AS amount
FROM (VALUES (5), (15), (30), (60), (120), (240)) limits(window_minutes)
LEFT JOIN nearest ON gap <= CAST(window_minutes AS BIGINT) * 60000000
GROUP BY ALL
"""

CITY_HOP_MATRIX = f"""
WITH {LOCATED_CTES},
steps AS (
    SELECT client_id, lag(city) OVER in_order AS from_city, city AS to_city,
           epoch_us(trans_date) - epoch_us(lag(trans_date) OVER in_order) AS gap
    FROM placed WINDOW in_order AS (PARTITION BY client_id ORDER BY trans_date, trans_id)
)
SELECT from_city, to_city, count(*) AS hops, count(DISTINCT client_id) AS clients,
       min(gap) AS min_gap_micros
FROM steps WHERE from_city <> to_city AND gap <= 3600000000 GROUP BY ALL
"""

RESTATE_REPORTS_FOR_LATE_ROWS = f"""
WITH {LINE_CTES}, {ALERT_CTES},
with_late_rows AS (
    SELECT *, false AS arrived_late FROM fact_transactions
    UNION ALL
    SELECT {TRANSACTION_COLUMNS}, true FROM first_deliveries WHERE trans_date < DATE '2021-03-02'
),
{owned("restated", fact_transactions="with_late_rows")}, {alerts("restated_alerts", "restated")}
SELECT trans_id, rule, trans_day AS report_dt, arrived_late
FROM restated_alerts ANTI JOIN alerts USING (trans_id, rule)
"""

REPORT_IMPACT_OF_SOURCE_CHANGES = f"""
WITH {SOURCE_CTES}, {ALERT_CTES},
changed_clients AS (FROM clients WHERE well_formed AND update_dt > {SOURCE_WATERMARK}),
changed_accounts AS (FROM accounts WHERE well_formed AND update_dt > {SOURCE_WATERMARK}),
new_clients AS ({merge_dimension_sql("dim_clients", "dim_clients", "changed_clients")}),
new_accounts AS ({merge_dimension_sql("dim_accounts", "dim_accounts", "changed_accounts")}),
{owned("new_owned", dim_clients="new_clients", dim_accounts="new_accounts")},
{alerts("new_alerts", "new_owned")}
SELECT trans_id, rule, trans_day AS report_dt, 'added' AS change
FROM new_alerts ANTI JOIN alerts USING (trans_id, rule) WHERE rule <> 'multi_city'
UNION ALL
SELECT trans_id, rule, trans_day, 'dropped'
FROM alerts ANTI JOIN new_alerts USING (trans_id, rule) WHERE rule <> 'multi_city'
"""

_LINKS_CTE = """
links AS MATERIALIZED (
    SELECT a.client_id, b.client_id AS other FROM dim_clients a JOIN dim_clients b USING (phone)
    UNION
    SELECT a.client_id, b.client_id FROM dim_clients a JOIN dim_clients b USING (passport_num)
),
listed AS MATERIALIZED (
    SELECT client_id FROM dim_clients SEMI JOIN fact_passport_blacklist USING (passport_num)
)"""

LINKED_CLIENT_GROUPS = f"""
WITH RECURSIVE {_LINKS_CTE},
reached(client_id, other) AS (
    SELECT client_id, client_id FROM dim_clients
    UNION
    SELECT r.client_id, l.other FROM reached r JOIN links l ON l.client_id = r.other
)
SELECT client_id, min(other) AS group_id, count(*) AS group_size,
       count(*) FILTER (other IN (FROM listed)) AS listed_members
FROM reached GROUP BY client_id
"""

# Component size bounds the recursion: a shortest path to a blacklisted client has fewer hops than that.
BLACKLIST_LINK_DISTANCE = f"""
WITH RECURSIVE {_LINKS_CTE},
reached(origin, client_id) AS (
    SELECT client_id, client_id FROM listed
    UNION
    SELECT origin, other FROM reached JOIN links USING (client_id)
),
walks(origin, client_id, hops, members) AS (
    SELECT origin, origin, 0, count(*) FROM reached GROUP BY origin
    UNION
    SELECT origin, other, hops + 1, members FROM walks JOIN links USING (client_id)
    WHERE hops < members
)
SELECT client_id, hops, origin AS nearest_listed FROM walks
QUALIFY row_number() OVER (PARTITION BY client_id ORDER BY hops, origin) = 1
"""

_RISK_ITERATIONS = ",".join(f"""
terminals_{n} AS MATERIALIZED (
    SELECT terminal, sum(score * client_share) AS score
    FROM shares JOIN clients_{n - 1} USING (client_id) GROUP BY terminal
),
clients_{n} AS MATERIALIZED (
    SELECT client_id, 0.85 * sum(score * terminal_share) + 0.15 * max(seed) AS score
    FROM shares JOIN terminals_{n} USING (terminal) GROUP BY client_id
)""" for n in range(1, 11))
TERMINAL_RISK_PROPAGATION = f"""
WITH {ENRICHED_CTES},
shares AS MATERIALIZED (
    SELECT client_id, terminal, CAST(listed AS DOUBLE) AS seed,
           count(*) / sum(count(*)) OVER (PARTITION BY client_id) AS client_share,
           count(*) / sum(count(*)) OVER (PARTITION BY terminal) AS terminal_share
    FROM owned GROUP BY client_id, terminal, listed
),
clients_0 AS (SELECT DISTINCT client_id, seed AS score FROM shares), {_RISK_ITERATIONS}
SELECT terminal, score AS risk FROM terminals_10
"""
