"""DuckDB reference queries for the ``analytics`` jobs that return exact results."""

from cardwarden.plans.shared_sql import (
    ENRICHED_CTES,
    LOCATED_CTES,
    VOLUME_METRICS,
    total,
)

ENRICH_TRANSACTIONS = f"""
WITH {LOCATED_CTES}
SELECT trans_id, trans_date, amt, oper_type, oper_result, account_num, valid_to, client_id, fio,
       passport_num, passport_valid_to, city AS terminal_city, listed AS blacklisted
FROM placed
"""

CLIENT_DAILY_ACTIVITY = f"""
WITH {LOCATED_CTES},
days AS MATERIALIZED (
    SELECT client_id, trans_day, {VOLUME_METRICS},
           count(DISTINCT card_num) AS cards, count(DISTINCT city) AS cities
    FROM placed GROUP BY ALL
)
SELECT d.*, CAST(coalesce(sum(p.transactions), 0) AS BIGINT) AS prior_week_transactions,
       {total("p.approved_amount")} AS prior_week_amount
FROM days d
LEFT JOIN days p
  ON p.client_id = d.client_id AND p.trans_day BETWEEN d.trans_day - 7 AND d.trans_day - 1
GROUP BY ALL
"""

TURNOVER_ROLLUP = f"""
WITH levelled AS (
    SELECT *, unnest([0, 1, 2, 3]) AS level
    FROM fact_transactions LEFT JOIN dim_terminals ON terminal_id = terminal
)
SELECT level,
       CASE WHEN level >= 1 THEN CAST(trans_date AS DATE) END AS trans_day,
       CASE WHEN level >= 2 THEN terminal_city END AS terminal_city,
       CASE WHEN level >= 3 THEN oper_type END AS oper_type,
       {VOLUME_METRICS}, count(DISTINCT card_num) AS cards
FROM levelled GROUP BY 1, 2, 3, 4
"""

_APPROVED_SINCE = total("amt", "trans_day >= entry_dt AND oper_result = 'SUCCESS'")
BLACKLIST_EXPOSURE = f"""
WITH {ENRICHED_CTES}
SELECT b.passport_num, entry_dt,
       (SELECT count(*) FROM dim_clients c WHERE c.passport_num = b.passport_num) AS clients,
       count(*) FILTER (trans_day < entry_dt) AS before_listing,
       count(*) FILTER (trans_day >= entry_dt) AS since_listing,
       {_APPROVED_SINCE} AS approved_since, max(trans_date) AS last_used
FROM fact_passport_blacklist b LEFT JOIN owned USING (passport_num)
GROUP BY b.passport_num, entry_dt
"""

EXPIRING_DOCUMENTS = f"""
WITH {ENRICHED_CTES},
uses AS (
    SELECT 'passport' AS kind, client_id, passport_num AS document,
           passport_valid_to AS valid_to, trans_date
    FROM owned
    UNION ALL
    SELECT 'account', client_id, account_num, valid_to, trans_date FROM owned
)
SELECT kind, client_id, document, valid_to, count(*) AS transactions, max(trans_date) AS last_used
FROM uses WHERE valid_to BETWEEN DATE '2021-03-01' AND DATE '2021-03-31' GROUP BY ALL
"""
