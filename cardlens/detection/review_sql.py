"""DuckDB reference query for the review queue, composed from the queries of its four detectors."""

from cardlens.detection.review import ALERT_TYPES
from cardlens.detection.sql import DOUBLE_CHARGES, IMPOSSIBLE_TRAVEL
from cardlens.functions.sql import PURCHASE_TIME, STAGED
from cardlens.streaming.sql import ANOMALY_ALERTS, CARD_BURSTS

REVIEW_QUEUE = f"""
WITH alerts AS (
    SELECT cc_num, full_date, 'double' AS kind FROM ({DOUBLE_CHARGES})
    UNION ALL SELECT cc_num, full_date, 'travel' FROM ({IMPOSSIBLE_TRAVEL})
    UNION ALL SELECT cc_num, first_ts, 'burst' FROM ({CARD_BURSTS})
    UNION ALL SELECT cc_num, full_date, 'amount'
    FROM (SELECT DISTINCT cc_num, trans_num, {PURCHASE_TIME} AS full_date FROM ({ANOMALY_ALERTS}))
), days AS (
    SELECT cc_num, CAST(full_date AS DATE) AS calendar_day, max(amt) AS max_amount FROM {STAGED} GROUP BY ALL
)
SELECT calendar_day, cc_num,
    row_number() OVER (PARTITION BY calendar_day ORDER BY count(DISTINCT kind) DESC, max_amount DESC, cc_num)
        AS position,
    CAST(count(DISTINCT kind) AS INTEGER) AS signals,
    {", ".join(f"count(*) FILTER (kind = '{alert_type}') AS {alert_type}_alerts" for alert_type in ALERT_TYPES)},
    min(full_date) AS first_alert_ts, max_amount
FROM (SELECT *, CAST(full_date AS DATE) AS calendar_day FROM alerts) JOIN days USING (cc_num, calendar_day)
GROUP BY calendar_day, cc_num, max_amount"""
