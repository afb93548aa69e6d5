"""DuckDB reference SQL: batch equivalents of each streaming job's output after it has processed all rows."""

from cardlens.detection.sql import CATEGORY_AMOUNT_STATS
from cardlens.functions.sql import (
    FRAUD_COUNT,
    STAGED,
    TXNS,
    cast_count,
    collation_key,
    money_sum,
    percent,
)
from cardlens.sources.sql import LOADED_LINES

_FRAUD_TOTALS = (
    f"{FRAUD_COUNT} AS frauds, {money_sum('amt', 'is_fraud = 1')} AS fraud_loss"
)

IMPORTED_FILES = f"""
SELECT file_id, count(*) AS loaded_rows, {money_sum("amt")} AS revenue,
    {cast_count("coalesce(sum(is_fraud), 0)")} AS frauds
FROM ({LOADED_LINES}) GROUP BY file_id"""

STREAMED_FACTS = f"""
SELECT trans_num, amt AS amount, is_fraud, full_date, count(*) OVER (PARTITION BY customer_key) AS customer_txns,
    count(*) OVER (PARTITION BY merchant_key) AS merchant_txns
FROM {STAGED} WHERE gives_fact"""

DISTINCT_TRANSACTIONS = """
SELECT DISTINCT trans_num, trans_datetime, cc_num, amt, is_fraud
FROM staging_transactions WHERE trans_num IS NOT NULL"""

HOURLY_KPIS = f"""
SELECT date_trunc('hour', full_date) AS window_start, {TXNS}, {money_sum("amt")} AS revenue, {_FRAUD_TOTALS},
    {percent(FRAUD_COUNT, "count(*)")} AS fraud_pct
FROM {STAGED} WHERE full_date IS NOT NULL GROUP BY window_start"""

ANOMALY_ALERTS = f"""
SELECT trans_num, trans_datetime, cc_num, s.category, amt, (amt - category_mean) / category_stddev AS z_score
FROM staging_transactions s JOIN ({CATEGORY_AMOUNT_STATS}) b ON {collation_key("s.category")} = {collation_key("b.category")}
WHERE category_stddev > 0 AND z_score > 3 + 1e-10"""

CARD_BURSTS = f"""
WITH transactions AS (
    SELECT cc_num, full_date, max(amt) AS amt,
        full_date > lag(full_date) OVER (PARTITION BY cc_num ORDER BY full_date) + INTERVAL 30 MINUTE AS pause
    FROM {STAGED}
    WHERE cc_num IS NOT NULL AND trans_num IS NOT NULL AND full_date IS NOT NULL
    GROUP BY cc_num, trans_num, full_date
)
SELECT cc_num, min(full_date) AS first_ts, max(full_date) AS last_ts, {TXNS}, max(amt) AS max_amount
FROM (SELECT *, count(*) FILTER (pause) OVER (PARTITION BY cc_num ORDER BY full_date) AS pauses FROM transactions)
GROUP BY cc_num, pauses
HAVING txns >= 3"""

FRAUD_SPIKES = f"""
SELECT window_start, min(merchant) AS merchant, {TXNS}, {_FRAUD_TOTALS}
FROM (
    SELECT *, time_bucket(INTERVAL 6 HOUR, full_date) - to_hours(unnest([0, 6, 12, 18])) AS window_start
    FROM {STAGED} WHERE merchant IS NOT NULL AND full_date IS NOT NULL
)
GROUP BY window_start, merchant_key[1]
HAVING frauds >= 2 AND frauds * 10 >= txns"""
