"""DuckDB reference queries that define the expected output of each report."""

from cardlens.functions.bands import (
    AGE_BAND_LABELS,
    AMOUNT_BAND_LABELS,
    WEEKEND_LABEL,
    WORKDAY_LABEL,
)
from cardlens.functions.sql import (
    AGE_BAND,
    AMOUNT_BAND,
    AVG_AMOUNT,
    DATED_FACTS,
    FRAUD_LOSS,
    FRAUD_PCT,
    FRAUD_COUNT,
    FRAUDS,
    REVENUE,
    TXNS,
    STAR_JOIN,
    cast_count,
    distance_km,
    collation_key,
    cast_money,
    money_sum,
    percent,
    exact_divide,
    canonical_spelling,
)

_WITH_MERCHANT = "fact_transactions JOIN dim_merchant USING (merchant_id)"
_WITH_CUSTOMER = "fact_transactions JOIN dim_customer USING (customer_id)"
_WITH_DATE = "fact_transactions JOIN dim_date USING (date_id)"


def _group_by_text_sql(source: str, text: str, *measures: str) -> str:
    return f"SELECT min({text}) AS {text}, {', '.join(measures)} FROM {source} GROUP BY {collation_key(text)}"


def _group_by_calendar_sql(fields: list[str], *measures: str) -> str:
    keys = ", ".join(f'CAST("{field}" AS INTEGER) AS "{field}"' for field in fields)
    return f"SELECT {keys}, {', '.join(measures)} FROM {_WITH_DATE} GROUP BY ALL"


def _top_ten_sql(query: str, measure: str, tiebreaker: str) -> str:
    return f"FROM ({query}) ORDER BY {measure} DESC NULLS LAST, {tiebreaker} NULLS FIRST LIMIT 10"


_MONTH = ["year", "month"]

OVERALL_KPIS = f"""
SELECT {TXNS}, {REVENUE}, {AVG_AMOUNT}, max(amount) AS max_amount, min(amount) AS min_amount, {FRAUDS}, {FRAUD_PCT}
FROM fact_transactions"""

EXECUTIVE_SUMMARY = f"""
SELECT min(full_date) AS first_ts, max(full_date) AS last_ts, {TXNS}, {REVENUE}, {FRAUDS}, {FRAUD_PCT}, {FRAUD_LOSS}
FROM {_WITH_DATE}"""

CATEGORY_SUMMARY = _group_by_text_sql(
    _WITH_MERCHANT, "category", TXNS, REVENUE, FRAUDS, FRAUD_PCT, AVG_AMOUNT
)
FRAUD_BY_CATEGORY = _group_by_text_sql(
    _WITH_MERCHANT, "category", TXNS, FRAUDS, FRAUD_PCT, FRAUD_LOSS
)
FRAUD_BY_GENDER = _group_by_text_sql(
    _WITH_CUSTOMER, "gender", TXNS, FRAUDS, FRAUD_PCT, AVG_AMOUNT, FRAUD_LOSS
)
WEEKDAY_REVENUE = _group_by_text_sql(
    _WITH_DATE, "weekday", TXNS, REVENUE, FRAUDS, FRAUD_PCT
)

YEARLY_KPIS = _group_by_calendar_sql(
    ["year"], TXNS, REVENUE, AVG_AMOUNT, FRAUDS, FRAUD_PCT
)
MONTHLY_REVENUE = _group_by_calendar_sql(_MONTH, TXNS, REVENUE, FRAUDS, FRAUD_PCT)
MONTHLY_FRAUD_TREND = _group_by_calendar_sql(_MONTH, FRAUDS, FRAUD_LOSS, FRAUD_PCT)
FRAUD_BY_HOUR = _group_by_calendar_sql(["hour"], TXNS, FRAUDS, FRAUD_PCT)
HOURLY_ACTIVITY = _group_by_calendar_sql(["hour"], TXNS, REVENUE, AVG_AMOUNT)

_DAY_TYPE = f"if(is_weekend = 1, '{WEEKEND_LABEL}', '{WORKDAY_LABEL}') AS day_type"
FRAUD_BY_DAY_TYPE = _group_by_calendar_sql(
    ["is_weekend"], _DAY_TYPE, TXNS, FRAUDS, FRAUD_PCT, AVG_AMOUNT
)

FRAUD_BY_AMOUNT_BAND = f"""
SELECT {list(AMOUNT_BAND_LABELS)}[{AMOUNT_BAND}] AS amount_band, {TXNS}, {FRAUDS}, {FRAUD_PCT}, {FRAUD_LOSS}
FROM fact_transactions GROUP BY ALL"""

FRAUD_BY_AGE_BAND = f"""
SELECT {list(AGE_BAND_LABELS)}[{AGE_BAND}] AS age_band, {TXNS}, {FRAUDS}, {FRAUD_PCT}, {AVG_AMOUNT}
FROM {_WITH_CUSTOMER} GROUP BY ALL"""

TOP_MERCHANTS = _top_ten_sql(
    f"SELECT merchant_id, merchant_name, category, {TXNS}, {REVENUE}, {FRAUDS} FROM {_WITH_MERCHANT} GROUP BY ALL",
    "revenue",
    "merchant_id",
)

TOP_CUSTOMERS = _top_ten_sql(
    f"""SELECT customer_id, first_name, last_name, gender, job, city, state, {TXNS}, {REVENUE}, {FRAUDS}
    FROM {_WITH_CUSTOMER} GROUP BY ALL""",
    "revenue",
    "customer_id",
)

TOP_JOBS_BY_FRAUD_LOSS = _top_ten_sql(
    _group_by_text_sql(_WITH_CUSTOMER, "job", TXNS, FRAUDS, FRAUD_PCT, FRAUD_LOSS),
    "fraud_loss",
    "job",
)

STATE_SUMMARY = _group_by_text_sql(
    _WITH_CUSTOMER, "state", TXNS, REVENUE, FRAUDS, FRAUD_PCT
)
TOP_STATES = _top_ten_sql(STATE_SUMMARY, "revenue", "state")

CATEGORY_RANKING = f"""
SELECT category, revenue, txns, fraud_pct,
    CAST(rank() OVER (ORDER BY revenue DESC NULLS LAST) AS INTEGER) AS revenue_rank,
    CAST(rank() OVER (ORDER BY fraud_pct DESC NULLS LAST) AS INTEGER) AS fraud_rank
FROM ({CATEGORY_SUMMARY})"""

MONTHLY_MOVING_AVG = f"""
SELECT year, month, revenue, {exact_divide("sum(revenue) OVER w", "count(revenue) OVER w", 2, 20)} AS revenue_ma,
    frauds, {cast_count(exact_divide("sum(frauds) OVER w", "count(frauds) OVER w", 0, 19))} AS frauds_ma
FROM ({MONTHLY_REVENUE})
WINDOW w AS (ORDER BY year NULLS FIRST, month NULLS FIRST ROWS 2 PRECEDING)"""

YEARLY_RUNNING_TOTAL = f"""
SELECT year, month, revenue,
    {cast_money("sum(revenue) OVER (PARTITION BY year ORDER BY month NULLS FIRST)")} AS revenue_ytd,
    {percent("revenue", "sum(revenue) OVER (PARTITION BY year)", 20)} AS year_share_pct
FROM ({MONTHLY_REVENUE})"""

RISKIEST_SEGMENTS = " UNION ALL ".join(
    f"""(SELECT '{dimension}' AS dimension, CAST({dimension} AS VARCHAR) AS segment, txns, frauds, fraud_pct
    FROM ({query}) WHERE {dimension} IS NOT NULL AND fraud_pct IS NOT NULL ORDER BY fraud_pct DESC, {dimension} LIMIT 1)"""
    for dimension, query in {
        "hour": FRAUD_BY_HOUR,
        "category": FRAUD_BY_CATEGORY,
        "age_band": FRAUD_BY_AGE_BAND,
        "amount_band": FRAUD_BY_AMOUNT_BAND,
    }.items()
)

FRAUD_BY_HOME_DISTANCE = f"""
SELECT CASE WHEN km IS NULL THEN 'unknown' WHEN km < 25 THEN 'under_25' WHEN km < 100 THEN 'under_100'
        WHEN km < 500 THEN 'under_500' ELSE '500_plus' END AS distance_band,
    {TXNS}, {FRAUD_COUNT} AS frauds, {percent(FRAUD_COUNT, "count(*)")} AS fraud_pct, {FRAUD_LOSS}
FROM (
    SELECT *, CASE WHEN abs(lat) <= 90 AND abs(merch_lat) <= 90 AND abs(lng) <= 180 AND abs(merch_lng) <= 180
        THEN {distance_km("lat", "lng", "merch_lat", "merch_lng")} END AS km
    FROM {_WITH_CUSTOMER} JOIN dim_merchant USING (merchant_id)
)
GROUP BY ALL"""

KPI_CUBE = f"""
SELECT CAST(grouping(year, category, state, gender) AS INTEGER) AS rolled_up, year, category, state, gender,
    {TXNS}, {REVENUE}, {FRAUDS}, {FRAUD_LOSS}, count(DISTINCT customer_id) AS customers
FROM (
    SELECT customer_id, amount, is_fraud, CAST(year AS INTEGER) AS year,
        {canonical_spelling("category")} AS category, {canonical_spelling("state")} AS state, {canonical_spelling("gender")} AS gender
    FROM {STAR_JOIN}
)
GROUP BY CUBE (year, category, state, gender)
HAVING count(*) > 0"""

GEOGRAPHY_ROLLUP = f"""
SELECT CASE grouping(state, city) WHEN 0 THEN 'city' WHEN 1 THEN 'state' ELSE 'all' END AS level, state, city,
    count(DISTINCT customer_id) AS customers,
    count(DISTINCT customer_id) FILTER (transaction_id IS NOT NULL) AS active,
    count(DISTINCT customer_id) FILTER (is_fraud = 1) AS victims,
    count(transaction_id) AS txns, {money_sum("amount")} AS revenue, {FRAUD_LOSS}
FROM (
    SELECT customer_id, min(city) OVER (PARTITION BY {collation_key("state")}, {collation_key("city")}) AS city,
        {canonical_spelling("state")} AS state
    FROM dim_customer
) LEFT JOIN fact_transactions USING (customer_id)
GROUP BY ROLLUP (state, city)
HAVING count(*) > 0"""

WEEKDAY_HOUR_HEATMAP = f"""
SELECT *, {percent("frauds", "txns")} AS fraud_pct,
    {percent("txns", "sum(txns) OVER (PARTITION BY day_no)")} AS day_share_pct
FROM (
    SELECT CAST(cell // 24 + 1 AS INTEGER) AS day_no, CAST(cell % 24 AS INTEGER) AS hour,
        count(full_date) AS txns, {money_sum("amount")} AS revenue,
        {cast_count("coalesce(sum(is_fraud), 0)")} AS frauds
    FROM range(168) cells(cell)
    LEFT JOIN {DATED_FACTS} ON cell = (isodow(full_date) - 1) * 24 + hour(full_date)
    GROUP BY cell
)"""

DAILY_FRAUD_TREND = f"""
WITH facts AS (SELECT *, CAST(full_date AS DATE) AS calendar_day FROM {DATED_FACTS}),
calendar AS (
    SELECT CAST(unnest(generate_series(min(calendar_day), max(calendar_day), INTERVAL 1 DAY)) AS DATE) AS calendar_day
    FROM facts
)
SELECT *, {percent("sum(frauds) OVER last_7", "sum(txns) OVER last_7")} AS fraud_pct_7d,
    {percent("sum(frauds) OVER last_30", "sum(txns) OVER last_30")} AS fraud_pct_30d
FROM (
    SELECT calendar_day, count(full_date) AS txns, {cast_count("coalesce(sum(is_fraud), 0)")} AS frauds, {FRAUD_LOSS}
    FROM calendar LEFT JOIN facts USING (calendar_day)
    GROUP BY calendar_day
)
WINDOW last_7 AS (ORDER BY calendar_day ROWS 6 PRECEDING), last_30 AS (ORDER BY calendar_day ROWS 29 PRECEDING)"""

CATEGORY_MONTHS = f"""
SELECT category, CAST(year(full_date) AS INTEGER) AS year, CAST(month(full_date) AS INTEGER) AS month, {REVENUE}
FROM (
    SELECT {canonical_spelling("category")} AS category, full_date, amount
    FROM {DATED_FACTS} JOIN dim_merchant USING (merchant_id)
    WHERE amount IS NOT NULL AND category IS NOT NULL
)
GROUP BY ALL"""

CATEGORY_GROWTH = f"""
WITH months AS ({CATEGORY_MONTHS})
SELECT m.*,
    CASE WHEN p.revenue > 0 THEN {percent("m.revenue - p.revenue", "p.revenue", 20)} END AS mom_pct,
    CASE WHEN y.revenue > 0 THEN {percent("m.revenue - y.revenue", "y.revenue", 20)} END AS yoy_pct
FROM months m
LEFT JOIN months p ON p.category = m.category AND p.year * 12 + p.month + 1 = m.year * 12 + m.month
LEFT JOIN months y ON y.category = m.category AND y.year + 1 = m.year AND y.month = m.month"""

CATEGORY_SEASONALITY = f"""
SELECT category, month, count(*) AS years, {exact_divide("sum(revenue)", "count(*)", 2, 20)} AS avg_revenue,
    CASE WHEN total > 0 THEN {percent("sum(revenue) * observed", "total * count(*)", 20)} END AS seasonal_index
FROM (
    SELECT *, sum(revenue) OVER c AS total, count(*) OVER c AS observed
    FROM ({CATEGORY_MONTHS}) WINDOW c AS (PARTITION BY category)
)
GROUP BY category, month, total, observed"""

TOP_MERCHANTS_PER_STATE = f"""
SELECT state, CAST(row_number() OVER by_loss AS INTEGER) AS position, * EXCLUDE (state)
FROM (
    SELECT state, merchant_id, merchant_name, count(*) AS frauds, count(DISTINCT customer_id) AS victims, {FRAUD_LOSS}
    FROM (
        SELECT * REPLACE ({canonical_spelling("state")} AS state)
        FROM {_WITH_CUSTOMER} JOIN dim_merchant USING (merchant_id) WHERE is_fraud = 1
    )
    GROUP BY ALL
)
WINDOW by_loss AS (PARTITION BY state ORDER BY fraud_loss DESC, merchant_id)
QUALIFY position <= 3"""

CUSTOMER_REVENUE_CONCENTRATION = f"""
SELECT *, row_number() OVER w AS position, CAST(ceil(10 * position / count(*) OVER ()) AS INTEGER) AS decile,
    {cast_money("sum(revenue) OVER w")} AS cumulative_revenue,
    {percent("sum(revenue) OVER w", "sum(revenue) OVER ()", 20)} AS cumulative_pct
FROM (SELECT customer_id, {money_sum("amount")} AS revenue FROM {_WITH_CUSTOMER} GROUP BY ALL)
WINDOW w AS (ORDER BY revenue DESC, customer_id)"""

COHORT_RETENTION = f"""
SELECT cohort, CAST(date_diff('month', cohort, full_date) AS INTEGER) AS months_later,
    count(DISTINCT customer_id) AS customers, count(DISTINCT customer_id) FILTER (is_fraud = 1) AS victims,
    {money_sum("amount")} AS revenue, {percent("customers", "cohort_size")} AS retention_pct
FROM (
    SELECT *, count(DISTINCT customer_id) OVER (PARTITION BY cohort) AS cohort_size
    FROM (
        SELECT *, CAST(date_trunc('month', min(full_date) OVER (PARTITION BY customer_id)) AS DATE) AS cohort
        FROM {DATED_FACTS} WHERE customer_id IS NOT NULL
    )
)
GROUP BY cohort, months_later, cohort_size"""
