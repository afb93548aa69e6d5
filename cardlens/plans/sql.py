"""DuckDB reference queries for the expected output of the batch jobs. Ids that a job may assign freely are omitted."""

from cardlens.detection.sql import CATEGORY_ANOMALIES
from cardlens.functions.sql import (
    AGE_BAND,
    AMOUNT_BAND,
    CUSTOMER_KEY,
    DATED_FACTS,
    FRAUD_LOSS,
    FRAUD_PCT,
    FRAUDS,
    HAS_CUSTOMER,
    STAGED,
    TXNS,
    STAR_JOIN,
    cast_count,
    collation_key,
    cast_money,
    money_sum,
)
from cardlens.reports import sql as reports
from cardlens.schema import COLUMN_DEFAULTS, STAGING_SCHEMA, STAR_SCHEMAS, TEXT_LIMITS
from cardlens.sources.sql import LOADED_LINES
from cardlens.star import sql as star

IMPORTED_STAGING = (
    f"SELECT * EXCLUDE (file_id, line_no, delivered_at) FROM ({LOADED_LINES})"
)

STORED_STAGING = "SELECT * FROM staging_transactions"

_IMPORTED_STAGING_CTE = (
    f"WITH staging_transactions AS MATERIALIZED ({IMPORTED_STAGING})"
)

VERSIONED_STAR_SIZES = f"""
{_IMPORTED_STAGING_CTE}
SELECT 'staging_transactions' AS table_name, count(*) AS n_rows FROM staging_transactions
UNION ALL SELECT 'dim_customer', count(*) FROM ({star.DIM_CUSTOMER_VERSIONS})
UNION ALL SELECT 'dim_merchant', count(*) FROM ({star.DIM_MERCHANT_LOCATIONS})
UNION ALL SELECT 'dim_date', count(*) FROM ({star.DIM_DATE})
UNION ALL SELECT 'fact_transactions', {cast_count("coalesce(sum(fact_rows), 0)")} FROM ({star.FANOUT_BY_CATEGORY})"""


def _length_limit_predicate(columns: list[str]) -> str:
    limited_columns = [name for name in columns if name in TEXT_LIMITS]
    return " AND ".join(
        f"coalesce(length(rtrim({name}, ' ')), 0) <= {TEXT_LIMITS[name]}"
        for name in limited_columns
    )


TYPED_STAR_COLUMNS = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{name}' AS column_name, {position} AS position,
        CAST({TEXT_LIMITS.get(name, "NULL")} AS INTEGER) AS max_length,
        CAST({COLUMN_DEFAULTS.get(name, "NULL")} AS INTEGER) AS default_value,
        count(*) AS n_rows, count("{name}") AS non_null_rows
    FROM {table} WHERE {_length_limit_predicate(schema.names)}"""
    for table, schema in STAR_SCHEMAS.items()
    for position, name in enumerate(schema.names, start=1)
)

_VALID_ROWS = f"""
SELECT {", ".join(STAGING_SCHEMA.names)} FROM {STAGED}
WHERE gives_fact AND (dob IS NULL OR date_of_birth IS NOT NULL) AND coalesce(is_fraud, 0) BETWEEN -128 AND 127
    AND {_length_limit_predicate(STAGING_SCHEMA.names)} AND length(rtrim(merchant, ' ')) <= {TEXT_LIMITS["merchant_name"]}"""

_KEYED_FACTS = f"""
SELECT row_number() OVER () AS transaction_id, customer_key AS customer_id, merchant_key AS merchant_id,
    full_date AS date_id, amt AS amount, trans_num, is_fraud
FROM {STAGED}"""


def _column_stats_sql(table: str, column: str, data_type: str) -> str:
    is_summable = data_type not in (
        "string",
        "date",
        "timestamp_ntz",
    ) and not column.endswith("_id")
    return f"""
SELECT '{table}' AS table_name, '{column}' AS column_name, '{data_type}' AS data_type,
    CAST({TEXT_LIMITS.get(column, "NULL")} AS INTEGER) AS max_length,
    CAST({COLUMN_DEFAULTS.get(column, "NULL")} AS INTEGER) AS default_value, count(*) AS n_rows,
    count(value) AS non_null_rows, count(DISTINCT {collation_key("value") if data_type == "string" else "value"}) AS distinct_values,
    CAST({"sum(value)" if is_summable else "NULL"} AS DECIMAL(38, 6)) AS total
FROM (SELECT "{column}" AS value FROM {table})"""


DECLARED_STAR_COLUMNS = f"""
WITH fitting AS MATERIALIZED ({_VALID_ROWS}), staging_transactions AS (FROM fitting),
dim_customer AS MATERIALIZED (SELECT row_number() OVER () AS customer_id, * FROM ({star.DIM_CUSTOMER})),
dim_merchant AS MATERIALIZED (SELECT row_number() OVER () AS merchant_id, * FROM ({star.DIM_MERCHANT})),
dim_date AS MATERIALIZED (SELECT row_number() OVER () AS date_id, * FROM ({star.DIM_DATE})),
fact_transactions AS MATERIALIZED ({_KEYED_FACTS})
""" + " UNION ALL ".join(
    _column_stats_sql(table, field.name, field.dataType.simpleString())
    for table, schema in STAR_SCHEMAS.items()
    for field in schema
)

REFRESHED_FACTS = f"""
SELECT trans_num, amt AS amount, is_fraud, full_date, dayname(full_date) AS weekday,
    c.first_name, c.last_name, c.street, c.job, m.merchant_name, m.category, m.merch_lat
FROM {STAGED}
JOIN (SELECT *, {CUSTOMER_KEY} AS customer_key FROM ({star.DIM_CUSTOMER})) c USING (customer_key)
JOIN (SELECT *, {star.STORED_MERCHANT_KEY} AS merchant_key FROM ({star.DIM_MERCHANT})) m USING (merchant_key)
WHERE gives_fact"""

IMPORTED_FRAUD_BY_CATEGORY = f"""
{_IMPORTED_STAGING_CTE}
SELECT min(category) AS category, {TXNS}, {FRAUDS}, {FRAUD_PCT}, {FRAUD_LOSS}
FROM ({REFRESHED_FACTS})
GROUP BY {collation_key("category")}"""

LOADED_FACTS = f"SELECT trans_num, amt AS amount, is_fraud, full_date FROM {STAGED} WHERE gives_fact"


def batch_report_sql(batch_size: int) -> str:
    """Return the SQL for the batch report of a completed load with ``batch_size`` rows per batch."""
    return f"""
SELECT (place - 1) // {batch_size} + 1 AS batch_no, count(*) AS staging_rows, min(trans_num) AS first_trans_num,
    max(trans_num) AS last_trans_num, count(*) FILTER (gives_fact) AS fact_rows,
    {money_sum("amt", "gives_fact")} AS revenue
FROM (
    SELECT *, row_number() OVER (ORDER BY trans_num NULLS FIRST, gives_fact DESC, amt NULLS FIRST) AS place
    FROM {STAGED}
)
GROUP BY batch_no"""


BATCH_REPORT = batch_report_sql(50_000)

_DIFF_PREDICATES = {
    **{
        name: f"{collation_key(f'i.{name}')} IS DISTINCT FROM {collation_key(f'c.{name}')}"
        for name in ("job", "city", "state")
    },
    "city_pop": "i.city_pop IS DISTINCT FROM c.city_pop",
}
_LATEST_VALUES = ", ".join(
    f"first({name} ORDER BY full_date DESC, {name} DESC) FILTER ({name} IS NOT NULL) AS {name}"
    for name in _DIFF_PREDICATES
)
_UPDATE_PREDICATES = {
    name: f"(i.{name} IS NOT NULL AND {predicate})"
    for name, predicate in _DIFF_PREDICATES.items()
}

UPSERTED_CUSTOMERS = f"""
SELECT customer_id AS stored_id,
    {", ".join(f"coalesce(c.{name}, i.{name}) AS {name}" for name in ("first_name", "last_name", "street"))},
    {", ".join(f"if({predicate}, i.{name}, c.{name}) AS {name}" for name, predicate in _UPDATE_PREDICATES.items())},
    CASE WHEN customer_id IS NULL THEN 'inserted' WHEN {" OR ".join(_UPDATE_PREDICATES.values())} THEN 'updated'
        ELSE 'kept' END AS action
FROM (SELECT *, {CUSTOMER_KEY} AS customer_key FROM dim_customer) c
FULL JOIN (
    SELECT customer_key, min(first_name) AS first_name, min(last_name) AS last_name, min(street) AS street, {_LATEST_VALUES}
    FROM {STAGED} WHERE has_customer AND full_date IS NOT NULL GROUP BY customer_key
) i USING (customer_key)"""

MERGED_FACTS = f"""
SELECT transaction_id AS stored_id, trans_num, if(s.gives_fact, s.amt, f.amount) AS amount,
    if(s.gives_fact, s.is_fraud, f.is_fraud) AS is_fraud,
    CASE WHEN transaction_id IS NULL THEN 'inserted'
        WHEN s.gives_fact AND (s.amt IS DISTINCT FROM f.amount OR s.is_fraud IS DISTINCT FROM f.is_fraud)
        THEN 'updated' ELSE 'kept' END AS action
FROM fact_transactions f
FULL JOIN (
    FROM {STAGED} WHERE gives_fact AND trans_num IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY trans_num ORDER BY is_fraud DESC, amt DESC) = 1
) s USING (trans_num)"""

MERGED_DUPLICATE_CUSTOMERS = f"""
SELECT customer_id, surviving_id, count(transaction_id) AS moved_txns, {money_sum("amount")} AS moved_revenue
FROM (
    SELECT customer_id, min(customer_id) OVER (PARTITION BY {CUSTOMER_KEY}) AS surviving_id
    FROM dim_customer WHERE {HAS_CUSTOMER}
) LEFT JOIN fact_transactions USING (customer_id)
WHERE customer_id <> surviving_id
GROUP BY ALL"""

_ORPHAN_KEYS = "".join(
    f"""
    UNION ALL SELECT 'unknown_{name}_id', amount, is_fraud
    FROM fact_transactions ANTI JOIN dim_{name} USING ({name}_id) WHERE {name}_id IS NOT NULL"""
    for name in ("customer", "merchant", "date")
)

FACT_FAULTS = f"""
SELECT reason, {TXNS}, {money_sum("amount")} AS revenue, {FRAUD_LOSS}
FROM (
    SELECT 'reloaded' AS reason, amount, is_fraud
    FROM {STAR_JOIN.replace("JOIN", "LEFT JOIN")} WHERE trans_num IS NOT NULL
    QUALIFY transaction_id > min(transaction_id) OVER (
        PARTITION BY trans_num, dim_customer.customer_id, dim_merchant.merchant_id, dim_date.date_id, amount, is_fraud
    )
    {_ORPHAN_KEYS}
)
GROUP BY reason"""

ARCHIVED_ROW_LOCATIONS = """
WITH judged AS (
    SELECT f.*, coalesce(full_date < TIMESTAMP '2019-01-01', false) AS is_old
    FROM fact_transactions f LEFT JOIN dim_date USING (date_id)
)
""" + " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, {schema.names[0]} AS row_id,
        CASE WHEN bool_and(is_old) THEN 'archive' WHEN bool_or(is_old) THEN 'both' ELSE 'live' END AS place
    FROM {table} LEFT JOIN judged USING ({schema.names[0]}) GROUP BY row_id"""
    for table, schema in STAR_SCHEMAS.items()
)

TRANSACTION_VERSIONS = f"""
SELECT trans_num, CAST(row_number() OVER w AS INTEGER) AS version_no, amt, is_fraud, file_id,
    delivered_at AS known_from, lead(delivered_at) OVER w AS known_to, deliveries,
    CASE WHEN version_no = 1 THEN 'new' WHEN is_fraud IS NOT DISTINCT FROM lag(is_fraud) OVER w THEN 'amount'
        WHEN amt IS NOT DISTINCT FROM lag(amt) OVER w THEN 'label' ELSE 'both' END AS change
FROM (
    SELECT *, count(*) OVER version AS deliveries FROM ({LOADED_LINES}) WHERE trans_num IS NOT NULL
    WINDOW version AS (PARTITION BY trans_num, amt, is_fraud)
    QUALIFY row_number() OVER (version ORDER BY delivered_at, file_id, line_no) = 1
)
WINDOW w AS (PARTITION BY trans_num ORDER BY delivered_at, file_id, line_no)"""

MONTHLY_SUMMARY = f"""
SELECT CAST(year(full_date) AS INTEGER) AS year, CAST(month(full_date) AS INTEGER) AS month, {TXNS},
    {money_sum("amount")} AS revenue, {cast_count("coalesce(sum(is_fraud), 0)")} AS frauds,
    count(*) FILTER (added) AS added_txns
FROM (
    SELECT full_date, amount, is_fraud, false AS added FROM {DATED_FACTS}
    UNION ALL
    SELECT full_date, amt, is_fraud, true
    FROM {STAGED} ANTI JOIN fact_transactions USING (trans_num)
    WHERE trans_num IS NOT NULL AND full_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY trans_num ORDER BY is_fraud DESC, amt DESC, full_date DESC) = 1
)
GROUP BY ALL"""

DASHBOARD_EXTRACT = f"""
SELECT transaction_id, amount, CAST(is_fraud AS INTEGER) AS is_fraud, full_date, CAST(year AS INTEGER) AS year,
    CAST(month AS INTEGER) AS month, CAST(hour AS INTEGER) AS hour, weekday, merchant_name, category,
    gender, job, city, state, {AMOUNT_BAND} AS amount_band,
    CASE WHEN c.customer_id IS NOT NULL THEN {AGE_BAND} END AS age_band
FROM fact_transactions
LEFT JOIN dim_date USING (date_id)
LEFT JOIN dim_merchant USING (merchant_id)
LEFT JOIN dim_customer c USING (customer_id)"""

STANDARD_REPORTS = {
    "overall_kpis": reports.OVERALL_KPIS,
    "category_summary": reports.CATEGORY_SUMMARY,
    "top_merchants": reports.TOP_MERCHANTS,
    "yearly_kpis": reports.YEARLY_KPIS,
    "fraud_by_category": reports.FRAUD_BY_CATEGORY,
    "fraud_by_hour": reports.FRAUD_BY_HOUR,
    "fraud_by_amount_band": reports.FRAUD_BY_AMOUNT_BAND,
    "fraud_by_day_type": reports.FRAUD_BY_DAY_TYPE,
    "monthly_revenue": reports.MONTHLY_REVENUE,
    "weekday_revenue": reports.WEEKDAY_REVENUE,
    "hourly_activity": reports.HOURLY_ACTIVITY,
    "monthly_fraud_trend": reports.MONTHLY_FRAUD_TREND,
    "top_customers": reports.TOP_CUSTOMERS,
    "fraud_by_gender": reports.FRAUD_BY_GENDER,
    "fraud_by_age_band": reports.FRAUD_BY_AGE_BAND,
    "top_jobs_by_fraud_loss": reports.TOP_JOBS_BY_FRAUD_LOSS,
    "category_ranking": reports.CATEGORY_RANKING,
    "monthly_moving_avg": reports.MONTHLY_MOVING_AVG,
    "yearly_running_total": reports.YEARLY_RUNNING_TOTAL,
    "category_anomalies": CATEGORY_ANOMALIES,
}

REPORT_CONTROL_TOTALS = " UNION ALL ".join(
    f"""SELECT '{name}' AS report, count(*) AS n_rows, {cast_count("sum(txns)")} AS txns,
        {cast_money("sum(revenue)")} AS revenue, {cast_count("sum(frauds)")} AS frauds
    FROM (({report}) UNION ALL BY NAME SELECT 0 AS txns, 0 AS revenue, 0 AS frauds WHERE false)"""
    for name, report in STANDARD_REPORTS.items()
)
