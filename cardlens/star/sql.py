"""DuckDB reference SQL for the dimension and fact builds. Non-deterministic surrogate keys are excluded."""

from cardlens.functions.sql import (
    CUSTOMER_KEY,
    HAS_CUSTOMER,
    STAGED,
    cast_count,
    collation_key,
    money_sum,
    exact_divide,
)


def _min_texts_sql(*columns: str) -> str:
    return ", ".join(f"min({column}) AS {column}" for column in columns)


def _first_alphabetical_sql(column: str) -> str:
    return f"first({column} ORDER BY {collation_key(column)} NULLS LAST, {column}) AS {column}"


def _mean_sql(column: str) -> str:
    return f"{exact_divide(f'sum({column})', f'count({column})', 6, 9)} AS {column}"


DIM_CUSTOMER = f"""
SELECT {_min_texts_sql("first_name", "last_name")}, {_first_alphabetical_sql("gender")},
    first(date_of_birth ORDER BY dob NULLS LAST) AS date_of_birth, {_first_alphabetical_sql("job")},
    {_min_texts_sql("street")}, {_first_alphabetical_sql("city")}, {_first_alphabetical_sql("state")},
    min(lat) AS lat, min(lng) AS lng, min(city_pop) AS city_pop
FROM {STAGED}
GROUP BY customer_key"""

DIM_CUSTOMER_VERSIONS = f"""
SELECT {_min_texts_sql("first_name", "last_name", "gender")}, date_of_birth,
    {_min_texts_sql("job", "street", "city", "state")}, lat, lng, city_pop
FROM {STAGED}
GROUP BY customer_key, {collation_key("gender")}, date_of_birth, {collation_key("job")}, {collation_key("city")}, {collation_key("state")},
    lat, lng, city_pop"""

DIM_MERCHANT = f"""
SELECT min(merchant) AS merchant_name, min(category) AS category, {_mean_sql("merch_lat")}, {_mean_sql("merch_lng")}
FROM {STAGED}
GROUP BY merchant_key"""

DIM_MERCHANT_LOCATIONS = f"""
SELECT min(merchant) AS merchant_name, min(category) AS category, merch_lat, merch_lng
FROM {STAGED}
GROUP BY merchant_key, merch_lat, merch_lng"""

DIM_DATE = f"""
SELECT DISTINCT full_date,
    {", ".join(f'CAST({part}(full_date) AS INTEGER) AS "{part}"' for part in ("year", "month", "day", "hour"))},
    dayname(full_date) AS weekday, if(isodow(full_date) > 5, 1, 0) AS is_weekend
FROM {STAGED}"""

STORED_MERCHANT_KEY = f"[{collation_key('merchant_name')}, {collation_key('category')}]"

FACT_KEY_LOOKUP = f"""
SELECT trans_num, amt AS amount, is_fraud, customer_id, merchant_id, date_id
FROM {STAGED}
LEFT JOIN (
    SELECT {CUSTOMER_KEY} AS customer_key, min(customer_id) AS customer_id
    FROM dim_customer WHERE {HAS_CUSTOMER} GROUP BY ALL
) USING (customer_key)
LEFT JOIN (
    SELECT {STORED_MERCHANT_KEY} AS merchant_key, min(merchant_id) AS merchant_id
    FROM dim_merchant WHERE merchant_name IS NOT NULL AND category IS NOT NULL GROUP BY ALL
) USING (merchant_key)
LEFT JOIN (SELECT full_date, min(date_id) AS date_id FROM dim_date GROUP BY ALL) USING (full_date)"""

FANOUT_BY_CATEGORY = f"""
SELECT min(category) AS category, count(*) AS staging_rows, {cast_count("sum(versions * locations)")} AS fact_rows,
    max(versions * locations) AS max_factor, {money_sum("amt")} AS revenue,
    {money_sum("amt * (versions * locations)")} AS inflated_revenue
FROM {STAGED}
JOIN (
    SELECT {CUSTOMER_KEY} AS customer_key, count(*) AS versions FROM ({DIM_CUSTOMER_VERSIONS}) GROUP BY ALL
) USING (customer_key)
JOIN (
    SELECT {STORED_MERCHANT_KEY} AS merchant_key, count(*) AS locations FROM ({DIM_MERCHANT_LOCATIONS}) GROUP BY ALL
) USING (merchant_key)
WHERE gives_fact
GROUP BY {collation_key("category")}"""

NUMBERED_TRANSACTIONS = """
SELECT row_number() OVER (
        ORDER BY trans_num NULLS FIRST, unix_time NULLS FIRST, cc_num NULLS FIRST, amt NULLS FIRST,
            is_fraud NULLS FIRST
    ) AS transaction_id,
    trans_num, unix_time, cc_num, amt, is_fraud
FROM staging_transactions"""

CUSTOMER_HISTORY = f"""
WITH observations AS (
    SELECT customer_key, min(first_name) OVER k AS first_name, min(last_name) OVER k AS last_name,
        min(street) OVER k AS street, job, city_pop, full_date
    FROM {STAGED}
    WHERE has_customer AND full_date IS NOT NULL AND job IS NOT NULL AND city_pop IS NOT NULL
    WINDOW k AS (PARTITION BY customer_key)
    QUALIFY row_number() OVER (PARTITION BY customer_key, full_date ORDER BY city_pop DESC, job DESC) = 1
), starts AS (
    FROM observations
    WINDOW w AS (PARTITION BY customer_key ORDER BY full_date)
    QUALIFY city_pop IS DISTINCT FROM lag(city_pop) OVER w OR {collation_key("job")} <> lag({collation_key("job")}) OVER w
)
SELECT first_name, last_name, street, CAST(row_number() OVER v AS INTEGER) AS version_no, job, city_pop,
    full_date AS valid_from, lead(full_date) OVER v AS valid_to
FROM starts
WINDOW v AS (PARTITION BY customer_key ORDER BY full_date)"""
