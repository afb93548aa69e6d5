"""Shared SQL fragments for the DuckDB reference queries in each package's ``sql`` module.

The reference queries define expected results and favour simplicity over scalability. The library never
runs them; the tests compare the Spark jobs' output against them.
"""


def collation_key(expr: str) -> str:
    """Build a case- and accent-insensitive key that sorts alphabetically, from the string's primary ICU weights."""
    return f"regexp_extract(icu_sort_key(rtrim({expr}, ' '), 'en'), '^((?:..)*?)01', 1)"


def exact_divide(
    numerator: str, denominator: str, scale: int = 2, precision: int = 10
) -> str:
    """Divide using integer arithmetic, rounding half away from zero, because DuckDB divides decimals as doubles."""
    dividend = f"CAST(({numerator}) * 1000000 AS HUGEINT)"
    divisor = f"nullif(CAST(({denominator}) * 1000000 AS HUGEINT), 0)"
    unscaled = f"sign({dividend}) * sign({divisor}) * ((abs({dividend}) * {2 * 10**scale} + abs({divisor})) // (2 * abs({divisor})))"
    return f"CAST(CAST({unscaled} AS DECIMAL(30, 0)) * {10**-scale:.{scale}f} AS DECIMAL({precision}, {scale}))"


def percent(part: str, total: str, precision: int = 10) -> str:
    """Compute ``100 * part / total``, with the same rounding as ``exact_divide``."""
    return exact_divide(
        f"100 * CAST({part} AS DECIMAL(30, 2))",
        f"CAST({total} AS DECIMAL(30, 2))",
        2,
        precision,
    )


def cast_count(expr: str) -> str:
    """Cast a sum of counts to BIGINT, the return type of ``count``."""
    return f"CAST({expr} AS BIGINT)"


def cast_money(expr: str) -> str:
    """Cast an expression to the decimal type used for monetary totals."""
    return f"CAST({expr} AS DECIMAL(20, 2))"


def money_sum(amount: str, where: str = "true") -> str:
    """Sum the amounts of rows matching ``where``, returning 0 if there are none."""
    return cast_money(f"coalesce(sum({amount}) FILTER ({where}), 0)")


def distance_km(lat1: str, lng1: str, lat2: str, lng2: str) -> str:
    """Compute the great-circle distance using the haversine formula."""
    lat_term = f"pow(sin(radians({lat2} - {lat1}) / 2), 2)"
    lng_term = f"cos(radians({lat1})) * cos(radians({lat2})) * pow(sin(radians({lng2} - {lng1}) / 2), 2)"
    return f"2 * 6371 * atan2(sqrt({lat_term} + {lng_term}), sqrt(abs(1 - {lat_term} - {lng_term})))"


_DATE_PATTERN = r"\d{4}-\d\d?-\d\d?"

BIRTH_DATE = f"CASE WHEN dob SIMILAR TO '{_DATE_PATTERN}' AND dob NOT LIKE '0000%' THEN TRY_CAST(dob AS DATE) END"

PURCHASE_TIME = rf"""CASE
    WHEN trans_datetime SIMILAR TO '{_DATE_PATTERN} ([01]?\d|2[0-3]):[0-5]?\d:[0-5]?\d' AND trans_datetime NOT LIKE '0000%'
    THEN try_strptime(trans_datetime, '%Y-%m-%d %H:%M:%S') END"""

CUSTOMER_KEY = f"[{collation_key('first_name')}, {collation_key('last_name')}, {collation_key('street')}]"
HAS_CUSTOMER = (
    "(first_name IS NOT NULL AND last_name IS NOT NULL AND street IS NOT NULL)"
)

# Staging rows with parsed dates and timestamps, collation keys, and a flag for rows that produce a fact.
STAGED = f"""(
    SELECT *, {PURCHASE_TIME} AS full_date, {BIRTH_DATE} AS date_of_birth,
        {CUSTOMER_KEY} AS customer_key, [{collation_key("merchant")}, {collation_key("category")}] AS merchant_key,
        {HAS_CUSTOMER} AS has_customer,
        has_customer AND merchant IS NOT NULL AND category IS NOT NULL AND full_date IS NOT NULL AS gives_fact
    FROM staging_transactions
)"""

DATED_FACTS = """(
    SELECT f.*, full_date FROM fact_transactions f JOIN dim_date USING (date_id) WHERE full_date IS NOT NULL
)"""

STAR_JOIN = """fact_transactions
    JOIN dim_date USING (date_id) JOIN dim_merchant USING (merchant_id) JOIN dim_customer USING (customer_id)"""

AMOUNT_BAND = """CASE WHEN amount < 10 THEN 1 WHEN amount <= 50 THEN 2 WHEN amount <= 100 THEN 3
    WHEN amount <= 500 THEN 4 ELSE 5 END"""

# Age bands as of 2020-06-30.
AGE_BAND = """CASE WHEN date_of_birth > DATE '1995-06-30' THEN 1 WHEN date_of_birth > DATE '1985-06-30' THEN 2
    WHEN date_of_birth > DATE '1975-06-30' THEN 3 WHEN date_of_birth > DATE '1965-06-30' THEN 4
    WHEN date_of_birth > DATE '1955-06-30' THEN 5 ELSE 6 END"""

TXNS = "count(*) AS txns"
REVENUE = f"{cast_money('sum(amount)')} AS revenue"
AVG_AMOUNT = f"{exact_divide('sum(amount)', 'count(amount)')} AS avg_amount"
FRAUDS = f"{cast_count('sum(is_fraud)')} AS frauds"
FRAUD_PCT = f"{percent('sum(is_fraud)', 'count(*)')} AS fraud_pct"
FRAUD_LOSS = f"{money_sum('amount', 'is_fraud = 1')} AS fraud_loss"
FRAUD_COUNT = "count(*) FILTER (is_fraud = 1)"


def canonical_spelling(expr: str) -> str:
    """Return the bytewise smallest spelling among the query's rows that share a collation key."""
    return f"min({expr}) OVER (PARTITION BY {collation_key(expr)})"
