"""DuckDB reference queries for the data quality checks."""

from pyspark.sql.types import StringType

from cardlens.functions.sql import (
    AMOUNT_BAND,
    STAGED,
    STAR_JOIN,
    cast_count,
    collation_key,
    money_sum,
    percent,
)
from cardlens.schema import STAGING_SCHEMA, STAR_SCHEMAS
from cardlens.sources.sql import IS_VALID_HEADER, LOADED_LINES

FILE_AUDIT = f"""
WITH files AS (
    SELECT file_id, max(delivered_at) AS delivered_at, bool_or({IS_VALID_HEADER}) FILTER (line_no = 1) AS accepted,
        count(*) FILTER (line_no > 1) AS data_lines, list((line_no, line_text) ORDER BY line_no) AS content
    FROM export_lines GROUP BY file_id
)
SELECT file_id, delivered_at,
    CASE WHEN accepted IS NULL THEN 'no_header' WHEN NOT accepted THEN 'wrong_width'
        WHEN data_lines = 0 THEN 'empty' ELSE 'ok' END AS status,
    data_lines, coalesce(loaded, 0) AS loadable_lines,
    nullif(min(file_id) OVER (PARTITION BY content), file_id) AS copy_of
FROM files LEFT JOIN (SELECT file_id, count(*) AS loaded FROM ({LOADED_LINES}) GROUP BY ALL) USING (file_id)"""

STAGING_PROFILE = " UNION ALL ".join(
    f"""SELECT '{field.name}' AS column_name, {cast_count("coalesce(sum(n), 0)")} AS n_rows,
        {cast_count("coalesce(sum(n) FILTER (value IS NULL), 0)")} AS null_rows, count(value) AS distinct_values,
        coalesce(max(n) FILTER (value IS NOT NULL), 0) AS top_value_rows,
        CAST({"max(length(value))" if isinstance(field.dataType, StringType) else "NULL"} AS INTEGER) AS max_length
    FROM (SELECT {field.name} AS value, count(*) AS n FROM staging_transactions GROUP BY ALL)"""
    for field in STAGING_SCHEMA
)

STAGING_VALIDATION = f"""
WITH judged AS (
    SELECT amt, NOT has_customer AS no_customer_key, merchant IS NULL OR category IS NULL AS no_merchant_key,
        full_date IS NULL AS bad_time, dob IS NOT NULL AND date_of_birth IS NULL AS bad_dob,
        greatest(
            0, length(rtrim(gender, ' ')) - 1, length(rtrim(state, ' ')) - 2,
            length(rtrim(first_name, ' ')) - 50, length(rtrim(last_name, ' ')) - 50,
            length(rtrim(trans_num, ' ')) - 50, length(rtrim(category, ' ')) - 80,
            length(rtrim(job, ' ')) - 100, length(rtrim(city, ' ')) - 100,
            length(rtrim(street, ' ')) - 150, length(rtrim(merchant, ' ')) - 150
        ) > 0 AS too_long,
        NOT (no_customer_key OR no_merchant_key OR bad_time OR bad_dob OR too_long) AS clean
    FROM {STAGED}
)
""" + " UNION ALL ".join(
    f"SELECT '{rule}' AS rule, count(*) AS n_rows, {money_sum('amt')} AS amount FROM judged WHERE {rule}"
    for rule in (
        "no_customer_key",
        "no_merchant_key",
        "bad_time",
        "bad_dob",
        "too_long",
        "clean",
    )
)

DEDUPLICATED_STAGING = """
SELECT trans_num, trans_datetime, cc_num, amt, is_fraud, copies
FROM (
    SELECT *, count(*) OVER (PARTITION BY trans_num) AS copies
    FROM staging_transactions WHERE trans_num IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY trans_num ORDER BY is_fraud DESC, amt DESC, trans_datetime DESC, cc_num DESC
    ) = 1
    UNION ALL
    SELECT *, count(*) FROM staging_transactions WHERE trans_num IS NULL GROUP BY ALL
)"""

ROW_COUNTS = " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, count(*) AS n_rows FROM {table}"
    for table in STAR_SCHEMAS
)


def _violations_sql(rule: str, ids_query: str) -> str:
    return f"""SELECT '{rule}' AS rule, count(*) AS checked_rows, count(*) FILTER (offends) AS violations,
        min(id) FILTER (offends) AS example_id FROM ({ids_query})"""


CONSTRAINT_VIOLATIONS = " UNION ALL ".join(
    [
        _violations_sql(
            f"pk_{table}",
            f"""SELECT {schema.names[0]} AS id, id IS NULL OR count(*) OVER (PARTITION BY id) > 1 AS offends
            FROM {table}""",
        )
        for table, schema in STAR_SCHEMAS.items()
    ]
    + [
        _violations_sql(
            f"fk_{name}",
            f"""SELECT f.{name}_id AS id, NOT EXISTS (FROM dim_{name} d WHERE d.{name}_id = f.{name}_id) AS offends
            FROM fact_transactions f WHERE f.{name}_id IS NOT NULL""",
        )
        for name in ("customer", "merchant", "date")
    ]
)


def _totals_by_trans_num_sql(table: str, amount_col: str) -> str:
    return f"""SELECT trans_num, count(*) AS n, sum({amount_col}) AS total, list_sort(list(DISTINCT {amount_col})) AS amounts,
        list_sort(list(DISTINCT CAST(is_fraud AS INTEGER))) AS labels FROM {table} GROUP BY trans_num"""


RECONCILIATION = f"""
SELECT CASE WHEN coalesce(s.trans_num, f.trans_num) IS NULL THEN 'no_number'
        WHEN f.n IS NULL THEN 'staging_only' WHEN s.n IS NULL THEN 'fact_only'
        WHEN s.amounts IS DISTINCT FROM f.amounts THEN 'amount_differs'
        WHEN s.labels IS DISTINCT FROM f.labels THEN 'label_differs'
        WHEN s.n <> f.n THEN 'count_differs' ELSE 'equal' END AS status,
    count(coalesce(s.trans_num, f.trans_num)) AS trans_nums,
    {cast_count("coalesce(sum(s.n), 0)")} AS staging_rows, {cast_count("coalesce(sum(f.n), 0)")} AS fact_rows,
    {money_sum("s.total")} AS staging_amount, {money_sum("f.total")} AS fact_amount
FROM ({_totals_by_trans_num_sql("staging_transactions", "amt")}) s
FULL JOIN ({_totals_by_trans_num_sql("fact_transactions", "amount")}) f ON s.trans_num IS NOT DISTINCT FROM f.trans_num
GROUP BY ALL"""

_FEATURE_VALUES = f"""unnest(['category', 'hour', 'amount_band', 'gender', 'state', 'is_fraud']) AS trait,
    unnest([category, hour(full_date)::TEXT, ({AMOUNT_BAND})::TEXT, gender, state, is_fraud::TEXT]) AS value"""

DRIFT = f"""
WITH counts AS (
    SELECT trait, min(value) AS top_value, count(*) FILTER (NOT is_staged) AS old, count(*) FILTER (is_staged) AS new
    FROM (
        SELECT {_FEATURE_VALUES}, false AS is_staged FROM {STAR_JOIN.replace("JOIN", "LEFT JOIN")}
        UNION ALL
        SELECT {_FEATURE_VALUES}, true FROM (SELECT *, amt AS amount FROM {STAGED})
    )
    GROUP BY trait, {collation_key("value")}
), parts AS (
    SELECT *, sum(old) OVER t AS all_old, sum(new) OVER t AS all_new, (old + 0.5) / sum(old + 0.5) OVER t AS p,
        (new + 0.5) / sum(new + 0.5) OVER t AS q, (q - p) * ln(q / p) AS part
    FROM counts WINDOW t AS (PARTITION BY trait)
)
SELECT trait, sum(part) OVER (PARTITION BY trait) AS psi,
    CASE WHEN psi < 0.1 THEN 'stable' WHEN psi < 0.25 THEN 'shifted' ELSE 'changed' END AS verdict, top_value,
    {percent("old", "all_old")} AS stored_pct, {percent("new", "all_new")} AS staged_pct
FROM parts WHERE all_old > 0 AND all_new > 0
QUALIFY row_number() OVER (PARTITION BY trait ORDER BY round(part, 12) DESC, top_value NULLS FIRST) = 1"""
