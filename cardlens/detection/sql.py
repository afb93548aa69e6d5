"""Brute-force DuckDB reference queries for the detection jobs."""

from cardlens.functions.sql import (
    AMOUNT_BAND,
    AVG_AMOUNT,
    DATED_FACTS,
    FRAUD_LOSS,
    FRAUD_PCT,
    FRAUD_COUNT,
    FRAUDS,
    STAGED,
    STAR_JOIN,
    distance_km,
    collation_key,
    cast_money,
    money_sum,
    percent,
    canonical_spelling,
)

CATEGORISED_FACTS = f"""(
    SELECT transaction_id, {canonical_spelling("category")} AS category, amount, CAST(is_fraud AS INTEGER) AS is_fraud
    FROM fact_transactions JOIN dim_merchant USING (merchant_id)
    WHERE amount IS NOT NULL AND category IS NOT NULL
)"""

CATEGORY_AMOUNT_STATS = f"""
SELECT category, count(*) AS txns, avg(amount) AS category_mean, stddev_pop(amount) AS category_stddev,
    {cast_money("floor((category_mean + 3 * category_stddev) * 100 + 1e-7) / 100")} AS upper_limit
FROM {CATEGORISED_FACTS} GROUP BY category"""

ANOMALOUS_TRANSACTIONS = f"""
SELECT f.*, category_mean, category_stddev, (amount - category_mean) / category_stddev AS z_score
FROM {CATEGORISED_FACTS} f JOIN ({CATEGORY_AMOUNT_STATS}) USING (category)
WHERE category_stddev > 0 AND z_score > 3 + 1e-10"""

CATEGORY_ANOMALIES = f"""
SELECT category, count(*) AS anomalies, {FRAUDS}, {FRAUD_PCT}, {AVG_AMOUNT},
    CAST(max(z_score) AS DECIMAL(10, 2)) AS max_z_score
FROM ({ANOMALOUS_TRANSACTIONS}) GROUP BY category"""

ROBUST_OUTLIERS = f"""
WITH fences AS (
    SELECT category, amounts[(n + 3) // 4] AS q1, amounts[(n + 1) // 2] AS median, amounts[(3 * n + 3) // 4] AS q3,
        {cast_money("q3 + 3 * (q3 - q1)")} AS upper_fence
    FROM (SELECT category, count(*) AS n, list(amount ORDER BY amount) AS amounts FROM {CATEGORISED_FACTS} GROUP BY 1)
)
SELECT category, count(*) AS txns, q1, median, q3, upper_fence, count(*) FILTER (amount > upper_fence) AS outliers,
    count(*) FILTER (amount > upper_fence AND is_fraud = 1) AS outlier_frauds
FROM {CATEGORISED_FACTS} JOIN fences USING (category)
GROUP BY ALL"""

_CLIPPING_PASSES = "".join(f""", pass_{iteration} AS (
    SELECT * REPLACE (coalesce(removed_in, CASE WHEN amount > 1e-9 + avg(amount) FILTER (removed_in IS NULL) OVER c
        + 3 * stddev_pop(amount) FILTER (removed_in IS NULL) OVER c THEN {iteration} END) AS removed_in)
    FROM pass_{iteration - 1} WINDOW c AS (PARTITION BY category)
)""" for iteration in range(1, 11))

SIGMA_CLIPPING = f"""
WITH pass_0 AS (SELECT *, CAST(NULL AS INTEGER) AS removed_in FROM {CATEGORISED_FACTS}){_CLIPPING_PASSES}
SELECT category, coalesce(max(removed_in), 0) AS rounds, count(*) - count(removed_in) AS kept,
    count(removed_in) AS removed, count(removed_in) FILTER (is_fraud = 1) AS removed_frauds,
    avg(amount) FILTER (removed_in IS NULL) AS clipped_mean,
    stddev_pop(amount) FILTER (removed_in IS NULL) AS clipped_stddev
FROM pass_10 GROUP BY category"""

CARD_VELOCITY = f"""
WITH uses AS MATERIALIZED (
    SELECT row_number() OVER () AS id, trans_num, cc_num, full_date, amt, merchant_key[1] AS shop
    FROM {STAGED} WHERE cc_num IS NOT NULL AND full_date IS NOT NULL
)
SELECT trans_num, cc_num, full_date, count(*) FILTER (ago < 3600) AS txns_1h, count(*) FILTER (ago < 86400) AS txns_24h,
    {money_sum("amt", "ago < 86400")} AS amount_24h, count(DISTINCT shop) FILTER (ago < 86400) AS merchants_24h,
    min(ago) FILTER (ago > 0) AS seconds_since_previous
FROM (
    SELECT u.id, u.trans_num, u.cc_num, u.full_date, e.amt, e.shop, date_diff('second', e.full_date, u.full_date) AS ago
    FROM uses u JOIN uses e ON e.cc_num = u.cc_num AND e.full_date <= u.full_date
)
GROUP BY id, trans_num, cc_num, full_date"""

_LAG_COLUMNS = """lag(trans_num) OVER w AS previous_trans_num,
    date_diff('second', lag(full_date) OVER w, full_date) AS gap_seconds"""

DOUBLE_CHARGES = f"""
SELECT cc_num, amt, trans_num, full_date, {_LAG_COLUMNS}
FROM (
    SELECT cc_num, merchant_key[1] AS shop, amt, trans_num, min(full_date) AS full_date
    FROM {STAGED}
    WHERE cc_num IS NOT NULL AND merchant IS NOT NULL AND trans_num IS NOT NULL AND amt > 0 AND full_date IS NOT NULL
    GROUP BY ALL
)
WINDOW w AS (PARTITION BY cc_num, shop, amt ORDER BY full_date, trans_num)
QUALIFY gap_seconds <= 300"""

IMPOSSIBLE_TRAVEL = f"""
SELECT cc_num, trans_num, full_date, {_LAG_COLUMNS},
    {distance_km("lag(merch_lat) OVER w", "lag(merch_lng) OVER w", "merch_lat", "merch_lng")} AS distance_km
FROM (
    SELECT DISTINCT cc_num, full_date, trans_num, merch_lat, merch_lng
    FROM {STAGED}
    WHERE cc_num IS NOT NULL AND trans_num IS NOT NULL AND full_date IS NOT NULL
        AND abs(merch_lat) <= 90 AND abs(merch_lng) <= 180 AND (merch_lat <> 0 OR merch_lng <> 0)
        AND merchant_key[2] NOT IN ({collation_key("'online_shopping'")}, {collation_key("'digital_services'")}, {collation_key("'travel'")})
)
WINDOW w AS (PARTITION BY cc_num ORDER BY full_date, trans_num, merch_lat, merch_lng)
QUALIFY distance_km > 100 AND distance_km > 900 * gap_seconds / 3600"""

EXCESS_REFUNDS = f"""
SELECT cc_num, merchant, count(*) FILTER (amt < 0) AS refunds, {money_sum("-amt", "amt < 0")} AS refunded,
    {money_sum("amt", "amt > 0")} AS paid, {cast_money("refunded - paid")} AS excess,
    if(paid > 0, 'refunds_exceed_purchases', 'no_purchase_seen') AS finding
FROM (
    FROM (SELECT * REPLACE ({canonical_spelling("merchant")} AS merchant) FROM (SELECT DISTINCT * FROM staging_transactions))
    WHERE cc_num IS NOT NULL AND merchant IS NOT NULL
    QUALIFY trans_num IS NULL OR row_number() OVER (PARTITION BY cc_num, merchant, trans_num ORDER BY amt DESC) = 1
)
GROUP BY cc_num, merchant
HAVING refunded > paid"""

HIGH_FRAUD_MERCHANTS = f"""
SELECT merchant_id, merchant_name, category, txns, frauds, fraud_loss, {percent("frauds", "txns")} AS fraud_pct,
    {percent("all_frauds", "all_txns")} AS category_fraud_pct,
    (p + 4.5 / txns - 3 * sqrt(p * (1 - p) / txns + 2.25 / txns / txns)) / (1 + 9 / txns) / (all_frauds / all_txns)
        AS proven_lift
FROM (
    SELECT merchant_id, merchant_name, category, count(*) AS txns, {FRAUD_COUNT} AS frauds, {FRAUD_LOSS},
        frauds / txns AS p, sum(frauds) OVER c AS all_frauds, sum(txns) OVER c AS all_txns
    FROM fact_transactions JOIN dim_merchant USING (merchant_id)
    WHERE is_fraud IN (0, 1) AND category IS NOT NULL
    GROUP BY merchant_id, merchant_name, category
    WINDOW c AS (PARTITION BY {collation_key("category")})
)
WHERE frauds >= 3 AND proven_lift > 1"""

SPEND_ANOMALIES = f"""
SELECT f.transaction_id, customer_id, f.amount, CAST(f.is_fraud AS INTEGER) AS is_fraud, count(h.amount) AS prior_txns,
    avg(h.amount) AS prior_mean, stddev_pop(h.amount) AS prior_stddev,
    (f.amount - prior_mean) / prior_stddev AS z_score
FROM {DATED_FACTS} f JOIN {DATED_FACTS} h USING (customer_id)
WHERE h.full_date < f.full_date
GROUP BY f.transaction_id, customer_id, f.amount, f.is_fraud
HAVING prior_txns >= 10 AND min(h.amount) < max(h.amount) AND z_score > 3 + 1e-10"""

FRAUD_EPISODES = f"""
WITH paused AS (
    SELECT *, full_date > lag(full_date) OVER (PARTITION BY customer_id ORDER BY full_date) + INTERVAL 48 HOUR AS pause
    FROM {DATED_FACTS} WHERE is_fraud = 1 AND customer_id IS NOT NULL
), numbered AS (
    SELECT *,
        CAST(1 + count(*) FILTER (pause) OVER (PARTITION BY customer_id ORDER BY full_date) AS INTEGER) AS episode_no
    FROM paused
)
SELECT *, (
        SELECT count(*) FROM {DATED_FACTS} g
        WHERE g.customer_id = e.customer_id AND g.is_fraud = 0 AND g.full_date BETWEEN first_ts AND last_ts
    ) AS genuine_txns
FROM (
    SELECT customer_id, episode_no, min(full_date) AS first_ts, max(full_date) AS last_ts, count(*) AS frauds,
        count(DISTINCT merchant_id) AS merchants, {FRAUD_LOSS}
    FROM numbered GROUP BY ALL
) e"""

COMPROMISED_MERCHANTS = f"""
WITH facts AS (FROM {DATED_FACTS} WHERE customer_id IS NOT NULL AND merchant_id IS NOT NULL)
SELECT merchant_id, count(DISTINCT customer_id) AS customers,
    count(DISTINCT customer_id) FILTER (suspect) AS later_victims,
    {percent("later_victims", "customers")} AS victim_pct,
    min(full_date) FILTER (suspect) AS first_suspect_ts, max(full_date) FILTER (suspect) AS last_suspect_ts
FROM (
    SELECT *, EXISTS (
        FROM facts f WHERE f.customer_id = v.customer_id AND f.is_fraud = 1
            AND f.full_date > v.full_date AND f.full_date <= v.full_date + INTERVAL 720 HOUR
    ) AS suspect
    FROM facts v WHERE is_fraud = 0
)
GROUP BY merchant_id
HAVING later_victims >= 2"""

_CONNECTED_COMPONENTS_CTE = """reached(member, label) AS (
    SELECT member, member FROM links
    UNION
    SELECT b.member, label
    FROM reached JOIN links a USING (member) JOIN links b ON a.link = b.link WHERE label < b.member
), labels AS (SELECT member, min(label) AS label FROM reached GROUP BY member)"""

CARDHOLDER_IDENTITIES = f"""
WITH RECURSIVE links AS (
    SELECT DISTINCT cc_num AS member, CASE WHEN has_customer THEN customer_key END AS link
    FROM {STAGED} WHERE cc_num IS NOT NULL
), {_CONNECTED_COMPONENTS_CTE}
SELECT DISTINCT member AS cc_num, label AS identity_id, count(DISTINCT member) OVER w AS cards,
    count(DISTINCT link) OVER w AS customer_keys
FROM links JOIN labels USING (member)
WINDOW w AS (PARTITION BY label)"""

FRAUD_RINGS = f"""
WITH RECURSIVE links AS (
    SELECT customer_id AS member, concat(merchant_id, ' ', CAST(full_date AS DATE)) AS link, amount
    FROM {DATED_FACTS} WHERE is_fraud = 1 AND customer_id IS NOT NULL AND merchant_id IS NOT NULL
), {_CONNECTED_COMPONENTS_CTE}
SELECT DISTINCT member AS customer_id, label AS ring_id, count(DISTINCT member) OVER w AS ring_customers,
    count(*) OVER w AS ring_frauds, {cast_money("coalesce(sum(amount) OVER w, 0)")} AS ring_loss
FROM links JOIN labels USING (member)
WINDOW w AS (PARTITION BY label)
QUALIFY ring_customers >= 2"""

_PAGERANK_ITERATIONS = "".join(f""", step_{iteration} AS (
    SELECT n.node, n.degree, 0.15 * n.base + 0.85 * sum(s.score / s.degree) AS score
    FROM nodes n JOIN edges e USING (node) JOIN step_{iteration - 1} s ON s.node = e.neighbour
    GROUP BY n.node, n.degree, n.base
)""" for iteration in range(1, 11))

MERCHANT_RISK = f"""
WITH pairs AS (
    SELECT 'c' || customer_id AS customer, 'm' || merchant_id AS merchant, {FRAUD_COUNT} > 0 AS victim
    FROM fact_transactions WHERE customer_id IS NOT NULL AND merchant_id IS NOT NULL GROUP BY ALL
), edges(node, neighbour, victim) AS (
    FROM pairs UNION ALL SELECT merchant, customer, false FROM pairs
), nodes AS (
    SELECT node, degree, if(victim, 1 / count(*) FILTER (victim) OVER (), 0) AS base
    FROM (SELECT node, count(*) AS degree, bool_or(victim) AS victim FROM edges GROUP BY node)
), step_0 AS (SELECT node, degree, base AS score FROM nodes){_PAGERANK_ITERATIONS}
SELECT CAST(node[2:] AS BIGINT) AS merchant_id, degree AS customers, score AS risk_score
FROM step_10 WHERE node LIKE 'm%'"""

RULE_BACKTEST = f"""
WITH judged AS (
    SELECT amount, is_fraud, hour IN (22, 23) AS night, amount > 500 AS large,
        {collation_key("category")} = {collation_key("'online_shopping'")} AS online, date_of_birth <= DATE '1955-06-30' AS senior,
        len([1 FOR fires IN [night, large, online, senior] IF fires]) AS hits,
        hits >= 1 AS "any", hits >= 2 AS two_or_more
    FROM {STAR_JOIN.replace("JOIN", "LEFT JOIN")}
    WHERE is_fraud IN (0, 1)
)
""" + " UNION ALL ".join(
    f"""SELECT '{rule}' AS rule, count(*) FILTER ("{rule}") AS flagged,
        count(*) FILTER ("{rule}" AND is_fraud = 1) AS caught, {percent("caught", "flagged")} AS precision_pct,
        {percent("caught", FRAUD_COUNT)} AS recall_pct,
        {money_sum("amount", f'"{rule}" AND is_fraud = 1')} AS caught_loss
    FROM judged"""
    for rule in ("night", "large", "online", "senior", "any", "two_or_more")
)

RISKY_COMBINATIONS = f"""
SELECT category, hour, amount_band, gender, count(*) AS txns, {FRAUD_COUNT} AS frauds,
    (frauds / txns) / (min(all_frauds) / min(all_txns)) AS lift
FROM (
    SELECT {canonical_spelling("category")} AS category, CAST(hour AS INTEGER) AS hour, {AMOUNT_BAND} AS amount_band,
        {canonical_spelling("gender")} AS gender, is_fraud, count(*) OVER () AS all_txns, {FRAUD_COUNT} OVER () AS all_frauds
    FROM {STAR_JOIN}
)
GROUP BY CUBE (category, hour, amount_band, gender)
HAVING bit_count(grouping(category, hour, amount_band, gender)) BETWEEN 1 AND 3
    AND (grouping(category) = 1 OR category IS NOT NULL) AND (grouping(hour) = 1 OR hour IS NOT NULL)
    AND (grouping(gender) = 1 OR gender IS NOT NULL)
    AND frauds >= 5 AND 100 * frauds >= min(all_frauds) AND frauds * min(all_txns) >= 2 * txns * min(all_frauds)"""
