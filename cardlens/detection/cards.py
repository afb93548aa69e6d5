"""Detect suspicious card activity. Reads staging rows, because only staging has the card number."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    floor,
    inline,
    lag,
    lead,
    lit,
    sequence,
    struct,
    when,
    zeroifnull,
)

from cardlens.functions.exact import money_sum
from cardlens.functions.geo import great_circle_km, is_valid_coordinate, position
from cardlens.functions.row_rules import all_present
from cardlens.functions.text import is_any_of
from cardlens.functions.times import DAY, HOUR, MINUTE, epoch_second, purchase_time
from cardlens.operators.joins import skew_aware_join
from cardlens.operators.ordered import with_lag
from cardlens.operators.sessions import assign_session_numbers, aggregate_time_slots
from cardlens.operators.spelling import canonicalize_key
from cardlens.schema import MONEY, STAGING_SCHEMA
from cardlens.sources.scratch import materialize

# Card-not-present categories, where the merchant's location says nothing about the card's.
REMOTE_CATEGORIES = ("online_shopping", "digital_services", "travel")

BURST_GAP = 30 * MINUTE
BURST_MIN_TXNS = 3

_WEEK_SECONDS = 7 * DAY


def card_velocity(staging: DataFrame) -> DataFrame:
    """Compute trailing 1-hour and 24-hour card activity for each row with a card number and a valid timestamp.

    A window includes the row's own second and excludes the second exactly one hour or day earlier. Each card's
    history is partitioned by week, with a one-day lookback overlap, so a hot card is spread across many tasks.
    Trailing sums are differences of running sums, so their cost does not grow with the window size.
    """
    timestamped = staging.select(
        "trans_num", "cc_num", "merchant", "amt", purchase_time()
    )
    transactions = materialize(
        canonicalize_key(
            timestamped.filter(all_present("cc_num", "full_date")),
            ["merchant"],
            among=staging,
        ).withColumn("second", epoch_second(col("full_date")))
    )
    second = col("second")
    week_window = Window.partitionBy("cc_num", "week").orderBy("second")

    def running_sum(name: str, seconds_ago: int) -> Column:
        return zeroifnull(
            F.sum(name).over(
                week_window.rangeBetween(Window.unboundedPreceding, -seconds_ago)
            )
        )

    previous_second = coalesce(lag("second").over(week_window), "last_use_before")
    velocity = (
        _aggregate_by_second(_aggregate_visits_by_week(transactions))
        .join(_last_txn_before_week(transactions), ["cc_num", "week"])
        .select(
            "cc_num",
            "week",
            "second",
            (running_sum("txns", 0) - running_sum("txns", HOUR)).alias("txns_1h"),
            (running_sum("txns", 0) - running_sum("txns", DAY)).alias("txns_24h"),
            (running_sum("amount", 0) - running_sum("amount", DAY))
            .cast(MONEY)
            .alias("amount_24h"),
            (running_sum("arrivals", 0) - running_sum("departures", DAY)).alias(
                "merchants_24h"
            ),
            (second - previous_second).alias("seconds_since_previous"),
        )
        .filter(col("week") == _week_index(second))
    )
    joined = skew_aware_join(
        transactions.drop("merchant", "amt"), velocity, ["cc_num", "second"]
    )
    return joined.select(
        "trans_num",
        "cc_num",
        "full_date",
        *velocity.drop("cc_num", "week", "second").columns
    )


def double_charges(staging: DataFrame, within_seconds: int = 5 * MINUTE) -> DataFrame:
    """Find charges that repeat the same card, merchant and positive amount within ``within_seconds``.

    Rows are deduplicated by transaction number, keeping the earliest timestamp, so resent rows are not flagged.
    """
    purchases = staging.filter(all_present("cc_num") & (col("amt") > 0))
    # Few amounts recur on a card, so prefilter with a count over two numeric columns and sort only the matching rows.
    recurring = materialize(
        purchases.groupBy("cc_num", "amt")
        .count()
        .filter(col("count") > 1)
        .drop("count")
    )
    candidates = skew_aware_join(
        purchases.filter(all_present("merchant", "trans_num")),
        recurring,
        ["cc_num", "amt"],
        "left_semi",
    )

    charge_key = ["cc_num", "amt", "merchant"]
    charges = (
        canonicalize_key(candidates, ["merchant"], among=staging)
        .groupBy(*charge_key, "trans_num")
        .agg(F.min(purchase_time()).alias("full_date"))
        .filter(all_present("full_date"))
    )
    order_cols = ["full_date", "trans_num"]
    return (
        with_lag(charges, charge_key, order_cols, order_cols)
        .select(
            "cc_num",
            "amt",
            "trans_num",
            "full_date",
            "previous_trans_num",
            _gap_seconds(),
        )
        .filter(col("gap_seconds") <= within_seconds)
    )


def impossible_travel(
    staging: DataFrame, min_km: float = 100, max_kmh: float = 900
) -> DataFrame:
    """Find card-present transactions over ``min_km`` from the previous one, at an implied speed above ``max_kmh``."""
    coord_cols = ["merch_lat", "merch_lng"]
    has_location = is_valid_coordinate(*coord_cols) & ~(
        (col("merch_lat") == 0) & (col("merch_lng") == 0)
    )
    order_cols = ["full_date", "trans_num", *coord_cols]
    card_present_txns = (
        staging.filter(
            all_present("cc_num", "trans_num")
            & has_location
            & ~is_any_of("category", *REMOTE_CATEGORIES)
        )
        .select("cc_num", purchase_time(), "trans_num", *coord_cols)
        .filter(all_present("full_date"))
    )
    # No need to deduplicate first: a duplicate sorts right after its original, at distance 0.
    lagged = with_lag(card_present_txns, ["cc_num"], order_cols, order_cols)
    endpoints = struct(
        position("previous_merch_lat", "previous_merch_lng").alias("start"),
        position(*coord_cols).alias("end"),
    )
    distance = great_circle_km("start", "end").alias("distance_km")
    # F.inline blocks predicate pushdown, which would copy the position expressions into the filter below and
    # evaluate them dozens of times per row.
    with_distance = lagged.select("*", inline(array(endpoints))).select(
        "cc_num",
        "trans_num",
        "full_date",
        "previous_trans_num",
        _gap_seconds(),
        distance,
    )
    distance_km = col("distance_km")
    return with_distance.filter(
        (distance_km > min_km) & (distance_km * HOUR > col("gap_seconds") * max_kmh)
    )


def card_bursts(staging: DataFrame) -> DataFrame:
    """Find each card's sessions of three or more transactions at most 30 minutes apart. Resent rows count once."""
    timestamped = staging.select("cc_num", "trans_num", purchase_time())
    transactions = timestamped.filter(all_present(*timestamped.columns)).distinct()
    slots = aggregate_time_slots(
        transactions, "cc_num", "full_date", BURST_GAP, count("*").alias("txns")
    )
    sessions = assign_session_numbers(slots, "cc_num", BURST_GAP).groupBy(
        "cc_num", "session_no"
    )
    session_totals = sessions.agg(
        F.min("first_ts").alias("first_ts"), F.sum("txns").alias("txns")
    )
    return session_totals.filter(col("txns") >= BURST_MIN_TXNS).drop("session_no")


def excess_refunds(staging: DataFrame) -> DataFrame:
    """Find card-merchant pairs whose refunds exceed their purchases, a sign of refund fraud.

    Rows are deduplicated by transaction number, keeping the maximum amount, so a resent refund is not counted
    twice. Rows with a null transaction number are deduplicated on all columns. Purchases that predate ``staging``
    are unknown, so ``finding`` distinguishes 'no_purchase_seen' from the stronger 'refunds_exceed_purchases'.
    """
    amount = col("amt")
    refunded_cards = materialize(staging.filter(amount < 0).select("cc_num").distinct())
    fallback_key = when(col("trans_num").isNull(), struct(STAGING_SCHEMA.names)).alias(
        "unnumbered"
    )
    valid = staging.filter(all_present("merchant", "amt")).select(
        "cc_num", "merchant", "amt", "trans_num", fallback_key
    )
    candidates = materialize(
        skew_aware_join(valid, refunded_cards, "cc_num", "left_semi")
    )
    return (
        canonicalize_key(candidates, ["merchant"], among=staging)
        .groupBy("cc_num", "merchant", "trans_num", "unnumbered")
        .agg(F.max(amount).alias("amt"))
        .groupBy("cc_num", "merchant")
        .agg(
            count_if(amount < 0).alias("refunds"),
            money_sum(when(amount < 0, -amount)).alias("refunded"),
            money_sum(when(amount > 0, amount)).alias("paid"),
            money_sum(-amount).alias("excess"),
        )
        .filter(col("excess") > 0)
        .withColumn(
            "finding",
            when(col("paid") > 0, "refunds_exceed_purchases").otherwise(
                "no_purchase_seen"
            ),
        )
    )


def _gap_seconds() -> Column:
    return (
        epoch_second(col("full_date")) - epoch_second(col("previous_full_date"))
    ).alias("gap_seconds")


def _week_index(second: Column) -> Column:
    return floor(second / _WEEK_SECONDS)


def _aggregate_visits_by_week(transactions: DataFrame) -> DataFrame:
    """Aggregate by card, second and merchant, replicating each row into every ``week`` whose 24-hour windows need it.

    The result is repartitioned by card and week, so downstream windows and aggregations need no further shuffle.
    """
    second = col("second")
    visits = transactions.groupBy("cc_num", "second", "merchant").agg(
        count("*").alias("txns"), F.sum("amt").alias("amount")
    )
    weeks = explode(sequence(_week_index(second), _week_index(second + DAY)))
    return visits.withColumn("week", weeks).repartition("cc_num", "week")


def _aggregate_by_second(visits: DataFrame) -> DataFrame:
    """Aggregate by card, week and second.

    Visits are sessionized per merchant with a 24-hour gap: ``arrivals`` counts session starts and ``departures``
    counts session ends. The distinct merchant count over a trailing day is then the cumulative arrivals minus the
    departures that are at least a day old.
    """
    second = col("second")
    merchant_window = Window.partitionBy("cc_num", "week", "merchant").orderBy("second")

    def is_session_boundary(gap: Column) -> Column:
        return all_present("merchant") & coalesce(gap >= DAY, lit(True))

    return (
        visits.withColumns(
            {
                "arrives": is_session_boundary(
                    second - lag(second).over(merchant_window)
                ),
                "departs": is_session_boundary(
                    lead(second).over(merchant_window) - second
                ),
            }
        )
        .groupBy("cc_num", "week", "second")
        .agg(
            F.sum("txns").alias("txns"),
            F.sum("amount").alias("amount"),
            count_if("arrives").alias("arrivals"),
            count_if("departs").alias("departures"),
        )
    )


def _last_txn_before_week(transactions: DataFrame) -> DataFrame:
    weeks = transactions.groupBy(
        "cc_num", _week_index(col("second")).alias("week")
    ).agg(F.max("second").alias("last_use"))
    previous_last_use = lag("last_use").over(
        Window.partitionBy("cc_num").orderBy("week")
    )
    return weeks.select("cc_num", "week", previous_last_use.alias("last_use_before"))
