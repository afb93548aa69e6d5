"""Analysis of customer activity before, during and after fraud. Facts without a timestamp are excluded."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, when

from cardlens.detection.outliers import SIGMAS
from cardlens.functions.exact import percentage
from cardlens.functions.moments import MOMENT_COLUMNS, Moments, moment_aggregates
from cardlens.functions.risk import fraud_count, fraud_loss, is_fraud, is_legitimate
from cardlens.functions.row_rules import all_present
from cardlens.functions.times import DAY, HOUR, duration, time_bucket
from cardlens.operators.joins import skew_aware_join
from cardlens.operators.ordered import with_running_sums
from cardlens.operators.sessions import (
    assign_session_numbers,
    aggregate_time_slots,
    with_session_bounds,
)
from cardlens.sources.scratch import materialize
from cardlens.star.model import Star


def spend_anomalies(
    star: Star, sigmas: float = SIGMAS, min_history: int = 10
) -> DataFrame:
    """Find facts more than ``sigmas`` standard deviations above the mean of the customer's strictly earlier amounts."""
    facts = star.dated_facts().filter(all_present("customer_id", "amount"))
    per_second = facts.groupBy("customer_id", "full_date").agg(
        *moment_aggregates(), F.max("amount").alias("highest")
    )
    prior_sums = {
        f"prior_{name}": col(f"running_{name}") - col(name) for name in MOMENT_COLUMNS
    }
    cumulative = with_running_sums(
        per_second, ["customer_id"], ["full_date"], MOMENT_COLUMNS
    ).withColumns(prior_sums)

    # Join back to the facts only the few (customer, timestamp) groups whose maximum amount is an outlier.
    baseline = Moments.from_columns("prior_")
    has_baseline = (baseline.count >= min_history) & baseline.varies()
    flagged = cumulative.filter(
        has_baseline & baseline.is_beyond(col("highest"), sigmas)
    )
    flagged = materialize(flagged.select("customer_id", "full_date", *prior_sums))
    with_date_ids = materialize(
        skew_aware_join(star.dates.select("date_id", "full_date"), flagged, "full_date")
    )
    candidates = skew_aware_join(
        star.facts, with_date_ids, ["customer_id", "date_id"], hot=star.hot_keys
    )
    return candidates.filter(baseline.is_beyond(col("amount"), sigmas)).select(
        "transaction_id",
        "customer_id",
        "amount",
        col("is_fraud").cast("int"),
        baseline.count.alias("prior_txns"),
        baseline.mean().alias("prior_mean"),
        baseline.stddev().alias("prior_stddev"),
        baseline.z_score(col("amount")).alias("z_score"),
    )


def fraud_episodes(star: Star, gap: int = 48 * HOUR) -> DataFrame:
    """Sessionize each customer's frauds with gaps of at most ``gap`` seconds, counting legitimate use per episode."""
    facts = _labelled_activity(star)
    fraud_slots = aggregate_time_slots(
        facts.filter(is_fraud()), "customer_id", "full_date", gap
    )
    session_slots = assign_session_numbers(fraud_slots, "customer_id", gap)
    episodes = with_session_bounds(session_slots, "customer_id").withColumnRenamed(
        "session_no", "episode_no"
    )

    # Every time slot an episode spans contains a fraud, so an equi-join on slot finds all of its facts.
    bucketed = facts.withColumn("slot", time_bucket(col("full_date"), gap))
    candidates = skew_aware_join(
        bucketed, materialize(episodes), ["customer_id", "slot"]
    )
    return (
        candidates.filter(col("full_date").between(col("first_ts"), col("last_ts")))
        .groupBy("customer_id", "episode_no", "first_ts", "last_ts")
        .agg(
            fraud_count(),
            count_distinct(when(is_fraud(), col("merchant_id"))).alias("merchants"),
            fraud_loss(),
            count_if(is_legitimate()).alias("genuine_txns"),
        )
    )


def compromised_merchants(
    star: Star, horizon: int = 30 * DAY, min_victims: int = 2
) -> DataFrame:
    """Find merchants where several customers made a legitimate purchase at most ``horizon`` seconds before a fraud.

    Time is bucketed into slots of ``horizon`` seconds. A purchase is suspect if it precedes the last fraud in its
    slot, or if the first fraud in the next slot is within the horizon. This avoids a range join to individual frauds.
    """
    facts = _labelled_activity(star).filter(all_present("merchant_id"))
    ts = col("full_date")
    fraud_slots = aggregate_time_slots(
        facts.filter(is_fraud()), "customer_id", "full_date", horizon
    )
    current_slot = fraud_slots.select(
        "customer_id", "slot", col("last_ts").alias("last_fraud")
    )
    next_slot = fraud_slots.select(
        "customer_id",
        (col("slot") - 1).alias("slot"),
        col("first_ts").alias("next_fraud"),
    )
    fraud_lookup = materialize(
        current_slot.join(next_slot, ["customer_id", "slot"], "full")
    )

    purchases = facts.filter(is_legitimate()).withColumn(
        "slot", time_bucket(ts, horizon)
    )
    suspect_ts = when(
        (col("last_fraud") > ts) | (col("next_fraud") <= ts + duration(horizon)), ts
    )
    return (
        skew_aware_join(purchases, fraud_lookup, ["customer_id", "slot"], "left")
        .groupBy("merchant_id", "customer_id")
        .agg(*_suspect_period_aggs(suspect_ts, suspect_ts))
        .groupBy("merchant_id")
        .agg(
            count("*").alias("customers"),
            count("first_suspect_ts").alias("later_victims"),
            percentage(count("first_suspect_ts"), count("*")).alias("victim_pct"),
            *_suspect_period_aggs("first_suspect_ts", "last_suspect_ts"),
        )
        .filter(col("later_victims") >= min_victims)
    )


def _labelled_activity(star: Star) -> DataFrame:
    """Return labelled, dated facts with a customer ID, materialized because each label is scanned separately."""
    facts = star.dated_facts().filter(
        all_present("customer_id") & (is_fraud() | is_legitimate())
    )
    return materialize(
        facts.select("customer_id", "merchant_id", "full_date", "amount", "is_fraud")
    )


def _suspect_period_aggs(first_ts: Column | str, last_ts: Column | str) -> list[Column]:
    return [
        F.min(first_ts).alias("first_suspect_ts"),
        F.max(last_ts).alias("last_suspect_ts"),
    ]
