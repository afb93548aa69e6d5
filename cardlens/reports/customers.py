"""Cardholder demographic, geographic and retention reports."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    grouping,
    lit,
    months_between,
    row_number,
    trunc,
    try_divide,
    when,
    zeroifnull,
)

from cardlens.functions.bands import AGE_BAND_LABELS, age_band, band_label
from cardlens.functions.exact import money_sum, percentage, sum_or_zero
from cardlens.functions.risk import fraud_count, fraud_loss, is_fraud
from cardlens.functions.row_rules import all_present
from cardlens.operators.ordered import with_running_sums
from cardlens.operators.spelling import merge_spellings, canonicalize_key
from cardlens.reports.rollups import (
    Rollups,
    sort_small_report,
    select_report_columns,
    sum_totals_by,
    sum_totals_by_text,
)
from cardlens.schema import LARGE_PERCENT, MONEY
from cardlens.sources.scratch import materialize
from cardlens.star.model import Star


def top_customers(rollups: Rollups, n: int = 10) -> DataFrame:
    """Return the top ``n`` customers by revenue. Customers who share a name are ranked separately by id."""
    detail_cols = ["first_name", "last_name", "gender", "job", "city", "state"]
    customers = select_report_columns(
        rollups.by_customer, "customer_id", *detail_cols, "txns", "revenue", "frauds"
    )
    return customers.orderBy(desc("revenue"), "customer_id").limit(n)


def fraud_by_gender(rollups: Rollups) -> DataFrame:
    """Return the fraud rate and loss per cardholder gender."""
    gender_totals = sum_totals_by_text(rollups.by_customer, "gender")
    return select_report_columns(
        gender_totals,
        "gender",
        "txns",
        "frauds",
        "fraud_pct",
        "avg_amount",
        "fraud_loss",
    )


def fraud_by_age_band(rollups: Rollups, as_of: date | None = None) -> DataFrame:
    """Return fraud metrics for six age bands, using age on ``as_of`` (default: today), not at transaction time."""
    band = band_label(age_band("date_of_birth", as_of), AGE_BAND_LABELS).alias(
        "age_band"
    )
    band_totals = sum_totals_by(rollups.by_customer, band)
    return sort_small_report(
        select_report_columns(
            band_totals, "age_band", "txns", "frauds", "fraud_pct", "avg_amount"
        ),
        "age_band",
    )


def top_jobs_by_fraud_loss(rollups: Rollups, n: int = 10) -> DataFrame:
    """Return the top ``n`` occupations by fraud loss, which may include some with zero loss."""
    jobs = select_report_columns(
        sum_totals_by_text(rollups.by_customer, "job"),
        "job",
        "txns",
        "frauds",
        "fraud_pct",
        "fraud_loss",
    )
    return jobs.orderBy(desc("fraud_loss"), "job").limit(n)


def state_summary(rollups: Rollups) -> DataFrame:
    """Return revenue and fraud metrics per cardholder state."""
    return select_report_columns(
        sum_totals_by_text(rollups.by_customer, "state"),
        "state",
        "txns",
        "revenue",
        "frauds",
        "fraud_pct",
    )


def top_states(rollups: Rollups, n: int = 10) -> DataFrame:
    """Return the top ``n`` cardholder states by revenue."""
    return state_summary(rollups).orderBy(desc("revenue"), "state").limit(n)


def revenue_concentration(rollups: Rollups) -> DataFrame:
    """Rank all customers by descending revenue, with their decile and cumulative share of total revenue."""
    customer_revenue = materialize(
        rollups.by_customer.select(
            "customer_id", zeroifnull("revenue").cast(MONEY).alias("revenue")
        )
    )
    customer_count, total_revenue = customer_revenue.agg(
        count("*"), money_sum("revenue")
    ).first()
    ranked = with_running_sums(
        customer_revenue, [], [desc("revenue"), "customer_id"], ["revenue"]
    )
    return ranked.select(
        "customer_id",
        "revenue",
        "position",
        ceil(try_divide(col("position") * 10, lit(customer_count)))
        .cast("int")
        .alias("decile"),
        col("running_revenue").cast(MONEY).alias("cumulative_revenue"),
        percentage("running_revenue", lit(total_revenue), LARGE_PERCENT).alias(
            "cumulative_pct"
        ),
    )


def cohort_retention(star: Star) -> DataFrame:
    """Compute monthly retention per ``cohort``, the month of a customer's first transaction.

    ``retention_pct`` is the share of the cohort that is active after ``months_later`` months. Months with no
    active customers are omitted. Only fact rows with a customer id and a known timestamp are included.
    """
    active_months = (
        star.facts_with(date=[trunc("full_date", "month").alias("month")])
        .filter(all_present("customer_id", "month"))
        .groupBy("customer_id", "month")
        .agg(F.sum("amount").alias("revenue"), fraud_count())
        .withColumn("cohort", F.min("month").over(Window.partitionBy("customer_id")))
    )
    cohort_totals = active_months.groupBy(
        "cohort", months_between("month", "cohort").cast("int").alias("months_later")
    ).agg(
        count("*").alias("customers"),
        count_if(col("frauds") > 0).alias("victims"),
        money_sum("revenue").alias("revenue"),
    )
    cohort_size = F.max("customers").over(Window.partitionBy("cohort"))
    return cohort_totals.withColumn(
        "retention_pct", percentage("customers", cohort_size)
    )


def geography_rollup(star: Star) -> DataFrame:
    """Roll up customers, fraud victims, revenue and loss by city, state and overall, including inactive customers."""
    activity = star.facts.groupBy("customer_id").agg(
        count("*").alias("txns"),
        F.sum("amount").alias("revenue"),
        fraud_count(),
        fraud_loss(),
    )
    indicators = {
        "customers": lit(1),
        "active": (col("txns") > 0).cast("int"),
        "victims": (col("frauds") > 0).cast("int"),
    }
    customers = (
        canonicalize_key(star.customers, ["state"])
        .join(activity, "customer_id", "left")
        .withColumns(indicators)
    )
    aggs = [
        *(sum_or_zero(name).alias(name) for name in [*indicators, "txns"]),
        *(money_sum(name).alias(name) for name in ("revenue", "fraud_loss")),
    ]
    city_totals = merge_spellings(
        customers.groupBy("state", "city").agg(*aggs), ["city"], *aggs, exact=["state"]
    )
    level = (
        when(grouping("state") == 1, "all")
        .when(grouping("city") == 1, "state")
        .otherwise("city")
    )
    level_totals = city_totals.rollup("state", "city").agg(level.alias("level"), *aggs)
    return level_totals.select("level", *city_totals.columns)


def top_merchants_per_state(star: Star, n: int = 3) -> DataFrame:
    """Return the top ``n`` merchants by fraud loss for each cardholder state."""
    frauds = star.facts_with(merchant=["merchant_name"], customer=["state"]).filter(
        is_fraud()
    )
    group_keys = ["state", "merchant_id", "merchant_name"]
    by_spelling = frauds.groupBy(group_keys).agg(
        fraud_count(), count_distinct("customer_id").alias("victims"), fraud_loss()
    )
    # Each customer has a single state spelling, so distinct victim counts are additive across spellings.
    losses = (
        canonicalize_key(materialize(by_spelling), ["state"])
        .groupBy(group_keys)
        .agg(
            *(F.sum(name).alias(name) for name in ("frauds", "victims")),
            money_sum("fraud_loss").alias("fraud_loss")
        )
    )
    # Spark applies the window group limit per task before the shuffle, so even a large state shuffles few rows.
    position = row_number().over(
        Window.partitionBy("state").orderBy(desc("fraud_loss"), "merchant_id")
    )
    top_n = losses.withColumn("position", position).filter(col("position") <= n)
    return top_n.select(
        "state",
        "position",
        "merchant_id",
        "merchant_name",
        "frauds",
        "victims",
        "fraud_loss",
    )
