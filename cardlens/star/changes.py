"""Customer change tracking and duplicate detection."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from cardlens.functions.row_rules import all_present
from cardlens.functions.text import folded
from cardlens.functions.times import parse_date, purchase_time
from cardlens.operators.joins import skew_aware_join
from cardlens.operators.ordered import with_lag, with_running_sums
from cardlens.operators.spelling import (
    build_id_lookup,
    merge_spellings,
    canonicalize_key,
)
from cardlens.schema import CUSTOMER_KEY
from cardlens.sources.scratch import materialize
from cardlens.star.dimensions import CUSTOMER_COLUMNS


def get_latest_customers(staging_df: DataFrame) -> DataFrame:
    """Return one row per non-null customer key, with the latest non-null value of each attribute.

    Rows without a valid timestamp are ignored. Ties within a second are broken by taking the maximum value,
    using binary comparison for strings.
    """

    def latest_non_null(name: str) -> Column:
        return F.max(when(all_present(name), struct("last_seen", name)))[name].alias(
            name
        )

    versions_df = (
        staging_df.filter(all_present(*CUSTOMER_KEY))
        .withColumn("date_of_birth", parse_date("dob"))
        .groupBy(CUSTOMER_COLUMNS)
        .agg(F.max(purchase_time()).alias("last_seen"))
        .filter(all_present("last_seen"))
    )
    attribute_aggs = [
        latest_non_null(name) for name in CUSTOMER_COLUMNS if name not in CUSTOMER_KEY
    ]
    return merge_spellings(versions_df, CUSTOMER_KEY, *attribute_aggs).select(
        CUSTOMER_COLUMNS
    )


def customer_history(staging_df: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per period of unchanged customer job and city population.

    A customer's rows within the same second are deduplicated to the one with the highest ``city_pop``, then ``job``.
    A spelling variant of the same job does not start a new period. The current period has a null ``valid_to``.
    """
    tracked_columns = ["city_pop", "job"]
    valid_df = staging_df.select(*CUSTOMER_KEY, *tracked_columns, purchase_time())
    valid_df = canonicalize_key(
        valid_df.filter(all_present(*valid_df.columns)), CUSTOMER_KEY
    )
    observations_df = valid_df.groupBy("full_date", *CUSTOMER_KEY).agg(
        F.max(struct(*tracked_columns)).alias("seen")
    )
    observations_df = observations_df.select(
        *CUSTOMER_KEY, "seen.*", col("full_date").alias("valid_from")
    )

    is_same_job = (col("job") == col("previous_job")) | (
        folded("job") == folded("previous_job")
    )
    is_unchanged = is_same_job & (col("city_pop") == col("previous_city_pop"))
    period_starts_df = with_lag(
        observations_df, CUSTOMER_KEY, ["valid_from"], tracked_columns
    ).filter(~is_unchanged.eqNullSafe(True))
    period_starts_df = materialize(
        period_starts_df.select(*observations_df.columns, lit(1).alias("periods"))
    )

    periods_df = with_running_sums(
        period_starts_df, CUSTOMER_KEY, ["valid_from"], ["periods"]
    )
    period_ends_df = periods_df.select(
        *CUSTOMER_KEY,
        (col("position") - 1).alias("position"),
        col("valid_from").alias("valid_to")
    )
    version_no = col("running_periods").cast("int").alias("version_no")
    return periods_df.join(period_ends_df, ["position", *CUSTOMER_KEY], "left").select(
        "first_name",
        "last_name",
        "street",
        version_no,
        "job",
        "city_pop",
        "valid_from",
        "valid_to",
    )


def find_duplicate_customers(customers_df: DataFrame) -> DataFrame:
    """Map each duplicate ``customer_id`` to ``surviving_id``, the minimum id with the same non-null natural key."""
    candidates_df = customers_df.withColumnRenamed("customer_id", "surviving_id")
    survivors_df = build_id_lookup(
        customers_df.limit(0), candidates_df, CUSTOMER_KEY, "surviving_id"
    )
    id_mapping_df = skew_aware_join(customers_df, survivors_df, CUSTOMER_KEY).select(
        "customer_id", "surviving_id"
    )
    return id_mapping_df.filter(col("customer_id") != col("surviving_id"))
