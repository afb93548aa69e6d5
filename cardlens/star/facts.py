"""Build fact rows from staging by replacing natural keys with dimension surrogate keys."""

from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from cardlens.functions.exact import money_sum
from cardlens.functions.row_rules import fact_rules, passes_rules
from cardlens.functions.times import purchase_time
from cardlens.operators.joins import HotKeys, skew_aware_join, prefilter_for_join
from cardlens.operators.numbering import with_sequential_ids
from cardlens.operators.spelling import (
    prefilter_members,
    build_id_lookup,
    merge_spellings,
)
from cardlens.schema import CUSTOMER_KEY, MERCHANT_KEY
from cardlens.session import run_concurrently
from cardlens.sources.scratch import materialize
from cardlens.star import dimensions
from cardlens.star.dimensions import DimensionSpec, date_key, with_staging_key_names
from cardlens.star.model import Star

TRANSACTION_ORDER = ["trans_num", "unix_time", "cc_num", "amt", "is_fraud"]


def fact_columns() -> list[Column | str]:
    """Return the fact columns, excluding the primary key, to select from staging rows with dimension ids."""
    return [
        "customer_id",
        "merchant_id",
        "date_id",
        col("amt").alias("amount"),
        "trans_num",
        "is_fraud",
    ]


class DimensionLookups(NamedTuple):
    """Id lookup tables for each spelling variant of the customer and merchant keys, plus their hot keys if known."""

    customers: DataFrame
    merchants: DataFrame
    hot_customers: HotKeys | None = None
    hot_merchants: HotKeys | None = None


def with_dimension_ids(staging_df: DataFrame, lookups: DimensionLookups) -> DataFrame:
    """Add ``full_date`` and the three dimension ids."""
    timestamped_df = staging_df.select("*", purchase_time()).select(
        "*", date_key(col("full_date"))
    )
    return _join_customer_and_merchant(timestamped_df, lookups)


def facts(staging_df: DataFrame, lookups: DimensionLookups) -> DataFrame:
    """Build facts from staging rows with non-null keys and a valid timestamp. ``lookups`` must cover ``staging_df``.

    Each row produces one fact per matching pair of ids, so exactly one when the dimensions have one row per key.
    With customer versions and merchant locations the join fans out; ``fanout_by_category`` reports by how much.
    """
    return with_dimension_ids(
        staging_df.filter(passes_rules(fact_rules())), lookups
    ).select(fact_columns())


def with_existing_dimension_ids(staging_df: DataFrame, star: Star) -> DataFrame:
    """Look up the three dimension ids in an existing star schema, using the minimum matching id or null if none."""

    def build_min_id_lookup(spec: DimensionSpec) -> DataFrame:
        dimension_df = prefilter_members(
            staging_df, with_staging_key_names(star.table(spec.table)), spec.key
        )
        return materialize(
            build_id_lookup(staging_df, dimension_df, spec.key, spec.id_name)
        )

    lookup_dfs = run_concurrently(
        staging_df.sparkSession,
        [
            partial(build_min_id_lookup, spec)
            for spec in (dimensions.CUSTOMERS, dimensions.MERCHANTS)
        ],
    )
    timestamped_df = staging_df.select("*", purchase_time())
    dates_df = prefilter_for_join(
        star.dates.select("date_id", "full_date"), timestamped_df, ["full_date"]
    )
    date_lookup_df = dates_df.groupBy("full_date").agg(
        F.min("date_id").alias("date_id")
    )
    return skew_aware_join(
        _join_customer_and_merchant(timestamped_df, DimensionLookups(*lookup_dfs)),
        date_lookup_df,
        "full_date",
        "left",
        HotKeys(timestamped_df),
    )


def key_lookup(staging_df: DataFrame, star: Star) -> DataFrame:
    """Return one row per staging row with its three dimension ids, which are null where unmatched."""
    return with_existing_dimension_ids(staging_df, star).select(
        "trans_num",
        col("amt").alias("amount"),
        "is_fraud",
        "customer_id",
        "merchant_id",
        "date_id",
    )


def fanout_by_category(staging_df: DataFrame) -> DataFrame:
    """Compute the join fan-out per category for a star schema of customer versions and merchant locations.

    The result is derived from counts, so the fanned-out rows are never produced.
    """

    def count_members_per_key(spec: DimensionSpec, count_column: str) -> DataFrame:
        key = spec.key
        preaggregated_df = materialize(spec.condense(staging_df))
        dimension_df = with_staging_key_names(spec.merge(preaggregated_df))
        counts_df = merge_spellings(
            dimension_df.groupBy(key).count(), key, F.sum("count").alias(count_column)
        )
        return materialize(
            build_id_lookup(preaggregated_df, counts_df, key, count_column)
        )

    version_counts_df, location_counts_df = run_concurrently(
        staging_df.sparkSession,
        [
            lambda: count_members_per_key(dimensions.CUSTOMER_VERSIONS, "versions"),
            lambda: count_members_per_key(dimensions.MERCHANT_LOCATIONS, "locations"),
        ],
    )
    fanout_factor = col("versions") * col("locations")
    raw_category_totals_df = (
        _join_customer_and_merchant(
            staging_df.filter(passes_rules(fact_rules())),
            DimensionLookups(version_counts_df, location_counts_df),
        )
        .groupBy("category")
        .agg(
            count("*").alias("staging_rows"),
            F.sum(fanout_factor).alias("fact_rows"),
            F.max(fanout_factor).alias("max_factor"),
            F.sum("amt").alias("revenue"),
            F.sum(col("amt") * fanout_factor).alias("inflated_revenue"),
        )
    )
    return merge_spellings(
        raw_category_totals_df,
        ["category"],
        *(F.sum(name).alias(name) for name in ("staging_rows", "fact_rows")),
        F.max("max_factor").alias("max_factor"),
        *(money_sum(name).alias(name) for name in ("revenue", "inflated_revenue")),
    )


def assign_transaction_ids(staging_df: DataFrame) -> DataFrame:
    """Assign each staging row a deterministic, gapless ``transaction_id`` starting at 1."""
    return with_sequential_ids(
        staging_df.select(TRANSACTION_ORDER), "transaction_id", TRANSACTION_ORDER
    )


def _join_customer_and_merchant(
    staging_df: DataFrame, lookups: DimensionLookups
) -> DataFrame:
    """Left join the customer and merchant lookup tables on their exact, unnormalized natural keys."""
    sampled_hot_keys = HotKeys(staging_df)
    with_customer_df = skew_aware_join(
        staging_df,
        lookups.customers,
        CUSTOMER_KEY,
        "left",
        lookups.hot_customers or sampled_hot_keys,
    )
    return skew_aware_join(
        with_customer_df,
        lookups.merchants,
        MERCHANT_KEY,
        "left",
        lookups.hot_merchants or sampled_hot_keys,
    )
