"""Dimension and fact queries that run on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from cardlens.operators.numbering import with_sequential_ids
from cardlens.sources.folder import read_staging, read_star
from cardlens.sources.warehouse import Warehouse
from cardlens.star import changes, dimensions, facts


def build_dim_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the customer dimension, with one row and surrogate key per name and street.

    A customer's attributes vary between transactions, so the minimum of each is taken independently. This makes
    the result insensitive to row order and duplicates.
    """
    return with_sequential_ids(
        dimensions.CUSTOMERS.members(read_staging(spark, data_dir)), "customer_id"
    )


def build_dim_merchant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the merchant dimension, with one row and surrogate key per name and category.

    A merchant has several outlets, so its location is the mean of its transaction coordinates. A name that
    appears in two categories is treated as two merchants.
    """
    return with_sequential_ids(
        dimensions.MERCHANTS.members(read_staging(spark, data_dir)), "merchant_id"
    )


def build_dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the date dimension, with one row and surrogate key per second that has a transaction.

    It contains the calendar fields that reports group by. Timestamps have no time zone, and all unparseable
    ones share one row of nulls.
    """
    return with_sequential_ids(
        dimensions.dates(read_staging(spark, data_dir)), "date_id"
    )


def dim_customer_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all distinct versions of each customer.

    Each distinct combination of the eleven attributes gets one row and surrogate key, showing the detail that the
    customer dimension aggregates away. Spelling variants do not count as new versions.
    """
    return with_sequential_ids(
        dimensions.CUSTOMER_VERSIONS.members(read_staging(spark, data_dir)),
        "customer_id",
    )


def dim_merchant_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all distinct locations of each merchant.

    Each distinct name, category and pair of coordinates gets one row and surrogate key, for mapping outlets. Null
    coordinates count as a separate location.
    """
    return with_sequential_ids(
        dimensions.MERCHANT_LOCATIONS.members(read_staging(spark, data_dir)),
        "merchant_id",
    )


def fact_key_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each staging row's surrogate keys in the existing dimensions.

    A null id means a load would first have to insert that dimension row. If several rows match, the
    minimum id is used, so no transaction is duplicated.
    """
    return facts.key_lookup(read_staging(spark, data_dir), read_star(spark, data_dir))


def distinct_star_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the join fan-out per category for a star schema of customer versions and merchant locations.

    Run this before building that schema: it compares actual and inflated row counts and revenue without
    producing the fanned-out rows.
    """
    return facts.fanout_by_category(read_staging(spark, data_dir))


def surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a deterministic, gapless surrogate key to every staging row.

    The key is the 1-based row number ordered by transaction number, time, card number, amount and fraud label,
    so it does not depend on how the table is split into files.
    """
    return facts.assign_transaction_ids(read_staging(spark, data_dir))


def customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the SCD Type 2 history of each customer's job and city population, and return the stored rows.

    Each row covers a period in which both were unchanged, which allows point-in-time lookups for
    transactions. The current period has a null ``valid_to``.
    """
    history_df = changes.customer_history(read_staging(spark, data_dir))
    return Warehouse.temporary(spark).table("customer_history").replace(history_df)
