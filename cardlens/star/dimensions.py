"""Build dimension rows from staging. Surrogate keys are assigned by the caller that writes them."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    dayofmonth,
    grouping,
    hour,
    lit,
    minute,
    month,
    second,
    when,
    year,
)

from cardlens.functions.exact import ratio
from cardlens.functions.text import alphabetical_min
from cardlens.functions.times import (
    date_digits,
    day_name,
    iso_day_of_week,
    parse_date,
    purchase_time,
)
from cardlens.operators.spelling import find_matching_ids, merge_spellings
from cardlens.schema import (
    COORDINATE,
    CUSTOMER_KEY,
    CUSTOMER_TABLE,
    MERCHANT_KEY,
    MERCHANT_TABLE,
    STAR_SCHEMAS,
)
from cardlens.sources.scratch import materialize
from cardlens.star.model import primary_key

CUSTOMER_COLUMNS = STAR_SCHEMAS[CUSTOMER_TABLE].names[1:]
CUSTOMER_TEXT_COLUMNS = ["gender", "job", "city", "state"]
CUSTOMER_NUMERIC_COLUMNS = ["lat", "lng", "city_pop"]
LOCATION = ["merch_lat", "merch_lng"]

UNKNOWN_DATE_KEY = 1

_CUSTOMER_ATTRIBUTES = [*CUSTOMER_TEXT_COLUMNS, *CUSTOMER_NUMERIC_COLUMNS, "dob"]


@dataclass(frozen=True)
class DimensionSpec:
    """Defines the two-stage aggregation that builds the customer or merchant dimension from staging.

    ``condense`` is the only stage that scans every staging row. It pre-aggregates using fast binary comparison,
    producing one row per spelling variant of the natural ``key`` and ``attributes``. ``merge`` then combines the
    variants into dimension rows. A load reuses the pre-aggregated rows to get the id and row count of every
    variant without scanning staging again.
    """

    table: str
    key: list[str]
    attributes: list[str]
    merge: Callable[[DataFrame], DataFrame]

    @property
    def id_name(self) -> str:
        """Name of the dimension's surrogate key column."""
        return primary_key(self.table)

    def condense(self, staging_df: DataFrame) -> DataFrame:
        """Pre-aggregate by key and attributes, computing ``n_rows`` and merchant coordinate sums and counts."""
        return staging_df.groupBy(*self.key, *self.attributes).agg(
            *_count_and_location_aggs()
        )

    def members(self, staging_df: DataFrame) -> DataFrame:
        """Build the dimension rows without surrogate keys. Null is treated as a regular key value."""
        return self.merge(self.condense(staging_df))

    def ids(self, preaggregated_df: DataFrame, dimension_df: DataFrame) -> DataFrame:
        """Map each key variant in ``preaggregated_df`` to the id of every matching row in ``dimension_df``."""
        return find_matching_ids(
            preaggregated_df,
            with_staging_key_names(dimension_df),
            self.key,
            self.id_name,
        )


def with_staging_key_names(dimension_df: DataFrame) -> DataFrame:
    """Rename a dimension's natural key columns to match staging."""
    return dimension_df.withColumnRenamed("merchant_name", "merchant")


def preaggregate_dimensions(
    staging_df: DataFrame, specs: Sequence[DimensionSpec]
) -> list[DataFrame]:
    """Compute and materialize ``condense`` for several dimensions in one pass. They must not share any columns."""
    grouping_sets = [[*spec.key, *spec.attributes] for spec in specs]
    grouping_flags = [
        grouping(spec.key[0]).alias(f"not_{spec.table}") for spec in specs
    ]
    grouped = staging_df.groupingSets(
        grouping_sets, *(name for names in grouping_sets for name in names)
    )
    aggregated_df = materialize(
        grouped.agg(*_count_and_location_aggs(), *grouping_flags)
    )
    return [aggregated_df.filter(col(f"not_{spec.table}") == 0) for spec in specs]


def _count_and_location_aggs() -> list[Column]:
    return [
        count("*").alias("n_rows"),
        *(F.sum(name).alias(f"{name}_sum") for name in LOCATION),
        *(count(name).alias(f"{name}_count") for name in LOCATION),
    ]


def _aggregate_min_attributes(rows: DataFrame) -> DataFrame:
    """Take the minimum of each attribute per customer. ``dob`` is compared as a string and parsed afterwards."""
    merged_df = merge_spellings(
        rows,
        CUSTOMER_KEY,
        *(alphabetical_min(name).alias(name) for name in CUSTOMER_TEXT_COLUMNS),
        *(F.min(name).alias(name) for name in [*CUSTOMER_NUMERIC_COLUMNS, "dob"]),
    )
    return merged_df.withColumn("date_of_birth", parse_date("dob")).select(
        CUSTOMER_COLUMNS
    )


def _distinct_versions(rows: DataFrame) -> DataFrame:
    parsed_df = rows.withColumn("date_of_birth", parse_date("dob"))
    merged_df = merge_spellings(
        parsed_df,
        [*CUSTOMER_KEY, *CUSTOMER_TEXT_COLUMNS],
        exact=["date_of_birth", *CUSTOMER_NUMERIC_COLUMNS],
    )
    return merged_df.select(CUSTOMER_COLUMNS)


def _aggregate_mean_locations(sums: DataFrame) -> DataFrame:
    mean_aggs = [
        ratio(F.sum(f"{name}_sum"), F.sum(f"{name}_count"), COORDINATE).alias(name)
        for name in LOCATION
    ]
    return _select_merchant_columns(merge_spellings(sums, MERCHANT_KEY, *mean_aggs))


def _distinct_locations(rows: DataFrame) -> DataFrame:
    return _select_merchant_columns(merge_spellings(rows, MERCHANT_KEY, exact=LOCATION))


def _select_merchant_columns(rows: DataFrame) -> DataFrame:
    return rows.select(col("merchant").alias("merchant_name"), "category", *LOCATION)


CUSTOMERS = DimensionSpec(
    CUSTOMER_TABLE, CUSTOMER_KEY, _CUSTOMER_ATTRIBUTES, _aggregate_min_attributes
)
"""One row per name and street, with the minimum of each attribute computed independently."""

CUSTOMER_VERSIONS = DimensionSpec(
    CUSTOMER_TABLE, CUSTOMER_KEY, _CUSTOMER_ATTRIBUTES, _distinct_versions
)
"""One row per distinct combination of all customer attributes."""

MERCHANTS = DimensionSpec(MERCHANT_TABLE, MERCHANT_KEY, [], _aggregate_mean_locations)
"""One row per name and category, with the exact mean coordinates of its transactions."""

MERCHANT_LOCATIONS = DimensionSpec(
    MERCHANT_TABLE, MERCHANT_KEY, LOCATION, _distinct_locations
)
"""One row per distinct name, category and pair of coordinates."""


def dates(staging_df: DataFrame) -> DataFrame:
    """Return one row per distinct second with its calendar fields. Unparseable timestamps share one row of nulls."""
    timestamp = col("full_date")
    return (
        staging_df.select(purchase_time())
        .distinct()
        .select(
            timestamp,
            year(timestamp).alias("year"),
            month(timestamp).alias("month"),
            dayofmonth(timestamp).alias("day"),
            hour(timestamp).alias("hour"),
            day_name(timestamp).alias("weekday"),
            when(iso_day_of_week(timestamp) >= 6, 1).otherwise(0).alias("is_weekend"),
        )
    )


def date_key(timestamp: Column) -> Column:
    """Compute the ``date_id`` used in star schemas built by this package: the integer yyyymmddhhmmss.

    The date dimension can be nearly as large as the fact table. Deriving the key avoids joining it in fact loads.
    """
    time_digits = hour(timestamp) * 10_000 + minute(timestamp) * 100 + second(timestamp)
    return coalesce(
        date_digits(timestamp) * 1_000_000 + time_digits, lit(UNKNOWN_DATE_KEY)
    ).alias("date_id")


def build_keyed_dates(staging_df: DataFrame) -> DataFrame:
    """Build the date dimension with ``date_key`` as its primary key."""
    return dates(staging_df).select(date_key(col("full_date")), "*")
