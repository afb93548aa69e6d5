"""Dashboard KPIs precomputed for every filter combination."""

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, grouping

from cardlens.operators.spelling import canonicalize_columns
from cardlens.reports.rollups import (
    rollup_total_aggs,
    fact_total_aggs,
    select_report_columns,
)
from cardlens.sources.scratch import materialize
from cardlens.star.model import Star


def kpi_cube(star: Star) -> DataFrame:
    """Return totals and exact customer counts for all 16 grouping sets of year, category, state and gender.

    ``rolled_up`` is a bitmask of the rolled-up columns: year (8), category (4), state (2) and gender (1).
    Each customer has one state and one gender, so customer counts are additive across those two. Only year and
    category are therefore cubed per customer, which expands pre-aggregated rows 4x instead of every fact row 16x.
    """
    customer_totals = (
        star.facts_with(date=["year"], merchant=["category"])
        .groupBy("customer_id", "year", "category")
        .agg(*fact_total_aggs())
    )
    enriched = customer_totals.join(
        star.customers.select("customer_id", "state", "gender"), "customer_id"
    )
    canonicalized = canonicalize_columns(
        materialize(enriched), ["category", "state", "gender"]
    )

    per_customer = _partial_cube(
        canonicalized, ["customer_id", "state", "gender"], "year", "category"
    ).agg(
        (grouping("year") * 8 + grouping("category") * 4).alias("left_out"),
        *rollup_total_aggs(),
    )
    cells = per_customer.groupBy("left_out", "year", "category", "state", "gender").agg(
        count("*").alias("customers"), *rollup_total_aggs()
    )
    cube = _partial_cube(
        cells, ["left_out", "year", "category"], "state", "gender"
    ).agg(
        (col("left_out") + grouping("state") * 2 + grouping("gender")).alias(
            "rolled_up"
        ),
        F.sum("customers").alias("customers"),
        *rollup_total_aggs(),
    )
    filter_cols = ["year", "category", "state", "gender"]
    return select_report_columns(
        cube,
        "rolled_up",
        *filter_cols,
        "txns",
        "revenue",
        "frauds",
        "fraud_loss",
        "customers",
    )


def _partial_cube(
    df: DataFrame, fixed_cols: list[str], first_col: str, second_col: str
) -> GroupedData:
    """Group by ``fixed_cols`` combined with each subset of ``first_col`` and ``second_col``."""
    subsets = [[first_col, second_col], [first_col], [second_col], []]
    return df.groupingSets(
        [[*fixed_cols, *subset] for subset in subsets],
        *fixed_cols,
        first_col,
        second_col,
    )
