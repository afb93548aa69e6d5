"""Star schema audits: row counts, key constraints and reconciliation against staging."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    bool_or,
    col,
    count,
    count_if,
    explode,
    lit,
    when,
)

from cardlens.functions.exact import money_sum, sum_or_zero
from cardlens.functions.row_rules import all_present
from cardlens.operators.joins import union_all
from cardlens.schema import DIMENSION_TABLES, STAR_SCHEMAS
from cardlens.star.model import Star, primary_key


class BrokenStarError(RuntimeError):
    """Raised when the star schema fails an integrity check and must not be used for reporting."""


def row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Return the row count of each table as ``table_name`` and ``n_rows``."""
    return union_all(
        df.agg(lit(name).alias("table_name"), count("*").alias("n_rows"))
        for name, df in tables.items()
    )


def star_row_counts(star: Star) -> DataFrame:
    """Return the row counts of the four star schema tables."""
    return row_counts({name: star.table(name) for name in STAR_SCHEMAS})


def check_constraints(star: Star) -> DataFrame:
    """Count violations of the four primary keys and three foreign keys, which Parquet tables do not enforce.

    Every violating row is counted. Null foreign keys are allowed; null primary keys are not.
    """
    checks = []
    for table in STAR_SCHEMAS:
        id_counts = _count_rows_per_id(star.table(table), primary_key(table))
        checks.append(
            _summarize_violations(
                f"pk_{table}", id_counts, col("id").isNull() | (col("count") > 1)
            )
        )
    for table in DIMENSION_TABLES:
        key = primary_key(table)
        dim_ids = _count_rows_per_id(star.table(table), key).withColumnRenamed(
            "count", "known"
        )
        id_counts = _count_rows_per_id(star.facts.filter(all_present(key)), key).join(
            dim_ids, "id", "left"
        )
        checks.append(
            _summarize_violations(
                f"fk_{key.removesuffix('_id')}", id_counts, col("known").isNull()
            )
        )
    return union_all(checks)


def require_valid_keys(star: Star) -> None:
    """Raise ``BrokenStarError`` if ``check_constraints`` finds any violations."""
    failed_checks = check_constraints(star).filter(col("violations") > 0).collect()
    if failed_checks:
        raise BrokenStarError(
            ", ".join(
                f"{row.rule}: {row.violations} violations" for row in failed_checks
            )
        )


def reconcile(staging: DataFrame, facts: DataFrame) -> DataFrame:
    """Reconcile staging and facts by transaction number, returning row counts and amounts per status.

    Each transaction number gets the first matching status of 'staging_only', 'fact_only', 'amount_differs',
    'label_differs', 'count_differs' and 'equal'; null transaction numbers get 'no_number'. Amounts or labels
    differ if a value occurs on only one side. This is detected from counts, without collecting the value sets.
    """
    combined = staging.select(
        "trans_num", col("amt").alias("amount"), "is_fraud", lit(True).alias("staged")
    ).union(facts.select("trans_num", "amount", "is_fraud", lit(False)))
    # Track the standard labels (null, 0, 1) in a bitmask on the amount rows, so only other labels need extra rows.
    label = col("is_fraud")
    label_bit = when(label.isNull(), 1).when(label == 0, 2).when(label == 1, 4)
    is_amount = col("of_amount")
    is_staged = col("staged")
    amount_flags = when(label_bit.isNull(), lit([True, False])).otherwise(lit([True]))
    per_value = (
        combined.withColumn("of_amount", explode(amount_flags))
        .groupBy(
            "trans_num",
            is_amount,
            when(is_amount, col("amount")).otherwise(label).alias("value"),
        )
        .agg(
            count_if(is_staged).alias("in_staging"),
            count_if(~is_staged).alias("in_fact"),
            bit_or(when(is_staged, label_bit)).alias("staging_labels"),
            bit_or(when(~is_staged, label_bit)).alias("fact_labels"),
        )
    )

    is_unmatched = (col("in_staging") == 0) | (col("in_fact") == 0)
    label_masks_match = bit_or("staging_labels").eqNullSafe(bit_or("fact_labels"))
    per_trans_num = per_value.groupBy("trans_num").agg(
        bool_or(is_unmatched & is_amount).alias("amount_differs"),
        (bool_or(is_unmatched & ~is_amount) | ~label_masks_match).alias(
            "label_differs"
        ),
        F.sum(when(is_amount, col("in_staging"))).alias("staging_rows"),
        F.sum(when(is_amount, col("in_fact"))).alias("fact_rows"),
        F.sum(when(is_amount, col("value") * col("in_staging"))).alias(
            "staging_amount"
        ),
        F.sum(when(is_amount, col("value") * col("in_fact"))).alias("fact_amount"),
    )
    status = (
        when(col("trans_num").isNull(), "no_number")
        .when(col("fact_rows") == 0, "staging_only")
        .when(col("staging_rows") == 0, "fact_only")
        .when(col("amount_differs"), "amount_differs")
        .when(col("label_differs"), "label_differs")
        .when(col("staging_rows") != col("fact_rows"), "count_differs")
        .otherwise("equal")
    )
    return per_trans_num.groupBy(status.alias("status")).agg(
        count("trans_num").alias("trans_nums"),
        *(F.sum(name).alias(name) for name in ("staging_rows", "fact_rows")),
        *(money_sum(name).alias(name) for name in ("staging_amount", "fact_amount")),
    )


def _count_rows_per_id(df: DataFrame, key: str) -> DataFrame:
    return df.groupBy(col(key).alias("id")).count()


def _summarize_violations(
    rule: str, id_counts: DataFrame, is_violation: Column
) -> DataFrame:
    return id_counts.agg(
        lit(rule).alias("rule"),
        sum_or_zero("count").alias("checked_rows"),
        sum_or_zero(when(is_violation, col("count"))).alias("violations"),
        F.min(when(is_violation, col("id"))).alias("example_id"),
    )
