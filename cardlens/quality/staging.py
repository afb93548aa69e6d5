"""Validate, profile and deduplicate staging rows before a load."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    length,
    lit,
    posexplode,
    struct,
    when,
    zeroifnull,
)
from pyspark.sql.types import StringType

from cardlens.functions.exact import money_sum, sum_or_zero
from cardlens.functions.row_rules import Rules, passes_rules, reasons, typed_star_rules
from cardlens.schema import MONEY, STAGING_SCHEMA
from cardlens.session import run_concurrently
from cardlens.sources.literals import create_literal_df
from cardlens.sources.warehouse import Table

CLEAN = "clean"

# Deduplication keeps the row that sorts highest on these columns for each transaction number.
DEDUP_ORDER = ["is_fraud", "amt", "trans_datetime", "cc_num"]


def rejected_rows(staging: DataFrame, rules: Rules) -> DataFrame:
    """Return the rows that fail validation, with an added ``reasons`` column listing every failed rule."""
    return staging.filter(~passes_rules(rules)).select("*", reasons(rules))


def validate(
    staging: DataFrame, clean_table: Table, quarantine_table: Table
) -> DataFrame:
    """Write rows that pass the typed star schema's rules to ``clean_table`` and the rest to ``quarantine_table``.

    Returns the row count and total amount per rule, computed from the written tables. A rejected row is
    quarantined once but counted under every rule it fails.
    """
    rules = typed_star_rules()
    valid_df, rejected_df = run_concurrently(
        staging.sparkSession,
        [
            lambda: clean_table.replace(staging.filter(passes_rules(rules))),
            lambda: quarantine_table.replace(rejected_rows(staging, rules)),
        ],
    )
    results = valid_df.select(lit(CLEAN).alias("rule"), "amt").union(
        rejected_df.select(explode("reasons"), "amt")
    )
    totals = results.groupBy("rule").agg(
        count("*").alias("n_rows"), money_sum("amt").alias("amount")
    )
    rules_df = create_literal_df(
        staging.sparkSession, [(name,) for name in [*rules, CLEAN]], "rule string"
    )
    return rules_df.join(totals, "rule", "left").select(
        "rule",
        zeroifnull("n_rows").alias("n_rows"),
        zeroifnull("amount").cast(MONEY).alias("amount"),
    )


def profile(df: DataFrame) -> DataFrame:
    """Return each column's null count, exact distinct count, top value frequency and maximum string length.

    All columns are profiled in a single pass. Strings are compared bytewise, so spelling variants stay distinct.
    """
    values = posexplode(array(*(col(name).cast("string") for name in df.columns)))
    value_counts = (
        df.select(values.alias("position", "value"))
        .groupBy("position", "value")
        .count()
    )
    is_null = col("value").isNull()
    column_stats = value_counts.groupBy("position").agg(
        F.sum("count").alias("n_rows"),
        sum_or_zero(when(is_null, col("count"))).alias("null_rows"),
        count("value").alias("distinct_values"),
        F.max(when(~is_null, col("count"))).alias("top_value_rows"),
        F.max(length("value")).alias("longest"),
    )
    column_metadata = create_literal_df(
        df.sparkSession,
        [
            (i, field.name, isinstance(field.dataType, StringType))
            for i, field in enumerate(df.schema)
        ],
        "position int, column_name string, is_text boolean",
    )
    return column_metadata.join(column_stats, "position", "left").select(
        "column_name",
        *(
            zeroifnull(name).alias(name)
            for name in ("n_rows", "null_rows", "distinct_values", "top_value_rows")
        ),
        when(col("is_text"), col("longest")).alias("max_length"),
    )


def deduplicate(staging: DataFrame) -> DataFrame:
    """Keep one row per transaction number, chosen by ``DEDUP_ORDER``, with the input row count in ``copies``.

    Rows with a null transaction number are merged only with exact duplicates. Partial aggregation picks each
    task's top row before the shuffle, so a heavily duplicated transaction number does not cause skew.
    """
    row_struct = _dedup_sort_key(STAGING_SCHEMA.names)
    fallback_key = when(col("trans_num").isNull(), row_struct)
    deduped = staging.groupBy("trans_num", fallback_key).agg(
        F.max(row_struct).alias("row"), count("*").alias("copies")
    )
    return deduped.select(*(f"row.{name}" for name in STAGING_SCHEMA.names), "copies")


def _dedup_sort_key(columns: list[str]) -> Column:
    return struct(*DEDUP_ORDER, *(name for name in columns if name not in DEDUP_ORDER))
