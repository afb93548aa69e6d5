"""Repair the fact table by removing duplicate rows and nulling orphan foreign keys."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    count,
    lit,
    struct,
    when,
)

from cardlens.functions.row_rules import all_present, passes_rules, reasons
from cardlens.operators.joins import HotKeys, skew_aware_join
from cardlens.plans.changing import FILE_COLUMN, apply_row_changes, read_for_update
from cardlens.schema import DIMENSION_TABLES, FACT_TABLE, STAR_SCHEMAS
from cardlens.session import run_concurrently
from cardlens.sources import scratch
from cardlens.sources.warehouse import Warehouse
from cardlens.star.model import Star, primary_key

FAULTY_FACTS_TABLE = "faulty_facts"

_CONTENT_COLUMNS = STAR_SCHEMAS[FACT_TABLE].names[1:]
_FOREIGN_KEYS = [primary_key(table) for table in DIMENSION_TABLES]


@scratch.scope()
def repair_facts(warehouse: Warehouse) -> DataFrame:
    """Remove duplicate facts and set orphan foreign keys to null.

    A fact is 'reloaded' if it has a transaction number and, after orphan keys are nulled, matches a fact with a
    smaller id on all other columns. The other reasons are 'unknown_customer_id', 'unknown_merchant_id' and
    'unknown_date_id'. Each faulty fact is first appended, unmodified and with its ``reasons``, to
    ``FAULTY_FACTS_TABLE``, which is returned. Only files that contain faulty facts are rewritten. The job is
    idempotent: rerunning it after a failure or a success records nothing twice and leaves repaired facts unchanged.
    """
    table = warehouse.table(FACT_TABLE)
    facts = read_for_update(table)
    flagged_df = _with_fault_flags(facts, Star.stored_in(warehouse))
    is_duplicate = coalesce(col("transaction_id") > col("first_id"), lit(False))
    rules = {
        "reloaded": is_duplicate,
        **{f"unknown_{key}": all_present(f"unknown_{key}") for key in _FOREIGN_KEYS},
    }
    faulty_df = scratch.materialize(
        flagged_df.filter(~passes_rules(rules)).select(
            *facts.columns, "content", reasons(rules)
        )
    )

    audit_df = faulty_df.select(*STAR_SCHEMAS[FACT_TABLE].names, "reasons")
    audit_table = warehouse.table(FAULTY_FACTS_TABLE).create(audit_df.schema)
    if not faulty_df.isEmpty():
        audit_table.make_room(audit_df)
        audit_table.append(audit_df.subtract(audit_table.read()))
        repaired_df = faulty_df.filter(~array_contains("reasons", "reloaded"))
        apply_row_changes(
            table,
            repaired_df.select(
                *facts.drop(FILE_COLUMN, *_CONTENT_COLUMNS).columns, "content.*"
            ),
            replaced=faulty_df,
        )
    return audit_table.read()


def _with_fault_flags(facts: DataFrame, star: Star) -> DataFrame:
    """Add a flag per orphan key, a ``content`` struct with those keys nulled, and ``first_id`` for duplicates.

    Orphan keys and duplicates are rare, so they are materialized first to avoid shuffling the wide fact rows.
    """
    orphan_dfs = run_concurrently(
        facts.sparkSession,
        [partial(_find_orphan_keys, star, table) for table in DIMENSION_TABLES],
    )
    flagged_df = facts
    for key, orphan_df in zip(_FOREIGN_KEYS, orphan_dfs, strict=True):
        flagged_df = skew_aware_join(
            flagged_df,
            orphan_df.withColumn(f"unknown_{key}", lit(True)),
            key,
            "left",
            star.hot_keys,
        )
    cleaned_keys = {
        key: when(col(f"unknown_{key}").isNull(), col(key)).alias(key)
        for key in _FOREIGN_KEYS
    }
    flagged_df = flagged_df.withColumn(
        "content", struct(*(cleaned_keys.get(name, name) for name in _CONTENT_COLUMNS))
    )
    hot_keys = HotKeys(
        facts.select(struct(_CONTENT_COLUMNS).alias("content")), "transaction_id"
    )
    return skew_aware_join(
        flagged_df,
        _find_duplicate_facts(flagged_df.select("transaction_id", "content.*")),
        "content",
        "left",
        hot_keys,
    )


def _find_duplicate_facts(facts: DataFrame) -> DataFrame:
    by_content = facts.filter(all_present("trans_num")).groupBy(_CONTENT_COLUMNS)
    counts = by_content.agg(
        F.min("transaction_id").alias("first_id"), count("*").alias("copies")
    )
    duplicates = counts.filter(col("copies") > 1)
    return scratch.materialize(
        duplicates.select(struct(_CONTENT_COLUMNS).alias("content"), "first_id")
    )


def _find_orphan_keys(star: Star, dimension: str) -> DataFrame:
    key = primary_key(dimension)
    referenced_keys = star.facts.filter(all_present(key)).select(key).distinct()
    return scratch.materialize(
        referenced_keys.join(star.table(dimension), key, "left_anti")
    )
