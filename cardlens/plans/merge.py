"""In-place merges into a stored star schema that keep all referenced ids valid.

Each job updates tables atomically, one by one, in an order that preserves referential integrity if it is
interrupted, and assigns the same ids on a retry.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct, when, zeroifnull

from cardlens.functions.exact import money_sum
from cardlens.functions.row_rules import (
    all_present,
    any_of,
    fact_rules,
    trans_num_rules,
    passes_rules,
)
from cardlens.functions.text import folded
from cardlens.operators.joins import skew_aware_join, prefilter_for_join
from cardlens.operators.numbering import get_max_id, with_sequential_ids
from cardlens.operators.spelling import find_unmatched_rows
from cardlens.plans.changing import FILE_COLUMN, apply_row_changes, read_for_update
from cardlens.plans.refresh import REJECTED_ROWS_TABLE
from cardlens.quality.staging import rejected_rows
from cardlens.schema import (
    CUSTOMER_KEY,
    CUSTOMER_TABLE,
    DATE_TABLE,
    FACT_TABLE,
    MERCHANT_KEY,
    MERCHANT_TABLE,
    MONEY,
    STORED_MERCHANT_KEY,
)
from cardlens.session import run_concurrently
from cardlens.sources.scratch import materialize
from cardlens.sources.warehouse import Table, Warehouse
from cardlens.star import changes, dimensions
from cardlens.star.facts import fact_columns, with_existing_dimension_ids
from cardlens.star.model import Star

# Customer attributes that an upsert can update.
UPDATABLE_TEXT_COLUMNS = ["job", "city", "state"]
UPDATABLE_NUMERIC_COLUMNS = ["city_pop"]


def upsert_customers(staging: DataFrame, table: Table) -> DataFrame:
    """Update existing customers with their latest job, city, state and city population, and insert new customers.

    A stored value is kept if the incoming value is null or equal after normalization. Returns every customer after
    the merge with ``stored_id`` (null for inserts) and ``action`` ('inserted', 'updated' or 'kept').
    """
    table.finish_swap()
    stored_df = table.read()
    incoming_df = materialize(changes.get_latest_customers(staging))
    new_customers_df = _assign_surrogate_keys(
        stored_df,
        find_unmatched_rows(incoming_df, stored_df, CUSTOMER_KEY),
        CUSTOMER_KEY,
    )

    join_keys = {f"key_{name}": folded(name) for name in CUSTOMER_KEY}
    updates_df = incoming_df.withColumns(join_keys).select(
        *join_keys,
        struct(*UPDATABLE_TEXT_COLUMNS, *UPDATABLE_NUMERIC_COLUMNS).alias("new"),
    )
    change_flags = {
        **{
            name: _is_changed(folded(f"new.{name}"), folded(name))
            for name in UPDATABLE_TEXT_COLUMNS
        },
        **{
            name: _is_changed(col(f"new.{name}"), col(name))
            for name in UPDATABLE_NUMERIC_COLUMNS
        },
    }
    merged_values = {
        name: when(changed, col(f"new.{name}")).otherwise(col(name))
        for name, changed in change_flags.items()
    }
    existing_df = skew_aware_join(
        stored_df.withColumns(join_keys), updates_df, list(join_keys), "left"
    ).withColumns(
        {**merged_values, "action": _merge_action(any_of(change_flags.values()))}
    )
    inserted_df = new_customers_df.withColumn("action", lit("inserted"))
    merged_df = materialize(
        existing_df.select(*stored_df.columns, "action").unionByName(
            inserted_df, allowMissingColumns=True
        )
    )
    table.make_room(incoming_df)
    table.rewrite(merged_df.drop("action"))
    return _with_stored_id(merged_df, "customer_id")


def merge_facts(staging: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Upsert ``staging`` into the fact table by transaction number.

    Duplicates are resolved by highest fraud label, then amount. Missing customers, merchants and timestamps are
    added to the dimensions first. Invalid rows go to ``REJECTED_ROWS_TABLE``. Inserts go into new files, and
    only files containing an updated fact are rewritten. Returns every stored fact after the merge with
    ``stored_id`` and ``action``, as ``upsert_customers`` does.
    """
    rules = {**fact_rules(), **trans_num_rules()}
    fact_table = warehouse.table(FACT_TABLE)
    valid_df = staging.filter(passes_rules(rules))
    stored_df = read_for_update(fact_table)
    deduplicated_df, max_stored_id, *_ = run_concurrently(
        warehouse.spark,
        [
            lambda: materialize(_deduplicate_transactions(valid_df, stored_df)),
            lambda: get_max_id(stored_df, "transaction_id"),
            lambda: warehouse.table(REJECTED_ROWS_TABLE).replace(
                rejected_rows(staging, rules)
            ),
            lambda: add_missing_members(valid_df, warehouse),
        ],
    )
    updates_df, inserts_df = run_concurrently(
        warehouse.spark,
        [
            lambda: _find_fact_updates(stored_df, deduplicated_df.filter("is_stored")),
            lambda: _build_new_facts(
                Star.stored_in(warehouse),
                deduplicated_df.filter("NOT is_stored"),
                max_stored_id,
            ),
        ],
    )
    apply_row_changes(
        fact_table,
        updates_df.drop(FILE_COLUMN).unionByName(inserts_df, allowMissingColumns=True),
        replaced=updates_df,
    )

    merged_df = fact_table.read()
    update_flags_df = updates_df.select("transaction_id", lit(True).alias("corrected"))
    action = when(col("transaction_id") > max_stored_id, "inserted").otherwise(
        _merge_action(col("corrected"))
    )
    result_df = merged_df.join(update_flags_df, "transaction_id", "left").select(
        *merged_df.columns, action.alias("action")
    )
    return _with_stored_id(result_df, "transaction_id")


def add_missing_members(staging: DataFrame, warehouse: Warehouse) -> None:
    """Insert the customers, merchants and timestamps in ``staging`` that are missing from the stored dimensions."""

    def insert_missing(
        table_name: str,
        members: DataFrame,
        key: list[str],
        assign_keys: Callable = _assign_surrogate_keys,
    ) -> None:
        table = warehouse.table(table_name)
        stored_df = read_for_update(table)
        missing_df = materialize(find_unmatched_rows(members, stored_df, key))
        if not missing_df.isEmpty():
            apply_row_changes(table, assign_keys(stored_df, missing_df, key))

    customers_df, merchants_df = dimensions.preaggregate_dimensions(
        staging, [dimensions.CUSTOMERS, dimensions.MERCHANTS]
    )
    run_concurrently(
        warehouse.spark,
        [
            lambda: insert_missing(
                CUSTOMER_TABLE, dimensions.CUSTOMERS.merge(customers_df), CUSTOMER_KEY
            ),
            lambda: insert_missing(
                MERCHANT_TABLE,
                dimensions.MERCHANTS.merge(merchants_df),
                STORED_MERCHANT_KEY,
            ),
            lambda: insert_missing(
                DATE_TABLE, dimensions.dates(staging), ["full_date"], _assign_date_keys
            ),
        ],
    )


def merge_duplicate_customers(customer_table: Table, fact_table: Table) -> DataFrame:
    """Deduplicate customers, keeping the smallest id of each and remapping facts to it.

    The fact table is rewritten first, so it never references a deleted id. Returns one row per deleted id with
    its ``surviving_id`` and the count and revenue of the remapped facts.
    """
    customers_df = customer_table.read()
    facts_df = fact_table.read()
    duplicates_df = materialize(changes.find_duplicate_customers(customers_df))
    if not duplicates_df.isEmpty():
        remapped_df = skew_aware_join(
            facts_df, duplicates_df, "customer_id", "left"
        ).withColumn("customer_id", coalesce("surviving_id", "customer_id"))
        fact_table.rewrite(remapped_df.select(facts_df.columns))
        customer_table.rewrite(
            customers_df.join(duplicates_df, "customer_id", "left_anti")
        )

    totals_df = facts_df.groupBy("customer_id").agg(
        count("*").alias("txns"), money_sum("amount").alias("revenue")
    )
    return duplicates_df.join(totals_df, "customer_id", "left").select(
        *duplicates_df.columns,
        zeroifnull("txns").alias("moved_txns"),
        zeroifnull("revenue").cast(MONEY).alias("moved_revenue"),
    )


def _deduplicate_transactions(valid_df: DataFrame, stored: DataFrame) -> DataFrame:
    """Keep the top-ranked row per transaction number, with ``is_stored`` flagging numbers already in the fact table."""
    top_row = F.max(
        struct("is_fraud", "amt", "trans_datetime", *CUSTOMER_KEY, *MERCHANT_KEY)
    ).alias("best")
    existing_keys_df = (
        prefilter_for_join(stored.select("trans_num"), valid_df, ["trans_num"])
        .groupBy("trans_num")
        .count()
    )
    joined_df = (
        valid_df.groupBy("trans_num")
        .agg(top_row)
        .join(existing_keys_df, "trans_num", "left")
    )
    return joined_df.select(
        "trans_num", "best.*", all_present("count").alias("is_stored")
    )


def _find_fact_updates(stored: DataFrame, matched_df: DataFrame) -> DataFrame:
    """Return the facts whose amount or fraud label changed, with the new values.

    ``matched_df`` is usually small. Materializing it gives Spark its size, which avoids shuffling the fact table.
    """
    incoming_df = materialize(
        matched_df.select(
            "trans_num", struct(col("amt").alias("amount"), "is_fraud").alias("new")
        )
    )
    is_unchanged = col("new.amount").eqNullSafe(col("amount")) & col(
        "new.is_fraud"
    ).eqNullSafe(col("is_fraud"))
    changed_df = skew_aware_join(stored, incoming_df, "trans_num").filter(~is_unchanged)
    return materialize(
        changed_df.select(*stored.drop("amount", "is_fraud").columns, "new.*")
    )


def _build_new_facts(
    star: Star, unmatched_df: DataFrame, max_stored_id: int
) -> DataFrame:
    return with_sequential_ids(
        with_existing_dimension_ids(unmatched_df, star).select(fact_columns()),
        "transaction_id",
        ["trans_num"],
        max_stored_id,
    )


def _assign_surrogate_keys(
    stored: DataFrame, members: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Assign sequential ids to new dimension rows in ``key`` order, starting after the largest stored id."""
    id_col = stored.columns[0]
    return with_sequential_ids(members, id_col, key, above=get_max_id(stored, id_col))


def _assign_date_keys(
    stored: DataFrame, seconds: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Assign new timestamps their ``date_key``, or sequential ids if any collides in an externally built dimension."""
    keyed_df = seconds.select(dimensions.date_key(col("full_date")), "*")
    return (
        keyed_df
        if stored.join(keyed_df, "date_id", "left_semi").isEmpty()
        else _assign_surrogate_keys(stored, seconds, key)
    )


def _is_changed(new_value: Column, current_value: Column) -> Column:
    return new_value.isNotNull() & ~new_value.eqNullSafe(current_value)


def _merge_action(changed: Column) -> Column:
    return when(changed, "updated").otherwise("kept")


def _with_stored_id(df: DataFrame, id_col: str) -> DataFrame:
    return df.withColumn("stored_id", when(col("action") != "inserted", col(id_col)))
