"""Moving old facts from the live star schema to an archive star schema."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, col, count, lit, struct, when

from cardlens.operators.joins import HotKeys, skew_aware_join, union_all
from cardlens.plans.changing import FILE_COLUMN, apply_row_changes, read_for_update
from cardlens.schema import DATE_TABLE, DIMENSION_TABLES, FACT_TABLE, STAR_SCHEMAS
from cardlens.session import run_concurrently
from cardlens.sources import scratch
from cardlens.sources.warehouse import Table, Warehouse
from cardlens.star.model import primary_key


@scratch.scope()
def archive_facts(live: Warehouse, archive: Warehouse, cutoff: datetime) -> None:
    """Move facts dated before ``cutoff`` to ``archive``, along with the dimension rows they reference.

    Ids and values are preserved. A dimension row is deleted from ``live`` only if archived facts reference it and
    no live fact does. Rows are copied before they are deleted, so an interrupted run is safe to retry. If the
    archive has different facts with the same ids, e.g. after a refresh, nothing is moved; use a new archive.
    """
    spark = live.spark
    fact_table = live.table(FACT_TABLE)
    facts_df = read_for_update(fact_table)
    dates_df = read_for_update(live.table(DATE_TABLE))
    old_dates_df = dates_df.filter(
        col("full_date") < lit(str(cutoff)).cast("timestamp_ntz")
    ).select("date_id")
    old_facts_df = scratch.materialize(
        skew_aware_join(
            facts_df,
            old_dates_df,
            "date_id",
            "left_semi",
            HotKeys(facts_df, "transaction_id"),
        )
    )
    status_df = scratch.materialize(
        _with_archive_status(archive, FACT_TABLE, old_facts_df)
    )
    if not status_df.filter(~col("is_held")).isEmpty():
        raise ValueError(
            f"{archive.namespace} holds other facts under the ids that are to be archived"
        )

    def copy_dimension_rows(table_name: str) -> None:
        referenced_df = _filter_referenced(
            read_for_update(live.table(table_name)),
            old_facts_df,
            primary_key(table_name),
        )
        _insert_missing_rows(
            archive.table(table_name),
            scratch.materialize(
                _with_archive_status(archive, table_name, referenced_df)
            ),
        )

    def delete_unused_dimension_rows(table_name: str) -> None:
        key = primary_key(table_name)
        table = live.table(table_name)
        archived_df = _filter_referenced(
            read_for_update(table), archive.table(FACT_TABLE).read(), key
        )
        unused_df = archived_df.join(
            fact_table.read().select(key).distinct(), key, "left_anti"
        )
        _delete_rows(
            table,
            scratch.materialize(
                _with_archive_status(archive, table_name, unused_df).filter("is_held")
            ),
        )

    run_concurrently(
        spark,
        [partial(copy_dimension_rows, table_name) for table_name in DIMENSION_TABLES],
    )
    _insert_missing_rows(archive.table(FACT_TABLE), status_df)
    _delete_rows(fact_table, old_facts_df)
    run_concurrently(
        spark,
        [
            partial(delete_unused_dimension_rows, table_name)
            for table_name in DIMENSION_TABLES
        ],
    )


def get_row_locations(live: Warehouse, archive: Warehouse) -> DataFrame:
    """Return the ``place`` ('live', 'archive' or 'both') of each ``row_id`` in each star schema table."""

    def read_row_ids(location: str, warehouse: Warehouse, table_name: str) -> DataFrame:
        columns = (
            lit(table_name).alias("table_name"),
            col(primary_key(table_name)).alias("row_id"),
            lit(location).alias("place"),
        )
        return warehouse.table(table_name).read().select(*columns)

    row_ids_df = union_all(
        read_row_ids(*source, table_name)
        for source in (("live", live), ("archive", archive))
        for table_name in STAR_SCHEMAS
    )
    location = (
        when(count("*") > 1, "both")
        .when(bool_or(col("place") == "live"), "live")
        .otherwise("archive")
    )
    return row_ids_df.groupBy("table_name", "row_id").agg(location.alias("place"))


def _filter_referenced(
    dimension_df: DataFrame, facts_df: DataFrame, key: str
) -> DataFrame:
    return dimension_df.join(facts_df.select(key).distinct(), key, "left_semi")


def _with_archive_status(
    archive: Warehouse, table_name: str, df: DataFrame
) -> DataFrame:
    """Add ``is_held``: true if the row is archived, false if a different archived row has its id, otherwise null."""
    key = primary_key(table_name)
    columns = STAR_SCHEMAS[table_name].names
    archived_df = read_for_update(
        archive.table(table_name).create(df.select(columns).schema)
    )
    joined_df = df.join(
        archived_df.select(key, struct(columns).alias("held")), key, "left"
    )
    return joined_df.select(
        *columns, FILE_COLUMN, (struct(columns) == col("held")).alias("is_held")
    )


def _insert_missing_rows(table: Table, status_df: DataFrame) -> None:
    apply_row_changes(
        table, status_df.filter(col("is_held").isNull()).drop(FILE_COLUMN, "is_held")
    )


def _delete_rows(table: Table, df: DataFrame) -> None:
    apply_row_changes(table, table.read().limit(0), replaced=df)
