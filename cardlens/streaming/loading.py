"""Streaming ingestion of CSV files into staging, and of staging rows into the star schema."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from cardlens.functions.row_rules import fact_rules, passes_rules
from cardlens.operators.numbering import get_max_id, with_unique_ids
from cardlens.plans.imports import REJECTED_LINES_TABLE
from cardlens.plans.refresh import REJECTED_ROWS_TABLE
from cardlens.quality.staging import rejected_rows
from cardlens.schema import DATE_TABLE, FACT_TABLE, STAGING_TABLE
from cardlens.session import run_concurrently
from cardlens.sources.deliveries import validate_lines
from cardlens.sources.scratch import cached, materialize
from cardlens.sources.warehouse import Table, Warehouse
from cardlens.star import dimensions
from cardlens.star.dimensions import DimensionSpec
from cardlens.star.facts import DimensionLookups, facts
from cardlens.streaming.sinks import (
    EventTimePartitioning,
    list_batch_ids_before,
    read_previous_batches,
    read_partitions,
    start_stream,
    write_batch,
)


def import_deliveries(
    lines: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Ingest each file from ``watch_deliveries`` exactly once, using the batch import's rules and target tables."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        validated = validate_lines(batch_df)
        run_concurrently(
            warehouse.spark,
            [
                lambda: write_batch(
                    warehouse.table(STAGING_TABLE), validated.loaded, batch_id
                ),
                lambda: write_batch(
                    warehouse.table(REJECTED_LINES_TABLE), validated.rejected, batch_id
                ),
            ],
        )

    return start_stream(
        lines, process_batch, warehouse.job_folder("import_deliveries"), every
    )


def load_star(
    staging: DataFrame,
    warehouse: Warehouse,
    every: str | None = None,
    periods: EventTimePartitioning = EventTimePartitioning(),
) -> StreamingQuery:
    """Incrementally load an initially empty star schema from a stream of staging rows.

    Each customer, merchant and timestamp gets its surrogate key and attributes in the first batch that contains
    it, before that batch's facts are written. Rows that fail the fact rules go to ``REJECTED_ROWS_TABLE``. The
    date dimension grows with the fact table, so a batch reads only the partitions (``periods``) its rows fall in.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            _load_batch(batch_df, warehouse, batch_id, periods)

    return start_stream(
        staging, process_batch, warehouse.job_folder("load_star"), every
    )


def _load_batch(
    batch_df: DataFrame,
    warehouse: Warehouse,
    batch_id: int,
    periods: EventTimePartitioning,
) -> None:
    valid_df = batch_df.filter(passes_rules(fact_rules()))
    rejected_df = rejected_rows(batch_df, fact_rules())
    customer_ids_df, merchant_ids_df, *_ = run_concurrently(
        warehouse.spark,
        [
            partial(
                _insert_dimension_members,
                dimensions.CUSTOMERS,
                valid_df,
                warehouse,
                batch_id,
            ),
            partial(
                _insert_dimension_members,
                dimensions.MERCHANTS,
                valid_df,
                warehouse,
                batch_id,
            ),
            partial(
                _insert_dates, valid_df, warehouse.table(DATE_TABLE), batch_id, periods
            ),
            partial(
                write_batch, warehouse.table(REJECTED_ROWS_TABLE), rejected_df, batch_id
            ),
        ],
    )
    new_facts_df = facts(batch_df, DimensionLookups(customer_ids_df, merchant_ids_df))
    _write_with_surrogate_keys(
        warehouse.table(FACT_TABLE), new_facts_df, "transaction_id", batch_id
    )


def _insert_dimension_members(
    dimension: DimensionSpec, usable: DataFrame, warehouse: Warehouse, batch_id: int
) -> DataFrame:
    """Insert new dimension members and return the surrogate key for each spelling variant in the batch.

    The batch side of each join is materialized, so Spark can tell when it is small and scan the dimension
    without shuffling it.
    """
    table = warehouse.table(dimension.table)
    new_members_df = batch_members_df = materialize(dimension.condense(usable))
    if list_batch_ids_before(table, batch_id):
        new_members_df = batch_members_df.join(
            dimension.ids(batch_members_df, read_previous_batches(table, batch_id)),
            dimension.key,
            "left_anti",
        )
    _write_with_surrogate_keys(
        table, dimension.merge(new_members_df), dimension.id_name, batch_id
    )
    return materialize(dimension.ids(batch_members_df, table.read()))


def _insert_dates(
    usable: DataFrame, table: Table, batch_id: int, periods: EventTimePartitioning
) -> None:
    event_time = col("full_date")
    dates_df = dimensions.build_keyed_dates(usable).select("*", periods.of(event_time))
    if table.exists():
        batch_dates_df = materialize(dates_df)
        existing_df = read_previous_batches(
            table, batch_id, periods.around(batch_dates_df, event_time)
        )
        dates_df = batch_dates_df.join(
            existing_df.join(batch_dates_df, "date_id", "left_semi"),
            "date_id",
            "left_anti",
        )
    write_batch(table, dates_df, batch_id)


def _write_with_surrogate_keys(
    table: Table, df: DataFrame, id_column: str, batch_id: int
) -> None:
    """Write ``df`` with ids above those of earlier batches. Ids only increase, so the latest batch holds the max."""
    previous_batch_ids = list_batch_ids_before(table, batch_id)
    max_id = (
        get_max_id(read_partitions(table, previous_batch_ids[-1:]), id_column)
        if previous_batch_ids
        else 0
    )
    write_batch(table, with_unique_ids(df, id_column, max_id), batch_id)
