"""Registering warehouse tables for ad hoc SQL queries."""

from pyspark.sql import DataFrame

from cardlens.functions.text import folded
from cardlens.sources.warehouse import Warehouse
from cardlens.streaming.monitors import get_existing_monitor_tables


def register_sql_tables(warehouse: Warehouse) -> None:
    """Register every warehouse table for ``spark.sql`` in this session, under two names.

    ``<namespace>.<table>`` is the stored table, which uses binary string comparison. The unqualified ``<table>``
    is a temp view whose string comparisons ignore case, accents and trailing spaces, as the reports do.
    """
    for table in [*warehouse.tables(), *get_existing_monitor_tables(warehouse)]:
        table.register()
        view_name = table.name.removeprefix(f"{warehouse.namespace}.")
        _with_normalized_text(
            warehouse.spark.table(table.name)
        ).createOrReplaceTempView(view_name)


def _with_normalized_text(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: folded(name) for name, dtype in df.dtypes if dtype == "string"}
    )
