"""Copy-on-write row changes for large star schema tables, rewriting only the affected files."""

from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from cardlens.sources.warehouse import Table

FILE_COLUMN = "_file"


def read_for_update(table: Table) -> DataFrame:
    """Read ``table`` with each row's file path in ``FILE_COLUMN``, after completing any interrupted file swap."""
    table.finish_swap()
    return table.read().withColumn(FILE_COLUMN, col("_metadata.file_path"))


def apply_row_changes(
    table: Table, added_df: DataFrame, replaced: DataFrame | None = None
) -> None:
    """Delete the ``replaced`` rows, which must come from ``read_for_update``, and insert ``added_df``.

    The table's first column is the row key. Both inputs are read more than once, so materialize them first.
    Columns missing from ``added_df`` are set to null, and column types it overflows are widened. Nothing is written
    if there are no changes. Only file paths are collected, never more than Spark's own file listing for the table.
    """
    affected_files = (
        []
        if replaced is None
        else [
            unquote(path)
            for (path,) in replaced.select(FILE_COLUMN).distinct().collect()
        ]
    )
    if not affected_files and added_df.isEmpty():
        return
    table.make_room(added_df)
    retained_df = table.version().read(table.spark, affected_files)
    if affected_files:
        retained_df = retained_df.join(replaced, retained_df.columns[0], "left_anti")
    table.swap(
        affected_files, retained_df.unionByName(added_df, allowMissingColumns=True)
    )
