"""Read input tables from a data folder.

A data folder is either a ``Warehouse`` location or a folder that holds each table as a Parquet file or folder
named ``<table>.parquet``. It is treated as read-only.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cardlens import schema
from cardlens.sources import files
from cardlens.sources.versions import get_current_version
from cardlens.star.model import Star

# Default as-of date for age calculations in queries on a data folder, fixed so that results are reproducible.
REPORTING_DATE = date(2020, 6, 30)

_SCHEMAS = {
    **schema.STAR_SCHEMAS,
    schema.STAGING_TABLE: schema.STAGING_SCHEMA,
    schema.ARCHIVE_TABLE: schema.ARCHIVE_SCHEMA,
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared columns."""
    if current_version := get_current_version(spark, f"{data_dir}/{name}"):
        return current_version.read(spark).select(_SCHEMAS[name].names)
    path = f"{data_dir}/{name}.parquet"
    if not files.exists(spark, path):
        raise FileNotFoundError(f"There is no table {name} in {data_dir}")
    return spark.read.schema(_SCHEMAS[name]).parquet(path)


def read_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the staging table of imported transactions."""
    return read_table(spark, data_dir, schema.STAGING_TABLE)


def read_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archive of delivered CSV files, one row per line."""
    return read_table(spark, data_dir, schema.ARCHIVE_TABLE)


def read_star(spark: SparkSession, data_dir: str) -> Star:
    """Load the stored star schema lazily. Only the tables that a query uses need to exist."""
    return Star(lambda name: read_table(spark, data_dir, name))
