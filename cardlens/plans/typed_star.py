"""The star schema as typed catalog tables, with length limits and defaults enforced on every insert, including SQL."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, get, inline, lit, struct
from pyspark.sql.types import DataType, NumericType, StringType, StructField

from cardlens.functions.row_rules import (
    all_present,
    exceeds_length_limit,
    typed_star_rules,
)
from cardlens.operators.joins import union_all
from cardlens.operators.spelling import distinct_texts
from cardlens.plans.refresh import NATURAL_KEY_GRAIN, Grain, refresh_star
from cardlens.schema import COLUMN_DEFAULTS, STAR_SCHEMAS, TEXT_LIMITS
from cardlens.session import run_concurrently
from cardlens.sources.columns import Columns
from cardlens.sources.warehouse import Warehouse
from cardlens.star.model import Star

# Field metadata keys where Spark stores a catalog column's declared VARCHAR type and default value.
_TYPE_METADATA_KEY = "__CHAR_VARCHAR_TYPE_STRING"
_DEFAULT_METADATA_KEY = "CURRENT_DEFAULT"

_TOTAL_TYPE = "decimal(38,6)"


def create_star_schema(warehouse: Warehouse) -> None:
    """Create the four star tables if they do not exist. Existing tables keep their rows."""
    for name, schema in STAR_SCHEMAS.items():
        limits = {
            column: limit
            for column, limit in TEXT_LIMITS.items()
            if column in schema.names
        }
        defaults = {
            column: value
            for column, value in COLUMN_DEFAULTS.items()
            if column in schema.names
        }
        warehouse.table(name).create(Columns(schema, limits, defaults))


def load_declared_star(
    staging: DataFrame, warehouse: Warehouse, grain: Grain = NATURAL_KEY_GRAIN
) -> dict[str, int]:
    """Reload the typed tables, creating them if needed, from the staging rows that conform to the declared schemas.

    Other rows are quarantined, whereas a plain refresh would widen columns to fit them. Returns the row counts.
    """
    create_star_schema(warehouse)
    label = col("is_fraud")
    rules = {
        **typed_star_rules(),
        "bad_label": label.isNotNull() & label.try_cast("tinyint").isNull(),
    }
    return refresh_star(staging, warehouse, grain, screen=rules)


def insert_rows(warehouse: Warehouse, name: str, rows: DataFrame) -> int:
    """Insert ``rows`` by column name, cast to the declared types; omitted columns take their defaults.

    Rows that exceed a length limit are quarantined, untruncated, in ``<name>_too_long``. Returns their count.
    """
    is_too_long = exceeds_length_limit(rows.columns)
    insert_sql = (
        f"INSERT INTO {warehouse.table(name).name} BY NAME SELECT * FROM {{rows}}"
    )
    warehouse.spark.sql(insert_sql, rows=rows.filter(~is_too_long))
    return warehouse.table(f"{name}_too_long").append(
        rows.filter(is_too_long).to(STAR_SCHEMAS[name])
    )


def insert_star(warehouse: Warehouse, star: Star) -> None:
    """Run ``insert_rows`` concurrently for all four star tables."""
    run_concurrently(
        warehouse.spark,
        [
            partial(insert_rows, warehouse, name, star.table(name))
            for name in STAR_SCHEMAS
        ],
    )


def describe_star(warehouse: Warehouse) -> DataFrame:
    """Return one row per column with its catalog position, type, length limit and default, its row counts and total.

    ``total`` is computed only for numeric columns that are not ids.
    """
    return union_all(
        _describe_table(name, df)
        for name, df in _read_catalog_tables(warehouse).items()
    )


def count_distinct_values(warehouse: Warehouse) -> DataFrame:
    """Return ``distinct_values`` for each column with non-null values, counting spelling variants as one value.

    Values are hashed in their native type, which avoids the slow string collation for ids, amounts and timestamps.
    """
    tables = _read_catalog_tables(warehouse)
    columns = [(name, field) for name, df in tables.items() for field in df.schema]

    def deduplicate_values(data_type: DataType) -> DataFrame:
        values_df = union_all(
            tables[name].select(
                lit(column_no).alias("column_no"), col(field.name).alias("value")
            )
            for column_no, (name, field) in enumerate(columns)
            if field.dataType == data_type
        ).filter(all_present("value"))
        distinct_df = (
            distinct_texts(values_df, "value", "column_no")
            if isinstance(data_type, StringType)
            else values_df.distinct()
        )
        return distinct_df.select("column_no")

    data_types = dict.fromkeys(field.dataType for _, field in columns)
    counts = (
        union_all(map(deduplicate_values, data_types))
        .groupBy("column_no")
        .agg(count("*").alias("distinct_values"))
    )
    return counts.select(
        get(lit([name for name, _ in columns]), "column_no").alias("table_name"),
        get(lit([field.name for _, field in columns]), "column_no").alias(
            "column_name"
        ),
        "distinct_values",
    )


def _read_catalog_tables(warehouse: Warehouse) -> dict[str, DataFrame]:
    return {
        name: warehouse.spark.table(warehouse.table(name).name) for name in STAR_SCHEMAS
    }


def _describe_table(name: str, df: DataFrame) -> DataFrame:
    def describe_column(position: int, field: StructField) -> Column:
        max_length = (
            field.metadata.get(_TYPE_METADATA_KEY, "")
            .removeprefix("varchar(")
            .removesuffix(")")
        )
        is_summable = isinstance(
            field.dataType, NumericType
        ) and not field.name.endswith("_id")
        return struct(
            lit(name).alias("table_name"),
            lit(field.name).alias("column_name"),
            lit(position).alias("position"),
            lit(field.dataType.simpleString()).alias("data_type"),
            lit(max_length).try_cast("int").alias("max_length"),
            lit(field.metadata.get(_DEFAULT_METADATA_KEY))
            .try_cast("int")
            .alias("default_value"),
            count("*").alias("n_rows"),
            count(field.name).alias("non_null_rows"),
            F.sum(
                col(field.name).cast(_TOTAL_TYPE)
                if is_summable
                else lit(None).cast(_TOTAL_TYPE)
            ).alias("total"),
        )

    column_stats = [
        describe_column(position, field)
        for position, field in enumerate(df.schema, start=1)
    ]
    return df.agg(array(*column_stats).alias("columns")).select(inline("columns"))
