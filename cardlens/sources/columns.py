"""Column definitions of a stored table: data types, string length limits and default values."""

from collections.abc import Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, left, length, lit, raise_error, rtrim, when
from pyspark.sql.types import IntegralType, StructField, StructType

from cardlens.functions.text import is_longer_than


@dataclass(frozen=True)
class Columns:
    """A table schema with string length limits and default values.

    ``limits`` are in code points, excluding trailing spaces. ``defaults`` apply to columns that a SQL insert omits.
    """

    schema: StructType
    limits: Mapping[str, int] = field(default_factory=dict)
    defaults: Mapping[str, int] = field(default_factory=dict)

    def definition(self) -> str:
        """Return the column DDL for a ``CREATE TABLE`` statement."""

        def to_ddl(column: StructField) -> str:
            name = column.name
            sql_type = (
                f"VARCHAR({self.limits[name]})"
                if name in self.limits
                else column.dataType.simpleString()
            )
            return f"`{name}` {sql_type}" + (
                f" DEFAULT {self.defaults[name]}" if name in self.defaults else ""
            )

        return ", ".join(map(to_ddl, self.schema))

    def conform(self, df: DataFrame) -> DataFrame:
        """Reorder and cast ``df`` to this schema. As in a SQL insert, a value that does not fit raises an error."""
        if sorted(df.columns) != sorted(self.schema.names):
            raise ValueError(
                f"The table has the columns {self.schema.names}, not {df.columns}"
            )

        def enforce_limit(name: str, limit: int) -> Column:
            length_error = raise_error(lit(f"{name} is limited to {limit} characters"))
            return when(is_longer_than(name, limit), length_error).otherwise(
                left(name, lit(limit))
            )

        return df.withColumns(
            {name: enforce_limit(name, limit) for name, limit in self.limits.items()}
        ).to(self.schema)

    def succeeded_by(self, schema: StructType) -> "Columns":
        """Return the column definitions after an overwrite with rows of ``schema``.

        If the table declares limits or defaults, the retained columns keep their types, limits and defaults.
        """
        if not (self.limits or self.defaults):
            return Columns(schema)
        return Columns(
            StructType(
                [
                    (
                        self.schema[column.name]
                        if column.name in self.schema.names
                        else column
                    )
                    for column in schema
                ]
            ),
            {
                name: limit
                for name, limit in self.limits.items()
                if name in schema.names
            },
            {
                name: value
                for name, value in self.defaults.items()
                if name in schema.names
            },
        )

    def room_needed(self, df: DataFrame) -> list[Column]:
        """Build aggregate expressions over ``df`` that show which columns need widening.

        Each is aliased to its column name: the maximum length for a length-limited string column, or an overflow
        flag for an integer column whose type differs in ``df``.
        """
        common_fields = [column for column in self.schema if column.name in df.columns]
        varchar_names = [
            column.name for column in common_fields if column.name in self.limits
        ]
        integer_fields = [
            column
            for column in common_fields
            if isinstance(column.dataType, IntegralType)
            and column.dataType != df.schema[column.name].dataType
        ]
        return [
            *(F.max(length(rtrim(name))).alias(name) for name in varchar_names),
            *(
                (count(df[c.name].try_cast(c.dataType)) < count(c.name)).alias(c.name)
                for c in integer_fields
            ),
        ]

    def widened_for(
        self, schema: StructType, column_stats: Mapping[str, int | bool | None]
    ) -> "Columns":
        """Return a copy that widens only the length limits and integer types exceeded by rows of ``schema``.

        ``column_stats`` holds the results of the ``room_needed`` aggregates for those rows.
        """
        overflow_names = {
            name
            for name, stat in column_stats.items()
            if stat and name not in self.limits
        }
        fields = [
            schema[column.name] if column.name in overflow_names else column
            for column in self.schema
        ]
        limits = {
            name: max(limit, column_stats.get(name) or 0)
            for name, limit in self.limits.items()
        }
        return replace(self, schema=StructType(fields).toNullable(), limits=limits)
