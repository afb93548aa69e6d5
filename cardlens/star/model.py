"""A container for the four tables of the star schema."""

from collections.abc import Callable, Sequence
from functools import cache, cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from cardlens.operators.joins import HotKeys, skew_aware_join
from cardlens.schema import (
    CUSTOMER_TABLE,
    DATE_TABLE,
    FACT_TABLE,
    MERCHANT_TABLE,
    STAR_SCHEMAS,
)
from cardlens.sources.warehouse import Warehouse

Attributes = Sequence[Column | str]


class Star:
    """The fact table and its three dimensions. Each is loaded by name through ``load_table`` on first use."""

    def __init__(self, load_table: Callable[[str], DataFrame]):
        self.table = cache(load_table)

    @classmethod
    def stored_in(cls, warehouse: Warehouse) -> "Star":
        """Read a consistent snapshot of the star schema from the warehouse.

        Loads write dimension rows before their facts, so reading the fact table first avoids orphaned foreign
        keys. The read is retried if a concurrent refresh publishes new table versions.
        """
        fact_table = warehouse.table(FACT_TABLE)
        initial_path = fact_table.path()
        tables = {name: warehouse.table(name).read() for name in reversed(STAR_SCHEMAS)}
        return (
            cls(tables.__getitem__)
            if fact_table.path() == initial_path
            else cls.stored_in(warehouse)
        )

    @property
    def customers(self) -> DataFrame:
        return self.table(CUSTOMER_TABLE)

    @property
    def merchants(self) -> DataFrame:
        return self.table(MERCHANT_TABLE)

    @property
    def dates(self) -> DataFrame:
        return self.table(DATE_TABLE)

    @property
    def facts(self) -> DataFrame:
        return self.table(FACT_TABLE)

    @cached_property
    def hot_keys(self) -> HotKeys:
        """Skewed foreign key values in the fact table, used for skew-aware joins."""
        return HotKeys(self.facts, spread_by="transaction_id")

    def facts_with(
        self,
        *,
        date: Attributes = (),
        merchant: Attributes = (),
        customer: Attributes = (),
        how: str = "inner"
    ) -> DataFrame:
        """Join the requested dimension attributes onto the facts. ``how='left'`` keeps unmatched facts."""
        df = self.facts
        for table, attributes in (
            (DATE_TABLE, date),
            (MERCHANT_TABLE, merchant),
            (CUSTOMER_TABLE, customer),
        ):
            if attributes:
                join_key = primary_key(table)
                df = skew_aware_join(
                    df,
                    self.table(table).select(join_key, *attributes),
                    join_key,
                    how,
                    self.hot_keys,
                )
        return df

    def dated_facts(self) -> DataFrame:
        """Return the facts that have a non-null timestamp, added as ``full_date``."""
        return self.facts_with(date=["full_date"]).filter(col("full_date").isNotNull())


def primary_key(table: str) -> str:
    """Return the primary key column of a star schema table. The fact table's foreign keys use the same names."""
    return STAR_SCHEMAS[table].names[0]
