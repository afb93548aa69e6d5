"""Full refresh of the star schema from staging."""

import logging
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import count, monotonically_increasing_id

from cardlens.functions.row_rules import Rules, fact_rules, passes_rules
from cardlens.operators.joins import HotKeys
from cardlens.quality.staging import rejected_rows
from cardlens.schema import (
    CUSTOMER_TABLE,
    DATE_TABLE,
    FACT_TABLE,
    MERCHANT_TABLE,
    STAR_SCHEMAS,
)
from cardlens.session import run_concurrently
from cardlens.sources import scratch
from cardlens.sources.versions import Version
from cardlens.sources.warehouse import Warehouse
from cardlens.star import dimensions, facts
from cardlens.star.dimensions import DimensionSpec
from cardlens.star.facts import DimensionLookups

REJECTED_ROWS_TABLE = "rejected_rows"

log = logging.getLogger(__name__)


class Grain(NamedTuple):
    """The grain of the customer and merchant dimensions."""

    customers: DimensionSpec
    merchants: DimensionSpec


NATURAL_KEY_GRAIN = Grain(dimensions.CUSTOMERS, dimensions.MERCHANTS)
"""One row per customer and per merchant, and one fact per transaction. Reports expect this grain."""

VERSION_GRAIN = Grain(dimensions.CUSTOMER_VERSIONS, dimensions.MERCHANT_LOCATIONS)
"""One row per customer version and per merchant location, with facts fanning out to each combination."""


class UnpublishedStar:
    """Star table versions that are written but not yet published, with their row counts in ``sizes``."""

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse
        self.sizes: dict[str, int] = {}
        self._versions: dict[str, Version] = {}

    def add(self, table_name: str, df: DataFrame) -> Version:
        """Write ``df`` as the next version of a table, recording its row count during the write."""
        observation = Observation()
        self._versions[table_name] = self.warehouse.table(table_name).draft(
            df.observe(observation, count("*").alias("rows"))
        )
        self.sizes[table_name] = observation.get["rows"]
        return self._versions[table_name]

    def add_dimensions(
        self,
        staging: DataFrame,
        rejected_df: DataFrame,
        grain: Grain = NATURAL_KEY_GRAIN,
    ) -> DimensionLookups:
        """Build the three dimensions from all staging rows, and write ``rejected_df`` to the quarantine table.

        Returns the surrogate key lookups for each spelling variant in staging. Declared columns, including those
        of the fact table, are widened first if the staging values do not fit.
        """
        spark = self.warehouse.spark
        renamed_staging = staging.withColumnRenamed("merchant", "merchant_name")
        self.warehouse.make_room(
            (CUSTOMER_TABLE, MERCHANT_TABLE, FACT_TABLE), renamed_staging
        )

        def write_dimension(
            spec: DimensionSpec, preaggregated_df: DataFrame
        ) -> DataFrame:
            dimension_df = self.add(
                spec.table,
                _with_surrogate_keys(spec.merge(preaggregated_df), spec.id_name),
            ).read(spark)
            return scratch.materialize(spec.ids(preaggregated_df, dimension_df))

        def write_customers_and_merchants() -> DimensionLookups:
            preaggregated_dfs = dimensions.preaggregate_dimensions(staging, grain)
            lookups = run_concurrently(
                spark,
                [
                    partial(write_dimension, *pair)
                    for pair in zip(grain, preaggregated_dfs, strict=True)
                ],
            )
            return DimensionLookups(
                *lookups,
                *(HotKeys(df, counted_in="n_rows") for df in preaggregated_dfs)
            )

        write_dates = partial(
            self.add, DATE_TABLE, dimensions.build_keyed_dates(staging)
        )
        return run_concurrently(
            spark,
            [
                write_customers_and_merchants,
                write_dates,
                partial(self.add, REJECTED_ROWS_TABLE, rejected_df),
            ],
        )[0]

    def publish(self) -> None:
        """Atomically publish the new versions of all tables."""
        self.warehouse.publish(self._versions)


@scratch.scope()
def refresh_star(
    staging: DataFrame,
    warehouse: Warehouse,
    grain: Grain = NATURAL_KEY_GRAIN,
    screen: Rules | None = None,
) -> dict[str, int]:
    """Rebuild all four star tables from ``staging`` and return their row counts.

    The dimensions are written first and the fact table looks up its ids in them, which guarantees referential
    integrity. All tables are then published atomically, so even if a run fails, readers see either the previous
    version or the new one. Staging rows that produce no fact go to ``REJECTED_ROWS_TABLE`` with their reasons.
    Rows that violate a rule in ``screen`` go there too, and are also excluded from the dimensions.
    """
    rejected_df = rejected_rows(staging, {**fact_rules(), **(screen or {})})
    accepted_df = staging.filter(passes_rules(screen)) if screen else staging
    draft = UnpublishedStar(warehouse)
    lookups = draft.add_dimensions(accepted_df, rejected_df, grain)
    draft.add(
        FACT_TABLE,
        _with_surrogate_keys(facts.facts(accepted_df, lookups), "transaction_id"),
    )
    draft.publish()

    row_counts = {name: draft.sizes[name] for name in STAR_SCHEMAS}
    log.info("Refreshed the star in %s: %s", warehouse.namespace, row_counts)
    return row_counts


def _with_surrogate_keys(df: DataFrame, id_column: str) -> DataFrame:
    """Add a unique, positive surrogate key. Allowing gaps avoids an extra pass to count the rows."""
    return df.select((monotonically_increasing_id() + 1).alias(id_column), "*")
