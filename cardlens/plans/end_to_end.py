"""End-to-end pipelines that start from a directory of CSV deliveries."""

from datetime import date

from pyspark.sql import DataFrame

from cardlens.plans.imports import REJECTED_LINES_TABLE, import_deliveries
from cardlens.plans.publish import publish_reports
from cardlens.plans.refresh import VERSION_GRAIN, REJECTED_ROWS_TABLE, refresh_star
from cardlens.quality.star import BrokenStarError, require_valid_keys, row_counts
from cardlens.schema import FACT_TABLE, STAGING_TABLE, STAR_SCHEMAS
from cardlens.sources.warehouse import Warehouse
from cardlens.star.model import Star


def run_reporting_pipeline(
    source: str, warehouse: Warehouse, as_of: date | None = None
) -> dict[str, DataFrame]:
    """Import ``source``, rebuild the star schema from all of staging, validate it and publish the standard reports.

    Reports are published only if all key checks pass and every staging row is either loaded or quarantined.
    """
    staging_df = _import_to_staging(source, warehouse)
    fact_count = refresh_star(staging_df, warehouse)[FACT_TABLE]

    star = Star.stored_in(warehouse)
    require_valid_keys(star)
    staging_count = staging_df.count()
    rejected_count = warehouse.table(REJECTED_ROWS_TABLE).read().count()
    if fact_count + rejected_count != staging_count:
        raise BrokenStarError(
            f"{staging_count} staging rows became {fact_count} facts and {rejected_count} rejected rows"
        )
    return publish_reports(star, warehouse, as_of)


def run_versioned_star_pipeline(source: str, warehouse: Warehouse) -> DataFrame:
    """Import ``source`` and build the star schema at the grain of customer versions and merchant locations.

    Returns the row counts of the staging table and the four star schema tables.
    """
    refresh_star(_import_to_staging(source, warehouse), warehouse, VERSION_GRAIN)
    return row_counts(
        {name: warehouse.table(name).read() for name in [STAGING_TABLE, *STAR_SCHEMAS]}
    )


def _import_to_staging(source: str, warehouse: Warehouse) -> DataFrame:
    staging_table = warehouse.table(STAGING_TABLE)
    import_deliveries(source, staging_table, warehouse.table(REJECTED_LINES_TABLE))
    return staging_table.read()
