"""Demo runs of the batch jobs: each reads a data folder, writes to a temporary warehouse and returns the result.

To persist the tables, call the job directly with your own ``Warehouse``, or use the command line.
"""

from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, explode, zeroifnull

from cardlens.functions.exact import money_sum
from cardlens.functions.risk import fraud_loss
from cardlens.plans import (
    archiving,
    corrections,
    end_to_end,
    imports,
    merge,
    publish,
    refresh,
    repair,
    typed_star,
)
from cardlens.plans.batch_load import BatchLoad
from cardlens.plans.monthly_summary import MonthlySummary
from cardlens.schema import (
    CUSTOMER_TABLE,
    FACT_TABLE,
    STAGING_SCHEMA,
    STAGING_TABLE,
    STAR_SCHEMAS,
)
from cardlens.session import run_concurrently
from cardlens.sources import scratch
from cardlens.sources.deliveries import restore_files
from cardlens.sources.folder import (
    REPORTING_DATE,
    read_archive,
    read_staging,
    read_star,
    read_table,
)
from cardlens.sources.warehouse import Warehouse
from cardlens.star.model import Star

ARCHIVE_CUTOFF = datetime(2019, 1, 1)

_FACT_VALUE_COLUMNS = ["transaction_id", "trans_num", "amount", "is_fraud"]
_CUSTOMER_KEY_COLUMNS = ["first_name", "last_name", "street"]


def import_csv_to_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the archived deliveries, as CSV files, into an empty staging table.

    Returns the staging table, one row per loaded line. A file needs a 23-field header, and a line must be well
    formed with plain numbers that fit their types. Everything else is quarantined, since guessing at monetary
    data would corrupt every report. Text is not normalized and rows are not deduplicated.
    """
    warehouse = Warehouse.temporary(spark)
    staging = warehouse.table(STAGING_TABLE)
    quarantine = warehouse.table(imports.REJECTED_LINES_TABLE)
    imports.import_deliveries(
        _restore_delivery_files(spark, data_dir), staging, quarantine
    )
    return staging.read().select(STAGING_SCHEMA.names)


def import_and_build_distinct_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the CSV files and build the star schema that keeps every customer version and merchant location.

    This grain shows how attributes vary, but causes fan-out: a transaction is repeated for every version of its
    customer and every location of its merchant. Returns the row counts of staging and the four star tables.
    """
    return end_to_end.run_versioned_star_pipeline(
        _restore_delivery_files(spark, data_dir), Warehouse.temporary(spark)
    )


def csv_to_reports(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Run the pipeline from CSV files to published reports and return the fraud-by-category report.

    This is the full nightly run. The twenty reports are published only if the star schema's key constraints hold
    and every staging row is either loaded as a fact or quarantined.
    """
    reports = end_to_end.run_reporting_pipeline(
        _restore_delivery_files(spark, data_dir), Warehouse.temporary(spark), as_of
    )
    return reports["fraud_by_category"]


def create_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the typed star tables, insert the data folder's star tables, and describe the stored columns.

    The tables declare length limits and defaults, so these also apply to later inserts. Rows that exceed a length
    limit are quarantined. Returns each column's position, length limit, default and non-null count.
    """
    warehouse = Warehouse.temporary(spark)
    typed_star.create_star_schema(warehouse)
    typed_star.insert_star(warehouse, read_star(spark, data_dir))
    return typed_star.describe_star(warehouse).drop("data_type", "total")


def load_declared_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the typed star tables and reload them from the staging rows that conform to their schemas.

    The tables keep their types, length limits and defaults, so these still apply to later inserts. Returns that
    metadata with each column's row count, distinct count and total.
    """
    warehouse = Warehouse.temporary(spark)
    typed_star.load_declared_star(read_staging(spark, data_dir), warehouse)
    column_stats = typed_star.describe_star(warehouse).drop("position")
    with_distinct_counts = column_stats.join(
        typed_star.count_distinct_values(warehouse),
        ["table_name", "column_name"],
        "left",
    )
    distinct_values = zeroifnull("distinct_values").alias("distinct_values")
    return with_distinct_counts.select(
        *column_stats.drop("total").columns, distinct_values, "total"
    )


def refresh_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the star schema from staging and return the facts joined to their dimensions.

    A full refresh replaces all four tables, so it is safe to rerun. Every staging row with a complete customer,
    merchant and timestamp produces exactly one fact; the others are quarantined.
    """
    warehouse = Warehouse.temporary(spark)
    refresh.refresh_star(read_staging(spark, data_dir), warehouse)
    date_cols = ["full_date", "weekday"]
    customer_cols = [*_CUSTOMER_KEY_COLUMNS, "job"]
    merchant_cols = ["merchant_name", "category", "merch_lat"]
    facts = Star.stored_in(warehouse).facts_with(
        date=date_cols, customer=customer_cols, merchant=merchant_cols
    )
    return facts.select(
        *_FACT_VALUE_COLUMNS, *date_cols, *customer_cols, *merchant_cols
    )


def fact_batch_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the fact table in batches and report on each batch.

    Staging is split into batches of 50,000 rows in transaction-number order, each written as a unit, so that
    progress can be audited. Returns each batch's transaction number range, fact count and revenue.
    """
    load = BatchLoad(Warehouse.temporary(spark))
    load.run(read_staging(spark, data_dir))
    return load.report()


def fact_load_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interrupt a batch load halfway, with one extra batch written but not marked complete, then resume it.

    This simulates failure recovery: the second load uses only persisted state, keeps the completed batches and
    overwrites the incomplete one. Returns the stored facts, which match those of an uninterrupted load.
    """
    warehouse = Warehouse.temporary(spark)
    staging = read_staging(spark, data_dir)
    interrupted_load = BatchLoad(warehouse)
    completed_batches = interrupted_load.prepare(staging) // 2
    interrupted_load.write_batches(1, completed_batches + 1)
    interrupted_load.mark_complete(completed_batches)

    resumed_load = BatchLoad(warehouse)
    resumed_load.run(staging)
    return (
        resumed_load.star()
        .facts_with(date=["full_date"])
        .select(*_FACT_VALUE_COLUMNS, "full_date")
    )


def upsert_dim_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the customers in staging into a copy of the customer dimension.

    Existing customers get their latest job, city, state and city population and keep their ids, so existing facts
    stay valid. Returns every customer with its action: 'inserted', 'updated' or 'kept'.
    """
    table = _copy_to_temp_warehouse(spark, data_dir, CUSTOMER_TABLE).table(
        CUSTOMER_TABLE
    )
    merged = merge.upsert_customers(read_staging(spark, data_dir), table)
    return merged.select(
        "customer_id",
        "stored_id",
        *_CUSTOMER_KEY_COLUMNS,
        "job",
        "city",
        "state",
        "city_pop",
        "action"
    )


def merge_fact_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge staging into a copy of the star schema.

    This is the incremental load: missing dimension rows are added first, then redelivered transactions update their
    amount and label and new ones are inserted. Returns every fact with its action: 'inserted', 'updated' or 'kept'.
    """
    merged = merge.merge_facts(
        read_staging(spark, data_dir),
        _copy_to_temp_warehouse(spark, data_dir, *STAR_SCHEMAS),
    )
    return merged.select(
        "transaction_id",
        "stored_id",
        "trans_num",
        "amount",
        col("is_fraud").cast("int"),
        "action",
    )


def merge_duplicate_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge customers that have multiple ids, in a copy of the customer dimension and the fact table.

    A duplicate id splits one person's spending in every customer report. Returns each removed id with its
    surviving id and the transaction count and revenue reassigned to it.
    """
    warehouse = _copy_to_temp_warehouse(spark, data_dir, CUSTOMER_TABLE, FACT_TABLE)
    return merge.merge_duplicate_customers(
        warehouse.table(CUSTOMER_TABLE), warehouse.table(FACT_TABLE)
    )


def repair_fact_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair a copy of the fact table and return the affected transaction count and amounts per fault reason.

    Duplicate facts inflate revenue and are removed. Orphan foreign keys fail the constraint check and are set to
    null. A fact with several faults is counted under each reason.
    """
    faulty_facts = repair.repair_facts(
        _copy_to_temp_warehouse(spark, data_dir, *STAR_SCHEMAS)
    )
    by_reason = faulty_facts.withColumn("reason", explode("reasons")).groupBy("reason")
    return by_reason.agg(
        count("*").alias("txns"), money_sum("amount").alias("revenue"), fraud_loss()
    )


def archive_old_facts(
    spark: SparkSession, data_dir: str, cutoff: datetime = ARCHIVE_CUTOFF
) -> DataFrame:
    """Archive the facts before ``cutoff`` from a copy of the star schema and return each row's location.

    Daily reports then scan only recent years, while the archive is a self-contained star schema. A dimension row
    referenced by both live and archived facts is reported as 'both'.
    """
    live = _copy_to_temp_warehouse(spark, data_dir, *STAR_SCHEMAS)
    archive = Warehouse.temporary(spark)
    archiving.archive_facts(live, archive, cutoff)
    return archiving.get_row_locations(live, archive)


def transaction_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every delivered version of each transaction's amount and label, with its validity period.

    Chargebacks and amount corrections arrive days later. The latest version is the current one, and the history
    supports point-in-time queries.
    """
    return corrections.track_corrections(
        read_archive(spark, data_dir), Warehouse.temporary(spark)
    )


def refresh_monthly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the monthly summary from the star schema, then incrementally add the new transactions in staging.

    Late-arriving transactions change past months, and only the affected months are rewritten. Returns the stored
    summary, with the number of transactions added to each month.
    """
    star = read_star(spark, data_dir)
    summary = MonthlySummary(Warehouse.temporary(spark))
    summary.rebuild(star)
    summary.add(read_staging(spark, data_dir), star.facts)
    return summary.table.read()


def publish_report_pack(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Publish the twenty standard reports and return the control totals of each.

    The reports share scans of the fact table. The totals are read from the published tables, so comparing them
    reveals a report that lost rows.
    """
    published_reports = publish.publish_reports(
        read_star(spark, data_dir), Warehouse.temporary(spark), as_of
    )
    return publish.compute_control_totals(published_reports)


def dashboard_page_datasets(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Publish the source table for each visual on the four dashboard pages.

    The dashboard then reads small tables instead of the fact table. Returns one row per visual with its page,
    its type, its source table and that table's control totals.
    """
    return publish.publish_dashboard_pages(
        read_star(spark, data_dir), Warehouse.temporary(spark), as_of
    )


def dashboard_extract(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Publish the star schema as one denormalized table partitioned by month.

    Tools that cannot join can filter it by month and slice it freely. It has one row per fact, including amount
    and age bands, with null dimension attributes where a foreign key has no match.
    """
    table = Warehouse.temporary(spark).table("dashboard_extract")
    return publish.publish_extract(read_star(spark, data_dir), table, as_of)


def _restore_delivery_files(spark: SparkSession, data_dir: str) -> str:
    return restore_files(
        read_archive(spark, data_dir), scratch.new_path(spark, "deliveries")
    )


def _copy_to_temp_warehouse(
    spark: SparkSession, data_dir: str, *table_names: str
) -> Warehouse:
    """Copy the given tables from the data folder to a temporary warehouse, for jobs that modify tables."""
    warehouse = Warehouse.temporary(spark)
    run_concurrently(
        spark,
        [
            partial(warehouse.table(name).replace, read_table(spark, data_dir, name))
            for name in table_names
        ],
    )
    return warehouse
