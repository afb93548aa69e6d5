"""Entry points that run the data-quality checks on the tables in a data folder."""

from pyspark.sql import DataFrame, SparkSession

from cardlens.quality import deliveries, drift, staging, star
from cardlens.sources.folder import read_archive, read_staging, read_star
from cardlens.sources.warehouse import Warehouse


def export_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each delivered file's header field count, count its loadable lines and detect duplicate files.

    The import does not skip duplicate files, so run this first. ``status`` is 'ok', 'empty', 'wrong_width' or
    'no_header', and ``copy_of`` identifies the first file with the same lines.
    """
    return deliveries.audit_files(read_archive(spark, data_dir))


def staging_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the missing values, cardinality, skew and length of every staging column.

    This reveals hot keys and oversized strings before a load. Counts are exact, and strings are compared
    bytewise so that spelling variants are counted separately.
    """
    return staging.profile(read_staging(spark, data_dir))


def validate_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split staging into valid and quarantined rows, and count them per rule.

    A row is quarantined if its customer or merchant key is incomplete, its timestamp or birth date cannot be parsed,
    or a string exceeds the typed tables' length limit. The amount per rule shows how much money a load would exclude.
    """
    warehouse = Warehouse.temporary(spark)
    valid_table = warehouse.table("clean_staging")
    quarantine_table = warehouse.table("invalid_staging")
    return staging.validate(
        read_staging(spark, data_dir), valid_table, quarantine_table
    )


def deduplicate_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one staging row per transaction and return those rows with their number of copies.

    Duplicates come from reloaded files and corrected rows. For each transaction number, the row with the highest
    label is kept, so a fraud report is never lost; ties go to the highest amount. Rows without a transaction
    number are deduplicated only against exact copies.
    """
    table = Warehouse.temporary(spark).table("deduplicated_staging")
    deduplicated_df = table.replace(staging.deduplicate(read_staging(spark, data_dir)))
    return deduplicated_df.select(
        "trans_num", "trans_datetime", "cc_num", "amt", "is_fraud", "copies"
    )


def staging_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure drift in category, hour, amount, gender, state and label between staging and the star schema.

    Individually valid rows can still come from a broken feed, or no longer resemble a model's training data.
    Returns each feature's population stability index, a verdict and the value that contributed most.
    """
    return drift.compute_drift(
        read_staging(spark, data_dir), read_star(spark, data_dir)
    )


def row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row counts of the four star tables.

    This is the final post-load audit. All rows are counted, and an empty table reports 0.
    """
    return star.star_row_counts(read_star(spark, data_dir))


def check_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the star schema for primary key and foreign key violations.

    Parquet tables do not enforce key constraints, so they are audited instead. Returns seven rules, each with its
    checked and violating row counts and the smallest violating id. Null foreign keys are allowed.
    """
    return star.check_constraints(read_star(spark, data_dir))


def reconcile_staging_with_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile staging with the fact table to find new, missing, changed and duplicate transactions.

    Transaction numbers are grouped by the first type of mismatch that applies. Row counts and amounts sum to each
    table's totals, so every difference is accounted for.
    """
    return star.reconcile(
        read_staging(spark, data_dir), read_star(spark, data_dir).facts
    )
