"""Tests for full loads and their published outputs, including interrupted loads."""

import re
from datetime import date
from itertools import product

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql.functions import udf

from cardlens.operators import spelling
from cardlens.plans import end_to_end, merge, repair, sql, typed_star
from cardlens.plans.batch_load import BatchLoad
from cardlens.plans.publish import (
    DASHBOARD_VISUALS,
    STANDARD_REPORTS,
    publish_dashboard_pages,
    publish_extract,
    publish_reports,
)
from cardlens.plans.refresh import VERSION_GRAIN, REJECTED_ROWS_TABLE, refresh_star
from cardlens.quality.star import BrokenStarError, require_valid_keys
from cardlens.reports import sql as reports_sql
from cardlens.schema import (
    CUSTOMER_TABLE,
    DATE_TABLE,
    FACT_TABLE,
    MERCHANT_TABLE,
    STAR_SCHEMAS,
)
from cardlens.sources import files
from cardlens.sources.folder import read_staging, read_star
from cardlens.sources.literals import create_literal_df
from cardlens.sources.warehouse import Warehouse
from cardlens.star.model import Star
from tests.comparing import assert_matches_sql, get_physical_plan, watching_writes
from tests.interrupting import stopped_before, stopped_before_writing
from tests.tables import (
    CSV_HEADER,
    collect_column,
    make_csv_line,
    collect_rows,
    collect_sorted_rows,
    make_staging_df,
)

AS_OF_DATE = date(2020, 6, 30)

_COLUMNS = "trans_num trans_datetime first_name street job merchant category merch_lat amt is_fraud".split()
_TRANSACTIONS = [
    (
        "t1",
        "2019-01-05 22:10:00",
        "Ada",
        "1 Elm St",
        "nurse",
        "Fox, Inc",
        "grocery",
        "40.000001",
        "9.99",
        0,
    ),
    (
        "t2",
        "2019-01-05 22:10:00",
        "Ada",
        "1 Elm St",
        "baker",
        "Fox, Inc",
        "grocery",
        "40.000002",
        "50.00",
        1,
    ),
    (
        "t3",
        "2019-02-04 09:00:00",
        "Ada",
        "2 Oak St",
        "pilot",
        "Fox, Inc",
        "travel",
        "41",
        "100.00",
        0,
    ),
    (
        "t4",
        "2019-03-10 02:30:00",
        "Bo",
        "3 Ash St",
        "baker",
        "Owl Ltd",
        "travel",
        "42",
        "500.00",
        0,
    ),
    (
        "t5",
        "2020-01-01 23:59:59",
        "Bo",
        "3 Ash St",
        "baker",
        "Owl Ltd",
        "travel",
        "42",
        "500.01",
        1,
    ),
    (
        "t6",
        "2020-01-02 00:00:00",
        "Cy",
        None,
        "clerk",
        "Owl Ltd",
        "travel",
        "42",
        "10.00",
        0,
    ),
]


def get_row_counts_by_reader(warehouse) -> list[list[int]]:
    """Return the star tables' row counts as read via the warehouse API, the directory and Spark SQL."""
    spark = warehouse.spark
    catalog_star = Star(lambda name: spark.table(warehouse.table(name).name))
    stars = (
        Star.stored_in(warehouse),
        read_star(spark, warehouse.location),
        catalog_star,
    )
    return [[star.table(name).count() for name in STAR_SCHEMAS] for star in stars]


@pytest.fixture(scope="module")
def six_rows(spark):
    return make_staging_df(
        spark, *(dict(zip(_COLUMNS, row, strict=True)) for row in _TRANSACTIONS)
    )


@pytest.fixture(scope="module")
def loaded(spark, six_rows):
    warehouse = Warehouse.temporary(spark)
    refresh_star(make_staging_df(spark, {"first_name": "Earlier"}), warehouse)
    assert list(refresh_star(six_rows, warehouse).values()) == [4, 3, 5, 5]
    return warehouse


@pytest.fixture(scope="module")
def reports(loaded):
    return publish_reports(Star.stored_in(loaded), loaded, AS_OF_DATE)


def test_refresh_replaces_existing_star_and_quarantines_invalid_rows(loaded):
    star = Star.stored_in(loaded)
    require_valid_keys(star)
    expected_customers = [
        (None, "clerk"),
        ("1 Elm St", "baker"),
        ("2 Oak St", "pilot"),
        ("3 Ash St", "baker"),
    ]
    assert collect_sorted_rows(star.customers, "street", "job") == expected_customers
    assert sorted(collect_column(star.merchants, "merch_lat")) == [
        "40.000002",
        "41.000000",
        "42.000000",
    ]
    assert collect_rows(
        loaded.table(REJECTED_ROWS_TABLE).read(), "trans_num", "reasons"
    ) == [("t6", ["no_customer_key"])]


def test_refresh_failure_after_dimension_writes_leaves_star_unchanged(spark, loaded):
    with stopped_before("draft", FACT_TABLE):
        refresh_star(make_staging_df(spark, {}), loaded)
    star = Star.stored_in(loaded)
    assert (star.customers.count(), star.facts.count()) == (4, 5)


def test_refresh_interrupted_during_publish_keeps_previous_star_for_all_readers(
    spark, six_rows, warehouse
):
    refresh_star(make_staging_df(spark, {"first_name": "Earlier"}), warehouse)
    with stopped_before("publish", DATE_TABLE):
        refresh_star(six_rows, warehouse)
    assert get_row_counts_by_reader(warehouse) == [[1, 1, 1, 1]] * 3
    with stopped_before_writing(f"{FACT_TABLE}/v[0-9]+/_layouts"):
        refresh_star(six_rows, warehouse)
    assert get_row_counts_by_reader(warehouse) == [[1, 1, 1, 1]] * 3
    refresh_star(six_rows, warehouse)
    assert get_row_counts_by_reader(warehouse) == [[4, 3, 5, 5]] * 3


def test_refresh_without_auto_broadcast_scans_staging_four_times(
    spark, warehouse, awkward_dir, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    plans = []
    with watching_writes(lambda df: plans.append(get_physical_plan(df))):
        refresh_star(read_staging(spark, awkward_dir), warehouse)
    assert (
        len(re.findall(rf"FileScan .*{re.escape(awkward_dir)}", "\n".join(plans))) == 4
    )


def test_version_grain_fans_out_transactions(six_rows, warehouse):
    assert list(refresh_star(six_rows, warehouse, VERSION_GRAIN).values()) == [
        5,
        4,
        5,
        11,
    ]
    require_valid_keys(Star.stored_in(warehouse))


def test_published_reports_match_expected_values(reports):
    assert collect_rows(reports["overall_kpis"]) == [
        (5, "1160.00", "232.00", "500.01", "9.99", 2, "40.00")
    ]
    assert collect_column(reports["fraud_by_amount_band"], "txns") == [1] * 5
    assert collect_sorted_rows(reports["fraud_by_day_type"]) == [
        (0, "Werktag", 2, 1, "50.00", "300.01"),
        (1, "Wochenende", 3, 1, "33.33", "186.66"),
    ]
    assert sorted(collect_column(reports["hourly_activity"], "hour")) == [2, 9, 22, 23]
    assert sorted(collect_column(reports["top_customers"], "first_name")) == [
        "Ada",
        "Ada",
        "Bo",
    ]
    assert collect_sorted_rows(reports["monthly_moving_avg"]) == [
        (2019, 1, "59.99", "59.99", 1, 1),
        (2019, 2, "100.00", "80.00", 0, 1),
        (2019, 3, "500.00", "220.00", 0, 0),
        (2020, 1, "500.01", "366.67", 1, 0),
    ]
    assert collect_sorted_rows(reports["yearly_running_total"]) == [
        (2019, 1, "59.99", "59.99", "9.09"),
        (2019, 2, "100.00", "159.99", "15.15"),
        (2019, 3, "500.00", "659.99", "75.76"),
        (2020, 1, "500.01", "500.01", "100.00"),
    ]


def test_reports_are_registered_in_catalog_and_overwritten_on_republish(
    spark, loaded, reports
):
    assert all(
        spark.catalog.tableExists(loaded.table(name).name) for name in STANDARD_REPORTS
    )
    publish_reports(Star.stored_in(loaded), loaded, AS_OF_DATE, ["yearly_kpis"])
    assert collect_sorted_rows(
        spark.table(loaded.table("yearly_kpis").name)
    ) == collect_sorted_rows(reports["yearly_kpis"])


def test_dashboard_visuals_have_tables_and_full_breakdowns_reconcile(loaded, warehouse):
    visuals = publish_dashboard_pages(
        Star.stored_in(loaded), warehouse, AS_OF_DATE
    ).collect()
    assert {visual.page for visual in visuals} == {
        "summary",
        "fraud",
        "time",
        "customers_and_geography",
    }
    assert all(
        warehouse.table(visual.report).read().count() == visual.n_rows > 0
        for visual in visuals
    )
    breakdowns = [visual for visual in visuals if visual.report != "riskiest_segments"]
    assert {visual.txns for visual in breakdowns} == {5, None}
    assert {visual.revenue for visual in breakdowns} == {1160, None}
    assert {visual.frauds for visual in breakdowns} == {2, None}


def test_published_tables_match_reference_sql(spark, warehouse, awkward_dir):
    report_names = {
        *STANDARD_REPORTS,
        *(report for _, _, report in DASHBOARD_VISUALS),
        "daily_fraud_trend",
    }
    for name, report_df in publish_reports(
        read_star(spark, awkward_dir), warehouse, AS_OF_DATE, report_names
    ).items():
        reference_sql = sql.STANDARD_REPORTS.get(name) or getattr(
            reports_sql, name.upper()
        )
        assert_matches_sql(
            report_df.columns, report_df.collect(), reference_sql, awkward_dir
        )


def test_extract_is_partitioned_by_month_and_overwrites_previous_extract(
    spark, loaded, warehouse
):
    table = warehouse.table("extract")
    table.replace(
        spark.sql("SELECT 1 AS transaction_id, 1999 AS year, 1 AS month"),
        ["year", "month"],
    )
    assert (
        publish_extract(Star.stored_in(loaded), table, AS_OF_DATE).count()
        == spark.table(table.name).count()
        == 5
    )
    assert files.list_names(spark, table.path()) == ["year=2019", "year=2020"]
    assert files.list_names(spark, f"{table.path()}/year=2019") == [
        "month=1",
        "month=2",
        "month=3",
    ]


def test_row_count_mismatch_blocks_publishing(warehouse, tmp_path, monkeypatch):
    (tmp_path / "one.csv").write_text(
        "\n".join([CSV_HEADER, make_csv_line(), make_csv_line()])
    )
    monkeypatch.setattr(
        end_to_end,
        "refresh_star",
        lambda staging_df, target: refresh_star(staging_df.limit(1), target),
    )
    with pytest.raises(BrokenStarError, match="2 staging rows became 1 facts"):
        end_to_end.run_reporting_pipeline(str(tmp_path), warehouse)
    assert not warehouse.table("overall_kpis").exists()


def test_interrupted_batch_load_resumes_without_data_loss_or_duplicates(
    spark, warehouse, awkward_dir, many_partitions
):
    staging_df = read_staging(spark, awkward_dir)
    fact_table = warehouse.table(FACT_TABLE)
    interrupted_load = BatchLoad(warehouse, batch_rows=100)
    assert interrupted_load.prepare(staging_df) == 8
    interrupted_load.write_batches(1, 5)
    interrupted_load.mark_complete(4)
    other_process_table = Warehouse(spark, "watching_load", warehouse.location).table(
        FACT_TABLE
    )
    other_process_table.register()
    catalog_dfs = [
        spark.table(table.name) for table in (fact_table, other_process_table)
    ]
    for visible_df in (
        interrupted_load.star().facts,
        Star.stored_in(warehouse).facts,
        *catalog_dfs,
    ):
        assert set(collect_column(visible_df, "batch_no")) == {1, 2, 3, 4}
    with pytest.raises(ValueError, match="other rows"):
        BatchLoad(warehouse, batch_rows=100).run(staging_df.replace("baker", "cook"))
    committed_files = {
        path for path in fact_table.read().inputFiles() if "batch_no=5" not in path
    }
    customer_files = warehouse.table(CUSTOMER_TABLE).read().inputFiles()

    resumed_load = BatchLoad(
        Warehouse(spark, "resumed_load", warehouse.location),
        batch_rows=100,
        rows_per_job=300,
    )
    resumed_load.run(staging_df)
    final_files = set(fact_table.read().inputFiles())
    assert committed_files < final_files
    assert (
        spark.table(f"resumed_load.{FACT_TABLE}").count() == fact_table.read().count()
    )
    assert warehouse.table(CUSTOMER_TABLE).read().inputFiles() == customer_files
    require_valid_keys(resumed_load.star())
    facts_df = (
        resumed_load.star()
        .dated_facts()
        .select("trans_num", "amount", "is_fraud", "full_date")
    )
    for result_df, reference_sql in (
        (facts_df, sql.LOADED_FACTS),
        (resumed_load.report(), sql.batch_report_sql(100)),
    ):
        assert_matches_sql(
            result_df.columns, result_df.collect(), reference_sql, awkward_dir
        )

    resumed_load.run(staging_df)
    assert set(fact_table.read().inputFiles()) == final_files


def test_batch_load_does_not_overwrite_existing_star(six_rows, loaded):
    with pytest.raises(ValueError, match="empty warehouse"):
        BatchLoad(loaded).run(six_rows)


def test_typed_tables_enforce_defaults_and_length_limits_and_creation_is_idempotent(
    spark, warehouse
):
    typed_star.create_star_schema(warehouse)
    df = spark.sql(
        "VALUES ('fits', 1.005, 1), (repeat('x', 51), 2, 2) AS (trans_num, amount, transaction_id)"
    )
    assert typed_star.insert_rows(warehouse, FACT_TABLE, df) == 1
    typed_star.insert_rows(
        warehouse,
        FACT_TABLE,
        spark.sql("SELECT 3 AS transaction_id, INT(NULL) AS is_fraud"),
    )
    typed_star.create_star_schema(warehouse)

    fact_table = warehouse.table(FACT_TABLE)
    assert collect_sorted_rows(
        fact_table.read(), "transaction_id", "amount", "is_fraud"
    ) == [(1, "1.01", 0), (3, None, None)]
    assert collect_column(
        warehouse.table(f"{FACT_TABLE}_too_long").read(), "transaction_id"
    ) == [2]
    with pytest.raises((PySparkException, Py4JJavaError), match="EXCEED_LIMIT_LENGTH"):
        spark.sql(f"INSERT INTO {fact_table.name} (trans_num) VALUES (repeat('x', 51))")


@pytest.mark.parametrize(
    "load",
    [
        refresh_star,
        lambda staging_df, warehouse: BatchLoad(warehouse).run(staging_df),
        lambda staging_df, warehouse: (
            refresh_star(staging_df.union(staging_df), warehouse),
            repair.repair_facts(warehouse),
        ),
        merge.merge_facts,
    ],
    ids=["refresh", "load", "repair", "merge"],
)
def test_load_preserves_declared_schema_and_widens_only_overflowing_columns(
    spark, warehouse, load
):
    metadata_columns = (
        "table_name",
        "column_name",
        "data_type",
        "max_length",
        "default_value",
    )
    typed_star.create_star_schema(warehouse)
    schema_before = set(
        collect_rows(typed_star.describe_star(warehouse), *metadata_columns)
    )
    load(make_staging_df(spark, {"job": "j" * 120, "gender": "F  "}), warehouse)
    schema_after = set(
        collect_rows(
            typed_star.describe_star(warehouse).filter("column_name <> 'batch_no'"),
            *metadata_columns,
        )
    )
    assert schema_before ^ schema_after == {
        (CUSTOMER_TABLE, "job", "string", limit, None) for limit in (100, 120)
    }

    fact_table = warehouse.table(FACT_TABLE)
    spark.sql(f"INSERT INTO {fact_table.name} (trans_num) VALUES ('by hand')")
    assert collect_sorted_rows(fact_table.read(), "trans_num", "is_fraud") == [
        ("by hand", 0),
        ("t1", 0),
    ]
    with pytest.raises((PySparkException, Py4JJavaError), match="EXCEED_LIMIT_LENGTH"):
        spark.sql(f"INSERT INTO {fact_table.name} (trans_num) VALUES (repeat('x', 51))")


def test_strict_load_quarantines_schema_violations_and_is_idempotent(spark, warehouse):
    staging_df = make_staging_df(
        spark,
        {},
        {"first_name": "Bo", "job": "j" * 101},
        {"is_fraud": 128},
        {"street": None},
    )
    for _ in range(2):
        assert list(typed_star.load_declared_star(staging_df, warehouse).values()) == [
            1,
            1,
            1,
            1,
        ]
    reasons = collect_column(warehouse.table(REJECTED_ROWS_TABLE).read(), "reasons")
    assert sorted(reasons) == [["bad_label"], ["no_customer_key"], ["too_long"]]


def test_distinct_count_skips_collation_sort_for_numbers_and_ascii_strings(
    spark, warehouse, monkeypatch
):
    merge_spellings = spelling.merge_spellings
    sorted_row_counts = []

    def merge_spellings_spy(df, *args, **kwargs):
        sorted_row_counts.append(df.count())
        return merge_spellings(df, *args, **kwargs)

    monkeypatch.setattr(spelling, "merge_spellings", merge_spellings_spy)
    typed_star.create_star_schema(warehouse)
    spark.sql(
        f"INSERT INTO {warehouse.table(FACT_TABLE).name} (transaction_id, date_id, amount, trans_num) VALUES "
        "(1, 1, 1.01, 'É1'), (2, 1, 1.02, 'e1 '), (3, 2, 1.01, 'e2'), (4, 2, NULL, 'e2'), (5, 3, 0, NULL)"
    )
    expected_counts = {
        "transaction_id": 5,
        "date_id": 3,
        "amount": 3,
        "trans_num": 2,
        "is_fraud": 1,
    }
    actual_counts = typed_star.count_distinct_values(warehouse).collect()
    assert sorted(actual_counts) == sorted(
        (FACT_TABLE, name, count) for name, count in expected_counts.items()
    )
    assert sorted_row_counts == [1]


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_distinct_texts_matches_collation_deduplication(
    spark, configure, broadcast_limit
):
    configure({"spark.sql.autoBroadcastJoinThreshold": broadcast_limit})
    ascii_strings = list(
        map("".join, product(["", *map(chr, range(32, 127))], repeat=2))
    )
    # Synthetic edge cases with non-ASCII and control characters.
    edge_cases = [
        "É ",
        "e\u0301",
        "ß",
        "Ａ１",
        "a\x01",
        "a \x01",
        "a\n",
        "a\t",
        "a\xa0",
        "\x7f",
        "商店",
        "商店 ",
        "éèê",
    ]
    rows = [
        (group, text)
        for group, texts in enumerate(
            [ascii_strings + edge_cases, edge_cases, ["A", "a "]]
        )
        for text in texts
    ]
    df = create_literal_df(spark, rows, "part int, text string")
    expected_df = (
        spelling.merge_spellings(df, ["text"], exact=["part"]).groupBy("part").count()
    )
    assert collect_sorted_rows(
        spelling.distinct_texts(df, "text", "part").groupBy("part").count()
    ) == collect_sorted_rows(expected_df)


def test_widening_multiple_tables_scans_input_once(spark, warehouse):
    scan_count = spark.sparkContext.accumulator(0)
    count_scan_udf = udf(
        lambda: scan_count.add(1) is None, "boolean"
    ).asNondeterministic()
    column_exprs = (
        "repeat('j', 120) AS job",
        "'F  ' AS gender",
        "repeat('c', 81) AS category",
        "128 AS is_fraud",
    )
    table_names = (CUSTOMER_TABLE, MERCHANT_TABLE, FACT_TABLE)
    typed_star.create_star_schema(warehouse)
    warehouse.make_room(
        table_names,
        spark.range(0, 1, 1, 1).filter(count_scan_udf()).selectExpr(*column_exprs),
    )
    customer_columns, merchant_columns, fact_columns = (
        warehouse.table(name).version().columns for name in table_names
    )
    assert (
        customer_columns.limits["job"],
        customer_columns.limits["gender"],
        merchant_columns.limits["category"],
    ) == (120, 1, 81)
    assert fact_columns.schema["is_fraud"].dataType.simpleString() == "int"
    assert scan_count.value == 1
