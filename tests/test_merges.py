"""Failure recovery and idempotency tests for jobs that modify warehouse tables."""

from datetime import datetime

import pytest

from cardlens.plans import merge
from cardlens.plans.archiving import archive_facts
from cardlens.plans.batch_load import BatchLoad
from cardlens.plans.monthly_summary import MonthlySummary
from cardlens.plans.refresh import REJECTED_ROWS_TABLE
from cardlens.plans.repair import repair_facts
from cardlens.quality.star import require_valid_keys
from cardlens.schema import CUSTOMER_TABLE, DATE_TABLE, FACT_TABLE, STAR_SCHEMAS
from cardlens.sources.warehouse import Warehouse
from cardlens.star.model import Star
from tests.interrupting import stopped_before
from tests.tables import (
    collect_column,
    collect_sorted_rows,
    make_staging_df,
    make_star,
    make_table_df,
)

ADA = {
    "first_name": "Ada",
    "last_name": "Lee",
    "street": "1 Elm St",
    "merchant_name": "Fox, Inc",
}


def make_warehouse_with_duplicates(spark) -> Warehouse:
    """Create a warehouse with a duplicate customer (Ada, IDs 7 and 9) and a duplicate transaction (t1)."""
    star = make_star(
        spark,
        {**ADA, "customer_id": 9, "job": "Nurse", "city": "Old", "gender": "F"},
        {**ADA, "customer_id": 7, "first_name": "ADA ", "trans_num": "t1", "amount": 5},
        {**ADA, "customer_id": 2**40, "street": None, "at": "2019-02-01"},
    )
    warehouse = Warehouse.temporary(spark)
    for name in STAR_SCHEMAS:
        warehouse.table(name).replace(star.table(name))
    return warehouse


def test_upsert_applies_latest_values_and_preserves_ids_key_spellings_and_other_columns(
    spark,
):
    table = make_warehouse_with_duplicates(spark).table(CUSTOMER_TABLE)
    staging_df = make_staging_df(
        spark,
        {"city": "Zed"},
        {"city": "New", "gender": "M", "trans_datetime": "2019-2-1 0:0:0"},
        {"city": None, "trans_datetime": "2019-03-01 00:00:00"},
        {"city": "Ignored", "trans_datetime": "unknown"},
        {"first_name": "Bo"},
    )
    merged_df = merge.upsert_customers(staging_df, table)
    assert collect_column(merged_df.orderBy("customer_id"), "action") == [
        "updated",
        "updated",
        "kept",
        "inserted",
    ]
    assert collect_sorted_rows(
        table.read(), "customer_id", "first_name", "job", "city", "gender"
    ) == [
        (7, "ADA ", "nurse", "New", None),
        (9, "Ada", "Nurse", "New", "F"),
        (2**40, "Ada", None, None, None),
        (2**40 + 1, "Bo", "nurse", "Elmton", "F"),
    ]
    assert (
        collect_column(merge.upsert_customers(staging_df, table), "action")
        == ["kept"] * 4
    )


def test_retried_fact_merge_matches_uninterrupted_run(spark):
    staging_df = make_staging_df(
        spark,
        {"trans_num": "t1", "amt": 99},
        {"trans_num": "t1", "amt": None, "is_fraud": 1},
        {"trans_num": "new-1", "first_name": "ada", "is_fraud": 300},
        {"trans_num": "new-2", "first_name": "Bo", "merchant": "Owl Ltd"},
        {"trans_num": None},
    )
    baseline = make_warehouse_with_duplicates(spark)
    interrupted = make_warehouse_with_duplicates(spark)
    merge.merge_facts(staging_df, baseline)
    with stopped_before("swap", FACT_TABLE):
        merge.merge_facts(staging_df, interrupted)
    merge.merge_facts(staging_df, interrupted)
    assert (
        collect_column(merge.merge_facts(staging_df, interrupted), "action")
        == ["kept"] * 5
    )

    for name in STAR_SCHEMAS:
        assert collect_sorted_rows(
            interrupted.table(name).read()
        ) == collect_sorted_rows(baseline.table(name).read())
    star = Star.stored_in(baseline)
    require_valid_keys(star)
    assert collect_sorted_rows(
        star.facts, "transaction_id", "customer_id", "merchant_id", "amount", "is_fraud"
    ) == [
        (1, 9, 1, None, 1),
        (2, 7, 1, None, 1),
        (3, 2**40, 1, "10.00", 0),
        (4, 7, 1, "10.00", 300),
        (5, 2**40 + 1, 2, "10.00", 0),
    ]
    assert collect_column(baseline.table(REJECTED_ROWS_TABLE).read(), "reasons") == [
        ["no_number"]
    ]


def test_small_merge_rewrites_only_affected_file_and_preserves_partitioning(
    spark, warehouse
):
    def list_files(table_name):
        return set(warehouse.table(table_name).read().inputFiles())

    load = BatchLoad(warehouse, batch_rows=2)
    load.run(make_staging_df(spark, *({"trans_num": f"t{i}"} for i in range(6))))
    fact_files = list_files(FACT_TABLE)
    date_files = list_files(DATE_TABLE)
    late_record = {"trans_num": "late", "trans_datetime": "2018-03-03 03:03:03"}
    updates_df = make_staging_df(spark, {"trans_num": "t2", "amt": 99}, late_record)
    merge.merge_facts(updates_df, warehouse)

    (replaced_file,) = fact_files - list_files(FACT_TABLE)
    assert "batch_no=2" in replaced_file and date_files < list_files(DATE_TABLE)
    assert collect_sorted_rows(load.report(), "batch_no", "revenue") == [
        (1, "20.00"),
        (2, "109.00"),
        (3, "20.00"),
    ]
    catalog_df = spark.table(warehouse.table(FACT_TABLE).name)
    assert collect_sorted_rows(catalog_df.groupBy("date_id").count()) == [
        (20180303030303, 1),
        (20190105221000, 6),
    ]

    merged_files = [list_files(name) for name in STAR_SCHEMAS]
    merge.merge_facts(updates_df, warehouse)
    assert [list_files(name) for name in STAR_SCHEMAS] == merged_files


def test_merging_duplicate_customers_preserves_referential_integrity(spark):
    warehouse = make_warehouse_with_duplicates(spark)
    customer_table = warehouse.table(CUSTOMER_TABLE)
    fact_table = warehouse.table(FACT_TABLE)
    original_rows = collect_sorted_rows(fact_table.read().drop("customer_id"))
    with stopped_before("publish", CUSTOMER_TABLE):
        merge.merge_duplicate_customers(customer_table, fact_table)
    require_valid_keys(Star.stored_in(warehouse))

    merge.merge_duplicate_customers(customer_table, fact_table)
    assert sorted(collect_column(customer_table.read(), "customer_id")) == [7, 2**40]
    assert sorted(collect_column(fact_table.read(), "customer_id")) == [7, 7, 2**40]
    assert collect_sorted_rows(fact_table.read().drop("customer_id")) == original_rows
    assert merge.merge_duplicate_customers(customer_table, fact_table).isEmpty()


def test_repair_records_each_invalid_fact_once_and_restores_key_integrity(spark):
    warehouse = make_warehouse_with_duplicates(spark)
    fact_table = warehouse.table(FACT_TABLE)
    orphan = {"trans_num": "lost", "customer_id": 404, "date_id": 1}
    no_trans_num = {"customer_id": 7}
    new_rows = [
        {"transaction_id": i, **row}
        for i, row in enumerate([orphan, orphan, no_trans_num, no_trans_num], start=4)
    ]
    fact_table.append(make_table_df(spark, FACT_TABLE, new_rows))
    with stopped_before("swap", FACT_TABLE):
        repair_facts(warehouse)

    expected = [
        (4, 404, ["unknown_customer_id"]),
        (5, 404, ["reloaded", "unknown_customer_id"]),
    ]
    for _ in range(2):
        assert (
            collect_sorted_rows(
                repair_facts(warehouse), "transaction_id", "customer_id", "reasons"
            )
            == expected
        )
    require_valid_keys(Star.stored_in(warehouse))
    assert collect_sorted_rows(fact_table.read(), "transaction_id", "customer_id")[
        3:
    ] == [(4, None), (6, 7), (7, 7)]


def test_repair_deduplicates_facts_it_makes_identical_and_rerun_writes_nothing(spark):
    warehouse = make_warehouse_with_duplicates(spark)
    fact_table = warehouse.table(FACT_TABLE)
    valid_files = set(fact_table.read().inputFiles())
    duplicates = [
        {"transaction_id": 4, "trans_num": "twin", "customer_id": 404},
        {"transaction_id": 5, "trans_num": "twin"},
    ]
    fact_table.append(make_table_df(spark, FACT_TABLE, duplicates))
    actual = collect_sorted_rows(repair_facts(warehouse), "transaction_id", "reasons")
    assert actual == [(4, ["unknown_customer_id"]), (5, ["reloaded"])]
    assert collect_sorted_rows(fact_table.read(), "transaction_id", "customer_id")[
        3:
    ] == [(4, None)]

    repaired_files = set(fact_table.read().inputFiles())
    repair_facts(warehouse)
    assert valid_files < repaired_files == set(fact_table.read().inputFiles())


@pytest.mark.parametrize("stop_at", [FACT_TABLE, CUSTOMER_TABLE])
def test_archiving_interrupted_before_delete_does_not_lose_or_duplicate_rows(
    spark, warehouse, stop_at
):
    def collect_ids(target_warehouse):
        return [
            sorted(row[0] for row in target_warehouse.table(name).read().collect())
            for name in STAR_SCHEMAS
        ]

    live_warehouse = make_warehouse_with_duplicates(spark)
    cutoff = datetime(2019, 2, 1)
    with stopped_before("swap", live_warehouse.table(stop_at).name):
        archive_facts(live_warehouse, warehouse, cutoff)
    archive_facts(live_warehouse, warehouse, cutoff)
    assert collect_ids(warehouse) == [[7, 9], [1], [1, 2], [1, 2]]
    assert collect_ids(live_warehouse) == [[2**40], [1], [3], [3]]

    live_warehouse.table(DATE_TABLE).append(warehouse.table(DATE_TABLE).read())
    live_warehouse.table(FACT_TABLE).append(
        make_table_df(spark, FACT_TABLE, [{"transaction_id": 1, "date_id": 1}])
    )
    with pytest.raises(ValueError, match="other facts under the ids"):
        archive_facts(live_warehouse, warehouse, cutoff)


def test_monthly_summary_rewrites_only_affected_partitions_without_double_counting(
    spark, warehouse
):
    star = make_star(spark, {"at": "2019-01-05"}, {"at": "2019-02-05"})
    staging_df = make_staging_df(
        spark,
        {"trans_num": "t1", "trans_datetime": "2019-02-05 00:00:00"},
        {"trans_num": "late", "amt": 1},
        {"trans_num": "late", "amt": 2, "is_fraud": 1},
        {"trans_num": "new", "trans_datetime": "2019-03-01 00:00:00"},
    )
    summary = MonthlySummary(warehouse)
    summary.rebuild(star)
    february_files = {
        path for path in summary.table.read().inputFiles() if "month=2" in path
    }
    with stopped_before("replace_partitions", "monthly_summary"):
        summary.add(staging_df, star.facts)

    summary.add(staging_df, star.facts)
    written_files = set(summary.table.read().inputFiles())
    summary.add(staging_df, star.facts)
    assert february_files and february_files < written_files == set(
        summary.table.read().inputFiles()
    )
    assert collect_sorted_rows(summary.table.read()) == [
        (2019, 1, 2, "12.00", 1, 1),
        (2019, 2, 1, "10.00", 0, 0),
        (2019, 3, 1, "10.00", 0, 1),
    ]
