"""Tests for warehouse tables, scratch storage and catalog registration."""

from types import SimpleNamespace

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql.functions import assert_true, col

from cardlens.plans.changing import apply_row_changes, read_for_update
from cardlens.session import run_concurrently
from cardlens.sources import files, scratch
from cardlens.sources.warehouse import Warehouse
from tests.interrupting import stopped_before
from tests.tables import collect_sorted_rows


def test_append_creates_table_and_matches_columns_by_name(spark, warehouse):
    table = warehouse.table("pairs")
    assert table.append(spark.sql("SELECT 1 AS a, 2 AS b")) == 1
    assert table.append(spark.sql("SELECT 4 AS b, 3 AS a")) == 1
    assert table.append(table.read().limit(0)) == 0
    assert (
        collect_sorted_rows(table.read())
        == collect_sorted_rows(spark.table(table.name))
        == [(1, 2), (3, 4)]
    )
    with pytest.raises(ValueError, match="has the columns"):
        table.append(spark.sql("SELECT 1 AS a"))


def test_replace_gives_readers_snapshot_isolation(spark, warehouse):
    table = warehouse.table("numbers")
    previous_df = table.replace(spark.range(2))
    previous_path = table.path()
    table.replace(table.read().select((col("id") + 10).alias("id")))
    assert collect_sorted_rows(previous_df) == [(0,), (1,)]
    assert (
        collect_sorted_rows(table.read())
        == collect_sorted_rows(spark.table(table.name))
        == [(10,), (11,)]
    )
    assert table.superseded_paths() == [previous_path]


def test_failed_replace_leaves_table_unchanged(spark, warehouse):
    table = warehouse.table("numbers")
    table.replace(spark.range(1))
    with pytest.raises((PySparkException, Py4JJavaError)):
        table.replace(spark.range(9).filter(assert_true(col("id") < 8).isNull()))
    assert collect_sorted_rows(table.read()) == [(0,)]
    assert collect_sorted_rows(
        table.replace(spark.sql("SELECT 'new' AS text"))
    ) == collect_sorted_rows(spark.table(table.name))


def test_publish_rejects_stale_draft(spark, warehouse):
    table = warehouse.table("numbers")
    stale_draft = table.draft(spark.range(1))
    table.replace(spark.range(2))
    with pytest.raises(RuntimeError, match="has been replaced"):
        table.publish(stale_draft)
    assert table.read().count() == spark.table(table.name).count() == 2


def test_multi_table_publish_leaves_no_commit_dependencies(spark, warehouse):
    warehouse.publish(
        {
            name: warehouse.table(name).draft(spark.range(2))
            for name in ("first", "last")
        }
    )
    assert [table.version().waits_for for table in warehouse.tables()] == [None, None]


def test_interrupted_swap_rejects_reads_and_can_be_resumed(spark, tmp_path):
    table = Warehouse(spark, "swapping", str(tmp_path / "a warehouse")).table("numbers")
    table.replace(spark.range(6, numPartitions=3))
    replaced_df = read_for_update(table).filter("id = 2")
    with stopped_before("finish_swap", "numbers"):
        apply_row_changes(table, spark.range(9, 10), replaced_df)
    with pytest.raises(RuntimeError, match="being swapped"):
        table.read()
    table.finish_swap()
    assert (
        collect_sorted_rows(table.read())
        == collect_sorted_rows(spark.table(table.name))
        == [(0,), (1,), (3,), (4,), (5,), (9,)]
    )


def test_replace_partitions_preserves_other_partitions_without_listing_them(
    spark, warehouse, monkeypatch
):
    monkeypatch.delattr(type(spark.catalog), "recoverPartitions")
    table = warehouse.table("months")
    table.replace_partitions(
        spark.sql("VALUES (1, 'a'), (2, 'b'), (NULL, 'c') AS (month, text)"), ["month"]
    )
    table.replace_partitions(spark.sql("VALUES (2, 'new') AS (month, text)"), ["month"])
    assert collect_sorted_rows(table.read()) == [(None, "c"), (1, "a"), (2, "new")]
    assert collect_sorted_rows(
        spark.table(table.name), "month", "text"
    ) == collect_sorted_rows(table.read())


def test_tables_are_discovered_from_warehouse_location(spark, tmp_path):
    location = str(tmp_path / "it's a warehouse")
    Warehouse(spark, "first_process", location).table("numbers").replace(spark.range(3))
    (table,) = Warehouse(spark, "second_process", location).tables()
    table.register()
    assert table.read().count() == spark.table("second_process.numbers").count() == 3


def test_replace_does_not_overwrite_catalog_entry_of_another_warehouse(spark, tmp_path):
    Warehouse(spark, "contested", str(tmp_path / "one")).table("numbers").replace(
        spark.range(3)
    )
    with pytest.raises(ValueError, match="does not belong"):
        Warehouse(spark, "contested", str(tmp_path / "other")).table("numbers").replace(
            spark.range(5)
        )
    assert spark.table("contested.numbers").count() == 3


@pytest.mark.parametrize("name", ["../outside", "a.b", "a; DROP TABLE b", ""])
def test_rejects_invalid_table_names(warehouse, name):
    with pytest.raises(ValueError, match="Not a valid"):
        warehouse.table(name)


def test_scratch_uses_shared_dir_and_scope_deletes_only_its_own_files(spark):
    unscoped_path = scratch.materialize(spark.range(1)).inputFiles()[0]
    with scratch.scope():
        (scoped_path,) = run_concurrently(
            spark, [lambda: scratch.materialize(spark.range(1)).inputFiles()[0]]
        )
        assert files.exists(spark, scoped_path)
    assert files.qualify_path(spark, unscoped_path).startswith(
        files.qualify_path(spark, scratch.get_shared_dir(spark))
    )
    assert files.exists(spark, unscoped_path)
    assert not files.exists(spark, scoped_path)


def test_shared_dir_must_be_configured_on_cluster():
    def make_fake_session(master, conf):
        return SimpleNamespace(
            conf=conf, sparkContext=SimpleNamespace(master=master, getCheckpointDir=str)
        )

    assert (
        scratch.get_shared_dir(
            make_fake_session("yarn", {"spark.checkpoint.dir": "/shared"})
        )
        == "/shared"
    )
    assert scratch.get_shared_dir(make_fake_session("local[2]", {})).startswith("file:")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_dir(make_fake_session("yarn", {}))
