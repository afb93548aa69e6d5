"""Tests for incremental deduplication with the persistent digest index."""

import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import spark_partition_id

from cardlens.llm.digest_index import DigestIndex, drop_exact_duplicates
from cardlens.sources.literals import create_literal_df
from tests.comparing import get_physical_plan
from tests.tables import collect_column, collect_sorted_rows

DEDUP_RESULT_COLUMNS = ("doc_id", "keep_id", "group_size", "kept")


def delivery(spark, texts_by_id: dict):
    return create_literal_df(spark, texts_by_id.items(), "doc_id long, text string")


def test_deduplication_ignores_only_ascii_case_and_keeps_largest_id(spark):
    docs = delivery(
        spark,
        {-1: "Été A", -2: "Été a", 3: "été a", 4: "Été a ", 5: "K", 6: "k", None: "K"},
    )
    deduplicated = drop_exact_duplicates(docs, DigestIndex.temporary(spark))
    assert sorted(collect_column(deduplicated, "doc_id")) == [-1, 3, 4, 5, 6]


def test_later_batch_is_deduplicated_against_stored_index_idempotently(spark, tmp_path):
    path = str(tmp_path / "it's an index")
    initial_index = DigestIndex(spark, path, buckets=3)
    initial_index.add(delivery(spark, {1: "old", 2: "OLD"}))
    initial_files = set(initial_index.entries().inputFiles())
    spark.sql(f"DROP TABLE {initial_index.table}")

    index = DigestIndex(spark, path)
    for _ in range(2):
        results = collect_sorted_rows(
            index.add(delivery(spark, {3: "Old", 4: "new", 5: "new"})),
            *DEDUP_RESULT_COLUMNS,
        )
        assert results == [(3, 2, 1, False), (4, 5, 2, False), (5, 5, 2, True)]
        assert sorted(collect_column(index.entries(), "keep_id")) == [2, 5]
    assert initial_files < set(index.entries().inputFiles())
    with pytest.raises(ValueError, match="has 3 buckets"):
        DigestIndex(spark, path, buckets=4)


def test_index_is_bucketed_sorted_and_not_shuffled_in_join(spark, tmp_path):
    index = DigestIndex(spark, str(tmp_path), buckets=5)
    index.add(delivery(spark, {doc_id: str(doc_id) for doc_id in range(200)}))
    digests_per_file = [
        pq.read_table(file)["digest"].to_pylist()
        for file in tmp_path.glob("digests/*.parquet")
    ]
    assert len(digests_per_file) == 5 and all(
        digests == sorted(digests) for digests in digests_per_file
    )

    plan = get_physical_plan(
        index.unseen(spark.range(9).selectExpr("unhex(id) AS digest"))
    )
    assert re.search("SortMergeJoin.*LeftAnti", plan) and "Bucketed: true" in plan
    assert plan.count("Exchange") == 1


@pytest.mark.parametrize("buckets", [None, 5])
def test_copy_compacts_to_one_file_per_bucket_and_preserves_entries(
    spark, tmp_path, buckets
):
    index = DigestIndex(spark, str(tmp_path / "grown"), buckets=2)
    for start in (0, 50):
        index.add(
            delivery(
                spark, {doc_id: str(doc_id) for doc_id in range(start, start + 50)}
            )
        )
    for _ in range(2):
        index_copy = index.copy_to(str(tmp_path / "copy"), buckets)
        assert sorted(index_copy.entries().collect()) == sorted(
            index.entries().collect()
        )
        assert len(index_copy.entries().inputFiles()) == (buckets or 2)
    results = collect_sorted_rows(
        index_copy.add(delivery(spark, {100: "7", 101: "new"})), *DEDUP_RESULT_COLUMNS
    )
    assert results == [(100, 7, 1, False), (101, 101, 1, True)]


def test_skewed_digest_is_spread_across_partitions(spark, configure):
    settings = {
        "autoBroadcastJoinThreshold": "-1",
        "adaptive.enabled": "false",
        "shuffle.partitions": "12",
    }
    configure({f"spark.sql.{name}": value for name, value in settings.items()})
    docs = spark.range(9000, numPartitions=8).selectExpr(
        "id AS doc_id", "string(if(id % 3 = 0, 0, id)) AS text"
    )
    results = DigestIndex.temporary(spark).add(docs)
    assert (
        max(collect_column(results.groupBy(spark_partition_id()).count(), "count"))
        < 3000
    )
    assert results.filter("kept").count() == 6001
