"""Test skew-resistant operators against built-in Spark or brute-force equivalents."""

import random
from collections import Counter
from datetime import datetime, timedelta
from itertools import pairwise

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    crc32,
    desc,
    floor,
    lag,
    lit,
    spark_partition_id,
    struct,
    to_json,
    when,
    zeroifnull,
)

from cardlens.functions.text import folded
from cardlens.operators.components import with_connected_component
from cardlens.operators.joins import HotKeys, skew_aware_join
from cardlens.operators.numbering import with_sequential_ids, with_unique_ids
from cardlens.operators.ordered import with_lag, with_running_sums
from cardlens.operators.sessions import assign_session_numbers, aggregate_time_slots
from cardlens.operators.spelling import (
    build_id_lookup,
    merge_spellings,
    canonicalize_key,
    find_unmatched_rows,
)
from cardlens.sources.literals import create_literal_df
from cardlens.sources.scratch import materialize
from tests.comparing import get_physical_plan
from tests.tables import collect_column, collect_rows, collect_sorted_rows

pytestmark = pytest.mark.usefixtures("many_partitions")


@pytest.fixture
def keyed_values(spark):
    """Return a skewed DataFrame where one key has about half the rows. Keys and values are nullable."""
    rng = random.Random(5)
    rows = [
        (
            rng.choice([1, rng.choice([None, *range(30)])]),
            position,
            rng.choice([None, -3, 5, 8]),
        )
        for position in range(300)
    ]
    return create_literal_df(spark, rows, "key int, place int, value int").repartition(
        5
    )


@pytest.mark.parametrize("partitions", [1, 7])
def test_sequential_ids_follow_sort_order_regardless_of_partitioning(spark, partitions):
    numbered_df = with_sequential_ids(
        spark.range(500).repartition(partitions), "number", [desc("id")], above=10
    )
    assert collect_sorted_rows(numbered_df) == [(11 + i, 499 - i) for i in range(500)]


def test_sequential_ids_distribute_duplicate_rows_across_tasks(spark):
    numbered_df = with_sequential_ids(
        spark.range(7000, numPartitions=14).select(lit("same").alias("text")),
        "number",
        ["text"],
    )
    assert sorted(collect_column(numbered_df, "number")) == list(range(1, 7001))
    assert (
        max(spark.read.parquet(path).count() for path in numbered_df.inputFiles())
        <= 2000
    )


def test_unique_ids_fall_in_compact_range_above_offset(spark):
    ids = collect_column(
        with_unique_ids(spark.range(1000, numPartitions=20), "number", above=50),
        "number",
    )
    assert len(set(ids)) == 1000
    assert 50 < min(ids) < max(ids) < 2000


@pytest.mark.parametrize("block_rows", [1, 7])
def test_lag_matches_window_function(keyed_values, block_rows):
    expected_df = keyed_values.select(
        "*", lag("value").over(Window.partitionBy("key").orderBy("place"))
    )
    assert collect_sorted_rows(
        with_lag(keyed_values, ["key"], ["place"], ["value"], block_rows)
    ) == collect_sorted_rows(expected_df)


@pytest.mark.parametrize("keys", [["key"], []])
def test_running_sums_match_window_function(keyed_values, keys):
    expected_df = keyed_values.select(
        "*", zeroifnull(F.sum("value").over(Window.partitionBy(*keys).orderBy("place")))
    )
    actual_df = with_running_sums(
        keyed_values, keys, ["place"], ["value"], block_rows=7
    ).drop("position")
    assert collect_sorted_rows(actual_df) == collect_sorted_rows(expected_df)


def test_new_session_starts_only_when_gap_is_exceeded(spark):
    rng = random.Random(2)
    timestamps = [datetime(1969, 12, 31, 23)]
    for _ in range(300):
        timestamps.append(
            timestamps[-1] + timedelta(seconds=rng.choice([0, 1, 59, 60, 61, 120]))
        )
    events_df = create_literal_df(
        spark, [(1, ts) for ts in timestamps], "key int, time timestamp_ntz"
    )
    slots_df = assign_session_numbers(
        aggregate_time_slots(events_df, "key", "time", 60), "key", 60
    )

    session_starts = [
        timestamps[0],
        *(ts for prev_ts, ts in pairwise(timestamps) if (ts - prev_ts).seconds > 60),
    ]
    actual_df = slots_df.groupBy("session_no").agg(F.min("first_ts"))
    assert collect_sorted_rows(actual_df) == [
        (session_no, str(start))
        for session_no, start in enumerate(session_starts, start=1)
    ]


def test_connected_components_match_brute_force_search(spark):
    chain = [
        (member, f"chain-{member + step}") for member in range(40) for step in (0, 1)
    ]
    hub = [(member, "hub") for member in range(100, 160)]
    edge_cases = [
        (-5, None),
        (-6, None),
        (2**63 - 1, "far"),
        (-(2**63), "far"),
        (7000, "own"),
        (7000, "own"),
    ]
    edges = chain + hub + edge_cases

    groups = [{("member", member)} | ({link} - {None}) for member, link in edges]
    components = []
    for group in groups:
        overlapping = [other for other in components if other & group]
        components = [other for other in components if not other & group] + [
            group.union(*overlapping)
        ]
    expected = Counter(
        frozenset(node[1] for node in group if isinstance(node, tuple))
        for group in components
    )

    labelled_df = with_connected_component(
        create_literal_df(spark, edges, "member bigint, link string"),
        "member",
        ["link"],
    )
    actual_df = labelled_df.groupBy("component").agg(
        collect_set("member").alias("members")
    )
    assert labelled_df.count() == len(edges)
    assert Counter(map(frozenset, collect_column(actual_df, "members"))) == expected


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_skew_aware_join_distributes_hot_and_null_keys_without_aqe(
    spark, configure, how
):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    key = when(col("id") % 3 == 0, "HOT ").when(
        col("id") % 3 == 1, col("id").cast("string")
    )
    skewed_df = spark.range(300_000, numPartitions=40).select(folded(key).alias("key"))
    raw_lookup_df = create_literal_df(
        spark,
        [("hot", 1), ("Hot", 2), ("4", 3), ("absent", 4), (None, 5)],
        "key string, value int",
    )
    lookup_df = raw_lookup_df.withColumn("key", folded("key"))

    actual_df = skew_aware_join(skewed_df, lookup_df, "key", how)
    expected_df = skewed_df.join(lookup_df, "key", how)
    checksum_aggs = [count("*"), F.sum(crc32(to_json(struct(*expected_df.columns))))]
    assert actual_df.columns == expected_df.columns
    assert (
        actual_df.agg(*checksum_aggs).first() == expected_df.agg(*checksum_aggs).first()
    )
    partition_sizes = collect_column(
        actual_df.groupBy(spark_partition_id()).count(), "count"
    )
    assert max(partition_sizes) < 0.3 * sum(partition_sizes)


def test_all_and_only_hot_keys_are_salted(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "400",
        }
    )
    key = when(col("id") % 4 > 0, floor(col("id") / 4) % 150).otherwise(-col("id") - 1)
    hot_keys_df = HotKeys(spark.range(2_000_000).select(key.alias("key"))).among("key")
    assert sorted(collect_column(hot_keys_df, "key")) == list(range(150))
    assert all(
        32 < salt_count < 128 for salt_count in collect_column(hot_keys_df, "_salts")
    )


def test_frequent_but_uniform_keys_are_not_salted(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    assert (
        HotKeys(spark.range(1_000_000).select((col("id") % 50).alias("key"))).among(
            "key"
        )
        is None
    )


def test_hot_keys_use_precomputed_counts_without_sampling(spark):
    counts_df = create_literal_df(
        spark, [("a", 810), ("b", 120), ("c", 70)], "key string, n bigint"
    )
    assert collect_sorted_rows(HotKeys(counts_df, counted_in="n").among("key")) == [
        ("a", 182),
        ("b", 27),
    ]


def test_filters_are_pushed_down_through_salted_join(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    skewed_df = materialize(
        spark.range(100_000).withColumn("key", lit(1).cast("bigint"))
    )
    plan = get_physical_plan(
        skew_aware_join(
            skewed_df, spark.range(9).toDF("key"), "key", hot=HotKeys(skewed_df, "id")
        ).filter("id = 7")
    )
    assert "_salt" in plan
    assert "EqualTo(id,7)" in plan


def test_skew_aware_join_lets_aqe_split_unsalted_skewed_key_unlike_plain_join(
    spark, configure, monkeypatch
):
    monkeypatch.setattr("cardlens.operators.joins.HOT_SHARE", 1_000_000)
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
            "spark.sql.shuffle.partitions": "40",
        }
    )
    key = when(col("id") % 3 == 0, 0).otherwise(col("id") % 5000)
    skewed_df = spark.range(60_000, numPartitions=8).withColumn("key", key)
    counts_df = skewed_df.groupBy("key").count()

    def uses_aqe_skew_join(joined_df):
        totals_df = joined_df.groupBy("key").agg(F.sum(col("id") * col("count")))
        totals_df.collect()
        return "skew=true" in get_physical_plan(totals_df)

    assert uses_aqe_skew_join(skew_aware_join(skewed_df, counts_df, "key"))
    assert not uses_aqe_skew_join(skewed_df.join(counts_df, "key"))


@pytest.fixture
def names(spark):
    spellings = [
        ("josé", "Lee"),
        ("JOSE", "lee "),
        (" jose", "Lee"),
        ("jose", None),
        ("Ada", "Lee"),
    ]
    return create_literal_df(spark, spellings, "first string, last string")


def test_canonicalize_key_picks_minimum_spelling_per_column(names):
    expected = [
        (" jose", "Lee"),
        ("Ada", "Lee"),
        ("JOSE", "Lee"),
        ("JOSE", "Lee"),
        ("jose", None),
    ]
    assert collect_sorted_rows(canonicalize_key(names, ["first", "last"])) == expected


def test_id_lookup_picks_smallest_id_and_never_matches_nulls(spark, names):
    dim_rows = [("Jose", "LEE", 4), ("JOSE", "lee ", 9), ("jose", None, 1)]
    dim_df = create_literal_df(spark, dim_rows, "first string, last string, id bigint")
    matched_df = names.join(
        build_id_lookup(names, dim_df, names.columns, "id"), names.columns
    )
    assert collect_sorted_rows(matched_df) == [("JOSE", "lee ", 4), ("josé", "Lee", 4)]
    assert collect_sorted_rows(find_unmatched_rows(names, dim_df, names.columns)) == [
        (" jose", "Lee"),
        ("Ada", "Lee"),
        ("jose", None),
    ]


def test_merge_spellings_preserves_upstream_hash_aggregate(names):
    merged_df = merge_spellings(names.select("last").distinct(), ["last"])
    assert "HashAggregate" in get_physical_plan(merged_df)
    assert collect_rows(merged_df.orderBy("last")) == [(None,), ("Lee",)]
