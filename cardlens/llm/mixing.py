"""Resample sources to target mixture weights using pivotal sampling (dependent rounding).

A source's target gives each of its documents the same expected number of copies, such as 1.4. Independent Bernoulli
sampling would miss the target by many documents. Instead, probability mass is randomly transferred between two
undecided documents at a time until one reaches 0 or 1 (Deville and Tillé, "Unequal probability sampling without
replacement through a splitting method", 1998). Each step preserves both documents' expected number of copies and the
pair's expected word count.

Rounding runs as a tree reduction: documents are hashed into small leaf groups, and each node passes at most one
undecided document to its parent. A source that dominates the corpus is therefore spread across all tasks, and only
one document per source is left to be rounded independently.
"""

import math
import random
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    ceil,
    col,
    count,
    count_if,
    desc,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    pmod,
    regexp_count,
    sequence,
    struct,
    when,
    xxhash64,
)

from cardlens.llm.documents import (
    WORD_PATTERN,
    document_key,
    text_or_empty,
    join_documents,
)
from cardlens.llm.workers import ship_package_to_executors
from cardlens.operators.joins import HotKeys, skew_aware_join, union_all
from cardlens.operators.numbering import with_sequential_ids
from cardlens.sources.scratch import materialize

_EPSILON = 1e-12


def round_robin_weights(docs: DataFrame, weight_cycle: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` round-robin from ``weight_cycle``, in code point order with nulls last."""
    sources = with_sequential_ids(
        docs.select("source").distinct(), "position", [asc_nulls_last("source")]
    )
    index = ((col("position") - 1) % len(weight_cycle)).cast("int")
    return sources.select(
        "source",
        get(lit([float(weight) for weight in weight_cycle]), index).alias("weight"),
    )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_copies: int = 3,
    seed: int = 0,
    fan_in: int = 64,
) -> DataFrame:
    """Compute how many ``copies`` of each row to include in the mix.

    The word budget is ``share`` times the corpus word count, allocated to sources according to ``weights``
    (``source``, ``weight``). Each source's ``target`` is capped at ``max_copies`` times its ``source_size``, and the
    excess is redistributed to the other sources by weight. A source's total ``taken`` words differ from its target by
    at most half of one document's ``size``. The result is deterministic for a given ``seed``, regardless of
    partitioning. ``fan_in`` is the branching factor of the reduction tree.

    Null is treated as a regular source, and sources without a positive weight get no copies. Null and empty texts
    have size 0 and no copies. Duplicate rows and rows with a null id each produce an output row. Empty input returns
    no rows, and other columns are ignored.
    """
    if fan_in < 2:
        raise ValueError("fan_in must be at least 2")
    ship_package_to_executors(docs.sparkSession)
    word_count = regexp_count(text_or_empty(docs), lit(WORD_PATTERN)).cast("long")
    # Wrap the source in a struct to make the join key null-safe.
    source_key = struct("source").alias("origin")
    doc_sizes = materialize(
        docs.select(
            document_key(docs).alias("key"), source_key, word_count.alias("size")
        )
    )
    sources = doc_sizes.groupBy("origin").agg(
        F.sum("size").alias("source_size"), count("*").alias("n_docs")
    )
    weighted = sources.join(
        weights.groupBy(source_key).agg(F.max("weight").alias("weight")),
        "origin",
        "left",
    )
    weighted = materialize(
        weighted.withColumn("weight", greatest(col("weight").cast("double"), lit(0.0)))
    )
    targets = _with_targets(weighted, share, max_copies)

    sampling_rate = when(col("size") > 0, col("target") / col("source_size")).otherwise(
        0.0
    )
    rows = skew_aware_join(
        doc_sizes, targets, "origin", hot=HotKeys(weighted, counted_in="n_docs")
    ).select(
        *doc_sizes.columns,
        "source_size",
        "target",
        floor(sampling_rate).alias("whole"),
        (sampling_rate - floor(sampling_rate)).alias("fraction"),
        pmod(xxhash64(lit(seed), "key"), ceil(col("n_docs") / fan_in)).alias("node"),
    )
    n_leaves = math.ceil((weighted.agg(F.max("n_docs")).first()[0] or 1) / fan_in)
    copies = col("whole") + F.round("fraction").cast("long")
    return _tree_pivotal_round(rows, n_leaves, fan_in, seed).select(
        "key.doc_id",
        "size",
        "source_size",
        "target",
        (copies * col("size")).alias("taken"),
        "origin.source",
        copies.alias("copies"),
        "key",
    )


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Build the mixed corpus by repeating each row of ``docs``, unchanged, per the ``plan`` from ``plan_mix``.

    Rows with the same id and text are treated as interchangeable.
    """
    counts = (
        plan.filter(col("copies") > 0)
        .groupBy("key")
        .agg(F.sum("copies").alias("copies"))
    )
    return (
        join_documents(counts, docs)
        .withColumn("copy", explode(sequence(lit(1), "copies")))
        .select("row.*")
    )


def _with_targets(sources: DataFrame, share: float, max_copies: int) -> DataFrame:
    """Add ``target`` by water-filling: raise the words per unit weight until uncapped sources fill the budget."""
    weight = col("weight")
    capacity = col("source_size") * max_copies
    words_per_weight, prev_n_capped = 0.0, -1
    while True:
        is_capped = (weight > 0) & (capacity <= weight * words_per_weight)
        sums = (
            F.sum("source_size"),
            F.sum(when(is_capped, capacity).otherwise(0)),
            F.sum(when(~is_capped, weight)),
        )
        n_capped, total_words, capped_words, uncapped_weight = sources.agg(
            count_if(is_capped), *sums
        ).first()
        if n_capped <= prev_n_capped or not uncapped_weight:
            return sources.withColumn(
                "target", least(weight * words_per_weight, capacity.cast("double"))
            )
        words_per_weight = (share * total_words - capped_words) / uncapped_weight
        prev_n_capped = n_capped


def _tree_pivotal_round(
    rows: DataFrame, n_nodes: int, fan_in: int, seed: int
) -> DataFrame:
    """Round all but at most one ``fraction`` per source to 0 or 1. ``n_nodes`` bounds the leaves per source."""
    decided_dfs = []
    while True:
        group_key = xxhash64(lit(seed), lit(len(decided_dfs)), "origin", "node")
        # Process long documents first, so that the one left undecided tends to be short.
        ordered = rows.withColumn("meeting", group_key).repartition("meeting")
        ordered = ordered.sortWithinPartitions("meeting", desc("size"), "key")
        rounded = materialize(
            ordered.mapInArrow(_pivotal_round_groups, ordered.schema).drop("meeting")
        )
        if n_nodes == 1:
            return union_all([*decided_dfs, rounded])
        is_decided = col("fraction").isin(0.0, 1.0)
        decided_dfs.append(rounded.filter(is_decided))
        rows = rounded.filter(~is_decided).withColumn(
            "node", floor(col("node") / fan_in)
        )
        n_nodes = math.ceil(n_nodes / fan_in)


def _pivotal_round_groups(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Run sequential pivotal rounding per ``meeting`` group, carrying only the undecided row between batches."""
    carryover = None
    current_group = None
    rng = random.Random()
    for input_batch in batches:
        batch = (
            input_batch
            if carryover is None
            else pa.concat_batches([carryover, input_batch])
        )
        group_keys, sizes, fractions = (
            batch[name].to_pylist() for name in ("meeting", "size", "fraction")
        )
        pivot = None
        for row, group_key in enumerate(group_keys):
            if group_key != current_group:
                current_group, pivot = group_key, None
                rng.seed(current_group)
            if pivot is not None and 0 < fractions[row] < 1:
                pair = pivotal_step(
                    fractions[pivot],
                    sizes[pivot],
                    fractions[row],
                    sizes[row],
                    rng.random(),
                )
                fractions[pivot], fractions[row] = pair
                pivot = pivot if 0 < fractions[pivot] < 1 else None
            if 0 < fractions[row] < 1:
                pivot = row
        field_index = batch.schema.get_field_index("fraction")
        batch = batch.set_column(
            field_index,
            batch.schema.field(field_index),
            pa.array(fractions, pa.float64()),
        )
        carryover = None if pivot is None else batch.slice(pivot, 1)
        yield (
            batch
            if pivot is None
            else pa.concat_batches([batch[:pivot], batch[pivot + 1 :]])
        )
    if carryover is not None:
        yield carryover


def pivotal_step(
    prob_a: float, size_a: int, prob_b: float, size_b: int, draw: float
) -> tuple[float, float]:
    """Transfer expected words between two documents until one probability is 0 or 1. ``draw`` is uniform on [0, 1)."""
    gain = min((1 - prob_a) * size_a, prob_b * size_b)
    loss = min(prob_a * size_a, (1 - prob_b) * size_b)
    delta = gain if draw * (gain + loss) < loss else -loss
    return _snap_to_integer(prob_a + delta / size_a), _snap_to_integer(
        prob_b - delta / size_b
    )


def _snap_to_integer(probability: float) -> float:
    nearest = float(round(probability))
    return nearest if abs(probability - nearest) < _EPSILON else probability
