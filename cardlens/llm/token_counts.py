"""Exact token counting that tokenises each distinct pre-token in the corpus only once.

The first pass finds the distinct pre-tokens and counts their subword pieces. The second joins those counts to each
document's pre-token frequencies and sums the products, so per-document token ids are never materialised. The most
frequent pre-tokens, which would be the join's hot keys, are broadcast and joined map-side. Only the rare ones, a few
percent of all occurrences, are shuffled.
"""

from collections import Counter
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    explode,
    expr,
    floor,
    lit,
    log2,
    octet_length,
    sequence,
    when,
    xxhash64,
)

from cardlens.llm.documents import document_key, text_or_empty
from cardlens.llm.vocabularies import Vocabulary
from cardlens.llm.workers import sanitize_utf8, ship_package_to_executors, iter_slices
from cardlens.operators.joins import HotKeys, skew_aware_join
from cardlens.sources.scratch import materialize

# Longer pre-tokens are never broadcast, so the number of entries bounds the broadcast's size.
_MAX_BROADCAST_LENGTH = 64
# A task flushes its pre-token counter when it reaches this many entries.
_MAX_COUNTER_ENTRIES = 500_000


def count_tokens(
    docs: DataFrame, tokenizer_path: str, broadcast_entries: int = 400_000
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` for each row, matching the tokenizer library's counts.

    No BOS or EOS token is added, nothing is truncated, and the string of a special token inside a text counts as
    that token. Null and empty texts have 0 bytes and 0 tokens. Duplicate rows and rows with a null id each produce
    their own output row, empty input produces no rows, and other columns are ignored. ``broadcast_entries`` bounds
    the broadcast part of the join and does not affect the result.
    """
    sc = docs.sparkSession.sparkContext
    ship_package_to_executors(docs.sparkSession)
    vocabulary = sc.broadcast(Vocabulary.read(tokenizer_path))
    texts = docs.select(
        document_key(docs).alias("key"),
        octet_length(text_or_empty(docs)).cast("long").alias("n_bytes"),
        sanitize_utf8(docs).alias("text"),
    )
    common, rare = _split_by_frequency(
        _piece_counts(texts, vocabulary), broadcast_entries
    )
    common = sc.broadcast(common.select("pre_token", "n_pieces").toArrow())

    terms = texts.mapInArrow(
        partial(_document_terms, vocabulary=vocabulary, common=common),
        f"key {texts.schema['key'].dataType.simpleString()}, n_bytes long, pre_token string, amount long",
    )
    # Subtotal rows have a null pre-token. Salt the join key so they do not all land in one partition.
    terms = terms.withColumn(
        "pre_token", coalesce("pre_token", xxhash64("key").cast("string"))
    )
    hot_keys = HotKeys(rare, spread_by="key", counted_in="frequency")
    joined_df = skew_aware_join(
        terms, rare.select("pre_token", "n_pieces"), "pre_token", "left", hot_keys
    )

    multiplier = when(col("n_bytes").isNull(), col("n_pieces")).otherwise(1)
    totals = joined_df.groupBy("key").agg(
        count("n_bytes").alias("copies"),
        F.max("n_bytes").alias("n_bytes"),
        F.sum(col("amount") * multiplier).alias("tokens"),
    )
    exploded_df = totals.withColumn("copy", explode(sequence(lit(1), "copies")))
    return exploded_df.select(
        "key.doc_id", "n_bytes", expr("tokens div copies").alias("n_tokens")
    )


def _piece_counts(texts: DataFrame, vocabulary: Broadcast) -> DataFrame:
    """Return each distinct ``pre_token`` with its corpus ``frequency`` and ``n_pieces``."""

    @arrow_udf("int")
    def n_pieces(pre_tokens: pa.Array) -> pa.Array:
        return pa.array(
            vocabulary.value.count_pieces(pre_tokens.to_pylist()), pa.int32()
        )

    count_partition = partial(_count_pre_tokens, vocabulary=vocabulary)
    partial_counts = texts.select("text").mapInArrow(
        count_partition, "pre_token string, frequency long"
    )
    frequencies = partial_counts.groupBy("pre_token").agg(
        F.sum("frequency").alias("frequency")
    )
    return materialize(frequencies.withColumn("n_pieces", n_pieces("pre_token")))


def _split_by_frequency(
    piece_counts: DataFrame, max_entries: int
) -> tuple[DataFrame, DataFrame]:
    """Split the pre-tokens into at most ``max_entries`` short, frequent ones and the rest."""
    is_short = octet_length("pre_token") <= _MAX_BROADCAST_LENGTH
    frequency_bucket = floor(4 * log2("frequency"))
    histogram = (
        piece_counts.filter(is_short).groupBy(frequency_bucket).count().collect()
    )
    cutoff_bucket, n_entries = -1, 0
    for bucket, bucket_size in sorted(histogram, reverse=True):
        n_entries += bucket_size
        if n_entries > max_entries:
            cutoff_bucket = bucket
            break
    is_common = is_short & (frequency_bucket > cutoff_bucket)
    return piece_counts.filter(is_common), piece_counts.filter(~is_common)


def _count_pre_tokens(
    batches: Iterator[pa.RecordBatch], vocabulary: Broadcast
) -> Iterator[pa.RecordBatch]:
    def flush() -> pa.RecordBatch:
        columns = {
            "pre_token": pa.array(counts.keys(), pa.string()),
            "frequency": pa.array(counts.values(), pa.int64()),
        }
        counts.clear()
        return pa.record_batch(columns)

    counts: Counter[str] = Counter()
    for batch in batches:
        for text in batch["text"]:
            counts.update(vocabulary.value.pre_tokens(text.as_py()))
            if len(counts) >= _MAX_COUNTER_ENTRIES:
                yield flush()
    yield flush()


def _document_terms(
    batches: Iterator[pa.RecordBatch], vocabulary: Broadcast, common: Broadcast
) -> Iterator[pa.RecordBatch]:
    """Yield a subtotal row per document, plus a frequency row for each of its rare pre-tokens.

    The subtotal row holds the document's byte count and the token count of its common pre-tokens.
    """
    piece_counts = dict(zip(*common.value.to_pydict().values(), strict=True))
    for batch in batches:
        for row_slice in iter_slices(batch["text"]):
            docs = batch[row_slice]
            subtotals = []
            doc_indices = []
            rare_pre_tokens = []
            frequencies = []
            for doc_index, text in enumerate(docs["text"].to_pylist()):
                subtotal = 0
                for pre_token, frequency in Counter(
                    vocabulary.value.pre_tokens(text)
                ).items():
                    if (n_pieces := piece_counts.get(pre_token)) is not None:
                        subtotal += n_pieces * frequency
                    else:
                        doc_indices.append(doc_index)
                        rare_pre_tokens.append(pre_token)
                        frequencies.append(frequency)
                subtotals.append(subtotal)
            yield _build_terms_batch(
                docs["key"], docs["n_bytes"], [None] * len(docs), subtotals
            )
            keys = docs["key"].take(pa.array(doc_indices, pa.int32()))
            yield _build_terms_batch(
                keys, pa.nulls(len(keys), pa.int64()), rare_pre_tokens, frequencies
            )


def _build_terms_batch(
    keys: pa.Array, n_bytes: pa.Array, pre_tokens: list, amounts: list[int]
) -> pa.RecordBatch:
    columns = [
        keys,
        n_bytes,
        pa.array(pre_tokens, pa.string()),
        pa.array(amounts, pa.int64()),
    ]
    return pa.record_batch(columns, ["key", "n_bytes", "pre_token", "amount"])
