"""Detect and remove benchmark contamination in training documents.

The benchmark's word n-grams are broadcast as a hash table. Documents are scanned map-side, each hash match is
verified against the actual words, and only the matches are shuffled. The implementation uses only built-in Spark
functions.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_except,
    array_intersect,
    array_join,
    broadcast,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    count_if,
    element_at,
    explode,
    flatten,
    get,
    greatest,
    least,
    lit,
    octet_length,
    pmod,
    posexplode,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    substr,
    transform,
    when,
    xxhash64,
)

from cardlens.llm.documents import ascii_lower, document_key, text_or_empty, anti_join
from cardlens.operators.joins import skew_aware_join, union_all
from cardlens.sources.scratch import materialize

# Word delimiters: all non-alphanumeric ASCII characters.
SEPARATORS = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"

# Documents are scanned in overlapping segments of this many words, to avoid copying a long row once per word.
_SEGMENT_WORDS = 256
# Hash table overhead in bytes, excluding the text itself: per entry and per word.
_ENTRY_BYTES, _WORD_BYTES = 96, 16


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    ngram_size: int = 13,
    min_percent: int = 5,
    broadcast_bytes: int = 128 << 20,
) -> DataFrame:
    """Find the words in each row of ``docs`` that overlap with ``benchmark`` (``item_id``, ``text``).

    Words are compared after lowercasing A-Z. Each item is split into n-grams of ``ngram_size`` words; a shorter item
    forms a single n-gram. Every word inside a matching n-gram is a hit. The result has ``doc_id``, ``n_words``,
    ``n_hit``, the sorted ``hit_words`` (1-based positions) and ``item_ids`` (as strings), the document ``key``, and
    ``contaminated``, which is true if there are hits and they cover at least ``min_percent`` of the words.

    Null and empty texts have no words, in either input. Items with a null ID produce hits but are not listed, and
    duplicate items count once. Duplicate rows and rows with a null ID each produce an output row. An empty benchmark
    matches nothing, empty ``docs`` returns no rows, and other columns are ignored. If the hash table would exceed
    ``broadcast_bytes``, it is split into shards of that size and the documents are scanned once per shard.
    """
    shards = _build_ngram_shards(benchmark, ngram_size, broadcast_bytes)
    hits = union_all(
        materialize(_match_ngrams(docs, shard, ngram_size)) for shard in shards
    )
    if len(shards) > 1:
        merge_aggs = (
            _sorted_union(collect_list(name)).alias(name)
            for name in ("hit_words", "item_ids")
        )
        hits = hits.groupBy("key", "n_words", "copies").agg(*merge_aggs)

    n_hit = size("hit_words").cast("long")
    return hits.withColumn("copy", explode(sequence(lit(1), "copies"))).select(
        "key.doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        ((n_hit > 0) & (100 * n_hit >= min_percent * col("n_words"))).alias(
            "contaminated"
        ),
        "hit_words",
        "item_ids",
        "key",
    )


def drop_contaminated(docs: DataFrame, findings: DataFrame) -> DataFrame:
    """Drop the rows of ``docs`` flagged as contaminated in ``findings``, the output of ``find_contamination``."""
    return anti_join(
        docs,
        document_key(docs),
        materialize(findings.filter("contaminated").select("key").distinct()),
    )


def cut_contaminated_spans(docs: DataFrame, findings: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``text`` for each row, with every span of hit words removed.

    Text around a span is preserved. Texts without hits, including nulls, are returned unchanged.
    """
    hits = materialize(
        findings.filter(col("n_hit") > 0).select("key", "hit_words").distinct()
    )
    joined = skew_aware_join(
        docs.select("doc_id", "text", document_key(docs).alias("key")),
        hits,
        "key",
        "left",
    )

    # Word n is token 2n and the separator before it is token 2n - 1. Prepending a space guarantees the first separator.
    tokens = regexp_extract_all(
        concat(lit(" "), "text"), lit(f"[{SEPARATORS}]+|[^{SEPARATORS}]+"), 0
    )
    continuations = array_intersect(
        "hit_words", transform("hit_words", lambda n: n + 1)
    )
    drop_indices = concat(
        transform("hit_words", lambda n: 2 * n),
        transform(continuations, lambda n: 2 * n - 1),
    )
    keep_indices = array_except(sequence(lit(1), size("pieces")), drop_indices)
    clean_text = substr(
        array_join(transform(keep_indices, lambda n: element_at("pieces", n)), ""),
        lit(2),
    )
    has_hits = col("hit_words").isNotNull()
    tokenized = joined.withColumn("pieces", when(has_hits, tokens))
    return tokenized.select(
        "doc_id", when(has_hits, clean_text).otherwise(col("text")).alias("text")
    )


def _tokenize(df: DataFrame) -> Column:
    return regexp_extract_all(
        ascii_lower(text_or_empty(df)), lit(f"[^{SEPARATORS}]+"), 0
    )


def _sorted_union(arrays: Column) -> Column:
    return sort_array(array_distinct(flatten(arrays)))


def _build_ngram_shards(
    benchmark: DataFrame, ngram_size: int, shard_bytes: int
) -> list[DataFrame]:
    """Hash-partition the distinct (``window``, ``item_id``) pairs into shards of up to roughly ``shard_bytes``."""
    items = benchmark.select(
        col("item_id").cast("string"), _tokenize(benchmark).alias("words")
    )
    starts = sequence(lit(1), greatest(size("words") - ngram_size + 1, lit(1)))
    ngram = explode(
        transform(starts, lambda start: F.slice("words", start, ngram_size))
    )
    ngrams = materialize(
        items.select("item_id", ngram.alias("window"))
        .filter(size("window") > 0)
        .distinct()
    )

    entry_bytes = (
        _ENTRY_BYTES
        + _WORD_BYTES * size("window")
        + octet_length(concat_ws("", "window", "item_id"))
    )
    n_shards = math.ceil((ngrams.agg(F.sum(entry_bytes)).first()[0] or 1) / shard_bytes)
    shard_id = pmod(xxhash64("window", "item_id"), lit(n_shards))
    return [ngrams.filter(shard_id == i) for i in range(n_shards)]


def _match_ngrams(docs: DataFrame, ngrams: DataFrame, ngram_size: int) -> DataFrame:
    """Return ``n_words``, the row count (``copies``), ``hit_words`` and ``item_ids`` for each document ``key``."""
    tokenized = docs.select(
        document_key(docs).alias("key"), _tokenize(docs).alias("words")
    )
    segments = transform(
        sequence(lit(0), size("words"), lit(_SEGMENT_WORDS)),
        lambda offset: F.slice("words", offset + 1, _SEGMENT_WORDS + ngram_size - 1),
    )
    # Count words before exploding. Doing both in one projection would copy the full word array into every segment row.
    with_counts = tokenized.withColumn("n_words", size("words").cast("long"))
    segmented = with_counts.select(
        "key", "n_words", posexplode(segments).alias("segment_no", "segment")
    )
    # Position 0 is a sentinel with no word. It keeps documents without hits in the result.
    starts = sequence(lit(0), least(size("segment"), lit(_SEGMENT_WORDS)))
    positions = segmented.withColumn("start", explode(starts))

    # Prefilter on the first word to find which n-gram lengths, if any, need hashing at each position.
    prefixes = ngrams.select(
        xxhash64(col("window")[0]).alias("opening"), size("window").alias("length")
    )
    first_word = get("segment", col("start") - 1)
    prefix_hash = when(first_word.isNotNull(), xxhash64(first_word))
    candidates = positions.join(
        broadcast(prefixes.distinct()), prefix_hash == col("opening"), "left"
    )
    doc_ngram = F.slice("segment", "start", "length")
    ngram_lookup = broadcast(ngrams.withColumn("hash", xxhash64("window")))
    matched = candidates.join(ngram_lookup, xxhash64(doc_ngram) == col("hash"), "left")

    is_hit = (
        col("window").isNotNull()
        & (size("window") == col("length"))
        & (doc_ngram == col("window"))
    )
    is_sentinel = (col("segment_no") == 0) & (col("start") == 0)
    span_start = col("segment_no") * _SEGMENT_WORDS + col("start")
    span = when(
        ~is_sentinel,
        struct(
            span_start.alias("first"), (span_start + col("length") - 1).alias("last")
        ),
    )
    verified = matched.filter(is_sentinel | is_hit)
    hits = verified.select("key", "n_words", span.alias("span"), "item_id")
    hit_words = transform(
        collect_set("span"),
        lambda hit_span: sequence(hit_span["first"], hit_span["last"]),
    )
    return hits.groupBy("key", "n_words").agg(
        count_if(col("span").isNull()).alias("copies"),
        _sorted_union(hit_words).alias("hit_words"),
        sort_array(collect_set("item_id")).alias("item_ids"),
    )
