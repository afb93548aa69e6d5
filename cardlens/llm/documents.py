"""Shared column expressions and join helpers for the documents DataFrame."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, coalesce, lit, struct, translate, xxhash64

from cardlens.operators.joins import is_broadcastable

# Matches a word, treating only ASCII whitespace as a delimiter.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty(docs: DataFrame, col_name: str = "text") -> Column:
    """Return the text column with nulls replaced by empty strings."""
    return coalesce(docs[col_name], lit(""))


def ascii_lower(text: Column) -> Column:
    """Lowercase only A-Z in ``text``, so the result does not depend on the Unicode version."""
    return translate(text, ascii_uppercase, ascii_lowercase)


def document_key(docs: DataFrame) -> Column:
    """Build a join key from the ID and a text hash, to distinguish documents even when IDs are null or reused.

    The key is non-null and deterministic, so a retried task computes the same value.
    """
    # Cast to the exact type the key has once materialized, so joins on it can reuse an earlier shuffle.
    return struct(docs["doc_id"], xxhash64(text_or_empty(docs))).cast(
        "struct<doc_id: long, fingerprint: long>"
    )


def anti_join(docs: DataFrame, join_key: Column, excluded_keys: DataFrame) -> DataFrame:
    """Drop the rows of ``docs`` whose ``join_key`` is in ``excluded_keys``, a materialized single-column DataFrame.

    The keys are broadcast when small enough, to avoid shuffling the document text.
    """
    right = (
        broadcast(excluded_keys) if is_broadcastable(excluded_keys) else excluded_keys
    )
    return docs.join(right, join_key == right[0], "left_anti")


def join_documents(df: DataFrame, docs: DataFrame) -> DataFrame:
    """Join ``df`` to ``docs`` on ``key``, adding the full document as the struct column ``row``.

    If several documents have the same ID and text, an arbitrary one is used.
    """
    keyed_docs = docs.select(document_key(docs).alias("key"), struct("*").alias("row"))
    return df.join(keyed_docs.dropDuplicates(["key"]), "key")


def bounded_sample(df: DataFrame, limit: int, by: Column | str) -> DataFrame:
    """Deterministically sample close to, but at most, ``limit`` rows by hashing ``by``. Smaller inputs keep all rows."""
    uniform_hash = xxhash64(by) / lit(2.0**64) + 0.5
    return (
        df.filter(uniform_hash <= limit / max(df.count(), 1))
        .orderBy(uniform_hash)
        .limit(limit)
    )
