"""Queries that run the corpus operators with production settings on the tables in a data directory."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, crc32, length, lower, sha2, size

from cardlens.llm.decontamination import find_contamination
from cardlens.llm.digest_index import DigestIndex
from cardlens.llm.languages import fit_language_model, identify_languages
from cardlens.llm.main_text import extract_main_text, select_content_paths
from cardlens.llm.mixing import plan_mix, round_robin_weights
from cardlens.llm.near_duplicates import SimilarityConfig, find_near_duplicates
from cardlens.llm.pseudonyms import pseudonymise
from cardlens.llm.quality import QualityModel, fit_quality_model, score_quality
from cardlens.llm.token_counts import count_tokens

TOKENIZER_FILE = "word_bpe_49k.json"
CONTEXT_TOKENS = 2048
MIN_QUALITY = 0.7
SOURCE_WEIGHTS = (1, 2, 3)

# Spark redacts config values whose key contains "secret". Anyone can reverse pseudonyms created with the demo key.
PSEUDONYM_KEY_SETTING = "spark.cardlens.pseudonyms.secret"
DEMO_KEY = "public key for trial runs"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet file or directory ``<name>.parquet`` from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def is_held_out() -> Column:
    """Return whether ``doc_id`` is in the 25% holdout split that is excluded from training. False for a null id."""
    return (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)


def quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Fit the quality classifier on the labelled documents outside the holdout split."""
    labels = read_table(spark, data_dir, "labels").filter(~is_held_out())
    return fit_quality_model(read_table(spark, data_dir, "documents"), labels)


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count each document's bytes and tokens, and flag documents that exceed the context window.

    ``tokenizer_dir`` defaults to the TOKENIZER_DIR environment variable.
    """
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    counts = count_tokens(read_table(spark, data_dir, "documents"), path)
    return counts.withColumn("over_limit", col("n_tokens") > CONTEXT_TOKENS)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and whether it meets ``MIN_QUALITY``."""
    scores = score_quality(
        read_table(spark, data_dir, "documents"), quality_model(spark, data_dir)
    )
    predicted = (col("score") >= MIN_QUALITY).cast("int")
    return scores.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted.alias("predicted")
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page, with boilerplate removed."""
    pages = read_table(spark, data_dir, "pages")
    articles = extract_main_text(pages, select_content_paths(pages))
    return articles.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars"), "path"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the words each document contributes to a corpus-sized mix, with round-robin source weights 1, 2, 3."""
    docs = read_table(spark, data_dir, "documents")
    return plan_mix(docs, round_robin_weights(docs, SOURCE_WEIGHTS)).drop("key")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's primary language and the number of languages detected in it."""
    docs = read_table(spark, data_dir, "documents")
    predictions = identify_languages(
        docs, fit_language_model(docs.filter(~is_held_out()))
    )
    n_languages = size("mixture").alias("n_languages")
    return predictions.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score", n_languages
    )


def pseudonymised_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pseudonymise the PII in each document, using the key configured in ``PSEUDONYM_KEY_SETTING``."""
    return pseudonymise(
        read_table(spark, data_dir, "documents"),
        spark.conf.get(PSEUDONYM_KEY_SETTING, DEMO_KEY),
    )


def exact_duplicates(
    spark: SparkSession, data_dir: str, index_path: str | None = None
) -> DataFrame:
    """Map each document to the one kept among its exact duplicates. Without ``index_path`` the index starts empty."""
    index = (
        DigestIndex(spark, index_path) if index_path else DigestIndex.temporary(spark)
    )
    dedup_results = index.add(read_table(spark, data_dir, "documents"))
    return dedup_results.select(
        "doc_id",
        "keep_id",
        "group_size",
        "kept",
        lower(F.hex("digest")).alias("text_sha256"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents, linking pairs with at least 85% Jaccard similarity on five-word shingles."""
    return find_near_duplicates(
        read_table(spark, data_dir, "documents"), SimilarityConfig(percent=85)
    ).drop("key")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that overlap the benchmark, and hash the ids of the matched benchmark items."""
    contamination = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )
