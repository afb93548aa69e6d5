"""Build a training mix from raw documents: quality filtering, deduplication, decontamination and source weighting.

Each stage takes the Spark session, the previous stage's output and the data directory, which contains
``documents``, ``labels`` and ``benchmark``. It returns rows from its input with all columns unchanged, regardless
of their names, and returns no rows for an empty input. Null text is treated as empty, long texts are not truncated,
and rows without an id are processed like any other. Duplicate rows are kept or dropped together unless a stage
says otherwise.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from cardlens.llm.decontamination import drop_contaminated, find_contamination
from cardlens.llm.digest_index import DigestIndex, drop_exact_duplicates
from cardlens.llm.mixing import apply_mix, plan_mix, round_robin_weights
from cardlens.llm.near_duplicates import drop_near_duplicates
from cardlens.llm.quality import drop_low_quality
from cardlens.llm.queries import MIN_QUALITY, SOURCE_WEIGHTS, quality_model, read_table
from cardlens.session import build_session
from cardlens.sources.scratch import materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the rows that pass the quality classifier, which scores each row on its text alone."""
    return drop_low_quality(docs, quality_model(spark, sf_dir), MIN_QUALITY)


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping the row with the largest id. Duplicate rows collapse to one."""
    return drop_exact_duplicates(docs, DigestIndex.temporary(spark))


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster, linked at 80% similarity of five-word shingles.

    Texts with no words never match and are kept. Duplicate rows collapse to one.
    """
    return drop_near_duplicates(docs)


def remove_benchmark_text(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows in which at least 5% of the words overlap with the benchmark. Texts with no words are kept."""
    return drop_contaminated(
        docs, find_contamination(docs, read_table(spark, sf_dir, "benchmark"))
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each row up to three times so that every source, including null, reaches its target weight.

    Texts with no words are dropped.
    """
    return apply_mix(docs, plan_mix(docs, round_robin_weights(docs, SOURCE_WEIGHTS)))


PIPELINE_STAGES = [
    ("quality", filter_quality),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("decontamination", remove_benchmark_text),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents. Each result is stored as Parquet and read again by the next."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in PIPELINE_STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=run.__doc__)
    parser.add_argument(
        "data_dir",
        help="the folder of documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output", help="a new Parquet folder for the mix")
    options = parser.parse_args()
    run(build_session(), options.data_dir).write.parquet(options.output)
