"""Fixtures for edge-case documents and their data directories. All texts are synthetic."""

import os

import pytest
from pyspark.sql.functions import col, concat, lit

from cardlens.sources.literals import create_literal_df
from tests.llm.corpus import generate_junk_text, generate_prose

# Names that the operators use for output and intermediate columns, plus one that needs quoting.
COLLIDING_COLUMN_NAMES = (
    "key row size copies copy kept digest score found words node weight target taken signature spans a.b"
).split()


@pytest.fixture(scope="session")
def tokenizer_dir():
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="session")
def odd_tables(spark):
    """Build tables with nulls, empty and very long texts, duplicate rows and ids, and colliding column names."""
    edge_case_rows = [
        (1, None, "aa", "web"),
        (2, "", None, None),
        (3, " \t\n", "aa", "web"),
        (4, "x", "aa", None),
        (5, generate_prose(60_000, 5), "aa", "books"),
        (6, "y" * 100_000, None, "web"),
        *[(7, generate_prose(50, 7), "aa", "web")] * 3,
        (8, generate_prose(50, 8), "aa", "web"),
        (8, generate_prose(50, 9, "bb"), "bb", "books"),
        (None, generate_prose(50, 10), "aa", "web"),
        (None, generate_prose(50, 11), "aa", "web"),
        (None, None, None, None),
    ]
    regular_rows = [
        (
            n,
            generate_junk_text(80, n) if n % 4 == 0 else generate_prose(80, n),
            "aa",
            "web",
        )
        for n in range(100, 180)
    ]
    docs = create_literal_df(
        spark,
        edge_case_rows + regular_rows,
        "doc_id long, text string, lang string, source string",
    )
    docs = docs.withColumns({name: lit(name) for name in COLLIDING_COLUMN_NAMES})
    labels = [(n, int(n % 4 > 0)) for n in range(100, 180)] + [
        (None, 1),
        (1, None),
        (7, 1),
        (7, 1),
        (8, 0),
        (8, 1),
    ]
    items = [
        (1, generate_prose(20, 101)),
        (1, generate_prose(20, 101)),
        (None, generate_prose(20, 102)),
        (2, None),
        (3, ""),
    ]
    url = concat(lit("https://"), "source", lit(".example/")).alias("url")
    html = concat(lit("<p>"), "text").alias("html")
    return {
        "documents": docs,
        "labels": create_literal_df(spark, labels, "doc_id long, quality int"),
        "benchmark": create_literal_df(
            spark, items, "item_id long, text string"
        ).withColumn("words", lit(1)),
        "pages": docs.select(col("doc_id").alias("page_id"), url, html, "*"),
    }


@pytest.fixture(scope="session")
def odd_corpus(odd_tables, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("odd_corpus")
    for name, df in odd_tables.items():
        df.repartition(2).write.parquet(str(data_dir / f"{name}.parquet"))
    return str(data_dir)


@pytest.fixture(scope="session")
def empty_corpus(odd_tables, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("empty_corpus")
    for name, df in odd_tables.items():
        df.limit(0).write.parquet(str(data_dir / f"{name}.parquet"))
    return str(data_dir)
