"""Helpers for building small synthetic test corpora."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from cardlens.sources.literals import create_literal_df

SYLLABLES = {
    "aa": "th an er in on re ed st ou ing".split(),
    "bb": "sch ung ei ch ü ber tz keit ö pf".split(),
    "cc": "да ни ко ра ст ве ло ми пу жи".split(),
}


def words(count: int, seed: int, lang: str = "aa") -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(count)
    ]


def generate_prose(count: int, seed: int, lang: str = "aa") -> str:
    """Generate ``count`` words in a synthetic language, grouped into nine-word sentences."""
    tokens = words(count, seed, lang)
    return " ".join(
        " ".join(tokens[start : start + 9]).capitalize() + "."
        for start in range(0, count, 9)
    )


def generate_junk_text(count: int, seed: int) -> str:
    """Generate low-quality text that is all caps, symbol-heavy or one repeated word, depending on the seed."""
    tokens = words(count, seed)
    return [
        "!! ".join(tokens).upper(),
        "### ".join(tokens),
        " ".join(["".join(tokens[:2])] * count),
    ][seed % 3]


def make_docs_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame from the texts, with sequential ids starting at 0."""
    return create_literal_df(spark, enumerate(texts), "doc_id long, text string")


def collect_ordered_by_id(df: DataFrame, column: str) -> list:
    """Collect the values of ``column``, ordered by the DataFrame's first column."""
    return [row[column] for row in sorted(df.collect(), key=lambda row: row[0])]
