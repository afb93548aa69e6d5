"""End-to-end pipeline test on a synthetic corpus with injected junk, duplicates and contamination."""

from collections import Counter

import corpus_pipeline
from cardlens.sources.literals import create_literal_df
from tests.llm.corpus import generate_junk_text, generate_prose


def test_drops_bad_documents_and_keeps_all_clean_documents_of_upweighted_source(
    spark, tmp_path
):
    benchmark_text = generate_prose(20, 999)
    clean_texts = {doc_id: generate_prose(200, doc_id) for doc_id in range(120)}
    bad_texts = {
        **{200 + i: generate_junk_text(200, i) for i in range(30)},
        -1: clean_texts[1].replace("A", "a"),
        301: clean_texts[2] + " One more sentence.",
        302: f"{generate_prose(100, 302)} {benchmark_text}",
    }
    rows = [
        (n, text, "a" if 40 <= n < 120 else "b")
        for n, text in {**clean_texts, **bad_texts}.items()
    ]
    labels = [(n, int(n in clean_texts)) for n in (*range(30, 120), *range(206, 230))]
    tables = {
        "documents": create_literal_df(
            spark, rows, "doc_id long, text string, source string"
        ),
        "labels": create_literal_df(spark, labels, "doc_id long, quality int"),
        "benchmark": create_literal_df(
            spark, [(1, benchmark_text)], "item_id long, text string"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(str(tmp_path / f"{name}.parquet"))

    output_rows = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert Counter(
        row.doc_id for row in output_rows if row.source == "b"
    ) == dict.fromkeys(range(40), 2)
    assert Counter(row.source for row in output_rows) == {"a": 40, "b": 80}
    assert set(output_rows) <= set(rows)
