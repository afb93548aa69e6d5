"""Compare token counts with the reference tokenizer libraries. The garbled texts are synthetic."""

from functools import cache

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer
from tokenizers.models import BPE

from cardlens.llm import queries
from cardlens.llm.token_counts import count_tokens
from cardlens.llm.vocabularies import Vocabulary
from tests.llm.corpus import make_docs_df, generate_prose

TOKENIZER_FILES = ["word_bpe_49k.json", "byte_bpe_50k.json", "piece_bpe_32k.model"]
TEXT_FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\xa0 　​̸́\x00▁.,;!'<=éÀßΣİ5²中😀",
    *[
        "  ",
        "'s",
        "'LL",
        "word",
        "The",
        "<|endoftext|>",
        "<|ENDOFTEXT|>",
        "<|startoftext|>",
        "<s>",
    ],
]
SAMPLE_TEXTS = [
    None,
    "",
    " \n ",
    "It's 1984, isn't it?!  WE'LL see...\n\n\tOK",
    "café café ΟΔΟΣ İstanbul 中文没有空格 😀😀",
    "a<|endoftext|>b <|startoftext|>. <|EndOfText|>",
    "z" * 300 + " " + "z" * 300,
    generate_prose(3000, 1),
]


@cache
def library_counter(path: str):
    if path.endswith(".model"):
        processor = SentencePieceProcessor(model_file=path)
        return lambda text: len(processor.encode(text or ""))
    tokenizer = Tokenizer.from_file(path)
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False).ids)


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_pre_tokenization_preserves_token_count(tokenizer_dir, name):
    vocabulary = Vocabulary.read(f"{tokenizer_dir}/{name}")
    reference_counter = library_counter(f"{tokenizer_dir}/{name}")

    @settings(max_examples=600, deadline=None, database=None, derandomize=True)
    @given(
        st.lists(
            st.sampled_from(TEXT_FRAGMENTS) | st.characters(codec="utf-8"), max_size=14
        ).map("".join)
    )
    def check(text):
        assert sum(
            vocabulary.count_pieces(vocabulary.pre_tokens(text))
        ) == reference_counter(text)

    check()


@pytest.mark.parametrize(
    ("name", "broadcast_entries"),
    [
        (TOKENIZER_FILES[0], 0),
        (TOKENIZER_FILES[0], 10_000),
        *zip(TOKENIZER_FILES, [40] * 3),
    ],
)
def test_counts_match_library_for_any_broadcast_size(
    spark, tokenizer_dir, configure, name, broadcast_entries
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    counts = count_tokens(
        make_docs_df(spark, SAMPLE_TEXTS), f"{tokenizer_dir}/{name}", broadcast_entries
    ).collect()
    reference_counter = library_counter(f"{tokenizer_dir}/{name}")
    assert sorted(counts) == [
        (doc_id, len((text or "").encode()), reference_counter(text))
        for doc_id, text in enumerate(SAMPLE_TEXTS)
    ]


def test_sample_corpus_counts_match_library(spark, sample_dir, tokenizer_dir):
    texts = (
        pq.read_table(f"{sample_dir}/documents.parquet")
        .sort_by("doc_id")["text"]
        .to_pylist()
    )
    expected = list(
        map(library_counter(f"{tokenizer_dir}/{queries.TOKENIZER_FILE}"), texts)
    )
    actual = sorted(queries.token_counts(spark, sample_dir).collect())
    assert [(row.n_tokens, row.over_limit) for row in actual] == [
        (count, count > 2048) for count in expected
    ]


def test_rejects_tokenizer_whose_tokens_can_span_words(tmp_path):
    Tokenizer(BPE()).save(str(tmp_path / "unsplit.json"))
    with pytest.raises(ValueError, match="must either"):
        Vocabulary.read(str(tmp_path / "unsplit.json"))
