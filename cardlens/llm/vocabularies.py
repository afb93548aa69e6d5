"""Tokenizer loading and pre-tokenization that splits text without changing its tokens."""

import re
from dataclasses import dataclass
from functools import lru_cache
from pathlib import Path

from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

# Both patterns split only at boundaries the tokenizer is guaranteed to split at, regardless of its Unicode version.
# Ordinary words are matched individually. Anything else stays in one chunk for the tokenizer to split itself.
# For tokenizers that drop whitespace: match a word of Latin letters, or else everything up to the next whitespace.
_BARE_WORDS = re.compile(r"[A-Za-zÀ-ÖØ-öø-ÿ]++(?=[\s.,;:!?])|\S+", re.ASCII)
# For tokenizers that attach a space to the following word: match everything up to the next single space.
_WHITESPACE_CHUNK_PATTERN = re.compile(
    r"[\s▁]*+[^\s▁]*+(?:(?! [^\s▁])[\s▁]++[^\s▁]*+)*+"
)


@dataclass(frozen=True)
class Vocabulary:
    """A ``tokenizers`` .json or ``sentencepiece`` .model file, held in a form that can be serialized to executors."""

    content: bytes
    is_sentencepiece: bool
    pattern: re.Pattern

    @classmethod
    def read(cls, path: str) -> "Vocabulary":
        """Load a tokenizer file from the driver's local filesystem."""
        file_path = Path(path)
        if file_path.suffix not in (".json", ".model"):
            raise ValueError(f"{path} is neither a .json nor a .model file")
        content = file_path.read_bytes()
        if file_path.suffix == ".model":
            return cls(content, True, _WHITESPACE_CHUNK_PATTERN)
        return cls(content, False, _get_split_pattern(_load_tokenizer(content)))

    def pre_tokens(self, text: str) -> list[str]:
        """Split ``text`` into pre-tokens that can be tokenized independently."""
        # SentencePiece prepends a space so that the first word is tokenized like any other.
        return self.pattern.findall(f" {text}" if self.is_sentencepiece else text)

    def count_pieces(self, pre_tokens: list[str]) -> list[int]:
        """Return the token count of each pre-token, excluding special tokens such as BOS and EOS."""
        if self.is_sentencepiece:
            encoded = _load_sentencepiece(self.content).encode(
                [chunk[1:] for chunk in pre_tokens], num_threads=1
            )
            return [len(token_ids) for token_ids in encoded]
        tokenizer = _load_tokenizer(self.content)
        return [
            len(tokenizer.encode(chunk, add_special_tokens=False))
            for chunk in pre_tokens
        ]


def _get_split_pattern(tokenizer: Tokenizer) -> re.Pattern:
    pre_tokenizer = tokenizer.pre_tokenizer
    if isinstance(pre_tokenizer, ByteLevel):
        if (
            pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
            and tokenizer.normalizer is None
        ):
            return _WHITESPACE_CHUNK_PATTERN
    elif pre_tokenizer and [
        chunk for chunk, _ in pre_tokenizer.pre_tokenize_str(" a b,\nc ")
    ] == ["a", "b", ",", "c"]:
        return _BARE_WORDS
    raise ValueError(
        "The tokenizer must either drop white space and split off punctuation, or be plain byte-level"
    )


@lru_cache(maxsize=2)
def _load_tokenizer(content: bytes) -> Tokenizer:
    tokenizer = Tokenizer.from_buffer(content)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


@lru_cache(maxsize=2)
def _load_sentencepiece(content: bytes) -> SentencePieceProcessor:
    return SentencePieceProcessor(model_proto=content)
