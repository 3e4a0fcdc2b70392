"""Tokenization with a published byte-level BPE vocabulary, read from a file of base64 tokens and their ranks."""

import base64
import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, struct

from ledgerfold.llm.arrays import TextBlock, binary_array, list_array, iter_text_blocks
from ledgerfold.llm.corpus import text_bytes, with_struct_fields

DEFAULT_VOCABULARY = "byte_bpe_50k.tiktoken"
# Pre-tokenization pattern used by GPT-2-style byte-level BPE vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# BPE merging is quadratic in word length, so longer runs without a space are split.
MAX_WORD_BYTES = 4096
WORD_CACHE_SIZE = 1 << 20
BLOCK_BYTES = 1 << 22


class Tokenizer:
    """BPE tokenizer that encodes each distinct word once and appends a separator (max rank + 1) to every text."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.separator = max(ranks.values()) + 1
        self._encoding = tiktoken.Encoding(
            "corpus", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )
        self._sizes: dict[bytes, int] = {}

    def count(self, block: TextBlock) -> pa.Array:
        """Return the token count of each text."""
        words, row_indices = _split_words(block)
        if len(self._sizes) > WORD_CACHE_SIZE:
            self._sizes.clear()
        cache = self._sizes
        distinct_words = words.dictionary.to_numpy(zero_copy_only=False)
        token_counts = np.array(
            [
                cache.get(word) or cache.setdefault(word, len(self._ids(word)))
                for word in distinct_words
            ]
        )
        return pa.array(
            np.bincount(
                row_indices, token_counts[words.indices.to_numpy()], len(block)
            ).astype(np.int64)
            + 1
        )

    def encode(self, block: TextBlock) -> pa.Array:
        """Return the token ids of each text."""
        words, row_indices = _split_words(block)
        encoded_words = pa.array(
            [self._ids(word) for word in words.dictionary.to_pylist()],
            pa.list_(pa.int32()),
        )
        ids = encoded_words.take(words.indices)
        counts = np.bincount(
            row_indices, ids.value_lengths().to_numpy(), len(block)
        ).astype(np.int64)
        return list_array(
            np.insert(ids.flatten().to_numpy(), np.cumsum(counts), self.separator),
            counts + 1,
        )

    def _ids(self, word: bytes) -> list[int]:
        return self._encoding.encode_ordinary(word.decode(errors="replace"))


def read_vocabulary(path: str | None = None) -> dict[bytes, int]:
    """Read token ranks from a vocabulary file, defaulting to the 50k vocabulary in ``TOKENIZER_DIR``."""
    file = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    return {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, file.read_bytes().splitlines())
    }


def with_token_counts(docs: DataFrame, vocab_path: str | None = None) -> DataFrame:
    """Add ``n_tokens``. The count includes the trailing separator, so a null or empty text has one token."""
    return _apply_tokenizer(docs, vocab_path, Tokenizer.count, "n_tokens", "BIGINT")


def with_token_ids(docs: DataFrame, vocab_path: str | None = None) -> DataFrame:
    """Add ``token_ids``, the tokens that ``with_token_counts`` counts."""
    return _apply_tokenizer(
        docs, vocab_path, Tokenizer.encode, "token_ids", "ARRAY<INT>"
    )


def _apply_tokenizer(
    docs: DataFrame, vocab_path: str | None, method, output_col: str, return_type: str
) -> DataFrame:
    ranks = docs.sparkSession.sparkContext.broadcast(read_vocabulary(vocab_path))

    @arrow_udf(return_type)
    def tokenize(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokenizer = Tokenizer(ranks.value)
        for texts in batches:
            yield pa.concat_arrays(
                [
                    method(tokenizer, block)
                    for block in iter_text_blocks(texts, BLOCK_BYTES)
                ]
            )

    return with_struct_fields(docs, struct(tokenize(text_bytes())), [output_col])


def _split_words(block: TextBlock) -> tuple[pa.DictionaryArray, np.ndarray]:
    # Within a token, a space can only follow whitespace, so it is safe to split before a space that has a
    # visible ASCII character on at least one side.
    spaces = np.flatnonzero(block.data[1:-1] == 32) + 1
    visible_before, visible_after = (
        block.data[spaces + offset] - np.uint8(33) < 94 for offset in (-1, 1)
    )
    visible_after &= spaces + 1 < block.offsets[block.owners(spaces) + 1]
    word_offsets = block.piece_edges(
        spaces[visible_before | visible_after], MAX_WORD_BYTES
    )
    return binary_array(block.data, word_offsets).dictionary_encode(), block.owners(
        word_offsets[:-1]
    )
