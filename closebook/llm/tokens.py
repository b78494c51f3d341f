"""Tokenization of whole texts using a vocabulary file from the `tokenizers` library."""

import re
import struct
from collections.abc import Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from closebook.llm.arrays import sizes_to_bounds, concat_ranges
from closebook.llm.words import split_words, iter_text_chunks

TOKEN_ID_DTYPE = np.dtype("<u4")
MAX_CACHED_WORDS = 1 << 20
# Latin-1 letters, and the punctuation that commonly follows a word.
_LETTERS = "".join(filter(str.isalpha, map(chr, range(256))))
_TRAILING_PUNCTUATION = ".,;:!?"
_PLAIN_WORD = re.compile(f"([{_LETTERS}]+)([{_TRAILING_PUNCTUATION}]*)")


class TextEncoder:
    """A tokenizer for use in Spark tasks. The file at `path` is read once and broadcast; no special tokens are added.

    Set `word_by_word` for a tokenizer that drops whitespace and never merges across it. Each task then caches the
    encoding of each distinct word, which produces the same ids several times faster.
    """

    def __init__(self, spark: SparkSession, path: str, word_by_word: bool = False):
        tokenizer_json = Path(path).read_text(encoding="utf-8")
        self._definition = spark.sparkContext.broadcast(tokenizer_json)
        self._word_by_word = word_by_word
        self._spelling = (
            _build_normalization_table(Tokenizer.from_str(tokenizer_json))
            if word_by_word
            else None
        )

    def encode(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
        """Yield each chunk of rows with the flat token ids of its `text` column and the row offsets into those ids."""
        tokenizer = Tokenizer.from_str(self._definition.value)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        cache = _WordIdCache(tokenizer, self._spelling)
        for chunk in iter_text_chunks(batches):
            if self._word_by_word:
                yield chunk, *_encode_words(cache, chunk["text"])
            else:
                yield chunk, *_encode_texts(tokenizer, chunk["text"])


class _WordIdCache(dict):
    """A cache from word to packed token ids, populated on first lookup."""

    def __init__(
        self, tokenizer: Tokenizer, normalization_table: dict[int, str] | None
    ):
        self._encode = tokenizer.encode
        self._merge = tokenizer.model.tokenize
        self._spelling = normalization_table

    def __missing__(self, word: str) -> bytes:
        match = self._spelling and _PLAIN_WORD.fullmatch(word)
        if not match:
            ids = _pack_ids(self._encode(word, add_special_tokens=False).ids)
        elif match[2]:
            ids = self[match[1]] + self[match[2]]
        else:
            ids = _pack_ids(
                [token.id for token in self._merge(word.translate(self._spelling))]
            )
        self[word] = ids
        return ids


def _build_normalization_table(tokenizer: Tokenizer) -> dict[int, str] | None:
    """Map each letter to its normalized form, provided normalization never depends on adjacent characters.

    Normalization and pre-tokenization take two thirds of a word's encoding time, and this table lets plain words skip
    both. Returns None unless every pair of letters stays in one pre-token, trailing punctuation always starts a new
    one, and no added token interferes.
    """
    normalizer = tokenizer.normalizer
    pre_tokenizer = tokenizer.pre_tokenizer
    added = (token.content for token in tokenizer.get_added_tokens_decoder().values())
    if (
        normalizer is None
        or pre_tokenizer is None
        or any(set(token) <= {*_LETTERS, *_TRAILING_PUNCTUATION} for token in added)
    ):
        return None

    def split(text: str) -> list[str]:
        return [
            piece
            for piece, _ in pre_tokenizer.pre_tokenize_str(
                normalizer.normalize_str(text)
            )
        ]

    table = {ord(char): "".join(split(char)) for char in _LETTERS}
    probe_words = (char.join(_LETTERS) for char in _LETTERS)
    preserves_words = all(
        split(word) == [word.translate(table)] for word in probe_words
    )
    splits_punct = all(
        split(char + punct) == split(char) + split(punct)
        for char in _LETTERS
        for punct in _TRAILING_PUNCTUATION
    )
    return table if preserves_words and splits_punct else None


def _pack_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def _encode_texts(
    tokenizer: Tokenizer, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    ids = [
        np.array(tokenizer.encode(text, add_special_tokens=False).ids, TOKEN_ID_DTYPE)
        for text in texts.to_pylist()
    ]
    return np.concatenate(ids), sizes_to_bounds([len(row) for row in ids])


def _encode_words(
    cache: _WordIdCache, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    if len(cache) > MAX_CACHED_WORDS:
        cache.clear()
    words = split_words(texts)
    encoded = [cache[word] for word in words.vocabulary.to_numpy(zero_copy_only=False)]
    sizes = (
        np.fromiter(map(len, encoded), np.int64, len(encoded))
        // TOKEN_ID_DTYPE.itemsize
    )
    ids = np.frombuffer(b"".join(encoded), TOKEN_ID_DTYPE)[
        concat_ranges(sizes_to_bounds(sizes)[words.codes], sizes[words.codes])
    ]
    return ids, sizes_to_bounds(sizes[words.codes])[words.bounds]
