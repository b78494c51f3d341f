"""Utilities for reading documents in size-limited chunks and splitting them into words."""

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, lit

from closebook.llm.arrays import (
    sizes_to_bounds,
    concat_ranges,
    mix64,
    slices_by_weight,
    sum_by_key,
)

CHUNK_BYTES = 2 << 20
WORD = r"[^\x20\x09-\x0D]+"
PUNCTUATION = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~¡¿«»‘’‚“”„–—…"


def select_id_and_text(docs: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Select `doc_id`, `text` (null as empty) and `extra_cols`. Rows with no id cannot be reported and are dropped."""
    text = coalesce(col("text").cast("string"), lit(""))
    return docs.filter(col("doc_id").isNotNull()).select(
        col("doc_id").cast("long"), text.alias("text"), *extra_cols
    )


def iter_text_chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks with about `chunk_bytes` bytes of `text`. Individual texts are never split."""
    for batch in batches:
        for row_slice in slices_by_weight(
            pc.binary_length(batch["text"]).to_numpy(), chunk_bytes
        ):
            yield batch[row_slice]
    # Python workers are reused, so memory retained by Arrow's pool would count against later tasks.
    pa.default_memory_pool().release_unused()


def map_text_chunks(
    func: Callable[[pa.Array], pa.RecordBatch], schema: str, text: Column
) -> Column:
    """Apply `func` to chunks of texts and return a struct column matching `schema`. Nulls are treated as empty."""

    @arrow_udf(schema)
    def apply(texts: pa.Array) -> pa.Array:
        chunks = iter_text_chunks([pa.record_batch({"text": texts})])
        return pa.concat_arrays(
            [func(chunk["text"]).to_struct_array() for chunk in chunks]
        )

    return apply(coalesce(text.cast("string"), lit("")))


class Words(NamedTuple):
    """Dictionary-encoded words of a batch of texts. Text `i` has `vocabulary[codes[bounds[i]:bounds[i + 1]]]`."""

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    def only(self, vocab_mask: pa.Array) -> "Words":
        """Filter the words with a boolean mask over the vocabulary."""
        word_mask = vocab_mask.to_numpy(zero_copy_only=False)[self.codes]
        return Words(
            self.vocabulary,
            self.codes[word_mask],
            sizes_to_bounds(word_mask)[self.bounds],
        )

    def bare(self) -> "Words":
        """Lowercase the words and strip leading and trailing punctuation. Some words may become empty."""
        return self._replace(
            vocabulary=pc.utf8_trim(pc.utf8_lower(self.vocabulary), PUNCTUATION)
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, in text order."""
        return hash_strings(self.vocabulary)[self.codes]


def split_words(texts: pa.Array) -> Words:
    """Split texts on ASCII whitespace. The texts must not be null."""
    parts = pc.ascii_split_whitespace(texts)
    encoded = parts.flatten().dictionary_encode()
    words = Words(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        sizes_to_bounds(parts.value_lengths().to_numpy()),
    )
    return words.only(pc.not_equal(words.vocabulary, ""))


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a signed 64-bit hash of each string."""
    digests = map(
        xxhash.xxh3_64_intdigest,
        strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False),
    )
    return np.fromiter(digests, np.uint64, len(strings)).view(np.int64)


def ngram_hashes(
    hashes: np.ndarray, bounds: np.ndarray, n: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and flat start index of every word n-gram. N-grams never cross text boundaries."""
    starts = concat_ranges(bounds[:-1], np.maximum(np.diff(bounds) - n + 1, 0))
    ngrams = hashes
    for offset in range(1, n):
        ngrams = mix64(ngrams[:-1]) ^ hashes[offset:]
    return ngrams[starts], starts


def aggregate_word_counts(
    chunks: Iterable[Words],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield word hashes and their partial counts, aggregated over a bounded number of chunks at a time."""
    return sum_by_key(
        (
            hash_strings(words.vocabulary),
            np.bincount(words.codes, minlength=len(words.vocabulary)),
        )
        for words in chunks
    )
