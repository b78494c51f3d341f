"""Word-level language identification with a conditional random field, including for code-switched text.

A word is a whitespace-delimited token that contains a letter, lowercased and stripped of leading and trailing
punctuation. Its features are its prefixes and suffixes, its byte n-grams, and the languages whose lexicons contain it.
Texts are never truncated. Rows with a null `doc_id` are dropped, duplicate rows are each counted, other columns are
ignored, and empty input returns no rows.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    create_map,
    lit,
    octet_length,
    pmod,
    row_number,
    try_element_at,
    xxhash64,
)

from closebook.llm.arrays import (
    sizes_to_bounds,
    find_key_indices,
    concat_ranges,
    bounds_to_row_indices,
    run_bounds,
    mix64,
)
from closebook.llm.blocks import group_by_shard
from closebook.llm.crf import (
    Features,
    emission_scores,
    fit_crf,
    forward_backward,
    likelihood_gradient,
)
from closebook.llm.staging import staging
from closebook.llm.tree_sum import tree_sum
from closebook.llm.words import (
    Words,
    hash_strings,
    select_id_and_text,
    split_words,
    aggregate_word_counts,
    iter_text_chunks,
)

UNDETERMINED = "und"
HASHED_FEATURES = 1 << 16
# The model takes half a megabyte per language, and is broadcast.
MAX_LANGUAGES = 256
BYTES_PER_SHARD = 1 << 19
_NGRAM_BYTES = (2, 3)
_AFFIX_BYTES = (1, 2, 3, 4, 6)
_WORDS_PER_SWITCH, _WORDS_PER_SEQUENCE = 12, 48
_CHUNK_BYTES_TIMES_LANGUAGES = 4 << 20
_COLLECTED_BYTES = 32 << 20
_SEQUENCE_SCHEMA = "words binary, labels binary, owners binary, ids binary, size long"


class LanguageTagger(NamedTuple):
    """A fitted model. Row `i` of `membership` flags the languages whose lexicons contain the word hash `lexicon[i]`."""

    languages: list[str]
    lexicon: np.ndarray
    membership: np.ndarray
    weights: np.ndarray
    transitions: np.ndarray


def fit_language_tagger(
    docs: DataFrame,
    examples_per_language: int = 400,
    lexicon_size: int = 10_000,
    passes: int = 12,
) -> LanguageTagger:
    """Train a tagger on the documents that have a `lang` and contain a letter.

    A language's lexicon contains the words with a relative frequency of at least `1 / lexicon_size`, so it has at most
    `lexicon_size` entries. The weights are fitted on every word of at most `examples_per_language` documents, sampled
    by hash; tasks compute the gradients, which are summed by tree aggregation. Labels are document-level, so language
    switches are learned from sequences spliced together from short runs of those documents.

    Raises `ValueError` if there are more than `MAX_LANGUAGES` languages.
    """
    labelled = select_id_and_text(docs.filter(col("lang").isNotNull()), "lang").filter(
        col("text").rlike(r"\p{L}")
    )
    with staging(docs.sparkSession) as stage:
        sample = stage(_sample_per_language(labelled, examples_per_language))
        byte_counts = dict(
            sample.groupBy("lang").agg(F.sum(octet_length("text"))).collect()
        )
        if not (languages := sorted(byte_counts)):
            return LanguageTagger([], *(np.empty(0) for _ in range(4)))

        entries = _common_words(labelled, lexicon_size)
        lexicon, rows = np.unique(entries["word"].to_numpy(), return_inverse=True)
        membership = np.zeros((len(lexicon), len(languages)), bool)
        np.logical_or.at(
            membership,
            rows,
            entries["lang"].to_numpy()[:, None] == np.array(languages, object),
        )

        lexicon_bc = docs.sparkSession.sparkContext.broadcast(
            (languages, lexicon, membership)
        )
        shard = pmod(
            xxhash64("lang", "number"),
            lit(-(-sum(byte_counts.values()) // BYTES_PER_SHARD)),
        ).cast("int")
        shards = group_by_shard(sample.withColumn("shard", shard))
        sequences = stage(
            shards.applyInArrow(
                lambda texts: _training_sequences(lexicon_bc, texts), _SEQUENCE_SCHEMA
            )
        )
        n_features = HASHED_FEATURES + len(languages)
        transitions, weights = fit_crf(
            partial(_gradient, sequences), len(languages), n_features, passes
        )
    return LanguageTagger(languages, lexicon, membership, weights, transitions)


def tag_words(docs: DataFrame, tagger: LanguageTagger) -> DataFrame:
    """Return one row per word: `doc_id`, zero-based `position`, `word`, most likely `lang` and its `probability`."""
    model_bc = docs.sparkSession.sparkContext.broadcast(tuple(tagger))

    def tag_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, words, probs, language_names in _posteriors(model_bc, batches):
            rows = bounds_to_row_indices(words.bounds)
            yield pa.record_batch(
                {
                    "doc_id": ids.take(rows),
                    "position": np.arange(len(rows)) - words.bounds[rows],
                    "word": words.vocabulary.take(words.codes),
                    "lang": language_names.take(probs.argmax(axis=1)),
                    "probability": np.minimum(probs.max(axis=1), 1),
                }
            )

    return select_id_and_text(docs).mapInArrow(
        tag_partition,
        "doc_id long, position long, word string, lang string, probability double",
    )


def identify_languages(docs: DataFrame, tagger: LanguageTagger) -> DataFrame:
    """Return each row's `doc_id`, dominant language `lang_pred`, and `score`, that language's expected share of words.

    Ties go to the language that sorts first. A text that is null or has no letter gets `und` and a score of 0, as
    does every text if the tagger has no languages.
    """
    model_bc = docs.sparkSession.sparkContext.broadcast(tuple(tagger))

    def predict_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for ids, words, probs, language_names in _posteriors(model_bc, batches):
            rows, n_words = bounds_to_row_indices(words.bounds), np.diff(words.bounds)
            scores = np.stack(
                [np.bincount(rows, column, len(ids)) for column in probs.T]
            ) / np.maximum(n_words, 1)
            lang_pred = pc.if_else(
                n_words > 0, language_names.take(scores.argmax(axis=0)), UNDETERMINED
            )
            yield pa.record_batch(
                {
                    "doc_id": ids,
                    "lang_pred": lang_pred,
                    "score": np.minimum(scores.max(axis=0), 1),
                }
            )

    return select_id_and_text(docs).mapInArrow(
        predict_partition, "doc_id long, lang_pred string, score double"
    )


def _posteriors(
    model_bc: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple]:
    """Yield the document ids, words, per-word language probabilities and language names for each chunk."""
    languages, lexicon, membership, weights, transitions = model_bc.value
    language_names = pa.array(languages or [UNDETERMINED])
    for chunk in iter_text_chunks(
        batches, _CHUNK_BYTES_TIMES_LANGUAGES // max(len(language_names), 2)
    ):
        words = _letter_words(chunk["text"])
        probs = np.zeros((len(words.codes), len(language_names)))
        if languages and len(words.codes):
            scores = emission_scores(
                weights, _extract_features(words.vocabulary, lexicon, membership)
            )
            probs, _ = forward_backward(scores, words.codes, words.bounds, transitions)
        yield chunk["doc_id"], words, probs, language_names


def _sample_per_language(labelled: DataFrame, limit: int) -> DataFrame:
    """Sample up to `limit` documents per language.

    Each language is first downsampled by hash to about twice the limit, so no task has to process a whole language.
    """
    sample_hash = xxhash64("doc_id", "lang")
    sampled = labelled.filter(
        pmod(sample_hash, _total_per_language(labelled, count("*"))) < 2 * limit
    )
    ranked = sampled.withColumn(
        "number",
        row_number().over(Window.partitionBy("lang").orderBy(sample_hash, "text")),
    )
    return ranked.filter(col("number") <= limit)


def _training_sequences(lexicon_bc: Broadcast, texts: pa.Table) -> pa.Table:
    """Pack a shard into one `_SEQUENCE_SCHEMA` row: its words in shuffled runs, their labels and their features."""
    languages, lexicon, membership = lexicon_bc.value
    texts = texts.sort_by([("lang", "ascending"), ("number", "ascending")])
    words = _letter_words(texts["text"].combine_chunks())
    order = _shuffle_word_runs(words.bounds)
    features = _extract_features(words.vocabulary, lexicon, membership)
    labels = pc.index_in(texts["lang"], pa.array(languages)).to_numpy()[
        bounds_to_row_indices(words.bounds)
    ]
    arrays = {
        "words": words.codes[order],
        "labels": labels[order],
        "owners": features.owners,
        "ids": features.ids,
    }
    packed = {
        name: [values.astype(np.int32).tobytes()] for name, values in arrays.items()
    }
    return pa.table(packed | {"size": [features.size]})[: len(order)]


def _gradient(sequences: DataFrame, parameters: np.ndarray) -> np.ndarray:
    parameters_bc = sequences.sparkSession.sparkContext.broadcast(parameters)

    def compute_partition_gradient(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        total = np.zeros_like(parameters_bc.value)
        for *packed, size in (
            row.values() for batch in batches for row in batch.to_pylist()
        ):
            words, labels, word_indices, ids = (
                np.frombuffer(values, np.int32).astype(np.int64) for values in packed
            )
            bounds = np.append(
                np.arange(0, len(words), _WORDS_PER_SEQUENCE), len(words)
            )
            total += likelihood_gradient(
                Features(word_indices, ids, size),
                words,
                bounds,
                labels,
                parameters_bc.value,
            )
        return total.ravel()

    max_roots = max(1, _COLLECTED_BYTES // parameters.nbytes)
    gradient = tree_sum(
        sequences, compute_partition_gradient, parameters.size, np.float64, max_roots
    )
    parameters_bc.destroy()
    return gradient.reshape(parameters.shape)


def _common_words(labelled: DataFrame, lexicon_size: int) -> pa.Table:
    with staging(labelled.sparkSession) as stage:
        partial_counts = labelled.mapInArrow(
            _word_counts, "lang string, word long, n long"
        )
        counts = stage(
            partial_counts.groupBy("lang", "word").agg(F.sum("n").alias("n"))
        )
        return counts.filter(
            col("n") >= _total_per_language(counts, F.sum("n")) / lexicon_size
        ).toArrow()


def _total_per_language(df: DataFrame, agg_expr: Column) -> Column:
    """Aggregate `agg_expr` by language and return a column that looks up the total for each row's `lang`."""
    totals = df.groupBy("lang").agg(agg_expr).take(MAX_LANGUAGES + 1)
    if len(totals) > MAX_LANGUAGES:
        raise ValueError(f"a tagger can learn at most {MAX_LANGUAGES} languages")
    entries = [lit(value) for entry in totals for value in entry]
    return try_element_at(create_map(*entries).cast("map<string,long>"), "lang")


def _letter_words(texts: pa.Array) -> Words:
    words = split_words(texts).bare()
    return words.only(pc.match_substring_regex(words.vocabulary, r"\pL"))


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for language in batch["lang"].unique():
            chunks = iter_text_chunks([batch.filter(pc.equal(batch["lang"], language))])
            for hashes, counts in aggregate_word_counts(
                _letter_words(chunk["text"]) for chunk in chunks
            ):
                yield pa.record_batch(
                    {
                        "lang": pa.repeat(language, len(hashes)),
                        "word": hashes,
                        "n": counts,
                    }
                )


def _shuffle_word_runs(bounds: np.ndarray) -> np.ndarray:
    """Return all word positions, reordered as shuffled runs that each come from a single text."""
    rng = np.random.default_rng(0)
    runs = run_bounds(
        bounds_to_row_indices(bounds),
        np.cumsum(rng.random(bounds[-1]) < 1 / _WORDS_PER_SWITCH),
    )
    order = rng.permutation(len(runs) - 1)
    return concat_ranges(runs[order], np.diff(runs)[order])


def _extract_features(
    vocabulary: pa.Array, lexicon: np.ndarray, membership: np.ndarray
) -> Features:
    word_bytes = vocabulary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    sizes = pc.binary_length(vocabulary).to_numpy()
    starts = sizes_to_bounds(sizes)[:-1]
    data = b"".join(word_bytes) + bytes(8)
    next_eight_bytes = np.ndarray(len(data) - 7, "<i8", data, strides=1)
    word_indices, feature_ids = [], []

    def add_hashed_features(
        kind: int, width: int, indices: np.ndarray, offsets: np.ndarray
    ) -> None:
        word_indices.append(indices)
        feature_ids.append(
            mix64(next_eight_bytes[offsets] & (256**width - 1) | kind << 56)
            & (HASHED_FEATURES - 1)
        )

    for width in _NGRAM_BYTES:
        counts = np.maximum(sizes - width + 1, 0)
        add_hashed_features(
            0,
            width,
            bounds_to_row_indices(sizes_to_bounds(counts)),
            concat_ranges(starts, counts),
        )
    for width in _AFFIX_BYTES:
        eligible_words = np.flatnonzero(sizes >= width)
        add_hashed_features(1, width, eligible_words, starts[eligible_words])
        add_hashed_features(
            2, width, eligible_words, (starts + sizes - width)[eligible_words]
        )
    lexicon_indices = find_key_indices(lexicon, hash_strings(vocabulary))
    known_words = np.flatnonzero(lexicon_indices >= 0)
    match_rows, language_ids = np.nonzero(membership[lexicon_indices[known_words]])
    word_indices.append(known_words[match_rows])
    feature_ids.append(HASHED_FEATURES + language_ids)
    return Features(
        np.concatenate(word_indices), np.concatenate(feature_ids), len(sizes)
    )
