"""Score texts with a maximum-entropy language model trained on the full corpus.

Texts are split on ASCII whitespace, with A-Z lowercased and one end token appended. Tokens are compared by 64-bit hash.
Features are hashed directly from the context words, regardless of frequency. Each of the most frequent words has its
own output in the class tree. All other words share one output, whose probability is split in proportion to corpus count
plus one, so out-of-vocabulary words have a weight of one. The vocabulary stays distributed, and only a bounded head of
frequent words is broadcast.

Null text is treated as empty, empty text yields only the end token, and texts are never truncated. Rows with a null
`doc_id` are dropped, duplicate IDs keep the maximum text, and other columns are ignored. Ties in word count are broken
by hash. Scoring an empty table returns no rows, and training on one gives a model that treats every word as unknown.
"""

from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, pmod, xxhash64, zeroifnull

from closebook.llm import maxent
from closebook.llm.arrays import (
    Batches,
    find_key_indices,
    from_binaries,
    bounds_to_row_indices,
    to_binaries,
)
from closebook.llm.maxent import ClassLayout
from closebook.llm.staging import find_threshold, deduplicate_by_id, staging
from closebook.llm.words import (
    Words,
    hash_strings,
    select_id_and_text,
    split_words,
    aggregate_word_counts,
    iter_text_chunks,
)
from closebook.operators.joins import join_skewed
from closebook.storage.scratch import materialize

# A word code is 32 bits of the word's hash, adjusted so that the code modulo the number of outputs is its output index.
_CODE_DTYPE = np.dtype("<u4")
_SLOTS_PER_BLOCK = 1 << 13
# Each update divides the gradient by a curvature estimate: this prior plus an exponentially decayed sum over syncs.
_PRIOR_CURVATURE, _FADING = 2, 0.7


class HeadVocabulary(NamedTuple):
    """Frequent words sorted by hash, with their counts and output indices, and the total mass of each output."""

    hashes: np.ndarray
    counts: np.ndarray
    outputs: np.ndarray
    masses: np.ndarray


class LanguageModel(NamedTuple):
    """A trained model. `tail` holds the `word` and count `n` of every training word that is not in the head."""

    n_tokens: int
    n_distinct: int
    layout: ClassLayout
    head: HeadVocabulary
    tail: DataFrame
    weights: np.ndarray


def train_language_model(
    docs: DataFrame,
    layout: ClassLayout = ClassLayout(),
    hash_bits: int = 19,
    syncs: int = 8,
    rate: float = 0.6,
    max_head_words: int = 1 << 19,
) -> LanguageModel:
    """Count all tokens, then run one epoch of distributed gradient ascent with `2 ** hash_bits` weight slots.

    The corpus is encoded once and hash-partitioned by document into `syncs` mini-batches. For each mini-batch, tasks
    compute the gradient at the current weights, Spark sums it by slot, and the weights are updated once. Tasks make no
    local updates, so the model is independent of the input partitioning, apart from rounding error.
    """
    if layout.width < 2 or layout.depth < 1 or layout.outputs > 1 << 20:
        raise ValueError("the classes must have from 2 to 2 ** 20 outputs")
    spark = docs.sparkSession
    texts = deduplicate_by_id(select_id_and_text(docs))
    with staging(spark) as stage:
        counts = (
            texts.mapInArrow(_count_words, "word long, n long")
            .groupBy("word")
            .agg(F.sum("n").alias("n"))
        )
        vocabulary = materialize(counts)
        n_tokens, n_distinct = vocabulary.agg(
            zeroifnull(F.sum("n")), count("*")
        ).first()
        is_frequent = col("n") >= find_threshold(vocabulary, "n", max_head_words)
        head = _assign_outputs(
            layout, vocabulary.filter(is_frequent), vocabulary.filter(~is_frequent)
        )

        head_bc = spark.sparkContext.broadcast(tuple(head))
        batched = texts.select(
            "text", pmod(xxhash64("doc_id"), lit(syncs)).alias("sync")
        )
        encoded = stage(
            batched.mapInArrow(
                partial(_encode, layout, head_bc), "text binary, sync long"
            ),
            "sync",
        )
        weights, curvature = np.zeros((2, 1 << hash_bits, layout.width), np.float32)
        biases = layout.unigram_biases(head.masses)
        for sync in range(syncs):
            gradient, slot_counts = _gradient(
                encoded.filter(col("sync") == sync), weights, biases
            )
            curvature *= _FADING
            curvature += slot_counts[:, None] / layout.width + np.abs(gradient) / 2
            weights += rate * gradient / (_PRIOR_CURVATURE + curvature)
    return LanguageModel(
        n_tokens, n_distinct, layout, head, vocabulary.filter(~is_frequent), weights
    )


def score_texts(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return `n_tokens`, `n_known` (tokens seen in training) and two log10 text probabilities for each `doc_id`.

    `score` comes from the trained model, and `base_score` from a unigram baseline with add-one smoothing.
    """
    model_bc = docs.sparkSession.sparkContext.broadcast(
        (tuple(model.head), model.weights)
    )
    schema = "doc_id long, word long, n_tokens long, n_known long, log_counts double, log_outputs double"
    with staging(docs.sparkSession) as stage:
        texts = deduplicate_by_id(select_id_and_text(docs))
        scored = stage(
            texts.mapInArrow(partial(_score_chunks, model.layout, model_bc), schema)
        )
        tail_tokens = join_skewed(
            scored.filter("word IS NOT NULL"), model.tail, ["word"]
        )
        tail_tokens = tail_tokens.selectExpr(
            "doc_id", "1 AS n_known", "log10(n + 1) AS log_counts"
        )
        by_doc = (
            scored.filter("word IS NULL")
            .unionByName(tail_tokens, allowMissingColumns=True)
            .groupBy("doc_id")
        )
        log_mass = float(np.log10(model.n_tokens + model.n_distinct + 1))
        return materialize(
            by_doc.agg(
                F.sum("n_tokens").alias("n_tokens"),
                F.sum("n_known").alias("n_known"),
                (F.sum("log_counts") - F.sum("n_tokens") * log_mass).alias(
                    "base_score"
                ),
                (F.sum("log_counts") + F.sum("log_outputs")).alias("score"),
            )
        )


def _tokenize(texts: pa.Array) -> Words:
    """Split each text into words and append the end token, a space, which cannot collide with any word."""
    vocabulary, codes, bounds = split_words(pc.ascii_lower(texts))
    vocab_with_end = pa.concat_arrays([vocabulary, pa.array([" "], vocabulary.type)])
    return Words(
        vocab_with_end,
        np.insert(codes, bounds[1:], len(vocabulary)),
        bounds + np.arange(len(bounds)),
    )


def _count_words(batches: Batches) -> Batches:
    for hashes, counts in aggregate_word_counts(
        _tokenize(chunk["text"]) for chunk in iter_text_chunks(batches)
    ):
        yield pa.record_batch({"word": hashes, "n": counts})


def _assign_outputs(
    layout: ClassLayout, head_df: DataFrame, tail_df: DataFrame
) -> HeadVocabulary:
    """Assign outputs to the most frequent words by rank, so that each class holds words of similar frequency."""
    table = head_df.toArrow().sort_by("word")
    hashes = table["word"].to_numpy()
    counts = table["n"].to_numpy()
    outputs = np.zeros_like(hashes)
    top_indices = np.argsort(-counts, kind="stable")[: len(layout.outputs_by_rank())]
    outputs[top_indices] = layout.outputs_by_rank()[: len(top_indices)]
    masses = np.bincount(outputs, counts + 1, layout.outputs).astype(float)
    masses[0] += 1 + tail_df.agg(zeroifnull(F.sum(col("n") + 1))).first()[0]
    # With an empty corpus the end token has no count, but still needs its own mass alongside unknown words.
    masses[0] += masses.sum() == 1
    return HeadVocabulary(hashes, counts, outputs, masses)


def _look_up(
    layout: ClassLayout, head: HeadVocabulary, words: Words
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each token's hash, code and count. The count is 0 for tokens outside the head vocabulary."""
    hashes = hash_strings(words.vocabulary)
    # Looking up hashes in sorted order improves CPU cache locality, which outweighs the cost of the sort.
    order = np.argsort(hashes)
    outputs = np.zeros_like(hashes)
    counts = np.zeros_like(hashes)
    head_indices = find_key_indices(head.hashes, hashes[order])
    vocab_indices = order[head_indices >= 0]
    head_indices = head_indices[head_indices >= 0]
    outputs[vocab_indices], counts[vocab_indices] = (
        head.outputs[head_indices],
        head.counts[head_indices],
    )
    codes = (hashes >> 32) % ((1 << 32) // layout.outputs) * layout.outputs + outputs
    return hashes[words.codes], codes[words.codes], counts[words.codes]


def _encode(layout: ClassLayout, head: Broadcast, batches: Batches) -> Batches:
    for chunk in iter_text_chunks(batches):
        words = _tokenize(chunk["text"])
        _, codes, _ = _look_up(layout, HeadVocabulary(*head.value), words)
        yield chunk.set_column(
            0, "text", to_binaries(codes.astype(_CODE_DTYPE), words.bounds)
        )


def _gradient(
    encoded: DataFrame, weights: np.ndarray, biases: list
) -> tuple[np.ndarray, np.ndarray]:
    """Return the gradient over the encoded texts and each slot's usage count. Only active slots are transferred."""
    current = encoded.sparkSession.sparkContext.broadcast((weights, biases))
    shape = weights.shape
    sparse = encoded.mapInArrow(
        partial(_task_gradient, current),
        "start long, slots binary, uses binary, means binary",
    )
    summed = sparse.repartition("start").mapInArrow(
        lambda batches: _to_sparse(*_sum_sparse_gradients(shape, batches)),
        sparse.schema,
    )
    total = _sum_sparse_gradients(shape, summed.toArrow().to_batches())
    current.destroy()
    return total


def _task_gradient(current: Broadcast, batches: Batches) -> Batches:
    weights, biases = current.value
    gradient = np.zeros_like(weights)
    slot_counts = np.zeros(len(weights), np.uint32)
    for chunk in iter_text_chunks(batches):
        codes, bounds = from_binaries(chunk["text"], _CODE_DTYPE)
        outputs = (codes % biases[-1].size).astype(np.int64)
        maxent.add_gradient(
            gradient,
            slot_counts,
            weights,
            biases,
            outputs,
            maxent.context_features(codes, bounds),
        )
    return _to_sparse(gradient, slot_counts.astype(np.float32))


def _to_sparse(gradient: np.ndarray, slot_counts: np.ndarray) -> Batches:
    """Yield one row per active block of slots. Gradients are stored as means, which lie in [-1, 1] and fit float16."""
    for start in range(0, len(slot_counts), _SLOTS_PER_BLOCK):
        if len(slots := np.flatnonzero(slot_counts[start : start + _SLOTS_PER_BLOCK])):
            means = (
                gradient.take(start + slots, axis=0) / slot_counts[start + slots, None]
            ).astype(np.float16)
            fields = {
                "slots": slots.astype(np.uint16),
                "uses": slot_counts[start + slots],
                "means": means,
            }
            yield pa.record_batch(
                {"start": [start]}
                | {name: [values.tobytes()] for name, values in fields.items()}
            )


def _sum_sparse_gradients(
    shape: tuple[int, int], sparse_batches: Batches
) -> tuple[np.ndarray, np.ndarray]:
    gradient = np.zeros(shape, np.float32)
    slot_counts = np.zeros(shape[0], np.float32)
    for block in (block for batch in sparse_batches for block in batch.to_pylist()):
        slots = block["start"] + np.frombuffer(block["slots"], np.uint16).astype(
            np.int64
        )
        block_counts = np.frombuffer(block["uses"], np.float32)
        gradient[slots] += (
            np.frombuffer(block["means"], np.float16).reshape(-1, shape[1])
            * block_counts[:, None]
        )
        slot_counts[slots] += block_counts
    return gradient, slot_counts


def _score_chunks(layout: ClassLayout, model: Broadcast, batches: Batches) -> Batches:
    """Yield one row of totals per document, plus a row with only `doc_id` and `word` per token outside the head."""
    head = HeadVocabulary(*model.value[0])
    weights = model.value[1]
    biases = layout.unigram_biases(head.masses)
    for chunk in iter_text_chunks(batches):
        words = _tokenize(chunk["text"])
        hashes, codes, counts = _look_up(layout, head, words)
        outputs = codes % layout.outputs
        log_probs = maxent.log10_probabilities(
            weights, biases, outputs, maxent.context_features(codes, words.bounds)
        )
        sum_per_doc = partial(np.add.reduceat, indices=words.bounds[:-1])
        totals = pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "word": pa.nulls(len(chunk), pa.int64()),
                "n_tokens": np.diff(words.bounds),
                "n_known": sum_per_doc(np.sign(counts)),
                "log_counts": sum_per_doc(np.log10(counts + 1)),
                "log_outputs": sum_per_doc(log_probs - np.log10(head.masses[outputs])),
            }
        )
        yield totals
        tail_cols = [
            chunk["doc_id"].take(bounds_to_row_indices(words.bounds)[counts == 0]),
            pa.array(hashes[counts == 0]),
        ]
        yield pa.record_batch(
            [
                *tail_cols,
                *(
                    pa.nulls(len(tail_cols[0]), dtype)
                    for dtype in totals.schema.types[2:]
                ),
            ],
            totals.schema,
        )
