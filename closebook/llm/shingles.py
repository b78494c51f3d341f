"""Convert documents to shingle sets ordered for prefix filtering.

Each shingle's document frequency is computed over the whole corpus. A shingle unique to one document cannot contribute
to an intersection, so it sorts first in every ordering and is not stored. The rest are encoded as *tokens*: integer IDs
that sort by ascending frequency. Documents with too few tokens to match any other document are pruned here.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, lit, pmod

from closebook.llm.arrays import (
    sizes_to_bounds,
    find_key_indices,
    bounds_to_row_indices,
    run_bounds,
    mix64,
)
from closebook.llm.blocks import BLOCK_SCHEMA, ShardRouter, group_by_shard, from_blocks
from closebook.llm.staging import Stage, shard_count, staging
from closebook.llm.words import ngram_hashes, split_words, iter_text_chunks

POSTINGS_PER_SHARD = 1 << 19
# Posting count at which a shingle is a hot key. Only chunks where `_MIN_LOCAL_COUNT` or more documents contain it count.
HOT_POSTINGS = 1000
MAX_HOT_SHINGLES = 1 << 20
_MIN_LOCAL_COUNT = 3
# Token bit layout, from high to low: log frequency, shard, index within the shard.
_SHARD_BITS, _NUMBER_BITS = 26, 21


def hash_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct 64-bit shingle hashes of each text and a parallel array of their row indices."""
    words = split_words(pc.ascii_lower(texts))
    word_counts = np.diff(words.bounds)
    padding = np.where(word_counts > 0, np.maximum(width - word_counts, 0), 0)
    padded = np.insert(words.hashes(), np.repeat(words.bounds[1:], padding), 0)
    shingles, _ = ngram_hashes(padded, sizes_to_bounds(word_counts + padding), width)
    bounds = sizes_to_bounds(np.maximum(word_counts + padding - width + 1, 0))
    for start, stop in zip(bounds, bounds[1:]):
        shingles[start:stop].sort()
    row_indices = bounds_to_row_indices(bounds)
    distinct_indices = run_bounds(row_indices, shingles)[:-1]
    return shingles[distinct_indices], row_indices[distinct_indices]


def build_ordered_sets(
    texts: DataFrame, width: int, threshold_pct: int, orders: int, stage: Stage
) -> tuple[DataFrame, DataFrame]:
    """Return every document's set `size`, and the sets of documents that could reach `threshold_pct` percent similarity.

    Each set has `doc_id`, `size`, `tokens` in ascending frequency order, `prefixes` under `orders - 1` random orderings,
    and a `digest` shared by identical sets.
    """
    spark = texts.sparkSession
    stats = stage(
        texts.mapInArrow(
            partial(_collect_shingle_stats, width), "key long, n long, home long"
        )
    )
    sizes = stats.filter("home IS NOT NULL").toDF("doc_id", "size", "home")
    frequent = (
        stats.filter("home IS NULL")
        .groupBy("key")
        .agg(F.sum("n").alias("n"))
        .filter(f"n >= {HOT_POSTINGS}")
    )
    top_shingles = (
        frequent.orderBy(desc("n"), "key")
        .limit(MAX_HOT_SHINGLES)
        .toArrow()
        .sort_by("key")
    )
    hot = spark.sparkContext.broadcast(
        (top_shingles["key"].to_numpy(), top_shingles["n"].to_numpy())
    )
    n_shards = shard_count(
        spark, sizes.agg(F.sum("size")).first()[0], POSTINGS_PER_SHARD
    )

    shingle_router = ShardRouter(n_shards, partial(_posting_shard_key, hot))
    doc_router = ShardRouter(n_shards, lambda _, ids: mix64(ids))
    postings = shingle_router.forward(
        texts.mapInArrow(partial(_emit_postings, width, shingle_router), BLOCK_SCHEMA)
    )
    # Spark hashes int and long differently, so both sides of a cogroup need the same key type to be co-partitioned.
    doc_shards = sizes.select(
        pmod("home", lit(n_shards)).cast("int").alias("shard"), "doc_id", "size"
    )
    with staging(spark) as stage_temp:
        token_blocks = stage_temp(
            group_by_shard(postings).applyInArrow(
                lambda blocks: _assign_token_ids(blocks, doc_router, hot), BLOCK_SCHEMA
            )
        )
        sets = (
            doc_router.forward(token_blocks)
            .groupBy("shard")
            .cogroup(doc_shards.groupBy("shard"))
            .applyInArrow(
                lambda blocks, docs: build_shard_sets(
                    blocks, docs, threshold_pct, orders
                ),
                "doc_id long, size long, tokens array<long>, prefixes array<array<int>>, digest binary",
            )
        )
        return sizes.drop("home"), stage(sets)


def _collect_shingle_stats(
    width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield per-document set sizes and counts of locally frequent shingles in one scan. Count rows have a null `home`."""
    for chunk in iter_text_chunks(batches):
        shingles, row_indices = hash_shingles(chunk["text"], width)
        ids = chunk["doc_id"].to_numpy()
        yield pa.record_batch(
            {
                "key": ids,
                "n": np.bincount(row_indices, minlength=len(ids)),
                "home": mix64(ids),
            }
        )
        distinct, counts = np.unique(shingles, return_counts=True)
        is_frequent = counts >= _MIN_LOCAL_COUNT
        yield pa.record_batch(
            {
                "key": distinct[is_frequent],
                "n": counts[is_frequent],
                "home": pa.nulls(is_frequent.sum(), "int64"),
            }
        )


def _emit_postings(
    width: int, outward: ShardRouter, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_text_chunks(batches):
        shingles, row_indices = hash_shingles(chunk["text"], width)
        yield outward.pack(shingles, chunk["doc_id"].to_numpy()[row_indices])


def _posting_shard_key(
    hot: Broadcast, shingles: np.ndarray, ids: np.ndarray
) -> np.ndarray:
    """Derive each posting's shard key from its shingle. Hot shingles are already counted, so salt them by document ID."""
    return mix64(
        shingles ^ np.where(find_key_indices(hot.value[0], shingles) >= 0, ids, 0)
    )


def _assign_token_ids(
    blocks: pa.Table, doc_router: ShardRouter, hot: Broadcast
) -> pa.Table:
    """Assign token IDs to a shard's shared shingles and route the tokens to their documents' shards."""
    shingles, ids = from_blocks(blocks, 2)
    distinct, inverse, counts = np.unique(
        shingles, return_inverse=True, return_counts=True
    )
    shingle_ids = (blocks["shard"][0].as_py() + 1) << _NUMBER_BITS | np.arange(
        len(distinct)
    )
    hot_shingles, hot_counts = hot.value
    hot_indices = find_key_indices(hot_shingles, distinct)
    is_hot = hot_indices >= 0
    shingle_ids[is_hot], counts[is_hot] = (
        hot_indices[is_hot],
        hot_counts[hot_indices[is_hot]],
    )
    tokens = (np.log2(counts) * 1024).astype(np.int64) << (
        _SHARD_BITS + _NUMBER_BITS
    ) | shingle_ids
    is_shared = counts[inverse] > 1
    return pa.table(doc_router.pack(tokens[inverse[is_shared]], ids[is_shared]))


def build_shard_sets(
    blocks: pa.Table, docs: pa.Table, threshold_pct: int, orders: int
) -> pa.Table:
    """Build one shard's ordered sets on an executor. `blocks` must contain all tokens of `docs` and no others."""
    all_tokens, token_doc_ids = from_blocks(blocks, 2)
    doc_order = np.argsort(token_doc_ids)
    ids = docs["doc_id"].to_numpy()
    sizes = docs["size"].to_numpy()
    starts, stops = (
        np.searchsorted(token_doc_ids, ids, side, doc_order)
        for side in ("left", "right")
    )
    if (stops - starts).sum() != len(token_doc_ids):
        raise RuntimeError("tokens have reached another shard than their document")
    prefix_sizes = stops - starts + (-threshold_pct * sizes) // 100 + 1
    candidate_rows = np.flatnonzero((prefix_sizes > 0) & (sizes > 0))
    token_lists, prefixes, digests = [], [], []
    for row in candidate_rows:
        tokens = np.sort(all_tokens[doc_order[starts[row] : stops[row]]])
        orderings = (np.sort(mix64(tokens + seed)) for seed in range(1, orders))
        token_lists.append(tokens)
        prefixes.append(
            [ordering[: prefix_sizes[row]].astype(np.int32) for ordering in orderings]
        )
        digests.append(
            xxhash.xxh3_128_digest(tokens)
            if len(tokens) == sizes[row]
            else ids[row].tobytes()
        )
    return pa.table(
        {
            "doc_id": ids[candidate_rows],
            "size": sizes[candidate_rows],
            "tokens": pa.array(token_lists, pa.list_(pa.int64())),
            "prefixes": pa.array(prefixes, pa.list_(pa.list_(pa.int32()))),
            "digest": pa.array(digests, pa.binary()),
        }
    )
