"""Token alignment between two vocabularies, for distillation between models with different tokenizers.

Each text is split into *groups* at the byte offsets where both tokenizers end a token. Every A token is *linked* to
every B token in its group, and the *count* of an id pair is the number of documents in which that pair is linked.

1. `encode_pairwise` encodes each document once. Later steps read only the token ids and never shuffle them.
2. `count_links` aligns the documents and builds a minimal perfect hash of the distinct pairs. Each task accumulates
   its counts in a dense vector indexed by that hash, and the vectors are summed by tree aggregation.
3. `align_documents` aligns the documents again and looks up each link in the summed vector.

The hash is broadcast, so it is capped in size and holds only the most widespread pairs. Lookups verify the key, and
the remaining pairs are counted by aggregation and looked up by join. The results do not depend on the cap.

A text has no tokens if it is null or empty, or if it does not round-trip byte for byte through both tokenizers. Texts
are never truncated, and links are weighted rather than enumerated, so a large group costs only its distinct pairs.
Rows with a null `doc_id` are dropped, and the rest are deduplicated by `doc_id`, keeping the greatest text. Other
columns are ignored, and empty input produces no rows.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, shiftright, zeroifnull

from closebook.llm.arrays import (
    Batches,
    sizes_to_bounds,
    from_binaries,
    from_lists,
    concat_ranges,
    bounds_to_row_indices,
    run_bounds,
    slices_by_weight,
    sum_by_key,
    to_binaries,
    to_lists,
)
from closebook.llm.perfect_hash import PerfectHash
from closebook.llm.staging import find_threshold, deduplicate_by_id, staging
from closebook.llm.tokenizer_pair import TokenizerPair
from closebook.llm.tree_sum import tree_sum
from closebook.llm.words import select_id_and_text
from closebook.operators.joins import join_skewed
from closebook.storage.scratch import materialize

# A pair is packed into one integer as `a_id << _ID_BITS | b_id`, leaving room for a row index within the chunk.
_ID_BITS, _ROW_BITS = 20, 20
_TOKENS_PER_CHUNK = 1 << 17
_LINKS_PER_STEP = 1 << 19
_ALIGNMENT_SCHEMA = (
    "doc_id long, a_ids array<int>, b_ids array<int>, a_ends array<int>, b_ends array<int>, "
    "n_links long, n_best long, count_sum long"
)


class EncodedCorpus(NamedTuple):
    """A materialized table of `doc_id` and packed token ids `a` and `b`, with each vocabulary's token byte lengths."""

    rows: DataFrame
    byte_lengths: list[np.ndarray]


class LinkCounts(NamedTuple):
    """Document counts for linked id pairs.

    `counts` is indexed by the slots of `hashed`, `others` holds the unhashed pairs as `pair` and `n_docs`, and
    `highest` holds the maximum count for each A id.
    """

    hashed: PerfectHash
    counts: np.ndarray
    others: DataFrame
    highest: np.ndarray

    def table(self) -> DataFrame:
        """Return the mapping between the vocabularies: `a_id`, `b_id` and `n_docs` for every linked pair."""
        hashed = self.others.sparkSession.createDataFrame(
            pa.table({"pair": self.hashed.keys, "n_docs": self.counts})
        )
        return hashed.union(self.others).select(
            _a_id(), (col("pair") % (1 << _ID_BITS)).alias("b_id"), "n_docs"
        )


def encode_pairwise(docs: DataFrame, tokenizers: TokenizerPair) -> EncodedCorpus:
    """Encode each document with both tokenizers and materialize the token ids in shared scratch storage."""
    if max(map(len, tokenizers.byte_lengths)) > 1 << _ID_BITS:
        raise ValueError(f"a vocabulary may have at most {1 << _ID_BITS} ids")

    def encode(batches: Batches) -> Batches:
        for chunk, id_lists in tokenizers.encode(batches):
            ragged = zip(map(from_lists, id_lists), tokenizers.byte_lengths)
            a, b = (
                to_binaries(ids.astype(_id_type(lengths)), bounds)
                for (ids, bounds), lengths in ragged
            )
            yield pa.record_batch({"doc_id": chunk["doc_id"], "a": a, "b": b})

    encoded = deduplicate_by_id(select_id_and_text(docs)).mapInArrow(
        encode, "doc_id long, a binary, b binary"
    )
    return EncodedCorpus(materialize(encoded), tokenizers.byte_lengths)


def count_links(corpus: EncodedCorpus, max_hashed_pairs: int = 1 << 22) -> LinkCounts:
    """Compute the exact document count of each linked id pair. Each hashed pair uses about 20 bytes."""
    with staging(corpus.rows.sparkSession) as stage:
        partials = stage(
            corpus.rows.mapInArrow(
                partial(_count_pairs, corpus.byte_lengths), "pair long, n_docs long"
            )
        )
        pairs = stage(partials.groupBy("pair").agg(count("*").alias("spread")))
        is_hashed = col("spread") >= find_threshold(pairs, "spread", max_hashed_pairs)
        pair_hash = PerfectHash.of(
            pairs.filter(is_hashed).select("pair").toArrow()["pair"].to_numpy()
        )
        broadcast = partials.sparkSession.sparkContext.broadcast(tuple(pair_hash))
        counts = tree_sum(
            partials,
            partial(_sum_dense_counts, broadcast),
            len(pair_hash.keys),
            np.int64,
        )
        unhashed = partials.join(pairs.filter(~is_hashed), "pair", "left_semi")
        unhashed = materialize(
            unhashed.groupBy("pair").agg(F.sum("n_docs").alias("n_docs"))
        )
    max_counts = np.zeros(len(corpus.byte_lengths[0]), np.int64)
    a_ids, maxima = (
        column.to_numpy()
        for column in unhashed.groupBy(_a_id()).max("n_docs").toArrow().columns
    )
    np.maximum.at(
        max_counts,
        np.concatenate([pair_hash.keys >> _ID_BITS, a_ids]),
        np.concatenate([counts, maxima]),
    )
    return LinkCounts(pair_hash, counts, unhashed, max_counts)


def align_documents(
    corpus: EncodedCorpus, counts: LinkCounts, spelled: bool = False
) -> DataFrame:
    """Align each document's tokens and return one row per `doc_id` with:

    - `a_ids` and `b_ids`: the token ids from each tokenizer;
    - `a_ends` and `b_ends`: the exclusive end offset of each group within those ids;
    - `n_links`: the number of linked pairs of token occurrences;
    - `n_best`: the number of links whose count is the maximum for their A id, including ties;
    - `count_sum`: the sum of the counts of all links. Pairs missing from `counts` contribute 0;
    - `groups`, if `spelled` is set: the alignment as a string, such as `7,8|3;9|4,5`, with `A ids|B ids` per group.
    """
    broadcast = corpus.rows.sparkSession.sparkContext.broadcast(
        (tuple(counts.hashed), counts.counts, counts.highest)
    )
    schema = f"{_ALIGNMENT_SCHEMA}, groups string" if spelled else _ALIGNMENT_SCHEMA
    aligned = corpus.rows.mapInArrow(
        partial(_look_up, corpus.byte_lengths, broadcast, spelled), schema
    )
    if counts.others.isEmpty():
        return aligned
    schema = "doc_id long, pair long, weight long, highest long"
    unhashed = corpus.rows.mapInArrow(
        partial(_iter_unhashed_links, corpus.byte_lengths, broadcast), schema
    )
    agg_sql = "struct(sum(weight) FILTER (WHERE n_docs = highest) AS n_best, sum(weight * n_docs) AS count_sum) AS more"
    unhashed_sums = (
        join_skewed(unhashed, counts.others, ["pair"])
        .groupBy("doc_id")
        .agg(expr(agg_sql))
    )
    totals = {
        name: col(name) + zeroifnull(f"more.{name}") for name in ("n_best", "count_sum")
    }
    return (
        aligned.join(unhashed_sums.hint("shuffle_hash"), "doc_id", "left")
        .withColumns(totals)
        .drop("more")
    )


class _TokenizedChunk(NamedTuple):
    """One tokenizer's flat token `ids` for a chunk. `texts` and `groups` hold boundary offsets into `ids`."""

    ids: np.ndarray
    texts: np.ndarray
    groups: np.ndarray

    def id_lists(self) -> pa.ListArray:
        """Return the token ids of each text."""
        return to_lists(self.ids.astype(np.int32), self.texts)

    def end_lists(self) -> pa.ListArray:
        """Return each text's group end offsets, relative to its first token."""
        bounds = np.searchsorted(self.groups, self.texts)
        return to_lists(
            (self.groups[1:] - np.repeat(self.texts[:-1], np.diff(bounds))).astype(
                np.int32
            ),
            bounds,
        )

    def distinct_per_group(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the group index, token id and occurrence count for each distinct id in each group."""
        keys = np.sort(bounds_to_row_indices(self.groups) << _ID_BITS | self.ids)
        runs = run_bounds(keys)
        return (
            keys[runs[:-1]] >> _ID_BITS,
            keys[runs[:-1]] & ((1 << _ID_BITS) - 1),
            np.diff(runs),
        )


def _iter_aligned_chunks(
    byte_lengths: list[np.ndarray], batches: Batches
) -> Iterator[tuple]:
    """Yield `(doc_ids, a, b)` per chunk. Both sides encode the same bytes, so groups never span texts."""
    for batch in batches:
        sizes = (
            pc.binary_length(batch["a"]).to_numpy()
            // _id_type(byte_lengths[0]).itemsize
        )
        for rows in slices_by_weight(sizes + 1, _TOKENS_PER_CHUNK):
            sides = [
                from_binaries(batch[name][rows], _id_type(lengths))
                for name, lengths in zip("ab", byte_lengths)
            ]
            byte_offsets = [
                sizes_to_bounds(lengths[ids])
                for (ids, _), lengths in zip(sides, byte_lengths)
            ]
            boundary_counts = np.zeros(byte_offsets[0][-1] + 1, np.int8)
            for offsets in byte_offsets:
                boundary_counts[offsets] += 1
            groups = (
                np.flatnonzero(boundary_counts[offsets] == 2)
                for offsets in byte_offsets
            )
            yield batch["doc_id"][rows], *(
                _TokenizedChunk(*side, bounds) for side, bounds in zip(sides, groups)
            )


def _iter_links(
    a: _TokenizedChunk, b: _TokenizedChunk
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield bounded batches of row indices, packed pairs and link weights, one entry per distinct pair per group."""
    (a_groups, a_ids, a_freq), (b_groups, b_ids, b_freq) = (
        a.distinct_per_group(),
        b.distinct_per_group(),
    )
    b_bounds = run_bounds(b_groups)
    rows = bounds_to_row_indices(np.searchsorted(a.groups, a.texts))[a_groups]
    fan_out = np.diff(b_bounds)[a_groups]
    for span in slices_by_weight(fan_out, _LINKS_PER_STEP):
        b_idx = concat_ranges(b_bounds[a_groups[span]], fan_out[span])
        repeat = partial(np.repeat, repeats=fan_out[span])
        yield repeat(rows[span]), repeat(a_ids[span] << _ID_BITS) | b_ids[
            b_idx
        ], repeat(a_freq[span]) * b_freq[b_idx]


def _count_pairs(byte_lengths: list[np.ndarray], batches: Batches) -> Batches:
    """Yield the distinct pairs in a partition with their document counts."""

    def count_chunk(
        a: _TokenizedChunk, b: _TokenizedChunk
    ) -> tuple[np.ndarray, np.ndarray]:
        pair_row_keys = np.empty(0, np.int64)
        for rows, pairs, _ in _iter_links(a, b):
            pair_row_keys = np.sort(
                np.concatenate([pair_row_keys, pairs << _ROW_BITS | rows])
            )
            pair_row_keys = pair_row_keys[run_bounds(pair_row_keys)[:-1]]
        runs = run_bounds(pair_row_keys >> _ROW_BITS)
        return pair_row_keys[runs[:-1]] >> _ROW_BITS, np.diff(runs)

    for pairs, n_docs in sum_by_key(
        count_chunk(a, b) for _, a, b in _iter_aligned_chunks(byte_lengths, batches)
    ):
        yield pa.record_batch({"pair": pairs, "n_docs": n_docs})


def _sum_dense_counts(shared: Broadcast, tallies: Batches) -> np.ndarray:
    pair_hash = PerfectHash(*shared.value)
    counts = np.zeros(len(pair_hash.keys), np.int64)
    for batch in tallies:
        slots = pair_hash.slots(batch["pair"].to_numpy())
        np.add.at(counts, slots[slots >= 0], batch["n_docs"].to_numpy()[slots >= 0])
    return counts


def _look_up(
    byte_lengths: list[np.ndarray], shared: Broadcast, spelled: bool, batches: Batches
) -> Batches:
    pair_hash, counts, max_counts = PerfectHash(*shared.value[0]), *shared.value[1:]
    # Append a zero sentinel for unhashed pairs, which map to slot -1.
    by_slot = {
        "n_best": np.append(counts == max_counts[pair_hash.keys >> _ID_BITS], 0),
        "count_sum": np.append(counts, 0),
    }
    for doc_ids, a, b in _iter_aligned_chunks(byte_lengths, batches):
        sums = {
            name: np.zeros(len(doc_ids), np.int64) for name in ("n_links", *by_slot)
        }
        for rows, pairs, weights in _iter_links(a, b):
            slots = pair_hash.slots(pairs)
            row_starts = run_bounds(rows)[:-1]
            sums["n_links"][rows[row_starts]] += np.add.reduceat(weights, row_starts)
            for name, values in by_slot.items():
                sums[name][rows[row_starts]] += np.add.reduceat(
                    weights * values[slots], row_starts
                )
        tokens = {
            "a_ids": a.id_lists(),
            "b_ids": b.id_lists(),
            "a_ends": a.end_lists(),
            "b_ends": b.end_lists(),
        }
        yield pa.record_batch(
            {"doc_id": doc_ids, **tokens, **sums}
            | ({"groups": _format_alignment(a, b)} if spelled else {})
        )


def _iter_unhashed_links(
    byte_lengths: list[np.ndarray], shared: Broadcast, batches: Batches
) -> Batches:
    pair_hash = PerfectHash(*shared.value[0])
    max_counts = shared.value[2]
    for doc_ids, a, b in _iter_aligned_chunks(byte_lengths, batches):
        for rows, pairs, weights in _iter_links(a, b):
            links = pa.record_batch(
                {"doc_id": doc_ids.take(rows), "pair": pairs, "weight": weights}
            )
            yield links.append_column("highest", max_counts[pairs >> _ID_BITS]).filter(
                pair_hash.slots(pairs) < 0
            )


def _format_alignment(a: _TokenizedChunk, b: _TokenizedChunk) -> pa.StringArray:
    """Format alignments as strings by writing each id and its separator into 8 bytes, then removing the NUL padding."""
    ids = np.empty(len(a.ids) + len(b.ids), np.int32)
    text_bounds = a.texts + b.texts
    ids[concat_ranges(a.groups[:-1] + b.groups[:-1], np.diff(a.groups))] = a.ids
    ids[concat_ranges(a.groups[1:] + b.groups[:-1], np.diff(b.groups))] = b.ids
    id_strings = np.zeros(ids.max(initial=0) + 1, "S8")
    distinct_ids = np.flatnonzero(np.bincount(ids))
    id_strings[distinct_ids] = distinct_ids
    buffer = id_strings[ids].view(np.uint8).reshape(-1, 8)
    buffer[:, -1] = ord(",")
    buffer[a.groups[1:] + b.groups[:-1] - 1, -1] = ord("|")
    buffer[a.groups[1:] + b.groups[1:] - 1, -1] = ord(";")
    padded_texts = (
        buffer[start:stop].tobytes()[:-1]
        for start, stop in zip(text_bounds, text_bounds[1:])
    )
    return pa.array(
        [text.translate(None, b"\0") for text in padded_texts], pa.binary()
    ).view(pa.string())


def _a_id() -> Column:
    return shiftright("pair", _ID_BITS).alias("a_id")


def _id_type(byte_lengths: np.ndarray) -> np.dtype:
    return np.min_scalar_type(len(byte_lengths) - 1)
