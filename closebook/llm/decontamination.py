"""Detect benchmark contamination in training documents, including edited copies of benchmark items.

1. Extract *seeds* from each item: three-word n-grams or skip-grams that are unlikely to occur by chance, given corpus
   word frequencies. Gaps are not hashed, so seeds tolerate word substitutions, insertions and deletions.
2. Scan the corpus against a Bloom filter of the seeds and extract the passages around the hits. Only these passages are
   shuffled, and identical ones are deduplicated. The filter size is bounded regardless of the benchmark size.
3. Count seed frequencies across passages. A single rare seed makes a passage and an item a candidate pair. Common
   seeds, whether from a stock phrase or an item that leaked a million times, require several matches.
4. Count seed frequencies across items. A passage with text shared by many items, such as a question template, is
   compared with all of them in tiles of bounded size, where a score upper bound prunes pairs that cannot be leaks.
5. Score each candidate passage-item pair with Smith-Waterman alignment.

Words are lowercased and stripped of leading and trailing punctuation. Null and empty texts match nothing, an item of
one or two words is its own seed, and texts are never truncated. Rows with a null ID are dropped, duplicate IDs keep
their lexicographically greatest text, other columns are ignored, and an empty table yields no leaks.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    least,
    lit,
    log,
    min_by,
    pmod,
    posexplode,
    size,
    sort_array,
    struct,
    xxhash64,
)

from closebook.llm.alignment import MATCH, align, score_upper_bounds
from closebook.llm.arrays import (
    sizes_to_bounds,
    from_lists,
    concat_ranges,
    run_bounds,
    mix64,
    to_lists,
)
from closebook.llm.bloom import build_bloom_filter, probe_bloom_filter
from closebook.llm.staging import Stage, deduplicate_by_id, staging
from closebook.llm.words import (
    Words,
    hash_strings,
    select_id_and_text,
    split_words,
    iter_text_chunks,
)
from closebook.operators.joins import join_skewed
from closebook.operators.keys import keep_first
from closebook.storage.scratch import materialize

# Approximate number of words per tile on each side (items and passages).
WORDS_PER_TILE = 1 << 15
_MAX_BOUND_CELLS = 1 << 22
_SEED_KEY = ["seed", "band"]
_SEED_SCHEMA = "seed long, item_key long, band long, size long"
_PASSAGE_SCHEMA = (
    "doc_id long, band long, origin long, passage array<long>, seeds array<long>"
)
_LEAK_SCHEMA = "passage_key long, item_key long, overlap double, similarity double, start long, stop long"
# Maximum item length in words for each band. With banding, a long item only widens the passages of its own band.
_BAND_LIMITS = (1, 2, 256, 2048, 16384)
# Word offsets within a seed. The gapped shapes match copies with every third or every second word edited.
_SEED_SHAPES = ((0, 1, 2), (0, 1, 3), (0, 2, 4))

SeedShape = tuple[int, ...]


@dataclass(frozen=True)
class LeakRules:
    """Thresholds for seed selection and leak detection. Scores are in words: an exact match of n words scores n."""

    # A skip-gram is a seed if its probability per corpus position is at most `seed_chance`, or if it is expected to
    # occur by chance at most `expected_hits` times in the corpus. The least probable skip-gram in each sliding window
    # of `seed_spacing` is also selected, so that every part of an item is covered.
    seed_chance: float = 1e-9
    expected_hits: float = 0.1
    seed_spacing: int = 8
    # A seed is common if it occurs in more than 1 + `rare_share` * (corpus word count) passages. Without a rare seed,
    # a passage must match `common_seeds` of an item's seeds (or all, if it has fewer) to become a candidate.
    rare_share: float = 1e-7
    common_seeds: int = 3
    # Seeds shared by more items than this are matched in tiles rather than pairwise, with no loss of recall.
    items_per_seed: int = 4
    # An alignment is a leak if it scores at least `min_similarity` times the item length, or at least `long_overlap`.
    # Below `short_overlap`, only a match of the whole item counts.
    min_similarity: float = 0.5
    long_overlap: int = 13
    short_overlap: int = 7


class _LengthBand(NamedTuple):
    """A group of items of similar length.

    `seeds` is a Bloom filter of their seeds, and `reach` is how many words an alignment can extend from a seed.
    """

    number: int
    seeds: Broadcast
    reach: int


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, rules: LeakRules = LeakRules()
) -> DataFrame:
    """Return the best alignment that qualifies as a leak per `doc_id` and `item_id`. Ties go to the earliest match.

    `overlap` is the alignment score, `similarity` is that score divided by the item's word count, and `start` and
    `stop` (exclusive) are word offsets in the document.
    """
    texts = deduplicate_by_id(select_id_and_text(docs))
    item_texts = deduplicate_by_id(
        select_id_and_text(benchmark.select(col("item_id").alias("doc_id"), "text"))
    )
    with staging(docs.sparkSession) as stage:
        tokenized_items = item_texts.mapInArrow(
            _tokenize_items, "item_id long, item array<long>"
        )
        tokenized_items = stage(
            tokenized_items.withColumn("item_key", xxhash64("item"))
        )
        items = tokenized_items.drop("item_id").distinct()
        items_with_probs, corpus_word_count = _with_word_log_probs(items, texts, stage)
        max_seed_prob = max(
            rules.seed_chance, rules.expected_hits / (corpus_word_count + 1)
        )
        seeds = stage(
            items_with_probs.mapInArrow(
                partial(_extract_seeds, max_seed_prob, rules.seed_spacing), _SEED_SCHEMA
            ).distinct()
        )
        seeds = stage(
            join_skewed(
                seeds,
                seeds.groupBy(_SEED_KEY).agg(count("*").alias("n_items")),
                _SEED_KEY,
            )
        )
        occurrences = texts.mapInArrow(
            partial(_extract_passages, _build_length_bands(seeds)), _PASSAGE_SCHEMA
        )
        occurrences = stage(
            occurrences.withColumn("passage_key", xxhash64("band", "passage", "seeds"))
        )
        passages = stage(occurrences.drop("doc_id", "origin").distinct())

        is_shared = col("n_items") > rules.items_per_seed
        pairs = _find_candidate_pairs(
            passages,
            seeds.filter(~is_shared),
            1 + rules.rare_share * corpus_word_count,
            rules.common_seeds,
        )
        pairs = join_skewed(
            join_skewed(pairs, passages.drop("seeds"), ["passage_key"]),
            items,
            ["item_key"],
        )
        leaks = pairs.mapInArrow(partial(_find_pair_leaks, rules), _LEAK_SCHEMA)
        if not seeds.filter(is_shared).isEmpty():
            tiles = _build_tiles(
                passages, items, seeds.filter(is_shared), stage
            ).groupBy("bundle", "part")
            leaks = leaks.union(
                tiles.applyInArrow(
                    lambda tile: _find_tile_leaks(rules, tile), _LEAK_SCHEMA
                )
            )
        leaks = join_skewed(leaks, tokenized_items.drop("item"), ["item_key"])
        doc_leaks = join_skewed(occurrences, leaks, ["passage_key"]).selectExpr(
            "doc_id",
            "item_id",
            "overlap",
            "similarity",
            "origin + start AS start",
            "origin + stop AS stop",
        )
        return materialize(
            keep_first(
                doc_leaks, ["doc_id", "item_id"], [-col("overlap"), "start", "stop"]
            )
        )


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, rules: LeakRules = LeakRules()
) -> DataFrame:
    """Return one row per `doc_id` with `contaminated`, `n_items` and the best match's `item_id` and `similarity`."""
    best_match = min_by("item_id", struct(-col("similarity"), "item_id"))
    leaks = find_leaks(docs, benchmark, rules).groupBy("doc_id")
    leaks = leaks.agg(
        count("*").alias("n_items"),
        best_match.alias("item_id"),
        F.max("similarity").alias("similarity"),
    )
    flagged = (
        select_id_and_text(docs)
        .select("doc_id")
        .distinct()
        .join(leaks, "doc_id", "left")
    )
    return flagged.selectExpr(
        "doc_id",
        "n_items IS NOT NULL AS contaminated",
        "coalesce(n_items, 0) AS n_items",
        "item_id",
        "similarity",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rules: LeakRules = LeakRules()
) -> DataFrame:
    """Drop contaminated documents and rows with a null `doc_id`, preserving all columns."""
    leaks = find_leaks(docs, benchmark, rules)
    return docs.filter(docs["doc_id"].isNotNull()).join(
        leaks, docs["doc_id"] == leaks["doc_id"], "left_anti"
    )


def _normalize_words(texts: pa.Array) -> Words:
    words = split_words(texts).bare()
    return words.only(pc.not_equal(words.vocabulary, ""))


def _tokenize_items(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in iter_text_chunks(batches):
        words = _normalize_words(chunk["text"])
        yield pa.record_batch(
            {"item_id": chunk["doc_id"], "item": to_lists(words.hashes(), words.bounds)}
        )


def _with_word_log_probs(
    items: DataFrame, texts: DataFrame, stage: Stage
) -> tuple[DataFrame, int]:
    """Return the items with each word's smoothed corpus log probability, and the total corpus word count."""
    item_words = items.select("item_key", posexplode("item").alias("place", "word"))
    vocabulary_filter = build_bloom_filter(item_words.select("word"))

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            words = _normalize_words(chunk["text"])
            hashes = hash_strings(words.vocabulary)
            hits = probe_bloom_filter(vocabulary_filter, hashes)
            yield pa.record_batch(
                {
                    "word": hashes[hits],
                    "n": np.bincount(words.codes, minlength=len(hashes))[hits],
                }
            )
            yield pa.record_batch(
                {"word": pa.nulls(1, pa.int64()), "n": [len(words.codes)]}
            )

    word_counts = stage(
        texts.mapInArrow(count_words, "word long, n long")
        .groupBy("word")
        .agg(F.sum("n").alias("n"))
    )
    total_words = word_counts.filter("word IS NULL").agg(F.sum("n")).first()[0] or 0
    log_prob = log((coalesce("n", lit(0)) + 1) / lit(total_words + 1)).alias("chance")
    ordered_words = sort_array(collect_list(struct("place", "word", log_prob)))
    by_item = join_skewed(item_words, word_counts, ["word"], "left").groupBy("item_key")
    return (
        by_item.agg(
            ordered_words["word"].alias("item"),
            ordered_words["chance"].alias("chances"),
        ),
        total_words,
    )


def _get_seed_shapes(band: int) -> tuple[SeedShape, ...]:
    return {0: ((0,),), 1: ((0, 1),)}.get(band, _SEED_SHAPES)


def _hash_skipgrams(words: np.ndarray, shape: SeedShape) -> np.ndarray:
    """Hash the skip-gram of the given shape at each position. Skip-grams may cross text boundaries."""
    hashes = words[: max(len(words) - shape[-1], 0)]
    for offset in shape[1:]:
        hashes = mix64(hashes) ^ words[offset : offset + len(hashes)]
    return hashes


def _extract_seeds(
    chance: float, spacing: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        (words, bounds), (word_log_probs, _) = from_lists(batch["item"]), from_lists(
            batch["chances"]
        )
        item_lengths = np.diff(bounds)
        bands = np.searchsorted(_BAND_LIMITS, item_lengths)
        for band, shape in (
            (band, shape)
            for band in set(bands.tolist())
            for shape in _get_seed_shapes(band)
        ):
            starts = concat_ranges(
                bounds[:-1], np.maximum(item_lengths - shape[-1], 0) * (bands == band)
            )
            rows = np.searchsorted(bounds, starts, side="right") - 1
            log_probs = sum(word_log_probs[starts + offset] for offset in shape)
            is_seed = log_probs <= np.log(chance)
            item_bounds = run_bounds(rows)
            for start, stop in zip(item_bounds, item_bounds[1:]):
                windows = sliding_window_view(
                    log_probs[start:stop], min(spacing, stop - start)
                )
                is_seed[start + np.arange(len(windows)) + windows.argmin(axis=1)] = True
            rows = rows[is_seed]
            item_columns = {
                "item_key": batch["item_key"].take(rows),
                "band": bands[rows],
                "size": item_lengths[rows],
            }
            yield pa.record_batch(
                {"seed": _hash_skipgrams(words, shape)[starts[is_seed]], **item_columns}
            )


def _explode_passage_seeds(passages: DataFrame) -> DataFrame:
    seed = explode(array_distinct("seeds")).alias("seed")
    return passages.withColumn("n_words", size("passage")).select(
        "passage_key", "band", "n_words", seed
    )


def _find_candidate_pairs(
    passages: DataFrame, seeds: DataFrame, max_rare_count: float, common_seeds: int
) -> DataFrame:
    """Return the passage-item pairs that share a rare seed or enough common seeds."""
    hits = _explode_passage_seeds(passages)
    required_hits = least(
        count("*").over(Window.partitionBy("item_key")), lit(common_seeds)
    )
    seed_counts = seeds.withColumn("needed", required_hits).join(
        hits.groupBy(_SEED_KEY).count(), _SEED_KEY
    )
    hits_by_pair = join_skewed(hits, seed_counts, _SEED_KEY).groupBy(
        "passage_key", "item_key"
    )
    is_candidate = (F.min("count") <= max_rare_count) | (count("*") >= F.min("needed"))
    return (
        hits_by_pair.agg(is_candidate.alias("enough")).filter("enough").drop("enough")
    )


def _build_tiles(
    passages: DataFrame, items: DataFrame, seeds: DataFrame, stage: Stage
) -> DataFrame:
    """Assign item and passage `words` to tiles keyed by `bundle` and `part`, co-locating pairs that share a seed.

    Items are bundled by their most widely shared seed. Each passage is routed once to every bundle containing one of
    its seeds. A bundle's passages are then hash-partitioned into parts, and its items are replicated to each part.
    """
    group_key = xxhash64("band", F.max(struct("n_items", "seed"))).alias("family")
    assignments = seeds.groupBy("item_key", "band", col("size").alias("n_words")).agg(
        group_key
    )
    bundle_key = xxhash64("family", pmod("item_key", "n_parts")).alias("bundle")
    assignments = stage(
        join_skewed(
            assignments, _part_counts(assignments, "family"), ["family"]
        ).select("item_key", bundle_key)
    )
    seed_bundles = (
        seeds.join(assignments, "item_key").select(*_SEED_KEY, "bundle").distinct()
    )
    passage_bundles = stage(
        join_skewed(_explode_passage_seeds(passages), seed_bundles, _SEED_KEY)
        .drop(*_SEED_KEY)
        .distinct()
    )

    part_counts = _part_counts(passage_bundles, "bundle")
    tiled_passages = join_skewed(
        join_skewed(passage_bundles, part_counts, ["bundle"]), passages, ["passage_key"]
    ).selectExpr(
        "bundle",
        "pmod(passage_key, n_parts) AS part",
        "false AS is_item",
        "passage_key AS key",
        "passage AS words",
    )
    bundled_items = join_skewed(assignments, part_counts, ["bundle"]).join(
        items, "item_key"
    )
    replicated_items = bundled_items.selectExpr(
        "bundle",
        "explode(sequence(0L, n_parts - 1)) AS part",
        "true AS is_item",
        "item_key AS key",
        "item AS words",
    )
    return tiled_passages.union(replicated_items)


def _part_counts(texts: DataFrame, group_column: str) -> DataFrame:
    return texts.groupBy(group_column).agg(
        ceil(F.sum("n_words") / WORDS_PER_TILE).alias("n_parts")
    )


def _build_length_bands(seeds: DataFrame) -> list[_LengthBand]:
    """Build the seed Bloom filter and maximum alignment span for each length band.

    Each match offsets the gap penalty of at most two words, so an alignment spans at most three times the item length.
    """
    return [
        _LengthBand(
            band,
            build_bloom_filter(seeds.filter(col("band") == band).select("seed")),
            3 * max_length,
        )
        for band, max_length in seeds.groupBy("band").agg(F.max("size")).collect()
    ]


def _find_seed_hits(
    band: _LengthBand, words: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start positions of a band's possible seed matches in ascending order, and their hashes."""
    hits = []
    for shape in _get_seed_shapes(band.number):
        hashes = _hash_skipgrams(words, shape)
        positions = probe_bloom_filter(band.seeds, hashes)
        positions = positions[
            positions + shape[-1]
            < bounds[np.searchsorted(bounds, positions, side="right")]
        ]
        hits.append((positions, hashes[positions]))
    positions, hashes = map(np.concatenate, zip(*hits))
    order = np.argsort(positions, kind="stable")
    return positions[order], hashes[order]


def _extract_passages(
    bands: list[_LengthBand], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Extract one passage per cluster of seed hits in each band, with `reach` words of context on both sides."""
    for chunk in iter_text_chunks(batches):
        words = _normalize_words(chunk["text"])
        word_hashes = words.hashes()
        for band in bands:
            positions, seed_hashes = _find_seed_hits(band, word_hashes, words.bounds)
            rows = np.searchsorted(words.bounds, positions, side="right") - 1
            cluster_bounds = run_bounds(
                rows, (positions - words.bounds[rows]) // band.reach
            )
            first = positions[cluster_bounds[:-1]]
            last = positions[cluster_bounds[1:] - 1]
            rows = rows[cluster_bounds[:-1]]
            starts = np.maximum(first - band.reach, words.bounds[rows])
            stops = np.minimum(last + band.reach, words.bounds[rows + 1])
            # Include every seed within the passage, so a match spanning two clusters keeps all of its seeds.
            first_hits, n_hits = np.diff(
                np.searchsorted(positions, [starts, stops]), axis=0, prepend=0
            )
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"].take(rows),
                    "band": np.full(len(rows), band.number),
                    "origin": starts - words.bounds[rows],
                    "passage": to_lists(
                        word_hashes[concat_ranges(starts, stops - starts)],
                        sizes_to_bounds(stops - starts),
                    ),
                    "seeds": to_lists(
                        seed_hashes[concat_ranges(first_hits, n_hits)],
                        sizes_to_bounds(n_hits),
                    ),
                }
            )


def _find_pair_leaks(
    rules: LeakRules, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        items, passages = (
            batch[name].to_numpy(zero_copy_only=False) for name in ("item", "passage")
        )
        yield _align_and_filter_pairs(
            rules, batch["item_key"], items, batch["passage_key"], passages
        )


def _find_tile_leaks(rules: LeakRules, tile: pa.Table) -> pa.Table:
    """Find leaks among a tile's item-passage pairs, aligning only those whose score upper bound meets the threshold."""
    is_item, keys, words = (
        tile[name].to_numpy() for name in ("is_item", "key", "words")
    )
    item_rows, passage_rows = np.flatnonzero(is_item), np.flatnonzero(~is_item)
    item_lengths = pc.list_value_length(tile["words"]).to_numpy()[item_rows]
    min_scores = MATCH * _required_overlaps(rules, item_lengths)[:, None]
    chunk_size = max(1, _MAX_BOUND_CELLS // item_lengths.sum())
    is_candidate = np.zeros((len(item_rows), len(passage_rows)), bool)
    for start in range(0, len(passage_rows), chunk_size):
        chunk = slice(start, start + chunk_size)
        is_candidate[:, chunk] = (
            score_upper_bounds(words[item_rows], words[passage_rows[chunk]])
            >= min_scores
        )
    item_rows, passage_rows = (
        rows[indices]
        for rows, indices in zip((item_rows, passage_rows), is_candidate.nonzero())
    )
    return pa.table(
        _align_and_filter_pairs(
            rules,
            pa.array(keys[item_rows]),
            words[item_rows],
            pa.array(keys[passage_rows]),
            words[passage_rows],
        )
    )


def _align_and_filter_pairs(
    rules: LeakRules,
    item_keys: pa.Array,
    items: np.ndarray,
    passage_keys: pa.Array,
    passages: np.ndarray,
) -> pa.RecordBatch:
    """Align each item-passage pair and keep those that qualify as leaks."""
    scores, starts, stops = align(items, passages).T
    overlaps = scores / MATCH
    item_lengths = np.array([len(item) for item in items])
    alignment_columns = {
        "overlap": overlaps,
        "similarity": overlaps / item_lengths,
        "start": starts,
        "stop": stops,
    }
    alignments = pa.record_batch(
        {"passage_key": passage_keys, "item_key": item_keys, **alignment_columns}
    )
    return alignments.filter(overlaps >= _required_overlaps(rules, item_lengths))


def _required_overlaps(rules: LeakRules, item_lengths: np.ndarray) -> np.ndarray:
    return np.minimum(
        np.clip(
            rules.min_similarity * item_lengths, rules.short_overlap, rules.long_overlap
        ),
        item_lengths,
    )
