"""Exact substring deduplication: remove long repeated byte strings from a corpus with a distributed suffix array.

Only suffixes that share their first `min_bytes` bytes need to be adjacent. Spark therefore partitions the suffixes into
shards by a function of those bytes (see `segments`), each shard is sorted by the difference-cover algorithm, and
adjacent prefixes are compared. Three optimizations keep the shards small without changing the result:

- Duplicate segments are marked as repeats directly, and only one copy is sorted.
- A bucket is skipped if it contains a single non-periodic segment, or only duplicated segments.
- A skewed bucket is re-segmented with a longer key. The last pass keys on the whole window, which removes all skew.

Texts are processed as UTF-8 bytes, with null treated as empty, and are never truncated. Matches never cross document
boundaries but may overlap or occur within one document. Rows with a null `doc_id` are dropped, duplicate IDs keep only
the row with the greatest text, and empty input returns no rows.
"""

from collections.abc import Callable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    when,
    xxhash64,
)

from closebook.llm.arrays import sizes_to_bounds, concat_ranges, run_bounds
from closebook.llm.difference_cover import find_repeated_windows
from closebook.llm.segments import SEGMENT_SCHEMA, cut_segments
from closebook.llm.staging import (
    deduplicate_documents,
    deduplicate_by_id,
    shard_count,
    staging,
)
from closebook.llm.words import select_id_and_text, iter_text_chunks
from closebook.operators.columns import with_expensive_column
from closebook.operators.joins import join_skewed
from closebook.storage.scratch import materialize

Span = tuple[int, int]

BYTES_PER_SHARD = 1 << 18
CROWDED_BUCKET_SEGMENTS = 1500
# This byte never occurs in valid UTF-8.
_PAD_BYTE = b"\xff"


def find_repeated_spans(docs: DataFrame, min_bytes: int = 400) -> DataFrame:
    """Return `doc_id` and the sorted, maximal byte `spans` (`start`, exclusive `stop`) of each document with repeats."""
    return _find_spans(
        _as_bytes(deduplicate_by_id(select_id_and_text(docs))), min_bytes
    )


def remove_repeats(docs: DataFrame, min_bytes: int = 400) -> DataFrame:
    """Add or replace the columns `spans` (see `find_repeated_spans`) and `kept` (the bytes outside those spans)."""
    unique_docs = deduplicate_documents(docs.drop("spans"))
    with_spans = unique_docs.join(
        _find_spans(_as_bytes(unique_docs), min_bytes), "doc_id", "left"
    )
    data = coalesce(col("text"), lit("")).cast("binary")
    remaining_bytes = _apply_span_removal(
        data, col("spans"), lambda text, spans: b"".join(_parts_between(text, spans))
    )
    return with_spans.withColumns(
        {"kept": remaining_bytes, "spans": coalesce("spans", array())}
    )


def deduplicate_substrings(
    docs: DataFrame, min_bytes: int = 400, min_words: int | None = None
) -> DataFrame:
    """Remove every occurrence of each repeated span (see `find_repeated_spans`) from `text`, keeping the same columns.

    If `min_words` is set, repeats of that many words are also removed, regardless of byte length. Short words are padded
    for the search so that `min_words` words fill `min_bytes`, and a repeat that starts inside a short word is counted
    from the next word.

    A character split by a span boundary is removed entirely. Documents reduced to whitespace are dropped; texts
    without repeats, including nulls, are returned unchanged.
    """
    width = min_bytes // min_words if min_words else 0

    def meets_min_length(passage: bytes) -> bool:
        return len(passage) >= min_bytes or (
            min_words and len(passage.split()) >= min_words
        )

    def remove_spans(text: bytes, spans: list[Span]) -> bytes:
        text = _pad_words(text, width)
        long_spans = [
            (start, stop)
            for start, stop in spans
            if meets_min_length(text[start:stop].replace(_PAD_BYTE, b""))
        ]
        return "".join(
            part.decode(errors="ignore") for part in _parts_between(text, long_spans)
        ).encode()

    def pad_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            yield chunk.set_column(
                2,
                "text",
                pa.array(
                    [_pad_words(text, width) for text in chunk["text"].to_pylist()]
                ),
            )

    unique_docs = deduplicate_documents(docs)
    texts = _as_bytes(unique_docs)
    spans = _find_spans(
        texts.mapInArrow(pad_batches, texts.schema) if width else texts, min_bytes
    )
    with_spans = unique_docs.join(
        spans, unique_docs["doc_id"] == spans["doc_id"], "left"
    )
    cleaned = with_expensive_column(
        with_spans,
        "text",
        _apply_span_removal(
            col("text").cast("binary"), spans["spans"], remove_spans
        ).cast("string"),
    )
    return cleaned.filter(spans["spans"].isNull() | col("text").rlike(r"\S")).drop(
        spans["doc_id"], spans["spans"]
    )


def _as_bytes(docs: DataFrame) -> DataFrame:
    return select_id_and_text(docs).selectExpr(
        "doc_id", "0 AS origin", "binary(text) AS text"
    )


def _pad_words(text: bytes, width: int) -> bytes:
    """Right-pad each word to at least `width` bytes."""
    data = np.frombuffer(text, np.uint8)
    in_word = (data != ord(" ")) & ((data < ord("\t")) | (data > ord("\r")))
    starts, stops = (
        np.flatnonzero(np.diff(in_word, prepend=False, append=False)).reshape(-1, 2).T
    )
    pad_lengths = np.maximum(width - (stops - starts), 0)
    is_text = np.ones(len(data) + pad_lengths.sum(), bool)
    is_text[np.repeat(stops, pad_lengths) + np.arange(pad_lengths.sum())] = False
    padded = np.full(len(is_text), ord(_PAD_BYTE), np.uint8)
    padded[is_text] = data
    return padded.tobytes()


def _find_spans(texts: DataFrame, min_bytes: int) -> DataFrame:
    if min_bytes < 1:
        raise ValueError("min_bytes must be positive")
    spark, span_dfs = texts.sparkSession, []
    with staging(spark) as stage:
        for key_length in sorted(
            {-(-min_bytes // 4), min_bytes - min_bytes // 16, min_bytes}
        ):
            with staging(spark) as stage_temp:
                segments = texts.mapInArrow(
                    partial(cut_segments, min_bytes, key_length), SEGMENT_SCHEMA
                )
                segments = stage(
                    _classify_segments(
                        stage_temp(
                            segments.withColumn("id", monotonically_increasing_id())
                        )
                    )
                )
            span_dfs.append(
                segments.filter("copied").selectExpr(
                    "doc_id", "start", "start + size AS stop"
                )
            )
            unresolved_segments = segments.filter("is_open")
            is_skewed = (col("rivals") > CROWDED_BUCKET_SEGMENTS) & lit(
                key_length < min_bytes
            )
            bytes_by_skew = dict(
                unresolved_segments.groupBy(is_skewed).sum("size").collect()
            )
            if bytes_by_skew:
                texts = stage(_with_bytes(unresolved_segments, texts))
                span_dfs.append(
                    _sort_shards(
                        texts.filter(~is_skewed), bytes_by_skew.get(False), min_bytes
                    )
                )
            if True not in bytes_by_skew:
                break
            texts = texts.filter(is_skewed).select("doc_id", "origin", "text")
        # Hint a shuffle hash join: spans grow with the corpus, so avoid a broadcast, and sort-merge would sort full texts.
        return materialize(_merge_spans(reduce(DataFrame.union, span_dfs))).hint(
            "shuffle_hash"
        )


def _classify_segments(segments: DataFrame) -> DataFrame:
    """Return the segments that are duplicated (`copied`) or need suffix sorting (`is_open`).

    For segments that need sorting, `rivals` is the number of distinct segments in the bucket.
    """
    distinct_segments = segments.groupBy("bucket", "digest").agg(
        expr("count(*) > 1 AS copied"),
        expr("min(id) AS first_id"),
        expr("bool_or(periodic) AS periodic"),
    )
    is_unresolved = expr(
        "(count(*) > 1 OR bool_or(periodic)) AND NOT bool_and(copied) AS undecided"
    )
    buckets = (
        distinct_segments.groupBy("bucket")
        .agg(count("*").alias("rivals"), is_unresolved)
        .filter("undecided")
    )
    candidates = join_skewed(
        distinct_segments.drop("periodic"), buckets, ["bucket"], "left"
    ).filter("copied OR undecided")
    needs_sorting = expr("undecided AND id = first_id AS is_open")
    classified = join_skewed(segments, candidates, ["bucket", "digest"])
    return classified.select(
        "doc_id", "origin", "start", "size", "bucket", "copied", "rivals", needs_sorting
    )


def _with_bytes(segments: DataFrame, texts: DataFrame) -> DataFrame:
    slices = collect_list(struct("start", "size", "bucket", "rivals")).alias("wanted")
    with_slices = texts.join(
        segments.groupBy("doc_id", "origin").agg(slices).hint("shuffle_hash"),
        ["doc_id", "origin"],
    )
    return with_slices.mapInArrow(
        _slice_segments,
        "doc_id long, origin int, text binary, bucket long, rivals long",
    )


def _slice_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in iter_text_chunks(batches):
        row_indices = chunk["wanted"].value_parent_indices().to_numpy()
        starts, sizes, buckets, bucket_sizes = chunk["wanted"].flatten().flatten()
        texts = chunk["text"].to_numpy(zero_copy_only=False)[row_indices]
        offsets = starts.to_numpy() - chunk["origin"].to_numpy()[row_indices]
        parts = [
            text[offset : offset + size]
            for text, offset, size in zip(
                texts, offsets.tolist(), sizes.to_numpy().tolist()
            )
        ]
        columns = [
            chunk["doc_id"].take(row_indices),
            starts,
            pa.array(parts, pa.binary()),
            buckets,
            bucket_sizes,
        ]
        yield pa.record_batch(columns, ["doc_id", "origin", "text", "bucket", "rivals"])


def _sort_shards(
    segments: DataFrame, total_bytes: int | None, min_bytes: int
) -> DataFrame:
    n_shards = shard_count(segments.sparkSession, total_bytes, BYTES_PER_SHARD)
    sharded = segments.select(
        pmod(xxhash64("bucket"), lit(n_shards)).alias("shard"),
        "doc_id",
        "origin",
        "text",
    )
    span_schema = "doc_id long, start long, stop long"
    return sharded.groupBy("shard").applyInArrow(
        lambda shard: _shard_spans(shard, min_bytes), span_schema
    )


def _shard_spans(shard: pa.Table, min_bytes: int) -> pa.Table:
    texts = shard["text"].to_numpy()
    data = np.frombuffer(b"".join(texts), np.uint8)
    bounds = sizes_to_bounds([len(text) for text in texts])
    is_start = np.zeros(len(data), bool)
    is_start[concat_ranges(bounds[:-1], np.diff(bounds) - min_bytes + 1)] = True
    windows = find_repeated_windows(data, is_start, min_bytes)
    row_indices = np.searchsorted(bounds, windows, side="right") - 1
    runs = run_bounds(row_indices, windows - np.arange(len(windows)))
    doc_offsets = (
        windows - bounds[row_indices] + shard["origin"].to_numpy()[row_indices]
    )
    ids = shard["doc_id"].to_numpy()[row_indices[runs[:-1]]]
    return pa.table(
        {
            "doc_id": ids,
            "start": doc_offsets[runs[:-1]],
            "stop": doc_offsets[runs[1:] - 1] + min_bytes,
        }
    )


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans per document. The collected list is bounded by the document's byte length."""
    window_prefix = (
        "PARTITION BY doc_id ORDER BY start, stop ROWS BETWEEN UNBOUNDED PRECEDING AND"
    )
    flagged = spans.selectExpr(
        "*", f"start > max(stop) OVER ({window_prefix} 1 PRECEDING) AS after_gap"
    )
    numbered = flagged.selectExpr(
        "*", f"count_if(after_gap) OVER ({window_prefix} CURRENT ROW) AS run"
    )
    runs = numbered.groupBy("doc_id", "run").agg(
        expr("struct(min(start) AS start, max(stop) AS stop) AS span")
    )
    return runs.groupBy("doc_id").agg(sort_array(collect_list("span")).alias("spans"))


def _apply_span_removal(
    data: Column, spans: Column, remove_spans: Callable[[bytes, list[Span]], bytes]
) -> Column:
    """Apply `remove_spans` to texts that have spans. Other texts stay in the JVM and are not serialized to Python."""

    @arrow_udf("binary")
    def remove_spans_udf(
        texts: pa.Array, starts: pa.Array, stops: pa.Array
    ) -> pa.Array:
        rows = zip(texts.to_pylist(), starts.to_pylist(), stops.to_pylist())
        return pa.array(
            [text and remove_spans(text, list(zip(*bounds))) for text, *bounds in rows],
            pa.binary(),
        )

    return coalesce(
        remove_spans_udf(when(spans.isNotNull(), data), spans["start"], spans["stop"]),
        data,
    )


def _parts_between(text: bytes, spans: list[Span]) -> list[bytes]:
    bounds = [0, *(offset for span in spans for offset in span), len(text)]
    return [text[start:stop] for start, stop in zip(bounds[::2], bounds[1::2])]
