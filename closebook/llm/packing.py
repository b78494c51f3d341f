"""Pack documents into as few training sequences as possible, splitting only those that exceed the sequence length."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from closebook.llm.arrays import sizes_to_bounds, concat_ranges, bounds_to_row_indices
from closebook.llm.bin_completion import complete_bins
from closebook.llm.tokens import TOKEN_ID_DTYPE, TextEncoder
from closebook.llm.words import select_id_and_text
from closebook.operators.joins import join_skewed
from closebook.operators.keys import with_running_offset
from closebook.storage.scratch import materialize


def chunk_documents(
    docs: DataFrame, encoder: TextEncoder, end_id: int, capacity: int = 4096
) -> DataFrame:
    """Encode each document, append `end_id`, and split it into pieces of `capacity` tokens plus a remainder.

    Each row has `doc_id`, a zero-based `piece`, `start` and `length` in tokens, and `ids` as little-endian 32-bit
    integers. Null or empty text yields only `end_id`. Duplicate rows are chunked independently, rows with a null
    `doc_id` are dropped, other columns are ignored, and empty input returns no rows.
    """

    def split_into_pieces(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk, ids, bounds in encoder.encode(batches):
            doc_lengths = np.diff(bounds) + 1
            counts = -(-doc_lengths // capacity)
            rows = bounds_to_row_indices(sizes_to_bounds(counts))
            pieces = concat_ranges(np.zeros_like(counts), counts)
            lengths = np.minimum(doc_lengths[rows] - pieces * capacity, capacity)
            parts = np.split(
                np.insert(ids, bounds[1:], end_id).astype(TOKEN_ID_DTYPE),
                sizes_to_bounds(lengths)[1:-1],
            )
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"].take(rows),
                    "piece": pieces.astype(np.int32),
                    "start": pieces * capacity,
                    "length": lengths,
                    "ids": pa.array([part.tobytes() for part in parts], pa.binary()),
                }
            )

    return select_id_and_text(docs).mapInArrow(
        split_into_pieces, "doc_id long, piece int, start long, length long, ids binary"
    )


def pack_pieces(
    pieces: DataFrame,
    capacity: int = 4096,
    pieces_per_shard: int = 8192,
    steps_per_piece: int = 50,
) -> DataFrame:
    """Assign each piece a `sequence_id` and a contiguous `offset` within that sequence, overwriting those columns.

    Pieces are sharded by a hash of `doc_id` and `piece`, so each shard reflects the corpus's length distribution.
    Each shard is packed by bin completion, with at most `steps_per_piece` search steps per piece; the result is never
    worse than best fit. Ties in length are broken by `doc_id` and `piece`, and all columns are preserved.
    Duplicate pieces are indexed and the index salts the hash, so they spread across shards regardless of the input
    partitioning. Empty input returns no rows.
    """
    placeholders = {
        "sequence_id": monotonically_increasing_id(),
        "offset": lit(0).cast("long"),
    }
    pieces = materialize(pieces.withColumns(placeholders))
    n_shards = max(1, -(-pieces.count() // pieces_per_shard))

    def pack_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by(
            [(name, "ascending") for name in ("length", "doc_id", "piece")]
        )
        lengths = shard["length"].to_pylist()
        if shard["length"].null_count or lengths[0] < 1 or lengths[-1] > capacity:
            raise ValueError(f"every piece must have from 1 to {capacity} tokens")
        bins = complete_bins(lengths, capacity, steps_per_piece * len(lengths))
        slot_sizes = np.concatenate(bins)
        bounds = sizes_to_bounds([len(sizes) for sizes in bins])
        bin_ids = bounds_to_row_indices(bounds)
        offsets = sizes_to_bounds(slot_sizes)
        by_length = np.argsort(slot_sizes, kind="stable")
        assignment_cols = {
            "sequence_id": shard["sequence_id"].to_numpy()
            + n_shards * bin_ids[by_length],
            "offset": (offsets[:-1] - offsets[bounds[bin_ids]])[by_length],
        }
        return pa.table(dict(zip(shard.column_names, shard.columns)) | assignment_cols)

    # Pack using lengths only, so token IDs are never sent to Python or through a sort.
    piece_lengths = pieces.select(
        "doc_id", "piece", "length", col("sequence_id").alias("row")
    )
    indexed = piece_lengths.join(_index_duplicate_pieces(piece_lengths), "row", "left")
    sharded = indexed.withColumn(
        "sequence_id", pmod(xxhash64("doc_id", "piece", "offset"), lit(n_shards))
    )
    assignments = sharded.groupBy("sequence_id").applyInArrow(
        pack_shard, sharded.schema
    )
    assignments = assignments.selectExpr(
        "row AS sequence_id", "struct(sequence_id, offset) AS offset"
    )
    packed = pieces.drop("offset").join(assignments.hint("shuffle_hash"), "sequence_id")
    packed = packed.withColumns({name: col("offset")[name] for name in placeholders})
    return packed.select(*(f"`{name}`" for name in pieces.columns))


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per packed sequence, with its concatenated `ids` and the `doc_ids` and `offsets` of its pieces."""
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    return packed.groupBy("sequence_id").agg(
        aggregate(
            sorted_pieces["ids"], lit(b""), lambda acc, ids: concat(acc, ids)
        ).alias("ids"),
        sorted_pieces["doc_id"].alias("doc_ids"),
        sorted_pieces["offset"].alias("offsets"),
    )


def _index_duplicate_pieces(piece_lengths: DataFrame) -> DataFrame:
    """Return each duplicated piece's `row`, with its zero-based index within the duplicate group as `offset`."""
    hashed = piece_lengths.select(
        xxhash64("doc_id", "piece", "length").alias("piece"), "row", lit(1).alias("one")
    )
    duplicates = join_skewed(
        hashed,
        hashed.groupBy("piece").count().filter("count > 1"),
        ["piece"],
        "left_semi",
    )
    return with_running_offset(duplicates, ["piece"], "row", "one").select(
        "row", "offset"
    )
