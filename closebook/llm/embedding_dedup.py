"""Near-duplicate embedding detection that filters on binary codes and verifies candidates by exact cosine similarity.

1. Encode every vector (see `binary_codes`) and deduplicate identical vectors, keeping a count of the copies.
2. Assign each code to the best-matching buckets for its vector, as many as the target recall requires (see `probing`).
3. Group the vectors near the leader of an oversized bucket into a *dense cluster* (the `crowd` column). Codes cannot
   prune pairs within one, so its links are counted once, outside the hash tables, using bounding balls (see `crowds`).
4. Split buckets into blocks. Each pair of blocks not from the same dense cluster is a *tile*, the bounded unit of work.
   Within a tile, confidence bounds select candidate pairs. Only their vectors are then fetched and compared in
   double precision. A pair is evaluated only in the first bucket its vectors share, so it is counted once.

Tiles emit link counts and a spanning forest, never the pairs themselves.
"""

from collections.abc import Iterator
from functools import partial
from math import acos

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    min_by,
    pmod,
    posexplode,
    sequence,
    struct,
    try_divide,
    when,
    xxhash64,
)

from closebook.llm.arrays import to_lists, to_matrix
from closebook.llm.binary_codes import Codebook, rescale_vectors
from closebook.llm.clusters import (
    connected_components,
    to_star_edges,
    with_component_label,
)
from closebook.llm.crowds import LINK_SCHEMA, find_dense_cluster_links
from closebook.llm.probing import Probing
from closebook.llm.staging import Stage, deduplicate_by_id, staging
from closebook.operators.joins import join_skewed
from closebook.storage.scratch import materialize

_BUCKET_KEY = ["dimension", "key"]
_TILE_KEY = [*_BUCKET_KEY, "low", "high"]
_VALUES_PER_STEP = 1 << 18
# Relative to the threshold angle: the radius of a dense cluster, and the number of distance shells per such angle.
_CROWD_RADIUS, _SHELLS = 1.5, 3


def group_similar_embeddings(
    vectors: DataFrame,
    threshold: float = 0.9,
    recall: float = 0.995,
    deviations: float = 3.5,
    block_rows: int = 512,
) -> DataFrame:
    """Link rows whose `embedding` cosine similarity is at least `threshold`, and return for each `vec_id`:

    - `n_links`: the number of other vectors directly linked to it;
    - `component_id`: the smallest id in its connected component;
    - `kept`: whether `vec_id` equals `component_id`.

    No pair below the threshold is linked. A pair exactly at the threshold shares a bucket with probability `recall`
    (higher for closer pairs), and is then missed only if its estimate is `deviations` standard deviations too low.
    Vectors that are null, empty or zero, or contain a null or non-finite value, are never linked, nor are vectors of
    different dimensions. Rows with a null id are dropped, duplicate ids keep their greatest vector, other columns are
    ignored, and empty input returns no rows.
    """
    if not (0 < threshold <= 1 and 0 < recall < 1):
        raise ValueError("threshold must be in (0, 1] and recall in (0, 1)")
    embeddings = vectors.filter("vec_id IS NOT NULL").select(
        col("vec_id").cast("long"), "embedding"
    )
    embeddings = deduplicate_by_id(embeddings)
    with staging(vectors.sparkSession) as stage:
        probing = Probing.sized_for(
            embeddings.count(), block_rows / 2, threshold, recall
        )
        schema = "vec_id long, digest binary, dimension int, code array<long>, factors array<float>, keys array<long>"
        encoded = stage(embeddings.mapInArrow(partial(_encode, probing), schema))
        first_row = F.min(
            struct("vec_id", "dimension", "code", "factors", "keys")
        ).alias("first")
        deduplicated = encoded.groupBy("digest").agg(
            first_row, count("*").alias("copies")
        )
        distinct = stage(deduplicated.select("digest", "copies", "first.*"))
        search = _TileSearch(threshold, deviations)

        dense_members = stage(
            _find_dense_cluster_members(
                _explode_buckets(distinct), embeddings, threshold, block_rows
            )
        )
        distinct = stage(
            distinct.join(dense_members.select("vec_id", "crowd"), "vec_id", "left")
        )
        tiles = _assign_tiles(_explode_buckets(distinct.drop("digest")), block_rows)
        candidates = tiles.groupBy(*_TILE_KEY).applyInArrow(
            lambda tile: search.suspects(tile), tiles.schema
        )
        candidates_by_tile = join_skewed(candidates, embeddings, ["vec_id"]).groupBy(
            *_TILE_KEY
        )
        links = stage(
            candidates_by_tile.applyInArrow(
                lambda tile: search.links(tile), LINK_SCHEMA
            )
        )
        if not dense_members.isEmpty():
            links = links.union(
                stage(
                    find_dense_cluster_links(
                        dense_members, threshold, block_rows, stage
                    )
                )
            )

        members = join_skewed(
            encoded, _groups_by_digest(distinct, links, stage), ["digest"]
        )
        result = embeddings.select("vec_id").join(members, "vec_id", "left")
        result = result.selectExpr(
            "vec_id",
            "coalesce(links, 0) AS n_links",
            "coalesce(label, vec_id) AS component_id",
        )
        return materialize(result.withColumn("kept", expr("vec_id = component_id")))


class _TileSearch:
    """Executor-side candidate filtering and verification for one tile at a time."""

    def __init__(self, threshold: float, deviations: float):
        self.threshold = threshold
        self.deviations = deviations
        self._by_dimension: dict[int, Codebook] = {}

    def suspects(self, tile: pa.Table) -> pa.Table:
        """Return the rows that appear in at least one candidate pair."""
        return tile.take(
            np.flatnonzero(np.bincount(np.concatenate(self._open_pairs(tile))))
        )

    def links(self, tile: pa.Table) -> pa.Table:
        """Return each linked row's link count and the smallest id in its connected component within the tile."""
        left, right = self._open_pairs(tile)
        vectors = rescale_vectors(to_matrix(tile["embedding"].combine_chunks()))
        norms = np.linalg.norm(vectors, axis=1)
        batch_size = _VALUES_PER_STEP // vectors.shape[1] + 1
        is_linked = np.zeros(len(left), bool)
        for start in range(0, len(left), batch_size):
            left_rows = left[start : start + batch_size]
            right_rows = right[start : start + batch_size]
            cosines = np.vecdot(vectors[left_rows], vectors[right_rows]) / (
                norms[left_rows] * norms[right_rows]
            )
            is_linked[start : start + batch_size] = cosines >= self.threshold
        left, right = left[is_linked], right[is_linked]
        ids = tile["vec_id"].to_numpy()
        copies = tile["copies"].to_numpy()
        counts = np.bincount(left, copies[right], len(ids)) + np.bincount(
            right, copies[left], len(ids)
        )
        nodes, labels = to_star_edges(ids[left], ids[right])
        id_order, root_ids = np.argsort(ids), ids.copy()
        root_ids[id_order[np.searchsorted(ids, nodes, sorter=id_order)]] = labels
        return pa.table(
            {"original": ids, "links": counts.astype(np.int64), "linked_to": root_ids}
        ).filter(counts > 0)

    def _open_pairs(self, tile: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        dimension, _, low, high = (tile[name][0].as_py() for name in _TILE_KEY)
        codebook = self._codebook(dimension)
        codes, factors = (
            to_matrix(tile[name].combine_chunks()) for name in ("code", "factors")
        )
        sides = [
            np.flatnonzero(tile["block"].to_numpy() == block) for block in (low, high)
        ]
        pairs = codebook.may_reach(
            *((codes[rows], factors[rows]) for rows in sides),
            self.threshold,
            self.deviations
        )
        left, right = (rows[indices] for rows, indices in zip(sides, pairs))
        ids = tile["vec_id"].to_numpy()
        cluster_ids = pc.coalesce(tile["crowd"], tile["vec_id"]).to_numpy()
        is_candidate = (cluster_ids[left] != cluster_ids[right]) & (
            (ids[left] < ids[right]) | (low < high)
        )
        left = left[is_candidate]
        right = right[is_candidate]
        is_first_bucket = ~_shares_earlier_bucket(
            tile["earlier"].combine_chunks(), left, right
        )
        return left[is_first_bucket], right[is_first_bucket]

    def _codebook(self, dimension: int) -> Codebook:
        if dimension not in self._by_dimension:
            self._by_dimension[dimension] = Codebook(dimension)
        return self._by_dimension[dimension]


def _explode_buckets(codes: DataFrame) -> DataFrame:
    """Explode the ascending `keys` into one row per bucket `key`, with the preceding keys in `earlier`."""
    exploded = codes.select("*", posexplode("keys").alias("place", "key"))
    return exploded.withColumn("earlier", F.slice("keys", 1, "place")).drop(
        "keys", "place"
    )


def _shares_earlier_bucket(
    earlier_keys: pa.ListArray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return a mask of the pairs whose rows share an earlier bucket key."""
    rows, inverse = np.unique([left, right], return_inverse=True)
    key_lists = earlier_keys.take(rows)
    _, columns, counts = np.unique(
        key_lists.flatten().to_numpy(), return_inverse=True, return_counts=True
    )
    has_key = np.zeros((len(rows), len(counts)), bool)
    has_key[key_lists.value_parent_indices().to_numpy(), columns] = True
    shared = has_key[:, counts > 1].astype(np.float32)
    return (shared @ shared.T)[tuple(inverse.reshape(2, len(left)))] > 0


def _encode(
    probing: Probing, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for dimension, rows in _rows_by_value(
            batch["embedding"].value_lengths().fill_null(0).to_numpy()
        ):
            vectors = to_matrix(batch["embedding"].take(rows))
            is_valid = np.isfinite(vectors).all(axis=1) & vectors.any(axis=1)
            if is_valid.any():
                vectors = rescale_vectors(vectors[is_valid])
                unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
                codes, factors = Codebook(dimension).encode(unit_vectors)
                yield pa.record_batch(
                    {
                        "vec_id": batch["vec_id"].take(rows[is_valid]),
                        "digest": [
                            xxhash.xxh3_128_digest(vector) for vector in vectors
                        ],
                        "dimension": np.full(len(vectors), dimension, np.int32),
                        "code": _matrix_to_lists(codes),
                        "factors": _matrix_to_lists(factors),
                        "keys": _matrix_to_lists(probing.keys(unit_vectors)),
                    }
                )


def _find_dense_cluster_members(
    bucketed: DataFrame, vectors: DataFrame, threshold: float, block_rows: int
) -> DataFrame:
    """Return the vectors near the leader of one of their oversized buckets, as input for `find_dense_cluster_links`.

    Each vector's `crowd` is the nearby leader with the smallest hash. The `likeness` sort key groups vectors by nearest
    leader and separates the distant ones, so they do not enlarge the bounding balls of the close ones.
    """
    leader = min_by("vec_id", xxhash64("vec_id")).alias("leader")
    angle = acos(threshold)
    oversized = (
        bucketed.groupBy(_BUCKET_KEY)
        .agg(count("*").alias("n"), leader)
        .filter(col("n") > block_rows)
    )
    candidates = (
        join_skewed(bucketed, oversized, _BUCKET_KEY)
        .select("vec_id", "copies", "leader")
        .distinct()
    )
    candidates = join_skewed(
        candidates.join(vectors, "vec_id"), vectors.toDF("leader", "centre"), ["leader"]
    )
    distance = F.acos(
        least(arrow_udf(_cosine_similarities, "double")("embedding", "centre"), lit(1))
    )
    in_radius = candidates.withColumn("distance", distance).filter(
        col("distance") <= _CROWD_RADIUS * angle
    )
    shell = floor(try_divide(F.min("distance") * _SHELLS, lit(angle)))
    nearest_leader = min_by("leader", struct("distance", "leader"))
    sort_key = struct(
        shell.alias("shell"),
        nearest_leader.alias("leader"),
        F.min("distance").alias("distance"),
    )
    cluster_id = min_by("leader", xxhash64("leader")).alias("crowd")
    return (
        in_radius.groupBy("vec_id", "copies")
        .agg(cluster_id, sort_key.alias("likeness"))
        .join(vectors, "vec_id")
    )


def _cosine_similarities(these: pa.Array, those: pa.Array) -> pa.Array:
    cosines = np.zeros(len(these))
    for _, rows in _rows_by_value(these.value_lengths().to_numpy()):
        left, right = (
            rescale_vectors(to_matrix(side.take(rows))) for side in (these, those)
        )
        cosines[rows] = np.vecdot(left, right) / np.sqrt(
            np.vecdot(left, left) * np.vecdot(right, right)
        )
    return pa.array(cosines)


def _assign_tiles(bucketed: DataFrame, block_rows: int) -> DataFrame:
    """Replicate each code to all its tiles. The blocks of a bucket's largest dense cluster are numbered last."""
    cluster_sizes = bucketed.groupBy(*_BUCKET_KEY, "crowd").agg(count("*").alias("n"))
    largest = expr("max(struct(n, crowd)) FILTER (WHERE crowd IS NOT NULL) AS largest")
    oversized = (
        cluster_sizes.groupBy(_BUCKET_KEY)
        .agg(F.sum("n").alias("n"), largest)
        .filter(col("n") > block_rows)
    )
    in_cluster = col("crowd") == col("largest.crowd")
    n_members = coalesce("largest.n", lit(0))
    n_sparse = ceil((coalesce("n", lit(1)) - n_members) / block_rows)
    n_dense = ceil(n_members / block_rows)
    block = when(in_cluster, n_sparse + pmod(F.hash("vec_id"), n_dense)).otherwise(
        pmod(F.hash("vec_id"), n_sparse)
    )
    n_tiles = when(in_cluster, n_sparse).otherwise(n_sparse + n_dense)
    assigned = join_skewed(bucketed, oversized, _BUCKET_KEY, "left").filter(n_tiles > 0)
    assigned = assigned.select(
        *bucketed.columns, block.alias("block"), explode(sequence(lit(0), n_tiles - 1))
    )
    return assigned.withColumns(
        {"low": least("block", "col"), "high": greatest("block", "col")}
    ).drop("col")


def _groups_by_digest(distinct: DataFrame, links: DataFrame, stage: Stage) -> DataFrame:
    """Return each distinct vector's component `label` and link count, including links to its exact duplicates."""
    originals = distinct.selectExpr("digest", "copies", "vec_id AS original")
    link_counts = originals.join(
        links.groupBy("original").agg(F.sum("links").alias("links")), "original", "left"
    )
    labelled = with_component_label(
        link_counts,
        "original",
        connected_components(links.drop("links"), stage),
        "label",
    )
    return labelled.selectExpr(
        "digest", "label", "coalesce(links, 0) + copies - 1 AS links"
    )


def _rows_by_value(values: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    return (
        (value, np.flatnonzero(values == value)) for value in np.unique(values).tolist()
    )


def _matrix_to_lists(matrix: np.ndarray) -> pa.Array:
    return to_lists(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])
