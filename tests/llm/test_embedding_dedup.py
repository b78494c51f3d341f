import math

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from closebook.llm import crowds, queries
from closebook.llm.binary_codes import Codebook
from closebook.llm.crowds import tile_links
from closebook.llm.embedding_dedup import group_similar_embeddings


def l2_normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def make_pairs_with_similarity(cosine, n_pairs, seed, dimension=64):
    anchors, noise = np.random.default_rng(seed).normal(size=(2, n_pairs, dimension))
    anchors = l2_normalize(anchors)
    orthogonal = l2_normalize(noise - np.vecdot(noise, anchors)[:, None] * anchors)
    return anchors, cosine * anchors + math.sqrt(1 - cosine**2) * orthogonal


def reference_groups(vectors):
    adjacency, labels = l2_normalize(vectors) @ l2_normalize(
        vectors
    ).T >= 0.9, np.arange(len(vectors))
    while (
        labels != (min_labels := np.where(adjacency, labels, len(labels)).min(axis=1))
    ).any():
        labels = min_labels
    return [
        (vec_id, adjacency[vec_id].sum() - 1, label, label == vec_id)
        for vec_id, label in enumerate(labels)
    ]


def collect_embedding_groups(spark, rows, **settings):
    embeddings_df = spark.createDataFrame(
        [(*row, 0) for row in rows], "vec_id long, embedding array<double>, code int"
    )
    return [
        tuple(row)
        for row in group_similar_embeddings(embeddings_df, **settings)
        .orderBy("vec_id")
        .collect()
    ]


@pytest.mark.parametrize("dimension", [64, 300])
def test_estimates_are_unbiased_and_bounds_are_selective(dimension):
    codebook = Codebook(dimension)
    left, right = map(
        codebook.encode, make_pairs_with_similarity(0.9, 2000, 0, dimension)
    )
    assert np.vecdot(
        codebook.decode(*left, 0)[0], codebook.decode(*right, 1)[0]
    ).mean() == pytest.approx(0.9, abs=0.01)
    rows, columns = codebook.may_reach(left, right, 0.9, deviations=3.5)
    assert (rows == columns).sum() >= 1995 and (rows != columns).sum() < 20


def test_high_recall_just_above_threshold_and_no_matches_just_below(spark):
    vectors = np.vstack(
        [
            *make_pairs_with_similarity(0.9001, 400, 1),
            *make_pairs_with_similarity(0.8999, 400, 2),
        ]
    )
    n_links = np.array(
        [row[1] for row in collect_embedding_groups(spark, enumerate(vectors.tolist()))]
    )
    assert (
        n_links[:800].mean() >= 0.97 and n_links.max() == 1 and not n_links[800:].any()
    )


@pytest.mark.parametrize(
    "spread", [0.05, 0.17, 0.33], ids=["tight", "looser", "around the threshold"]
)
def test_tiled_dense_cluster_matches_brute_force(spark, spread):
    rng = np.random.default_rng(3)
    cluster = rng.normal(size=64) + spread * rng.normal(size=(150, 64))
    vectors = rng.permutation(
        np.vstack(
            [
                cluster,
                cluster[:20],
                [cluster[0] * 3] * 90,
                *make_pairs_with_similarity(0.98, 60, 4),
            ]
        )
    )
    assert collect_embedding_groups(
        spark, enumerate(vectors.tolist()), block_rows=48
    ) == reference_groups(vectors)


def test_ball_bounds_prune_most_comparisons_in_dense_clusters(spark, monkeypatch):
    n_comparisons = spark.sparkContext.accumulator(0)

    def tile_links_spy(x, y, threshold):
        n_comparisons.add(len(x["ids"]) * len(y["ids"]))
        return tile_links(x, y, threshold)

    monkeypatch.setattr(crowds, "tile_links", tile_links_spy)
    rng = np.random.default_rng(5)
    centroids = np.ones(64) + np.array([[0.2], [0.2], [0.2], [0.6]]) * rng.normal(
        size=(4, 64)
    )
    vectors = np.repeat(centroids, 500, axis=0) + 0.02 * rng.normal(size=(2000, 64))
    assert collect_embedding_groups(
        spark, enumerate(vectors.tolist()), block_rows=16
    ) == reference_groups(vectors)
    assert 0 < n_comparisons.value < 0.25 * 2000 * 1999 / 2


def test_recall_on_sample_embeddings_with_noisy_copies(spark, data_dir, tmp_path):
    originals = l2_normalize(
        np.stack(
            pq.read_table(f"{data_dir}/embeddings.parquet")["embedding"].to_numpy()
        )
    )
    vectors = np.vstack(
        [
            originals,
            originals
            + 0.45
            * l2_normalize(np.random.default_rng(6).normal(size=originals.shape)),
        ]
    )
    table = pa.table({"vec_id": range(len(vectors)), "embedding": list(vectors)})
    pq.write_table(table, tmp_path / "embeddings.parquet")
    rows = (
        queries.embedding_duplicates(spark, str(tmp_path)).orderBy("vec_id").collect()
    )
    actual = np.array(rows)[:, 1]
    expected = np.array(reference_groups(vectors))[:, 1]
    assert (actual <= expected).all() and actual.sum() >= 0.99 * expected.sum() > 0


def test_handles_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ] * 2
    valid_rows = [
        (20, [1.0, 2.0]),
        (20, [1.0, 2.0]),
        (21, [1e300, 2e300]),
        (22, [1.0, 2.0, 0.0]),
        (23, [-1.0, -2.0]),
    ]
    valid_rows += [(24, [3.0]), (25, [5.0]), (None, [1.0, 2.0])]
    expected = [
        (20, 1, 20, True),
        (21, 1, 20, False),
        (22, 0, 22, True),
        (23, 0, 23, True),
        (24, 1, 24, True),
    ]
    singletons = [(vec_id, 0, vec_id, True) for vec_id in range(len(invalid_vectors))]
    assert collect_embedding_groups(
        spark, [*enumerate(invalid_vectors), *valid_rows]
    ) == [*singletons, *expected, (25, 1, 24, False)]
    assert collect_embedding_groups(spark, []) == []
