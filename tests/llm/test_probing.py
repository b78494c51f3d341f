import numpy as np
import pytest

from closebook.llm.probing import TABLES, Probing, best_cells
from tests.llm.test_embedding_dedup import make_pairs_with_similarity


@pytest.mark.parametrize("count", [1, 5, 12, 200])
def test_best_cells_match_brute_force(count):
    rng = np.random.default_rng(0)
    a, b, c = (rng.normal(size=(50, size)) for size in (4, 8, 4))
    scores = (a[:, :, None, None] + b[:, None, :, None] + c[:, None, None, :]).reshape(
        50, -1
    )
    assert np.array_equal(best_cells([a, b, c], count), np.argsort(-scores)[:, :count])


@pytest.mark.parametrize(
    ("n_vectors", "most_keys"), [(0, 8), (50_000, 12), (10**6, 20), (10**9, 68)]
)
def test_pairs_at_threshold_collide_within_key_limit_in_any_dimension(
    n_vectors, most_keys
):
    probing = Probing.sized_for(n_vectors, 256, threshold=0.9, recall=0.995)
    assert (
        TABLES * probing.probes <= most_keys
        and n_vectors * probing.probes <= 256 * 2**probing.cell_bits
    )
    for dimension in (2, 64, 768):
        left_keys, right_keys = map(
            probing.keys, make_pairs_with_similarity(0.9, 2000, 1, dimension)
        )
        assert (np.diff(left_keys) > 0).all()
        assert (left_keys[:, :, None] == right_keys[:, None, :]).any(
            axis=(1, 2)
        ).mean() >= 0.99


def test_lower_threshold_requires_more_probes():
    probes = [
        Probing.sized_for(50_000, 256, threshold, 0.995).probes
        for threshold in (1, 0.9, 0.5)
    ]
    assert 1 == probes[0] < probes[1] < probes[2]
