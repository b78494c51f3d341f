"""Multi-probe locality-sensitive hashing (LSH): assign each vector to its top-scoring cells in a few hash tables.

A cell combines one random direction from each of several small sets, and a vector's score is the sum of its projections
onto them (based on the product filters of Becker, Ducas, Gama and Laarhoven, SODA 2016). Similar vectors with different
top cells usually share a lower-ranked one, so a larger collection needs more probes rather than more tables.
"""

from dataclasses import dataclass
from functools import lru_cache
from math import ceil, log2, sqrt

import numpy as np

TABLES = 4
_MIN_CELL_BITS, _MAX_SET_BITS = 4, 9
_TRIALS, _ROWS_PER_STEP = 4096, 1024


@dataclass(frozen=True)
class Probing:
    """LSH parameters: each table has `2 ** cell_bits` cells, and a vector is assigned to its top `probes` in each."""

    cell_bits: int
    probes: int

    @classmethod
    def sized_for(
        cls, n_vectors: int, cell_rows: float, threshold: float, recall: float
    ) -> "Probing":
        """Choose parameters that reach `recall` for pairs at `threshold`, averaging at most `cell_rows` per cell."""
        probes = 1
        while True:
            probing = cls(
                max(_MIN_CELL_BITS, ceil(log2(max(n_vectors, 1) * probes / cell_rows))),
                probes,
            )
            if probing._chance_to_miss(threshold) ** TABLES <= 1 - recall:
                return probing
            probes += 1 + probes // 16

    def keys(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return each unit vector's distinct cell keys across all tables, in ascending order."""
        tables = _random_directions(unit_vectors.shape[1], self._set_sizes())
        key_batches = []
        for start in range(0, len(unit_vectors), _ROWS_PER_STEP):
            batch = unit_vectors[start : start + _ROWS_PER_STEP].astype(np.float32)
            cells = (
                best_cells([batch @ directions for directions in sets], self.probes)
                for sets in tables
            )
            key_batches.append(
                np.hstack(
                    [cell_ids * TABLES + table for table, cell_ids in enumerate(cells)]
                )
            )
        return np.sort(np.vstack(key_batches), axis=1)

    def _set_sizes(self) -> tuple[int, ...]:
        n_sets = ceil(self.cell_bits / _MAX_SET_BITS)
        return tuple(1 << (self.cell_bits + index) // n_sets for index in range(n_sets))

    def _chance_to_miss(self, cosine: float) -> float:
        """Estimate by simulation the probability that a pair with this cosine similarity shares no cell in one table.

        In any dimension, the pair's projections onto a Gaussian direction are normal with correlation `cosine`.
        """
        rng = np.random.default_rng(0)
        samples = [
            rng.standard_normal((2, _TRIALS, size), np.float32)
            for size in self._set_sizes()
        ]
        left_cells = best_cells([base for base, _ in samples], self.probes)
        right_cells = best_cells(
            [cosine * base + sqrt(1 - cosine**2) * noise for base, noise in samples],
            self.probes,
        )
        return np.diff(np.sort(np.hstack([left_cells, right_cells]))).all(axis=1).mean()


def best_cells(projections: list[np.ndarray], k: int) -> np.ndarray:
    """Return each row's top `k` combinations of one column per matrix, ranked by sum, as mixed-radix numbers."""
    n_rows = len(projections[0])
    cells = np.zeros((n_rows, 1), np.int64)
    scores = np.zeros((n_rows, 1), np.float32)
    for values in projections:
        columns = np.argsort(-values)[:, :k]
        # Prune candidates: the i-th best partial cell with the j-th best column is dominated by i * j - 1 others.
        cell_ranks, col_ranks = np.nonzero(
            np.outer(np.arange(cells.shape[1]) + 1, np.arange(columns.shape[1]) + 1)
            <= k
        )
        candidate_scores = (
            scores[:, cell_ranks] + np.take_along_axis(values, columns, 1)[:, col_ranks]
        )
        top_indices = np.argsort(-candidate_scores)[:, :k]
        cells = np.take_along_axis(
            cells[:, cell_ranks] * values.shape[1] + columns[:, col_ranks],
            top_indices,
            1,
        )
        scores = np.take_along_axis(candidate_scores, top_indices, 1)
    return cells


@lru_cache(maxsize=4)
def _random_directions(
    dimension: int, set_sizes: tuple[int, ...]
) -> list[list[np.ndarray]]:
    rng = np.random.default_rng([dimension, TABLES])
    return [
        [rng.standard_normal((dimension, size), np.float32) for size in set_sizes]
        for _ in range(TABLES)
    ]
