"""Random projection LSH for cosine similarity search, calibrated to a target recall.

Two vectors collide on a projection if one falls within a window centred on the other. Similar vectors collide on most
projections and others on few, so the collision count selects candidate pairs for exact verification (Huang et al.,
"Query-aware locality-sensitive hashing for approximate nearest neighbor search", 2015).

A window contains a fixed fraction of all vectors, so counting over a full table would be quadratic. Vectors are
therefore first bucketed into cells by several hash tables (``cuts``), and collisions are counted within each cell.
Each digit of a cell id is a cross-polytope hash: the index and sign of the largest-magnitude projection in a set. This
separates similar vectors far less often than sign hashing, so fewer tables are needed (Andoni et al., "Practical and
optimal LSH for angular distance", 2015). Each table costs a shuffle, but only of sketches (one byte per projection).
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa

PROJECTIONS = 32

# Window half-width, in standard deviations of the projected distance between two vectors at the threshold.
_WINDOW_SPREAD = 1.5
# Quantization step. A unit vector's projection is standard normal, so one byte covers +/- 4 standard deviations.
_STEP = 1 / 32
_MAX_CHOICES = 128
_TRIAL_PAIRS = 20_000


@dataclass(frozen=True)
class CosineSearch:
    """LSH parameters and operations for finding pairs with a cosine similarity of at least ``threshold``."""

    threshold: float
    digits: int
    choices: int
    cuts: int
    half_window: int
    min_collisions: int
    seed: int

    @classmethod
    def calibrated(
        cls,
        count: int,
        threshold: float,
        recall: float,
        rows_per_cell: int,
        seed: int = 0,
    ) -> CosineSearch:
        """Choose parameters that find a pair at the threshold with probability ``recall`` (higher for closer pairs).

        The allowed false negative rate is split evenly between cell bucketing and collision counting.
        """
        if not (0 < threshold < 1 and 0 < recall < 1):
            raise ValueError("The threshold and the recall must lie between 0 and 1.")
        miss_rate = (1 - recall) / 2
        digits, choices, table_count = 0, 1, 1
        if count > rows_per_cell:
            digits = math.ceil(math.log(count / rows_per_cell, 2 * _MAX_CHOICES))
            choices = math.ceil((count / rows_per_cell) ** (1 / digits) / 2)
            table_count = math.ceil(
                math.log(miss_rate)
                / math.log1p(
                    -(_estimate_collision_probability(threshold, choices) ** digits)
                )
            )

        collision_prob = math.erf(_WINDOW_SPREAD / math.sqrt(2))
        binomial_pmf = [
            math.comb(PROJECTIONS, n)
            * collision_prob**n
            * (1 - collision_prob) ** (PROJECTIONS - n)
            for n in range(PROJECTIONS)
        ]
        min_collisions = int(np.searchsorted(np.cumsum(binomial_pmf), miss_rate))
        # Round up so that quantization preserves every collision of the exact projections.
        half_window = math.ceil(_WINDOW_SPREAD * math.sqrt(2 - 2 * threshold) / _STEP)
        return cls(
            threshold, digits, choices, table_count, half_window, min_collisions, seed
        )

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's cell id in each hash table."""
        cells = np.zeros((len(vectors), self.cuts), np.int64)
        for table, digit in product(range(self.cuts), range(self.digits)):
            directions = self._directions(
                vectors.shape[1], self.choices, 0, table, digit
            )
            cells[:, table] = cells[:, table] * 2 * self.choices + _cross_polytope_hash(
                vectors @ directions
            )
        return cells

    def sketches(self, vectors: np.ndarray) -> np.ndarray:
        """Project each normalized vector and quantize the result to int8, clipping out-of-range values."""
        projected = unit(vectors) @ self._directions(vectors.shape[1], PROJECTIONS, 1)
        return np.floor(projected / _STEP).clip(-128, 127).astype(np.int8)

    def collisions(self, queries: np.ndarray, targets: np.ndarray) -> np.ndarray:
        """For each (query, target) sketch pair, count the projections where the target is in the query's window."""
        rank_dtype = np.min_scalar_type(len(targets))
        counts = np.zeros((len(queries), len(targets)), np.uint8)
        for centre, value in zip(queries.T.astype(np.int16), targets.T):
            order = np.argsort(value, kind="stable")
            low, high = np.searchsorted(
                value[order], [centre - self.half_window, centre + self.half_window + 1]
            )
            # Unsigned subtraction wraps around for ranks below the window, so one comparison checks both bounds.
            window_offsets = (
                np.argsort(order).astype(rank_dtype) - low.astype(rank_dtype)[:, None]
            )
            counts += window_offsets < (high - low).astype(rank_dtype)[:, None]
        return counts

    def candidates(
        self, queries: np.ndarray, targets: np.ndarray | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return indices of sketch pairs reaching ``min_collisions``. Self-joins ``queries`` if ``targets`` is None."""
        if targets is None:
            return np.nonzero(
                np.triu(self.collisions(queries, queries) >= self.min_collisions, 1)
            )
        return np.nonzero(self.collisions(queries, targets) >= self.min_collisions)

    def verify(
        self, vectors: np.ndarray, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the index pairs whose exact cosine similarity meets the threshold."""
        (rows, row), (columns, column) = (
            np.unique(indices, return_inverse=True) for indices in (left, right)
        )
        return (
            pairwise_cosine_similarity(vectors[rows], vectors[columns])[row, column]
            >= self.threshold
        )

    def _directions(self, dim: int, count: int, *seed_parts: int) -> np.ndarray:
        return np.random.default_rng([self.seed, *seed_parts]).standard_normal(
            (dim, count)
        )


def _cross_polytope_hash(projected: np.ndarray) -> np.ndarray:
    """Encode the column index and sign of each row's largest-magnitude value as a single integer."""
    column = np.abs(projected).argmax(axis=1)
    return 2 * column + (projected[np.arange(len(column)), column] > 0)


def _estimate_collision_probability(cosine: float, choices: int) -> float:
    """Return a Monte Carlo estimate of the cross-polytope collision rate at this cosine, minus three standard errors.

    In any dimension, the projections are normally distributed with the cosine as correlation, so no data is needed.
    """
    first, noise = np.random.default_rng(0).standard_normal(
        (2, _TRIAL_PAIRS, choices), np.float32
    )
    second = cosine * first + math.sqrt(1 - cosine**2) * noise
    collision_rate = np.count_nonzero(
        _cross_polytope_hash(first) == _cross_polytope_hash(second)
    ) / (_TRIAL_PAIRS + 1)
    return collision_rate - 3 * math.sqrt(
        collision_rate * (1 - collision_rate) / _TRIAL_PAIRS
    )


def as_matrix(vectors: pa.ListArray) -> np.ndarray:
    """Stack equal-length vectors as float64, scaled by powers of two to avoid overflow or underflow when squared."""
    matrix = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def unit(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize the vectors."""
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def pairwise_cosine_similarity(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the cosine similarity matrix between the rows of ``left`` and ``right``."""
    return (
        left
        @ right.T
        / np.outer(np.linalg.norm(left, axis=1), np.linalg.norm(right, axis=1))
    )
