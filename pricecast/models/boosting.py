"""Core boosting algorithm, shared by local and distributed training.

Implements least-squares gradient boosting (Friedman, "Stochastic Gradient Boosting", 2002) with
histogram-based split finding. Rows whose features fall into the same bins form a cell and always
get the same prediction, so trees need only each cell's row count and price sum, not the raw rows.
"""

import math
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

MAX_BINS = 256

# Weight of quantile binning, with the remainder going to equal-width binning. The blend gives
# good resolution in both dense regions and sparse tails.
RANK_SHARE = 0.75

# Bin edges are computed from this many distinct rows with the lowest hashes, then applied to all.
EDGE_ROWS = 65_536

# For row subsampling, each row is randomly assigned to one of this many buckets within its cell,
# and each tree samples buckets. This preserves the sampling rate and still allows pre-aggregation.
LOTS = 5

NODE_FIELDS = "tree_no node_no weight feature_no threshold left_no right_no leaf_value gain".split()

# Relative tolerances: smaller differences are floating-point error and must not decide a split.
_NOISE = 1e-12
_TIE = 1e-9

_MIXER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class BoostSettings:
    """Boosting hyperparameters. Rows and features are resampled for each tree."""

    max_depth: int
    trees: int = 100
    learning_rate: float = 0.1
    row_share: float = 1.0
    feature_share: float = 1.0
    seed: int = 0

    def __post_init__(self):
        rates = (self.learning_rate, self.row_share, self.feature_share)
        if (
            self.max_depth < 0
            or self.trees < 1
            or not all(0 < rate <= 1 for rate in rates)
        ):
            raise ValueError(f"Cannot train with {self}.")

    @property
    def lots(self) -> int:
        """Number of sampling buckets per cell."""
        return LOTS if self.row_share < 1 else 1

    def features_per_tree(self, n_features: int) -> int:
        """Return the number of features sampled for each tree."""
        return max(int(n_features * self.feature_share), 1)


SHALLOW = BoostSettings(max_depth=2)
DEEP = BoostSettings(max_depth=6, row_share=0.8, feature_share=0.8)


class TrainingRows(NamedTuple):
    """Training data. `draws` holds the row hashes, which make sampling deterministic."""

    features: np.ndarray
    labels: np.ndarray
    draws: np.ndarray


class TrainingStats(NamedTuple):
    """Statistics needed before training: mean label, maximum absolute label and bin edges."""

    start: float
    largest: float
    edges: np.ndarray


class Cells(NamedTuple):
    """Aggregated rows: for each key, the row count and the sum of labels minus the mean label.

    A key encodes the bin indices as base-MAX_BINS digits, followed by the sampling bucket as a
    base-LOTS digit.
    """

    keys: np.ndarray
    counts: np.ndarray
    excess: np.ndarray


def compute_bin_edges(features: np.ndarray, row_hashes: np.ndarray) -> np.ndarray:
    """Return MAX_BINS ascending upper edges per feature. The last and any unused are infinite."""
    sample_indices = np.unique(row_hashes, return_index=True)[1][:EDGE_ROWS]
    edges = np.full((features.shape[1], MAX_BINS), np.inf)
    for feature_edges, thresholds in zip(
        edges, map(_candidate_thresholds, features[sample_indices].T)
    ):
        feature_edges[: len(thresholds)] = thresholds
    return edges


def best_splits(histogram: np.ndarray) -> tuple[np.ndarray, ...]:
    """Find the best split for each leaf.

    Return the histogram column, split bin and gain, followed by the row count and residual sum of
    the left child and of the whole leaf.
    """
    cumulative = histogram.cumsum(axis=3)
    left_count, left_sum = cumulative
    total_count = left_count[:, :1, -1:]
    scaled_diff = left_sum * total_count - left_count * left_sum[:, :, -1:]
    scores = (
        scaled_diff
        * scaled_diff
        / np.maximum(left_count * (total_count - left_count), 1)
    )
    scores = scores.reshape(len(total_count), -1)
    max_score = scores.max(axis=1)
    # Break near-ties by taking the first split, so the result does not depend on summation order.
    best_index = (scores >= max_score[:, None] * (1 - _TIE)).argmax(axis=1)
    column, split_bin = np.divmod(best_index, histogram.shape[3])
    split_stats = (
        cumulative[:, np.arange(len(total_count)), column, bin_no]
        for bin_no in (split_bin, -1)
    )
    return (
        column,
        split_bin,
        max_score / np.maximum(total_count.ravel(), 1),
        *split_stats,
    )


class Booster:
    """Grows a model level by level, tracking residuals and leaf assignments for a subset of cells.

    Histograms are additive over any partitioning of the cells. Boosters that each hold one
    partition therefore grow identical trees when given the `best_splits` of the summed histograms.

    The base prediction is included in the first tree. `gain` is a split's squared error reduction.
    """

    def __init__(self, cells: Cells, stats: TrainingStats, settings: BoostSettings):
        self.settings = settings
        self._start = stats.start
        self._edges = stats.edges
        self._noise = np.square(_NOISE * stats.largest)
        self._width = np.isfinite(stats.edges).sum(axis=1).max() + 1
        codes, cell_indices = np.unique(cells.keys // LOTS, return_inverse=True)
        self._bins = np.array(
            np.unravel_index(codes, [MAX_BINS] * len(self._edges)), np.uint8
        )
        self._hashes = _hash_codes(codes)
        self._fitted = np.zeros(len(codes))
        self._cell_of = cell_indices.astype(np.int32)
        self._lots = (cells.keys % LOTS).astype(np.uint8)
        self._counts = cells.counts
        self._excess = cells.excess
        self._random = np.random.default_rng(settings.seed)
        self._trees: list[np.ndarray] = []
        self._begin_tree()

    @property
    def is_done(self) -> bool:
        """Whether all trees have been built."""
        return len(self._trees) == self.settings.trees

    def histogram(self) -> np.ndarray:
        """Return the current tree's row counts and residual sums by leaf, sampled feature and bin."""
        shape = (len(self._leaf_nos), self._width)
        leaf_offsets = self._leaf_of * self._width
        histogram = np.empty((2, shape[0], len(self._usable), self._width))
        for column, feature in enumerate(self._usable):
            flat_indices = leaf_offsets + self._bins[feature]
            for totals, values in zip(histogram, (self._weights, self._residuals)):
                totals[:, column] = np.bincount(
                    flat_indices, values, math.prod(shape)
                ).reshape(shape)
        return histogram

    def grow(self, splits: tuple[np.ndarray, ...]) -> None:
        """Add one tree level, given the `best_splits` of the histogram over all the model's cells."""
        column, split_bin, gain, left_totals, totals = splits
        is_split = (gain > self._noise * np.maximum(totals[0], 1)) & (
            self.settings.max_depth > 0
        )
        if is_split.any():
            leaves = np.arange(len(column))
            feature = self._usable[column]
            left_index = leaves + is_split.cumsum() - is_split
            left_nos = 2 * (len(leaves) - 1 + is_split.cumsum()) - 1
            fields = (
                self._leaf_nos,
                feature,
                self._edges[feature, split_bin],
                left_nos,
                gain,
            )
            for node_no, *condition, left_no, split_gain in zip(
                *(v[is_split].tolist() for v in fields)
            ):
                self._add_node(node_no, *condition, left_no, left_no + 1, 0, split_gain)
            self._descend(feature, np.where(is_split, split_bin, MAX_BINS), left_index)
            self._leaf_nos = np.where(is_split, left_nos, self._leaf_nos).repeat(
                1 + is_split
            )
            self._leaf_nos[left_index[is_split] + 1] += 1
            totals = totals.repeat(1 + is_split, axis=1)
            totals[:, left_index[is_split]] = left_totals[:, is_split]
            totals[:, left_index[is_split] + 1] -= left_totals[:, is_split]
        if not is_split.any() or self._depth == self.settings.max_depth:
            self._end_tree(totals[1] / np.maximum(totals[0], 1))

    def nodes(self) -> dict[str, np.ndarray]:
        """Return the columns of the node table."""
        return dict(zip(NODE_FIELDS, np.concatenate(self._trees).T))

    def _begin_tree(self) -> None:
        n_sampled = self.settings.features_per_tree(len(self._edges))
        self._usable = np.sort(self._random.permutation(len(self._edges))[:n_sampled])
        # Systematic sampling: a cell's buckets are evenly spaced on a 32-bit hash ring, and each
        # tree selects a random range of that ring.
        offsets = self._hashes * (
            self._random.integers(2**32, dtype=np.uint32) | np.uint32(1)
        )
        positions = offsets[self._cell_of] + self._lots.astype(np.uint32) * np.uint32(
            2**32 // LOTS
        )
        is_sampled = positions < self.settings.row_share * 2**32
        self._weights = np.bincount(self._cell_of, is_sampled * self._counts)
        targets = np.bincount(self._cell_of, is_sampled * self._excess)
        self._residuals = targets - self._weights * self._fitted
        self._leaf_of, self._leaf_nos = np.zeros(len(offsets), np.int32), np.zeros(
            1, np.intp
        )
        self._depth, self._nodes = 0, []

    def _descend(
        self, feature: np.ndarray, split_bin: np.ndarray, left_index: np.ndarray
    ) -> None:
        leaf = self._leaf_of.astype(np.intp)
        cell_bins = self._bins.take((feature * len(leaf))[leaf] + np.arange(len(leaf)))
        self._leaf_of = left_index.astype(np.int32)[leaf] + (
            cell_bins > split_bin.astype(np.int16)[leaf]
        )
        self._depth += 1

    def _end_tree(self, mean_residuals: np.ndarray) -> None:
        updates = self.settings.learning_rate * mean_residuals
        leaf_values = mean_residuals if self._trees else self._start + updates
        for node_no, value in zip(self._leaf_nos.tolist(), leaf_values.tolist()):
            self._add_node(node_no, -1, 0, -1, -1, value, 0)
        self._trees.append(np.array(self._nodes, np.float64))
        self._fitted += updates[self._leaf_of]
        self._begin_tree()

    def _add_node(self, node_no: int, *fields: float) -> None:
        weight = self.settings.learning_rate if self._trees else 1.0
        self._nodes.append((len(self._trees), node_no, weight, *fields))


def fit_cells(
    cells: Cells, stats: TrainingStats, settings: BoostSettings
) -> dict[str, np.ndarray]:
    """Fit a model on its full set of cells and return the columns of the node table."""
    booster = Booster(cells, stats, settings)
    while not booster.is_done:
        booster.grow(best_splits(booster.histogram()))
    return booster.nodes()


def fit_trees(rows: TrainingRows, settings: BoostSettings) -> dict[str, np.ndarray]:
    """Bin and aggregate a series that fits in memory, then train on it with `fit_cells`."""
    edges = compute_bin_edges(rows.features, rows.draws)
    stats = TrainingStats(rows.labels.mean(), np.abs(rows.labels).max(), edges)
    bins = [
        np.searchsorted(feature_edges, values)
        for feature_edges, values in zip(edges, rows.features.T)
    ]
    codes = np.ravel_multi_index(bins, [MAX_BINS] * len(edges))
    keys, cell_indices = np.unique(
        codes * LOTS + rows.draws % settings.lots, return_inverse=True
    )
    cells = Cells(
        keys,
        np.bincount(cell_indices),
        np.bincount(cell_indices, rows.labels - stats.start),
    )
    return fit_cells(cells, stats, settings)


def _candidate_thresholds(values: np.ndarray) -> np.ndarray:
    """Return at most MAX_BINS - 1 split thresholds, each the midpoint of two adjacent values."""
    distinct, counts = np.unique(values, return_counts=True)
    lower, upper = distinct[:-1], distinct[1:]
    is_boundary = upper - lower > _NOISE * np.abs(upper)
    if len(distinct) > MAX_BINS:
        rank = (counts.cumsum() - counts) / counts.sum()
        normalized = (distinct - distinct[0]) / (distinct[-1] - distinct[0])
        bin_no = np.floor(
            MAX_BINS * (RANK_SHARE * rank + (1 - RANK_SHARE) * normalized)
        )
        is_boundary &= np.diff(bin_no.clip(max=MAX_BINS - 1)) > 0
    return ((lower + upper) / 2)[is_boundary]


def _hash_codes(codes: np.ndarray) -> np.ndarray:
    mixed = (codes.astype(np.uint64) + np.uint64(1)) * _MIXER
    mixed = (mixed ^ mixed >> np.uint64(32)) * _MIXER
    return (mixed >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
