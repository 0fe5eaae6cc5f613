"""Array-based tree ensembles for vectorized inference on executors."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from pricecast.schemas import FEATURES, NODE_COLUMNS

# Rows per tree traversal batch, small enough for the working arrays to stay in the CPU cache.
_CHUNK_ROWS = 512


class InvalidModelError(ValueError):
    """Raised when a node table has malformed trees or non-finite values."""


@dataclass(frozen=True, eq=False)
class Ensemble:
    """Flat node arrays for all trees. Leaves point to themselves to allow lockstep traversal."""

    tree_nos: np.ndarray
    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    children: np.ndarray
    value: np.ndarray
    depth: int

    @classmethod
    def from_nodes(cls, nodes: pa.Table) -> "Ensemble":
        """Validate one model's nodes and build an ensemble from them."""
        nodes = nodes.sort_by([("tree_no", "ascending"), ("node_no", "ascending")])
        columns = [nodes[name].to_numpy() for name in NODE_COLUMNS]
        _require(
            all(np.isfinite(column).all() for column in columns),
            "a value is not finite",
        )
        tree_nos, node_nos, weight, feature, threshold, left, right, leaf_value = (
            columns
        )

        def to_node_key(node_no: np.ndarray) -> np.ndarray:
            return (tree_nos.astype(np.int64) << 32) + node_no

        node_keys = to_node_key(node_nos)
        is_leaf = (left == -1) & (right == -1)
        child_keys = np.column_stack(
            [to_node_key(np.where(is_leaf, node_nos, child)) for child in (left, right)]
        )
        children = np.searchsorted(node_keys, child_keys).clip(max=len(node_keys) - 1)
        roots = np.flatnonzero(node_nos == 0)
        feature = np.where(is_leaf, 0, feature)
        _require((np.diff(node_keys) > 0).all(), "a node is listed twice")
        _require(len(roots) == len(np.unique(tree_nos)), "a tree has no root")
        _require((node_keys[children] == child_keys).all(), "a child is missing")
        _require(
            ((feature >= 0) & (feature < len(FEATURES))).all(), "a feature is unknown"
        )

        depth, frontier = 0, roots[~is_leaf[roots]]
        while len(frontier):
            depth += 1
            _require(depth <= len(node_keys), "a tree has a cycle")
            frontier = np.unique(children[frontier])
            frontier = frontier[~is_leaf[frontier]]

        return cls(
            tree_nos[roots],
            roots,
            feature,
            threshold,
            children,
            weight * leaf_value,
            depth,
        )

    def predict(self, features: np.ndarray) -> np.ndarray:
        """Return the prediction for each row of `features`."""
        run_starts, run_ids = self._runs(features)
        return self._tree_values(features[run_starts]).sum(axis=1)[run_ids]

    def squared_errors(self, features: np.ndarray, labels: np.ndarray) -> np.ndarray:
        """Return the sum of squared errors after each boosting stage."""
        run_starts, run_ids = self._runs(features)
        staged_predictions = self._tree_values(features[run_starts]).cumsum(axis=1)
        run_lengths = np.bincount(run_ids)
        run_means = np.bincount(run_ids, labels) / run_lengths
        within_run_sse = np.square(labels - run_means[run_ids]).sum()
        return (
            np.square(staged_predictions - run_means[:, None]) * run_lengths[:, None]
        ).sum(axis=0) + within_run_sse

    def _runs(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Group consecutive rows that fall on the same side of every threshold into runs.

        Returns the start index of each run and the run id of each row. Trailing means change
        slowly, so in time order most rows reach the same leaves as the previous row.
        """
        is_start = np.ones(len(features), dtype=bool)
        if len(features) > _CHUNK_ROWS:
            is_start[1:] = False
            for index, values in enumerate(features.T):
                bins = np.searchsorted(
                    np.sort(self.threshold[self.feature == index]), values
                )
                is_start[1:] |= bins[1:] != bins[:-1]
        return np.flatnonzero(is_start), np.cumsum(is_start) - 1

    def _tree_values(self, features: np.ndarray) -> np.ndarray:
        """Return the weighted leaf value for each row and tree, with shape (rows, trees)."""
        values = np.empty((len(features), len(self.roots)))
        for start in range(0, len(features), _CHUNK_ROWS):
            chunk = features[start : start + _CHUNK_ROWS]
            offsets = np.arange(len(chunk))[:, None] * chunk.shape[1]
            node = self.roots
            for _ in range(self.depth):
                goes_left = (
                    chunk.take(offsets + self.feature[node]) <= self.threshold[node]
                )
                node = self.children.take(2 * node + 1 - goes_left)
            values[start : start + _CHUNK_ROWS] = self.value[node]
        return values


def build_ensembles(nodes: pa.Table) -> dict[str, Ensemble]:
    """Build an Ensemble for each model in a node table, keyed by `model_name`."""
    models = {}
    for name in sorted(pc.unique(nodes["model_name"]).to_pylist()):
        try:
            models[name] = Ensemble.from_nodes(
                nodes.filter(pc.equal(nodes["model_name"], name))
            )
        except InvalidModelError as error:
            raise InvalidModelError(
                f"Model {name!r} cannot be used: {error}."
            ) from None
    return models


def _require(condition: bool, message: str) -> None:
    if not condition:
        raise InvalidModelError(message)
