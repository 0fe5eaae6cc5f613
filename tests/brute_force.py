"""Brute-force reference implementations used to verify the library's results."""

import json
import math
import re
from collections.abc import Callable, Sequence

from pricecast.operators.messages import NUMERIC_FIELDS
from pricecast.schemas import WINDOW_SIZES


def mean(prices: Sequence[float | None]) -> float | None:
    """Return the mean of the non-null prices."""
    non_null = [price for price in prices if price is not None]
    return math.fsum(non_null) / len(non_null) if non_null else None


def trailing_means(
    prices: Sequence[float | None], window_sizes: Sequence[int] = WINDOW_SIZES
) -> list:
    """Return the trailing mean for each window size."""
    return [mean(prices[-size:]) for size in window_sizes]


def predict_from_nodes(nodes: Sequence[tuple], features: Sequence[float]) -> float:
    """Return the prediction of a tree ensemble whose nodes are tuples in NODE_COLUMNS order."""
    nodes_by_id = {node[:2]: node for node in nodes}
    total = 0.0
    for tree_no in {node[0] for node in nodes}:
        _, _, weight, feature, threshold, left, right, value = nodes_by_id[tree_no, 0]
        while feature >= 0:
            child = left if features[feature] <= threshold else right
            _, _, weight, feature, threshold, left, right, value = nodes_by_id[
                tree_no, child
            ]
        total += weight * value
    return total


def forecast_recursively(
    prices: Sequence, times: Sequence[int], predict: Callable
) -> list[tuple]:
    """Return (step, time, three trailing means, prediction) for each of the future `times`."""
    history, forecasts = list(prices), []
    for step, time in enumerate(times, start=1):
        means = trailing_means(history)
        history.append(predict([time, *means]))
        forecasts.append((step, time, *means, history[-1]))
    return forecasts


def fit_boosted_trees(
    features: list[list], labels: list[float], depth: int, trees: int
) -> list[float]:
    """Return the fitted values of least-squares boosting (learning rate 0.1, exhaustive split search)."""

    def squared_error(indices: list[int]) -> float:
        mean_residual = mean([residuals[i] for i in indices])
        return sum((residuals[i] - mean_residual) ** 2 for i in indices)

    def split_into_leaves(indices: list[int], remaining_depth: int) -> list[list[int]]:
        splits = [
            (
                [i for i in indices if features[i][f] <= threshold],
                [i for i in indices if features[i][f] > threshold],
            )
            for f in range(len(features[0]))
            for threshold in sorted({features[i][f] for i in indices})[:-1]
        ]
        if not remaining_depth or not splits:
            return [indices]
        left, right = min(
            splits, key=lambda split: squared_error(split[0]) + squared_error(split[1])
        )
        return split_into_leaves(left, remaining_depth - 1) + split_into_leaves(
            right, remaining_depth - 1
        )

    fitted = [mean(labels)] * len(labels)
    for _ in range(trees):
        residuals = [label - value for label, value in zip(labels, fitted)]
        for indices in split_into_leaves(list(range(len(labels))), depth):
            step = 0.1 * mean([residuals[i] for i in indices])
            for i in indices:
                fitted[i] += step
    return fitted


class _RawJsonNumber(str):
    """The unparsed source text of a JSON number."""


def parse_json_object(text: object) -> dict | None:
    """Parse a string as a strict JSON object, returning None for any other input."""

    def reject_constant(constant: str):
        raise ValueError(constant)

    if type(text) is not str:
        return None
    try:
        value = json.loads(
            text,
            parse_int=_RawJsonNumber,
            parse_float=_RawJsonNumber,
            parse_constant=reject_constant,
        )
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def decode(payload: bytes | None) -> tuple:
    """Decode a payload into its seven document fields, followed by the malformed and wrapped flags."""
    try:
        outer = parse_json_object(payload and payload.decode())
    except UnicodeDecodeError:
        outer = None
    inner = parse_json_object((outer or {}).get("message"))
    fields = {
        **(outer or {}),
        **{k: v for k, v in (inner or {}).items() if v is not None},
    }

    def match_field(name: str, pattern: str) -> str | None:
        value = fields.get(name)
        return (
            value if isinstance(value, str) and re.fullmatch(pattern, value) else None
        )

    def parse_number(name: str) -> float | None:
        text = match_field(
            name, r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"
        )
        return float(text) if text and math.isfinite(float(text)) else None

    time_digits = match_field("time", "[0-9]+")
    return (
        fields["symbol"] if type(fields.get("symbol")) is str else None,
        (
            int(time_digits)
            if time_digits and int(time_digits) <= 253_402_300_799
            else None
        ),
        *(parse_number(name) for name in NUMERIC_FIELDS),
        outer is None,
        inner is not None,
    )


def decode_utf8(data: bytes | None) -> str | None:
    """Decode bytes as UTF-8, replacing invalid sequences with U+FFFD."""
    return None if data is None else data.decode(errors="replace")
