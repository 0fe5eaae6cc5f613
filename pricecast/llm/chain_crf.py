"""A binary linear-chain conditional random field (CRF), trained from one label per chain.

The probability of a label sequence y is proportional to exp(sum of y[t] * emission[t] + coupling *
number of equal adjacent labels). With two labels, a forward or backward message is a single log-odds.
"""

from dataclasses import dataclass

import numpy as np

from pricecast.llm.words import expand_group_indices

_MAX_STEPS = 40
_MAX_HALVINGS = 12
_LEAST_GAIN = 1e-4
_EDGE = 1e-4


class ChainBatch:
    """A batch of non-empty chains, concatenated so that each recursion step is vectorised across them."""

    def __init__(self, lengths: np.ndarray):
        self.lengths = lengths
        self.starts = np.cumsum(lengths) - lengths
        self.chain, self.place = expand_group_indices(lengths)
        longest_first = np.argsort(-lengths, kind="stable")
        self._firsts = self.starts[longest_first]
        self._lasts = self._firsts + lengths[longest_first] - 1
        self._reaching = len(lengths) - np.cumsum(np.bincount(lengths))

    def steps(self, direction: int):
        """Yield the positions visited at each step of a forward (1) or backward (-1) pass."""
        origins = self._firsts if direction > 0 else self._lasts
        for step in range(1, len(self._reaching) - 1):
            yield origins[: self._reaching[step]] + direction * step

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Sum `values` within each chain."""
        return np.add.reduceat(values, self.starts)


@dataclass(frozen=True)
class ChainCrf:
    """CRF parameters: emission weights per feature, and the transition score for equal adjacent labels."""

    weights: np.ndarray
    coupling: float

    def marginals(self, features: np.ndarray, chains: ChainBatch) -> np.ndarray:
        """Compute each position's probability of label 1 with the forward-backward algorithm."""
        emission, forward, backward = self._messages(features, chains)
        return _sigmoid(emission + forward + backward)

    def scores_and_slopes(
        self, features: np.ndarray, chains: ChainBatch, position_weights: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each chain's weighted mean marginal and its gradient with respect to `weights` and `coupling`."""
        emission, forward, backward = self._messages(features, chains)
        marginals = _sigmoid(emission + forward + backward)
        local_grad = position_weights * marginals * (1 - marginals)
        emission_grad = -local_grad
        coupling_grad = np.zeros(len(local_grad))
        for direction, message in ((1, forward), (-1, backward)):
            log_odds = emission + message
            upper = _sigmoid(log_odds + self.coupling)
            lower = _sigmoid(log_odds - self.coupling)
            total_grad = local_grad.copy()
            for pos in chains.steps(-direction):
                next_grad = total_grad[pos + direction]
                total_grad[pos] += next_grad * (upper[pos] - lower[pos])
                coupling_grad[pos] += next_grad * (upper[pos] + lower[pos] - 1)
            emission_grad = emission_grad + total_grad
        gradients = chains.sums(emission_grad[:, None] * features), chains.sums(
            coupling_grad
        )
        return chains.sums(position_weights * marginals), np.column_stack(gradients)

    def _messages(self, features: np.ndarray, chains: ChainBatch) -> list[np.ndarray]:
        emission = features @ self.weights
        messages = [emission]
        for direction in (1, -1):
            message = np.zeros(len(emission))
            for pos in chains.steps(direction):
                log_odds = emission[pos - direction] + message[pos - direction]
                message[pos] = np.logaddexp(log_odds + self.coupling, 0) - np.logaddexp(
                    log_odds, self.coupling
                )
            messages.append(message)
        return messages


def fit_chain_crf(
    features: np.ndarray,
    chains: ChainBatch,
    position_weights: np.ndarray,
    labels: np.ndarray,
    l2_penalty: float,
) -> ChainCrf:
    """Fit a CRF by Fisher scoring, maximising the likelihood of the chain labels given their mean marginals.

    Per-position labels are latent. `l2_penalty` shrinks the emission weights towards 0 and the coupling towards 1.
    """
    prior = np.append(np.zeros(features.shape[1]), 1.0)

    def compute_loss_and_step(theta: np.ndarray) -> tuple[float, np.ndarray]:
        crf = ChainCrf(theta[:-1], theta[-1])
        scores, jacobian = crf.scores_and_slopes(features, chains, position_weights)
        scores = _EDGE + (1 - 2 * _EDGE) * scores
        loss = -np.log(np.where(labels, scores, 1 - scores)).sum()
        scaled_jacobian = jacobian / (scores * (1 - scores))[:, None]
        gradient = scaled_jacobian.T @ (scores - labels) + l2_penalty * (theta - prior)
        step = np.linalg.solve(
            scaled_jacobian.T @ jacobian + l2_penalty * np.eye(len(theta)), gradient
        )
        return loss + l2_penalty / 2 * np.square(theta - prior).sum(), step

    theta = prior
    loss, step = compute_loss_and_step(theta)
    for _ in range(_MAX_STEPS):
        for _ in range(_MAX_HALVINGS):
            new_loss, next_step = compute_loss_and_step(theta - step)
            if new_loss < loss:
                break
            step = step / 2
        else:
            break
        theta, step, improvement, loss = (
            theta - step,
            next_step,
            1 - new_loss / loss,
            new_loss,
        )
        if improvement < _LEAST_GAIN:
            break
    return ChainCrf(theta[:-1], float(theta[-1]))


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)
