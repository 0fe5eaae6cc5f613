"""An Aho-Corasick automaton over word IDs, stored in flat arrays (Aho and Corasick, 1975).

Matching words instead of characters needs only one state per pattern word, at 16 bytes per state.
"""

from dataclasses import dataclass

import numpy as np

# ID for words that occur in no pattern. Also used as a separator between texts.
UNKNOWN = -1

_ROOT = 0
_LANE_PATTERNS = 8


@dataclass(frozen=True)
class WordAutomaton:
    """A trie stored in level order, with failure links.

    `edges[k]` encodes the transition to state k + 1 as `parent * n_words + word`. `fallback` holds
    the failure links: the state of the longest proper suffix in the trie. `ending` holds the output
    links: the state of the longest pattern that ends at a state, or the root if there is none.
    `levels` holds the first state at each depth.
    """

    n_words: int
    edges: np.ndarray
    fallback: np.ndarray
    ending: np.ndarray
    levels: np.ndarray

    @classmethod
    def of(
        cls, word_ids: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple["WordAutomaton", np.ndarray]:
        """Build the automaton for the patterns `word_ids[start : start + length]`.

        Return the automaton and the terminal state of each pattern.
        """
        n_words = int(word_ids.max(initial=0)) + 1
        states = np.zeros(len(starts), np.int64)
        edges = []
        levels = [_ROOT, 1]
        for depth in range(lengths.max(initial=0)):
            active = np.flatnonzero(lengths > depth)
            keys = states[active] * n_words + word_ids[starts[active] + depth]
            keys, key_indices = np.unique(keys, return_inverse=True)
            states[active] = levels[-1] + key_indices
            edges.append(keys)
            levels.append(levels[-1] + len(keys))

        # Append a sentinel larger than any key so that binary search always returns a valid index.
        edges = np.concatenate([*edges, [np.iinfo(np.int64).max]])
        failure_links, output_links = np.zeros((2, levels[-1]), np.int32)
        output_links[states] = states
        automaton = cls(n_words, edges, failure_links, output_links, np.array(levels))
        for start, end in zip(levels[2:], levels[3:]):
            parents, last_words = np.divmod(edges[start - 1 : end - 1], n_words)
            failure_links[start:end] = automaton._step(
                failure_links[parents], last_words
            )
            outputs = output_links[start:end]
            output_links[start:end] = np.where(
                outputs == _ROOT, output_links[failure_links[start:end]], outputs
            )
        return automaton, states

    def matches(
        self, word_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start, end and terminal state of every match, sorted by end position."""
        states = self.ending[self._states(word_ids)]
        ends = np.arange(1, len(word_ids) + 1)
        hits = [np.zeros((2, 0), np.int64)]
        while (matched := states != _ROOT).any():
            ends, states = ends[matched], states[matched]
            hits.append(np.stack([ends, states]))
            states = self.ending[self.fallback[states]]
        hits = np.concatenate(hits, axis=1)
        ends, states = hits[:, np.argsort(hits[0], kind="stable")]
        return ends - (np.searchsorted(self.levels, states, "right") - 1), ends, states

    def _states(self, word_ids: np.ndarray) -> np.ndarray:
        """Return the automaton state after each word.

        A state depends on at most as many words as the longest pattern has. The input is therefore
        split into vectorized lanes, each overlapping the previous one enough to restore that context.
        """
        overlap = max(len(self.levels) - 3, 0)
        lane_length = _LANE_PATTERNS * (overlap + 1)
        padded = np.pad(
            word_ids, (overlap, -len(word_ids) % lane_length), constant_values=UNKNOWN
        )
        n_lanes = (len(padded) - overlap) // lane_length
        states = np.zeros((overlap + lane_length + 1, n_lanes), np.int32)
        for offset in range(overlap + lane_length):
            states[offset + 1] = self._step(
                states[offset], padded[offset::lane_length][:n_lanes]
            )
        return states[overlap + 1 :].T.ravel()[: len(word_ids)]

    def _step(self, states: np.ndarray, word_ids: np.ndarray) -> np.ndarray:
        """Advance each state by one word, following failure links until a transition matches."""
        next_states = np.zeros(len(states), np.int32)
        pending = np.flatnonzero((word_ids != UNKNOWN) & (word_ids < self.n_words))
        states = states[pending]
        while len(pending):
            keys = states.astype(np.int64) * self.n_words + word_ids[pending]
            edge_indices = np.searchsorted(self.edges, keys)
            has_edge = self.edges[edge_indices] == keys
            next_states[pending[has_edge]] = edge_indices[has_edge] + 1
            retry = ~has_edge & (states != _ROOT)
            pending = pending[retry]
            states = self.fallback[states[retry]]
        return next_states
