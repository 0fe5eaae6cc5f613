"""An FM-index over word ids (Ferragina and Manzini, 2000), with vectorised batch search."""

import numpy as np

_NO_OWNER = np.iinfo(np.int32).max
_QUERY_BATCH_SIZE = 8192


class WaveletTree:
    """A symbol sequence stored as one packed bit vector per level, in the wavelet matrix layout."""

    def __init__(self, symbols: np.ndarray, alphabet_size: int):
        self._levels = []
        for bit in reversed(range((alphabet_size - 1).bit_length())):
            is_set = (symbols >> bit & 1).astype(bool)
            padded = np.concatenate([is_set, np.zeros(64 - len(is_set) % 64, bool)])
            blocks = np.packbits(padded, bitorder="little").view("<u8")
            popcounts = np.bitwise_count(blocks).astype(np.int32)
            block_ranks = np.cumsum(popcounts, dtype=np.int32) - popcounts
            self._levels.append(
                (bit, blocks, block_ranks, len(is_set) - int(popcounts.sum()))
            )
            symbols = np.concatenate([symbols[~is_set], symbols[is_set]])
        self._leaf_starts = self._descend(
            np.arange(alphabet_size), np.zeros(alphabet_size, np.int64)
        )

    def rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Count the occurrences of each symbol before its position. `positions` may have multiple rows."""
        return self._descend(symbols, positions) - self._leaf_starts[symbols]

    def _descend(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        for bit, blocks, block_ranks, n_zeros in self._levels:
            block_indices = positions >> 6
            lower_bits = blocks.take(block_indices) & ~(-1 << (positions & 63)).view(
                np.uint64
            )
            rank1 = block_ranks.take(block_indices) + np.bitwise_count(lower_bits)
            rank0 = positions - rank1
            positions = rank0 + (symbols >> bit & 1) * (rank1 + n_zeros - rank0)
        return positions


class FMIndex:
    """The Burrows-Wheeler transform of a set of passages, each tagged with an integer owner id.

    Neither the passages nor their suffix array are stored. Searches are limited to `depth` words,
    so suffixes are only sorted to that depth.
    """

    def __init__(
        self, codes: np.ndarray, lengths: np.ndarray, owners: np.ndarray, depth: int
    ):
        self._depth = depth
        text = np.insert(codes + 1, np.cumsum(lengths), 0).astype(np.int32)
        suffix_array = _build_suffix_array(text, depth)
        self._bucket_starts = np.concatenate([[0], np.cumsum(np.bincount(text))])
        self._transform = WaveletTree(
            text[suffix_array - 1], len(self._bucket_starts) - 1
        )
        self._least_owners = [
            np.repeat(owners.astype(np.int32), lengths + 1)[suffix_array]
        ]
        while len(level := self._least_owners[-1]) > 1:
            self._least_owners.append(np.minimum(level[:-1:2], level[1::2]))

    def matching_statistics(
        self, codes: np.ndarray, ends: np.ndarray, owner_limits: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the length and minimum owner id of the longest match ending at each of `ends` in `codes`.

        Only passages with an owner id below the query's entry in `owner_limits` are considered.
        Lengths are capped at the index depth, and at least that many codes must precede each end.
        Codes that are not in the index match nothing.
        """
        lengths = np.zeros(len(ends), np.int64)
        owners = np.full(len(ends), _NO_OWNER)
        for batch_start in range(0, len(ends), _QUERY_BATCH_SIZE):
            active = np.arange(
                batch_start, min(batch_start + _QUERY_BATCH_SIZE, len(ends))
            )
            intervals = np.tile([[0], [self._bucket_starts[-1]]], len(active))
            for length in range(1, self._depth + 1):
                symbols = codes[ends[active] - length] + 1
                in_alphabet = symbols < len(self._bucket_starts) - 1
                symbols = symbols * in_alphabet
                intervals = self._bucket_starts[symbols] + self._transform.rank(
                    symbols, intervals
                )
                min_owners = self._least_owner(*intervals)
                matched = in_alphabet & (min_owners < owner_limits[active])
                active = active[matched]
                intervals = intervals[:, matched]
                if not len(active):
                    break
                lengths[active], owners[active] = length, min_owners[matched]
        return lengths, owners

    def _least_owner(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        min_owners = np.full(len(low), _NO_OWNER)
        active = np.arange(len(low))
        for level in self._least_owners:
            non_empty = low < high
            active = active[non_empty]
            low = low[non_empty]
            high = high[non_empty]
            if not len(active):
                break
            min_owners[active] = np.minimum(
                min_owners[active], np.minimum(level[low], level[high - 1])
            )
            low, high = (low + 1) >> 1, high >> 1
        return min_owners


def _build_suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Return suffix offsets sorted by at least their first `depth` symbols, using prefix doubling."""
    ranks, width = text.astype(np.int64) + 1, 1
    while True:
        keys = ranks << 32
        keys[:-width] |= ranks[width:]
        order, width = np.argsort(keys), 2 * width
        if width >= depth:
            return order
        ranks[order] = np.cumsum(np.diff(keys[order], prepend=-1) != 0)
