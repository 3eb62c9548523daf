"""PPJoin+ filters (Xiao, Wang, Lin and Yu, 2008), applied to one tile of a few hundred sets."""

from fractions import Fraction

import numpy as np

from tillhouse.llm.batches import counts_to_offsets, concat_ranges, slices

_SUFFIX_PARTS = 4
_MAX_CELLS_PER_BATCH = 2**20


class Tile:
    """A group of token sets for an in-memory similarity join.

    Set i has ``sizes[i]`` tokens, of which ``tokens`` stores the last ``counts[i]`` in ascending
    order. The omitted tokens sort first and do not occur in any other set.
    """

    def __init__(self, tokens: np.ndarray, counts: np.ndarray, sizes: np.ndarray):
        vocabulary, self._ranks = np.unique(tokens, return_inverse=True)
        self._width = len(vocabulary)
        self._sizes = sizes
        self._ends = counts_to_offsets(counts)[1:]
        self._owners = np.repeat(np.arange(len(sizes)), counts)
        self._keys = self._owners * self._width + self._ranks

    def similar_pairs(
        self, threshold: Fraction, split: int = 0
    ) -> tuple[np.ndarray, ...]:
        """Return ``(x, y, overlap)`` for the pairs x < y that meet the Jaccard threshold.

        If ``split`` is nonzero, only pairs with ``x < split <= y`` are returned.
        """
        numerator, denominator = threshold.as_integer_ratio()
        x, y, x_pos = self._prefix_candidates(threshold, split)
        x_size, y_size = self._sizes[x], self._sizes[y]
        min_overlap = -(-numerator * (x_size + y_size) // (numerator + denominator))
        y_pos = self._place_in(y, x_pos)

        length_mask = denominator * np.minimum(
            x_size, y_size
        ) >= numerator * np.maximum(x_size, y_size)
        position_mask = (
            np.minimum(self._ends[x] - x_pos, self._ends[y] - y_pos) >= min_overlap
        )
        indices = np.flatnonzero(length_mask & position_mask)
        indices = indices[
            self._suffix_bound(x[indices], y[indices], x_pos[indices])
            >= min_overlap[indices]
        ]

        overlap = self._overlap(x[indices], y[indices])
        is_similar = overlap >= min_overlap[indices]
        return x[indices[is_similar]], y[indices[is_similar]], overlap[is_similar]

    def _prefix_candidates(
        self, threshold: Fraction, split: int
    ) -> tuple[np.ndarray, ...]:
        """Return distinct pairs that share a prefix token, with the first match's position in x."""
        set_ids = self._owners
        ranks = self._ranks
        n_sets = len(self._sizes)
        n_remaining = self._ends[set_ids] - np.arange(len(set_ids))
        in_prefix = (
            n_remaining * threshold.denominator
            >= self._sizes[set_ids] * threshold.numerator
        )
        probes = np.flatnonzero(in_prefix & (set_ids < (split or n_sets)))
        index = np.flatnonzero(in_prefix & (set_ids >= split))
        index = index[np.argsort(ranks[index])]
        match_starts = np.searchsorted(ranks[index], ranks[probes])
        match_counts = (
            np.searchsorted(ranks[index], ranks[probes], "right") - match_starts
        )

        first_match = np.full(n_sets * n_sets, len(set_ids))
        for batch in slices(match_counts, _MAX_CELLS_PER_BATCH):
            x_pos = np.repeat(probes[batch], match_counts[batch])
            y = set_ids[index[concat_ranges(match_starts[batch], match_counts[batch])]]
            np.minimum.at(first_match, set_ids[x_pos] * n_sets + y, x_pos)
        first_match = first_match.reshape(n_sets, n_sets)
        x, y = np.nonzero(np.triu(first_match < len(set_ids), 1))
        return x, y, first_match[x, y]

    def _place_in(self, set_ids: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return the index or insertion point in each given set of the token at ``positions``."""
        return np.searchsorted(
            self._keys, set_ids * self._width + self._ranks[positions]
        )

    def _suffix_bound(
        self, x: np.ndarray, y: np.ndarray, x_pos: np.ndarray
    ) -> np.ndarray:
        """Return an upper bound on the overlap of each pair's suffixes.

        Both suffixes are split at the same pivot tokens, and the overlap of two corresponding
        segments is at most the length of the shorter one.
        """
        steps = np.arange(_SUFFIX_PARTS)[:, None]
        x_pivots = x_pos + (self._ends[x] - x_pos) * steps // _SUFFIX_PARTS
        x_lengths = np.diff(x_pivots, axis=0, append=self._ends[x][None])
        y_lengths = np.diff(
            self._place_in(y, x_pivots), axis=0, append=self._ends[y][None]
        )
        return np.minimum(x_lengths, y_lengths).sum(axis=0)

    def _overlap(self, x: np.ndarray, y: np.ndarray) -> np.ndarray:
        """Compute exact intersection sizes using one token bitmap per set."""
        n_cells = self._width // 64 + 1
        bitmaps = np.zeros(len(self._sizes) * n_cells, np.uint64)
        bit_masks = np.uint64(1) << (self._ranks % 64).astype(np.uint64)
        np.add.at(bitmaps, self._owners * n_cells + self._ranks // 64, bit_masks)
        bitmaps = bitmaps.reshape(-1, n_cells)
        overlap = np.zeros(len(x), np.int64)
        for batch in slices(np.full(len(x), n_cells), _MAX_CELLS_PER_BATCH):
            overlap[batch] = np.bitwise_count(
                bitmaps[x[batch]] & bitmaps[y[batch]]
            ).sum(axis=1)
        return overlap
