"""Task-local relative Lempel-Ziv parsing of word sequences against one indexed reference block."""

import numpy as np

from riskframe.llm.arrays import TokenizedTexts, coverage_mask, concat_ranges


class ReferenceBlock:
    """Concatenated passages with a suffix array for finding the longest match at any position.

    Every passage ends with a unique terminator, so matches never cross passage boundaries.
    """

    def __init__(self, passages: TokenizedTexts):
        num_passages = len(passages.offsets) - 1
        self.starts = passages.offsets[:-1] + np.arange(num_passages)
        self.stops = passages.offsets[1:] + np.arange(num_passages)
        terminators = len(passages.vocabulary) + np.arange(num_passages)
        rank = np.insert(
            passages.ids.astype(np.int64), passages.offsets[1:], terminators
        )
        self.size, self._ranks = len(rank), []
        # Prefix doubling: two positions have equal ranks at level k if their next 2**k words match.
        while not self._ranks or rank.max() < self.size - 1:
            step = 1 << len(self._ranks)
            self._ranks.append(rank)
            rank_pairs = rank << 32
            rank_pairs[:-step] |= rank[step:]
            _, rank = np.unique(rank_pairs, return_inverse=True)
        self._places = rank
        self._suffixes = np.argsort(rank)

    def _common_prefix(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        length = np.zeros(len(left), np.int64)
        for level, rank in reversed(list(enumerate(self._ranks))):
            length += (
                (rank[left + length] == rank[right + length]) & (left != right)
            ) * (1 << level)
        return length

    def longest_match(self, positions: np.ndarray) -> np.ndarray:
        """Return the length in words of each position's longest match elsewhere in the block."""
        neighbours = (
            self._suffixes.take(self._places[positions] + offset, mode="clip")
            for offset in (-1, 1)
        )
        return np.maximum(
            *(self._common_prefix(positions, neighbour) for neighbour in neighbours)
        )


def _find_cross_boundary_starts(
    block: ReferenceBlock, starts: np.ndarray, ends: np.ndarray, min_words: int
) -> np.ndarray:
    """Return positions inside factors where a long match could start and cross the factor's end.

    A match that crosses the boundary cannot extend past the longest match starting at the factor's last word.
    """
    match_ends = ends - 1 + block.longest_match(ends - 1)
    first = np.maximum(starts + 1, ends - min_words + 1)
    last = np.minimum(ends - 1, match_ends - min_words)
    return concat_ranges(first, np.maximum(last - first + 1, 0))


def find_long_factors(
    passages: TokenizedTexts, min_words: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the passage index, start and stop of each span covered by matches of at least ``min_words`` words.

    Each passage is factored greedily against the rest of the block, vectorised across passages. A greedy
    parse can split a long match, so every factor boundary is checked for matches that cross it.
    """
    block = ReferenceBlock(passages)
    starts = []
    lengths = []
    cursor, stop = block.starts, block.stops
    while len(cursor):
        factor_lengths = block.longest_match(cursor)
        factor_ends = cursor + np.maximum(factor_lengths, 1)
        crossing_starts = _find_cross_boundary_starts(
            block, cursor, factor_ends, min_words
        )
        starts += [cursor, crossing_starts]
        lengths += [factor_lengths, block.longest_match(crossing_starts)]
        has_enough_words = factor_ends + min_words <= stop
        cursor = factor_ends[has_enough_words]
        stop = stop[has_enough_words]
    starts = np.concatenate(starts)
    lengths = np.concatenate(lengths)
    is_long = lengths >= min_words
    is_duplicate = coverage_mask(
        starts[is_long], (starts + lengths)[is_long], block.size
    )
    span_starts, span_stops = (
        np.flatnonzero(np.diff(is_duplicate, prepend=False)).reshape(-1, 2).T
    )
    passage_ids = np.searchsorted(block.stops, span_starts)
    return (
        passage_ids,
        span_starts - block.starts[passage_ids],
        span_stops - block.starts[passage_ids],
    )
