"""Balanced parentheses encoding of a forest with a range min-max tree (Navarro and Sadakane, "Fully functional static
and dynamic succinct trees", 2014). All operations are vectorized over arrays of positions.

A depth-first traversal writes an opening parenthesis on entering a node and a closing one on leaving it. The *excess*
at a position is the number of opening minus closing parentheses up to and including that position.
"""

import numpy as np

BLOCK_SIZE = 64


class RankBitVector:
    """A bit vector packed into 64-bit words, with cumulative popcounts for rank queries."""

    def __init__(self, bits: np.ndarray) -> None:
        self._words = np.packbits(
            np.pad(bits, (0, BLOCK_SIZE - len(bits) % BLOCK_SIZE)), bitorder="little"
        ).view("<u8")
        self._before = np.append(
            0, np.cumsum(np.bitwise_count(self._words), dtype=np.int64)
        )

    def at(self, positions: np.ndarray) -> np.ndarray:
        """Return the bit at each position."""
        return (
            self._words[positions // BLOCK_SIZE]
            >> (positions % BLOCK_SIZE).astype(np.uint64)
            & 1
        ).view(np.int64)

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Count the set bits before each position."""
        mask = (1 << (positions % BLOCK_SIZE).astype(np.uint64)) - 1
        return self._before[positions // BLOCK_SIZE] + np.bitwise_count(
            self._words[positions // BLOCK_SIZE] & mask
        )


class BalancedParentheses:
    """A balanced parentheses sequence. ``opens`` marks all opening parentheses and ``leaves`` those of leaf nodes."""

    def __init__(self, is_opening: np.ndarray) -> None:
        self.opens = RankBitVector(is_opening)
        self.leaves = RankBitVector(is_opening & ~np.append(is_opening[1:], True))
        self._blocks = 1 << (len(is_opening) // BLOCK_SIZE).bit_length()
        excess = np.cumsum(np.where(is_opening, 1, -1))
        excess = np.pad(excess, (0, self._blocks * BLOCK_SIZE - len(excess))).reshape(
            -1, BLOCK_SIZE
        )
        self._least, self._greatest = (
            _build_segment_tree(reducer(excess, axis=1), reducer)
            for reducer in (np.min, np.max)
        )

    def excess(self, positions: np.ndarray) -> np.ndarray:
        """Return the excess at each position."""
        return 2 * self.opens.rank(positions + 1) - positions - 1

    def find_close(self, openings: np.ndarray, levels_up: int = 0) -> np.ndarray:
        """Find the closing position of each node, or of its ancestor ``levels_up`` levels above, which must exist."""
        targets = self.excess(openings) - 1 - levels_up
        closings = self._scan_block(openings + 1, targets)
        unresolved = np.flatnonzero(closings < 0)
        blocks = self._next_block(
            (openings[unresolved] + 1) // BLOCK_SIZE, targets[unresolved]
        )
        closings[unresolved] = self._scan_block(
            blocks * BLOCK_SIZE, targets[unresolved]
        )
        return closings

    def _scan_block(self, positions: np.ndarray, targets: np.ndarray) -> np.ndarray:
        """Scan from each position to the end of its block. Return the first position with the target excess, or -1."""
        matches = np.full(len(positions), -1)
        active = np.arange(len(positions))
        delta = self.excess(positions - 1) - targets
        while len(active):
            delta += 2 * self.opens.at(positions) - 1
            matches[active[delta == 0]] = positions[delta == 0]
            is_active = (delta != 0) & ((positions + 1) % BLOCK_SIZE > 0)
            active = active[is_active]
            positions = positions[is_active] + 1
            delta = delta[is_active]
        return matches

    def _next_block(self, blocks: np.ndarray, targets: np.ndarray) -> np.ndarray:
        """Find the next block with each target excess: ascend until a right sibling's range has it, then descend."""

        def contains_target(nodes: np.ndarray, queries: np.ndarray) -> np.ndarray:
            return (self._least[nodes] <= targets[queries]) & (
                targets[queries] <= self._greatest[nodes]
            )

        nodes, active = blocks + self._blocks, np.arange(len(blocks))
        while len(
            active := active[
                (nodes[active] % 2 == 1) | ~contains_target(nodes[active] | 1, active)
            ]
        ):
            nodes[active] //= 2
        nodes += 1
        while len(active := np.flatnonzero(nodes < self._blocks)):
            nodes[active] = 2 * nodes[active] + ~contains_target(
                2 * nodes[active], active
            )
        return nodes - self._blocks


def _build_segment_tree(values: np.ndarray, reducer: np.ufunc) -> np.ndarray:
    """Build an array-backed segment tree in which entry ``i`` aggregates entries ``2i`` and ``2i + 1``."""
    levels = [values]
    while len(levels[-1]) > 1:
        levels.append(reducer(levels[-1].reshape(-1, 2), axis=1))
    return np.concatenate([[0], *reversed(levels)])
