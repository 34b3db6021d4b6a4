"""Succinct trees as balanced parentheses, navigated with a range min-max tree (Navarro and Sadakane 2014).

A depth-first traversal writes an opening parenthesis on entering a node and a closing one on leaving it. The
excess at a position is the number of opening minus closing parentheses up to it. Queries take arrays of positions.
"""

import numpy as np

from aislewise.llm.arrays import lengths_to_offsets

_BLOCK_BITS = 16


class _RankedBitVector:
    """A bit vector packed into blocks, with cumulative popcounts for rank queries."""

    def __init__(self, bits: np.ndarray):
        padded = np.pad(bits, (0, _BLOCK_BITS - len(bits) % _BLOCK_BITS))
        self.blocks = np.packbits(padded, bitorder="little").view("<u2")
        self.before = lengths_to_offsets(np.bitwise_count(self.blocks))

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Count the set bits before each position."""
        block, bit_offset = np.divmod(positions, _BLOCK_BITS)
        return self.before[block] + np.bitwise_count(
            self.blocks[block] & ((1 << bit_offset) - 1)
        )


class BalancedParentheses:
    """A forest encoded as a boolean array in which True marks an opening parenthesis."""

    def __init__(self, is_open: np.ndarray):
        self._opens = _RankedBitVector(is_open)
        self._leaves = _RankedBitVector(is_open & ~np.roll(is_open, -1))
        excess = self._excess(np.arange(len(self._opens.blocks)))
        # A binary tree over the blocks, in heap layout, stores the minimum and maximum excess of each subtree.
        self._first_block = 1 << len(excess).bit_length()
        self._lowest, self._highest = np.full((2, 2 * self._first_block), -1)
        for tree, reduce_fn in ((self._lowest, np.min), (self._highest, np.max)):
            tree[self._first_block :][: len(excess)] = reduce_fn(excess, axis=1)
            for level_start in self._first_block >> np.arange(
                1, self._first_block.bit_length()
            ):
                tree[level_start : 2 * level_start] = reduce_fn(
                    tree[2 * level_start : 4 * level_start].reshape(-1, 2), axis=1
                )

    def rank_open(self, positions: np.ndarray) -> np.ndarray:
        """Count the opening parentheses (nodes) before each position."""
        return self._opens.rank(positions)

    def rank_leaf(self, positions: np.ndarray) -> np.ndarray:
        """Count the leaves, encoded as ``()``, that start before each position."""
        return self._leaves.rank(positions)

    def find_close(self, positions: np.ndarray) -> np.ndarray:
        """Find each opening parenthesis's match: the next position where the excess returns to its prior value."""
        target = (2 * self.rank_open(positions) - positions)[:, None]
        block, bit_offset = np.divmod(positions, _BLOCK_BITS)
        is_match = (self._excess(block) == target) & (
            np.arange(_BLOCK_BITS) > bit_offset[:, None]
        )
        unresolved = np.flatnonzero(~is_match.any(axis=1))
        block[unresolved] = self._next_block(block[unresolved], target[unresolved, 0])
        is_match[unresolved] = self._excess(block[unresolved]) == target[unresolved]
        return block * _BLOCK_BITS + is_match.argmax(axis=1)

    def _next_block(self, blocks: np.ndarray, target: np.ndarray) -> np.ndarray:
        """Find the next block containing each target excess by moving right and up the tree, then descending."""

        def is_out_of_range(nodes: np.ndarray) -> np.ndarray:
            return (target < self._lowest[nodes]) | (target > self._highest[nodes])

        node = self._first_block + blocks + 1
        while (should_advance := is_out_of_range(node)).any():
            node = np.where(should_advance, (node + 1) >> (node & 1), node)
        while (is_internal := node < self._first_block).any():
            node <<= is_internal
            node += is_out_of_range(node)
        return node - self._first_block

    def _excess(self, blocks: np.ndarray) -> np.ndarray:
        """Return the excess after each parenthesis in the given blocks."""
        deltas = (
            2 * (self._opens.blocks[blocks, None] >> np.arange(_BLOCK_BITS) & 1) - 1
        )
        return (2 * self._opens.before[blocks] - _BLOCK_BITS * blocks)[
            :, None
        ] + deltas.cumsum(axis=1)
