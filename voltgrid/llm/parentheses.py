"""Trees as balanced parentheses: two bits a node, with a small index to find where a subtree ends."""

from __future__ import annotations

import numpy as np

# Parentheses that one entry of the index covers.
BLOCK = 64
# Blocks that are looked through at a time.
_AT_ONCE = 16_384


class Parentheses:
    """An opening and a closing parenthesis per node, in depth-first order.

    The excess at a place is the number of nodes open after it. A subtree ends
    where the excess first falls below that of its opening parenthesis. Each
    block keeps the excess before it and the lowest inside it, and further levels
    the lowest of 2, 4, 8 and more blocks, so that whole stretches are passed over.
    """

    def __init__(self, opens: np.ndarray):
        steps = np.where(opens, 1, -1).astype(np.int8)
        self._steps = np.pad(steps, (0, -len(steps) % BLOCK)).reshape(-1, BLOCK)
        ends = np.cumsum(self._steps.sum(axis=1, dtype=np.int64))
        self._before = np.concatenate([[0], ends[:-1]])
        lowest = np.concatenate([self._excess(np.arange(first, min(first + _AT_ONCE, len(ends)))).min(axis=1)
                                 for first in range(0, len(ends), _AT_ONCE)])
        self._lowest = [lowest]
        while len(lowest) > 1:
            lowest = np.pad(lowest, (0, len(lowest) % 2), constant_values=len(opens)).reshape(-1, 2).min(axis=1)
            self._lowest.append(lowest)
        # The number of leaves, each an opening parenthesis right before a closing one, that begin before a place.
        self._leaves = np.concatenate([[0], np.cumsum(opens[:-1] & ~opens[1:]), [0]])
        self._leaves[-1] = self._leaves[-2]

    def _excess(self, blocks: np.ndarray) -> np.ndarray:
        return self._before[blocks][:, None] + np.cumsum(self._steps[blocks], axis=1, dtype=np.int64)

    def _scan(self, blocks: np.ndarray, begins: np.ndarray, below: np.ndarray) -> np.ndarray:
        """The first place of each block from ``begins`` on whose excess is under ``below``, or -1."""
        found = np.full(len(blocks), -1)
        for first in range(0, len(blocks), _AT_ONCE):
            part = slice(first, first + _AT_ONCE)
            hit = (self._excess(blocks[part]) < below[part, None]) & (np.arange(BLOCK) >= begins[part, None])
            found[part] = np.where(hit.any(axis=1), hit.argmax(axis=1), -1)
        return found

    def find_close(self, opening: np.ndarray) -> np.ndarray:
        """The closing parenthesis of each opening one."""
        block, place = np.divmod(opening, BLOCK)
        below = np.zeros(len(opening), np.int64)
        for first in range(0, len(opening), _AT_ONCE):
            part = slice(first, first + _AT_ONCE)
            below[part] = np.take_along_axis(self._excess(block[part]), place[part, None], axis=1)[:, 0]
        found = self._scan(block, place + 1, below)
        left = np.flatnonzero(found < 0)
        if len(left):
            block[left] = self._next_block(block[left], below[left])
            found[left] = self._scan(block[left], np.zeros(len(left), np.int64), below[left])
        return block * BLOCK + found

    def _next_block(self, block: np.ndarray, below: np.ndarray) -> np.ndarray:
        """The first later block whose lowest excess is under ``below``."""
        at, level = block.copy(), np.full(len(block), -1)
        for height, lowest in enumerate(self._lowest):
            # Up until the stretch to the right holds it.
            open_ = np.flatnonzero(level < 0)
            right = at[open_] + 1
            hit = (at[open_] % 2 == 0) & (right < len(lowest)) & (lowest[np.minimum(right, len(lowest) - 1)] < below[open_])
            at[open_] = np.where(hit, right, at[open_] // 2)
            level[open_[hit]] = height
        for height in range(len(self._lowest) - 1, 0, -1):
            # Down again, to the left wherever that half holds it.
            down = np.flatnonzero(level == height)
            first = 2 * at[down]
            at[down] = np.where(self._lowest[height - 1][first] < below[down], first, first + 1)
            level[down] = height - 1
        return at

    def count_leaves(self, opening: np.ndarray, closing: np.ndarray) -> np.ndarray:
        """The number of leaves between an opening parenthesis and its closing one."""
        return self._leaves[closing] - self._leaves[opening]
