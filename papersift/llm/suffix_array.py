"""Suffix arrays of symbols given as numbers."""

from __future__ import annotations

import numpy as np


def suffix_array(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes of ``symbols`` in order, and the place of each suffix in that order, by prefix doubling.

    Only suffixes that still tie with another are sorted again.
    """
    n = len(symbols)
    order = np.argsort(symbols, kind="stable")
    new = np.diff(symbols[order], prepend=-1) != 0
    rank = np.empty(n, np.int64)
    rank[order] = np.maximum.accumulate(np.where(new, np.arange(n), 0))
    width = 1
    while True:
        tied = ~new
        tied[:-1] |= ~new[1:]
        at = np.flatnonzero(tied)
        if not len(at):
            return order, rank
        held = order[at]
        onward = held + width
        after = np.where(onward < n, rank[np.minimum(onward, n - 1)], -1)
        group = rank[held]
        again = np.lexsort((after, group))
        held, group, after = held[again], group[again], after[again]
        order[at] = held
        new[at] = (np.diff(group, prepend=-1) != 0) | (np.diff(after, prepend=-2) != 0)
        rank[held] = np.maximum.accumulate(np.where(new[at], at, 0))
        width *= 2
