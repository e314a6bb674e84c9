"""Recompression: locally consistent parsing of words into progressively longer symbols.

Levels alternate between replacing each run of a symbol with a new symbol, and partitioning the
alphabet into left and right symbols to replace each left-right pair (Jeż, "Recompression: a simple
and powerful technique for word equations", 2016). A symbol's id is a hash of what it replaces, and
its side is a hash of its id, so all tasks agree on both without sharing a dictionary.
"""

from itertools import count

import numpy as np

from shelfgauge.llm import arrays

_NODE_BITS = 32


def window_anchors(
    word_hashes: np.ndarray, starts: np.ndarray, width: int
) -> np.ndarray:
    """Return an anchor for each window of word hashes: a long symbol shared by identical windows.

    A window's interior consists of the symbols that no outside word can affect. Each level drops
    the boundary symbols that could have merged outwards, whether or not they did. The anchor is
    the longest boundary symbol at any level, so it depends only on the window's own words.
    """
    symbols = word_hashes
    lengths = np.ones(len(word_hashes), np.int64)
    symbols_by_level, node_offset = [], 0
    anchors = np.zeros(len(starts), np.int64)
    windows = np.arange(len(starts))
    best = anchors.copy()
    low, high = starts, starts + width - 1
    for level in count():
        symbols_by_level.append(symbols)
        if not len(windows):
            return np.concatenate(symbols_by_level)[anchors & ((1 << _NODE_BITS) - 1)]
        # Break length ties by highest level, then by rightmost position.
        priority = (lengths << _NODE_BITS) + np.arange(
            node_offset, node_offset + len(symbols)
        )
        node_offset += len(symbols)
        best = np.maximum(best, np.maximum(priority[low], priority[high]))

        merge = _merge_pairs if level % 2 else _merge_runs
        symbols, is_start, can_merge_left, can_merge_right = merge(symbols, level)
        lengths = np.add.reduceat(lengths, np.flatnonzero(is_start))
        parents = np.cumsum(is_start) - 1
        low = (parents + can_merge_left)[low]
        high = (parents - can_merge_right)[high]

        if len(finished := np.flatnonzero(low > high)):
            anchors[windows[finished]] = best[finished]
            active = np.flatnonzero(low <= high)
            windows = windows[active]
            best = best[active]
            low = low[active]
            high = high[active]


def _merge_runs(symbols: np.ndarray, level: int) -> tuple[np.ndarray, ...]:
    """Merge each run of identical symbols into one symbol.

    Returns the next level's symbols and three masks over the input: whether each symbol starts an
    output symbol, could merge left, and could merge right.
    """
    is_start = np.concatenate([[True], symbols[1:] != symbols[:-1]])
    run_starts = np.flatnonzero(is_start)
    run_lengths = np.diff(run_starts, append=len(symbols))
    merged = symbols[run_starts]
    runs = np.flatnonzero(run_lengths > 1)
    merged[runs] = arrays.hash_pairs(
        arrays.hash_pairs(merged[runs], level), run_lengths[runs]
    )
    can_merge = np.ones(len(symbols), bool)
    return merged, is_start, can_merge, can_merge


def _merge_pairs(symbols: np.ndarray, level: int) -> tuple[np.ndarray, ...]:
    """Merge adjacent left-right symbol pairs. The return format matches ``_merge_runs``."""
    is_right = arrays.hash_pairs(symbols, level).view(np.int64) < 0
    is_pair_start = np.concatenate([~is_right[:-1] & is_right[1:], [False]])
    is_start = ~np.roll(is_pair_start, 1)
    merged = symbols.copy()
    pairs = np.flatnonzero(is_pair_start)
    merged[pairs] = arrays.hash_pairs(symbols[pairs], symbols[pairs + 1])
    return merged[is_start], is_start, is_right, ~is_right
