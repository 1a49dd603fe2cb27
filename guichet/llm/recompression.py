"""Locally consistent parsing by recompression (Jeż, 2015), so identical windows share an anchor.

Two passes alternate. Run compression replaces each run of identical symbols with a new symbol.
Pair compression partitions the alphabet into left and right symbols and replaces each left-right
pair. A new symbol's ID is a hash of its parts and determines its side, so all tasks build the same
grammar without a shared dictionary.

Whether a symbol is created depends only on its context, a span of surrounding words. Symbols whose
context lies inside a window are therefore created in every occurrence of that window. The window's
anchor is chosen from the highest level of these symbols.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from guichet.llm.kernels import (
    GOLDEN_RATIO_64,
    RangeHashes,
    to_list_array,
    mix64,
    slice_by_weight,
    prefix_sums,
    concat_ranges,
    find_run_starts,
    to_struct_array,
    hash_words,
)

SPANS_SCHEMA = "array<struct<start: int, windows: int, anchor: long>>"

# Longer contexts produce fewer chance matches, but each one anchors fewer windows.
_CONTEXT_FRACTION = 0.6
# Very long texts are parsed in overlapping batches, which does not affect the anchors.
_WINDOWS_AT_ONCE = 2**17
_INDEX_MASK = np.uint64(2**32 - 1)
_UNRANKED = np.uint64(2**64 - 1)


class Level(NamedTuple):
    """One parse level: symbol IDs, and the word range that determines each symbol boundary."""

    names: np.ndarray
    context_starts: np.ndarray
    context_ends: np.ndarray


def anchored_stretches(texts: pa.Array, window: int) -> pa.Array:
    """Group each text's windows into spans of consecutive windows that share an anchor.

    Two identical windows always fall in different spans with the same ``anchor``.
    """
    word_hashes, word_offsets = hash_words(texts)
    starts = concat_ranges(
        word_offsets[:-1], np.maximum(np.diff(word_offsets) - window + 1, 0)
    )
    anchors = np.empty(len(starts), np.uint64)
    positions = np.empty_like(starts)
    for batch in slice_by_weight(np.ones_like(starts), _WINDOWS_AT_ONCE):
        low = starts[batch.start]
        high = starts[batch.stop - 1] + window
        anchors[batch], positions[batch] = _choose_anchors(
            word_hashes[low:high], starts[batch] - low, window
        )
        positions[batch] += low
    run_starts = find_run_starts(anchors, positions, starts - np.arange(len(starts)))
    span_offsets = np.searchsorted(starts[run_starts], word_offsets)
    spans = to_struct_array(
        start=(
            starts[run_starts] - np.repeat(word_offsets[:-1], np.diff(span_offsets))
        ).astype(np.int32),
        windows=np.diff(run_starts, append=len(starts)).astype(np.int32),
        anchor=anchors[run_starts].view(np.int64),
    )
    return to_list_array(span_offsets, spans)


def recompress(symbols: np.ndarray, depth: int) -> list[Level]:
    """Return the word level and each level from `depth` rounds of run and pair compression."""
    boundaries = np.arange(len(symbols) + 1)
    levels = [Level(symbols, boundaries, boundaries)]
    for side_bit in range(depth):
        symbols = levels[-1].names
        levels.append(_merge_symbols(levels[-1], symbols[:-1] == symbols[1:]))
        is_left = (levels[-1].names & np.uint64(1 << side_bit)) > 0
        levels.append(_merge_symbols(levels[-1], is_left[:-1] & ~is_left[1:]))
    return levels


def _merge_symbols(level: Level, merge_mask: np.ndarray) -> Level:
    """Merge symbols across the inner boundaries selected by `merge_mask`.

    The context of each remaining boundary grows to cover both adjacent symbols.
    """
    boundaries = np.flatnonzero(np.concatenate([[True], ~merge_mask, [True]]))
    first = level.names[boundaries[:-1]]
    last = level.names[boundaries[1:] - 1]
    sizes = np.diff(boundaries)
    merged = mix64(
        (first * GOLDEN_RATIO_64 + last) * GOLDEN_RATIO_64 + sizes.view(np.uint64)
    )
    return Level(
        np.where(sizes > 1, merged, first),
        np.append(-1, level.context_starts[boundaries[1:] - 1]),
        np.append(level.context_ends[boundaries[:-1] + 1], level.context_ends[-1] + 1),
    )


def _depth_for_window(window: int) -> int:
    """Return the maximum depth at which a typical context fits `_CONTEXT_FRACTION` of a window."""
    depth, symbol_length, margin = 0, 1.0, 0.0
    while True:
        symbol_length, margin = symbol_length * 4 / 3, margin + 2 * symbol_length
        if symbol_length + 2 * margin > _CONTEXT_FRACTION * window:
            return depth
        depth += 1


def _choose_anchors(
    word_hashes: np.ndarray, starts: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the key and position of each window's anchor.

    A key identifies a symbol and its context. The anchor is the highest-level symbol that fits in
    the window, with ties broken by smallest key, then leftmost position. A single word always fits.
    """
    anchors = np.zeros(len(word_hashes), np.uint64)
    positions = np.zeros(len(word_hashes), np.int64)
    pending = np.zeros(len(word_hashes), bool)
    pending[starts] = True
    context_hashes = RangeHashes(word_hashes)
    levels = recompress(word_hashes, _depth_for_window(window))
    while pending.any():
        level = levels.pop()
        low = level.context_starts[:-1]
        high = level.context_ends[1:]
        min_starts = np.clip(high - window, 0, len(word_hashes))
        pending_cumsum = prefix_sums(pending)
        candidates = np.flatnonzero(
            pending_cumsum[low + 1] > pending_cumsum[min_starts]
        )
        low = low[candidates]
        high = high[candidates]
        min_starts = min_starts[candidates]
        keys = context_hashes.between(low, high) + level.names[candidates]
        ranks = keys & ~_INDEX_MASK | np.arange(len(keys), dtype=np.uint64)
        min_ranks = np.full(len(word_hashes), _UNRANKED)
        window_counts = low + 1 - min_starts
        np.minimum.at(
            min_ranks,
            concat_ranges(min_starts, window_counts),
            np.repeat(ranks, window_counts),
        )
        resolved = np.flatnonzero(pending & (min_ranks != _UNRANKED))
        selected = (min_ranks[resolved] & _INDEX_MASK).view(np.int64)
        anchors[resolved], positions[resolved], pending[resolved] = (
            keys[selected],
            low[selected],
            False,
        )
    return anchors[starts], positions[starts]
