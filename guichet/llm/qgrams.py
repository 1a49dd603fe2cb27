"""Approximate passage search using a q-gram filter (Rasmussen, Stoye and Myers, 2006).

A passage of n characters and a substring within edit distance k share at least ``n + 1 - q(k + 1)``
q-grams, all on k + 1 adjacent diagonals of their alignment matrix. Counting hits in overlapping
bands of diagonals therefore has no false negatives and leaves few candidate regions to align.
"""

from collections.abc import Iterator, Sequence

import numpy as np

from guichet.llm.kernels import (
    NormalisedTexts,
    hash_ngrams,
    slice_by_weight,
    prefix_sums,
    concat_ranges,
)

# Batch sizes that bound task memory on repetitive texts. Batching does not drop any matches.
_HITS_AT_ONCE = 2**20
_REGIONS_AT_ONCE = 2**12

_SLOTS_PER_QGRAM = 4
# Sentinel codes that never occur in normalised text.
_PADDING, _OUTSIDE = 0, 1


class PassageIndex:
    """A q-gram hash index over normalised passages, each with a maximum edit distance."""

    def __init__(self, passages: Sequence[np.ndarray], budgets: Sequence[int], q: int):
        self.q = q
        self.lengths = np.array([len(passage) for passage in passages])
        self.budgets = np.array(budgets)
        self.needed_hits = self.lengths + 1 - q * (self.budgets + 1)
        self.longest, self.slack = int(self.lengths.max()), int(self.budgets.max())
        # Diagonals per bin. A band spans two adjacent bins, so bands overlap by half.
        self.lane = self.slack + 1

        row_starts = np.arange(len(passages)) * self.longest
        self.codes = np.full((len(passages), self.longest), _PADDING, np.uint32)
        self.codes.reshape(-1)[concat_ranges(row_starts, self.lengths)] = (
            np.concatenate(passages)
        )
        entries = concat_ranges(row_starts, self.lengths - q + 1)
        self._slot_bits = (_SLOTS_PER_QGRAM * len(entries)).bit_length()
        slots = self._slots(self.codes.reshape(-1))[entries]
        self._entries = entries[np.argsort(slots)].astype(np.int32)
        occupancy = np.bincount(slots, minlength=1 << self._slot_bits)
        self._slot_bounds = prefix_sums(occupancy).astype(np.int32)
        self._occupied = occupancy > 0

    def search(
        self, texts: NormalisedTexts
    ) -> Iterator[tuple[int, int, int, int, int]]:
        """Yield (text, passage, start, end, edits) for the best match, if any, in each region.

        Start and end are code point offsets in the original text. Adjacent regions may yield
        duplicate matches.
        """
        for regions in self._regions(texts):
            for batch_start in range(0, regions.shape[1], _REGIONS_AT_ONCE):
                text_ids, passage_ids, diagonals = regions[
                    :, batch_start : batch_start + _REGIONS_AT_ONCE
                ]
                starts, ends, edits = self._align(
                    texts, text_ids, passage_ids, diagonals
                )
                alignments = np.stack(
                    [text_ids, passage_ids, starts, ends, edits], axis=1
                )
                yield from alignments[edits <= self.budgets[passage_ids]].tolist()

    def _slots(self, codes: np.ndarray) -> np.ndarray:
        return (hash_ngrams(codes, self.q) >> np.uint64(64 - self._slot_bits)).view(
            np.int64
        )

    def _regions(self, texts: NormalisedTexts) -> Iterator[np.ndarray]:
        """Yield the text index, passage index and first diagonal of bands with enough hits.

        Each text has its own range of bins. Hash collisions only add hits, so no match is lost.
        """
        slots = self._slots(texts.codes)
        positions = np.flatnonzero(self._occupied.take(slots))
        slot_starts = self._slot_bounds[slots[positions]]
        counts = self._slot_bounds[slots[positions] + 1] - slot_starts
        bin_offsets = prefix_sums(
            (np.diff(texts.bounds) + self.longest) // self.lane + 2
        )
        shifts = bin_offsets[:-1] * self.lane + self.longest - texts.bounds[:-1]
        positions += np.repeat(
            shifts, np.diff(np.searchsorted(positions, texts.bounds))
        )
        for batch in slice_by_weight(counts, _HITS_AT_ONCE):
            batch = slice(batch.start, batch.stop + self.longest + self.slack)
            entries = self._entries[concat_ranges(slot_starts[batch], counts[batch])]
            passage_ids = entries // self.longest
            diagonals = (
                np.repeat(positions[batch], counts[batch])
                - entries
                + passage_ids * self.longest
            )
            bins = passage_ids * bin_offsets[-1] + diagonals // self.lane
            bins, hits = np.unique(bins, return_counts=True)
            hits[:-1] += np.where(np.diff(bins) == 1, hits[1:], 0)
            bins = bins[hits >= self.needed_hits[bins // bin_offsets[-1]]]
            passage_ids, bins = np.divmod(bins, bin_offsets[-1])
            text_ids = np.searchsorted(bin_offsets, bins, side="right") - 1
            yield np.stack([text_ids, passage_ids, bins * self.lane - shifts[text_ids]])

    def _align(
        self,
        texts: NormalisedTexts,
        text_ids: np.ndarray,
        passage_ids: np.ndarray,
        diagonals: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Compute each passage's semi-global alignment in its band, widened by the edit budget.

        Each DP cell encodes ``edits * width + starting diagonal of its path``.
        """
        width = 2 * (self.lane + self.slack)
        band_starts = diagonals - self.slack
        low = texts.bounds[text_ids] + 1
        high = texts.bounds[text_ids + 1] - 1
        positions = band_starts + np.arange(self.longest + width)[:, None]
        in_bounds = (positions >= low) & (positions < high)
        substrings = np.where(
            in_bounds, texts.codes.take(positions, mode="clip"), _OUTSIDE
        )

        columns = np.arange(width, dtype=np.int32)[:, None]
        cells = np.repeat(columns, len(text_ids), axis=1)
        insertion_costs = columns * width
        lengths = self.lengths[passage_ids]
        for row, codes in enumerate(self.codes[passage_ids].T):
            next_cells = cells + (substrings[row : row + width] != codes) * np.int32(
                width
            )
            np.minimum(next_cells[:-1], cells[1:] + width, out=next_cells[:-1])
            next_cells = (
                np.minimum.accumulate(next_cells - insertion_costs) + insertion_costs
            )
            cells = np.where(row < lengths, next_cells, cells)
        edits, start_diagonals = np.divmod(cells.min(axis=0), width)
        first = np.clip(band_starts + start_diagonals, low, high - 1)
        last = np.clip(band_starts + lengths + cells.argmin(axis=0) - 1, low, high - 1)
        return texts.origins(text_ids, first), texts.origins(text_ids, last) + 1, edits
