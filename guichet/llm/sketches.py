"""Shingle sets and their fast similarity sketches (Dahlgaard, Knudsen and Thorup, 2017)."""

import math
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column

from guichet.llm.kernels import (
    GOLDEN_RATIO_64,
    RangeHashes,
    to_list_array,
    mix64,
    apply_text_kernel,
    slice_by_weight,
    prefix_sums,
    concat_ranges,
    find_run_starts,
    to_struct_array,
    hash_words,
)

EMPTY_BIN = np.uint64(2**64 - 1)

_VALUE_BITS = np.uint64(48)
_SET_BATCH_SIZE = 256
# Approximate probability that a pair at the similarity threshold collides in a given LSH band.
_BAND_AGREEMENT = 0.25


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH settings for near-duplicate detection.

    A text's shingle set holds its distinct n-grams of `shingle_words` words, ASCII-lowercased, as
    64-bit hashes. A shorter text has one shingle, and a text without words has none. Two sets are
    near duplicates if their Jaccard similarity, as a percentage, is at least `percent`. A pair
    exactly at that threshold collides in no band with probability at most `miss_rate`; more similar
    pairs are missed far less often.
    """

    shingle_words: int = 5
    percent: int = 80
    miss_rate: float = 1e-7

    def __post_init__(self):
        if (
            self.shingle_words < 1
            or not 0 < self.percent <= 100
            or not 0 < self.miss_rate < 1
        ):
            raise ValueError(f"Impossible settings: {self}")

    @property
    def band_rows(self) -> int:
        return max(1, round(math.log(_BAND_AGREEMENT, self._threshold)))

    @property
    def bands(self) -> int:
        return math.ceil(math.log(self.miss_rate, 1 - self._threshold**self.band_rows))

    @property
    def _threshold(self) -> float:
        return min(self.percent / 100, 0.95)

    def links(self, intersection_size, size, other_size):
        """Return whether two sets meet the Jaccard threshold. Accepts columns or arrays."""
        return 100 * intersection_size >= self.percent * (
            size + other_size - intersection_size
        )

    def shingles(self, text: Column | str) -> Column:
        """Return the text's full set of shingle hashes."""

        def kernel(texts: pa.Array) -> pa.Array:
            shingles, offsets = build_shingle_sets(texts, self.shingle_words)
            return to_list_array(offsets, shingles.view(np.int64))

        return apply_text_kernel(kernel, "array<long>", text)

    def summary(self, text: Column | str) -> Column:
        """Return the ``size``, 128-bit ``digest`` and LSH ``buckets`` of the text's shingle set."""

        def kernel(texts: pa.Array) -> pa.Array:
            shingles, offsets = build_shingle_sets(texts, self.shingle_words)
            digests = [
                xxhash.xxh3_128_digest(shingles[start:end])
                for start, end in pairwise(offsets)
            ]
            signatures = compute_minhash_signatures(
                shingles, offsets, self.bands * self.band_rows
            )
            buckets = (
                mix64(signatures).reshape(-1, self.band_rows).sum(axis=1).view(np.int64)
            )
            return to_struct_array(
                size=np.diff(offsets),
                digest=pa.array(digests, pa.binary()),
                buckets=to_list_array(np.arange(len(offsets)) * self.bands, buckets),
            )

        return apply_text_kernel(
            kernel, "size long, digest binary, buckets array<long>", text
        )


def build_shingle_sets(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes in one flat array, and the set offsets."""
    word_hashes, offsets = hash_words(pc.ascii_lower(texts))
    n_words = np.diff(offsets)
    counts = np.maximum(n_words - shingle_words + 1, n_words > 0)
    starts = concat_ranges(offsets[:-1], counts)
    text_ends = np.repeat(offsets[1:], counts)
    shingles = RangeHashes(word_hashes).between(
        starts, np.minimum(starts + shingle_words, text_ends)
    )
    offsets = prefix_sums(counts)
    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()
    distinct_indices = find_run_starts(shingles, text_ends)
    return shingles[distinct_indices], np.searchsorted(distinct_indices, offsets)


def compute_minhash_signatures(
    elements: np.ndarray, offsets: np.ndarray, num_bins: int
) -> np.ndarray:
    """Compute a signature of `num_bins` bins for each set.

    Two signatures match in a bin with probability equal to the Jaccard similarity of their sets.

    In each of the first `num_bins` rounds, every element is hashed to a bin. In each of the next
    `num_bins`, all elements go to one fixed bin, so no bin stays empty. A bin keeps the minimum
    value from the earliest round that filled it, and a set is done once all its bins are filled,
    after about ``n + num_bins * log(num_bins)`` steps.
    """
    counts = np.diff(offsets)
    signatures = np.full((len(counts), num_bins), EMPTY_BIN)
    for batch in slice_by_weight(np.ones_like(counts), _SET_BATCH_SIZE):
        pending_sets = batch.start + np.flatnonzero(counts[batch])
        next_round = 0
        while len(pending_sets):
            rounds = np.arange(
                next_round, min(next_round * 3 // 2 + 1, 2 * num_bins), dtype=np.uint64
            )[:, None]
            next_round += len(rounds)
            hashes = mix64(
                elements[concat_ranges(offsets[pending_sets], counts[pending_sets])]
                + rounds * GOLDEN_RATIO_64
            )
            hashed_bins = (hashes >> _VALUE_BITS) * np.uint64(num_bins) >> (
                64 - _VALUE_BITS
            )
            bin_indices = np.where(
                rounds < num_bins, hashed_bins, rounds % num_bins
            ).view(np.int64)
            bin_indices += np.repeat(pending_sets * num_bins, counts[pending_sets])
            values = hashes & (EMPTY_BIN >> (64 - _VALUE_BITS)) | rounds << _VALUE_BITS
            np.minimum.at(signatures.reshape(-1), bin_indices.ravel(), values.ravel())
            pending_sets = pending_sets[
                signatures[pending_sets].max(axis=1) == EMPTY_BIN
            ]
    return signatures
