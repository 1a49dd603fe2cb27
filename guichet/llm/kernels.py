"""Array helpers for the code that runs inside tasks, on a few hundred kilobytes at a time."""

import unicodedata
from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

from guichet.llm.corpus import null_to_empty

# Kernels hold several numbers per byte of text. Slices of this size keep them in the CPU's cache.
SLICE_BYTES = 2**18
_ROW_BYTES = 64

# Odd multipliers: 2^64 over the golden ratio, and the two of the SplitMix64 finaliser.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
_GOLDEN_RATIO_64_INVERSE = np.uint64(pow(int(GOLDEN_RATIO_64), -1, 2**64))

SPACE = ord(" ")


def apply_text_kernel(
    kernel: Callable[..., pa.Array],
    schema: str,
    text: Column | str,
    *others: Column | str,
) -> Column:
    """The column that `kernel` computes from slices of whole texts and of the other columns.

    The kernel sees a null text as empty, and U+FFFD in place of invalid bytes.
    """

    def over_slices(*columns: pa.Array) -> pa.Array:
        parts = [
            kernel(*(column[rows] for column in columns))
            for rows in slice_by_bytes(columns[0])
        ]
        return pa.concat_arrays(parts)

    return F.arrow_udf(over_slices, schema)(to_valid_utf8(text), *others)


def to_valid_utf8(text: Column | str) -> Column:
    return F.make_valid_utf8(null_to_empty(text))


def slice_by_bytes(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[slice]:
    """Consecutive rows of about `size` bytes. A longer text is never cut."""
    return slice_by_weight(pc.binary_length(texts).to_numpy() + _ROW_BYTES, size)


def slice_by_weight(weights: np.ndarray, size: int) -> Iterator[slice]:
    """Consecutive items that weigh less than `size` without their last."""
    starts = find_run_starts(prefix_sums(weights)[:-1] // size)
    return (
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(weights)])
    )


def prefix_sums(counts: np.ndarray) -> np.ndarray:
    """Running totals from 0: the bounds of consecutive groups of these sizes."""
    sums = np.zeros(len(counts) + 1, np.int64)
    np.cumsum(counts, out=sums[1:])
    return sums


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers of several ranges, one range after the other."""
    bounds = prefix_sums(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """The first position and those at which any of the columns changes."""
    changed = np.ones(len(columns[0]), bool)
    changed[1:] = np.any([column[1:] != column[:-1] for column in columns], axis=0)
    return np.flatnonzero(changed)


def to_list_array(bounds: np.ndarray, values: np.ndarray | pa.Array) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.Array:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit numbers one to one, so that every bit depends on every other."""
    values = values ^ (values >> np.uint64(30))
    values *= _MIX_MULTIPLIERS[0]
    values ^= values >> np.uint64(27)
    values *= _MIX_MULTIPLIERS[1]
    values ^= values >> np.uint64(31)
    return values


class RangeHashes:
    """Polynomial hashes of any stretches of a sequence, equal for equal content."""

    def __init__(self, values: np.ndarray):
        self._sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(
            values * np.full(len(values), GOLDEN_RATIO_64).cumprod(), out=self._sums[1:]
        )
        self._unshift = np.full(len(values) + 1, _GOLDEN_RATIO_64_INVERSE).cumprod()

    def between(
        self, starts: np.ndarray | slice, ends: np.ndarray | slice
    ) -> np.ndarray:
        return mix64((self._sums[ends] - self._sums[starts]) * self._unshift[starts])


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of each word of the texts in turn, and the bounds of each text's words."""
    split = pc.ascii_split_whitespace(texts)
    pieces = split.flatten()
    is_word = pc.binary_length(pieces).to_numpy() > 0
    coded = pieces.cast(pa.binary()).dictionary_encode()
    distinct = coded.dictionary.to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, distinct), np.uint64, len(distinct)
    )
    return (
        hashes[coded.indices.to_numpy()[is_word]],
        prefix_sums(is_word)[split.offsets.to_numpy()],
    )


class NormalisedTexts:
    """Texts as one row of lower-case code points, with a space before and after each.

    Only characters of the Unicode `categories` (first letters, such as "LM") stay. Every run of
    others becomes one space.
    """

    def __init__(self, texts: list[str], categories: str):
        joined = "".join(f" {text} " for text in texts)
        raw = np.frombuffer(joined.encode("utf-32-le"), np.uint32).astype(np.intp)
        table = np.bincount(raw).astype(np.uint32)
        for code in np.flatnonzero(table).tolist():
            stays = unicodedata.category(chr(code))[0] in categories
            table[code] = ord(chr(code).lower()[0]) if stays else SPACE
        folded = table.take(raw)
        self._raw_bounds = prefix_sums(
            np.array([len(text) + 2 for text in texts], np.int64)
        )
        solid = folded != SPACE
        kept = solid | np.roll(solid, 1)
        kept[self._raw_bounds[:-1]] = True
        self._origins = np.flatnonzero(kept)
        self.codes = folded.take(self._origins)
        self.bounds = np.searchsorted(self._origins, self._raw_bounds)

    def owners(self) -> np.ndarray:
        """The number of the text that each position belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))

    def origins(self, owners: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Where the positions lie in their original texts, in code points."""
        return self._origins[positions] - self._raw_bounds[owners] - 1


def hash_ngrams(codes: np.ndarray, size: int) -> np.ndarray:
    """A hash of each `size` consecutive codes. Only its high bits are well mixed."""
    count = max(0, len(codes) - size + 1)
    wide = codes.astype(np.uint64)
    hashes = np.full(count, size, np.uint64)
    for shift in range(size):
        hashes += wide[shift : shift + count]
        hashes *= GOLDEN_RATIO_64
    return hashes
