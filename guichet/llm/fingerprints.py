"""Document fingerprints using context-triggered piecewise hashing (Kornblum, 2006).

A rolling hash over the last few bytes determines the chunk boundaries, and each chunk contributes
one character to a signature. An edit changes only the characters of the affected chunks, so
similar texts have signatures with a small edit distance.
"""

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from guichet.llm.kernels import RangeHashes, apply_text_kernel
from guichet.llm.rows import pack_rows, unpack_rows

CONTEXT_BYTES = 7
SIGNATURE_LENGTH = 64
# Without a common substring of this length, any similarity between signatures is coincidental.
COMMON_RUN = 4

# The Base64 alphabet.
_SYMBOLS = np.frombuffer(
    f"{string.ascii_uppercase}{string.ascii_lowercase}{string.digits}+/".encode(),
    np.uint8,
)


def with_fingerprints(documents: DataFrame) -> DataFrame:
    """Add or replace the ``fingerprint`` column by applying `fingerprint` to the full ``text``.

    All rows and other columns are preserved, including nulls. Identical texts get identical
    fingerprints, null text is treated as empty, and empty input returns an empty DataFrame.
    """
    return unpack_rows(
        pack_rows(documents, fingerprint("text").alias("found")), fingerprint="found"
    )


def fingerprint(text: Column | str) -> Column:
    """Hash the full text to ``<block size>:<signature>:<signature at twice the block size>``.

    The block size is the mean chunk length in bytes. It grows with the text, so that each of the
    two signatures has at most 64 chunks. Null and empty texts return ``1::``.
    """
    return apply_text_kernel(_fingerprint_batch, "string", text)


def fingerprint_similarity(left: Column | str, right: Column | str) -> Column:
    """Score the similarity of two fingerprints from 0 to 1, returning null if either is null.

    Identical fingerprints score 1. Otherwise the score is one minus the normalised edit distance
    of the closest signatures with the same block size, or 0 if there is no such pair.
    """
    left_parts = F.split(left, ":")
    right_parts = F.split(right, ":")
    ratio = left_parts[0].cast("long") / right_parts[0].cast("long")
    return (
        F.when(left_parts == right_parts, 1.0)
        .when(
            ratio == 1,
            F.greatest(
                _signature_similarity(left_parts[1], right_parts[1]),
                _signature_similarity(left_parts[2], right_parts[2]),
            ),
        )
        .when(ratio == 2, _signature_similarity(left_parts[1], right_parts[2]))
        .when(ratio == 0.5, _signature_similarity(left_parts[2], right_parts[1]))
        .when(ratio.isNotNull(), 0.0)
    )


def _signature_similarity(left: Column, right: Column) -> Column:
    has_common_substring = F.concat_ws(":", left, right).rlike(
        f"([^:]{{{COMMON_RUN}}})[^:]*+:.*?\\1"
    )
    max_length = F.greatest(F.length(left), F.length(right))
    return F.when(
        has_common_substring, 1 - F.levenshtein(left, right) / max_length
    ).otherwise(0.0)


def _fingerprint_batch(texts: pa.Array) -> pa.Array:
    return pa.array(
        map(_compute_fingerprint, texts.cast(pa.binary()).to_pylist()), pa.string()
    )


def _compute_fingerprint(data: bytes) -> str:
    padding = CONTEXT_BYTES - 1
    hashes = RangeHashes(np.frombuffer(bytes(padding) + data, np.uint8) + np.uint64(1))
    rolling_hashes = hashes.between(slice(0, len(data)), slice(CONTEXT_BYTES, None))

    def find_boundaries(block_size: int) -> np.ndarray:
        return (
            np.flatnonzero((rolling_hashes[:-1] & np.uint64(block_size - 1)) == 0) + 1
        )

    def build_signature(block_size: int) -> str:
        """Encode each chunk's hash as one character.

        Periodic text can have too many boundaries at any useful block size, so the last chunk
        covers the remainder.
        """
        bounds = (
            np.concatenate(
                [[0], find_boundaries(block_size)[: SIGNATURE_LENGTH - 1], [len(data)]]
            )
            + padding
        )
        chunk_hashes = hashes.between(bounds[:-1], bounds[1:])
        return _SYMBOLS[chunk_hashes % len(_SYMBOLS)].tobytes().decode() if data else ""

    block_size = 1 << (max(0, len(data) - 1) // SIGNATURE_LENGTH).bit_length()
    while block_size > 1 and len(find_boundaries(block_size)) < SIGNATURE_LENGTH // 2:
        block_size //= 2
    while (
        len(find_boundaries(block_size)) >= SIGNATURE_LENGTH
        and len(find_boundaries(2 * block_size)) >= SIGNATURE_LENGTH // 4
    ):
        block_size *= 2
    return (
        f"{block_size}:{build_signature(block_size)}:{build_signature(2 * block_size)}"
    )
