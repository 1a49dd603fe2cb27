"""Language identification with bit-sliced Bloom filters of character n-grams.

Each language has a Bloom filter of its characteristic n-grams. The filters share hash functions
and each uses one bit of every cell, so the AND of an n-gram's cells is a bitmask of all languages
that contain it. A text is assigned the language with the most hits, after correcting for each
filter's false positive rate.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from guichet.llm.kernels import (
    NormalisedTexts,
    hash_ngrams,
    mix64,
    apply_text_kernel,
    to_valid_utf8,
    slice_by_bytes,
    to_struct_array,
)
from guichet.llm.rows import pack_rows, unpack_rows
from guichet.storage import materialize, scratch_scope

UNDETERMINED = "und"
MIN_SCORE = 0.25

NGRAM_SIZES = (2, 3, 5)
# A model uses 2 MiB per eight languages, so this caps it at 64 MiB.
MAX_LANGUAGES = 256
_CELL_BITS = 21
_NUM_PROBES = 3

_LETTER_CATEGORIES = "LM"
_COUNT_SLICE_BYTES = 2**20
_GRAMS_AT_ONCE = 2**21


@dataclass(frozen=True)
class LanguageFilters:
    """Bit-sliced Bloom filters, with one row of `cells` per eight languages.

    `languages` is sorted by amount of training text, descending.
    """

    languages: list[str]
    cells: np.ndarray
    false_positive_rates: np.ndarray

    def coverage(self, texts: list[str]) -> np.ndarray:
        """Estimate each text's n-gram hit rate per language, corrected for false positives."""
        hits = np.zeros((len(texts), len(self.cells), 8))
        ngram_counts = np.zeros((len(texts), 1))
        bits = np.unpackbits(
            np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
        )
        for hashes, text_ids in _iter_ngram_hashes(texts):
            probes = [
                hashes >> (probe * _CELL_BITS) & 2**_CELL_BITS - 1
                for probe in range(_NUM_PROBES)
            ]
            for row, cells in enumerate(self.cells):
                masks = np.bitwise_and.reduce([cells.take(probe) for probe in probes])
                mask_counts = np.bincount(
                    text_ids * 256 + masks, minlength=len(texts) * 256
                )
                mask_counts = mask_counts.reshape(-1, 256).astype(float)
                hits[:, row] += mask_counts @ bits
            ngram_counts += mask_counts.sum(axis=1, keepdims=True)
        hit_rates = hits.reshape(len(texts), -1)[:, : len(self.languages)] / np.maximum(
            ngram_counts, 1
        )
        fp_rates = self.false_positive_rates
        return np.clip((hit_rates - fp_rates) / (1 - fp_rates), 0, 1)


def train_language_filters(
    labelled_df: DataFrame, min_freq: float = 1e-6, max_freq_ratio: float = 3.0
) -> LanguageFilters:
    """Build the filters from all rows with a non-null ``lang`` and a letter in ``text``.

    An n-gram is added to a language's filter if its relative frequency is at least `min_freq` and
    it is not `max_freq_ratio` times as frequent in another language. The first condition bounds
    the filter's load regardless of corpus size; the second excludes foreign quotations and
    mislabelled text. Rows are not deduplicated, so every occurrence counts.
    """
    valid_df = labelled_df.select("lang", to_valid_utf8("text").alias("text"))
    valid_df = valid_df.filter(F.isnotnull("lang") & F.col("text").rlike(r"\p{L}"))
    with scratch_scope():
        partial_df = valid_df.mapInArrow(
            _count_ngrams, "lang string, gram long, n long"
        )
        counts_df = materialize(
            partial_df.groupBy("lang", "gram").agg(F.sum("n").alias("n"))
        )
        totals = counts_df.groupBy("lang").agg(F.sum("n").alias("n"))
        totals = dict(totals.orderBy(F.desc("n"), "lang").take(MAX_LANGUAGES + 1))
        if len(totals) > MAX_LANGUAGES:
            raise ValueError(f"The labels name more than {MAX_LANGUAGES} languages")
        cells = np.zeros((-(-len(totals) // 8), 2**_CELL_BITS), np.uint8)
        if totals:
            bitmasks = _build_filter_bitmasks(
                counts_df, totals, min_freq, max_freq_ratio
            ).toArrow()
            cells.reshape(-1).view("<i8")[bitmasks["word"].to_numpy()] = bitmasks[
                "bits"
            ].to_numpy()
    fill_ratios = [
        np.mean(cells[index // 8] >> index % 8 & 1) for index in range(len(totals))
    ]
    return LanguageFilters(list(totals), cells, np.array(fill_ratios) ** _NUM_PROBES)


def identify_languages(documents_df: DataFrame, filters: LanguageFilters) -> DataFrame:
    """Add or replace ``lang_pred`` and ``score`` based only on the full ``text``, keeping all rows.

    The score, from 0 to 1, is the fraction of the text's n-grams found in the predicted language.
    Ties go to the language with more training text. Null texts and texts without letters are
    `UNDETERMINED` with score 0, as are all texts if the model has no languages. The output is
    deterministic, and an empty input returns an empty DataFrame.
    """

    def predict_batch(texts: pa.Array) -> pa.Array:
        coverage = filters.coverage(texts.to_pylist())
        labels = pa.array(filters.languages).take(coverage.argmax(axis=1))
        has_letter = pc.match_substring_regex(texts, r"\pL")
        return to_struct_array(
            lang=pc.if_else(has_letter, labels, UNDETERMINED),
            score=pc.if_else(has_letter, coverage.max(axis=1), 0.0),
        )

    if filters.languages:
        prediction = apply_text_kernel(
            predict_batch, "lang string, score double", "text"
        )
    else:
        prediction = F.struct(
            F.lit(UNDETERMINED).alias("lang"), F.lit(0.0).alias("score")
        )
    packed_df = pack_rows(documents_df, prediction.alias("found"))
    return unpack_rows(packed_df, lang_pred="found.lang", score="found.score")


def filter_known_languages(
    documents_df: DataFrame, filters: LanguageFilters, min_score: float = MIN_SCORE
) -> DataFrame:
    """Return, unchanged, the rows with an identified language scoring at least `min_score`."""
    predictions_df = identify_languages(pack_rows(documents_df, "text"), filters)
    is_known = (F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= min_score)
    return unpack_rows(predictions_df.filter(is_known))


def _iter_ngram_hashes(texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield n-gram hashes and their source text indices in chunks of bounded size."""
    normalised = NormalisedTexts(texts, _LETTER_CATEGORIES)
    all_text_ids = normalised.owners()
    for start, size in product(
        range(0, len(all_text_ids), _GRAMS_AT_ONCE), NGRAM_SIZES
    ):
        chunk = slice(start, start + _GRAMS_AT_ONCE + size - 1)
        hashes = hash_ngrams(normalised.codes[chunk], size)
        text_ids = all_text_ids[chunk]
        in_same_text = text_ids[: len(hashes)] == text_ids[size - 1 :]
        yield mix64(hashes[in_same_text]).view(np.int64), text_ids[: len(hashes)][
            in_same_text
        ]


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for language in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], language))
            for rows in slice_by_bytes(texts, _COUNT_SLICE_BYTES):
                for hashes, _ in _iter_ngram_hashes(texts[rows].to_pylist()):
                    unique_hashes, counts = np.unique(hashes, return_counts=True)
                    labels = pa.repeat(language, len(unique_hashes))
                    yield pa.record_batch(
                        {"lang": labels, "gram": unique_hashes, "n": counts}
                    )


def _build_filter_bitmasks(
    counts_df: DataFrame, totals: dict[str, int], min_freq: float, max_freq_ratio: float
) -> DataFrame:
    """Return the index (``word``) and bitmask (``bits``) of each non-zero 64-bit filter word."""
    lang_index = (F.array_position(F.lit(list(totals)), F.col("lang")) - 1).cast("int")
    frequency = (
        F.col("n") / F.lit([float(total) for total in totals.values()])[lang_index]
    )
    probes = [F.shiftright("gram", probe * _CELL_BITS) for probe in range(_NUM_PROBES)]
    cell_index = F.expr(
        f"(language div 8) * {2**_CELL_BITS} + pmod(probe, {2**_CELL_BITS})"
    )
    return (
        counts_df.select("gram", lang_index.alias("language"), frequency.alias("share"))
        .filter(F.col("share") >= min_freq)
        .withColumn("highest", F.max("share").over(Window.partitionBy("gram")))
        .filter(F.col("share") * max_freq_ratio > F.col("highest"))
        .select("language", F.explode(F.array(*probes)).alias("probe"))
        .withColumn("cell", cell_index)
        .groupBy(F.expr("cell div 8").alias("word"))
        .agg(
            F.expr("bit_or(shiftleft(1L, int(cell % 8 * 8 + language % 8)))").alias(
                "bits"
            )
        )
    )
