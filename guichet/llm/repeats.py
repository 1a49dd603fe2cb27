"""Substring deduplication: remove every passage that occurs earlier in the corpus.

1. Recompression gives identical windows the same anchor, about one per six words. A window occurs
   at most as often as its anchor, so unique anchors rule out most of the text.
2. Spans with shared anchors are merged into passages, extracted and grouped by content. All but
   the first passage in each group are duplicates. If the group size equals the anchor frequency,
   its windows occur nowhere else and the first passage is kept in full.
3. In the remaining groups, mostly the ends of repeated passages, the individual windows of the
   first passage are grouped by content in the same way.

Hashes only generate candidates; matches are verified on the actual words. Each aggregation needs
only a minimum and a count, so even a passage shared by a third of the corpus is reduced to one row
per task before the shuffle. Rows with a hot anchor are never all shuffled to a single task.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from guichet.llm.corpus import words
from guichet.llm.kernels import SPACE, apply_text_kernel, to_valid_utf8, to_struct_array
from guichet.llm.recompression import SPANS_SCHEMA, anchored_stretches
from guichet.llm.rows import (
    KEY,
    document_key,
    sort_merge_join,
    pack_rows,
    get_distinct_texts,
    unpack_rows,
)
from guichet.llm.skew import HotKeys
from guichet.session import shuffle_partitions
from guichet.storage import Workspace, materialize, scratch_scope

WINDOW_WORDS = 20


def remove_repeated_passages(
    documents: DataFrame, window: int = WINDOW_WORDS
) -> DataFrame:
    """Remove every word covered by a sequence of `window` words that also starts earlier.

    Earlier means a smaller ``doc_id``, or a smaller position in the same document, always relative
    to the input. All rows are preserved: ``text`` is replaced, and ``n_words`` (the original count)
    and ``n_removed`` are added or replaced. Words are removed with their trailing whitespace; all
    other formatting is preserved.

    A null text stays null and has no words. Texts are never truncated. Rows with the same ID and
    text count as one document and get the same result. Different texts with the same ID are ordered
    by hash, and null IDs sort last. Empty input produces empty output.
    """
    if window < 1:
        raise ValueError("A window has at least one word")
    output_workspace = Workspace(documents.sparkSession)
    with scratch_scope():
        excerpts = _find_candidate_excerpts(documents, window)
        candidates = excerpts.select(*KEY, "start", "windows", F.lit(1).alias("sign"))
        first_occurrences = _find_first_occurrences(excerpts, window).withColumn(
            "sign", F.lit(-1)
        )
        marks = F.collect_set(F.struct("start", "windows", "sign")).alias("marks")
        document_marks = output_workspace.materialize(
            candidates.unionByName(first_occurrences).groupBy(*KEY).agg(marks)
        )
    joined = sort_merge_join(
        pack_rows(documents, *document_key()), document_marks, KEY, "left"
    )
    schema = "text string, n_words long, n_removed long"
    stripped = apply_text_kernel(
        partial(_strip_repeats_batch, window=window), schema, "row.text", "marks"
    )
    return unpack_rows(
        joined.select("row", stripped.alias("cut")),
        text=F.when(F.isnotnull("row.text"), F.col("cut.text")),
        n_words="cut.n_words",
        n_removed="cut.n_removed",
    )


def _find_candidate_excerpts(documents: DataFrame, window: int) -> DataFrame:
    """Find passages whose anchors have multiple ``occurrences``, with their text as ``excerpt``."""
    output_workspace = Workspace(documents.sparkSession)
    with scratch_scope():
        keyed = documents.select(*document_key(), "text")
        spans = materialize(
            keyed.select(*KEY, F.inline(_extract_anchored_spans("text", window)))
        )
        sorted_spans = F.sort_array(
            F.collect_set(F.struct("start", "windows", "occurrences"))
        )
        shared_spans = (
            HotKeys(spans, "anchor")
            .with_count(spans, "occurrences")
            .filter("occurrences > 1")
            .groupBy(*KEY)
            .agg(sorted_spans.alias("stretches"))
        )
        candidates = materialize(_merge_adjacent_spans(shared_spans))
        return output_workspace.materialize(
            sort_merge_join(get_distinct_texts(documents), candidates, KEY)
            .select(*KEY, "passages", words(to_valid_utf8("text")).alias("words"))
            .select(*KEY, "words", F.inline("passages"))
            .select(*KEY, "start", "windows", "occurrences", _extract_excerpt(window))
        )


def _merge_adjacent_spans(shared_spans: DataFrame) -> DataFrame:
    """Merge each document's adjacent ``stretches`` with equal anchor frequency into ``passages``.

    Adjacent spans overlap by almost a window, so merging them greatly reduces the shuffle size.
    Spans next to a break are not merged, because they include words that may differ between copies.
    The choice of boundaries affects only performance, never the result.
    """
    spans = F.col("stretches")

    def is_break(index: Column) -> Column:
        previous = F.get(spans, index - 1)
        current = F.get(spans, index)
        is_adjacent = previous.start + previous.windows == current.start
        return ~(
            is_adjacent & (previous.occurrences == current.occurrences)
        ).eqNullSafe(True)

    def is_boundary(index: Column) -> Column:
        return is_break(index - 1) | is_break(index) | is_break(index + 1)

    def build_passage(start_index: Column, end_index: Column) -> Column:
        first = spans[start_index]
        last = spans[end_index - 1]
        return first.withField("windows", last.start + last.windows - first.start)

    boundaries = F.filter(F.sequence(F.lit(0), F.size(spans)), is_boundary)
    starts, ends = (F.slice("cuts", first, F.size("cuts") - 1) for first in (1, 2))
    passages = F.zip_with(starts, ends, build_passage).alias("passages")
    return shared_spans.withColumn("cuts", boundaries).select(*KEY, passages)


def _find_first_occurrences(excerpts: DataFrame, window: int) -> DataFrame:
    """Return `KEY`, ``start`` and ``windows`` for excerpt windows with no earlier occurrence."""
    distinct = materialize(
        _keep_earliest(excerpts, "excerpt", "windows", "occurrences")
    )
    resolved = distinct.filter("copies = occurrences").select(*KEY, "start", "windows")
    unresolved = materialize(
        _split_into_spans(distinct.filter("copies < occurrences"), window)
    )
    hot_spans, other_spans = HotKeys(unresolved, "anchor").split(unresolved)
    # Identical windows share an anchor, so this co-locates them without shuffling every window.
    by_anchor = other_spans.repartition(
        shuffle_partitions(other_spans.sparkSession), "anchor"
    )
    first_windows = _deduplicate_windows(by_anchor, window).unionByName(
        _deduplicate_windows(hot_spans, window)
    )
    return resolved.unionByName(first_windows)


def _split_into_spans(excerpts: DataFrame, window: int) -> DataFrame:
    """Split excerpts into spans, each with its own ``anchor`` and ``excerpt``."""
    spans = F.inline(_extract_anchored_spans("excerpt", window))
    start = (F.col("offset") + F.col("start")).alias("start")
    return (
        excerpts.withColumn("words", F.split("excerpt", " "))
        .select(*KEY, F.col("start").alias("offset"), "words", spans)
        .select(*KEY, start, "windows", "anchor", _extract_excerpt(window))
    )


def _deduplicate_windows(spans: DataFrame, window: int) -> DataFrame:
    """Return the earliest position of each distinct window in the spans."""
    exploded_windows = (
        _keep_earliest(spans, "anchor", "windows", "excerpt")
        .withColumn("words", F.split("excerpt", " "))
        .withColumn("shift", F.explode(F.sequence(F.lit(0), F.col("windows") - 1)))
        .select(
            *KEY,
            "anchor",
            (F.col("start") + F.col("shift")).alias("start"),
            F.array_join(F.slice("words", F.col("shift") + 1, window), " ").alias(
                "excerpt"
            ),
        )
    )
    first_windows = _keep_earliest(exploded_windows, "anchor", "excerpt")
    return first_windows.select(*KEY, "start", F.lit(1).alias("windows"))


def _keep_earliest(excerpts: DataFrame, *group_cols: str) -> DataFrame:
    first_position = F.min(F.struct(*KEY, "start")).alias("place")
    groups = excerpts.groupBy(*group_cols).agg(
        first_position, F.count("*").alias("copies")
    )
    return groups.select(*group_cols, "copies", "place.*")


def _extract_anchored_spans(text: str, window: int) -> Column:
    return apply_text_kernel(
        partial(anchored_stretches, window=window), SPANS_SCHEMA, text
    )


def _extract_excerpt(window: int) -> Column:
    span_words = F.slice("words", F.col("start") + 1, F.col("windows") + window - 1)
    return F.array_join(span_words, " ").alias("excerpt")


def _strip_repeats_batch(texts: pa.Array, marks: pa.Array, window: int) -> pa.Array:
    encoded_texts = texts.cast(pa.binary()).to_pylist()
    stripped, n_words, n_removed = zip(
        *map(partial(_strip_repeats, window=window), encoded_texts, marks)
    )
    return to_struct_array(
        text=pa.array(stripped, pa.string()), n_words=n_words, n_removed=n_removed
    )


def _strip_repeats(
    data: bytes, marks: pa.ListScalar, window: int
) -> tuple[bytes, int, int]:
    """Strip duplicate windows and return the remaining text, word count and removed word count.

    A window is a duplicate if the signs of the marks covering it sum to 1.
    """
    codes = np.frombuffer(b" " + data, np.uint8)
    is_whitespace = (codes == SPACE) | ((codes >= ord("\t")) & (codes <= ord("\r")))
    word_starts = np.flatnonzero(is_whitespace[:-1] & ~is_whitespace[1:])
    n_words = len(word_starts)
    if not marks.is_valid:
        return data, n_words, 0
    starts, windows, signs = (field.to_numpy() for field in marks.values.flatten())
    deltas = np.bincount(starts, signs, n_words + 1) - np.bincount(
        starts + windows, signs, n_words + 1
    )
    last_repeat_start = np.where(
        deltas.cumsum()[:n_words] > 0, np.arange(n_words), -window
    )
    is_removed = np.arange(n_words) - np.maximum.accumulate(last_repeat_start) < window
    lengths = np.diff(word_starts, prepend=0, append=len(data))
    stripped = codes[1:][np.repeat(np.append(True, ~is_removed), lengths)]
    return stripped.tobytes(), n_words, int(is_removed.sum())
