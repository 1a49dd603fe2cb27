"""Benchmark decontamination: find exact or fuzzy matches of evaluation items in documents.

The benchmark is split into passages, which are indexed in fixed-size blocks. Each block is
broadcast and matched against all documents, so the documents are never shuffled.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from guichet.llm.kernels import NormalisedTexts, apply_text_kernel, to_valid_utf8
from guichet.llm.qgrams import PassageIndex
from guichet.llm.rows import pack_rows, unpack_rows
from guichet.storage import Workspace

_LEAKS_SCHEMA = "array<struct<start: int, end: int, item_id: long, edits: int>>"
_ALPHANUMERIC_CATEGORIES = "LMN"


@dataclass(frozen=True)
class LeakRule:
    """Matching criteria for benchmark leaks.

    Texts are lowercased, and each run of punctuation and whitespace is collapsed to one space.
    An item longer than `passage_chars` is split into passages of that length with 50% overlap;
    any other item is a single passage. A document leaks an item if the edit distance between one
    of its substrings and a passage is at most `edit_percent` percent of the passage length. Items
    shorter than `min_chars`, such as "yes", are ignored because they do not indicate a leak.

    `q` only affects speed. `block_chars` caps the size of each broadcast index, which takes under
    50 bytes per character.
    """

    passage_chars: int = 100
    edit_percent: int = 10
    min_chars: int = 32
    q: int = 8
    block_chars: int = 2_000_000

    def __post_init__(self):
        if not 0 < self.min_chars <= self.passage_chars <= self.block_chars:
            raise ValueError(f"Impossible lengths: {self}")
        if self.q < 1 or not 0 <= self.edit_percent < 50:
            raise ValueError(f"Impossible settings: {self}")

    def budget(self, length: int) -> int:
        return length * self.edit_percent // 100

    def passages(self, item_text: str) -> list[np.ndarray]:
        codes = NormalisedTexts([item_text], _ALPHANUMERIC_CATEGORIES).codes[1:-1]
        if len(codes) < self.min_chars:
            return []
        last_start = max(0, len(codes) - self.passage_chars)
        starts = [*range(0, last_start, (self.passage_chars + 1) // 2), last_start]
        return [codes[start : start + self.passage_chars] for start in starts]

    def index(self, passages: list[np.ndarray]) -> PassageIndex:
        """Build a q-gram index, reducing q if the allowed edits could alter all of a passage's q-grams."""
        budgets = [self.budget(len(passage)) for passage in passages]
        q_limits = (
            len(passage) // (budget + 1) for passage, budget in zip(passages, budgets)
        )
        return PassageIndex(passages, budgets, min(self.q, *q_limits))


def find_leaks(
    documents: DataFrame, benchmark: DataFrame, rule: LeakRule = LeakRule()
) -> DataFrame:
    """Add or replace ``leaks``: the matches of `benchmark` (``item_id``, ``text``) in ``text``.

    Each leak has ``start`` and ``end`` offsets in code points, the ``item_id`` and the minimum
    ``edits`` across its passages. Leaks are sorted, and overlapping leaks of an item are merged.

    All rows are preserved and scanned in full. Null or empty text has no leaks, and an empty
    benchmark produces none. Null and empty items match nothing, and a null ``item_id`` is reported
    as null. Duplicate items count once, identical texts get identical leaks, and empty input
    returns an empty DataFrame.

    Each benchmark block costs one pass over the documents.
    """
    packed = pack_rows(documents, F.array().cast(_LEAKS_SCHEMA).alias("leaks"))
    previous_workspace = None
    for block_number, (item_ids, index) in enumerate(
        _build_passage_indexes(benchmark, rule)
    ):
        if block_number:
            workspace = Workspace(documents.sparkSession)
            packed = workspace.materialize(packed)
            if previous_workspace:
                previous_workspace.remove()
            previous_workspace = workspace
        block_leaks = apply_text_kernel(
            partial(_search_passages, item_ids=item_ids, index=index),
            _LEAKS_SCHEMA,
            "row.text",
        )
        packed = packed.withColumn("leaks", F.array_union("leaks", block_leaks))
    return unpack_rows(packed, leaks=F.sort_array("leaks"))


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, rule: LeakRule = LeakRule()
) -> DataFrame:
    """Drop the rows in which `find_leaks` detects a leak, leaving the rest unchanged."""
    annotated = find_leaks(pack_rows(documents, "text"), benchmark, rule)
    return unpack_rows(annotated.filter(F.size("leaks") == 0))


def _build_passage_indexes(
    benchmark: DataFrame, rule: LeakRule
) -> Iterator[tuple[tuple, PassageIndex]]:
    """Yield ``(item_ids, index)`` for each size-limited block, with one item ID per passage."""
    items = benchmark.select(
        F.col("item_id").cast("long"), to_valid_utf8("text")
    ).toLocalIterator()
    passages = (
        (item_id, passage) for item_id, text in items for passage in rule.passages(text)
    )
    while block := list(islice(passages, rule.block_chars // rule.passage_chars)):
        item_ids, codes = zip(*block)
        yield item_ids, rule.index(codes)


def _search_passages(texts: pa.Array, item_ids: tuple, index: PassageIndex) -> pa.Array:
    matches = index.search(NormalisedTexts(texts.to_pylist(), _ALPHANUMERIC_CATEGORIES))
    leaks_by_row = [[] for _ in range(len(texts))]
    latest_leaks = {}
    for row_idx, passage_idx, start, end, edits in sorted(
        matches, key=lambda match: match[2]
    ):
        item_id = item_ids[passage_idx]
        leak = latest_leaks.get((row_idx, item_id))
        if leak and start <= leak["end"]:
            leak.update(end=max(end, leak["end"]), edits=min(edits, leak["edits"]))
        else:
            leak = {"start": start, "end": end, "item_id": item_id, "edits": edits}
            latest_leaks[row_idx, item_id] = leak
            leaks_by_row[row_idx].append(leak)
    fields = {"start": "int32", "end": "int32", "item_id": "int64", "edits": "int32"}
    return pa.array(leaks_by_row, pa.list_(pa.struct(fields)))
