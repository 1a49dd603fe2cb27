import random
import re

import pytest

from guichet.llm import qgrams
from guichet.llm.corpus import Corpus
from guichet.llm.decontamination import LeakRule, drop_contaminated, find_leaks
from guichet.llm.kernels import NormalisedTexts
from guichet.llm.queries import benchmark_leaks
from tests.llm.corpora import (
    values_ordered_by_id,
    documents,
    replace_words,
    generate_text,
)


def benchmark(spark, items):
    return documents(spark, items).toDF("item_id", "text")


def substring_edit_distance(passage: str, text: str) -> int:
    """Compute the minimum edit distance to any substring of `text`, using the full DP table."""
    row = [0] * (len(text) + 1)
    for i, passage_char in enumerate(passage, 1):
        prev_row, row = row, [i]
        for j, text_char in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (text_char != passage_char),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return min(row)


def apply_random_edits(text: str, rng: random.Random, n_edits: int) -> str:
    edit_ops = rng.choice(
        [[(0, "x")], [(1, "")], [(1, "x")], [(0, "x"), (1, ""), (1, "x")]]
    )
    for _ in range(n_edits):
        position, (n_deleted, inserted) = rng.randrange(len(text)), rng.choice(edit_ops)
        text = text[:position] + inserted + text[position + n_deleted :]
    return text


@pytest.mark.parametrize("at_once", [7, 2**20])
@pytest.mark.parametrize(
    "rule", [LeakRule(), LeakRule(edit_percent=20)], ids=["10%", "20%"]
)
def test_qgram_search_matches_full_alignment(monkeypatch, rule, at_once):
    monkeypatch.setattr(qgrams, "_HITS_AT_ONCE", 40 * at_once)
    monkeypatch.setattr(qgrams, "_REGIONS_AT_ONCE", at_once)
    rng = random.Random(0)
    items = [generate_text(n, 40)[:n].strip() for n in (33, 41, 70, 100)] + ["ab" * 25]
    texts = [
        generate_text(n, n % 3)
        + apply_random_edits(item, rng, rule.budget(len(item)) + n % 5 - 1)
        + " z" * (n % 2)
        for item in items
        for n in range(20)
    ]
    texts = [
        " ".join(text.split()) for text in [*texts, items[3][:50], items[3][50:], ""]
    ]
    index = rule.index([rule.passages(item)[0] for item in items])
    actual = {}
    for text_id, item_id, _, _, distance in index.search(NormalisedTexts(texts, "LMN")):
        actual[text_id, item_id] = min(
            distance, actual.get((text_id, item_id), distance)
        )
    expected = {
        (text_id, item_id): distance
        for text_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
        if (distance := substring_edit_distance(item, text)) <= rule.budget(len(item))
    }
    assert actual == expected
    assert 30 < len(expected) < 100


@pytest.mark.parametrize(
    "rule", [LeakRule(), LeakRule(block_chars=700)], ids=["whole", "blocks"]
)
def test_locates_fuzzy_and_partial_matches(spark, rule):
    short_item = generate_text("short", 12, "lé")
    long_item = generate_text("long", 150)
    texts = [
        f"😀 -- {short_item}",
        re.sub(" ", ",\n ", short_item.upper()),
        f"{generate_text(1, 50)} {replace_words(long_item, 1, 8)} {generate_text(2, 50)}",
        f"{generate_text(3, 50)} {long_item[333:490]}",
        f"{short_item} {generate_text(4, 50)} {short_item}",
        f"yes {generate_text(5, 500)} {long_item[:45]}",
    ]
    docs = documents(spark, texts)
    items = benchmark(spark, [short_item, long_item, "Yes."])
    leaks = values_ordered_by_id(find_leaks(docs, items, rule), "leaks")
    assert [{leak.item_id for leak in doc_leaks} for doc_leaks in leaks] == [
        {0},
        {0},
        {1},
        {1},
        {0},
        set(),
    ]
    assert leaks[0] == [(5, len(texts[0]), 0, 0)]
    assert [texts[4][leak.start : leak.end] for leak in leaks[4]] == [
        short_item,
        short_item,
    ]
    assert drop_contaminated(docs, items, rule).collect() == [(5, texts[5])]


def test_empty_benchmark_returns_no_leaks(spark):
    assert values_ordered_by_id(
        find_leaks(documents(spark, ["text"]), benchmark(spark, [])), "leaks"
    ) == [[]]


def test_flags_all_exact_matches_and_few_other_documents(spark, recorded_data):
    corpus = Corpus(spark, recorded_data)
    items = [row.text for row in corpus.benchmark().collect()]
    docs = corpus.documents().collect()
    exact_match_ids = {
        row.doc_id for row in docs if any(item in row.text for item in items)
    }
    flagged_ids = set(
        values_ordered_by_id(
            benchmark_leaks(spark, recorded_data).filter("contaminated"), "doc_id"
        )
    )
    assert exact_match_ids and exact_match_ids <= flagged_ids
    assert len(flagged_ids - exact_match_ids) < 0.01 * len(docs)
