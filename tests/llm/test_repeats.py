import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from guichet.llm.recompression import anchored_stretches
from guichet.llm.repeats import remove_repeated_passages
from tests.costs import measured
from tests.llm.corpora import (
    values_ordered_by_id,
    documents,
    replace_words,
    generate_text,
)


def brute_force_repeats(texts: list[str], window: int) -> list[list[str]]:
    seen, results = set(), []
    for words in map(str.split, texts):
        removed_indices = set()
        for start in range(len(words) - window + 1):
            if (passage := tuple(words[start : start + window])) in seen:
                removed_indices.update(range(start, start + window))
            seen.add(passage)
        results.append(
            [word for index, word in enumerate(words) if index not in removed_indices]
        )
    return results


def anchors_by_window(texts: list[str], window: int) -> list[list[int]]:
    return [
        [span["anchor"] for span in spans for _ in range(span["windows"])]
        for spans in anchored_stretches(pa.array(texts), window).to_pylist()
    ]


WORDS = st.lists(st.sampled_from("aabcd"), max_size=60)


@settings(max_examples=500, deadline=None)
@given(WORDS, WORDS.filter(len), WORDS)
def test_anchor_depends_only_on_window_content(prefix, window, suffix):
    [[standalone_anchor]] = anchors_by_window([" ".join(window)], len(window))
    texts = [" ".join(suffix), " ".join(prefix + window + suffix), " ".join(prefix)]
    anchors_in_context = anchors_by_window(texts, len(window))[1]
    assert len(anchors_in_context) == len(prefix) + len(suffix) + 1
    assert anchors_in_context[len(prefix)] == standalone_anchor


def test_anchors_are_sparse_and_rarely_collide():
    [spans] = anchored_stretches(pa.array([generate_text(0, 20_000)]), 20).to_pylist()
    assert len({span["anchor"] for span in spans}) == len(spans) < 20_000 / 4


def test_anchored_spans_are_independent_of_batch_size(monkeypatch):
    texts = pa.array(
        [generate_text(0, 500), "too short", "x " * 100, generate_text(1, 300)]
    )
    expected = anchored_stretches(texts, 20)
    monkeypatch.setattr("guichet.llm.recompression._WINDOWS_AT_ONCE", 37)
    assert anchored_stretches(texts, 20) == expected


@pytest.mark.parametrize("window", [1, 6, 20, 50])
def test_passage_deduplication_matches_brute_force(spark, window):
    rng = random.Random(window)
    base = generate_text("base", 300)
    texts = [base, *(replace_words(base, seed, seed) for seed in range(8))]
    for length in (window - 1, window, window + 1):
        texts += [
            f"{generate_text((n, length), 9)} {generate_text(length, length)} {n}"
            for n in range(30)
        ]
    texts += [" ".join(rng.choices("aaaab", k=300)) for _ in range(10)]
    texts += [
        "z " * (window + 1),
        "p q " * 70,
        "r s t t " * 40,
        f"{generate_text('self', 60)} " * 3,
    ]
    rng.shuffle(texts)
    result = sorted(remove_repeated_passages(documents(spark, texts), window).collect())
    expected = brute_force_repeats(texts, window)
    assert [row.text.split() for row in result] == expected
    assert [row.n_words - row.n_removed for row in result] == list(map(len, expected))


def test_preserves_whitespace_around_removed_passage(spark):
    texts = ["a b c", "  first\n\na\tb  c\nlast é\n"]
    assert (
        values_ordered_by_id(
            remove_repeated_passages(documents(spark, texts), 3), "text"
        )[1]
        == "  first\n\nlast é\n"
    )


def test_full_and_partial_duplicates_with_edge_case_rows_match_brute_force(spark):
    full_text = generate_text("whole", 200)
    other_text = generate_text("other", 200)
    excerpt = " ".join(full_text.split()[70:130])
    distinct_rows = [
        (0, excerpt),
        (1, full_text),
        (2, None),
        (3, full_text),
        (4, other_text),
        (5, ""),
        (None, other_text),
    ]
    docs_df = spark.createDataFrame(
        [*distinct_rows, (4, other_text), (3, full_text)], "doc_id long, text string"
    )
    retained_words = brute_force_repeats([text or "" for _, text in distinct_rows], 20)
    expected = {
        doc_id: words for (doc_id, _), words in zip(distinct_rows, retained_words)
    }
    result = remove_repeated_passages(docs_df).collect()
    assert len(result) == 9
    assert all((row.text or "").split() == expected[row.doc_id] for row in result)
    assert [row.doc_id for row in result if row.text is None] == [2]


def test_long_repeated_passage_is_not_shuffled_once_per_anchor(spark):
    texts = [generate_text(n, 1000) for n in range(40)] * 2
    with measured(spark) as metrics:
        removed_counts = values_ordered_by_id(
            remove_repeated_passages(documents(spark, texts)), "n_removed"
        )
    assert removed_counts == [0] * 40 + [1000] * 40
    assert metrics["bytes_shuffled"] < 4 * sum(map(len, texts))
