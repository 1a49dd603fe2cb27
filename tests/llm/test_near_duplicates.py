import random
from itertools import combinations, pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F

from guichet.llm import near_duplicates
from guichet.llm.components import connected_components
from guichet.llm.near_duplicates import drop_near_duplicates, group_near_duplicates
from guichet.llm.sketches import EMPTY_BIN, SimilarityConfig, compute_minhash_signatures
from tests.llm.corpora import (
    values_ordered_by_id,
    documents,
    replace_words,
    generate_text,
)


class SingleBucketHasher(SimilarityConfig):
    """Simulate worst-case LSH banding by hashing all documents to a single bucket."""

    def summary(self, text):
        return (
            super().summary(text).withField("buckets", F.array(F.lit(0).cast("long")))
        )


def brute_force_clusters(texts: list[str], shingle_size: int) -> list[tuple[int, int]]:
    shingle_sets = [
        {
            tuple(words[n : n + shingle_size])
            for n in range(max(len(words) - shingle_size + 1, bool(words)))
        }
        for words in (text.encode().lower().split() for text in texts)
    ]
    labels = list(range(len(shingle_sets)))
    for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2):
        if left and 100 * len(left & right) >= 80 * len(left | right):
            low, high = sorted([labels[i], labels[j]])
            labels = [low if label == high else label for label in labels]
    return list(zip(map(len, shingle_sets), labels))


def make_near_duplicate_texts() -> list[str]:
    """Build duplicates, edits above and below the threshold, an overlapping chain and templated texts."""
    base = generate_text("base", 120)
    chain = generate_text("chain", 400).split()
    template = generate_text("template", 40)
    texts = [
        base,
        base.upper(),
        *(replace_words(base, seed, seed % 12) for seed in range(90)),
    ]
    texts += [" ".join(chain[start : start + 100]) for start in range(0, 300, 9)]
    texts += [f"{template} {generate_text(seed, 3 + seed % 20)}" for seed in range(60)]
    texts += [
        "a b c d e",
        "a b c d e f",
        "one",
        "ONE",
        "É",
        "é",
        "",
        "",
        "x x x x x x x",
        "x x",
    ]
    random.Random(0).shuffle(texts)
    return texts


@pytest.mark.parametrize(
    "similarity",
    [SimilarityConfig(2), SimilarityConfig(5), SingleBucketHasher(2)],
    ids=repr,
)
def test_clusters_match_brute_force(spark, monkeypatch, similarity):
    monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", 1500)
    texts = make_near_duplicate_texts()
    result = sorted(
        group_near_duplicates(documents(spark, texts), similarity).collect()
    )
    expected = brute_force_clusters(texts, similarity.shingle_words)
    assert [(row.n_shingles, row.component_id) for row in result] == expected
    assert all(row.kept == (row.doc_id == row.component_id) for row in result)


def test_keeps_one_document_per_large_cluster(spark):
    base = generate_text("base", 300)
    texts = [
        text
        for n in range(500)
        for text in (replace_words(base, n, 2), "same", generate_text(n, 30))
    ]
    retained_ids = values_ordered_by_id(
        drop_near_duplicates(documents(spark, texts)), "doc_id"
    )
    assert retained_ids == [0, 1, *range(2, 1500, 3)]


def test_variants_and_templated_texts_skip_blockwise_comparison(spark, monkeypatch):
    original_links_between = near_duplicates._links_between
    candidate_counts = []

    def links_between_spy(candidates_df, *args):
        candidate_counts.append(candidates_df.count())
        return original_links_between(candidates_df, *args)

    monkeypatch.setattr(near_duplicates, "_links_between", links_between_spy)
    base = generate_text("base", 200)
    template = generate_text("template", 60)
    # Each variant is a near duplicate of the base, which comes last, but not of any other variant.
    texts = [*(replace_words(base, seed, 9) for seed in range(600)), base]
    texts += [f"{template} {generate_text(seed, 12)}" for seed in range(600)]
    clusters_df = group_near_duplicates(documents(spark, texts), SimilarityConfig(2))
    assert values_ordered_by_id(clusters_df, "component_id") == [0] * 601 + list(
        range(601, 1201)
    )
    assert candidate_counts == [0]


@pytest.mark.parametrize("union", [5, 100, 5000])
def test_minhash_signatures_have_no_empty_bins_and_estimate_jaccard(union):
    rng = np.random.default_rng(union)
    jaccard_estimates = []
    for _ in range(100):
        elements = rng.integers(0, 2**64, union, np.uint64)
        combined = np.concatenate([elements, elements[: union * 4 // 5]])
        full_signature, subset_signature = compute_minhash_signatures(
            combined, np.array([0, union, len(combined)]), 256
        )
        assert EMPTY_BIN not in full_signature and EMPTY_BIN not in subset_signature
        jaccard_estimates.append(np.mean(full_signature == subset_signature))
    assert np.mean(jaccard_estimates) == pytest.approx(0.8, abs=0.01)
    assert np.std(jaccard_estimates) < 1.2 * (0.8 * 0.2 / 256) ** 0.5


def test_long_shuffled_path_forms_one_connected_component(spark):
    path = random.Random(0).sample(range(60), 60)
    edges_df = spark.createDataFrame(
        [*pairwise(path), (100, 101), (7, 7)], "one long, other long"
    )
    expected = {101: 100} | dict.fromkeys(range(1, 60), 0)
    assert dict(connected_components(edges_df).collect()) == expected
