from statistics import mean

from guichet.llm.fingerprints import fingerprint, fingerprint_similarity
from tests.llm.corpora import replace_words, generate_text


def compute_similarities(spark, pairs) -> list[float]:
    pairs_df = spark.createDataFrame(pairs, "one string, other string")
    fingerprints_df = pairs_df.select(
        fingerprint("one").alias("one"), fingerprint("other").alias("other")
    )
    scores = fingerprints_df.select(
        fingerprint_similarity("one", "other"), fingerprint_similarity("other", "one")
    ).collect()
    assert all(forward == reverse for forward, reverse in scores)
    return [forward for forward, _ in scores]


def test_similarity_is_high_for_edited_texts_and_zero_for_unrelated_texts(spark):
    texts = [generate_text(n, n) for n in (60, 200, 700, 3000, 20_000)]
    assert compute_similarities(spark, [(text, text) for text in texts]) == [1.0] * len(
        texts
    )
    assert (
        min(
            compute_similarities(
                spark, [(text, replace_words(text, 1, 2)) for text in texts]
            )
        )
        > 0.7
    )
    assert (
        min(
            compute_similarities(spark, [(text, f"new start {text}") for text in texts])
        )
        > 0.8
    )
    assert (
        max(
            compute_similarities(
                spark, [(text, generate_text("x", len(text.split()))) for text in texts]
            )
        )
        == 0
    )


def test_suffix_affects_fingerprint_of_long_or_repetitive_text(spark):
    for text in (
        generate_text("long", 50_000),
        "ab" * 50_000,
        "a line that repeats\n" * 5000,
    ):
        assert (
            min(
                compute_similarities(spark, [(text, text + suffix) for suffix in "xyz"])
            )
            < 1
        )


def test_replacing_last_quarter_reduces_similarity_proportionally(spark):
    texts = [generate_text(n, 800)[:4090] for n in range(100)]
    pairs = [(text, text[:3068] + generate_text("end", 200)[:1022]) for text in texts]
    assert 0.7 < mean(compute_similarities(spark, pairs)) < 0.76


def test_only_signatures_of_the_same_block_size_are_compared(spark):
    cases = [
        ("8:ABCDEFGH:abcd", "8:ABCDEFGx:wxyz", 7 / 8),
        ("8:ABCDEFGH:abcde", "16:abcdx:zz", 4 / 5),
        ("8:ABCDEFGH:abcd", "16:ABCDEFGH:abcd", 0),
        ("8:ABCDEFGH:ABCDEFGH", "32:ABCDEFGH:ABCDEFGH", 0),
        ("8:ABCxEFGx:a", "8:ABCyEFGy:b", 0),
        ("1::", "1:A:A", 0),
        ("1::", "1::", 1),
        (None, "1::", None),
    ]
    pairs_df = spark.createDataFrame(
        [case[:2] for case in cases], "one string, other string"
    )
    assert pairs_df.select(fingerprint_similarity("one", "other")).collect() == [
        case[2:] for case in cases
    ]
