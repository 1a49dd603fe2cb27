import random
import string

import numpy as np
import pytest
from pyspark.sql import functions as F

from guichet.llm.corpus import Corpus
from guichet.llm.languages import (
    LanguageFilters,
    identify_languages,
    filter_known_languages,
    train_language_filters,
)
from guichet.llm.queries import document_languages
from tests.llm.corpora import SYLLABLES, values_ordered_by_id, documents, generate_text


def labelled(spark, rows):
    return spark.createDataFrame(rows, "text string, lang string")


@pytest.fixture(scope="module")
def filters(spark):
    """Train language filters on texts that each include some words from the first language."""
    rows = [
        (f"{generate_text(n, 200, language)} {generate_text(n, 15)}", language)
        for language in SYLLABLES
        for n in range(20)
    ]
    return train_language_filters(labelled(spark, rows))


def test_held_out_predictions_are_accurate_without_label_leakage(
    spark, recorded_data, tmp_path
):
    docs_df = Corpus(spark, recorded_data).documents()
    result_df = document_languages(spark, recorded_data)
    joined_df = result_df.join(docs_df, "doc_id")
    held_out = joined_df.filter("held_out").collect()
    assert np.mean([row.lang_pred == row.lang for row in held_out]) > 0.98
    assert all(0 <= row.score <= 1 for row in held_out)
    mislabeled_df = joined_df.withColumn(
        "lang", F.expr("if(held_out, 'xx', lang)")
    ).select(*docs_df.columns)
    mislabeled_df.write.parquet(str(tmp_path / "documents.parquet"))
    assert sorted(document_languages(spark, str(tmp_path)).collect()) == sorted(
        result_df.collect()
    )


def test_identifies_short_uppercase_texts_and_dominant_language_of_long_text(
    spark, filters
):
    texts = [generate_text("new", 3, language).upper() + "!!" for language in SYLLABLES]
    texts.append(f"{generate_text(1, 5000, 'zu')} {generate_text(2, 20_000, 'lé')}")
    predictions = values_ordered_by_id(
        identify_languages(documents(spark, texts), filters), "lang_pred"
    )
    assert predictions == [*SYLLABLES, "lé"]


def test_coverage_is_independent_of_other_texts_and_ngram_batch_size(
    filters, monkeypatch
):
    texts = [generate_text(0, 100), "", "a", generate_text(1, 50, "zu")]
    per_text_coverage = np.vstack([filters.coverage([text]) for text in texts])
    monkeypatch.setattr("guichet.llm.languages._GRAMS_AT_ONCE", 37)
    assert np.array_equal(filters.coverage(texts), per_text_coverage)


def test_gibberish_and_unknown_scripts_are_rejected(spark, filters):
    gibberish = "".join(random.Random(0).choices(string.ascii_letters + "  ", k=500))
    texts = [
        generate_text(1, 40, "lé"),
        gibberish,
        "完全に別の文字",
        "123",
        None,
        generate_text(2, 1),
    ]
    assert values_ordered_by_id(
        filter_known_languages(documents(spark, texts), filters), "doc_id"
    ) == [0, 5]


def test_supports_more_languages_than_fit_in_one_bitmask(spark):
    def make_text(language_index: int, seed: int) -> str:
        letters = [chr(0x4E00 + 4 * language_index + n) for n in range(4)]
        return "".join(random.Random(seed).choices(letters, k=300))

    language_filters = train_language_filters(
        labelled(spark, [(make_text(n, 0), f"l{n}") for n in range(19)])
    )
    predictions_df = identify_languages(
        documents(spark, [make_text(n, 1) for n in range(19)]), language_filters
    )
    assert values_ordered_by_id(predictions_df, "lang_pred") == [
        f"l{n}" for n in range(19)
    ]


def test_coverage_corrects_for_bloom_filter_false_positives(filters):
    noise = (np.random.default_rng(0).random(filters.cells.shape) < 0.8).astype(
        np.uint8
    )
    saturated_filter = LanguageFilters(["noise"], noise, np.array([0.8**3]))
    text = "".join(random.Random(0).choices(string.ascii_lowercase, k=20_000))
    assert saturated_filter.coverage([text]).item() < 0.05


def test_language_is_undetermined_without_usable_training_data(spark):
    empty_filters = train_language_filters(
        labelled(spark, [("some text", None), ("123", "ka")])
    )
    assert values_ordered_by_id(
        identify_languages(documents(spark, ["text"]), empty_filters), "lang_pred"
    ) == ["und"]
