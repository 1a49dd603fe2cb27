from collections import Counter

import pytest

from corpus_pipeline import STAGES, run
from guichet.llm.corpus import Corpus
from tests.llm.corpora import (
    CLASHING_COLUMNS,
    replace_words,
    make_edge_case_documents,
    generate_text,
    write_corpus,
)

ALL_IDS = Counter(row["doc_id"] for row in make_edge_case_documents())
DROPPED = {
    "language_id": [1, 2, 3, 4, -9, None],
    "near_dedup": [6, 7, None],
    "decontamination": [6],
    "sharding": [],
}


def test_pipeline_applies_every_stage(spark, tmp_path):
    clean_texts = [generate_text(n, 100) for n in range(120)]
    texts_to_drop = [
        "12 34",
        clean_texts[0],
        replace_words(clean_texts[1], 1, 1),
        f"{generate_text(-1, 99)} {generate_text('item', 30)}",
    ]
    rows = [
        {"doc_id": n, "text": text, "lang": "ka", "source": "abc"[n % 3]}
        for n, text in enumerate(clean_texts + texts_to_drop)
    ]
    result = run(spark, write_corpus(tmp_path, rows)).collect()
    assert all(row.text == clean_texts[row.doc_id] for row in result)
    assert Counter(row.source for row in result) == {"a": 75, "b": 30, "c": 15}
    assert len({row.doc_id for row in result if row.source == "a"}) == 40
    assert len({(row.shard, row.slot) for row in result}) == len(result)


@pytest.mark.parametrize(("name", "stage"), STAGES)
def test_stage_preserves_columns_and_retains_expected_edge_case_rows(
    spark, odd_corpus, name, stage
):
    docs_df = Corpus(spark, odd_corpus).documents()
    result_df = stage(spark, docs_df, odd_corpus)
    rows = result_df.collect()
    assert result_df.columns == docs_df.columns
    overwritten_columns = {"shard", "slot"} if name == "sharding" else set()
    assert all(
        row[column] == "mine"
        for row in rows
        for column in set(CLASHING_COLUMNS) - overwritten_columns
    )
    id_counts = Counter(row.doc_id for row in rows)
    if name == "mixing":
        assert id_counts[7] == 6
    else:
        assert id_counts == ALL_IDS - Counter(DROPPED[name])


def test_empty_corpus_returns_no_rows(spark, empty_corpus):
    assert run(spark, empty_corpus).collect() == []
