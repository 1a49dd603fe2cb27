"""Test the named queries on a recorded corpus, and every operator on edge-case and empty tables."""

import zlib
from collections import Counter

import duckdb
import pytest
from pyspark.sql import functions as F

from guichet.llm import queries
from guichet.llm.corpus import Corpus
from guichet.llm.decontamination import find_leaks
from guichet.llm.fingerprints import with_fingerprints
from guichet.llm.html.extraction import extract_main_text, starter_extractor
from guichet.llm.languages import identify_languages, train_language_filters
from guichet.llm.mixing import assign_round_robin_weights, plan_mix
from guichet.llm.near_duplicates import group_near_duplicates
from guichet.llm.repeats import remove_repeated_passages
from guichet.llm.secret_scan import find_secrets
from guichet.llm.sharding import assign_shards
from guichet.statements import has_statement, load_query_sql
from tests.llm.corpora import CLASHING_COLUMNS, make_edge_case_documents

QUERIES = [
    member
    for member in vars(queries).values()
    if getattr(member, "__module__", "") == queries.__name__
]


def check_and_get_added_values(result_df, *added_columns: str) -> dict:
    """Assert that all rows and passthrough columns are preserved, then return the added values by ID."""
    rows = result_df.collect()
    assert Counter(row[0] for row in rows) == Counter(
        row["doc_id"] for row in make_edge_case_documents()
    )
    assert len(result_df.columns) == len(set(result_df.columns))
    assert all(
        row[name] == "mine"
        for row in rows
        for name in CLASHING_COLUMNS
        if name not in added_columns
    )
    values_by_id = {row[0]: [] for row in rows}
    for row in rows:
        values_by_id[row[0]].append(tuple(row[name] for name in added_columns))
    return {doc_id: sorted(values, key=repr) for doc_id, values in values_by_id.items()}


@pytest.fixture
def odd(spark, odd_corpus):
    return Corpus(spark, odd_corpus).documents()


@pytest.mark.parametrize("query", list(filter(has_statement, QUERIES)))
def test_query_matches_duckdb_reference_sql(spark, recorded_data, query):
    with duckdb.connect() as connection:
        for table in ("documents", "pages"):
            connection.read_parquet(f"{recorded_data}/{table}.parquet").create_view(
                table
            )
        expected = connection.sql(load_query_sql(query)).order("1").to_arrow_table()
    actual = query(spark, recorded_data).toArrow().sort_by(expected.column_names[0])
    assert actual.schema.types == expected.schema.types
    assert actual.to_pylist() == expected.to_pylist()


@pytest.mark.parametrize("query", QUERIES)
def test_query_returns_no_rows_for_empty_tables(spark, empty_corpus, query):
    assert query(spark, empty_corpus).collect() == []


def test_with_fingerprints_handles_edge_cases(odd):
    actual = check_and_get_added_values(with_fingerprints(odd), "fingerprint")
    assert actual[1] == actual[2] == [("1::",)]
    assert actual[7][0] == actual[7][1] and actual[7][0] in actual[None]
    assert len(actual[5][0][0]) < 140
    assert with_fingerprints(odd.limit(0)).collect() == []


def test_remove_repeated_passages_handles_edge_cases(odd):
    actual = check_and_get_added_values(
        remove_repeated_passages(odd), "n_words", "n_removed", "text"
    )
    assert actual[1] + actual[2] + actual[3] == [
        (0, 0, None),
        (0, 0, ""),
        (0, 0, " \t\n\x0b\x0c\r"),
    ]
    counts = {doc_id: [row[:2] for row in rows] for doc_id, rows in actual.items()}
    assert counts[5] + counts[6] == [(60_000, 0), (60_030, 60_000)]
    assert counts[7] + counts[8] + counts[-9] == [
        (80, 0),
        (80, 0),
        (50, 0),
        (50, 0),
        (1, 0),
    ]
    assert counts[None] == [(0, 0), (50, 0), (80, 80)]


def test_extract_main_text_handles_edge_cases(spark, odd_corpus):
    pages_df = Corpus(spark, odd_corpus).pages()
    pages_df = pages_df.withColumn("html", F.concat(F.lit("<article><p>"), "html"))
    actual = check_and_get_added_values(
        extract_main_text(pages_df, starter_extractor(spark)), "text"
    )
    assert actual[1] == actual[2] == actual[3] == [("",)]
    assert actual[5] == [(make_edge_case_documents()[4]["text"],)]
    assert actual[7] == [(make_edge_case_documents()[6]["text"],)] * 2


def test_group_near_duplicates_handles_edge_cases(odd):
    actual = check_and_get_added_values(
        group_near_duplicates(odd), "n_shingles", "component_id", "kept"
    )
    assert [actual[doc_id] for doc_id in (1, 2, 3)] == [
        [(0, doc_id, True)] for doc_id in (1, 2, 3)
    ]
    assert actual[6][0][1:] == (5, False)
    assert actual[7] == [(76, 7, True)] * 2
    assert actual[8] + actual[-9] == [(46, 8, True), (46, 8, True), (1, -9, True)]
    assert actual[None] == [(0, None, True), (46, None, True), (76, 7, False)]


def test_plan_mix_handles_edge_cases(odd):
    actual = check_and_get_added_values(
        plan_mix(odd, assign_round_robin_weights(odd)),
        "source_size",
        "target",
        "copies",
    )
    assert actual[7] == [(160, 480.0, 3)] * 2
    assert (50, 150.0, 3) in actual[None]


def test_find_secrets_handles_edge_cases(odd):
    actual = check_and_get_added_values(find_secrets(odd), "secrets")
    assert all(secrets == ([],) for rows in actual.values() for secrets in rows)


def test_assign_shards_handles_edge_cases(spark, odd, odd_corpus):
    actual = check_and_get_added_values(assign_shards(odd, 3), "shard", "slot")
    assert all(
        len({shard for shard, _ in assignments}) == 1 for assignments in actual.values()
    )
    assert len(
        {assignment for assignments in actual.values() for assignment in assignments}
    ) == len(make_edge_case_documents())
    sizes_and_checksums = (
        queries.document_shards(spark, odd_corpus)
        .select("size", "text_crc32")
        .collect()
    )
    texts = [(row["text"] or "").encode() for row in make_edge_case_documents()]
    assert sorted(sizes_and_checksums) == sorted(
        (len(text) + 16, zlib.crc32(text)) for text in texts
    )


def test_identify_languages_handles_edge_cases(odd):
    actual = check_and_get_added_values(
        identify_languages(odd, train_language_filters(odd)), "lang_pred", "score"
    )
    assert [actual[doc_id] for doc_id in (1, 2, 3, 4)] == [[("und", 0.0)]] * 4
    languages = {
        doc_id: [language for language, _ in rows] for doc_id, rows in actual.items()
    }
    assert languages[5] + languages[7] + languages[8] == ["ka", "ka", "ka", "zu", "zu"]
    assert languages[None] == ["ka", "und", "ду"]


def test_find_leaks_handles_edge_cases(spark, odd, odd_corpus):
    actual = check_and_get_added_values(
        find_leaks(odd, Corpus(spark, odd_corpus).benchmark()), "leaks"
    )
    long_text, contaminated_text = (
        make_edge_case_documents()[index]["text"] for index in (4, 5)
    )
    assert actual.pop(6) == [([(len(long_text) + 1, len(contaminated_text), 1, 0)],)]
    assert all(leaks == ([],) for rows in actual.values() for leaks in rows)


def test_invalid_bytes_are_read_as_replacement_characters(spark):
    # Synthetic input with deliberately invalid UTF-8.
    texts_df = spark.sql("SELECT explode(array(string(x'61FF62'), 'a�b')) AS text")
    assert (
        len(
            {
                row.fingerprint
                for row in with_fingerprints(texts_df).drop("text").collect()
            }
        )
        == 1
    )
