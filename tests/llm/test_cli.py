"""End-to-end tests that chain the corpus CLI commands. All text is synthetic."""

from collections import Counter

import pytest

from guichet.llm.cli import main
from tests.llm.corpora import replace_words, generate_text, write_corpus

CLEAN_TEXTS = [generate_text(seed, 100) for seed in range(40)]
REJECTED_TEXTS = [
    "12 34",
    replace_words(CLEAN_TEXTS[1], 1, 1),
    f"{generate_text(-1, 70)} {generate_text('item', 30)}",
]


@pytest.fixture
def run(spark, tmp_path, monkeypatch):
    """Provide a helper that runs a command, checks its exit status and returns its output path."""
    monkeypatch.setattr("guichet.cli.get_session", lambda _name: spark)

    def run_command(command: str, *args, status: int = 0) -> str:
        output_path = str(tmp_path / command)
        assert main([command, *map(str, args), output_path]) == status
        return output_path

    return run_command


@pytest.fixture
def corpus(tmp_path) -> str:
    rows = [
        {"doc_id": doc_id, "text": text, "lang": "ka", "source": "ab"[doc_id % 2]}
        for doc_id, text in enumerate(CLEAN_TEXTS + REJECTED_TEXTS)
    ]
    return write_corpus(tmp_path, rows)


def test_chained_commands_produce_training_set(spark, run, corpus, tmp_path):
    (tmp_path / "weights.csv").write_text("source,weight\na,3\nb,1\n")
    table_path = run("filter-languages", f"{corpus}/documents.parquet")
    table_path = run("deduplicate", table_path)
    table_path = run("decontaminate", table_path, f"{corpus}/benchmark.parquet")
    for command in ("remove-repeats", "find-secrets", "fingerprint"):
        table_path = run(command, table_path)
    table_path = run("mix", table_path, tmp_path / "weights.csv")
    rows = spark.read.parquet(run("shard", "--shards", 3, table_path)).collect()
    assert all(row.text == CLEAN_TEXTS[row.doc_id] and row.fingerprint for row in rows)
    assert not any(row.secrets for row in rows)
    assert Counter(row.source for row in rows) == {"a": 30, "b": 10}
    assert {row.shard for row in rows} == {0, 1, 2}


def test_extracts_documents_from_warc(spark, run, tmp_path):
    pages = [
        (page_id, f"https://example.org/{page_id}", f"<article><p>{CLEAN_TEXTS[0]}")
        for page_id in (1, None)
    ]
    pages_df = spark.createDataFrame(pages, "page_id long, url string, html string")
    pages_df.write.parquet(str(tmp_path / "pages"))
    output_path = run(
        "extract-text", run("read-warc", run("write-warc", tmp_path / "pages"))
    )
    texts_by_id = dict(
        spark.read.parquet(output_path).select("doc_id", "text").collect()
    )
    assert list(texts_by_id.values()) == [CLEAN_TEXTS[0]] * 2
    assert 1 in texts_by_id and None not in texts_by_id


def test_decontaminate_with_mark_keeps_all_rows(spark, run, corpus):
    input_paths = f"{corpus}/documents.parquet", f"{corpus}/benchmark.parquet"
    rows = sorted(
        spark.read.parquet(run("decontaminate", "--mark", *input_paths)).collect()
    )
    assert [bool(row.leaks) for row in rows] == [False] * 42 + [True]


def test_fails_if_output_exists(run, corpus, capsys):
    run("fingerprint", f"{corpus}/documents.parquet")
    run("fingerprint", f"{corpus}/documents.parquet", status=1)
    assert "already exists" in capsys.readouterr().err
