"""Helpers for building small test corpora. All text is synthetic."""

import random
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

# Syllables for four synthetic languages.
SYLLABLES = {
    "ka": "ka ki ko ta to mi mo na nu ra".split(),
    "zu": "zur sch ein ung ber äch öl ver pf eit".split(),
    "lé": "lé eau oi que ment ça è on eux ier".split(),
    "ду": "ду ша ло ви ре ны ст ко ж ть".split(),
}

# Column names that the operators use internally.
CLASHING_COLUMNS = (
    "row document version found cut marks main pool key size draw serial number words anchor "
    "digest node component leader epochs last_key count n _salt _block _key _original kept copies "
    "shard slot score leaks secrets fingerprint n_words target payload a.b"
).split()


def generate_text(seed: object, n_words: int, language: str = "ka") -> str:
    rng = random.Random(str(seed))
    syllables = SYLLABLES[language]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(n_words)
    )


def replace_words(text: str, seed: object, n_edits: int) -> str:
    """Replace `n_edits` randomly chosen words in the text."""
    words = text.split()
    for position in random.Random(str(seed)).sample(range(len(words)), n_edits):
        words[position] = f"edit{seed}x{position}"
    return " ".join(words)


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")


def values_ordered_by_id(df: DataFrame, column: str) -> list:
    """Collect the values of `column`, ordered by the DataFrame's first column."""
    return [row[column] for row in sorted(df.collect(), key=lambda row: row[0])]


def make_edge_case_documents() -> list[dict]:
    """Build documents with nulls in every column, blank and huge texts, and duplicate texts, rows and IDs."""
    long_text = generate_text("long", 60_000)
    duplicate_text = generate_text("twice", 80)
    rows = [
        (1, None, None, None),
        (2, "", "ka", "a"),
        (3, " \t\n\x0b\x0c\r", "ka", "a"),
        (4, "12 + 34 = 46 😀", "zu", "b"),
        (5, long_text, "ka", "a"),
        (6, f"{long_text} {generate_text('item', 30)}", "ka", "b"),
        (7, duplicate_text, "ka", None),
        (7, duplicate_text, "ka", None),
        (8, generate_text("one", 50, "zu"), "zu", "b"),
        (8, generate_text("other", 50, "zu"), None, "b"),
        (None, duplicate_text, "ka", "a"),
        (None, generate_text("nameless", 50, "ду"), "ду", ""),
        (-9, "x\x00y İ", "ka", "a"),
        (None, None, None, None),
    ]
    return [dict(zip(["doc_id", "text", "lang", "source"], row)) for row in rows]


def write_corpus(folder: Path, rows: list[dict]) -> str:
    """Write the rows as documents and pages tables, plus a benchmark, all with `CLASHING_COLUMNS`."""
    extra_types = dict.fromkeys(CLASHING_COLUMNS, "string")
    rows = [{**row, **dict.fromkeys(CLASHING_COLUMNS, "mine")} for row in rows]
    pages = [
        {**row, "page_id": row["doc_id"], "url": row["source"], "html": row["text"]}
        for row in rows
    ]
    items = (
        [
            (1, generate_text("item", 30)),
            (1, generate_text("item", 30)),
            (2, None),
            (None, ""),
        ]
        if rows
        else []
    )
    tables = {
        "documents": (
            rows,
            {"doc_id": "int64", "text": "str", "lang": "str", "source": "str"},
        ),
        "pages": (pages, {"page_id": "int64", "url": "str", "html": "str"}),
        "benchmark": (
            [{"item_id": item_id, "text": text} for item_id, text in items],
            {"item_id": "int64", "text": "str"},
        ),
    }
    for name, (records, types) in tables.items():
        table = pa.Table.from_pylist(records, pa.schema(types | extra_types))
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)
