"""Tests for reading and writing WARC files. All archives, even corrupt ones, are synthetic."""

import gzip
import random
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import datasource as ds
from pyspark.sql import functions as F

from guichet.llm.queries import archived_pages
from guichet.llm.warc.pages import archive_pages, read_pages
from guichet.llm.warc.records import WarcError, compress, encode
from guichet.llm.warc.source import WarcReader, WarcWriter, read_warc, register
from guichet.session import overridden
from tests.llm.corpora import make_edge_case_documents

THIRD_PARTY_RECORDS = [
    b"WARC/1.0\r\nWARC-Type: warcinfo\r\nContent-Length: 4\r\n\r\ninfo\r\n\r\n",
    b"WARC/1.0\r\nwarc-type:response\r\nWARC-Target-URI: http://a.example/\r\nNote: one\r\n two\r\n"
    b"Note: three\r\nContent-Type: application/http\r\nContent-Length: 65\r\n\r\n"
    b"HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked\r\n\r\n2\r\nab\r\n1\r\nc\r\n0\r\n\r\n\r\n\r\n",
    b"WARC/1.0\nWARC-Type: request\nWARC-Target-URI: https://b.example/\nContent-Length: 0\n\n\n\n",
]


def read_payloads(path: Path, *filters: ds.Filter) -> list[bytes]:
    reader = WarcReader({"path": str(path), "pushFilters": "true"}, ["payload"])
    assert not list(reader.pushFilters(list(filters)))
    batches = (batch for part in reader.partitions() for batch in reader.read(part))
    return [payload for batch in batches for payload in batch["payload"].to_pylist()]


@pytest.fixture
def foreign(spark, tmp_path):
    """Write third-party records as plain, per-record gzip and whole-file gzip; return a loader."""
    (tmp_path / "a.warc").write_bytes(b"".join(THIRD_PARTY_RECORDS))
    (tmp_path / "b.warc.gz").write_bytes(
        b"".join(map(gzip.compress, THIRD_PARTY_RECORDS))
    )
    (tmp_path / "c.warc.gz").write_bytes(gzip.compress(b"".join(THIRD_PARTY_RECORDS)))
    register(spark)
    return lambda: spark.read.format("warc").load(str(tmp_path))


def test_pages_round_trip_with_deduplicated_payloads(spark, folder, either_join):
    nested_warc = "é\r\n\r\n" + THIRD_PARTY_RECORDS[1].decode()
    rows = [(n, f"http://example.org/{n}", nested_warc) for n in range(5, 300)]
    rows += [
        (1, None, "x" * 99),
        (2, "a", "x" * 99),
        (3, "b", "é" * 50),
        (4, "", "é" * 50),
    ]
    pages_df = spark.createDataFrame(rows, "page_id long, url string, html string")
    compression = "gzip" if either_join == "broadcast" else "none"
    archive_pages(pages_df, folder, compression=compression, fileBytes="20000")
    actual = read_pages(spark, folder).collect()
    assert sorted(row[:3] for row in actual) == sorted(rows)
    revisits = {
        row.page_id: row.refers_to for row in actual if row.record_type == "revisit"
    }
    assert revisits == {4: 3} | dict.fromkeys(range(6, 300), 5)
    assert read_payloads(Path(folder)).count(nested_warc.encode()) == 1
    assert len(list(Path(folder).iterdir())) > 2


def test_edge_case_pages_produce_one_record_each(spark, odd_corpus):
    rows = archived_pages(spark, odd_corpus).collect()
    sizes = [
        (row["doc_id"], len((row["text"] or "").encode()))
        for row in make_edge_case_documents()
    ]
    assert Counter(row[:2] for row in rows) == Counter(sizes)
    revisits = Counter(
        (row.page_id, row.refers_to) for row in rows if row.record_type == "revisit"
    )
    assert revisits == {(7, 7): 1, (None, 7): 1}


def test_missing_or_duplicate_record_ids_yield_one_page_per_record(
    spark, tmp_path, either_join
):
    response = {"WARC-Type": "response"}
    revisit = {"WARC-Type": "revisit"}
    records = [
        *[encode(response | {"WARC-Record-ID": "<urn:a>"}, b"twice")] * 2,
        encode(response, b"nameless"),
        encode(revisit | {"WARC-Refers-To": "<urn:a>"}, b""),
        encode(revisit | {"WARC-Refers-To": "<urn:elsewhere>"}, b""),
        encode(revisit, b""),
    ]
    (tmp_path / "a.warc").write_bytes(b"".join(records))
    pages = read_pages(spark, str(tmp_path)).select("record_type", "html").collect()
    assert Counter(map(tuple, pages)) == {
        ("response", "twice"): 2,
        ("response", "nameless"): 1,
        ("revisit", "twice"): 1,
        ("revisit", None): 2,
    }


def test_skewed_revisits_are_spread_across_partitions(spark, folder, either_join):
    html = F.expr("lpad(string(if(id % 3 = 0, 0, id)), 100, 'x')").alias("html")
    pages_df = spark.range(18_000).select(
        F.col("id").alias("page_id"), F.lit("u").alias("url"), html
    )
    archive_pages(pages_df, folder)
    settings = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.shuffle.partitions": "30",
    }
    with overridden(spark, settings):
        rows = (
            read_pages(spark, folder)
            .select("refers_to", F.spark_partition_id())
            .collect()
        )
    revisits_per_partition = Counter(
        partition for refers_to, partition in rows if refers_to == 0
    )
    assert revisits_per_partition.total() == 5999
    assert max(revisits_per_partition.values()) < 1000


def test_data_source_works_in_another_thread_and_session(spark, odd_corpus):
    with ThreadPoolExecutor(1) as pool:
        result_df = pool.submit(archived_pages, spark.newSession(), odd_corpus).result()
    assert result_df.count() == len(make_edge_case_documents())


def test_reads_third_party_archives(foreign):
    rows = foreign().collect()
    expected = [("warcinfo", b"info"), ("response", b"abc"), ("request", b"")] * 3
    assert sorted((row.record_type, row.payload) for row in rows) == sorted(expected)
    assert {"note": "one two, three"} in [row.other_headers for row in rows]


@pytest.mark.parametrize(
    "condition",
    [
        "record_type IN ('request', 'warcinfo') AND content_length > 0",
        "target_uri NOT LIKE 'https%' AND file LIKE '%.gz'",
        "NOT target_uri <=> 'http://a.example/' AND content_type IS NULL",
        "target_uri LIKE '%example%' AND length(payload) = 3",
    ],
)
def test_filter_pushdown_matches_spark_filtering(
    spark, foreign, tmp_path, capsys, condition
):
    unfiltered_df = spark.createDataFrame(foreign().collect(), foreign().schema)
    pushdown_df = read_warc(spark, str(tmp_path), condition)
    pushdown_df.explain()
    assert "PushedFilters: []" not in capsys.readouterr().out
    expected = sorted(unfiltered_df.filter(condition).collect(), key=repr)
    assert expected and sorted(pushdown_df.collect(), key=repr) == expected


@pytest.mark.parametrize("where", [None, "true", "content_length >= 0"])
def test_filters_do_not_leak_between_queries_on_same_dataframe(
    spark, foreign, tmp_path, where
):
    records_df = read_warc(spark, str(tmp_path), where) if where else foreign()
    responses_df = records_df.filter("record_type = 'response'")
    requests_df = records_df.filter("record_type = 'request'")
    assert (responses_df.count(), records_df.count()) == (3, 9)
    union_rows = responses_df.union(requests_df).collect()
    assert Counter(row.record_type for row in union_rows) == {
        "response": 3,
        "request": 3,
    }
    assert records_df.join(responses_df, "target_uri", "left_anti").count() == 6


def test_filtered_out_payload_is_not_decompressed(tmp_path):
    random_payload = random.Random(0).randbytes(100_000)
    corrupt_record = bytearray(
        compress(encode({"WARC-Type": "resource"}, random_payload), 6)
    )
    corrupt_record[50_000] ^= 0xFF
    valid_record = compress(encode({"WARC-Type": "response"}, b"wanted"), 6)
    (tmp_path / "a.warc.gz").write_bytes(corrupt_record + valid_record)
    assert read_payloads(tmp_path, ds.EqualTo(("record_type",), "response")) == [
        b"wanted"
    ]
    with pytest.raises(WarcError, match="a.warc.gz"):
        read_payloads(tmp_path)


@pytest.mark.parametrize(
    "pack", [bytes, gzip.compress, lambda record: compress(record, 6)]
)
def test_truncated_file_raises_even_if_record_is_filtered_out(tmp_path, pack):
    (tmp_path / "a.warc").write_bytes(
        pack(encode({}, random.Random(0).randbytes(9000)))[:-100]
    )
    with pytest.raises(WarcError):
        read_payloads(tmp_path, ds.IsNotNull(("record_type",)))


def test_writer_exposes_only_committed_attempt_as_standard_gzip(tmp_path):
    writer = WarcWriter({"path": str(tmp_path)})
    batch = pa.record_batch(
        {"payload": [b"once"], "target_uri": ["a\r\nWARC-Type: forged"]}
    )
    _first_attempt = writer.write(iter([batch]))
    retry_attempt = writer.write(iter([batch]))
    assert read_payloads(tmp_path) == []
    writer.commit([retry_attempt])
    assert read_payloads(tmp_path, ds.EqualTo(("record_type",), "resource")) == [
        b"once"
    ]
    record = gzip.decompress((tmp_path / retry_attempt.names[0]).read_bytes())
    assert record.startswith(b"WARC/1.1\r\n") and record.endswith(
        b": 4\r\n\r\nonce\r\n\r\n"
    )


def test_small_files_share_partitions(tmp_path):
    for index in range(100):
        (tmp_path / f"{index}.warc").write_bytes(THIRD_PARTY_RECORDS[0])
    partitions = WarcReader({"path": str(tmp_path)}, ["payload"]).partitions()
    assert [len(partition.value) for partition in partitions] == [32, 32, 32, 4]
