"""Tests that split and whole-file WARC reads return the same records. All pages are synthetic."""

import gzip
import random

import pytest

from guichet.llm.warc.records import WarcError, compress, encode
from guichet.llm.warc.source import WarcReader, register

FRAMINGS = {
    "plain": lambda record: record,
    "skip lengths": lambda record: compress(record, 3),
    "gzip": gzip.compress,
    "stored gzip": lambda record: gzip.compress(record, 0),
}


def make_record(record_id: object, payload: bytes) -> bytes:
    return encode({"WARC-Type": "resource", "WARC-Record-ID": str(record_id)}, payload)


def make_payloads() -> list[bytes]:
    """Return empty, random and large payloads, plus nested archives in every framing."""
    rng = random.Random(0)
    inner_records = [make_record("inner", rng.randbytes(300)) for _ in range(20)]
    nested = [b"".join(map(frame, inner_records)) for frame in FRAMINGS.values()]
    small = [rng.randbytes(rng.randrange(600)) for _ in range(30)]
    return [
        b"",
        *small[:15],
        *nested,
        rng.randbytes(150_000),
        *small[15:],
        *nested,
        b"",
    ]


def write(directory, data: bytes) -> str:
    (directory / "crawl.warc").write_bytes(data)
    return str(directory / "crawl.warc")


def read_by_task(
    path: str, split_bytes: int, column: str = "payload"
) -> list[list[tuple]]:
    options = {"path": path, "splitBytes": split_bytes, "partitionBytes": 1}
    reader = WarcReader(options, ["record_id", column])
    return [
        [
            tuple(row.values())
            for batch in reader.read(partition)
            for row in batch.to_pylist()
        ]
        for partition in sorted(
            reader.partitions(), key=lambda partition: partition.value
        )
    ]


@pytest.mark.parametrize("split_bytes", [97, 1000, 70_000, 10**9])
@pytest.mark.parametrize("framing", FRAMINGS)
def test_each_record_is_read_once_for_any_split_size(tmp_path, framing, split_bytes):
    expected = [(str(index), payload) for index, payload in enumerate(make_payloads())]
    path = write(
        tmp_path, b"".join(FRAMINGS[framing](make_record(*row)) for row in expected)
    )
    rows_by_task = read_by_task(path, split_bytes)
    assert sum(rows_by_task, []) == expected
    assert split_bytes > 1000 or max(map(len, rows_by_task)) < 10
    lengths = sum(read_by_task(path, split_bytes, "content_length"), [])
    assert lengths == [(record_id, len(payload)) for record_id, payload in expected]


@pytest.mark.parametrize("framing", FRAMINGS)
def test_handles_split_boundary_at_any_byte_offset(tmp_path, framing):
    expected = [("0", b"WARC/1.1"), ("1", b""), ("2", b"\x1f\x8b\x08\r\n\r\n")]
    path = write(
        tmp_path, b"".join(FRAMINGS[framing](make_record(*row)) for row in expected)
    )
    assert list(filter(None, read_by_task(path, 1))) == [[row] for row in expected]


@pytest.mark.parametrize(
    "join", [lambda records: gzip.compress(b"".join(records)), b"\n".join]
)
def test_unsplittable_files_are_read_completely(tmp_path, join):
    expected = [(str(index), payload) for index, payload in enumerate(make_payloads())]
    path = write(tmp_path, join([make_record(*row) for row in expected]))
    assert sum(read_by_task(path, 5000), []) == expected


def test_empty_file_has_no_records(tmp_path):
    assert read_by_task(write(tmp_path, b""), 10) == [[]]


@pytest.mark.parametrize("column", ["payload", "content_length"])
def test_false_record_boundary_in_payload_fails_split_read(tmp_path, column):
    # Craft a payload whose last nested record reuses the enclosing record's terminator.
    crafted_payload = (make_record("forged", b"x" * 50) * 40).removesuffix(b"\r\n\r\n")
    path = write(tmp_path, make_record(0, crafted_payload) + make_record(1, b"page"))
    with pytest.raises(WarcError, match="raise splitBytes"):
        read_by_task(path, 1000, column)
    assert [record_id for record_id, _ in read_by_task(path, 10**6, column)[0]] == [
        "0",
        "1",
    ]


@pytest.mark.parametrize("framing", FRAMINGS)
def test_truncated_file_fails_split_read(tmp_path, framing):
    data = b"".join(
        FRAMINGS[framing](make_record(*row)) for row in enumerate(make_payloads()[:15])
    )
    with pytest.raises(WarcError, match="crawl.warc"):
        read_by_task(write(tmp_path, data[:-20]), 1000)


def test_spark_splits_single_file_across_tasks(spark, tmp_path):
    gzip_members = (
        gzip.compress(make_record(index, b"page" * index)) for index in range(500)
    )
    path = write(tmp_path, b"".join(gzip_members))
    register(spark)
    records_df = spark.read.format("warc").load(
        path, splitBytes=10_000, partitionBytes=10_000
    )
    filtered_df = records_df.filter("content_length >= 400")
    rows = filtered_df.selectExpr(
        "int(record_id) AS number", "spark_partition_id() AS task"
    ).collect()
    assert sorted(row.number for row in rows) == list(range(100, 500))
    assert len({row.task for row in rows}) >= 4
