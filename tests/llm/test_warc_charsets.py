"""Tests for page charset decoding. All pages, even mislabelled ones, are synthetic."""

import pytest

from guichet.llm.warc.charsets import decode_page
from guichet.llm.warc.pages import archive_pages, read_pages
from guichet.llm.warc.records import encode


@pytest.mark.parametrize(
    ("served_as", "text", "stored_as"),
    [
        ("", "déjà", "utf-8"),
        ("; charset=ISO-8859-1", "déjà 5 €", "cp1252"),
        ('; Charset="koi8-r"', "<meta charset=utf-8>душа", "koi8-r"),
        (
            "",
            '<META http-equiv=content-type content="text/html; charset=Shift_JIS">日本①',
            "cp932",
        ),
        ("; charset=latin1", "déjà", "utf-16"),
        ("; charset=latin1", "﻿déjà", "utf-8"),
        ("", "<meta charset=utf-16>déjà", "utf-8"),
        ("; charset=unheard-of", "<meta charset='windows-1251'>душа", "cp1251"),
        ("; charset=zlib", "déjà", "utf-8"),
        ("; charset=unicode_escape", r"\ud800", "utf-8"),
    ],
)
def test_decode_page_uses_declared_charset(served_as, text, stored_as):
    http_headers = (
        f"HTTP/1.1 200 OK\r\nContent-Type: text/html{served_as}\r\nNote: charset=cp437"
    )
    assert decode_page(http_headers, text.encode(stored_as)) == text


def test_crawled_pages_are_decoded_and_archived_pages_round_trip(spark, tmp_path):
    warc_headers = {
        "WARC-Type": "response",
        "Content-Type": "application/http; msgtype=response",
    }
    http_headers = [
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=latin1",
        b"HTTP/1.1 200 OK",
    ]
    records = (
        encode(warc_headers, headers + b"\r\n\r\nd\xe9j\xe0")
        for headers in http_headers
    )
    (tmp_path / "a.warc").write_bytes(b"".join(records))
    html = "﻿<meta charset=koi8-r>é"
    archive_pages(
        spark.createDataFrame([(1, "u", html)], ["page_id", "url", "html"]),
        str(tmp_path),
    )
    pages = read_pages(spark, str(tmp_path)).select("html", "payload_bytes").collect()
    assert dict(pages) == {"déjà": 4, "d�j�": 4, html: len(html.encode())}
