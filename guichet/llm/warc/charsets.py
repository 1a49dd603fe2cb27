"""Charset detection and decoding for crawled pages."""

import codecs
import contextlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

# Browsers decode these charsets as their supersets, and pages rely on that behavior.
_CHARSET_SUPERSETS = {
    "ascii": "cp1252",
    "iso8859-1": "cp1252",
    "gb2312": "gb18030",
    "gbk": "gb18030",
    "shift_jis": "cp932",
    "euc_kr": "cp949",
}
_CHARSET_PATTERN = r"""charset\s*=\s*["']?([\w:.-]+)"""
_HTTP_CHARSET_PATTERN = re.compile(
    rf"^content-type:.*?{_CHARSET_PATTERN}", re.IGNORECASE | re.MULTILINE | re.ASCII
)
_META_CHARSET_PATTERN = re.compile(
    rf"<meta\s[^<>]*?{_CHARSET_PATTERN}".encode(), re.IGNORECASE
)


def page_text(http_head: Column | str, payload: Column | str) -> Column:
    """Decode each payload with `decode_page`, returning null for null payloads."""

    def kernel(http_heads: pa.Array, payloads: pa.Array) -> pa.Array:
        pages = zip(http_heads.to_pylist(), payloads.to_pylist())
        texts = (
            None if body is None else decode_page(head or "", body)
            for head, body in pages
        )
        return pa.array(texts, pa.string())

    return F.arrow_udf(kernel, "string")(http_head, payload)


def decode_page(http_head: str, body: bytes) -> str:
    """Decode the whole body with the first usable declared charset, falling back to UTF-8.

    Invalid byte sequences are replaced with U+FFFD.
    """
    for charset in _declared(http_head, body):
        with contextlib.suppress(LookupError, UnicodeError):
            codec_name = codecs.lookup(charset).name
            text = body.decode(
                _CHARSET_SUPERSETS.get(codec_name, codec_name), "replace"
            )
            text.encode()  # Reject lone surrogates, which some Python codecs can produce.
            return text
    return body.decode(errors="replace")


def _declared(http_head: str, body: bytes) -> Iterator[str]:
    """Yield the charsets declared by the BOM, HTTP headers and ``meta`` element, in that order."""
    if body.startswith(codecs.BOM_UTF8):
        yield "utf-8"
    if body.startswith((codecs.BOM_UTF16_LE, codecs.BOM_UTF16_BE)):
        yield "utf-16"
    if http_match := _HTTP_CHARSET_PATTERN.search(http_head):
        yield http_match[1]
    # Markup that is readable as ASCII cannot be UTF-16, regardless of its declared charset.
    if (meta_match := _META_CHARSET_PATTERN.search(body)) and not meta_match[
        1
    ].lower().startswith(b"utf"):
        yield meta_match[1].decode()
