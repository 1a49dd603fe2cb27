"""Writing web pages to WARC with payload deduplication, and reading them back."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from guichet.llm.corpus import null_to_empty
from guichet.llm.skew import HotKeys
from guichet.llm.warc.charsets import page_text
from guichet.llm.warc.source import read_warc, register
from guichet.operators.joins import Lookup
from guichet.storage import materialize, scratch_scope

MIN_REVISIT_BYTES = 100

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = (
    "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d"
)
_PAGE_ID_HEADER = "Page-ID"
# Every record has its own capture columns; a revisit inherits content columns from its response.
_CAPTURE_COLS = ("page_id", "url", "record_type")
_CONTENT_COLS = ("html", "payload_bytes", "payload_digest")


def archive_pages(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    **options: str
) -> None:
    """Append a record for each row of ``page_id``, ``url`` and ``html``; other columns are ignored.

    Identical payloads of at least `min_revisit_bytes` are deduplicated: the row with the smallest
    id is written as a response, and the others as revisits that reference it and have no payload.
    Null ids sort last, and only one of any duplicate rows becomes the response. Null html is
    written as an empty payload; a null id or url omits the corresponding header. Pages are never
    truncated, and empty input writes no files.

    `options` are passed to the data source.
    """
    register(pages.sparkSession)
    payload = null_to_empty("html").cast("binary")
    with scratch_scope():
        # Record ids are nondeterministic, so materialize them before anything references them.
        captures = materialize(
            pages.select(
                "page_id",
                "url",
                payload.alias("payload"),
                F.length(payload).alias("size"),
                F.sha2(payload, 256).alias("digest"),
                F.concat(F.lit("<urn:uuid:"), F.uuid(), F.lit(">")).alias("record_id"),
            )
        )
        sort_key = F.struct(
            F.isnull("page_id").alias("is_last"), "page_id", "url", "record_id"
        )
        originals = (
            captures.filter(F.col("size") >= min_revisit_bytes)
            .groupBy("digest")
            .agg(F.min(sort_key).alias("original"), F.count("*").alias("copies"))
            .filter("copies > 1")
        )
        records = (
            Lookup(originals, ["digest"]).attach_to(captures).select(*_record_columns())
        )
        records.write.format("warc").options(**options).mode("append").save(folder)


def read_pages(spark: SparkSession, folder: str, **options: str) -> DataFrame:
    """Read one row per response or revisit, resolving each revisit to its response's payload.

    The columns are ``page_id``, ``url``, ``html``, ``payload_bytes``, ``payload_digest`` (SHA-256
    of the bytes read), ``record_type`` and ``refers_to`` (for a revisit, its response's page id).
    If that response is not in `folder`, the columns derived from it are null. Duplicate records
    produce duplicate rows. Pages written by other tools have no id. Each page is decoded with its
    declared charset, but bodies compressed by the server are not decompressed.

    Revisits are read eagerly. Responses are not materialized, and are scanned a second time only
    if there are revisits to resolve.
    """
    responses = _read_records(spark, folder, "response", options).select(
        "record_id",
        *_CAPTURE_COLS,
        page_text("http_head", "payload").alias("html"),
        F.length("payload").cast("long").alias("payload_bytes"),
        F.sha2("payload", 256).alias("payload_digest"),
    )
    revisits = _read_records(spark, folder, "revisit", options | {"payloads": "false"})
    revisits = materialize(
        revisits.select(F.col("refers_to").alias("record_id"), *_CAPTURE_COLS)
    )
    pages = responses.withColumn("refers_to", F.lit(None).cast("long"))
    if not revisits.isEmpty():
        pages = pages.unionByName(_resolve_revisits(revisits, responses))
    return pages.select("page_id", "url", *_CONTENT_COLS, "record_type", "refers_to")


def _read_records(
    spark: SparkSession, folder: str, record_type: str, options: dict[str, str]
) -> DataFrame:
    records = read_warc(spark, folder, F.col("record_type") == record_type, **options)
    page_id = F.try_element_at(
        "other_headers", F.lit(_PAGE_ID_HEADER.lower())
    ).try_cast("long")
    return records.withColumns({"page_id": page_id, "url": F.col("target_uri")})


def _resolve_revisits(revisits: DataFrame, responses: DataFrame) -> DataFrame:
    """Join revisits to the content of their responses, salting frequently referenced ids.

    If the referenced ids are few enough to broadcast, unreferenced payloads are not shuffled.
    """
    referenced_ids = Lookup(revisits.select("record_id").distinct(), ["record_id"])
    if referenced_ids.is_broadcast:
        responses = referenced_ids.attach_to(responses, "left_semi")
    originals = responses.select(
        "record_id", *_CONTENT_COLS, F.col("page_id").alias("refers_to")
    )
    originals = originals.dropDuplicates(["record_id"])
    return HotKeys(revisits, "record_id").join(revisits, originals, "left")


def _record_columns() -> list[Column | str]:
    is_revisit = F.col("record_id") != F.col("original.record_id")
    other_headers = {
        _PAGE_ID_HEADER: F.col("page_id").cast("string"),
        "WARC-Profile": F.when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To-Target-URI": F.when(is_revisit, F.col("original.url")),
    }
    names = F.lit(list(other_headers))
    values = F.array(*other_headers.values())
    return [
        "record_id",
        F.when(is_revisit, "revisit").otherwise("response").alias("record_type"),
        F.col("url").alias("target_uri"),
        F.when(is_revisit, F.col("original.record_id")).alias("refers_to"),
        F.concat(F.lit("sha256:"), "digest").alias("payload_digest"),
        F.lit("application/http; msgtype=response").alias("content_type"),
        F.map_from_arrays(names, values).alias("other_headers"),
        F.format_string(_HTTP_HEADER_TEMPLATE, "size").alias("http_head"),
        F.when(is_revisit, None).otherwise(F.col("payload")).alias("payload"),
    ]
