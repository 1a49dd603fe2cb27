"""Named queries that each apply one operator to an entire `Corpus`."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from guichet.llm.corpus import Corpus, null_to_empty, normalise_whitespace, word_count
from guichet.llm.decontamination import find_leaks
from guichet.llm.html.extraction import extract_main_text, starter_extractor
from guichet.llm.languages import identify_languages, train_language_filters
from guichet.llm.mixing import assign_round_robin_weights, plan_mix, prose_ratio
from guichet.llm.near_duplicates import group_near_duplicates
from guichet.llm.repeats import remove_repeated_passages
from guichet.llm.secret_scan import RANDOM_KIND, SECRET_RULES, find_secrets
from guichet.llm.sharding import DEFAULT_NUM_SHARDS, assign_shards, jump_consistent_hash
from guichet.llm.sketches import SimilarityConfig
from guichet.llm.warc.pages import archive_pages, read_pages
from guichet.storage import materialize, create_scratch_folder


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each document's words removed as repeated 20-word passages, and hash what remains."""
    deduplicated = remove_repeated_passages(
        Corpus(spark, sf_dir).documents().select("doc_id", "text")
    )
    digest = F.sha2(normalise_whitespace(null_to_empty("text")), 256)
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", digest.alias("kept_sha256")
    )


def main_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    extracted = extract_main_text(
        Corpus(spark, sf_dir).pages(), starter_extractor(spark)
    )
    n_chars = F.length("text").cast("long")
    return extracted.select("page_id", "url", "text", n_chars.alias("n_chars"))


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at an 80% similarity threshold on word bigrams."""
    groups = group_near_duplicates(
        Corpus(spark, sf_dir).documents(), SimilarityConfig(shingle_words=2)
    )
    return groups.select("doc_id", "n_shingles", "component_id", "kept")


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the words each document contributes to a mix the same size as the corpus."""
    documents = Corpus(spark, sf_dir).documents()
    metric_cols = word_count("text").alias("size"), prose_ratio("text").alias("quality")
    metrics = materialize(documents.select("doc_id", "source", *metric_cols))
    size, quality = F.col("size"), F.col("quality")
    weights = assign_round_robin_weights(metrics)
    planned = plan_mix(
        metrics, weights, size=size, quality=quality, identity=metrics.columns
    )
    sampled_words = (F.col("copies") * size).alias("taken")
    return planned.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def secret_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's secret spans, with counts and a digest of the rule-based matches."""
    scanned = find_secrets(Corpus(spark, sf_dir).documents())

    def count_secrets(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda span: span["kind"] == kind)).cast(
            "long"
        )

    def format_spans(spans: Column | str) -> Column:
        formatted = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(formatted, ",")

    rule_matches = F.filter("secrets", lambda span: span["kind"] != RANDOM_KIND)
    return scanned.select(
        "doc_id",
        *(count_secrets(kind).alias(f"n_{kind}") for kind in SECRET_RULES),
        F.sha2(format_spans(rule_matches), 256).alias("base_sha256"),
        format_spans("secrets").alias("spans"),
    )


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's shard and slot, and its shard if one more shard were added.

    A document's size is its text length in bytes plus a 16-byte record header.
    """
    text = null_to_empty("text").cast("binary")
    metric_cols = (F.length(text).cast("long") + 16).alias("size"), F.crc32(text).alias(
        "text_crc32"
    )
    documents = Corpus(spark, sf_dir).documents()
    metrics = documents.select("doc_id", *metric_cols, F.lit("key").alias("law"))
    return assign_shards(metrics).withColumn(
        "grown_shard", jump_consistent_hash("doc_id", DEFAULT_NUM_SHARDS + 1)
    )


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language, holding out a third of the labels for evaluation."""
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)
    documents = Corpus(spark, sf_dir).documents().withColumn("held_out", held_out)
    predictions = identify_languages(
        documents, train_language_filters(documents.filter("NOT held_out"))
    )
    return predictions.select("doc_id", "held_out", "lang_pred", "score")


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Round-trip the pages through a web archive that deduplicates identical payloads."""
    folder = create_scratch_folder(spark)
    archive_pages(Corpus(spark, sf_dir).pages(), folder)
    columns = [
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "url",
    ]
    return read_pages(spark, folder).select(*columns)


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag benchmark contamination in each document, with the matched items and their positions."""
    corpus = Corpus(spark, sf_dir)
    n_items = F.size(F.array_distinct("leaks.item_id")).cast("long")
    return find_leaks(corpus.documents(), corpus.benchmark()).select(
        "doc_id", (n_items > 0).alias("contaminated"), n_items.alias("n_items"), "leaks"
    )
