"""One command per corpus operator. Each writes a new directory that the next command can read."""

from argparse import ArgumentParser, Namespace
from collections.abc import Sequence

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from guichet.cli import run_command
from guichet.cli.options import CommandRegistry, option
from guichet.llm import (
    decontamination,
    languages,
    mixing,
    repeats,
    secret_scan,
    sharding,
)
from guichet.llm.fingerprints import with_fingerprints
from guichet.llm.html import extraction
from guichet.llm.near_duplicates import drop_near_duplicates, group_near_duplicates
from guichet.llm.sketches import SimilarityConfig
from guichet.llm.warc.pages import archive_pages, read_pages

commands = CommandRegistry()

_documents_option = option("documents", help="a Parquet table with doc_id and text")
_pages_option = option("pages", help="a Parquet table with page_id, url and html")
_output_option = option("output", help="a new folder")
_mark_option = option(
    "--mark", action="store_true", help="keep every row and add what was found"
)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one operator and return the exit status."""
    parser = ArgumentParser(prog=__name__, description=__doc__)
    commands.add_to(
        parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    )
    return run_command(parser, argv)


@commands(_pages_option, option("archives", help="the folder to add WARC files to"))
def write_warc(spark: SparkSession, args: Namespace) -> None:
    """Write pages to WARC files, deduplicating identical content."""
    archive_pages(spark.read.parquet(args.pages), args.archives)


@commands(option("archives", help="a WARC file or a folder of them"), _output_option)
def read_warc(spark: SparkSession, args: Namespace) -> None:
    """Load WARC response and revisit records into a table of pages."""
    read_pages(spark, args.archives).write.parquet(args.output)


@commands(
    _pages_option,
    _output_option,
    option("--labelled", help="pages with html and text, to learn from"),
)
def extract_text(spark: SparkSession, args: Namespace) -> None:
    """Extract each page's main text. The doc_id is the page_id, falling back to a URL hash."""
    pages = spark.read.parquet(args.pages)
    if args.labelled:
        trees = extraction.train_trees(spark.read.parquet(args.labelled))
        extractor = extraction.Extractor.of(spark, trees)
    else:
        extractor = extraction.starter_extractor(spark)
    articles = extraction.extract_main_text(pages, extractor).drop("html")
    doc_id = F.coalesce("page_id", F.xxhash64("url"))
    articles.withColumn("doc_id", doc_id).write.parquet(args.output)


@commands(
    _documents_option,
    _output_option,
    _mark_option,
    option(
        "--labelled",
        help="a table of text and lang to learn from; default: the documents",
    ),
    option("--min-score", type=float, default=languages.MIN_SCORE),
)
def filter_languages(spark: SparkSession, args: Namespace) -> None:
    """Keep the documents that are in one of the labelled languages."""
    documents = spark.read.parquet(args.documents)
    filters = languages.train_language_filters(
        spark.read.parquet(args.labelled or args.documents)
    )
    if args.mark:
        result = languages.identify_languages(documents, filters)
    else:
        result = languages.filter_known_languages(documents, filters, args.min_score)
    result.write.parquet(args.output)


@commands(_documents_option, _output_option)
def fingerprint(spark: SparkSession, args: Namespace) -> None:
    """Add a short, edit-tolerant fuzzy hash to each document."""
    with_fingerprints(spark.read.parquet(args.documents)).write.parquet(args.output)


@commands(
    _documents_option,
    _output_option,
    _mark_option,
    option("--shingle-words", type=int, default=SimilarityConfig.shingle_words),
    option(
        "--percent",
        type=int,
        default=SimilarityConfig.percent,
        help="the least similarity",
    ),
)
def deduplicate(spark: SparkSession, args: Namespace) -> None:
    """Keep one document from each group of near duplicates."""
    transform = group_near_duplicates if args.mark else drop_near_duplicates
    similarity = SimilarityConfig(args.shingle_words, args.percent)
    transform(spark.read.parquet(args.documents), similarity).write.parquet(args.output)


@commands(
    _documents_option,
    _output_option,
    option("--words", type=int, default=repeats.WINDOW_WORDS),
)
def remove_repeats(spark: SparkSession, args: Namespace) -> None:
    """Remove passages of the given word count that already occur earlier in the corpus."""
    documents = spark.read.parquet(args.documents)
    repeats.remove_repeated_passages(documents, args.words).write.parquet(args.output)


@commands(
    _documents_option,
    option("benchmark", help="a Parquet table with item_id and text"),
    _output_option,
    _mark_option,
    option("--passage-chars", type=int, default=decontamination.LeakRule.passage_chars),
    option("--edit-percent", type=int, default=decontamination.LeakRule.edit_percent),
)
def decontaminate(spark: SparkSession, args: Namespace) -> None:
    """Drop documents that contain benchmark text."""
    transform = (
        decontamination.find_leaks if args.mark else decontamination.drop_contaminated
    )
    rule = decontamination.LeakRule(args.passage_chars, args.edit_percent)
    documents = spark.read.parquet(args.documents)
    benchmark = spark.read.parquet(args.benchmark)
    transform(documents, benchmark, rule).write.parquet(args.output)


@commands(
    _documents_option,
    _output_option,
    option(
        "--false-discovery-rate", type=float, default=secret_scan.FALSE_DISCOVERY_RATE
    ),
)
def find_secrets(spark: SparkSession, args: Namespace) -> None:
    """Annotate each document with the spans that contain credentials or keys."""
    documents = spark.read.parquet(args.documents)
    cutoffs = secret_scan.calibrate_cutoffs(documents, args.false_discovery_rate)
    secret_scan.find_secrets(documents, cutoffs).write.parquet(args.output)


@commands(
    _documents_option,
    option(
        "weights",
        help="a CSV file with the header source,weight; other sources are left out",
    ),
    _output_option,
    option(
        "--budget",
        type=float,
        help="the words of the mix; default: those of the corpus",
    ),
    option("--max-epochs", type=int, default=mixing.MAX_EPOCHS),
    option("--seed", type=int, default=0),
)
def mix(spark: SparkSession, args: Namespace) -> None:
    """Upsample or downsample each source's documents to match the target weights."""
    reader = spark.read.options(header=True, enforceSchema=False, mode="FAILFAST")
    weights = reader.csv(args.weights, "source string, weight double")
    options = {"budget": args.budget, "max_epochs": args.max_epochs, "seed": args.seed}
    documents = spark.read.parquet(args.documents)
    mixing.mix_sources(documents, weights, **options).write.parquet(args.output)


@commands(
    _documents_option,
    _output_option,
    option("--shards", type=int, default=sharding.DEFAULT_NUM_SHARDS),
    option("--key", default="doc_id", help="the column that decides a row's shard"),
    option("--seed", type=int, default=0, help="for the order within a shard"),
)
def shard(spark: SparkSession, args: Namespace) -> None:
    """Partition the documents into shuffled shards, one directory per shard."""
    documents = spark.read.parquet(args.documents)
    sharded = sharding.assign_shards(documents, args.shards, args.key, args.seed)
    sharding.write_shards(sharded, args.output)
