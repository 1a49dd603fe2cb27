"""From raw documents to a sharded training set, in five stages.

Each stage takes the Spark session, the previous stage's output and the corpus directory. Extra
columns pass through unchanged, and empty input produces empty output.

    spark-submit corpus_pipeline.py CORPUS_FOLDER NEW_OUTPUT_FOLDER
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from guichet.llm.corpus import Corpus
from guichet.llm.decontamination import drop_contaminated
from guichet.llm.languages import filter_known_languages, train_language_filters
from guichet.llm.mixing import assign_round_robin_weights, mix_sources
from guichet.llm.near_duplicates import drop_near_duplicates
from guichet.llm.sharding import assign_shards, write_shards
from guichet.session import get_session
from guichet.storage import Workspace, scratch_scope


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents, labelled or not, whose language appears among the corpus labels.

    Null text, text with no letters and gibberish are dropped.
    """
    return filter_known_languages(docs, train_language_filters(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, clustering them at 80% five-word shingle similarity.

    Each cluster keeps its smallest id, nulls last, and duplicate rows collapse to one. A document
    with no words forms its own cluster.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that overlap with the corpus benchmark. Null and empty texts are kept."""
    return drop_contaminated(docs, Corpus(spark, sf_dir).benchmark())


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample the sources by weight, preserving the total word count.

    Each row appears zero to three times. Null is treated as a separate source, and duplicate rows
    are kept or dropped together.
    """
    return mix_sources(docs, assign_round_robin_weights(docs))


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add or replace ``shard`` and ``slot``. Equal ids, including nulls, map to the same shard."""
    return assign_shards(docs)


STAGES = [
    ("language_id", filter_languages),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", decontaminate),
    ("mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus documents.

    Each stage's output is materialized as Parquet in the shared directory and deleted once the
    next stage completes.
    """
    docs = Corpus(spark, sf_dir).documents()
    previous_workspace = None
    for _, stage in STAGES:
        workspace = Workspace(spark)
        with scratch_scope():
            docs = workspace.materialize(stage(spark, docs, sf_dir))
        if previous_workspace:
            previous_workspace.remove()
        previous_workspace = workspace
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "corpus", help="the folder of documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new folder for the shards")
    args = parser.parse_args()
    write_shards(run(get_session("corpus pipeline"), args.corpus), args.output)


if __name__ == "__main__":
    main()
