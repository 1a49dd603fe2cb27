"""Data quality checks on producer messages and the output of earlier runs."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField

from guichet.functions.payloads import json_skeleton, infer_field_types
from guichet.functions.routing import FOUR_TEAMS, Routing
from guichet.operators.versions import has_identity
from guichet.schemas import TICKET_KEY, TICKET_FIELDS


def profile_columns(df: DataFrame) -> DataFrame:
    """Return one row per column with its null count and exact distinct count.

    String columns also report their empty count and maximum length. Each column is scanned and
    aggregated separately, and metrics are computed from its value counts.
    """

    def profile_column(field: StructField) -> DataFrame:
        value, count = F.col("value"), F.col("count")
        nb_empty = max_length = F.lit(None)
        if field.dataType == StringType():
            nb_empty = F.zeroifnull(F.sum(F.when(value == "", count)))
            max_length = F.max(F.length(value))
        value_counts = df.groupBy(df[field.name].alias("value")).count()
        return value_counts.agg(
            F.lit(field.name).alias("column_name"),
            F.zeroifnull(F.sum(count)).alias("nb_rows"),
            F.zeroifnull(F.sum(F.when(value.isNull(), count))).alias("nb_null"),
            F.count(value).alias("nb_distinct"),
            nb_empty.cast("long").alias("nb_empty"),
            max_length.cast("int").alias("max_length"),
        )

    return reduce(DataFrame.unionByName, map(profile_column, df.schema))


def detect_schema_drift(messages: DataFrame) -> DataFrame:
    """List each observed top-level JSON field and value type, with first and last seen times.

    Messages are first aggregated by JSON skeleton, so only the few distinct skeletons are parsed.
    """
    skeleton = json_skeleton(F.col("msg_value").cast("string"))
    skeleton_stats = messages.groupBy(skeleton.alias("outline")).agg(
        F.count("*").alias("nb_messages"),
        F.min("msg_ts").alias("first_seen"),
        F.max("msg_ts").alias("last_seen"),
    )
    reversed_fields = F.reverse("members")
    deduped_fields = F.filter(
        reversed_fields,
        lambda field, i: F.array_position(reversed_fields["name"], field["name"])
        == i + 1,
    )
    return (
        skeleton_stats.withColumn("members", infer_field_types(F.col("outline")))
        .select("*", F.inline(deduped_fields).alias("member_name", "value_kind"))
        .groupBy("member_name", "value_kind")
        .agg(
            F.sum("nb_messages").alias("nb_messages"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
        .withColumn("in_schema", F.col("member_name").isin(*TICKET_FIELDS))
    )


def find_reused_ids(archive: DataFrame, recent: DataFrame) -> DataFrame:
    """Find IDs shared by multiple distinct tickets and flag those present in both tables."""
    all_keys = archive.select(*TICKET_KEY, F.lit(1).alias("tables")).unionByName(
        recent.select(*TICKET_KEY, F.lit(2).alias("tables"))
    )
    source_mask = F.bit_or("tables")
    tickets = (
        all_keys.filter(has_identity())
        .groupBy(*TICKET_KEY)
        .agg(source_mask.alias("tables"))
    )
    id_stats = tickets.groupBy("ticket_id").agg(
        F.count("*").alias("nb_tickets"),
        F.count_distinct("client_id").alias("nb_clients"),
        (F.bit_count(source_mask) == 2).alias("in_both"),
    )
    return id_stats.filter(F.col("nb_tickets") > 1)


def find_unmatched_types(
    tickets: DataFrame, routing: Routing = FOUR_TEAMS, max_edits: int = 2
) -> DataFrame:
    """Find request types with no routing rule and suggest a fuzzy match where one exists."""
    normalized_type = F.lower(F.trim("type_demande"))
    fuzzy_matches = [
        F.when(
            F.levenshtein(normalized_type, F.lit(known_type)) <= max_edits, known_type
        )
        for known_type in routing.by_type
    ]
    type_counts = tickets.groupBy("type_demande").agg(
        F.count("*").alias("nb_tickets"),
        F.count_distinct("client_id").alias("nb_clients"),
    )
    is_unmatched = F.isnull("type_demande") | ~F.col("type_demande").isin(
        *routing.by_type
    )
    return type_counts.filter(is_unmatched).withColumn(
        "suggested_type", F.coalesce(*fuzzy_matches)
    )
