"""Client contact sequences: sessions, repeat contacts, escalations, transitions and threads."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from guichet.functions.priorities import PRIORITIES, priority_level, priority_name
from guichet.functions.routing import KNOWN_TYPES
from guichet.functions.text import extract_cited_ticket_id
from guichet.functions.times import (
    DAY,
    MICROS_PER_SECOND,
    WEEK,
    to_micros,
    micros_between,
    time_bucket,
    utc_week,
)
from guichet.operators.counts import share_of_group
from guichet.operators.forests import find_roots
from guichet.operators.joins import Lookup, join_as_of
from guichet.operators.ordered import OrderedBlocks, Previous
from guichet.operators.tickets import filter_not_null
from guichet.storage import materialize

EVENT_TIME_COL = "created_at_ts"
OTHER_TYPE = "other"


def sessionize_tickets(tickets: DataFrame, session_gap: timedelta = DAY) -> DataFrame:
    """Group each client's tickets into sessions (episodes), split at gaps over `session_gap`.

    Tickets in the same time bucket of that length always share a session. They are pre-aggregated,
    so window size is bounded by the date range, regardless of a client's ticket or type count. A
    request type is counted only on its first occurrence in a session.
    """
    previous_bucket = F.lag("period").over(
        Window.partitionBy("client_id", "type_demande").orderBy("period")
    )
    time_bounds = (F.min("first").alias("first"), F.max("last").alias("last"))
    bucket_stats = (
        filter_not_null(tickets, "client_id", EVENT_TIME_COL)
        .groupBy(
            "client_id",
            "type_demande",
            time_bucket(EVENT_TIME_COL, session_gap).alias("period"),
        )
        .agg(
            F.min(EVENT_TIME_COL).alias("first"),
            F.max(EVENT_TIME_COL).alias("last"),
            F.count("*").alias("size"),
        )
        .withColumn("seen_before", previous_bucket)
        .groupBy("client_id", "period", "seen_before")
        .agg(
            *time_bounds,
            F.sum("size").alias("size"),
            F.count("type_demande").alias("types"),
        )
    )
    client_window = Window.partitionBy("client_id").orderBy("first")
    previous_end = F.max("last").over(
        client_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = F.coalesce(
        micros_between(previous_end, "first") > to_micros(session_gap), F.lit(True)
    )
    new_type_count = F.when(F.col("seen_before") >= F.col("began"), 0).otherwise(
        F.col("types")
    )
    return (
        bucket_stats.withColumn("opens_in", F.when(is_new_session, F.col("period")))
        .withColumn("episode_no", F.count("opens_in").over(client_window))
        .withColumn("began", F.max("opens_in").over(client_window))
        .groupBy("client_id", "episode_no")
        .agg(
            F.min("first").alias("episode_start"),
            F.max("last").alias("episode_end"),
            F.sum("size").alias("nb_tickets"),
            F.sum(new_type_count).alias("nb_types"),
        )
    )


def compute_repeat_contact_rate(tickets: DataFrame) -> DataFrame:
    """Compute the share of contacts the same client repeated within seven days, by type and week.

    Contacts in the same calendar week are always within seven days of each other. Only a client's
    last contact of each week needs a lookahead, so the window runs over weekly aggregates rather
    than individual contacts.
    """
    group_cols = ["client_id", "type_demande"]
    weekly_contacts = (
        filter_not_null(tickets, *group_cols, EVENT_TIME_COL)
        .select(*group_cols, EVENT_TIME_COL)
        .distinct()
        .groupBy(*group_cols, utc_week(EVENT_TIME_COL).alias("week_start"))
        .agg(
            F.count("*").alias("size"),
            F.min(EVENT_TIME_COL).alias("first"),
            F.max(EVENT_TIME_COL).alias("last"),
        )
    )
    next_contact_ts = F.lead("first").over(
        Window.partitionBy(*group_cols).orderBy("week_start")
    )
    return (
        weekly_contacts.withColumn(
            "last_repeated", micros_between("last", next_contact_ts) <= to_micros(WEEK)
        )
        .groupBy("type_demande", "week_start")
        .agg(
            F.sum("size").alias("nb_contacts"),
            (F.sum(F.col("size") - 1) + F.count_if("last_repeated")).alias(
                "nb_repeated"
            ),
        )
        .withColumn("repeat_rate", F.col("nb_repeated") / F.col("nb_contacts"))
    )


def find_escalations(tickets: DataFrame, max_gap: timedelta = DAY) -> DataFrame:
    """Find contacts with a higher priority than the client's previous contact of the same type.

    The two must be at most `max_gap` apart. Tickets with the same client, type and timestamp count
    as one contact with their highest priority.
    """
    group_cols = ["client_id", "type_demande"]
    valid_tickets = filter_not_null(tickets, *group_cols, EVENT_TIME_COL).filter(
        F.col("priorite").isin(*PRIORITIES)
    )
    contacts = valid_tickets.groupBy(*group_cols, EVENT_TIME_COL).agg(
        F.max(priority_level()).alias("level")
    )
    pairs = OrderedBlocks(valid_tickets, group_cols, [EVENT_TIME_COL]).scan(
        contacts, previous_ts=Previous(EVENT_TIME_COL), previous_level=Previous("level")
    )
    level = F.col("level")
    previous_level = F.col("previous_level")
    is_within_gap = micros_between("previous_ts", EVENT_TIME_COL) <= to_micros(max_gap)
    return pairs.filter((level > previous_level) & is_within_gap).select(
        *group_cols,
        EVENT_TIME_COL,
        priority_name(level).alias("priorite"),
        "previous_ts",
        priority_name(previous_level).alias("previous_priorite"),
    )


def compute_type_transitions(tickets: DataFrame) -> DataFrame:
    """Compute the frequency and mean gap of type transitions between a client's contacts.

    Types with no routing rule map to ``other``. Timestamp ties are broken alphabetically by type.
    """
    categories = F.lit(sorted([*KNOWN_TYPES, OTHER_TYPE]))
    request_type = F.col("type_demande")
    category = F.when(request_type.isin(*KNOWN_TYPES), request_type).otherwise(
        OTHER_TYPE
    )
    contacts = filter_not_null(tickets, "client_id", EVENT_TIME_COL).select(
        "client_id",
        EVENT_TIME_COL,
        (F.array_position(categories, category) - 1).cast("int").alias("kind"),
    )
    pairs = OrderedBlocks(contacts, ["client_id"], [EVENT_TIME_COL, "kind"]).scan(
        contacts.distinct(),
        previous_ts=Previous(EVENT_TIME_COL),
        previous_kind=Previous("kind"),
    )
    transitions = (
        filter_not_null(pairs, "previous_kind")
        .groupBy("previous_kind", "kind")
        .agg(
            F.count("*").alias("nb_transitions"),
            (
                F.avg(micros_between("previous_ts", EVENT_TIME_COL)) / MICROS_PER_SECOND
            ).alias("mean_gap_s"),
        )
    )
    return transitions.select(
        F.get(categories, "previous_kind").alias("from_kind"),
        F.get(categories, "kind").alias("to_kind"),
        "nb_transitions",
        share_of_group("nb_transitions", "previous_kind").alias("from_share"),
        "mean_gap_s",
    )


def resolve_ticket_threads(tickets: DataFrame) -> DataFrame:
    """Resolve each ticket to the root of its chain of ``#123`` citations.

    Ticket IDs are reused, so a citation resolves to the same client's most recent prior ticket
    with that ID. If a ticket's rows cite several IDs, the smallest is used.
    """
    key_cols = ["client_id", "ticket_id", EVENT_TIME_COL]
    nodes = materialize(
        filter_not_null(tickets, *key_cols)
        .groupBy(*key_cols)
        .agg(F.min(extract_cited_ticket_id("demande")).alias("cited"))
    )
    paths = find_roots(_build_citation_edges(nodes))
    thread_sizes = Lookup(
        paths.groupBy("root").agg((F.count("*") + 1).alias("thread_size")), ["root"]
    )
    roots = thread_sizes.table.withColumn("node", F.col("root"))
    thread_members = thread_sizes.attach_to(paths).unionByName(
        roots, allowMissingColumns=True
    )
    with_thread = nodes.withColumn("node", F.struct(*key_cols)).join(
        thread_members, "node", "left"
    )
    root = F.coalesce("root", "node")
    return with_thread.select(
        *key_cols,
        root["ticket_id"].alias("root_ticket_id"),
        root[EVENT_TIME_COL].alias("root_created_ts"),
        F.zeroifnull("depth").cast("int").alias("thread_depth"),
        F.coalesce("thread_size", F.lit(1)).alias("thread_size"),
    )


def _build_citation_edges(nodes: DataFrame) -> DataFrame:
    """Build edges from citing tickets to cited tickets, dropping unresolved citations."""
    client_id = F.col("client_id")
    ticket_id = F.col("ticket_id")
    candidates = nodes.select(client_id, ticket_id.alias("cited"), EVENT_TIME_COL)
    citing = filter_not_null(nodes, "cited")
    resolved = join_as_of(
        citing, candidates, ["client_id", "cited"], EVENT_TIME_COL, strict=True
    )
    parent = F.struct(
        client_id, F.col("cited").alias("ticket_id"), f"match.{EVENT_TIME_COL}"
    )
    return filter_not_null(resolved, "match").select(
        F.struct(client_id, ticket_id, EVENT_TIME_COL).alias("node"),
        parent.alias("parent"),
    )
