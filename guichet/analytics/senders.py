"""Reconstruct the runs of each sender's ticket counter from a log that has no sender IDs.

Senders differ in their message format (style), and ticket numbers increase with creation time
within a run. Tickets of the same style are grouped into contiguous number ranges, and ranges
separated by small gaps are linked into chains. A chain that starts far above 1 is not a counter
restart, so it continues an earlier chain regardless of the gap size. Two senders with the same
style can be distinguished as long as they do not use the same numbers within the same hour.
"""

from dataclasses import dataclass
from datetime import UTC, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from guichet.functions.times import (
    HOUR,
    parse_iso_timestamp,
    timestamp_literal,
    to_micros,
    time_bucket,
)
from guichet.operators.forests import find_roots
from guichet.operators.joins import (
    Lookup,
    join_as_of,
    join_covering_as_of,
    hint_shuffle_join,
)
from guichet.operators.ordered import OrderedBlocks, Previous, RowNumber
from guichet.operators.tickets import filter_not_null, parse
from guichet.schemas import TICKET_KEY
from guichet.storage import materialize

RUN_KEY = ("sender_style", "started_at", "first_number")

# A reset clock restarts at the Unix epoch. Tickets dated before this cutoff use their send time.
_CLOCK_RESET_CUTOFF = datetime(1971, 1, 1, tzinfo=UTC)
# Maximum count of missing numbers allowed when linking ranges, including single-ticket ranges.
# Larger gaps are only linked between whole chains.
_MAX_SEQUENCE_GAP = 10
# A chain with fewer tickets, or with more numbers missing than present, does not qualify as a run.
# Its tickets either fill gaps in runs or are counted as unplaced.
_MIN_CHAIN_SIZE = 3
# Ranges are split at this length so that an array of all their numbers fits in one row.
_MAX_RANGE_LENGTH = 2**20
# A candidate link is scored as this much older per skipped number, so that an outlier ticket with
# a fast clock does not outrank the true predecessor.
_PENALTY_PER_SKIP = timedelta(minutes=10)


@dataclass(frozen=True)
class RecoveredRuns:
    """One row per run, whose start marks a counter restart, and one per missing number range.

    `nb_unplaced` counts the tickets with a positive number that were not assigned to any run.
    """

    runs: DataFrame
    gaps: DataFrame
    nb_unplaced: int

    def report(self) -> DataFrame:
        """Return one row per run and gap, with null gap columns for runs that have no gaps.

        Any unplaced tickets are counted in ``nb_received`` of an extra, otherwise null row.
        """
        run_lookup = Lookup(self.runs, RUN_KEY)
        complete_runs = run_lookup.table.filter(F.col("nb_missing") == 0)
        unplaced = self.runs.sparkSession.range(min(1, self.nb_unplaced)).select(
            F.lit(self.nb_unplaced).cast("long").alias("nb_received")
        )
        return complete_runs.unionByName(
            run_lookup.attach_to(self.gaps), True
        ).unionByName(unplaced, True)


def recover_runs(messages: DataFrame) -> RecoveredRuns:
    """Reconstruct runs. Each ticket with a positive number counts once, in a run or as unplaced."""
    ticket_numbers = _extract_ticket_numbers(messages)
    chained_ranges = _merge_chains_into_runs(
        _build_chains(materialize(_find_contiguous_ranges(ticket_numbers)))
    )
    assigned_ranges = filter_not_null(chained_ranges, "run")
    gaps = materialize(
        _find_sequence_gaps(assigned_ranges, chained_ranges.filter(F.isnull("run")))
    )
    missing_count = F.sum(_length("first_missing", "last_missing")).alias("lost")
    runs = materialize(
        _aggregate_bounds(assigned_ranges, "run")
        .join(
            hint_shuffle_join(gaps.groupBy(*RUN_KEY).agg(missing_count)),
            list(RUN_KEY),
            "left",
        )
        .select(
            *RUN_KEY,
            "ended_at",
            "last_number",
            (_length("first_number", "last_number") - F.zeroifnull("lost")).alias(
                "nb_received"
            ),
            F.zeroifnull("lost").alias("nb_missing"),
        )
    )
    signed_counts = ticket_numbers.select("nb_tickets").union(
        runs.select(-F.col("nb_received"))
    )
    return RecoveredRuns(
        runs, gaps, signed_counts.agg(F.sum("nb_tickets")).first()[0] or 0
    )


def _length(first: str, last: str) -> Column:
    return F.col(last) - F.col(first) + 1


def _explode_range(first: Column, last: Column) -> Column:
    return F.explode(F.when(first <= last, F.sequence(first, last)))


def _extract_ticket_numbers(messages: DataFrame) -> DataFrame:
    """Extract ticket numbers by style and hour. Style is null for an implausible creation time."""
    created_at = parse_iso_timestamp(F.col("created_at"))
    has_plausible_time = created_at.between(
        timestamp_literal(_CLOCK_RESET_CUTOFF), F.col("msg_ts")
    )
    style = F.concat_ws(
        " | ",
        F.when(F.isnull("msg_key"), "no key").otherwise("keyed"),
        F.regexp_extract(F.col("msg_value").cast("string"), r"\A[^:]*:\s*", 0),
        F.translate("created_at", "123456789", "0" * 9),
    )
    tickets = parse(messages, TICKET_KEY).filter(F.col("ticket_id") > 0)
    deduplicated = tickets.groupBy(*TICKET_KEY).agg(
        F.min(
            F.struct(
                "msg_ts",
                F.when(has_plausible_time, style).alias("sender_style"),
                F.when(has_plausible_time, created_at)
                .otherwise(F.col("msg_ts"))
                .alias("at"),
            )
        ).alias("first")
    )
    return materialize(
        deduplicated.select("first.*", F.col("ticket_id").cast("long").alias("number"))
        .groupBy("sender_style", time_bucket("at", HOUR).alias("hour"), "number")
        .agg(F.min("at").alias("at"), F.count("*").alias("nb_tickets"))
    )


def _find_contiguous_ranges(ticket_numbers: DataFrame) -> DataFrame:
    """Find the ranges of consecutive numbers within each style and hour (gaps and islands)."""
    number = F.col("number")
    range_key = F.struct(number - F.col("place"), F.floor(number / _MAX_RANGE_LENGTH))
    ordered_blocks = OrderedBlocks(ticket_numbers, ["sender_style", "hour"], ["number"])
    return (
        ordered_blocks.scan(ticket_numbers, place=RowNumber())
        .groupBy("sender_style", "hour", range_key.alias("stretch"))
        .agg(
            F.min("at").alias("started_at"),
            F.min("number").alias("first_number"),
            F.max("at").alias("ended_at"),
            F.max("number").alias("last_number"),
        )
        .drop("hour", "stretch")
    )


def _build_chains(ranges: DataFrame) -> DataFrame:
    """Annotate each range with its predecessor's end and ``chain``, its chain's first range."""
    links = materialize(_link_ranges(filter_not_null(ranges, "sender_style")))
    return materialize(
        ranges.withColumn("node", F.struct(*RUN_KEY))
        .join(hint_shuffle_join(links.drop("parent")), "node", "left")
        .join(hint_shuffle_join(find_roots(links)), "node", "left")
        .withColumn("chain", F.coalesce("root", "node"))
        .drop("node", "root", "depth")
    )


def _link_ranges(ranges: DataFrame) -> DataFrame:
    """Link each range to the latest one ending just below it; keep each parent's earliest child."""
    first_number = F.col("first_number")
    starts = ranges.select(
        "sender_style",
        _explode_range(first_number - 1 - _MAX_SEQUENCE_GAP, first_number - 1).alias(
            "number_before"
        ),
        F.col("started_at").alias("at"),
        F.struct(*RUN_KEY).alias("node"),
    )
    ends = ranges.select(
        "sender_style",
        F.col("last_number").alias("number_before"),
        F.col("ended_at").alias("at"),
        F.struct(*RUN_KEY).alias("parent"),
    )
    recency_score = F.unix_micros("match.at") + F.col("number_before") * to_micros(
        _PENALTY_PER_SKIP
    )
    link = F.struct(
        "match.parent", "number_before", F.col("match.at").alias("time_before")
    )
    return (
        filter_not_null(
            join_as_of(starts, ends, ["sender_style", "number_before"], "at"), "match"
        )
        .groupBy("node")
        .agg(F.max_by(link, F.struct(recency_score, "number_before")).alias("link"))
        .groupBy("link.parent", "link.number_before", "link.time_before")
        .agg(F.min("node").alias("node"))
    )


def _aggregate_bounds(ranges: DataFrame, key: str) -> DataFrame:
    """Compute the start, end and ``size`` of each chain or run."""
    return (
        ranges.groupBy(key)
        .agg(
            F.max("last_number").alias("last_number"),
            F.max("ended_at").alias("ended_at"),
            F.sum(_length("first_number", "last_number")).alias("size"),
        )
        .select("*", f"{key}.*")
    )


def _merge_chains_into_runs(chained_ranges: DataFrame) -> DataFrame:
    """Add ``run``, the key of the run's first range, or null if the chain is too small or sparse.

    A chain that starts far above 1 continues the latest chain of the same style that ended at a
    lower number. If several chains match the same predecessor, only the earliest is linked.
    """
    size = F.col("size")
    last_number = F.col("last_number")
    is_valid_chain = (size >= _MIN_CHAIN_SIZE) & (
        2 * size > _length("first_number", "last_number")
    )
    chains = materialize(
        _aggregate_bounds(
            filter_not_null(chained_ranges, "sender_style"), "chain"
        ).filter(is_valid_chain)
    )
    starts = chains.filter(F.col("first_number") > _MAX_SEQUENCE_GAP + 1).select(
        "sender_style", "first_number", F.col("started_at").alias("at"), "chain"
    )
    ends = chains.select(
        "sender_style",
        (last_number + 1).alias("low"),
        starts.agg(F.max("first_number")).scalar().alias("high"),
        F.col("ended_at").alias("at"),
        F.col("chain").alias("parent"),
    )
    chain_links = materialize(
        join_covering_as_of(starts, ends, ["sender_style"], "first_number", "at")
        .groupBy("match.parent", "match.low", "match.at")
        .agg(F.min("chain").alias("node"))
    )
    runs = (
        chains.select(F.col("chain").alias("node"))
        .join(hint_shuffle_join(chain_links), "node", "left")
        .join(hint_shuffle_join(find_roots(chain_links)), "node", "left")
        .select(
            F.col("node").alias("chain"),
            F.coalesce("root", "node").alias("run"),
            "low",
            "at",
        )
    )
    predecessor_cols = {
        "number_before": F.coalesce("number_before", F.col("low") - 1),
        "time_before": F.coalesce("time_before", "at"),
    }
    return materialize(
        Lookup(runs, ["chain"]).attach_to(chained_ranges).withColumns(predecessor_cols)
    )


def _find_sequence_gaps(
    assigned_ranges: DataFrame, unassigned_ranges: DataFrame
) -> DataFrame:
    """Find the number ranges that are missing from runs and not filled by unassigned tickets.

    A ticket with an anomalous format or timestamp belongs to no run. It is assumed to fill the
    latest gap covering its number as of its timestamp. Gaps are never exploded into single numbers.
    """
    candidate_gaps = assigned_ranges.select(
        "run",
        (F.col("number_before") + 1).alias("low"),
        (F.col("first_number") - 1).alias("high"),
        F.col("time_before").alias("at"),
    ).filter("low <= high")
    unassigned_numbers = unassigned_ranges.select(
        _explode_range(F.col("first_number"), F.col("last_number")).alias("number"),
        F.col("ended_at").alias("at"),
    )
    matched_numbers = join_covering_as_of(
        unassigned_numbers, candidate_gaps, [], "number", "at"
    )
    gap_boundaries = materialize(
        matched_numbers.select("match.run", "match.low", "number")
        .union(candidate_gaps.select("run", "low", F.col("high") + 1))
        .distinct()
    )
    return (
        OrderedBlocks(gap_boundaries, ["run", "low"], ["number"])
        .scan(gap_boundaries, before=Previous("number"))
        .select(
            "run.*",
            F.coalesce(F.col("before") + 1, "low").alias("first_missing"),
            (F.col("number") - 1).alias("last_missing"),
        )
        .filter("first_missing <= last_missing")
    )
