"""Extract topics from requests that match no routing rule."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from guichet.functions.literals import array_literal
from guichet.functions.routing import FOUR_TEAMS, Routing
from guichet.functions.text import normalise_request, words
from guichet.operators.counts import find_frequent_values, mode_per_group
from guichet.operators.forests import find_roots
from guichet.operators.joins import Lookup
from guichet.operators.tickets import filter_not_null
from guichet.storage import materialize

_MIN_WORD_LENGTH = 4
# Sentinel token added to every ticket, so its counts are the ticket totals.
_WILDCARD = ""


def extract_catch_all_topics(
    tickets: DataFrame,
    routing: Routing = FOUR_TEAMS,
    min_share: float = 0.005,
    min_lift: float = 4,
) -> DataFrame:
    """Return one row per topic with its keywords, volume and most frequent type and text.

    A keyword occurs in at least `min_share` of the catch-all tickets and `min_lift` times as often
    as in routed ones, which excludes greetings and boilerplate. Keywords that are usually adjacent
    form one theme. A ticket is assigned the theme of its first keyword, since requests state their
    subject first. Themes are numbered as topics from 1, largest first. Topic 0 holds tickets in
    themes below `min_share` and tickets without a keyword, which resemble routed requests and
    probably just have the wrong type.

    Every word is counted and evaluated. Only one word per large theme is collected to the driver.
    """
    is_catch_all = routing.destination() == routing.catch_all
    catch_all_tickets = materialize(
        tickets.filter(is_catch_all)
        .select(
            "client_id",
            F.col("type_demande").alias("main_type"),
            normalise_request("demande").alias("typical_request"),
        )
        .withColumn("request", F.unhex(F.sha2("typical_request", 256)))
    )
    requests = materialize(
        catch_all_tickets.groupBy("request", "typical_request")
        .count()
        .select(
            "request",
            "count",
            words("typical_request", _MIN_WORD_LENGTH).alias("words"),
        )
    )
    keywords = _extract_keywords(tickets, is_catch_all, min_share, min_lift)
    themes = Lookup(_assign_themes(keywords, requests), ["word"])
    request_themes = (
        themes.attach_to(
            requests.select("request", F.posexplode("words").alias("at", "word"))
        )
        .filter(F.isnotnull("theme"))
        .groupBy("request")
        .agg(F.min_by("theme", "at").alias("theme"))
    )
    assignments = Lookup(request_themes, ["request"]).attach_to(catch_all_tickets)

    frequent_themes = filter_not_null(
        find_frequent_values(assignments, "theme", min_share), "theme"
    ).collect()
    ranked_themes = [
        row.theme
        for row in sorted(frequent_themes, key=lambda row: (-row.nb_tickets, row.theme))
    ]
    theme_rank = F.array_position(
        array_literal(ranked_themes, "string"), F.col("theme")
    )
    topic_id = F.zeroifnull(theme_rank).cast("int")
    assignments = assignments.withColumn("topic_id", topic_id)
    topic_labels = (
        themes.table.withColumn("topic_id", topic_id)
        .filter("topic_id > 0")
        .groupBy("topic_id")
        .agg(
            F.array_join(F.sort_array(F.collect_list("rank"))["word"], ", ").alias(
                "keywords"
            )
        )
    )
    topic_stats = assignments.groupBy("topic_id").agg(
        F.count("*").alias("nb_tickets"),
        F.try_divide(F.count("*"), F.lit(catch_all_tickets.count())).alias(
            "ticket_share"
        ),
        F.count_distinct("client_id").alias("nb_clients"),
    )
    topics = topic_labels.join(topic_stats, "topic_id", "right")
    for column in ("main_type", "typical_request"):
        topics = topics.join(
            mode_per_group(assignments, "topic_id", column), "topic_id", "left"
        )
    return topics


def _extract_keywords(
    tickets: DataFrame, is_catch_all: Column, min_share: float, min_lift: float
) -> Lookup:
    """Return a lookup of the words that meet the frequency and lift thresholds.

    ``own`` is the word's catch-all ticket count, and ``rank`` sorts the most frequent words first.
    """
    terms = F.array_union(words("demande", _MIN_WORD_LENGTH), F.lit([_WILDCARD]))
    counts = materialize(
        tickets.select(F.explode(terms).alias("word"), is_catch_all.alias("is_own"))
        .groupBy("word")
        .agg(
            F.count_if("is_own").alias("own"),
            F.count_if(~F.col("is_own")).alias("routed"),
        )
    )
    catch_all_freq = F.col("own")
    routed_freq = F.col("routed")
    nb_catch_all, nb_routed = counts.filter(F.col("word") == _WILDCARD).select(
        catch_all_freq, routed_freq
    ).first() or (0, 0)
    is_frequent = catch_all_freq >= max(2, min_share * nb_catch_all)
    meets_min_lift = catch_all_freq * float(nb_routed) >= routed_freq * float(
        min_lift * nb_catch_all
    )
    keywords = counts.filter(
        (F.col("word") != _WILDCARD) & is_frequent & meets_min_lift
    )
    rank = F.struct((-catch_all_freq).alias("rarity"), "word")
    return Lookup(keywords.select("word", "own", rank.alias("rank")), ["word"])


def _assign_themes(keywords: Lookup, requests: DataFrame) -> DataFrame:
    """Assign a ``theme`` to each keyword.

    A keyword that is usually adjacent to a more frequent keyword inherits that keyword's theme.
    """
    tokens = F.col("words")
    bigrams = F.transform(
        tokens, lambda word, i: F.struct(word.alias("one"), F.get(tokens, i + 1))
    )
    request_bigrams = requests.select(
        "count", F.inline(F.array_distinct(bigrams)).alias("word", "next")
    )
    next_words = keywords.attach_to(request_bigrams, "inner").select(
        "count", F.col("rank").alias("other"), F.col("next").alias("word")
    )
    edges = (
        keywords.attach_to(next_words, "inner")
        .filter("rank != other")
        .groupBy(
            F.greatest("rank", "other").alias("node"),
            F.least("rank", "other").alias("to"),
        )
        .agg(F.sum("count").alias("together"))
        .filter(2 * F.col("together") > -F.col("node.rarity"))
        .groupBy(F.col("node.word").alias("node"))
        .agg(F.min_by("to.word", F.struct(-F.col("together"), "to")).alias("parent"))
    )
    roots = find_roots(edges).withColumnRenamed("node", "word")
    theme = F.coalesce("root", "word").alias("theme")
    return keywords.table.join(roots, "word", "left").select("word", "rank", theme)
