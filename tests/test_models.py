"""Tests for model accuracy on held-out recorded data and model behaviour on synthetic rows."""

import math
from datetime import UTC, datetime
from itertools import product

import numpy as np
import pandas as pd
import pytest

from guichet.functions.priorities import PRIORITIES, URGENT_PRIORITIES
from guichet.functions.routing import KNOWN_TYPES
from guichet.functions.times import WEEK
from guichet.models import queries
from guichet.models.forecast import forecast_team_tickets
from guichet.models.retention import predict_return_probability
from guichet.models.segments import cluster_clients
from guichet.models.topics import extract_catch_all_topics
from guichet.models.triage import TypeModel, UrgencyModel
from guichet.schemas import ENRICHED_SCHEMA, TICKET_SCHEMA
from guichet.sources.dataset import Dataset
from tests.builders import (
    MONDAY,
    at,
    collect_multiset,
    collect_dicts,
    make_df,
    make_ticket,
    collect_tuples,
)


def collect_pandas(df) -> pd.DataFrame:
    return pd.DataFrame(collect_dicts(df))


def pairwise_auc(scores: pd.Series, is_positive: pd.Series) -> float:
    """Return ROC AUC: the fraction of positive/negative pairs ranked correctly (ties count 0.5)."""
    differences = np.subtract.outer(
        scores[is_positive].values, scores[~is_positive].values
    )
    return (np.sign(differences).mean() + 1) / 2


def test_type_model_beats_majority_class_baseline_on_holdout(spark, recorded_data):
    result_pdf = collect_pandas(queries.classify_request_type(spark, recorded_data))
    labelled_pdf = result_pdf[result_pdf.type_demande.isin(KNOWN_TYPES)]
    baseline_errors = len(labelled_pdf) - labelled_pdf.type_demande.value_counts().max()
    assert (
        labelled_pdf.predicted_type != labelled_pdf.type_demande
    ).sum() <= baseline_errors / 3


def test_urgency_model_meets_auc_threshold_on_holdout(spark, recorded_data):
    result_pdf = collect_pandas(queries.predict_urgency(spark, recorded_data))
    labelled_pdf = result_pdf[result_pdf.priorite.isin(PRIORITIES)]
    assert (
        pairwise_auc(
            labelled_pdf.urgency_score, labelled_pdf.priorite.isin(URGENT_PRIORITIES)
        )
        >= 0.75
    )


def test_retention_model_meets_auc_threshold_on_holdout(spark, recorded_data):
    cutoff = datetime(2026, 1, 5, tzinfo=UTC)
    result_pdf = collect_pandas(
        queries.predict_client_return(spark, recorded_data, cutoff)
    )
    archive_pdf = collect_pandas(
        Dataset(spark, recorded_data).archive().select("client_id", "created_at_ts")
    )
    returning_client_ids = archive_pdf.client_id[
        archive_pdf.created_at_ts.between(cutoff, cutoff + 4 * WEEK, "left")
    ]
    assert (
        pairwise_auc(
            result_pdf.return_score, result_pdf.client_id.isin(returning_client_ids)
        )
        >= 0.8
    )


def test_forecast_beats_four_week_mean_baseline(spark, recorded_data):
    result_pdf = collect_pandas(queries.forecast_team_volume(spark, recorded_data))
    errors = result_pdf[["forecast_tickets", "baseline_tickets"]].sub(
        result_pdf.actual_tickets, axis=0
    )
    assert errors.forecast_tickets.abs().sum() < errors.baseline_tickets.abs().sum()


def test_clients_are_assigned_to_nearest_centroid(spark, data_dir):
    result_pdf = collect_pandas(queries.segment_clients(spark, data_dir))
    features = result_pdf.filter(like="share_")
    centroids = features.groupby(result_pdf.segment_id).mean()
    squared_distances = ((features.values[:, None] - centroids.values) ** 2).sum(axis=2)
    assigned_squared_distances = squared_distances[
        result_pdf.index, result_pdf.segment_id
    ]
    assert list(centroids.index) == [0, 1, 2, 3]
    assert (
        np.isclose(assigned_squared_distances, squared_distances.min(axis=1)).mean()
        >= 0.98
    )
    assert (
        assigned_squared_distances.sum()
        <= 0.6 * ((features - features.mean()) ** 2).values.sum()
    )


@pytest.mark.parametrize(
    "query", [queries.classify_request_type, queries.predict_urgency]
)
def test_edge_case_tickets_are_preserved_and_scored(spark, awkward_data, query):
    result_df = query(spark, awkward_data)
    outbox_df = Dataset(spark, awkward_data).outbox()
    passthrough_columns = [
        name for name in result_df.columns if name in outbox_df.columns
    ]
    rows = collect_tuples(result_df)
    assert collect_multiset(
        row[: len(passthrough_columns)] for row in rows
    ) == collect_multiset(outbox_df.select(passthrough_columns))
    assert all(
        None not in row[len(passthrough_columns) :] and 0 <= row[-1] <= 1
        for row in rows
    )


def test_type_prediction_uses_only_text_and_is_case_insensitive(spark):
    train_rows = [make_ticket(demande="écran figé")] * 3
    train_rows += [
        make_ticket(demande="facture erronée", type_demande="facturation"),
        {},
    ]
    model = TypeModel.fit(make_df(spark, train_rows, TICKET_SCHEMA))
    test_rows = [
        make_ticket(demande=text, type_demande="compte")
        for text in ("facture", "FACTURE", None, "")
    ]
    lowercase_row, uppercase_row, *empty_text_rows = collect_dicts(
        model.predict(make_df(spark, test_rows, TICKET_SCHEMA)).drop("demande")
    )
    assert (
        lowercase_row == uppercase_row
        and lowercase_row["predicted_type"] == "facturation"
    )
    assert [row["predicted_type"] for row in empty_text_rows] == [
        "technique",
        "technique",
    ]


@pytest.mark.usefixtures("either_join")
def test_urgency_score_uses_client_history_and_ignores_ticket_priority(spark):
    train_rows = [
        make_ticket(client_id=1, priorite="critique"),
        make_ticket(client_id=2),
    ] * 20
    model = UrgencyModel.fit(make_df(spark, train_rows, TICKET_SCHEMA))
    test_rows = [
        make_ticket(client_id=client_id, priorite=priority)
        for client_id in (1, 2, 3, None)
        for priority in ("basse", "haute")
    ]
    scored_df = model.score(make_df(spark, test_rows, TICKET_SCHEMA)).select(
        "client_id", "urgency_score"
    )
    score_counts = collect_multiset(scored_df)
    score_by_client = dict(score_counts.keys())
    assert set(score_counts.values()) == {2}
    assert (
        score_by_client[1]
        > score_by_client[3]
        == score_by_client[None]
        > score_by_client[2]
    )


def test_return_scores_ignore_tickets_at_or_after_cutoff(spark):
    days_by_client = {1: [-60, -35, -20, -2, -2], 2: [-60], 3: [-1], None: [-3]}
    history_rows = [
        {"client_id": client_id, "created_at_ts": at(days=n)}
        for client_id in days_by_client
        for n in days_by_client[client_id]
    ]
    ignored_rows = [
        {"client_id": client_id, "created_at_ts": MONDAY} for client_id in (2, 4)
    ] + [{"client_id": 5}]
    expected, actual = (
        sorted(
            collect_tuples(
                predict_return_probability(
                    make_df(spark, rows, ENRICHED_SCHEMA), MONDAY
                )
            )
        )
        for rows in (history_rows, history_rows + ignored_rows)
    )
    assert actual == [(*row[:3], pytest.approx(row[3])) for row in expected]
    active_client, churned_client, _ = expected
    assert active_client[:3] == (1, 5, at(days=-2))
    assert 1 > active_client[3] > churned_client[3] > 0


def test_forecast_captures_weekly_seasonality_and_ignores_outliers(spark):
    daily_volumes = {day: 10 if day % 7 < 5 else 0 for day in range(-84, 0)} | {
        -7: 210,
        1: 500,
    }
    rows = [
        ("steady", at(days=day))
        for day, count in daily_volumes.items()
        for _ in range(count)
    ]
    rows += [
        ("dormant", at(days=-900)),
        ("new", MONDAY),
        (None, at(days=-1)),
        ("steady", None),
    ]
    tickets_df = make_df(spark, rows, "equipe_support string, created_at_ts timestamp")
    result_pdf = collect_pandas(
        forecast_team_tickets(tickets_df, MONDAY.date())
    ).sort_values("jour")
    forecast_by_team = dict(list(result_pdf.groupby("equipe_support")))

    assert set(forecast_by_team) == {"steady", "dormant"}
    assert list(forecast_by_team["dormant"].forecast_tickets) == [0] * 14
    steady_pdf = forecast_by_team["steady"]
    assert list(steady_pdf.forecast_tickets) == pytest.approx(
        ([10] * 5 + [0] * 2) * 2, abs=1
    )
    assert list(steady_pdf.baseline_tickets) == [60, 10, 10, 10, 10, 0, 0] * 2
    assert list(steady_pdf.actual_tickets) == [0, 500] + [0] * 12


@pytest.mark.parametrize("nb_kinds", [0, 1, 3])
def test_segment_count_is_limited_by_distinct_client_profiles(spark, nb_kinds):
    rows = [
        make_ticket(
            client_id=10 * type_index + client_index,
            type_demande=request_type,
            priorite=None,
        )
        for type_index, known_type in enumerate(KNOWN_TYPES[:nb_kinds])
        for client_index in (0, 1)
        for request_type in (known_type, None)
    ]
    segments = collect_multiset(
        cluster_clients(make_df(spark, [*rows, {}], TICKET_SCHEMA)).drop("client_id")
    )
    assert sorted(segment for *_, segment in segments) == list(range(nb_kinds))
    assert all(sum(shares) == 0.5 for *shares, _ in segments)


def test_type_model_reads_training_data_once(spark):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    TypeModel.fit(
        make_df(spark, [make_ticket()] * 50, TICKET_SCHEMA).mapInArrow(
            count_rows, TICKET_SCHEMA
        )
    )
    assert rows_read.value == 50


def test_topic_extraction_finds_synthetic_topics_and_ignores_boilerplate(spark):
    def make_tickets(
        count: int, text: str | None, request_type: str | None
    ) -> list[dict]:
        return [
            make_ticket(client_id=n, demande=text, type_demande=request_type)
            for n in range(count)
        ]

    rows = [
        *make_tickets(50, "Bonjour, écran figé, merci", "technique"),
        *make_tickets(9, "Bonjour, colis perdu, merci", "livraison"),
        *make_tickets(3, "COLIS perdu", None),
        *make_tickets(6, "Bonjour, une formation svp", "autre"),
        *make_tickets(1, "Bonjour, écran figé", "Technique"),
        *make_tickets(1, None, None),
    ]
    assert sorted(
        collect_tuples(extract_catch_all_topics(make_df(spark, rows, TICKET_SCHEMA)))
    ) == [
        (0, None, 2, 0.1, 1, "Technique", "bonjour, écran figé"),
        (1, "colis, perdu", 12, 0.6, 9, "livraison", "bonjour, colis perdu, merci"),
        (2, "formation", 6, 0.3, 6, "autre", "bonjour, une formation svp"),
    ]


def test_topic_is_found_despite_large_vocabulary_of_more_frequent_words(spark):
    boilerplate = " ".join(map("".join, product("bcdfghjklmnpq", repeat=4)))
    assert len(boilerplate.split()) > 20_000
    rows = [make_ticket(demande=boilerplate)] * 3 + [
        make_ticket(demande=boilerplate, type_demande="autre")
    ] * 12
    rows += [make_ticket(demande="colis perdu", type_demande="autre")] * 8
    topics_df = extract_catch_all_topics(make_df(spark, rows, TICKET_SCHEMA))
    assert collect_multiset(
        topics_df.select("keywords", "nb_tickets")
    ) == collect_multiset([(None, 12), ("colis, perdu", 8)])


def test_topic_counts_sum_to_catch_all_ticket_count(spark, data_dir):
    type_counts = collect_multiset(
        Dataset(spark, data_dir).archive().select("type_demande")
    )
    topics_pdf = collect_pandas(queries.discover_request_topics(spark, data_dir))
    assert topics_pdf.nb_tickets.sum() == type_counts.total() - sum(
        type_counts[key] for key in zip(KNOWN_TYPES)
    )
    assert math.isclose(topics_pdf.ticket_share.sum(), 1)
    assert sorted(topics_pdf.topic_id) == list(range(len(topics_pdf)))
