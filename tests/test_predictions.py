"""Tests that the models beat simple baselines on held-out data without temporal leakage."""

import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from rostervault.model import DIALOGS, GROUP_LOG
from rostervault.plans.predictions import queries, sql
from rostervault.plans.predictions.abuse import rank_inviters
from rostervault.plans.predictions.forecast import forecast_joins
from rostervault.plans.predictions.outcomes import predict_writing
from rostervault.plans.predictions.recommendations import PRIOR_JOINS, select_top_items
from rostervault.plans.predictions.segments import segment
from rostervault.sources.scratch import store
from rostervault.sources.tables import read_table, read_tables
from tests.datasets import LOADED_AT, write_dataset
from tests.support import to_multiset, make_df, fetch_sql_rows

OUTCOME_MODELS = [
    pytest.param(queries.predict_member_writes, sql.HELD_OUT_WRITES, id="writing"),
    pytest.param(queries.predict_early_leave, sql.HELD_OUT_LEAVES, id="leaving"),
]


def area_under_curve(labels, scores) -> float:
    is_positive = np.array(labels) == 1
    mean_rank = pd.Series(scores).rank()[is_positive].mean()
    return (mean_rank - (is_positive.sum() + 1) / 2) / (~is_positive).sum()


def scores_by_join(predictions_df) -> dict:
    rows = predictions_df.collect()
    scores = {row[:3]: row[3] for row in rows}
    assert len(scores) == len(rows) and all(
        0 <= score <= 1 for score in scores.values()
    )
    return scores


@pytest.mark.parametrize("query, truth", OUTCOME_MODELS)
def test_outcome_models_beat_group_average_baseline(spark, medium_data, query, truth):
    scores = scores_by_join(query(spark, medium_data))
    examples = fetch_sql_rows(truth, medium_data)
    assert len(scores) == len(examples) > 1_000
    predicted = [scores[example[:3]] for example in examples]
    *_, labels, group_rates = zip(*examples)
    assert (
        area_under_curve(labels, predicted)
        > area_under_curve(labels, group_rates) + 0.05
    )
    assert np.mean(predicted) == pytest.approx(np.mean(labels), abs=0.03)


@pytest.mark.parametrize("query, truth", OUTCOME_MODELS)
def test_outcome_models_score_every_held_out_join_in_messy_data(
    spark, messy_data, query, truth
):
    expected = {example[:3] for example in fetch_sql_rows(truth, messy_data)}
    assert expected and set(scores_by_join(query(spark, messy_data))) == expected


def test_scores_do_not_depend_on_future_data(spark, small_data):
    log_df, dialogs_df = read_tables(spark, small_data, GROUP_LOG, DIALOGS)
    full_scores = scores_by_join(predict_writing(log_df, dialogs_df))
    cutoff = sorted(joined_at for _, _, joined_at in full_scores)[
        len(full_scores) // 4
    ].isoformat()
    truncated_dfs = log_df.where(col("datetime") <= cutoff), dialogs_df.where(
        col("message_ts") < cutoff
    )
    cutoff_scores = scores_by_join(predict_writing(*truncated_dfs))
    assert cutoff_scores and cutoff_scores == pytest.approx(
        {key: full_scores[key] for key in cutoff_scores}, abs=1e-6
    )


def collect_checked_recommendations(spark, data_dir):
    """Return each user's validated recommendations and groups joined before and after the cutoff."""
    past_groups = defaultdict(set)
    future_groups = defaultdict(set)
    recommendations = defaultdict(list)
    for user, group, is_before_cutoff in fetch_sql_rows(
        sql.JOINS_AROUND_CUTOFF, data_dir
    ):
        (past_groups if is_before_cutoff else future_groups)[user].add(group)
    for row in sorted(queries.recommend_groups(spark, data_dir).collect()):
        recommendations[row.user_id].append(row)
    known_groups = set().union(*past_groups.values())
    assert set(recommendations) <= set(past_groups)
    for user, user_groups in past_groups.items():
        rows, eligible = recommendations[user], known_groups - user_groups
        assert [row[1] for row in rows] == list(range(1, min(5, len(eligible)) + 1))
        assert len({row.group_id for row in rows} & eligible) == len(rows)
        assert all(row.score >= next_row.score for row, next_row in zip(rows, rows[1:]))
    recommended_groups = {
        user: {row.group_id for row in rows} for user, rows in recommendations.items()
    }
    return recommended_groups, past_groups, future_groups


def test_recommendations_beat_popularity_baseline(spark, medium_data):
    recommended_groups, past_groups, future_groups = collect_checked_recommendations(
        spark, medium_data
    )
    member_counts = Counter(
        group for groups in past_groups.values() for group in groups
    )
    popular_groups = sorted(
        member_counts, key=lambda group: (-member_counts[group], group)
    )
    baseline = {
        user: [g for g in popular_groups if g not in user_groups][:5]
        for user, user_groups in past_groups.items()
    }
    hits, baseline_hits = (
        sum(
            not future_groups[user].isdisjoint(groups)
            for user, groups in groups_by_user.items()
        )
        for groups_by_user in (recommended_groups, baseline)
    )
    assert hits > 2 * baseline_hits


def test_top_items_match_brute_force_scoring(spark):
    rng = random.Random(3)
    community_by_item = {item: item % 4 * (item < 30) for item in range(-2, 36)}
    weights = {
        (owner, item): rng.choice([0.25, 0.5, 1.0])
        for owner in range(60)
        for item in rng.sample(
            sorted(community_by_item), rng.choice([1, 2, 3, 9, 35, 38])
        )
    }
    total_weight = sum(weights.values())
    community_volumes = Counter(community_by_item[item] for _, item in weights)
    item_weights = {
        item: sum(w for (_, i), w in weights.items() if i == item)
        for item in community_by_item
    }
    expected = []
    for owner in range(60):
        owner_join_counts = Counter(
            community_by_item[item]
            for item_owner, item in weights
            if item_owner == owner
        )
        scores = {
            item: weight / total_weight
            + owner_join_counts[community_id]
            * (weight / (community_volumes[community_id] + PRIOR_JOINS))
            for (item, weight), community_id in zip(
                item_weights.items(), community_by_item.values()
            )
            if (owner, item) not in weights
        }
        top_items = sorted(scores, key=lambda item: (-scores[item], item))[:5]
        expected += [
            (owner, rank, item, scores[item])
            for rank, item in enumerate(top_items, start=1)
        ]

    interactions = [(*pair, weight) for pair, weight in weights.items()]
    interactions = make_df(
        spark, interactions, "owner bigint, item bigint, weight double"
    )
    items = [
        (item, community_id, community_volumes[community_id])
        for item, community_id in community_by_item.items()
    ]
    items = make_df(spark, items, "item bigint, community_id bigint, volume bigint")
    result_df = select_top_items(
        store(interactions, "joins", weight=F.sum("weight")), store(items, "items"), 5
    )
    assert to_multiset(result_df) == to_multiset(expected)


def test_recommends_remaining_groups_when_few_are_eligible(spark, tmp_path, as_if_huge):
    pairs = [(group, user) for user in range(1, 13) for group in range(user)]
    log = [
        (*pair, None, "add", datetime(2023, 1, 1), LOADED_AT, "s3")
        for pair in pairs * 2
    ]
    log += [
        (50, 1, None, "add", None, LOADED_AT, "s3"),
        (51, 60, None, "leave", LOADED_AT, LOADED_AT, "s3"),
    ]
    recommended_groups, _, _ = collect_checked_recommendations(
        spark, write_dataset(tmp_path, group_log=log)
    )
    assert (recommended_groups[10], recommended_groups[12]) == ({10, 11}, set())


def test_segmentation_converges_to_compact_clusters(spark, medium_data):
    groups_pdf = queries.segment_groups(spark, medium_data).toPandas()
    features = np.column_stack(
        [np.log(groups_pdf.members), groups_pdf.filter(like="_share")]
    )
    features, segments = (features - features.mean(axis=0)) / features.std(
        axis=0
    ), groups_pdf.segment
    assert set(segments) == set(range(5))
    centroids = np.array(
        [features[segments == segment_id].mean(axis=0) for segment_id in range(5)]
    )
    nearest_centroid = np.linalg.norm(features[:, None] - centroids, axis=2).argmin(
        axis=1
    )
    assert (nearest_centroid == segments).mean() >= 0.98
    assert ((features - centroids[segments]) ** 2).sum() <= 0.6 * (features**2).sum()


@pytest.mark.parametrize("sizes", [[3, 3, 3], [3, 3, 90]])
def test_groups_with_identical_features_share_segment(spark, sizes):
    ddl = (
        "members bigint, invited_share double, leave_share double, writer_share double"
    )
    result_df = segment(make_df(spark, [(size, 0.1, 0.0, 1.0) for size in sizes], ddl))
    assert (
        len(to_multiset(result_df, "members", "segment"))
        == len(to_multiset(result_df, "segment"))
        == len(set(sizes))
    )


@pytest.mark.parametrize(
    "dataset, largest_error", [("medium_data", 0.85), ("messy_data", None)]
)
def test_forecast_beats_naive_four_week_baseline(
    spark, request, dataset, largest_error
):
    data_dir = request.getfixturevalue(dataset)
    forecast = sorted(queries.forecast_group_joins(spark, data_dir).collect())
    ground_truth = sorted(fetch_sql_rows(sql.JOINS_AROUND_FORECAST, data_dir))
    assert [row[:2] for row in forecast] == [row[:2] for row in ground_truth]
    predicted = np.array([row.predicted_joins for row in forecast])
    _, baseline, actual = np.array(ground_truth).T
    assert np.isfinite(predicted).all() and (predicted >= 0).all()
    if largest_error:
        assert (
            abs(predicted - actual).mean()
            < largest_error * abs(baseline - actual).mean()
        )


def test_forecast_ignores_data_in_forecast_horizon(spark, small_data):
    log_df = read_table(spark, small_data, GROUP_LOG)
    assert to_multiset(forecast_joins(log_df)) == to_multiset(
        forecast_joins(log_df.where("datetime < '2024-06-01'"))
    )


def test_old_join_events_still_increase_forecast(spark, tmp_path):
    create_events = [
        (group, 0, None, "create", datetime(2023, 1, 1)) for group in (1, 2)
    ]
    old_join_events = [
        (1, user, None, "add", datetime(2023, 6, 1)) for user in range(1, 900)
    ]
    log_df = read_table(
        spark,
        write_dataset(tmp_path, group_log=create_events + old_join_events),
        GROUP_LOG,
    )
    active_forecast, inactive_forecast = (
        row.predicted_joins for row in sorted(forecast_joins(log_df).collect())
    )
    assert active_forecast > inactive_forecast


def test_ranks_all_inviters_with_reinvite_abuser_first(spark, small_data):
    log_df, dialogs_df = (
        read_table(spark, small_data, spec) for spec in (GROUP_LOG, DIALOGS)
    )
    start, synthetic_events = datetime(2024, 6, 1), []
    for user in range(60):
        synthetic_events += [
            (-1, user, 100 + user, "add", start),
            (-1, user, None, "leave", start),
        ]
        synthetic_events += [
            (-1, user, -5, "add", start + timedelta(days=9, seconds=user))
        ]
        synthetic_events += [(-1, user, None, "leave", start + timedelta(days=10))]
    log_df = log_df.union(make_df(spark, synthetic_events, GROUP_LOG.ddl))
    ranking_df = rank_inviters(log_df, dialogs_df)
    inviters_df = log_df.where("event = 'add' AND user_id_from <> user_id").select(
        "user_id_from"
    )
    assert to_multiset(ranking_df, "user_id_from") == to_multiset(
        inviters_df.distinct()
    )
    assert ranking_df.where("abuse_rank = 1").first()[:2] == (-5, 60)


def test_spammer_outranks_legitimate_high_volume_and_bursty_inviters(spark, tmp_path):
    rng, start, log, dialogs = random.Random(9), datetime(2024, 1, 1), [], []
    spammer = 1
    high_volume_inviter = 2
    bursty_inviter = 3

    def simulate_invite(
        inviter, user, invited_at, leave_probability, write_probability
    ):
        log.append((inviter, user, inviter, "add", invited_at, LOADED_AT, "s3"))
        if rng.random() < leave_probability:
            log.append(
                (
                    inviter,
                    user,
                    None,
                    "leave",
                    invited_at + timedelta(days=1),
                    LOADED_AT,
                    "s3",
                )
            )
        if rng.random() < write_probability:
            dialogs.append(
                (len(dialogs), user, inviter, invited_at + timedelta(hours=1))
            )

    log += [(0, user, None, "add", start, LOADED_AT, "s3") for user in range(2, 400)]
    for n in range(1, 301):
        simulate_invite(
            high_volume_inviter, 99 + n, start + timedelta(hours=5 * n), 0.2, 0.5
        )
        simulate_invite(10 + n % 80, 99 + n, start + timedelta(hours=7 * n), 0.2, 0.5)
    for n in range(1, 31):
        simulate_invite(spammer, 1_000 + n, start + timedelta(seconds=20 * n), 0.8, 0.0)
        simulate_invite(
            bursty_inviter, 99 + n, start + timedelta(seconds=20 * n), 0.0, 1.0
        )
    log += [
        *log[-40:],
        (5, 5, 5, "add", start, LOADED_AT, "s3"),
        (6, 7, 6, "add", None, LOADED_AT, "s3"),
    ]

    data_dir = write_dataset(tmp_path, group_log=log, dialogs=dialogs)
    ranking = (
        queries.detect_invite_abuse(spark, data_dir).orderBy("abuse_rank").collect()
    )
    assert [row.abuse_rank for row in ranking] == list(range(1, 85))
    assert [row.user_id_from for row in ranking if row.is_suspect] == [spammer]
    assert ranking[0][:5] == (spammer, 30, 30, 1.0, 1.0)
