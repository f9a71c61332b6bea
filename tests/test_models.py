"""Test models against brute-force results and held-out outcomes, and check for target leakage."""

from datetime import date, datetime, timedelta

import numpy as np
import pandas as pd
import pytest

from tests.hand_made import assert_rows, staged_video_row, subscriber_log_row, video
from tests.support import (
    assert_same_rows,
    connect_duckdb,
    read_input_rows,
    write_inputs,
)
from viewledger.crosscheck import load_statement
from viewledger.models.anomalies import inflated_channels, suspicious_engagement
from viewledger.models.effects import channel_and_slot_effects
from viewledger.models.forecasts import (
    forecast_subscribers,
    forecast_week_views,
    predict_high_engagement,
)
from viewledger.models.profiles import (
    PROFILE_FEATURES,
    segment_channels,
    similar_channels,
)

PROFILES_SQL = """
    SELECT channel_id, ln(avg(view_count)), sum(like_count) / sum(view_count),
           sum(comment_count) / sum(view_count), avg((duration_seconds < 60)::INT)
    FROM video_stats
    WHERE view_count > 0 AND like_count >= 0 AND comment_count >= 0 AND duration_seconds IS NOT NULL
    GROUP BY ALL ORDER BY channel_id
"""
FIRST_WEEKS_SQL = f"""
    SELECT video_id, published_on, max(view_count) FILTER (run_date - published_on = 1) AS early,
           max(view_count) FILTER (run_date - published_on = 6) AS target
    FROM (SELECT *, min(published_at::DATE) OVER (PARTITION BY video_id) AS published_on
          FROM ({load_statement("valid_readings")}) WHERE view_count >= 0)
    GROUP BY ALL HAVING early IS NOT NULL AND published_on >= DATE '2025-03-05' ORDER BY video_id
"""
ENGAGEMENT_SQL = """
    SELECT channel_id, video_id, max(published_at)::DATE AS published_on,
           20 * max(like_count) >= max(view_count)
    FROM video_stats WHERE published_at IS NOT NULL AND view_count > 0 AND like_count >= 0
    GROUP BY ALL HAVING published_on >= DATE '2025-02-15'
"""
LAST_KNOWN_SQL = f"""
    SELECT channel_id, DATE '2025-02-22' + unnest(range(7))::INT, last_known
    FROM (SELECT channel_id, arg_max(subscriber_count, snapshot_date) AS last_known
          FROM ({load_statement("daily_snapshots")})
          WHERE subscriber_count > 0 AND snapshot_date < DATE '2025-02-22' GROUP BY ALL)
"""


@pytest.fixture(params=["sample_dir", "messy_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def query(data_dir, sql):
    with connect_duckdb(data_dir) as connection:
        return connection.sql(sql).fetchall()


def standardised_profiles(data_dir):
    rows = query(data_dir, PROFILES_SQL)
    features = np.array([row[1:] for row in rows])
    return [row[0] for row in rows], (features - features.mean(axis=0)) / features.std(
        axis=0
    )


def test_similar_channels_match_brute_force_nearest_neighbours(spark, data_dir):
    ids, points = standardised_profiles(data_dir)
    expected = []
    for channel_id, point in zip(ids, points):
        candidates = zip(np.linalg.norm(points - point, axis=1).tolist(), ids)
        nearest = sorted(pair for pair in candidates if pair[1] != channel_id)[:5]
        expected += [
            (channel_id, n, other, dist)
            for n, (dist, other) in enumerate(nearest, start=1)
        ]
    assert_same_rows(similar_channels(spark, data_dir).collect(), expected)


def test_similar_channels_break_ties_by_smallest_id(spark, tmp_path):
    video = {
        "view_count": 10,
        "like_count": 1,
        "comment_count": 0,
        "duration_seconds": 30,
    }
    ids = "abcdefghij"
    data_dir = write_inputs(
        tmp_path, video_stats=[video | {"channel_id": channel_id} for channel_id in ids]
    )
    expected = [
        (channel_id, rank, other, 0.0)
        for channel_id in ids
        for rank, other in enumerate(ids.replace(channel_id, "")[:5], start=1)
    ]
    assert_same_rows(similar_channels(spark, data_dir).collect(), expected)


@pytest.mark.parametrize("tables", ["sample_dir", "large_dir", "messy_dir"])
def test_segmentation_converges_to_compact_clusters(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    ids, points = standardised_profiles(data_dir)
    rows = sorted(segment_channels(spark, data_dir).collect())
    assert_same_rows([row[:-1] for row in rows], zip(ids, *points.T.tolist()))

    segments = np.array([row.segment for row in rows])
    assert set(segments) == set(range(5))
    centroids = np.array([points[segments == n].mean(axis=0) for n in range(5)])
    nearest = np.linalg.norm(points[:, None] - centroids, axis=2).argmin(axis=1)
    assert (nearest == segments).mean() >= 0.97
    assert ((points - centroids[segments]) ** 2).sum() <= 0.5 * (points**2).sum()


@pytest.mark.parametrize("profiles", [1, 2, 5, 6])
def test_segment_count_matches_distinct_profiles_up_to_five(spark, tmp_path, profiles):
    counts = {"like_count": 0, "comment_count": 0, "duration_seconds": 30}
    videos = [
        {"channel_id": f"c{n}", "video_id": f"v{n}", "view_count": views, **counts}
        for n, views in enumerate(
            [10] * 300 + [10, 11, 12, 10**6, 10**9, 13][:profiles]
        )
    ]
    rows = segment_channels(spark, write_inputs(tmp_path, video_stats=videos)).collect()
    by_reach = [
        segment for _, segment in sorted({(row.z_reach, row.segment) for row in rows})
    ]
    assert len(by_reach) == profiles and by_reach == sorted(by_reach)
    assert set(by_reach) == set(range(min(profiles, 5)))
    assert {row[feature] for row in rows for feature in PROFILE_FEATURES[1:]} == {0.0}


def test_channel_and_slot_effects_match_closed_form_ridge_solution(spark, data_dir):
    sql = """
        SELECT channel_id, ((isodow(published_at) - 1) * 24 + hour(published_at))::VARCHAR,
               ln(1 + view_count)
        FROM video_stats WHERE published_at IS NOT NULL AND view_count >= 0
    """
    videos = pd.DataFrame(query(data_dir, sql), columns=["channel", "slot", "y"])
    dummies = pd.get_dummies(videos[["channel", "slot"]], prefix_sep=":", dtype=float)
    design = dummies.to_numpy()
    y = (videos.y - videos.y.mean()).to_numpy()
    factors = np.exp(
        np.linalg.solve(design.T @ design + 10 * np.eye(design.shape[1]), design.T @ y)
    )
    expected = [
        (*name.split(":", 1), int(dummies[name].sum()), factor)
        for name, factor in zip(dummies, factors.tolist())
    ]
    assert_same_rows(channel_and_slot_effects(spark, data_dir).collect(), expected)


def test_forecasts_return_expected_rows_with_finite_non_negative_values(
    spark, data_dir
):
    expected_by_job = {
        forecast_week_views: [row[:-1] for row in query(data_dir, FIRST_WEEKS_SQL)],
        predict_high_engagement: query(data_dir, ENGAGEMENT_SQL),
        forecast_subscribers: query(data_dir, LAST_KNOWN_SQL),
    }
    for job, expected in expected_by_job.items():
        rows = job(spark, data_dir).collect()
        assert_same_rows([row[:-1] for row in rows], expected)
        assert rows and all(0 <= row[-1] < np.inf for row in rows)


def test_week_views_forecast_beats_early_views_baseline_on_held_out_videos(
    spark, sample_dir
):
    predicted = {
        row[0]: row[-1] for row in forecast_week_views(spark, sample_dir).collect()
    }
    outcomes = query(sample_dir, FIRST_WEEKS_SQL)
    labelled = [
        (predicted[video_id], early, actual)
        for video_id, _, early, actual in outcomes
        if actual is not None
    ]
    forecast, early, target = np.log1p(labelled).T
    assert len(labelled) >= 100
    assert np.median(abs(forecast - target)) <= 0.3 * np.median(abs(early - target))


def test_high_engagement_classifier_meets_auc_threshold_on_held_out_videos(
    spark, sample_dir
):
    rows = predict_high_engagement(spark, sample_dir).collect()
    positives = np.array([row.high_probability for row in rows if row.is_high])
    negatives = np.array([row.high_probability for row in rows if not row.is_high])
    assert (
        min(len(positives), len(negatives)) >= 100 and max(*positives, *negatives) <= 1
    )
    assert (positives[:, None] > negatives).mean() >= 0.85


def test_subscriber_forecast_beats_last_count_baseline_on_held_out_days(
    spark, sample_dir
):
    actuals = {
        row[:2]: row[2] for row in query(sample_dir, load_statement("daily_snapshots"))
    }
    rows = forecast_subscribers(spark, sample_dir).collect()
    labelled = [
        (*row[2:], actuals[row[:2]]) for row in rows if actuals.get(row[:2], 0) > 0
    ]
    baseline, forecast, actual = np.array(labelled).T
    assert len(labelled) >= 500
    assert np.mean(abs(forecast - actual) / actual) <= 0.5 * np.mean(
        abs(baseline - actual) / actual
    )


def test_forecasts_have_no_target_leakage(spark, tiny_dir, tmp_path):
    def triple_targets(table, column, is_target):
        rows = read_input_rows(tiny_dir, table)
        return [
            r | {column: 3 * r[column]} if r[column] and is_target(r) else r
            for r in rows
        ]

    cutoff_dates = {
        video_id: day + timedelta(days=1)
        for video_id, day, *_ in query(tiny_dir, FIRST_WEEKS_SQL)
    }
    held_out_keys = {row[:2] for row in query(tiny_dir, ENGAGEMENT_SQL)}
    altered_dir = write_inputs(
        tmp_path,
        staged_videos=triple_targets(
            "staged_videos",
            "view_count",
            lambda row: row["run_date"] > cutoff_dates.get(row["video_id"], date.max),
        ),
        video_stats=triple_targets(
            "video_stats",
            "like_count",
            lambda row: (
                row["channel_id"],
                row["video_id"],
            )
            in held_out_keys,
        ),
        subscriber_log=triple_targets(
            "subscriber_log",
            "subscriber_count",
            lambda row: row["snapshot_date"] > date(2025, 2, 21),
        ),
    )
    for job in (forecast_week_views, predict_high_engagement, forecast_subscribers):
        before, after = (
            job(spark, input_dir).drop("is_high")
            for input_dir in (tiny_dir, altered_dir)
        )
        assert_same_rows(after.collect(), before.collect())


def test_flags_purchased_views_but_not_viral_growth(spark, tmp_path):
    day = date(2025, 3, 1)

    def make_row(video_id, views, likes):
        return {
            "channel_id": "c",
            "video_id": video_id,
            "view_count": views,
            "like_count": likes,
        }

    histories = {
        "bought": [(2_000, 100), (52_000, 110), (52_500, 112)],
        "viral": [(2_000, 100), (52_000, 2_400)],
        "likes hidden": [(2_000, 100), (52_000, 0)],
        "tiny": [(20, 1), (500, 1)],
    }
    staged = [
        make_row(video_id, *counts) | {"run_date": day + timedelta(days=age)}
        for video_id, history in histories.items()
        for age, counts in enumerate(history)
    ]
    stored = [make_row(f"usual {n}", 2_000 + n, 100) for n in range(30)]
    stored.append(make_row("bought earlier", 90_000, 100))
    stored = [
        row | {"updated_on": day, "published_at": datetime(2025, 2, 1)}
        for row in stored
    ]
    data_dir = write_inputs(tmp_path, staged_videos=staged * 2, video_stats=stored)

    flagged = {
        row.video_id: row for row in suspicious_engagement(spark, data_dir).collect()
    }
    evidence = {video_id: row.evidence for video_id, row in flagged.items()}
    assert evidence == {"bought": "jump", "bought earlier": "outlier"}
    assert flagged["bought"].read_on == date(2025, 3, 2)
    assert flagged["bought"].unexplained_views == pytest.approx(50_000 - 10 * 20)

    (channel,) = inflated_channels(spark, data_dir).collect()
    unexplained = sum(row.unexplained_views for row in flagged.values())
    views = sum(row["view_count"] for row in stored) + sum(
        h[-1][0] for h in histories.values()
    )
    assert channel[1:] == pytest.approx(
        (35, 2, views, unexplained, unexplained / views)
    )


def test_consecutive_view_spikes_all_count_without_skewing_baseline(run):
    counts = ((1, 2_000, 100), (2, 52_000, 101), (3, 100_000, 102))
    staged = [staged_video_row("c", "v", *row) for row in counts]
    (channel,) = run(inflated_channels, staged_videos=staged).collect()
    assert channel.unexplained_share == pytest.approx(0.98, abs=0.001)


def test_spike_detection_falls_back_to_comments_when_likes_are_hidden(run):
    counts = [("bought", 1, 2_000, 100, 100), ("bought", 2, 900_000, 0, 100)]
    counts += [("viral", 1, 2_000, 100, 100), ("viral", 2, 900_000, None, 30_000)]
    flagged = run(
        suspicious_engagement,
        staged_videos=[staged_video_row("c", *row) for row in counts],
    )
    assert_rows(
        flagged, "video_id evidence unexplained_views", ("bought", "jump", 898_000.0)
    )


def test_single_video_channel_uses_global_baseline(run):
    stored = [video(f"c{n}", f"v{n}", 0, 2_000, 100) for n in range(20)]
    stored += [video("small", "bought", 0, 90_000, 100)] * 6
    stored += [video("big", "real", 0, 90_000, 4_000)]
    assert_rows(
        run(suspicious_engagement, video_stats=stored),
        "video_id evidence",
        ("bought", "outlier"),
    )


def test_detects_injected_view_spikes_with_high_precision_and_recall(
    spark, sample_dir, run
):
    def collect_video_ids(df):
        return {row.video_id for row in df.collect()}

    # Simulate purchasing 20x a video's views. Half of the affected videos also hide their likes.
    already_flagged = collect_video_ids(suspicious_engagement(spark, sample_dir))
    staged = read_input_rows(sample_dir, "staged_videos")
    pre_spike_rows = {
        row["video_id"]: row for row in staged if row["run_date"] == date(2025, 3, 7)
    }
    later_run_ids = {
        row["video_id"] for row in staged if row["run_date"] > date(2025, 3, 7)
    }
    high_view_ids = {
        video_id
        for video_id, row in pre_spike_rows.items()
        if (row["view_count"] or 0) >= 1_000
    }
    injected = sorted(high_view_ids & later_run_ids - already_flagged)[::2]
    for row in staged:
        if (
            row["video_id"] in injected
            and row["run_date"] > date(2025, 3, 7)
            and row["view_count"]
        ):
            row["view_count"] += 20 * pre_spike_rows[row["video_id"]]["view_count"]
            row["like_count"] = (
                row["like_count"] if row["video_id"] in injected[::2] else 0
            )
    stored = read_input_rows(sample_dir, "video_stats")
    detected = (
        collect_video_ids(
            run(suspicious_engagement, staged_videos=staged, video_stats=stored)
        )
        - already_flagged
    )
    true_positives = len(detected.intersection(injected))
    assert (
        len(injected) >= 50
        and true_positives >= 0.85 * len(injected)
        and true_positives >= 0.95 * len(detected)
    )
    assert len(already_flagged) <= 0.02 * len(
        {row["video_id"] for row in staged + stored}
    )


def test_old_snapshots_contribute_to_subscriber_trend(run):
    log = [
        subscriber_log_row("c", -7 - age, round(1e6 * 0.99 ** max(age - 22, 0)))
        for age in range(200)
    ]
    rows = run(forecast_subscribers, subscriber_log=log).collect()
    assert len(rows) == 7 and all(
        row.predicted_subscribers > row.last_known for row in rows
    )


@pytest.mark.parametrize(
    "job",
    [
        similar_channels,
        segment_channels,
        channel_and_slot_effects,
        forecast_week_views,
        predict_high_engagement,
        forecast_subscribers,
        suspicious_engagement,
        inflated_channels,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, job):
    assert job(spark, empty_dir).collect() == []
