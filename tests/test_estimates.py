"""Check that sketch estimates stay within their documented error bounds."""

import math
from datetime import date

import numpy as np
import pytest

from tests.support import collect_records, query_records, write_inputs
from viewledger.reports.estimates import (
    approx_distinct_videos,
    approx_engagement_quantiles,
    approx_view_percentiles,
)


@pytest.fixture(scope="module")
def crowded_dir(tmp_path_factory):
    """Write more videos for one channel and day than any sketch can represent exactly."""
    views = np.random.default_rng(8).lognormal(6, 3, 60_000).astype(int).tolist()
    videos = [
        {
            "video_id": f"v{n}",
            "channel_id": "c",
            "view_count": count,
            "like_count": n % 97,
        }
        for n, count in enumerate(views)
    ]
    staged = [
        video | {"row_id": n, "run_date": date(2025, 3, 1)}
        for n, video in enumerate(videos)
    ]
    return write_inputs(
        tmp_path_factory.mktemp("crowded"), video_stats=videos, staged_videos=staged
    )


@pytest.fixture(params=["sample_dir", "messy_dir", "crowded_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def pair_with_exact_rows(df, sql, data_dir, *key_cols):
    """Yield (estimated, exact) row pairs by key, asserting that both results have the same keys."""
    results = collect_records(df), query_records(sql, data_dir)
    estimates, exact_rows = (
        sorted(rows, key=lambda row: [row[col] for col in key_cols]) for rows in results
    )
    for estimate, exact in zip(estimates, exact_rows, strict=True):
        assert all(estimate[col] == exact[col] for col in key_cols)
        yield estimate, exact


def test_distinct_video_counts_are_within_three_percent(spark, data_dir):
    sql = """
        SELECT ['channel', 'day', 'all'][grouping(channel_id, run_date)] AS grain,
               coalesce(channel_id, run_date::VARCHAR, 'all') AS group_value,
               count(*) AS readings, count(DISTINCT video_id) AS videos
        FROM staged_videos GROUP BY GROUPING SETS (channel_id, run_date, ()) HAVING readings > 0
    """
    df = approx_distinct_videos(spark, data_dir)
    for estimate, exact in pair_with_exact_rows(
        df, sql, data_dir, "grain", "group_value", "readings"
    ):
        assert estimate["videos"] == pytest.approx(exact["videos"], rel=0.03)


def test_distinct_video_counts_ignore_duplicates_and_row_order(
    spark, crowded_dir, tmp_path
):
    staged = query_records("FROM staged_videos", crowded_dir)
    duplicates_dir = write_inputs(tmp_path, staged_videos=staged[::-3] + staged)
    baseline, with_duplicates = (
        sorted(approx_distinct_videos(spark, input_dir).drop("readings").collect())
        for input_dir in (crowded_dir, duplicates_dir)
    )
    assert baseline == with_duplicates


def test_quantiles_are_within_rank_error_bound(spark, data_dir):
    sql = """
        SELECT channel_id, metric, count(*) AS value_count, list(value ORDER BY value) AS ascending
        FROM (SELECT channel_id, unnest(['views', 'likes_per_view', 'comments_per_view']) AS metric,
                     unnest([view_count, like_count / view_count, comment_count / view_count])
                         AS value
              FROM video_stats WHERE view_count > 0)
        WHERE value >= 0 GROUP BY ALL
    """
    df = approx_engagement_quantiles(spark, data_dir)
    for estimate, exact in pair_with_exact_rows(
        df, sql, data_dir, "channel_id", "metric", "value_count"
    ):
        values = exact["ascending"]
        n = exact["value_count"]
        for col, q in {"p50": 0.5, "p90": 0.9, "p99": 0.99}.items():
            min_rank = max(math.floor((q - 0.001) * n), 1)
            max_rank = math.ceil((q + 0.001) * n)
            assert values[min_rank - 1] <= estimate[col] <= values[max_rank - 1]


def test_percentiles_are_within_tolerance_and_monotonic(spark, data_dir):
    sql = """
        SELECT run_date, video_id, max(view_count) AS view_count,
               cume_dist() OVER (PARTITION BY run_date ORDER BY max(view_count)) AS share
        FROM staged_videos WHERE view_count IS NOT NULL GROUP BY run_date, video_id
    """
    df = approx_view_percentiles(spark, data_dir)
    last_percentile_by_day = {}
    for estimate, exact in pair_with_exact_rows(
        df, sql, data_dir, "run_date", "view_count", "video_id"
    ):
        assert abs(estimate["view_percentile"] - exact["share"]) <= 0.005
        assert (
            last_percentile_by_day.get(exact["run_date"], 0)
            <= estimate["view_percentile"]
            <= 1
        )
        last_percentile_by_day[exact["run_date"]] = estimate["view_percentile"]
