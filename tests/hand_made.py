"""Input row builders and assertion helpers. Dates are day offsets, where 1 is 2025-03-01."""

import json
from datetime import date, datetime, timedelta
from itertools import count

from pyspark.sql import DataFrame

from tests.support import assert_same_rows

_COUNTS = ("view_count", "like_count", "comment_count")
_ids = count(1)


def moment(day_offset: float) -> datetime:
    """Convert a day offset to a timestamp. The fractional part sets the time of day."""
    return datetime(2025, 2, 28) + timedelta(days=day_offset)


def day(day_offset: int) -> date:
    """Convert a day offset to a date: 1 is the default run date, -6 starts its seven-day window."""
    return moment(day_offset).date()


def video(
    channel: str, video_id: str, published: float | None, *counts, **overrides
) -> dict:
    """Build a video_stats row. ``counts`` are views, likes and comments, in that order."""
    audit_fields = {
        "updated_on": day(0),
        "inserted_on": day(0),
        "writer": "manual_load",
    }
    published_at = None if published is None else moment(published)
    base_fields = {
        "channel_id": channel,
        "video_id": video_id,
        "published_at": published_at,
    }
    return base_fields | audit_fields | dict(zip(_COUNTS, counts)) | overrides


def staged_video_row(
    channel: str, video_id: str, run: int, *counts, published: float = 0, **overrides
) -> dict:
    """Build a staged_videos row with a monotonically increasing row_id."""
    base_fields = {
        "channel_id": channel,
        "video_id": video_id,
        "run_date": day(run),
        "row_id": next(_ids),
    }
    published_at = f"{moment(published).isoformat()}Z"
    return (
        base_fields
        | {"published_at": published_at}
        | dict(zip(_COUNTS, counts))
        | overrides
    )


def subscriber_log_row(
    channel: str,
    day_offset: int,
    subscriber_count: int | None,
    channel_name: str | None = None,
) -> dict:
    """Build a subscriber_log row."""
    base_fields = {
        "channel_id": channel,
        "channel_name": channel_name,
        "subscriber_count": subscriber_count,
    }
    return base_fields | {
        "snapshot_date": day(day_offset),
        "inserted_on": day(day_offset),
        "writer": "daily_etl",
    }


def response(channel: str, *items, run: int = 1, **overrides) -> dict:
    """Build an API response row with a monotonically increasing response_id."""
    request_fields = {
        "response_id": next(_ids),
        "run_date": day(run),
        "channel_id": channel,
        "page": 1,
    }
    response_fields = {"fetched_at": moment(run), "attempt": 1, "http_status": 200}
    return (
        request_fields
        | response_fields
        | {"body": json.dumps({"items": items})}
        | overrides
    )


def channel_item(channel: str, **statistics) -> dict:
    """Build a channel response item."""
    return {
        "id": channel,
        "snippet": {"title": channel.upper()},
        "statistics": statistics,
    }


def listed(video_id: str, published: str = "2025-02-28T00:00:00Z") -> dict:
    """Build a listing response item."""
    return {"id": {"videoId": video_id}, "snippet": {"publishedAt": published}}


def measured(video_id: str, views: object = "1", duration: str | None = "PT1M") -> dict:
    """Build a statistics response item."""
    details = {"contentDetails": {"duration": duration}}
    return {"id": video_id, "statistics": {"viewCount": views}, **details}


def build_response_tables(*fetches: tuple[int, str, dict]) -> dict[str, list[dict]]:
    """Build response tables for complete fetches, each given as (run, channel, views by video)."""
    return {
        "channel_responses": [
            response(channel, channel_item(channel, subscriberCount="5"), run=run)
            for run, channel, _ in fetches
        ],
        "listing_responses": [
            response(channel, *map(listed, views), run=run)
            for run, channel, views in fetches
        ],
        "statistics_responses": [
            response(channel, *map(measured, views, views.values()), run=run)
            for run, channel, views in fetches
        ],
    }


def assert_rows(df: DataFrame, columns: str, *expected: tuple) -> None:
    """Assert that the space-separated ``columns`` match the expected rows, ignoring row order."""
    assert_same_rows(df.select(*columns.split()).collect(), expected)
