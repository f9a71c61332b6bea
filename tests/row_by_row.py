"""Pure-Python reference implementation of the warehouse logic, processing each batch row by row."""

import re
from collections import defaultdict
from datetime import date, datetime, timedelta

COUNT_COLUMNS = ("view_count", "like_count", "comment_count")
RANK_METRICS = {
    "rank_by_views": "total_views",
    "rank_by_likes": "total_likes",
    "rank_by_comments": "total_comments",
    "rank_by_subscribers": "subscriber_count",
}


def split_by_run_day(rows: list[dict]) -> dict[date, list[dict]]:
    """Split staged rows by run day, oldest first."""
    days = sorted({row["run_date"] for row in rows})
    return {day: [row for row in rows if row["run_date"] == day] for day in days}


def merge(existing_rows: list[dict], batch: list[dict], run_day: date) -> list[dict]:
    """Upsert one batch: update the counts of recent existing videos, then insert new videos."""
    parsed_rows = [
        {**row, "published_at": _parse_timestamp(row["published_at"])} for row in batch
    ]
    valid_rows = [row for row in parsed_rows if row["published_at"]]
    updates_by_id = {}
    for row in sorted(
        valid_rows,
        key=lambda row: [(row[c] is not None, row[c]) for c in COUNT_COLUMNS],
    ):
        if _is_recent(row, run_day):
            updates_by_id[row["video_id"]] = {
                column: row[column] for column in COUNT_COLUMNS
            }
    audit_fields = {"updated_on": run_day, "writer": "daily_etl"}
    existing_ids = {row["video_id"] for row in existing_rows}
    updated_rows = [
        (
            row | updates_by_id[row["video_id"]] | audit_fields
            if row["video_id"] in updates_by_id
            else row
        )
        for row in existing_rows
    ]
    new_rows = [row for row in valid_rows if row["video_id"] not in existing_ids]
    return updated_rows + [
        row | audit_fields | {"inserted_on": run_day} for row in new_rows
    ]


def append(log: list[dict], batch: list[dict], run_day: date) -> list[dict]:
    """Append one batch's valid snapshots whose (channel, date) key is not already in the log."""
    existing_keys = {(row["channel_id"], row["snapshot_date"]) for row in log}
    new_rows = []
    for row in batch:
        snapshot_ts = _parse_timestamp(f"{row['snapshot_day']}T00:00:00Z")
        raw_count = row["subscriber_count"]
        is_valid_count = (
            raw_count is None
            or re.fullmatch(r" *[+-]?\d+ *", raw_count)
            and -(2**31) <= int(raw_count) < 2**31
        )
        if (
            snapshot_ts
            and is_valid_count
            and (row["channel_id"], snapshot_ts.date()) not in existing_keys
        ):
            parsed = {
                "snapshot_date": snapshot_ts.date(),
                "subscriber_count": raw_count and int(raw_count),
            }
            new_rows.append(
                row | parsed | {"inserted_on": run_day, "writer": "daily_etl"}
            )
    return log + new_rows


def compute_ranking(videos: list[dict], log: list[dict], run_day: date) -> list[dict]:
    """Return one day's ranking rows."""
    videos_by_channel = defaultdict(list)
    subscriber_counts = defaultdict(list)
    for video in videos:
        if _is_recent(video, run_day):
            videos_by_channel[video["channel_id"], video["channel_name"]].append(video)
    for snapshot in log:
        if snapshot["snapshot_date"] == run_day:
            subscriber_counts[snapshot["channel_id"]].append(
                snapshot["subscriber_count"] or 0
            )

    rows = []
    for (channel_id, name), channel_videos in videos_by_channel.items():
        row = {
            "channel_id": channel_id,
            "channel_name": name,
            "total_videos": len(channel_videos),
        }
        for total_col, count_col in zip(RANK_METRICS.values(), COUNT_COLUMNS):
            counts = [
                video[count_col]
                for video in channel_videos
                if video[count_col] is not None
            ]
            row[total_col] = sum(counts) if counts else None
        rows += [
            row | {"subscriber_count": count}
            for count in subscriber_counts[channel_id] or [0]
        ]
    for row in rows:
        for name, metric in RANK_METRICS.items():
            value, all_values = row[metric], [other[metric] for other in rows]
            row[name] = (
                1
                if value is None
                else 1 + sum(v is None or v > value for v in all_values)
            )
        row["rank_sum"] = sum(row[name] for name in RANK_METRICS)
    for row in rows:
        row["rank_of_day"] = 1 + sum(
            other["rank_sum"] > row["rank_sum"] for other in rows
        )
        row.update(
            ranking_date=run_day,
            inserted_on=run_day,
            updated_on=run_day,
            writer="daily_etl",
        )
    return rows


def _is_recent(video: dict, run_day: date) -> bool:
    published_at = video["published_at"]
    return published_at is not None and published_at.date() >= run_day - timedelta(
        days=7
    )


def _parse_timestamp(text: str | None) -> datetime | None:
    if not re.fullmatch(
        r"\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?Z", text or ""
    ):
        return None
    try:
        return datetime.fromisoformat(text[:-1])
    except ValueError:
        return None
