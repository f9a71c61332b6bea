"""Generate small input tables with frequent ties, duplicates, nulls and boundary cases.

All data, including the malformed text, is synthetic.
"""

import json
import random
from datetime import date, datetime, time, timedelta

RUN_DAY = date(2025, 3, 1)

_ABSENT = object()
_CHANNELS = [f"CH{n}" for n in range(14)] + ["ch1", "CH1 "]
_NAMES = [None, "", " ", "Alpha", "alpha ", "ÉCLAIR", "éclair", "Ｚ", "🎙"]
_TITLES = [
    None,
    "",
    "NULL",
    "#Go #go\t#ÑU\n#a_1",
    "x#no &#39; ##no #yes#no",
    'say "hi", \\ #ケゾ!',
    " padded\r\n#go ",
    "#é # #٣",
]
_TYPES = ["none", "none", "live", "upcoming", "LIVE", None]
_COUNTS = [None, -1, 0, 0, 1, 5, 5, 40, 999, 1_000, 10_000, 250_000, 5_000_000_000]
_DURATIONS = [None, 0, 59, 60, 61, 4_000]
_BAD_TIMESTAMPS = [
    None,
    "",
    "unknown",
    "Today",
    "2025-02-30T10:00:00Z",
    "2025-02-27T24:00:00Z",
    "2025-02-27 10:00:00",
    "2025-02-27T10:00:00+01:00",
    "2025-02-27T10:00:00Z\n",
]
_COUNT_TEXTS = [
    "7",
    "7",
    "120",
    33,
    " 12 ",
    "1e3",
    "12.7",
    "-1",
    "12d",
    "1e30",
    "",
    None,
    _ABSENT,
]
_DURATION_TEXTS = [
    "PT59S",
    "PT1M",
    "P0D",
    "P1W2DT3H4M5.75S",
    "PT4M13S",
    "PT",
    "P1Y",
    None,
    _ABSENT,
]
_SUBSCRIBER_TEXTS = [
    "10",
    "10",
    "2500",
    " 7 ",
    "+3",
    "-4",
    "1.2K",
    "",
    "2147483648",
    None,
]
_BAD_BODIES = [
    None,
    "",
    " ",
    "<html>",
    '{"items": [{"id"',
    "[]",
    "null",
    "{}",
    '{"items": {}}',
]


def generate_messy_tables(seed: int) -> dict[str, list[dict]]:
    """Return rows for every input table."""
    generator = _MessyDataGenerator(seed)
    return {
        "tracked_channels": [
            {"channel_id": name} for name in [*_CHANNELS[:-4], "CH0", "silent"]
        ],
        "video_stats": [generator.stored_video() for _ in range(500)],
        "subscriber_log": [generator.logged_snapshot() for _ in range(220)],
        "staged_videos": [generator.staged_video(row_id) for row_id in range(1_200)],
        "staged_subscribers": [
            generator.staged_snapshot(row_id) for row_id in range(160)
        ],
        "channel_responses": [
            generator.response(n, generator.channel_items) for n in range(130)
        ],
        "listing_responses": [
            generator.response(n, generator.listing_items) for n in range(220)
        ],
        "statistics_responses": [
            generator.response(n, generator.statistics_items) for n in range(220)
        ],
    }


def _drop_absent_fields(**fields) -> dict:
    return {key: value for key, value in fields.items() if value is not _ABSENT}


class _MessyDataGenerator(random.Random):
    def usually(self, default, *alternatives):
        return default if self.random() < 0.85 else self.choice(alternatives)

    def day(self, min_offset: int, max_offset: int) -> date:
        return RUN_DAY + timedelta(days=self.randint(min_offset, max_offset))

    def moment(self, day: date) -> datetime:
        times = (time(), time(), time(2, 30), time(17), time(23, 59, 59, 999_999))
        return datetime.combine(day, self.choice(times))

    def instant_text(self, day: date) -> str | None:
        return self.usually(f"{self.moment(day).isoformat()}Z", *_BAD_TIMESTAMPS)

    def channel(self) -> dict:
        channel_id = "CH0" if self.random() < 1 / 3 else self.choice(_CHANNELS)
        is_renamed = self.random() < 0.02
        name = self.choice(_NAMES) if is_renamed else f"Name of {channel_id}"
        return {"channel_id": channel_id, "channel_name": name}

    def video(self, video_number: int) -> dict:
        channel = self.channel()
        return {
            **channel,
            "video_id": self.usually(
                f"{channel['channel_id']}-{video_number}", "shared", "SHARED"
            ),
            "title": self.choice(_TITLES),
            "video_type": self.choice(_TYPES),
            "view_count": self.choice(_COUNTS),
            "like_count": self.choice(_COUNTS),
            "comment_count": self.choice(_COUNTS),
            "duration_seconds": self.choice(_DURATIONS),
        }

    def stored_video(self) -> dict:
        day = self.day(-45, -8) if self.random() < 0.9 else self.day(-8, 2)
        return {
            **self.video(self.randint(-40, 2)),
            "published_at": self.usually(self.moment(day), None, datetime(2024, 1, 1)),
            "inserted_on": day + timedelta(days=self.randint(-2, 3)),
            "updated_on": day + timedelta(days=self.randint(-1, 8)),
            "writer": self.usually("daily_etl", "manual_load"),
        }

    def staged_video(self, row_id: int) -> dict:
        video_number = self.randint(0, 8)
        published_on = RUN_DAY + timedelta(
            days=2 * video_number - 8 + self.usually(0, -1, 3, -400)
        )
        run_date = RUN_DAY + timedelta(
            days=max(2 * video_number - 8 + self.randint(-1, 9), 0)
        )
        return {
            **self.video(video_number),
            "row_id": row_id,
            "run_date": run_date,
            "published_at": self.instant_text(published_on),
        }

    def logged_snapshot(self) -> dict:
        day = self.usually(self.day(-24, -2), RUN_DAY)
        return {
            **self.channel(),
            "snapshot_date": day,
            "subscriber_count": self.choice(
                [None, 0, -3, 10, 10, 11, 500, 2_147_483_647]
            ),
            "inserted_on": day,
            "writer": "daily_etl",
        }

    def staged_snapshot(self, row_id: int) -> dict:
        invalid_dates = (
            None,
            "",
            "2025-02-30",
            "2025-3-1",
            "01/03/2025",
            "2025-03-01 ",
        )
        return {
            **self.channel(),
            "row_id": row_id,
            "run_date": self.day(0, 3),
            "snapshot_day": self.usually(self.day(-1, 3).isoformat(), *invalid_dates),
            "subscriber_count": self.choice(_SUBSCRIBER_TEXTS),
        }

    def response(self, response_id: int, make_items) -> dict:
        channel_id = self.choice(_CHANNELS)
        run_date = self.day(0, 1)
        minutes = self.choice([0, 0, 5, 10, 10.001, 20])
        body = json.dumps(
            {"items": make_items(channel_id), "kind": "page"},
            indent=self.usually(None, 2),
        )
        return {
            "response_id": response_id,
            "run_date": run_date,
            "channel_id": channel_id,
            "page": self.choice([1, 1, 3]),
            "fetched_at": datetime.combine(run_date, time(23, 50))
            + timedelta(minutes=minutes),
            "attempt": self.randint(1, 3),
            "http_status": self.usually(self.usually(200, 500), None, 403, 429),
            "body": self.usually(body, *_BAD_BODIES),
        }

    def part(self, **fields):
        return self.usually(_drop_absent_fields(**fields), None, _ABSENT, {}, "odd")

    def channel_items(self, channel_id: str) -> list:
        item = _drop_absent_fields(
            id=self.usually(channel_id, "CH2", None, _ABSENT),
            snippet=self.part(
                title=self.usually(f"Name of {channel_id}", *_NAMES, _ABSENT)
            ),
            statistics=self.part(
                subscriberCount=self.choice([*_SUBSCRIBER_TEXTS, 44, _ABSENT])
            ),
        )
        return self.usually([item], [], [None, item], [item, {"id": "second"}])

    def listing_items(self, channel_id: str) -> list:
        def make_item(video_id: str) -> dict:
            return _drop_absent_fields(
                id=self.usually(
                    {"videoId": video_id},
                    video_id,
                    {"videoId": ""},
                    {"playlistId": "p"},
                ),
                video_id=self.usually(_ABSENT, video_id, "", None),
                snippet=self.part(
                    title=self.choice([*_TITLES, 2025, _ABSENT]),
                    publishedAt=self.instant_text(self.day(-8, 1)),
                    liveBroadcastContent=self.choice([*_TYPES, _ABSENT]),
                ),
            )

        return [
            self.usually(make_item(video_id), None, 5, [])
            for video_id in self.page_of(channel_id)
        ]

    def statistics_items(self, channel_id: str) -> list:
        def make_item(video_id: str) -> dict:
            keys = ("viewCount", "likeCount", "commentCount")
            return _drop_absent_fields(
                id=self.usually(video_id, video_id.lower(), None, _ABSENT),
                contentDetails=self.part(duration=self.choice(_DURATION_TEXTS)),
                statistics=self.part(
                    **{key: self.choice(_COUNT_TEXTS) for key in keys}
                ),
            )

        return [make_item(video_id) for video_id in self.page_of(channel_id)]

    def page_of(self, channel_id: str) -> list[str]:
        return [
            f"{channel_id}-{self.randint(0, 4)}" for _ in range(self.randint(0, 12))
        ]
