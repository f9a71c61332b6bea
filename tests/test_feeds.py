"""Response body parsing tests. All bodies, including the corrupt ones, are synthetic."""

import json
import random
from datetime import date, datetime

from tests.support import read_input_rows, collect_records, write_inputs
from viewledger.feeds.pages import pair_by_position
from viewledger.feeds.quarantine import (
    quarantine_responses,
    rejected_items_table,
    rejected_responses_table,
)
from viewledger.feeds.records import (
    read_channel_responses,
    read_listing_responses,
    read_statistics_responses,
)
from viewledger.feeds.responses import (
    CHANNEL,
    FEEDS,
    LISTING,
    STATISTICS,
    parse_responses,
    read_parsed_responses,
    filter_valid_responses,
)
from viewledger.plans.staging import stage_videos
from viewledger.sources.warehouse import Warehouse


def parse(spark, feed, *bodies):
    df = spark.createDataFrame(
        [(200, body) for body in bodies], "http_status int, body string"
    )
    return collect_records(parse_responses(df, feed))


def response(*items, response_id=1):
    return {
        "response_id": response_id,
        "run_date": date(2025, 3, 1),
        "channel_id": "CH1",
        "page": 1,
        "fetched_at": datetime(2025, 3, 1, 22),
        "attempt": 1,
        "http_status": 200,
        "body": json.dumps({"items": items}),
    }


def listed(video_id):
    snippet = {"title": f"Video {video_id}", "publishedAt": "2025-02-28T12:00:00Z"}
    return {"id": {"videoId": video_id}, "snippet": snippet}


def statistics_item(video_id, views, duration="PT3M"):
    statistics = {"viewCount": str(views), "likeCount": "100"}
    return {
        "id": video_id,
        "contentDetails": {"duration": duration},
        "statistics": statistics,
    }


CHANNEL_ITEM = {
    "id": "CH1",
    "snippet": {"title": "One"},
    "statistics": {"subscriberCount": "10000"},
}


def test_body_must_be_single_json_object_with_items_array(spark):
    malformed = [
        " ",
        "null",
        "5",
        '"text"',
        '[{"items": []}]',
        '{"items": []} trailing',
        '{"items": []}}',
        '{"items": []}{"items": []}',
        '{"items": []},{}',
        '{"items": [{"a": 1}]',
        '{"items": [{"a": 1},]}',
        '{"items": [{"a": NaN}]}',
        '{"items": [], "a": 01}',
        '{"items": [], "a": "raw\nbreak"}',
        '{"items": [], "a": "\\q"}',
        "{'items': []}",
    ]
    without_items = [
        "{}",
        '{"items": null}',
        '{"items": "[]"}',
        '{"items": {}}',
        '{"ITEMS": []}',
    ]
    expected = {
        **dict.fromkeys(
            ['{"items": []}', '\n {"a": {"items": 1},\r\n"items" : [1, null]}\t']
        ),
        **dict.fromkeys([None, ""], "empty_body"),
        **dict.fromkeys(malformed, "malformed"),
        **dict.fromkeys(without_items, "no_items"),
    }
    errors = [row["fault"] for row in parse(spark, LISTING, *expected)]
    assert dict(zip(expected, errors)) == expected


def test_validation_of_fuzzed_bodies_matches_strict_json_parser(spark):
    rng = random.Random(9)
    valid_body = json.dumps(
        {
            "items": [statistics_item("a", 1), {"n": 1.5}],
            "pageInfo": {"size": [2, None]},
        }
    )

    def fuzz_body():
        start = rng.randrange(1, len(valid_body))
        token = rng.choice(["", "null", *'{}[]",:\\ \n0.e-'])
        return (
            valid_body[:start]
            + token
            + valid_body[start + rng.choice([0, 1, 2, 20, 999]) :]
        )

    def get_error(body):
        try:
            return (
                None if isinstance(json.loads(body).get("items"), list) else "no_items"
            )
        except json.JSONDecodeError:
            return "malformed"

    bodies = [fuzz_body() for _ in range(5_000)]
    assert [row["fault"] for row in parse(spark, STATISTICS, *bodies)] == list(
        map(get_error, bodies)
    )


def test_unquoted_numbers_keep_original_formatting(spark):
    numbers = ["8750", "12.50", "1e3", "1.0E-2", "-0", "123456789012345678901234567890"]
    template = '{"items": [{"id": "c", "snippet": {}, "statistics": {"subscriberCount" : %s}}]}'
    parsed = parse(spark, CHANNEL, *(template % number for number in numbers))
    assert [row["items"][0].subscriber_count for row in parsed] == numbers


def test_json_like_strings_are_preserved(spark):
    titles = ['score": 1.50, more', ": 1.50}", '{"a": 1e3}', "é 🔥 &amp; \\ \t"]
    body = json.dumps({"items": [{"snippet": {"title": title}} for title in titles]})
    (row,) = parse(spark, LISTING, body)
    assert [item.title for item in row["items"]] == titles


def test_malformed_item_keeps_valid_fields_and_does_not_affect_other_items(spark):
    items = [
        7,
        None,
        [listed("nested")],
        {"id": "plain", "video_id": "own", "snippet": {"liveBroadcastContent": None}},
        {"id": {"videoId": "inner"}, "video_id": "", "snippet": "odd"},
        {"id": {"playlistId": "p"}, "snippet": {"liveBroadcastContent": "live"}},
    ]
    (row,) = parse(spark, LISTING, json.dumps({"items": items}))
    assert [
        (item.position, item.video_id, item.video_type) for item in row["items"]
    ] == [
        (0, None, "none"),
        (1, None, "none"),
        (2, None, "none"),
        (3, "own", None),
        (4, "inner", "none"),
        (5, None, "live"),
    ]


def test_readers_return_valid_records_and_quarantine_invalid_records(spark, tmp_path):
    data_dir = write_inputs(
        tmp_path / "data",
        channel_responses=[response(CHANNEL_ITEM), response(response_id=2)],
        listing_responses=[response(listed("a"), listed(None))],
        statistics_responses=[
            response(statistics_item("a", 1000), statistics_item("b", 1, None))
        ],
    )
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    (channel,) = read_channel_responses(
        spark, data_dir, warehouse.folder.path
    ).collect()
    (video,) = read_listing_responses(spark, data_dir, warehouse.folder.path).collect()
    (stats,) = read_statistics_responses(
        spark, data_dir, warehouse.folder.path
    ).collect()

    assert (channel.channel_name, channel.subscriber_count) == ("One", "10000")
    assert (video.video_id, video.title) == ("a", "Video a")
    assert stats[-5:] == (1000, 100, 0, 180, False)
    expected_reasons = {
        rejected_responses_table(CHANNEL): "no_channel",
        rejected_items_table(LISTING): "no_id",
        rejected_items_table(STATISTICS): "no_duration",
    }
    for spec, reason in expected_reasons.items():
        assert [row.reason for row in warehouse.table(spec).read().collect()] == [
            reason
        ]


def test_missing_duration_misaligns_positional_join_but_not_id_join(spark, tmp_path):
    data_dir = write_inputs(
        tmp_path,
        tracked_channels=[{"channel_id": "CH1"}],
        channel_responses=[response(CHANNEL_ITEM)],
        listing_responses=[response(*map(listed, "abc"))],
        statistics_responses=[
            response(
                statistics_item("a", 1),
                statistics_item("b", 2, None),
                statistics_item("c", 3),
            )
        ],
    )
    by_position_df = pair_by_position(spark, data_dir).select(
        "video_id", "view_count", "mispaired"
    )
    by_id_df = stage_videos(spark, data_dir).select("video_id", "view_count")
    assert sorted(by_position_df.collect()) == [("a", 1, False), ("b", 3, True)]
    assert sorted(by_id_df.collect()) == [("a", 1), ("c", 3)]


def test_accepted_and_quarantined_responses_reconcile_with_input(
    spark, messy_dir, tmp_path
):
    for _ in range(2):
        quarantine_responses(spark, messy_dir, str(tmp_path))
    for feed in FEEDS:
        body_by_id = {
            row["response_id"]: row["body"]
            for row in read_input_rows(messy_dir, feed.table)
        }
        table = Warehouse(spark, str(tmp_path)).table(rejected_responses_table(feed))
        rejected = table.read().collect()
        accepted = filter_valid_responses(
            read_parsed_responses(spark, messy_dir, feed)
        ).collect()
        assert sorted(row.response_id for row in accepted + rejected) == sorted(
            body_by_id
        )
        assert all(row.body == body_by_id[row.response_id] for row in rejected)
