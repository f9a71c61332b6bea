"""Parse raw response bodies into typed items and label invalid responses with a reason.

Each body is parsed with its feed's declared schema. The few that do not match fall back to
per-item parsing, so an item with an unexpected structure loses only its mismatched fields.
Objects in which a missing key and JSON null have different meanings are declared as maps, because
a struct cannot distinguish the two.
"""

import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    explode,
    from_json,
    get,
    get_json_object,
    inline,
    lit,
    map_contains_key,
    regexp_replace,
    size,
    struct,
    transform,
    when,
    zip_with,
)

from viewledger.sources.inputs import read_input

HTTP_OK = 200

# HTTP statuses that the API returns when the quota or rate limit is exceeded.
THROTTLING_STATUSES = (403, 429)

# Key columns that identify a request in the two paginated feeds.
PAGE_KEY = ("run_date", "channel_id", "page")

# Maps each count column to its raw item field and its key in the API's statistics object.
COUNT_FIELDS = {
    "view_count": ("view_text", "viewCount"),
    "like_count": ("like_text", "likeCount"),
    "comment_count": ("comment_text", "commentCount"),
}

_STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "unreadable",
}

# Spark would parse the JSON number 12.50 as the string "12.5", so such numbers are quoted first.
# The first pattern is a cheap prefilter that lets most bodies skip the second, which matches a key
# and its unquoted number.
_REFORMATTABLE_NUMBER = r":(?<![0-9]:)\s*(?:-0|-?[0-9]+[.eE])"
_UNQUOTED_NUMBER = r'("(?<=\w")\s*:\s*)(-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)(?=\s*[,}])'

# A random key that no response body can forge, and a pattern for escaped quotes in JSON strings.
_SENTINEL = f"seal_{uuid.uuid4().hex}"
_ESCAPED_QUOTE = r'\\(?:\\|"|u0022)'


@dataclass(frozen=True)
class Feed:
    """An API response type, defined by its item schema and the fields extracted from each item.

    ``fields`` receives the typed item and, if the body did not match the schema, the item's JSON.
    """

    name: str
    item_schema: str
    fields: Callable[[Column, Column], dict[str, Column]]

    @property
    def table(self) -> str:
        """The name of the input table that holds the feed's raw responses."""
        return f"{self.name}_responses"


def _get_or_default(mapping: Column, key: str, default: str) -> Column:
    return when(map_contains_key(mapping, key), mapping[key]).otherwise(default)


def _has_value(item: Column, text: Column, key: str) -> Column:
    """Return whether an item has a non-null value for a key, even one of an unexpected type."""
    return item[key].isNotNull() | get_json_object(text, f"$.{key}").isNotNull()


def _null_if_empty(text: Column) -> Column:
    return when(text != "", text)


def _channel_fields(item: Column, text: Column) -> dict[str, Column]:
    has_required_fields = _has_value(item, text, "snippet") & _has_value(
        item, text, "statistics"
    )
    return {
        "id": item["id"],
        "channel_name": item["snippet"]["title"],
        "subscriber_count": _get_or_default(item["statistics"], "subscriberCount", "0"),
        "is_complete": item["id"].isNotNull() & has_required_fields,
    }


def _listing_fields(item: Column, text: Column) -> dict[str, Column]:
    return {
        "video_id": coalesce(
            _null_if_empty(item["video_id"]), _null_if_empty(item["id"]["videoId"])
        ),
        "title": item["snippet"]["title"],
        "published_at": item["snippet"]["publishedAt"],
        "video_type": _get_or_default(item["snippet"], "liveBroadcastContent", "none"),
    }


def _statistics_fields(item: Column, text: Column) -> dict[str, Column]:
    return {
        "video_id": item["id"],
        "has_statistics": _has_value(item, text, "statistics"),
        "duration_text": item["contentDetails"]["duration"],
        **{
            field: _get_or_default(item["statistics"], key, "0")
            for field, key in COUNT_FIELDS.values()
        },
    }


CHANNEL = Feed(
    "channel",
    "struct<id: string, snippet: struct<title: string>, statistics: map<string, string>>",
    _channel_fields,
)
LISTING = Feed(
    "listing",
    "struct<video_id: string, id: struct<videoId: string>, snippet: map<string, string>>",
    _listing_fields,
)
STATISTICS = Feed(
    "statistics",
    "struct<id: string, contentDetails: struct<duration: string>, statistics: map<string, string>>",
    _statistics_fields,
)
FEEDS = (CHANNEL, LISTING, STATISTICS)


def is_failure() -> Column:
    """Return whether a response row records a timeout or an HTTP error."""
    return ~col("http_status").eqNullSafe(HTTP_OK)


def union_attempts(
    read_table: Callable[[str], DataFrame], feeds: Sequence[Feed] = FEEDS
) -> DataFrame:
    """Load each feed's response table with ``read_table``, add a feed column and union them.

    The channel feed is not paginated, so its requests default to page 1.
    """
    feed_dfs = (
        read_table(feed.table).withColumn("feed", lit(feed.name)) for feed in feeds
    )
    attempts_df = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), feed_dfs
    )
    return attempts_df.fillna({"page": 1})


def read_attempts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all recorded fetch attempts across the three feeds."""
    return union_attempts(lambda table: read_input(spark, data_dir, table))


def read_parsed_responses(
    spark: SparkSession, data_dir: str, feed: Feed, run_day: date | None = None
) -> DataFrame:
    """Read and parse a feed's raw responses for one day or all days."""
    return parse_responses(read_input(spark, data_dir, feed.table, run_day), feed)


def parse_responses(responses_df: DataFrame, feed: Feed) -> DataFrame:
    """Add fault and items columns to a batch or streaming DataFrame with http_status and body.

    ``fault`` is null for a valid response. Otherwise it is the first matching reason: http_error,
    empty_body, malformed, no_items or, for the channel feed, no_channel. ``items`` holds each
    item's extracted fields and zero-based position. Only invalid responses retain their body.
    """
    body = col("body")
    quoted_body = regexp_replace(body, _UNQUOTED_NUMBER, '$1"$2"')
    text = when(
        ~is_failure(),
        when(body.rlike(_REFORMATTABLE_NUMBER), quoted_body).otherwise(body),
    )
    parsed_body = _parse_json_object(text, f"items: array<{feed.item_schema}>")
    fallback_items = when(col("_whole").isNull(), _extract_item_json(text))
    parsed_df = (
        responses_df.transform(_with_column_computed_once, "_whole", parsed_body)
        .transform(_with_column_computed_once, "_split", fallback_items)
        .transform(
            _with_column_computed_once,
            "items",
            _project_item_fields(feed, "_whole.items", "_split"),
        )
        .drop("_whole", "_split")
    )

    items_missing = col("items").isNull()
    rejection_reason = (
        when(is_failure(), "http_error")
        .when(body.isNull() | (body == ""), "empty_body")
        .when(items_missing & _parse_json_object(body).isNull(), "malformed")
        .when(items_missing, "no_items")
    )
    if feed is CHANNEL:
        rejection_reason = rejection_reason.when(
            ~get("items", 0)["is_complete"].eqNullSafe(True), "no_channel"
        )
    validated_df = _with_column_computed_once(parsed_df, "fault", rejection_reason)
    return validated_df.withColumn("body", when(col("fault").isNotNull(), body))


def filter_valid_responses(parsed_df: DataFrame) -> DataFrame:
    """Return the parsed responses that passed validation."""
    return parsed_df.where(col("fault").isNull()).drop("fault", "body")


def explode_items(responses_df: DataFrame) -> DataFrame:
    """Explode the items array into one row per item, keeping the other response columns."""
    return responses_df.select("*", inline("items")).drop("items")


def _parse_json_object(text: Column, *fields: str) -> Column:
    """Parse text as exactly one JSON object matching ``fields``; return null for anything else.

    Spark's parser ignores trailing content after an object. To detect it, the text is wrapped in
    an array and followed by a sentinel that it cannot forge. The result is accepted only if the
    array has exactly two elements and the second is the sentinel.
    """
    wrapped_json = concat(
        lit(f'{{"{_SENTINEL}":['), text, lit(f',{{"{_SENTINEL}":true}}]}}')
    )
    element_fields = ", ".join([*fields, f"{_SENTINEL}: boolean"])
    wrapper_schema = f"{_SENTINEL} array<struct<{element_fields}>>, unreadable string"

    def unwrap(wrapper: Column) -> Column:
        objects = wrapper[_SENTINEL]
        is_valid = (
            wrapper["unreadable"].isNull()
            & (size(objects) == 2)
            & get(objects, 1)[_SENTINEL]
        )
        return when(is_valid, get(objects, 0))

    return get(
        transform(array(from_json(wrapped_json, wrapper_schema, _STRICT_JSON)), unwrap),
        0,
    )


def _extract_item_json(text: Column) -> Column:
    """Return the JSON of each item that is a non-empty object, and null for any other item.

    When parsed as a string, an object looks the same as a string containing JSON. To distinguish
    them, the body is parsed again with escaped quotes masked, which leaves such strings no quotes.
    """
    items, masked_items = (
        _parse_json_object(body, "items: array<string>")["items"]
        for body in (text, regexp_replace(text, _ESCAPED_QUOTE, "_"))
    )
    return zip_with(
        items, masked_items, lambda item, masked: when(masked.rlike(r'\A\{\s*"'), item)
    )


def _project_item_fields(
    feed: Feed, typed_items_col: str, json_items_col: str
) -> Column:
    """Project the feed's fields from the typed items, falling back to parsing each item's JSON."""

    def project_item(item: Column, position: Column) -> Column:
        fields = {
            "position": position,
            **feed.fields(item, get(json_items_col, position)),
        }
        return struct(*(value.alias(name) for name, value in fields.items()))

    fallback_items = transform(
        json_items_col, lambda text: from_json(text, feed.item_schema)
    )
    return transform(coalesce(typed_items_col, fallback_items), project_item)


def _with_column_computed_once(rows: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column through a generator so predicate pushdown cannot duplicate its evaluation."""
    return rows.withColumn(name, explode(array(value)))
