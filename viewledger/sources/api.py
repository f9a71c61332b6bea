"""Call the video API from the executors and land every attempt as a response row.

Fetching runs in two phases. The first requests each channel and paginates through its listing.
The second builds statistics requests from those pages and repartitions them, so that a large
channel's requests are spread across all connections instead of the one that fetched its listing.

Each phase is landed as soon as it completes, with raw response bodies. A request is retried if the
daily job would reject its response. A retried Spark task calls the API again, but only the rows
from the last task attempt are retained.
"""

import http.client
import json
import os
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, field
from datetime import UTC, date, datetime
from functools import partial, reduce
from itertools import batched, count
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, monotonically_increasing_id
from pyspark.sql.types import StructType

from viewledger.feeds.pages import build_statistics_requests
from viewledger.feeds.responses import (
    CHANNEL,
    FEEDS,
    HTTP_OK,
    LISTING,
    THROTTLING_STATUSES,
    Feed,
    parse_responses,
)
from viewledger.functions.dates import window_start_date
from viewledger.scratch import checkpoint
from viewledger.session import run_concurrently
from viewledger.settings import MAX_ATTEMPTS
from viewledger.sources.files import Location
from viewledger.sources.inputs import SCHEMAS, input_path, read_input

# HTTP status and response body, or (None, None) after a timeout or connection error.
ApiResponse = tuple[int | None, str | None]

# Sends one request, given its endpoint and query parameters.
Transport = Callable[[str, Mapping[str, str]], ApiResponse]

API_KEY_ENV_VAR = "VIDEO_API_KEY"
PAGE_SIZE = 50

# Endpoint and base query parameters for each feed.
ENDPOINTS = {
    "channel": ("channels", {"part": "snippet,statistics"}),
    "listing": ("search", {"part": "snippet", "order": "date", "type": "video"}),
    "statistics": ("videos", {"part": "statistics,contentDetails"}),
}

_ATTEMPT_SCHEMA = (
    "feed string, channel_id string, page int, fetched_at timestamp_ntz, attempt int, "
    "http_status int, body string"
)
_ATTEMPTS_PER_BATCH = 500


class Attempt(NamedTuple):
    """A single request attempt and its response."""

    feed: str
    channel_id: str
    page: int
    fetched_at: datetime
    attempt: int
    http_status: int | None
    body: str | None

    def document(self) -> dict | None:
        """Return the parsed JSON body, or None if ``parse_responses`` would flag it as invalid."""
        try:
            # NaN and Infinity are not valid JSON; parse_constant=int rejects both.
            payload = json.loads(self.body or "", parse_constant=int)
        except (ValueError, RecursionError):
            return None
        items = payload.get("items") if isinstance(payload, dict) else None
        if self.http_status != HTTP_OK or not isinstance(items, list):
            return None
        if self.feed == CHANNEL.name:
            channel = items[0] if items and isinstance(items[0], dict) else {}
            if any(channel.get(key) is None for key in ("id", "snippet", "statistics")):
                return None
        return payload


@dataclass(frozen=True)
class HttpTransport:
    """Transport that sends requests to a live API over HTTP."""

    base_url: str
    api_key: str = field(repr=False)
    timeout_seconds: float = 30.0

    def __call__(self, endpoint: str, params: Mapping[str, str]) -> ApiResponse:
        query = urllib.parse.urlencode({**params, "key": self.api_key})
        try:
            with self._open(
                f"{self.base_url.rstrip('/')}/{endpoint}?{query}"
            ) as response:
                return response.status, response.read().decode(
                    "utf-8", errors="replace"
                )
        except (OSError, http.client.HTTPException):
            return None, None

    def _open(self, url: str) -> http.client.HTTPResponse | urllib.error.HTTPError:
        try:
            return urllib.request.urlopen(url, timeout=self.timeout_seconds)
        except urllib.error.HTTPError as error_response:
            return error_response


@dataclass(frozen=True)
class RateLimits:
    """Job-wide API rate limits. The backoff delay doubles with each failed attempt."""

    connections: int = 16
    calls_per_second: float = 50.0
    retry_pause_seconds: float = 1.0
    throttled_pause_seconds: float = 10.0


class RateLimitedClient:
    """API client that enforces one task's share of the rate limit and retries with backoff."""

    def __init__(self, transport: Transport, limits: RateLimits):
        self._transport = transport
        self._limits = limits
        self._not_before = 0.0

    def call(
        self, feed: str, channel_id: str, page: int, **params: str
    ) -> list[Attempt]:
        """Send a request until it succeeds or reaches ``MAX_ATTEMPTS``; return every attempt."""
        endpoint, base_params = ENDPOINTS[feed]
        attempts = []
        for attempt in range(1, MAX_ATTEMPTS + 1):
            time.sleep(max(self._not_before - time.monotonic(), 0))
            started_at = time.monotonic()
            fetched_at = datetime.now(UTC).replace(tzinfo=None)
            status, body = self._transport(endpoint, {**base_params, **params})
            attempts.append(
                Attempt(feed, channel_id, page, fetched_at, attempt, status, body)
            )
            self._not_before = (
                started_at + self._limits.connections / self._limits.calls_per_second
            )
            if attempts[-1].document():
                break
            self._not_before = max(
                self._not_before, time.monotonic() + self._pause(status, attempt)
            )
        return attempts

    def _pause(self, status: int | None, failure_count: int) -> float:
        limits = self._limits
        is_throttled = status in THROTTLING_STATUSES
        base_delay = (
            limits.throttled_pause_seconds
            if is_throttled
            else limits.retry_pause_seconds
        )
        return base_delay * 2 ** (failure_count - 1)


def fetch_responses(
    channels: DataFrame,
    run_day: date,
    transport: Transport,
    limits: RateLimits,
    first_id: int = 1,
) -> Iterator[DataFrame]:
    """Fetch all three feeds for each distinct channel_id, yielding the attempts of each phase."""

    def run_phase(
        requests: DataFrame, perform: Callable[..., Iterator[Attempt]]
    ) -> DataFrame:
        fetch_partition = partial(
            _fetch_partition, perform, RateLimitedClient(transport, limits)
        )
        return checkpoint(
            requests.repartition(limits.connections)
            .mapInPandas(fetch_partition, _ATTEMPT_SCHEMA)
            .withColumn("response_id", first_id + monotonically_increasing_id())
            .withColumn("run_date", lit(run_day))
        )

    since = f"{window_start_date(run_day)}T00:00:00Z"
    attempts = run_phase(
        channels.select("channel_id").distinct(),
        partial(_fetch_channel_and_listings, since),
    )
    yield attempts
    stats_requests = build_statistics_requests(
        parse_responses(attempts.where(col("feed") == LISTING.name), LISTING)
    )
    yield run_phase(
        stats_requests.select("channel_id", "page", "video_ids"), _fetch_statistics
    )


def land_responses(attempts: DataFrame, data_dir: str) -> None:
    """Append fetched attempts to the three response tables in ``data_dir``.

    Tables are partitioned by ``run_date`` so that each run reads only its own files. An existing
    unpartitioned table stays unpartitioned, because Spark cannot read a mixed layout.
    """

    def write_feed(feed: Feed) -> None:
        schema = StructType.fromDDL(SCHEMAS[feed.table])
        df = attempts.where(col("feed") == feed.name).to(schema)
        table_dir = Location(attempts.sparkSession, input_path(data_dir, feed.table))
        is_partitioned = all(name.startswith("run_date=") for name in table_dir.names())
        df.write.parquet(
            table_dir.path, "append", partitionBy="run_date" if is_partitioned else None
        )

    run_concurrently(
        attempts.sparkSession, *(partial(write_feed, feed) for feed in FEEDS)
    )


def fetch_tracked_channels(
    spark: SparkSession,
    data_dir: str,
    run_day: date,
    transport: Transport,
    limits: RateLimits = RateLimits(),
    landing_dir: str | None = None,
) -> DataFrame:
    """Fetch every tracked channel, land the responses and return the attempts without bodies.

    Responses are written to ``landing_dir``, which defaults to ``data_dir``, where the daily job
    reads them. New response IDs exceed all existing ones, so a refetch supersedes earlier responses.
    """
    landing_dir = landing_dir or data_dir
    tracked_channels = read_input(spark, data_dir, "tracked_channels")
    first_id = 1 + max(_last_response_id(spark, landing_dir, feed) for feed in FEEDS)
    phase_results = []
    for attempts in fetch_responses(
        tracked_channels, run_day, transport, limits, first_id
    ):
        land_responses(attempts, landing_dir)
        phase_results.append(attempts.drop("body"))
    return reduce(DataFrame.union, phase_results)


def fetch_over_http(
    spark: SparkSession,
    data_dir: str,
    run_day: date,
    base_url: str,
    limits: RateLimits = RateLimits(),
) -> DataFrame:
    """Fetch and land a day's responses from a live API, using the key in ``VIDEO_API_KEY``."""
    transport = HttpTransport(base_url, os.environ[API_KEY_ENV_VAR])
    return fetch_tracked_channels(spark, data_dir, run_day, transport, limits)


def _last_response_id(spark: SparkSession, data_dir: str, feed: Feed) -> int:
    """Return the maximum response ID, or 0. Fail before using API quota if the path is a file."""
    location = Location(spark, input_path(data_dir, feed.table))
    if location.is_file():
        raise NotADirectoryError(
            f"{location.path} must be a folder for responses to land in"
        )
    if not location.exists():
        return 0
    return (
        read_input(spark, data_dir, feed.table).agg(F.max("response_id")).first()[0]
        or 0
    )


def _fetch_partition(
    perform: Callable[..., Iterator[Attempt]],
    connection: RateLimitedClient,
    batches: Iterator[pd.DataFrame],
) -> Iterator[pd.DataFrame]:
    requests = (
        request for batch in batches for request in batch.itertuples(index=False)
    )
    attempts = (
        attempt for request in requests for attempt in perform(connection, *request)
    )
    for attempt_batch in batched(attempts, _ATTEMPTS_PER_BATCH):
        yield pd.DataFrame(list(attempt_batch)).astype({"http_status": "Int32"})


def _fetch_channel_and_listings(
    since: str, connection: RateLimitedClient, channel_id: str
) -> Iterator[Attempt]:
    yield from connection.call("channel", channel_id, 1, id=channel_id)
    search_params = {
        "channelId": channel_id,
        "publishedAfter": since,
        "maxResults": str(PAGE_SIZE),
    }
    seen_tokens = set()
    for page in count(1):
        attempts = connection.call("listing", channel_id, page, **search_params)
        yield from attempts
        next_token = (attempts[-1].document() or {}).get("nextPageToken")
        if not next_token or next_token in seen_tokens:
            return
        seen_tokens.add(next_token)
        search_params["pageToken"] = next_token


def _fetch_statistics(
    connection: RateLimitedClient, channel_id: str, page: int, ids: str
) -> Iterator[Attempt]:
    yield from connection.call("statistics", channel_id, page, id=ids)
