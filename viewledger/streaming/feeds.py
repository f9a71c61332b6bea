"""Streaming jobs for raw API responses."""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, window

from viewledger.feeds.quarantine import find_rejected_responses
from viewledger.feeds.records import is_listed, is_measured
from viewledger.feeds.responses import (
    LISTING,
    PAGE_KEY,
    STATISTICS,
    THROTTLING_STATUSES,
    union_attempts,
    explode_items,
    is_failure,
    parse_responses,
    filter_valid_responses,
)
from viewledger.functions.parsing import parse_instant
from viewledger.operators.joins import anti_join, lookup, semi_join
from viewledger.scratch import checkpoint
from viewledger.session import run_concurrently
from viewledger.sources.inputs import read_input
from viewledger.sources.warehouse import Marks, TableSpec, Warehouse
from viewledger.streaming.runner import TriggerConfig, StreamJob

LISTED_VIDEOS = TableSpec(
    "listed_videos",
    "response_id bigint, position int, run_date date, channel_id string, video_id string, "
    "title string, published_at timestamp_ntz, video_type string",
    dated_by="run_date",
)
REJECTED_LISTINGS = TableSpec(
    "listed_videos_rejects",
    "response_id bigint, position int, run_date date, channel_id string, reason string, "
    "body string",
    dated_by="run_date",
)

_ITEM_KEY = "run_date date, channel_id string, page int, video_id string"
_LISTING_SIDE = TableSpec(
    "matched_statistics_listed",
    f"{_ITEM_KEY}, listing_response_id bigint, listing_position int, listed_at timestamp_ntz, "
    "title string",
    dated_by="run_date",
)
_STATISTICS_SIDE = TableSpec(
    "matched_statistics_measured",
    f"{_ITEM_KEY}, statistics_response_id bigint, statistics_position int, "
    "measured_at timestamp_ntz, view_text string, duration_text string",
    dated_by="run_date",
)
MATCHED_STATISTICS = TableSpec(
    "matched_statistics",
    "listing_response_id bigint, listing_position int, statistics_response_id bigint, "
    "statistics_position int, channel_id string, video_id string, title string, view_text string, "
    "duration_text string, run_date date",
    dated_by="run_date",
)

FETCH_ERROR_RATES = TableSpec(
    "fetch_error_rates",
    "feed string, window_start timestamp_ntz, responses bigint, failures bigint, throttled bigint, "
    "retries bigint, failure_rate double",
    dated_by="window_start",
)

# Statistics match a listing only if they were fetched at most this long after it.
MATCH_WITHIN = timedelta(minutes=10)


def stream_listing_ingest(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Parse incoming listings, append the videos of tracked channels and return the table.

    Invalid responses and items without a video id are quarantined.
    """
    warehouse = Warehouse(spark, warehouse_dir)

    def ingest_batch(batch_df: DataFrame, marks: Marks) -> None:
        channels_df = read_input(spark, data_dir, "tracked_channels")
        parsed_df = checkpoint(parse_responses(batch_df, LISTING))
        items_df = explode_items(filter_valid_responses(parsed_df))
        videos_df = semi_join(
            items_df.where(col("video_id").isNotNull()), channels_df, ["channel_id"]
        )
        videos_df = videos_df.withColumn(
            "published_at", parse_instant(col("published_at"))
        )
        missing_id_df = items_df.where(col("video_id").isNull()).withColumn(
            "reason", lit("no_id")
        )
        rejected_df = find_rejected_responses(parsed_df, LISTING).unionByName(
            missing_id_df, allowMissingColumns=True
        )
        run_concurrently(
            spark,
            partial(warehouse.table(LISTED_VIDEOS).append, videos_df, marks),
            partial(warehouse.table(REJECTED_LISTINGS).append, rejected_df, marks),
        )

    job = StreamJob("listing_ingest", warehouse, data_dir, pace)
    job.run(job.read(LISTING.table), ingest_batch)
    return warehouse.table(LISTED_VIDEOS).read()


def stream_match_statistics(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Join listed videos to their statistics, regardless of arrival order, and return all matches.

    The join key is run date, channel, page and video id, and the statistics must be fetched within
    ten minutes after the listing. Both sides are stored in state tables partitioned by run date,
    so arbitrarily late items still match and a micro-batch reads only the dates it contains.
    """
    warehouse = Warehouse(spark, warehouse_dir)

    def join_batch(batch_df: DataFrame, marks: Marks) -> None:
        listings_df, stats_df = run_concurrently(
            spark,
            partial(checkpoint, _listed_items(batch_df)),
            partial(checkpoint, _measured_items(batch_df)),
        )
        periods = MATCHED_STATISTICS.periods_of(
            listings_df.unionByName(stats_df, allowMissingColumns=True)
        )
        listings_state = warehouse.table(_LISTING_SIDE)
        stats_state = warehouse.table(_STATISTICS_SIDE)
        matched_df = _join_listings_to_statistics(
            listings_df, stats_state.read(periods).unionByName(stats_df)
        ).unionByName(
            _join_listings_to_statistics(listings_state.read(periods), stats_df)
        )
        # Commit matches first: a retry would duplicate them if the state already held this batch.
        warehouse.table(MATCHED_STATISTICS).append(matched_df, marks)
        run_concurrently(
            spark,
            partial(listings_state.append, listings_df, marks),
            partial(stats_state.append, stats_df, marks),
        )

    job = StreamJob("match_statistics", warehouse, data_dir, pace)
    job.run(union_attempts(job.read, (LISTING, STATISTICS)), join_batch)
    return warehouse.table(MATCHED_STATISTICS).read().drop("run_date")


def stream_fetch_error_rates(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Update and return each feed's failure, throttling and retry metrics per ten-minute window.

    Unlike the other jobs, this one uses Spark's state store: its state grows by only 144 small
    rows per feed per day, regardless of traffic.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    merge_keys = ["feed", "window_start"]

    def upsert_batch(batch_df: DataFrame, marks: Marks) -> None:
        table = warehouse.table(FETCH_ERROR_RATES)
        updates_df = checkpoint(batch_df)
        periods = FETCH_ERROR_RATES.periods_of(updates_df)
        table.replace(
            anti_join(table.read(periods), updates_df, merge_keys).unionByName(
                updates_df
            ),
            periods,
            marks,
        )

    job = StreamJob("fetch_error_rates", warehouse, data_dir, pace)
    rates_df = (
        union_attempts(job.read)
        .groupBy(
            "feed", window("fetched_at", "10 minutes")["start"].alias("window_start")
        )
        .agg(
            count("*").alias("responses"),
            count_if(is_failure()).alias("failures"),
            count_if(col("http_status").isin(*THROTTLING_STATUSES)).alias("throttled"),
            count_if(col("attempt") > 1).alias("retries"),
        )
        .withColumn("failure_rate", col("failures") / col("responses"))
    )
    job.run(rates_df, upsert_batch, mode="update")
    return warehouse.table(FETCH_ERROR_RATES).read()


def _listed_items(responses_df: DataFrame) -> DataFrame:
    parsed_df = filter_valid_responses(
        parse_responses(responses_df.where(col("feed") == LISTING.name), LISTING)
    )
    return explode_items(
        parsed_df.withColumn("items", F.filter("items", is_listed))
    ).select(
        *PAGE_KEY,
        "video_id",
        col("response_id").alias("listing_response_id"),
        col("position").alias("listing_position"),
        col("fetched_at").alias("listed_at"),
        "title",
    )


def _measured_items(responses_df: DataFrame) -> DataFrame:
    parsed_df = filter_valid_responses(
        parse_responses(responses_df.where(col("feed") == STATISTICS.name), STATISTICS)
    )
    return explode_items(
        parsed_df.withColumn("items", F.filter("items", is_measured))
    ).select(
        *PAGE_KEY,
        "video_id",
        col("response_id").alias("statistics_response_id"),
        col("position").alias("statistics_position"),
        col("fetched_at").alias("measured_at"),
        "view_text",
        "duration_text",
    )


def _join_listings_to_statistics(
    listings_df: DataFrame, stats_df: DataFrame
) -> DataFrame:
    in_match_window = col("measured_at").between(
        col("listed_at"), col("listed_at") + lit(MATCH_WITHIN)
    )
    return lookup(listings_df, stats_df, [*PAGE_KEY, "video_id"], "inner").where(
        in_match_window
    )
