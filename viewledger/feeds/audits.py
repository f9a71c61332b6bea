"""Audit API fetches for retried requests and gaps in channel coverage."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_if,
    explode,
    lit,
    struct,
    when,
)

from viewledger.feeds.responses import (
    CHANNEL,
    FEEDS,
    LISTING,
    PAGE_KEY,
    STATISTICS,
    Feed,
    is_failure,
    read_attempts,
    read_parsed_responses,
)
from viewledger.settings import MAX_ATTEMPTS
from viewledger.sources.inputs import read_input


def fetch_retry_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify requests that failed at least once as recovered, exhausted or pending."""
    failed = is_failure()
    last_failure = F.max(
        when(failed, struct("fetched_at", "response_id", "http_status"))
    )
    outcome = (
        when(col("failures") < col("responses"), "recovered")
        .when(col("failures") >= MAX_ATTEMPTS, "exhausted")
        .otherwise("pending")
    )
    return (
        read_attempts(spark, data_dir)
        .groupBy("feed", *PAGE_KEY)
        .agg(
            count("*").alias("responses"),
            count_if(failed).alias("failures"),
            F.min("fetched_at").alias("first_at"),
            F.max("fetched_at").alias("last_at"),
            last_failure["http_status"].alias("last_error"),
        )
        .where(col("failures") > 0)
        .withColumn("outcome", outcome)
    )


def fetch_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the tracked channels that were not fully fetched in each run.

    A complete fetch has a valid channel response, at least one listing page, and valid listing
    and statistics responses for every attempted listing page. A mistyped ID appears in every run.
    """
    run_days = read_attempts(spark, data_dir).agg(collect_set("run_date")).scalar()
    expected_df = (
        read_input(spark, data_dir, "tracked_channels")
        .distinct()
        .withColumn("run_days", run_days)
        .select(explode("run_days").alias("run_date"), "channel_id")
    )
    is_complete = (
        col("has_channel")
        & (col("listing_pages") > 0)
        & (col("failed_pages") + col("unanswered_pages") == 0)
    )
    return (
        expected_df.join(
            _compute_coverage(spark, data_dir), ["run_date", "channel_id"], "left"
        )
        .fillna(False, ["has_channel"])
        .fillna(0, ["listing_pages", "failed_pages", "unanswered_pages"])
        .where(~is_complete)
    )


def _compute_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    def read_validation_results(feed: Feed) -> DataFrame:
        page = lit(1) if feed is CHANNEL else col("page")
        return read_parsed_responses(spark, data_dir, feed).select(
            "run_date",
            "channel_id",
            page.alias("page"),
            lit(feed.name).alias("feed"),
            "fault",
        )

    def has_valid_response(feed: Feed) -> Column:
        """Return true if the request has a valid response, false if not, null if never sent."""
        return F.max(when(col("feed") == feed.name, col("fault").isNull()))

    pages_df = (
        reduce(DataFrame.unionByName, map(read_validation_results, FEEDS))
        .groupBy(*PAGE_KEY)
        .agg(
            has_valid_response(CHANNEL).alias("described"),
            has_valid_response(LISTING).alias("listed"),
            has_valid_response(STATISTICS).eqNullSafe(True).alias("measured"),
        )
    )
    return pages_df.groupBy("run_date", "channel_id").agg(
        F.max("described").alias("has_channel"),
        count_if("listed").alias("listing_pages"),
        count_if(~col("listed")).alias("failed_pages"),
        count_if(col("listed") & ~col("measured")).alias("unanswered_pages"),
    )
