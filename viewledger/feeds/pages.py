"""Reconcile listing pages with their corresponding statistics pages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrays_zip,
    col,
    concat,
    count_if,
    least,
    lit,
    posexplode,
    size,
    when,
)

from viewledger.feeds.records import (
    is_listed,
    is_measured,
    get_latest_pages,
    listing_records,
    parse_metrics,
    statistics_records,
)
from viewledger.feeds.responses import (
    LISTING,
    PAGE_KEY,
    STATISTICS,
    read_parsed_responses,
    filter_valid_responses,
)
from viewledger.functions.dates import window_start


def build_statistics_requests(parsed_listings_df: DataFrame) -> DataFrame:
    """Return the statistics request parameters for each listing page that contains videos."""
    published_after = concat(
        window_start(col("run_date")).cast("string"), lit("T00:00:00Z")
    )
    return (
        get_latest_pages(parsed_listings_df, is_listed)
        .select(
            *PAGE_KEY,
            published_after.alias("published_after"),
            array_join("items.video_id", ",").alias("video_ids"),
            size("items").cast("long").alias("id_count"),
        )
        .where(col("id_count") > 0)
    )


def statistics_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each listing page's statistics request and flag whether it has a valid response."""
    responses_df = filter_valid_responses(
        read_parsed_responses(spark, data_dir, STATISTICS)
    )
    answered_df = (
        responses_df.select(*PAGE_KEY).distinct().withColumn("answered", lit(True))
    )
    requests_df = build_statistics_requests(
        read_parsed_responses(spark, data_dir, LISTING)
    )
    return requests_df.join(answered_df, list(PAGE_KEY), "left").fillna(
        {"answered": False}
    )


def pair_by_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair each page's listing and statistics items by position and flag video ID mismatches.

    A missing statistics item shifts all later items onto the wrong video. Staging joins on ID
    instead; this job shows which metrics a positional extraction would misattribute. Pages are
    joined one-to-one and their item arrays are zipped within each row.
    """
    listing_df = get_latest_pages(
        read_parsed_responses(spark, data_dir, LISTING), is_listed
    )
    statistics_df = get_latest_pages(
        read_parsed_responses(spark, data_dir, STATISTICS), is_measured
    )
    pages_df = listing_df.withColumnRenamed("items", "listed").join(
        statistics_df.withColumnRenamed("items", "measured"), list(PAGE_KEY)
    )
    pair_count = least(size("listed"), size("measured"))
    pairs = F.slice(arrays_zip("listed", "measured"), 1, pair_count)
    return pages_df.select(
        *PAGE_KEY, posexplode(pairs).alias("ordinal", "pair")
    ).select(
        *PAGE_KEY,
        "ordinal",
        "pair.listed.video_id",
        "pair.listed.title",
        col("pair.measured.video_id").alias("statistics_video_id"),
        *parse_metrics(col("pair.measured")),
        (col("pair.listed.video_id") != col("pair.measured.video_id")).alias(
            "mispaired"
        ),
    )


def listing_statistics_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the videos whose listing and statistics row counts differ within a run.

    Both sides are unioned and counted in one aggregation to avoid join fan-out on duplicates.
    """
    key_cols = ("run_date", "channel_id", "video_id")
    listing_df = listing_records(read_parsed_responses(spark, data_dir, LISTING))
    statistics_df = statistics_records(
        read_parsed_responses(spark, data_dir, STATISTICS)
    )
    combined_df = listing_df.select(
        *key_cols, lit(True).alias("in_listing")
    ).unionByName(statistics_df.select(*key_cols, lit(False).alias("in_listing")))
    mismatch_type = (
        when(col("statistics_rows") == 0, "no_statistics")
        .when(col("listed_rows") == 0, "not_listed")
        .otherwise("unequal_repeats")
    )
    return (
        combined_df.groupBy(*key_cols)
        .agg(
            count_if("in_listing").alias("listed_rows"),
            count_if(~col("in_listing")).alias("statistics_rows"),
        )
        .where(col("listed_rows") != col("statistics_rows"))
        .withColumn("problem", mismatch_type)
    )
