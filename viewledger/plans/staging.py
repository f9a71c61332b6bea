"""Load one day's landed responses into the two staging tables and their history tables."""

import uuid
from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    lit,
    min_by,
    monotonically_increasing_id,
    shiftleft,
    spark_partition_id,
    when,
)

from viewledger.feeds.quarantine import parse_landed, quarantine_feed
from viewledger.feeds.records import (
    channel_records,
    listing_records,
    statistics_records,
)
from viewledger.feeds.responses import (
    CHANNEL,
    FEEDS,
    LISTING,
    PAGE_KEY,
    STATISTICS,
    Feed,
    read_attempts,
    read_parsed_responses,
    filter_valid_responses,
)
from viewledger.functions.dates import in_window
from viewledger.functions.engagement import COUNT_COLUMNS, engagement_ratios
from viewledger.functions.parsing import parse_instant
from viewledger.operators.joins import lookup
from viewledger.plans.batches import (
    Batches,
    BatchSource,
    get_processed_batches,
    fingerprint,
)
from viewledger.scratch import checkpoint
from viewledger.session import run_concurrently
from viewledger.settings import DEFAULT_RUN_DAY, EPOCH
from viewledger.sources.inputs import STAGED_TABLES, read_input
from viewledger.sources.warehouse import Marks, Table, TableSpec, Warehouse

VIDEOS_STG = TableSpec(
    "videos_stg",
    "video_id string, channel_id string, channel_name string, title string, published_at string, "
    "video_type string, view_count bigint, like_count bigint, comment_count bigint, "
    "duration_seconds bigint, is_short boolean, likes_per_view double, comments_per_view double",
)
SUBSCRIBERS_STG = TableSpec(
    "subscribers_stg",
    "channel_id string, channel_name string, snapshot_day string, subscriber_count string",
)
UNFETCHED_CHANNELS = TableSpec(
    "unfetched_channels", "run_date date, channel_id string", "run_date"
)

# Maps each staging table to the history table that retains its rows for every day.
HISTORY_TABLES = {
    VIDEOS_STG: STAGED_TABLES["staged_videos"],
    SUBSCRIBERS_STG: STAGED_TABLES["staged_subscribers"],
}

# A history row's ID packs its run day, the task that wrote it and its row number within that task.
_TASK_BITS = 20
_ROW_BITS = 27


def assemble_videos(
    channels_df: DataFrame, listings_df: DataFrame, statistics_df: DataFrame
) -> DataFrame:
    """Enrich listings of recently published videos with channel, statistics and engagement ratios.

    Listings and statistics are joined on video ID within a page, so a missing or reordered
    statistics item cannot assign metrics to the wrong video. Statistics are deduplicated by keeping
    the first occurrence; duplicate listings are preserved.
    """
    join_key = [*PAGE_KEY, "video_id"]
    metric_columns = (*COUNT_COLUMNS, "duration_seconds", "is_short")
    deduplicated_df = statistics_df.groupBy(*join_key).agg(
        *(min_by(c, "position").alias(c) for c in metric_columns)
    )
    return (
        listings_df.where(
            in_window(parse_instant(col("published_at")), col("run_date"))
        )
        .join(deduplicated_df, join_key)
        .withColumnRenamed("channel_id", "requested_id")
        .transform(lookup, channels_df, ["run_date", "requested_id"], "inner")
        .withColumns(engagement_ratios())
    )


class LandedDay:
    """Parses one day's responses once and writes the tables derived from them."""

    def __init__(
        self,
        warehouse: Warehouse,
        data_dir: str,
        run_day: date,
        feeds: Sequence[Feed] = FEEDS,
    ):
        spark = warehouse.spark
        parsers = (
            partial(parse_landed, spark, data_dir, feed, run_day) for feed in feeds
        )
        self._warehouse = warehouse
        self._run_day = run_day
        self._parsed = dict(zip(feeds, run_concurrently(spark, *parsers)))
        self._tracked = read_input(spark, data_dir, "tracked_channels").toDF(
            "requested_id"
        )
        channels_df = channel_records(self._parsed[CHANNEL])
        self._channels = lookup(
            channels_df, self._tracked, ["requested_id"], "left_semi"
        )

    def quarantine(self) -> None:
        """Overwrite the day's invalid responses and items in the quarantine tables."""
        writes = (
            partial(quarantine_feed, self._warehouse, parsed_df, feed, self._run_day)
            for feed, parsed_df in self._parsed.items()
        )
        run_concurrently(self._warehouse.spark, *writes)

    def report_unfetched(self) -> None:
        """Overwrite the day's list of tracked channels that have no valid channel response."""
        valid_df = filter_valid_responses(self._parsed[CHANNEL])
        requests_df = valid_df.select("channel_id", lit(True).alias("answered"))
        requests_df = requests_df.union(
            self._tracked.withColumn("answered", lit(False))
        )
        outcomes_df = requests_df.groupBy("channel_id").agg(
            F.max("answered").alias("answered")
        )
        unfetched_df = outcomes_df.where(~col("answered")).withColumn(
            "run_date", lit(self._run_day)
        )
        self._warehouse.table(UNFETCHED_CHANNELS).replace_days(
            unfetched_df, [self._run_day]
        )

    def store_videos(self, marks: Marks) -> None:
        """Overwrite the video staging table."""
        listings_df = listing_records(self._parsed[LISTING])
        statistics_df = statistics_records(self._parsed[STATISTICS])
        videos_df = assemble_videos(self._channels, listings_df, statistics_df)
        self._warehouse.table(VIDEOS_STG).replace(videos_df, marks=marks)

    def store_subscribers(self, marks: Marks) -> None:
        """Overwrite the subscriber staging table."""
        snapshots_df = self._channels.withColumn(
            "snapshot_day", lit(self._run_day.isoformat())
        )
        self._warehouse.table(SUBSCRIBERS_STG).replace(snapshots_df, marks=marks)

    def store_all(self, marks: Marks) -> None:
        """Write the reports and both staging tables, computing the channel records only once."""
        self._channels = checkpoint(self._channels)
        writes = (
            partial(self.store_videos, marks),
            self.quarantine,
            self.report_unfetched,
        )
        run_concurrently(self._warehouse.spark, *writes)
        # Write this last so that its mark also confirms the reports above were written.
        self.store_subscribers(marks)


class InputFingerprints:
    """Fingerprints of the staging inputs: tracked channels and daily responses in a date range."""

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        start_date: date,
        end_date: date = date.max,
    ):
        responses_df = read_attempts(spark, data_dir).where(
            col("run_date").between(start_date, end_date)
        )
        tracked_df = read_input(spark, data_dir, "tracked_channels")
        inputs_df = responses_df.unionByName(tracked_df, allowMissingColumns=True)
        fingerprints_df = inputs_df.groupBy("run_date").agg(
            fingerprint(*inputs_df.columns)
        )
        self._responses = dict(fingerprints_df.collect())
        self._tracked = self._responses.pop(None, "0")

    def batch(self, run_day: date) -> Batches:
        """Return the batch identified by the day's current input fingerprints."""
        return Batches(
            BatchSource.LANDED, {run_day: f"{self._day(run_day)} {self._tracked}"}
        )

    def days_unknown_to(self, table: Table) -> list[date]:
        """Return the days whose responses differ from those the table has processed, oldest first.

        A change to the tracked channels alone does not trigger reprocessing of past days.
        """
        processed_digests = {
            digest.rpartition(" ")[0] for digest in get_processed_batches(table)
        }
        return sorted(
            day for day in self._responses if self._day(day) not in processed_digests
        )

    def _day(self, run_day: date) -> str:
        return f"{run_day} {self._responses.get(run_day, '0')}"


def stage_day(warehouse: Warehouse, data_dir: str, batch: Batches) -> None:
    """Validate a day's feeds, overwrite both staging tables and copy them to the history tables.

    Tables that already contain the batch are skipped.
    """
    ((run_day, digest),) = batch.fingerprints.items()
    spark = warehouse.spark
    marks = _batch_marks(digest)
    if not all(warehouse.table(spec).has(marks) for spec in HISTORY_TABLES):
        LandedDay(warehouse, data_dir, run_day).store_all(marks)

    def write_history(staging_spec: TableSpec) -> None:
        staged_df = (
            warehouse.table(staging_spec).read().withColumn("run_date", lit(run_day))
        )
        id_prefix = ((run_day - EPOCH).days << _TASK_BITS) + spark_partition_id().cast(
            "bigint"
        )
        row_id = shiftleft(id_prefix, _ROW_BITS) + monotonically_increasing_id() % (
            1 << _ROW_BITS
        )
        history_table = warehouse.table(HISTORY_TABLES[staging_spec])
        history_table.replace_days(
            staged_df.withColumn("row_id", row_id), [run_day], batch.marks
        )

    run_concurrently(spark, *(partial(write_history, spec) for spec in HISTORY_TABLES))


def keep_staged_batches(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    since: date = EPOCH,
) -> DataFrame:
    """Stage every landed day with unprocessed responses; return the union of both history tables.

    Restaging a day overwrites its batches and leaves other days unchanged. If the warehouse is in
    the data directory, reports and streams read the history tables as staged_videos and
    staged_subscribers. The daily job retains its batches in the same way. Responses from runs
    before ``since`` are ignored.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    fingerprints = InputFingerprints(spark, data_dir, since)
    pending_days = (
        fingerprints.days_unknown_to(warehouse.table(spec))
        for spec in HISTORY_TABLES.values()
    )
    for run_day in sorted(set().union(*pending_days)):
        stage_day(warehouse, data_dir, fingerprints.batch(run_day))
    videos_df, subscribers_df = (
        warehouse.table(spec).read().withColumn("batch_kind", lit(kind)).drop("row_id")
        for kind, spec in zip(("videos", "subscribers"), HISTORY_TABLES.values())
    )
    combined_df = videos_df.unionByName(subscribers_df, allowMissingColumns=True)
    leading_columns = ("batch_kind", "run_date", "channel_id", "channel_name")
    return combined_df.select(
        *leading_columns,
        *(name for name in combined_df.columns if name not in leading_columns),
    )


def stage_videos(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    run_day: date = DEFAULT_RUN_DAY,
) -> DataFrame:
    """Overwrite the video staging table with one day's cleaned videos and return it.

    Invalid responses and items are quarantined. If no responses landed, the table is empty.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    landed_day = LandedDay(warehouse, data_dir, run_day)
    run_concurrently(
        spark, partial(landed_day.store_videos, _batch_marks()), landed_day.quarantine
    )
    return warehouse.table(VIDEOS_STG).read()


def stage_subscribers(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    run_day: date = DEFAULT_RUN_DAY,
) -> DataFrame:
    """Overwrite the subscriber staging table with one day's snapshots and return it.

    A snapshot uses the run date even if it was fetched after midnight, and its count remains a
    string. Tracked channels without a valid response are reported in unfetched_channels.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    landed_day = LandedDay(warehouse, data_dir, run_day, [CHANNEL])
    run_concurrently(
        spark,
        partial(landed_day.store_subscribers, _batch_marks()),
        landed_day.quarantine,
        landed_day.report_unfetched,
    )
    return warehouse.table(SUBSCRIBERS_STG).read()


def staging_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each run's listed videos by outcome: staged, or the reason they were dropped.

    The outcome is the first match among untracked_channel, no_channel_response,
    bad_published_at, too_old, no_statistics and staged. Use it to trace an unexpected ranking to
    the step that dropped the day's videos.
    """

    def flag_distinct_keys(
        df: DataFrame, key_columns: Sequence[str], flag_column: str
    ) -> DataFrame:
        return df.select(*key_columns).distinct().withColumn(flag_column, lit(True))

    video_key = [*PAGE_KEY, "video_id"]
    request_key = ["run_date", "channel_id"]
    channel_key = ["channel_id"]
    statistics_keys_df = flag_distinct_keys(
        statistics_records(read_parsed_responses(spark, data_dir, STATISTICS)),
        video_key,
        "measured",
    )
    fetched_channels_df = flag_distinct_keys(
        filter_valid_responses(read_parsed_responses(spark, data_dir, CHANNEL)),
        request_key,
        "described",
    )
    tracked_df = flag_distinct_keys(
        read_input(spark, data_dir, "tracked_channels"), channel_key, "tracked"
    )
    published_at = parse_instant(col("published_at"))
    video_outcome = (
        when(published_at.isNull(), "bad_published_at")
        .when(~in_window(published_at, col("run_date")), "too_old")
        .when(col("measured").isNull(), "no_statistics")
        .otherwise("staged")
    )
    outcome = (
        when(col("tracked").isNull(), "untracked_channel")
        .when(col("described").isNull(), "no_channel_response")
        .otherwise(col("own_outcome"))
    )
    return (
        listing_records(read_parsed_responses(spark, data_dir, LISTING))
        .join(statistics_keys_df, video_key, "left")
        .groupBy(*request_key, video_outcome.alias("own_outcome"))
        .agg(count("*").alias("videos"))
        .join(fetched_channels_df, request_key, "left")
        .join(tracked_df, channel_key, "left")
        .groupBy("run_date", outcome.alias("outcome"))
        .agg(
            F.sum("videos").alias("videos"),
            count_distinct("channel_id").alias("channels"),
        )
    )


def _batch_marks(batch_id: str | None = None) -> Marks:
    """Return the mark for a staging table's single batch, generating an ID if none is given."""
    return {"batch": batch_id or uuid.uuid4().hex}
