"""Load response bodies from JSON Lines files in the landing directory.

The directory layout is ``<feed>/run_date=YYYY-MM-DD/<any files>``, with one body per line. Lines
are read as text and passed to the same strict parser as the response tables, because Spark's JSON
source skips blank lines and ignores trailing content, and every line must be accounted for.
"""

from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
)

from viewledger.feeds.records import parse_metrics
from viewledger.feeds.responses import (
    CHANNEL,
    FEEDS,
    HTTP_OK,
    LISTING,
    STATISTICS,
    Feed,
    parse_responses,
)
from viewledger.functions.parsing import parse_count, parse_instant
from viewledger.scratch import checkpoint
from viewledger.session import run_concurrently
from viewledger.sources.files import Location
from viewledger.sources.warehouse import TableSpec, Warehouse

_ITEM_COLUMNS = {
    CHANNEL: "channel_id string, channel_name string, subscriber_count bigint",
    LISTING: "video_id string, title string, published_at timestamp_ntz, video_type string",
    STATISTICS: (
        "video_id string, view_count bigint, like_count bigint, comment_count bigint, "
        "duration_seconds bigint"
    ),
}


def items_table(feed: Feed) -> TableSpec:
    """Return the table spec for a feed's parsed items."""
    schema = f"run_date date, position int, {_ITEM_COLUMNS[feed]}"
    return TableSpec(f"landed_{feed.name}_items", schema, "run_date")


def corrupt_lines_table(feed: Feed) -> TableSpec:
    """Return the quarantine table spec for a feed's raw lines that are not valid JSON objects."""
    return TableSpec(
        f"corrupt_{feed.name}_lines", "run_date date, body string", "run_date"
    )


def read_lines(spark: SparkSession, landing_dir: str, feed: Feed) -> DataFrame:
    """Read a feed's lines as responses, dated by their partition. A feed may have no files."""
    feed_dir = Location(spark, landing_dir) / feed.name
    lines = spark.read.text(feed_dir.path) if feed_dir.exists() else None
    if lines is None or ("run_date" not in lines.columns and lines.isEmpty()):
        lines = spark.createDataFrame([], "value string, run_date date")
    return lines.select(
        col("run_date").cast("date"),
        col("value").alias("body"),
        lit(HTTP_OK).alias("http_status"),
    )


def load_landing_folder(
    spark: SparkSession, landing_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load each feed into a typed items table and return load counts by feed and run date.

    Corrupt lines are quarantined with their raw text. A well-formed line without items counts as
    empty. Reloading a date overwrites its partition; dates absent from the input are unchanged.
    """
    if not Location(spark, landing_dir).exists():
        raise FileNotFoundError(landing_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    load_summaries = run_concurrently(
        spark, *(partial(_load_feed, warehouse, landing_dir, feed) for feed in FEEDS)
    )
    return reduce(DataFrame.union, load_summaries)


def _load_feed(warehouse: Warehouse, landing_dir: str, feed: Feed) -> DataFrame:
    spark = warehouse.spark
    lines = checkpoint(parse_responses(read_lines(spark, landing_dir, feed), feed))
    is_corrupt = col("fault").isin("malformed", "empty_body").eqNullSafe(True)
    items = lines.select("run_date", explode("items").alias("item"))
    typed_items = items.select(
        "run_date", "item.position", *_typed_fields(col("item"), feed)
    )
    periods = items_table(feed).periods_of(lines)
    run_concurrently(
        spark,
        partial(warehouse.table(items_table(feed)).replace, typed_items, periods),
        partial(
            warehouse.table(corrupt_lines_table(feed)).replace,
            lines.where(is_corrupt),
            periods,
        ),
    )
    item_count = coalesce(array_size("items"), lit(0))
    return lines.groupBy(lit(feed.name).alias("feed"), "run_date").agg(
        count("*").alias("line_count"),
        count_if(is_corrupt).alias("corrupt_lines"),
        count_if(~is_corrupt & (item_count == 0)).alias("empty_lines"),
        F.sum(item_count).alias("item_count"),
    )


def _typed_fields(item: Column, feed: Feed) -> list[Column]:
    if feed is CHANNEL:
        subscriber_count = parse_count(item["subscriber_count"])
        fields = {
            "channel_id": item["id"],
            "channel_name": item["channel_name"],
            "subscriber_count": subscriber_count,
        }
    elif feed is LISTING:
        fields = {name: item[name] for name in ("video_id", "title", "video_type")}
        fields["published_at"] = parse_instant(item["published_at"])
    else:
        return [item["video_id"].alias("video_id"), *parse_metrics(item)]
    return [column.alias(name) for name, column in fields.items()]
