"""Input tables, each stored as a Parquet file or directory at ``<data_dir>/<table>.parquet``.

Schemas are declared rather than inferred, so an empty directory reads as an empty table.
Timestamps are timezone-naive and represent UTC.

The daily job never modifies these files. It maintains its own video_stats and subscriber_log in
the warehouse, along with the batches it stages. If the warehouse is the data directory itself, all
jobs read those maintained tables, and the stored batches are appended to any supplied ones.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from viewledger.settings import WINDOW_DAYS
from viewledger.sources.files import Location
from viewledger.sources.warehouse import (
    BY_MONTH,
    Table,
    TableSpec,
    Warehouse,
    empty_dataframe,
)

_REQUEST_FIELDS = "response_id bigint, run_date date, channel_id string"
_RESPONSE_FIELDS = "fetched_at timestamp_ntz, attempt int, http_status int, body string"
_MEASURE_FIELDS = "view_count bigint, like_count bigint, comment_count bigint, duration_seconds bigint"

SCHEMAS = {
    "tracked_channels": "channel_id string",
    "channel_responses": f"{_REQUEST_FIELDS}, {_RESPONSE_FIELDS}",
    "listing_responses": f"{_REQUEST_FIELDS}, page int, {_RESPONSE_FIELDS}",
    "statistics_responses": f"{_REQUEST_FIELDS}, page int, {_RESPONSE_FIELDS}",
    "staged_videos": (
        "row_id bigint, run_date date, video_id string, channel_id string, channel_name string, "
        f"title string, published_at string, video_type string, {_MEASURE_FIELDS}"
    ),
    "staged_subscribers": (
        "row_id bigint, run_date date, channel_id string, channel_name string, "
        "snapshot_day string, subscriber_count string"
    ),
    "video_stats": (
        "video_id string, channel_id string, channel_name string, title string, "
        f"published_at timestamp_ntz, video_type string, {_MEASURE_FIELDS}, "
        "updated_on date, inserted_on date, writer string"
    ),
    "subscriber_log": (
        "channel_id string, channel_name string, snapshot_date date, subscriber_count int, "
        "inserted_on date, writer string"
    ),
}

# Input tables that the daily job extends with its staged batches.
STAGED_TABLES = {
    table: TableSpec(table, SCHEMAS[table], "run_date")
    for table in ("staged_videos", "staged_subscribers")
}

# Input tables that the daily job maintains in the warehouse. Videos are partitioned by day to limit
# how much a refresh rewrites, except those already past the refresh window when first inserted.
MAINTAINED_TABLES = {
    "video_stats": TableSpec(
        "video_stats",
        SCHEMAS["video_stats"],
        "published_at",
        settled=f"datediff(inserted_on, published_at) > {WINDOW_DAYS}",
    ),
    "subscriber_log": TableSpec(
        "subscriber_log", SCHEMAS["subscriber_log"], "snapshot_date", BY_MONTH
    ),
}


def input_path(data_dir: str, table: str) -> str:
    """Return the path of an input table."""
    return f"{data_dir}/{table}.parquet"


def read_input(
    spark: SparkSession, data_dir: str, table: str, run_day: date | None = None
) -> DataFrame:
    """Read the current state of a table. ``run_day`` selects one run, except in maintained tables."""
    if table in MAINTAINED_TABLES:
        return _open_maintained_table(spark, data_dir, table).read()
    if table in STAGED_TABLES:
        warehouse_table = Warehouse(spark, data_dir).table(STAGED_TABLES[table])
        history = read_supplied_history(spark, data_dir, table, run_day)
        periods = run_day and [warehouse_table.spec.period_of(run_day)]
        return (
            history.union(warehouse_table.read(periods))
            if warehouse_table.periods
            else history
        )
    return _filter_by_run_day(_read_parquet(spark, data_dir, table), run_day)


def read_supplied_history(
    spark: SparkSession, data_dir: str, table: str, run_day: date | None = None
) -> DataFrame:
    """Read only a table's supplied history files, or return an empty DataFrame if there are none."""
    if Location(spark, input_path(data_dir, table)).exists():
        return _filter_by_run_day(_read_parquet(spark, data_dir, table), run_day)
    if not Location(spark, data_dir).exists():
        raise FileNotFoundError(data_dir)
    return empty_dataframe(spark, SCHEMAS[table])


def read_since(
    spark: SparkSession, data_dir: str, table: str, start_date: date
) -> DataFrame:
    """Read videos published, or snapshots dated, on or after ``start_date``."""
    return _open_maintained_table(spark, data_dir, table).read_from(start_date)


def stream_input(
    spark: SparkSession, data_dir: str, table: str, files_per_batch: int
) -> DataFrame:
    """Read an input table as a streaming file source.

    Staged tables also include the batches that the daily job stores in the warehouse. If
    late-arriving responses cause a day to be restaged, that day's rows are emitted again.
    """
    location = Location(spark, input_path(data_dir, table))
    # File streams require a directory or a glob. This glob matches a single file, or nothing.
    use_glob = location.is_file() or (table in STAGED_TABLES and not location.exists())
    path = input_path(data_dir, f"{{{table}}}") if use_glob else location.path
    reader = spark.readStream.schema(SCHEMAS[table]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    stream = _reorder_columns(reader.parquet(path), table)
    if table in STAGED_TABLES:
        warehouse_table = Warehouse(spark, data_dir).table(STAGED_TABLES[table])
        return stream.union(warehouse_table.follow(files_per_batch))
    return stream


def _read_parquet(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return _reorder_columns(
        spark.read.schema(SCHEMAS[table]).parquet(input_path(data_dir, table)), table
    )


def _reorder_columns(df: DataFrame, table: str) -> DataFrame:
    """Restore the declared column order, since Spark moves partition columns to the end."""
    return df.select(*StructType.fromDDL(SCHEMAS[table]).names)


def _filter_by_run_day(df: DataFrame, run_day: date | None) -> DataFrame:
    return df if run_day is None else df.where(col("run_date") == run_day)


def _open_maintained_table(spark: SparkSession, data_dir: str, table: str) -> Table:
    history = read_supplied_history(spark, data_dir, table)
    return Warehouse(spark, data_dir).table(MAINTAINED_TABLES[table], history)
