"""Channel name history and groups of channels that have shared a name."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lag, lead, lower, trim

from viewledger.operators.components import connected_components
from viewledger.operators.joins import lookup
from viewledger.plans.subscribers import open_subscriber_log
from viewledger.scratch import checkpoint
from viewledger.sources.inputs import read_input
from viewledger.sources.warehouse import TableSpec, Warehouse

CHANNEL_NAMES = TableSpec(
    "channel_names",
    "channel_id string, version_no int, channel_name string, valid_from date, valid_to date, "
    "logged_days bigint",
)


def name_versions(log_df: DataFrame) -> DataFrame:
    """Build SCD Type 2 history: one row per channel and sequence of snapshots with the same name.

    If a day has multiple names, the maximum is used. That leaves one row per channel and day, so
    window partitions are bounded by the number of days. valid_to is exclusive, and null for the
    current name.
    """
    date_window = Window.partitionBy("channel_id").orderBy("snapshot_date")
    version_window = Window.partitionBy("channel_id").orderBy("version_no")
    is_renamed = ~col("channel_name").eqNullSafe(lag("channel_name").over(date_window))
    return (
        log_df.where(col("channel_name").isNotNull())
        .groupBy("channel_id", "snapshot_date")
        .agg(F.max("channel_name").alias("channel_name"))
        .withColumn("renamed", is_renamed)
        .withColumn("version_no", count_if("renamed").over(date_window).cast("int"))
        .groupBy("channel_id", "version_no", "channel_name")
        .agg(
            F.min("snapshot_date").alias("valid_from"), count("*").alias("logged_days")
        )
        .withColumn("valid_to", lead("valid_from").over(version_window))
    )


def channel_name_history(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild and return the table of channel names and their validity periods.

    The history explains why a renamed channel appears twice in a ranking.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    table = warehouse.table(CHANNEL_NAMES)
    table.replace(name_versions(open_subscriber_log(warehouse, data_dir).read()))
    return table.read()


def channel_name_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group channels into connected components by shared name, after trimming and lowercasing.

    These channels have migrated or imitate each other, and are easily confused in a ranking. The
    group ID is the smallest channel ID in the group. Each channel is linked only to the smallest
    channel ID with the same name, so a common name adds one edge per channel, not one per pair.
    """
    columns = ("channel_id", "channel_name")
    raw_names_df = read_input(spark, data_dir, "subscriber_log").select(*columns)
    raw_names_df = raw_names_df.union(
        read_input(spark, data_dir, "video_stats").select(*columns)
    )
    names_df = checkpoint(
        raw_names_df.distinct().select(
            "channel_id", lower(trim("channel_name")).alias("name")
        )
    )
    non_empty_names_df = names_df.where(col("name") != "")
    min_channel_ids_df = non_empty_names_df.groupBy("name").agg(
        F.min("channel_id").alias("smallest")
    )
    edges_df = lookup(non_empty_names_df, min_channel_ids_df, ["name"], "inner").select(
        "channel_id", "smallest"
    )

    components_df = connected_components(edges_df).toDF("channel_id", "group_id")
    group_sizes_df = components_df.groupBy("group_id").agg(
        (count("*") + 1).alias("group_size")
    )
    return (
        lookup(names_df.select("channel_id").distinct(), components_df, ["channel_id"])
        .withColumn("group_id", coalesce("group_id", "channel_id"))
        .transform(lookup, group_sizes_df, ["group_id"])
        .fillna({"group_size": 1})
    )
