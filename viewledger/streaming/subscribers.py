"""Streaming job for staged subscriber snapshots."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from viewledger.operators.joins import anti_join
from viewledger.plans.subscribers import (
    SNAPSHOT_KEY,
    open_subscriber_log,
    rejected_snapshots,
    valid_snapshots,
)
from viewledger.session import run_concurrently
from viewledger.sources.inputs import SCHEMAS
from viewledger.sources.warehouse import BY_MONTH, Marks, TableSpec, Warehouse
from viewledger.streaming.runner import TriggerConfig, StreamJob, fold_into

NEW_SNAPSHOTS = TableSpec(
    "new_snapshots",
    "channel_id string, snapshot_date date, channel_name string, subscriber_count int, "
    "inserted_on date, row_id bigint",
    dated_by="snapshot_date",
)
REJECTED_NEW_SNAPSHOTS = TableSpec(
    "new_snapshots_rejects",
    f"{SCHEMAS['staged_subscribers']}, reason string",
    "run_date",
    BY_MONTH,
)


def stream_subscriber_log(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Store and return one snapshot for each channel and date missing from the subscriber log.

    Deduplication keeps the earliest row by run date and row id, not by arrival order: a late row
    from an earlier run replaces the stored one. Rows with an invalid date or count are quarantined.
    """
    warehouse = Warehouse(spark, warehouse_dir)

    def upsert_batch(batch_df: DataFrame, marks: Marks) -> None:
        valid_df = valid_snapshots(batch_df)
        snapshot_dates = [
            day for (day,) in valid_df.select("snapshot_date").distinct().collect()
        ]
        log_df = open_subscriber_log(warehouse, data_dir).read()
        new_df = anti_join(
            valid_df,
            log_df.where(col("snapshot_date").isin(snapshot_dates)),
            SNAPSHOT_KEY,
        )
        table = warehouse.table(NEW_SNAPSHOTS)
        quarantine = warehouse.table(REJECTED_NEW_SNAPSHOTS)
        run_concurrently(
            spark,
            partial(
                fold_into, table, new_df, SNAPSHOT_KEY, _deduplicate_snapshots, marks
            ),
            partial(quarantine.append, rejected_snapshots(batch_df), marks),
        )

    job = StreamJob("subscriber_log", warehouse, data_dir, pace)
    job.run(job.read("staged_subscribers"), upsert_batch)
    return warehouse.table(NEW_SNAPSHOTS).read().drop("row_id")


def _deduplicate_snapshots(snapshots: DataFrame) -> DataFrame:
    earliest = F.min(
        struct("inserted_on", "row_id", "channel_name", "subscriber_count")
    )
    deduplicated_df = snapshots.groupBy(*SNAPSHOT_KEY).agg(earliest.alias("first"))
    return deduplicated_df.select(*SNAPSHOT_KEY, "first.*")
