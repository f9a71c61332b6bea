"""Append staged snapshots to the subscriber log.

The log is append-only, with first-write-wins semantics per channel and snapshot date.
"""

from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, every, lit, when

from viewledger.functions.parsing import parse_day, parse_int
from viewledger.operators.joins import lookup
from viewledger.plans.batches import Batches, get_pending_batches
from viewledger.session import run_concurrently
from viewledger.settings import WRITER
from viewledger.sources.inputs import MAINTAINED_TABLES, read_supplied_history
from viewledger.sources.warehouse import Table, TableSpec, Warehouse

SUBSCRIBER_LOG = MAINTAINED_TABLES["subscriber_log"]
REJECTED_SNAPSHOTS = TableSpec(
    "rejected_snapshots",
    "run_date date, channel_id string, channel_name string, snapshot_day string, "
    "subscriber_count string, reason string",
    dated_by="run_date",
)

SNAPSHOT_KEY = ("channel_id", "snapshot_date")


def open_subscriber_log(warehouse: Warehouse, data_dir: str) -> Table:
    """Open the subscriber log, which is seeded from the subscriber_log input table."""
    return warehouse.table(
        SUBSCRIBER_LOG,
        read_supplied_history(warehouse.spark, data_dir, "subscriber_log"),
    )


def valid_snapshots(staged_df: DataFrame) -> DataFrame:
    """Parse and return the staged rows with a valid date and a null or integer subscriber count."""
    return staged_df.where(_rejection_reason().isNull()).withColumns(
        {
            "snapshot_date": parse_day(col("snapshot_day")),
            "subscriber_count": parse_int(col("subscriber_count")),
            "inserted_on": col("run_date"),
            "writer": lit(WRITER),
        }
    )


def rejected_snapshots(staged_df: DataFrame) -> DataFrame:
    """Return the invalid staged rows as is, with a rejection reason of bad_day or bad_count."""
    return staged_df.withColumn("reason", _rejection_reason()).where(
        col("reason").isNotNull()
    )


def append_snapshots(
    warehouse: Warehouse, log_table: Table, staged_df: DataFrame, batches: Batches
) -> None:
    """Append the batches as if processed oldest first; do nothing if they are already applied.

    Duplicates within the earliest batch for a key are all appended. Only the months covered by
    the batches are read from the log, and invalid rows are quarantined.
    """
    if log_table.has(batches.marks):
        return
    snapshots_df = valid_snapshots(staged_df)
    quarantine_table = warehouse.table(REJECTED_SNAPSHOTS)
    months, *_ = run_concurrently(
        warehouse.spark,
        partial(SUBSCRIBER_LOG.periods_of, snapshots_df),
        partial(
            quarantine_table.replace_days, rejected_snapshots(staged_df), batches.days
        ),
        log_table.copy_initial,
    )
    existing_keys_df = log_table.read(months).select(*SNAPSHOT_KEY)
    combined_df = snapshots_df.unionByName(existing_keys_df, allowMissingColumns=True)
    # Existing log rows have a null run_date, which excludes their keys from the append.
    first_run_date = when(every(col("run_date").isNotNull()), F.min("run_date"))
    new_keys_df = combined_df.groupBy(*SNAPSHOT_KEY).agg(
        first_run_date.alias("run_date")
    )
    new_keys_df = new_keys_df.where(col("run_date").isNotNull())
    log_table.append(
        lookup(snapshots_df, new_keys_df, [*SNAPSHOT_KEY, "run_date"], "left_semi"),
        batches.marks,
    )


def append_staged(warehouse: Warehouse, data_dir: str, run_day: date | None) -> Table:
    """Append the pending staged batches for run_day, or for all days if it is None, to the log."""
    log_table = open_subscriber_log(warehouse, data_dir)
    staged_df = read_supplied_history(
        warehouse.spark, data_dir, "staged_subscribers", run_day
    )
    batches = get_pending_batches(log_table, staged_df)
    if batches.days:
        pending_df = staged_df.where(col("run_date").isin(batches.days))
        append_snapshots(warehouse, log_table, pending_df, batches)
    return log_table


def append_subscriber_log(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Append all staged snapshots whose channel and day are not logged yet; return the log."""
    return append_staged(Warehouse(spark, warehouse_dir), data_dir, run_day=None).read()


def _rejection_reason() -> Column:
    raw_count = col("subscriber_count")
    return when(parse_day(col("snapshot_day")).isNull(), "bad_day").when(
        raw_count.isNotNull() & parse_int(raw_count).isNull(), "bad_count"
    )
