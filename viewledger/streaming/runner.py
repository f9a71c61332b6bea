"""Write streaming micro-batches to warehouse tables with exactly-once semantics."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from viewledger.operators.bloom import might_be_in
from viewledger.operators.joins import lookup
from viewledger.scratch import checkpoint
from viewledger.sources.inputs import stream_input
from viewledger.sources.warehouse import Marks, Table, Warehouse


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger and micro-batch size settings for a streaming job.

    By default the job processes all available files and stops; when restarted on the same
    warehouse, it resumes from its checkpoint. With an ``interval`` such as '5 minutes' it keeps
    running and polls for new files at that interval.
    """

    files_per_batch: int = 10_000
    interval: str | None = None


@dataclass(frozen=True)
class StreamJob:
    """A named streaming job with its input directory, warehouse and trigger settings."""

    name: str
    warehouse: Warehouse
    data_dir: str
    pace: TriggerConfig

    def read(self, table: str) -> DataFrame:
        """Read an input table as a stream, with its declared schema."""
        return stream_input(
            self.warehouse.spark, self.data_dir, table, self.pace.files_per_batch
        )

    def run(
        self,
        stream_df: DataFrame,
        batch_handler: Callable[[DataFrame, Marks], None],
        mode: str = "append",
    ) -> None:
        """Call ``batch_handler`` with each micro-batch and the commit markers its writes must use.

        After a restart, Spark replays the unfinished micro-batch with the same batch id. Tables
        that have already committed that id skip the write.
        """

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            batch_handler(batch_df, {f"stream {self.name}": str(batch_id)})

        interval = self.pace.interval
        (
            stream_df.writeStream.outputMode(mode)
            .foreachBatch(process_batch)
            .option(
                "checkpointLocation",
                f"{self.warehouse.folder.path}/streams/{self.name}",
            )
            .trigger(
                **({"processingTime": interval} if interval else {"availableNow": True})
            )
            .start()
            .awaitTermination()
        )


def fold_into(
    table: Table,
    rows: DataFrame,
    keys: Sequence[str],
    combine: Callable[[DataFrame], DataFrame],
    marks: Marks,
) -> list[str]:
    """Upsert rows into a table with one row per key, and return the affected partitions.

    ``combine`` aggregates rows with the table's columns to one per key. It must be commutative and
    associative, and must take each result's date from an input row. If the date column is not part
    of the key, the table's key columns are scanned to find the partitions holding those keys. A
    Bloom filter of the incoming keys excludes unrelated existing rows from the join and ``combine``.
    """
    updates_df = checkpoint(combine(rows))
    date_col = table.spec.dated_by
    dates_df = updates_df.select(date_col)
    might_match = might_be_in(updates_df, keys) if table.periods else lit(False)
    if date_col not in keys:
        matched_df = lookup(
            table.read().where(might_match), updates_df.select(*keys), keys, "left_semi"
        )
        dates_df = dates_df.union(matched_df.select(date_col))
    periods = table.spec.periods_of(dates_df)
    if not table.periods.isdisjoint(periods):
        existing_df = table.read(periods)
        merged_df = combine(existing_df.where(might_match).unionByName(updates_df))
        updates_df = existing_df.where(~might_match).unionByName(merged_df)
    table.replace(updates_df, periods, marks)
    return periods
