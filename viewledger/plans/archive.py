"""Archive the history of untracked channels from the ranked tables, and restore it if re-tracked.

Each move writes two tables. The archive is written first, with the move ID tagged on the rows being
archived or restored. The live table's mark records the last committed move. Tags with a later ID
are uncommitted leftovers from an interrupted job: reads ignore them and the next move rolls them
back.

Regardless of how much data moves, Bloom filters classify nearly every row during the scan. The
archive is partitioned by month, so its rows are tagged and rewritten without a shuffle.
"""

from collections.abc import Callable, Sequence
from dataclasses import replace
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count_if,
    lit,
    nullif,
    when,
)

from viewledger.operators.bloom import KeySet, might_be_in
from viewledger.operators.joins import anti_join, lookup, semi_join
from viewledger.plans.merge import VideoTable
from viewledger.plans.subscribers import open_subscriber_log
from viewledger.scratch import checkpoint, checkpoint_with_metric
from viewledger.session import run_concurrently
from viewledger.sources.inputs import read_input
from viewledger.sources.warehouse import BY_MONTH, Marks, Table, Warehouse

_ARCHIVE_MOVE_MARK = "archive_move"
_RESTORE_MOVE_MARK = "return_move"
_CHANNEL_KEY = ["channel_id"]


class Archive:
    """The rows archived from a live table.

    ``key`` lists the business key columns, and ``write_date_col`` names the column holding the date
    each row was last written.
    """

    def __init__(
        self, warehouse: Warehouse, live: Table, key: Sequence[str], write_date_col: str
    ):
        self.live = live
        self._key = key
        self._written_on = write_date_col
        schema = (
            f"{live.spec.schema}, {_ARCHIVE_MOVE_MARK} int, {_RESTORE_MOVE_MARK} int"
        )
        spec = replace(
            live.spec, name=f"{live.spec.name}_archive", schema=schema, grain=BY_MONTH
        )
        self._stored = warehouse.table(spec)

    def read(self) -> DataFrame:
        """Return the archived rows with the live table's schema."""
        committed_id = _last_move_id(self.live)
        not_restored = col(_RESTORE_MOVE_MARK).isNull() | (
            col(_RESTORE_MOVE_MARK) > committed_id
        )
        return (
            self._stored.read()
            .where((col(_ARCHIVE_MOVE_MARK) <= committed_id) & not_restored)
            .drop(_ARCHIVE_MOVE_MARK, _RESTORE_MOVE_MARK)
        )

    def take_untracked(self, tracked_df: DataFrame) -> None:
        """Archive the rows of untracked channels, rewriting only the affected partitions."""
        channel_periods_df = self.live.read().select(
            "channel_id", self.live.spec.period().alias("period")
        )
        channel_periods_df = anti_join(
            channel_periods_df.distinct(), tracked_df, _CHANNEL_KEY
        )
        channel_periods_df, periods = checkpoint_with_metric(
            channel_periods_df, collect_set("period")
        )
        if not periods:
            return
        move_id = self._begin()
        untracked_keys = KeySet(channel_periods_df, _CHANNEL_KEY, rest=tracked_df)
        live_df = self.live.read(periods)
        to_archive_df = untracked_keys.members(live_df).withColumns(
            {_ARCHIVE_MOVE_MARK: lit(move_id), _RESTORE_MOVE_MARK: lit(None)}
        )
        self._stored.append(to_archive_df, _move_marks(move_id))
        self.live.replace(untracked_keys.others(live_df), periods, _move_marks(move_id))

    def return_tracked(self, tracked_df: DataFrame) -> None:
        """Restore the rows of tracked channels, skipping keys already in the live table."""
        with_restore_flag = self._due_marker(tracked_df)
        periods = self._stored.spec.periods_of(
            with_restore_flag(self.read()).where("due")
        )
        if not periods:
            return
        move_id = self._begin()
        tagged_df = with_restore_flag(self._stored.read(periods))
        tagged_df = tagged_df.withColumn(
            _RESTORE_MOVE_MARK, coalesce(_RESTORE_MOVE_MARK, when(col("due"), move_id))
        )
        self._stored.replace(tagged_df, periods, _move_marks(move_id), gather=False)
        to_restore_df = self._stored.read(periods).where(
            col(_RESTORE_MOVE_MARK) == move_id
        )
        self.live.append(to_restore_df, _move_marks(move_id), gather=False)

    def counts(self) -> DataFrame:
        """Return each channel's live and archived row counts and its latest write date."""
        live_df = self.live.read().withColumn("is_live", lit(True))
        combined_df = live_df.union(self.read().withColumn("is_live", lit(False)))
        return combined_df.groupBy(
            lit(self.live.spec.name).alias("table_name"), "channel_id"
        ).agg(
            count_if("is_live").alias("live_rows"),
            count_if(~col("is_live")).alias("archived_rows"),
            F.max(self._written_on).alias("last_written_on"),
        )

    def _due_marker(self, tracked_df: DataFrame) -> Callable[[DataFrame], DataFrame]:
        """Return a transform that adds a ``due`` column flagging the archived rows to restore."""
        archived_channels_df = checkpoint(self.read().select(*_CHANNEL_KEY).distinct())
        untracked_df = anti_join(archived_channels_df, tracked_df, _CHANNEL_KEY)
        live_df = self.live.read().where(
            might_be_in(archived_channels_df, _CHANNEL_KEY)
        )
        maybe_tracked = might_be_in(tracked_df, _CHANNEL_KEY)
        maybe_excluded = might_be_in(untracked_df, _CHANNEL_KEY) | might_be_in(
            live_df, self._key
        )
        needs_join = maybe_tracked & maybe_excluded
        restorable_df = semi_join(
            self.read().where(needs_join).select(*self._key), tracked_df, _CHANNEL_KEY
        )
        restorable_df = checkpoint(
            anti_join(restorable_df, live_df, self._key).distinct()
        )

        def with_restore_flag(df: DataFrame) -> DataFrame:
            joined_df = lookup(
                df.where(needs_join),
                restorable_df.withColumn("due", lit(True)),
                self._key,
            )
            resolved_df = df.where(~needs_join).withColumn("due", maybe_tracked)
            return resolved_df.unionByName(self._stored.spec.gathered(joined_df))

        return with_restore_flag

    def _begin(self) -> int:
        """Roll back any uncommitted move in the archive and return the next move ID."""
        committed_id = _last_move_id(self.live)
        if _last_move_id(self._stored) > committed_id:
            df = self._stored.read().where(col(_ARCHIVE_MOVE_MARK) <= committed_id)
            df = df.withColumn(
                _RESTORE_MOVE_MARK, nullif(_RESTORE_MOVE_MARK, lit(committed_id + 1))
            )
            self._stored.replace(df, marks=_move_marks(committed_id))
        return committed_id + 1


def open_archives(warehouse: Warehouse, data_dir: str) -> tuple[Archive, Archive]:
    """Open the archives of the video table and the subscriber log."""
    videos = VideoTable(warehouse, data_dir).stored
    log = open_subscriber_log(warehouse, data_dir)
    return (
        Archive(warehouse, videos, ["channel_id", "video_id"], "updated_on"),
        Archive(warehouse, log, ["channel_id", "snapshot_date"], "inserted_on"),
    )


def archive_untracked_channels(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Archive the videos and snapshots of channels that are no longer tracked.

    Archived channels are excluded from the rankings, and no row is lost or modified. Returns the
    live and archived row counts and the latest write date for each table and channel.
    """
    return _run_move(Warehouse(spark, warehouse_dir), data_dir, Archive.take_untracked)


def restore_tracked_channels(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Restore the archived videos and snapshots of channels that are tracked again.

    Rows are restored unchanged, including duplicates. If a video or a channel's daily snapshot has
    since been re-ingested, its old rows stay archived to avoid double counting in the rankings.
    Returns the same counts as ``archive_untracked_channels``.
    """
    return _run_move(Warehouse(spark, warehouse_dir), data_dir, Archive.return_tracked)


def _run_move(
    warehouse: Warehouse, data_dir: str, move_fn: Callable[[Archive, DataFrame], None]
) -> DataFrame:
    tracked_df = read_input(warehouse.spark, data_dir, "tracked_channels")
    archives = open_archives(warehouse, data_dir)
    run_concurrently(
        warehouse.spark,
        *(partial(move_fn, archive, tracked_df) for archive in archives),
    )
    return reduce(DataFrame.union, map(Archive.counts, archives))


def _last_move_id(table: Table) -> int:
    return int(table.marks.get(_ARCHIVE_MOVE_MARK, 0))


def _move_marks(move_id: int) -> Marks:
    return {_ARCHIVE_MOVE_MARK: str(move_id)}
