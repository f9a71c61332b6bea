"""Upsert batches of readings into the video table.

A video is inserted by the first batch that contains it, regardless of its age. Later batches
update its counts while its staged publication date is at most seven days old; after that it is
frozen. Channel name, title, type, publication time and duration keep their original values.

The result is independent of when batches arrive and how they are split. Every merged reading is
recorded in a journal. If a late or corrected batch changes a video's history, that video is reset
to the table's initial state and its readings are replayed. In-order batches never read the journal.
"""

import uuid
from collections.abc import Callable, Mapping
from dataclasses import replace
from datetime import date, timedelta
from functools import partial, reduce
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    collect_set,
    create_map,
    flatten,
    lit,
    size,
    struct,
    unix_date,
    when,
)

from viewledger.functions.dates import in_window
from viewledger.functions.engagement import COUNT_COLUMNS, engagement_ratios, is_short
from viewledger.operators.bloom import KeySet, might_be_in
from viewledger.operators.joins import lookup
from viewledger.plans.batches import (
    Batches,
    BatchSource,
    get_processed_batches,
    mark_name,
    row_hash,
)
from viewledger.scratch import checkpoint, checkpoint_with_metric
from viewledger.session import run_concurrently
from viewledger.settings import WRITER
from viewledger.sources.inputs import MAINTAINED_TABLES, read_supplied_history
from viewledger.sources.warehouse import TableSpec, Warehouse

_READING_SCHEMA = (
    "video_id string, channel_id string, channel_name string, title string, "
    "published_at timestamp_ntz, video_type string, view_count bigint, like_count bigint, "
    "comment_count bigint, duration_seconds bigint"
)

# The stored table also includes the is_short flag and the two engagement ratios.
VIDEO_STATS = replace(
    MAINTAINED_TABLES["video_stats"],
    schema=f"{_READING_SCHEMA}, is_short boolean, likes_per_view double, comments_per_view double, "
    "updated_on date, inserted_on date, writer string",
)

# turn is the batch sequence number. batch identifies the part of a batch written by one merge. A
# row is active only while that part ID is in the video table's marks, so the two tables stay
# consistent even if a job fails between their writes.
JOURNAL = TableSpec(
    "merged_readings",
    f"{_READING_SCHEMA}, run_date date, turn int, batch string",
    dated_by="run_date",
)

_VIDEO_KEY = ["video_id"]

# Up to this many days, one file per task and day is cheaper than shuffling the whole journal.
_SMALL_MERGE_MAX_DAYS = 31


class VideoTable:
    """The warehouse's video table, seeded from the input table video_stats."""

    def __init__(self, warehouse: Warehouse, data_dir: str):
        self._spark = warehouse.spark
        self._initial = with_derived(
            read_supplied_history(warehouse.spark, data_dir, "video_stats")
        )
        self._journal = warehouse.table(JOURNAL)
        self.stored = warehouse.table(VIDEO_STATS, self._initial)

    def merge(
        self,
        readings_df: DataFrame,
        batches: Batches,
        *concurrent_actions: Callable[[], None],
    ) -> None:
        """Upsert the batches' valid readings, superseding any earlier version of those batches.

        Only partitions containing a changed video are rewritten. If a batch has only gained rows,
        just the new readings are journalled. ``concurrent_actions`` run while the merge is planned
        and finish before it commits.
        """
        if self.stored.has(batches.marks):
            return
        mark_names = {day: mark_name(day, batches.source) for day in batches.days}
        previous_part_ids = {day: self._parts(name) for day, name in mark_names.items()}
        part_ids = {day: uuid.uuid4().hex for day in batches.days}
        batch_sequence = unix_date("run_date") * len(BatchSource) + batches.source.value
        incoming_df = _to_journal_rows(
            readings_df.withColumn("turn", batch_sequence), part_ids
        )
        is_superseded = col("batch").isin(
            list(chain.from_iterable(previous_part_ids.values()))
        )

        added_df, append_only_days = incoming_df, []
        to_apply_df, reset_videos, partitions = incoming_df, _identity, []
        is_candidate, candidate_partitions = None, None
        if recent_partitions := self._periods_merged_from(batches.days[0]):
            is_revision = any(previous_part_ids.values())
            if not is_revision:
                added_df = incoming_df = checkpoint(incoming_df)
            previous_df = _to_journal_rows(
                self._journalled(batches.periods).where(is_superseded), part_ids
            )
            changes_df, partitions_with_deletes = _diff_readings(
                incoming_df, previous_df
            )
            append_only_days = [
                day
                for day in part_ids
                if previous_part_ids[day]
                and JOURNAL.period_of(day) not in partitions_with_deletes
            ]
            is_candidate = might_be_in(changes_df, _VIDEO_KEY)
            new_df = incoming_df.where(is_candidate)
            old_df = self._journalled().where(is_candidate)
            merged_since_df = self._journalled(recent_partitions).where(is_candidate)
            if is_revision:
                new_df = checkpoint(new_df)
                old_df = merged_since_df = checkpoint(old_df)
                added_df = checkpoint(
                    new_df.exceptAll(
                        _to_journal_rows(old_df.where(is_superseded), part_ids)
                    )
                )
            replay_keys, partitions, candidate_partitions = self._with_changed_past(
                changes_df, merged_since_df, is_candidate
            )
            history_df = old_df.where(~is_superseded).unionByName(new_df)
            to_apply_df = checkpoint(
                replay_keys.others(added_df).union(replay_keys.members(history_df))
            )
            reset_videos = partial(self._rewound, replay_keys)
        elif self.stored.is_initial:
            is_candidate = might_be_in(incoming_df, _VIDEO_KEY)

        existing_df = self.stored.read(candidate_partitions)
        if is_candidate is not None:
            # Checkpoint these rows so that planning and merging share one scan of the history.
            existing_df = existing_df.where(is_candidate).withColumn(
                "home", VIDEO_STATS.period()
            )
            existing_df = checkpoint(reset_videos(existing_df))

        def build_plan_and_partitions() -> tuple[DataFrame, list[str]]:
            plan_df = plan_merge(
                existing_df, to_apply_df, prefiltered=is_candidate is not None
            )
            return checkpoint_with_metric(
                plan_df, _collect_stored_periods(col("latest").isNotNull())
            )

        def write_journal() -> None:
            if overwrite_days := [
                day for day in batches.days if day not in append_only_days
            ]:
                # Retain the superseded version, which stays active until the merge commits.
                journal_df = self._journalled(
                    [JOURNAL.period_of(day) for day in overwrite_days]
                )
                journal_df = journal_df.unionByName(
                    incoming_df.where(col("run_date").isin(overwrite_days))
                )
                self._journal.replace_days(
                    journal_df,
                    overwrite_days,
                    gather=len(overwrite_days) > _SMALL_MERGE_MAX_DAYS,
                )
            if append_only_days:
                self._journal.append(
                    added_df.where(col("run_date").isin(append_only_days))
                )

        actions = (build_plan_and_partitions, write_journal, *concurrent_actions)
        (plan_df, updated_partitions), *_ = run_concurrently(self._spark, *actions)
        partitions = (
            None
            if self.stored.is_initial
            else sorted({*partitions, *updated_partitions})
        )
        target_df = self.stored.read(partitions)
        if is_candidate is None:
            merged_df = apply_merge(target_df, to_apply_df, plan_df)
        else:
            merged_df = apply_merge(
                _select_rows_to_rewrite(existing_df, partitions), to_apply_df, plan_df
            )
            merged_df = merged_df.unionByName(
                target_df.where(~is_candidate), allowMissingColumns=True
            )
        marks = dict(batches.marks)
        for day, name in mark_names.items():
            retained_part_ids = (
                previous_part_ids[day] if day in append_only_days else []
            )
            marks[_parts_mark_name(name)] = ",".join(
                [*retained_part_ids, part_ids[day]]
            )
        self.stored.replace(merged_df, partitions, marks)

    def published_from(self, start_date: date, as_of: date) -> DataFrame:
        """Return videos published on or after ``start_date``, as of the end of run ``as_of``."""
        videos_df = self.stored.read_from(start_date)
        if later_partitions := self._periods_merged_from(as_of + timedelta(days=1)):
            replay_keys = KeySet(self._journalled(later_partitions), _VIDEO_KEY)
            initial_df = replay_keys.members(self._initial)
            history_df = replay_keys.members(
                self._journalled().where(col("run_date") <= as_of)
            )
            snapshot_df = apply_merge(
                initial_df, history_df, plan_merge(initial_df, history_df)
            )
            snapshot_df = snapshot_df.where(
                col("published_at").cast("date") >= start_date
            )
            videos_df = replay_keys.others(videos_df).union(
                checkpoint(snapshot_df.select(*videos_df.columns))
            )
        return videos_df

    def _periods_merged_from(self, start_date: date) -> list[str]:
        days = get_processed_batches(self.stored).values()
        return [JOURNAL.period_of(day) for day in days if day >= start_date]

    def _parts(self, name: str) -> list[str]:
        """Return a batch's part IDs, falling back to its fingerprint if none are recorded."""
        marks = self.stored.marks
        if part_ids := marks.get(_parts_mark_name(name)):
            return part_ids.split(",")
        return [marks[name]] if name in marks else []

    def _journalled(self, partitions: list[str] | None = None) -> DataFrame:
        processed_batches = get_processed_batches(self.stored)
        mark_names = (
            name
            for name, digest in self.stored.marks.items()
            if digest in processed_batches
        )
        active_part_ids = list(chain.from_iterable(map(self._parts, mark_names)))
        return self._journal.read(partitions).where(col("batch").isin(active_part_ids))

    def _with_changed_past(
        self, changes_df: DataFrame, merged_df: DataFrame, is_candidate: Column
    ) -> tuple[KeySet, list[str], list[str]]:
        """Return the keys and partitions of the stored videos that need to be replayed.

        A video needs a replay if it has a change in or before its last merged batch. The third
        result lists the partitions of all stored videos with a change, however recent.
        """
        stored_df = self.stored.read().where(is_candidate)
        source_dfs = (
            changes_df.select("video_id", col("turn").alias("changed")),
            merged_df.select("video_id", col("turn").alias("merged")),
            stored_df.select("video_id", VIDEO_STATS.period().alias("period")),
        )
        videos_df = (
            reduce(
                lambda acc, df: acc.unionByName(df, allowMissingColumns=True),
                source_dfs,
            )
            .groupBy("video_id")
            .agg(
                F.min("changed").alias("changed"),
                F.max("merged").alias("merged"),
                collect_set("period").alias("stored_in"),
            )
            .where(col("changed").isNotNull() & (size("stored_in") > 0))
        )
        needs_replay = col("video_id").isNotNull() & (col("changed") <= col("merged"))
        partitions_metric = array(
            _collect_stored_periods(needs_replay), _collect_stored_periods(lit(True))
        )
        videos_df, (replay_partitions, candidate_partitions) = checkpoint_with_metric(
            videos_df, partitions_metric
        )
        return (
            KeySet(videos_df.where(needs_replay), _VIDEO_KEY),
            replay_partitions,
            candidate_partitions,
        )

    def _rewound(self, videos: KeySet, rows: DataFrame) -> DataFrame:
        initial_df = videos.members(self._initial)
        return videos.others(rows).unionByName(initial_df, allowMissingColumns=True)


def with_derived(videos: DataFrame) -> DataFrame:
    """Add the derived columns is_short, likes_per_view and comments_per_view."""
    return videos.withColumns({"is_short": is_short(), **engagement_ratios()})


def plan_merge(
    stored_df: DataFrame, readings_df: DataFrame, prefiltered: bool = False
) -> DataFrame:
    """Reduce any number of batches to a merge plan with one row per staged video.

    Merging batches one by one would rewrite the table once per batch, but only two matter for each
    video: the first (first_turn), which inserts it if it is new, and the last within its update
    window, whose maximum reading (latest) supplies the final counts. stored_in lists the
    partitions containing the video. Finding them reads three columns of the table, and a Bloom
    filter on the batch keys drops unrelated rows at scan time unless ``stored_df`` is
    ``prefiltered``.
    """
    is_in_window = in_window(col("published_at"), col("run_date"))
    reading = when(is_in_window, struct("turn", "run_date", *COUNT_COLUMNS)).alias(
        "reading"
    )
    candidates_df = (
        stored_df
        if prefiltered
        else stored_df.where(might_be_in(readings_df, _VIDEO_KEY))
    )
    partitions_df = candidates_df.select(
        "video_id", VIDEO_STATS.period().alias("period")
    )
    return (
        readings_df.select("video_id", "turn", reading)
        .unionByName(partitions_df, allowMissingColumns=True)
        .groupBy("video_id")
        .agg(
            F.min("turn").alias("first_turn"),
            F.max("reading").alias("latest"),
            collect_set("period").alias("stored_in"),
        )
        .where(col("first_turn").isNotNull())
    )


def apply_merge(
    stored_df: DataFrame, readings_df: DataFrame, plan_df: DataFrame
) -> DataFrame:
    """Apply a merge plan to the given stored rows and return them along with the inserted rows.

    A Bloom filter excludes from the join readings that insert nothing and stored rows that have
    no update.
    """
    stored_df = stored_df.withColumn("turn", lit(None).cast("int"))
    incoming_df = readings_df.withColumns(
        {
            "updated_on": col("run_date"),
            "inserted_on": col("run_date"),
            "writer": lit(WRITER),
        }
    )
    is_existing = col("turn").isNull()
    is_new = size("stored_in") == 0
    upserts_df = plan_df.where(is_new | col("latest").isNotNull())
    upserts_df = upserts_df.withColumn("turn", when(is_new, col("first_turn")))
    is_candidate = might_be_in(upserts_df, ["video_id", "turn"])
    is_insert = is_new & (col("turn") == col("first_turn"))
    is_update = col("latest").isNotNull() & (
        is_existing | (col("latest.turn") > col("first_turn"))
    )
    new_values = {column: col("latest")[column] for column in COUNT_COLUMNS}
    new_values |= {"updated_on": col("latest.run_date"), "writer": lit(WRITER)}
    updates = {
        name: when(is_update, value).otherwise(col(name))
        for name, value in new_values.items()
    }
    return (
        stored_df.unionByName(incoming_df, allowMissingColumns=True)
        .where(is_candidate)
        .transform(lookup, plan_df, _VIDEO_KEY)
        .where(is_existing | is_insert)
        .withColumns(updates)
        .unionByName(stored_df.where(~is_candidate), allowMissingColumns=True)
        .transform(with_derived)
    )


def _diff_readings(
    incoming_df: DataFrame, previous_df: DataFrame
) -> tuple[DataFrame, list[str]]:
    """Return the keys of added or deleted readings, and the partitions that have deletes.

    Readings with the same video_id and turn are compared by hash to avoid shuffling text columns.
    """
    key_columns = (
        "video_id",
        "turn",
        "run_date",
        row_hash(*JOURNAL.columns).alias("hash"),
    )
    signed_df = incoming_df.select(*key_columns, lit(1).alias("gain")).union(
        previous_df.select(*key_columns, lit(-1))
    )
    net_changes_df = signed_df.groupBy(*signed_df.drop("gain").columns).agg(
        F.sum("gain").alias("gain")
    )
    partitions_with_deletes = collect_set(when(col("gain") < 0, JOURNAL.period()))
    return checkpoint_with_metric(
        net_changes_df.where(col("gain") != 0), partitions_with_deletes
    )


def _collect_stored_periods(condition: Column) -> Column:
    """Return an aggregate of the distinct stored_in partitions of rows matching ``condition``."""
    return array_distinct(flatten(collect_set(when(condition, col("stored_in")))))


def _select_rows_to_rewrite(
    existing_df: DataFrame, partitions: list[str] | None
) -> DataFrame:
    """Keep rows in the given partitions, plus rows reset for replay, whose partition is null."""
    partition = col("home")
    return (
        existing_df
        if partitions is None
        else existing_df.where(partition.isNull() | partition.isin(partitions))
    )


def _to_journal_rows(readings_df: DataFrame, part_ids: Mapping[date, str]) -> DataFrame:
    """Project readings to the journal schema, tagging each with the part ID of its run day."""
    part_id_by_day = create_map(*map(lit, chain.from_iterable(part_ids.items())))
    return readings_df.withColumn("batch", part_id_by_day[col("run_date")]).select(
        *JOURNAL.columns
    )


def _parts_mark_name(name: str) -> str:
    return f"{name} parts"


def _identity(rows: DataFrame) -> DataFrame:
    return rows
