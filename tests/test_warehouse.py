"""Tests for atomic commits, partition overwrites and idempotent writes to warehouse tables."""

from dataclasses import replace
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, raise_error, when

from viewledger.scratch import (
    CHECKPOINT_SETTING,
    create_scratch_dir,
    get_checkpoint_dir,
)
from viewledger.sources.warehouse import BY_DAY, BY_MONTH, TableSpec, Warehouse

SPEC = TableSpec("events", "name string, day date", "day", BY_MONTH)
JANUARY, FEBRUARY, MARCH = (date(2025, month, 15) for month in (1, 2, 3))


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path))


def make_events_df(spark, **days_by_name):
    return spark.createDataFrame(list(days_by_name.items()), SPEC.schema)


def names(df):
    return "".join(sorted(row.name for row in df.collect()))


def test_new_table_is_empty_with_declared_schema(warehouse):
    df = warehouse.table(SPEC).read()
    assert df.dtypes == [("name", "string"), ("day", "date")] and df.isEmpty()


def test_partition_overwrite_preserves_files_of_other_partitions(spark, warehouse):
    table = warehouse.table(SPEC)
    table.append(make_events_df(spark, a=JANUARY, b=FEBRUARY, c=None))
    before_df = table.read()
    january_files = table.read(["2025-01"]).inputFiles()
    table.replace(make_events_df(spark, d=MARCH), ["2025-02"])

    reopened = warehouse.table(SPEC)
    assert names(reopened.read()) == "acd"
    assert names(before_df) == "abc"
    assert reopened.read(["2025-01"]).inputFiles() == january_files
    assert [Path(folder).name for folder in reopened.unused_folders()] == [
        "period=2025-02"
    ]


def test_read_from_prunes_earlier_partitions(spark, warehouse):
    table = warehouse.table(SPEC)
    table.append(
        make_events_df(
            spark, a=JANUARY, b=date(2025, 2, 14), c=FEBRUARY, d=MARCH, e=None
        )
    )
    recent_df = table.read_from(FEBRUARY)
    assert names(recent_df) == "cd"
    assert {
        Path(file_path).parent.name[-2:] for file_path in recent_df.inputFiles()
    } == {"02", "03"}


def test_settled_rows_are_partitioned_by_month_and_filterable_by_day(spark, warehouse):
    table = warehouse.table(replace(SPEC, grain=BY_DAY, settled="name != 'c'"))
    table.append(
        make_events_df(spark, a=date(2025, 2, 14), b=FEBRUARY, c=FEBRUARY, d=JANUARY)
    )
    assert table.periods == {"2025-01", "2025-02", "2025-02-15"}
    assert names(table.read_from(FEBRUARY)) == "bc"


def test_initial_rows_are_copied_only_on_first_write(spark, warehouse):
    initial_df = make_events_df(spark, a=JANUARY, b=FEBRUARY, c=None)
    warehouse.table(SPEC, initial_df).replace(
        make_events_df(spark, d=FEBRUARY), ["2025-02"]
    )
    warehouse.table(SPEC, initial_df).append(make_events_df(spark, e=MARCH))
    assert names(warehouse.table(SPEC).read()) == "acde"


def test_precopied_initial_rows_are_committed_with_first_write(spark, warehouse):
    table = warehouse.table(SPEC, make_events_df(spark, a=JANUARY, b=FEBRUARY, c=None))
    for _ in range(2):
        table.copy_initial()
    assert (
        names(table.read(["2025-02"])) == "b" and warehouse.table(SPEC).read().isEmpty()
    )
    table.append(make_events_df(spark, d=FEBRUARY))
    assert names(warehouse.table(SPEC).read()) == "abcd" and not table.unused_folders()


def test_already_committed_batch_is_skipped(spark, warehouse):
    for batch_id in "112":
        warehouse.table(SPEC).append(
            make_events_df(spark, a=JANUARY), {"batch": batch_id}
        )
    assert names(warehouse.table(SPEC).read()) == "aa"


def test_failed_write_leaves_rows_and_commit_markers_unchanged(spark, warehouse):
    warehouse.table(SPEC).append(make_events_df(spark, a=JANUARY))
    name_expr = when(col("name") == "c", raise_error("disk full")).otherwise(
        col("name")
    )
    failing_df = make_events_df(spark, b=JANUARY, c=MARCH).withColumn("name", name_expr)
    with pytest.raises(Exception, match="disk full"):
        warehouse.table(SPEC).replace(failing_df, marks={"batch": "2"})
    table = warehouse.table(SPEC)
    assert names(table.read()) == "a" and not table.marks


def test_write_from_stale_version_is_rejected(spark, warehouse):
    first_writer = warehouse.table(SPEC)
    stale_writer = warehouse.table(SPEC)
    first_writer.append(make_events_df(spark, a=JANUARY))
    with pytest.raises(FileExistsError):
        stale_writer.append(make_events_df(spark, b=JANUARY))
    assert names(warehouse.table(SPEC).read()) == "a"


def test_scratch_dir_is_under_configured_checkpoint_dir(spark):
    assert create_scratch_dir(spark, "trial").startswith(
        spark.conf.get(CHECKPOINT_SETTING)
    )


def test_cluster_without_shared_checkpoint_dir_raises():
    context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: None, setCheckpointDir=None
    )
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))
