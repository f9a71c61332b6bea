"""CSV export, JSON ingestion and JDBC tests. Edge-case and corrupt inputs are synthetic."""

import itertools
from datetime import date

import pytest
from pyspark.sql import DataFrameWriter

from tests.stops import Stopped
from tests.support import assert_same_records, read_input_rows, write_inputs
from viewledger.feeds.responses import LISTING, STATISTICS
from viewledger.sources.csv_export import export_staging_csv, read_export
from viewledger.sources.files import Location
from viewledger.sources.jdbc import TARGET_TABLES, Database, load_external_warehouse
from viewledger.sources.landing import (
    corrupt_lines_table,
    items_table,
    load_landing_folder,
)
from viewledger.sources.warehouse import Warehouse

FIRST_DAY = date(2025, 3, 1)
SECOND_DAY = date(2025, 3, 2)


def test_csv_round_trip_preserves_edge_case_strings(spark, tmp_path):
    tokens = [
        "",
        '"',
        ",",
        "\\",
        "\n",
        "\r",
        "\t",
        " ",
        "#",
        "\0",
        "\ufeff",
        "\u2028",
        "🔥",
        "NULL",
    ]
    values = [
        None,
        "\\N",
        "x" * 50_000,
        *map("".join, itertools.product(tokens, repeat=3)),
    ]
    rows = [
        {"row_id": n, "run_date": FIRST_DAY, "channel_id": value}
        for n, value in enumerate(values)
    ]
    videos = [
        row | {"title": row["channel_id"], "view_count": -(2**63)} for row in rows
    ]
    snapshots = [row | {"subscriber_count": row["channel_id"]} for row in rows]
    data_dir = write_inputs(
        tmp_path / "data", staged_videos=videos, staged_subscribers=snapshots
    )

    export_dir = str(tmp_path / "export")
    exported_df = export_staging_csv(spark, data_dir, export_dir)
    assert_same_records(exported_df, read_input_rows(data_dir, "staged_videos"))
    exported_df = read_export(spark, export_dir, "staged_subscribers")
    assert_same_records(exported_df, read_input_rows(data_dir, "staged_subscribers"))


def test_export_replaces_previous_version_only_on_success(
    spark, tiny_dir, messy_dir, tmp_path
):
    def fail_move(*_):
        raise Stopped

    export_dir = str(tmp_path)
    export_staging_csv(spark, messy_dir, export_dir)
    with pytest.MonkeyPatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(Location, "move_to", fail_move)
        export_staging_csv(spark, tiny_dir, export_dir)
    current_df = read_export(spark, export_dir, "staged_videos")
    assert_same_records(current_df, read_input_rows(messy_dir, "staged_videos"))
    current_df = export_staging_csv(spark, tiny_dir, export_dir)
    assert_same_records(current_df, read_input_rows(tiny_dir, "staged_videos"))
    assert [marker.parent.name for marker in tmp_path.glob("*/CURRENT")] == ["000003"]


def test_every_input_line_is_loaded_or_quarantined(spark, tmp_path):
    video = '{"video_id": "a", "snippet": {"publishedAt": "2025-02-28T10:00:00Z"}}'
    corrupt = ["", '{"items": [{"video_id": "cut', '{"items": []} junk', "[]"]
    files = {
        "listing/run_date=2025-03-01/one.json": [
            *corrupt[:2],
            f'{{"items": [{video}, 7]}}',
        ],
        "listing/run_date=2025-03-01/two.json": ["{}", *corrupt[2:], '{"items": []}'],
        "statistics/run_date=2025-03-02/one.json": [
            '{"items": [{"statistics": {"viewCount": 5}}]}'
        ],
    }
    for name, lines in files.items():
        path = tmp_path / "landing" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text("\n".join(lines))
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    for _ in range(2):
        summary_df = load_landing_folder(
            spark, str(tmp_path / "landing"), warehouse.folder.path
        )

    assert sorted(summary_df.collect()) == [
        ("listing", FIRST_DAY, 7, 4, 2, 2),
        ("statistics", SECOND_DAY, 1, 0, 0, 1),
    ]
    quarantined = warehouse.table(corrupt_lines_table(LISTING)).read().collect()
    assert sorted(row.body for row in quarantined) == sorted(corrupt)
    valid, malformed = sorted(warehouse.table(items_table(LISTING)).read().collect())
    assert (valid.video_id, valid.published_at.hour, malformed.video_id) == (
        "a",
        10,
        None,
    )
    (stats,) = warehouse.table(items_table(STATISTICS)).read().collect()
    assert (stats.run_date, stats.view_count, stats.like_count) == (SECOND_DAY, 5, 0)


def test_missing_landing_folder_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        load_landing_folder(spark, str(tmp_path / "mistyped"))


def test_daily_batch_overwrites_external_tables(spark, messy_dir):
    database = Database.of_session(spark)
    load_external_warehouse(spark, messy_dir, FIRST_DAY, database)
    report = load_external_warehouse(spark, messy_dir, SECOND_DAY, database).collect()
    for source, target in TARGET_TABLES.items():
        batch = [
            row
            for row in read_input_rows(messy_dir, source)
            if row["run_date"] == SECOND_DAY
        ]
        assert_same_records(spark.read.jdbc(database.url, target), batch)
        assert (target, SECOND_DAY, len(batch), len(batch)) in report


def test_jdbc_load_retries_after_duplicate_insert(spark, monkeypatch):
    original_jdbc = DataFrameWriter.jdbc
    load_attempts = []

    def write_first_load_twice(writer, url, table, mode, properties):
        original_jdbc(writer, url, table, mode, properties)
        if mode == "overwrite":
            if not load_attempts:
                original_jdbc(writer, url, table, "append", properties)
            load_attempts.append(table)

    monkeypatch.setattr(DataFrameWriter, "jdbc", write_first_load_twice)
    database = Database.of_session(spark)
    database.replace("numbers", spark.range(10))
    assert (
        len(load_attempts) == 2
        and spark.read.jdbc(database.url, "numbers").count() == 10
    )


def test_failed_jdbc_load_leaves_target_table_unchanged(spark):
    database = Database.of_session(spark, schema="reporting")
    database.replace("numbers", spark.range(3))
    failing_df = spark.range(10).selectExpr(
        "if(id = 7, raise_error('broken row'), id) as id"
    )
    with pytest.raises(Exception, match="broken row"):
        database.replace("numbers", failing_df)
    assert spark.read.jdbc(database.url, "reporting.numbers").count() == 3
