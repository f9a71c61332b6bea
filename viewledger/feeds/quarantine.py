"""Quarantine invalid responses and items with a rejection reason so processing can continue.

Each feed has its own quarantine tables, partitioned by run date. Reprocessing a day overwrites
that day's rows, so reruns are idempotent.
"""

from datetime import date
from functools import partial, reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit

from viewledger.feeds.responses import (
    COUNT_FIELDS,
    FEEDS,
    LISTING,
    STATISTICS,
    Feed,
    explode_items,
    read_parsed_responses,
    filter_valid_responses,
)
from viewledger.functions.arrays import matching_labels
from viewledger.functions.parsing import is_duration, parse_count, parse_instant
from viewledger.scratch import checkpoint
from viewledger.session import run_concurrently
from viewledger.sources.warehouse import TableSpec, Warehouse

_LINEAGE_SCHEMA = "feed string, response_id bigint, run_date date, channel_id string"


def rejected_responses_table(feed: Feed) -> TableSpec:
    """Return the table spec for a feed's rejected responses, including their raw bodies."""
    schema = f"{_LINEAGE_SCHEMA}, reason string, http_status int, body string"
    return TableSpec(f"rejected_{feed.name}_responses", schema, "run_date")


def rejected_items_table(feed: Feed) -> TableSpec:
    """Return the table spec for a feed's item-level validation failures."""
    schema = f"{_LINEAGE_SCHEMA}, position int, video_id string, reason string"
    return TableSpec(f"rejected_{feed.name}_items", schema, "run_date")


def _listing_checks() -> dict[str, Column]:
    return {
        "no_id": col("video_id").isNull(),
        "bad_published_at": parse_instant(col("published_at")).isNull(),
    }


def _statistics_checks() -> dict[str, Column]:
    invalid_count_flags = (
        parse_count(col(field)).isNull() for field, _ in COUNT_FIELDS.values()
    )
    return {
        "no_id": col("video_id").isNull(),
        "no_statistics": ~col("has_statistics"),
        "no_duration": col("duration_text").isNull(),
        "bad_duration": ~is_duration(col("duration_text")),
        "bad_count": reduce(or_, invalid_count_flags),
    }


# The channel feed has no item checks: if its single item is invalid, the response is rejected.
_ITEM_CHECKS = {LISTING: _listing_checks, STATISTICS: _statistics_checks}


def find_rejected_responses(parsed: DataFrame, feed: Feed) -> DataFrame:
    """Return a feed's invalid responses with feed and reason columns added."""
    rejected_df = parsed.where(col("fault").isNotNull())
    return rejected_df.withColumns({"feed": lit(feed.name), "reason": col("fault")})


def find_rejected_items(parsed: DataFrame, feed: Feed) -> DataFrame:
    """Validate the items of valid responses and return one row per item and failed check."""
    reason = explode(matching_labels(_ITEM_CHECKS[feed]())).alias("reason")
    return explode_items(filter_valid_responses(parsed)).select(
        "*", lit(feed.name).alias("feed"), reason
    )


def parse_landed(
    spark: SparkSession, data_dir: str, feed: Feed, run_day: date | None = None
) -> DataFrame:
    """Parse a feed's responses for one day or all days, and checkpoint the result for reuse.

    The raw bodies are read once; downstream steps use the much smaller parsed rows.
    """
    return checkpoint(read_parsed_responses(spark, data_dir, feed, run_day))


def quarantine_feed(
    warehouse: Warehouse, parsed: DataFrame, feed: Feed, run_day: date | None = None
) -> None:
    """Quarantine a feed's invalid responses and items. The input covers one day or all days."""
    rejected_by_table = {
        rejected_responses_table(feed): find_rejected_responses(parsed, feed)
    }
    if feed in _ITEM_CHECKS:
        rejected_by_table[rejected_items_table(feed)] = find_rejected_items(
            parsed, feed
        )
    writes = (
        partial(_write_quarantine, warehouse, spec, df, run_day)
        for spec, df in rejected_by_table.items()
    )
    run_concurrently(warehouse.spark, *writes)


def parse_and_quarantine_feed(
    warehouse: Warehouse, data_dir: str, feed: Feed
) -> DataFrame:
    """Parse a feed, quarantine its invalid responses and items, and return all parsed responses."""
    parsed = parse_landed(warehouse.spark, data_dir, feed)
    quarantine_feed(warehouse, parsed, feed)
    return parsed


def quarantine_responses(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Validate each raw response independently, then quarantine and return the invalid ones."""
    warehouse = Warehouse(spark, warehouse_dir)

    def validate_and_quarantine(feed: Feed) -> DataFrame:
        rejected_df = find_rejected_responses(
            read_parsed_responses(spark, data_dir, feed), feed
        )
        return _write_quarantine(warehouse, rejected_responses_table(feed), rejected_df)

    quarantined_dfs = run_concurrently(
        spark, *(partial(validate_and_quarantine, feed) for feed in FEEDS)
    )
    return reduce(DataFrame.unionByName, quarantined_dfs).drop("http_status", "body")


def quarantine_response_items(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Quarantine and return all item-level failures in valid listing and statistics responses."""
    warehouse = Warehouse(spark, warehouse_dir)

    def validate_and_quarantine(feed: Feed) -> DataFrame:
        rejected_df = find_rejected_items(
            read_parsed_responses(spark, data_dir, feed), feed
        )
        return _write_quarantine(warehouse, rejected_items_table(feed), rejected_df)

    quarantined_dfs = run_concurrently(
        spark, *(partial(validate_and_quarantine, feed) for feed in _ITEM_CHECKS)
    )
    return reduce(DataFrame.unionByName, quarantined_dfs).select(
        "feed", "response_id", "position", "reason"
    )


def _write_quarantine(
    warehouse: Warehouse,
    spec: TableSpec,
    faults: DataFrame,
    run_day: date | None = None,
) -> DataFrame:
    table = warehouse.table(spec)
    if run_day is None:
        table.replace(faults)
    else:
        table.replace_days(faults, [run_day])
    return table.read()
