"""Edge-case tests for column expressions. The invalid inputs are synthetic."""

import math
from datetime import date, datetime

import pytest
from pyspark.sql.functions import col

from tests.support import session_settings
from viewledger.functions.dates import epoch_micros, in_window
from viewledger.functions.engagement import is_short, per_view
from viewledger.functions.parsing import (
    parse_count,
    parse_day,
    parse_duration,
    parse_instant,
    parse_int,
)

COUNT_CASES = {
    "0": 0,
    " 12 ": 12,
    "+7": 7,
    "-1": -1,
    "007": 7,
    "12.7": 12,
    "-12.7": -12,
    "-0.5": 0,
    ".5": 0,
    "5.": 5,
    "1e3": 1_000,
    "1.25E+1": 12,
    "1250e-2": 12,
    "0.0012e4": 12,
    "0e99999999999999999999": 0,
    "1e-99999999999999999999": 0,
    "0.99999999999999999999999": 0,
    "9007199254740993.9": 9_007_199_254_740_993,
    "9223372036854775807": 2**63 - 1,
    "-9223372036854775808.9": -(2**63),
    **dict.fromkeys(["9223372036854775808", "1e19", "1e30", "1e99999999999999999999"]),
    **dict.fromkeys([None, "", " ", ".", "e3", "12d", "1,204", "1_000"]),
    **dict.fromkeys(["0x1F", "NaN", "12\n", "٣"]),
}
DURATION_CASES = {
    "PT3M": 180,
    "PT59S": 59,
    "PT60S": 60,
    "PT1H2M3S": 3_723,
    "P1DT1S": 86_401,
    "P0D": 0,
    "PT0.9S": 0,
    "P1W2DT3H4M5.75S": 788_645,
    **dict.fromkeys(
        [None, "", "P", "PT", "P1DT", "bad", "-PT1S", "P1Y", "P2M", "PT1.5M", "pt1s"]
    ),
    **dict.fromkeys(["PT1S\n", "PT1S1M", "P99999999999999999W"]),
}
TIMESTAMP_CASES = {
    "2025-03-09T02:30:00Z": datetime(2025, 3, 9, 2, 30),
    "2024-02-29T23:59:59.5Z": datetime(2024, 2, 29, 23, 59, 59, 500_000),
    "2025-02-21T23:59:59.9999999Z": datetime(2025, 2, 21, 23, 59, 59, 999_999),
    **dict.fromkeys(
        ["2025-02-29T00:00:00Z", "2025-03-01T24:00:00Z", "2025-03-01T00:00:60Z"]
    ),
    **dict.fromkeys(
        [None, "2025-03-01", "2025-03-01T00:00:00", "2025-03-01T00:00:00+00:00"]
    ),
    **dict.fromkeys(
        ["2025-03-01T00:00:00.Z", " 2025-03-01T00:00:00Z", "0000-01-01T00:00:00Z"]
    ),
}
DATE_CASES = {
    "2024-02-29": date(2024, 2, 29),
    **dict.fromkeys(
        [None, "", "2025-02-29", "2025-3-1", "2025", "2025-03-01 ", "01/03/2025"]
    ),
}
INTEGER_CASES = {
    " 24800 ": 24_800,
    "+5": 5,
    "-2147483648": -(2**31),
    **dict.fromkeys([None, "", "2147483648", "1.0", "1.2K", "12,400", "\t5"]),
}


def evaluate(spark, data_type, values, expression):
    df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
    return dict(df.select("value", expression(col("value"))).collect())


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize(
    ("parse", "cases"),
    [
        (parse_count, COUNT_CASES),
        (parse_duration, DURATION_CASES),
        (parse_instant, TIMESTAMP_CASES),
        (parse_day, DATE_CASES),
        (parse_int, INTEGER_CASES),
    ],
)
def test_parses_valid_strings_and_returns_null_for_invalid(spark, parse, cases, ansi):
    with session_settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert evaluate(spark, "string", cases, parse) == cases


def test_ratio_with_zero_views_is_infinite_or_null(spark):
    cases = {
        (5, 2): 2.5,
        (1, 0): math.inf,
        (-1, 0): -math.inf,
        **dict.fromkeys([(0, 0), (None, 4), (None, 0), (4, None)]),
    }
    data_type = "struct<count: bigint, views: bigint>"
    ratios = evaluate(
        spark, data_type, cases, lambda pair: per_view(pair["count"], pair["views"])
    )
    assert ratios == cases


def test_is_short_requires_duration_under_one_minute(spark):
    df = spark.createDataFrame([(0,), (59,), (60,), (None,)], "duration_seconds bigint")
    assert [flag for (flag,) in df.select(is_short()).collect()] == [
        True,
        True,
        False,
        None,
    ]


def test_window_starts_at_midnight_seven_days_back_with_no_upper_bound(spark):
    cases = {
        datetime(2025, 2, 21, 23, 59, 59, 999_999): False,
        datetime(2025, 2, 22): True,
        datetime(2030, 1, 1): True,
    }
    run_day = date(2025, 3, 1)
    assert (
        evaluate(spark, "timestamp_ntz", cases, lambda ts: in_window(ts, run_day))
        == cases
    )


def test_epoch_micros_ignores_session_time_zone(spark):
    cases = {
        datetime(1969, 12, 31, 23, 59, 59, 999_999): -1,
        datetime(1970, 1, 2): 86_400_000_000,
    }
    assert evaluate(spark, "timestamp_ntz", cases, epoch_micros) == cases
