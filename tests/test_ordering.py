"""Test range-partitioned ranks, running totals, medians and gaps against plain Python results."""

import itertools
import random
import statistics

import pytest

from tests.support import assert_same_rows, session_settings
from viewledger.operators.ordering import (
    successive_gaps,
    summarize,
    with_ranks,
    with_running_total,
)

SCHEMA = "team string, a bigint, b bigint"


@pytest.fixture(scope="module")
def rows():
    """Return rows with skewed keys and values, nulls, duplicates and ints beyond double precision."""
    rng = random.Random(3)

    def sample_value():
        large_int = 2**60 + rng.randint(0, 9)
        return rng.choice(
            [None, 0, 0, 0, rng.randint(-50, 50), rng.randint(0, 10**6), large_int]
        )

    teams = ["hot"] * 500 + ["small"] * 30 + ["pair"] * 2 + ["single"]
    return [(team, sample_value(), sample_value()) for team in teams] + [
        ("unknown", None, None)
    ] * 3


@pytest.fixture(params=["1", "8", "60"], autouse=True)
def partitions(spark, request):
    with session_settings(spark, {"spark.sql.shuffle.partitions": request.param}):
        yield


def sorted_team_values(rows, team, column_index=1):
    return sorted(
        row[column_index]
        for row in rows
        if row[0] == team and row[column_index] is not None
    )


def test_ranks_within_groups_put_nulls_first(spark, rows):
    def compute_rank(row, column_index):
        group_values = [other[column_index] for other in rows if other[0] == row[0]]
        return (
            1
            if row[column_index] is None
            else 1 + sum(v is None or v > row[column_index] for v in group_values)
        )

    ranked = with_ranks(
        spark.createDataFrame(rows, SCHEMA), {"by_a": "a", "by_b": "b"}, ["team"]
    )
    assert_same_rows(
        ranked.collect(),
        [(*row, compute_rank(row, 1), compute_rank(row, 2)) for row in rows],
    )


def test_ascending_global_ranks_can_exclude_nulls(spark, rows):
    non_null_values = [a for _, a, _ in rows if a is not None]
    expected = [
        (
            *row,
            None if row[1] is None else 1 + sum(a < row[1] for a in non_null_values),
            len(non_null_values),
        )
        for row in rows
    ]
    df = spark.createDataFrame(rows, SCHEMA)
    ranked = with_ranks(
        df, {"rank": "a"}, descending=False, rank_nulls=False, size="size"
    )
    assert_same_rows(ranked.collect(), expected)


def test_running_totals_include_all_ties(spark, rows):
    weighted = [(team, a, (b or 0) % 7) for team, a, b in rows if a is not None]
    expected = [
        (
            team,
            a,
            weight,
            sum(w for t, other, w in weighted if t == team and other >= a),
            sum(w for t, _, w in weighted if t == team),
        )
        for team, a, weight in weighted
    ]
    df = spark.createDataFrame(weighted, SCHEMA)
    assert_same_rows(
        with_running_total(df, "a", "b", ["team"], True).collect(), expected
    )


def test_medians_are_exact(spark, rows):
    groups = {team: sorted_team_values(rows, team) for team, _, _ in rows}
    expected = [
        (team, len(v), statistics.fmean(v), float(statistics.median(v)), float(max(v)))
        for team, v in groups.items()
        if v
    ]
    summary = summarize(spark.createDataFrame(rows, SCHEMA), "a", ["team"])
    assert_same_rows(summary.collect(), expected)


def test_gaps_span_partition_boundaries(spark, rows):
    expected = [
        (team, current - previous)
        for team in {row[0] for row in rows}
        for previous, current in itertools.pairwise(sorted_team_values(rows, team))
    ]
    gaps = successive_gaps(spark.createDataFrame(rows, SCHEMA), "a", ["team"])
    assert_same_rows(gaps.collect(), expected)
