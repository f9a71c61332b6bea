"""Tests that source mixing is earliest-deadline-first and stays within one block of its targets."""

import heapq
import math
from collections import Counter
from fractions import Fraction

import pytest

from tests.llm.corpus import assert_columns_preserved, make_documents_df, executed_plan
from tests.support import session_settings
from viewledger.llm.mixing import mix_sources, temperature_weights, to_integer_shares
from viewledger.llm.queries import source_mixture


def reference_schedule(weights, n_slots):
    shares = {
        source: Fraction(weight, sum(weights.values()))
        for source, weight in weights.items()
    }
    block_counts = Counter()
    for slot in range(n_slots):
        eligible_sources = [
            source
            for source in sorted(shares)
            if math.floor(block_counts[source] / shares[source]) <= slot
        ]
        next_source = min(
            eligible_sources,
            key=lambda source: math.ceil((block_counts[source] + 1) / shares[source]),
        )
        block_counts[next_source] += 1
        yield next_source


def collect_in_order(mixed_df):
    rows = sorted(mixed_df.collect(), key=lambda row: row.position)
    assert [row.position for row in rows] == list(range(len(rows)))
    assert all(row.release <= row.slot < row.deadline for row in rows)
    return rows


def max_deviation(blocks):
    block_counts = Counter()
    targets = {row.source: row.target_weight for row in blocks}
    max_error = 0
    for n_slots, row in enumerate(blocks, start=1):
        block_counts[row.source] += 1
        max_error = max(
            max_error,
            *(
                abs(block_counts[source] - n_slots * share)
                for source, share in targets.items()
            ),
        )
    return max_error


@pytest.mark.parametrize(
    "weights", [{"a": 5, "b": 3, "c": 2}, {"a": 60, **dict.fromkeys("bcdefg", 7)}]
)
def test_slots_match_reference_schedule(spark, weights):
    docs_df = make_documents_df(
        spark, [(n, "text", "aaaabcdefg"[n % 10]) for n in range(300)]
    )
    mixed_df = mix_sources(docs_df, weights, block_documents=3, slots=250)
    rows = collect_in_order(mixed_df)
    expected = [source for source in reference_schedule(weights, 250) for _ in range(3)]
    assert [row.source for row in rows] == expected
    assert max_deviation(rows[::3]) < 1
    small_source_rows = [(row.doc_id, row.epoch) for row in rows if row.source == "b"]
    assert len({doc_id for doc_id, _ in small_source_rows[:30]}) == 30
    assert small_source_rows == [
        (small_source_rows[i % 30][0], i // 30) for i in range(len(small_source_rows))
    ]
    assert "Python" not in executed_plan(mixed_df)


def test_computes_per_source_weights_and_deadlines_for_many_sources(spark):
    sizes = {f"site{n}": 1 + n % 5 for n in range(620)} | {"huge": 500, None: 7}
    sources = Counter(sizes).elements()
    docs_df = make_documents_df(
        spark, [(n, "text", source) for n, source in enumerate(sources)]
    )
    rows = collect_in_order(
        mix_sources(docs_df, temperature_weights(docs_df), block_documents=1)
    )
    assert sorted(row.doc_id for row in rows if row.epoch == 0) == list(
        range(sum(sizes.values()))
    )
    total_weight = sum(size**0.7 for size in sizes.values())
    block_counts = Counter()
    for row in rows:
        share = sizes[row.source] ** 0.7 / total_weight
        block_index = block_counts[row.source]
        assert math.isclose(row.target_weight, share, rel_tol=1e-12)
        assert (row.release, row.deadline) == (
            block_index // share,
            math.ceil((block_index + 1) / share),
        )
        block_counts[row.source] += 1
    assert all(
        abs(block_counts[source] - len(rows) * sizes[source] ** 0.7 / total_weight) < 1
        for source in sizes
    )

    unreleased = sorted(rows, key=lambda row: -row.release)
    ready_queue = []
    for slot in range(len(rows)):
        while unreleased and unreleased[-1].release <= slot:
            row = unreleased.pop()
            heapq.heappush(
                ready_queue, (row.deadline, row.source is None, row.source, row.slot)
            )
        assert heapq.heappop(ready_queue)[-1] == slot


def test_schedules_all_edge_case_rows(spark):
    rows = [(None, None, None), (None, "", "tiny"), (1, "x" * 2_000_000, "big")]
    rows += [(2, "same", "big")] * 4
    docs_df = make_documents_df(spark, rows).selectExpr("*", "'own' as Slot")
    assert dict(temperature_weights(docs_df, exponent=1).collect()) == {
        "big": 5,
        "tiny": 1,
        None: 1,
    }
    mixed_df = mix_sources(docs_df, {"big": 5, None: 2, "absent": 9}, block_documents=1)
    mixed_rows = collect_in_order(mixed_df)
    assert_columns_preserved(mixed_df, mixed_rows)
    assert (
        Counter(row[:3] for row in mixed_rows) == Counter(rows)
        and "Slot" not in mixed_df.columns
    )
    assert {
        row.source for row in mix_sources(docs_df, {"big": 0.5, "tiny": 0}).collect()
    } == {"big"}


def test_returns_empty_without_matching_sources_and_rejects_negative_weights(spark):
    empty_df = make_documents_df(spark, [])
    single_doc_df = make_documents_df(spark, [(1, "text")])
    assert mix_sources(empty_df, temperature_weights(empty_df)).collect() == []
    assert (
        mix_sources(single_doc_df, {"other": 1}, slots=3).collect()
        == mix_sources(single_doc_df, {}).collect()
        == []
    )
    with pytest.raises(ValueError):
        mix_sources(single_doc_df, {"web": -1})
    with pytest.raises(ValueError):
        mix_sources(single_doc_df, single_doc_df.selectExpr("source", "-1 as weight"))


def test_weights_reduce_to_smallest_integer_shares():
    assert to_integer_shares([0.5, 0.3, 0.2, 0]) == [5, 3, 2, 0]
    assert to_integer_shares([1 / 3] * 3) == [1, 1, 1] and to_integer_shares(
        [22, 4]
    ) == [11, 2]
    assert to_integer_shares([0.3701, 0.6299]) == [3_701, 6_299]
    assert to_integer_shares([1, 1e-9]) is None


def test_tiny_weight_is_not_rounded_or_inflated(spark):
    docs_df = make_documents_df(
        spark, [(0, "text", "lone"), *((n, "text", "big") for n in range(1, 50))]
    )
    rows = collect_in_order(
        mix_sources(docs_df, {"big": 1, "lone": 1e-9}, block_documents=1, slots=20_000)
    )
    assert sum(row.source == "lone" for row in rows) <= 1
    assert math.isclose(rows[0].target_weight, 1 / (1 + 1e-9), rel_tol=1e-12)


def test_job_includes_all_documents_regardless_of_partitioning(spark, sample_dir):
    rows = collect_in_order(source_mixture(spark, sample_dir))
    assert {row.doc_id for row in rows} == set(range(1_000)) and max_deviation(
        rows[::8]
    ) < 1
    with session_settings(spark, {"spark.sql.shuffle.partitions": "37"}):
        assert collect_in_order(source_mixture(spark, sample_dir)) == rows
