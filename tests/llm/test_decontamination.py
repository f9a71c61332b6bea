"""Tests that winnowing finds the same contamination as a brute-force sliding-window search."""

import hashlib
import random
import re

import numpy as np
import pytest

from tests.llm.corpus import assert_columns_preserved, make_documents_df, random_text
from tests.support import read_input_rows
from viewledger.llm.decontamination import drop_contaminated, find_contamination, winnow
from viewledger.llm.hashing import Lists, mix64
from viewledger.llm.queries import benchmark_contamination

BENCHMARK_SCHEMA = "item_id bigint, text string"


def split_words(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def brute_force_contamination(texts, items):
    item_ids_by_ngram = {}
    for item_id, item_text in items:
        words = split_words(item_text)
        for start in range(max(len(words) - 9, 1) if words else 0):
            item_ids_by_ngram.setdefault(tuple(words[start : start + 10]), set()).add(
                item_id
            )
    lengths = set(map(len, item_ids_by_ngram))
    for text in texts:
        words = split_words(text)
        hit_positions = set()
        item_ids = set()
        for length in lengths:
            for start in range(len(words) - length + 1):
                if matched_ids := item_ids_by_ngram.get(
                    tuple(words[start : start + length])
                ):
                    hit_positions.update(range(start, start + length))
                    item_ids |= matched_ids
        yield len(words), sorted(hit_positions), sorted(item_ids - {None})


@pytest.mark.parametrize("vocabulary", [2, 5_000])
def test_contamination_matches_brute_force(spark, vocabulary):
    rng = random.Random(vocabulary)
    lengths = [6, 8, 9, 10, 11, 25, 40] + [1, 2, 3, 4, 5, 7] * (vocabulary > 2)
    items = [
        (n, random_text(rng, length, vocabulary)) for n, length in enumerate(lengths)
    ]
    items += [(50, None), (51, "?!"), (52, "la " * 15)]
    items += [(None, random_text(rng, 12)), (53, items[5][1]), items[6]]
    texts = [
        None,
        "",
        "la " * 9,
        "LA, " * 10,
        random_text(rng, 100_000) + " É " + items[3][1].upper(),
    ]
    for _ in range(200):
        leaked_words = (rng.choice(items)[1] or "").split()[rng.randrange(3) :][
            : rng.randint(8, 14)
        ]
        prefix, suffix = (
            random_text(rng, rng.randrange(9), vocabulary) for _ in range(2)
        )
        texts.append(", ".join([prefix, *leaked_words, suffix]))
    report_df = find_contamination(
        make_documents_df(spark, enumerate(texts)),
        spark.createDataFrame(items, BENCHMARK_SCHEMA),
    )
    rows = sorted(report_df.collect())
    for row, (n_words, hit_positions, item_ids) in zip(
        rows, brute_force_contamination(texts, items), strict=True
    ):
        assert (row.n_words, row.n_hit, row.item_ids) == (
            n_words,
            len(hit_positions),
            item_ids,
        )
        assert [
            pos for start, end in row.passages for pos in range(start, end)
        ] == hit_positions
    assert rows[4].n_hit >= 10 and not all(row.n_hit for row in rows[5:])


def test_winnowing_covers_every_window_at_expected_density():
    _, selected_positions = winnow(
        Lists(mix64(np.arange(10_000)), np.array([10_000])), k=7, w=4
    )
    assert np.diff(selected_positions).max() <= 4 and len(
        selected_positions
    ) == pytest.approx(10_000 * 2 / 5, rel=0.05)


def test_rows_with_null_or_duplicate_ids_are_filtered_by_text(spark):
    rows = [(1, "the secret answer"), (1, "fine")]
    rows += [(None, "The secret answer!"), (None, "good"), (2, None)]
    docs_df = make_documents_df(spark, rows * 2)
    benchmark_df = spark.createDataFrame([(7, "secret answer")], BENCHMARK_SCHEMA)
    clean_df = drop_contaminated(docs_df, find_contamination(docs_df, benchmark_df))
    rows = clean_df.collect()
    assert_columns_preserved(clean_df, rows)
    assert sorted(row.text or "" for row in rows) == [
        "",
        "",
        "fine",
        "fine",
        "good",
        "good",
    ]


def test_handles_empty_documents_or_benchmark(spark):
    benchmark_df = spark.createDataFrame([(7, "some words")], BENCHMARK_SCHEMA)
    assert (
        find_contamination(make_documents_df(spark, []), benchmark_df).collect() == []
    )
    (row,) = find_contamination(
        make_documents_df(spark, [(1, "some words")]), benchmark_df.limit(0)
    ).collect()
    assert (row.n_words, row.n_hit, row.item_ids, row.passages) == (2, 0, [], [])


def test_job_matches_brute_force_on_sample_corpus(spark, sample_dir):
    docs = read_input_rows(sample_dir, "documents")
    items = read_input_rows(sample_dir, "benchmark")
    reference_results = brute_force_contamination(
        [doc["text"] for doc in docs],
        [(item["item_id"], item["text"]) for item in items],
    )
    expected = []
    for doc, (n_words, hit_positions, item_ids) in zip(docs, reference_results):
        digest = hashlib.sha256(
            ",".join(sorted(map(str, item_ids))).encode()
        ).hexdigest()
        expected.append(
            (
                doc["doc_id"],
                n_words,
                len(hit_positions),
                len(item_ids),
                digest,
                bool(hit_positions),
            )
        )
    assert sorted(benchmark_contamination(spark, sample_dir).collect()) == sorted(
        expected
    )
