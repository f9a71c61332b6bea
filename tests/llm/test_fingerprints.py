"""Tests that Order MinHash matches its definition and tracks edit distance."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import lit

from tests.llm.corpus import assert_columns_preserved, make_documents_df, random_text
from viewledger.llm.fingerprints import OrderMinHash, with_fingerprints


def fingerprint_text(minhash, text):
    return minhash.of_texts([text.encode()])[0]


def likeness(minhash, left_text, right_text):
    left_slots, right_slots = (
        np.frombuffer(fingerprint_text(minhash, text), "u4")
        for text in (left_text, right_text)
    )
    return np.mean(left_slots == right_slots)


def simulate_match_rate(left_text, right_text, k, sketch_size, trials=6_000):
    """Estimate the slot match rate using random permutations of occurrence-indexed k-mers."""

    def enumerate_kmers(text):
        occurrences = Counter()
        for start in range(len(text) - k + 1):
            occurrences[text[start : start + k]] += 1
            yield start, (text[start : start + k], occurrences[text[start : start + k]])

    def build_sketch(elements, rank):
        smallest = sorted(elements, key=lambda element: rank[element[1]])[:sketch_size]
        return [kmer for _, (kmer, _) in sorted(smallest)]

    rng, (left_kmers, right_kmers), n_matches = (
        random.Random(0),
        (list(enumerate_kmers(left_text)), list(enumerate_kmers(right_text))),
        0,
    )
    for _ in range(trials):
        rank = {element: rng.random() for _, element in left_kmers + right_kmers}
        n_matches += build_sketch(left_kmers, rank) == build_sketch(right_kmers, rank)
    return n_matches / trials


@pytest.mark.parametrize(
    ("one", "other"),
    [
        ("the quick brown fox jumps", "the quick green fox jumps"),
        ("first half|second part|", "second part|first half|"),
        ("abababababababab", "abab"),
    ],
)
def test_slot_match_rate_agrees_with_simulation(one, other):
    match_rate = likeness(OrderMinHash(k=2, picks=2, slots=4_096), one, other)
    assert match_rate == pytest.approx(simulate_match_rate(one, other, 2, 2), abs=0.04)


def test_similarity_is_sensitive_to_kmer_order_and_repetition():
    rng = random.Random(0)
    minhash = OrderMinHash(slots=512)
    first = random_text(rng, 2_000)
    second = random_text(rng, 2_000)
    assert likeness(minhash, first + second, second + first) == pytest.approx(
        0.5, abs=0.1
    )
    assert likeness(minhash, first, first * 4) < 0.15


def test_similarity_decreases_with_edit_distance():
    rng = random.Random(1)
    minhash = OrderMinHash(slots=512)
    text = random_text(rng, 2_000)
    variants = [
        "".join("#" if rng.random() < rate else c for c in text)
        for rate in (0, 0.005, 0.02, 0.1)
    ]
    scores = [likeness(minhash, text, variant) for variant in variants]
    assert scores[0] == 1 and all(high > low for high, low in combinations(scores, 2))
    assert likeness(minhash, text, random_text(rng, 2_000)) < 0.02


def test_fingerprints_cover_full_text_of_each_row(spark):
    long_text = random_text(random.Random(2), 200_000)
    minhash = OrderMinHash()
    texts = [
        None,
        "",
        "a",
        "\x00",
        "😀 short",
        long_text,
        long_text,
        long_text[:600_000],
    ]
    result_df = with_fingerprints(
        make_documents_df(spark, [(None, text) for text in texts])
    )
    similarity_col = minhash.likeness(
        "fingerprint", lit(fingerprint_text(minhash, long_text))
    )
    rows = result_df.withColumn("near", similarity_col).collect()
    assert_columns_preserved(result_df, rows)
    assert [row.fingerprint for row in rows] == [
        fingerprint_text(minhash, text or "") for text in texts
    ]
    assert len({row.fingerprint for row in rows}) == len(texts) - 2
    assert [row.near for row in rows[:-1]] == [0] * 5 + [1, 1] and 0.05 < rows[
        -1
    ].near < 0.6
    assert with_fingerprints(make_documents_df(spark, [])).collect() == []
