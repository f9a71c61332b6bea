"""Tests that the Jaccard join produces the same groups as brute-force pairwise comparison."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    assert_columns_preserved,
    make_documents_df,
    executed_plan,
    random_text,
    random_words,
)
from tests.support import read_input_rows
from viewledger.llm import jaccard
from viewledger.llm.hashing import mix64
from viewledger.llm.jaccard import (
    drop_near_duplicates,
    jaccard_join,
    near_duplicate_groups,
)
from viewledger.llm.prefixes import CombinationPrefixes
from viewledger.llm.queries import jaccard_components
from viewledger.llm.shingles import map_counted_shingles


def build_shingle_sets(texts, width):
    shingle_sets = {}
    for doc_id, text in texts.items():
        words = (text or "").encode().lower().split()
        starts = range(max(len(words) - width + 1, 1) if words else 0)
        shingle_sets[doc_id] = {
            b" ".join(words[start : start + width]) for start in starts
        }
    return shingle_sets


def find_similar_pairs(shingle_sets, threshold=Fraction(4, 5)):
    for (left_id, left_set), (right_id, right_set) in combinations(
        shingle_sets.items(), 2
    ):
        overlap = len(left_set & right_set)
        if overlap and overlap >= threshold * (
            union_size := len(left_set) + len(right_set) - overlap
        ):
            yield left_id, right_id, overlap / union_size


def brute_force_groups(texts, width=5):
    shingle_sets = build_shingle_sets(texts, width)
    groups = {doc_id: {doc_id} for doc_id in texts}
    for left_id, right_id, _ in find_similar_pairs(shingle_sets):
        merged = groups[left_id] | groups[right_id]
        groups.update(dict.fromkeys(merged, merged))
    return sorted(
        (doc_id, len(shingle_sets[doc_id]), min(group), len(group))
        for doc_id, group in groups.items()
    )


def summary(groups_df):
    return sorted(
        groups_df.select(
            "doc_id", "n_shingles", "component_id", "component_size"
        ).collect()
    )


@pytest.mark.parametrize("class_limits", [(), (1,), (3, 9), (1, 1, 1)])
@pytest.mark.parametrize("threshold", [Fraction(4, 5), Fraction(1, 2), Fraction(1)])
def test_similar_sets_share_signature_that_passes_size_filter(threshold, class_limits):
    rng = np.random.default_rng(3)
    prefixes = CombinationPrefixes(threshold, class_limits)
    n_matches = 0
    for trial in range(600):
        size = rng.integers(1, rng.choice([8, 40, 160]))
        tokens = mix64(np.arange(size) + 1_000 * trial)
        counts = rng.integers(2, rng.choice([3, 20, 5_000]), size)
        diff_size = int(size * (1 - threshold))
        counts[:diff_size] = np.where(
            rng.random(diff_size) < 0.3, 1, counts[:diff_size]
        )
        split_index = rng.integers(diff_size + 1)
        sides = [np.r_[:split_index, diff_size:size], np.r_[split_index:size]]
        left, right = (
            dict(zip(*prefixes.signatures(tokens[side], counts[side])))
            for side in sides
        )
        shared_signatures = left.keys() & right.keys()
        n_matches += any(
            left[key] >= len(sides[1]) and right[key] >= len(sides[0])
            for key in shared_signatures
        )
    assert n_matches == 600


def test_frequent_tokens_are_indexed_only_in_combinations():
    tokens = mix64(np.arange(200))
    prefixes = CombinationPrefixes(Fraction(4, 5), (128,))
    rare_signatures, _ = prefixes.signatures(tokens, np.full(200, 2))
    frequent_signatures, _ = prefixes.signatures(tokens, np.full(200, 1_000))
    assert len(rare_signatures) == 41 and set(rare_signatures) <= set(tokens)
    assert 41 < len(frequent_signatures) < 400 and not set(frequent_signatures) & set(
        tokens
    )


def make_near_duplicate_corpus(width, vocab_size):
    rng = random.Random(width)
    texts = [
        random_words(rng, rng.randint(1, 120 if width > 1 else 25), vocab_size)
        for _ in range(40)
    ]
    for _ in range(300):
        variant = list(rng.choice(texts))
        start = rng.randint(0, len(variant))
        variant[start : start + rng.randrange(6)] = random_words(
            rng, rng.randrange(6), vocab_size
        )
        texts.append(variant)
    long_text = random_text(rng, 60_000)
    edge_cases = [None, None, "", " \t\n", "Hi  THERE", "hi there", "É", "é"]
    edge_cases += [long_text, long_text[20_000:]]
    return dict(enumerate([*map(" ".join, texts), *edge_cases], start=-5))


with_rare_and_frequent_shingles = pytest.mark.parametrize(
    ("width", "vocabulary", "class_limits"), [(5, 5_000, (3, 12)), (1, 25, (40, 90))]
)


@with_rare_and_frequent_shingles
def test_groups_match_brute_force(spark, monkeypatch, width, vocabulary, class_limits):
    monkeypatch.setattr(jaccard, "_TILE_SIDE", 3)
    texts = make_near_duplicate_corpus(width, vocabulary)
    docs_df = make_documents_df(spark, texts.items())
    groups_df = near_duplicate_groups(
        docs_df, shingle_words=width, class_limits=class_limits
    )
    assert summary(groups_df) == brute_force_groups(texts, width)


@with_rare_and_frequent_shingles
def test_edges_match_brute_force(spark, monkeypatch, width, vocabulary, class_limits):
    monkeypatch.setattr(jaccard, "_TILE_SIDE", 3)
    texts = make_near_duplicate_corpus(width, vocabulary)
    shingle_sets = build_shingle_sets(texts, width)
    pairs = list(find_similar_pairs(shingle_sets))
    canonical_ids = {
        right_id: left_id
        for left_id, right_id, similarity in reversed(pairs)
        if similarity == 1
    }
    degrees = Counter(doc_id for *endpoints, _ in pairs for doc_id in endpoints)

    docs_df = make_documents_df(spark, texts.items())
    edges_df, members_df = jaccard_join(
        docs_df, shingle_words=width, class_limits=class_limits
    )
    assert sorted(edges_df.collect()) == [
        pair for pair in pairs if canonical_ids.keys().isdisjoint(pair[:2])
    ]
    assert sorted(members_df.drop("text_hash").collect()) == [
        (
            doc_id,
            len(shingle_sets[doc_id]),
            canonical_ids.get(doc_id, doc_id),
            degrees[doc_id],
        )
        for doc_id in texts
    ]


def test_edge_counts_include_duplicate_rows_and_null_ids(spark):
    words = random_words(random.Random(0), 14)
    full_text = " ".join(words)
    truncated_text = " ".join(words[:12])
    edges_df, members_df = jaccard_join(
        make_documents_df(
            spark, [(7, full_text), (7, full_text), (None, truncated_text)]
        )
    )
    assert edges_df.collect() == [(None, 7, 0.8)]
    actual = Counter(members_df.select("doc_id", "class_id", "n_links").collect())
    assert actual == {(7, 7, 2): 2, (None, None, 2): 1}


def test_keeps_one_row_per_group_with_inclusive_threshold(spark):
    rng = random.Random(0)
    first = random_words(rng, 14)
    second = random_words(rng, 13)
    texts = [" ".join(words) for words in (first, first[:12], second, second[:11])]
    rows = [*enumerate(texts), (0, texts[0]), (None, texts[0])]
    rows += [(0, "other"), (None, "x"), (None, "X")]
    docs_df = make_documents_df(spark, [*rows, (8, None), (8, None), (9, "")])
    deduplicated_df = drop_near_duplicates(docs_df, near_duplicate_groups(docs_df))
    rows = deduplicated_df.collect()
    assert_columns_preserved(deduplicated_df, rows)
    assert Counter(row.doc_id for row in rows) == {
        0: 2,
        2: 1,
        3: 1,
        None: 1,
        8: 2,
        9: 1,
    }


def replace_words(words, prefix, positions):
    return " ".join(
        f"{prefix}-{pos}" if pos in positions else word
        for pos, word in enumerate(words)
    )


@pytest.mark.parametrize(
    "kind", ["one edit each", "misleading centres", "all just too far apart"]
)
def test_large_cluster_avoids_all_pairs_verification(spark, monkeypatch, kind):
    rng = random.Random(2)
    candidate_counts = []
    original_verify = jaccard._verified

    def verify_spy(candidates_df, *args):
        candidate_counts.append(candidates_df.toDF("one", "other").distinct().count())
        return original_verify(candidates_df, *args)

    monkeypatch.setattr(jaccard, "_verified", verify_spy)
    words = random_words(rng, 200)
    n_edits = 4 if kind == "all just too far apart" else 1
    texts = [
        replace_words(words, n, rng.sample(range(5, 195, 5), n_edits))
        for n in range(600)
    ]
    if kind == "misleading centres":
        # Excerpts have no unique shingles, so they look like cluster centres, but they are too
        # short to meet the similarity threshold.
        texts += [" ".join(words[:158]), " ".join(words[-158:])]
    groups_df = near_duplicate_groups(make_documents_df(spark, enumerate(texts)))
    assert summary(groups_df) == brute_force_groups(dict(enumerate(texts)))
    assert sum(candidate_counts) < 20 * len(texts)


def test_salting_skewed_signature_joins_each_pair_once_in_bounded_tiles(
    spark, monkeypatch
):
    monkeypatch.setattr(jaccard, "_TILE_SIDE", 50)
    postings_df = spark.range(1_000).selectExpr(
        "id as node", "1000 as holders", "300 as outsiders"
    )
    left_df = jaccard._salt_and_replicate(
        postings_df.where("node < 300"), "outsiders", "holders"
    )
    right_df = jaccard._salt_and_replicate(postings_df, "holders", "outsiders")
    right_df = right_df.selectExpr(
        "node as partner", "facing as strip", "strip as facing"
    )
    joined_df = left_df.join(right_df, ["strip", "facing"])
    assert (
        joined_df.count()
        == joined_df.select("node", "partner").distinct().count()
        == 300 * 1_000
    )
    assert (
        max(
            tile["count"]
            for tile in joined_df.groupBy("strip", "facing").count().collect()
        )
        < 75**2
    )


def test_shingles_are_counted_across_blocks_with_single_text_shuffle(spark):
    def get_sorted_counts(shingles, counts):
        return {"counts": sorted(counts)}

    docs_df = make_documents_df(
        spark, [(n, f"all all third{n % 3} own{n}") for n in range(300)]
    )
    counts_df = map_counted_shingles(
        docs_df, 1, get_sorted_counts, pa.schema({"counts": pa.list_(pa.int64())})
    )
    assert [row.counts for row in counts_df.collect()] == [[1, 100, 300]] * 300
    plan = executed_plan(counts_df).partition("Initial Plan")[0]
    assert plan.count("- Exchange") == 3 and plan.count("ReusedExchange") == 1


def test_empty_input_returns_no_groups_or_edges(spark):
    assert summary(near_duplicate_groups(make_documents_df(spark, []))) == []
    assert all(
        result_df.isEmpty() for result_df in jaccard_join(make_documents_df(spark, []))
    )


def test_job_matches_brute_force_on_sample_corpus(spark, sample_dir):
    texts = {
        doc["doc_id"]: doc["text"] for doc in read_input_rows(sample_dir, "documents")
    }
    assert summary(jaccard_components(spark, sample_dir)) == brute_force_groups(texts)
