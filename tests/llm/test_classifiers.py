"""Tests for the quality and toxicity classifiers, using synthetic junk text and insults."""

import math
import random
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import (
    assert_columns_preserved,
    make_documents_df,
    executed_plan,
    random_text,
)
from tests.support import read_input_rows
from viewledger.llm.linear import FtrlOptimiser, sample_labelled_examples
from viewledger.llm.quality import (
    WordNgrams,
    filter_high_quality_documents,
    train_quality_classifier,
)
from viewledger.llm.queries import quality_scores, toxicity_scores
from viewledger.llm.toxicity import (
    CharacterNgrams,
    log_count_ratios,
    train_toxicity_classifier,
)

LABELS_SCHEMA = "doc_id bigint, label int"
EDGE_CASE_LABELS = [(None, 1), (3, None), (4, 7), (999_999, 1), (0, 0), (0, 0)]
JOBS = {"quality": (quality_scores, 4, 2, 0.7), "toxic": (toxicity_scores, 5, 0, 0.5)}


def test_ftrl_matches_published_update_rule():
    rng, (learning_rate, smoothing, l1, l2) = np.random.default_rng(0), (
        0.5,
        1.0,
        0.3,
        0.1,
    )
    rows = [(rng.choice(9, 3, replace=False), rng.normal(size=3)) for _ in range(50)]
    labels = rng.integers(2, size=50)
    z = [0.0] * 11
    n = [0.0] * 11

    def compute_weight(i):
        thresholded = 0 if abs(z[i]) <= l1 else z[i] - math.copysign(l1, z[i])
        return -thresholded / ((smoothing + math.sqrt(n[i])) / learning_rate + l2)

    for (indices, values), label in zip(rows, labels):
        x = dict(zip(indices, values)) | {10: 1.0}
        error = 1 / (1 + math.exp(-sum(compute_weight(i) * x[i] for i in x))) - label
        for i in x:
            gradient = error * x[i]
            z[i] += gradient - (
                math.sqrt(n[i] + gradient**2) - math.sqrt(n[i])
            ) / learning_rate * compute_weight(i)
            n[i] += gradient**2
    fitted_weights = FtrlOptimiser(
        learning_rate, smoothing, l1, l2, epochs=1, min_steps=0
    ).fit(rows, labels, 10)
    assert (
        fitted_weights == pytest.approx([compute_weight(i) for i in range(11)])
        and fitted_weights[9] == 0
    )


def test_features_are_independent_of_batching():
    texts = [b"so so", b"so what", b"", b"a", "ünï cödé".encode()]
    for featurize in (WordNgrams(), CharacterNgrams()):
        batch_features = [
            indices.tolist() for indices in featurize(texts).features.split()
        ]
        assert batch_features == [
            featurize([text]).features.values.tolist() for text in texts
        ]
    assert len(CharacterNgrams(3, 4)(["éAB".encode()]).values) == 3 + 2


def test_log_count_ratios_are_signed_by_class_and_require_min_evidence(spark):
    rows = [(0, 0, 30), (0, 0, 10), (1, 400, 0), (2, 500, 59), (3, 0, 1)]
    counts_df = spark.createDataFrame(rows, "place int, clean int, toxic int")
    ratios = dict(
        log_count_ratios(counts_df, min_evidence=10.83, smoothing=4).collect()
    )
    expected = {0: math.log((40 / 0.1 + 4) / 4), 1: math.log(4 / (400 / 0.9 + 4))}
    assert ratios == pytest.approx(expected)
    assert log_count_ratios(counts_df.where("toxic = 0"), min_evidence=0).isEmpty()


def test_quality_filter_drops_junk_and_handles_edge_cases(spark):
    rng = random.Random(0)

    def make_junk_text(n_words):
        return random_text(rng, n_words, 200).upper().replace(" ", "!!! ")

    rows = [
        (n, random_text(rng, 60, 200) if n % 2 else make_junk_text(60))
        for n in range(200)
    ] + [(200, None)]
    labels_df = spark.createDataFrame(
        [(n, n % 2) for n in range(201)] + EDGE_CASE_LABELS, LABELS_SCHEMA
    )
    model = train_quality_classifier(make_documents_df(spark, rows), labels_df)
    unseen_rows = [(None, random_text(rng, 40, 200))] * 2 + [
        (1, make_junk_text(40)),
        (2, random_text(rng, 200_000, 200)),
    ]
    unseen_rows += [
        (3, f"{random_text(rng, 2_000, 200)} {make_junk_text(100_000)}"),
        (4, None),
        (5, ""),
    ]
    filtered_df = filter_high_quality_documents(
        make_documents_df(spark, unseen_rows), model
    )
    rows = filtered_df.collect()
    assert_columns_preserved(filtered_df, rows)
    assert [row.doc_id for row in rows] == [None, None, 2]
    assert executed_plan(filtered_df).count("ArrowEvalPython") == 1
    assert "Exchange" not in executed_plan(filtered_df)


def test_detects_unseen_insult_variant_at_end_of_long_text(spark):
    rng = random.Random(1)
    insults = ["", "zorblat", "", "Zorblatty", "", "zorblats"]
    rows = [
        (n, f"{random_text(rng, 30)} {insults[n % 6]} {random_text(rng, 30)}")
        for n in range(300)
    ]
    labels_df = spark.createDataFrame(
        [(n, n % 2) for n in range(301)] + EDGE_CASE_LABELS, LABELS_SCHEMA
    )
    model = train_toxicity_classifier(
        make_documents_df(spark, [*rows, (300, None)]), labels_df
    )
    long_text = random_text(rng, 100_000)
    unseen_df = make_documents_df(
        spark, enumerate([f"{long_text} ZORBLATISH", long_text, None, ""])
    )
    toxic_score, clean_score, null_score, empty_score = (
        score for (score,) in unseen_df.select(model.score()).collect()
    )
    assert toxic_score > 0.9 and clean_score < 0.1 and null_score == empty_score < 0.5


@pytest.mark.parametrize("train", [train_quality_classifier, train_toxicity_classifier])
def test_empty_training_set_yields_neutral_score(spark, train):
    model = train(
        make_documents_df(spark, []), spark.createDataFrame([], LABELS_SCHEMA)
    )
    assert make_documents_df(spark, [(1, "text")]).select(model.score()).collect() == [
        (0.5,)
    ]
    assert make_documents_df(spark, []).select(model.score()).collect() == []


def test_sampling_respects_max_examples(spark):
    docs_df = make_documents_df(spark, [(n, f"text {n}") for n in range(100)])
    labels_df = spark.createDataFrame([(n, n % 2) for n in range(100)], LABELS_SCHEMA)
    assert sample_labelled_examples(docs_df, labels_df, max_examples=30).count() == 30


@pytest.mark.parametrize(("label", "min_f1"), [("quality", 0.99), ("toxic", 0.85)])
def test_held_out_predictions_meet_min_f1(spark, large_dir, label, min_f1):
    job, n_folds, held_out_fold, threshold = JOBS[label]
    true_labels = {
        row["doc_id"]: row[label] for row in read_input_rows(large_dir, "labels")
    }
    rows = job(spark, large_dir).collect()
    for row in rows:
        assert row.held_out == (
            zlib.crc32(b"%d" % row.doc_id) % n_folds == held_out_fold
        )
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= threshold)
    pairs = [
        (row.predicted, true_labels[row.doc_id])
        for row in rows
        if row.held_out and row.doc_id in true_labels
    ]
    assert 2 * pairs.count((1, 1)) / sum(map(sum, pairs)) >= min_f1


@pytest.mark.parametrize("label", JOBS)
def test_scores_are_independent_of_held_out_labels_and_row_order(
    spark, tiny_dir, tmp_path, label
):
    job, n_folds, held_out_fold, _ = JOBS[label]
    labels = read_input_rows(tiny_dir, "labels")
    for row in labels:
        row[label] ^= zlib.crc32(b"%d" % row["doc_id"]) % n_folds == held_out_fold
    for table, rows in (
        ("labels", labels),
        ("documents", read_input_rows(tiny_dir, "documents")),
    ):
        pq.write_table(pa.Table.from_pylist(rows[::-1]), tmp_path / f"{table}.parquet")
    assert sorted(job(spark, str(tmp_path)).collect()) == sorted(
        job(spark, tiny_dir).collect()
    )
