"""Check that the Bloom filter has no false negatives and a low false positive rate."""

import numpy as np
from pyspark.sql.functions import lit, nullif, xxhash64

from viewledger.operators.bloom import filter_words, might_be_in, probe_filter


def test_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(200_000).select(
        nullif("id", lit(0)).cast("string").alias("key"), "id"
    )
    members_df = df.where("id < 20000")
    matched_df = df.where(might_be_in(members_df, ["key"]))
    assert matched_df.where("id < 20000").count() == 20_000
    assert matched_df.count() < 20_200


def test_empty_filter_matches_no_rows(spark):
    assert spark.range(1_000).where(might_be_in(spark.range(0), ["id"])).isEmpty()


def test_filter_can_be_probed_with_numpy_hashes(spark):
    hashes_df = spark.range(10_000).select(xxhash64("id"))
    hashes = hashes_df.toArrow().column(0).to_numpy().view(np.uint64)
    match_mask = probe_filter(filter_words(hashes_df.where("id < 1000")), hashes)
    assert match_mask[:1_000].all() and match_mask[1_000:].sum() < 10
