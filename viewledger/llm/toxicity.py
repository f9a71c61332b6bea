"""A toxicity classifier using character n-grams scaled by naive Bayes log-count ratios.

The method is from Wang and Manning, "Baselines and Bigrams" (2012). Each n-gram is weighted by the
log ratio of its likelihood in toxic and clean texts, and a linear model is trained on these
features. Character n-grams generalise to inflected and misspelt insults. Features are not
normalised by length, so an insult has the same weight in a long text as in a short one.
"""

import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, log, when

from viewledger.llm.hashing import MULTIPLIER, iter_text_chunks
from viewledger.llm.linear import (
    SPARSE_ENTRY_SCHEMA,
    MAX_EXAMPLES,
    FtrlOptimiser,
    SparseRows,
    TextClassifier,
    sample_labelled_examples,
    sum_sparse_entries,
    train,
)
from viewledger.llm.rows import stored
from viewledger.sources.warehouse import empty_dataframe

_WORD_DELIMITERS = (string.whitespace + ".,;:?\"'()").encode()
_DELIMITERS_TO_SPACES = bytes.maketrans(_WORD_DELIMITERS, b" " * len(_WORD_DELIMITERS))

# Cap the count of each n-gram so that text length does not dominate the score.
_SATURATING_COUNT = 8


@dataclass(frozen=True)
class CharacterNgrams:
    """The n-grams of ``shortest`` to ``longest`` characters, hashed into 2 ** ``bits`` buckets.

    ASCII letters are lower-cased. Whitespace, sentence punctuation and text boundaries are treated
    as spaces.
    """

    shortest: int = 4
    longest: int = 8
    bits: int = 21

    def __call__(
        self, texts: Sequence[bytes], bucket_mask: np.ndarray | None = None
    ) -> SparseRows:
        """Count each text's n-grams by hash bucket, optionally filtered by ``bucket_mask``."""
        normalised = (
            b" %b " % text.lower().translate(_DELIMITERS_TO_SPACES) for text in texts
        )
        decoded = [text.decode(errors="replace") for text in normalised]
        code_points = np.frombuffer("".join(decoded).encode("utf-32-le"), np.uint32)
        row_ids = np.repeat(np.arange(len(texts)), [len(text) for text in decoded])
        hashes = np.ones(len(code_points) + 1, np.uint64)
        entries = []
        for n in range(1, self.longest + 1):
            hashes = (hashes[:-1] + code_points[n - 1 :]) * MULTIPLIER
            if n >= self.shortest:
                buckets = (hashes >> (64 - self.bits)).view(np.int64)
                starts = (
                    np.arange(len(buckets))
                    if bucket_mask is None
                    else np.flatnonzero(bucket_mask[buckets])
                )
                starts = starts[row_ids[starts] == row_ids[starts + n - 1]]
                entries.append((row_ids[starts], buckets[starts]))
        return SparseRows.counting(*map(np.concatenate, zip(*entries)), len(texts))


class ScaledNgrams:
    """Features for the linear model: the log-count ratio of each n-gram present in a text.

    Only toxic n-grams are boosted by repetition, so benign padding cannot mask an insult.
    """

    def __init__(self, ngrams: CharacterNgrams, ratios: np.ndarray):
        self.ngrams = ngrams
        self.ratios = ratios.astype(np.float32)
        self._telling = ratios != 0

    def __call__(self, texts: Sequence[bytes]) -> SparseRows:
        feature_indices, counts = self.ngrams(texts, self._telling)
        ratios = self.ratios[feature_indices.values]
        log_counts = np.log(counts.clip(max=_SATURATING_COUNT), dtype=np.float32)
        return SparseRows(feature_indices, ratios + ratios.clip(min=0) * log_counts)


def train_toxicity_classifier(
    docs: DataFrame,
    labels: DataFrame,
    ngrams: CharacterNgrams = CharacterNgrams(),
    optimiser: FtrlOptimiser = FtrlOptimiser(rate=0.1, smoothing=1.0, l1=1.0, l2=1.0),
    min_evidence: float = 10.83,
    max_examples: int = MAX_EXAMPLES,
) -> TextClassifier:
    """Train a toxicity classifier from ``labels`` (doc_id, label), where label 1 is toxic.

    Training uses a uniform sample of at most ``max_examples`` labelled documents. Null labels are
    ignored. Null or empty texts are scored by the bias term alone, as are all texts if the labels
    contain only one class. With no labels, every text scores 0.5.
    """
    examples = sample_labelled_examples(docs, labels, max_examples)
    num_features = 1 << ngrams.bits

    def count_doc_freqs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_freqs = np.zeros((2, num_features), np.int32)
        for batch in batches:
            for label in (0, 1):
                for texts in iter_text_chunks(
                    batch["text"].filter(pc.equal(batch["label"], label))
                ):
                    np.add.at(
                        doc_freqs[label], ngrams(texts).features.values, np.int32(1)
                    )
        seen = np.flatnonzero(doc_freqs.any(axis=0)).astype(np.int32)
        yield pa.record_batch([seen, *doc_freqs[:, seen]], ["place", "clean", "toxic"])

    counts = examples.mapInArrow(count_doc_freqs, "place int, clean int, toxic int")
    features = ScaledNgrams(
        ngrams, sum_sparse_entries(log_count_ratios(counts, min_evidence), num_features)
    )
    return train(examples, features, num_features, optimiser)


def log_count_ratios(
    counts: DataFrame, min_evidence: float, smoothing: float = 4.0
) -> DataFrame:
    """Compute each feature's log-count ratio from its clean and toxic document frequencies.

    The result has columns place (the feature index) and value (the ratio). The ``smoothing``
    pseudocounts are split in proportion to class size, so class imbalance does not make rare
    features look toxic. Features with a G-test statistic below ``min_evidence`` are dropped; 10.83
    corresponds to p = 0.001.
    """
    classes = ("clean", "toxic")
    feature_counts = stored(
        counts.groupBy("place").agg(*(F.sum(name).alias(name) for name in classes))
    )
    totals = feature_counts.agg(*map(F.sum, classes)).first()
    if not all(totals):
        return empty_dataframe(counts.sparkSession, SPARSE_ENTRY_SCHEMA)
    ratio = 0
    g_statistic = 0
    doc_freq = col("clean") + col("toxic")
    for sign, observed, total in zip((-1, 1), map(col, classes), totals):
        scaled = observed * (sum(totals) / total)
        ratio += sign * log(scaled + smoothing)
        g_statistic += when(
            observed > 0, 2 * observed * log(scaled / doc_freq)
        ).otherwise(0)
    return feature_counts.where(g_statistic >= min_evidence).select(
        "place", ratio.alias("value")
    )
