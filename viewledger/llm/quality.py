"""A quality classifier: logistic regression on hashed word n-grams, trained with FTRL updates.

Tokenisation preserves case and treats each run of punctuation as a token, because all-caps text
and symbol spam often signal low quality. A word that repeats the previous one is replaced with a
marker token, so repetition is detected regardless of vocabulary.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from viewledger.llm.hashing import byte_classes, ngram_hashes, run_starts, word_hashes
from viewledger.llm.linear import (
    MAX_EXAMPLES,
    FtrlOptimiser,
    SparseRows,
    TextClassifier,
    sample_labelled_examples,
    train,
)

MIN_QUALITY = 0.7

_WORD_BYTE_CLASSES = byte_classes(
    string.whitespace.encode(), symbols=string.punctuation.encode()
)
_REPEAT_MARKER = 1


@dataclass(frozen=True)
class WordNgrams:
    """Count n-grams of up to ``longest`` words in 2 ** ``bits`` hash buckets.

    Each feature is the square root of its relative frequency, so vectors have unit L2 norm.
    """

    longest: int = 2
    bits: int = 20

    def __call__(self, texts: Sequence[bytes]) -> SparseRows:
        words = word_hashes(texts, _WORD_BYTE_CLASSES, lower_case=False)
        words.values[~(run_starts(words.values) | run_starts(words.owners()))] = (
            _REPEAT_MARKER
        )
        ngrams = [ngram_hashes(words, n) for n in range(1, self.longest + 1)]
        buckets = np.concatenate([hashes.values for hashes in ngrams]) >> (
            64 - self.bits
        )
        row_indices = np.concatenate([hashes.owners() for hashes in ngrams])
        features, counts = SparseRows.counting(
            row_indices, buckets.view(np.int64), len(texts)
        )
        frequencies = counts / np.repeat(
            sum(hashes.sizes for hashes in ngrams), features.sizes
        )
        return SparseRows(features, np.sqrt(frequencies, dtype=np.float32))


def train_quality_classifier(
    docs: DataFrame,
    labels: DataFrame,
    features: WordNgrams = WordNgrams(),
    optimiser: FtrlOptimiser = FtrlOptimiser(
        rate=8.0, smoothing=1.0, l1=0.02, l2=0.001
    ),
    max_examples: int = MAX_EXAMPLES,
) -> TextClassifier:
    """Train a quality classifier from ``labels`` (doc_id, label), where 1 means high quality.

    Training uses a uniform sample of at most ``max_examples`` labelled documents. Null labels are
    ignored. Null or empty texts have no features and are scored on the bias alone. With no labels,
    every text scores 0.5. Rows are deduplicated, texts are not truncated, and extra columns are
    ignored.
    """
    examples = sample_labelled_examples(docs, labels, max_examples)
    return train(examples, features, 1 << features.bits, optimiser)


def filter_high_quality_documents(
    docs: DataFrame, classifier: TextClassifier, min_quality: float = MIN_QUALITY
) -> DataFrame:
    """Return the documents scoring at least ``min_quality``, preserving all columns.

    The score depends only on the text, so duplicate rows are kept or dropped together. Empty input
    returns no rows.
    """
    return docs.where(classifier.score() >= min_quality)
