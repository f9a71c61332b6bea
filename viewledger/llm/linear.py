"""Logistic regression on hashed text features, trained with follow-the-regularised-leader.

The update is FTRL-Proximal (McMahan et al., "Ad Click Prediction: a View from the Trenches", 2013).
Labelled texts are partitioned into shards of bounded size, each task trains on one shard, and Spark
averages the weights. Row hashes determine shard assignment and the order within each shard, so
training is deterministic across task retries and clusters.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    octet_length,
    pmod,
    xxhash64,
)

from viewledger.llm.hashing import Lists, iter_text_chunks
from viewledger.llm.rows import stored
from viewledger.operators.bloom import might_be_in

MAX_EXAMPLES = 40_000

# Schema for passing a sparse vector between tasks as (index, value) rows.
SPARSE_ENTRY_SCHEMA = "place int, value double"

_SHARD_BYTES = 8 << 20


class SparseRows(NamedTuple):
    """One sparse vector per text, stored as distinct feature indices and their values."""

    features: Lists
    values: np.ndarray

    @classmethod
    def counting(
        cls, text_indices: np.ndarray, feature_indices: np.ndarray, num_texts: int
    ) -> "SparseRows":
        """Build count vectors from (text index, feature index) occurrences."""
        keys, counts = np.unique(
            text_indices << 32 | feature_indices, return_counts=True
        )
        return cls(
            Lists(keys.astype(np.int32), np.bincount(keys >> 32, minlength=num_texts)),
            counts,
        )

    def dot(self, weights: np.ndarray) -> np.ndarray:
        """Return the dot product of each sparse vector with a dense weight vector."""
        products = weights[self.features.values] * self.values
        return np.bincount(self.features.owners(), products, len(self.features.sizes))

    def split(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield (indices, values) for each vector."""
        return zip(
            self.features.split(), Lists(self.values, self.features.sizes).split()
        )


Featurizer = Callable[[Sequence[bytes]], SparseRows]


@dataclass(frozen=True)
class FtrlOptimiser:
    """FTRL-Proximal optimiser with its learning rate, L1/L2 penalties and training length.

    Trains on a shard for ``epochs`` epochs or ``min_steps`` steps, whichever is longer.
    """

    rate: float
    smoothing: float
    l1: float
    l2: float
    epochs: int = 4
    min_steps: int = 4_000

    def fit(
        self, rows: Sequence[tuple], labels: np.ndarray, num_features: int
    ) -> np.ndarray:
        """Fit on labelled sparse vectors. Return ``num_features`` weights followed by the bias."""
        z = np.zeros(num_features + 1)
        sq_grad_sums = np.zeros(num_features + 1)
        for step in range(max(self.epochs * len(rows), self.min_steps)):
            indices, values = rows[step % len(rows)]
            indices = np.append(indices, num_features)
            values = np.append(values, 1.0)
            active_z = z[indices]
            old_sq_sums = sq_grad_sums[indices]
            weights = self._weights(active_z, old_sq_sums)
            gradient = (
                sigmoid((weights * values).sum()) - labels[step % len(rows)]
            ) * values
            new_sq_sums = old_sq_sums + gradient**2
            sigma = (np.sqrt(new_sq_sums) - np.sqrt(old_sq_sums)) / self.rate
            z[indices], sq_grad_sums[indices] = (
                active_z + gradient - sigma * weights,
                new_sq_sums,
            )
        return self._weights(z, sq_grad_sums)

    def _weights(self, z: np.ndarray, sq_grad_sums: np.ndarray) -> np.ndarray:
        """Minimise the cumulative regularised loss. The L1 penalty keeps the weights sparse."""
        thresholded_z = z - np.clip(z, -self.l1, self.l1)
        return -thresholded_z / (
            (self.smoothing + np.sqrt(sq_grad_sums)) / self.rate + self.l2
        )


@dataclass(frozen=True)
class TextClassifier:
    """A trained model: a featurizer and a weight vector whose last element is the bias."""

    featurize: Featurizer
    weights: np.ndarray

    def probabilities(self, texts: Sequence[bytes]) -> np.ndarray:
        """Return the probability of label 1 for each UTF-8 text."""
        return sigmoid(self.featurize(texts).dot(self.weights) + self.weights[-1])

    def score(self, text_col: Column | str = "text") -> Column:
        """Return the probability of label 1 as a column.

        The model has a fixed size and is shipped to executors in the UDF closure.
        """

        @arrow_udf("double")
        def probability(texts: pa.Array) -> pa.Array:
            return pa.array(
                np.concatenate([[], *map(self.probabilities, iter_text_chunks(texts))])
            )

        # Prevent predicate pushdown of filters on the score, which would evaluate the UDF twice.
        return probability.asNondeterministic()(text_col)


def sigmoid(logits):
    """Convert log-odds to probabilities without overflow."""
    return 0.5 + 0.5 * np.tanh(logits / 2)


def sample_labelled_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Uniformly sample the labelled documents and return order (a hash sort key), label and text.

    ``labels`` has doc_id and label. Rows with a null id or a label other than 0 or 1 are ignored,
    duplicates are dropped, and a document with both labels yields one example per label.
    """
    doc_id = col("doc_id").cast(docs.schema["doc_id"].dataType)
    label = col("label").cast("int")
    valid_labels = (
        labels.select(doc_id, label)
        .where(doc_id.isNotNull() & label.isin(0, 1))
        .distinct()
    )
    sampled_labels = stored(
        valid_labels.orderBy(xxhash64("doc_id"), "doc_id", "label").limit(max_examples)
    )
    texts = docs.select("doc_id", "text").where(might_be_in(sampled_labels, ["doc_id"]))
    sort_key = xxhash64("doc_id", "label", "text").alias("order")
    examples = texts.join(broadcast(sampled_labels), "doc_id").select(
        sort_key, "label", "text"
    )
    return stored(examples.distinct())


def train(
    examples: DataFrame,
    featurize: Featurizer,
    num_features: int,
    optimiser: FtrlOptimiser,
) -> TextClassifier:
    """Train a model on ``num_features`` features. With no examples, it always predicts 0.5."""

    def fit_shard(shard: pa.Table) -> np.ndarray:
        rows = [
            row
            for texts in iter_text_chunks(shard["text"])
            for row in featurize(texts).split()
        ]
        return optimiser.fit(rows, shard["label"].to_numpy(), num_features)

    return TextClassifier(
        featurize, average_shard_weights(examples, fit_shard, num_features + 1)
    )


def average_shard_weights(
    examples: DataFrame, fit_shard: Callable[[pa.Table], np.ndarray], num_weights: int
) -> np.ndarray:
    """Average the ``fit_shard`` weights across shards. Requires order and text columns."""

    def fit_and_count(shard: pa.Table) -> pa.Table:
        return to_sparse_table(np.append(fit_shard(shard.sort_by("order")), 1.0))

    ((total_bytes,),) = examples.agg(F.sum(octet_length("text"))).collect()
    shard_id = pmod("order", math.ceil((total_bytes or 1) / _SHARD_BYTES))
    shards = examples.withColumn("shard", shard_id).groupBy("shard")
    sums = sum_sparse_entries(
        shards.applyInArrow(fit_and_count, SPARSE_ENTRY_SCHEMA), num_weights + 1
    )
    return (sums[:-1] / max(sums[-1], 1)).astype(np.float32)


def to_sparse_table(vector: np.ndarray) -> pa.Table:
    """Return a vector's non-zero entries as a table of place (the index) and value."""
    indices = np.flatnonzero(vector)
    return pa.table(
        {"place": indices.astype(np.int32), "value": vector[indices].astype(float)}
    )


def sum_sparse_entries(entries: DataFrame, size: int) -> np.ndarray:
    """Sum sparse entries into a dense vector.

    The aggregation runs in Spark, so at most ``size`` rows are collected to the driver.
    """
    indices, sums = entries.groupBy("place").sum("value").toArrow().columns
    vector = np.zeros(size)
    vector[indices.to_numpy()] = sums.to_numpy()
    return vector
