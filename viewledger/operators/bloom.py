"""A Bloom filter that drops non-matching rows before a join's shuffle.

The filter is capped at 32 MB regardless of input size. Beyond about 30 million keys the false
positive rate rises, but the join removes false positives, so results are unaffected. All bits for a
key are stored in one 64-bit word, so a probe is a single array access.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    call_function,
    col,
    get,
    lit,
    shiftrightunsigned,
    xxhash64,
)

from viewledger.operators.joins import anti_join, semi_join

MIN_WORDS = 1 << 12
MAX_WORDS = 1 << 22

# The low 24 bits of a hash select four bit positions in a word; the higher bits select the word.
_BIT_SHIFTS = (0, 6, 12, 18)
_WORD_SHIFT = 24


class KeySet:
    """A set of keys used to filter a much larger table without shuffling the whole table.

    The key columns must have the same types on both sides. If ``rest`` holds all the table's other
    keys, matching rows skip the shuffle too: only rows that pass both Bloom filters are joined.
    """

    def __init__(
        self, df: DataFrame, keys: Sequence[str], rest: DataFrame | None = None
    ):
        self._rows = df
        self._keys = keys
        self._suspect = might_be_in(df, keys)
        self._doubtful = self._suspect
        self._certain = None
        if rest is not None:
            in_rest = might_be_in(rest, keys)
            self._doubtful, self._certain = (
                self._suspect & in_rest,
                self._suspect & ~in_rest,
            )

    def members(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is in the set."""
        matched_df = semi_join(df.where(self._doubtful), self._rows, self._keys)
        return (
            matched_df
            if self._certain is None
            else df.where(self._certain).union(matched_df)
        )

    def others(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is not in the set."""
        false_positives_df = anti_join(df.where(self._doubtful), self._rows, self._keys)
        return df.where(~self._suspect).union(false_positives_df)


def might_be_in(other: DataFrame, keys: Sequence[str]) -> Column:
    """Return a predicate that matches every key in ``other``, with possible false positives.

    The key columns must have the same types on both sides.
    """
    key_hash = xxhash64(*keys)
    words = filter_words(other.select(key_hash))
    words_array = pa.ListArray.from_arrays([0, len(words)], words.view(np.int64))
    # A scalar subquery sends the filter to the tasks without inlining it in the query plan.
    words_subquery = other.sparkSession.createDataFrame(
        pa.table({"words": words_array})
    ).scalar()
    mask = _bit_mask(key_hash)
    return (
        get(words_subquery, _word_index(key_hash, len(words))).bitwiseAND(mask) == mask
    )


def filter_words(hashes_df: DataFrame) -> np.ndarray:
    """Build a Bloom filter from a single column of uniformly distributed 64-bit hashes.

    Spark builds a maximum-size filter, which is then shrunk based on its number of non-zero words.
    """
    key_hash = col("hash")
    by_word = hashes_df.toDF("hash").groupBy(_word_index(key_hash, MAX_WORDS))
    word_indices, masks = by_word.agg(bit_or(_bit_mask(key_hash))).toArrow().columns
    num_words = min(
        max(1 << (len(word_indices) // 2).bit_length(), MIN_WORDS), MAX_WORDS
    )
    words = np.zeros(num_words, np.int64)
    np.bitwise_or.at(words, word_indices.to_numpy() % num_words, masks.to_numpy())
    return words.view(np.uint64)


def probe_filter(words: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Probe the result of ``filter_words`` with an array of unsigned hashes, inside a task."""
    word = words[(hashes >> _WORD_SHIFT).view(np.int64) & (len(words) - 1)]
    matches = np.ones(len(hashes), np.uint64)
    for shift in _BIT_SHIFTS:
        matches &= word >> ((hashes >> shift) & 63)
    return matches.astype(bool)


def _word_index(key_hash: Column, num_words: int) -> Column:
    return (
        shiftrightunsigned(key_hash, _WORD_SHIFT).bitwiseAND(num_words - 1).cast("int")
    )


def _bit_mask(key_hash: Column) -> Column:
    mask = lit(0).cast("bigint")
    for shift in _BIT_SHIFTS:
        position = shiftrightunsigned(key_hash, shift).bitwiseAND(63).cast("int")
        mask = mask.bitwiseOR(
            call_function("shiftleft", lit(1).cast("bigint"), position)
        )
    return mask
