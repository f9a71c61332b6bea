"""Detect benchmark contamination in training documents using winnowing.

Winnowing (Schleimer, Wilkerson and Aiken, 2003) hashes every word k-gram and selects the minimum of
each window of w hashes as a fingerprint. Two texts that share k + w - 1 consecutive words produce
the same w hashes and select the same minimum, so a join on fingerprints finds every shared passage
of that length. Each match is then extended word by word in both directions, and counts only if it
reaches the full length.

Each fingerprint stores w - 1 words of context on either side, so extending a match does not reread
the texts. Document fingerprints are prefiltered within each task by a Bloom filter of benchmark
fingerprints, so the corpus is scanned once and only candidate matches are shuffled.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_position,
    array_size,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    flatten,
    get,
    inline,
    least,
    lit,
    regexp_count,
    sequence,
    sort_array,
    struct,
    zip_with,
)

from viewledger.llm.hashing import (
    Lists,
    byte_classes,
    iter_text_chunks,
    mix64,
    positions_within_lists,
    run_starts,
    sliding_hashes,
    word_hashes,
)
from viewledger.llm.rows import DOC_KEY, select_with_key, stored, anti_join_documents
from viewledger.operators.bloom import filter_words, probe_filter
from viewledger.operators.joins import lookup

WINDOW_WORDS = 10

# A word is a sequence of ASCII letters, ASCII digits and non-ASCII characters.
_WORD_PATTERN = r"[0-9A-Za-z[^\x00-\x7F]]+"
_WORD_BYTE_CLASSES = byte_classes(
    bytes(byte for byte in range(128) if not chr(byte).isalnum())
)

_WINNOWED_SCHEMA = (
    "n_words bigint, seeds array<struct<fingerprint bigint, window int, start bigint, end bigint, "
    "before array<bigint>, after array<bigint>>>"
)


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Report which words of each document match a window of a benchmark item.

    ``benchmark`` has item_id and text columns. A window is any ``window_words`` consecutive words
    of an item, or the whole item if it is shorter. Matching ignores punctuation and ASCII case. The
    output columns are doc_id, text_hash, n_words, n_hit, item_ids (sorted, distinct) and passages
    (maximal ranges of matched words, as start and exclusive end word offsets).

    Null or empty documents and items have no words and never match. An item with a null id still
    matches but is omitted from item_ids, and duplicate items are listed once. Every row of ``docs``
    is checked using its own full text, including duplicates and rows with a null id. Either table
    may be empty, and extra columns are ignored.
    """
    item_window_size = least(
        regexp_count("text", lit(_WORD_PATTERN)), lit(window_words)
    )
    lengths = (
        benchmark.where(col("text").isNotNull())
        .select(item_window_size)
        .distinct()
        .collect()
    )
    window_sizes = [length for (length,) in lengths if length] or [window_words]
    items = benchmark.select("item_id", _winnow_text(window_sizes).alias("winnowed"))
    is_item_window = col("window") == least("winnowed.n_words", lit(window_words))
    item_seeds = items.select("*", inline("winnowed.seeds")).where(is_item_window)
    item_seeds = item_seeds.select(
        "fingerprint",
        "item_id",
        col("before").alias("item_before"),
        col("after").alias("item_after"),
    )
    item_seeds = stored(item_seeds.distinct())
    bloom_broadcast = docs.sparkSession.sparkContext.broadcast(
        filter_words(item_seeds.select("fingerprint"))
    )
    winnowed_docs = select_with_key(
        docs, _winnow_text(window_sizes, bloom_broadcast).alias("winnowed")
    )
    winnowed_docs = stored(winnowed_docs.select(*DOC_KEY, "winnowed.*"))

    doc_seeds = winnowed_docs.select(*DOC_KEY, inline("seeds"))
    matches = lookup(doc_seeds, item_seeds, ["fingerprint"], "inner").withColumns(
        {
            "start": col("start") - _common_prefix_length("before", "item_before"),
            "end": col("end") + _common_prefix_length("after", "item_after"),
        }
    )
    matched_positions = flatten(collect_set(sequence("start", col("end") - 1)))
    contaminated_docs = (
        matches.where(col("end") - col("start") >= col("window"))
        .groupBy(*DOC_KEY)
        .agg(
            sort_array(array_distinct(matched_positions)).alias("words"),
            sort_array(collect_set("item_id")).alias("item_ids"),
        )
    )
    return lookup(
        winnowed_docs.select(*DOC_KEY, "n_words"), contaminated_docs, DOC_KEY
    ).select(
        *DOC_KEY,
        "n_words",
        coalesce(array_size("words"), lit(0)).cast("bigint").alias("n_hit"),
        coalesce("item_ids", array()).alias("item_ids"),
        coalesce(_consecutive_ranges(col("words")), array()).alias("passages"),
    )


def drop_contaminated(docs: DataFrame, report: DataFrame) -> DataFrame:
    """Drop documents with any matched words in the ``find_contamination`` report."""
    return anti_join_documents(
        docs, stored(report.where(col("n_hit") > 0).select(*DOC_KEY))
    )


def winnow(words: Lists, k: int, w: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the fingerprints of all lists and their k-gram start offsets in ``words.values``.

    Ties go to the rightmost minimum, so the selection depends only on the current window.
    """
    kgram_hashes = sliding_hashes(words.values, k)
    count = max(len(kgram_hashes) - w + 1, 0)
    min_hashes = kgram_hashes[:count]
    min_offsets = np.zeros(count, np.int32)
    for offset in range(1, w):
        candidates = kgram_hashes[offset : offset + count]
        min_offsets = np.maximum(
            min_offsets, (candidates <= min_hashes) * np.int32(offset)
        )
        min_hashes = np.minimum(min_hashes, candidates)
    window_counts = np.maximum(words.sizes - (k + w - 2), 0)
    window_starts = np.repeat(words.starts(), window_counts) + positions_within_lists(
        window_counts
    )
    positions = window_starts + min_offsets[window_starts]
    positions = positions[run_starts(positions)]
    return kgram_hashes[positions], positions


def _winnow_text(
    window_sizes: Sequence[int], bloom_broadcast: Broadcast | None = None
) -> Column:
    """Count the words in the text column and winnow it once per window size."""

    @arrow_udf(_WINNOWED_SCHEMA)
    def winnow_batch(texts: pa.Array) -> pa.Array:
        bloom_filter = bloom_broadcast.value if bloom_broadcast else None
        return pa.concat_arrays(
            [
                _compute_seeds(chunk, window_sizes, bloom_filter)
                for chunk in iter_text_chunks(texts)
            ]
        )

    return winnow_batch("text")


def _compute_seeds(
    texts: Sequence[bytes], window_sizes: Sequence[int], bloom_filter: np.ndarray | None
) -> pa.Array:
    words = word_hashes(texts, _WORD_BYTE_CLASSES)
    candidates = []
    for window in window_sizes:
        # Long k-grams rarely match by chance, and the Bloom filter keeps dense fingerprints cheap.
        k = window - window // 3
        hashes, starts = winnow(words, k, window - k + 1)
        hashes = mix64(hashes + window)
        if bloom_filter is not None:
            might_match = probe_filter(bloom_filter, hashes)
            hashes = hashes[might_match]
            starts = starts[might_match]
        candidates.append(
            [hashes.view(np.int64), np.full_like(starts, window), starts, starts + k]
        )
    candidates = np.concatenate(candidates, axis=1)
    fingerprint, window, start, end = candidates[
        :, np.argsort(candidates[2], kind="stable")
    ]

    doc_index = np.searchsorted(np.cumsum(words.sizes), start, side="right")
    doc_start = words.starts()[doc_index]
    context_size = window - (end - start)
    n_before = np.minimum(context_size, start - doc_start)
    n_after = np.minimum(context_size, doc_start + words.sizes[doc_index] - end)
    fields = {
        "fingerprint": fingerprint,
        "window": window.astype(np.int32),
        "start": start - doc_start,
        "end": end - doc_start,
        "before": Lists(
            words.values[
                np.repeat(start - 1, n_before) - positions_within_lists(n_before)
            ],
            n_before,
        ).to_arrow(),
        "after": Lists(
            words.values[np.repeat(end, n_after) + positions_within_lists(n_after)],
            n_after,
        ).to_arrow(),
    }
    counts = np.bincount(doc_index, minlength=len(texts))
    seeds = Lists(pa.record_batch(fields).to_struct_array(), counts).to_arrow()
    return pa.record_batch({"n_words": words.sizes, "seeds": seeds}).to_struct_array()


def _common_prefix_length(left_col: str, right_col: str) -> Column:
    """Return the length of the common prefix of two array columns."""
    is_equal = zip_with(left_col, right_col, lambda x, y: x.eqNullSafe(y))
    return array_position(array_append(is_equal, False), False) - 1


def _consecutive_ranges(sorted_array: Column) -> Column:
    """Collapse consecutive integers in a sorted array into (start, end) structs, end exclusive."""
    firsts = F.filter(
        sorted_array, lambda x, i: ~get(sorted_array, i - 1).eqNullSafe(x - 1)
    )
    lasts = F.filter(
        sorted_array, lambda x, i: ~get(sorted_array, i + 1).eqNullSafe(x + 1)
    )
    return zip_with(
        firsts,
        lasts,
        lambda first, last: struct(first.alias("start"), (last + 1).alias("end")),
    )
