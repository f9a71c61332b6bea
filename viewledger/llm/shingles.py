"""Compute each document's set of word shingles and the document frequency of each shingle.

Exploding to one row per shingle would shuffle many times the corpus size. Instead, documents are
partitioned into blocks of a few megabytes. Each block pre-aggregates its shingle counts and emits
one packed row per hash bucket. Each bucket sums the counts across blocks and returns the totals to
each block in request order. This costs about five bytes per shingle and avoids skew: a shingle in
a third of the corpus is shuffled once per block rather than once per document. Duplicate documents
are spread across blocks by their ids.

Within a bucket, shingles are identified by a 32-bit hash. A rare collision overestimates a count
equally for every document containing the shingle and never underestimates it, which is sufficient
for ordering by frequency.
"""

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, nvl, octet_length, pmod, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from viewledger.llm.hashing import (
    Lists,
    byte_classes,
    iter_text_chunks,
    ngram_hashes,
    word_hashes,
)
from viewledger.llm.rows import DOC_KEY, select_with_key
from viewledger.session import get_shuffle_partitions

_BLOCK_BYTES = 8 << 20
_ROW_BYTES = 64
_WORD_BYTE_CLASSES = byte_classes(b" \t\n\v\f\r")
_MAX_COUNT = np.iinfo(np.uint32).max


def shingle_sets(texts: pa.Array | pa.ChunkedArray, width: int) -> Lists:
    """Return the distinct hashes of each text's ``width``-word shingles, lower-casing ASCII letters.

    Words are split on ASCII whitespace. A text with fewer than ``width`` words yields one shingle,
    and a text with no words yields none.
    """
    chunk_shingles = []
    for chunk in iter_text_chunks(texts):
        words = word_hashes(chunk, _WORD_BYTE_CLASSES)
        pad_sizes = np.maximum(width - words.sizes, 0) * (words.sizes > 0)
        padded = np.insert(
            words.values, np.repeat(np.cumsum(words.sizes), pad_sizes), 0
        )
        chunk_shingles.append(
            ngram_hashes(Lists(padded, words.sizes + pad_sizes), width).distinct()
        )
    return Lists(*map(np.concatenate, zip(*chunk_shingles)))


def map_counted_shingles(
    docs: DataFrame,
    width: int,
    map_fn: Callable[[np.ndarray, np.ndarray], dict],
    schema: pa.Schema,
) -> DataFrame:
    """Return each document's key and ``map_fn`` applied to its sorted shingles and their counts."""
    ((total_bytes,),) = docs.agg(
        F.sum(nvl(octet_length("text"), lit(0)) + _ROW_BYTES)
    ).collect()
    num_partitions = get_shuffle_partitions(docs.sparkSession)
    num_groups = num_partitions * math.ceil(
        (total_bytes or 1) / (num_partitions * _BLOCK_BYTES)
    )

    def to_shingle_keys(shingles: Lists) -> np.ndarray:
        return (
            (shingles.values >> 32) % num_groups
        ) << 32 | shingles.values & 0xFFFFFFFF

    def count_block_shingles(block: pa.Table) -> pa.Table:
        keys, counts = np.unique(
            to_shingle_keys(shingle_sets(block["text"], width)), return_counts=True
        )
        buckets, sizes = np.unique(keys >> 32, return_counts=True)
        return pa.table(
            {
                "block": pa.repeat(block["block"][0], len(buckets)),
                "bucket": buckets.astype(np.int32),
                "shingles": _pack(keys, sizes),
                "counts": _pack(counts, sizes),
            }
        )

    def map_block(block: pa.Table, totals: pa.Table) -> pa.Table:
        shingles = shingle_sets(block["text"], width)
        _, key_indices = np.unique(to_shingle_keys(shingles), return_inverse=True)
        counts = Lists(
            _unpack(totals.sort_by("bucket")["counts"])[key_indices], shingles.sizes
        )
        mapped = pa.Table.from_pylist(
            list(map(map_fn, shingles.split(), counts.split())), schema
        )
        return pa.table(
            block.select(DOC_KEY).columns + mapped.columns, DOC_KEY + schema.names
        )

    def repartition_and_group(df: DataFrame, id_col: str) -> GroupedData:
        # Hash partitioning so few large groups would skew the load across tasks.
        return df.repartitionById(num_partitions, id_col).groupBy(id_col)

    def group_docs_by_block() -> GroupedData:
        block_id = pmod(xxhash64(*DOC_KEY), num_groups).cast("int")
        return repartition_and_group(
            select_with_key(docs, "text").withColumn("block", block_id), "block"
        )

    key_schema = "block int, bucket int"
    partial_counts = group_docs_by_block().applyInArrow(
        count_block_shingles, f"{key_schema}, shingles binary, counts binary"
    )
    total_counts = repartition_and_group(partial_counts, "bucket").applyInArrow(
        _count_bucket_shingles, f"{key_schema}, counts binary"
    )
    output_schema = StructType(
        [*select_with_key(docs).schema, *from_arrow_schema(schema)]
    )
    # Both groupings by block produce the same exchange, so Spark shuffles the documents only once.
    return (
        group_docs_by_block()
        .cogroup(repartition_and_group(total_counts, "block"))
        .applyInArrow(map_block, output_schema)
    )


def _count_bucket_shingles(bucket: pa.Table) -> pa.Table:
    _, shingle_indices = np.unique(_unpack(bucket["shingles"]), return_inverse=True)
    totals = np.bincount(shingle_indices, _unpack(bucket["counts"])).clip(
        max=_MAX_COUNT
    )
    sizes = pc.binary_length(bucket["counts"]).to_numpy() // 4
    return bucket.select(["block", "bucket"]).append_column(
        "counts", _pack(totals[shingle_indices], sizes)
    )


def _pack(values: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Pack the low 32 bits of each value into binary rows, with ``sizes`` values per row."""
    offsets = (4 * np.append(0, np.cumsum(sizes))).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(values.astype("<u4"))]
    return pa.Array.from_buffers(pa.binary(), len(sizes), buffers)


def _unpack(rows: pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(rows.to_pylist()), "<u4")
