"""Interleave sources at target weights by Pfair scheduling, using only built-in Spark functions.

Random sampling matches the weights only in expectation. A proportionally fair stream (Baruah
et al., 1996) matches them over every prefix. Block j (zero-based) of a source with weight w is
released at slot floor(j / w) and due before slot ceil((j + 1) / w). Slots are assigned to released
blocks earliest deadline first, which never misses a deadline. After any number of slots, every
source is therefore less than one block away from its target share.

Sizes, weights and the schedule are DataFrames, so any number of sources is supported. Positions are
computed without the texts, which are shuffled once, and no task scans the entire stream or an
entire source sequentially.
"""

import math
from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    call_function,
    ceil,
    col,
    count,
    every,
    explode,
    least,
    lit,
    monotonically_increasing_id,
    sequence,
    shiftright,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from viewledger.llm.rows import stored
from viewledger.llm.scheduling import assign_slots
from viewledger.operators.joins import lookup
from viewledger.session import get_shuffle_partitions

BLOCK_DOCUMENTS = 8

# Weights passed as a mapping are treated as exact fractions if their period is at most this many
# slots, which covers shares with four decimal places. Other weights are used as is.
MAX_PERIOD = 10_000

_BUCKETS_PER_PARTITION = 8
_DEADLINES_PER_BUCKET = 4_096

# Shares are integers whose sum has this many bits, more precision than a floating-point weight.
_SHARE_BITS = 62
_WIDE_DECIMAL = "decimal(38, 0)"

Weights = DataFrame | Mapping[str | None, float]


def temperature_weights(
    docs: DataFrame, exponent: float = 0.7, source_col: str = "source"
) -> DataFrame:
    """Weight each source by a power of its document count, so that large sources do not dominate.

    Returns source and weight for every source. Documents with a null source count as one source.
    """
    sizes = docs.groupBy(source_col).agg(count("*")).toDF("source", "size")
    return sizes.select("source", F.pow("size", lit(exponent)).alias("weight"))


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    source_col: str = "source",
    block_documents: int = BLOCK_DOCUMENTS,
    slots: int | None = None,
    seed: int = 0,
) -> DataFrame:
    """Return a training stream of ``slots`` single-source blocks of ``block_documents`` documents.

    ``weights`` is a DataFrame with source and weight columns, or a mapping from source to weight.

    Each source is read in a random order determined by ``seed`` and restarts when exhausted. By
    default the stream is just long enough for every document to be due once. Each output row has
    all the document's columns plus the following, which overwrite any of the same name: position
    (zero-based and contiguous), slot, epoch (the number of earlier occurrences of the document),
    the block's release and deadline, and target_weight (the source's share).

    The weight for None applies to null and unlisted sources combined. If it is absent they are
    excluded, as are zero-weight sources. The shares of empty sources are redistributed. Deadline
    ties go to the source whose name sorts first. Duplicate rows and rows with a null id or text
    count as separate documents. Text length is ignored. Empty input returns no rows.
    """
    if block_documents < 1:
        raise ValueError("Blocks must hold a document.")
    weights = _build_weight_table(docs.sparkSession, weights)
    packed_docs = stored(
        docs.select(
            monotonically_increasing_id().alias("row"),
            col(source_col).cast("string").alias("source"),
            shiftrightunsigned(xxhash64(lit(seed), "doc_id"), 1).alias("lot"),
            xxhash64("text").alias("text_hash"),
            struct("*").alias("doc"),
        )
    )
    source_to_stream = weights.select(col("stream").alias("source"), "stream")
    members = lookup(packed_docs.drop("doc"), source_to_stream, ["source"])
    streams = _with_shares(
        members.groupBy("stream").agg(count("*").alias("size")), weights
    )

    share, size, draw, slot = map(col, ("share", "size", "draw", "slot"))
    total_shares = lit(int(streams.agg(F.sum(share)).first()[0] or 1)).cast(
        _WIDE_DECIMAL
    )
    if slots is None:
        last_deadline = _ceil_div(
            _ceil_div(size, block_documents) * total_shares, share
        )
        slots = streams.agg(F.max(last_deadline)).first()[0] or 0
    streams = streams.withColumn("blocks", _ceil_div(share * slots, total_shares))

    # Buckets are ranges of the random sort key, so the order is independent of the bucket count.
    bucket_bits = (
        _BUCKETS_PER_PARTITION * get_shuffle_partitions(docs.sparkSession)
    ).bit_length()
    bucket = shiftright("lot", 63 - bucket_bits)
    ranked = _with_bucketed_rank(
        members, ["stream"], bucket, ["lot", "text_hash", "row"]
    )
    num_draws = col("blocks") * block_documents
    draws = (
        lookup(ranked, streams, ["stream"], "inner")
        .where(col("rank") < num_draws)
        .withColumn("draw", explode(sequence("rank", num_draws - 1, size)))
        .select(
            "row",
            "stream",
            "size",
            "draw",
            _int_div(draw, block_documents).alias("block"),
        )
    )
    schedule = _schedule_blocks(streams, total_shares).where(slot < slots)
    assignments = lookup(draws, schedule, ["stream", "block"], "inner")

    new_cols = {
        "position": slot * block_documents + draw % block_documents,
        "slot": slot,
        "epoch": _int_div(draw, size),
        **{name: col(name) for name in ("release", "deadline", "target_weight")},
    }
    doc_cols = (
        col("doc")[name].alias(name)
        for name in docs.columns
        if name.lower() not in new_cols
    )
    # Use a sort-merge join: both sides scale with the corpus, and compression understates text size.
    scheduled_docs = packed_docs.select("row", "doc").join(
        assignments.hint("merge"), "row"
    )
    return scheduled_docs.select(
        *doc_cols, *(new_cols[name].alias(name) for name in new_cols)
    )


def to_integer_shares(weights: Sequence[float]) -> list[int] | None:
    """Return each weight's slot count in the shortest period, or None if none fits MAX_PERIOD."""
    total = sum(weights) or 1
    fractions = [weight / total for weight in weights]

    def has_integer_shares(period: int) -> bool:
        shares = (fraction * period for fraction in fractions)
        return all(math.isclose(share, round(share), rel_tol=1e-12) for share in shares)

    period = next(filter(has_integer_shares, range(1, MAX_PERIOD + 1)), None)
    return [round(fraction * period) for fraction in fractions] if period else None


def _build_weight_table(spark: SparkSession, weights: Weights) -> DataFrame:
    """Validate the weights and return (stream, weight) rows, summing duplicate sources."""
    validation_error = ValueError("Weights must be finite and not negative.")
    if isinstance(weights, Mapping):
        if not all(0 <= weight < math.inf for weight in weights.values()):
            raise validation_error
        raw_weights = list(map(float, weights.values()))
        shares = pa.array(to_integer_shares(raw_weights) or raw_weights, pa.float64())
        source_names = pa.array(list(weights), pa.string())
        weights = spark.createDataFrame(
            pa.table({"source": source_names, "weight": shares})
        )
    weight = col("weight").cast("double")
    all_valid = every(weight.isNotNull() & (weight >= 0) & (weight < math.inf))
    by_stream = weights.groupBy(col("source").cast("string").alias("stream"))
    weight_table = stored(by_stream.agg(when(all_valid, F.sum(weight)).alias("weight")))
    if not weight_table.where(weight.isNull()).isEmpty():
        raise validation_error
    return weight_table


def _with_shares(sizes: DataFrame, weights: DataFrame) -> DataFrame:
    """Keep positive-weight streams and add share, the weight scaled by a common power of two."""
    weight = col("weight")
    streams = stored(lookup(sizes, weights.where(weight > 0), ["stream"], "inner"))
    _, exponent = math.frexp(streams.agg(F.sum(weight)).first()[0] or 1)
    share = ceil(weight / 2.0**exponent * 2.0**_SHARE_BITS).cast(_WIDE_DECIMAL)
    return streams.select("stream", "size", share.alias("share"))


def _schedule_blocks(streams: DataFrame, total_shares: Column) -> DataFrame:
    """Return stream, block, release, deadline, target_weight and slot for each stream's blocks."""
    block = col("block")
    share = col("share")
    num_blocks = col("blocks")
    # Generate blocks in ranges so that a large source is spread across many tasks.
    range_starts = sequence(lit(0), num_blocks - 1, lit(_DEADLINES_PER_BUCKET))
    block_range = sequence(
        "start", least(col("start") + _DEADLINES_PER_BUCKET, num_blocks) - 1
    )
    blocks = (
        streams.where(num_blocks > 0)
        .withColumn("start", explode(range_starts))
        .repartition(get_shuffle_partitions(streams.sparkSession), "stream", "start")
        .withColumn("block", explode(block_range))
        .select(
            "stream",
            "block",
            _int_div(block * total_shares, share).alias("release"),
            _ceil_div((block + 1) * total_shares, share).alias("deadline"),
            (share.cast("double") / total_shares.cast("double")).alias("target_weight"),
        )
    )
    bucket = _int_div(col("deadline"), _DEADLINES_PER_BUCKET)
    return assign_slots(
        _with_bucketed_rank(blocks, [], bucket, ["deadline", asc_nulls_last("stream")])
    )


def _with_bucketed_rank(
    df: DataFrame,
    group_cols: Sequence[str],
    bucket: Column,
    order_by: Sequence[Column | str],
) -> DataFrame:
    """Add a zero-based rank per group: the index within the bucket plus earlier buckets' sizes."""
    df = df.withColumn("bucket", bucket)
    keys = [*group_cols, "bucket"]
    offset = F.sum("count").over(
        Window.partitionBy(*group_cols).orderBy("bucket")
    ) - col("count")
    bucket_offsets = df.groupBy(*keys).count().select(*keys, offset.alias("earlier"))
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    ranked = lookup(
        df.withColumn("rank", row_number - 1), bucket_offsets, keys, "inner"
    )
    return ranked.withColumn("rank", col("earlier") + col("rank")).drop(
        "bucket", "earlier"
    )


def _int_div(dividend: Column, divisor: Column | int) -> Column:
    return call_function("div", dividend, lit(divisor))


def _ceil_div(dividend: Column, divisor: Column | int) -> Column:
    return _int_div(dividend + divisor - 1, divisor)
