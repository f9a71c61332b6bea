"""Helpers for document keys, materialising results and filtering without shuffling all text."""

import threading
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import struct, xxhash64

from viewledger.operators.bloom import KeySet
from viewledger.scratch import create_scratch_dir

# Composite document key. The text hash distinguishes rows with duplicate or null ids.
DOC_KEY = ["doc_id", "text_hash"]

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_cleanup_lock = threading.Lock()
_saved_cleanup_settings: list[str] = []


def select_with_key(docs: DataFrame, *columns: Column | str) -> DataFrame:
    """Select the document key and ``columns``."""
    return docs.select("doc_id", xxhash64("text").alias("text_hash"), *columns)


def pack_documents(docs: DataFrame) -> DataFrame:
    """Return the document key, with all columns nested in a doc struct to avoid name collisions."""
    return select_with_key(docs, struct("*").alias("doc"))


def semi_join_documents(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Keep the documents that match ``keys``. Almost no unmatched text is shuffled."""
    return KeySet(keys, DOC_KEY).members(pack_documents(docs)).select("doc.*")


def anti_join_documents(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Drop the documents that match ``keys``. Almost no unmatched text is shuffled."""
    return KeySet(keys, DOC_KEY).others(pack_documents(docs)).select("doc.*")


def stored(df: DataFrame) -> DataFrame:
    """Materialise a DataFrame in shared storage, where it survives executor loss, and read it back.

    Upstream shuffle files are released immediately instead of at a later garbage collection, so
    they do not accumulate on executor disks across steps.
    """
    spark = df.sparkSession
    path = f"{create_scratch_dir(spark, 'corpus')}/rows"
    with _shuffle_cleanup_enabled(spark):
        df.write.parquet(path, compression="zstd")
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle cleanup. If contexts overlap, the last to exit restores the original value."""
    with _cleanup_lock:
        _saved_cleanup_settings.append(spark.conf.get(_SHUFFLE_CLEANUP))
        spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        with _cleanup_lock:
            spark.conf.set(_SHUFFLE_CLEANUP, _saved_cleanup_settings.pop())
