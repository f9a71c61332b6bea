"""Build a training stream from raw documents: filter, deduplicate, decontaminate, redact and mix.

Each stage takes the SparkSession, the previous stage's output, and the data directory containing
the documents, labels and benchmark tables. All stages but the last preserve their input columns,
including any extra ones. Null text is treated as empty, and empty input produces empty output.

Usage: ``spark-submit corpus_pipeline.py <data directory> <new output directory>``.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, length

from viewledger.llm.decontamination import drop_contaminated, find_contamination
from viewledger.llm.jaccard import drop_near_duplicates, near_duplicate_groups
from viewledger.llm.mixing import mix_sources, temperature_weights
from viewledger.llm.quality import filter_high_quality_documents
from viewledger.llm.queries import quality_classifier, read_table
from viewledger.llm.rows import stored
from viewledger.llm.secrets import redact_secrets, scan_secrets
from viewledger.session import build_session


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using a classifier trained on the labelled data in sf_dir."""
    return filter_high_quality_documents(docs, quality_classifier(spark, sf_dir))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the smallest doc_id in each group.

    Documents with no words are never treated as duplicates and are all retained.
    """
    return drop_near_duplicates(docs, near_duplicate_groups(docs))


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item or contain an entire item."""
    return drop_contaminated(
        docs, find_contamination(docs, read_table(spark, sf_dir, "benchmark"))
    )


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials that appear to be real and recompute n_chars.

    No rows are dropped, and known example credentials are left unchanged.
    """
    redacted_df = redact_secrets(docs, scan_secrets(docs))
    return redacted_df.withColumn(
        "n_chars", coalesce(length("text").cast("bigint"), "n_chars")
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign training stream positions, using temperature weighting to downweight large sources.

    No documents are dropped: smaller sources are oversampled, with the epoch column identifying
    each repetition. Documents without a source are treated as one additional source.
    """
    return mix_sources(docs, temperature_weights(docs))


STAGES = [
    ("quality", filter_by_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("secrets", remove_secrets),
    ("mixing", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in sf_dir, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data_dir")
    parser.add_argument("output")
    options = parser.parse_args()
    run(build_session("corpus pipeline"), options.data_dir).write.parquet(
        options.output
    )
