"""Predefined jobs over a data directory containing the documents, labels and benchmark tables.

Each job runs one operator with default settings on the whole corpus and returns a flat report.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_remove,
    arrays_zip,
    col,
    concat,
    concat_ws,
    crc32,
    sha2,
    size,
    sort_array,
)

from viewledger.llm import secrets
from viewledger.llm.decontamination import find_contamination
from viewledger.llm.identifiers import IDENTIFIERS
from viewledger.llm.jaccard import near_duplicate_groups
from viewledger.llm.linear import TextClassifier
from viewledger.llm.mixing import mix_sources, temperature_weights
from viewledger.llm.quality import MIN_QUALITY, train_quality_classifier
from viewledger.llm.sanitisation import TERM_KINDS, find_personal_data
from viewledger.llm.spans import format_spans
from viewledger.llm.toxicity import train_toxicity_classifier
from viewledger.sources.inputs import input_path


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a Parquet table from the corpus directory."""
    return spark.read.parquet(input_path(data_dir, table))


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report candidate secrets and verdict counts per document, using source as the owner.

    spans contains every rule match, plus a live or shared span for each value not ruled out by the
    ownership counts. base_sha256 hashes only the assign, access and hex matches.
    """
    findings = col("findings")
    report_df = secrets.scan_secrets(read_table(spark, data_dir, "documents"))
    match_spans = arrays_zip(
        *(findings[name].alias(name) for name in ("start", "end", "kind"))
    )
    spans = concat(match_spans, secrets.leaked_spans(findings))
    base_kinds = [rule.kind for rule in secrets.BASE_RULES]
    extra_kinds = [
        *(rule.kind for rule in secrets.EXTENDED_RULES),
        *secrets.LEAK_VERDICTS,
    ]
    verdict_counts = _count_by_label(
        findings["verdict"], [*secrets.LEAK_VERDICTS, "example"]
    )
    return report_df.select(
        "doc_id", *_span_summary(spans, base_kinds, extra_kinds), *verdict_counts
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words covered by benchmark 10-grams and the matched items for each document."""
    docs, benchmark = (
        read_table(spark, data_dir, table) for table in ("documents", "benchmark")
    )
    item_ids_csv = concat_ws(",", sort_array(col("item_ids").cast("array<string>")))
    return find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def personal_data_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's PII and the terms that could re-identify it after redaction.

    base_sha256 hashes only the email, IP, card and phone matches.
    """
    report_df = find_personal_data(read_table(spark, data_dir, "documents"))
    base_kinds = [identifier.kind for identifier in IDENTIFIERS]
    term_counts = _count_by_label(col("spans.kind"), TERM_KINDS)
    return report_df.select(
        "doc_id", *_span_summary(col("spans"), base_kinds, TERM_KINDS), *term_counts
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, holding out 20% of the ids from training."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = _assign_fold(5) == 0
    classifier = train_toxicity_classifier(
        docs, _read_labels(spark, data_dir, "toxic").where(~is_held_out)
    )
    return _score_held_out(docs, classifier, is_held_out, threshold=0.5)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for quality, holding out 25% of the ids from training."""
    docs = read_table(spark, data_dir, "documents")
    return _score_held_out(
        docs, quality_classifier(spark, data_dir), _is_quality_holdout(), MIN_QUALITY
    )


def quality_classifier(spark: SparkSession, data_dir: str) -> TextClassifier:
    """Train the quality classifier on the labelled documents, excluding the holdout set."""
    labels = _read_labels(spark, data_dir, "quality").where(~_is_quality_holdout())
    return train_quality_classifier(read_table(spark, data_dir, "documents"), labels)


def jaccard_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents with Jaccard similarity >= 0.8 on five-word shingles."""
    groups_df = near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups_df.select("doc_id", "n_shingles", "component_id", "component_size")


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interleave all documents into one training stream, downweighting large sources."""
    docs = read_table(spark, data_dir, "documents")
    return mix_sources(docs, temperature_weights(docs))


def _assign_fold(n_folds: int) -> Column:
    return crc32(col("doc_id").cast("string")) % n_folds


def _is_quality_holdout() -> Column:
    return _assign_fold(4) == 2


def _read_labels(spark: SparkSession, data_dir: str, label_col: str) -> DataFrame:
    return read_table(spark, data_dir, "labels").select(
        "doc_id", col(label_col).alias("label")
    )


def _score_held_out(
    docs: DataFrame, model: TextClassifier, is_held_out: Column, threshold: float
) -> DataFrame:
    scored_df = docs.select(
        "doc_id", is_held_out.alias("held_out"), model.score().alias("score")
    )
    return scored_df.withColumn("predicted", (col("score") >= threshold).cast("int"))


def _span_summary(
    spans: Column, base_kinds: Sequence[str], extra_kinds: Sequence[str]
) -> list[Column]:
    return [
        *_count_by_label(spans["kind"], base_kinds),
        sha2(format_spans(spans, base_kinds), 256).alias("base_sha256"),
        format_spans(spans, [*base_kinds, *extra_kinds]).alias("spans"),
    ]


def _count_by_label(labels: Column, target_labels: Sequence[str]) -> list[Column]:
    counts = {
        label: size(labels) - size(array_remove(labels, label))
        for label in target_labels
    }
    return [count.cast("bigint").alias(f"n_{label}") for label, count in counts.items()]
