"""End-to-end pipeline tests on a synthetic corpus with a test case for each stage."""

import random
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    assert_columns_preserved,
    make_documents_table,
    random_text,
)


def write_corpus(data_dir, docs, labels, benchmark_items):
    label_schema = pa.schema({"doc_id": pa.int64(), "quality": pa.int32()})
    benchmark_schema = pa.schema({"item_id": pa.int64(), "text": pa.string()})
    pq.write_table(make_documents_table(docs), data_dir / "documents.parquet")
    tables = (
        ("labels", labels, label_schema),
        ("benchmark", benchmark_items, benchmark_schema),
    )
    for table, rows, schema in tables:
        records = [dict(zip(schema.names, row)) for row in rows]
        pq.write_table(
            pa.Table.from_pylist(records, schema), data_dir / f"{table}.parquet"
        )
    return str(data_dir)


def test_pipeline_applies_all_stages_and_keeps_clean_documents(spark, tmp_path):
    rng = random.Random(0)

    def make_text(n_words=80):
        return random_text(rng, n_words, 300)

    benchmark_text = make_text(15)
    secret_context = make_text()
    clean_docs = [(n, make_text(), "abb"[n % 3]) for n in range(100)]
    clean_docs += [
        (100, None, "a"),
        (101, "", "a"),
        (None, make_text(), None),
        (102, make_text(50_000), "a"),
    ]
    junk_docs = [
        (200 + n, make_text().upper().replace(" ", "$$ "), "a") for n in range(40)
    ]
    duplicate_docs = [
        clean_docs[0],
        (300, clean_docs[1][1], "a"),
        (301, f"{clean_docs[2][1]} {make_text(2)}", "b"),
    ]
    # The password is a fake test value.
    docs_with_leaks = [
        (400, f"{make_text()} {benchmark_text} {make_text()}", "a"),
        (500, f"{secret_context} password=k8Jq2mZp0Lx", "a"),
    ]
    labels = (
        [(n, 1) for n in (*range(60), 100)]
        + [(200 + n, 0) for n in range(30)]
        + [(70, None)]
    )
    data_dir = write_corpus(
        tmp_path,
        clean_docs + junk_docs + duplicate_docs + docs_with_leaks,
        labels,
        [(1, benchmark_text), (2, None)],
    )

    result_df = corpus_pipeline.run(spark, data_dir)
    rows = result_df.collect()
    assert_columns_preserved(result_df, rows)
    first_epoch_counts = Counter(row[:3] for row in rows if row.epoch == 0)
    assert first_epoch_counts == Counter(
        [*clean_docs, (500, f"{secret_context} password=[secret]", "a")]
    )
    assert all(row.n_chars == len(row.text or "") for row in rows)
    assert sorted(row.position for row in rows) == list(range(len(rows)))


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    result_df = corpus_pipeline.run(spark, write_corpus(tmp_path, [], [], []))
    assert (
        result_df.collect() == []
        and result_df.columns[: len(DOCUMENTS_SCHEMA)] == DOCUMENTS_SCHEMA.names
    )
