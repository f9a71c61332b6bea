"""Tests for sanitising PII and quasi-identifiers. All names, numbers and addresses are synthetic."""

import hashlib
import math
import random
import re
from collections import Counter, defaultdict

import pyarrow.parquet as pq

from tests.llm.corpus import (
    assert_columns_preserved,
    make_documents_table,
    make_documents_df,
    random_text,
)
from viewledger.llm.identifiers import IDENTIFIERS, named_entities
from viewledger.llm.queries import personal_data_scan
from viewledger.llm.sanitisation import find_personal_data, sanitise


def extract_digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def is_card(value):
    weighted = (
        digit * (1 + i % 2) for i, digit in enumerate(reversed(extract_digits(value)))
    )
    return (
        12 <= len(extract_digits(value)) <= 19
        and sum(sum(divmod(n, 10)) for n in weighted) % 10 == 0
    )


REFERENCE_IDENTIFIERS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def plain_spans(text):
    matches = [
        (match.start(), rank, f"{kind}:{match.start()}:{match.end()}")
        for rank, (kind, (pattern, is_valid)) in enumerate(
            REFERENCE_IDENTIFIERS.items()
        )
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return [label for *_, label in sorted(matches)]


def test_base_spans_match_reference_regex_search(spark, tmp_path):
    fragments = "jo|_|@|a@b.org|.|.|0255.|256|1.2.|+1|(55)|-| | |\n|😀|İ".split("|")
    fragments += ["4111 1111 1111 1111", "1234", "000000"]
    rng = random.Random(4)
    texts = ["".join(rng.choices(fragments, k=rng.randrange(50))) for _ in range(500)]
    texts += [None, "", "a@b.org_c@d.org", "😀 10.0.0.1 " * 20_000]
    texts += ["1" * 3_000, "a@b" + ".c" * 50_000]
    expected = list(map(plain_spans, texts))
    # The reference regexes would take quadratic time on these long character runs.
    texts += ["x" * 400_000 + " a@b.org", "1" * 400_000 + " 1.2.3.4"]
    expected += [["email:400001:400008"], ["ip:400001:400008"]]
    pq.write_table(
        make_documents_table(enumerate(texts)), tmp_path / "documents.parquet"
    )
    rows = sorted(personal_data_scan(spark, str(tmp_path)).collect())
    assert all(any(row[f"n_{kind}"] for row in rows) for kind in REFERENCE_IDENTIFIERS)
    for row, spans in zip(rows, expected, strict=True):
        base_spans = [
            span
            for span in row.spans.split(",")
            if span.startswith(tuple(REFERENCE_IDENTIFIERS))
        ]
        assert base_spans == spans
        assert row.base_sha256 == hashlib.sha256(",".join(spans).encode()).hexdigest()
        for kind in REFERENCE_IDENTIFIERS:
            assert row[f"n_{kind}"] == sum(span.startswith(kind) for span in spans)


def test_quasi_identifiers_are_generalised_or_redacted_in_all_documents(spark):
    rng = random.Random(0)
    rows = [
        (n, f"call the market {random_text(rng, 20, 30)}") for n in range(100, 1_100)
    ]
    rows += [(n, f"{n}: call Marzipanov, the Xyzzy, +1 555 010 0199") for n in range(5)]
    rows += [
        (10, "😀 MARZIPANOV left."),
        (None, "xyzzy"),
        (None, "xyzzy"),
        (11, None),
        (11, "ok"),
    ]
    rows += [(20 + n, "Quillfeather, baker: q@mail.example") for n in range(5)] + [
        (26, "baker")
    ]
    docs_df = make_documents_df(spark, [*rows, (30, "marzipanov@mail.example")])
    sanitised_df = sanitise(docs_df, find_personal_data(docs_df, max_disclosure=0.9))
    result = sanitised_df.collect()
    assert_columns_preserved(sanitised_df, result)
    assert len(result) == len(rows) + 1
    assert {(row.doc_id, row.text) for row in result} - set(rows) == {
        *((n, f"{n}: call mar*, the [removed], [phone]") for n in range(5)),
        (10, "😀 mar* left."),
        (None, "[removed]"),
        *((20 + n, "[removed], baker: [email]") for n in range(5)),
        (30, "[email]"),
    }


def test_disclosure_is_mutual_information_over_information_content(spark):
    rows = [(n, f"{n} rash tired Dragon Pox") for n in range(4)]
    rows += [(10 + n, "rash") for n in range(4)] + [(20 + n, "tired") for n in range(5)]
    rows += [(100 + n, "well") for n in range(100 - len(rows))]
    rash_score, tired_score = (
        math.log((4 / doc_freq) / 0.04) / -math.log(0.04) for doc_freq in (8, 9)
    )
    protected = [*IDENTIFIERS, named_entities("illness", ["dragon pox"])]
    report_df = find_personal_data(
        make_documents_df(spark, rows),
        protected,
        max_disclosure=(rash_score + tired_score) / 2,
    )
    spans = {
        row.doc_id: [span[:3] for span in row.spans] for row in report_df.collect()
    }
    assert spans[0] == [(2, 6, "removed"), (13, 23, "illness")]
    assert (spans[10], spans[20], spans[100]) == ([(0, 4, "removed")], [], [])


def test_detects_name_regardless_of_distance_from_entity(spark):
    filler = "and so on " * 20
    rows = [(1, f"Marzipanov {filler}m@mail.example"), (3, f"{filler}card")]
    rows += [(2, "Quillfeather, 42, card 4111 1111 1111 1111")]
    docs_df = make_documents_df(spark, rows)
    assert {
        row.doc_id: row.text
        for row in sanitise(docs_df, find_personal_data(docs_df)).collect()
    } == {
        1: f"[removed] {filler}[email]",
        2: "[removed], 42, card [card]",
        3: f"{filler}card",
    }


def test_quasi_identifiers_match_document_level_cooccurrence_reference(spark):
    rng = random.Random(1)
    author_emails = [
        [f"{random_text(rng, 1, 900)}@mail.example" for _ in range(1 + n % 2)]
        for n in range(40)
    ]
    doc_tokens = []
    for _ in range(150):
        author_ids = rng.sample(range(40), rng.randrange(3))
        author_phrases = [
            random_text(random.Random(n), 2, 900)
            for n in author_ids
            if rng.random() < 0.8
        ]
        addresses = [address for n in author_ids for address in author_emails[n]]
        doc_tokens.append(
            " ".join([*author_phrases, random_text(rng, 15, 900), *addresses]).split()
        )

    def extract_terms(words):
        return set(re.findall("[a-z]+", " ".join(words)))

    term_doc_freq = Counter()
    entity_doc_freq = Counter()
    cooccurrences = defaultdict(list)
    for words in doc_tokens:
        term_doc_freq.update(extract_terms(words))
        for entity in {word for word in words if "@" in word}:
            entity_doc_freq[entity] += 1
            for term in extract_terms(word for word in words if word != entity):
                cooccurrences[entity, term].append(" ".join(words))
    expected = {
        term
        for (entity, term), texts in cooccurrences.items()
        if (len(texts) == term_doc_freq[term] or len(set(texts)) >= 3)
        and 1
        + math.log(
            len(texts) / term_doc_freq[term], len(doc_tokens) / entity_doc_freq[entity]
        )
        > 0.8
    }
    texts = list(map(" ".join, doc_tokens))
    report = find_personal_data(
        make_documents_df(spark, enumerate(texts)), max_disclosure=0.8
    ).collect()
    spans = [(texts[row.doc_id], span) for row in report for span in row.spans]
    actual = {
        text[span.start : span.end] for text, span in spans if span.kind != "email"
    }
    assert actual == expected and 100 < len(actual) < len(term_doc_freq) / 2


def test_empty_input_returns_no_rows(spark):
    docs_df = make_documents_df(spark, [])
    assert sanitise(docs_df, find_personal_data(docs_df)).collect() == []
