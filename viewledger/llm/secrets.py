"""Detect credentials and distinguish live ones from examples by their distinct owner count.

Patterns alone cannot distinguish a tutorial key from a working key. Corpus statistics can: examples
are copied into many owners' repositories, while a live credential stays with one owner. Each
candidate value is therefore hashed, and distinct repositories and owners are counted per hash
across all documents. Raw values never leave the task that found them.
"""

import hashlib
import math
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    count_distinct,
    inline,
    lit,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type

from viewledger.llm.rows import DOC_KEY, select_with_key, stored
from viewledger.llm.spans import apply_edits
from viewledger.operators.joins import lookup


class SecretRule(NamedTuple):
    """A detection rule. The secret is the pattern's only capture group, or else the whole match."""

    kind: str
    pattern: str
    min_length: int = 1
    min_entropy: float = 0.0


BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        min_length=6,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)
# These rules increase recall and rely on corpus statistics to filter out false positives.
EXTENDED_RULES = (
    SecretRule(
        "vendor",
        r"\b(?:gh[pousr]_|github_pat_|glpat-|xox[abprs]-|[sr]k_live_|AIza)[\w-]{20,}",
    ),
    SecretRule("url", r"://[^\s:/@]+:([^\s:/@]+)@", min_length=4),
    SecretRule("private_key", r"PRIVATE KEY-----([A-Za-z0-9+/=\s]{40,})"),
    SecretRule("random", r"[A-Za-z0-9+_-]{32,}", min_entropy=4.5),
)
RULES = BASE_RULES + EXTENDED_RULES

# Verdicts for values that must be treated as working credentials.
LEAK_VERDICTS = ("live", "shared")

# Common placeholders for credentials.
_PLACEHOLDER_PATTERN = re.compile(
    r"(?i)example|change_?me|placeholder|redacted|dummy|your[_-]|x{6}"
)
_MIN_LIVE_ENTROPY = 1.5

_CANDIDATES_TYPE = pa.list_(
    pa.struct(
        {
            "start": pa.int32(),
            "end": pa.int32(),
            "kind": pa.string(),
            "value_start": pa.int32(),
            "value_end": pa.int32(),
            "value_hash": pa.string(),
            "looks_live": pa.bool_(),
        }
    )
)


def scan_secrets(
    docs: DataFrame,
    owner_col: str = "source",
    repository_col: str | None = None,
    min_example_owners: int = 5,
    min_example_repositories: int = 10,
    rules: tuple[SecretRule, ...] = RULES,
) -> DataFrame:
    """Return doc_id, text_hash and a findings array sorted by start for every document.

    Each finding has its kind, the match and value spans, the value's SHA-256, its corpus-wide
    n_repositories and n_owners, and one of these verdicts:

    * example: seen across at least ``min_example_owners`` owners and ``min_example_repositories``
      repositories;
    * placeholder: a dummy value such as "changeme", or too low in entropy to be a credential;
    * live: looks real and has a single owner;
    * shared: looks real and has a few owners, for example through forks or mirrors.

    Without ``repository_col``, each distinct text counts as a repository, so mirroring one leaked
    file does not turn its secret into an example. Nulls in ``owner_col`` count as a single value,
    as do nulls in ``repository_col``. Null or empty texts have no findings, and long texts are
    scanned in full. Duplicate rows get the same findings and are counted once. Empty input returns
    no rows, and extra columns are ignored.
    """
    repository_hash = (
        xxhash64(owner_col, repository_col) if repository_col else xxhash64("text")
    )
    ownership_cols = (
        xxhash64(owner_col).alias("owner"),
        repository_hash.alias("repository"),
    )
    scanned_df = stored(
        select_with_key(
            docs, *ownership_cols, _extract_candidates(rules).alias("candidates")
        )
    )
    candidates_df = scanned_df.select(
        *DOC_KEY, "owner", "repository", inline("candidates")
    )
    ownership_df = candidates_df.groupBy("value_hash").agg(
        count_distinct("repository").alias("n_repositories"),
        count_distinct("owner").alias("n_owners"),
    )
    n_owners = col("n_owners")
    n_repositories = col("n_repositories")
    verdict = (
        when(
            (n_owners >= min_example_owners)
            & (n_repositories >= min_example_repositories),
            "example",
        )
        .when(~col("looks_live"), "placeholder")
        .when(n_owners == 1, "live")
        .otherwise("shared")
        .alias("verdict")
    )
    finding = struct(
        *_CANDIDATES_TYPE.value_type.names, n_repositories, n_owners, verdict
    )
    joined_df = lookup(candidates_df, ownership_df, ["value_hash"])
    findings_df = joined_df.groupBy(*DOC_KEY).agg(
        sort_array(collect_set(finding)).alias("findings")
    )
    report_df = lookup(scanned_df.select(*DOC_KEY), findings_df, DOC_KEY)
    return report_df.withColumn("findings", coalesce("findings", array()))


def redact_secrets(
    docs: DataFrame, report: DataFrame, replacement: str = "[secret]"
) -> DataFrame:
    """Redact the live and shared values from a ``scan_secrets`` report, leaving examples intact."""
    edits = transform(
        leaked_spans(col("findings")),
        lambda span: span.dropFields("kind").withField("replacement", lit(replacement)),
    )
    return apply_edits(docs, report, edits)


def leaked_spans(findings: Column) -> Column:
    """Return the value spans of live and shared findings, with the verdict as kind."""
    return transform(
        F.filter(findings, lambda finding: finding["verdict"].isin(*LEAK_VERDICTS)),
        lambda finding: struct(
            finding["value_start"].alias("start"),
            finding["value_end"].alias("end"),
            finding["verdict"].alias("kind"),
        ),
    )


def entropy(value: str) -> float:
    """Return the Shannon entropy of a string in bits per character."""
    probabilities = [count / len(value) for count in Counter(value).values()]
    return -sum(p * math.log2(p) for p in probabilities)


def _extract_candidates(rules: tuple[SecretRule, ...]) -> Column:
    combined_pattern = "|".join(rule.pattern for rule in rules)

    @arrow_udf(from_arrow_type(_CANDIDATES_TYPE))
    def find_candidates(texts: pa.Array) -> pa.Array:
        # The combined regex filters out most texts; only the rest are scanned rule by rule.
        match_mask = pc.match_substring_regex(texts, combined_pattern).to_pylist()
        matches = (
            _iter_rule_matches(text.as_py(), rules) if has_match else ()
            for text, has_match in zip(texts, match_mask)
        )
        return pa.array(map(list, matches), _CANDIDATES_TYPE)

    return find_candidates("text")


def _iter_rule_matches(text: str, rules: tuple[SecretRule, ...]) -> Iterator[tuple]:
    for rule in rules:
        for match in re.finditer(rule.pattern, text, re.ASCII):
            value = match[match.re.groups]
            value_entropy = entropy(value)
            if len(value) >= rule.min_length and value_entropy >= rule.min_entropy:
                digest = hashlib.sha256(value.encode()).hexdigest()
                looks_live = (
                    value_entropy >= _MIN_LIVE_ENTROPY
                    and not _PLACEHOLDER_PATTERN.search(value)
                )
                yield *match.span(), rule.kind, *match.span(
                    match.re.groups
                ), digest, looks_live
