"""Detect PII and the terms that could re-identify it, using only built-in Spark functions.

Redacting a phone number is not enough if the text still contains a name that only ever occurs with
that number. Information-theoretic sanitisation (Sanchez and Batet, "C-sanitized", 2016) measures
this risk. The information content of a protected entity c is IC(c) = -log p(c), and its pointwise
mutual information with a term t is PMI(c; t) = log(p(c | t) / p(c)). PMI / IC is the fraction of c
that t discloses: 0 if they are independent, 1 if t identifies c. A term above the disclosure
threshold is generalised to its prefix if that prefix occurs in many other documents, and is
removed otherwise.

Probabilities are relative document frequencies, and co-occurrence is measured at document level.
Two optimisations reduce the number of pairs without changing the result: terms too frequent to
disclose an entity are pruned, and entities with identical document sets are scored once.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bit_xor,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    count_distinct,
    every,
    explode,
    greatest,
    inline,
    lit,
    log,
    lower,
    monotonically_increasing_id,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    substring,
    transform,
    try_divide,
    when,
    xxhash64,
)

from viewledger.llm.identifiers import IDENTIFIERS, Identifier
from viewledger.llm.rows import DOC_KEY, select_with_key, semi_join_documents, stored
from viewledger.llm.spans import apply_edits, bind, find_matches
from viewledger.operators.bloom import might_be_in
from viewledger.operators.joins import lookup, semi_join

MAX_DISCLOSURE = 0.95

# Span kinds for terms that exceed the disclosure threshold.
TERM_KINDS = ("generalised", "removed")

_LETTER = r"[\p{L}\p{M}]"
_TERM = f"{_LETTER}+"
_STEM_LETTERS = 3


def find_personal_data(
    docs: DataFrame,
    identifiers: Sequence[Identifier] = IDENTIFIERS,
    max_disclosure: float = MAX_DISCLOSURE,
    min_support: int = 3,
) -> DataFrame:
    """Return doc_id, text_hash and spans (start, end, kind, replacement) for every document.

    Spans cover every valid match of ``identifiers``, and every occurrence in the corpus of a term
    that discloses more than ``max_disclosure`` of a matched entity. A term is a case-insensitive
    run of letters. It co-occurs with an entity if it appears anywhere in the same document outside
    that entity's own matches. A term that only occurs with an entity identifies it. A weaker
    association must appear in ``min_support`` distinct texts before the term is redacted across
    the corpus.

    Null or empty texts have no spans, and long texts are scanned in full. Duplicate rows and rows
    with null ids are treated as regular documents. Empty input returns no rows, and extra columns
    are ignored.
    """
    mentions = concat(*map(_entity_mentions, identifiers))
    row_id = monotonically_increasing_id().alias("row")
    mentions_df = select_with_key(docs, row_id, "text", mentions.alias("mentions"))
    scanned_df = stored(
        mentions_df.withColumn("text", when(size("mentions") > 0, col("text")))
    )
    terms_df = stored(_revealing_terms(docs, scanned_df, max_disclosure, min_support))

    direct_spans = transform(
        "mentions", lambda mention: mention.dropFields("entity", "own_terms")
    )
    spans = sort_array(concat(direct_spans, coalesce("indirect", array())))
    return lookup(scanned_df, _find_term_spans(docs, terms_df), DOC_KEY).select(
        *DOC_KEY, spans.alias("spans")
    )


def sanitise(docs: DataFrame, report: DataFrame) -> DataFrame:
    """Return the documents with all spans from a ``find_personal_data`` report replaced."""

    def build_edit(span: Column) -> Column:
        # Identifiers sort before terms with the same start offset, so they take precedence.
        is_term = span["kind"].isin(*TERM_KINDS).alias("is_term")
        fields = (span[name].alias(name) for name in ("end", "replacement"))
        return struct(span["start"].alias("start"), is_term, *fields)

    return apply_edits(docs, report, transform("spans", build_edit))


def _entity_mentions(identifier: Identifier) -> Column:
    """Return the spans for one identifier kind, each with its entity hash and contained terms."""

    def build_mention(match: Column) -> Column:
        entity_hash = xxhash64(
            identifier.normalised(match["value"]), lit(identifier.kind)
        )
        return struct(
            match["start"].alias("start"),
            match["end"].alias("end"),
            lit(identifier.kind).alias("kind"),
            lit(f"[{identifier.kind}]").alias("replacement"),
            entity_hash.alias("entity"),
            _contained_terms(match).alias("own_terms"),
        )

    text = col("text")
    matches = find_matches(text, identifier.pattern)
    valid_matches = F.filter(matches, lambda match: identifier.is_valid(match["value"]))
    return when(
        text.rlike(identifier.hint), transform(valid_matches, build_mention)
    ).otherwise(array())


def _contained_terms(match: Column) -> Column:
    """Return the terms in a match, excluding any that cross its boundaries."""

    def crosses_boundary(left: Column, right: Column) -> Column:
        boundary_chars = concat(substring(left, -1, 1), substring(right, 1, 1))
        return boundary_chars.rlike(_LETTER * 2).cast("int")

    skip_first = crosses_boundary(match["before"], match["value"])
    skip_last = crosses_boundary(match["value"], match["after"])
    return bind(
        _extract_terms(match["value"]),
        lambda terms: F.slice(
            terms,
            skip_first + 1,
            greatest(size(terms) - skip_first - skip_last, lit(0)),
        ),
    )


def _entity_documents(scanned_df: DataFrame) -> DataFrame:
    """Return row, text_hash, entity and entity_docs, merging entities with identical document sets.

    A merged group has no own_terms, since the terms inside one member co-occur with the others.
    """
    doc_entities_df = scanned_df.select(
        "row", "text_hash", explode("mentions.entity").alias("entity")
    )
    doc_entities_df = stored(doc_entities_df.distinct())
    entity_stats_df = doc_entities_df.groupBy("entity").agg(
        count("*").alias("entity_docs"), bit_xor(xxhash64("row")).alias("documents")
    )
    entity_id = when(count("*") == 1, F.min("entity")).otherwise(col("documents"))
    joined_df = lookup(doc_entities_df, entity_stats_df, ["entity"])
    grouped = joined_df.groupBy("row", "text_hash", "entity_docs", "documents")
    return stored(grouped.agg(entity_id.alias("entity")).drop("documents"))


def _revealing_terms(
    docs: DataFrame, scanned_df: DataFrame, max_disclosure: float, min_support: int
) -> DataFrame:
    """Return term, kind and replacement for terms that exceed ``max_disclosure`` for any entity."""
    doc_terms_df = docs.select(
        explode(array_distinct(_extract_terms(col("text")))).alias("term")
    )
    stem = substring("term", 1, _STEM_LETTERS).alias("stem")
    vocabulary_df = stored(
        doc_terms_df.groupBy("term").agg(count("*").alias("term_docs"))
    ).select("*", stem)
    # A stem's most frequent term gives a lower bound on the stem's document frequency.
    stems_df = vocabulary_df.groupBy("stem").agg(F.max("term_docs").alias("stem_docs"))

    information_content = log(lit(scanned_df.count()) / col("entity_docs"))

    def compute_disclosure(joint_docs: Column, term_docs: Column) -> Column:
        return 1 + try_divide(log(joint_docs / term_docs), information_content)

    terms_df = scanned_df.select(
        "row", explode(_extract_terms(col("text"))).alias("term")
    )
    terms_df = terms_df.groupBy("row", "term").agg(count("*").alias("uses"))
    mentions_df = scanned_df.select("row", inline("mentions"))
    mention_terms_df = mentions_df.select(
        "row", "entity", explode("own_terms").alias("term")
    )
    mention_terms_df = mention_terms_df.groupBy("row", "entity", "term").agg(
        count("*").alias("own_uses")
    )
    # The entity's document frequency is an upper bound on the co-occurrence count.
    may_disclose = (
        compute_disclosure(col("entity_docs"), col("term_docs")) > max_disclosure
    )
    term_stats_df = lookup(terms_df, vocabulary_df.drop("stem"), ["term"], "inner")
    candidates_df = lookup(
        term_stats_df, _entity_documents(scanned_df), ["row"], "inner"
    ).where(may_disclose)
    cooccurrence_df = (
        lookup(candidates_df, mention_terms_df, ["row", "entity", "term"])
        .where(col("uses") > coalesce("own_uses", lit(0)))
        .groupBy("entity", "term", "entity_docs", "term_docs")
        .agg(
            count("*").alias("joint_docs"), count_distinct("text_hash").alias("support")
        )
        .select("*", stem)
    )

    # Assume the worst case: the stem occurs in every document that mentions the entity.
    stem_is_safe = (
        compute_disclosure(col("entity_docs"), col("stem_docs")) <= max_disclosure
    )
    joint_count = col("joint_docs")
    term_count = col("term_docs")
    is_supported = (joint_count == term_count) | (col("support") >= min_support)
    revealing_df = cooccurrence_df.where(
        is_supported & (compute_disclosure(joint_count, term_count) > max_disclosure)
    )
    can_generalise, (generalised, removed) = every(stem_is_safe), TERM_KINDS
    return (
        lookup(revealing_df, stems_df, ["stem"])
        .groupBy("term", "stem")
        .agg(
            when(can_generalise, generalised).otherwise(removed).alias("kind"),
            when(can_generalise, concat("stem", lit("*")))
            .otherwise("[removed]")
            .alias("replacement"),
        )
    )


def _find_term_spans(docs: DataFrame, terms_df: DataFrame) -> DataFrame:
    """Find the spans of revealing terms, computing offsets only for documents that contain one."""
    might_match = might_be_in(terms_df, ["term"])
    text = col("text")
    candidates_df = (
        select_with_key(docs, "text")
        .select(*DOC_KEY, explode(_extract_terms(text)).alias("term"))
        .where(might_match)
    )
    matched_keys_df = stored(
        semi_join(candidates_df, terms_df, ["term"]).select(*DOC_KEY).distinct()
    )

    term_spans = transform(
        find_matches(text, _TERM), lambda match: match.dropFields("before", "after")
    )
    occurrences_df = select_with_key(
        semi_join_documents(docs, matched_keys_df), "text"
    ).select(*DOC_KEY, inline(term_spans))
    occurrences_df = occurrences_df.withColumn("term", lower("value")).where(
        might_match
    )
    span = struct("start", "end", "kind", "replacement")
    matched_df = lookup(occurrences_df, terms_df, ["term"], "inner")
    return matched_df.groupBy(*DOC_KEY).agg(collect_set(span).alias("indirect"))


def _extract_terms(text: Column) -> Column:
    return regexp_extract_all(lower(text), lit(_TERM), 0)
