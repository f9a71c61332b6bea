"""Group near-duplicate documents by an exact Jaccard self-join of their word shingles.

1. Count shingles across the corpus (``shingles``) and compute signatures from each set's
   token-combination prefix (``prefixes``). Most documents are pruned here because too many of
   their shingles are unique to them.
2. Collapse documents with identical sets into one node, so exact duplicates generate no pairs.
3. Verify every node in a signature's posting list against one centre node. This connects a group
   of near-duplicates with a linear rather than quadratic number of comparisons. Repeat with new
   centres as long as each round halves the number of unresolved pairs.
4. Handle the remaining pairs that share a signature but are not yet connected. Each is either
   pruned by a bound or verified, so the groups exactly match an all-pairs comparison.

``near_duplicate_groups`` runs all four steps. ``jaccard_join`` needs every edge, so skips step 3.
"""

import hashlib
import math
from fractions import Fraction
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    arrays_zip,
    ceil,
    coalesce,
    col,
    explode,
    expr,
    greatest,
    inline,
    least,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    pmod,
    sequence,
    shiftleft,
    sort_array,
    struct,
    to_json,
    xxhash64,
)

from viewledger.llm.prefixes import CombinationPrefixes
from viewledger.llm.rows import DOC_KEY, stored, pack_documents
from viewledger.llm.shingles import map_counted_shingles
from viewledger.operators.bloom import might_be_in
from viewledger.operators.components import connected_components
from viewledger.operators.joins import lookup
from viewledger.operators.picks import top_per_group
from viewledger.sources.warehouse import empty_dataframe

SHINGLE_WORDS = 5
MIN_SIMILARITY = 0.8

# Document frequencies above which shingles are indexed in pairs and in triples, respectively.
CLASS_LIMITS = (128, 16_384)

# At or below this many unresolved pairs per posting, trying another centre saves no work.
_SMALL_PAIR_COUNT = 16

# Approximate number of postings per salt bucket on each side of a signature's self-join.
_TILE_SIDE = 1_024

# The Hamming distance of two parity bitmaps is a lower bound on the sets' symmetric difference.
_PARITY_WORDS = 8

_ROOTS_SCHEMA = "node bigint, root bigint"
_POSTING_COLUMNS = ("signature", "node", "size", "max_partner")
_SIGNATURES_SCHEMA = pa.schema(
    {
        "size": pa.int64(),
        "digest": pa.binary(),
        "shared": pa.list_(pa.int64()),
        "unshared": pa.int64(),
        "parity": pa.list_(pa.int64()),
        "signatures": pa.list_(pa.int64()),
        "max_partners": pa.list_(pa.int64()),
    }
)


class JoinResult(NamedTuple):
    """Similarity edges between classes of identical shingle sets, and each document's class."""

    links: DataFrame
    members: DataFrame


def jaccard_join(
    docs: DataFrame,
    threshold: float = MIN_SIMILARITY,
    shingle_words: int = SHINGLE_WORDS,
    class_limits: tuple[int, ...] = CLASS_LIMITS,
) -> JoinResult:
    """Find all document pairs whose shingle sets have a similarity of at least ``threshold``.

    Documents with identical sets form one equivalence class, identified by its smallest doc_id, so
    duplicates are never expanded into pairs. ``links`` has one row per pair of similar classes:
    class_id, other_class_id (the larger id) and similarity. ``members`` has doc_id, text_hash,
    n_shingles, class_id and n_links, the number of other similar rows, including duplicates.

    Cost scales with the number of edges. For deduplication, ``near_duplicate_groups`` is cheaper.

    A null text or a text without words forms a singleton class with no edges. Repeated rows count
    as duplicates. A class id is null only if all its rows have null ids. Texts are never truncated.
    Empty input returns two empty DataFrames, and extra columns are ignored.
    """
    exact_threshold = _to_fraction(threshold)
    doc_signatures = _compute_signatures(
        docs, shingle_words, CombinationPrefixes(exact_threshold, class_limits)
    )
    classes, sets, postings = _build_index(doc_signatures)
    cross_group_postings = stored(
        _find_cross_group_postings(
            postings, empty_dataframe(docs.sparkSession, _ROOTS_SCHEMA), attempt=0
        )
    )
    pairs = _verified(
        _generate_candidate_pairs(cross_group_postings, sets, exact_threshold),
        sets,
        exact_threshold,
    )
    for side in ("one", "other"):
        side_classes = classes.select("node", "class_id", "copies").toDF(
            side, f"{side}_id", f"{side}_copies"
        )
        pairs = lookup(pairs, side_classes, [side])
    ids = sort_array(array("one_id", "other_id"))
    edges = pairs.select(
        ids[0].alias("class_id"), ids[1].alias("other_class_id"), "similarity"
    )

    symmetric_edges = pairs.selectExpr(
        "stack(2, one, other_copies, other, one_copies) as (node, copies)"
    )
    match_counts = symmetric_edges.groupBy("node").agg(
        F.sum("copies").alias("partners")
    )
    candidate_docs = doc_signatures.where(col("digest").isNotNull()).select(
        *DOC_KEY, "size", "digest"
    )
    members = lookup(
        candidate_docs, lookup(classes, match_counts, ["node"]), ["digest"]
    )
    members = members.select(
        *DOC_KEY, "size", "class_id", expr("copies - 1 + nvl(partners, 0)")
    )
    singletons = doc_signatures.where(col("digest").isNull()).select(
        *DOC_KEY, "size", "doc_id", lit(0)
    )
    return JoinResult(
        edges,
        members.union(singletons).toDF(*DOC_KEY, "n_shingles", "class_id", "n_links"),
    )


def near_duplicate_groups(
    docs: DataFrame,
    threshold: float = MIN_SIMILARITY,
    shingle_words: int = SHINGLE_WORDS,
    class_limits: tuple[int, ...] = CLASS_LIMITS,
) -> DataFrame:
    """Assign each document to its connected component in the similarity graph.

    Two documents share an edge if the Jaccard similarity of their shingle sets is at least
    ``threshold``, using exact arithmetic. Returns doc_id, text_hash, n_shingles, component_id (the
    group's smallest doc_id), component_size and is_first, which flags the row with that id.

    A null text or a text without words has no edges. Repeated rows match like any other duplicates
    and share the same is_first value. A null doc_id is first only if its group has no other id.
    Texts are never truncated. Empty input returns no rows, and extra columns are ignored.
    """
    exact_threshold = _to_fraction(threshold)
    doc_signatures = _compute_signatures(
        docs, shingle_words, CombinationPrefixes(exact_threshold, class_limits)
    )
    classes, sets, postings = _build_index(doc_signatures)
    roots = _find_connected_components(postings, sets, exact_threshold)

    candidate_docs = doc_signatures.where(col("digest").isNotNull()).select(
        *DOC_KEY, "size", "digest"
    )
    members = _with_root(lookup(candidate_docs, classes, ["digest"]), roots)
    sort_key = struct(col("doc_id").isNull().alias("nameless"), *DOC_KEY)
    groups = members.groupBy("root").agg(
        F.min(sort_key).alias("first"), F.count("*").alias("count")
    )
    grouped_docs = lookup(members, groups, ["root"]).select(
        *DOC_KEY, "size", "first.doc_id", "count", sort_key == col("first")
    )
    singletons = doc_signatures.where(col("digest").isNull())
    all_docs = grouped_docs.union(
        singletons.select(*DOC_KEY, "size", "doc_id", lit(1), lit(True))
    )
    return all_docs.toDF(
        *DOC_KEY, "n_shingles", "component_id", "component_size", "is_first"
    )


def drop_near_duplicates(docs: DataFrame, groups: DataFrame) -> DataFrame:
    """Keep only the row with the smallest doc_id in each group from ``near_duplicate_groups``."""
    keep_flags = stored(
        groups.where(col("component_size") > 1).select(*DOC_KEY, "is_first").distinct()
    )
    packed_docs = pack_documents(docs)
    maybe_duplicate = might_be_in(keep_flags, DOC_KEY)
    flagged_docs = lookup(packed_docs.where(maybe_duplicate), keep_flags, DOC_KEY)
    singletons = packed_docs.where(~maybe_duplicate).union(
        flagged_docs.where(col("is_first").isNull()).drop("is_first")
    )
    # A group's first row may itself appear more than once in the input.
    representatives = top_per_group(
        flagged_docs.where("is_first"), DOC_KEY, [xxhash64(to_json("doc"))], 1, "copy"
    )
    return singletons.select("doc").union(representatives.select("doc")).select("doc.*")


def _to_fraction(threshold: float) -> Fraction:
    if not 0 < threshold <= 1:
        raise ValueError(
            f"A similarity threshold is above 0 and at most 1, not {threshold}."
        )
    return Fraction(threshold).limit_denominator(1_000_000)


def _compute_signatures(
    docs: DataFrame, shingle_words: int, prefixes: CombinationPrefixes
) -> DataFrame:
    """Assign row ids and compute signatures. Sets that cannot match any other get a null digest.

    Only shingles shared with other documents are kept, since only those can be in an intersection.
    """

    def build_signature_row(shingles: np.ndarray, doc_freqs: np.ndarray) -> dict:
        size = len(shingles)
        shared = shingles[doc_freqs > 1]
        if not size or size - len(shared) > prefixes.slack(size):
            return {"size": size}
        signatures, max_partner_sizes = prefixes.signatures(shingles, doc_freqs)
        num_bits = 64 * _PARITY_WORDS
        bucket_counts = np.bincount(
            (shared >> 32).view(np.int64) % num_bits, minlength=num_bits
        )
        return {
            "size": size,
            "digest": hashlib.blake2b(shingles, digest_size=16).digest(),
            "shared": shared.view(np.int64),
            "unshared": size - len(shared),
            "parity": np.packbits(bucket_counts % 2).view(np.int64),
            "signatures": signatures.view(np.int64),
            "max_partners": max_partner_sizes,
        }

    doc_signatures = map_counted_shingles(
        docs, shingle_words, build_signature_row, _SIGNATURES_SCHEMA
    )
    return stored(doc_signatures.withColumn("row", monotonically_increasing_id()))


def _build_index(doc_signatures: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the equivalence classes, the shingle sets and the postings for one node per class."""
    candidate_docs = doc_signatures.where(col("digest").isNotNull())
    classes = candidate_docs.groupBy("digest").agg(
        F.min("row").alias("node"),
        F.min("doc_id").alias("class_id"),
        F.count("*").alias("copies"),
    )
    classes = stored(classes)
    sets = candidate_docs.select(col("row").alias("node"), *_SIGNATURES_SCHEMA.names)
    return (
        classes,
        sets,
        stored(_build_postings(sets.join(classes, "node", "left_semi"))),
    )


def _build_postings(sets: DataFrame) -> DataFrame:
    """Build an inverted index from signature to node, pruning postings that cannot match by size.

    A signature's centre is the node that has it earliest in its prefix.
    """
    exploded_signatures = inline(arrays_zip("signatures", "max_partners")).alias(
        "signature", "max_partner"
    )
    postings = sets.select("node", "size", exploded_signatures)
    centre_score = shiftleft(expr("(1000 * max_partner) div size"), 32) + F.hash("node")
    signature_stats = postings.groupBy("signature").agg(
        F.count("*").alias("holders"),
        F.min("size").alias("smallest"),
        F.max("max_partner").alias("largest_wanted"),
        max_by("node", centre_score).alias("centre"),
    )
    return (
        lookup(
            postings, signature_stats.where(col("holders") > 1), ["signature"], "inner"
        )
        .where("smallest <= max_partner and size <= largest_wanted")
        .select(*postings.columns, "centre")
    )


def _find_connected_components(
    postings: DataFrame, sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return (node, root) for every node connected to a node with a smaller id."""

    def merge_components(roots: DataFrame, candidates: DataFrame) -> DataFrame:
        edges = _verified(candidates, sets, threshold).drop("similarity")
        return connected_components(roots.union(edges))

    roots, prev_unresolved = empty_dataframe(sets.sparkSession, _ROOTS_SCHEMA), math.inf
    candidates = postings.select("node", "centre")
    for attempt in count():
        roots = merge_components(roots, candidates)
        postings = stored(_find_cross_group_postings(postings, roots, attempt))
        num_postings, num_unresolved = postings.agg(
            F.count("*"), F.sum("outsiders")
        ).first()
        if not num_postings:
            return roots
        if (
            num_unresolved <= _SMALL_PAIR_COUNT * num_postings
            or 2 * num_unresolved > prev_unresolved
        ):
            break
        candidates = postings.where("root != centre").select("node", "centre")
        prev_unresolved = num_unresolved
    return merge_components(roots, _generate_candidate_pairs(postings, sets, threshold))


def _find_cross_group_postings(
    postings: DataFrame, roots: DataFrame, attempt: int
) -> DataFrame:
    """Return the postings of signatures that span multiple groups.

    Adds each node's root and, per signature: largest (its largest group), holders (its posting
    count), outsiders (postings outside that group) and a new centre (a pseudo-random group's root).
    """
    postings_with_root = _with_root(postings.select(*_POSTING_COLUMNS), roots)
    signature_stats = (
        postings_with_root.groupBy("signature", "root")
        .count()
        .groupBy("signature")
        .agg(
            max_by("root", struct("count", "root")).alias("largest"),
            F.sum("count").alias("holders"),
            (F.sum("count") - F.max("count")).cast("double").alias("outsiders"),
            min_by("root", xxhash64("root", lit(attempt))).alias("centre"),
        )
    )
    return lookup(
        postings_with_root,
        signature_stats.where("outsiders > 0"),
        ["signature"],
        "inner",
    )


def _generate_candidate_pairs(
    cross_group_postings: DataFrame, sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Generate candidate pairs of nodes that share a signature but belong to different groups.

    The left side excludes the signature's largest group, so pairs within it are never enumerated.
    Size and parity bitmap filters in the join prune most other pairs before they are materialised.
    """
    postings = lookup(
        cross_group_postings,
        sets.select("node", "unshared", "parity"),
        ["node"],
        "inner",
    )
    left = _salt_and_replicate(
        postings.where("root != largest"), "outsiders", "holders"
    ).alias("one")
    right = _salt_and_replicate(postings, "holders", "outsiders").alias("other")
    min_symmetric_diff = expr("one.unshared + other.unshared") + sum(
        expr(f"bit_count(one.parity[{word_idx}] ^ other.parity[{word_idx}])")
        for word_idx in range(_PARITY_WORDS)
    )
    numerator, denominator = threshold.as_integer_ratio()
    join_conditions = [
        expr("one.signature = other.signature"),
        expr("one.strip = other.facing and one.facing = other.strip"),
        expr("other.root = other.largest or one.root < other.root"),
        expr("one.size <= other.max_partner and other.size <= one.max_partner"),
        min_symmetric_diff * (denominator + numerator)
        <= expr("one.size + other.size") * (denominator - numerator),
    ]
    return left.join(right, join_conditions).select("one.node", "other.node")


def _salt_and_replicate(
    side: DataFrame, count_col: str, other_count_col: str
) -> DataFrame:
    """Salt one side of the signature join and replicate it for every salt on the other side.

    Adaptive query execution would not split this join: it detects skew by size in bytes, and a few
    megabytes of postings can produce billions of pairs.
    """
    num_salts, num_other_salts = (
        ceil(col(name) / _TILE_SIDE) for name in (count_col, other_count_col)
    )
    salt = pmod(xxhash64("node"), num_salts).alias("strip")
    return side.select(
        "*", salt, explode(sequence(lit(0), num_other_salts - 1)).alias("facing")
    )


def _verified(candidates: DataFrame, sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return (one, other, similarity) for the candidate pairs that meet the Jaccard threshold."""
    edges = candidates.toDF("one", "other").where("one != other")
    pairs = edges.select(least(*edges.columns), greatest(*edges.columns)).toDF(
        *edges.columns
    )
    joined = pairs = stored(pairs.distinct())
    for side in pairs.columns:
        side_sets = sets.select("node", "size", "shared").toDF(
            side, f"{side}_size", f"{side}_shared"
        )
        joined = lookup(
            joined, side_sets.where(might_be_in(pairs, [side])), [side], "inner"
        )
    overlap = F.size(array_intersect("one_shared", "other_shared")).cast("bigint")
    size_sum = expr("one_size + other_size").alias("sizes")
    # Materialise before filtering to avoid computing the intersection twice.
    pair_stats = stored(
        joined.select(*pairs.columns, overlap.alias("common"), size_sum)
    )
    numerator, denominator = threshold.as_integer_ratio()
    matches = pair_stats.where(
        col("common") * (numerator + denominator) >= col("sizes") * numerator
    )
    return matches.select(
        *pairs.columns, expr("common / (sizes - common)").alias("similarity")
    )


def _with_root(df: DataFrame, roots: DataFrame) -> DataFrame:
    return lookup(df, roots, ["node"]).withColumn("root", coalesce("root", "node"))
