"""Prefix filtering with token combinations: any two similar sets share at least one signature.

The scheme follows Wang et al., "Local Similarity Search for Unstructured Text" (2016). Tokens are
sorted by ascending frequency and divided into frequency classes. A rare token is a signature by
itself. Frequent tokens would produce too many false positives, so the second class is indexed by
token pairs, the third by triples, and so on. To limit the number of combinations, frequent classes
are partitioned into cells of a few tokens, and tokens are combined only within a cell.

Two sets can share k - 1 tokens of a cell without sharing a k-token signature, so the first k - 1
tokens of each cell imply no mismatch. Each subsequent token implies one more token missing from
the other set, provided no signature up to that point is shared. The prefix is extended until the
number of missing tokens exceeds what the threshold allows.
"""

import math
from dataclasses import dataclass
from fractions import Fraction

import numpy as np

from viewledger.llm.hashing import MULTIPLIER, positions_within_lists, run_starts

_TOKENS_PER_CELL = 4


@dataclass(frozen=True)
class CombinationPrefixes:
    """Prefix signature generator for a Jaccard ``threshold``.

    A token whose frequency across sets exceeds the n-th of ``class_limits`` is combined with n
    other tokens. The limits affect only the number of candidates, not which pairs are found.
    """

    threshold: Fraction
    class_limits: tuple[int, ...]

    def slack(self, size: int) -> int:
        """Return how many tokens of a set of this size can be missing from a similar set."""
        return size - math.ceil(self.threshold * size)

    def signatures(
        self, tokens: np.ndarray, counts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a set's distinct signatures and the maximum candidate set size for each.

        A larger set cannot meet the threshold if that signature is the first one they share.
        Tokens unique to this set count as missing but generate no signature.
        """
        size = len(tokens)
        slack = self.slack(len(tokens))
        is_shared = counts > 1
        tokens = tokens[is_shared]
        counts = counts[is_shared].astype(np.int64)
        remaining_slack = slack - (size - len(tokens))
        arity = 1 + np.searchsorted(self.class_limits, counts)
        prefixes = []
        # The cell count grows with set size, so also use the partitionings of smaller candidates.
        for size_bits in range((size - slack).bit_length(), size.bit_length() + 1):
            bucket = tokens % max((1 << size_bits - 1) // _TOKENS_PER_CELL, 1)
            frequency_band = arity << 48 | np.frexp(counts)[1].astype(np.int64) << 40
            cells = np.where(arity == 1, counts, frequency_band | bucket.view(np.int64))
            prefixes.append(_prefix_signatures(tokens, cells, arity, remaining_slack))
        # Similar sets can fail to share a combination only if both have cells too sparse to
        # complete a prefix. Add the standard single-token prefix as a fallback for such sets.
        if any(
            missing_counts.max(initial=-1) < remaining_slack
            for _, missing_counts in prefixes
        ):
            prefixes.append(
                _prefix_signatures(tokens, counts, np.ones_like(arity), remaining_slack)
            )

        signatures, missing_counts = map(np.concatenate, zip(*prefixes))
        order = np.lexsort((missing_counts, signatures))
        first_idx = order[run_starts(signatures[order])]
        max_overlap, (numerator, denominator) = (
            len(tokens) - missing_counts[first_idx],
            self.threshold.as_integer_ratio(),
        )
        return (
            signatures[first_idx],
            max_overlap * (numerator + denominator) // numerator - size,
        )


def _prefix_signatures(
    tokens: np.ndarray, cells: np.ndarray, arity: np.ndarray, remaining_slack: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the prefix signatures and each one's missing token count if no earlier one matches."""
    order = np.lexsort((tokens, cells))
    tokens = tokens[order]
    cells = cells[order]
    arity = arity[order]
    rank_in_cell = np.arange(len(cells)) - np.searchsorted(cells, cells)
    ends_signature = rank_in_cell >= arity - 1
    missing_counts = np.cumsum(ends_signature) - 1
    last_idx = first_idx = np.flatnonzero(
        ends_signature & (missing_counts <= remaining_slack)
    )
    signatures = tokens[last_idx]
    for length in range(1, arity[last_idx].max(initial=1)):
        fanout = np.where(arity[last_idx] > length, rank_in_cell[first_idx], 1)
        signatures, last_idx, first_idx = (
            np.repeat(array, fanout) for array in (signatures, last_idx, first_idx)
        )
        is_partial = arity[last_idx] > length
        first_idx = first_idx - is_partial * (positions_within_lists(fanout) + 1)
        signatures = np.where(
            is_partial, signatures * MULTIPLIER + tokens[first_idx], signatures
        )
    return signatures, missing_counts[last_idx]
