"""Order MinHash: document fingerprints whose similarity reflects edit distance.

The method is from Marçais et al., "Locality-sensitive hashing for the edit distance" (2019). Plain
MinHash treats a text as a set, so it ignores repetition and reordering. Here each k-mer is paired
with its occurrence number, making repeats distinct elements. Each fingerprint slot applies its own
random permutation to these elements, selects the smallest few, sorts them by position in the text
and hashes the resulting tuple.

To hash each element once instead of once per slot, each element is assigned to one slot, where it
takes priority. A slot ranks the other elements only if it was assigned too few, as in short texts.
"""

import operator
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, lit, size, substring

from viewledger.llm.hashing import (
    MULTIPLIER,
    Lists,
    iter_text_chunks,
    mix64,
    run_starts,
)

_SLOT_BYTES = 4
_HIGH_32_MASK = np.uint64(0xFFFFFFFF << 32)
_UNRANKED = np.iinfo(np.uint64).max
_INVALID_UTF8_BYTE = b"\xff"

# Approximate number of extra candidates per slot, beyond those required, kept in the first pass.
_SPARE_ELEMENTS = 10


@dataclass(frozen=True)
class OrderMinHash:
    """Fingerprint scheme with ``slots`` hashes, each over ``picks`` k-mers of ``k`` UTF-8 bytes."""

    k: int = 8
    picks: int = 2
    slots: int = 64

    def __post_init__(self):
        if not 1 <= self.k <= 8:
            raise ValueError(
                f"A k-mer is read as one 64-bit word, so k cannot be {self.k}."
            )

    def fingerprint(self, text: Column | str = "text") -> Column:
        """Return the binary fingerprint of a text column, with four bytes per slot."""

        @arrow_udf("binary")
        def order_min_hash(texts: pa.Array) -> pa.Array:
            return pa.concat_arrays(
                [pa.array(self.of_texts(chunk)) for chunk in iter_text_chunks(texts)]
            )

        return order_min_hash(text)

    def likeness(self, left: Column | str, right: Column | str) -> Column:
        """Return the fraction of matching slots between two fingerprints (1 for identical texts)."""

        def slot_matches(offset: Column) -> Column:
            slots = (substring(side, offset, _SLOT_BYTES) for side in (left, right))
            return operator.eq(*slots)

        slot_offsets = lit(list(range(1, self.slots * _SLOT_BYTES, _SLOT_BYTES)))
        return size(F.filter(slot_offsets, slot_matches)) / self.slots

    def of_texts(self, texts: Sequence[bytes]) -> list[bytes]:
        """Fingerprint a batch of UTF-8 texts, padding any with fewer than ``picks`` k-mers."""
        kmers = self._kmers(texts)
        selected = self._smallest(*_hash_kmer_occurrences(kmers))
        slot_hashes = np.zeros(selected.shape[1:], np.uint64)
        for positions in np.sort(selected, axis=0):
            slot_hashes = mix64(slot_hashes ^ kmers.values[positions])
        return [slots.tobytes() for slots in slot_hashes.astype(f">u{_SLOT_BYTES}")]

    def _kmers(self, texts: Sequence[bytes]) -> Lists:
        counts = [max(len(text) - self.k + 1, self.picks) for text in texts]
        words = [
            np.ndarray(
                count, "<u8", text.ljust(count + 7, _INVALID_UTF8_BYTE), strides=(1,)
            )
            for text, count in zip(texts, counts)
        ]
        values = np.concatenate(words)
        values &= (1 << 8 * self.k) - 1
        return Lists(values, np.array(counts))

    def _smallest(self, elements: Lists, positions: np.ndarray) -> np.ndarray:
        """Return the positions of each slot's smallest elements, shaped (picks, texts, slots)."""
        sample_rate = np.minimum(
            (self.picks + _SPARE_ELEMENTS) * self.slots / elements.sizes, 1
        )
        thresholds = np.repeat(
            (sample_rate * 0xFFFFFFFF).astype(np.uint32), elements.sizes
        )
        candidates = np.flatnonzero(elements.values <= thresholds)
        starts = elements.starts()
        counts = np.diff(np.searchsorted(candidates, starts), append=len(candidates))
        slot_ids = (
            Lists(candidates, counts).owners() * self.slots
            + elements.values[candidates] % self.slots
        )
        sort_keys = (
            elements.values[candidates].astype(np.uint64) << 32 | positions[candidates]
        )
        selected = np.full((self.picks, len(starts), self.slots), _UNRANKED, np.uint64)
        for slot_minima in selected.reshape(self.picks, -1):
            np.minimum.at(slot_minima, slot_ids, sort_keys)
            sort_keys[sort_keys == slot_minima[slot_ids]] = _UNRANKED

        unfilled = selected[-1] == _UNRANKED
        for doc_index in np.flatnonzero(unfilled.any(axis=1)):
            doc_slice = slice(
                starts[doc_index], starts[doc_index] + elements.sizes[doc_index]
            )
            values = elements.values[doc_slice]
            slots = np.flatnonzero(unfilled[doc_index])[:, None]
            fallback_ranks = _fmix32(values ^ mix64(slots).astype(np.uint32)) | 1 << 31
            ranks = np.where(
                values % self.slots == slots, values >> 1, fallback_ranks
            ).astype(np.uint64)
            smallest_keys = np.sort(ranks << 32 | positions[doc_slice], axis=1)[
                :, : self.picks
            ]
            selected[:, doc_index, slots.ravel()] = smallest_keys.T
        return selected.astype(np.uint32)


def with_fingerprints(
    docs: DataFrame, scheme: OrderMinHash = OrderMinHash()
) -> DataFrame:
    """Add or replace the binary fingerprint column, which depends only on the full text.

    Identical texts and duplicate rows get the same fingerprint. Null text is treated as empty.
    """
    return docs.withColumn("fingerprint", scheme.fingerprint())


def _hash_kmer_occurrences(kmers: Lists) -> tuple[Lists, np.ndarray]:
    """Return the 32-bit hash and position of each (k-mer, occurrence number) pair."""
    indices = np.arange(len(kmers.values), dtype=np.uint32)
    # Pack the position into the low 32 bits so one sort groups each k-mer's occurrences in order.
    sort_keys = kmers.values * MULTIPLIER
    sort_keys &= _HIGH_32_MASK
    sort_keys |= indices
    for doc_sort_keys in Lists(sort_keys, kmers.sizes).split():
        doc_sort_keys.sort()
    positions, kmer_hashes = (
        sort_keys.astype("<u8", copy=False).view("<u4").reshape(-1, 2).T
    )
    is_first = run_starts(kmer_hashes)
    is_first[kmers.starts()] = True
    occurrences = indices - np.maximum.accumulate(indices * is_first)
    return (
        Lists(_fmix32(occurrences * 0x9E3779B9 + kmer_hashes), kmers.sizes),
        positions,
    )


def _fmix32(values: np.ndarray) -> np.ndarray:
    """Mix 32-bit integers in place using the MurmurHash3 finaliser."""
    values ^= values >> 16
    values *= 0x85EBCA6B
    values ^= values >> 13
    values *= 0xC2B2AE35
    values ^= values >> 16
    return values
