"""Convert batches of texts to arrays of word and n-gram hashes within a Spark task.

Hashes are 64-bit and deterministic across machines. Operators treat equal hashes as equal words.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# Sized so that a chunk's intermediate arrays fit in the CPU cache.
CHUNK_BYTES = 1 << 18

MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


class Lists(NamedTuple):
    """A ragged array with one list per text, stored as flattened values and list sizes."""

    values: np.ndarray
    sizes: np.ndarray

    @classmethod
    def from_arrow(cls, lists: pa.Array | pa.ChunkedArray) -> "Lists":
        """Build from an Arrow column of numeric lists. The column must not contain nulls."""
        array = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
        return cls(
            array.flatten().to_numpy(),
            array.value_lengths().to_numpy().astype(np.int64),
        )

    def to_arrow(self) -> pa.Array:
        """Convert to Arrow, reinterpreting unsigned values (unsupported by Spark) as signed."""
        values = self.values
        if isinstance(values, np.ndarray) and values.dtype.kind == "u":
            values = values.view(f"i{values.itemsize}")
        return pa.ListArray.from_arrays(np.append(0, np.cumsum(self.sizes)), values)

    def starts(self) -> np.ndarray:
        """Return the start offset of each list in the flattened values."""
        return np.cumsum(self.sizes) - self.sizes

    def owners(self) -> np.ndarray:
        """Return the parent list index of each value."""
        return np.repeat(np.arange(len(self.sizes)), self.sizes)

    def split(self) -> list[np.ndarray]:
        """Split the flattened values into one array per list."""
        return [
            self.values[start : start + size]
            for start, size in zip(self.starts(), self.sizes)
        ]

    def where(self, mask: np.ndarray) -> "Lists":
        """Filter the values with a boolean mask."""
        offsets = np.append(0, np.cumsum(mask))
        return Lists(
            self.values[mask], np.diff(offsets[np.append(0, np.cumsum(self.sizes))])
        )

    def distinct(self) -> "Lists":
        """Sort and deduplicate each list."""
        sorted_lists = Lists(self.values.copy(), self.sizes)
        for values in sorted_lists.split():
            values.sort()
        is_first = run_starts(sorted_lists.values)
        is_first[self.starts()[self.sizes > 0]] = True
        return sorted_lists.where(is_first)


def positions_within_lists(sizes: np.ndarray) -> np.ndarray:
    """Return each value's zero-based index within its list: sizes 2, 3 give 0, 1, 0, 1, 2."""
    return np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the first element in each run of equal values."""
    is_first = np.ones(len(values), bool)
    is_first[1:] = values[1:] != values[:-1]
    return is_first


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective bit mixer, to 64-bit integers."""
    mixed = values.astype(np.uint64)
    mixed += MULTIPLIER
    mixed ^= mixed >> 30
    mixed *= 0xBF58476D1CE4E5B9
    mixed ^= mixed >> 27
    mixed *= 0x94D049BB133111EB
    mixed ^= mixed >> 31
    return mixed


def iter_text_chunks(texts: pa.Array | pa.ChunkedArray) -> Iterator[list[bytes]]:
    """Yield whole UTF-8 texts in order, in chunks of about CHUNK_BYTES. Nulls become empty."""
    chunk, chunk_bytes = [], 0
    for text in texts.cast(pa.large_binary()):
        chunk.append(text.as_py() or b"")
        chunk_bytes += len(chunk[-1]) + 1
        if chunk_bytes >= CHUNK_BYTES:
            yield chunk
            chunk, chunk_bytes = [], 0
    if chunk:
        yield chunk


def byte_classes(separators: bytes, symbols: bytes = b"") -> bytes:
    """Build the byte class lookup table that ``word_hashes`` uses to tokenise texts.

    A word is a run of symbols, or a run of bytes that are neither symbols nor separators.
    """
    return bytes(
        0 if byte in separators else 2 if byte in symbols else 1 for byte in range(256)
    )


def word_hashes(
    texts: Sequence[bytes], class_table: bytes, lower_case: bool = True
) -> Lists:
    """Hash the words of each text. A space must be a separator; only A to Z are lower-cased."""
    buffer = b" ".join([b"", *texts, b" " * 8])
    buffer = buffer.lower() if lower_case else buffer
    classes = np.frombuffer(buffer.translate(class_table), np.uint8)
    boundaries = np.flatnonzero(classes[1:] != classes[:-1]) + 1
    start_idx = np.flatnonzero(classes[boundaries])
    starts = boundaries[start_idx]
    lengths = boundaries[start_idx + 1] - boundaries[start_idx]

    uint64_view = np.ndarray(len(buffer) - 7, "<u8", buffer, strides=(1,))
    hashes = mix64(uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
    long_words = np.flatnonzero(lengths > 8)
    extra_blocks = (lengths[long_words] - 1) // 8
    word_idx = np.repeat(long_words, extra_blocks)
    offsets = 8 * positions_within_lists(extra_blocks) + 8
    blocks = (
        uint64_view[starts[word_idx] + offsets]
        & _LOW_BYTE_MASKS[(lengths[word_idx] - offsets).clip(0, 8)]
    )
    np.add.at(hashes, word_idx, mix64(blocks ^ mix64(offsets)))

    text_ends = np.cumsum([0, *(len(text) + 1 for text in texts)])
    return Lists(
        mix64(hashes + lengths.view(np.uint64)),
        np.diff(np.searchsorted(starts, text_ends)),
    )


def sliding_hashes(values: np.ndarray, n: int) -> np.ndarray:
    """Hash each sliding window of ``n`` values in an unsigned integer array."""
    num_windows = max(len(values) - n + 1, 0)
    hashes = np.full(num_windows, n, np.uint64)
    for offset in range(n):
        hashes *= MULTIPLIER
        hashes += values[offset : offset + num_windows]
    return mix64(hashes)


def ngram_hashes(words: Lists, n: int) -> Lists:
    """Hash the n-grams of each list, in order. Lists shorter than ``n`` produce no n-grams."""
    sizes = np.maximum(words.sizes - n + 1, 0)
    ngram_starts = np.repeat(words.starts(), sizes) + positions_within_lists(sizes)
    return Lists(sliding_hashes(words.values, n)[ngram_starts], sizes)
