"""Tests that word and n-gram hashes are equal if and only if the words are equal."""

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from viewledger.llm.hashing import (
    CHUNK_BYTES,
    Lists,
    byte_classes,
    iter_text_chunks,
    ngram_hashes,
    word_hashes,
)

TEXTS = st.lists(st.text("aAb é\n!\x00", max_size=60), min_size=1, max_size=5)


@settings(deadline=None, database=None)
@given(TEXTS, st.integers(1, 3))
def test_hashes_map_one_to_one_to_ngrams(texts, n):
    encoded = [text.encode() for text in texts]
    hashes_per_text = ngram_hashes(
        word_hashes(encoded, byte_classes(b" \n", symbols=b"!")), n
    ).split()
    pairs = set()
    for text, hashes in zip(encoded, hashes_per_text, strict=True):
        words = re.findall(rb"!+|[^ \n!]+", text.lower())
        ngrams = [
            tuple(words[start : start + n]) for start in range(len(words) - n + 1)
        ]
        pairs |= set(zip(ngrams, hashes, strict=True))
    assert (
        len(pairs)
        == len({ngram for ngram, _ in pairs})
        == len({value for _, value in pairs})
    )


def test_hash_depends_on_every_byte_of_long_word():
    variants = [b"x" * pos + b"y" + b"x" * (99 - pos) for pos in range(100)]
    assert len(set(word_hashes(variants, byte_classes(b" ")).values)) == 100


def test_chunks_keep_texts_whole_and_in_order():
    texts = ["a", None, "é" * CHUNK_BYTES, "", "b"]
    chunks = list(iter_text_chunks(pa.array(texts)))
    assert len(chunks) == 2 and sum(chunks, []) == [
        (text or "").encode() for text in texts
    ]


def test_distinct_deduplicates_within_each_list_only():
    lists = Lists(np.array([3, 1, 3, 3, 3, 4]), np.array([3, 0, 3])).distinct()
    assert [values.tolist() for values in lists.split()] == [[1, 3], [], [3, 4]]
