"""Format pairs of chosen and rejected conversations for preference training.

A pair usually consists of two full conversations with a common prefix. Trainers expect that prefix
once, as the prompt, plus the two completions with their loss masks. The masks cover only assistant
tokens and exclude role headers and turns from other roles.
"""

import base64
import os
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_contains,
    array_join,
    array_position,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    concat,
    floor,
    greatest,
    lit,
    size,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)
from pyspark.sql.pandas.types import from_arrow_type

DEFAULT_VOCABULARY = "byte_bpe_50k.tiktoken"

# Pre-tokenisation pattern expected by byte-level BPE vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# BPE merging is quadratic in the length of an unbroken run, so long texts are encoded in chunks.
# Chunks end before a space that follows a word, which is also a pre-tokenisation boundary.
_TEXT_CHUNK_PATTERN = re.compile(r".{1,4096}(?:\Z|(?<=\S)(?= ))|.{4096}", re.DOTALL)

_SIDES = ("chosen", "rejected")
_TOKENS_TYPE = pa.struct({"ids": pa.list_(pa.int32()), "mask": pa.list_(pa.bool_())})


@dataclass(frozen=True)
class ChatTemplate:
    """Format each turn as ``start``, role, newline, text, ``end`` and a trailing newline.

    The two markers are special tokens with ids following the vocabulary. Marker strings inside a
    message are encoded as ordinary text, so a message cannot inject a turn into the token ids.
    """

    start: str = "<|im_start|>"
    end: str = "<|im_end|>"
    trained_role: str = "assistant"
    unknown_role: str = "unknown"

    def render(self, turns: Column) -> Column:
        """Render an array of turns as a single string."""

        def render_turn(turn: Column) -> Column:
            suffix = lit(f"{self.end}\n")
            return concat(
                lit(self.start), turn["role"], lit("\n"), turn["text"], suffix
            )

        return array_join(transform(turns, render_turn), "")

    def encode(self, turns: Sequence[dict], encoding: tiktoken.Encoding) -> dict:
        """Return token ids and a loss mask covering the trained role's text and end markers."""
        start_id = encoding.n_vocab
        end_id = encoding.n_vocab + 1
        newline_ids = _ids("\n", encoding)
        ids, mask = [], []
        for turn in turns:
            header = [start_id, *_ids(turn["role"], encoding), *newline_ids]
            body = [*_ids(turn["text"], encoding), end_id]
            ids += header + body + newline_ids
            is_trained = turn["role"] == self.trained_role
            mask += (
                [False] * len(header)
                + [is_trained] * len(body)
                + [False] * len(newline_ids)
            )
        return {"ids": np.array(ids, np.int32), "mask": np.array(mask, bool)}


def group_turns(turns: DataFrame, max_turns: int = 1_024) -> DataFrame:
    """Group (conv_id, turn, role, text) rows into conv_id, part and a messages array.

    Turns are zero-indexed. Conversations longer than ``max_turns`` are split into parts, so a whole
    conversation need not fit in one task. Rows are deduplicated, distinct rows with the same turn
    number are sorted by role and text, and turns with a null number come last in part 0.

    ``format_preference_parts`` treats all parts as one conversation. The additional piece column is
    a (conv_id, part) struct: as a join key, it matches null ids and avoids reshuffling the text.
    """
    part = coalesce(floor(col("turn") / max_turns), lit(0)).alias("part")
    sortable_turn = struct(col("turn").isNull(), "turn", "role", "text")
    messages = transform(
        sort_array(collect_set(sortable_turn)),
        lambda turn: struct(turn["role"].alias("role"), turn["text"].alias("text")),
    )
    grouped = turns.withColumn("piece", struct("conv_id", part)).groupBy("piece")
    return grouped.agg(messages.alias("messages")).select(
        "piece.*", "messages", "piece"
    )


def format_preferences(
    pairs: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    vocabulary: str | None = None,
) -> DataFrame:
    """Split each pair at its first differing turn, then render and tokenise the three segments.

    ``pairs`` has chosen and rejected columns, both arrays of (role, text) structs. ``vocabulary``
    is the path to a tiktoken rank file and defaults to one in TOKENIZER_DIR. All rows and other
    columns are preserved. The following columns are added or replaced without a shuffle:

    * prompt_turns, and the rendered prompt, chosen and rejected;
    * prompt_ids, chosen_ids and rejected_ids, with chosen_mask and rejected_mask;
    * status: identical, no_prompt (the first turns differ), no_answer (a completion has no turn
      from the trained role) or otherwise ok.

    Null conversations and texts are treated as empty, and null roles as the template's unknown
    role. Texts are not truncated, duplicate pairs are preserved, and empty input returns no rows.
    """
    prefix_df = _with_shared_prefix(pairs, template)
    has_answer = [_has_answer(_completion(side), template) for side in _SIDES]
    status = _pair_status(_sides_differ(), col("shared"), has_answer[0] & has_answer[1])
    status_df = prefix_df.withColumns({"status": status, "prompt_turns": col("shared")})
    return _format_pairs(status_df, pairs.columns, template, vocabulary)


def format_preference_parts(
    parts: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    vocabulary: str | None = None,
) -> DataFrame:
    """Format multi-part pairs like ``format_preferences``, with one row per part.

    ``parts`` has the piece column from ``group_turns`` and the chosen and rejected arrays, both
    chunked at the same turn numbers. Each pair is split once, at the first differing turn across
    all parts, and status and prompt_turns describe the whole pair. Concatenating its rows in part
    order gives the full prompt, completions, ids and masks. The piece column is dropped.
    """
    prefix_df = _with_shared_prefix(parts, template, "piece")
    part = col("piece.part")
    prefix_length = col("shared")
    summary_df = prefix_df.select(
        "piece",
        "shared",
        _sides_differ().alias("differs"),
        *(
            _has_answer(col(side), template).alias(f"{side}_anywhere")
            for side in _SIDES
        ),
        *(
            _has_answer(_completion(side), template).alias(f"{side}_after")
            for side in _SIDES
        ),
    )
    pair_window = Window.partitionBy("piece.conv_id")
    split_part = col("fork")
    summary_df = summary_df.withColumn(
        "fork", F.min(when(col("differs"), part)).over(pair_window)
    )
    part_prompt_turns = when(part > split_part, 0).otherwise(prefix_length)

    def has_answer(side: str) -> Column:
        part_has_answer = when(part > split_part, col(f"{side}_anywhere")).otherwise(
            col(f"{side}_after")
        )
        return F.max(part_has_answer).over(pair_window)

    prompt_turns = F.sum(part_prompt_turns).over(pair_window).cast("int")
    status = _pair_status(
        split_part.isNotNull(),
        prompt_turns,
        has_answer("chosen") & has_answer("rejected"),
    )
    splits_df = summary_df.select(
        "piece",
        status.alias("status"),
        prompt_turns.alias("prompt_turns"),
        part_prompt_turns.alias("shared"),
    )
    status_df = prefix_df.drop("shared").join(splits_df, "piece")
    return _format_pairs(status_df, parts.drop("piece").columns, template, vocabulary)


def _with_shared_prefix(
    pairs: DataFrame, template: ChatTemplate, *keys: str
) -> DataFrame:
    """Return pair (all columns), both sides with nulls filled, and shared (common prefix length)."""

    def normalise_side(side: str) -> Column:
        def fill_nulls(turn: Column) -> Column:
            role = coalesce(turn["role"], lit(template.unknown_role))
            return struct(
                role.alias("role"), coalesce(turn["text"], lit("")).alias("text")
            )

        return coalesce(transform(side, fill_nulls), array()).alias(side)

    normalised_df = pairs.select(
        *keys, struct("*").alias("pair"), *map(normalise_side, _SIDES)
    )
    turns_equal = zip_with(
        *_SIDES, lambda chosen, rejected: chosen.eqNullSafe(rejected)
    )
    prefix_length = (
        array_position(array_append(turns_equal, False), False).cast("int") - 1
    )
    return normalised_df.withColumn("shared", prefix_length)


def _completion(side: str) -> Column:
    return F.slice(side, col("shared") + 1, size(side))


def _sides_differ() -> Column:
    return greatest(*map(size, _SIDES)) > col("shared")


def _has_answer(turns: Column, template: ChatTemplate) -> Column:
    return array_contains(turns["role"], template.trained_role)


def _pair_status(
    sides_differ: Column, prompt_turns: Column, both_answered: Column
) -> Column:
    return (
        when(~sides_differ, "identical")
        .when(prompt_turns == 0, "no_prompt")
        .when(~both_answered, "no_answer")
        .otherwise("ok")
    )


def _format_pairs(
    pairs: DataFrame,
    columns: Sequence[str],
    template: ChatTemplate,
    vocabulary: str | None,
) -> DataFrame:
    """Split after the common prefix, then render and tokenise the prompt and completions."""
    segments = ("prompt", *_SIDES)
    new_cols = {name: col(name) for name in ("status", "prompt_turns")}
    segments_df = pairs.select(
        "pair",
        *new_cols,
        F.slice("chosen", 1, col("shared")).alias("prompt"),
        *(_completion(side).alias(side) for side in _SIDES),
    )
    new_cols |= {name: template.render(col(name)) for name in segments}
    new_cols |= {f"{name}_ids": col(f"tokens.{name}.ids") for name in segments}
    new_cols |= {f"{name}_mask": col(f"tokens.{name}.mask") for name in segments[1:]}
    passthrough_cols = (
        col("pair")[name].alias(name)
        for name in columns
        if name.lower() not in new_cols
    )
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    encoded_df = segments_df.withColumn(
        "tokens", _tokenise_turns(segments, template, read_ranks(path))
    )
    return encoded_df.select(
        *passthrough_cols, *(new_cols[name].alias(name) for name in new_cols)
    )


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a tiktoken rank file. The file is only needed on the driver."""
    with open(path, "rb") as rank_file:
        return {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, rank_file)
        }


def byte_pair_encoding(ranks: dict[bytes, int]) -> tiktoken.Encoding:
    """Build a BPE tokeniser from merge ranks."""
    return tiktoken.Encoding(
        "chat", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def _tokenise_turns(
    columns: Sequence[str], template: ChatTemplate, ranks: dict[bytes, int]
) -> Column:
    """Return a struct with the token ids and loss mask for each column of turns."""

    @arrow_udf(from_arrow_type(pa.struct(dict.fromkeys(columns, _TOKENS_TYPE))))
    def tokenise_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoding = byte_pair_encoding(ranks)
        for batch in batches:
            encoded = [
                pa.array(
                    [template.encode(turns.as_py(), encoding) for turns in field],
                    _TOKENS_TYPE,
                )
                for field in batch.flatten()
            ]
            yield pa.StructArray.from_arrays(encoded, columns)

    return tokenise_batches(struct(*columns))


def _ids(text: str, encoding: tiktoken.Encoding) -> list[int]:
    ids = []
    for chunk in _TEXT_CHUNK_PATTERN.findall(text):
        ids += encoding.encode_ordinary(chunk)
    return ids
