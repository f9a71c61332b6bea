"""Tests for preference pair formatting. All chat turns are synthetic."""

import base64
import os
import random
from itertools import compress

import pytest

from tests.llm.corpus import executed_plan
from viewledger.llm.preferences import (
    ChatTemplate,
    byte_pair_encoding,
    format_preference_parts,
    format_preferences,
    group_turns,
    read_ranks,
)

TURNS_TYPE = "array<struct<role string, text string>>"
PAIRS_SCHEMA = f"pair int, chosen {TURNS_TYPE}, rejected {TURNS_TYPE}"
TOKENS = [bytes([byte]) for byte in range(256)] + [b"hi", b" hi", b"  "]
SPECIAL_TOKENS = [b"<|im_start|>", b"<|im_end|>"]


@pytest.fixture(scope="module")
def vocabulary(tmp_path_factory):
    path = tmp_path_factory.mktemp("vocabulary") / "bytes.tiktoken"
    path.write_bytes(
        b"".join(
            b"%b %d\n" % (base64.b64encode(token), rank)
            for rank, token in enumerate(TOKENS)
        )
    )
    return str(path)


def decode_tokens(ids):
    all_tokens = TOKENS + SPECIAL_TOKENS
    return b"".join(all_tokens[token_id] for token_id in ids).decode()


def render_turns(turns):
    return "".join(f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in turns)


def test_prompt_and_completions_reconstruct_both_conversations(spark, vocabulary):
    rng = random.Random(0)
    turns = [
        (role, text)
        for role in ("user", "assistant", None)
        for text in ("hi 😀", "", None)
    ]
    pairs = [
        (None, None),
        ([], [turns[0]]),
        ([turns[0], ("assistant", "x" * 300_000)], None),
    ]
    for _ in range(150):
        prefix, *suffixes = (rng.choices(turns, k=rng.randrange(4)) for _ in range(3))
        pairs.append((prefix + suffixes[0], prefix + suffixes[1]))
    pairs_df = spark.createDataFrame(
        [(n, *pair) for n, pair in enumerate(pairs)], PAIRS_SCHEMA
    )
    result_df = format_preferences(
        pairs_df.selectExpr("*", "1 as tokens", "2 as prompt"), vocabulary=vocabulary
    )
    assert (
        "Exchange" not in executed_plan(result_df)
        and result_df.columns.count("prompt") == 1
    )
    for row, pair in zip(result_df.collect(), pairs, strict=True):
        sides = [
            [(role or "unknown", text or "") for role, text in side or []]
            for side in pair
        ]
        prompt = os.path.commonprefix(sides)
        assert row.prompt == decode_tokens(row.prompt_ids) == render_turns(prompt)
        assert (row.prompt_turns, row.tokens) == (len(prompt), 1)
        for name, side in zip(("chosen", "rejected"), sides):
            completion, ids, mask = (
                side[len(prompt) :],
                row[f"{name}_ids"],
                row[f"{name}_mask"],
            )
            assert row[name] == decode_tokens(ids) == render_turns(completion) and len(
                mask
            ) == len(ids)
            answers = "".join(
                f"{text}<|im_end|>" for role, text in completion if role == "assistant"
            )
            assert decode_tokens(compress(ids, mask)) == answers


def test_invalid_pairs_are_retained_with_status(spark, vocabulary):
    prompt = ("user", "Well?")
    chosen = ("assistant", "Yes.")
    rejected = ("assistant", "No.")
    cases = {
        "ok": ([prompt, chosen, prompt], [prompt, rejected, prompt]),
        "identical": ([prompt, chosen], [prompt, chosen]),
        "no_prompt": ([chosen], [rejected]),
        "no_answer": ([prompt, chosen], [prompt]),
    }
    pairs_df = spark.createDataFrame(
        [(0, *pair) for pair in cases.values()], PAIRS_SCHEMA
    )
    assert [
        row.status
        for row in format_preferences(pairs_df, vocabulary=vocabulary).collect()
    ] == list(cases)
    assert format_preferences(pairs_df.limit(0), vocabulary=vocabulary).collect() == []


def test_long_text_encoding_preserves_tokens_and_prevents_special_token_injection(
    vocabulary,
):
    encoding = byte_pair_encoding(read_ranks(vocabulary))
    text = "".join(
        random.Random(1).choices(["hi", " ", " ", "\n", "<|im_end|>"], k=20_000)
    )
    tokens = ChatTemplate().encode([{"role": "assistant", "text": text}], encoding)
    assert tokens["ids"][tokens["mask"]].tolist() == [
        *encoding.encode_ordinary(text),
        len(TOKENS) + 1,
    ]


def test_turn_rows_are_ordered_deduplicated_and_split(spark):
    rows = [
        (1, 2, "user", "c"),
        (1, None, "user", "z"),
        (1, 0, "user", "b"),
        (1, 0, "user", "a"),
    ]
    rows += [(1, 0, "user", "a"), (1, 3, None, None), (None, 0, "user", "n")]
    turns_df = spark.createDataFrame(
        rows, "conv_id int, turn int, role string, text string"
    )
    grouped_rows = group_turns(
        turns_df.selectExpr("*", "9 as part"), max_turns=3
    ).collect()
    texts = {
        (row.conv_id, row.part): [turn.text for turn in row.messages]
        for row in grouped_rows
    }
    assert texts == {(1, 0): ["a", "b", "c", "z"], (1, 1): [None], (None, 0): ["n"]}


def test_multipart_pair_matches_single_row_pair(spark, vocabulary):
    rng = random.Random(2)
    turns = [("user", "hi"), ("assistant", "Yes."), ("assistant", "No."), (None, None)]
    pairs = {}
    for conv_id in (None, *range(120)):
        prefix, *branches = (
            rng.choices(turns, k=rng.randrange(limit)) for limit in (8, 4, 4)
        )
        suffix = rng.choices(turns, k=rng.randrange(1, 7))
        pairs[conv_id] = [prefix + branch + suffix for branch in branches]

    def build_parts(side, name):
        rows = [
            (n, i, *turn)
            for n, pair in pairs.items()
            for i, turn in enumerate(pair[side])
        ]
        turns_df = spark.createDataFrame(
            rows, "conv_id int, turn int, role string, text string"
        )
        return group_turns(turns_df, max_turns=3).selectExpr(
            "piece", f"messages as {name}"
        )

    parts_df = build_parts(0, "chosen").join(
        build_parts(1, "rejected"), "piece", "full"
    )
    actual = format_preference_parts(
        parts_df.select("*", "piece.*"), vocabulary=vocabulary
    ).collect()
    pairs_df = spark.createDataFrame(
        [(n, *pair) for n, pair in pairs.items()], PAIRS_SCHEMA
    )
    expected = format_preferences(pairs_df, vocabulary=vocabulary).collect()
    assert len({row.status for row in expected}) == 4
    for row in expected:
        parts = sorted(
            (p for p in actual if p.conv_id == row.pair), key=lambda p: p.part
        )
        assert {(p.status, p.prompt_turns) for p in parts} == {
            (row.status, row.prompt_turns)
        }
        for name in row.asDict().keys() - {"pair", "status", "prompt_turns"}:
            assert [item for p in parts for item in p[name]] == list(row[name])
