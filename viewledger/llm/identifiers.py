"""Detect PII with regular expressions: e-mail addresses, IP addresses, card and phone numbers.

The patterns use possessive quantifiers and match only at the start of a run of their characters.
They find the same matches as the naive patterns, but in linear time and without recursion on any
input.
"""

import re
from collections.abc import Callable, Iterable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    forall,
    isnotnull,
    length,
    lit,
    lower,
    regexp_replace,
    reverse,
    split,
    transform,
    translate,
    when,
)

_IPV4_OCTET = "0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"


class Identifier(NamedTuple):
    """A detection rule for one type of sensitive entity.

    ``hint`` is a cheaper prefilter regex that matches any text that ``pattern`` matches.
    ``is_valid`` validates a match. Matches with equal ``normalised`` values are the same entity.
    """

    kind: str
    pattern: str
    hint: str
    is_valid: Callable[[Column], Column] = isnotnull
    normalised: Callable[[Column], Column] = lower


def named_entities(kind: str, terms: Iterable[str]) -> Identifier:
    """Build a case-insensitive ``Identifier`` for the given words or phrases, such as diagnoses."""
    pattern = (
        r"(?iu)(?<![\p{L}\p{N}])(?:"
        + "|".join(map(re.escape, terms))
        + r")(?![\p{L}\p{N}])"
    )
    return Identifier(kind, pattern, hint=pattern)


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]+", "")


def _is_ip_address(value: Column) -> Column:
    return forall(split(value, r"\."), lambda octet: octet.rlike(f"^{_IPV4_OCTET}$"))


def _is_card_number(value: Column) -> Column:
    def to_luhn_value(digit: Column, index: Column) -> Column:
        doubled = translate(digit, "0123456789", "0246813579")
        return when(index % 2 == 1, doubled).otherwise(digit).cast("int")

    luhn_values = transform(split(reverse(_extract_digits(value)), ""), to_luhn_value)
    checksum = aggregate(luhn_values, lit(0), lambda acc, x: acc + x)
    return length(_extract_digits(value)).between(12, 19) & (checksum % 10 == 0)


def _is_phone_number(value: Column) -> Column:
    return length(_extract_digits(value)).between(9, 15)


IDENTIFIERS = (
    Identifier(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        hint="@",
    ),
    Identifier(
        "ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", r"[0-9]\.[0-9]", _is_ip_address
    ),
    Identifier(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        r"[0-9][ 0-9-]{11}",
        _is_card_number,
        _extract_digits,
    ),
    Identifier(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        r"\+[0-9]",
        _is_phone_number,
        _extract_digits,
    ),
)
