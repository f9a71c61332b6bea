"""Find, list and replace spans of a text with built-in expressions only.

A span is a struct with start and end, counted in code points from zero, the end excluded. Nothing
here rescans the text for each span, so a very long text with very many spans stays cheap.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    array_max,
    array_position,
    call_function,
    coalesce,
    col,
    concat,
    concat_ws,
    get,
    greatest,
    length,
    lit,
    log2,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    when,
)

from viewledger.llm.rows import DOC_KEY, stored, pack_documents
from viewledger.operators.bloom import might_be_in
from viewledger.operators.joins import lookup


def bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once, however often ``use`` refers to it within array functions."""
    return transform(array(value), use)[0]


def prefix_scan(numbers: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Return the running sums or maxima of non-negative integers, by repeated doubling."""

    def double(partial: Column, step: Column) -> Column:
        def with_earlier(own: Column, at: Column) -> Column:
            earlier = get(partial, at - call_function("shiftleft", lit(1), step))
            return combine(own, coalesce(earlier, lit(0)))

        return transform(partial, with_earlier)

    def scan(values: Column) -> Column:
        steps = sequence(lit(0), log2(size(values) + 1).cast("int"))
        return aggregate(steps, values, double)

    return bind(numbers, scan)


def find_matches(text: Column, pattern: str) -> Column:
    """Return the leftmost non-overlapping matches of a Java pattern that never matches nothing.

    Each has start, end, value, and the texts before and after it up to the neighbouring matches.
    """

    def locate(parts: Column) -> Column:
        values, gaps = parts["values"], parts["gaps"]
        advances = transform(values, lambda value, at: length(gaps[at]) + length(value))
        return transform(
            prefix_scan(advances, lambda one, other: one + other),
            lambda end, at: struct(
                (end - length(values[at])).alias("start"),
                end.alias("end"),
                values[at].alias("value"),
                gaps[at].alias("before"),
                gaps[at + 1].alias("after"),
            ),
        )

    found = regexp_extract_all(text, lit(pattern), 0)
    return bind(
        struct(found.alias("values"), split(text, pattern).alias("gaps")), locate
    )


def format_spans(spans: Column, kinds: Sequence[str]) -> Column:
    """Write the spans of some kinds as kind:start:end, by start and then in the order of kinds."""

    def entry(span: Column) -> Column:
        label = concat_ws(":", span["kind"], span["start"], span["end"]).alias("label")
        rank = array_position(lit(list(kinds)), span["kind"]).alias("rank")
        return struct(
            span["start"].alias("start"), rank, span["end"].alias("end"), label
        )

    wanted = F.filter(spans, lambda span: span["kind"].isin(*kinds))
    return concat_ws(",", array_distinct(sort_array(transform(wanted, entry))["label"]))


def replace_spans(text: Column, edits: Column) -> Column:
    """Apply structs of start, end and replacement. Overlapping ones merge into the first."""

    def rewrite(bound: Column) -> Column:
        characters = bound["characters"]
        ordered = bound["ordered"]
        reached = bound["reached"]

        def piece(edit: Column, at: Column) -> Column:
            done = coalesce(get(reached, at - 1), lit(0))
            kept = array_join(F.slice(characters, done + 1, edit["start"] - done), "")
            return when(edit["start"] >= done, concat(kept, edit["replacement"]))

        rest = substr(text, coalesce(array_max(reached), lit(0)) + 1)
        return concat(array_join(transform(ordered, piece), ""), rest)

    parts = struct(
        split(text, "").alias("characters"),
        sort_array(edits).alias("ordered"),
        prefix_scan(sort_array(edits)["end"], greatest).alias("reached"),
    )
    return bind(parts, rewrite)


def apply_edits(docs: DataFrame, report: DataFrame, edits: Column) -> DataFrame:
    """Return all documents, their texts changed by ``edits``, an expression over a keyed report.

    Documents without an edit go straight from the scan to the result.
    """
    plans = report.select(*DOC_KEY, edits.alias("edits")).where(size("edits") > 0)
    plans = stored(plans.dropDuplicates(DOC_KEY))
    rows = pack_documents(docs)
    suspect = might_be_in(plans, DOC_KEY)
    old, planned = col("doc.text"), col("edits")
    text = when(planned.isNull(), old).otherwise(replace_spans(old, planned))
    edited = lookup(rows.where(suspect), plans, DOC_KEY).select(
        col("doc").withField("text", text)
    )
    return rows.where(~suspect).select("doc").union(edited).select("doc.*")
