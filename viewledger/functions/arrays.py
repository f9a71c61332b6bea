"""Column expressions for arrays."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    lit,
    split,
    try_element_at,
    when,
)


def numeric_array_literal(numbers: Sequence[int] | Sequence[float]) -> Column:
    """Return a bigint or double array literal whose expression tree does not grow with length."""
    element_type = "double" if isinstance(numbers[0], float) else "bigint"
    return split(lit(",".join(map(repr, numbers))), ",").cast(f"array<{element_type}>")


def count_at_most(sorted_array: Column, value: Column, max_size: int) -> Column:
    """Count the elements <= ``value`` in an ascending array, using binary search.

    The search runs inside ``F.aggregate``. Unrolling it into projections would be faster, but a
    predicate pushed down through them grows exponentially with the number of steps.
    """
    steps = lit([1 << bit for bit in reversed(range(max(max_size, 1).bit_length()))])

    def advance(position: Column, step: Column) -> Column:
        probe = position + step
        return when(try_element_at(sorted_array, probe) <= value, probe).otherwise(
            position
        )

    return aggregate(steps, lit(0), advance)


def matching_labels(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the labels whose condition is true."""
    return array_compact(
        array(*(when(cond, label) for label, cond in conditions.items()))
    )
