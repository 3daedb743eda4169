"""Array expressions shared by several operators. All run in at most linear time in the array length."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    get,
    greatest,
    lit,
    size,
    transform,
    when,
    zip_with,
)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Spark would otherwise recompute it on every lambda call."""
    return transform(array(value), lambda bound: body(bound))[0]


def array_indices(values: Column) -> Column:
    """Return the zero-based indices of an array."""
    return transform(values, lambda _, index: index)


def drop_first(values: Column, by: int) -> Column:
    """Drop the first ``by`` elements of an array."""
    return F.slice(values, by + 1, size(values))


def window_minima(hashes: Column, window: int) -> Column:
    """Return the indices of sliding-window minima (winnowing; Schleimer, Wilkerson and Aiken, SIGMOD 2003).

    Ties go to the rightmost hash. Selection depends only on the window's contents, so two arrays that
    share ``window`` consecutive hashes both select the same hash, at the same offset within that window.
    An array shorter than the window is treated as one window. Indices are zero-based and ascending.
    """

    def winnow(hashes: Column) -> Column:
        def argmin(left: Column, right: Column) -> Column:
            return when(get(hashes, right) <= get(hashes, left), right).otherwise(left)

        def extend_windows(min_indices: Column, step: int) -> Column:
            return let(
                min_indices,
                lambda indices: zip_with(indices, drop_first(indices, step), argmin),
            )

        min_indices, current_size = array_indices(hashes), 1
        while current_size < window:
            step = min(current_size, window - current_size)
            min_indices, current_size = (
                extend_windows(min_indices, step),
                current_size + step,
            )
        return array_distinct(
            F.slice(min_indices, 1, greatest(size(hashes) - (window - 1), lit(1)))
        )

    return let(hashes, winnow)


def count_below(boundaries: Column, num_boundaries: int, value: Column) -> Column:
    """Count the ascending ``boundaries`` that are less than ``value`` using binary search. Returns 0 for null."""
    steps = lit(
        [2**power for power in reversed(range(num_boundaries.bit_length()))]
    ).cast("array<int>")
    return aggregate(
        steps,
        lit(0),
        lambda acc, step: when(
            get(boundaries, acc + step - 1) < value, acc + step
        ).otherwise(acc),
    )
