"""Column expressions for floating-point vectors. All arithmetic uses double precision."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_contains,
    array_max,
    array_min,
    lit,
    size,
    sqrt,
    transform,
    try_divide,
    when,
    zip_with,
)

from wiretone.functions.binding import let
from wiretone.functions.text import or_default

# Added to the standard deviation to avoid division by zero, so a constant vector standardizes to zeros.
EPSILON = 1e-8


def is_finite(vector: Column, dim: int | None = None) -> Column:
    """Check that the vector has `dim` values (at least one if unset), all finite and non-null. Never returns null."""
    # array_contains returns null if there is no match and the array has a null, so this rejects both NaN and nulls.
    has_no_missing = ~array_contains(vector, lit(float("nan")).cast("float"))
    is_bounded = (array_min(vector) > float("-inf")) & (
        array_max(vector) < float("inf")
    )
    has_valid_length = size(vector) > 0 if dim is None else size(vector) == dim
    return or_default(has_valid_length & has_no_missing & is_bounded, False)


def is_finite_nonzero(vector: Column, dim: int) -> Column:
    """Check that the vector has `dim` finite values that are not all zero. Never returns null."""
    return is_finite(vector, dim) & ((array_min(vector) < 0) | (array_max(vector) > 0))


def _array_sum(vector: Column) -> Column:
    return aggregate(vector, lit(0.0), lambda acc, x: acc + x)


def dot(left: Column, right: Column) -> Column:
    """Compute the dot product of two vectors."""
    return _array_sum(zip_with(left, right, lambda x, y: x.cast("double") * y))


def cosine(left: Column, right: Column) -> Column:
    """Compute row-wise cosine similarity. Returns null if either vector is all zeros or their dimensions differ."""
    return try_divide(dot(left, right), sqrt(dot(left, left) * dot(right, right)))


def standardize(vector: Column) -> Column:
    """Rescale the vector to mean 0 and population standard deviation 1. Returns null if it fails `is_finite`."""

    def rescale(centered: Column) -> Column:
        stddev = sqrt(
            aggregate(centered, lit(0.0), lambda acc, x: acc + x * x) / size(centered)
        )
        return let(
            stddev + EPSILON, lambda divisor: transform(centered, lambda x: x / divisor)
        )

    centered = let(
        _array_sum(vector) / size(vector),
        lambda mean: transform(vector, lambda x: x - mean),
    )
    return when(is_finite(vector), let(centered, rescale))
