"""Column expressions for exact percentages, binary search over constants, and floating-point checks."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    call_function,
    get,
    lit,
    split,
    transform,
    when,
)


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Perform integer division. Unlike ``/``, this never converts to floating point."""
    return call_function("div", dividend, lit(divisor))


def floor_percent(numerator: Column, denominator: Column) -> Column:
    """Return 100 * numerator / denominator rounded down, or null if ``denominator`` is 0.

    Uses exact integer arithmetic, because in floating point 29 out of 100 would round down to 28.
    """
    return when(
        denominator != 0, integer_divide(numerator.cast("bigint") * 100, denominator)
    )


def rounded_ratio(numerator: Column, denominator: Column, digits: int = 2) -> Column:
    """Round the exact ratio numerator / denominator to ``digits`` decimal places, using half-even rounding."""
    scaled = numerator.cast("bigint") * 10**digits
    quotient = integer_divide(scaled, denominator)
    twice_remainder = scaled % denominator * 2
    rounds_up = (twice_remainder > denominator) | (
        (twice_remainder == denominator) & (quotient % 2 == 1)
    )
    return when(denominator != 0, (quotient + rounds_up.cast("int")) / 10**digits)


def is_finite(value: Column) -> Column:
    """Check that ``value`` is neither NaN nor infinite; null stays null. Relies on Spark ordering NaN above infinity."""
    return F.abs(value.cast("double")) < float("inf")


def integer_array(values: Iterable[int]) -> Column:
    """Build a non-empty integer array from a single literal; ``lit`` would make one JVM call per element."""
    return split(lit(",".join(map(str, values))), ",").cast("array<bigint>")


def floor_to_bound(bounds: Sequence[int], value: Column) -> Column:
    """Binary search the sorted ``bounds`` for the largest one <= ``value``, falling back to the first bound."""
    if len(bounds) == 1:
        return lit(bounds[0]).cast("bigint")
    lookup = integer_array(bounds)
    steps = lit([1 << bit for bit in reversed(range((len(bounds) - 1).bit_length()))])

    def binary_search(target: Column) -> Column:
        def advance(index: Column, step: Column) -> Column:
            return when(get(lookup, index + step) <= target, index + step).otherwise(
                index
            )

        return aggregate(steps, lit(0), advance)

    return get(lookup, transform(array(value), binary_search)[0])
