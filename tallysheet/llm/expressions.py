"""Column expressions for array computations within a single row."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

_SCAN_BLOCK_SIZE = 128


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Spark would otherwise recompute it per element in a lambda."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Return 0 followed by the cumulative results of ``combine`` over an integer array.

    Appending to an array copies it, so long arrays are processed in blocks.
    """

    def append_element(acc: Column, value: Column) -> Column:
        return F.concat(acc, F.array(combine(F.element_at(acc, -1), value)))

    def scan(elements: Column) -> Column:
        def append_block(blocks: Column, start: Column) -> Column:
            carry = F.slice(F.element_at(blocks, -1), -1, 1)
            block_results = F.aggregate(
                F.slice(elements, start, _SCAN_BLOCK_SIZE), carry, append_element
            )
            return F.concat(
                blocks, F.array(F.slice(block_results, 2, _SCAN_BLOCK_SIZE))
            )

        block_starts = F.sequence(
            F.lit(1), F.greatest(F.size(elements), F.lit(1)), F.lit(_SCAN_BLOCK_SIZE)
        )
        return F.flatten(
            F.aggregate(block_starts, F.array(F.array(F.lit(0))), append_block)
        )

    return let(values, scan)
