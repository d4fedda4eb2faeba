"""Finding the place of a value among fixed numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def count_leading(numbers: list[float], condition: str) -> Column:
    """For how many of the ascending ``numbers`` the condition holds, if it fails for all numbers after the first that fails.

    The condition is SQL with ``{}`` for the number, like ``{} < x``. Halving takes
    few comparisons for a row, and Spark compiles them, unlike a function over an array.
    """
    def search(low: int, high: int) -> str:
        if low == high:
            return str(low)
        middle = (low + high) // 2
        return f"if({condition.format(f'{float(numbers[middle])!r}D')}, {search(middle + 1, high)}, {search(low, middle)})"

    return F.expr(search(0, len(numbers)))
