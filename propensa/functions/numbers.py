"""Order-independent sums and means of doubles.

Adding doubles in a different order gives different last bits, so a double
sum depends on how rows happen to be partitioned, and a borderline comparison
(the label compares a maximum with 1.5 times a mean) could flip between
cluster sizes. These aggregates add exact decimals instead (12 decimal
places, far below a cent or a coordinate's precision) and return a double, so
the same rows give the same answer however they are split.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EXACT = "decimal(38,12)"


def exact_sum(col: Column | str) -> Column:
    """Sum of a double column, independent of row order; null when all are null."""
    c = F.col(col) if isinstance(col, str) else col
    return F.sum(c.try_cast(EXACT)).cast("double")


def exact_avg(col: Column | str) -> Column:
    """Mean of a double column, independent of row order; null when all are null."""
    c = F.col(col) if isinstance(col, str) else col
    return F.avg(c.try_cast(EXACT)).cast("double")
