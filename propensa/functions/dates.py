"""Date and number expressions shared by the cleaning steps.

All of these are built-in column expressions, so they stay inside whole-stage
code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted shape of a date text: a calendar date, optionally followed by a
# space or 'T' and a time with an optional fraction. Anything else is not a
# date, even when Spark's lenient cast would read it.
DATE_TEXT_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?)?$"

MICROS_PER_DAY = 86_400_000_000


WHITE_SPACE = " \t\n\r\f\v\u00a0"


def parse_timestamp(text: Column, fmt: str | None = None) -> Column:
    """Parse date text into ``timestamp_ntz``; invalid text gives null.

    Each row is parsed on its own: no format is inferred from other rows.
    Impossible calendar dates (2018-02-30, 0000-00-00) fail the cast. By
    default the text must be an ISO date with an optional time; ``fmt`` (a
    Spark datetime pattern such as ``dd/MM/yyyy HH:mm``) parses an export
    that uses one known layout instead.
    """
    t = F.btrim(text, F.lit(WHITE_SPACE))
    if fmt is not None:
        return F.try_to_timestamp(t, F.lit(fmt)).cast("timestamp_ntz")
    return F.when(t.rlike(DATE_TEXT_PATTERN), t.try_cast("timestamp_ntz"))


def day_diff(start: Column, end: Column) -> Column:
    """Whole days from ``start`` to ``end``, floored: 23h is 0 and -1h is -1."""
    micros = F.timestamp_diff("MICROSECOND", start, end)
    return F.floor(micros / F.lit(MICROS_PER_DAY)).cast("bigint")


def at_least(x: Column, floor_value) -> Column:
    """Raise ``x`` to ``floor_value`` when below it, keeping null as null.

    ``greatest`` would turn a null into ``floor_value``; this keeps it null.
    """
    return F.when(x < F.lit(floor_value), F.lit(floor_value)).otherwise(x)


def at_most(x: Column, ceiling) -> Column:
    """Lower ``x`` to ``ceiling`` when above it, keeping null as null."""
    return F.when(x > F.lit(ceiling), F.lit(ceiling)).otherwise(x)
