"""State code to macro-region mapping as one column expression."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from propensa import config


def region_of_state(state: Column, regions: dict[str, list[str]] | None = None,
                    unknown: str = config.UNKNOWN_REGION) -> Column:
    """Map a state code to its region; any other value (null too) is ``unknown``.

    Matching is exact: 'sp' and ' SP' are not 'SP'.
    """
    regions = regions or config.REGIONS
    expr = None
    for region, states in regions.items():
        cond = state.isin(states)
        expr = F.when(cond, F.lit(region)) if expr is None else expr.when(cond, F.lit(region))
    return expr.otherwise(F.lit(unknown))
