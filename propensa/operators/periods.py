"""Sales measures of any date range, from one stored summary per day.

People and medians can't be added up over days, so each day keeps a sketch of its
people and one of its tickets. Merging them gives the same error for ten years as
for a day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Base-2 logarithm of the people sketch's slots; with 2^14 the standard error is below 1%.
PEOPLE_BITS = 14
#: Size of the ticket sketch; ranks are then off by about 0.3%.
TICKET_SIZE = 1000


def daily_summaries(orders: DataFrame) -> DataFrame:
    """(day, orders, people, tickets) from ``orders`` (order_id, customer_unique_id, purchase_ts, ticket_total).

    An order counts once, on the day of its earliest row. Orders without a time are
    left out; those without a person or ticket count as orders only.
    """
    once = orders.groupBy("order_id").agg(F.min("purchase_ts").alias("at"), F.min("customer_unique_id").alias("person"), F.min("ticket_total").alias("ticket"))
    return once.where("at is not null").groupBy(F.to_date("at").alias("day")).agg(
        F.count(F.lit(1)).alias("orders"), F.hll_sketch_agg("person", PEOPLE_BITS).alias("people"), F.kll_sketch_agg_double("ticket", TICKET_SIZE).alias("tickets")
    )


def calendar_ranges(summaries: DataFrame) -> DataFrame:
    """(period, first, last) of every calendar month and year with orders, and of all days."""
    names = F.array(F.date_format("day", "yyyy-MM"), F.date_format("day", "yyyy"), F.lit("all"))
    return summaries.select(F.explode(names).alias("period"), "day").groupBy("period").agg(F.min("day").alias("first"), F.max("day").alias("last"))


def period_measures(summaries: DataFrame, ranges: DataFrame) -> DataFrame:
    """(period, orders, people, median_ticket) of each of ``ranges`` (period, first, last; both days included) with orders.

    ``people`` and ``median_ticket`` are estimates. The median is null if no order of
    the range has a ticket.
    """
    known = summaries.agg(F.min("day").alias("_from"), F.max("day").alias("_to"))  # one row
    start, end = F.greatest("first", "_from"), F.least("last", "_to")
    days = ranges.join(F.broadcast(known), F.col("first") <= F.col("_to")).where(start <= end).select("period", F.explode(F.sequence(start, end)).alias("day"))
    merged = days.join(summaries, "day").groupBy("period").agg(
        F.sum("orders").alias("orders"), F.hll_union_agg("people").alias("people"), F.kll_merge_agg_double("tickets").alias("tickets")
    )
    median = F.when(F.kll_sketch_get_n_double("tickets") > 0, F.kll_sketch_get_quantile_double("tickets", F.lit(0.5)))
    return merged.select("period", "orders", F.hll_sketch_estimate("people").alias("people"), median.alias("median_ticket"))
