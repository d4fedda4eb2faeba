"""Lapses from a stream and measures of date ranges, against SQL and exact figures."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.errors import StreamingQueryException

from propensa.operators import periods
from propensa.plans import ingest
from propensa.streaming import lapses, profiles

EXACT = "WITH " + ingest.RESOLVED_SQL_CTE + "," + ingest.ITEMS_SQL_CTE + """,
once AS (SELECT DISTINCT order_id, purchase_ts, customer_unique_id, ticket_total FROM owc LEFT JOIN ipo USING (order_id) WHERE purchase_ts IS NOT NULL),
named AS (SELECT *, unnest([strftime(purchase_ts, '%Y-%m'), strftime(purchase_ts, '%Y'), 'all']) AS period FROM once)
SELECT period, count(DISTINCT order_id), count(DISTINCT customer_unique_id), list(ticket_total) FILTER (WHERE ticket_total IS NOT NULL) FROM named GROUP BY period"""


def test_any_range_is_answered(spark):
    day = lambda n: dt.datetime(2020, 1, n, 23, 59)
    rows = [("a", "x", day(1), 5.0), ("a", "x", day(1), 5.0), ("b", "x", day(2), 7.0), ("c", None, day(3), None), ("d", "y", None, 1.0)]
    summaries = periods.daily_summaries(spark.createDataFrame(rows, "order_id string, customer_unique_id string, purchase_ts timestamp_ntz, ticket_total double"))
    ranges = [("both", dt.date(2020, 1, 1), dt.date(2020, 1, 2)), ("late", dt.date(2020, 1, 3), dt.date(9999, 1, 1)), ("before", dt.date(1, 1, 1), dt.date(2019, 12, 31))]
    found = periods.period_measures(summaries, spark.createDataFrame(ranges, "period string, first date, last date")).collect()
    assert {tuple(r) for r in found} in ({("both", 2, 1, 5.0), ("late", 1, 0, None)}, {("both", 2, 1, 7.0), ("late", 1, 0, None)})
    assert periods.period_measures(summaries.limit(0), periods.calendar_ranges(summaries.limit(0))).count() == 0


def test_lapses_over_batches_late_purchases_and_a_restart(spark, tmp_path, monkeypatch):
    spark.createDataFrame([("c1", "ann", 1, "x", "SP"), ("c2", "ann", 1, "x", "SP"), ("c3", "bob", 1, "x", "SP")],
                          "customer_id string, customer_unique_id string, customer_zip_code_prefix int, customer_city string, customer_state string").write.parquet(f"{tmp_path}/shoppers.parquet")
    columns = ["order_id", "customer_id", "order_status", "order_purchase_timestamp", "order_approved_at", "order_delivered_carrier_date", "order_delivered_customer_date", "order_estimated_delivery_date"]
    files, out = f"{tmp_path}/purchases", f"{tmp_path}/out"
    monkeypatch.setattr(profiles, "FULL_EVERY", 2)

    def arrive(*bought):
        rows = [(f"o{i}", who, "delivered", when, None, None, None, None) for i, (who, when) in enumerate(bought)]
        spark.createDataFrame(rows, ", ".join(f"{c} string" for c in columns)).coalesce(1).write.mode("append").parquet(files)

    def report():
        lapses.start_lapse_report(spark, str(tmp_path), files, out).awaitTermination()
        return {(r[0], *(t and t.strftime("%Y-%m-%d") for t in r[1:])) for r in lapses.read_lapses(spark, out).collect()}

    arrive(("c1", "2020-01-01 00:00:00"), ("c3", "2020-01-05 00:00:00"))
    assert report() == set()
    arrive(("nobody", "2020-06-29 00:00:00"))  # 180 days after Ann's purchase, to the second
    assert report() == {("ann", "2020-01-01", "2020-06-29", None)}
    arrive(("c2", "2020-08-01 00:00:00"), ("c1", "not a date"), (None, None))
    everyone = {("ann", "2020-01-01", "2020-06-29", "2020-08-01"), ("bob", "2020-01-05", "2020-07-03", None)}
    assert report() == everyone

    arrive(("c1", "2020-06-29 00:00:00"))  # late: Ann hadn't lapsed
    write = lapses.new_version
    monkeypatch.setattr(lapses, "new_version", lambda path: write(path) if "/people/" in path else f"{tmp_path}/shoppers.parquet")
    with pytest.raises(StreamingQueryException):  # fails between its two tables
        report()
    monkeypatch.setattr(lapses, "new_version", write)
    assert report() == {("bob", "2020-01-05", "2020-07-03", None)}
    assert report() == {("bob", "2020-01-05", "2020-07-03", None)}
