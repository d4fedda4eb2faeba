"""Profiles kept current by a stream equal profiles built at once, whatever the batches."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from propensa.plans.profiles import profiles_from_tables
from propensa.streaming import profiles as refresh


@pytest.mark.parametrize("tables", ["sf0001", "odd_dir"])
def test_refreshed_profiles_equal_a_full_build(spark, tables, request, monkeypatch):
    folder = request.getfixturevalue(tables)
    root = tempfile.mkdtemp(prefix="propensa-refresh-")
    files, out = os.path.join(root, "purchases"), os.path.join(root, "out")
    raw = spark.read.parquet(os.path.join(folder, "purchases.parquet"))
    raw.repartition(4, F.rand(5)).write.parquet(files)
    monkeypatch.setattr(refresh, "FULL_EVERY", 2)

    # The first run fails after its second batch has stored purchases but no profiles.
    new_version, writes = refresh.new_version, []

    def failing(path):
        writes.append(path)
        if "/profiles/" in path and sum("/profiles/" in w for w in writes) == 2:
            raise OSError("made-up failure")
        return new_version(path)

    monkeypatch.setattr(refresh, "new_version", failing)
    with pytest.raises(StreamingQueryException):
        refresh.start_profile_refresh(spark, folder, files, out, max_files_per_trigger=1).awaitTermination()
    assert 0 < refresh.read_profiles(spark, out).count()

    monkeypatch.setattr(refresh, "new_version", new_version)
    refresh.start_profile_refresh(spark, folder, files, out, max_files_per_trigger=1).awaitTermination()
    got, want = refresh.read_profiles(spark, out), profiles_from_tables(spark, folder)
    assert len(refresh.subfolders(spark, os.path.join(out, "profiles"))) == 4
    assert got.count() == want.count() and got.exceptAll(want).count() == 0


def test_measures_are_cut_down_without_a_shuffle(spark, tmp_path):
    for name in ("items", "zips"):
        spark.range(50_000).withColumnRenamed("id", "order_id" if name == "items" else "zip").write.parquet(f"{tmp_path}/{name}")
    measures = {name: spark.read.parquet(f"{tmp_path}/{name}") for name in ("items", "zips")}
    few = spark.range(3).withColumnRenamed("id", "order_id").persist()
    few.count()
    cut = refresh.measures_of(few, measures)
    assert cut["items"].count() == 3 and cut["zips"] is measures["zips"]
    plan = cut["items"]._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "LeftSemi" in plan and "SortMergeJoin" not in plan
