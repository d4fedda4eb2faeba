"""Disk that intermediate steps take."""

from __future__ import annotations

import time

import numpy as np
from pyspark.sql import functions as F

from propensa.llm import passages
from propensa.llm.common import stored


def shuffle_files(spark) -> set[str]:
    files = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles().mkString("\n")
    return {f for f in files.split("\n") if "shuffle_" in f}


def test_stored_step_leaves_no_shuffle_files(spark):
    before = shuffle_files(spark)
    counts = stored(spark.range(1000).groupBy((F.col("id") % 7).alias("k")).count(), "counts")
    for _ in range(50):  # they are removed in the background
        if not (left := shuffle_files(spark) - before):
            break
        time.sleep(0.2)
    assert not left
    assert counts.count() == 7


def test_each_run_of_a_text_is_compared_in_one_round():
    text = "".join(np.random.default_rng(3).choice(list("abcdefgh "), 20000))
    rounds = [passages._runs_of(np.array([4, 9]), [text, text[:5000]], turn) for turn in range(passages.ROUNDS)]
    places = [(doc, place) for runs in rounds for doc, place in zip(runs["doc"], runs["place"])]
    assert len(places) == len(set(places))
    assert max(map(len, rounds)) < 0.6 * len(places)
    windows = sum(int((runs["form"] % 32).sum()) for runs in rounds)
    assert windows == 20000 + 5000 - 2 * (passages.LENGTH - 1)
