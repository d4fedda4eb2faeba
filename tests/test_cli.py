"""The command-line entry point lists and runs jobs."""

from __future__ import annotations

import os
import subprocess
import sys
import tempfile

from propensa.__main__ import JOBS, main
from propensa.sources.versions import latest_version


def test_every_job_is_listed(capsys):
    assert main(["--list"]) == 0
    listed = {line.split()[0] for line in capsys.readouterr().out.splitlines()}
    assert {"build_customer_profiles", "campaign_summary", "score_request_stream", "train_network"} <= listed
    assert listed == set(JOBS)


def test_a_job_writes_a_new_version(spark, sf0001, capsys):
    out = os.path.join(tempfile.mkdtemp(prefix="propensa-cli-"), "labels")
    assert main(["label_distribution", sf0001, "--out", out]) == 0
    path = capsys.readouterr().out.strip().splitlines()[-1]
    assert path == latest_version(spark, out)
    assert spark.read.parquet(path).count() == 2


def test_workers_find_the_package_wherever_a_job_starts():
    import propensa
    root = os.path.dirname(os.path.dirname(propensa.__file__))
    script = f"""
import sys; sys.path.insert(0, {root!r})
from propensa.functions.requests import decode_requests
from propensa.session import local_session
spark = local_session(1)
print(spark.sql("select 'no json' as p").select(decode_requests("p").alias("d")).select("d.reason").first()[0])
"""
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    run = subprocess.run([sys.executable, "-c", script], cwd=tempfile.mkdtemp(prefix="propensa-away-"), env=env, capture_output=True, text=True)
    assert run.returncode == 0 and run.stdout.strip(), run.stderr[-2000:]
