"""The command-line runner: results, stored output and the missing-dump exit status."""

from __future__ import annotations

import os
import subprocess
import sys
import tempfile
from pathlib import Path

REPO = Path(__file__).resolve().parents[1]


def run(*args):
    env = dict(os.environ, PYTHONPATH=str(REPO))
    return subprocess.run([sys.executable, "-m", "snapreg", *args], cwd=tempfile.mkdtemp(), env=env,
                          capture_output=True, text=True, timeout=600)


def test_missing_dump_exits_with_failure(spark, sf0001):
    empty = tempfile.mkdtemp(prefix="snapreg-empty-")
    spark.read.parquet(f"{sf0001}/facility_listing.parquet").limit(0).write.parquet(
        f"{empty}/facility_listing.parquet")
    assert run("county_summary", empty).returncode == 1


def test_stores_a_job_result(spark, sf0001):
    out = tempfile.mkdtemp(prefix="snapreg-out-")
    done = run("top_counties", sf0001, out)
    assert done.returncode == 0, done.stderr[-2000:]
    folder = done.stdout.strip().splitlines()[-1]
    assert spark.read.parquet(folder).count() == 10


def test_unknown_job_is_a_usage_error():
    assert run("no_such_job", "/nowhere").returncode == 2
