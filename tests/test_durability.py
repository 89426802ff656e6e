"""What must hold across sessions, machines and odd files."""

import datetime as dt
import hashlib
import json
import os
import subprocess
import sys
from pathlib import Path

import pytest

from cabflow.jobs import quality, reports
from cabflow.plans.warehouse import DataTestFailure
from cabflow.sinks.catalog import Warehouse

SESSION = """
import sys
from pyspark.sql import SparkSession
from cabflow.sinks.catalog import Warehouse
from cabflow.sinks.merges import upsert_partitions
spark = (SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false")
         .config("spark.sql.shuffle.partitions", "2").config("spark.checkpoint.dir", sys.argv[1]).getOrCreate())
spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
wh = Warehouse(spark, "standing")
"""


def in_new_session(code: str, *args: str, **env: str) -> str:
    root = str(Path(__file__).resolve().parents[1])
    out = subprocess.run([sys.executable, "-c", SESSION + code, *args], capture_output=True, text=True, timeout=200,
                         env=os.environ | {"PYTHONPATH": root} | env, cwd=args[0])
    assert out.returncode == 0, out.stderr[-2000:]
    return out.stdout.strip().rpartition("\n")[2]


def test_second_session_keeps_the_first_ones_rows(tmp_path):
    in_new_session("""
wh.append(spark.createDataFrame([(1,)], "n int"), "plain")
upsert_partitions(spark.createDataFrame([("a", 1, "x"), ("b", 1, "x")], "k string, n int, day string"), wh, "keyed", "k", "day")
""", str(tmp_path))
    found = in_new_session("""
import json
wh.append(spark.createDataFrame([(2,)], "n int"), "plain")
upsert_partitions(spark.createDataFrame([("a", 2, "x")], "k string, n int, day string"), wh, "keyed", "k", "day")
print(json.dumps([sorted(r.n for r in wh.table("plain").collect()), sorted([r.k, r.n] for r in wh.table("keyed").collect())]))
""", str(tmp_path))
    assert json.loads(found) == [[1, 2], [["a", 2], ["b", 1]]]


def test_replace_leaves_no_old_partition(spark):
    wh = Warehouse.fresh(spark, "replaced")
    wh.replace(spark.createDataFrame([(1, "a"), (2, "b")], "n int, p string"), "t", ["p"])
    wh.replace(spark.createDataFrame([(3, "b")], "n int, p string"), "t", ["p"])
    assert [tuple(r) for r in wh.table("t").collect()] == [(3, "b")]


def test_failed_replace_keeps_the_stored_table(spark):
    wh = Warehouse.fresh(spark, "kept")
    wh.replace(spark.range(3).toDF("n"), "t")
    with pytest.raises(Exception, match="made up"):
        wh.replace(spark.range(3).selectExpr("raise_error('made up') as n"), "t")
    assert wh.table("t").count() == 3


def test_time_filters_do_not_follow_the_machines_zone(spark, sf_small, tmp_path):
    here = [str(r) for r in reports.run_top_pickup_zone_by_day(spark, sf_small).collect()
            + reports.run_source_freshness(spark, sf_small).collect()]
    there = in_new_session(f"""
from cabflow.jobs import reports
import json
print(json.dumps([str(r) for r in reports.run_top_pickup_zone_by_day(spark, {sf_small!r}).collect()
                  + reports.run_source_freshness(spark, {sf_small!r}).collect()]))
""", str(tmp_path), TZ="America/New_York")
    assert json.loads(there) == here


def test_strict_build_reports_all_tests_and_fails(spark, sf_mid):
    with pytest.raises(DataTestFailure) as failure:
        quality.run_quality_report(spark, sf_mid)
    assert failure.value.args and "relationships" in str(failure.value)
