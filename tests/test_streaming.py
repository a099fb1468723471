"""Streams give exactly the batch answers, across restarts and re-deliveries."""

import os
import tempfile

from pyspark.sql import functions as F

import compare
from compare import spark_rows
from reelmeta.plans import catalog as catalog_jobs
from reelmeta.plans import  sheets
from reelmeta.streaming import volume


def _land(df, landing, parts):
    for p in parts:
        df.where(p).coalesce(1).write.mode("append").parquet(landing)


def _split(df, col):
    lo, hi = df.agg(F.min(col), F.max(col)).first()
    mid = lo + (hi - lo) / 2
    return [F.col(col) <= F.lit(mid), F.col(col) > F.lit(mid)]


def test_hourly_volume_restarts_without_double_counting(spark, tables):
    d = tables["odd"]
    run = tempfile.mkdtemp(prefix="reelmeta-stream-")
    landing, work = os.path.join(run, "in"), os.path.join(run, "work")
    req = spark.read.parquet(os.path.join(d, "title_lookups.parquet"))
    first, second = _split(req, "received_at")
    _land(req, landing, [first])
    volume.hourly_volume_stream(spark, landing, work, 1)
    # Late copies of answered requests and the rest of the stream arrive after the stop.
    _land(req.where(first).limit(20), landing, [F.lit(True)])
    _land(req, landing, [second])
    done = volume.hourly_volume_stream(spark, landing, work, 1)
    want = volume.hourly_volume(req)
    assert sorted(spark_rows(done), key=repr) == sorted(spark_rows(want), key=repr)


def test_program_volume_counts_once_across_restart(spark, tables):
    for d in tables.values():
        run = tempfile.mkdtemp(prefix="reelmeta-stream-")
        landing, work = os.path.join(run, "in"), os.path.join(run, "work")
        req = spark.read.parquet(os.path.join(d, "program_lookups.parquet"))
        first, second = _split(req, "received_at")
        for part in (first, second):
            _land(req, landing, [part])
            _land(req.where(part).limit(5), landing, [F.lit(True)])  # delivered again
            got = volume.program_volume_stream(spark, landing, catalog_jobs.program_title_resolution(spark, d), work, 1)
        _, _, only_spark, only_sql = compare.diff(got, compare.duckdb_over(d), volume.PROGRAM_VOLUME_SQL)
        assert (only_spark, only_sql) == ([], [])
