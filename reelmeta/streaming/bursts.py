"""Bursts of demand for a title, kept current as lookups arrive in any order.

The stream keeps, for each request, its earliest delivery and the days it was ever
filed under, as a streaming aggregate in Spark's state store. Each micro-batch

1. files the requests it touches under their days, in a partition of its own; a
   request that an earlier delivery moves to another day is struck from the old one;
2. counts the lookups of each title and hour again on the days it touches;
3. joins the hours to bursts. This reads one short row for each hour in which a title
   was asked for, not the requests.

Each step replaces its own partitions, so a batch that runs again after a failure
doubles nothing.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmeta.functions.text import normalize_lookup_id
from reelmeta.operators.bursts import bursts_of_hours, hour_of, title_hours
from reelmeta.streaming.serving import LOOKUP_SCHEMA, landed_requests

_FILED = "request_id bigint, imdb_id string, requested_at timestamp, day bigint, epoch bigint"
_HOURS = "imdb_id string, hour bigint, first timestamp, last timestamp, requests bigint, day bigint"


def _replace_days(rows: DataFrame, folder: str, *partitions: str) -> None:
    """Replace the partitions that ``rows`` hold. Rows of a day come together first, or
    each task would write a file for each day."""
    (rows.repartition("day").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*partitions).parquet(folder))


def _update(work: str):
    filed, hours = os.path.join(work, "filed"), os.path.join(work, "hours")

    def update(batch: DataFrame, epoch: int) -> None:
        spark = batch.sparkSession
        lookup = batch.select("request_id", F.explode("days").alias("day"), "best.requested_at",
                              normalize_lookup_id("best.imdb_id").alias("imdb_id"))
        stays = (F.col("day") == F.floor(hour_of(F.col("requested_at")) / 24)) & F.col("imdb_id").isNotNull()
        _replace_days(lookup.select("request_id", "day", F.lit(epoch).cast("long").alias("epoch"),
                                    *[F.when(stays, F.col(c)).alias(c) for c in ("imdb_id", "requested_at")]), filed, "day", "epoch")
        stored = spark.read.schema(_FILED).parquet(filed).where(F.col("epoch") <= epoch)
        touched = stored.where(F.col("epoch") == epoch).select("day").distinct()
        current = (stored.join(F.broadcast(touched), "day", "left_semi").groupBy("day", "request_id")
                   .agg(F.max_by(F.struct("imdb_id", "requested_at"), "epoch").alias("now")).select("day", "now.*"))
        # Struck requests stay as one row without a title, so that a day that
        # loses its last lookup is replaced too.
        _replace_days(title_hours(current, "day"), hours, "day")
        known = spark.read.schema(_HOURS).parquet(hours).where(F.col("imdb_id").isNotNull())
        bursts_of_hours(known).write.mode("overwrite").parquet(os.path.join(work, "bursts"))
    return update


def demand_bursts_stream(spark: SparkSession, landing_dir: str, work: str, files_per_batch: int | None = None,
                         every: str | None = None):
    """Follow the title lookups that land in ``landing_dir`` and return the table
    of bursts: ``imdb_id, burst_start, burst_end, requests``. With ``every``, start a
    continuous service at that trigger interval and return the running query; its
    table is ``work/bursts``. Lookups without a time are left out."""
    order = F.struct("received_at", "imdb_id", "requested_at")
    day = F.floor(hour_of(F.col("requested_at")) / 24).cast("long")
    requests = (landed_requests(spark, landing_dir, LOOKUP_SCHEMA, files_per_batch).groupBy("request_id")
                .agg(F.min(order).alias("best"), F.collect_set(day).alias("days")))
    writer = (requests.writeStream.outputMode("update").foreachBatch(_update(work))
              .option("checkpointLocation", os.path.join(work, "checkpoint")))
    if every:
        return writer.trigger(processingTime=every).start()
    writer.trigger(availableNow=True).start().awaitTermination()
    return spark.read.parquet(os.path.join(work, "bursts"))
