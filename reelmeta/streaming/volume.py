"""Hourly title-lookup volume, kept current as requests (late ones too) arrive.

Each micro-batch of new requests (see ``serving.for_new_requests``)

1. is reduced to per-(hour, title) request counts, written as *pieces*
   partitioned by UTC day and batch (``day_key``, ``epoch``) with dynamic
   partition overwrite, so a replayed batch replaces only its own pieces;
2. recomputes the hourly rows of every day it touched from that day's
   pieces (partition-pruned by a semi-join on the touched days) and
   overwrites just those day partitions of the output table.

Counts are exact: re-deliveries are dropped before counting, and distinct
titles per hour come from the union of the hour's pieces. Late requests
simply touch an older hour again.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmeta.functions.dedup import first_delivery
from reelmeta.functions.patterns import utc_hour_start
from reelmeta.functions.text import WHITESPACE, normalize_lookup_id
from reelmeta.operators.joins import lookup_join
from reelmeta.plans.catalog import PROGRAM_TITLE_RESOLUTION_SQL
from reelmeta.streaming.serving import (
    LOOKUP_SCHEMA,
    PROGRAM_SCHEMA,
    for_new_requests,
    landed_requests,
    materialize,
    run_stream,
)

_HOUR_MICROS = 3_600_000_000


def _hour_key(ts) -> F.Column:
    return F.floor(F.unix_micros(ts) / F.lit(_HOUR_MICROS)).cast("bigint")


def _title_pieces(batch: DataFrame) -> DataFrame:
    return (batch.withColumn("imdb_id", normalize_lookup_id("imdb_id"))
            .groupBy("day_key", "hour_key", "imdb_id").agg(F.count(F.lit(1)).alias("n")))


_TITLE_TOTALS = {"requests": "sum(n)", "distinct_ids": "count(DISTINCT imdb_id)"}
_PROGRAM_TOTALS = {"requests": "count(DISTINCT request_id)", "distinct_programs": "count(DISTINCT program_id)",
                   "unresolved": "count(DISTINCT if(unresolved, request_id, NULL))"}


def _update_hours(work: str, pieces: Callable[[DataFrame], DataFrame], totals: dict[str, str]):
    pieces_dir, out_dir = os.path.join(work, "pieces"), os.path.join(work, "hours")

    def update(batch: DataFrame, epoch_id: int) -> None:
        spark = batch.sparkSession
        hour = _hour_key(F.col("requested_at"))
        timed = batch.withColumns({"hour_key": hour, "day_key": F.floor(hour / 24).cast("bigint")})
        piece = pieces(timed).withColumn("epoch", F.lit(epoch_id).cast("bigint"))
        (piece.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("day_key", "epoch").parquet(pieces_dir))
        stored = spark.read.parquet(pieces_dir)
        touched = stored.where(F.col("epoch") == F.lit(epoch_id)).select("day_key").distinct()
        hours = (stored.join(touched, "day_key", "left_semi")
                 .groupBy("day_key", "hour_key").agg(*[F.expr(total).alias(name) for name, total in totals.items()]))
        (hours.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("day_key").parquet(out_dir))
    return update


def hourly_volume_stream(spark: SparkSession, landing_dir: str, work: str,
                         files_per_batch: int | None = None, every: str | None = None):
    """Run the hourly volume stream over everything landed so far and return
    the output table: ``window_start, requests, distinct_ids``. With
    ``every``, start it as a continuous service at that trigger interval and
    return the running query instead (read the table with ``read_hours``)."""
    update = for_new_requests(os.path.join(work, "seen"), "request_id", "received_at",
                              _update_hours(work, _title_pieces, _TITLE_TOTALS))
    return _keep_hours(landed_requests(spark, landing_dir, LOOKUP_SCHEMA, files_per_batch), update, work, every)


def program_volume_stream(spark: SparkSession, landing_dir: str, resolution: DataFrame, work: str,
                          files_per_batch: int | None = None, every: str | None = None):
    """As ``hourly_volume_stream``, for lookups by program number:
    ``window_start, requests, distinct_programs, unresolved`` (requests whose
    program number has no title in ``resolution``, which is read once at the
    start). A delivery that comes again in the same hour counts once, so no
    state is kept beyond the pieces. Requests without a time are left out."""
    known = materialize(resolution.where(F.col("imdb_id").isNotNull()).select("program_id", F.lit(True).alias("known")),
                        os.path.join(work, "resolution"))

    def pieces(batch: DataFrame) -> DataFrame:
        asked = batch.select("day_key", "hour_key", "request_id", "program_id").distinct()
        return (lookup_join(asked, known, "program_id", spread=["request_id"])
                .withColumn("unresolved", F.col("known").isNull()).drop("known"))
    requests = landed_requests(spark, landing_dir, PROGRAM_SCHEMA, files_per_batch).where(F.col("requested_at").isNotNull())
    return _keep_hours(requests, _update_hours(work, pieces, _PROGRAM_TOTALS), work, every)


def _keep_hours(requests: DataFrame, update: Callable[[DataFrame, int], None], work: str, every: str | None):
    running = run_stream(requests, update, os.path.join(work, "checkpoint"), every)
    return running or read_hours(requests.sparkSession, os.path.join(work, "hours"))


def read_hours(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(out_dir).select(
        F.timestamp_micros(F.col("hour_key") * F.lit(_HOUR_MICROS)).alias("window_start"), "*").drop("hour_key", "day_key")


def hourly_volume(requests: DataFrame) -> DataFrame:
    """The same result computed in one batch, for comparison and backfills."""
    r = first_delivery(requests, "request_id", "received_at")
    return (r.groupBy(utc_hour_start("requested_at").alias("window_start"))
            .agg(F.count(F.lit(1)).alias("requests"),
                 F.count_distinct(normalize_lookup_id("imdb_id")).alias("distinct_ids")))


# Reference SQL (DuckDB, tables registered as views under their names) of
# the hourly volume the stream keeps current.
_WS = " || ".join(f"chr({ord(c)})" for c in WHITESPACE)
_ID = f"trim(imdb_id, {_WS})"
HOURLY_VOLUME_SQL = f"""
SELECT date_trunc('hour', requested_at) AS window_start, count(*) AS requests,
  count(DISTINCT CASE WHEN {_ID} IS NULL OR {_ID} = '' THEN NULL
                      WHEN starts_with({_ID}, 'tt') THEN {_ID} ELSE 'tt' || {_ID} END) AS distinct_ids
FROM (SELECT *, row_number() OVER (PARTITION BY request_id
        ORDER BY received_at NULLS FIRST, imdb_id NULLS FIRST, requested_at NULLS FIRST) AS rn
      FROM title_lookups) f
WHERE rn = 1 GROUP BY 1"""

PROGRAM_VOLUME_SQL = f"""WITH resolved AS ({PROGRAM_TITLE_RESOLUTION_SQL})
SELECT date_trunc('hour', requested_at) AS window_start, count(DISTINCT request_id) AS requests,
  count(DISTINCT program_id) AS distinct_programs, count(DISTINCT request_id) FILTER (WHERE imdb_id IS NULL) AS unresolved
FROM program_lookups LEFT JOIN resolved USING (program_id) WHERE requested_at IS NOT NULL GROUP BY 1"""
