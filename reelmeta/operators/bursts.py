"""Bursts of demand: runs of lookups of one title with short pauses.

All lookups within one clock hour are at most an hour apart, so they belong to the
same burst. Lookups are therefore reduced to one row for each title and hour, which
combines before the shuffle; only these rows are put in order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelmeta.functions.dedup import first_delivery
from reelmeta.functions.text import normalize_lookup_id

HOUR_MICROS = 3_600_000_000


def hour_of(time) -> F.Column:
    """Hours since 1970 of a timestamp."""
    return F.floor(F.unix_micros(time) / F.lit(HOUR_MICROS)).cast("long")


def title_hours(lookups: DataFrame, *also: str) -> DataFrame:
    """``imdb_id, hour, first, last, requests`` of rows of ``imdb_id`` and
    ``requested_at``, further grouped by the columns ``also``."""
    return (lookups.groupBy(*also, "imdb_id", hour_of(F.col("requested_at")).alias("hour"))
            .agg(F.min("requested_at").alias("first"), F.max("requested_at").alias("last"), F.count("requested_at").alias("requests")))


def bursts_of_hours(hours: DataFrame) -> DataFrame:
    """``imdb_id, burst_start, burst_end, requests`` of each run of two or more
    lookups in which each comes at most one hour after the one before."""
    ordered = Window.partitionBy("imdb_id").orderBy("hour")
    pause = F.unix_micros("first") - F.unix_micros(F.lag("last").over(ordered))
    starts = hours.withColumn("starts", F.when(pause <= HOUR_MICROS, 0).otherwise(1))
    return (starts.withColumn("burst", F.sum("starts").over(ordered)).groupBy("imdb_id", "burst")
            .agg(F.min("first").alias("burst_start"), F.max("last").alias("burst_end"), F.sum("requests").alias("requests"))
            .where("requests > 1").drop("burst"))


def title_demand_bursts(requests: DataFrame) -> DataFrame:
    """The bursts of a whole table of title lookups. Each request counts once, by its
    first delivery; those without a title ID or time are left out."""
    asked = (first_delivery(requests, "request_id", "received_at").withColumn("imdb_id", normalize_lookup_id("imdb_id"))
             .where("imdb_id IS NOT NULL AND requested_at IS NOT NULL"))
    return bursts_of_hours(title_hours(asked))
