"""Many-to-one lookup joins that stay balanced when a few keys are hot.

Sheets and request streams are dominated by a handful of popular titles: one
title ID can carry a large share of all rows. A plain shuffle join sends all
of a key's rows to one task. ``lookup_join`` instead

1. counts rows per key (partially aggregated on the map side, so the hot key
   costs one row per map task in the shuffle),
2. marks as *hot* every key holding more rows than an average shuffle
   partition. There can be at most ``partitions`` such keys, which bounds
   the broadcast of the hot-key table by construction,
3. spreads each hot key's fact rows over several salt values with a
   deterministic hash of the row (so a retried task reproduces the same
   split), and replicates the matching lookup row once per salt,
4. spreads rows with a null key the same way, since they share one hash,
5. joins on ``(key, salt)``.

Catalyst may still turn the final join into a broadcast join when adaptive
execution measures the lookup side as small; salting is then harmless.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SALT = "_salt"
SALTS = "_salts"


def shuffle_partitions(df: DataFrame) -> int:
    """The session's shuffle partition count; where it is not a number (some
    platforms let it be chosen automatically) the cluster's default
    parallelism."""
    value = df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200") or "200"
    try:
        return max(1, int(value))
    except ValueError:
        return max(1, df.sparkSession.sparkContext.defaultParallelism)


def key_counts(facts: DataFrame, key: str) -> DataFrame:
    """Rows per non-null key, as ``(key, _n)``."""
    return facts.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_n"))


def wanted_keys(facts: DataFrame, key: str) -> DataFrame:
    """The distinct non-null keys, for ``only_keys``. The test of the count
    holds for all; it keeps the plan equal to that of ``key_counts``, so both
    read one shuffle."""
    return key_counts(facts, key).where(F.col("_n") > 0).select(key)


def only_keys(rows: DataFrame, column: str, keys: DataFrame | None) -> DataFrame:
    """``rows`` whose ``column`` is among the values of the first column of
    ``keys`` (all rows without ``keys``). Applied to raw rows before they are
    reduced, so a small job doesn't shuffle and reduce a whole table."""
    if keys is None:
        return rows
    wanted = keys.select(F.col(keys.columns[0]).alias("_wanted"))
    return rows.join(wanted, F.col(column) == F.col("_wanted"), "left_semi")


def _salts_for(rows: Column, total: Column, partitions: int) -> Column:
    """Salt values for a key with ``rows`` fact rows: 1 for a key within an
    average partition, else enough to split it into partition-sized parts
    (at most ``partitions``)."""
    per_partition = F.greatest(total / F.lit(partitions), F.lit(1.0))
    return F.when(rows > per_partition,
                  F.least(F.lit(partitions), F.ceil(rows / per_partition))).otherwise(F.lit(1)).cast("int")


def hot_keys(counts: DataFrame, key: str, partitions: int) -> DataFrame:
    """Keys whose rows alone exceed an average partition, with the number of
    salt values to split them into: ``(key, _salts)``, at most
    ``partitions`` rows."""
    total = counts.select(F.sum("_n")).scalar()
    return (counts.select(key, _salts_for(F.col("_n"), total, partitions).alias(SALTS))
            .where(F.col(SALTS) > 1))


def lookup_join(facts: DataFrame, lookup: DataFrame, key: str, spread: list[str | Column],
                counts: DataFrame | None = None, partitions: int | None = None,
                lookup_rows: str | None = None) -> DataFrame:
    """Left join ``facts`` to ``lookup`` (unique on ``key``) without hot tasks.

    ``spread`` names columns that vary between the rows of one key (for
    example the row's own ID); their hash picks the salt. ``counts`` may pass
    a ``key_counts`` result that the caller already computed, so the scan for
    hot keys is shared. When the lookup side was built from those counts,
    ``lookup_rows`` names its column holding them, and the lookup side sizes
    its own replication without joining the hot-key table. Every fact row
    appears once in the output.
    """
    p = partitions or shuffle_partitions(facts)
    counts = counts if counts is not None else key_counts(facts, key)
    hot = F.broadcast(hot_keys(counts, key, p))
    row_hash = F.xxhash64(*[F.col(c) if isinstance(c, str) else c for c in spread])
    salted_facts = facts.join(hot, key, "left").withColumn(
        SALT,
        F.when(F.col(SALTS).isNotNull(), F.pmod(row_hash, F.col(SALTS)))
        .when(F.col(key).isNull(), F.pmod(row_hash, F.lit(p)))
        .otherwise(F.lit(0)).cast("int"),
    ).drop(SALTS)
    if lookup_rows is not None:
        total = counts.select(F.sum("_n")).scalar()
        sized = lookup.withColumn(SALTS, _salts_for(F.coalesce(F.col(lookup_rows), F.lit(0)), total, p))
    else:
        sized = lookup.join(hot, key, "left")
    salted_lookup = sized.withColumn(
        SALT, F.explode(F.sequence(F.lit(0), F.coalesce(F.col(SALTS), F.lit(1)) - 1))
    ).drop(SALTS)
    return salted_facts.join(salted_lookup, [key, SALT], "left").drop(SALT)
