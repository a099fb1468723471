"""The most credible release year and studio of each title.

Sheets, the title source and the catalog disagree. How far a source is trusted
follows from how well it agrees with the others, and what is credible follows from
who says it, so both are estimated in turn until the trust no longer changes.

Most titles have one value only. It is credible whatever its sources weigh, so these
titles are counted once and only disputed ones take part in the rounds.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelmeta.functions.parse import parse_year
from reelmeta.functions.text import has_tt_prefix, sheet_key, strip_ws
from reelmeta.operators.joins import shuffle_partitions
from reelmeta.session import work_dir

#: Values whose credibility differs by less are tied.
TIE = 1e-6
#: The weights of up to so many sources are copied to every task.
FEW_SOURCES = 1 << 20


def value_claims(sheets: DataFrame, canonical: DataFrame, merged: DataFrame, studios: DataFrame) -> DataFrame:
    """Who says what: distinct ``(field, source, imdb_id, value)``. Sources are
    ``sheet <id>``, ``titles`` and ``catalog``. Unparsable years, the year 0 and
    names that ``studios`` (``name, studio``) lacks are left out."""
    source = F.concat(F.lit("sheet "), F.col("sheet_id").cast("string")).alias("source")
    sides = [sheets.select(source, sheet_key("imdb_id").alias("imdb_id"), parse_year("release_year").alias("year"), F.col("studio").alias("name")),
             canonical.select(F.lit("titles").alias("source"), "imdb_id", F.col("release_year").alias("year"), F.col("company").alias("name")),
             merged.select(F.lit("catalog").alias("source"), "imdb_id", F.lit(None).cast("int").alias("year"), F.col("import_id").alias("name"))]
    said = reduce(DataFrame.unionByName, sides).where(has_tt_prefix("imdb_id"))
    years = said.where("year != 0").select(F.lit("release_year").alias("field"), "source", "imdb_id", F.col("year").cast("string").alias("value"))
    names = (said.select("source", "imdb_id", strip_ws("name").alias("name")).distinct().join(studios.select("name", "studio"), "name")
             .select(F.lit("company").alias("field"), "source", "imdb_id", F.col("studio").alias("value")))
    return years.unionByName(names).distinct()


def _weighed(claims: DataFrame, weights: DataFrame) -> DataFrame:
    """``claims`` with the ``credibility`` of their value under the given weights. Claims
    that are dealt out by title stay where they are: few weights are copied to them."""
    title = Window.partitionBy("field", "imdb_id")
    value = Window.partitionBy("field", "imdb_id", "value")
    return (claims.join(weights.select("field", "source", "weight"), ["field", "source"])
            .withColumn("credibility", F.sum("weight").over(value) / F.sum("weight").over(title)))


def credible_values(claims: DataFrame, least_change: float = 1e-9) -> tuple[DataFrame, DataFrame]:
    """Settle ``claims`` (of ``value_claims``).

    Returns ``imdb_id, field, value, credibility, claims``, one row for each title and
    field, and the final ``field, source, weight``. All sources start with weight 1. A
    value's credibility is its share of the weights of all claims on its title and
    field. A source's next weight is the mean credibility of its claims, drawn towards
    1/2 for sources with few. Rounds end when no weight changes by more than
    ``least_change``."""
    work_dir(claims.sparkSession)
    claims = claims.checkpoint()
    choices = claims.groupBy("field", "imdb_id", "value").agg(F.count("*").alias("claims"))
    disputed = choices.groupBy("field", "imdb_id").agg(F.count("*").alias("values")).where("values > 1").select("field", "imdb_id")
    # Kept in Spark's cache, since rows read from a checkpoint would be dealt out again each round.
    open_claims = (claims.join(disputed, ["field", "imdb_id"], "left_semi")
                   .repartition(shuffle_partitions(claims), "field", "imdb_id").persist())
    open_claims.count()
    made = claims.groupBy("field", "source").agg(F.count("*").alias("made"))
    open_made = open_claims.groupBy("field", "source").agg(F.count("*").alias("open"))
    weights = (made.join(open_made, ["field", "source"], "left")
               .select("field", "source", "made", (F.col("made") - F.coalesce("open", F.lit(0))).alias("agreed"),
                       F.lit(1.0).alias("weight"))).checkpoint()
    copied = F.broadcast if weights.count() <= FEW_SOURCES else lambda rows: rows
    change = None
    while change is None or change > least_change:
        believed = _weighed(open_claims, copied(weights)).groupBy("field", "source").agg(F.sum("credibility").alias("believed"))
        following = (1 + F.col("agreed") + F.coalesce("believed", F.lit(0.0))) / (2 + F.col("made"))
        moved = (weights.join(believed, ["field", "source"], "left")
                 .select("field", "source", "made", "agreed", following.alias("weight"),
                         F.abs(following - F.col("weight")).alias("change"))).checkpoint()
        change = moved.agg(F.max("change")).first()[0] or 0.0
        weights = moved.drop("change")
    argued = _weighed(open_claims, copied(weights)).groupBy("field", "imdb_id", "value").agg(
        F.count("*").alias("claims"), F.max("credibility").alias("credibility")).checkpoint()
    open_claims.unpersist()
    settled = argued.unionByName(
        choices.join(disputed, ["field", "imdb_id"], "left_anti").withColumn("credibility", F.lit(1.0)))
    best = settled.groupBy("field", "imdb_id").agg(F.max("credibility").alias("best"))
    row = F.struct("value", "credibility", "claims")
    chosen = (settled.join(best, ["field", "imdb_id"]).where(F.col("credibility") >= F.col("best") - TIE)
              .groupBy("imdb_id", "field").agg(F.min_by(row, "value").alias("r")).select("imdb_id", "field", "r.*"))
    return chosen, weights.select("field", "source", "weight")
