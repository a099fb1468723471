"""Sheets whose titles nearly all stand in one other sheet."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelmeta.operators.enrich import sheet_distinct_ids

PERCENT = 90


def redundant_sheets(sheets: DataFrame, percent: int = PERCENT) -> DataFrame:
    """``(sheet_id, covered_by, titles, shared)`` for each sheet of whose titles another
    one holds at least ``percent``: the one that holds most, then the smaller one, then
    the smaller ID.

    Sheets with the same titles are compared as one. Another sheet that holds enough of
    a sheet's titles must hold one of its few rarest, so only these look for partners:
    a title that stands in every sheet brings none, unless a sheet has little else."""
    ids = sheet_distinct_ids(sheets).checkpoint()
    sets = ids.groupBy("sheet_id").agg(F.count("*").alias("titles"), F.sum(F.xxhash64("imdb_id").cast("decimal(38,0)")).alias("hashes"),
                                       F.bit_xor(F.xxhash64(F.lit(1), "imdb_id")).alias("mixed"))
    same = Window.partitionBy("titles", "hashes", "mixed").orderBy("sheet_id")
    whole = same.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    first = F.first("sheet_id").over(whole)
    sets = sets.select("sheet_id", "titles", first.alias("first"), F.nth_value("sheet_id", 2).over(whole).alias("second")).checkpoint()
    equal = sets.where(F.col("second").isNotNull()).select(
        "sheet_id", F.when(F.col("sheet_id") == F.col("first"), F.col("second")).otherwise(F.col("first")).alias("covered_by"),
        "titles", F.col("titles").alias("shared"))

    heads = sets.where(F.col("sheet_id") == F.col("first"))
    held = ids.join(heads.select("sheet_id", "titles"), "sheet_id")
    common = held.groupBy("imdb_id").agg(F.count("*").alias("sheets"))
    rarest = F.row_number().over(Window.partitionBy("sheet_id").orderBy("sheets", "imdb_id"))
    needed = F.ceil(F.col("titles") * percent / 100)
    asking = (held.join(heads.where("second IS NULL").select("sheet_id"), "sheet_id", "left_semi").join(common, "imdb_id")
              .withColumn("place", rarest).where(F.col("place") <= F.col("titles") - needed + 1)
              .select("imdb_id", "sheet_id", "titles"))
    other = held.select("imdb_id", F.col("sheet_id").alias("other"), F.col("titles").alias("other_titles"))
    pairs = (asking.join(other, "imdb_id").where((F.col("other") != F.col("sheet_id")) & (F.col("other_titles") * 100 >= F.col("titles") * percent))
             .select("sheet_id", "titles", "other", "other_titles").distinct())
    shared = (pairs.join(ids, "sheet_id").join(ids.select(F.col("sheet_id").alias("other"), "imdb_id"), ["other", "imdb_id"])
              .groupBy("sheet_id", "titles", "other", "other_titles").agg(F.count("*").alias("shared"))
              .where(F.col("shared") * 100 >= F.col("titles") * percent))
    best = F.struct("other", "shared")
    covered = (shared.groupBy("sheet_id", "titles").agg(F.min_by(best, F.struct(-F.col("shared"), "other_titles", "other")).alias("best"))
               .select("sheet_id", F.col("best.other").alias("covered_by"), "titles", "best.shared"))
    return equal.unionByName(covered)
