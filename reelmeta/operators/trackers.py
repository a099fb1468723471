"""Jobs that look across all sheets: one tracker row per title, and one
spelling per studio."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmeta.functions.json_fields import extract_company
from reelmeta.functions.text import is_blank_cell, sheet_key, strip_ws
from reelmeta.operators.titles import casefold
from reelmeta.sources.tables import scan_titles

TRACKED = ("title", "genres", "release_year", "fresh_vs_returning", "studio")


def consolidated_tracker(enriched: DataFrame) -> DataFrame:
    """One row per usable title ID over all enriched sheets: for each of
    ``TRACKED`` the value that most sheets hold (then the smallest), ``sheets``,
    and ``conflicts``, the fields on which sheets disagree.

    A sheet counts once for each value. The values of one title are counted
    before they meet, so a title that is in every sheet stays small."""
    fields = [F.struct(F.lit(c).alias("field"), strip_ws(c).alias("value")) for c in TRACKED]
    held = (enriched.select(sheet_key("imdb_id").alias("imdb_id"), "sheet_id", F.inline(F.array(
        F.struct(F.lit("").alias("field"), F.lit(None).cast("string").alias("value")), *fields)))
        .where(F.col("imdb_id").isNotNull() & ((F.col("field") == "") | ~is_blank_cell("value"))).distinct())
    counted = held.groupBy("imdb_id", "field", "value").agg(F.count("sheet_id").alias("n"))

    def of(field, column):
        return F.when(F.col("field") == field, column)

    by_use = F.struct(-F.col("n"), F.col("value"))
    merged = counted.groupBy("imdb_id").agg(
        *[F.min_by("value", of(c, by_use)).alias(c) for c in TRACKED], F.max(of("", F.col("n"))).alias("sheets"),
        *[F.count(of(c, F.lit(1))).alias(f"n_{c}") for c in TRACKED])
    split = F.array(*[F.when(F.col(f"n_{c}") > 1, F.lit(c)) for c in sorted(TRACKED)])
    return merged.select("imdb_id", *TRACKED, "sheets", F.array_compact(split).alias("conflicts"))


def reconciled_studios(sheets: DataFrame, catalog: DataFrame, titles: DataFrame) -> DataFrame:
    """One row per studio name in the three tables with its uses in each and
    ``studio``, the most used of the names that differ only in case, spaces,
    punctuation and the like (ties go to the smallest). Copies of a row count
    once; names without a letter or digit are left out."""
    names = {"sheet_uses": sheets.select(strip_ws("studio").alias("name"), F.xxhash64(*sheets.columns).alias("row")),
             "catalog_uses": catalog.select(strip_ws("import_id").alias("name"), F.xxhash64(*catalog.columns).alias("row")),
             "title_uses": scan_titles(titles).select(strip_ws(extract_company("companies")).alias("name"),
                                                      F.xxhash64("*").alias("row"))}
    used = reduce(DataFrame.unionByName, [t.where("name != ''").distinct().withColumn("table", F.lit(k))
                                          for k, t in names.items()])
    counted = (used.groupBy("name").agg(F.count("*").alias("uses"), *[F.count_if(F.col("table") == k).alias(k) for k in names])
               .withColumn("key", F.regexp_replace(casefold(F.col("name")), r"[^\p{L}\p{M}\p{N}]", "")).where("key != ''"))
    preferred = counted.groupBy("key").agg(F.min_by("name", F.struct(-F.col("uses"), F.col("name"))).alias("studio"))
    return counted.join(preferred, "key").select("name", "studio", *names)
