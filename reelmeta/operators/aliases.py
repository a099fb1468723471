"""Different names of one studio, found by the titles they share.

No spelling rule ties "Fox" to "20th Century Studios". But if sheets use one name
for the very titles for which the catalog uses the other, they are likely the same
studio. A likelihood-ratio test tells such pairs from chance.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmeta.functions.text import sheet_key, strip_ws
from reelmeta.session import work_dir
from reelmeta.sources.tables import scan_catalog

#: A pair of unrelated names scores this much about once in a million.
LEAST_SCORE = 24.0


def _named(uses: DataFrame, studios: DataFrame) -> DataFrame:
    """Distinct ``(imdb_id, studio)``, each name replaced by its preferred spelling."""
    return uses.distinct().join(studios.select("name", "studio"), "name").select("imdb_id", "studio").distinct()


def studio_aliases(sheets: DataFrame, catalog: DataFrame, studios: DataFrame, least_score: float = LEAST_SCORE) -> DataFrame:
    """``sheet_studio, catalog_studio, titles, score`` of each pair of different
    studios that share more titles than chance explains.

    ``studios`` gives the preferred spelling of each name (``name, studio``); names
    that it lacks are ignored. Only titles with a studio on both sides count.
    ``score`` is the likelihood ratio of the four counts of titles: with both
    names, with either one, and with neither."""
    work_dir(sheets.sparkSession)
    typed = _named(sheets.select(sheet_key("imdb_id").alias("imdb_id"), strip_ws("studio").alias("name"))
                   .where("imdb_id IS NOT NULL"), studios)
    listed = _named(scan_catalog(catalog, None).select("imdb_id", strip_ws("import_id").alias("name")), studios)
    typed = typed.join(listed.select("imdb_id").distinct(), "imdb_id", "left_semi").checkpoint()
    listed = listed.join(typed.select("imdb_id").distinct(), "imdb_id", "left_semi").checkpoint()
    typed, listed = typed.withColumnRenamed("studio", "sheet_studio"), listed.withColumnRenamed("studio", "catalog_studio")
    size = lambda side, name: side.groupBy(name).agg(F.count("*").alias(f"{name}_titles"))
    pairs = (typed.join(listed, "imdb_id").where("sheet_studio != catalog_studio")
             .groupBy("sheet_studio", "catalog_studio").agg(F.count("*").alias("titles"))
             .join(size(typed, "sheet_studio"), "sheet_studio").join(size(listed, "catalog_studio"), "catalog_studio")
             .withColumn("all", typed.select(F.count_distinct("imdb_id")).scalar()))
    both, all_, a, b = [F.col(c).cast("double") for c in ("titles", "all", "sheet_studio_titles", "catalog_studio_titles")]

    def term(seen, row, column):
        return F.when(seen > 0, seen * F.ln(seen * all_ / (row * column))).otherwise(0.0)
    score = 2 * (term(both, a, b) + term(a - both, a, all_ - b) + term(b - both, all_ - a, b)
                 + term(all_ - a - b + both, all_ - a, all_ - b))
    return (pairs.where(both * all_ > a * b).select("sheet_studio", "catalog_studio", "titles", score.alias("score"))
            .where(F.col("score") >= least_score))
