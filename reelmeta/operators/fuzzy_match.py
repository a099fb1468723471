"""Matching sheet rows without a usable title ID to titles, beyond literal search.

Titles are compared as sets of character 3-grams of their normalised text
(lower-cased, punctuation to spaces, runs of spaces collapsed, padded), whose
Jaccard similarity tolerates typos, word order and extra words. Candidate
pairs come from MinHash locality-sensitive hashing: an equi-join of distinct
names on bands of ``ROWS`` hashes. All hashes of a band must agree, so weakly
similar names seldom meet. Each candidate is then scored exactly:

``score = jaccard(title grams) + 0.2 * (same release year) + 0.2 * (same studio)``

and the best-scoring title per sheet row is kept with a ``max_by``
aggregate (combined on the map side). Distinct sheet titles are matched
once and joined back to their rows with the hot-key-safe ``lookup_join``.
"""

from __future__ import annotations

from pyspark.ml.feature import HashingTF, MinHashLSH
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmeta.functions.parse import parse_year
from reelmeta.functions.text import has_tt_prefix, strip_ws
from reelmeta.operators.joins import lookup_join

YEAR_WEIGHT = 0.2
STUDIO_WEIGHT = 0.2
#: Names with a similarity of 0.4, the least that matches, miss every band with a
#: chance of 1.4%.
BANDS, ROWS = 65, 3


def normalized_title(c: Column) -> Column:
    cleaned = F.regexp_replace(F.lower(c), r"[^\p{L}\p{N}]+", " ")
    return strip_ws(F.regexp_replace(cleaned, " +", " "))


def title_grams(c: Column, n: int = 3) -> Column:
    padded = F.concat(F.lit(" "), c, F.lit(" "))
    return F.array_distinct(F.transform(F.sequence(F.lit(1), F.greatest(F.length(padded) - n + 1, F.lit(1))),
                                        lambda i: F.substr(padded, i, F.lit(n))))


def _features(df: DataFrame, features: int) -> DataFrame:
    tf = HashingTF(inputCol="grams", outputCol="features", numFeatures=features, binary=True)
    return tf.transform(df.withColumn("grams", title_grams(F.col("norm"))))


def candidate_names(wanted: DataFrame, known: DataFrame, features: int = 1 << 18, seed: int = 11) -> DataFrame:
    """Pairs ``(norm, other)`` of distinct names in the ``norm`` columns of both
    tables that share a band."""
    asked, given = (_features(names.select("norm").distinct(), features) for names in (wanted, known))
    lsh = MinHashLSH(inputCol="features", outputCol="hashes", numHashTables=BANDS * ROWS, seed=seed).fit(given)

    def banded(names: DataFrame) -> DataFrame:
        bands = F.array(*[F.xxhash64(F.lit(b), F.slice("hashes", b * ROWS + 1, ROWS)) for b in range(BANDS)])
        return lsh.transform(names).select("norm", F.explode(bands).alias("band"))
    # Spark takes the bands for as small as the names and would copy them to every task.
    return (banded(asked).join(banded(given).withColumnRenamed("norm", "other").hint("merge"), "band")
            .select("norm", "other").distinct())


def match_titles(sheets: DataFrame, canonical: DataFrame, merged: DataFrame, max_distance: float = 0.6) -> DataFrame:
    """Best title for each sheet row whose ID is unusable but whose title is
    set: ``sheet_id, row_no, matched_id, matched_title, score,
    title_similarity, year_match, studio_match`` (no row when no candidate
    is within ``max_distance`` Jaccard distance)."""
    rows = (sheets.where(~has_tt_prefix(strip_ws("imdb_id")) & (strip_ws("title") != F.lit("")))
            .select("sheet_id", "row_no", normalized_title(F.col("title")).alias("norm"),
                    parse_year("release_year").alias("year"), F.lower(strip_ws("studio")).alias("studio"))
            .where(F.col("norm") != F.lit(""))
            .dropDuplicates(["sheet_id", "row_no"]))
    rows = rows.withColumn("_q", F.xxhash64("norm", "year", "studio"))
    queries = rows.select("_q", "norm", "year", "studio").dropDuplicates(["_q"])

    targets = (canonical.where(F.col("title").isNotNull())
               .join(merged.select("imdb_id", "import_id"), "imdb_id", "left")
               .select("imdb_id", "title", normalized_title(F.col("title")).alias("norm"),
                       F.col("release_year").alias("year"),
                       F.lower(strip_ws("company")).alias("company"), F.lower(strip_ws("import_id")).alias("label"))
               .where(F.col("norm") != F.lit(""))
               # Of titles that score alike only the smallest ID can win.
               .groupBy(F.col("norm").alias("other"), F.col("year").alias("t_year"), "company", "label")
               .agg(F.min(F.struct("imdb_id", "title")).alias("t")))

    mine, theirs = title_grams(F.col("norm")), title_grams(F.col("other"))
    common = F.size(F.array_intersect(mine, theirs))
    similar = (candidate_names(queries, targets.select(F.col("other").alias("norm")))
               .withColumn("sim", common / (F.size(mine) + F.size(theirs) - common))
               .where(F.col("sim") > 1 - max_distance))
    pairs = queries.join(similar.hint("merge"), "norm").join(targets.hint("merge"), "other")
    same_year = F.coalesce(F.col("year") == F.col("t_year"), F.lit(False))
    studio = F.col("studio")
    same_studio = F.coalesce((studio != F.lit("")) & ((studio == F.col("company")) | (studio == F.col("label"))), F.lit(False))
    sim = F.col("sim")
    scored = pairs.select(
        "_q",
        F.struct((sim + F.lit(YEAR_WEIGHT) * same_year.cast("double")
                  + F.lit(STUDIO_WEIGHT) * same_studio.cast("double")).alias("score"),
                 sim.alias("title_similarity"), same_year.alias("year_match"), same_studio.alias("studio_match"),
                 F.col("t.imdb_id").alias("matched_id"), F.col("t.title").alias("matched_title"),
                 ).alias("m"))
    # Highest score first; ties go to the smaller title ID, so the choice is stable.
    order = F.struct((F.lit(0.0) - F.col("m.score")).alias("s"), F.col("m.matched_id").alias("i"))
    best = scored.groupBy("_q").agg(F.min_by("m", order).alias("m"))
    joined = lookup_join(rows.select("sheet_id", "row_no", "_q"), best, "_q", spread=["sheet_id", "row_no"])
    return (joined.where(F.col("m").isNotNull())
            .select("sheet_id", "row_no", "m.matched_id", "m.matched_title", "m.score", "m.title_similarity",
                    "m.year_match", "m.studio_match"))


def matching_accuracy(sheets: DataFrame, canonical: DataFrame, merged: DataFrame) -> tuple[float, int]:
    """Hold out the IDs of sheet rows whose key the title source knows,
    match those rows by text alone, and return ``(share matched to their
    true ID, rows evaluated)``."""
    keyed = (sheets.withColumn("_true", strip_ws("imdb_id"))
             .join(canonical.select(F.col("imdb_id").alias("_true")), "_true", "left_semi"))
    blinded = keyed.withColumn("imdb_id", F.lit(None).cast("string"))
    got = match_titles(blinded, canonical, merged).select("sheet_id", "row_no", "matched_id")
    truth = keyed.select("sheet_id", "row_no", "_true").dropDuplicates(["sheet_id", "row_no"])
    scored = truth.join(got, ["sheet_id", "row_no"], "left")
    r = scored.agg(F.avg((F.coalesce(F.col("matched_id") == F.col("_true"), F.lit(False))).cast("double")),
                   F.count(F.lit(1))).first()
    return float(r[0] or 0.0), int(r[1])
