"""Searches by whole words: loglines ranked by BM25, and titles for misspelt terms."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelmeta.functions.dedup import first_delivery
from reelmeta.operators.joins import lookup_join, shuffle_partitions
from reelmeta.operators.search import is_small, search_titles_batch
from reelmeta.operators.titles import canonical_titles, casefold

K1, B = 1.2, 0.75
RESULTS = 10


def text_words(text: Column) -> Column:
    """The runs of letters, marks and numbers of a text, case-folded."""
    return F.regexp_extract_all(casefold(text), F.lit(r"[\p{L}\p{M}\p{N}]+"), F.lit(0))


def _asked(searches: DataFrame) -> DataFrame:
    """One row per search, its first delivery, with its distinct ``words`` and ``k``,
    the number of results it wants."""
    first = first_delivery(searches.select("query_id", "term", "year", "result_limit", "received_at"), "query_id", "received_at")
    return first.select("query_id", "year", F.coalesce("result_limit", F.lit(RESULTS)).alias("k"),
                        F.array_sort(F.array_distinct(text_words(F.col("term")))).alias("words")).where(F.size("words") > 0)


def _ranked(found: DataFrame, per: str, order: list[Column], most: int) -> DataFrame:
    """Rank ``found`` for each ``per``. ``most`` is the greatest number of results that
    any search wants, so each task passes on no more than these."""
    rank = F.row_number().over(Window.partitionBy(per).orderBy(*order))
    return found.withColumn("rank", rank).where(F.col("rank") <= most)


def search_loglines(merged: DataFrame, searches: DataFrame) -> DataFrame:
    """``(query_id, rank, imdb_id, logline, score)``: the catalog loglines that fit each
    search best by BM25. Loglines without any of its words are left out.

    Searches for the same words are scored once, only words that are searched for are
    counted, and the loglines that hold a frequent word are spread over many tasks.
    Scores grow with loglines times searches, so only the best of each task move."""
    asked = _asked(searches).withColumn("ask", F.xxhash64("words")).checkpoint()
    most = asked.agg(F.max("k")).first()[0] or 0
    documents = merged.select("imdb_id", text_words(F.col("logline")).alias("words")).where(F.size("words") > 0)
    total, mean = documents.agg(F.count("*"), F.avg(F.size("words"))).first()

    wanted = asked.select("ask", "words").dropDuplicates(["ask"]).select("ask", F.explode("words").alias("word"))
    held = (documents.select("imdb_id", F.size("words").alias("length"), F.explode("words").alias("word"))
            .join(wanted.select("word").distinct(), "word", "left_semi")
            .groupBy("imdb_id", "word").agg(F.count("*").alias("f"), F.first("length").alias("length"))).checkpoint()
    counts = held.groupBy("word").agg(F.count("*").alias("_n"))
    rarity = F.log(1 + (F.lit(total) - F.col("_n") + 0.5) / (F.col("_n") + 0.5))
    weights = counts.select("word", rarity.alias("rarity"))
    weighed = wanted.join(weights, "word")
    if is_small(wanted):
        # A logline has one task, so what the searches find in it is summed there.
        met = held.repartition(shuffle_partitions(held), "imdb_id").join(F.broadcast(weighed), "word")
    else:
        met = lookup_join(held, weighed, "word", spread=["imdb_id"], counts=counts)
    fit = F.col("rarity") * (K1 + 1) * F.col("f") / (F.col("f") + K1 * (1 - B + B * F.col("length") / F.lit(mean)))
    scored = met.groupBy("ask", "imdb_id").agg(F.round(F.sum(fit), 6).alias("score"))
    best = _ranked(scored, "ask", [F.desc("score"), F.col("imdb_id")], most)
    return (asked.select("query_id", "ask", "k").join(best, "ask").where(F.col("rank") <= F.col("k"))
            .join(merged.select("imdb_id", "logline"), "imdb_id").select("query_id", "rank", "imdb_id", "logline", "score"))


def _reach(word: Column) -> Column:
    """How many typing errors a word of this length may have."""
    length = F.char_length(word)
    return F.when(length < 3, 0).when(length < 6, 1).otherwise(2)


def _with_letters_left_out(word: Column, most: Column) -> Column:
    """``word`` and what is left of it without one letter, or two if ``most`` is 2."""
    def shorter(w: Column) -> Column:
        return F.transform(F.sequence(F.lit(1), F.char_length(w)), lambda i: F.concat(F.substr(w, F.lit(1), i - 1), F.substr(w, i + 1)))
    nothing = F.array().cast("array<string>")
    one = F.when(most > 0, shorter(word)).otherwise(nothing)
    two = F.when(most > 1, F.flatten(F.transform(F.filter(one, lambda w: w != ""), shorter))).otherwise(nothing)
    return F.array_distinct(F.concat(F.array(word), one, two))


def closest_titles(titles: DataFrame, searches: DataFrame) -> DataFrame:
    """``(query_id, rank, imdb_id, title, year, distance)`` for searches that
    ``search_titles_batch`` has no answer for: the titles that hold every word of the
    term with few typing errors, those with the fewest first.

    Two words within reach of each other share a form with letters left out, so one
    join finds them. Only the rarest word of a search brings candidates, which are then
    compared word by word."""
    answered = search_titles_batch(titles, searches).select("query_id").distinct()
    asked = _asked(searches).join(answered, "query_id", "left_anti").checkpoint()
    most, longest = asked.agg(F.max("k"), F.max(F.array_max(F.transform("words", F.char_length)))).first()
    names = (canonical_titles(titles, columns=("title", "release_year"))
             .select("imdb_id", "title", F.col("release_year").alias("year"), F.array_distinct(text_words(F.col("title"))).alias("held"))
             .where(F.size("held") > 0)).checkpoint()
    held = names.select("imdb_id", F.explode("held").alias("held_word")).where(F.char_length("held_word") <= (longest or 0) + 2)
    known = held.groupBy("held_word").agg(F.count("*").alias("titles"))

    words = asked.select(F.explode("words").alias("word")).distinct()
    # Spark takes the forms for as small as the titles and would copy them to every task.
    near = (words.select("word", F.explode(_with_letters_left_out(F.col("word"), _reach(F.col("word")))).alias("form"))
            .join(known.select("held_word", "titles", F.explode(_with_letters_left_out(F.col("held_word"), F.lit(2))).alias("form"))
                  .hint("merge"), "form")
            .select("word", "held_word", "titles").distinct()
            .where(F.levenshtein("word", "held_word") <= _reach(F.col("word")))).checkpoint()
    brings = near.groupBy("word").agg(F.sum("titles").alias("titles"))
    rarest = (asked.select("query_id", F.explode("words").alias("word")).join(brings, "word", "left")
              .groupBy("query_id").agg(F.min_by("word", F.struct(F.coalesce("titles", F.lit(0)), "word")).alias("word")))
    same_year = (F.coalesce("asked_year", F.lit(0)) == 0) | F.coalesce(F.col("asked_year") == F.col("year"), F.lit(False))
    candidates = (rarest.join(near.select("word", "held_word"), "word").join(held.hint("merge"), "held_word").select("query_id", "imdb_id").distinct()
                  .join(asked.withColumnRenamed("year", "asked_year"), "query_id").join(names.hint("merge"), "imdb_id").where(same_year))
    errors = F.transform("words", lambda w: F.array_min(F.transform("held", lambda h: F.levenshtein(w, h))))
    within = F.forall(F.arrays_zip(F.col("words"), F.col("errors")), lambda x: x["errors"] <= _reach(x["words"]))
    found = (candidates.withColumn("errors", errors).where(within)
             .withColumn("distance", F.aggregate("errors", F.lit(0), lambda a, b: a + b)))
    order = [F.col("distance"), F.desc_nulls_last("year"), F.col("imdb_id")]
    return (_ranked(found, "query_id", order, most or 0).where(F.col("rank") <= F.col("k"))
            .select("query_id", "rank", "imdb_id", "title", "year", "distance"))
