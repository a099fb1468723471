"""Group spelling variants of words, found by permuterm rotations.

A word with a terminator behind it, here ``$``, is rotated so that each of its
places comes last once. Two words that differ by one replaced letter then have
equal rotations up to that last letter, and the full rotation of a word with a
letter less is equal to that beginning too. So after one sort, all words that
differ at one place stand together. Such a group has at most one word for each
letter, and a word learns from it how many neighbours it has there and which is
the most frequent, never the list of pairs.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelmeta.llm.text_batches import text_slices
from reelmeta.session import work_dir

SHORTEST = 7
LEAST_COUNT = 2
RATIO = 10
#: Longer rotations are sorted by their hash.
LONG = 100
COUNTED_AT_ONCE = 500_000


def word_counts(documents: DataFrame, text_col: str = "text", shortest: int = SHORTEST,
                least: int = LEAST_COUNT) -> DataFrame:
    """``(word, n)``: runs of at least ``shortest`` Latin letters, A-Z as a-z, that
    occur ``least`` times or more in all texts."""
    words = re.compile(f"[a-zÀ-ÿ]{{{shortest},}}")

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counted: Counter[str] = Counter()
        for batch in batches:
            for _, texts in text_slices(batch, "text"):
                for text in texts.to_pylist():
                    counted.update(words.findall(text.encode().lower().decode()))
                if len(counted) > COUNTED_AT_ONCE:
                    yield _count_batch(counted)
                    counted = Counter()
        yield _count_batch(counted)

    return (documents.select(F.col(text_col).cast("string").alias("text")).mapInArrow(count, "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least))


def _count_batch(counted: Counter[str]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(counted.keys(), pa.string()), pa.array(counted.values(), pa.int64())], ["word", "n"])


def _rotations(words: DataFrame, long: bool) -> DataFrame:
    """``(turned, letter, n, first, at, word_key)``: every rotation of every word
    without its last ``letter``, and every whole rotation, which has no ``letter``.
    ``first`` marks the first of equal letters in a row: leaving out any of these
    gives the same word. ``at`` is where the letter stands. Only ``long`` rotations
    are hashed, and only they need ``word_key`` to find their word again."""
    length = F.char_length("word")
    steps = words.select("word", "n", F.explode(F.sequence(F.lit(0), 2 * length)).alias("step"))
    at, without = F.floor(F.col("step") / 2).cast("int"), F.col("step") % 2
    steps = steps.select("word", "n", at.alias("at"), without.alias("without"))
    size = F.char_length("word") + 1 - F.col("without")
    turned = F.concat(F.substr("word", F.col("at") + 1 + F.col("without")), F.lit("$"), F.substr("word", F.lit(1), F.col("at")))
    letter = F.when(F.col("without") == 1, F.substr("word", F.col("at") + 1, F.lit(1)))
    first = (F.col("at") == 0) | (F.substr("word", F.col("at"), F.lit(1)) != F.substr("word", F.col("at") + 1, F.lit(1)))
    return steps.where(size > LONG if long else size <= LONG).select(
        (F.sha2(turned, 256) if long else turned).alias("turned"), letter.alias("letter"), "n", (first & letter.isNotNull()).alias("first"),
        *([F.col("at"), F.sha2("word", 256).alias("word_key")] if long else []))


def _near(words: DataFrame, long: bool) -> DataFrame:
    """``(word, count, n, near)``: for each group that a word shares with others,
    how many neighbours it has there, and the most frequent one with its ``n``."""
    ranked = Window.partitionBy("turned").orderBy(F.col("letter").isNull(), F.desc("n"), "letter")
    group = ranked.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    one = F.struct("n", "letter")
    grouped = _rotations(words, long).select(
        "*", F.count("letter").over(group).alias("letters"), F.count_if("first").over(group).alias("firsts"),
        F.first(one).over(group).alias("best"), F.lead(one).over(ranked).alias("next"), F.row_number().over(ranked).alias("rank"),
        F.min(F.when(F.col("first"), F.struct((-F.col("n")).alias("n"), "letter"))).over(group).alias("best_first"),
        F.max(F.when(F.col("letter").isNull(), F.col("n"))).over(group).alias("whole_n"))

    def entry(when: Column, count: Column, n: Column, letter: Column) -> Column:
        return F.when(when, F.struct(count.cast("long").alias("count"), n.alias("n"), letter.alias("other")))

    other = F.when(F.col("rank") == 1, F.col("next")).otherwise(F.col("best"))
    has_letter = F.col("letter").isNotNull()
    entries = F.array(
        entry(has_letter & (F.col("letters") > 1), F.col("letters") - 1, other["n"], other["letter"]),
        entry(F.col("first") & F.col("whole_n").isNotNull(), F.lit(1), F.col("whole_n"), F.lit("")),
        entry(~has_letter & (F.col("firsts") > 0), F.col("firsts"), -F.col("best_first.n"), F.col("best_first.letter")))
    met = (grouped.where((F.col("letters") > 1) | ((F.col("firsts") > 0) & F.col("whole_n").isNotNull()))
           .withColumn("entry", F.explode(entries)).where(F.col("entry").isNotNull()))
    if long:
        keyed = words.where(F.char_length("word") >= LONG).select(F.sha2("word", 256).alias("word_key"), "word")
        met = met.select("word_key", "at", "letter", "entry").join(keyed, "word_key")
        head = F.substr("word", F.lit(1), F.col("at"))
        tail = F.substr("word", F.col("at") + 1 + F.when(F.col("letter").isNull(), 0).otherwise(1))
    else:
        head, tail = F.substring_index("turned", "$", -1), F.substring_index("turned", "$", 1)
        met = met.withColumn("word", F.concat(head, F.coalesce("letter", F.lit("")), tail))
    return met.select("word", "entry.count", "entry.n", F.concat(head, "entry.other", tail).alias("near"))


def _roots(forms: DataFrame) -> DataFrame:
    """``(word, root)``: where the chain of ``form`` from ``word`` ends. Each round
    doubles the steps taken. Counts grow along a chain, so it is short and has no
    circles."""
    roots = forms.select("word", F.col("form").alias("root")).checkpoint()
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        moved = roots.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root"),
                                                           F.col("further").isNotNull().alias("moved")).checkpoint()
        roots = moved.drop("moved")
        if moved.where("moved").isEmpty():
            return roots


def group_spellings(words: DataFrame, ratio: int = RATIO) -> DataFrame:
    """One row per row of ``words``, which are ``(word, n)``, distinct and without
    ``$``: ``word``; its ``form``, the most frequent word that differs by one
    inserted, left out or replaced letter (the smallest of equally frequent ones),
    if that occurs at least ``ratio`` times as often; ``root``, where following the
    forms ends; ``n``; ``n_near``, the number of words that differ by one letter; and
    ``form_n``.

    Words of any length are compared in whole. Null words are left out, further
    columns are ignored, and an empty table gives no rows."""
    work_dir(words.sparkSession)
    words = words.where(F.col("word").isNotNull()).select("word", "n").checkpoint()
    short, long = words.where(F.char_length("word") <= LONG), words.where(F.char_length("word") >= LONG)
    near = (_near(short, False).unionByName(_near(long, True)).groupBy("word")
            .agg(F.sum("count").alias("n_near"), F.min(F.struct((-F.col("n")).alias("n"), "near")).alias("best")))
    taken = -F.col("best.n") >= ratio * F.col("n")
    known = (words.join(near, "word", "left")
             .select("word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(taken, F.col("best.near")).alias("form"),
                     F.when(taken, -F.col("best.n")).alias("form_n")).checkpoint())
    roots = _roots(known.where(F.col("form").isNotNull()))
    return known.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def spelling_variants(documents: DataFrame, text_col: str = "text") -> DataFrame:
    """The spelling variants among all words of the texts, as in ``group_spellings``.
    Null and empty texts have no words; repeated rows count."""
    return group_spellings(word_counts(documents, text_col))
