"""Mix text sources to target weights by weighted fair queueing.

Each source is a queue of its documents in a fixed shuffled order. A document
finishes at the virtual time ``words served from its source so far / the
source's target``, so all sources reach their targets together at time 1.
Serving every queue until then uses up the budget, and the order of finish
times is the order of the mix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelmeta.session import work_dir

WEIGHTS = (5.0, 2.0, 1.0)
SHARE = 1.5
MOST_REPEATS = 2
SEED = 7
WORD = r"[^\x20\x09-\x0D]+"
#: Each queue is summed in this many stretches, so that no task sums a whole source.
STRETCHES = 4096


def word_count(text: Column) -> Column:
    """Words of a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE,
                   most_repeats: int = MOST_REPEATS) -> DataFrame:
    """``(source, source_size, target)`` from each source's size.

    Sources in code-point order (null last) take ``weights`` in turn and
    divide ``share`` times the total. None gets more than ``most_repeats``
    times its size; what it can't use goes to the others by weight. There is
    one row for each source, so the running sums need one task."""
    in_order = Window.orderBy(F.col("source").asc_nulls_last())
    listed = F.array(*[F.lit(float(w)) for w in weights])
    weighted = sizes.select(
        "source", "source_size", (F.col("source_size") * float(most_repeats)).alias("most"),
        F.get(listed, (F.row_number().over(in_order) - 1) % len(weights)).alias("weight"))
    # A source is filled to the brim if the level it needs leaves enough for
    # all the others; sources are asked in the order of those levels.
    everything = Window.partitionBy()
    by_level = Window.orderBy((F.col("most") / F.col("weight")), F.col("source").asc_nulls_last())
    so_far = by_level.rowsBetween(Window.unboundedPreceding, -1)
    onward = by_level.rowsBetween(0, Window.unboundedFollowing)
    budget = F.sum("source_size").over(everything) * float(share)
    levelled = weighted.select(
        "*", budget.alias("budget"),
        (F.coalesce(F.sum("most").over(so_far), F.lit(0.0))
         + F.col("most") / F.col("weight") * F.sum("weight").over(onward) <= budget).alias("full"))
    open_weight = F.sum(F.when(~F.col("full"), F.col("weight"))).over(everything)
    used = F.coalesce(F.sum(F.when(F.col("full"), F.col("most"))).over(everything), F.lit(0.0))
    return levelled.select("source", "source_size",
                           F.when(F.col("full"), F.col("most"))
                           .otherwise((F.col("budget") - used) * F.col("weight") / open_weight).alias("target"))


def mixing_plan(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                weights: tuple[float, ...] = WEIGHTS, share: float = SHARE, most_repeats: int = MOST_REPEATS,
                seed: int = SEED) -> DataFrame:
    """One row per document: ``doc_id``, ``place`` (its hashed place in its
    source's queue), ``size`` in words, ``source_size``, ``target`` of the
    source, ``finish`` (virtual finish time of its first copy) and ``copies``
    (how often the mix takes it, 0 to ``most_repeats``).

    A copy is taken if at least half of it lies within its source's target, so
    a source ends within half a document of it. Null sources form one source.
    Null and blank texts have size 0 and are never taken. Rows that are equal
    in ID, source and text hold one place and are taken together. An empty
    table gives no rows. The same input always gives the same plan."""
    work_dir(documents.sparkSession)
    text = F.col(text_col).cast("string")
    sized = documents.select(
        F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"), word_count(text).alias("size"),
        F.xxhash64(F.lit(seed), F.col(id_col), F.col(source_col), text).alias("place")).checkpoint()
    sized = sized.withColumn("stretch", F.pmod("place", F.lit(STRETCHES)))

    stretches = sized.groupBy("source", "stretch").agg(F.sum("size").alias("stretch_size"))
    targets = source_targets(stretches.groupBy("source").agg(F.sum("stretch_size").alias("source_size")),
                             weights, share, most_repeats)
    earlier = Window.partitionBy("source").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (stretches.withColumn("before", F.coalesce(F.sum("stretch_size").over(earlier), F.lit(0)))
               .join(targets.withColumnRenamed("source", "of_source"), F.col("source").eqNullSafe(F.col("of_source")))
               .select(F.col("source").alias("of_source"), F.col("stretch").alias("of_stretch"), "before",
                       "source_size", "target"))
    queue = Window.partitionBy("source", "stretch").orderBy("place").rangeBetween(Window.unboundedPreceding, 0)
    served = (sized.withColumn("within", F.sum("size").over(queue))
              .join(offsets, F.col("source").eqNullSafe(F.col("of_source")) & (F.col("stretch") == F.col("of_stretch")))
              .withColumn("served", F.col("before") + F.col("within")))
    # Copy c ends after c - 1 rounds of the whole source and this document's turn.
    fits = (F.col("target") - F.col("served") + F.col("size") / 2) / F.col("source_size")
    copies = F.when(F.col("size") > 0, F.least(F.lit(most_repeats), F.greatest(F.lit(0), F.floor(fits) + 1)))
    return served.select("doc_id", "place", "size", "source_size", "target",
                         F.when(F.col("target") > 0, F.col("served") / F.col("target")).alias("finish"),
                         F.coalesce(copies, F.lit(0)).cast("int").alias("copies"))


def mix_sources(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                seed: int = SEED, **options) -> DataFrame:
    """The mixed documents with their own columns, repeated as often as the
    plan takes them and range-sorted by virtual finish time. ``options`` are
    those of ``mixing_plan``, which also says what happens to odd rows."""
    plan = mixing_plan(documents, id_col, text_col, source_col, seed=seed, **options).where(F.col("copies") > 0)
    turns = plan.select(F.col("place").alias("_place"), F.struct("finish", "copies", "source_size", "target").alias("_turn")
                        ).dropDuplicates(["_place"])
    place = F.xxhash64(F.lit(seed), F.col(id_col), F.col(source_col), F.col(text_col).cast("string"))
    mixed = (documents.select(F.struct("*").alias("_row"), place.alias("_place")).join(turns, "_place")
             .select("_row", "_turn", F.explode(F.sequence(F.lit(0), F.col("_turn.copies") - 1)).alias("_copy")))
    finish = F.col("_turn.finish") + F.col("_copy") * F.col("_turn.source_size") / F.col("_turn.target")
    return mixed.orderBy(finish).select("_row.*")


def mixed_sources(spark: SparkSession, tables: str) -> DataFrame:
    """How many words of every document a weighted mix of all sources takes."""
    plan = mixing_plan(spark.read.parquet(f"{tables}/documents.parquet"))
    return plan.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"),
                       "finish")
