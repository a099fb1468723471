"""Delete runs of lines that an earlier document (or an earlier place in the
same one) already holds.

A document is a sequence of line IDs. Prefix doubling names the stretches of
1, 2, 4, ... lines that begin at each line: a stretch's name is made from the
names of its halves. From these names every suffix gets the name of its
shortest beginning with enough words. Suffixes that share this name form an
interval of the suffix array whose longest common prefix is long enough to
delete. The first of them stays, the others are later copies, and overlapping
copies join into maximal runs. Only names travel between tasks, not texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelmeta.llm.mixing import WORD

LEAST_WORDS = 50


def _line_table(documents: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``(doc, line, name, words)`` for every line with a word; ``doc`` is
    the ID and a hash of the text, so equal rows count as one document."""
    text = F.col(text_col).cast("string")
    lines = F.transform(F.split(text, "\n", -1), lambda x, i: F.struct(
        i.alias("line"), F.xxhash64(x).alias("name"), F.regexp_count(x, F.lit(WORD)).alias("words")))
    return (documents.where(text.isNotNull())
            .select(F.struct(F.col(id_col).alias("id"), F.xxhash64(text).alias("hash")).alias("doc"),
                    F.filter(lines, lambda x: x["words"] > 0).alias("lines"))
            .groupBy("doc").agg(F.first("lines").alias("lines"))
            .select("doc", F.inline("lines")))


def _stretch_names(lines: DataFrame, least_words: int) -> tuple[DataFrame, int]:
    """Add ``from_k`` and ``upto_k``, the names of the 2**k lines that begin
    and end at a line, as far as ``least_words`` words can need them."""
    order = Window.partitionBy("doc").orderBy("line")
    levels = max(1, least_words.bit_length())
    named = lines.withColumn("from_0", F.col("name")).withColumn("upto_0", F.col("name"))
    for k in range(1, levels):
        half = 1 << (k - 1)
        named = named.withColumn(f"from_{k}", F.xxhash64(f"from_{k - 1}", F.lead(f"from_{k - 1}", half).over(order)))
    return named.select("*", *[F.lag(f"from_{k}", (1 << k) - 1).over(order).alias(f"upto_{k}")
                               for k in range(1, levels)]), levels


def _run_name(count: Column, first: list[Column], last: list[Column]) -> Column:
    """One name for a run of ``count`` lines from the two stretches of the
    largest power of two that together cover it."""
    name = F.xxhash64(count, first[0], last[0])
    for k in range(1, len(first)):
        name = F.when(count >= (1 << k), F.xxhash64(count, first[k], last[k])).otherwise(name)
    return name


def repeated_runs(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  least_words: int = LEAST_WORDS) -> DataFrame:
    """``(doc, runs)``: for each document with later copies, the line ranges
    ``(start, stop)`` to delete, both included."""
    lines = _line_table(documents, id_col, text_col)
    upto = Window.partitionBy("doc").orderBy("line").rowsBetween(Window.unboundedPreceding, 0)
    lines = (lines.withColumn("ends", F.sum("words").over(upto)).withColumn("begins", F.col("ends") - F.col("words")))
    named, levels = _stretch_names(lines, least_words)

    # The shortest run of enough words that begins (ends) at each line.
    ahead = Window.partitionBy("doc").orderBy("begins").rangeBetween(0, least_words - 1)
    behind = Window.partitionBy("doc").orderBy("ends").rangeBetween(1 - least_words, 0)
    own = lambda side: [F.col(f"{side}_{k}") for k in range(levels)]
    runs = named.select(
        "doc",
        F.struct(F.col("line").alias("start"), F.last("line").over(ahead).alias("stop"),
                 (F.last("ends").over(ahead) - F.col("begins")).alias("words"),
                 _run_name(F.count("*").over(ahead), own("from"), [F.last(c).over(ahead) for c in own("upto")]).alias("name")
                 ).alias("forth"),
        F.struct(F.first("line").over(behind).alias("start"), F.col("line").alias("stop"),
                 (F.col("ends") - F.first("begins").over(behind)).alias("words"),
                 _run_name(F.count("*").over(behind), [F.first(c).over(behind) for c in own("from")], own("upto")).alias("name")
                 ).alias("back"))
    runs = (runs.select("doc", F.inline(F.array("forth", "back"))).where(F.col("words") >= least_words)
            .select("name", F.struct("doc", "start").alias("at"), "stop"))

    firsts = (runs.groupBy("name").agg(F.min("at").alias("first"), F.max("at").alias("latest"))
              .where(F.col("first") < F.col("latest")).select("name", "first"))
    copies = (runs.join(firsts, "name").where(F.col("at") > F.col("first"))
              .select("at.doc", "at.start", "stop").groupBy("doc", "start").agg(F.max("stop").alias("stop")))
    before = Window.partitionBy("doc").orderBy("start")
    reached = F.max("stop").over(before.rowsBetween(Window.unboundedPreceding, -1))
    joined = copies.withColumn("opens", F.coalesce(F.col("start") > reached + 1, F.lit(True)).cast("int"))
    return (joined.withColumn("run", F.sum("opens").over(before))
            .groupBy("doc", "run").agg(F.min("start").alias("start"), F.max("stop").alias("stop"))
            .groupBy("doc").agg(F.collect_list(F.struct("start", "stop")).alias("runs")))


def drop_repeated_runs(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       least_words: int = LEAST_WORDS, removed_col: str | None = None) -> DataFrame:
    """``documents`` without the later copies of repeated line runs of at
    least ``least_words`` words; "earlier" means a smaller ID, then an earlier
    line. ``removed_col`` adds the number of deleted lines.

    All rows and columns stay; a text whose lines are all later copies becomes
    empty. Lines are compared exactly. Blank lines neither break a run nor
    count in it. Null texts stay null. Rows equal in ID and text count as one
    document and are treated alike. An empty table gives no rows."""
    runs = repeated_runs(documents, id_col, text_col, least_words).select(
        F.col("doc.id").alias("_id"), F.col("doc.hash").alias("_hash"), F.col("runs").alias("_runs"))
    rows = documents.select(F.struct("*").alias("_row"), F.col(id_col).alias("_own_id"),
                            F.xxhash64(F.col(text_col).cast("string")).alias("_own_hash"))
    found = rows.join(runs, F.col("_own_id").eqNullSafe(F.col("_id")) & (F.col("_own_hash") == F.col("_hash")), "left")
    text = F.col(f"_row.`{text_col}`")
    lines = F.split(text, "\n", -1)
    kept = F.filter(lines, lambda _, i: ~F.exists("_runs", lambda r: (i >= r["start"]) & (i <= r["stop"])))
    out = [F.when(F.col("_runs").isNull(), text).otherwise(F.array_join(kept, "\n")).alias(c) if c == text_col
           else F.col(f"_row.`{c}`") for c in documents.columns]
    if removed_col:
        removed = F.aggregate("_runs", F.lit(0), lambda n, r: n + r["stop"] - r["start"] + 1)
        out.append(F.coalesce(removed, F.lit(0)).alias(removed_col))
    return found.select(*out)


def deduplicated_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Every document without the long passages that earlier documents hold."""
    documents = spark.read.parquet(f"{tables}/documents.parquet")
    return drop_repeated_runs(documents, removed_col="removed_lines").select("doc_id", "text", "removed_lines")
