"""Find personal data by fixed patterns and by the contexts they appear in.

Addresses, numbers and the like that fixed patterns find are the seeds. The
words before a seed are a lexical pattern. Patterns and the identifiers that
follow them form a graph over the whole corpus: a pattern is as good as the
share of known identifiers behind it, an unknown identifier is as likely as
the patterns before it. After a few rounds of scoring, the identifiers behind
reliable patterns are found too, wherever they stand.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelmeta.session import work_dir

#: Possessive repeats and the starts at a run's edge find the same matches as
#: plain ones, without trying again inside long runs.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
KINDS = ("email", "ip", "card", "phone")
#: A word that may be an identifier: it holds an @ or at least four digits.
IDENTIFIER = r"(?<![^\x20\x09-\x0D])(?=[^\x20\x09-\x0D@0-9]*+(?:@|[0-9](?:[^\x20\x09-\x0D0-9]*+[0-9]){3}))[^\x20\x09-\x0D]++"
#: The last two words of the text before a match.
CONTEXT = r"(?s)^(?:.*[\x20\x09-\x0D])?([^\x20\x09-\x0D]++[\x20\x09-\x0D]++[^\x20\x09-\x0D]++)[\x20\x09-\x0D]*+$"
#: Stands for the kind of words that may be identifiers.
WORD = -1

ROUNDS = 3
LEAST_SEEDS = 3
LEAST_SCORE = 0.8


def _matches(text: Column, kind: int, pattern: str, possible: Column) -> Column:
    """The matches of one kind in order: ``rank`` (the kind), ``skipped`` and
    ``size`` (code points since the match before, and of this one), ``value`` and
    ``context``. ``possible`` is a cheap test that a text can hold a match at all."""
    # The text between matches tells where they stand; the last part has no match.
    parts = F.zip_with(F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), lambda before, value: F.struct(
        F.lit(kind).alias("rank"), F.length(before).alias("skipped"), F.length(value).alias("size"), value.alias("value"),
        F.when(value.isNotNull(), F.lower(F.regexp_extract(before, CONTEXT, 1))).alias("context")))
    return F.when(possible, F.filter(parts, lambda m: m["value"].isNotNull())).otherwise(F.array().cast(
        "array<struct<rank:int,skipped:int,size:int,value:string,context:string>>"))


def _luhn(digits: Column) -> Column:
    """Whether a string of digits has a right check digit."""
    def add(total: Column, i: Column) -> Column:
        digit = F.substring(digits, -i, F.lit(1)).cast("int") * F.when(i % 2 == 0, 2).otherwise(1)
        return total + F.when(digit > 9, digit - 9).otherwise(digit)
    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add) % 10 == 0


def _all_matches(text: Column) -> Column:
    email, ip, card, phone = range(len(KINDS))
    return F.concat(_matches(text, email, EMAIL, text.contains("@")), _matches(text, ip, IP, text.rlike(r"[0-9]\.[0-9]")),
                    _matches(text, card, CARD, text.rlike("[0-9]")), _matches(text, phone, PHONE, text.contains("+")),
                    _matches(text, WORD, IDENTIFIER, text.rlike("[0-9@]")))


def _valid(rank: Column, value: Column) -> Column:
    """Whether a match of a fixed pattern is what it looks like."""
    digits = F.regexp_replace(value, "[^0-9]", "")
    kind = dict(zip(KINDS, range(len(KINDS))))
    return (F.when(rank == kind["ip"], F.forall(F.split(value, r"\."), lambda part: F.coalesce(part.try_cast("int") <= 255, F.lit(False))))
            .when(rank == kind["card"], F.when(F.length(digits).between(12, 19), _luhn(digits)).otherwise(False))
            .when(rank == kind["phone"], F.length(digits).between(9, 15)).otherwise(rank == kind["email"]))


def _placed_spans(source: DataFrame) -> DataFrame:
    """``row, doc_id`` and the arrays ``base`` (valid matches of the fixed patterns)
    and ``others`` (words that may be identifiers and touch none of these).

    Running sums over the matches of a text give their places, so the time grows in
    proportion to their number, also in a log file with 100,000 addresses."""
    matches = (source.select("row", "doc_id", F.posexplode_outer(_all_matches(F.col("text"))).alias("place", "m"))
               .select("row", "doc_id", "place", "m.*").withColumn("base", _valid(F.col("rank"), F.col("value"))).repartition("row"))
    in_order = Window.partitionBy("row", "rank").orderBy("place")
    stop = F.sum(F.col("skipped") + F.col("size")).over(in_order).cast("int")
    placed = matches.withColumn("stop", stop).withColumn("start", F.col("stop") - F.col("size"))
    text = Window.partitionBy("row")
    reached = F.max(F.when(F.col("base"), F.col("stop"))).over(text.orderBy("start").rangeBetween(Window.unboundedPreceding, 0))
    ahead = F.min(F.when(F.col("base"), F.col("start"))).over(text.orderBy(F.desc("start")).rowsBetween(Window.unboundedPreceding, 0))
    free = (F.coalesce(reached, F.lit(0)) <= F.col("start")) & (F.coalesce(ahead, F.col("stop")) >= F.col("stop"))
    span = F.struct("start", "rank", "stop", "value", "context")
    return (placed.withColumn("free", (F.col("rank") == WORD) & free).groupBy("row", "doc_id")
            .agg(F.array_sort(F.collect_list(F.when(F.col("base"), span))).alias("base"),
                 F.collect_list(F.when(F.col("free"), span)).alias("others")))


def reliable_identifiers(found: DataFrame, rounds: int = ROUNDS, least_seeds: int = LEAST_SEEDS,
                         least_score: float = LEAST_SCORE) -> DataFrame:
    """``(value, rank)`` of unknown identifiers that reliable patterns precede,
    from rows of ``base`` and ``others`` spans. ``rank`` is the kind's place in
    ``KINDS``."""
    spans = found.select(F.explode(F.concat(
        F.transform("base", lambda s: F.struct(s["context"].alias("context"), s["value"].alias("value"), s["rank"].alias("rank"))),
        F.transform("others", lambda s: F.struct(s["context"].alias("context"), s["value"].alias("value"), F.lit(-1).alias("rank")))
    )).alias("s")).select("s.*").where("context != ''")
    edges = spans.groupBy("context", "value", "rank").agg(F.count("*").alias("n"))
    # Only contexts that precede enough different seeds of one kind are patterns.
    patterns = (edges.where("rank >= 0").groupBy("context", F.col("rank").alias("kind"))
                .agg(F.count("*").alias("seeds")).where(F.col("seeds") >= least_seeds)
                .groupBy("context").agg(F.max_by("kind", F.struct("seeds", "kind")).alias("kind")))
    graph = edges.join(patterns, "context").checkpoint()
    scores = None
    for _ in range(rounds):
        if scores is None:
            scored = graph.withColumn("score", (F.col("rank") == F.col("kind")).cast("double"))
        else:
            scored = (graph.join(scores, ["value", "kind"], "left")
                      .withColumn("score", F.when(F.col("rank") == F.col("kind"), 1.0).when(F.col("rank") >= 0, 0.0)
                                  .otherwise(F.coalesce("likely", F.lit(0.0)))))
        trusted = scored.groupBy("context", "kind").agg((F.sum("score") / F.count("*")).alias("trust"))
        scores = (graph.where("rank < 0").join(trusted, ["context", "kind"]).groupBy("value", "kind")
                  .agg((F.sum(F.col("trust") * F.col("n")) / F.sum("n")).alias("likely")))
    return (scores.where(F.col("likely") >= least_score).groupBy("value")
            .agg(F.max_by("kind", F.struct("likely", "kind")).alias("rank")))


def find_personal_data(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", **scoring) -> DataFrame:
    """One row per document: ``doc_id`` and the arrays ``base`` (spans of the
    fixed patterns) and ``added`` (spans found by context), each with
    ``start``, ``rank`` (place in ``KINDS``), ``stop`` (exclusive), ``value``
    and ``context``, in order of start and kind.

    Positions are code points. A null text is empty. Repeated rows are all
    returned, further columns are ignored, and an empty table gives no rows.
    ``scoring`` has the options of ``reliable_identifiers``."""
    work_dir(documents.sparkSession)
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    source = documents.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("doc_id"), text.alias("text"))
    found = _placed_spans(source).checkpoint()
    reliable = reliable_identifiers(found, **scoring)
    added = (found.where(F.size("others") > 0).select("row", F.explode("others").alias("m"))
             .join(reliable, F.col("m.value") == F.col("value"))
             .groupBy("row").agg(F.array_sort(F.collect_list(F.struct("m.start", "rank", "m.stop", "m.value", "m.context"))).alias("added")))
    return (found.join(added, "row", "left")
            .select("doc_id", "base", F.coalesce("added", F.slice("base", 1, 0)).alias("added")))


def span_list(spans: Column) -> Column:
    """``kind:start:stop`` of each span, joined by commas."""
    kinds = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(kinds, s["rank"]), s["start"].cast("string"), s["stop"].cast("string"))), ",")


def personal_data_spans(spark: SparkSession, tables: str) -> DataFrame:
    """How many spans of each kind the fixed patterns find in every document, and
    where these and the ones found by context stand."""
    found = find_personal_data(spark.read.parquet(f"{tables}/documents.parquet"))
    every = F.array_sort(F.concat("base", "added"))
    ranks = F.transform("base", lambda s: s["rank"])
    counts = [(F.size(ranks) - F.size(F.array_remove(ranks, k))).cast("long").alias(f"n_{kind}") for k, kind in enumerate(KINDS)]
    return found.select("doc_id", *counts, F.sha2(span_list(F.col("base")), 256).alias("base_sha256"),
                        span_list(every).alias("spans"))
