"""Connected components of a distributed graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmeta.session import work_dir


def _to_least(edges: DataFrame, node: str, other: str) -> DataFrame:
    """``edges`` with ``least``, the smallest ``other`` of their ``node``."""
    least = edges.groupBy(F.col(node).alias("_node")).agg(F.min(other).alias("least"))
    return edges.join(least, F.col(node) == F.col("_node")).drop("_node")


def component_labels(links: DataFrame) -> DataFrame:
    """``(node, label)`` for every node in the two columns of ``links``: the
    label is the smallest node that can be reached.

    Each round hangs the greater neighbours of every node on its smallest one,
    then does the same with the smaller neighbours, until every component is a
    star around its smallest node. Rounds grow with the logarithm of a
    component's width. A node with very many links is combined before the
    shuffle by ``groupBy`` and split by adaptive joins."""
    work_dir(links.sparkSession)
    a, b = links.columns
    edges = links.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).where("high > low")
    before = None
    while True:
        both = edges.select(F.explode(F.array(F.struct(F.col("high").alias("at"), F.col("low").alias("to")),
                                              F.struct(F.col("low").alias("at"), F.col("high").alias("to")))).alias("x")).select("x.*")
        hung = _to_least(both, "at", "to").where(F.col("to") > F.col("at")).select(
            F.col("to").alias("high"), F.least("at", "least").alias("low"))
        tied = _to_least(hung, "high", "low").select(F.explode(F.array(
            F.struct("high", F.col("least").alias("low")), F.struct(F.col("low").alias("high"), F.col("least").alias("low"))
        )).alias("x")).select("x.*").where("high > low")
        edges = tied.distinct().checkpoint()
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return (edges.select(F.col("high").alias("node"), F.col("low").alias("label"))
            .unionByName(edges.select(F.col("low").alias("node"), F.col("low").alias("label")).distinct()))
