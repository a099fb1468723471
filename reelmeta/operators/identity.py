"""Identity clusters: title IDs and program numbers the catalog links together.

Every catalog row links all of its nodes: its stripped ``tt`` IDs (from
either ID column) and its parsed, non-zero program number. Connected
components are found with DataFrame joins, not on the driver:

* each node starts labelled with itself;
* every round, a node takes the smallest label among itself and its
  neighbours (an aggregate that combines on the map side, so a hub node
  with very many links costs one partial row per task), then jumps to its
  label's label (pointer jumping), which shortens long chains
  geometrically. Both look labels up with ``lookup_join``, which splits the
  links of a hub and the nodes of a giant component over many tasks;
* rounds stop when no label changes. Each round's labels are checkpointed
  to the session's reliable checkpoint folder, so lineage stays short and a
  lost executor only costs the current round.

A cluster is named after its smallest title ID (string order).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmeta.functions.parse import parse_program_id
from reelmeta.functions.text import strip_ws
from reelmeta.operators.joins import key_counts, lookup_join
from reelmeta.session import work_dir
from reelmeta.sources.tables import scan_program_links

TITLE_NODE = "t:"
PROGRAM_NODE = "p:"


def catalog_nodes(catalog: DataFrame) -> DataFrame:
    """``(nodes)``: the distinct nodes of every catalog row, as an array."""
    links = scan_program_links(catalog)
    tt = [strip_ws(c) for c in ("program_imdb_id", "imdb_id")]
    pid = parse_program_id("program_id")
    nodes = F.array(
        *[F.when(F.coalesce(t.startswith("tt"), F.lit(False)), F.concat(F.lit(TITLE_NODE), t)) for t in tt],
        F.when(pid.isNotNull() & (pid != 0), F.concat(F.lit(PROGRAM_NODE), pid.cast("string"))))
    return (links.select(F.array_distinct(F.filter(nodes, lambda n: n.isNotNull())).alias("nodes"))
            .where(F.size("nodes") > 0))


def _edges(rows: DataFrame) -> DataFrame:
    """Undirected edges: each row's nodes linked to the row's smallest node
    (a star per row is enough to connect them)."""
    star = (rows.select(F.explode("nodes").alias("src"), F.array_min("nodes").alias("dst"))
            .where(F.col("src") != F.col("dst")))
    return star.unionByName(star.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).distinct()


def connected_components(rows: DataFrame, max_rounds: int = 100) -> DataFrame:
    """``(node, label)`` for rows of linked ``nodes`` arrays: ``label`` is
    the smallest node of the component."""
    work_dir(rows.sparkSession)
    edges = _edges(rows).checkpoint()
    links = key_counts(edges, "dst").checkpoint()
    labels = (rows.select(F.explode("nodes").alias("node")).distinct()
              .withColumn("label", F.col("node")).checkpoint())
    for _ in range(max_rounds):
        offered = (lookup_join(edges, labels.withColumnRenamed("node", "dst"), "dst", spread=["src"], counts=links)
                   .groupBy(F.col("src").alias("node")).agg(F.min("label").alias("offer")))
        stepped = (labels.join(offered, "node", "left")
                   .select("node", F.least("label", F.coalesce("offer", "label")).alias("label"))).checkpoint()
        parent = stepped.select(F.col("node").alias("label"), F.col("label").alias("up"))
        jumped = (lookup_join(stepped, parent, "label", spread=["node"])
                  .select("node", F.least("label", F.coalesce("up", "label")).alias("label"))).checkpoint()
        changed = (jumped.join(labels.withColumnRenamed("label", "old"), "node")
                   .where(F.col("label") != F.col("old")).limit(1).count())
        labels = jumped
        if changed == 0:
            return labels
    raise RuntimeError(f"components did not settle in {max_rounds} rounds")


def title_identity_clusters(catalog: DataFrame) -> DataFrame:
    """One row per title-ID node: its cluster (smallest title ID of the
    component) and the number of title IDs in the component."""
    labels = connected_components(catalog_nodes(catalog))
    titles = labels.where(F.col("node").startswith(TITLE_NODE)).select(
        F.substr("node", F.lit(len(TITLE_NODE) + 1)).alias("imdb_id"), "label")
    clusters = titles.groupBy("label").agg(F.min("imdb_id").alias("cluster_id"),
                                           F.count(F.lit(1)).alias("cluster_size"))
    return lookup_join(titles, clusters, "label", spread=["imdb_id"]).select("imdb_id", "cluster_id", "cluster_size")
