"""Join documents whose sets of word shingles have a high Jaccard similarity.

1. Documents with equal sets become one node.
2. MinHash bands put nodes that may be similar into clusters. A pair at the
   threshold misses all bands with a probability of 3e-7.
3. Inside a cluster every node is a point: its shingles are hashed into groups
   and counted. The points are packed into a tree whose leaves know the
   greatest count of each group. Two sets share at most the sum of the smaller
   counts, so most leaves and points are passed over unread.
4. The pairs that are left are compared shingle by shingle.

Only who is connected to whom is asked, so pairs that are connected already
are not compared. Clusters of any size are cut into chunks for separate tasks,
bounded by their nodes and by their shingles. What is not connected across the
chunks yet meets block by block: with all of its cluster where that is little,
and otherwise with the nodes that share one of its bands.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmeta.llm.components import component_labels
from reelmeta.llm.text_batches import mixed, text_slices, window_hashes, word_hashes
from reelmeta.llm.worker_memory import release
from reelmeta.operators.joins import lookup_join
from reelmeta.session import work_dir

WORDS = 5
PERCENT = 75
BANDS, ROWS = 40, 4
GROUPS = 64
LEAF = 32
CHUNK = 2000
SHINGLES = 1_000_000
FEW = 4

_FACTORS = mixed(np.arange(1, BANDS * ROWS + 1, dtype=np.uint64)).astype(np.uint32) | np.uint32(1)


def shingle_sets(texts: pa.Array, size: int = WORDS) -> tuple[np.ndarray, np.ndarray]:
    """``(hashes, first)``: the distinct shingles of text ``i`` in ascending
    order are ``hashes[first[i]:first[i + 1]]``. A text with fewer words than
    ``size`` has one shingle, all its words; one without words has none."""
    words, first = word_hashes(texts, lower=True)
    hashes, text, _ = window_hashes(words, first, size)
    count = np.diff(first)
    for length in range(1, size):
        short = np.flatnonzero(count == length)
        if len(short):
            at = first[short][:, None] + np.arange(length)
            own, _, _ = window_hashes(words[at.ravel()], np.arange(len(short) + 1) * length, length)
            hashes, text = np.concatenate([hashes, mixed(own + np.uint64(length))]), np.concatenate([text, short])
    order = np.lexsort((hashes, text))
    hashes, text = hashes[order], text[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])
    return hashes[new], np.searchsorted(text[new], np.arange(len(texts) + 1))


def band_keys(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """A row of ``BANDS`` keys for each non-empty set: each key stands for the
    least values of ``ROWS`` hash functions."""
    low = (hashes >> np.uint64(32)).astype(np.uint32)
    starts = first[:-1][np.diff(first) > 0]
    keys = np.zeros((len(starts), BANDS), np.uint64)
    for k, factor in enumerate(_FACTORS):
        values = low * factor
        values ^= values >> np.uint32(15)
        least = np.minimum.reduceat(values * np.uint32(0x2C1B3C6D), starts)
        band = k // ROWS
        keys[:, band] = mixed(keys[:, band] * np.uint64(0x9E3779B97F4A7C15) + least + np.uint64(band + 1))
    return keys


def _described(documents: DataFrame, id_col: str, text_col: str, size: int) -> DataFrame:
    """``(doc_id, text_key, n_shingles, node, bands)`` for every row."""
    def describe(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release()
        for batch in batches:
            for rows, texts in text_slices(batch, "text"):
                hashes, first = shingle_sets(texts, size)
                count = np.diff(first)
                filled = count > 0
                total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mixed(hashes))])
                node = mixed((total[first[1:]] - total[first[:-1]]) + count.astype(np.uint64)).view(np.int64)
                keys = band_keys(hashes, first) if len(hashes) else np.zeros((0, BANDS), np.uint64)
                ends = np.concatenate([np.zeros(1, np.int64), np.cumsum(filled * BANDS)]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id"), rows.column("text_key"), pa.array(count), pa.array(node, mask=~filled),
                     pa.ListArray.from_arrays(pa.array(ends), pa.array(keys.ravel().view(np.int64)))],
                    ["doc_id", "text_key", "n_shingles", "node", "bands"])

    text = F.col(text_col).cast("string")
    source = documents.select(F.col(id_col).alias("doc_id"), F.xxhash64(text).alias("text_key"), text.alias("text"))
    return source.mapInArrow(describe, f"doc_id {source.schema['doc_id'].dataType.simpleString()}, text_key long, "
                                       "n_shingles long, node long, bands array<long>")


class _Connected:
    """Which points are known to be connected: those with the same label."""

    def __init__(self, label: np.ndarray):
        self.label = label

    def join(self, a: int, b: int) -> None:
        self.label[self.label == self.label[b]] = self.label[a]


def connect_similar(sets: list[np.ndarray], percent: int = PERCENT, ask: np.ndarray | None = None,
                    groups: np.ndarray | None = None) -> np.ndarray:
    """A label for each set; sets are connected exactly if they have the same.
    ``ask`` marks the sets whose partners are sought (all by default), and sets
    with equal ``groups`` are connected already."""
    sizes = np.fromiter(map(len, sets), np.int64, len(sets))
    points = np.stack([np.bincount((s >> np.uint64(58)).astype(np.int64), minlength=GROUPS) for s in sets])
    # Packed leaves: points in order of size, then of their fullest group.
    order = np.lexsort((points.argmax(1), sizes))
    starts = np.arange(0, len(order), LEAF)
    greatest = np.maximum.reduceat(points[order], starts)
    smallest_size, largest_size = sizes[order][starts], np.maximum.reduceat(sizes[order], starts)
    # Jaccard >= p needs a common part of at least p / (1 + p) of both sizes.
    part = percent / (100 + percent) - 1e-9
    if groups is None:
        known = _Connected(np.arange(len(sets)))
    else:
        _, member, group = np.unique(groups, return_index=True, return_inverse=True)
        known = _Connected(member[group])
    for i in order if ask is None else np.flatnonzero(ask):
        leaves = np.flatnonzero((largest_size * 100 >= percent * sizes[i]) & (smallest_size * percent <= 100 * sizes[i])
                                & (np.minimum(greatest, points[i]).sum(1) >= part * (sizes[i] + smallest_size)))
        if not len(leaves):
            continue
        near = order[(leaves[:, None] * LEAF + np.arange(LEAF)).ravel().clip(max=len(order) - 1)]
        near = near[known.label[near] != known.label[i]]
        near = np.unique(near[np.minimum(points[near], points[i]).sum(1) >= part * (sizes[i] + sizes[near])])
        for j in near:
            if known.label[i] != known.label[j]:
                both = _common(sets[i], sets[j])
                if 100 * both >= percent * (sizes[i] + sizes[j] - both):
                    known.join(i, j)
    return known.label


def _common(a: np.ndarray, b: np.ndarray) -> int:
    """How many values two ascending arrays share."""
    a, b = (a, b) if len(a) <= len(b) else (b, a)
    return int((b[np.searchsorted(b, a).clip(max=len(b) - 1)] == a).sum())


def _connected(members: DataFrame, percent: int) -> DataFrame:
    """``(cluster, node, leader, size)`` for each chunk: nodes with the same
    leader are connected. The leader is the pivot where that is one of them."""
    def connect(table: pa.Table) -> pa.Table:
        release()
        nodes, pivot = table.column("node").to_numpy(), table.column("pivot").to_numpy()
        sets = [np.frombuffer(x, np.uint64) for x in table.column("shingles").to_pylist()]
        ask = table.column("ask").to_numpy()
        label = connect_similar(sets, percent, None if ask.all() else ask, table.column("label").to_numpy())
        leader = nodes[label]
        for i in np.flatnonzero(nodes == pivot):
            leader[label == label[i]] = nodes[i]
        return pa.table({"cluster": table.column("cluster"), "node": nodes, "leader": leader,
                         "size": np.fromiter(map(len, sets), np.int64, len(sets))})

    return members.groupBy("cluster", "chunk").applyInArrow(connect, "cluster long, node long, leader long, size long")


def _blocks(nodes: Column, shingles: Column) -> Column:
    """Into how many blocks so many nodes with so many shingles are cut."""
    return F.ceil(F.greatest(nodes / CHUNK, shingles / SHINGLES)).cast("long")


def _places(rows: DataFrame) -> DataFrame:
    """The clusters of ``(cluster, node, label, size)`` that have several labels:
    ``pivot`` is the label of most shingles, all other nodes ask for partners.
    All nodes are cut into ``blocks``, those that ask into ``askers``."""
    labels = rows.groupBy("cluster", "label").agg(F.count("*").alias("n"), F.sum("size").alias("size"),
                                                  F.bit_xor("node").alias("nodes"))
    return (labels.groupBy("cluster").agg(F.max(F.struct("size", "label", "n")).alias("most"), F.sum("n").alias("n"),
                                          F.sum("size").alias("size"), F.bit_xor("nodes").alias("nodes"))
            .where(F.col("n") > F.col("most.n"))
            .select("cluster", "n", "nodes", F.col("most.label").alias("pivot"), _blocks(F.col("n"), F.col("size")).alias("blocks"),
                    _blocks(F.col("n") - F.col("most.n"), F.col("size") - F.col("most.size")).alias("askers")))


def _meetings(rows: DataFrame, places: DataFrame) -> DataFrame:
    """``rows`` once for each chunk they are in. A chunk is one block of a cluster
    and one block of those that ask."""
    zero, asks = F.lit(0).cast("long"), F.col("label") != F.col("pivot")
    own, asking = F.pmod(F.xxhash64("node"), "blocks"), F.pmod(F.xxhash64("node", F.lit(1)), "askers")
    asked = F.transform(F.sequence(zero, F.col("askers") - 1), lambda k: own * F.col("askers") + k)
    visited = F.transform(F.sequence(zero, F.col("blocks") - 1), lambda k: k * F.col("askers") + asking)
    return (rows.join(places, "cluster")
            .withColumn("chunk", F.explode(F.when(asks, F.array_union(asked, visited)).otherwise(asked)))
            .select("cluster", "chunk", "node", "label", "pivot", (asks & (F.col("chunk") % F.col("askers") == asking)).alias("ask")))


def _by_band(rows: DataFrame, described: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``rows`` with each of their bands as the cluster, and the places of these.
    Bands that the same nodes share are one place."""
    bands = described.select("node", "bands").join(rows.select("node", "label", "size"), "node").dropDuplicates(["node"])
    banded = bands.select(F.explode("bands").alias("cluster"), "node", "label", "size")
    return banded, _places(banded).dropDuplicates(["n", "nodes"])


def _links_across(rows: DataFrame, members: DataFrame, described: DataFrame, percent: int) -> DataFrame:
    """``(node, leader)`` links between the chunks of large clusters, whose nodes
    are ``rows`` of ``(cluster, node, label, size)``, connected by label."""
    sets = members.select("node", "shingles")
    # First one node speaks for each connected group, so that large groups become one.
    heads = (rows.groupBy("cluster", "label").agg(F.count("*").alias("n"), F.max(F.when(F.col("node") == F.col("label"), F.col("size"))).alias("size"))
             .where("n > 1").select("cluster", F.col("label").alias("node"), "label", "size"))
    spoken = _connected(_meetings(*_by_band(heads, described)).join(sets, "node"), percent).select("node", "leader").checkpoint()
    joined = component_labels(spoken).select(F.col("node").alias("label"), F.col("label").alias("joined"))
    rows = (rows.join(joined, "label", "left").select("cluster", "node", F.coalesce("joined", "label").alias("label"), "size")
            .checkpoint())
    places = _places(rows).checkpoint()
    meetings = _meetings(rows, places.where(F.col("askers") <= FEW))
    many = places.where(F.col("askers") > FEW)
    if not many.isEmpty():
        meetings = meetings.unionByName(_meetings(*_by_band(rows.join(many.select("cluster"), "cluster"), described)))
    return spoken.unionByName(_connected(meetings.join(sets, "node"), percent).select("node", "leader"))


def _members(documents: DataFrame, clusters: DataFrame, id_col: str, text_col: str, size: int) -> DataFrame:
    """``(cluster, node, shingles)`` for the document that stands for each clustered
    node. Copies of its text stay behind."""
    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release()
        for batch in batches:
            for rows, texts in text_slices(batch, "text"):
                hashes, first = shingle_sets(texts, size)
                sets = [hashes[a:b].tobytes() for a, b in zip(first[:-1], first[1:])]
                yield pa.RecordBatch.from_arrays([rows.column("cluster"), rows.column("node"), pa.array(sets, pa.binary())],
                                                 ["cluster", "node", "shingles"])

    text = F.col(text_col).cast("string")
    rows = documents.select(text.alias("text"), F.struct(F.xxhash64(text).alias("text_key"), F.col(id_col).alias("doc_id")).alias("row_key"))
    return (rows.join(clusters, "row_key").select("cluster", "node", "text").mapInArrow(read, "cluster long, node long, shingles binary")
            .dropDuplicates(["node"]))


def similar_documents(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = WORDS,
                      percent: int = PERCENT) -> DataFrame:
    """One row per document: ``doc_id``, ``text_key`` (hash of its text),
    ``n_shingles`` and ``component_id``, the smallest ID that links of at least
    ``percent`` Jaccard similarity reach from it.

    Words are compared without the case of A-Z. Null texts and texts without
    words have no shingles and stand alone. Repeated rows and repeated or null
    IDs are allowed; a null ID is never another document's ``component_id``.
    Further columns are ignored, and an empty table gives no rows."""
    work_dir(documents.sparkSession)
    described = _described(documents, id_col, text_col, size).checkpoint()
    nodes = (described.where(F.col("node").isNotNull()).groupBy("node")
             .agg(F.min(F.struct("text_key", "doc_id")).alias("row_key"), F.first("bands").alias("bands")))
    banded = nodes.select("node", F.explode("bands").alias("band"))
    leaders = (banded.groupBy("band").agg(F.min("node").alias("leader"), F.max("node").alias("last"))
               .where(F.col("leader") < F.col("last")).select("band", "leader"))
    near = banded.join(leaders, "band").where(F.col("node") != F.col("leader")).select("leader", "node").distinct()
    clusters = component_labels(near).select("node", F.col("label").alias("cluster"))
    keyed = clusters.join(nodes.select("node", "row_key"), "node")
    members = _members(documents, keyed, id_col, text_col, size).checkpoint()

    # The chunks of a large cluster share one node, the pivot, which ties them together.
    chunks = (members.groupBy("cluster").agg(_blocks(F.count("*"), F.sum(F.octet_length("shingles") / 8)).alias("chunks"),
                                             F.min_by("node", F.xxhash64("node")).alias("pivot"))).checkpoint()
    own = F.pmod(F.xxhash64("node"), F.col("chunks"))
    all_chunks = F.sequence(F.lit(0).cast("long"), F.col("chunks") - 1)
    placed = (members.join(chunks, "cluster").withColumn("ask", F.lit(True)).withColumn("label", F.col("node"))
              .withColumn("chunk", F.explode(F.when(F.col("node") == F.col("pivot"), all_chunks).otherwise(F.array(own)))))
    connected = _connected(placed, percent).checkpoint()
    links = connected.select("node", "leader")
    # Only what is not tied to the pivot can still lack a link to another chunk.
    large = connected.join(chunks.where(F.col("chunks") > 1), "cluster")
    if not large.where(F.col("leader") != F.col("pivot")).isEmpty():
        rows = large.select("cluster", "node", F.col("leader").alias("label"), "size").distinct()
        links = links.unionByName(_links_across(rows, members, described, percent))

    labels = component_labels(links)
    known = (described.drop("bands").join(labels, "node", "left")
             .withColumn("label", F.coalesce("label", "node")))
    smallest = (known.where(F.col("label").isNotNull()).groupBy("label").agg(F.min("doc_id").alias("component_id")))
    return (known.join(smallest, "label", "left")
            .select("doc_id", "text_key", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")))


def drop_similar(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``documents`` with one row for each group of similar documents: the one
    with the smallest ID. Rows that are equal in ID and text leave one row."""
    joined = similar_documents(documents, id_col, text_col)
    later = (joined.where(F.col("doc_id") != F.col("component_id"))
             .select(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key")).distinct())
    keyed = documents.select(F.struct("*").alias("_row"), F.col(id_col).alias("_own_id"),
                             F.xxhash64(F.col(text_col).cast("string")).alias("_own_key"))
    return (keyed.join(later, F.col("_own_id").eqNullSafe(F.col("_id")) & (F.col("_own_key") == F.col("_key")), "left_anti")
            .dropDuplicates(["_own_id", "_own_key"]).select("_row.*"))


def joined_documents(spark: SparkSession, tables: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return similar_documents(spark.read.parquet(f"{tables}/documents.parquet")).drop("text_key")
