"""Link embeddings of high cosine similarity and group what is connected.

Vectors are dealt into shards. One task builds the navigable graph of each shard
and widens its searches until audits find their neighbours. Then every shard is
asked for the neighbours of its own vectors, which begin at their place in the
graph, and of those of half of the other shards, which begin at the top; the other
half is asked for its. The vectors stream past the graph, so a task holds one graph
and a few hundred searches. Counts and one leader for each vector leave it, never
all pairs.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmeta.llm.components import component_labels
from reelmeta.llm.graph_index import GraphIndex
from reelmeta.session import work_dir

COSINE = 0.95
SHARD = 60_000
#: The least number of vectors that are worth a task, and about how many tasks search.
QUERIES = 10_000
TASKS = 64
ASKED_AT_ONCE = 512
PAIRS = 10_000
BEAM = 32
AUDITED = 200
MOST_DRAWN = 5_000
RECALL = 0.99
#: What single precision may be off by.
SLACK = 1e-5


def _usable(vector: Column) -> Column:
    """Finite in every component and not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _unit(flat: pa.Array) -> np.ndarray:
    rows = flat.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(flat), -1)
    rows = rows / np.abs(rows).max(1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def audited_beam(index: GraphIndex, least: float) -> int:
    """The narrowest beam that finds ``RECALL`` of the neighbours of new vectors,
    each put just within reach of one in the index. All their neighbours are known
    from a full comparison. Such queries exist however rare links are, and they are
    as far from their neighbours as links allow."""
    rng = np.random.default_rng(1)
    near = index.vectors[rng.integers(0, len(index.vectors), AUDITED)]
    aside = rng.normal(size=near.shape)
    aside -= np.einsum("ij,ij->i", aside, near)[:, None] * near
    aside /= np.linalg.norm(aside, axis=1, keepdims=True) + 1e-12
    cosine = least + 0.1 * (1 - least)
    queries = (cosine * near + np.sqrt(1 - cosine**2) * aside).astype(np.float32)
    wanted = np.count_nonzero(queries @ index.vectors.T >= least, axis=1)
    beam = BEAM
    while beam < len(index.vectors):
        found = np.bincount(index.within(queries, least, beam)[0], minlength=AUDITED)
        if (found[wanted > 0] / wanted[wanted > 0]).mean() >= RECALL:
            break
        beam *= 2
    return beam


def audited_floor(index: GraphIndex, least: float) -> float:
    """How far the searches that begin at a vector of the index must go on: the
    highest floor that finds ``RECALL`` of the neighbours of a sample. It is drawn
    until ``AUDITED`` vectors with neighbours are known, or ``MOST_DRAWN`` in all."""
    drawn = np.random.default_rng(2).permutation(len(index.vectors))[:MOST_DRAWN]
    wanted = np.zeros(0, np.int64)
    for at in range(0, len(drawn), AUDITED):
        near = index.vectors[drawn[at:at + AUDITED]] @ index.vectors.T >= least
        wanted = np.append(wanted, near.sum(1) - 1)
        if np.count_nonzero(wanted > 0) >= AUDITED:
            break
    linked = wanted > 0
    drawn, wanted = drawn[:len(wanted)][linked], wanted[linked]
    for floor in (1 - 2 * (1 - least), 1 - 4 * (1 - least), 1 - 8 * (1 - least)):
        found = np.bincount(index.around(drawn, least, BEAM, floor)[0], minlength=len(drawn)) - 1
        if not len(drawn) or (found / wanted).mean() >= RECALL:
            return floor
    return -1.5


class _Shard:
    """A shard's graph while one task searches it, with what is known of its own
    vectors: links to vectors of other shards, and which of them hang together."""

    def __init__(self, built: bytes, cosine: float):
        self._index, self._beam, self._floor, self._vectors, self.held, self._copies = pickle.loads(built)
        self._cosine = cosine
        self._by_node = np.argsort(self.held)
        self.links = np.zeros(len(self.held), np.int64)
        self.label = np.arange(len(self.held))

    def _unite(self, a: np.ndarray, b: np.ndarray) -> None:
        while (self.label[a] != self.label[b]).any():
            x, y = self.label[a], self.label[b]
            np.minimum.at(self.label, np.maximum(x, y), np.minimum(x, y))
            while (self.label != self.label[self.label]).any():
                self.label = self.label[self.label]

    def ask(self, asked: np.ndarray, vectors: np.ndarray, copies: np.ndarray) -> pa.RecordBatch:
        """``node, links, leader`` of the vectors that have links in this shard.
        ``leader`` is one of them; all others are tied to it here."""
        place = self._by_node[np.searchsorted(self.held, asked, sorter=self._by_node).clip(max=len(self.held) - 1)]
        inside = self.held[place] == asked
        own, other = np.flatnonzero(inside), np.flatnonzero(~inside)
        own_a, own_b = self._index.around(place[own], self._cosine - SLACK, BEAM, self._floor)
        other_a, other_b = self._index.within(vectors[other].astype(np.float32), self._cosine - SLACK, self._beam)
        a, b = np.concatenate([own[own_a], other[other_a]]), np.concatenate([own_b, other_b])
        # The graph compares in single precision; the bound holds in double.
        exact = np.concatenate([np.einsum("ij,ij->i", vectors[a[i:i + PAIRS]], self._vectors[b[i:i + PAIRS]]) >= self._cosine
                                for i in range(0, len(a), PAIRS)] or [np.zeros(0, bool)])
        linked = exact & (asked[a] != self.held[b])
        a, b = a[linked], b[linked]
        links = np.bincount(a, weights=self._copies[b], minlength=len(asked)).astype(np.int64)
        # Vectors of other shards are asked from one side only, so their links count here too.
        across = ~inside[a]
        self.links += np.bincount(b[across], weights=copies[a[across]], minlength=len(self.held)).astype(np.int64)
        leader = np.full(len(asked), len(self.held))
        np.minimum.at(leader, a, b)
        self._unite(b, leader[a])
        told = np.flatnonzero(links)
        return _found(asked[told], links[told], self.held[leader[told]])

    def finish(self) -> pa.RecordBatch:
        """The same for the shard's own vectors, after all have been asked."""
        told = np.flatnonzero((self.links > 0) | (self.label != np.arange(len(self.held))))
        return _found(self.held[told], self.links[told], self.held[self.label[told]])


def _found(node: np.ndarray, links: np.ndarray, leader: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in (node, links, leader)], ["node", "links", "leader"])


def _search(batches: Iterable[pa.RecordBatch], cosine: float) -> Iterator[pa.RecordBatch]:
    """Search shards, each of which comes before the vectors that ask it."""
    shard, key = None, None
    for batch in batches:
        keys = np.stack([batch.column(c).to_numpy() for c in ("task", "width")], 1)
        starts = np.flatnonzero(batch.column("index").is_valid().to_numpy(zero_copy_only=False))
        for begin, end in zip([0, *starts], [*starts, len(batch)]):
            if begin in starts and end > begin:
                if shard:
                    yield shard.finish()
                shard, key = _Shard(batch.column("index")[int(begin)].as_py(), cosine), keys[begin]
                begin += 1
            if not shard:
                continue
            # Vectors of a length that the shard doesn't hold have no graph before them.
            asking = begin + np.flatnonzero((keys[begin:end] == key).all(1))
            for at in range(0, len(asking), ASKED_AT_ONCE):
                rows = batch.take(pa.array(asking[at:at + ASKED_AT_ONCE]))
                yield shard.ask(rows.column("node").to_numpy(), _unit(rows.column("vector")), rows.column("copies").to_numpy())
    if shard:
        yield shard.finish()


def shards_and_parts(total: int) -> tuple[int, int]:
    """How many shards ``total`` vectors take, and in how many parts each is searched.
    A part needs a copy of the shard's graph, so many shards have few parts."""
    shards = -(-total // SHARD) or 1
    return shards, min(-(-total // QUERIES) or 1, -(-TASKS // shards))


def link_vectors(embeddings: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                 cosine: float = COSINE) -> DataFrame:
    """One row per vector: ``vec_id``, ``n_links`` (other vectors with a
    cosine of at least ``cosine``), ``component_id`` (smallest ID that links
    reach) and ``kept`` (whether that is its own).

    Null, empty and zero vectors and those with null or non-finite components
    link with nothing; neither do vectors of different lengths. Equal vectors
    are searched once and count each other as links. Repeated or null IDs are
    allowed, further columns are ignored, and an empty table gives no rows."""
    work_dir(embeddings.sparkSession)
    vector = F.col(vector_col).cast("array<double>")
    rows = embeddings.select(F.col(id_col).alias("vec_id"), F.when(_usable(vector), vector).alias("vector"))
    rows = rows.withColumn("node", F.when(F.col("vector").isNotNull(), F.xxhash64("vector"))).checkpoint()
    nodes = (rows.where(F.col("node").isNotNull()).groupBy("node")
             .agg(F.first("vector").alias("vector"), F.count("*").alias("copies"))
             .withColumn("width", F.size("vector"))).checkpoint()
    total = nodes.count()
    shards, parts = shards_and_parts(total)
    members = nodes.withColumn("shard", F.pmod("node", F.lit(shards)).cast("int"))
    part = F.pmod(F.xxhash64("node"), F.lit(parts)).cast("int")
    # Two shards are compared once: each asks the half of the others that follows it in a ring.
    ahead = F.explode(F.sequence(F.lit(0), F.lit(shards // 2))).alias("ahead")
    queries = (members.select("*", ahead).where((F.col("ahead") * 2 < shards) | (F.col("shard") < F.col("ahead")))
               .withColumn("task", F.pmod(F.col("shard") + F.col("ahead"), F.lit(shards)) * parts + part))

    def build(members: pa.Table) -> pa.Table:
        held = members.column("node").to_numpy()
        order = np.random.default_rng(0).permutation(np.argsort(held))
        vectors = _unit(members.column("vector").combine_chunks())[order]
        index = GraphIndex(vectors)
        least = cosine - SLACK
        beam = audited_beam(index, least) if shards > 1 else BEAM  # only for vectors of other shards
        shard = pickle.dumps((index, beam, audited_floor(index, least), vectors, held[order], members.column("copies").to_numpy()[order]))
        return members.select(["width", "shard"]).slice(0, 1).append_column("index", pa.array([shard], pa.binary()))

    graphs = members.groupBy("width", "shard").applyInArrow(build, "width int, shard int, index binary").checkpoint()
    built = graphs.select("width", "index", F.explode(F.sequence(F.col("shard") * parts, F.col("shard") * parts + parts - 1)).alias("task"))
    found = (built.unionByName(queries.select("task", "width", "node", "vector", "copies"), allowMissingColumns=True)
             .repartitionById(shards * parts, "task").sortWithinPartitions("task", "width", F.col("index").isNull())
             .mapInArrow(lambda batches: _search(batches, cosine), "node long, links long, leader long").checkpoint())
    counts = found.groupBy("node").agg(F.sum("links").alias("links"))
    labels = component_labels(found.select("node", "leader"))
    known = (rows.drop("vector").join(nodes.select("node", "copies"), "node", "left").join(counts, "node", "left")
             .join(labels, "node", "left").withColumn("label", F.coalesce("label", "node")))
    smallest = known.where(F.col("label").isNotNull()).groupBy("label").agg(F.min("vec_id").alias("component_id"))
    return known.join(smallest, "label", "left").select(
        "vec_id", (F.coalesce("links", F.lit(0)) + F.coalesce(F.col("copies") - 1, F.lit(0))).alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
        F.coalesce(F.col("vec_id") == F.coalesce("component_id", "vec_id"), F.lit(True)).alias("kept"))


def linked_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """Near-duplicate links and groups over all embeddings."""
    return link_vectors(spark.read.parquet(f"{tables}/embeddings.parquet"))
