"""Nearest neighbours of query vectors along shifted Hilbert curves.

Vectors are projected to a few dimensions and ordered along several Hilbert curves,
each with its own projection and shift. Spark sorts every curve by range, so a block
is a stretch of a curve. A query looks through the blocks around its own place, and
what it finds on all curves is merged by its true inner product.

How far it looks, and along how many curves, is measured: for a sample of queries
the true neighbours are found among all vectors, and the cheapest choice that meets
``recall`` of them is taken. Where neighbours are crowded together few blocks are
enough; where vectors have no structure the windows grow to most of the table.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelmeta.session import work_dir

NEAREST = 20
RECALL = 0.97
CURVES = 4
DIMENSIONS = 6
BITS = 10
BLOCK_NUMBERS = 2 << 20
QUERIES = 5_000
AUDITED = 200
COMPARED_AT_ONCE = 256

_FOUND = "query_id long, vec_id long, score double"


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """The place along a Hilbert curve of each row of ``cells``, whole numbers below
    ``2**bits``. From the coarsest bit down, each cell is turned to how the curve
    runs through it; the turned bits, as a Gray code, count the way."""
    axes = cells.astype(np.int64).T.copy()
    mask = 1 << (bits - 1)
    while mask > 1:
        below = mask - 1
        for axis in axes:
            upper = (axis & mask) > 0
            swapped = np.where(upper, 0, (axes[0] ^ axis) & below)
            axes[0] ^= np.where(upper, below, swapped)
            axis ^= swapped
        mask >>= 1
    for i in range(1, len(axes)):
        axes[i] ^= axes[i - 1]
    flips = np.zeros(axes.shape[1], np.int64)
    mask = 1 << (bits - 1)
    while mask > 1:
        flips ^= np.where(axes[-1] & mask, mask - 1, 0)
        mask >>= 1
    axes ^= flips
    keys = np.zeros(axes.shape[1], np.int64)
    for bit in reversed(range(bits)):
        for axis in axes:
            keys = keys << 1 | axis >> bit & 1
    return keys


def curve_places(vectors: np.ndarray, lengths: np.ndarray, curve: int) -> np.ndarray:
    """Keys of ``vectors`` along one curve. ``lengths`` is a further coordinate."""
    rng = np.random.default_rng(curve)
    points = np.column_stack([vectors, lengths])
    axes = np.linalg.qr(rng.normal(size=(points.shape[1], max(DIMENSIONS, 1))))[0]
    spread = np.sqrt(points.shape[1]) / 6  # a unit vector's coordinates lie within three deviations
    shift = rng.random(axes.shape[1])
    cells = ((points @ axes * spread + 0.5).clip(0, 1) + shift) / 2 * 2**BITS
    return hilbert_keys(cells.clip(0, 2**BITS - 1).astype(np.int64), BITS)


def _usable(vector: Column) -> Column:
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    flat = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return flat.flatten().to_numpy(zero_copy_only=False).reshape(len(flat), -1)


def nearest_in(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, count: int) -> pa.Table:
    """The ``count`` vectors of largest inner product for each query, smaller IDs
    first among equals, without the query's own ID."""
    found = []
    for at in range(0, len(queries), COMPARED_AT_ONCE):
        asked, asked_ids = queries[at:at + COMPARED_AT_ONCE], query_ids[at:at + COMPARED_AT_ONCE]
        scores = asked @ vectors.T
        scores[asked_ids[:, None] == ids] = -np.inf
        kept = min(count, len(ids))
        least = np.partition(scores, len(ids) - kept, 1)[:, len(ids) - kept]
        # Matrix products round in the last place, so whatever may tie comes along.
        who, which = np.nonzero((scores >= (least - 1e-9 * (1 + np.abs(least)))[:, None]) & (scores > -np.inf))
        exact = np.concatenate([np.einsum("ij,ij->i", asked[who[i:i + 10_000]], vectors[which[i:i + 10_000]])
                                for i in range(0, len(who), 10_000)] or [np.zeros(0)])
        order = np.lexsort((ids[which], -exact, who))
        who, which, exact = who[order], which[order], exact[order]
        best = np.arange(len(who)) - np.searchsorted(who, who) < count
        found.append((asked_ids[who[best]], ids[which[best]], exact[best]))
    return pa.table(dict(zip(("query_id", "vec_id", "score"), map(np.concatenate, zip(*found)))))


def _best(found: DataFrame, count: int) -> DataFrame:
    """The ``count`` best of each query, with their ``rank``."""
    nearest = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= count)


def _placed(rows: DataFrame, longest: float) -> DataFrame:
    """``rows`` once for each curve and role: as a candidate, and as a query if it is
    one. A further coordinate fills all candidates up to equal length, so that the
    nearest points are those of largest inner product."""
    def place(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for width in np.unique(batch.column("width")):
                same = batch.filter(pa.array(batch.column("width").to_numpy() == width))
                vectors = _matrix(same.column("vector"))
                length = np.linalg.norm(vectors, axis=1)
                roles = [(False, vectors / longest, np.sqrt(np.maximum(1 - (length / longest) ** 2, 0)), same)]
                asks = same.column("asks").to_numpy(zero_copy_only=False)
                if asks.any():
                    roles.append((True, vectors[asks] / length[asks, None], np.zeros(asks.sum()), same.filter(pa.array(asks))))
                for curve in range(CURVES):
                    for role, points, further, held in roles:
                        added = {"query": np.full(len(points), role), "curve": np.full(len(points), curve, np.int32),
                                 "place": curve_places(points, further, curve)}
                        yield pa.RecordBatch.from_arrays([held.column("vec_id"), held.column("width"), *map(pa.array, added.values())],
                                                         ["vec_id", "width", *added])

    return rows.mapInArrow(place, "vec_id long, width int, query boolean, curve int, place long")


def _blocks(placed: DataFrame, size: int) -> DataFrame:
    """``placed`` in the order of the curves, cut into ``block``s of ``size`` rows."""
    rows = placed.orderBy("curve", "width", "place", "vec_id").withColumn("at", F.monotonically_increasing_id()).checkpoint()
    part = F.shiftright("at", 33)  # these IDs count the rows of each partition from its number times 2**33
    before = F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    parts = rows.groupBy(part.alias("part")).agg(F.count("*").alias("n")).select("part", F.coalesce(before, F.lit(0)).alias("before"))
    place = F.col("before") + F.col("at").bitwiseAND((1 << 33) - 1)
    return (rows.withColumn("part", part).join(F.broadcast(parts), "part")
            .select("vec_id", "width", "query", "curve", F.floor(place / size).alias("block")))


def _audit(rows: DataFrame, blocks: DataFrame, count: int, recall: float) -> tuple[int, int]:
    """``(curves, reach)``: the fewest blocks that show a sample of queries ``recall``
    of their true neighbours, as curves and blocks to either side."""
    sample = rows.where("asks").orderBy(F.xxhash64("vec_id", F.lit(1))).limit(AUDITED).select("vec_id", "width", "vector").toPandas()
    asked = {w: (np.stack(own.vector), own.vec_id.to_numpy()) for w, own in sample.groupby("width")}

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for width, (queries, ids) in asked.items():
                same = batch.filter(pa.array(batch.column("width").to_numpy() == width))
                if same.num_rows:
                    yield from nearest_in(queries, ids, _matrix(same.column("vector")), same.column("vec_id").to_numpy(), count).to_batches()

    true = _best(rows.select("vec_id", "width", "vector").mapInArrow(compare, _FOUND), count).select("query_id", "vec_id")
    own = blocks.where("query").select(F.col("vec_id").alias("query_id"), "curve", F.col("block").alias("own"))
    apart = (true.join(blocks.where("NOT query"), "vec_id").join(own, ["query_id", "curve"])
             .select("query_id", "vec_id", "curve", F.abs(F.col("block") - F.col("own")).alias("apart")).toPandas())
    if not len(apart):
        return 1, 1
    needed = apart.pivot_table(index=["query_id", "vec_id"], columns="curve", values="apart", aggfunc="min").to_numpy()
    choices = []
    for curves in range(1, needed.shape[1] + 1):
        reach = max(int(np.quantile(needed[:, :curves].min(1), recall, method="higher")), 1)
        choices.append((curves * (2 * reach + 1), curves, reach))
    return min(choices)[1:]


def search_nearest(embeddings: DataFrame, asks: Column, id_col: str = "vec_id", vector_col: str = "embedding",
                   count: int = NEAREST, recall: float = RECALL) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: for each row that ``asks``, the ``count``
    other rows of largest inner product found, the nearest first and the smaller ID
    first among equals.

    Null, empty and zero vectors and those with null or non-finite components take
    no part, nor do rows without an ID. Only vectors of equal length meet. IDs are
    whole numbers; of rows that repeat an ID the smallest vector counts. A query with
    fewer than ``count`` others gets them all. Further columns are ignored, and an
    empty table gives no rows."""
    work_dir(embeddings.sparkSession)
    vector = F.col(vector_col).cast("array<double>")
    rows = (embeddings.where(_usable(vector) & F.col(id_col).isNotNull())
            .select(F.col(id_col).cast("long").alias("vec_id"), vector.alias("vector"), F.coalesce(asks, F.lit(False)).alias("asks"))
            .groupBy("vec_id").agg(F.min("vector").alias("vector"), F.bool_or("asks").alias("asks"))
            .withColumn("width", F.size("vector"))).checkpoint()
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x))
    total, asking, longest, widest = rows.agg(F.count("*"), F.count_if("asks"), F.max(length), F.max("width")).first()
    size = max(BLOCK_NUMBERS // (widest or 1), count)
    along = -(-total // size) or 1

    blocks = _blocks(_placed(rows, longest or 1.0), size)
    curves, reach = _audit(rows, blocks, count, recall)
    used = blocks.where(F.col("curve") < curves)
    parts = -(-asking * min(2 * reach + 1, along) // (along * QUERIES)) or 1
    part = F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int")
    columns = ["curve", "width", "block", "part", "vec_id", "vector"]
    held = (used.where("NOT query").join(rows.select("vec_id", "vector"), "vec_id")
            .withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))).select(*columns).toDF(*columns))
    seen = F.sequence(F.col("block") - reach, F.col("block") + reach)
    asked = (used.where("query").withColumn("block", F.explode(seen)).withColumn("part", part)
             .join(rows.select("vec_id", "vector"), "vec_id").select(*columns).toDF(*columns))

    def search(asked: pa.Table, held: pa.Table) -> pa.Table:
        if not len(asked) or not len(held):
            return pa.table({"query_id": pa.array([], pa.int64()), "vec_id": pa.array([], pa.int64()), "score": pa.array([], pa.float64())})
        return nearest_in(_matrix(asked.column("vector")), asked.column("vec_id").to_numpy(),
                          _matrix(held.column("vector")), held.column("vec_id").to_numpy(), count)

    found = asked.groupBy(*columns[:4]).cogroup(held.groupBy(*columns[:4])).applyInArrow(search, _FOUND)
    return _best(found.dropDuplicates(["query_id", "vec_id"]), count).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one, searched among all."""
    return search_nearest(spark.read.parquet(f"{tables}/embeddings.parquet"), F.col("vec_id") % 20 == 0)
