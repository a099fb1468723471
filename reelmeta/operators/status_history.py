"""A stored history of how titles move between Fresh and Returning.

Catalog rows arrive in batches, in load order. Each batch adds one partition to two
plain Parquet tables: ``changes``, the history itself, and ``numbers``, the last
program number that the batch gave each of its titles. What a title was before a
batch follows from the numbers of earlier batches, so a batch that is applied again
writes the same partition again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelmeta.functions.parse import parse_program_id, status_of
from reelmeta.functions.text import is_nonempty
from reelmeta.sources.tables import scan_catalog

HISTORY_COLUMNS = ("imdb_id", "row_seq", "changed_at", "program_id", "status", "previous_status")
_CHANGES = ("imdb_id string, row_seq bigint, changed_at timestamp, program_id bigint, status string, previous_status string, "
            "batch bigint")
_NUMBERS = "imdb_id string, row_seq bigint, program_id bigint, batch bigint"


def _numbered_rows(catalog: DataFrame) -> DataFrame:
    """``(imdb_id, row_seq, changed_at, number)``, copies of a row once."""
    rows = scan_catalog(catalog, None, "updated_at").where(is_nonempty("imdb_id"))
    return (rows.select("imdb_id", F.col("row_seq").cast("long"), F.col("updated_at").alias("changed_at"),
                        parse_program_id("program_id").alias("number")).dropDuplicates(["imdb_id", "row_seq"]))


def status_changes(catalog: DataFrame, before: DataFrame | None = None) -> DataFrame:
    """``HISTORY_COLUMNS``: the first catalog row of each title and every later one
    that changes its status. ``program_id`` is the merged number at that row.
    ``before`` holds ``(imdb_id, program_id)`` of the titles known already."""
    rows = _numbered_rows(catalog)
    if before is None:
        before = rows.select("imdb_id", F.col("number").alias("program_id")).limit(0)
    known = before.select("imdb_id", F.col("program_id").alias("earlier"), F.lit(True).alias("known"))
    title = Window.partitionBy("imdb_id").orderBy("row_seq")
    merged = F.coalesce(F.last("number", ignorenulls=True).over(title.rowsBetween(Window.unboundedPreceding, 0)), "earlier")
    followed = (rows.join(known, "imdb_id", "left").withColumn("program_id", merged).withColumn("status", status_of("program_id"))
                .withColumn("previous_status", F.coalesce(F.lag("status").over(title), F.when(F.col("known"), status_of("earlier")))))
    return followed.where(~F.col("status").eqNullSafe(F.col("previous_status"))).select(*HISTORY_COLUMNS)


class StatusHistory:
    """The two tables below ``folder``, a path that all executors share."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark, self._folder = spark, folder.rstrip("/")

    def _table(self, name: str, schema: str) -> DataFrame:
        path = self._spark._jvm.org.apache.hadoop.fs.Path(f"{self._folder}/{name}")
        if not path.getFileSystem(self._spark._jsc.hadoopConfiguration()).exists(path):
            return self._spark.createDataFrame([], schema)
        return self._spark.read.schema(schema).parquet(f"{self._folder}/{name}")

    def apply(self, batch: int, catalog: DataFrame) -> None:
        """Add the catalog rows of ``batch``. Batches are numbered in load order;
        all rows of a later batch have a greater ``row_seq``."""
        titles = _numbered_rows(catalog)
        earlier = (self._table("numbers", _NUMBERS).where(F.col("batch") < batch)
                   .join(titles.select("imdb_id").distinct(), "imdb_id", "left_semi")
                   .groupBy("imdb_id").agg(F.max_by("program_id", F.when(F.col("program_id").isNotNull(), F.col("row_seq"))).alias("program_id")))
        self._replace("changes", batch, status_changes(catalog, earlier))
        self._replace("numbers", batch, titles.groupBy("imdb_id").agg(
            F.max("row_seq").alias("row_seq"), F.max_by("number", F.when(F.col("number").isNotNull(), F.col("row_seq"))).alias("program_id")))

    def _replace(self, name: str, batch: int, rows: DataFrame) -> None:
        """Write the partition of ``batch``, in place of what an earlier run of the
        same batch left in it."""
        rows.write.mode("overwrite").parquet(f"{self._folder}/{name}/batch={batch}")

    def read(self) -> DataFrame:
        """The history over all batches."""
        return self._table("changes", _CHANGES).select(*HISTORY_COLUMNS)
