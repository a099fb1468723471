"""Keeping one-row-per-title tables current as new source rows load.

The stored rows keep, next to each value, the load sequence it came from.
Merging is then "greatest sequence wins", which is associative, commutative
and idempotent: folding batches in any grouping gives the full rebuild, and
applying a batch twice changes nothing.

Each batch is merged by itself and written as one partition of a plain Parquet
table, so it costs its own size, not the table's. Readers merge the partitions
with the same aggregate. A stop while a batch is written leaves at most a part of
its partition, which applying the batch again replaces.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmeta.functions.json_fields import clean_genre, extract_company
from reelmeta.functions.parse import parse_program_id, parse_year
from reelmeta.functions.text import is_nonempty
from reelmeta.sources.tables import scan_catalog, scan_titles

#: The partition that holds the merged rows of a compacted table's earlier batches.
COMPACTED = -1


class BatchedTable:
    """A table under ``folder``, a path that all executors share.

    ``merge`` folds stored rows (possibly several for each title) into one row for
    each title; it must be idempotent and free of order."""

    def __init__(self, spark: SparkSession, folder: str, merge: Callable[[DataFrame], DataFrame]):
        self._spark, self._folder, self._merge = spark, folder.rstrip("/"), merge

    def _write(self, rows: DataFrame, batch: int) -> None:
        rows.write.mode("overwrite").parquet(f"{self._folder}/batch={batch}")

    def apply(self, rows: DataFrame, batch: int) -> None:
        """Store the rows of ``batch`` (0 or more), in place of what an earlier run
        of the same batch left."""
        if batch < 0:
            raise ValueError(f"batches are numbered from 0, not {batch}")
        self._write(self._merge(rows), batch)

    def read(self) -> DataFrame:
        """One row for each title, over all batches."""
        return self._merge(self._spark.read.parquet(self._folder).drop("batch"))

    def compact(self, folder: str) -> BatchedTable:
        """The same table with all batches merged into one partition, written to
        a new ``folder``, so that readers of this one are not disturbed. Later
        batches, and earlier ones that run again, go to the table returned."""
        compacted = BatchedTable(self._spark, folder, self._merge)
        compacted._write(self.read(), COMPACTED)
        return compacted


def _field_seq(value: Column, usable: Column, name: str) -> list[Column]:
    seq = F.when(usable, F.col("row_seq"))
    return [F.when(usable, value).alias(name), seq.alias(f"{name}_seq")]


CATALOG_FIELDS = ("program_id", "import_id", "primary_genre", "logline")


def catalog_rows_stored(catalog: DataFrame) -> DataFrame:
    """Raw catalog rows in stored form: each field with its sequence when
    usable (value and sequence null otherwise)."""
    c = scan_catalog(catalog).where(is_nonempty("imdb_id"))
    pid = parse_program_id("program_id")
    return c.select("imdb_id",
                    *_field_seq(pid, pid.isNotNull(), "program_id"),
                    *_field_seq(F.col("import_id"), is_nonempty("import_id"), "import_id"),
                    *_field_seq(F.col("primary_genre"), is_nonempty("primary_genre"), "primary_genre"),
                    *_field_seq(F.col("logline"), is_nonempty("logline"), "logline"))


def merge_catalog_stored(rows: DataFrame) -> DataFrame:
    """Fold stored-form catalog rows into one row per title."""
    aggs = []
    for f in CATALOG_FIELDS:
        aggs += [F.max_by(f, f"{f}_seq").alias(f), F.max(f"{f}_seq").alias(f"{f}_seq")]
    return rows.groupBy("imdb_id").agg(*aggs)


def catalog_view(stored: DataFrame) -> DataFrame:
    return stored.select("imdb_id", *CATALOG_FIELDS)


TITLE_FIELDS = ("title", "genre", "release_year", "company", "title_type")


def title_rows_stored(titles: DataFrame) -> DataFrame:
    """Raw title rows in stored form: cleaned fields with their ``row_seq``."""
    t = scan_titles(titles).where(is_nonempty("imdb_id"))
    return t.select("imdb_id", F.col("row_seq").cast("bigint").alias("row_seq"), "title",
                    clean_genre("genres").alias("genre"), parse_year("year").alias("release_year"),
                    extract_company("companies").alias("company"), "title_type")


def merge_titles_stored(rows: DataFrame) -> DataFrame:
    """Fold stored-form title rows: the greatest ``row_seq`` wins whole."""
    latest = rows.groupBy("imdb_id").agg(
        F.max_by(F.struct(*TITLE_FIELDS), F.col("row_seq")).alias("r"), F.max("row_seq").alias("row_seq"))
    return latest.select("imdb_id", "row_seq", *[F.col(f"r.{f}").alias(f) for f in TITLE_FIELDS])


def titles_view(stored: DataFrame) -> DataFrame:
    return stored.select("imdb_id", *TITLE_FIELDS)


def catalog_upsert_table(spark: SparkSession, folder: str) -> BatchedTable:
    return BatchedTable(spark, folder, merge_catalog_stored)


def title_index_table(spark: SparkSession, folder: str) -> BatchedTable:
    return BatchedTable(spark, folder, merge_titles_stored)
