"""Turn raw documents into packed training sequences, stage by stage.

Every stage takes ``(spark, documents, tables)``, where ``tables`` is the
folder of the source tables, and works on all rows that the stage before it
kept. Results are written between stages, so a lost executor repeats tasks of one
stage only. A new start begins with the first stage.

Null and empty texts pass the filtering stages, repeated rows are treated alike, and
columns beyond ``doc_id``, ``text`` and ``source`` come along, whatever their names.
An empty table gives an empty result.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmeta.llm import importance, line_runs, mixing, packing, shingle_join
from reelmeta.session import work_dir


def keep_good_documents(spark: SparkSession, documents: DataFrame, tables: str) -> DataFrame:
    """Drop the documents that importance resampling turns away."""
    scored = importance.good_documents(documents, spark.read.parquet(f"{tables}/labels.parquet"))
    return scored.where("chosen").select(*documents.columns)


def drop_repeated_lines(spark: SparkSession, documents: DataFrame, tables: str) -> DataFrame:
    """Delete long line runs that earlier documents hold, and the documents of
    which nothing is left. A column ``n_chars`` follows the shorter texts."""
    removed = "_removed" + "_" * max(map(len, documents.columns))  # longer than any other name
    cleaned = line_runs.drop_repeated_runs(documents, removed_col=removed)
    left = (F.col(removed) == 0) | F.coalesce(F.col("text").rlike(r"[^\x20\x09-\x0D]"), F.lit(False))
    shorter = F.when(F.col(removed) > 0, F.length("text"))
    return cleaned.where(left).select(*[F.coalesce(shorter, c).alias(c) if c == "n_chars" else F.col(f"`{c}`")
                                        for c in documents.columns])


def keep_one_of_similar(spark: SparkSession, documents: DataFrame, tables: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return shingle_join.drop_similar(documents)


def mix_sources(spark: SparkSession, documents: DataFrame, tables: str) -> DataFrame:
    """Repeat or leave out documents until every source has its share."""
    return mixing.mix_sources(documents)


def pack_sequences(spark: SparkSession, documents: DataFrame, tables: str) -> DataFrame:
    """Cut the documents' token ids into training sequences."""
    return packing.pack_documents(documents, packing.tokenizer_path())


STAGES = [
    ("quality classifier", keep_good_documents),
    ("line dedup", drop_repeated_lines),
    ("n-gram Jaccard join", keep_one_of_similar),
    ("mixing sources", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to the ``documents`` table. What each stage returns is
    written to a new folder below the session's checkpoint folder."""
    documents = spark.read.parquet(f"{tables}/documents.parquet")
    folder = f"{work_dir(spark)}/corpus-{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, documents, tables).write.parquet(f"{folder}/{number}")
        documents = spark.read.parquet(f"{folder}/{number}")
    return documents
