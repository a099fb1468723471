"""Answers and states over time."""

import random

import pytest
from pyspark.sql import functions as F

import compare
from reelmeta.operators.catalog import catalog_status, merged_catalog
from reelmeta.operators.status_history import StatusHistory
from reelmeta.plans import sources
from reelmeta.plans.catalog import CATALOG_STATUS_HISTORY_SQL


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_history_is_the_same_for_any_batches(spark, tables, folder, tmp_path):
    catalog = sources.catalog(spark, tables[folder])
    _, expected = compare.sql_rows(compare.duckdb_over(tables[folder]), CATALOG_STATUS_HISTORY_SQL)
    last = catalog.agg(F.max("row_seq")).first()[0]
    rng = random.Random(6)
    for name, cuts in (("one", []), ("several", sorted(rng.sample(range(1, last), 3)))):
        history = StatusHistory(spark, f"{tmp_path}/{name}")
        edges = [-1, *cuts, last]
        batches = [catalog.where((F.col("row_seq") > a) & (F.col("row_seq") <= b)) for a, b in zip(edges, edges[1:])]
        for number, rows in enumerate(batches):
            history.apply(number, rows)
        history.apply(len(batches) // 2, batches[len(batches) // 2])  # once more
        assert sorted(compare.spark_rows(history.read()), key=str) == sorted(expected, key=str)
    latest = history.read().groupBy("imdb_id").agg(F.max_by("status", "row_seq").alias("status"))
    assert latest.exceptAll(catalog_status(merged_catalog(catalog)).select("imdb_id", "status")).count() == 0
