"""Batch-by-batch upserts equal a full rebuild after every batch."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from compare import spark_rows
from reelmeta.operators import upsert
from reelmeta.operators.catalog import merged_catalog
from reelmeta.operators.titles import canonical_titles


def _batches(df, n=4):
    lo, hi = df.agg(F.min("row_seq"), F.max("row_seq")).first()
    width = (hi - lo) // n + 1
    return [df.where(F.floor((F.col("row_seq") - lo) / width) == i) for i in range(n)]


def _sorted(df):
    return sorted(spark_rows(df), key=repr)


def _folder():
    return os.path.join(tempfile.mkdtemp(prefix="reelmeta-upsert-"), "t")


def test_catalog_upsert_matches_rebuild_after_each_batch(spark, tables):
    catalog = spark.read.parquet(os.path.join(tables["odd"], "content_info.parquet"))
    table = upsert.catalog_upsert_table(spark, _folder())
    parts = _batches(catalog)
    applied = None
    for v, part in enumerate(parts):
        table.apply(upsert.catalog_rows_stored(part), v)
        applied = part if applied is None else applied.unionByName(part)
        assert _sorted(upsert.catalog_view(table.read())) == _sorted(merged_catalog(applied))
    before = _sorted(table.read())
    table.apply(upsert.catalog_rows_stored(parts[-1]), len(parts) - 1)
    assert _sorted(table.read()) == before


def test_title_index_restarts_and_takes_batches_in_any_order(spark, tables):
    titles = spark.read.parquet(os.path.join(tables["odd"], "title_essentials.parquet"))
    folder = _folder()
    parts = _batches(titles)
    first = upsert.title_index_table(spark, folder)
    for v in (2, 0):
        first.apply(upsert.title_rows_stored(parts[v]), v)
    again = upsert.title_index_table(spark, folder)
    assert _sorted(upsert.titles_view(again.read())) == _sorted(canonical_titles(parts[0].unionByName(parts[2])))
    for v, part in enumerate(parts):
        again.apply(upsert.title_rows_stored(part), v)
    assert _sorted(upsert.titles_view(again.read())) == _sorted(canonical_titles(titles))


def test_half_written_batch_is_ignored_and_replaced(spark, tables):
    catalog = spark.read.parquet(os.path.join(tables["small"], "content_info.parquet"))
    folder = _folder()
    table = upsert.catalog_upsert_table(spark, folder)
    older, newer = _batches(catalog, 2)
    table.apply(upsert.catalog_rows_stored(older), 0)
    before = _sorted(table.read())
    # A stop during the next write leaves task output that was never committed.
    unfinished = os.path.join(folder, "batch=1", "_temporary", "0")
    os.makedirs(unfinished)
    with open(os.path.join(unfinished, "part-00000.parquet"), "wb") as f:
        f.write(b"cut off")
    assert _sorted(table.read()) == before
    table.apply(upsert.catalog_rows_stored(newer), 1)
    assert _sorted(upsert.catalog_view(table.read())) == _sorted(merged_catalog(catalog))


def test_compacted_table_goes_on(spark, tables):
    titles = spark.read.parquet(os.path.join(tables["odd"], "title_essentials.parquet"))
    parts = [upsert.title_rows_stored(part) for part in _batches(titles)]
    table = upsert.title_index_table(spark, _folder())
    for v in (0, 1, 2):
        table.apply(parts[v], v)
    compacted = table.compact(_folder())
    assert _sorted(compacted.read()) == _sorted(table.read())
    for v in (2, 3):  # the last batch before the merge runs again
        compacted.apply(parts[v], v)
    assert _sorted(upsert.titles_view(compacted.read())) == _sorted(canonical_titles(titles))
    with pytest.raises(ValueError):
        compacted.apply(parts[0], -1)
