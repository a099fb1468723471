"""Title and catalog tables whose columns use other known names or native
types give the same results; a missing required column is an error."""

import os

import pytest
from pyspark.sql import functions as F

from compare import spark_rows
from reelmeta.operators.catalog import merged_catalog, program_title_resolution
from reelmeta.operators.titles import canonical_titles
from reelmeta.sources.tables import MissingColumnError


def _sorted(df):
    return sorted(spark_rows(df), key=repr)


@pytest.mark.parametrize("renames", [
    {"originalTitle": "title"},
    {"year": "release_year"},
    {"titleType": "type", "originalTitle": "TITLE"},
    {"year": "release_year", "originalTitle": "title", "titleType": "type"},
])
def test_title_column_names(spark, tables, renames):
    t = spark.read.parquet(os.path.join(tables["odd"], "title_essentials.parquet"))
    renamed = t
    for a, b in renames.items():
        renamed = renamed.withColumnRenamed(a, b)
    assert _sorted(canonical_titles(renamed)) == _sorted(canonical_titles(t))


def test_title_without_optional_columns(spark, tables):
    t = spark.read.parquet(os.path.join(tables["small"], "title_essentials.parquet"))
    got = canonical_titles(t.drop("companies", "originalTitle")).collect()
    assert got and all(r.company is None and r.title is None for r in got)


@pytest.mark.parametrize("renames,drops", [
    ({"primary_genre": "genre"}, ["imdb_id"]),
    ({"program_description": "description"}, ["imdb_id"]),
    ({"program_description": "title_description"}, []),
    ({"program_imdb_id": "x_id", "imdb_id": "imdb_id"}, []),
])
def test_catalog_column_names(spark, tables, renames, drops):
    c = spark.read.parquet(os.path.join(tables["odd"], "content_info.parquet"))
    base = c.drop(*drops)
    renamed = base
    for a, b in renames.items():
        renamed = renamed.withColumnRenamed(a, b)
    if "x_id" in renamed.columns:
        # Without program_imdb_id the catalog is keyed by its imdb_id column.
        want = merged_catalog(c.drop("program_imdb_id"))
        renamed = renamed.drop("x_id")
    else:
        want = merged_catalog(base)
    assert _sorted(merged_catalog(renamed)) == _sorted(want)


def test_missing_required_columns_raise(spark, tables):
    t = spark.read.parquet(os.path.join(tables["small"], "title_essentials.parquet"))
    with pytest.raises(MissingColumnError):
        canonical_titles(t.drop("genres"))
    c = spark.read.parquet(os.path.join(tables["small"], "content_info.parquet"))
    with pytest.raises(MissingColumnError):
        merged_catalog(c.drop("import_id"))
    with pytest.raises(MissingColumnError):
        program_title_resolution(c.drop("program_imdb_id", "imdb_id"))


def test_native_typed_title_columns(spark):
    # Made-up typed rows for the test.
    rows = [(1, "tt1", "A", 1999, ["Drama", "War"], {"production": [{"company": {"name": ""}},
                                                                    {"company": {"name": "Acme"}}]}),
            (2, "tt2", "B", 0, [], None), (3, "tt3", None, None, None, {"production": []})]
    schema = ("row_seq bigint, titleId string, originalTitle string, year int, genres array<string>, "
              "companies struct<production:array<struct<company:struct<name:string>>>>")
    df = spark.createDataFrame(rows, schema)
    got = {r.imdb_id: (r.genre, r.release_year, r.company) for r in canonical_titles(df).collect()}
    assert got == {"tt1": ("Drama, War", 1999, "Acme"), "tt2": (None, 0, None), "tt3": (None, None, None)}
    lists = spark.createDataFrame([(1, "tt1", "x", "2000", "A", [{"name": "", "companyName": "F"}])],
                                  "row_seq bigint, titleId string, originalTitle string, year string, "
                                  "genres string, companies array<struct<name:string,companyName:string>>")
    assert canonical_titles(lists).first().company == "F"


def test_no_order_column_still_deterministic(spark, tables):
    t = spark.read.parquet(os.path.join(tables["small"], "title_essentials.parquet")).drop("row_seq")
    a = _sorted(canonical_titles(t))
    b = _sorted(canonical_titles(t.repartition(5, F.rand(3))))
    assert a == b and len(a) > 0


def test_year_and_number_jobs_without_load_sequence(spark, tables):
    from reelmeta.operators import catalog, titles
    t = spark.read.parquet(os.path.join(tables["small"], "title_essentials.parquet")).drop("row_seq")
    c = spark.read.parquet(os.path.join(tables["small"], "content_info.parquet")).drop("row_seq")
    assert titles.titles_by_year(t, None).count() == t.count()
    assert catalog.catalog_program_ids_cleaned(c).count() == c.count()
    assert titles.unparsable_title_fields(t).count() > 0
    assert titles.duplicate_title_versions(t).count() > 0
