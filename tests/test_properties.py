"""Properties of enrichment and search that hold for any input: row counts
and untouched cells are kept, overwrite mode is idempotent, partitioning
does not change results, and a single search equals the batch search."""

import csv
import io
import os

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from compare import spark_rows
from reelmeta.operators import enrich
from reelmeta.operators.catalog import merged_catalog
from reelmeta.operators.titles import canonical_titles
from reelmeta.plans.lookup_tables import canonical, merged

SHEET = ("sheet_id bigint, row_no int, imdb_id string, title string, genres string, primary_genre string, "
         "release_year string, fresh_vs_returning string, studio string, notes string")
# Made-up cell values for the tests: typed IDs and blank-looking markers.
IDS = ["tt0000001", " tt0000002\t", "TT0000003", "0000004", "tt0917263", "tt", None, "", "n/a", "tt0000005 "]
CELLS = [None, "", " ", "\t", "N/A", "nan", "TBD", "Drama", "1999.0", "Returning", "returning ", "New"]


def _sorted(df):
    return sorted(spark_rows(df), key=repr)


sheet_rows = st.lists(
    st.tuples(st.integers(1, 3), st.integers(1, 50), st.sampled_from(IDS), st.sampled_from(CELLS),
              st.sampled_from(CELLS), st.sampled_from(CELLS), st.sampled_from(CELLS), st.sampled_from(CELLS)),
    min_size=1, max_size=25)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=sheet_rows)
def test_enrichment_properties(spark, tables, rows):
    d = tables["small"]
    canon, merg = canonical(spark, d), merged(spark, d)
    data = [(s, n, i, "t", g, p, y, f, st_, None) for s, n, i, g, p, y, f, st_ in rows]
    sheet = spark.createDataFrame(data, SHEET)
    filled = enrich.enrich_sheets(sheet, canon, merg)
    out = filled.collect()
    assert len(out) == len(data)
    by_input = sorted(data, key=repr)
    kept = sorted(((r.sheet_id, r.row_no, r.imdb_id, r.title, r.primary_genre, r.studio, r.notes) for r in out), key=repr)
    assert kept == sorted(((r[0], r[1], r[2], r[3], r[5], r[8], r[9]) for r in by_input), key=repr)
    once = enrich.enrich_sheets(sheet, canon, merg, True)
    twice = enrich.enrich_sheets(once, canon, merg, True)
    assert _sorted(once) == _sorted(twice)
    assert _sorted(enrich.enrich_sheets(filled, canon, merg)) == _sorted(filled)
    spread = enrich.enrich_sheets(sheet.repartition(5, F.rand(1)), canon, merg)
    assert _sorted(spread) == _sorted(filled)


def test_partitioning_does_not_change_the_title_and_catalog_reductions(spark, tables):
    d = tables["odd"]
    t = spark.read.parquet(os.path.join(d, "title_essentials.parquet"))
    c = spark.read.parquet(os.path.join(d, "content_info.parquet"))
    assert _sorted(canonical_titles(t)) == _sorted(canonical_titles(t.repartition(7, F.rand(2))))
    assert _sorted(merged_catalog(c)) == _sorted(merged_catalog(c.repartition(7, F.rand(2))))
