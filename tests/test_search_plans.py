"""Repeated searches share one match; lookups reduce only the wanted titles."""
from reelmeta.operators.catalog import merged_catalog
from reelmeta.operators.titles import canonical_titles
from reelmeta.plans import sources


def test_unwanted_titles_are_dropped_before_the_reduction(spark, tables):
    for reduce, table in ((canonical_titles, sources.titles), (merged_catalog, sources.catalog)):
        rows = table(spark, tables["small"])
        wanted = reduce(rows).select("imdb_id").orderBy("imdb_id").limit(1)
        few = reduce(rows, ids=wanted)
        plan = few._jdf.queryExecution().optimizedPlan().toString()
        assert plan.index("Aggregate") < plan.index("Join LeftSemi")
        assert few.collect() == reduce(rows).join(wanted, "imdb_id", "left_semi").collect()
