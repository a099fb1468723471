"""Tables that grow when they are taken apart are not copied to every task."""

from reelmeta.operators.fuzzy_match import candidate_names
from reelmeta.operators.word_search import closest_titles
from reelmeta.plans import sources


def test_bands_of_names_are_not_copied(spark):
    names = spark.createDataFrame([("a quiet place",), ("the quiet place",), ("zebra",)], "norm string")
    pairs = candidate_names(names, names)
    assert "BroadcastHashJoin" not in pairs._jdf.queryExecution().sparkPlan().toString()
    assert ("zebra", "zebra") in [tuple(r) for r in pairs.collect()]


def test_forms_of_title_words_are_not_copied(spark, tables):
    # A search made up for the test.
    searches = spark.createDataFrame([(1, "zzqx", None, None, None)], "query_id long, term string, year int, result_limit int, received_at timestamp")
    plan = closest_titles(sources.titles(spark, tables["small"]), searches)._jdf.queryExecution().sparkPlan().toString()
    assert "SortMergeJoin [held_word" in plan and "SortMergeJoin [imdb_id" in plan
