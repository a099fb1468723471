"""Searches by words, and sheets within sheets, against plain computations."""

import math
import os
import random
from collections import Counter, defaultdict

import pytest
import regex

import compare
from reelmeta.operators import word_search
from reelmeta.operators.redundant import redundant_sheets
from reelmeta.plans.lookup_tables import merged
from reelmeta.plans.sheets import REDUNDANT_SHEETS_SQL
from reelmeta.session import work_dir


def _words(text):
    return regex.findall(r"[\p{L}\p{M}\p{N}]+", (text or "").casefold())


def _searches(rows):
    first = {}
    for r in sorted(rows, key=lambda r: (r.received_at, r.term)):
        first.setdefault(r.query_id, r)
    return {q: (sorted(set(_words(r.term))), r.year, 10 if r.result_limit is None else r.result_limit) for q, r in first.items()}


def _distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def test_redundant_sheets_equal_all_pairs(spark, tmp_path):
    rng = random.Random(8)
    sheets = defaultdict(set)
    for s in range(120):
        near = sheets[rng.randrange(s)] if s and rng.random() < 0.6 else set()
        sheets[s] = {t for t in near if rng.random() < 0.97} | {f"tt{rng.randrange(400)}" for _ in range(rng.choice((0, 1, 1, 12)))} | {"tt0"}
    rows = [(s, i, f" {t} ") for s, own in sheets.items() for i, t in enumerate(own)] + [(500, 1, None), (501, 1, "x")]
    frame = spark.createDataFrame(rows, "sheet_id long, row_no int, imdb_id string")
    work_dir(spark)
    os.mkdir(tmp_path / "tables")
    frame.toPandas().to_parquet(tmp_path / "tables" / "sheet_rows.parquet")
    n, _, only_spark, only_sql = compare.diff(redundant_sheets(frame), compare.duckdb_over(str(tmp_path / "tables")), REDUNDANT_SHEETS_SQL)
    assert n > 40 and (only_spark, only_sql) == ([], [])


def test_scores_of_loglines_stay_where_they_are_summed(spark, monkeypatch):
    work_dir(spark)
    # Loglines and searches made up for the test.
    merged = spark.createDataFrame([(f"tt{i}", f"a detective meets ghost {i % 7}") for i in range(40)], "imdb_id string, logline string")
    searches = spark.createDataFrame([(1, "Detective ghost 3", None, 5, None), (2, "a ghost", None, None, None), (3, "nobody", None, 2, None)],
                                     "query_id long, term string, year int, result_limit int, received_at timestamp")
    found = word_search.search_loglines(merged, searches)
    assert "hashpartitioning(ask#" in (plan := found._jdf.queryExecution().executedPlan().toString())
    assert not regex.search(r"hashpartitioning\(ask#\w+, imdb_id", plan)
    few = sorted(map(tuple, found.collect()))
    monkeypatch.setattr(word_search, "is_small", lambda rows: False)  # as with more searches than a task can hold
    assert sorted(map(tuple, word_search.search_loglines(merged, searches).collect())) == few and len(few) == 15
