"""Very long fields, trailing text after JSON, and requests that come late.
All values here are made up for the tests."""

import os
import tempfile

from reelmeta.functions.json_fields import clean_genre, extract_company
from reelmeta.operators.titles import same_name_titles


def test_long_genre_texts(spark):
    long_name, many = '["' + "x" * 1_000_000 + '"]', "[" + ",".join(['"Drama"'] * 10_000) + "]"
    df = spark.createDataFrame([(1, long_name), (2, many), (3, '["A"] ["B"]'), (4, '["A", null]'), (5, "[null]")], "k int, g string")
    got = {r.k: r.a for r in df.select("k", clean_genre("g").alias("a")).collect()}
    assert got[1] == "x" * 1_000_000
    assert got[2] == ", ".join(["Drama"] * 10_000)
    assert (got[3], got[4], got[5]) == ('["A"] ["B"]', '["A", null]', "[null]")


def test_studio_needs_one_whole_json_value(spark):
    good = '{"production": [{"company": {"name": "A"}}]}'
    cases = {'["A"] ["B"]': None, good: "A", good + "{}": None, good + " x": None, "[7.0]": "7.0", "[7]": "7", '["A"] ': "A"}
    df = spark.createDataFrame([(c,) for c in cases], "c string")
    assert {r.c: r.a for r in df.select("c", extract_company("c").alias("a")).collect()} == cases


def test_dotless_i_is_its_own_letter(spark):
    rows = [("tt1", "Kız", 2000), ("tt2", "kiz", 2000), ("tt3", "KIZ", 2000)]
    groups = same_name_titles(spark.createDataFrame(rows, "imdb_id string, title string, release_year int")).collect()
    assert [g.ids for g in groups] == [["tt2", "tt3"]]
