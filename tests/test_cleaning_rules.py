"""The Spark cleaning expressions against row-at-a-time statements of the
same rules, over hand-built edge cases and the whole title tables."""

import os

from pyspark.sql import functions as F

import pytest

import rules
from reelmeta.functions.json_fields import clean_genre, extract_company
from reelmeta.functions.parse import parse_program_id, parse_year
from reelmeta.functions.text import is_blank_cell, normalize_lookup_id, sheet_key

GENRES = ['["A","B"]', "A,B", '[""]', "[]", "[bad", "['A']", '["A",1]', '["A",null]', "[null]",
          '["A"] x', '["A"] ["B"]', '[ "A" , "A" ]', '["\\u00e9"]', " [\"A\"]", "", None, '[["A"]]']
COMPANIES = ['{"production":["x",{"company":{"name":""}},{"company":{"name":"B"}}]}',
             '{"distribution":[{"company":{"name":"E"}}]}', "{bad", '[{"name":"","companyName":"F"}]',
             '[{},{"name":"G"}]', "[7]", "[null]", "{}", "[]", "", None, "Plain Studio", ' {"x":1}',
             '["S","T"]', '{"production":{"company":{"name":"N"}}}', '{"production":[{"company":"C"}]}',
             '[{"name":5,"companyName":"K"}]', "[true]", "[ ]", '{"production":[]}']
YEARS = [" 1999 ", "0", "1999.0", "unknown", "", None, "1_999", "+7", "-12", "2147483648", "\t2001\xa0",
         "\\N", "007"]


def test_genre_edge_cases(spark):
    df = spark.createDataFrame([(g,) for g in GENRES], "g string")
    got = df.select("g", clean_genre("g").alias("a"), clean_genre("g", "").alias("b")).collect()
    for r in got:
        assert r.a == rules.genre(r.g), r.g
        assert r.b == rules.genre(r.g, ""), r.g


def test_company_edge_cases(spark):
    df = spark.createDataFrame([(c,) for c in COMPANIES], "c string")
    for r in df.select("c", extract_company("c").alias("a")).collect():
        assert r.a == rules.company(r.c), r.c


def test_year_and_program_number_edge_cases(spark):
    df = spark.createDataFrame([(y,) for y in YEARS], "y string")
    for r in df.select("y", parse_year("y").alias("a"), parse_program_id("y").alias("b")).collect():
        assert r.a == rules.integer(r.y, 32), r.y
        assert r.b == rules.integer(r.y, 64), r.y


def test_sheet_cells_and_keys(spark):
    cells = [None, "", " ", "\t", "N/A", "n/a", " N/A", "nan", "TBD", "Drama", "\xa0", "None", "NULL"]
    ids = [None, " tt1 ", "TT1", "1", "tt", "\ttt0917263\xa0", "ttx"]
    df = spark.createDataFrame([(c,) for c in cells], "c string")
    for r in df.select("c", is_blank_cell("c").alias("b")).collect():
        assert r.b == rules.blank(r.c), repr(r.c)
    df = spark.createDataFrame([(c,) for c in ids], "c string")
    for r in df.select("c", sheet_key("c").alias("k")).collect():
        assert r.k == rules.sheet_key(r.c), repr(r.c)


def test_lookup_id_normalisation(spark):
    df = spark.createDataFrame([(" 0139134 ",), ("139134",), ("TT1",), ("  ",), ("tt5",)], "c string")
    got = [r.n for r in df.select(normalize_lookup_id("c").alias("n")).collect()]
    assert got == ["tt0139134", "tt139134", "ttTT1", None, "tt5"]


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_cleaning_over_whole_title_table(spark, tables, folder):
    path = os.path.join(tables[folder], "title_essentials.parquet")
    df = spark.read.parquet(path)
    rows = df.select("genres", "companies", "year", clean_genre("genres").alias("g"),
                     extract_company("companies").alias("c"), parse_year("year").alias("y")).collect()
    assert rows
    for r in rows:
        assert r.g == rules.genre(r.genres)
        assert r.c == rules.company(r.companies)
        assert r.y == rules.integer(r.year)


def test_blank_tokens_are_a_parameter(spark):
    df = spark.createDataFrame([("TBD",), ("N/A",), (" ",)], "c string")
    got = [r.b for r in df.select(is_blank_cell("c", ("TBD",)).alias("b")).collect()]
    assert got == [True, False, True]


def _python_name_key(title):
    import re as _re
    return _re.sub(r"\s+", " ", title.casefold()).strip()


def test_name_keys_follow_python_case_folding(spark, tables):
    from reelmeta.operators.titles import same_name_titles
    # Made-up titles for the test: sharp s, final sigma, ligature, Cyrillic, padding.
    rows = [("tt1", "Straße  Zeit", 2000), ("tt2", "STRASSE zeit", 2000), ("tt3", "ΟΔΥΣΣΕΥΣ", 1990),
            ("tt4", "οδυσσευς", 1990), ("tt5", "ﬁlm\tnoir ", 1980), ("tt6", "FILM NOIR", 1980),
            ("tt7", "Ёлка", 2001), ("tt8", "ёЛКА", 2001), ("tt9", "solo", 2001)]
    canon = spark.createDataFrame(rows, "imdb_id string, title string, release_year int")
    got = {(r.name_key, r.release_year): r.ids for r in same_name_titles(canon).collect()}
    want = {}
    for i, t, y in rows:
        want.setdefault((_python_name_key(t), y), []).append(i)
    assert got == {k: sorted(v) for k, v in want.items() if len(v) >= 2}
    for folder in ("small", "odd"):
        titles = spark.read.parquet(os.path.join(tables[folder], "title_essentials.parquet"))
        keyed = titles.where("originalTitle IS NOT NULL").select(
            "originalTitle", F.lit(1).alias("release_year"), F.col("titleId").alias("imdb_id"))
        from reelmeta.operators.titles import casefold
        from reelmeta.functions.text import strip_ws
        rows = keyed.select("originalTitle", strip_ws(F.regexp_replace(casefold(F.col("originalTitle")),
                                                                       r"(?U)\s+", " ")).alias("k")).collect()
        assert all(r.k == _python_name_key(r.originalTitle) for r in rows)
