"""Jobs over the title source: per-row cleaning and the one-row-per-title table.

The title source holds one or more versions of a title; the version loaded
last (greatest ``row_seq``) wins whole, nulls included. Reduction uses a
``groupBy`` with ``max_by`` so a title with very many versions still
aggregates partially on the map side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmeta.functions.json_fields import (
    clean_genre, company_is_unparsable, extract_company, genre_is_unparsable)
from reelmeta.functions.parse import parse_year
from reelmeta.functions.text import is_nonempty, strip_ws
from reelmeta.operators.joins import only_keys
from reelmeta.sources.tables import row_id, scan_titles

CANONICAL_COLUMNS = ("imdb_id", "title", "genre", "release_year", "company", "title_type")


RAW_FIELDS = ("row_seq", "title", "title_type", "year", "genres", "companies")
# The raw field each cleaned field is made from.
SOURCE_OF = {"title": "title", "genre": "genres", "release_year": "year", "company": "companies",
             "title_type": "title_type"}


def latest_title_rows(titles: DataFrame, order_by: str | None = None,
                      fields: tuple[str, ...] = RAW_FIELDS, ids: DataFrame | None = None) -> DataFrame:
    """One raw scanned row per non-null, non-empty title ID: the version with
    the greatest order value, taken whole (only ``fields`` are carried, so
    callers needing a few fields do not sort the large ones). ``ids`` limits
    the titles to the values of its first column."""
    t = only_keys(scan_titles(titles, order_by).where(is_nonempty("imdb_id")), "imdb_id", ids)
    carried = tuple(dict.fromkeys(("row_seq",) + tuple(fields)))
    latest = t.groupBy("imdb_id").agg(
        F.max_by(F.struct(*carried), F.col("row_seq")).alias("r"))
    return latest.select("imdb_id", *[F.col(f"r.{f}").alias(f) for f in carried])


def canonical_titles(titles: DataFrame, order_by: str | None = None,
                     columns: tuple[str, ...] = CANONICAL_COLUMNS[1:], ids: DataFrame | None = None) -> DataFrame:
    """One cleaned row per title ID: ``imdb_id`` and ``columns`` (by default
    ``title, genre, release_year, company, title_type``). Cleaning runs
    after the reduction, once per title. ``ids`` limits the titles to the
    values of its first column, before the reduction."""
    raw = latest_title_rows(titles, order_by, tuple(SOURCE_OF[c] for c in columns), ids)
    cleaners = {"title": F.col("title"), "genre": clean_genre("genres"), "release_year": parse_year("year"),
                "company": extract_company("companies"), "title_type": F.col("title_type")}
    return raw.select("imdb_id", *[cleaners[c].alias(c) for c in columns])


def title_genres_cleaned(titles: DataFrame) -> DataFrame:
    """Every title row's genre field as one comma-separated string."""
    t = scan_titles(titles)
    return t.select(row_id(t), clean_genre("genres").alias("genre"))


def title_years_cleaned(titles: DataFrame) -> DataFrame:
    """Every title row's year text as an integer, null when unparsable."""
    t = scan_titles(titles)
    return t.select(row_id(t), parse_year("year").alias("release_year"))


def title_company_extracted(titles: DataFrame) -> DataFrame:
    """One studio name per title row from its company field."""
    t = scan_titles(titles)
    return t.select(row_id(t), extract_company("companies").alias("company"))


def valid_title_rows(titles: DataFrame, id_column: str = "titleId") -> DataFrame:
    """Title rows whose ID is usable for lookups (starts with lowercase
    ``tt``; not trimmed), all columns unchanged. A plain prefix test (null
    drops the row) so the filter is pushed into the Parquet scan."""
    return titles.where(F.col(id_column).startswith("tt"))


def titles_by_year(titles: DataFrame, year: int | None) -> DataFrame:
    """Title rows of one cleaned release year; ``None`` or 0 keeps every row."""
    t = scan_titles(titles)
    t = t.select(
        row_id(t), F.col("imdb_id").alias("titleId"),
        parse_year("year").alias("release_year"))
    if year:
        t = t.where(F.col("release_year") == F.lit(int(year)))
    return t


def unparsable_title_fields(titles: DataFrame) -> DataFrame:
    """Title rows whose year, genre list or company field does not parse,
    one row per ``row_seq`` (re-delivered copies collapse)."""
    t = scan_titles(titles)
    flagged = t.select(
        row_id(t), F.col("imdb_id").alias("titleId"),
        F.coalesce(is_nonempty("year") & parse_year("year").isNull(), F.lit(False)).alias("bad_year"),
        genre_is_unparsable("genres").alias("bad_genres"),
        company_is_unparsable("companies").alias("bad_companies"),
    ).where(F.col("bad_year") | F.col("bad_genres") | F.col("bad_companies"))
    # Copies share row_seq and all values, so any one of them represents it.
    return flagged.dropDuplicates(["row_seq"])


def duplicate_title_versions(titles: DataFrame) -> DataFrame:
    """Titles held in two or more versions (distinct ``row_seq``), with the
    version count and the winning (greatest) ``row_seq``."""
    t = scan_titles(titles).where(is_nonempty("imdb_id"))
    versions = (t.groupBy("imdb_id")
                .agg(F.count_distinct("row_seq").alias("versions"), F.max("row_seq").alias("row_seq"))
                .where(F.col("versions") >= 2))
    return versions.select("imdb_id", "versions", row_id(versions).alias("winning_row_seq"))


def same_name_titles(canonical: DataFrame) -> DataFrame:
    """Groups of two or more title IDs sharing a case-folded, whitespace-
    collapsed name and a release year: candidates for duplicate records."""
    keyed = canonical.where(F.col("title").isNotNull() & F.col("release_year").isNotNull()).select(
        "imdb_id", "release_year",
        strip_ws(F.regexp_replace(casefold(F.col("title")), r"(?U)\s+", " ")).alias("name_key"))
    return (keyed.groupBy("name_key", "release_year")
            .agg(F.count_distinct("imdb_id").alias("n"),
                 F.array_sort(F.collect_set("imdb_id")).alias("ids"))
            .where(F.col("n") >= 2)
            .select("name_key", "release_year", "n", "ids"))


def casefold(c):
    """Unicode full case folding as far as Spark's built-ins reach: lower-case
    after upper-casing applies the expanding folds (``ß`` -> ``ss``,
    ligatures), then the two folds that lower-casing keeps apart are
    applied: final sigma to sigma, capital sharp s's lower form to ``ss``."""
    # Catalyst simplifies lower(upper(x)) to lower(x); the whole-string
    # substr between them keeps the upper-casing step.
    # Dotless i has no fold, but its upper case is I, so it sits out.
    folded = F.replace(F.lower(F.substr(F.upper(F.replace(c, F.lit("ı"), F.lit("\ue000"))), F.lit(1))),
                       F.lit("\ue000"), F.lit("ı"))
    return F.replace(F.replace(folded, F.lit("ς"), F.lit("σ")), F.lit("ß"), F.lit("ss"))
