"""Jobs over the program catalog: per-title merge, status and program links.

A title has many catalog rows (seasons, territories). The merge takes, per
field, the value of the latest row (greatest ``row_seq``) among rows where that
field is usable, so one merged row can mix rows. Each field is one
``max_by(value, when(usable, row_seq))`` in a single ``groupBy``: rows whose
order is null never win, and the aggregate combines partially on the map side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmeta.functions.parse import is_returning, parse_program_id, status_of
from reelmeta.functions.text import has_tt_prefix, is_nonempty, strip_ws
from reelmeta.operators.joins import only_keys
from reelmeta.sources.tables import row_id, scan_catalog, scan_program_links

MERGED_COLUMNS = ("imdb_id", "program_id", "import_id", "primary_genre", "logline")


def _latest_usable(value, usable):
    return F.max_by(value, F.when(usable, F.col("row_seq")))


def merged_catalog(catalog: DataFrame, order_by: str | None = None, ids: DataFrame | None = None) -> DataFrame:
    """One row per catalog title ID (non-null, non-empty, as stored):
    ``imdb_id, program_id, import_id, primary_genre, logline``.

    ``program_id`` is usable when it parses as a (stripped, signed) 64-bit
    integer, zero included; the text fields when non-null and non-empty
    (whitespace-only counts as a value and is kept untrimmed). ``ids`` limits
    the titles to the values of its first column, before the merge.
    """
    c = only_keys(scan_catalog(catalog, order_by).where(is_nonempty("imdb_id")), "imdb_id", ids)
    c = c.withColumn("pid", parse_program_id("program_id"))
    return c.groupBy("imdb_id").agg(
        _latest_usable(F.col("pid"), F.col("pid").isNotNull()).alias("program_id"),
        _latest_usable(F.col("import_id"), is_nonempty("import_id")).alias("import_id"),
        _latest_usable(F.col("primary_genre"), is_nonempty("primary_genre")).alias("primary_genre"),
        _latest_usable(F.col("logline"), is_nonempty("logline")).alias("logline"),
    )


def catalog_program_ids_cleaned(catalog: DataFrame) -> DataFrame:
    """Every catalog row's program number as a 64-bit integer, null when
    unparsable."""
    c = scan_catalog(catalog)
    return c.select(row_id(c), parse_program_id("program_id").alias("program_id"))


def catalog_status(merged: DataFrame) -> DataFrame:
    """Returning when the merged program number is non-null and non-zero,
    else Fresh."""
    return merged.select("imdb_id", "program_id", status_of("program_id").alias("status"))


def returning_share_by_import(merged: DataFrame) -> DataFrame:
    """Per merged import label (null is its own group): titles, Returning
    titles and their share."""
    return (merged.groupBy("import_id")
            .agg(F.count(F.lit(1)).alias("titles"),
                 F.count_if(is_returning("program_id")).alias("returning"))
            .select("import_id", "titles", "returning",
                    (F.col("returning") / F.col("titles")).cast("double").alias("share")))


def catalog_field_conflicts(catalog: DataFrame) -> DataFrame:
    """Catalog titles whose usable import labels or genres take two or more
    distinct values, with the sorted distinct values of both."""
    c = scan_catalog(catalog).where(is_nonempty("imdb_id"))
    merged = c.groupBy("imdb_id").agg(
        F.array_sort(F.collect_set(F.when(is_nonempty("import_id"), F.col("import_id")))).alias("import_ids"),
        F.array_sort(F.collect_set(F.when(is_nonempty("primary_genre"), F.col("primary_genre")))).alias("genres"),
    )
    return merged.where((F.size("import_ids") >= 2) | (F.size("genres") >= 2))


def program_title_resolution(catalog: DataFrame, order_by: str | None = None,
                             programs: DataFrame | None = None) -> DataFrame:
    """Resolve every parsable catalog program number to one title ID.

    The program's earliest row (least ``row_seq``) decides: its
    ``program_imdb_id`` when that starts with ``tt``, else its ``imdb_id``
    when that does, else null. Values are not trimmed. ``programs`` limits the
    program numbers to the values of its first column.
    """
    links = scan_program_links(catalog, order_by).withColumn("pid", parse_program_id("program_id"))
    first = (only_keys(links.where(F.col("pid").isNotNull()), "pid", programs)
             .groupBy("pid")
             .agg(F.min_by(F.struct("program_imdb_id", "imdb_id"), F.col("row_seq")).alias("r")))
    return first.select(
        F.col("pid").alias("program_id"),
        F.when(has_tt_prefix("r.program_imdb_id"), F.col("r.program_imdb_id"))
        .when(has_tt_prefix("r.imdb_id"), F.col("r.imdb_id")).alias("imdb_id"))


def catalog_titles_without_source(merged: DataFrame, canonical: DataFrame) -> DataFrame:
    """Merged catalog titles that the title source lacks."""
    return (merged.join(canonical.select("imdb_id"), "imdb_id", "left_anti")
            .select("imdb_id", "program_id", "import_id"))


def genre_source_disagreement(canonical: DataFrame, merged: DataFrame) -> DataFrame:
    """Titles in both tables with both genres set; ``agrees`` when the
    catalog genre (lower-cased, trimmed) equals any element of the title
    source genre split on commas (each lower-cased and trimmed)."""
    both = canonical.where(F.col("genre").isNotNull()).select("imdb_id", F.col("genre").alias("imdb_genre")).join(
        merged.where(F.col("primary_genre").isNotNull()).select("imdb_id", "primary_genre"), "imdb_id")
    parts = F.transform(F.split(F.col("imdb_genre"), ",", -1), _genre_token)
    return both.select("imdb_id", "primary_genre", "imdb_genre",
                       F.array_contains(parts, _genre_token(F.col("primary_genre"))).alias("agrees"))


def _genre_token(c):
    return strip_ws(F.lower(c))
