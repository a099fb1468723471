"""Work lists for editors: titles with wrong status and titles with missing data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmeta.functions.parse import is_returning, parse_program_id
from reelmeta.functions.text import is_blank_cell, sheet_key, strip_ws
from reelmeta.operators.catalog import merged_catalog
from reelmeta.operators.enrich import sheet_distinct_ids
from reelmeta.operators.profiles import latest_requests, normalized_lookup_ids, profile_index
from reelmeta.operators.titles import canonical_titles
from reelmeta.sources.tables import scan_program_links

#: A complete title ID.
TITLE_ID = r"^tt[0-9]+\z"
#: The profile fields that editors fill, in the order of the result.
EDITED_FIELDS = ("company", "imdb_genre", "logline", "primary_genre", "release_year", "title")


def wrongly_fresh_titles(catalog: DataFrame, sheets: DataFrame) -> DataFrame:
    """Titles reported as Fresh although some catalog row holds a program number
    for them: ``imdb_id, program_ids, sheets``.

    The status job reads one ID column as it is stored. Here, a row names the
    titles in both ID columns, whatever their case and padding. ``sheets``
    counts the sheets that say Fresh for the title once they are enriched: these
    hold the word already, or a blank cell that enrichment fills with it."""
    links = scan_program_links(catalog, None)
    number = parse_program_id("program_id")
    named = (links.select(F.explode(F.array("program_imdb_id", "imdb_id")).alias("typed"), number.alias("number"))
             .select(F.lower(strip_ws("typed")).alias("imdb_id"), "number")
             .where(F.col("imdb_id").rlike(TITLE_ID) & (F.col("number") != 0)))
    numbers = named.groupBy("imdb_id").agg(F.array_sort(F.collect_set("number")).alias("program_ids"))
    returning = merged_catalog(catalog).where(is_returning("program_id")).select("imdb_id")
    status = F.col("fresh_vs_returning")
    repeated = (sheets.where(is_blank_cell(status) | (status == "Fresh"))
                .groupBy(sheet_key("imdb_id").alias("imdb_id")).agg(F.count_distinct("sheet_id").alias("sheets")))
    return (numbers.join(returning, "imdb_id", "left_anti").join(repeated, "imdb_id", "left")
            .select("imdb_id", "program_ids", F.coalesce("sheets", F.lit(0)).cast("long").alias("sheets")))


def title_demand(title_requests: DataFrame, program_requests: DataFrame, resolution: DataFrame,
                 sheets: DataFrame) -> DataFrame:
    """``imdb_id, lookups, sheets``: how often each title is asked for, by ID or
    program number, and in how many sheets it stands. Requests are counted for
    each ID and number before any join, so popular titles cost one row."""
    one, none = F.lit(1).alias("n"), F.lit(0).cast("long")
    by_id = normalized_lookup_ids(title_requests).groupBy("imdb_id").agg(F.count(one).alias("lookups"))
    by_number = (latest_requests(program_requests).groupBy("program_id").agg(F.count(one).alias("lookups"))
                 .join(resolution, "program_id").select("imdb_id", "lookups"))
    tracked = sheet_distinct_ids(sheets).groupBy("imdb_id").agg(F.count(one).alias("sheets"))
    uses = (by_id.unionByName(by_number).withColumn("sheets", none)
            .unionByName(tracked.withColumn("lookups", none)))
    return (uses.where(F.col("imdb_id").rlike(TITLE_ID)).groupBy("imdb_id")
            .agg(F.sum("lookups").alias("lookups"), F.sum("sheets").alias("sheets")))


def metadata_gaps(demand: DataFrame, titles: DataFrame, catalog: DataFrame) -> DataFrame:
    """Titles of ``demand`` whose profile lacks a field of ``EDITED_FIELDS``
    (null, blank or the year 0): ``imdb_id, missing, lookups, sheets``."""
    ids = demand.select("imdb_id")
    profiles = profile_index(ids, canonical_titles(titles, ids=ids), merged_catalog(catalog, ids=ids))

    def lacks(field: str):
        empty = F.col(field) == 0 if field == "release_year" else strip_ws(field) == ""
        return F.when(F.col(field).isNull() | empty, F.lit(field))
    gaps = profiles.select("imdb_id", F.array_compact(F.array(*[lacks(f) for f in EDITED_FIELDS])).alias("missing"))
    return (gaps.where(F.size("missing") > 0).join(demand, "imdb_id")
            .select("imdb_id", "missing", "lookups", "sheets"))
