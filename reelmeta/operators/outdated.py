"""Lookup answers that have changed since they were given.

What a title's profile said at some time follows from the rows that had been
changed by then. For each field, the title and catalog tables are turned into the
periods in which its value differed from today's. A request whose answer was given
in such a period is outdated. Titles have few such periods, most have none, so the
requests of a popular title meet a few small rows, spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelmeta.functions.json_fields import clean_genre, extract_company
from reelmeta.functions.parse import parse_program_id, parse_year, status_of
from reelmeta.functions.text import is_nonempty
from reelmeta.operators.joins import key_counts, lookup_join, only_keys
from reelmeta.operators.profiles import latest_requests, normalized_lookup_ids
from reelmeta.sources.tables import scan_catalog, scan_titles


def _changed_periods(rows: DataFrame, latest: dict[str, Column], fields: dict[str, Column]) -> DataFrame:
    """``(imdb_id, since, until, field, old_value, new_value)``: the periods in
    which a field differed from its value over all ``rows``. ``latest`` holds what
    the greatest value decides among the rows of a time; ``fields`` make the
    fields from these. ``since`` is null before the first row."""
    title = Window.partitionBy("imdb_id").orderBy("updated_at")
    so_far, ever = title.rangeBetween(Window.unboundedPreceding, 0), title.rangeBetween(Window.unboundedPreceding, Window.unboundedFollowing)

    def values(kept: dict[str, Column]) -> Column:
        # The cleaning rules read plain column names, so each state passes as columns first.
        return F.struct(*[c.alias(name) for name, c in kept.items()])

    states = rows.select("imdb_id", "updated_at", values({n: F.max(c).over(so_far) for n, c in latest.items()}).alias("state"),
                         values({n: F.max(c).over(ever) for n, c in latest.items()}).alias("last")).distinct()
    begins = states.groupBy("imdb_id").agg(F.min("updated_at").alias("until"), F.first("last").alias("last"))
    nothing = F.lit(None)
    periods = (states.select("imdb_id", F.col("updated_at").alias("since"), F.lead("updated_at").over(title).alias("until"), "state", "last")
               .unionByName(begins.select("imdb_id", nothing.cast("timestamp").alias("since"), "until",
                                          nothing.cast(states.schema["state"].dataType).alias("state"), "last")))
    for when, source in (("old", "state"), ("new", "last")):
        periods = periods.select("*", *[F.col(f"{source}.{n}.value").alias(n) for n in latest])
        periods = periods.select("imdb_id", "since", "until", "state", "last", *[c for c in ("old",) if c in periods.columns],
                                 F.struct(*[c.cast("string").alias(n) for n, c in fields.items()]).alias(when))
    pairs = F.array(*[F.struct(F.lit(n).alias("field"), F.col(f"old.{n}").alias("old_value"), F.col(f"new.{n}").alias("new_value"))
                      for n in fields])
    return (periods.select("imdb_id", "since", "until", F.inline(pairs))
            .where(~F.col("old_value").eqNullSafe(F.col("new_value"))))


def title_periods(titles: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """The periods of the fields that come from the title table."""
    rows = only_keys(scan_titles(titles, None, "updated_at").where(is_nonempty("imdb_id")), "imdb_id", ids)
    version = F.struct("row_seq", F.struct("title", "genres", "year", "companies").alias("value"))
    raw = {n: F.col(f"row.{n}") for n in ("title", "genres", "year", "companies")}
    return _changed_periods(rows, {"row": version}, {
        "title": raw["title"], "imdb_genre": clean_genre(raw["genres"]), "release_year": parse_year(raw["year"]),
        "company": extract_company(raw["companies"])})


def catalog_periods(catalog: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """The periods of the fields that come from the program catalog."""
    rows = only_keys(scan_catalog(catalog, None, "updated_at").where(is_nonempty("imdb_id")), "imdb_id", ids)
    rows = rows.withColumn("program_id", parse_program_id("program_id"))

    def usable(name: str, holds: Column) -> Column:
        return F.when(holds, F.struct("row_seq", F.col(name).alias("value")))

    latest = {"program_id": usable("program_id", F.col("program_id").isNotNull()),
              **{n: usable(n, is_nonempty(n)) for n in ("import_id", "primary_genre", "logline")}}
    return _changed_periods(rows, latest, {**{n: F.col(n) for n in latest}, "fresh_vs_returning": status_of("program_id")})


def outdated_lookup_answers(requests: DataFrame, titles: DataFrame, catalog: DataFrame) -> DataFrame:
    """``(request_id, imdb_id, field, old_value, new_value)`` for each profile field
    that was answered otherwise than it would be now. A request was answered when its
    first delivery arrived, from the rows with ``updated_at`` up to then. Requests
    without a usable ID got an error and are left out."""
    answered = latest_requests(requests).select("request_id", F.col("received_at").alias("answered_at"))
    asked = (normalized_lookup_ids(requests).where(F.col("imdb_id").isNotNull()).select("request_id", "imdb_id")
             .join(answered, "request_id"))
    counts = key_counts(asked, "imdb_id")
    periods = title_periods(titles, counts).unionByName(catalog_periods(catalog, counts))
    met = lookup_join(asked, periods, "imdb_id", spread=["request_id"], counts=counts)
    within = ((F.col("since").isNull() | (F.col("answered_at") >= F.col("since")))
              & (F.col("until").isNull() | (F.col("answered_at") < F.col("until"))))
    return met.where(F.col("field").isNotNull() & within).select("request_id", "imdb_id", "field", "old_value", "new_value")
