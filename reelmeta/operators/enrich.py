"""Filling genre, release year and Fresh/Returning cells of uploaded sheets.

A sheet row is *eligible* when its typed title ID, stripped of surrounding
whitespace, starts with lowercase ``tt``; that stripped text is the lookup
key (the cell itself is never rewritten). Each eligible row gets the title
source's genre and year and the catalog's program number for its key. A cell
is written only when

* the row is eligible and the target column exists,
* overwrite mode is on or the cell is blank (``is_blank_cell``),
* the new value is usable: a non-empty genre, a non-zero year; the status is
  always usable (so overwrite mode can turn Returning into Fresh).

The plan is one lazy DataFrame: distinct keys (a map-side combined
aggregate), two lookups reduced to one row per key, and a hot-key-safe join
back to every sheet row (``operators.joins.lookup_join``). The enriched sheet,
write counts, studio mismatches and the overwrite preview are projections or
aggregates of that same plan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmeta.functions.parse import is_returning, status_of
from reelmeta.functions.text import NULL_TOKENS, is_blank_cell, is_nonempty, sheet_key, strip_ws
from reelmeta.operators.joins import key_counts, lookup_join, wanted_keys
from reelmeta.operators.titles import canonical_titles

KEY = "_key"


@dataclass(frozen=True)
class SheetLayout:
    """Where a sheet keeps its ID, fill targets and studio.

    The genre target is the first of ``genre_targets`` that exists; only
    one genre column is ever filled. Absent targets are skipped.
    """

    id: str
    genre_targets: tuple[str, ...]
    year: str
    status: str
    studio: str
    row_id: tuple[str, ...] = ()


# Sheet rows stored as a table, one column per sheet header.
TABLE_LAYOUT = SheetLayout(id="imdb_id", genre_targets=("genres", "primary_genre"),
                           year="release_year", status="fresh_vs_returning", studio="studio",
                           row_id=("sheet_id", "row_no"))
# Sheets read from CSV files with their original headers.
CSV_LAYOUT = SheetLayout(id="IMDB ID", genre_targets=("Genre(s)", "Primary Genre"),
                         year="Release Year", status="Fresh vs. Returning", studio="Studio")


class MissingIdColumnError(ValueError):
    """The sheet has no title-ID column, so nothing can be looked up."""


def q(name: str) -> Column:
    """A column by its exact name; sheet headers hold spaces and dots."""
    return F.col(f"`{name}`")


def _targets(sheet: DataFrame, layout: SheetLayout) -> tuple[str | None, str | None, str | None]:
    cols = set(sheet.columns)
    genre = next((g for g in layout.genre_targets if g in cols), None)
    year = layout.year if layout.year in cols else None
    status = layout.status if layout.status in cols else None
    return genre, year, status


def require_id_column(sheet: DataFrame, layout: SheetLayout) -> None:
    if layout.id not in sheet.columns:
        raise MissingIdColumnError(f"sheet must have a {layout.id!r} column")


def key_metadata(keys: DataFrame, canonical: DataFrame | None, merged: DataFrame) -> DataFrame:
    """Title and catalog fields for distinct keys: one row each.

    ``keys`` is a ``key_counts`` result; its row count ``_n`` is carried
    along so this branch and the hot-key check read one and the same
    shuffle of the keys. Without ``canonical`` (jobs that only compare
    catalog fields) the title join is skipped and its fields are null."""
    catalog = merged.select(F.col("imdb_id").alias(KEY), F.col("program_id").alias("_program_id"),
                            F.col("import_id").alias("_import_id"))
    meta = keys.select(KEY, F.col("_n").alias("_rows"))
    if canonical is None:
        meta = meta.select("*", F.lit(None).cast("string").alias("_genre"), F.lit(None).cast("int").alias("_year"))
    else:
        titles = canonical.select(F.col("imdb_id").alias(KEY), F.col("genre").alias("_genre"),
                                  F.col("release_year").alias("_year"))
        meta = meta.join(titles, KEY, "left")
    return meta.join(catalog, KEY, "left")


def _row_spread(sheet: DataFrame, layout: SheetLayout) -> list[Column]:
    ids = [c for c in layout.row_id if c in sheet.columns]
    return [q(c) for c in (ids or sheet.columns)]


def enrichment_plan(sheet: DataFrame, canonical: DataFrame | None, merged: DataFrame,
                    overwrite: bool = False, layout: SheetLayout = TABLE_LAYOUT,
                    null_tokens: tuple[str, ...] = NULL_TOKENS) -> DataFrame:
    """Every sheet row with its key, looked-up values and write decisions.

    Adds ``_key, _genre, _year, _program_id, _import_id`` and, per target,
    ``_w_genre, _w_year, _w_status`` (booleans) and ``_new_genre, _new_year,
    _new_status`` (the text that would be written). ``null_tokens`` are the
    cell texts that count as blank besides null and whitespace.
    """
    require_id_column(sheet, layout)
    keyed = sheet.withColumn(KEY, sheet_key(q(layout.id)))
    counts = key_counts(keyed, KEY)
    meta = key_metadata(counts, canonical, merged)
    joined = lookup_join(keyed, meta, KEY, spread=_row_spread(sheet, layout), counts=counts,
                         lookup_rows="_rows")

    genre_t, year_t, status_t = _targets(sheet, layout)
    eligible = F.col(KEY).isNotNull()
    ow = F.lit(bool(overwrite))

    def may_write(target: str | None) -> Column:
        if target is None:
            return F.lit(False)
        return eligible & (ow | is_blank_cell(q(target), null_tokens))

    new_year = F.col("_year").cast("string")
    new_status = status_of("_program_id")
    return joined.select(
        "*",
        F.coalesce(may_write(genre_t) & is_nonempty("_genre"), F.lit(False)).alias("_w_genre"),
        F.coalesce(may_write(year_t) & F.col("_year").isNotNull() & (F.col("_year") != 0),
                   F.lit(False)).alias("_w_year"),
        may_write(status_t).alias("_w_status"),
        F.col("_genre").alias("_new_genre"), new_year.alias("_new_year"), new_status.alias("_new_status"),
    )


def enriched_from_plan(plan: DataFrame, sheet_columns: list[str],
                       layout: SheetLayout = TABLE_LAYOUT) -> DataFrame:
    """Project the plan back onto the sheet's own columns, written cells
    replaced and every other cell byte-identical."""
    genre_t, year_t, status_t = _targets(plan.select(*[q(c) for c in sheet_columns]), layout)
    swap = {genre_t: ("_w_genre", "_new_genre"), year_t: ("_w_year", "_new_year"),
            status_t: ("_w_status", "_new_status")}
    out = []
    for c in sheet_columns:
        if c in swap and c is not None:
            flag, new = swap[c]
            out.append(F.when(F.col(flag), F.col(new)).otherwise(q(c)).alias(c))
        else:
            out.append(q(c))
    return plan.select(*out)


def enrich_sheets(sheet: DataFrame, canonical: DataFrame, merged: DataFrame,
                  overwrite: bool = False, layout: SheetLayout = TABLE_LAYOUT,
                  null_tokens: tuple[str, ...] = NULL_TOKENS) -> DataFrame:
    """The enriched sheet rows: same rows (repeats kept) and columns."""
    plan = enrichment_plan(sheet, canonical, merged, overwrite, layout, null_tokens)
    return enriched_from_plan(plan, sheet.columns, layout)


def enrichment_counts(plan: DataFrame, group: str = "sheet_id") -> DataFrame:
    """Per sheet: distinct eligible keys and the number of genre, year and
    status cells written (writes, not changes; repeated rows counted)."""
    return plan.groupBy(group).agg(
        F.count_distinct(KEY).alias("unique_ids"),
        F.count_if("_w_genre").alias("genre_filled"),
        F.count_if("_w_year").alias("year_filled"),
        F.count_if("_w_status").alias("status_filled"),
    )


def studio_mismatches(plan: DataFrame, layout: SheetLayout = TABLE_LAYOUT) -> DataFrame:
    """Eligible rows whose stripped sheet studio is non-empty and differs,
    ignoring case, from the catalog's non-empty import label (which is not
    trimmed). A blank studio is never a mismatch."""
    ids = [q(c) for c in layout.row_id]
    studio = strip_ws(q(layout.studio))
    return (plan.where(F.col(KEY).isNotNull() & (studio != F.lit("")) & is_nonempty("_import_id")
                       & (F.lower(studio) != F.lower(F.col("_import_id"))))
            .select(*ids, F.col(KEY).alias("imdb_id"), studio.alias("sheet_studio"),
                    F.col("_import_id").alias("import_id")))


def studio_mismatch_summary(mismatches: DataFrame) -> DataFrame:
    """Mismatch pairs (both sides lower-cased) with row and title counts,
    the raw material of a studio alias list."""
    return (mismatches.groupBy(F.lower("sheet_studio").alias("sheet_studio"),
                               F.lower("import_id").alias("import_id"))
            .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("imdb_id").alias("titles")))


def overwrite_change_preview(plan: DataFrame, layout: SheetLayout = TABLE_LAYOUT) -> DataFrame:
    """For an overwrite-mode plan: each non-blank cell that overwriting would
    actually change, as ``(row ids, target, old_value, new_value)``."""
    genre_t, year_t, status_t = _targets(plan, layout)
    changes = []
    for target, flag, new in ((genre_t, "_w_genre", "_new_genre"), (year_t, "_w_year", "_new_year"),
                              (status_t, "_w_status", "_new_status")):
        if target is None:
            continue
        changed = F.col(flag) & ~is_blank_cell(q(target)) & (q(target) != F.col(new))
        changes.append(F.when(changed, F.struct(F.lit(target).alias("target"),
                                                q(target).alias("old_value"),
                                                F.col(new).alias("new_value"))))
    ids = [q(c) for c in layout.row_id]
    return (plan.select(*ids, F.explode(F.filter(F.array(*changes), lambda s: s.isNotNull())).alias("c"))
            .select(*ids, "c.target", "c.old_value", "c.new_value"))


def sheet_distinct_ids(sheet: DataFrame, layout: SheetLayout = TABLE_LAYOUT,
                       group: str = "sheet_id") -> DataFrame:
    """The distinct lookup keys of each sheet: ``(sheet_id, imdb_id)``."""
    key = sheet_key(q(layout.id))
    return sheet.select(q(group), key.alias("imdb_id")).where(F.col("imdb_id").isNotNull()).distinct()


def distinct_sheet_keys(sheet: DataFrame, layout: SheetLayout = TABLE_LAYOUT) -> DataFrame:
    """The distinct lookup keys over all sheets: ``(imdb_id)``."""
    key = sheet_key(q(layout.id))
    return sheet.select(key.alias("imdb_id")).where(F.col("imdb_id").isNotNull()).distinct()


def looked_up_ids(sheet: DataFrame, layout: SheetLayout = TABLE_LAYOUT) -> DataFrame:
    """The title IDs that enriching ``sheet`` looks up."""
    return wanted_keys(sheet.withColumn(KEY, sheet_key(q(layout.id))), KEY)


def titles_for_ids(ids: DataFrame, titles: DataFrame) -> DataFrame:
    """Cleaned title fields for requested IDs that the title source knows."""
    return (canonical_titles(titles, ids=ids.select("imdb_id").distinct())
            .select("imdb_id", "genre", "release_year", "company", "title"))


def catalog_for_ids(ids: DataFrame, merged: DataFrame) -> DataFrame:
    """Merged catalog fields for every distinct requested ID, nulls for IDs
    the catalog lacks."""
    return (ids.select("imdb_id").distinct().join(merged, "imdb_id", "left")
            .select("imdb_id", "program_id", "import_id", "primary_genre", "logline"))


def sheet_rows_with_metadata(sheet: DataFrame, canonical: DataFrame, merged: DataFrame,
                             layout: SheetLayout = TABLE_LAYOUT) -> DataFrame:
    """Every sheet row with its key and looked-up genre, year, program number
    and import label (nulls for ineligible rows and unknown keys)."""
    plan = enrichment_plan(sheet, canonical, merged, False, layout)
    return plan.select(*[q(c) for c in layout.row_id], q(layout.id), F.col(KEY).alias("key"),
                       F.col("_genre").alias("genre"), F.col("_year").alias("release_year"),
                       F.col("_program_id").alias("program_id"), F.col("_import_id").alias("import_id"))


def sheet_titles_missing_metadata(sheet: DataFrame, canonical: DataFrame,
                                  layout: SheetLayout = TABLE_LAYOUT) -> DataFrame:
    """Eligible keys the title source does not know, with the number of
    sheet rows (repeats counted) and distinct sheets using each."""
    keyed = sheet.select("sheet_id", sheet_key(q(layout.id)).alias("imdb_id")).where(
        F.col("imdb_id").isNotNull())
    per_key = keyed.groupBy("imdb_id").agg(F.count(F.lit(1)).alias("rows"),
                                            F.count_distinct("sheet_id").alias("sheets"))
    return per_key.join(canonical.select("imdb_id"), "imdb_id", "left_anti")


def invalid_sheet_ids_quarantine(sheet: DataFrame, layout: SheetLayout = TABLE_LAYOUT) -> DataFrame:
    """Sheet rows whose ID cannot be looked up, with the reason: ``missing``
    (null or blank), ``upper_case_prefix`` (``TT…``), ``no_prefix`` (digits
    only) or ``other``."""
    s = strip_ws(q(layout.id))
    reason = (F.when(s.isNull() | (s == F.lit("")), F.lit("missing"))
              .when(s.startswith("TT"), F.lit("upper_case_prefix"))
              .when(s.rlike("^[0-9]+$"), F.lit("no_prefix"))
              .otherwise(F.lit("other")))
    return (sheet.where(~F.coalesce(s.startswith("tt"), F.lit(False)))
            .select(*[q(c) for c in layout.row_id], q(layout.id).alias("raw_id"), reason.alias("reason")))


def fresh_returning_by_sheet(sheet: DataFrame, merged: DataFrame,
                             layout: SheetLayout = TABLE_LAYOUT) -> DataFrame:
    """Per sheet, its distinct eligible keys counted as Returning (merged
    program number non-null and non-zero) or Fresh (the rest, unknown keys
    included). Sheets without eligible keys get zeros."""
    pairs = sheet.select("sheet_id", sheet_key(q(layout.id)).alias("imdb_id")).distinct()
    flagged = lookup_join(pairs, merged.select("imdb_id", "program_id"), "imdb_id", spread=["sheet_id"])
    ret = F.when(is_returning("program_id"), F.col("imdb_id"))
    fresh = F.when(~is_returning("program_id"), F.col("imdb_id"))
    return flagged.groupBy("sheet_id").agg(F.count(fresh).alias("fresh"), F.count(ret).alias("returning"))


def sheet_fill_rates(sheet: DataFrame, plan: DataFrame, layout: SheetLayout = TABLE_LAYOUT,
                     group: str = "sheet_id") -> DataFrame:
    """Per sheet: rows, and for each target the blank cells before and after
    fill-mode enrichment (``plan`` is a fill-mode ``enrichment_plan``)."""
    genre_t, year_t, status_t = _targets(sheet, layout)
    aggs = [F.count(F.lit(1)).alias("rows")]
    for name, target, flag in (("genre", genre_t, "_w_genre"), ("year", year_t, "_w_year"),
                               ("status", status_t, "_w_status")):
        if target is None:
            aggs += [F.lit(None).cast("bigint").alias(f"{name}_blank_before"),
                     F.lit(None).cast("bigint").alias(f"{name}_blank_after")]
            continue
        blank = is_blank_cell(q(target))
        aggs += [F.count_if(blank).alias(f"{name}_blank_before"),
                 F.count_if(blank & ~F.col(flag)).alias(f"{name}_blank_after")]
    return plan.groupBy(group).agg(*aggs)
