"""Bring enriched sheets up to date without touching what people typed.

``remember_enrichment`` enriches sheets and keeps, in the column ``WRITTEN``,
which cells it wrote. When titles or catalog change, ``refresh_sheets`` treats
those cells, and the ones still blank, as open: they get the value that
enrichment writes today. All other cells were typed by people and stay.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmeta.functions.text import is_blank_cell
from reelmeta.operators.enrich import TABLE_LAYOUT, enriched_from_plan, enrichment_plan, looked_up_ids
from reelmeta.operators.catalog import merged_catalog
from reelmeta.operators.titles import canonical_titles

#: Names of the cells of a row that enrichment wrote.
WRITTEN = "written_cells"
#: Each target column with its write decision and new value in the plan.
TARGETS = {"genres": ("_w_genre", "_new_genre"), "release_year": ("_w_year", "_new_year"),
           "fresh_vs_returning": ("_w_status", "_new_status")}
ROW = TABLE_LAYOUT.row_id


def _plan(sheets: DataFrame, titles: DataFrame, catalog: DataFrame, overwrite: bool = False) -> DataFrame:
    ids = looked_up_ids(sheets)
    return enrichment_plan(sheets, canonical_titles(titles, columns=("genre", "release_year"), ids=ids),
                           merged_catalog(catalog, ids=ids), overwrite)


def _written() -> Column:
    return F.array_compact(F.array(*[F.when(F.col(flag), F.lit(t)) for t, (flag, _) in TARGETS.items()]))


def remember_enrichment(sheets: DataFrame, titles: DataFrame, catalog: DataFrame) -> DataFrame:
    """The sheets after fill-mode enrichment, with ``WRITTEN``."""
    plan = _plan(sheets, titles, catalog).withColumn(WRITTEN, _written())
    return enriched_from_plan(plan, [*sheets.columns, WRITTEN])


def refreshed_rows(enriched: DataFrame, titles: DataFrame, catalog: DataFrame) -> DataFrame:
    """All rows of ``enriched`` (a ``remember_enrichment`` result) with today's
    values in their open cells, an updated ``WRITTEN``, and ``changes``: an
    array of ``target, old_value, new_value``. Where today's tables have no
    value for a cell, it keeps the one it has."""
    # Which cells are open is told after the lookup, so that rows move with each cell once.
    plan = _plan(enriched, titles, catalog, overwrite=True).withColumns(
        {flag: F.col(flag) & (F.coalesce(F.array_contains(WRITTEN, t), F.lit(True)) | is_blank_cell(t)) for t, (flag, _) in TARGETS.items()})
    after = {t: F.when(F.col(flag), F.col(new)).otherwise(F.col(t)) for t, (flag, new) in TARGETS.items()}
    changes = F.array(*[F.when(~value.eqNullSafe(F.col(t)), F.struct(
        F.lit(t).alias("target"), F.col(t).alias("old_value"), value.alias("new_value")))
        for t, value in after.items()])
    kept = [after[c].alias(c) if c in after else F.array_union(WRITTEN, _written()).alias(c) if c == WRITTEN
            else F.col(f"`{c}`") for c in enriched.columns]
    return plan.select(*kept, F.array_compact(changes).alias("changes"))


def refresh_sheets(enriched: DataFrame, titles: DataFrame, catalog: DataFrame, folder: str) -> DataFrame:
    """Refresh ``enriched`` and return the changed cells: ``sheet_id, row_no,
    target, old_value, new_value``, copies of a row once.

    They are written to ``folder/changes``. The sheets with a changed cell are
    written whole to ``folder/sheets``; others are not written. The first step
    reads only the columns that decide, so unchanged sheets are never read in
    full. ``folder`` must be new and shared by all executors."""
    spark = enriched.sparkSession
    narrow = enriched.select(*ROW, TABLE_LAYOUT.id, *TARGETS, WRITTEN)
    (refreshed_rows(narrow, titles, catalog).select(*ROW, F.inline("changes")).distinct()
     .write.parquet(f"{folder}/changes"))
    changes = spark.read.parquet(f"{folder}/changes")
    changed = enriched.join(changes.select("sheet_id").distinct(), "sheet_id", "left_semi")
    refreshed_rows(changed, titles, catalog).drop("changes").write.parquet(f"{folder}/sheets")
    return changes
