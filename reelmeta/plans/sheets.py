"""Sheet enrichment jobs, each a function of ``(spark, base_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelmeta.operators import enrich as ops
from reelmeta.operators import payloads, trackers
from reelmeta.operators.fuzzy_match import match_titles
from reelmeta.operators.gaps import wrongly_fresh_titles as find_wrongly_fresh_titles
from reelmeta.operators.redundant import redundant_sheets as find_redundant_sheets
from reelmeta.plans import sources
from reelmeta.plans import sql_text
from reelmeta.plans.catalog import CATALOG_STATUS_SQL
from reelmeta.plans.lookup_tables import canonical, merged
from reelmeta.session import work_dir


# The title fields sheet enrichment reads.
FILL_FIELDS = ("genre", "release_year")


def _plan(spark: SparkSession, base_dir: str, overwrite: bool) -> DataFrame:
    sheet = sources.sheets(spark, base_dir)
    ids = ops.looked_up_ids(sheet)
    return ops.enrichment_plan(sheet, canonical(spark, base_dir, FILL_FIELDS, ids), merged(spark, base_dir, ids),
                               overwrite)


def _enriched(spark: SparkSession, base_dir: str, overwrite: bool) -> DataFrame:
    return ops.enriched_from_plan(_plan(spark, base_dir, overwrite), sources.sheets(spark, base_dir).columns)


def enrich_sheets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fill blank genre, year and status cells of every sheet row."""
    return _enriched(spark, base_dir, False)


def enrich_sheets_overwrite(spark: SparkSession, base_dir: str) -> DataFrame:
    """Overwrite mode: replace genre, year and status of eligible rows,
    never erasing a cell when the lookup has no value."""
    return _enriched(spark, base_dir, True)


def enrichment_counts_fill(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per sheet: distinct keys and cells written in fill mode."""
    return ops.enrichment_counts(_plan(spark, base_dir, False))


def enrichment_counts_overwrite(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per sheet: distinct keys and cells written in overwrite mode."""
    return ops.enrichment_counts(_plan(spark, base_dir, True))


def _catalog_plan(spark: SparkSession, base_dir: str) -> DataFrame:
    """The enrichment plan without title fields, for jobs comparing only
    catalog fields."""
    sheet = sources.sheets(spark, base_dir)
    return ops.enrichment_plan(sheet, None, merged(spark, base_dir, ops.looked_up_ids(sheet)), False)


def studio_mismatches(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sheet rows whose studio differs from the catalog import label."""
    return ops.studio_mismatches(_catalog_plan(spark, base_dir))


def studio_mismatch_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Studio mismatch pairs with row and title counts."""
    return ops.studio_mismatch_summary(ops.studio_mismatches(_catalog_plan(spark, base_dir)))


def overwrite_change_preview(spark: SparkSession, base_dir: str) -> DataFrame:
    """Filled cells that overwrite mode would change, old and new values."""
    return ops.overwrite_change_preview(_plan(spark, base_dir, True))


def sheet_distinct_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct usable title IDs of each sheet."""
    return ops.sheet_distinct_ids(sources.sheets(spark, base_dir))


def titles_for_sheet_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cleaned title fields for the distinct usable IDs of all sheets."""
    ids = ops.distinct_sheet_keys(sources.sheets(spark, base_dir))
    return ops.titles_for_ids(ids, sources.titles(spark, base_dir))


def catalog_for_sheet_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merged catalog fields for the distinct usable IDs of all sheets."""
    ids = ops.distinct_sheet_keys(sources.sheets(spark, base_dir))
    return ops.catalog_for_ids(ids, merged(spark, base_dir, ids))


def sheet_rows_with_metadata(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every sheet row with the metadata of its key."""
    sheet = sources.sheets(spark, base_dir)
    ids = ops.looked_up_ids(sheet)
    return ops.sheet_rows_with_metadata(sheet, canonical(spark, base_dir, FILL_FIELDS, ids),
                                        merged(spark, base_dir, ids))


def sheet_titles_missing_metadata(spark: SparkSession, base_dir: str) -> DataFrame:
    """Usable sheet IDs the title source does not know."""
    return ops.sheet_titles_missing_metadata(sources.sheets(spark, base_dir), canonical(spark, base_dir, ()))


def invalid_sheet_ids_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sheet rows whose ID cannot be looked up, with the reason."""
    return ops.invalid_sheet_ids_quarantine(sources.sheets(spark, base_dir))


def fresh_returning_by_sheet(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per sheet, distinct usable titles as Fresh or Returning."""
    sheet = sources.sheets(spark, base_dir)
    return ops.fresh_returning_by_sheet(sheet, merged(spark, base_dir, ops.looked_up_ids(sheet)))


def redundant_sheets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sheets whose titles nearly all stand in one other sheet."""
    work_dir(spark)
    return find_redundant_sheets(sources.sheets(spark, base_dir))


# Reference SQL (DuckDB, tables registered as views under their names).
_T = sql_text
_KEYED = f"""WITH {_T.canonical_titles_cte()},
keyed AS (SELECT s.*, {_T.sheet_key('s.imdb_id')} AS k FROM sheet_rows s),
meta AS (SELECT keyed.*, c.genre AS m_genre, c.release_year AS m_year, m.program_id AS m_pid,
                m.import_id AS m_import
         FROM keyed LEFT JOIN canonical c ON c.imdb_id = keyed.k LEFT JOIN merged m ON m.imdb_id = keyed.k),
plan AS (SELECT meta.*,
  coalesce(k IS NOT NULL AND ({{ow}} OR {_T.blank('genres')}) AND m_genre IS NOT NULL AND m_genre <> '', false) AS w_genre,
  coalesce(k IS NOT NULL AND ({{ow}} OR {_T.blank('release_year')}) AND m_year IS NOT NULL AND m_year <> 0, false) AS w_year,
  coalesce(k IS NOT NULL AND ({{ow}} OR {_T.blank('fresh_vs_returning')}), false) AS w_status,
  CASE WHEN coalesce(m_pid <> 0, false) THEN 'Returning' ELSE 'Fresh' END AS new_status
  FROM meta)"""


def _enriched_sql(ow: str) -> str:
    return _KEYED.replace("{ow}", ow) + """
SELECT sheet_id, row_no, imdb_id, title,
  CASE WHEN w_genre THEN m_genre ELSE genres END AS genres, primary_genre,
  CASE WHEN w_year THEN CAST(m_year AS VARCHAR) ELSE release_year END AS release_year,
  CASE WHEN w_status THEN new_status ELSE fresh_vs_returning END AS fresh_vs_returning, studio, notes
FROM plan"""


def _counts_sql(ow: str) -> str:
    return _KEYED.replace("{ow}", ow) + """
SELECT sheet_id, count(DISTINCT k) AS unique_ids, count(*) FILTER (WHERE w_genre) AS genre_filled,
  count(*) FILTER (WHERE w_year) AS year_filled, count(*) FILTER (WHERE w_status) AS status_filled
FROM plan GROUP BY sheet_id"""


ENRICH_SHEETS_SQL = _enriched_sql("false")
ENRICH_SHEETS_OVERWRITE_SQL = _enriched_sql("true")
ENRICHMENT_COUNTS_FILL_SQL = _counts_sql("false")
ENRICHMENT_COUNTS_OVERWRITE_SQL = _counts_sql("true")

STUDIO_MISMATCHES_SQL = _KEYED.replace("{ow}", "false") + f"""
SELECT sheet_id, row_no, k AS imdb_id, {_T.strip('studio')} AS sheet_studio, m_import AS import_id
FROM plan WHERE k IS NOT NULL AND {_T.strip('studio')} <> '' AND m_import IS NOT NULL AND m_import <> ''
  AND lower({_T.strip('studio')}) <> lower(m_import)"""

STUDIO_MISMATCH_SUMMARY_SQL = f"""
SELECT lower(sheet_studio) AS sheet_studio, lower(import_id) AS import_id, count(*) AS rows,
  count(DISTINCT imdb_id) AS titles
FROM ({STUDIO_MISMATCHES_SQL}) x GROUP BY 1, 2"""

OVERWRITE_CHANGE_PREVIEW_SQL = _KEYED.replace("{ow}", "true") + f"""
SELECT sheet_id, row_no, 'genres' AS target, genres AS old_value, m_genre AS new_value FROM plan
  WHERE w_genre AND NOT {_T.blank('genres')} AND genres <> m_genre
UNION ALL
SELECT sheet_id, row_no, 'release_year', release_year, CAST(m_year AS VARCHAR) FROM plan
  WHERE w_year AND NOT {_T.blank('release_year')} AND release_year <> CAST(m_year AS VARCHAR)
UNION ALL
SELECT sheet_id, row_no, 'fresh_vs_returning', fresh_vs_returning, new_status FROM plan
  WHERE w_status AND NOT {_T.blank('fresh_vs_returning')} AND fresh_vs_returning <> new_status"""

SHEET_DISTINCT_IDS_SQL = f"""
SELECT DISTINCT sheet_id, {_T.sheet_key('imdb_id')} AS imdb_id FROM sheet_rows
WHERE {_T.sheet_key('imdb_id')} IS NOT NULL"""

_SHEET_KEYS = f"SELECT DISTINCT {_T.sheet_key('imdb_id')} AS imdb_id FROM sheet_rows WHERE {_T.sheet_key('imdb_id')} IS NOT NULL"

TITLES_FOR_SHEET_IDS_SQL = f"""WITH {_T.canonical_titles_cte()}
SELECT imdb_id, genre, release_year, company, title FROM canonical WHERE imdb_id IN ({_SHEET_KEYS})"""

CATALOG_FOR_SHEET_IDS_SQL = f"""WITH {_T.canonical_titles_cte()}
SELECT k.imdb_id, m.program_id, m.import_id, m.primary_genre, m.logline
FROM ({_SHEET_KEYS}) k LEFT JOIN merged m USING (imdb_id)"""

SHEET_ROWS_WITH_METADATA_SQL = _KEYED.replace("{ow}", "false") + """
SELECT sheet_id, row_no, imdb_id, k AS key, m_genre AS genre, m_year AS release_year, m_pid AS program_id,
  m_import AS import_id FROM plan"""

SHEET_TITLES_MISSING_METADATA_SQL = f"""WITH {_T.canonical_titles_cte()}
SELECT k AS imdb_id, count(*) AS rows, count(DISTINCT sheet_id) AS sheets
FROM (SELECT sheet_id, {_T.sheet_key('imdb_id')} AS k FROM sheet_rows) s
WHERE k IS NOT NULL AND k NOT IN (SELECT imdb_id FROM canonical) GROUP BY k"""

INVALID_SHEET_IDS_QUARANTINE_SQL = f"""
SELECT sheet_id, row_no, imdb_id AS raw_id,
  CASE WHEN {_T.strip('imdb_id')} IS NULL OR {_T.strip('imdb_id')} = '' THEN 'missing'
       WHEN starts_with({_T.strip('imdb_id')}, 'TT') THEN 'upper_case_prefix'
       WHEN regexp_full_match({_T.strip('imdb_id')}, '[0-9]+') THEN 'no_prefix' ELSE 'other' END AS reason
FROM sheet_rows WHERE NOT coalesce(starts_with({_T.strip('imdb_id')}, 'tt'), false)"""

FRESH_RETURNING_BY_SHEET_SQL = f"""WITH {_T.canonical_titles_cte()},
pairs AS (SELECT DISTINCT sheet_id, {_T.sheet_key('imdb_id')} AS k FROM sheet_rows)
SELECT sheet_id, count(k) FILTER (WHERE NOT coalesce(m.program_id <> 0, false)) AS fresh,
  count(k) FILTER (WHERE coalesce(m.program_id <> 0, false)) AS returning
FROM pairs LEFT JOIN merged m ON m.imdb_id = pairs.k GROUP BY sheet_id"""


def enrich_payloads(spark: SparkSession, base_dir: str) -> DataFrame:
    """Enrich every submitted CSV text, or report why it cannot be."""
    lines = payloads.payload_lines(sources.payloads(spark, base_dir))
    ids = payloads.looked_up_ids(lines)
    return payloads.enrich_lines(lines, canonical(spark, base_dir, FILL_FIELDS, ids), merged(spark, base_dir, ids))


def sheet_fill_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per sheet, blank genre, year and status cells before and after filling."""
    return ops.sheet_fill_rates(sources.sheets(spark, base_dir), _plan(spark, base_dir, False))


def consolidated_title_tracker(spark: SparkSession, base_dir: str) -> DataFrame:
    """All enriched sheets merged into one row per title."""
    return trackers.consolidated_tracker(enrich_sheets(spark, base_dir))


def studio_name_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    """The preferred spelling of every studio name."""
    return trackers.reconciled_studios(sources.sheets(spark, base_dir), sources.catalog(spark, base_dir),
                                       sources.titles(spark, base_dir))


def wrongly_fresh_titles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Titles reported as Fresh although the catalog has a program number for them."""
    return find_wrongly_fresh_titles(sources.catalog(spark, base_dir), sources.sheets(spark, base_dir))


def sheet_row_title_matching(spark: SparkSession, base_dir: str) -> DataFrame:
    """The best fuzzy title match for sheet rows without a usable ID."""
    return match_titles(sources.sheets(spark, base_dir), canonical(spark, base_dir, ("title", "release_year", "company")),
                        merged(spark, base_dir))

SHEET_FILL_RATES_SQL = _KEYED.replace("{ow}", "false") + f"""
SELECT sheet_id, count(*) AS rows,
  count(*) FILTER (WHERE {_T.blank('genres')}) AS genre_blank_before,
  count(*) FILTER (WHERE {_T.blank('genres')} AND NOT w_genre) AS genre_blank_after,
  count(*) FILTER (WHERE {_T.blank('release_year')}) AS year_blank_before,
  count(*) FILTER (WHERE {_T.blank('release_year')} AND NOT w_year) AS year_blank_after,
  count(*) FILTER (WHERE {_T.blank('fresh_vs_returning')}) AS status_blank_before,
  count(*) FILTER (WHERE {_T.blank('fresh_vs_returning')} AND NOT w_status) AS status_blank_after
FROM plan GROUP BY sheet_id"""

_TRACKED = ("title", "genres", "release_year", "fresh_vs_returning", "studio")
CONSOLIDATED_TITLE_TRACKER_SQL = f"""WITH enriched AS ({ENRICH_SHEETS_SQL}),
keyed AS (SELECT *, {_T.sheet_key('imdb_id')} AS k FROM enriched),
held AS ({" UNION ".join(f"SELECT k, sheet_id, '{c}' AS field, {_T.strip(c)} AS value FROM keyed" for c in _TRACKED)}),
counted AS (SELECT k, field, value, count(DISTINCT sheet_id) AS n FROM held
  WHERE k IS NOT NULL AND NOT {_T.blank('value')} GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY k, field ORDER BY n DESC, value) AS place,
  count(*) OVER (PARTITION BY k, field) AS choices FROM counted),
ids AS (SELECT k, count(DISTINCT sheet_id) AS sheets FROM keyed WHERE k IS NOT NULL GROUP BY k)
SELECT ids.k AS imdb_id, {", ".join(f"max(value) FILTER (WHERE field = '{c}') AS {c}" for c in _TRACKED)}, any_value(sheets) AS sheets,
  coalesce(list(field ORDER BY field) FILTER (WHERE choices > 1), []) AS conflicts
FROM ids LEFT JOIN ranked ON ranked.k = ids.k AND place = 1 GROUP BY ids.k"""

REDUNDANT_SHEETS_SQL = f"""WITH ids AS (
  SELECT DISTINCT sheet_id, {_T.sheet_key('imdb_id')} AS imdb_id FROM sheet_rows WHERE {_T.sheet_key('imdb_id')} IS NOT NULL),
sizes AS (SELECT sheet_id, count(*) AS titles FROM ids GROUP BY 1),
pairs AS (SELECT a.sheet_id, b.sheet_id AS covered_by, count(*) AS shared FROM ids a JOIN ids b USING (imdb_id)
  WHERE a.sheet_id <> b.sheet_id GROUP BY 1, 2)
SELECT p.sheet_id, p.covered_by, s.titles, p.shared FROM pairs p JOIN sizes s ON s.sheet_id = p.sheet_id
JOIN sizes o ON o.sheet_id = p.covered_by WHERE 100 * p.shared >= 90 * s.titles
QUALIFY row_number() OVER (PARTITION BY p.sheet_id ORDER BY p.shared DESC, o.titles, p.covered_by) = 1"""

WRONGLY_FRESH_TITLES_SQL = f"""WITH enriched AS ({ENRICH_SHEETS_SQL}), status AS ({CATALOG_STATUS_SQL}),
named AS (SELECT lower({_T.strip('typed')}) AS imdb_id, number FROM (
  SELECT unnest([program_imdb_id, imdb_id]) AS typed, {_T.parse_int('program_id', 'BIGINT')} AS number FROM content_info) r)
SELECT imdb_id, list_sort(list(DISTINCT number)) AS program_ids,
  (SELECT count(DISTINCT sheet_id) FROM enriched e
   WHERE {_T.strip('e.imdb_id')} = named.imdb_id AND e.fresh_vs_returning = 'Fresh') AS sheets
FROM named WHERE regexp_full_match(imdb_id, 'tt[0-9]+') AND number <> 0
  AND imdb_id NOT IN (SELECT imdb_id FROM status WHERE status = 'Returning') GROUP BY imdb_id"""
