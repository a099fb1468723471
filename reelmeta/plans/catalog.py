"""Catalog jobs, each a function of ``(spark, base_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelmeta.operators import catalog as ops
from reelmeta.operators.identity import title_identity_clusters as identity_clusters
from reelmeta.plans import sources
from reelmeta.plans import sql_text
from reelmeta.plans.lookup_tables import canonical, merged


def merged_catalog(spark: SparkSession, base_dir: str) -> DataFrame:
    """One merged catalog row per title."""
    return merged(spark, base_dir)


def catalog_program_ids_cleaned(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each catalog row's program number as a 64-bit integer."""
    return ops.catalog_program_ids_cleaned(sources.catalog(spark, base_dir))


def catalog_status(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each catalog title as Returning or Fresh."""
    return ops.catalog_status(merged(spark, base_dir))


def returning_share_by_import(spark: SparkSession, base_dir: str) -> DataFrame:
    """Returning versus Fresh titles per import label."""
    return ops.returning_share_by_import(merged(spark, base_dir))


def catalog_field_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Catalog titles whose rows disagree on import label or genre."""
    return ops.catalog_field_conflicts(sources.catalog(spark, base_dir))


def program_title_resolution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every catalog program number resolved to one title ID."""
    return ops.program_title_resolution(sources.catalog(spark, base_dir))


def catalog_titles_without_source(spark: SparkSession, base_dir: str) -> DataFrame:
    """Catalog titles the title source lacks."""
    return ops.catalog_titles_without_source(merged(spark, base_dir), canonical(spark, base_dir, ()))


def genre_source_disagreement(spark: SparkSession, base_dir: str) -> DataFrame:
    """Catalog genre against title-source genre, per title in both."""
    return ops.genre_source_disagreement(canonical(spark, base_dir, ("genre",)), merged(spark, base_dir))


# Reference SQL (DuckDB, tables registered as views under their names).
_T = sql_text
_WITH = f"WITH {_T.canonical_titles_cte()}"

MERGED_CATALOG_SQL = f"{_WITH} SELECT * FROM merged"

CATALOG_PROGRAM_IDS_CLEANED_SQL = f"SELECT row_seq, {_T.parse_int('program_id', 'BIGINT')} AS program_id FROM content_info"

CATALOG_STATUS_SQL = f"""{_WITH}
SELECT imdb_id, program_id,
  CASE WHEN coalesce(program_id <> 0, false) THEN 'Returning' ELSE 'Fresh' END AS status FROM merged"""

RETURNING_SHARE_BY_IMPORT_SQL = f"""{_WITH}
SELECT import_id, count(*) AS titles, count(*) FILTER (WHERE coalesce(program_id <> 0, false)) AS returning,
  CAST(count(*) FILTER (WHERE coalesce(program_id <> 0, false)) AS DOUBLE) / count(*) AS share
FROM merged GROUP BY import_id"""

CATALOG_FIELD_CONFLICTS_SQL = """
SELECT imdb_id, import_ids, genres FROM (
  SELECT program_imdb_id AS imdb_id,
    coalesce(list_sort(list_distinct(list(import_id) FILTER (WHERE import_id IS NOT NULL AND import_id <> ''))), []) AS import_ids,
    coalesce(list_sort(list_distinct(list(primary_genre) FILTER (WHERE primary_genre IS NOT NULL AND primary_genre <> ''))), []) AS genres
  FROM content_info WHERE program_imdb_id IS NOT NULL AND program_imdb_id <> ''
  GROUP BY program_imdb_id) c
WHERE len(import_ids) >= 2 OR len(genres) >= 2"""

PROGRAM_TITLE_RESOLUTION_SQL = f"""
SELECT pid AS program_id,
  CASE WHEN starts_with(r.program_imdb_id, 'tt') THEN r.program_imdb_id
       WHEN starts_with(r.imdb_id, 'tt') THEN r.imdb_id END AS imdb_id
FROM (SELECT {_T.parse_int('program_id', 'BIGINT')} AS pid,
             arg_min({{'program_imdb_id': program_imdb_id, 'imdb_id': imdb_id}}, row_seq) AS r
      FROM content_info WHERE {_T.parse_int('program_id', 'BIGINT')} IS NOT NULL GROUP BY 1) p"""

CATALOG_TITLES_WITHOUT_SOURCE_SQL = f"""{_WITH}
SELECT imdb_id, program_id, import_id FROM merged WHERE imdb_id NOT IN (SELECT imdb_id FROM canonical)"""

GENRE_SOURCE_DISAGREEMENT_SQL = f"""{_WITH}
SELECT c.imdb_id, m.primary_genre, c.genre AS imdb_genre,
  list_contains(list_transform(string_split(c.genre, ','), lambda x: {_T.strip('lower(x)')}),
                {_T.strip('lower(m.primary_genre)')}) AS agrees
FROM canonical c JOIN merged m USING (imdb_id)
WHERE c.genre IS NOT NULL AND m.primary_genre IS NOT NULL"""


def title_identity_clusters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Title IDs and program numbers linked by the catalog, as clusters."""
    return identity_clusters(sources.catalog(spark, base_dir))

# Connected components stated as reachability (quadratic per component, so
# only a statement of the result for checking).
TITLE_IDENTITY_CLUSTERS_SQL = f"""WITH RECURSIVE
parsed AS (SELECT {_T.strip('program_imdb_id')} AS a, {_T.strip('imdb_id')} AS b,
  {_T.parse_int('program_id', 'BIGINT')} AS pid FROM content_info),
linked AS (SELECT list_distinct(list_filter([
    CASE WHEN starts_with(a, 'tt') THEN 't:' || a END,
    CASE WHEN starts_with(b, 'tt') THEN 't:' || b END,
    CASE WHEN pid IS NOT NULL AND pid <> 0 THEN 'p:' || CAST(pid AS VARCHAR) END], lambda x: x IS NOT NULL)) AS nodes
  FROM parsed),
star AS (SELECT unnest(nodes) AS src, list_min(nodes) AS dst FROM linked WHERE len(nodes) > 0),
edges AS (SELECT src, dst FROM star WHERE src <> dst UNION SELECT dst, src FROM star WHERE src <> dst),
nodes AS (SELECT DISTINCT unnest(nodes) AS node FROM linked),
reach(node, other) AS (
  SELECT node, node FROM nodes
  UNION
  SELECT r.node, e.dst FROM reach r JOIN edges e ON e.src = r.other),
component AS (SELECT node, min(other) AS label FROM reach GROUP BY node),
titles AS (SELECT substr(node, 3) AS imdb_id, label FROM component WHERE starts_with(node, 't:'))
SELECT imdb_id, min(imdb_id) OVER (PARTITION BY label) AS cluster_id,
  count(*) OVER (PARTITION BY label) AS cluster_size FROM titles"""

CATALOG_STATUS_HISTORY_SQL = f"""WITH numbered AS (
  SELECT DISTINCT program_imdb_id AS imdb_id, row_seq, updated_at AS changed_at, {_T.parse_int('program_id', 'BIGINT')} AS number
  FROM content_info WHERE program_imdb_id <> ''),
merging AS (SELECT *, last_value(number IGNORE NULLS) OVER (PARTITION BY imdb_id ORDER BY row_seq ROWS UNBOUNDED PRECEDING) AS program_id
  FROM numbered),
states AS (SELECT *, CASE WHEN coalesce(program_id <> 0, false) THEN 'Returning' ELSE 'Fresh' END AS status FROM merging),
followed AS (SELECT *, lag(status) OVER (PARTITION BY imdb_id ORDER BY row_seq) AS previous_status FROM states)
SELECT imdb_id, row_seq, changed_at, program_id, status, previous_status FROM followed
WHERE status IS DISTINCT FROM previous_status"""
