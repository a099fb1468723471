"""DuckDB expression text for stating job results as SQL.

The jobs' reference SQL (the ``*_SQL`` constants beside each plan) runs in
DuckDB over the same tables registered as views under their table names.
These helpers spell the shared rules once: whitespace stripping, integer
parsing, genre cleaning and company extraction.
"""

from __future__ import annotations

from reelmeta.functions.text import NULL_TOKENS, WHITESPACE

_JSON_WS = r"[ \t\n\r]*"
_JSON_STRING = r'"(?:[^"\\\x00-\x1f]|\\(?:["\\/bfnrt]|u[0-9a-fA-F]{4}))*"'
# A whole text that is a strict JSON array of strings (no nulls, numbers or
# trailing text).
STRING_ARRAY_TEXT = (
    r"^\[" + _JSON_WS + "(?:" + _JSON_STRING + "(?:" + _JSON_WS + "," + _JSON_WS
    + _JSON_STRING + ")*)?" + _JSON_WS + r"\]" + _JSON_WS + "$"
)

WS_CHARS = " || ".join(f"chr({ord(c)})" for c in WHITESPACE)


def strip(e: str) -> str:
    return f"trim({e}, {WS_CHARS})"


def parse_int(e: str, dtype: str = "INTEGER") -> str:
    s = strip(f"CAST({e} AS VARCHAR)")
    return f"(CASE WHEN regexp_full_match({s}, '[+-]?[0-9]+') THEN TRY_CAST({s} AS {dtype}) END)"


def sql_string(text: str) -> str:
    return "'" + text.replace("'", "''") + "'"


def genre(e: str, empty: str = "NULL") -> str:
    return (f"(CASE WHEN {e} IS NULL OR {e} = '' THEN NULL "
            f"WHEN NOT starts_with({e}, '[') THEN {e} "
            f"WHEN regexp_full_match({e}, {sql_string(STRING_ARRAY_TEXT[1:-1])}) THEN "
            f"CASE WHEN json_array_length({e}) = 0 THEN {empty} "
            f"ELSE array_to_string(CAST(json_extract_string({e}, '$[*]') AS VARCHAR[]), ', ') END "
            f"ELSE {e} END)")


def _nonempty_string(doc: str, path: str) -> str:
    return (f"(CASE WHEN json_type({doc}, '{path}') = 'VARCHAR' "
            f"AND json_extract_string({doc}, '{path}') <> '' "
            f"THEN json_extract_string({doc}, '{path}') END)")


def company(e: str) -> str:
    prod = (f"list_filter(list_transform(CAST(json_extract({e}, '$.production[*]') AS JSON[]), "
            f"lambda x: {_nonempty_string('x', '$.company.name')}), lambda y: y IS NOT NULL)[1]")
    first_obj = f"coalesce({_nonempty_string(e, '$[0].name')}, {_nonempty_string(e, '$[0].companyName')})"
    return (f"(CASE WHEN {e} IS NULL OR {e} IN ('', '{{}}', '[]') THEN NULL "
            f"WHEN NOT (starts_with({e}, '{{') OR starts_with({e}, '[')) THEN {e} "
            f"WHEN NOT json_valid({e}) THEN NULL "
            f"WHEN json_type({e}) = 'OBJECT' THEN "
            f"CASE WHEN json_type({e}, '$.production') = 'ARRAY' THEN {prod} END "
            f"WHEN json_type({e}) = 'ARRAY' THEN "
            f"CASE json_type({e}, '$[0]') WHEN 'OBJECT' THEN {first_obj} "
            f"WHEN 'VARCHAR' THEN json_extract_string({e}, '$[0]') "
            f"WHEN 'BIGINT' THEN json_extract_string({e}, '$[0]') "
            f"WHEN 'UBIGINT' THEN json_extract_string({e}, '$[0]') "
            f"WHEN 'BOOLEAN' THEN CASE WHEN CAST(json_extract({e}, '$[0]') AS BOOLEAN) "
            f"THEN 'True' ELSE 'False' END END "
            f"END)")


def blank(e: str) -> str:
    tokens = ", ".join(sql_string(t) for t in NULL_TOKENS)
    return f"({e} IS NULL OR {strip(e)} = '' OR {e} IN ({tokens}))"


def sheet_key(e: str) -> str:
    return f"(CASE WHEN starts_with({strip(e)}, 'tt') THEN {strip(e)} END)"


def canonical_titles_cte() -> str:
    """``canonical`` and ``merged`` CTE bodies shared by many statements."""
    return f"""
canonical AS (
  SELECT titleId AS imdb_id, originalTitle AS title, {genre('genres')} AS genre,
         {parse_int('year')} AS release_year, {company('companies')} AS company, titleType AS title_type
  FROM (SELECT *, row_number() OVER (PARTITION BY titleId ORDER BY row_seq DESC) AS rn
        FROM title_essentials WHERE titleId IS NOT NULL AND titleId <> '') t
  WHERE rn = 1
),
merged AS (
  SELECT program_imdb_id AS imdb_id,
    arg_max({parse_int('program_id', 'BIGINT')}, row_seq) FILTER (WHERE {parse_int('program_id', 'BIGINT')} IS NOT NULL) AS program_id,
    arg_max(import_id, row_seq) FILTER (WHERE import_id IS NOT NULL AND import_id <> '') AS import_id,
    arg_max(primary_genre, row_seq) FILTER (WHERE primary_genre IS NOT NULL AND primary_genre <> '') AS primary_genre,
    arg_max(program_description, row_seq) FILTER (WHERE program_description IS NOT NULL AND program_description <> '') AS logline
  FROM content_info WHERE program_imdb_id IS NOT NULL AND program_imdb_id <> ''
  GROUP BY program_imdb_id
)"""
