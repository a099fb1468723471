"""Reading the title, catalog and request tables.

Title and catalog tables come from several upstream systems whose column
names differ. ``scan_titles`` and ``scan_catalog`` pick, for every canonical
field, the first candidate column that exists (matching names ignoring case)
and project the table onto one canonical schema. A missing required column
raises instead of silently finding nothing. Only the chosen columns are
selected, so the Parquet scan reads nothing else.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Candidate source columns per canonical field, first choice first.
TITLE_COLUMNS = {
    "imdb_id": ("titleId",),
    "title": ("originalTitle", "title"),
    "title_type": ("titleType", "type"),
    "year": ("year", "release_year"),
    "genres": ("genres",),
    "companies": ("companies",),
}
TITLE_REQUIRED = ("imdb_id", "genres", "year")

CATALOG_COLUMNS = {
    "imdb_id": ("program_imdb_id", "imdb_id"),
    "program_id": ("program_id",),
    "import_id": ("import_id",),
    "primary_genre": ("primary_genre", "genre"),
    "logline": ("program_description", "description", "title_description"),
}
CATALOG_REQUIRED = ("imdb_id", "program_id", "import_id", "primary_genre")


class MissingColumnError(ValueError):
    """A required field has none of its candidate columns in the table."""


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one Parquet table ``<base_dir>/<name>.parquet``."""
    return spark.read.parquet(os.path.join(base_dir, f"{name}.parquet"))


def _field_index(df: DataFrame) -> dict[str, T.StructField]:
    return {f.name.lower(): f for f in df.schema.fields}


def _as_text(df: DataFrame, field: T.StructField) -> Column:
    """A source column as text: strings as they are, nested values as JSON,
    numbers as their decimal text."""
    c = F.col(f"`{field.name}`")
    if isinstance(field.dataType, T.StringType):
        return c
    if isinstance(field.dataType, (T.ArrayType, T.StructType, T.MapType)):
        return F.to_json(c)
    return c.cast("string")


def pick_columns(df: DataFrame, candidates: dict[str, tuple[str, ...]],
                 required: tuple[str, ...], table: str) -> dict[str, Column]:
    """Choose the first existing candidate column for every canonical field.

    Returns text columns aliased to the canonical names; absent optional
    fields become null text.
    """
    fields = _field_index(df)
    chosen: dict[str, Column] = {}
    for canonical, names in candidates.items():
        hit = next((fields[n.lower()] for n in names if n.lower() in fields), None)
        if hit is None:
            if canonical in required:
                raise MissingColumnError(
                    f"{table} table has no column for {canonical!r}; expected one of {list(names)}")
            chosen[canonical] = F.lit(None).cast("string").alias(canonical)
        else:
            chosen[canonical] = _as_text(df, hit).alias(canonical)
    return chosen


def _order_column(df: DataFrame, order_by: str | None) -> Column:
    """The "later row wins" order: the given column, else ``row_seq`` when
    present, else a struct of the row's own values (deterministic)."""
    fields = _field_index(df)
    name = order_by or ("row_seq" if "row_seq" in fields else None)
    if name is not None:
        return F.col(f"`{fields[name.lower()].name}`").alias("row_seq")
    return F.struct(*[F.col(f"`{f.name}`") for f in df.schema.fields]).alias("row_seq")


def row_id(scanned: DataFrame) -> Column:
    """``row_seq`` of a scanned table as a number. Where the rows' own values
    stand in for a missing load sequence, it is their hash."""
    if isinstance(scanned.schema["row_seq"].dataType, T.StructType):
        return F.xxhash64("row_seq").alias("row_seq")
    return F.col("row_seq").cast("bigint").alias("row_seq")


def scan_titles(df: DataFrame, order_by: str | None = None, *further: str) -> DataFrame:
    """Project a title table onto ``row_seq, imdb_id, title, title_type,
    year, genres, companies`` (all text except ``row_seq``) and the ``further``
    columns as they are."""
    cols = pick_columns(df, TITLE_COLUMNS, TITLE_REQUIRED, "title")
    return df.select(_order_column(df, order_by), *cols.values(), *further)


def scan_catalog(df: DataFrame, order_by: str | None = None, *further: str) -> DataFrame:
    """Project a catalog table onto ``row_seq, imdb_id, program_id,
    import_id, primary_genre, logline`` (all text except ``row_seq``) and the
    ``further`` columns as they are."""
    cols = pick_columns(df, CATALOG_COLUMNS, CATALOG_REQUIRED, "catalog")
    return df.select(_order_column(df, order_by), *cols.values(), *further)


def scan_program_links(df: DataFrame, order_by: str | None = None) -> DataFrame:
    """Project a catalog table onto ``row_seq, program_id, program_imdb_id,
    imdb_id`` for resolving program numbers; either ID column may be absent
    but not both."""
    fields = _field_index(df)
    if "program_id" not in fields:
        raise MissingColumnError("catalog table has no column 'program_id'")
    ids = [n for n in ("program_imdb_id", "imdb_id") if n in fields]
    if not ids:
        raise MissingColumnError("catalog table has neither 'program_imdb_id' nor 'imdb_id'")

    def text(n: str) -> Column:
        if n in fields:
            return _as_text(df, fields[n]).alias(n)
        return F.lit(None).cast("string").alias(n)

    return df.select(_order_column(df, order_by), text("program_id"),
                     text("program_imdb_id"), text("imdb_id"))
