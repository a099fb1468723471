"""The tables a plan reads, by their names in a table folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelmeta.sources.tables import read_table

TITLES = "title_essentials"
CATALOG = "content_info"
SHEETS = "sheet_rows"
PAYLOADS = "sheet_payloads"
TITLE_LOOKUPS = "title_lookups"
PROGRAM_LOOKUPS = "program_lookups"
SEARCHES = "title_searches"


def titles(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, TITLES)


def catalog(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, CATALOG)


def sheets(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, SHEETS)


def payloads(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, PAYLOADS)


def title_lookups(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, TITLE_LOOKUPS)


def program_lookups(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, PROGRAM_LOOKUPS)


def searches(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, SEARCHES)
