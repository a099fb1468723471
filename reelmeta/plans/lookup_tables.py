"""The reduced title and catalog tables that jobs look values up in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelmeta.operators.catalog import merged_catalog as merge_catalog
from reelmeta.operators.titles import canonical_titles as reduce_titles
from reelmeta.plans import sources


def canonical(spark: SparkSession, base_dir: str, columns: tuple[str, ...] | None = None,
              ids: DataFrame | None = None) -> DataFrame:
    """The title table, of the titles in the first column of ``ids`` if given."""
    titles = sources.titles(spark, base_dir)
    return reduce_titles(titles, ids=ids) if columns is None else reduce_titles(titles, columns=columns, ids=ids)


def merged(spark: SparkSession, base_dir: str, ids: DataFrame | None = None) -> DataFrame:
    """The catalog table, of the titles in the first column of ``ids`` if given."""
    return merge_catalog(sources.catalog(spark, base_dir), ids=ids)
