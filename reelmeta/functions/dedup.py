"""Collapsing re-delivered requests to one row per request ID."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def first_delivery(df: DataFrame, key: str, arrival: str | None = None) -> DataFrame:
    """One row per ``key``: the delivery that arrived first.

    Re-deliveries normally repeat the request's values; when a key is reused
    with different values, the earliest ``arrival`` wins, then the smallest
    values, so the choice never depends on partitioning. This is an
    aggregate (``min_by``), so a key delivered very many times combines on
    the map side.
    """
    others = [c for c in df.columns if c != key]
    if not others:
        return df.select(key).distinct()
    ordered = ([arrival] if arrival and arrival in df.columns else []) + [c for c in others if c != arrival]
    order = F.struct(*[F.col(c) for c in ordered])
    row = F.struct(*[F.col(c) for c in others])
    return df.groupBy(key).agg(F.min_by(row, order).alias("_r")).select(key, *[F.col(f"_r.{c}") for c in others])
