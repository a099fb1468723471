"""Whitespace, blank-cell and ID expressions shared by every job.

All helpers return Spark ``Column`` expressions, so they run inside
whole-stage code generation on the executors and never touch Python rows.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters Python's str.isspace() accepts. "Surrounding whitespace" in
# sheets, requests and source rows means exactly this set: typed IDs arrive
# padded with tabs and no-break spaces, which Spark's plain trim() keeps.
WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Cell texts that spreadsheet tools write for a missing value (the default
# missing-value tokens of the pandas CSV reader). A sheet cell holding exactly
# one of these counts as blank and may be filled.
NULL_TOKENS = (
    "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND",
    "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
)


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Remove surrounding whitespace (the ``WHITESPACE`` set) from a string."""
    return F.trim(col_of(c), F.lit(WHITESPACE))


def is_blank_cell(c: Column | str, null_tokens: tuple[str, ...] = NULL_TOKENS) -> Column:
    """True for a sheet cell that enrichment may fill: null, whitespace-only,
    or exactly one of ``null_tokens``."""
    c = col_of(c)
    blank = c.isNull() | (strip_ws(c) == F.lit(""))
    return blank | c.isin(*null_tokens) if null_tokens else blank


def is_nonempty(c: Column | str) -> Column:
    """Non-null and not the empty string (whitespace counts as a value)."""
    c = col_of(c)
    return c.isNotNull() & (c != F.lit(""))


def has_tt_prefix(c: Column | str) -> Column:
    """Title IDs usable for lookups start with lowercase ``tt``; digits are
    not checked, so ``tt`` alone passes. Null is never usable."""
    c = col_of(c)
    return F.coalesce(c.startswith("tt"), F.lit(False))


def sheet_key(c: Column | str) -> Column:
    """The lookup key of a typed sheet ID: the stripped text when it starts
    with ``tt``, else null. The sheet cell itself is never rewritten."""
    s = strip_ws(c)
    return F.when(has_tt_prefix(s), s)


def normalize_lookup_id(c: Column | str) -> Column:
    """Normalise an ID typed into a single-title lookup: strip it, then add
    ``tt`` unless it already starts with lowercase ``tt``. Blank gives null.
    No case folding or zero padding: ``TT1`` becomes ``ttTT1``."""
    s = strip_ws(c)
    return (F.when(s.isNull() | (s == F.lit("")), F.lit(None).cast("string"))
            .when(s.startswith("tt"), s)
            .otherwise(F.concat(F.lit("tt"), s)))


def lookup_id_error(c: Column | str) -> Column:
    """The error of a lookup request whose typed ID is blank, else null."""
    s = strip_ws(c)
    return F.when(s.isNull() | (s == F.lit("")), F.lit("imdb_id is required"))
