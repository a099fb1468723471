"""Integer parsing for year and program-number text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from reelmeta.functions.text import col_of, strip_ws

# An optionally signed run of ASCII digits: nothing else is a number here.
# "1999.0", "1_999", "١٩٩٩" and "unknown" are all rejected.
INTEGER_TEXT = r"^[+-]?[0-9]+$"


def parse_integer(c: Column | str, dtype: str = "int") -> Column:
    """Parse stripped text as an integer of ``dtype`` (``int`` or ``bigint``).

    Null when the text is null, empty, not a signed digit run, or overflows.
    Numeric input columns are converted to text first, so ``0`` stays 0.
    """
    s = strip_ws(col_of(c).cast("string"))
    return F.when(s.rlike(INTEGER_TEXT), s.try_cast(dtype))


def parse_year(c: Column | str) -> Column:
    return parse_integer(c, "int")


def parse_program_id(c: Column | str) -> Column:
    return parse_integer(c, "bigint")


def is_returning(program_id: Column | str) -> Column:
    """A title is Returning when its merged program number is non-null and
    non-zero; a zero or missing number is Fresh."""
    p = col_of(program_id)
    return F.coalesce(p != F.lit(0), F.lit(False))


def status_of(program_id: Column | str) -> Column:
    return F.when(is_returning(program_id), F.lit("Returning")).otherwise(F.lit("Fresh"))
