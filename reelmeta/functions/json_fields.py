"""Genre and studio fields that arrive as JSON text, native arrays or plain text.

Both cleaners are native Spark expressions over the VARIANT type
(``try_parse_json`` / ``try_variant_get`` / ``schema_of_variant``), so rows
never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from reelmeta.functions.text import col_of

#: What ``schema_of_variant`` says of ``[[...]]`` with only strings, or nothing, inside.
STRING_LISTS = ("ARRAY<ARRAY<STRING>>", "ARRAY<ARRAY<VOID>>")
FIRST_NUMBER = r"^\[[ \t\n\r]*(-?[0-9][0-9.eE+-]*)"


def _bracketed(c: Column) -> Column:
    """The text parsed inside one more pair of brackets. Spark's parser stops
    after the first value of a text; here whatever follows it shows up as an
    error or as a second element."""
    return F.try_parse_json(F.concat(F.lit("["), c, F.lit("]")))


def _is_one_value(outer: Column) -> Column:
    return F.size(F.try_variant_get(outer, "$", "array<variant>")) == 1


def clean_genre(c: Column | str, empty_list: str | None = None) -> Column:
    """Turn a genre field into one ``", "``-separated string.

    * null or empty text gives null;
    * text not starting with ``[`` is returned unchanged (no trimming);
    * a JSON array of strings is joined with ``", "`` in order, duplicates
      kept; the empty array gives ``empty_list`` (null for lookups, ``""``
      for search hits);
    * any other text starting with ``[`` (malformed, non-string or null
      element, trailing text) is returned unchanged.

    Native array columns are converted to JSON text when the title table
    is scanned, so they take the same path.
    """
    c = col_of(c)
    empty = F.lit(empty_list).cast("string")
    outer = _bracketed(c)
    arr = F.try_variant_get(outer, "$[0]", "array<string>")
    strings = F.schema_of_variant(outer).isin(*STRING_LISTS) & _is_one_value(outer) & F.forall(arr, lambda g: g.isNotNull())
    joined = F.when(F.size(arr) == 0, empty).otherwise(F.array_join(arr, ", "))
    return (F.when(c.isNull() | (c == F.lit("")), F.lit(None).cast("string"))
            .when(~c.startswith("["), c)
            .when(strings, joined)
            .otherwise(c))


def _variant_type(v: Column) -> Column:
    return F.schema_of_variant(v)


def _string_field(v: Column, path: str) -> Column:
    """A field that is a JSON string and non-empty, else null."""
    f = F.try_variant_get(v, path, "variant")
    s = F.try_variant_get(v, path, "string")
    return F.when((_variant_type(f) == F.lit("STRING")) & (s != F.lit("")), s)


def extract_company(c: Column | str) -> Column:
    """Extract one studio name from a company field.

    * null, empty, ``{}`` or ``[]`` gives null;
    * text whose first character is neither ``{`` nor ``[`` is unchanged;
    * malformed JSON gives null;
    * an object gives the first element of its ``production`` array that is
      an object whose ``company`` object has a non-empty string ``name``;
      other roles are never read;
    * an array whose first element is an object gives that element's
      non-empty ``name``, else its non-empty ``companyName``, else null;
    * an array whose first element is a string or number gives it as text;
      a null first element gives null.
    """
    c = col_of(c)
    outer = _bracketed(c)
    v = F.when(_is_one_value(outer), F.try_variant_get(outer, "$[0]", "variant"))
    vtype = _variant_type(v)

    production = F.try_variant_get(v, "$.production", "array<variant>")
    prod_names = F.transform(production, lambda e: _string_field(e, "$.company.name"))
    from_object = F.get(F.filter(prod_names, lambda n: n.isNotNull()), 0)

    first = F.try_variant_get(v, "$[0]", "variant")
    ftype = _variant_type(first)
    first_obj = F.coalesce(_string_field(first, "$.name"), _string_field(first, "$.companyName"))
    first_scalar = (
        F.when(ftype == F.lit("STRING"), F.try_variant_get(first, "$", "string"))
        .when(ftype == F.lit("BOOLEAN"),
              F.when(F.try_variant_get(first, "$", "boolean"), F.lit("True")).otherwise(F.lit("False")))
        .when(ftype.rlike("^(BIGINT|INT|SMALLINT|TINYINT|DECIMAL|DOUBLE|FLOAT)"),
              F.regexp_extract(c, FIRST_NUMBER, 1))
    )
    from_array = F.when(ftype.startswith("OBJECT"), first_obj).otherwise(first_scalar)

    return (F.when(c.isNull() | c.isin("", "{}", "[]"), F.lit(None).cast("string"))
            .when(~(c.startswith("{") | c.startswith("[")), c)
            .when(vtype.startswith("OBJECT"), from_object)
            .when(vtype.startswith("ARRAY"), from_array)
            .otherwise(F.lit(None).cast("string")))


def genre_is_unparsable(raw: Column | str) -> Column:
    """True when a genre text starts with ``[`` but the cleaner keeps it raw."""
    raw = col_of(raw)
    return F.coalesce(raw.startswith("[") & (clean_genre(raw) == raw), F.lit(False))


def company_is_unparsable(raw: Column | str) -> Column:
    """True when a company text looks like JSON (starts with ``{`` or ``[``,
    is not ``{}`` or ``[]``) yet gives no studio name."""
    raw = col_of(raw)
    looks_json = (raw != F.lit("")) & (raw.startswith("{") | raw.startswith("[")) & ~raw.isin("{}", "[]")
    return F.coalesce(looks_json & extract_company(raw).isNull(), F.lit(False))
