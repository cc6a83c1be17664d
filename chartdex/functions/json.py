"""Typed reads from semi-structured JSON held in VARIANT columns.

``variant_get`` converts leniently (``"12"`` becomes 12 and 1.5 becomes 1 as a
BIGINT), so every read here first checks the JSON type with
``schema_of_variant``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_INTEGRAL = ("BIGINT", "INT", "SMALLINT", "TINYINT")


def json_type(v: Column) -> Column:
    """The JSON type name of a variant: BIGINT, DECIMAL(p,s), DOUBLE, STRING, OBJECT<...>, ..."""
    return F.schema_of_variant(v)


def is_json_number(v: Column) -> Column:
    t = json_type(v)
    return t.isin(*_INTEGRAL, "DOUBLE", "FLOAT") | t.startswith("DECIMAL")


def is_json_integer(v: Column) -> Column:
    t = json_type(v)
    return t.isin(*_INTEGRAL) | (t.startswith("DECIMAL") & t.endswith(",0)"))


def is_json_string(v: Column) -> Column:
    return json_type(v) == F.lit("STRING")


def is_json_object(v: Column) -> Column:
    return json_type(v).startswith("OBJECT")


def is_json_array(v: Column) -> Column:
    return json_type(v).startswith("ARRAY")


def field(v: Column, path: str) -> Column:
    """The variant at a JSON path (SQL null when the key is absent)."""
    return F.try_variant_get(v, path, "variant")


def number(v: Column) -> Column:
    """A JSON number as DOUBLE; anything else is null."""
    return F.when(is_json_number(v), F.try_variant_get(v, "$", "double"))


def integer(v: Column) -> Column:
    """A JSON integer as BIGINT; anything else is null."""
    return F.when(is_json_integer(v), F.try_variant_get(v, "$", "bigint"))


def string(v: Column) -> Column:
    """A JSON string; anything else is null."""
    return F.when(is_json_string(v), F.try_variant_get(v, "$", "string"))


def boolean(v: Column) -> Column:
    return F.when(json_type(v) == F.lit("BOOLEAN"), F.try_variant_get(v, "$", "boolean"))


def positive_id(v: Column) -> Column:
    """An id given as a positive JSON integer or a string of ASCII digits; else null."""
    as_int = F.when(is_json_integer(v), F.try_variant_get(v, "$", "bigint"))
    text = string(v)
    as_text = F.when(text.rlike("^[0-9]+$"), text.try_cast("bigint"))
    out = F.coalesce(as_int, as_text)
    return F.when(out > 0, out)


def has_key(v: Column, path: str) -> Column:
    """True when the object has the key, even if its value is JSON null."""
    return F.try_variant_get(v, path, "variant").isNotNull()
