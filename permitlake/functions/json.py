"""Helpers over Spark VARIANT values parsed from JSON text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_json_text(c: str | Column) -> Column:
    """JSON text -> VARIANT, NULL for NULL or text that is not valid JSON."""
    return F.try_parse_json(_col(c))


def starts_as_object(c: str | Column) -> Column:
    """True when the text's first non-blank character (JSON white space) opens an object."""
    return _col(c).rlike("^[ \\t\\n\\r]*\\{")


def json_type(v: str | Column) -> Column:
    """JSON type name of a VARIANT: string, number, boolean, null, object or array."""
    t = F.schema_of_variant(_col(v))
    return (F.when(t == "STRING", F.lit("string"))
            .when(t == "BOOLEAN", F.lit("boolean"))
            .when(t == "VOID", F.lit("null"))
            .when(t.startswith("OBJECT"), F.lit("object"))
            .when(t.startswith("ARRAY"), F.lit("array"))
            .when(t.isNotNull(), F.lit("number")))


def get_path(v: str | Column, path: str, type_: str = "variant") -> Column:
    """Value at a JSON path cast to ``type_``; NULL when absent or not castable."""
    return F.try_variant_get(_col(v), path, type_)
