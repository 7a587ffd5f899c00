"""Rendering records as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def record_json(record: T.StructType) -> Column:
    """The record built from same-named columns as compact JSON, fields in schema order.

    Strings are JSON-escaped, non-ASCII letters are kept as they are, and ints
    are bare numbers.
    """
    return F.to_json(F.struct(*[F.col(f.name) for f in record.fields]))


def dump_line(offset: Column, key: Column, value_text: Column) -> Column:
    """``offset = <n>, key = <key>, value = <value> `` (one trailing space).

    A null key prints as ``null``.
    """
    return F.concat(
        F.lit("offset = "),
        offset.cast("string"),
        F.lit(", key = "),
        F.coalesce(key.cast("string"), F.lit("null")),
        F.lit(", value = "),
        value_text,
        F.lit(" "),
    )


def key_value_line(key: Column, value: Column) -> Column:
    """``<key>, <value>``: one table update as a console line; nulls print as ``null``."""
    return F.format_string("%s, %s", F.coalesce(key, F.lit("null")), F.coalesce(value.cast("string"), F.lit("null")))
