"""Classification and parsing of JSON message text shared by archive and hub.

A text is a reading when it is one complete JSON object with a ``rec_time``
key.  Everything else is quarantined as ``blank``/``empty``, ``malformed`` or
``not_reading``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _keys(text: Column) -> Column:
    # Top-level keys of a JSON object; null for anything that is not one
    # complete object.  The key scan alone stops at the object's end, so the
    # text must also be the only element of an array around it.
    alone = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1
    return F.when(alone, F.json_object_keys(text))


def is_blank(text: Column) -> Column:
    return F.coalesce(text, F.lit("")).rlike(r"^\s*$")


def is_reading(text: Column) -> Column:
    """True for a complete JSON object holding a ``rec_time`` key.

    One key scan per text: the keys array is null for anything that is not
    a complete object, and ``array_contains`` of null is null.
    """
    return F.coalesce(F.array_contains(_keys(text), "rec_time"), F.lit(False))


PARSED = "_parsed"


def with_parsed(df, text: Column, schema) -> "DataFrame":
    """Add the text parsed with ``schema`` as one struct column.

    The column comes out of a one-element ``explode``.  Later filters on its
    fields stay above that step; otherwise the optimizer would move them below
    and parse the text again for every field they name.
    """
    return df.select("*", F.explode(F.array(F.from_json(text, schema))).alias(PARSED))


def text_problem(text: Column, blank_label: str, keys: Column | None = None) -> Column:
    """Why a text is not a reading, or null when it is one; ``keys`` are its keys if they are known."""
    keys = _keys(text) if keys is None else keys
    return (
        F.when(is_blank(text), F.lit(blank_label))
        .when(keys.isNull(), F.lit("malformed"))
        .when(~F.array_contains(keys, "rec_time"), F.lit("not_reading"))
    )


def with_problem(df, text: Column, blank_label: str) -> "DataFrame":
    """Add :func:`text_problem` as ``reason``.

    The keys come out of a one-element ``explode``, as in :func:`with_parsed`,
    so that a text is scanned for them once and not for every reason.
    """
    found = df.select("*", F.explode(F.array(_keys(text))).alias("_keys"))
    return found.withColumn("reason", text_problem(text, blank_label, F.col("_keys"))).drop("_keys")


def local_time(text: Column) -> Column:
    """Wall-clock text read as a timestamp_ntz, null when it does not parse."""
    return text.try_cast(T.TimestampNTZType())


def utc_time(text: Column) -> Column:
    """UTC text (ending in Z) read as a timestamp; digits past microseconds dropped."""
    trimmed = F.regexp_replace(text, r"(\.\d{6})\d+", "$1")
    return trimmed.try_cast(T.TimestampType())
