"""Checks and element access for JSON held as text columns, parsed on the JVM."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark reads single quotes and NaN by default; JSON has neither.
STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_json(text: Column | str) -> Column:
    """True when the text is exactly one well-formed JSON value, with white space around it or not.

    Spark's JSON functions stop after the first value, so the text is put inside an array and
    an object: only a single value leaves both with the members they had. NULL gives false.
    """
    t = _col(text)
    in_array = F.size(F.from_json(F.concat(F.lit("["), t, F.lit(",0]")), "array<string>", STRICT)) == 2
    in_object = F.size(F.json_object_keys(F.concat(F.lit('{"v":'), t, F.lit("}")))) == 1
    return F.coalesce(in_array & in_object, F.lit(False))


def is_json_array(text: Column | str) -> Column:
    """True when the text is well-formed JSON whose top level is an array; NULL gives false."""
    return is_json(text) & F.json_array_length(_col(text)).isNotNull()


def is_json_object(text: Column | str) -> Column:
    """True for a well-formed JSON object, false for other text, NULL for NULL."""
    t = _col(text)
    return F.when(t.isNotNull(), is_json(t) & F.json_object_keys(t).isNotNull())


def json_array_objects(text: Column | str) -> Column:
    """The elements of a JSON array as JSON texts, NULL for those that aren't objects.

    NULL for text that isn't an array. Spark hands strings out without their quotes, so a string
    may read like an object. Only a text with a quote before a brace can hold one; there the kind
    of each element is taken from a typed reading of the array.
    """
    t = _col(text)
    objects = F.transform(F.from_json(t, "array<string>", STRICT), lambda e: F.when(F.json_object_keys(e).isNotNull(), e))
    kinds = F.transform(F.from_json(t, "array<variant>", STRICT), lambda v: F.schema_of_variant(v).startswith("OBJECT"))
    typed = F.zip_with(objects, kinds, lambda e, is_object: F.when(F.coalesce(is_object, F.lit(False)), e))
    return F.when(t.rlike(r'"\s*\{'), F.coalesce(typed, objects)).otherwise(objects)
