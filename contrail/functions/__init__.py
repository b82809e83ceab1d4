"""Column expressions built only from Spark's own functions, so they stay in codegen."""

from contrail.functions.columns import (
    concat_fields,
    elapsed_seconds,
    format_duration,
    stringify,
    truncating_div,
    utc_date,
    utc_day_start,
    utc_hour_start,
    utc_month,
    whole_seconds,
)
from contrail.functions.jsontext import is_json, is_json_array, is_json_object, json_array_objects

__all__ = [
    "concat_fields",
    "elapsed_seconds",
    "format_duration",
    "stringify",
    "truncating_div",
    "utc_date",
    "utc_day_start",
    "utc_hour_start",
    "utc_month",
    "whole_seconds",
    "is_json",
    "is_json_array",
    "is_json_object",
    "json_array_objects",
]
