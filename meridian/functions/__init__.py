"""Column expressions. Everything here builds a ``Column`` from built-in Spark
functions, so it runs inside whole-stage code generation with no Python per row."""

from meridian.functions.scalar import band, element, scale
from meridian.functions.json import (
    json_field,
    json_kind,
    json_rows,
    json_set,
    json_string,
    json_string_map,
    json_whole,
    json_wrap,
    parse_object,
    variant_map,
)
from meridian.functions.paths import classify_suffix, file_name, folder, project, rebase, suffix

__all__ = [
    "band",
    "classify_suffix",
    "element",
    "file_name",
    "folder",
    "json_field",
    "json_kind",
    "json_rows",
    "json_set",
    "json_string",
    "json_string_map",
    "json_whole",
    "json_wrap",
    "parse_object",
    "project",
    "rebase",
    "scale",
    "suffix",
    "variant_map",
]
