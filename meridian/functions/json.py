"""JSON expressions on Spark's VARIANT type.

Text is parsed once with ``try_parse_json`` and fields are read by exact,
case-sensitive name. ``json_kind`` reports the JSON type of a field so callers
can tell a number from a quoted number, an explicit null from an absent field,
and a whole number from one with a fraction. Edits go through
``map<string,variant>``, which keeps unknown fields, explicit nulls, empty
objects and arrays, and dotted keys exactly (key order may change).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

def computed(df: DataFrame, keep: list[str], exprs: list[Column]) -> DataFrame:
    """``df``'s ``keep`` columns beside the named expressions ``exprs``,
    computed once per row.

    The expressions are emitted through a one-element ``inline`` generator.
    The optimizer never pushes a filter on generated columns below the
    generator, so a later ``where`` on, say, a validation result stays a
    filter on the computed value instead of having the whole parse inlined
    into its condition (where it would be re-evaluated for every reference).
    """
    return df.select(*keep, F.inline(F.array(F.struct(*exprs))))


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _vpath(field: str | None) -> str:
    """Variant path for a dotted field name; each part is quoted so keys are
    matched exactly. ``None`` is the root."""
    if not field:
        return "$"
    return "$" + "".join(f'["{part}"]' for part in field.split("."))


def parse_object(text: Column | str) -> Column:
    """VARIANT of the text when it is exactly one JSON object, apart from white
    space around it; else null.

    The parser reads the first value and ignores what follows, so ``{...} x``
    would pass. The text is therefore parsed inside an array and inside an
    object. Text after the first value can only pass in the array if it closes
    or continues the array, and in the object if it closes or continues that:
    nothing does both.
    """
    t = _col(text)
    in_array = F.try_parse_json(F.concat(F.lit("["), t, F.lit("]")))
    in_object = F.try_parse_json(F.concat(F.lit('{"value":'), t, F.lit("}")))
    is_object = F.ltrim(t, F.lit(" \t\n\r")).startswith("{")
    return F.when(is_object & in_object.isNotNull(), F.try_variant_get(in_array, "$[0]", "variant"))


def kind_sql(doc: str, field: str | None = None) -> str:
    """SQL text for ``json_kind``."""
    name = f"schema_of_variant(try_variant_get({doc}, '{_vpath(field)}', 'variant'))"
    number = f"try_variant_get({doc}, '{_vpath(field)}', 'double')"
    return f"""CASE
        WHEN {name} IS NULL THEN NULL
        WHEN {name} = 'STRING' THEN 'string'
        WHEN {name} = 'BIGINT' OR {name} LIKE 'DECIMAL(%,0)' THEN 'integer'
        WHEN {name} = 'DOUBLE' AND {number} = floor({number}) THEN 'integer'
        WHEN {name} = 'VOID' THEN 'null'
        WHEN {name} = 'DOUBLE' OR {name} LIKE 'DECIMAL%' THEN 'number'
        WHEN {name} = 'BOOLEAN' THEN 'boolean'
        WHEN {name} LIKE 'OBJECT%' THEN 'object'
        WHEN {name} LIKE 'ARRAY%' THEN 'array'
        END"""


def value_sql(doc: str, field: str, type_: str) -> str:
    """SQL text for a field cast to ``type_``; null where it can't be."""
    return f"try_variant_get({doc}, '{_vpath(field)}', '{type_}')"


def json_kind(doc: str, field: str | None = None) -> Column:
    """JSON kind of a field: ``integer`` (a number of whole value, however written:
    ``7``, ``7.0`` or ``7e0``, but not ``7.5``), ``number``, ``string``,
    ``boolean``, ``null``, ``object`` or ``array``; SQL null when absent.

    Here and below, ``doc`` names a VARIANT column or is SQL text for one: the
    expressions are long, and Spark parses text much faster than Python can put
    them together."""
    return F.expr(kind_sql(doc, field))


def _value_of_kind(doc: str, field: str, kind: str, type_: str) -> Column:
    return F.expr(f"CASE WHEN {kind_sql(doc, field)} = '{kind}' THEN {value_sql(doc, field, type_)} END")


def json_whole(doc: str, field: str) -> Column:
    """A whole-number field as bigint; null when absent, null, quoted,
    fractional, or out of the 64-bit range."""
    return _value_of_kind(doc, field, "integer", "bigint")


def json_string(doc: str, field: str) -> Column:
    """A string field unchanged; null for any other kind."""
    return _value_of_kind(doc, field, "string", "string")


def json_boolean(doc: str, field: str) -> Column:
    """A boolean field; null for any other kind."""
    return _value_of_kind(doc, field, "boolean", "boolean")


def json_string_map(doc: str, field: str) -> Column:
    """An object field as ``map<string,string>``: keys kept whole (dots are
    part of the key), string values kept, other values null. Null unless the
    field is an object; ``{}`` gives an empty map."""
    strings = "(k, x) -> CASE WHEN schema_of_variant(x) = 'STRING' THEN CAST(x AS string) END"
    values = f"transform_values({value_sql(doc, field, 'map<string,variant>')}, {strings})"
    return F.expr(f"CASE WHEN {kind_sql(doc, field)} = 'object' THEN {values} END")


def variant_map(v: Column, field: str | None = None) -> Column:
    """An object (the root by default) as ``map<string,variant>``."""
    return F.try_variant_get(v, _vpath(field), "map<string,variant>")


def json_field(col: Column | str, path: str) -> Column:
    """A top-level or nested field of JSON text as a string (``$.a.b``
    paths); null when absent."""
    return F.get_json_object(_col(col), path)


def json_rows(
    df: DataFrame,
    col: str,
    field: str,
    schema: T.StructType | str,
    where=None,
) -> DataFrame:
    """One row per object of the JSON array at ``field`` of text column
    ``col``, typed by ``schema``; ``where`` is an optional element predicate
    (a function from element Column to boolean Column)."""
    arr_type = T.ArrayType(T._parse_datatype_string(schema) if isinstance(schema, str) else schema)
    arr = F.from_json(F.get_json_object(F.col(col), f"$.{field}"), arr_type)
    if where is not None:
        arr = F.filter(arr, where)
    others = [c for c in df.columns if c != col]
    return df.select(*others, F.inline(arr))


def json_set(doc: Column, key: str, value: Column, parsed: bool = False) -> Column:
    """JSON text of the object ``doc`` with ``key`` set to ``value``, added or
    overwritten; every other field is kept. ``doc`` is JSON text, or a
    VARIANT already parsed with ``parse_object`` when ``parsed``."""
    v = doc if parsed else parse_object(doc)
    kept = F.map_filter(variant_map(v), lambda k, _x: k != F.lit(key))
    return F.to_json(F.map_concat(kept, F.create_map(F.lit(key), value.cast("variant"))))


def json_wrap(doc: Column, under: str, **fields: Column) -> Column:
    """JSON text of an object holding ``fields`` and, under ``under``, the
    object ``doc`` (a ``map<string,variant>`` column) with all its fields."""
    parts = [c.alias(name) for name, c in fields.items()] + [doc.alias(under)]
    return F.to_json(F.struct(*parts))
