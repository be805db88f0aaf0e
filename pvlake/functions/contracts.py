"""Strict JSON contract checks as column expressions.

Bodies are parsed once into a VARIANT (``try_parse_json``).  Unlike ``from_json``,
a variant keeps the JSON type of every leaf, so the checks can tell a number from
numeric text, null from absent, and list the fields of each object; all of it runs
inside the JVM with no Python UDF.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")
#: Text that reads as a decimal number, without the names and suffixes that a cast also takes.
DECIMAL_TEXT = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"
INTEGER_TEXT = r"^\s*[+-]?[0-9]+\s*$"

# Reason codes of structural faults, in the order they are reported.
NOT_OBJECT = "not_object"
UNEXPECTED_FIELD = "unexpected_field"
MISSING_FIELD = "missing_field"
NULL_FIELD = "null_field"
WRONG_TYPE = "wrong_type"
MALFORMED_JSON = "malformed_json"


# Stands behind each text while it is parsed; drawn for each run, so no text can hold it.
_END = uuid.uuid4().hex


def _with_end(text: Column) -> Column:
    """The text as the first of two elements of an array, parsed; the mark is the second.

    The parser stops after the first value.  If anything but white space follows
    the value, or a bracket ends the array early, the mark is not the second element.
    """
    return F.try_parse_json(F.concat(F.lit("["), text, F.lit(f',"{_END}"]')))


def _ended(parsed: Column) -> Column:
    return F.coalesce(F.try_variant_get(parsed, "$[1]", "string") == _END, F.lit(False))


def one_value(text: Column) -> Column:
    """Whether a text is one JSON value and nothing else."""
    return _ended(_with_end(text))


def parse(body) -> Column:
    """Parse text into a variant; null when it is not one JSON value and nothing else."""
    text = F.col(body) if isinstance(body, str) else body
    first = F.transform(F.array(_with_end(text)), lambda p: F.when(_ended(p), F.try_variant_get(p, "$[0]", "variant")))
    return first[0]


def conforms(text: Column, schema: str) -> Column:
    """Whether a text is one JSON value and nothing else, with a ``schema_of_variant`` that fits a pattern.

    It is parsed as one field of an object and the mark is the next, so what follows
    the value early shows in the schema.  No part of the value is copied.
    """
    parsed = F.try_parse_json(F.concat(F.lit('{"body":'), text, F.lit(f',"z{_END}":0}}')))
    return F.coalesce(F.schema_of_variant(parsed).rlike(f"^OBJECT<body: {schema}, z{_END}: BIGINT>$"), F.lit(False))


def as_object(v: Column) -> Column:
    """A variant object as ``map<string, variant>``; null for any other JSON type."""
    return F.try_variant_get(v, "$", "map<string,variant>")


def as_array(v: Column) -> Column:
    """A variant array as ``array<variant>``; null for any other JSON type."""
    return F.try_variant_get(v, "$", "array<variant>")


def json_type(v: Column) -> Column:
    return F.schema_of_variant(v)


def text_of(v: Column) -> Column:
    """A string or number leaf as text."""
    return F.try_variant_get(v, "$", "string")


def type_ok(v: Column, kind: str) -> Column:
    if kind == "any":
        return F.lit(True)
    t = json_type(v)
    if kind == "string":
        return t == "STRING"
    if kind == "boolean":
        return t == "BOOLEAN"
    if kind == "array":
        return t.startswith("ARRAY")
    if kind == "integer":
        txt = text_of(v)
        return t.isin(*INTEGER_TYPES) | (
            (t == "STRING") & txt.rlike(INTEGER_TEXT) & F.trim(txt).try_cast("long").isNotNull()
        )
    if kind == "int32":
        return type_ok(v, "integer") & F.trim(text_of(v)).try_cast("int").isNotNull()
    if kind == "number_or_text":
        return (t.isin(*INTEGER_TYPES) | t.startswith("DECIMAL") | t.isin("DOUBLE", "FLOAT")) | (
            (t == "STRING") & text_of(v).try_cast("double").isNotNull()
        )
    raise ValueError(kind)


def object_keys(v: Column) -> Column:
    """Field names of a variant object; null when it is not an object."""
    return F.map_keys(as_object(v))


def object_fault(
    v: Column,
    required: dict[str, str],
    optional: dict[str, str] | None = None,
    extras_allowed: bool = False,
    keys: Column | None = None,
) -> Column:
    """The first structural fault of a JSON object, or null when it conforms.

    ``required`` and ``optional`` map field names to kinds (see ``type_ok``).  A
    field that is present must not be JSON null and must have its kind.  Fields
    are read by path; pass ``keys`` (``object_keys(v)``, evaluated once) to avoid
    listing the object's fields for each check.
    """
    optional = optional or {}
    keys = object_keys(v) if keys is None else keys
    known = {**required, **optional}
    checks: list[tuple[Column, str]] = [(keys.isNull(), NOT_OBJECT)]
    if not extras_allowed:
        allowed = F.array(*[F.lit(k) for k in known])
        checks.append((F.size(F.array_except(keys, allowed)) > 0, UNEXPECTED_FIELD))
    req = F.array(*[F.lit(k) for k in required])
    checks.append((F.size(F.array_intersect(req, keys)) < len(required), MISSING_FIELD))
    null_any = None
    type_bad = None
    for name, kind in known.items():
        fv = F.try_variant_get(v, f"$.{name}", "variant")
        is_null = fv.isNotNull() & F.is_variant_null(fv)
        null_any = is_null if null_any is None else (null_any | is_null)
        if kind != "any":
            bad = fv.isNotNull() & ~F.is_variant_null(fv) & ~type_ok(fv, kind)
            type_bad = bad if type_bad is None else (type_bad | bad)
    checks.append((null_any, NULL_FIELD))
    if type_bad is not None:
        checks.append((type_bad, WRONG_TYPE))
    out = None
    for cond, code in checks:
        out = F.when(cond, F.lit(code)) if out is None else out.when(cond, F.lit(code))
    return out


def first_fault(faults: Column) -> Column:
    """First non-null entry of an array of faults, or null."""
    return F.try_element_at(F.array_compact(faults), F.lit(1))
