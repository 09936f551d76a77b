"""Rules over semi-structured JSON held as Spark VARIANT values, as SQL text.

Documents from the label platform and the carrier come in several shapes for
one endpoint (array or object, camel or Pascal case). VARIANT keeps the shape
so each rule can test it, and every access is a ``try_`` form, so a shape
mismatch yields NULL instead of failing the row.

The helpers build Spark SQL expression text over column names and compose
it as plain strings; ``expr`` turns the result into one Column. A rule such
as JavaScript truthiness is a single CASE expression either way, but
building it as text costs one call into the JVM instead of dozens.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def expr(sql: str) -> Column:
    return F.expr(sql)


def parse(text_sql: str) -> str:
    return f"try_parse_json({text_sql})"


def get(v: str, path: str) -> str:
    return f"try_variant_get({v}, '{path}', 'variant')"


def text(v: str, path: str = "$") -> str:
    return f"try_variant_get({v}, '{path}', 'string')"


def as_double(v: str, path: str = "$") -> str:
    return f"try_variant_get({v}, '{path}', 'double')"


def as_long(v: str, path: str = "$") -> str:
    return f"try_variant_get({v}, '{path}', 'bigint')"


def kind(v: str) -> str:
    """Top-level kind of a scalar: STRING, BOOLEAN, number names, or VOID (JSON null).

    Walks the whole value, so use it on scalars; ``is_array`` and
    ``is_object`` test containers.
    """
    return f"regexp_extract(schema_of_variant({v}), '^([A-Z]+)', 1)"


def is_array(v: str) -> str:
    return f"(try_variant_get({v}, '$', 'array<variant>') IS NOT NULL)"


def is_object(v: str) -> str:
    return f"(try_variant_get({v}, '$', 'struct<>') IS NOT NULL)"


def truthy(v: str) -> str:
    """JavaScript truthiness of a JSON value (missing, null, false, 0, '' are falsy)."""
    k = kind(v)
    return (
        f"(CASE WHEN {v} IS NULL THEN false"
        f" WHEN {is_object(v)} OR {is_array(v)} THEN true"
        f" WHEN {k} = 'BOOLEAN' THEN coalesce(try_variant_get({v}, '$', 'boolean'), false)"
        f" WHEN {k} = 'STRING' THEN coalesce({text(v)} != '', false)"
        f" WHEN {k} = 'VOID' THEN false"
        f" ELSE coalesce({as_double(v)} != 0, false) END)"
    )


def json_true(v: str) -> str:
    """True only for the JSON literal true."""
    return (f"coalesce(NOT {is_object(v)} AND NOT {is_array(v)} AND {kind(v)} = 'BOOLEAN'"
            f" AND try_variant_get({v}, '$', 'boolean'), false)")


def is_string(v: str) -> str:
    return f"(NOT {is_object(v)} AND NOT {is_array(v)} AND {kind(v)} = 'STRING')"


def first_truthy(*values: str) -> str:
    """The first truthy value, else NULL (JavaScript's ``a || b || ...``)."""
    branches = " ".join(f"WHEN {truthy(v)} THEN {v}" for v in values)
    return f"(CASE {branches} END)"


def elements(v: str) -> str:
    """An array's elements as array<variant>; NULL when not an array."""
    return f"try_variant_get({v}, '$', 'array<variant>')"


def as_list(v: str) -> str:
    """An array as its elements, one value as a one-element list."""
    return f"(CASE WHEN {is_array(v)} THEN {elements(v)} WHEN {v} IS NOT NULL THEN array({v}) END)"


def first_or_self(v: str) -> str:
    """First element of an array, or the value itself."""
    return f"(CASE WHEN {is_array(v)} THEN {get(v, '$[0]')} ELSE {v} END)"
