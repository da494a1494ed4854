"""Strict JSON checks on Spark's VARIANT type.

``from_json`` is lenient: it returns partial structs, turns numbers into text
for string fields and text into numbers for some double fields.  Provider
payloads must decode all or nothing, so the decoders parse each body once with
``try_parse_json`` and test the JSON type of every required field with
``schema_of_variant``.  All of it runs in the JVM with no Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NUMBER_TYPES = ("BIGINT", "DOUBLE", "FLOAT", "INT", "SMALLINT", "TINYINT")
# A JSON body whose first non-blank character opens an object.
OBJECT_TEXT = r"\A\s*\{"


def parse(body: Column) -> Column:
    """The body as a VARIANT; null when it is not valid JSON."""
    return F.try_parse_json(body)


def is_object_text(body: Column) -> Column:
    """True when valid JSON text is an object (checked on the text, without walking it)."""
    return body.rlike(OBJECT_TEXT)


def field(v: Column, path: str) -> Column:
    """A nested value by JSON path, still a VARIANT (JSON null is a variant null, missing is SQL null)."""
    return F.variant_get(v, path, "variant")


def json_type(v: Column) -> Column:
    return F.schema_of_variant(v)


def is_number(v: Column) -> Column:
    t = json_type(v)
    return F.coalesce(t.isin(*NUMBER_TYPES) | t.startswith("DECIMAL"), F.lit(False))


def is_string(v: Column) -> Column:
    return F.coalesce(json_type(v) == "STRING", F.lit(False))


def is_number_array(v: Column, integers: bool = False) -> Column:
    """An array whose items are all JSON numbers (whole numbers if ``integers``); no null items.

    The merged item type from one ``schema_of_variant`` walk rules out
    strings, objects and fractions; null items merge away there, so they are
    looked for in the items, which are read once.
    """
    t = json_type(v)
    if integers:
        shape = t.isin("ARRAY<BIGINT>", "ARRAY<INT>", "ARRAY<VOID>")
    else:
        shape = t.isin(*[f"ARRAY<{n}>" for n in NUMBER_TYPES], "ARRAY<VOID>") | t.startswith("ARRAY<DECIMAL")
    return F.coalesce(shape & F.forall(F.try_variant_get(v, "$", "array<double>"), lambda x: x.isNotNull()), F.lit(False))


# A number's type in a ``schema_of_variant`` text.
_NUMBER = r"(" + "|".join(NUMBER_TYPES) + r"|DECIMAL\(\d+,\d+\))"
NUMBER_SCHEMA, STRING_SCHEMA = _NUMBER, "STRING"
WHOLE_LIST_SCHEMA, NUMBER_LIST_SCHEMA = r"ARRAY<(BIGINT|INT|VOID)>", rf"ARRAY<({_NUMBER}|VOID)>"


def has_just(v: Column, fields: dict[str, str]) -> Column:
    """True when ``v`` is an object of exactly these fields, each with a JSON schema that its pattern matches.

    One native walk instead of one per field.  A false answer is only a miss of this fast test, and a list that passes may
    still hold nulls.
    """
    listed = ", ".join(f"{name}: {fields[name]}" for name in sorted(fields))
    return F.coalesce(json_type(v).rlike(rf"\AOBJECT<{listed}>\z"), F.lit(False))


# One back-quoted key of an object in a ``schema_of_variant`` text.
_SCHEMA_KEY = r"`[^`]*`"


def all_values_have_schema(v: Column, value_schema: str) -> Column:
    """True when ``v`` is an object and every value's JSON schema is exactly ``value_schema``.

    One native walk of the object (``schema_of_variant``) and one
    replacement that deletes every conforming entry, instead of a lambda per
    entry.  A false answer is only a miss of this fast test: callers fall
    back to checking the entries one by one.
    """
    entry = _SCHEMA_KEY + r": \Q" + value_schema + r"\E(, )?"
    return F.coalesce(F.regexp_replace(json_type(v), entry, "") == "OBJECT<>", F.lit(False))
