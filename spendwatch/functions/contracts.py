"""JSON Schemas as column expressions: merged columns, widened types and checks.

A schema describes one JSON object: ``properties`` with ``type`` (one or several), ``pattern``, ``minLength``,
``maxLength``, ``minimum``, ``maximum`` and ``enum``, and which members are ``required``. Descriptions are ignored;
any other keyword is refused, because leaving out a check would let wrong data through.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from spendwatch.functions import json as J

Schema = Mapping[str, object]
SQL_TYPES = {"integer": "bigint", "number": "double", "string": "string", "boolean": "boolean"}
NOTES = {"$schema", "$id", "$comment", "title", "description", "default", "examples"}
OBJECT_KEYS, MEMBER_KEYS = {"type", "properties", "required"}, {"type", "pattern", "minLength", "maxLength", "minimum", "maximum", "enum"}


def members(schema: Schema) -> dict[str, Schema]:
    """The described members in their order."""
    found = dict(schema.get("properties", {}))
    for rule, known in [(schema, OBJECT_KEYS), *((r, MEMBER_KEYS) for r in found.values())]:
        if other := set(rule) - known - NOTES:
            raise ValueError(f"schema keywords without a translation: {sorted(other)}")
    return found


def kinds(rule: Schema) -> set[str]:
    """The JSON types that a member may have; ``null`` may be among them."""
    given = rule.get("type", [*SQL_TYPES, "null"])
    return {given} if isinstance(given, str) else set(given)


def merged_columns(schemas: Mapping[int, Schema]) -> dict[str, str]:
    """SQL type of every member of any version: in the order of the newest (highest) version, then those only older ones have.

    Integers widen to doubles beside other numbers; members whose versions have nothing else in common become text.
    """
    found: dict[str, set[str]] = {}
    for version in sorted(schemas, reverse=True):
        for name, rule in members(schemas[version]).items():
            found.setdefault(name, set()).update(kinds(rule) - {"null"})
    return {name: "double" if k == {"integer", "number"} else SQL_TYPES[min(k)] if len(k) == 1 else "string" for name, k in found.items()}


def has_type(value: Column, type_name: Column, rule: Schema) -> Column:
    """Whether a member (a variant and its type name) has a type that the rule allows. Whole numbers are integers however written."""
    fits = F.lit(False)
    for kind in sorted(kinds(rule)):
        if kind == "boolean":
            fits |= type_name == "BOOLEAN"
        elif kind == "integer":
            number = J.as_type(value, "double")
            fits |= J.type_is(type_name, "integer") | (J.type_is(type_name, "number") & (number == F.floor(number)))
        else:
            fits |= J.type_is(type_name, kind)
    return fits


def _java_pattern(pattern: str) -> str:
    """A schema's pattern for Java, in which an end mark would also allow a line break after it."""
    out, escaped, inside = "", False, False
    for c in pattern:
        out += r"\z" if c == "$" and not escaped and not inside else c
        inside = inside if escaped else c == "[" or inside and c != "]"
        escaped = c == "\\" and not escaped
    return out


def meets(value: Column, type_name: Column, rule: Schema) -> Column:
    """Whether a member meets its whole rule. Checks of text and of numbers apply to members of that type only."""
    text, number = J.as_type(value, "string"), J.as_type(value, "double")
    good = has_type(value, type_name, rule)
    limits = {
        "pattern": (text, lambda x: text.rlike(_java_pattern(x))), "minLength": (text, lambda x: F.char_length(text) >= x),
        "maxLength": (text, lambda x: F.char_length(text) <= x), "minimum": (number, lambda x: number >= x),
        "maximum": (number, lambda x: number <= x),
    }
    for keyword, (of, check) in limits.items():
        if keyword in rule:
            good &= ~J.type_is(type_name, "string" if of is text else "number") | check(rule[keyword])
    if "enum" in rule:
        good &= text.isin([str(x) for x in rule["enum"] if x is not None]) | (J.type_is(type_name, "null") & F.lit(None in rule["enum"]))
    return F.coalesce(good, F.lit(False))


def first_failure(schema: Schema, names: Iterable[str] | None = None) -> Column:
    """The first member that breaks the schema, in the order of ``names`` (else the schema's); null when none does.

    For rows with the columns of ``functions.json.with_fields``.
    """
    rules, required = members(schema), set(schema.get("required", ()))
    failed = [F.when(F.col(f"__t_{n}").isNull(), F.lit(n in required)).otherwise(~meets(F.col(f"__v_{n}"), F.col(f"__t_{n}"), rules[n]))
              for n in (names or rules) if n in rules]
    order = [n for n in (names or rules) if n in rules]
    return F.coalesce(*[F.when(f, F.lit(n)) for f, n in zip(failed, order)], F.lit(None).cast("string"))
