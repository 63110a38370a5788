"""JSON payload inspection with built-in expressions.

A payload is parsed once into ``map<string, variant>``: the map is null when
the text is not one JSON object, and each value keeps its JSON type, which
``schema_of_variant`` names (``BIGINT``, ``DECIMAL(p,s)``, ``DOUBLE``,
``STRING``, ``BOOLEAN``, ``VOID`` for JSON null, ``OBJECT<...>``, ...).
``from_json`` alone is not a validator: it would read a number into a string
field. Repeated member names do not fail the parse, provided the session setting
``spark.sql.variant.allowDuplicateKeys`` is on for those inside other members
(see ``spendwatch.session``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OBJECT_SCHEMA = "map<string,variant>"

_INTEGER_TYPE = r"^(TINYINT|SMALLINT|INT|BIGINT|DECIMAL\(\d+,0\))$"
_NUMBER_TYPE = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL\(\d+,\d+\))$"


# Quotes other than double ones and NaN or Infinity are not JSON.
_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_object(text: Column) -> Column:
    """The JSON object in ``text`` as ``map<string, variant>``; null when not exactly one object.

    The parser stops after the first value. The text is therefore parsed as the first of two elements of an array, the
    second being an object whose only member is named by the text's own SHA-256, which no text can contain: anything
    after the first value moves or replaces that object.
    """
    mark = F.sha2(text.cast("binary"), 256)
    listed = F.from_json(F.concat(F.lit("["), text, F.lit(',{"'), mark, F.lit('":0}]')), f"array<{OBJECT_SCHEMA}>", _STRICT)
    single = F.filter(F.array(listed), lambda values: (F.size(values) == 2) & F.map_contains_key(F.get(values, F.lit(1)), mark))
    return F.get(F.get(single, F.lit(0)), F.lit(0))


def field(obj: Column, name: str, ignore_case: bool = False) -> Column:
    """The value of one member (a variant), or null when it is absent."""
    if not ignore_case:
        return F.try_element_at(obj, F.lit(name))
    # the exact spelling is looked up directly; only when it is absent are all
    # members compared without regard to case
    lowered = name.lower()
    matches = F.filter(F.map_entries(obj), lambda e: F.lower(e["key"]) == F.lit(lowered))
    return F.coalesce(F.try_element_at(obj, F.lit(name)), F.try_element_at(matches, F.lit(1))["value"])


def json_type(value: Column) -> Column:
    """The JSON type name of a variant value (null when the member is absent)."""
    return F.schema_of_variant(value)


def as_type(value: Column, sql_type: str) -> Column:
    return F.try_variant_get(value, "$", sql_type)


def with_fields(df: DataFrame, obj: str, names: list[str], ignore_case: bool = False) -> DataFrame:
    """Add ``__v_<name>`` (the member as a variant) and ``__t_<name>`` (its JSON
    type name) for each name, in two projections of their own.

    Later checks read these columns instead of repeating the lookup, so each
    member is looked up and typed once per row.
    """
    df = df.withColumns({f"__v_{n}": field(F.col(obj), n, ignore_case) for n in names})
    return df.withColumns({f"__t_{n}": json_type(F.col(f"__v_{n}")) for n in names})


def type_is(type_name: Column, kind: str) -> Column:
    """Whether a JSON type name is of ``kind``: integer, number, string or null."""
    if kind == "integer":
        return type_name.rlike(_INTEGER_TYPE)
    if kind == "number":
        return type_name.rlike(_NUMBER_TYPE)
    if kind == "null":
        return type_name == F.lit("VOID")
    return type_name == F.lit("STRING")
