"""Column expressions shared by the jobs. All are built-in Spark expressions,
so they run inside whole-stage code generation."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The text that replaces a masked date of birth.
DOB_MASK = "<xxxx-xx-xx>"

# Pattern of the queue's declared transaction time.
EVENT_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"

_EXACT_EVENT_TIME = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z"
_LENIENT_EVENT_TIME = r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d+)?\z"


def full_match(col: Column, pattern: str) -> Column:
    """True when ``pattern`` matches the whole text, not a part of it.

    ``\\z`` is used for the end because Java's ``$`` also matches before a
    trailing newline.
    """
    return col.rlike(f"^(?:{pattern})\\z")


def qualified_name(db: Column | str = "db_name", schema: Column | str = "schema_name",
                   table: Column | str = "table_name") -> Column:
    return F.concat(F.col(db) if isinstance(db, str) else db, F.lit("."),
                    F.col(schema) if isinstance(schema, str) else schema, F.lit("."),
                    F.col(table) if isinstance(table, str) else table)


def render_template(template: str, values: dict[str, Column | str]) -> Column:
    """Fill a ``${name}`` template with column values, keeping the text between."""
    parts: list[Column] = []
    pos = 0
    for m in re.finditer(r"\$\{(\w+)\}", template):
        if m.start() > pos:
            parts.append(F.lit(template[pos:m.start()]))
        name = m.group(1)
        if name not in values:
            raise ValueError(f"template names an unknown field: {name}")
        v = values[name]
        parts.append(F.lit(v) if isinstance(v, str) else v)
        pos = m.end()
    if pos < len(template):
        parts.append(F.lit(template[pos:]))
    return F.concat(*parts) if len(parts) > 1 else parts[0]


def full_name(first: Column | str = "first_name", last: Column | str = "last_name") -> Column:
    """First name, one space, last name; null when either part is null."""
    first = F.col(first) if isinstance(first, str) else first
    last = F.col(last) if isinstance(last, str) else last
    return F.concat(first, F.lit(" "), last)


def parse_event_time(text: Column | str) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` exactly; null for any other form or an impossible date."""
    text = F.col(text) if isinstance(text, str) else text
    return F.when(text.rlike(_EXACT_EVENT_TIME), F.try_to_timestamp(text, F.lit(EVENT_TIME_FORMAT)))


def cast_timestamp_seconds(text: Column | str) -> Column:
    """Read a date and time with a space or ``T`` and an optional fraction,
    cut (not rounded) to whole seconds; null instead of an error on bad text."""
    text = F.col(text) if isinstance(text, str) else text
    return F.when(text.rlike(_LENIENT_EVENT_TIME),
                  F.date_trunc("second", F.regexp_replace(text, "T", " ").try_cast("timestamp")))


def format_window_start(col: Column | str) -> Column:
    col = F.col(col) if isinstance(col, str) else col
    return F.date_format(col, EVENT_TIME_FORMAT)


def whole_number_key(col: Column | str) -> Column:
    """A floating-point key as a long when it is a whole number, else null.

    A plain cast would turn 12.5 into 12; this never matches a fractional key.
    """
    col = F.col(col) if isinstance(col, str) else col
    return F.when(col == F.floor(col), col.try_cast("long"))


def mask_fields(df: DataFrame, fields: list[str], replacement: str = DOB_MASK) -> DataFrame:
    """Replace the named fields with a constant on every row, nulls included.

    Names match columns without regard to case. An unknown name is an error, so
    a typo cannot let a field through unmasked.
    """
    by_lower = {c.lower(): c for c in df.columns}
    targets = []
    for f in fields:
        if f.lower() not in by_lower:
            raise ValueError(f"cannot mask unknown field {f!r}; columns are {df.columns}")
        targets.append(by_lower[f.lower()])
    return df.withColumns({c: F.lit(replacement).cast("string") for c in targets})


def numeric_best_fit(df: DataFrame) -> DataFrame:
    """Narrow exact-numeric columns the way change capture maps them.

    A scale-0 decimal of precision up to 2, 4, 9 or 18 becomes tinyint,
    smallint, int or bigint; any other decimal becomes double. Other columns are
    untouched.
    """
    casts = {}
    for field in df.schema.fields:
        dt = field.dataType
        if isinstance(dt, T.DecimalType):
            if dt.scale == 0 and dt.precision <= 2:
                target = "tinyint"
            elif dt.scale == 0 and dt.precision <= 4:
                target = "smallint"
            elif dt.scale == 0 and dt.precision <= 9:
                target = "int"
            elif dt.scale == 0 and dt.precision <= 18:
                target = "bigint"
            else:
                target = "double"
            casts[field.name] = F.col(field.name).cast(target)
    return df.withColumns(casts) if casts else df


def cents(amount: Column | str) -> Column:
    """An amount with at most two decimals as an exact whole number of cents."""
    amount = F.col(amount) if isinstance(amount, str) else amount
    return F.round(amount * 100).try_cast("long")


def exceeds_threshold(total_cents: Column, threshold: Column) -> Column:
    """Strictly greater, decided on the exact cent sum; a null total never passes."""
    return (total_cents.try_cast("decimal(38,0)")
            > threshold.try_cast("decimal(38,10)") * F.lit(100))


def computed_once(df: DataFrame) -> DataFrame:
    """Pass every column through a one-row generator.

    The optimizer rewrites a later filter on a derived column into the
    expression that derives it and evaluates it below the projection, which for
    a JSON decode means parsing the payload once per reference. A filter
    cannot move below a generator that produces the columns it reads, so
    after this step each row is decoded exactly once and filtered afterwards.
    """
    return df.select(F.inline(F.array(F.struct(*[F.col(c) for c in df.columns]))))


def conform_to(df: DataFrame, ddl: str) -> DataFrame:
    """Fit a result to a declared table by position: the i-th column takes the
    i-th declared name and type (as ``INSERT INTO t SELECT ...`` does)."""
    schema = T._parse_datatype_string(ddl)
    if len(schema.fields) != len(df.columns):
        raise ValueError(f"{len(df.columns)} columns for a table of {len(schema.fields)}")
    renamed = df.toDF(*[f.name for f in schema.fields])
    return renamed.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
