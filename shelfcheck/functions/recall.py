"""Recall-register field rules: publication time and identification text.

Both are JVM expressions: the identification JSON is parsed with Spark's
VARIANT functions, the publication time with a pattern check plus
``try_make_timestamp_ntz``; nothing runs in Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO-8601 date, optionally followed by a time with an optional fraction
# and an optional 'Z' or +hh:mm / -hh:mm offset.
_ISO_TIME = (
    "^([0-9]{4})-([0-9]{2})-([0-9]{2})"
    "(?:[T ]([0-9]{2}):([0-9]{2}):([0-9]{2}(?:\\.[0-9]+)?)"
    "(Z|[+-][0-9]{2}:[0-9]{2})?)?\\z"
)


_EPOCH = "1970-01-01 00:00:00"


def utc_wall_clock(instant: Column) -> Column:
    """A TIMESTAMP instant as its UTC wall clock (TIMESTAMP_NTZ), whatever the session zone."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(instant), F.lit(_EPOCH).cast("timestamp_ntz"))


def utc_date(instant: Column) -> Column:
    """The UTC calendar day of a TIMESTAMP instant, whatever the session zone."""
    return F.to_date(utc_wall_clock(instant))


def parse_publication_time(text: Column) -> Column:
    """ISO-8601 text to a TIMESTAMP instant; anything else NULL.

    A date alone is midnight UTC; a time without offset is taken as UTC; an
    offset is applied. The instant is built from epoch microseconds, so the
    result does not depend on the session time zone.
    """
    ok = text.rlike(_ISO_TIME)

    def part(i: int) -> Column:
        return F.regexp_extract(text, _ISO_TIME, i)

    has_time = part(4) != ""
    hour = F.when(has_time, part(4).cast("int")).otherwise(F.lit(0))
    minute = F.when(has_time, part(5).cast("int")).otherwise(F.lit(0))
    # Seconds keep at most microsecond precision.
    second_text = F.regexp_extract(part(6), "^[0-9]{2}(?:\\.[0-9]{1,6})?", 0)
    second = F.when(has_time, second_text.cast("decimal(8,6)")).otherwise(F.lit(0).cast("decimal(8,6)"))
    local = F.try_make_timestamp_ntz(
        part(1).cast("int"), part(2).cast("int"), part(3).cast("int"), hour, minute, second
    )
    offset = part(7)
    has_offset = (offset != "") & (offset != "Z")
    sign = F.when(F.substring(offset, 1, 1) == "-", F.lit(-1)).otherwise(F.lit(1))
    off_h = F.substring(offset, 2, 2).cast("int")
    off_m = F.substring(offset, 5, 2).cast("int")
    shift = F.make_dt_interval(F.lit(0), -sign * off_h, -sign * off_m, F.lit(0).cast("decimal(8,6)"))
    utc = F.when(has_offset, local + shift).otherwise(local)
    micros = F.timestamp_diff("MICROSECOND", F.lit(_EPOCH).cast("timestamp_ntz"), utc)
    return F.when(ok, F.timestamp_micros(micros))


# Closes the array in which a field is parsed, to tell text after its first value.
_END_MARK = "end of field"
_NUMBER = "^(BIGINT|DECIMAL|DOUBLE|FLOAT)"


# Numbers in JSON text: all, and those that a parser may write differently.
ANY_NUMBER = r"-?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?"
FRACTION_OR_EXPONENT = r"-?[0-9]+(?:\.[0-9]+(?:[eE][+-]?[0-9]+)?|[eE][+-]?[0-9]+)"


def quoted_numbers(json_text: Column, number: str = ANY_NUMBER) -> Column:
    """Valid JSON with each ``number`` as a string of its own characters.

    One pass over strings and numbers puts a control character, which JSON text
    cannot hold, around numbers and twice after strings.
    """
    string = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'  # never backtracks, so that long texts need no deep stack
    marked = F.regexp_replace(json_text, f"({string})|({number})", "$1\u0001$2\u0001")
    return F.replace(F.replace(marked, F.lit("\u0001\u0001"), F.lit("")), F.lit("\u0001"), F.lit('"'))


def _value_text(value: Column, written: Column) -> Column:
    """Text of a JSON value; ``written`` is the same value with its numbers as strings."""
    kind = F.schema_of_variant(value)
    return (
        F.when(value.isNull() | F.is_variant_null(value), F.lit("None"))
        .when(kind == "BOOLEAN", F.when(F.try_variant_get(value, "$", "boolean"), F.lit("True")).otherwise(F.lit("False")))
        .when((kind == "STRING") | kind.rlike(_NUMBER), F.try_variant_get(written, "$", "string"))
        .otherwise(F.to_json(value))
    )


def identification_text(raw: Column) -> Column:
    """Text of the identification field whose '|'-separated blocks name product codes.

    A JSON array gives its elements as text joined by one space (null as
    'None', booleans as 'True'/'False', numbers as written); a JSON string
    gives the string; another scalar its text; NULL (or JSON null) gives
    ''; text that is not one JSON value, to its end, is used as it is.
    """
    field = F.concat(F.lit("["), raw, F.lit(f',"{_END_MARK}"]'))
    parsed = F.try_variant_get(F.try_parse_json(field), "$", "array<variant>")
    whole = (F.size(parsed) == 2) & (F.try_variant_get(F.get(parsed, F.lit(1)), "$", "string") == _END_MARK)
    value = F.get(parsed, F.lit(0))
    written = F.get(F.try_variant_get(F.try_parse_json(quoted_numbers(field)), "$", "array<variant>"), F.lit(0))
    elements = F.try_variant_get(value, "$", "array<variant>")
    as_written = F.try_variant_get(written, "$", "array<variant>")
    texts = F.transform(elements, lambda e, i: _value_text(e, F.get(as_written, i)))
    return (
        F.when(raw.isNull(), F.lit(""))
        .when(~F.coalesce(whole, F.lit(False)), raw)
        .when(F.is_variant_null(value), F.lit(""))
        .when(elements.isNotNull(), F.array_join(texts, " "))
        .otherwise(_value_text(value, written))
    )
