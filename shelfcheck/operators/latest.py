"""Keep one row per key under an explicit order, skew-safe.

Deduplication ("latest record per code", "latest version per notice") is
expressed as a grouped ``min_by`` over an order key instead of a
``row_number()`` window. The aggregate combines partially on the map side,
so a hot key that holds a large share of all rows is reduced to one row
per input partition before the shuffle; a window would instead sort the
whole hot group inside one task.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def micros_since_epoch(ts_ntz: Column) -> Column:
    """Microseconds since 1970-01-01 00:00 of a TIMESTAMP_NTZ, independent of the session zone."""
    return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), ts_ntz)


@dataclass(frozen=True)
class By:
    """One sort term: column, direction and NULL placement."""

    column: str
    descending: bool = False
    nulls_last: bool = True


def asc(column: str, nulls_last: bool = True) -> By:
    return By(column, False, nulls_last)


def desc(column: str, nulls_last: bool = True) -> By:
    return By(column, True, nulls_last)


def _descending_key(col: Column, dtype: T.DataType) -> Column:
    # Order-reversing bijections; bitwise NOT cannot overflow.
    if isinstance(dtype, (T.LongType, T.IntegerType, T.ShortType, T.ByteType)):
        return F.bitwise_not(col.cast("bigint"))
    if isinstance(dtype, T.DateType):
        return F.bitwise_not(F.unix_date(col).cast("bigint"))
    if isinstance(dtype, T.TimestampType):
        return F.bitwise_not(F.unix_micros(col))
    if isinstance(dtype, T.TimestampNTZType):
        return F.bitwise_not(micros_since_epoch(col))
    if isinstance(dtype, T.BooleanType):
        return ~col
    raise TypeError(f"descending order is not supported for {dtype.simpleString()}")


def order_key(df: DataFrame, order: list[By]) -> Column:
    """A struct whose ascending order is the requested order."""
    fields: list[Column] = []
    types = {f.name: f.dataType for f in df.schema.fields}
    for i, term in enumerate(order):
        col = F.col(term.column)
        null_flag = col.isNull() if term.nulls_last else col.isNotNull()
        value = _descending_key(col, types[term.column]) if term.descending else col
        fields.append(null_flag.alias(f"n{i}"))
        fields.append(value.alias(f"v{i}"))
    return F.struct(*fields)


def with_tie_break(df: DataFrame, keys: list[str], order: list[By]) -> list[By]:
    """``order`` followed by every other orderable column, ascending with NULLs last.

    Rows equal under the business order are interchangeable, but a fixed
    choice among them makes every rerun produce the same table.
    """
    named = {t.column for t in order} | set(keys)
    scalar = [
        f.name for f in df.schema.fields
        if f.name not in named and not isinstance(f.dataType, (T.MapType, T.StructType))
    ]
    return list(order) + [asc(c) for c in scalar]


def _decode(value: Column, dtype: T.DataType) -> Column:
    """Inverse of :func:`_descending_key`."""
    plain = F.bitwise_not(value)
    if isinstance(dtype, T.LongType):
        return plain
    if isinstance(dtype, (T.IntegerType, T.ShortType, T.ByteType)):
        return plain.cast(dtype)
    if isinstance(dtype, T.DateType):
        return F.date_from_unix_date(plain.cast("int"))
    if isinstance(dtype, T.TimestampType):
        return F.timestamp_micros(plain)
    if isinstance(dtype, T.TimestampNTZType):
        return F.timestamp_add("MICROSECOND", plain, F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))
    return ~value


def _orderable(dtype: T.DataType) -> bool:
    if isinstance(dtype, T.MapType):
        return False
    if isinstance(dtype, T.ArrayType):
        return _orderable(dtype.elementType)
    if isinstance(dtype, T.StructType):
        return all(_orderable(f.dataType) for f in dtype.fields)
    return True


def keep_first(
    df: DataFrame, keys: list[str], order: list[By], count_as: str | None = None, fixed_ties: bool = True
) -> DataFrame:
    """One row per key: the first row under ``order``; optionally the group size.

    With ``fixed_ties`` remaining ties are broken on the other orderable
    columns (see :func:`with_tie_break`). Output columns are the input
    columns in input order, plus ``count_as`` when given.

    The row travels as one struct whose leading fields are the encoded
    order terms and whose trailing fields are the remaining columns, so
    ``min`` of that struct is the wanted row and every value crosses the
    shuffle once.
    """
    if fixed_ties:
        order = with_tie_break(df, keys, order)
    types = {f.name: f.dataType for f in df.schema.fields}
    ordered = [t.column for t in order]
    rest = [c for c in df.columns if c not in keys and c not in ordered]
    aggs = []
    if all(_orderable(types[c]) for c in rest):
        fields: list[Column] = []
        for i, term in enumerate(order):
            col = F.col(term.column)
            fields.append((col.isNull() if term.nulls_last else col.isNotNull()).alias(f"n{i}"))
            fields.append((_descending_key(col, types[term.column]) if term.descending else col).alias(f"v{i}"))
        fields += [F.col(c).alias(f"r{j}") for j, c in enumerate(rest)]
        aggs.append(F.min(F.struct(*fields)).alias("_kept"))
        decoded = {}
        for i, term in enumerate(order):
            v = F.col(f"_kept.v{i}")
            decoded[term.column] = _decode(v, types[term.column]) if term.descending else v
        for j, c in enumerate(rest):
            decoded[c] = F.col(f"_kept.r{j}")
    else:
        payload = F.struct(*[F.col(c) for c in df.columns if c not in keys])
        aggs.append(F.min_by(payload, order_key(df, order)).alias("_kept"))
        decoded = {c: F.col(f"_kept.{c}") for c in df.columns if c not in keys}
    if count_as:
        aggs.append(F.count(F.lit(1)).alias(count_as))
    grouped = df.groupBy(*keys).agg(*aggs)
    out = [F.col(c) if c in keys else decoded[c].cast(types[c]).alias(c) for c in df.columns]
    if count_as:
        out.append(F.col(count_as))
    return grouped.select(*out)
