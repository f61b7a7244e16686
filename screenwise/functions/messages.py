"""Topic message payloads: UTF-8 text, JSON decoding, validation and encoding.

A payload is scorable when it is valid UTF-8 holding one JSON object whose 21
indicator fields (matched by exact case) are numbers that are finite as 32-bit
floats. Extra fields are ignored and a repeated field keeps its last value.

A payload is parsed into 32-bit floats. Where that finds nothing to object to, the record
is fine. Any other payload is parsed again into variants, which keep the kind of a value:
so a string or boolean is told from a number however it is written.

The text is parsed as a field of an object that holds a second field behind it: text that
is cut off, or goes on after its object has ended, takes that second field away.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from screenwise.indicators import INDICATORS

# Fields of the object that a payload is wrapped in.
_PAYLOAD, _CLOSED, _CORRUPT = "_payload", "_closed", "_corrupt"

# Validation reasons, in the order they are checked.
REASONS = ("null_payload", "not_utf8", "not_object", "missing", "not_number", "not_finite", "ok")


def float_schema(fields: Sequence[str] = INDICATORS) -> T.StructType:
    return T.StructType([T.StructField(f, T.FloatType()) for f in fields])


def payload_text(value: Column) -> Column:
    """Bytes as UTF-8 text; invalid sequences become U+FFFD, null stays null."""
    return F.make_valid_utf8(value.cast("string"))


def is_utf8(value: Column) -> Column:
    return F.is_valid_utf8(value.cast("string"))


def parse_object(text: Column, payload: T.DataType) -> Column:
    """A JSON text parsed as one object: struct with the payload, whether it ended properly, and any text with a fault."""
    fields = [T.StructField(_PAYLOAD, payload), T.StructField(_CLOSED, T.BooleanType()), T.StructField(_CORRUPT, T.StringType())]
    wrapped = F.concat(F.lit(f'{{"{_PAYLOAD}":'), text, F.lit(f',"{_CLOSED}":true}}'))
    return F.from_json(wrapped, T.StructType(fields), {"allowSingleQuotes": "false", "columnNameOfCorruptRecord": _CORRUPT})


def parsed_payload(read: Column) -> Column:
    """The payload of :func:`parse_object`, null if its text is not one whole JSON value."""
    return F.when(read[_CLOSED], read[_PAYLOAD])


def computed_in_place(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def _judged(value: Column) -> Column:
    """struct<fault, number> of a variant; a fault is the place of its reason, counted from the end of REASONS."""
    kind, number = F.substring(F.schema_of_variant(value), 1, 3), F.try_variant_get(value, "$", "float")
    judged = lambda fault, number: F.struct(fault.alias("fault"), number.cast("float").alias("number"))
    return (
        F.when(value.isNull() | F.is_variant_null(value), judged(F.lit(3), F.lit(None)))
        .when(~kind.isin("BIG", "DEC", "DOU"), judged(F.lit(2), F.lit(None)))
        .otherwise(judged(F.when(F.abs(number) < float("inf"), 0).otherwise(1), number))
    )


def _examined(text: Column, fields: Sequence[str]) -> Column:
    """struct<fault, numbers> of any text, from the kinds of its values."""
    variants = T.StructType([T.StructField(f, T.VariantType()) for f in fields])

    def examine(read: Column) -> Column:
        payload = parsed_payload(read)
        fault = lambda judged: F.when(payload.isNull(), 4).otherwise(F.array_max(judged["fault"]))
        judged = F.transform(F.array(*[payload[f] for f in fields]), _judged)
        return computed_in_place(judged, lambda j: _result(fault(j), [j[i]["number"] for i in range(len(fields))]))

    return computed_in_place(parse_object(text, variants), examine)


def _result(fault: Column, numbers: Sequence[Column]) -> Column:
    return F.struct(fault.alias("fault"), F.struct(*[n.alias(f"_{i}") for i, n in enumerate(numbers)]).alias("numbers"))


def computed_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column through a one-row generator: what is derived from it, filters too, never computes it again."""
    return df.withColumn(name, F.explode(F.array(value)))


def with_decoded(
    df: DataFrame, value_col: str, fields: Sequence[str] = INDICATORS, prefix: str = ""
) -> DataFrame:
    """Add one float column per field, ``reason`` and ``valid``.

    A field that is absent or no number is null, and so are all fields of text that is
    not one JSON object. ``reason`` is the first of :data:`REASONS` that applies.
    """
    value = F.col(value_col)
    read = computed_once(df, "_read", parse_object(payload_text(value), float_schema(fields)))
    floats = [F.col(f"_read.{_PAYLOAD}.`{f}`") for f in fields]
    # Null if a number is absent, and infinite or NaN if one of them is.
    size = reduce(Column.__add__, [F.abs(f).cast("double") for f in floats])
    clean = F.col(f"_read.{_CLOSED}") & F.col(f"_read.{_CORRUPT}").isNull() & (size < float("inf"))
    found = F.when(clean, _result(F.lit(0), floats)).otherwise(_examined(payload_text(value), fields))
    read = computed_once(read, "_read", found)
    reason = (
        F.when(value.isNull(), F.lit("null_payload"))
        .when(~is_utf8(value), F.lit("not_utf8"))
        .otherwise(F.element_at(F.array(*map(F.lit, REASONS)), -1 - F.col("_read.fault")))
    )
    numbers = [F.col(f"_read.numbers._{i}").alias(prefix + f) for i, f in enumerate(fields)]
    return read.select(*df.columns, *numbers, reason.alias("reason")).withColumn("valid", F.col("reason") == "ok")


def all_finite(cols: Sequence[Column]) -> Column:
    """True when every value is non-null and finite."""
    ok = F.lit(True)
    for c in cols:
        ok = ok & F.coalesce(~F.isnan(c) & (F.abs(c) < F.lit(float("inf"))), F.lit(False))
    return ok


def encode_json(cols: Sequence[str]) -> Column:
    """One JSON object per row, keys in the given order; nulls are left out and
    NaN is written as the string "NaN"."""
    return F.to_json(F.struct(*[F.col(c) for c in cols]))


def encode_message_value(cols: Sequence[str]) -> Column:
    """JSON text of the columns as UTF-8 bytes, for a topic's value."""
    return encode_json(cols).cast("binary")
