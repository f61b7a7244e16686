"""Read the numbers of a payload whose mistakes of form leave its meaning clear.

Three mistakes are seen through, together if need be: an array around the one object, field
names in another case (letters A to Z), and a number written as a string. Of several fields
for one indicator the last counts. Nothing is filled in or guessed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from screenwise.functions.messages import computed_in_place, is_utf8, parse_object, parsed_payload, payload_text
from screenwise.indicators import INDICATORS

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

# One JSON number with or without JSON white space around it.
NUMBER_IN_TEXT = r"^[ \t\n\r]*(-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[ \t\n\r]*\z"

# The fields of an object in the order of the text, repeated ones included.
_FIELDS = T.MapType(T.StringType(), T.VariantType())


def _number(value: Column) -> Column:
    """The number that a variant is, or holds as text; else null."""
    kind, text = F.schema_of_variant(value), F.try_variant_get(value, "$", "string")
    return (
        F.when(kind == "STRING", F.regexp_extract(text, NUMBER_IN_TEXT, 1).try_cast("float"))
        .when(F.substring(kind, 1, 3).isin("BIG", "DEC", "DOU"), F.try_variant_get(value, "$", "float"))
    )


def mended_numbers(value: Column, fields: Sequence[str] = INDICATORS) -> Column:
    """One float for each field, as an array; null unless all of them are there and finite."""
    text = F.when(is_utf8(value), payload_text(value))
    in_array = parsed_payload(parse_object(text, T.ArrayType(_FIELDS)))
    only = F.when(F.size(in_array) == 1, in_array[0])
    found = F.when(F.ltrim(F.translate(text, "\t\n\r", "   ")).startswith("["), only)
    found = F.map_entries(found.otherwise(parsed_payload(parse_object(text, _FIELDS))))
    lowered = lambda name: F.translate(name, UPPER, UPPER.lower())

    def numbers(entries: Column) -> Column:
        last = lambda name: F.try_element_at(F.filter(entries, lambda e: lowered(e["key"]) == name), F.lit(-1))
        return F.transform(F.array(*[F.lit(f.lower()) for f in fields]), lambda name: _number(last(name)["value"]))

    finite = lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False))
    return computed_in_place(computed_in_place(found, numbers), lambda all_: F.when(F.forall(all_, finite), all_))
