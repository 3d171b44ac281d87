"""Strict JSON out of free-text model replies.

Replies may wrap their JSON in prose or a code fence. The candidate text runs
from the first opening bracket to the last closing one. It is accepted only when
it is one strict JSON value: double quotes, no NaN, no leading zeros and nothing
after the value. Spark's JSON reader stops at the end of the first value, so the
candidate is parsed as the first element of an array whose second and last is a marker;
trailing text then either fails the parse or takes the marker's place.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false",
          "allowNumericLeadingZeros": "false", "allowUnquotedFieldNames": "false",
          "allowComments": "false", "allowBackslashEscapingAnyCharacter": "false",
          "allowUnquotedControlChars": "false"}

ARRAY_SPAN = "(?s)\\[.*\\]"
OBJECT_SPAN = "(?s)\\{.*\\}"


_MARKER = "end of the reply"


def _wrapped(candidate: Column, kind: str) -> Column:
    """``candidate`` as ``kind`` when it is exactly one strict value."""
    both = F.from_json(F.concat(F.lit("["), candidate, F.lit(f',"{_MARKER}"]')), f"array<{kind}>", STRICT)
    last = F.get(both, F.lit(1))
    marked = F.try_variant_get(last, "$", "string") if kind == "variant" else last
    return F.when((F.size(both) == 2) & (marked == _MARKER), F.get(both, F.lit(0)))


def strict_array(body: Column) -> Column:
    """The elements of the reply's JSON array as variants, which keep numbers as
    written and tell strings from objects; NULL when there is no array."""
    def elements(candidate: Column) -> Column:
        value = _wrapped(candidate, "variant")
        return F.when(F.schema_of_variant(value).startswith("ARRAY"), F.try_variant_get(value, "$", "array<variant>"))
    return F.coalesce(elements(body), elements(F.regexp_extract(body, ARRAY_SPAN, 0)))


def variant_text(value: Column, path: str) -> Column:
    """A field as text: strings as they are, other values as JSON, NULL when absent or null."""
    return F.coalesce(F.try_variant_get(value, path, "string"), F.to_json(F.when(
        ~F.is_variant_null(F.try_variant_get(value, path, "variant")), F.try_variant_get(value, path, "variant"))))


def strict_object_text(body: Column) -> Column:
    """The reply's JSON object as written, or NULL when there is none."""
    span = F.regexp_extract(body, OBJECT_SPAN, 0)
    return F.when(_wrapped(span, "string").startswith("{"), span)


# A JSON string without escaped quotes, or a number.
_STRING_OR_NUMBER = '"([^"]*+)"|(-?[0-9][0-9.eE+-]*+)'


def parse_as_written(text: Column, schema: StructType) -> Column:
    """The fields of a strict JSON object, all of them text, as a struct. Numbers keep
    their digits (4.50, 1e1), except inside nested objects and arrays, where Spark's
    JSON reader prints them anew."""
    # Control characters can't occur in strict JSON, so they can stand for escapes.
    plain = F.replace(F.replace(text, F.lit("\\\\"), F.lit("\x01")), F.lit('\\"'), F.lit("\x02"))
    quoted = F.regexp_replace(plain, _STRING_OR_NUMBER, '"$1$2"')
    quoted = F.replace(F.replace(quoted, F.lit("\x02"), F.lit('\\"')), F.lit("\x01"), F.lit("\\\\"))
    read, own = F.from_json(quoted, schema, STRICT), F.from_json(text, schema, STRICT)
    fields = [F.when(read[f].rlike("\\A[\\[{]"), own[f]).otherwise(read[f]).alias(f) for f in schema.names]
    return F.when(text.isNotNull(), F.struct(*fields))
