"""Strict reading of JSON objects kept as text: a value of another type counts as missing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The parser stops after the first value. Put in front of this text in an array, a value
# with anything after it no longer parses, or leaves the text out of the second place.
_END = "end of value"


def json_object(text: Column | str) -> Column:
    """The text as a variant if it is exactly one JSON object, else null."""
    text = F.col(text) if isinstance(text, str) else text
    pair = F.try_parse_json(F.concat(F.lit("["), text, F.lit(f',"{_END}"]')))
    whole = F.try_variant_get(pair, "$[1]", "string") == _END
    # Of values that parse, only objects begin with a brace. The schema of a variant costs more to ask for.
    opens = F.ltrim(text, F.lit(" \t\r\n")).startswith("{")
    return F.when(whole & opens, F.try_variant_get(pair, "$[0]", "variant"))


def _is_type(record: Column | str, key: str, kind: str) -> Column:
    return F.schema_of_variant(F.try_variant_get(record, f"$.{key}", "variant")) == kind


def whole_number(record: Column | str, key: str, digits: int) -> Column:
    """The member ``key`` if it is a whole number of 1 to ``digits`` digits (at most 18), else null."""
    number = F.try_variant_get(record, f"$.{key}", "long")
    return F.when(_is_type(record, key, "BIGINT") & number.between(0, 10**digits - 1), number)


def text_member(record: Column | str, key: str) -> Column:
    """The member ``key`` if it is text, else null."""
    return F.when(_is_type(record, key, "STRING"), F.try_variant_get(record, f"$.{key}", "string"))
