"""Column expressions for token arrays stored as text.

Staging tables keep token arrays as text in two encodings: the database
array literal ``{101,7,102}`` (batch staging) and JSON with a space after
each comma ``[101, 7, 102]`` (stream staging).  Inside the engine arrays are
native ``array<int>``; these helpers convert at the edges, all as built-in
Spark expressions so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Integer list body: zero or more integers (optional '-', ASCII digits)
# separated by commas with optional spaces around them.  Possessive repeats
# (``*+``) keep Java from recursing once per element, which would overflow the
# stack on arrays of a thousand elements.
_BODY = r"(?:-?[0-9]++(?: *+, *+-?[0-9]++)*+)?+"
_SEP = r" *, *"


def _list_pattern(open_ch: str, close_ch: str) -> str:
    return r"\A" + "\\" + open_ch + "(" + _BODY + ")" + "\\" + close_ch + r"\z"


JSON_LIST = _list_pattern("[", "]")
PG_LIST = _list_pattern("{", "}")


def is_int_list(c: Column, encoding: str = "json") -> Column:
    """True when the text is one integer list in ``encoding`` ('json' or 'pg')."""
    pattern = JSON_LIST if encoding == "json" else PG_LIST
    return F.coalesce(c.rlike(pattern), F.lit(False))


def _body(c: Column, encoding: str) -> Column:
    pattern = JSON_LIST if encoding == "json" else PG_LIST
    return F.regexp_extract(c, pattern, 1)


def pg_text_to_json_text(c: Column) -> Column:
    """``{1,2}`` -> ``[1, 2]``; invalid or null text -> null."""
    body = F.regexp_replace(_body(c, "pg"), _SEP, ", ")
    return F.when(is_int_list(c, "pg"), F.concat(F.lit("["), body, F.lit("]")))


def json_text_to_pg_text(c: Column) -> Column:
    """``[1, 2]`` -> ``{1,2}``; invalid or null text -> null."""
    body = F.regexp_replace(_body(c, "json"), _SEP, ",")
    return F.when(is_int_list(c, "json"), F.concat(F.lit("{"), body, F.lit("}")))


def braces_to_brackets(c: Column) -> Column:
    """Swap every ``{`` for ``[`` and ``}`` for ``]``."""
    return F.translate(c, "{}", "[]")


def braces_to_brackets_if_wrapped(c: Column) -> Column:
    """Swap braces only in text that starts with ``{`` and ends with ``}``."""
    return F.when(c.startswith("{") & c.endswith("}"), braces_to_brackets(c)).otherwise(c)


def element_count(c: Column) -> Column:
    """Commas plus one: the element count the cleaning model requires to be
    at least one (true for every non-null text)."""
    return F.regexp_count(c, F.lit(",")) + 1


def parse_int_array(c: Column) -> Column:
    """Parse ``[..]`` text into ``array<int>``.

    Null unless the text is exactly one list of integers that all fit in 32
    bits: quoted numbers, decimals, nested arrays, null elements, letters and
    outer white space do not parse.  One regex pass validates the shape;
    the JSON reader then parses it, and integers beyond 32 bits make the
    narrowing cast, and so the whole value, null.
    """
    wide = F.from_json(c, "array<bigint>", {"allowNumericLeadingZeros": "true"})
    narrow = wide.try_cast("array<int>")
    fits = F.forall(narrow, lambda x: x.isNotNull())
    return F.when(is_int_list(c, "json") & fits, narrow)


def array_to_pg_text(arr: Column) -> Column:
    """``array<int>`` -> ``{1,2}``."""
    return F.concat(F.lit("{"), F.array_join(arr, ","), F.lit("}"))


def array_to_json_text(arr: Column) -> Column:
    """``array<int>`` -> ``[1, 2]``, the text ``json.dumps`` writes."""
    return F.concat(F.lit("["), F.array_join(arr, ", "), F.lit("]"))


def is_single_json(c: Column) -> Column:
    """True when the text is exactly one JSON value.

    The JSON parser stops after the first value and ignores what follows.  As
    the only element of an array, text with several values shows as a length
    other than one; text that closes that array early (``[1]],[2``) cannot also
    be the value of an object's only key.
    """
    wrapped = F.concat(F.lit("["), c, F.lit("]"))
    keyed = F.concat(F.lit('{"v":'), c, F.lit("}"))
    return F.coalesce(
        F.try_parse_json(wrapped).isNotNull()
        & (F.json_array_length(wrapped) == 1)
        & F.try_parse_json(keyed).isNotNull(),
        F.lit(False),
    )


def json_kind(c: Column) -> Column:
    """JSON kind of text holding one JSON value, else null.

    One of 'array', 'object', 'string', 'number', 'boolean', 'null'.
    """
    t = F.schema_of_variant(F.try_parse_json(c))
    kind = (
        F.when(t.startswith("ARRAY"), "array")
        .when(t.startswith("OBJECT"), "object")
        .when(t == "STRING", "string")
        .when(t == "BOOLEAN", "boolean")
        .when(t == "VOID", "null")
        .otherwise("number")
    )
    return F.when(is_single_json(c), kind)


def json_length(c: Column) -> Column:
    """Element count when the text is one JSON array, else null.

    ``json_array_length`` is null for anything but an array; the strict
    single-value check rules out trailing text it would ignore."""
    return F.when(is_single_json(c), F.json_array_length(c)).cast("int")


def is_nonempty_json_array(c: Column) -> Column:
    """True when the text is exactly one JSON array with an element or more."""
    return F.coalesce(is_single_json(c) & (F.json_array_length(c) >= 1), F.lit(False))
