"""Content hash of a JSON payload that ignores key order and white space."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_payload(c: Column | str) -> Column:
    """The body parsed as a variant; NULL when it is not exactly one valid JSON value.

    Objects in a variant keep their keys sorted and one value per key
    (the last one, with ``spark.sql.variant.allowDuplicateKeys``).
    """
    body = F.col(c) if isinstance(c, str) else c
    return F.when(is_json(body), F.try_parse_json(body))


def is_json(body: Column) -> Column:
    """Whether a text holds one JSON value and nothing after it.

    Spark's parsers stop after the first value. Wrapped as an array of one element and as an object of one
    key, the text is read to its end: nothing that could follow the value is valid in both.
    """
    as_array = F.json_array_length(F.concat(F.lit("["), body, F.lit("]")))
    as_object = F.json_object_keys(F.concat(F.lit('{"value":'), body, F.lit("}")))
    return F.coalesce(as_array == 1, F.lit(False)) & as_object.isNotNull()


# Spark's parser sorts keys by UTF-16 units and keeps integers of up to 38 digits. Both are mended by marks in the
# text before parsing: this one goes before each character beyond U+FFFF, which then sorts after all others, and
# a longer integer becomes a string that begins with the other. Neither code point stands for a character.
_BEYOND, _INTEGER = "\uFFFF", "\uFFFE"
_SURROGATES = r"\\u[dD][89abAB][0-9a-fA-F]{2}\\u[dD][c-fC-F][0-9a-fA-F]{2}"
_LONG = r"-?[0-9]{39,}+(?![.eE])"
#: All tokens up to the next long integer: strings, other numbers, and everything else.
_BEFORE_LONG = rf'\G((?:"(?:[^"\\]|\\.)*+"|(?!{_LONG})-?[0-9]++(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?|[^"0-9-])*+)({_LONG})'


def _marked(body: Column) -> Column:
    beyond = F.regexp_replace(body, r"([\x{10000}-\x{10FFFF}])", _BEYOND + "$1")
    escaped = F.regexp_replace(beyond, rf"(?<!\\)((?:\\\\)*+)({_SURROGATES})", f"$1{_BEYOND}$2")
    return F.regexp_replace(escaped, _BEFORE_LONG, f'$1"{_INTEGER}$2"')


def canonical_json(body: Column) -> Column:
    """Compact JSON text of a body, its object keys sorted by code point; NULL if it is not JSON.

    Integers of any length stay plain digits. Only texts that may need marks are searched for them.
    """
    rare = F.contains(body, F.lit("\\u")) | (F.octet_length(body) != F.length(body)) | body.rlike("[0-9]{39}")
    text = F.to_json(F.when(is_json(body), F.try_parse_json(F.when(rare, _marked(body)).otherwise(body))))
    plain = F.regexp_replace(F.regexp_replace(text, f'"{_INTEGER}(-?[0-9]+)"', "$1"), _BEYOND, "")
    return F.when(rare, plain).otherwise(text)


def payload_hash(body: Column | str) -> Column:
    """Lower-case hex MD5 of the canonical JSON text of ``body``; NULL if it is not JSON."""
    return F.md5(canonical_json(F.col(body) if isinstance(body, str) else body))
