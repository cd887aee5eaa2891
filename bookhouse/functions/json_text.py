"""Strict, lossless JSON parsing on top of ``from_json``.

On its own ``from_json`` ignores trailing content after the first value, reformats the values it
reads into a string field (``4.50`` becomes ``4.5``), and does not distinguish the string ``"1"``
from the number ``1``. These helpers work around all three issues without leaving the JVM. They
return null where they cannot, or where the input exceeds the parser's depth or length limits.
"""

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_join,
    btrim,
    concat,
    from_json,
    get,
    lit,
    map_entries,
    map_keys,
    regexp_replace,
    size,
    split,
    substr,
    to_json,
    transform,
    when,
)

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "rejected",
}
# Randomly generated per application, so that input data cannot contain the sentinel.
_SENTINEL_KEY = f"end_{uuid.uuid4().hex}"
_SENTINEL_JSON = f'{{"{_SENTINEL_KEY}":true}}'

_STRING_BODY = r'(?:[^"\\]++|\\.)*+'
_NUMBER = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?"

# Integers and short decimals, which round-trip through the parser unchanged.
_ROUND_TRIP_NUMBER = (
    r"(?:0|-?[1-9]\d*+|-?(?:0|[1-9]\d{0,4})\.(?:\d?[1-9]|0))(?![\d.eE])"
)

_FLAT_CONTAINER = rf'[{{\[](?:[^"{{}}\[\]]++|"{_STRING_BODY}")*+[}}\]]'

# A control character that never appears unescaped in valid JSON.
_DELIMITER = "\x1f"

STRING_TAG = "_"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating an expensive ``value`` only once even if it is reused."""
    return get(transform(array(value), body), 0)


def _parse_single_value(
    text: Column, data_type: str, is_sentinel: Callable[[Column], Column]
) -> Column:
    """Parse ``[text, sentinel]``: the sentinel is second only if ``text`` is a single value."""
    wrapped = concat(lit('{"frame":['), text, lit(f",{_SENTINEL_JSON}]}}"))
    parsed = from_json(
        wrapped, f"frame array<{data_type}>, rejected string", _STRICT_JSON_OPTIONS
    )

    def extract_value(result: Column) -> Column:
        items = result["frame"]
        is_valid = (
            result["rejected"].isNull()
            & (size(items) == 2)
            & is_sentinel(get(items, 1))
        )
        return when(is_valid, get(items, 0))

    return let(parsed, extract_value)


def parse_object(text: Column, fields: str) -> Column:
    """Parse ``text`` as a struct of ``fields``; null unless it is a single matching JSON object."""
    return _parse_single_value(
        text,
        f"struct<{fields}, {_SENTINEL_KEY}: boolean>",
        lambda item: item[_SENTINEL_KEY],
    )


def minify_json(text: Column) -> Column:
    """Return ``text`` minified, or null unless it is a single valid JSON value."""
    return _parse_single_value(text, "string", lambda item: item == _SENTINEL_JSON)


def quote_values(text: Column, field_names: Sequence[str]) -> Column:
    """Quote the values of ``field_names`` that the parser would otherwise reformat.

    The parser then returns them verbatim. Invalid JSON stays invalid or becomes null. The result
    is also invalid or null if such a value is nested, or if an escape may hide a field name.
    """
    # A match starts at the closing quote of a field name. Few values need quoting, so the value
    # is checked before the name.
    key_pattern = (
        rf'"(?=\s*+:\s*+(?!"|{_ROUND_TRIP_NUMBER}))(?<="(?:{"|".join(field_names)})")'
    )
    field_pattern = rf"({key_pattern}\s*+:\s*+)({_FLAT_CONTAINER}|[{{\[]|{_NUMBER})"

    def quote_if_value(segment: Column, index: Column) -> Column:
        quoted = btrim(to_json(array(segment)), lit("[]"))
        value = when(minify_json(segment).isNotNull(), quoted).otherwise(_DELIMITER)
        return when(index % 2 == 1, value).otherwise(segment)

    segments = split(
        regexp_replace(text, field_pattern, f"$1{_DELIMITER}$2{_DELIMITER}"), _DELIMITER
    )
    has_escaped_letter = text.contains("\\u00") & text.rlike(r"\\u00(?:5[fF]|[67])")
    rejoined = array_join(transform(segments, quote_if_value), "")
    return when(~text.contains(_DELIMITER) & ~has_escaped_letter, rejoined)


def tag_json_strings(text: Column) -> Column:
    """Prepare a document of unknown schema for level-by-level parsing; null if it is not JSON.

    Every string and key is prefixed with :data:`STRING_TAG`, so that the first character of any
    extracted value identifies its type.
    """
    return minify_json(regexp_replace(text, f'"({_STRING_BODY}"?)', f'"{STRING_TAG}$1'))


def untag(value: Column) -> Column:
    return when(value.startswith(STRING_TAG), substr(value, lit(2))).otherwise(value)


def json_type(value: Column) -> Column:
    """Return the JSON type of a tagged value."""
    return (
        when(value.isNull(), "null")
        .when(value.startswith(STRING_TAG), "string")
        .when(value.startswith("{"), "object")
        .when(value.startswith("["), "array")
        .when(value.isin("true", "false"), "boolean")
        .otherwise("number")
    )


def object_entries(value: Column) -> Column:
    """Return the ``(key, value)`` pairs of a tagged object. Duplicate keys keep the last value."""

    def deduplicate_keys(json_map: Column) -> Column:
        keys = map_keys(json_map)
        entries = map_entries(json_map)
        deduped = F.filter(
            entries,
            lambda entry, i: ~array_contains(
                F.slice(keys, i + 2, size(keys)), entry["key"]
            ),
        )
        return when(size(array_distinct(keys)) == size(keys), entries).otherwise(
            deduped
        )

    return let(
        from_json(_null_unless_starts_with("{", value), "map<string, string>"),
        deduplicate_keys,
    )


def elements(value: Column) -> Column:
    """Return the elements of a tagged array, or null for any other type."""
    return from_json(_null_unless_starts_with("[", value), "array<string>")


def _null_unless_starts_with(bracket: str, value: Column) -> Column:
    return let(value, lambda text: when(text.startswith(bracket), text))
