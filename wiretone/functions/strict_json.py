"""Strict JSON parsing built on `from_json`, running entirely in the JVM.

On its own, `from_json` ignores trailing content after the first value, reformats unquoted decimals, and returns the
same text for the array [1] and the string "[1]". `parse_object` fixes the first issue at no extra cost. The other two
are rare, so callers check values with `any_ambiguous` and reparse only the affected rows using `disambiguate`.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    concat,
    concat_ws,
    from_json,
    get,
    lit,
    map_filter,
    map_from_arrays,
    map_keys,
    map_values,
    regexp_replace,
    transform,
    try_element_at,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, MapType, StructType

from wiretone.functions.binding import let
from wiretone.schemas import TEXT, struct

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "_error",
}
_MEMBERS_SCHEMA = MapType(TEXT, TEXT)


def parse_object(
    text: Column, schema: StructType | MapType = _MEMBERS_SCHEMA
) -> Column:
    """Parse exactly one JSON object matching `schema` (a string map by default), or return null.

    The input is parsed as the first element of an array whose second element holds the input's hash as a sentinel.
    The parser finds the sentinel in that position only if the input is a single complete value.
    """
    element_type = (
        struct(schema, _seal=TEXT) if isinstance(schema, StructType) else schema
    )
    sentinel = xxhash64(text).cast("string")
    wrapped = concat(lit('{"pair":['), text, lit(',{"_seal":"'), sentinel, lit('"}]}'))

    def unwrap(parsed: Column) -> Column:
        is_valid = parsed["_error"].isNull() & (
            get(parsed["pair"], 1)["_seal"] == sentinel
        )
        return when(is_valid, get(parsed["pair"], 0))

    return let(
        from_json(
            wrapped,
            struct(pair=ArrayType(element_type), _error=TEXT),
            _STRICT_JSON_OPTIONS,
        ),
        unwrap,
    )


def parse_nested_members(value: Column) -> Column:
    """Parse an object nested in already validated JSON into a map. Returns null for any other value."""
    return when(value.startswith("{"), from_json(value, _MEMBERS_SCHEMA))


def get_member(members: Column, key: Column | str) -> Column:
    """Return the value for `key`. Duplicate keys yield the last value, whereas a plain map lookup yields the first."""
    return try_element_at(
        map_values(map_filter(members, lambda name, _: name == key)), lit(-1)
    )


def deduplicate_members(members: Column) -> Column:
    """Deduplicate map keys, keeping the last value for each."""

    def rebuild(member_map: Column) -> Column:
        keys = array_distinct(map_keys(member_map))
        return map_from_arrays(
            keys, transform(keys, lambda key: get_member(member_map, key))
        )

    return let(members, rebuild)


def any_ambiguous(values: Column) -> Column:
    """Check whether any parsed string in `values` could represent an array, an object or a reformatted number."""
    return concat_ws("\n", lit(""), values).rlike(
        r'\n(?:[\[{"]|-?[0-9]++\.[0-9]++(?:E|\n|\z))'
    )


def disambiguate(text: Column) -> Column:
    """Rewrite valid JSON so that `is_container` and `scalar_text` can read its members losslessly.

    Numbers are quoted to preserve their formatting. A quote after a word character can only close a string, so that
    pattern never matches inside one. Strings that start with a bracket or a tilde are then escaped with a leading
    tilde, so only actual arrays and objects start with a bracket.
    """
    numbers_quoted = regexp_replace(text, r'(\w"\s*:\s*)(-?[0-9][-+.0-9eE]*)', '$1"$2"')
    return regexp_replace(
        numbers_quoted, r'(?<!\\)"(?=[\[{~]|\\u00(?i:5b|7b|7e))', '"~'
    )


def is_container(value: Column) -> Column:
    """Check whether a value from disambiguated JSON is an array or an object."""
    return value.isNotNull() & value.rlike(r"\A[\[{]")


def scalar_text(value: Column) -> Column:
    """Return the original text of a value from disambiguated JSON, or null for an array or an object."""
    return when(~is_container(value), regexp_replace(value, r"\A~", ""))
