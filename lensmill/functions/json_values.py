"""Strictly typed JSON parsing.

By default ``from_json`` is too permissive to validate messages: it coerces the number 442 to the lab id
"442", accepts single quotes and ignores trailing content. These helpers require the input to be exactly
one standard JSON value, and return null for any field whose JSON type does not match.

VARIANT is used for some type checks but never to extract text: Spark decodes VARIANT strings with the
JVM's default charset, which corrupts non-ASCII characters when that charset isn't UTF-8.

``parse_json_object`` is the fast path for messages with a known schema. ``Json`` handles arbitrary values.
"""

from __future__ import annotations

import secrets
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_position,
    btrim,
    coalesce,
    concat,
    exists,
    from_json,
    get,
    lit,
    map_entries,
    regexp_replace,
    reverse,
    schema_of_variant,
    size,
    struct,
    substr,
    transform,
    when,
)

from lensmill.functions.binding import let
from lensmill.functions.times import parse_epoch_ms, iso_to_ms

# The input is wrapped in an array and followed by a sentinel, which parses as the second element only if
# the input is exactly one value. The array and sentinel keys are generated randomly per process and never
# persisted, so producers cannot spoof them or collide with them by accident.
_VALUES_FIELD = f"v{secrets.token_hex(8)}"
_END_SENTINEL = f"e{secrets.token_hex(8)}"

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

_STRING_LITERAL = r'"((?:[^"\\]++|\\.)*+)"'
_STRING_TAG = "'"


def parse_json_object(text: Column, **fields: str) -> Column:
    """Parse a JSON object into a struct of ``fields`` (name to SQL type). Return null for any other input.

    A type mismatch nulls only the affected field. For duplicate keys, the last value is used.
    Valid input is parsed once; it is reparsed only after a parse error or when a string's type is ambiguous.
    """

    def validate(parsed: Column) -> Column:
        record, sentinel = (get(parsed[_VALUES_FIELD], i) for i in range(2))
        # "fault" is set by syntax errors and type mismatches. Reparsing with no fields detects only syntax errors.
        is_valid_json = (
            parsed["fault"].isNull()
            | _parse_with_sentinel(text, _schema_with_sentinel({}))["fault"].isNull()
        )
        values = (
            (
                when(_is_quoted(text, name), record[name])
                if sql_type == "string"
                else record[name]
            )
            for name, sql_type in fields.items()
        )
        return when(
            record.isNotNull() & sentinel[_END_SENTINEL].isNotNull() & is_valid_json,
            struct(*(value.alias(name) for name, value in zip(fields, values))),
        )

    return let(_parse_with_sentinel(text, _schema_with_sentinel(fields)), validate)


def parse_single_value(text: Column, *, lenient: bool = False) -> Column:
    """Parse exactly one JSON value, returning strings unquoted and other values as JSON; null for invalid input.

    ``lenient`` also accepts single quotes and unquoted NaN and Infinity.
    """
    values = _parse_with_sentinel(
        text, "string", {} if lenient else _STRICT_JSON_OPTIONS
    )
    return let(
        values,
        lambda parsed: when(
            parsed["fault"].isNull()
            & (get(parsed[_VALUES_FIELD], 1) == f'{{"{_END_SENTINEL}":0}}'),
            get(parsed[_VALUES_FIELD], 0),
        ),
    )


def variant_epoch_ms(value: Column) -> Column:
    """Convert a VARIANT integer, digit string or ISO-8601 string to epoch milliseconds. All are plain ASCII."""
    text = when(_scalar_variant_type(value) == "STRING", value.try_cast("string"))
    integer = when(_scalar_variant_type(value) == "BIGINT", value.try_cast("bigint"))
    return coalesce(integer, iso_to_ms(text), parse_epoch_ms(text))


@dataclass(frozen=True, eq=False)
class Json:
    """A JSON value stored as text, with every string (including keys) prefixed by a type tag.

    ``from_json`` unquotes strings and returns other values as is, so the tag is needed to distinguish
    "7" from 7. Unlike VARIANT, this supports objects with duplicate keys; the last value is used.
    """

    text: Column

    @classmethod
    def parse(cls, text: Column) -> Json:
        """Parse exactly one standard JSON value. Any other input yields a null value."""
        return cls(
            parse_single_value(
                regexp_replace(text, _STRING_LITERAL, f'"{_STRING_TAG}$1"')
            )
        )

    def json_type(self) -> Column:
        """Return the JSON type name: object, array, string, boolean, number or null."""
        type_expr = when(self.text.isNull(), "null").when(
            self.text.isin("true", "false"), "boolean"
        )
        for prefix, type_name in (
            ("{", "object"),
            ("[", "array"),
            (_STRING_TAG, "string"),
        ):
            type_expr = type_expr.when(self.text.startswith(prefix), type_name)
        return type_expr.otherwise("number")

    def is_object(self) -> Column:
        return self.text.startswith("{")

    def elements(self) -> Column:
        """Return the array elements as tagged text, or null if the value is not an array."""
        return when(self.text.startswith("["), from_json(self.text, "array<string>"))

    def fields(self, *names: str) -> Column:
        """Return the named fields as a struct of tagged text, or null if the value is not an object."""
        tagged_schema = ", ".join(f"`{_STRING_TAG}{name}` string" for name in names)
        output_fields = ", ".join(f"`{name}`: string" for name in names)
        return when(
            self.is_object(),
            from_json(self.text, tagged_schema).cast(f"struct<{output_fields}>"),
        )

    def members(self) -> Column:
        """Return all object members as an array of (``key``, ``text``) structs, keeping the last value per key."""

        def to_member(entry: Column) -> Column:
            return struct(
                substr(entry["key"], lit(2)).alias("key"), entry["value"].alias("text")
            )

        def deduplicate_keys(entries: Column) -> Column:
            keys = entries["key"]
            deduplicated = transform(
                array_distinct(keys), lambda key: entries[array_position(keys, key) - 1]
            )
            return when(
                size(array_distinct(keys)) < size(keys), deduplicated
            ).otherwise(entries)

        reversed_entries = reverse(
            map_entries(from_json(self.text, "map<string, string>"))
        )
        return transform(let(reversed_entries, deduplicate_keys), to_member)

    def string(self) -> Column:
        """Return a string value, unescaped and untrimmed, or null for other types."""
        return when(self.text.startswith(_STRING_TAG), substr(self.text, lit(2)))

    def number(self) -> Column:
        """Return a number as a double. Quotes are trimmed because the parser emits a quoted "Infinity" on overflow."""
        return btrim(self.text, lit('"')).try_cast("double")

    def integer(self, sql_type: str = "bigint") -> Column:
        """Cast an integer literal (no fraction or exponent) to ``sql_type``; null for other values or on overflow."""
        return when(self.text.rlike(r"^-?[0-9]+\z"), self.text.try_cast(sql_type))

    def epoch_ms(self) -> Column:
        """Convert an integer, digit string or ISO-8601 string to epoch milliseconds."""
        return coalesce(
            self.integer(), iso_to_ms(self.string()), parse_epoch_ms(self.string())
        )


def _is_quoted(text: Column, name: str) -> Column:
    """Check whether a field present in the object is a JSON string.

    The type is unambiguous if every occurrence of the key has a quoted value and no Unicode escape could
    encode the same key. Otherwise the field is reparsed as a VARIANT, which preserves its type.
    """
    is_ambiguous = text.rlike(rf'"{name}"\s*:\s*[^"\s]') | (
        text.contains("\\u00") & text.rlike(r"\\u00[3-7]")
    )
    reparsed = _parse_with_sentinel(text, _schema_with_sentinel({name: "variant"}))[
        _VALUES_FIELD
    ]
    return ~is_ambiguous | exists(
        reparsed, lambda value: _scalar_variant_type(value[name]) == "STRING"
    )


def _scalar_variant_type(value: Column) -> Column:
    """Return a VARIANT's type for scalars only, since deeply nested values would overflow the executor's stack."""
    is_scalar = (
        value.try_cast("struct<_: int>").isNull()
        & value.try_cast("array<variant>").isNull()
    )
    return when(is_scalar, schema_of_variant(value))


def _schema_with_sentinel(fields: Mapping[str, str]) -> str:
    fields_ddl = ", ".join(
        f"`{name}` {sql_type}"
        for name, sql_type in {**fields, _END_SENTINEL: "int"}.items()
    )
    return f"struct<{fields_ddl}>"


def _parse_with_sentinel(
    text: Column, element_type: str, options: Mapping[str, str] = _STRICT_JSON_OPTIONS
) -> Column:
    """Parse the input and the sentinel as an array of ``element_type``, capturing corrupt records in ``fault``."""
    wrapped_json = concat(
        lit(f'{{"{_VALUES_FIELD}":['), text, lit(f',{{"{_END_SENTINEL}":0}}]}}')
    )
    schema = f"{_VALUES_FIELD} array<{element_type}>, fault string"
    return from_json(
        wrapped_json, schema, {**options, "columnNameOfCorruptRecord": "fault"}
    )
