"""Strict parsing of loosely typed JSON.

Spark's parsers stop after the first value, so they accept `{} {}` or `{} junk`. To detect trailing
content, these functions wrap the text in an array, followed by its hash as a checksum. The checksum
is parsed as the second element only if the text is exactly one JSON value.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

STRING = "STRING"

# String representations of false, zero and empty containers.
_EMPTY_VALUES = ("false", "0", "0.0", "-0.0", "[]", "{}")
_DECIMAL_PATTERN = r"^(?:[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?|NaN)\z"
_INTEGER_PATTERN = r"^[+-]?\d+\z"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "misfit",
}

# Spark's parser rejects field names over 50,000 characters, numbers over 1,000 and strings over
# 20 million. These string and digit-sequence lengths stay within all three limits.
_SAFE_CHARS, _SAFE_DIGITS = 25_000, 320
_STRING_CHAR_PATTERN = r'(?:[^"\\\x00-\x1f]|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})'


@dataclass(frozen=True)
class JsonField:
    """A JSON field's VARIANT type name (null if the field is missing) and its value as a string."""

    kind: Column
    text: Column

    @classmethod
    def of(cls, value: Column) -> "JsonField":
        """Create a `JsonField` from a VARIANT value."""
        return cls(F.schema_of_variant(value), value.try_cast("string"))

    def is_string(self) -> Column:
        """Return whether the value is a JSON string, or null if the field is missing."""
        return self.kind == STRING

    def is_set(self) -> Column:
        """Return true unless the field is missing, null, false, zero or empty."""
        is_empty = F.when(self.is_string(), self.text == "").otherwise(
            self.text.isin(*_EMPTY_VALUES)
        )
        return self.text.isNotNull() & ~is_empty

    def as_string(self) -> Column:
        """Return the value if it is a string, otherwise null."""
        return F.when(self.is_string(), self.text)

    def as_double(self) -> Column:
        """Cast a number, decimal string or "NaN" to double; return null for other values."""
        is_numeric = ~self.is_string() | self.text.rlike(_DECIMAL_PATTERN)
        return F.when(is_numeric, self.text.try_cast("double"))

    def as_long(self) -> Column:
        """Cast a number (truncated toward zero) or an integer string to long.

        Return null for other values or on 64-bit overflow.
        """
        integer = self.text.try_cast("bigint")
        truncated = self.text.try_cast("decimal(38,18)").try_cast("bigint")
        return F.when(self.text.rlike(_INTEGER_PATTERN), integer).when(
            ~self.is_string(), truncated
        )


def parse_wrapped_struct(text: Column, fields_ddl: str) -> Column:
    """Parse a JSON object with the schema `fields_ddl`; extract the result with `unwrap_struct`."""
    checksum = F.xxhash64(text).cast("string")
    wrapped = F.concat(
        F.lit('{"both":['), text, F.lit(',{"seal":'), checksum, F.lit("}]}")
    )
    return F.from_json(
        wrapped,
        f"both array<struct<{fields_ddl}, seal long>>, misfit string",
        _STRICT_JSON_OPTIONS,
    )


def unwrap_struct(wrapped: Column, text: Column) -> Column:
    """Extract the object from a `parse_wrapped_struct` result.

    Return null unless the text is a single JSON object that matches the schema.
    """
    is_valid = wrapped["misfit"].isNull() & (
        F.get(wrapped["both"], 1)["seal"] == F.xxhash64(text)
    )
    return F.when(is_valid, F.get(wrapped["both"], 0))


def parse_wrapped_variant(text: Column, preserved_fields: Sequence[str] = ()) -> Column:
    """Parse JSON into a VARIANT with the value at `$[0]`; validate it with `is_valid_wrapped_json`.

    Strings and numbers that could exceed the parser's limits are truncated first, except strings in
    `preserved_fields`. Truncation does not affect the text's validity or any value's type.
    """
    checksum = F.xxhash64(text).cast("string")
    wrapped = F.concat(F.lit("["), text, F.lit(","), checksum, F.lit("]"))
    may_exceed_limits = (F.octet_length(text) > 2 * _SAFE_CHARS) | text.rlike(
        rf"\d{{{_SAFE_DIGITS}}}"
    )
    return F.try_parse_json(
        F.when(
            may_exceed_limits, _truncate_long_literals(wrapped, preserved_fields)
        ).otherwise(wrapped)
    )


def _truncate_long_literals(text: Column, preserved_fields: Sequence[str]) -> Column:
    string_pattern = f'"{_STRING_CHAR_PATTERN}*+"'
    name_pattern = "|".join(preserved_fields) or "(?!)"
    preserved_pattern = rf'("(?:{name_pattern})"\s*+:\s*+(?:{string_pattern}|\[(?:{string_pattern}|[^"\]])*+))'
    long_string_pattern = (
        f'("{_STRING_CHAR_PATTERN}{{0,{_SAFE_CHARS}}}+){_STRING_CHAR_PATTERN}*+("?)'
    )
    return F.regexp_replace(
        text,
        rf"{preserved_pattern}|{long_string_pattern}|(\d{{1,{_SAFE_DIGITS}}})\d*",
        "$1$2$3$4",
    )


def is_valid_wrapped_json(wrapped: Column, text: Column) -> Column:
    """Return whether the text passed to `parse_wrapped_variant` is exactly one strict JSON value."""
    return F.try_variant_get(wrapped, "$[1]", "bigint").eqNullSafe(F.xxhash64(text))


def json_type(value: Column) -> Column:
    """Return a VARIANT's JSON type: 'object', 'array', 'string', 'boolean', 'null' or 'number'."""
    # Detect objects first with a cast to avoid inferring the schema of an entire message list.
    is_object = F.try_variant_get(value, "$", "struct<any:boolean>").isNotNull()
    variant_type = F.schema_of_variant(value)
    return (
        F.when(is_object, "object")
        .when(variant_type == STRING, "string")
        .when(variant_type == "BOOLEAN", "boolean")
        .when(variant_type == "VOID", "null")
        .when(variant_type.startswith("ARRAY"), "array")
        .otherwise("number")
    )
