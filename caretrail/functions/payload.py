"""Extract typed fields from JSON payloads whose producers use inconsistent types.

A payload schema is a mapping from column names to fields::

    {"city": text("organization.city"), "score": number("forms[0].scores[0].score")}

A field is null when its path is missing, when the value does not match the field's type, or when
the payload is not valid JSON. Paths are case-sensitive.

The declared paths are merged into one ``from_json`` schema with string leaves, so each row is parsed
once and undeclared fields (personal data, long notes) are skipped. ``from_json`` is unreliable on a
schema mismatch, such as an unexpected string in an array of scores. Those few rows fall back to
level-by-level parsing, which is slower but nulls out only the mismatched value.

Spark's variant type is unsuitable: it normalizes ``2.0`` to ``2``, and corrupts accented characters on a
JVM whose default charset is not UTF-8.
"""

import re
import secrets
from collections.abc import Callable, Iterable
from dataclasses import dataclass, replace
from functools import lru_cache, reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    concat,
    from_json,
    get,
    inline,
    lit,
    regexp_extract_all,
    regexp_replace,
    struct,
    substr,
    substring,
    transform,
    when,
)

from caretrail.functions.casts import to_boolean, to_integer, to_number
from caretrail.functions.times import from_epoch_parts, from_epoch_seconds

# The schema used to parse a value: a string, an object (dict) or an array (list of one element schema).
JsonSchema = str | dict | list
_TEXT = "string"

# Randomized so that payload content cannot spoof the wrapper used for parsing.
_END_SENTINEL = f"_{secrets.token_hex(8)}"
_CORRUPT_RECORD_COLUMN = "_mismatch"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
}

# JSON grammar for string contents (without the quotes) and numbers.
_STRING = r'(?:[^"\\]++|\\.)*+'
_NUMBER = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+"

# Captures everything before the next string or number value (skipping keys), then the value itself.
_NEXT_VALUE = rf'\G((?:[^"\d-]++|"{_STRING}"\s*+:)*+)(?:"({_STRING})"|({_NUMBER}))'

# Matches the "=" marker on a scalar nested in an object or an array.
_NESTED_SCALAR_MARKER = rf'(?<=[:,\[]")=(?!{_STRING}":)'

# Leaf values that from_json may have re-serialized: objects, arrays and floating-point numbers.
_MAYBE_SERIALIZED = r'^(?:[{\[]|-?\d++\.\d++(?:E-?\d++)?\z|"-?Infinity"\z)'

# Negative zero is the only integer that from_json normalizes.
_NEGATIVE_ZERO = r"-0\s*+(?:[,}\]]|\z)"


@dataclass(frozen=True)
class _Node:
    """A parsed value and its JSON path within the payload."""

    value: Column
    shape: JsonSchema
    payload: Column
    path: tuple[str | Column, ...] = ("$",)

    def at(self, path: str) -> "_Node":
        return reduce(_Node._child, _parse_path(path), self)

    def each(self, extract: Callable[["_Node"], Column]) -> Column:
        array_node = self._parsed_as([_TEXT])
        return transform(
            array_node.value,
            lambda element, index: extract(
                array_node._below(
                    element, array_node.shape[0], "[", index.cast("string"), "]"
                )
            ),
        )

    def text(self) -> Column:
        """Return the scalar's original text. Only ambiguous leaves are re-extracted from the raw payload."""
        first_char = substring(self.value, 1, 1)
        may_be_scalar = ~first_char.rlike(r"[{\[]") | self.payload.contains(
            concat(lit('"'), first_char)
        )
        marked_value = call_function(
            "get_json_object", _mark_scalars(self.payload), self._json_path()
        )
        original_text = get(regexp_extract_all(marked_value, lit("(?s)^=(.*)")), 0)
        is_ambiguous = self.value.rlike(_MAYBE_SERIALIZED) | (
            (self.value == "0") & self.payload.rlike(_NEGATIVE_ZERO)
        )
        return when(~is_ambiguous, self.value).when(may_be_scalar, original_text)

    def json(self, bracket: str) -> Column:
        """Return the JSON string of an object or array that starts with the given bracket."""
        return when(
            self._opens_with(bracket),
            call_function("get_json_object", self.payload, self._json_path()),
        )

    def _child(self, segment: str | int) -> "_Node":
        if isinstance(segment, int):
            array_node = self._parsed_as([_TEXT])
            return array_node._below(
                get(array_node.value, segment), array_node.shape[0], f"[{segment}]"
            )
        object_node = self._parsed_as({segment: _TEXT})
        return object_node._below(
            object_node.value.getField(segment),
            object_node.shape[segment],
            f".{segment}",
        )

    def _below(self, value: Column, schema: JsonSchema, *path: str | Column) -> "_Node":
        return _Node(value, schema, self.payload, self.path + path)

    def _parsed_as(self, schema: JsonSchema) -> "_Node":
        """Parse a value that was left as a string because several fields read it with conflicting schemas."""
        if self.shape != _TEXT:
            return self
        json_text = when(
            self._opens_with("[" if isinstance(schema, list) else "{"), self.value
        )
        return replace(self, value=from_json(json_text, _to_ddl(schema)), shape=schema)

    def _opens_with(self, bracket: str) -> Column:
        return self.value.startswith(bracket) & self.text().isNull()

    def _json_path(self) -> Column:
        if all(isinstance(part, str) for part in self.path):
            return lit("".join(self.path))
        return concat(*map(lit, self.path))


@dataclass(frozen=True, eq=False)
class Field:
    """A path into a JSON column and the function that extracts its value. Built by the factories below."""

    path: str
    read: Callable[[_Node], Column]
    shape: JsonSchema = _TEXT
    column: str = "json_data"

    def of(self, column: str) -> "Field":
        """Return a copy of this field that reads from another JSON column."""
        return replace(self, column=column)

    def under(self, node: _Node) -> Column:
        """Extract the field's value, resolving its path relative to ``node``."""
        return self.read(node.at(self.path))


def text(path: str) -> Field:
    """Extract the original text of the scalar at ``path``; null for an object or an array."""
    return Field(path, _Node.text)


def keyword(path: str) -> Field:
    """Extract a string that is only compared against known values.

    Cheaper than ``text``: objects and arrays, which never match a keyword, are left as JSON strings.
    """
    return Field(path, lambda node: node.value)


def integer(path: str) -> Field:
    """Extract a 64-bit integer from a JSON number or string."""
    return Field(path, lambda node: to_integer(node.value))


def number(path: str) -> Field:
    """Extract a finite double from a JSON number or string."""
    return Field(path, lambda node: to_number(node.value))


def boolean(path: str) -> Field:
    """Extract ``true`` or ``false`` from a JSON boolean or a case-insensitive string."""
    return Field(path, lambda node: to_boolean(node.value))


def time(path: str) -> Field:
    """Extract a timestamp from an object with epoch ``_seconds``."""
    return Field(
        f"{path}._seconds",
        lambda node: _bind(to_integer(node.value), from_epoch_seconds),
    )


def precise_time(path: str) -> Field:
    """Like ``time``, but with microsecond precision and support for the ``seconds`` and ``nanos`` aliases."""

    def extract_timestamp(node: _Node) -> Column:
        def coalesce_fields(*names: str) -> Column:
            return coalesce(*(to_integer(node.at(name).value) for name in names))

        return from_epoch_parts(
            coalesce_fields("_seconds", "seconds"),
            coalesce_fields("_nanoseconds", "nanos"),
        )

    return Field(
        path,
        extract_timestamp,
        dict.fromkeys(("_seconds", "seconds", "_nanoseconds", "nanos"), _TEXT),
    )


def json_object(path: str) -> Field:
    """Extract the object at ``path`` as a JSON string."""
    return Field(path, lambda node: node.json("{"))


def json_array(path: str) -> Field:
    """Extract the array at ``path`` as a JSON string."""
    return Field(path, lambda node: node.json("["))


def present(path: str) -> Field:
    """Check whether ``path`` exists and is not JSON null; never null."""
    return Field(path, lambda node: node.value.isNotNull())


def is_object(path: str = "") -> Field:
    """Check whether the value at ``path`` (the payload root by default) is an object; never null."""
    return Field(path, lambda node: node._parsed_as({}).value.isNotNull(), {})


def member(path: str, field: Field) -> Field:
    """Extract ``field`` from a value that is an object in some payloads and a scalar in many others.

    A plain path gives the same result, but every scalar would trigger the slow fallback parser.
    """
    return Field(path, field.under)


def struct_array(path: str, /, **fields: Field) -> Field:
    """Extract the array at ``path`` as structs of ``fields``; non-object elements yield all-null structs."""

    def to_struct(element: _Node) -> Column:
        return struct(
            *(field.under(element).alias(name) for name, field in fields.items())
        )

    return Field(
        path, lambda node: node.each(to_struct), [_build_schema(fields.values())]
    )


FIELD_TYPES = {
    factory.__name__: factory
    for factory in (
        text,
        integer,
        number,
        boolean,
        time,
        precise_time,
        json_object,
        json_array,
        present,
        is_object,
    )
}


def first_match(
    elements: Column | str, key_field: str, target: Column | str, value_field: str
) -> Column:
    """Return ``value_field`` of the first struct whose ``key_field`` equals ``target``, ignoring later matches."""
    return get(F.filter(elements, lambda element: element[key_field] == target), 0)[
        value_field
    ]


@lru_cache(maxsize=128)
def payload_columns(fields: tuple[tuple[str, Field], ...]) -> Column:
    """Build a Spark generator expression that emits exactly one row, with one column per named field.

    Catalyst does not push predicates through a generator, so downstream filters cannot re-parse the JSON.
    """
    schemas = {
        column: _merge(
            _build_schema(field for _, field in fields if field.column == column),
            {_END_SENTINEL: _TEXT},
        )
        for column in dict.fromkeys(field.column for _, field in fields)
    }

    def extract_fields(parsed: Column) -> Column:
        roots = {
            column: _Node(parsed[column], schema, col(column))
            for column, schema in schemas.items()
        }
        return struct(
            *(field.under(roots[field.column]).alias(name) for name, field in fields)
        )

    return inline(transform(array(_parse_json_columns(schemas)), extract_fields))


def _parse_json_columns(schemas: dict[str, JsonSchema]) -> Column:
    """Parse each JSON column with its schema into a field of one struct; invalid JSON yields a null field."""

    def parse_wrapper(
        json_text: Column, column_schemas: dict[str, JsonSchema]
    ) -> Column:
        wrapper_schema = {
            column + _END_SENTINEL: [schema]
            for column, schema in column_schemas.items()
        }
        return from_json(
            json_text,
            _to_ddl({**wrapper_schema, _CORRUPT_RECORD_COLUMN: _TEXT}),
            _STRICT_JSON_OPTIONS,
        )

    def is_valid(row: Column, column: str, schema: JsonSchema) -> Column:
        second_element = get(row[column + _END_SENTINEL], 1)
        sentinel = second_element if schema == _TEXT else second_element[_END_SENTINEL]
        return row[_CORRUPT_RECORD_COLUMN].isNull() & sentinel.endswith(
            column + _END_SENTINEL
        )

    def parse_fallback(column: str) -> Column:
        def extract_value(row: Column) -> Column:
            return when(
                is_valid(row, column, _TEXT),
                _parse_by_level(get(row[column + _END_SENTINEL], 0), schemas[column]),
            )

        # A string schema accepts any value, so a corrupt record here can only mean a syntax error.
        return _bind(
            parse_wrapper(
                _mark_scalars(_wrap_json_columns({column: _TEXT})), {column: _TEXT}
            ),
            extract_value,
        )

    def unwrap_with_fallback(row: Column) -> Column:
        return struct(
            *(
                when(is_valid(row, name, schema), get(row[name + _END_SENTINEL], 0))
                .otherwise(parse_fallback(name))
                .alias(name)
                for name, schema in schemas.items()
            )
        )

    return _bind(
        parse_wrapper(_wrap_json_columns(schemas), schemas), unwrap_with_fallback
    )


def _parse_by_level(marked_json: Column, schema: JsonSchema) -> Column:
    """Recursively parse valid JSON with marked scalars. Values that do not match ``schema`` become null."""
    if isinstance(schema, list):
        elements = from_json(
            when(marked_json.startswith("["), marked_json), _to_ddl([_TEXT])
        )
        return transform(elements, lambda element: _parse_by_level(element, schema[0]))
    if isinstance(schema, dict):

        def parse_fields(row: Column) -> Column:
            return when(
                row.isNotNull(),
                struct(
                    *(
                        _parse_by_level(row[key], schema[key]).alias(key)
                        for key in schema
                    )
                ),
            )

        return _bind(
            from_json(
                when(marked_json.startswith("{"), marked_json),
                _to_ddl(dict.fromkeys(schema, _TEXT)),
            ),
            parse_fields,
        )
    scalar = when(marked_json.startswith("="), substr(marked_json, lit(2)))
    return scalar.otherwise(regexp_replace(marked_json, _NESTED_SCALAR_MARKER, ""))


def _wrap_json_columns(schemas: dict[str, JsonSchema]) -> Column:
    """Wrap the JSON columns in one object for a single parse, with a ``[payload, sentinel]`` array per column.

    Spark's parsers ignore trailing content after the first value. The sentinel is the second element only if
    the payload is exactly one valid value. A payload that closes its array early cannot forge a sentinel or key.
    """
    parts = []
    for column, schema in schemas.items():
        sentinel = (
            f'"{column}{_END_SENTINEL}"'
            if schema == _TEXT
            else f'{{"{_END_SENTINEL}":"{column}{_END_SENTINEL}"}}'
        )
        prefix = "," if parts else "{"
        parts += [
            lit(f'{prefix}"{column}{_END_SENTINEL}":['),
            coalesce(column, lit("null")),
            lit(f",{sentinel}]"),
        ]
    return concat(*parts, lit("}"))


def _mark_scalars(json_text: Column) -> Column:
    """Rewrite every string and number value as a string prefixed with ``=``.

    This preserves each value's original text and distinguishes it from a serialized object or array.
    """
    return regexp_replace(json_text, _NEXT_VALUE, '$1"=$2$3"')


def _bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once even if it is referenced multiple times."""
    return get(transform(array(value), func), 0)


def _parse_path(path: str) -> list[str | int]:
    return [
        int(index) if index else key
        for key, index in re.findall(r"([^.\[\]]+)|\[(\d+)\]", path)
    ]


def _build_schema(fields: Iterable[Field]) -> JsonSchema:
    def nest_schema(schema: JsonSchema, segment: str | int) -> JsonSchema:
        return [schema] if isinstance(segment, int) else {segment: schema}

    return reduce(
        _merge,
        (
            reduce(nest_schema, reversed(_parse_path(field.path)), field.shape)
            for field in fields
        ),
    )


def _merge(left: JsonSchema, right: JsonSchema) -> JsonSchema:
    """Merge two schemas, falling back to string if their types conflict or keys differ only in case."""
    if isinstance(left, list) and isinstance(right, list):
        return [_merge(left[0], right[0])]
    if isinstance(left, dict) and isinstance(right, dict):
        merged = left | {
            key: _merge(left[key], schema) if key in left else schema
            for key, schema in right.items()
        }
        if len({key.lower() for key in merged}) == len(merged):
            return merged
    return _TEXT


def _to_ddl(schema: JsonSchema) -> str:
    if isinstance(schema, list):
        return f"array<{_to_ddl(schema[0])}>"
    if isinstance(schema, dict):
        field_ddls = (
            f"`{key.replace('`', '``')}`: {_to_ddl(field_schema)}"
            for key, field_schema in schema.items()
        )
        return f"struct<{', '.join(field_ddls)}>"
    return schema
