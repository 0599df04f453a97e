"""Tests for parsing typed fields from JSON. All malformed payloads are synthetic."""

import json

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from caretrail.functions import payload
from caretrail.operators.flatten import flatten_documents, with_fields
from caretrail.sources.payloads import USER
from caretrail.sources.tables import create_literal_df
from tests.support import at, collect_by_key


def read(spark, field, payloads, **extra_fields) -> list:
    df = create_literal_df(
        spark, enumerate(payloads), "position long, json_data string"
    )
    return list(
        collect_by_key(
            flatten_documents(df, {"value": field, **extra_fields}), "position", "value"
        ).values()
    )


def read_values(spark, field_factory, cases: dict) -> dict:
    """Parse each JSON value in payloads with and without a schema mismatch, asserting that the results agree."""
    conforming = [f'{{"a": {value}, "b": {{}}}}' for value in cases]
    mismatched = [f'{{"b": "no object", "a": {value}}}' for value in cases]
    values = read(
        spark, field_factory("a"), conforming + mismatched, other=payload.text("b.c")
    )
    assert values[: len(cases)] == values[len(cases) :]
    return dict(zip(cases, values, strict=False))


def test_text_preserves_scalar_formatting(spark):
    numbers = [
        "7",
        "0",
        "-0",
        "2.0",
        "1.50",
        "1e2",
        "-1.5E-9",
        "12345678.5",
        "1e999",
        "1" * 45,
    ]
    cases = {number: number for number in numbers} | {
        "true": "true",
        '" padded "': " padded ",
        '"São \\u00e9"': "São é",
        '"[não\\n]"': "[não\n]",
        '"=1+1"': "=1+1",
        '"{not an object"': "{not an object",
        '"[1]"': "[1]",
        r'"{\"b\": 1.50}"': '{"b": 1.50}',
        '"1.50"': "1.50",
        "null": None,
        "{}": None,
        '["[x"]': None,
    }
    assert read_values(spark, payload.text, cases) == cases


def test_parses_integers(spark):
    cases = {
        "2": 2,
        '"02"': 2,
        '"\\t+3\\u00a0"': 3,
        '"-0"': 0,
        str(2**63 - 1): 2**63 - 1,
        str(2**63): None,
    }
    cases |= dict.fromkeys(
        ["2.0", '"2.0"', "1e2", '"x"', '""', "true", "[1]", '"٣"', '"1 2"']
    )
    assert read_values(spark, payload.integer, cases) == cases


def test_parses_numbers(spark):
    cases = {
        "0": 0.0,
        "4.5": 4.5,
        '" 12 "': 12.0,
        '"1e1"': 10.0,
        '".5"': 0.5,
        '"-3."': -3.0,
    }
    cases |= dict.fromkeys(
        [
            '"NaN"',
            '"Infinity"',
            '"7d"',
            '"12,5"',
            '"0x10"',
            "1e999",
            '"1e999"',
            '{"total": 8}',
            "true",
        ]
    )
    assert read_values(spark, payload.number, cases) == cases


def test_parses_booleans(spark):
    cases = {"true": True, '"TRUE"': True, '"False"': False} | dict.fromkeys(
        ['" true"', '"yes"', "1", "null"]
    )
    assert read_values(spark, payload.boolean, cases) == cases


def test_parses_timestamps(spark):
    cases = {
        '{"_seconds": 0}': at("1970-01-01"),
        '{"_seconds": "-1", "_nanoseconds": 5000}': at("1969-12-31T23:59:59"),
        '{"_seconds": -62135596800}': at("0001-01-01"),
        '{"_seconds": 253402300799}': at("9999-12-31T23:59:59"),
    }
    cases |= dict.fromkeys(
        [
            '{"_seconds": 253402300800}',
            '{"seconds": 1}',
            '{"_seconds": 1.0}',
            '"2026-01-01"',
            "5",
        ]
    )
    assert read_values(spark, payload.time, cases) == cases


def test_parses_timestamps_with_microsecond_precision(spark):
    cases = {
        '{"_seconds": 1, "_nanoseconds": 1999}': at("1970-01-01T00:00:01.000001"),
        '{"_seconds": "x", "seconds": 2, "nanos": "500000000"}': at(
            "1970-01-01T00:00:02.5"
        ),
        '{"seconds": 3}': at("1970-01-01T00:00:03"),
        '{"_seconds": 9223372036854775807, "seconds": 3}': None,
        '{"nanos": 3}': None,
    }
    assert read_values(spark, payload.precise_time, cases) == cases


def test_invalid_json_yields_null_fields(spark):
    malformed = [
        '{"a": 1',
        '{"a": 1} x',
        '{"a": 1}}',
        '{"a": 1}{"a": 2}',
        "{'a': 1}",
        '{"a": 1,}',
        '{"a": 1, "b": NaN}',
    ]
    malformed += [
        '{"a": 1, "b": {x}}',
        '{"a": 1, "b": 01}',
        '[{"a": 1}]',
        '"a"',
        "",
        None,
    ]
    assert read(spark, payload.text("a"), malformed) == [None] * len(malformed)
    assert read(spark, payload.is_object(), [*malformed, " {}\n"]) == [False] * len(
        malformed
    ) + [True]


def test_invalid_array_element_does_not_affect_other_elements(spark):
    field = payload.struct_array(
        "scores", type=payload.text("type"), score=payload.number("score")
    )
    document = '{"scores": ["pending", null, [1], "{\\"type\\": \\"PHQ\\"}", {"type": "GAD", "score": "9"}]}'
    null_fields = {"type": None, "score": None}
    assert read(spark, field, [document, '{"scores": {}}']) == [
        [null_fields] * 4 + [{"type": "GAD", "score": 9.0}],
        None,
    ]


def test_same_field_can_be_read_as_scalar_object_or_array(spark):
    fields = {
        "whole": ("a", "text"),
        "member": ("a.b", "text"),
        "upper": ("a.B", "integer"),
        "element": ("a[1]", "number"),
    }
    payloads = ['{"a": "{\\"b\\": 1}"}', '{"a": {"b": "x", "B": 2}}', '{"a": [0, "7"]}']
    df = flatten_documents(
        create_literal_df(
            spark, enumerate(payloads), "position long, json_data string"
        ),
        fields,
    )
    assert list(collect_by_key(df, "position", *fields).values()) == [
        ('{"b": 1}', None, None, None),
        (None, "x", 2, None),
        (None, None, None, 7.0),
    ]


def test_malformed_column_does_not_affect_other_columns(spark):
    df = create_literal_df(
        spark,
        [(1, '{"a": "cut', '{"a": "kept"}')],
        "position long, json_data string, path_params string",
    )
    fields = {"own": payload.text("a"), "parent": payload.text("a").of("path_params")}
    assert collect_by_key(flatten_documents(df, fields), "position", *fields) == {
        1: (None, "kept")
    }


def test_trailing_text_invalidates_payload_without_affecting_other_columns(spark):
    # Synthetic payloads that attempt to inject content into the enclosing JSON.
    suffixes = [
        ',"z":{}',
        ',"path_params":{"a":"other"}',
        '],"path_params":[{"a":"other"}',
    ]
    suffixes += [",{}", "]", "}", '],"z":["', " x"]
    cases = [
        (i, '{"a":"x"}' + suffix, '{"a":"kept"}') for i, suffix in enumerate(suffixes)
    ]
    df = create_literal_df(
        spark, cases, "position long, json_data string, path_params string"
    )
    fields = {
        "own": payload.text("a"),
        "readable": payload.is_object(),
        "parent": payload.text("a").of("path_params"),
    }
    assert set(
        collect_by_key(flatten_documents(df, fields), "position", *fields).values()
    ) == {(None, False, "kept")}


JSON_SUFFIXES = st.lists(st.sampled_from([*',:[]{}" 1', '"a"', '"json_data"'])).map(
    "".join
)


@settings(
    max_examples=5,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(st.lists(JSON_SUFFIXES, min_size=100, max_size=150))
def test_only_whitespace_is_allowed_after_payload(spark, suffixes):
    actual = read(
        spark, payload.text("a"), ['{"a": "x"}' + suffix for suffix in suffixes]
    )
    assert actual == [None if suffix.strip() else "x" for suffix in suffixes]


def test_parses_field_after_very_long_string(spark):
    note = 'a \\"quoted\\" 1.5, ' * 20_000
    documents = [
        f'{{"note": "{note}", "a": 1.50, "b": {value}}}' for value in ("{}", "3")
    ]
    assert read(spark, payload.text("a"), documents, other=payload.text("b.c")) == [
        "1.50",
        "1.50",
    ]


def test_undeclared_field_raises_key_error(spark):
    with pytest.raises(KeyError, match="shoe_size"):
        with_fields(
            create_literal_df(spark, [], "json_data string"), USER, "city", "shoe_size"
        )


SCALARS = st.one_of(
    st.none(),
    st.booleans(),
    st.integers(),
    st.floats(allow_nan=False, allow_infinity=False),
    st.text('ab{}[]"\\:,. 10eé=\n', max_size=6),
)
VALUES = st.recursive(
    SCALARS,
    lambda children: st.lists(children, max_size=3)
    | st.dictionaries(st.sampled_from("abA"), children),
)
PATHS = st.lists(st.sampled_from(["a", "b", "A", 0, 1]), max_size=2).map(
    lambda keys: ("a", *keys)
)


@settings(
    max_examples=12,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(
    st.lists(VALUES, min_size=30, max_size=40), st.lists(PATHS, min_size=1, max_size=3)
)
def test_text_matches_stdlib_json(spark, values, paths):
    def get_expected_text(value, keys):
        for key in keys:
            exists = (
                isinstance(value, list)
                and key in range(len(value))
                or isinstance(value, dict)
                and key in value
            )
            value = value[key] if exists else None
        return (
            None
            if value is None or isinstance(value, list | dict)
            else value if isinstance(value, str) else json.dumps(value)
        )

    json_paths = [
        "".join(f"[{key}]" if isinstance(key, int) else f".{key}" for key in keys)
        for keys in paths
    ]
    extra_fields = {
        f"other_{i}": payload.text(path) for i, path in enumerate(json_paths[1:])
    }
    actual = read(
        spark,
        payload.text(json_paths[0]),
        [json.dumps({"a": value}) for value in values],
        **extra_fields,
    )
    assert actual == [get_expected_text({"a": value}, paths[0]) for value in values]
