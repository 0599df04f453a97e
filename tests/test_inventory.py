"""Test payload schema discovery. Some payloads are deliberately malformed."""

from pyspark.sql.functions import lit

from caretrail.operators import inventory
from caretrail.plans.raw.queries import payload_schema_inventory
from tests.support import again, at, document, collect_sorted_rows, write_source


def test_inventory_reports_types_coverage_and_time_range_per_json_path(spark, tmp_path):
    original_user = document(
        "users/a",
        '{"n": 1, "n": "1", "f": [{"s": [1.5, null, 2]}, []], "\\u00e9": "{\\"x\\": 1}"}',
    )
    updated_user = document(
        "users/a", '{"n": 1e999, "N": true, "a.b": {}, "a": {"b": {}}}', "2026-04-03"
    )
    invalid_payloads = ['{"n": 1', '{"n": 1} x', '{"n": NaN}', "[1]", "", None]
    changelog = [
        original_user | {"json_data": '{"lost": 1}'},
        updated_user,
        updated_user,
        again(updated_user, "2026-04-09") | {"operation": "DELETE"},
    ]
    changelog += [
        document("users/b", {"n": "x"}, "2026-04-02"),
        document("users/b", {}),
    ]
    changelog += [document("users/c", payload) for payload in invalid_payloads]
    notification = document("notifications/m", {"n": 0})
    source = write_source(
        tmp_path,
        users_raw_latest=[original_user],
        users_raw_changelog=changelog,
        notifications_raw_changelog=[notification],
    )
    day1, day2, day3 = (at(f"2026-04-0{day}") for day in (1, 2, 3))
    assert collect_sorted_rows(payload_schema_inventory(spark, source)) == [
        ("notifications", "$.n", "NUMBER", 1, 1, 1, day1, day1, 100),
        ("users", "$.N", "BOOLEAN", 1, 1, 1, day3, day3, 25),
        ("users", "$.a", "OBJECT", 1, 1, 1, day3, day3, 25),
        ("users", "$.a.b", "OBJECT", 2, 1, 1, day3, day3, 25),
        ("users", "$.f", "ARRAY", 1, 1, 1, day1, day1, 25),
        ("users", "$.f[]", "ARRAY", 1, 1, 1, day1, day1, 25),
        ("users", "$.f[]", "OBJECT", 1, 1, 1, day1, day1, 25),
        ("users", "$.f[].s", "ARRAY", 1, 1, 1, day1, day1, 25),
        ("users", "$.f[].s[]", "NULL", 1, 1, 1, day1, day1, 25),
        ("users", "$.f[].s[]", "NUMBER", 2, 1, 1, day1, day1, 25),
        ("users", "$.n", "NUMBER", 1, 1, 1, day3, day3, 25),
        ("users", "$.n", "STRING", 2, 2, 2, day1, day2, 50),
        ("users", "$.é", "STRING", 1, 1, 1, day1, day1, 25),
    ]


def test_shapes_are_counted_in_chunks_without_aggregating_on_json_path(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(inventory, "SHAPES_PER_PIECE", 2)
    plans, original_stage = {}, inventory.stage

    def capture_plan_and_stage(df, purpose: str):
        plans[purpose] = df._jdf.queryExecution().optimizedPlan().toString()
        return original_stage(df, purpose)

    monkeypatch.setattr(inventory, "stage", capture_plan_and_stage)
    changelog = [document("users/busy", {"n": [0] * size}) for size in range(7)]
    changelog += [
        document("users/x", payload, document_name=None)
        for payload in ({"n": []}, {"": None}, {}, None)
    ]
    changelog += [document("users/undated", {"n": [1]}, changed_at=None, event_id=None)]
    fields = payload_schema_inventory(
        spark, write_source(tmp_path, users_raw_changelog=changelog + changelog)
    )
    assert collect_sorted_rows(
        fields, "json_path", "occurrences", "versions", "documents"
    ) == [
        ("$.", 1, 1, 1),
        ("$.n", 9, 9, 3),
        ("$.n[]", 22, 7, 2),
    ]
    assert not [
        node
        for node in plans["fields"].splitlines()
        if "Aggregate" in node and "json_path" in node
    ]


def test_field_id_hash_collisions_do_not_merge_fields(spark, tmp_path, monkeypatch):
    original_field_id = inventory._field_id
    monkeypatch.setattr(
        inventory,
        "_field_id",
        lambda seed, *args: original_field_id(seed, *args) if seed else lit(0),
    )
    source = write_source(
        tmp_path, users_raw_latest=[document("users/a", {"a": 1, "b": 2})]
    )
    assert collect_sorted_rows(
        payload_schema_inventory(spark, source), "json_path", "occurrences"
    ) == [("$.a", 1), ("$.b", 1)]


def test_malformed_payloads_are_isolated_and_unpaired_surrogate_keys_are_merged(
    spark, tmp_path
):
    payloads = [
        '{"a": {"b"',
        '\ufeff{"a": 1}',
        '{"a": Infinity}',
        None,
        "",
        ' {"\\ud800": 1, "\\udc00": 2, "?": 3}\n',
    ]
    source = write_source(
        tmp_path,
        users_raw_changelog=[document("users/a", payload) for payload in payloads],
    )
    assert collect_sorted_rows(
        payload_schema_inventory(spark, source), "json_path", "occurrences", "versions"
    ) == [("$.?", 3, 1)]


def test_empty_input_returns_empty_inventory(spark, empty):
    assert payload_schema_inventory(spark, empty).isEmpty()
