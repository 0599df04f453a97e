"""Test helpers for building synthetic documents and source directories and comparing results."""

import json
import math
from contextlib import contextmanager
from datetime import UTC, datetime
from functools import cache
from itertools import count
from pathlib import Path
from threading import Lock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from caretrail.operators.layer import PARSERS, CuratedLayer
from caretrail.plans import crosscheck
from caretrail.session import build_session
from caretrail.sources.documents import (
    ENVELOPE_SCHEMA,
    LOGGED_COLLECTIONS,
    STORED_COLLECTIONS,
)
from caretrail.sources.tables import SNAPSHOT
from caretrail.sources.workspace import materialize

ROOT = "db/documents"

_ENVELOPE_ARROW_SCHEMA = to_arrow_schema(ENVELOPE_SCHEMA)
SCHEMAS = {
    **{f"{name}_raw_latest": _ENVELOPE_ARROW_SCHEMA for name in STORED_COLLECTIONS},
    **{f"{name}_raw_changelog": _ENVELOPE_ARROW_SCHEMA for name in LOGGED_COLLECTIONS},
    "journeys_raw_latest": _ENVELOPE_ARROW_SCHEMA.remove(
        _ENVELOPE_ARROW_SCHEMA.get_field_index("path_params")
    ),
    "flat_snapshot": to_arrow_schema(SNAPSHOT),
    "unit_population": pa.schema(
        {"health_unit_key": pa.string(), "target_population": pa.int64()}
    ),
    "cfg_eligibility_rules": pa.schema(
        {
            "rule_version": pa.string(),
            "valid_from": pa.timestamp("us", "UTC"),
            "phq_cutoff": pa.float64(),
            "gad_cutoff": pa.float64(),
        }
    ),
    "cfg_worsening_rules": pa.schema(
        {
            "rule_id": pa.int64(),
            "instrument": pa.string(),
            "compared_with": pa.string(),
            "min_increase": pa.float64(),
            "alert_priority": pa.string(),
            "is_active": pa.bool_(),
        }
    ),
    "flow_attempts": pa.schema(
        {
            "attempt_id": pa.int64(),
            "user_id": pa.string(),
            "template_id": pa.int64(),
            "opened_at": pa.timestamp("us", "UTC"),
        }
    ),
    "flow_responses": pa.schema(
        {
            **dict.fromkeys(("response_id", "attempt_id", "item_id"), pa.int64()),
            "responded_at": pa.timestamp("us", "UTC"),
            "response_value": pa.string(),
        }
    ),
    "meta_item": pa.schema(
        {
            **dict.fromkeys(("item_id", "template_id", "item_order"), pa.int64()),
            **dict.fromkeys(("item_code", "item_type", "instrument"), pa.string()),
            "allowed_values": pa.list_(pa.string()),
            "is_required": pa.bool_(),
            **dict.fromkeys(
                ("template_kind", "template_name", "journey_id"), pa.string()
            ),
            **dict.fromkeys(("template_version", "session_number"), pa.int64()),
        }
    ),
    "meta_branch_rule": pa.schema(
        {
            **dict.fromkeys(
                ("rule_id", "item_id", "based_item_id", "go_to_item_id"), pa.int64()
            ),
            "match_values": pa.list_(pa.string()),
        }
    ),
}

# With many small jobs, the JVM's optimizing JIT compiler costs more time than it saves.
_JVM_JIT_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"

_event_counter = count()
_database_lock = Lock()


def start_session(temp_dir: Path) -> SparkSession:
    spark = build_session(
        "local[*]",
        {
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(temp_dir / "shared"),
            "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
            # Use an unusual time zone and JVM default charset, since results must not depend on either.
            "spark.driver.extraJavaOptions": f"-Dfile.encoding=US-ASCII {_JVM_JIT_OPTIONS}",
            "spark.sql.session.timeZone": "America/Sao_Paulo",
        },
    )
    spark.sparkContext.setLogLevel("OFF")
    return spark


@contextmanager
def configured(spark, settings: dict[str, str]):
    """Set Spark config options and unset them on exit. Use only for options the test session does not set."""
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name in settings:
            spark.conf.unset(name)


def at(iso_timestamp: str) -> datetime:
    return datetime.fromisoformat(iso_timestamp).replace(tzinfo=UTC)


def payload_timestamp(iso_timestamp: str) -> dict:
    """Convert an ISO timestamp to the epoch-seconds format used in payloads."""
    return {"_seconds": int(at(iso_timestamp).timestamp())}


def document(path: str, payload, change_time: str = "2026-04-01", **overrides) -> dict:
    """Build an envelope row. The payload is serialized to JSON unless it is a string or ``None``."""
    return {
        "document_name": f"{ROOT}/{path}",
        "document_id": path.rpartition("/")[2],
        "changed_at": at(change_time),
        "event_id": f"e{next(_event_counter):06d}",
        "operation": "UPDATE",
        "json_data": (
            payload
            if payload is None or isinstance(payload, str)
            else json.dumps(payload, ensure_ascii=False)
        ),
        "old_data": None,
        "path_params": "{}",
        **overrides,
    }


def make_delete_event(row: dict, change_time: str) -> dict:
    """Build a DELETE change event for the document in ``row``."""
    return again(row, change_time) | {"operation": "DELETE", "json_data": None}


def again(row: dict, change_time: str) -> dict:
    """Copy ``row`` with a new event ID and the given change timestamp."""
    return row | {
        "changed_at": at(change_time),
        "event_id": f"e{next(_event_counter):06d}",
    }


def form(phq=None, gad=None, date: str | None = "2026-02-02", **extra_fields) -> dict:
    scores = [
        {"type": name, "score": score}
        for name, score in (("PHQ", phq), ("GAD", gad))
        if score is not None
    ]
    return {"date": date and payload_timestamp(date), "scores": scores, **extra_fields}


def user(
    user_id: str,
    unit: str | None = "u1",
    unit_name="Centro",
    city="Lagoa",
    created="2026-02-01",
    **payload,
) -> dict:
    organization = {"id": unit, "name": unit_name, "city": city} if unit else None
    defaults = {
        "gender": "F",
        "risk": "low",
        "organization": organization,
        "createdAt": created and payload_timestamp(created),
    }
    return document(f"users/{user_id}", defaults | payload)


def journey(
    owner: str, journey_id: str = "GAD", accessed: str | None = None, **payload
) -> dict:
    defaults = {
        "type": journey_id,
        "enabled": True,
        "lastAccess": accessed and payload_timestamp(accessed),
    }
    return document(
        f"users/{owner}/journeys/{journey_id}", defaults | payload, path_params=None
    )


def session(
    owner: str,
    session_number,
    completed=False,
    journey_id: str = "GAD",
    name: str | None = None,
    **payload,
) -> dict:
    return document(
        f"users/{owner}/journeys/{journey_id}/sessions/{name or f's{session_number}'}",
        {"sessionNumber": session_number, "isCompleted": completed, **payload},
        path_params=json.dumps({"userId": owner, "journeyId": journey_id}),
    )


def item(item_id: int, template_id: int = 1, **overrides) -> dict:
    """Build a required form item whose ``item_order`` defaults to its ID."""
    defaults = {
        "item_order": item_id,
        "item_code": f"q{item_id}",
        "is_required": True,
        "template_kind": "FORM",
    }
    return {"item_id": item_id, "template_id": template_id, **defaults, **overrides}


def attempt(
    attempt_id: int,
    owner: str | None = "a",
    template_id: int = 1,
    opened: str = "2026-03-01",
) -> dict:
    return {
        "attempt_id": attempt_id,
        "user_id": owner,
        "template_id": template_id,
        "opened_at": at(opened),
    }


def response(
    attempt_id: int | None,
    item_id: int | None,
    value: str | None,
    responded_at: str | None = "2026-03-01",
) -> dict:
    row = {
        "attempt_id": attempt_id,
        "item_id": item_id,
        "responded_at": responded_at and at(responded_at),
        "response_value": value,
    }
    return {"response_id": next(_event_counter), **row}


def documents(spark, *rows: dict) -> DataFrame:
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), _ENVELOPE_ARROW_SCHEMA), ENVELOPE_SCHEMA
    )


def make_curated_layer(spark, users=(), journeys=(), sessions=()) -> CuratedLayer:
    collections = {"users": users, "journeys": journeys, "sessions": sessions}
    return CuratedLayer.from_documents(
        lambda name: materialize(PARSERS[name](documents(spark, *collections[name])))
    )


def append_source_file(source: str | Path, table_name: str, rows: list[dict]) -> None:
    """Append a Parquet part file to a table in the source directory."""
    table_dir = Path(source) / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    filename = f"part-{len(list(table_dir.iterdir())):03d}.parquet"
    # Write to a hidden file and rename it so a running stream never reads a partial file.
    pq.write_table(
        pa.Table.from_pylist(rows, SCHEMAS[table_name]), table_dir / f".{filename}"
    )
    (table_dir / f".{filename}").rename(table_dir / filename)


def write_source(folder: Path, **tables: list[dict]) -> str:
    """Write all source tables to ``folder`` and return its path. Omitted tables are written empty."""
    for table_name in SCHEMAS:
        append_source_file(folder, table_name, tables.get(table_name, []))
    return str(folder)


@cache
def database(source: str, variant: tuple = ()) -> duckdb.DuckDBPyConnection:
    """Return an in-process DuckDB connection with the tables in ``source`` registered as views."""
    connection = duckdb.connect(config={"threads": 1})
    for table_name in SCHEMAS:
        path = Path(source) / f"{table_name}.parquet"
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(table_name)
    return connection


def run_reference_sql(source: str, name: str, **overrides: str) -> pa.Table:
    """Run the reference SQL query ``name`` on ``source``. Results are cached, so ``source`` must not change afterwards."""
    with _database_lock:
        connection = database(source, tuple(overrides.items()))
        for step, query in crosscheck.steps(name, overrides).items():
            connection.execute(f"CREATE TABLE IF NOT EXISTS {step} AS\n{query}")
        return connection.table(name).to_arrow_table()


def run_reference_sql_after_merge(
    source: str, name: str, as_of: datetime, changes_before: datetime | None = None
) -> pa.Table:
    """Call ``run_reference_sql`` on the documents produced by the changelog merge, with users deduplicated by ID."""
    settings = crosscheck.definitions()["settings"].replace(
        "'2026-04-26'", f"'{as_of:%Y-%m-%d}'"
    )
    if changes_before:
        settings = settings.replace("'infinity'", f"'{changes_before:%Y-%m-%d}'")
    query_template = (
        "SELECT * EXCLUDE (collection) FROM changelog_merge WHERE collection = '{}'"
    )
    return run_reference_sql(
        source,
        name,
        settings=settings,
        user_documents=query_template.format("users")
        + " QUALIFY document_name = max(document_name) OVER (PARTITION BY document_id)",
        journey_documents=query_template.format("journeys"),
        session_documents=query_template.format("sessions"),
    )


def collect_sorted_rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect rows as a sorted list of tuples, with timestamps in UTC."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    values = [
        (
            [
                timestamp and timestamp.replace(tzinfo=UTC)
                for timestamp in column.cast(pa.timestamp("us")).to_pylist()
            ]
            if pa.types.is_timestamp(column.type)
            else column.to_pylist()
        )
        for column in (table.select(columns) if columns else table).columns
    ]
    return sorted(
        zip(*values, strict=True), key=lambda row: [_sort_key(value) for value in row]
    )


def collect_by_key(result: DataFrame | pa.Table, key: str, *columns: str) -> dict:
    """Collect rows into a dict by the unique ``key``. Values are scalars for one column, tuples for several."""
    rows = collect_sorted_rows(result, key, *columns)
    assert len({row[0] for row in rows}) == len(rows), f"{key} is not unique"
    return {row[0]: row[1] if len(columns) == 1 else row[1:] for row in rows}


def count_scanned_rows(df: DataFrame) -> int:
    """Count rows scanned after Parquet row group pruning. ``df`` must have been collected and contain no shuffle."""
    scans = df._jdf.queryExecution().executedPlan().collectLeaves()
    return sum(
        scans.apply(index).metrics().apply("numOutputRows").value()
        for index in range(scans.size())
    )


def assert_tables_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, ignoring row order and comparing floats with a tolerance."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert _column_types(actual) == _column_types(expected)
    assert actual.num_rows == expected.num_rows
    for got, wanted in zip(
        collect_sorted_rows(_normalize_json_columns(actual)),
        collect_sorted_rows(_normalize_json_columns(expected)),
        strict=True,
    ):
        assert all(map(_values_equal, got, wanted)), f"{got} != {wanted}"


def _normalize_json_columns(table: pa.Table) -> pa.Table:
    """Re-serialize ``*_json`` columns so they compare by value, since engines format JSON numbers differently."""
    for index, name in enumerate(table.column_names):
        if name.endswith("_json"):
            normalized = [
                text and json.dumps(json.loads(text))
                for text in table[name].to_pylist()
            ]
            table = table.set_column(index, name, pa.array(normalized, pa.string()))
    return table


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type).partition("[")[0]) for field in table.schema]


def _sort_key(value):
    return (
        (False, 0)
        if value is None
        else (True, float(f"{value:.9g}") if isinstance(value, float) else value)
    )


def _values_equal(got, wanted) -> bool:
    both_floats = isinstance(got, float) and isinstance(wanted, float)
    return (
        math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
        if both_floats
        else got == wanted
    )
