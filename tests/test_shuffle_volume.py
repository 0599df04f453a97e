"""Shuffle volume tests for jobs that process the largest tables. All test data is synthetic."""

from collections.abc import Callable
from uuid import uuid4

import pytest
from pyspark.sql.functions import col, concat_ws, lit, struct, to_json, when

from caretrail.operators.inventory import payload_shape
from caretrail.operators.leaks import KnownPiiValues
from caretrail.plans.responses import queries
from tests.support import (
    attempt,
    configured,
    documents,
    item,
    response,
    collect_sorted_rows,
    user,
    write_source,
)


def measure_shuffle(spark, job: Callable[[], object]) -> tuple[object, int, int]:
    """Run a job and return its result, shuffle records written and shuffle bytes written."""
    context, tag = spark.sparkContext, uuid4().hex
    context.addJobTag(tag)
    try:
        result = job()
    finally:
        context.removeJobTag(tag)
    jvm_context = context._jsc.sc()
    jvm_context.listenerBus().waitUntilEmpty()
    jobs = map(
        context.statusTracker().getJobInfo,
        jvm_context.statusTracker().getJobIdsForTag(tag),
    )
    stages = [
        jvm_context.statusStore().lastStageAttempt(stage)
        for stage in {id for job in jobs for id in job.stageIds}
    ]
    return (
        result,
        sum(s.shuffleWriteRecords() for s in stages),
        sum(s.shuffleWriteBytes() for s in stages),
    )


def test_pii_leak_audit_scans_all_text_without_shuffling_it(spark):
    known_pii = KnownPiiValues(documents(spark, user("a", name="Ana de Teste")))
    leaked_name = when(col("id") == 7, "Ana de Teste")
    notes_df = spark.range(20_000).select(
        concat_ws(" ", lit("note"), "id", leaked_name).alias("note")
    )
    audit_rows, shuffle_records, _ = measure_shuffle(
        spark, lambda: collect_sorted_rows(known_pii.audit({"t": notes_df}))
    )
    assert audit_rows == [("t", "note", 20_000, 0, 0, 0, 1, False)]
    assert shuffle_records < 1_000


def test_payload_shape_emits_fields_once_per_task_across_batches(spark):
    shapes_df = spark.range(100, numPartitions=1).select(
        payload_shape(to_json(struct("id"))).alias("shape")
    )
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "10"}):
        shapes = [row.shape for row in shapes_df.collect()]
    assert len(shapes) == 100 and len({shape.id for shape in shapes}) == 1
    assert [shape.fields for shape in shapes if shape.fields] == [
        [("$", "OBJECT", 1), ("$.id", "NUMBER", 1)]
    ]


@pytest.fixture(scope="module")
def answered(tmp_path_factory) -> str:
    """Write a source dataset in which each of 100 attempts answers all 100 items of a form."""
    ids = range(1, 101)
    return write_source(
        tmp_path_factory.mktemp("answered"),
        users_raw_latest=[user("a")],
        meta_item=[item(item_id) for item_id in ids],
        flow_attempts=[attempt(attempt_id) for attempt_id in ids],
        flow_responses=[
            response(attempt_id, item_id, "x") for attempt_id in ids for item_id in ids
        ],
    )
