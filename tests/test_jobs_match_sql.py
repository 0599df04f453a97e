"""Test that jobs match their reference SQL, where defined, on sample, edge-case and empty tables."""

import pytest

from caretrail.plans import catalog, crosscheck

JOBS = [name for name in catalog.discover_jobs() if name in crosscheck.definitions()]

# Physical plan nodes that indicate a Cartesian product, a nested loop join or Python UDF execution.
FORBIDDEN_NODES = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "EvalPython",
    "InPandas",
)

# Sort keys for jobs that guarantee their output order.
EXPECTED_SORT_ORDERS = {
    "cur_health_unit": [("ubs_city", "ascending"), ("ubs_name", "ascending")],
    "category_shares": [("column_name", "ascending"), ("n", "descending")],
    "journey_type_profile": [("n", "descending")],
    "top_multi_journey": [
        ("n_journeys", "descending"),
        ("participant_master_id", "ascending"),
    ],
    "excluded_test_cities": [("city_in_raw", "ascending")],
    "session_timeline": [("user_id", "ascending"), ("session_number", "ascending")],
    **{
        name: [("data_cadastro", "ascending")]
        for name in ("web_roster", "web_roster_baseline", "roster_masked")
    },
    **{
        name: [("participants", "descending")]
        for name in ("city_summary", "unit_statistics_report")
    },
}


@pytest.mark.parametrize(
    ("name", "rows"),
    [("participant_lookup", 0), ("mart_user_timeline", 0), ("alert_treatment_trail", 0)]
    + [("full_rebuild_audit", 9), ("publication_checks", 16)],
)
@pytest.mark.parametrize("tables", ["empty"])
def test_job_without_matching_sql_definition_handles_empty_tables(
    outcome, tables, name, rows
):
    assert outcome.error is None, outcome.error
    assert outcome.rows.num_rows == rows
    assert all(outcome.rows.columns[-1].to_pylist())
