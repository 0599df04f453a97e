"""Tests that skew-aware operators match their standard equivalents and spread hot keys across partitions."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc_nulls_last,
    lag,
    lead,
    lit,
    row_number,
    spark_partition_id,
)

from caretrail.operators import ordering, skew
from caretrail.operators.components import find_connected_components
from caretrail.operators.curation import PARTICIPANT, UNIT
from caretrail.operators.engagement import signup_to_access_lag
from caretrail.operators.facts import join_owner_unit
from caretrail.operators.layer import CuratedLayer
from caretrail.sources.tables import create_literal_df
from caretrail.sources.workspace import materialize
from tests.support import (
    assert_tables_equal,
    configured,
    journey,
    collect_by_key,
    make_curated_layer,
    collect_sorted_rows,
    session,
    user,
)

pytestmark = pytest.mark.usefixtures("many_partitions")


@pytest.fixture
def events(spark):
    """Build skewed events: two thirds of the rows share a key and time, and some keys and values are null."""
    rng = random.Random(3)
    rows = [
        (
            (row_id, "hot", 5, rng.choice([None, 1, 2, 3]))
            if row_id % 3
            else (
                row_id,
                rng.choice(["a", "hot", "z", None, f"k{row_id}"]),
                rng.choice([None, 1, 9]),
                row_id,
            )
        )
        for row_id in range(3000)
    ]
    return create_literal_df(spark, rows, "id long, key string, time long, value long")


def largest_partition_share(df) -> float:
    sizes = [
        size
        for _, size in collect_sorted_rows(
            df.groupBy(spark_partition_id().alias("task")).count()
        )
    ]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("keys", [["key"], []])
def test_sequence_aggregates_match_window_functions(events, keys):
    order = [desc_nulls_last("time"), "id"]
    value = col("value")
    window = Window.partitionBy(*keys).orderBy(*order)
    actual_df = ordering.with_sequence_aggregates(
        events,
        keys,
        order,
        number=ordering.row_number(),
        ones=ordering.running_count(value == 1),
        before=ordering.previous("value"),
        after=ordering.next_value("value"),
        high=ordering.max_before(value),
        low=ordering.min_after(value),
    )
    expected_df = events.withColumns(
        {
            "number": row_number().over(window).cast("long"),
            "ones": count_if(value == 1).over(window),
            "before": lag(value).over(window),
            "after": lead(value).over(window),
            "high": F.max(value).over(
                window.rowsBetween(Window.unboundedPreceding, -1)
            ),
            "low": F.min(value).over(window.rowsBetween(1, Window.unboundedFollowing)),
        }
    )
    assert_tables_equal(actual_df, expected_df)


def test_row_numbering_spreads_hot_key_across_partitions(events):
    numbered_df = ordering.with_sequence_aggregates(
        events, ["key"], ["time", "id"], number=ordering.row_number()
    )
    assert largest_partition_share(numbered_df.filter(col("number") > 0)) < 0.5


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize("fits", [True, False])
def test_lookup_is_broadcast_only_within_size_limit(
    spark, events, monkeypatch, fits, how
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", 1000 if fits else 10)
    monkeypatch.setattr(skew, "ROWS_PER_PIECE", 50)
    lookup_df = create_literal_df(
        spark,
        [("hot", 1), ("hot", 2), ("a", 3), ("unused", 4)],
        "key string, label long",
    )
    joined_df = skew.lookup_join(events.repartition(8), lookup_df, "key", ["id"], how)
    assert (
        "BroadcastHashJoin [key"
        in joined_df._jdf.queryExecution().executedPlan().toString()
    ) == fits
    assert_tables_equal(
        joined_df, events.join(lookup_df, "key", how).select(joined_df.columns)
    )
    assert largest_partition_share(joined_df) < 0.3


def test_only_hot_keys_are_salted(spark, events, monkeypatch):
    monkeypatch.setattr(skew, "ROWS_PER_PIECE", 50)
    parents_df = create_literal_df(
        spark,
        [("hot", 1), ("a", 2), ("k3", 3), ("k6", 4), ("unused", 5)],
        "key string, label long",
    )
    joined_df = skew.hot_key_join(events, parents_df, "key", ["id"])
    assert_tables_equal(joined_df, events.join(parents_df, "key"))
    assert largest_partition_share(joined_df) < 0.3


def test_group_totals_match_unbounded_window(events):
    df = events.dropna(subset="key")
    window = Window.partitionBy("key")
    totals_df = skew.with_group_totals(
        df, "key", ["id"], size=(F.sum, lit(1)), least=(F.min, "value")
    )
    assert_tables_equal(
        totals_df,
        df.withColumns(
            {"size": count("*").over(window), "least": F.min("value").over(window)}
        ).select(totals_df.columns),
    )
    assert largest_partition_share(totals_df) < 0.3


def test_left_join_children_matches_left_join(spark, events):
    parents_df = create_literal_df(spark, [("hot",), ("childless",)], "key string")
    assert_tables_equal(
        skew.left_join_children(parents_df, events, "key"),
        parents_df.join(events, "key", "left"),
    )


def test_aqe_splits_skewed_partitions_in_unsalted_joins(spark, events):
    facts_df = materialize(events.repartition(8).withColumnRenamed("key", PARTICIPANT))
    participants_df = materialize(
        create_literal_df(
            spark, [("hot", "u1")], f"{PARTICIPANT} string, {UNIT} string"
        )
    )
    low_skew_thresholds = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    with configured(spark, low_skew_thresholds):
        for joined_df in (
            join_owner_unit(facts_df, participants_df),
            skew.left_join_children(participants_df, facts_df, PARTICIPANT),
        ):
            joined_df.collect()
            assert (
                "skew=true" in joined_df._jdf.queryExecution().executedPlan().toString()
            )


def test_repeated_rows_are_spread_across_partitions(spark):
    counts = {
        "once": 1,
        "exact": skew.ROWS_PER_PIECE,
        "hot": 60 * skew.ROWS_PER_PIECE + 1,
    }
    repeated_df = skew.repeat_rows(
        create_literal_df(spark, counts.items(), "key string, n long"), "n"
    )
    assert collect_by_key(repeated_df.groupBy("key").count(), "key", "count") == counts
    assert largest_partition_share(repeated_df) < 0.3


def test_connected_components_match_label_propagation(spark):
    rng = random.Random(5)
    chain = rng.sample(range(150), 150)
    memberships = [
        (item, f"link{position + offset}")
        for position, item in enumerate(chain)
        for offset in (0, 1)
    ]
    memberships += [(item, "shared by many") for item in range(200, 900)]
    memberships += [
        (rng.randrange(890, 1300), f"v{rng.randrange(300)}") for _ in range(500)
    ]

    labels = {item: item for item, _ in memberships}
    while True:
        value_labels = {}
        for item, value in memberships:
            value_labels[value] = min(value_labels.get(value, item), labels[item])
        updates = [
            (item, value_labels[value])
            for item, value in memberships
            if value_labels[value] < labels[item]
        ]
        if not updates:
            break
        labels.update(updates)

    components_df = find_connected_components(
        create_literal_df(spark, memberships, "item long, value string"),
        "item",
        "value",
    )
    assert collect_by_key(components_df, "item", "group_id") == {
        item: label for item, label in labels.items() if item != label
    }


def test_shared_account_journeys_are_distributed_without_aqe_skew_join(
    spark, monkeypatch
):
    monkeypatch.setattr(skew, "ROWS_PER_PIECE", 10)
    journeys = [
        journey("shared", f"j{number}", accessed="2026-02-04") for number in range(400)
    ] + [journey("stranger")]
    layer = make_curated_layer(spark, [user("shared"), user("idle")], journeys)
    with configured(spark, {"spark.sql.adaptive.skewJoin.enabled": "false"}):
        lags_df = signup_to_access_lag(layer.participants, layer.journeys)
        assert (
            collect_sorted_rows(lags_df, PARTICIPANT, "approx_days_to_journey")
            == [("idle", None)] + [("shared", 3)] * 400
        )
        assert largest_partition_share(lags_df) < 0.4


def test_overdue_sessions_push_down_filter_spread_hot_key_and_skip_join_when_empty(
    spark, monkeypatch
):
    monkeypatch.setattr(skew, "ROWS_PER_PIECE", 10)
    sessions = [session("shared", number) for number in range(1, 402)] + [
        session("stranger", 2)
    ]
    on_time_layer = make_curated_layer(spark, [user("shared")], sessions=sessions)
    late_sessions_df = on_time_layer.sessions.replace(
        "IN_PROGRESS", "OVERDUE", "session_status"
    )
    overdue_df = CuratedLayer(
        {
            "cur_participant": on_time_layer.participants,
            "cur_session": late_sessions_df,
        }.get
    ).overdue_sessions
    with configured(spark, {"spark.sql.adaptive.skewJoin.enabled": "false"}):
        assert collect_sorted_rows(overdue_df) == sorted(
            ("shared", f"s{number}", "u1") for number in range(2, 402)
        )
        assert largest_partition_share(overdue_df) < 0.4
    assert (
        "IsNotNull(overdue_session)"
        in overdue_df._jdf.queryExecution().executedPlan().toString()
    )
    assert on_time_layer.overdue_sessions.dtypes == overdue_df.dtypes
    assert (
        "Join"
        not in on_time_layer.overdue_sessions._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
