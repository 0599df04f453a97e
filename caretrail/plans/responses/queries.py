"""Queries over item responses: instrument scores, daily-task adherence, form paths and participant-level marts."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    bool_and,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    date_add,
    exists,
    explode,
    flatten,
    greatest,
    isnotnull,
    isnull,
    lit,
    max_by,
    min_by,
    sequence,
    size,
    struct,
    when,
    zeroifnull,
)

from caretrail.functions.bands import INSOMNIA, SEVERITY
from caretrail.functions.casts import to_integer
from caretrail.functions.text import fill_blank, is_true_string, strip
from caretrail.functions.times import from_date_text, instant, utc_date
from caretrail.operators import (
    clinical,
    engagement,
    flows,
    messaging,
    protocol,
    timelines,
)
from caretrail.operators.changelog import DOCUMENT_NAME_COL
from caretrail.operators.curation import (
    JOURNEY_FIELDS,
    PARTICIPANT,
    SCREENING_FIELDS,
    SESSION_FIELDS,
    UNIT,
    cur_session,
    select_participant_documents,
    participant_units,
)
from caretrail.operators.ordering import (
    first_before,
    with_sequence_aggregates,
    previous,
    row_number,
)
from caretrail.operators.skew import (
    HOT_KEY_FLAG_COL,
    hot_key_join,
    lookup_join,
    with_crowded_flag,
)
from caretrail.plans.alerts.queries import TIMELINESS_FIELDS, session_timeliness
from caretrail.plans.inputs import (
    read_merged_documents,
    read_participants,
    materialize_changes,
    materialize_users,
)
from caretrail.settings import AS_OF, REFRESH_AS_OF
from caretrail.sources.documents import read_changes, read_stored
from caretrail.sources.store import TableStore
from caretrail.sources.workspace import (
    submit_in_background,
    materialize,
    new_output_path,
    run_concurrently,
    stage,
    stage_by_flags,
)

# Maximum score of a single item, per instrument.
ITEM_MAXIMA = {"PHQ": 3, "GAD": 3, "IGI": 4}

# Maximum number of days between a session and a daily task it assigns.
LAST_TASK_DAY = 366

TASK_FIELDS = ("completed_date_text", "daily_start", "daily_end", "daily_shift")

_ANSWER_KEY_COLUMNS = ("attempt_id", "item_id")


def cur_item_response(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write and return the latest response per participant attempt and item, with its validation status.

    Responses with no matching attempt or template are written to ``quarantined_item_response`` with a reason.
    """
    quarantined = _find_unmatched_responses(spark, source)
    latest_responses = _get_latest_responses(
        spark,
        source,
        _read_participant_attempts(spark, source, read_participants(spark, source)),
    )
    store = TableStore(spark, target or new_output_path(spark, "item-responses"))
    with store.transaction() as txn:
        txn.replace_all(
            {
                "cur_item_response": latest_responses,
                "quarantined_item_response": quarantined,
            }
        )
    return store.read("cur_item_response")


def _find_unmatched_responses(spark: SparkSession, source: str) -> DataFrame:
    """Return raw responses with no matching attempt or template, with a ``reason`` column.

    The join is salted because a single attempt id, or null, can account for most responses.
    """
    responses = spark.read.parquet(f"{source}/flow_responses.parquet")
    items = spark.read.parquet(f"{source}/meta_item.parquet").select(
        "item_id", "template_id"
    )
    attempts = spark.read.parquet(f"{source}/flow_attempts.parquet").select(
        "attempt_id",
        col("template_id").alias("opened_template"),
        lit(True).alias("has_attempt"),
    )
    reason = (
        when(isnull("has_attempt"), "UNKNOWN_ATTEMPT")
        .when(isnull("template_id"), "UNKNOWN_ITEM")
        .when(~col("template_id").eqNullSafe(col("opened_template")), "OTHER_TEMPLATE")
    )
    responses_with_attempts = hot_key_join(
        responses, attempts, "attempt_id", ["response_id"], "left"
    )
    validated = lookup_join(
        responses_with_attempts, items, "item_id", ["response_id"], "left"
    ).withColumn("reason", reason)
    return validated.dropna(subset="reason").select(
        "response_id", *_ANSWER_KEY_COLUMNS, "responded_at", "response_value", "reason"
    )


def _read_participant_attempts(
    spark: SparkSession, source: str, participants: DataFrame
) -> DataFrame:
    """Read the participants' attempts. The join is salted because a shared account can own most of them."""
    attempts = spark.read.parquet(f"{source}/flow_attempts.parquet").withColumnRenamed(
        "user_id", PARTICIPANT
    )
    return hot_key_join(
        attempts,
        participants.select(PARTICIPANT).distinct(),
        PARTICIPANT,
        ["attempt_id"],
    )


def _get_latest_responses(
    spark: SparkSession,
    source: str,
    attempts: DataFrame,
    only_items: Column | None = None,
) -> DataFrame:
    """Return the latest matched response per attempt and item, never falling back to an older valid value.

    Responses are shuffled once, by attempt, and deduplicated before attempt and item attributes are joined.
    Skewed attempts are also pre-aggregated to one row per item. ``only_items`` is an optional predicate on
    ``meta_item`` that filters responses before the shuffle.
    """

    def deduplicate(df: DataFrame) -> DataFrame:
        latest_version = F.max(
            struct("responded_at", "response_id", "response_value")
        ).alias("newest")
        per_item = df.groupBy(*_ANSWER_KEY_COLUMNS).agg(
            latest_version, F.sum("versions").alias("versions")
        )
        return per_item.select(*_ANSWER_KEY_COLUMNS, "newest.*", "versions")

    items = spark.read.parquet(f"{source}/meta_item.parquet").dropna(
        subset=["item_id", "template_id"]
    )
    selected_items = (
        items
        if only_items is None
        else items.withColumn("wanted", only_items).filter("wanted")
    )
    value = fill_blank(strip("response_value"), None).alias("response_value")
    responses = spark.read.parquet(f"{source}/flow_responses.parquet").dropna(
        subset="attempt_id"
    )
    responses = responses.select(
        *_ANSWER_KEY_COLUMNS,
        "responded_at",
        "response_id",
        value,
        lit(1).alias("versions"),
    )
    responses = lookup_join(
        responses,
        selected_items.select("item_id").distinct(),
        "item_id",
        ["response_id"],
    )
    if only_items is not None:
        # Stage the filtered responses so that hot-key detection does not rescan the full raw table.
        responses = stage(responses, "wanted-responses")
    flagged = with_crowded_flag(responses, "attempt_id")
    pre_aggregated = (
        flagged.filter(~col(HOT_KEY_FLAG_COL))
        .drop(HOT_KEY_FLAG_COL)
        .unionByName(deduplicate(flagged.filter(HOT_KEY_FLAG_COL)))
    )

    attempt_metadata = attempts.select(
        "attempt_id", PARTICIPANT, col("template_id").alias("opened_template")
    ).dropna()
    attempt_metadata = (
        attempt_metadata.repartition("attempt_id")
        .groupBy(*attempt_metadata.columns)
        .agg(count("*").alias("attempt_rows"))
    )
    item_metadata = items.groupBy("item_id", "template_id", "item_code").agg(
        bool_and((size("allowed_values") > 0).eqNullSafe(True)).alias("is_choice"),
        flatten(collect_list("allowed_values")).alias("allowed_values"),
        count("*").alias("item_rows"),
    )
    responses_with_attempts = deduplicate(
        pre_aggregated.repartition("attempt_id")
    ).join(attempt_metadata.hint("merge"), "attempt_id")
    is_allowed = array_contains("allowed_values", col("response_value")).eqNullSafe(
        True
    )
    status = when(isnull("response_value"), "BLANK").when(
        col("is_choice") & ~is_allowed, "INVALID"
    )
    return (
        lookup_join(responses_with_attempts, item_metadata, "item_id", ["attempt_id"])
        .filter(col("template_id") == col("opened_template"))
        .select(
            *_ANSWER_KEY_COLUMNS,
            PARTICIPANT,
            "template_id",
            "item_code",
            "response_id",
            "responded_at",
            "response_value",
            status.otherwise("VALID").alias("response_status"),
            (col("versions") * col("attempt_rows") * col("item_rows")).alias(
                "versions"
            ),
        )
    )


def item_instrument_scores(spark: SparkSession, source: str) -> DataFrame:
    """Score PHQ-9, GAD-7 and the insomnia index (IGI) per attempt. The score is null if any item is missing.

    Each participant's complete, timestamped assessments are numbered and compared with the baseline and previous one.
    """
    attempts = _read_participant_attempts(
        spark, source, read_participants(spark, source)
    )
    return _instrument_scores(
        spark, source, _get_latest_responses(spark, source, attempts)
    )


def _instrument_scores(
    spark: SparkSession, source: str, responses: DataFrame, *only: str
) -> DataFrame:
    items = spark.read.parquet(f"{source}/meta_item.parquet").filter(
        col("instrument").isin(*(only or ITEM_MAXIMA))
    )
    expected_counts = items.groupBy("template_id", "instrument").agg(
        count("*").alias("items_expected")
    )
    items = items.join(expected_counts, ["template_id", "instrument"]).select(
        "item_id", "instrument", "items_expected"
    )
    valid_responses = responses.filter(col("response_status") == "VALID")

    value = to_integer(col("response_value"))
    max_item_score = coalesce(
        *(
            when(col("instrument") == name, max_score)
            for name, max_score in ITEM_MAXIMA.items()
        )
    )
    scores = (
        lookup_join(valid_responses, items, "item_id", ["attempt_id"])
        .withColumn("points", when(value.between(0, max_item_score), value))
        .groupBy("attempt_id", "instrument", PARTICIPANT, "items_expected")
        .agg(
            count("points").alias("items_scored"),
            when(count("points") == col("items_expected"), F.sum("points")).alias(
                "score"
            ),
            F.max("responded_at").alias("assessed_at"),
        )
    )
    is_valid_assessment = col("counts")
    score_history = with_sequence_aggregates(
        scores.withColumn("counts", isnotnull("score") & isnotnull("assessed_at")),
        [PARTICIPANT, "instrument", "counts"],
        ["assessed_at", "attempt_id"],
        number=row_number(),
        baseline=first_before("score"),
        before=previous("score"),
    )
    return score_history.select(
        *scores.columns,
        when(is_valid_assessment, col("number")).alias("assessment_number"),
        when(is_valid_assessment, col("score") - coalesce("baseline", "score")).alias(
            "change_from_baseline"
        ),
        when(is_valid_assessment, col("score") - col("before")).alias(
            "change_from_previous"
        ),
    )


def srap_assessments(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    stages: Sequence[str] = protocol.STAGES,
) -> DataFrame:
    """Write and return suicide-risk assessments with their stage, plus positive screenings with no follow-up assessment.

    There is one row per attempt, so a later assessment never overwrites an earlier one. ``stages`` orders
    the item codes. Also writes ``srap_answers`` to ``target``, with one row per attempt and item. Neither table
    contains PII fields.
    """
    participants = materialize(read_participants(spark, source))
    responses = _get_latest_responses(
        spark,
        source,
        _read_participant_attempts(spark, source, participants),
        protocol.is_relevant_item(),
    )
    answers = materialize(
        protocol.risk_answers(
            responses, spark.read.parquet(f"{source}/meta_item.parquet")
        )
    )
    assessments = protocol.assessments(answers, stages)
    assessments_with_unit = hot_key_join(
        assessments, participants, PARTICIPANT, ["attempt_id"]
    )
    tables = {
        "srap_answers": answers.dropna(subset="answer").drop("phq9_positive"),
        "srap_assessments": assessments_with_unit.select(
            "attempt_id", PARTICIPANT, UNIT, *assessments.columns[2:]
        ),
    }
    store = TableStore(spark, target or new_output_path(spark, "risk-protocol"))
    with store.transaction() as txn:
        txn.replace_all(tables)
    return store.read("srap_assessments")


def daily_task_adherence(
    spark: SparkSession, source: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return one row per completed session and assigned task day, marked answered, pending, opened or missed."""
    participants = materialize(read_participants(spark, source).select(PARTICIPANT))
    responses = _get_latest_responses(
        spark, source, _read_participant_attempts(spark, source, participants)
    )
    return _build_daily_tasks(
        spark,
        source,
        participants,
        read_stored(spark, source, "sessions"),
        responses,
        as_of,
    )


def missed_daily_tasks(
    spark: SparkSession, source: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return daily tasks that were assigned but never opened, and so do not appear in any template path."""
    tasks = daily_task_adherence(spark, source, as_of).filter(
        col("task_status") == "MISSED"
    )
    return tasks.drop("attempts", "items_answered", "first_response_at", "task_status")


def _build_daily_tasks(
    spark: SparkSession,
    source: str,
    participants: DataFrame,
    sessions: DataFrame,
    responses: DataFrame,
    as_of: datetime,
) -> DataFrame:
    start_day = col("daily_start")
    end_day = col("daily_end")
    sessions_with_tasks = materialize(
        cur_session(sessions, keep=(DOCUMENT_NAME_COL, *TASK_FIELDS))
        .withColumn("completed_on", utc_date(from_date_text("completed_date_text")))
        .filter(
            col("is_completed")
            & isnotnull("completed_on")
            & start_day.between(0, end_day)
            & (end_day <= LAST_TASK_DAY)
        )
    )
    tasks = (
        hot_key_join(
            sessions_with_tasks, participants, PARTICIPANT, [DOCUMENT_NAME_COL]
        )
        .withColumn("day_number", explode(sequence(start_day, end_day)))
        .withColumn(
            "task_date", date_add("completed_on", col("day_number").cast("int"))
        )
    )

    task_key_columns = [PARTICIPANT, "journey_id", "session_number", "task_date"]
    templates = (
        spark.read.parquet(f"{source}/meta_item.parquet")
        .filter(col("template_kind") == "DAILY_TASK")
        .select("template_id", "journey_id", "session_number")
        .distinct()
    )
    attempts = spark.read.parquet(f"{source}/flow_attempts.parquet").select(
        "attempt_id",
        "template_id",
        col("user_id").alias(PARTICIPANT),
        utc_date("opened_at").alias("task_date"),
    )
    valid_responses = responses.filter(col("response_status") == "VALID")
    task_activity = (
        lookup_join(attempts, templates, "template_id", ["attempt_id"])
        .join(
            valid_responses.select("attempt_id", "item_id", "responded_at"),
            "attempt_id",
            "left",
        )
        .groupBy(*task_key_columns)
        .agg(
            count_distinct("attempt_id").alias("attempts"),
            count_distinct("item_id").alias("items_answered"),
            F.min("responded_at").alias("first_response_at"),
            # Derive the status from these flags: the distinct counts triple the rows and need an extra shuffle.
            bool_or(isnotnull("attempt_id")).alias("is_opened"),
            bool_or(isnotnull("item_id")).alias("is_answered"),
        )
    )
    status = (
        when(col("is_answered"), "ANSWERED")
        .when(col("task_date") >= utc_date(instant(as_of)), "PENDING")
        .when(col("is_opened"), "OPENED")
        .otherwise("MISSED")
    )
    join_key = struct(*task_key_columns).alias("task")
    keyed_activity = task_activity.dropna(subset=task_key_columns).select(
        join_key, *task_activity.drop(*task_key_columns).columns
    )
    return hot_key_join(
        tasks.select("*", join_key), keyed_activity, "task", [DOCUMENT_NAME_COL], "left"
    ).select(
        DOCUMENT_NAME_COL,
        "day_number",
        *task_key_columns,
        col("daily_shift").alias("shift"),
        zeroifnull("attempts").alias("attempts"),
        zeroifnull("items_answered").alias("items_answered"),
        "first_response_at",
        status.alias("task_status"),
    )


def form_flow_reconstruction(spark: SparkSession, source: str) -> DataFrame:
    """Reconstruct the path taken in each form, session or daily-task attempt from the templates and branch rules."""
    return flows.build_path_steps(
        *_load_flow_tables(spark, source, materialize(read_participants(spark, source)))
    )


def participant_paths(spark: SparkSession, source: str) -> DataFrame:
    """Return the outcome of every form, session and daily-task item per participant, even if never asked or reached.

    ``evidence`` is RESPONSES for paths reconstructed from the source's templates and branch rules, and
    DOCUMENTS for paths derived from user and session documents. The two cover overlapping activity.
    """
    users = materialize_users(spark, source, *flows.FLOW_FIELDS)
    response_paths = flows.response_paths(
        *_load_flow_tables(spark, source, participant_units(users))
    )
    return response_paths.unionByName(
        flows.participant_paths(users, read_stored(spark, source, "sessions"))
    )


def form_flow_abandonment(spark: SparkSession, source: str) -> DataFrame:
    """Compute abandonment per question, step and daily task, among the participants who reached it."""
    return flows.abandonment_by_item(participant_paths(spark, source))


def _load_flow_tables(
    spark: SparkSession, source: str, participants: DataFrame
) -> list[DataFrame]:
    """Load the participants' attempts and current valid responses, the item metadata and the branch rules."""
    attempts = spark.read.parquet(f"{source}/flow_attempts.parquet").withColumnRenamed(
        "user_id", PARTICIPANT
    )
    attempts = stage(
        hot_key_join(
            attempts, participants.select(PARTICIPANT), PARTICIPANT, ["attempt_id"]
        ),
        "attempts",
    )
    latest_responses = _get_latest_responses(spark, source, attempts)
    valid_responses = latest_responses.filter(col("response_status") == "VALID").select(
        "attempt_id", "item_id", "response_id", "response_value", "response_status"
    )
    return [
        attempts,
        stage(valid_responses, "responses"),
        *(
            spark.read.parquet(f"{source}/{name}.parquet")
            for name in ("meta_item", "meta_branch_rule")
        ),
    ]


def mart_user_timeline(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    as_of: datetime = REFRESH_AS_OF,
    responses_as_of: datetime = AS_OF,
    database: str | None = None,
) -> DataFrame:
    """Publish and return each participant's clinical and operational timeline, with all change logs applied.

    Extends ``participant_timeline`` with insomnia scores, suicide-risk assessments, daily tasks, chatbot
    contacts, help requests, delays and abandonment. ``responses_as_of`` is the as-of time of the item
    responses; later tasks are still pending. Also writes ``timeline_events_by_week`` to ``target``.
    Neither table contains PII fields or message text. If ``database`` is set, the mart is registered there for SQL access.
    """
    sessions_future = submit_in_background(
        spark, _load_sessions_with_delays, spark, source, as_of
    )
    fields = {
        "users": timelines.TIMELINE_FIELDS,
        "journeys": (*JOURNEY_FIELDS, "is_finished"),
    }
    users, journeys = run_concurrently(
        spark,
        lambda name: read_merged_documents(spark, source, name, fields[name]),
        fields,
    )
    participants = participant_units(users)
    # Reduce shuffle volume by keeping only responses that can produce a timeline event.
    is_task_item = bool_or(col("template_kind") == "DAILY_TASK").over(
        Window.partitionBy("template_id")
    )
    is_insomnia_item = col("instrument") == "IGI"
    is_protocol_item = protocol.is_relevant_item()
    attempts = _read_participant_attempts(spark, source, participants)
    latest_responses = _get_latest_responses(
        spark, source, attempts, is_task_item | is_insomnia_item | is_protocol_item
    )
    items = spark.read.parquet(f"{source}/meta_item.parquet")
    responses = _stage_valid_responses(
        latest_responses, items, in_index=is_insomnia_item, in_protocol=is_protocol_item
    )
    insomnia_future = submit_in_background(
        spark, _instrument_scores, spark, source, responses.filter("in_index"), "IGI"
    )
    sessions, delays = sessions_future.result()
    participant_ids = participants.select(PARTICIPANT)
    tasks_future = submit_in_background(
        spark,
        _build_daily_tasks,
        spark,
        source,
        participant_ids,
        sessions,
        responses,
        responses_as_of,
    )
    document_events = timelines.extract_document_events(
        users,
        sessions,
        messaging.current_notifications(read_changes(spark, source, "notifications")),
        messaging.current_feedback(read_changes(spark, source, "patient_feedback")),
        timelines.contact_type(),
    )
    care_events = timelines.derive_care_events(
        insomnia_future.result(),
        protocol.assessments(
            protocol.risk_answers(responses.filter("in_protocol"), items)
        ),
        tasks_future.result(),
        delays,
        engagement.engagement_alerts(participants, journeys, as_of),
    )
    timeline = timelines.build_numbered_timeline(
        participants, document_events.unionByName(care_events)
    )

    store = TableStore(spark, target or new_output_path(spark, "timeline-mart"))
    with store.transaction() as txn:
        txn.replace(
            "timeline_events_by_week",
            timelines.weekly_events(txn.replace("mart_user_timeline", timeline)),
        )
        if database:
            txn.expose("mart_user_timeline", database)
    return store.read("mart_user_timeline")


def _stage_valid_responses(
    responses: DataFrame, items: DataFrame, **conditions: Column
) -> DataFrame:
    """Stage valid responses with one flag per ``meta_item`` condition, so that each subset can be read separately."""
    flags = (
        bool_or(condition.eqNullSafe(True)).alias(name)
        for name, condition in conditions.items()
    )
    valid_responses = responses.filter(col("response_status") == "VALID").drop(
        "template_id", "response_id", "versions"
    )
    flagged = lookup_join(
        valid_responses, items.groupBy("item_id").agg(*flags), "item_id", ["attempt_id"]
    )
    return stage_by_flags(flagged, "responses", list(conditions))


def _load_sessions_with_delays(
    spark: SparkSession, source: str, as_of: datetime
) -> tuple[DataFrame, DataFrame]:
    """Load current sessions and their delays. Delays are materialized so that the version history files can be released."""
    sessions, timeliness = _load_sessions_with_timeliness(spark, source, as_of)
    return sessions, materialize(timelines.delayed_sessions(timeliness))


def _load_sessions_with_timeliness(
    spark: SparkSession, source: str, as_of: datetime
) -> tuple[DataFrame, DataFrame]:
    """Load current sessions and their ``session_timeliness``, parsing the largest collection only once."""
    fields = (*SESSION_FIELDS, *TASK_FIELDS)
    changes = materialize_changes(
        spark, source, "sessions", *fields, *TIMELINESS_FIELDS
    )
    sessions = read_merged_documents(spark, source, "sessions", fields, changes=changes)
    return sessions, session_timeliness(spark, source, as_of, changes=changes)


def mart_user_clinical(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Publish and return each participant's eligibility, baseline and latest scores, and suicide-risk priority.

    Writes the mart and ``igi_bands_by_unit`` to ``target``. Neither table contains PII fields.
    """
    users = materialize_users(
        spark, source, "org_id", "city", "forms", "protocols", *SCREENING_FIELDS
    )
    rules = spark.read.parquet(f"{source}/cfg_eligibility_rules.parquet")
    eligibility = clinical.eligibility_allocation(users, rules).select(
        PARTICIPANT, "eligibility_status"
    )

    def is_critical(form: Column) -> Column:
        return greatest(
            *(is_true_string(form[item]) for item in clinical.CRITICAL_ITEMS)
        )

    has_protocol = exists("protocols", lambda form: form["has_protocol"])
    priority = when(exists("protocols", is_critical), True).when(has_protocol, False)
    participants = select_participant_documents(users).select(
        PARTICIPANT, UNIT, priority.alias("srap_priority")
    )

    columns = [
        PARTICIPANT,
        "instrument",
        "assessment_number",
        "assessed_at",
        col("score").cast("double"),
    ]
    attempts = _read_participant_attempts(spark, source, participants)
    responses = _get_latest_responses(
        spark, source, attempts, col("instrument") == "IGI"
    )
    insomnia_scores = _instrument_scores(spark, source, responses, "IGI").dropna(
        subset="assessment_number"
    )
    assessments = (
        clinical.score_change(users)
        .select(*columns)
        .unionByName(insomnia_scores.select(*columns))
    )
    agg_exprs = [F.max("assessed_at").alias("last_assessed_at")]
    measures = []
    for instrument, bands in (SEVERITY | {"IGI": INSOMNIA}).items():
        prefix, assessment_number = instrument.lower(), when(
            col("instrument") == instrument, col("assessment_number")
        )
        count_col, baseline_col, latest_col = (
            f"{prefix}_{measure}" for measure in ("assessments", "baseline", "latest")
        )
        agg_exprs += [
            count(assessment_number).alias(count_col),
            min_by("score", assessment_number).alias(baseline_col),
            max_by("score", assessment_number).alias(latest_col),
        ]
        measures += [
            zeroifnull(count_col).alias(count_col),
            baseline_col,
            latest_col,
            when(col(count_col) > 1, col(latest_col) - col(baseline_col)).alias(
                f"{prefix}_change"
            ),
            bands.label(col(latest_col)).alias(f"{prefix}_nivel"),
        ]
    mart = (
        participants.join(eligibility, PARTICIPANT)
        .join(assessments.groupBy(PARTICIPANT).agg(*agg_exprs), PARTICIPANT, "left")
        .select(
            PARTICIPANT,
            UNIT,
            "eligibility_status",
            *measures,
            "last_assessed_at",
            "srap_priority",
        )
    )

    store = TableStore(spark, target or new_output_path(spark, "clinical-mart"))
    with store.transaction() as txn:
        written_mart = txn.replace("mart_user_clinical", mart)
        txn.replace(
            "igi_bands_by_unit",
            written_mart.groupBy(UNIT, "igi_nivel").agg(
                count("*").alias("participants")
            ),
        )
    return store.read("mart_user_clinical")
