"""Reconstruct each participant's path through forms and sessions, including the drop-off point.

A missing answer is ambiguous: the question may not have been asked, it may have been skipped, or
it may be where the participant dropped off. Joining the answers to the template and its branch rules
distinguishes these cases. Each item gets one outcome:

* ``NOT_ASKED``: a branch rule excluded it from the participant's path.
* ``ANSWERED``: it was answered, or the step was completed.
* ``SKIPPED``: it has no answer, but the participant continued or finished.
* ``ABANDONED``: the first unanswered item on the path after the last answer of an unfinished attempt.
* ``NOT_REACHED``: it comes after the abandoned item.
* ``UNOBSERVED``: a daily task assigned by a session document. Documents record no answers to these.

``response_paths`` builds paths from item responses and the template and rule tables. ``participant_paths``
builds them from user and session documents, at a coarser grain: whole scales instead of their items.
``build_path_steps`` returns only the items an attempt actually visited, up to the one where it stopped.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_contains,
    array_except,
    array_max,
    array_min,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    count_distinct,
    count_if,
    explode,
    flatten,
    get,
    inline,
    isnotnull,
    isnull,
    lit,
    lower,
    map_from_entries,
    min_by,
    pmod,
    posexplode,
    row_number,
    size,
    sort_array,
    struct,
    transform,
    try_element_at,
    when,
    xxhash64,
    zeroifnull,
)

from caretrail.functions.measures import percent
from caretrail.functions.payload import first_match
from caretrail.functions.text import fill_blank, is_filled, lower_label
from caretrail.functions.vocabularies import INSTRUMENTS
from caretrail.operators.curation import (
    PARTICIPANT,
    cur_session,
    select_participant_documents,
)
from caretrail.operators.ordering import max_before, with_sequence_aggregates
from caretrail.operators.roster import BASELINE_VARIABLES
from caretrail.operators.skew import GROUP_SALT_BUCKETS, hot_key_join, lookup_join
from caretrail.sources.payloads import PROTOCOL_ITEMS
from caretrail.sources.workspace import materialize, stage

FLOW_FIELDS = ("org_id", "city", "form_answers", "baselines")

# Sentinel greater than any item order. Rules without a target jump here.
_END_ITEM_ORDER = 2**63 - 1


@dataclass(frozen=True)
class Question:
    """A template item. With ``asked_if``, it is asked only if that variable has the given (lowercase) answer."""

    variable: str
    asked_if: tuple[str, str] | None = None


# Screening and follow-up: both scales, then the suicide-risk protocol if it was opened.
ASSESSMENT_TEMPLATE = (
    *map(Question, INSTRUMENTS),
    *(Question(item, asked_if=("has_protocol", "true")) for item in PROTOCOL_ITEMS),
)
BASELINE_TEMPLATE = tuple(map(Question, ("schooling", *BASELINE_VARIABLES)))


def build_path_steps(
    attempts: DataFrame, responses: DataFrame, items: DataFrame, rules: DataFrame
) -> DataFrame:
    """Return one row per attempt and visited item, with its answer. Takes the same inputs as ``response_paths``.

    Items are ANSWERED or SKIPPED, except that the first required item after the last answer is STOPPED
    and ends the path. Each attempt is traversed within a single row, whose size is bounded by its template.
    """
    answers = responses.filter(col("response_status") == "VALID")
    items = _renumber_template_items(items)

    def build_entry(item: Column, answer: Column, resume_at: Column) -> Column:
        item_fields = (
            item[name].alias(name) for name in ("item_order", "item_id", "is_required")
        )
        return struct(
            *item_fields, answer.alias("response_value"), resume_at.alias("resume_at")
        )

    template_items = items.select("template_id", "item_id", "item_order", "is_required")
    jumps = _resolve_skip_rules(attempts, answers, items, rules)
    attempt_entries = _with_template_entries(
        attempts, template_items, answers, col("response_value"), jumps, build_entry
    )

    def visit_item(path: Column, item: Column) -> Column:
        is_bypassed = item["item_order"] < get(path, size(path) - 1)["resume_at"]
        return when(is_bypassed, path).otherwise(array_append(path, item))

    def item_orders_where(condition: Callable[[Column], Column]) -> Column:
        return F.filter("path", condition)["item_order"]

    last_answer_order = zeroifnull(
        array_max(item_orders_where(lambda item: item["response_value"].isNotNull()))
    )
    stop_order = array_min(
        item_orders_where(
            lambda item: item["is_required"] & (item["item_order"] > col("last_answer"))
        )
    )
    is_stop = col("step.item_order") == col("stop")
    status = when(isnotnull("step.response_value"), "ANSWERED").when(is_stop, "STOPPED")
    return (
        attempt_entries.withColumn(
            "path", aggregate("entries", F.slice("entries", 1, 0), visit_item)
        )
        .withColumn("last_answer", last_answer_order)
        .withColumn("stop", coalesce(stop_order, lit(_END_ITEM_ORDER)))
        .select("*", posexplode("path").alias("index", "step"))
        .filter(col("step.item_order") <= col("stop"))
        .select(
            "attempt_id",
            PARTICIPANT,
            "template_id",
            (col("index").cast("long") + 1).alias("step_number"),
            "step.item_id",
            "step.response_value",
            status.otherwise("SKIPPED").alias("item_status"),
        )
    )


def _with_template_entries(
    attempts: DataFrame,
    template_items: DataFrame,
    answers: DataFrame,
    answer_col: Column,
    jumps: DataFrame,
    build_entry: Callable[[Column, Column, Column], Column],
) -> DataFrame:
    """Add ``entries`` to each attempt: one ``build_entry(item, answer, resume_at)`` per template item, in order.

    Answers and jumps are aggregated to one row per attempt before the template is joined. This avoids
    shuffling a row for every item that might have been asked, and keeps item metadata out of the shuffle.
    """

    def collect_item_map(df: DataFrame, value: Column, output_col: str) -> DataFrame:
        item_values = df.dropna(subset="item_id").select(
            "attempt_id", "item_id", value.alias("value")
        )
        per_item = (
            item_values.repartition("attempt_id")
            .groupBy("attempt_id", "item_id")
            .agg(F.max("value").alias("value"))
        )
        item_map = map_from_entries(collect_list(struct("item_id", "value")))
        return (
            per_item.groupBy("attempt_id").agg(item_map.alias(output_col)).hint("merge")
        )

    def populate_entry(item: Column) -> Column:
        return build_entry(
            item,
            *(try_element_at(name, item["item_id"]) for name in ("answers", "jumps"))
        )

    item_metadata = struct(
        "item_order", *template_items.drop("template_id", "item_order").columns
    )
    templates = template_items.groupBy("template_id").agg(
        sort_array(collect_list(item_metadata)).alias("template")
    )
    attempt_maps = (
        attempts.select("attempt_id", PARTICIPANT, "template_id")
        .join(collect_item_map(answers, answer_col, "answers"), "attempt_id", "left")
        .join(collect_item_map(jumps, col("resume_at"), "jumps"), "attempt_id", "left")
    )
    joined = lookup_join(attempt_maps, templates, "template_id", ["attempt_id"])
    return joined.withColumn("entries", transform("template", populate_entry)).drop(
        "answers", "jumps"
    )


def _renumber_template_items(items: DataFrame) -> DataFrame:
    """Renumber ``item_order`` from 1 within each template, breaking ties by ascending ``item_id``."""
    order = row_number().over(
        Window.partitionBy("template_id").orderBy("item_order", "item_id")
    )
    return materialize(items.withColumn("item_order", order.cast("long")))


def response_paths(
    attempts: DataFrame, responses: DataFrame, items: DataFrame, rules: DataFrame
) -> DataFrame:
    """Return one row per attempt and template item, with its outcome.

    ``attempts`` and ``responses`` are the participant rows of ``flow_attempts`` and ``cur_item_response``.
    ``items`` and ``rules`` have the columns of ``meta_item`` and ``meta_branch_rule``. Only valid responses
    count as answers. An attempt is finished if no required item on its path follows its last answer.
    """
    answers = responses.filter(col("response_status") == "VALID")
    items = _renumber_template_items(items)
    kind = col("template_kind")
    version = concat(lit("v"), "template_version")
    template_items = items.select(
        "template_id",
        "item_id",
        "item_order",
        concat_ws(
            "/", lower(kind), "journey_id", "session_number", "template_name", version
        ).alias("flow"),
        when(kind == "FORM", "QUESTION")
        .when(kind == "SESSION", "STEP")
        .otherwise(kind)
        .alias("item_kind"),
        col("item_code").alias("item"),
        "item_type",
        col("is_required").eqNullSafe(True).alias("required"),
    )

    def build_entry(item: Column, answered: Column, resume_at: Column) -> Column:
        item_fields = (
            item[name].alias(name)
            for name in ("item_order", "item_kind", "item", "item_type", "required")
        )
        return struct(
            *item_fields,
            answered.eqNullSafe(True).alias("answered"),
            resume_at.alias("resume_at")
        )

    jumps = _resolve_skip_rules(attempts, answers, items, rules)
    attempt_entries = _with_template_entries(
        attempts, template_items, answers, isnotnull("response_id"), jumps, build_entry
    )

    def visit_item(state: Column, item: Column) -> Column:
        asked = coalesce(item["item_order"] >= state["resume_at"], lit(True))
        resume_at = when(asked, item["resume_at"]).otherwise(state["resume_at"])
        has_pending_required = ~item["answered"] & (
            state["owing"] | (asked & item["required"])
        )
        entry = _item_struct(
            item["item_kind"], item["item"], item["item_type"], asked, item["answered"]
        )
        return struct(
            resume_at.alias("resume_at"),
            has_pending_required.alias("owing"),
            array_append(state["items"], entry).alias("items"),
        )

    initial_state = struct(lit(None), lit(False), array()).cast(
        "struct<resume_at: long, owing: boolean, items: array<struct<"
        "item_kind: string, item: string, item_type: string, asked: boolean, answered: boolean>>>"
    )
    attempt_paths = attempt_entries.withColumn(
        "walk", aggregate("entries", initial_state, visit_item)
    ).select(
        PARTICIPANT,
        array_min("template.flow").alias("flow"),
        concat(lit("attempts/"), "attempt_id").alias("attempt"),
        (~col("walk.owing")).alias("finished"),
        "walk.items",
    )
    return _derive_item_outcomes(attempt_paths, "RESPONSES")


def _resolve_skip_rules(
    attempts: DataFrame, answers: DataFrame, items: DataFrame, rules: DataFrame
) -> DataFrame:
    """Return ``resume_at``, the item order to jump to, for each attempt and item with a matching rule.

    A rule is valid only if it jumps forward within its template, or to the end. If several rules match,
    the lowest ``rule_id`` takes precedence.
    """

    def select_item_positions(id_column: str, alias: str) -> DataFrame:
        return items.select(
            col("item_id").alias(id_column),
            struct("template_id", "item_order").alias(alias),
        )

    source = col("own")
    tested = col("tested")
    target = col("target")
    is_forward_jump = (target["template_id"] == source["template_id"]) & (
        target["item_order"] > source["item_order"]
    )
    valid_rules = (
        rules.join(select_item_positions("item_id", "own"), "item_id")
        .join(select_item_positions("based_item_id", "tested"), "based_item_id")
        .join(select_item_positions("go_to_item_id", "target"), "go_to_item_id", "left")
        .filter(isnull("go_to_item_id") | is_forward_jump)
        .select(
            "own.template_id",
            "rule_id",
            "item_id",
            "based_item_id",
            "match_values",
            tested["template_id"].alias("tested_template"),
            coalesce(target["item_order"], lit(_END_ITEM_ORDER)).alias("resume_at"),
        )
    )
    attempt_rules = lookup_join(attempts, valid_rules, "template_id", ["attempt_id"])
    is_same_template = col("tested_template") == col("template_id")
    same_template_rules = attempt_rules.filter(is_same_template).withColumn(
        "tested_attempt", col("attempt_id")
    )

    # A cross-template rule is evaluated against the participant's latest attempt at the referenced template that
    # was opened strictly earlier. Rule rows therefore sort before attempt rows with the same timestamp.
    referenced_templates = (
        valid_rules.filter(~is_same_template).select("tested_template").distinct()
    )
    candidate_attempts = attempts.withColumnRenamed("template_id", "tested_template")
    candidate_attempts = lookup_join(
        candidate_attempts, referenced_templates, "tested_template", ["attempt_id"]
    )
    cross_template_rules = with_sequence_aggregates(
        attempt_rules.filter(~is_same_template)
        .unionByName(candidate_attempts, allowMissingColumns=True)
        .dropna(subset="opened_at"),
        [PARTICIPANT, "tested_template"],
        ["opened_at", asc_nulls_last("rule_id"), "attempt_id"],
        latest=max_before(when(isnull("rule_id"), struct("opened_at", "attempt_id"))),
    )
    cross_template_rules = cross_template_rules.dropna(
        subset=["rule_id", "latest"]
    ).withColumn("tested_attempt", col("latest.attempt_id"))
    tested_answers = answers.select(
        col("attempt_id").alias("tested_attempt"),
        col("item_id").alias("based_item_id"),
        "response_value",
    )
    # Prefilter so that only answers matching some rule's values are shuffled.
    match_values = valid_rules.select(
        "based_item_id", explode("match_values").alias("value")
    )
    match_values = match_values.groupBy("based_item_id").agg(
        collect_set("value").alias("awaited")
    )
    tested_answers = lookup_join(
        tested_answers, match_values, "based_item_id", ["tested_attempt"]
    )
    tested_answers = tested_answers.filter(
        array_contains("awaited", col("response_value"))
    ).drop("awaited")
    return (
        same_template_rules.unionByName(
            cross_template_rules.select(*same_template_rules.columns)
        )
        .join(tested_answers, ["tested_attempt", "based_item_id"])
        .filter(array_contains("match_values", col("response_value")))
        .groupBy("attempt_id", "item_id")
        .agg(min_by("resume_at", "rule_id").alias("resume_at"))
    )


def participant_paths(
    users: DataFrame,
    session_documents: DataFrame,
    assessment: Sequence[Question] = ASSESSMENT_TEMPLATE,
    baseline: Sequence[Question] = BASELINE_TEMPLATE,
) -> DataFrame:
    """Return one row per participant, form or session attempt, and item, with its outcome.

    A session defines its own template: its steps, then its daily task if it has one. Each baseline entry
    is an attempt, with any questions missing from the template appended at the end. ``users`` is read
    twice, so it is best to parse it to ``FLOW_FIELDS`` beforehand.
    """
    participants = select_participant_documents(users, *FLOW_FIELDS)
    sessions = _extract_session_attempts(session_documents, participants)
    return _derive_item_outcomes(
        _extract_form_attempts(participants, assessment, baseline).unionByName(
            sessions
        ),
        "DOCUMENTS",
    )


def _derive_item_outcomes(attempts: DataFrame, evidence: str) -> DataFrame:
    """Explode each attempt into one row per item, with its outcome. A null ``answered`` means UNOBSERVED."""

    def indices_where(condition: Callable[[Column, Column], Column]) -> Column:
        return transform(
            "items", lambda item, index: when(condition(item, index), index)
        )

    last_answer_index = coalesce(
        array_max(indices_where(lambda item, index: item["answered"])), lit(-1)
    )
    next_unanswered_index = array_min(
        indices_where(
            lambda item, index: item["asked"]
            & ~item["answered"]
            & (index > col("last_answer"))
        )
    )
    attempts_with_exit = attempts.withColumn(
        "last_answer", last_answer_index
    ).withColumn("exit", when(~col("finished"), next_unanswered_index))
    outcome = (
        when(col("entry.answered"), "ANSWERED")
        .when(isnull("entry.answered"), "UNOBSERVED")
        .when(~col("entry.asked"), "NOT_ASKED")
        .when(col("index") == col("exit"), "ABANDONED")
        .when(col("index") > col("exit"), "NOT_REACHED")
        .otherwise("SKIPPED")
    )
    return attempts_with_exit.select(
        "*", posexplode("items").alias("index", "entry")
    ).select(
        PARTICIPANT,
        lit(evidence).alias("evidence"),
        "flow",
        "attempt",
        (col("index").cast("long") + 1).alias("position"),
        "entry.item_kind",
        "entry.item",
        "entry.item_type",
        outcome.alias("outcome"),
    )


def abandonment_by_item(paths: DataFrame) -> DataFrame:
    """Count the attempts that reached each flow item, by outcome, and compute the abandonment rate."""
    outcome = col("outcome")
    reached = count_if(outcome.isin("ANSWERED", "SKIPPED", "ABANDONED"))
    abandoned = count_if(outcome == "ABANDONED")
    return paths.groupBy("evidence", "flow", "item_kind", "item", "item_type").agg(
        reached.alias("reached"),
        count_if(outcome == "ANSWERED").alias("answered"),
        count_if(outcome == "SKIPPED").alias("skipped"),
        abandoned.alias("abandoned"),
        count_distinct(when(outcome == "ABANDONED", col(PARTICIPANT))).alias(
            "abandoning_participants"
        ),
        percent(abandoned, reached).alias("abandonment_pct"),
    )


def _item_struct(
    kind: Column | str,
    name: Column | str,
    item_type: Column | None,
    asked: Column,
    answered: Column,
) -> Column:
    return struct(
        lit(kind).alias("item_kind"),
        lit(name).alias("item"),
        lit(item_type).cast("string").alias("item_type"),
        asked.alias("asked"),
        answered.alias("answered"),
    )


def _attempt(flow: Column, attempt: Column, finished: Column, items: Column) -> Column:
    return struct(
        flow.alias("flow"),
        attempt.alias("attempt"),
        finished.alias("finished"),
        items.alias("items"),
    )


def _build_question_items(
    template: Sequence[Question], get_answer: Callable[[str], Column]
) -> Column:
    """Build the array of template items for one attempt. ``get_answer`` returns a variable's answer as a string."""

    def is_asked(question: Question) -> Column:
        if question.asked_if is None:
            return lit(True)
        variable, expected = question.asked_if
        return lower_label(get_answer(variable)).eqNullSafe(expected)

    return array(
        *(
            _item_struct(
                "QUESTION",
                question.variable,
                None,
                is_asked(question),
                is_filled(get_answer(question.variable)),
            )
            for question in template
        )
    )


def _extract_form_attempts(
    participants: DataFrame,
    assessment: Sequence[Question],
    baseline: Sequence[Question],
) -> DataFrame:
    def build_form_attempt(form: Column, index: Column) -> Column:
        def get_answer(variable: str) -> Column:
            if variable in INSTRUMENTS:
                return first_match(form["scores"], "type", variable, "score").cast(
                    "string"
                )
            return form[variable].cast("string")

        return _attempt(
            concat(lit("form/"), fill_blank(lower_label(form["type"]), "unknown")),
            concat(lit("forms/"), index.cast("string")),
            lower_label(form["status"]).eqNullSafe("completed"),
            _build_question_items(assessment, get_answer),
        )

    def build_baseline_attempt(entry: Column, index: Column) -> Column:
        def get_answer(variable: Column | str) -> Column:
            return first_match(entry["answers"], "variable", variable, "given")

        template_variables = lit([question.variable for question in baseline])
        extra_items = transform(
            array_except(
                array_compact(entry["answers"]["variable"]), template_variables
            ),
            lambda variable: _item_struct(
                "QUESTION", variable, None, lit(True), is_filled(get_answer(variable))
            ),
        )
        # Baselines have no status, so one that ends with unanswered questions counts as abandoned.
        attempt_name = concat(lit("baseline/"), index.cast("string"))
        return _attempt(
            lit("form/baseline"),
            attempt_name,
            lit(False),
            concat(_build_question_items(baseline, get_answer), extra_items),
        )

    attempts = array(
        transform("form_answers", build_form_attempt),
        transform("baselines", build_baseline_attempt),
    )
    return participants.select(PARTICIPANT, inline(flatten(array_compact(attempts))))


def _extract_session_attempts(
    session_documents: DataFrame, participants: DataFrame
) -> DataFrame:
    curated = cur_session(
        session_documents,
        keep=("document_name", "typed_steps", "has_daily_task", "daily_shift"),
    )
    # The long document name is only needed to salt hot keys (shared accounts), so a few bits of its hash suffice.
    salt = (
        pmod(xxhash64("document_name"), lit(16 * GROUP_SALT_BUCKETS))
        .cast("int")
        .alias("spread")
    )
    session_columns = (
        "journey_id",
        "session_document_id",
        "session_number",
        "is_completed",
    )
    projected = curated.select(
        PARTICIPANT,
        salt,
        *session_columns,
        "typed_steps",
        "has_daily_task",
        "daily_shift"
    )
    sessions = hot_key_join(
        stage(projected, "sessions"),
        participants.select(PARTICIPANT),
        PARTICIPANT,
        ["spread"],
    )

    def build_step_item(step: Column, index: Column) -> Column:
        name = concat(lit("step "), (index + 1).cast("string"))
        return _item_struct(
            "STEP", name, step["type"], lit(True), step["done"].eqNullSafe(True)
        )

    steps = transform("typed_steps", build_step_item)
    shift = fill_blank(lower_label("daily_shift"), "any time")
    unobserved = lit(None).cast("boolean")
    daily_task = when(
        col("has_daily_task"),
        array(_item_struct("DAILY_TASK", shift, None, lit(True), unobserved)),
    )
    session_number = coalesce(col("session_number").cast("string"), lit("unnumbered"))
    attempt = _attempt(
        concat_ws("/", lit("session"), "journey_id", session_number),
        concat(lit("sessions/"), "session_document_id"),
        col("is_completed"),
        flatten(array_compact(array(steps, daily_task))),
    )
    return sessions.select(PARTICIPANT, attempt.alias("traced")).select(
        PARTICIPANT, "traced.*"
    )
