"""Payload schemas for each collection. Jobs parse only the fields they select."""

from caretrail.functions.payload import (
    boolean,
    integer,
    is_object,
    json_object,
    keyword,
    member,
    number,
    precise_time,
    struct_array,
    text,
    time,
)

# Suicide-risk protocol items, in the order they are asked.
PROTOCOL_ITEMS = {
    "ideation": keyword("srap.ideation"),
    "method": keyword("srap.method"),
    "plan": keyword("srap.plan"),
    "means": keyword("srap.means"),
    "recent_attempt": keyword("srap.recentAttempt"),
}

_SCORE_FIELDS = {"type": keyword("type"), "score": number("score")}

USER = {
    "source_user_id": text("id"),
    "respondent_id": text("respondent_id"),
    "gender_text": text("gender"),
    "risk_text": text("risk"),
    "group_text": text("group"),
    "source_text": text("source"),
    "source_name": member("source", text("name")),
    "created_at": time("createdAt"),
    "created_at_precise": precise_time("createdAt"),
    # Care unit.
    "org_id": text("organization.id"),
    "org_name": text("organization.name"),
    "city": text("organization.city"),
    "org_validate": text("organization.validate"),
    "organization_json": json_object("organization"),
    # Flags for test and invalid accounts.
    "test_user_text": keyword("isTestUser"),
    "test_text": keyword("isTest"),
    "invalid_text": text("invalid"),
    "test_environment_text": keyword("organization.testEnvironment"),
    # Questionnaires. The first form is the screening.
    "screened_at": time("forms[0].date"),
    "screening_status": text("forms[0].status"),
    "screening_scores": struct_array("forms[0].scores", **_SCORE_FIELDS),
    "forms": struct_array(
        "forms", date=time("date"), scores=struct_array("scores", **_SCORE_FIELDS)
    ),
    "protocols": struct_array(
        "forms", has_protocol=is_object("srap"), **PROTOCOL_ITEMS
    ),
    "form_answers": struct_array(
        "forms",
        type=text("type"),
        status=keyword("status"),
        scores=struct_array("scores", **_SCORE_FIELDS),
        has_protocol=is_object("srap"),
        **PROTOCOL_ITEMS,
    ),
    "baseline_answers": struct_array(
        "baseline[0].answers", variable=keyword("variable"), value=text("value")
    ),
    "baselines": struct_array(
        "baseline",
        answers=struct_array(
            "answers", variable=text("variable"), given=keyword("value")
        ),
    ),
    # Messaging.
    "notifications_text": keyword("whatsapp.authorizedNotifications"),
    "whatsapp_id": text("whatsapp.whatsappId"),
    "whatsapp_last_confirm": text("whatsapp.lastConfirmationResponseAt"),
    # Personal data (PII), not read by any curated table.
    "name": text("name"),
    "email": text("email"),
    "cpf": text("cpf"),
    "phone": text("phone"),
    "born_at": time("birthDate"),
    "consented": boolean("termsOfConsent"),
}

JOURNEY = {
    "owner_param": text("userId").of("path_params"),
    "type_text": text("type"),
    "enabled_text": text("enabled"),
    "is_finished": boolean("isCompleted"),
    "last_session_number": integer("lastSession"),
    "last_access": time("lastAccess"),
    "score_text": text("score"),
}

SESSION = {
    "owner_param": text("userId").of("path_params"),
    "journey_param": text("journeyId").of("path_params"),
    "session_number": integer("sessionNumber"),
    "session_name": text("name"),
    "completed_text": keyword("isCompleted"),
    "completed_before_text": keyword("isCompleted").of("old_data"),
    "completed_date_text": text("completedDate"),
    "steps": struct_array("steps", done=boolean("done")),
    "typed_steps": struct_array("steps", type=text("type"), done=boolean("done")),
    "has_daily_task": is_object("daily"),
    "daily_start": integer("daily.dayStart"),
    "daily_end": integer("daily.dayEnd"),
    "daily_shift": text("daily.shift"),
}

NOTIFICATION = {
    "user_id": text("userId"),
    "created_at": time("createdAt"),
    "type_text": text("type"),
    "channel_text": text("channel"),
    "status_text": keyword("status"),
}

FEEDBACK = {
    "user_id": text("patientId"),
    "created_at": time("createdAt"),
    "type_text": text("type"),
    "source_text": text("source"),
    "rating": number("rating"),
}

FIELDS_BY_COLLECTION = {
    "users": USER,
    "journeys": JOURNEY,
    "sessions": SESSION,
    "notifications": NOTIFICATION,
    "patient_feedback": FEEDBACK,
}
