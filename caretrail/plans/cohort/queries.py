"""Jobs for the reporting cohort, its intermediate transformations, and its participants' scores and sessions."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from caretrail.functions import paths
from caretrail.operators import cohort, exclusions, facts, reports, scores
from caretrail.operators.curation import PARTICIPANT, UNIT, select_participant_documents
from caretrail.operators.reshape import union_with_label
from caretrail.operators.skew import repeat_rows
from caretrail.plans.inputs import PublishedSource, load_cohort, open_layer
from caretrail.settings import AS_OF, COHORT_CUTOFF, FOCUS_CITIES
from caretrail.sources import files, keyed
from caretrail.sources.documents import read_stored
from caretrail.sources.store import TableStore
from caretrail.sources.workspace import materialize, new_output_path

PARTICIPANT_PAGES_TABLE = "participant_pages"

# The pages table gets one partition folder per this many bytes of the users table, and at least MIN_FOLDERS.
USER_BYTES_PER_FOLDER = 512 * 1024 * 1024
MIN_FOLDERS = 4


def dashboard_cohort(
    spark: SparkSession, source: str, cutoff: datetime = COHORT_CUTOFF
) -> DataFrame:
    """Return participants who signed up since the cutoff, with their sessions, unit, current scores and adherence.

    Use ``load_cohort(...).domains`` for separate adherent, non-adherent and people DataFrames.
    """
    return load_cohort(spark, source, cutoff).rows


def cohort_sessions(
    spark: SparkSession, source: str, cutoff: datetime = COHORT_CUTOFF
) -> DataFrame:
    """Return the cohort rows before unit cleaning and adherence classification."""
    return load_cohort(spark, source, cutoff).unclassified_rows


def filter_cohort_cutoff(
    spark: SparkSession, source: str, cutoff: datetime = COHORT_CUTOFF
) -> DataFrame:
    """Return the curated participants who signed up at or after the cutoff."""
    return exclusions.filter_cohort_cutoff(
        open_layer(spark, source).participants, cutoff
    )


def clean_territory(spark: SparkSession, source: str) -> DataFrame:
    """Return every participant with each cleaned unit name and city that the reports would show for them."""
    layer = open_layer(spark, source, shared=["users"])
    return cohort.clean_territory(
        facts.join_unit_directory(
            layer.participants.select(PARTICIPANT, UNIT), layer.units.distinct()
        )
    )


def classify_adherence(spark: SparkSession, source: str) -> DataFrame:
    """Classify adherence for each unit assignment in ``clean_territory``, regardless of sign-up date."""
    return cohort.classify_adherence(clean_territory(spark, source))


def split_domains(
    spark: SparkSession, source: str, cutoff: datetime = COHORT_CUTOFF
) -> DataFrame:
    """Label cohort rows by ``domain``: ``adherent``, ``non_adherent``, and ``people`` (without session columns)."""
    domains = cohort.split_domains(
        materialize(load_cohort(spark, source, cutoff).counted_rows)
    )
    return repeat_rows(
        union_with_label("domain", domains._asdict()).fillna(
            {cohort.ROW_WEIGHT_COL: 1}
        ),
        cohort.ROW_WEIGHT_COL,
    )


def participant_profiles(
    spark: SparkSession,
    source: str,
    cutoff: datetime = COHORT_CUTOFF,
    ids: Sequence[str] = (),
) -> DataFrame:
    """Return each adherent participant's unit, gender, current scores and bands, optionally filtered by ``ids``."""
    return cohort.participant_profiles(
        load_cohort(spark, source, cutoff).users.filter(col("is_adherent")), ids
    )


def participant_lookup(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    ids: Sequence[str] = (),
    cutoff: datetime = COHORT_CUTOFF,
) -> DataFrame:
    """Return one page record per adherent participant: profile, current scores, score history and sessions.

    Without ``ids``, all pages are republished to ``target`` and returned. With ``ids``, only those pages are
    fetched from ``target``, and ``source`` is read only if the pages table does not exist yet.
    """
    store = TableStore(spark, target or new_output_path(spark, "pages"))
    if not ids or PARTICIPANT_PAGES_TABLE not in store:
        reporting_cohort = cohort.Cohort(
            open_layer(spark, source, shared=["users", "journeys"]), cutoff
        )
        history = scores.score_history(reporting_cohort.layer.assessments)
        pages = reports.participant_pages(
            reporting_cohort.people, reporting_cohort.people_sessions, history
        )
        users_table = (
            "cur_participant"
            if isinstance(source, PublishedSource)
            else "users_raw_latest.parquet"
        )
        num_folders = max(
            MIN_FOLDERS,
            files.size_in_bytes(spark, f"{source}/{users_table}")
            // USER_BYTES_PER_FOLDER,
        )
        with store.transaction() as txn:
            keyed.write_keyed(
                txn, PARTICIPANT_PAGES_TABLE, pages, "user_id", num_folders
            )
    return (
        keyed.fetch_by_keys(store, PARTICIPANT_PAGES_TABLE, ids)
        if ids
        else store.read(PARTICIPANT_PAGES_TABLE)
    )


def filter_city_unit(
    spark: SparkSession,
    source: str,
    cutoff: datetime = COHORT_CUTOFF,
    selection: cohort.CityUnitFilter = cohort.CityUnitFilter(cities=FOCUS_CITIES),
) -> DataFrame:
    """Return the participant profiles in the selected cities and units."""
    return cohort.filter_city_unit(load_cohort(spark, source, cutoff).people, selection)


def latest_score(spark: SparkSession, source: str) -> DataFrame:
    """Return each participant's most recent score per instrument."""
    return scores.latest_score(open_layer(spark, source).assessments)


def current_scores(spark: SparkSession, source: str) -> DataFrame:
    """Return PHQ and GAD values per participant: the higher of the form and journey scores, and the more recent."""
    return scores.current_scores(open_layer(spark, source).assessments)


def severity_bands(spark: SparkSession, source: str) -> DataFrame:
    """Return all current scores with their severity bands; a missing score is labelled N/D."""
    return cohort.severity_bands(
        current_scores(spark, source).select("participant_id", "phq_score", "gad_score")
    )


def score_history(
    spark: SparkSession, source: str, ids: Sequence[str] = ()
) -> DataFrame:
    """Return PHQ and GAD scores with their origin, newest first, optionally filtered by ``ids``.

    On tables written by ``publish_layers``, the read is pruned to each id's bucket and row group.
    """
    version = (
        isinstance(source, PublishedSource)
        and ids
        and TableStore(spark, source).version("cur_score_d2")
    )
    return scores.score_history(
        version.read(spark) if version else open_layer(spark, source).assessments, ids
    )


def score_context(spark: SparkSession, source: str) -> DataFrame:
    """Return every score with the context in which it was recorded: screening, journey or session."""
    context = paths.score_context(col("source_document_name")).alias("contexto")
    return open_layer(spark, source).assessments.select(
        "source_document_name", "instrument", "score_total", context
    )


def age_bands(spark: SparkSession, source: str, as_of: datetime = AS_OF) -> DataFrame:
    """Return each participant's age and age band, without the birth date."""
    participants = select_participant_documents(
        read_stored(spark, source, "users"), "born_at"
    )
    return reports.age_bands(
        participants.select(PARTICIPANT, "born_at"), "born_at", as_of
    )


def session_timeline(
    spark: SparkSession, source: str, cutoff: datetime = COHORT_CUTOFF
) -> DataFrame:
    """Return each adherent participant's sessions by session number, with their completion status."""
    return reports.session_timeline(load_cohort(spark, source, cutoff).people_sessions)


def session_progress(
    spark: SparkSession, source: str, cutoff: datetime = COHORT_CUTOFF
) -> DataFrame:
    """Return the distinct session count, completed count and completion rate per adherent participant."""
    return reports.session_progress(load_cohort(spark, source, cutoff).people_sessions)
