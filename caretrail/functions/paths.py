"""Extract metadata from document paths (``.../users/<id>/journeys/<id>/sessions/<id>``)."""

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, regexp_extract, when

from caretrail.functions.text import fill_blank

# User ID patterns for the curated layer, the score table and the rosters, respectively.
CURATED_USER_ID_PATTERN = r"documents/users/([^/]*)"
SCORE_USER_ID_PATTERN = r"documents/users/([^/]+)"
ROSTER_USER_ID_PATTERN = r"/users/([^/]+)/"

SESSION_ID_PATTERN = r"(?:^|/)sessions/([^/]*)"


def extract_user_id(
    path: Column | str, pattern: str = CURATED_USER_ID_PATTERN
) -> Column:
    """Extract the user ID from a document path; null if there is none."""
    return fill_blank(regexp_extract(path, pattern, 1), None)


def score_context(path: Column) -> Column:
    """Label the context in which a score was recorded: screening, journey or session."""
    return (
        when(path.isNull() | (path == ""), "Vínculo não observável")
        .when(~path.contains("journeys/"), "Triagem/Baseline")
        .when(
            path.rlike(SESSION_ID_PATTERN),
            concat(lit("Sessão "), regexp_extract(path, SESSION_ID_PATTERN, 1)),
        )
        .otherwise("Jornada")
    )
