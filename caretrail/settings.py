"""Default reporting parameters.

Results never depend on the system clock: each job takes its timestamps as arguments and defaults
to these values, so that results are reproducible.
"""

from datetime import UTC, datetime

# As-of time of the stored collection snapshots.
AS_OF = datetime(2026, 4, 26, tzinfo=UTC)

# As-of time of the change logs.
REFRESH_AS_OF = datetime(2026, 5, 17, tzinfo=UTC)

# Weekly reporting dates (Sundays) of the management mart.
REPORTING_WEEKS = (
    AS_OF,
    datetime(2026, 5, 3, tzinfo=UTC),
    datetime(2026, 5, 10, tzinfo=UTC),
    REFRESH_AS_OF,
)

# Earlier sign-ups belong to the pilot and are excluded from the cohort and the rosters.
COHORT_CUTOFF = datetime(2026, 1, 28, tzinfo=UTC)

# The cutoff of the active-user filter that was applied to the flat snapshot.
SNAPSHOT_CUTOFF = datetime(2026, 1, 25, tzinfo=UTC)

# Cutoffs compared by the cutoff audit.
CANDIDATE_CUTOFFS = (datetime(2026, 1, 1, tzinfo=UTC), SNAPSHOT_CUTOFF, COHORT_CUTOFF)

# A journey with no updates for more than this many days is no longer considered recently active.
IDLE_DAYS = 7

# An open session is due this many hours after its last update.
GRACE_HOURS = 72

# A session completed within this many hours of a notification counts as a response to it.
FOLLOW_UP_HOURS = 48

# Small-cell suppression threshold: exported cells with fewer people than this are masked.
MIN_CELL_SIZE = 5

# Default cities and unit broken out in the KPIs.
FOCUS_CITIES = ("São Belquirão", "Valdorim-Açu")
FOCUS_UNITS = ("UBS CENTRAL",)
