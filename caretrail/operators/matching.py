"""Entity resolution for duplicate accounts and city name variants."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    explode,
    explode_outer,
    left,
    lit,
    replace,
    right,
    sequence,
    sha2,
    shiftright,
    struct,
    substring,
    unhex,
    when,
)

from caretrail.functions.text import (
    extract_digits,
    fold_accents,
    is_filled,
    lower_label,
    strip,
)
from caretrail.operators.components import find_connected_components
from caretrail.operators.curation import PARTICIPANT, select_participant_documents
from caretrail.operators.flatten import with_fields
from caretrail.operators.skew import with_group_totals
from caretrail.sources.payloads import USER
from caretrail.sources.workspace import materialize

# Minimum length for fuzzy matching. Shorter names are too often one edit away from a different valid name.
MIN_TYPO_LENGTH = 6


def duplicate_account_clusters(users: DataFrame) -> DataFrame:
    """Cluster participant accounts that are transitively linked by a shared e-mail, tax number or phone.

    ``person_id`` is the minimum participant id in the cluster and ``accounts`` is the cluster size.
    """
    email = lower_label("email")
    identifiers = {
        "email": when(email != "", email),
        "cpf": _non_placeholder_digits("cpf"),
        "phone": _non_placeholder_digits("phone"),
    }
    # Hash identifiers during the scan so that no plaintext PII is written to the shared folder.
    digests = array(
        *(
            unhex(sha2(concat(lit(f"{id_type}:"), value), 256))
            for id_type, value in identifiers.items()
        )
    )
    accounts = materialize(
        select_participant_documents(users, *identifiers).select(
            PARTICIPANT, digests.alias("digests")
        )
    )
    edges = accounts.select(PARTICIPANT, explode("digests").alias("digest")).dropna()
    clusters = _with_group_id(
        accounts.select(PARTICIPANT),
        find_connected_components(edges, PARTICIPANT, "digest"),
        PARTICIPANT,
    )
    clusters_with_size = with_group_totals(
        clusters, "group_id", [PARTICIPANT], accounts=(F.sum, lit(1))
    )
    return clusters_with_size.select(
        PARTICIPANT, col("group_id").alias("person_id"), "accounts"
    )


def reconcile_ids(users: DataFrame) -> DataFrame:
    """Resolve each user document's master id by priority: respondent id, then payload id, then document id.

    Curation uses only the document id; ``differs_from_document`` flags rows where the master id differs.
    """
    id_fields = {
        "RESOLVED_RESPONDENT": "respondent_id",
        "RESOLVED_USER": "source_user_id",
        "RESOLVED_DOCUMENT": "document_id",
    }
    master_id = coalesce(
        *(when(is_filled(field), col(field)) for field in id_fields.values())
    )
    status = coalesce(
        *(when(is_filled(field), label) for label, field in id_fields.items()),
        lit("UNRESOLVED"),
    )
    return with_fields(users, USER, "respondent_id", "source_user_id").select(
        "document_name",
        master_id.alias(PARTICIPANT),
        status.alias("id_reconciliation_status"),
        (master_id != col("document_id"))
        .eqNullSafe(True)
        .alias("differs_from_document"),
    )


def territory_spelling_dictionary(users: DataFrame) -> DataFrame:
    """Map each city spelling to the most frequent one in its cluster of case, accent and typo variants."""
    cities = select_participant_documents(users).filter(is_filled("city"))
    spellings = materialize(
        cities.groupBy(strip("city").alias("spelling")).agg(
            count("*").alias("participants")
        )
    )
    clusters = _with_group_id(
        spellings,
        find_connected_components(
            _build_typo_patterns(spellings), "spelling", "pattern"
        ),
        "spelling",
    )
    sort_key = struct((-col("participants")).alias("rank"), "spelling")
    ranked = with_group_totals(
        clusters,
        "group_id",
        ["spelling"],
        best=(F.min, sort_key),
        group_spellings=(F.sum, lit(1)),
    )
    return ranked.select(
        "spelling",
        "participants",
        col("best.spelling").alias("canonical_city"),
        "group_spellings",
    )


def _non_placeholder_digits(field: str) -> Column:
    """Extract a field's digits, returning null for placeholders made of one repeated digit."""
    digits = extract_digits(field)
    return when(replace(digits, substring(digits, 1, 1)) != "", digits)


def _build_typo_patterns(spellings: DataFrame) -> DataFrame:
    """Build patterns that two spellings share exactly when their normalized forms are within one edit.

    A pattern is the normalized spelling with a wildcard replacing one character or inserted between
    two. Patterns serve as join keys, which avoids pairwise comparisons.
    """
    normalized = spellings.select("spelling", fold_accents("spelling").alias("fold"))
    length = F.length("fold")
    # Slot 2n inserts the wildcard after n characters, and slot 2n + 1 replaces the next character.
    slots = when(length >= MIN_TYPO_LENGTH, sequence(lit(0), 2 * length))
    prefix_length = shiftright("slot", 1)
    replaced_length = col("slot") % 2
    pattern = struct(
        coalesce(left("fold", prefix_length), "fold").alias("before"),
        right("fold", length - prefix_length - replaced_length).alias("after"),
    )
    return normalized.withColumn("slot", explode_outer(slots)).select(
        "spelling", pattern.alias("pattern")
    )


def _with_group_id(df: DataFrame, components: DataFrame, join_key: str) -> DataFrame:
    return df.join(components, join_key, "left").withColumn(
        "group_id", coalesce("group_id", join_key)
    )
