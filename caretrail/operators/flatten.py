"""Parse JSON payloads and raw text into typed columns."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from caretrail.functions.casts import CASTS
from caretrail.functions.payload import FIELD_TYPES, Field, first_match, payload_columns
from caretrail.functions.text import (
    fill_blank,
    lower_label,
    strip,
    title_label,
    upper_label,
)

CASE_NORMALIZERS = {
    "keep": strip,
    "upper": upper_label,
    "lower": lower_label,
    "title": title_label,
}


def flatten_documents(
    documents: DataFrame, fields: Mapping[str, Field | tuple[str, str]]
) -> DataFrame:
    """Add one typed column per field, parsing each row once.

    Each field is a ``Field`` from ``functions.payload`` or a (path, type) pair such as ``("createdAt", "time")``.
    """
    if not fields:
        return documents
    named_fields = tuple(
        (name, field if isinstance(field, Field) else FIELD_TYPES[field[1]](field[0]))
        for name, field in fields.items()
    )
    return documents.select("*", payload_columns(named_fields))


def with_fields(
    documents: DataFrame, schema: Mapping[str, Field], *names: str
) -> DataFrame:
    """Add the named fields from a payload schema, skipping those that already exist as columns.

    Operators request their fields through this function, so they accept both raw documents and
    documents that were parsed once and shared across operators.
    """
    missing = set(names) - set(documents.columns)
    if unknown := missing - set(schema):
        raise KeyError(
            f"Neither a column nor a declared field: {', '.join(sorted(unknown))}"
        )
    return flatten_documents(
        documents, {name: field for name, field in schema.items() if name in missing}
    )


def lookup_in_array(
    df: DataFrame,
    array_col: str,
    key_field: str,
    value_field: str,
    lookups: Mapping[str, str],
) -> DataFrame:
    """Add a column per (column name, key) in ``lookups``, holding ``value_field`` of the first matching element."""
    return df.withColumns(
        {
            name: first_match(array_col, key_field, key, value_field)
            for name, key in lookups.items()
        }
    )


def cast_lenient(df: DataFrame, column_types: Mapping[str, str]) -> DataFrame:
    """Cast text columns to ``integer``, ``whole_number``, ``number`` or ``boolean``. Invalid values become null."""
    return df.withColumns(
        {name: CASTS[type_name](col(name)) for name, type_name in column_types.items()}
    )


def normalize_text(
    df: DataFrame, rules: Mapping[str, tuple[str, str | None]]
) -> DataFrame:
    """Trim and normalize text columns. Each rule is a ``CASE_NORMALIZERS`` key and a sentinel for blank values."""
    return df.withColumns(
        {
            name: fill_blank(CASE_NORMALIZERS[case](name), sentinel)
            for name, (case, sentinel) in rules.items()
        }
    )
