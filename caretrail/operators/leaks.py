"""Detect PII in tables, regardless of column names. Matched values are never exposed.

``suspicious_columns`` matches on format only: email addresses, and tax numbers (CPF) with valid check
digits. ``KnownPiiValues`` matches against users' actual names and numbers. Either can validate an export or
a publication, as the ``inspect`` callback of an ``ExportFolder`` or a ``QualityGate``.
"""

import secrets
from collections.abc import Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_join,
    array_union,
    bool_or,
    col,
    collect_set,
    concat,
    exists,
    explode,
    flatten,
    greatest,
    isnull,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    replace,
    sha2,
    size,
    substring,
    transform,
    unhex,
    when,
)

from caretrail.functions.measures import total
from caretrail.functions.text import extract_digits
from caretrail.operators.flatten import with_fields
from caretrail.operators.reshape import explode_rows, union_with_label, join_aggregates
from caretrail.operators.sieve import MAY_MATCH_COL, sifted
from caretrail.operators.skew import hot_key_join
from caretrail.sources.payloads import USER
from caretrail.sources.tables import create_literal_df
from caretrail.sources.workspace import stage

EMAIL_PATTERN = r"[A-Za-z0-9]@[A-Za-z0-9-]++\.[A-Za-z]"

# Eleven digits, unformatted or grouped as in 000.000.000-00.
CPF = r"(?<![0-9])[0-9]{3}[. ]?[0-9]{3}[. ]?[0-9]{3}[-. ]?[0-9]{2}(?![0-9])"

# Separators allowed within a number, and the minimum length for a number to count as identifying.
NUMERAL_SEPARATORS = r"[.\- ()]+"
MIN_DIGITS = 8

# Amount of text each task buffers before computing value counts.
CHUNK_BYTES = 32 * 1024 * 1024

_PII_TYPES = ("cpf", "phone", "name")
_COLUMN_KEY = ["table_name", "column_name"]


def is_valid_cpf(number: Column) -> Column:
    """Check that an 11-digit number ends in two valid CPF check digits and is not a single repeated digit."""

    def digit_at(position: int) -> Column:
        return F.ascii(substring(number, position, 1)) - ord("0")

    def is_valid_check_digit(position: int) -> Column:
        weighted_sum = sum(digit_at(i) * (position + 1 - i) for i in range(1, position))
        return weighted_sum * 10 % 11 % 10 == digit_at(position)

    return (
        _has_multiple_distinct_digits(number)
        & is_valid_check_digit(10)
        & is_valid_check_digit(11)
    )


def contains_pii(text: Column) -> Column:
    """Check whether the text contains an email address or a valid CPF."""
    cpf_candidates = transform(
        regexp_extract_all(text, lit(CPF), 0), lambda match: extract_digits(match)
    )
    return text.rlike(EMAIL_PATTERN) | exists(cpf_candidates, is_valid_cpf)


def suspicious_columns(table: DataFrame) -> list[str]:
    """Return the string and bigint columns with any value flagged by ``contains_pii``, using a single scan."""
    columns = [name for name, dtype in table.dtypes if dtype in ("string", "bigint")]
    if not columns:
        return []
    pii_flags = table.agg(
        *(bool_or(contains_pii(_quoted_col(name).cast("string"))) for name in columns)
    ).first()
    return [name for name, has_pii in zip(columns, pii_flags, strict=True) if has_pii]


class KnownPiiValues:
    """Full names, tax numbers and phone numbers from user documents, used to detect leaks in other tables.

    Values are hashed with a random per-instance secret, so no plaintext is written to the shared folder.
    """

    def __init__(self, users: DataFrame):
        self._secret = secrets.token_hex(16)
        values = [
            (pii_type, extract_digits(pii_type), 0) for pii_type in ("cpf", "phone")
        ]
        values.append(("name", array_join("words", " "), size("words")))
        user_pii = with_fields(users, USER, *_PII_TYPES).withColumn(
            "words", _tokenize("name")
        )
        user_pii = user_pii.select(explode_rows(("kind", "value", "n_words"), values))
        is_identifying_number = (
            F.length("value") >= MIN_DIGITS
        ) & _has_multiple_distinct_digits(col("value"))
        identifiers = user_pii.filter(
            when(col("kind") == "name", col("n_words") >= 2).otherwise(
                is_identifying_number
            )
        )
        self._known = stage(
            identifiers.select(self._digest("value"), "kind", "n_words").distinct(),
            "known-digests",
        )
        self._name_lengths = sorted(
            set(self._known.agg(collect_set("n_words")).first()[0]) - {0}
        )

    def audit(self, tables: Mapping[str, DataFrame]) -> DataFrame:
        """Count non-null ``cells`` and matches by PII type for each table and string column, with a ``passed`` flag.

        Number matching ignores punctuation. Name matching ignores case and word separators.
        """
        string_columns = {
            name: [column for column, dtype in df.dtypes if dtype == "string"]
            for name, df in tables.items()
        }
        column_keys = [
            (name, column)
            for name, columns in string_columns.items()
            for column in columns
        ]
        columns = create_literal_df(
            self._known.sparkSession,
            column_keys,
            "table_name string, column_name string",
        )

        # Duplicate values within a chunk are scanned once. Text is scanned map-side and never shuffled.
        value_counts = {
            name: _value_counts(df, string_columns[name]) for name, df in tables.items()
        }
        probes = self._probes(union_with_label("table_name", value_counts))

        def count_pii_cells(pii_type: str) -> Column:
            return total(when(col(pii_type), col("cells"))).alias(f"{pii_type}_cells")

        is_total = isnull("digest")
        totals = (
            probes.filter(is_total)
            .groupBy(*_COLUMN_KEY)
            .agg(total("cells").alias("cells"), count_pii_cells("email"))
        )
        matched = hot_key_join(
            probes.filter(~is_total), self._known.drop("n_words"), "digest", ["cell"]
        )
        pii_flags = (
            bool_or(col("kind") == pii_type).alias(pii_type) for pii_type in _PII_TYPES
        )
        match_counts = (
            matched.groupBy(*_COLUMN_KEY, "cell", "cells")
            .agg(*pii_flags)
            .groupBy(*_COLUMN_KEY)
            .agg(*map(count_pii_cells, _PII_TYPES))
        )
        count_columns = [f"{pii_type}_cells" for pii_type in ("email", *_PII_TYPES)]
        return join_aggregates(columns, _COLUMN_KEY, totals, match_counts).withColumn(
            "passed", greatest(*count_columns) == 0
        )

    def leaking_columns(self, table: DataFrame) -> list[str]:
        """Return the columns of ``table`` that fail the audit."""
        return sorted(
            row.column_name
            for row in self.audit({"": table}).collect()
            if not row.passed
        )

    def _probes(self, value_counts: DataFrame) -> DataFrame:
        """Return each potentially matching ``digest`` per distinct ``cell``. Null-digest rows hold the column totals.

        Each word yields several candidates and very few match known PII, so they are prefiltered before the shuffle.
        """
        value = col("value")
        cell_columns = [*_COLUMN_KEY, "cell", "cells", "email"]
        derived_columns = {
            "cell": self._digest("value"),
            "email": value.rlike(EMAIL_PATTERN),
            "words": _tokenize("value"),
        }
        candidates = array_append(
            self._candidates(value, col("words")), lit(None).cast("string")
        )
        probes = (
            value_counts.withColumns(derived_columns)
            .select(*cell_columns, explode(candidates).alias("candidate"))
            .select(*cell_columns, self._digest("candidate"))
        )
        is_total = isnull("digest")
        prefiltered = sifted(probes, self._known, ["digest"]).filter(
            is_total | col(MAY_MATCH_COL)
        )
        grouped = prefiltered.groupBy(
            *_COLUMN_KEY, when(~is_total, col("cell")).alias("cell"), "digest", "email"
        )
        return stage(grouped.agg(F.sum("cells").alias("cells")), "probed-digests")

    def _candidates(self, text: Column, words: Column) -> Column:
        """Extract long digit sequences, and word n-grams with the same word count as any known name."""

        def build_ngrams(length: Column) -> Column:
            start_words = F.slice(words, 1, greatest(size(words) - length + 1, lit(0)))
            return transform(
                start_words,
                lambda _, offset: array_join(F.slice(words, offset + 1, length), " "),
            )

        stripped_text = regexp_replace(text, NUMERAL_SEPARATORS, "")
        numbers = regexp_extract_all(stripped_text, lit(f"[0-9]{{{MIN_DIGITS},}}"), 0)
        return array_union(
            numbers,
            flatten(
                transform(lit(self._name_lengths).cast("array<int>"), build_ngrams)
            ),
        )

    def _digest(self, column: str) -> Column:
        return unhex(sha2(concat(lit(self._secret), column), 256)).alias("digest")


def _value_counts(table: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count ``cells`` per ``column_name`` and non-null ``value`` within each chunk. Values may repeat across chunks.

    A global aggregation would shuffle, and often spill, all the text in the table.
    """
    chunk_bytes = CHUNK_BYTES

    def count_values(chunk: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for name, column_data in zip(columns, pa.Table.from_batches(chunk).columns):
            values, counts = column_data.drop_null().value_counts().flatten()
            yield pa.record_batch(
                {
                    "column_name": pa.repeat(name, len(values)),
                    "value": values,
                    "cells": counts,
                }
            )

    def count_values_by_chunk(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunk, buffered_bytes = [], 0
        for batch in batches:
            chunk.append(batch)
            buffered_bytes += batch.nbytes
            if buffered_bytes >= chunk_bytes:
                yield from count_values(chunk)
                chunk, buffered_bytes = [], 0
        if chunk:
            yield from count_values(chunk)

    schema = "column_name string, value string, cells long"
    if not columns:
        return create_literal_df(table.sparkSession, [], schema)
    return table.select(*map(_quoted_col, columns)).mapInArrow(
        count_values_by_chunk, schema
    )


def _tokenize(column: str) -> Column:
    return transform(
        regexp_extract_all(column, lit(r"\p{L}+"), 0), lambda word: lower(word)
    )


def _has_multiple_distinct_digits(number: Column) -> Column:
    return replace(number, substring(number, 1, 1)) != ""


def _quoted_col(name: str) -> Column:
    return col(f"`{name.replace('`', '``')}`")
