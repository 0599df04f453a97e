"""Safe string casts that return null for invalid values.

Spark's ``try_cast`` is too permissive here (it accepts ``7d`` and ``NaN`` as numbers, ``yes`` and ``1``
as booleans), so each cast validates the string format first.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lower, regexp_extract, rint, when

INTEGER = r"(?U)^\s*+([+-]?[0-9]++)\s*+\z"
DECIMAL = r"(?U)^\s*+([+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?)\s*+\z"


def to_integer(text: Column) -> Column:
    """Parse digits with an optional sign as a 64-bit integer: ``02`` becomes 2 and ``2.0`` becomes null."""
    return regexp_extract(text, INTEGER, 1).try_cast("long")


def to_number(text: Column) -> Column:
    """Parse a decimal with an optional exponent as a finite double."""
    value = regexp_extract(text, DECIMAL, 1).try_cast("double")
    return when(F.abs(value) < float("inf"), value)


def to_whole_number(text: Column) -> Column:
    """Like ``to_integer``, but also accept numbers with a zero fractional part, such as ``3.0``."""
    value = to_number(text)
    is_whole = (value == rint(value)) & (F.abs(value) < 2.0**63)
    return coalesce(to_integer(text), when(is_whole, value.try_cast("long")))


def to_boolean(text: Column) -> Column:
    """Parse ``true`` or ``false`` case-insensitively. Surrounding whitespace is not allowed."""
    lowercased = lower(text)
    return when(lowercased == "true", True).when(lowercased == "false", False)


CASTS = {
    "integer": to_integer,
    "number": to_number,
    "whole_number": to_whole_number,
    "boolean": to_boolean,
}
