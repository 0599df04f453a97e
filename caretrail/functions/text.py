"""Clean, normalize and mask user-entered text."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    btrim,
    concat,
    initcap,
    isnotnull,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    rlike,
    substring,
    transform,
    translate,
    upper,
    when,
)

# Characters with the Unicode White_Space property. Spark's trim removes only ASCII spaces.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Accented letters and their ASCII equivalents, matched by position.
ACCENTED = "áàâãäéèêëíìîïóòôõöúùûüçñ"
UNACCENTED = "aaaaaeeeeiiiiooooouuuucn"


def strip(text: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    return btrim(text, lit(WHITE_SPACE))


def is_filled(text: Column | str) -> Column:
    """Return whether the text contains a non-whitespace character; false for null."""
    return isnotnull(text) & rlike(text, lit(r"(?U)\S"))


def fill_blank(text: Column, sentinel: str | None) -> Column:
    """Replace null or empty strings with ``sentinel``. Expects ``text`` to be trimmed already."""
    return when(text != "", text).otherwise(lit(sentinel))


def upper_label(text: Column | str) -> Column:
    """Trim and uppercase the text, the normalization used for vocabulary lookups."""
    return upper(strip(text))


def lower_label(text: Column | str) -> Column:
    """Trim and lowercase the text."""
    return lower(strip(text))


def title_label(text: Column | str) -> Column:
    """Trim the text and title-case each sequence of letters: ``embu-guaçu`` becomes ``Embu-Guaçu``.

    ``initcap`` alone treats only spaces as word boundaries.
    """
    tokens = regexp_extract_all(strip(text), lit(r"\p{L}+|\P{L}+"), 0)
    return array_join(transform(tokens, lambda token: initcap(token)), "")


def is_true_string(text: Column | str) -> Column:
    """Return whether the text is ``true``, ignoring case and surrounding whitespace; never null."""
    return isnotnull(text) & rlike(text, lit(r"(?iU)^\s*true\s*\z"))


def extract_digits(text: Column | str) -> Column:
    """Remove all characters except the digits 0-9."""
    return regexp_replace(text, "[^0-9]+", "")


def fold_accents(text: Column | str) -> Column:
    """Lowercase the text and replace accented letters with their ASCII equivalents."""
    return translate(lower(text), ACCENTED, UNACCENTED)


def mask_id(identifier: Column | str) -> Column:
    """Truncate an ID to six characters plus an ellipsis, enough to distinguish rows on screen."""
    return concat(substring(identifier, 1, 6), lit("…"))


def mask_email(email: Column | str) -> Column:
    """Mask an email as ``abc***@domain``; null if it has no ``@``, so malformed values never leak."""
    address = strip(email)
    return when(
        address.contains("@"), regexp_replace(address, r"^([^@]{0,3})[^@]*@", "$1***@")
    )
