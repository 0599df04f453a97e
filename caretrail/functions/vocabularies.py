"""Controlled vocabularies that map source-system spellings to canonical values."""

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, from_json, lit, try_element_at, upper

from caretrail.functions.text import fill_blank, strip, upper_label


@dataclass(frozen=True)
class Vocabulary:
    """Canonical values and their uppercase aliases; ``""`` matches null or blank input.

    Unmatched input maps to ``other``, or passes through (trimmed and uppercased) if ``other`` is ``None``.
    """

    spellings: Mapping[str, Sequence[str]]
    other: str | None
    ignore_padding: bool = True

    def recode(self, text: Column | str) -> Column:
        """Map ``text`` to its canonical value; never null."""
        label = coalesce(
            upper_label(text) if self.ignore_padding else upper(text), lit("")
        )
        value_by_alias = {
            alias: value
            for value, aliases in self.spellings.items()
            for alias in aliases
        }
        lookup = from_json(lit(json.dumps(value_by_alias)), "map<string, string>")
        return coalesce(
            try_element_at(lookup, label),
            label if self.other is None else lit(self.other),
        )


# Sentinels for missing values in the curated layer.
UNKNOWN_UNIT = "UNK_UHS"
UNKNOWN_UNIT_NAME = "NI"
UNKNOWN_JOURNEY = "UNK"
UNKNOWN_GENDER = "NAO_INFORMADO"
UNKNOWN_RISK = "NAO_CLASSIFICADO"

# Maximum score per screening questionnaire: PHQ-9 for depression and GAD-7 for anxiety.
INSTRUMENTS = {"PHQ": 27, "GAD": 21}

# Gender mappings for the curated layer, the roster and the reports, respectively.
CURATED_GENDER = Vocabulary(
    {
        "FEMININO": ("F", "FEMININO", "FEMALE", "MULHER"),
        "MASCULINO": ("M", "MASCULINO", "MALE", "HOMEM"),
        UNKNOWN_GENDER: ("", "N/A", "NAO INFORMADO"),
    },
    other="OUTRO",
)
ROSTER_GENDER = Vocabulary(
    {"F": ("F", "FEMININO", "FEMALE"), "M": ("M", "MASCULINO", "MALE")}, other="N/I"
)
DISPLAY_GENDER = Vocabulary(
    {
        "Feminino": ("F", "FEMININO", "FEMALE", "MULHER", "WOMAN", "2"),
        "Masculino": ("M", "MASCULINO", "MALE", "HOMEM", "MAN", "1"),
        "Outro": ("OUTRO", "OUTROS", "OTHER", "NAO_BINARIO", "NON-BINARY"),
    },
    other="Não informado",
)

# Clinical risk levels.
RISK = Vocabulary(
    {
        "BAIXO": ("BAIXO", "LOW", "B"),
        "MODERADO": ("MODERADO", "MODERATE", "M", "MED"),
        "ALTO": ("ALTO", "HIGH", "A", "H"),
    },
    other=UNKNOWN_RISK,
)

# Journey type, status (from the `enabled` flag) and scoring instrument.
JOURNEY_TYPE = Vocabulary(
    {
        "ANXIETY": ("GAD", "ANXIETY", "ANSIEDADE"),
        "DEPRESSION": ("PHQ", "DEPRESSION", "DEPRESSAO", "DEPRESSÃO"),
        "UNKNOWN": ("",),
    },
    other=None,
)
JOURNEY_STATUS = Vocabulary(
    {"ACTIVE": ("TRUE",), "INACTIVE": ("FALSE",)}, other="UNKNOWN"
)
JOURNEY_INSTRUMENT = Vocabulary(
    {
        "GAD_JOURNEY": ("GAD", "ANXIETY"),
        "PHQ_JOURNEY": ("PHQ", "DEPRESSION", "DEPRESSAO", "DEPRESSÃO"),
    },
    other="OTHER_JOURNEY",
    ignore_padding=False,
)


def unit_key(organization_id: Column | str) -> Column:
    """Return the care unit key: the trimmed ID, or ``UNKNOWN_UNIT`` if it is null or blank."""
    return fill_blank(strip(organization_id), UNKNOWN_UNIT)
