"""Severity and age bands."""

from collections.abc import Mapping
from dataclasses import dataclass
from math import inf

from pyspark.sql import Column
from pyspark.sql.functions import isnan, when


@dataclass(frozen=True)
class ScoreBands:
    """Contiguous bands, defined by labels and inclusive upper bounds in ascending order."""

    limits: Mapping[str, float]
    missing: str

    def label(self, value: Column) -> Column:
        """Return the band label for ``value``. Null and NaN map to ``missing``, never to the highest band."""
        band = when(value.isNull() | isnan(value), self.missing)
        for label, limit in self.limits.items():
            band = band.when(value <= limit, label)
        return band

    def above(self, threshold: float) -> list[str]:
        """Return the labels of the bands whose upper bound exceeds ``threshold``."""
        return [label for label, limit in self.limits.items() if limit > threshold]


# Severity bands used in reports.
SEVERITY = {
    "PHQ": ScoreBands(
        {
            "Sem depressão": 4,
            "Leve": 9,
            "Moderada": 14,
            "Moderadamente grave": 19,
            "Grave": inf,
        },
        "N/D",
    ),
    "GAD": ScoreBands({"Mínima": 4, "Leve": 9, "Moderada": 14, "Grave": inf}, "N/D"),
}
INSOMNIA = ScoreBands(
    {"Sem insônia": 7, "Leve": 14, "Moderada": 21, "Grave": inf}, "N/D"
)

# PHQ and GAD scores above this threshold are moderate or worse.
MILD_LIMIT = 9

# Severity ranges used in the marts. These are closed intervals with gaps, so a score of 4.5 matches none.
MART_RANGES = {
    "PHQ": {
        "minimo": (0, 4),
        "leve": (5, 9),
        "moderado": (10, 14),
        "mod_severo": (15, 19),
        "severo": (20, inf),
    },
    "GAD": {
        "minimo": (0, 4),
        "leve": (5, 9),
        "moderado": (10, 14),
        "severo": (15, inf),
    },
}

# Age in completed years.
AGE = ScoreBands(
    {
        "< 18": 17,
        "18–29": 29,
        "30–39": 39,
        "40–49": 49,
        "50–59": 59,
        "60–69": 69,
        "70–79": 79,
        "80+": inf,
    },
    "Não informado",
)
