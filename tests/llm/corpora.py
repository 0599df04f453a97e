"""Synthetic text and DataFrames for the corpus operator tests."""

import os
import random
from functools import cache

from tokenizers import Tokenizer

from caretrail.llm.tokens import DEFAULT_TOKENIZER, END_ID

# Extra columns whose names collide with the operators' internal columns.
CONFLICTING_COLUMNS = (
    "doc",
    "row",
    "spans",
    "score",
    "features",
    "start",
    "ids",
    "count",
    "data",
    "host",
    "section",
    "node",
)

SYLLABLES = (
    "ka",
    "lo",
    "mi",
    "ne",
    "pu",
    "ra",
    "so",
    "vé",
    "zü",
    "ban",
    "dor",
    "fil",
    "gam",
    "hes",
    "jun",
    "wix",
)


def generate_text(seed: int, n_words: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(n_words)
    )


def table(spark, rows, schema: str = "doc_id long, text string"):
    """Create a DataFrame with ``CONFLICTING_COLUMNS`` appended, coalesced to at most three partitions."""
    extra_fields = "".join(f", `{name}` string" for name in CONFLICTING_COLUMNS)
    return spark.createDataFrame(
        [(*row, *CONFLICTING_COLUMNS) for row in rows], schema + extra_fields
    ).coalesce(3)


def texts_by_id(rows) -> dict[int, str]:
    """Map each non-null ID to its lexicographically greatest text, treating null text as empty."""
    sorted_rows = sorted(
        (doc_id, text or "") for doc_id, text in rows if doc_id is not None
    )
    return dict(sorted_rows)


@cache
def tokenizer(name: str = DEFAULT_TOKENIZER) -> Tokenizer:
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))


def token_ids(text: str) -> list[int]:
    return tokenizer().encode(text, add_special_tokens=False).ids + [END_ID]


# Covers null, empty and blank text, a null ID, a duplicate row, and an ID with conflicting texts.
EDGE_CASE_ROWS = [
    (900, None),
    (901, ""),
    (902, " \t\n"),
    (None, "a row without an id"),
    (903, "twice the same"),
    (903, "twice the same"),
    (904, "first spelling"),
    (904, "second spelling"),
]
