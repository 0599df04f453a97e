r"""Render conversations as training text using a chat template with round-trip validation.

Template grammar::

    conversation := "<s>" turn*
    turn := "[SYS]" text "[/SYS]" | "[INST]" text "[/INST]" | "[ANS]" text "</s>"
          | "[ROLE]" name "[TEXT]" text "[/ROLE]"

Every turn is rendered, parsed and compared with its source. On a mismatch, the content is escaped
and retried, so text with no conflicts is left unchanged. Escaping inserts a backslash after a
marker's first character, as in ``<\/s>``, which also keeps a tokenizer from recognizing the marker.
"""

import hashlib
import re
from collections.abc import Iterable, Iterator
from itertools import batched, chain, groupby, pairwise
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    floor,
    greatest,
    lit,
    lower,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from caretrail.operators.skew import lookup_join

BOS_TOKEN = "<s>"
MARKERS = {
    "system": ("[SYS]", "[/SYS]"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("[ANS]", "</s>"),
}
OTHER_ROLE = "[ROLE]"
OTHER_TEXT = "[TEXT]"
OTHER_END = "[/ROLE]"
TRAINED_ROLE = "assistant"

# Conversations with more than SECTION_TURNS turns are split across tasks by turn-number ranges of that size.
# A part ends with the turn that brings its length to at least PART_CHARS.
SECTION_TURNS = 4096
PART_CHARS = 2**20

_ALL_MARKERS = [
    BOS_TOKEN,
    OTHER_ROLE,
    OTHER_TEXT,
    OTHER_END,
    *(marker for pair in MARKERS.values() for marker in pair),
]
_ROLE_BY_MARKERS = {pair: role for role, pair in MARKERS.items()}
_MARKER_PATTERN = re.compile("(" + "|".join(map(re.escape, _ALL_MARKERS)) + ")")
_SPANS_TYPE = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
_PARTS_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "section": pa.int64(),
        "part": pa.int64(),
        "text": pa.string(),
        "loss_spans": _SPANS_TYPE,
        "is_whole": pa.bool_(),
    }
)
_SUMMARY_SCHEMA = pa.schema(
    {
        "n_turns": pa.int64(),
        "turns_sha256": pa.binary(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.binary(),
        "formatted_chars": pa.int64(),
    }
)
_ROWS_PER_BATCH = 64


def _compile_escape_pattern(match_pattern: str, skip_pattern: str) -> re.Pattern:
    """Match ``match_pattern`` after a marker's first character, if ``skip_pattern`` and the rest of the marker follow."""
    alternatives = (
        f"(?<={re.escape(m[0])}){match_pattern}(?={skip_pattern}{re.escape(m[1:])})"
        for m in _ALL_MARKERS
    )
    return re.compile("|".join(alternatives))


# Escape patterns from narrowest to broadest: markers only, then also text that looks like an escaped marker.
_ESCAPE_PATTERNS = (
    _compile_escape_pattern("", ""),
    _compile_escape_pattern("", r"\\*"),
)
_ESCAPE_CHARACTER = _compile_escape_pattern(r"\\", r"\\*")


class Turn(NamedTuple):
    """A parsed turn, with the offsets of its escaped text in the rendered string."""

    role: str
    text: str
    start: int
    end: int


def unescape(text: str) -> str:
    return _ESCAPE_CHARACTER.sub("", text) if "\\" in text else text


def parse(rendered: str) -> list[Turn] | None:
    """Parse a rendered conversation into turns in one pass, without backtracking. Return None if it is malformed."""
    tokens = _MARKER_PATTERN.split(rendered)  # text, marker, text, ..., text
    if tokens[:3] != ["", BOS_TOKEN, ""]:
        return None
    turns, index, offset = [], 3, len(BOS_TOKEN)
    while index < len(tokens):
        n_tokens = 6 if tokens[index] == OTHER_ROLE else 4
        turn_tokens = tokens[index : index + n_tokens]
        markers = tuple(turn_tokens[::2])
        role = (
            unescape(turn_tokens[1])
            if markers == (OTHER_ROLE, OTHER_TEXT, OTHER_END)
            else _ROLE_BY_MARKERS.get(markers)
        )
        if role is None or turn_tokens[-1]:
            return None
        start = offset + sum(map(len, turn_tokens[:-3]))
        turns.append(
            Turn(role, unescape(turn_tokens[-3]), start, start + len(turn_tokens[-3]))
        )
        index = index + n_tokens
        offset = turns[-1].end + len(turn_tokens[-2])
    return turns


def render_turn(role: str, text: str) -> str:
    """Render a turn with the minimum escaping needed to round-trip through the parser."""
    for escape_pattern in (None, *_ESCAPE_PATTERNS):
        name, content = (
            escape_pattern.sub(r"\\", value) if escape_pattern else value
            for value in (role, text)
        )
        prefix, suffix = MARKERS.get(role, (OTHER_ROLE + name + OTHER_TEXT, OTHER_END))
        rendered = prefix + content + suffix
        if [turn[:2] for turn in parse(BOS_TOKEN + rendered) or []] == [(role, text)]:
            return rendered
    raise ValueError(f"No escape makes a turn of the role {role!r} parse back")


def format_conversations(
    turns_df: DataFrame,
    section_turns: int = SECTION_TURNS,
    part_chars: int = PART_CHARS,
) -> DataFrame:
    """Render rows of ``conv_id``, ``turn``, ``role`` and ``text`` into training ``text`` and ``loss_spans``.

    Spans cover the assistant's text as zero-based, end-exclusive code point offsets. A typical conversation
    produces one row flagged ``is_whole``, regardless of turn numbering. Very long conversations are split
    into rows ordered by ``section`` and ``part``, so they never have to fit in one task's memory. Turns
    are never split, and concatenating the parts gives exactly the same text as a single-row rendering.

    Null text and roles are treated as empty, and any role is supported. Null turn numbers sort last,
    ties are broken by role and text, and duplicate rows are kept as repeated turns. Rows with a null
    ``conv_id`` form one conversation. Other columns are ignored, and empty input produces empty output.
    """

    def generate_parts(rows: Iterator[dict]) -> Iterator[dict]:
        sections = groupby(
            rows, itemgetter("conv_id", "section", "is_long", "is_first")
        )
        for (conv_id, section, is_long, is_first), group in sections:
            rendered = _render_parts(
                map(itemgetter("role", "text"), group),
                part_chars,
                BOS_TOKEN if is_first else "",
            )
            for part_index, ((text, spans), next_part) in enumerate(
                pairwise(chain(rendered, [None]))
            ):
                is_whole = not is_long and part_index == 0 and next_part is None
                yield dict(
                    zip(
                        _PARTS_SCHEMA.names,
                        (conv_id, section, part_index, text, spans, is_whole),
                    )
                )

    def render_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for chunk in batched(generate_parts(rows), _ROWS_PER_BATCH):
            yield pa.RecordBatch.from_pylist(list(chunk), _PARTS_SCHEMA)

    normalized_df = turns_df.select(
        col("conv_id").cast("long"),
        col("turn").cast("long"),
        coalesce("role", lit("")).alias("role"),
        coalesce("text", lit("")).alias("text"),
    )
    # Use a null-safe join key so that rows with a null conv_id also match.
    normalized_df = normalized_df.withColumn(
        "conversation", coalesce(col("conv_id").cast("string"), lit(""))
    )
    long_conversations_df = (
        normalized_df.groupBy("conversation")
        .agg(
            count("*").alias("n_turns"),
            F.min("turn").alias("first_turn"),
            F.max("turn").alias("last_turn"),
        )
        .where(col("n_turns") > section_turns)
    )
    # Assign rows with a null turn number to the last section.
    turn_position = greatest(coalesce("turn", "last_turn"), lit(0))
    return (
        lookup_join(
            normalized_df,
            long_conversations_df,
            "conversation",
            ["turn", "text"],
            "left",
        )
        .withColumn("is_long", col("n_turns").isNotNull())
        .withColumn(
            "section",
            when(col("is_long"), floor(turn_position / section_turns)).otherwise(0),
        )
        .withColumn(
            "is_first",
            col("section") == floor(greatest("first_turn", lit(0)) / section_turns),
        )
        .repartition("conv_id", "section")
        .sortWithinPartitions(
            "conv_id", "section", asc_nulls_last("turn"), "role", "text"
        )
        .select("conv_id", "section", "is_long", "is_first", "role", "text")
        .mapInArrow(render_partition, from_arrow_schema(_PARTS_SCHEMA))
    )


def _render_parts(
    turns: Iterator[tuple[str, str]], part_chars: int, prefix: str
) -> Iterator[tuple[str, list[tuple[int, int]]]]:
    """Concatenate rendered turns into parts, prepending ``prefix`` to the first. Re-parse each for its loss spans."""
    while True:
        source_turns, rendered, n_chars = [], [], 0
        for turn in turns:
            source_turns.append(turn)
            rendered.append(render_turn(*turn))
            n_chars += len(rendered[-1])
            if n_chars >= part_chars:
                break
        if not source_turns:
            return
        text = "".join(rendered)
        parsed_turns = parse(BOS_TOKEN + text) or []
        if [turn[:2] for turn in parsed_turns] != source_turns:
            raise ValueError(
                "A rendered conversation does not parse back into its turns"
            )
        offset, loss_turns = len(prefix) - len(BOS_TOKEN), (
            turn for turn in parsed_turns if turn.role == TRAINED_ROLE
        )
        yield prefix + text, [
            (turn.start + offset, turn.end + offset) for turn in loss_turns
        ]
        prefix = ""


def _summarize_conversation(parts: Iterable[dict]) -> dict:
    """Build a ``_SUMMARY_SCHEMA`` record from the ordered parts of one conversation."""
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = 0
    for part_index, part in enumerate(parts):
        parsed_turns = parse(BOS_TOKEN + part["text"] if part_index else part["text"])
        loss_text = "".join(
            unescape(part["text"][span["start"] : span["end"]])
            for span in part["loss_spans"]
        )
        turns_hash.update(
            "".join(f"{turn.role}\n{turn.text}\n" for turn in parsed_turns).encode()
        )
        loss_hash.update(loss_text.encode())
        n_turns += len(parsed_turns)
        loss_chars += len(loss_text)
        formatted_chars += len(part["text"])
    return dict(
        zip(
            _SUMMARY_SCHEMA.names,
            (
                n_turns,
                turns_hash.digest(),
                loss_chars,
                loss_hash.digest(),
                formatted_chars,
            ),
        )
    )


def audit_formatted(parts_df: DataFrame) -> DataFrame:
    """Compute per-conversation counts and hashes of the turns and loss-span text from the formatted output alone.

    Unsplit conversations are summarized map-side to avoid shuffling their text again. Hashing is
    order-dependent, so the parts of a split conversation are streamed sequentially through one task.
    """
    partial_schema = pa.unify_schemas([_PARTS_SCHEMA, _SUMMARY_SCHEMA])
    output_schema = _SUMMARY_SCHEMA.insert(0, _PARTS_SCHEMA.field("conv_id"))

    def summarize_unsplit(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.to_pylist()
            partial_rows = [
                (
                    {"conv_id": row["conv_id"], **_summarize_conversation([row])}
                    if row["is_whole"]
                    else row
                )
                for row in rows
            ]
            yield pa.RecordBatch.from_pylist(partial_rows, partial_schema)

    def generate_summaries(rows: Iterator[dict]) -> Iterator[dict]:
        for conv_id, group in groupby(rows, itemgetter("conv_id")):
            first_row = next(group)
            yield (
                first_row
                if first_row["text"] is None
                else {
                    "conv_id": conv_id,
                    **_summarize_conversation(chain([first_row], group)),
                }
            )

    def summarize_split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for chunk in batched(generate_summaries(rows), 4096):
            yield pa.RecordBatch.from_pylist(list(chunk), output_schema)

    return (
        parts_df.mapInArrow(summarize_unsplit, from_arrow_schema(partial_schema))
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "section", "part")
        .mapInArrow(summarize_split, from_arrow_schema(output_schema))
        .withColumns(
            {name: lower(F.hex(name)) for name in ("turns_sha256", "loss_sha256")}
        )
    )


def chat_report(
    spark: SparkSession, source: str, extra_turns: DataFrame | None = None
) -> DataFrame:
    """Format the source conversations and any ``extra_turns``, then parse and summarize the rendered text."""
    turns_df = spark.read.parquet(f"{source}/conversations.parquet").select(
        "conv_id", "turn", "role", "text"
    )
    if extra_turns is not None:
        turns_df = turns_df.unionByName(extra_turns.select(*turns_df.columns))
    return audit_formatted(format_conversations(turns_df))
