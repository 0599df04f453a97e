"""Find and redact credentials using known patterns and sliding-window Shannon entropy.

All logic uses row-level column expressions, so it needs no Python on the executors and no shuffle.
"""

import math
import string
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_prepend,
    array_repeat,
    arrays_zip,
    coalesce,
    col,
    concat,
    concat_ws,
    decode,
    element_at,
    encode,
    flatten,
    least,
    length,
    lit,
    position,
    regexp_extract_all,
    sequence,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    translate,
    when,
    zeroifnull,
    zip_with,
)

from caretrail.llm.corpus import merge_spans


class Rule(NamedTuple):
    """A regex rule that reports capture group ``group`` as a secret if it has at least ``min_length`` characters.

    The pattern must end with that group.
    """

    kind: str
    pattern: str
    group: int
    min_length: int


class CharacterClass(NamedTuple):
    """A key alphabet and the entropy threshold, in bits per character, at which a window is considered random."""

    alphabet: str
    min_entropy: float


# Default rules: credential assignments, cloud access key ids and long hexadecimal strings.
_ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
RULES = (
    Rule("assign", _ASSIGNMENT_PATTERN, 2, 8),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 16),
    Rule("hex", r"[0-9a-f]{32,}", 0, 32),
)
ENTROPY_KIND = "entropy"
ENTROPY_WINDOW = 20

# Hexadecimal, single-case alphanumeric and base64 (standard and URL-safe). A candidate uses the first
# class that contains all its characters. The thresholds suit windows of about 20 characters.
CHARACTER_CLASSES = (
    CharacterClass(string.hexdigits, 3.0),
    CharacterClass(string.ascii_uppercase + string.digits + "=", 3.5),
    CharacterClass(string.ascii_lowercase + string.digits, 3.6),
    CharacterClass(string.ascii_letters + string.digits + "+/_-=", 3.8),
)

# Known false positives of the entropy check.
ALLOW_LIST = (
    r"^(?:(?:[A-Z]?[a-z]++|[A-Z]++|[0-9])[0-9]*+(?![A-Za-z])|[+/_=-])++$",  # words, numbers and paths
    r"^(?:[A-Z]{0,5}[a-z]{3,}+[0-9]{0,4}+|(?=[AEIOU]|.[aeiouy])[A-Z][a-z]{1,2}+|[/_=-])++$",  # camel-case names
    r"^\p{XDigit}{8}(?:-\p{XDigit}{4}){3}-\p{XDigit}{12}$",  # UUIDs
    r"^sha(?:1|256|384|512)-",  # integrity digests
    r"(?i)example|placeholder|changeme|dummy|abcdefgh|12345678",  # placeholders and sequential characters
)

_SUM_BLOCK_SIZE = 256


def find_secrets(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allow_list: Sequence[str] = ALLOW_LIST,
    window: int = ENTROPY_WINDOW,
    whole_matches: bool = False,
) -> DataFrame:
    """Return each input row as a ``doc`` struct, with the (kind, start, end) of its secrets in ``spans``.

    Offsets are in code points, zero-based and end-exclusive. Spans are ordered by start, then by rule.
    Each rule finds leftmost non-overlapping matches and drops those that are too short. A span covers only
    the secret or, with ``whole_matches``, the full regex match, such as an assignment including its name.

    A run of at least ``window`` key characters is a candidate. It is reported as ``entropy`` if any of
    its windows reaches the threshold of its character class and it matches no ``allow_list`` pattern.
    The allow list never suppresses rule matches.

    Null or empty text has no spans, and long text is never truncated. Rows are processed independently:
    duplicates are preserved, empty input returns no rows, and other columns, including nulls, pass through in ``doc``.
    """
    candidate = Rule(ENTROPY_KIND, rf"[A-Za-z0-9+/_-]{{{window},}}={{0,2}}", 0, window)
    text = coalesce(col("doc.text"), lit(""))
    nested_docs = docs.select(struct("*").alias("doc"))
    matches = [
        _find_rule_matches(text, rule, index, whole_matches)
        for index, rule in enumerate([*rules, candidate])
    ]
    matches[-1] = F.filter(
        matches[-1],
        lambda match: _is_high_entropy(match["value"], classes, allow_list, window),
    )
    spans = transform(
        sort_array(concat(*matches)),
        lambda match: struct(
            *(match[field].alias(field) for field in ("kind", "start", "end"))
        ),
    )
    return nested_docs.select("doc", spans.alias("spans"))


def _find_rule_matches(
    text: Column, rule: Rule, rule_index: int, whole_matches: bool
) -> Column:
    """Return the rule's matches with offsets, computed from the cumulative lengths of all matches and gaps."""
    pattern = lit(rule.pattern)
    matches, values = (
        regexp_extract_all(text, pattern, group) for group in (0, rule.group)
    )
    deltas = zip_with(
        split(text, rule.pattern),
        matches,
        lambda gap, match: length(gap) + length(match),
    )
    spans = zip_with(
        arrays_zip(
            (matches if whole_matches else values).alias("covered"),
            values.alias("value"),
        ),
        _running_sums(deltas),
        lambda match, end: struct(
            (end - length(match["covered"])).alias("start"),
            lit(rule_index).alias("order"),
            end.alias("end"),
            lit(rule.kind).alias("kind"),
            match["value"].alias("value"),
        ),
    )
    valid_spans = F.filter(
        spans, lambda match: length(match["value"]) >= rule.min_length
    )
    return when(text.rlike(rule.pattern), valid_spans).otherwise(array())


def _running_sums(numbers: Column, levels: int = 3) -> Column:
    """Return the prefix sums of an array.

    Each append copies the array, so long arrays are summed in blocks, each offset by the total of earlier blocks.
    """

    def sum_block(block: Column) -> Column:
        return aggregate(block, lit(0), lambda acc, x: acc + zeroifnull(x))

    def cumsum_from(start: Column, block: Column) -> Column:
        sums = aggregate(
            block,
            array(start),
            lambda acc, x: array_append(acc, element_at(acc, -1) + x),
        )
        return F.slice(sums, 2, size(block))

    def cumsum_blocks(blocks: Column) -> Column:
        ends = _running_sums(transform(blocks, sum_block), levels - 1)
        return flatten(
            zip_with(
                blocks,
                ends,
                lambda block, end: cumsum_from(end - sum_block(block), block),
            )
        )

    def cumsum(values: Column) -> Column:
        if levels == 1:
            return cumsum_from(lit(0), values)
        block_starts = sequence(lit(1), size(values), lit(_SUM_BLOCK_SIZE))
        blocks = transform(
            block_starts, lambda start: F.slice(values, start, _SUM_BLOCK_SIZE)
        )
        blockwise_sums = flatten(transform(array(blocks), cumsum_blocks))
        return when(size(values) > _SUM_BLOCK_SIZE, blockwise_sums).otherwise(
            cumsum_from(lit(0), values)
        )

    # Bind the array to a lambda argument so that it is evaluated once, however often it is referenced.
    return flatten(transform(array(numbers), cumsum))


def _is_high_entropy(
    value: Column,
    classes: Sequence[CharacterClass],
    allow_list: Sequence[str],
    window: int,
) -> Column:
    is_secret = when(length(value) < window, False)
    for pattern in allow_list:
        is_secret = is_secret.when(value.rlike(pattern), False)
    for alphabet, min_entropy in classes:
        is_secret = is_secret.when(
            translate(value, alphabet, "") == "",
            peak_entropy(value, alphabet, window) >= min_entropy,
        )
    return is_secret.otherwise(False)


def peak_entropy(value: Column, alphabet: str, window: int) -> Column:
    """Return the maximum entropy, in bits per character, of any ``window`` consecutive characters of ``value``.

    For character counts c in a window of size w, the entropy is log2(w) - sum(c * log2(c)) / w. Sliding the
    window increments one count and decrements one, so the sum is updated incrementally.
    """
    # Increase in the sum when a count goes from c to c + 1.
    deltas = lit(
        [
            (c + 1) * math.log2(c + 1) - c * math.log2(max(c, 1))
            for c in range(window + 1)
        ]
    )
    symbols = transform(
        split(value, ""), lambda character: position(character, lit(alphabet)) - 1
    )
    steps = zip_with(
        symbols,
        F.slice(concat(array_repeat(lit(-1), window), symbols), 1, length(value)),
        lambda entering, leaving: struct(
            entering.alias("entering"), leaving.alias("leaving")
        ),
    )

    def slide_window(state: Column, step: Column) -> Column:
        counts = state["counts"]
        entering = step["entering"]
        leaving = step["leaving"]
        decrement = when(leaving >= 0, deltas[counts[leaving] - 1]).otherwise(0.0)
        total = state["total"] + when(
            entering != leaving, deltas[counts[entering]] - decrement
        ).otherwise(0.0)
        new_counts = transform(
            counts,
            lambda c, i: c + (i == entering).cast("int") - (i == leaving).cast("int"),
        )
        # Exclude partial windows from the minimum by resetting it until the first character leaves.
        min_total = when(leaving < 0, total).otherwise(least(total, state["least"]))
        return struct(
            new_counts.alias("counts"), total.alias("total"), min_total.alias("least")
        )

    initial_state = struct(
        array_repeat(lit(0), len(alphabet)).alias("counts"),
        lit(0.0).alias("total"),
        lit(0.0).alias("least"),
    )
    return aggregate(
        steps,
        initial_state,
        slide_window,
        lambda state: math.log2(window) - state["least"] / window,
    )


def redact_secrets(
    docs: DataFrame, replacement: str = "[REDACTED]", **scan_options
) -> DataFrame:
    """Replace every secret that ``find_secrets`` detects in ``text``, preserving all rows and other columns.

    Overlapping or adjacent secrets are merged before replacement. Null text and text without secrets are unchanged.
    """
    scanned_docs = merge_spans(find_secrets(docs, **scan_options), "spans")
    spans = col("spans")
    gap_starts = array_prepend(spans["end"], 0)
    gap_ends = array_append(spans["start"], length("doc.text"))

    def slice_gaps(utf32: Column) -> Column:
        # UTF-32 allows constant-time indexing by code point. The decoder consumes one byte order mark (BOM).
        bom = lit(b"\x00\x00\xfe\xff")
        return zip_with(
            gap_starts,
            gap_ends,
            lambda start, end: decode(
                concat(bom, substring(utf32, 4 * start + 1, 4 * (end - start))),
                "UTF-32",
            ),
        )

    redacted = array_join(
        flatten(transform(array(encode("doc.text", "UTF-32")), slice_gaps)), replacement
    )
    text = when(size(spans) > 0, redacted).otherwise(col("doc.text"))
    return scanned_docs.select(col("doc").withField("text", text).alias("doc")).select(
        "doc.*"
    )


def secret_report(spark: SparkSession, source: str) -> DataFrame:
    """Report each document's secret counts by kind, a digest of its rule-based spans, and all its spans."""
    scanned_docs = find_secrets(
        spark.read.parquet(f"{source}/documents.parquet").select("doc_id", "text")
    )

    def count_secrets(kind: str) -> Column:
        return (
            size(F.filter("spans", lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    def format_spans(spans: Column) -> Column:
        labels = transform(
            spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
        )
        return array_join(labels, ",")

    return scanned_docs.select(
        "doc.doc_id",
        *(count_secrets(rule.kind) for rule in RULES),
        sha2(
            format_spans(F.filter("spans", lambda span: span["kind"] != ENTROPY_KIND)),
            256,
        ).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
        count_secrets(ENTROPY_KIND),
    )
