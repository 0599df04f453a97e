"""Apply the fill-in-the-middle (FIM) transform (Bavarian et al., 2022) to documents using Arrow kernels.

Each text is split at two unit boundaries, and its middle segment is moved to the end after a sentinel.
Batches are vectorized with ``pyarrow.compute``: texts are split into lists of units, the units are
flattened and indexed within each text, and each segment's units are selected, regrouped into lists and
concatenated. There is no per-row Python and no shuffle.

All random values derive from a hash of the seed and document id, so task retries produce the same splits.
"""

from collections.abc import Iterator
from itertools import pairwise, permutations, product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    conv,
    greatest,
    lit,
    make_valid_utf8,
    sha2,
    substring,
    substring_index,
    when,
    zeroifnull,
)

SEED = 42
FIM_PERCENT = 50
SPM_PERCENT = 80

# Regex for each split unit. Each pattern's matches cover every byte of any UTF-8 text.
UNITS = {
    "word": r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+",
    "line": r"[^\n]*\n|[^\n]+",
    "character": r"[^\x80-\xBF][\x80-\xBF]*",
}

# Safe as a delimiter because valid UTF-8 never contains this byte.
_UNIT_DELIMITER = b"\xff"

# Indexing takes about 50 bytes per unit, so batches are processed in slices of this many text bytes.
_BYTES_PER_SLICE = 2**20


class Sentinels(NamedTuple):
    """Tokens that mark the start of each segment. None may contain another or start with a suffix of one."""

    prefix: str = "<P>"
    suffix: str = "<S>"
    middle: str = "<M>"

    def are_ambiguous(self) -> bool:
        """Return whether a sentinel could falsely match inside another or across a segment boundary."""
        return any(inner in outer for inner, outer in permutations(self, 2)) or any(
            second.startswith(first[i:])
            for first, second in product(self, repeat=2)
            for i in range(1, len(first))
        )


def fill_in_middle(
    docs: DataFrame,
    seed: int = SEED,
    fim_percent: int = FIM_PERCENT,
    spm_percent: int = SPM_PERCENT,
    unit: str = "word",
    sentinels: Sentinels = Sentinels(),
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_units``, ``form``, ``prefix_chars``, ``middle_chars`` and training ``text``.

    ``fim_percent`` of the documents are transformed, and ``spm_percent`` of those use the ``spm`` format
    (suffix, prefix, middle) rather than ``psm``. Both split points are sampled uniformly from the unit
    boundaries (see ``UNITS``); if they are equal, the middle is empty. The remaining documents stay
    ``plain``, with null lengths.

    Texts that are empty, null (treated as empty) or contain a sentinel also stay ``plain``, as do rows
    with a null id, which cannot be sampled. Texts are never truncated, and invalid UTF-8 becomes U+FFFD.
    Duplicate rows are preserved, other columns are ignored, and empty input returns no rows.
    Raises ``ValueError`` for ambiguous ``sentinels``, since some texts could not be restored.
    """
    if sentinels.are_ambiguous():
        raise ValueError(
            f"No sentinel may contain another or begin with the end of one: {sentinels}"
        )
    pattern = UNITS[unit]

    def transform_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            slice_ids = (
                pc.binary_length(batch["text"]).to_numpy().cumsum() // _BYTES_PER_SLICE
            )
            for start, end in pairwise(
                [*np.flatnonzero(np.diff(slice_ids, prepend=-1)), batch.num_rows]
            ):
                yield _apply_fim_to_batch(
                    batch.slice(start, end - start), pattern, sentinels
                )

    digest = sha2(F.concat(lit(f"{seed}:"), col("doc_id").cast("string")), 256)
    first_cut, second_cut, fim_hash, spm_hash = (
        conv(substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)
    )
    text = col("text")
    is_eligible = (text != "") & ~greatest(*map(text.contains, sentinels))
    fim_form = when(spm_hash % 100 < spm_percent, "spm").otherwise("psm")
    texts = docs.select(
        col("doc_id").cast("long"),
        make_valid_utf8(coalesce("text", lit(""))).alias("text"),
    )
    fim_inputs = texts.withColumns(
        {
            "form": when(
                is_eligible & (fim_hash % 100 < fim_percent), fim_form
            ).otherwise("plain"),
            "first_cut": zeroifnull(first_cut),
            "second_cut": zeroifnull(second_cut),
        }
    )
    return fim_inputs.mapInArrow(
        transform_batches,
        "doc_id long, n_units long, form string, prefix_chars long, middle_chars long, text string",
    )


def split_units(texts: pa.Array, pattern: str) -> pa.ListArray:
    """Split each text into a list of units as bytes, with one trailing empty element."""
    delimited = pc.replace_substring_regex(
        texts.cast(pa.large_binary()), pattern, rb"\0" + _UNIT_DELIMITER
    )
    return pc.split_pattern(delimited, _UNIT_DELIMITER)


def _apply_fim_to_batch(
    batch: pa.RecordBatch, pattern: str, sentinels: Sentinels
) -> pa.RecordBatch:
    texts, forms = batch["text"], batch["form"]
    unit_lists = split_units(texts, pattern)
    n_boundaries = pc.list_value_length(unit_lists).to_numpy().astype(np.int64)
    prefix_end, middle_end = np.sort(
        [batch[cut].to_numpy() % n_boundaries for cut in ("first_cut", "second_cut")], 0
    )

    units = pc.list_flatten(unit_lists)
    row_indices = pc.list_parent_indices(unit_lists)
    positions = pc.subtract(
        np.arange(len(units)), pc.take(unit_lists.offsets, row_indices)
    )
    in_prefix = pc.less(positions, pc.take(prefix_end, row_indices))
    in_suffix = pc.greater_equal(positions, pc.take(middle_end, row_indices))

    def build_segment(mask: pa.Array, counts: np.ndarray) -> pa.Array:
        segment_units = pa.LargeListArray.from_arrays(
            np.append(0, counts.cumsum()), pc.filter(units, mask)
        )
        return pc.binary_join(segment_units, pa.scalar(b"", units.type)).cast(
            texts.type
        )

    def concat(*parts: pa.Array | str) -> pa.Array:
        return pc.binary_join_element_wise(
            *(pc.cast(part, texts.type) for part in (*parts, ""))
        )

    prefix = build_segment(in_prefix, prefix_end)
    middle = build_segment(
        pc.invert(pc.or_(in_prefix, in_suffix)), middle_end - prefix_end
    )
    suffix = build_segment(in_suffix, n_boundaries - middle_end)
    psm = concat(
        sentinels.prefix, prefix, sentinels.suffix, suffix, sentinels.middle, middle
    )
    spm = concat(
        sentinels.suffix, suffix, sentinels.prefix, prefix, sentinels.middle, middle
    )
    is_plain = pc.equal(forms, "plain")
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "n_units": n_boundaries - 1,
            "form": forms,
            "prefix_chars": pc.if_else(
                is_plain, None, pc.utf8_length(prefix).cast(pa.int64())
            ),
            "middle_chars": pc.if_else(
                is_plain, None, pc.utf8_length(middle).cast(pa.int64())
            ),
            "text": pc.case_when(
                pc.make_struct(is_plain, pc.equal(forms, "spm")), texts, spm, psm
            ),
        }
    )


def restore_text(
    text: Column, form: Column, sentinels: Sentinels = Sentinels()
) -> Column:
    """Reconstruct the original text using only the training text and its ``form``."""

    def extract_between(start_marker: str, end_marker: str) -> Column:
        return substring_index(substring_index(text, end_marker, 1), start_marker, -1)

    prefix, suffix, middle = sentinels
    middle_text = substring_index(text, middle, -1)
    return (
        when(
            form == "psm",
            F.concat(
                extract_between(prefix, suffix),
                middle_text,
                extract_between(suffix, middle),
            ),
        )
        .when(
            form == "spm",
            F.concat(
                extract_between(prefix, middle),
                middle_text,
                extract_between(suffix, prefix),
            ),
        )
        .otherwise(text)
    )


def infilling_report(spark: SparkSession, source: str) -> DataFrame:
    """Report each document's FIM split, with SHA-256 digests of its training text and restored text."""
    return fill_in_middle(spark.read.parquet(f"{source}/documents.parquet")).select(
        "doc_id",
        col("n_units").alias("n"),
        "form",
        "prefix_chars",
        "middle_chars",
        sha2("text", 256).alias("output_sha256"),
        sha2(restore_text(col("text"), col("form")), 256).alias("restored_sha256"),
    )
