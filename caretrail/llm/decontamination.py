"""Find benchmark passages in training documents by winnowing.

Winnowing (Schleimer, Wilkerson and Aiken, 2003) keeps the minimum k-gram hash of every sliding window.
The choice depends only on the window's words, so two texts that share a window share a fingerprint
inside it. Documents and benchmark items are joined on fingerprint, and each candidate match is verified
and extended word by word, so no shared window is missed and hash collisions cause no false positives.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_position,
    arrow_udf,
    bit_or,
    call_function,
    coalesce,
    col,
    collect_set,
    inline,
    least,
    lit,
    sha2,
    shiftright,
    shiftrightunsigned,
    sort_array,
    struct,
    zip_with,
)

from caretrail.llm.corpus import hash_ngrams, merge_spans, deduplicate_by_id, staged
from caretrail.operators.skew import lookup_join

WINDOW_WORDS = 10
NGRAM_WORDS = 7

# A bitset filters out most corpus fingerprints before the join. It has 2**27 bits (16 MiB) regardless
# of benchmark size. As it saturates, more false positives reach the join, but no match is lost.
FILTER_BITS = 27

# Lowercases A-Z and replaces non-alphanumeric ASCII characters with spaces.
_WORD_BYTE_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)
).lower()

_SCAN_SCHEMA = """n_words long, fingerprints array<struct<
    fingerprint: long, needed: int, position: int, gram: binary, before: array<binary>, after: array<binary>>>"""
_FINGERPRINT_TYPE = pa.struct(
    {
        "fingerprint": pa.int64(),
        "needed": pa.int32(),
        "position": pa.int32(),
        "gram": pa.binary(),
        "before": pa.list_(pa.binary()),
        "after": pa.list_(pa.binary()),
    }
)
_SCAN_TYPE = pa.struct(
    {"n_words": pa.int64(), "fingerprints": pa.list_(_FINGERPRINT_TYPE)}
)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    ngram_words: int = NGRAM_WORDS,
) -> DataFrame:
    """Return each document's ``n_words``, the ``spans`` that match the benchmark, and the matched ``item_ids``.

    A word is a run of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. A document
    word matches if it lies in an occurrence of ``window_words`` consecutive words of an item, or of an
    entire shorter item. Spans are maximal runs of matching words, zero-based and end-exclusive.

    Null and empty texts have no words and match nothing; texts are never truncated. Null and duplicate
    document ids are handled by ``deduplicate_by_id``. Duplicate items count once, and an item with a
    null id contributes spans but is not listed. An empty benchmark leaves every document clean, an
    empty corpus returns no rows, and other columns of either table are ignored.
    """

    @arrow_udf(_SCAN_SCHEMA)
    def fingerprint_items(texts: pa.Array) -> pa.Array:
        results = []
        for text in texts:
            words = (text.as_py() or b"").translate(_WORD_BYTE_TABLE).split()
            results.append(
                (
                    len(words),
                    (
                        _winnow(words, min(len(words), window_words), ngram_words)
                        if words
                        else []
                    ),
                )
            )
        return pa.array(results, _SCAN_TYPE)

    items = benchmark.select(
        "item_id", fingerprint_items(col("text").cast("binary")).alias("scan")
    )
    item_fingerprints = staged(
        items.select("item_id", inline("scan.fingerprints"))
        .drop("position")
        .withColumnsRenamed(
            {name: f"item_{name}" for name in ("needed", "gram", "before", "after")}
        )
        .distinct(),
        "benchmark-fingerprints",
    )

    # Items shorter than the window need smaller windows; there are at most ``window_words`` distinct sizes.
    window_sizes = sorted(item_fingerprints.agg(collect_set("item_needed")).first()[0])
    bitset = docs.sparkSession.sparkContext.broadcast(_build_bitset(item_fingerprints))

    @arrow_udf(_SCAN_SCHEMA)
    def fingerprint_docs(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            results = []
            for text in texts:
                words = (text.as_py() or b"").translate(_WORD_BYTE_TABLE).split()
                fingerprints = [
                    fp
                    for size in window_sizes
                    for fp in _winnow(words, size, ngram_words, bitset.value)
                ]
                results.append((len(words), fingerprints))
            yield pa.array(results, _SCAN_TYPE)

    scans = deduplicate_by_id(docs).select(
        "doc_id", fingerprint_docs(col("text").cast("binary")).alias("scan")
    )
    scans = staged(scans.select("doc_id", "scan.*"), "corpus-fingerprints")

    hits = lookup_join(
        scans.select("doc_id", inline("fingerprints")),
        item_fingerprints,
        "fingerprint",
        ["doc_id"],
    )
    ngram_end = col("position") + least("needed", lit(ngram_words))
    matches = (
        hits.filter(
            (col("gram") == col("item_gram")) & (col("needed") == col("item_needed"))
        )
        .withColumn(
            "start", col("position") - _common_prefix_length("before", "item_before")
        )
        .withColumn("end", ngram_end + _common_prefix_length("after", "item_after"))
        .filter(col("end") - col("start") >= col("needed"))
        .groupBy("doc_id")
        .agg(
            collect_set(struct("start", "end")).alias("spans"),
            collect_set("item_id").alias("item_ids"),
        )
    )
    return scans.join(merge_spans(matches, "spans"), "doc_id", "left").select(
        "doc_id",
        "n_words",
        coalesce("spans", array()).alias("spans"),
        sort_array(coalesce("item_ids", array())).alias("item_ids"),
    )


def _winnow(
    words: list[bytes],
    window_words: int,
    ngram_words: int,
    bitset: np.ndarray | None = None,
) -> list[tuple]:
    """Return the minimum-hash n-gram of each window, with its context words on either side, nearest first.

    A window extends at most ``window_words - ngram_size`` words beyond its n-gram, so that is enough
    context to extend a match. Longer passages are the union of their windows.
    """
    if len(words) < window_words:
        return []
    ngram_size = min(window_words, ngram_words)
    context_size = window_words - ngram_size
    hashes = hash_ngrams(words, ngram_size)
    min_offsets = sliding_window_view(hashes, context_size + 1).argmin(axis=1)
    positions = min_offsets + np.arange(len(min_offsets))
    if bitset is not None:
        slots = (hashes[positions] >> (64 - FILTER_BITS)).astype(np.int64)
        positions = positions[(bitset[slots >> 6] >> (slots & 63)) & 1 == 1]
    signed_hashes = hashes.view(np.int64)
    return [
        (
            signed_hashes[pos],
            window_words,
            pos,
            b" ".join(words[pos : pos + ngram_size]),
            words[max(pos - context_size, 0) : pos][::-1],
            words[pos + ngram_size : pos + window_words],
        )
        for pos in dict.fromkeys(positions.tolist())
    ]


def _build_bitset(fingerprints: DataFrame) -> np.ndarray:
    """Build a bitset indexed by the leading ``FILTER_BITS`` bits of each fingerprint."""
    slot = shiftrightunsigned("fingerprint", 64 - FILTER_BITS)
    mask = call_function("shiftleft", lit(1).cast("long"), (slot % 64).cast("int"))
    word_masks = (
        fingerprints.groupBy(shiftright(slot, 6).alias("word"))
        .agg(bit_or(mask).alias("bits"))
        .toArrow()
    )
    bitset = np.zeros(2**FILTER_BITS // 64, np.int64)
    bitset[word_masks["word"].to_numpy()] = word_masks["bits"].to_numpy()
    return bitset


def _common_prefix_length(left_col: str, right_col: str) -> Column:
    """Return the length of the common prefix of two word array columns."""
    equal = zip_with(left_col, right_col, lambda left, right: left.eqNullSafe(right))
    return array_position(array_append(equal, False), False) - 1


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Drop documents that share a window with the benchmark, preserving the input schema.

    Rows with the same id are kept or dropped together. Rows with a null id are dropped.
    """
    contamination = find_contamination(docs, benchmark, window_words)
    contaminated = staged(
        contamination.filter(F.size("spans") > 0).select("doc_id"), "contaminated-ids"
    )
    return docs.filter(col("doc_id").isNotNull()).join(
        contaminated, docs.doc_id == contaminated.doc_id, "left_anti"
    )


def contamination_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report each document's count of words in benchmark passages and a digest of the matched item ids."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    benchmark = spark.read.parquet(f"{source_dir}/benchmark.parquet")
    hit_words = aggregate(
        "spans",
        lit(0).cast("long"),
        lambda total, span: total + span["end"] - span["start"],
    )
    joined_item_ids = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        hit_words.alias("n_hit"),
        F.size("item_ids").cast("long").alias("n_items"),
        sha2(joined_item_ids, 256).alias("items_sha256"),
        (F.size("spans") > 0).alias("contaminated"),
    )
