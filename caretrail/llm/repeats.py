"""Find and remove repeated substrings using an enhanced suffix array and its LCP interval tree.

In a suffix array, suffixes that share a prefix form an interval, and a stack-based scan of the longest
common prefix (LCP) array traverses the tree of these intervals (Abouelhoda, Kurtz and Ohlebusch, 2004).
A left-diverse interval, whose suffixes are not all preceded by the same byte, corresponds to a maximal
repeat and contains every occurrence of it.

A single task cannot sort all suffixes of a corpus, so the array is built in independent partitions:

1. Every window of ``min_length`` bytes has an *anchor* (minimizer): its n-gram with the smallest hash.
   Equal windows have equal anchors, so all occurrences of a repeat are grouped under the same anchor.
2. Consecutive windows with the same anchor form a *segment*. Only hashes are shuffled to find duplicate
   anchors. Segments with a unique anchor, which make up most of a corpus, cannot repeat.
3. Identical segments are counted and deduplicated, so each is indexed once however often it occurs.
   Consecutive duplicates, as in a long run of one character, are run-length encoded.
4. A skewed anchor with too many distinct segments, such as a boilerplate phrase, is split by reprocessing
   with longer n-grams. An n-gram as long as the window has one distinct segment, so this always terminates.

Hashes are only used to group segments. Repeats are confirmed by comparing bytes.
"""

from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pandas as pd
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_join,
    array_prepend,
    coalesce,
    col,
    collect_list,
    concat_ws,
    conv,
    count,
    explode,
    flatten,
    floor,
    greatest,
    inline,
    lit,
    sequence,
    sha2,
    size,
    sort_array,
    struct,
    substring,
    transform,
    when,
    xxhash64,
    zip_with,
)

from caretrail.llm.corpus import (
    HASH_MULTIPLIER,
    StagingArea,
    merge_spans,
    deduplicate_by_id,
    staged,
)
from caretrail.operators.sieve import MAY_MATCH_COL, sifted
from caretrail.operators.skew import hot_key_join

MIN_LENGTH = 100
MAX_SEGMENTS_PER_ANCHOR = 1000

# Texts are processed in overlapping chunks of this many windows to bound the number of segments per row.
CHUNK_WINDOWS = 2**16

_ANCHORS_PER_BATCH = 2**17
_SEGMENTS_PER_ARRAY = 1000
_NO_BYTE = -1
_DIVERSE = -2

_INDEX_SCHEMA = """anchor long, digest long, first_doc long, first_start int, repeats array<struct<
    offset: int, length: int, source_doc: long, source_start: int, occurrences: long>>"""


def _find_anchored_segments(
    data: bytes, min_length: int, gram: int
) -> tuple[np.ndarray, ...]:
    """Return each segment's anchor hash, start, length and consecutive copy count. Requires at least one window."""
    # Compute the n-gram hashes, then each window's minimum, by combining overlapping ranges of doubling width.
    width = 8 if gram >= 8 else 1
    hashes = (
        np.ndarray(len(data) - width + 1, f"<u{width}", data, strides=1)
        * HASH_MULTIPLIER
    )
    while width < gram:
        step = min(width, gram - width)
        left = hashes[:-step]
        hashes = (
            (left ^ left >> 29) * HASH_MULTIPLIER + hashes[step:]
        ) * HASH_MULTIPLIER
        width += step
    minima = hashes >> 32 << 32 | np.arange(len(hashes), dtype=np.uint64)
    width, grams_per_window = 1, min_length - gram + 1
    while width < grams_per_window:
        step = min(width, grams_per_window - width)
        minima = np.minimum(minima[:-step], minima[step:])
        width += step
    bounds = np.concatenate(
        [[0], np.flatnonzero(minima[1:] != minima[:-1]) + 1, [len(minima)]]
    ).astype(np.int32)
    starts = bounds[:-1]
    anchors = hashes[minima[starts] & 0xFFFFFFFF].view(np.int64)
    lengths = bounds[1:] - starts + (min_length - 1)
    candidates = np.flatnonzero(anchors[1:] == anchors[:-1])
    if not len(candidates):
        return anchors, starts, lengths, np.ones(len(starts), np.int32)
    segments = [
        data[start : start + length]
        for start, length in zip(starts.tolist(), lengths.tolist())
    ]
    heads = np.delete(
        np.arange(len(segments)),
        [i + 1 for i in candidates.tolist() if segments[i] == segments[i + 1]],
    )
    return (
        anchors[heads],
        starts[heads],
        lengths[heads],
        np.diff(heads, append=len(segments)).astype(np.int32),
    )


def _find_candidate_segments(
    texts: DataFrame, min_length: int, gram: int, staging: StagingArea
) -> DataFrame:
    """Return segments whose anchor occurs more than once, given rows of ``doc_id``, ``origin`` and ``data``."""

    def to_record_batch(buffer: list[tuple]) -> pa.RecordBatch:
        doc_ids, origins, *arrays = zip(*buffer)
        anchors, starts, lengths, copies = map(np.concatenate, arrays)
        sizes = [len(chunk_anchors) for chunk_anchors in arrays[0]]
        series = pd.Series(anchors)
        is_surplus = (
            series[series.duplicated()]
            .duplicated()
            .reindex(series.index, fill_value=False)
        )
        return pa.record_batch(
            {
                "anchor": anchors,
                "doc_id": np.repeat(np.array(doc_ids, np.int64), sizes),
                "origin": np.repeat(np.array(origins, np.int32), sizes),
                "offset": starts,
                "length": lengths,
                "copies": copies,
                "surplus": is_surplus.to_numpy(),
            }
        )

    def extract_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, anchor_count = [], 0
        for batch in batches:
            for doc_id, origin, data in zip(
                batch["doc_id"].to_pylist(), batch["origin"].to_pylist(), batch["data"]
            ):
                buffer.append(
                    (
                        doc_id,
                        origin,
                        *_find_anchored_segments(data.as_py(), min_length, gram),
                    )
                )
                anchor_count += len(buffer[-1][-1])
                if anchor_count >= _ANCHORS_PER_BATCH:
                    yield to_record_batch(buffer)
                    buffer, anchor_count = [], 0
        if buffer:
            yield to_record_batch(buffer)

    texts = texts.where(F.length("data") >= min_length)
    anchors = texts.mapInArrow(
        extract_anchors,
        "anchor long, doc_id long, origin int, offset int, length int, copies int, surplus boolean",
    )
    # Two occurrences in a batch prove that an anchor repeats. Salt the rest by doc_id to avoid skew on hot anchors.
    anchor_window = Window.partitionBy("anchor", when(col("surplus"), col("doc_id")))
    repeated = (
        anchors.withColumn("met", count("*").over(anchor_window))
        .where(col("surplus") | (col("met") > 1) | (col("copies") > 1))
        .groupBy("doc_id", "origin")
        .agg(
            sort_array(
                collect_list(struct("offset", "length", "anchor", "copies"))
            ).alias("segments")
        )
    )
    segment = substring("data", col("offset") + 1, col("length")).alias("segment")

    def extract(texts: DataFrame, repeated: DataFrame) -> DataFrame:
        return (
            texts.join(repeated.hint("merge"), ["doc_id", "origin"])
            .select("doc_id", "origin", "data", inline("segments"))
            .select(
                "anchor",
                "doc_id",
                (col("origin") + col("offset")).alias("start"),
                segment,
                "copies",
            )
        )

    segments = staging.staged_by(
        "doc_id",
        "segments",
        extract,
        texts,
        staging.staged(repeated, "repeated-anchors"),
    )
    staging.discard("repeated-anchors")
    return segments


def left_diverse_intervals(
    lcp: list[int], preceding: list[int]
) -> Iterator[tuple[int, int, int]]:
    """Yield (length, first, last) for every LCP interval whose suffixes differ in their preceding byte.

    ``lcp[i]`` is the common prefix length of suffixes i and i + 1, or 0 for the last suffix. Open intervals
    are kept on a stack. Each propagates its preceding byte to its parent, or ``_DIVERSE`` if it has several.
    """
    stack = [[0, 0, _DIVERSE]]
    for index, (length, byte) in enumerate(zip(lcp, preceding)):
        first = index
        left_byte = _DIVERSE if byte == _NO_BYTE else byte
        while length < stack[-1][0]:
            interval_length, first, interval_left_byte = stack.pop()
            if interval_left_byte != left_byte:
                left_byte = _DIVERSE
            if left_byte == _DIVERSE:
                yield interval_length, first, index
        if length > stack[-1][0]:
            stack.append([length, first, left_byte])
        elif stack[-1][2] != left_byte:
            stack[-1][2] = _DIVERSE


def _index_segments(segments: pa.Table, min_length: int) -> pa.RecordBatch:
    """Build an enhanced suffix array over distinct segments and list the repeats in each.

    ``segments`` must include every distinct segment of each anchor it contains.
    """
    anchors, copies, first_docs, first_starts = (
        segments[name].to_numpy()
        for name in ("anchor", "copies", "first_doc", "first_start")
    )
    segment_bytes = segments["segment"].to_pylist()
    sizes = np.fromiter(map(len, segment_bytes), np.int64, len(segment_bytes))
    width = int(sizes.max())
    text = np.frombuffer(b"".join(segment_bytes) + bytes(width + 4), np.uint8)

    # Take one suffix per window. If an anchor has a single segment, only its first suffix can be left-maximal.
    is_singleton = ~pd.Series(anchors).duplicated(keep=False).to_numpy()
    counts = np.where(is_singleton, 1, sizes - min_length + 1)
    segment_ids = np.repeat(np.arange(len(segment_bytes)), counts)
    offsets = np.arange(len(segment_ids)) - (counts.cumsum() - counts)[segment_ids]
    positions = (sizes.cumsum() - sizes)[segment_ids] + offsets
    lengths = sizes[segment_ids] - offsets

    # Build the suffix array. Zero-pad each suffix and append its length so that a prefix sorts first.
    suffixes = sliding_window_view(text, width + 4)[positions]
    suffixes *= np.arange(width + 4, dtype=np.int32) < lengths.astype(np.int32)[:, None]
    suffixes[:, width:] = lengths.astype(">u4").view(np.uint8).reshape(-1, 4)
    order = np.argsort(suffixes.view(f"S{width + 4}").ravel(), kind="stable")
    # Insert the suffixes of a duplicated segment twice so that the segment itself is detected as a repeat.
    order = np.repeat(order, np.minimum(copies, 2)[segment_ids[order]])
    suffixes = suffixes[order]
    segment_ids = segment_ids[order]
    offsets = offsets[order]
    lengths = lengths[order]

    # Compute the LCP array and the byte preceding each suffix.
    mismatches = suffixes[1:] != suffixes[:-1]
    mismatches[:, width] = True
    lcp = np.append(
        np.minimum(mismatches.argmax(axis=1), np.minimum(lengths[1:], lengths[:-1])), 0
    )
    lcp[lcp < min_length] = 0
    preceding = np.where(
        offsets > 0, text[positions[order] - 1].astype(np.int16), _NO_BYTE
    )

    # Skip subtrees whose suffixes all have the same preceding byte, since they contain no maximal repeat.
    subtree_ids = np.concatenate([[0], np.cumsum(lcp[:-1] == 0)])
    is_left_diverse = (lcp[:-1] > 0) & (
        (preceding[1:] != preceding[:-1]) | (preceding[1:] == _NO_BYTE)
    )
    scan_mask = np.isin(subtree_ids, subtree_ids[:-1][is_left_diverse])
    intervals = list(
        left_diverse_intervals(lcp[scan_mask].tolist(), preceding[scan_mask].tolist())
    )
    repeat_lengths, left_bounds, right_bounds = (
        np.array(intervals, np.int64).reshape(-1, 3).T
    )

    # Deduplicate the suffixes that were inserted twice.
    is_distinct = np.diff(order[scan_mask], prepend=-1) != 0
    segment_ids = segment_ids[scan_mask][is_distinct]
    offsets = offsets[scan_mask][is_distinct]
    left_bounds, right_bounds = (
        is_distinct.cumsum()[bound] - 1 for bound in (left_bounds, right_bounds)
    )

    # Expand each interval into its suffixes. Its source is the first occurrence in corpus order.
    interval_sizes = right_bounds - left_bounds + 1
    interval_offsets = interval_sizes.cumsum() - interval_sizes
    repeat_ids = np.repeat(np.arange(len(interval_sizes)), interval_sizes)
    suffix_ids = (
        left_bounds[repeat_ids]
        + np.arange(len(repeat_ids))
        - interval_offsets[repeat_ids]
    )
    doc_ids = first_docs[segment_ids]
    starts = first_starts[segment_ids] + offsets
    corpus_order = np.lexsort((starts, doc_ids))
    source = corpus_order[
        np.minimum.reduceat(np.argsort(corpus_order)[suffix_ids], interval_offsets)
    ]
    occurrences = np.add.reduceat(copies[segment_ids[suffix_ids]], interval_offsets)

    segment_order = np.argsort(segment_ids[suffix_ids], kind="stable")
    repeat_ids = repeat_ids[segment_order]
    suffix_ids = suffix_ids[segment_order]
    fields = {
        "offset": offsets[suffix_ids].astype(np.int32),
        "length": repeat_lengths[repeat_ids].astype(np.int32),
        "source_doc": doc_ids[source][repeat_ids],
        "source_start": starts[source][repeat_ids].astype(np.int32),
        "occurrences": occurrences[repeat_ids],
    }
    bounds = np.searchsorted(
        segment_ids[suffix_ids], np.arange(len(segment_bytes) + 1)
    ).astype(np.int32)
    indexed = {
        "anchor": anchors,
        "digest": segments["digest"].to_numpy(),
        "first_doc": first_docs,
        "first_start": first_starts,
        "repeats": pa.ListArray.from_arrays(
            bounds, pa.record_batch(fields).to_struct_array()
        ),
    }
    return pa.record_batch(indexed).filter(np.diff(bounds) > 0)


def _index_repeats(
    texts: DataFrame, min_length: int, max_segments: int, staging: StagingArea
) -> tuple[DataFrame, DataFrame]:
    """Return the distinct segments with the repeats they contain, and the segment locations.

    Each location represents ``copies`` occurrences of a segment, starting ``period`` bytes apart.
    """

    def index_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending = None
        for batch in batches:
            batch_table = pa.table(batch)
            pending = (
                batch_table
                if pending is None
                else pa.concat_tables([pending, batch_table])
            )
            # Rows are sorted by anchor. Split on an anchor boundary to keep its segments in one suffix array.
            while pending.num_rows > _SEGMENTS_PER_ARRAY + max_segments:
                anchors = pending["anchor"].to_numpy()
                split_index = np.searchsorted(
                    anchors, anchors[_SEGMENTS_PER_ARRAY], side="right"
                )
                yield _index_segments(pending.slice(0, split_index), min_length)
                pending = pending.slice(split_index)
        if pending:
            yield _index_segments(pending, min_length)

    def deduplicate_segments(segments: DataFrame) -> DataFrame:
        return (
            segments.groupBy("anchor", "segment")
            .agg(
                F.sum("copies").alias("copies"),
                F.min(struct("doc_id", "start")).alias("first"),
            )
            .select(
                "anchor",
                "segment",
                "copies",
                col("first.doc_id").alias("first_doc"),
                col("first.start").alias("first_start"),
            )
        )

    def build_index(distinct: DataFrame) -> DataFrame:
        ordered = distinct.repartition("anchor").sortWithinPartitions("anchor")
        return ordered.withColumn("digest", xxhash64("segment")).mapInArrow(
            index_partition, _INDEX_SCHEMA
        )

    origins = sequence(
        lit(0), greatest(F.length("data") - min_length, lit(0)), lit(CHUNK_WINDOWS)
    )
    chunk = substring("data", col("origin") + 1, CHUNK_WINDOWS + min_length - 1)
    texts = texts.withColumn("origin", explode(origins)).withColumn("data", chunk)
    indexed = locations = None
    for gram in (max(2 * min_length // 5, 1), min_length):
        segments = _find_candidate_segments(texts, min_length, gram, staging)
        distinct = staging.staged_by(
            "anchor", "distinct-segments", deduplicate_segments, segments
        )
        segment_counts = distinct.groupBy("anchor").agg(count("*").alias("crowd"))
        hot_anchors = staging.staged(
            segment_counts.where(col("crowd") > max_segments), "crowded-anchors"
        )
        is_last_pass = gram == min_length or hot_anchors.isEmpty()
        segments = segments.withColumn("period", F.length("segment") - (min_length - 1))
        if not is_last_pass:
            # Any anchor can be deferred as long as all its segments are, so a bounded-size approximate
            # filter for hot anchors is sufficient: false positives are harmless.
            distinct = (
                sifted(distinct, hot_anchors, ["anchor"])
                .where(~col(MAY_MATCH_COL))
                .drop(MAY_MATCH_COL)
            )
            deferred = _explode_copies(
                sifted(segments, hot_anchors, ["anchor"]).where(MAY_MATCH_COL)
            )
            texts = deferred.select(
                "doc_id", col("start").alias("origin"), col("segment").alias("data")
            )
        pass_index = staging.staged_by(
            "anchor", "indexed-segments", build_index, distinct
        )
        staging.discard("distinct-segments")
        pass_locations = segments.withColumn("digest", xxhash64("segment")).drop(
            "segment"
        )
        indexed = pass_index if indexed is None else indexed.unionByName(pass_index)
        locations = (
            pass_locations
            if locations is None
            else locations.unionByName(pass_locations)
        )
        if is_last_pass:
            break
    join_key = struct("anchor", "digest").alias("segment")
    locations = locations.select(join_key, "doc_id", "start", "copies", "period")
    return indexed.select(join_key, "first_doc", "first_start", "repeats"), locations


def _explode_copies(locations: DataFrame) -> DataFrame:
    last_start = col("start") + (col("copies") - 1) * col("period")
    return locations.withColumn(
        "start", explode(sequence("start", last_start, "period"))
    )


def _encode_texts(docs: DataFrame) -> DataFrame:
    data = coalesce(col("text").cast("binary"), lit(b""))
    return deduplicate_by_id(docs).select(
        col("doc_id").cast("long"), data.alias("data")
    )


def remove_repeats(
    docs: DataFrame,
    min_length: int = MIN_LENGTH,
    max_segments_per_anchor: int = MAX_SEGMENTS_PER_ANCHOR,
) -> DataFrame:
    """Remove repeats and return each document's ``n_bytes``, removed ``spans`` and remaining bytes (``kept``).

    For every repeat of at least ``min_length`` UTF-8 bytes, keep the occurrence with the lowest ``doc_id``
    and start, and remove the others. Repeats are detected on the original input, may overlap, and never
    cross documents. Spans are maximal byte ranges, zero-based and end-exclusive. A span can end inside a
    multibyte character, so ``kept`` is binary.

    Null text is treated as empty, and long text is never truncated. Null and duplicate document ids are
    handled by ``deduplicate_by_id``, other columns are ignored, and empty input returns no rows.
    ``max_segments_per_anchor`` limits memory use per task and does not affect the result.
    """
    texts = _encode_texts(docs)
    staging = StagingArea(docs.sparkSession)
    indexed, locations = _index_repeats(
        texts, min_length, max_segments_per_anchor, staging
    )

    # A repeat's source can only be in a segment's first occurrence, so each segment needs just two span
    # lists: one for the first occurrence and one for all others.
    def is_source(repeat):
        start_matches = repeat["source_start"] == col("first_start") + repeat["offset"]
        return (repeat["source_doc"] == col("first_doc")) & start_matches

    def to_span(repeat):
        return struct(
            repeat["offset"].alias("start"),
            (repeat["offset"] + repeat["length"]).alias("end"),
        )

    removal_spans = indexed.select(
        "segment",
        "first_doc",
        "first_start",
        transform(
            F.filter("repeats", lambda repeat: ~is_source(repeat)), to_span
        ).alias("from_first"),
        transform("repeats", to_span).alias("from_others"),
    )
    removal_spans = merge_spans(merge_spans(removal_spans, "from_first"), "from_others")
    is_first = (col("doc_id") == col("first_doc")) & (
        col("start") == col("first_start")
    )
    doc_span = struct(
        *((col("start") + col("cut")[bound]).alias(bound) for bound in ("start", "end"))
    )
    # A duplicated segment is itself a repeat, so one span covers all copies after the first at a location.
    spans = when(is_first, col("from_first")).otherwise(col("from_others"))
    run = struct(
        col("period").alias("start"),
        (col("copies") * col("period") + min_length - 1).alias("end"),
    )

    def collect_chunk_spans(
        locations: DataFrame, removal_spans: DataFrame
    ) -> DataFrame:
        chunks = (
            hot_key_join(locations, removal_spans, "segment", ["doc_id", "start"])
            .withColumn(
                "cut",
                explode(
                    when(col("copies") > 1, array_append(spans, run)).otherwise(spans)
                ),
            )
            .groupBy("doc_id", floor(col("start") / CHUNK_WINDOWS).alias("chunk"))
            .agg(collect_list(doc_span).alias("spans"))
        )
        return merge_spans(chunks, "spans")

    chunks = staging.staged_by(
        "segment", "chunk-spans", collect_chunk_spans, locations, removal_spans
    )
    removed = chunks.groupBy("doc_id").agg(
        flatten(collect_list("spans")).alias("spans")
    )
    removed = staged(merge_spans(removed, "spans"), "removed-spans")
    staging.discard()

    retained_parts = zip_with(
        array_prepend(col("spans.end"), 0),
        array_append(col("spans.start"), F.length("data")),
        lambda start, end: substring("data", start + 1, end - start).cast("string"),
    )
    return (
        texts.join(removed, "doc_id", "left")
        .withColumn("spans", coalesce("spans", array()))
        .select(
            "doc_id",
            F.length("data").cast("long").alias("n_bytes"),
            "spans",
            array_join(retained_parts, "").cast("binary").alias("kept"),
        )
    )


def _scan_suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each maximal repeat with the ``digest`` of every suffix that starts with it.

    Input suffixes must be distinct and sorted. Only adjacent suffixes are compared, so their bytes are
    discarded after use and just a little metadata per suffix stays in memory.
    """
    rows = (row for batch in batches for row in batch.to_pylist())
    for _, window_rows in groupby(rows, itemgetter("window")):
        members, lcp, preceding, previous = [], [], [], np.empty(0, np.uint8)
        for row in window_rows:
            suffix = np.frombuffer(row.pop("suffix"), np.uint8)
            mismatches = suffix[: len(previous)] != previous[: len(suffix)]
            prefix_length = int(np.append(mismatches, True).argmax())
            previous = suffix
            # Insert a duplicated suffix twice so that the suffix itself is detected as a repeat.
            for length in (prefix_length, len(suffix))[: row["copies"]]:
                members.append(row)
                lcp.append(length)
                preceding.append(row["before"])
        for length, first, last in left_diverse_intervals([*lcp[1:], 0], preceding):
            group = {member["digest"]: member for member in members[first : last + 1]}
            source = min(
                (member["first"]["doc_id"], member["first"]["start"])
                for member in group.values()
            )
            occurrences = sum(member["copies"] for member in group.values())
            yield pa.record_batch(
                {
                    "digest": list(group),
                    "source_doc": np.full(len(group), source[0], np.int64),
                    "source_start": np.full(len(group), source[1], np.int32),
                    "length": np.full(len(group), length, np.int32),
                    "occurrences": np.full(len(group), occurrences, np.int64),
                }
            )


def find_maximal_repeats(
    docs: DataFrame,
    min_length: int = MIN_LENGTH,
    max_segments_per_anchor: int = MAX_SEGMENTS_PER_ANCHOR,
) -> DataFrame:
    """Return one row per occurrence (``doc_id``, ``start``) of every maximal repeat of at least ``min_length`` bytes.

    A repeat group is keyed by its ``length`` and first occurrence (``source_doc``, ``source_start``), and
    ``occurrences`` is its size. A repeat cannot be extended in either direction without losing an occurrence.
    Near-duplicates edited at different positions can produce quadratically many groups, and all are returned.
    Edge cases are handled as in ``remove_repeats``.
    """
    texts = _encode_texts(docs)
    staging = StagingArea(docs.sparkSession)
    indexed, locations = _index_repeats(
        texts, min_length, max_segments_per_anchor, staging
    )
    offsets = indexed.select(
        "segment", array_distinct("repeats.offset").alias("offsets")
    )
    starts = (
        hot_key_join(
            _explode_copies(locations), offsets, "segment", ["doc_id", "start"]
        )
        .withColumn("offset", explode("offsets"))
        .select("doc_id", (col("start") + col("offset")).alias("start"))
    )
    preceding_byte = conv(F.hex(substring("data", col("start"), 1)), 16, 10).cast("int")
    windows = staged(
        starts.join(texts, "doc_id").select(
            "doc_id",
            "start",
            substring("data", col("start") + 1, min_length).alias("window"),
            when(col("start") > 0, preceding_byte).otherwise(_NO_BYTE).alias("before"),
        ),
        "repeat-windows",
    )
    staging.discard()

    # A long repeat is detected once per segment. Its actual start is the left-diverse window.
    left_diverse_windows = (
        windows.groupBy("window")
        .agg(F.min("before").alias("least"), F.max("before").alias("greatest"))
        .where((col("least") == _NO_BYTE) | (col("least") != col("greatest")))
        .select("window")
    )
    seeds = staged(
        hot_key_join(windows, left_diverse_windows, "window", ["doc_id", "start"]),
        "repeat-seeds",
    )

    # Sort the full suffixes at those positions to find every point where the occurrences diverge.
    suffixes = (
        seeds.join(texts, "doc_id")
        .withColumn("suffix", substring("data", col("start") + 1, F.length("data")))
        .withColumn("digest", concat_ws(":", "before", sha2("suffix", 256)))
    )
    groups = staged(
        suffixes.groupBy("window", "suffix", "before", "digest")
        .agg(
            count("*").alias("copies"), F.min(struct("doc_id", "start")).alias("first")
        )
        .repartition("window")
        .sortWithinPartitions("suffix")
        .mapInArrow(
            _scan_suffixes,
            "digest string, source_doc long, source_start int, length int, occurrences long",
        ),
        "repeat-groups",
    )
    suffix_locations = staged(
        suffixes.select("digest", "doc_id", "start"), "repeat-places"
    )
    return hot_key_join(suffix_locations, groups, "digest", ["doc_id", "start"]).select(
        "source_doc", "source_start", "length", "occurrences", "doc_id", "start"
    )


def repeat_removal_report(spark: SparkSession, source: str) -> DataFrame:
    """Report how much repeated text is removed from each document, with a digest of the remaining bytes."""
    return remove_repeats(spark.read.parquet(f"{source}/documents.parquet")).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - F.length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )
