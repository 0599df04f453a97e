"""Group near-duplicate documents with b-bit MinHash.

Locality-sensitive hashing (LSH) over bands of MinHash values puts candidate pairs in the same buckets.
Only the low two bits of each value are kept (Li and König, "b-Bit Minwise Hashing", 2010), so 256 values
fit in 64 bytes, and a bit count over two signatures estimates their similarity. Pairs that pass the
estimate are verified against their full shingle sets, so there are no false positives.

A bucket's pairs are never all materialized. Members are first compared with the pivot, the document with
the smallest id, which resolves a large group of near duplicates in linear time. Only members still in
different components are then compared with each other, in bounded-size tiles that emit only edges.
"""

import math
from collections.abc import Iterator
from itertools import batched, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bit_count,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    shiftrightunsigned,
    struct,
    xxhash64,
    zeroifnull,
)
from xxhash import xxh3_128_digest

from caretrail.llm.corpus import HASH_MULTIPLIER, hash_ngrams, deduplicate_by_id, staged
from caretrail.operators.components import contract_to_stars
from caretrail.operators.skew import hot_key_join, lookup_join

SHINGLE_WORDS = 5
MIN_PERCENT = 75

NUM_MINHASHES = 256
BITS_PER_MINHASH = 2
SIGNATURE_WORDS = NUM_MINHASHES * BITS_PER_MINHASH // 64

# Tolerances for a pair exactly at the threshold: the probability that no band matches, and the number of
# standard errors its estimate may fall short by. More similar pairs are far less likely to be missed.
MISS_PROBABILITY = 2e-6
STANDARD_ERRORS = 5

# A tile holds about TILE_SHINGLES probe shingles in memory, with each probe counted as at least
# MIN_PROBE_WEIGHT, and streams about TILE_DOCUMENTS other documents against them.
TILE_SHINGLES = 100_000
MIN_PROBE_WEIGHT = 200
TILE_DOCUMENTS = 1024

_TILE_KEY = ["bucket", "row", "column"]
_PAIRS_PER_CHUNK = 128
_SHINGLES_PER_STEP = 512


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, min_percent: int = MIN_PERCENT
) -> DataFrame:
    """Return each document's ``n_shingles`` and ``component_id``, the smallest id in its connected component.

    Text is split on ASCII whitespace, with A-Z lowercased. A document's shingle set holds its distinct
    n-grams of ``shingle_words`` words, or a single shingle if the text is shorter. Two documents match if
    their Jaccard similarity is at least ``min_percent`` percent (inclusive).

    Null or blank texts have an empty set and match nothing, and texts are never truncated. Null and
    duplicate ids are handled by ``deduplicate_by_id``, other columns are ignored, and empty input
    returns no rows.
    """
    texts = deduplicate_by_id(docs).select(
        col("doc_id").cast("long"), col("text").cast("binary")
    )
    sketches = staged(_sketches(texts, shingle_words, min_percent), "minhash-sketches")

    # Documents with identical shingle sets need no comparison; the smallest id represents the group.
    exact_duplicates = (
        sketches.filter(col("n_shingles") > 0)
        .groupBy("digest")
        .agg(F.min("doc_id").alias("original"), count("*").alias("copies"))
        .filter(col("copies") > 1)
    )
    labelled = lookup_join(
        sketches, exact_duplicates.drop("copies"), "digest", ["doc_id"], "left"
    )
    labelled = labelled.withColumn("original", coalesce("original", "doc_id"))

    bands = labelled.filter(col("doc_id") == col("original")).select(
        "doc_id", explode("bands").alias("bucket")
    )
    buckets = bands.groupBy("bucket").agg(
        F.min("doc_id").alias("pivot"), count("*").alias("size")
    )
    members = staged(
        lookup_join(bands, buckets.filter(col("size") > 1), "bucket", ["doc_id"]),
        "minhash-buckets",
    )
    candidates = staged(
        lookup_join(
            texts, members.select("doc_id").distinct(), "doc_id", ["doc_id"]
        ).join(sketches.select("doc_id", "n_shingles", "signature"), "doc_id"),
        "minhash-candidates",
    )

    pivot_candidates = members.join(candidates.drop("text"), "doc_id").withColumns(
        {
            "is_probe": col("doc_id") == col("pivot"),
            "probe_weight": lit(1),
            "component": col("doc_id"),
            "n_shareable": col("n_shingles"),
        }
    )
    stars = contract_to_stars(
        _link_to_pivots(pivot_candidates, candidates, shingle_words, min_percent)
    )
    unresolved = _find_unresolved_members(
        members, stars, candidates, shingle_words, min_percent
    )
    if not unresolved.isEmpty():
        tile_edges = _link_within_tiles(
            unresolved, candidates, shingle_words, min_percent
        )
        stars = contract_to_stars(stars.unionByName(tile_edges))

    components = stars.select(col("node").alias("original"), "parent")
    joined = lookup_join(
        labelled.select("doc_id", "n_shingles", "original"),
        components,
        "original",
        ["doc_id"],
        "left",
    )
    return joined.select(
        "doc_id", "n_shingles", coalesce("parent", "original").alias("component_id")
    )


def choose_rows_per_band(min_percent: int) -> int:
    """Return the largest LSH band size that satisfies ``MISS_PROBABILITY``, to minimize false candidates."""
    miss_rates = {
        rows: (1 - (min_percent / 100) ** rows) ** (NUM_MINHASHES // rows)
        for rows in range(1, 17)
    }
    return max(
        (
            rows
            for rows, miss_rate in miss_rates.items()
            if miss_rate <= MISS_PROBABILITY
        ),
        default=1,
    )


def _hash_shingles(text: bytes | None, shingle_words: int) -> np.ndarray:
    """Return a text's distinct shingle hashes in ascending order."""
    words = (text or b"").lower().split()
    hashes = np.sort(hash_ngrams(words, max(min(shingle_words, len(words)), 1)))
    return np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]])


def _sketches(texts: DataFrame, shingle_words: int, min_percent: int) -> DataFrame:
    """Compute each document's shingle count, set digest, packed signature and LSH band keys."""
    rows_per_band = choose_rows_per_band(min_percent)
    n_bands = NUM_MINHASHES // rows_per_band
    rng = np.random.default_rng(0)
    # Multiplying by an odd number permutes the 32-bit integers.
    permutations = rng.integers(2**32, size=NUM_MINHASHES, dtype=np.uint32) | 1
    band_weights = (
        rng.integers(2**64, size=(n_bands, rows_per_band), dtype=np.uint64) | 1
    )
    bit_offsets = np.arange(0, 64, BITS_PER_MINHASH, dtype=np.uint64)

    def compute_sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = []
            digests = []
            signatures = []
            band_keys = []
            for text in batch["text"]:
                hashes = _hash_shingles(text.as_py(), shingle_words)
                hashes32 = (hashes >> 32).astype(np.uint32)[:, None]
                minhashes = np.full(NUM_MINHASHES, 2**32 - 1, np.uint32)
                for start in range(0, len(hashes32), _SHINGLES_PER_STEP):
                    permuted = (
                        hashes32[start : start + _SHINGLES_PER_STEP] * permutations
                    )
                    minhashes = np.minimum(minhashes, permuted.min(axis=0))
                # A product's low bits depend only on its factors' low bits, so rehash the MinHash values.
                rehashed = minhashes.astype(np.uint64) * HASH_MULTIPLIER >> 32
                packed = (
                    (rehashed % 2**BITS_PER_MINHASH).reshape(SIGNATURE_WORDS, -1)
                    << bit_offsets
                ).sum(axis=1)
                keys = (
                    minhashes[: n_bands * rows_per_band].reshape(n_bands, rows_per_band)
                    * band_weights
                ).sum(axis=1)
                sizes.append(len(hashes))
                digests.append(xxh3_128_digest(hashes))
                signatures.append(packed.view(np.int64))
                band_keys.append(keys.view(np.int64) if len(hashes) else None)
            long_list_type = pa.list_(pa.int64())
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_shingles": pa.array(sizes, pa.int64()),
                    "digest": pa.array(digests, pa.binary()),
                    "signature": pa.array(signatures, long_list_type),
                    "bands": pa.array(band_keys, long_list_type),
                }
            )

    return texts.mapInArrow(
        compute_sketches,
        "doc_id long, n_shingles long, digest binary, signature array<long>, bands array<long>",
    )


def estimate_similarity(left: Column, right: Column) -> Column:
    """Estimate Jaccard similarity from two packed signatures.

    Corrects for different MinHash values colliding in their low b bits with probability 1 / 2**b.
    """
    low_bit_mask = sum(1 << shift for shift in range(0, 64, BITS_PER_MINHASH))
    n_mismatches = lit(0)
    for word in range(SIGNATURE_WORDS):
        diff_bits = mismatch_bits = left[word].bitwiseXOR(right[word])
        for shift in range(1, BITS_PER_MINHASH):
            mismatch_bits = mismatch_bits.bitwiseOR(
                shiftrightunsigned(diff_bits, shift)
            )
        n_mismatches += bit_count(mismatch_bits.bitwiseAND(low_bit_mask))
    collision_prob = 2**-BITS_PER_MINHASH
    return (1 - n_mismatches / NUM_MINHASHES - collision_prob) / (1 - collision_prob)


def _tile_buckets(members: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Replicate each bucket's probes (as ``probe``) and all its members (as ``other``) across tiles.

    A large bucket is partitioned into a grid, with probes hashed to rows and members to columns, so that
    every comparison happens in exactly one tile and no task processes a whole bucket.
    """
    n_rows = ceil(col("probe_weight") / TILE_SHINGLES)
    n_columns = ceil(col("size") / TILE_DOCUMENTS)
    doc_hash = xxhash64("doc_id")
    metadata = struct(
        "doc_id", "is_probe", "component", "n_shingles", "n_shareable", "signature"
    )
    probes = members.filter(col("is_probe")).select(
        "bucket",
        pmod(doc_hash, n_rows).alias("row"),
        explode(sequence(lit(0), n_columns - 1)).alias("column"),
        metadata.alias("probe"),
    )
    others = members.select(
        "bucket",
        explode(sequence(lit(0), n_rows - 1)).alias("row"),
        pmod(doc_hash, n_columns).alias("column"),
        metadata.alias("other"),
    )
    return probes, others


def _is_candidate_pair(min_percent: int) -> Column:
    """Return whether ``probe`` and ``other`` are in different components and pass the size and signature filters."""
    probe, other = col("probe"), col("other")
    max_overlap = least(probe["n_shareable"], other["n_shareable"])
    collision_prob = 2**-BITS_PER_MINHASH
    match_prob = collision_prob + (1 - collision_prob) * min_percent / 100
    margin = (
        STANDARD_ERRORS
        * math.sqrt(match_prob * (1 - match_prob) / NUM_MINHASHES)
        / (1 - collision_prob)
    )
    return (
        (probe["component"] != other["component"])
        & (~other["is_probe"] | (probe["doc_id"] < other["doc_id"]))
        & (
            100 * max_overlap
            >= min_percent * (probe["n_shingles"] + other["n_shingles"] - max_overlap)
        )
        & (
            estimate_similarity(probe["signature"], other["signature"])
            >= min_percent / 100 - margin
        )
    )


def _build_shingles(text: bytes, shingle_words: int) -> set[tuple[bytes, ...]]:
    words = text.lower().split()
    return set(zip(*(words[shift:] for shift in range(min(shingle_words, len(words))))))


def _link_to_pivots(
    members: DataFrame, candidates: DataFrame, shingle_words: int, min_percent: int
) -> DataFrame:
    """Link each ``node`` to its matching bucket pivots (at most one per band), verified on full shingle sets."""

    def verify_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last_probe, probe_shingles = None, set()
        for batch in batches:
            match_mask = []
            for probe, probe_text, text in zip(
                batch["probe"].to_pylist(), batch["probe_text"], batch["text"]
            ):
                if probe != last_probe:
                    last_probe = probe
                    probe_shingles = _build_shingles(probe_text.as_py(), shingle_words)
                other_shingles = _build_shingles(text.as_py(), shingle_words)
                overlap = len(probe_shingles & other_shingles)
                match_mask.append(
                    100 * overlap
                    >= min_percent
                    * (len(probe_shingles) + len(other_shingles) - overlap)
                )
            yield batch.select(["probe", "other"]).filter(
                pa.array(match_mask, pa.bool_())
            )

    probes, others = _tile_buckets(members)
    candidate_pairs = probes.join(others, _TILE_KEY).filter(
        _is_candidate_pair(min_percent)
    )
    pairs = candidate_pairs.select(
        col("probe.doc_id").alias("probe"), col("other.doc_id").alias("other")
    )
    pairs = staged(pairs.distinct(), "minhash-pairs")
    pairs_with_text = pairs.join(
        candidates.select(col("doc_id").alias("other"), "text"), "other"
    )
    probe_texts = candidates.select(
        col("doc_id").alias("probe"), col("text").alias("probe_text")
    )
    edges = hot_key_join(
        pairs_with_text,
        probe_texts,
        "probe",
        ["other"],
        rows_per_piece=_PAIRS_PER_CHUNK,
    )
    edges = edges.mapInArrow(verify_pairs, "probe long, other long")
    return staged(
        edges.select(col("other").alias("node"), col("probe").alias("parent")),
        "minhash-links",
    )


def _link_within_tiles(
    members: DataFrame, candidates: DataFrame, shingle_words: int, min_percent: int
) -> DataFrame:
    """Return enough edges to merge all components connected through each tile's probes.

    Near duplicates just below the threshold are all candidates for each other, so materializing their
    pairs would be quadratic. Signatures are used only to select the documents in each tile.
    """

    def link_tile(tile_rows: Iterator[dict]) -> set[tuple[int, int]]:
        edges = set()
        vocabulary = {}
        probe_sets = []
        labels = []
        incidence = None
        for row in tile_rows:
            shingles = _build_shingles(row["text"], shingle_words)
            if row["probing"]:
                probe_sets.append(
                    [
                        vocabulary.setdefault(shingle, len(vocabulary))
                        for shingle in shingles
                    ]
                )
                labels.append(row["component"])
                continue
            if incidence is None:
                incidence = np.zeros((len(vocabulary), len(probe_sets)), bool)
                labels = np.array(labels, np.int64)
                for probe, shingle_ids in enumerate(probe_sets):
                    incidence[shingle_ids, probe] = True
                sizes = incidence.sum(axis=0)
            overlap = incidence[
                [vocabulary[shingle] for shingle in shingles if shingle in vocabulary]
            ].sum(axis=0)
            matched_labels = np.unique(
                labels[100 * overlap >= min_percent * (sizes + len(shingles) - overlap)]
            )
            if len(matched_labels):
                edges.update(
                    (row["component"], label) for label in matched_labels.tolist()
                )
                labels[np.isin(labels, matched_labels)] = matched_labels[0]
        return edges

    def link_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row.as_py() for batch in batches for row in batch.to_struct_array())
        edges = (
            edge
            for _, tile_rows in groupby(rows, itemgetter(*_TILE_KEY))
            for edge in link_tile(tile_rows)
        )
        for chunk in batched(edges, 2**16):
            yield pa.record_batch(
                {"node": list(map(max, chunk)), "parent": list(map(min, chunk))}
            )

    probes, others = _tile_buckets(members)
    probes = probes.alias("probes")
    others = others.alias("others")
    join_cond = [col(f"probes.{key}") == col(f"others.{key}") for key in _TILE_KEY] + [
        _is_candidate_pair(min_percent)
    ]
    tile_members = (
        probes.join(others, join_cond, "left_semi")
        .select(
            *_TILE_KEY, "probe.doc_id", "probe.component", lit(True).alias("probing")
        )
        .union(
            others.join(probes, join_cond, "left_semi").select(
                *_TILE_KEY, "other.doc_id", "other.component", lit(False)
            )
        )
    )
    # Repartition by a hash of the tile key: Spark would skip a shuffle on the join keys themselves, even
    # though adaptive query execution may partition the two sides of the union differently.
    edges = (
        tile_members.join(candidates.select("doc_id", "text"), "doc_id")
        .repartition(xxhash64(*_TILE_KEY))
        .sortWithinPartitions(*_TILE_KEY, desc("probing"), "doc_id")
        .mapInArrow(link_tiles, "node long, parent long")
    )
    return staged(
        edges.filter(col("node") != col("parent")).distinct(), "minhash-links"
    )


def _find_unresolved_members(
    members: DataFrame,
    stars: DataFrame,
    candidates: DataFrame,
    shingle_words: int,
    min_percent: int,
) -> DataFrame:
    """Return members of buckets that still span several components, marking those outside the largest as probes.

    Boilerplate fills buckets with otherwise dissimilar documents. A shingle unique to one of these
    documents cannot be in any intersection, which gives a guaranteed upper bound on their similarity
    and prunes such buckets before any comparison.
    """

    @arrow_udf("array<long>")
    def hash_shingles_udf(texts: pa.Array) -> pa.Array:
        hashes = [
            _hash_shingles(text.as_py(), shingle_words).view(np.int64) for text in texts
        ]
        return pa.array(hashes, pa.list_(pa.int64()))

    labelled = (
        members.filter((col("size") > 2) & (col("doc_id") != col("pivot")))
        .join(stars.withColumnRenamed("node", "doc_id"), "doc_id", "left")
        .select("bucket", "doc_id", coalesce("parent", "doc_id").alias("component"))
    )
    bucket_flags = labelled.groupBy("bucket").agg(
        (F.min("component") < F.max("component")).alias("is_mixed")
    )
    mixed_members = lookup_join(
        labelled,
        bucket_flags.filter(col("is_mixed")).select("bucket"),
        "bucket",
        ["doc_id"],
    )
    mixed_members = staged(mixed_members, "minhash-mixed")

    mixed_docs = candidates.join(mixed_members, "doc_id", "left_semi")
    unshared_counts = (
        mixed_docs.select("doc_id", explode(hash_shingles_udf("text")).alias("shingle"))
        .groupBy("shingle")
        .agg(F.min("doc_id").alias("doc_id"), count("*").alias("holders"))
        .groupBy("doc_id")
        .agg(count_if(col("holders") == 1).alias("n_private"))
    )
    eligible_docs = (
        candidates.drop("text")
        .join(unshared_counts, "doc_id", "left")
        .withColumn("n_shareable", col("n_shingles") - zeroifnull("n_private"))
        .filter(100 * col("n_shareable") >= min_percent * col("n_shingles"))
    )
    remaining = staged(mixed_members.join(eligible_docs, "doc_id"), "minhash-unsettled")
    bucket_stats = (
        remaining.groupBy("bucket", "component")
        .agg(
            count("*").alias("size"),
            F.sum(greatest("n_shingles", lit(MIN_PROBE_WEIGHT))).alias("weight"),
        )
        .groupBy("bucket")
        .agg(
            F.sum("size").alias("size"),
            (F.sum("weight") - F.max("weight")).alias("probe_weight"),
            F.max(struct("weight", "component"))["component"].alias("largest"),
        )
    )
    unresolved = lookup_join(
        remaining, bucket_stats.filter(col("probe_weight") > 0), "bucket", ["doc_id"]
    )
    return unresolved.withColumn("is_probe", col("component") != col("largest"))


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, min_percent: int = MIN_PERCENT
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate group, preserving the input columns."""
    unique_docs = deduplicate_by_id(docs)
    groups = find_near_duplicate_groups(unique_docs, shingle_words, min_percent)
    duplicate_ids = staged(
        groups.filter(col("doc_id") != col("component_id")).select("doc_id"), "copy-ids"
    )
    return unique_docs.join(
        duplicate_ids, unique_docs.doc_id == duplicate_ids.doc_id, "left_anti"
    )


def near_duplicate_report(spark: SparkSession, source: str) -> DataFrame:
    """Report each document's near-duplicate group and whether deduplication keeps it."""
    groups = find_near_duplicate_groups(
        spark.read.parquet(f"{source}/documents.parquet")
    )
    return groups.withColumn("kept", col("doc_id") == col("component_id"))
