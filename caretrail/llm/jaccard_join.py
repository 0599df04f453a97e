"""Exact Jaccard similarity self-join of shingle sets, using dual traversal of signature trees.

Each signature tree node stores the bitwise OR of its descendants' token bitmaps and the range of their
set sizes. Two nodes' bitmaps give an upper bound on the overlap of any two sets below them, so the
traversal prunes a node pair as soon as that bound falls below the threshold.

A single tree over the corpus would prune nothing, since the OR of unrelated sets is all ones. Instead:

1. Deduplicate identical sets, and drop sets with too many shingles that occur nowhere else. A 25% hash
   sample of the shingles is enough to prune most of a corpus; the remaining sets are counted in full.
2. Apply the prefix filter (Chaudhuri, Ganti and Kaushik, 2006): matching sets must share one of their
   rarest shingles. Each shingle maps to the tree of the smallest document id containing it, and each set
   is added to the trees of its rarest shingles. A pair found in several trees counts only in the first.
3. Sort each tree's sets by size and split them into blocks. Spark builds and traverses the levels above
   the blocks with aggregations and joins, so a tree of any size is distributed across tasks.
4. Traverse each candidate block pair down to individual sets within one task. There every token has a
   dedicated bit, so the leaf-level bound is the exact overlap.

Document pairs are never materialized: each task emits match counts and enough edges to connect its sets.
"""

from collections.abc import Iterator
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_repeat,
    arrow_udf,
    bit_count,
    call_function,
    coalesce,
    col,
    collect_list,
    explode,
    floor,
    greatest,
    isnotnull,
    least,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)
from pyspark.sql.pandas.types import from_arrow_schema
from xxhash import xxh3_128_digest

from caretrail.llm.corpus import hash_ngrams, deduplicate_by_id, staged
from caretrail.operators.components import contract_to_stars
from caretrail.operators.ordering import (
    SequenceAggregate,
    next_value,
    with_sequence_aggregates,
)
from caretrail.operators.skew import hot_key_join, lookup_join

SHINGLE_WORDS = 4
MIN_PERCENT = 85

FAN_OUT = 4

# Approximate total token count and maximum number of sets per block.
BLOCK_TOKENS = 2**18
BLOCK_SETS = 256

# Bitmap width for the levels above the blocks, where tokens can collide on a bit.
SIGNATURE_BITS = 2**14

# The first pruning pass samples hashes below this threshold, a quarter of the hash space.
_PROBE_HASH_THRESHOLD = np.uint64(2**62)
_WORDS_PER_STEP = 2**20
_BLOCKS_PER_BATCH = 16

_LONG_LIST_TYPE = pa.list_(pa.int64())
_BITMAPS_TYPE = pa.struct({"vocabulary": _LONG_LIST_TYPE, "bits": pa.binary()})
_BLOCKS_SCHEMA = pa.schema(
    {
        **dict.fromkeys(
            ("tree", "node", "min_size", "max_size", "collisions"), pa.int64()
        ),
        "signature": _LONG_LIST_TYPE,
        "sets": pa.struct(
            {
                "ids": _LONG_LIST_TYPE,
                "sizes": _LONG_LIST_TYPE,
                "weights": _LONG_LIST_TYPE,
                "tokens": _BITMAPS_TYPE,
                "earlier_trees": _BITMAPS_TYPE,
            }
        ),
    }
)


class Level(NamedTuple):
    """The nodes at one level of a signature tree. The children of node i start at index ``FAN_OUT * i``."""

    bitmaps: np.ndarray
    min_sizes: np.ndarray
    max_sizes: np.ndarray

    def parents(self) -> "Level":
        offsets = np.arange(0, len(self.bitmaps), FAN_OUT)
        reducers = (np.bitwise_or, np.minimum, np.maximum)
        return Level(
            *(
                reducer.reduceat(values, offsets)
                for reducer, values in zip(reducers, self)
            )
        )


def find_jaccard_components(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    min_percent: int = MIN_PERCENT,
    block_sets: int = BLOCK_SETS,
) -> DataFrame:
    """Return each document's ``n_shingles``, ``component_id`` (smallest id in its component) and ``n_links``.

    Text is split on ASCII whitespace, with A-Z lowercased. A document's shingle set holds its distinct
    n-grams of ``shingle_words`` words, or a single shingle if the text is shorter. Two documents match if
    their Jaccard similarity is at least ``min_percent`` percent (inclusive).
    ``n_links`` counts all other documents that a document matches, including exact duplicates.

    Null or blank texts have an empty set and match nothing, and texts are never truncated. Null and
    duplicate ids are handled by ``deduplicate_by_id``, other columns are ignored, and empty input
    returns no rows. ``block_sets`` bounds task memory and does not affect the result.
    """
    if not 0 < min_percent <= 100:
        raise ValueError("min_percent must lie between 1 and 100")
    if shingle_words < 1 or block_sets < 1:
        raise ValueError("shingle_words and block_sets must be at least 1")

    @arrow_udf("struct<size: long, digest: binary, probed: array<long>>")
    def summarize(texts: pa.Array) -> pa.Array:
        sets = [_hash_shingles(text.as_py(), shingle_words) for text in texts]
        fields = {
            "size": pa.array(map(len, sets), pa.int64()),
            "digest": pa.array(map(xxh3_128_digest, sets), pa.binary()),
            "probed": pa.array(
                [
                    hashes[hashes < _PROBE_HASH_THRESHOLD].view(np.int64)
                    for hashes in sets
                ],
                _LONG_LIST_TYPE,
            ),
        }
        return pa.record_batch(fields).to_struct_array()

    @arrow_udf("array<long>")
    def tokenize(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                _hash_shingles(text.as_py(), shingle_words).view(np.int64)
                for text in texts
            ],
            _LONG_LIST_TYPE,
        )

    texts = deduplicate_by_id(docs).select(
        col("doc_id").cast("long"), col("text").cast("binary")
    )
    summaries = texts.select("doc_id", summarize("text").alias("set")).select(
        "doc_id", "set.*"
    )
    summaries = staged(summaries, "jaccard-summaries")
    exact_groups = _with_representatives(
        summaries.drop("probed").withColumn("weight", lit(1)),
        when(col("size") > 0, col("digest")),
    )
    distinct_sets = exact_groups.where(
        (col("doc_id") == col("representative")) & (col("size") > 0)
    )
    candidates = _drop_isolated_sets(
        distinct_sets.select("doc_id", "size", "weight"), summaries, min_percent
    )
    sets = (
        lookup_join(texts, candidates, "doc_id", ["doc_id"])
        .withColumn("tokens", tokenize("text"))
        .drop("text")
    )
    shared = staged(
        _keep_shared_tokens(staged(sets, "jaccard-sets"), min_percent), "jaccard-shared"
    )

    # Group equal-sized sets that differ only in unshared shingles (e.g. a serial number): they match the same sets.
    group_key = struct(
        "size",
        xxhash64("tokens").alias("one"),
        xxhash64(lit(1), "tokens").alias("other"),
    )
    members_match = _can_meet_threshold(
        size("tokens").cast("long"), col("size"), col("size"), min_percent
    )
    equivalent_sets = _with_representatives(
        shared.select(
            "doc_id",
            "weight",
            members_match.alias("twins_link"),
            group_key.alias("likeness"),
        ),
        col("likeness"),
    )
    representatives = equivalent_sets.where(
        col("doc_id") == col("representative")
    ).select("doc_id", "weight")
    blocks = staged(
        _blocks(representatives, shared.drop("weight"), block_sets), "jaccard-blocks"
    )
    edges = staged(
        _link_block_pairs(
            find_candidate_block_pairs(blocks, min_percent), blocks, min_percent
        ),
        "jaccard-links",
    )

    stars = contract_to_stars(
        edges.where(col("parent") < col("node")).select("node", "parent").distinct()
    )
    link_counts = (
        edges.groupBy("node")
        .agg(F.sum("partners").alias("partners"))
        .join(stars, "node", "left")
    )
    link_counts = link_counts.withColumnRenamed("node", "representative")
    is_linked = col("twins_link") | isnotnull("partners")
    components = hot_key_join(
        equivalent_sets, link_counts, "representative", ["doc_id"], "left"
    ).select(
        col("doc_id").alias("representative"),
        when(is_linked, coalesce("parent", "representative")).alias("component_id"),
        when(col("twins_link"), col("weight")).alias("kin"),
        "partners",
    )
    return hot_key_join(
        exact_groups, components, "representative", ["doc_id"], "left"
    ).select(
        "doc_id",
        col("size").alias("n_shingles"),
        coalesce("component_id", "representative").alias("component_id"),
        (coalesce("kin", "weight") - 1 + zeroifnull("partners")).alias("n_links"),
    )


def _hash_shingles(text: bytes | None, shingle_words: int) -> np.ndarray:
    words = (text or b"").lower().split()
    hashes = np.sort(hash_ngrams(words, min(shingle_words, len(words)) or 1))
    return np.delete(hashes, np.flatnonzero(hashes[1:] == hashes[:-1]))


def _can_meet_threshold(overlap, left_size, right_size, min_percent: int):
    """Return whether sets with these minimum sizes and maximum overlap can match. Accepts arrays or columns."""
    return (
        (100 * overlap >= min_percent * (left_size + right_size - overlap))
        & (100 * overlap >= min_percent * left_size)
        & (100 * overlap >= min_percent * right_size)
    )


def _with_representatives(df: DataFrame, key: Column) -> DataFrame:
    """Add ``representative``, the smallest id per key, and sum ``weight`` per key. Null keys are not grouped."""
    keyed = df.withColumn("key", key)
    groups = (
        keyed.dropna(subset="key")
        .groupBy("key")
        .agg(
            F.min("doc_id").alias("least"),
            F.sum("weight").alias("total"),
            F.count("*").alias("members"),
        )
        .where(col("members") > 1)
    )
    joined = hot_key_join(keyed, groups, "key", ["doc_id"], "left").withColumns(
        {
            "representative": coalesce("least", "doc_id"),
            "weight": coalesce("total", "weight"),
        }
    )
    return staged(
        joined.select(*df.columns, "representative"), "jaccard-representatives"
    )


def _drop_isolated_sets(
    distinct_sets: DataFrame, summaries: DataFrame, min_percent: int
) -> DataFrame:
    """Drop sets whose ``probed`` sample has too many unshared shingles to match any other set."""
    unshared_counts = (
        lookup_join(
            summaries.select("doc_id", "probed"),
            distinct_sets.select("doc_id"),
            "doc_id",
            ["doc_id"],
        )
        .select("doc_id", explode("probed").alias("token"))
        .groupBy("token")
        .agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("holders"))
        .where(col("holders") == 1)
        .groupBy("doc_id")
        .agg(F.count("*").alias("private"))
    )
    can_match = 100 * (col("size") - zeroifnull("private")) >= min_percent * col("size")
    return staged(
        distinct_sets.join(unshared_counts, "doc_id", "left")
        .where(can_match)
        .drop("private"),
        "jaccard-hopeful",
    )


def _keep_shared_tokens(sets: DataFrame, min_percent: int) -> DataFrame:
    """Return the sets that can still match, with only their shared ``tokens`` and their assigned ``trees``."""
    doc_tokens = sets.select("doc_id", explode("tokens").alias("token"))
    token_counts = doc_tokens.groupBy("token").agg(
        F.count("*").alias("holders"), F.min("doc_id").alias("tree")
    )
    shared_tokens = staged(token_counts.where(col("holders") > 1), "jaccard-tokens")
    tokens_by_frequency = (
        hot_key_join(doc_tokens, shared_tokens, "token", ["doc_id"])
        .groupBy("doc_id")
        .agg(
            sort_array(collect_list(struct("holders", "token", "tree"))).alias("shared")
        )
    )
    # Prefix filter: a matching set lacks fewer than `prefix` shared tokens, so it has one of the first `prefix`.
    min_overlap = call_function("div", col("size") * min_percent + 99, lit(100))
    trees = sort_array(array_distinct(F.slice("shared.tree", 1, col("prefix"))))
    return (
        sets.drop("tokens")
        .join(tokens_by_frequency, "doc_id")
        .withColumn("prefix", (size("shared") - min_overlap + 1).cast("int"))
        .where(col("prefix") > 0)
        .select(
            "doc_id",
            "size",
            "weight",
            col("shared.token").alias("tokens"),
            trees.alias("trees"),
        )
    )


def _pack_bitmaps(sets: pa.ListArray) -> dict:
    """Encode integer sets as a combined vocabulary and one bitmap per set. Near duplicates cost a bit per token."""
    vocabulary, columns = np.unique(sets.flatten().to_numpy(), return_inverse=True)
    bits = np.zeros((len(sets), len(vocabulary)), bool)
    bits[np.repeat(np.arange(len(sets)), sets.value_lengths().to_numpy()), columns] = (
        True
    )
    return {"vocabulary": vocabulary, "bits": np.packbits(bits, axis=1).tobytes()}


def _blocks(
    representatives: DataFrame, shared: DataFrame, block_sets: int
) -> DataFrame:
    """Sort each tree's sets by size and split them into blocks, the lowest tree level visible to Spark."""

    def build_node(tree: int, node: int, members: pa.StructArray) -> dict:
        sizes, ids, weights, tokens, earlier_trees = members.flatten()
        row_indices = np.repeat(
            np.arange(len(members)), tokens.value_lengths().to_numpy()
        )
        signatures = np.zeros((len(members), SIGNATURE_BITS), bool)
        signatures[
            row_indices, (tokens.flatten().to_numpy() >> 32) % SIGNATURE_BITS
        ] = True
        signatures = np.packbits(signatures, axis=1).view(np.uint64)
        bit_counts = np.bitwise_count(signatures).sum(axis=1, dtype=np.int64)
        return {
            "tree": tree,
            "node": node,
            "min_size": sizes[0].as_py(),
            "max_size": sizes[-1].as_py(),
            "collisions": (tokens.value_lengths().to_numpy() - bit_counts).max(),
            "signature": np.bitwise_or.reduce(signatures).view(np.int64),
            "sets": {
                "ids": ids.to_numpy(),
                "sizes": sizes.to_numpy(),
                "weights": weights.to_numpy(),
                "tokens": _pack_bitmaps(tokens),
                "earlier_trees": _pack_bitmaps(earlier_trees),
            },
        }

    def build_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*batch.columns))
        nodes = (
            build_node(tree.as_py(), node.as_py(), members.values)
            for tree, node, members in rows
        )
        for chunk in batched(nodes, _BLOCKS_PER_BATCH):
            yield pa.RecordBatch.from_pylist(list(chunk), _BLOCKS_SCHEMA)

    token_cost = greatest(size("tokens"), lit(BLOCK_TOKENS // block_sets))
    entries = shared.select(
        "doc_id", "size", token_cost.alias("load"), explode("trees").alias("tree")
    )
    entries_with_offsets = with_sequence_aggregates(
        entries.join(representatives, "doc_id"),
        ["tree"],
        ["size", "doc_id"],
        filled=SequenceAggregate(
            col("load"), F.sum, lambda a, b: zeroifnull(a) + zeroifnull(b)
        ),
        follower=next_value("doc_id"),
    )
    earlier_trees = F.filter("trees", lambda tree: tree < col("tree")).alias(
        "earlier_trees"
    )
    return (
        entries_with_offsets.where((col("filled") > 0) | isnotnull("follower"))
        .select(
            "tree",
            floor(col("filled") / BLOCK_TOKENS).alias("node"),
            "doc_id",
            "weight",
        )
        .join(shared.hint("merge"), "doc_id")
        .groupBy("tree", "node")
        .agg(
            sort_array(
                collect_list(
                    struct("size", "doc_id", "weight", "tokens", earlier_trees)
                )
            ).alias("sets")
        )
        .mapInArrow(build_blocks, from_arrow_schema(_BLOCKS_SCHEMA))
    )


def find_candidate_block_pairs(blocks: DataFrame, min_percent: int) -> DataFrame:
    """Return ``tree``, ``left`` and ``right`` for each pair of distinct blocks not pruned by the upper levels."""
    roots = blocks.where(col("node") > 0).select("tree").distinct()
    levels = [lookup_join(blocks.drop("sets"), roots, "tree", ["node"])]
    last_block = blocks.agg(F.max("node")).first()[0] or 0
    while last_block >= FAN_OUT ** len(levels):
        levels.append(staged(_build_parent_nodes(levels[-1]), "jaccard-level"))

    def explode_children(side: str) -> Column:
        return explode(sequence(col(side) * FAN_OUT, (col(side) + 1) * FAN_OUT - 1))

    # Each bit collision within a set can hide one matching token, so add collisions to the overlap bound.
    left_node = col("left_node")
    right_node = col("right_node")
    common_bits = zip_with(
        left_node["signature"],
        right_node["signature"],
        lambda a, b: bit_count(a.bitwiseAND(b)),
    )
    bound = aggregate(
        common_bits,
        least(left_node["collisions"], right_node["collisions"]),
        lambda acc, n: acc + n,
    )
    max_overlap = least(bound, left_node["max_size"], right_node["max_size"])

    pairs = roots.select(
        "tree", *(lit(0).cast("long").alias(side) for side in ("left", "right"))
    )
    for nodes in reversed(levels):
        pairs = pairs.withColumn("left", explode_children("left")).withColumn(
            "right", explode_children("right")
        )
        pairs = pairs.where(col("left") <= col("right"))
        for side in ("left", "right"):
            side_nodes = nodes.select(
                "tree", col("node").alias(side), struct("*").alias(f"{side}_node")
            )
            pairs = pairs.join(side_nodes.hint("merge"), ["tree", side])
        pairs = pairs.where(
            _can_meet_threshold(
                max_overlap, left_node["min_size"], right_node["min_size"], min_percent
            )
        )
        pairs = staged(pairs.select("tree", "left", "right"), "jaccard-node-pairs")
    return pairs.where(col("left") < col("right"))


def _build_parent_nodes(nodes: DataFrame) -> DataFrame:
    zeros = array_repeat(lit(0).cast("long"), SIGNATURE_BITS // 64)
    merged_signature = aggregate(
        collect_list("signature"),
        zeros,
        lambda ours, theirs: zip_with(ours, theirs, lambda a, b: a.bitwiseOR(b)),
    )
    return nodes.groupBy("tree", floor(col("node") / FAN_OUT).alias("node")).agg(
        F.min("min_size").alias("min_size"),
        F.max("max_size").alias("max_size"),
        F.max("collisions").alias("collisions"),
        merged_signature.alias("signature"),
    )


def dual_traversal(
    ours: Level, theirs: Level, min_percent: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of candidate node pairs in two levels by recursively expanding candidate parent pairs."""
    if len(ours.bitmaps) == len(theirs.bitmaps) == 1:
        left = right = np.zeros(1, np.int64)
    else:
        left, right = dual_traversal(ours.parents(), theirs.parents(), min_percent)
        left_offsets, right_offsets = np.divmod(np.arange(FAN_OUT**2), FAN_OUT)
        left = np.add.outer(FAN_OUT * left, left_offsets)
        right = np.add.outer(FAN_OUT * right, right_offsets)
        in_bounds = (left < len(ours.bitmaps)) & (right < len(theirs.bitmaps))
        left, right = left[in_bounds], right[in_bounds]
    max_overlap = np.minimum.reduce(
        [
            _common_bits(ours.bitmaps, theirs.bitmaps, left, right),
            ours.max_sizes[left],
            theirs.max_sizes[right],
        ]
    )
    is_candidate = _can_meet_threshold(
        max_overlap, ours.min_sizes[left], theirs.min_sizes[right], min_percent
    )
    return left[is_candidate], right[is_candidate]


def _common_bits(
    ours: np.ndarray, theirs: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    counts = np.zeros(len(left), np.int64)
    chunk_size = max(_WORDS_PER_STEP // ours.shape[1], 1)
    for start in range(0, len(left), chunk_size):
        chunk = slice(start, start + chunk_size)
        counts[chunk] = np.bitwise_count(ours[left[chunk]] & theirs[right[chunk]]).sum(
            axis=1
        )
    return counts


def _align_bitmaps(
    pair: tuple[pa.StructScalar, ...], field: str
) -> Iterator[np.ndarray]:
    """Project two blocks' bitmaps onto their common vocabulary, yielding each as rows of 64-bit words."""
    vocabularies = (block[field]["vocabulary"].values.to_numpy() for block in pair)
    common, *column_indices = np.intersect1d(
        *vocabularies, assume_unique=True, return_indices=True
    )
    for block, columns in zip(pair, column_indices):
        packed = np.frombuffer(block[field]["bits"].as_buffer(), np.uint8).reshape(
            len(block["ids"]), -1
        )
        bits = np.zeros((len(packed), 64 * (len(common) // 64 + 1)), np.uint8)
        bits[:, : len(common)] = np.unpackbits(packed, axis=1)[:, columns]
        yield np.packbits(bits, axis=1).view(np.uint64)


def _label_components(count: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Label each of ``count`` nodes with the smallest node index in its connected component."""
    labels = np.arange(count)
    while len(left):
        np.minimum.at(
            labels,
            np.maximum(labels[left], labels[right]),
            np.minimum(labels[left], labels[right]),
        )
        while (labels != labels[labels]).any():
            labels = labels[labels]
        is_unmerged = labels[left] != labels[right]
        left = left[is_unmerged]
        right = right[is_unmerged]
    return labels


def _link_block_pairs(
    pairs: DataFrame, blocks: DataFrame, min_percent: int
) -> DataFrame:
    """Find matching sets within each block and across the given block pairs.

    Each comparison emits one row per matched set (``node``), with the smallest id in its local component
    (``parent``) and the number of documents represented by the sets it matches (``partners``).
    """

    def compare_blocks(
        *pair: pa.StructScalar,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        ids, sizes, weights = (
            [block[name].values.to_numpy() for block in pair]
            for name in ("ids", "sizes", "weights")
        )
        leaves = (
            Level(bitmaps, lengths, lengths)
            for bitmaps, lengths in zip(_align_bitmaps(pair, "tokens"), sizes)
        )
        left, right = dual_traversal(*leaves, min_percent)
        is_first_occurrence = (
            _common_bits(*_align_bitmaps(pair, "earlier_trees"), left, right) == 0
        )
        if ids[0][0] == ids[1][0]:
            is_first_occurrence &= left < right
        left = left[is_first_occurrence]
        right = right[is_first_occurrence]

        nodes, node_indices = np.unique(np.concatenate(ids), return_inverse=True)
        left_nodes = node_indices[left]
        right_nodes = node_indices[len(ids[0]) + right]
        match_counts = np.zeros(len(nodes), np.int64)
        np.add.at(match_counts, left_nodes, weights[1][right])
        np.add.at(match_counts, right_nodes, weights[0][left])
        parents = nodes[_label_components(len(nodes), left_nodes, right_nodes)]
        return (
            nodes[match_counts > 0],
            parents[match_counts > 0],
            match_counts[match_counts > 0],
        )

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        results = (
            compare_blocks(*pair) for batch in batches for pair in zip(*batch.columns)
        )
        for chunk in batched(results, _BLOCKS_PER_BATCH**2):
            yield pa.record_batch(
                [np.concatenate(column) for column in zip(*chunk)],
                ["node", "parent", "partners"],
            )

    for side in ("left", "right"):
        side_blocks = blocks.select(
            "tree", col("node").alias(side), col("sets").alias(f"{side}_sets")
        )
        pairs = pairs.join(side_blocks.hint("merge"), ["tree", side])
    self_pairs = blocks.select(
        col("sets").alias("left_sets"), col("sets").alias("right_sets")
    )
    all_pairs = self_pairs.unionByName(pairs.select(*self_pairs.columns))
    return all_pairs.mapInArrow(
        process_batches, "node long, parent long, partners long"
    )


def jaccard_report(spark: SparkSession, source: str) -> DataFrame:
    """Report each document's connected component of similar documents and its match count."""
    return find_jaccard_components(spark.read.parquet(f"{source}/documents.parquet"))
