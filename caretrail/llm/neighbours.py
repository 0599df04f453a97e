"""Approximate nearest neighbour search by cosine similarity, using an NN-descent graph and beam search.

NN-descent (Dong, Charikar and Li, 2011) refines a random graph on the principle that a neighbour of
a neighbour is probably a neighbour. Each iteration joins every node's forward and reverse neighbours
with their vectors, compares them pairwise (the local join), and keeps the top edges per node.

The search keeps a beam of the best nodes seen so far and expands the newly added ones. All queries
advance together, one join per hop, until no beam changes. A single graph covers the whole table, and
no task holds more than one batch of neighbourhoods. Both phases use 8-bit quantized vectors (codes);
the final beams are reranked using the original vectors.

8-bit quantization cannot distinguish near-duplicates. Nodes whose neighbours are all near-duplicates are
therefore indexed in a second graph, with codes as precise as a double-precision cosine. Only searches that
start or end among these nodes traverse it, so a near-duplicate cluster of any size needs no wider beam.

The required beam width depends on the size and distribution of the data. The search measures its recall
against a brute-force baseline, then doubles the beam width and adds entry points until it meets the
recall target. It falls back to an exact scan only if the beam would have to hold the whole graph. That
scan computes the top candidates per partition for one block of queries at a time.
"""

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import reduce
from itertools import count, pairwise
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    arrow_udf,
    avg,
    bool_or,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_if,
    dense_rank,
    desc,
    explode,
    lead,
    lit,
    min_by,
    pmod,
    row_number,
    sqrt,
    stddev,
    struct,
    when,
    xxhash64,
    zip_with,
)

from caretrail.llm.corpus import staged
from caretrail.operators.skew import lookup_join
from caretrail.sources.workspace import new_output_path

DEGREE = 32
BEAM_WIDTH = 192
MAX_RESULTS = 32

# Recall is measured on a fixed-size random sample of queries, so the brute-force cost is linear in table size.
# It must exceed the minimum by three standard errors, so that it also holds for unsampled queries.
MIN_RECALL = 0.9
RECALL_SAMPLE_SIZE = 2000

# The initial graph connects nodes within random groups of about this size. Each node's top initial
# edges are retained as long-range shortcuts, which let a search escape a dense cluster.
INITIAL_GROUP_SIZE = 256
SHORTCUT_EDGES = 4

# Approximate cap on the reverse neighbours sampled for a node's local join in each iteration.
LOCAL_JOIN_SIZE = 48

# Candidate limit per local join member, multiplied by the iteration number. Early on, almost any
# candidate improves a node's edges; later, good candidates are rare and should all be kept.
CANDIDATES_PER_NODE = 2

# NN-descent converges once an iteration replaces less than this fraction of the edges.
CONVERGENCE_THRESHOLD = 0.02

# Number of additional entry points sampled per search each time the beam is widened.
RESTARTS = 8

# 8-bit quantization error affects the ranking of vectors whose cosine similarity is this close to 1.
QUANTIZATION_TOLERANCE = 1e-3

QUERY_ID_MODULUS = 50
_ROWS_PER_STEP = 1024
_ROUNDING_TOLERANCE = 1e-14

# Edge and beam scores are cosine similarity minus 1, so float precision is highest for the nearest pairs.
_SCORED_EDGE_SCHEMA = "node long, other long, score float"
_BEST_SCORE = 0.0
_WORST_SCORE = -2.0
_NO_FLOOR = -3.0

# Quantization dtypes. High-precision codes use the largest norm whose dot products are exact in a double.
_COARSE, _SHARP = np.int8, np.int32
_HIGH_PRECISION_NORM = 2**26

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class NeighbourGraph:
    """Graph index with one ``node`` per distinct vector in ``points``, and neighbours and their codes in ``links``.

    ``near_copies`` is the high-precision graph of nodes whose neighbours are all within ``QUANTIZATION_TOLERANCE``
    (flagged ``is_blurred`` in its points), plus those neighbours. It is None if there are no such nodes.
    """

    points: DataFrame
    links: DataFrame
    size: int
    dimensions: int
    max_results: int
    code_type: type = _COARSE
    near_copies: "NeighbourGraph | None" = None


def _dot(left_col: str, right_col: str) -> Column:
    return aggregate(
        zip_with(left_col, right_col, lambda a, b: a * b),
        lit(0.0),
        lambda acc, x: acc + x,
    )


def _select_valid_vectors(df: DataFrame, id_column: str) -> DataFrame:
    """Return ``id``, double-precision ``vector`` and ``norm``. The norm filter rejects null or non-finite components."""
    vectors = df.select(
        col(id_column).cast("long").alias("id"),
        col("embedding").cast("array<double>").alias("vector"),
    )
    with_norm = vectors.withColumn("norm", sqrt(_dot("vector", "vector")))
    return with_norm.filter(
        col("id").isNotNull() & (col("norm") > 0) & (col("norm") < math.inf)
    )


def _quantize(code_type: type) -> Column:
    """Quantize ``vector`` to integers, preserving its direction, and serialize it to binary."""

    @arrow_udf("binary")
    def quantize(vectors: pa.Array) -> pa.Array:
        values = vectors.flatten().to_numpy().reshape(len(vectors), -1)
        values = values / np.abs(values).max(axis=1, keepdims=True)
        scale = (
            127
            if code_type is _COARSE
            else _HIGH_PRECISION_NORM / np.linalg.norm(values, axis=1, keepdims=True)
        )
        return pa.array(
            [code.tobytes() for code in np.rint(values * scale).astype(code_type)],
            pa.binary(),
        )

    return quantize("vector")


def _decode(codes: pa.Array, code_type: type) -> tuple[np.ndarray, np.ndarray]:
    """Decode binary codes into a matrix and its row norms. Integer values keep scores identical across tasks."""
    fixed_width = codes.cast(pa.binary(len(codes[0].as_py())))
    data = np.frombuffer(
        fixed_width.buffers()[1],
        np.int8,
        (fixed_width.offset + len(fixed_width)) * fixed_width.type.byte_width,
    )
    vectors = data.reshape(-1, fixed_width.type.byte_width)[fixed_width.offset :].view(
        code_type
    )
    vectors = vectors.astype(np.promote_types(code_type, np.float32))
    return vectors, np.sqrt(np.einsum("ij,ij->i", vectors, vectors))


def _keep_top_k(edges: DataFrame, limit: int) -> DataFrame:
    """Keep the top ``limit`` distinct neighbours per node, each with the earliest ``step`` that found it."""
    rank = dense_rank().over(Window.partitionBy("node").orderBy(desc("score"), "other"))
    return (
        edges.withColumn("place", rank)
        .filter(col("place") <= limit)
        .groupBy("node", "other")
        .agg(
            F.max("score").alias("score"),
            F.min("step").alias("step"),
            F.min("place").alias("place"),
        )
    )


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.unionByName(
        edges.withColumns({"node": col("other"), "other": col("node")})
    )


def _local_join(
    neighbours: DataFrame,
    num_buckets: int,
    max_candidates: int,
    step: int,
    code_type: type,
) -> DataFrame:
    """Compare the neighbours (``other``) of each ``node`` pairwise and return the top candidate edges for each.

    A candidate must score above the neighbour's ``floor``, and at least one of the pair must be flagged
    ``is_new``. Neighbourhoods are hashed into ``num_buckets`` groups to amortize the Python call overhead.
    """

    def score_pairs(bucket: pa.Table) -> pa.Table:
        centre_ids, ids, is_new, thresholds = (
            bucket[name].to_numpy() for name in ("node", "other", "is_new", "floor")
        )
        # Mutual neighbours appear twice; deduplicate them, keeping the older entry.
        order = np.lexsort((is_new, ids, centre_ids))
        order = order[
            np.append(
                True, (np.diff(centre_ids[order]) != 0) | (np.diff(ids[order]) != 0)
            )
        ]
        centre_ids = centre_ids[order]
        ids = ids[order]
        is_old = ~is_new[order]
        thresholds = thresholds[order]
        vectors, norms = _decode(bucket["code"].take(order).combine_chunks(), code_type)
        bounds = [0, *(np.flatnonzero(np.diff(centre_ids)) + 1), len(centre_ids)]
        results = []
        for start, end in pairwise(bounds):
            group = slice(start, end)
            scores = (
                vectors[group] @ vectors[group].T / np.outer(norms[group], norms[group])
                - 1
            ).astype(np.float32, copy=False)
            is_candidate = (scores > thresholds[group, None]) & ~np.outer(
                is_old[group], is_old[group]
            )
            np.fill_diagonal(is_candidate, False)
            over_limit = np.flatnonzero(is_candidate.sum(axis=1) > max_candidates)
            if len(over_limit):
                ranked = np.argpartition(
                    np.where(is_candidate[over_limit], -scores[over_limit], np.inf),
                    max_candidates,
                    axis=1,
                )
                is_candidate[over_limit[:, None], ranked[:, max_candidates:]] = False
            src_idx, dst_idx = np.divmod(np.flatnonzero(is_candidate), end - start)
            results.append(
                (ids[group][src_idx], ids[group][dst_idx], scores[src_idx, dst_idx])
            )
        return pa.table(
            [np.concatenate(column) for column in zip(*results)],
            ["node", "other", "score"],
        )

    return (
        neighbours.withColumn("bundle", pmod(xxhash64("node"), lit(num_buckets)))
        .groupBy("bundle")
        .applyInArrow(score_pairs, _SCORED_EDGE_SCHEMA)
        .withColumn("step", lit(step))
    )


def build_graph(
    vectors: DataFrame, degree: int = DEGREE, max_results: int = MAX_RESULTS
) -> NeighbourGraph:
    """Build a graph index over ``vec_id`` and ``embedding`` that supports up to ``max_results`` per query.

    A row is skipped if its id is null, or if its vector is null, zero, has a null or non-finite component,
    or differs from the most common dimension. Any number of identical vectors share one node, and
    duplicate rows count once. Other columns are ignored, and empty input produces an empty graph.
    """
    valid_vectors = _select_valid_vectors(vectors, "vec_id")
    # Ties are broken by the smaller id, so later duplicates of a vector can never appear in the results.
    duplicate_rank = dense_rank().over(Window.partitionBy("vector").orderBy("id"))
    distinct_vectors = staged(
        valid_vectors.withColumn("copy", duplicate_rank)
        .filter(col("copy") <= max_results + 1)
        .groupBy("vector")
        .agg(
            F.min("id").alias("node"),
            collect_set("id").alias("ids"),
            F.max("norm").alias("norm"),
        ),
        "distinct-vectors",
    )
    dimension_counts = distinct_vectors.groupBy(F.size("vector").alias("length")).agg(
        F.count("*").alias("nodes")
    )
    dimensions, size = dimension_counts.orderBy(desc("nodes"), "length").first() or (
        0,
        0,
    )
    points = staged(
        distinct_vectors.filter(F.size("vector") == dimensions).withColumn(
            "code", _quantize(_COARSE)
        ),
        "graph-points",
    )
    edges, links = _descend(points, size, degree, _COARSE)
    graph = NeighbourGraph(points, links, size, dimensions, max_results)
    return replace(graph, near_copies=_build_near_duplicate_graph(graph, edges, degree))


def _build_near_duplicate_graph(
    graph: NeighbourGraph, edges: DataFrame, degree: int
) -> NeighbourGraph | None:
    near_duplicates = edges.filter(
        (col("place") == degree) & (col("score") > -QUANTIZATION_TOLERANCE)
    ).select("node")
    if near_duplicates.isEmpty():
        return None
    subgraph_nodes = (
        edges.join(near_duplicates, "node")
        .select(
            col("node").alias("centre"), explode(array("node", "other")).alias("node")
        )
        .groupBy("node")
        .agg(bool_or(col("node") == col("centre")).alias("is_blurred"))
    )
    points = staged(
        graph.points.join(subgraph_nodes, "node").withColumn("code", _quantize(_SHARP)),
        "graph-points",
    )
    size = points.count()
    _, links = _descend(points, size, degree, _SHARP)
    return replace(graph, points=points, links=links, size=size, code_type=_SHARP)


def _descend(
    points: DataFrame, size: int, degree: int, code_type: type
) -> tuple[DataFrame, DataFrame]:
    """Run NN-descent and return each node's top ``degree`` edges and the adjacency lists used for search."""
    spark = points.sparkSession
    # Use two independent random groupings so that the groups overlap and the graph is connected.
    num_groups = max(1, math.ceil(size / INITIAL_GROUP_SIZE))
    group_keys = [
        pmod(xxhash64("node", lit(seed)), lit(num_groups)) + seed * num_groups
        for seed in range(2)
    ]
    codes = points.select(col("node").alias("other"), "code")
    no_threshold = lit(_NO_FLOOR).cast("float")
    neighbours = points.select(
        explode(array(*group_keys)).alias("group"), col("node").alias("other"), "code"
    )
    neighbours = neighbours.withColumnRenamed("group", "node").withColumns(
        {"is_new": lit(True), "floor": no_threshold}
    )
    candidates = _local_join(neighbours, num_groups, degree // 2, 0, code_type)
    edges = initial_edges = staged(_keep_top_k(candidates, degree), "graph-edges")

    # Edges are only replaced by better ones, so the loop terminates. On apparent convergence, all neighbours
    # are marked new for one iteration to recover pairs skipped earlier by candidate limits and sampling.
    maybe_converged = False
    for step in count(1):
        # In-degree is unbounded, so sample the reverse neighbours of hub nodes in each iteration.
        hubs = (
            edges.groupBy("other")
            .agg(F.count("*").alias("fans"))
            .filter(col("fans") > LOCAL_JOIN_SIZE)
        )
        is_sampled = (
            pmod(xxhash64("node", "other", lit(step)), col("fans")) < LOCAL_JOIN_SIZE
        )
        reverse_edges = (
            lookup_join(edges, hubs, "other", ["node"], "left")
            .filter(col("fans").isNull() | is_sampled)
            .select(col("other").alias("node"), col("node").alias("other"), "step")
        )
        worst_scores = edges.filter(col("place") == degree).select(
            col("node").alias("other"), "score"
        )
        node_attributes = (
            codes.join(worst_scores, "other", "left")
            .withColumn("floor", coalesce("score", no_threshold))
            .drop("score")
        )
        neighbours = (
            edges.select("node", "other", "step")
            .unionByName(reverse_edges)
            .select(
                "node",
                "other",
                ((col("step") == step - 1) | lit(maybe_converged)).alias("is_new"),
            )
            .withColumn(
                "has_newcomer", F.max("is_new").over(Window.partitionBy("node"))
            )
            .filter(col("has_newcomer"))
            .drop("has_newcomer")
            .join(node_attributes, "other")
        )
        candidates = _local_join(
            neighbours, num_groups, CANDIDATES_PER_NODE * step, step, code_type
        )
        edges = staged(
            _keep_top_k(candidates.unionByName(edges.drop("place")), degree),
            "graph-edges",
        )
        update_rate = edges.agg(avg((col("step") == step).cast("int"))).first()[0]
        _log.info("Pass %d replaced a share of %s of the links", step, update_rate)
        if update_rate is None or (
            maybe_converged and update_rate < CONVERGENCE_THRESHOLD
        ):
            break
        maybe_converged = update_rate < CONVERGENCE_THRESHOLD

    # Connect each random group in a ring so every node has an incoming edge, even if it is in no neighbour list.
    ring_window = Window.partitionBy(group_keys[0]).orderBy("node")
    ring_edges = points.select(
        "node",
        coalesce(lead("node").over(ring_window), F.min("node").over(ring_window)).alias(
            "other"
        ),
    )
    links = (
        _keep_top_k(_symmetrize_edges(edges), 2 * degree)
        .unionByName(initial_edges.filter(col("place") <= SHORTCUT_EDGES))
        .unionByName(ring_edges, allowMissingColumns=True)
        .join(points.select(col("node").alias("other"), "code"), "other")
        .groupBy("node")
        .agg(collect_list(struct("other", "code")).alias("neighbours"))
    )
    # Bucket by the join key so that each hop shuffles the queries, never the adjacency lists.
    table_name = f"graph_links_{uuid4().hex}"
    num_buckets = max(spark.sparkContext.defaultParallelism, math.ceil(size / 2**14))
    writer = links.repartition(num_buckets, "node").write.bucketBy(num_buckets, "node")
    writer.saveAsTable(
        table_name, format="parquet", path=new_output_path(spark, "graph-links")
    )
    links = spark.table(table_name)
    spark.sql(
        f"DROP TABLE {table_name}"
    )  # drops only the catalog entry; the files and DataFrame remain valid
    return edges, links


def _beam_search(
    graph: NeighbourGraph, searches: DataFrame, beams: DataFrame, beam: int
) -> DataFrame:
    """Expand the nodes in ``beams``, keeping the top ``beam`` nodes per search, until no beam changes."""
    code_type = graph.code_type

    def score_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, _ROWS_PER_STEP):
                chunk = batch.slice(start, _ROWS_PER_STEP)
                row_idx = np.repeat(
                    np.arange(chunk.num_rows),
                    chunk["neighbours"].value_lengths().to_numpy(),
                )
                neighbour_ids, codes = chunk["neighbours"].flatten().flatten()
                (query_vectors, query_norms), (vectors, norms) = _decode(
                    chunk["code"], code_type
                ), _decode(codes, code_type)
                cosines = np.einsum("ij,ij->i", vectors, query_vectors[row_idx]) / (
                    norms * query_norms[row_idx]
                )
                scores = (cosines - 1).astype(np.float32, copy=False)
                scored = pa.record_batch(
                    {
                        "node": chunk["search"].take(row_idx),
                        "other": neighbour_ids,
                        "score": scores,
                    }
                )
                yield scored.filter(scores >= chunk["floor"].to_numpy()[row_idx])

    beams = beams.withColumns({"step": lit(0), "floor": lit(_NO_FLOOR)})
    # Minimum score to enter a full beam. It never decreases, so no node enters twice and the search terminates.
    threshold = F.max(
        when(col("place") == beam, col("score")).otherwise(_NO_FLOOR)
    ).over(Window.partitionBy("node"))
    converged_beams = []
    for hop in count(1):
        frontier = beams.filter(col("step") == hop - 1)
        if frontier.isEmpty():
            return staged(
                reduce(DataFrame.unionByName, converged_beams, beams).repartition(
                    "node"
                ),
                "graph-beams",
            )
        expanded = (
            frontier.select(
                col("node").alias("search"), col("other").alias("node"), "floor"
            )
            .join(searches.select("search", "code"), "search")
            .join(graph.links, "node")
        )
        candidates = expanded.mapInArrow(
            score_neighbours, _SCORED_EDGE_SCHEMA
        ).withColumn("step", lit(hop))
        top_candidates = _keep_top_k(
            beams.select(*candidates.columns).unionByName(candidates), beam
        )
        has_changed = F.max("step").over(Window.partitionBy("node")) == hop
        beams = staged(
            top_candidates.withColumns({"floor": threshold, "has_moved": has_changed}),
            "graph-beams",
        )
        converged_beams.append(beams.filter(~col("has_moved")))
        beams = beams.filter(col("has_moved"))


def _sample_entry_points(
    graph: NeighbourGraph, searches: DataFrame, number: int, seed: int
) -> DataFrame:
    """Return beams of up to ``number`` entry points per search, sampled from a pool of one node per random group."""
    num_groups = lit(max(1, graph.size // INITIAL_GROUP_SIZE))
    node_hash = xxhash64("node", lit(seed))
    entry_points = graph.points.groupBy(pmod(node_hash, num_groups).alias("door")).agg(
        min_by("node", node_hash).alias("other")
    )
    sampled_groups = array_distinct(
        array(*(pmod(xxhash64("search", lit(i)), num_groups) for i in range(number)))
    )
    beams = searches.select(
        col("search").alias("node"), explode(sampled_groups).alias("door")
    ).join(entry_points, "door")
    return beams.select("node", "other", lit(_WORST_SCORE).cast("float").alias("score"))


def _search_near_duplicates(
    graph: NeighbourGraph,
    searches: DataFrame,
    best: DataFrame,
    exact_matches: DataFrame,
    beam: int,
) -> DataFrame:
    """Return high-precision beams for searches with an exact match or a ``best`` node in the near-duplicate graph."""
    candidates = best.select("node", "other").unionByName(exact_matches.drop("score"))
    entry_points = candidates.join(
        graph.points.select(col("node").alias("other")), "other", "left_semi"
    ).distinct()
    entry_points = entry_points.select(
        "node", "other", lit(_WORST_SCORE).cast("float").alias("score")
    )
    entry_points = staged(entry_points, "graph-beams")
    matched_searches = searches.join(
        entry_points.select(col("node").alias("search")), "search", "left_semi"
    )
    return _beam_search(
        graph,
        staged(
            matched_searches.withColumn("code", _quantize(graph.code_type)),
            "graph-searches",
        ),
        entry_points,
        beam,
    )


def _brute_force_search(
    graph: NeighbourGraph, searches: DataFrame, k: int
) -> DataFrame:
    """Return each partition's top ``k`` nodes, a superset of the exact top ``k``, for a small set of searches."""
    vectors_by_search = dict(searches.select("search", "vector").collect())
    broadcast_queries = searches.sparkSession.sparkContext.broadcast(
        (np.array(list(vectors_by_search)), np.array(list(vectors_by_search.values())))
    )

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search_ids, query_vectors = broadcast_queries.value
        scores = np.empty((len(query_vectors), 0))
        nodes = np.empty((len(query_vectors), 0), np.int64)
        for batch in batches:
            for start in range(0, batch.num_rows, _ROWS_PER_STEP):
                chunk = batch.slice(start, _ROWS_PER_STEP)
                vectors = (
                    chunk["vector"].flatten().to_numpy().reshape(chunk.num_rows, -1)
                )
                scores = np.hstack(
                    [scores, query_vectors @ (vectors.T / chunk["norm"].to_numpy())]
                )
                nodes = np.hstack(
                    [
                        nodes,
                        np.broadcast_to(
                            chunk["node"].to_numpy(), (len(query_vectors), len(vectors))
                        ),
                    ]
                )
                if scores.shape[1] > k:
                    top_idx = np.argpartition(-scores, k, axis=1)[:, :k]
                    scores = np.take_along_axis(scores, top_idx, 1)
                    nodes = np.take_along_axis(nodes, top_idx, 1)
        yield pa.record_batch(
            {"node": search_ids.repeat(nodes.shape[1]), "other": nodes.ravel()}
        )

    return graph.points.select("node", "vector", "norm").mapInArrow(
        scan_partition, "node long, other long"
    )


def _scan_in_blocks(graph: NeighbourGraph, searches: DataFrame, k: int) -> DataFrame:
    """Run ``_brute_force_search`` on any number of searches, broadcasting about ``RECALL_SAMPLE_SIZE`` at a time."""
    spark = searches.sparkSession
    num_blocks = math.ceil(searches.count() / RECALL_SAMPLE_SIZE)
    output_path = new_output_path(spark, "scanned-beams")
    for block in range(num_blocks):
        _brute_force_search(
            graph, searches.filter(pmod("search", lit(num_blocks)) == block), k
        ).write.parquet(output_path, mode="append")
    return spark.read.schema("node long, other long").parquet(output_path)


def _rerank(
    graph: NeighbourGraph,
    searches: DataFrame,
    beams: DataFrame,
    queries: DataFrame,
    k: int,
) -> DataFrame:
    """Rerank beam candidates by cosine similarity of the original vectors and return the top ``k`` per query."""
    candidates = graph.points.select(
        col("node").alias("other"),
        "ids",
        col("vector").alias("theirs"),
        col("norm").alias("their_norm"),
    )
    search_rank = row_number().over(
        Window.partitionBy("search").orderBy(desc("score"), "vec_id")
    )
    exact_scores = (
        beams.select(col("node").alias("search"), "other")
        .join(candidates, "other")
        .join(searches, "search")
        .withColumn(
            "score", _dot("vector", "theirs") / (col("norm") * col("their_norm"))
        )
        .select("search", "score", explode("ids").alias("vec_id"))
        .withColumn("place", search_rank)
        .filter(col("place") <= k + 1)
    )
    query_rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return (
        lookup_join(
            queries.select("search", col("id").alias("query_id")),
            exact_scores,
            "search",
            ["query_id"],
        )
        .filter(col("vec_id") != col("query_id"))
        .groupBy("query_id", "vec_id")
        .agg(F.max("score").alias("score"))
        .select("query_id", query_rank.alias("rank"), "vec_id", "score")
        .filter(col("rank") <= k)
    )


def search_graph(
    graph: NeighbourGraph,
    queries: DataFrame,
    k: int,
    beam: int = BEAM_WIDTH,
    min_recall: float = MIN_RECALL,
) -> DataFrame:
    """Return the top ``k`` neighbours (``rank``, ``vec_id``, ``score``) for each ``query_id`` and ``embedding``.

    The score is the double-precision cosine similarity of the original vectors, with ties broken by the
    smaller ``vec_id``. A query never matches the row with its own id. Queries that would be invalid for
    indexing return no rows. Rows sharing a ``query_id`` form one query that matches on any of their vectors.
    The beam width starts at ``beam`` and doubles, at proportionally higher cost, until mean recall
    reaches ``min_recall``.
    """
    if k > graph.max_results:
        raise ValueError(
            f"The graph was built for at most {graph.max_results} results per query"
        )

    # Queries with the same vector share one search.
    valid_queries = _select_valid_vectors(queries, "query_id").filter(
        F.size("vector") == graph.dimensions
    )
    valid_queries = valid_queries.withColumn("search", xxhash64("vector"))
    # Start each search from a sampled entry point, and from its exact match if the graph has one.
    searches = staged(
        valid_queries.drop("id")
        .dropDuplicates(["search"])
        .join(
            graph.points.select(
                xxhash64("vector").alias("search"), col("node").alias("own")
            ),
            "search",
            "left",
        )
        .withColumn("code", _quantize(graph.code_type)),
        "graph-searches",
    )
    exact_matches = searches.dropna(subset="own").select(
        "search", "own", lit(_BEST_SCORE).cast("float")
    )
    exact_matches = exact_matches.toDF("node", "other", "score")
    beams = _sample_entry_points(graph, searches, 1, beam).unionByName(exact_matches)
    if graph.near_copies:
        # Exclude searches that start in a near-duplicate cluster: on 8-bit codes they all hit the same few nodes.
        near_duplicates = graph.near_copies.points.filter(col("is_blurred")).select(
            col("node").alias("other")
        )
        beams = beams.join(
            exact_matches.join(near_duplicates, "other").select("node"),
            "node",
            "left_anti",
        )

    sample = (
        valid_queries.dropDuplicates(["id", "search"])
        .orderBy(xxhash64("id", "search"))
        .limit(RECALL_SAMPLE_SIZE)
    )
    sample_queries = staged(sample, "audited-queries")
    if sample_queries.isEmpty():
        return _rerank(graph, searches, beams, valid_queries, k)
    sample_searches = sample_queries.drop("id").dropDuplicates(["search"])
    ground_truth = staged(
        _rerank(
            graph,
            sample_searches,
            _brute_force_search(graph, sample_queries, k + 1),
            sample_queries,
            k,
        )
        .groupBy("query_id")
        .agg(F.count("*").alias("expected"), F.min("score").alias("last_score")),
        "true-neighbours",
    )

    while True:
        beams = _beam_search(graph, searches, beams, beam)
        candidates = beams.select("node", "other")
        if graph.near_copies:
            high_precision_beams = _search_near_duplicates(
                graph.near_copies,
                searches,
                _keep_top_k(beams, k + 1),
                exact_matches,
                beam,
            )
            candidates = candidates.unionByName(
                high_precision_beams.select(*candidates.columns)
            ).distinct()
        sample_beams = candidates.join(
            broadcast(sample_queries.select(col("search").alias("node"))),
            "node",
            "left_semi",
        )
        # A result that ties with the lowest-ranked true neighbour counts as a hit.
        recall, std_error = (
            ground_truth.join(
                _rerank(graph, sample_searches, sample_beams, sample_queries, k),
                "query_id",
                "left",
            )
            .groupBy("query_id")
            .agg(
                (
                    count_if(col("score") >= col("last_score") - _ROUNDING_TOLERANCE)
                    / F.max("expected")
                ).alias("recall")
            )
            .agg(
                avg("recall"), coalesce(stddev("recall") / sqrt(F.count("*")), lit(0.0))
            )
            .first()
        )
        _log.info(
            "A beam of %d has a recall of %s, with a standard error of %s",
            beam,
            recall,
            std_error,
        )
        if recall is None or recall - 3 * std_error >= min_recall:
            break
        beam *= 2
        if beam >= graph.size:
            _log.warning(
                "No beam narrower than the graph reaches the recall; scanning all nodes instead"
            )
            candidates = _scan_in_blocks(graph, searches, k + 1)
            break
        beams = beams.select("node", "other", "score").unionByName(
            _sample_entry_points(graph, searches, RESTARTS, beam)
        )
    return _rerank(graph, searches, candidates, valid_queries, k)


def nearest_neighbours(spark: SparkSession, source: str, k: int = 5) -> DataFrame:
    """Index all embeddings and find the neighbours of those whose id is a multiple of ``QUERY_ID_MODULUS``.

    Cosine similarity requires equal dimensions, so a separate graph is built for each query dimension.
    """
    vectors = spark.read.parquet(f"{source}/embeddings.parquet")
    queries = vectors.filter(col("vec_id") % QUERY_ID_MODULUS == 0).select(
        col("vec_id").alias("query_id"), "embedding"
    )
    query_dims = (
        _select_valid_vectors(queries, "query_id")
        .agg(collect_set(F.size("vector")))
        .first()[0]
    )
    graphs = (
        build_graph(vectors.filter(F.size("embedding") == dim))
        for dim in query_dims or [0]
    )
    return reduce(
        DataFrame.unionByName, (search_graph(graph, queries, k) for graph in graphs)
    )
