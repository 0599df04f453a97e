import math
from dataclasses import replace

import numpy as np
import pytest

from caretrail.llm import neighbours
from tests.llm.corpora import table

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def brute_force_neighbours(
    vectors: dict[int, list[float]], query_id: int, query: list[float]
) -> dict[int, float]:
    """Return each vector's cosine similarity to the query in descending order, excluding ``query_id``."""
    matrix = np.array(list(vectors.values()))
    scores = (
        (matrix * query).sum(axis=1)
        / np.linalg.norm(matrix, axis=1)
        / np.linalg.norm(query)
    )
    ranked = sorted(zip(vectors, scores), key=lambda pair: (-pair[1], pair[0]))
    return {vec_id: score for vec_id, score in ranked if vec_id != query_id}


def recall(results, vectors: dict, queries: dict) -> float:
    hits = 0
    for query_id, query in queries.items():
        exact_scores, query_results = brute_force_neighbours(
            vectors, query_id, query
        ), sorted(row for row in results if row.query_id == query_id)
        assert [row.rank for row in query_results] == [1, 2, 3, 4, 5]
        assert [row.score for row in query_results] == pytest.approx(
            [exact_scores[row.vec_id] for row in query_results], abs=1e-12
        )
        assert query_results == sorted(
            query_results, key=lambda row: (-row.score, row.vec_id)
        )
        hits += len({row.vec_id for row in query_results} & set(list(exact_scores)[:5]))
    return hits / (5 * len(queries))


def search(spark, rows, queries, degree=neighbours.DEGREE, beam=neighbours.BEAM_WIDTH):
    graph = neighbours.build_graph(table(spark, rows, VECTORS_SCHEMA), degree)
    queries_df = table(spark, queries, VECTORS_SCHEMA).withColumnRenamed(
        "vec_id", "query_id"
    )
    return sorted(neighbours.search_graph(graph, queries_df, 5, beam).collect())


def test_narrow_beam_has_high_recall_with_heavily_duplicated_vector(spark):
    rng = np.random.default_rng(8)
    vectors = dict(enumerate(rng.normal(size=(3000, 8)).tolist()))
    vectors |= dict.fromkeys(range(3000, 4500), vectors[7])
    queries = {vec_id: vectors[vec_id] for vec_id in range(0, 3500, 50)}
    queries |= dict(enumerate(rng.normal(size=(30, 8)).tolist(), start=10_000))
    results = search(spark, vectors.items(), queries.items(), degree=16, beam=24)
    assert recall(results, vectors, queries) >= 0.97
    assert [row.vec_id for row in results if row.query_id == 3000] == [
        7,
        3001,
        3002,
        3003,
        3004,
    ]


def test_nn_descent_converges_to_high_graph_recall(spark):
    vectors = dict(enumerate(np.random.default_rng(9).normal(size=(6000, 16)).tolist()))
    graph = neighbours.build_graph(
        table(spark, vectors.items(), VECTORS_SCHEMA), degree=12
    )
    adjacency = dict(graph.links.select("node", "neighbours.other").collect())
    exact_neighbours = {
        node: list(brute_force_neighbours(vectors, node, vectors[node]))[:5]
        for node in range(0, 6000, 50)
    }
    assert (
        np.mean(
            [
                neighbour_id in adjacency[node]
                for node, neighbour_ids in exact_neighbours.items()
                for neighbour_id in neighbour_ids
            ]
        )
        >= 0.95
    )


def test_beam_is_widened_when_recall_is_low(spark):
    vectors = dict(
        enumerate(np.random.default_rng(10).normal(size=(2000, 64)).tolist())
    )
    queries = {vec_id: vectors[vec_id] for vec_id in range(0, 2000, 20)}
    assert (
        recall(
            search(spark, vectors.items(), queries.items(), degree=8, beam=16),
            vectors,
            queries,
        )
        >= 0.9
    )


def test_finds_near_duplicates_and_separate_clusters_without_full_scan(
    spark, monkeypatch
):
    monkeypatch.delattr(neighbours, "_scan_in_blocks")
    rng = np.random.default_rng(12)
    centres = rng.normal(size=(6, 32))
    clusters = [centres[0] + 0.003 * rng.normal(size=(200, 32))]
    clusters += [centre + 0.1 * rng.normal(size=(80, 32)) for centre in centres[1:]]
    vectors = dict(enumerate(np.vstack(clusters).tolist()))
    queries = {vec_id: vectors[vec_id] for vec_id in range(0, 600, 10)}
    queries |= dict(enumerate(centres[1:].tolist(), start=10_000))
    graph = neighbours.build_graph(table(spark, vectors.items(), VECTORS_SCHEMA))
    assert {
        neighbour_id
        for row in graph.links.select("neighbours.other").collect()
        for neighbour_id in row.other
    } == set(vectors)
    queries_df = table(spark, queries.items(), VECTORS_SCHEMA).withColumnRenamed(
        "vec_id", "query_id"
    )
    assert (
        recall(
            neighbours.search_graph(graph, queries_df, 5, beam=72).collect(),
            vectors,
            queries,
        )
        >= 0.9
    )


def test_large_near_duplicate_cluster_does_not_require_wider_beam(spark):
    rng = np.random.default_rng(13)
    centre = rng.normal(size=8)
    cluster = centre + 1e-5 * rng.normal(size=(500, 8))
    vectors = dict(enumerate(np.vstack([cluster, rng.normal(size=(1000, 8))]).tolist()))
    cluster_queries = {vec_id: vectors[vec_id] for vec_id in range(0, 500, 10)}
    background_queries = {vec_id: vectors[vec_id] for vec_id in range(500, 1500, 20)}
    nearby_queries = dict(
        enumerate((centre + 0.02 * rng.normal(size=(30, 8))).tolist(), start=10_000)
    )
    graph = neighbours.build_graph(
        table(spark, vectors.items(), VECTORS_SCHEMA), degree=16
    )
    assert {row.node for row in graph.near_copies.points.collect()} == set(range(500))
    queries_df = table(
        spark,
        (cluster_queries | background_queries | nearby_queries).items(),
        VECTORS_SCHEMA,
    ).withColumnRenamed("vec_id", "query_id")
    results = neighbours.search_graph(
        graph, queries_df, 5, beam=24, min_recall=-math.inf
    ).collect()
    assert (
        min(
            recall(results, vectors, queries)
            for queries in (cluster_queries, background_queries, nearby_queries)
        )
        >= 0.95
    )
    for queries in (cluster_queries, dict(list(background_queries.items())[:3])):
        subset_df = queries_df.filter(queries_df.query_id.isin(*queries))
        assert (
            recall(
                neighbours.search_graph(graph, subset_df, 5, 24, -math.inf).collect(),
                vectors,
                queries,
            )
            >= 0.95
        )


def test_finds_neighbours_when_graph_has_no_edges(spark):
    vectors = dict(enumerate(np.random.default_rng(11).normal(size=(40, 4)).tolist()))
    vectors_df = table(spark, vectors.items(), VECTORS_SCHEMA)
    graph = neighbours.build_graph(vectors_df)
    edgeless_graph = replace(graph, links=graph.links.limit(0))
    results = neighbours.search_graph(
        edgeless_graph, vectors_df.withColumnRenamed("vec_id", "query_id"), 5
    ).collect()
    assert recall(results, vectors, vectors) == 1


def test_ignores_invalid_vectors_and_breaks_ties_by_lowest_id(spark):
    rows = [
        (0, [1.0, 0.0]),
        (5, [2.0, 0.0]),
        (3, [1.0, 0.0]),
        (3, [1.0, 0.0]),
        (4, [-1.0, 0.0]),
        (None, [1.0, 0.0]),
    ]
    rows += enumerate(
        [
            None,
            [],
            [0.0, 0.0],
            [1.0, None],
            [math.nan, 1.0],
            [math.inf, 1.0],
            [1.0, 1.0, 1.0],
        ],
        start=10,
    )
    assert search(spark, rows, [rows[0], *rows[5:]]) == [
        (0, 1, 3, 1.0),
        (0, 2, 5, 1.0),
        (0, 3, 4, -1.0),
    ]


def test_handles_single_distinct_vector_and_empty_input(spark):
    rows = [(1, [2.0]), (2, [2.0])]
    assert search(spark, rows, rows) == [(1, 1, 2, 1.0), (2, 1, 1, 1.0)]
    assert search(spark, [], rows) == []


def test_recall_on_sample(spark, sample):
    vectors = dict(
        spark.read.parquet(f"{sample}/embeddings.parquet")
        .select("vec_id", "embedding")
        .collect()
    )
    queries = {vec_id: vector for vec_id, vector in vectors.items() if vec_id % 50 == 0}
    assert (
        recall(neighbours.nearest_neighbours(spark, sample).collect(), vectors, queries)
        >= 0.95
    )
