import random
from itertools import combinations

import pytest
from pyspark.sql.functions import array, col, lit

from caretrail.llm import near_duplicates
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_ROWS,
    texts_by_id,
    generate_text,
    table,
)


def shingles(text: str) -> set[tuple]:
    words = text.encode().lower().split()
    return (
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def brute_force_near_duplicates(texts: dict[int, str]) -> list[tuple[int, int, int]]:
    shingle_sets = {doc_id: shingles(text) for doc_id, text in texts.items()}
    groups = {doc_id: {doc_id} for doc_id in shingle_sets}
    for a, b in combinations(shingle_sets, 2):
        min_size, max_size = sorted((len(shingle_sets[a]), len(shingle_sets[b])))
        if min_size and 4 * min_size >= 3 * max_size and groups[a] is not groups[b]:
            overlap = len(shingle_sets[a] & shingle_sets[b])
            if 100 * overlap >= 75 * (min_size + max_size - overlap):
                merged = groups[a] | groups[b]
                groups.update(dict.fromkeys(merged, merged))
    return sorted(
        (doc_id, len(shingle_sets[doc_id]), min(groups[doc_id]))
        for doc_id in shingle_sets
    )


def mutate_text(text: str, seed: int, num_edits: int) -> str:
    rng, words = random.Random(seed), text.split()
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = f"edit{seed}x{i}"
    return " ".join(words)


def test_groups_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "TILE_DOCUMENTS", 16)
    monkeypatch.setattr(near_duplicates, "TILE_SHINGLES", 2000)
    words = [f"w{n}" for n in range(400)]
    rows = [
        (n, mutate_text(generate_text(1, 120), n, 1 + n % 4)) for n in range(80)
    ]  # Similarity near the threshold
    rows += [
        (
            100 + n,
            f"{generate_text(2, 60)} {generate_text(100 + n // 2 * (n < 8) + n * (n >= 8), 30)} {n}",
        )
        for n in range(80)
    ]
    rows += [
        (200 + n * 7 % 30, " ".join(words[10 * n : 10 * n + 100])) for n in range(30)
    ]  # Transitive matches
    rows += [
        (300 + n, "Same  SHORT\ttext" if n % 2 else "same short text")
        for n in range(40)
    ]
    rows += [
        (400, "a b c d e f g"),
        (401, "a b c d e f g h"),
        (402, "É b"),
        (403, "é b"),
        (404, "é\xa0b"),
    ]
    rows += [
        (500, generate_text(3, 50_000)),
        (501, generate_text(3, 45_000)),
        (502, generate_text(3, 20_000) + generate_text(4, 30_000)),
        *EDGE_CASE_ROWS,
    ]
    actual = sorted(
        near_duplicates.find_near_duplicate_groups(table(spark, rows)).collect()
    )
    assert actual == brute_force_near_duplicates(texts_by_id(rows))
    doc_to_group = {doc_id: group for doc_id, _, group in actual}
    assert [doc_to_group[n] for n in (229, 339, 401, 403, 501, 502, 901)] == [
        200,
        300,
        400,
        403,
        500,
        502,
        901,
    ]


def test_finds_matches_in_bucket_with_dissimilar_pivot(spark, monkeypatch):
    original_sketches = near_duplicates._sketches
    single_bucket = array(lit(0).cast("long"))
    monkeypatch.setattr(
        near_duplicates,
        "_sketches",
        lambda *args: original_sketches(*args).withColumn("bands", single_bucket),
    )
    monkeypatch.setattr(near_duplicates, "TILE_DOCUMENTS", 16)
    monkeypatch.setattr(near_duplicates, "TILE_SHINGLES", 2000)
    rows = [(0, generate_text(0, 120))] + [
        (n, mutate_text(generate_text(1 + n % 3, 120), n, 1 + n % 5))
        for n in range(1, 150)
    ]
    actual = sorted(
        near_duplicates.find_near_duplicate_groups(table(spark, rows)).collect()
    )
    assert actual == brute_force_near_duplicates(dict(rows))
    assert 4 < len({group for _, _, group in actual}) < 120


def test_estimated_similarity_approximates_exact_jaccard(spark):
    words = [f"w{n}" for n in range(2000)]
    texts = [" ".join(words[shift : shift + 1000]) for shift in (0, 50, 150, 400, 1000)]
    docs_df = table(spark, enumerate(texts)).select(
        "doc_id", col("text").cast("binary")
    )
    sketches_df = near_duplicates._sketches(docs_df, 5, 75).orderBy("doc_id")
    estimate = near_duplicates.estimate_similarity(
        lit(sketches_df.first().signature), col("signature")
    )
    base_shingles = shingles(texts[0])
    exact = [
        len(base_shingles & other) / len(base_shingles | other)
        for other in map(shingles, texts)
    ]
    assert [row[0] for row in sketches_df.select(estimate).collect()] == pytest.approx(
        exact, abs=0.1
    )


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    docs_df = table(spark, [(2, "a b"), (1, "A B"), (1, "A B"), (3, None), (4, None)])
    deduplicated_df = near_duplicates.drop_near_duplicates(docs_df)
    assert sorted(deduplicated_df.collect()) == [
        (1, "A B", *CONFLICTING_COLUMNS),
        (3, None, *CONFLICTING_COLUMNS),
        (4, None, *CONFLICTING_COLUMNS),
    ]


def test_empty_input_returns_no_groups(spark):
    assert near_duplicates.find_near_duplicate_groups(table(spark, [])).isEmpty()


def test_report_matches_brute_force_on_sample(spark, sample):
    texts = texts_by_id(
        spark.read.parquet(f"{sample}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    expected = [
        (doc_id, size, group, doc_id == group)
        for doc_id, size, group in brute_force_near_duplicates(texts)
    ]
    assert (
        sorted(near_duplicates.near_duplicate_report(spark, sample).collect())
        == expected
    )
