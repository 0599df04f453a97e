import random
import re
from itertools import combinations, product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from caretrail.llm import jaccard_join
from tests.llm.corpora import EDGE_CASE_ROWS, texts_by_id, generate_text, table


def brute_force_jaccard_join(
    texts: dict[int, str], shingle_words: int = 4, min_percent: int = 85
) -> list[tuple]:
    shingle_sets = {}
    for doc_id, text in texts.items():
        words = re.findall(
            r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda match: match[0].lower(), text)
        )
        shingle_sets[doc_id] = {
            tuple(words[i : i + shingle_words])
            for i in range(max(len(words) - shingle_words + 1, 1))
            if words
        }
    adjacency = {doc_id: [] for doc_id in texts}
    for (left_id, left_set), (right_id, right_set) in combinations(
        shingle_sets.items(), 2
    ):
        overlap = len(left_set & right_set)
        if overlap and 100 * overlap >= min_percent * (
            len(left_set) + len(right_set) - overlap
        ):
            adjacency[left_id].append(right_id)
            adjacency[right_id].append(left_id)
    components = {}
    for root in sorted(texts):
        stack = [root]
        while stack:
            if (doc_id := stack.pop()) not in components:
                components[doc_id] = root
                stack += adjacency[doc_id]
    return [
        (doc_id, len(shingle_sets[doc_id]), components[doc_id], len(adjacency[doc_id]))
        for doc_id in sorted(texts)
    ]


def make_numbered_words(start: int, end: int) -> str:
    return " ".join(f"w{number}" for number in range(start, end))


def mutate_text(text: str, rng: random.Random) -> str:
    words = text.split()[: rng.choice([None, None, -3, -12])]
    for _ in range(rng.randrange(4)):
        words[rng.randrange(0, len(words), 5)] = rng.choice(
            ["x", "y", str(rng.random())]
        )
    return " ".join(words)


@pytest.mark.parametrize(("size", "percent", "block_sets"), [(4, 85, 256), (2, 60, 4)])
def test_components_and_degrees_match_brute_force(
    spark, many_partitions, size, percent, block_sets
):
    rng = random.Random(3)
    rows = [(1000 + n, mutate_text(generate_text(n % 3, 110), rng)) for n in range(240)]
    rows += [(2000 - n, make_numbered_words(5 * n, 5 * n + 100)) for n in range(30)]
    rows += [
        (3000 + n, f"{generate_text(7, 12)} {generate_text(100 + n, n % 9)}")
        for n in range(60)
    ]
    rows += [(-n, generate_text(8, 50)) for n in range(1, 150)]
    rows += [
        (1, generate_text(9, 40_000)),
        (2, generate_text(9, 39_000)),
        (3, "Ä b"),
        (4, "ä B"),
        (5, "ä\x0b\tb"),
        (6, "ä\xa0b"),
    ]
    components_df = jaccard_join.find_jaccard_components(
        table(spark, rows + EDGE_CASE_ROWS), size, percent, block_sets
    )
    assert sorted(components_df.collect()) == brute_force_jaccard_join(
        texts_by_id(rows + EDGE_CASE_ROWS), size, percent
    )


def test_threshold_is_inclusive_and_same_shared_shingles_do_not_imply_a_match(spark):
    rows = [
        (1, make_numbered_words(0, 23)),
        (2, make_numbered_words(0, 20)),
        (3, make_numbered_words(100, 124)),
        (4, make_numbered_words(100, 120)),
    ]
    rows += [
        (n, f"{make_numbered_words(200, 221)} serial{n} end") for n in (10, 11, 12)
    ]
    rows += [(13, rows[-1][1])]
    rows += [
        (n, f"{make_numbered_words(300, 321)} serial{n} end") for n in (20, 21)
    ] + [(22, make_numbered_words(300, 321))]
    rows += [(n, f"{make_numbered_words(400, 421)} serial{n}") for n in (30, 31, 32)]
    actual = {
        row.doc_id: row[2:]
        for row in jaccard_join.find_jaccard_components(table(spark, rows)).collect()
    }
    assert actual == {
        **{1: (1, 1), 2: (1, 1), 3: (3, 0), 4: (4, 0)},
        **{10: (10, 0), 11: (11, 0), 12: (12, 1), 13: (12, 1)},
        **{20: (20, 1), 21: (20, 1), 22: (20, 2)},
        **dict.fromkeys((30, 31, 32), (30, 2)),
    }


def test_dual_traversal_prunes_most_pairs_without_false_negatives(monkeypatch):
    cluster_ids = np.arange(256) // 4
    bits = np.arange(64 * 64) // 64 == cluster_ids[:, None]
    leaves = jaccard_join.Level(
        np.packbits(bits, axis=1).view(np.uint64), *[bits.sum(axis=1)] * 2
    )
    comparison_counts = []
    original_common_bits = jaccard_join._common_bits
    monkeypatch.setattr(
        jaccard_join,
        "_common_bits",
        lambda *args: comparison_counts.append(len(args[-1]))
        or original_common_bits(*args),
    )
    left, right = jaccard_join.dual_traversal(leaves, leaves, 85)
    assert sorted(zip(left, right)) == list(
        zip(*np.nonzero(cluster_ids == cluster_ids[:, None]))
    )
    assert sum(comparison_counts) < 256**2 / 20


token_sets = st.lists(
    st.sets(st.sampled_from(range(0, 128, 13)), min_size=1), min_size=1, max_size=40
)


@settings(deadline=None)
@given(token_sets, token_sets, st.integers(1, 100))
def test_dual_traversal_matches_brute_force_for_any_tree_heights(
    left_sets, right_sets, min_percent
):
    def make_leaves(sets: list[set[int]]) -> jaccard_join.Level:
        bits = np.array(
            [[token in token_set for token in range(128)] for token_set in sets]
        )
        return jaccard_join.Level(
            np.packbits(bits, axis=1).view(np.uint64), *[bits.sum(axis=1)] * 2
        )

    pairs = product(enumerate(left_sets), enumerate(right_sets))
    expected = [
        (left, right)
        for (left, a), (right, b) in pairs
        if 100 * len(a & b) >= min_percent * len(a | b)
    ]
    assert (
        sorted(
            zip(
                *jaccard_join.dual_traversal(
                    make_leaves(left_sets), make_leaves(right_sets), min_percent
                )
            )
        )
        == expected
    )


@pytest.mark.parametrize("parameter", ["shingle_words", "min_percent", "block_sets"])
def test_rejects_zero_valued_parameters(spark, parameter):
    with pytest.raises(ValueError, match=parameter):
        jaccard_join.find_jaccard_components(table(spark, []), **{parameter: 0})


def test_block_pairs_are_pruned_by_bitmap_and_size(spark):
    def make_block(node: int, word_index: int, size: int, collisions: int = 0) -> tuple:
        signature = [
            -1 if i == word_index else 0
            for i in range(jaccard_join.SIGNATURE_BITS // 64)
        ]
        return 7, node, size, size, collisions, signature

    rows = [make_block(node, node, 64) for node in range(20)]
    rows += [
        make_block(20, 3, 70),
        make_block(21, 4, 100, collisions=36),
        make_block(22, 4, 100, collisions=36),
    ]
    schema = "tree long, node long, min_size long, max_size long, collisions long, signature array<long>"
    pairs_df = jaccard_join.find_candidate_block_pairs(
        spark.createDataFrame(rows, schema), 85
    )
    assert sorted(pairs_df.collect()) == [(7, 3, 20), (7, 21, 22)]


def test_empty_input_returns_no_rows(spark):
    assert jaccard_join.find_jaccard_components(table(spark, [])).isEmpty()


def test_report_matches_brute_force_on_sample(spark, sample):
    texts = texts_by_id(
        spark.read.parquet(f"{sample}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    assert sorted(
        jaccard_join.jaccard_report(spark, sample).collect()
    ) == brute_force_jaccard_join(texts)
