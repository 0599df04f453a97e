import random
import re
from collections import Counter
from itertools import permutations

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from caretrail.llm import filter_audit
from tests.llm.corpora import generate_text, table

DOCUMENTS = "doc_id long, text string, source string"
LABELS_SCHEMA = "doc_id long, quality int, toxic int"

id_sets = st.sets(
    st.integers(-300, 300) | st.sampled_from([-(2**63), 2**63 - 1]), max_size=400
)


def ascending(ids) -> np.ndarray:
    return np.array(sorted(ids), np.int64)


def brute_force_filter_audit(docs, labels) -> list[tuple]:
    """Compute the expected audit rows by applying every filter permutation to each source."""
    failing_by_filter = {filter_name: set() for filter_name in "ABCDE"}
    seen = set()
    ids_by_source = {}
    for doc_id, text, source in sorted(
        (doc_id, text or "", source or "") for doc_id, text, source in docs
    ):
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        failure_flags = (
            len(words) < 200,
            100 * len(set(words)) < 50 * len(words),
            100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
            re.search("[#$%&*|]", text),
            text in seen,
        )
        for filter_name, failed in zip("ABCDE", failure_flags):
            failing_by_filter[filter_name] |= {doc_id} if failed else set()
        seen.add(text)
        ids_by_source.setdefault(source, set()).add(doc_id)
    good, toxic = (
        {label[0] for label in labels if label[column] == 1} for column in (1, 2)
    )
    steps, total_removed = [], Counter()
    for part, ids in ids_by_source.items():
        for order in map("".join, permutations("ABCDE")):
            remaining = set(ids)
            for step, filter_name in enumerate(order, 1):
                failing = failing_by_filter[filter_name] & ids
                removed = remaining & failing
                unique = failing.difference(
                    *(
                        failing_by_filter[other]
                        for other in order
                        if other != filter_name
                    )
                )
                remaining -= removed
                total_removed[part, filter_name] += len(removed)
                metric_sets = (
                    remaining,
                    removed,
                    failing - removed,
                    unique,
                    removed & good,
                    removed & toxic,
                )
                steps.append((part, order, step, *map(len, metric_sets)))
    return sorted(
        (part, order, step, *counts, total_removed[part, order[step - 1]])
        for part, order, step, *counts in steps
    )


@given(id_sets, id_sets)
def test_galloping_search_matches_binary_search(ids, target_ids):
    sorted_ids = ascending(ids)
    targets = ascending(target_ids)
    assert (
        filter_audit.galloping_search(sorted_ids, targets).tolist()
        == np.searchsorted(sorted_ids, targets).tolist()
    )
    assert targets[~filter_audit.isin_sorted(sorted_ids, targets)].tolist() == sorted(
        target_ids - ids
    )


def test_galloping_search_handles_large_arrays():
    rng = np.random.default_rng(1)
    for sizes in ((100_000, 50), (50, 100_000), (30_000, 30_000)):
        sorted_ids, targets = (
            np.unique(rng.integers(200_000, size=size)) for size in sizes
        )
        assert (
            filter_audit.galloping_search(sorted_ids, targets)
            == np.searchsorted(sorted_ids, targets)
        ).all()


@given(st.lists(id_sets, max_size=5))
def test_union_matches_sorted_set_union(sets):
    assert filter_audit.union([ascending(ids) for ids in sets]).tolist() == sorted(
        set().union(*sets)
    )


def test_audit_matches_brute_force(spark, many_partitions):
    rng = random.Random(2)
    suffixes = ["", "", " #", " LOUD" * 12, " la" * 300]
    texts = [
        generate_text(rng.randrange(25), rng.choice([199, 200, 260]))
        + rng.choice(suffixes)
        for _ in range(500)
    ]
    texts += [
        None,
        "",
        " ",
        "a a b b",
        "a a a b b",
        "a A\xa0a",
        "A" + "é" * 49,
        "A" + "é" * 48,
        generate_text(1, 200_000),
    ]
    docs = [
        (rng.getrandbits(63) - 2**62, text, rng.choice(["hot"] * 4 + ["a", "", None]))
        for text in texts
    ]
    labels = [
        (doc_id, rng.choice([0, 1, None]), rng.choice([0, 1, None]))
        for doc_id, *_ in docs[::2] + docs[::6]
    ]
    labels += [(None, 1, 1), (5, 1, 1)]
    dirty_docs = [*docs, docs[0], (None, "a row without an id", "nowhere")]
    audit_df = filter_audit.audit_standard_filters(
        table(spark, dirty_docs, DOCUMENTS), table(spark, labels, LABELS_SCHEMA)
    )
    assert sorted(audit_df.collect()) == brute_force_filter_audit(docs, labels)


def test_large_group_is_split_into_disjoint_sorted_posting_lists(
    spark, many_partitions
):
    docs_df = spark.range(40_000).select((col("id") * 1_000_003).alias("doc_id"))
    ranges = sorted(
        filter_audit.build_posting_lists(
            docs_df, lit("hot"), [col("doc_id") % 3 == 0], []
        ).collect()
    )
    assert max(row.documents for row in ranges) <= 10_000
    assert [doc_id for row in ranges for doc_id in row.failing[0]] == [
        n * 1_000_003 for n in range(0, 40_000, 3)
    ]


def test_audit_supports_custom_filters(spark):
    docs_df = table(
        spark,
        [(1, 1, "x"), (2, 6, "x"), (3, 2, "x"), (4, None, "x")],
        "doc_id long, kept int, part string",
    )
    filters = {"small": col("kept") < 3, "even": col("kept") % 2 == 0}
    assert sorted(filter_audit.audit_filters(docs_df, lit(7), filters).collect()) == [
        ("7", "even>small", 1, 2, 2, 0, 1, 3),
        ("7", "even>small", 2, 1, 1, 1, 1, 3),
        ("7", "small>even", 1, 2, 2, 0, 1, 3),
        ("7", "small>even", 2, 1, 1, 1, 1, 3),
    ]
    with pytest.raises(ValueError, match="filters"):
        filter_audit.audit_filters(docs_df, lit(7), {})


def test_empty_input_returns_no_rows(spark):
    assert filter_audit.audit_standard_filters(
        table(spark, [], DOCUMENTS), table(spark, [], LABELS_SCHEMA)
    ).isEmpty()


def test_report_matches_brute_force_on_sample(spark, sample):
    docs = (
        spark.read.parquet(f"{sample}/documents.parquet")
        .select("doc_id", "text", "source")
        .collect()
    )
    labels = (
        spark.read.parquet(f"{sample}/labels.parquet")
        .select("doc_id", "quality", "toxic")
        .collect()
    )
    assert sorted(
        filter_audit.filter_audit_report(spark, sample).collect()
    ) == brute_force_filter_audit(docs, labels)


def test_rejects_filter_names_that_make_order_labels_ambiguous(spark):
    with pytest.raises(ValueError, match="spelled alike"):
        filter_audit.audit_filters(
            table(spark, []), lit("all"), dict.fromkeys(("a", "a>a"), lit(True))
        )
