import hashlib
import random
import re
from collections import defaultdict

from caretrail.llm import decontamination
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_ROWS,
    texts_by_id,
    generate_text,
    table,
)

ITEMS_SCHEMA = "item_id long, text string"


def split_words(text: str | None) -> list[bytes]:
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def brute_force_contamination(
    texts: dict, items
) -> dict[int, tuple[int, set[int], set[int]]]:
    """Return each document's word count, contaminated word positions and matching benchmark item IDs."""
    ngram_index = defaultdict(set)
    for item_id, text in items:
        words = split_words(text)
        for start in range(max(len(words) - 9, 1) if words else 0):
            ngram_index[tuple(words[start : start + 10])].add(item_id)
    ngram_lengths = set(map(len, ngram_index))
    expected = {}
    for doc_id, text in texts.items():
        words = split_words(text)
        matched_positions = set()
        matched_item_ids = set()
        for length in ngram_lengths:
            for start in range(len(words) - length + 1):
                if item_ids := ngram_index.get(tuple(words[start : start + length])):
                    matched_positions.update(range(start, start + length))
                    matched_item_ids |= item_ids - {None}
        expected[doc_id] = (len(words), matched_positions, matched_item_ids)
    return expected


def collect_contamination(spark, rows, items) -> dict:
    results = decontamination.find_contamination(
        table(spark, rows), table(spark, items, ITEMS_SCHEMA)
    ).collect()
    assert len({row.doc_id for row in results}) == len(results)
    return {
        row.doc_id: (
            row.n_words,
            {position for span in row.spans for position in range(*span)},
            set(row.item_ids),
        )
        for row in results
    }


def test_winnowing_matches_brute_force_ngram_overlap(spark):
    # A two-word vocabulary produces many hash ties and near matches.
    rng = random.Random(3)
    items = [(n, " ".join(rng.choices("ab", k=rng.randint(8, 16)))) for n in range(12)]
    passage = generate_text(1, 30)
    items += [
        (20, passage),
        (20, passage),
        (21, "Écho, 42!"),
        (22, "single"),
        (23, None),
        (24, "?!"),
        (None, "no id"),
    ]
    rows = [
        (
            n,
            rng.choice([" ", ", ", "\n"]).join(
                rng.choices("aAb", k=rng.randint(5, 60))
            ),
        )
        for n in range(150)
    ]
    rows += [
        (200, " ".join(passage.split()[5:15])),
        (201, " ".join(passage.split()[5:14])),
        (202, f"{generate_text(2, 100_000)} {passage}"),
        (203, "écho 42 Écho_42 SINGLE, no id"),
        *EDGE_CASE_ROWS,
    ]
    actual = collect_contamination(spark, rows, items)
    assert actual == brute_force_contamination(texts_by_id(rows), items)
    assert (len(actual[200][1]), len(actual[201][1]), len(actual[202][1])) == (
        10,
        0,
        30,
    )
    assert actual[203] == (7, {2, 3, 4, 5, 6}, {21, 22})


def test_empty_tables(spark):
    assert collect_contamination(spark, [(1, "two words")], []) == {
        1: (2, set(), set())
    }
    assert collect_contamination(spark, [], [(1, "two words")]) == {}


def test_drop_contaminated_preserves_clean_documents_and_columns(spark):
    docs = table(spark, [(1, "a quoted Phrase here"), (2, "clean"), (3, None)])
    clean_docs = decontamination.drop_contaminated(
        docs, table(spark, [(1, "quoted phrase")], ITEMS_SCHEMA)
    )
    assert sorted(clean_docs.collect()) == [
        (2, "clean", *CONFLICTING_COLUMNS),
        (3, None, *CONFLICTING_COLUMNS),
    ]


def test_report_matches_brute_force_on_sample(spark, sample):
    texts = dict(
        spark.read.parquet(f"{sample}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    items = spark.read.parquet(f"{sample}/benchmark.parquet").collect()
    expected = []
    for doc_id, (n_words, matched_positions, item_ids) in brute_force_contamination(
        texts, items
    ).items():
        digest = hashlib.sha256(
            ",".join(sorted(map(str, item_ids))).encode()
        ).hexdigest()
        expected.append(
            (
                doc_id,
                n_words,
                len(matched_positions),
                len(item_ids),
                digest,
                bool(matched_positions),
            )
        )
    assert sorted(
        decontamination.contamination_report(spark, sample).collect()
    ) == sorted(expected)
