import hashlib
import os
import random
import re
from collections import defaultdict

import pytest

from caretrail.llm import corpus, repeats
from caretrail.sources.workspace import get_shared_folder
from tests.llm.corpora import EDGE_CASE_ROWS, texts_by_id, generate_text, table


def brute_force_repeats(texts: dict[int, str], min_length: int) -> list[tuple]:
    seen, expected = set(), []
    for doc_id, text in sorted(texts.items()):
        data = text.encode()
        removal_mask = bytearray(len(data))
        for offset in range(len(data) - min_length + 1):
            if data[offset : offset + min_length] in seen:
                removal_mask[offset : offset + min_length] = b"\1" * min_length
            seen.add(data[offset : offset + min_length])
        kept_bytes = bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
        expected.append(
            (
                doc_id,
                len(data),
                [run.span() for run in re.finditer(b"\1+", removal_mask)],
                kept_bytes,
            )
        )
    return expected


def maximal_groups(texts: dict[int, str], min_length: int) -> set[tuple]:
    """Find maximal repeats by extending each repeated window in both directions while all occurrences match."""
    windows, groups = defaultdict(list), set()
    for doc_id, text in sorted(texts.items()):
        for offset in range(len(text) - min_length + 1):
            windows[text[offset : offset + min_length]].append((doc_id, offset))
    for positions in (
        positions for positions in windows.values() if len(positions) > 1
    ):
        left = len(
            os.path.commonprefix(
                [texts[doc_id][:offset][::-1] for doc_id, offset in positions]
            )
        )
        right = len(
            os.path.commonprefix(
                [texts[doc_id][offset:] for doc_id, offset in positions]
            )
        )
        repeat_starts = [(doc_id, offset - left) for doc_id, offset in positions]
        groups |= {
            (*repeat_starts[0], left + right, len(repeat_starts), *position)
            for position in repeat_starts
        }
    return groups


def test_left_diverse_intervals_finds_maximal_repeats():
    text = "mississippi"
    suffix_array = sorted(range(len(text)), key=lambda offset: text[offset:])
    lcp_array = [
        len(os.path.commonprefix([text[a:], text[b:]]))
        for a, b in zip(suffix_array, suffix_array[1:])
    ] + [0]
    intervals = repeats.left_diverse_intervals(
        lcp_array, [ord(text[offset - 1]) if offset else -1 for offset in suffix_array]
    )
    actual = {
        text[suffix_array[first] :][:length]: sorted(suffix_array[first : last + 1])
        for length, first, last in intervals
    }
    assert actual == {
        "i": [1, 4, 7, 10],
        "issi": [1, 4],
        "p": [8, 9],
        "s": [2, 3, 5, 6],
    }


@pytest.mark.parametrize(("length", "crowd"), [(100, 5), (12, 1000)])
def test_removal_matches_brute_force(spark, length, crowd):
    rng = random.Random(6)
    passage = generate_text(1, 60)
    exact_repeat = "".join(rng.choices("ABCDEFGH", k=100))
    rows = [
        (
            n,
            f"{generate_text(n + 10, n % 30)} {passage[n % 7 : len(passage) - n]} {generate_text(n + 500, 9)}",
        )
        for n in range(60)
    ]
    rows += [(100 + n, "".join(rng.choices("a\0", (9, 1), k=400))) for n in range(20)]
    rows += [(200 - n, generate_text(2, 100)) for n in range(30)]
    rows += [
        (300, f"<{exact_repeat}>"),
        (301, f"({exact_repeat})"),
        (302, f"[{exact_repeat[1:]}]"),
        (303, "z" * 5000),
        (304, "é😀" * 90),
    ]
    rows += [
        (-1, generate_text(3, 40_000) + generate_text(3, 50)),
        (305, f"ä{exact_repeat[::-1]}ä"),
        (306, f"Ĥ{exact_repeat[::-1]}ö"),
        *EDGE_CASE_ROWS,
    ]
    result_df = repeats.remove_repeats(table(spark, rows), length, crowd)
    assert sorted(result_df.collect()) == brute_force_repeats(texts_by_id(rows), length)


def test_removal_matches_brute_force_on_large_periodic_texts(spark):
    line = f"{generate_text(4, 25)}\n"
    texts = {
        1: "=" * 6_000_000,
        2: "ab " * 2_000_000,
        3: line * (6_000_000 // len(line)),
    }
    texts[4] = (
        f"{generate_text(5, 30)}{'=' * 150}|{'ab ' * 33}|{'xy' * 70}{generate_text(6, 30)}"
    )
    assert len(repeats._find_anchored_segments(b"=" * 50_000, 100, 40)[0]) == 1
    assert sorted(
        repeats.remove_repeats(table(spark, texts.items())).collect()
    ) == brute_force_repeats(texts, 100)


def test_repeat_groups_are_maximal_and_include_all_occurrences(spark):
    rng = random.Random(7)
    boilerplate, body, *other_texts = (
        "".join(rng.choices("abcdefghij ", k=300)) for _ in range(6)
    )
    texts = {
        1: boilerplate + body,
        2: boilerplate + body,
        3: f"{other_texts[0]}<{boilerplate}>{other_texts[1]}",
        4: body[50:90] * 3,
    }
    texts |= {5: other_texts[2], 6: "k" * 45}
    actual = repeats.find_maximal_repeats(table(spark, texts.items()), 30).collect()
    expected = maximal_groups(texts, 30)
    assert len(actual) == len(set(actual))
    assert {(1, 0, 600, 2, 2, 0), (1, 0, 300, 3, 3, 301)} <= expected <= set(actual)
    for source_doc, source_start, length, occurrences, doc_id, start in actual:
        substring = texts[source_doc][source_start : source_start + length]
        positions = [
            (n, offset)
            for n, text in texts.items()
            for offset in range(len(text))
            if text.startswith(substring, offset)
        ]
        assert (doc_id, start) in positions and len(positions) == occurrences
        for shift in (-1, length):
            adjacent_chars = {
                (
                    texts[n][offset + shift]
                    if 0 <= offset + shift < len(texts[n])
                    else (n, offset)
                )
                for n, offset in positions
            }
            assert len(adjacent_chars) > 1


def test_finds_all_maximal_repeats_in_near_duplicates(spark):
    # Synthetic data: copies of a random text mutated at widely spaced offsets, plus periodic texts.
    rng = random.Random(8)
    base_text = "".join(rng.choices("abcdefghij ", k=400))
    texts = {
        n: f"{base_text[:offset]}é{base_text[offset + 1 :]}"
        for n, offset in enumerate([40, 120, 200, 280, 360])
    }
    texts |= {
        5: base_text,
        6: base_text,
        7: f"<{base_text}",
        8: f"<{base_text}",
        9: "k" * 90,
        10: "ab\0" * 40,
        11: "",
    }
    encoded = {n: text.encode() for n, text in texts.items()}
    positions_by_substring = defaultdict(list)
    for n, data in encoded.items():
        for start in range(len(data)):
            for end in range(start + 20, len(data) + 1):
                positions_by_substring[data[start:end]].append((n, start))
    expected = []
    for substring, positions in positions_by_substring.items():
        left_contexts = {encoded[n][:offset][-1:] or n for n, offset in positions}
        right_contexts = {
            encoded[n][offset + len(substring) :][:1] or n for n, offset in positions
        }
        if len(left_contexts) > 1 and len(right_contexts) > 1:
            expected += [
                (*positions[0], len(substring), len(positions), *position)
                for position in positions
            ]
    actual = repeats.find_maximal_repeats(table(spark, texts.items()), 20).collect()
    assert sorted(actual) == sorted(expected)


def test_hot_anchor_false_positives_do_not_affect_removal(spark, monkeypatch):
    monkeypatch.setattr(
        repeats,
        "sifted",
        lambda df, keys, on: df.withColumn(repeats.MAY_MATCH_COL, df.anchor > 0),
    )
    texts = {
        doc_id: f"{generate_text(doc_id, 20)} {generate_text(doc_id % 2, 60)} {'=' * 20 * doc_id}"
        for doc_id in range(12)
    }
    actual = repeats.remove_repeats(
        table(spark, texts.items()), max_segments_per_anchor=3
    ).collect()
    assert sorted(actual) == brute_force_repeats(texts, repeats.MIN_LENGTH)


def test_empty_input_returns_no_rows(spark):
    assert repeats.remove_repeats(table(spark, [])).isEmpty()


def test_report_matches_brute_force_on_sample(spark, sample):
    texts = texts_by_id(
        spark.read.parquet(f"{sample}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    expected = [
        (
            doc_id,
            size,
            size - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, size, spans, kept_bytes in brute_force_repeats(texts, 100)
    ]
    assert sorted(repeats.repeat_removal_report(spark, sample).collect()) == expected


def test_multi_pass_removal_matches_brute_force_and_leaves_only_spans_on_disk(
    spark, monkeypatch
):
    monkeypatch.setattr(corpus, "MIN_BYTES_FOR_PASSES", 0)
    texts = {
        doc_id: f"{generate_text(doc_id, 30)} {generate_text(doc_id % 3, 60)} {'=' * 20 * doc_id}"
        for doc_id in range(12)
    }
    existing_entries = set(os.listdir(get_shared_folder(spark)))
    rows = repeats.remove_repeats(table(spark, texts.items())).collect()
    actual = [
        (row.doc_id, row.n_bytes, list(map(tuple, row.spans)), bytes(row.kept))
        for row in rows
    ]
    assert sorted(actual) == brute_force_repeats(texts, repeats.MIN_LENGTH)
    new_entries = set(os.listdir(get_shared_folder(spark))) - existing_entries
    assert [
        name.rpartition("-")[0]
        for name in new_entries
        if re.search("-[0-9a-f]{32}$", name)
    ] == ["removed-spans"]
