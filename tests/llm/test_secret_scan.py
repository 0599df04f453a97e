"""All keys, tokens and passwords in this file are synthetic test data."""

import hashlib
import math
import random
import re
import string
from collections import Counter

import pytest
from pyspark.sql.functions import col

from caretrail.llm import secret_scan
from tests.llm.corpora import CONFLICTING_COLUMNS, generate_text, table

RANDOM_KEY = "q7Zp2LxV9bKd4TnW8rYc1MfH"
HEX_KEY = "9f86d081884c7d659a2feaa0c55ad015"
ASSIGNMENT = re.compile(
    r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
)


def find_rule_spans(text: str, group: int = 2) -> list[tuple[str, int, int]]:
    matches = [
        (m.start(group), 0, "assign", m.end(2))
        for m in ASSIGNMENT.finditer(text)
        if len(m[2]) >= 8
    ]
    matches += [
        (m.start(), 1, "access", m.end())
        for m in re.finditer("AKIA[A-Z0-9]+", text)
        if len(m[0]) >= 16
    ]
    matches += [
        (m.start(), 2, "hex", m.end())
        for m in re.finditer("[0-9a-f]+", text)
        if len(m[0]) >= 32
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(matches)]


def scan(spark, texts, **options) -> list[list[tuple]]:
    spans_df = secret_scan.find_secrets(
        table(spark, enumerate(texts)), **options
    ).select("doc.doc_id", "spans")
    return [list(map(tuple, spans)) for _, spans in sorted(spans_df.collect())]


def test_rule_spans_match_reference_regex(spark):
    parts = [
        "token",
        "API_KEY",
        "Passwd",
        "secret",
        "=",
        ": ",
        " = '",
        '"',
        " ",
        "\n",
        "é😀",
    ]
    parts += ["AKIA", "Z9" * 6, HEX_KEY, "ab"]
    rng = random.Random(1)
    texts = ["".join(rng.choices(parts, k=40)) for _ in range(200)]
    texts += [
        None,
        "",
        "token=secret =abcdefghij",
        f"😀 {HEX_KEY} " * 700,
        generate_text(1, 100_000) + f" token={HEX_KEY}",
    ]
    for text, spans in zip(texts, scan(spark, texts), strict=True):
        assert [span for span in spans if span[0] != "entropy"] == find_rule_spans(
            text or ""
        )


def test_span_offsets_are_correct_with_many_matches(spark):
    text = f"{'token=x é ' * 1000}token=hunter2hunter2 " * 70
    assert scan(spark, [text]) == [find_rule_spans(text)]


def test_incremental_entropy_matches_brute_force(spark):
    rng = random.Random(2)
    values = [
        "".join(
            rng.choices(string.hexdigits[: rng.randint(1, 22)], k=rng.randint(20, 90))
        )
        for _ in range(60)
    ]
    entropy_col = secret_scan.peak_entropy(col("text"), string.hexdigits, 20)
    for value, entropy in (
        table(spark, enumerate(values)).select("text", entropy_col).collect()
    ):
        window_counts = (
            Counter(value[start : start + 20]).values()
            for start in range(len(value) - 19)
        )
        expected = max(
            -sum(n / 20 * math.log2(n / 20) for n in counts) for counts in window_counts
        )
        assert entropy == pytest.approx(expected, abs=1e-9)


def test_flags_high_entropy_strings_unless_allow_listed(spark):
    benign_texts = [
        "Donaudampfschifffahrtsgesellschaft",
        "getQuickBrownFoxByJumpingOverLazyDog",
        "/usr/share/doc/python3-numpy/changelog",
        "3f2504e0-4f89-41d3-9a0c-0305e82c3b71",
        "EXAMPLE" + RANDOM_KEY,
        "aB" * 20,
        "4587121519400672123409",
    ]
    padded_key = "A1" * 40 + RANDOM_KEY
    spans = scan(
        spark,
        [f"é {RANDOM_KEY}.", padded_key, "password=EXAMPLE_EXAMPLE", *benign_texts],
    )
    assert spans[:3] == [
        [("entropy", 2, 26)],
        [("entropy", 0, len(padded_key))],
        [("assign", 9, 24)],
    ]
    assert spans[3:] == [[]] * len(benign_texts)
    assert scan(spark, [benign_texts[4]], allow_list=()) == [[("entropy", 0, 31)]]


def test_redaction_preserves_all_rows_and_columns(spark):
    rows = [(1, f'😀 token = "{HEX_KEY}"\ufeff é {RANDOM_KEY}\ufeff')]
    rows += [(2, None), (None, ""), (3, "clean"), (3, "clean")]
    redacted_df = secret_scan.redact_secrets(table(spark, rows))
    assert redacted_df.columns == ["doc_id", "text", *CONFLICTING_COLUMNS]
    expected = [(1, '😀 token = "[REDACTED]"\ufeff é [REDACTED]\ufeff'), *rows[1:]]
    assert redacted_df.collect() == [(*row, *CONFLICTING_COLUMNS) for row in expected]
    assert secret_scan.redact_secrets(table(spark, [])).isEmpty()


def test_assignment_spans_include_key_name_only_with_whole_matches(spark, tmp_path):
    parts = [
        "Token",
        "apikey",
        "\u017fecret",
        "to\u212aen",
        "=",
        " : ",
        "'",
        "\0",
        "\r\n",
        "\ufeff",
        "e\u0301😀",
        "-",
    ]
    parts += ["AKIA", "Z9" * 6, HEX_KEY, HEX_KEY.upper(), "1234567"]
    rng = random.Random(3)
    texts = [f'é token = "{HEX_KEY}"', "password=1234567", None]
    texts += ["".join(rng.choices(parts, k=60)) for _ in range(200)]
    texts += ["😀token=12345678 " * count for count in (255, 256, 257, 512)]
    table(spark, enumerate(texts)).write.parquet(f"{tmp_path}/documents.parquet")
    rows = sorted(secret_scan.secret_report(spark, str(tmp_path)).collect())
    assert rows[0].spans.startswith("assign:11:43,hex:11:43")
    # Spans include the key name only when whole_matches=True.
    for text, spans in zip(texts, scan(spark, texts, whole_matches=True), strict=True):
        assert [span for span in spans if span[0] != "entropy"] == find_rule_spans(
            text or "", group=0
        )
    for text, row in zip(texts, rows, strict=True):
        spans = find_rule_spans(text or "")
        kind_counts = Counter(kind for kind, _, _ in spans)
        assert (row.n_assign, row.n_access, row.n_hex) == (
            kind_counts["assign"],
            kind_counts["access"],
            kind_counts["hex"],
        )
        assert (
            row.base_sha256
            == hashlib.sha256(
                ",".join(f"{k}:{s}:{e}" for k, s, e in spans).encode()
            ).hexdigest()
        )


def test_report_orders_assignment_span_first_when_offsets_tie(spark, tmp_path):
    texts = [f"😀 secret: '{HEX_KEY}'", f"TOKEN=AKIA{'Z9' * 6}.x"]
    table(spark, enumerate(texts)).write.parquet(f"{tmp_path}/documents.parquet")
    rows = sorted(secret_scan.secret_report(spark, str(tmp_path)).collect())
    for row, expected_spans in zip(
        rows, ["assign:11:43,hex:11:43", "assign:6:24,access:6:22"], strict=True
    ):
        assert row.base_sha256 == hashlib.sha256(expected_spans.encode()).hexdigest()


def test_report_matches_reference_on_sample_without_udfs_or_shuffles(
    spark, sample, capsys
):
    report_df = secret_scan.secret_report(spark, sample)
    report_df.explain()
    assert not re.search("Python|Arrow|Pandas|Exchange", capsys.readouterr().out)
    texts = dict(
        spark.read.parquet(f"{sample}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    rows = report_df.collect()
    assert len(rows) == len(texts)
    for row in rows:
        spans = find_rule_spans(texts[row.doc_id] or "")
        kind_counts = Counter(kind for kind, _, _ in spans)
        assert (row.n_assign, row.n_access, row.n_hex) == (
            kind_counts["assign"],
            kind_counts["access"],
            kind_counts["hex"],
        )
        assert (
            row.base_sha256
            == hashlib.sha256(
                ",".join(f"{k}:{s}:{e}" for k, s, e in spans).encode()
            ).hexdigest()
        )
