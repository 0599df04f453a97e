import hashlib
import re
from itertools import product

import pytest
from pyspark.sql.functions import col

from caretrail.llm import infilling
from tests.llm.corpora import EDGE_CASE_ROWS, generate_text, table

PATTERNS = {
    "word": r"[ \t-\r]*[^ \t-\r]+|[ \t-\r]+",
    "line": r"[^\n]*\n|[^\n]+",
    "character": "(?s).",
}


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def reference_infilling(
    doc_id: int | None, text: str | None, unit: str = "word"
) -> tuple:
    text = text or ""
    units = re.findall(PATTERNS[unit], text)
    *split_hashes, sampling_hash, form_hash = (
        int(digest(f"42:{doc_id}")[offset : offset + 8], 16)
        for offset in range(0, 32, 8)
    )
    if (
        doc_id is None
        or not text
        or re.search("<[PSM]>", text)
        or sampling_hash % 100 >= 50
    ):
        return doc_id, len(units), "plain", None, None, text
    start, end = sorted(split_hash % (len(units) + 1) for split_hash in split_hashes)
    prefix = "".join(units[:start])
    middle = "".join(units[start:end])
    suffix = "".join(units[end:])
    form, context = (
        ("spm", f"<S>{suffix}<P>{prefix}")
        if form_hash % 100 < 80
        else ("psm", f"<P>{prefix}<S>{suffix}")
    )
    return doc_id, len(units), form, len(prefix), len(middle), f"{context}<M>{middle}"


@pytest.mark.parametrize("unit", infilling.UNITS)
def test_infilling_matches_reference_and_round_trips(spark, unit):
    texts = [
        "one",
        " a  b\t\x0b\r\n",
        "😀 é\xa0ÿ x \0 \\0",
        "a <M> b",
        "< P> <S M> <\n> <",
        "\n\n",
        generate_text(1, 30),
    ]
    rows = [(n - 100, texts[n % len(texts)]) for n in range(400)]
    rows += [(1000 + n, generate_text(n, 150_000)) for n in range(4)] + EDGE_CASE_ROWS
    result_df = infilling.fill_in_middle(table(spark, rows), unit=unit)
    actual = result_df.withColumn(
        "restored", infilling.restore_text(col("text"), col("form"))
    ).collect()
    assert actual == [(*reference_infilling(*row, unit), row[1] or "") for row in rows]
    assert {row.form for row in actual} == {"plain", "psm", "spm"}


def test_seed_rates_and_sentinels_are_configurable(spark):
    docs_df = table(spark, [(n, f"<P> {generate_text(n, 20)}") for n in range(20)])
    sentinels = infilling.Sentinels("①", "②", "③")
    results = [
        infilling.fill_in_middle(docs_df, seed, 100, 0, sentinels=sentinels).collect()
        for seed in (1, 2)
    ]
    assert all(re.fullmatch("①.*②.*③.*", row.text) for row in results[0])
    assert results[0] != results[1]


def test_invalid_utf8_does_not_split_a_word(spark):
    # Deliberately invalid UTF-8: a 0xFF byte in the middle of a word.
    docs_df = spark.sql("SELECT 1L AS doc_id, CAST(X'61FF622063' AS STRING) AS text")
    assert infilling.fill_in_middle(docs_df).collect() == [
        reference_infilling(1, "a�b c")
    ]


def test_empty_input_returns_no_rows(spark):
    assert infilling.fill_in_middle(table(spark, [])).isEmpty()


def test_report_matches_reference_on_sample_without_shuffle(spark, sample):
    docs = (
        spark.read.parquet(f"{sample}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    expected = [
        (
            *reference_infilling(*doc)[:-1],
            digest(reference_infilling(*doc)[-1]),
            digest(doc.text),
        )
        for doc in docs
    ]
    report_df = infilling.infilling_report(spark, sample)
    assert report_df.collect() == expected
    assert "Exchange" not in report_df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "strings",
    [("##", "<S>", "<M>"), ("P", "P", "M"), ("", "S", "M"), ("|P|", "|S|", "|M|")],
)
def test_rejects_ambiguous_sentinels(spark, strings):
    with pytest.raises(ValueError, match="sentinel"):
        infilling.fill_in_middle(
            table(spark, []), sentinels=infilling.Sentinels(*strings)
        )


def test_texts_with_sentinel_fragments_round_trip(spark):
    texts = [
        "".join(chars)
        for length in range(6)
        for chars in product("<>PSM", repeat=length)
    ]
    result_df = infilling.fill_in_middle(
        table(spark, list(enumerate(texts))), 1, 100, 50, "character"
    )
    restored = result_df.select(
        infilling.restore_text(col("text"), col("form"))
    ).collect()
    assert [row[0] for row in restored] == texts
    assert not infilling.Sentinels(
        "<|fim_prefix|>", "<|fim_suffix|>", "<|fim_middle|>"
    ).are_ambiguous()
