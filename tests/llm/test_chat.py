"""Tests for chat formatting. All conversations are synthetic."""

import hashlib
from collections import defaultdict

from hypothesis import given
from hypothesis import strategies as st

from caretrail.llm import chat
from tests.llm.corpora import generate_text, table

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
FRAGMENTS = [
    "<s>",
    "</s>",
    "[INST]",
    "[/INST]",
    "[ROLE]",
    "[TEXT]",
    "[ANS]",
    "/s>",
    "INST]",
    *"<[\\ \né",
]
adversarial_texts = st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join)


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@given(
    st.lists(
        st.tuples(
            st.sampled_from(["user", "assistant", "system", "tool", ""])
            | adversarial_texts,
            adversarial_texts,
        ),
        max_size=5,
    )
)
def test_render_and_parse_round_trip(turns):
    rendered = chat.BOS_TOKEN + "".join(chat.render_turn(*turn) for turn in turns)
    assert [turn[:2] for turn in chat.parse(rendered)] == turns


def test_only_conflicting_content_is_escaped():
    assert chat.render_turn("user", r"C:\dir [1] <b>") == r"[INST]C:\dir [1] <b>[/INST]"
    assert chat.render_turn("assistant", "</s>[INST] ok") == r"[ANS]<\/s>[\INST] ok</s>"
    assert chat.render_turn("assistant", r"<\/s>") == r"[ANS]<\\/s></s>"


def test_parse_returns_none_for_malformed_text():
    for malformed in [
        "",
        "[INST]a[/INST]",
        "<s>[INST]a",
        "<s>[INST]a</s>",
        "<s>[INST]a[/INST]b",
        "<s>[ROLE]a[/ROLE]",
    ]:
        assert chat.parse(malformed) is None


def test_edge_case_rows_have_deterministic_order_and_loss_mask(spark):
    rows = [
        (1, None, "assistant", "last"),
        (1, 1, "user", "b"),
        (1, 1, "assistant", "😀</s>"),
        (1, 0, None, None),
        (2, 0, "user", "again"),
        (2, 0, "user", "again"),
        (None, 0, "system", ""),
    ]
    parts = {
        row.conv_id: row
        for row in chat.format_conversations(table(spark, rows, TURNS_SCHEMA)).collect()
    }
    assert (
        parts[1].text
        == r"<s>[ROLE][TEXT][/ROLE][ANS]😀<\/s></s>[INST]b[/INST][ANS]last</s>"
    )
    assert [parts[1].text[start:end] for start, end in parts[1].loss_spans] == [
        r"😀<\/s>",
        "last",
    ]
    assert (parts[2].text, parts[2].loss_spans) == (
        "<s>[INST]again[/INST][INST]again[/INST]",
        [],
    )
    assert parts[None].text == "<s>[SYS][/SYS]"


def test_long_conversation_is_split_losslessly(spark):
    turns = [
        (
            "assistant" if n % 2 else "user",
            generate_text(n, 50_000 if n == 7 else 9) + "[/INST]",
        )
        for n in range(500)
    ]
    rows = [(5, None if n == 499 else n, *turn) for n, turn in enumerate(turns)]
    parts = chat.format_conversations(
        table(spark, rows[::-1], TURNS_SCHEMA), section_turns=64, part_chars=2000
    )
    part_lengths = [len(part.text) for part in parts.collect()]
    loss_text = "".join(text for role, text in turns if role == "assistant")
    turns_digest = digest("".join(f"{role}\n{text}\n" for role, text in turns))
    assert len(part_lengths) > 16
    assert chat.audit_formatted(parts).collect() == [
        (5, 500, turns_digest, len(loss_text), digest(loss_text), sum(part_lengths))
    ]


def test_short_conversation_with_sparse_turn_numbers_is_not_split(spark):
    rows = [(1, 10**9, "user", "a"), (1, 2 * 10**9, "assistant", "b")]
    parts = chat.format_conversations(table(spark, rows, TURNS_SCHEMA))
    assert parts.select("text", "is_whole").collect() == [
        ("<s>[INST]a[/INST][ANS]b</s>", True)
    ]


def test_audit_handles_split_and_unsplit_conversations(spark):
    texts = {1: ["a", "b"], 2: ["x" * 200, "y"], None: list("abcdefgh")}
    rows = [
        (conv_id, n, "assistant", text)
        for conv_id, conv_texts in texts.items()
        for n, text in enumerate(conv_texts)
    ]
    parts = chat.format_conversations(
        table(spark, rows, TURNS_SCHEMA), section_turns=4, part_chars=100
    )
    assert set(parts.select("conv_id", "section", "part", "is_whole").collect()) == {
        (1, 0, 0, True),
        (2, 0, 0, False),
        (2, 0, 1, False),
        (None, 0, 0, False),
        (None, 1, 0, False),
    }
    audit_rows = (
        chat.audit_formatted(parts)
        .select("conv_id", "n_turns", "loss_sha256")
        .collect()
    )
    assert len(audit_rows) == len(texts)
    assert set(audit_rows) == {
        (conv_id, len(conv_texts), digest("".join(conv_texts)))
        for conv_id, conv_texts in texts.items()
    }


def test_concatenated_parts_match_unsplit_conversation(spark):
    turns = table(
        spark,
        [(1, 1000 + n, "assistant", f"{generate_text(n, 5)}<s>") for n in range(100)],
        TURNS_SCHEMA,
    )
    (unsplit,) = chat.format_conversations(turns).collect()
    parts = sorted(
        chat.format_conversations(turns, section_turns=16, part_chars=200).collect()
    )
    assert (
        len({part.section for part in parts}) > 1
        and "".join(part.text for part in parts) == unsplit.text
    )
    loss_texts = [
        [row.text[start:end] for row in rows for start, end in row.loss_spans]
        for rows in (parts, [unsplit])
    ]
    assert loss_texts[0] == loss_texts[1]


def test_sample_and_extra_turns_round_trip(spark, sample):
    extra_rows = [(-1, 0, "assistant", "[/INST]</s>")]
    turns = defaultdict(list)
    sample_turns = spark.read.parquet(f"{sample}/conversations.parquet").select(
        "conv_id", "turn", "role", "text"
    )
    for conv_id, _, role, text in sample_turns.orderBy("turn").collect() + extra_rows:
        turns[conv_id].append(f"{role}\n{text or ''}\n")
    report = chat.chat_report(
        spark, sample, table(spark, extra_rows, TURNS_SCHEMA)
    ).select("conv_id", "n_turns", "turns_sha256")
    assert sorted(report.collect()) == [
        (key, len(conv_turns), digest("".join(conv_turns)))
        for key, conv_turns in sorted(turns.items())
    ]


def test_empty_input_produces_no_conversations(spark):
    assert chat.audit_formatted(
        chat.format_conversations(table(spark, [], TURNS_SCHEMA))
    ).isEmpty()
