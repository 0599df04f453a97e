import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from caretrail.llm import token_shards
from caretrail.llm.token_shards import WaveletMatrix
from caretrail.llm.tokens import make_document_encoder
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    texts_by_id,
    generate_text,
    table,
    token_ids,
    tokenizer,
)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoder_matches_full_text_tokenization(spark, name):
    encode = make_document_encoder(
        spark, os.path.join(os.environ["TOKENIZER_DIR"], name), end_id=7
    )
    parts = [
        "The",
        "İ",
        "J\u030c",
        "\u0301",
        "ΟΔΟΣ",
        "É",
        "ß",
        "'s",
        "'LL",
        ".",
        ",",
        '"',
        "42",
        "<|endoftext|>",
    ]
    parts += [
        "<|ENDOFTEXT|>",
        " ",
        " ",
        " ",
        "\n",
        "\x0b",
        "\x1c",
        "\x85",
        "\xa0",
        "\u2028",
        "\x00",
        "😀",
        "漢",
    ]
    rng = random.Random(4)
    latin1_text = " ".join(f"{chr(code)}a{chr(code)}." for code in range(256))
    texts = [
        "",
        None,
        latin1_text,
        *("".join(rng.choices(parts, k=25)) for _ in range(2000)),
    ]
    expected = [
        tokenizer(name).encode(text or "", add_special_tokens=False).ids + [7]
        for text in texts
    ]
    for batch_size in (0, 1, 50, len(texts)):
        encoded = encode(pa.array(texts[:batch_size], pa.string()))
        assert [np.frombuffer(ids, "<u4").tolist() for ids in encoded] == expected[
            :batch_size
        ]


@pytest.mark.parametrize(
    ("size", "alphabet"),
    [(1, 1), (511, 2), (512, 3), (513, 256), (5000, 300), (200_000, 90_000)],
)
def test_wavelet_matrix_queries_match_numpy(size, alphabet):
    ids = np.random.default_rng(size).integers(alphabet, size=size).astype("<u4") * 3
    matrix = WaveletMatrix.build(ids)
    assert np.array_equal(matrix.decode(), ids)
    assert np.array_equal(matrix.access(np.arange(size)[-5000:]), ids[-5000:])
    for token_id in [*ids[:10], ids[-1], 1, 10**6]:
        assert matrix.count(token_id) == np.sum(ids == token_id)
        assert np.array_equal(
            matrix.occurrences(token_id), np.flatnonzero(ids == token_id)
        )


def test_shards_round_trip_and_support_index_lookups(spark, tmp_path, many_partitions):
    rows = [(3 * n - 50, generate_text(n, n)) for n in range(60, 0, -1)] + [
        (8, generate_text(0, 30_000)),
        *EDGE_CASE_ROWS,
    ]
    expected = {doc_id: token_ids(text) for doc_id, text in texts_by_id(rows).items()}
    token_stream = [token_id for ids in expected.values() for token_id in ids]
    shard_dir = str(tmp_path / "shards")
    token_shards.write_token_shards(table(spark, rows), shard_dir, shard_tokens=300)
    assert (
        len(list((tmp_path / "shards").glob("*.parquet")))
        == spark.read.parquet(shard_dir).count()
        > 8
    )

    actual_rows = sorted(token_shards.read_token_shards(spark, shard_dir).collect())
    assert [
        (row.doc_id, np.frombuffer(row.ids, "<u4").tolist()) for row in actual_rows
    ] == list(expected.items())
    assert [row.start for row in actual_rows] == np.cumsum(
        [0, *map(len, expected.values())]
    )[:-1].tolist()

    valid_positions = [0, 0, 299, 300, 4321, len(token_stream) - 1]
    positions_df = spark.createDataFrame(
        [(pos,) for pos in [*valid_positions, -1, len(token_stream), None]],
        "position long",
    )
    assert sorted(token_shards.tokens_at(positions_df, shard_dir).collect()) == sorted(
        {(pos, token_stream[pos]) for pos in valid_positions}
    )
    token_counts = token_shards.count_tokens(
        spark, shard_dir, [1, token_stream[9], 10**6]
    ).collect()
    assert dict(token_counts) == {
        1: len(expected),
        token_stream[9]: token_stream.count(token_stream[9]),
        10**6: 0,
    }
    occurrences = [
        (doc_id, pos)
        for doc_id, ids in expected.items()
        for pos, token_id in enumerate(ids)
        if token_id == token_stream[9]
    ]
    assert (
        sorted(token_shards.find_token(spark, shard_dir, token_stream[9]).collect())
        == occurrences
    )


def test_empty_input_produces_empty_corpus(spark, tmp_path):
    token_shards.write_token_shards(table(spark, []), str(tmp_path / "shards"))
    assert token_shards.read_token_shards(spark, str(tmp_path / "shards")).isEmpty()


def test_report_matches_tokenizer_on_sample(spark, sample):
    texts = texts_by_id(
        spark.read.parquet(f"{sample}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    start, expected = 0, []
    for doc_id, text in texts.items():
        ids = np.array(token_ids(text), "<u4")
        expected.append((doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert sorted(token_shards.token_shard_report(spark, sample).collect()) == expected
