import random
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct

from caretrail.llm import packing
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    texts_by_id,
    generate_text,
    table,
    token_ids,
)


def test_every_placement_minimises_the_sum_of_squares():
    def sum_of_squares(fill_levels) -> int:
        return sum(
            count**2
            for count in Counter(level for level in fill_levels if level < 12).values()
        )

    rng = random.Random(5)
    packer = packing.SumOfSquaresPacker(12)
    fill_levels = {}
    for _ in range(300):
        length = rng.randint(1, 12)
        candidates = {
            window: level
            for window, level in fill_levels.items()
            if level + length <= 12
        } | {len(fill_levels): 0}
        costs = {
            window: (
                sum_of_squares((fill_levels | {window: level + length}).values()),
                -level,
            )
            for window, level in candidates.items()
        }
        window, offset = packer.place(length)
        assert costs[window] == min(costs.values())
        assert offset == candidates[window]
        fill_levels[window] = offset + length


def test_large_gaps_are_filled_from_least_full_windows():
    def make_piece(doc_id: int, length: int) -> packing.Piece:
        return packing.Piece(
            doc_id, 0, length, length, np.arange(length, dtype="<u4").tobytes()
        )

    filled_windows = packing.fill_gaps(
        [
            [make_piece(1, 1)],
            [make_piece(2, 9)],
            [make_piece(3, 5)],
            [make_piece(4, 6)],
        ],
        capacity=10,
        min_gap=2,
    )
    actual = [
        [
            (piece.doc_id, piece.start, np.frombuffer(piece.ids, "<u4").tolist())
            for piece in window
        ]
        for window in filled_windows
    ]
    assert actual == [
        [(2, 0, list(range(9)))],
        [(4, 0, list(range(6))), (1, 0, [0]), (3, 0, [0, 1, 2])],
        [(3, 3, [3, 4])],
    ]


def test_packs_every_token_exactly_once_into_contiguous_sequences(spark):
    rows = [(n, generate_text(n, n % 40)) for n in range(300)] + [
        (500, generate_text(0, 20_000)),
        *EDGE_CASE_ROWS,
    ]
    packed_df = packing.pack_documents(
        table(spark, rows), sequence_tokens=64, stream_documents=100
    )
    pieces = packed_df.collect()
    documents = defaultdict(list)
    sequences = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.start):
        assert piece.start == len(documents[piece.doc_id])
        documents[piece.doc_id] += np.frombuffer(piece.ids, "<u4").tolist()
    assert documents == {
        doc_id: token_ids(text) for doc_id, text in texts_by_id(rows).items()
    }
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert (piece.offset, piece.doc_tokens) == (
            len(sequences[piece.sequence_id]),
            len(documents[piece.doc_id]),
        )
        assert piece.length == min(64, piece.doc_tokens - piece.start)
        sequences[piece.sequence_id] += np.frombuffer(piece.ids, "<u4").tolist()
    assert max(map(len, sequences.values())) == 64

    assembled = packing.assemble_sequences(packed_df, 64, pad_id=9).collect()
    assert len(assembled) == len(sequences)
    for sequence in assembled:
        ids = sequences[sequence.sequence_id]
        padding = [] if len(ids).bit_count() == 1 else [9] * (64 - len(ids))
        assert np.frombuffer(sequence.ids, "<u4").tolist() == ids + padding

    reordered_df = packing.pack_documents(
        table(spark, rows[::-1]), sequence_tokens=64, stream_documents=100
    )
    assert (
        sorted(reordered_df.collect())
        == sorted(packed_df.coalesce(1).collect())
        == sorted(pieces)
    )


def test_empty_input_returns_no_pieces(spark):
    assert packing.pack_documents(table(spark, [])).isEmpty()


def test_packing_efficiency_on_sample(spark, sample):
    pieces_df = packing.packing_report(spark, sample)
    num_tokens, num_sequences = pieces_df.agg(
        F.sum("length"), count_distinct("sequence_id")
    ).first()
    assert num_tokens / (num_sequences * packing.SEQUENCE_TOKENS) > 0.99
