"""Pack tokenized documents into training sequences using sum-of-squares bin packing.

The algorithm (Csirik et al., "On the Sum-of-Squares Algorithm for Bin Packing", 2006) counts the open
bins at each fill level and places each document so as to minimize the sum of the squared counts.
This keeps gaps of every size available, so later documents tend to fill a bin exactly. Full bins
are emitted immediately, and only open bins stay in memory. At the end of a stream there are no more
documents to place, so large gaps are filled with pieces from the emptiest bins.
"""

import math
from collections import defaultdict, deque
from collections.abc import Iterable, Iterator
from itertools import batched, groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    col,
    collect_list,
    concat,
    crc32,
    lit,
    make_valid_utf8,
    pmod,
    repeat,
    sort_array,
    struct,
    unhex,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from caretrail.llm.corpus import deduplicate_by_id
from caretrail.llm.tokens import END_ID, make_document_encoder

SEQUENCE_TOKENS = 2048

# Documents are hash-partitioned into streams of about this size, and each stream is packed by one task.
STREAM_DOCUMENTS = 8192

# Minimum gap worth splitting a document to fill at the end of a stream.
MIN_GAP_TOKENS = 64

_PIECES_SCHEMA = pa.schema(
    dict.fromkeys(
        ("doc_id", "start", "length", "doc_tokens", "sequence_id", "offset"), pa.int64()
    )
    | {"ids": pa.binary()}
)
_PIECES_PER_BATCH = 1024


class Piece(NamedTuple):
    """A contiguous span of token ids from one document."""

    doc_id: int
    start: int
    length: int
    doc_tokens: int
    ids: bytes

    def part(self, offset: int, length: int) -> "Piece":
        token_bytes = self.ids[4 * offset : 4 * (offset + length)]
        return self._replace(
            start=self.start + offset, length=len(token_bytes) // 4, ids=token_bytes
        )


class SumOfSquaresPacker:
    """Online bin packer that assigns pieces to numbered bins of ``capacity`` tokens."""

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.counts = np.zeros(
            capacity + 1, np.int64
        )  # open bins per fill level; always 0 for empty and full
        self.open_windows = defaultdict(list)
        self.opened = 0

    def place(self, length: int) -> tuple[int, int]:
        """Assign a piece of ``length`` tokens to a bin and return the bin id and the offset within it."""
        level = self._best_level(length)
        if level:
            bin_id = self.open_windows[level].pop()
            self.counts[level] -= 1
        else:
            bin_id, self.opened = self.opened, self.opened + 1
        if level + length < self.capacity:
            self.open_windows[level + length].append(bin_id)
            self.counts[level + length] += 1
        return bin_id, level

    def _best_level(self, length: int) -> int:
        """Return the fill level that minimizes the sum of squares, preferring the fullest on ties.

        Removing a bin from a level with n bins changes the sum by 1 - 2n; adding one changes it by 2n + 1.
        """
        source_counts = self.counts[: self.capacity - length + 1]
        target_counts = self.counts[length:]
        delta = np.where(
            source_counts > 0, 2 * (target_counts - source_counts) + 2, np.inf
        )
        delta[0] = 2 * target_counts[0] + 1  # a new bin has no source level
        delta[-1] -= 1  # a full bin has no target level
        return len(delta) - 1 - int(delta[::-1].argmin())


def fill_gaps(
    bins: Iterable[list[Piece]], capacity: int, min_gap: int
) -> Iterator[list[Piece]]:
    """Fill gaps of at least ``min_gap`` tokens, fullest bin first, with pieces from the emptiest bins."""
    pending_bins = deque(
        sorted(bins, key=lambda pieces: -sum(piece.length for piece in pieces))
    )
    while pending_bins:
        current_bin = pending_bins.popleft()
        gap = capacity - sum(piece.length for piece in current_bin)
        while pending_bins and gap >= max(min_gap, 1):
            piece = pending_bins[-1].pop()
            current_bin.append(piece.part(0, gap))
            if piece.length > gap:
                pending_bins[-1].append(piece.part(gap, piece.length - gap))
            elif not pending_bins[-1]:
                pending_bins.pop()
            gap -= current_bin[-1].length
        yield current_bin


def pack_documents(
    docs: DataFrame,
    sequence_tokens: int = SEQUENCE_TOKENS,
    tokenizer_path: str | None = None,
    end_id: int = END_ID,
    stream_documents: int = STREAM_DOCUMENTS,
    min_gap: int = MIN_GAP_TOKENS,
) -> DataFrame:
    """Pack documents into sequences of at most ``sequence_tokens`` and return one row per document piece.

    ``start`` and ``length`` locate the piece within its document's ``doc_tokens`` token ids, which end in
    ``end_id``. ``sequence_id`` and ``offset`` locate it in its sequence, which is contiguous from 0.
    ``ids`` holds its tokens as little-endian 32-bit integers. A document longer than a sequence is split into
    full sequences and a remainder. A few more are split to fill gaps at the end of a stream, unless
    ``min_gap`` is the full sequence length. Sequence ids are unique but not consecutive.

    Null or empty text encodes to just ``end_id``. Null and duplicate document ids are handled by
    ``deduplicate_by_id``, other columns are ignored, and empty input produces no rows. Streams, their order
    and sequence ids derive from the document ids, so the result is independent of partitioning and retries.
    """
    encode = make_document_encoder(docs.sparkSession, tokenizer_path, end_id)

    def tokenize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[int, Piece]]:
        for batch in batches:
            stream_ids = batch["stream"].to_pylist()
            doc_ids = batch["doc_id"].to_pylist()
            for stream_id, doc_id, token_bytes in zip(
                stream_ids, doc_ids, encode(batch["text"])
            ):
                yield stream_id, Piece(
                    doc_id, 0, len(token_bytes) // 4, len(token_bytes) // 4, token_bytes
                )

    def pack_stream(documents: Iterator[Piece]) -> Iterator[list[Piece]]:
        packer = SumOfSquaresPacker(sequence_tokens)
        open_bins = defaultdict(list)
        for document in documents:
            for start in range(0, document.length, sequence_tokens):
                piece = document.part(start, sequence_tokens)
                bin_id, offset = packer.place(piece.length)
                open_bins[bin_id].append(piece)
                if offset + piece.length == sequence_tokens:
                    yield open_bins.pop(bin_id)
        yield from fill_gaps(open_bins.values(), sequence_tokens, min_gap)

    def generate_piece_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for stream_id, group in groupby(tokenize_batches(batches), itemgetter(0)):
            for sequence_id, pieces in enumerate(
                pack_stream(map(itemgetter(1), group)), stream_id << 32
            ):
                offset = 0
                for doc_id, start, length, doc_tokens, token_bytes in pieces:
                    yield doc_id, start, length, doc_tokens, sequence_id, offset, token_bytes
                    offset += length

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batched(generate_piece_rows(batches), _PIECES_PER_BATCH):
            yield pa.record_batch(list(zip(*rows)), _PIECES_SCHEMA)

    texts = deduplicate_by_id(docs).select(
        col("doc_id").cast("long"), make_valid_utf8("text").alias("text")
    )
    num_streams = max(1, math.ceil(texts.count() / stream_documents))
    partitioned_docs = texts.withColumn(
        "stream", pmod(F.hash("doc_id"), lit(num_streams))
    ).repartitionById(num_streams, "stream")
    sorted_docs = partitioned_docs.sortWithinPartitions(
        "stream", xxhash64("doc_id"), "doc_id"
    )
    return sorted_docs.mapInArrow(pack_partition, from_arrow_schema(_PIECES_SCHEMA))


def assemble_sequences(
    pieces: DataFrame, sequence_tokens: int = SEQUENCE_TOKENS, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence with its ``ids``, ``n_tokens`` before padding, ``doc_ids`` and ``offsets``.

    A sequence is padded to ``sequence_tokens`` unless its length is a power of two, which can be batched as is.
    """
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("pieces"),
    )
    token_bytes = aggregate("pieces.ids", lit(b""), lambda acc, x: concat(acc, x))
    pad_length = when(bit_count("n_tokens") == 1, 0).otherwise(
        sequence_tokens - col("n_tokens")
    )
    pad_bytes = unhex(
        repeat(lit(pad_id.to_bytes(4, "little").hex()), pad_length.cast("int"))
    )
    return sequences.select(
        "sequence_id",
        "n_tokens",
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.offset").alias("offsets"),
        concat(token_bytes, pad_bytes).alias("ids"),
    )


def piece_manifest(pieces: DataFrame) -> DataFrame:
    """Return the placement of each piece, with a CRC32 checksum in place of its token ids."""
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def packing_report(spark: SparkSession, source: str) -> DataFrame:
    """Pack all documents and return the piece manifest."""
    return piece_manifest(
        pack_documents(spark.read.parquet(f"{source}/documents.parquet"))
    )
