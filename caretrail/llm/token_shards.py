"""Store a tokenized corpus as wavelet matrices, and read, count and find tokens in them.

A wavelet matrix (Claude, Navarro and Ordóñez, 2015) keeps one bit plane per bit of a token's code.
After each plane the tokens are stably partitioned by that bit, so counting ones (rank) maps a
position in one plane to the next, and finding the n-th one (select) maps it back. The same bits
therefore serve as both the token stream and its index.

Each shard is a compressed, single-row Parquet file holding the alphabet, bit planes, rank directory,
and document ids and lengths. Spark commits the files, so task retries leave no orphaned shards.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    crc32,
    explode,
    floor,
    make_valid_utf8,
    sequence,
    shiftright,
)

from caretrail.llm.corpus import deduplicate_by_id
from caretrail.llm.tokens import END_ID, make_document_encoder
from caretrail.operators.skew import lookup_join
from caretrail.sources.workspace import new_output_path

SHARD_TOKENS = 2**22

# The rank directory has one 32-bit count for every block of this many bits.
BLOCK_BITS = 512

SHARD_SCHEMA = """shard long, n_tokens long, doc_ids array<long>, doc_tokens array<long>,
    alphabet binary, planes binary, ranks binary"""

# Planes are built and decoded in chunks of this many tokens to keep the working set in the CPU cache.
_STEP_TOKENS = 2**15
_LOW_BIT_MASKS = np.array([2**count - 1 for count in range(65)], np.uint64)


@dataclass
class WaveletMatrix:
    """The tokens of one shard. Codes are assigned by descending token frequency, so the high planes compress well."""

    size: int
    alphabet: np.ndarray  # maps code to token id
    planes: np.ndarray  # indexed by (level, block, 64-bit word)
    ranks: np.ndarray  # indexed by (level, block): number of ones before that block

    @classmethod
    def build(cls, ids: np.ndarray) -> "WaveletMatrix":
        counts = np.bincount(ids)
        alphabet = np.argsort(-counts, kind="stable")[
            : np.count_nonzero(counts)
        ].astype("<u4")
        id_to_code = np.zeros(len(counts), np.min_scalar_type(len(alphabet)))
        id_to_code[alphabet] = np.arange(len(alphabet))
        codes = id_to_code[ids]
        levels = max(len(alphabet) - 1, 1).bit_length()
        packed = np.zeros(
            (levels, (len(ids) // BLOCK_BITS + 1) * BLOCK_BITS // 8), np.uint8
        )
        for level in range(levels):
            zeros, ones = [], []
            for start in range(0, len(ids), _STEP_TOKENS):
                chunk = codes[start : start + _STEP_TOKENS]
                bits = chunk & (1 << (levels - 1 - level)) != 0
                packed[level, start // 8 : (start + len(chunk) + 7) // 8] = np.packbits(
                    bits, bitorder="little"
                )
                zeros.append(chunk.compress(~bits))
                ones.append(chunk.compress(bits))
            np.concatenate(zeros + ones, out=codes)
        planes = packed.view("<u8").reshape(levels, -1, BLOCK_BITS // 64)
        ones = np.bitwise_count(planes).sum(axis=2)
        return cls(
            len(ids), alphabet, planes, (ones.cumsum(axis=1) - ones).astype("<u4")
        )

    @classmethod
    def load(cls, shard: dict) -> "WaveletMatrix":
        n_blocks = shard["n_tokens"] // BLOCK_BITS + 1
        return cls(
            shard["n_tokens"],
            np.frombuffer(shard["alphabet"], "<u4"),
            np.frombuffer(shard["planes"], "<u8").reshape(
                -1, n_blocks, BLOCK_BITS // 64
            ),
            np.frombuffer(shard["ranks"], "<u4").reshape(-1, n_blocks),
        )

    def rank(self, level: int, positions: np.ndarray) -> np.ndarray:
        """Return the number of ones before each position in a plane."""
        blocks, offsets = np.divmod(positions, BLOCK_BITS)
        masks = _LOW_BIT_MASKS[
            np.clip(offsets[:, None] - np.arange(0, BLOCK_BITS, 64), 0, 64)
        ]
        rank_in_block = np.bitwise_count(self.planes[level, blocks] & masks).sum(
            axis=1, dtype=np.int64
        )
        return self.ranks[level, blocks] + rank_in_block

    def select(self, level: int, bit: int, ordinals: np.ndarray) -> np.ndarray:
        """Return the position in a plane of the n-th ``bit``, for each zero-based n in ``ordinals``."""
        ones = self.ranks[level].astype(np.int64)
        bit_ranks = ones if bit else np.arange(len(ones)) * BLOCK_BITS - ones
        blocks, block_indices = np.unique(
            np.searchsorted(bit_ranks, ordinals, side="right") - 1, return_inverse=True
        )
        matches = np.flatnonzero(
            np.unpackbits(self.planes[level, blocks].view(np.uint8), bitorder="little")
            == bit
        )
        first_in_block = np.searchsorted(matches, block_indices * BLOCK_BITS)
        offsets = (
            matches[first_in_block + ordinals - bit_ranks[blocks[block_indices]]]
            % BLOCK_BITS
        )
        return blocks[block_indices] * BLOCK_BITS + offsets

    def zeros(self, level: int) -> int:
        """Return the number of zeros in a plane, which is also the offset of its ones in the next plane."""
        return self.size - int(self.rank(level, np.array([self.size]))[0])

    def access(self, positions: np.ndarray) -> np.ndarray:
        """Return the token ids at the given positions."""
        codes = np.zeros(len(positions), np.int64)
        for level in range(len(self.planes)):
            ones = self.rank(level, positions)
            bits = self.rank(level, positions + 1) - ones
            codes = 2 * codes + bits
            positions = np.where(bits, self.zeros(level) + ones, positions - ones)
        return self.alphabet[codes]

    def count(self, token_id: int) -> int:
        """Return the number of occurrences of a token id."""
        start, end = self._descend(self._code_bits(token_id))
        return end - start

    def occurrences(self, token_id: int) -> np.ndarray:
        """Return all positions of a token id in ascending order."""
        bits = self._code_bits(token_id)
        positions = np.arange(*self._descend(bits))
        for level, bit in reversed(list(enumerate(bits))):
            positions = self.select(level, bit, positions - bit * self.zeros(level))
        return positions

    def decode(self) -> np.ndarray:
        """Return all token ids in order by inverting the partitions from the last plane to the first."""
        codes, restored = np.zeros(
            (2, self.size), np.min_scalar_type(len(self.alphabet))
        )
        for shift, level in enumerate(reversed(range(len(self.planes)))):
            plane = self.planes[level].view(np.uint8).ravel()
            cursors = [0, self.zeros(level)]
            codes[cursors[1] :] |= 1 << shift
            for start in range(0, self.size, _STEP_TOKENS):
                chunk = restored[start : start + _STEP_TOKENS]
                bits = np.unpackbits(
                    plane[start // 8 :], count=len(chunk), bitorder="little"
                ).view(bool)
                for bit, indices in enumerate(
                    (np.flatnonzero(~bits), np.flatnonzero(bits))
                ):
                    chunk[indices] = codes[cursors[bit] : cursors[bit] + len(indices)]
                    cursors[bit] += len(indices)
            codes, restored = restored, codes
        return self.alphabet[codes]

    def _code_bits(self, token_id: int) -> list[int]:
        """Return the bits of a token's code, most significant first, or an empty list if it is not in the shard."""
        shifts = range(len(self.planes) - 1, -1, -1)
        return [
            int(code) >> shift & 1
            for code in np.flatnonzero(self.alphabet == token_id)
            for shift in shifts
        ]

    def _descend(self, bits: list[int]) -> list[int]:
        """Return the half-open range occupied by tokens with this code after the last partition."""
        bounds = np.array([0, self.size if bits else 0])
        for level, bit in enumerate(bits):
            ones = self.rank(level, bounds)
            bounds = self.zeros(level) + ones if bit else bounds - ones
        return bounds.tolist()


def write_token_shards(
    docs: DataFrame,
    target: str,
    tokenizer_path: str | None = None,
    end_id: int = END_ID,
    shard_tokens: int = SHARD_TOKENS,
) -> None:
    """Write the token ids of all documents, each terminated by ``end_id``, in ascending ``doc_id`` order.

    ``target`` must not exist yet. A shard is flushed at the first document boundary at or after
    ``shard_tokens``, so documents are never split. Null or empty text produces only ``end_id``. Null and
    duplicate document ids are handled by ``deduplicate_by_id``, other columns are ignored, and empty
    input produces a directory with no shards.
    """
    encode = make_document_encoder(docs.sparkSession, tokenizer_path, end_id)

    def build_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The input is range-partitioned by doc_id, so prefixing the partition id keeps shard ids in corpus order.
        shard_id = TaskContext.get().partitionId() << 32
        buffered_docs, n_tokens = {}, 0
        for batch in batches:
            for doc_id, ids in zip(batch["doc_id"].to_pylist(), encode(batch["text"])):
                buffered_docs[doc_id] = ids
                n_tokens += len(ids) // 4
                if n_tokens >= shard_tokens:
                    yield _build_shard_row(shard_id, buffered_docs)
                    shard_id = shard_id + 1
                    buffered_docs = {}
                    n_tokens = 0
        if buffered_docs:
            yield _build_shard_row(shard_id, buffered_docs)

    (
        deduplicate_by_id(docs)
        .select(col("doc_id").cast("long"), make_valid_utf8("text").alias("text"))
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id")
        .mapInArrow(build_shards, SHARD_SCHEMA)
        .write.option("maxRecordsPerFile", 1)
        .parquet(target, compression="zstd")
    )


def _build_shard_row(shard_id: int, documents: dict[int, bytes]) -> pa.RecordBatch:
    matrix = WaveletMatrix.build(np.frombuffer(b"".join(documents.values()), "<u4"))
    row = {
        "shard": shard_id,
        "n_tokens": matrix.size,
        "doc_ids": list(documents),
        "doc_tokens": [len(ids) // 4 for ids in documents.values()],
        "alphabet": matrix.alphabet.tobytes(),
        "planes": matrix.planes.tobytes(),
        "ranks": matrix.ranks.tobytes(),
    }
    return pa.RecordBatch.from_pylist([row])


def _iter_shards(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[dict, WaveletMatrix]]:
    for batch in batches:
        for index in range(batch.num_rows):
            shard = batch.slice(index, 1).to_pylist()[0]
            yield shard, WaveletMatrix.load(shard)


def _compute_shard_offsets(shards: DataFrame) -> DataFrame:
    """Return ``shard``, ``n_tokens`` and ``shard_start`` (the global token offset) without reading the planes.

    The cumulative sum is computed in two stages, so the global window only sorts one row per write task.
    """
    sizes = shards.select("shard", "n_tokens", shiftright("shard", 32).alias("task"))
    tasks = sizes.groupBy("task").agg(F.sum("n_tokens").alias("tokens"))
    tasks = tasks.select(
        "task",
        (F.sum("tokens").over(Window.orderBy("task")) - col("tokens")).alias(
            "task_start"
        ),
    )
    offset_in_task = F.sum("n_tokens").over(
        Window.partitionBy("task").orderBy("shard")
    ) - col("n_tokens")
    return sizes.join(tasks, "task").select(
        "shard", "n_tokens", (col("task_start") + offset_in_task).alias("shard_start")
    )


def read_token_shards(spark: SparkSession, shard_dir: str) -> DataFrame:
    """Return each document's global ``start`` offset, ``n_tokens``, and ``ids`` as little-endian 32-bit integers."""

    def decode_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, matrix in _iter_shards(batches):
            bounds = np.cumsum([0, *shard["doc_tokens"]])
            yield pa.record_batch(
                {
                    "doc_id": shard["doc_ids"],
                    "start": shard["shard_start"] + bounds[:-1],
                    "n_tokens": shard["doc_tokens"],
                    "ids": [
                        ids.tobytes() for ids in np.split(matrix.decode(), bounds[1:-1])
                    ],
                }
            )

    shards = spark.read.schema(SHARD_SCHEMA).parquet(shard_dir)
    shards_with_offsets = lookup_join(
        shards, _compute_shard_offsets(shards).drop("n_tokens"), "shard", ["shard"]
    )
    return shards_with_offsets.mapInArrow(
        decode_shards, "doc_id long, start long, n_tokens long, ids binary"
    )


def tokens_at(positions: DataFrame, shard_dir: str) -> DataFrame:
    """Return ``position`` and ``token_id`` for each distinct position within the stored token stream."""

    def lookup_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, matrix in _iter_shards(batches):
            for chunk in np.array_split(
                np.array(shard["positions"]), len(shard["positions"]) // 2**16 + 1
            ):
                ids = matrix.access(chunk - shard["shard_start"])
                yield pa.record_batch(
                    {"position": chunk, "token_id": ids.astype(np.int64)}
                )

    shards = positions.sparkSession.read.schema(SHARD_SCHEMA).parquet(shard_dir)
    # Assign positions and shard ranges to fixed-width bins to turn the range join into an equi-join.
    first = col("shard_start")
    last = col("shard_start") + col("n_tokens") - 1
    shard_bins = _compute_shard_offsets(shards).withColumn(
        "cell",
        explode(sequence(floor(first / SHARD_TOKENS), floor(last / SHARD_TOKENS))),
    )
    positions_by_shard = (
        positions.select(
            col("position").cast("long"),
            floor(col("position") / SHARD_TOKENS).alias("cell"),
        )
        .distinct()
        .join(shard_bins, "cell")
        .filter(col("position").between(first, last))
        .groupBy("shard", "shard_start")
        .agg(collect_list("position").alias("positions"))
    )
    return shards.join(positions_by_shard, "shard").mapInArrow(
        lookup_tokens, "position long, token_id long"
    )


def count_tokens(
    spark: SparkSession, shard_dir: str, token_ids: Sequence[int]
) -> DataFrame:
    """Count the ``occurrences`` of each ``token_id`` in the stored corpus using only rank queries."""
    unique_ids = np.unique(np.array(token_ids, np.int64))

    def count_per_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, matrix in _iter_shards(batches):
            counts = np.array(
                [matrix.count(token_id) for token_id in unique_ids], np.int64
            )
            yield pa.record_batch({"token_id": unique_ids, "occurrences": counts})

    shards = spark.read.schema(SHARD_SCHEMA).parquet(shard_dir)
    shard_counts = shards.drop("doc_ids", "doc_tokens").mapInArrow(
        count_per_shard, "token_id long, occurrences long"
    )
    return shard_counts.groupBy("token_id").agg(
        F.sum("occurrences").alias("occurrences")
    )


def find_token(spark: SparkSession, shard_dir: str, token_id: int) -> DataFrame:
    """Return the ``doc_id`` and in-document ``offset`` of every occurrence of a token, using select queries."""

    def search_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, matrix in _iter_shards(batches):
            positions = matrix.occurrences(token_id)
            starts = np.cumsum([0, *shard["doc_tokens"]])
            doc_indices = np.searchsorted(starts, positions, side="right") - 1
            yield pa.record_batch(
                {
                    "doc_id": np.array(shard["doc_ids"])[doc_indices],
                    "offset": positions - starts[doc_indices],
                }
            )

    return (
        spark.read.schema(SHARD_SCHEMA)
        .parquet(shard_dir)
        .mapInArrow(search_shards, "doc_id long, offset long")
    )


def token_shard_report(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write the documents as token shards, read them back, and list each with a checksum of its token ids."""
    target = target or new_output_path(spark, "token-shards")
    write_token_shards(spark.read.parquet(f"{source}/documents.parquet"), target)
    return read_token_shards(spark, target).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )
