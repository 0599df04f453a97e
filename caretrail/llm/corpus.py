"""Shared corpus utilities: deduplication by id, n-gram hashing, span merging and staging of intermediate results."""

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    get,
    lit,
    max_by,
    pmod,
    sort_array,
    struct,
    to_json,
    xxhash64,
    zip_with,
)
from xxhash import xxh3_64_intdigest

from caretrail.sources import files
from caretrail.sources.workspace import new_output_path

SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Once a job has staged this many bytes, its large steps run in multiple passes.
MIN_BYTES_FOR_PASSES = 1024 * 1024
PASSES = 3

# An odd number with well-mixed bits: 2**64 divided by the golden ratio.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Return one row per ``doc_id``, for operators that use it as a key.

    Rows with a null id are dropped. Among rows with the same id, the one whose text sorts last is
    kept. The duplicate check reads only the id column, so the text is not shuffled when the ids are
    already unique.
    """
    docs_with_id = docs.filter(col("doc_id").isNotNull())
    if docs_with_id.groupBy("doc_id").count().filter(col("count") > 1).isEmpty():
        return docs_with_id
    rows = docs_with_id.select(struct("*").alias("row"))
    sort_key = struct(col("row.text"), to_json("row"))
    return (
        rows.groupBy("row.doc_id")
        .agg(max_by("row", sort_key).alias("row"))
        .select("row.*")
    )


def hash_ngrams(words: list[bytes] | list[str], size: int) -> np.ndarray:
    """Return a 64-bit hash of each n-gram of ``size`` words, in order; empty if there are too few words."""
    num_ngrams = max(len(words) - size + 1, 0)
    word_hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    ngram_hashes = np.zeros(num_ngrams, np.uint64)
    for offset in range(size):
        ngram_hashes += word_hashes[offset : offset + num_ngrams]
        ngram_hashes *= HASH_MULTIPLIER
    return ngram_hashes


def merge_spans(df: DataFrame, column: str) -> DataFrame:
    """Merge overlapping or adjacent (``start``, ``end``) spans in an array column, sorted by start.

    With starts and ends sorted separately, a merged span ends wherever the next start exceeds the current end.
    """
    starts = col("span_starts")
    ends = col("span_ends")
    run_starts = F.filter(
        starts, lambda start, i: coalesce(start > get(ends, i - 1), lit(True))
    )
    run_ends = F.filter(
        ends, lambda end, i: coalesce(get(starts, i + 1) > end, lit(True))
    )
    merged = zip_with(
        run_starts,
        run_ends,
        lambda start, end: struct(start.alias("start"), end.alias("end")),
    )
    return (
        df.withColumn("span_starts", sort_array(col(column)["start"]))
        .withColumn("span_ends", sort_array(col(column)["end"]))
        .withColumn(column, merged)
        .drop("span_starts", "span_ends")
    )


def staged(df: DataFrame, step_name: str) -> DataFrame:
    """Checkpoint a DataFrame as Parquet in the shared folder and clean up its shuffle files.

    Later steps read the written table, so losing an executor recomputes at most one step, and the
    scratch disk holds the shuffle files of one step rather than those of the whole job.
    """
    folder = new_output_path(df.sparkSession, step_name)
    _write_staged(df, folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


class StagingArea:
    """Manages a job's temporary staged results. Only deletes folders that it created."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folders: list[tuple[str, str]] = []

    def staged(self, df: DataFrame, step_name: str) -> DataFrame:
        """Stage a DataFrame like the module-level ``staged``, tracking its folder for ``discard``."""
        folder = self._new_folder(step_name)
        _write_staged(df, folder)
        return self._spark.read.schema(df.schema).parquet(folder)

    def staged_by(
        self,
        key: str,
        step_name: str,
        step: Callable[..., DataFrame],
        *tables: DataFrame
    ) -> DataFrame:
        """Stage ``step(*tables)`` one hash bucket of ``key`` at a time.

        ``step`` must process each key independently. The disk holds the shuffle files of only one bucket at a time.
        """
        staged_bytes = sum(
            files.size_in_bytes(self._spark, folder) for _, folder in self._folders
        )
        passes = PASSES if staged_bytes >= MIN_BYTES_FOR_PASSES else 1
        folder = self._new_folder(step_name)
        for bucket in range(passes):
            df = step(
                *(
                    table.filter(pmod(xxhash64(key), lit(passes)) == bucket)
                    for table in tables
                )
            )
            _write_staged(df, folder)
        return self._spark.read.schema(df.schema).parquet(folder)

    def discard(self, *step_names: str) -> None:
        """Delete the staged results of the named steps, or of all steps by default. Do not read them afterwards."""
        for entry in [
            entry for entry in self._folders if not step_names or entry[0] in step_names
        ]:
            files.remove(self._spark, entry[1])
            self._folders.remove(entry)

    def _new_folder(self, step_name: str) -> str:
        folder = new_output_path(self._spark, step_name)
        self._folders.append((step_name, folder))
        return folder


def _write_staged(df: DataFrame, folder: str) -> None:
    spark = df.sparkSession
    previous_setting = spark.conf.get(SHUFFLE_CLEANUP_CONF)
    spark.conf.set(SHUFFLE_CLEANUP_CONF, "true")
    try:
        df.write.parquet(folder, mode="append", compression="zstd")
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_CONF, previous_setting)
