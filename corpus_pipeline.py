"""Clean raw documents and pack them into training sequences.

    spark-submit --conf spark.checkpoint.dir=hdfs:///scratch corpus_pipeline.py hdfs:///corpus hdfs:///pieces

The source directory contains ``documents``, ``labels`` and ``benchmark``. Each stage's output is
materialized as Parquet and read by the next stage, so upstream stages are never recomputed.
"""

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length

from caretrail.llm.corpus import staged
from caretrail.llm.decontamination import drop_contaminated
from caretrail.llm.near_duplicates import drop_near_duplicates
from caretrail.llm.packing import pack_documents
from caretrail.llm.secret_scan import redact_secrets
from caretrail.llm.toxicity import drop_toxic, is_held_out, train_toxicity_model
from caretrail.session import build_session


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the source labels.

    Rows are scored independently on their full text, with null treated as empty. Scores at the threshold count as toxic.
    Null IDs, duplicate rows and extra columns pass through. Empty input produces empty output.
    """
    training_docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").filter(
        ~is_held_out(col("doc_id"))
    )
    return drop_toxic(docs, train_toxicity_model(training_docs, labels))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each cluster of exact or near duplicates, using an inclusive similarity threshold.

    Full texts are compared; null and blank texts never count as duplicates. Null IDs are dropped, and duplicate IDs
    resolve to the lexicographically greatest text. Extra columns pass through. Empty input produces empty output.
    """
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that overlap the benchmark anywhere in their text, and rows with a null ID.

    Null and empty texts are retained, and rows sharing an ID are kept or dropped together.
    Extra columns pass through. Empty input produces empty output.
    """
    return drop_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials from each document's full text and recompute ``n_chars`` if present.

    All rows are retained, including duplicates. Null text stays null with a null length, and overlapping secrets
    are merged into one redaction. Extra columns pass through. Empty input produces empty output.
    """
    redacted = redact_secrets(docs)
    return (
        redacted.withColumn("n_chars", length("text").cast("long"))
        if "n_chars" in docs.columns
        else redacted
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return document chunks, each with its token IDs, their checksum and its position in a packed sequence.

    Null or empty text yields only the end token, and long text is split. Null IDs are dropped, and duplicate IDs
    resolve to the lexicographically greatest text. Extra columns are ignored. Empty input produces empty output.
    """
    return pack_documents(docs).withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("secrets", remove_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the source documents and return the packed chunks."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name)
    return docs


if __name__ == "__main__":
    source, target = sys.argv[1:]
    run(build_session(), source).write.parquet(target, compression="zstd")
