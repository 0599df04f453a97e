"""End-to-end tests for the corpus pipeline. The toxic term and the credential are synthetic."""

from collections import defaultdict

import numpy as np

import corpus_pipeline
from caretrail.llm.corpus import staged
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_ROWS,
    texts_by_id,
    generate_text,
    table,
    token_ids,
)

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


def write_source(
    spark, folder, texts: dict, labels: dict, benchmark_items: dict
) -> str:
    rows = [
        (doc_id, text, None, "web", text and len(text) or 0)
        for doc_id, text in texts.items()
    ]
    spark.createDataFrame(rows + rows[-1:], DOCUMENTS).write.parquet(
        f"{folder}/documents.parquet"
    )
    spark.createDataFrame(labels.items(), "doc_id long, toxic int").write.parquet(
        f"{folder}/labels.parquet"
    )
    spark.createDataFrame(
        benchmark_items.items(), "item_id long, text string"
    ).write.parquet(f"{folder}/benchmark.parquet")
    return str(folder)


def test_each_stage_consumes_previous_stage_output(spark, tmp_path, monkeypatch):
    clean = {n: generate_text(n, 60) for n in range(200)}
    toxic = {n: f"{generate_text(n, 60)} zorgnik" for n in range(200, 260)}
    edge_cases = {
        300: None,
        301: "",
        302: generate_text(302, 20_000),
        303: f"{generate_text(303, 60)} password=hunter2hunter2",
    }
    duplicate_or_contaminated = {
        400: clean[1],
        401: clean[2] + " more",
        402: f"{generate_text(402, 60)} {generate_text(999, 12)}",
    }
    labels = dict.fromkeys(clean, 0) | dict.fromkeys(range(200, 250), 1)
    source_dir = write_source(
        spark,
        tmp_path,
        clean | toxic | duplicate_or_contaminated | edge_cases,
        labels,
        {1: generate_text(999, 30)},
    )

    stage_outputs = {}
    monkeypatch.setattr(
        corpus_pipeline,
        "staged",
        lambda df, name: stage_outputs.setdefault(name, staged(df, name)),
    )
    packed = defaultdict(list)
    for chunk in corpus_pipeline.run(spark, source_dir).orderBy("start").collect():
        packed[chunk.doc_id] += np.frombuffer(chunk.ids, "<u4").tolist()

    redacted = f"{generate_text(303, 60)} password=[REDACTED]"
    assert packed == {
        doc_id: token_ids(text or "")
        for doc_id, text in (clean | edge_cases | {303: redacted}).items()
    }
    *filtered, _ = stage_outputs.values()
    assert [docs.count() for docs in filtered] == [208, 205, 204, 204]
    assert all(
        docs.dtypes == spark.read.parquet(f"{source_dir}/documents.parquet").dtypes
        for docs in filtered
    )
    assert (303, redacted, None, "web", len(redacted)) in filtered[-1].collect()


def test_stages_handle_edge_case_rows_and_conflicting_columns(spark, tmp_path):
    source_dir = write_source(
        spark, tmp_path, {1: "harmless"}, {1: 0}, {1: generate_text(999, 30)}
    )
    docs, counts = table(spark, EDGE_CASE_ROWS), []
    *filters, (_, pack) = corpus_pipeline.STAGES
    for name, stage in filters:
        docs = staged(stage(spark, docs, source_dir), name)
        rows = docs.collect()
        assert docs.columns == ["doc_id", "text", *CONFLICTING_COLUMNS] and {
            row[2:] for row in rows
        } == {CONFLICTING_COLUMNS}
        counts.append(len(rows))
    assert counts == [8, 5, 5, 5]
    lengths = dict(pack(spark, docs, source_dir).select("doc_id", "length").collect())
    assert lengths == {
        doc_id: len(token_ids(text))
        for doc_id, text in texts_by_id(EDGE_CASE_ROWS).items()
    }


def test_empty_source_produces_no_chunks(spark, tmp_path):
    assert corpus_pipeline.run(
        spark, write_source(spark, tmp_path, {}, {}, {})
    ).isEmpty()
