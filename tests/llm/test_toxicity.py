"""The insults in this file are synthetic test data."""

import math
import random
from collections import Counter

import pytest
from pyspark.ml.linalg import Vectors
from pyspark.sql.functions import col, when

from caretrail.llm import toxicity
from tests.llm.corpora import CONFLICTING_COLUMNS, generate_text, table

LABELS_SCHEMA = "doc_id long, toxic int"
EXAMPLES_SCHEMA = "label double, fold int, text string"


def test_extracts_expected_features():
    lexicon = ({"zorgnik": 12.0}, {"blar": 5.0})
    features = dict(
        zip(
            toxicity.FEATURES,
            toxicity.extract_features("YOU z0rgnik, sooo blarpy!", lexicon),
            strict=True,
        )
    )
    assert features == pytest.approx(
        {
            **{
                "hits_from_4": 2,
                "hits_from_6": 1,
                "hits_from_10": 1,
                "hits_from_20": 0,
            },
            **{
                "density_from_4": 0.5,
                "density_from_6": 0.25,
                "density_from_10": 0.25,
                "density_from_20": 0,
            },
            **{"strongest_evidence": 12, "evidence_density": 17 / 4},
            **{"strongest_word_evidence": 12, "word_evidence_density": 3},
            **{
                "second_person_rate": 0.25,
                "second_person_closeness": 0.5,
                "hits_near_second_person": 2,
            },
            **{
                "capital_rate": 3 / 25,
                "shouted_word_rate": 0.25,
                "punctuation_rate": 2 / 25,
                "exclamation_rate": 0.25,
            },
            **{"disguised_word_rate": 0.25, "stretched_word_rate": 0.25},
        }
    )
    assert toxicity.extract_features("", lexicon) == [0] * len(toxicity.FEATURES)


def test_lexicon_matches_reference_implementation(spark):
    rows = [
        (
            float(n % 3 == 0),
            n % 5,
            generate_text(n, 30) + f" zorg{'xyz'[n % 9 // 3]}" * (n % 3 == 0),
        )
        for n in range(150)
    ]
    rows += [(0.0, 1, "zorgx"), *((1.0, 2, "blarp") for _ in range(4))]
    expected = {}
    for held_out_fold in range(6):
        counts = [Counter(), Counter()]
        for label, fold, text in rows:
            words = set(text.split()) if fold != held_out_fold else ()
            counts[int(label)].update(
                [*words, *(f"{word[:4]}-" for word in words if len(word) >= 4)]
            )
        for term, toxic_count in counts[1].items():
            clean_count = counts[0][term]
            toxic_rate = toxic_count / (toxic_count + clean_count)
            log_likelihood_ratio = toxic_count * math.log(toxic_rate / 0.3) + (
                clean_count and clean_count * math.log((1 - toxic_rate) / 0.7)
            )
            if toxic_rate >= 0.6 and log_likelihood_ratio >= 4:
                expected[term, held_out_fold] = min(log_likelihood_ratio, 20)
        expected["grob", held_out_fold] = 20
    lexicon = toxicity.learn_lexicon(
        table(spark, rows, EXAMPLES_SCHEMA), 0.3, ["Grob"]
    ).collect()
    actual = {
        (term, fold): value
        for term, values in lexicon
        for fold, value in enumerate(values)
        if value >= 4
    }
    assert actual == pytest.approx(expected)
    assert ("blarp", 5) in actual and ("blarp", 2) not in actual


def test_large_lexicon_is_not_truncated_and_join_matches_broadcast(spark, monkeypatch):
    insults = [
        f"{prefix}q{suffix}"
        for prefix in set(generate_text(1, 300).split())
        for suffix in set(generate_text(2, 300).split())
    ]
    examples_df = table(
        spark, [(1.0, fold, " ".join(insults)) for fold in range(5)], EXAMPLES_SCHEMA
    )
    lexicon_df = toxicity.learn_lexicon(examples_df, 0.1)
    assert len(set(insults)) > 20_000 and set(insults) <= {
        row.term for row in lexicon_df.collect()
    }

    rows = [
        (5, None),
        (5, "harmless"),
        *[(5, f"you {insults[-1]} {insults[0]}s")] * 2,
        (0, insults[7]),
    ]
    texts_df = table(spark, rows, "fold int, text string").select("fold", "text")
    broadcast_rows = toxicity.with_features(texts_df, lexicon_df).collect()
    monkeypatch.setattr(toxicity, "MAX_BROADCAST_BYTES", 0)
    assert Counter(toxicity.with_features(texts_df, lexicon_df).collect()) == Counter(
        broadcast_rows
    )


def test_calibration_matches_pool_adjacent_violators(spark):
    rng = random.Random(4)
    labels = [float(rng.random() < margin / 80) for margin in range(80)]
    pools = []
    for label in labels:
        pools.append([label])
        while len(pools) > 1 and sum(pools[-2]) / len(pools[-2]) > sum(pools[-1]) / len(
            pools[-1]
        ):
            pools[-2:] = [pools[-2] + pools[-1]]
    rows = [
        (label, Vectors.dense(-margin, margin)) for margin, label in enumerate(labels)
    ]
    margins_df = spark.createDataFrame(rows, ["label", "rawPrediction"])
    scores = [
        row.score
        for row in toxicity.fit_calibration(margins_df).transform(margins_df).collect()
    ]
    assert scores == pytest.approx(
        [sum(pool) / len(pool) for pool in pools for _ in pool]
    )


def test_trained_model_classifies_unseen_and_edge_case_rows(spark):
    rows = [
        (n, generate_text(n, 40) + (" you zorgnik" if n % 4 == 0 else " you"))
        for n in range(400)
    ]
    rows += [
        (1000 + n, f"{generate_text(1000, 200)} harmless zorgnik {n}")
        for n in range(200)
    ] + [(2000, None), (None, "x")]
    labels = [(doc_id, int("zorgnik" in (text or ""))) for doc_id, text in rows] + [
        (1, None),
        (0, 0),
        (5000, 1),
    ]
    model = toxicity.train_toxicity_model(
        table(spark, rows), table(spark, labels, LABELS_SCHEMA)
    )
    assert "harmless" not in dict(model.lexicon.collect())

    clean_rows = [
        (1, generate_text(7001, 40)),
        (1, generate_text(7001, 40)),
        (2, None),
        (None, ""),
        (3, generate_text(7002, 100_000)),
    ]
    toxic_rows = [
        (4, f"{generate_text(7003, 40)} Z0RGNIK"),
        (5, f"zorgniks {generate_text(7004, 40)}"),
    ]
    toxic_rows += [(6, generate_text(7002, 100_000) + " zorgnik" * 2500)]
    docs_df = table(spark, clean_rows + toxic_rows)
    scores = [row.score for row in toxicity.score_toxicity(docs_df, model).collect()]
    assert (
        all(0 <= score <= 1 for score in scores)
        and scores[0] == scores[1]
        and scores[2] == scores[3]
    )
    assert toxicity.drop_toxic(docs_df, model).collect() == [
        (*row, *CONFLICTING_COLUMNS) for row in clean_rows
    ]
    assert toxicity.score_toxicity(table(spark, []), model).isEmpty()


@pytest.mark.parametrize(
    ("labels", "score"), [([], 0.0), ([(1, 0)], 0.0), ([(1, 1)], 1.0)]
)
def test_score_is_constant_with_fewer_than_two_classes(spark, labels, score):
    docs_df = table(spark, [(1, "text"), (2, None)])
    model = toxicity.train_toxicity_model(docs_df, table(spark, labels, LABELS_SCHEMA))
    assert [row.score for row in toxicity.score_toxicity(docs_df, model).collect()] == [
        score,
        score,
    ]


@pytest.fixture(scope="module")
def report(spark, sample):
    return toxicity.toxicity_report(spark, sample)


def test_held_out_labels_do_not_leak_into_scores(spark, sample, report, tmp_path):
    (tmp_path / "documents.parquet").symlink_to(f"{sample}/documents.parquet")
    flipped_label = when(
        toxicity.is_held_out(col("doc_id")), 1 - col("toxic")
    ).otherwise(col("toxic"))
    labels_df = spark.read.parquet(f"{sample}/labels.parquet").withColumn(
        "toxic", flipped_label
    )
    labels_df.write.parquet(str(tmp_path / "labels.parquet"))
    assert sorted(toxicity.toxicity_report(spark, str(tmp_path)).collect()) == sorted(
        report.collect()
    )


def test_held_out_recall_and_false_positive_rate_on_sample(spark, sample, report):
    labels_df = spark.read.parquet(f"{sample}/labels.parquet")
    held_out_rows = report.filter(col("held_out")).join(labels_df, "doc_id").collect()
    toxic_doc_predictions = [row.predicted for row in held_out_rows if row.toxic == 1]
    clean_doc_predictions = [row.predicted for row in held_out_rows if row.toxic == 0]
    assert sum(toxic_doc_predictions) >= 0.8 * len(toxic_doc_predictions) > 0
    assert sum(clean_doc_predictions) <= 0.03 * len(clean_doc_predictions)
