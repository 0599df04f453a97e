"""Score documents for toxicity with gradient-boosted trees over dense features and isotonic calibration.

The lexicon is learned from the labelled documents, so it covers whatever languages they are in.
Documents used to build it would look more toxic than unseen ones. To avoid this target leakage,
training rows are split into folds, and each row's features are computed with the out-of-fold lexicon.
"""

import re
import string
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    collect_list,
    count_if,
    crc32,
    explode,
    least,
    lit,
    log,
    make_valid_utf8,
    max_by,
    octet_length,
    sha2,
    struct,
    to_json,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from caretrail.functions.measures import total
from caretrail.llm.corpus import hash_ngrams, staged
from caretrail.operators.skew import MAX_BROADCAST_BYTES, hot_key_join

MAX_TRAINING_ROWS = 30_000
NUM_FOLDS = 5
THRESHOLD = 0.5

# A term is a word or a prefix stem. Stems pool the document counts of all matching words, so rare
# inflections share statistics. A term enters the lexicon if at least MIN_TOXIC_SHARE of its count is toxic,
# and its tier is set by the log-likelihood ratio against the corpus base rate.
STEM_LETTERS = 4
MIN_TOXIC_SHARE = 0.6
EVIDENCE_TIERS = (4.0, 6.0, 10.0, 20.0)

# Second-person pronouns and possessives in English, German, French, Spanish and Portuguese.
SECOND_PERSON_PRONOUNS = frozenset(
    ("you", "your", "yours", "yourself", "u", "ur")
    + ("du", "dich", "dir", "dein", "deine", "euch")
    + ("tu", "toi", "te", "ton", "ta", "tes", "vous", "votre")
    + ("tú", "ti", "tus", "usted", "ustedes", "vosotros")
    + ("você", "vocês", "teu", "tua")
)
NEARBY_WORDS = 5

# Trees break ties between equally good splits by feature order, so the most reliable features come first:
# strong evidence before weak, and densities before counts, which grow with text length.
FEATURES = (
    *(
        f"{measure}_from_{tier:g}"
        for measure in ("density", "hits")
        for tier in reversed(EVIDENCE_TIERS)
    ),
    "strongest_evidence",
    "evidence_density",
    "strongest_word_evidence",
    "word_evidence_density",
    "second_person_rate",
    "second_person_closeness",
    "hits_near_second_person",
    "capital_rate",
    "shouted_word_rate",
    "punctuation_rate",
    "exclamation_rate",
    "disguised_word_rate",
    "stretched_word_rate",
)

_WORD = re.compile(r"[\w@$*]+")
_REPEATED_LETTERS = re.compile(r"([^\W\d])\1\1+")
_LEETSPEAK_TABLE = str.maketrans("013457@$", "oieastas")
_CAPITALS = string.ascii_uppercase.encode()
_PUNCTUATION = string.punctuation.encode()

# Per-term memory overhead on a worker, excluding the term's characters.
_BYTES_PER_TERM = 600

# Evidence scores by word and by stem.
Lexicon = tuple[dict[str, float], dict[str, float]]


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted model. With fewer than two examples of either class, it has no trees and predicts ``toxic_share``."""

    toxic_share: float
    lexicon: DataFrame | None = None
    trees: GBTClassificationModel | None = None
    calibration: IsotonicRegressionModel | None = None


def _normalize_words(text: str) -> tuple[list[str], int, int]:
    """Return normalized lowercase words and the counts of obfuscations (st00pid) and elongations (stuuupid)."""
    lowered, n_elongated = _REPEATED_LETTERS.subn(r"\1", text.lower())
    raw_words = _WORD.findall(lowered)
    words = [
        word if word.isalpha() or word.isdigit() else word.translate(_LEETSPEAK_TABLE)
        for word in raw_words
    ]
    n_obfuscated = (
        0
        if words == raw_words and "*" not in text
        else sum(a != b or "*" in a for a, b in zip(words, raw_words))
    )
    return words, n_obfuscated, n_elongated


def extract_features(text: str, lexicon: Lexicon) -> list[float]:
    """Compute the feature values for the full text, in ``FEATURES`` order."""
    word_scores, stem_scores = lexicon
    words, n_obfuscated, n_elongated = _normalize_words(text)
    matched_scores = {
        word: max(word_scores.get(word, 0.0), stem_scores.get(word[:STEM_LETTERS], 0.0))
        for word in set(words)
        if word in word_scores or word[:STEM_LETTERS] in stem_scores
    }
    hits = (
        [pos for pos, word in enumerate(words) if word in matched_scores]
        if matched_scores
        else []
    )
    evidence = [matched_scores[words[pos]] for pos in hits]
    word_evidence = [word_scores.get(words[pos], 0.0) for pos in hits]
    counts = [
        sum(value >= tier for value in evidence) for tier in reversed(EVIDENCE_TIERS)
    ]

    pronoun_positions = [
        pos for pos, word in enumerate(words) if word in SECOND_PERSON_PRONOUNS
    ]
    closeness = n_nearby_hits = 0.0
    if hits and pronoun_positions:
        padded_positions = np.array([-np.inf, *pronoun_positions, np.inf])
        next_indices = np.searchsorted(padded_positions, hits)
        distances = np.minimum(
            padded_positions[next_indices] - hits,
            hits - padded_positions[next_indices - 1],
        )
        closeness = 1 / (1 + distances.min())
        n_nearby_hits = float(np.sum(distances <= NEARBY_WORDS))

    text_bytes = text.encode()
    n_words = max(len(words), 1)
    n_chars = max(len(text), 1)
    return [
        *(count / n_words for count in counts),
        *counts,
        max(evidence, default=0.0),
        sum(evidence) / n_words,
        max(word_evidence, default=0.0),
        sum(word_evidence) / n_words,
        len(pronoun_positions) / n_words,
        closeness,
        n_nearby_hits,
        (len(text_bytes) - len(text_bytes.translate(None, _CAPITALS))) / n_chars,
        sum(map(str.isupper, text.split())) / n_words,
        (len(text_bytes) - len(text_bytes.translate(None, _PUNCTUATION))) / n_chars,
        (text.count("!") + text.count("?")) / n_words,
        n_obfuscated / n_words,
        n_elongated / n_words,
    ]


def _extract_terms(texts: pa.Array) -> pa.Array:
    """Return each text's distinct words and their stems. Stems end in a hyphen, which words never contain."""

    def get_terms(text: str) -> list[str]:
        words = set(_normalize_words(text)[0])
        return [
            *words,
            *(f"{word[:STEM_LETTERS]}-" for word in words if len(word) >= STEM_LETTERS),
        ]

    return pa.concat_arrays(
        [pa.array([get_terms(text.as_py())], pa.list_(pa.string())) for text in texts]
    )


def _build_fold_lexicons(entries: Iterable[dict]) -> list[Lexicon]:
    lexicons = [({}, {}) for _ in range(NUM_FOLDS + 1)]
    for entry in entries:
        for lexicon, value in zip(lexicons, entry["evidence"]):
            if value >= EVIDENCE_TIERS[0]:
                lexicon[entry["term"].endswith("-")][
                    entry["term"].removesuffix("-")
                ] = value
    return lexicons


def with_features(df: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Add ``features`` computed from each row's ``text``, using the lexicon learned without its ``fold``.

    If the lexicon is too large to broadcast, the matching entries are joined to each row instead.
    """
    df = df.withColumn("text", make_valid_utf8(coalesce("text", lit(""))))
    can_broadcast = (
        lexicon.agg(total(octet_length("term") + _BYTES_PER_TERM)).first()[0]
        <= MAX_BROADCAST_BYTES
    )
    broadcast_lexicons = df.sparkSession.sparkContext.broadcast(
        _build_fold_lexicons(lexicon.collect() if can_broadcast else [])
    )

    @arrow_udf("array<double>")
    def featurize(texts: pa.Array, folds: pa.Array, entries: pa.Array) -> pa.Array:
        lexicons = (
            (
                _build_fold_lexicons(row.as_py())
                if row.is_valid
                else broadcast_lexicons.value
            )
            for row in entries
        )
        features = [
            extract_features(text.as_py(), by_fold[fold.as_py()])
            for text, fold, by_fold in zip(texts, folds, lexicons)
        ]
        return pa.array(features, pa.list_(pa.float64()))

    if can_broadcast:
        with_entries = df.withColumn(
            "entries", lit(None).cast(f"array<{lexicon.schema.simpleString()}>")
        )
    else:
        with_digest = df.withColumn("digest", sha2("text", 256))
        terms = explode(
            array_distinct(arrow_udf(_extract_terms, "array<string>")("text"))
        ).alias("term")
        text_terms = (
            with_digest.select("digest", "text")
            .dropDuplicates(["digest"])
            .select("digest", terms)
        )
        matches_by_digest = hot_key_join(
            text_terms, lexicon, "term", ["digest"]
        ).groupBy("digest")
        entries = matches_by_digest.agg(
            collect_list(struct("term", "evidence")).alias("entries")
        )
        with_entries = hot_key_join(
            with_digest, entries, "digest", [to_json(struct(*df.columns))], "left"
        )
    return with_entries.select(
        *df.columns,
        array_to_vector(featurize("text", "fold", "entries")).alias("features"),
    )


def learn_lexicon(
    examples: DataFrame, toxic_share: float, seed_words: Sequence[str] = ()
) -> DataFrame:
    """Build a lexicon of every qualifying ``term`` from rows of ``label``, ``fold`` and ``text``, with no size limit.

    The ``evidence`` array holds one out-of-fold score per fold, followed by the score over all folds.
    """

    def compute_evidence(excluded_fold: int) -> Column:
        is_included = col("fold") != excluded_fold
        n_toxic, n_clean = (
            count_if(is_included & (col("label") == label)) for label in (1, 0)
        )
        share = try_divide(n_toxic, n_toxic + n_clean)
        llr = n_toxic * log(share / toxic_share) + zeroifnull(
            n_clean * log((1 - share) / (1 - toxic_share))
        )
        # Cap at the top tier, since higher scores only reflect sample size.
        capped = least(llr, lit(EVIDENCE_TIERS[-1]))
        return when(share >= max(MIN_TOXIC_SHARE, toxic_share), capped).otherwise(0.0)

    seeds = sorted({word.lower() for word in seed_words})
    learned_terms = (
        examples.select(
            "label",
            "fold",
            explode(arrow_udf(_extract_terms, "array<string>")("text")).alias("term"),
        )
        .groupBy("term")
        .agg(array(*map(compute_evidence, range(NUM_FOLDS + 1))).alias("evidence"))
        .filter((array_max("evidence") >= EVIDENCE_TIERS[0]) & ~col("term").isin(seeds))
    )
    seed_terms = examples.sparkSession.range(1, numPartitions=1).select(
        explode(lit(seeds).cast("array<string>")),
        lit([EVIDENCE_TIERS[-1]] * (NUM_FOLDS + 1)),
    )
    return staged(learned_terms.union(seed_terms), "toxicity-lexicon")


def fit_calibration(margins: DataFrame) -> IsotonicRegressionModel:
    """Fit an isotonic regression on ``label`` that maps the trees' ``rawPrediction`` to a calibrated ``score``."""
    return IsotonicRegression(
        featuresCol="rawPrediction", featureIndex=1, predictionCol="score"
    ).fit(margins)


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_training_rows: int = MAX_TRAINING_ROWS,
    seed_words: Sequence[str] = (),
) -> ToxicityModel:
    """Train on at most ``max_training_rows`` labelled documents, sampled by a hash of their id.

    ``labels`` has ``doc_id`` and ``toxic``. Labels with a null in either are dropped, and conflicts resolve
    to toxic. Null text is treated as empty. Exact and most near duplicates are removed, so a heavily duplicated
    document cannot add its whole vocabulary to the lexicon. The lexicon always includes ``seed_words``.
    Folds are stratified by class. The first is held out for calibration, and the trees train on the rest.
    """

    @arrow_udf("array<long>")
    def compute_min_max_hashes(texts: pa.Array) -> pa.Array:
        """Return each text's minimum and maximum word 5-gram hash. Near duplicates usually share at least one."""
        sequences = (text.as_py().split() or [""] for text in texts)
        hashes = (
            hash_ngrams(words, min(len(words), 5)).view(np.int64) for words in sequences
        )
        return pa.array(
            [[text_hashes.min(), text_hashes.max()] for text_hashes in hashes],
            pa.list_(pa.int64()),
        )

    sampled_labels = (
        labels.dropna(subset=["doc_id", "toxic"])
        .groupBy("doc_id")
        .agg(F.max(col("toxic").cast("int") > 0).cast("double").alias("label"))
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_training_rows)
    )
    examples = staged(
        docs.select("doc_id", "text")
        .join(broadcast(sampled_labels), "doc_id")
        .select("label", make_valid_utf8(coalesce("text", lit(""))).alias("text"))
        .withColumn("hashes", compute_min_max_hashes("text"))
        .groupBy("label", col("hashes")[0])
        .agg(
            F.max("text").alias("text"),
            max_by(col("hashes")[1], "text").alias("family"),
        )
        .groupBy("label", "family")
        .agg(F.max("text").alias("text")),
        "toxicity-examples",
    )
    n_toxic, n_clean = examples.agg(
        *(count_if(col("label") == label) for label in (1, 0))
    ).first()
    toxic_share = n_toxic / max(n_toxic + n_clean, 1)
    if min(n_toxic, n_clean) < 2:
        return ToxicityModel(toxic_share)

    row_number = F.row_number().over(
        Window.partitionBy("label").orderBy(xxhash64("family"), "family")
    )
    folds = examples.select(
        "label", "family", ((row_number - 1) % NUM_FOLDS).alias("fold")
    )
    examples = examples.join(broadcast(folds), ["label", "family"])
    lexicon = learn_lexicon(examples, toxic_share, seed_words)
    # Boosting runs many short jobs over this small dataset, so more partitions would only add task overhead.
    featurized = staged(
        with_features(examples, lexicon).drop("text"), "toxicity-features"
    ).coalesce(2)
    classifier = GBTClassifier(
        maxIter=20, maxDepth=3, stepSize=0.2, maxBins=64, minInstancesPerNode=3, seed=1
    )
    trees = classifier.fit(featurized.filter(col("fold") != 0))
    calibration = fit_calibration(trees.transform(featurized.filter(col("fold") == 0)))
    return ToxicityModel(toxic_share, lexicon, trees, calibration)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each input row as a ``doc`` struct with its toxicity probability as ``score``.

    Only ``text`` is used, without truncation, and null text is treated as empty. Rows are scored independently:
    duplicates are kept, identical texts get the same score, and empty input gives empty output. Other columns
    are preserved in ``doc``.
    """
    df = docs.select(struct("*").alias("doc"))
    if model.trees is None:
        return df.withColumn("score", lit(float(model.toxic_share)))
    featurized = with_features(
        df.withColumns({"text": col("doc.text"), "fold": lit(NUM_FOLDS)}), model.lexicon
    )
    return model.calibration.transform(model.trees.transform(featurized)).select(
        "doc", "score"
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Filter out documents scoring at or above ``threshold``, preserving the input columns."""
    return score_toxicity(docs, model).filter(col("score") < threshold).select("doc.*")


def is_held_out(doc_id: Column) -> Column:
    """Return whether a document is in the deterministic 20% holdout set used for model evaluation."""
    return crc32(doc_id.cast("string")) % 5 == 0


def toxicity_report(spark: SparkSession, source: str) -> DataFrame:
    """Train on the labels that are not held out, and score every document."""
    docs = spark.read.parquet(f"{source}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{source}/labels.parquet")
    model = train_toxicity_model(docs, labels.filter(~is_held_out(col("doc_id"))))
    return score_toxicity(docs, model).select(
        "doc.doc_id",
        is_held_out(col("doc.doc_id")).alias("held_out"),
        "score",
        (col("score") >= THRESHOLD).cast("int").alias("predicted"),
    )
