"""Toxicity scoring with gradient-boosted trees over dense features and isotonic calibration.

Term counts and features for the training sample are computed in Spark; only the lexicon and the
small feature matrix are collected to the driver. A lexicon overfits the texts it was learned from,
so to avoid target leakage the sample is split into folds and each text is featurized with the
lexicon from the other folds. The calibrator is likewise fitted on out-of-fold scores only. Scoring
is a map-only transformation.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count_if,
    desc,
    lit,
    log,
    min_by,
    pmod,
    posexplode,
    struct,
    when,
)

from epiloom.llm.boosting import BoostedTrees, IsotonicCalibrator, sigmoid
from epiloom.llm.documents import sample_distinct_keys, text_or_empty
from epiloom.llm.shingles import SimilarityConfig
from epiloom.llm.tasks import list_array, apply_batch_udf
from epiloom.llm.toxicity_features import FEATURES, TokenizedBatch, Lexicon
from epiloom.operators.ranking import top_per_group
from epiloom.operators.reuse import materialize, working_tables

# Upper limits on the number of labelled training documents and lexicon terms.
TRAINING_ROWS = 30_000
LEXICON_TERMS = 1000

FOLDS = 5

# A lexicon term's minimum document frequency in toxic texts and minimum toxic-to-clean ratio.
_MIN_DOC_FREQUENCY = 2
_MIN_TOXIC_RATIO = 8.0

# Isotonic calibration creates ties. Blending in this share of the raw probability preserves ranking.
_RAW_SHARE = 0.01


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted toxicity model. Its size is independent of the corpus size."""

    lexicon: Lexicon
    trees: BoostedTrees
    calibration: IsotonicCalibrator

    def probabilities(self, texts: pa.Array) -> pa.Array:
        """Return the probability that each text is toxic."""
        margins = self.trees.margins(TokenizedBatch(texts).features(self.lexicon))
        calibrated = self.calibration(margins)
        raw = sigmoid(margins)
        return pa.array((1 - _RAW_SHARE) * calibrated + _RAW_SHARE * raw)


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, training_rows: int = TRAINING_ROWS
) -> ToxicityModel:
    """Fit a model on at most `training_rows` labels `(doc_id, toxic)`, sampled by id hash.

    Features use only the text. Labels with a null field or no matching document are ignored, and
    conflicting labels resolve to toxic. Texts are deduplicated by id, then by near-duplicate group
    and label. Without any labels, the model scores every text close to 0.
    """
    with working_tables(docs.sparkSession):
        sample = materialize(_sample_training_data(docs, labels, training_rows))
        *fold_lexicons, lexicon = _build_fold_lexicons(sample)
        featurize = partial(_extract_features, lexicons=fold_lexicons)
        schema = "family long, fold int, toxic int, features array<double>"
        feature_table = sample.mapInArrow(featurize, schema).toArrow().sort_by("family")
    features = (
        feature_table["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(FEATURES))
    )
    targets = feature_table["toxic"].to_numpy()
    folds = feature_table["fold"].to_numpy()

    oof_margins = np.zeros(len(features))
    for holdout in (folds == fold for fold in range(FOLDS)):
        oof_margins[holdout] = BoostedTrees.fit(
            features[~holdout], targets[~holdout]
        ).margins(features[holdout])
    calibrator = (
        IsotonicCalibrator.fit(oof_margins, targets)
        if len(features)
        else IsotonicCalibrator(np.zeros(1), np.zeros(1))
    )
    return ToxicityModel(lexicon, BoostedTrees.fit(features, targets), calibrator)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, output_column: str = "score"
) -> DataFrame:
    """Add or replace `output_column` with the toxicity probability of each document's full text.

    Null text is scored as an empty string. No rows are dropped, and equal texts get equal scores.
    """
    score = apply_batch_udf(
        docs.sparkSession, model.probabilities, "double", text_or_empty()
    )
    return docs.withColumn(output_column, score)


def _sample_training_data(
    docs: DataFrame, labels: DataFrame, max_rows: int
) -> DataFrame:
    """Return a sample of at most `max_rows` rows of `(family, fold, toxic, text)`."""
    spark = docs.sparkSession
    label_agg = F.max(col("toxic").cast("boolean")).cast("int").alias("toxic")
    sampled_labels = sample_distinct_keys(
        labels.dropna(subset=["doc_id", "toxic"]), "doc_id", max_rows, label_agg
    )
    labelled = docs.select("doc_id", text_or_empty().alias("text")).join(
        broadcast(sampled_labels), "doc_id"
    )
    labelled = labelled.groupBy("doc_id", "toxic").agg(F.max("text").alias("text"))
    return (
        labelled.withColumn(
            "family",
            apply_batch_udf(spark, _hash_near_duplicate_groups, "long", "text"),
        )
        .groupBy("family", "toxic")
        .agg(min_by("text", "doc_id").alias("text"))
        .withColumn("fold", pmod("family", lit(FOLDS)).cast("int"))
    )


def _hash_near_duplicate_groups(texts: pa.Array) -> pa.Array:
    """Sum each text's two smallest shingle hashes into a key that most near-duplicates share."""
    sums = [shingles[:2].sum() for shingles in SimilarityConfig().shingle_sets(texts)]
    return pa.array(np.array(sums, np.uint64).view(np.int64))


def _build_fold_lexicons(sample: DataFrame) -> list[Lexicon]:
    """Return one out-of-fold lexicon per fold, followed by the lexicon for the full sample."""
    counts = sample.mapInArrow(
        _count_terms, "term long, fold int, toxic long, clean long"
    )

    def sum_out_of_fold(name: str, fold: int):
        return F.sum(when(col("fold") != fold, col(name)).otherwise(0)).alias(name)

    per_fold = [
        struct(sum_out_of_fold("toxic", fold), sum_out_of_fold("clean", fold))
        for fold in range(FOLDS + 1)
    ]
    class_counts = sample.agg(
        count_if(col("toxic") == 1), count_if(col("toxic") == 0)
    ).first()
    ratio = (
        col("toxic")
        / (col("clean") + 1)
        * (class_counts[1] + 1)
        / (class_counts[0] + 1)
    )
    weighted_terms = (
        counts.groupBy("term")
        .agg(array(*per_fold).alias("counts"), F.sum("toxic").alias("all_toxic"))
        .filter(col("all_toxic") >= _MIN_DOC_FREQUENCY)
        .select("term", posexplode("counts").alias("fold", "count"))
        .select("term", "fold", "count.*")
        .filter((col("toxic") >= _MIN_DOC_FREQUENCY) & (ratio >= _MIN_TOXIC_RATIO))
        # Low counts are noisy, so shrink the log-ratio for rare terms.
        .withColumn("weight", log(ratio) * F.pow(col("toxic") / (col("toxic") + 4), 2))
    )
    top_terms = top_per_group(
        weighted_terms, ["fold"], [desc("weight"), "term"], LEXICON_TERMS, "rank"
    )
    folds, terms, weights = (
        c.to_numpy() for c in top_terms.select("fold", "term", "weight").toArrow()
    )
    return [
        Lexicon(terms[folds == fold], weights[folds == fold])
        for fold in range(FOLDS + 1)
    ]


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count the toxic and clean texts that contain each term, per fold."""
    for batch in batches:
        tokenized = TokenizedBatch(batch["text"])
        for terms in tokenized.terms:
            occurrences = pa.table({"term": terms, "text": tokenized.text_of})
            occurrences = occurrences.group_by(
                ["term", "text"], use_threads=False
            ).aggregate([])
            fold, toxic = (
                batch[name].take(occurrences["text"]) for name in ("fold", "toxic")
            )
            columns = {"fold": fold, "toxic": toxic, "clean": 1 - toxic.to_numpy()}
            groups = pa.table({"term": occurrences["term"], **columns})
            groups = groups.group_by(["term", "fold"], use_threads=False)
            sums = groups.aggregate([("toxic", "sum"), ("clean", "sum")])
            yield from sums.rename_columns(["term", *columns]).to_batches()


def _extract_features(
    batches: Iterator[pa.RecordBatch], lexicons: list[Lexicon]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for fold, lexicon in enumerate(lexicons):
            fold_batch = batch.filter(batch["fold"].to_numpy() == fold)
            matrix = TokenizedBatch(fold_batch["text"]).features(lexicon)
            features = list_array(
                np.arange(len(matrix) + 1) * len(FEATURES), matrix.ravel()
            )
            yield fold_batch.select(["family", "fold", "toxic"]).append_column(
                "features", features
            )
