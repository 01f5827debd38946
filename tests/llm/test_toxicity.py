"""Tests for toxicity scoring. All abusive sentences are synthetic."""

import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from epiloom.llm import queries
from epiloom.llm.boosting import BoostedTrees, IsotonicCalibrator
from epiloom.llm.toxicity import fit_toxicity, score_toxicity
from epiloom.llm.toxicity_features import FEATURES, TokenizedBatch, Lexicon
from tests.comparing import bag
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    read_rows,
    make_arrow_table,
)

LABELS_SCHEMA = pa.schema({"doc_id": pa.int64(), "toxic": pa.int32()})


def features(*texts: str) -> list[dict[str, float]]:
    rows = TokenizedBatch(pa.array(texts)).features(
        Lexicon(np.zeros(0, int), np.zeros(0))
    )
    return [dict(zip(FEATURES, row)) for row in rows]


def test_features_detect_targeted_insults_obfuscation_and_shouting():
    targeted, untargeted, obfuscated, shouted = features(
        "you are an idiot", "idiot", "1d10t 100", "NOOO!"
    )
    assert targeted["aimed_share"] > 0 == untargeted["aimed_share"]
    assert obfuscated["insult_peak"] == 1
    assert obfuscated["disguised_density"] == obfuscated["disguised_abuse_density"] > 0
    assert (shouted["capital_rate"], shouted["exclamation_rate"]) == (0.8, 0.2)
    assert shouted["stretched_rate"] == 0.2


def test_features_are_independent_of_other_texts_in_batch():
    texts = ["aa", "a", "aaa", "you", "moron", "", *EDGE_CASE_TEXTS[1:]]
    assert features(*texts) == [features(text)[0] for text in texts]


def test_boosted_trees_learn_feature_interaction():
    samples = np.random.default_rng(1).uniform(size=(3000, 4))
    labels = ((samples[:, 0] > 0.3) != (samples[:, 2] > 0.6)).astype(int)
    margins = BoostedTrees.fit(samples[:2000], labels[:2000]).margins(samples[2000:])
    assert ((margins > 0) == labels[2000:]).mean() > 0.97


def test_isotonic_calibration_pools_adjacent_violators():
    calibrator = IsotonicCalibrator.fit(
        np.array([1.0, 2, 3, 4, 4, 5]), np.array([0, 1, 0, 0, 1, 1])
    )
    assert calibrator(np.array([0, 1.5, 2, 4, 9])) == pytest.approx(
        [0, 0.25, 0.5, 0.5, 1]
    )


def test_learns_new_toxic_terms_and_scores_edge_case_rows(spark):
    def make_text(seed: int) -> str:
        return f"{generate_text(30, seed)} {'zorgblat ' * (seed % 4 == 0)}{generate_text(30, -seed - 1)}"

    labels = [
        *((n, int(n % 4 == 0)) for n in range(200)),
        (0, 1),
        (1, None),
        (None, 1),
        (999, 1),
    ]
    edge_cases = [
        *enumerate([*EDGE_CASE_TEXTS, generate_text(50_000, 1)], 300),
        (None, make_text(400)),
        (None, make_text(400)),
    ]
    docs = documents(
        spark, [*((n, make_text(n)) for n in range(240)), *edge_cases], "score", "toxic"
    )
    model = fit_toxicity(
        docs,
        spark.createDataFrame(make_arrow_table(labels, LABELS_SCHEMA)),
        training_rows=150,
    )
    scored = score_toxicity(docs, model).collect()
    assert len(scored) == 240 + len(edge_cases)
    for row in scored:
        assert 0 <= row.score <= 1 and (row.score >= 0.5) == (
            "zorgblat" in (row.text or "")
        )


def test_held_out_auc_and_f1_exceed_thresholds(spark, tables):
    labels = {
        row["doc_id"]: row["toxic"] for row in read_rows(tables / "sf0.1", "labels")
    }
    scored = queries.toxicity_scores(spark, str(tables / "sf0.1")).toPandas()
    holdout = scored[scored.held_out & scored.doc_id.isin(labels)]
    is_toxic = holdout.doc_id.map(labels).to_numpy() == 1
    scores = holdout.score.to_numpy()
    assert np.greater.outer(scores[is_toxic], scores[~is_toxic]).mean() > 0.97
    assert (
        2
        * holdout.predicted[is_toxic].sum()
        / (holdout.predicted.sum() + is_toxic.sum())
        > 0.9
    )


def test_held_out_labels_do_not_leak_into_scores(spark, corpus_dir, tmp_path):
    def is_held_out(doc_id: int) -> bool:
        return zlib.crc32(str(doc_id).encode()) % 5 == 0

    labels = read_rows(corpus_dir, "labels")
    flipped_labels = [
        (row["doc_id"], row["toxic"] ^ is_held_out(row["doc_id"])) for row in labels
    ]
    pq.write_table(
        make_arrow_table(flipped_labels, LABELS_SCHEMA), tmp_path / "labels.parquet"
    )
    pq.write_table(
        pq.read_table(f"{corpus_dir}/documents.parquet"), tmp_path / "documents.parquet"
    )
    scored = bag(queries.toxicity_scores(spark, corpus_dir))
    assert scored == bag(queries.toxicity_scores(spark, str(tmp_path)))
    assert all(held_out == is_held_out(doc_id) for doc_id, held_out, *_ in scored)
