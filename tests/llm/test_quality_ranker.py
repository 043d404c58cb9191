import random

import numpy as np
import pytest

from catalogrec.llm import quality_ranker as ranking
from catalogrec.llm import queries
from catalogrec.llm.quality_ranker import FEATURES, QualityRanker, TrainingSettings
from catalogrec.storage.scratch import materialize
from tests.llm.support import (
    collect_by_id,
    documents,
    generate_random_text,
    read_table_rows,
    add_conflicting_columns,
    write_corpus,
)
from tests.support import create_df


def create_features_df(spark, rows):
    padded = [
        (doc_id, [*values, *[0.0] * (len(FEATURES) - len(values))])
        for doc_id, values in rows
    ]
    return create_df(spark, padded, "doc_id long, features array<double>")


def test_training_recovers_weights_from_noisy_preferences(spark):
    rng = np.random.default_rng(0)
    true_weights = np.array([2.0, -1.0, 0.0])
    features = rng.normal(size=(300, 3))
    pairs = rng.integers(300, size=(12_000, 2))
    swap_mask = (
        rng.logistic(size=len(pairs))
        > (features[pairs[:, 0]] - features[pairs[:, 1]]) @ true_weights
    )
    pairs[swap_mask] = pairs[swap_mask, ::-1]
    preferences = create_df(
        spark, [*pairs.tolist(), (None, 1), (999, 1)], "winner long, loser long"
    )
    docs = create_features_df(spark, enumerate(features.tolist()))
    settings = TrainingSettings(8000, ridge=1e-6)
    ranker = ranking.train_ranker(docs, preferences, settings)
    assert ranker.weights[:3] == pytest.approx(true_weights, abs=0.12)
    assert (
        ranking.train_ranker(docs.repartition(3), preferences.repartition(5), settings)
        == ranker
    )


def test_preference_pairs_match_label_order_and_scale_linearly(spark):
    labels = {
        doc_id: random.Random(doc_id).choice([0, 1, 1, 1, 2]) for doc_id in range(600)
    }
    rows = [*labels.items(), (0, labels[0]), (None, 1), (600, None)]
    pairs = ranking.preferences_from_labels(
        create_df(spark, rows, "doc_id long, label int")
    ).collect()
    assert all(labels[winner] > labels[loser] for winner, loser in pairs)
    assert len(labels) < len(pairs) <= 4 * len(labels)


def test_drops_lowest_scoring_fraction_and_keeps_ties_at_cutoff(spark):
    logits = [1.0, 2.0, 3.0, 3.0, 3.0, 4.0, 5.0, 6.0, 7.0, 800.0, -800.0]
    docs = add_conflicting_columns(
        create_features_df(spark, enumerate([logit] for logit in logits)),
        "score",
        "kept",
    )
    ranker = QualityRanker((1.0, *[0.0] * (len(FEATURES) - 1)))
    actual = collect_by_id(
        ranking.score_documents(docs, ranker, drop_share=0.4), "kept", "score"
    )
    assert [actual[doc_id][0] for doc_id in range(11)] == [
        logit >= 3 for logit in logits
    ]
    assert (actual[10][1], actual[9][1]) == (0.0, 1.0)


def test_scores_edge_case_rows_without_preference_pairs(spark):
    long_text = generate_random_text(200_000, seed=1)
    rows = [
        (1, None),
        (2, ""),
        (3, "a b"),
        (3, "a b"),
        (None, " \n"),
        (4, long_text),
        (5, long_text + " $"),
    ]
    docs = materialize(
        ranking.add_text_features(
            add_conflicting_columns(documents(spark, rows), "features")
        )
    )
    features = collect_by_id(docs, "features")
    assert (
        features[1] == features[2] == [0.0] * len(FEATURES)
        and features[4] != features[5]
    )
    labels = create_df(spark, [(3, 1), (3, 1), (4, 1)], "doc_id long, label int")
    ranker = ranking.train_ranker(docs, ranking.preferences_from_labels(labels))
    scored = ranking.score_documents(docs, ranking.calibrate(ranker, docs, labels), 0.5)
    ((score, kept, count),) = scored.groupBy("score", "kept").count().collect()
    assert 0.9 < score < 1 and kept and count == len(rows)


def test_predicts_held_out_labels_without_leakage(spark, medium_folder, tmp_path):
    labels = read_table_rows(medium_folder, "labels")
    columns = ("held_out", "predicted", "kept", "score")
    results = collect_by_id(queries.quality_scores(spark, medium_folder), *columns)
    held_out = [
        (quality, *results[doc_id][1:3])
        for doc_id, quality, _ in labels
        if results[doc_id][0]
    ]
    assert len(held_out) > 50 and sum(
        len(set(row)) == 1 for row in held_out
    ) >= 0.96 * len(held_out)
    flipped_labels = [
        (doc_id, quality ^ results[doc_id][0], toxic)
        for doc_id, quality, toxic in labels
    ]
    docs = read_table_rows(medium_folder, "documents")
    folder = write_corpus(tmp_path, documents=docs, labels=flipped_labels)
    assert collect_by_id(queries.quality_scores(spark, folder), *columns) == results
