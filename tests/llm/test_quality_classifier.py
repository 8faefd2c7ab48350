"""Test boosted trees against an exhaustive split search, and the classifier on held-out data."""

from __future__ import annotations

import zlib

import numpy as np
import pytest
from pyspark.sql.functions import col, desc, lit, when

from carbonframe.llm import boosted_trees, quality_classifier, queries
from carbonframe.llm.boosted_trees import BoostingConfig
from carbonframe.llm.tables import read_documents, read_labels
from tests.comparison import assert_rows, collect_rows
from tests.llm import corpora


def make_ring_dataset(num_rows: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Generate two classes that are not linearly separable, with an uninformative third feature."""
    features = np.random.default_rng(seed).normal(size=(num_rows, 3))
    return features, (np.hypot(features[:, 0], features[:, 1]) < 1.2).astype(int)


def reference_boosting_scores(
    features: np.ndarray, labels: np.ndarray, config: BoostingConfig
) -> np.ndarray:
    """Fit boosted trees recursively, trying every raw value as a threshold, and return the scores."""
    margins = np.full(
        len(labels), np.log((labels.sum() + 1) / ((1 - labels).sum() + 1))
    )

    def leaf_weight_and_score(rows: np.ndarray) -> tuple[float, float]:
        gradient = (probabilities - labels)[rows].sum()
        weight = -gradient / (
            (probabilities * (1 - probabilities))[rows].sum() + config.l2
        )
        return weight, -gradient * weight / 2

    def grow_tree(rows: np.ndarray, depth: int) -> None:
        weight, parent_score = leaf_weight_and_score(rows)
        best_gain, best_split = config.min_gain, []
        for column in features[rows].T if depth else []:
            for threshold in np.unique(column):
                split = [rows[column <= threshold], rows[column > threshold]]
                gain = (
                    sum(leaf_weight_and_score(child_rows)[1] for child_rows in split)
                    - parent_score
                )
                if (
                    min(map(len, split)) >= config.min_leaf_rows
                    and gain > best_gain + 1e-12
                ):
                    best_gain, best_split = gain, split
        for child_rows in best_split:
            grow_tree(child_rows, depth - 1)
        if not best_split:
            margins[rows] += config.learning_rate * weight

    for _ in range(config.trees):
        probabilities = 1 / (1 + np.exp(-margins))
        grow_tree(np.arange(len(labels)), config.max_depth)
    return 1 / (1 + np.exp(-margins))


def test_histogram_splits_match_exhaustive_search():
    features, labels = make_ring_dataset(200, seed=1)
    config = BoostingConfig(trees=5, max_depth=3, min_leaf_rows=12)
    actual = boosted_trees.fit(features, labels, config).score(features)
    assert np.allclose(actual, reference_boosting_scores(features, labels, config))


def test_vectorized_scoring_matches_recursive_tree_traversal():
    model = boosted_trees.fit(
        *make_ring_dataset(3000, seed=2), BoostingConfig(trees=30)
    )
    features, labels = make_ring_dataset(2500, seed=3)
    assert np.mean((model.score(features) >= 0.5) == labels) > 0.97
    features[:3, 0] = np.nan, np.inf, model.threshold[0]

    def leaf_value(row: np.ndarray, node: int) -> float:
        if model.child[node] == node:
            return model.value[node]
        goes_right = row[model.feature[node]] > model.threshold[node]
        return leaf_value(row, model.child[node] + int(goes_right))

    margins = [
        model.bias + sum(leaf_value(row, root) for root in model.roots)
        for row in features
    ]
    assert np.allclose(model.score(features), 1 / (1 + np.exp(-np.array(margins))))


@pytest.mark.parametrize(
    "labels, share", [([], 1 / 2), ([1, 1], 3 / 4), ([0, 0, 0], 1 / 5)]
)
def test_predicts_smoothed_prior_with_fewer_than_two_classes(labels, share):
    model = boosted_trees.fit(np.zeros((len(labels), 3)), np.array(labels))
    assert np.allclose(model.score(make_ring_dataset(5, seed=4)[0]), share)


def test_features_match_hand_computed_values(spark):
    documents = corpora.create_documents_df(
        spark, [(1, "Où va, va!\n \n#12 go.\n#12 go."), (2, None)]
    )
    actual = dict(collect_rows(quality_classifier.extract_features(documents)))
    assert actual[2] == [0] * len(quality_classifier.FEATURES)
    assert dict(zip(quality_classifier.FEATURES, actual[1])) == {
        "chars": 28,
        "words": 7,
        "lines": 3,
        "word_length": 20 / 7,
        "longest_word": 3,
        "line_length": 7 / 3,
        "ink_share": 20 / 28,
        "bytes_per_char": 29 / 28,
        "capital_share": 1 / 20,
        "digit_share": 4 / 20,
        "symbol_share": 2 / 20,
        "exclamations_per_word": 1 / 7,
        "commas_per_word": 1 / 7,
        "sentences_per_word": 3 / 7,
        "short_word_share": 1,
        "distinct_word_share": 5 / 7,
        "distinct_pair_share": 6 / 7,
        "distinct_line_share": 2 / 3,
        "closed_line_share": 2 / 3,
    }


def test_low_quality_recall_and_precision_on_held_out_documents(spark, large_dir):
    scores_df = queries.quality_scores(spark, large_dir).filter("held_out")
    labelled_df = scores_df.join(read_labels(spark, large_dir), "doc_id")
    pairs = collect_rows(labelled_df.select("quality", "predicted"))
    tp, fn, fp = (pairs.count(pair) for pair in ((0, 0), (0, 1), (1, 0)))
    assert tp / (tp + fn) > 0.8, (tp, fn, fp)
    assert tp / (tp + fp) > 0.95, (tp, fn, fp)


def test_scores_ignore_held_out_labels_other_columns_and_row_order(
    spark, small_dir, tmp_path
):
    quality = col("quality")
    flipped_quality = when(quality_classifier.is_held_out(), 1 - quality).otherwise(
        quality
    )
    documents = read_documents(spark, small_dir).orderBy(desc("text"))
    modified_dir = corpora.write_folder(
        tmp_path,
        documents=documents.withColumns({"lang": lit("xx"), "source": lit("yy")}),
        labels=read_labels(spark, small_dir).withColumn("quality", flipped_quality),
    )
    expected = collect_rows(queries.quality_scores(spark, small_dir))
    assert_rows(queries.quality_scores(spark, modified_dir), expected)


def test_every_edge_case_row_gets_a_score(spark, odd_corpus):
    rows = collect_rows(queries.quality_scores(spark, odd_corpus))
    expected = [
        (doc_id, doc_id is not None and zlib.crc32(str(doc_id).encode()) % 3 == 1)
        for doc_id, _ in corpora.edge_case_rows()
    ]
    assert_rows([row[:2] for row in rows], expected)
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.5) for *_, score, predicted in rows
    )


def test_model_trained_on_capped_sample_filters_rows_and_preserves_columns(spark):
    # The spam text is synthetic test data.
    rows = [
        (doc_id, "A calm sentence." if doc_id % 4 else "BUY $$$ NOW!!!")
        for doc_id in range(1000)
    ]
    documents = corpora.create_documents_df(spark, rows).withColumn(
        "statistics", lit("extra")
    )
    labels = corpora.create_labels_df(
        spark, [(doc_id, int(doc_id % 4 > 0), 0) for doc_id in range(2000)]
    )
    features_df = quality_classifier.extract_features(documents)
    assert (
        quality_classifier.sample_training_data(features_df, labels, 60).count() == 60
    )
    model = quality_classifier.train(features_df, labels, max_training_rows=60)
    filtered_df = quality_classifier.filter_by_quality(documents, model)
    assert_rows(filtered_df, collect_rows(documents.filter("doc_id % 4 > 0")))

    untrained_model = quality_classifier.train(
        features_df, corpora.create_labels_df(spark, [])
    )
    assert quality_classifier.filter_by_quality(
        documents, untrained_model
    ).count() == len(rows)
