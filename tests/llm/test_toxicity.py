"""Test the toxicity classifier on held-out documents. All insults are made up for the tests."""

from __future__ import annotations

import string
import zlib
from functools import reduce
from random import Random

import numpy as np
import pyarrow as pa
from pyspark.sql.functions import col, lit, when

from carbonframe.llm import queries, subword_model, toxicity
from carbonframe.llm.tables import read_documents, read_labels
from tests.comparison import assert_rows, collect_rows
from tests.llm import corpora


def generate_examples(
    rng: Random, count: int, insults: list[str]
) -> list[tuple[str, int]]:
    def generate_example(label: int) -> tuple[str, int]:
        return (
            " ".join(
                [corpora.generate_text(rng, 40), *rng.choices(insults, k=2 * label)]
            ),
            label,
        )

    return [generate_example(int(i % 5 == 0)) for i in range(count)]


def test_model_generalizes_to_unseen_misspellings():
    rng = Random(5)
    texts, labels = zip(*generate_examples(rng, 400, ["snarkwhistler", "grumpledorf"]))
    model = subword_model.fit(pa.array(texts), np.array(labels), np.ones(len(labels)))
    misspellings = ["snarkwhistlerr", "SNARKWHISTLERS!", "grumpledorff", "ggrumpledorf"]
    texts, labels = zip(*generate_examples(rng, 200, misspellings))
    assert list(model.score(pa.array(texts)) >= 0.5) == [label == 1 for label in labels]


def reference_subword_buckets(text: str) -> list[int]:
    """Compute the hash bucket of each word and character n-gram in pure Python."""
    multiplier, hashes = 0x9E3779B97F4A7C15, []
    for word in filter(
        None, (word.lower().strip(string.punctuation) for word in text.split())
    ):
        code_points = list(map(ord, f"<{word}>"))
        ngrams = [
            code_points[i : i + n]
            for n in (3, 4, 5, 6)
            for i in range(len(code_points) - n + 1)
        ]
        hashes.append(zlib.crc32(word.encode()))
        hashes += [
            reduce(lambda acc, x: acc * multiplier + x, ngram) % 2**64
            for ngram in ngrams
        ]
    mixed_hashes = ((h ^ h >> 32) * multiplier % 2**64 for h in hashes)
    return [h >> 64 - subword_model.BUCKET_BITS for h in mixed_hashes]


def forward(model: subword_model.SubwordClassifier, text: str) -> np.ndarray:
    embeddings = dict(zip(model.buckets, model.embeddings))
    zero_vector = np.zeros(len(model.weights))
    mean_embedding = np.mean(
        [
            embeddings.get(bucket, zero_vector)
            for bucket in reference_subword_buckets(text)
        ]
        or [zero_vector],
        axis=0,
    )
    exp_logits = np.exp(mean_embedding @ model.weights + model.bias)
    return exp_logits / exp_logits.sum()


def test_all_subwords_are_trained_and_scores_match_reference_forward_pass():
    texts, labels = zip(*generate_examples(Random(7), 60, ["grumpledorf"]))
    model = subword_model.fit(pa.array(texts), np.array(labels), np.ones(len(labels)))
    assert set(model.buckets) == {
        bucket for text in texts for bucket in reference_subword_buckets(text)
    }
    assert model.embeddings.any(axis=1).all()
    eval_texts = [*texts[:6], "", "Grumpledorfs, ... ÉH 😀!", "unheard of"]
    expected = [forward(model, text)[1] for text in eval_texts]
    assert np.allclose(model.score(pa.array(eval_texts)), expected, atol=1e-6)


def test_gradients_match_finite_differences():
    texts = ["ab cd ab", "cd ef", "", "ef"]
    labels = np.array([1, 0, 0, 1])
    sample_weights = np.arange(1, 5)
    config = subword_model.TrainingConfig(dimensions=2, weight_decay=0.01)
    loss = subword_model.Loss(
        subword_model.BagOfWords.of(pa.array(texts)), labels, sample_weights, config
    )
    shapes = (len(loss.buckets), 2), (2, 2), 2
    vectors, output_weights, bias = map(
        np.random.default_rng(8).standard_normal, shapes
    )

    def compute_loss() -> float:
        embeddings = vectors * loss.scales[:, None]
        model = subword_model.SubwordClassifier(
            loss.buckets, embeddings, output_weights, bias
        )
        cross_entropy = [
            -np.log(forward(model, text)[label]) for text, label in zip(texts, labels)
        ]
        l2_penalty = (
            config.weight_decay / 2 * ((vectors**2).sum() + (output_weights**2).sum())
        )
        return np.average(cross_entropy, weights=sample_weights) + l2_penalty

    baseline_loss = compute_loss()
    for parameter, gradient in zip(
        (vectors, output_weights, bias), loss.gradients(vectors, output_weights, bias)
    ):
        for index in np.ndindex(parameter.shape):
            parameter[index] += 1e-7
            assert abs((compute_loss() - baseline_loss) / 1e-7 - gradient[index]) < 1e-5
            parameter[index] -= 1e-7


def test_model_trained_without_labels_drops_no_documents(spark):
    documents_df = corpora.create_documents_df(spark, corpora.edge_case_rows())
    model = toxicity.train(documents_df, corpora.create_labels_df(spark, []))
    assert_rows(toxicity.drop_toxic(documents_df, model), collect_rows(documents_df))


def test_fit_handles_texts_without_words():
    model = subword_model.fit(
        pa.array(["", "...", " "]), np.array([0, 1, 0]), np.ones(3)
    )
    assert all(0 < score < 0.5 for score in model.score(pa.array(["", "anything"])))


def test_held_out_recall_and_precision_meet_thresholds(spark, large_dir):
    scores_df = queries.toxicity_scores(spark, large_dir).filter("held_out")
    labelled_df = scores_df.join(read_labels(spark, large_dir), "doc_id")
    pairs = collect_rows(labelled_df.select("toxic", "predicted"))
    true_positives, false_negatives, false_positives = (
        pairs.count(pair) for pair in ((1, 1), (1, 0), (0, 1))
    )
    assert true_positives / (true_positives + false_negatives) > 0.85
    assert true_positives / (true_positives + false_positives) > 0.95


def test_held_out_labels_do_not_leak_into_scores(spark, small_dir, tmp_path):
    flipped_label = when(toxicity.is_held_out(), 1 - col("toxic")).otherwise(
        col("toxic")
    )
    modified_dir = corpora.write_folder(
        tmp_path,
        documents=read_documents(spark, small_dir).withColumn("lang", lit("xx")),
        labels=read_labels(spark, small_dir).withColumn("toxic", flipped_label),
    )
    expected = collect_rows(queries.toxicity_scores(spark, small_dir))
    assert_rows(queries.toxicity_scores(spark, modified_dir), expected)


def test_scores_all_edge_case_rows(spark, odd_corpus):
    rows = collect_rows(queries.toxicity_scores(spark, odd_corpus))
    expected = [
        (doc_id, doc_id is not None and zlib.crc32(str(doc_id).encode()) % 5 == 0)
        for doc_id, _ in corpora.edge_case_rows()
    ]
    assert_rows([row[:2] for row in rows], expected)
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.5) for *_, score, predicted in rows
    )


def test_training_sample_respects_limits_and_preserves_class_proportions(spark):
    texts, labels = zip(*generate_examples(Random(6), 100, ["grumpledorf"]))
    sample_df = toxicity.sample_training_data(
        corpora.create_documents_df(spark, enumerate(texts)),
        corpora.create_labels_df(
            spark, [(doc_id, 1, label) for doc_id, label in enumerate(labels)]
        ),
        max_class_documents=10,
        max_class_bytes=1500,
    )
    sampled_texts, sampled_labels, weights = zip(
        *collect_rows(sample_df.select("text", "label", "weight"))
    )
    bytes_per_class = np.bincount(
        sampled_labels, [len(text.encode()) for text in sampled_texts]
    )
    assert set(sampled_texts) <= set(texts)
    assert all(1000 < size <= 1500 for size in bytes_per_class)
    assert np.allclose(np.bincount(sampled_labels, weights), [80, 20])
