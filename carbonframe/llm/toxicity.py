"""Train a toxicity classifier on labelled documents and use it to score or filter a corpus."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    count_if,
    crc32,
    lit,
    octet_length,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from carbonframe.llm.columns import text_or_empty
from carbonframe.llm.subword_model import SubwordClassifier, TrainingConfig, fit
from carbonframe.operators.joins import union_by_name
from carbonframe.sources.tables import create_local_df
from carbonframe.workspace import materialize, materialize_with_metrics

THRESHOLD = 0.5
NUM_FOLDS = 5

_CLASSES = ("clean", "toxic")
# The model's arrays, flattened into one row.
_MODEL_SCHEMA = pa.schema(
    {
        "buckets": pa.list_(pa.int32()),
        "embeddings": pa.list_(pa.float32()),
        "weights": pa.list_(pa.float64()),
        "bias": pa.list_(pa.float64()),
    }
)


def is_held_out() -> Column:
    """Return whether a row is in the test set, a deterministic fifth of the non-null ids."""
    return coalesce(crc32(col("doc_id").cast("string")) % NUM_FOLDS == 0, lit(False))


def train(
    documents: DataFrame,
    labels: DataFrame,
    max_class_documents: int = 5000,
    max_class_bytes: int = 6 * 2**20,
    config: TrainingConfig = TrainingConfig(),
) -> SubwordClassifier:
    """Fit the model on a deterministic sample of the documents whose ``toxic`` label is 0 or 1.

    Each class contributes at most ``max_class_documents`` untruncated texts, totalling at most
    ``max_class_bytes``, and is reweighted to the true class proportions. Training runs in a single
    task, so only the model is sent to the driver. Text is the only feature. Null labels and labels
    without a matching document are ignored; duplicate ids count once, using the maximum label and
    text. If either input is empty, the model classifies nothing as toxic.
    """

    def fit_model(sample_table: pa.Table) -> pa.Table:
        texts, *numeric_cols = (
            sample_table.sort_by("lot").select(["text", "label", "weight"]).columns
        )
        model = fit(
            texts.combine_chunks(),
            *(column.to_numpy() for column in numeric_cols),
            config,
        )
        parameters = {name: [values.ravel()] for name, values in vars(model).items()}
        return pa.table(parameters, schema=_MODEL_SCHEMA)

    sample = sample_training_data(
        documents, labels, max_class_documents, max_class_bytes
    )
    fitted = (
        sample.groupBy()
        .applyInArrow(fit_model, from_arrow_schema(_MODEL_SCHEMA))
        .toArrow()
    )
    if not len(fitted):
        return fit(pa.array([], pa.string()), np.zeros(0), np.zeros(0), config)
    buckets, embeddings, weights, bias = (
        column[0].values.to_numpy() for column in fitted.columns
    )
    matrices = embeddings.reshape(-1, config.dimensions), weights.reshape(
        -1, len(_CLASSES)
    )
    return SubwordClassifier(buckets, *matrices, bias)


def sample_training_data(
    documents: DataFrame,
    labels: DataFrame,
    max_class_documents: int,
    max_class_bytes: int,
) -> DataFrame:
    """Return a stratified sample of ``text``, ``label`` and ``weight``, chosen by id hash ``lot``."""
    labelled, class_sizes = materialize_with_metrics(
        labels.where(col("toxic").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("toxic").cast("int").alias("label"))
        .join(documents.select("doc_id"), "doc_id", "semi"),
        **{
            name: count_if(col("label") == label) for label, name in enumerate(_CLASSES)
        },
    )
    hash_col = xxhash64("doc_id").alias("lot")
    class_dfs = (labelled.where(col("label") == label) for label in (0, 1))
    sampled = union_by_name(
        df.orderBy(hash_col).limit(max_class_documents) for df in class_dfs
    )
    texts = materialize(
        documents.select("doc_id", text_or_empty().alias("text"))
        .join(broadcast(materialize(sampled)), "doc_id")
        .groupBy(hash_col, "label")
        .agg(F.max("text").alias("text"))
    )
    text_sizes = texts.select("lot", "label", octet_length("text")).collect()
    selected_hashes, bytes_used = ([], []), Counter()
    for id_hash, label, size in sorted(text_sizes):
        if bytes_used[label] + size <= max_class_bytes:
            bytes_used[label] += size
            selected_hashes[label].append(id_hash)
    weights = [
        (id_hash, class_sizes[name] / len(class_hashes))
        for name, class_hashes in zip(_CLASSES, selected_hashes)
        for id_hash in class_hashes
    ]
    weights_df = create_local_df(
        documents.sparkSession, weights, "lot bigint, weight double"
    )
    return texts.join(broadcast(weights_df), "lot")


def score_documents(documents: DataFrame, model: SubwordClassifier) -> DataFrame:
    """Return each row's ``doc_id``, ``score`` in [0, 1], and ``predicted`` (1 if score >= 0.5).

    Texts are not truncated. Null and empty texts score the same as a text with no known subwords.
    Every row is scored independently, even if its id is null or duplicated. Other columns are
    ignored, and empty input gives empty output.
    """
    scored = documents.select("doc_id", _predict_score(model).alias("score"))
    return scored.withColumn("predicted", (col("score") >= THRESHOLD).cast("int"))


def drop_toxic(
    documents: DataFrame, model: SubwordClassifier, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the documents that score below the threshold, with all columns unchanged."""
    return documents.where(_predict_score(model) < threshold)


def _predict_score(model: SubwordClassifier) -> Column:
    compact_model = model.collapsed()

    def score(texts: pa.Array) -> pa.Array:
        return pa.array(compact_model.score(texts))

    return arrow_udf(score, "double")(text_or_empty())
