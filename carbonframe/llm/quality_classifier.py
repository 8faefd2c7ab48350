"""Document quality classifier using boosted trees trained on text statistics.

Spark reduces each full text to a short feature vector, so neither training nor scoring moves any
text out of the JVM. The features are vocabulary-independent, so one model serves all languages.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    arrow_udf,
    col,
    concat_ws,
    crc32,
    explode,
    get,
    length,
    lit,
    octet_length,
    pmod,
    regexp_count,
    rtrim,
    size,
    split,
    struct,
    transform,
    try_divide,
    xxhash64,
    zeroifnull,
)

from carbonframe.llm.boosted_trees import BoostingConfig, Forest, fit
from carbonframe.llm.columns import (
    WORD_PATTERN,
    bind_once,
    unused_column_names,
    text_or_empty,
    split_words,
)
from carbonframe.operators.joins import skew_join
from carbonframe.workspace import materialize_counted

THRESHOLD = 0.5
FOLDS, HELD_OUT_FOLD = 3, 1

# Regex patterns whose match counts are used in the features.
_PATTERNS = {
    "capitals": r"\p{Lu}",
    "digits": r"\p{N}",
    "symbols": r"[#$%&*+<=>@\\^_|~]",
    "exclamations": r"[!?]",
    "commas": r"[,;:]",
    "sentence_ends": r"[.!?](?!\S)",
}

# Feature name -> (numerator, denominator). A denominator of None means the raw count is used.
FEATURES = {
    "chars": ("chars", None),
    "words": ("words", None),
    "lines": ("lines", None),
    "word_length": ("word_chars", "words"),
    "longest_word": ("longest_word", None),
    "line_length": ("words", "lines"),
    "ink_share": ("word_chars", "chars"),
    "bytes_per_char": ("bytes", "chars"),
    "capital_share": ("capitals", "word_chars"),
    "digit_share": ("digits", "word_chars"),
    "symbol_share": ("symbols", "word_chars"),
    "exclamations_per_word": ("exclamations", "words"),
    "commas_per_word": ("commas", "words"),
    "sentences_per_word": ("sentence_ends", "words"),
    "short_word_share": ("short_words", "words"),
    "distinct_word_share": ("distinct_words", "words"),
    "distinct_pair_share": ("distinct_pairs", "words"),
    "distinct_line_share": ("distinct_lines", "lines"),
    "closed_line_share": ("closed_lines", "lines"),
}


def is_held_out() -> Column:
    """Flag the deterministic third of ids held out for testing. Null ids are never held out."""
    fold = crc32(col("doc_id").cast("string")) % FOLDS
    return fold.eqNullSafe(HELD_OUT_FOLD)


def extract_features(documents: DataFrame) -> DataFrame:
    """Return each row's ``doc_id`` and ``statistics``, its feature vector in ``FEATURES`` order.

    Features are computed over the full text. Null text is treated as empty, and ratios with a zero
    denominator are 0. Other columns are ignored.
    """
    return documents.select(
        "doc_id", _feature_vector(text_or_empty()).alias("statistics")
    )


def train(
    features_df: DataFrame,
    labels: DataFrame,
    max_training_rows: int = 100_000,
    boosting: BoostingConfig = BoostingConfig(),
) -> Forest:
    """Fit a forest on the rows of ``features_df`` that have a ``quality`` label of 1 or 0.

    If there are more than ``max_training_rows``, a deterministic sample of at most that size is
    used. ``statistics`` is the only model input. Null labels, null ids and unmatched labels are
    ignored, and duplicate labels resolve to the maximum. If either table is empty, the model scores
    every text 0.5.
    """
    sample = sample_training_data(features_df, labels, max_training_rows).toArrow()
    return fit(
        _to_feature_matrix(sample["statistics"].combine_chunks()),
        sample["label"].to_numpy(),
        boosting,
    )


def sample_training_data(
    features_df: DataFrame, labels: DataFrame, max_rows: int
) -> DataFrame:
    """Return ``statistics`` and ``label`` for up to ``max_rows`` rows, sampled by id hash."""
    deduplicated_labels = (
        labels.filter(col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("quality").cast("int").alias("label"))
    )
    labelled_df, row_count = materialize_counted(
        skew_join(features_df, deduplicated_labels, "doc_id")
    )
    sample_key = pmod(xxhash64("doc_id"), 2**53) / 2**53
    # Pre-filter, or every task would send up to ``max_rows`` rows to the task applying the limit.
    candidates_df = labelled_df.filter(
        sample_key < (1.1 * max_rows + 100) / max(row_count, 1)
    )
    return (
        candidates_df.orderBy(sample_key, "statistics")
        .limit(max_rows)
        .select("statistics", "label")
    )


def score_documents(features_df: DataFrame, forest: Forest) -> DataFrame:
    """Return each row's ``doc_id``, ``score`` in [0, 1] and ``predicted`` (1 if score >= 0.5).

    Produces one output row per input row, including null and duplicate ids. Identical texts get
    identical scores. Empty input returns an empty result.
    """
    scored_df = features_df.select(
        "doc_id", _predict_score(col("statistics"), forest).alias("score")
    )
    return scored_df.withColumn("predicted", (col("score") >= THRESHOLD).cast("int"))


def filter_by_quality(
    documents: DataFrame, forest: Forest, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the documents scoring at least ``threshold``, with all columns unchanged."""
    features_col = next(unused_column_names(documents))
    # The explode stops Spark from inlining the lambdas into the UDF's arguments, where they cannot run.
    features_df = documents.withColumn(
        features_col, explode(array(_feature_vector(text_or_empty())))
    )
    return features_df.filter(
        _predict_score(col(features_col), forest) >= threshold
    ).drop(features_col)


def _feature_vector(text: Column) -> Column:
    def compute_counts(parts: Column) -> Column:
        words, lines = parts["words"], parts["lines"]
        bigram_hashes = transform(
            words, lambda word, i: xxhash64(word, get(words, i + 1))
        )
        counts = {
            "chars": length(text),
            "bytes": octet_length(text),
            "words": size(words),
            "lines": size(lines),
            "word_chars": length(concat_ws("", words)),
            "longest_word": array_max(transform(words, lambda word: length(word))),
            "short_words": size(F.filter(words, lambda word: length(word) <= 3)),
            "distinct_words": size(array_distinct(words)),
            "distinct_pairs": size(array_distinct(bigram_hashes)),
            "distinct_lines": size(array_distinct(lines)),
            "closed_lines": size(
                F.filter(lines, lambda line: rtrim(line).endswith("."))
            ),
            **{
                name: regexp_count(text, lit(pattern))
                for name, pattern in _PATTERNS.items()
            },
        }
        return struct(
            *(value.cast("double").alias(name) for name, value in counts.items())
        )

    def compute_features(counts: Column) -> Column:
        values = (
            (
                try_divide(counts[numerator], counts[denominator])
                if denominator
                else counts[numerator]
            )
            for numerator, denominator in FEATURES.values()
        )
        return array(*map(zeroifnull, values))

    non_blank_lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    parts = struct(split_words(text).alias("words"), non_blank_lines.alias("lines"))
    return bind_once(bind_once(parts, compute_counts), compute_features)


def _predict_score(features: Column, forest: Forest) -> Column:
    def score_batch(vectors: pa.Array) -> pa.Array:
        return pa.array(forest.score(_to_feature_matrix(vectors)))

    return arrow_udf(score_batch, "double")(features)


def _to_feature_matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(-1, len(FEATURES))
