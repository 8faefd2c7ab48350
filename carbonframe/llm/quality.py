"""Rule-based quality filtering with per-stratum cutoffs certified to bound false rejections."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    col,
    collect_list,
    concat_ws,
    expr,
    get,
    greatest,
    inline,
    least,
    length,
    lit,
    map_from_entries,
    regexp_count,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from carbonframe.llm.columns import WORD_PATTERN, bind_once, text_or_empty, split_words
from carbonframe.llm.risk_control import compute_certified_cutoffs, quantize_signal
from carbonframe.workspace import broadcast_if_small, materialize

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
WINDOW_WORDS = 5
SYMBOL_PATTERN = "[#*$%&|<>]"

REPORTED_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


@dataclass(frozen=True)
class QualityRule:
    """A quality heuristic that scores documents from 0 (best) to 1 (worst).

    ``signal`` is a SQL expression over the columns returned by :func:`compute_text_metrics`.
    """

    name: str
    signal: str
    # The false rejection budget is split across rules in proportion to their weights.
    weight: float = 1.0


RULES = (
    QualityRule("symbols", "try_divide(n_symbols, word_chars)", weight=6),
    QualityRule("capitals", "try_divide(n_capitals, word_chars)", weight=2),
    QualityRule("duplicate_lines", "try_divide(n_dup_lines, n_lines)"),
    QualityRule("long_words", "1 - try_divide(n_words, word_chars)"),
)


def evaluate_quality(
    documents: DataFrame,
    labels: DataFrame,
    stratum: str = "lang",
    rules: Sequence[QualityRule] = RULES,
    max_false_rejection: float = 0.05,
    confidence: float = 0.95,
) -> DataFrame:
    """Return each document's metrics, ``base_failed``, ``kept``, ``stratum`` and ``failed_rules``.

    Very short or repetitive texts always fail. ``labels`` assigns a ``quality`` of 1 (good) or 0 to
    a random sample of the documents. With probability ``confidence``, the rules reject at most
    ``max_false_rejection`` of the remaining good documents in all strata simultaneously. A rule
    with too few labels to be certified in a stratum rejects nothing in that stratum.

    Null texts are treated as empty and fail. Null stratum values form their own stratum. Null
    labels are ignored, and the highest label is used when a document has several. Each input row
    produces one output row, regardless of its id or length, and other columns are ignored. Empty
    input produces empty output. Without labels, no rule is certified.
    """
    metrics_df = materialize(compute_text_metrics(documents, stratum))
    cutoffs_df = calibrate_cutoffs(
        metrics_df, labels, rules, max_false_rejection, confidence
    )
    return apply_cutoffs(metrics_df, cutoffs_df, rules)


def compute_text_metrics(documents: DataFrame, stratum: str = "lang") -> DataFrame:
    """Count the words, symbols, capitals, lines and repetitions in each document's full text."""
    text = text_or_empty()
    tokenized_df = documents.select(
        "doc_id",
        col(stratum).alias("stratum"),
        split_words(text).alias("words"),
        F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)).alias(
            "lines"
        ),
        regexp_count(text, lit(SYMBOL_PATTERN)).alias("n_symbols"),
        regexp_count(text, lit(r"\p{Lu}")).alias("n_capitals"),
    )
    counts = {
        "n_words": size("words"),
        "word_chars": length(concat_ws("", "words")),
        "n_symbols": col("n_symbols"),
        "n_capitals": col("n_capitals"),
        "n_lines": size("lines"),
        "n_dup_lines": size("lines") - size(array_distinct("lines")),
        "n_repeat_words": _count_repeated_words(col("words")),
    }
    is_repetitive = 100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * col("n_words")
    return tokenized_df.select(
        "doc_id",
        "stratum",
        *(count.cast("bigint").alias(name) for name, count in counts.items()),
    ).withColumn("base_failed", (col("n_words") < MIN_WORDS) | is_repetitive)


def calibrate_cutoffs(
    metrics_df: DataFrame,
    labels: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    max_false_rejection: float = 0.05,
    confidence: float = 0.95,
) -> DataFrame:
    """Return certified cutoffs per stratum and rule, in thousandths, with supporting statistics."""
    if not 0 < max_false_rejection < 1:
        raise ValueError("max_false_rejection must lie between 0 and 1")
    doc_labels_df = (
        labels.filter(col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg((F.max("quality") == 1).alias("is_good"))
    )
    risk_per_weight = max_false_rejection / sum(rule.weight for rule in rules)
    rule_signals = [
        struct(
            lit(rule.name).alias("rule"),
            lit(rule.weight * risk_per_weight).alias("risk"),
            quantize_signal(expr(rule.signal)).alias("step"),
        )
        for rule in rules
    ]
    holdout_df = metrics_df.filter(~col("base_failed")).join(doc_labels_df, "doc_id")
    return compute_certified_cutoffs(
        holdout_df.select("stratum", "is_good", inline(array(*rule_signals))),
        confidence,
    )


def apply_cutoffs(
    metrics_df: DataFrame, cutoffs_df: DataFrame, rules: Sequence[QualityRule] = RULES
) -> DataFrame:
    """Evaluate document metrics against cutoffs, which may come from an earlier run."""
    stratum_cutoffs_df = cutoffs_df.groupBy(col("stratum").alias("calibrated")).agg(
        map_from_entries(collect_list(struct("rule", "cutoff"))).alias("cutoffs")
    )
    failures = (
        when(quantize_signal(expr(rule.signal)) > col("cutoffs")[rule.name], rule.name)
        for rule in rules
    )
    join_condition = col("stratum").eqNullSafe(col("calibrated"))
    is_kept = ~col("base_failed") & (col("failed_rules") == "")
    return (
        metrics_df.join(broadcast_if_small(stratum_cutoffs_df), join_condition, "left")
        .withColumn("failed_rules", concat_ws(",", *failures))
        .select(
            "doc_id",
            *REPORTED_COLUMNS,
            is_kept.alias("kept"),
            "stratum",
            "failed_rules",
        )
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by any ``WORD``-level n-gram that occurs more than once."""
    n_ngrams = greatest(size(words) - (WINDOW_WORDS - 1), lit(0))
    first_words = F.slice(words, 1, n_ngrams)

    def build_ngram(first_word: Column, start: Column) -> Column:
        return concat_ws(
            " ", first_word, *(get(words, start + k) for k in range(1, WINDOW_WORDS))
        )

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, index: Column) -> Column:
            prev_text, next_text = (
                get(sorted_ngrams, index + offset)["text"] for offset in (-1, 1)
            )
            return (ngram["text"] == prev_text) | (ngram["text"] == next_text)

        return sort_array(F.filter(sorted_ngrams, is_duplicate)["at"])

    def count_covered_words(starts: Column) -> Column:
        span_lengths = transform(
            starts,
            lambda start, index: least(
                get(starts, index + 1) - start, lit(WINDOW_WORDS)
            ),
        )
        return aggregate(span_lengths, lit(0), lambda total, count: total + count)

    indexed_ngrams = transform(
        first_words,
        lambda first_word, start: struct(
            build_ngram(first_word, start).alias("text"), start.alias("at")
        ),
    )
    # Most texts have no duplicate n-grams, so check with a hash set first to avoid the sort.
    has_duplicates = (
        size(array_distinct(transform(first_words, build_ngram))) < n_ngrams
    )
    return when(
        has_duplicates,
        bind_once(
            bind_once(sort_array(indexed_ngrams), find_duplicate_starts),
            count_covered_words,
        ),
    ).otherwise(0)
