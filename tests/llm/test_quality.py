"""Test quality metrics against a pure-Python reference, and the cutoffs' risk guarantee."""

from __future__ import annotations

import re
from collections import Counter
from fractions import Fraction
from itertools import accumulate, takewhile
from math import comb
from random import Random

from pyspark.sql.functions import col

from carbonframe.llm import quality, queries, risk_control
from carbonframe.sources.tables import create_local_df
from tests.comparison import assert_rows
from tests.llm import corpora

HOLDOUT_SCHEMA = "stratum string, rule string, risk double, step int, is_good boolean"


def reference_quality_metrics(text: str | None) -> tuple:
    words = re.findall(r"[^ \t-\r]+", text or "")
    lines = [line for line in (text or "").split("\n") if line.strip(" \t\v\f\r")]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + k
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for k in range(5)
    }
    symbol_count = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words)
    duplicate_line_count = len(lines) - len(set(lines))
    return (
        len(words),
        len("".join(words)),
        symbol_count,
        duplicate_line_count,
        len(repeated_positions),
        failed,
    )


def exact_max_failures(trials: int, risk: Fraction, alpha: Fraction) -> int:
    pmf = (
        comb(trials, k) * risk**k * (1 - risk) ** (trials - k)
        for k in range(trials + 1)
    )
    return len(list(takewhile(lambda tail: tail <= alpha, accumulate(pmf)))) - 1


def test_metrics_match_python_reference(spark):
    random = Random(2)
    random_texts = [
        "".join(random.choices("ab# \n", k=random.randrange(400))) for _ in range(200)
    ]
    # Exactly 20% of the words are repeated, which still passes.
    boundary_text = " ".join(["v w x y z", *map(str, range(40)), "v w x y z"])
    rows = [
        *corpora.edge_case_rows(),
        *enumerate([*random_texts, boundary_text], start=100),
    ]
    metrics_df = quality.compute_text_metrics(corpora.create_documents_df(spark, rows))
    expected = [(doc_id, *reference_quality_metrics(text)) for doc_id, text in rows]
    assert_rows(metrics_df.select("doc_id", *quality.REPORTED_COLUMNS), expected)


def test_no_rule_is_certified_with_too_few_labels(spark, odd_corpus):
    expected = [
        (doc_id, not reference_quality_metrics(text)[-1])
        for doc_id, text in corpora.edge_case_rows()
    ]
    assert_rows(
        queries.quality_verdicts(spark, odd_corpus).select("doc_id", "kept"), expected
    )


def test_only_base_rules_apply_without_labels(spark):
    documents = corpora.create_documents_df(spark, corpora.edge_case_rows())
    evaluated_df = quality.evaluate_quality(
        documents, corpora.create_labels_df(spark, [])
    )
    expected = [
        (doc_id, not reference_quality_metrics(text)[-1])
        for doc_id, text in corpora.edge_case_rows()
    ]
    assert_rows(evaluated_df.select("doc_id", "kept"), expected)


def test_max_allowed_errors_matches_exact_binomial_tail(spark):
    cases = [
        (n, Fraction(1, denominator))
        for n in (0, 1, 89, 90, 500, 1500)
        for denominator in (2, 20, 200)
    ]
    cases_df = create_local_df(
        spark, [(n, float(risk)) for n, risk in cases], "n bigint, risk double"
    )
    allowed_errors = risk_control.max_allowed_errors(col("n"), col("risk"), 0.01)
    expected = [
        (n, float(risk), exact_max_failures(n, risk, Fraction(1, 100)))
        for n, risk in cases
    ]
    assert_rows(cases_df.withColumn("allowed", allowed_errors), expected)


def test_risk_bound_holds_per_stratum_even_if_stricter_cutoffs_remove_more_bad_rows(
    spark,
):
    random, num_strata = Random(3), 40
    # Good items are uniformly distributed over the grid, so the true risk of a cutoff is known.
    rows = [
        (
            str(stratum),
            "rule",
            0.1,
            random.randint(1 if is_good else 500, 1000),
            is_good,
        )
        for stratum in range(num_strata)
        for is_good in [True] * 200 + [False] * 800
    ]
    cutoffs = risk_control.compute_certified_cutoffs(
        create_local_df(spark, rows, HOLDOUT_SCHEMA), 0.95
    ).collect()
    assert len(cutoffs) == num_strata
    assert all(900 <= row.cutoff < 1000 for row in cutoffs)
    bonferroni_max_errors = exact_max_failures(
        200, Fraction(1, 10), Fraction(5, 100) / num_strata
    )
    assert {row.allowed for row in cutoffs} == {bonferroni_max_errors}


def test_each_stratum_gets_its_own_cutoff(spark):
    random = Random(4)
    groups = [
        ("prose", 0, 1, 300),
        ("prose", 10, 0, 30),
        (None, 10, 1, 300),
        (None, 80, 0, 30),
        ("rare", 0, 1, 5),
        ("rare", 80, 0, 5),
    ]
    doc_specs = [
        (lang, symbol_count, label)
        for lang, symbol_count, label, size in groups
        for _ in range(size)
    ]
    rows = [
        (doc_id, corpora.generate_text(random, 30) + "#" * symbol_count, lang)
        for doc_id, (lang, symbol_count, _) in enumerate(doc_specs)
    ]
    evaluated_df = quality.evaluate_quality(
        create_local_df(spark, rows, "doc_id bigint, text string, lang string"),
        corpora.create_labels_df(
            spark, [(doc_id, spec[2], 0) for doc_id, spec in enumerate(doc_specs)]
        ),
    )
    expected = [
        (doc_id, label == 1 or lang == "rare")
        for doc_id, (lang, _, label) in enumerate(doc_specs)
    ]
    assert_rows(evaluated_df.select("doc_id", "kept"), expected)
