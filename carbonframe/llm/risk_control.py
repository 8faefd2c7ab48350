"""Cutoff calibration with a finite-sample guarantee on the false rejection rate.

Implements Learn then Test (Angelopoulos et al., 2021). Each cutoff on a fixed grid has the null
hypothesis "it rejects more than the allowed fraction of good items", which is checked with an exact
binomial test on a labelled holdout set. A rule's cutoffs are nested, so testing them from loosest
to strictest needs no multiple-testing correction; a Bonferroni correction is applied across rules
and strata. Any certified cutoff can then be selected, by any criterion, and the guarantee holds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    ceil,
    col,
    collect_list,
    count_if,
    desc,
    exp,
    floor,
    greatest,
    lead,
    least,
    lit,
    log,
    log1p,
    sequence,
    struct,
    when,
    zeroifnull,
)

from carbonframe.workspace import materialize

GRID_STEPS = 1000


def quantize_signal(signal: Column) -> Column:
    """Clamp a signal to [0, 1] and round it up to an integer grid step."""
    return ceil(least(greatest(signal, lit(0.0)), lit(1.0)) * GRID_STEPS).cast("int")


def max_allowed_errors(trials: Column, risk: Column, alpha: float) -> Column:
    """Return the largest k with P[Binomial(trials, risk) <= k] <= alpha, or -1 if there is none.

    Requires ``alpha`` < 1/2.
    """

    def add_term(acc: Column, errors: Column) -> Column:
        cdf = acc["tail"] + exp(acc["log_term"])
        pmf_ratio = (trials - errors) / (errors + 1) * risk / (1 - risk)
        return struct(
            (acc["log_term"] + log(pmf_ratio)).alias("log_term"),
            cdf.alias("tail"),
            when(cdf <= alpha, errors).otherwise(acc["allowed"]).alias("allowed"),
        )

    initial_state = struct(
        (trials * log1p(-risk)).alias("log_term"),
        lit(0.0).alias("tail"),
        lit(-1).cast("bigint").alias("allowed"),
    )
    return aggregate(sequence(lit(0), floor(trials * risk)), initial_state, add_term)[
        "allowed"
    ]


def compute_certified_cutoffs(holdout: DataFrame, confidence: float) -> DataFrame:
    """Compute a ``cutoff`` per stratum and rule. Items with a step above it should be rejected.

    ``holdout`` has one row per labelled item and rule, with ``stratum``, ``rule``, the rule's
    allowed ``risk``, and the item's ``step`` and ``is_good`` label. With probability
    ``confidence``, no cutoff exceeds its risk. Groups with too few good items to certify any cutoff
    are omitted.

    Selects the certified cutoff that maximizes bad items rejected minus good items rejected, with
    ties going to the loosest. The cutoff is the midpoint between the adjacent observed steps.
    """
    if not 0.5 < confidence < 1:
        raise ValueError("confidence must lie between 0.5 and 1")
    group_cols = ["stratum", "rule", "risk"]
    histogram = materialize(
        holdout.groupBy(*group_cols, "step").agg(
            count_if("is_good").alias("good"), count_if(~col("is_good")).alias("bad")
        )
    )
    alpha = (1 - confidence) / max(histogram.select(*group_cols).distinct().count(), 1)

    group_window = Window.partitionBy(*group_cols)
    ascending_window = group_window.orderBy("step")
    higher_steps_window = group_window.orderBy(desc("step")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    next_step = lead("step", default=GRID_STEPS).over(ascending_window)
    candidates_df = histogram.select(
        *group_cols,
        "good",
        struct(
            zeroifnull(F.sum(col("bad") - col("good")).over(higher_steps_window)).alias(
                "gain"
            ),
            ((col("step") + next_step) / 2).cast("int").alias("cutoff"),
            zeroifnull(F.sum("good").over(higher_steps_window)).alias("good_rejected"),
        ).alias("candidate"),
    )
    grouped_df = candidates_df.groupBy(*group_cols).agg(
        F.sum("good").alias("n_good"), collect_list("candidate").alias("candidates")
    )
    allowed_errors = max_allowed_errors(col("n_good"), col("risk"), alpha)
    certified = F.filter(
        "candidates", lambda candidate: candidate["good_rejected"] <= col("allowed")
    )
    return (
        grouped_df.withColumn("allowed", allowed_errors)
        .filter(col("allowed") >= 0)
        .withColumn("best", array_max(certified))
        .select(*group_cols, "best.cutoff", "n_good", "best.good_rejected", "allowed")
    )
