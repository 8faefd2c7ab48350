"""Audit what each filter in a cleaning pipeline removes, for every possible filter order.

Texts are scanned once. Each document is reduced to a bitmask of the filters it fails, and documents
are counted by part and mask. Each such group is evaluated against all orders and the results are
summed element-wise per part, so the number of orders adds no per-document cost.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import permutations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_repeat,
    bit_count,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    count_if,
    flatten,
    from_json,
    getbit,
    length,
    lit,
    posexplode,
    regexp_count,
    sha2,
    size,
    struct,
    transform,
    unhex,
    when,
    zip_with,
)

from carbonframe.llm.columns import text_or_empty, split_words
from carbonframe.operators.joins import skew_join
from carbonframe.workspace import materialize

# Caps the array of orders sent to every task at 720, and the distinct masks per part at 64.
MAX_FILTERS = 6

COUNT_COLUMNS = (
    "kept",
    "removed",
    "redundant",
    "unique_fails",
    "good_lost",
    "toxic_lost",
)
_COUNTS_SCHEMA = (
    f"array<struct<{', '.join(f'{name}: bigint' for name in COUNT_COLUMNS)}>>"
)


@dataclass(frozen=True)
class DocumentFilter:
    """A named filter with a ``fails`` predicate on a document's text and words; null is a pass.

    A filter with no predicate deduplicates: it rejects texts identical to one with a smaller id.
    """

    name: str
    fails: Callable[[Column, Column], Column] | None = None


def _is_short(_text: Column, words: Column) -> Column:
    return size(words) < 200


def _is_repetitive(_text: Column, words: Column) -> Column:
    return 2 * size(array_distinct(words)) < size(words)


def _has_excess_uppercase(text: Column, _words: Column) -> Column:
    return 50 * regexp_count(text, lit("[A-Z]")).cast("bigint") > length(text)


def _has_symbols(text: Column, _words: Column) -> Column:
    return text.rlike("[#$%&*|]")


FILTERS = (
    DocumentFilter("A", _is_short),
    DocumentFilter("B", _is_repetitive),
    DocumentFilter("C", _has_excess_uppercase),
    DocumentFilter("D", _has_symbols),
    DocumentFilter("E"),
)


def audit_filters(
    documents: DataFrame,
    labels: DataFrame,
    filters: Sequence[DocumentFilter] = FILTERS,
    part: str = "source",
) -> DataFrame:
    """Return one row per ``part``, ``filter_order`` and 1-based ``step``, with its ``filter``.

    Each row counts the documents ``kept`` after the step and ``removed`` by it, those that fail its
    filter but were already removed (``redundant``) or fail no other filter (``unique_fails``), and
    the removed ones with a ``quality`` or ``toxic`` of 1 in ``labels`` (``good_lost``,
    ``toxic_lost``). ``shapley`` is the filter's removals summed over all orders. Dividing it by the
    number of orders gives the filter's Shapley value for that part's removals.

    Filters apply to the full text; a null text or part is treated as empty. Duplicates are detected
    by SHA-256 across all parts, even if the original is filtered out. Null ids sort lowest. Rows
    with the same id are not duplicates of each other and are all counted. If a document has several
    label rows, any 1 counts. Other columns are ignored. Empty ``labels`` gives zero ``good_lost``
    and ``toxic_lost``; empty ``documents`` gives no rows.
    """
    filter_names = [doc_filter.name for doc_filter in filters]
    if not 0 < len(set(filter_names)) == len(filter_names) <= MAX_FILTERS:
        raise ValueError(f"Give 1 to {MAX_FILTERS} filters with different names.")
    return evaluate_filter_orders(
        count_by_mask(compute_failure_masks(documents, filters, part), labels),
        filter_names,
    )


def compute_failure_masks(
    documents: DataFrame, filters: Sequence[DocumentFilter], part: str
) -> DataFrame:
    """Return each row's ``doc_id``, ``part`` and ``mask``, with bit i set if it fails filter i."""
    text, words = col("text"), col("words")
    predicates_by_bit = {
        1 << i: doc_filter.fails for i, doc_filter in enumerate(filters)
    }
    failure_bits = (
        when(fails(text, words), bit).otherwise(0)
        for bit, fails in predicates_by_bit.items()
        if fails
    )
    digest = unhex(sha2(text, 256))
    masks = documents.select(
        "doc_id",
        coalesce(col(part).cast("string"), lit("")).alias("part"),
        text_or_empty().alias("text"),
        split_words(text_or_empty()).alias("words"),
    ).select(
        "doc_id",
        "part",
        sum(failure_bits, lit(0)).alias("mask"),
        digest.alias("digest"),
    )
    dedup_bits = sum(bit for bit, fails in predicates_by_bit.items() if not fails)
    if not dedup_bits:
        return masks.drop("digest")

    masks = materialize(masks).withColumn("version", struct("digest", "doc_id"))
    # Including the id in the join key spreads a text's duplicates across tasks and avoids skew.
    originals = masks.groupBy("digest").agg(
        when(count("doc_id") == count("*"), F.min("doc_id")).alias("doc_id")
    )
    original_keys = originals.select(
        struct("digest", "doc_id").alias("version"), lit(0).alias("bits")
    )
    return skew_join(masks, original_keys, "version", "left").select(
        "doc_id",
        "part",
        (col("mask") + coalesce("bits", lit(dedup_bits))).alias("mask"),
    )


def count_by_mask(masks: DataFrame, labels: DataFrame) -> DataFrame:
    """Count all ``documents``, and the ``good`` and ``toxic`` ones, per ``part`` and ``mask``."""
    label_flags = labels.groupBy("doc_id").agg(
        bool_or(col("quality") == 1).alias("is_good"),
        bool_or(col("toxic") == 1).alias("is_toxic"),
    )
    return (
        skew_join(masks, label_flags, "doc_id", "left")
        .groupBy("part", "mask")
        .agg(
            count("*").alias("documents"),
            count_if("is_good").alias("good"),
            count_if("is_toxic").alias("toxic"),
        )
    )


def evaluate_filter_orders(
    mask_counts: DataFrame, filter_names: Sequence[str]
) -> DataFrame:
    """Compute the audit from per-mask counts. ``filter_names`` is in bit order, lowest first."""
    all_orders = list(permutations(range(len(filter_names))))
    # As a literal in the query plan, the orders are broadcast once along with the task code.
    orders = from_json(lit(json.dumps(all_orders)), "array<array<int>>")
    step_counts = flatten(transform(orders, _counts_per_step))
    zero_counts = _counts_struct(**dict.fromkeys(COUNT_COLUMNS, lit(0)))
    total_counts = aggregate(
        collect_list(step_counts),
        array_repeat(zero_counts, len(all_orders) * len(filter_names)).cast(
            _COUNTS_SCHEMA
        ),
        lambda acc, counts: zip_with(acc, counts, _add_counts),
    )

    def total_removed_by(_name: Column, filter_index: Column) -> Column:
        removed_per_step = zip_with(
            flatten(orders),
            "tallies",
            lambda bit, counts: when(bit == filter_index, counts["removed"]).otherwise(
                0
            ),
        )
        return aggregate(
            removed_per_step, lit(0).cast("bigint"), lambda acc, removed: acc + removed
        )

    names_array = lit(list(filter_names))
    order = orders[(col("at") / len(filter_names)).cast("int")]
    step = col("at") % len(filter_names)
    return (
        mask_counts.groupBy("part")
        .agg(total_counts.alias("tallies"))
        .withColumn("shapley", transform(names_array, total_removed_by))
        .select("part", "shapley", posexplode("tallies").alias("at", "tally"))
        .select(
            "part",
            concat_ws("", transform(order, lambda bit: names_array[bit])).alias(
                "filter_order"
            ),
            (step + 1).alias("step"),
            "tally.*",
            col("shapley")[order[step]].alias("shapley"),
            names_array[order[step]].alias("filter"),
        )
    )


def _counts_per_step(order: Column) -> Column:
    """Return a mask group's counts at each step of one order. Its documents all behave alike."""
    mask = col("mask")

    def count_when(condition: Column, count_column: str = "documents") -> Column:
        return when(condition, col(count_column)).otherwise(0)

    def make_state(is_kept: Column, step_counts: Column) -> Column:
        return struct(is_kept.alias("is_alive"), step_counts.alias("tallies"))

    def apply_filter(state: Column, bit: Column) -> Column:
        is_kept = state["is_alive"]
        fails = getbit(mask, bit) == 1
        counts = _counts_struct(
            kept=count_when(is_kept & ~fails),
            removed=count_when(is_kept & fails),
            redundant=count_when(~is_kept & fails),
            unique_fails=count_when(fails & (bit_count(mask) == 1)),
            good_lost=count_when(is_kept & fails, "good"),
            toxic_lost=count_when(is_kept & fails, "toxic"),
        )
        return make_state(is_kept & ~fails, concat(state["tallies"], array(counts)))

    initial_state = make_state(lit(True), array().cast(_COUNTS_SCHEMA))
    return aggregate(order, initial_state, apply_filter, lambda state: state["tallies"])


def _counts_struct(**counts: Column) -> Column:
    return struct(*(counts[name].alias(name) for name in COUNT_COLUMNS))


def _add_counts(left: Column, right: Column) -> Column:
    return _counts_struct(**{name: left[name] + right[name] for name in COUNT_COLUMNS})
