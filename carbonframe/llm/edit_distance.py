"""Bounded edit distance between code point sequences, as column expressions."""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bit_count,
    call_function,
    get,
    getbit,
    least,
    length,
    lit,
    sequence,
    shiftright,
    size,
    split,
    startswith,
    struct,
    substr,
    substring,
    transform,
    when,
)

from carbonframe.llm.columns import bind_once

# The band of 2 * max_edits + 1 diagonals, plus a carry bit, must fit in a signed 64-bit word.
MAX_EDITS = 30


def banded_distance(left: Column, right: Column, max_edits: int) -> Column:
    """Return the Levenshtein distance, capped at ``max_edits + 1``.

    Uses the banded variant of Myers' bit-vector algorithm (Hyyrö, 2003): one word holds a
    column of the band, so each character takes a fixed number of operations.
    """
    if not 0 <= max_edits <= MAX_EDITS:
        raise ValueError(f"max_edits must lie between 0 and {MAX_EDITS}")

    def suffix_distance(prefix_length: Column) -> Column:
        rows, columns = (
            _split_chars(substr(text, prefix_length + 1)) for text in (left, right)
        )
        return bind_once(
            rows,
            lambda r: bind_once(
                columns, lambda c: _myers_banded_distance(r, c, max_edits)
            ),
        )

    is_in_band = F.abs(length(left) - length(right)) <= max_edits
    return when(
        is_in_band, bind_once(common_prefix_length(left, right), suffix_distance)
    ).otherwise(max_edits + 1)


def common_prefix_length(left: Column, right: Column) -> Column:
    """Find the length of the common prefix of two strings by binary search."""

    def binary_search(max_length: Column) -> Column:
        def extend_prefix(prefix_length: Column, exponent: Column) -> Column:
            candidate = prefix_length + F.pow(2.0, exponent).cast("int")
            is_common = (candidate <= max_length) & startswith(
                left, substring(right, 1, candidate)
            )
            return when(is_common, candidate).otherwise(prefix_length)

        return aggregate(
            sequence(length(F.bin(max_length)) - 1, lit(0)), lit(0), extend_prefix
        )

    return bind_once(least(length(left), length(right)), binary_search)


def bigram_hashes(text: Column) -> Column:
    """Hash each character together with the next one."""

    def hash_bigrams(chars: Column) -> Column:
        return transform(chars, lambda char, i: F.hash(char, get(chars, i + 1)))

    return bind_once(_split_chars(text), hash_bigrams)


def pair_parities(text: Column) -> Column:
    """Build a 64-bit signature, flipping one bit per bigram. See :func:`may_be_within_distance`."""
    one, zero = (lit(number).cast("bigint") for number in (1, 0))

    def flip_bit(acc: Column, bit: Column) -> Column:
        return acc.bitwiseXOR(call_function("shiftleft", one, bit))

    return aggregate(bigram_hashes(text), zero, flip_bit)


def may_be_within_distance(
    left_parities: Column, right_parities: Column, max_edits: int
) -> Column:
    """Prefilter with no false negatives: an edit removes and adds at most two bigrams each."""
    return bit_count(left_parities.bitwiseXOR(right_parities)) <= 4 * max_edits


def _split_chars(text: Column) -> Column:
    return when(text == "", array()).otherwise(split(text, ""))


def _myers_banded_distance(rows: Column, columns: Column, max_edits: int) -> Column:
    """Compute the banded distance. Bit b is the cell b - max_edits rows below the main diagonal."""
    width = 2 * max_edits + 1
    band_mask = lit(2**width - 1).cast("bigint")
    length_diff = size(rows) - size(columns)

    def make_state(
        vertical_pos: Column, vertical_neg: Column, distance: Column
    ) -> Column:
        return struct(
            vertical_pos.alias("rises"),
            vertical_neg.alias("falls"),
            distance.alias("distance"),
        )

    def advance(state: Column, i: Column) -> Column:
        vertical_pos = state["rises"]
        vertical_neg = state["falls"]

        def compute_diagonal_zero(match_mask: Column) -> Column:
            carried = (match_mask.bitwiseAND(vertical_pos) + vertical_pos).bitwiseXOR(
                vertical_pos
            )
            return (
                carried.bitwiseOR(match_mask)
                .bitwiseOR(vertical_neg)
                .bitwiseAND(band_mask)
            )

        def compute_next_state(diagonal_zero: Column) -> Column:
            horizontal_pos = vertical_neg.bitwiseOR(
                diagonal_zero.bitwiseOR(vertical_pos).bitwiseXOR(band_mask)
            )
            horizontal_neg = diagonal_zero.bitwiseAND(vertical_pos)
            shifted = shiftright(diagonal_zero, 1)
            return make_state(
                horizontal_neg.bitwiseOR(
                    shifted.bitwiseOR(horizontal_pos).bitwiseXOR(band_mask)
                ),
                shifted.bitwiseAND(horizontal_pos),
                state["distance"] + 1 - getbit(diagonal_zero, length_diff + max_edits),
            )

        match_bits = (
            when(
                get(rows, i + (bit - max_edits)) == get(columns, i), 2**bit
            ).otherwise(0)
            for bit in range(width)
        )
        next_state = bind_once(
            bind_once(reduce(add, match_bits).cast("bigint"), compute_diagonal_zero),
            compute_next_state,
        )
        # Short-circuit: distances never decrease along the diagonal that ends in the last cell.
        return when(state["distance"] > max_edits, state).otherwise(next_state)

    upper_band_mask = lit(2**max_edits - 1).cast("bigint")
    initial_state = make_state(
        band_mask - upper_band_mask, upper_band_mask, F.abs(length_diff)
    )
    return aggregate(transform(columns, lambda _, i: i), initial_state, advance)[
        "distance"
    ]
