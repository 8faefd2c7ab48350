"""Fill-in-the-middle (FIM) transformation for autoregressive models (Bavarian et al., 2022).

A text is a sequence of units, such as code points or lines. Each row gets its own regex that counts
the units in the prefix and middle, so a single match captures all three pieces. The quantifiers are
possessive, so the matcher never backtracks and needs no stack, regardless of text length.
"""

from __future__ import annotations

import re
from dataclasses import astuple, dataclass
from functools import reduce
from itertools import permutations, product
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    greatest,
    least,
    length,
    lit,
    regexp_count,
    regexp_replace,
    sha2,
    substring,
    substring_index,
    when,
)

from carbonframe.llm.columns import text_or_empty

PLAIN, PSM, SPM = "plain", "psm", "spm"

# A unit is a Java regex with no capturing groups whose matches are non-empty and cover any text.
CODE_POINT_PATTERN = r"(?s:.)"
WORD_PATTERN = r"\S++\s*+|\s++"
LINE_PATTERN = r"[^\n]++\n?+|\n"

_PIECE_NAMES = ("prefix", "middle", "suffix")
_LAYOUTS = {PSM: ("prefix", "suffix", "middle"), SPM: ("suffix", "prefix", "middle")}


@dataclass(frozen=True)
class Sentinels:
    """Tokens that precede each piece.

    No token may overlap itself or another, or a split could create a spurious sentinel.
    """

    prefix: str = "<P>"
    middle: str = "<M>"
    suffix: str = "<S>"

    def __post_init__(self) -> None:
        tokens = astuple(self)
        tails = [token[start:] for token in tokens for start in range(1, len(token))]
        has_overlap = any(
            token.startswith(tail) for token, tail in product(tokens, tails)
        )
        if has_overlap or any(
            inner in outer for inner, outer in permutations(tokens, 2)
        ):
            raise ValueError(f"The sentinels {tokens} overlap.")


def transform_documents(
    documents: DataFrame,
    unit_pattern: str = CODE_POINT_PATTERN,
    seed: int = 1,
    fill_percent: int = 90,
    spm_percent: int = 20,
    sentinels: Sentinels = Sentinels(),
) -> DataFrame:
    """Apply FIM and return each row's ``doc_id``, unit count ``n``, ``form`` and ``output`` text.

    The two split points and the form are derived from the SHA-256 of the seed and id, so task
    retries and reruns are deterministic. ``fill_percent`` of the texts are transformed. Of those,
    ``spm_percent`` use suffix-prefix-middle order and the rest prefix-suffix-middle, with each
    piece preceded by its sentinel. ``prefix_chars`` and ``middle_chars`` count code points and are
    null for plain texts.

    Null text is treated as empty. Texts that are empty or contain a sentinel stay plain. Texts are
    split without chunking, and any piece may be empty. No rows are dropped: rows with the same id
    share their random draws, and a null id is hashed as an empty string. Other columns are ignored,
    and empty input gives empty output.
    """
    text = col("text")
    num_units = col("n")
    form = col("form")
    hash_key = concat_ws("", lit(f"{seed}:"), col("doc_id").cast("string"))
    first_split_draw, second_split_draw, fill_draw, form_draw = (
        conv(substring("digest", 8 * i + 1, 8), 16, 10).cast("bigint") for i in range(4)
    )
    has_sentinel = reduce(or_, map(text.contains, astuple(sentinels)))
    docs_with_form = documents.select(
        "doc_id",
        text_or_empty().alias("text"),
        regexp_count(text_or_empty(), lit(unit_pattern)).cast("bigint").alias("n"),
        sha2(hash_key, 256).alias("digest"),
    ).withColumn(
        "form",
        when((text == "") | has_sentinel | (fill_draw % 100 >= fill_percent), PLAIN)
        .when(form_draw % 100 < spm_percent, SPM)
        .otherwise(PSM),
    )

    def capture_group(unit_count: Column) -> Column:
        return concat(
            lit(f"((?:{unit_pattern}){{"), unit_count.cast("string"), lit("}+)")
        )

    split_points = first_split_draw % (num_units + 1), second_split_draw % (
        num_units + 1
    )
    start = least(*split_points)
    end = greatest(*split_points)
    pattern = concat(
        lit(r"\A"), capture_group(start), capture_group(end - start), lit(r"((?s:.*+))")
    )
    template = when(form == PSM, _replacement_template(PSM, sentinels)).otherwise(
        _replacement_template(SPM, sentinels)
    )
    output = when(form == PLAIN, text).otherwise(
        regexp_replace(text, pattern, template)
    )
    return docs_with_form.select(
        "doc_id", num_units, form, output.alias("output")
    ).withColumns(
        {
            f"{name}_chars": length(extract_piece(name, sentinels)).cast("bigint")
            for name in _PIECE_NAMES[:2]
        }
    )


def extract_piece(name: str, sentinels: Sentinels = Sentinels()) -> Column:
    """Extract the prefix, middle or suffix from ``output`` and ``form``; null for plain texts."""

    def extract_for_layout(layout: tuple[str, ...]) -> Column:
        sentinel, *next_sentinels = (
            getattr(sentinels, piece) for piece in layout[layout.index(name) :]
        )
        remainder = substring_index("output", sentinel, -1)
        return (
            substring_index(remainder, next_sentinels[0], 1)
            if next_sentinels
            else remainder
        )

    return coalesce(
        *(
            when(col("form") == form, extract_for_layout(layout))
            for form, layout in _LAYOUTS.items()
        )
    )


def restore_text(sentinels: Sentinels = Sentinels()) -> Column:
    """Reconstruct the exact original text from only the ``output`` and ``form`` columns."""
    reassembled = concat(*(extract_piece(name, sentinels) for name in _PIECE_NAMES))
    return when(col("form") == PLAIN, col("output")).otherwise(reassembled)


def _replacement_template(form: str, sentinels: Sentinels) -> str:
    """Build the regex replacement string that arranges the captured pieces in the given form."""
    return "".join(
        re.sub(r"([\\$0-9])", r"\\\1", getattr(sentinels, name))
        + f"${_PIECE_NAMES.index(name) + 1}"
        for name in _LAYOUTS[form]
    )
