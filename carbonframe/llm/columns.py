"""Column expressions shared by the document operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    coalesce,
    col,
    get,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    struct,
    transform,
    when,
    xxhash64,
)

from carbonframe.functions.text import ascii_lower
from carbonframe.workspace import broadcast_if_small

# In Java regular expressions, whitespace means the space character and code points 9 to 13.
WORD_PATTERN = r"\S+"


def text_or_empty() -> Column:
    """Return the document's text, replacing null with an empty string."""
    return coalesce(col("text"), lit(""))


def split_words(text: Column) -> Column:
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def fold_case(text: Column) -> Column:
    """Lowercase A-Z only. For pure ASCII, ``lower`` is equivalent at a tenth of the cost."""
    is_ascii = octet_length(text) == F.length(text)
    return when(is_ascii, lower(text)).otherwise(ascii_lower(text))


def bind_once(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` uses it inside a loop."""
    return transform(F.array(value), lambda bound: body(bound))[0]


def remove_at_positions(items: Column, positions: Column) -> Column:
    """Remove the array elements at the given zero-based positions, in linear time."""

    def remove_from(array: Column) -> Column:
        remaining_indices = array_except(transform(array, lambda _, i: i), positions)
        return transform(remaining_indices, lambda i: get(array, i))

    return bind_once(items, remove_from)


def document_key() -> Column:
    """Return the join key for findings, which is safe for null and duplicate document ids.

    Rows with the same id are distinguished by a hash of their text. Rows with the same id and
    text are treated as one document.
    """
    return struct("doc_id", xxhash64("text").alias("text_hash"))


def unused_column_names(documents: DataFrame) -> Iterator[str]:
    """Generate temporary column names that do not collide with the documents' columns."""
    existing = {name.lower() for name in documents.columns}
    return (name for i in count() if (name := f"finding_{i}") not in existing)


def join_findings(documents: DataFrame, findings: DataFrame) -> tuple[DataFrame, str]:
    """Left join documents to a (document key, finding) table whose keys are unique.

    Returns the joined DataFrame and the unique name of the new column, which is null for
    documents without a finding. The texts are shuffled only if the findings are too large to
    broadcast.
    """
    temp_names = unused_column_names(documents)
    key_col = next(temp_names)
    finding_col = next(temp_names)
    lookup_df = broadcast_if_small(findings.toDF(key_col, finding_col))
    return (
        documents.join(lookup_df, document_key() == col(key_col), "left").drop(key_col),
        finding_col,
    )


def replace_text(
    documents: DataFrame, is_changed: Column, new_text: Column
) -> DataFrame:
    """Replace the text of changed documents and update ``n_chars`` if that column exists."""
    updated_df = documents.withColumn(
        "text", when(is_changed, new_text).otherwise(col("text"))
    )
    if "n_chars" not in documents.columns:
        return updated_df
    length = F.length("text").cast(documents.schema["n_chars"].dataType)
    return updated_df.withColumn(
        "n_chars", when(is_changed, length).otherwise(col("n_chars"))
    )
