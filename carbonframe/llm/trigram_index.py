"""An inverted trigram index, and the translation of regexes into Boolean queries against it.

Based on Cox, "Regular Expression Matching with a Trigram Index" (2012). A query may return false
positives but never false negatives. The index is case-insensitive for ASCII letters.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from functools import reduce
from operator import and_, or_
from re import _constants as syntax
from re import _parser as pattern_parser

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    array_intersect,
    col,
    collect_set,
    explode,
    is_valid_utf8,
    lit,
    octet_length,
    sequence,
    size,
    substring,
    transform,
)

from carbonframe.functions.text import matching_labels
from carbonframe.llm.columns import bind_once, document_key, fold_case, text_or_empty

# A subpattern that expands to more exact strings than this is treated as matching anything.
MAX_EXACT_STRINGS = 32
MAX_CLASS_SIZE = 8

# Long texts are indexed in overlapping chunks to bound per-row memory.
CHUNK_BYTES = 2**16


@dataclass(frozen=True)
class TrigramQuery:
    """An AND or OR of terms, where each term is a trigram or a nested query."""

    needs_all: bool
    terms: tuple[TrigramQuery | str, ...]

    def trigrams(self) -> set[str]:
        nested = (
            {term} if isinstance(term, str) else term.trigrams() for term in self.terms
        )
        return set().union(*nested)

    def holds_for(self, trigrams: Column) -> Column:
        predicates = (
            (
                array_contains(trigrams, term)
                if isinstance(term, str)
                else term.holds_for(trigrams)
            )
            for term in self.terms
        )
        return reduce(and_ if self.needs_all else or_, predicates, lit(self.needs_all))


MATCH_ALL = TrigramQuery(True, ())


def regex_to_query(pattern: str) -> TrigramQuery:
    """Return a query that every matching text satisfies, or ``MATCH_ALL`` if no trigram is required.

    The pattern is parsed as a Python regex; one that uses Java-only syntax gives ``MATCH_ALL``.
    """
    try:
        return _analyze_sequence(pattern_parser.parse(pattern))[1]
    except re.error:
        return MATCH_ALL


def build_postings(
    documents: DataFrame, trigram_filter: Iterable[str] | None = None
) -> DataFrame:
    """Return a row of ``trigram`` and document key ``doc`` for each three-byte sequence in a text.

    Build all postings to support arbitrary patterns, or pass ``trigram_filter`` to keep only those
    that known queries need. For a very long text, a posting is emitted once per chunk that contains
    the trigram.
    """

    def split_into_chunks(data: Column) -> Column:
        starts = sequence(lit(1), octet_length(data) - 2, lit(CHUNK_BYTES))
        return transform(starts, lambda start: substring(data, start, CHUNK_BYTES + 2))

    def extract_trigrams(chunk: Column) -> Column:
        starts = sequence(lit(1), octet_length(chunk) - 2)
        trigrams = transform(
            starts, lambda start: substring(chunk, start, 3).cast("string")
        )
        if trigram_filter is None:
            return F.filter(
                array_distinct(trigrams), lambda trigram: is_valid_utf8(trigram)
            )
        return array_intersect(
            trigrams, lit(sorted(trigram_filter)).cast("array<string>")
        )

    text_bytes = fold_case(text_or_empty()).cast("binary")
    return (
        documents.filter(octet_length("text") >= 3)
        .select(document_key().alias("doc"), "text")
        .select(
            "doc", explode(bind_once(text_bytes, split_into_chunks)).alias("stretch")
        )
        .select(
            explode(bind_once(col("stretch"), extract_trigrams)).alias("trigram"), "doc"
        )
    )


def collect_query_trigrams(queries: Mapping[str, TrigramQuery]) -> list[str]:
    return sorted(set().union(*(query.trigrams() for query in queries.values())))


def find_candidates(index: DataFrame, queries: Mapping[str, TrigramQuery]) -> DataFrame:
    """Return each ``doc`` whose postings satisfy any query, with the matching query ``names``.

    Postings are intersected per document, so a common trigram does not become a hot key.
    """
    doc_trigrams = col("trigrams")
    names = matching_labels(
        {name: query.holds_for(doc_trigrams) for name, query in queries.items()}
    )
    return (
        index.filter(col("trigram").isin(collect_query_trigrams(queries)))
        .groupBy("doc")
        .agg(collect_set("trigram").alias("trigrams"))
        .select("doc", names.cast("array<string>").alias("names"))
        .filter(size("names") > 0)
    )


def _analyze_sequence(items: Iterable[tuple]) -> tuple[set[str] | None, TrigramQuery]:
    """Return the exact strings a pattern matches (None if there are too many) and its query."""
    run, required, is_exact = {""}, [], True
    for item in items:
        exact_strings, query = _analyze_item(*item)
        if (
            exact_strings is not None
            and len(run) * len(exact_strings) <= MAX_EXACT_STRINGS
        ):
            run = {prefix + suffix for prefix in run for suffix in exact_strings}
        else:
            required += [_exact_strings_to_query(run), query]
            run, is_exact = exact_strings or {""}, False
    return run if is_exact else None, _all_of([*required, _exact_strings_to_query(run)])


def _analyze_item(operator: int, operand) -> tuple[set[str] | None, TrigramQuery]:
    match operator:
        case syntax.LITERAL:
            return _expand_char_class([(operator, operand)]), MATCH_ALL
        case syntax.IN:
            return _expand_char_class(operand), MATCH_ALL
        case syntax.AT | syntax.ASSERT | syntax.ASSERT_NOT:
            return {""}, MATCH_ALL
        case syntax.SUBPATTERN:
            return _analyze_sequence(operand[-1])
        case syntax.BRANCH:
            exact_strings, queries = zip(*map(_analyze_sequence, operand[-1]))
            return (
                None if None in exact_strings else set().union(*exact_strings)
            ), _any_of(queries)
        case syntax.MAX_REPEAT | syntax.MIN_REPEAT | syntax.POSSESSIVE_REPEAT:
            min_repeats, max_repeats, body = operand
            exact_strings, _ = _analyze_sequence(body)
            if max_repeats == 1 and exact_strings is not None:
                return exact_strings if min_repeats else exact_strings | {""}, MATCH_ALL
            # Three required repetitions already produce every trigram that more would.
            return None, _analyze_sequence(list(body) * min(min_repeats, 3))[1]
    return None, MATCH_ALL


def _expand_char_class(members: Iterable[tuple]) -> set[str] | None:
    """Return the lowercased characters of a small ASCII class, or None for any other class."""
    chars = set()
    for operator, operand in members:
        if operator not in (syntax.LITERAL, syntax.RANGE):
            return None
        first, last = operand if operator == syntax.RANGE else (operand, operand)
        if last > 127:
            return None
        chars |= {chr(code).lower() for code in range(first, last + 1)}
    return chars if len(chars) <= MAX_CLASS_SIZE else None


def _exact_strings_to_query(strings: set[str]) -> TrigramQuery:
    """Require all trigrams of at least one string. Strings that contain another are redundant."""
    minimal = [
        text for text in strings if not any(other in text for other in strings - {text})
    ]
    return _any_of(
        _all_of(text[i : i + 3] for i in range(len(text) - 2))
        for text in sorted(minimal)
    )


def _all_of(terms: Iterable[TrigramQuery | str]) -> TrigramQuery:
    return TrigramQuery(
        True, tuple(term for term in dict.fromkeys(terms) if term != MATCH_ALL)
    )


def _any_of(queries: Iterable[TrigramQuery]) -> TrigramQuery:
    terms = tuple(dict.fromkeys(queries))
    return MATCH_ALL if MATCH_ALL in terms else TrigramQuery(False, terms)
