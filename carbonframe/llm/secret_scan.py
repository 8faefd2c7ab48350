"""Credential detection and redaction, using a trigram index to pre-filter texts for each rule."""

from __future__ import annotations

import codecs
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    array_prepend,
    arrays_zip,
    coalesce,
    col,
    concat,
    concat_ws,
    decode,
    encode,
    get,
    length,
    lit,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from carbonframe.llm import trigram_index
from carbonframe.llm.columns import (
    join_findings,
    bind_once,
    text_or_empty,
    replace_text,
)


@dataclass(frozen=True)
class SecretRule:
    """A regex rule for detecting one kind of secret.

    The pattern must behave the same in Java and Python and must not match the empty string. Its
    leftmost non-overlapping matches become spans. ``group`` captures the secret itself and must end
    where the match ends. Matches whose secret is shorter than ``min_length`` characters are dropped.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


GENERIC_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=12,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{14,}"),
    SecretRule("hex", r"[0-9a-f]{16,}"),
)

_PRIVATE_KEY_LABEL_PATTERN = r"[A-Z0-9 ]{0,20}PRIVATE KEY(?: BLOCK)?-----"
_UNTIL_BOUNDARY_PATTERN = r"(?:[^-]++|-(?!----(?:BEGIN|END) ))*+"
# Body of a truncated key: headers and Base64, separated by literal or escaped line breaks.
_KEY_BODY_PATTERN = (
    r"(?:(?:\s|\\++[nr])++(?:(?:Proc-Type|DEK-Info): [\w,-]++|[A-Za-z0-9+/=]{16,}+))*+"
)

# Private keys are detected only by these boundary lines, so upstream steps must not remove them.
KEY_BOUNDARY_PATTERN = rf"-----(?:BEGIN|END) {_PRIVATE_KEY_LABEL_PATTERN}"

# Documented formats of widely used credentials.
FORMAT_RULES = (
    SecretRule("github", r"\b(?:gh[pousr]_|github_pat_)[A-Za-z0-9_]{36,}"),
    SecretRule("slack", r"\bxox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("stripe", r"\b[rs]k_live_[A-Za-z0-9]{16,}"),
    SecretRule("google", r"\bAIza[A-Za-z0-9_-]{35}"),
    SecretRule("jwt", r"(?<![\w-])eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,}"),
    SecretRule("bearer", r"\bBearer +([A-Za-z0-9._~+/-]{20,}=*)", group=1),
    SecretRule(
        "private_key",
        rf"-----BEGIN {_PRIVATE_KEY_LABEL_PATTERN}(?:{_UNTIL_BOUNDARY_PATTERN}-----END {_PRIVATE_KEY_LABEL_PATTERN}|{_KEY_BODY_PATTERN})",
    ),
)

RULES = GENERIC_RULES + FORMAT_RULES


def find_secrets(
    documents: DataFrame,
    rules: Sequence[SecretRule] = RULES,
    index: DataFrame | None = None,
) -> DataFrame:
    """Return each row's ``doc_id`` and its ``spans``, each with ``kind``, ``start`` and ``end``.

    Offsets are zero-based, end-exclusive and measured in code points. Spans are sorted by start and
    then by rule, and spans from different rules may overlap. A rule runs only on texts whose
    postings match its trigram query, or on all texts if it has no required trigram. Pass
    precomputed postings for these documents as ``index`` to avoid rebuilding them.

    Texts are scanned in full, and null texts have no spans. Produces one output row per input row,
    including null and duplicate ids. Other columns are ignored. Empty input returns an empty result.
    """
    scanned_df, spans_col = _with_spans(documents, rules, index)
    output_spans = transform(
        spans_col, lambda span: span.dropFields("rule_number", "secret_start")
    )
    return scanned_df.select("doc_id", output_spans.alias("spans"))


def redact_secrets(
    documents: DataFrame,
    rules: Sequence[SecretRule] = RULES,
    index: DataFrame | None = None,
    placeholder: str = "[REDACTED]",
) -> DataFrame:
    """Replace each secret with ``placeholder``, merging overlapping or adjacent secrets.

    All rows and columns are preserved. ``n_chars`` is updated when the text changes, and null text
    stays null.
    """
    scanned_df, spans_col = _with_spans(documents, rules, index)
    spans = col(spans_col)
    # Sort starts and ends independently: an end before the next start marks a gap with no secret.
    gaps = zip_with(
        array_prepend(sort_array(spans["end"]), 0),
        array_append(sort_array(spans["secret_start"]), length("text")),
        lambda start, end: struct(start.alias("start"), (end - start).alias("size")),
    )
    retained_gaps = F.filter(
        gaps, lambda gap, i: (gap["size"] > 0) | (i == 0) | (i == size(spans))
    )

    def extract_segments(utf32_text: Column) -> Column:
        def extract_segment(gap: Column) -> Column:
            segment_bytes = substring(utf32_text, 4 * gap["start"] + 1, 4 * gap["size"])
            return decode(concat(lit(codecs.BOM_UTF32_BE), segment_bytes), "UTF-32")

        return transform(retained_gaps, extract_segment)

    # UTF-32 is fixed-width, so each segment can be sliced by offset without scanning from the start.
    redacted = concat_ws(
        placeholder, bind_once(encode("text", "UTF-32"), extract_segments)
    )
    return replace_text(scanned_df, size(spans) > 0, redacted).drop(spans_col)


def _with_spans(
    documents: DataFrame, rules: Sequence[SecretRule], index: DataFrame | None
) -> tuple[DataFrame, str]:
    """Add a column of secret spans, and return the DataFrame and the new column's name."""
    if len({rule.kind for rule in rules}) != len(rules) or not rules:
        raise ValueError("Give one rule or more, each of its own kind.")
    queries = {rule.kind: trigram_index.regex_to_query(rule.pattern) for rule in rules}
    index_queries = {
        kind: query
        for kind, query in queries.items()
        if query != trigram_index.MATCH_ALL
    }
    if index is None:
        index = trigram_index.build_postings(
            documents, trigram_index.collect_query_trigrams(index_queries)
        )
    joined_df, col_name = join_findings(
        documents, trigram_index.find_candidates(index, index_queries)
    )

    spans_per_rule = []
    for rule_number, rule in enumerate(rules):
        is_candidate = (
            array_contains(col_name, rule.kind)
            if rule.kind in index_queries
            else lit(True)
        )
        spans_per_rule.append(
            when(
                is_candidate, _find_match_spans(text_or_empty(), rule, rule_number)
            ).otherwise(array())
        )
    return joined_df.withColumn(col_name, sort_array(concat(*spans_per_rule))), col_name


def _find_match_spans(text: Column, rule: SecretRule, rule_number: int) -> Column:
    """Compute a rule's spans from the cumulative lengths of its matches and the gaps between them."""
    pattern = lit(rule.pattern)

    def build_spans(matches: Column) -> Column:
        def build_span(match: Column, i: Column) -> Column:
            return struct(
                (match["end"] - length(get(matches, i))).alias("start"),
                lit(rule_number).alias("rule_number"),
                match["end"].alias("end"),
                lit(rule.kind).alias("kind"),
                (match["end"] - length(match["secret"])).alias("secret_start"),
            )

        gaps = split(text, rule.pattern)
        offset_deltas = zip_with(
            gaps, matches, lambda gap, match: length(gap) + length(match)
        )
        secrets = (
            regexp_extract_all(text, pattern, rule.group) if rule.group else matches
        )
        end_offsets = bind_once(offset_deltas, _prefix_sums)
        spans = transform(
            arrays_zip(secrets.alias("secret"), end_offsets.alias("end")), build_span
        )
        return F.filter(
            spans, lambda span: span["end"] - span["secret_start"] >= rule.min_length
        )

    return bind_once(
        regexp_extract_all(text, pattern, 0),
        lambda matches: when(size(matches) > 0, build_spans(matches)).otherwise(
            array()
        ),
    )


def _prefix_sums(numbers: Column) -> Column:
    """Compute prefix sums with a Hillis-Steele scan, since appending per element is quadratic."""

    def scan_step(sums: Column, exponent: Column) -> Column:
        stride = F.pow(2.0, exponent).cast("int")
        return transform(sums, lambda x, i: coalesce(x + get(sums, i - stride), x))

    exponents = sequence(lit(0), length(F.bin(size(numbers))) - 1)
    return aggregate(exponents, numbers, scan_step)
