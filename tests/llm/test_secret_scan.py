"""Test secret scanning against Python's ``re`` module. All credentials are fake."""

from __future__ import annotations

import re
from hashlib import sha256
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from carbonframe.llm import queries, secret_scan, trigram_index
from carbonframe.llm.trigram_index import MATCH_ALL, TrigramQuery, regex_to_query
from tests.comparison import assert_rows, collect_rows
from tests.llm import corpora

ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
GENERIC_RULES = [
    ("assign", ASSIGNMENT_PATTERN, 2, 12),
    ("access", "AKIA[A-Z0-9]+", 0, 18),
    ("hex", "[0-9a-f]+", 0, 16),
]

SAMPLE_SECRETS = {
    "github": "ghp_" + "X" * 36,
    "slack": "xoxb-" + "X" * 12,
    "stripe": "sk_live_" + "X" * 16,
    "google": "AIza" + "X" * 35,
    "jwt": ".".join(["eyJ" + "X" * 8] * 3),
    "private_key": "-----BEGIN PRIVATE KEY-----\nXXXX\n-----END PRIVATE KEY-----",
}


def find_generic_spans(text: str) -> list[str]:
    matches = [
        (match.start(), rule_index, f"{kind}:{match.start()}:{match.end()}")
        for rule_index, (kind, pattern, group, min_length) in enumerate(GENERIC_RULES)
        for match in re.finditer(pattern, text, re.ASCII)
        if len(match[group]) >= min_length
    ]
    return [span for *_, span in sorted(matches)]


def satisfies(text: str, query: TrigramQuery | str) -> bool:
    if isinstance(query, str):
        return query in text.lower()
    return (all if query.needs_all else any)(
        satisfies(text, term) for term in query.terms
    )


def test_spans_match_full_scan(spark, tmp_path):
    rng = Random(8)
    fragments = [
        *"=: \"'é😀\n",
        "TOKEN",
        "Api_Key",
        "apikey",
        "secret",
        "ſecret",
        "passwd",
        "AKIA",
    ]
    fragments += ["token=", "abcdef01", "ABCDEFG", "0123456", "password: "]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(60))) for _ in range(500)]
    texts += ["token=secret: abcdefghijklmnop", "é 0123456789abcdef" * 3000]
    # Place the keyword across the boundary between two index chunks.
    texts += [
        "." * (trigram_index.CHUNK_BYTES - offset) + "token=" + "X" * 12
        for offset in range(5)
    ]
    rows = [
        *corpora.edge_case_rows(),
        *enumerate(texts, start=50),
        (None, "AKIA" + "X" * 14),
    ]

    def compute_expected(text: str | None) -> tuple:
        spans = find_generic_spans(text or "")
        counts = (
            sum(span.startswith(rule[0]) for span in spans) for rule in GENERIC_RULES
        )
        return *counts, sha256(",".join(spans).encode()).hexdigest(), ",".join(spans)

    data_dir = corpora.write_folder(
        tmp_path, documents=corpora.create_documents_df(spark, rows)
    )
    assert_rows(
        queries.secret_spans(spark, data_dir),
        [(doc_id, *compute_expected(text)) for doc_id, text in rows],
    )


def test_prebuilt_index_selects_candidate_documents_per_rule(spark):
    rows = [
        (doc_id, f"é {secret} end")
        for doc_id, secret in enumerate(SAMPLE_SECRETS.values())
    ]
    unindexed_row = (99, f"{SAMPLE_SECRETS['github']} {'a' * 16}")
    index_df = trigram_index.build_postings(corpora.create_documents_df(spark, rows))
    secrets_df = secret_scan.find_secrets(
        corpora.create_documents_df(spark, [*rows, unindexed_row]), index=index_df
    )
    expected = {
        doc_id: [{"start": 2, "end": 2 + len(secret), "kind": kind}]
        for doc_id, (kind, secret) in enumerate(SAMPLE_SECRETS.items())
    }
    assert dict(collect_rows(secrets_df)) == expected | {
        99: [{"start": 41, "end": 57, "kind": "hex"}]
    }


def test_redaction_merges_overlaps_and_preserves_other_columns(spark):
    hex_digits = "0123456789abcdef"
    expected_by_text = {
        f"😀 token = 'x{hex_digits}x' é": "😀 token = '#' é",
        f"{hex_digits}AKIA{'X' * 14}\ufeff {hex_digits}": "#\ufeff #",
        "clean": "clean",
        None: None,
    }
    redacted_df = secret_scan.redact_secrets(
        corpora.create_documents_df(spark, enumerate(expected_by_text)), placeholder="#"
    )
    expected_df = corpora.create_documents_df(
        spark, enumerate(expected_by_text.values())
    )
    assert redacted_df.dtypes == expected_df.dtypes
    assert_rows(redacted_df, collect_rows(expected_df))


def test_private_keys_are_fully_redacted_in_all_formats(spark):
    keys = corpora.generate_private_keys(Random(9))
    documents_df = corpora.create_documents_df(
        spark, enumerate(f"Use {key}\nand go on." for key in keys)
    )
    redacted_df = secret_scan.redact_secrets(documents_df, placeholder="#")
    assert_rows(redacted_df.select("text"), [("Use #\nand go on.",)] * len(keys))


@pytest.mark.parametrize(
    "pattern", ["[0-9a-f]{16,}", "abc|d", "(abc)?x", "a.c", r"\p{L}abc"]
)
def test_pattern_without_required_trigram_returns_match_all(pattern):
    assert regex_to_query(pattern) == MATCH_ALL


def test_query_requires_all_trigrams_of_one_alternative():
    query = regex_to_query(r"(Token|api_?key)\s*=")
    assert all(satisfies(text, query) for text in ("TOKEN", "apikey", "api_key"))
    assert not any(satisfies(text, query) for text in ("toke", "api key", "oken api"))


@pytest.mark.parametrize(
    "pattern",
    [
        "a(bc|d)+ef{2}",
        "(ab){0,2}cde?f",
        "[ab]{3}[^c]de(f|gh|)i",
        "ab(?=c)cd|éfgh",
        "[a-h][a-h]xy*z",
    ],
)
@settings(max_examples=40, deadline=None, derandomize=True, database=None)
@given(data=st.data())
def test_query_has_no_false_negatives(pattern, data):
    assert satisfies(
        data.draw(st.from_regex(pattern, fullmatch=True)), regex_to_query(pattern)
    )
