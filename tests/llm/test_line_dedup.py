"""Test line deduplication against a brute-force, all-pairs edit distance comparison."""

from __future__ import annotations

from itertools import compress
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from carbonframe.llm import edit_distance, edit_join, line_dedup, queries
from carbonframe.sources.tables import create_local_df
from tests.comparison import assert_rows, collect_rows
from tests.llm import corpora


def is_within_edit_distance(left: str, right: str, max_edits: int) -> bool:
    mismatches = (i for i, pair in enumerate(zip(left, right)) if pair[0] != pair[1])
    prefix_length = next(mismatches, None)
    if prefix_length is None:
        return abs(len(left) - len(right)) <= max_edits
    suffix_pairs = (
        (left[prefix_length + a :], right[prefix_length + b :])
        for a, b in ((1, 1), (1, 0), (0, 1))
    )
    return max_edits > 0 and any(
        is_within_edit_distance(*pair, max_edits - 1) for pair in suffix_pairs
    )


def mutate(random: Random, line: str, num_edits: int, alphabet: str = "abé😀") -> str:
    for _ in range(num_edits):
        pos = random.randrange(len(line) + 1)
        line = (
            line[:pos]
            + random.choice(["", *alphabet])
            + line[pos + random.randrange(2) :]
        )
    return line


def brute_force_line_dedup(
    texts: list[str], max_edits: int, chars_per_edit: int
) -> list[tuple]:
    def is_near_duplicate(*pair: str) -> bool:
        return is_within_edit_distance(
            *pair, min(max_edits, max(map(len, pair)) // chars_per_edit)
        )

    seen, removed = set(), {}
    for doc_id, text in enumerate(texts):
        for line_number, line in enumerate(text.split("\n")):
            if line.strip():
                if any(is_near_duplicate(line, seen_line) for seen_line in seen):
                    removed.setdefault(doc_id, []).append(line_number)
                seen.add(line)
    return list(removed.items())


def group_into_documents(lines: list[str]) -> list[str]:
    return ["\n".join(lines[start : start + 5]) for start in range(0, len(lines), 5)]


@pytest.mark.parametrize("edits", [0, 2, 5])
def test_banded_distance_equals_capped_edit_distance(spark, edits):
    random = Random(12)
    lines = [
        "".join(random.choices("abé😀", k=random.choice([0, 2, 9, 150])))
        for _ in range(800)
    ]
    pairs = [(line, mutate(random, line, random.randrange(8))) for line in lines]
    left, right = col("left"), col("right")
    actual = create_local_df(spark, pairs, "left string, right string").select(
        edit_distance.banded_distance(left, right, edits),
        edit_distance.may_be_within_distance(
            *map(edit_distance.pair_parities, (left, right)), edits
        ),
    )
    for pair, (distance, passes_prefilter) in zip(
        pairs, collect_rows(actual), strict=True
    ):
        assert distance == sum(
            not is_within_edit_distance(*pair, limit) for limit in range(edits + 1)
        ), pair
        assert passes_prefilter or distance > edits


@pytest.mark.parametrize("edits, max_bucket", [(3, 2000), (2, 12)])
def test_duplicate_lines_match_brute_force(spark, edits, max_bucket):
    random = Random(edits)
    originals = [
        "ab",
        "abab",
        "aaaaaaaaa",
        *(corpora.generate_text(random, size) for size in (2, 4, 12)),
    ]
    lines = [
        mutate(random, random.choice(originals), random.randrange(7))
        for _ in range(500)
    ]
    texts = group_into_documents(lines)
    documents = corpora.create_documents_df(spark, enumerate(texts))
    duplicates_df = line_dedup.find_duplicate_lines(documents, edits, 1, max_bucket)
    expected = brute_force_line_dedup(texts, edits, 1)
    assert_rows(duplicates_df.select("doc.doc_id", "line_numbers"), expected)


def test_default_thresholds_match_brute_force_at_every_line_length(
    spark, without_broadcasts
):
    random = Random(11)
    originals = [corpora.generate_text(random, 20)[:length] for length in range(1, 25)]
    lines = [
        mutate(random, random.choice(originals), random.randrange(4))
        for _ in range(600)
    ]
    texts = group_into_documents(lines)
    duplicates_df = line_dedup.find_duplicate_lines(
        corpora.create_documents_df(spark, enumerate(texts))
    )
    assert_rows(
        duplicates_df.select("doc.doc_id", "line_numbers"),
        brute_force_line_dedup(texts, 2, 10),
    )


@pytest.fixture
def bucket_sizes(monkeypatch) -> list[int]:
    """Return a list that records the size of each bucket whose lines are compared pairwise."""
    sizes, original_compare = [], edit_join._compare

    def compare_spy(entries, *args):
        sizes.extend(size for (size,) in collect_rows(entries.select("size")))
        return original_compare(entries, *args)

    monkeypatch.setattr(edit_join, "_compare", compare_spy)
    return sizes


def test_templated_lines_avoid_all_pairs_comparison(spark, bucket_sizes):
    random = Random(13)
    names = [f"{random.getrandbits(48):012x}" for _ in range(400)]
    names += [mutate(random, name, 2) for name in names[:30]]
    texts = group_into_documents(
        [f"This page was last changed by {name} on a Monday." for name in names]
    )
    duplicates_df = line_dedup.find_duplicate_lines(
        corpora.create_documents_df(spark, enumerate(texts)), max_bucket=40
    )
    assert_rows(
        duplicates_df.select("doc.doc_id", "line_numbers"),
        brute_force_line_dedup(texts, 2, 10),
    )
    assert 0 < max(bucket_sizes) <= 40


def test_bucket_size_is_bounded_with_outliers_and_distant_template_fields(
    spark, bucket_sizes
):
    random = Random(14)
    notice = "All the words of this made-up notice stay just as they are. "

    def random_field(length: int) -> str:
        return "".join(random.choices("0123456789abcdé😀", k=length))

    lines = [
        *(f"{notice}Changed by {random_field(12)}. {notice}" for _ in range(250)),
        *(f"{notice}{random_field(25 + len(notice))}" for _ in range(10)),
        *(f"{random_field(25 + len(notice))}{notice}" for _ in range(10)),
        *(
            f"{notice}{random_field(6)} {notice}{notice}{random_field(6)}"
            for _ in range(250)
        ),
    ]
    lines += [
        mutate(random, line, random.randrange(1, 4))
        for line in random.sample(lines, 60)
    ]
    texts = group_into_documents(random.sample(lines, len(lines)))
    duplicates_df = line_dedup.find_duplicate_lines(
        corpora.create_documents_df(spark, enumerate(texts)), max_bucket=40
    )
    assert_rows(
        duplicates_df.select("doc.doc_id", "line_numbers"),
        brute_force_line_dedup(texts, 2, 10),
    )
    assert 0 < max(bucket_sizes) <= 40


def test_near_duplicates_share_a_join_key_for_any_split_points(spark):
    random = Random(15)
    partitioner = edit_join.SegmentPartitioner(2)
    rows = []
    for _ in range(2000):
        line = "".join(random.choices("abcdefgé😀", k=random.randrange(14)))
        pair = sorted([line, mutate(random, line, 2)], key=len)
        split_points = random.choice(
            [None, [None, None], *[sorted(random.choices(range(16), k=2))] * 8]
        )
        rows.append((*pair, split_points))
    key_columns = (
        partitioner.keys(col(name), F.length(name), lit(0), col("cuts")).alias(name)
        for name in ("shorter", "longer")
    )
    keys_df = create_local_df(
        spark, rows, "shorter string, longer string, cuts array<int>"
    ).select(*key_columns)
    is_index_key = [
        length_diff == shift == 0 for length_diff, _, shift in partitioner.probes
    ]
    for row, (segments, probes) in zip(rows, collect_rows(keys_df), strict=True):
        assert set(compress(segments, is_index_key)) & set(probes), row


def test_shorter_lines_are_allowed_fewer_edits(spark, tmp_path):
    # The menu and spam text is synthetic test data.
    cases = [
        ("Home\nYes.\n\n \nTwice", "Home\nYes.\n\n \nTwice", []),
        ("Home\nYet.\n\n \nTwice", "Yet.\n\n ", [0, 4]),
        ("Buy now.\n" * 30 + "Home", "Buy now.", range(1, 31)),
        (f"{'a' * 19}\n{'a' * 18}b\nbb{'a' * 17}", f"{'a' * 19}\nbb{'a' * 17}", [1]),
        ("123456789\n123456780\n123456789!", "123456789\n123456780", [2]),
        (f"{'c' * 20}\n{'c' * 20}\n{'c' * 19}d", "c" * 20, [1, 2]),
    ]
    documents = corpora.create_documents_df(
        spark, enumerate(text for text, _, _ in cases)
    )
    expected = [
        (doc_id, deduplicated_text, len(line_numbers), ",".join(map(str, line_numbers)))
        for doc_id, (_, deduplicated_text, line_numbers) in enumerate(cases)
    ]
    data_dir = corpora.write_folder(tmp_path, documents=documents)
    assert_rows(queries.deduplicated_lines(spark, data_dir), expected)


def test_removes_only_duplicate_lines_from_edge_case_rows(spark, tmp_path):
    line = "A line that is long enough to count."
    expected_changes = {
        (100, f"{line}\n\n{' ' * 30}\nshort\n{line}!"): (f"\n{' ' * 30}\nshort", "0,4"),
        (101, "y" + "x" * 4999 + "y"): ("", "0"),
    }
    rows = [
        *corpora.edge_case_rows(),
        (None, line),
        (102, "zz" + "x" * 4999 + "z"),
        *expected_changes,
        *expected_changes,
    ]
    expected_changes[rows[9]] = (
        "a b c d e a b c d e a b c d e f\n\n \nsame\n \nsame ",
        "4",
    )

    def expected_row(row: tuple) -> tuple:
        text, line_numbers = expected_changes.get(row, (row[1], ""))
        return (
            row[0],
            text,
            len(line_numbers.split(",")) if line_numbers else 0,
            line_numbers,
        )

    data_dir = corpora.write_folder(
        tmp_path, documents=corpora.create_documents_df(spark, rows)
    )
    assert_rows(queries.deduplicated_lines(spark, data_dir), map(expected_row, rows))
