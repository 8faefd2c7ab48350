"""Small test corpora. All text is synthetic."""

from __future__ import annotations

from collections.abc import Iterable
from pathlib import Path
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit, when

from carbonframe.sources.tables import create_local_df, table_path

Row = tuple[int | None, str | None]

# Column names that the operators use internally.
COLLIDING_COLUMN_NAMES = (
    "doc",
    "finding_0",
    "Finding_1",
    "score",
    "spans",
    "name",
    "key",
    "length",
    "a.b",
)

_SYLLABLES = "ba ce di fo gu ha je ki lo mu né pö ra se ti vu".split()


def generate_text(rng: Random, num_words: int) -> str:
    syllable_counts = (rng.randint(1, 4) for _ in range(num_words))
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=count)) for count in syllable_counts
    )


def generate_private_keys(rng: Random) -> list[str]:
    """Generate fake private keys: plain, encrypted, escaped, quoted, truncated and very large."""

    def build_key_lines(*headers: str, num_lines: int = 3) -> list[str]:
        body = (
            "BODY" + "".join(rng.choices("GHIJKLxyz+/", k=60)) for _ in range(num_lines)
        )
        return [
            "-----BEGIN RSA PRIVATE KEY-----",
            *headers,
            *body,
            "-----END RSA PRIVATE KEY-----",
        ]

    encryption_headers = "Proc-Type: 4,ENCRYPTED", "DEK-Info: AES-128-CBC,0F1E2D3C", ""
    multiline_keys = (
        build_key_lines(),
        build_key_lines(),
        build_key_lines(*encryption_headers),
        build_key_lines(*encryption_headers)[:-1],
        build_key_lines(num_lines=5000),
    )
    escaped_keys = build_key_lines(), build_key_lines()[:-1]
    return [
        *map("\n".join, multiline_keys),
        *map("\\n".join, escaped_keys),
        "\n> ".join(build_key_lines()),
    ]


def edge_case_rows() -> list[Row]:
    """Return null, empty, very long and unusual Unicode texts with null, duplicate and extreme ids."""
    rng = Random(0)
    texts = [
        None,
        "",
        " \t\r\n\x0b\x0c",
        "one",
        "Two  words ",
        "ÉCOLE İstanbul ΟΔΟΣ Straße \u212a e\u0301",
        "école İstanbul ΟΔΟΣ Straße \u212a e\u0301",
        "no\u00a0break\u2003em \u0085 next\u2028line \x00 nul \x1c 😀 𝒳 漢字",
        "▁marked▁▁words <s> </s> <unk> <|endoftext|> it's 12,345.6\r\nnext",
        "a b c d e a b c d e a b c d e f\n\n \nsame\nsame\n \nsame ",
        "word " * 3000,
        "x" * 5000,
        "\n".join(generate_text(rng, 40) for _ in range(400)),
    ]
    duplicate_text = generate_text(rng, 30)
    id_edge_cases = [
        (None, "no id at all"),
        (None, None),
        (50, duplicate_text),
        (50, duplicate_text),
        (50, "same id"),
    ]
    return [
        *enumerate(texts),
        *id_edge_cases,
        (-(2**63), duplicate_text.upper()),
        (2**63 - 1, "ONE"),
    ]


def create_documents_df(spark: SparkSession, rows: Iterable[Row]) -> DataFrame:
    """Create a documents table with null metadata and extra columns to test name collisions."""
    df = create_local_df(spark, rows, "doc_id bigint, text string").coalesce(3)
    return df.select(
        "*",
        when(col("doc_id") % 2 == 0, "en").alias("lang"),
        lit(None).cast("string").alias("source"),
        length("text").cast("bigint").alias("n_chars"),
        *(lit("extra").alias(name) for name in COLLIDING_COLUMN_NAMES),
    )


def create_labels_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return create_local_df(spark, rows, "doc_id bigint, quality int, toxic int")


def write_folder(folder: Path, **tables: DataFrame) -> str:
    for name, df in tables.items():
        df.write.parquet(table_path(str(folder), name))
    return str(folder)
