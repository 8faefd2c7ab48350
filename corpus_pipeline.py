"""From raw documents to packed training sequences.

Each stage takes the session, the previous stage's output documents, and the input table directory.
All stages except the last preserve their input columns, including extra ones. Null texts are
treated as empty, and empty input produces empty output. See each operator for how it handles null
and duplicate ids.

    python corpus_pipeline.py TABLES OUTPUT
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from carbonframe.llm import (
    line_dedup,
    packing,
    secret_scan,
    simhash,
    toxicity,
    vocabularies,
)
from carbonframe.llm.tables import read_documents, read_labels
from carbonframe.session import build_session
from carbonframe.sources.tables import table_path
from carbonframe.workspace import new_scratch_path


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a classifier, excluding held-out labels, and drop documents it classifies as toxic."""
    train_labels = read_labels(spark, sf_dir).filter(~toxicity.is_held_out())
    return toxicity.drop_toxic(docs, toxicity.train(docs, train_labels))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate lines, keeping the first occurrence, and drop documents that lose all words.

    The BEGIN and END lines of private keys are kept so the secret scan can still detect the keys.
    """
    duplicate_lines = line_dedup.find_duplicate_lines(
        docs, spared=secret_scan.KEY_BOUNDARY_PATTERN
    )
    return line_dedup.remove_lines(docs, duplicate_lines, drop_emptied=True)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-id document in each SimHash group. Texts with no words form one group."""
    return simhash.keep_first_per_group(docs, simhash.find_near_duplicate_groups(docs))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace every credential with a placeholder. No documents are dropped."""
    return secret_scan.redact_secrets(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with token ids and position in a 2048-token sequence."""
    return packing.pack_documents(docs, vocabularies.load_word_bpe(), with_ids=True)


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", drop_near_duplicates),
    ("secret_scan", redact_secrets),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the packed chunks.

    Each stage writes a table named after it, which must not already exist, and the next stage reads
    it back. ``output_dir`` defaults to a new scratch path under the shared directory.
    """
    target_dir = output_dir or new_scratch_path(spark, "corpus")
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        result = stage(spark, docs, sf_dir)
        result.write.parquet(table_path(target_dir, name))
        docs = spark.read.schema(result.schema).parquet(table_path(target_dir, name))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="folder that gets one table per stage")
    args = parser.parse_args()
    run(build_session(), args.tables, args.output)


if __name__ == "__main__":
    main()
