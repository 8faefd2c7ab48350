"""Queries that run the corpus operators on a data directory and return compact, auditable results."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, format_string, sha2, size, transform

from carbonframe.llm import (
    exact_dedup,
    fill_in_middle,
    filter_audit,
    html_extraction,
    line_dedup,
    packing,
    quality,
    quality_classifier,
    secret_scan,
    sentence_pieces,
    shards,
    simhash,
    toxicity,
    vocabularies,
)
from carbonframe.llm.tables import read_documents, read_labels, read_pages
from carbonframe.workspace import materialize, new_scratch_path


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each document against quality rules with cutoffs certified for its language."""
    return quality.evaluate_quality(
        read_documents(spark, data_dir), read_labels(spark, data_dir)
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity using a model trained without the held-out labels."""
    documents = read_documents(spark, data_dir)
    labels = read_labels(spark, data_dir).filter(~toxicity.is_held_out())
    scored_df = toxicity.score_documents(documents, toxicity.train(documents, labels))
    return scored_df.select(
        "doc_id", toxicity.is_held_out().alias("held_out"), "score", "predicted"
    )


def sentence_piece_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, and return digests of its token ids and decoded text."""
    model = vocabularies.load_piece_bpe(tokenizer_dir)
    encoded_df = sentence_pieces.encode(
        read_documents(spark, data_dir), model, round_trip=True
    )
    return encoded_df.select(
        "doc_id",
        size("ids").cast("bigint").alias("n_tokens"),
        sha2(_join_numbers(col("ids"), " "), 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page, removing site boilerplate."""
    return html_extraction.extract_main_text(read_pages(spark, data_dir))


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 2048-token sequences, splitting longer documents into pieces."""
    vocabulary = vocabularies.load_word_bpe(tokenizer_dir)
    return packing.pack_documents(read_documents(spark, data_dir), vocabulary)


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find credential spans in each document, with counts and a digest for the generic rules."""
    generic_kinds = [rule.kind for rule in secret_scan.GENERIC_RULES]

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return concat_ws(
            ",",
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
        )

    return secret_scan.find_secrets(read_documents(spark, data_dir)).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in generic_kinds
        ),
        sha2(format_spans(filter_spans(*generic_kinds)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the minimum id in its near-duplicate group."""
    return simhash.find_near_duplicate_groups(read_documents(spark, data_dir)).select(
        "doc.doc_id",
        format_string("%016x", "fingerprint").alias("fingerprint"),
        col("first.doc_id").alias("component_id"),
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with exact and near duplicates of earlier lines removed."""
    documents = read_documents(spark, data_dir).select("doc_id", "text")
    duplicate_lines = line_dedup.find_duplicate_lines(documents)
    return line_dedup.remove_lines(documents, duplicate_lines, report="removed").select(
        "doc_id",
        "text",
        size("removed").cast("bigint").alias("n_removed_lines"),
        _join_numbers(col("removed"), ",").alias("removed_lines"),
    )


def training_shards(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents as shuffled binary sequences of 2048 tokens, and return their index."""
    index = shards.write_shards(
        read_documents(spark, data_dir),
        vocabularies.load_byte_bpe(tokenizer_dir),
        output_dir or new_scratch_path(spark, "shards"),
    )
    return index.withColumn("doc_ids", _join_numbers(col("doc_ids"), ","))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the copy retained by exact deduplication, ignoring ASCII case."""
    return exact_dedup.exact_duplicates(read_documents(spark, data_dir))


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count removals per source at each step of every possible ordering of the five filters."""
    return filter_audit.audit_filters(
        read_documents(spark, data_dir), read_labels(spark, data_dir)
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for quality using boosted trees trained without the held-out labels."""
    held_out = quality_classifier.is_held_out()
    features_df = materialize(
        quality_classifier.extract_features(read_documents(spark, data_dir))
    )
    forest = quality_classifier.train(
        features_df, read_labels(spark, data_dir).filter(~held_out)
    )
    scored_df = quality_classifier.score_documents(features_df, forest)
    return scored_df.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def fill_in_middle_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the fill-in-the-middle transform and return digests of the output and restored text."""
    return fill_in_middle.transform_documents(read_documents(spark, data_dir)).select(
        "doc_id",
        "n",
        "form",
        "prefix_chars",
        "middle_chars",
        sha2("output", 256).alias("output_sha256"),
        sha2(fill_in_middle.restore_text(), 256).alias("restored_sha256"),
    )


def _join_numbers(numbers: Column, separator: str) -> Column:
    return concat_ws(separator, numbers.cast("array<string>"))
