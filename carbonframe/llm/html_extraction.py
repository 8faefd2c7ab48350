"""Extract the main text of web pages by detecting and removing each site's template."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_except,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count_distinct,
    exists,
    flatten,
    inline,
    length,
    lit,
    regexp_extract,
    sequence,
    size,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from carbonframe.functions.text import ascii_lower, blank_to_null
from carbonframe.llm.batches import split_batches
from carbonframe.llm.columns import remove_at_positions
from carbonframe.llm.html_blocks import parse_page
from carbonframe.operators.joins import skew_join
from carbonframe.workspace import broadcast_if_small, materialize

_HOST_PATTERN = (
    r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#]*@)?(\[[^\]]*\]|[^/?#:\s]*)"
)
_PARSED_SCHEMA = (
    "version bigint, has_core boolean, blocks array<string>, furniture array<int>, subtrees "
    "array<struct<hash: bigint, outline: bigint, slot: bigint, in_article: boolean, first: int, "
    "end: int>>"
)


@dataclass(frozen=True)
class TemplateThresholds:
    """Thresholds for assigning a subtree to a site template. Pages with equal text count once."""

    # Minimum number and fraction of a host's pages that must contain the subtree, or contain its
    # outline outside the article.
    min_pages: int = 3
    min_share: float = 0.5
    # Stricter thresholds apply inside a marked article, because articles can quote each other.
    min_article_pages: int = 6
    min_article_share: float = 0.7
    # Rotating content such as ads: if recurring subtrees fill ``min_slot_share`` of a layout slot,
    # each only needs to appear on ``min_turn_share`` of the pages.
    min_slot_share: float = 0.8
    min_turn_share: float = 0.002


def extract_main_text(
    pages: DataFrame,
    thresholds: TemplateThresholds = TemplateThresholds(),
    use_markup: bool = True,
) -> DataFrame:
    """Return each page's ``page_id``, ``url``, ``text``, ``n_chars`` and removed block counts.

    Block-level subtrees are hashed and counted per host. Recurring subtrees are removed, and their
    blocks are counted in ``n_template_blocks``. Each subtree has two hashes: a content hash of its
    tags and text, and a structural hash (the outline) of its layout position and tags. Outlines
    detect menus, ads and footers whose wording varies between pages. Because articles also share
    outlines, an outline is counted only outside the page core, which is the innermost element with
    the title and most of the text. Outline matches never remove anything from a core, a marked
    article or main section, or a page without a title. On pages that mark neither an article nor a
    main section, they never remove prose.

    With ``use_markup``, blocks are also removed if they are marked as a menu, header, footer,
    sidebar, notice, ad, form or comment, or fall outside the article. These additional blocks are
    counted in ``n_marked_blocks``. This handles hosts with few pages and boilerplate that never
    repeats. Character references are decoded, whitespace within a block is collapsed, and blocks
    are joined with newlines. ``<br>`` ends a block.

    Pages are parsed in full regardless of length, nesting depth or malformed markup. Null HTML
    produces empty text. Template detection skips pages whose URL is null or has no host. Each input
    row produces one output row, even if its id is null or duplicated. Other columns are ignored,
    and empty input produces empty output.
    """

    def is_template(subtree: Column) -> Column:
        keys = array(
            xxhash64(subtree["hash"], subtree["in_article"]), subtree["outline"]
        )
        return exists(keys, lambda key: array_contains("template", key))

    parsed_df = materialize(_parse_pages(pages, use_markup), compression="zstd")
    templates_df = broadcast_if_small(detect_site_templates(parsed_df, thresholds))
    template_subtrees = F.filter("subtrees", is_template)
    template_indices = flatten(
        transform(
            template_subtrees,
            lambda subtree: sequence(subtree["first"], subtree["end"] - 1),
        )
    )
    content_blocks = remove_at_positions(col("blocks"), concat("deleted", "furniture"))
    return (
        parsed_df.join(templates_df, "host", "left")
        .withColumn("deleted", array_distinct(template_indices))
        .withColumn("text", concat_ws("\n", content_blocks))
        .select(
            "page_id",
            "url",
            "text",
            length("text").cast("bigint").alias("n_chars"),
            size("deleted").cast("bigint").alias("n_template_blocks"),
            size(array_except("furniture", "deleted"))
            .cast("bigint")
            .alias("n_marked_blocks"),
        )
    )


def detect_site_templates(
    parsed_df: DataFrame, thresholds: TemplateThresholds
) -> DataFrame:
    """Return each ``host`` with a ``template`` array of its recurring subtree and outline keys.

    Each key must appear on a minimum fraction of the host's pages, so the array does not grow with
    the page count.
    """
    valid_pages_df = parsed_df.where(col("host").isNotNull() & (size("subtrees") > 0))
    host_counts_df = valid_pages_df.groupBy("host").agg(
        count_distinct("version").alias("host_pages")
    )
    subtrees_df = valid_pages_df.select(
        "host", "version", "has_core", inline("subtrees")
    )
    recurring_df = _find_recurring_subtrees(subtrees_df, thresholds).unionByName(
        _find_recurring_outlines(subtrees_df, thresholds)
    )
    return (
        skew_join(recurring_df, host_counts_df, "host")
        .where(col("pages") / col("host_pages") >= col("min_share"))
        .groupBy("host")
        .agg(collect_list("key").alias("template"))
    )


def _find_recurring_subtrees(
    subtrees_df: DataFrame, thresholds: TemplateThresholds
) -> DataFrame:
    """Return each recurring subtree's ``key``, ``pages`` count and required ``min_share``."""
    counts_df = materialize(
        subtrees_df.groupBy("host", "hash", "in_article").agg(
            count_distinct("version").alias("pages"), F.min("slot").alias("slot")
        )
    )
    page_count = col("pages")
    in_article = col("in_article")
    is_recurring = page_count >= thresholds.min_pages
    slot_shares_df = counts_df.groupBy("host", "slot").agg(
        (F.sum(when(is_recurring, page_count)) / F.sum(page_count)).alias("slot_share")
    )
    is_rotating_slot = col("slot_share") >= thresholds.min_slot_share
    min_share = (
        when(in_article, thresholds.min_article_share)
        .when(is_rotating_slot, min(thresholds.min_turn_share, thresholds.min_share))
        .otherwise(thresholds.min_share)
    )
    frequent_df = counts_df.where(
        is_recurring & (~in_article | (page_count >= thresholds.min_article_pages))
    )
    return skew_join(frequent_df, slot_shares_df, ["host", "slot"]).select(
        "host",
        xxhash64("hash", "in_article").alias("key"),
        page_count,
        min_share.alias("min_share"),
    )


def _find_recurring_outlines(
    subtrees_df: DataFrame, thresholds: TemplateThresholds
) -> DataFrame:
    """Return ``key``, ``pages`` and ``min_share`` for outlines that recur outside the page core."""
    return (
        subtrees_df.where(col("has_core") & col("outline").isNotNull())
        .groupBy("host", col("outline").alias("key"))
        .agg(count_distinct("version").alias("pages"))
        .where(col("pages") >= thresholds.min_pages)
        .withColumn("min_share", lit(thresholds.min_share))
    )


def _parse_pages(pages: DataFrame, use_markup: bool) -> DataFrame:
    host = blank_to_null(ascii_lower(regexp_extract("url", _HOST_PATTERN, 1)))
    input_df = pages.select(
        "page_id", "url", host.alias("host"), coalesce("html", lit("")).alias("html")
    )
    parsed_schema = StructType.fromDDL(_PARSED_SCHEMA)
    arrow_schema = to_arrow_schema(parsed_schema)

    def parse_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "html"):
            records = [
                parse_page(html, use_markup) for html in batch["html"].to_pylist()
            ]
            metadata = batch.drop_columns("html")
            parsed = pa.RecordBatch.from_pylist(records, arrow_schema)
            yield pa.record_batch(
                metadata.columns + parsed.columns,
                metadata.schema.names + parsed.schema.names,
            )

    return input_df.mapInArrow(
        parse_batches, StructType([*input_df.drop("html").schema, *parsed_schema])
    )
