"""Extract the main text of web pages by removing site-wide boilerplate.

Each page is parsed once into text blocks and hashes of its element subtrees. The hashes are counted
per host, and subtrees that appear on many of a host's pages are removed as its template
(Bar-Yossef and Rajagopalan, 2002). Counting misses reader comments and boilerplate on hosts with
few pages; these are removed if the markup identifies them or places them outside the article.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from evenbook.llm.arrays import chunk_batches
from evenbook.llm.html_blocks import parse_page
from evenbook.llm.text import text_or_empty
from evenbook.session.scratch import materialize, materialize_all

_HOST_PATTERN = r"^\s*(?:[a-zA-Z][a-zA-Z0-9+.-]*:)?//(?:[^/?#]*@)?(\[[^\]]*\]|[^/?#:]+)"
_CHUNK_BYTES = 2**21
_PARSED_SCHEMA = """page_id long, url string, blocks array<struct<text string, is_main boolean>>, subtrees
    array<struct<hash long, slot long, in_article boolean, size int, first int, end int>>"""
_ROTATING_SHARE, _MAX_ROTATING_TEXT = 0.8, 0.25


def extract_main_text(pages: DataFrame, **thresholds) -> DataFrame:
    """Extract ``text`` from ``html``, along with ``page_id``, ``url`` and ``n_template_blocks``.

    The text is the remaining blocks in page order, with character references decoded and whitespace
    collapsed to single spaces. Null or empty HTML gives empty text, and long pages are parsed in
    full. A page whose URL is null or has no host belongs to no site and has no template. Duplicate
    rows and null ids are preserved, other columns are ignored, and empty input gives empty output.
    ``thresholds`` are passed to :func:`find_templates`.
    """
    parsed = parse_pages(pages)
    # Materialize the templates so Spark knows their size and can broadcast or split skewed hosts.
    return remove_templates(parsed, materialize(find_templates(parsed, **thresholds)))


def parse_pages(pages: DataFrame) -> DataFrame:
    """Parse pages into ``blocks``, ``subtrees`` and ``host``, materializing to avoid reparsing."""
    schema = to_arrow_schema(StructType.fromDDL(_PARSED_SCHEMA))

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_batches(batches, "html", _CHUNK_BYTES):
            blocks, subtrees = zip(*map(parse_page, chunk["html"].to_pylist()))
            yield pa.record_batch(
                [chunk["page_id"], chunk["url"], blocks, subtrees], schema
            )

    html = F.make_valid_utf8(text_or_empty("html")).alias("html")
    inputs = pages.select(
        F.col("page_id").cast("long"), F.col("url").cast("string"), html
    )
    host = F.nullif(F.lower(F.regexp_extract("url", _HOST_PATTERN, 1)), F.lit(""))
    parsed = materialize(
        inputs.mapInArrow(parse_batches, _PARSED_SCHEMA), compression="zstd"
    )
    return parsed.withColumn("host", host)


def find_templates(
    parsed: DataFrame,
    *,
    min_pages: int = 4,
    min_share: float = 0.3,
    article_share: float = 0.8,
) -> DataFrame:
    """Return each ``host`` with its ``template``: the hashes and slots of the subtrees to remove.

    A subtree must appear on at least ``min_pages`` and ``min_share`` of the host's pages. Inside a
    marked article the threshold is ``article_share``, which preserves frequently quoted paragraphs.
    Rotating ads and menus can reach the threshold together: their slot is part of the template if
    it holds little of the host's text and 80% of its subtrees each appear on ``min_pages`` pages.

    Pages are deduplicated by content; otherwise an article served at several URLs would become its
    own template. The share thresholds limit a template to a few times an average page's subtrees.
    """
    content_hash = F.expr("xxhash64(filter(blocks, block -> block.is_main).text)")
    fingerprint_expr = "struct(s.hash, s.slot, s.in_article, s.size)"
    distinct_pages = materialize(
        parsed.where("host IS NOT NULL AND size(blocks) > 0")
        .groupBy("host", content_hash.alias("content"))
        .agg(
            F.expr(
                f"min(array_distinct(transform(subtrees, s -> {fingerprint_expr}))) AS marks"
            )
        )
    )
    site_stats = distinct_pages.groupBy("host").agg(
        F.count("*").alias("n_pages"),
        F.sum(F.array_max("marks.size")).alias("site_size"),
    )
    fingerprints = distinct_pages.select("host", F.inline("marks"))
    counts = fingerprints.groupBy(*fingerprints.columns).agg(F.count("*").alias("n"))
    counts, site_stats = materialize_all(
        counts.where("n > 1 OR slot IS NOT NULL"), site_stats
    )

    required_share = F.when(F.col("in_article"), article_share).otherwise(min_share)
    subtrees = counts.groupBy("host", "hash", required_share.alias("share")).agg(
        F.sum("n").alias("n")
    )
    slots = counts.dropna(subset="slot").groupBy("host", F.col("slot").alias("hash"))
    slots = slots.agg(
        F.lit(min_share).alias("share"),
        F.sum("n").alias("n"),
        F.sum(F.col("n") * F.col("size")).alias("size"),
        F.sum(F.when(F.col("n") >= min_pages, F.col("n"))).alias("recurring"),
    ).where(F.col("recurring") >= _ROTATING_SHARE * F.col("n"))
    frequent = (
        subtrees.unionByName(slots, allowMissingColumns=True)
        .where(F.col("n") >= min_pages)
        .join(site_stats, "host")
        .where(
            f"n >= share * n_pages AND zeroifnull(size) <= {_MAX_ROTATING_TEXT} * site_size"
        )
    )
    return (
        materialize(frequent)
        .groupBy("host")
        .agg(F.collect_list("hash").alias("template"))
    )


def remove_templates(parsed: DataFrame, templates: DataFrame) -> DataFrame:
    """Remove each page's template subtrees and concatenate the remaining main blocks."""
    deleted_expr = (
        "filter(subtrees, s -> arrays_overlap(template, array(s.hash, s.slot)))"
    )
    remaining_expr = "filter(blocks, (block, at) -> NOT exists(deleted, d -> d.first <= at AND at < d.end))"
    return (
        parsed.join(templates, "host", "left")
        # Use explode so that the array is evaluated once per page instead of once per block.
        .withColumn("deleted", F.explode(F.array(F.expr(deleted_expr))))
        .withColumn("own", F.expr(remaining_expr))
        .selectExpr(
            "page_id",
            "url",
            "array_join(filter(own, block -> block.is_main).text, ' ') AS text",
            "bigint(size(blocks) - size(own)) AS n_template_blocks",
        )
    )
