"""Extract the main text of web pages by removing each site's template.

Block-level subtrees are hashed, the hashes are counted per host, and subtrees that recur across
many of a host's pages are removed (Gibson, Punera and Tomkins, "The volume and evolution of web
page templates", WWW 2005). Frequency cannot detect page-specific boilerplate, such as reader
comments, or templates on hosts with few pages, so the remaining content is then filtered using
the page's own markup.

Pages are read twice, once to count and once to extract, so that only hashes are materialized.
"""

from __future__ import annotations

from dataclasses import dataclass

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseloom.llm.corpus import materialize_for_join
from caseloom.llm.html_outline import Outline
from caseloom.operators.skew import salted_join
from caseloom.sources.scratch import materialize

_HOST = r"^\s*(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?(?:www\.)?(\[[^\]]*\]|[^/?#:\s]*)"
_SUBTREE = pa.struct(
    [("slot", pa.int64()), ("digest", pa.int64()), ("in_article", pa.bool_())]
)
_HASHES = pa.struct([("story", pa.int64()), ("subtrees", pa.list_(_SUBTREE))])
_HASHES_TYPE = (
    "story long, subtrees array<struct<slot: long, digest: long, in_article: boolean>>"
)


@dataclass(frozen=True)
class TemplateThresholds:
    """Thresholds for detecting a host's template. Pages with the same main text count once.

    A subtree must appear in the same slot (DOM position) on at least `min_pages` pages. It is then
    classified as template if it appears on `share` of the host's pages, or if recurring subtrees
    account for `share` of that slot, as with rotating ads. Inside an `article`, only the first
    rule applies and the minimum is `min_article_pages`. A short article next to a much longer one
    is treated as a single subtree outside an article.
    """

    min_pages: int = 3
    min_article_pages: int = 10
    share: float = 0.8


def extract_main_text(
    pages: DataFrame,
    thresholds: TemplateThresholds = TemplateThresholds(),
    trust_markup: bool = True,
) -> DataFrame:
    """Return `page_id`, `url`, the main `text`, its `n_chars` and `n_template_subtrees` removed.

    Character references are decoded, whitespace within a block is collapsed, and blocks are
    joined by a blank line. Scripts, styles and hidden elements are always excluded. With
    `trust_markup`, so is boilerplate identified by tags, roles or class names.

    Returns one row per input row, regardless of id. A null `html` yields an empty text. A page
    whose `url` is null or has no host has no template and is filtered by its markup alone.
    """
    keyed_pages = pages.select(
        "page_id",
        "url",
        F.make_valid_utf8("html").alias("html"),
        F.coalesce(F.regexp_extract(F.lower("url"), _HOST, 1), F.lit("")).alias("host"),
        F.xxhash64("page_id", "url", "html").alias("page"),
    )

    @F.arrow_udf("string")
    def main_text_udf(
        htmls: pa.Array, hosts: pa.Array, templates: pa.Array
    ) -> pa.Array:
        texts = (
            Outline(html.as_py(), host.as_py()).main_text(
                set(digests.as_py() or ()), trust_markup
            )
            for html, host, digests in zip(htmls, hosts, templates)
        )
        return pa.array(texts, pa.string())

    page_templates = materialize_for_join(
        _find_template_subtrees(keyed_pages, thresholds), "page-templates"
    )
    joined = keyed_pages.join(page_templates, "page", "left")
    return joined.withColumn("text", main_text_udf("html", "host", "template")).select(
        "page_id",
        "url",
        "text",
        F.length("text").cast("long").alias("n_chars"),
        F.coalesce(F.array_size("template"), F.lit(0)).alias("n_template_subtrees"),
    )


def _page_hashes(html: str | None, host: str) -> dict:
    outline = Outline(html, host)
    # Exclude side articles so duplicate pages hash the same even when their teasers differ.
    main_text = outline.main_text(outline.side_articles)
    return {
        "story": xxhash.xxh3_64_intdigest(main_text.encode()) >> 1,
        "subtrees": sorted(
            {(s.slot, s.digest, s.in_article) for s in outline.subtrees}
        ),
    }


def _find_template_subtrees(
    keyed_pages: DataFrame, thresholds: TemplateThresholds
) -> DataFrame:
    """Collect the template subtree digests of each `page` into a `template` array."""

    @F.arrow_udf(_HASHES_TYPE)
    def hash_udf(htmls: pa.Array, hosts: pa.Array) -> pa.Array:
        hashes = (
            _page_hashes(html.as_py(), host.as_py()) for html, host in zip(htmls, hosts)
        )
        return pa.array(hashes, _HASHES)

    hashed = keyed_pages.filter(F.col("host") != "").withColumn(
        "hashes", hash_udf("html", "host")
    )
    hashed = materialize(hashed.select("page", "host", "hashes.*"), "subtrees")
    template_digests = materialize(
        _find_template_digests(hashed, thresholds), "templates"
    )
    page_digests = hashed.select("page", F.explode("subtrees.digest").alias("digest"))
    matched = salted_join(page_digests, template_digests, "digest", "left_semi")
    return matched.groupBy("page").agg(F.collect_set("digest").alias("template"))


def _find_template_digests(
    hashed: DataFrame, thresholds: TemplateThresholds
) -> DataFrame:
    """Return the `digest` of every template subtree. Digests and slots are already host-scoped."""
    deduped = hashed.groupBy("host", "story").agg(
        F.min_by("subtrees", "page").alias("subtrees")
    )
    counts = deduped.select("host", F.inline("subtrees"))
    counts = materialize(counts.groupBy(counts.columns).count(), "subtree-counts")
    n_pages = F.col("count")
    in_article = F.col("in_article")
    min_pages = F.when(in_article, thresholds.min_article_pages).otherwise(
        thresholds.min_pages
    )

    hosts = hashed.groupBy("host").agg(F.count_distinct("story").alias("host_pages"))
    hosts = materialize(hosts, "hosts")
    slots = counts.groupBy("slot").agg(
        (F.sum(F.when(n_pages >= min_pages, n_pages)) / F.sum(n_pages)).alias(
            "recurring_share"
        )
    )
    candidates = salted_join(
        salted_join(counts.filter(n_pages >= min_pages), slots, "slot"), hosts, "host"
    )
    is_sitewide = n_pages >= thresholds.share * F.col("host_pages")
    is_rotating = ~in_article & (F.col("recurring_share") >= thresholds.share)
    return candidates.filter(is_sitewide | is_rotating).select("digest")
