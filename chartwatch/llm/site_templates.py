"""Main text extraction from web pages by removing site-wide boilerplate.

DOM subtrees are hashed per page and counted per host (Gibson et al. 2005). Only the hashes are
shuffled; the pages are read a second time to remove the recurring subtrees.
"""

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartwatch.llm.main_text import PageLayout
from chartwatch.operators.lookup import lookup_join
from chartwatch.session import materialize

_HOST_PATTERN = (
    r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?(\[[^\]]*\]|[^/?#:\s]+)"
)
_SUBTREES_TYPE = "ARRAY<STRUCT<subtree BIGINT, slot BIGINT, size INT, ends_slot INT, article BIGINT>>"
_SUBTREES_ARROW_TYPE = pa.list_(
    pa.struct(
        {
            "subtree": pa.int64(),
            "slot": pa.int64(),
            "size": pa.int32(),
            "ends_slot": pa.int32(),
            "article": pa.int64(),
        }
    )
)


@dataclass(frozen=True)
class RecurrenceThreshold:
    """How many of a host's distinct pages must contain a subtree for it to count as template."""

    min_pages: int
    min_share: float

    def is_met(self) -> Column:
        required_pages = F.greatest(
            F.lit(self.min_pages), self.min_share * F.col("host_pages")
        )
        return F.col("n_pages") >= required_pages


def learn_templates(
    pages: DataFrame,
    outside_article: RecurrenceThreshold = RecurrenceThreshold(
        min_pages=3, min_share=0.5
    ),
    within_article: RecurrenceThreshold = RecurrenceThreshold(
        min_pages=10, min_share=0.9
    ),
    pages_per_variant: int = 5,
) -> DataFrame:
    """Learn the ``template`` hashes and rotating ``slots`` per ``host`` from ``url, html`` rows.

    Articles quote one another, so subtrees inside article markup use a stricter threshold. Ads and
    teasers rotate, so no single one appears on many pages. Their layout slot is counted instead,
    provided the host has at least ``pages_per_variant`` pages per distinct subtree in that slot.

    Heavily duplicated articles also produce slots with few variants. Content is therefore removed
    from a slot only if most of its subtrees recur alongside different articles, and only up to the
    size of the longest such subtree.

    Duplicate pages count once. A template is at most ``2 / min_share`` times the size of an
    average page, regardless of how many pages the host has.
    """

    @F.arrow_udf(_SUBTREES_TYPE)
    def hash_subtrees(html: pa.Array) -> pa.Array:
        return pa.array(
            [_distinct_subtrees(PageLayout(page.as_py())) for page in html],
            _SUBTREES_ARROW_TYPE,
        )

    with_host = pages.select(_extract_host(), _valid_utf8_html()).where("host != ''")
    distinct_pages = materialize(
        with_host.select("host", hash_subtrees("html").alias("subtrees")).distinct()
    )
    host_counts = materialize(
        distinct_pages.groupBy("host").agg(F.count("*").alias("host_pages"))
    )
    grouped = distinct_pages.select("host", F.inline("subtrees")).groupBy(
        "host", "subtree", "slot"
    )
    occurrences = grouped.agg(
        F.count("*").alias("n_uses"),
        F.sum("ends_slot").alias("slot_pages"),
        F.expr("if(min(article) != max(article), max(size), NULL) AS shared_size"),
    )
    counts = occurrences.groupingSets(
        [["host", "subtree"], ["host", "slot"]], *occurrences.columns[:3]
    ).agg(
        F.expr("if(grouping(subtree) = 1, sum(slot_pages), sum(n_uses)) AS n_pages"),
        F.count("*").alias("n_variants"),
        F.expr(
            "if(2 * count(shared_size) > count(*), max(shared_size), -1) AS longest"
        ),
    )
    candidates = counts.withColumn("key", F.coalesce("subtree", "slot")).where(
        "n_pages > 1"
    )
    has_few_variants = pages_per_variant * F.col("n_variants") <= F.col("host_pages")
    is_template = (
        F.when(F.col("subtree").isNull(), outside_article.is_met() & has_few_variants)
        .when(F.col("subtree") % 2 == 0, outside_article.is_met())
        .otherwise(within_article.is_met())
    )
    recurring = lookup_join(
        candidates, host_counts, ["host"], f"pmod(key, {1 << 22})"
    ).where(is_template)
    template = F.expr("collect_list(subtree) AS template")
    slots = F.expr(
        "collect_list(struct(slot, longest)) FILTER (WHERE slot IS NOT NULL)"
    )
    return materialize(
        recurring.groupBy("host").agg(
            template, F.map_from_entries(slots).alias("slots")
        )
    )


def extract_main_text(
    pages: DataFrame, templates: DataFrame | None = None
) -> DataFrame:
    """Return ``page_id, url`` and the main ``text`` for each ``page_id, url, html`` row.

    Subtrees in the host's template are removed; by default, templates are learned from ``pages``.
    Boilerplate that varies too much to recur, such as comments, is removed if its markup
    identifies it. Character references are decoded, whitespace within a block is collapsed to one
    space, and blocks are joined with newlines.

    Null or empty pages give empty text. Pages without a host have no template. Duplicate rows are
    preserved, other columns are ignored, and empty input gives an empty result.
    """

    @F.arrow_udf("STRING")
    def extract_text(html: pa.Array, template: pa.Array, slots: pa.Array) -> pa.Array:
        texts = (
            PageLayout(page.as_py()).main_text(
                set(keys.as_py() or ()), dict(sizes.as_py() or ())
            )
            for page, keys, sizes in zip(html, template, slots)
        )
        return pa.array(texts, pa.string())

    templates = learn_templates(pages) if templates is None else templates
    with_host = pages.select("page_id", "url", _extract_host(), _valid_utf8_html())
    joined = lookup_join(
        with_host, templates, ["host"], f"pmod(xxhash64(page_id, url), {1 << 28})"
    )
    return joined.select(
        "page_id", "url", extract_text("html", "template", "slots").alias("text")
    )


def _distinct_subtrees(layout: PageLayout) -> list[tuple]:
    """Return a page's distinct subtrees, flagging the last per slot so the page is counted once."""
    subtrees = {
        key: (slot, layout.size(element)) for element, key, slot in layout.subtrees()
    }
    last_by_slot = {slot: key for key, (slot, _) in subtrees.items()}
    article = layout.article_key()
    return [
        (key, slot, size, int(last_by_slot[slot] == key), article)
        for key, (slot, size) in subtrees.items()
    ]


def _extract_host() -> Column:
    return F.lower(
        F.regexp_extract(F.coalesce("url", F.lit("")), _HOST_PATTERN, 1)
    ).alias("host")


def _valid_utf8_html() -> Column:
    return F.make_valid_utf8("html").alias("html")
