"""Main-text extraction by inferring each host's page template from token equivalence classes.

Based on Arasu and Garcia-Molina, "Extracting structured data from web pages", 2003. Tokens generated by the same part
of a template occur equally often on each page, so they share an occurrence vector. Equivalence classes that are
frequent and consistently ordered are considered valid and are nested to form the template. The remaining text fills
the template's slots, and the main text is the slot content of the element that contains most of it across the host.

Occurrence vectors are never materialised. Each is represented by a fingerprint of its hashed entries, which is
partially aggregated before the shuffle, so even a very large host is distributed across all tasks.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Sequence
from itertools import groupby, islice
from operator import attrgetter, itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from lotwise.llm.arrays import Batches, split_batches_by_bytes
from lotwise.llm.frames import clean_text_column
from lotwise.llm.markup import (
    ARTICLE,
    CONTAINER,
    HEADLINE,
    PROSE,
    TEXT,
    PageOutline,
    Token,
)
from lotwise.plans.joins import broadcast_if_small, skew_aware_join
from lotwise.sources.scratch import materialize

_HOST_PATTERN = r"^\s*(?:[a-zA-Z][\w+.-]*:)?(?://)?(?:[^/?#@]*@)?([^/?#:]*)"
_TOKEN_FIELDS = ("token", "parent", "kind", "count", "weight", "start", "stop")
_OUTLINE_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "host": pa.int64(),
        "tokens": pa.list_(pa.struct(dict.fromkeys(_TOKEN_FIELDS, pa.int64()))),
        "blocks": pa.list_(
            pa.struct(
                {"token": pa.int64(), "text": pa.string(), "is_headline": pa.bool_()}
            )
        ),
        "own_region": pa.int64(),
    }
)
_TEMPLATE_SCHEMA = pa.schema(
    {"host": pa.int64(), "fixed": pa.list_(pa.int64()), "regions": pa.list_(pa.int64())}
)
# Minimum fraction of a class's pages that must share the same token order for the class to be valid.
_MIN_ORDERED_SHARE = 0.9
# Fraction of its parent's text that a child must exceed to become the main region, without and with the headline.
_MIN_MAIN_TEXT_SHARE = 0.6
_MIN_HEADLINE_REGION_SHARE = 0.25


def extract_main_text(
    pages_df: DataFrame, min_pages: int = 3, min_share: float = 0.4
) -> DataFrame:
    """Return ``page_id``, ``url``, ``text``, ``n_chars`` and ``by_template`` for every row of ``pages_df``.

    ``text`` contains the article's blocks in document order, joined by newlines, with character references decoded and
    whitespace collapsed to single spaces. Scripts, styles, forms and elements marked up as a menu, header, footer,
    sidebar, notice, advert or comment are removed, as is the boilerplate text of the host's template.

    A class is frequent if it appears on at least ``min_pages`` pages and at least ``min_share`` of its host's pages.
    A page that matches no template, e.g. on a very small host or with a null url, falls back to single-page extraction
    and has ``by_template`` set to false. Null or empty html produces empty text, and html is never truncated. Duplicate
    rows and null ids are preserved, other columns are ignored, and empty input produces empty output.
    """
    url = F.col("url").cast("string")
    hostname = F.lower(F.regexp_extract(url, _HOST_PATTERN, 1))
    host_hash = F.when(hostname != "", F.xxhash64(hostname)).alias("host")
    parsed_df = pages_df.select(
        F.col("page_id").cast("long"), url, host_hash, clean_text_column("html")
    )
    parsed_df = parsed_df.mapInArrow(
        _parse_page_outlines, from_arrow_schema(_OUTLINE_SCHEMA)
    )
    outlines_df = materialize(
        parsed_df.withColumn("page", F.monotonically_increasing_id()),
        compression="zstd",
    )

    occurrences_df = outlines_df.where(F.col("host").isNotNull()).select(
        "host", "page", F.posexplode("tokens")
    )
    occurrences_df = occurrences_df.select("host", "page", "pos", "col.*")
    frequent_df = materialize(
        _find_frequent_classes(occurrences_df, min_pages, min_share)
    )
    valid_df = frequent_df.join(
        _find_ordered_classes(occurrences_df, frequent_df), "class", "left_semi"
    )
    # Skew is bounded: a host has at most (average tokens per page) / min_share frequent tokens.
    by_host_df = valid_df.repartition("host").sortWithinPartitions("host", "token")
    templates_df = materialize(
        by_host_df.mapInArrow(
            _build_host_templates, from_arrow_schema(_TEMPLATE_SCHEMA)
        )
    )
    return _apply_templates(
        outlines_df,
        broadcast_if_small(templates_df, 8 + F.size("fixed") + F.size("regions")),
    )


def _find_frequent_classes(
    occurrences_df: DataFrame, min_pages: int, min_share: float
) -> DataFrame:
    """Return frequent tokens with their per-host totals. Tokens with the same occurrence vector share a ``class``."""
    entry_hash = F.xxhash64("page", "count")
    token_stats_df = occurrences_df.groupBy("host", "token", "parent").agg(
        F.max("kind").alias("kind"),
        F.count("*").alias("pages"),
        F.sum("count").alias("count"),
        F.sum("weight").alias("weight"),
        F.xxhash64("host", F.count("*"), F.sum("count"), F.bit_xor(entry_hash)).alias(
            "class"
        ),
    )
    page_counts_df = (
        occurrences_df.where(F.col("pos") == 0)
        .groupBy("host")
        .agg(F.count("*").alias("host_pages"))
    )
    is_frequent = F.col("pages") >= min_share * F.col("host_pages")
    return skew_aware_join(
        token_stats_df.where(F.col("pages") >= min_pages),
        page_counts_df,
        "host",
        where=[is_frequent],
    ).drop("host_pages")


def _find_ordered_classes(
    occurrences_df: DataFrame, frequent_df: DataFrame
) -> DataFrame:
    """Return the classes that contain markup tokens and have them in the same order on nearly all their pages."""
    is_markup = F.col("kind") != TEXT
    classes_df = broadcast_if_small(
        frequent_df.where(is_markup).select("token", "class")
    )
    members_df = skew_aware_join(
        occurrences_df.where(is_markup).select("page", "pos", "token"),
        classes_df,
        "token",
    )
    order_hash = F.xxhash64(
        F.sort_array(F.collect_list(F.struct("pos", "token")))["token"]
    )
    order_counts_df = (
        members_df.groupBy("page", "class")
        .agg(order_hash.alias("order"))
        .groupBy("class", "order")
        .count()
    )
    agreement_df = order_counts_df.groupBy("class").agg(
        (F.max("count") / F.sum("count")).alias("agreement")
    )
    return agreement_df.where(F.col("agreement") >= _MIN_ORDERED_SHARE)


def _apply_templates(outlines_df: DataFrame, templates_df: DataFrame) -> DataFrame:
    """Extract the non-boilerplate blocks from the first main region present on each page.

    Headlines outside the region are also included, unless the region is marked up as an article.
    """

    def is_main_text(block: Column, block_index: Column) -> Column:
        in_region = block_index.between(F.col("span.start"), F.col("span.stop") - 1)
        is_boilerplate = F.array_contains("fixed", block["token"]).eqNullSafe(True)
        return (
            in_region | (block["is_headline"] & (F.col("span.kind") != ARTICLE))
        ) & ~is_boilerplate

    joined_df = skew_aware_join(outlines_df, templates_df, "host", "left")
    joined_df = joined_df.withColumn(
        "region", F.get(F.array_intersect("regions", "tokens.token"), 0)
    )
    region_position = F.array_position(
        "tokens.token", F.coalesce("region", "own_region")
    )
    joined_df = joined_df.withColumn(
        "span", F.element_at("tokens", region_position.cast("int"))
    )
    text_df = joined_df.withColumn(
        "text", F.array_join(F.filter("blocks", is_main_text)["text"], "\n")
    )
    n_chars = F.length("text").cast("long")
    by_template = F.col("region").isNotNull()
    return text_df.select(
        "page_id",
        "url",
        "text",
        n_chars.alias("n_chars"),
        by_template.alias("by_template"),
    )


def _parse_page_outlines(batches: Batches) -> Batches:
    get_token_fields = attrgetter(*_TOKEN_FIELDS)
    for batch in split_batches_by_bytes(batches, "html"):
        pages = list(
            map(
                PageOutline,
                batch["html"].to_pylist(),
                batch["host"].fill_null(0).to_pylist(),
            )
        )
        tokens = [list(map(get_token_fields, page.tokens.values())) for page in pages]
        outline_columns = [
            tokens,
            [page.blocks for page in pages],
            list(map(_find_single_page_region, pages)),
        ]
        yield pa.record_batch(
            [batch["page_id"], batch["url"], batch["host"], *outline_columns],
            schema=_OUTLINE_SCHEMA,
        )


def _find_single_page_region(page: PageOutline) -> int:
    """Return the main region of a page, treating it as the only page on its host."""
    children = _group_tokens_by_parent(page.tokens.values())
    return _find_main_regions(children[0][0], children, dict.fromkeys(page.tokens, 1))[
        0
    ]


def _build_host_templates(batches: Batches) -> Batches:
    rows = (row for batch in batches for row in batch.to_pylist())
    templates = filter(
        None,
        (
            _build_host_template(host, list(host_rows))
            for host, host_rows in groupby(rows, itemgetter("host"))
        ),
    )
    while chunk := list(islice(templates, 1024)):
        yield pa.RecordBatch.from_pylist(chunk, _TEMPLATE_SCHEMA)


def _build_host_template(host: int, rows: Sequence[dict]) -> dict | None:
    """Build the template tree from a host's valid classes, and return its boilerplate tokens and main regions.

    A text token is boilerplate (``fixed``) only if it is in the same class as its parent element. Any other text is
    slot content, however often it repeats. Returns None if no template can be inferred, e.g. when the host's articles
    or entire pages are duplicates of each other.
    """
    tokens = [Token(*(row[name] for name in _TOKEN_FIELDS[:5])) for row in rows]
    class_by_token, page_counts = (
        {row["token"]: row[name] for row in rows} for name in ("class", "pages")
    )
    children = _group_tokens_by_parent(tokens)
    if not children[0]:
        return None
    bfs_order = list(children[0])
    for token in bfs_order:
        bfs_order.extend(children[token.token])

    boilerplate = []
    boilerplate_weight = defaultdict(int)
    for token in reversed(bfs_order):
        if (
            token.kind == TEXT
            and class_by_token[token.token] == class_by_token[token.parent]
        ):
            boilerplate.append(token.token)
            boilerplate_weight[token.token] = token.weight
        if token.kind == ARTICLE and 2 * boilerplate_weight[token.token] > token.weight:
            return None
        token.weight -= boilerplate_weight[token.token]
        boilerplate_weight[token.parent] += boilerplate_weight[token.token]
    root = bfs_order[0]
    return (
        {
            "host": host,
            "fixed": boilerplate,
            "regions": _find_main_regions(root, children, page_counts),
        }
        if root.weight
        else None
    )


def _group_tokens_by_parent(tokens: Iterable[Token]) -> dict[int, list[Token]]:
    children = defaultdict(list)
    for token in tokens:
        children[token.parent].append(token)
    return children


def _find_main_regions(
    root: Token, children: dict[int, list[Token]], page_counts: dict[int, int]
) -> list[int]:
    """Return candidate main regions in priority order: articles, then the innermost container with most of the text.

    The top-down search for that container prefers the child containing the headline if it has enough text, which
    excludes long comment threads. It stops at an element with headings or paragraphs as direct children.
    """
    elements = [root]
    for element in elements:
        if element.kind != ARTICLE:
            elements.extend(
                child
                for child in children[element.token]
                if child.kind != TEXT and child.weight
            )
    headline_ancestors = set()
    for element in reversed(elements):
        if element.kind == HEADLINE or element.token in headline_ancestors:
            headline_ancestors.add(element.parent)

    region = root
    while region is root or not any(
        child.kind in (PROSE, HEADLINE) and child.weight
        for child in children[region.token]
    ):
        containers = [
            child
            for child in children[region.token]
            if child.kind == CONTAINER and child.count == page_counts[child.token]
            if child.weight
            > (
                _MIN_HEADLINE_REGION_SHARE
                if child.token in headline_ancestors
                else _MIN_MAIN_TEXT_SHARE
            )
            * region.weight
        ]
        if not containers:
            break
        region = max(
            containers,
            key=lambda child: (child.token in headline_ancestors, child.weight),
        )
    articles = sorted(
        (element for element in elements if element.kind == ARTICLE),
        key=lambda article: -article.weight,
    )
    return [element.token for element in (*articles, region)]
