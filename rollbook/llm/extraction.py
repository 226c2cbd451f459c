"""Extract the main text of web pages using wrapper induction.

Each page's DOM tree is aligned with its host's most common layout, so corresponding nodes share a slot ID. Aggregating
over all pages then separates template slots, whose text repeats, from content slots, whose text varies. Ads and
comments vary too, so the article is taken from the subtree around the slots with the most unique text, excluding
anything marked up as boilerplate.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Collection, Mapping
from functools import cache
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from rollbook.llm.batches import map_texts
from rollbook.llm.corpus import materialize_for_join, text_or_empty
from rollbook.llm.dom import HEADINGS, Block, Node, Page, align_layout
from rollbook.llm.urls import url_host
from rollbook.operators.keyed import aggregate, join_groups
from rollbook.operators.ranking import first_by
from rollbook.scratch import materialize

# Elements that only structure prose. Their text is attributed to the enclosing container.
PROSE_TAGS = frozenset(
    "blockquote dd details dl figure header hgroup li ol table tbody tfoot thead tr ul".split()
)

# Tree matching costs the product of the two trees' sizes, so cap the length of a host's reference layout.
MAX_REFERENCE_CHARS = 20_000
EMPTY_LAYOUT = '[""]'

# Slots on less than this fraction of a host's pages are excluded from the wrapper and scored per page.
MIN_SLOT_SHARE = 0.05
ARTICLE_HINT_WEIGHT = 4

OUTLINE_SCHEMA = "layout string, blocks array<struct<place int, text long, chars long, first boolean, opens boolean>>"


def extract_main_text(
    pages: DataFrame, *, template_share: float = 0.5, template_novelty: float = 0.25
) -> DataFrame:
    """Extract the article text of each page.

    Reads ``page_id``, ``url`` and ``html``, ignoring other columns, and returns ``page_id``, ``url`` and ``text``,
    with one line of text per article block. See ``induce_wrappers`` for the options.

    The text is empty if the HTML is null or empty, or the page has no article. Malformed markup is repaired much as
    in browsers. If a host has only one page, extraction relies on that page's markup and text alone. Pages without a
    host are grouped as one host. Duplicate rows are preserved.
    """
    wrappers = induce_wrappers(
        pages, template_share=template_share, template_novelty=template_novelty
    )
    row_bytes = (
        F.octet_length("host")
        + F.octet_length("reference")
        + 24 * F.size("fresh")
        + 128
    )
    with_host = pages.select(
        "page_id", "url", url_host(F.col("url")).alias("host"), text_or_empty("html")
    )
    with_wrapper = join_groups(
        with_host, materialize_for_join(wrappers, row_bytes), ["host"], "left"
    ).drop("host")

    def extract_batch(*columns: pa.Array) -> list[list[str]]:
        cached_align, texts = cache(align_layout), []
        for html, reference, template_slots, unique_chars in zip(
            *(column.to_pylist() for column in columns), strict=True
        ):
            page = Page(html)
            slots = cached_align(page.layout, reference or EMPTY_LAYOUT)
            blocks = _select_article_blocks(
                page, slots, set(template_slots or ()), dict(unique_chars or ())
            )
            texts.append("\n".join(block.text for block in blocks))
        return [texts]

    return map_texts(
        with_wrapper, extract_batch, "text string", ["reference", "template", "fresh"]
    )


def induce_wrappers(
    pages: DataFrame, *, template_share: float = 0.5, template_novelty: float = 0.25
) -> DataFrame:
    """Learn an extraction wrapper for each host.

    Returns ``host``, its ``reference`` layout, its ``template`` slots and ``fresh``, a map from each slot to its
    average number of characters of unique text per occurrence.

    A slot's novelty is the fraction of its text that occurs only once. A slot is part of the template if it appears
    on at least ``template_share`` of the host's pages and its novelty is below ``template_novelty`` times that of the
    slot with the most unique text. Pages are deduplicated by layout and text.
    """
    with_host = pages.select(
        url_host(F.col("url")).alias("host"), text_or_empty("html")
    )
    outlines = materialize(
        map_texts(with_host, _parse_outlines, OUTLINE_SCHEMA).distinct()
    )
    layouts = materialize(aggregate(outlines, ["host", "layout"], pages=F.count("*")))
    candidate_layout = F.when(
        F.length("layout") <= MAX_REFERENCE_CHARS, F.col("layout")
    ).otherwise(EMPTY_LAYOUT)
    most_common = first_by(
        candidate_layout,
        [candidate_layout == EMPTY_LAYOUT, -F.col("pages"), candidate_layout],
    )
    hosts = materialize(
        aggregate(layouts, ["host"], host_pages=F.sum("pages"), reference=most_common)
    )

    def align_batch(page_layouts: pa.Array, references: pa.Array) -> list[list]:
        return [
            list(map(align_layout, page_layouts.to_pylist(), references.to_pylist()))
        ]

    layout_key = F.xxhash64("host", "layout").alias("form")
    layout_pairs = layouts.join(hosts, "host").select(
        layout_key, F.col("layout").alias("text"), "reference"
    )
    alignments = map_texts(
        layout_pairs, align_batch, "slots array<long>", ["reference"]
    )
    aligned = outlines.select(layout_key, "host", "blocks").join(alignments, "form")
    blocks = aligned.select("host", "slots", F.inline("blocks")).withColumn(
        "slot", F.col("slots")[F.col("place")]
    )
    aggs = {
        "uses": F.count("*"),
        "chars": F.sum("chars"),
        "pages": F.count_if("first"),
        "opens": F.count_if("opens"),
    }
    total_unique_chars = F.zeroifnull(F.sum(F.when(F.col("uses") == 1, F.col("chars"))))
    slot_stats = aggregate(
        aggregate(blocks, ["host", "slot", "text"], **aggs),
        ["host", "slot"],
        pages=F.sum("pages"),
        fresh=total_unique_chars / F.sum("opens"),
        novelty=total_unique_chars / F.sum("chars"),
    )

    coverage = slot_stats.join(hosts.drop("reference"), "host").withColumn(
        "share", F.col("pages") / F.col("host_pages")
    )
    is_frequent = ((F.col("share") >= template_share) & (F.col("pages") > 1)).alias(
        "settled"
    )
    slot_list = F.collect_list(F.struct("fresh", "novelty", "slot", is_frequent))
    wrappers = aggregate(
        coverage.where(F.col("share") >= MIN_SLOT_SHARE), ["host"], slots=slot_list
    )
    novelty_threshold = template_novelty * F.array_max("slots").novelty
    template_slots = F.filter(
        "slots", lambda slot: slot.settled & (slot.novelty < novelty_threshold)
    ).slot
    unique_chars = F.map_from_arrays("slots.slot", "slots.fresh")
    return wrappers.join(hosts, "host").select(
        "host",
        "reference",
        template_slots.alias("template"),
        unique_chars.alias("fresh"),
    )


def _parse_outlines(htmls: pa.Array) -> list[list]:
    """Return each page's layout and blocks, flagging the first block at each position per page and per container."""
    layouts, outlines = [], []
    for page in map(Page, htmls.to_pylist()):
        seen, blocks = set(), []
        for node, text, non_link_chars in page.blocks:
            keys = node.place, (node.place, _find_container(node))
            first_in_page, first_in_container = (key not in seen for key in keys)
            blocks.append(
                (
                    node.place,
                    xxh3_64_intdigest(text.encode()) >> 1,
                    non_link_chars + 1,
                    first_in_page,
                    first_in_container,
                )
            )
            seen.update(keys)
        layouts.append(page.layout)
        outlines.append(blocks)
    return [layouts, outlines]


def _find_container(node: Node) -> Node:
    """Return the container element that the text of ``node`` belongs to, skipping ``PROSE_TAGS``."""
    container = (
        node
        if node.children or node.parent is None or node.tag in ("article", "main")
        else node.parent
    )
    while container.tag in PROSE_TAGS:
        container = container.parent
    return container


def _select_article_blocks(
    page: Page,
    slots: list[int],
    template_slots: Collection[int],
    unique_chars: Mapping[int, float],
) -> list[Block]:
    """Return the blocks of the page's article. If containers tie on score, the first is chosen."""

    def is_content(block: Block) -> bool:
        node = block.node
        if (
            node.label.endswith(".")
            and node.tag != "div"
            and _find_container(node).tag == "article"
        ):
            return True
        mostly_links = (
            block.plain < 0.3 * len(block.text)
            and node.tag != "p"
            and node.tag not in HEADINGS
        )
        return slots[node.place] not in template_slots and not mostly_links

    content = list(filter(is_content, page.blocks))
    if not content:
        return []
    # A container starting with template text, such as a 'Comments' heading, is boilerplate unless it holds the article.
    first_blocks = {
        node: block
        for block in reversed(page.blocks)
        for node in _find_container(block.node).lineage()
    }
    template_headed = {
        node
        for node, block in first_blocks.items()
        if slots[block.node.place] in template_slots
    }
    main_container, sections = _find_main_sections(
        content, slots, unique_chars, template_headed
    )
    ancestors = {node for section in sections for node in section.lineage()}
    boilerplate = template_headed - ancestors
    common_ancestors = [
        node
        for node in main_container.lineage()
        if all(node in section.lineage() for section in sections)
    ]
    article_root = next(
        (node for node in common_ancestors if node.tag == "article"),
        common_ancestors[0],
    )

    def is_candidate(block: Block) -> bool:
        container = _find_container(block.node)
        if (
            block.node.tag in HEADINGS
            and container is main_container
            and main_container.parent is not None
        ):
            return True
        return is_content(block) and (
            block.node.tag == "h1" or boilerplate.isdisjoint(container.lineage())
        )

    candidates = list(filter(is_candidate, page.blocks))
    body_indices = [
        i for i, block in enumerate(candidates) if article_root in block.node.lineage()
    ]
    if article_root.tag != "article" and any(
        block.node.tag == "p" and block.node.parent is main_container
        for block in content
    ):
        # With no <article> element to delimit a run of paragraphs, exclude the divs before and after it.
        body_indices = [
            i
            for i in body_indices
            if all(
                node in ancestors or node.tag != "div"
                for node in candidates[i].node.lineage()
            )
        ]
    headline_indices = [
        i
        for i, block in enumerate(candidates[: body_indices[-1] + 1])
        if block.node.tag == "h1"
    ]
    return candidates[
        min([body_indices[0], *headline_indices[-1:]]) : body_indices[-1] + 1
    ]


def _find_main_sections(
    content: list[Block],
    slots: list[int],
    unique_chars: Mapping[int, float],
    template_headed: Collection[Node],
) -> tuple[Node, list[Node]]:
    """Return the highest-scoring container and all similar containers, since an article may span several.

    Containers are scored by their amount of unique text. The score is boosted within ``<article>`` or ``<main>`` and
    for the container of the first block after a headline, and reduced for containers in ``template_headed``.
    """
    char_counts = defaultdict(Counter)
    for block in content:
        char_counts[_find_container(block.node)][slots[block.node.place]] += block.plain
    after_headline = {
        _find_container(block.node)
        for previous, block in pairwise(content)
        if previous.node.tag == "h1"
    }

    def score_container(container: Node) -> float:
        has_semantic_tag = any(
            node.tag in ("article", "main") for node in container.lineage()
        )
        hint_score = (
            has_semantic_tag
            + (container in after_headline)
            - (container in template_headed)
        )
        return (
            sum(
                unique_chars.get(slot, chars) + chars / 10
                for slot, chars in char_counts[container].items()
            )
            * ARTICLE_HINT_WEIGHT**hint_score
        )

    main_container = max(char_counts, key=score_container)
    match_by_label = (
        main_container.tag == "section" or not main_container.label.endswith(".")
    )
    sibling_key = (
        (main_container.label, main_container.parent) if match_by_label else None
    )
    return main_container, [
        node
        for node in char_counts
        if node.place == main_container.place
        or (node.label, node.parent) == sibling_key
    ]
