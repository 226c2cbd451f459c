"""Parse an HTML page into a tree of text blocks, and align the trees of two pages."""

from __future__ import annotations

import json
import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape
from itertools import groupby
from typing import NamedTuple

from xxhash import xxh64_intdigest

MARKUP = re.compile(
    r"""<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?|<!--.*?(?:-->|\Z)|<[!?/][^>]*>?""",
    re.S,
)
ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
OVERLONG_REFERENCE = re.compile(r"&#\d{100,};?")
NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
BLOCK_TAGS = HEADINGS | frozenset(
    "address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption figure footer "
    "form header hgroup li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
VOID_TAGS = frozenset(
    "area base body br col embed head hr html img input link meta source track wbr".split()
)
RAW_TAG_ENDS = {
    tag: re.compile(f"</{tag}", re.I)
    for tag in "iframe noscript script style textarea title".split()
}

# Open elements that each start tag implicitly closes, in addition to paragraphs and headings.
IMPLICITLY_CLOSED_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Tags, and keywords in a class, id or role, that mark an element as boilerplate.
BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form menu nav object select svg template video".split()
)
BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies dialog footer header masthead menu modal nav navbar navigation newsletter notice "
    "pagination popup promo related replies reply share sidebar social sponsor sponsored subscribe widget".split()
)

# As in browsers, text nested beyond this depth is attached to the deepest allowed node.
MAX_DEPTH = 64


@dataclass(eq=False, slots=True)
class Node:
    """A block-level element.

    ``furniture`` flags boilerplate. ``place`` is the node's position in the page layout, shared by consecutive
    siblings with the same shape.
    """

    tag: str
    label: str
    parent: Node | None
    furniture: bool = False
    depth: int = 0
    children: list[Node] = field(default_factory=list)
    shape: str = ""
    place: int = 0

    def lineage(self) -> list[Node]:
        """Return this node followed by its ancestors, ending at the root."""
        return [self, *self.parent.lineage()] if self.parent else [self]


class Block(NamedTuple):
    """A run of text between block boundaries; ``plain`` is the number of characters outside links."""

    node: Node
    text: str
    plain: int


class OpenElement(NamedTuple):
    """An unclosed element on the parser stack, with the state that applies to its text."""

    tag: str
    node: Node
    hidden: bool
    linked: bool


class Page:
    """A parsed HTML page.

    ``blocks`` holds the text not marked up as boilerplate, and ``layout`` is the tree as JSON ``[label, children...]``.
    """

    def __init__(self, html: str):
        root = Node("", "", None)
        self.blocks: list[Block] = []
        self._open = [OpenElement("", root, False, False)]
        self._open_tags = Counter()
        self._pieces = []
        self._linked = 0
        self._after_break = False
        position = 0
        while markup := MARKUP.search(html, position):
            self._add_text(html[position : markup.start()])
            closing, tag, attributes = markup.groups("")
            position, tag = markup.end(), tag.lower()
            if closing:
                self._end(tag)
            elif tag in RAW_TAG_ENDS and not attributes.endswith("/"):
                end = RAW_TAG_ENDS[tag].search(html, position)
                position = end.start() if end else len(html)
            elif tag:
                self._start(tag, attributes)
        self._add_text(html[position:])
        self._end_block()
        self.layout = _compute_shapes(root)
        _assign_positions(root, 0)
        self.blocks = [block for block in self.blocks if not block.node.furniture]

    def _add_text(self, text: str) -> None:
        if text and not self._open[-1].hidden:
            self._pieces.append(
                text := unescape(OVERLONG_REFERENCE.sub("\ufffd", text))
            )
            self._linked += len(text) * self._open[-1].linked
            self._after_break &= text.isspace()

    def _end_block(self) -> None:
        if self._pieces and (text := " ".join("".join(self._pieces).split())):
            self.blocks.append(
                Block(self._open[-1].node, text, max(len(text) - self._linked, 0))
            )
        self._pieces, self._linked = [], 0

    def _start(self, tag: str, attributes: str) -> None:
        if tag == "hr" or tag == "br" and self._after_break:
            self._end_block()
        elif tag == "br":
            self._add_text(" ")
            self._after_break = True
        elif tag in BLOCK_TAGS:
            self._start_block(tag, attributes)
        elif tag not in VOID_TAGS and (tag == "a" or not attributes.endswith("/")):
            _, node, hidden, in_link = self._open[-1]
            _, is_invisible, marked_boilerplate = _read_attributes(attributes)
            hidden |= (
                is_invisible
                or tag in BOILERPLATE_TAGS
                or marked_boilerplate
                and node.tag != "pre"
            )
            self._push(OpenElement(tag, node, hidden, in_link or tag == "a"))

    def _start_block(self, tag: str, attributes: str) -> None:
        self._end_block()
        while (
            (current := self._open[-1].node.tag) == "p"
            or current in HEADINGS
            or current in IMPLICITLY_CLOSED_TAGS.get(tag, ())
        ):
            self._end(current)
        _, node, hidden, in_link = self._open[-1]
        name, is_invisible, marked_boilerplate = _read_attributes(attributes)
        if tag in ("h1", "main"):
            # Clear the boilerplate flag on wrappers: forms and classes like 'has-sidebar' can enclose a whole page.
            for ancestor in node.lineage():
                ancestor.furniture &= ancestor.tag not in (
                    "article",
                    "div",
                    "form",
                    "main",
                    "section",
                )
        elif tag == "header":
            marked_boilerplate = not (
                self._open_tags["article"] or self._open_tags["main"]
            )
        elif tag == "article":
            # Treat a nested article as a comment on the outer one.
            marked_boilerplate |= self._open_tags["article"] > 0
        if node.depth < MAX_DEPTH:
            is_boilerplate = (
                tag in BOILERPLATE_TAGS
                or marked_boilerplate
                and tag not in HEADINGS
                and tag != "main"
            )
            node.children.append(
                node := Node(tag, f"{tag}.{name}", node, is_boilerplate, node.depth + 1)
            )
        self._push(OpenElement(tag, node, hidden or is_invisible, in_link))

    def _push(self, element: OpenElement) -> None:
        self._open.append(element)
        self._open_tags[element.tag] += 1

    def _end(self, tag: str) -> None:
        """Close the innermost open ``tag`` and its descendants. An inline end tag never closes a block."""
        if not self._open_tags[tag]:
            return
        if (
            tag in BLOCK_TAGS
            or tag in BOILERPLATE_TAGS
            and self._open[-1].node is not self._open[-2].node
        ):
            self._end_block()
        while (
            tag in BLOCK_TAGS
            or self._open[-1].hidden
            or self._open[-1].tag not in BLOCK_TAGS
        ):
            closed_tag = self._open.pop().tag
            self._open_tags[closed_tag] -= 1
            if closed_tag == tag:
                return


def align_layout(layout: str, reference: str) -> list[int]:
    """Return a slot ID for each position in ``layout``, shared across pages by nodes matching one ``reference`` node.

    Uses simple tree matching (Yang, 1991): nodes match if their tags and parents do, and children are paired in order
    to maximize the number of matches. A node that has only moved keeps the slot of the unique sibling with its label.
    An unmatched node gets a slot derived from its label and its parent's slot.
    """
    table_cache, slots = {}, []

    def get_score_table(left: list, right: list) -> list[list[int]]:
        if (key := (id(left), id(right))) not in table_cache:
            rows = table_cache[key] = [[0] * len(right)]
            for child in left[1:]:
                prev_row, row = rows[-1], [0]
                for column, ref_child in enumerate(right[1:]):
                    row.append(
                        max(
                            row[-1],
                            prev_row[column + 1],
                            prev_row[column] + score_match(child, ref_child),
                        )
                    )
                rows.append(row)
        return table_cache[key]

    def score_match(left: list, right: list) -> int:
        if left[0].partition(".")[0] != right[0].partition(".")[0]:
            return 0
        return (
            1
            + (left[0] == right[0])
            + (
                get_score_table(left, right)[-1][-1]
                if len(left) > 1 < len(right)
                else 0
            )
        )

    def assign_slots(left: list, right: list | None, slot: int) -> None:
        slots.append(slot)
        matches = {}
        row = len(left) - 1
        column = len(right) - 1 if right else 0
        while row and column:
            scores = get_score_table(left, right)
            if scores[row][column] == scores[row][column - 1]:
                column -= 1
            elif scores[row][column] == scores[row - 1][column]:
                row -= 1
            else:
                matches[row], row, column = column, row - 1, column - 1
        labels = [ref_child[0] for ref_child in (right or [])[1:]]
        unique_label_index = {
            label: labels.index(label) + 1
            for label, count in Counter(labels).items()
            if count == 1
        }
        for row, child in enumerate(left[1:], 1):
            column = unique_label_index.get(child[0], matches.get(row))
            assign_slots(
                child,
                column and right[column],
                xxh64_intdigest(f"{column}/{child[0]}".encode(), slot) >> 1,
            )

    assign_slots(json.loads(layout), json.loads(reference), 0)
    return slots


def _read_attributes(attributes: str) -> tuple[str, bool, bool]:
    """Return an element's first class or id without digits, and whether it is invisible or marked as boilerplate."""
    if not re.search("(?i)class|id|role|style", attributes):
        return "", False, False
    values = {
        name.lower(): value.strip("\"'")
        for name, value in ATTRIBUTE.findall(attributes)
    }
    names = " ".join(values.get(name, "") for name in ("class", "id", "role"))
    is_invisible = "hidden" in values or "display:none" in values.get(
        "style", ""
    ).replace(" ", "")
    marked_boilerplate = not BOILERPLATE_WORDS.isdisjoint(
        map(str.lower, NAME_PART.findall(names))
    )
    return (
        "".join(NAME_PART.findall(names.lstrip().partition(" ")[0])),
        is_invisible,
        marked_boilerplate,
    )


def _compute_shapes(node: Node) -> str:
    """Set ``shape`` recursively, collapsing consecutive identical siblings, and propagate the boilerplate flag down."""
    for child in node.children:
        child.furniture |= node.furniture
    shapes = (shape for shape, _ in groupby(map(_compute_shapes, node.children)))
    node.shape = "[" + ",".join([f'"{node.label}"', *shapes]) + "]"
    return node.shape


def _assign_positions(node: Node, position: int) -> int:
    """Set ``place`` recursively in layout order, and return the next position after the subtree of ``node``."""
    node.place, next_position = position, position + 1
    for _, siblings in groupby(node.children, lambda child: child.shape):
        next_position = max(
            [_assign_positions(child, next_position) for child in siblings]
        )
    return next_position
