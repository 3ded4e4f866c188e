"""Parse HTML pages into block trees and align pairs of trees."""

import html
import re
from collections.abc import Collection, Iterator
from dataclasses import dataclass, field
from itertools import count
from typing import NamedTuple

import xxhash

# Matches a comment, raw-text element, tag or declaration, any of which may be truncated.
_MARKUP = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
           | (script|style|title|textarea|noscript)(?=[\s/>]) .*? (?:</\1\s*>|\Z)
           | (/?) ([a-z][^\s/>]*+) ((?:[^>=]++|=\s*"[^"]*"|=\s*'[^']*'|=)*+) >?
           | [!?/][^>]*>? )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
# No code point is this large, and Python refuses to parse integers with thousands of digits.
_OVERLONG_REFERENCE = re.compile("&#[0-9]{100,}")
_NAME_ATTRIBUTES = re.compile(
    r"""(?i)\s(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|\S+)"""
)
_HIDDEN = re.compile(
    r"""(?i)^(?:[^"']|"[^"]*"|'[^']*')*?\shidden\b|display\s*:\s*none"""
)

# Block tags by purpose: prose, page layout, and boilerplate around the main content.
PROSE_TAGS = set(
    "blockquote dd dl dt figcaption figure h1 h2 h3 h4 h5 h6 li ol p pre ul".split()
)
_LAYOUT_TAGS = set(
    "address article caption center details div fieldset header main section summary table tbody "
    "td tfoot th thead tr".split()
)
_BOILERPLATE_TAGS = set(
    "aside button dialog footer form iframe label menu nav object select svg template".split()
)
_BLOCK_TAGS = PROSE_TAGS | _LAYOUT_TAGS | _BOILERPLATE_TAGS
# Tags that mark a page's main content.
_LANDMARK_TAGS = {"article", "h1", "main"}
# Words in a class, id or role that mark boilerplate, and modifiers showing that the name describes
# the page instead (e.g. "has-sidebar").
_BOILERPLATE_WORDS = set(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies footer masthead menu nav navbar navigation "
    "newsletter notice popup promo related share sidebar sponsor sponsored subscribe".split()
)
_MODIFIER_WORDS = {"category", "has", "layout", "no", "tag", "with", "without"}
# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "li": ("li",),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

# As in browsers, elements nested beyond the depth limit become siblings. Their text is preserved.
_MAX_DEPTH = 120

# A pair with identical text outweighs several other pairs, so static blocks stay aligned within a
# sequence of siblings.
_SAME_TEXT_SCORE = 12


class Node(NamedTuple):
    """A page block. Text blocks have a text hash (`digest`) and a non-link length (`weight`)."""

    number: int
    tag: str
    label: str
    digest: int
    weight: int
    children: list["Node"]

    def walk(self) -> Iterator["Node"]:
        """Yield this node and its descendants in document order."""
        stack = [self]
        while stack:
            yield (node := stack.pop())
            stack.extend(reversed(node.children))


@dataclass(slots=True)
class _Element:
    tag: str
    label: str = ""
    is_furniture: bool = False
    in_article: bool = False
    # Token index of the start tag, and the number of non-link characters before it in the page.
    place: int = -1
    chars_before: int = 0
    children: list[Node] = field(default_factory=list)


def parse_page(source: str) -> tuple[Node, dict[int, str]]:
    """Parse any string as HTML and return its block tree and block texts keyed by node number.

    Blocks that the markup identifies as boilerplate, such as menus, forms and comments, stay in
    the tree but have no text and zero weight.

    Some sites wrap the whole page in a form, or name the wrapper after the sidebar. So if there is
    no landmark outside boilerplate, an element containing an <h1>, a paragraph and most of the
    page's text is treated as a page wrapper and parsed as a regular block.
    """
    tree, texts, wrappers = _parse_html(source, frames=())
    if wrappers:
        tree, texts, _ = _parse_html(source, wrappers)
    return tree, texts


def _parse_html(
    source: str, frames: Collection[int]
) -> tuple[Node, dict[int, str], set[int]]:
    """Return the block tree, block texts and token indices of detected page wrappers.

    `frames` holds the token indices of known page wrappers, which are parsed as regular blocks.
    """
    node_ids, texts, stack = count(), {}, [_Element("html")]
    text_buffer, link_chars, in_link = [], 0, False
    total_chars, latest_start, wrapper_sizes, has_landmark = (
        0,
        {"h1": -1, "p": -1},
        {},
        False,
    )

    def flush_text() -> None:
        nonlocal total_chars, link_chars
        if text := " ".join("".join(text_buffer).split()):
            node_id, weight, non_link_chars = (
                next(node_ids),
                0,
                max(0, len(text) - link_chars),
            )
            total_chars += non_link_chars
            if not stack[-1].is_furniture:
                texts[node_id], weight = text, non_link_chars
            digest = xxhash.xxh3_64_intdigest(text.encode()) >> 1 | 1
            stack[-1].children.append(Node(node_id, "", "", digest, weight, []))
        text_buffer.clear()
        link_chars = 0

    def close_element() -> None:
        element = stack.pop()
        if (
            element.is_furniture
            and min(latest_start["h1"], latest_start["p"]) > element.place
        ):
            wrapper_sizes[element.place] = total_chars - element.chars_before
        children = element.children
        if len(children) == 1 and not children[0].tag:
            node = Node(
                children[0].number, element.tag, element.label, *children[0][3:]
            )
        else:
            node = Node(next(node_ids), element.tag, element.label, 0, 0, children)
        stack[-1].children.append(node)

    parts = iter(
        [*_MARKUP.split(_OVERLONG_REFERENCE.sub("&#0", source)), None, None, None, None]
    )
    for index, (text, _, is_end_tag, tag, attributes) in enumerate(zip(*[parts] * 5)):
        if text:
            text_buffer.append(html.unescape(text))
            link_chars += in_link * len(text)
        if not tag:
            continue
        tag = tag.lower()
        if tag == "a":
            in_link = not is_end_tag and "href" in attributes
        if tag in ("br", "hr"):
            text_buffer.append(" ")
        elif is_end_tag:
            if tag in _BLOCK_TAGS or tag == stack[-1].tag:
                flush_text()
                depth = next(
                    (n for n in range(1, len(stack)) if stack[-n].tag == tag), 0
                )
                for _ in range(depth):
                    close_element()
        elif tag in _BLOCK_TAGS:
            flush_text()
            while stack[-1].tag == "p" or stack[-1].tag in _IMPLIED_END_TAGS.get(
                tag, ()
            ):
                close_element()
            element = _create_element(
                tag, attributes, stack[-1], is_frame=index in frames
            )
            element.place, element.chars_before, latest_start[tag] = (
                index,
                total_chars,
                index,
            )
            has_landmark |= tag in _LANDMARK_TAGS and not element.is_furniture
            if len(stack) > _MAX_DEPTH:
                close_element()
            if not attributes.endswith("/"):
                stack.append(element)
        elif tag in ("a", "span") and len(stack) <= _MAX_DEPTH:
            if index not in frames and (
                stack[-1].tag == "span" == tag or _is_hidden_or_boilerplate(attributes)
            ):
                flush_text()
                stack.append(
                    _Element(
                        tag, is_furniture=True, place=index, chars_before=total_chars
                    )
                )

    flush_text()
    while len(stack) > 1:
        close_element()
    wrappers = {
        index
        for index, size in wrapper_sizes.items()
        if 2 * size > total_chars and not has_landmark
    }
    return Node(next(node_ids), "html", "", 0, 0, stack[0].children), texts, wrappers


def _extract_attribute_words(attributes: str) -> list[list[str]]:
    """Split each class, id and role name into lowercase words."""
    names = " ".join(_NAME_ATTRIBUTES.findall(attributes)).lower().split()
    return [re.findall("[a-z]+", name) for name in names]


def _is_hidden_or_boilerplate(attributes: str) -> bool:
    """Return whether the attributes hide an element or mark it as boilerplate."""
    return bool(_HIDDEN.search(attributes)) or any(
        _BOILERPLATE_WORDS.intersection(words) and _MODIFIER_WORDS.isdisjoint(words)
        for words in _extract_attribute_words(attributes)
    )


def _create_element(
    tag: str, attributes: str, parent: _Element, is_frame: bool
) -> _Element:
    words = (
        [word for name in _extract_attribute_words(attributes) for word in name]
        if attributes
        else []
    )
    is_boilerplate = (
        (parent.is_furniture and tag != "main")
        or (not is_frame and tag in _BOILERPLATE_TAGS)
        or ("header" in (tag, *words) and not parent.in_article)
        or (not is_frame and bool(attributes) and _is_hidden_or_boilerplate(attributes))
    )
    return _Element(
        tag, " ".join(words), is_boilerplate, parent.in_article or tag == "article"
    )


def align_trees(tree: Node, other: Node) -> dict[int, int]:
    """Map each matched node number in `tree` to the corresponding node number in `other`."""
    alignment = {}
    stack = [_match_subtrees(tree, other)[1]]
    while stack:
        node_id, other_id, child_pairs = stack.pop()
        alignment[node_id] = other_id
        while child_pairs:
            pair, child_pairs = child_pairs
            stack.append(pair)
    return alignment


def _match_subtrees(node: Node, other: Node) -> tuple[int, tuple]:
    """Return the best matching score for two subtrees and the matched pairs as a linked list.

    Simple tree matching (Yang, "Identifying syntactic differences between two programs", 1991):
    children with equal tags are paired in order. Equal labels and texts score higher.
    """
    prev_row = [(0, None)] * (len(other.children) + 1)
    for child in node.children:
        row = prev_row[:1]
        for j, candidate in enumerate(other.children):
            best = row[j] if row[j][0] > prev_row[j + 1][0] else prev_row[j + 1]
            if child.tag == candidate.tag:
                child_score, pair = _match_subtrees(child, candidate)
                if prev_row[j][0] + child_score > best[0]:
                    best = prev_row[j][0] + child_score, (pair, prev_row[j][1])
            row.append(best)
        prev_row = row
    score, child_pairs = prev_row[-1]
    score += (
        1
        + (node.label == other.label)
        + _SAME_TEXT_SCORE * (0 != node.digest == other.digest)
    )
    return score, (node.number, other.number, child_pairs)
