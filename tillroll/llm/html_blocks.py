"""Segmentation of HTML pages into leaf blocks: the visible text between block-level tags."""

import math
import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser
from itertools import compress
from typing import NamedTuple

# HTML elements, grouped by their role in the text flow.
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BLOCK_TAGS = HEADINGS | frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset
    figcaption figure footer form header hgroup hr html legend li main menu nav ol p pre section
    summary table tbody td tfoot th thead tr ul""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_SKIPPED_TAGS = frozenset(
    """audio button canvas iframe noscript object script select style svg template textarea title
    video""".split()
)
# Open elements that each start tag implicitly closes. Any block-level tag also closes a paragraph.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Landmarks: tags and class, id or role keywords that indicate main content or boilerplate.
_MAIN_TAGS = frozenset(["article", "main"])
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
LANDMARK_TAGS = _MAIN_TAGS | _BOILERPLATE_TAGS
_MAIN_KEYWORDS = frozenset("article content entry main post story".split())
_BOILERPLATE_KEYWORDS = frozenset(
    """ad ads adv advert advertisement advertising adverts alert aside banner breadcrumb breadcrumbs
    comment comments complementary consent contentinfo cookie cookies copyright dialog disclaimer
    discussion foot footer gdpr header login masthead menu modal nav navbar navigation newsletter
    notice pager pagination popup promo recommended related replies reply respond search share
    sharing side sidebar signup social sponsor sponsored subscribe toolbar topbar widget""".split()
)
# A class such as "has-sidebar" describes the layout around the content, not the element.
_LAYOUT_CLASS = re.compile(r"\S*\b(?:has|with|no|tag|category)[-_]\S*")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_OVERLONG_REFERENCE = re.compile(r"&#[0-9]{100,}")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)

MAIN = "main"
FRAME = "frame"
UNMARKED = "unmarked"
# An article header: its headings are main content, but its bylines are not.
_HEADLINE = "headline"
# Extra weight, in characters, given to the title when selecting a page's core element.
_TITLE_WEIGHT = 100


class Block(NamedTuple):
    """A text block with its block-level tag, ancestor tags, region and link density.

    The *core* of a page is the element whose children contain the most non-link text.
    """

    text: str
    tag: str
    ancestors: frozenset[str]
    region: str
    link_share: float
    in_core: bool = False


@dataclass(eq=False)
class _Box:
    """A block-level element, with its parent and the index range of the blocks it contains."""

    parent: "_Box | None"
    tag: str
    depth: int
    ancestors: frozenset[str]
    region: str
    start: int
    end: float = math.inf


class _Element(NamedTuple):
    """An open element, with its innermost block-level container and inherited flags."""

    tag: str
    box: _Box
    is_link: bool
    is_hidden: bool


def extract_leaf_blocks(html: str) -> list[Block]:
    """Return non-empty blocks in document order, with entities decoded and whitespace collapsed.

    A single ``<br>`` becomes a space, and two in a row end the block. Unclosed and unmatched tags
    are tolerated.
    """
    parser = _BlockParser()
    # HTMLParser may raise on marked sections and overlong character references. Browsers treat the
    # former as comments and the latter as the replacement character.
    html = _OVERLONG_REFERENCE.sub("&#0", html)
    parser.feed(html.removeprefix("\ufeff").replace("<![", "<!-["))
    parser.close()
    parser.end_block()
    blocks = _narrow_to_articles(parser.blocks)
    core = max(parser.weights, key=parser.weights.get, default=None)
    return [
        Block(*block[:-1], core.start <= i < core.end) for i, block in enumerate(blocks)
    ]


def _narrow_to_articles(blocks: list[Block]) -> list[Block]:
    """If ``article`` elements contain most of the main content, unmark the rest except ``h1``."""
    outside_mask = [
        b.region == MAIN and "article" not in (b.tag, *b.ancestors) for b in blocks
    ]
    outside_chars = sum(len(block.text) for block in compress(blocks, outside_mask))
    if 2 * outside_chars >= sum(
        len(block.text) for block in blocks if block.region == MAIN
    ):
        return blocks
    return [
        block._replace(region=UNMARKED) if is_outside and block.tag != "h1" else block
        for block, is_outside in zip(blocks, outside_mask)
    ]


class _BlockParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.blocks: list[Block] = []
        self.weights: Counter[_Box] = Counter()
        self._open = [
            _Element("", _Box(None, "body", 0, frozenset(), UNMARKED, 0), False, False)
        ]
        self._open_tags: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._linked = 0
        self._after_break = False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        is_block = tag in _BLOCK_TAGS
        if is_block or tag == "br" and self._after_break:
            self.end_block()
        while is_block and self._open[-1].box.tag in (
            "p",
            *_IMPLIED_END_TAGS.get(tag, ()),
        ):
            self._close_from(self._open[-1].box.depth)
        if tag == "br":
            self._pieces.append(" ")
            self._after_break = True
        if tag in _VOID_TAGS:
            return

        parent, attributes = self._open[-1], dict(attrs)
        is_hidden = (
            parent.is_hidden
            or tag in _SKIPPED_TAGS
            or "hidden" in attributes
            or bool(_HIDDEN_STYLE.search(attributes.get("style") or ""))
        )
        box = parent.box
        if is_block:
            ancestors = box.ancestors | {box.tag}
            region = _classify_region(box.region, tag, attributes)
            box = _Box(box, tag, len(self._open), ancestors, region, len(self.blocks))
        self._open.append(_Element(tag, box, parent.is_link or tag == "a", is_hidden))
        self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if self._open_tags[tag]:
            depth = len(self._open) - 1
            while self._open[depth].tag != tag:
                depth -= 1
            if depth <= self._open[-1].box.depth:
                self.end_block()
            self._close_from(depth)

    def handle_data(self, data: str) -> None:
        element = self._open[-1]
        if not element.is_hidden:
            self._pieces.append(data)
            self._linked += len(data.strip()) if element.is_link else 0
            self._after_break = self._after_break and data.isspace()

    def end_block(self) -> None:
        text = " ".join("".join(self._pieces).split())
        box = self._open[-1].box
        if text:
            region = box.region
            link_density = min(self._linked / len(text), 1)
            if region == _HEADLINE:
                region = MAIN if box.tag in HEADINGS else FRAME
            self.blocks.append(
                Block(text, box.tag, box.ancestors, region, link_density)
            )
            weight = len(text) * (1 - link_density) + _TITLE_WEIGHT * (box.tag == "h1")
            self.weights[box.parent or box] += weight * (region != FRAME)
        self._pieces, self._linked, self._after_break = [], 0, False

    def _close_from(self, depth: int) -> None:
        while len(self._open) > depth:
            element = self._open.pop()
            self._open_tags[element.tag] -= 1
            if element.box.depth == len(self._open):
                element.box.end = len(self.blocks)


def _classify_region(
    parent_region: str, tag: str, attributes: dict[str, str | None]
) -> str:
    """Classify an element's region from its tag, attributes and parent region.

    An ``article`` nested in boilerplate (``FRAME``), such as a user comment, is still boilerplate.
    """
    if "main" in (tag, attributes.get("role")):
        return MAIN
    if (
        parent_region == FRAME
        or tag in ("html", "body")
        or not (attributes or tag in LANDMARK_TAGS)
    ):
        return parent_region
    attr_text = " ".join(
        attributes.get(name) or "" for name in ("class", "id", "role", "itemprop")
    )
    words = {
        word.lower() for word in _NAME_WORD.findall(_LAYOUT_CLASS.sub("", attr_text))
    }
    boilerplate_hints = words & _BOILERPLATE_KEYWORDS | {tag} & _BOILERPLATE_TAGS
    if boilerplate_hints == {"header"} and (
        parent_region != UNMARKED or words & _MAIN_KEYWORDS - {"main"}
    ):
        return _HEADLINE
    if boilerplate_hints:
        return FRAME
    return (
        MAIN
        if parent_region == UNMARKED and (tag in _MAIN_TAGS or words & _MAIN_KEYWORDS)
        else parent_region
    )
