"""Parse a page into text blocks and hashed subtrees with the standard library HTML parser."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Collection
from dataclasses import dataclass
from html.parser import HTMLParser
from itertools import accumulate
from typing import NamedTuple

import xxhash


def _name_set(text: str) -> frozenset[str]:
    return frozenset(text.split())


# Block-level elements, void elements, and elements whose content is never article text.
_HEADING_TAGS = _name_set("h1 h2 h3 h4 h5 h6")
_BLOCK_TAGS = _HEADING_TAGS | _name_set(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form header hgroup hr html li main menu nav ol p pre section "
    "summary table tbody td tfoot th thead tr ul"
)
_VOID_TAGS = _name_set(
    "area base br col embed hr img input link meta param source track wbr"
)
_NON_TEXT_TAGS = _name_set(
    "audio button canvas iframe noscript object script select style svg template textarea title "
    "video"
)
# Maps a start tag to the open elements it closes implicitly when their end tag is omitted.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": ("dd", "dt"),
    "dd": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}
# Tags, ARIA roles and class or id keywords that mark an element as boilerplate.
_BOILERPLATE_TAGS = _name_set("aside dialog footer form header menu nav")
_BOILERPLATE_ROLES = _name_set(
    "alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search"
)
_BOILERPLATE_WORDS = _name_set(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent "
    "cookie cookies footer header masthead menu modal nav navbar navigation newsletter notice "
    "pagination popup promo related replies reply share sidebar social sponsor sponsored "
    "subscribe widget"
)
# Class names such as `has-sidebar` describe an element's context, not the element itself.
_STATE_CLASS = re.compile(
    r"(?<!\S)(?:category|tag)[-_]\S*|(?<![a-z])(?:has|no|with)[-_]\S*"
)
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
# Input on which the standard parser raises an error instead of recovering as browsers do.
_ENDLESS_REFERENCE, _MARKED_SECTION = re.compile(r"&#\d{100,};?"), "<!["


class Block(NamedTuple):
    text: str
    is_frame: bool
    is_links: bool
    in_main: bool
    article: (
        int  # 1-based id of the outermost enclosing article, or 0 if there is none.
    )


class Subtree(NamedTuple):
    slot: int  # A hash of the host and the path of tags and classes from the root.
    digest: int  # A hash of the slot and all descendant elements and text.
    in_article: bool  # False for a whole side article, which may be template like any container.
    blocks: range


@dataclass(slots=True)
class _Element:
    tag: str
    slot: int
    block_depth: int = 0
    first_block: int = 0
    content: int = 0
    article: int = 0
    in_main: bool = False
    in_link: bool = False
    unseen: bool = False
    frame: str = ""


class Outline(HTMLParser):
    """Parse a page into `blocks` and block-level `subtrees`, tolerating malformed markup.

    An article under a third as long as the page's longest is a side article: a short post or a
    teaser. It is kept unless it is mostly links or part of the site template. `side_articles`
    holds the digests of these articles.
    """

    def __init__(self, html: str | None, host: str = "") -> None:
        super().__init__()
        self.blocks: list[Block] = []
        self.subtrees: list[Subtree] = []
        self._open = [_Element("", _hash(host, 0))]
        self._depths: dict[str, list[int]] = defaultdict(list)
        self._pieces: list[str] = []
        self._link_chars = self._articles = 0
        self.feed(
            _ENDLESS_REFERENCE.sub("�", html or "").replace(_MARKED_SECTION, "<! [")
        )
        self.close()
        self._close_from(1)
        self._end_block()
        self.side_articles: set[int] = set()
        self._posts: set[int] = set()
        self._weigh_articles()

    def main_text(
        self, template_digests: Collection[int] = (), trust_markup: bool = True
    ) -> str:
        """Join the content blocks with blank lines, excluding subtrees in `template_digests`."""
        depth_deltas = [0] * (len(self.blocks) + 1)
        for subtree in self.subtrees:
            if subtree.digest in template_digests:
                depth_deltas[subtree.blocks.start] += 1
                depth_deltas[subtree.blocks.stop] -= 1
        content_mask = (
            self._marked_as_content() if trust_markup else [True] * len(self.blocks)
        )
        candidates = zip(self.blocks, content_mask, accumulate(depth_deltas))
        return "\n\n".join(
            block.text
            for block, is_content, template_depth in candidates
            if is_content and not template_depth
        )

    def _weigh_articles(self) -> None:
        """Record the articles that are not link teasers, and rehash side articles so that one
        repeated across pages is still kept on the page where it is the main article."""
        lengths: Counter[int] = Counter()
        link_lengths: Counter[int] = Counter()
        for block in self.blocks:
            if block.article and not block.is_frame:
                lengths[block.article] += len(block.text)
                link_lengths[block.article] += len(block.text) * block.is_links
        max_length = max(lengths.values(), default=0)
        short_articles = {
            article for article, length in lengths.items() if 3 * length < max_length
        }
        self._posts = set(lengths) - {
            n for n in short_articles if 2 * link_lengths[n] > lengths[n]
        }
        if not short_articles:
            return
        block_counts = Counter(block.article for block in self.blocks)
        for index, (slot, digest, in_article, blocks) in enumerate(self.subtrees):
            article = self.blocks[blocks.start].article
            if (
                in_article
                and article in short_articles
                and len(blocks) == block_counts[article]
            ):
                side_subtree = Subtree(
                    _hash("side", slot), _hash("side", digest), False, blocks
                )
                self.subtrees[index] = side_subtree
                self.side_articles.add(side_subtree.digest)

    def _marked_as_content(self) -> list[bool]:
        """Return a mask of the non-boilerplate blocks that the markup identifies as content.

        Prefer articles other than link teasers. Otherwise use the blocks that are not mostly
        links, restricted to the main element if there is one.
        """
        if self._posts:
            return [not b.is_frame and b.article in self._posts for b in self.blocks]
        has_main = any(b.in_main and not b.is_frame for b in self.blocks)
        return [
            not (b.is_frame or b.is_links) and b.in_main == has_main
            for b in self.blocks
        ]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        is_block = tag in _BLOCK_TAGS
        if is_block:
            self._end_block()
            for tag_to_close in ("p", *_IMPLIED_END_TAGS.get(tag, ())):
                if self._open[self._open[-1].block_depth].tag == tag_to_close:
                    self._close_from(self._open[-1].block_depth)
        if tag in _VOID_TAGS:
            if tag == "br":
                self.handle_data(" ")
            return
        parent, depth = self._open[-1], len(self._open)
        element = _Element(
            tag,
            _hash(tag, parent.slot),
            depth if is_block else parent.block_depth,
            len(self.blocks),
            0,
            parent.article,
            parent.in_main,
            parent.in_link or tag == "a",
            parent.unseen or tag in _NON_TEXT_TAGS,
            parent.frame,
        )
        self._read_marks(element, dict(attrs))
        self._depths[tag].append(depth)
        self._open.append(element)

    def _read_marks(self, element: _Element, attrs: dict[str, str | None]) -> None:
        """Classify `element` as main, article, boilerplate or hidden by its tag and attributes."""
        tag, role = element.tag, attrs.get("role")
        boilerplate_hints = (
            {tag}
            if tag in _BOILERPLATE_TAGS
            else {role} if role in _BOILERPLATE_ROLES else set()
        )
        if ("class" in attrs or "id" in attrs) and tag not in ("html", "body"):
            names = _STATE_CLASS.sub(
                "", f"{attrs.get('class') or ''} {attrs.get('id') or ''}"
            )
            words = " ".join(_NAME_WORD.findall(names)).lower()
            element.slot = _hash(words, element.slot)
            boilerplate_hints |= _BOILERPLATE_WORDS.intersection(words.split())
        if (
            "hidden" in attrs
            or "style" in attrs
            and _HIDDEN_STYLE.search(attrs["style"] or "")
        ):
            element.unseen = True

        if tag == "main" or role == "main":
            element.in_main, element.frame = True, ""
        elif boilerplate_hints:
            is_article_header = (
                boilerplate_hints == {"header"}
                and element.article
                and not element.frame
            )
            element.frame = "article header" if is_article_header else "frame"
            element.unseen |= tag not in _BLOCK_TAGS
        elif tag in _HEADING_TAGS and element.frame == "article header":
            element.frame = ""
        if not element.article and "article" in (tag, role):
            element.article = self._articles = self._articles + 1

    def handle_endtag(self, tag: str) -> None:
        depths = self._depths.get(tag)
        if not depths:
            return
        # A misnested inline end tag such as </b> or </i> must not close blocks opened inside it.
        depth = depths[-1]
        if tag in _BLOCK_TAGS or tag == "a" or self._open[depth].unseen:
            self._close_from(depth)
        elif depth > self._open[-1].block_depth:
            self._close_from(depth)

    def handle_data(self, data: str) -> None:
        element = self._open[-1]
        if not element.unseen:
            self._pieces.append(data)
            self._link_chars += len(data.strip()) if element.in_link else 0

    def _end_block(self) -> None:
        if not self._pieces:
            return
        text = " ".join("".join(self._pieces).split())
        container = self._owner()
        if text:
            is_mostly_links = 2 * self._link_chars > len(text)
            block = Block(
                text,
                bool(container.frame),
                is_mostly_links,
                container.in_main,
                container.article,
            )
            self.blocks.append(block)
            container.content = _hash(text, container.content)
        self._pieces, self._link_chars = [], 0

    def _close_from(self, depth: int) -> None:
        while len(self._open) > depth:
            is_block = self._open[-1].tag in _BLOCK_TAGS
            if is_block:
                self._end_block()
            element = self._open.pop()
            self._depths[element.tag].pop()
            if is_block and (blocks := range(element.first_block, len(self.blocks))):
                digest = _hash(hex(element.content), element.slot)
                container = self._owner()
                self.subtrees.append(
                    Subtree(element.slot, digest, element.article > 0, blocks)
                )
                container.content = _hash(hex(digest), container.content)

    def _owner(self) -> _Element:
        return self._open[self._open[-1].block_depth]


def _hash(text: str, seed: int) -> int:
    """Return a 63-bit hash, so that the value fits in a signed long."""
    return xxhash.xxh3_64_intdigest(text.encode(), seed) >> 1
