"""Parse HTML into visible text blocks and label them from the surrounding markup."""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

# Markup labels (`Element.claim`), ordered by how strongly they indicate main content.
BOILERPLATE, UNMARKED, MAIN, ARTICLE = -1, 0, 1, 2

# Element categories from the HTML standard.
HEADING_TAGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
_VOID_TAGS = {
    *"area base br col embed hr img input link meta param source track wbr".split()
}
_INLINE_TAGS = {
    *"""a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr
    picture q ruby s samp small source span strike strong sub sup time tt u var wbr""".split()
}
_IGNORED_TAGS = {
    *"""audio button canvas datalist iframe noframes noscript object script select style svg
    template textarea title video""".split()
}
# Maps a start tag to the open elements that it implicitly closes.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
_BOILERPLATE_TAGS = {"aside", "dialog", "footer", "header", "menu", "nav"}
# Tokens commonly found in the class names, IDs and roles of each kind of region.
_BOILERPLATE_NAMES = {
    *"""ad ads adsbygoogle advert advertisement advertising adverts alert banner breadcrumb
    breadcrumbs comment commentlist comments complementary consent contentinfo cookie cookies
    copyright dialog disclaimer discussion disqus foot footer gdpr header login masthead menu modal
    nav navbar navigation newsletter notice pager pagination popup promo recommended related replies
    reply respond search share sharing side sidebar signup social sponsor sponsored subscribe
    toolbar topbar trending widget""".split()
}
_MAIN_CONTENT_NAMES = {
    "article",
    "articlebody",
    "content",
    "entry",
    "main",
    "post",
    "story",
}
_NAME_TOKEN_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Modifier classes such as "has-sidebar" describe an element's context, not its role.
_MODIFIER_CLASS_PATTERN = re.compile(r"\b(?:has|with|without|no|tag|category)[-_]\S*")
# Common headings of the sections that follow an article.
_TRAILING_SECTION_PATTERN = re.compile(
    r"\W*\d* ?(?:(?:reader )?comments?|replies|responses|leave a \w+|related(?: \w+)?)[\W\d]*",
    re.IGNORECASE,
)
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@dataclass
class Element:
    """A DOM node. `parent` and `box` (the nearest block element) index into `Page.elements`."""

    tag: str
    parent: int
    box: int
    claim: int = UNMARKED
    unseen: bool = False
    blocks_before: int = 0
    chars: int = 0
    holds_headline: bool = False


@dataclass
class Block:
    """A run of text between block boundaries. `box` is the index of the enclosing block element."""

    text: str
    link_share: float
    box: int


class Page(HTMLParser):
    """A lenient, browser-style parser that collects `blocks` and `elements` in document order."""

    def __init__(self, html: str):
        super().__init__()
        self.blocks: list[Block] = []
        self.elements = [Element("", 0, 0)]
        self._open, self._open_tags = [0], Counter()
        self._pieces, self._linked = [], 0
        # The standard library's parser raises on marked sections, which browsers skip as comments.
        self.feed(html.removeprefix("\N{BYTE ORDER MARK}").replace("<![", "<!-["))
        if not re.match("<[A-Za-z/!]", self.rawdata):
            self.close()
        self._end_block()
        self._settle_claims()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self.handle_data(" ")
            return
        is_block = tag not in _INLINE_TAGS and tag not in _IGNORED_TAGS
        if is_block and not any(map(self._open_tags.get, _IGNORED_TAGS)):
            self._end_block()
            tags_to_close = {"p", *_IMPLIED_END_TAGS.get(tag, ())}
            while (box := self.elements[self._innermost.box].tag) in tags_to_close:
                self.handle_endtag(box)
        if tag not in _VOID_TAGS:
            parent = self._innermost
            idx = len(self.elements)
            attributes = dict(attrs)
            style = attributes.get("style") or ""
            is_hidden = "hidden" in attributes or _HIDDEN_STYLE_PATTERN.search(style)
            is_ignored = parent.unseen or tag in _IGNORED_TAGS or bool(is_hidden)
            box = idx if is_block else parent.box
            label = _classify_element(tag, attributes)
            self.elements.append(
                Element(tag, self._open[-1], box, label, is_ignored, len(self.blocks))
            )
            self._open.append(idx)
            self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if not self._open_tags[tag]:
            return
        if tag in _INLINE_TAGS and self._innermost.tag not in _INLINE_TAGS:
            return
        while True:
            element = self._innermost
            if element.tag not in _INLINE_TAGS and not element.unseen:
                self._end_block()
            self._open.pop()
            self._open_tags[element.tag] -= 1
            if element.tag == tag:
                return

    def handle_data(self, data: str) -> None:
        if not self._innermost.unseen:
            self._pieces.append(data)
            self._linked += len(data.strip()) if self._open_tags["a"] else 0

    @property
    def _innermost(self) -> Element:
        return self.elements[self._open[-1]]

    def _end_block(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            element_idx = self._innermost.box
            section = self.elements[self.elements[element_idx].parent]
            is_trailing_heading = self.elements[
                element_idx
            ].tag in HEADING_TAGS and _TRAILING_SECTION_PATTERN.fullmatch(text[:60])
            if is_trailing_heading and 0 < section.blocks_before == len(self.blocks):
                section.claim = BOILERPLATE
            self.blocks.append(
                Block(text, min(self._linked / len(text), 1.0), element_idx)
            )
            self.elements[element_idx].chars += max(len(text) - self._linked, 0)
        self._pieces, self._linked = [], 0

    def _settle_claims(self) -> None:
        """Aggregate text lengths up the tree, then propagate markup labels down to descendants."""
        for element in reversed(self.elements[1:]):
            element.holds_headline |= element.tag in ("h1", "main")
            self.elements[element.parent].chars += element.chars
            self.elements[element.parent].holds_headline |= element.holds_headline
        for element in self.elements[1:]:
            parent_label = self.elements[element.parent].claim
            if element.claim == BOILERPLATE and element.holds_headline:
                # Possible false positive: a wrapper ("sidebar-left", page-wide form) or article header.
                is_wrapper = 2 * element.chars > self.elements[0].chars
                if element.tag == "article":
                    element.claim = ARTICLE
                elif parent_label == ARTICLE or (
                    is_wrapper and element.tag not in _BOILERPLATE_TAGS
                ):
                    element.claim = UNMARKED
            labels = (parent_label, element.claim)
            element.claim = BOILERPLATE if BOILERPLATE in labels else max(labels)


def _classify_element(tag: str, attributes: dict[str, str | None]) -> int:
    if tag in _BOILERPLATE_TAGS or tag == "form":
        return BOILERPLATE
    tokens = set()
    if attributes and tag not in ("html", "body", "main"):
        # Ignore a heading's ID, which repeats its text rather than describing its role.
        keys = (
            ("class",) if tag in HEADING_TAGS else ("class", "id", "role", "itemprop")
        )
        attribute_text = _MODIFIER_CLASS_PATTERN.sub(
            "", " ".join(attributes.get(key) or "" for key in keys)
        )
        tokens = {
            token.lower() for token in _NAME_TOKEN_PATTERN.findall(attribute_text)
        }
    if tokens & _MAIN_CONTENT_NAMES:
        tokens -= {"header"}
    if tokens & _BOILERPLATE_NAMES:
        return BOILERPLATE
    if tag == "article":
        return ARTICLE
    return MAIN if tag == "main" or tokens & _MAIN_CONTENT_NAMES else UNMARKED
