"""HTML pages as flat trees of elements and text, and what in them is no article."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass, field
from hashlib import blake2b
from html import unescape

# A quote only matters right after an equals sign; a tag cut off by the page's end is
# a tag. Nothing is tried twice, so the worst markup is read in one pass.
_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)"
    r"|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:\"[^\"]*+\"|'[^']*+')?+)*+)(?:>|\Z)", re.S
)
_ATTRIBUTE = re.compile(r"(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

#: Elements without content.
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
#: Elements whose content is no markup.
RAW = {"script", "style", "textarea", "title", "noscript", "iframe", "xmp"}
#: Elements that stand within a line of text; all others begin and end a block.
INLINE = {
    "a", "abbr", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd",
    "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr",
}
#: An element of the key ends when one of the values begins next to it.
ENDED_BY = {
    "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "tbody", "tfoot"}, "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"}, "option": {"option"}, "thead": {"tbody", "tfoot"}, "tbody": {"tbody", "tfoot"}, "head": {"body"},
}
_SCOPES = {"ul", "ol", "dl", "table", "select", "article", "main"}
MAIN = {"article", "main"}
WHOLE = {"html", "body"}
#: Elements that never hold an article's text.
ASIDE = {"nav", "footer", "aside", "form", "button", "select", "dialog", "menu", "svg", "head", "template", "object"} | RAW
#: The same by names in class, id and role: names of these words alone, or of one
#: of them and LAYOUT_WORDS, like comment-list, but not like related-work.
ASIDE_WORDS = {
    "ad", "ads", "advert", "adverts", "advertisement", "sponsored", "promo", "banner", "cookie", "cookies", "consent", "gdpr",
    "notice", "popup", "modal", "nav", "navbar", "navigation", "menu", "breadcrumb", "breadcrumbs", "sidebar", "complementary",
    "footer", "contentinfo", "comment", "comments", "disqus", "replies", "share", "sharing", "social", "related", "newsletter",
    "subscribe", "search",
}
LAYOUT_WORDS = {
    "area", "articles", "bar", "block", "bottom", "box", "button", "buttons", "container", "content", "form", "global", "group",
    "inner", "left", "links", "list", "main", "module", "outer", "page", "panel", "posts", "primary", "right", "secondary", "section",
    "site", "slot", "stories", "top", "unit", "widget", "wrap", "wrapper", "header",
}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
#: Blocks that carry an article's own text.
PROSE = {"p", "h1", "h2", "h3", "h4", "h5", "h6", "blockquote", "pre", "li", "dt", "dd", "td", "th", "figcaption"}
LINE_WORDS = 5
#: An element with so many links, and half its words in them, is told by its shape.
LIST_LINKS = 3


@dataclass
class Page:
    """Element 0 is the page. ``texts`` holds (element, text) in page order; a
    text of None ends a block."""

    tags: list[str] = field(default_factory=lambda: [""])
    parents: list[int] = field(default_factory=lambda: [-1])
    aside: list[bool] = field(default_factory=lambda: [False])
    main: list[bool] = field(default_factory=lambda: [False])
    article: list[bool] = field(default_factory=lambda: [False])
    texts: list[tuple[int, str | None]] = field(default_factory=list)


class _Open:
    """The elements open at a place in the page, and how deep each tag is open."""

    def __init__(self, page: Page):
        self.page, self.elements, self.depths = page, [0], defaultdict(list)

    def add(self, element: int) -> None:
        self.depths[self.page.tags[element]].append(len(self.elements))
        self.elements.append(element)

    def end(self, depth: int) -> None:
        for element in self.elements[depth:]:
            self.depths[self.page.tags[element]].pop()
        del self.elements[depth:]

    def deepest(self, tags: Iterable[str]) -> int:
        """The depth of the innermost open element of ``tags``, or 0."""
        return max((self.depths[tag][-1] for tag in tags if self.depths[tag]), default=0)


def parse_page(html: str) -> Page:
    """Reads any text; tags left open end with what is around them."""
    page, at = Page(), 0
    open_ = _Open(page)
    while at < len(html):
        found = _MARKUP.search(html, at)
        start = found.start() if found else len(html)
        if start > at:
            page.texts.append((open_.elements[-1], unescape(html[at:start])))
        if not found:
            break
        at = found.end()
        if found[2] is None:
            continue
        tag = found[2].lower()
        if found[1]:
            _close(page, open_, tag)
            continue
        _make_room(open_, tag)
        parent = open_.elements[-1]
        if tag not in INLINE:
            page.texts.append((parent, None))
        elif tag == "br":
            page.texts.append((parent, " "))
        if tag in VOID:
            continue
        if tag in RAW:
            end = re.compile(rf"</{re.escape(tag)}[^>]*(?:>|\Z)", re.I).search(html, at)
            at = end.end() if end else len(html)
            continue
        within = page.main[parent]
        names = set() if _tells_state(page, tag, parent) else _names(found[3])
        page.tags.append(tag)
        page.parents.append(parent)
        # A header within an article holds its title.
        head = not within and (tag == "header" or any("header" in name and name <= LAYOUT_WORDS for name in names))
        page.aside.append(tag in ASIDE or head or any(name & ASIDE_WORDS and name <= ASIDE_WORDS | LAYOUT_WORDS for name in names))
        page.main.append(within or tag in MAIN)
        page.article.append(page.article[parent] or tag == "article")
        open_.add(len(page.tags) - 1)
    return page


def _names(attributes: str) -> set[frozenset[str]]:
    """The names in class, id and role, each as the set of its words."""
    values = (m[2] or m[3] or m[4] or "" for m in _ATTRIBUTE.finditer(attributes))
    return {frozenset(map(str.lower, _WORD.findall(name))) for value in values for name in value.split()}


def _tells_state(page: Page, tag: str, parent: int) -> bool:
    """Whether an element's class, id and role say how the page or article is shown
    (has-sidebar, comments-open) or name a heading's place, not what it holds."""
    if tag in WHOLE | MAIN:
        # An article within an article can be a comment on it.
        return not (tag == "article" and page.article[parent])
    return page.main[parent] and (tag in HEADINGS or tag == "p" or (tag in INLINE and page.tags[parent] in HEADINGS))


def _close(page: Page, open_: _Open, tag: str) -> None:
    depth = open_.deepest([tag])
    if depth and not (tag in INLINE | PROSE and open_.deepest(MAIN) > depth):
        if tag not in INLINE:
            page.texts.append((open_.elements[depth], None))
        open_.end(depth)


def _make_room(open_: _Open, tag: str) -> None:
    """End the innermost element that can't hold a ``tag``."""
    ended = [above for above, by in ENDED_BY.items() if tag in by] + ["p"] * (tag not in INLINE)
    depth = open_.deepest(ended)
    if depth > open_.deepest(_SCOPES):
        open_.end(depth)


def _left_out(page: Page) -> list[bool]:
    """Which elements are, or lie in, one that never holds an article's text."""
    out = list(page.aside)
    for n in range(1, len(out)):
        out[n] |= out[page.parents[n]]
    return out


def subtree_hashes(page: Page) -> list[int | None]:
    """A 64-bit hash of each element's tags and text below it, without what is
    left out anyway. None for elements without text and for those that are never
    a template: an article's own prose and whatever holds an article or the page.

    Outside articles, menus and other lists of links are hashed by their shape and
    the text around the links, so that they recur though they link elsewhere.
    Headings, parts of a line and lines of under LINE_WORDS words have negative
    hashes: pages of a site share many of them by their subject."""
    left_out, size = _left_out(page), len(page.tags)
    linked = [tag == "a" for tag in page.tags]
    for n in range(1, size):
        linked[n] |= linked[page.parents[n]]
    links = [int(tag == "a") for tag in page.tags]
    words, link_words = [0] * size, [0] * size
    # Parts in reverse order: first an element's children, then its own text.
    parts: list[list[str]] = [[] for _ in page.tags]
    shapes: list[list[str]] = [[] for _ in page.tags]
    own: list[list[str]] = [[] for _ in page.tags]
    for element, text in page.texts:
        if text and not left_out[element] and not text.isspace():
            tokens = text.split()
            own[element].append(" ".join(tokens))
            words[element] += len(tokens)
            link_words[element] += len(tokens) * linked[element]
    holds = [tag in MAIN and not out for tag, out in zip(page.tags, left_out)]
    out: list[int | None] = [None] * size
    for n in range(size - 1, 0, -1):
        tag, parent = page.tags[n], page.parents[n]
        holds[parent] |= holds[n]
        for counts in (words, link_words, links):
            counts[parent] += counts[n]
        if not own[n] and not parts[n]:
            continue
        digest = _digest(tag, own[n] + parts[n][::-1])
        parts[parent].append(digest.hex())
        if not page.main[n]:
            shape = _digest(f"{tag} shape", dict.fromkeys(([] if linked[n] else own[n]) + shapes[n][::-1]))
            shapes[parent].append(shape.hex())
            if links[n] >= LIST_LINKS and 2 * link_words[n] >= words[n]:
                digest = shape
        if not (holds[n] or tag in WHOLE or (page.main[n] and tag in PROSE | INLINE)):
            number = int.from_bytes(digest, "little") >> 1
            line = tag in HEADINGS | INLINE or (tag in PROSE | {"tr"} and words[n] < LINE_WORDS)
            out[n] = ~number if line else number
    return out


def _digest(tag: str, parts: Iterable[str]) -> bytes:
    return blake2b("\0".join((tag, *parts)).encode("utf-8", "replace"), digest_size=8).digest()


def main_text(page: Page, templates: set[int]) -> str:
    """The article's blocks, one a line. Elements in ``templates`` are left out.
    A page without an article or main element is read as a whole."""
    hashes = subtree_hashes(page) if templates else [None] * len(page.tags)
    dropped = _left_out(page)
    for n in range(1, len(dropped)):
        dropped[n] |= dropped[page.parents[n]] or hashes[n] in templates
    whole = not any(m and not d for m, d in zip(page.main, dropped))
    blocks, block = [], []
    for element, text in [*page.texts, (0, None)]:
        if text is None:
            blocks.append(" ".join("".join(block).split()))
            block = []
        elif not dropped[element] and (whole or page.main[element]):
            block.append(text)
    return "\n".join(b for b in blocks if b)
