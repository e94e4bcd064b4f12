"""Lenient HTML parsing into a DOM tree whose nodes hold the counts used for text density."""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser

# Tags grouped by layout role, based on the HTML standard.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
IGNORED_TAGS = frozenset(
    "audio button canvas datalist iframe noscript object script select style svg template textarea title video".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
CONTAINER_TAGS = frozenset(
    "article aside body center dialog div footer form header main menu nav section td".split()
)
BLOCK_TAGS = CONTAINER_TAGS.union(
    HEADING_TAGS,
    "address blockquote br caption dd details dl dt fieldset figcaption figure hgroup hr legend li ol p pre".split(),
    "summary table tbody tfoot th thead tr ul".split(),
)

# Boilerplate is identified by an element's tag, its ARIA role, or a keyword in its class or id.
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
BOILERPLATE_KEYWORDS = frozenset(
    """ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies footer
    header masthead menu modal nav navbar navigation newsletter notice pagination popup promo related replies share
    sidebar social sponsor sponsored subscribe""".split()
)
_MODIFIER_KEYWORDS = frozenset("category has no tag with without".split())
_NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_TAG_START_PATTERN = re.compile(r"<[A-Za-z/!]")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)

# Maps each start tag to the open elements that it implicitly closes.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_IMPLIED_END_TAGS |= {"tr": {"td", "th", "tr"}} | dict.fromkeys(
    HEADING_TAGS, HEADING_TAGS
)
_DOCUMENT_TAGS = frozenset(("html", "head", "body"))


class Node:
    """An HTML element whose ``children`` are nodes and strings.

    The counts cover all descendants, and ``furniture`` flags the element as boilerplate.
    """

    def __init__(
        self,
        tag: str,
        parent: Node | None = None,
        classes: str = "",
        furniture: bool = False,
    ):
        self.tag = tag
        self.parent = parent
        self.classes = classes
        self.furniture = furniture
        self.block = self if tag in BLOCK_TAGS else parent.block
        self.children: list[Node | str] = []
        self.unseen = False
        self.chars = self.link_chars = self.tags = self.link_tags = 0
        self.density = self.density_sum = 0.0

    def path(self) -> list[Node]:
        """Return this node and its ancestors, up to the body."""
        nodes = [self]
        while nodes[-1].parent:
            nodes.append(nodes[-1].parent)
        return nodes


def parse_html(html: str) -> list[Node]:
    """Return the visible elements in document order, body first. Missing and unmatched end tags are tolerated."""
    if truncated_tag := _TAG_START_PATTERN.search(html, html.rfind(">") + 1):
        html = html[: truncated_tag.start()]
    builder = _TreeBuilder()
    # Older Python versions raise on unknown marked sections, so treat them all as comments, as browsers do.
    builder.feed(html.replace("<![", "<!-["))
    builder.close()
    return builder.nodes


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__()
        self.nodes = [Node("body")]
        self._current = self.nodes[0]
        self._open = Counter()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _DOCUMENT_TAGS:
            return
        if tag == "a":
            self.handle_endtag("a")
        elif tag in BLOCK_TAGS and tag != "br":
            while (
                block_tag := self._current.block.tag
            ) == "p" or block_tag in _IMPLIED_END_TAGS.get(tag, ()):
                self.handle_endtag(block_tag)
        attr_map = {name: value or "" for name, value in attrs}
        node = Node(
            tag,
            self._current,
            attr_map.get("class", ""),
            self._is_furniture(tag, attr_map),
        )
        is_hidden = bool(attr_map) and (
            "hidden" in attr_map
            or bool(_HIDDEN_STYLE_PATTERN.search(attr_map.get("style", "")))
        )
        node.unseen = self._current.unseen or tag in IGNORED_TAGS or is_hidden
        if not node.unseen:
            self._current.children.append(node)
            self.nodes.append(node)
        if tag not in VOID_TAGS:
            self._current = node
            self._open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        closed_tag = None
        while closed_tag != tag and self._open[tag]:
            closed_tag, self._current = self._current.tag, self._current.parent
            self._open[closed_tag] -= 1

    def handle_data(self, data: str) -> None:
        if not self._current.unseen:
            self._current.children.append(data)

    def _is_furniture(self, tag: str, attr_map: dict[str, str]) -> bool:
        """Return whether the element is boilerplate. An article's header is exempt because it holds the title."""
        markers = {tag} & BOILERPLATE_TAGS
        if attr_map and tag in BLOCK_TAGS and tag not in HEADING_TAGS and tag != "main":
            markers |= {attr_map.get("role", "").lower()} & BOILERPLATE_ROLES
            for name in f"{attr_map.get('class', '')} {attr_map.get('id', '')}".split():
                tokens = {token.lower() for token in _NAME_TOKEN_PATTERN.findall(name)}
                if not tokens & _MODIFIER_KEYWORDS:
                    markers |= tokens & BOILERPLATE_KEYWORDS
        return bool(markers - {"header"} if self._open["article"] else markers)
