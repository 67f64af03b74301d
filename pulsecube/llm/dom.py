"""Block structure of HTML pages: nested block elements and the text blocks between them."""

from __future__ import annotations

from collections.abc import Callable
from html.parser import HTMLParser

INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span "
    "strike strong sub sup time tt u var wbr".split())
# Unseen elements that only their own end tag closes, and those that also end with the element around them.
HELD = frozenset("script style noscript noframes template title iframe object textarea".split())
UNSEEN = HELD | frozenset("svg select datalist option button".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
ENDS_PARAGRAPH = frozenset(
    "address article aside blockquote details div dl fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header "
    "hr main menu nav ol p pre section table ul".split())
CLOSES_SIBLING = {
    "li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr", "td", "th"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}),
}


class BlockTree(HTMLParser):
    """The block elements of a page in document order, node 0 being the page itself.

    ``tags``, ``parents``, ``attributes`` and ``depths`` describe the nodes.
    ``blocks`` lists (node, text, characters inside links): the text between
    two block borders, white space collapsed, under the innermost element.
    Unclosed and stray tags are handled as browsers do in the common cases.
    Inline elements whose attributes ``hides`` accepts are left out.
    """

    def __init__(self, html: str | None, hides: Callable[[dict[str, str | None]], bool] | None = None):
        super().__init__(convert_charrefs=True)
        self.hides = hides
        self.tags, self.parents, self.attributes, self.depths = ["page"], [-1], [{}], [0]
        self.blocks: list[tuple[int, str, int]] = []
        self.open = [0]
        self.text: list[str] = []
        self.link_text = self.links = 0
        self.unseen: list[str] = []
        self.feed(html or "")
        self.close()
        self.end_block()

    def end_block(self) -> None:
        text = " ".join("".join(self.text).split())
        if text:
            self.blocks.append((self.open[-1], text, min(self.link_text, len(text))))
        self.text, self.link_text = [], 0

    def close_open(self, tags: set[str] | frozenset[str], within: set[str] | frozenset[str] = frozenset()) -> None:
        """Close the innermost open element of ``tags``, unless one of ``within`` is open inside it."""
        for at in range(len(self.open) - 1, 0, -1):
            tag = self.tags[self.open[at]]
            if tag in tags:
                self.end_block()
                del self.open[at:]
                return
            if tag in within:
                return

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "body":
            self.unseen.clear()
        hidden = self.hides is not None and attrs and tag in INLINE - VOID and self.hides(dict(attrs))
        if self.unseen or tag in UNSEEN or hidden:
            if tag not in VOID and (tag not in INLINE or hidden or tag in self.unseen):
                self.unseen.append(tag)
        elif tag in INLINE:
            self.links += tag == "a"
            if tag == "br":
                self.text.append(" ")
        elif tag != "head":  # what a head may hold is unseen by itself, so it matters not where the head ends
            self.end_block()
            if tag in ENDS_PARAGRAPH:
                self.close_open({"p"}, ENDS_PARAGRAPH - {"p"} | {"li", "td", "th"})
            if tag in CLOSES_SIBLING:
                self.close_open(*CLOSES_SIBLING[tag])
            if tag not in VOID:
                self.tags.append(tag)
                self.parents.append(self.open[-1])
                self.depths.append(len(self.open))
                self.attributes.append(dict(attrs))
                self.open.append(len(self.tags) - 1)

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in VOID or tag not in UNSEEN and "svg" not in self.unseen:
            self.handle_starttag(tag, attrs)

    def ends_unseen(self, tag: str) -> bool:
        """Whether the end tag of an element around the unseen ones closes them too."""
        if tag == "head":
            return self.tags[-1] in ("page", "html")
        return HELD.isdisjoint(self.unseen) and any(self.tags[at] == tag for at in self.open)

    def handle_endtag(self, tag: str) -> None:
        if self.unseen and tag not in self.unseen and self.ends_unseen(tag):
            self.unseen.clear()
        if self.unseen:
            if tag in UNSEEN and tag in self.unseen:
                del self.unseen[self.unseen.index(tag):]
            elif tag in self.unseen:
                while self.unseen.pop() != tag:
                    pass
        elif tag == "a":
            self.links = max(0, self.links - 1)
        elif tag not in INLINE:
            self.close_open({tag})

    def handle_data(self, data: str) -> None:
        if not self.unseen:
            self.text.append(data)
            if self.links:
                self.link_text += len(data.strip())
