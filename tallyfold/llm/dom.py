"""Parse possibly malformed HTML into a tree of block elements with text runs as leaves."""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

# Elements that start a new block. All other standard elements are treated as inline.
_BLOCK_TAGS = frozenset(
    """address article aside blockquote caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup legend li main menu nav ol p pre
    search section summary table tbody td tfoot th thead tr ul""".split()
)
# Blocks that hold only inline content. Outside of these, a custom element also starts a block.
_TEXT_BLOCK_TAGS = frozenset("h1 h2 h3 h4 h5 h6 p pre".split())
_BREAK_TAGS = frozenset("html head body hr".split())
# Elements that have no content and no end tag.
_VOID_TAGS = frozenset(
    "area base br col embed img input link meta param source track wbr".split()
)
# Elements whose content is excluded from the page text.
_INVISIBLE_TAGS = frozenset(
    """audio button canvas datalist iframe noscript object script select style svg template
    textarea title video""".split()
)
_FORM_FIELD_TAGS = frozenset("button input select textarea".split())
# Open elements that each start tag implicitly closes. Every block also closes an open paragraph.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"tr", "td", "th"},
    "tbody": {"thead", "tbody", "tr", "td", "th"},
    "tfoot": {"thead", "tbody", "tr", "td", "th"},
}
_NAMING_ATTRIBUTES = frozenset(("class", "id", "role", "itemprop", "aria-label"))
_LONG_CHARREF_PATTERN = re.compile("&#([0-9]{9,})")

ROOT, TEXT = "#page", "#text"


@dataclass(slots=True)
class Node:
    """A block element or a text run. ``parent`` and ``end`` are indices into the page's node list.

    Attributes:
        end: Index one past the node's last descendant.
        names: Space-separated values of the element's naming attributes (class, id, role, etc.).
        text: Text of a run, with character references decoded and whitespace collapsed.
        link_chars: Number of characters of that text inside links.
        n_fields: Number of form fields directly inside the element.
    """

    tag: str
    parent: int
    end: int = 0
    names: str = ""
    text: str = ""
    link_chars: int = 0
    n_fields: int = 0


def parse_page(html: str | None) -> list[Node]:
    """Return a page's nodes in document order, starting with a root that is its own parent."""
    builder = _TreeBuilder()
    builder.feed(_sanitize_html(html or ""))
    builder.close()
    return builder.nodes


def _sanitize_html(html: str) -> str:
    """Rewrite the two constructs that make the standard library parser fail.

    Marked sections become comments, which is how HTML treats them. Numeric character references
    are truncated to eight significant digits, enough to keep an out-of-range value out of range.
    """
    html = html.replace("<![", "<!-[")
    return _LONG_CHARREF_PATTERN.sub(
        lambda match: "&#0" + match[1].lstrip("0")[:8], html
    )


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__()
        self.nodes = [Node(ROOT, 0)]
        self._open, self._open_tags = [0], Counter()
        self._run, self._link_chars = [], 0
        # Number of open blocks when the current link started; 0 outside of links.
        self._link_depth = 0
        self._unseen_tag = None
        self._unseen_depth = 0
        self._unseen_blocks = Counter()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self._unseen_depth:
            self._unseen_depth += tag == self._unseen_tag
            self._unseen_blocks[tag] += 1
        elif tag in _BLOCK_TAGS or (
            "-" in tag and self._innermost.tag not in _TEXT_BLOCK_TAGS
        ):
            self._open_block(tag, attrs)
        elif tag in _BREAK_TAGS:
            self._end_run()
        elif tag == "br":
            self._run.append(" ")
        else:
            self._innermost.n_fields += tag in _FORM_FIELD_TAGS
            if tag in _INVISIBLE_TAGS or (tag not in _VOID_TAGS and _is_hidden(attrs)):
                self._unseen_tag, self._unseen_depth = tag, 1
                self._unseen_blocks.clear()
            elif tag == "a":
                self._link_depth = len(self._open) if "href" in dict(attrs) else 0

    def handle_endtag(self, tag: str) -> None:
        if self._unseen_depth:
            self._unseen_depth -= tag == self._unseen_tag
            self._unseen_blocks[tag] -= 1
            # The end tag of an enclosing block also closes an unclosed invisible element.
            if self._unseen_blocks[tag] >= 0 or not self._open_tags[tag]:
                return
            self._unseen_depth = 0
        if tag == "a":
            self._link_depth = 0
        elif tag == "br":
            self._run.append(" ")
        elif tag in _BLOCK_TAGS or self._open_tags[tag]:
            self._end_run()
            while self._open_tags[tag] and self._close_innermost() != tag:
                pass

    def handle_data(self, data: str) -> None:
        if not self._unseen_depth:
            self._run.append(data)
            if self._link_depth:
                self._link_chars += len(data)

    def close(self) -> None:
        super().close()
        self._end_run()
        while self._open:
            self._close_innermost()

    @property
    def _innermost(self) -> Node:
        return self.nodes[self._open[-1]]

    def _open_block(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self._end_run()
        tags_to_close = _IMPLIED_END_TAGS.get(tag, ())
        while (innermost := self._innermost.tag) == "p" or innermost in tags_to_close:
            self._close_innermost()
        self.nodes.append(Node(tag, self._open[-1], names=_extract_names(tag, attrs)))
        self._open.append(len(self.nodes) - 1)
        self._open_tags[tag] += 1

    def _close_innermost(self) -> str:
        node = self.nodes[self._open.pop()]
        node.end = len(self.nodes)
        self._open_tags[node.tag] -= 1
        # End an unclosed link with its block; otherwise all later text would look like navigation.
        if len(self._open) < self._link_depth:
            self._link_depth = 0
        return node.tag

    def _end_run(self) -> None:
        if not self._run:
            return
        if text := " ".join("".join(self._run).split()):
            link_chars = min(self._link_chars, len(text))
            self.nodes.append(
                Node(TEXT, self._open[-1], len(self.nodes) + 1, "", text, link_chars)
            )
        self._run, self._link_chars = [], 0


def _extract_names(tag: str, attrs: list[tuple[str, str | None]]) -> str:
    names = [tag] if "-" in tag else []
    names += [value for name, value in attrs if name in _NAMING_ATTRIBUTES and value]
    if _is_hidden(attrs) or ("aria-hidden", "true") in attrs:
        names.append("hidden")
    return " ".join(names)


def _is_hidden(attrs: list[tuple[str, str | None]]) -> bool:
    attr_map = dict(attrs)
    return "hidden" in attr_map or "display:none" in (
        attr_map.get("style") or ""
    ).replace(" ", "")
