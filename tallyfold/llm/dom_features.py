"""Extract features for each DOM node from its subtree, attributes, position and neighbours."""

import re
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from tallyfold.llm.corpus import sizes_to_offsets
from tallyfold.llm.dom import TEXT, Node

# Tags and class/id/role keywords, grouped by likely purpose. The tree model learns their weight.
_TAG_GROUPS = {
    "run": TEXT,
    "paragraph": "p",
    "headline": "h1",
    "heading": "h2 h3 h4 h5 h6",
    "list": "ul ol dl li dt dd",
    "table": "table thead tbody tfoot tr td th caption",
    "exhibit": "blockquote pre figure figcaption",
    "article": "article",
    "main": "main",
    "header": "header",
    "furniture": "nav menu footer aside form dialog search",
}
_NAME_GROUPS = {
    "content": "article body content entry main post prose story text",
    "navigation": """breadcrumb breadcrumbs links menu nav navbar navigation pager pagination tags
        toc toolbar""",
    "frame": """aside bottom colophon complementary contentinfo copyright foot footer head header
        legal masthead rail side sidebar top topbar widget""",
    "intrusion": """ad ads adsense advert advertisement advertising alert banner consent cookie
        cookies cta disclaimer gdpr hidden login modal newsletter notice overlay paywall popular
        popup promo recommended related search share sharing signup social sponsor sponsored
        subscribe trending""",
    "comments": "comment comments discussion disqus feedback replies reply respond responses",
}
_GROUPS = [*_TAG_GROUPS, *_NAME_GROUPS]
_BOILERPLATE_GROUPS = ("furniture", "navigation", "frame", "intrusion", "comments")
_LANDMARK_GROUPS = ("headline", "article", "main", "content")
_NAME_WORD_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+")
# Keywords that are also matched as substrings of a longer name, as in "commentlist".
_NAME_STEM_PATTERN = re.compile(
    "advert|banner|comment(?!ary)|cookie|footer|menu|nav|promo|sidebar|sponsor"
)
_SENTENCE_ENDS = tuple('.!?…。"”')


def _build_group_bitmasks(groups: dict[str, str]) -> dict[str, int]:
    return {
        word: 1 << _GROUPS.index(name)
        for name in groups
        for word in groups[name].split()
    }


_TAG_BITS = _build_group_bitmasks(_TAG_GROUPS)
_NAME_BITS = _build_group_bitmasks(_NAME_GROUPS)


class _Forest(NamedTuple):
    """Flattened DOM trees of several pages: each node's parent, page root and subtree end index."""

    parent: np.ndarray
    root: np.ndarray
    end: np.ndarray

    def below(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each node and its descendants."""
        prefix_sums = sizes_to_offsets(values)
        return prefix_sums[self.end] - prefix_sums[:-1]

    def above(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each node and its ancestors."""
        return np.cumsum(values - np.bincount(self.end, values, len(values) + 1)[:-1])

    def before(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over the nodes that precede each node in its page."""
        prefix_sums = sizes_to_offsets(values)
        return prefix_sums[:-1] - prefix_sums[self.root]

    def among_siblings(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over the children of each node's parent."""
        return np.bincount(self.parent, values, len(values))[self.parent]

    def neighbours(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each node's previous and next sibling, defaulting to the node itself."""
        indices = np.arange(len(self.end))
        has_next = self.end < self.end[self.parent]
        previous = indices.copy()
        previous[self.end[has_next]] = indices[has_next]
        return previous, np.where(has_next, self.end, indices)


def extract_node_features(pages: Sequence[Sequence[Node]]) -> np.ndarray:
    """Return a matrix with one row per feature and one column per node, in input order."""
    nodes = [node for page in pages for node in page]
    n_nodes = np.array([len(page) for page in pages])
    root = np.repeat(sizes_to_offsets(n_nodes)[:-1], n_nodes)
    parent, end, group_bits, own_chars, own_link_chars, own_fields, is_sentence = (
        np.array([_get_node_stats(node) for node in nodes]).T
    )
    tree = _Forest(parent + root, root, end + root)
    flags = {name: group_bits >> bit & 1 for bit, name in enumerate(_GROUPS)}
    is_boilerplate = np.any(
        [flags[name] for name in _BOILERPLATE_GROUPS], axis=0
    ).astype(np.int64)

    ones = np.ones(len(nodes), np.int64)
    parent = tree.parent
    chars = tree.below(own_chars)
    runs = tree.below(flags["run"])
    boilerplate_depth = tree.above(is_boilerplate)
    non_link_chars = chars - tree.below(own_link_chars)
    link_density = _safe_ratio(chars - non_link_chars, chars)
    page_share = _safe_ratio(non_link_chars, non_link_chars[root])
    clean_chars = tree.below((own_chars - own_link_chars) * (boilerplate_depth == 0))
    clean_share = _safe_ratio(clean_chars, clean_chars[root])
    landmarks = [tree.below(flags[name]) for name in _LANDMARK_GROUPS]
    # A boilerplate name is a weak signal on an element that wraps the headline or main content.
    is_wrapper = (landmarks[0] + landmarks[2] > 0) & (runs > 1)
    fields = tree.below(own_fields)
    n_siblings = tree.among_siblings(ones)

    features = [
        *(
            chars,
            runs,
            _safe_ratio(chars, tree.below(ones)),
            _safe_ratio(chars, runs),
            fields,
        ),
        *(
            link_density,
            page_share,
            clean_share,
            _safe_ratio(tree.below(is_sentence), runs),
        ),
        *(tree.above(ones), _safe_ratio(tree.before(own_chars), chars[root])),
        *(tree.before(flags["headline"]), tree.before(flags["article"])),
        *(
            is_boilerplate,
            boilerplate_depth,
            tree.above(is_boilerplate * ~is_wrapper),
            tree.above(landmarks[0] == 0),
        ),
        *(
            tree.above((link_density > 0.5) & (runs > 1)),
            tree.above((fields > 0) & ~is_wrapper),
        ),
        *(
            n_siblings,
            _safe_ratio(chars, chars[parent]),
            _safe_ratio(chars[parent], n_siblings),
        ),
        _safe_ratio(tree.among_siblings(flags["paragraph"]), n_siblings),
        *flags.values(),
        *(tree.above(flag) for flag in flags.values()),
        *landmarks,
        *(count[root] for count in landmarks),
    ]
    for relative in (parent, parent[parent], *tree.neighbours()):
        features += [
            link_density[relative],
            page_share[relative],
            clean_share[relative],
        ]
    return np.array(features, np.float32)


def _get_node_stats(node: Node) -> tuple[int, ...]:
    group_bits = _TAG_BITS.get(node.tag, 0)
    if node.names:
        for word in _NAME_WORD_PATTERN.findall(node.names) + _NAME_STEM_PATTERN.findall(
            node.names.lower()
        ):
            group_bits |= _NAME_BITS.get(word.lower(), 0)
    n_chars = len(node.text)
    is_sentence = node.text.endswith(_SENTENCE_ENDS)
    return (
        node.parent,
        node.end,
        group_bits,
        n_chars,
        node.link_chars,
        node.n_fields,
        is_sentence,
    )


def _safe_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)
