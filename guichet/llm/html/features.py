"""Features of DOM nodes: tags, attribute tokens, subtree density, depth and sibling statistics."""

import re
from collections.abc import Sequence

import numpy as np

from guichet.llm.html.dom import HEADING_TAGS, Page
from guichet.llm.kernels import prefix_sums

TAG_GROUPS = {
    "text": {""},
    "paragraph": {"p"},
    "heading": HEADING_TAGS,
    "item": {"li", "dt", "dd"},
    "cell": {"td", "th", "caption"},
    "inset": {"blockquote", "pre", "figure", "figcaption"},
    "article_tag": {"article"},
    "section_tag": {"section"},
    "main_tag": {"main"},
    "header_tag": {"header"},
    "chrome_tag": {"nav", "menu", "aside", "footer", "form", "dialog", "fieldset"},
    "input": {"input"},
}

# Keywords commonly found in class names, ids and roles.
NAME_GROUPS = {
    "content_name": "article body content entry main post prose story text",
    "header_name": "banner brand branding head header logo masthead top topbar",
    "menu_name": "breadcrumb breadcrumbs crumbs links menu menubar nav navbar navigation pager "
    "pagination skip tabs toolbar topnav",
    "footer_name": "bottom colophon contentinfo copyright disclaimer foot footer imprint legal",
    "sidebar_name": "aside complementary more popular rail recommended related secondary side "
    "sidebar teaser trending widget widgets",
    "notice_name": "alert consent cookie cookies dialog form gdpr login modal newsletter notice "
    "overlay paywall popup privacy search signup subscribe",
    "advert_name": "ad ads adsbygoogle adslot advert advertisement advertising adverts cta promo "
    "promoted sponsor sponsored",
    "comment_name": "comment commentlist comments discussion feedback replies reply respond "
    "responses thread",
    "meta_name": "author bio byline date meta share sharing social tags tools",
}

_FLAGS = [*TAG_GROUPS, *NAME_GROUPS]
_BOILERPLATE_FLAGS = [
    "chrome_tag",
    *(name for name in NAME_GROUPS if name != "content_name"),
    "header_tag",
]
_TAG_BITS = {
    tag: 1 << _FLAGS.index(name) for name, tags in TAG_GROUPS.items() for tag in tags
}
_WORD_BITS = {
    word: 1 << _FLAGS.index(name)
    for name, words in NAME_GROUPS.items()
    for word in words.split()
}
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")


class Forest:
    """DOM nodes of multiple pages as flat arrays. Subtrees are contiguous, so sums are cheap."""

    def __init__(self, pages: Sequence[Page]):
        self.pages = pages
        self.nodes = [node for page in pages for node in page.nodes]
        sizes = np.array([len(page.nodes) for page in pages])
        self.bounds = prefix_sums(sizes)
        self.page = np.repeat(np.arange(len(pages)), sizes)
        self.root = self.bounds[self.page]
        self.index = np.arange(len(self.nodes))
        self.parent = np.array([node.parent for node in self.nodes]) + self.root
        self.end = np.array([node.end for node in self.nodes]) + self.root

    def voters(self) -> np.ndarray:
        """Return the indices of nodes to score. Single-child wrappers take their child's label."""
        child_counts = np.bincount(
            self.parent, self.parent != self.index, len(self.index)
        )
        return np.flatnonzero(child_counts != 1)

    def below(self, values: np.ndarray) -> np.ndarray:
        """Sum `values` over each node and its descendants."""
        sums = prefix_sums(values)
        return sums[self.end] - sums[:-1]

    def above(self, values: np.ndarray) -> np.ndarray:
        """Sum `values` over each node and its ancestors."""
        return np.cumsum(values - np.bincount(self.end, values)[:-1])

    def before(self, values: np.ndarray) -> np.ndarray:
        """Sum `values` over the nodes preceding each node in its page."""
        sums = prefix_sums(values)
        return sums[:-1] - sums[self.root]

    def best(self, values: np.ndarray) -> np.ndarray:
        """Return the argmax of `values` within each node's page. Ties go to the first node."""
        is_max = values == np.maximum.reduceat(values, self.bounds[:-1])[self.page]
        candidates = np.where(is_max, self.index, len(self.index))
        return np.minimum.reduceat(candidates, self.bounds[:-1])[self.page]


def compute_node_features(forest: Forest) -> np.ndarray:
    """Return a matrix of shape (n_features, n_nodes). Features never depend on other pages."""
    flags, signatures = _compute_flags_and_signatures(forest)
    own_chars = np.array([len(node.text) for node in forest.nodes])
    own_nonlink_chars = own_chars - np.array([node.link_chars for node in forest.nodes])
    chars, nonlink_chars, n_blocks = map(
        forest.below, (own_chars, own_nonlink_chars, flags["text"])
    )
    depth = forest.above(np.ones(len(chars)))
    ancestor_counts = {name: forest.above(flag) for name, flag in flags.items()}
    link_density = _safe_ratio(chars - nonlink_chars, chars)
    # A text node's block is its parent if that contains no other text, otherwise the node itself.
    block = np.where(
        flags["text"] & (n_blocks[forest.parent] == 1), forest.parent, forest.index
    )
    container = forest.parent[block]

    has_boilerplate_flag, has_known_name, has_known_tag = (
        np.any([flags[name] for name in names], axis=0)
        for names in (_BOILERPLATE_FLAGS, NAME_GROUPS, TAG_GROUPS)
    )
    has_unknown_name = (signatures % 2 > 0) & ~has_known_name
    is_generic = ~has_known_tag & ~has_known_name
    headline, has_headline = _find_headlines(
        forest, ancestor_counts, own_nonlink_chars, forest.above(has_boilerplate_flag)
    )
    contains_headline = forest.below(forest.index == headline) > 0
    wraps_content = contains_headline & has_headline | (
        forest.below(flags["main_tag"]) > 0
    )
    boilerplate_depth = forest.above(has_boilerplate_flag & ~wraps_content)
    is_heading = ancestor_counts["heading"] > 0
    _, sibling_group = np.unique(
        forest.parent * (signatures.max() + 1) + signatures, return_inverse=True
    )
    group_size = np.bincount(sibling_group)[sibling_group]
    group_nonlink_chars = np.bincount(sibling_group, nonlink_chars)[sibling_group]
    is_repeated_item = (
        (group_size > 1) & (n_blocks > 1) & (forest.below(is_heading) == 0)
    )
    main_container = forest.best(
        np.bincount(container, own_nonlink_chars * (boilerplate_depth == 0), len(chars))
    )

    features = [
        *ancestor_counts.values(),
        has_boilerplate_flag,
        forest.above(has_boilerplate_flag),
        boilerplate_depth,
        _safe_ratio(forest.below(own_chars * (boilerplate_depth > 0)), chars),
        *(
            forest.below(flags[name])[forest.root]
            for name in ("article_tag", "content_name")
        ),
        forest.below(has_boilerplate_flag & has_known_name)[forest.root],
        forest.below(has_unknown_name)[forest.root],
        forest.above(has_unknown_name & ~contains_headline),
        forest.above(is_generic & ~contains_headline),
        _safe_ratio(
            nonlink_chars,
            forest.below(own_nonlink_chars * (boilerplate_depth == 0))[forest.root],
        ),
        forest.below(flags["input"])[container],
        depth,
        depth - depth[main_container],
        chars,
        n_blocks,
        _safe_ratio(nonlink_chars, n_blocks),
        _safe_ratio(nonlink_chars, forest.end - forest.index),
        _safe_ratio(nonlink_chars, n_blocks)[container],
        _safe_ratio(nonlink_chars, nonlink_chars[forest.root])[container],
        n_blocks[container],
        link_density,
        link_density[container],
        link_density[forest.parent[container]],
        group_size[block],
        _safe_ratio(group_nonlink_chars, group_size)[block],
        _safe_ratio(group_nonlink_chars, nonlink_chars[forest.parent])[block],
        (signatures % 2)[block],
        forest.above(is_repeated_item),
        forest.above(sibling_group == sibling_group[main_container]),
        np.sign(forest.index - headline)
        * np.sign(forest.end[main_container] - forest.index),
        (signatures % 2)[container],
        forest.before(flags["text"]) - forest.before(flags["text"])[container],
        forest.end[container] == forest.end[block],
        has_headline,
        chars[headline],
        *_relative_position_features(forest, headline, depth),
        *_relative_position_features(forest, main_container, depth),
    ]
    return np.array(features, np.float32)


def _compute_flags_and_signatures(
    forest: Forest,
) -> tuple[dict[str, np.ndarray], np.ndarray]:
    """Return each node's group flags and an ID for its tag and names (odd if it has names)."""
    lookup: dict[tuple[str, str], tuple[int, int]] = {}
    signature_ids: dict[tuple[str, ...], int] = {}
    for tag, names in {(node.tag, node.names) for node in forest.nodes}:
        words = [word.lower() for word in _NAME_WORD_PATTERN.findall(names)]
        bits = sum(
            {_TAG_BITS.get(tag, 0), *(_WORD_BITS.get(word, 0) for word in words)}
        )
        lookup[tag, names] = bits, 2 * signature_ids.setdefault(
            (tag, *words), len(signature_ids)
        ) + bool(names)
    bits, signatures = np.array(
        [lookup[node.tag, node.names] for node in forest.nodes]
    ).T
    return {name: bits >> bit & 1 > 0 for bit, name in enumerate(_FLAGS)}, signatures


def _find_headlines(
    forest: Forest,
    ancestor_counts: dict[str, np.ndarray],
    nonlink_chars: np.ndarray,
    boilerplate_counts: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each page's best headline candidate and whether it meets the score threshold."""
    titles = [page.title for page in forest.pages]
    title_overlap = np.array(
        [
            (
                len(node.text) / len(titles[page])
                if node.text and node.text in titles[page]
                else 0
            )
            for node, page in zip(forest.nodes, forest.page.tolist())
        ]
    )
    is_h1 = np.array([node.tag == "h1" for node in forest.nodes])[forest.parent]
    heading_score = (ancestor_counts["heading"] > 0) * (
        1.0 + is_h1 + (boilerplate_counts == 0) / 2 + (nonlink_chars > 0) / 2
    )
    score = ancestor_counts["text"] * (4 * title_overlap + heading_score)
    headline = forest.best(score)
    return headline, score[headline] >= 2.5


def _relative_position_features(
    forest: Forest, target: np.ndarray, depth: np.ndarray
) -> list[np.ndarray]:
    """Return each node's position relative to `target`.

    The features are whether the node precedes, overlaps or follows the target, and the distance
    from each of the two to their lowest common ancestor (LCA).
    """
    contains_target = (forest.index <= target) & (target < forest.end)
    side = (forest.index >= forest.end[target]) * 1 - (forest.end <= target)
    lca_depth = forest.above(contains_target)
    return [side, depth[target] - lca_depth, depth - lca_depth]


def _safe_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)
