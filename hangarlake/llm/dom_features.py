"""Extract features for each DOM node from its text, attribute tokens and position in the tree."""

import re
from collections.abc import Sequence
from functools import cache
from itertools import chain

import numpy as np

from hangarlake.llm.dom import TEXT, Page

# Tags and class, id or role tokens that indicate an element's content type. "furniture" means boilerplate.
_TAG_CUES = {
    "landmark": "article main",
    "furniture": "aside dialog footer form menu nav search",
    "head": "header",
}
_TOKEN_CUES = {
    "content": "article body content entry main post story text",
    "furniture": (
        "ad ads adsbygoogle advert advertisement advertising alert alertdialog author banner breadcrumb breadcrumbs"
        " byline complementary consent contentinfo cookie cookies copyright dialog disclaimer footer gdpr legal login"
        " masthead menu meta modal nav navbar navigation newsletter notice pagination popup promo recommended related"
        " search share sharing side sidebar signup social sponsor sponsored subscribe tags toolbar topbar widget"
    ),
    "comments": "comment comments discussion disqus replies reply respond responses",
    "head": "header",
}
_CUES = ("landmark", "content", "furniture", "comments", "head")
_TAG_KINDS = (
    TEXT,
    "p",
    "h1",
    "h2 h3 h4 h5 h6",
    "li dt dd",
    "ul ol dl",
    "td th",
    "blockquote pre",
    "div section",
)
_TOKEN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_SENTENCE_ENDS = tuple('.!?"”。！？')


class Forest:
    """The nodes of multiple pages, stored in flat arrays for vectorized feature extraction."""

    def __init__(self, pages: Sequence[Page]):
        sizes = [len(page.tags) for page in pages]
        self.offsets = np.concatenate([[0], np.cumsum(sizes)])
        self._node, self._root = np.arange(self.offsets[-1]), np.repeat(
            self.offsets[:-1], sizes
        )

        def concat_field(name: str) -> list:
            return list(chain.from_iterable(getattr(page, name) for page in pages))

        self._parent = self._root + np.maximum(concat_field("parents"), 0)
        self._end = self._root + concat_field("ends")
        self._chars = np.array([len(text) for text in concat_field("texts")])
        self._link_chars = np.array(concat_field("link_chars"))
        self._finished = np.array(
            [text.endswith(_SENTENCE_ENDS) for text in concat_field("texts")]
        )
        self._labelled = np.array(concat_field("labelled"))
        self._kind, cue_bits = np.array(
            list(
                map(
                    cache(_extract_markup_features),
                    concat_field("tags"),
                    concat_field("names"),
                )
            )
        ).T
        self._cues = {
            cue: (cue_bits >> bit & 1).astype(bool) for bit, cue in enumerate(_CUES)
        }

    def features(self) -> np.ndarray:
        """Return the feature matrix, with one row per feature and one column per node."""
        parent = self._parent
        root = self._root
        is_text = self._chars > 0
        chars, link_chars, block_counts = map(
            self._below, (self._chars, self._link_chars, is_text)
        )
        non_link_chars = chars - link_chars
        own_non_link_chars = self._chars - self._link_chars
        text_share = _safe_ratio(non_link_chars, non_link_chars[root])
        link_density = _safe_ratio(link_chars, chars)
        text_density = chars / (self._end - self._node)
        sentence_end_ratio = _safe_ratio(self._below(self._finished), block_counts)
        preceding_chars = np.cumsum(own_non_link_chars) - own_non_link_chars
        is_headline = self._kind == _TAG_KINDS.index("h1")
        paragraph_counts = self._below(self._kind == _TAG_KINDS.index("p"))

        # A text block that is an only child is represented by its parent element, and uses that element's siblings.
        is_child = self._node != root
        child_counts = np.bincount(parent, is_child, len(root))
        element = np.where(is_text & (child_counts[parent] == 1), parent, self._node)
        container = parent[element]
        sibling_group = parent * (len(_TAG_KINDS) + 1) + self._kind
        same_kind_counts = np.bincount(sibling_group, is_child)[sibling_group]

        features = [
            *(self._kind[element] == kind for kind in range(len(_TAG_KINDS))),
            is_text,
            chars,
            block_counts,
            *(
                values[nodes]
                for values in (
                    text_share,
                    link_density,
                    text_density,
                    sentence_end_ratio,
                )
                for nodes in (element, container)
            ),
            text_share[parent[container]],
            self._above(is_child),
            _safe_ratio(preceding_chars - preceding_chars[root], non_link_chars[root]),
            np.cumsum(is_headline) > np.cumsum(is_headline)[root],
            *(
                self._below(is_headline)[nodes] > 0
                for nodes in (element, container, parent[container], root)
            ),
            container == root,
            child_counts[container],
            paragraph_counts[container],
            _safe_ratio(same_kind_counts[element], child_counts[container]),
            _safe_ratio(chars * child_counts[container], chars[container]),
            same_kind_counts[container],
        ]
        # A node that contains the headline and either the article or much of the page's non-link text is a
        # wrapper rather than boilerplate, regardless of its tag or attributes.
        is_wrapper = (self._below(is_headline) > 0) & (
            (text_share > 0.3) | self._cues["landmark"] & (paragraph_counts > 0)
        )
        for cue, has_cue in self._cues.items():
            effective_cue = (
                has_cue if cue in ("landmark", "content") else has_cue & ~is_wrapper
            )
            features += [
                effective_cue,
                self._above(effective_cue),
                self._above(has_cue & is_wrapper),
            ]
            features += [self._below(has_cue) > 0, self._below(has_cue)[root] > 0]
        return np.array(features, np.float32)

    def labels(self) -> tuple[np.ndarray, np.ndarray]:
        """Return two masks: whether each node contains main text, and whether its page's labels are reliable.

        Labels are reliable if the page has explicit label attributes, or has a single article with no
        suspected boilerplate inside it.
        """
        is_landmark = self._cues["landmark"]
        is_text = self._chars > 0
        is_article = is_landmark & (self._below(is_landmark) == 1)
        in_article = self._above(is_article) > 0
        is_boilerplate = (
            self._cues["furniture"] | self._cues["comments"] | self._cues["head"]
        )
        has_labels = self._below(self._labelled)[self._root] > 0
        has_clean_article = (self._below(is_article) == 1) & (
            self._below(in_article & (self._above(is_boilerplate) > 0)) == 0
        )
        is_main_text = is_text & np.where(has_labels, self._labelled, in_article)
        return self._below(is_main_text) > 0, has_labels | has_clean_article[self._root]

    def _below(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each node and its descendants."""
        prefix_sums = np.concatenate([[0], np.cumsum(values)])
        return prefix_sums[self._end] - prefix_sums[:-1]

    def _above(self, flags: np.ndarray) -> np.ndarray:
        """Count the flagged nodes among each node and its ancestors."""
        return np.cumsum(
            flags - np.bincount(self._end[flags], minlength=len(flags) + 1)[:-1]
        )


def _extract_markup_features(tag: str, name: str) -> tuple[int, int]:
    """Return the index of the tag's kind and a bitmask of the cues that the element matches."""
    tokens = {token.lower() for token in _TOKEN.findall(name)}
    cue_matches = (
        tag in _TAG_CUES.get(cue, "").split()
        or tokens & {*_TOKEN_CUES.get(cue, "").split()}
        for cue in _CUES
    )
    kind = next(
        (index for index, tags in enumerate(_TAG_KINDS) if tag in tags.split()),
        len(_TAG_KINDS),
    )
    return kind, sum(bool(matched) << bit for bit, matched in enumerate(cue_matches))


def _safe_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)
