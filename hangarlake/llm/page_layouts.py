"""Generate synthetic labelled pages to train the extractor on common layouts that lack labels in crawl data.

The words are placeholders, since node features depend only on markup, text length and punctuation.
"""

import random

from hangarlake.llm.dom import LABEL_ATTRIBUTE

# Maps each page section to its semantic tag and commonly used CSS class names.
_PAGE_SECTIONS = {
    "masthead": ("header", "header site-header masthead topbar"),
    "menu": ("nav", "nav main-menu navbar breadcrumbs navigation"),
    "notice": ("div", "cookie-notice consent banner alert notice"),
    "advert": ("div", "ad advert sponsored ad-slot promo"),
    "sidebar": ("aside", "sidebar widget side-content"),
    "related": ("aside", "related related-posts share tags recommended"),
    "form": ("form", "newsletter signup search login"),
    "byline": ("div", "byline post-meta author"),
    "comments": ("section", "comments comment-list discussion responses"),
    "comment": ("article", "comment comment-body reply item"),
    "footer": ("footer", "footer site-footer copyright legal"),
    "main": ("main", "main content main-content"),
    "article": ("article", "post entry-content article-body story content text"),
}
_GENERIC_CLASS_NAMES = "box col row wrap inner container c1 x7 block page".split()


def generate_labelled_layouts(count: int, seed: int = 0) -> list[str]:
    """Generate ``count`` labelled HTML pages deterministically from ``seed``."""
    rng = random.Random(seed)
    return [_Layout(rng).page() for _ in range(count)]


class _Layout:
    """Builder for one random page that uses semantic tags, descriptive class names, or neither."""

    def __init__(self, rng: random.Random):
        self._chance = rng
        self._style = rng.choice(("semantic", "semantic", "named", "named", "bare"))

    def page(self) -> str:
        content = (
            self._article()
            + self._some(0.3, self._related, self._advert)
            + self._some(0.45, self._comments)
        )
        if self._maybe(0.4):
            content = self._part("main", content)
        columns = [content, self._some(0.5, self._sidebar)]
        self._chance.shuffle(columns)
        if self._style != "semantic" and self._maybe(0.15):
            columns = [
                "<table><tr>",
                *(f"<td>{column}" for column in columns),
                "</table>",
            ]
        header = self._some(0.6, self._masthead, self._menu) + self._some(
            0.35, self._notice, self._advert
        )
        footer = self._some(0.2, self._form, self._notice, self._advert) + self._some(
            0.85, self._footer
        )
        if self._maybe(0.05):
            return self._article()
        body = header + self._wrapped("".join(columns)) + footer
        if "<h1" in content and self._maybe(0.15):
            return self._chance.choice(
                ("<form>{}</form>", '<div class="has-sidebar">{}</div>')
            ).format(body)
        return self._wrapped(body)

    def _article(self) -> str:
        headline = self._main_text(
            "h1", self._words(1, 14) + self._chance.choice(("", "", "."))
        ) * self._maybe(0.85)
        byline = self._part("byline", self._words(3, 8)) * (
            self._style != "bare" and self._maybe(0.25)
        )
        header = (
            f"<header>{headline}{byline}</header>"
            if self._maybe(0.2)
            else headline + byline
        )
        paragraph_tag = self._chance.choice(("p", "p", "p", "p", "p", "div"))
        blocks = [self._block(paragraph_tag) for _ in range(self._count(1, 14) - 1)]
        blocks.insert(
            0,
            self._main_text(
                paragraph_tag, self._prose(40 if self._style == "bare" else 1, 300)
            ),
        )
        if self._style != "bare":
            boilerplate = self._some(
                0.12,
                self._advert,
                self._related,
                self._form,
                self._sidebar,
                self._notice,
            )
            blocks.insert(self._chance.randint(0, len(blocks)), boilerplate)
            blocks.append(self._some(0.12, self._comments, self._footer))
        if self._style != "bare" and headline and self._maybe(0.08):
            return headline + "".join(blocks)
        if self._maybe(0.15):
            return f"<div>{header}{self._part('article', ''.join(blocks))}</div>"
        return self._part("article", header + self._wrapped("".join(blocks)))

    def _block(self, paragraph_tag: str) -> str:
        kind = self._chance.choices(
            ("paragraph", "heading", "list", "quote", "table", "lines"),
            (16, 3, 1, 1, 1, 1),
        )[0]
        item_range = range(self._chance.randint(2, 4))
        if kind == "heading":
            return self._main_text(self._chance.choice(("h2", "h3")), self._words(1, 9))
        if kind == "list":
            return self._main_text(
                "ul", "".join(f"<li>{self._phrase(1, 20)}" for _ in item_range)
            )
        if kind == "quote":
            return self._main_text(
                "blockquote", "<p>" * self._maybe(0.5) + self._phrase(3, 60)
            )
        if kind == "table":
            return self._main_text(
                "table",
                "".join(f"<tr><td>{self._words(1, 4)}<td>1" for _ in item_range),
            )
        if kind == "lines":
            return self._main_text(
                paragraph_tag, "<br>".join(self._phrase(1, 80) for _ in item_range)
            )
        if self._maybe(0.05):
            return self._main_text("p", f"<a>{self._phrase(2, 12)}</a>")
        link = f" <a>{self._words(1, 5)}</a> {self._prose(2, 30)}" * self._maybe(0.2)
        return self._main_text(
            paragraph_tag,
            (self._prose if self._maybe(0.8) else self._words)(1, 300) + link,
        )

    def _masthead(self) -> str:
        tag = self._chance.choice(("div", "div", "h1", "h2"))
        site_name = (
            f"<a>{self._words(1, 3)}</a>" if self._maybe(0.6) else self._words(1, 3)
        )
        tagline = f"<p>{self._phrase(3, 12)}</p>" * self._maybe(0.4)
        return self._part(
            "masthead",
            f"<{tag}>{site_name}</{tag}>{tagline}{self._some(0.5, self._menu)}",
        )

    def _menu(self) -> str:
        return self._part("menu", self._links(2))

    def _notice(self) -> str:
        return self._part(
            "notice", self._remark(40) + " <a>more</a>" * self._maybe(0.6)
        )

    def _advert(self) -> str:
        return self._part(
            "advert",
            f"<a>{self._words(3, 12)}</a>" if self._maybe(0.3) else self._remark(40),
        )

    def _sidebar(self) -> str:
        heading = f"<h3>{self._words(1, 3)}</h3>" * self._maybe(0.7)
        about = self._remark(90) * self._maybe(0.6)
        links = self._links(8) * (self._style == "bare" or self._maybe(0.6))
        return self._part(
            "sidebar",
            self._wrapped(heading + about + links) + self._some(0.2, self._advert),
        )

    def _related(self) -> str:
        teasers = (
            f"<article><h3><a>{self._words(3, 9)}</a></h3>{self._remark(30)}</article>"
            * 2
        )
        entries = (
            teasers
            if self._style == "semantic" and self._maybe(0.4)
            else self._links(9)
        )
        return self._part(
            "related", f"<h2>{self._words(1, 3)}</h2>" * self._maybe(0.6) + entries
        )

    def _form(self) -> str:
        return (
            f"<form>{self._remark(25)}<label>{self._words(1, 3)}</label><input></form>"
        )

    def _comments(self) -> str:
        def render_comment() -> str:
            byline = f"<div><a>{self._words(1, 2)}</a> {self._words(2, 4)}</div>"
            body = f"<p>{self._phrase(2, 40 if self._style == 'bare' else 150)}</p>"
            return self._part("comment", byline + body) if has_byline else body

        has_byline = self._style == "bare" or self._maybe(0.7)
        heading = f"<h3>{self._words(1, 3)}</h3>" * self._maybe(0.7)
        return self._part(
            "comments",
            heading + "".join(render_comment() for _ in range(self._count(1, 6))),
        )

    def _footer(self) -> str:
        return self._part(
            "footer", self._links(2) * self._maybe(0.4) + self._remark(40)
        )

    def _part(self, section: str, content: str) -> str:
        semantic_tag, class_names = _PAGE_SECTIONS[section]
        tag = semantic_tag if self._style == "semantic" and self._maybe(0.9) else "div"
        class_name = self._chance.choice(
            _GENERIC_CLASS_NAMES if self._style == "bare" else class_names.split()
        )
        omit_class = tag not in ("div", "section") and self._maybe(0.6)
        return (
            f"<{tag}>{content}</{tag}>"
            if omit_class
            else f'<{tag} class="{class_name}">{content}</{tag}>'
        )

    def _links(self, max_words: int) -> str:
        links = [
            f"<a>{self._words(1, max_words)}</a>" for _ in range(self._count(1, 7))
        ]
        return (
            f"<ul><li>{'<li>'.join(links)}</ul>"
            if self._maybe(0.6)
            else " | ".join(links)
        )

    def _remark(self, max_words: int) -> str:
        text = self._phrase(
            2, min(max_words, 16) if self._style == "bare" else max_words
        )
        return f"<p>{text}</p>" if self._maybe(0.5) else text

    def _wrapped(self, content: str) -> str:
        return self._wrapped(f"<div>{content}</div>") if self._maybe(0.3) else content

    def _some(self, probability: float, *renderers) -> str:
        return "".join(render() for render in renderers if self._maybe(probability))

    def _main_text(self, tag: str, content: str) -> str:
        return f"<{tag} {LABEL_ATTRIBUTE}>{content}</{tag}>"

    def _phrase(self, min_words: int, max_words: int) -> str:
        return self._words(min_words, max_words) + "." * self._maybe(0.6)

    def _prose(self, min_words: int, max_words: int) -> str:
        return f"{self._words(min_words, max_words)}."

    def _words(self, min_words: int, max_words: int) -> str:
        return (
            "lorem " * (self._count(min_words, max_words) - 1)
            + "ipsumdolor"[: self._chance.randint(1, 10)]
        )

    def _count(self, low: int, high: int) -> int:
        """Sample a log-uniform integer between ``low`` and ``high``, inclusive."""
        return int(low * ((high + 1) / low) ** self._chance.random())

    def _maybe(self, probability: float) -> bool:
        return self._chance.random() < probability
