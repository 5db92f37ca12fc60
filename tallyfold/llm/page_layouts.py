"""Generate synthetic web pages as training data for main-text extraction.

Crawled pages are unlabelled. Here the label is known because the article is inserted among
boilerplate: menus, notices, adverts, forms, sidebars and comments, marked by semantic tags, by class
names or not at all. The model uses no lexical features, so the text is filler of realistic length.
"""

import random
from collections.abc import Iterator

# The semantic tag and typical class names for each page component.
_MARKUP = {
    "masthead": ("header", "header site-header masthead topbar page-head"),
    "menu": ("nav", "nav menu main-menu navbar breadcrumbs pagination post-tags"),
    "notice": (
        "div",
        "cookie-banner notice consent alert modal popup paywall disclaimer hidden",
    ),
    "advert": (
        "aside",
        "ad ads advert ad-slot sponsored promo banner text-ad sponsored-content",
    ),
    "teasers": (
        "aside",
        "related related-posts recommended share social-links trending",
    ),
    "form": ("form", "newsletter subscribe signup search login"),
    "sidebar": ("aside", "sidebar side rail widget-area"),
    "comments": ("section", "comments comment-list discussion responses post-comments"),
    "comment": ("article", "comment reply comment-body"),
    "footer": ("footer", "footer site-footer colophon copyright legal entry-footer"),
    "title": ("header", "entry-header article-head title"),
    "article": ("article", "article post entry story content post-content"),
    "prose": ("section", "entry-content article-body text prose"),
    "main": ("main", "main content main-content page has-sidebar"),
}
_GENERIC_CLASS_NAMES = "row col box wrap container inner grid x1".split()


def generate_labelled_pages(n_pages: int, seed: int = 0) -> Iterator[tuple[str, str]]:
    """Yield an ``(html, main_text)`` pair for each generated page."""
    rng = random.Random(seed)
    for _ in range(n_pages):
        generator = _PageGenerator(rng)
        yield generator.compose(), "\n\n".join(generator.main_blocks)


class _PageGenerator:
    """Generates one page in a random site style and records the article's text blocks."""

    def __init__(self, rng: random.Random):
        self._chance = rng
        self._tag_rate, self._name_rate = rng.choice(
            [(1, 0), (1, 0), (1, 1), (0, 1), (0, 1), (0.5, 0.9), (0, 0)]
        )
        self._clutter = rng.choice([0.1, 0.3, 0.5, 0.8])
        self._paragraph_words = rng.choice([4, 15, 40, 40, 90])
        self._paragraph_tag = rng.choice(["p"] * 7 + ["div", "span"])
        self.main_blocks: list[str] = []

    def compose(self) -> str:
        if self._happens(0.03):
            return self._kept(
                self._chance.choice(["p", "div", "span"]), self._paragraph_words
            )
        content = self._article() if self._happens(0.95) else ""
        if content.startswith("<article") and content.endswith("</article>"):
            # An <article> tag identifies the main text, so the boilerplate around it can be unmarked.
            content = (
                self._some(self._stray) + content + self._some(self._stray, self._stray)
            )
        content += self._some(self._teasers, self._advert, self._comments, self._form)
        if self._happens(0.5):
            content = self._part("main", self._some(self._menu, self._advert) + content)
        columns = [content, self._some(self._sidebar)][
            :: self._chance.choice([1, 1, -1])
        ]
        middle = "".join(columns)
        if self._happens(0.05):
            middle = f"<table><tr><td>{self._some(self._menu)}<td>{'<td>'.join(columns)}</table>"
        common_rate = self._clutter**0.5
        top = self._some(
            self._notice, self._masthead, self._menu, self._advert, rate=common_rate
        )
        bottom = self._some(self._footer, rate=common_rate) + self._some(self._notice)
        body = self._wrapped(top + self._wrapped(middle) + bottom)
        return (
            f"<form><input>{body}</form>" if content and self._happens(0.03) else body
        )

    def _article(self) -> str:
        title_tag = self._chance.choice(["h1"] * 7 + ["h2"])
        title = self._kept(title_tag, 7) if self._happens(0.9) else ""
        if title and self._happens(0.2):
            title = self._part("title", title)
        blocks = [self._paragraph()] if self._happens(0.97) else []
        for _ in range(self._chance.choice([0, 1, 2, 4, 7, 12, 25])):
            blocks.append(self._article_block())
            if self._happens(self._clutter / 4):
                boilerplate = [
                    self._advert,
                    self._teasers,
                    self._form,
                    self._notice,
                    self._menu,
                ]
                blocks.append(self._chance.choice(boilerplate)())
        body = (
            self._part("prose", "".join(blocks))
            if self._happens(0.3)
            else "".join(blocks)
        )
        ending = self._some(
            self._teasers, self._footer, self._comments, rate=self._clutter / 3
        )
        article = title + body + ending
        return self._part("article", article) if self._happens(0.85) else article

    def _article_block(self) -> str:
        n_words = self._paragraph_words
        item_range = range(self._chance.randint(2, 4))
        match self._chance.randrange(24):
            case 0 | 1:
                return self._kept(self._chance.choice(["h2", "h3"]), 5)
            case 2:
                return f"<ul>{''.join(self._kept('li', 8) for _ in item_range)}</ul>"
            case 3:
                rows = (
                    f"<tr>{self._kept('td', 2)}{self._kept('td', 3)}</tr>"
                    for _ in item_range
                )
                return f"<table>{''.join(rows)}</table>"
            case 4:
                return f"<blockquote>{self._kept('p', n_words)}</blockquote>"
            case 5:
                return self._kept(
                    self._chance.choice(["pre", "blockquote", "div"]), n_words
                )
            case 6:
                return f"<figure><img>{self._kept('figcaption', 8)}</figure>"
            case 7:
                return f"<section>{self._kept('h2', 5)}{self._kept('p', n_words)}</section>"
            case 8:
                return f"{self._kept('span', n_words)}<hr>"
        return self._paragraph()

    def _paragraph(self) -> str:
        return f"{self._kept(self._paragraph_tag, self._paragraph_words)}<hr>"

    def _masthead(self) -> str:
        tag = self._chance.choice(["div", "div", "p", "h1"])
        site_name = (
            f"<{tag}>{self._link(2) if self._happens(0.6) else self._text(3)}</{tag}>"
        )
        return self._part(
            "masthead", site_name + self._some(self._remark, self._menu, self._form)
        )

    def _menu(self) -> str:
        return self._part("menu", self._links(1))

    def _notice(self) -> str:
        button = "<button>OK</button>" if self._is_bare or self._happens(0.5) else ""
        return self._part("notice", self._remark() + button, named=True)

    def _advert(self) -> str:
        ad_content = (
            self._link(7) if self._is_bare or self._happens(0.3) else self._remark()
        )
        return self._part("advert", ad_content, named=True)

    def _teasers(self) -> str:
        return self._part("teasers", self._some(self._caption) + self._links(6))

    def _form(self) -> str:
        fields = f"<label>{self._text(2)}</label><input><button>Go</button>"
        return self._part("form", self._some(self._caption, self._remark) + fields)

    def _sidebar(self) -> str:
        about = f"<p>{self._text(30)}</p>" if self._happens(0.5) else ""
        widgets = self._some(self._teasers, self._advert, self._form, self._menu)
        return self._part(
            "sidebar", self._wrapped(self._some(self._caption) + about) + widgets
        )

    def _comments(self) -> str:
        comments = ""
        for _ in range(self._chance.choice([1, 2, 4, 9])):
            author = (
                f"<div>{self._link(2)}</div>"
                if self._is_bare or self._happens(0.5)
                else ""
            )
            comment = f"{author}<p>{self._text(30)}</p>"
            is_unwrapped = not self._is_bare and self._happens(0.3)
            comments += comment if is_unwrapped else self._part("comment", comment)
        heading = self._some(self._caption, rate=0.7)
        form = self._some(self._form)
        return self._part(
            "comments", heading + self._wrapped(comments) + form, named=True
        )

    def _stray(self) -> str:
        prose = "".join(
            f"<p>{self._text(40)}</p>" for _ in range(self._chance.randint(0, 3))
        )
        return f"<div>{self._wrapped(self._some(self._caption) + (prose or self._remark()))}</div>"

    def _footer(self) -> str:
        return self._part("footer", self._some(self._menu) + self._remark())

    def _caption(self) -> str:
        return f"<h3>{self._text(2)}</h3>"

    def _remark(self) -> str:
        return f"<p>{self._text(12)}</p>" if self._happens(0.5) else self._text(12)

    def _links(self, n_words: int) -> str:
        links = [self._link(n_words) for _ in range(self._chance.randint(1, 7))]
        if self._happens(0.3):
            return " | ".join(links)
        return f"<ul>{''.join(f'<li>{link}</li>' for link in links)}</ul>"

    def _link(self, n_words: int) -> str:
        return f"<a href=/>{self._text(n_words)}</a>"

    def _kept(self, tag: str, n_words: int) -> str:
        text = self._text(n_words)
        self.main_blocks.append(text)
        link_end = (
            int(len(text) * self._chance.random() ** 2) if self._happens(0.15) else 0
        )
        return f"<{tag}><a href=/>{text[:link_end]}</a>{text[link_end:]}</{tag}>"

    def _text(self, median_words: int) -> str:
        """Generate filler text, prefixed with a random number to keep blocks distinct."""
        n_words = int(median_words * self._chance.lognormvariate(0, 0.8))
        punctuation = "." if self._happens(0.8 if median_words > 3 else 0.2) else ""
        return f"{self._chance.getrandbits(20):x}{' lorem' * n_words}{punctuation}"

    def _part(self, component: str, inner_html: str, named: bool = False) -> str:
        """Wrap a component in its markup. Set ``named`` if it has no identifying tag of its own."""
        tag, class_names = _MARKUP[component]
        use_semantic_tag = self._happens(self._tag_rate * (0.3 if named else 1))
        if not self._is_bare and (
            named or not use_semantic_tag or self._happens(self._name_rate)
        ):
            class_name = self._chance.choice(class_names.split())
        else:
            class_name = self._chance.choice(_GENERIC_CLASS_NAMES)
        tag = tag if use_semantic_tag else "div"
        return f'<{tag} class="{class_name}">{self._wrapped(inner_html)}</{tag}>'

    def _wrapped(self, inner_html: str) -> str:
        return (
            f"<div>{self._wrapped(inner_html)}</div>"
            if self._happens(0.2)
            else inner_html
        )

    def _some(self, *builders, rate: float | None = None) -> str:
        return "".join(
            build() for build in builders if self._happens(rate or self._clutter)
        )

    def _happens(self, rate: float) -> bool:
        return self._chance.random() < rate

    @property
    def _is_bare(self) -> bool:
        return not self._tag_rate and not self._name_rate
