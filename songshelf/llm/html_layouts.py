"""Generate synthetic training pages for the block classifier by placing real text in random layouts.

A crawl sample covers few templates, and only pages with informative markup can be labelled. A network trained on
those alone would overfit to that markup. Synthetic pages are labelled by construction and use semantic tags,
class names only, or neither, so the network must also learn structure and context.
"""

import random
from collections.abc import Sequence
from html import escape

from songshelf.llm.html_blocks import Block, parse_blocks

# Private-use character that marks main-content blocks. It is stripped after parsing.
_MAIN_CONTENT_MARKER = "\ue000"
# Maps each page component to its semantic tags and common class names.
_PAGE_COMPONENTS = {
    "menu": (
        "nav",
        "nav navbar menu main-menu navigation topnav breadcrumb breadcrumbs links pagination toolbar tabs",
    ),
    "header": (
        "header",
        "header site-header masthead top topbar head branding logo hdr",
    ),
    "footer": (
        "footer",
        "footer site-footer bottom foot copyright legal colophon contentinfo ftr",
    ),
    "sidebar": (
        "aside",
        "sidebar side aside rail widget related-posts recommended popular complementary teaser",
    ),
    "notice": (
        "div dialog",
        "cookie cookies cookie-banner consent notice alert gdpr modal popup overlay disclaimer",
    ),
    "advert": (
        "div aside",
        "ad ads advert advertisement ad-slot banner sponsor sponsored promo",
    ),
    "share": ("div footer", "share social share-bar tags"),
    "form": ("form", "newsletter subscribe signup search login form"),
    "comments": (
        "section div",
        "comments comment-list discussion replies responses thread",
    ),
    "comment": ("div article li", "comment reply comment-body response"),
    "article": (
        "article article main",
        "article post entry story content post-content entry-text article-body main",
    ),
    "wrapper": (
        "div",
        "container wrapper page row col layout inner site content main has-sidebar box text body",
    ),
}
_BOILERPLATE_PHRASES = (
    "We use cookies to improve your experience. By continuing you accept our privacy policy.",
    "© All rights reserved. Terms of use · Privacy",
    "Subscribe to our newsletter",
    "Advertisement",
    "Sign in or register",
)
_COMMENTS_HEADINGS = (
    "Comments",
    "3 replies",
    "Leave a reply",
    "Kommentare",
    "Commentaires (2)",
    "Comentarios",
)


def generate_random_page(
    texts: Sequence[str], rng: random.Random
) -> tuple[list[Block], list[bool]]:
    """Generate a page from ``texts`` and return its blocks with their main-content labels."""
    blocks = parse_blocks(_PageGenerator(texts, rng).page())
    labels = [block.text.startswith(_MAIN_CONTENT_MARKER) for block in blocks]
    return [
        block._replace(text=block.text.removeprefix(_MAIN_CONTENT_MARKER))
        for block in blocks
    ], labels


class _PageGenerator:
    """Generates one page. The article and boilerplate sample from the same texts to avoid label leakage."""

    def __init__(self, texts: Sequence[str], rng: random.Random):
        self.texts, self.rng = texts, rng
        self.semantic, self.named = rng.choice(
            [(1, 1), (1, 1), (1, 0.3), (0.5, 0.8), (0, 1), (0, 1), (0, 0), (0, 0)]
        )
        self.paragraph_tag = rng.choice(["p", "p", "p", "div", "br"])
        self.paragraph_box = (
            rng.choice([None] * 6 + ["div", "section"])
            if self.semantic or self.named
            else None
        )
        self.cells = not self.semantic and self.chance(0.15)
        self.terse = self.named == 1 and self.chance(0.1)

    def page(self) -> str:
        if (self.semantic == 1 or self.named == 1) and self.chance(0.15):
            return f"<html><body>{self.menu() + self.some((0.9, self.form), (0.2, self.sidebar), (0.4, self.footer))}"
        top = self.some(
            (0.7, self.header),
            (0.8, self.menu),
            (0.3, self.notice),
            (0.4, self.advert),
            (0.1, self.form),
        )
        after_article = self.some(
            (0.5, self.comments),
            (0.2, self.advert),
            (0.2, self.share),
            (0.2, self.sidebar),
        )
        article = self.article()
        unmarked_option = 0.3 * article.startswith("<article"), self.unmarked
        middle = self.wrapped(
            self.some((0.2, self.menu), unmarked_option)
            + article
            + self.some(unmarked_option)
            + after_article,
            "main",
        )
        columns = self.wrapped(
            self.some((0.25, self.sidebar)) + middle + self.some((0.45, self.sidebar))
        )
        bottom = (
            self.some((0.25, self.form))
            + self.some((0.9, self.footer))
            + self.some((0.2, self.notice))
        )
        generate_standalone = self.rng.choice([self.article, self.stub])
        body = (
            generate_standalone()
            if self.chance(0.08)
            else self.wrapped(top + columns + bottom)
        )
        body = self.tagged("form", body) if self.chance(0.04) else body
        return body if self.chance(0.05) else f"<html><body>{body}</body></html>"

    def stub(self) -> str:
        """Generate an article of only a few words."""
        text = _MAIN_CONTENT_MARKER + self.words(1, 5)
        return self.part(
            "article",
            (
                self.tagged(self.rng.choice(["h1", "p"]), text)
                if self.chance(0.6)
                else text
            ),
        )

    def article(self) -> str:
        if self.named == 1 and self.chance(0.05):
            return self.stub()
        title = self.tagged(
            self.rng.choice(["h1", "h1", "h1", "h2"]),
            _MAIN_CONTENT_MARKER + self.words(2, 12),
        )
        header = (
            f"<header>{title}</header>"
            if self.semantic and self.chance(0.2)
            else title * self.chance(0.85)
        )
        num_paragraphs = self.rng.choice([1, 2, 3, 4, 6, 8, 12, 20])
        body = "".join(
            self.paragraph() + self.insert() * self.chance(0.25)
            for _ in range(num_paragraphs)
        )
        body = (
            self.tagged(self.rng.choice(["div", "section"]), body)
            if self.chance(0.25)
            else body
        )
        footer = (
            self.some((0.2, self.share), (0.25, self.comments), (0.1, self.form))
            if self.named == 1
            else ""
        )
        return self.part(
            "article", header + body + footer + self.some((0.1, self.headed_comments))
        )

    def paragraph(self) -> str:
        link = (
            f' <a href="#">{self.words(1, 3)}</a> {self.words(2, 9)}.'
            if self.chance(0.25)
            else ""
        )
        text = (
            _MAIN_CONTENT_MARKER
            + (self.words(1, 10) if self.terse else escape(self.rng.choice(self.texts)))
            + link
        )
        paragraph = (
            f"{text}<br>"
            if self.paragraph_tag == "br"
            else self.tagged(self.paragraph_tag, text)
        )
        return (
            self.tagged(self.paragraph_box, paragraph)
            if self.paragraph_box
            else paragraph
        )

    def insert(self) -> str:
        """Generate an element to go between paragraphs. Boilerplate is used only if the markup can identify it."""
        if self.named == 1 and self.chance(0.35):
            return self.rng.choice(
                [
                    self.advert,
                    self.advert,
                    self.sidebar,
                    self.share,
                    self.form,
                    self.notice,
                ]
            )()
        outer_tag, inner_tag, num_items = self.rng.choice(
            [
                *(
                    ("", tag, 1)
                    for tag in ("h2", "h2", "h3", "h4", "blockquote", "pre")
                ),
                *(
                    ("ul", "li", 3),
                    ("ol", "li", 5),
                    ("table", "td", 6),
                    ("dl", "dd", 2),
                ),
                *(("blockquote", "p", 1), ("figure", "figcaption", 1)),
            ]
        )
        items = "".join(
            self.tagged(inner_tag, _MAIN_CONTENT_MARKER + self.words(1, 12))
            for _ in range(num_items)
        )
        return (
            self.tagged(
                outer_tag, self.tagged("tr", items) if outer_tag == "table" else items
            )
            if outer_tag
            else items
        )

    def header(self) -> str:
        site_name = self.tagged(
            self.rng.choice(["h1", "div", "p"]),
            self.link() if self.chance(0.6) else self.words(1, 3),
        )
        return self.part(
            "header", site_name + self.some((0.4, self.blurb), (0.4, self.menu))
        )

    def footer(self) -> str:
        return self.part(
            "footer", self.some((0.5, self.links), (1, self.blurb), (0.2, self.blurb))
        )

    def sidebar(self) -> str:
        return self.part(
            "sidebar",
            self.heading() + self.some((0.9, lambda: self.links(8)), (0.5, self.blurb)),
        )

    def comments(self) -> str:
        def generate_comment() -> str:
            author = self.tagged(
                "div", self.link() if self.chance(0.5) else self.words(1, 4)
            )
            return self.part(
                "comment",
                author * has_author
                + self.blurb()
                + self.tagged("div", self.link()) * has_reply_link,
            )

        has_author = self.chance(0.6)
        has_reply_link = self.chance(0.3)
        thread = self.heading() + "".join(
            generate_comment() for _ in range(self.rng.randint(1, 6))
        )
        return self.part("comments", thread) if self.chance(0.85) else thread

    def headed_comments(self) -> str:
        """Generate a comment section that only its heading distinguishes from the article."""
        heading = self.tagged(
            self.rng.choice(["h2", "h3", "h4"]), self.rng.choice(_COMMENTS_HEADINGS)
        )
        thread = (
            self.unmarked()
            if self.chance(0.3)
            else "".join(self.blurb() for _ in range(self.rng.randint(1, 6)))
        )
        wrapper_tag = self.rng.choice(["section", "section", "div", "div", None])
        return (
            self.tagged(wrapper_tag, heading + thread)
            if wrapper_tag
            else heading + thread
        )

    def form(self) -> str:
        intro = self.some((0.3, self.heading)) + self.some((0.7, self.blurb))
        fields = f"{intro}<label>{self.words(1, 3)}</label><input>"
        return (
            self.tagged("form", fields)
            if self.chance(0.5)
            else self.part("form", fields)
        )

    def menu(self) -> str:
        return self.part("menu", self.links())

    def share(self) -> str:
        return self.part("share", self.links())

    def notice(self) -> str:
        return self.part("notice", self.blurb() + self.link() * self.chance(0.4))

    def advert(self) -> str:
        if self.named == 1 and self.chance(0.25):
            tag = self.rng.choice(["ins", "span", "a"])
            class_name = self.rng.choice(_PAGE_COMPONENTS["advert"][1].split())
            return f'<br><{tag} class="{class_name}">{self.words(2, 30)}</{tag}><br>'
        return self.part("advert", self.link(12) if self.chance(0.3) else self.blurb())

    def unmarked(self) -> str:
        """Generate prose that differs from main content only by being outside the article element."""
        texts = self.rng.choices(self.texts, k=self.rng.randint(1, 3))
        return self.tagged(
            "div", "".join(self.tagged("p", escape(text)) for text in texts)
        )

    def heading(self) -> str:
        return self.tagged(
            self.rng.choice(["h2", "h3", "h4"]), self.words(1, 3)
        ) * self.chance(0.6)

    def blurb(self) -> str:
        text = escape(
            self.rng.choice(_BOILERPLATE_PHRASES if self.chance(0.2) else self.texts)
        )
        snippet = (
            text
            if self.chance(0.3)
            else " ".join(text.split()[: self.rng.randint(4, 35)]).rstrip(".") + "."
        )
        return (
            self.tagged(self.rng.choice(["p", "p", "div"]), snippet)
            if self.chance(0.65)
            else f"{snippet}<br>"
        )

    def links(self, max_words: int = 2) -> str:
        links = [self.link(max_words) for _ in range(self.rng.randint(2, 7))]
        if self.chance(0.3):
            return self.tagged("div", self.rng.choice([" ", " | ", " › "]).join(links))
        return self.tagged("ul", "".join(self.tagged("li", link) for link in links))

    def link(self, max_words: int = 2) -> str:
        return f'<a href="#">{self.words(1, max_words)}</a>'

    def words(self, min_words: int, max_words: int) -> str:
        return escape(
            " ".join(
                self.rng.choice(self.texts).split()[
                    : self.rng.randint(min_words, max_words)
                ]
            )
        )

    def part(self, component: str, content: str) -> str:
        tags, class_names = (choices.split() for choices in _PAGE_COMPONENTS[component])
        tag = (
            self.rng.choice(tags)
            if self.chance(self.semantic)
            else self.rng.choice(["div"] * 8 + ["section"])
        )
        class_name = self.rng.choice(class_names) if self.chance(self.named) else ""
        if self.cells:
            return f'<table><tr><td class="{class_name}">{content}</td></tr></table>'
        return f'<{tag} class="{class_name}">{content}</{tag}>'

    def wrapped(self, content: str, tag: str = "div") -> str:
        if self.chance(0.08):
            return f"<table><tr><td>{content}</td></tr></table>"
        if self.chance(0.3 * self.semantic):
            return self.tagged(tag, content)
        return self.part("wrapper", content) if self.chance(0.4) else content

    def some(self, *options) -> str:
        """Render each ``(probability, generate)`` option with its given probability, in random order."""
        return "".join(
            generate()
            for probability, generate in self.rng.sample(options, len(options))
            if self.chance(probability)
        )

    def chance(self, probability: float) -> bool:
        return self.rng.random() < probability

    @staticmethod
    def tagged(tag: str, content: str) -> str:
        return f"<{tag}>{content}</{tag}>"
