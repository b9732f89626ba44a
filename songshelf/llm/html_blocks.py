"""Parse HTML into visible leaf text blocks and derive main-content labels from the markup."""

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from html.parser import HTMLParser
from typing import NamedTuple

# HTML tags grouped by their role in text flow. As in a browser, unknown tags are inline.
_BLOCK_TAGS = set(
    """address article aside blockquote body br caption center dd details dialog dir div dl dt fieldset figcaption
    figure footer form h1 h2 h3 h4 h5 h6 head header hgroup hr html legend li main menu nav ol option p pre search
    section summary table tbody td tfoot th thead tr ul""".split()
)
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IGNORED_TAGS = set(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
# Elements with an optional end tag, mapped to the start tags that implicitly close them.
_IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "tr": {"tr"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
}
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
# Python refuses to parse integers with thousands of digits, and eight digits already exceed the Unicode range.
_LONG_CHAR_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")

# Tags and class/id/role tokens that identify boilerplate and article content.
_BOILERPLATE_TAGS = set("aside dialog footer form menu nav".split())
_BOILERPLATE_NAMES = set(
    """ad ads advert advertisement alert banner breadcrumb breadcrumbs comment comments complementary consent
    contentinfo cookie cookies footer login masthead menu modal nav navbar navigation newsletter notice pagination popup
    promo related replies share sidebar social sponsor sponsored subscribe toolbar widget""".split()
)
_ARTICLE_NAMES = set("article entry post story".split())
# Modifier classes such as "tag-advert" or "has-comments" describe an element's topic or state, not its role.
_MODIFIER_CLASS = re.compile(
    r"(?<!\S)(?:(?:category|tag|topic|format|status|has|no|with|without)[-_]\S*|\S*[-_](?:open|closed|enabled)(?!\S))"
)


@dataclass(eq=False, slots=True)
class Element:
    """An HTML element with its class/id/role tokens and the state inherited from its ancestors.

    ``holds`` marks text containers: block elements, and inline elements with a boilerplate name.
    """

    tag: str
    names: tuple[str, ...] = ()
    parent: "Element | None" = None
    depth: int = 0
    unseen: bool = False
    link: bool = False
    holds: bool = True

    def lineage(self) -> Iterator["Element"]:
        """Yield this element and then its ancestor containers, innermost first."""
        element = self
        while element is not None:
            yield element
            element = element.parent


class Block(NamedTuple):
    """The text between two block boundaries, with its link density and containing element."""

    text: str
    link_share: float
    element: Element


def parse_blocks(html: str) -> list[Block]:
    """Return the page's blocks in order, with entities decoded and whitespace collapsed. Accepts any string."""
    parser = _BlockParser()
    parser.feed(_LONG_CHAR_REFERENCE.sub(r"&#\1", html))
    parser.close()
    return parser.blocks


def labels_from_markup(blocks: list[Block]) -> list[bool] | None:
    """Flag the blocks inside article markup and outside any boilerplate. Return None if no block qualifies."""
    lineages = [list(block.element.lineage()) for block in blocks]
    for is_article in (
        lambda element: element.tag == "article",
        lambda element: not _ARTICLE_NAMES.isdisjoint(element.names),
        lambda element: element.tag == "main",
    ):
        labels = [
            any(map(is_article, lineage)) and not any(map(_is_boilerplate, lineage))
            for lineage in lineages
        ]
        if any(labels):
            return labels
    return None


def _is_boilerplate(element: Element) -> bool:
    return element.tag in _BOILERPLATE_TAGS or not _BOILERPLATE_NAMES.isdisjoint(
        element.names
    )


class _BlockParser(HTMLParser):
    """Tracks the stack of open elements roughly as a browser does. An element's parent is its nearest container."""

    def __init__(self):
        super().__init__()
        self.blocks: list[Block] = []
        self._open = [Element("root")]
        self._open_tags = Counter()
        self._open_blocks = self._open[:]
        self._pieces = []
        self._linked = 0
        self._holders = []

    def handle_starttag(self, tag, attrs):
        if tag in _BLOCK_TAGS:
            while self._open[-1].tag not in _IGNORED_TAGS and _is_implicitly_closed(
                self._open_blocks[-1].tag, tag
            ):
                self.handle_endtag(self._open_blocks[-1].tag)
            if not self._open[-1].unseen:
                self._end_block()
        if tag in _VOID_TAGS:
            return
        attributes = dict(attrs)
        top = self._open[-1]
        container = self._holder()
        is_hidden = top.unseen or tag in _IGNORED_TAGS or _is_hidden(attributes)
        in_link = top.link or (tag == "a" and "href" in attributes)
        names = _extract_name_tokens(tag, attributes)
        is_container = tag in _BLOCK_TAGS or not _BOILERPLATE_NAMES.isdisjoint(names)
        self._open.append(
            Element(
                tag,
                names,
                container,
                container.depth + 1,
                is_hidden,
                in_link,
                is_container,
            )
        )
        if tag in _BLOCK_TAGS:
            self._open_blocks.append(self._open[-1])
        self._open_tags[tag] += 1

    def handle_endtag(self, tag):
        while self._open_tags[tag]:
            top = self._open[-1]
            if top.tag in _BLOCK_TAGS:
                if not top.unseen:
                    self._end_block()
                self._open_blocks.pop()
            self._open_tags[self._open.pop().tag] -= 1
            if top.tag == tag:
                return

    def handle_data(self, data):
        if not self._open[-1].unseen:
            self._pieces.append(data)
            self._linked += len(data.strip()) * self._open[-1].link
            if data.strip():
                self._holders.append(self._holder())

    def parse_marked_section(self, i, report=1):
        """Treat ``<![...>`` as a comment, as browsers do. The base class may fail on it."""
        return self.parse_bogus_comment(i, report)

    def close(self):
        super().close()
        self._end_block()

    def _holder(self) -> Element:
        top = self._open[-1]
        return top if top.holds else top.parent

    def _end_block(self):
        """Flush the buffered text as a block.

        Inline boilerplate is the block's element only if there is no other text, so it never splits a sentence.
        """
        if text := " ".join("".join(self._pieces).split()):
            outermost = min(self._holders, key=lambda container: container.depth)
            self.blocks.append(
                Block(text, min(1.0, self._linked / len(text)), outermost)
            )
        self._pieces, self._linked, self._holders = [], 0, []


def _is_implicitly_closed(open_tag: str, start_tag: str) -> bool:
    return (
        start_tag not in _VOID_TAGS
        if open_tag in ("p", "head")
        else start_tag in _IMPLICITLY_CLOSED_BY.get(open_tag, ())
    )


def _is_hidden(attributes: dict) -> bool:
    return "hidden" in attributes or bool(
        _HIDDEN_STYLE.search(attributes.get("style") or "")
    )


def _extract_name_tokens(tag: str, attributes: dict) -> tuple[str, ...]:
    """Tokenize the class, id and role attributes, plus custom tag names such as ``site-footer``.

    ``html`` and ``body`` are skipped because page-level classes do not describe individual blocks.
    """
    if tag in ("html", "body") or not (attributes or "-" in tag):
        return ()
    attribute_text = " ".join(
        attributes.get(key) or "" for key in ("class", "id", "role")
    )
    name_text = f"{tag * ('-' in tag)} {_MODIFIER_CLASS.sub('', attribute_text)}"
    return tuple(dict.fromkeys(map(str.lower, _NAME_PART.findall(name_text))))
