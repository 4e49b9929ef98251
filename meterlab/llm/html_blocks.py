"""Parse a web page into text blocks and nested containers, scored as main content candidates.

The parser is lenient: it accepts unclosed, unmatched or truncated tags and any nesting depth.
"""

import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import lru_cache

# HTML tags grouped by role.
CONTAINER_TAGS = frozenset(
    "article aside blockquote center details dialog div dl fieldset figure footer form header "
    "hgroup main menu nav ol section table td th ul".split()
)
PARAGRAPH_TAGS = frozenset(
    "address caption dd dt figcaption h1 h2 h3 h4 h5 h6 legend li p pre summary tr".split()
)
LINE_BREAK_TAGS = frozenset(["br", "hr"])
NO_CONTENT_TAGS = frozenset(
    "area base body col embed head html img input link meta param source track wbr".split()
)
RAW_TEXT_TAGS = frozenset(
    "iframe noembed noframes noscript script style textarea title".split()
)
BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form header label menu nav object select svg template "
    "video".split()
)
# Each start tag implicitly closes any open sibling with one of the listed tags.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Keywords in a class, id or role that indicate boilerplate or article content.
BOILERPLATE_WORDS = frozenset(
    "ad ads adsbygoogle advert advertisement adverts alert banner breadcrumb breadcrumbs comment "
    "commentlist comments complementary consent contentinfo cookie cookies discussion disqus foot "
    "footer gdpr header masthead menu modal nav navbar navigation newsletter notice pager "
    "pagination popup promo related replies reply respond share sharing side sidebar signup social "
    "sponsor sponsored subscribe toolbar topbar widget".split()
)
ARTICLE_WORDS = frozenset("article content entry main post story".split())
# Modifier classes such as "has-sidebar" or "tag-social" do not identify an element's role.
QUALIFIER_WORDS = frozenset("category has no tag with without".split())

MAX_PATH_DEPTH = 8
# Fraction of a container's score propagated to its parent. The parent therefore only outscores it
# if it holds about 50% more text.
INHERITED_SHARE = 2 / 3
ARTICLE_BONUS = 3.0
MENU_LINK_DENSITY = 0.7

_MARKUP = re.compile(
    r"""<!--(?:-?>|.*?(?:-->|\Z)) | <[!?][^>]*>?
      | <(?P<closes>/?)(?P<tag>[a-z][^\s/>]*)
        (?P<attributes>(?:[^>=]+ | =\s*"[^"]*" | =\s*'[^']*' | =)*+)>?""",
    re.VERBOSE | re.DOTALL | re.IGNORECASE | re.ASCII,
)
_RAW_TEXT_END = {
    tag: re.compile(rf"</{tag}\b[^>]*>?|\Z", re.IGNORECASE) for tag in RAW_TEXT_TAGS
}
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_INVISIBLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_GENERATED_NAME = re.compile(
    r"(?<![a-zA-Z0-9])(?:[a-zA-Z]*+\d++[a-zA-Z]\w*|\d+)|\d{3,}"
)
_OVERLONG_REFERENCE = re.compile(r"&#\d{100,};?")
_WHITESPACE = re.compile(r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+")


@dataclass(frozen=True)
class ElementLabel:
    """An element's classification, derived from its tag and attributes."""

    tag: str
    names: tuple[str, ...] = ()
    is_hidden: bool = False
    is_furniture: bool = False
    is_header: bool = False
    is_article: bool = False
    is_link: bool = False


@dataclass(eq=False)
class Container:
    """An element spanning the page's text blocks from ``first`` to ``end`` (exclusive)."""

    label: ElementLabel
    parent: "Container | None"
    in_article_element: bool
    first: int
    end: int = 0
    weight: float = 0.0
    wraps_article: bool = False
    n_chars: int = 0
    n_link_chars: int = 0
    n_links: int = 0

    @property
    def score(self) -> float:
        """The length of non-link text, discounted by nesting depth.

        Article-like containers get a bonus, unless they wrap an ``<article>`` with a headline.
        """
        has_bonus = self.label.is_article and not self.wraps_article
        return self.weight * (ARTICLE_BONUS if has_bonus else 1)

    @property
    def path(self) -> str:
        """The DOM path of tags, classes and ids, with wildcards for page-specific numbers."""
        segments, container = [], self
        while container and len(segments) < MAX_PATH_DEPTH:
            names = sorted(
                {_GENERATED_NAME.sub("*", name) for name in container.label.names}
            )
            segments.append(".".join([container.label.tag, *names]))
            container = container.parent
        return " > ".join(reversed(segments))


class Page:
    """A parsed page: its visible, non-boilerplate ``blocks`` and the ``containers`` with text."""

    def __init__(self, markup: str):
        self.blocks: list[str] = []
        self.containers: list[Container] = []
        self._headlines: list[int] = []
        self._container = Container(
            ElementLabel("body"), None, in_article_element=False, first=0
        )
        self._open: list[ElementLabel] = []
        self._n_open: Counter[str] = Counter()
        self._n_hidden = self._n_furniture = self._n_headers = self._n_articles = (
            self._n_links
        ) = 0
        self._fragments: list[str] = []
        self._link_chars = 0
        self._read(markup)

    def text_of(self, container: Container) -> str:
        """Return the text of a container, its matching siblings and headline, one block per line.

        Siblings with the same tag and classes are treated as parts of a single split article.
        """
        parts, parent = [container], container.parent
        if container.label.names:
            matches = (
                other for other in self.containers if other.label == container.label
            )
            parts = [match for match in matches if match.parent is parent]
        indices = [index for part in parts for index in range(part.first, part.end)]
        if parent and parent.parent and set(self._headlines).isdisjoint(indices):
            indices[:0] = [
                i for i in self._headlines if parent.first <= i < indices[0]
            ][-1:]
        return "\n".join(self.blocks[index] for index in indices)

    def _read(self, markup: str) -> None:
        for text, closing_slash, tag, attributes in _tokenize(markup):
            if text:
                self._add_text(text)
            if tag in LINE_BREAK_TAGS:
                self._end_block()
            elif closing_slash:
                self._close(tag)
            elif tag and tag not in NO_CONTENT_TAGS:
                self._start(_classify_element(tag, attributes))
                if attributes.endswith("/") and tag in BOILERPLATE_TAGS:
                    self._pop()
        while self._open:
            self._pop()
        self._end_block()
        self._end_container()

    def _start(self, label: ElementLabel) -> None:
        if _is_block(label.tag):
            self._end_block()
            self._close("p")
            if siblings := IMPLIED_END_TAGS.get(label.tag):
                while self._open and (
                    self._open[-1].tag in siblings or self._is_inline_open()
                ):
                    self._pop()
        elif label.is_link:
            self._close("a")
        if self._n_furniture and label.tag in ("main", "h1"):
            self._clear_wrappers(is_content=label.tag == "main")
        self._open.append(label)
        self._count(label, 1)
        if label.tag in CONTAINER_TAGS:
            parent = self._container
            in_article = parent.in_article_element or parent.label.tag == "article"
            self._container = Container(
                label, parent, in_article, first=len(self.blocks)
            )

    def _clear_wrappers(self, is_content: bool) -> None:
        """Clear false boilerplate flags on ancestors of ``<main>`` or of an article's headline."""
        for depth in reversed(range(len(self._open))[-MAX_PATH_DEPTH:]):
            label = self._open[depth]
            if label.is_furniture and not is_content:
                return
            if label.is_furniture and label.tag not in BOILERPLATE_TAGS - {"form"}:
                self._open[depth] = replace(label, is_furniture=False)
                self._n_furniture -= 1
            is_content |= label.is_article

    def _close(self, tag: str) -> None:
        """Close the innermost open element with this tag, along with its unclosed descendants."""
        remaining = self._n_open[tag] - 1
        closes_blocks = _is_block(tag) or tag in BOILERPLATE_TAGS or tag == "a"
        while self._n_open[tag] > max(remaining, 0) and (
            closes_blocks or self._is_inline_open()
        ):
            self._pop()

    def _is_inline_open(self) -> bool:
        return not _is_block(self._open[-1].tag)

    def _pop(self) -> None:
        label = self._open.pop()
        if _is_block(label.tag):
            self._end_block()
        self._count(label, -1)
        if label.tag in CONTAINER_TAGS:
            self._end_container()

    def _count(self, label: ElementLabel, delta: int) -> None:
        self._n_open[label.tag] += delta
        self._n_hidden += delta * label.is_hidden
        self._n_furniture += delta * label.is_furniture
        self._n_headers += delta * label.is_header
        self._n_articles += delta * label.is_article
        self._n_links += delta * label.is_link

    def _add_text(self, text: str) -> None:
        is_headline = self._n_open["h1"] and self._n_articles
        if self._n_hidden or self._n_furniture or (self._n_headers and not is_headline):
            return
        if "&" in text:
            text = html.unescape(_OVERLONG_REFERENCE.sub("�", text))
        self._fragments.append(text)
        if self._n_links:
            self._link_chars += len(" ".join(text.split()))
            self._container.n_links += not text.isspace()

    def _end_block(self) -> None:
        if not self._fragments:
            return
        text = "".join(self._fragments)
        if "  " in text or not text.isprintable():
            text = _WHITESPACE.sub(" ", text)
        if text and not text.isspace():
            if self._n_open["h1"] and not self._link_chars:
                self._headlines.append(len(self.blocks))
            self.blocks.append(text.strip(" "))
            self._container.n_chars += len(self.blocks[-1])
            self._container.n_link_chars += self._link_chars
            self._container.weight += len(self.blocks[-1]) - self._link_chars
        self._fragments, self._link_chars = [], 0

    def _end_container(self) -> None:
        """Roll the container up into its parent, or drop it as a menu if it is mostly links."""
        child = self._container
        parent = self._container = child.parent
        is_menu = (
            child.n_links > 1 and child.n_link_chars > MENU_LINK_DENSITY * child.n_chars
        )
        if is_menu and not child.label.is_article:
            while self._has_headline_from(child.first):
                self._headlines.pop()
            del self.blocks[child.first :]
            return
        child.end = len(self.blocks)
        if child.weight > 0 and not child.in_article_element:
            self.containers.append(child)
        if parent:
            is_titled_article = (
                child.label.tag == "article" and self._has_headline_from(child.first)
            )
            parent.wraps_article |= child.wraps_article or is_titled_article
            parent.weight += child.weight * (
                1 if child.in_article_element else INHERITED_SHARE
            )
            parent.n_chars += child.n_chars
            parent.n_link_chars += child.n_link_chars
            parent.n_links += child.n_links

    def _has_headline_from(self, block_index: int) -> bool:
        return bool(self._headlines) and self._headlines[-1] >= block_index


def _tokenize(markup: str) -> Iterator[tuple[str, str, str, str]]:
    """Yield ``(text, closing_slash, tag, attributes)`` for each text run and the tag after it."""
    position = 0
    while match := _MARKUP.search(markup, position):
        text = markup[position : match.start()]
        position = match.end()
        closing_slash, tag, attributes = match.groups("")
        tag = tag.lower()
        if tag in RAW_TEXT_TAGS:
            if not closing_slash and not attributes.endswith("/"):
                position = _RAW_TEXT_END[tag].search(markup, position).end()
            closing_slash = tag = ""
        yield text, closing_slash, tag, attributes
    yield markup[position:], "", "", ""


def _is_block(tag: str) -> bool:
    return tag in CONTAINER_TAGS or tag in PARAGRAPH_TAGS


@lru_cache(maxsize=1024)
def _classify_element(tag: str, attributes: str) -> ElementLabel:
    attrs = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE.findall(attributes)
    }
    # Heading and paragraph ids are anchors derived from their text, so they don't indicate a role.
    name_attrs = ("class", "role", "id") if tag in CONTAINER_TAGS else ("class", "role")
    names, words = [], set()
    for name in " ".join(attrs.get(attribute, "") for attribute in name_attrs).split():
        parts = {
            word.lower() for word in _NAME_WORD.findall(_GENERATED_NAME.sub("", name))
        }
        if parts.isdisjoint(QUALIFIER_WORDS):
            names.append(name)
            words |= parts

    boilerplate_markers = (words & BOILERPLATE_WORDS) | ({tag} & BOILERPLATE_TAGS)
    is_hidden = (
        "hidden" in attrs
        or attrs.get("aria-hidden") == "true"
        or _INVISIBLE.search(attrs.get("style", "")) is not None
    )
    return ElementLabel(
        tag,
        tuple(names),
        is_hidden,
        is_furniture=tag != "main" and bool(boilerplate_markers - {"header"}),
        is_header="header" in boilerplate_markers and tag in CONTAINER_TAGS,
        is_article=tag in ("article", "main") or bool(words & ARTICLE_WORDS),
        is_link=tag == "a" and "href" in attrs,
    )
