"""Parse an HTML page into text blocks and candidate containers for its main content."""

import re
from collections import Counter
from dataclasses import dataclass
from functools import lru_cache
from html import unescape
from typing import NamedTuple

# Tags grouped by their HTML semantics.
INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big button cite code data del dfn em font i ins kbd label mark nobr picture q rp rt ruby s samp "
    "small span strike strong sub sup svg time tt u var".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
CONTAINER_TAGS = frozenset("article body center div main section td".split())
BOILERPLATE_TAGS = frozenset("aside dialog footer header menu nav".split())
CONTROL_TAGS = frozenset(
    "audio button canvas form label object select svg template video".split()
)
# Maps each start tag to the open elements that it implicitly closes.
IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}
# Keywords in a class, id or role that mark an element as boilerplate or as article content.
BOILERPLATE_WORDS = frozenset(
    "ad ads adsbygoogle advert advertisement advertising adverts alert aside banner breadcrumb breadcrumbs comment "
    "commentlist comments complementary consent contentinfo cookie cookies copyright crumbs dialog disclaimer "
    "discussion disqus foot footer ftr gdpr hdr header login masthead menu menubar modal nav navbar navigation "
    "newsletter notice pagination popular popup promo rail recommended related replies reply respond search share "
    "sharing side sidebar signup skip social sponsor sponsored subscribe teaser toolbar topbar topnav trending "
    "widget".split()
)
ARTICLE_WORDS = frozenset("article body content entry main post story text".split())

# Fraction of a container's text weight that propagates to its parent.
_SCORE_DECAY = 0.6
# Score multiplier for the innermost container that has both a headline and other text.
_HEADLINE_BONUS = 2.0
_MAX_PATH_DEPTH = 6
_MENU_LINKS, _MENU_LINK_SHARE = 3, 0.7

_MARKUP = re.compile(
    r"""<(?:!--.*?(?:-->|\Z)
    |(script|style|title|textarea|noscript|iframe)(?=[\s/>]).*?(?:</\1[^>]*+>?|\Z)
    |(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?
    |[!?/][^>]*+>?)""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_STATE_CLASS = re.compile(r"(?:has|is|no|with|tag|category)[-_]")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_NUMERIC_CHAR_REF = re.compile(r"&#0*(\d{1,8})\d*")


class TagFeatures(NamedTuple):
    """Features of a start tag: normalised path segment (``step``), boilerplate flag and score multiplier."""

    step: str
    boilerplate: bool
    bonus: float


@dataclass(slots=True, eq=False)
class Element:
    """An element spanning the text blocks ``[first, end)``, with statistics aggregated over its retained content."""

    tag: str
    traits: TagFeatures
    parent: "Element | None"
    first: int
    end: int = 0
    in_article: bool = False
    essential: bool = False
    dropped: bool = False
    has_headline: bool = False
    is_headed: bool = False
    holds_headed: bool = False
    paragraphs: int = 0
    links: int = 0
    link_chars: int = 0
    chars: int = 0
    weight: float = 0.0

    @property
    def score(self) -> float:
        return (
            self.weight * self.traits.bonus * (_HEADLINE_BONUS if self.is_headed else 1)
        )

    @property
    def path(self) -> str:
        """The trailing segments of the path from the body to this element, such as ``body>div.page>article.post``."""
        segments, element = [], self
        while element and len(segments) < _MAX_PATH_DEPTH:
            segments.append(element.traits.step)
            element = element.parent
        return ">".join(reversed(segments))


class Outline:
    """A parsed HTML page. Parsing tolerates any malformed markup and uses linear time and memory."""

    def __init__(self, html: str):
        self.elements = [Element("body", TagFeatures("body", False, 1.0), None, 0)]
        self.blocks: list[tuple[Element, str]] = []
        # Stack of open tags: (tag name, element that owns its text, whether that text is skipped).
        self._open = [("body", self.elements[0], False)]
        self._n_open: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._in_link = self._after_break = False

        parts = _MARKUP.split(html)
        self._text(parts[0])
        for closing, tag, attributes, text in zip(
            parts[2::5], parts[3::5], parts[4::5], parts[5::5], strict=True
        ):
            if closing:
                self._end(tag.lower())
            elif tag:
                self._start(tag.lower(), attributes)
            if text:
                self._text(text)
        self._end_block()
        for _, element, _ in self._open:
            element.end = len(self.blocks)
        self._judge()

    def containers(self) -> list[Element]:
        """Return the containers with non-boilerplate text, sorted by descending score, then by document order."""
        retained = (
            element
            for element in self.elements
            if element.weight and not element.dropped
        )
        return sorted(
            (element for element in retained if element.tag in CONTAINER_TAGS),
            key=lambda el: -el.score,
        )

    def text_in(self, containers: list[Element]) -> str:
        """Join the text of sibling ``containers`` in document order, prepending their headline if just outside them."""
        ordered = sorted(containers, key=lambda container: container.first)
        blocks = [
            block
            for part in ordered
            for block in self.blocks[part.first : part.end]
            if not block[0].dropped
        ]
        parent = ordered[0].parent
        if parent and not any(element.tag == "h1" for element, _ in blocks):
            preceding = self.blocks[parent.first : ordered[0].first]
            blocks[:0] = [
                block
                for block in preceding
                if block[0].tag == "h1" and not block[0].dropped
            ][-1:]
        return "\n\n".join(text for _, text in blocks)

    def _start(self, tag: str, attributes: str) -> None:
        if tag == "hr" or (tag == "br" and self._after_break):
            self._end_block()
        elif tag == "br":
            self._pieces.append(" ")
            self._after_break = True
        elif tag in INLINE_TAGS:
            self._start_inline(tag, attributes)
        elif (
            tag not in VOID_TAGS
            and tag not in ("html", "head", "body")
            and not self._n_open["svg"]
        ):
            self._start_block(tag, attributes)

    def _start_inline(self, tag: str, attributes: str) -> None:
        _, element, skip_text = self._open[-1]
        if tag == "a":
            self._in_link = "href" in attributes.lower()
            element.links += self._in_link
        if tag == "a" or not attributes.endswith("/"):
            self._push(
                tag,
                element,
                skip_text or _extract_tag_features(tag, attributes).boilerplate,
            )

    def _start_block(self, tag: str, attributes: str) -> None:
        self._end_block()
        if self._n_open["p"]:
            self._end("p")
        for implied_tag in IMPLIED_END_TAGS.get(tag, ()):
            if self._open[-1][1].tag == implied_tag:
                self._end(implied_tag)
        _, parent, skip_text = self._open[-1]
        element = Element(
            tag, _extract_tag_features(tag, attributes), parent, len(self.blocks)
        )
        element.in_article = parent.in_article or parent.traits.bonus > 1
        self.elements.append(element)
        self._push(tag, element, skip_text)

    def _push(self, tag: str, element: Element, skip_text: bool) -> None:
        self._open.append((tag, element, skip_text))
        self._n_open[tag] += 1

    def _end(self, tag: str) -> None:
        name = None
        while self._n_open[tag] and name != tag:
            name, element, _ = self._open[-1]
            if name not in INLINE_TAGS:
                self._end_block()
                element.end = len(self.blocks)
            self._in_link &= name != "a"
            self._open.pop()
            self._n_open[name] -= 1

    def _text(self, text: str) -> None:
        _, element, skip_text = self._open[-1]
        if not skip_text:
            self._after_break &= text.isspace()
            self._pieces.append(
                unescape(_NUMERIC_CHAR_REF.sub(r"&#\1", text)) if "&" in text else text
            )
            # Exclude separators between menu links from the character counts used for link density.
            if self._in_link or any(map(str.isalnum, text)):
                element.chars += len(text)
                element.link_chars += len(text) * self._in_link

    def _end_block(self) -> None:
        if self._pieces and (text := " ".join("".join(self._pieces).split())):
            element = self._open[-1][1]
            element.weight += len(text)
            self.blocks.append((element, text))
        self._pieces.clear()

    def _judge(self) -> None:
        """Mark boilerplate elements as dropped and aggregate the remaining elements' statistics bottom-up."""
        for element in reversed(self.elements[1:]):
            parent = element.parent
            element.has_headline |= element.tag == "h1"
            element.paragraphs += element.tag == "p"
            element.essential |= _is_main_content(element)
            element.dropped = not element.essential and _is_boilerplate(element)
            if (
                element.tag in CONTAINER_TAGS
                and element.has_headline
                and not element.holds_headed
            ):
                element.is_headed = element.holds_headed = (
                    element.end - element.first > 1
                )
            if not element.dropped:
                parent.holds_headed |= element.holds_headed
                parent.essential |= element.essential
                parent.has_headline |= element.has_headline
                parent.paragraphs += element.paragraphs
                parent.links += element.links
                parent.link_chars += element.link_chars
                parent.chars += element.chars
                parent.weight += element.weight * (
                    _SCORE_DECAY if element.tag in CONTAINER_TAGS else 1
                )
        for element in self.elements[1:]:
            element.dropped |= element.parent.dropped


def _is_main_content(element: Element) -> bool:
    """Return whether the element and its ancestors must be kept even if their names suggest boilerplate."""
    if element.tag == "main":
        return True
    has_article_hint = (
        element.paragraphs > 0
        and element.traits.bonus > 1
        and not element.traits.boilerplate
    )
    is_long = element.paragraphs > 1 and element.tag not in BOILERPLATE_TAGS
    return element.has_headline and (
        element.tag == "article" or has_article_hint or is_long
    )


def _is_boilerplate(element: Element) -> bool:
    if element.has_headline and element.in_article:
        return False
    is_menu = (
        element.links >= _MENU_LINKS
        and element.link_chars > _MENU_LINK_SHARE * element.chars
    )
    return element.traits.boilerplate or (is_menu and not element.paragraphs)


@lru_cache(maxsize=4096)
def _extract_tag_features(tag: str, attributes: str) -> TagFeatures:
    attrs = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE.findall(attributes)
    }
    classes = [
        name for name in attrs.get("class", "").split() if not _STATE_CLASS.match(name)
    ]
    names = " ".join(
        [*classes, *(attrs.get(name, "") for name in ("id", "role", "itemprop"))]
    )
    words = {word.lower() for word in _NAME_WORD.findall(names)}
    hidden = (
        "hidden" in attrs
        or attrs.get("aria-hidden") == "true"
        or bool(_HIDDEN_STYLE.search(attrs.get("style", "")))
    )
    boilerplate = (
        hidden
        or tag in BOILERPLATE_TAGS
        or tag in CONTROL_TAGS
        or not words.isdisjoint(BOILERPLATE_WORDS)
    )
    bonus = (
        3.0
        if tag == "article"
        else 1.5 if tag == "main" or not words.isdisjoint(ARTICLE_WORDS) else 1.0
    )
    # Replace numbers with a wildcard, since they vary between pages that share a template.
    normalized = sorted(
        {
            re.sub(r"\d+", "*", name.lower())
            for name in classes or attrs.get("id", "").split()
        }
    )
    return TagFeatures(".".join([tag, *normalized]), boilerplate, bonus)
