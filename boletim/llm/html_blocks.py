"""Parse a web page into a flat list of text blocks, each with its containing element."""

import re
from html import unescape
from typing import NamedTuple

BLOCK_SEPARATOR = "\n\n"

# HTML tags grouped by their role in a page.
_BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre section summary table "
    "tbody td tfoot th thead tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_INVISIBLE_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
_RAW_TEXT_ENDS = {
    tag: re.compile(rf"</{tag}[\s/>]|\Z", re.IGNORECASE)
    for tag in ("script", "style", "textarea", "title")
}
_HEADINGS = {f"h{level}": level for level in range(1, 7)}
_CLOSED_BY_SIBLING = frozenset("dd dt li option p td th tr".split())

# Scores for how strongly a tag indicates boilerplate or article content.
_BOILERPLATE_TAGS = {
    "aside": 1,
    "dialog": 1,
    "footer": 1,
    "menu": 1,
    "nav": 1,
    "form": 0.75,
    "header": 0.75,
}
_ARTICLE_TAGS = {"article": 3, "main": 2}
# Keywords in a class, id or role: definite boilerplate, ambiguous (may also be a topic), and article content.
_BOILERPLATE_KEYWORDS = frozenset(
    "ad ads adsbygoogle advert advertisement adverts breadcrumb breadcrumbs comment commentlist comments "
    "complementary consent contentinfo cookie cookies disqus footer gdpr masthead modal nav navbar newsletter pager "
    "pagination popup promo respond sidebar signup sponsored subscribe toolbar topbar widget".split()
)
_AMBIGUOUS_KEYWORDS = frozenset(
    "aside banner copyright dialog header menu navigation notice recommended related replies reply search share "
    "sharing social sponsor".split()
)
_ARTICLE_KEYWORDS = frozenset(
    "article articlebody content entry main post story".split()
)

# Matches a comment, tag or declaration. End of input also terminates each, so unclosed markup is never rescanned.
_MARKUP = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))
    | <(/?)([a-zA-Z][^\s/>]*+) ((?:[^>=]++ | =\s*+(?:"[^"]*+"|'[^']*+')?+)*+) (?:>|\Z)
    | <[!?/][^>]*+(?:>|\Z)""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
# Used to truncate numeric references: code points have at most seven digits, and int() rejects very long numbers.
_DECIMAL_REFERENCE = re.compile(r"&#0*([0-9]{1,8})[0-9]*")
_NAME_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_STATE_CLASSES = re.compile(r"(?<![\w-])(?:category|has|no|tag|with)-\S+")
_HIDING_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


class Element:
    """An HTML element with its own and inherited properties, spanning blocks ``first`` to ``end`` (exclusive).

    The boilerplate score ``furniture`` (0 to 1) and the ``article`` score (0 to 3) rate only its own tag and attributes.
    ``heading`` is the heading level or 0, and ``block`` is the nearest block-level element.
    """

    def __init__(
        self, parent: "Element | None", tag: str, attributes: dict[str, str], first: int
    ):
        self.parent = parent
        self.tag = tag
        self.first = first
        self.end = first
        self.is_open = True
        self.depth = parent.depth + 1 if parent else 0
        self.block = parent.block if parent and tag not in _BLOCK_TAGS else self
        self.heading = _HEADINGS.get(tag, parent.heading if parent else 0)
        self.is_link = bool(parent and parent.is_link) or (
            tag == "a" and "href" in attributes
        )
        is_hidden = "hidden" in attributes or (
            "style" in attributes and _HIDING_STYLE.search(attributes["style"])
        )
        self.is_unseen = bool(
            parent and parent.is_unseen or is_hidden or tag in _INVISIBLE_TAGS
        )
        self.in_article = bool(parent and parent.in_article) or tag in _ARTICLE_TAGS
        self.furniture, self.article = (
            (0, 0) if tag in ("html", "body") else self._hints(attributes)
        )

    def holds(self, block_index: int) -> bool:
        return self.first <= block_index < self.end

    def holds_all(self, other: "Element") -> bool:
        return self.first <= other.first and other.end <= self.end

    def _hints(self, attributes: dict[str, str]) -> tuple[float, int]:
        # A header inside an article contains its title, so it is not boilerplate.
        ignored = {"header"} if self.in_article else set()
        boilerplate_score = (
            0 if self.tag in ignored else _BOILERPLATE_TAGS.get(self.tag, 0)
        )
        article_score = _ARTICLE_TAGS.get(self.tag, 0)
        names = " ".join(
            attributes[key]
            for key in ("class", "id", "role", "itemprop")
            if key in attributes
        )
        for name in _STATE_CLASSES.sub("", names).split() if names else ():
            parts = {part.lower() for part in _NAME_PARTS.findall(name)} - ignored
            if parts and parts <= _BOILERPLATE_KEYWORDS | _AMBIGUOUS_KEYWORDS:
                boilerplate_score = 1
            elif parts & _BOILERPLATE_KEYWORDS or parts & _AMBIGUOUS_KEYWORDS:
                boilerplate_score = max(
                    boilerplate_score, 0.75 if parts & _BOILERPLATE_KEYWORDS else 0.25
                )
            elif parts & _ARTICLE_KEYWORDS and self.tag in _BLOCK_TAGS:
                article_score = max(article_score, 1)
        return boilerplate_score, article_score


class Block(NamedTuple):
    """A block of visible text. ``element`` is the innermost element that contains all of ``text``."""

    text: str
    words: int
    link_density: float
    element: Element


def extract_text_blocks(html: str) -> list[Block]:
    """Extract the visible text between block-level tags, decoding character references and collapsing whitespace.

    A single ``<br>`` becomes a space and two in a row end a block. Malformed markup is parsed roughly
    as in a browser, in linear time, and never raises.
    """
    parser, position = _BlockParser(), 0
    while markup := _MARKUP.search(html, position):
        parser.add_text(html[position : markup.start()])
        position, (is_end_tag, name, attributes) = markup.end(), markup.groups("")
        tag = name.lower()
        if is_end_tag:
            parser.end(tag)
        elif tag in _RAW_TEXT_ENDS and not attributes.endswith("/"):
            position = _RAW_TEXT_ENDS[tag].search(html, position).start()
        elif tag:
            parser.start(
                tag,
                {key.lower(): value for key, value in _ATTRIBUTE.findall(attributes)},
            )
            if attributes.endswith("/") and tag in _INVISIBLE_TAGS:
                parser.end(tag)
    parser.add_text(html[position:])
    return parser.finish()


class _BlockParser:
    """Tracks the stack of open elements and accumulates their text into blocks."""

    def __init__(self):
        self._blocks: list[Block] = []
        self._open = [Element(None, "", {}, 0)]
        self._depths: dict[str, list[int]] = {"": [0]}
        self._pieces: list[str] = []
        self._linked_words = 0
        self._holder: Element | None = None
        self._after_break = False

    def start(self, tag: str, attributes: dict[str, str]) -> None:
        if tag == "br":
            if self._after_break:
                self._end_block()
            self._pieces.append(" ")
            self._after_break = True
        elif tag in _BLOCK_TAGS:
            self._end_block()
            self._close("p")
        if tag == "a" or (tag == self._open[-1].tag and tag in _CLOSED_BY_SIBLING):
            self._close(tag)
        if tag not in _VOID_TAGS:
            self._depths.setdefault(tag, []).append(len(self._open))
            self._open.append(
                Element(self._open[-1], tag, attributes, len(self._blocks))
            )

    def end(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
        self._close(tag)

    def add_text(self, raw: str) -> None:
        element = self._open[-1]
        if element.is_unseen or not raw:
            return
        text = unescape(_DECIMAL_REFERENCE.sub(r"&#\1", raw)) if "&" in raw else raw
        self._pieces.append(text)
        if text.strip():
            self._holder, self._after_break = self._holder or element, False
            while not self._holder.is_open:
                self._holder = self._holder.parent
            self._linked_words += len(text.split()) if element.is_link else 0

    def finish(self) -> list[Block]:
        self._end_block()
        self._close("")
        return self._blocks

    def _end_block(self) -> None:
        if words := "".join(self._pieces).split():
            link_density = min(self._linked_words / len(words), 1.0)
            self._blocks.append(
                Block(" ".join(words), len(words), link_density, self._holder)
            )
        self._pieces, self._linked_words, self._holder = [], 0, None

    def _close(self, tag: str) -> None:
        """Close the innermost open element with this tag, if any, along with its unclosed descendants."""
        if depths := self._depths.get(tag):
            depth = depths[-1]
            while len(self._open) > depth:
                element = self._open.pop()
                element.end, element.is_open = (
                    len(self._blocks) + bool(self._holder),
                    False,
                )
                self._depths[element.tag].pop()
