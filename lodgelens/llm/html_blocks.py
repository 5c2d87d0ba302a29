"""Parse an HTML page into nested block elements and text blocks, tolerating malformed markup."""

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape

import xxhash

_MARKUP_PATTERN = re.compile(
    r"""<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?"""
    r"|<!--.*?(?:-->|\Z)|<[!?/][^>]*+>?",
    re.DOTALL,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
# Python rejects integers with thousands of digits. Nine digits already exceed the Unicode range.
_LONG_CHARREF_PATTERN = re.compile(r"&#0*([0-9]{9})[0-9]*")

# Block tags that structure text. The remaining block tags are layout elements.
TEXT_BLOCK_TAGS = frozenset(
    "address blockquote caption dd dl dt figcaption figure h1 h2 h3 h4 h5 h6 hgroup li ol p pre "
    "summary table tbody tfoot th thead tr ul".split()
)
_BLOCK_TAGS = TEXT_BLOCK_TAGS | frozenset(
    "article aside center details dialog div fieldset footer form header main menu nav section "
    "td".split()
)
# Void elements and document-level wrappers.
_NON_NESTING_TAGS = frozenset(
    "area base body br col embed head hr html img input link meta param source track wbr".split()
)
# Closing-tag patterns for elements whose content is never extracted as page text.
_RAW_TEXT_END_PATTERNS = {
    name: re.compile(rf"</{name}(?:[\s/][^>]*)?(?:>|\Z)|\Z", re.IGNORECASE)
    for name in "iframe noscript script style svg template textarea title".split()
}
# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
# Tags, and keywords in a class, id or role, that mark an element as boilerplate.
_BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form header label menu nav select".split()
)
_BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments complementary "
    "consent contentinfo cookie cookies footer header masthead menu nav navbar navigation "
    "newsletter notice pagination popup promo related share sidebar social sponsor sponsored "
    "subscribe".split()
)
# Modifier classes such as has-sidebar or tag-menu describe the page, not the element's role.
_MODIFIER_CLASS_PATTERN = re.compile(r"\S*\b(?:category|has|no|tag|with)[-_]\S*")


@dataclass(slots=True, eq=False)
class Element:
    """A block-level element.

    ``label`` is its first class or its id, ``holder`` is its parent, ``is_furniture`` flags
    boilerplate, and ``token`` is a hash of its path.
    """

    name: str
    label: str
    holder: "Element | None"
    is_furniture: bool
    has_headline: bool = False
    token: int = 0


@dataclass(slots=True, eq=False)
class TextBlock:
    """Text between two block boundaries. ``token`` is a hash of the text and its parent's path."""

    text: str
    holder: Element
    n_linked: int
    is_headline: bool = False
    token: int = 0


def parse(html: str) -> list[Element | TextBlock]:
    """Return the page's elements and text blocks in document order, starting with the root.

    Character references are decoded, and whitespace in a block is collapsed to single spaces.
    """
    parser, title, pos = _BlockParser(), "", 0
    while tag := _MARKUP_PATTERN.search(html, pos):
        parser.add_text(html[pos : tag.start()])
        pos = tag.end()
        is_end_tag, name, attributes = tag.groups("")
        name = name.lower()
        if name in _RAW_TEXT_END_PATTERNS and not is_end_tag:
            if not attributes.endswith("/"):
                end_tag = _RAW_TEXT_END_PATTERNS[name].search(html, pos)
                if name == "title" and not title:
                    title = " ".join(
                        _decode_entities(html[pos : end_tag.start()]).split()
                    )
                pos = end_tag.end()
        elif name in ("br", "hr"):
            parser.end_block()
        elif is_end_tag:
            parser.close(name)
        elif name and name not in _NON_NESTING_TAGS:
            parser.open(name, attributes)
    parser.add_text(html[pos:])
    parser.end_block()
    _mark_headline(parser.items, title)
    _assign_tokens(parser.items)
    return parser.items


class _BlockParser:
    def __init__(self) -> None:
        root = Element("body", "", None, False)
        self.items: list[Element | TextBlock] = [root]
        # For each open tag: its name, its block element, and whether it hides inline text.
        self._stack = [("", root, False)]
        self._n_open: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._n_linked = 0

    def add_text(self, raw: str) -> None:
        if raw and not self._stack[-1][2]:
            self._pieces.append(_decode_entities(raw))
            self._n_linked += len(self._pieces[-1]) if self._n_open["a"] else 0

    def end_block(self) -> None:
        if self._pieces and (text := " ".join("".join(self._pieces).split())):
            self.items.append(
                TextBlock(text, self._stack[-1][1], min(self._n_linked, len(text)))
            )
        self._pieces, self._n_linked = [], 0

    def open(self, name: str, attributes: str) -> None:
        label, is_boilerplate = _classify_element(name, attributes)
        _, element, hides_text = self._stack[-1]
        if name in _BLOCK_TAGS:
            self.end_block()
            while element.name == "p" or element.name in _IMPLIED_END_TAGS.get(
                name, ()
            ):
                self.close(element.name)
                _, element, hides_text = self._stack[-1]
            element = Element(name, label, element, is_boilerplate or hides_text)
            self.items.append(element)
        self._stack.append(
            (name, element, name not in _BLOCK_TAGS and (hides_text or is_boilerplate))
        )
        self._n_open[name] += 1

    def close(self, name: str) -> None:
        closed_tag = None
        while self._n_open[name] and closed_tag != name:
            if self._stack[-1][0] in _BLOCK_TAGS:
                self.end_block()
            closed_tag = self._stack.pop()[0]
            self._n_open[closed_tag] -= 1


def _classify_element(name: str, attributes: str) -> tuple[str, bool]:
    """Return an element's label and whether its markup marks it as boilerplate or hidden."""
    if not attributes:
        return "", name in _BOILERPLATE_TAGS
    attrs = {
        key: "".join(value)
        for key, *value in _ATTRIBUTE_PATTERN.findall(attributes.lower())
    }
    identifiers = _MODIFIER_CLASS_PATTERN.sub(
        "", " ".join(attrs.get(key, "") for key in ("class", "id", "role"))
    )
    is_hidden = "hidden" in attrs or "display:none" in attrs.get("style", "").replace(
        " ", ""
    )
    has_keyword = not _BOILERPLATE_KEYWORDS.isdisjoint(
        re.findall("[a-z]+", identifiers)
    )
    # Ignore additional classes and serial numbers, which often vary between pages.
    label = "".join(f"{attrs.get('class', '')} {attrs.get('id', '')}".split()[:1])
    return (
        re.sub(r"[-_]\d+|\d{5,}", "#", label),
        name in _BOILERPLATE_TAGS or is_hidden or has_keyword,
    )


def _decode_entities(raw: str) -> str:
    return unescape(_LONG_CHARREF_PATTERN.sub(r"&#\1", raw)) if "&" in raw else raw


def _mark_headline(page: list[Element | TextBlock], title: str) -> None:
    """Mark the article's headline block, if there is one, and its ancestors."""
    boilerplate = set()
    for item in page:
        if isinstance(item, Element) and (
            item.is_furniture or item.holder in boilerplate
        ):
            if item.name not in ("article", "main") and item.holder.name != "article":
                boilerplate.add(item)

    blocks = [item for item in page if isinstance(item, TextBlock)]
    title_matches = [
        b for b in blocks if 2 * len(b.text) >= len(title) and b.text in title
    ]
    headings = [block for block in title_matches if block.holder.name in ("h1", "h2")]
    h1_blocks = [block for block in blocks if block.holder.name == "h1"]

    def drop_boilerplate(candidates: list[TextBlock]) -> list[TextBlock]:
        return [block for block in candidates if block.holder not in boilerplate]

    strong_matches = (
        drop_boilerplate(headings)
        or drop_boilerplate(h1_blocks)
        or headings
        or drop_boilerplate(title_matches)
    )
    if not (strong_matches or h1_blocks):
        return
    # A boilerplate h1 that does not match the title may be the site name, so it is only used to
    # identify possible wrapper elements.
    headline = max(strong_matches or h1_blocks, key=lambda block: len(block.text))
    headline.is_headline, element = bool(strong_matches), headline.holder
    while element:
        element.has_headline, element = True, element.holder


def _assign_tokens(page: list[Element | TextBlock]) -> None:
    """Hash each item's path and propagate the boilerplate flag to descendant elements.

    Unlabeled layout elements are identified by their position relative to the headline: before,
    around or after it.
    """
    n_chars: Counter[Element | None] = Counter()
    for item in reversed(page):
        is_body_text = isinstance(item, TextBlock) and not item.is_headline
        n_chars[item.holder] += (
            len(item.text) - item.n_linked if is_body_text else n_chars[item]
        )

    position = "before"
    for item in page[1:]:
        if isinstance(item, TextBlock):
            path_segment = item.text
            position = "after" if item.is_headline else position
        else:
            role = (
                ""
                if item.name in TEXT_BLOCK_TAGS
                else "around" if item.has_headline else position
            )
            path_segment = f"\n{item.name} {item.label or role}"
            # An element containing the headline and most of the text is a layout wrapper, even if
            # its markup suggests boilerplate.
            is_wrapper = item.has_headline and 2 * n_chars[item] > n_chars[page[0]]
            is_boilerplate = item.is_furniture or item.holder.is_furniture
            item.is_furniture = (
                is_boilerplate and not is_wrapper and item.name != "main"
            )
        item.token = (
            xxhash.xxh3_64_intdigest(path_segment.encode(), item.holder.token) >> 1
        )
