"""Parse an HTML page into text and a tree of block elements, each with two hashes.

The ``content`` hash covers a subtree's tags and text, so it matches wherever a site repeats a
fragment verbatim. The ``place`` hash covers the DOM path (tags and class names from the root), so
it also matches a menu or an advert whose text changes from page to page.

Malformed HTML is handled mostly as browsers handle it, in linear time and without recursion.
"""

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape

from xxhash import xxh3_64_intdigest

# Path hash of the root element, which represents the whole page.
ROOT = 0

TEXT_BLOCKS = {
    *"p h1 h2 h3 h4 h5 h6 pre blockquote li dt dd tr td th caption figcaption".split()
}
CONTAINERS = {"div", "section", "article", "main"}
_BLOCKS = (
    TEXT_BLOCKS
    | CONTAINERS
    | {*"ul ol dl table figure details summary address".split()}
)
_BLOCKS |= {*"nav header footer aside form menu dialog fieldset center".split()}
_EMPTY_TAGS = {
    *"html head body area base col embed img input link meta source track wbr".split()
}
# Open elements that each start tag implicitly closes. Any block also closes an open paragraph.
_IMPLIED_END_TAGS = {
    "li": "li",
    "dt": "dt dd",
    "dd": "dt dd",
    "td": "td th",
    "th": "td th",
    "tr": "td th tr",
}

# Tags, and keywords in class names, ids and roles, that mark an element as boilerplate.
_BOILERPLATE_TAGS = {
    *"nav footer aside form menu dialog button select svg template".split()
}
_BOILERPLATE_NAME = re.compile(
    r"""(?<![a-z])(?<!has-)(?<!with-)(?<!no-)
    (ads?|advert\w*|adsbygoogle|sponsor\w*|promo\w*|banner|nav|navbar|navigation|menu|breadcrumbs?
    |masthead|footer|contentinfo|sidebar|complementary|related|share|social|newsletter|cookies?
    |consent|notice|popup|comments?)(?![a-z])""",
    re.VERBOSE,
)

_TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)
    | <(script|style|title|textarea|noscript|iframe)(?=[\s/>]).*?(?:</\1(?=[\s/>])[^>]*+>?|\Z)
    | <(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?)?)*+)>?
    | <[!?/][^>]*+>?""",
    re.VERBOSE | re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"?|'([^']*+)'?|(\S*+)))?"""
)
_SERIAL_NUMBER = re.compile(r"[-_]\d+")
# Python rejects very long integer strings. Eight significant digits already exceed all code points.
_LONG_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*+")


@dataclass(eq=False)
class Element:
    """A DOM subtree that spans ``texts[start:stop]`` of its page."""

    tag: str
    parent: "Element | None"
    place: int
    start: int
    # Whether the element's own tag or attributes mark it as boilerplate.
    marked: bool = False
    # Semantic role: the tag name, unless a role attribute declares "article" or "main".
    role: str = ""
    stop: int = 0
    content: int = 0
    # Non-whitespace character counts: in total, and inside links.
    chars: int = 0
    linked: int = 0
    has_title: bool = False
    children: list["Element"] = field(default_factory=list)


class Page:
    """A parsed page: its decoded ``texts``, with None between blocks, and its ``elements``.

    Elements without text are omitted. The rest are listed in post-order, so the root is last.
    """

    def __init__(self, html: str):
        self.texts: list[str | None] = []
        self.elements: list[Element] = []
        self.root = Element("", None, ROOT, 0)
        # Stack of open elements, as (element, content hash inputs, child name counts).
        self._open = [(self.root, [], {})]
        self._depths = Counter()
        self._in_link, self._open_articles = False, 0
        leading_text, *parts = _TOKEN.split(html)
        self._add_text(leading_text)
        for closing_slash, tag, attributes, text in zip(
            *(parts[n::5] for n in range(1, 5))
        ):
            if closing_slash:
                self._end_tag(tag.lower())
            elif tag:
                self._start_tag(tag.lower(), attributes)
            if text:
                self._add_text(text)
        while self._open:
            self._close()

    def _add_text(self, text: str) -> None:
        if "&" in text:
            text = unescape(_LONG_REFERENCE.sub(r"&#\1", text))
        self.texts.append(text)
        if non_whitespace := "".join(text.split()):
            element, hash_inputs, _ = self._open[-1]
            hash_inputs.append(non_whitespace)
            element.chars += len(non_whitespace)
            element.linked += len(non_whitespace) * self._in_link

    def _start_tag(self, tag: str, attributes: str) -> None:
        if tag in ("br", "hr"):
            self.texts.append(" " if tag == "br" else None)
            return
        self._in_link = self._in_link or tag == "a" and "href" in attributes.lower()
        name, is_boilerplate, role = _classify_element(
            tag, attributes, self._open_articles > 0
        )
        if tag in _BLOCKS:
            tags_to_close = ["p", *_IMPLIED_END_TAGS.get(tag, "").split()]
            while self._open[-1][0].tag in tags_to_close:
                self._close()
            self.texts.append(None)
        elif (
            tag in _EMPTY_TAGS
            or attributes.endswith("/")
            or not (is_boilerplate or self._depths[tag])
        ):
            return
        parent, _, sibling_counts = self._open[-1]
        if tag == "div":
            sibling_counts[name] = sibling_counts.get(name, 0) + 1
            name += f" {sibling_counts[name]}"
        path_hash = _hash(f"{parent.place} {name}")
        self._open.append(
            (
                Element(tag, parent, path_hash, len(self.texts), is_boilerplate, role),
                [tag],
                {},
            )
        )
        self._depths[tag] += 1
        self._open_articles += role == "article"

    def _end_tag(self, tag: str) -> None:
        self._in_link = self._in_link and tag != "a" and tag not in _BLOCKS
        depth = self._depths[tag]
        while depth and self._depths[tag] == depth:
            self._close()

    def _close(self) -> None:
        element, hash_inputs, _ = self._open.pop()
        self._depths[element.tag] -= 1
        self._open_articles -= element.role == "article"
        element.stop, element.content = len(self.texts), _hash(" ".join(hash_inputs))
        if element.tag in _BLOCKS:
            self.texts.append(None)
        if not element.chars:
            return
        self.elements.append(element)
        if parent := element.parent:
            self._open[-1][1].append(str(element.content))
            parent.children.append(element)
            parent.chars += element.chars
            parent.linked += element.linked
            parent.has_title |= element.has_title or element.role in ("h1", "main")

    def is_furniture(self, element: Element) -> bool:
        """Return whether an element is boilerplate.

        A marked wrapper, such as a form, is exempt if it contains the title and most of the text.
        """
        return element.marked and not (
            element.has_title and 2 * element.chars > self.root.chars
        )

    def articles(self) -> list[Element]:
        """Return the outermost articles (by tag or role) outside boilerplate, or else ``main``."""
        elements_by_role = {"article": [], "main": []}
        stack = [self.root]
        while stack:
            element = stack.pop()
            if not self.is_furniture(element):
                elements_by_role.get(element.role, []).append(element)
                stack += element.children if element.role != "article" else []
        return elements_by_role["article"] or elements_by_role["main"][:1]


def _hash(text: str) -> int:
    return xxh3_64_intdigest(text.encode()) >> 1


def _classify_element(
    tag: str, attributes: str, in_article: bool
) -> tuple[str, bool, str]:
    """Return an element's name in the DOM path, its boilerplate flag and its role."""
    attrs = {
        name: "".join(value) for name, *value in _ATTRIBUTE.findall(attributes.lower())
    }
    names = " ".join(attrs[key] for key in ("class", "id", "role") if key in attrs)
    has_content_role = tag in CONTAINERS and attrs.get("role") in ("article", "main")
    role = attrs["role"] if has_content_role else tag
    # An article's own header holds its title, and its class names may include arbitrary topics.
    is_boilerplate = (
        tag in _BOILERPLATE_TAGS
        or "hidden" in attrs
        or (not in_article and "header" in [tag, *names.replace("site-", "").split()])
        or bool(
            _BOILERPLATE_NAME.search(
                names.partition(" ")[0] if role == "article" else names
            )
        )
    )
    return (
        f"{tag}.{_SERIAL_NUMBER.sub('', names.partition(' ')[0])}",
        is_boilerplate,
        role,
    )
