"""A lenient, linear-time HTML tree builder based on the parsing rules of the HTML standard."""

import re
from collections import defaultdict
from collections.abc import Iterable
from html import unescape
from typing import NamedTuple


def _tag_set(names: str) -> frozenset[str]:
    return frozenset(names.split())


# Element categories from the HTML standard.
HEADING_TAGS = _tag_set("h1 h2 h3 h4 h5 h6")
LIST_TAGS = _tag_set("dir menu ol ul")
CELL_TAGS = _tag_set("td th")
ROW_GROUP_TAGS = _tag_set("tbody tfoot thead")
BLOCK_TAGS = HEADING_TAGS | LIST_TAGS
BLOCK_TAGS |= _tag_set(
    "address article aside blockquote center dd details dialog div dl dt fieldset figcaption figure"
)
BLOCK_TAGS |= _tag_set(
    "footer form header hgroup hr li listing main nav p pre search section summary table xmp"
)
_VOID_TAGS = _tag_set(
    "area base br col embed frame hr img input link meta param source track wbr"
)
_RAW_TEXT_TAGS = _tag_set("iframe noembed noframes noscript script style xmp")
_RCDATA_TAGS = _tag_set("textarea title")
_FOREIGN_TAGS = _tag_set("math svg")
# Every page implicitly has these elements, wherever their tags appear, so the root node represents all of them.
_DOCUMENT_TAGS = _tag_set("body head html")
_SCOPE_TAGS = CELL_TAGS | _tag_set("applet caption marquee object table template")
_TABLE_STRUCTURE_TAGS = ROW_GROUP_TAGS | _tag_set("colgroup table tr")

# Maps a start tag to (elements it implicitly closes, scope boundaries that stop the search for them).
_IMPLIED_END_TAGS = {
    "a": (_tag_set("a"), _SCOPE_TAGS | BLOCK_TAGS),
    "li": (_tag_set("li"), _SCOPE_TAGS | LIST_TAGS),
    "option": (_tag_set("option"), _tag_set("select")),
    "optgroup": (_tag_set("optgroup"), _tag_set("select")),
    **dict.fromkeys(["dd", "dt"], (_tag_set("dd dt"), _SCOPE_TAGS | {"dl"})),
    **dict.fromkeys(["rp", "rt"], (_tag_set("rp rt"), _tag_set("ruby"))),
    **dict.fromkeys(HEADING_TAGS, (HEADING_TAGS, _SCOPE_TAGS | BLOCK_TAGS)),
}
_TABLE_PARENTS = {
    **dict.fromkeys(CELL_TAGS, ROW_GROUP_TAGS | _tag_set("table tr")),
    "tr": ROW_GROUP_TAGS | _tag_set("table"),
    **dict.fromkeys(ROW_GROUP_TAGS | _tag_set("caption colgroup"), _tag_set("table")),
}

_MARKUP = re.compile(
    r"""<(?: !--(?:-?>|.*?(?:--!?>|\Z))
           | (?P<closing>/?)(?P<tag>[a-zA-Z][^\s/>]*+)
             (?P<attributes>(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)(?:>|\Z)
           | [!?/][^>]*+(?:>|\Z) )""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(
    r"""([^\s/=]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}[\s/>]", re.IGNORECASE)
    for tag in _RAW_TEXT_TAGS | _RCDATA_TAGS
}
_LONG_NUMERIC_ENTITY = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


class Element(NamedTuple):
    """An HTML element with its lowercase tag name, attributes and children (elements and text nodes)."""

    tag: str
    attributes: dict[str, str]
    children: list


class Page(NamedTuple):
    """A parsed page with its element tree, optional title and concatenated stylesheets."""

    root: Element
    title: str | None
    styles: str


def decode_entities(text: str) -> str:
    """Decode the HTML character entities in ``text``."""
    # Truncate numeric entities: eight digits already exceed the Unicode range, and int() rejects thousands of digits.
    return unescape(_LONG_NUMERIC_ENTITY.sub(r"&#\1", text) if "&#" in text else text)


class _OpenElementStack:
    """The stack of open elements from the root to the current node, with an index of depths by tag."""

    def __init__(self) -> None:
        self.path = [Element("body", {}, [])]
        self._depths: dict[str, list[int]] = defaultdict(list)

    def depth_of(self, tags: Iterable[str]) -> int:
        return max(
            [depths[-1] for tag in tags if (depths := self._depths.get(tag))], default=0
        )

    def _close_from(self, depth: int) -> None:
        while len(self.path) > depth:
            self._depths[self.path.pop().tag].pop()

    def _close(self, tags: Iterable[str], boundary_tags: Iterable[str]) -> bool:
        depth = self.depth_of(tags)
        if in_scope := depth > 0 and depth >= self.depth_of(boundary_tags):
            self._close_from(depth)
        return in_scope

    def add(self, child: Element | str) -> None:
        """Append a child. Misplaced content between table cells is moved before the table (foster parenting)."""
        if self.path[-1].tag in _TABLE_STRUCTURE_TAGS and (
            isinstance(child, str) or child.tag not in _TABLE_PARENTS
        ):
            self.path[self.depth_of(["table"]) - 1].children.insert(-1, child)
        else:
            self.path[-1].children.append(child)

    def start(self, tag: str, attributes: dict[str, str]) -> None:
        """Open an element, first applying any end and start tags that it implies."""
        if tag in _TABLE_PARENTS:
            if not (
                parent_depth := self.depth_of(_TABLE_PARENTS[tag])
            ) or parent_depth < self.depth_of(["template"]):
                return self.add(" ")
            self._close_from(parent_depth + 1)
            if tag in CELL_TAGS and self.path[-1].tag != "tr":
                self.start("tr", {})
            elif tag == "tr" and self.path[-1].tag == "table":
                self.start("tbody", {})
        elif tag == "table":
            self._close(["table"], _SCOPE_TAGS)
        if tag in BLOCK_TAGS and self._depths["p"]:
            self._close(["p"], _SCOPE_TAGS)
        if tag in _IMPLIED_END_TAGS:
            self._close(*_IMPLIED_END_TAGS[tag])
        element = Element(tag, attributes, [])
        self.add(element)
        if tag not in _VOID_TAGS:
            self._depths[tag].append(len(self.path))
            self.path.append(element)

    def end(self, tag: str) -> None:
        """Close an element and its open descendants. An unmatched ``</p>`` or ``</br>`` still adds a line break."""
        if tag == self.path[-1].tag:
            self._close_from(len(self.path) - 1)
        elif tag == "table" or tag in _TABLE_PARENTS:
            self._close([tag], ["table", "template"])
        elif tag in BLOCK_TAGS or tag in _SCOPE_TAGS or tag == "br":
            if not self._close(
                HEADING_TAGS if tag in HEADING_TAGS else [tag], _SCOPE_TAGS
            ) and tag in ("p", "br"):
                self.add(Element(tag, {}, []))
        else:
            self._close([tag], _SCOPE_TAGS | BLOCK_TAGS)


def parse_html(html: str) -> Page:
    """Parse any string into a ``Page`` without raising. Missing tags are inferred and unmatched tags are ignored."""
    stack = _OpenElementStack()
    title = None
    styles = []
    position = 0
    while match := _MARKUP.search(html, position):
        if match.start() > position:
            stack.add(decode_entities(html[position : match.start()]))
        position = match.end()
        closing, tag, attributes = match.groups()
        if not tag or (tag := tag.lower()) in _DOCUMENT_TAGS:
            continue
        if closing:
            stack.end(tag)
            continue
        attr_matches = reversed(_ATTRIBUTE.findall(attributes)) if attributes else ()
        stack.start(
            tag,
            {
                name.lower(): double or single or unquoted
                for name, double, single, unquoted in attr_matches
            },
        )
        if (
            attributes.endswith("/")
            and tag not in _VOID_TAGS
            and stack.depth_of(_FOREIGN_TAGS)
        ):
            stack.end(tag)
        elif tag in _TEXT_END_PATTERNS:
            end_tag = _TEXT_END_PATTERNS[tag].search(html, position)
            content = html[position : end_tag.start() if end_tag else None]
            position += len(content)
            stack.add(decode_entities(content) if tag in _RCDATA_TAGS else content)
            if tag == "style" and stack.path[-1].attributes.get(
                "media", "all"
            ).lower() in ("", "all", "screen"):
                styles.append(content)
            elif tag == "title" and title is None and not stack.depth_of(_FOREIGN_TAGS):
                title = " ".join(decode_entities(content).split())
    stack.add(decode_entities(html[position:]))
    return Page(stack.path[0], title, "\n".join(styles))
