"""Extract the visible text from HTML pages, preserving block breaks, list markers and table alignment.

No boilerplate removal is applied: menus and footers are visible, so they are kept. Pages are rendered within their
input partitions, without a shuffle.
"""

import math
import re
import unicodedata
from collections import Counter, defaultdict
from collections.abc import Iterator
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfspark.llm.columns import (
    with_column_no_inline,
    apply_elementwise,
    sanitize_utf8,
    unique_column_name,
)
from shelfspark.llm.html_tree import (
    BLOCK_TAGS,
    CELL_TAGS,
    HEADING_TAGS,
    LIST_TAGS,
    ROW_GROUP_TAGS,
    Element,
    decode_entities,
    parse_html,
)

# Default browser display behaviour for each element.
_FALLBACK_TAGS = frozenset(
    {"audio", "canvas", "iframe", "noembed", "noframes", "noscript", "rp", "video"}
)
_HIDDEN_TAGS = _FALLBACK_TAGS | {
    "datalist",
    "defs",
    "desc",
    "metadata",
    "script",
    "style",
    "template",
    "title",
}
_LINE_BREAK_TAGS = (
    BLOCK_TAGS | CELL_TAGS | {"caption", "legend", "optgroup", "option", "tr"}
)
_PARAGRAPH_BREAK_TAGS = (
    HEADING_TAGS | LIST_TAGS | {"blockquote", "dl", "figure", "hr", "p", "pre", "table"}
)
_PREFORMATTED_TAGS = frozenset({"listing", "pre", "textarea", "xmp"})
_INDENTED_TAGS = frozenset({"blockquote", "dd"})
_FORM_CONTROL_TAGS = frozenset({"button", "input"})
_NON_TEXT_INPUT_TYPES = frozenset(
    {"checkbox", "color", "file", "hidden", "image", "password", "radio", "range"}
)

# These limit only the padding, so it can't dominate the output size. A wider cell shifts the rest of its row right.
_MAX_INDENT = 64
_MAX_COLUMN_WIDTH = 80
_MAX_SPANNED_COLUMNS = 64
_CELL_SEPARATOR = " | "

_COLLAPSIBLE_WHITESPACE = re.compile(r"[\t\n\f\r ]{2,}|[\t\n\f\r]")
_DECLARATION = re.compile(
    r"(?:^|;)\s*+(display|opacity|visibility|white-space)\s*+:\s*+([a-z0-9.-]++)%?\s*+(!\s*+important)?"
)
_COMPOUND_SELECTOR = re.compile(r"([a-zA-Z][\w-]*+)?((?:[.#][\w-]++)*+)")
_CSS_COMMENT = re.compile(r"/\*.*?(?:\*/|\Z)", re.DOTALL)
_NUMBER = re.compile(r"\s*+(-?[0-9]{1,9})")


class _Declaration(NamedTuple):
    """A CSS declaration. Fields are in cascade order, so the declaration that compares greater takes precedence."""

    important: bool
    specificity: tuple[float, ...]
    rule: int
    name: str
    value: str


def _parse_declarations(block: str) -> list[_Declaration]:
    """Return each property's effective declaration, with inline-style specificity (higher than any selector)."""
    matches = sorted(
        _DECLARATION.findall(block.lower()), key=lambda groups: bool(groups[2])
    )
    by_name = {
        name: _Declaration(bool(important), (math.inf,), 0, name, value)
        for name, value, important in matches
    }
    return list(by_name.values())


def _parse_stylesheet(css: str) -> Iterator[tuple[frozenset[str], _Declaration]]:
    """Yield each declaration outside at-rules with the tag, ``.class`` and ``#id`` names its selector requires."""
    tokens = re.split("([{}])", _CSS_COMMENT.sub("", css))
    depth = 0
    selectors = ""
    for rule_idx, (text, brace) in enumerate(zip(tokens[::2], tokens[1::2])):
        if brace == "{" and depth == 0:
            selectors = text.rpartition(";")[2]
        elif brace == "}" and depth == 1 and (decls := _parse_declarations(text)):
            for selector in selectors.split(","):
                if (
                    compound := _COMPOUND_SELECTOR.fullmatch(selector.strip())
                ) and compound[0]:
                    tags = (compound[1] or "").lower().split()
                    qualifiers = compound[2]
                    names = frozenset(tags + re.findall(r"[.#][^.#]+", qualifiers))
                    specificity = (
                        qualifiers.count("#"),
                        qualifiers.count("."),
                        len(tags),
                    )
                    yield from (
                        (names, decl._replace(specificity=specificity, rule=rule_idx))
                        for decl in decls
                    )
        depth = depth + 1 if brace == "{" else max(depth - 1, 0)


class _StyleResolver:
    """Resolves element styles from unconditional CSS rules with compound selectors, such as ``div.ad#top``."""

    def __init__(self, css: str) -> None:
        effective = {
            (names, decl.name): decl
            for names, decl in sorted(_parse_stylesheet(css), key=lambda rule: rule[1])
        }
        name_counts = Counter(name for names, _ in effective for name in names)
        # Index each rule by its least frequent name, so each element is checked against few non-matching rules.
        self._rules = defaultdict(list)
        for (names, _), decl in effective.items():
            self._rules[min(names, key=name_counts.get)].append((names, decl))

    def of(self, element: Element) -> dict[str, str]:
        """Return an element's ``display``, plus its ``visibility`` and ``white-space`` if it sets them."""
        tag, attributes, _ = element
        if (
            tag in _HIDDEN_TAGS
            or "hidden" in attributes
            or (tag == "dialog" and "open" not in attributes)
        ):
            return {"display": "none"}
        style = {"display": "block" if tag in _LINE_BREAK_TAGS else "inline"}
        if tag in _PREFORMATTED_TAGS:
            style["white-space"] = "pre"
        decls = (
            _parse_declarations(attributes["style"]) if "style" in attributes else []
        )
        if self._rules:
            element_names = {
                tag,
                f"#{attributes.get('id', '')}",
                *(f".{name}" for name in attributes.get("class", "").split()),
            }
            decls += [
                decl
                for name in element_names
                for names, decl in self._rules.get(name, ())
                if names <= element_names
            ]
        for decl in sorted(decls):
            style[decl.name] = decl.value
        is_transparent = "opacity" in style and not style["opacity"].strip("0.")
        return {"display": "none"} if is_transparent else style


class _Flow(NamedTuple):
    """Inherited layout state. ``numbering`` holds the next item number of the enclosing ordered list."""

    indent: str = ""
    visible: bool = True
    preformatted: bool = False
    in_list: bool = False
    numbering: list[int] | None = None

    def styled(self, style: dict[str, str]) -> "_Flow":
        flow = self
        if style.get("visibility") in ("visible", "hidden", "collapse"):
            flow = flow._replace(visible=style["visibility"] == "visible")
        if "white-space" in style:
            flow = flow._replace(preformatted=style["white-space"].startswith("pre"))
        return flow

    def indented(self, width: int) -> "_Flow":
        return self._replace(indent=" " * min(len(self.indent) + width, _MAX_INDENT))


class _BlockEnd(NamedTuple):
    blank_line: bool
    ends_item: bool


class _LineBuffer:
    """Accumulates output lines. Blank lines and list markers are deferred until text follows them."""

    def __init__(self) -> None:
        self.finished: list[str] = []
        self.marker = ""
        self._parts: list[str] = []
        self._blank_lines = 0

    def write(self, text: str, flow: _Flow) -> None:
        if flow.preformatted:
            *complete_lines, text = text.split("\n")
            for line in complete_lines:
                self._append(line, flow)
                self.break_line()
        else:
            text = _COLLAPSIBLE_WHITESPACE.sub(" ", text)
            if not self._parts or self._parts[-1].endswith(" "):
                text = text.lstrip(" ")
        self._append(text, flow)

    def _append(self, text: str, flow: _Flow) -> None:
        if text and not self._parts:
            self._parts, self.marker = [self.marker.ljust(len(flow.indent))], ""
        if text:
            self._parts.append(text)

    def break_line(self) -> None:
        self._blank_lines += not self._parts
        self.end_block(False)

    def end_block(self, blank_line: bool) -> None:
        if self._parts and (line := "".join(self._parts).replace("\xa0", " ").rstrip()):
            self.finished += [""] * self._blank_lines * bool(self.finished) + [line]
            self._blank_lines = 0
        self._parts, self._blank_lines = [], max(self._blank_lines, blank_line)


def _get_int_attribute(element: Element, attribute: str, default: int) -> int:
    match = _NUMBER.match(element.attributes.get(attribute, ""))
    return int(match[1]) if match else default


def _display_width(line: str) -> int:
    """Return the number of columns a line occupies in a monospace font."""
    if line.isascii():
        return len(line)
    return sum(
        1 + (unicodedata.east_asian_width(c) in "WF")
        for c in line
        if not unicodedata.combining(c)
    )


def _contains_table(element: Element) -> bool:
    queue = list(element.children)
    for child in queue:
        if not isinstance(child, str):
            if child.tag == "table":
                return True
            queue.extend(child.children)
    return False


def _iter_visible_children(
    parent: Element, tags: set[str], flow: _Flow, styles: _StyleResolver
) -> Iterator[tuple[Element, _Flow]]:
    for child in parent.children:
        if (
            not isinstance(child, str)
            and child.tag in tags
            and (style := styles.of(child))["display"] != "none"
        ):
            yield child, flow.styled(style)


def _iter_table_rows(
    table: Element, flow: _Flow, styles: _StyleResolver
) -> Iterator[dict[int, str]]:
    """Yield each line of a table as text keyed by column. A spanning cell is placed in its first row and column."""
    groups = _iter_visible_children(table, ROW_GROUP_TAGS, flow, styles)
    for group, group_flow in sorted(
        groups, key=lambda pair: ["thead", "tbody", "tfoot"].index(pair[0].tag)
    ):
        next_free_row: dict[int, int] = {}
        for row_idx, (row, row_flow) in enumerate(
            _iter_visible_children(group, {"tr"}, group_flow, styles)
        ):
            lines, column = defaultdict(dict), 0
            for cell, cell_flow in _iter_visible_children(
                row, CELL_TAGS, row_flow, styles
            ):
                while next_free_row.get(column, 0) > row_idx:
                    column += 1
                cell_lines = list(filter(None, _render(cell, cell_flow, styles)))
                for line_idx, line in enumerate(
                    cell_lines
                    if column < _MAX_SPANNED_COLUMNS
                    else [" ".join(cell_lines)]
                ):
                    lines[line_idx][column] = line
                spanned = range(
                    column,
                    min(
                        column + max(_get_int_attribute(cell, "colspan", 1), 1),
                        _MAX_SPANNED_COLUMNS,
                    ),
                )
                next_free_row.update(
                    dict.fromkeys(
                        spanned, row_idx + _get_int_attribute(cell, "rowspan", 1)
                    )
                )
                column += max(len(spanned), 1)
            yield from lines.values()


def _render_table(table: Element, flow: _Flow, styles: _StyleResolver) -> Iterator[str]:
    for caption, caption_flow in _iter_visible_children(
        table, {"caption"}, flow, styles
    ):
        yield from _render(caption, caption_flow, styles)
    grid = list(_iter_table_rows(table, flow, styles))
    widths = defaultdict(int)
    for line in grid:
        for column, text in line.items():
            widths[column] = max(
                widths[column], min(_display_width(text), _MAX_COLUMN_WIDTH)
            )
    for line in grid:
        cells = [
            (line.get(column, ""), widths[column])
            for column in range(max(line) + 1)
            if column in widths
        ]
        yield _CELL_SEPARATOR.join(
            text + " " * (width - _display_width(text)) for text, width in cells
        )


def _render(root: Element, flow: _Flow, styles: _StyleResolver) -> list[str]:
    """Render an element's content as lines. A table with nested tables is treated as layout, with cells as blocks."""
    buffer = _LineBuffer()
    stack: list[tuple] = [(child, flow) for child in reversed(root.children)]
    while stack:
        node, flow = stack.pop()
        if isinstance(node, str):
            buffer.write(node if flow.visible else " ", flow)
            continue
        if isinstance(node, _BlockEnd):
            buffer.end_block(node.blank_line)
            buffer.marker = "" if node.ends_item else buffer.marker
            continue
        style = styles.of(node)
        if style["display"] == "none":
            continue
        tag, children, flow = node.tag, node.children, flow.styled(style)
        if not style["display"].startswith(("inline", "contents")):
            blank_line = tag in _PARAGRAPH_BREAK_TAGS and not flow.in_list
            buffer.end_block(blank_line)
            stack.append((_BlockEnd(blank_line, tag == "li"), flow))
            if tag == "li":
                flow = _start_list_item(node, flow, buffer)
        if tag == "br":
            buffer.break_line()
        elif tag in LIST_TAGS:
            flow = flow._replace(
                in_list=True,
                numbering=(
                    [_get_int_attribute(node, "start", 1)] if tag == "ol" else None
                ),
            )
        elif tag in _INDENTED_TAGS:
            flow = flow.indented(2)
        elif tag in _FORM_CONTROL_TAGS:
            children = [
                " ",
                *(children if tag == "button" else [_get_input_text(node)]),
                " ",
            ]
        elif tag == "details" and "open" not in node.attributes:
            children = [
                summary
                for summary, _ in _iter_visible_children(
                    node, {"summary"}, flow, styles
                )
            ][:1]
        elif tag in _PREFORMATTED_TAGS and children and isinstance(children[0], str):
            children = [children[0].removeprefix("\n"), *children[1:]]
        elif tag == "table" and not _contains_table(node):
            children = [
                "\n".join(_render_table(node, _Flow(visible=flow.visible), styles))
            ]
            flow = flow._replace(visible=True, preformatted=True)
        stack += [(child, flow) for child in reversed(children)]
    buffer.end_block(False)
    return buffer.finished


def _get_input_text(element: Element) -> str:
    """Return the text an input displays: its value, falling back to its placeholder."""
    if element.attributes.get("type", "").lower() in _NON_TEXT_INPUT_TYPES:
        return ""
    return decode_entities(
        element.attributes.get("value") or element.attributes.get("placeholder", "")
    )


def _start_list_item(item: Element, flow: _Flow, buffer: _LineBuffer) -> _Flow:
    """Set a list item's bullet or number, and indent its content to match."""
    marker = "- "
    if flow.numbering:
        number = _get_int_attribute(item, "value", flow.numbering[0])
        marker, flow.numbering[0] = f"{number}. ", number + 1
    buffer.marker = buffer.marker[: len(flow.indent)].ljust(len(flow.indent)) + marker
    return flow.indented(len(marker))


def render_page(html: str) -> tuple[str | None, str]:
    """Return a page's title (None if missing) and its visible text.

    Scripts, styles, comments and fallback content are omitted, as are elements hidden or made transparent by an
    attribute, an inline style or a CSS rule on their own tag, classes and id. Paragraphs, headings, lists and
    tables are separated by a blank line, other blocks by a line break, and form controls by a space. Whitespace
    is collapsed, except in preformatted text.
    """
    page = parse_html(
        html.removeprefix("\ufeff").replace("\r\n", "\n").replace("\0", "")
    )
    return page.title, "\n".join(
        _render(page.root, _Flow(), _StyleResolver(page.styles))
    )


def extract_text(pages_df: DataFrame, html_col: str = "html") -> DataFrame:
    """Add the ``title`` and ``text`` columns produced by ``render_page``.

    Null or empty HTML gives a null title and empty text. Malformed HTML and arbitrarily deep nesting are
    supported, and duplicate rows are preserved.
    """
    temp_col = unique_column_name(pages_df, "rendered")
    rendered = apply_elementwise(
        render_page, sanitize_utf8(html_col), "struct<title: string, text: string>"
    )
    output_cols = {field: F.col(temp_col)[field] for field in ("title", "text")}
    return (
        with_column_no_inline(pages_df, temp_col, rendered)
        .withColumns(output_cols)
        .drop(temp_col)
    )
