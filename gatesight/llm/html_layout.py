"""Render the visible content of an HTML page as plain text."""

import re
import unicodedata
from collections.abc import Iterator, Sequence
from itertools import accumulate
from string import ascii_lowercase
from typing import NamedTuple

from gatesight.llm.html_styles import Cascade, AncestorMatches
from gatesight.llm.html_tree import (
    BLOCK_TAGS,
    CELL_TAGS,
    HEADING_TAGS,
    LIST_TAGS,
    Element,
    Page,
    tag_set,
)

# A wider cell shifts the rest of its row to the right instead of widening the whole column.
MAX_COLUMN_WIDTH = 60
MAX_CELL_SPAN = 100
COLUMN_SEPARATOR = " | "

# Maximum padding per cell line, even in nested tables. This keeps the output size proportional
# to the page size rather than to a table's width times its height.
MAX_PADDING = 400

# User-agent style sheet defaults: hidden tags, preformatted tags and tags with vertical margins.
_HIDDEN_TAGS = tag_set(
    """audio canvas datalist defs desc iframe metadata noembed noframes noscript rp script style
    template title video"""
)
_PREFORMATTED_TAGS = tag_set("listing pre textarea xmp")
_MARGIN_TAGS = (
    HEADING_TAGS
    | LIST_TAGS
    | tag_set("blockquote dl figure hr listing p pre table xmp")
)
_LINE_BREAK_TAGS = (
    BLOCK_TAGS | CELL_TAGS | tag_set("caption optgroup option textarea tr")
)
_INDENTS = {"blockquote": "    ", "dd": "    "}

# Roman numerals in descending order. Out-of-range list numbers fall back to decimal.
_ROMAN_NUMERALS = {
    "m": 1000,
    "cm": 900,
    "d": 500,
    "cd": 400,
    "c": 100,
    "xc": 90,
    "l": 50,
    "xl": 40,
    "x": 10,
    "ix": 9,
    "v": 5,
    "iv": 4,
    "i": 1,
}
_MAX_ROMAN = 3_999

_WHITE_SPACE = re.compile(r"[ \t\n\r\f]{2,}|[\t\n\r\f]")


def render(page: Page) -> str:
    """Return all visible text, with paragraph spacing, list markers and aligned tables."""
    cascade = Cascade(page.style_sheets)
    ancestor_matches = AncestorMatches()
    # Keep <html> and <body> visible: a page that hides them relies on a script to reveal them.
    for root_element in (Element("html"), page.root):
        _, ancestor_matches = cascade.style(root_element, ancestor_matches)
    return "\n".join(
        _Layout(cascade).lines_of(page.root.children, _Context(ancestor_matches))
    )


class _Context(NamedTuple):
    """Inherited layout state. `counter` holds the next number and the step of an ordered list."""

    lineage: AncestorMatches
    visible: bool = True
    preformatted: bool = False
    in_item: bool = False
    counter: list[int] | None = None
    numbering: str = "1"


class _Cell(NamedTuple):
    column: int
    span: int
    lines: list[str]


class _Flow:
    """Line buffer for one layout box. Margins between blocks collapse to at most one blank line."""

    def __init__(self):
        self.lines: list[str] = []
        self._line: list[str] = []
        self._blank_due = False

    def add_text(self, text: str, preformatted: bool) -> None:
        text = text.replace("\N{SOFT HYPHEN}", "")
        if preformatted:
            first_line, *remaining_lines = text.split("\n")
            self._line.append(first_line)
            for line in remaining_lines:
                self.break_line()
                self._line.append(line)
            return
        text = _WHITE_SPACE.sub(" ", text)
        if not self._line or self._line[-1].endswith(" "):
            text = text.lstrip(" ")
        if text:
            self._line.append(text)

    def add_lines(self, lines: Sequence[str]) -> None:
        if lines:
            if self._blank_due and self.lines and self.lines[-1]:
                self.lines.append("")
            self.lines += lines
            self._blank_due = False

    def break_line(self, even_if_empty: bool = True) -> None:
        line = "".join(self._line).replace("\xa0", " ").rstrip()
        self._line.clear()
        if line:
            self.add_lines([line])
        elif even_if_empty and self.lines and not self._blank_due:
            self.lines.append("")

    def end_block(self, spaced: bool) -> None:
        self.break_line(even_if_empty=False)
        while spaced and self.lines and not self.lines[-1]:
            self.lines.pop()
        self._blank_due |= spaced


class _Layout:
    def __init__(self, cascade: Cascade):
        self._cascade = cascade

    def lines_of(self, nodes: Sequence, context: _Context) -> list[str]:
        flow = _Flow()
        self._fill(flow, nodes, context)
        flow.end_block(spaced=True)
        return flow.lines

    def _fill(self, flow: _Flow, nodes: Sequence, parent_context: _Context) -> None:
        for node in nodes:
            if isinstance(node, str):
                flow.add_text(
                    node if parent_context.visible else " ", parent_context.preformatted
                )
                continue
            display, context = self._style(node, parent_context)
            if display == "none":
                continue
            if node.tag == "br":
                flow.break_line()
            elif display.startswith(("inline", "contents")) and node.tag != "table":
                self._fill(flow, node.children, context)
            else:
                has_margin = node.tag in _MARGIN_TAGS and not (
                    node.tag in LIST_TAGS and context.in_item
                )
                flow.end_block(has_margin)
                self._fill_block(flow, node, context)
                flow.end_block(has_margin)

    def _fill_block(self, flow: _Flow, block: Element, context: _Context) -> None:
        if block.tag == "table":
            non_cell_lines, rows = [], []
            self._gather_rows(block.children, context, non_cell_lines, rows)
            flow.add_lines(non_cell_lines + _align_columns(_place_cells(rows)))
        elif block.tag == "li":
            marker = _format_list_marker(block, context.counter, context.numbering)
            child_context = context._replace(in_item=True)
            flow.add_lines(
                _indent_lines(self.lines_of(block.children, child_context), marker)
            )
        elif block.tag in _INDENTS:
            flow.add_lines(
                _indent_lines(
                    self.lines_of(block.children, context), _INDENTS[block.tag]
                )
            )
        elif block.tag in LIST_TAGS:
            numbering = block.attributes.get("type", "1")
            child_context = context._replace(
                counter=_init_list_counter(block), numbering=numbering
            )
            self._fill(flow, block.children, child_context)
        elif block.tag == "details" and "open" not in block.attributes:
            self._fill(flow, _find_children(block, "summary")[:1], context)
        else:
            self._fill(flow, block.children, context)

    def _gather_rows(
        self,
        nodes: Sequence,
        parent_context: _Context,
        non_cell_lines: list,
        rows: list,
    ) -> None:
        """Render table cells into `rows`. Captions and other non-cell content go above the grid."""
        for node in nodes:
            if isinstance(node, str) or not _contains_cells(node):
                non_cell_lines += self.lines_of([node], parent_context)
                continue
            display, context = self._style(node, parent_context)
            if display == "none":
                continue
            if node.tag == "tr" or not rows:
                rows.append([])
            if node.tag in CELL_TAGS:
                rows[-1].append((node, self.lines_of(node.children, context)))
            else:
                self._gather_rows(node.children, context, non_cell_lines, rows)

    def _style(self, element: Element, context: _Context) -> tuple[str, _Context]:
        """Return the element's CSS `display` value and the context its children inherit."""
        tag, attributes = element.tag, element.attributes
        if tag in _HIDDEN_TAGS:
            return "none", context
        style, ancestor_matches = self._cascade.style(element, context.lineage)
        if ancestor_matches != context.lineage:
            context = context._replace(lineage=ancestor_matches)

        is_hidden = "hidden" in attributes or (
            tag == "dialog" and "open" not in attributes
        )
        display = (
            "none" if is_hidden else "block" if tag in _LINE_BREAK_TAGS else "inline"
        )
        if style.get("visibility") in ("visible", "hidden", "collapse"):
            context = context._replace(visible=style["visibility"] == "visible")
        if white_space := style.get(
            "white-space", "pre" if tag in _PREFORMATTED_TAGS else None
        ):
            context = context._replace(
                preformatted=white_space.startswith(("pre", "break"))
            )
        return style.get("display", display), context


def _find_children(element: Element, tag: str) -> list[Element]:
    return [
        node
        for node in element.children
        if isinstance(node, Element) and node.tag == tag
    ]


def _parse_int_attribute(element: Element, attribute: str, default: int) -> int:
    match = re.match(r"\s*(-?[0-9]{1,9})", element.attributes.get(attribute, ""))
    return int(match[1]) if match else default


def _init_list_counter(block: Element) -> list[int] | None:
    if block.tag != "ol":
        return None
    if "reversed" in block.attributes:
        return [
            _parse_int_attribute(block, "start", len(_find_children(block, "li"))),
            -1,
        ]
    return [_parse_int_attribute(block, "start", 1), 1]


def _format_list_marker(
    item: Element, counter: list[int] | None, numbering: str
) -> str:
    if counter is None:
        return "- "
    number = _parse_int_attribute(item, "value", counter[0])
    counter[0] = number + counter[1]
    return f"{_format_list_number(number, item.attributes.get('type', numbering))}. "


def _format_list_number(number: int, numbering: str) -> str:
    """Format a number as letters (a, A) or Roman numerals (i, I), falling back to decimal."""
    label, remainder = "", number
    while numbering in ("a", "A") and remainder > 0:
        remainder, letter_index = divmod(remainder - 1, len(ascii_lowercase))
        label = ascii_lowercase[letter_index] + label
    if numbering in ("i", "I") and 0 < number <= _MAX_ROMAN:
        for numeral, value in _ROMAN_NUMERALS.items():
            repeats, remainder = divmod(remainder, value)
            label += numeral * repeats
    return (label.upper() if numbering.isupper() else label) or str(number)


def _indent_lines(lines: Sequence[str], prefix: str) -> list[str]:
    hanging_indent = " " * len(prefix)
    return [
        line and (hanging_indent if i else prefix) + line
        for i, line in enumerate(lines)
    ]


def _contains_cells(element: Element) -> bool:
    if element.tag in CELL_TAGS or element.tag == "tr":
        return True
    children = (node for node in element.children if isinstance(node, Element))
    return element.tag != "table" and any(map(_contains_cells, children))


def _place_cells(
    rows: Sequence[Sequence[tuple[Element, list[str]]]],
) -> list[list[_Cell]]:
    """Assign each cell to the next column not occupied by a rowspan, omitting empty cells."""
    grid, occupied_until = [], {}
    for row_index, row in enumerate(rows):
        cells, column = [], 0
        for element, lines in row:
            while occupied_until.get(column, 0) > row_index:
                column += 1
            colspan, rowspan = (
                min(max(_parse_int_attribute(element, name, 1), 1), MAX_CELL_SPAN)
                for name in ("colspan", "rowspan")
            )
            occupied_until.update(
                dict.fromkeys(range(column, column + colspan), row_index + rowspan)
            )
            if lines:
                cells.append(_Cell(column, colspan, lines))
            column += colspan
        grid.append(cells)
    return grid


def _align_columns(grid: Sequence[Sequence[_Cell]]) -> list[str]:
    """Render the grid as lines of text with left-aligned columns."""
    cells = sorted((cell for row in grid for cell in row), key=lambda cell: cell.span)
    widths = [0] * max((cell.column + cell.span for cell in cells), default=0)
    for column, span, lines in cells:
        required_width = min(max(map(_display_width, lines)), MAX_COLUMN_WIDTH) + len(
            COLUMN_SEPARATOR
        )
        widths[column + span - 1] += max(
            required_width - sum(widths[column : column + span]), 0
        )
    offsets = [0, *accumulate(widths)]

    aligned_lines = []
    for row in filter(None, grid):
        height = max(len(cell.lines) for cell in row)
        line_parts, line_widths = [[] for _ in range(height)], [0] * height
        for column, _, lines in row:
            for i, line in enumerate(lines):
                padding = min(
                    offsets[column] - line_widths[i], MAX_PADDING - 2 * line.count("  ")
                )
                prefix = COLUMN_SEPARATOR.rjust(padding) if offsets[column] else ""
                line_parts[i] += [prefix, line]
                line_widths[i] += len(prefix) + _display_width(line)
        aligned_lines += ["".join(line).rstrip() for line in line_parts]
    return aligned_lines


def _display_width(line: str) -> int:
    """Return the number of columns a line occupies in a monospace font."""
    if line.isascii():
        return len(line)
    base_chars = (char for char in line if not unicodedata.combining(char))
    return sum(
        2 if unicodedata.east_asian_width(char) in ("W", "F") else 1
        for char in base_chars
    )
