"""Extract the visible text of web pages, formatted as in a text-based browser."""

import pyarrow as pa
from pyspark.sql import DataFrame

from gatesight.llm.blocks import TextFunction, with_text_columns
from gatesight.llm.html_layout import render
from gatesight.llm.html_tree import Page


def with_page_text(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """Add each page's `title` (null if missing) and visible `text`, without a shuffle.

    Block elements start new lines; blank lines separate paragraphs, headings, lists and tables.
    List items get markers and indentation, table cells are aligned, and preformatted text is
    preserved. Scripts, comments, the head, the body of closed `<details>` and anything hidden by
    `hidden`, inline styles or embedded style sheets are excluded. Visible menus and footers remain.

    Accepts any string: malformed markup is repaired as in a browser, and null yields empty text.
    """
    extractor = TextFunction(
        {"title": "string", "text": "string"}, lambda: _extract_page_text
    )
    return with_text_columns(pages, html_col, extractor)


def _extract_page_text(sources: pa.Array) -> dict:
    titles, texts = [], []
    for source in sources.to_pylist():
        source = source.removeprefix("\N{BYTE ORDER MARK}").replace("\0", "")
        page = Page(source.replace("\r\n", "\n").replace("\r", "\n"))
        titles.append(page.title)
        texts.append(render(page))
    return {"title": titles, "text": texts}
