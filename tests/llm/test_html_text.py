"""Tests for HTML text extraction. The pages are synthetic, and some are deliberately malformed."""

import re
from html.parser import HTMLParser

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gatesight.llm import queries
from gatesight.llm.html_layout import MAX_PADDING, render
from gatesight.llm.html_text import with_page_text
from gatesight.llm.html_tree import Page
from tests.llm.helpers import find_plan_nodes, collect_records, read_records, table

LAYOUT_CASES = {
    "<h1>Title</h1><p>One\n  two <b> bold</b>er<p>Next": "Title\n\nOne two bolder\n\nNext",
    "<div>a</div><div><div>b</div></div>c": "a\nb\nc",
    "a<br>b<br><br>c</p>d": "a\nb\n\nc\n\nd",
    "<p>a<br></p><p><br>b": "a\n\nb",
    "<pre>\n x  y\n\n  z</pre>after": " x  y\n\n  z\n\nafter",
    "a &amp; b &lt;c&gt; &#233;&nbsp;&copy 1 < 2": "a & b <c> é © 1 < 2",
    "<ul><li>a<ul><li>b<br>c</ul><li>d</ul>": "- a\n  - b\n    c\n- d",
    "<ol start=9><li>a<li hidden>x<li>b<br>c<li value=3>d<li>e": "9. a\n10. b\n    c\n3. d\n4. e",
    "<ol reversed><li>a<li>b</ol>": "2. a\n1. b",
    "<ol type=a start=26><li>x<li>y<li value=0>z": "z. x\naa. y\n0. z",
    "<ol type=I start=1994><li>x<ol><li>y</ol><li type=i>z": "MCMXCIV. x\n         1. y\nmcmxcv. z",
    "hy&shy;phen": "hyphen",
    "<svg><text><![CDATA[a > <b> &amp;]]></text></svg>!": "a > <b> &amp;!",
    "<dl><dt>term<dd>sense<dt>more</dl><blockquote>q": "term\n    sense\nmore\n\n    q",
    "<table><caption>T<tr><th>Name<th>N<tr><td>a<td>10</table>": "T\nName | N\na    | 10",
    "<table><td>漢字<td>x<tr><td>abc<td>y": "漢字 | x\nabc  | y",
    "<table><tr><td rowspan=2>a<td>b<td>c<tr><td colspan=2>wide": "a | b | c\n  | wide",
    "<table><tr><td>a<br>bb<td>c<tr><td><td>d": "a  | c\nbb\n   | d",
    "<table>stray<form><tr hidden><td>x<tr><td>a<td><table><td>b<td>c</table>": "stray\na | b | c",
    "<td>no</td><td>table": "notable",
    "<b>a<p>b</b>c</p>d": "a\n\nbc\n\nd",
    "<a title='x>y' href=a/b>link</a><img alt=\"cut off": "link",
}

HIDDEN_TEXT_CASES = [
    "<head><title>x</title><meta charset=utf-8></head>",
    "<script>if (a < b) x = '</p><!--'</script><style>p{}</style>",
    "<!-- x --><!--><?xml x?><![CDATA[x]]>",
    "<template><td>x</template><noscript>x</noscript><dialog>x</dialog>",
    "<p hidden>x<p>",
    "<ul><li style='color:red; DISPLAY: none'>x<li></ul>",
    "<span style='visibility:hidden'>x</span>",
    "<svg><title>x</title><defs/><desc>x</desc></svg>",
    "<i class='a b'>x</i><u id=c>x</u><style>/* } */ i.b, #c { display: none }</style>",
    "<style>.a{display:none!important}</style><i class=a style='display:inline'>x</i>",
    "<script><!-- document.write('<SCRIPT>x</script>'); x --></script>",
    "<style>@media only screen, print { b { color: red } i { display: none } }</style><i>x</i>",
    "<style media='Screen, print'><!-- i { display: none } --></style><i>x</i>",
]

VISIBLE_TEXT_CASES = [
    "<head><title>x</title>seen",
    "<svg><title/><style /><script href='a'/></svg>seen",
    "<script>x = '<script>'</script><script><!--> '<script>'</script>seen",
    "<style>@media screen and (max-width: 9px) { @media all { p {display: none} }}</style><p>seen",
    "<div style='visibility:hidden'>x<b style='visibility:visible'>seen</b></div>",
    "<style>@media print { p { display: none } } div p { display: none }</style><p>seen",
    "<style>.a{display:none} #b{display:block}</style><p class=a id=b>seen",
    "<p aria-hidden=true data-x='hidden'>seen</body></html>",
]

FRAGMENTS = [
    f"<{slash}{tag}>"
    for tag in "p div b ul ol li table tr td th caption tbody pre br h1 dd a form select".split()
    for slash in ("", "/")
]


@pytest.mark.parametrize("source", LAYOUT_CASES)
def test_layout(source):
    assert render(Page(source)) == LAYOUT_CASES[source]


@pytest.mark.parametrize(
    "source", [*(case + "seen" for case in HIDDEN_TEXT_CASES), *VISIBLE_TEXT_CASES]
)
def test_visibility(source):
    assert render(Page(source)) == "seen"


@settings(deadline=None, database=None, max_examples=500)
@given(st.lists(st.sampled_from([*FRAGMENTS, "<td colspan=3 rowspan=2>"]), max_size=40))
def test_malformed_html_renders_each_word_exactly_once(fragments):
    text = render(Page("".join(f"{tag} w{n} " for n, tag in enumerate(fragments))))
    assert sorted(map(int, re.findall(r"w(\d+)", text))) == list(range(len(fragments)))


@pytest.mark.parametrize(
    "opening", ["<div>", "<b>", "<ul><li>", "<table><td>", "<blockquote>"]
)
def test_deep_nesting_preserves_text(opening):
    assert render(Page(f"{opening}x " * 3_000)).count("x") == 3_000


@pytest.mark.parametrize(("depth", "columns"), [(1, 5_000), (50, 100)])
def test_padding_is_bounded_for_multiline_cell_in_wide_table(depth, columns):
    text = render(Page(f"<table>{'<td>wide' * columns}<td>" * depth + "x<br>" * 2_000))
    assert (text.count("wide"), text.count("x")) == (depth * columns, 2_000)
    assert max(map(len, text.splitlines()[1:])) < 2 * MAX_PADDING


SELECTOR_HTML = (
    "<nav id=top class='a b'><i>1</i><b><i data-x=off>2</i></b></nav><i class=a>3</i>"
)


@pytest.mark.parametrize(
    ("sheet", "shown"),
    [
        ("nav i {display: none}", "3"),
        ("NAV>i {display: none}", "23"),
        ("html body > i {display: none}", "12"),
        ("nav > * > i {display: none}", "13"),
        (".a.b {display: none}", "3"),
        (".a .a, b nav, nav + i, i:hover, nav >, > i {display: none}", "123"),
        ("p:not(u, i, s) {display: none}", "123"),
        ("[data-x] {display: none}", "13"),
        ("i[data-x='off'] {visibility: hidden}", "13"),
        ("[data-x=on] {display: none}", "123"),
        ("nav b i {display: inline} nav i {display: none}", "23"),
        ("#top i {display: none} .a.b b i {display: inline}", "3"),
        ("#top i {display: none} b i {display: inline !important}", "23"),
        ("body {display: none}", "123"),
    ],
)
def test_css_selector_matching_and_precedence(sheet, shown):
    assert (
        "".join(render(Page(f"<style>{sheet}</style>{SELECTOR_HTML}")).split()) == shown
    )


def test_long_selector_does_not_backtrack_on_deep_nesting():
    sheet = f"<style>nav {'div ' * 50}p {{display: none}} {'div ' * 50}b {{display: none}}</style>"
    assert render(Page(f"{sheet}{'<div>' * 150}<p>shown<b>hidden")) == "shown"


def test_closed_details_element_shows_only_first_summary():
    content = "<summary>a</summary>b<summary>c</summary></details>d"
    assert render(Page(f"<details>{content}")) == "a\nd"
    assert render(Page(f"<details open>{content}")) == "a\nb\nc\nd"


def test_handles_edge_case_rows(spark):
    sources = [
        None,
        "",
        "<title> A\r\nb </title>c",
        "<p>word" * 100_000,
        "<a " * 200_000,
    ]
    sources += ["&#" + "9" * 5_000, "<title> A\r\nb </title>c"]
    schema = "page_id int, html string, text int, title int"
    pages_df = table(
        spark, schema, [(n, source, 1, 2) for n, source in enumerate(sources)]
    )
    assert [
        (row["title"], row["text"])
        for row in collect_records(with_page_text(pages_df), "page_id")
    ] == [
        (None, ""),
        (None, ""),
        ("A b", "c"),
        (None, "\n\n".join(["word"] * 100_000)),
        (None, ""),
        (None, "\N{REPLACEMENT CHARACTER}"),
        ("A b", "c"),
    ]
    assert with_page_text(table(spark, schema, [])).count() == 0


class BodyTextParser(HTMLParser):
    """Extract a page's body text, without whitespace, using the standard library parser."""

    def __init__(self, source: str):
        super().__init__()
        self.characters = ""
        self.feed(source.partition("<body>")[2])
        self.close()

    def handle_data(self, data: str) -> None:
        self.characters += "".join(data.split())


def test_preserves_all_visible_text_in_sample_pages(spark, corpus_dir):
    sources = {row["page_id"]: row["html"] for row in read_records(corpus_dir, "pages")}
    result_df = queries.page_texts(spark, corpus_dir)
    assert not find_plan_nodes(result_df, "Exchange")
    rows = collect_records(result_df)
    assert len(rows) == len(sources) and all(
        row["title"] and row["n_chars"] for row in rows
    )
    for row in (row for row in rows if sources[row["page_id"]].endswith("</html>")):
        stripped_text = re.sub(r"(?m)^- |\s", "", row["text"])
        assert stripped_text == BodyTextParser(sources[row["page_id"]]).characters
