"""Parse HTML into an element tree, inferring omitted tags as a browser would."""

import html
import re
from collections.abc import Collection
from dataclasses import dataclass, field

# Maximum nesting depth. As in browsers, elements beyond the limit become siblings.
MAX_DEPTH = 200


def tag_set(names: str) -> frozenset[str]:
    """Build a set from whitespace-separated tag names."""
    return frozenset(names.split())


# Element categories from the HTML standard.
HEADING_TAGS = tag_set("h1 h2 h3 h4 h5 h6")
LIST_TAGS = tag_set("dir menu ol ul")
CELL_TAGS = tag_set("td th")
ROW_GROUP_TAGS = tag_set("tbody tfoot thead")
BLOCK_TAGS = (
    HEADING_TAGS
    | LIST_TAGS
    | tag_set(
        """address article aside blockquote center dd details dialog div dl dt fieldset figcaption
    figure footer form header hgroup hr legend li listing main nav p pre search section summary
    table xmp"""
    )
)
_TABLE_PART_TAGS = CELL_TAGS | ROW_GROUP_TAGS | tag_set("caption colgroup tr")
_VOID_TAGS = tag_set(
    "area base br col embed frame hr img input link meta param source track wbr"
)
_RAW_TEXT_TAGS = tag_set("iframe noembed noframes noscript script style xmp")
_ESCAPABLE_TEXT_TAGS = tag_set("textarea title")
_FOREIGN_TAGS = tag_set("math svg")
_SCOPE_TAGS = CELL_TAGS | tag_set("applet button caption marquee object table template")
_STRUCTURAL_TAGS = BLOCK_TAGS | _SCOPE_TAGS | _TABLE_PART_TAGS

# These elements are implied in every page, so their explicit tags are ignored.
_IMPLIED_TAGS = tag_set("body head html")

# Map each start tag to (open tags it implicitly closes, scope boundaries that stop the search).
_TABLE_SCOPE_TAGS = tag_set("table template")
_LIST_SCOPE_TAGS = _STRUCTURAL_TAGS - tag_set("address div p")
_IMPLIED_END_TAGS = {
    "a": (tag_set("a"), _STRUCTURAL_TAGS),
    "li": (tag_set("li"), _LIST_SCOPE_TAGS),
    "option": (tag_set("option"), _STRUCTURAL_TAGS | tag_set("select")),
    "optgroup": (tag_set("optgroup option"), _STRUCTURAL_TAGS | tag_set("select")),
    "tr": (_TABLE_PART_TAGS - ROW_GROUP_TAGS, _TABLE_SCOPE_TAGS),
    **dict.fromkeys(tag_set("dd dt"), (tag_set("dd dt"), _LIST_SCOPE_TAGS)),
    **dict.fromkeys(
        tag_set("rp rt"), (tag_set("rp rt"), _STRUCTURAL_TAGS | tag_set("ruby"))
    ),
    **dict.fromkeys(
        CELL_TAGS, (CELL_TAGS | tag_set("caption colgroup"), _TABLE_SCOPE_TAGS)
    ),
    **dict.fromkeys(
        ROW_GROUP_TAGS | tag_set("caption colgroup"),
        (_TABLE_PART_TAGS, _TABLE_SCOPE_TAGS),
    ),
}

# Each branch also accepts markup truncated at the end of the input, so matching never backtracks.
_MARKUP = re.compile(
    r"""<(?: (?P<closes>/?) (?P<tag>[a-zA-Z][^\s/>]*)
             (?P<attributes>(?:[^>=]+ | =\s*(?:"[^"]*"?|'[^']*'?)?)*) >?
           | !--(?:-?>|.*?(?:--!?>|\Z))
           | [!?/][^>]*>? )""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"?|'([^']*)'?|(\S*)))?""")
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?:[\s/][^>]*)?(?:>|\Z)|\Z", re.IGNORECASE)
    for tag in _RAW_TEXT_TAGS | _ESCAPABLE_TEXT_TAGS
}
_SCRIPT_DELIMITERS = re.compile(r"<!(?=--)|-->|</?script(?=[\s/>])", re.IGNORECASE)
_CDATA = re.compile(r"<!\[CDATA\[(.*?)(?:\]\]>|\Z)", re.DOTALL)
_OVERLONG_REFERENCE = re.compile(r"&#[0-9]{100,};?")


def matches_all_screens(media: str) -> bool:
    """Return whether a media query list matches screens of every size."""
    queries = (
        " ".join(query.split()).removeprefix("only ")
        for query in media.lower().split(",")
    )
    return any(query in ("", "all", "screen") for query in queries)


@dataclass(slots=True)
class Element:
    """An HTML element whose children are elements and text nodes."""

    tag: str
    attributes: dict[str, str] = field(default_factory=dict)
    children: list = field(default_factory=list)


class Page:
    """An HTML page parsed from any string, with its `root` element, `title` and `style_sheets`."""

    def __init__(self, source: str):
        self.root = Element("body")
        self.title: str | None = None
        self.style_sheets: list[str] = []
        self._open = [self.root]
        pos = 0
        while markup := _MARKUP.search(source, pos):
            self._add_text(source[pos : markup.start()])
            tag = (markup["tag"] or "").lower()
            pos = markup.end()
            if markup[0].startswith("<![CDATA[") and self._innermost(_FOREIGN_TAGS):
                cdata = _CDATA.match(source, markup.start())
                self._open[-1].children.append(cdata[1])
                pos = cdata.end()
            if not tag or tag in _IMPLIED_TAGS:
                continue
            if markup["closes"]:
                self._end(tag)
            elif tag in _RAW_TEXT_END_PATTERNS and not self._closes_itself(
                tag, markup["attributes"]
            ):
                search_start = _find_script_end(source, pos) if tag == "script" else pos
                end_tag = _RAW_TEXT_END_PATTERNS[tag].search(source, search_start)
                self._add_text_element(
                    tag, markup["attributes"], source[pos : end_tag.start()]
                )
                pos = end_tag.end()
            else:
                self._start(tag, markup["attributes"])
        self._add_text(source[pos:])

    def _add_text(self, text: str) -> None:
        if text:
            self._open[-1].children.append(_decode_entities(text))

    def _add_text_element(self, tag: str, attributes: str, text: str) -> None:
        text = _decode_entities(text) if tag in _ESCAPABLE_TEXT_TAGS else text
        element = Element(tag, _parse_attributes(attributes), [text])
        self._open[-1].children.append(element)
        if tag == "style" and matches_all_screens(element.attributes.get("media", "")):
            self.style_sheets.append(text)
        elif (
            tag == "title" and self.title is None and not self._innermost(_FOREIGN_TAGS)
        ):
            self.title = " ".join(text.split())

    def _start(self, tag: str, attributes: str = "") -> None:
        if tag in _TABLE_PART_TAGS and not self._innermost(_TABLE_SCOPE_TAGS):
            return
        while tag in _IMPLIED_END_TAGS and self._close(*_IMPLIED_END_TAGS[tag]):
            pass
        if tag in BLOCK_TAGS:
            self._close(("p",), _SCOPE_TAGS)
        if tag in HEADING_TAGS and self._open[-1].tag in HEADING_TAGS:
            self._open.pop()
        if tag in CELL_TAGS and not self._innermost(("tr",), _TABLE_SCOPE_TAGS):
            self._start("tr")
        del self._open[MAX_DEPTH:]
        element = Element(tag, _parse_attributes(attributes))
        self._open[-1].children.append(element)
        if tag not in _VOID_TAGS and not self._closes_itself(tag, attributes):
            self._open.append(element)

    def _closes_itself(self, tag: str, attributes: str) -> bool:
        """Return whether a tag is self-closing. A trailing slash only counts in SVG and MathML."""
        return attributes.endswith("/") and (
            tag in _FOREIGN_TAGS or self._innermost(_FOREIGN_TAGS) > 0
        )

    def _end(self, tag: str) -> None:
        if tag == "br":
            self._start("br")
        elif tag == "template":
            self._close((tag,), ())
        elif tag in _TABLE_PART_TAGS or tag == "table":
            self._close((tag,), _TABLE_SCOPE_TAGS)
        elif tag in _STRUCTURAL_TAGS:
            if (
                not self._close(
                    HEADING_TAGS if tag in HEADING_TAGS else (tag,), _SCOPE_TAGS
                )
                and tag == "p"
            ):
                self._open[-1].children.append(Element("p"))
        elif depth := self._innermost((tag,), _SCOPE_TAGS):
            # Close a misnested inline element, but keep the block elements inside it open.
            self._open[depth:] = [
                element
                for element in self._open[depth:]
                if element.tag in _STRUCTURAL_TAGS
            ]

    def _innermost(
        self, target_tags: Collection[str], scope_tags: Collection[str] = ()
    ) -> int:
        """Return the depth of the innermost matching open element in scope, or 0 if none."""
        for depth in range(len(self._open) - 1, 0, -1):
            if self._open[depth].tag in target_tags:
                return depth
            if self._open[depth].tag in scope_tags:
                break
        return 0

    def _close(self, target_tags: Collection[str], scope_tags: Collection[str]) -> bool:
        if depth := self._innermost(target_tags, scope_tags):
            del self._open[depth:]
        return depth > 0


def _find_script_end(source: str, start: int) -> int:
    """Return the offset where a script ends, skipping end tags of scripts nested inside `<!--`."""
    in_comment = in_nested_script = False
    for match in _SCRIPT_DELIMITERS.finditer(source, start):
        delimiter = match[0].lower()
        if delimiter == "</script" and not in_nested_script:
            return match.start()
        if delimiter == "<!":
            in_comment = True
        elif delimiter == "-->":
            in_comment = in_nested_script = False
        else:
            in_nested_script = in_comment and delimiter == "<script"
    return len(source)


def _parse_attributes(attributes: str) -> dict[str, str]:
    """Parse attributes into a dict, keeping the first value for duplicate names."""
    matches = reversed(_ATTRIBUTE.findall(attributes))
    return {
        name.lower(): double_quoted or single_quoted or unquoted
        for name, double_quoted, single_quoted, unquoted in matches
    }


def _decode_entities(text: str) -> str:
    """Decode character references, replacing numeric ones that are too long for Python to parse."""
    if "&" not in text:
        return text
    return html.unescape(_OVERLONG_REFERENCE.sub("\N{REPLACEMENT CHARACTER}", text))
