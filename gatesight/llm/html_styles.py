"""Resolve the CSS cascade of a page's embedded styles for the properties that affect its text.

Supports tag, class, ID, `[name]` and `[name=value]` selectors with descendant and child
combinators. Matching is top-down: each element passes the compound selectors matched so far to
its children, so no ancestor is visited twice. Unsupported selectors never match.
"""

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import count
from typing import NamedTuple

from gatesight.llm.html_tree import Element, matches_all_screens

_UNIVERSAL_SELECTOR = "*"
_INLINE_SPECIFICITY = (float("inf"),)

_COMMENT = re.compile(r"/\*.*?(?:\*/|\Z)|<!--|-->", re.DOTALL)
_MEDIA_RULE = re.compile(r"\s*@media\b(.*)", re.DOTALL | re.IGNORECASE)
_DECLARATION = re.compile(
    r"(?:^|;)\s*(display|visibility|white-space)\s*:\s*([\w-]+)\s*(!?)"
)
_QUALIFIER = re.compile(r"""[.#][\w-]++|\[[\w-]++(?:=["']?[\w-]++["']?)?\]""")
_COMPOUND = re.compile(rf"(\*|[\w-]++)?((?:{_QUALIFIER.pattern})*)")


class AncestorMatches(NamedTuple):
    """IDs of the compound selectors matched by an element's parent and by any of its ancestors."""

    parent: frozenset[int] = frozenset()
    ancestors: frozenset[int] = frozenset()


class _CompoundSelector(NamedTuple):
    """Conditions on a single element. Only a selector's last compound holds the declarations."""

    number: int
    combinator: str
    names: frozenset[str]
    declarations: Sequence[tuple]

    def follows(self, ancestor_matches: AncestorMatches) -> bool:
        matched_ids = (
            ancestor_matches.parent
            if self.combinator == ">"
            else ancestor_matches.ancestors
        )
        return not self.combinator or self.number - 1 in matched_ids


class Cascade:
    """Style sheet rules, with each compound selector indexed by one of its simple selectors."""

    def __init__(self, sheets: Sequence[str]):
        self._parts: dict[str, list[_CompoundSelector]] = defaultdict(list)
        self._numbers = count()
        rules = (rule for sheet in sheets for rule in _iter_top_level_rules(sheet))
        for order, (selectors, body) in enumerate(rules):
            if declarations := _DECLARATION.findall(body.lower()):
                for selector in selectors:
                    self._add(_parse_compound_selectors(selector), declarations, order)

    def style(
        self, element: Element, ancestor_matches: AncestorMatches
    ) -> tuple[dict[str, str], AncestorMatches]:
        """Return the element's cascaded values and the ancestor matches for its children."""
        declarations = []
        if inline_style := element.attributes.get("style"):
            declarations += _parse_declarations(
                _DECLARATION.findall(inline_style.lower()), _INLINE_SPECIFICITY
            )
        if self._parts:
            selectors = _get_simple_selectors(element)
            candidates = (
                part for selector in selectors for part in self._parts.get(selector, ())
            )
            matched = [
                part
                for part in candidates
                if part.names <= selectors and part.follows(ancestor_matches)
            ]
            declarations += (
                declaration for part in matched for declaration in part.declarations
            )
            prefix_ids = frozenset(
                part.number for part in matched if not part.declarations
            )
            ancestor_matches = AncestorMatches(
                prefix_ids, ancestor_matches.ancestors | prefix_ids
            )
        declarations.sort(key=lambda declaration: declaration[0])
        return {name: value for _, name, value in declarations}, ancestor_matches

    def _add(
        self, compounds: Sequence[tuple], declarations: Sequence[tuple], order: int
    ) -> None:
        prefixes = [
            name[0]
            for _, names in compounds
            for name in names
            if name != _UNIVERSAL_SELECTOR
        ]
        id_count, class_count = prefixes.count("#"), prefixes.count(
            "."
        ) + prefixes.count("[")
        rule_declarations = _parse_declarations(
            declarations,
            (id_count, class_count, len(prefixes) - id_count - class_count, order),
        )
        for position, (combinator, names) in enumerate(compounds, 1):
            part_declarations = rule_declarations if position == len(compounds) else ()
            part = _CompoundSelector(
                next(self._numbers), combinator, frozenset(names), part_declarations
            )
            self._parts[names[-1]].append(part)


def _iter_top_level_rules(sheet: str) -> Iterator[tuple[list[str], str]]:
    """Yield the selectors and body of each rule that applies unconditionally."""
    tokens = re.split("([{}])", _COMMENT.sub("", sheet))
    active_stack = [True]
    for i in range(1, len(tokens), 2):
        if tokens[i] == "{":
            prelude = tokens[i - 1].rpartition(";")[2]
            media = _MEDIA_RULE.match(prelude)
            if active_stack[-1] and not media:
                yield _split_selectors(prelude), tokens[i + 1]
            active_stack.append(
                active_stack[-1] and bool(media) and matches_all_screens(media[1])
            )
        elif len(active_stack) > 1:
            active_stack.pop()


def _split_selectors(selector_list: str) -> list[str]:
    """Split a selector list, skipping fragments that start inside e.g. `:not(a, b, c)`."""
    selectors, depth = [], 0
    for fragment in selector_list.split(","):
        if depth == 0:
            selectors.append(fragment)
        depth += fragment.count("(") - fragment.count(")")
    return selectors


def _parse_compound_selectors(selector: str) -> list[tuple[str, list[str]]]:
    """Return (preceding combinator, simple selectors) for each compound, or [] if unsupported."""
    compounds, combinator = [], ""
    for token in selector.replace(">", " > ").split():
        if token == ">" and combinator == " ":
            combinator = ">"
        elif compound := _COMPOUND.fullmatch(token):
            qualifiers = _QUALIFIER.findall(re.sub("[\"']", "", compound[2]))
            compounds.append(
                (
                    combinator,
                    [(compound[1] or _UNIVERSAL_SELECTOR).lower(), *qualifiers],
                )
            )
            combinator = " "
        else:
            return []
    return compounds if combinator == " " else []


def _get_simple_selectors(element: Element) -> set[str]:
    """Return every simple selector that the element matches."""
    attributes = element.attributes
    return {
        _UNIVERSAL_SELECTOR,
        element.tag,
        f"#{attributes.get('id', '')}",
        *(f".{name}" for name in attributes.get("class", "").split()),
        *(f"[{name}]" for name in attributes),
        *(f"[{name}={value}]" for name, value in attributes.items()),
    }


def _parse_declarations(
    declarations: Sequence[tuple], specificity: tuple
) -> list[tuple]:
    """Return a (precedence, name, value) tuple for each declaration."""
    return [
        ((bool(important), specificity), name, value)
        for name, value, important in declarations
    ]
