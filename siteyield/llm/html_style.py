"""CSS cascade resolution for the few properties that affect visibility and text layout.

Tag, class, id and attribute selectors are supported, with any combinator. Pseudo-classes and
media queries depend on the client, so rules that use them are ignored.

All selectors are stored in a single trie, where common prefixes share nodes. Each element is
tested only against the nodes reached by its ancestors and preceding siblings, not every rule.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

from siteyield.llm.html_tree import Element, Page

SUPPORTED_PROPERTIES = frozenset(
    {"display", "list-style-type", "text-align", "visibility", "white-space"}
)

_COMMENT_RE = re.compile(r"/\*.*?(?:\*/|\Z)", re.DOTALL)
_SELECTOR_PART_RE = re.compile(
    r"""(?P<name> [.\#][\w-]++ )
      | (?P<tag> [\w-]++ | \* )
      | \[ (?P<attribute> [\w-]++ ) (?: = (?P<value> "[^"]*+" | '[^']*+' | [\w-]++ ) )? \]
      | (?P<combinator> \s*+ [>+~] \s*+ | \s++ )""",
    re.VERBOSE,
)

# Property -> (precedence, value). Precedence is !important, inline, specificity, then source order.
_Declarations = dict[str, tuple[tuple, str]]


@dataclass(eq=False, slots=True)
class _SelectorNode:
    """A trie node with the declarations of the selectors that end here, and its child nodes."""

    declared: _Declarations = field(default_factory=dict)
    following: dict[str, _SelectorNode] = field(default_factory=dict)


class StyleResolver:
    """Resolves the cascaded styles of a page's elements."""

    def __init__(self, page: Page):
        self._from_sheets: dict[int, _Declarations] = {}
        trie = _build_selector_trie(page.style_sheets)
        if trie.following:
            self._match(Element("html", children=[page.root]), {trie}, set())

    def of(self, element: Element) -> dict[str, str]:
        """Return the cascaded value of each property declared on the element, without inheritance."""
        declarations = self._from_sheets.get(id(element), {})
        if inline_style := element.attributes.get("style"):
            declarations = _cascade_declarations(
                [declarations, _parse_declarations(inline_style, (True,))]
            )
        return {name: value for name, (_, value) in declarations.items()}

    def _match(
        self,
        element: Element,
        descendant_nodes: set[_SelectorNode],
        direct_nodes: set[_SelectorNode],
    ) -> set[_SelectorNode]:
        """Resolve the styles of a subtree and return the trie nodes matched by its root."""
        selectors, matched, frontier = (
            _simple_selectors(element),
            set(),
            descendant_nodes | direct_nodes,
        )
        while frontier := {
            node.following[key]
            for node in frontier
            for key in node.following.keys() & selectors
        }:
            matched |= frontier
        if matched:
            self._from_sheets[id(element)] = _cascade_declarations(
                node.declared for node in matched
            )
            descendant_nodes = descendant_nodes | _follow_combinator(matched, " ")
        child_nodes = _follow_combinator(matched, ">")
        adjacent_nodes = set()
        for child in element.children:
            if isinstance(child, Element):
                child_matches = self._match(
                    child, descendant_nodes, child_nodes | adjacent_nodes
                )
                child_nodes = child_nodes | _follow_combinator(child_matches, "~")
                adjacent_nodes = _follow_combinator(child_matches, "+")
        return matched


def _follow_combinator(
    nodes: set[_SelectorNode], combinator: str
) -> set[_SelectorNode]:
    return {
        node.following[combinator] for node in nodes if combinator in node.following
    }


def _simple_selectors(element: Element) -> set[str]:
    """Return all simple selectors that match the element."""
    selectors = {"*", element.tag}
    attributes = element.attributes
    for name, value in attributes.items():
        selectors |= {f"[{name}]", f"[{name}={value}]"}
    if "id" in attributes:
        selectors.add(f"#{attributes['id']}")
    return selectors.union(f".{name}" for name in attributes.get("class", "").split())


def _cascade_declarations(sources: Iterable[_Declarations]) -> _Declarations:
    return dict(sorted(entry for source in sources for entry in source.items()))


def _parse_declarations(source: str, precedence: tuple) -> _Declarations:
    declarations = []
    for order, declaration in enumerate(source.lower().split(";")):
        name, _, raw_value = map(str.strip, declaration.partition(":"))
        value, _, priority = map(str.strip, raw_value.partition("!"))
        name = "list-style-type" if name == "list-style" else name
        if name in SUPPORTED_PROPERTIES and value:
            declarations.append(
                {name: ((priority == "important", *precedence, order), value)}
            )
    return _cascade_declarations(declarations)


def _parse_rules(sheet: str) -> Iterator[tuple[str, str]]:
    """Yield the selector list and body of each top-level rule."""
    depth, buffers = 0, ["", ""]
    for token in re.findall(r"[{}]|[^{}]+", _COMMENT_RE.sub("", sheet) + "}"):
        if token == "}" and depth == 1:
            yield buffers[0].rpartition(";")[2], buffers[1]
            buffers = ["", ""]
        if token in "{}":
            depth = depth + 1 if token == "{" else max(depth - 1, 0)
        elif depth < 2:
            buffers[depth] += token


def _parts(selector: str) -> list[str]:
    """Split a selector into simple selectors and combinators, or return [] if it is unsupported."""
    parts, position = [], 0
    while match := _SELECTOR_PART_RE.match(selector, position):
        position = match.end()
        if match["attribute"]:
            value = "" if match["value"] is None else "=" + match["value"].strip("\"'")
            parts.append(f"[{match['attribute'].lower()}{value}]")
        else:
            parts.append(match["name"] or match[0].strip().lower() or " ")
    return parts if position == len(selector) else []


def _build_selector_trie(sheets: list[str]) -> _SelectorNode:
    root = _SelectorNode()
    for order, (selectors, body) in enumerate(
        rule for sheet in sheets for rule in _parse_rules(sheet)
    ):
        declarations = _parse_declarations(body, ())
        for parts in (
            _parts(selector.strip())
            for selector in selectors.split(",")
            if declarations
        ):
            counts = Counter("tag" if part[0].isalpha() else part[0] for part in parts)
            precedence, node = (
                False,
                counts["#"],
                counts["."] + counts["["],
                counts["tag"],
                order,
            ), root
            for part in parts:
                node = node.following.setdefault(part, _SelectorNode())
            ranked = {
                name: ((sort_key[0], *precedence), value)
                for name, (sort_key, value) in declarations.items()
            }
            node.declared = _cascade_declarations([node.declared, ranked])
    return root
