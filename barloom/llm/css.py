"""A subset of the CSS cascade that resolves visibility, whitespace handling and table cell alignment.

Supports tag, class, id and attribute selectors with child and descendant combinators. Conflicts are resolved by
importance, specificity and source order. Rules that depend on the device, on siblings or on a pseudo-class are ignored.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

# The keys that an element has or a selector requires: ``tag``, ``.class``, ``#id``, ``[name`` and ``[name=value``.
SelectorKeys = frozenset[str]

_COMMENT = re.compile(r"/\*.*?(?:\*/|$)", re.DOTALL)
_DECLARATION = re.compile(
    r"(?<![\w-])(display|visibility|white-space|text-align)\s*:\s*([a-z-]+)\s*(!\s*important)?"
)
_SCREEN = re.compile(r"\s*(only\s+)?(screen|all)?\s*", re.IGNORECASE)
_TOKEN = re.compile(
    r"""(?P<combinator>\s*>\s*|\s+)|(?P<mark>[.#]?)(?P<name>[\w-]+)|(?P<any>\*)"""
    r"""|\[(?P<attribute>[\w-]+)(?:=["']?(?P<value>[^]["']*)["']?)?]|."""
)
# Higher than the specificity of any selector.
_INLINE_SPECIFICITY = (1 << 30,)


class _CompoundSelector(NamedTuple):
    """The keys that one element must have, and whether a child combinator (``>``) follows."""

    traits: SelectorKeys
    is_parent: bool


class _Rule(NamedTuple):
    steps: list[_CompoundSelector]
    # (importance, specificity, order, property, value) tuples, so that the highest precedence sorts last.
    declarations: list[tuple]


def is_for_screen(media: str) -> bool:
    return any(map(_SCREEN.fullmatch, media.split(",")))


def get_selector_keys(tag: str, attributes: Mapping[str, str]) -> SelectorKeys:
    if not attributes:
        return frozenset((tag, "*"))
    class_keys = ("." + name for name in attributes.get("class", "").split())
    attribute_keys = (
        key
        for name, value in attributes.items()
        for key in (f"[{name}", f"[{name}={value}")
    )
    return frozenset(
        (tag, "*", "#" + attributes.get("id", ""), *class_keys, *attribute_keys)
    )


class StyleSheet:
    """The rules from a page's style elements, each indexed by one key of its rightmost compound selector."""

    def __init__(self) -> None:
        self._rules: dict[str, list[_Rule]] = defaultdict(list)
        self._count = 0

    def __len__(self) -> int:
        return self._count

    def read(self, source: str) -> None:
        for selectors, body in _blocks(_COMMENT.sub("", source)):
            if _DECLARATION.search(body.lower()):
                for compounds, specificity in filter(
                    None, map(_parse_selector, selectors.split(","))
                ):
                    self._count += 1
                    index_key = min(
                        compounds[-1].traits, key=lambda key: (key == "*", key)
                    )
                    self._rules[index_key].append(
                        _Rule(
                            compounds,
                            _parse_declarations(body, specificity, self._count),
                        )
                    )

    def style(
        self,
        element_keys: SelectorKeys,
        ancestors: Sequence[SelectorKeys],
        inline_style: str,
    ) -> dict[str, str]:
        """Return the cascaded value of each property. ``ancestors`` is ordered from the root to the element's parent."""
        matched = (
            _parse_declarations(inline_style, _INLINE_SPECIFICITY, 0)
            if inline_style
            else []
        )
        for key in element_keys if self._count else ():
            for compounds, declarations in self._rules.get(key, ()):
                if compounds[-1].traits <= element_keys and _match_ancestors(
                    compounds[:-1], ancestors
                ):
                    matched += declarations
        return {name: value for *_, name, value in sorted(matched)}


def _parse_declarations(
    body: str, specificity: tuple[int, ...], order: int
) -> list[tuple]:
    matches = enumerate(_DECLARATION.findall(body.lower()))
    return [
        (bool(important), specificity, (order, index), name, value)
        for index, (name, value, important) in matches
    ]


def _blocks(source: str) -> Iterator[tuple[str, str]]:
    """Yield the selectors and body of each rule that applies to all screens."""
    # One entry per open block: its prelude, and whether the rules directly inside it apply.
    stack = [("", True)]
    for text, brace in re.findall(r"([^{}]*)([{}]|$)", source):
        if brace == "{":
            # Empty the parentheses: they may contain commas and only occur in unsupported syntax.
            prelude = re.sub(
                r"\(.*\)", "()", text.rpartition(";")[2], flags=re.DOTALL
            ).strip()
            is_screen = prelude.lower().startswith("@media") and is_for_screen(
                prelude[len("@media") :]
            )
            stack.append((prelude, is_screen and stack[-1][1]))
        elif len(stack) > 1:
            prelude, _ = stack.pop()
            if stack[-1][1]:
                yield prelude, text


def _parse_selector(
    selector: str,
) -> tuple[list[_CompoundSelector], tuple[int, ...]] | None:
    """Return the compound selectors and specificity (ids, classes and attributes, tags), or None if unsupported."""
    compounds = []
    keys = set()
    specificity = [0, 0, 0]
    for token in _TOKEN.finditer(selector.strip() + " "):
        if token["combinator"] and keys:
            compounds.append(_CompoundSelector(frozenset(keys), ">" in token[0]))
            keys = set()
        elif token["name"]:
            keys.add(token[0] if token["mark"] else token[0].lower())
            specificity[("#", ".", "").index(token["mark"])] += 1
        elif token["attribute"]:
            keys.add(
                f"[{token['attribute'].lower()}"
                + ("" if token["value"] is None else f"={token['value']}")
            )
            specificity[1] += 1
        elif token["any"]:
            keys.add("*")
        else:
            return None
    return compounds, tuple(specificity)


def _match_ancestors(
    compounds: Sequence[_CompoundSelector], ancestors: Sequence[SelectorKeys]
) -> bool:
    """Match compound selectors against the ancestors right to left, tracking every depth where the current one matches."""
    depths = [len(ancestors)]
    for keys, is_parent in reversed(compounds):
        candidates = (
            (depth - 1 for depth in depths if depth) if is_parent else range(depths[-1])
        )
        if not (depths := [depth for depth in candidates if keys <= ancestors[depth]]):
            return False
    return True
