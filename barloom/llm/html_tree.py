"""Parse a page into a tree of its visible content, inferring the tags that HTML allows authors to omit."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass, field
from html.parser import HTMLParser

from barloom.llm.css import StyleSheet, SelectorKeys, is_for_screen, get_selector_keys

# The content of deeper elements is flattened into their ancestor at this depth, as in browsers.
MAX_DEPTH = 128

# Element categories from the HTML standard's parsing and rendering rules.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
LIST_TAGS = frozenset("menu ol ul".split())
CELL_TAGS = frozenset("td th".split())
ROW_GROUP_TAGS = frozenset("thead tbody tfoot".split())
SPACED_BLOCK_TAGS = (
    HEADING_TAGS | LIST_TAGS | frozenset("blockquote dl figure hr p pre table".split())
)
BLOCK_TAGS = SPACED_BLOCK_TAGS | frozenset(
    "address article aside caption center dd details dialog div dt fieldset figcaption footer form header hgroup "
    "legend li main nav section summary".split()
)
_NOT_RENDERED = frozenset(
    "audio canvas datalist iframe noembed noframes noscript rp script style template title video".split()
)
_NOT_RENDERED_IN_SVG = frozenset("defs desc metadata symbol".split())
_INPUTS_SHOWING_VALUE = frozenset(
    "button email number reset search submit tel text url".split()
)
_INERT_TAGS = frozenset("noscript template".split())
_TABLE_SCOPE = frozenset("table template".split())
_SCOPE = _TABLE_SCOPE | CELL_TAGS | {"caption", "object"}

# Maps a start tag to the open elements it implicitly closes, and the scope boundaries that stop the search for them.
_IMPLIED_END_TAGS = {
    "a": ({"a"}, _SCOPE | BLOCK_TAGS),
    "li": ({"li"}, _SCOPE | LIST_TAGS),
    "option": ({"option"}, _SCOPE),
    "tr": ({"tr", "caption", "colgroup"}, _TABLE_SCOPE),
    **dict.fromkeys(("dd", "dt"), ({"dd", "dt"}, _SCOPE | {"dl"})),
    **dict.fromkeys(("rp", "rt"), ({"rp", "rt"}, _SCOPE | {"ruby"})),
    **dict.fromkeys(HEADING_TAGS, (HEADING_TAGS, _SCOPE)),
    **dict.fromkeys(CELL_TAGS, (CELL_TAGS, _TABLE_SCOPE)),
    **dict.fromkeys(
        ROW_GROUP_TAGS, (ROW_GROUP_TAGS | {"caption", "colgroup"}, _TABLE_SCOPE)
    ),
}


@dataclass
class Element:
    """An element with its computed style. ``display`` is ``block``, ``inline`` or ``none``."""

    tag: str
    attributes: dict[str, str] = field(default_factory=dict)
    display: str = "block"
    visible: bool = True
    preformatted: bool = False
    align: str = ""
    children: list[Element | str] = field(default_factory=list)


class _TreeBuilder(HTMLParser):
    """Builds the element tree, collecting CSS rules while parsing unless the complete ``sheet`` is provided."""

    def __init__(self, sheet: StyleSheet | None = None) -> None:
        super().__init__()
        self.sheet = sheet or StyleSheet()
        self._gathers_rules = sheet is None
        self.has_late_rules = False
        self.open = [Element("body")]
        self._depths: dict[str, list[int]] = defaultdict(list)
        # The selector keys of the root, followed by those of each open element.
        self._path = [get_selector_keys("html", {}), get_selector_keys("body", {})]
        # The depths of inline elements whose end tag appeared inside a block; closing is deferred until that block ends.
        self._overdue: set[int] = set()
        self._has_content = False

    def build(self, source: str) -> Element:
        self.feed(source)
        self.close()
        return self.open[0]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        attributes = {name: value or "" for name, value in reversed(attrs)}
        selector_keys = get_selector_keys(tag, attributes)
        if tag in ("html", "head", "body"):
            if tag != "head":
                self._path[tag == "body"] |= selector_keys
            return
        self._has_content |= tag not in VOID_TAGS and tag not in _NOT_RENDERED
        if tag in BLOCK_TAGS:
            self._close({"p"}, _SCOPE)
        if tag in _IMPLIED_END_TAGS:
            self._close(*_IMPLIED_END_TAGS[tag])
        if tag in CELL_TAGS and self._nearest({"tr"}) < self._nearest({"table"}):
            self.handle_starttag("tr", [])
        if tag == "tr" and self._nearest(ROW_GROUP_TAGS) < self._nearest({"table"}):
            self.handle_starttag("tbody", [])

        parent = self.open[-1]
        element = self._styled(tag, attributes, selector_keys, parent)
        if element.display != "none":
            parent.children.append(element)
            if (
                tag == "input"
                and element.visible
                and attributes.get("type", "text").lower() in _INPUTS_SHOWING_VALUE
            ):
                element.children.append(f" {attributes.get('value', '')} ")
        if tag not in VOID_TAGS:
            if len(self.open) > MAX_DEPTH:
                element = Element(**vars(element) | {"children": parent.children})
            self._depths[tag].append(len(self.open))
            self.open.append(element)
            self._path.append(selector_keys)

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag not in VOID_TAGS:
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        if tag == "br" or (
            tag == "p" and self._nearest({"p"}) <= self._nearest(_SCOPE)
        ):
            self.handle_starttag(tag, [])
        if tag in _NOT_RENDERED:
            self._close({tag}, ())
        elif self._would_cut_block(depth := self._nearest({tag})):
            self._overdue.add(depth)
        else:
            self._close(
                HEADING_TAGS if tag in HEADING_TAGS else {tag},
                _TABLE_SCOPE if _is_table_part(tag) else _SCOPE,
            )

    def handle_data(self, data: str) -> None:
        parent = self.open[-1]
        if parent.tag == "style":
            is_active = is_for_screen(
                parent.attributes.get("media", "")
            ) and not self._nearest(_INERT_TAGS)
            if self._gathers_rules and is_active:
                previous_rule_count = len(self.sheet)
                self.sheet.read(data)
                self.has_late_rules |= (
                    self._has_content and len(self.sheet) > previous_rule_count
                )
        elif parent.display != "none" and parent.visible and not _is_collapsed(parent):
            parent.children.append(data)

    def _nearest(self, tags: Iterable[str]) -> int:
        """Return the depth of the innermost open element with one of the tags, or 0 if there is none."""
        return max(
            (depths[-1] for depths in map(self._depths.get, tags) if depths), default=0
        )

    def _would_cut_block(self, depth: int) -> bool:
        """Return whether the open element at ``depth`` is inline and contains an open block in the same scope."""
        is_inline_ancestor = (
            depth < len(self.open) - 1 and self.open[depth].display == "inline"
        )
        return (
            is_inline_ancestor
            and self.open[depth].tag not in BLOCK_TAGS
            and self._nearest(_SCOPE) < depth < self._nearest(BLOCK_TAGS)
        )

    def _close(self, tags: Iterable[str], scope: Iterable[str]) -> None:
        depth = self._nearest(tags)
        if depth and depth >= self._nearest(scope):
            while len(self.open) > depth or len(self.open) - 1 in self._overdue:
                element = self.open.pop()
                self._path.pop()
                self._overdue.discard(len(self.open))
                self._depths[element.tag].pop()
                if len(self.open) > MAX_DEPTH and element.display == "block":
                    element.children.append(Element("div"))

    def _styled(
        self,
        tag: str,
        attributes: dict[str, str],
        selector_keys: SelectorKeys,
        parent: Element,
    ) -> Element:
        if (
            parent.display == "none"
            or tag in _NOT_RENDERED
            or (tag in _NOT_RENDERED_IN_SVG and self._nearest({"svg"}))
        ):
            return Element(tag, attributes, "none")
        style = self.sheet.style(
            selector_keys, self._path[:MAX_DEPTH], attributes.get("style", "")
        )
        if "hidden" in attributes or (tag == "dialog" and "open" not in attributes):
            style.setdefault("display", "none")
        display = style.get(
            "display",
            (
                "block"
                if tag in BLOCK_TAGS or tag == "option" or _is_table_part(tag)
                else "inline"
            ),
        )
        if display == "none" or (tag != "summary" and _is_collapsed(parent)):
            return Element(tag, attributes, "none")
        visible = {"visible": True, "hidden": False, "collapse": False}.get(
            style.get("visibility"), parent.visible
        )
        white_space = style.get(
            "white-space",
            "pre" if parent.preformatted or tag in ("pre", "textarea") else "normal",
        )
        outer_display = (
            "inline" if display.startswith(("inline", "contents")) else "block"
        )
        # On a table element, ``align`` positions the table itself rather than its text.
        align_attribute = (
            attributes["align"].lower()
            if "align" in attributes and tag != "table"
            else None
        )
        align = (
            style.get("text-align")
            or align_attribute
            or ("" if tag == "table" else parent.align)
        )
        return Element(
            tag,
            attributes,
            outer_display,
            visible,
            white_space.startswith("pre"),
            align,
        )


def _is_table_part(tag: str) -> bool:
    return tag in CELL_TAGS or tag in ROW_GROUP_TAGS or tag in ("table", "tr")


def _is_collapsed(element: Element) -> bool:
    return element.tag == "details" and "open" not in element.attributes


def parse_visible_tree(html: str) -> Element:
    """Return the page's body element. The page is parsed again if a style sheet follows content it may apply to."""
    source = (
        html.removeprefix("\ufeff")
        .replace("\r\n", "\n")
        .replace("\r", "\n")
        .replace("\0", "")
    )
    builder = _TreeBuilder()
    body = builder.build(source)
    return _TreeBuilder(builder.sheet).build(source) if builder.has_late_rules else body
