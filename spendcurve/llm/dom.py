"""A lenient HTML parser that builds a tree of block elements with text runs as leaves."""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass, field

TEXT_TAG = "#text"

# Elements that begin and end a block of text.
BLOCK_TAGS = frozenset(
    """address article aside blockquote caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup legend li main menu nav ol p pre
    section summary table tbody td tfoot th thead tr ul""".split()
)
# Blocks that contain prose; a custom element inside one is treated as inline text.
_PROSE_TAGS = frozenset(
    "caption dd dt figcaption h1 h2 h3 h4 h5 h6 li p pre td th".split()
)
# Attributes that describe an element's purpose. An aria-label is included only if it is short.
_NAME_ATTRIBUTES = ("class", "id", "role", "itemprop")
_LABEL_WORDS = 2
# Elements without content or end tag.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
# Elements whose content is not markup and is not rendered as text.
_RAW_TEXT_TAGS = frozenset(
    "iframe noembed noframes noscript script style textarea title".split()
)
# Elements whose content is markup, but is a control or a graphic rather than prose.
_SKIPPED_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
# Start tag -> (open elements it implicitly closes, scope boundaries that stop the search).
_IMPLIED_END_TAGS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "tr": ({"tr"}, {"table"}),
}
_IMPLIED_END_MAX_DEPTH = 16

# Every branch can also end at end of input, so an unclosed construct is never rescanned.
_MARKUP = re.compile(
    r"""<(?:(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)(?:>|\Z)
        |!--(?:-?>|.*?(?:--!?>|\Z))
        |[!?/][^>]*+(?:>|\Z))""",
    re.DOTALL | re.VERBOSE,
)
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*+(?:>|\Z)", re.IGNORECASE)
    for tag in _RAW_TEXT_TAGS
}
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
_DECIMAL_CHAR_REF = re.compile(r"&#0*(\d{1,8})\d*")


@dataclass
class DomTree:
    """Nodes in document order, each after its parent; node 0 is the root and its own parent.

    ``names`` are derived from each element's attributes or custom tag. ``texts`` are empty except
    in ``TEXT_TAG`` leaves, and ``linked`` counts their characters inside links. A named inline
    element is a node only if it encloses a whole leaf.
    """

    parents: list[int] = field(default_factory=lambda: [0])
    depths: list[int] = field(default_factory=lambda: [0])
    tags: list[str] = field(default_factory=lambda: ["body"])
    names: list[str] = field(default_factory=lambda: [""])
    texts: list[str] = field(default_factory=lambda: [""])
    linked: list[int] = field(default_factory=lambda: [0])

    def add(
        self, parent: int, tag: str, name: str = "", text: str = "", linked: int = 0
    ) -> int:
        """Append a node and return its index."""
        self.parents.append(parent)
        self.depths.append(self.depths[parent] + 1)
        self.tags.append(tag)
        self.names.append(name)
        self.texts.append(text)
        self.linked.append(linked)
        return len(self.parents) - 1


def _decode_char_refs(text: str) -> str:
    """Decode character references, truncating decimal ones to 8 digits (already beyond Unicode)."""
    return html.unescape(_DECIMAL_CHAR_REF.sub(r"&#\1", text)) if "&" in text else text


def _parse_attributes(attributes: str) -> tuple[str, bool]:
    """Return an element's space-separated names and whether it is hidden."""
    values = {
        name.lower(): "".join(value) for name, *value in _ATTRIBUTE.findall(attributes)
    }
    hidden = "hidden" in values or bool(
        _HIDDEN_STYLE.search(values.get("style", "").lower())
    )
    names = [values[key] for key in _NAME_ATTRIBUTES if key in values]
    label = values.get("aria-label", "").split()
    return " ".join(names + label if len(label) <= _LABEL_WORDS else names), hidden


@dataclass
class _InlineContext:
    """The inline element in which a text run starts, and the nesting depth of its tag."""

    tag: str
    attributes: str
    n_open: int = 1


class _TreeBuilder:
    """Builds a ``DomTree`` from a page's tags and text, implicitly closing unclosed elements."""

    def __init__(self) -> None:
        self.tree = DomTree()
        self.stack = [0]
        self.n_open = Counter()
        self.parts: list[str] = []
        self.linked, self.in_link = 0, False
        self.unread: Counter[str] = Counter()
        self.unread_tag = ""
        self.has_text = False
        self.enclosing: _InlineContext | None = None

    def text(self, text: str) -> None:
        if not self.unread_tag:
            self.parts.append(_decode_char_refs(text))
            self.linked += self.in_link * len(self.parts[-1])
            if self.parts[-1].strip():
                self.has_text = True
                if self.enclosing and not self.enclosing.n_open:
                    self.enclosing = None

    def start(self, tag: str, attributes: str) -> None:
        if self.unread_tag == "p" and tag in BLOCK_TAGS:
            self.unread_tag = ""
        if self.unread_tag:
            self.unread[tag] += not attributes.endswith("/")
        elif tag in _VOID_TAGS:
            if tag == "br":
                self.parts.append(" ")
            elif tag == "hr":
                self.flush()
        else:
            should_parse = (
                tag in BLOCK_TAGS or "hidden" in attributes or "none" in attributes
            )
            name, hidden = (
                _parse_attributes(attributes)
                if attributes and should_parse
                else ("", False)
            )
            if tag in _SKIPPED_TAGS or (hidden and tag not in ("html", "body")):
                if not attributes.endswith("/"):
                    self.unread_tag, self.unread = tag, Counter([tag])
            elif tag in BLOCK_TAGS:
                self._open(tag, name)
            elif tag == "a":
                self.in_link = "href" in attributes.lower()
            elif tag not in ("html", "head", "body") and not attributes.endswith("/"):
                self._open_inline(tag, attributes)

    def end(self, tag: str) -> None:
        if self.unread_tag:
            if self.unread[tag] or not self.n_open[tag]:
                self.unread[tag] = max(self.unread[tag] - 1, 0)
                if not self.unread[self.unread_tag]:
                    self.unread_tag = ""
                return
            self.unread_tag = ""
        if self.n_open.get(tag):
            self.flush()
            while self._pop() != tag:
                pass
            self.in_link = False
        elif tag == "a":
            self.in_link = False
        elif tag == "p":
            self.flush()
        elif self._is_enclosing(tag):
            self.enclosing.n_open -= 1

    def flush(self) -> None:
        if self.parts:
            if text := " ".join("".join(self.parts).split()):
                parent = self.stack[-1]
                if self.enclosing and (
                    name := _parse_attributes(self.enclosing.attributes)[0]
                ):
                    parent = self.tree.add(parent, self.enclosing.tag, name)
                self.tree.add(parent, TEXT_TAG, "", text, min(self.linked, len(text)))
            self.parts, self.linked = [], 0
        self.has_text, self.enclosing = False, None

    def _is_enclosing(self, tag: str) -> bool:
        return bool(
            self.enclosing and self.enclosing.n_open and self.enclosing.tag == tag
        )

    def _open_inline(self, tag: str, attributes: str) -> None:
        if self._is_enclosing(tag):
            self.enclosing.n_open += 1
        elif not self.has_text and self.tree.tags[self.stack[-1]] not in _PROSE_TAGS:
            if "-" in tag:
                self._open(tag, f"{tag} {_parse_attributes(attributes)[0]}".rstrip())
            elif attributes and not (self.enclosing and self.enclosing.n_open):
                self.enclosing = _InlineContext(tag, attributes)

    def _open(self, tag: str, name: str) -> None:
        self.flush()
        tags = self.tree.tags
        if tags[self.stack[-1]] == "p":
            self._pop()
        if tag in _IMPLIED_END_TAGS:
            tags_to_close, scope_tags = _IMPLIED_END_TAGS[tag]
            for node in self.stack[:-_IMPLIED_END_MAX_DEPTH:-1]:
                if tags[node] in tags_to_close:
                    self.end(tags[node])
                if tags[node] in tags_to_close or tags[node] in scope_tags:
                    break
        self.stack.append(self.tree.add(self.stack[-1], tag, name))
        self.n_open[tag] += 1

    def _pop(self) -> str:
        tag = self.tree.tags[self.stack.pop()]
        self.n_open[tag] -= 1
        return tag


def parse_html(page: str) -> DomTree:
    """Parse any string as HTML in linear time.

    Scripts, styles, comments, controls and hidden elements are skipped. Character references are
    decoded, and each run of whitespace or ``<br>`` in a block collapses to a single space.
    """
    builder = _TreeBuilder()
    pos = 0
    page = page.removeprefix("\N{BYTE ORDER MARK}")
    while markup := _MARKUP.search(page, pos):
        if markup.start() > pos:
            builder.text(page[pos : markup.start()])
        pos = markup.end()
        closing, tag, attributes = markup.groups()
        if not tag:
            continue
        tag = tag.lower()
        if closing:
            builder.end(tag)
        elif tag not in _RAW_TEXT_TAGS:
            builder.start(tag, attributes)
        elif not attributes.endswith("/"):
            raw_end = _RAW_TEXT_END_PATTERNS[tag].search(page, pos)
            pos = raw_end.end() if raw_end else len(page)
    builder.text(page[pos:])
    builder.flush()
    return builder.tree
