"""A forgiving HTML reader that keeps what text extraction needs.

``parse`` gives a tree of block elements.  Text of inline elements belongs to the block around
them; scripts, styles and comments are left out; tags that HTML closes by itself are closed.
Elements nested deeper than ``DEEPEST`` put their text into the element at that depth, each block still
apart from the next, so no page is too deep.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Callable
from html import unescape

DEEPEST = 60

_TAG = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*+>|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>"""
    r"""|<(/?)([a-zA-Z][^\s/>]*+)([^>]*+)>""", re.S)
_MARK = re.compile(r"""(?<![\w-])(class|id|role|hidden)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+))?""", re.I)
_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

RAW = frozenset(["script", "style", "textarea", "title", "xmp", "iframe", "noembed", "noframes"])
VOID = frozenset(["area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"])
BLOCKS = frozenset([
    "address", "article", "aside", "blockquote", "body", "caption", "center", "dd", "details", "dialog", "dir", "div", "dl",
    "dt", "fieldset", "figcaption", "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6", "head", "header",
    "hgroup", "html", "li", "main", "menu", "nav", "ol", "p", "pre", "section", "summary", "table", "tbody", "td",
    "tfoot", "th", "thead", "tr", "ul"])
#: Which open elements a start tag closes, and the elements that such a search stops at.
CLOSES = {"li": ({"li"}, {"ul", "ol", "menu", "dir"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
          "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"})}


class Node:
    """A block element; ``items`` has its texts and child nodes in order."""

    __slots__ = ("tag", "marks", "inline", "items", "link_chars", "depth")

    def __init__(self, tag: str, marks: frozenset[str] = frozenset(), inline: bool = False, depth: int = 0):
        self.tag, self.marks, self.inline, self.depth = tag, marks, inline, depth
        self.items: list[str | Node] = []
        self.link_chars = 0


class Block:
    """An open block element, the node that takes its text, and the inline elements open in it."""

    __slots__ = ("tag", "node", "inline", "inline_tags")

    def __init__(self, tag: str, node: Node):
        self.tag, self.node = tag, node
        self.inline: list[tuple[str, Node]] = []
        self.inline_tags: defaultdict[str, int] = defaultdict(int)

    def current(self) -> Node:
        return self.inline[-1][1] if self.inline else self.node

    def close_inline(self, tag: str) -> None:
        if self.inline_tags[tag]:
            last = None
            while last != tag:
                last = self.inline.pop()[0]
                self.inline_tags[last] -= 1


def marks_of(attributes: str) -> frozenset[str]:
    """The names in an element's class, id and role in lower case, such as ``cookie-notice``, and "hidden"."""
    found: set[str] = set()
    for name, value in _MARK.findall(attributes):
        if name.lower() == "hidden":
            found.add("hidden")
        found.update("-".join(_WORDS.findall(token)).lower() for token in value.strip("\"'").split())
    return frozenset(found - {""})


def parse(html: str, stands_out: Callable[[str, frozenset[str]], bool] = lambda tag, marks: False) -> Node:
    """The tree of ``html``; inline elements for which ``stands_out`` holds are nodes of their own."""
    root = Node("#page")
    blocks = [Block("#page", root)]
    open_tags: defaultdict[str, int] = defaultdict(int)
    at, links, end = 0, 0, len(html)

    def say(text: str) -> None:
        if text:
            node = blocks[-1].current()
            text = unescape(text) if "&" in text else text
            node.items.append(text)
            if links:
                node.link_chars += len(text)

    def close(tags: set[str], stops: set[str]) -> None:
        """Close the innermost block of ``tags`` and all in it, unless one of ``stops`` lies in between."""
        if not sum(open_tags[t] for t in tags):
            return
        for i in range(len(blocks) - 1, 0, -1):
            if blocks[i].tag in tags:
                for b in blocks[i:]:
                    open_tags[b.tag] -= 1
                del blocks[i:]
                if blocks[-1].node.depth >= DEEPEST:
                    blocks[-1].node.items.append(Node("hr"))
                return
            if blocks[i].tag in stops:
                return

    while at < end:
        m = _TAG.search(html, at)
        if not m:
            say(html[at:])
            break
        say(html[at:m.start()])
        at = m.end()
        tag = (m[2] or m[5] or "").lower()
        if not tag:
            continue
        block = tag in BLOCKS
        if m[1] or m[4]:
            if block:
                close({tag}, set())
            else:
                blocks[-1].close_inline(tag)
            if tag == "a":
                links = max(0, links - 1)
            continue
        if tag in RAW:
            stop = re.compile(rf"</{tag}(?=[\s/>]|\Z)[^>]*>?", re.I).search(html, at)
            at = stop.end() if stop else end
            continue
        if tag in VOID:
            if tag == "br":
                blocks[-1].current().items.append(" ")
            elif tag == "hr":
                blocks[-1].current().items.append(Node("hr"))
            continue
        if tag == "a":
            links += 1
        attributes = m[3] or m[6] or ""
        marks = marks_of(attributes) if attributes.strip() else frozenset()
        if block:
            if tag in CLOSES:
                close(*CLOSES[tag])
            elif blocks[-1].tag == "p":
                close({"p"}, set())
            links = 0
        node = around = blocks[-1].current()
        if (block or stands_out(tag, marks)) and around.depth < DEEPEST:
            node = Node(tag, marks, not block, around.depth + 1)
            around.items.append(node)
        elif block:
            around.items.append(Node("hr"))
        if block:
            blocks.append(Block(tag, node))
            open_tags[tag] += 1
        else:
            blocks[-1].inline.append((tag, node))
            blocks[-1].inline_tags[tag] += 1
    return root
