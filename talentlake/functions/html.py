"""Reading fields out of stored HTML pages: a per-row helper for extraction jobs.

Pages are parsed with the standard library's ``html.parser`` into a light
element tree, applying the HTML rules the stored pages rely on: void
elements, a ``<p>`` closed by the next block, ``<li>`` closed by the next
``<li>``, a stray ``</p>`` making an empty paragraph, and script and style
content kept out of the text.

Fields are addressed with the absolute and ``//`` paths of the page layouts
(tag steps with ``[n]``, ``[@attr='v']`` and ``[contains(@attr, 'v')]``
predicates, and ``{j}`` for a running sibling number). The rendered text of
an element is its text with script and style skipped, entities decoded,
``<br>`` as a line break and other white-space runs as one space, trimmed.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser

VOID = {
    "area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta",
    "param", "source", "track", "wbr",
}
# Start tags that close an open <p>.
CLOSES_P = {
    "address", "article", "aside", "blockquote", "details", "dialog", "div", "dl",
    "fieldset", "figcaption", "figure", "footer", "form", "h1", "h2", "h3", "h4",
    "h5", "h6", "header", "hgroup", "hr", "main", "menu", "nav", "ol", "p", "pre",
    "search", "section", "table", "ul",
}
# Elements that bound the search for an open element to close.
SCOPE = {"applet", "caption", "html", "table", "td", "th", "marquee", "object", "template", "button"}
# Block and structural elements: an unmatched end tag of an inline element
# does not reach past them.
SPECIAL = CLOSES_P | SCOPE | VOID | {
    "body", "head", "li", "dd", "dt", "iframe", "noscript", "script", "style",
    "select", "textarea", "title", "tbody", "thead", "tfoot", "tr",
}
NO_TEXT = {"script", "style", "head", "title"}


class Node:
    __slots__ = ("tag", "attrs", "children", "order")

    def __init__(self, tag, attrs, order):
        self.tag = tag
        self.attrs = attrs
        self.children = []
        self.order = order

    def elements(self):
        return [c for c in self.children if isinstance(c, Node)]


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.count = 0
        self.root = self._new("#document", {})
        self.stack = [self.root]

    def _new(self, tag, attrs):
        self.count += 1
        return Node(tag, attrs, self.count)

    def _find_open(self, tag, bounds):
        for i in range(len(self.stack) - 1, 0, -1):
            t = self.stack[i].tag
            if t == tag:
                return i
            if t in bounds:
                return None
        return None

    def _pop_to(self, i):
        del self.stack[i:]

    def handle_starttag(self, tag, attrs):
        if tag in CLOSES_P:
            i = self._find_open("p", SCOPE)
            if i is not None:
                self._pop_to(i)
        if tag == "li":
            for i in range(len(self.stack) - 1, 0, -1):
                t = self.stack[i].tag
                if t == "li":
                    self._pop_to(i)
                    break
                if t in SPECIAL and t not in ("address", "div", "p"):
                    break
        node = self._new(tag, {k: (v if v is not None else "") for k, v in attrs})
        self.stack[-1].children.append(node)
        if tag not in VOID:
            self.stack.append(node)

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in VOID and self.stack[-1].tag == tag:
            self.stack.pop()

    def handle_endtag(self, tag):
        if tag in VOID:
            if tag == "br":
                self.handle_starttag("br", [])
            return
        if tag == "p":
            i = self._find_open("p", SCOPE)
            if i is None:
                self.stack[-1].children.append(self._new("p", {}))
            else:
                self._pop_to(i)
            return
        bounds = SCOPE if tag in SPECIAL else SPECIAL
        i = self._find_open(tag, bounds)
        if i is not None:
            self._pop_to(i)

    def handle_data(self, data):
        self.stack[-1].children.append(data)


def parse(html: str) -> Node:
    """Element tree of an HTML text; the root is the document node."""
    builder = _TreeBuilder()
    builder.feed(html or "")
    builder.close()
    return builder.root


# ------------------------------------------------------------ paths

_STEP = re.compile(r"(\.//|//|/|\./)?([A-Za-z*][\w-]*)((?:\[[^\]]*\])*)")
_PRED = re.compile(r"\[([^\]]*)\]")
_ATTR_EQ = re.compile(r"^@([\w-]+)\s*=\s*'([^']*)'$")
_ATTR_CONTAINS = re.compile(r"^contains\(\s*@([\w-]+)\s*,\s*'([^']*)'\s*\)$")


def compile_path(path: str):
    """Steps of a layout path: (descendant?, tag, predicates)."""
    steps = []
    pos = 0
    while pos < len(path):
        m = _STEP.match(path, pos)
        if not m or m.end() == pos:
            raise ValueError(f"unsupported path {path!r} at {pos}")
        sep, tag, preds = m.group(1) or "/", m.group(2), []
        for p in _PRED.findall(m.group(3)):
            p = p.strip()
            if p.isdigit():
                preds.append(("pos", int(p)))
            elif p in ("j", "{j}"):
                preds.append(("pos", None))
            elif _ATTR_EQ.match(p):
                preds.append(("eq",) + _ATTR_EQ.match(p).groups())
            elif _ATTR_CONTAINS.match(p):
                preds.append(("contains",) + _ATTR_CONTAINS.match(p).groups())
            else:
                raise ValueError(f"unsupported predicate [{p}] in {path!r}")
        steps.append((sep in ("//", ".//"), tag, preds))
        pos = m.end()
    return steps


def _descendants_or_self(node):
    out, todo = [], [node]
    while todo:
        n = todo.pop()
        out.append(n)
        todo.extend(reversed(n.elements()))
    return out


def _child_step(node, tag, preds, j):
    cands = [c for c in node.elements() if tag == "*" or c.tag == tag]
    for kind, *args in preds:
        if kind == "pos":
            n = j if args[0] is None else args[0]
            cands = cands[n - 1 : n] if n >= 1 else []
        elif kind == "eq":
            cands = [c for c in cands if c.attrs.get(args[0]) == args[1]]
        else:
            cands = [c for c in cands if args[1] in c.attrs.get(args[0], "")]
    return cands


def select(context, steps, j=None):
    """Elements a compiled path reaches from ``context``, in document order."""
    nodes = [context]
    for descendant, tag, preds in steps:
        found = {}
        for n in nodes:
            starts = _descendants_or_self(n) if descendant else [n]
            for s in starts:
                for c in _child_step(s, tag, preds, j):
                    found[c.order] = c
        nodes = [found[k] for k in sorted(found)]
        if not nodes:
            break
    return nodes


# ------------------------------------------------------------ text

_WS_RUN = re.compile(r"\s+")
_SPACES = re.compile(r" {2,}")
_AROUND_BREAK = re.compile(r" *\n *")


def rendered_text(node) -> str:
    parts = []
    todo = [node]
    while todo:
        n = todo.pop()
        if isinstance(n, str):
            parts.append(_WS_RUN.sub(" ", n))
        elif n.tag == "br":
            parts.append("\n")
        elif n.tag not in NO_TEXT:
            todo.extend(reversed(n.children))
    text = _AROUND_BREAK.sub("\n", _SPACES.sub(" ", "".join(parts)))
    return text.strip()


def first_text(root, steps, j=None):
    """Rendered text of the first element the path reaches, or None."""
    found = select(root, steps, j)
    return rendered_text(found[0]) if found else None


def repeated_texts(root, steps, start: int = 1) -> list:
    """Texts for j = start, start+1, ... up to the first j the path misses."""
    out = []
    j = start
    while True:
        text = first_text(root, steps, j)
        if text is None:
            return out
        out.append(text)
        j += 1
