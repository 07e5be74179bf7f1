"""A small HTML reader for stored ranking pages, run per page inside plain UDFs.

It builds an element tree with the standard library's tokenizer and the HTML parsing rules that
matter for tables and lists: ``td``/``th`` close an open cell, ``tr`` closes an open row, ``li``
closes an open list item, ``p`` closes an open paragraph, void elements never open, and an end tag
closes everything opened after its element.  Text in ``script`` and ``style`` is raw text and
comments are dropped, so markup inside them never yields elements.  Entities are decoded.

Selectors are the simple forms a crawler uses: ``tag``, ``tag.class1.class2`` and descendant
chains; ``::text`` takes the direct text nodes of the matched elements.
"""

from __future__ import annotations

from html.parser import HTMLParser

VOID = {
    "area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr",
}
RAW_TEXT = {"script", "style"}
# Start tags that close an open element of the listed kinds first, stopping at the listed scopes.
IMPLIED_CLOSE = {
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "tr": ({"tr"}, {"table"}),
    "tbody": ({"tbody", "thead", "tfoot"}, {"table"}),
    "thead": ({"tbody", "thead", "tfoot"}, {"table"}),
    "tfoot": ({"tbody", "thead", "tfoot"}, {"table"}),
    "li": ({"li"}, {"ul", "ol"}),
    "p": ({"p"}, {"table", "td", "th", "li", "div"}),
    "option": ({"option"}, {"select"}),
}


TABLE_PARTS = {"table", "caption", "thead", "tbody", "tfoot", "tr", "td", "th"}


class Node:
    # Elements don't point back to their parents, so a page's tree goes as soon as the page is done.
    __slots__ = ("tag", "attrs", "classes", "children")

    def __init__(self, tag, attrs):
        self.tag = tag
        self.attrs = attrs
        self.classes = set((attrs.get("class") or "").split())
        self.children = []

    def iter(self):
        """This element and its descendant elements, in document order."""
        stack = [self]
        while stack:
            n = stack.pop()
            yield n
            stack.extend(reversed([c for c in n.children if isinstance(c, Node)]))

    def texts(self):
        """Direct text children, in order."""
        return [c for c in self.children if isinstance(c, str)]


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Node("#document", {})
        self.stack = [self.root]

    def _close_implied(self, tag):
        rule = IMPLIED_CLOSE.get(tag)
        if not rule:
            return
        kinds, scopes = rule
        for i in range(len(self.stack) - 1, 0, -1):
            t = self.stack[i].tag
            if t in kinds:
                del self.stack[i:]
                return
            if t in scopes:
                return

    def handle_starttag(self, tag, attrs):
        self._close_implied(tag)
        amap = {}
        for k, v in attrs:
            if k not in amap:
                amap[k] = v if v is not None else ""
        node = Node(tag, amap)
        self.stack[-1].children.append(node)
        if tag not in VOID:
            self.stack.append(node)

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in VOID and self.stack[-1].tag == tag:
            self.stack.pop()

    def handle_endtag(self, tag):
        # An end tag reaches no further than the open cell or table; those of table parts stay in their table.
        scopes = {"table"} if tag in TABLE_PARTS else {"td", "th", "caption", "table"}
        for i in range(len(self.stack) - 1, 0, -1):
            if self.stack[i].tag == tag:
                del self.stack[i:]
                return
            if self.stack[i].tag in scopes:
                return

    def handle_data(self, data):
        if self.stack[-1].tag in RAW_TEXT:
            return
        kids = self.stack[-1].children
        if kids and isinstance(kids[-1], str):
            kids[-1] = kids[-1] + data
        else:
            kids.append(data)

    def handle_comment(self, data):
        # A comment ends the current text node, as it does in a DOM.
        self.stack[-1].children.append(_COMMENT)


_COMMENT = Node("#comment", {})


def parse_html(html: str | None) -> Node:
    """Element tree of a page (an empty document for NULL)."""
    b = _TreeBuilder()
    if html:
        b.feed(html)
        b.close()
    return b.root


def _parse_simple(selector: str):
    """``tag.c1.c2 tag2`` -> [(tag, {c1, c2}), (tag2, set())]."""
    steps = []
    for part in selector.split():
        tag, *classes = part.split(".")
        steps.append((tag or None, set(classes)))
    return steps


def _matches(node: Node, step) -> bool:
    tag, classes = step
    return (tag is None or node.tag == tag) and classes <= node.classes


def select(root: Node, selector: str) -> list[Node]:
    """Descendants of ``root`` matching a descendant-chain selector, in document order."""
    steps = _parse_simple(selector)
    current = [root]
    for step in steps:
        seen = set()
        found = []
        for base in current:
            for n in base.iter():
                if n is base or id(n) in seen:
                    continue
                if _matches(n, step):
                    seen.add(id(n))
                    found.append(n)
        current = found
    return current


def first_text(root: Node, selector: str) -> str | None:
    """First direct text node of the elements matching ``selector`` (``selector::text``.get())."""
    for n in select(root, selector):
        for t in n.children:
            if isinstance(t, str):
                return t
    return None


def quote_rows(html: str | None, row_class: str, cells: dict[str, tuple[str, str]], cell_prefix: str):
    """Ranking rows of a page: ``tr`` elements whose class list holds ``row_class``.

    Returns ``(row_pos, cells, fields)`` per row: the 1-based position, the number of ``td``
    children and, for each field, the first text of its cell selector (None when nothing matched).
    """
    root = parse_html(html)
    out = []
    pos = 0
    for n in root.iter():
        if n.tag == "tr" and row_class in n.classes:
            pos += 1
            tds = sum(1 for c in n.children if isinstance(c, Node) and c.tag == "td")
            fields = {f: first_text(n, f"td.{cell_prefix}{suffix} {inner}") for f, (suffix, inner) in cells.items()}
            out.append((pos, tds, fields))
    return out


def next_href(html: str | None, li_class: str) -> str | None:
    """``href`` of the first ``a`` with an href inside an ``li`` whose class list holds ``li_class``."""
    root = parse_html(html)
    for a in select(root, f"li.{li_class} a"):
        if "href" in a.attrs:
            return a.attrs["href"]
    return None
