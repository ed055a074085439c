"""Visible text of web pages, laid out as a reader sees it.

The page is built into a tree with the tags that HTML implies, hidden parts
are left out, and the rest is rendered: blocks on lines of their own,
paragraphs apart, list items with marks, table cells in aligned columns.  Pages
may be of any length and depth: the time grows with the length alone.
"""

from __future__ import annotations

import html
import re
from bisect import bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from panelcast.llm.texts import values

NAME = re.compile(r"[a-zA-Z][^\s/>]*")
PLAIN_TAG = re.compile(r"<(/?)([a-zA-Z][^\s/>]*)\s*/?>")
ATTRIBUTE = re.compile(r"[\s/]*([^\s/>][^\s/>=]*)?(\s*=\s*)?")
BARE_VALUE = re.compile(r"[^\s>]*")
DISPLAY = re.compile(r"display\s*:\s*([a-z-]+)", re.IGNORECASE)
VISIBILITY = re.compile(r"visibility\s*:\s*([a-z]+)", re.IGNORECASE)
AT_RULE = re.compile(r"/\*.*?\*/|@[^{};]*(?:;|\{(?:[^{}]*\{[^{}]*\})*[^{}]*\})", re.DOTALL)
STYLE_RULE = re.compile(r"([^{}]+)\{([^{}]*)\}")
SIMPLE_SELECTOR = re.compile(r"[a-zA-Z][\w-]*|(?:[a-zA-Z][\w-]*)?[.#][\w-]+")
SPACE = re.compile(r"[ \t\n\r\f]+")

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
RAW = frozenset("script style textarea title xmp iframe noembed noframes".split())
HIDDEN = frozenset(
    "head script style template noscript title iframe noembed noframes audio video canvas datalist desc metadata defs annotation annotation-xml".split()
)
BLOCK = frozenset(
    "address article aside blockquote body center dd details dialog dir div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre search section summary table tr ul".split()
)
APART = frozenset("p h1 h2 h3 h4 h5 h6 blockquote pre table ul ol dl figure hr menu dir".split())
CLOSES_PARAGRAPH = BLOCK - frozenset("body html tr legend".split())
# A start tag ends these open elements, unless one of the second set stands between.
IMPLIED_END = {
    "li": ({"li"}, {"ul", "ol", "menu", "dir"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr", "td", "th", "caption"}, {"table"}),
    "td": ({"td", "th"}, {"table", "tr"}),
    "th": ({"td", "th"}, {"table", "tr"}),
    "thead": ({"tr", "td", "th", "thead", "tbody", "tfoot", "caption"}, {"table"}),
    "tbody": ({"tr", "td", "th", "thead", "tbody", "tfoot", "caption"}, {"table"}),
    "tfoot": ({"tr", "td", "th", "thead", "tbody", "tfoot", "caption"}, {"table"}),
    "option": ({"option"}, {"select"}),
    "body": ({"head"}, set()),
}
# End tags do not reach out of these, but for those of a table and its parts.
SCOPE = frozenset("table td th caption template html".split())
TABLE_PARTS = frozenset("table tr tbody thead tfoot body".split())
MOST_COLUMNS = 1000


class Node:
    __slots__ = ("attributes", "children", "tag")

    def __init__(self, tag: str, attributes: dict[str, str] | None = None):
        self.tag = tag
        self.children: list[Node | str] = []
        self.attributes = attributes or {}

    def number(self, name: str, default: int) -> int:
        value = self.attributes.get(name, "").strip()
        return int(value) if re.fullmatch(r"-?[0-9]{1,9}", value) else default


class _Scanner:
    """Reads tags of a page from front to back; no text is looked at more than a few times."""

    def __init__(self, page: str):
        self.page = page
        self.last_end = page.rfind(">")
        self.last_quote = {q: page.rfind(q) for q in "'\""}

    def tag(self, at: int) -> tuple[str, str, dict[str, str], int] | None:
        """("/" or "", name, attributes, end) of the tag at ``at``; None if it is text."""
        if plain := PLAIN_TAG.match(self.page, at):
            return plain[1], plain[2].lower(), {}, plain.end()
        closing = self.page[at + 1 : at + 2] == "/"
        name = NAME.match(self.page, at + 1 + closing)
        if not name or at > self.last_end:
            return None
        attributes, end = self._attributes(name.end())
        if end < 0:
            # A quote that ends nowhere has swallowed the rest: from here on quotes hold no tag's end.
            self.last_quote = {}
            attributes, end = self._attributes(name.end())
        return "/" * closing, name[0].lower(), attributes, end

    def _attributes(self, at: int) -> tuple[dict[str, str], int]:
        page, found = self.page, {}
        while True:
            part = ATTRIBUTE.match(page, at)
            at = part.end()
            if part[1] and part[2]:
                quote = page[at : at + 1]
                # Only right after the equals sign does a quote open a value.
                if self.last_quote.get(quote, -1) > at:
                    end = page.index(quote, at + 1)
                    value, at = page[at + 1 : end], end + 1
                else:
                    bare = BARE_VALUE.match(page, at)
                    value, at = bare[0].strip("'\""), bare.end()
            else:
                value = ""
            if part[1]:
                found.setdefault(part[1].lower(), html.unescape(value))
            if at > self.last_end:
                return found, -1
            if page[at] == ">":
                return found, at + 1


class _Open:
    """The open elements, and where those of each tag stand."""

    def __init__(self, root: Node):
        self.nodes = [root]
        self.places: dict[str, list[int]] = {root.tag: [0]}

    def push(self, node: Node) -> None:
        self.places.setdefault(node.tag, []).append(len(self.nodes))
        self.nodes.append(node)

    def last(self, tags) -> int:
        return max((self.places[t][-1] for t in tags if self.places.get(t)), default=-1)

    def close_from(self, place: int) -> None:
        while len(self.nodes) > max(place, 1):
            self.places[self.nodes.pop().tag].pop()

    def end(self, name: str) -> None:
        place = self.last([name])
        if place > 0 and (name in TABLE_PARTS or place >= self.last(SCOPE)):
            self.close_from(place)

    def end_implied(self, name: str) -> None:
        ends, barrier = IMPLIED_END.get(name, ((), ()))
        if ends:
            wall = self.last(barrier)
            inside = [places[i] for t in ends if (places := self.places.get(t)) and (i := bisect_right(places, wall)) < len(places)]
            if inside:
                self.close_from(min(inside))
        if name in CLOSES_PARAGRAPH and (place := self.last(["p"])) > self.last(SCOPE):
            self.close_from(place)


def build_tree(page: str) -> Node:
    """The element tree of a page, however deep."""
    root = Node("html")
    scanner, open_ = _Scanner(page), _Open(root)
    at = 0
    while at < len(page):
        start = page.find("<", at)
        found, text_end = None, at
        while start >= 0:
            follows = page[start + 1 : start + 2]
            if follows in ("!", "?"):
                end = page.find("-->", start + 4) + 2 if page.startswith("<!--", start) else page.find(">", start)
                found, text_end = ("", "", {}, end + 1 if end > start else len(page)), start
                break
            if found := scanner.tag(start) if follows else None:
                text_end = start
                break
            start = page.find("<", start + 1) if start < scanner.last_end else -1
        text = page[at:text_end] if found else page[at:]
        if text:
            open_.nodes[-1].children.append(html.unescape(text))
        if not found:
            break
        closing, name, attributes, at = found
        if closing:
            open_.end(name)
        elif name and name != "html":
            open_.end_implied(name)
            node = Node(name, attributes)
            open_.nodes[-1].children.append(node)
            if name in RAW:
                end = re.compile(rf"</{name}(?=[\s/>])[^>]*>?", re.IGNORECASE).search(page, at)
                inside = page[at : end.start() if end else len(page)]
                node.children.append(html.unescape(inside) if name == "textarea" else inside)
                at = end.end() if end else len(page)
            elif name not in VOID:
                open_.push(node)
    return root


def hiding_selectors(root: Node) -> dict[str, str]:
    """Simple selectors of the page's style sheets that hide elements, with ``none`` or ``hidden``."""
    found, waiting = {}, [root]
    while waiting:
        node = waiting.pop()
        if node.tag == "style":
            for selectors, rules in STYLE_RULE.findall(AT_RULE.sub("", "".join(node.children))):
                how = _style(rules)
                for selector in selectors.split(","):
                    if SIMPLE_SELECTOR.fullmatch(selector := selector.strip()) and how[0] == "none":
                        found[selector] = "none"
                    elif SIMPLE_SELECTOR.fullmatch(selector) and how[1] in ("hidden", "collapse"):
                        found[selector] = "hidden"
        waiting += [c for c in node.children if isinstance(c, Node)]
    return found


def _style(rules: str) -> tuple[str, str]:
    """The last ``display`` and ``visibility`` of a list of style rules."""
    return tuple(([""] + pattern.findall(rules))[-1].lower() for pattern in (DISPLAY, VISIBILITY))


class _Page:
    """Lines of text; ``gap`` is the number of line ends due before the next text."""

    def __init__(self):
        self.lines = [""]
        self.gap = 0

    def end_line(self, apart: bool = False) -> None:
        self.gap = max(self.gap, 2 if apart else 1)

    def break_line(self) -> None:
        if not self.gap:
            self.lines.append("")

    def text(self, text: str, keep: bool) -> None:
        if not keep:
            text = SPACE.sub(" ", text)
            if self.gap or not self.lines[-1] or self.lines[-1].endswith(" "):
                text = text.lstrip(" ")
        if text:
            self._open()
            first, *more = text.split("\n") if keep else [text]
            self.lines[-1] += first
            self.lines += more

    def _open(self) -> None:
        if self.gap and (len(self.lines) > 1 or self.lines[0]):
            self.lines[-1] = self.lines[-1].rstrip(" ")
            self.lines += [""] * self.gap
        self.gap = 0

    def put(self, lines: list[str], first: str = "", rest: str = "") -> None:
        """Lines rendered elsewhere, behind a mark."""
        self._open()
        self.lines[-1] += first + lines[0]
        self.lines += [rest + x if x else x for x in lines[1:]]

    def done(self) -> list[str]:
        lines = [x.rstrip(" ") for x in self.lines]
        while lines and not lines[-1]:
            lines.pop()
        while lines and not lines[0]:
            lines.pop(0)
        return lines


class _Renderer:
    """Puts a tree on a page.

    Each step is a generator that yields the steps it needs done first, so that
    nesting takes no more than memory.
    """

    def __init__(self, root: Node):
        self.hiding = hiding_selectors(root)

    def run(self, step: Iterator) -> list[str]:
        steps, value = [step], None
        while steps:
            try:
                steps.append(steps[-1].send(value))
                value = None
            except StopIteration as done:
                steps.pop()
                value = done.value
        return value

    def shown(self, node: Node, seen: bool) -> bool | None:
        """Whether the text of an element is seen; None if nothing within it is."""
        attributes = node.attributes
        if node.tag in HIDDEN or "hidden" in attributes:
            return None
        display, visibility = _style(attributes["style"]) if "style" in attributes else ("", "")
        if self.hiding:
            own = [f".{c}" for c in attributes.get("class", "").split()] + [f"#{attributes.get('id', '')}"]
            rules = {self.hiding.get(x) for x in [node.tag, *own, *[node.tag + x for x in own]]}
            display = display or ("none" if "none" in rules else "")
            visibility = visibility or ("hidden" if "hidden" in rules else "")
        if display == "none":
            return None
        return visibility == "visible" if visibility in ("visible", "hidden", "collapse") else seen

    def render(self, node: Node, page: _Page, keep: bool, seen: bool) -> Iterator:
        tag = node.tag
        block = tag in BLOCK
        if block:
            page.end_line(tag in APART)
        if tag == "table":
            yield self.table(node, page, seen)
        elif tag in ("ul", "ol", "menu", "dir"):
            yield self.list(node, page, seen)
        elif tag == "select":
            options = [x for x in _elements(node) if x.tag == "option"]
            for x in [x for x in options if "selected" in x.attributes] or options[:1]:
                yield self.children(x, page, keep, seen)
        else:
            yield self.children(node, page, keep or tag in ("pre", "textarea", "xmp"), seen)
        if block:
            page.end_line(tag in APART)

    def children(self, node: Node, page: _Page, keep: bool, seen: bool) -> Iterator:
        for child in node.children:
            if isinstance(child, str):
                if seen:
                    page.text(child, keep)
            elif child.tag == "br":
                page.break_line()
            elif (inner := self.shown(child, seen)) is not None:
                yield self.render(child, page, keep, inner)

    def lines(self, node: Node, seen: bool) -> Iterator:
        page = _Page()
        yield self.children(node, page, False, seen)
        return page.done()

    def list(self, node: Node, page: _Page, seen: bool) -> Iterator:
        number = node.number("start", 1)
        for child in node.children:
            if isinstance(child, str):
                if seen:
                    page.text(child, False)
            elif (inner := self.shown(child, seen)) is None:
                continue
            elif child.tag == "li":
                lines = yield self.lines(child, inner)
                mark = f"{number}. " if node.tag == "ol" else "- "
                number += 1
                if lines:
                    page.end_line()
                    page.put(lines, mark, " " * len(mark))
                    page.end_line()
            else:
                yield self.render(child, page, False, inner)

    def table(self, node: Node, page: _Page, seen: bool) -> Iterator:
        """Rows with cells padded to the width of their columns; all else in the table comes before them."""
        rows: list[list[tuple[list[str], int]]] = []
        waiting = [(child, seen, True) for child in reversed(node.children)]
        while waiting:
            child, inner, new_row = waiting.pop()
            if isinstance(child, str):
                if inner:
                    page.text(child, False)
            elif (inner := self.shown(child, inner)) is None:
                continue
            elif child.tag in ("thead", "tbody", "tfoot", "tr"):
                if child.tag == "tr":
                    rows.append([])
                waiting += [(c, inner, child.tag != "tr") for c in reversed(child.children)]
            elif child.tag in ("td", "th") or not new_row:
                if new_row:
                    rows.append([])
                rows[-1].append(((yield self.lines(child, inner)), min(max(child.number("colspan", 1), 1), MOST_COLUMNS)))
            else:
                yield self.render(child, page, False, inner)
                page.end_line()
        for line in _aligned(rows):
            page.end_line()
            page.put([line])
        page.end_line()


def _elements(node: Node) -> Iterator[Node]:
    """All elements below a node, in order."""
    waiting = [node]
    while waiting:
        inside = [c for c in waiting.pop().children if isinstance(c, Node)]
        yield from inside
        waiting += reversed(inside)


def _aligned(rows: list[list[tuple[list[str], int]]]) -> Iterator[str]:
    """Lines of a table, from the lines of each cell and the number of columns that it spans."""
    widths: list[int] = []
    for spanning in (False, True):  # a cell over several columns widens the last of them, where they are too narrow
        for row in rows:
            at = 0
            for cell, span in row:
                widths += [0] * (at + span - len(widths))
                if (span > 1) == spanning and cell:
                    taken = sum(widths[at : at + span - 1]) + 2 * (span - 1)
                    widths[at + span - 1] = max(widths[at + span - 1], max(map(len, cell)) - taken)
                at += span
    for row in rows:
        for line in range(max((len(cell) for cell, _ in row), default=0)):
            parts, at = [], 0
            for cell, span in row:
                width = sum(widths[at : at + span]) + 2 * (span - 1)
                parts.append((cell[line] if line < len(cell) else "").ljust(width))
                at += span
            yield "  ".join(parts).rstrip(" ")


def _text(root: Node) -> str:
    renderer = _Renderer(root)
    return "\n".join(renderer.run(renderer.lines(root, True)))


def page_text(page: str | None) -> str | None:
    """The visible text of one page; a null page has none, a page without text an empty one."""
    return None if page is None else _text(build_tree(page))


def visible_text(page: Column) -> Column:
    """The visible text of a column of HTML pages, whole and in reading order."""

    @F.arrow_udf("string")
    def render(pages: pa.Array) -> pa.Array:
        return pa.array([page_text(p) for p in values(pages)], pa.string())

    return render(page)
