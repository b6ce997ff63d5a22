"""The page pass: one parse of each stored page into the raw fields jobs need.

Spark's XPath functions reject the unclosed tags that real pages contain, so
pages are parsed on the executors with the standard library's `html.parser`
inside `mapInArrow`.  The pass only selects elements and returns their raw
text; stripping, splitting, padding, date parsing and exploding stay native
Spark expressions in :mod:`marquee.operators.extract`.

This module imports nothing from the package, so it is pickled by value and
works on executors that cannot import the package.
"""

from __future__ import annotations

import re
import sys
from html.parser import HTMLParser

import pyarrow as pa
from pyspark import cloudpickle

_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_RAW_TEXT = frozenset(("script", "style", "template"))
_HTML_WS = re.compile(r"[ \t\n\r\f]+")


class Node:
    __slots__ = ("tag", "attrs", "children")

    def __init__(self, tag: str, attrs: dict):
        self.tag, self.attrs, self.children = tag, attrs, []

    def classes(self) -> list[str]:
        return (self.attrs.get("class") or "").split()

    def has_class_token(self, name: str) -> bool:
        return name in self.classes()

    def class_is(self, value: str) -> bool:
        return self.attrs.get("class") == value

    def elements(self):
        """Descendant elements in document order."""
        stack = list(reversed([c for c in self.children if isinstance(c, Node)]))
        while stack:
            n = stack.pop()
            yield n
            stack.extend(reversed([c for c in n.children if isinstance(c, Node)]))

    def child_elements(self, tag: str | None = None):
        return [c for c in self.children if isinstance(c, Node) and (tag is None or c.tag == tag)]

    def text(self) -> str:
        """Concatenated text of descendants, script and style excluded."""
        out: list[str] = []
        stack: list = [self]
        while stack:
            n = stack.pop()
            if isinstance(n, str):
                out.append(n)
            elif n.tag not in _RAW_TEXT:
                stack.extend(reversed(n.children))
        return "".join(out)

    def rendered(self) -> str:
        """Browser-like text: <br> is a newline, other white space runs are
        one space, and each line is stripped."""
        parts: list[str] = []
        stack: list = [self]
        while stack:
            n = stack.pop()
            if isinstance(n, str):
                parts.append(_HTML_WS.sub(" ", n))
            elif n.tag == "br":
                parts.append("\n")
            elif n.tag not in _RAW_TEXT:
                stack.extend(reversed(n.children))
        joined = re.sub(r" {2,}", " ", "".join(parts))
        return "\n".join(line.strip() for line in joined.split("\n"))


class _TreeBuilder(HTMLParser):
    """Builds a forgiving element tree: unknown end tags are ignored, an end
    tag closes the nearest open element of its name, and table cells, rows
    and paragraphs close implicitly as browsers do."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Node("#document", {})
        self.stack = [self.root]

    def parse_marked_section(self, i, report=1):
        """An unknown `<![` section is a comment, as in browsers."""
        try:
            return super().parse_marked_section(i, report)
        except AssertionError:
            return self.parse_bogus_comment(i)

    def _open_index(self, tag: str, stop: tuple[str, ...] = ()) -> int:
        for i in range(len(self.stack) - 1, 0, -1):
            t = self.stack[i].tag
            if t == tag:
                return i
            if t in stop:
                return -1
        return -1

    def _close_to(self, i: int) -> None:
        if i > 0:
            del self.stack[i:]

    def handle_starttag(self, tag, attrs):
        if tag in ("td", "th"):
            for cell in ("td", "th"):
                self._close_to(self._open_index(cell, ("tr", "table")))
        elif tag == "tr":
            self._close_to(self._open_index("tr", ("table",)))
        elif tag in ("tbody", "thead", "tfoot"):
            for sec in ("tbody", "thead", "tfoot"):
                self._close_to(self._open_index(sec, ("table",)))
        elif tag == "p":
            self._close_to(self._open_index("p", ("div", "section", "td", "table", "body")))
        node = Node(tag, {k: (v if v is not None else "") for k, v in attrs})
        self.stack[-1].children.append(node)
        if tag not in _VOID:
            self.stack.append(node)

    def handle_startendtag(self, tag, attrs):
        node = Node(tag, {k: (v if v is not None else "") for k, v in attrs})
        self.stack[-1].children.append(node)

    def handle_endtag(self, tag):
        self._close_to(self._open_index(tag))

    def handle_data(self, data):
        self.stack[-1].children.append(data)


def parse(html: str) -> Node:
    b = _TreeBuilder()
    b.feed(html)
    b.close()
    return b.root


def _first(it):
    return next(iter(it), None)


_TITLE_ID = re.compile(r"/title/(tt[0-9]+)")


def listing_fields(root: Node) -> dict:
    names = [a.text() for h3 in root.elements()
             if h3.tag == "h3" and h3.class_is("lister-item-header")
             for a in h3.child_elements("a")]
    desc = _first(n for n in root.elements() if n.tag == "div" and n.class_is("desc"))
    span = _first(desc.child_elements("span")) if desc is not None else None
    return {"names": names, "range_text": span.text() if span is not None else None}


def _table_rows(root: Node, data_qa: str):
    table = _first(n for n in root.elements() if n.tag == "table" and n.attrs.get("data-qa") == data_qa)
    if table is None:
        return None
    body = _first(n for n in table.elements() if n.tag == "tbody")
    if body is None:
        return []
    return [[td.text() for td in tr.child_elements("td")] for tr in body.child_elements("tr")]


def profile_fields(root: Node) -> dict:
    h1 = _first(n for n in root.elements() if n.tag == "h1" and n.has_class_token("celebrity-bio__h1"))
    img = _first(n for n in root.elements()
                 if n.tag == "img" and n.has_class_token("celebrity-bio__hero-img"))
    bday = _first(n for n in root.elements() if n.tag == "p" and n.attrs.get("data-qa") == "celebrity-bio-bday")
    place = _first(n for n in root.elements()
                   if n.tag == "p" and n.attrs.get("data-qa") == "celebrity-bio-birthplace")
    return {
        "bio_name": h1.text() if h1 is not None else None,
        "has_img": img is not None,
        "picture": img.attrs.get("data-src") if img is not None else None,
        "bday_raw": bday.text() if bday is not None else None,
        "place_raw": place.text() if place is not None else None,
        "movie_rows": _table_rows(root, "celebrity-filmography-movies"),
        "tv_rows": _table_rows(root, "celebrity-filmography-tv"),
    }


def search_fields(root: Node) -> dict:
    hits = []
    for div in root.elements():
        if div.tag == "div" and div.class_is("lister-item-content"):
            for h3 in div.child_elements("h3"):
                for a in h3.child_elements("a"):
                    m = _TITLE_ID.search(a.attrs.get("href") or "")
                    hits.append({"hit_title": a.text(), "title_id": m.group(1) if m else None})
    return {"hits": hits}


def reviews_fields(root: Node) -> dict:
    els = list(root.elements())
    header = _first(n for n in els if n.has_class_token("header"))
    span = _first(n for n in header.elements() if n.tag == "span") if header is not None else None
    main = _first(n for n in els if n.attrs.get("id") == "main")
    boxes = [n for n in main.elements() if n.has_class_token("review-container")] if main is not None else []
    link = _first(a for n in els if n.tag == "div" and n.class_is("parent")
                  for h3 in n.child_elements("h3") for a in h3.child_elements("a"))
    lists = {
        "r_titles": [n for n in els if n.tag == "a" and n.class_is("title")],
        "r_contents": [n for n in els if n.tag == "div" and n.class_is("content")],
        "r_authors": [a for n in els if n.tag == "span" and n.class_is("display-name-link") for a in n.child_elements("a")],
        "r_dates": [n for n in els if n.tag == "span" and n.class_is("review-date")],
    }
    places = {id(n): (name, k) for name, nodes in lists.items() for k, n in enumerate(nodes)}
    own = []
    for box in boxes:
        first: dict = {}
        for n in box.elements():
            name, k = places.get(id(n), (None, None))
            first.setdefault(name, k)
        own.append({name: first.get(name) for name in lists})
    return {
        "advertised_text": span.text() if span is not None else None,
        "loaded": len(boxes),
        "movie_name": link.rendered() if link is not None else None,
        **{name: [n.rendered() for n in nodes] for name, nodes in lists.items()},
        "r_own": own,
    }


_STR = pa.string()
_CELL_ROWS = pa.list_(pa.list_(_STR))
_PASSED = ("page_id", "page_kind", "url", "query_title", "query_cast", "fetched_us", "problem")
PAGE_FIELDS = pa.schema([
    ("page_id", pa.int64()), ("page_kind", _STR), ("url", _STR), ("query_title", _STR),
    ("query_cast", _STR), ("fetched_us", pa.int64()), ("problem", _STR),
    ("parse_error", _STR),
    ("names", pa.list_(_STR)), ("range_text", _STR),
    ("bio_name", _STR), ("has_img", pa.bool_()), ("picture", _STR),
    ("bday_raw", _STR), ("place_raw", _STR),
    ("movie_rows", _CELL_ROWS), ("tv_rows", _CELL_ROWS),
    ("hits", pa.list_(pa.struct([("hit_title", _STR), ("title_id", _STR)]))),
    ("advertised_text", _STR), ("loaded", pa.int32()), ("movie_name", _STR),
    ("r_titles", pa.list_(_STR)), ("r_contents", pa.list_(_STR)),
    ("r_authors", pa.list_(_STR)), ("r_dates", pa.list_(_STR)),
    # Per review box, the places of its own fields in these four lists.
    ("r_own", pa.list_(pa.struct([(name, pa.int32()) for name in ("r_titles", "r_contents", "r_authors", "r_dates")]))),
])

# Spark DDL of PAGE_FIELDS, for mapInArrow.
PAGE_FIELDS_DDL = (
    "page_id bigint, page_kind string, url string, query_title string, query_cast string, "
    "fetched_us bigint, problem string, parse_error string, names array<string>, range_text string, "
    "bio_name string, has_img boolean, picture string, bday_raw string, place_raw string, "
    "movie_rows array<array<string>>, tv_rows array<array<string>>, "
    "hits array<struct<hit_title:string,title_id:string>>, advertised_text string, "
    "loaded int, movie_name string, r_titles array<string>, r_contents array<string>, "
    "r_authors array<string>, r_dates array<string>, "
    "r_own array<struct<r_titles:int,r_contents:int,r_authors:int,r_dates:int>>")

# Pages unpacked, parsed and handed back at a time.
OUTPUT_PAGES = 32

_BY_KIND = {"listing": listing_fields, "profile": profile_fields,
            "search": search_fields, "reviews": reviews_fields}


def page_fields(row: dict, kind: str, html: str | None) -> dict:
    fn = _BY_KIND.get(kind)
    if fn is None or html is None:
        return row
    try:
        row.update(fn(parse(html)))
    except Exception as exc:  # a malformed page is reported, never fatal
        row["parse_error"] = f"{type(exc).__name__}: {exc}"[:500]
    return row


def parse_batches(batches):
    """mapInArrow body: snapshot batches → PAGE_FIELDS; the columns in
    _PASSED are copied through so no join is needed afterwards.

    Input batches hold thousands of pages, so few are unpacked at a time."""
    for whole in batches:
        for first in range(0, whole.num_rows, OUTPUT_PAGES):
            cols = whole.slice(first, OUTPUT_PAGES).to_pydict()
            rows = []
            for i, html in enumerate(cols["html"]):
                row = {c: cols[c][i] for c in _PASSED}
                rows.append(page_fields(row, cols["page_kind"][i], html))
            yield pa.RecordBatch.from_pylist(rows, schema=PAGE_FIELDS)


# Ship this module's code with the function instead of importing it remotely.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
