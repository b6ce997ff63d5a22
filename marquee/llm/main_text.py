"""Main text of web pages by two passes of block rules.

The first pass judges every block of a page by its place in the markup, its
share of link text, its length and its share of stop words. Short blocks and
those without stop words stay open; the second pass gives them the label of
their nearest decided neighbours.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Very frequent words of English, German, French and Spanish.
STOP_WORDS = frozenset("""
a an and are as at be but by for from has he in is it not of on or that the this to was with you
auf das dem den der des die ein eine für ich im ist mit nicht sich sie und von zu zum
au avec ce dans de du elle est et il la le les ne pas pour que qui sur un une
como con del el en es lo los más no para por se su una y
""".split())

# Elements that never hold page text.
UNSEEN = frozenset("audio button canvas iframe noscript object script select style svg template textarea title video".split())
# Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that end the block before them and start a new one.
BLOCKS = frozenset("""
address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer
form h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol p pre section summary table tbody td tfoot th
thead tr ul""".split())
HEADINGS = frozenset(("h1", "h2", "h3", "h4", "h5", "h6"))
# Elements that an element of the same group ends, unless one of the others is open in between.
ENDED = {"li": (("li",), ("ul", "ol", "menu")), "dt": (("dt", "dd"), ("dl",)), "dd": (("dt", "dd"), ("dl",)),
         "td": (("td", "th"), ("tr", "table")), "th": (("td", "th"), ("tr", "table")), "tr": (("tr",), ("table",)),
         "a": (("a",), ("table",))}

# Elements, roles and words of class and id that mark what is not the article.
FURNITURE = frozenset("aside dialog footer form menu nav".split())
ROLES = frozenset("alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search".split())
NAMES = frozenset("""
ad ads advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment comments consent cookie
cookies copyright disqus footer form gdpr login menu modal nav navbar navigation newsletter notice notification pager
pagination popup promo promotion related replies search share sharing sidebar signup social sponsor sponsored
subscribe toolbar widget""".split())
# The same for elements outside an article only: inside, they hold its title.
TOPS = frozenset(("header", "masthead"))
# Class names that say what else a page has, such as "has-sidebar".
LAYOUT = re.compile(r"(?<!\S)(?:has|is|no|with|without)[-_]\S*")


@dataclass
class Block:
    text: str
    linked: int  # characters inside links
    furniture: bool
    article: int  # number of the article or main element around it, 0 for none
    heading: bool


class _Blocks(HTMLParser):
    """Collects the blocks of a page; missing and stray end tags are tolerated."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self.parts: list[str] = []
        self.linked = self.articles = 0
        # Open elements with what holds inside them: unseen, furniture, article, link, heading.
        self.open: list[tuple[str, tuple]] = [("", (False, False, 0, False, False))]

    def parse_marked_section(self, i, report=1):
        """An unknown `<![` section is a comment, as in browsers."""
        try:
            return super().parse_marked_section(i, report)
        except AssertionError:
            return self.parse_bogus_comment(i)

    def end_block(self) -> None:
        if self.parts:
            text = " ".join("".join(self.parts).split())
            if text:
                _, furniture, article, _, heading = self.open[-1][1]
                self.blocks.append(Block(text, self.linked, furniture, article, heading))
            self.parts, self.linked = [], 0

    def shut(self, tags: tuple[str, ...], stop: tuple[str, ...] = ()) -> None:
        for k in range(len(self.open) - 1, 0, -1):
            if self.open[k][0] in tags:
                del self.open[k:]
                return
            if self.open[k][0] in stop:
                return

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCKS:
            self.end_block()
            self.shut(("p",), ("article", "aside", "blockquote", "div", "footer", "header", "li", "main", "nav", "section", "td"))
        elif tag == "br":
            self.parts.append(" ")
        if tag in VOID:
            return
        if tag in ENDED:
            self.shut(*ENDED[tag])
        unseen, furniture, article, link, heading = self.open[-1][1]
        if not furniture:
            names = {tag}
            for name, value in attrs:
                if name == "role" and value in ROLES:
                    furniture = True
                elif name in ("class", "id") and value and tag not in ("html", "body"):
                    names.update(w.lower() for w in re.findall("[A-Z]?[a-z]+|[A-Z]+", LAYOUT.sub("", value)))
            furniture = furniture or tag in FURNITURE or bool(names & NAMES) or not article and bool(names & TOPS)
        if tag in ("article", "main") and not furniture and not (tag == "main" and article):
            self.articles += 1
            article = self.articles
        self.open.append((tag, (unseen or tag in UNSEEN, furniture, article, link or tag == "a", heading or tag in HEADINGS)))

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)  # the slash has no meaning in HTML

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS:
            self.end_block()
        self.shut((tag,), () if tag in BLOCKS else tuple(BLOCKS - {"p"}))

    def handle_data(self, data: str) -> None:
        unseen, _, _, link, _ = self.open[-1][1]
        if not unseen:
            self.parts.append(data)
            if link:
                self.linked += len(data.strip())


def blocks_of(html: str) -> list[Block]:
    page = _Blocks()
    page.feed(html)
    page.close()
    page.end_block()
    return page.blocks


def stop_share(text: str, stop_words: frozenset[str]) -> float:
    """The share of words that are stop words, whatever marks surround them."""
    words = re.findall(r"[^\W\d_]+", text.lower())
    return sum(w in stop_words for w in words) / max(1, len(words))


def inherited(blocks: list[Block], labels: list[bool | None]) -> Iterator[bool]:
    """The labels, with open ones taken from the nearest decided blocks of the same article."""
    after: list[int | None] = []
    seen: dict[int, int] = {}
    for k in range(len(blocks) - 1, -1, -1):
        if labels[k] is not None:
            seen[blocks[k].article] = k
        after.append(seen.get(blocks[k].article))
    seen = {}
    for k, (b, label, right) in enumerate(zip(blocks, labels, reversed(after))):
        left = seen.get(b.article)
        if label is not None:
            seen[b.article] = k
            yield label
        elif left is None or right is None:
            yield bool(b.article) if left is right else bool(labels[right if left is None else left])
        elif labels[left] == labels[right]:
            yield bool(labels[left])
        else:  # a heading belongs to what follows
            yield bool(b.article) or bool(labels[left if k - left < right - k + (not b.heading) else right])


def main_text(html: str, stop_words: frozenset[str] = STOP_WORDS, long: int = 10, common: float = 0.1) -> str:
    """The article of a page, one line for each block; see `main_texts` for the rules."""
    blocks = blocks_of(html)
    marked = any(b.article and not b.furniture for b in blocks)
    labels: list[bool | None] = []
    for b in blocks:
        if b.furniture or marked and not b.article:
            labels.append(False)
        elif not b.heading and 2 * b.linked > len(b.text):
            labels.append(False)
        else:
            sure = b.text.count(" ") + 1 >= long and stop_share(b.text, stop_words) >= common
            labels.append(True if sure else None)
    return "\n".join(b.text for b, label in zip(blocks, inherited(blocks, labels)) if label)


def main_texts(pages: DataFrame, stop_words: frozenset[str] = STOP_WORDS) -> DataFrame:
    """Add `text`, the main text of each whole page, and `n_chars`, its length in code points.

    A block is text between two tags that start or end a block; character
    references are decoded and white space becomes single spaces. First pass:
    blocks in menus, headers, footers, sidebars, notices, adverts, forms and
    comments are dropped, as are blocks that are mostly links, headings aside;
    if the page marks an article, so is what lies outside. Blocks of ten words
    or more, a tenth of them stop words, are kept. Second pass: the others take
    the label of the nearest decided blocks before and after them in the same
    article. Where these differ, or there are none, a marked article keeps the
    block; elsewhere the nearer one decides (of equally near ones the first, but
    for a heading the second).

    `pages` needs a column html; columns named text and n_chars are replaced. A
    null or empty page, and one without an article, has an empty text.
    """
    pages = pages.drop("text", "n_chars")
    at, kept = pages.columns.index("html"), [k for k, c in enumerate(pages.columns) if c != "html"]
    names = [*[pages.columns[k] for k in kept], "text"]

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for first in range(0, len(whole), 256):  # small batches, to hold few pages twice
                batch = whole.slice(first, 256)
                texts = pa.array((main_text(x.as_py() or "", stop_words) for x in batch.column(at)), pa.string())
                yield pa.RecordBatch.from_arrays([*[batch.column(k) for k in kept], texts], names=names)
    schema = ", ".join([*[f"`{f.name}` {f.dataType.simpleString()}" for f in pages.schema.fields if f.name != "html"], "text string"])
    return pages.mapInArrow(extract, schema).withColumn("n_chars", F.length("text").cast("long"))
