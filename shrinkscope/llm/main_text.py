"""Main text of web pages, found by composite text density.

For every element of a page the characters per tag are computed and lowered
where much of them is link text.  The element whose children have the largest
sum of densities holds the article or its largest part; the lowest density on
the way from it up to the body is the threshold that everything else on the page
has to reach to belong to the article.  What an article tag encloses is judged
like any other text.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shrinkscope.llm.words import runs

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that begin a block of their own; each ends an open paragraph.
BLOCKS = frozenset(
    "address article aside blockquote body center dd details dialog dir div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hgroup hr html li main menu nav ol optgroup option p pre section summary table tbody td "
    "tfoot th thead tr ul".split()
)
#: An opening tag ends the nearest of these, unless one of the second set stands between.
ENDS = {
    "li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}),
    "option": ({"option"}, {"select"}),
}
#: Elements that never hold article text.
NEVER = frozenset(
    "head title script style noscript template nav footer aside form button select textarea input iframe object svg "
    "canvas audio video dialog menu math map".split()
)
#: Parts of class names, ids and roles that mark what surrounds an article.
AROUND = frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner cookie cookies consent gdpr "
    "notice notices alert popup modal overlay newsletter subscribe subscription signup login sidebar sidebars widget "
    "menu menus nav navbar navigation breadcrumb breadcrumbs pagination pager footer masthead comment comments disqus "
    "respond replies share sharing social related recommended recommendations toolbar skip copyright complementary "
    "contentinfo search".split()
)
NAME_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
#: Those of them that mark what readers wrote, which can be longer than the article.
READERS = frozenset("comment comments disqus respond replies".split())
#: Which open element an opening tag ends, by the name of the rule: these tags end it, and it isn't looked for beyond those.
OPEN = {"p": ({"p"}, {"table", "button", "td", "th"})} | ENDS


class Element:
    __slots__ = ("tag", "parent", "inner", "around", "open", "chars", "tags", "link_chars", "link_tags", "density", "total")

    def __init__(self, tag: str, parent: Element | None, around: str = ""):
        self.tag, self.parent, self.around, self.inner = tag, parent, around, []
        self.open = parent.open if parent else {}
        if any(tag in tags or tag in within for tags, within in OPEN.values()):
            self.open = self.open | {
                rule: self if tag in tags else None for rule, (tags, within) in OPEN.items() if tag in tags or tag in within
            }


def surrounds(tag: str, attributes: list[tuple[str, str | None]], in_article: bool) -> str:
    """Why an element holds something other than the article: its "tag", its "name" or its "readers"; else empty."""
    if tag in NEVER or tag == "header" and not in_article:
        return "tag"
    if tag in ("html", "body", "main") or not attributes:
        return ""
    for name, value in attributes:
        if name == "hidden" or name == "aria-hidden" and value == "true":
            return "tag"
        if name == "style" and value and re.search(r"display\s*:\s*none", value):
            return "tag"
        if name in ("class", "id", "role") and value:
            for word in value.split():
                parts = [p.lower() for p in NAME_PARTS.findall(word)]
                if tag == "article":
                    if parts and parts[0] in ("comment", "comments"):
                        return "readers"
                elif parts and parts[0] not in ("no", "has", "with", "without") and not AROUND.isdisjoint(parts):
                    return "name" if READERS.isdisjoint(parts) else "readers"
                elif parts == ["header"] and not in_article:
                    return "name"
    return ""


class Tree(HTMLParser):
    """Builds the elements of a page, closing what its author left open."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.root = self.at = Element("html", None)
        self.body = None
        self.unclosed = Counter()
        # Sections such as <![if]> are comments on a web page; the parser would stop at some of them.
        self.feed(html.replace("<![", "<! ["))
        self.close()

    def _end(self, rule: str) -> None:
        if (e := self.at.open.get(rule)) is not None:
            self._leave(e)

    def _leave(self, e: Element) -> None:
        while self.at is not e:
            self.unclosed[self.at.tag] -= 1
            self.at = self.at.parent
        self.unclosed[e.tag] -= 1
        self.at = e.parent

    def handle_starttag(self, tag, attrs):
        if tag == "html" or tag == "body" and self.body is not None:
            return
        if tag in BLOCKS:
            self._end("p")
        if tag in ENDS:
            self._end(tag)
        if tag in ("body", "article", "main", "nav", "div", "h1", "p") and self.at.tag == "head":
            self._leave(self.at)
        e = Element(tag, self.at, surrounds(tag, attrs, self.unclosed["article"] > 0))
        self.at.inner.append(e)
        if tag == "body":
            self.body = e
        if tag not in VOID:
            self.at = e
            self.unclosed[tag] += 1

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag):
        if tag in ("html", "body") or not self.unclosed[tag]:
            return
        e = self.at
        while e.parent is not None and e.tag != tag:
            if e.tag in BLOCKS and tag not in BLOCKS:
                return
            e = e.parent
        if e.parent is not None:
            self._leave(e)

    def handle_data(self, data):
        self.at.inner.append(data)


def reconsider(body: Element) -> None:
    """Take back what names say where an element holds most of the page's text.

    ``page-with-sidebar`` is no sidebar.  Readers' comments stay out however long they
    are, unless a heading, article or main part stands among them.
    """
    found, waiting = [], [body]
    while waiting:
        e = waiting.pop()
        found.append(e)
        waiting.extend(x for x in e.inner if type(x) is Element and x.around != "tag")
    held: dict[Element, tuple[int, bool]] = {}
    for e in reversed(found):
        inner = [x for x in e.inner if type(x) is Element and x.around != "tag"]
        inner = [held[x] for x in inner if x.around != "readers" or held[x][1]]
        chars = sum(len(x.strip()) for x in e.inner if type(x) is str) + sum(n for n, _ in inner)
        held[e] = chars, e.tag in ("h1", "article", "main") or any(is_article for _, is_article in inner)
    for e in found:
        chars, is_article = held[e]
        if e.around and 2 * chars > held[body][0] and (e.around == "name" or is_article and e.tag != "article"):
            e.around = ""


def gather_bare_text(e: Element) -> None:
    """Put text that stands beside blocks, with the tags within it, into elements without a tag."""
    if not any(type(x) is Element and x.tag in BLOCKS for x in e.inner):
        return
    inner, bare = [], None
    for x in e.inner:
        if type(x) is Element and (x.tag in BLOCKS or x.around):
            inner.append(x)
            bare = None
            continue
        if bare is None:
            inner.append(bare := Element("", e))
        bare.inner.append(x)
        if type(x) is Element:
            x.parent = bare
    e.inner = inner


def in_order(top: Element) -> list[Element]:
    """All elements from ``top`` on, parents first."""
    found, waiting = [], [top]
    while waiting:
        e = waiting.pop()
        found.append(e)
        gather_bare_text(e)
        waiting.extend(x for x in reversed(e.inner) if type(x) is Element)
    return found


def measure(elements: list[Element]) -> None:
    """Set every element's density and the sum of its children's densities."""
    for e in reversed(elements):
        e.chars = e.tags = e.link_chars = e.link_tags = 0
        for x in e.inner:
            if type(x) is str:
                e.chars += len(x) if not x.isspace() else 0
            else:
                e.chars += x.chars
                e.tags += x.tags + (x.tag != "")
                e.link_chars += x.link_chars
                e.link_tags += x.link_tags + (x.tag == "a")
        if e.tag == "a":
            e.link_chars = e.chars
    body = elements[0]
    linked = body.link_chars / max(body.chars, 1)
    for e in reversed(elements):
        e.density = e.chars / max(e.tags, 1)
        if linked and e.chars:
            base = math.log(e.chars * e.link_chars / max(e.chars - e.link_chars, 1) + linked * e.chars + math.e)
            ratio = e.chars / max(e.link_chars, 1) * max(e.tags, 1) / max(e.link_tags, 1)
            e.density *= math.log(max(ratio, 1)) / max(math.log(base), 1e-3)
        e.total = sum(x.density for x in e.inner if type(x) is Element and not x.around)


def choose(body: Element) -> list[Element]:
    """The elements that make up the article, in page order."""
    best, waiting = body, [body]
    while waiting:
        e = waiting.pop()
        best = e if e.total > best.total else best
        waiting.extend(x for x in reversed(e.inner) if type(x) is Element and not x.around)
    threshold, e, above = best.density, best, set()
    while e is not body:
        e = e.parent
        above.add(e)
        threshold = min(threshold, e.density)
    chosen, waiting = [], [body]
    while waiting:
        e = waiting.pop()
        if e is best or e not in above and e.chars and e.density >= threshold:
            chosen.append(e)
        else:
            waiting.extend(x for x in reversed(e.inner) if type(x) is Element and not x.around)
    return chosen


def text_of(elements: list[Element]) -> str:
    """Their text, with white space between blocks and each run of white space as one space."""
    parts: list[str] = []

    def walk(top: Element) -> None:
        waiting: list = [top]
        while waiting:
            x = waiting.pop()
            if type(x) is str:
                parts.append(x)
            elif x.tag in BLOCKS or x.tag == "br":
                parts.append("\n")
                waiting.append("\n")
                waiting.extend(y for y in reversed(x.inner) if type(y) is str or not y.around)
            else:
                waiting.extend(y for y in reversed(x.inner) if type(y) is str or not y.around)

    for e in elements:
        walk(e)
    return " ".join("".join(parts).split())


def main_text(html: str | None) -> str:
    """The article of a page: empty for a null or empty page and for one without text outside its surroundings."""
    if not html:
        return ""
    tree = Tree(html)
    body = tree.body or tree.root
    reconsider(body)
    measure(in_order(body))
    return text_of(choose(body))


def extract_text(pages: DataFrame) -> DataFrame:
    """Return page_id, url, text and n_chars (code points) for each row of ``pages``.

    The whole html is read, however malformed, and all of the article's text is
    returned.  Rows with equal page_id are read one by one; other columns are ignored.
    """
    rows = pages.select("page_id", F.col("url").cast("string").alias("url"), F.col("html").cast("string").alias("html"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in runs(batches, "html"):
            texts = [main_text(html) for html in batch.column(2).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                ["page_id", "url", "text", "n_chars"],
            )

    kind = rows.schema["page_id"].dataType.simpleString()
    return rows.mapInArrow(read, f"page_id {kind}, url string, text string, n_chars long")
