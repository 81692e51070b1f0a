"""The main text of web pages, told from menus, notices and other furniture by how much text comes with how few tags.

A page is read once, as a stream of parser events.  Each block of text is a
line with its ratio of text to tags.  The ratios are smoothed over
neighbouring lines, and lines above a threshold are where the article lies.
The element that holds most of their text is taken whole, so headings and
short paragraphs stay with it.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Width of the Gaussian that smooths the ratios, in lines.
SIGMA = 1.0
#: Share of the largest article's text from which another one counts too, and of the page's text that marked articles must hold.
ALSO, LEAST = 1 / 3, 1 / 5

# Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that begin and end a line of text.
BLOCK = frozenset("""address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form
    h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul""".split())
# Elements whose text is never part of an article.
FURNITURE = frozenset("""aside button canvas datalist dialog footer form head header iframe label menu nav noscript object option script search select
    style svg template textarea title""".split())
# Words in the class, id or role of such elements.
MARKS = frozenset("""ad ads advert adverts advertisement advertising adsense alert banner breadcrumb breadcrumbs comment comments commentlist complementary
    consent contentinfo cookie cookies copyright dialog disclaimer discussion disqus footer gdpr header masthead menu modal nav navbar navigation newsletter
    notice notices notification overlay pager pagination paywall popup promo promotion recommended related replies respond responses search share sharing
    sidebar signup social sponsor sponsored subscribe subscription toolbar topbar""".split())
# Words before a mark that say that it is absent or merely beside the element.
BESIDE = frozenset("has have no non with without".split())
ARTICLE = frozenset("articlebody article content entry main post story".split())
#: Headings of the readers' part of a page.
COMMENTS = re.compile(r"(\d+ )?(comments?|leave a (comment|reply)|kommentare?|commentaires?|comentarios?)( \(\d+\))?:?", re.I)
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# What an opening tag ends if it was left open; any other line ends a paragraph.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}

NAMES = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


class Element:
    """An open element: ``out`` if its text is left out, ``head`` if that is because of a header, ``rank`` if it is marked as an article."""

    def __init__(self, tag: str, parent: Element | None = None, out: bool = False, head: bool = False, rank: int = 0):
        self.tag, self.parent, self.out, self.head, self.rank = tag, parent, out, head, rank

    def above(self):
        at = self
        while at:
            yield at
            at = at.parent


class Lines(HTMLParser):
    """Collects the lines of a page, each with its ratio of text to tags and the element that holds it."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.found, self.text, self.tags, self.linked, self.link = [], [], 0, 0, False
        self.at = Element("")

    def end_line(self) -> None:
        text = " ".join("".join(self.text).split())
        if text and self.found and self.at.tag in HEADINGS and COMMENTS.fullmatch(text):
            # What follows beside this heading was written by readers.
            self.at.parent.out = True
        elif text:
            self.found.append((text, max(0, len(text) - self.linked) / max(1, self.tags), self.at))
        self.text, self.tags, self.linked = [], 0, 0

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag in BLOCK:
            self.end_line()
            self.leave(ENDS.get(tag, {"p"}))
        elif tag == "br":
            self.text.append(" ")
        self.tags += 1
        self.link = self.link or tag == "a"
        if tag not in VOID and (tag in BLOCK or tag in FURNITURE or attrs or self.at.out):
            element = self.element(tag, {name: value or "" for name, value in attrs})
            if tag in BLOCK or element.out:
                self.at = element

    def element(self, tag: str, given: dict) -> Element:
        names = [w.lower() for kind in ("class", "id", "role") for w in ["", *NAMES.findall(given.get(kind, ""))]]
        marks = {w for before, w in zip(names, names[1:]) if w in MARKS and before not in BESIDE}
        if tag in HEADINGS or tag in ("html", "body", "main"):
            marks = set()
        hidden = "hidden" in given or given.get("aria-hidden") == "true" or "display:none" in given.get("style", "").replace(" ", "")
        rank = 3 if tag == "article" else 2 if tag == "main" or given.get("role") == "main" else int(tag in ("div", "section", "td") and not ARTICLE.isdisjoint(names))
        inherited = self.at.out
        if inherited and rank > 1:
            # Some sites put the whole page into a form.
            inherited = [e.tag for e in self.at.above() if e.out][-1] != "form"
        if inherited and tag in HEADINGS and self.at.head:
            # An article's own header holds its title.
            inherited = not any(e.rank and not e.out for e in self.at.above())
        out = inherited or hidden or bool(marks) or tag in FURNITURE
        head = out and (self.at.head or tag == "header" or "header" in marks)
        return Element(tag, self.at, out, head, 0 if out else rank)

    def leave(self, tags: set) -> None:
        """Close the innermost open element of ``tags``, but none beyond the block that is being written."""
        for at in self.at.above():
            if at.tag in tags:
                self.at = at.parent
            if at.tag in tags or at.tag in BLOCK and at.tag != "p":
                return

    def handle_endtag(self, tag: str) -> None:
        self.tags += 1
        if tag == "a":
            self.link = False
        if tag in BLOCK:
            self.end_line()
            self.at = next((at.parent for at in self.at.above() if at.tag == tag), self.at)
        else:
            self.leave({tag})

    def handle_data(self, data: str) -> None:
        if not self.at.out:
            self.text.append(data)
            self.linked += len(data) * self.link


def smoothed(ratios: np.ndarray) -> np.ndarray:
    """Each ratio as the Gaussian mean of those around it."""
    reach = int(3 * SIGMA)
    weights = np.exp(-0.5 * (np.arange(-reach, reach + 1) / SIGMA) ** 2)
    within = slice(reach, reach + len(ratios))
    return np.convolve(ratios, weights)[within] / np.convolve(np.ones(len(ratios)), weights)[within]


def content(lines: list) -> list[str]:
    """The lines of the region where the article lies."""
    ratios = smoothed(np.array([ratio for _, ratio, _ in lines]))
    rich = ratios >= ratios.std()
    # Lines below the threshold hardly count, unless there is nothing else.
    weights = np.where(rich, 1.0, 0.001) * [len(text) for text, _, _ in lines]
    held: dict[Element, float] = {}
    for (_, _, at), weight in zip(lines, weights.tolist()):
        for e in at.above():
            held[e] = held.get(e, 0.0) + weight
    for rank in (3, 2, 1):
        outer = {e: w for e, w in held.items() if e.rank == rank and not any(a.rank == rank for a in e.parent.above())}
        if sum(outer.values()) >= LEAST * weights.sum():
            chosen = {e for e, w in outer.items() if w >= ALSO * max(outer.values())}
            return [text for text, _, at in lines if not chosen.isdisjoint(at.above())]
    # No article is marked: the parts of the page that hold rich lines, and the page's title.
    part = lambda at: next(e for e in at.above() if e.tag in ("", "body", "div", "section", "td"))
    chosen = {part(at) for (_, _, at), is_rich in zip(lines, rich) if is_rich}
    return [text for text, _, at in lines if part(at) in chosen or at.tag == "h1"]


def main_text(html: str) -> str:
    """The blocks of a page's article, one a line; empty if it has none."""
    page = Lines()
    page.feed(html)
    page.close()
    page.end_line()
    return "\n".join(content(page.found)) if page.found else ""


def extract(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, main ``text`` and its length ``n_chars`` of every page.

    Character references are decoded, white space within a block becomes one
    space, and blocks are joined by line breaks in the order of the page.
    Pages that are null, empty or without text have an empty one; repeated
    rows stay repeated, and an empty table gives an empty result.  Pages are
    read whole, one at a time, however long.
    """
    def run(batches):
        for batch in batches:
            texts = pa.array([main_text(html.as_py() or "") for html in batch.column(2)], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), texts], names=["page_id", "url", "text"])

    rows = pages.select("page_id", "url", "html")
    kinds = {name: rows.schema[name].dataType.simpleString() for name in ("page_id", "url")}
    found = rows.mapInArrow(run, f"page_id {kinds['page_id']}, url {kinds['url']}, text string")
    return found.withColumn("n_chars", F.length("text").cast("long"))
