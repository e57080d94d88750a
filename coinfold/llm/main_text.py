"""Main text of web pages, by a vote of each host's pages on where it stands.

Every page scores its containers by the text they hold outside menus, adverts
and other page furniture. The pages of a host vote with these scores on
generalised paths of tags and classes (digits dropped), and the text is then
taken from the winning path. A page that lacks the path, or has no text there,
falls back to its own best container. What stands beside the winner in the same
article belongs to the text too.

Names and forms that usually mark furniture also wrap whole pages, so an element
is judged once the page is read: one that holds the page's article is none.
Teasers and reader comments are often articles too; what is named as such, or
stands in furniture beside a longer text, is not the page's article.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import blake2b
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coinfold.llm.common import read_corpus

VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
BLOCKS = {"address", "article", "blockquote", "body", "caption", "dd", "div", "dl", "dt", "fieldset", "figcaption", "figure",
          "h1", "h2", "h3", "h4", "h5", "h6", "hr", "html", "li", "main", "ol", "p", "pre", "section", "summary", "details",
          "table", "tbody", "td", "tfoot", "th", "thead", "tr", "ul"}
CONTAINERS = {"article", "body", "div", "main", "section", "td"}
# Tags that a new block of the same kind closes when the page forgot to.
CLOSED_BY_BLOCK = {"p", "h1", "h2", "h3", "h4", "h5", "h6"}
CLOSED_BY_SAME = {"li", "dt", "dd", "tr", "td", "th"}
# Tags whose content is never shown as text.
SILENT_TAGS = {"canvas", "datalist", "head", "iframe", "noscript", "object", "script", "select", "style", "svg", "template",
               "textarea", "title"}
# Tags, roles and words in class or id that mark page furniture.
FURNITURE_TAGS = {"aside", "button", "dialog", "footer", "header", "menu", "nav"}
FURNITURE_ROLES = {"alert", "alertdialog", "banner", "complementary", "contentinfo", "dialog", "menu", "menubar", "navigation", "search"}
COMMENT_WORDS = {"comment", "comments", "discussion", "disqus", "replies"}
# Words that mark rows of buttons, unless there are whole sentences inside the article.
BUTTON_WORDS = {"share", "sharing", "social"}
# Words that mark furniture unless most text of the article, or of a page without one, is inside; forms are treated alike.
WRAPPER_WORDS = {"ad", "ads", "advert", "adverts", "advertisement", "banner", "breadcrumb", "breadcrumbs", "consent", "cookie", "cookies",
                 "footer", "gdpr", "header", "masthead", "menu", "modal", "nav", "navbar", "navigation", "newsletter", "notice",
                 "notices", "pagination", "pager", "popup", "promo", "related", "sidebar", "sponsor", "sponsored",
                 "subscribe", "toolbar", "widget"}
OUTSIDE_PARAGRAPHS = SILENT_TAGS | FURNITURE_TAGS | {"form"}
NO_FURNITURE, BUTTONS, PERHAPS, FURNITURE, COMMENTS = range(5)
# Shortest text without links that counts as a sentence and not as a label.
SENTENCE = 40
WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
FADE = 0.9
# Tasks that the pages of one host are spread over.
DEALS = 64


@dataclass
class Node:
    """A container or a piece of furniture. ``parent`` is the number of the node around it; the page itself is node 0.

    The three lengths count the text inside: shown, shown as links, and hidden as furniture.
    """

    tag: str
    parent: int
    path: str
    container: bool
    furniture: int
    hidden: bool = False
    score: float = 0.0
    shown: int = 0
    linked: int = 0
    covered: int = 0


class PageReader(HTMLParser):
    """Collects a page's text blocks, each with its innermost node and how much of it is links."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        # An open element: its tag, the innermost node (itself or one around it), whether it is silent, whether it is a link.
        self.open: list[tuple[str, int, bool, bool]] = []
        self.nodes = [Node("", 0, "00000000", False, NO_FURNITURE)]
        self.blocks: list[tuple[str, int, int]] = []
        self.text: list[str] = []
        self.linked = self.silent = self.links = 0

    def innermost(self) -> int:
        return self.open[-1][1] if self.open else 0

    def flush(self) -> None:
        text = " ".join("".join(self.text).split())
        if text:
            self.blocks.append((text, self.innermost(), self.linked))
        self.text, self.linked = [], 0

    def close_to(self, depth: int) -> None:
        around = self.open[depth - 1][1] if depth else 0
        if self.innermost() != around or any(tag in BLOCKS for tag, _, _, _ in self.open[depth:]):
            self.flush()
        for _, _, silent, link in self.open[depth:]:
            self.silent -= silent
            self.links -= link
        del self.open[depth:]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in VOID:
            if tag == "hr":
                self.flush()
            elif tag == "br":
                self.text.append(" ")
            return
        if tag in BLOCKS or tag in OUTSIDE_PARAGRAPHS:
            for depth in range(len(self.open) - 1, -1, -1):
                above = self.open[depth][0]
                if above in CLOSED_BY_BLOCK and tag not in OUTSIDE_PARAGRAPHS or above == tag and tag in CLOSED_BY_SAME:
                    self.close_to(depth)
                    break
                if above in BLOCKS and above not in CLOSED_BY_SAME:
                    break
            if tag in BLOCKS:
                self.flush()
        given = dict(attrs)
        silent = tag in SILENT_TAGS or "hidden" in given
        furniture = FURNITURE if tag in FURNITURE_TAGS or given.get("role") in FURNITURE_ROLES else NO_FURNITURE
        if tag == "form" or given.get("role") == "form":
            furniture = max(furniture, PERHAPS)
        names = f"{given.get('class') or ''} {given.get('id') or ''}"
        if tag not in ("html", "body", "main") and names != " ":
            words = {w.lower() for w in WORD.findall(names)}
            marks = ((COMMENTS, COMMENT_WORDS), (PERHAPS, WRAPPER_WORDS), (BUTTONS, BUTTON_WORDS))
            furniture = max(furniture, next((mark for mark, known in marks if words & known), NO_FURNITURE))
        if silent or furniture:
            self.flush()
        node = self.innermost()
        if not silent and not self.silent and (tag in CONTAINERS or furniture):
            around, path = self.nodes[node], None
            if tag in CONTAINERS:
                kind = re.sub(r"\d+", "", (given.get("class") or "").split(" ")[0])
                # A digest of all steps has the same length at any depth; equal votes go to the outer path.
                steps = f"{around.path}/{tag}.{kind}".encode("utf-8", "replace")
                path = f"{int(around.path[:8]) + 1:08d}-{blake2b(steps, digest_size=12).hexdigest()}"
            self.nodes.append(Node(tag, node, path or around.path, path is not None, furniture))
            node = len(self.nodes) - 1
        self.silent += silent
        self.links += tag == "a"
        self.open.append((tag, node, silent, tag == "a"))

    def handle_endtag(self, tag: str) -> None:
        for depth in range(len(self.open) - 1, -1, -1):
            above = self.open[depth][0]
            if above == tag:
                self.close_to(depth)
                return
            if above in CONTAINERS and tag not in CONTAINERS and tag not in OUTSIDE_PARAGRAPHS:
                return

    def handle_data(self, data: str) -> None:
        if not self.silent:
            self.text.append(data)
            self.linked += len(data) if self.links else 0

    def article(self, whole: list[int]) -> int:
        """The page's longest article or main element, or 0 if all of them are teasers or comments; ``whole`` are text lengths."""
        marked, comments = [NO_FURNITURE] * len(self.nodes), [0] * len(self.nodes)
        for n, node in enumerate(self.nodes):
            marked[n] = max(marked[node.parent], node.furniture)
            comments[n] = comments[node.parent] + (node.furniture == COMMENTS)
        plain = [0] * (COMMENTS + 1)
        for text, n, linked in self.blocks:
            plain[marked[n]] += max(0, len(text) - linked)
        articles = [n for n, node in enumerate(self.nodes) if node.tag in ("article", "main")]
        for n in sorted(articles, key=lambda n: (comments[n], -whole[n], n)):
            # Text outside of furniture, or for comments outside of what surely is furniture, is likelier the page's own.
            rival = sum(plain[:FURNITURE]) if comments[n] else plain[NO_FURNITURE]
            if marked[n] == NO_FURNITURE or (rival == 0 if comments[n] else whole[n] > rival):
                return n
        return 0

    def judge(self) -> None:
        """Tell furniture from wrappers, drop the blocks in furniture and score the containers."""
        nodes, inner = self.nodes, range(len(self.nodes) - 1, 0, -1)
        size = [0] * len(nodes)
        sentences = [False] * len(nodes)
        for text, node, linked in self.blocks:
            size[node] += len(text)
            sentences[node] |= len(text) - linked >= SENTENCE
        whole = size.copy()
        for n in inner:
            whole[nodes[n].parent] += whole[n]
            sentences[nodes[n].parent] |= sentences[n]
            # What surely is furniture does not count as text of the page.
            size[nodes[n].parent] += 0 if nodes[n].furniture >= FURNITURE else size[n]
        around = article = self.article(whole)
        while around:
            nodes[around].furniture = NO_FURNITURE
            around = nodes[around].parent
        inside = [False] * len(nodes)
        for n, node in enumerate(nodes):
            inside[n] = n == article or inside[node.parent]
            wrapper = inside[n] and (node.furniture in (BUTTONS, PERHAPS) and 2 * size[n] > size[article]
                                     or node.furniture == BUTTONS and article > 0 and sentences[n])
            node.hidden = nodes[node.parent].hidden or node.furniture != NO_FURNITURE and not wrapper
        for text, n, linked in self.blocks:
            if nodes[n].hidden:
                nodes[n].covered += len(text)
            else:
                nodes[n].shown += len(text)
                nodes[n].linked += linked
                nodes[n].score += max(0, len(text) - 2 * linked)
        for n in inner:
            node, parent = nodes[n], nodes[nodes[n].parent]
            parent.score += node.score * (FADE if node.container else 1)
            parent.shown, parent.linked, parent.covered = parent.shown + node.shown, parent.linked + node.linked, parent.covered + node.covered
        self.blocks = [b for b in self.blocks if not nodes[b[1]].hidden]

    def containers(self) -> list[int]:
        return [n for n, node in enumerate(self.nodes) if node.container and not node.hidden]

    def widened(self, chosen: int) -> int:
        """The article or main element around a node, or else the highest node that adds only text, and few links."""
        above, n = [], chosen
        while n := self.nodes[n].parent:
            above.append(n)
        for tag in ("article", "main"):
            if self.nodes[chosen].tag == tag:
                return chosen
            if found := [n for n in above if self.nodes[n].tag == tag]:
                return found[-1]
        inside = self.nodes[chosen]
        for n in above:
            node = self.nodes[n]
            if node.covered > inside.covered or 2 * (node.linked - inside.linked) > node.shown - inside.shown:
                break
            chosen = n
        return chosen

    def text_in(self, chosen: set[int]) -> str:
        within = [False] * len(self.nodes)
        for n, node in enumerate(self.nodes):
            within[n] = n in chosen or within[node.parent]
        return "\n\n".join(text for text, n, _ in self.blocks if within[n])


def read_page(html: str) -> PageReader:
    reader = PageReader()
    reader.feed(html)
    reader.close()
    reader.close_to(0)
    reader.flush()
    reader.judge()
    return reader


def text_at(page: PageReader, path: str | None) -> str:
    """The text under ``path`` and beside it in its article, or else around the page's best container, or else all there is."""
    containers = page.containers()
    text = page.text_in({page.widened(n) for n in containers if page.nodes[n].path == path and page.nodes[n].shown})
    if not text and containers:
        text = page.text_in({page.widened(max(containers, key=lambda n: (page.nodes[n].score, -n)))})
    return text or page.text_in({0})


def host_paths(pages: DataFrame) -> DataFrame:
    """``(host, path)``: the path each host's ``pages (host, html)`` vote for; equal votes go to the first by name."""

    def votes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for host, html in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                page = read_page(html or "")
                scored = [(page.nodes[n].path, page.nodes[n].score) for n in page.containers()]
                most = max((score for _, score in scored), default=0)
                if most > 0:
                    share = {}
                    for path, score in scored:
                        share[path] = max(share.get(path, 0.0), score / most)
                    rows += [(host, path, round(1000 * s)) for path, s in share.items() if s >= 0.5]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows) if rows else [[]] * 3, [pa.string(), pa.string(), pa.int64()])],
                ["host", "path", "vote"])

    return (
        pages.select("host", "html").mapInArrow(votes, "host string, path string, vote long")
        .groupBy("host", "path").agg(F.sum("vote").alias("votes"))
        .groupBy("host").agg(F.min_by("path", F.struct(-F.col("votes"), "path")).alias("path"))
    )


def with_main_text(pages: DataFrame) -> DataFrame:
    """``(page_id, url, text, n_chars)`` per row of ``pages (page_id, url, html)``.

    NULL and empty pages, and pages of furniture alone, have an empty text.
    Pages without a readable host vote together. Repeated rows are returned as
    often as they come; other columns are ignored.
    """
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1)), F.lit(""))
    known = pages.select("page_id", "url", F.col("html").cast("string"), host.alias("host"))

    def extracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [text_at(read_page(html or ""), path)
                     for html, path in zip(batch.column("html").to_pylist(), batch.column("path").to_pylist())]
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                ["page_id", "url", "text", "n_chars"])

    schema = known.select("page_id", "url", F.lit("").alias("text"), F.lit(0).cast("long").alias("n_chars")).schema
    # Each deal of a host's pages meets its own copy of the path, so that no task grows with one host.
    dealt = known.withColumn("deal", F.monotonically_increasing_id() % DEALS)
    paths = host_paths(known).withColumn("deal", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(DEALS - 1).cast("long"))))
    return dealt.join(paths, ["host", "deal"], "left").select("page_id", "url", "html", "path").mapInArrow(extracted, schema)


def page_main_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """Main text of every stored web page."""
    return with_main_text(read_corpus(spark, base_dir, "pages"))
