"""Main text of web pages: marked articles, and for other pages what their host doesn't repeat."""

from __future__ import annotations

import re
from dataclasses import dataclass
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import scratch_root
from .wordscan import Words, text_slices

#: Words; the shortest repeated run that counts as boilerplate.
SHORTEST_RUN = 8

INLINE = frozenset("a abbr b bdi bdo big cite code del dfn em font i img ins kbd label mark q s samp small span strong "
                   "sub sup time tt u var wbr".split())
#: Elements that may stay open or have no end tag; they never hold a region.
LOOSE = INLINE | frozenset("area base br col colgroup dd dt embed hr input li link meta option p param source tbody td "
                           "tfoot th thead tr track".split())
UNSEEN = frozenset("head title script style noscript template iframe object svg canvas audio video math".split())
#: What may stand in a head; anything else starts the body, since ``</head>`` may be left out.
IN_HEAD = frozenset("html head title base basefont bgsound link meta noframes noscript script style template".split())
AROUND = frozenset("nav footer aside form button select textarea dialog menu".split())
AROUND_ROLES = frozenset("navigation complementary contentinfo search dialog alert alertdialog menu menubar".split())
AROUND_NAMES = frozenset(
    "ad ads adsense advert advertisement advertisements adverts banner breadcrumb breadcrumbs comment comments consent "
    "cookie cookies disqus footer menu modal nav navbar navigation newsletter notice notices outbrain pagination popup "
    "promo promotion related share sharing sidebar signup skip social sponsor sponsored subscribe subscription taboola "
    "toolbar widget widgets".split())
#: Names of boxes that list articles of their own.
LIST_NAMES = frozenset("comment comments disqus outbrain promo promotion related sponsor sponsored taboola".split())
#: Page headers go; the header of an article holds its title.
HEADER = "header"
#: Words that say nothing about what a box holds: "related-posts" is side text, "related-work" may not be.
BOX_WORDS = frozenset("area articles bar block box button buttons container content form group icons inner items link links list "
                      "main outer page panel posts section site slot stories top unit wrap wrapper".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_NAME_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")

#: Article text that a class or id hints to be side text; the host's other pages decide.
HINTED = 3
ARTICLE, OPEN, SIDE = 2, 1, 0
#: Side text only by a class or id.
NAMED, LISTED = -1, -2
#: Text in a form that may span the page.
FORM = -3


@dataclass
class NamedArticle:
    """An article that is side text only by a class or id, its own or one around it."""

    kind: int
    #: Numbers of the elements around it, and its own.
    around: frozenset[int]
    number: int
    looks: str | None
    length: int = 0


class PageReader(HTMLParser):
    """Splits a page into blocks of text, each in an article, beside the content, or open (neither).

    Elements whose numbers are in ``plain`` are judged without their class and id.
    """

    def __init__(self, page: str, plain: frozenset[int] = frozenset()):
        super().__init__(convert_charrefs=True)
        self.blocks: list[tuple[int, str]] = []
        self.parts: list[str] = []
        #: Tag, kind, number and named article of each open element.
        self.regions: list[tuple[str, int | None, int, NamedArticle | None]] = [("", OPEN, 0, None)]
        self.plain, self.number = plain, 0
        self.named: list[NamedArticle] = []
        self.kinds = {"main": False, "article": False}
        self.feed(page)
        self.close()
        self._end_block()

    def _end_block(self) -> None:
        text = " ".join("".join(self.parts).split())
        _, kind, _, article = self.regions[-1]
        if text and kind is not None:
            self.blocks.append((kind if kind == FORM else max(kind, SIDE), text))
            if article and kind == article.kind:
                article.length += len(text)
        self.parts = []

    @staticmethod
    def _names(tag: str, attrs: dict[str, str | None]) -> tuple[set[str], bool]:
        """Side text words of an element's class and id, and whether one only occurs beside other words."""
        found, hinted = set(), False
        # The id of a heading repeats its words.
        for given in f"{attrs.get('class') or ''} {'' if tag in HEADINGS else attrs.get('id') or ''}".split():
            parts = {x.lower() for x in _NAME_PARTS.findall(given)}
            side = parts & (AROUND_NAMES | {HEADER})
            if side and parts - side <= BOX_WORDS:
                found |= side
            elif side - {HEADER}:
                hinted = True
        return found, hinted

    def _open(self, tag: str, attrs: dict[str, str | None]) -> None:
        kind, article = self._region(tag, attrs), self.regions[-1][3]
        marks = (tag, (attrs.get("role") or "").lower())
        if kind in (NAMED, LISTED) and ("article" in marks or "main" in marks) and not (article and article.looks is not None):
            around = frozenset(number for _, _, number, _ in self.regions)
            article = NamedArticle(kind, around, self.number, (attrs.get("class") or "") if "article" in marks else None)
            self.named.append(article)
        self.regions.append((tag, kind, self.number, article))

    def _region(self, tag: str, attrs: dict[str, str | None]) -> int | None:
        now = self.regions[-1][1]
        if now is None or tag in UNSEEN:
            return None
        role = (attrs.get("role") or "").lower()
        names, hinted = (set(), False) if self.number in self.plain else self._names(tag, attrs)
        hidden = "hidden" in attrs or attrs.get("aria-hidden") == "true"
        if tag == "form" and now in (OPEN, FORM) and not names & AROUND_NAMES:
            return FORM
        if now == SIDE or tag in AROUND or role in AROUND_ROLES or hidden:
            return SIDE
        if now in (OPEN, FORM) and (tag == HEADER or role == "banner"):
            return SIDE
        if tag not in ("html", "body", "main") and names & AROUND_NAMES:
            return LISTED if now == LISTED or names & LIST_NAMES else NAMED
        if now in (NAMED, LISTED):
            return now
        if now in (OPEN, FORM) and tag == "div" and HEADER in names:
            return NAMED
        if tag == "article" or tag == "main" or role in ("main", "article"):
            self.kinds["article" if "article" in (tag, role) else "main"] = True
            return now if now == HINTED else ARTICLE
        return HINTED if now == ARTICLE and hinted else now

    def _end_head(self) -> None:
        if self.regions[-1][0] == "head":
            self._end_block()
            self.regions.pop()

    def handle_starttag(self, tag, attrs):
        if tag not in IN_HEAD:
            self._end_head()
        if tag in INLINE:
            return
        self.number += 1
        self._end_block()
        if self.regions[-1][0] == "p" and tag != "br":
            self.regions.pop()  # any block ends a paragraph
        if tag == "p" and self._region(tag, dict(attrs)) != self.regions[-1][1]:
            self.regions.append((tag, SIDE, self.number, None))
        elif tag not in LOOSE:
            self._open(tag, dict(attrs))

    def handle_startendtag(self, tag, attrs):
        # The closing slash means nothing in HTML, except in drawings and formulas, which are unseen anyway.
        if self.regions[-1][1] is not None or self.regions[-1][0] == "head":
            self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag):
        if tag in INLINE:
            return
        self._end_block()
        for at in range(len(self.regions) - 1, 0, -1):
            if self.regions[at][0] == tag:
                del self.regions[at:]
                break

    def handle_data(self, data):
        if not data.isspace():
            self._end_head()
        self.parts.append(data)

    def updatepos(self, i, j):
        """Line numbers aren't needed, and counting them takes time."""
        return j


def marks_article(reader: PageReader) -> bool:
    """Whether the page marks an article or main part."""
    return any(kind >= ARTICLE for kind, _ in reader.blocks) or any(reader.kinds.values())


def article_text(reader: PageReader) -> str | None:
    """Text of the marked article, hinted side text included, or None if the page marks none."""
    return " ".join(text for kind, text in reader.blocks if kind >= ARTICLE) if marks_article(reader) else None


def read_page(page: str) -> PageReader:
    """Read a page, and once more if a class or id made side text of the article that is its content.

    That is an article longer than all text the page has otherwise.  One in a
    list of comments or of other articles counts only on pages without other text.
    """
    reader = PageReader(page)
    if reader.named:
        text = article_text(reader)
        kept = sum(len(x) for kind, x in reader.blocks if kind in (OPEN, FORM)) if text is None else len(text)
        found = max((x for x in reader.named if x.length > kept and (not kept or x.kind == NAMED)),
                    key=lambda x: (x.kind, x.length), default=None)
        if found:
            alike = {x.number for x in reader.named if (x.kind, x.around, x.looks) == (found.kind, found.around, found.looks)}
            reader = PageReader(page, found.around | alike)
    # A form is side text, unless it holds the article or most of what a page without one says.
    size = lambda which: sum(len(text) for kind, text in reader.blocks if kind == which)
    form = OPEN if not marks_article(reader) and size(FORM) > size(OPEN) else SIDE
    reader.blocks = [(form if kind == FORM else kind, text) for kind, text in reader.blocks]
    return reader


def _read_pages(pages: DataFrame) -> DataFrame:
    """Every page read once: ``page_id, url, _page, _host, _marked, text, _kinds, _blocks``.

    ``text`` is that of a marked article without hints, and the blocks are
    those that the host's other pages have a say in, or are compared with.
    """
    kinds = ", ".join(f"{name} {pages.schema[name].dataType.simpleString()}" for name in ("page_id", "url"))
    host = F.lower(F.regexp_extract("url", r"^\w+://(?:[^/@]*@)?([^/:?#]*)", 1))
    rows = pages.select("page_id", "url", F.xxhash64("html").alias("_page"), host.alias("_host"), "html")

    def read(batches):
        for batch in batches:
            for first, htmls in text_slices(batch.column(4)):
                found = [read_page(page.as_py()) for page in htmls]
                hinted = [any(kind == HINTED for kind, _ in x.blocks) for x in found]
                blocks = [[x for x in page.blocks if h or x[0] != ARTICLE] for page, h in zip(found, hinted)]
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(k).slice(first, len(htmls)) for k in range(4)),
                     pa.array([marks_article(x) for x in found], pa.bool_()),
                     pa.array([None if h else article_text(x) for x, h in zip(found, hinted)], pa.string()),
                     pa.array([[kind for kind, _ in x] for x in blocks], pa.list_(pa.int32())),
                     pa.array([[text for _, text in x] for x in blocks], pa.list_(pa.string()))],
                    ["page_id", "url", "_page", "_host", "_marked", "text", "_kinds", "_blocks"])

    return rows.mapInArrow(read, f"{kinds}, _page long, _host string, _marked boolean, text string, _kinds array<int>, _blocks array<string>")


def _settle_hints(hinted: DataFrame) -> DataFrame:
    """``_page, _text``: articles without the hinted blocks that another page of their host hints at too."""
    pages = hinted.select("_page", "_host", "_kinds", "_blocks").dropDuplicates(["_page"])
    blocks = (pages.select("_page", "_host", "_kinds", F.posexplode("_blocks").alias("_at", "_block"))
              .where(F.get("_kinds", F.col("_at")) == HINTED).select("_page", "_host", "_at", F.xxhash64("_block").alias("_said")))
    common = (blocks.groupBy("_host", "_said").agg(F.min("_page").alias("_one"), F.max("_page").alias("_other"))
              .where("_one != _other").select("_host", "_said"))
    gone = (blocks.withColumn("_host", F.coalesce("_host", F.lit(""))).join(common.withColumn("_host", F.coalesce("_host", F.lit(""))),
                                                                           ["_host", "_said"], "left_semi")
            .groupBy("_page").agg(F.collect_set("_at").alias("_gone")))
    stays = lambda _, at: (F.get("_kinds", at) >= ARTICLE) & ~F.array_contains(F.coalesce("_gone", F.array().cast("array<int>")), at)
    return pages.join(gone, "_page", "left").select("_page", F.array_join(F.filter("_blocks", stays), " ").alias("_text"))


def _suffixes(streams: DataFrame, shortest: int) -> DataFrame:
    """The suffixes of each page's token stream, as a hash of their first ``shortest`` tokens."""
    around = F.filter("_blocks", lambda _, at: F.get("_kinds", at) < ARTICLE)
    rows = streams.select("_page", "_host", F.array_join(around, " ").alias("text"))

    def suffixes(batches):
        for batch in batches:
            for first, texts in text_slices(batch.column(2)):
                words = Words(texts)
                head, at = words.windows(words.hashes(), shortest)
                text = words.text_of_word()[at]
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(k).take(pa.array(first + text)) for k in (0, 1)), pa.array(at - words.first[text]),
                     pa.array(head.view(np.int64))], ["_page", "_host", "_at", "_head"])

    return rows.mapInArrow(suffixes, "_page long, _host string, _at long, _head long")


def _unique_runs(unmarked: DataFrame, repeated: DataFrame, shortest: int) -> DataFrame:
    """``_page, _text``: the open blocks of pages without the tokens that repeated runs cover."""
    covers = repeated.groupBy("_page").agg(F.collect_set("_at").alias("_runs"))
    rows = unmarked.select("_page", "_kinds", "_blocks").dropDuplicates(["_page"]).join(covers, "_page", "left")

    def uncovered(kinds, blocks, runs):
        sizes = [len(Words(pa.array([block])).starts) for block in blocks]
        covered = np.zeros(sum(sizes) + 1, np.int64)
        for at in runs or ():
            covered[at] += 1
            covered[at + shortest] -= 1
        covered, left, at = np.cumsum(covered) > 0, [], 0
        for kind, block, size in zip(kinds, blocks, sizes):
            if kind == OPEN:
                gone = covered[at:at + size]
                edges = np.flatnonzero(np.diff(gone, prepend=False, append=False))
                for a, b in zip(edges[::2], edges[1::2]):
                    # The start or end of a sentence may just happen to carry on a run of the block beside it.
                    gone[a:b] = b - a >= min(shortest, size)
                left += [word for word, drop in zip(block.split(" "), gone) if not drop]
            at += size
        return " ".join(left)

    def texts(batches):
        for batch in batches:
            rows = zip(*(batch.column(k).to_pylist() for k in (1, 2, 3)))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([uncovered(*row) for row in rows], pa.string())],
                                             ["_page", "_text"])

    return rows.mapInArrow(texts, "_page long, _text string")


def extract_text(pages: DataFrame, shortest_run: int = SHORTEST_RUN) -> DataFrame:
    """``page_id, url, text`` of every page, from its whole ``html``.

    A page that marks its article or main part gives that part without the
    menus, forms, notices, adverts and comments in it.  It is kept whole even
    where other pages repeat it, since articles are syndicated.  Where a class or
    id only hints at side text ("share-prices"), a block goes if another page of
    the host has the same one.

    A page without such marks gives its open blocks, less the boilerplate of
    its host: the token streams outside articles of all of the host's pages
    form one suffix array, sorted as deep as the shortest run that counts, and
    neighbours that agree so far on different pages are repeated runs.  The
    array is spread by its sort key, so a host of any size takes many tasks.

    Each page is read once.  Equal pages count as one.  Null and empty pages
    have an empty text, and an empty table gives an empty result.  Other
    columns are left out.  A long page takes memory in proportion to its length.
    """
    spark, root = pages.sparkSession, scratch_root(pages.sparkSession, "pages")
    _read_pages(pages).write.parquet(root)
    read = spark.read.parquet(root)
    plain, hinted, unmarked = (read.where(x) for x in ("text is not null", "text is null and _marked", "not _marked"))
    hosts = unmarked.select("_host").distinct()
    suffixes = _suffixes(read.join(hosts, "_host", "left_semi"), shortest_run)
    heads = (suffixes.groupBy("_host", "_head").agg(F.min("_page").alias("_one"), F.max("_page").alias("_other"))
             .where(F.col("_one") != F.col("_other")).select("_host", "_head"))
    found = []
    if not unmarked.isEmpty():
        repeated = _suffixes(unmarked, shortest_run).join(heads, ["_host", "_head"], "left_semi")
        found.append(unmarked.select("page_id", "url", "_page").join(_unique_runs(unmarked, repeated, shortest_run), "_page"))
    if not hinted.isEmpty():
        found.append(hinted.select("page_id", "url", "_page").join(_settle_hints(hinted), "_page"))
    texts = plain.select("page_id", "url", "text")
    for more in found:
        texts = texts.unionByName(more.select("page_id", "url", F.coalesce("_text", F.lit("")).alias("text")))
    return texts
