"""Main text of web pages: markup first, then the text that a host repeats from page to page.

Elements beside the article (menus, footers, adverts, forms, comments and so on) go, unless they are
or contain the article itself. If a page marks its article, the text is what stands in it. The text of all other places on the pages of
a host is laid end to end as words, and its suffixes are sorted as far as their first words: two
pages share a run of that length exactly where suffixes share their beginning. On pages that don't
mark an article, runs that most pages of the host have are boilerplate, and the others stay. Pages
with hardly a word besides such runs are copies of each other, which says nothing about a run: it
also has to stand on two pages that do differ.

Sorting needs no more than those first words, and grouping equal beginnings does it, so a host of
any size is spread over all tasks.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakecheck.llm.texts import new_shared_folder, read_table

#: Runs of so many words are compared; a shorter block counts as a whole.
REPEATED_WORDS = 20
#: Boilerplate stands on more than this share of a host's pages.
HOST_SHARE = 0.5
#: Few words recur by chance, so the words of a run times its pages have to reach this number.
LEAST_EVIDENCE = 18
#: Text on fewer pages is no boilerplate, however few pages the host has.
LEAST_PAGES = 4
#: A page with a smaller share of words of its own is a copy of another.
OWN_SHARE = 0.1
#: The last bits of a run's hash, which hold its number of words.
LENGTH_BITS = 31

RAW = {"script", "style", "title", "textarea", "noscript", "iframe", "template", "xmp", "noembed", "noframes"}
ASIDE = {"nav", "footer", "aside", "form", "button", "select", "dialog", "menu", "svg", "math", "canvas", "object", "audio", "video", "head"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
BLOCKS = {
    "address", "article", "aside", "blockquote", "body", "caption", "center", "dd", "details", "div", "dl", "dt", "figcaption", "figure", "footer", "form", "h1", "h2", "h3", "h4",
    "h5", "h6", "header", "hr", "html", "li", "main", "nav", "ol", "p", "pre", "section", "summary", "table", "tbody", "td", "tfoot", "th", "thead", "tr", "ul",
}
#: Names in class, id or role that mark such places, alone or joined with each other and with PARTS.
MARKS = {
    "ad", "ads", "advert", "advertisement", "adverts", "alert", "banner", "breadcrumb", "breadcrumbs", "comment", "comments", "complementary", "contentinfo", "cookie", "cookies", "consent",
    "disqus", "footer", "gdpr", "menu", "modal", "nav", "navbar", "navigation", "newsletter", "notice", "pagination", "popup", "promo", "recommended", "related", "replies", "search", "share",
    "sharing", "sidebar", "social", "sponsor", "sponsored", "subscribe", "toolbar", "widget", "adsbygoogle", "discussion",
}

PARTS = {
    "area", "bar", "block", "body", "bottom", "box", "button", "buttons", "container", "form", "icons", "inner", "item", "items", "left", "links", "list", "main", "media", "message", "page", "policy",
    "post", "posts", "primary", "right", "secondary", "section", "signup", "site", "slot", "this", "thread", "top", "unit", "wrapper",
}
#: Start tags that end open elements whose end tag may be omitted, and the element that they don't reach out of.
ENDS = {
    "li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}), "option": ({"option"}, {"select"}), "td": ({"td", "th"}, {"table"}), "th": ({"td", "th"}, {"table"}),
    "tr": ({"tr", "caption"}, {"table"}), "tbody": ({"tbody", "thead", "caption"}, {"table"}), "thead": ({"caption"}, {"table"}), "tfoot": ({"tbody", "thead", "caption"}, {"table"}),
} | {tag: ({"p"}, {"button"}) for tag in BLOCKS - {"body", "caption", "dd", "dt", "html", "li", "tbody", "td", "tfoot", "th", "thead", "tr"} | {"dialog", "menu"}}
IN_HEAD = {"base", "head", "link", "meta"}

TAG = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*+>|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>\"']|\"[^\"]*+\"|'[^']*+')*+)>", re.S)
#: A tag with a quote too many ends at the next >.
BROKEN_TAG = re.compile(r"<(/?)([a-zA-Z][^\s/>]*+)([^>]*+)>")
NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)


def names_aside(attributes: str) -> bool:
    """Whether a whole name of an element, such as comments or cookie-notice, marks a place beside the article."""
    for found in NAMED.findall(attributes):
        for name in "".join(found).lower().split():
            words = {w for w in re.split(r"[^a-z0-9]+", name) if w and not w.isdigit()}
            if words & MARKS and words <= MARKS | PARTS:
                return True
    return "hidden" in attributes.lower().split()


class Page:
    """The elements of a page in the order of their start tags, and its text in pieces.

    Elements whose end tag may be omitted end where HTML ends them.
    """

    def __init__(self, page: str) -> None:
        self.tags, self.parents, self.named = ["html"], [0], [False]
        self.pieces: list[tuple[int, str | None]] = []  # the element a text stands in, and the text; None ends a block
        self.open, self.places = [0], {}  # open elements, and where those of each tag stand among them
        at = begin = 0
        last = page.rfind(">")  # no tag begins behind it: what is left is text
        while 0 <= (begin := page.find("<", begin)) < last or page.startswith("<!--", begin):
            found = TAG.match(page, begin) or BROKEN_TAG.match(page, begin)
            if not found:
                begin += 1
                continue
            self.add(page[at:begin])
            at = found.end()
            closing, tag, attributes = found[1], (found[2] or "").lower(), found[3]
            if tag in RAW:
                if not closing:
                    end = re.compile(rf"</{tag}\b", re.I).search(page, at)
                    at = page.find(">", end.end()) + 1 if end else 0
                    at = at or len(page)
            elif tag:
                if tag in BLOCKS or tag in ASIDE:
                    self.pieces.append((0, None))
                if closing:
                    self.end(tag)
                else:
                    self.start(tag, attributes)
            begin = at
        self.add(page[at:])

    def add(self, text: str) -> None:
        if text:
            if self.places.get("head") and not text.isspace():
                self.cut(self.places["head"][0])
            self.pieces.append((self.open[-1], text))

    def last(self, tags: set[str]) -> int:
        return max((self.places[tag][-1] for tag in tags if self.places.get(tag)), default=0)

    def cut(self, place: int) -> None:
        """Ends an open element and all that is open in it."""
        for element in self.open[place:]:
            self.places[self.tags[element]].pop()
        del self.open[place:]

    def start(self, tag: str, attributes: str) -> None:
        if self.places.get("head") and tag not in IN_HEAD:
            self.cut(self.places["head"][0])
        if tag in ENDS:
            ended, around = ENDS[tag]
            if (place := self.last(ended)) > self.last(around | {"article", "main"}):
                self.cut(place)
        if tag == "br":
            self.pieces.append((self.open[-1], " "))
        if tag in VOID or (tag in ("svg", "math") and attributes.endswith("/")):
            return
        self.places.setdefault(tag, []).append(len(self.open))
        self.parents.append(self.open[-1])
        self.open.append(len(self.tags))
        self.tags.append(tag)
        self.named.append(bool(attributes) and tag not in ("html", "body", "main") and names_aside(attributes))

    def end(self, tag: str) -> None:
        """Ends the last element of a tag; a stray end tag inside an article doesn't end the article."""
        place = self.last({tag})
        if place and tag not in ("html", "body") and (tag in ("article", "main") or place > self.last({"article", "main"})):
            self.cut(place)

    def sides(self, kept: set[int]) -> list[str]:
        """article, aside or other for each element; those in ``kept`` are not set aside themselves."""
        sides = ["other"]
        for k in range(1, len(self.tags)):
            side, tag = sides[self.parents[k]], self.tags[k]
            if side != "aside":
                if k not in kept and (self.named[k] or tag in ASIDE or (tag == "header" and side == "other")):
                    side = "aside"
                elif tag == "article" or tag == "main":
                    side = "article"
            sides.append(side)
        return sides

    def sides_around_the_article(self) -> list[str]:
        """The sides of all elements, where none that is or contains the article is set aside.

        The article is the longest ``<main>`` or ``<article>``, or what stands around ``<h1>`` on pages
        that have neither, if it is longer than what would stay without it.
        """
        sides = self.sides(set())
        article_marked = "article" in self.tags or "main" in self.tags
        marks = ("main", "article") if article_marked else ("h1",)
        if not any(side == "aside" and tag in marks for side, tag in zip(sides, self.tags)):
            return sides
        own = [0] * len(self.tags)
        for element, text in self.pieces:
            own[element] += len(text.strip()) if text else 0
        sizes = own.copy()
        for k in range(len(sizes) - 1, 0, -1):
            sizes[self.parents[k]] += sizes[k]
        never = [False]  # in elements that hold no article, whatever stands in them
        for k in range(1, len(self.tags)):
            never.append(never[self.parents[k]] or (self.tags[k] in ASIDE and self.tags[k] != "form"))
        kept: set[int] = set()
        for mark in marks:
            found = [k for k, tag in enumerate(self.tags) if tag == mark and not never[k]]
            if not found:
                continue
            article = k = max(found, key=sizes.__getitem__)
            around = {k}
            while k := self.parents[k]:
                around.add(k)
            if sides[article] != "aside":
                continue
            whole = article if article_marked else min(k for k in around if sides[k] == "aside")
            if sizes[whole] > sum(n for n, side in zip(own, sides) if side == ("article" if article_marked else "other")):
                kept |= around
                sides = self.sides(kept)
        return sides


def blocks(page: str) -> Iterator[tuple[str, str]]:
    """(place, text) of every block in page order; place is article, aside or other."""
    parsed = Page(page)
    sides = parsed.sides_around_the_article()
    place, parts = "other", []
    for element, text in [*parsed.pieces, (0, None)]:
        if text is None or sides[element] != place:
            if whole := " ".join(html.unescape("".join(parts)).split()):
                yield place, whole
            parts = []
        if text is not None:
            place = sides[element]
            parts.append(text)


def suffixes(text: str) -> list[int]:
    """A signed hash of the first words of each suffix that has so many, or of the whole of a shorter text."""
    words = text.split()
    runs = [words[k : k + REPEATED_WORDS] for k in range(max(1, len(words) - REPEATED_WORDS + 1))]
    return [(xxhash.xxh64_intdigest("\n".join(run)) & ~LENGTH_BITS | len(run)) - (1 << 63) for run in runs]


def unique_runs(text: str, repeated: set[int]) -> str:
    """The words of a text that no repeated run covers."""
    words = text.split()
    covered = [False] * len(words)
    for k, start in enumerate(suffixes(text)):
        if start in repeated:
            covered[k : k + REPEATED_WORDS] = [True] * min(REPEATED_WORDS, len(words) - k)
    return " ".join(word for word, gone in zip(words, covered) if not gone)


def host_of(url: str | None) -> str:
    return re.sub(r"^[a-z][a-z0-9+.-]*:", "", (url or "").lower()).lstrip("/").split("/")[0].split("?")[0].split("#")[0].rpartition("@")[2]


def extract_main_text(pages: DataFrame) -> DataFrame:
    """page_id, url, text and n_chars of every page.

    White space inside a block becomes one space, and blocks are joined by line breaks. A null or
    empty page has an empty text. Pages without a url share one nameless host. Repeated rows count
    as one page when runs are compared, and each gets its row. Other columns are ignored.
    """
    spark = pages.sparkSession

    def parse(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for row, page_id, url, page in zip(frame["row"], frame["page_id"], frame["url"], frame["html"]):
                found = list(blocks(page or ""))
                main = [text for place, text in found if place == "article"]
                rest = [text for place, text in found if place != "article"]
                undecided = None if main else [text for place, text in found if place == "other"]
                rows.append((row, page_id, url, host_of(url), "\n".join(main), undecided or None, list({s for text in rest for s in suffixes(text)})))
            yield pd.DataFrame(rows, columns=["row", "page_id", "url", "host", "text", "undecided", "starts"]).astype({"page_id": "Int64"})

    folder = new_shared_folder(spark, "page-blocks")
    schema = "row long, page_id long, url string, host string, text string, undecided array<string>, starts array<long>"
    rows = pages.select(F.monotonically_increasing_id().alias("row"), F.col("page_id").cast("long"), "url", "html")
    rows.mapInPandas(parse, schema).write.parquet(folder)
    parsed = spark.read.schema(schema).parquet(folder)

    marked = F.when(F.col("marked"), F.col("page_id"))
    starts = parsed.select("host", "page_id", F.col("undecided").isNull().alias("marked"), F.explode("starts").alias("start"))
    runs = starts.groupBy("host", "start").agg(F.count_distinct("page_id").alias("n"), F.min(marked).alias("a"), F.max(marked).alias("b"))
    hosts = parsed.groupBy("host").agg(F.count_distinct("page_id").alias("n_pages"))
    evidence = F.col("n") * F.col("start").bitwiseAND(F.lit(LENGTH_BITS))
    common = runs.where((F.col("n") >= LEAST_PAGES) & (evidence >= LEAST_EVIDENCE)).join(hosts, "host").where(F.col("n") > HOST_SHARE * F.col("n_pages"))

    open_pages = parsed.where("undecided is not null")
    met = open_pages.select("row", "host", F.explode("starts").alias("start")).join(common, ["host", "start"])

    def unique(own: list[str], covered: list[int] | None) -> list[str]:
        repeated = set(() if covered is None else covered)
        return [text for text in (unique_runs(t, repeated) for t in own) if text]

    @F.pandas_udf("boolean")
    def differs(texts: pd.Series, covered: pd.Series) -> pd.Series:
        words = lambda blocks: sum(len(text.split()) for text in blocks)
        return pd.Series([words(unique(own, c)) >= OWN_SHARE * words(own) for own, c in zip(texts, covered)], dtype=bool)

    @F.pandas_udf("string")
    def keep_unique(texts: pd.Series, covered: pd.Series) -> pd.Series:
        return pd.Series(["\n".join(unique(own, c)) for own, c in zip(texts, covered)], dtype=object)

    by_row = met.groupBy("row").agg(F.collect_set("start").alias("covered"))
    differing = open_pages.join(by_row, "row").where(differs("undecided", "covered")).select("host", "page_id", F.explode("covered").alias("start"))
    on_open = differing.groupBy("host", "start").agg(F.min("page_id").alias("c"), F.max("page_id").alias("d"))
    boilerplate = common.join(on_open, ["host", "start"], "left").where(F.least("a", "c") < F.greatest("b", "d")).select("host", "start")
    repeated = met.select("row", "host", "start").join(boilerplate, ["host", "start"]).groupBy("row").agg(F.collect_set("start").alias("repeated"))
    cleaned = open_pages.join(repeated, "row", "left").select("page_id", "url", keep_unique("undecided", "repeated").alias("text"))
    result = parsed.where("undecided is null").select("page_id", "url", "text").unionByName(cleaned)
    return result.withColumn("n_chars", F.length("text").cast("long"))


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    return extract_main_text(read_table(spark, base_dir, "pages"))
