"""Main text of web pages, found by what the pages of a host have in common.

Pages of a host come from templates. Tokens of a page are its containers, each named by
its path of tags, classes and ids, and the texts in them. A token's occurrence vector
says how often each page of the host has it; tokens with equal vectors form a class, and
a class of several tokens that many pages share belongs to the template. Paths nest the
classes. What the template's texts leave over fills its slots: the container
with most of such text on the whole host is the main slot, and its text is what the page
says. Menus, headers, footers, sidebars, notices, adverts, forms and comments are
known by their tags and names, and no slot lies in them.

Vectors are compared by a hash that adds up over pages, so no task ever holds a host.

Defined results: null and empty pages, and pages without text, give an empty text; a page
without its host's main slot, or without a host, is read by its own largest slot; texts
inside the main slot stay even if many pages have them; rows that repeat an id are read
each by its own page; an empty table gives an empty result; other columns are ignored.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcheck.llm.batches import text_slices
from shelfcheck.llm.folders import written

#: Pages that must share a class, at least, and their least share of the host's pages.
LEAST_PAGES = 3
LEAST_SHARE = 0.5

CONTAINERS = set("html body div section article main nav aside header footer form ul ol dl table tbody thead tfoot tr td th figure details dialog fieldset menu center".split())
BLOCKS = CONTAINERS | set("p h1 h2 h3 h4 h5 h6 li dt dd pre blockquote figcaption hr address summary legend caption".split())
#: Elements whose content is never text of the page.
SILENT = set("head title script style noscript template svg math iframe object select button textarea canvas audio video".split())
UNWANTED_TAGS = set("nav aside footer form menu dialog".split())
#: Words in classes, ids and roles that name what is not the article.
UNWANTED_NAMES = set(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer header "
    "login masthead menu modal nav navbar navigation newsletter notice notices pager pagination popup promo related share sharing "
    "sidebar social sponsored subscribe toolbar widget".split()
)
#: Words that say that a name describes the article's own parts, or only mentions something.
ARTICLE_NAMES = set("article body content entry has main no post story text with without".split())


class Page(HTMLParser):
    """A page's containers (parent, token, tag, whether wanted) and its blocks of text (container, text, whether a main heading)."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.parent, self.token, self.tag, self.wanted = [0], [0], [""], [True]
        self.blocks: list[tuple[int, str, bool]] = []
        self.open, self.silent, self.text, self.heading = [0], [], [], False
        self.feed(html)
        self.close()
        self._end_block()

    def _end_block(self) -> None:
        text = " ".join("".join(self.text).split())
        if text and self.wanted[self.open[-1]]:
            self.blocks.append((self.open[-1], text, self.heading))
        self.text.clear()
        self.heading = False

    def _leave(self, tag: str) -> None:
        for depth in range(len(self.open) - 1, 0, -1):
            if self.tag[self.open[depth]] == tag:
                del self.open[depth:]
                return

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in ("body", "article", "main"):  # a head or menu that was never closed ends here
            self.silent.clear()
            self._leave("nav")
        if tag in SILENT:
            self.silent.append(tag)
        elif tag in BLOCKS:
            self._end_block()
            self.heading = tag == "h1"
            if tag in CONTAINERS:
                self._enter(tag, " ".join(v for k, v in attrs if v and k in ("class", "id", "role")))
        elif tag == "br":
            self.text.append(" ")

    def _enter(self, tag: str, names: str) -> None:
        above = self.open[-1]
        inside = any(self.tag[e] in ("article", "main") for e in self.open)
        words = set(re.findall("[a-z]+", re.sub("([a-z])([A-Z])", r"\1 \2", names).lower()))
        named = words & UNWANTED_NAMES and not words & ARTICLE_NAMES
        unwanted = tag in UNWANTED_TAGS or tag == "header" and not inside or named and tag not in ("html", "body", "main")
        label = f"{self.token[above]} {tag} {re.sub('[0-9]+', '', names)}"
        self.parent.append(above)
        self.token.append(xxhash.xxh64_intdigest(label) >> 1)
        self.tag.append(tag)
        self.wanted.append(self.wanted[above] and not unwanted)
        self.open.append(len(self.tag) - 1)

    def handle_endtag(self, tag: str) -> None:
        if self.silent:
            if tag in self.silent:
                del self.silent[self.silent.index(tag) :]
        elif tag in BLOCKS:
            self._end_block()
            self._leave(tag)

    def handle_data(self, data: str) -> None:
        if not self.silent:
            self.text.append(data)

    def main_text(self, main: int | None, static: set[int]) -> str:
        """Blocks of the main slot, one per line. ``static``: the template's texts, left out around the slot, and in it where it is the whole page."""
        held = Counter()
        for at, text, _ in self.blocks:
            held[self.token[at]] += len(text)
        if not held:
            return ""
        found = [e for e, token in enumerate(self.token) if token == main and self.wanted[e]]
        if not found:
            best = max(held, key=lambda token: (held[token], -token))
            found = [e for e, token in enumerate(self.token) if token == best and self.wanted[e]]
        chains = [self._above(e) for e in found]
        region = next(e for e in chains[0] if all(e in chain for chain in chains))  # encloses every part of the slot
        slot = region
        headings = [self._above(at) for at, _, heading in self.blocks if heading]
        if headings and not any(slot in above for above in headings):  # the title may stand beside the text
            region = next(e for e in self._above(slot) if any(e in above for above in headings))
        region = max((e for e in self._above(region) if self.tag[e] in ("article", "main")), key=lambda e: -e, default=region)
        bare = ("", "html", "body")

        def kept(at: int, text: str) -> bool:
            above = self._above(at)
            own = slot in above and self.tag[slot] not in bare
            return region in above and (own or self.tag[region] not in bare or text_token(self.token[at], text) not in static)

        return "\n".join(text for at, text, _ in self.blocks if kept(at, text))

    def _above(self, element: int) -> list[int]:
        """The element and all that enclose it, innermost first."""
        chain = [element]
        while chain[-1]:
            chain.append(self.parent[chain[-1]])
        return chain


def text_token(container: int, text: str) -> int:
    return xxhash.xxh64_intdigest(text, container) >> 1


TOKENS = "host string, token long, container long, is_text boolean, pages long, times long, vector long, chars long"


def page_tokens(pages: DataFrame) -> DataFrame:
    """Per host and token of ``pages(host, html)``: pages and times it occurs, its occurrence vector's hash, its text's length."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, html in text_slices(batches, "html"):
            found = defaultdict(lambda: [0, 0, 0, 0])
            for host, source in zip(rows["host"].to_pylist(), html.to_pylist()):
                page, key = Page(source), xxhash.xxh64_intdigest(source)
                size = Counter()
                counts = Counter((token, 0, False) for token, wanted in zip(page.token, page.wanted) if wanted)
                for at, text, _ in page.blocks:
                    token = (text_token(page.token[at], text), page.token[at], True)
                    counts[token] += 1
                    size[token] += len(text)
                    size[page.token[at], 0, False] += len(text)
                for token, times in counts.items():
                    total = found[host, *token]
                    total[0] += 1
                    total[1] += times
                    total[2] ^= xxhash.xxh64_intdigest(times.to_bytes(8), key) >> 1
                    total[3] += size[token]
            columns = list(zip(*((*k, *v) for k, v in found.items()))) or [()] * 8
            kinds = [pa.string(), pa.int64(), pa.int64(), pa.bool_(), *[pa.int64()] * 4]
            names = ["host", "token", "container", "is_text", "pages", "times", "vector", "chars"]
            yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, kinds)], names)

    sums = [F.sum(c).alias(c) for c in ("pages", "times", "chars")]
    return pages.mapInArrow(run, TOKENS).groupBy("host", "token", "container", "is_text").agg(*sums, F.bit_xor("vector").alias("vector"))


def templates(tokens: DataFrame) -> DataFrame:
    """Per host: ``main``, the container of its main slot, and ``static``, the texts that belong to its template."""
    # The page itself is a token too (0), so it counts the host's pages.
    sizes = tokens.where("token = 0 and not is_text").select("host", F.col("pages").alias("host_pages"))
    shared = tokens.where(F.col("pages") >= LEAST_PAGES).join(sizes, "host").where(F.col("pages") >= LEAST_SHARE * F.col("host_pages"))
    alike = Window.partitionBy("host", "vector", "pages", "times")  # no larger than a page
    static = shared.withColumn("members", F.count(F.lit(1)).over(alike)).where("is_text and members > 1")
    texts = static.groupBy("host").agg(F.collect_list("token").alias("static"))
    filled = tokens.where("not is_text").select("host", "token", "chars").unionByName(
        static.select("host", F.col("container").alias("token"), (-F.col("chars")).alias("chars"))
    )
    slots = filled.groupBy("host", "token").agg(F.sum("chars").alias("chars")).where("chars > 0")
    main = slots.groupBy("host").agg(F.max(F.struct("chars", "token")).alias("most")).select("host", F.col("most.token").alias("main"))
    return main.join(texts, "host", "left")


def main_texts(pages: DataFrame, folder: str) -> DataFrame:
    """page_id, url and main text of every row of ``pages(page_id, url, html)``."""
    host = F.coalesce(F.lower(F.regexp_extract("url", "^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1)), F.lit(""))
    hosted = pages.select("page_id", "url", "html", host.alias("host"))
    tokens = written(page_tokens(hosted.select("host", "html")), f"{folder}/tokens")
    known = written(templates(tokens), f"{folder}/templates")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, html in text_slices(batches, "html"):
            template = zip(rows["host"].to_pylist(), rows["main"].to_pylist(), rows["static"].to_pylist())
            texts = [Page(source).main_text(main if name else None, set(static or ())) for source, (name, main, static) in zip(html.to_pylist(), template)]
            yield pa.record_batch([rows["page_id"].cast(pa.int64()), rows["url"], pa.array(texts, pa.string())], ["page_id", "url", "text"])

    return hosted.join(known, "host", "left").select("page_id", "url", "html", "host", "main", "static").mapInArrow(
        run, "page_id long, url string, text string"
    )
