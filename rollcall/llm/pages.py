"""Main text of web pages.

Markup settles most of a page: menus, footers, adverts and the like go, the
article stays.  Text that markup leaves open, on pages that mark no article, is
settled by the host's suffix array: the host's blocks are read as word streams,
their suffixes are ordered as far as ``RUN`` words, and a run is shared if it recurs
on pages that are otherwise unlike.  Blocks that consist of shared runs are the host's
boilerplate; all others stay whole, so common phrases and copies of an article do no harm.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterable, Iterator
from functools import reduce
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rollcall.llm.common import named, stored, unpacked

# Words in a row that pages must share.
RUN = 8
# Pages are alike if any of so many samples of what they hold is equal: unlikely for pages that share little, nearly sure for near copies.
SAMPLES = 6

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
INLINE = set("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s samp small "
             "span strike strong sub sup time tt u var wbr img".split())
SPACED = {"br", "td", "th"}
CHROME = set("aside button dialog footer head header iframe menu nav noscript object script select style svg template "
             "textarea title".split())
CHROME_ROLES = set("alert banner complementary contentinfo dialog form menu menubar navigation search".split())
# "has-sidebar" and the like describe the layout around them, not what they hold.
CHROME_NAMES = re.compile(r"(?:^|[\s_-])(?<!has[_-])(?<!no[_-])(?<!with[_-])(?<!without[_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|consent|cookies?|disqus|footer|header|menu|"
                          r"modal|nav|navbar|navigation|newsletter|notice|popup|promo\w*|related|share|sharing|sidebar|social|"
                          r"sponsor\w*|subscribe|widget)(?:$|[\s_-])", re.I)
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}


class PageText(HTMLParser):
    """Blocks of text inside the article, and blocks that markup leaves open.

    A form, or an element whose class or id names page furniture, may still wrap the
    article, so articles are kept by the number of such elements around them.
    """

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.articles: dict[int, list[str]] = {}
        self.open: list[str] = []
        self._stack: list[tuple[str, str, int]] = []  # tag; "", "article", "title", "wrapper" or "chrome" for what it holds; wrappers around
        self._words: list[str] = []

    def _state(self) -> str:
        return self._stack[-1][1] if self._stack else ""

    def _depth(self) -> int:
        return self._stack[-1][2] if self._stack else 0

    def _flush(self) -> None:
        block = " ".join("".join(self._words).split())
        self._words = []
        if block:
            (self.articles[self._depth()] if self._state() == "article" else self.open).append(block)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        state, depth = self._state(), self._depth()
        if tag not in INLINE and tag not in SPACED:
            self._flush()
        elif tag in SPACED:
            self._words.append(" ")
        if tag in VOID:
            return
        found = {k: v or "" for k, v in attrs}
        names = f"{found.get('class', '')} {found.get('id', '')}"
        if state == "title" and tag in HEADINGS:
            state = "article"
        elif state == "article" and tag == "header":
            state = "title"  # an article's own header: its headings are text
        elif state != "chrome" and tag not in ("html", "body"):
            role = found.get("role", "").lower()
            if tag in CHROME or role in CHROME_ROLES or "hidden" in found:
                state = "chrome"
            elif tag == "form" or CHROME_NAMES.search(names):
                state, depth = "wrapper", depth + 1
            if state in ("", "wrapper") and (tag in ("article", "main") or role == "main"):
                state = "article"
                self.articles.setdefault(depth, [])
        self._stack.append((tag, state, depth))

    def handle_endtag(self, tag: str) -> None:
        if tag in SPACED:
            self._words.append(" ")
        elif tag not in INLINE:
            self._flush()
        for at in range(len(self._stack) - 1, -1, -1):
            if self._stack[at][0] == tag:
                del self._stack[at:]
                break

    def handle_data(self, data: str) -> None:
        if self._state() not in ("chrome", "title", "wrapper"):
            self._words.append(data)

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        end = self.rawdata.find(">", i)  # such sections hold no text of a page
        return end + 1 if end >= 0 else -1


def read_page(html: str | None) -> tuple[str | None, list[str]]:
    """The article's text, or None if no element marks one, and then the blocks left open.

    Of several articles, those with the fewest wrappers count: comments and teasers
    are often articles, too.  Wrapped ones shorter than the open text are such.
    """
    page = PageText()
    page.feed(html or "")
    page.close()
    page._flush()
    depth = min((d for d, blocks in page.articles.items() if blocks), default=min(page.articles, default=None))
    if depth is None or depth > 0 and sum(map(len, page.articles[depth])) < sum(map(len, page.open)):
        return None, page.open
    return "\n".join(page.articles[depth]), []


def _read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts, blocks = zip(*[read_page(h.as_py()) for h in batch.column("html")]) if batch.num_rows else ((), ())
        yield pa.RecordBatch.from_arrays([batch.column("row"), batch.column("host"), pa.array(texts, pa.string()),
                                          pa.array(blocks, pa.list_(pa.string()))], ["row", "host", "text", "blocks"])


def samples(block: str) -> np.ndarray:
    """``SAMPLES`` numbers, each of which two texts share as often as they share runs of three words."""
    words = block.split(" ")
    runs = np.array([zlib.crc32(" ".join(words[i:i + 3]).encode("utf-8", "replace")) for i in range(max(1, len(words) - 2))], np.uint64)
    mixed = (runs + np.uint64(1)) * (np.arange(1, SAMPLES + 1, dtype=np.uint64)[:, None] * np.uint64(0x9E3779B97F4A7C15) | np.uint64(1))
    return ((mixed ^ (mixed >> np.uint64(29))) >> np.uint64(1)).min(axis=1).astype(np.int64)


def _suffixes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The first ``RUN`` words of every suffix of every block, with samples of the page's other blocks, or of the block if it is alone."""
    names = ["place", "host", "block", "at", "run", "others"]
    for batch in batches:
        for place, host, blocks in zip(*(batch.column(i).to_pylist() for i in range(3))):
            found = np.array([samples(b) for b in blocks], np.int64).reshape(-1, SAMPLES)
            two = np.partition(found, 1, axis=0)[:2] if len(found) > 1 else None
            for number, block in enumerate(blocks):
                words = block.split(" ")
                count = len(words) - RUN + 1
                if count > 0:
                    others = found[number] if two is None else np.where(found[number] == two[0], two[1], two[0])
                    runs = [" ".join(words[i:i + RUN]) for i in range(count)]
                    yield pa.RecordBatch.from_arrays([pa.array([place] * count), pa.array([host] * count), pa.array([number] * count), pa.array(range(count)),
                                                      pa.array(runs), pa.array([others.tolist()] * count)], names)


def _without_shared(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks of which shared runs leave a word uncovered."""
    for batch in batches:
        texts = []
        for blocks, runs in zip(batch.column("blocks").to_pylist(), batch.column("runs").to_pylist()):
            shared = [set() for _ in blocks]
            for run in runs or []:
                shared[run["block"]].update(range(run["at"], run["at"] + RUN))
            texts.append("\n".join(b for b, covered in zip(blocks, shared) if len(covered) < b.count(" ") + 1))
        yield pa.RecordBatch.from_arrays([batch.column("place"), pa.array(texts, pa.string())], ["place", "unique_text"])


def page_texts(pages: DataFrame) -> DataFrame:
    """Rows of ``pages`` (``url``, ``html``) with ``text``: one line per block of the main text, empty if there is none.

    A page is its row: repeated rows are pages of their own, but near copies count as one
    page when shared runs are looked for.  Null html is empty.
    """
    kept = [c for c in pages.columns if c.lower() not in ("html", "text")]
    host = F.lower(F.coalesce(F.regexp_extract("url", r"^[a-zA-Z][\w+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1), F.lit("")))
    work = pages.select(F.struct(F.lit(0).alias("_"), *map(named, kept)).alias("row"), host.alias("host"), "html")
    schema = T.StructType([work.schema["row"], work.schema["host"], T.StructField("text", T.StringType()),
                           T.StructField("blocks", T.ArrayType(T.StringType()))])
    read = stored(work.mapInArrow(_read, schema).withColumn("place", F.monotonically_increasing_id()), "pages")

    open_ = read.where("text is null")
    suffixes = open_.select("place", "host", "blocks").mapInArrow(_suffixes, "place long, host string, block long, at long, run string, others array<long>")
    samples_of = [F.get("others", F.lit(i)) for i in range(SAMPLES)]
    unlike = [F.min(s) != F.max(s) for s in samples_of]
    shared = suffixes.groupBy("host", "run").agg(reduce(Column.__and__, unlike).alias("unlike")).where("unlike").select("host", "run")
    covered = suffixes.join(shared, ["host", "run"], "left_semi").groupBy("place").agg(F.collect_list(F.struct("block", "at")).alias("runs"))
    unique = open_.select("place", "blocks").join(covered, "place", "left").mapInArrow(_without_shared, "place long, unique_text string")
    out = read.where("text is not null").select("row", "text").union(
        read.where("text is null").select("row", "place").join(unique, "place").select("row", "unique_text"))
    return unpacked(out, kept, "text")


def page_articles(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every page and its length."""
    pages = spark.read.parquet(f"{root}/pages.parquet").select("page_id", "url", "html")
    return page_texts(pages).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
