"""Main text of web pages: structural cuts, then removal of each site's recurring parts.

A page is read into text blocks and the element subtrees that hold them.
Elements that are never main text by their name, role or class are cut first.
Of what is left, every subtree is hashed and counted per host; subtrees that
most pages of a host share are that site's template and are deleted. Copies of
one article are not a template: pages count once for each different longest
block of their own, which is one that few pages of the host have. Where a page marks its main part, only that and its articles are returned.
"""

from __future__ import annotations

import html as references
import os
import re
from dataclasses import dataclass, field

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskweave.session import checkpoint_root

#: A subtree is a template from this share of a host's different pages on, and from this many pages on.
TEMPLATE_SHARE, TEMPLATE_PAGES = 0.6, 5
#: A block is no page's own from this share of a host's pages on (and from ``TEMPLATE_PAGES`` on).
COMMON_SHARE = 0.1
#: Shorter blocks, such as dates and counts, do not tell articles apart: copies of one differ in them too.
OWN_CHARS = 40
#: Up to so many templates or common blocks of all hosts go to every executor (under 2 MB); more are joined by a shuffle.
SENT_TEMPLATES = 100_000

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|noscript|template|textarea|title|iframe|select|svg|math|object|canvas)\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<name>[a-z][^\s/>]*)(?P<rest>(?:\"[^\"]*\"|'[^']*'|[^>\"'])*+)>"
    r"|<[/!?a-z][^>]*(?:>|\Z)", re.S | re.I)
_ATTRIBUTE = re.compile(r"([^\s\"'>/=]+)(?:\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+))?")

#: Elements that lie within a line of text; all others begin and end a block.
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby "
                   "s samp small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that are never main text.
CUT = frozenset("nav footer aside form button menu dialog head".split())
#: Parts of class names, ids and roles of menus, notices, adverts, comments and the like.
CUT_WORDS = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments complementary consent contentinfo "
    "cookie cookies disqus footer gdpr masthead menu modal nav navbar navigation newsletter notice popup promo promoted "
    "recommended related replies respond search share sharing sidebar signup skip social sponsor sponsored subscribe "
    "toolbar widget".split())
#: With one of these, a class name tells what an element has or lacks, not what it is.
OTHER_WORDS = frozenset("closed disabled enabled has have layout lazy no non not open with without".split())
#: Sites also put these names on what lies around an article. Such an element, or a form, stays if it holds
#: ``WRAPPED`` times as much text outside links as there is on the rest of the page.
WRAPPER_WORDS = frozenset("banner menu search share sharing sidebar social toolbar widget".split())
WRAPPED = 5
#: Articles in elements of these names are other people's or other pages'.
FOREIGN_WORDS = frozenset("comment comments disqus recommended related replies respond".split())
#: Why an element is cut: for its class words alone, or for its name or a hidden state.
FOR_WORDS, FOR_ITSELF = 1, 2
#: An element of the first kind ends when one of the second kind begins.
ENDED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th", "tr"},
            "th": {"td", "th", "tr"}, "option": {"option"}}


#: Parts of a page that a block can lie in.
MAIN, ARTICLE = 1, 2


@dataclass
class Page:
    """Text blocks, whether each lies in a main part (1), an article (2) or both (3), and the subtrees over them."""

    blocks: list[str] = field(default_factory=list)
    parts: list[int] = field(default_factory=list)
    subtrees: list[tuple[int, int, int]] = field(default_factory=list)

    def long_blocks(self) -> list[int]:
        """Hashes of the longest block and of all others that are long enough to name the page, longest first."""
        blocks = sorted(set(self.blocks), key=lambda b: (-len(b), b))
        return [_hash(b.encode()) for i, b in enumerate(blocks) if not i or len(b) >= OWN_CHARS]

    def text(self, templates: frozenset[int] = frozenset()) -> str:
        gone = {i for first, last, name in self.subtrees if name in templates for i in range(first, last)}
        left = [(part, block) for i, (part, block) in enumerate(zip(self.parts, self.blocks)) if i not in gone]
        # An article alone is no bound: its title or lead may lie beside it.
        main = any(part & MAIN for part, _ in left)
        return "\n".join(block for part, block in left if part or not main)


def _hash(data: bytes) -> int:
    return xxhash.xxh64_intdigest(data) - (1 << 63)


def _kind(name: str, rest: str, within: int) -> tuple[bool, frozenset[str], int]:
    """Whether an element is cut for what it is, the words that speak for cutting it, and the parts it marks."""
    values = {}
    for key, value in _ATTRIBUTE.findall(rest):
        values.setdefault(key.lower(), references.unescape(value.strip("\"'")).lower())
    words = set()
    if name not in ("html", "body"):
        for label in " ".join(values.get(k, "") for k in ("class", "id", "role")).split():
            parts = re.findall(r"[a-z]+", label)
            if OTHER_WORDS.isdisjoint(parts):
                words.update(parts)
    # The header of an article or main part holds its title, the header of a page does not.
    cut = (name in CUT or name == "header" and not within or "hidden" in values
           or values.get("aria-hidden") == "true")
    part = (ARTICLE * (name == "article" or values.get("itemprop") == "articlebody")
            | MAIN * (name == "main" or values.get("role") == "main"))
    return cut, CUT_WORDS & words, part


def _holders(marked: list[tuple[int, dict[int, frozenset[str]]]], empty: bool) -> frozenset[int]:
    """Elements to keep in spite of their words, because the page's article or main part lies in them.

    ``marked`` has the kind of each such part and the elements around it that
    their words would cut. The part in the fewest of them is the page's own.
    """
    kept = set()
    for kind in (MAIN, ARTICLE):
        around = [a for part, a in marked if part & kind and (
            kind == MAIN or empty or all(FOREIGN_WORDS.isdisjoint(words) for words in a.values()))]
        fewest = min(map(len, around), default=0)
        kept.update(*(a for a in around if len(a) == fewest))
    return frozenset(kept)


def read_page(html: str, kept: frozenset[int] = frozenset()) -> Page:
    """Blocks and subtrees of a page without its cut elements; broken markup is read as browsers do, roughly.

    Elements that begin at the places ``kept`` are not cut for their words, nor for being forms.
    """
    page, words, digests = Page(), [], []
    open_: list[tuple[str, int, int, int]] = []  # name, cut, parts, first block
    worded: list[tuple[int, int, frozenset[str]]] = []  # depth, place and words of the open elements cut for their words
    marked: list[tuple[int, dict[int, frozenset[str]]]] = []
    wrappers: dict[int, int] = {}  # place of each cut element that may lie around the article: text outside links in it
    wrapper: tuple[int, int] | None = None  # depth and place of the one that is open
    linked = False

    def flush() -> None:
        block = " ".join(references.unescape("".join(words)).split())
        words.clear()
        if block:
            page.blocks.append(block)
            page.parts.append(open_[-1][2] if open_ else 0)
            digests.append(xxhash.xxh64_digest(block))

    def close(depth: int) -> None:
        flush()
        while len(open_) > depth:
            name, cut, _, first = open_.pop()
            if not cut and first < len(digests):
                page.subtrees.append((first, len(digests), _hash(name.encode() + b"".join(digests[first:]))))
        while worded and worded[-1][0] >= depth:
            worded.pop()

    at = 0
    for token in _TOKEN.finditer(html):
        if token.start() > at:
            if not (open_ and open_[-1][1]):
                words.append(html[at:token.start()])
            elif wrapper and wrapper[0] < len(open_) and not linked:
                wrappers[wrapper[1]] += len(html[at:token.start()].strip())
        at, name = token.end(), (token["name"] or "").lower()
        if name in INLINE:
            if name == "br":
                words.append(" ")
            elif name == "a":
                linked = not token["end"]
            continue
        if not name:
            continue
        if token["end"]:
            depth = next((i for i in range(len(open_) - 1, -1, -1) if open_[i][0] == name), None)
            if depth is not None:
                close(depth)
            continue
        flush()
        if open_ and (open_[-1][0] == "p" or name in ENDED_BY.get(open_[-1][0], ())):
            close(len(open_) - 1)
        if name not in VOID:
            _, above, within, _ = open_[-1] if open_ else ("", 0, 0, 0)
            cut, own = above, 0
            # Within an element that is cut for its words only, the page's article may still come.
            if above != FOR_ITSELF:
                always, telling, own = _kind(name, token["rest"], within)
                always = always and not (name == "form" and token.start() in kept)
                if telling and token.start() not in kept:
                    worded.append((len(open_), token.start(), telling))
                if own and not always:
                    marked.append((own, {place: w for _, place, w in worded}))
                cut = FOR_ITSELF if always else FOR_WORDS if worded else 0
                if cut and not above:
                    wrapper = (len(open_), token.start()) if name == "form" or not always and telling <= WRAPPER_WORDS else None
                    wrappers.update({wrapper[1]: 0} if wrapper else {})
            open_.append((name, cut, within | own, len(digests)))
    if not (open_ and open_[-1][1]):
        words.append(html[at:])
    close(0)
    left = sum(map(len, page.blocks))
    more = (_holders(marked, not page.blocks) | {place for place, size in wrappers.items() if size > WRAPPED * left}) - kept
    return read_page(html, kept | more) if more else page


def host_of(url: Column) -> Column:
    """The lower-cased host of a URL; null where there is none."""
    host = F.lower(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1))
    return F.when(host != "", host)


def _with_hosts(pages: DataFrame, hosts: DataFrame, items: str) -> DataFrame:
    """Pages with the items of their host, which go to every executor if they are few."""
    size = hosts.agg(F.coalesce(F.sum(F.size(items)), F.lit(0)) + F.count("*")).first()[0]
    return pages.join(F.broadcast(hosts) if size <= SENT_TEMPLATES else hosts, "host", "left")


def site_templates(pages: DataFrame, share: float = TEMPLATE_SHARE, least: int = TEMPLATE_PAGES) -> DataFrame:
    """``(host, templates)``: hashes of the subtrees that most pages of a host have, for ``(host, html)``."""
    @F.arrow_udf("struct<blocks:array<bigint>,subtrees:array<bigint>>")
    def hashed(htmls: pa.Array) -> pa.Array:
        read = [read_page(h.as_py() or "") for h in htmls]
        return pa.StructArray.from_arrays(
            [pa.array([p.long_blocks() for p in read], pa.list_(pa.int64())),
             pa.array([sorted({name for _, _, name in p.subtrees}) for p in read], pa.list_(pa.int64()))],
            names=["blocks", "subtrees"])

    def counted(rows: DataFrame, item: str) -> DataFrame:
        """Pages of each host by item; null stands for the page itself, so that one pass counts both."""
        return rows.groupBy("host", item).agg(F.count("*").alias("pages")).where(
            F.col(item).isNull() | (F.col("pages") >= least)).checkpoint()

    def frequent(seen: DataFrame, item: str, share: float) -> DataFrame:
        """``(host, items)``: those on at least this share of the host's pages."""
        total = seen.where(F.col(item).isNull()).select("host", F.col("pages").alias("all"))
        return (seen.where(F.col(item).isNotNull()).join(total, "host").where(F.col("pages") >= share * F.col("all"))
                .groupBy("host").agg(F.collect_list(item).alias(f"{item}s")))

    def each(items: str) -> Column:
        return F.explode(F.array_append(items, F.lit(None).cast("bigint")))

    read = pages.where("host is not null").select("host", hashed("html").alias("h")).select("host", "h.*").checkpoint()
    common = frequent(counted(read.select("host", each("blocks").alias("block")), "block"), "block", COMMON_SHARE)
    own = F.array_except("blocks", F.coalesce("common", F.array().cast("array<bigint>")))
    named = (_with_hosts(read, common.withColumnRenamed("blocks", "common").checkpoint(), "common")
             .select("host", F.coalesce(F.get(own, F.lit(0)), F.get("blocks", F.lit(0))).alias("page"), "subtrees"))
    seen = counted(named.select("host", "page", each("subtrees").alias("subtree")).distinct(), "subtree")
    return frequent(seen, "subtree", share).withColumnRenamed("subtrees", "templates")


def main_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``(id_col, url_col, text)`` per row; blocks are joined by one line break.

    Null and empty pages have an empty text, repeated rows come back repeated.
    Pages without a host in their URL are cut by structure only. Other columns
    are not carried.
    """
    pages = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), F.col(html_col).alias("html"),
                         host_of(F.col(url_col)).alias("host"))
    checkpoint_root(pages.sparkSession)
    templates = site_templates(pages).checkpoint()

    @F.arrow_udf("string")
    def extracted(htmls: pa.Array, known: pa.Array) -> pa.Array:
        return pa.array([read_page(h.as_py() or "").text(frozenset(t.as_py() or ())) for h, t in zip(htmls, known)],
                        pa.string())

    return _with_hosts(pages, templates, "templates").select(F.col("id").alias(id_col), F.col("url").alias(url_col),
                                                             extracted("html", "templates").alias("text"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text and its length in characters for every stored page."""
    pages = spark.read.parquet(os.path.join(data_dir, "pages.parquet"))
    return main_text(pages).withColumn("n_chars", F.length("text").cast("bigint"))
