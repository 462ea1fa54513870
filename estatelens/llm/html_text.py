"""Main text of web pages by site style trees.

The pages of a host are merged into one tree of element styles. A node is
important if its elements present an article rather than page furniture, and
each of its contents if it differs from page to page. Branches of low
importance are left out of each page. A notice that stands on most pages goes even
from inside an article, but takes nothing else with it, and a class name never
condemns the bulk of a page.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estatelens.llm.common import read_table, saved
from estatelens.workspace import cut_lineage

#: A node or content at or below this importance is left out.
LEAST_IMPORTANCE = 0.5
#: Repetition counts as if a host had this many more pages: few pages prove little.
DOUBT = 4
#: Nodes and contents left out, over all hosts, up to which they are broadcast; more are joined by a shuffle.
BROADCAST_NODES = 1_000_000

#: Deepest nesting; elements below it stand beside each other, as in browsers.
DEEPEST = 512

#: Elements whose text is never shown as part of a page's text.
UNSEEN = "head title script style noscript template iframe object svg canvas form button select textarea datalist dialog".split()
#: Elements and words in class or id attributes that present page furniture.
FURNITURE_TAGS = "nav footer aside menu".split()
FURNITURE_NAMES = (
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer "
    "masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo promoted related reply "
    "replies respond share sharing sidebar signup social sponsor sponsored subscribe toolbar topbar widget"
).split()
#: Elements that present the article.
ARTICLE_TAGS = "article main".split()
#: Elements that are part of the running text; all others begin and end a block.
INLINE = "a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup td th time tt u var wbr".split()
VOID = "area base br col embed hr img input link meta param source track wbr".split()
#: A start tag of the key ends an open element of these, as its end tag may be left out.
ENDS = {"p": {"p"}, "li": {"li", "p"}, "dt": {"dt", "dd", "p"}, "dd": {"dt", "dd", "p"}, "tr": {"tr", "td", "th", "p"}, "td": {"td", "th", "p"}, "th": {"td", "th", "p"}, "option": {"option"}}
_BLOCKS_END_P = {"address", "article", "aside", "blockquote", "div", "dl", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6", "header", "hr", "main", "nav", "ol", "pre", "section", "table", "ul"}

#: Elements whose contents are not markup.
RAW = "script style textarea title noscript iframe".split()

_START = re.compile(r"<(?:(!--)|[!?]|(/?)([a-zA-Z][^\s/>]*))")
_ATTRIBUTES = re.compile(r"""(?:[^>"']++|"[^"]*+"|'[^']*+')*+>""")
_RAW_END = {tag: re.compile(rf"</{tag}\s*>", re.I) for tag in RAW}
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_INLINE, _VOID, _UNSEEN = set(INLINE), set(VOID), set(UNSEEN)


def _mark(tag: str, names: tuple[str, ...]) -> str:
    """What an element says of its contents: ``article``, ``furniture``, ``header``, ``named`` as furniture, or nothing."""
    if tag in ARTICLE_TAGS:
        return "article"
    if tag in FURNITURE_TAGS:
        return "furniture"
    if tag not in ("html", "body") and any(n in FURNITURE_NAMES for n in names):
        return "named"
    return "header" if tag == "header" else ""


def _presentations(marks: list[tuple[tuple[int, str], ...]], sizes: list[int]) -> list[float]:
    """How far each block is presented as the article: 1 article, 0 furniture, 0.5 neither.

    ``marks`` are the marked elements around each block, outermost first. The
    innermost counts. A name does not count on an element that holds most of
    the page's text, unless there is an article outside it.
    """
    held: dict[int, int] = {}
    articles: dict[int, int] = {}
    in_articles = 0
    for around, size in zip(marks, sizes, strict=True):
        article = any(kind == "article" for _, kind in around)
        in_articles += size * article
        for element, kind in around:
            if kind == "named":
                held[element] = held.get(element, 0) + size
                articles[element] = articles.get(element, 0) + size * article
    wide = {e for e, size in held.items() if 2 * size > sum(sizes) and articles[e] == in_articles}
    out = []
    for around in marks:
        presentation = 0.5
        for element, kind in around:
            if kind == "article":
                presentation = 1.0
            elif kind == "furniture" or (kind == "header" and presentation < 1) or (kind == "named" and element not in wide):
                presentation = 0.0
        out.append(presentation)
    return out


def _tags(page: str) -> Iterator[tuple[int, int, str, str, str]]:
    """``start``, ``end``, ``/`` of an end tag, name and attributes of each tag; no name for what is skipped whole.

    A page is gone through once, however broken. After a quote that is never
    closed, quotes count no more; without a further ``>`` the rest is text.
    """
    at, quotes = 0, True
    while found := _START.search(page, at):
        tag, start = (found[3] or "").lower(), found.start()
        if found[1]:
            at = page.find("-->", found.end()) + 3
            at = at if at > 2 else len(page)
            yield start, at, "", "", ""
            continue
        closed = _ATTRIBUTES.match(page, found.end()) if tag and quotes else None
        quotes = quotes and (closed is not None or not tag)
        at = closed.end() if closed else page.find(">", found.end()) + 1
        if not at:
            return
        attributes = page[found.end() : at - 1]
        if tag in _RAW_END and not found[2]:
            ended = _RAW_END[tag].search(page, at)
            at, tag = ended.end() if ended else len(page), ""
        yield start, at, found[2] or "", tag, attributes


def page_blocks(page: str | None) -> list[tuple[int, float, str]]:
    """Text blocks of a page in order, each with the hash of its style path and its presentation.

    Broken pages are read as far as they go: end tags without a start are
    ignored, open elements end with the page.
    """
    page = page or ""
    blocks: list[tuple[int, str]] = []
    marks: list[tuple[tuple[int, str], ...]] = []
    stack: list[tuple[str, str, tuple[tuple[int, str], ...] | None]] = [("", "", ())]  # tag, style path, marked elements (None: unseen)
    text: list[str] = []

    def end_block() -> None:
        joined = " ".join(html.unescape("".join(text)).split()) if text else ""
        text.clear()
        if joined:
            _, path, around = next(s for s in reversed(stack) if s[0] not in _INLINE)
            blocks.append((xxhash.xxh3_64_intdigest(path) - (1 << 63), joined))
            marks.append(around or ())

    at = 0
    for start, end, closing, tag, attributes in _tags(page):
        if start > at and stack[-1][2] is not None:
            text.append(page[at:start])
        at = end
        if not tag:
            continue
        inline = tag in _INLINE
        if inline:
            if tag in ("br", "td", "th"):
                text.append(" ")
        else:
            end_block()
        if closing:
            for i in range(len(stack) - 1, 0, -1):
                if stack[i][0] == tag:
                    del stack[i:]
                    break
            continue
        if tag in _VOID:
            continue
        ended = ENDS.get(tag) or ({"p"} if tag in _BLOCKS_END_P else ())
        for i in range(len(stack) - 1, 0, -1) if ended else ():
            if stack[i][0] in ended:
                del stack[i:]
                break
            if stack[i][0] not in _INLINE and stack[i][0] not in ended:
                break
        _, path, within = stack[-1]
        names = tuple(n for m in _NAMES.findall(attributes) for n in re.split(r"[^a-z0-9]+", "".join(m).lower()) if n)
        if within is None or tag in _UNSEEN:
            within = None
        elif mark := _mark(tag, names):
            within = (*within, (start, mark))
        if len(stack) > DEEPEST:
            stack.pop()
        stack.append((tag, path if inline else f"{path}>{tag}.{'.'.join(names)}", within))
    if stack[-1][2] is not None:
        text.append(page[at:])
    end_block()
    presentations = _presentations(marks, [len(text) for _, text in blocks])
    return [(style, presentation, text) for (style, text), presentation in zip(blocks, presentations, strict=True)]


def _split_pages(pages: pa.Array) -> pa.Array:
    found = [page_blocks(p.as_py()) for p in pages]
    flat = [b for blocks in found for b in blocks]
    stories = [xxhash.xxh3_64_intdigest("\n".join(b[2] for b in blocks if b[1] > 0)) - (1 << 63) for blocks in found]
    columns = [
        pa.array([b[0] for b in flat], pa.int64()),
        pa.array([b[1] for b in flat], pa.float64()),
        pa.array([b[2] for b in flat], pa.string()),
        pa.array([xxhash.xxh3_64_intdigest(f"{b[0]} {b[2]}") - (1 << 63) for b in flat], pa.int64()),
        pa.array([s for s, blocks in zip(stories, found, strict=True) for _ in blocks], pa.int64()),
    ]
    return pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, found)]), pa.int32()), pa.StructArray.from_arrays(columns, ["style", "presentation", "text", "content", "story"]))


def unimportant(blocks: DataFrame) -> DataFrame:
    """``host`` and ``low``, the nodes and contents of its style tree to leave out.

    ``blocks`` has ``host``, ``style``, ``presentation``, ``content`` (a hash of
    the text at its place in the tree) and ``story``, a hash of the page's text
    outside furniture: copies of a page count once, so that they do not make an
    article furniture. A node's entropy is near 1 if all pages have the same
    contents there and 0 if each has its own. A content's importance is the share of
    the host's pages that do without it, doubled in an article and in nodes of
    low entropy, and 0 in furniture.
    """
    pages = blocks.groupBy("host").agg(F.countDistinct("story").alias("pages"))
    # Nodes and notices both need the contents, so they are counted once.
    contents = saved(blocks.groupBy("host", "style", "content").agg(
        F.countDistinct("story").alias("n"), F.avg("presentation").alias("presentation")))
    nodes = contents.groupBy("host", "style").agg(
        F.sum("n").alias("total"),
        F.sum(F.col("n") * F.log("n")).alias("spread"),
        (F.sum(F.col("n") * F.col("presentation")) / F.sum("n")).alias("presentation"),
    )
    alike = F.col("spread") / F.col("total") / F.log(F.col("total") + DOUBT)
    varied = (1 - alike) * 2 * F.col("presentation") > LEAST_IMPORTANCE
    nodes = nodes.select("host", "style", (2 * F.col("presentation")).alias("weight"), varied.alias("varied"))
    furniture = nodes.where(F.col("weight") <= LEAST_IMPORTANCE).select("host", F.col("style").alias("low"))
    # Only what stands on several pages can be low in a node that is not.
    repeated = contents.where("n > 1").select("host", "style", "content", "n").join(nodes, ["host", "style"]).join(pages, "host")
    importance = (1 - F.col("n") / (F.col("pages") + DOUBT)) * F.when(F.col("varied"), 2.0).otherwise(F.col("weight"))
    notices = repeated.where((F.col("weight") > LEAST_IMPORTANCE) & (importance <= LEAST_IMPORTANCE))
    return furniture.unionByName(notices.select("host", F.col("content").alias("low"))).groupBy("host").agg(F.collect_list("low").alias("low"))


def main_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` of each page.

    Blocks are joined by a line end, white space inside a block is one space,
    and character references are decoded. A NULL or empty page has an empty
    text; pages without a host in their url form one site. Repeated
    rows are repeated in the result, and count as one page where contents are weighed.
    """
    split = F.arrow_udf(_split_pages, "array<struct<style:bigint,presentation:double,text:string,content:bigint,story:bigint>>")
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^[^/]*//([^/?#:]+)", 1)), F.lit(""))
    parsed = saved(pages.select("page_id", "url", host.alias("host"), split("html").alias("blocks")))
    low = cut_lineage(unimportant(parsed.select("host", F.explode("blocks").alias("block")).select(
        "host", "block.style", "block.presentation", "block.content", "block.story")))
    # A few template nodes per host: the pages stay where they are unless the hosts are very many.
    if (low.agg(F.sum(F.size("low"))).first()[0] or 0) <= BROADCAST_NODES:
        low = F.broadcast(low)
    kept = F.expr("transform(filter(blocks, b -> low is null or not (array_contains(low, b.style) or array_contains(low, b.content))), b -> b.text)")
    texts = parsed.join(low, "host", "left").select("page_id", "url", F.array_join(kept, "\n").alias("text"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The article text of every row of ``pages``."""
    return main_text(read_table(spark, folder, "pages"))
