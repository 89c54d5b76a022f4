"""Main text of web pages, with branches of the page removed that a site style tree finds unimportant.

Pages of one host are laid over each other: elements with the same chain of tags,
classes and ids are one node of the site's style tree.  A node is important if its
presentation varies between pages, or if its texts occur on few of them; both are
measured by entropy.  Site furniture looks and reads alike everywhere, so its
branches score low and are cut from each page.  Adverts and comments differ from page
to page as articles do, so entropy cannot tell them: of what is left, elements go whose
tag, class, id or role says that they are not part of the article.  Names are only a
hint (``content-with-sidebar``), so they never remove what holds the article.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Container, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripwise.session import materialised

#: Branches scoring lower are removed.
MIN_IMPORTANCE = 0.2
#: A host's tree says nothing before it has this many different pages.
MIN_PAGES = 5
#: Share of a page's main text that the style tree always leaves.
MIN_KEPT = 0.25
#: Parts into which a host's pages are dealt when its tree is joined to them, so that a large host is spread.
HOST_PARTS = 64
#: How fast a node's own presentation outweighs its content as it takes more shapes.
DAMPING = 0.9

#: Elements that are not part of an article, by what HTML defines them for.
NOISE_TAGS = frozenset("nav footer aside form menu dialog button select option label fieldset svg math canvas audio video object".split())
#: Elements whose content is not text of the page; it is skipped unparsed.
RAW_TAGS = frozenset("script style title textarea noscript template iframe noembed noframes xmp".split())
#: Words in a class, id or role that mark page furniture, notices, adverts or reader comments.
NOISE_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs captcha comment comments consent contentinfo cookie cookies "
    "disqus footer gdpr login masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo promotion recommended "
    "related reply replies search share sharing sidebar signup social sponsor sponsored subscribe subscription toolbar widget".split()
)
#: Elements that hold the article whatever their names say.
CONTENT_TAGS = frozenset("html body main article".split())
VOID_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE_TAGS = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd mark nobr q ruby rb rp rt s samp small span strike strong sub sup time tt u var wbr img".split())
#: Elements that end an open element of the same kind, or an open paragraph.
SELF_CLOSING = {"li": "li", "dt": "dd dt", "dd": "dd dt", "tr": "tr td th", "td": "td th", "th": "td th", "option": "option"}

# a tag whose last quote is never closed ends at its first >
_MARKUP = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^"'>]|"[^"]*"|'[^']*')*(?=>|\Z)|[^>]*)(?:>|\Z)""", re.DOTALL)
_NAMES = re.compile(r"""\b(class|id|role|hidden|aria-hidden)\b(?:\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+))?""", re.IGNORECASE)


@dataclass(eq=False, slots=True)
class Mark:
    """An element whose names mark furniture, and the innermost such element around it."""

    outer: Mark | None
    #: Characters of text in it.
    size: int = 0

    def all(self) -> Iterator[Mark]:
        """This element and those around it."""
        mark = self
        while mark:
            yield mark
            mark = mark.outer


class Place(NamedTuple):
    """Where a block of text stands: the element around it, and what is known from those further out."""

    tag: str = ""
    #: Stands for the chain of tags and names down to the element.
    node: int = 0
    #: In an element that by its tag is not part of an article, or hidden.
    noise: bool = False
    #: In an ``article`` or ``main`` element.
    inside: bool = False
    mark: Mark | None = None
    #: Number of the innermost ``article`` element and the mark around that.
    article: tuple[int, Mark | None] | None = None


def blocks(page: str | None, weak: Container[int] = ()) -> list[tuple[int, str]]:
    """The blocks of the page's main text, in order: node of the style tree and text.

    Blocks of ``weak`` nodes and of noise elements are left out.  If the page has
    ``article`` or ``main`` elements, only blocks inside them count.  Elements whose names
    mark furniture go too, but not those around the longest ``article`` or with half of the text.

    Where pages of a host share their article, its nodes look weak.  So if no more than
    :data:`MIN_KEPT` of the main text would be left without them, they stay.
    """
    found = [(at, line) for at, line in branches(page) if not at.noise]
    whole = _main_blocks(found)
    if weak:
        left = _main_blocks([(at, line) for at, line in found if at.node not in weak])
        if _size(left) > MIN_KEPT * _size(whole):
            whole = left
    return [(at.node, line) for at, line in whole]


def _size(found: list[tuple[Place, str]]) -> int:
    return sum(len(line) for _, line in found)


def _main_blocks(found: list[tuple[Place, str]]) -> list[tuple[Place, str]]:
    """Those of ``found`` that belong to the article, by the page's own tags and names."""
    articles = Counter()
    for at, line in found:
        if at.article:
            articles[at.article] += len(line)
    nearest = max(articles, key=articles.get)[1] if articles else None
    around = set(nearest.all()) if nearest else set()
    # an article element among furniture may be a teaser; then it does not replace a longer text outside
    within = sum(len(line) for at, line in found if at.inside)
    outside = sum(len(line) for at, line in found if not at.inside and not at.mark)
    if within and (within >= outside or any(at.inside and not at.mark for at, _ in found)):
        found = [(at, line) for at, line in found if at.inside]

    inner_last: dict[Mark, None] = {}
    for mark in dict.fromkeys(at.mark for at, _ in found if at.mark):
        chain = []
        for one in mark.all():
            if one in inner_last:
                break
            one.size = 0
            chain.append(one)
        inner_last.update(dict.fromkeys(reversed(chain)))
    for at, line in found:
        if at.mark:
            at.mark.size += len(line)
    for mark in reversed(inner_last):
        if mark.outer:
            mark.outer.size += mark.size
    half, furniture = _size(found) / 2, set()
    for mark in inner_last:
        if mark.outer in furniture or (mark.size < half and mark not in around):
            furniture.add(mark)
    return [(at, line) for at, line in found if at.mark not in furniture]


def branches(page: str | None) -> list[tuple[Place, str]]:
    """All blocks of text on the page, furniture included, in order: place and text.

    Character references are decoded and white space is one space.  Broken markup is
    read as browsers do: unclosed elements end with their parent or a following
    sibling, stray end tags are ignored.
    """
    found: list[tuple[Place, str]] = []
    stack, opened, inside_of = [Place()], 0, Counter()
    text: list[str] = []

    def flush() -> None:
        line = " ".join(html.unescape("".join(text)).split())
        text.clear()
        if line:
            found.append((stack[-1], line))

    def close(tags: str) -> None:
        wanted = tags.split()
        if any(inside_of[tag] for tag in wanted):
            while True:
                last = stack.pop().tag
                inside_of[last] -= 1
                if last in wanted:
                    return

    page, at = page or "", 0
    while match := _MARKUP.search(page, at):
        text.append(page[at : match.start()])
        at = match.end()
        tag = (match[2] or "").lower()
        if not tag:
            continue
        if tag == "br":
            text.append(" ")
        elif match[1]:
            if tag not in INLINE_TAGS:
                flush()
                close(tag)
        elif tag in RAW_TAGS:
            end = re.compile(rf"</{tag}\b[^>]*(?:>|\Z)", re.IGNORECASE).search(page, at)
            at = end.end() if end else len(page)
        elif tag not in INLINE_TAGS:
            flush()
            if tag in VOID_TAGS:
                continue
            close("p")
            if tag in SELF_CLOSING:
                close(SELF_CLOSING[tag])
            names, hidden, marked = _names(match[3])
            _, node, noise, inside, mark, article = stack[-1]
            opened += 1
            inside_of[tag] += 1
            if tag == "article":
                article = (opened, mark)
            if marked and tag not in CONTENT_TAGS:
                mark = Mark(mark)
            noise |= hidden or tag in NOISE_TAGS or (tag == "header" and not inside)
            stack.append(Place(tag, _hash(f"{node}/{tag}{names}"), noise, inside or tag in ("article", "main"), mark, article))
    text.append(page[at:])
    flush()
    return found


def _names(attributes: str) -> tuple[str, bool, bool]:
    """An element's classes, id and role as part of its style, whether it is hidden, and whether its names mark furniture."""
    names, hidden, marked = "", False, False
    for name, value in _NAMES.findall(attributes) if attributes else ():
        name, words = name.lower(), value.strip("\"'").lower()
        hidden |= name == "hidden" or (name == "aria-hidden" and words == "true")
        marked |= not NOISE_WORDS.isdisjoint(re.split(r"[\s_-]+", words))
        names += "." + re.sub(r"\d+", "0", words)
    return names, hidden, marked


def _hash(value: str) -> int:
    return xxhash.xxh64_intdigest(value) - 2**63


def style_tree(pages: DataFrame, host: str, html_col: str = "html") -> DataFrame:
    """The nodes of every host's style tree with text: ``host``, ``node``, ``pages``, ``importance`` (0 to 1).

    The tree has all branches of the pages, furniture included.  Pages with the same text in
    the same places count once.  A node's presentation on a page is how many blocks it has there.  A text's entropy is 0 if one page has it and 1 if all have.
    """
    def nodes(column: pa.Array) -> pa.Array:
        kind = pa.list_(pa.struct({"node": pa.int64(), "text": pa.int64()}))
        return pa.array([[{"node": node, "text": line} for node, line in dict.fromkeys((at.node, _hash(line)) for at, line in branches(p))] for p in column.to_pylist()], type=kind)

    # if it were deterministic, Spark would parse twice: once only to skip pages without nodes
    seen = F.arrow_udf(nodes, "array<struct<node:long,text:long>>").asNondeterministic()(F.col(html_col))
    laid = pages.where(F.col(host).isNotNull()).select(F.col(host).alias("host"), seen.alias("b")).withColumn("page", F.xxhash64("b"))
    texts = materialised(laid.dropDuplicates(["host", "page"]), "style-tree").select("host", "page", F.inline("b"))

    shapes = texts.groupBy("host", "node", "page").agg(F.count("*").alias("blocks")).groupBy("host", "node", "blocks").agg(F.count("*").alias("n"))
    total = F.sum("n")
    spread = (F.log(total) - F.sum(F.col("n") * F.log("n")) / total) / F.log(total)
    presentation = shapes.groupBy("host", "node").agg(total.alias("pages"), F.when(total > 1, spread).otherwise(1.0).alias("presentation"), F.count("*").alias("shapes"))
    shared = texts.groupBy("host", "node", "text").agg(F.count("*").alias("on")).groupBy("host", "node").agg((F.sum(F.col("on") * F.log("on")) / F.sum("on")).alias("logs"))
    own = F.pow(F.lit(DAMPING), F.col("shapes"))
    content = 1 - F.col("logs") / F.log("pages")
    importance = F.when(F.col("pages") > 1, (1 - own) * F.col("presentation") + own * content).otherwise(1.0)
    return presentation.join(shared, ["host", "node"]).select("host", "node", "pages", importance.alias("importance"))


def main_text(pages: DataFrame, url: str = "url", html_col: str = "html", into: str = "text") -> DataFrame:
    """``pages`` with the main text of the whole page in column ``into``, blocks joined by one space.

    A null, empty or textless page has an empty text.  Pages without a readable host
    are judged by their own markup alone.  Repeated pages get the same text.
    """
    hosted = pages.withColumn("__host", F.lower(F.try_parse_url(F.col(url), F.lit("HOST"))))
    tree = style_tree(hosted, "__host", html_col)
    weak = tree.where((F.col("pages") >= MIN_PAGES) & (F.col("importance") < MIN_IMPORTANCE))
    cut = weak.groupBy(F.col("host").alias("__of")).agg(F.collect_set("node").alias("__cut"))
    cut = cut.withColumn("__part", F.explode(F.sequence(F.lit(0), F.lit(HOST_PARTS - 1))))

    def extract(column: pa.Array, cuts: pa.Array) -> pa.Array:
        rows = zip(column.to_pylist(), cuts.to_pylist())
        return pa.array([" ".join(line for _, line in blocks(page, frozenset(gone or ()))) for page, gone in rows], type=pa.string())

    part = F.pmod(F.xxhash64(html_col), F.lit(HOST_PARTS)).cast("int")
    joined = hosted.join(cut, (F.col("__host") == F.col("__of")) & (part == F.col("__part")), "left")
    return joined.withColumn(into, F.arrow_udf(extract, "string")(F.col(html_col), F.col("__cut"))).drop("__host", "__of", "__cut", "__part")
