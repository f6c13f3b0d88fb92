"""Main text of web pages as the best-scoring run of words and tags."""

from __future__ import annotations

import html
import re
from collections import ChainMap, defaultdict
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.llm import tables, texts

TAG_COST = 0.2
MAX_MARKS = 20_000

_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)

#: Elements that hold parts of a page.
SECTIONS = frozenset("article aside body center details dialog div fieldset figure footer form header main menu nav section table".split())
#: Those whose names say nothing about what they hold.
PLAIN_SECTIONS = frozenset("body center div section table".split())
#: Other elements that begin a new block of text.
BLOCKS = frozenset("address blockquote caption dd dl dt figcaption h1 h2 h3 h4 h5 h6 hr li ol p pre summary tbody td tfoot th thead tr ul".split())
#: Tags that show nothing.
METADATA = frozenset("base head link meta".split())

_ATTRIBUTES = r"""(?:=\s*"[^"]*"|=\s*'[^']*'|[^>])*+"""
#: What ends an option whose own end tag is left out.
_AFTER_OPTION = "|".join(sorted(SECTIONS | BLOCKS | {"datalist", "label", "optgroup", "option", "select"}))
_TOKEN = re.compile(
    rf"""<!--.*?(?:-->|\Z)
    |<(?P<raw>script|style|template|textarea|iframe|title)\b.*?(?:</(?P=raw)\s*>|\Z)
    |<(?P<closed>noscript|select|button|svg|object)\b.*?</(?P=closed)\s*>
    |<option\b{_ATTRIBUTES}(?:>|\Z).*?(?:</option\s*>|(?=</?(?:{_AFTER_OPTION})\b)|\Z)
    |<(?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>{_ATTRIBUTES})(?:>|\Z)
    |<[!?/][^>]*(?:>|\Z)
    |(?P<text>[^<]+|<)""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE,
)
#: Elements whose text authors mark as the page's own.
CONTENT = frozenset(("article", "main"))
#: Elements, and parts of class, id and role names, that commonly hold other things.
ASIDES = frozenset("aside dialog footer form header menu nav".split())
ASIDE_NAMES = frozenset(
    "ad ads advert advertisement alert author-box banner breadcrumb breadcrumbs byline comment comments complementary consent contentinfo cookie cookies disqus footer "
    "form gdpr header login masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo promoted recommended related replies search "
    "share sharing sidebar signup skip social sponsor sponsored subscribe tags toolbar widget".split()
)


@dataclass(eq=False)
class Section:
    """An element that holds a part of a page, and the words in it if it is the outermost one of the page's own text."""

    tag: str
    marks: tuple[str, ...]
    words: int = 0


@dataclass
class Block:
    """A block of text, the sections that hold it with their marks, and what it counts."""

    sections: tuple[Section, ...]
    marks: tuple[str, ...] = ()
    pieces: list[str] = field(default_factory=list)
    linked: int = 0
    tags: int = 0

    @property
    def text(self) -> str:
        return " ".join(html.unescape("".join(self.pieces)).split())

    @property
    def content(self) -> Section | None:
        """The outermost element around the block that holds the page's own text."""
        return next((x for x in self.sections if x.tag in CONTENT), None)


def _marks(tag: str, attributes: str) -> tuple[str, ...]:
    names = " ".join("".join(x) for x in _NAMES.findall(attributes)).lower()
    return (*((tag,) if tag not in PLAIN_SECTIONS else ()), *(f".{x}" for x in names.split()))


def page_blocks(page: str) -> list[Block]:
    """The page's blocks of text in order. Comments, scripts, styles and form controls are left out.

    A block's marks are those of its sections, but for the names of sections that hold the whole
    article: a page laid out with a side column says so there. The article is the ``main``
    or ``article`` element with the most words, others than comments and the like first.

    A missing end tag hides the rest of the page only where browsers read on for it, as in scripts.
    """
    open_sections: list[Section] = []
    blocks, links = [Block(())], 0
    for token in _TOKEN.finditer(page):
        if text := token["text"]:
            blocks[-1].pieces.append(text)
            blocks[-1].linked += links and len(text.split())
            continue
        if not (tag := (token["tag"] or "").lower()):
            continue
        if tag == "a":
            links = int(not token["end"])
        elif tag == "br":
            blocks[-1].pieces.append(" ")
        elif tag in SECTIONS:
            if not token["end"]:
                open_sections.append(Section(tag, _marks(tag, token["attributes"])))
            elif any(x.tag == tag for x in open_sections):
                while open_sections.pop().tag != tag:
                    pass
        if tag in SECTIONS or tag in BLOCKS:
            blocks.append(Block(tuple(open_sections)))
        blocks[-1].tags += tag not in METADATA

    articles: dict[Section, Block] = {}
    for block in blocks:
        if section := block.content:
            section.words += sum(len(x.split()) for x in block.pieces)
            articles.setdefault(section, block)
    article = max(articles, key=lambda x: (not any(y[1:] in ASIDE_NAMES for y in x.marks), x.words), default=None)
    holders = set(articles[article].sections[: articles[article].sections.index(article) + 1]) if article else set()
    for block in blocks:
        named = (y for x in block.sections if x.tag != "body" for y in x.marks if y[0] != "." or x not in holders)
        block.marks = tuple(dict.fromkeys(named))
    return blocks


def _is_aside(mark: str, marks: tuple[str, ...]) -> bool:
    if mark == "header" and not CONTENT.isdisjoint(marks):
        return False  # an article's own heading
    return mark in ASIDES or mark[0] == "." and not ASIDE_NAMES.isdisjoint({mark[1:], *re.split(r"[^a-z]+", mark)})


def score(block: Block, words: int, weights: Mapping[str, float], marked: bool) -> tuple[float, bool]:
    """A block's score and whether it belongs to the text.

    Words count for a block unless one of its sections speaks against it, or it lies outside
    the content that its page marks (``marked``). Links count less, and tags count against it.
    """
    weight = min((weights.get(x, 0.0) - 3.0 * _is_aside(x, block.marks) for x in block.marks if x not in CONTENT), default=0.0)
    inside = not CONTENT.isdisjoint(block.marks)
    own = weight > -1.0 and (inside or not marked)
    if own:
        value = words - 1.5 * min(block.linked, words)
    else:  # an advert between paragraphs costs little, a list of comments much
        value = 0.0 if inside else -min(words / 2, 5.0)
    return value - TAG_COST * block.tags, own


def main_text(page: str, weights: Mapping[str, float]) -> str:
    """The blocks of the contiguous region with the highest sum of scores, joined by line breaks.

    The scan may leave out a linked heading or a last short line. Where the page marks its text,
    the region therefore grows to all of each ``main`` or ``article`` element that it touches.
    """
    blocks = page_blocks(page)
    marked = any(not CONTENT.isdisjoint(x.marks) and x.text for x in blocks)
    best, total, first, region, kept = 0.0, 0.0, 0, (0, 0), []
    for i, block in enumerate(blocks):
        text = block.text
        value, own = score(block, len(text.split()), weights, marked)
        kept.append(text if own else "")
        if total <= 0:
            total, first = 0.0, i
        total += value
        if total > best:
            best, region = total, (first, i + 1)
    touched = {x.content for x, text in list(zip(blocks, kept, strict=True))[slice(*region)] if text} - {None}
    return "\n".join(text for i, (x, text) in enumerate(zip(blocks, kept, strict=True)) if text and (region[0] <= i < region[1] or x.content in touched))


def _count_marks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts: dict[str, list[int]] = defaultdict(lambda: [0, 0])
        for _, _, pages in texts.strings(batch.column("html")):
            for blocks in map(page_blocks, pages):
                if not any(not CONTENT.isdisjoint(x.marks) for x in blocks):
                    continue
                for block in blocks:
                    words = sum(len(x.split()) for x in block.pieces)
                    for mark in block.marks if words else ():
                        counts[mark][CONTENT.isdisjoint(block.marks)] += words
        inside, outside = zip(*counts.values(), strict=True) if counts else ((), ())
        yield pa.record_batch([pa.array(list(counts), pa.string()), pa.array(inside, pa.int64()), pa.array(outside, pa.int64())], names=["mark", "inside", "outside"])


def section_weights(pages: DataFrame, html_col: str = "html", most: int = MAX_MARKS) -> tuple[dict[str, float], DataFrame]:
    """Learn how section names tell main text from the rest.

    Pages that mark their text with ``article`` or ``main`` are the labelled ones: the words
    inside and outside it are counted over all of them by the names of the sections around.
    A weight is the logarithm of the odds to be inside. The ``most`` frequent names are
    returned with their weights, and all others as a table of ``mark`` and ``weight``.
    """
    counts = pages.select(F.col(html_col).alias("html")).mapInArrow(_count_marks, "mark string, inside long, outside long")
    counts = counts.groupBy("mark").agg(F.sum("inside").alias("inside"), F.sum("outside").alias("outside")).where(~F.col("mark").isin(*CONTENT))
    names = tables.stored(counts.select("mark", (F.col("inside") + F.col("outside")).alias("n"), F.log((F.col("inside") + 5) / (F.col("outside") + 5)).alias("weight")), "section-names")
    common = names.orderBy(F.desc("n"), "mark").limit(most).collect()
    last = common[-1] if common else None
    others = names.where((F.col("n") < last.n) | (F.col("n") == last.n) & (F.col("mark") > last.mark)) if last else names
    return {x.mark: x.weight for x in common}, others.select("mark", "weight")


def _page_marks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        row = 0
        for _, _, pages in texts.strings(batch.column("html")):
            rows, marks = [], []
            for page in pages:
                found = {mark for block in page_blocks(page) for mark in block.marks}
                rows += [row] * len(found)
                marks += found
                row += 1
            yield pa.record_batch([batch.column("key").take(pa.array(rows, pa.int64())), pa.array(marks, pa.string())], names=["key", "mark"])


def extract_text(pages: DataFrame, weights: dict[str, float] | None = None, html_col: str = "html", text_col: str = "text", most: int = MAX_MARKS) -> DataFrame:
    """``pages`` with the main text of each page's whole html in ``text_col``.

    Words score positive and tags negative; words in sections that labelled pages, or
    common names, show to be menus, notices, comments and the like score negative too. One
    scan finds the contiguous region with the highest sum, and its blocks of such sections
    are left out. Character references are decoded, white space within a block becomes one
    space, blocks are joined by a line break. Null and empty pages, and pages without
    words, give empty text. Repeated rows and other columns stay; an earlier column of the
    name ``text_col`` is replaced.

    Executors hold the weights of the ``most`` frequent section names. Pages that use other
    names with a weight are joined to those.
    """
    others = None
    if weights is None:
        weights, others = section_weights(pages, html_col, most)

    @F.arrow_udf("string")
    def text(column: pa.Array) -> pa.Array:
        return pa.array([main_text(x, weights) for _, _, block in texts.strings(column) for x in block], pa.string())

    if others is None or others.isEmpty():
        return pages.withColumn(text_col, text(F.col(html_col)))

    @F.arrow_udf("string")
    def text_by_own(column: pa.Array, own: pa.Array) -> pa.Array:
        found = (x for _, _, block in texts.strings(column) for x in block)
        return pa.array([main_text(x, ChainMap(dict(y.as_py() or ()), weights)) for x, y in zip(found, own, strict=True)], pa.string())

    key = F.md5(F.coalesce(F.col(html_col), F.lit("")))
    used = pages.select(key.alias("key"), F.col(html_col).alias("html")).mapInArrow(_page_marks, "key string, mark string").join(others, "mark")
    used = used.groupBy(F.col("key").alias("__key")).agg(F.map_from_entries(F.collect_set(F.struct("mark", "weight"))).alias("__own"))
    used = tables.stored(used, "page-names")
    concerned, rest = tables.separate(pages.withColumn("__key", key), used, "__key")
    concerned = concerned.join(used, "__key", "left").withColumn(text_col, text_by_own(F.col(html_col), F.col("__own")))
    rest = rest.withColumn(text_col, text(F.col(html_col)))
    return concerned.drop("__key", "__own").unionByName(rest.drop("__key"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of each page."""
    found = extract_text(tables.read(spark, data_dir, "pages").select("page_id", "url", "html"))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
