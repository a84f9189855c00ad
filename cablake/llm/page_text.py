"""Main text of web pages, through a template deduced for each host.

Pages of a host come from one template.  The tokens here are a page's
containers, each named by its path (`html/body/div.ad`), and its blocks of
text.  Tokens that occur equally often on every page of the host have the same
occurrence vector and form an equivalence class.  Classes that most pages have
and that hold a container are valid; nested by their paths they make up the
template.  Their text is the template's, and what is left lies in its slots.
The page's own slot is the one with most text that other pages lack; tags and
names of containers help to choose it.  Text that pages share stays if it
stands within the page's own text, as the headings of a recipe do.
"""

from __future__ import annotations

import hashlib
import html
import re
from collections import Counter
from collections.abc import Iterator, Set

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cablake.llm.text import TEXT, map_texts, pieces

# A valid class is on at least this share of a host's pages.
SUPPORT = 0.5
# Text is a template's only if so many pages have it; fewer may be versions of one page.
REPEATED_ON = 3

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|title|svg|iframe|select)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][a-zA-Z0-9-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>|<[!?/][^>]*>|([^<]+|<)",
    re.DOTALL | re.IGNORECASE,
)
_NAMES = re.compile(r"(?:^|\s)(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.IGNORECASE)

CONTAINERS = set("html body div section article main nav header footer aside form ul ol dl table figure fieldset dialog menu details".split())
# Tags that run on within a block of text; all others begin a new one.
INLINE = set("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr img".split())
# Blocks that end where the next one begins.
PARAGRAPHS = set("p h1 h2 h3 h4 h5 h6".split())
CONTROLS = {"button", "label"}
ARTICLE = {"article", "main"}
WHOLE = {"html", "body", "main"}
# Tags that hold no page's own text, unless an article is in them.
BESIDE = {"nav", "footer", "aside", "menu", "dialog"}
FURNITURE_TAGS = {"nav", "footer", "aside", "form", "menu", "dialog", "header", *CONTROLS}
FURNITURE_NAMES = set(
    "ad ads adv advert adverts advertisement banner sponsor sponsored promo nav navbar navigation menu breadcrumb breadcrumbs header footer sidebar"
    " cookie cookies consent notice notices alert popup modal comment comments reply replies disqus share sharing social related newsletter subscribe signup login search widget"
    " ad-banner ad-container cookie-banner cookie-notice cookie-consent site-header site-footer site-nav main-menu share-buttons related-posts comment-list".split()
)

# How many times its length an article weighs against other text, and what each mark of furniture divides a text's by.
PREFERENCE = 10.0


def _label(tag: str, attributes: str) -> str:
    names = " ".join("".join(found) for found in _NAMES.findall(attributes)).lower().split() if "=" in attributes else []
    return ".".join([tag, *sorted(set(names))])


def read_page(source: str) -> Iterator[tuple[tuple[str, ...], str | None]]:
    """The page's containers (path, None) and blocks of text (path, text) in page order."""
    path: list[str] = []
    block: list[str] = []

    def ended() -> Iterator[tuple[tuple[str, ...], str | None]]:
        text = " ".join(html.unescape("".join(block)).split())
        block.clear()
        if text:
            yield tuple(path), text

    for match in _TOKEN.finditer(source):
        _, closing, tag, attributes, text = match.groups()
        if text is not None:
            block.append(text)
            continue
        tag = (tag or "").lower()
        if not tag or tag in INLINE:
            continue
        yield from ended()
        if path and path[-1].split(".")[0] in PARAGRAPHS:
            path.pop()
            if closing and tag in PARAGRAPHS:
                continue
        elif path and not closing and tag not in CONTAINERS and path[-1].split(".")[0] == tag:
            path.pop()  # an item of a list or table without its end
        label = "" if closing else _label(tag, attributes)
        # Any block can be an advert; other blocks need no path of their own.
        if tag in CONTAINERS or tag in CONTROLS or closing or FURNITURE_NAMES.intersection(label.split(".")[1:]):
            if not closing:
                path.append(label)
                yield tuple(path), None
            elif any(name.split(".")[0] == tag for name in path):
                while path.pop().split(".")[0] != tag:
                    pass
    yield from ended()


def _tags(path: tuple[str, ...]) -> list[str]:
    return [name.split(".")[0] for name in path]


def _furniture(path: tuple[str, ...], slot: tuple[str, ...] = ()) -> int:
    """How many containers on the path mark its text as other than the page's own.

    Those that hold the whole page, and those that hold `slot`, never do,
    whatever they are called.  An article does only within another one, where
    it is a comment; a header within an article belongs to it.
    """
    marks, outer = 0, set()
    for place, (name, tag) in enumerate(zip(path, _tags(path), strict=True)):
        judged = tag not in WHOLE and (tag != "article" or tag in outer) and path[: place + 1] != slot[: place + 1]
        named = not FURNITURE_NAMES.isdisjoint(name.split(".")[1:])
        marks += judged and (named or (tag in FURNITURE_TAGS and not (tag == "header" and outer & ARTICLE)))
        outer.add(tag)
    return marks


def _slot(path: tuple[str, ...], template: set[str]) -> tuple[str, ...]:
    """The article that a path leads into, or else the innermost container that the template has."""
    tags = _tags(path)
    if "article" in tags:
        return path[: tags.index("article") + 1]
    return next((path[:end] for end in range(len(path), 0, -1) if "/".join(path[:end]) in template), path)


def _text_token(path: tuple[str, ...], text: str) -> int:
    """A text's token: a hash of it and of the tags around it, as ids in names can differ on each page."""
    return int.from_bytes(hashlib.blake2b("/".join([*_tags(path), text]).encode("utf-8", "replace"), digest_size=8).digest(), "big", signed=True)


def main_text(source: str, template: set[str], repeated: Set[int] = frozenset()) -> str:
    """Text of the page's articles, or of all slots but furniture if most of it is in no article.

    Text whose token is in `repeated` is the template's.  It is left out unless
    it is in an article, or stands between texts of the page's own in a
    container that has some, or the page has no other text.  The slot with most
    text of its own is the page's; tags and names weigh in that choice, and
    then tell furniture beside and inside the slot.
    """
    read = [(path, text) for path, text in read_page(source) if text is not None]
    own_text = [place for place, (path, text) in enumerate(read) if _text_token(path, text) not in repeated] if repeated else []
    own_text = own_text or list(range(len(read)))
    sizes: Counter = Counter({path: 0 for path, _ in read})
    for place in own_text:
        sizes[read[place][0]] += len(read[place][1])
    if len(own_text) < len(read):
        lived_in = {path[:end] for path, size in sizes.items() if size for end in range(len(path) + 1)}
        within = range(own_text[0], own_text[-1] + 1)
        kept = set(own_text)
        read = [(path, text) for place, (path, text) in enumerate(read) if place in kept or not ARTICLE.isdisjoint(_tags(path)) or (place in within and path in lived_in)]
    slots: dict[bool, Counter] = {True: Counter(), False: Counter()}
    for path, size in sizes.items():
        slots[not ARTICLE.isdisjoint(_tags(path))][_slot(path, template)] += size / PREFERENCE ** _furniture(path)
    (own, _), (other, weight) = (max(slots[x].items(), key=lambda item: item[1], default=((), 0)) for x in (True, False))
    beside = lambda path: not BESIDE.isdisjoint(_tags(path))
    length = sum(size for path, size in sizes.items() if own and path[: len(own)] == own)
    article = length > 0 and length * (1 if beside(own) else PREFERENCE) >= weight
    slot = own if article else () if beside(other) else other
    chosen = {path for path in sizes if not _furniture(path, slot) and (not article or not ARTICLE.isdisjoint(_tags(path)))}
    return " ".join(text for path, text in read if path in chosen)


def host_templates(pages: DataFrame) -> DataFrame:
    """(host, template, repeated) from pages (host, page, html): each host's valid classes.

    `template` has the paths of their containers and `repeated` the tokens of
    their texts.  Occurrence vectors are compared by a combined hash of page and
    count, which partial aggregates add up, so that no task needs a host's pages
    together.
    """

    def count(texts: pa.Array) -> list[list]:
        containers, blocks = [], []
        for source in texts.to_pylist():
            read = list(read_page(source or ""))
            containers.append(Counter("/".join(path) for path, text in read if text is None))
            blocks.append(Counter(_text_token(path, text) for path, text in read if text is not None))
        arrays = []
        for counts, kind in ((containers, pa.string()), (blocks, pa.int64())):
            arrays += [pa.array([list(x) for x in counts], pa.list_(kind)), pa.array([list(x.values()) for x in counts], pa.list_(pa.int32()))]
        return arrays

    tokens = map_texts(pages, ["host", "page"], "html", "paths array<string>, path_counts array<int>, texts array<long>, text_counts array<int>", count)
    entry = lambda x, path, text: F.struct(path.alias("path"), text.alias("text"), x.alias("count"))
    found = F.concat(
        F.zip_with("paths", "path_counts", lambda path, x: entry(x, path, F.lit(None).cast("long"))),
        F.zip_with("texts", "text_counts", lambda text, x: entry(x, F.lit(None).cast("string"), text)),
    )
    tokens = tokens.select("host", "page", F.explode(found).alias("x")).select("host", "page", "x.*")
    vectors = tokens.groupBy("host", "path", "text").agg(F.bit_xor(F.xxhash64("page", "count")).alias("vector"), F.count("*").alias("on_pages"))
    # Most texts are on one page: they are left out before the classes are formed.
    classes = vectors.where(F.col("path").isNotNull() | (F.col("on_pages") >= REPEATED_ON))
    classes = classes.groupBy("host", "vector", "on_pages").agg(F.collect_set("path").alias("paths"), F.collect_set("text").alias("texts"))
    sizes = pages.groupBy("host").agg(F.count("*").alias("pages"))
    valid = classes.where(F.size("paths") > 0).join(sizes, "host").where(F.col("on_pages") >= SUPPORT * F.col("pages"))
    return valid.groupBy("host").agg(F.array_sort(F.flatten(F.collect_list("paths"))).alias("template"), F.flatten(F.collect_list("texts")).alias("repeated"))


def extract_main_text(pages: DataFrame, html_column: str = "html", url_column: str = "url") -> DataFrame:
    """(row, text) for every page, `row` holding all its columns.

    Character references are decoded, white space within a block becomes one
    space, and blocks are joined by one space.  A null page has the text "".
    Pages without a readable host share one template.
    """
    source, url = F.col(f"`{html_column}`"), F.col(f"`{url_column}`")
    host = F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"^[a-zA-Z][a-zA-Z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1))
    read = pages.select(F.struct("*").alias("row"), host.alias("host"))
    templates = host_templates(pages.select(host.alias("host"), F.xxhash64(url, source).alias("page"), source.alias("html")))
    schema = StructType([read.schema["row"], *StructType.fromDDL("text string").fields])

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch, TEXT):
                columns = (piece.column(name).to_pylist() for name in (TEXT, "template", "repeated"))
                texts = [main_text(source or "", set(template or ()), set(repeated or ())) for source, template, repeated in zip(*columns, strict=True)]
                yield pa.RecordBatch.from_arrays([piece.column("row"), pa.array(texts, pa.string())], names=schema.names)

    # The page is taken out of its row after the join, so as not to be shuffled twice.
    # The second key has both sides shuffled for the join, so that adaptive execution can split a large host.
    templates = templates.withColumn("place", F.xxhash64("host"))
    joined = read.withColumn("place", F.xxhash64("host")).join(templates, ["host", "place"], "left").withColumn(TEXT, F.col("row").getField(html_column))
    return joined.mapInArrow(extract, schema)
