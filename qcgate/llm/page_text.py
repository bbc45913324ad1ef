"""Main text of web pages, after removing what a site repeats on its pages.

Every subtree outside the article is hashed, and Spark counts on how many pages of a host each
hash occurs. Subtrees that recur on many pages of their host are the site's template and are
deleted, together with elements that are by nature no article text. What is left gives the text.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from qcgate.llm.storage import stored
from qcgate.llm.url_filter import url_parts

#: Possessive throughout, and the end of the page ends any tag, so that broken pages take linear time.
_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(?P<raw>script|style|textarea|template|noscript|iframe|title)\b[^>]*+(?:>|\Z).*?(?:</(?P=raw)\s*+>|\Z)"
    r"|<(?P<close>/?)(?P<tag>[a-z][a-z0-9:-]*+)(?P<rest>(?:=\s*+(?:\"[^\"]*+\"|'[^']*+')|[^>])*+)(?P<end>>|\Z)|<[!?/][^>]*+(?:>|\Z)|[^<]++|<",
    re.IGNORECASE | re.DOTALL,
)
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose text forms a block of its own.
_BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr html li main nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
#: Elements without article text, unless they wrap the article.
_DROPPED = frozenset("head nav footer aside form button select option svg canvas audio video object dialog menu".split())
#: Elements that mark the article.
_ARTICLE = frozenset(("article", "main"))
#: Elements that hold the article and are never deleted as a whole.
_FRAME = _ARTICLE | {"html", "body"}
#: Stands in every page's list of hashes, so that its count is the number of pages.
_PAGE = 0
#: Words in class, id or role that mark menus, notices, adverts, sidebars and comments.
_MARKS = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|cookies?|consent|disclaimer|footer|masthead|menu|modal|nav|navbar|navigation|"
    r"newsletter|notice|notices|popup|promo|promoted|related|respond|search|share|sharing|sidebar|social|sponsored|subscribe|toolbar|widget)(?=$|[\s_-])",
    re.IGNORECASE,
)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.IGNORECASE)
#: A start tag of the first kind ends an open element of the second.
_ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}


@dataclass(frozen=True)
class TemplateSettings:
    """A subtree is template when it is on `share` of its host's pages, and on `pages` of them at least.

    Pages without an article or main element count once per distinct text, so that copies of a
    page don't make its text a template.
    """

    share: float = 0.5
    pages: int = 10


@dataclass
class Element:
    """An element with its children in order: elements, or text.

    `holds_article`: an article or main is below it; `holds_title`: an h1 is.
    """

    tag: str
    names: str = ""
    children: list = field(default_factory=list)
    hash: int = 0
    holds_article: bool = False
    holds_title: bool = False

    @property
    def is_article(self) -> bool:
        """A main element around an article is part of the page's frame, and the article is what counts."""
        return self.tag == "article" or (self.tag == "main" and not self.holds_article)


class _Path:
    """The open elements, from the root down, with the depths of each tag and of the blocks among them."""

    def __init__(self, root: Element):
        self.elements = [root]
        self.depths: dict[str, list[int]] = {}
        self.blocks = [0]

    def open(self, element: Element) -> None:
        self.depths.setdefault(element.tag, []).append(len(self.elements))
        if element.tag in _BLOCKS:
            self.blocks.append(len(self.elements))
        self.elements.append(element)

    def close(self, tags: set[str], beyond_blocks: bool = False) -> None:
        """Close the innermost element with one of the tags and all in it, if no block lies between or `beyond_blocks`."""
        depth = max((self.depths[t][-1] for t in tags if self.depths.get(t)), default=0)
        if depth == 0 or (depth < self.blocks[-1] and not beyond_blocks):
            return
        while len(self.elements) > depth:
            tag = self.elements.pop().tag
            self.depths[tag].pop()
            if tag in _BLOCKS:
                self.blocks.pop()


def parse(source: str) -> Element:
    """The element tree of a page, in time linear in its length.

    Unclosed and stray tags are repaired as browsers do in the common cases; a tag cut off by the
    end of the page is dropped.
    """
    root = Element("html")
    path = _Path(root)
    for token in _TOKEN.finditer(source):
        tag = token["tag"]
        if tag is None:
            text = token[0]
            if text[0] != "<" or text == "<":
                path.elements[-1].children.append(html.unescape(text))
            continue
        if not token["end"]:
            break
        tag = tag.lower()
        if token["close"]:
            path.close({tag}, beyond_blocks=tag in _BLOCKS)
            continue
        path.close(_ENDS.get(tag, set()) | ({"p"} if tag in _BLOCKS else set()))
        names = " ".join(a or b or c for a, b, c in _NAMES.findall(token["rest"])) if token["rest"] else ""
        element = Element(tag, names)
        holds = "holds_article" if tag in _ARTICLE else "holds_title" if tag == "h1" else None
        for above in reversed(path.elements) if holds else ():
            if getattr(above, holds):
                break
            setattr(above, holds, True)
        path.elements[-1].children.append(element)
        if tag not in _VOID and not token["rest"].endswith("/"):
            path.open(element)
    return root


def hash_subtrees(root: Element) -> list[Element]:
    """Set the hash of every element from its tag, names, text and children; children come first in the result."""
    order, waiting = [], [root]
    while waiting:
        element = waiting.pop()
        order.append(element)
        waiting += [c for c in element.children if isinstance(c, Element)]
    order.reverse()
    for e in order:
        parts = [e.tag, e.names, *(" ".join(c.split()) if isinstance(c, str) else f"\0{c.hash}" for c in e.children)]
        e.hash = xxhash.xxh64_intdigest("\x01".join(parts)) - (1 << 63)
    return order


def main_text(root: Element, template: frozenset[int] | set[int]) -> str:
    """Text of the tree without template subtrees; an empty line stands between blocks."""
    blocks: list[list[str]] = [[]]
    waiting: list = [(root, False)]
    while waiting:
        node, inside = waiting.pop()
        if isinstance(node, str):
            blocks[-1].append(node)
            continue
        if node is None:
            blocks.append([])
            continue
        if node.tag not in _FRAME and not node.holds_article:
            # Without an article element, a form or marked element around the page's title wraps the page.
            wraps = node.holds_title and not root.holds_article
            dropped = node.tag in _DROPPED and not (wraps and node.tag == "form")
            marked = node.names and not wraps and _MARKS.search(node.names)
            if dropped or marked or (not inside and (node.tag == "header" or node.hash in template)):
                blocks.append([])
                continue
        if node.tag == "br":
            blocks[-1].append(" ")
            continue
        inside = inside or node.is_article
        if node.tag in _BLOCKS:
            blocks.append([])
            waiting.append((None, inside))
        waiting += [(c, inside) for c in reversed(node.children)]
    lines = (" ".join("".join(b).split()) for b in blocks)
    return "\n\n".join(x for x in lines if x)


def _outside_article(root: Element) -> set[int]:
    """Hashes of the subtrees that neither hold an article nor are part of one."""
    hashes, waiting = set(), [root]
    while waiting:
        element = waiting.pop()
        if not element.is_article:
            if element.children and not element.holds_article:
                hashes.add(element.hash)
            waiting += [c for c in element.children if isinstance(c, Element)]
    return hashes


def _subtrees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        hashes, contents = [], []
        for source in batch.column("html").to_pylist():
            root = parse(source or "")
            hash_subtrees(root)
            hashes.append([_PAGE, *(_outside_article(root) - {_PAGE})])
            contents.append(None if root.holds_article else xxhash.xxh64_intdigest(main_text(root, set())) - (1 << 63))
        columns = [batch.column("host"), pa.array(hashes, pa.list_(pa.int64())), pa.array(contents, pa.int64())]
        yield pa.RecordBatch.from_arrays(columns, ["host", "hashes", "content"])


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = []
        for template, source in zip(batch.column("template").to_pylist(), batch.column("html").to_pylist(), strict=True):
            root = parse(source or "")
            hash_subtrees(root)
            texts.append(main_text(root, set(template or ())))
        yield pa.RecordBatch.from_arrays(
            [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())],
            ["page_id", "url", "text", "n_chars"],
        )


def extract_main_text(pages: DataFrame, settings: TemplateSettings = TemplateSettings()) -> DataFrame:
    """Main text of every page: page_id, url, text and n_chars.

    `pages` has page_id, url and html; other columns are ignored. Blocks are in page order,
    two line feeds apart, with white space inside a block turned into single spaces and
    character references decoded. Null and empty pages, and pages without article text, have an empty
    text. Pages without a host form a site of their own. A host's template has at most
    (subtrees per page / share) entries, however many pages it has.
    """
    host = url_parts(F.col("url").cast("string"))[0]
    rows = pages.select("page_id", F.col("url").cast("string").alias("url"), F.col("html").cast("string").alias("html"), host.alias("host"))
    found = rows.select("host", "html").mapInArrow(_subtrees, "host string, hashes array<long>, content long")
    # Pages with an article have a null content and count one by one.
    pages = F.count_if(F.col("content").isNull()) + F.count_distinct("content")
    counts = found.select("host", "content", F.explode("hashes").alias("hash")).groupBy("host", "hash").agg(pages.alias("n"))
    counts = stored(counts.where(F.col("n") >= settings.pages))
    totals = counts.where(F.col("hash") == _PAGE).select("host", F.col("n").alias("pages"))
    common = counts.where(F.col("hash") != _PAGE).join(totals, "host").where(F.col("n") >= settings.share * F.col("pages"))
    # Written first, so that Spark knows the size and joins a small table without shuffling the pages.
    templates = stored(common.groupBy("host").agg(F.collect_list("hash").alias("template")))
    judged = rows.join(templates, "host", "left").select("page_id", "url", "html", "template")
    return judged.mapInArrow(_texts, "page_id long, url string, text string, n_chars long")


def page_main_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Main text of the whole `pages` table."""
    return extract_main_text(spark.read.parquet(f"{sf_dir}/pages.parquet"))
