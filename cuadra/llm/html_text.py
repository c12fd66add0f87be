"""Main text of web pages by site style trees.

The pages of a host are laid over each other. Each kind of block, told by its
path of tags and classes, becomes a node of the host's style tree. A node's
importance is the entropy of its contents over the pages that hold it, as part of
what it would be if each had its own. Where the same text returns on page after page, as in menus, notices
and footers, it is low, and the branch is removed from every page of the host.
Elements that never hold an article's text, like scripts and forms, go first.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from html.parser import HTMLParser

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cuadra.llm.common import stored

MIN_PAGES = 5          # different pages that a node needs for a verdict
MIN_IMPORTANCE = 0.3   # part of the greatest possible entropy that a node's contents need

# Elements whose text is never part of an article.
SKIPPED = {"script", "style", "noscript", "template", "title", "head", "nav", "header", "footer", "aside", "form",
           "button", "select", "textarea", "iframe", "svg", "object", "dialog", "menu"}
# Words in a class, id or role that often name such parts, but wrappers of articles too.
NAMED = re.compile(r"(?:^|[\s_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|cookies?|consent|disqus|footer|header|"
                   r"masthead|menu|modal|nav|navbar|newsletter|notice|popup|promo|related|replies|share|sharing|sidebar|"
                   r"social|sponsor\w*|subscribe|widget)(?:$|[\s_-])", re.IGNORECASE)
# Those that name readers' comments, which are never part of an article.
COMMENTS = re.compile(r"(?:^|[\s_-])(?:comments?|disqus|replies)(?:$|[\s_-])", re.IGNORECASE)
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img",
          "ins", "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time",
          "tt", "u", "var", "wbr"}
# Elements that end without an end tag, and what ends them.
ENDED_BY = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th", "tr"},
            "th": {"td", "th", "tr"}, "option": {"option"}}
SPACE = re.compile(r"\s+")
NUMBERED = re.compile(r"\d{3}")


def _step(tag: str, attrs: dict[str, str | None]) -> str:
    """An element's step of the path: its tag and names, without those that tell one
    page from another, like the id ``post-123``. A page has one body, whatever its name."""
    if tag in ("html", "body"):
        return tag
    own = attrs.get("id") or ""
    names = [w for k in ("class", "role") for w in (attrs.get(k) or "").split() if w != own and not NUMBERED.search(w)]
    if own and tag not in ("article", "main") and not re.search(r"\d", own):
        names.append("#" + own)
    return ".".join([tag, *names])


class _Page(HTMLParser):
    """Collects blocks of text with their paths, leaving out the skipped elements.
    Whether a named element is left out is known only at the page's end, so each
    piece of text has the numbers of those around it."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, str, bool]] = []         # tag, step of the path, skipped
        self.around: list[tuple[int, ...]] = []             # named elements around each open one's text
        self.articles: set[int] = set()                     # named elements that contain an article
        self.blocks: list[tuple[str, list, bool]] = []      # path, pieces of text, within an article
        self.parts: list[tuple[str, tuple[int, ...]]] = []
        self.named = 0
        self.comments: set[int] = set()                     # named elements that hold readers' comments

    def end_block(self) -> None:
        parts, self.parts = self.parts, []
        if any(text.strip() for text, _ in parts):
            path = "/".join(step for tag, step, _ in self.open if tag not in INLINE)
            self.blocks.append((path, parts, any(tag in ("article", "main") for tag, _, _ in self.open)))

    def leave(self, wanted: Callable[[str], bool], within: Callable[[str], bool]) -> None:
        """Close the innermost wanted element and all in it, if only ``within`` ones are in it."""
        for i in reversed(range(len(self.open))):
            if wanted(self.open[i][0]):
                del self.open[i:], self.around[i:]
                return
            if not within(self.open[i][0]):
                return

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self.handle_data(" ")
        if tag not in INLINE:
            self.end_block()
            self.leave(lambda t: tag in ENDED_BY.get(t, ()), lambda t: t in INLINE)
        if tag in VOID:
            return
        names = " ".join(v or "" for k, v in attrs if k in ("class", "id", "role"))
        # A header within an article holds its headline.
        headline = tag == "header" and any(t in ("article", "main") for t, _, _ in self.open)
        skipped = tag in SKIPPED and not headline or bool(self.open and self.open[-1][2])
        around, named = self.around[-1] if self.around else (), bool(NAMED.search(names))
        if tag in ("article", "main"):
            if not (named or skipped):  # a reader's comment can be an article, too
                self.articles.update(around)
        elif named and tag not in ("html", "body"):
            if COMMENTS.search(names):
                self.comments.add(self.named)
            around, self.named = (*around, self.named), self.named + 1
        self.open.append((tag, _step(tag, dict(attrs)), skipped))
        self.around.append(around)

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.end_block()
        self.leave(lambda t: t == tag, lambda t: tag not in INLINE or t in INLINE)

    def handle_data(self, data: str) -> None:
        if not (self.open and self.open[-1][2]):
            self.parts.append((data, self.around[-1] if self.around else ()))

    def left_out(self) -> set[int]:
        """The named elements to leave out: readers' comments of any length; of the others
        none with an article or most of the remaining text in it, and none at all where
        they have most of that text together. No element that contains an article."""
        comments = self.comments - self.articles
        pieces = [(sum(map(len, text.split())), around) for _, parts, _ in self.blocks for text, around in parts
                  if comments.isdisjoint(around)]
        whole, sizes = sum(n for n, _ in pieces), [0] * self.named
        for n, around in pieces:
            for i in around:
                sizes[i] += n
        out = {i for i, n in enumerate(sizes) if i not in self.articles and 2 * n <= whole}
        few = 2 * sum(n for n, around in pieces if out.isdisjoint(around)) < whole
        return comments if few else comments | out


def text_blocks(html: str) -> list[tuple[str, str, bool]]:
    """The blocks of a page in order: path, text, and whether an article or main
    element contains them."""
    page = _Page()
    page.feed(html)
    page.close()
    page.end_block()
    out = page.left_out()
    blocks = [(path, SPACE.sub(" ", "".join(t for t, around in parts if out.isdisjoint(around))).strip(), within)
              for path, parts, within in page.blocks]
    return [b for b in blocks if b[1]]


def host_of(url: str | None) -> str:
    found = re.search(r"//(?:[^/@]*@)?([^/:?#]+)", url or "")
    return found[1].lower() if found else ""


_BLOCKS = pa.list_(pa.struct([("path", pa.int64()), ("text", pa.string()), ("within", pa.bool_())]))
_NODES = pa.map_(pa.int64(), pa.int64())


def _number(text: str) -> int:
    return xxhash.xxh3_64_intdigest(text.encode("utf-8", "surrogatepass")) - (1 << 63)


def _contents(blocks: list[dict]) -> dict[int, int]:
    """A number for what each node of a page holds."""
    texts: dict[int, list[str]] = {}
    for block in blocks:
        texts.setdefault(block["path"], []).append(block["text"])
    return {path: _number("\n".join(held)) for path, held in texts.items()}


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        pages = [[{"path": _number(p), "text": t, "within": w} for p, t, w in text_blocks(h or "")]
                 for h in batch.column("html").to_pylist()]
        nodes = [_contents(blocks) for blocks in pages]
        yield pa.RecordBatch.from_arrays([
            batch.column("page_id"), batch.column("url"), pa.array(map(host_of, batch.column("url").to_pylist())),
            pa.array(pages, _BLOCKS), pa.array([list(n.items()) for n in nodes], _NODES),
            pa.array([_number(str(sorted(n.items()))) for n in nodes], pa.int64())],
            names=["page_id", "url", "host", "blocks", "nodes", "page"])


def unimportant(parsed: DataFrame) -> DataFrame:
    """Nodes (host, path) of low importance in the style trees of ``parsed``. Equal
    pages count once, so where all are alike, nothing tells articles from frame."""
    held = parsed.select("host", "page", F.explode("nodes").alias("path", "content")).distinct()
    # Equal contents are counted first, so a host with very many pages stays divided.
    counted = held.groupBy("host", "path", "content").agg(F.count("*").alias("n"))
    nodes = counted.groupBy("host", "path").agg(
        F.sum("n").alias("pages"),
        (F.log(F.sum("n")) - F.sum(F.col("n") * F.log("n")) / F.sum("n")).alias("entropy"))
    return (nodes.filter((F.col("pages") >= MIN_PAGES) & (F.col("entropy") < MIN_IMPORTANCE * F.log("pages")))
            .select("host", "path"))


def extract_text(pages: DataFrame) -> DataFrame:
    """The main text of ``pages`` (page_id, url, html; other columns are ignored).

    Returns page_id, url and text: the blocks that are left, in order, joined by
    line feeds. Where article and main elements hold most of what is left, only
    their blocks count. Character references are decoded and white space within a block is
    one space. Null html and pages without text give an empty text; pages without
    a host share one style tree. Repeated rows stay.
    """
    parsed = stored(pages.select("page_id", "url", "html").mapInArrow(
        _parse, "page_id long, url string, host string, blocks array<struct<path:long,text:string,within:boolean>>, "
        "nodes map<long,long>, page long"), "page_blocks")
    # Kinds of blocks, not blocks. Written, they tell Spark their size, so that pages
    # only travel where these are too many to broadcast.
    noise = stored(unimportant(parsed).groupBy("host").agg(F.collect_set("path").alias("noise")), "page_noise")
    left = F.filter("blocks", lambda b: ~F.coalesce(F.array_contains("noise", b["path"]), F.lit(False)))
    text = lambda blocks: F.array_join(F.transform(blocks, lambda b: b["text"]), "\n")
    found = parsed.join(noise, "host", "left").select("page_id", "url", left.alias("left")).select(
        "page_id", "url", text("left").alias("whole"), text(F.filter("left", lambda b: b["within"])).alias("within"))
    return found.select("page_id", "url", F.when(2 * F.length("within") > F.length("whole"), F.col("within"))
                        .otherwise(F.col("whole")).alias("text"))
