"""Main text of web pages: what is left once a site's template is removed.

Every text block is known by the hash of the element subtree that holds it, and
these are counted per host.  Subtrees that recur beside different main texts on
many pages of a host (menus, footers, notices, a subscribe line in each article)
belong to its template and are deleted; copied articles and pages fetched again
count once, so they keep their text.  Menus and adverts whose words change from page
to page recur by their shape: the tags, classes and ids that lead to them.  The part
that holds most of a page's running text never goes by its shape.  Of what is left,
markup that declares no content goes too, and where a page marks its article, only
text inside it is taken.
"""

from __future__ import annotations

from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
import regex
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from innflow.llm.text import stored

MIN_PAGES = 5          # pages of a host that share a subtree before it is template ...
MIN_SHARE = 0.25       # ... and their share of all its pages
WHOLE_PAGE = 0         # stands for a page among its subtrees

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr b bdi bdo big cite code del dfn em font i img ins kbd label mark q s "
                   "samp small span strike strong sub sup time tt u var wbr br".split())
# Parts of an article that mean little alone: they go or stay with what holds them.
PARTS = frozenset("h1 h2 h3 h4 h5 h6 li dt dd caption thead tbody tfoot tr td th figcaption".split())
# Elements that have no shape of their own unless a class or an id tells them apart.
PLAIN = frozenset("p div section blockquote pre center figure dl".split())
# Elements that never hold a page's main text.
NO_CONTENT = frozenset("head title script style noscript template svg iframe object canvas nav "
                       "header footer aside form button select textarea dialog menu".split())
NO_CONTENT_ROLES = frozenset("navigation banner contentinfo complementary search form dialog "
                             "alert menu".split())
# Words in class and id that mark such parts where the element itself doesn't.
NO_CONTENT_NAMES = regex.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|consent|cookies?|disclaimer|footer|"
    r"header|menu|nav\w*|newsletter|notices?|popup|promo\w*|related|replies|respond|share|"
    r"sharing|sidebar|social|sponsor\w*|subscribe)(?:$|[\s_-])", regex.IGNORECASE)
ARTICLE, MAIN, BODY = 2, 1, 0

PARSED_SCHEMA = ("page_id {kind}, url string, page_key long, "
                 "subtrees array<struct<subtree:long,rest:long>>, "
                 "blocks array<struct<text:string,subtree:long,shape:long,main:boolean>>")


class _Element:
    __slots__ = ("tag", "content", "region", "hash", "owner", "path", "shape", "link", "prose", "first")

    def __init__(self, tag: str, names: str, parent: _Element | None, content: bool, region: int,
                 first: int = 0):
        self.tag, self.content, self.region = tag, content, region
        self.hash = xxhash.xxh64(f"{tag} {names}".encode())
        part = region == ARTICLE and tag in PARTS
        whole = tag in ("", "html", "body", "main") or tag in INLINE
        self.owner = None if part or whole else []
        self.path = f"{parent.path}/{tag} {names}" if parent and not (part or tag in INLINE) else \
            parent.path if parent else ""
        self.shape = parent.shape if parent else None
        if tag in ("article", "main", "body"):
            self.shape = None
        elif not (part or whole) and (names or tag not in PLAIN):
            self.shape = xxhash.xxh64_intdigest(self.path.encode("utf-8", "replace")) - (1 << 63)
        self.link = tag == "a" or bool(parent and parent.link)
        self.prose, self.first = 0, first       # characters outside links, number of the first block


class Page(HTMLParser):
    """Text blocks of one page, each with the smallest subtree that holds it.

    A larger subtree can't recur without the smaller ones in it."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.stack = [_Element("", "", None, True, BODY)]
        self.blocks: list[dict] = []
        self.text: list[str] = []
        self.ended: list[tuple[int, int, int]] = []      # prose, first and last block of each element

    def _end_block(self) -> None:
        words = " ".join("".join(self.text).split())
        self.text = []
        if words:
            top = self.stack[-1]
            self.blocks.append({"text": words, "region": top.region, "content": top.content,
                                "subtree": None, "shape": top.shape})
            holder = next((e for e in reversed(self.stack) if e.owner is not None), None)
            if holder:
                holder.owner.append(len(self.blocks) - 1)

    def _close(self, depth: int) -> None:
        """End the elements from ``depth`` on; a subtree's hash is then complete."""
        while len(self.stack) > depth:
            if self.stack[-1].tag not in INLINE:
                self._end_block()
            element = self.stack.pop()
            number = element.hash.intdigest()
            self.stack[-1].hash.update(number.to_bytes(8, "little"))
            self.stack[-1].prose += element.prose
            if element.prose:
                self.ended.append((element.prose, element.first, len(self.blocks)))
            for i in element.owner or ():
                self.blocks[i]["subtree"] = number - (1 << 63)

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag in VOID:
            if tag in ("br", "hr"):
                self.text.append(" ")
            return
        if tag not in INLINE:
            self._end_block()
            for depth in range(len(self.stack) - 1, 0, -1):      # a block ends an open paragraph
                if self.stack[depth].tag == "p" or self.stack[depth].tag == tag == "li":
                    self._close(depth)
                    break
                if self.stack[depth].tag not in INLINE:
                    break
        given = {k: v or "" for k, v in attrs}
        names = f"{given.get('class', '')} {given.get('id', '')}".strip()
        parent = self.stack[-1]
        content = (parent.content and tag not in NO_CONTENT and "hidden" not in given
                   and given.get("role", "") not in NO_CONTENT_ROLES
                   and not (names and tag not in ("html", "body", "article", "main")
                            and NO_CONTENT_NAMES.search(names)))
        region = {"article": ARTICLE, "main": MAIN}.get(tag, BODY) if content else BODY
        self.stack.append(_Element(tag, names, parent, content, max(region, parent.region),
                                   len(self.blocks)))

    def handle_endtag(self, tag: str) -> None:
        for depth in range(len(self.stack) - 1, 0, -1):
            if self.stack[depth].tag == tag:
                self._close(depth)
                return

    def handle_data(self, data: str) -> None:
        if self.stack[-1].tag not in ("script", "style"):
            self.text.append(data)
            if not self.stack[-1].link:
                self.stack[-1].prose += len(data.strip())
            self.stack[-1].hash.update(data.encode("utf-8", "replace"))

    def read(self, html: str) -> list[dict]:
        self.feed(html)
        self.close()
        self._close(1)
        self._end_block()
        # The smallest element with half of all prose ended first; what it holds has no shape.
        whole = (0, 0, len(self.blocks))
        _, first, last = next((e for e in self.ended if 2 * e[0] >= self.stack[0].prose), whole)
        for block in self.blocks[first:last]:
            block["shape"] = None
        return self.blocks


def host_of(url: str) -> F.Column:
    """Host of a URL column in lower case; empty if there is none."""
    return F.lower(F.regexp_extract(F.coalesce(F.col(url), F.lit("")), r"^.*?://([^/?#]*)", 1))


def mark_main(blocks: list[dict]) -> list[dict]:
    """Set ``main`` where markup allows main text: in the article if there is one, else in
    the main part, else in the body.  Nothing in an article goes by its shape."""
    region = max((b["region"] for b in blocks if b["content"]), default=BODY)
    for b in blocks:
        b["main"] = b["content"] and b["region"] == region
        if b["main"] and region == ARTICLE:
            b["shape"] = None
    return blocks


def surroundings(blocks: list[dict]) -> list[dict]:
    """Each subtree and shape of a page with a hash of the possible main text outside it."""
    inside = {key: 0 for b in blocks for key in (b["subtree"], b["shape"]) if key is not None}
    total = 0
    for b in blocks:
        if b["main"]:
            number = xxhash.xxh64_intdigest(b["text"].encode("utf-8", "replace"))
            total += number
            for key in (b["subtree"], b["shape"]):
                if key is not None:
                    inside[key] += number
    inside[WHOLE_PAGE] = 0
    return [{"subtree": s, "rest": (total - n) % (1 << 64) - (1 << 63)} for s, n in inside.items()]


def parse(pages: DataFrame, id_col: str, url_col: str, html_col: str) -> DataFrame:
    """Every page's subtrees and text blocks.  ``page_key`` stands for its URL, or its HTML if it has none, so
    pages need no unique id."""
    kind = pages.schema[id_col].dataType.simpleString()
    schema = PARSED_SCHEMA.format(kind=kind)
    subtrees_type = pa.list_(pa.struct([("subtree", pa.int64()), ("rest", pa.int64())]))
    blocks_type = pa.list_(pa.struct([("text", pa.string()), ("subtree", pa.int64()),
                                      ("shape", pa.int64()), ("main", pa.bool_())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                pages = [mark_main(Page().read(html.as_py() or "")) for html in part.column(3)]
                yield pa.RecordBatch.from_arrays(
                    [*part.columns[:3], pa.array(map(surroundings, pages), subtrees_type),
                     pa.array(pages, blocks_type)],
                    ["page_id", "url", "page_key", "subtrees", "blocks"])

    return pages.select(F.col(id_col).alias("page_id"), F.col(url_col).alias("url"),
                        F.xxhash64(url_col, F.when(F.col(url_col).isNull(), F.col(html_col))).alias("page_key"),
                        F.col(html_col).alias("html")).mapInArrow(run, schema)


def site_of(url: str) -> F.Column:
    return F.xxhash64(host_of(url))


def template_parts(parsed: DataFrame, min_pages: int = MIN_PAGES,
                   min_share: float = MIN_SHARE) -> DataFrame:
    """``site, template``: the subtrees and shapes that recur on each host.

    Pages with one URL count once, and so do pages whose main text outside the
    subtree is the same: they are copies.  As each recurs on a share of the host's
    pages, a host's list is no longer than a few pages' subtrees, however large the host.
    """
    subtree = ["site", "subtree"]
    held = stored(parsed.select(site_of("url").alias("site"), "page_key", F.inline("subtrees")), "page-subtrees")
    often = held.groupBy(*subtree).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_pages)
    by_url = held.join(often, subtree, "left_semi").groupBy(*subtree, "page_key").agg(F.min("rest").alias("rest"))
    counts = stored(by_url.groupBy(*subtree).agg(F.count_distinct("rest").alias("pages"))
                    .where(F.col("pages") >= min_pages), "page-recurring")
    sites = counts.where(F.col("subtree") == WHOLE_PAGE).select("site", F.col("pages").alias("all_pages"))
    return stored(counts.where(F.col("subtree") != WHOLE_PAGE).join(sites, "site")
                  .where(F.col("pages") >= F.col("all_pages") * min_share)
                  .groupBy("site").agg(F.collect_list("subtree").alias("template")), "page-template")


def main_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url",
              html_col: str = "html", min_pages: int = MIN_PAGES,
              min_share: float = MIN_SHARE, markup: bool = True) -> DataFrame:
    """``page_id, url, text, n_chars`` of every page.

    White space within a block becomes one space, blocks are joined by line
    feeds in page order, and nothing is cut.  Null or empty HTML gives an empty
    text; pages without a host count as one site.  Without ``markup``, recurrence alone decides.
    """
    parsed = parse(pages, id_col, url_col, html_col)
    marked = (parsed.drop("subtrees").withColumn("site", site_of("url"))
              .join(template_parts(parsed, min_pages, min_share), "site", "left"))

    def recurs(key):
        return F.coalesce(F.array_contains("template", key), F.lit(False))

    own = F.filter("blocks", lambda b: ~recurs(b["subtree"]) & ~recurs(b["shape"]))
    if markup:
        own = F.filter(own, lambda b: b["main"])
    text = F.array_join(F.transform(own, lambda b: b["text"]), "\n")
    return (marked.select("page_id", "url", text.alias("text"))
            .withColumn("n_chars", F.length("text").cast("long")))
