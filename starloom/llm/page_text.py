"""Main text of web pages by wrapper induction over the pages of a host.

Pages of a host come from the same template.  The trees of their elements are aligned with the
tree of one page of the host by simple tree matching, which pairs equal elements in order so
that as many as possible match.  Elements with the same text on nearly all pages belong to the
template, and those that vary are slots for content.  Copies of a page count once, and what only
few pages of a host have is no template.  The text of a page is its whole article where it marks
one, and otherwise all that stands in its slots.  Elements that HTML itself or their names declare
to be menus, adverts, forms, comments and the like are never content.

Neighbouring elements of equal shape, such as the paragraphs of an article, count as one while
trees are compared, so long pages cost no more than short ones.  Character references are
decoded, white space inside a block becomes one space, and blocks are joined by an empty line.

Null and empty pages have an empty text.  Pages without a host are judged by their own markup
alone, as are hosts with few pages.  Repeated pages get equal texts, and no rows give no rows.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from hashlib import blake2b
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.arrow_text import slices
from starloom.llm.url_filter import split_url
from starloom.sources.workspace import stage_parquet

#: An element is template if so large a share of at least so many matching pages agree on its text.
CONSTANT_SHARE, LEAST_PAGES = 0.95, 8
#: Template elements occur on more than this share of the pages of their host.
COMMON_SHARE = 0.5
#: Elements nested deeper than this take no part in the alignment.
DEEPEST = 60

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
INLINE = set(
    "a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub "
    "sup time tt u var".split()
)
#: Elements that never hold content; a header does so inside an article only.
NEVER = set(
    "aside audio button canvas dialog footer form head iframe math menu nav noscript object script select style svg "
    "template textarea title video".split()
)
#: The same, told by an element's id, role or one of its classes, unless it is or holds an article.
NEVER_NAMED = set(
    "ad ads advert advertisement adverts alert alertdialog banner breadcrumb breadcrumbs comment comments complementary "
    "consent contentinfo cookie cookies discussion disqus footer menu menubar modal nav navbar navigation newsletter "
    "header notice notices popup promo promoted recommended related replies search share sharing sidebar social sponsor "
    "sponsored subscribe toolbar widget comment-list comments-area cookie-banner cookie-consent cookie-notice main-navigation "
    "nav-menu related-posts share-buttons site-footer site-header site-navigation social-share".split()
)
#: An element that starts ends the open element of its kind.
ENDS = {
    **dict.fromkeys("address article blockquote div dl fieldset figure h1 h2 h3 h4 h5 h6 hr main ol p pre section table ul".split(), {"p"}),
    "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"},
    "option": {"option"},
}
#: Open elements that such an end does not reach beyond.
KEEPS = set("table ul ol dl td th div section article main body blockquote".split())


class Page(HTMLParser):
    """A page as elements in page order, each with its parent, and blocks of text."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.parents, self.labels, self.tags = [-1], [""], [""]
        self.never, self.article = [False], [False]
        self._named, self._holds = [False], [False]
        self.blocks: list[tuple[int, list[tuple[int, str]]]] = []
        self._open, self._fresh = [0], True
        self.feed(html)
        self.close()
        # only now is it known which elements hold an article
        for node in range(1, len(self.tags)):
            named = self._named[node] and not self._holds[node]
            self.never[node] = self.never[node] or self.never[self.parents[node]] or named

    def handle_starttag(self, tag, attrs):
        if tag == "br":
            self.handle_data(" ")
        if tag in VOID - {"hr"}:
            return
        for at in range(len(self._open) - 1, 0, -1):
            open_tag = self.tags[self._open[at]]
            if open_tag in ENDS.get(tag, ()):
                del self._open[at:]
                break
            if open_tag in KEEPS:
                break
        self._fresh = self._fresh or tag not in INLINE
        if tag == "hr":
            return
        names = [value or "" for name, value in attrs if name in ("class", "id", "role")]
        words = set(re.findall(r"[a-z]+", " ".join(names).lower()))
        parent = self._open[-1]
        inside = self.article[parent]
        article = tag in ("article", "main") or "main" in words and dict(attrs).get("role") == "main"
        whole = set(" ".join(names).lower().split()) & NEVER_NAMED - ({"header"} if inside else set())
        self.never.append(self.never[parent] or tag in NEVER or tag == "header" and not inside)
        self._named.append(bool(whole) and tag != "body" and not article)
        self._holds.append(False)
        # an article inside another, such as a comment, does not vouch for what is around it
        while article and not inside and not self.never[-1] and parent > 0 and not self._holds[parent]:
            self._holds[parent] = True
            parent = self.parents[parent]
        parent = self._open[-1]
        self.article.append(inside or article)
        self.parents.append(parent)
        self.tags.append(tag)
        self.labels.append(" ".join([tag, *sorted(words)]))
        self._open.append(len(self.tags) - 1)

    def handle_endtag(self, tag):
        for at in range(len(self._open) - 1, 0, -1):
            if self.tags[self._open[at]] == tag:
                del self._open[at:]
                break
        self._fresh = self._fresh or tag not in INLINE

    def handle_data(self, data):
        holder = source = self._open[-1]
        if self.never[holder]:
            return
        while self.tags[holder] in INLINE:
            holder = self.parents[holder]
        if self._fresh or not self.blocks or self.blocks[-1][0] != holder:
            self.blocks.append((holder, []))
            self._fresh = False
        self.blocks[-1][1].append((source, data))

    def texts(self) -> list[tuple[int, str]]:
        """(element, text) of each block that has any text."""
        kept = ((holder, "".join(data for source, data in parts if not self.never[source])) for holder, parts in self.blocks)
        return [(holder, text) for holder, raw in kept if (text := " ".join(raw.split()))]


class Shape:
    """An element, or neighbours of equal shape, with what is in them."""

    __slots__ = ("label", "text", "children", "members", "number")

    def __init__(self, label: str, text: str = "", members: list[int] | None = None):
        self.label, self.text, self.members = label, text, members or []
        self.children: list[Shape] = []
        self.number = 0


def _hash(text: str) -> str:
    return blake2b(text.encode("utf-8", "replace"), digest_size=8).hexdigest()


def shape_of(page: Page, texts: list[tuple[int, str]]) -> Shape:
    """The tree of a page's block elements with hashes of their own texts."""
    own = defaultdict(list)
    for holder, text in texts:
        own[holder].append(text)
    depth, shapes, prints = [0] * len(page.tags), [None] * len(page.tags), [""] * len(page.tags)
    for node in range(1, len(page.tags)):
        depth[node] = depth[page.parents[node]] + 1
    # children come after their parents, so going backwards each element meets its finished children
    children = defaultdict(list)
    for node in range(len(page.tags) - 1, -1, -1):
        if page.tags[node] in INLINE or page.never[node] or depth[node] > DEEPEST:
            continue
        shape, last = Shape(page.labels[node], "\n".join(own[node]), [node]), None
        for child in reversed(children.pop(node, [])):
            if prints[child] == last:
                twin = shape.children[-1]
                twin.text += "\n" + shapes[child].text
                twin.members += shapes[child].members
                _merge(twin.children, shapes[child].children)
            else:
                shape.children.append(shapes[child])
                last = prints[child]
        shapes[node] = shape
        prints[node] = _hash(" ".join([shape.label, *(child.label for child in shape.children)]))
        parent = page.parents[node]
        while parent > 0 and page.tags[parent] in INLINE:
            parent = page.parents[parent]
        children[parent].append(node)
    return shapes[0]


def _merge(into: list[Shape], other: list[Shape]) -> None:
    """Adds the texts and elements of equal shapes, level by level."""
    for a, b in zip(into, other):
        a.text += "\n" + b.text
        a.members += b.members
        _merge(a.children, b.children)


def flatten(root: Shape) -> list[tuple[int, str, str]]:
    """(depth, label, text hash) of a tree in page order; numbers its shapes in this order."""
    out, waiting = [], [(0, root)]
    while waiting:
        depth, shape = waiting.pop()
        shape.number = len(out)
        out.append((depth, shape.label, _hash(shape.text) if shape.text.strip() else ""))
        waiting += [(depth + 1, child) for child in reversed(shape.children)]
    return out


def rebuild(rows: list[tuple[int, str, str]]) -> Shape:
    """The tree that ``flatten`` described; texts are hashes."""
    path: list[Shape] = []
    for number, (depth, label, text) in enumerate(rows):
        shape = Shape(label, text)
        shape.number = number
        del path[depth:]
        if path:
            path[-1].children.append(shape)
        path.append(shape)
    return path[0]


def match_trees(a: Shape, b: Shape) -> tuple[int, list[tuple[Shape, Shape]]]:
    """Simple tree matching: the most pairs of equal labels that keep order and ancestry."""
    if a.label != b.label:
        return 0, []
    best = [[(0, None)] * (len(b.children) + 1) for _ in range(len(a.children) + 1)]
    for i, one in enumerate(a.children, 1):
        for j, two in enumerate(b.children, 1):
            options = [(best[i - 1][j][0], None), (best[i][j - 1][0], None)]
            if one.label == two.label:
                size, pairs = match_trees(one, two)
                options.append((best[i - 1][j - 1][0] + size, pairs))
            best[i][j] = max(options, key=lambda option: option[0])
    found, i, j = [(a, b)], len(a.children), len(b.children)
    while i and j:
        size, pairs = best[i][j]
        if pairs is not None:
            found += pairs
            i, j = i - 1, j - 1
        elif size == best[i - 1][j][0]:
            i -= 1
        else:
            j -= 1
    return best[-1][-1][0] + 1, found


def main_text(html: str | None, wrapper: Shape | None = None, constant: frozenset[int] = frozenset()) -> str:
    """The text of a page, given the tree of its host and the numbers of its constant elements."""
    page = Page(html or "")
    texts = page.texts()
    if any(page.article[holder] for holder, _ in texts):
        return "\n\n".join(text for holder, text in texts if page.article[holder])
    if wrapper is not None and constant:
        shape = shape_of(page, texts)
        flatten(shape)
        fixed = {
            member for one, other in match_trees(shape, wrapper)[1]
            if other.number in constant and _hash(one.text) == other.text for member in one.members
        }
        # a page that agrees with the template everywhere is a copy, and its text is no template
        texts = [(holder, text) for holder, text in texts if holder not in fixed] or texts
    return "\n\n".join(text for _, text in texts)


_TREE = "array<struct<depth:int,label:string,text:string>>"


def induce_wrappers(pages: DataFrame) -> DataFrame:
    """(host, tree, constant) for pages (host, html): an element tree and its constant elements."""
    pages = pages.where("host <> '' and html <> ''").withColumn("copy", F.xxhash64("html"))
    # the page whose hash is the smallest stands for its host
    chosen = pages.groupBy("host").agg(F.min("copy").alias("copy"))

    def trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "html"):
            rows = []
            for html in part.column("html").to_pylist():
                page = Page(html)
                rows.append([dict(zip(("depth", "label", "text"), row)) for row in flatten(shape_of(page, page.texts()))])
            kind = pa.list_(pa.struct([("depth", pa.int32()), ("label", pa.string()), ("text", pa.string())]))
            yield pa.RecordBatch.from_arrays([part.column("host"), pa.array(rows, kind)], names=["host", "tree"])

    models = pages.join(chosen, ["host", "copy"]).select("host", "html").mapInArrow(trees, f"host string, tree {_TREE}")
    models = stage_parquet(models.dropDuplicates(["host"]), "host-trees")

    def votes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, Shape] = {}
        for part in slices(batches, "html"):
            found: dict[tuple[str, int], list[int]] = {}
            for row, key in enumerate(zip(part.column("host").to_pylist(), part.column("copy").to_pylist())):
                if key in found:
                    continue
                host = key[0]
                if host not in known:
                    known = known if len(known) <= 1000 else {}
                    known[host] = _tree(part.column("tree")[row])
                page = Page(part.column("html")[row].as_py())
                pairs = match_trees(shape_of(page, page.texts()), known[host])[1]
                # the sign tells whether the page has the same text there
                found[key] = [(other.number + 1) * (1 if _hash(one.text) == other.text else -1) for one, other in pairs if other.text]
            yield pa.RecordBatch.from_arrays(
                [pa.array([k[0] for k in found], pa.string()), pa.array([k[1] for k in found], pa.int64()), pa.array([*found.values()], pa.list_(pa.int32()))],
                names=["host", "copy", "votes"],
            )

    voted = pages.select("host", "copy", "html").join(models, "host").mapInArrow(votes, "host string, copy bigint, votes array<int>")
    # 0 stands for the page itself
    voted = voted.dropDuplicates(["host", "copy"]).select("host", F.explode(F.concat(F.array(F.lit(0)), "votes")).alias("vote"))
    counted = voted.groupBy("host", (F.abs("vote") - 1).alias("number")).agg(
        F.count(F.lit(1)).alias("matched"), F.count_if(F.col("vote") > 0).alias("same")
    )
    counted = counted.groupBy("host").agg(
        F.max(F.when(F.col("number") < 0, F.col("matched"))).alias("pages"),
        F.collect_list(F.when(
            (F.col("number") >= 0) & (F.col("matched") >= LEAST_PAGES) & (F.col("same") >= CONSTANT_SHARE * F.col("matched")),
            F.struct("number", "matched"),
        )).alias("agreed"),
    )
    common = F.filter("agreed", lambda element: element["matched"] > COMMON_SHARE * F.col("pages"))
    return models.join(counted.select("host", common["number"].alias("constant")).where(F.size("constant") > 0), "host")


def _tree(value: pa.Scalar) -> Shape:
    return rebuild([(row["depth"], row["label"], row["text"]) for row in value.as_py()])


def extract_text(pages: DataFrame, url: str = "url", html: str = "html", text: str = "text") -> DataFrame:
    """``pages`` with the main text of each page in place of its HTML and of any column named ``text``."""
    host = F.udf(lambda value: split_url(value)[0], "string")
    kept = [c for c in pages.columns if c != html and c.lower() != text.lower()]
    rows = pages.select(
        F.struct(*[F.col(f"`{c}`") for c in kept]).alias("row"), host(F.col(f"`{url}`").cast("string")).alias("host"),
        F.col(f"`{html}`").cast("string").alias("html"),
    )
    wrappers = stage_parquet(induce_wrappers(rows.select("host", "html")), "wrappers")
    rows = rows.join(wrappers, "host", "left")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, tuple[Shape | None, frozenset[int]]] = {}
        for part in slices(batches, "html"):
            texts = []
            for at, (name, value) in enumerate(zip(part.column("host").to_pylist(), part.column("html").to_pylist())):
                if name not in known:
                    numbers = part.column("constant")[at].as_py()
                    known = known if len(known) <= 1000 else {}
                    known[name] = (_tree(part.column("tree")[at]), frozenset(numbers)) if numbers else (None, frozenset())
                texts.append(main_text(value, *known[name]))
            yield pa.RecordBatch.from_arrays([part.column("row"), pa.array(texts, pa.string())], names=["row", "text"])

    kind = rows.schema["row"].dataType.simpleString()
    return rows.mapInArrow(extract, f"row {kind}, text string").select("row.*", F.col("text").alias(text))
