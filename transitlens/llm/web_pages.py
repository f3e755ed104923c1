"""Main text of web pages by wrapper induction.

The element trees of several different pages of a host are aligned with each
other. What stands unchanged in more than one of them is the host's template,
inside articles as well; what varies is what each page itself says.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import lru_cache
from hashlib import blake2b
from html import unescape
from itertools import combinations, groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitlens.llm.lineage import checkpointed

_MARKUP = re.compile(
    r"""<!--.*?-->|<(/?)([A-Za-z][^\s/>]*)((?:[^>"']++|"[^"]*+"|'[^']*+'|["'])*+)>|<[!?][^>]*+>""", re.DOTALL
)
_CUE = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
_RAW = {"script", "style", "textarea", "title", "noscript", "template", "svg", "iframe"}
_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
_INLINE = {
    "a", "abbr", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "dfn", "em", "font", "i", "img", "ins", "kbd", "mark",
    "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr",
}
#: Elements that never hold a page's own text.
_ASIDE = {"nav", "header", "footer", "aside", "form", "button", "select", "menu", "dialog", "head"}
#: Words of class, id and role that mark such parts.
_ASIDE_CUES = {
    "ad", "ads", "advert", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment", "comments", "consent", "cookie",
    "cookies", "footer", "header", "menu", "nav", "navbar", "navigation", "newsletter", "notice", "popup", "promo", "related",
    "share", "sidebar", "social", "sponsored", "subscribe", "widget",
}
_HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
#: An open element of the first kind ends where one of the second begins.
_ENDED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}, "option": {"option"}}
#: Pages of a host that its template is learned from, at most.
SAMPLES = 12


class Node:
    """An element that starts lines of its own, or (with ``text``) one line of text in it."""

    __slots__ = ("tag", "aside", "children", "text", "path", "shape", "digest", "key")

    def __init__(self, tag: str, aside: bool, path: int, text: str = ""):
        self.tag, self.aside, self.path, self.text = tag, aside, path, text
        self.children: list = []
        self.shape = self.digest = self.key = 0

    def seal(self, own: int) -> None:
        """Number the node by its structure, by structure and text, and by these and its place."""
        self.shape = hash((_number(self.tag), *(c.shape for c in self.children)))
        self.digest = hash((_number(self.tag), own, *(c.digest for c in self.children)))
        self.key = hash((self.path, self.digest))


def _hashed(text: str) -> int:
    """A number that is the same in every process."""
    return int.from_bytes(blake2b(text.encode("utf-8", "surrogatepass"), digest_size=8).digest(), "little", signed=True)


_number = lru_cache(maxsize=4096)(_hashed)


def parse(html: str) -> Node:
    """The page's tree of block elements and lines; inline elements only add their text to a line."""
    root = Node("", False, 0)
    # Every open element with the block it writes to and whether an inline element hides its text.
    nodes, stack, still_open = [root], [("", root, False)], Counter()
    at, last = 0, html.rfind(">") + 1

    def close() -> None:
        still_open[stack.pop()[0]] -= 1

    while match := _MARKUP.search(html, at, last):
        _, block, hidden = stack[-1]
        if match.start() > at and not hidden:
            block.children.append(html[at : match.start()])
        at = match.end()
        if not match[2]:
            continue
        tag = match[2].lower()
        if match[1]:
            if still_open[tag]:
                while stack[-1][0] != tag:
                    close()
                close()
            continue
        if tag in _RAW:
            end = re.compile(rf"</{re.escape(tag)}\s*>", re.IGNORECASE).search(html, at)
            at = end.end() if end else len(html)
            continue
        cues = {w for m in _CUE.finditer(match[3]) for w in re.split(r"[\s_-]+", (m[1] or m[2] or m[3] or "").lower())}
        aside = tag in _ASIDE or (tag not in ("html", "body") and not _ASIDE_CUES.isdisjoint(cues))
        if tag in _INLINE:
            hidden = hidden or aside
            if tag == "br" and not hidden:
                block.children.append(" ")
        else:
            while stack[-1][0] in _INLINE:
                close()
            if stack[-1][0] == "p" or tag in _ENDED_BY.get(stack[-1][0], ()):
                close()
            _, parent, hidden = stack[-1]
            block = Node(tag, aside, hash((parent.path, _number(tag))))
            parent.children.append(block)
            nodes.append(block)
        if tag not in _VOID:
            stack.append((tag, block, hidden))
            still_open[tag] += 1
    if at < len(html) and not stack[-1][2]:
        stack[-1][1].children.append(html[at:])
    for node in reversed(nodes):
        node.children = _with_lines(node)
        node.seal(0)
    return root


def _with_lines(node: Node) -> list[Node]:
    """The node's children with each run of text between blocks made one line."""
    children = []
    for is_text, run in groupby(node.children, lambda c: isinstance(c, str)):
        if not is_text:
            children += run
        elif text := " ".join(unescape("".join(run)).split()):
            line = Node("", False, node.path, text)
            line.seal(_hashed(text))
            children.append(line)
    return children


def _in_order(left: list[int], right: list[int]) -> list[tuple[int, int]]:
    """Places of equal numbers, ascending in both lists: the longest such chain of nth with nth occurrences."""
    places, seen = defaultdict(list), Counter()
    for j, value in enumerate(right):
        places[value].append(j)
    # For each length, the chain that ends earliest on the right: where it ends, and its last pair.
    ends, tops, pairs, before = [], [], [], []
    for i, value in enumerate(left):
        nth = seen[value]
        seen[value] += 1
        if value not in places or nth >= len(places[value]):
            continue
        j = places[value][nth]
        length = bisect_left(ends, j)
        if length == len(ends):
            ends.append(j)
            tops.append(0)
        ends[length], tops[length] = j, len(pairs)
        before.append(tops[length - 1] if length else -1)
        pairs.append((i, j))
    chain, top = [], tops[-1] if tops else -1
    while top >= 0:
        chain.append(pairs[top])
        top = before[top]
    return chain[::-1]


def _owners(nodes: list[Node]) -> dict[int, int]:
    """For each part that stands in one of the nodes only, the place of that node."""
    owners: dict[int, int] = {}
    for i, node in enumerate(nodes):
        inside = list(node.children)
        while inside:
            part = inside.pop()
            if owners.setdefault(part.digest, i) != i:
                owners[part.digest] = -1
            inside += part.children
    return {digest: i for digest, i in owners.items() if i >= 0}


def _sharing(left: list[Node], right: list[Node]) -> list[tuple[int, int]]:
    """Places of nodes that hold equal parts found nowhere else in their lists."""
    if len(left) == len(right) == 1:
        return []
    ours, theirs = _owners(left), _owners(right)
    shared = Counter((i, theirs[digest]) for digest, i in ours.items() if digest in theirs)
    best = {i: j for (i, j), _ in sorted(shared.items(), key=lambda pair: pair[1])}
    return _in_order([best.get(i, -1) for i in range(len(left))], list(range(len(right))))


def _matching(left: list[Node], right: list[Node]) -> list[tuple[Node, Node]]:
    """Children of two aligned nodes, paired in order.

    Equal ones are paired first, then between them those that share a part, those
    of equal structure, and those of equal tag. Memory grows with the pages' length only.
    """
    found, gaps = [], [(0, len(left), 0, len(right))]
    for kind in ("digest", "parts", "shape", "tag"):
        between = []
        for a, b, c, d in gaps:
            x, y = left[a:b], right[c:d]
            pairs = _sharing(x, y) if kind == "parts" else _in_order([getattr(n, kind) for n in x], [getattr(n, kind) for n in y])
            pairs = [(a + i, c + j) for i, j in pairs]
            found += [(left[i], right[j]) for i, j in pairs]
            for i, j in [*pairs, (b, d)]:
                if a < i and c < j:
                    between.append((a, i, c, j))
                a, c = i + 1, j + 1
        gaps = between
    return found


def _constant(a: Node, b: Node) -> Iterator[int]:
    """Keys of the largest parts that stand unchanged in both pages."""
    open_pairs = [(a, b)]
    while open_pairs:
        for x, y in _matching(*(node.children for node in open_pairs.pop())):
            if x.digest == y.digest:
                if x.tag not in _HEADINGS:
                    yield x.key
            elif not x.aside and not y.aside:
                open_pairs.append((x, y))


def _articles(page: Node) -> list[Node]:
    """The outermost article elements, or else main elements, outside menus and the like; or else the page."""
    for tag in ("article", "main"):
        found, open_nodes = [], [page]
        while open_nodes:
            node = open_nodes.pop()
            if node.tag == tag:
                found.append(node)
            elif not node.aside:
                open_nodes += reversed(node.children)
        if found:
            return found
    return [page]


def _lines(page: Node, template: frozenset[int] = frozenset()) -> Iterator[Node]:
    """Lines of the page's articles that are neither template nor in menus and the like."""
    open_nodes = _articles(page)[::-1]
    while open_nodes:
        node = open_nodes.pop()
        if node.text:
            yield node
        open_nodes += [c for c in reversed(node.children) if not c.aside and c.key not in template]


def _unlike(pages: list[Node]) -> list[Node]:
    """The pages less near copies of earlier ones, whose common text says nothing about a template.

    Compared are runs of three words. Those that all pages have are left aside, so
    that much template doesn't make pages alike; near copies still share a third
    of the rest. Two pages alone are near copies if they share four fifths of all.
    """
    runs = []
    for page in pages:
        words = [word for line in _lines(page) for word in line.text.split()]
        runs.append(set(zip(words, words[1:], words[2:], strict=False)) or {tuple(words)})
    everywhere, limit = (set.intersection(*runs), 1 / 3) if len(pages) > 2 else (set(), 4 / 5)
    kept: list[int] = []
    for i, run in enumerate(runs):
        own = run - everywhere
        if own and all(len(own & runs[j]) < limit * min(len(own), len(runs[j] - everywhere)) for j in kept):
            kept.append(i)
    return [pages[i] for i in kept]


def host_template(htmls: list[str]) -> list[int]:
    """Keys of what recurs in most of the different pages of a host.

    A paragraph that some pages share is what they say, as are headings that stand among varying text.
    """
    pages = _unlike([parse(html) for html in sorted(set(htmls))])
    having = defaultdict(set)
    for (i, a), (j, b) in combinations(enumerate(pages), 2):
        for key in _constant(a, b):
            having[key] |= {i, j}
    return sorted(key for key, found in having.items() if 2 * len(found) > len(pages))


def own_text(html: str, template: frozenset[int]) -> str:
    """The page's own text: one line per block, references decoded, white space collapsed.

    Where a page marks its article, only that is read. Template, menus, forms,
    adverts, comments and the like are left out.
    """
    return "\n".join(line.text for line in _lines(parse(html), template))


def main_text(html: str, *others: str) -> str:
    """``own_text`` of a page, given other pages of its host."""
    return own_text(html, frozenset(host_template([html, *others])))


def extract_main_text(
    pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html"
) -> DataFrame:
    """``(id, url, text)`` of every page.

    A host's template is learned from up to ``SAMPLES`` different pages, picked
    by their hash. Pages with a NULL url are read without one. NULL and empty
    pages, and pages without text of their own, give an empty text. Repeated
    pages give a row each; other columns are ignored.
    """

    def learn(host: tuple, samples: pa.Table) -> pa.Table:
        return pa.table(
            {"host": pa.array([host[0].as_py()], pa.string()), "template": pa.array([host_template(samples["html"].to_pylist())], pa.list_(pa.int64()))}
        )

    def run(columns: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for html, template in columns:
            yield pa.array(
                [own_text(h.as_py() or "", frozenset(t.as_py() or ())) for h, t in zip(html, template, strict=True)], pa.string()
            )

    host = F.lower(F.regexp_extract(F.col(url_col), r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/:?#]+)", 1))
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), F.col(html_col).alias("html"), host.alias("host"))
    hashed = F.xxhash64("html")
    samples = (
        rows.where("host != '' AND html != ''")
        .groupBy("host", F.pmod(hashed, F.lit(SAMPLES)).alias("part"))
        .agg(F.min_by("html", F.struct(hashed, "html")).alias("html"))
        .select("host", "html")
    )
    # Stored before the join, so that Spark can split the partition of a host that has most of the pages.
    templates = checkpointed(samples.groupBy("host").applyInArrow(learn, "host string, template array<long>").where("size(template) > 0"))
    return rows.join(templates, "host", "left").select(
        F.col("id").alias(id_col), F.col("url").alias(url_col), F.arrow_udf(run, "string")("html", "template").alias("text")
    )
