"""The main text of web pages by composite text density.

The density of a node is its characters per tag, lowered by the share of link text. The node
whose children have the largest sum of densities lies inside the article. The least density on
the way from it up to the page is what other parts must reach to belong to the article too.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from html.parser import HTMLParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.llm.tables import read

VOID = set("area base br col embed hr img input link meta source track wbr".split())
INLINE = set(
    "a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong"
    " sub sup time tt u var wbr".split()
)
#: Elements that are never part of an article.
ASIDE = set(
    "aside button canvas dialog footer form head iframe input menu nav noscript object script select style svg template"
    " textarea title".split()
)
#: What a page's head may hold; anything else ends it, as its end tag may be left out.
HEAD = set("base link meta noscript script style template title".split())
#: Text elements of an article. There, words such as "social" may name their subject.
PROSE = set("p h1 h2 h3 h4 h5 h6 blockquote li dd td figcaption pre".split())
SUBJECTS = re.compile(r"(?:^|(?<=[\s_-]))(?:social|share|related|search|menu|alert|promo\w*|banner|replies)(?=$|[\s_-])", re.I)
#: Words in class, id or role that mark page furniture.
FURNITURE = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|sidebar|comments?|replies|disqus|cookies?|consent|notice"
    r"|newsletter|subscribe|related|share|social|menu|nav\w*|breadcrumbs?|footer|popup|modal|contentinfo|complementary"
    r"|search|alert)(?:$|[\s_-])",
    re.I,
)
#: A start tag of the first kind ends an open element of the second.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
SCOPES = {"ul": {"li"}, "ol": {"li"}, "dl": {"dt", "dd"}, "table": {"tr", "td", "th", "p"}}


class Node:
    __slots__ = ("tag", "parent", "parts", "outside", "chars", "tags", "link_chars", "link_tags", "density", "total")

    def __init__(self, tag: str, parent: Node | None, outside: bool):
        self.tag, self.parent, self.parts, self.outside = tag, parent, [], outside
        self.chars = self.tags = self.link_chars = self.link_tags = 0
        self.density = self.total = 0.0


class Tree(HTMLParser):
    """The page as nodes, in page order, with the end tags that authors leave out put in."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.top = self.at = Node("html", None, False)
        self.nodes = [self.top]
        self.open: Counter[str] = Counter()
        self.feed(html)
        self.close()
        self._keep_wrapping_forms()
        for node in self.nodes[1:]:
            node.outside = node.outside or node.parent.outside

    def _keep_wrapping_forms(self) -> None:
        """A form with most of the page's text wraps the page, as some frameworks do; it is no part of it."""
        sizes = dict.fromkeys(self.nodes, 0)
        for node in reversed(self.nodes):
            sizes[node] += sum(len(p.strip()) for p in node.parts if isinstance(p, str))
            if node.parent and (node.tag == "form" or not node.outside):
                sizes[node.parent] += sizes[node]
        for node in self.nodes:
            if node.tag == "form" and 2 * sizes[node] > sizes[self.top]:
                node.outside = False

    def _end(self, tags: set[str], stop: set[str]) -> None:
        if not any(self.open[tag] for tag in tags):
            return
        node, closed = self.at, []
        while node.parent and node.tag not in stop:
            closed.append(node.tag)
            if node.tag in tags:
                self.at = node.parent
                self.open.subtract(closed)
                return
            node = node.parent

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag not in HEAD and tag not in ("html", "head"):
            self._end({"head"}, set())
        if tag in ("html", "body"):
            return
        if tag not in INLINE:
            self._end({"p"}, {"article", "main", "section", "div", "li", "td", "table", "button"})
        if tag in ENDS:
            self._end(ENDS[tag], {t for t, inner in SCOPES.items() if tag in inner})
        labels = " ".join(v for k, v in attrs if k in ("class", "id", "role") and v)
        landmark = tag in ("article", "main")
        inside = self.open["article"] or self.open["main"]
        furniture = tag in ASIDE or tag == "header" and not inside
        if inside and tag in PROSE:
            labels = SUBJECTS.sub("", labels)
        node = Node(tag, self.at, furniture or not landmark and bool(FURNITURE.search(labels)))
        self.at.parts.append(node)
        self.nodes.append(node)
        if tag not in VOID:
            self.at = node
            self.open[tag] += 1

    def handle_startendtag(self, tag: str, attrs: list) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        self._end({tag}, set())

    def handle_data(self, data: str) -> None:
        self.at.parts.append(data)


def measure(nodes: list[Node]) -> None:
    """Densities and their sums over children, for all nodes outside page furniture."""
    for node in reversed(nodes):
        if node.outside:
            continue
        node.chars += sum(len(p.strip()) for p in node.parts if isinstance(p, str))
        if node.tag == "a":
            node.link_chars, node.link_tags = node.chars, node.tags + 1
        if up := node.parent:
            up.chars += node.chars
            up.tags += node.tags + 1
            up.link_chars += node.link_chars
            up.link_tags += node.link_tags
    page = nodes[0]
    link_share = page.link_chars / max(1, page.chars)
    for node in nodes:
        if node.outside or not node.chars:
            continue
        plain = max(1, node.chars - node.link_chars)
        base = math.log(node.chars / plain * node.link_chars + link_share * node.chars + math.e)
        adjusted = node.chars / max(1, node.link_chars) * max(1, node.tags) / max(1, node.link_tags)
        weight = math.log(max(adjusted, 1.0)) / math.log(base) if base > 1 else math.log(max(adjusted, 1.0))
        node.density = node.chars / max(1, node.tags) * weight
        if node.parent:
            node.parent.total += node.density


def article(nodes: list[Node]) -> list[Node]:
    """The roots of the article's parts, in page order.

    If the node of largest density sum is inside an article or main element, the outermost of
    these is the article. Else every block that is as dense as the threshold belongs to it,
    without lists of links, which are marked as outside.
    """
    top = nodes[0]
    inner = [n for n in nodes if not n.outside and n.tag not in INLINE]
    if not any(n.total for n in inner):
        marked = [n for n in inner if n.tag in ("article", "main") and n.chars]
        return [max(marked, key=lambda n: n.chars) if marked else top]
    path = [best := max(inner, key=lambda n: n.total)]
    while path[-1].parent:
        path.append(path[-1].parent)
    if landmarks := [n for n in path if n.tag in ("article", "main")]:
        return [landmarks[-1]]
    for n in inner:
        if n not in path and n.link_tags > 1 and 2 * n.link_chars > n.chars:
            n.outside = True
    if best is top:
        return [top]
    threshold = min(n.density for n in path)
    roots, covered = [], set()
    for n in nodes[1:]:
        if n.parent in covered:
            covered.add(n)
        elif not n.outside and n.tag not in INLINE and n.density >= threshold:
            roots.append(n)
            covered.add(n)
    return roots


def main_text(html: str | None) -> str:
    """The article of a page, one line per block; empty if the page has none."""
    nodes = Tree(html or "").nodes
    measure(nodes)
    blocks, line = [], []
    stack: list = article(nodes)[::-1]
    while stack:
        part = stack.pop()
        if isinstance(part, str):
            line.append(part)
        elif part is None or part.tag not in INLINE:
            blocks.append("".join(line))
            line = []
        elif part.tag == "br":
            line.append(" ")
        if isinstance(part, Node) and not part.outside:
            if part.tag not in INLINE:
                stack.append(None)
            stack.extend(reversed(part.parts))
    blocks.append("".join(line))
    return "\n".join(t for t in (" ".join(b.split()) for b in blocks) if t)


def with_main_text(pages: DataFrame) -> DataFrame:
    """``pages`` with text and n_chars, the article's length in code points.

    Null, empty and textless pages give an empty text. Columns of those names are replaced.
    """
    extract = F.pandas_udf(lambda pages: pages.map(main_text), "string")
    blank = F.coalesce(F.col("html"), F.lit(""))
    return pages.withColumn("text", extract(blank)).withColumn("n_chars", F.length("text").cast("long"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The article of every crawled page."""
    return with_main_text(read(spark, folder, "pages")).select("page_id", "url", "text", "n_chars")
