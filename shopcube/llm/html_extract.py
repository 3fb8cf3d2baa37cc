"""Main text of web pages by wrapper induction.

Pages of one host come from a few templates.  Their DOM trees are aligned by
simple tree matching (the largest order-preserving match of equal nodes) into
one tree per host, whose nodes record how their text varies.  Text that hardly
varies is template, as are links and regions marked as menus, adverts and the
like; what varies is content.
"""

from __future__ import annotations

import hashlib
import html
import json
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopcube.llm.tables import cut, in_small_batches, read_table, small

# Elements that don't interrupt a line of text.
INLINE = set("""a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s samp
small span strike strong sub sup time tt u var wbr""".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
# Elements whose text is never part of an article.
ASIDE = set("""aside button datalist dialog fieldset footer form head iframe menu nav noscript object option script
select style svg template textarea title""".split())
ARTICLE = {"article", "main"}
# Words in class, id or role that mark a region beside the article.
MARKS = set("""ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent
contentinfo cookie cookies copyright dialog disclaimer disqus footer form gdpr header login masthead menu modal nav
navbar navigation newsletter notice notices pager pagination popup promo promoted promotion recommended related replies
reply respond search share sharing sidebar signup social sponsor sponsored subscribe toolbar topbar widget
adsbygoogle commentlist""".split())
#: Those of them that mark what readers wrote, which may be longer than the article.
READERS = set("comment comments commentlist disqus replies reply respond".split())
#: Text that this share of a host's pages has alike, on PAGES of them at least, is template.
ALIKE, PAGES = 0.8, 3
#: Outside an article element, a node is a menu if this share of its text is links.
LINKED = 0.6
#: Host templates (about 1 KB each) that may be copied to every executor.
HOSTS = 20_000
#: Templates that a task keeps before it hands them on.
KEPT = 2000
#: A template forgets nodes that fewer of its pages have, whenever it has grown by PAGES_BETWEEN pages.
RARE, PAGES_BETWEEN = 0.02, 200

_token = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|textarea|title|noscript|svg|iframe)\b[^>]*+>.*?(?:</\1\s*>|\Z)|<[!?][^>]*+>?"
    r"""|<(/?)([a-z][^\s/>]*+)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)[^>]*+>?""", re.S | re.I)
_named = re.compile(r"""\b(class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
_word = re.compile("[A-Z]?[a-z]+|[A-Z]+")
#: Parts of class names that count pages or posts rather than name a kind of element.
_number = re.compile(r"\d\d+|(?<![a-z0-9])(?=[a-z0-9]*\d)[a-z0-9]{3,}(?![a-z0-9])", re.I)
#: Class names that tell a state of the page, not what the element is.
_state = re.compile(r"(?<![\w-])(?:has|is|no|with)-[\w-]+|[\w-]+-(?:open|closed|enabled|disabled)(?![\w-])", re.I)
_comment = re.compile(r"(?:^|\s)comment[-_]?\d*(?:\s|$)", re.I)


class Node:
    """An element of a page, or of a host's template."""

    __slots__ = ("label", "children", "text", "links", "pages", "alike", "first", "aside", "marks", "article")

    def __init__(self, label: str):
        self.label, self.children = label, []
        self.text = self.links = self.pages = self.alike = self.first = 0
        self.aside = self.article = False
        self.marks: set[str] = set()

    def pack(self) -> list:
        return [self.label, self.text, self.links, self.pages, self.alike, self.first, self.article, [c.pack() for c in self.children]]

    @classmethod
    def unpack(cls, packed: list) -> Node:
        node = cls(packed[0])
        _, node.text, node.links, node.pages, node.alike, node.first, node.article, children = packed
        node.children = [cls.unpack(c) for c in children]
        return node


def parse(source: str) -> tuple[Node, list[tuple[Node, str, int]]]:
    """The page's tree, and its runs of text in page order: the element each
    belongs to, the text and how much of it is links."""
    root = Node("#")
    stack, runs, parts, at, linked, link = [root], [], [], 0, 0, False

    def end_run() -> None:
        nonlocal parts, linked
        if parts and (text := " ".join(html.unescape("".join(parts)).split())):
            runs.append((stack[-1], text, min(linked, len(text))))
        parts, linked = [], 0

    def add(text: str) -> None:
        nonlocal linked
        parts.append(text)
        linked += len(text) if link else 0

    for m in _token.finditer(source):
        if m.start() > at:
            add(source[at:m.start()])
        at = m.end()
        if not m[3]:
            continue
        tag = m[3].lower()
        if tag in INLINE:
            link = not m[2] if tag == "a" else link
            continue
        end_run()
        if tag in VOID:
            continue
        # an item closes the one before it, and any block closes a paragraph
        open_ = [n.label.partition(".")[0] for n in stack]
        closes = tag if m[2] or tag in ("li", "tr", "td", "th", "dt", "dd", "p") else "p"
        if closes in open_[1:]:
            place = len(open_) - 1 - open_[::-1].index(closes)
            if m[2] or not {"ul", "ol", "table", "dl", "article", "div", "section"} & set(open_[place + 1:]):
                del stack[place:]
        if not m[2]:
            named = [(kind.lower(), value.strip("\"'")) for kind, value in _named.findall(m[4])]
            # an id names one element of one page, so it says nothing about the template
            classes = _number.sub("#", " ".join(value for kind, value in named if kind != "id"))
            names = " ".join(value for _, value in named)
            node = Node(f"{tag}.{classes}" if classes else tag)
            node.article = stack[-1].article or tag in ARTICLE
            node.aside = tag in ASIDE or tag == "header" and not node.article
            if not re.fullmatch("h[1-6]|body|html|article|main", tag):
                node.marks = MARKS.intersection(w.lower() for w in _word.findall(_state.sub(" ", names)))
            elif tag == "article" and _comment.search(names):
                node.marks = {"comment"}
            stack[-1].children.append(node)
            stack.append(node)
    if at < len(source):
        add(source[at:])
    end_run()
    _set_aside(root, runs)
    return root, runs


def _set_aside(root: Node, runs: list[tuple[Node, str, int]]) -> None:
    """Set ``aside`` for everything in a region beside the article.

    Marks count only on elements that do not hold the main text: an article or, on
    pages without one, over half of the text outside elements that are never content."""
    length: dict[int, int] = {}
    for node, text, _ in runs:
        length[id(node)] = length.get(id(node), 0) + len(text)
    nodes = [root]
    for node in nodes:
        for child in node.children:
            child.aside |= node.aside
            if node.marks & READERS:
                child.marks |= {"comment"}
        nodes.extend(node.children)
    texts, articles = {}, {}
    for node in reversed(nodes):
        own = not node.aside and not node.marks and node.label.partition(".")[0] in ARTICLE
        articles[id(node)] = own or any(articles[id(c)] for c in node.children)
        texts[id(node)] = 0 if node.aside else length.get(id(node), 0) + sum(texts[id(c)] for c in node.children)
    for node in nodes:
        holds = articles[id(node)] if articles[id(root)] else not node.marks & READERS and texts[id(node)] * 2 > texts[id(root)]
        node.aside |= bool(node.marks) and not holds
        for child in node.children:
            child.aside |= node.aside


def match(one: list[Node], other: list[Node]) -> tuple[int, list[tuple[int, int]]]:
    """Simple tree matching of two lists of siblings: the number of nodes in the
    largest match that keeps their order, and the matched siblings."""
    if [a.label for a in one] == [b.label for b in other]:
        return len(one), [(i, i) for i in range(len(one))]
    best = [[0] * (len(other) + 1) for _ in range(len(one) + 1)]
    own = {(i, j): 1 + match(a.children, b.children)[0] for i, a in enumerate(one) for j, b in enumerate(other) if a.label == b.label}
    for i in range(len(one)):
        for j in range(len(other)):
            best[i + 1][j + 1] = max(best[i][j + 1], best[i + 1][j], best[i][j] + own.get((i, j), 0))
    pairs, i, j = [], len(one), len(other)
    while i and j:
        if best[i][j] == best[i - 1][j]:
            i -= 1
        elif best[i][j] == best[i][j - 1]:
            j -= 1
        else:
            i, j = i - 1, j - 1
            pairs.append((i, j))
    return best[-1][-1], pairs[::-1]


def merge(one: Node, other: Node) -> None:
    """Add the pages of ``other`` to ``one``.  The most common text keeps its
    lead over all others, so its share is never overrated."""
    one.text, one.links, one.pages = one.text + other.text, one.links + other.links, one.pages + other.pages
    one.article |= other.article
    if one.first == other.first:
        one.alike += other.alike
    else:
        one.first = one.first if one.alike >= other.alike else other.first
        one.alike = abs(one.alike - other.alike)
    children, a, b = [], 0, 0
    for i, j in match(one.children, other.children)[1]:
        merge(one.children[i], other.children[j])
        children += one.children[a:i] + other.children[b:j] + [one.children[i]]
        a, b = i + 1, j + 1
    one.children = children + one.children[a:] + other.children[b:]


def add_pages(template: Node, other: Node) -> None:
    """Merge ``other`` into a host's template and keep its size in bounds: what few
    pages have cannot be template text."""
    before = template.pages
    merge(template, other)
    if before // PAGES_BETWEEN < template.pages // PAGES_BETWEEN:
        nodes = [template]
        for node in nodes:
            node.children = [c for c in node.children if c.pages >= RARE * template.pages]
            nodes.extend(node.children)


def outline(root: Node, runs: list[tuple[Node, str, int]]) -> tuple[Node, dict[int, Node]]:
    """The page as a template of its own, without regions beside the article;
    siblings that repeat count as one.  Also where each of its elements went."""
    own: dict[int, list] = {}
    for node, text, links in runs:
        own.setdefault(id(node), []).append((text, links))
    went: dict[int, Node] = {}

    def fold(nodes: list[Node]) -> Node:
        slot = Node(nodes[0].label)
        texts = [t for n in nodes for t in own.get(id(n), ())]
        slot.text, slot.links, slot.pages = sum(len(t) for t, _ in texts), sum(n for _, n in texts), 1
        slot.article = nodes[0].article
        slot.first, slot.alike = hash_text("\n".join(t for t, _ in texts)), 1
        groups: list[list[Node]] = []
        for child in (c for n in nodes for c in n.children if not c.aside):
            if groups and groups[-1][0].label == child.label:
                groups[-1].append(child)
            else:
                groups.append([child])
        slot.children = [fold(g) for g in groups]
        went.update((id(n), slot) for n in nodes)
        return slot

    return fold([root]), went


def hash_text(text: str) -> int:
    return int.from_bytes(hashlib.blake2b(text.encode(), digest_size=6).digest())


def template_text(template: Node | None) -> set[int]:
    """The nodes of a host's template whose text is not content, by identity."""
    found: set[int] = set()
    nodes = [template] if template else []
    for node in nodes:
        nodes.extend(node.children)

    def alike(node: Node) -> bool:
        # a page without the node counts as one with another text, or a few copies of an article would pass for template
        return node.alike - (template.pages - node.pages) >= ALIKE * template.pages

    # where even the largest text is always the same, the pages are copies and tell nothing
    varied = bool(nodes) and not alike(max(nodes, key=lambda n: n.text))
    for node in nodes:
        if node.text and (varied and node.pages >= PAGES and alike(node) or node.links > LINKED * node.text and not node.article):
            found.add(id(node))
    return found


def extract(source: str | None, template: Node | None, fixed: set[int]) -> str:
    """The page's main text, given its host's template and template_text()."""
    root, runs = parse(source or "")
    page, went = outline(root, runs)
    dropped: set[int] = set()

    def align(slots: list[Node], nodes: list[Node]) -> None:
        for i, j in match(slots, nodes)[1]:
            if id(slots[i]) in fixed:
                dropped.add(id(nodes[j]))
            align(slots[i].children, nodes[j].children)

    align([template] if template else [], [page])
    kept = [(node, text) for node, text, _ in runs if not node.aside and id(went.get(id(node))) not in dropped]
    in_article = [text for node, text in kept if node.article]
    return " ".join(in_article or [text for _, text in kept])


def _learn(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Templates of the pages that this task reads, one for each host."""
    templates: dict[str, Node] = {}
    hand_on = lambda: pd.DataFrame({"host": list(templates), "template": [json.dumps(t.pack()) for t in templates.values()]})
    for batch in batches:
        for host, source in zip(batch["host"], batch["html"]):
            page, _ = outline(*parse(source))
            if host in templates:
                add_pages(templates[host], page)
            else:
                templates[host] = page
            if len(templates) > KEPT:
                yield hand_on()
                templates.clear()
    if templates:
        yield hand_on()


def _merge_templates(rows: pd.DataFrame) -> pd.DataFrame:
    first, *others = (Node.unpack(json.loads(t)) for t in sorted(rows["template"]))
    for other in others:
        add_pages(first, other)
    return pd.DataFrame({"host": [rows["host"].iloc[0]], "template": [json.dumps(first.pack())]})


_TEMPLATE = "host string, template string"


def host_of(url: Column) -> Column:
    return F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"^[a-zA-Z][\w+.-]*://(?:[^/?#@]*@)?([^/:?#]+)", 1))


def learn_templates(pages: DataFrame) -> DataFrame:
    """One template for each host of ``pages`` (host, html): tasks merge what
    they read, and a busy host's templates meet in two steps."""
    partial = pages.where("html is not null and host <> ''").mapInPandas(_learn, _TEMPLATE)
    partial = partial.groupBy("host", F.pmod(F.xxhash64("template"), F.lit(64))).applyInPandas(lambda _, rows: _merge_templates(rows), _TEMPLATE)
    return partial.groupBy("host").applyInPandas(_merge_templates, _TEMPLATE)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """page_id, url and ``text``, the article of every page.

    Character references are decoded and white space becomes single spaces,
    also between blocks.  Null and empty pages give an empty text.  Pages
    without a host, or alone on theirs, are judged by their own markup.
    """
    pages = pages.select("page_id", "url", "html").withColumn("host", host_of(F.col("url")))
    in_small_batches(pages)
    templates = small(cut(learn_templates(pages.select("host", "html"))), HOSTS)

    @F.pandas_udf(T.StringType())
    def main_text(sources: pd.Series, packed: pd.Series) -> pd.Series:
        known: dict[str | None, tuple[Node | None, set[int]]] = {}
        out = []
        for source, template in zip(sources, packed):
            if template not in known:
                node = Node.unpack(json.loads(template)) if template else None
                known[template] = node, template_text(node)
            out.append(extract(source, *known[template]))
        return pd.Series(out, dtype=object)

    return pages.join(templates, "host", "left").select("page_id", "url", main_text("html", "template").alias("text"))


def extract_main_text_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return extract_main_text(read_table(spark, tables_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))
