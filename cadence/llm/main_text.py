"""Main text of web pages by wrapper induction.

Pages of a host share a template.  Their element trees are aligned by simple tree matching (the
largest order-preserving match of equal elements) and merged into one tree of slots.  A slot whose
text stays the same from page to page belongs to the template; slots whose text varies hold
content.  Navigation and adverts vary as well, so slots also carry the roles that elements declare by
tag, class, id or role.  The wrapper of a host says which slots to keep, and each page is read
through it.  A page whose layout the wrapper does not cover is judged by its own tree.

Trees are merged within each part of the input first, then in groups, so the pages of a very
common host never meet in one task.

Defined results: null or empty html, and pages without main text, give an empty text; a null url is a
host of its own; repeated rows give equal texts; an empty table gives an empty table; other input columns,
whatever their names, are ignored.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache
from zlib import crc32

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.llm.dom import Node, parse
from cadence.llm.texts import read, settle

#: Elements that are never main text, and those that are not unless they lie inside it.
APART = frozenset(["aside", "dialog", "footer", "form", "fieldset", "head", "menu", "nav", "button", "select", "noscript",
                   "template", "svg", "object"])
APART_OUTSIDE = APART | {"header"}
#: Words in class, id or role that hint at something else than main text, wherever they stand in a name.
MARKS = frozenset([
    "ad", "ads", "advert", "adverts", "advertisement", "breadcrumb", "breadcrumbs", "comment", "comments", "cookie", "cookies",
    "disqus", "footer", "nav", "navbar", "navigation", "newsletter", "pagination", "popup", "promo", "sidebar", "sponsored",
    "subscribe"])
#: Words with other uses as well (``overflow-hidden``, ``search-engines``): they count only in names made of such hints
#: and of words for parts of a layout.
LOOSE_MARKS = frozenset([
    "alert", "banner", "consent", "copyright", "hidden", "login", "menu", "modal", "notice", "notices", "pager", "promoted",
    "recommended", "related", "search", "share", "sharing", "social", "sponsor", "toolbar", "widget"])
OUTSIDE_MARKS = frozenset(["header", "masthead"])
LAYOUT = frozenset([
    "area", "articles", "bar", "block", "bottom", "box", "button", "buttons", "container", "form", "icons", "inner", "item",
    "items", "left", "link", "links", "list", "main", "media", "outer", "page", "panel", "post", "posts", "right", "section",
    "site", "stories", "text", "top", "wrap", "wrapper"])
#: Elements that may hold the main text as a whole.
HOLDERS = frozenset(["#page", "html", "body", "div", "section", "center", "table", "tbody", "tr", "td"])
#: Equal neighbours from which such elements count as records.
RECORDS = 4
#: Inline elements that stand for themselves because they are never text of the sentence around them.
ALONE = frozenset(["button", "select", "noscript", "template", "svg", "object"])
#: Pages on which a text must be the same to count as template.
SAME_ON = 3
#: Share of a main text above which constant texts show that pages are copies of each other, not what their template is.
COPIES = 0.3
#: Total size of wrappers, in bytes, up to which every task gets all of them.
SMALL_TABLE = 32 << 20
GROUPS = 64


@lru_cache(100_000)
def hints(name: str, inside: bool) -> bool:
    """Whether a class, id or role hints at something else than main text."""
    words = set(name.split("-"))
    loose = LOOSE_MARKS if inside else LOOSE_MARKS | OUTSIDE_MARKS
    return not words.isdisjoint(MARKS) or (not words.isdisjoint(loose) and words <= loose | LAYOUT)


def stands_out(tag: str, marks: frozenset[str]) -> bool:
    return tag in ALONE or any(hints(m, True) for m in marks)


class Slot:
    """An element of a template: what was aligned there on how many pages.

    ``same`` has the checksum and length of each text that all these pages have there.
    """

    __slots__ = ("label", "pages", "same", "chars", "links", "children", "keep", "nodes")

    def __init__(self, label: str, pages: int, same: dict[int, int], chars: int, links: int, children: list[Slot]):
        self.label, self.pages, self.same, self.chars, self.links = label, pages, same, chars, links
        self.children, self.keep = children, False
        self.nodes: list[Node] = []

    def template(self) -> dict[int, int]:
        """The texts that belong to the template."""
        return self.same if self.pages >= SAME_ON else {}

    def varying(self) -> int:
        """Characters of all pages' texts here that are not the template's."""
        return self.chars - self.pages * sum(self.template().values())

    def dump(self) -> list:
        return [self.label, self.pages, [*self.same.items()], self.chars, self.links, int(self.keep), [c.dump() for c in self.children]]

    @classmethod
    def load(cls, data: list) -> Slot:
        slot = cls(data[0], data[1], dict(data[2]), data[3], data[4], [cls.load(c) for c in data[6]])
        slot.keep = bool(data[5])
        return slot


def own_text(node: Node) -> str:
    return " ".join("".join(x for x in node.items if isinstance(x, str)).split())


def checksum(text: str) -> int:
    return crc32(text.encode("utf-8", "replace"))


def label_of(node: Node) -> str:
    return " ".join([node.tag, *sorted(node.marks)])


def outline(page: Node) -> Slot:
    """The slots of one page; neighbours of the same form, such as paragraphs, share one.

    Pages that declare their main text by an element are aligned apart from those that don't.
    """
    def shape(node: Node) -> tuple:
        inner = []
        for item in node.items:
            if not isinstance(item, str):
                s = shape(item)
                if inner and inner[-1][0] == s[0]:
                    inner[-1][1].append(s)
                else:
                    inner.append((s[0], [s]))
        # A few equal divisions are parts of the layout; many are records of a list.
        inner = [part for k, same in inner for part in (
            [(k, [s]) for s in same] if len(same) < RECORDS and same[0][1].tag in HOLDERS else [(k, same)])]
        return f"{label_of(node)}({','.join(k for k, _ in inner)})", node, inner

    def build(alike: list[tuple]) -> Slot:
        nodes = [node for _, node, _ in alike]
        texts = [text for n in nodes if (text := own_text(n))]
        slot = Slot(label_of(nodes[0]), 1, {checksum(t): len(t) for t in texts}, sum(map(len, texts)), sum(n.link_chars for n in nodes),
                    [build([x for _, _, inner in alike for x in inner[k][1]]) for k in range(len(alike[0][2]))])
        slot.nodes = nodes
        return slot

    found = build([shape(page)])
    found.label = " ".join([found.label, *(tag for tag in ("article", "main") if declared(found, tag))][:2])
    return Slot("#host", 1, {}, 0, 0, [found])


def align(a: list[Slot], b: list[Slot]) -> tuple[int, list[tuple[int, int]]]:
    """Simple tree matching of two lists of siblings: matched elements, and the matched pairs of siblings."""
    if len(a) == len(b) == 1:
        return (1 + align(a[0].children, b[0].children)[0], [(0, 0)]) if a[0].label == b[0].label else (0, [])
    if not a or not b:
        return 0, []
    score = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
    pair = [[0] * len(b) for _ in a]
    for i, x in enumerate(a):
        for j, y in enumerate(b):
            if x.label == y.label:
                pair[i][j] = 1 + align(x.children, y.children)[0]
            score[i + 1][j + 1] = max(score[i][j + 1], score[i + 1][j], score[i][j] + pair[i][j])
    i, j, matched = len(a), len(b), []
    while i and j:
        if pair[i - 1][j - 1] and score[i][j] == score[i - 1][j - 1] + pair[i - 1][j - 1]:
            i, j = i - 1, j - 1
            matched.append((i, j))
        elif score[i][j] == score[i - 1][j]:
            i -= 1
        else:
            j -= 1
    return score[-1][-1], matched[::-1]


def merge(base: Slot, other: Slot) -> Slot:
    """Put the slots of ``other`` into ``base``, aligned where they match."""
    base.pages += other.pages
    base.chars += other.chars
    base.links += other.links
    base.same = {k: n for k, n in base.same.items() if k in other.same}
    partner = {j: i for i, j in align(base.children, other.children)[1]}
    children, at = [], 0
    for j, child in enumerate(other.children):
        if j in partner:
            children += base.children[at:partner[j]]
            at = partner[j] + 1
            children.append(merge(base.children[at - 1], child))
        else:
            child.nodes = []
            children.append(child)
    base.children = children + base.children[at:]
    return base


def apart(slot: Slot, inside: bool, by_name: bool = True) -> bool:
    tag, *marks = slot.label.split(" ")
    if tag in ("#page", "html", "body", "main"):  # their classes tell of the page's layout, not of a role
        return False
    return tag in (APART if inside else APART_OUTSIDE) or (by_name and any(hints(m, inside) for m in marks))


def declared(slot: Slot, tag: str, by_name: bool = True) -> list[Slot]:
    """The outermost ``tag`` elements that may hold main text."""
    if slot.label.split(" ")[0] == tag:
        return [slot]
    return [x for c in slot.children if not apart(c, False, by_name) for x in declared(c, tag, by_name)]


def choose(template: Slot, by_name: bool = True) -> Slot:
    """Set ``keep`` on the slots that hold main text; with ``by_name`` false, class, id and role count for nothing."""
    def weight(slot: Slot) -> int:
        return slot.varying() + sum(weight(c) for c in slot.children if not apart(c, False, by_name))

    def mark(slot: Slot, sure: bool) -> tuple[int, int]:
        """Characters of main text in ``slot``, and those of them that are constant."""
        slot.keep = sure or not slot.links > 0.6 * slot.chars > 0
        total, constant = (slot.chars, slot.chars - slot.varying()) if slot.keep else (0, 0)
        for c in slot.children:
            if not apart(c, True, by_name):
                more = mark(c, sure)
                total, constant = total + more[0], constant + more[1]
        return total, constant

    def forget(slot: Slot) -> None:
        slot.same = {}
        for c in slot.children:
            forget(c)

    def trim(slot: Slot) -> None:
        slot.same = slot.template() if slot.keep else {}
        for c in slot.children:
            trim(c)

    for root in template.children:
        roots = declared(root, "article", by_name) or declared(root, "main", by_name)
        for holder in roots:
            total, constant = mark(holder, True)
            if constant > COPIES * total:
                forget(holder)
        if roots:
            continue
        while heavy := [c for c in root.children if c.label.split(" ")[0] in HOLDERS and not apart(c, False, by_name)
                        and weight(c) > 0.7 * weight(root)]:
            root = heavy[0]
        mark(root, False)
    trim(template)
    return template


def blocks(outlined: Slot, wrapper: Slot) -> list[str]:
    """The texts of the blocks that the wrapper keeps, in page order."""
    kept: set[int] = set()

    def follow(slot: Slot, to: Slot | None, keep: bool) -> None:
        keep = to.keep if to else keep and not apart(slot, True)
        if keep:
            constant = to.template() if to else {}
            kept.update(id(n) for n in slot.nodes if not constant or checksum(own_text(n)) not in constant)
        partner = dict(align(slot.children, to.children)[1]) if to else {}
        for i, child in enumerate(slot.children):
            follow(child, to.children[partner[i]] if i in partner else None, keep)

    follow(outlined, wrapper, False)
    out: list[list[str]] = [[]]

    def say(node: Node) -> None:
        keep = id(node) in kept
        for item in node.items:
            if isinstance(item, str):
                if keep:
                    out[-1].append(item)
            elif item.inline:
                say(item)
            else:
                out.append([])
                say(item)
                out.append([])

    say(outlined.children[0].nodes[0])
    return [text for text in (" ".join("".join(x).split()) for x in out) if text]


def main_text(html: str, wrapper: Slot | None = None) -> str:
    """The main text of one page, one block a line."""
    tree = parse(html, stands_out)
    page = outline(tree)
    found = blocks(page, wrapper) if wrapper else []
    return "\n".join(found or blocks(page, choose(outline(tree))) or blocks(page, choose(outline(tree), by_name=False)))


def host(url: Column) -> Column:
    return F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"^[A-Za-z][\w+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1))


def induce(pages: DataFrame) -> DataFrame:
    """The wrapper of each host of ``pages`` (host, html) as JSON."""
    def combine(templates: Iterator[str]) -> Slot:
        merged = Slot.load(json.loads(next(templates)))
        for t in templates:
            merge(merged, Slot.load(json.loads(t)))
        return merged

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, Slot] = {}
        for batch in batches:
            for name, html in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                page = outline(parse(html.as_py() or "", stands_out))
                known[name] = merge(known[name], page) if name in known else page
                known[name].nodes = []
        yield pa.RecordBatch.from_arrays(
            [pa.array(known, pa.string()), pa.array([json.dumps(t.dump()) for t in known.values()], pa.string())], names=["host", "template"])

    def join_parts(rows: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"host": rows.host[:1], "template": json.dumps(combine(iter(rows.template)).dump())})

    def finish(rows: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"host": rows.host[:1], "template": json.dumps(choose(combine(iter(rows.template))).dump())})

    schema = "host string, template string"
    learned = pages.mapInArrow(learn, schema).withColumn("part", F.pmod(F.xxhash64("template"), F.lit(GROUPS)))
    return (learned.groupBy("host", "part").applyInPandas(join_parts, schema).groupBy("host").applyInPandas(finish, schema))


def extract(pages: DataFrame, page_id: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """page_id, url and the main ``text`` of every page."""
    pages = pages.select(pages[page_id].alias("page_id"), pages[url].alias("url"), host(pages[url]).alias("host"),
                         pages[html].cast("string").alias("html"))
    wrappers = settle(induce(pages.select("host", "html")))
    size = wrappers.agg(F.sum(F.octet_length("template"))).first()[0] or 0
    wrapped = pages.join(F.broadcast(wrappers) if size <= SMALL_TABLE else wrappers, "host", "left")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, wrapper = None, None
        for batch in batches:
            texts = []
            for template, html in zip(batch.column(2), batch.column(3), strict=True):
                template = template.as_py()
                if template != name:
                    name, wrapper = template, Slot.load(json.loads(template)) if template else None
                texts.append(main_text(html.as_py() or "", wrapper))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string())],
                                             names=["page_id", "url", "text"])

    kind = pages.schema["page_id"].dataType.simpleString()
    return wrapped.select("page_id", "url", "template", "html").mapInArrow(run, f"page_id {kind}, url string, text string")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page and its length."""
    texts = extract(read(spark, data_dir, "pages", "page_id", "url", "html"))
    return texts.withColumn("n_chars", F.char_length("text").cast("long"))
