"""Near-duplicate documents by a chosen-path similarity join.

Documents are sets of five-word shingles, linked when their sets are alike enough, and
grouped by reachability over links.  Documents with equal sets form a class and go on as one.

Several independent trees branch the classes.  Documents with the same smallest shingle under a tree's first
hash function form a node.  In a node that is too large, all documents are compared with a few of them, and then
it branches by the smallest shingle under the next function, down to ``DEPTH`` levels.  Two sets of likeness s stay together with probability s per level, so the number of trees
sets the recall: with 16 trees a pair at 0.75 meets with probability 1 - 0.25 ** 16 in small nodes, and with
1 - (1 - 0.75 ** 3) ** 16 = 0.9998 where all its nodes branch to the last level.

Within small nodes all documents are compared by short sketches (the lowest byte of each smallest shingle).  Only
documents with a likely partner go on, so full sets move for these alone.  Each of them is first compared with the
smallest id around it, which joins most of a group at little cost.  Then all pairs of a node that are still in
different components are compared.  What is too large for one task is dealt into blocks: first each block is compared
in itself, then what is still apart from the node's largest component is compared with all other blocks.  Every link
is confirmed on the full sets.  A linked pair looks unlikely by its sketches once in 100,000 times.

Defined results: a null or blank text has an empty set and is linked with nothing; repeated rows
are in one component; rows with the same id count as one document; a row without an id takes the
component of its class, or null; an empty table gives an empty table; other input columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.llm.hashes import constants, mixed, parts, shingle_hashes, text_bytes
from cadence.llm.texts import read, settle

TREES, DEPTH = 16, 3
#: Documents of a node that does not branch, and documents and shingles whose full sets are compared in one task.
SMALL, LIGHT = 3000, 2_000_000
#: Ids that are sent to every task, 16 bytes each; more are joined by a shuffle.
SENT_IDS = 2_000_000
#: Documents of a node that branches with which all others in it are compared.
HUBS = 4
#: Share of equal minwise shingles below which a pair is not worth a full comparison.
SKETCH_SHARE = 0.45


def shingle_sets(texts: pa.Array) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    hashes, bounds = shingle_hashes(texts)
    return [np.unique(hashes[a:b]) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]


def signatures(docs: DataFrame, functions: int = TREES * DEPTH) -> DataFrame:
    """doc_id, n_shingles, set_hash, the smallest shingle under each hash function (its top 32 bits) and a sketch of their lowest bytes."""
    factors = constants(functions, 5)
    kind = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in parts(batches, 1):
            sets = shingle_sets(batch.column(1))
            sizes = np.array([len(s) for s in sets], np.int64)
            some = np.flatnonzero(sizes)
            starts = np.r_[0, np.cumsum(sizes[some])][:-1]
            whole = np.concatenate([*sets, np.zeros(0, np.uint64)])
            keys = np.zeros(len(sets), np.uint64)
            least = np.zeros((len(sets), functions), np.int32)
            if len(some):
                keys[some] = np.add.reduceat(mixed(whole), starts)
                for f, factor in enumerate(factors):
                    top = np.minimum.reduceat(whole * factor, starts) >> np.uint64(32)
                    least[some, f] = top.astype(np.uint32).view(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes), pa.array(mixed(keys + sizes.astype(np.uint64)).view(np.int64)),
                 pa.ListArray.from_arrays(pa.array(np.arange(0, least.size + 1, functions, dtype=np.int32)), pa.array(least.ravel())),
                 pa.array([row.tobytes() for row in least.astype(np.uint8)], pa.binary())],
                names=["doc_id", "n_shingles", "set_hash", "least", "sketch"])

    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, n_shingles long, set_hash long, least array<int>, sketch binary")


def sent(df: DataFrame) -> DataFrame:
    """A settled table for a join: sent to every task while it is small enough for that, else left to a shuffle."""
    return F.broadcast(df) if df.count() <= SENT_IDS else df


def branch(classes: DataFrame, trees: int = TREES, depth: int = DEPTH, small: int = SMALL) -> tuple[DataFrame, DataFrame]:
    """The leaves of all trees, and pairs (a, b) of a few documents of each node that branched with all others in it.

    A leaf's documents (node, doc_id, n, sketch, large) are ``small`` in number, or else ``large`` and on the last level.
    """
    at = F.col("tree") * depth
    paths = [F.xxhash64("tree", *[F.get("least", at + i) for i in range(level + 1)]) for level in range(depth)]
    rows = classes.withColumn("tree", F.explode(F.sequence(F.lit(0), F.lit(trees - 1))))
    nodes = rows.select("doc_id", F.explode(F.array(*paths)).alias("node"))
    large = settle(nodes.groupBy("node").count().where(F.col("count") > small).select("node"))
    few = sent(large)
    crowded = settle(nodes.join(few, "node"))
    hubs = crowded.groupBy("node").agg(F.array_distinct(F.array(*[F.min_by("doc_id", F.xxhash64("doc_id", F.lit(i))) for i in range(HUBS)])).alias("hubs"))
    pairs = crowded.join(sent(settle(hubs)), "node").select("doc_id", F.explode("hubs").alias("hub")).where("doc_id != hub").select(
        F.least("doc_id", "hub").alias("a"), F.greatest("doc_id", "hub").alias("b"))
    rows = rows.select("doc_id", "n", "sketch", *[p.alias(f"path_{i}") for i, p in enumerate(paths)])
    for i in range(depth):
        rows = rows.join(few.select(F.col("node").alias(f"path_{i}"), F.lit(True).alias(f"large_{i}")), f"path_{i}", "left")
    node = F.coalesce(*[F.when(F.col(f"large_{i}").isNull(), F.col(f"path_{i}")) for i in range(depth - 1)], F.col(f"path_{depth - 1}"))
    crowd = F.forall(F.array(*[F.col(f"large_{i}") for i in range(depth)]), lambda x: x.isNotNull())
    return rows.select(node.alias("node"), "doc_id", "n", "sketch", crowd.alias("large")), pairs


def likely(leaves: DataFrame, percent: int) -> DataFrame:
    """The documents (node, doc_id, n) whose sketch is like that of another one in their node, and all of large leaves."""

    def search(table: pa.Table) -> pa.Table:
        node, n = (table[c].to_numpy() for c in ("node", "n"))
        sketch = text_bytes(table["sketch"].combine_chunks())[0].reshape(len(node), -1)
        large = table["large"].to_numpy()
        found, at, apart = large.copy(), np.arange(len(node)), 0
        while len(at):  # each document with the one that lies 1, 2, 3, ... places after it
            apart += 1
            at = at[at + apart < len(node)]
            at = at[(node[at] == node[at + apart]) & ~large[at]]
            near = at[~(found[at] & found[at + apart])]
            alike = (sketch[near] == sketch[near + apart]).sum(axis=1) >= SKETCH_SHARE * sketch.shape[1]
            x, y = n[near], n[near + apart]
            near = near[alike & (100 * np.minimum(x, y) >= percent * np.maximum(x, y))]
            found[near] = found[near + apart] = True
        return table.select(["node", "doc_id", "n"]).filter(pa.array(found))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in chain(batches, [None]):
            table = pa.concat_tables([t for t in (held, batch and pa.Table.from_batches([batch])) if t is not None and t.num_rows] or [none])
            cut = table.num_rows
            if batch is not None and cut:  # the last node may go on in the next batch
                node = table["node"].to_numpy()
                cut = cut if table["large"][-1].as_py() else int(np.searchsorted(node, node[-1]))
            held = table.slice(cut)
            if cut:
                yield from search(table.slice(0, cut)).to_batches()

    kind = leaves.schema["doc_id"].dataType.simpleString()
    none = pa.table({"node": pa.array([], pa.int64())})
    # Large leaves need no search, so their documents are spread over all tasks.
    spread = F.when(F.col("large"), F.xxhash64("doc_id")).otherwise(F.col("node"))
    ordered = leaves.select("node", "doc_id", "n", "sketch", "large").repartition(spread).sortWithinPartitions("node")
    return ordered.mapInArrow(run, f"node long, doc_id {kind}, n long")


def blocks(count: Column, weight: Column, small: int, light: int) -> Column:
    """How many blocks so many documents and shingles need."""
    return F.ceil(F.greatest(count / small, weight / light)).cast("int")


def deal(placed: DataFrame, small: int) -> DataFrame:
    """``placed`` (node, doc_id, n, component) in pairs of blocks (one, other) that bring together all documents
    of a node that are in different components.

    Only documents outside the largest component of a node have to meet all others, so their blocks come first
    and are paired with every block from their own on.
    """
    half, light = max(1, small // 2), LIGHT // 2
    kinds = placed.groupBy("node", "component").agg(F.count("*").alias("c"), F.sum("n").alias("w"))
    nodes = kinds.groupBy("node").agg(F.max(F.struct("c", "component", "w")).alias("main"), F.sum("c").alias("c"), F.sum("w").alias("w"))
    nodes = nodes.where("c > main.c").select(
        "node", F.col("main.component").alias("main"), blocks(F.col("main.c"), F.col("main.w"), half, light).alias("mains"),
        blocks(F.col("c") - F.col("main.c"), F.col("w") - F.col("main.w"), half, light).alias("others"))
    at = F.xxhash64("doc_id", "node")
    rows = placed.join(nodes, "node").withColumn("block", F.when(
        F.col("component") == F.col("main"), F.col("others") + F.pmod(at, "mains")).otherwise(F.pmod(at, "others")).cast("int"))
    pairs = F.transform(F.sequence(F.lit(0), F.least("block", F.col("others") - 1)), lambda i: F.struct(i.alias("one"), F.col("block").alias("other")))
    later = F.when(F.col("block") < F.least(F.col("others"), F.col("others") + F.col("mains") - 1), F.transform(
        F.sequence(F.col("block") + 1, F.col("others") + F.col("mains") - 1), lambda j: F.struct(F.col("block").alias("one"), j.alias("other"))))
    rows = rows.withColumn("pair", F.explode(F.concat(pairs, F.coalesce(later, F.array().cast("array<struct<one:int,other:int>>")))))
    return rows.select("node", "pair.one", "pair.other", "block", "doc_id", "component")


def compare_all(percent: int):
    """Compare all documents of two blocks, or of one, that are in different components; returns the links that join some."""

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        # The largest component comes first, as its documents need not meet each other.
        rows = rows.iloc[np.argsort(-rows.groupby("component").component.transform("size").to_numpy(), kind="stable")]
        sets = [np.frombuffer(s, np.uint64) for s in rows.shingles]
        sizes = np.array([len(s) for s in sets])
        _, shingle = np.unique(np.concatenate(sets), return_inverse=True)
        having = np.repeat(np.arange(len(sets)), sizes)[np.argsort(shingle, kind="stable")]
        counts = np.bincount(shingle)
        firsts = np.cumsum(counts) - counts
        _, part = np.unique(rows.component.to_numpy(), return_inverse=True)
        ends, block = np.cumsum(sizes), rows.block.to_numpy()
        single = (block == block[0]).all()
        ids, links = rows.doc_id.to_numpy(), []
        for i in range(1, len(sets)):
            apart = (part[:i] != part[i]) & (100 * np.minimum(sizes[:i], sizes[i]) >= percent * np.maximum(sizes[:i], sizes[i]))
            if not single:
                apart &= block[:i] != block[i]
            if not apart.any():
                continue
            own = shingle[ends[i] - sizes[i]:ends[i]]
            n = counts[own]
            common = np.bincount(having[np.arange(n.sum()) + np.repeat(firsts[own] - np.cumsum(n) + n, n)], minlength=len(sets))[:i]
            for j in np.flatnonzero(apart & (100 * common >= percent * (sizes[i] + sizes[:i] - common))):
                if part[i] != part[j]:
                    links.append((min(ids[i], ids[j]), max(ids[i], ids[j])))
                    part[part == part[i]] = part[j]
        return pd.DataFrame(links, columns=["a", "b"])

    return run


def of(df: DataFrame, side: str) -> DataFrame:
    """``df`` with doc_id named ``side`` and that name behind all others."""
    return df.select(*[F.col(c).alias(side if c == "doc_id" else f"{c}_{side}") for c in df.columns])


def promising(pairs: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose sizes (n_a, n_b) and sketches allow a link."""

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x, y = (text_bytes(c)[0].reshape(batch.num_rows, -1) for c in batch.columns[2:])
                yield batch.select([0, 1]).filter(pa.array((x == y).sum(axis=1) >= SKETCH_SHARE * x.shape[1]))

    sized = pairs.where(100 * F.least("n_a", "n_b") >= percent * F.greatest("n_a", "n_b"))
    return sized.select("a", "b", "sketch_a", "sketch_b").mapInArrow(check, pairs.select("a", "b").schema)


def confirm(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose full sets have ``100 * common >= percent * union``."""

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch.column(2), batch.column(3), strict=True):
                x, y = (np.frombuffer(v.as_buffer(), np.uint64) for v in (x, y))
                both = np.sort(np.concatenate([x, y]))
                common = int(np.count_nonzero(both[1:] == both[:-1]))
                keep.append(100 * common >= percent * (len(both) - common))
            yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))

    whole = pairs.join(of(sets, "b"), "b").join(of(sets, "a"), "a").select("a", "b", "shingles_a", "shingles_b")
    return whole.mapInArrow(check, pairs.schema)


def components(links: DataFrame) -> DataFrame:
    """doc_id and component (its smallest reachable id) of every document in ``links`` (a, b).

    Alternates the large-star and small-star steps until nothing changes: each hangs the
    neighbours of a document on the smallest one around it.
    """
    def stars(edges: DataFrame, larger: bool) -> DataFrame:
        if larger:
            near = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        else:
            near = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        least = near.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("top"))
        hung = near.join(least, "a")
        out = hung.where("b > a" if larger else "b > top").select(F.col("b").alias("a"), F.col("top").alias("b"))
        if not larger:
            out = out.unionAll(least.select("a", F.col("top").alias("b")))
        return out.where("a != b").distinct()

    def mark(edges: DataFrame) -> tuple:
        return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())

    edges = settle(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before, now = None, mark(edges)
    while now != before and now[0]:
        edges = settle(stars(stars(edges, True), False))
        before, now = now, mark(edges)
    return edges.select(F.col("a").alias("doc_id"), F.col("b").alias("component")).unionAll(
        edges.select(F.col("b").alias("doc_id"), F.col("b").alias("component")).distinct())


def group_near_copies(docs: DataFrame, percent: int = 75, trees: int = TREES, depth: int = DEPTH, small: int = SMALL,
                      doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row of ``docs``: doc_id, n_shingles, component_id and kept (it is the smallest of its component)."""
    docs = docs.select(docs[doc_id].alias("doc_id"), docs[text].cast("string").alias("text"))
    signed = settle(signatures(docs, trees * depth))
    classes = (signed.where("n_shingles > 0 and doc_id is not null").groupBy("set_hash")
               .agg(F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n"), F.first("least").alias("least"), F.first("sketch").alias("sketch")))
    classes = settle(classes)
    leaves, hubs = branch(classes, trees, depth, small)
    met = settle(likely(leaves, percent))
    smallest = met.groupBy("node").agg(F.min("doc_id").alias("a"))
    first = met.join(smallest, "node").groupBy(F.col("doc_id").alias("b")).agg(F.min("a").alias("a")).where("a != b").select("a", "b")
    sized = classes.select("doc_id", "n", "sketch")
    pairs = hubs.unionAll(first).distinct().join(of(sized, "b"), "b").join(of(sized, "a"), "a")
    pairs = settle(promising(pairs, percent))
    ids = met.select("doc_id").unionAll(pairs.select("a")).unionAll(pairs.select("b")).distinct()

    def full(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in parts(batches, 1):
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([s.tobytes() for s in shingle_sets(batch.column(1))], pa.binary())],
                names=["doc_id", "shingles"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    # Texts stay where they are while the ids to look for are few enough to go to every task.
    sets = docs.join(sent(ids), "doc_id").mapInArrow(full, f"doc_id {kind}, shingles binary")
    if not signed.groupBy("doc_id").count().where("doc_id is not null and count > 1").isEmpty():
        sets = sets.dropDuplicates(["doc_id"])
    sets = settle(sets)
    links = settle(confirm(pairs, sets, percent))
    found = components(links)

    def apart() -> tuple[DataFrame, DataFrame]:
        """Documents with their components, and the nodes where several components are left.

        Nodes of different trees with the same documents count once.
        """
        placed = met.join(found, "doc_id", "left").select("node", "doc_id", "n", F.coalesce("component", "doc_id").alias("component"))
        nodes = (placed.groupBy("node").agg(F.min("component").alias("low"), F.max("component").alias("high"), F.bit_xor(F.xxhash64("doc_id")).alias("members"),
                                            blocks(F.count("*"), F.sum("n"), small, LIGHT).alias("blocks"))
                 .where("low != high").groupBy("members").agg(F.min(F.struct("node", "blocks")).alias("kept")).select("kept.*"))
        return placed, nodes

    def compare(rows: DataFrame) -> DataFrame:
        rows = rows.join(sets, "doc_id").select("node", "one", "other", "block", "doc_id", "component", "shingles")
        return settle(rows.groupBy("node", "one", "other").applyInPandas(compare_all(percent), links.schema))

    placed, nodes = apart()
    nodes = settle(nodes)
    block = F.pmod(F.xxhash64("doc_id", "node"), "blocks").cast("int")
    more = compare(placed.join(nodes, "node").select("node", "doc_id", "component", *[block.alias(c) for c in ("one", "other", "block")]))
    if not more.isEmpty():
        links = links.unionAll(more)
        found = components(links)
    if not nodes.where("blocks > 1").isEmpty():
        placed, nodes = apart()
        more = compare(deal(placed.join(nodes.where("blocks > 1").select("node"), "node"), small))
        if not more.isEmpty():
            found = components(links.unionAll(more))

    labels = classes.select("set_hash", "doc_id").join(found, "doc_id", "left").select(
        "set_hash", F.coalesce("component", "doc_id").alias("component"))
    out = signed.select("doc_id", "n_shingles", "set_hash").join(labels, "set_hash", "left")
    component = F.when(F.col("n_shingles") == 0, F.col("doc_id")).otherwise(F.col("component"))
    return out.select("doc_id", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept"))


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate component of every document."""
    return group_near_copies(read(spark, data_dir, "documents", "doc_id", "text"))
