"""Near-duplicates by the Jaccard similarity of their word shingles, found by SetSketch.

Each distinct shingle set gets a sketch: per register the minimum of a hash over
the set, kept as its place on an exponentially spaced scale and truncated to a byte.
Sketches of two sets merge by taking the larger registers, and registers agree
about as often as the sets do.  Sets whose registers agree on a whole band meet in a
bucket.  The registers of a pair that meets, together with both set sizes, say how
likely a link is; pairs that may have one are checked on their full sets.

Groups of copies are never paired out.  Equal sets are one node.  Then each node is
tried against the closest one of another class, again and again, which soon joins a
group into one class; only nodes still in different classes are compared further.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from innflow.llm.components import components
from innflow.llm.text import default_parallelism, id_field, map_texts, stored

BANDS, BAND = 40, 8              # a link at 0.85 is missed once in 300,000 times
BASE, RATE = 1.1, 20.0           # scale of the registers: sets of up to some million shingles
LEAF = 2048                      # nodes that one search holds
FEW = 2                          # rounds of tries end once fewer than one in so many makes a link
DOUBT = 14.0                     # log-likelihood by which a link must be out of the question
FACTOR = np.uint64(0x9E3779B97F4A7C15)
_LANES = np.random.default_rng(42).integers(0, 1 << 32, BANDS * BAND, np.uint32) | np.uint32(1)


def shingle_set(text: bytes, shingle: int) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct word shingles of a text, A-Z in lower
    case.  A text with fewer words is one shingle; one without words has none."""
    words = text.lower().split()
    if not words:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    width = min(shingle, len(words))
    joined = np.full(len(words) - width + 1, width, np.uint64)
    for i in range(width):
        joined = joined * FACTOR + hashes[i:i + len(joined)]
    return np.unique(joined ^ (joined >> np.uint64(32)))


def sketch(hashes: np.ndarray) -> bytes:
    """The registers of a set: how far its least hash in each lane lies down the scale."""
    keys = hashes.astype(np.uint32)
    least = np.full(len(_LANES), (1 << 32) - 1, np.uint32)
    for start in range(0, len(keys), 256):
        least = np.minimum(least, (keys[start:start + 256, None] * _LANES).min(axis=0))
    waiting = -np.log1p(-(least + 0.5) / 2.0 ** 32) / RATE
    return np.clip(1 - np.log(waiting) / np.log(BASE), 0, 255).astype(np.uint8).tobytes()


def sketches(docs: DataFrame, id_col: str, text_col: str, shingle: int) -> DataFrame:
    """``doc_id, n_shingles, digest, registers`` of every whole text."""
    def work(rows):
        for doc_id, text in rows:
            hashes = shingle_set(text, shingle)
            yield doc_id, len(hashes), xxhash.xxh3_128_digest(hashes.tobytes()), sketch(hashes)

    schema = f"{id_field(docs, id_col)},n_shingles long,digest binary,registers binary"
    return map_texts(docs, id_col, text_col, schema, work).withColumnRenamed(id_col, "doc_id")


def may_link(n_a: np.ndarray, n_b: np.ndarray, more: np.ndarray, fewer: np.ndarray, lanes: int,
             similarity: float) -> tuple[np.ndarray, np.ndarray]:
    """Whether pairs of sets may reach ``similarity``, and their likeliest one.

    ``more`` and ``fewer`` count the registers in which the first set's is larger or
    smaller.  Their likelihood for a similarity follows from the set sizes; a pair is
    ruled out if every similarity that would link it is far less likely than the best."""
    def chance(share):
        return -np.log1p(-np.clip(share, 1e-9, 1) * (BASE - 1) / BASE) / np.log(BASE)

    tried = np.linspace(0, 1, 21)
    tried = np.sort(np.append(tried, similarity))
    share = (n_a / (n_a + n_b))[:, None]
    up, down = chance(share - (1 - share) * tried), chance(1 - share - share * tried)
    more, fewer = more[:, None], fewer[:, None]
    fit = (more * np.log(up) + fewer * np.log(down)
           + (lanes - more - fewer) * np.log(np.maximum(1 - up - down, 1e-9)))
    possible = fit[:, tried >= similarity].max(axis=1) >= fit.max(axis=1) - DOUBT
    return possible, tried[fit.argmax(axis=1)]


def _registers(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(len(column), -1)


def _full_sets(wanted: DataFrame, docs: DataFrame, shingle: int) -> DataFrame:
    """``node, shingles`` of the wanted nodes."""
    def work(rows):
        for _, text in rows:
            hashes = shingle_set(text, shingle)
            yield xxhash.xxh3_128_digest(hashes.tobytes()), np.sort(hashes.view(np.int64))

    # An id may carry several texts, so the digest says which of them a node stands for.
    texts = docs.join(wanted.select("least").distinct(), F.equal_null("doc_id", "least"), "left_semi")
    sets = map_texts(texts, "doc_id", "text", "digest binary,shingles array<long>", work, batch_rows=100)
    return (wanted.select("node", "digest").join(sets, "digest")
            .groupBy("node").agg(F.any_value("shingles").alias("shingles")))


def _linked(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those of the pairs ``a, b`` whose full sets are similar enough."""
    for side in "ab":
        pairs = pairs.join(sets.select(F.col("node").alias(side), F.col("shingles").alias(f"set_{side}")), side)
    both = F.size(F.array_intersect("set_a", "set_b"))
    return (pairs.select("a", "b", both.alias("both"), (F.size("set_a") + F.size("set_b") - both).alias("all"))
            .where(100 * F.col("both").cast("long") >= percent * F.col("all").cast("long")).select("a", "b"))


def _classed(met: DataFrame, edges: DataFrame | None) -> DataFrame:
    """``key, node, root``: the class of every node in the buckets."""
    if edges is None:
        return met.select("key", "node", F.col("node").alias("root"))
    return (met.select("key", "node").join(components(edges), "node", "left")
            .withColumn("root", F.coalesce("root", "node")))


def _mixed(rows: DataFrame) -> DataFrame:
    """``key, node, root, largest`` of the buckets that hold several classes."""
    largest = (rows.groupBy("key", "root").agg(F.count(F.lit(1)).alias("n"))
               .groupBy("key").agg(F.count(F.lit(1)).alias("classes"),
                                   F.max_by("root", F.struct("n", "root")).alias("largest"))
               .where("classes > 1"))
    return rows.join(largest.drop("classes"), "key")


Group = list[np.ndarray | list]


def _ask(rows: DataFrame, details: DataFrame, schema: str,
         answer: Callable[[Group, Group], list[np.ndarray]]) -> DataFrame:
    """Let the nodes marked as ``asks`` visit all nodes of their buckets.

    ``rows`` has ``key, node, root, asks``, and ``details`` what a search needs to know of each
    node.  Buckets with many nodes are dealt out in parts, which every asking node
    visits; a task holds one part, and the asking nodes stream past it."""
    parts = (rows.groupBy("key").agg(F.ceil(F.count(F.lit(1)) / LEAF).cast("int").alias("parts"),
                                     F.max("asks").alias("asked")).where("asked").drop("asked"))
    rows = rows.join(parts, "key")
    held_in = F.pmod(F.xxhash64("node"), F.col("parts")).cast("int")
    dealt = (rows.select("key", held_in.alias("part"), F.lit(False).alias("asks"), "node", "root")
             .union(rows.where("asks").select("key", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)),
                                              F.lit(True), "node", "root"))
             .join(details, "node"))
    names = ["node", "root", *(c for c in details.columns if c != "node")]
    fields = [part.split()[0] for part in schema.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, held = None, []
        for batch in batches:
            if not batch.num_rows:
                continue
            key, part, asks = (batch[c].to_numpy(zero_copy_only=False) for c in ("key", "part", "asks"))
            values = [_values(batch[c]) for c in names]
            new = (np.diff(key) != 0) | (np.diff(part) != 0) | (asks[1:] != asks[:-1])
            starts = np.append(0, np.flatnonzero(new) + 1)
            for start, end in zip(starts, np.append(starts[1:], len(key))):
                if (key[start], part[start]) != place:
                    place, held = (key[start], part[start]), None
                group = [v[start:end] for v in values]
                if asks[start]:
                    found = answer(held, group)
                    yield pa.RecordBatch.from_arrays([pa.array(x) for x in found], fields)
                else:
                    held = group if held is None else [
                        h + g if isinstance(h, list) else np.concatenate([h, g]) for h, g in zip(held, group)]

    return (dealt.repartition(default_parallelism(rows.sparkSession), "key", "part")
            .sortWithinPartitions("key", "part", "asks").mapInArrow(run, schema))


def _values(column: pa.Array) -> np.ndarray | list:
    """Numbers as an array, registers as a matrix and sets as a list of arrays."""
    if pa.types.is_binary(column.type):
        return np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(len(column), -1)
    if pa.types.is_list(column.type):
        return [x.values.to_numpy() for x in column]
    return column.to_numpy()


def _count(flags: np.ndarray) -> np.ndarray:
    """How many flags of each row are set, eight at a time."""
    return np.bitwise_count(np.packbits(flags, axis=1).view(np.uint64)).sum(axis=1, dtype=np.int64)


def _partners(held: Group, asking: Group, i: int, similarity: float,
              closest: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Places of the held nodes of other classes that the ``i``-th asking node may be
    linked with, and in how many registers each agrees with it.  If only the
    ``closest`` is wanted and may be linked, the others are left out."""
    size, own = asking[2][i], asking[3][i]
    fits = np.minimum(held[2], size) >= similarity * np.maximum(held[2], size) - 1e-6
    at = np.flatnonzero(fits & (held[1] != asking[1][i]))
    agree = _count(held[3][at] == own)
    # Fewer equal registers than this are as unlikely for a link as ``DOUBT`` allows.
    spread = np.sqrt(2 * DOUBT * similarity * (1 - similarity) * len(own))
    near = np.flatnonzero(agree >= similarity * len(own) - spread)
    at, agree = at[near], agree[near]

    def possible(part: np.ndarray) -> np.ndarray:
        more = _count(own > held[3][at[part]])
        return part[may_link(np.full(len(part), size), held[2][at[part]], more,
                             len(own) - agree[part] - more, len(own), similarity)[0]]

    chosen = np.arange(len(at))
    if len(at):
        best = possible(np.array([agree.argmax()])) if closest else chosen[:0]
        chosen = best if len(best) else possible(chosen)
    return at[chosen], agree[chosen]


def _closest(rows: DataFrame, nodes: DataFrame, similarity: float) -> DataFrame:
    """``a, b`` for each node ``a`` that may be linked with one of another class: the
    ``b`` in its buckets with the most equal registers.  Of the largest class in a bucket no node asks."""
    def answer(held: Group, asking: Group) -> list[np.ndarray]:
        found = []
        for i, node in enumerate(asking[0]):
            at, agree = _partners(held, asking, i, similarity, closest=True)
            if len(at):
                best = int(agree.argmax())
                found.append((node, held[0][at[best]], agree[best]))
        return list(np.array(found, np.int64).reshape(-1, 3).T)

    rows = _mixed(rows).select("key", "node", "root", (F.col("root") != F.col("largest")).alias("asks"))
    return (_ask(rows, nodes.select("node", "n_shingles", "registers"), "a long, b long, agree long", answer)
            .groupBy("a").agg(F.max_by("b", F.struct("agree", "b")).alias("b")))


def _all_links(rows: DataFrame, nodes: DataFrame, sets: DataFrame, asking: DataFrame, percent: int) -> DataFrame:
    """Links ``a, b`` of the asking nodes with other classes, checked on the full sets
    inside the search; one for each class in a bucket is enough."""
    def answer(held: Group, asking: Group) -> list[np.ndarray]:
        a, b = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
        for i, node in enumerate(asking[0]):
            at, _ = _partners(held, asking, i, percent / 100)
            if len(at):
                own, theirs = asking[4][i], [held[4][j] for j in at]
                joined = np.concatenate(theirs)
                same = own[np.minimum(np.searchsorted(own, joined), len(own) - 1)] == joined
                sizes = np.fromiter(map(len, theirs), np.int64, len(theirs))
                both = np.add.reduceat(same, np.cumsum(sizes) - sizes, dtype=np.int64)
                at = at[100 * both >= percent * (len(own) + sizes - both)]
                at = at[np.unique(held[1][at], return_index=True)[1]]
                a.append(np.full(len(at), node))
                b.append(held[0][at])
        return [np.concatenate(a), np.concatenate(b)]

    marked = (_mixed(rows).join(asking.select(F.col("a").alias("node"), F.lit(True).alias("asks")), "node", "left")
              .select("key", "node", "root", F.coalesce("asks", F.lit(False)).alias("asks")))
    details = nodes.select("node", "n_shingles", "registers").join(sets, "node")
    return _ask(marked, details, "a long, b long", answer)


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle: int = 3, percent: int = 85) -> DataFrame:
    """``doc_id, n_shingles, component_id`` of every row.

    Texts are linked if their sets of word shingles share at least ``percent`` of
    their union; ``component_id`` is the smallest id that links reach.  A text with
    fewer words than a shingle is one shingle.  Null and empty texts and those of
    spaces alone have no shingles, link with nothing and keep their own id.  Ids may
    repeat; null ids are passed over unless a component has no other.
    """
    docs = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    marked = stored(sketches(docs, "doc_id", "text", shingle), "sketch-documents")
    nodes = stored(marked.where("n_shingles > 0").groupBy("digest")
                   .agg(F.min("doc_id").alias("least"), F.any_value("n_shingles").alias("n_shingles"),
                        F.any_value("registers").alias("registers"))
                   .withColumn("node", F.monotonically_increasing_id()), "sketch-nodes")

    keys = [F.xxhash64(F.lit(i), F.substring("registers", BAND * i + 1, BAND)) for i in range(BANDS)]
    buckets = nodes.select("node", F.explode(F.array(*keys)).alias("key"))
    shared = buckets.groupBy("key").agg(F.min("node").alias("first"), F.max("node").alias("last"))
    met = stored(buckets.join(shared.where("first < last").select("key"), "key"), "sketch-buckets")
    sets = stored(_full_sets(met.select("node").distinct().join(nodes, "node"), docs, shingle), "sketch-sets")

    edges, worth_it = None, True
    while worth_it:
        tried = stored(_closest(_classed(met, edges), nodes, percent / 100), "sketch-tries")
        new = stored(_linked(tried, sets, percent), "sketch-links")
        edges = new if edges is None else edges.union(new)
        worth_it = new.count() * FEW > tried.count()
    # Any link left over has an end that was tried in the last round.
    more = _all_links(_classed(met, edges), nodes, sets, tried, percent)
    edges = edges.union(stored(more, "sketch-more-links"))

    rooted = (nodes.select("digest", "node", "least").join(components(edges), "node", "left")
              .withColumn("root", F.coalesce("root", "node")))
    least = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
    classes = rooted.join(least, "root").select("digest", "component_id")
    alone = F.when(F.col("n_shingles") == 0, F.col("doc_id"))
    return (marked.select("doc_id", "n_shingles", "digest").join(classes, "digest", "left")
            .select("doc_id", "n_shingles", F.coalesce(alone, "component_id").alias("component_id")))
