"""Near-duplicates by SimHash, linked through a hierarchical index in Gray order.

Fingerprints within ``d`` bits of each other agree wholly on one of any
``d + 1`` parts of their bits.  An upper node of the index is such a shared
part: a bit mask and the pattern under it.  A node with more fingerprints than
one task should search is divided the same way by its remaining bits, until
its leaves are small; nothing is dropped, and a leaf can't outgrow the number
of patterns that its free bits allow.

In a leaf, fingerprints are sorted by Gray rank, so neighbours differ in few
bits and runs of them share a long masked pattern.  A search adds up the
differences from the upper run to the lower one and leaves a whole run out as
soon as they exceed ``d``.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from innflow.llm.components import components
from innflow.llm.text import default_parallelism, id_field, map_texts, stored

SEED = 42
LEAF = 4096                      # fingerprints that one leaf search may hold
RUNS = (512, 32)                 # fingerprints in an upper and a lower run of a leaf
ALL_BITS = (1 << 64) - 1
WORDS_AT_ONCE = 1 << 16
LANES = np.uint64(0x0101010101010101)


def _ones(hashes: np.ndarray) -> np.ndarray:
    """How many of the 64-bit hashes have each bit set, lowest bit first.  Eight
    counters of a byte share a 64-bit sum, which holds 255 hashes at a time."""
    rows = np.zeros((-(-len(hashes) // 255), 255), np.uint64)
    rows.ravel()[:len(hashes)] = hashes
    counts = np.empty((8, 8), np.int64)
    for bit in range(8):
        sums = ((rows >> np.uint64(bit)) & LANES).sum(axis=1, dtype=np.uint64)
        counts[:, bit] = sums.view(np.uint8).reshape(-1, 8).sum(axis=0, dtype=np.int64)
    return counts.ravel()


def fingerprint(text: bytes, shingle: int = 3, seed: int = SEED) -> int:
    """SimHash of a text's word shingles: bits set in over half their XXH64 hashes."""
    words = text.lower().split()
    if not words:
        return 0
    if len(words) < shingle:
        return xxhash.xxh64_intdigest(b" ".join(words), seed)
    total, ones = len(words) - shingle + 1, np.zeros(64, np.int64)
    for start in range(0, total, WORDS_AT_ONCE):
        part = words[start:min(start + WORDS_AT_ONCE, total) + shingle - 1]
        joined = map(b" ".join, zip(*(part[i:] for i in range(shingle))))
        ones += _ones(np.fromiter(map(xxhash.xxh64_intdigest, joined, repeat(seed)), np.uint64,
                                  len(part) - shingle + 1))
    return int(np.packbits(2 * ones > total, bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, id_col: str, text_col: str, shingle: int = 3) -> DataFrame:
    """``doc_id, fingerprint`` (as a signed long) of every whole text."""
    def work(rows):
        for doc_id, text in rows:
            yield doc_id, int(np.uint64(fingerprint(text, shingle)).astype(np.int64))

    return (map_texts(docs, id_col, text_col, f"{id_field(docs, id_col)},fingerprint long", work)
            .withColumnRenamed(id_col, "doc_id"))


def gray_rank(bits: Column) -> Column:
    """Position of a 64-bit pattern in the reflected Gray code, as a sortable long."""
    for shift in (1, 2, 4, 8, 16, 32):
        bits = bits.bitwiseXOR(F.shiftrightunsigned(bits, shift))
    return bits.bitwiseXOR(F.lit(-(1 << 63)))


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def _children(mask: int, parts: int) -> list[int]:
    """``mask`` with one more of ``parts`` shares of its free bits, for each share."""
    free = [b for b in range(63, -1, -1) if not mask >> b & 1]
    cuts = [len(free) * i // parts for i in range(parts + 1)]
    return [mask | sum(1 << b for b in free[a:z]) for a, z in zip(cuts, cuts[1:])]


def _nodes(rows: DataFrame, masks: list[int], parts: int) -> DataFrame:
    """Move each fingerprint down to the nodes below its present one."""
    below = F.lit(None).cast("array<long>")
    for mask in masks:
        children = F.array(*[F.lit(_signed(m)) for m in _children(mask, parts)])
        below = F.when(F.col("mask") == F.lit(_signed(mask)), children).otherwise(below)
    return (rows.select("fingerprint", F.explode(below).alias("mask"))
            .withColumn("pattern", F.col("fingerprint").bitwiseAND(F.col("mask"))))


def links(distinct: DataFrame, max_bits: int = 2, leaf: int = LEAF) -> DataFrame:
    """Edges ``a, b`` that connect all fingerprints within ``max_bits`` of each other.

    In each leaf the edges form stars over what is linked there, so there are
    fewer of them than fingerprints, however dense a group is.
    """
    masks, parts = [0], max_bits + 1
    rows = distinct.select("fingerprint", F.lit(0).cast("long").alias("mask"))
    found = None
    while True:
        rows = _nodes(rows, masks, parts)
        masks = [m for mask in masks for m in _children(mask, parts)]
        sizes = rows.groupBy("mask", "pattern").agg(F.count(F.lit(1)).alias("n"))
        rows = stored(rows.join(sizes.where("n > 1"), ["mask", "pattern"]), "simhash-nodes")
        last = 1 << 64 - min(bin(m).count("1") for m in masks) <= leaf
        small = rows if last else rows.where(F.col("n") <= leaf)
        edges = _search(small, max_bits)
        found = edges if found is None else found.union(edges)
        rows = rows.where(F.col("n") > leaf)
        if last or rows.isEmpty():
            return found


def _search(rows: DataFrame, max_bits: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.empty((3, 0), np.int64)
        for batch in batches:
            new = np.stack([batch.column(i).to_numpy() for i in range(3)])
            held = np.concatenate([held, new], axis=1)
            open_leaf = (held[:2] == held[:2, -1:]).all(axis=0)
            whole = len(open_leaf) - int(np.argmin(open_leaf[::-1])) if not open_leaf.all() else 0
            if whole:
                yield _edge_batch(_stars(held[:, :whole], max_bits))
                held = held[:, whole:]
        if held.shape[1]:
            yield _edge_batch(_stars(held, max_bits))

    return (rows.select("mask", "pattern", "fingerprint")
            .repartition(default_parallelism(rows.sparkSession), "mask", "pattern")
            .sortWithinPartitions("mask", "pattern", gray_rank(F.col("fingerprint")))
            .mapInArrow(run, "a long, b long"))


def _edge_batch(edges: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
    a, b = (np.concatenate([e[i] for e in edges]) if edges else np.empty(0, np.uint64)
            for i in (0, 1))
    return pa.RecordBatch.from_arrays([pa.array(x.view(np.int64)) for x in (a, b)], ["a", "b"])


def _stars(leaves: np.ndarray, max_bits: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Edges of whole leaves: pairs within ``max_bits`` of small ones, stars of others."""
    node, prints = leaves[:2], leaves[2].view(np.uint64)
    starts = np.flatnonzero(np.r_[True, (node[:, 1:] != node[:, :-1]).any(axis=0)])
    sizes = np.diff(np.r_[starts, len(prints)])
    few = np.repeat(sizes <= 8, sizes)
    group = np.repeat(np.arange(len(sizes)), sizes)
    edges = []
    for step in range(1, 8):
        near = few[step:] & (group[step:] == group[:-step])
        near &= np.bitwise_count(prints[step:] ^ prints[:-step]) <= max_bits
        edges.append((prints[step:][near], prints[:-step][near]))
    for i in np.flatnonzero(sizes > 8):
        edges += leaf_stars(prints[starts[i]:starts[i] + sizes[i]], max_bits)
    return edges


def _shared(prints: np.ndarray, run: int) -> tuple[np.ndarray, np.ndarray]:
    """Mask of the bits that all fingerprints of a run share, and their pattern."""
    at = np.arange(0, len(prints), run)
    mask = ~(np.bitwise_or.reduceat(prints, at) ^ np.bitwise_and.reduceat(prints, at))
    return mask, prints[at] & mask


def leaf_stars(prints: np.ndarray, max_bits: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Link fingerprints in Gray order: one star for each set that hangs together."""
    upper, lower = RUNS
    top_mask, top = _shared(prints, upper)
    low_mask, low = _shared(prints, lower)
    parent = np.arange(len(low)) * lower // upper
    more = low_mask & ~top_mask[parent]       # bits that only the lower run shares
    free, edges = np.ones(len(prints), bool), []
    for first in range(len(prints)):
        if not free[first]:
            continue
        free[first] = False
        reached, waiting = [], [first]
        while waiting:
            query = prints[waiting.pop()]
            apart = np.bitwise_count((query ^ top) & top_mask)
            apart = apart[parent] + np.bitwise_count((query ^ low) & more)
            runs = np.flatnonzero(apart <= max_bits)
            at = (runs[:, None] * lower + np.arange(lower)).ravel()
            at = at[at < len(prints)]
            at = at[free[at]]
            at = at[np.bitwise_count(prints[at] ^ query) <= max_bits]
            free[at] = False
            reached += at.tolist()
            waiting += at.tolist()
        if reached:
            edges.append((prints[reached], np.full(len(reached), prints[first])))
    return edges


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """``doc_id, fingerprint, component_id`` of every row.

    Null and empty texts, and those of spaces alone, have fingerprint zero and
    link like any other.  ``component_id`` is the smallest id among all rows
    that chains of links reach; ids may repeat, and null ids are passed over
    unless a component has no other.
    """
    marked = stored(fingerprints(docs, id_col, text_col, shingle), "simhash-documents")
    distinct = stored(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("least")),
                      "simhash-distinct")
    roots = components(links(distinct, max_bits))
    rooted = (distinct.join(roots, F.col("fingerprint") == F.col("node"), "left")
              .select("fingerprint", "least", F.coalesce("root", "fingerprint").alias("root")))
    least = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
    classes = rooted.join(least, "root").select("fingerprint", "component_id")
    return (marked.join(classes, "fingerprint")
            .select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                    "component_id"))
