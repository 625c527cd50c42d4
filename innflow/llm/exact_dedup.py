"""Exact deduplication of a new batch against published snapshots.

A snapshot is immutable, so its digests get a static binary-fuse filter per
bucket, built once.  Digests of a new batch are grouped among themselves, then
screened: those the filter rejects are new for certain and never touch the
snapshot; the others join the snapshot's exact digests.  Texts whose digests
agree are compared byte for byte before they count as copies.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from innflow.llm import fuse_filter
from innflow.llm.text import SPACE, stored

DIGESTS_PER_FILTER = 100_000
FILTER_SCHEMA = "bucket long, seed long, segment long, cells binary"


def normalised(text: Column) -> Column:
    """The text without any space, tab or line break; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), f"{SPACE}+", "")


def digest_of(text: Column) -> Column:
    return F.sha2(text, 256)


def digests(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``row, doc_id, n_chars, digest``: the SHA-256 of each normalised text.  The rows are
    numbered, because ids may repeat."""
    return docs.select(
        F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("doc_id"),
        F.length(F.coalesce(F.col(text_col), F.lit(""))).alias("n_chars"),
        digest_of(normalised(F.col(text_col))).alias("digest"))


def groups(rows: DataFrame) -> DataFrame:
    """One row per digest: its size and the row to keep, longest text first, then
    smallest id.  Partial aggregation folds a hot group before the shuffle."""
    best = F.struct((-F.col("n_chars")).alias("order"), F.col("doc_id").isNull().alias("no_id"),
                    "doc_id", "new", "row")
    return rows.groupBy("digest").agg(F.count(F.lit(1)).alias("size"), F.min(best).alias("best"))


def _bucket(n_buckets: int) -> Column:
    return F.pmod(F.xxhash64("digest"), F.lit(n_buckets)).alias("bucket")


def _keys(digest: pa.ChunkedArray) -> np.ndarray:
    """The first 64 bits of hexadecimal digests."""
    heads = pc.utf8_slice_codeunits(digest, 0, 16).to_pylist()
    return np.array([int(h, 16) for h in heads], np.uint64)


def build_filters(snapshot: DataFrame, n_buckets: int) -> DataFrame:
    """A filter for each bucket of a snapshot's digests."""
    def build(table: pa.Table) -> pa.Table:
        seed, segment, cells = fuse_filter.build(_keys(table["digest"]))
        return pa.table({"bucket": table["bucket"][:1].cast(pa.int64()), "seed": [seed],
                         "segment": [segment], "cells": pa.array([cells], pa.binary())})

    return (snapshot.select("digest", _bucket(n_buckets))
            .groupBy("bucket").applyInArrow(build, FILTER_SCHEMA))


def screen(batch: DataFrame, filters: DataFrame, n_buckets: int) -> DataFrame:
    """The digests of ``batch`` that the snapshot may hold; none that it holds is missing."""
    def probe(new: pa.Table, built: pa.Table) -> pa.Table:
        found = new.select(["digest"])
        if not built.num_rows or not new.num_rows:
            return found.slice(0, 0)
        parts = built.to_pylist()[0]
        hit = fuse_filter.contains((parts["seed"], parts["segment"], parts["cells"]),
                                   _keys(new["digest"]))
        return found.filter(pa.array(hit))

    return (batch.select("digest", _bucket(n_buckets)).groupBy("bucket")
            .cogroup(filters.groupBy("bucket")).applyInArrow(probe, "digest string"))


def unequal_copies(docs: DataFrame, rows: DataFrame, repeated: DataFrame,
                   id_col: str, text_col: str) -> DataFrame:
    """Digests shared by texts that differ in some byte.  Only texts of repeated
    digests are compared, and each task sends on its least and greatest alone.

    Ids find those texts without hashing all of them again; as an id may carry
    several texts, each must also have the digest that it was found for."""
    members = rows.join(repeated.select("digest"), "digest").select("doc_id", "digest").distinct()
    texts = docs.select(F.col(id_col).alias("doc_id"), normalised(F.col(text_col)).alias("text"))
    return (texts.join(members, F.equal_null(texts["doc_id"], members["doc_id"]))
            .where(digest_of(F.col("text")) == F.col("digest"))
            .groupBy("digest").agg(F.min("text").alias("least"), F.max("text").alias("most"))
            .where("least <> most").select("digest"))


def find_copies(snapshot: DataFrame, batch: DataFrame, id_col: str = "doc_id",
                text_col: str = "text", digests_per_filter: int = DIGESTS_PER_FILTER) -> DataFrame:
    """Groups of equal texts over a published snapshot and a new batch.

    Returns a row for every input row: ``doc_id, keep_id, group_size, kept,
    text_sha256``.  Null and empty texts are equal to each other.  Of a group
    the longest original text stays, then the smallest id; of rows repeated under
    one id exactly one is ``kept``.  An id may carry several texts, which are told
    apart.  Texts whose digests agree though their bytes differ stay apart, each on its own.
    """
    old = stored(digests(snapshot, id_col, text_col).withColumn("new", F.lit(False)), "dedup-snapshot")
    new = stored(digests(batch, id_col, text_col).withColumn("new", F.lit(True)), "dedup-batch")
    old_groups = stored(groups(old), "dedup-snapshot-groups")
    new_groups = stored(groups(new), "dedup-batch-groups")

    n_buckets = old_groups.count() // digests_per_filter + 1
    filters = stored(build_filters(old_groups, n_buckets), "dedup-filters")
    possible = screen(new_groups, filters, n_buckets)
    seen = new_groups.join(possible, "digest", "left_semi")
    met = (seen.alias("n").join(old_groups.alias("o"), "digest")
           .select("digest", (F.col("n.size") + F.col("o.size")).alias("size"),
                   F.least("n.best", "o.best").alias("best")))
    # A digest in both parts has its joint row here too, which has the largest size.
    final = stored(old_groups.unionByName(new_groups).unionByName(met).groupBy("digest")
                   .agg(F.max_by(F.struct("size", "best"), "size").alias("g"))
                   .select("digest", "g.size", "g.best"), "dedup-groups")

    rows = old.unionByName(new)
    docs = (snapshot.select(id_col, text_col)).unionByName(batch.select(id_col, text_col))
    apart = unequal_copies(docs, rows, final.where("size > 1"), id_col, text_col)
    final = final.join(apart.withColumn("apart", F.lit(True)), "digest", "left")
    keep = F.when(F.col("apart"), F.col("doc_id")).otherwise(F.col("best.doc_id"))
    return (rows.join(final, "digest")
            .select("doc_id", keep.alias("keep_id"),
                    F.when(F.col("apart"), 1).otherwise(F.col("size")).cast("long").alias("group_size"),
                    (F.col("apart").isNotNull() | (F.struct("new", "row") == F.struct("best.new", "best.row")))
                    .alias("kept"),
                    F.col("digest").alias("text_sha256")))


def without_copies(docs: DataFrame, groups: DataFrame, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """The documents that :func:`find_copies` keeps, each once, with all their columns.

    Rows are found by id.  Where an id repeats, equal texts under it stay once and
    different ones all stay.  Rows without an id can't be told apart and stay."""
    ids = groups.groupBy(F.col("doc_id").alias(id_col)).agg(
        F.max("kept").alias("kept"), F.count(F.lit(1)).alias("rows"))
    ids = stored(ids.where(~F.col("kept") | (F.col("rows") > 1)), "dedup-ids")
    rest = docs.join(ids.where(~F.col("kept")).select(id_col), id_col, "left_anti")
    repeated = ids.where("kept").where(F.col(id_col).isNotNull()).select(id_col)
    if repeated.isEmpty():
        return rest
    once = rest.join(repeated, id_col, "left_semi").dropDuplicates([id_col, text_col])
    return rest.join(repeated, id_col, "left_anti").unionByName(once)
