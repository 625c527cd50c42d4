"""Secrets in text, and whose they are, with DataFrame functions alone.

Patterns find candidates with their exact positions.  Then the whole corpus
says what a candidate is worth: a value that many repositories of many owners
carry is a copied example, one that stays with its owner looks live.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from innflow.llm.text import stored

# Name, pattern, group that holds the value, shortest value that counts.
ASSIGNED = (r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
            r"([A-Za-z0-9+/_.=-]+)")
BASE_KINDS = (
    ("assign", ASSIGNED, 1, 8),
    ("access", r"AKIA[A-Z0-9]+", 0, 16),
    ("hex", r"[0-9a-f]{32,}", 0, 32),
)
# Published token formats; a span counts only while its value looks live.
ISSUED_KINDS = (
    ("issued", r"gh[pousr]_[A-Za-z0-9]{36,}|xox[abprs]-[A-Za-z0-9-]{10,}|AIza[A-Za-z0-9_-]{35}"
               r"|eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"
               r"|-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----", 0, 1),
)
KINDS = BASE_KINDS + ISSUED_KINDS
MARK, STAND_IN = "\u0001", "\u0002"
EXAMPLE_OWNERS = 3        # owners that share a value before it counts as an example


def candidates(docs: DataFrame) -> DataFrame:
    """``doc_id, text_key, owner, kind, from, to, value_hash`` of every match.

    Each match is put between marks, and the lengths of the parts add up to
    its position.  Rows leave the texts behind before they are shuffled.
    """
    plain = F.when(F.col("text").contains(MARK), F.translate("text", MARK, STAND_IN)).otherwise(
        F.col("text"))
    marked = F.array(*[
        F.struct(F.lit(i).alias("kind"), F.regexp_replace(plain, f"({p})", f"{MARK}$1{MARK}").alias("text"))
        for i, (_, p, _, _) in enumerate(KINDS)])
    hits = docs.select("doc_id", "text_key", "owner", F.explode(
        F.filter(marked, lambda m: m["text"].contains(MARK))).alias("m"))
    parts = hits.select("doc_id", "text_key", "owner", F.col("m.kind").alias("kind"),
                        F.posexplode(F.split("m.text", MARK)).alias("part", "text"))
    value = F.when(F.col("kind") == 0, F.regexp_extract("text", ASSIGNED, 1)).otherwise(F.col("text"))
    shortest = F.array(*[F.lit(k[3]) for k in KINDS])[F.col("kind")]
    found = parts.select(
        "doc_id", "text_key", "owner", "kind", "part", F.length("text").alias("chars"),
        F.when((F.col("part") % 2 == 1) & (F.length(value) >= shortest),
               F.sha2(value, 256)).alias("value_hash"))
    # Repeated rows give the same parts, which count once.
    found = found.dropDuplicates(["doc_id", "text_key", "kind", "part"])
    to = F.sum("chars").over(W.partitionBy("doc_id", "text_key", "kind").orderBy("part"))
    return (found.withColumn("to", to).where("value_hash IS NOT NULL")
            .select("doc_id", "text_key", "owner", "kind", (F.col("to") - F.col("chars")).alias("from"),
                    "to", "value_hash"))


def ownership(found: DataFrame, example_owners: int = EXAMPLE_OWNERS) -> DataFrame:
    """``value_hash, repositories, owners, live`` over the whole corpus.

    A value's rows fold by owner and repository first, so one that is copied
    into a third of all texts is counted by many tasks.
    """
    held = found.groupBy("value_hash", "owner", "doc_id").agg(F.lit(1).alias("one"))
    owners = held.groupBy("value_hash", "owner").agg(F.count(F.lit(1)).alias("repositories"))
    return (owners.groupBy("value_hash")
            .agg(F.sum("repositories").alias("repositories"), F.count(F.lit(1)).alias("owners"))
            .withColumn("live", F.col("owners") < example_owners))


def _spans(kinds: Column) -> Column:
    """``kind:start:end`` by start, then kind, joined by commas."""
    names = F.array(*[F.lit(k[0]) for k in KINDS])
    return F.array_join(F.transform(F.sort_array(kinds), lambda s: F.concat_ws(
        ":", F.get(names, s["kind"]), s["from"].cast("string"), s["to"].cast("string"))), ",")


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 owner_col: str = "source") -> DataFrame:
    """Spans of every whole text, and how many of them look live.

    A document stands for a repository, ``owner_col`` for its owner; a missing
    owner counts as one owner.  Returns ``doc_id, n_assign, n_access, n_hex,
    n_live, n_examples, base_spans, spans``; positions are code points, the end
    exclusive.  Null and empty texts have no spans; repeated rows get equal ones.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    docs = docs.select(F.col(id_col).alias("doc_id"), text.alias("text"), F.xxhash64(text).alias("text_key"),
                       F.coalesce(F.col(owner_col).cast("string"), F.lit("")).alias("owner"))
    found = stored(candidates(docs), "secret-candidates")
    known = found.join(ownership(found), "value_hash")
    spans = (known.where((F.col("kind") < len(BASE_KINDS)) | F.col("live"))
             .groupBy("doc_id", "text_key")
             .agg(F.collect_list(F.struct("from", "kind", "to")).alias("all"),
                  F.count_if("live").alias("n_live"), F.count_if(~F.col("live")).alias("n_examples")))
    rows = docs.select("doc_id", "text_key").alias("d").join(
        spans.alias("s"), F.equal_null("d.doc_id", "s.doc_id")
        & (F.col("d.text_key") == F.col("s.text_key")), "left")
    every = F.coalesce("all", F.array().cast("array<struct<from:bigint,kind:int,to:bigint>>"))
    kinds = F.transform(every, lambda s: s["kind"])
    counts = [F.size(F.array_remove(kinds, i)) for i in range(len(BASE_KINDS))]
    counts = [(F.size(kinds) - others).cast("long").alias(f"n_{k[0]}")
              for others, k in zip(counts, BASE_KINDS)]
    return rows.select(
        "d.doc_id", *counts, F.coalesce("n_live", F.lit(0)).alias("n_live"),
        F.coalesce("n_examples", F.lit(0)).alias("n_examples"),
        _spans(F.filter(every, lambda s: s["kind"] < len(BASE_KINDS))).alias("base_spans"),
        _spans(every).alias("spans"))
