"""Mixing sources to target weights, with DataFrame functions alone.

The words of a source's documents form one stream, cut into blocks of fixed
length.  A source's target gives the number of its output slots.  Each slot
draws an output shard, so the source counts of a shard are multinomial while
every source's total stays exact; a pseudorandom permutation of the source's
block numbers, their order by hash, says which block fills the slot, and blocks are
joined by number.  A source that needs more slots than it has blocks starts the
permutation again, up to the allowed number of repeats.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from innflow.llm.text import SPACE, WORD, default_parallelism, stored, word_count

BLOCK_WORDS = 128
SHARD_SLOTS = 8_192
MOST_REPEATS = 3
DOCS_PER_RUN = 10_000       # documents whose sizes one window adds up
BLOCKS_PER_RUN = 10_000     # blocks numbered from one row, and ranked in one window


def targets(sizes: DataFrame, weights: tuple[int, ...] = (1, 2, 3),
            repeats: int = MOST_REPEATS) -> DataFrame:
    """``source_key, docs, source_size, target``: words that each source should give.

    Sources in code point order, null last, take the weights in turn and share
    the total of all sizes.  A target stops at ``repeats`` times its source;
    the sources that can still grow share the rest by weight.  One row per
    source passes through a single task here, never one per document.
    """
    sources = sizes.groupBy("source_key").agg(
        F.first("source").alias("source"), F.count(F.lit(1)).alias("docs"),
        F.sum("size").alias("source_size"))
    turn = F.row_number().over(W.orderBy(F.col("source").asc_nulls_last())) - 1
    everything = W.partitionBy()
    full = W.orderBy("limit_per_weight", "source_key")
    before = full.rowsBetween(W.unboundedPreceding, -1)
    most = F.col("source_size") * F.lit(repeats)
    ranked = (sources
              .withColumn("weight", F.array(*map(F.lit, weights))[F.pmod(turn, F.lit(len(weights)))])
              .withColumn("limit_per_weight", most / F.col("weight"))
              .withColumn("rest", F.sum("source_size").over(everything)
                          - F.coalesce(F.sum(most).over(before), F.lit(0)))
              .withColumn("open", F.sum("weight").over(everything)
                          - F.coalesce(F.sum("weight").over(before), F.lit(0)))
              .withColumn("per_weight", F.col("rest") / F.col("open")))
    # Sources reach their limit in this order; the first that doesn't sets the share of all others.
    share = F.min(F.when(F.col("per_weight") <= F.col("limit_per_weight"),
                         F.struct("limit_per_weight", "source_key", "per_weight"))).over(everything)
    return (ranked.withColumn("share", share["per_weight"])
            .select("source_key", "docs", "source_size",
                    F.least(most.cast("double"), F.coalesce(F.col("share") * F.col("weight"), F.lit(0.0)))
                    .alias("target")))


def _positions(sizes: DataFrame, sources: DataFrame) -> DataFrame:
    """Add ``start``, a document's first word in its source's stream.

    Sizes add up within runs of about ``DOCS_PER_RUN`` documents, then the run
    totals do, so a source of any size is spread over many tasks.
    """
    run = F.pmod(F.xxhash64("doc_id"), F.ceil(F.col("docs") / DOCS_PER_RUN))
    dealt = sizes.join(sources, "source_key").withColumn("run", run)
    totals = (dealt.groupBy("source_key", "run").agg(F.sum("size").alias("words"))
              .withColumn("run_start", F.sum("words").over(W.partitionBy("source_key").orderBy("run"))
                          - F.col("words")).drop("words"))
    within = W.partitionBy("source_key", "run").orderBy("doc_id", "size")
    placed = dealt.withColumn("inner", F.sum("size").over(
        within.rowsBetween(W.unboundedPreceding, 0)) - F.col("size"))
    return (placed.join(totals, ["source_key", "run"])
            .withColumn("start", F.col("inner") + F.col("run_start")).drop("run", "inner", "run_start"))


def _draws(sources: DataFrame, seed: int, repeats: int) -> DataFrame:
    """``source_key, shard, slot, block``: the block that fills each output slot."""
    blocks = F.ceil(F.col("source_size") / BLOCK_WORDS)
    slots = F.least(F.round(F.col("target") * blocks / F.col("source_size")).cast("long"),
                    blocks * F.lit(repeats))
    shaped = (sources.where("source_size > 0").withColumn("blocks", blocks)
              .withColumn("slots", slots)
              .withColumn("shards", F.ceil(F.sum("slots").over(W.partitionBy()) / SHARD_SLOTS))
              .where("slots > 0"))
    # A block of rank r fills the slots r, r + blocks, r + 2 * blocks and so on.
    slot = F.explode(F.sequence(F.col("rank"), F.col("slots") - 1, F.col("blocks")))
    return (_permuted(shaped, seed).where("rank < slots").withColumn("slot", slot)
            .select("source_key", "slot", "block",
                    F.pmod(F.xxhash64("source_key", "slot", F.lit(seed)), F.col("shards")).alias("shard")))


def _permuted(sources: DataFrame, seed: int) -> DataFrame:
    """A row for each of a source's ``blocks``, with its ``rank`` in the order of their hashes.

    Blocks are ranked within buckets of hashes, and the sizes of the buckets before
    it are added, so a source of any size is spread over many tasks."""
    firsts = sources.withColumn("first", F.explode(F.sequence(
        F.lit(0).cast("long"), F.col("blocks") - 1, F.lit(BLOCKS_PER_RUN).cast("long"))))
    firsts = firsts.repartition(default_parallelism(sources.sparkSession), "source_key", "first")
    chance = F.xxhash64("source_key", "block", F.lit(seed))
    blocks = (firsts.withColumn("block", F.explode(F.sequence(
        "first", F.least(F.col("first") + BLOCKS_PER_RUN, F.col("blocks")) - 1))).drop("first")
        .withColumn("bucket", F.pmod(chance, F.ceil(F.col("blocks") / BLOCKS_PER_RUN))))
    before = (blocks.groupBy("source_key", "bucket").agg(F.count(F.lit(1)).alias("n"))
              .withColumn("before", F.sum("n").over(W.partitionBy("source_key").orderBy("bucket")) - F.col("n")))
    within = W.partitionBy("source_key", "bucket").orderBy(chance, "block")
    return (blocks.withColumn("inner", F.row_number().over(within) - 1)
            .join(before.drop("n"), ["source_key", "bucket"])
            .withColumn("rank", F.col("before") + F.col("inner")).drop("bucket", "before", "inner"))


def mix(docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3), id_col: str = "doc_id",
        text_col: str = "text", source_col: str = "source", seed: int = 7,
        repeats: int = MOST_REPEATS) -> DataFrame:
    """What the mix takes of each document.

    Returns ``doc_id, size, source_size, target, taken, pieces``: sizes in
    words, and for each block that holds some of the document its first word
    there, the number of words, where these lie in the source's stream and the
    shards that the block went to.  Null
    texts have no words and give none; a null source is a source of its own;
    repeated rows count as documents of their own.  Reruns draw alike.
    """
    source = F.col(source_col).cast("string")
    sizes = stored(docs.select(
        F.col(id_col).alias("doc_id"), source.alias("source"),
        F.coalesce(F.concat(F.lit("="), source), F.lit("")).alias("source_key"),
        word_count(F.col(text_col)).alias("size"),
        F.monotonically_increasing_id().alias("row")), "mix-sizes")
    sources = stored(targets(sizes, weights, repeats), "mix-targets")

    end = F.col("start") + F.col("size")
    held = (_positions(sizes, sources)
            .withColumn("block", F.explode_outer(F.when(F.col("size") > 0, F.sequence(
                F.floor(F.col("start") / BLOCK_WORDS), F.floor((end - 1) / BLOCK_WORDS)))))
            .withColumn("from", F.greatest("start", F.col("block") * BLOCK_WORDS))
            .withColumn("words", F.least(end, (F.col("block") + 1) * BLOCK_WORDS) - F.col("from")))
    filled = (_draws(sources, seed, repeats).groupBy("source_key", "block")
              .agg(F.sort_array(F.collect_list("shard")).alias("shards")))
    piece = F.struct((F.col("from") - F.col("start")).alias("first"), "words", F.col("from").alias("at"), "shards")
    # The planner can't tell that a row of a source becomes many slots, so it is told not to broadcast.
    return (held.join(filled.hint("merge"), ["source_key", "block"], "left")
            .groupBy("row", "doc_id", "source_key", "start", "size", "source_size", "target")
            .agg(F.coalesce(F.sum(F.when(F.col("shards").isNotNull(),
                                         F.col("words") * F.size("shards"))), F.lit(0)).alias("taken"),
                 F.sort_array(F.collect_list(F.when(F.col("shards").isNotNull(), piece))).alias("pieces"))
            .select("doc_id", "size", "source_size", "target", "taken", "pieces"))


def _words_of(text: Column, piece: Column) -> Column:
    """A piece's words with the spaces before each."""
    return F.array_join(F.slice(text, (piece["first"] + 1).cast("int"), piece["words"].cast("int")), "")


def packed_blocks(docs: DataFrame, mixed: DataFrame, source_col: str = "source") -> DataFrame:
    """The mix as training examples: ``shard, source, block, turn, text``.

    A row for each time that a block goes to a shard, with the words of all documents
    in the block, in their order; ``turn`` counts how often it was taken before.  Ids must be
    unique.  The last block of a source may be shorter than the others."""
    taken = mixed.where("taken > 0").select("doc_id", "pieces")
    words = F.regexp_extract_all("text", F.lit(f"({WORD})"), F.lit(1))
    cut = (docs.select("doc_id", F.col(source_col).alias("source"), F.explode(F.array(words)).alias("parts"))
           .join(taken, "doc_id")
           .select("source", F.explode(F.transform("pieces", lambda p: F.struct(
               p["at"].alias("at"), p["shards"].alias("shards"), F.array_join(F.slice(
                   "parts", (p["first"] + 1).cast("int"), p["words"].cast("int")), " ").alias("text"))))
               .alias("piece")))
    text = F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("piece.at", "piece.text"))),
                                    lambda p: p["text"]), " ")
    return (cut.where(F.size("piece.shards") > 0)
            .groupBy("source", F.floor(F.col("piece.at") / BLOCK_WORDS).alias("block"))
            .agg(text.alias("text"), F.any_value("piece.shards").alias("shards"))
            .select("source", "block", "text", F.posexplode("shards").alias("turn", "shard"))
            .select("shard", "source", "block", "turn", "text"))


def mixed_documents(docs: DataFrame, mixed: DataFrame, repeats: int = MOST_REPEATS) -> DataFrame:
    """The documents of the mix: one row for each time that some of a document is
    taken, with the words taken then.  A document taken whole keeps its text.  Rows
    that share an id are taken alike."""
    taken = (mixed.where("taken > 0").groupBy("doc_id")
             .agg(F.max(F.struct("size", "pieces")).alias("t")).select("doc_id", "t.*"))
    turns = (docs.select(F.struct("*").alias("doc")).join(taken, F.equal_null("doc.doc_id", "doc_id"))
             .withColumn("turn", F.explode(F.sequence(F.lit(1), F.lit(repeats))))
             .withColumn("pieces", F.filter("pieces", lambda p: F.size(p["shards"]) >= F.col("turn")))
             .where(F.size("pieces") > 0))
    words = F.aggregate("pieces", F.lit(0).cast("long"), lambda n, p: n + p["words"])
    parts = F.regexp_extract_all("doc.text", F.lit(f"({SPACE}*{WORD})"), F.lit(1))
    cut = F.ltrim(F.array_join(F.transform("pieces", lambda p: _words_of(parts, p)), ""))
    text = F.when(words == F.col("size"), F.col("doc.text")).otherwise(cut)
    changed = {"text": text}
    if "n_chars" in docs.columns:
        changed["n_chars"] = F.length(text).cast(docs.schema["n_chars"].dataType)
    return turns.select(*[changed.get(c, F.col("doc")[c]).alias(c) for c in docs.columns])
