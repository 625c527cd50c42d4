"""From raw documents to training tokens, one stage after another.

Each stage takes ``(spark, docs, folder)`` and works on everything that the
stage before it kept.  All but the last return documents again.
A row without an id can't be told apart from others, so no filter removes it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from innflow.llm import bpe, exact_dedup, mixing, queries, simhash, toxicity
from innflow.llm.text import stored
from innflow.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that aren't scored as toxic, by weights learnt from the labelled ones."""
    weights = toxicity.train(queries.labelled(docs, spark, root, "toxic"))
    scores = toxicity.score_texts(docs, weights)
    toxic = scores.where(F.col("score") >= queries.TOXIC_FROM).select("doc_id")
    return docs.join(toxic, "doc_id", "left_anti")


def drop_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of equal texts."""
    return exact_dedup.without_copies(docs, exact_dedup.find_copies(*queries.in_two_parts(docs)))


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The document with the smallest id of each near-duplicate class."""
    classes = simhash.near_duplicates(docs)
    return docs.join(classes.where("doc_id <> component_id").select("doc_id"), "doc_id", "left_anti")


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The documents as often, and as far, as the mix of sources takes them."""
    return mixing.mixed_documents(docs, mixing.mix(docs))


def encode(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The token ids of the mixed documents, very long texts in several rows."""
    return bpe.encode_texts(docs, queries.vocabulary())


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_copies),
    ("near dedup", drop_near_copies),
    ("mixing", mix_sources),
    ("encoding", encode),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the documents, each result stored and read again."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), f"pipeline-{name.replace(' ', '-')}")
    return docs
