"""Ready-to-run text jobs: each takes ``(spark, folder)`` and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from innflow.llm import (bpe, compression_quality, exact_dedup, fill_in_middle, html_text, mixing,
                         quality_rules, secrets, set_sketch, simhash, toxicity, url_filter)
from innflow.llm.labels import held_out, sample
from innflow.sources.tables import read_table

URL_RULES = (("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"),
             ("com", "/fr/", "allow"), ("com", "/de/", "block"))
TOXIC_FROM, GOOD_FROM = 0.5, 0.3


def labelled(docs: DataFrame, spark: SparkSession, root: str, label: str,
             most: int = toxicity.Ftrl().max_examples) -> DataFrame:
    """``doc_id, text`` and a label for about ``most`` of the rows that a model may learn
    from.  Labels are drawn first: so few fit into every task, and no text is shuffled."""
    labels = read_table(spark, root, "labels").select("doc_id", label).where(
        F.col(label).isNotNull() & ~held_out(F.col("doc_id")))
    return docs.select("doc_id", "text").join(F.broadcast(sample(labels, "doc_id", most)), "doc_id")


def _scored(scores: DataFrame, threshold: float) -> DataFrame:
    return scores.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= threshold).cast("int").alias("predicted"))


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Measures of every document and whether the quality rules keep it."""
    return quality_rules.judge(read_table(spark, root, "documents"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every web page."""
    return html_text.main_text(read_table(spark, root, "pages"))


def mixture(spark: SparkSession, root: str) -> DataFrame:
    """How many words a mix by source weights takes of every document."""
    return mixing.mix(read_table(spark, root, "documents")).drop("pieces")


def vocabulary(folder: str | None = None) -> str:
    """The byte-level vocabulary; its folder defaults to the one in TOKENIZER_DIR."""
    path = os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with open(path, encoding="utf-8") as f:
        return f.read()


def token_digests(spark: SparkSession, root: str) -> DataFrame:
    """Token counts and digests of every document, encoded and decoded again."""
    return bpe.encode_round_trip(read_table(spark, root, "documents"), vocabulary())


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Allow or block every page by its URL: host rules first, then all but one of
    the spellings under which the crawl reached a page."""
    pages = read_table(spark, root, "pages").select("page_id", "url")
    return url_filter.judge(pages, URL_RULES, url_filter.other_spellings(pages, URL_RULES))


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Probability that each document is of good quality."""
    docs = read_table(spark, root, "documents")
    model = compression_quality.train(labelled(docs, spark, root, "quality",
                                                compression_quality.Settings().max_examples))
    return _scored(compression_quality.score_texts(docs, model), GOOD_FROM)


def secret_spans(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in every document, those of the basic patterns also as a digest."""
    found = secrets.find_secrets(read_table(spark, root, "documents"))
    return found.select("doc_id", "n_assign", "n_access", "n_hex",
                        F.sha2("base_spans", 256).alias("base_sha256"), "spans", "n_live", "n_examples")


def near_duplicate_classes(spark: SparkSession, root: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate class of every document."""
    return simhash.near_duplicates(read_table(spark, root, "documents"))


def in_two_parts(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """All rows, dealt by id into an already published part and a new batch."""
    new = F.coalesce(F.pmod(F.xxhash64("doc_id"), F.lit(2)), F.lit(0)) == 1
    return docs.where(~new), docs.where(new)


def copy_groups(spark: SparkSession, root: str) -> DataFrame:
    """Exact copies among all documents: half of them as a published snapshot, the
    other half as the batch that is checked against it."""
    return exact_dedup.find_copies(*in_two_parts(read_table(spark, root, "documents")))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Probability that each document is toxic."""
    docs = read_table(spark, root, "documents")
    weights = toxicity.train(labelled(docs, spark, root, "toxic"))
    return _scored(toxicity.score_texts(docs, weights), TOXIC_FROM)


def middle_examples(spark: SparkSession, root: str) -> DataFrame:
    """Where every document was cut for filling in its middle, with digests of the
    example and of the text restored from it."""
    made = fill_in_middle.transform(read_table(spark, root, "documents"))
    back = fill_in_middle.restored(F.col("output"), F.col("form"))
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars",
                       F.sha2("output", 256).alias("output_sha256"), F.sha2(back, 256).alias("restored_sha256"))


def similar_text_classes(spark: SparkSession, root: str) -> DataFrame:
    """Class of documents that share at least 85% of their word triples."""
    classes = set_sketch.near_duplicates(read_table(spark, root, "documents"))
    return classes.withColumn("kept", F.equal_null("doc_id", "component_id"))
